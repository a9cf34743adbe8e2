"""Initialize a lake: register its tables and load the port catalogue."""

import logging

from pyspark.sql import DataFrame

from vesselflow.sources.port_index import parse_ports
from vesselflow.storage.catalog import Catalog
from vesselflow.storage.definitions import DAILY_JOB_TABLES, PORTS
from vesselflow.storage.lake import Lake

log = logging.getLogger(__name__)


def load_ports(lake: Lake, port_index: DataFrame) -> int:
    """Overwrite the port table with the parsable catalogue rows and return the row count."""
    lake[PORTS].overwrite(parse_ports(port_index))
    n_ports = lake[PORTS].read().count()
    log.info("loaded %d ports", n_ports)
    return n_ports


def set_up(catalog: Catalog, port_index: DataFrame) -> int:
    """Load the ports and create the missing tables. Existing tables keep their rows."""
    n_ports = load_ports(catalog.lake, port_index)
    catalog.register(*DAILY_JOB_TABLES)
    return n_ports
