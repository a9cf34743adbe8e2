"""Look up traffic by sector (one day in one H3 cell) from positions clustered by cell."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vesselflow.functions import rules
from vesselflow.functions.clock import Day, collect_distinct_days
from vesselflow.functions.hexgrid import hex_id_to_string
from vesselflow.operators.hexagons import with_traffic_cell
from vesselflow.operators.positions import DEDUP_KEY
from vesselflow.operators.skew import broadcast_if_small
from vesselflow.session import materialize
from vesselflow.storage import layout
from vesselflow.storage.definitions import HEX_POSITIONS
from vesselflow.storage.lake import Lake

log = logging.getLogger(__name__)

_SECTOR_KEY = ["event_day", "h3_cell"]


class SectorIndex:
    """Accepted positions partitioned by day and clustered by cell. Each file covers one cell range."""

    def __init__(self, lake: Lake):
        self.table = lake[HEX_POSITIONS]

    def add(self, positions: DataFrame) -> tuple[int, int]:
        """Append positions not yet stored, batch by batch, and compact the affected day partitions.

        Returns the file count of those partitions before and after compaction.
        """
        layout.compact(self.table, days=[], cell=["h3_cell"])
        positions = materialize(_with_cell(positions))
        days = collect_distinct_days(positions)
        layout.append_batches(
            self.table,
            positions.join(self.table.read(days), ["event_day", *DEDUP_KEY], "anti"),
        )
        n_files_before = len(self.table.read(days).inputFiles())
        layout.compact(self.table, days, cell=["h3_cell"])
        n_files_after = len(self.table.read(days).inputFiles())
        log.info(
            "compacted %d days from %d files to %d",
            len(days),
            n_files_before,
            n_files_after,
        )
        return n_files_before, n_files_after

    def positions(self, day: Day, cell: str) -> DataFrame:
        """Return one sector's positions. Partition pruning and file statistics skip most files."""
        return self.table.read([day]).filter(F.col("h3_cell") == cell.lower())

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return the cell and a summary of its positions for each request's ``wanted_day`` and point."""
        has_valid_coordinates = rules.has_valid_coordinates().eqNullSafe(True)
        requests = requests.withColumnRenamed("wanted_day", "event_day")
        request_keys = materialize(
            _with_cell(requests.filter(has_valid_coordinates)).select(
                "request_id", *_SECTOR_KEY
            )
        )
        sector_stats = (
            self.table.read()
            .withColumn("file", F.input_file_name())
            .join(
                broadcast_if_small(request_keys.select(*_SECTOR_KEY).distinct()),
                _SECTOR_KEY,
                "semi",
            )
            .groupBy(*_SECTOR_KEY)
            .agg(
                F.count("*").alias("n_positions"),
                F.count_distinct("mmsi").alias("n_vessels"),
                F.min("event_time").alias("first_time"),
                F.max("event_time").alias("last_time"),
                F.count_distinct("file").alias("files_hit"),
            )
        )
        return (
            request_keys.join(broadcast_if_small(sector_stats), _SECTOR_KEY, "left")
            .select("request_id", *sector_stats.columns[1:])
            .unionByName(
                requests.filter(~has_valid_coordinates).select("request_id"),
                allowMissingColumns=True,
            )
            .fillna(0, ["n_positions", "n_vessels", "files_hit"])
        )


def _with_cell(points: DataFrame) -> DataFrame:
    return with_traffic_cell(points).withColumn("h3_cell", hex_id_to_string("h3_cell"))
