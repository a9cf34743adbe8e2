"""Read a recorded feed: received messages, landed files and catalogues, each stored as a Parquet table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vesselflow import schemas
from vesselflow.operators.positions import accepted_positions
from vesselflow.sources.port_index import port_sites
from vesselflow.storage.table import build_file_stream_reader


class Recording:
    """Reader for the recorded tables in ``folder``, each stored as ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    @property
    def messages(self) -> DataFrame:
        """All received messages with their lineage columns, before validation."""
        return self._table("ais_messages", schemas.RECEIVED_MESSAGE)

    @property
    def message_stream(self) -> DataFrame:
        """All received messages as a streaming DataFrame."""
        # The streaming file source requires a directory or glob, but the table may be a single file.
        pattern = f"{self.folder}/{{ais_messages.parquet}}"
        return build_file_stream_reader(self.spark, schemas.RECEIVED_MESSAGE).parquet(
            pattern
        )

    def positions(self) -> DataFrame:
        """Return the messages that pass the quality gate."""
        return accepted_positions(self.messages)

    @property
    def messages_2025(self) -> DataFrame:
        return self._table("ais_messages_2025", schemas.MESSAGE_2025)

    @property
    def csv_lines(self) -> DataFrame:
        """Landed CSV files, one row per line."""
        return self._table("ais_csv_lines", schemas.CSV_LINE)

    @property
    def archives(self) -> DataFrame:
        """Downloaded zip archives, repartitioned because decompression is expensive relative to their size."""
        n_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return self._table("ais_archives", schemas.ARCHIVE).repartition(
            n_partitions, "archive_name"
        )

    @property
    def sector_requests(self) -> DataFrame:
        return self._table("sector_requests", schemas.SECTOR_REQUEST)

    @property
    def port_index(self) -> DataFrame:
        return self._table("port_index", schemas.PORT_INDEX)

    @property
    def port_sites(self) -> DataFrame:
        return port_sites(self.port_index)

    @property
    def vessel_types(self) -> DataFrame:
        return self._table("vessel_types", schemas.VESSEL_TYPE)

    def _table(self, name: str, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")
