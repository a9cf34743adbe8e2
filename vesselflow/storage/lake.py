"""The data lake root, containing a deployment's landing zone, tables and streaming checkpoints."""

from pyspark.sql import SparkSession

from vesselflow.session import scratch_folder
from vesselflow.storage.folders import Folder
from vesselflow.storage.table import Table, TableSpec


class Lake:
    """Provides access to tables by spec: ``lake[TRAJECTORIES].read()``.

    Always reset streaming checkpoints and tables together, because run numbers restart with a
    new checkpoint.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root).uri
        self.landing = f"{self.root}/landing"

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Return an empty scratch lake under the cluster's shared directory."""
        return cls(spark, scratch_folder(spark))

    def __getitem__(self, spec: TableSpec) -> Table:
        return Table(self.spark, self.root, spec)

    def checkpoint(self, stream_name: str) -> str:
        return f"{self.root}/checkpoints/{stream_name}"
