"""Register the lake's tables and their documentation in the catalog for SQL users."""

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vesselflow.schemas import BOOLEAN, INT, STRING, column
from vesselflow.session import create_local_df
from vesselflow.storage.folders import Folder
from vesselflow.storage.lake import Lake
from vesselflow.storage.table import TableSpec

DEFAULT_OWNER = "vessel-data-team"

PROPERTIES = {
    "vesselflow.frequency": "daily",
    "vesselflow.time_zone": "UTC",
}

_DATA_DICTIONARY_SCHEMA = StructType(
    [
        column("column_name", STRING, "Name of the column."),
        column("ordinal", INT, "Its place in the table, from 1."),
        column("data_type", STRING, "Its SQL type."),
        column("is_partition", BOOLEAN, "Whether the table is partitioned by it."),
        column("column_comment", STRING, "Its comment in the catalog."),
    ]
)


class Catalog:
    """A database of external tables over a lake. Registration never modifies table data."""

    def __init__(
        self, lake: Lake, database: str | None = None, owner: str = DEFAULT_OWNER
    ):
        self.lake = lake
        self.spark = lake.spark
        self.owner = owner
        self.database = (
            database
            or "vesselflow_" + hashlib.sha256(lake.root.encode()).hexdigest()[:12]
        )

    def table_name(self, spec: TableSpec) -> str:
        return f"`{self.database}`.`{spec.name}`"

    def register(self, *specs: TableSpec) -> None:
        """Create missing tables, update the metadata of existing ones, and recover partitions."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {_quote_literal(self.lake.root)}"
        )
        for spec in specs:
            name = self.table_name(spec)
            if self.spark.catalog.tableExists(name):
                self._document(spec)
            else:
                self._create(spec)
            if spec.partition_by and self.lake[spec].folder.has_data():
                self.spark.catalog.recoverPartitions(name)

    def describe(self, spec: TableSpec) -> DataFrame:
        """Return a table's catalog metadata: columns, partitioning, location and properties."""
        return self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.table_name(spec)}")

    def dictionary(self, spec: TableSpec) -> DataFrame:
        """Return the data dictionary: one row per column with its catalog metadata and non-null count."""
        name = self.table_name(spec)
        columns = self.spark.catalog.listColumns(name)
        column_metadata = [
            {
                "column_name": col.name,
                "ordinal": ordinal,
                "data_type": col.dataType,
                "is_partition": col.isPartition,
                "column_comment": col.description,
            }
            for ordinal, col in enumerate(columns, start=1)
        ]
        col_names = [col.name for col in columns]
        non_null_counts = self.spark.table(name).agg(
            *(F.count(col_name).alias(col_name) for col_name in col_names)
        )
        return (
            create_local_df(self.spark, column_metadata, _DATA_DICTIONARY_SCHEMA)
            .join(
                non_null_counts.unpivot([], col_names, "column_name", "n_values"),
                "column_name",
            )
            .select(*_DATA_DICTIONARY_SCHEMA.names[:-1], "n_values", "column_comment")
            .orderBy("ordinal")
        )

    def _create(self, spec: TableSpec) -> None:
        name = self.table_name(spec)
        folder = self.lake[spec].folder.create()
        partition_clause = (
            f"PARTITIONED BY ({', '.join(spec.partition_by)})"
            if spec.partition_by
            else ""
        )
        # Spark discards the declared schema when a table is created over streaming sink output, so
        # create the table on an empty folder and then set its real location.
        empty_folder = Folder(self.spark, f"{self.lake.root}/empty").create()
        self.spark.sql(
            f"CREATE TABLE {name} ({spec.schema.toDDL()}) USING parquet {partition_clause} "
            f"LOCATION {_quote_literal(empty_folder.path)} COMMENT {_quote_literal(spec.comment)} "
            f"TBLPROPERTIES ({self._properties(spec)})"
        )
        self.spark.sql(f"ALTER TABLE {name} SET LOCATION {_quote_literal(folder.path)}")

    def _document(self, spec: TableSpec) -> None:
        name = self.table_name(spec)
        properties = self._properties(spec, comment=spec.comment)
        self.spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({properties})")
        existing_comments = {
            field.name: field.metadata.get("comment")
            for field in self.spark.table(name).schema
        }
        # Spark cannot alter a partition column of a Parquet table.
        for field in spec.columns:
            comment = field.metadata["comment"]
            if field.name not in existing_comments:
                self.spark.sql(
                    f"ALTER TABLE {name} ADD COLUMNS ({StructType([field]).toDDL()})"
                )
            elif (
                field.name not in spec.partition_by
                and existing_comments[field.name] != comment
            ):
                self.spark.sql(
                    f"ALTER TABLE {name} ALTER COLUMN {field.name} COMMENT {_quote_literal(comment)}"
                )
        self.spark.catalog.refreshTable(name)

    def _properties(self, spec: TableSpec, **extra_properties: str) -> str:
        table_properties = {
            "vesselflow.contract_version": spec.version,
            "vesselflow.owner": self.owner,
        }
        properties = {**PROPERTIES, **table_properties, **extra_properties}
        return ", ".join(
            f"{_quote_literal(key)} = {_quote_literal(value)}"
            for key, value in properties.items()
        )


def _quote_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
