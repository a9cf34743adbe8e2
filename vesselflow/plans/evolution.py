"""Schema evolution for published products, governed by data contracts.

A product's contract defines its version, key and columns, including descriptions and units.
A minor version may add optional columns in place. Any other change requires a major version,
which is published as a separate table to avoid breaking existing consumers.
"""

import json
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from vesselflow.functions.geo import KM_PER_NAUTICAL_MILE
from vesselflow.operators.tracks import trajectories
from vesselflow.plans.dashboard import Dashboard
from vesselflow.plans.publishing import (
    PositionSource,
    Products,
    PublishResult,
    publish_changed_days,
)
from vesselflow.schemas import DOUBLE, STRING, column
from vesselflow.storage.definitions import TRAJECTORIES
from vesselflow.storage.lake import Lake
from vesselflow.storage.table import TableSpec

CONTRACTS = TableSpec(
    "contracts",
    "The data contract in force for each product.",
    (
        column("version", STRING, "Major and minor version."),
        column("comment", STRING, "What the product holds."),
        column(
            "columns",
            STRING,
            "The columns with their types, descriptions and units, as JSON.",
        ),
        column("key", ArrayType(STRING), "The columns that identify a row."),
        column("partition_by", ArrayType(STRING), "The partition columns."),
        column("name", STRING, "Name of the product's table."),
    ),
    ("name",),
)

_MAX_SOG = column(
    "max_sog",
    DOUBLE,
    "Highest reported speed; null if published before version 2.2.",
    "knots",
)
_DISTANCE_NM = column(
    "distance_nm",
    DOUBLE,
    "Summed distance between the day's positions.",
    "nautical miles",
)

TRAJECTORIES_WITH_MAX_SOG = replace(
    TRAJECTORIES, columns=(*TRAJECTORIES.columns, _MAX_SOG), version="2.2"
)

TRAJECTORIES_NM = replace(
    TRAJECTORIES_WITH_MAX_SOG,
    name="trajectories_v3",
    columns=tuple(
        _DISTANCE_NM if field.name == "distance_km" else field
        for field in TRAJECTORIES_WITH_MAX_SOG.columns
    ),
    version="3.0",
)


def _trajectories_with_max_sog(positions: DataFrame) -> DataFrame:
    return trajectories(positions, F.max("sog").alias("max_sog"))


def _trajectories_nm(positions: DataFrame) -> DataFrame:
    return _trajectories_with_max_sog(positions).withColumn(
        "distance_nm", F.col("distance_km") / KM_PER_NAUTICAL_MILE
    )


TRAJECTORY_VERSIONS: Products = {
    TRAJECTORIES: trajectories,
    TRAJECTORIES_WITH_MAX_SOG: _trajectories_with_max_sog,
    TRAJECTORIES_NM: _trajectories_nm,
}


class ContractError(ValueError):
    """Raised when a change violates a product's data contract."""


def load_contract(lake: Lake, name: str) -> TableSpec | None:
    """Return the product's latest registered table spec, or None if it has no contract."""
    row = lake[CONTRACTS].read().filter(F.col("name") == name).first()
    if row is None:
        return None
    columns = tuple(StructType.fromJson(json.loads(row.columns)))
    return TableSpec(
        name, row.comment, columns, tuple(row.partition_by), tuple(row.key), row.version
    )


def register_contract(lake: Lake, spec: TableSpec) -> None:
    """Validate ``spec`` and register it as the table's active contract. Existing data is not modified."""
    if undocumented := [
        field.name
        for field in spec.columns
        if not field.metadata.get("comment", "").strip()
    ]:
        raise ContractError(f"the columns {undocumented} have no description")
    if current := load_contract(lake, spec.name):
        _check_schema_compatibility(current, spec)
    entry = vars(spec) | {"columns": StructType(list(spec.columns)).json()}
    lake[CONTRACTS].upsert(lake[CONTRACTS].entries([entry]))


def migrate_trajectories(
    lake: Lake, source: PositionSource, spec: TableSpec
) -> PublishResult:
    """Register one of ``TRAJECTORY_VERSIONS`` and publish its table's missing or stale days.

    An in-place migration publishes only the changed days; a new table is fully backfilled.
    """
    if spec.name == TRAJECTORIES.name:
        dashboard_counts = (
            Dashboard(lake)
            .kpis()
            .filter("n_vessels > 0")
            .select("event_day", "n_vessels")
        )
        migrated_counts = (
            lake[spec]
            .read()
            .groupBy("event_day")
            .agg(F.count_distinct("mmsi").alias("n_vessels"))
        )
        if not dashboard_counts.exceptAll(migrated_counts).isEmpty():
            raise ContractError(
                f"version {spec.version} would change the dashboard's vessel counts"
            )
    register_contract(lake, spec)
    return publish_changed_days(lake, source, None, {spec: TRAJECTORY_VERSIONS[spec]})


def resolve_product_versions(lake: Lake, products: Products) -> Products:
    """Return ``products`` updated with the trajectory versions that are active in the lake."""
    active = {
        tuple(row) for row in lake[CONTRACTS].read().select("name", "version").collect()
    }
    overrides = {
        spec: derive
        for spec, derive in TRAJECTORY_VERSIONS.items()
        if (spec.name, spec.version) in active
    }
    overridden_names = {spec.name for spec in overrides}
    return {
        spec: derive
        for spec, derive in products.items()
        if spec.name not in overridden_names
    } | overrides


def _check_schema_compatibility(current: TableSpec, new: TableSpec) -> None:
    def field_signature(field: StructField) -> tuple:
        return field.name, field.dataType, field.metadata.get("unit")

    old_fields, new_fields = (
        {field_signature(field) for field in spec.columns} for spec in (current, new)
    )
    (major, minor), (new_major, new_minor) = (
        map(int, spec.version.split(".")) for spec in (current, new)
    )
    if (
        new_major != major
        or old_fields - new_fields
        or (new.key, new.partition_by) != (current.key, current.partition_by)
    ):
        raise ContractError(
            "a change of key, type or unit needs a new major version in a table of its own"
        )
    if new_minor < minor or (new_fields - old_fields and new_minor == minor):
        raise ContractError(f"the change needs a version above {current.version}")
