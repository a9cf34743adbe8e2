"""Test which in-place schema changes a product's data contract allows or rejects."""

from dataclasses import replace

import pytest

from tests.feeds import at, create_messages_df, make_message
from tests.support import list_data_files, collect_sorted_tuples
from vesselflow.operators.positions import accepted_positions
from vesselflow.plans import evolution, publishing
from vesselflow.plans.evolution import (
    TRAJECTORIES_NM,
    TRAJECTORIES_WITH_MAX_SOG,
    ContractError,
)
from vesselflow.schemas import DOUBLE, column
from vesselflow.storage.catalog import Catalog
from vesselflow.storage.definitions import TRAJECTORIES

FIELDS_IN_METRES = tuple(
    (
        column(field.name, DOUBLE, "Distance.", "m")
        if field.name == "distance_km"
        else field
    )
    for field in TRAJECTORIES.columns
)


def test_rejects_invalid_contract_changes(lake):
    evolution.register_contract(lake, TRAJECTORIES)
    for changes, expected_error in [
        (
            {
                "version": "2.2",
                "columns": (*TRAJECTORIES.columns, column("extra", DOUBLE, " ")),
            },
            "description",
        ),
        ({"version": "2.2", "columns": FIELDS_IN_METRES}, "major version"),
        ({"version": "2.2", "key": ("mmsi",)}, "major version"),
        ({"version": "3.0", "columns": FIELDS_IN_METRES}, "table of its own"),
        ({"columns": TRAJECTORIES_WITH_MAX_SOG.columns}, "above 2.1"),
        ({"version": "2.0"}, "above 2.1"),
    ]:
        with pytest.raises(ContractError, match=expected_error):
            evolution.register_contract(lake, replace(TRAJECTORIES, **changes))
    assert evolution.load_contract(lake, TRAJECTORIES.name) == TRAJECTORIES


def test_adding_column_rewrites_no_partitions_and_all_active_versions_resolve(
    spark, lake
):
    source = publishing.external_position_source(
        accepted_positions(create_messages_df(spark, [make_message(event_time=at(1))]))
    )
    catalog = Catalog(lake)
    evolution.migrate_trajectories(lake, source, TRAJECTORIES)
    catalog.register(TRAJECTORIES)
    files_before = list_data_files(lake[TRAJECTORIES])

    assert (
        evolution.migrate_trajectories(lake, source, TRAJECTORIES_WITH_MAX_SOG).days
        == []
    )
    evolution.migrate_trajectories(lake, source, TRAJECTORIES_NM)
    catalog.register(TRAJECTORIES_WITH_MAX_SOG)
    assert list_data_files(lake[TRAJECTORIES]) == files_before
    assert collect_sorted_tuples(
        spark.table(catalog.table_name(TRAJECTORIES)), "n_positions", "max_sog"
    ) == [(1, None)]
    assert collect_sorted_tuples(
        lake[TRAJECTORIES_NM].read(), "n_positions", "max_sog"
    ) == [(1, 10.0)]
    assert list(
        evolution.resolve_product_versions(lake, publishing.TRAJECTORY_PRODUCT)
    ) == [TRAJECTORIES_WITH_MAX_SOG, TRAJECTORIES_NM]
