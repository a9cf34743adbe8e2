"""Test H3 indexing against reference IDs and grid invariants, and test the H3-based reports."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.feeds import (
    BRAVO,
    at,
    create_messages_df,
    june_date,
    make_message,
    make_edge_case_messages,
    write_recording,
)
from tests.support import great_circle_km, collect_records, collect_sorted_tuples
from vesselflow.functions import rules
from vesselflow.functions.hexgrid import (
    hex_parent,
    hex_id_to_string,
    with_hex_cell,
    with_hex_centre,
    with_hex_ring,
)
from vesselflow.functions.icosahedron import base_cells
from vesselflow.operators.positions import accepted_positions
from vesselflow.plans.sectors import SectorIndex
from vesselflow.queries import hexagons
from vesselflow.sources.recording import Recording

# Examples from the documentation of H3 and its bindings.
REFERENCE_H3_IDS = [
    (37.3615593, -122.0553238, 5, "85283473fffffff"),
    (37.3615593, -122.0553238, 7, "87283472bffffff"),
    (37.7752702151959, -122.418307270836, 9, "8928308280fffff"),
    (37.769377, -122.388903, 9, "89283082e73ffff"),
    (40.689167, -74.044444, 10, "8a2a1072b59ffff"),
    (45.0, 40.0, 2, "822d57fffffffff"),
    (52.516262, 13.377704, 8, "881f1d4887fffff"),
    (40.4168, -3.7038, 4, "84390cbffffffff"),
    (-3.7038, 40.4168, 4, "847b59dffffffff"),
    (67.150926864, -168.390888581, 5, "850dab63fffffff"),
    (0.0, 0.0, 5, "85754e67fffffff"),
]
PENTAGON_BASE_CELLS = [4, 14, 24, 38, 49, 58, 63, 72, 83, 97, 107, 117]


def create_sphere_points_df(spark, n_points: int):
    """Create a DataFrame of points evenly distributed over the sphere along a Fibonacci spiral."""
    return spark.range(n_points).selectExpr(
        f"degrees(asin(2 * (id + 0.5D) / {n_points} - 1)) AS lat",
        "(id * 137.50776405D) % 360 - 180 AS lon",
    )


def with_h3_string(
    df,
    resolution: int,
    output_col: str = "cell",
    lat_col: str = "lat",
    lon_col: str = "lon",
):
    return with_hex_cell(df, lat_col, lon_col, resolution, output_col).withColumn(
        output_col, hex_id_to_string(output_col)
    )


@pytest.mark.parametrize(("lat", "lon", "resolution", "expected"), REFERENCE_H3_IDS)
def test_h3_ids_match_reference_values(spark, lat, lon, resolution, expected):
    point_df = spark.range(1).withColumns({"lat": F.lit(lat), "lon": F.lit(lon)})
    assert with_h3_string(point_df, resolution).first().cell == expected


def test_pentagon_base_cells_match_h3_numbering():
    assert [
        index for index, cell in enumerate(base_cells()) if cell.is_pentagon
    ] == PENTAGON_BASE_CELLS


@pytest.mark.parametrize("resolution", [1, 2])
def test_cells_cover_globe_and_adjacency_is_symmetric(spark, resolution):
    cells_df = with_hex_cell(
        create_sphere_points_df(spark, 40_000), "lat", "lon", resolution, "cell"
    ).dropDuplicates(["cell"])
    pairs = set(
        collect_sorted_tuples(
            with_hex_ring(cells_df, "lat", "lon", resolution, "near"), "cell", "near"
        )
    )
    ring_sizes = Counter(Counter(cell for cell, _ in pairs).values())
    assert ring_sizes == {6: 12, 7: 120 * 7**resolution - 10}
    assert pairs == {(neighbour, cell) for cell, neighbour in pairs}


def test_cell_centre_maps_to_same_cell_and_parent(spark):
    centres_df = with_hex_centre(
        with_hex_cell(create_sphere_points_df(spark, 3000), "lat", "lon", 8, "cell"),
        "lat",
        "lon",
        8,
    )
    for resolution, output_col in ((8, "centre_cell"), (7, "centre_parent")):
        centres_df = with_hex_cell(
            centres_df, "centre_lat", "centre_lon", resolution, output_col
        )
    for row in collect_records(centres_df.withColumn("parent", hex_parent("cell", 8))):
        assert (row["centre_cell"], row["centre_parent"]) == (
            row["cell"],
            row["parent"],
        )
        assert (
            great_circle_km(
                row["lat"], row["lon"], row["centre_lat"], row["centre_lon"]
            )
            < 0.6
        )


@pytest.fixture(scope="module")
def positions(spark, odd_dir):
    return collect_records(
        with_h3_string(
            with_h3_string(Recording(spark, odd_dir).positions(), 8), 7, "coarse"
        )
    )


@pytest.fixture(scope="module")
def located_messages(spark, odd_dir):
    return collect_records(
        with_h3_string(
            Recording(spark, odd_dir).messages.filter(rules.has_valid_coordinates()), 8
        )
    )


@pytest.fixture(scope="module")
def ports_of(spark, odd_dir):
    """Map each resolution-7 cell to the ports in that cell or an adjacent one."""
    rings_df = with_hex_ring(
        Recording(spark, odd_dir).port_sites, "port_lat", "port_lon", 7, "near"
    )
    ports_by_cell = defaultdict(set)
    for name, country, cell in rings_df.select(
        "port.*", hex_id_to_string("near")
    ).collect():
        ports_by_cell[cell].add((name, country))
    return ports_by_cell


def hour_cell(row: dict) -> tuple:
    return row["event_day"], row["event_time"].utctimetuple().tm_hour, row["cell"]


def count_port_visits(positions: list[dict], ports_by_cell: dict) -> Counter:
    return Counter(
        (row["event_day"], row["mmsi"], *port)
        for row in positions
        for port in ports_by_cell[row["coarse"]]
    )


def nulls_first(values) -> list:
    return [(value is not None, value) for value in values]


def test_hourly_traffic_counts_each_position_once_and_lists_nearby_ports(
    spark, odd_dir, positions, ports_of
):
    mmsis_by_hour_cell = defaultdict(list)
    ports_by_hour_cell = defaultdict(set)
    for row in positions:
        mmsis_by_hour_cell[hour_cell(row)].append(row["mmsi"])
        ports_by_hour_cell[hour_cell(row)] |= ports_of[row["coarse"]]
    traffic_rows = hexagons.hex_cell_traffic(spark, odd_dir).collect()
    assert sorted(
        (*row[:3], row.n_positions, row.n_vessels) for row in traffic_rows
    ) == sorted(
        (*key, len(mmsis), len(set(mmsis))) for key, mmsis in mmsis_by_hour_cell.items()
    )
    assert all(
        row.ports == sorted(ports_by_hour_cell[row[:3]], key=nulls_first)
        for row in traffic_rows
    )
    assert {len(row.ports) for row in traffic_rows} >= {0, 1, 2}


def test_fine_cell_overlaps_at_most_two_coarse_cells(spark):
    cells_df = with_h3_string(
        with_h3_string(create_sphere_points_df(spark, 300_000), 2), 1, "coarse"
    )
    assert cells_df.groupBy("cell").agg(F.count_distinct("coarse").alias("n")).agg(
        F.max("n")
    ).first() == (2,)


def test_port_presence_counts_each_position_once_per_nearby_port(
    spark, odd_dir, positions, ports_of
):
    presence_rows = hexagons.hex_port_presence(spark, odd_dir).collect()
    assert {row[:4]: row.n_positions for row in presence_rows} == count_port_visits(
        positions, ports_of
    )


def test_intensity_map_ranks_cells_per_day_and_returns_cell_centres(
    spark, odd_dir, positions
):
    counts = Counter((row["event_day"], row["cell"]) for row in positions)
    expected = sorted(
        (day, -n_positions, cell) for (day, cell), n_positions in counts.items()
    )
    intensity_df = hexagons.hex_intensity_map(spark, odd_dir)
    cells_df = with_h3_string(
        intensity_df, 8, "centre_cell", "centre_lat", "centre_lon"
    ).orderBy("event_day", "cell_rank")
    assert [
        (row.event_day, -row.n_positions, row.h3_cell) for row in cells_df.collect()
    ] == expected
    assert cells_df.filter("centre_cell != h3_cell").isEmpty()


def test_intensity_map_for_selected_day_is_limited_to_3000_cells(spark, tmp_path):
    distinct_cell_messages = [
        make_message(event_time=at(2, seconds=step), lat=step / 50)
        for step in range(1, 3100)
    ]
    recording_dir = write_recording(
        tmp_path,
        [make_message(), make_message(BRAVO, at(2), lat=1.0), *distinct_cell_messages],
    )
    cells = hexagons.hex_intensity_map(spark, recording_dir, june_date(2)).collect()
    assert [(row.cell_rank, row.n_positions) for row in cells] == list(
        enumerate([2] + [1] * 2999, start=1)
    )


def test_port_dashboard_ranks_vessels_and_ports_per_day(
    spark, odd_dir, positions, ports_of
):
    presence_counts = count_port_visits(positions, ports_of)
    expected = []
    for day in {key[0] for key in presence_counts}:
        ranked_visits = sorted(
            ((-n, k[2], k[1], k[3]) for k, n in presence_counts.items() if k[0] == day),
            key=nulls_first,
        )
        vessel_counts = Counter(
            (name, country) for _, name, _, country in ranked_visits
        )
        ranked_ports = sorted(
            vessel_counts, key=lambda port: nulls_first([-vessel_counts[port], *port])
        )
        for list_rank, (negated_count, name, mmsi, country) in enumerate(
            ranked_visits, start=1
        ):
            rank = ranked_ports.index((name, country)) + 1
            label = f"{rank:02} · {name} · {country}" if name and country else None
            expected.append(
                (
                    day,
                    list_rank,
                    name,
                    country,
                    mmsi,
                    -negated_count,
                    vessel_counts[name, country],
                    rank,
                    label,
                )
            )
    dashboard_df = hexagons.hex_port_dashboard(spark, odd_dir)
    assert dashboard_df.columns[5:8] == ["n_positions", "first_time", "last_time"]
    assert collect_sorted_tuples(
        dashboard_df, *dashboard_df.drop("first_time", "last_time").columns
    ) == sorted(expected)


def test_audit_flags_stale_days_until_republished(spark, odd_dir, positions, ports_of):
    latest_batch_no = max(row["batch_no"] for row in make_edge_case_messages())
    backlog_positions = [row for row in positions if row["batch_no"] < latest_batch_no]
    aggregators = {
        "traffic": lambda rows: Counter(map(hour_cell, rows)),
        "port_presence": lambda rows: count_port_visits(rows, ports_of),
    }
    expected = []
    for phase, published_positions in (
        ("before", backlog_positions),
        ("after", positions),
    ):
        for product, aggregate in aggregators.items():
            counters = aggregate(published_positions), aggregate(positions)
            for day in {row["event_day"] for row in positions}:
                stored_counts, source_counts = (
                    [n for key, n in counter.items() if key[0] == day]
                    for counter in counters
                )
                expected.append(
                    (
                        phase,
                        product,
                        day,
                        len(stored_counts),
                        sum(stored_counts),
                        sum(source_counts),
                        sum(stored_counts) == sum(source_counts),
                    )
                )
    audit_df = hexagons.hex_product_audit(spark, odd_dir)
    assert collect_sorted_tuples(audit_df, *audit_df.columns) == sorted(expected)
    assert {(row[0], row[-1]) for row in expected} == {
        ("before", False),
        ("before", True),
        ("after", True),
    }


def test_sector_lookup_returns_one_row_per_request(spark, data_dir):
    recording = Recording(spark, data_dir)
    positions_by_sector = defaultdict(list)
    for row in collect_records(with_h3_string(recording.positions(), 8)):
        positions_by_sector[row["event_day"], row["cell"]].append(row)
    cell_by_request = dict(
        collect_sorted_tuples(
            with_h3_string(
                recording.sector_requests.filter(rules.has_valid_coordinates()), 8
            ),
            "request_id",
            "cell",
        )
    )
    expected = []
    for request_id, day in collect_sorted_tuples(
        recording.sector_requests, "request_id", "wanted_day"
    ):
        rows = positions_by_sector[day, cell_by_request.get(request_id)]
        event_times = sorted(row["event_time"] for row in rows) or [None]
        n_vessels = len({row["mmsi"] for row in rows})
        expected.append(
            (
                request_id,
                cell_by_request.get(request_id),
                len(rows),
                n_vessels,
                event_times[0],
                event_times[-1],
            )
        )
    actual = hexagons.hex_sector_lookup(spark, data_dir).toArrow()
    assert collect_sorted_tuples(actual, *actual.column_names[:-1]) == expected
    assert all(
        min(n, 1) <= files_hit <= n
        for n, files_hit in collect_sorted_tuples(actual, "n_positions", "files_hit")
    )
    assert any(row[2] for row in expected)


def test_sector_index_compacts_new_files_and_prunes_partitions_by_day(spark, lake):
    messages = [
        make_message(event_time=at(day, hour), batch_no=hour)
        for day in (1, 2)
        for hour in (1, 2, 3)
    ]
    index = SectorIndex(lake)
    n_files_before, n_files_after = index.add(
        accepted_positions(create_messages_df(spark, messages[:-1]))
    )
    assert n_files_before == 5 > n_files_after
    index.add(accepted_positions(create_messages_df(spark, messages)))
    (cell,) = {row.h3_cell for row in index.table.read().collect()}
    sector_df = index.positions(june_date(2), cell.upper())
    assert collect_sorted_tuples(sector_df, "event_time") == [
        (at(2, hour),) for hour in (1, 2, 3)
    ]
    assert all("2023-06-02" in path for path in sector_df.inputFiles())


def test_top_cells_are_ranked_by_position_count(spark, odd_dir, located_messages):
    counts = Counter(row["cell"] for row in located_messages)
    top_cells = sorted(counts.items(), key=lambda item: (-item[1], item[0]))[:10]
    actual = collect_sorted_tuples(
        hexagons.hex_top_cells_ports(spark, odd_dir),
        "cell_rank",
        "h3_cell",
        "n_positions",
    )
    assert sorted(set(actual)) == [
        (rank, *item) for rank, item in enumerate(top_cells, start=1)
    ]


def test_visitor_cells_count_only_single_day_vessels(spark, odd_dir, located_messages):
    days_by_mmsi = defaultdict(set)
    for row in collect_records(
        Recording(spark, odd_dir).messages.dropna(subset=["mmsi", "event_time"])
    ):
        days_by_mmsi[row["mmsi"]].add(row["event_time"].utctimetuple()[:3])
    mmsis_by_cell = defaultdict(list)
    for row in located_messages:
        if len(days_by_mmsi[row["mmsi"]]) == 1:
            mmsis_by_cell[row["cell"]].append(row["mmsi"])
    actual = collect_sorted_tuples(
        hexagons.hex_visitor_cells(spark, odd_dir),
        "h3_cell",
        "n_positions",
        "n_visitors",
    )
    assert actual == sorted(
        (cell, len(mmsis), len(set(mmsis))) for cell, mmsis in mmsis_by_cell.items()
    )
