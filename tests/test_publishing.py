"""Test publishing, reprocessing and auditing of daily partitions, and the daily dashboard."""

import pytest
from pyspark.sql import functions as F

from tests.feeds import (
    ALPHA,
    BRAVO,
    at,
    create_messages_df,
    june_date,
    make_message,
    sites,
)
from tests.support import list_data_files, stopped_before_writing, collect_sorted_tuples
from vesselflow.functions.clock import day_number
from vesselflow.operators.positions import accepted_positions
from vesselflow.plans import audit, publishing, scoring
from vesselflow.plans.daily import resolve_job_day
from vesselflow.plans.dashboard import Dashboard
from vesselflow.plans.publishing import TRAJECTORY_PRODUCT, Products
from vesselflow.plans.readmission import readmit
from vesselflow.sources.replay import to_raw_messages
from vesselflow.storage.definitions import (
    ACCEPTED,
    PORT_PRESENCE,
    PUBLISH_CONTROL,
    READMISSIONS,
    SPEED_MODELS,
    SPEED_SCORES,
    TRAFFIC,
    TRAJECTORIES,
)
from vesselflow.streaming.gate import QualityGate

FOUR_DAY_MESSAGES = [
    make_message(ALPHA, at(day, hour), batch_no=day)
    for day in (1, 2, 3, 4)
    for hour in (1, 2)
]


@pytest.fixture
def admitted(spark, lake):
    QualityGate(lake).admit(
        to_raw_messages(create_messages_df(spark, FOUR_DAY_MESSAGES)), run_no=0
    )
    return lake


def publish(lake, day: int, products: Products = TRAJECTORY_PRODUCT) -> list[int]:
    publication = publishing.publish_job_day(
        lake, publishing.accepted_position_source(lake), june_date(day), products
    )
    return [
        published_day - day_number(june_date(0)) for published_day in publication.days
    ]


def test_late_positions_trigger_republish_but_duplicates_do_not(spark, admitted):
    assert publish(admitted, 3) == [1, 2, 3]
    unaffected_files = {
        path for path in list_data_files(admitted[TRAJECTORIES]) if "06-02" in str(path)
    }
    late_messages = [
        make_message(BRAVO, at(1), batch_no=5),
        make_message(ALPHA, at(2, 1), batch_no=5, lat=1.0),
    ]
    QualityGate(admitted).admit(
        to_raw_messages(create_messages_df(spark, late_messages)), run_no=1
    )
    with stopped_before_writing(PUBLISH_CONTROL):
        publish(admitted, 3)
    assert publish(admitted, 3) == [1, 3]
    assert publish(admitted, 3) == [3]
    assert unaffected_files <= list_data_files(admitted[TRAJECTORIES])
    assert admitted[TRAJECTORIES].days() == [
        day_number(june_date(day)) for day in (1, 2, 3)
    ]
    watermarks = collect_sorted_tuples(
        publishing.trajectory_watermarks(admitted), "event_day", "control_batch"
    )
    assert watermarks == [(june_date(1), 5), (june_date(2), 2), (june_date(3), 3)]


def test_skipped_product_fails_audit_until_republished(spark, admitted):
    all_products = publishing.all_products(sites(spark), with_hexagons=True)
    publish(admitted, 4, all_products)
    QualityGate(admitted).admit(
        to_raw_messages(
            create_messages_df(spark, [make_message(BRAVO, at(1), batch_no=5)])
        ),
        run_no=1,
    )
    assert publish(admitted, 4, publishing.all_products(sites(spark))) == [1, 4]
    stale_df = audit.check_hex_products(admitted, sites(spark)).filter("NOT passed")
    assert collect_sorted_tuples(stale_df, "product", "event_day") == [
        ("port_presence", june_date(1)),
        ("traffic", june_date(1)),
    ]
    assert publish(admitted, 4, all_products) == [1, 4]
    assert (
        audit.check_hex_products(admitted, sites(spark)).filter("NOT passed").isEmpty()
    )


def test_readmission_is_idempotent_after_failure_and_triggers_republish(
    spark, admitted
):
    sentinel_messages = [
        make_message(BRAVO, at(3, hour), batch_no=2, sog=102.3, cog=360.0)
        for hour in (1, 1, 2)
    ]
    ineligible_messages = [
        make_message(ALPHA, at(1, 1), cog=360.0),
        make_message(BRAVO, at(2), sog=61.0, cog=360.0),
    ]
    valid_duplicates = [make_message(BRAVO, at(3, 1), batch_no=9)]
    QualityGate(admitted).admit(
        to_raw_messages(
            create_messages_df(spark, sentinel_messages + ineligible_messages)
        ),
        run_no=1,
    )
    products = publishing.all_products(sites(spark))
    publish(admitted, 4, products)
    scoring.score_changed_days(admitted, june_date(4))

    with stopped_before_writing(READMISSIONS):
        readmit(admitted)
    QualityGate(admitted).admit(
        to_raw_messages(create_messages_df(spark, valid_duplicates)), run_no=2
    )
    readmit(admitted)
    readmit(admitted)
    assert (
        collect_sorted_tuples(
            admitted[ACCEPTED].read().filter(F.col("mmsi") == BRAVO), "batch_no", "sog"
        )
        == [(2, None)] * 2
    )
    assert publish(admitted, 4, products) == [3, 4]
    assert scoring.score_changed_days(admitted, june_date(4)).days == [
        day_number(june_date(day)) for day in (3, 4)
    ]
    raw_df = create_messages_df(
        spark,
        FOUR_DAY_MESSAGES + sentinel_messages + ineligible_messages + valid_duplicates,
    )
    assert (
        collect_sorted_tuples(audit.reconcile_row_counts(admitted, raw_df), "balanced")
        == [(True,)] * 4
    )


def test_score_audit_detects_each_type_of_invalid_row(admitted):
    valid_row = {"mmsi": ALPHA, "n_positions": 2, "eval_state": "evaluado"}
    valid_row |= {"model_version": "v", "score": 0.1, "is_anomaly": True}
    invalid_overrides = [
        {"mmsi": None},
        {"eval_state": "unknown", "score": None, "is_anomaly": None},
        {"eval_state": "sin_historial"},
        {"model_version": "unregistered"},
        {"model_version": None},
        {"score": None},
        {"is_anomaly": None},
        {"is_anomaly": False},
    ]
    rows = [valid_row | {"event_day": june_date(day)} for day in (1, 2, 2)]
    rows += [
        valid_row | {"event_day": june_date(3), "mmsi": str(index)} | override
        for index, override in enumerate(invalid_overrides)
    ]
    rows += [valid_row | {"event_day": june_date(4), "n_positions": 1}]
    admitted[SPEED_SCORES].append(admitted[SPEED_SCORES].entries(rows))
    admitted[SPEED_MODELS].append(
        admitted[SPEED_MODELS].entries([{"model_version": "v", "train_rows": 7}])
    )
    audit_rows = audit.check_scores(admitted).orderBy("event_day").collect()
    assert [row[4:] for row in audit_rows] == [
        (7, 0, 0, 0, True),
        (7, 0, 0, 2, False),
        (7, 1, 0, 8, False),
        (7, 0, 1, 0, False),
    ]


def test_republish_clears_presence_partition_when_no_vessel_is_near_a_port(spark, lake):
    product = publishing.presence_product(sites(spark))
    for messages in (FOUR_DAY_MESSAGES, [make_message(ALPHA, at(2), lat=5.0)]):
        publishing.publish_history(
            lake, accepted_positions(create_messages_df(spark, messages)), product
        )
    assert collect_sorted_tuples(lake[PORT_PRESENCE].read(), "event_day") == [
        (june_date(1),),
        (june_date(3),),
        (june_date(4),),
    ]


def test_publish_raises_when_job_day_has_no_positions(lake):
    with pytest.raises(ValueError, match="no valid positions on 2023-06-09"):
        publish(lake, 9)


def test_audits_detect_missing_days_duplicate_keys_and_invalid_rows(spark, admitted):
    publish(admitted, 3, publishing.all_products(sites(spark)))
    traffic_table = admitted[TRAFFIC]
    traffic_table.append(
        traffic_table.read([june_date(2)])
        .filter("event_hour = 1")
        .withColumn("n_vessels", F.lit(9))
    )
    reconciliation = collect_sorted_tuples(
        audit.reconcile_row_counts(
            admitted, create_messages_df(spark, FOUR_DAY_MESSAGES)
        ),
        "event_day",
        "balanced",
    )
    assert reconciliation == [
        (june_date(1), True),
        (june_date(2), False),
        (june_date(3), True),
        (june_date(4), False),
    ]
    violations_df = audit.check_products(admitted).filter(
        "repeated_keys + broken_rows > 0"
    )
    assert violations_df.collect() == [("traffic", june_date(2), 3, 1, 1, 3)]


def test_dashboard_shows_selected_day_and_zeros_for_empty_day(spark, admitted):
    publish(admitted, 4, publishing.all_products(sites(spark)))
    dashboard = Dashboard(admitted, june_date(2))
    empty_dashboard = Dashboard(admitted, june_date(20))
    assert dashboard.kpis().collect() == [(june_date(2), 2, 1, 0, 0)]
    assert collect_sorted_tuples(
        dashboard.intensity_map(), "event_day", "n_positions"
    ) == [(june_date(2), 2)]
    ranking = collect_sorted_tuples(
        dashboard.port_ranking(), "event_day", "display_label"
    )
    assert ranking == [(june_date(2), "01 · Aldmouth · Norland")]
    assert collect_sorted_tuples(
        dashboard.vessels_in_port(), "first_time", "list_rank"
    ) == [(at(2, 1), 1)]
    assert empty_dashboard.kpis().collect() == [(june_date(20), 0, 0, 0, 0)]
    assert empty_dashboard.alerts().isEmpty()


def test_job_day_resolves_from_explicit_date_or_anchor_offset():
    assert resolve_job_day("2023-06-03") == june_date(3)
    assert resolve_job_day(
        "auto", anchor=june_date(20), started_on=june_date(20)
    ) == june_date(8)
    assert resolve_job_day(
        "AUTO", anchor=june_date(20), started_on=june_date(25)
    ) == june_date(13)
    with pytest.raises(ValueError, match="before its anchor"):
        resolve_job_day("AUTO", anchor=june_date(20), started_on=june_date(19))
    with pytest.raises(ValueError, match="needs an anchor"):
        resolve_job_day("AUTO")
