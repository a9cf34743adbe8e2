"""Tests for the speed anomaly model: sampling, training, versioning, scoring and rescoring."""

import json
import math
import random
from collections import Counter
from datetime import date

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.feeds import at, june_date, make_message, write_recording
from tests.support import (
    collect_records,
    run_duckdb_query,
    stopped_before_writing,
    collect_sorted_tuples,
)
from vesselflow.functions.clock import day_number, collect_distinct_days
from vesselflow.models.features import SPEED_COLUMNS, training_samples
from vesselflow.models.registry import ModelRegistry, build_training_sets
from vesselflow.plans import scoring
from vesselflow.plans.dashboard import Dashboard
from vesselflow.plans.publishing import TRAJECTORY_PRODUCT
from vesselflow.queries import anomalies, anomalies_sql, dashboard
from vesselflow.queries.replays import published, scored
from vesselflow.session import materialize
from vesselflow.sources.recording import Recording
from vesselflow.storage.definitions import (
    PUBLISH_CONTROL,
    SCORE_CONTROL,
    SPEED_EVALUATIONS,
    SPEED_SCORES,
)
from vesselflow.storage.lake import Lake

# Three consecutive days, plus a later day whose training window includes only the third.
DAYS, FLEET = (1, 2, 3, 17), 400
TELEPORTER, BRIEF = "900000001", "900000002"


def make_traffic_with_outliers() -> list[dict]:
    """Generate messages for vessels sailing north for an hour at about their reported speed, plus two outliers."""
    rng, rows = random.Random(5), []
    for day in DAYS:
        for vessel in range(1, FLEET + 1):
            sog = round(min(rng.gammavariate(4, 2), 40), 1)
            lat_step = sog * rng.uniform(0.8, 1.2) / 60
            for hour in (0, 1):
                rows.append(
                    make_message(
                        f"{vessel:09d}",
                        at(day, hour),
                        day,
                        sog=sog,
                        lat=40 + hour * lat_step,
                    )
                )
        rows += [make_message(BRIEF, at(day, 0, seconds), day) for seconds in (0, 599)]
    return [
        *rows,
        make_message(TELEPORTER, at(3), 3),
        make_message(TELEPORTER, at(3, 0, 600), 3, lat=10.0),
    ]


@pytest.fixture(scope="module")
def steady_dir(tmp_path_factory):
    return write_recording(
        tmp_path_factory.mktemp("steady"), make_traffic_with_outliers()
    )


@pytest.fixture(scope="module")
def scored_lake(spark, steady_dir):
    return scored(Recording(spark, steady_dir))


@pytest.fixture(scope="module")
def scores(scored_lake):
    return collect_records(scored_lake[SPEED_SCORES].read())


def filter_eligible_rows(scores: list[dict], *days: int) -> list[dict]:
    return [
        row
        for row in scores
        if row["event_day"].day in days and row["track_knots"] is not None
    ]


def build_feature_matrix(rows: list[dict]) -> np.ndarray:
    speeds = np.array([[row[name] for name in SPEED_COLUMNS] for row in rows])
    return np.column_stack([speeds[:, 0], np.log1p(speeds[:, 1:])])


def average_path_length(n: int) -> float:
    return (
        2 * (math.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n
        if n > 2
        else max(n - 1, 0)
    )


def reference_isolation_forest_scores(
    training: np.ndarray, features: np.ndarray
) -> np.ndarray:
    """Compute anomaly scores with the Isolation Forest paper's recursive algorithm and an independent RNG."""
    rng = np.random.default_rng(0)

    def compute_path_lengths(
        sample: np.ndarray, points: np.ndarray, depth: int
    ) -> np.ndarray:
        splittable_features = np.flatnonzero(np.ptp(sample, axis=0))
        if depth == 8 or not splittable_features.size:
            return np.full(len(points), depth + average_path_length(len(sample)))
        feature = rng.choice(splittable_features)
        threshold = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
        lengths = np.empty(len(points))
        for op in (np.less, np.greater_equal):
            mask = op(points[:, feature], threshold)
            lengths[mask] = compute_path_lengths(
                sample[op(sample[:, feature], threshold)], points[mask], depth + 1
            )
        return lengths

    samples = (rng.choice(training, 256, replace=False) for _ in range(120))
    mean_path_length = np.mean(
        [compute_path_lengths(sample, features, 0) for sample in samples], axis=0
    )
    return 2 ** (-mean_path_length / average_path_length(256))


def test_training_sample_takes_first_rows_of_each_window_in_hash_order(spark, odd_dir):
    def hash_sort_key(key: tuple[date, str]) -> tuple:
        day_bytes = (key[0] - date(1970, 1, 1)).days.to_bytes(4, "little", signed=True)
        seed = xxhash.xxh64_intdigest(day_bytes, 42)
        return (
            int.from_bytes(xxhash.xxh64_digest(key[1].encode(), seed), signed=True),
            *key,
        )

    vessel_days = collect_sorted_tuples(
        run_duckdb_query(anomalies_sql.SPEED_FEATURES, odd_dir),
        "event_day",
        "mmsi",
        "track_knots",
    )
    sorted_keys = sorted(
        ((day, mmsi) for day, mmsi, knots in vessel_days if knots is not None),
        key=hash_sort_key,
    )
    expected = sorted(
        (scored_day, *key, rank)
        for scored_day in {day for day, *_ in vessel_days}
        for rank, key in enumerate(
            (key for key in sorted_keys if 1 <= (scored_day - key[0]).days <= 14),
            start=1,
        )
    )
    columns = ("scored_day", "event_day", "mmsi", "sample_rank")
    assert (
        collect_sorted_tuples(anomalies.speed_training_sample(spark, odd_dir), *columns)
        == expected
    )
    features_df = anomalies.speed_features(spark, odd_dir)
    small_sample_df = training_samples(
        features_df, collect_distinct_days(features_df), size=5
    )
    assert collect_sorted_tuples(small_sample_df, *columns) == [
        row for row in expected if row[3] <= 5
    ]


def test_scores_have_expected_eval_states_and_model_versions(scores):
    state_counts = Counter((row["event_day"].day, row["eval_state"]) for row in scores)
    assert state_counts == {
        (1, "sin_historial"): FLEET,
        (2, "evaluado"): FLEET,
        (3, "evaluado"): FLEET + 1,
        (17, "evaluado"): FLEET,
        **{(day, "traza_insuficiente"): 1 for day in DAYS},
    }
    for row in scores:
        assert row["is_anomaly"] == (
            row["score"] > 0 if row["eval_state"] == "evaluado" else None
        )
        assert (row["score"] is None) == (row["eval_state"] != "evaluado")
        assert (row["model_version"] is None) == (row["event_day"] == june_date(1))
    assert len({(row["event_day"], row["model_version"]) for row in scores}) == len(
        DAYS
    )


def test_scores_match_reference_isolation_forest(scores):
    training = build_feature_matrix(filter_eligible_rows(scores, 1, 2))
    day_rows = filter_eligible_rows(scores, 3)
    reference_scores = reference_isolation_forest_scores(
        training, np.vstack([training, build_feature_matrix(day_rows)])
    )
    expected = reference_scores[len(training) :] - np.quantile(
        reference_scores[: len(training)], 0.985
    )
    assert [row["score"] for row in day_rows] == pytest.approx(expected, abs=0.1)


def test_alerts_are_rare_ranked_and_include_position_jump(scored_lake, scores):
    flagged = sorted(
        (row for row in filter_eligible_rows(scores, 3) if row["is_anomaly"]),
        key=lambda row: -row["score"],
    )
    alerts = collect_sorted_tuples(
        Dashboard(scored_lake, june_date(3)).alerts(), "alert_rank", "mmsi"
    )
    assert alerts == [(rank, row["mmsi"]) for rank, row in enumerate(flagged, start=1)]
    assert TELEPORTER in {mmsi for _, mmsi in alerts}
    assert (
        0.005
        <= np.mean(
            [row["is_anomaly"] for row in filter_eligible_rows(scores, 2, 3, 17)]
        )
        <= 0.04
    )


def test_trees_sample_from_entire_large_training_window(spark, tmp_path):
    window_df = spark.range(100_000).select(
        F.date_add(F.lit(june_date(1)), (F.col("id") % 5).cast("int")).alias(
            "event_day"
        ),
        F.format_string("%09d", "id").alias("mmsi"),
        *(F.lit(1.0).alias(name) for name in SPEED_COLUMNS),
    )
    sample_df = training_samples(window_df, [june_date(6)]).select(
        "mmsi", "sample_rank"
    )
    # Features are identical except that rows outside the hash sample have a different mean_sog.
    marked_df = window_df.join(sample_df, "mmsi", "left").withColumn(
        "mean_sog", F.isnull("sample_rank").cast("double")
    )

    def train_and_collect_nodes(lake_name: str, df) -> list:
        registry = ModelRegistry(Lake(spark, str(tmp_path / lake_name)))
        registry.train(materialize(df), [june_date(6)])
        return collect_sorted_tuples(
            registry.trees.read(), "node_no", "n_samples", "tree_no", "split_value"
        )

    nodes = train_and_collect_nodes("first", marked_df)
    assert np.mean(
        [n_samples for node_no, n_samples, *_ in nodes if node_no == 3]
    ) == pytest.approx(179, abs=4)
    assert train_and_collect_nodes("again", marked_df.repartition(3)) == nodes


@pytest.mark.usefixtures("many_tasks")
def test_scores_are_independent_of_later_days_and_window_sorting(
    spark, tmp_path, scores
):
    recording_dir = write_recording(
        tmp_path,
        [row for row in reversed(make_traffic_with_outliers()) if row["batch_no"] < 3],
    )
    columns = ("event_day", "mmsi", "score", "model_version")
    expected = {
        tuple(row[name] for name in columns)
        for row in scores
        if row["event_day"] < june_date(3)
    }
    assert (
        set(
            collect_sorted_tuples(
                anomalies.speed_anomaly_scores(spark, recording_dir), *columns
            )
        )
        == expected
    )


def test_kpis_match_stored_scores(spark, steady_dir, scores):
    kpis = sorted(dashboard.dashboard_kpis(spark, steady_dir).collect())
    assert [row.event_day.day for row in kpis] == list(DAYS)
    for day, *metrics in kpis:
        rows = [row for row in scores if row["event_day"] == day]
        anomaly_flags = [
            row["is_anomaly"] for row in rows if row["is_anomaly"] is not None
        ]
        assert metrics == [
            2 * len(rows),
            len(rows),
            len(anomaly_flags),
            sum(anomaly_flags),
        ]


def test_dashboard_alerts_are_rounded_and_include_model_version(
    spark, steady_dir, scores
):
    flagged = {
        (row["event_day"], row["mmsi"]): row for row in scores if row["is_anomaly"]
    }
    alerts = collect_records(dashboard.dashboard_alerts(spark, steady_dir))
    assert len(alerts) == len(flagged) > 0
    for alert in alerts:
        row = flagged[alert["event_day"], alert["mmsi"]]
        assert alert["model_version"] == row["model_version"]
        for name, decimals in {**dict.fromkeys(SPEED_COLUMNS, 2), "score": 5}.items():
            assert (
                alert[name]
                == round(alert[name], decimals)
                == pytest.approx(row[name], abs=0.51 / 10**decimals)
            )


def test_evaluation_query_covers_each_day_with_a_model(spark, steady_dir, scores):
    actual = collect_sorted_tuples(
        anomalies.speed_anomaly_evaluation(spark, steady_dir),
        "event_day",
        "n_evaluated",
        "model_alerts",
    )
    rows_by_day = {
        june_date(day): filter_eligible_rows(scores, day) for day in DAYS[1:]
    }
    assert actual == [
        (day, len(rows), sum(row["is_anomaly"] for row in rows))
        for day, rows in rows_by_day.items()
    ]


def test_evaluation_compares_model_with_baseline(scored_lake, scores):
    scoring.evaluate_days(scored_lake, [june_date(1), june_date(3)])
    (actual,) = collect_records(scored_lake[SPEED_EVALUATIONS].read())
    threshold = np.quantile(
        build_feature_matrix(filter_eligible_rows(scores, 1, 2))[:, 0], 0.99
    )
    day_rows = filter_eligible_rows(scores, 3)
    baseline_alerts = {row["mmsi"] for row in day_rows if row["mean_sog"] > threshold}
    model_alerts = {row["mmsi"] for row in day_rows if row["is_anomaly"]}
    assert actual == {
        "event_day": june_date(3),
        "model_version": day_rows[0]["model_version"],
        "n_total": len(day_rows) + 1,
        "n_evaluated": len(day_rows),
        "coverage": len(day_rows) / (len(day_rows) + 1),
        "baseline_alerts": len(baseline_alerts),
        "model_alerts": len(model_alerts),
        "both_alerts": len(baseline_alerts & model_alerts),
        "alert_rate": len(model_alerts) / len(day_rows),
    }


def test_exported_trees_reproduce_scores(spark, steady_dir, scores):
    exported = anomalies.speed_forest_model(spark, steady_dir).collect()
    nodes = {(node.tree_no, node.node_no): node for node in exported}
    rows = filter_eligible_rows(scores, 17)[:20]
    for row, vector in zip(rows, build_feature_matrix(rows)):
        features = dict(
            zip(["mean_sog", "log1p(track_knots)", "log1p(speed_gap)"], vector)
        )
        path_lengths = []
        for tree_no in range(120):
            node = nodes[tree_no, 1]
            while node.split_feature:
                node = nodes[
                    tree_no,
                    2 * node.node_no
                    + int(features[node.split_feature] > node.split_value),
                ]
            path_lengths.append(node.path_length)
        score = (
            2 ** (-np.mean(path_lengths) / average_path_length(256))
            - node.score_threshold
        )
        assert score == pytest.approx(row["score"])


def test_champion_flags_training_rows_at_contamination_rate(spark, steady_dir, scores):
    actual = anomalies.speed_champion_scoring(spark, steady_dir).collect()
    training_rows = [row for row in actual if row.in_training]
    assert len(actual) == len(filter_eligible_rows(scores, *DAYS))
    assert {row.event_day for row in training_rows} == {june_date(3)}
    assert sum(row.is_anomaly for row in training_rows) == pytest.approx(
        0.015 * len(training_rows), abs=1
    )


def test_no_model_is_trained_with_insufficient_history(spark, odd_dir):
    assert anomalies.speed_champion_scoring(spark, odd_dir).isEmpty()
    assert anomalies.speed_forest_model(spark, odd_dir).isEmpty()
    assert anomalies.speed_model_versions(spark, odd_dir).isEmpty()
    assert anomalies.speed_anomaly_evaluation(spark, odd_dir).isEmpty()
    assert dashboard.dashboard_alerts(spark, odd_dir).isEmpty()


def test_each_day_with_history_has_model_version_and_latest_is_champion(
    spark, steady_dir, scores
):
    versions = sorted(anomalies.speed_model_versions(spark, steady_dir).collect())
    assert [(*row[:4], row.is_champion) for row in versions] == [
        (june_date(2), FLEET, june_date(1), june_date(1), False),
        (june_date(3), 2 * FLEET, june_date(1), june_date(2), False),
        (june_date(17), FLEET + 1, june_date(3), june_date(3), True),
    ]
    assert {row.model_version for row in versions} == {
        row["model_version"] for row in scores
    } - {None}


def test_backfill_reuses_model_version_and_preserves_champion(scored_lake):
    registry = ModelRegistry(scored_lake)
    registry.train(
        scoring.prepare_features(scored_lake, [june_date(2)]), [june_date(2)]
    )
    models = registry.models.read().collect()
    assert sorted(model.cutoff_day for model in models) == [
        june_date(2),
        june_date(3),
        june_date(17),
    ]
    assert {json.loads(model.parameters)["seed"] for model in models} == {42}
    assert registry.champion().cutoff_day == day_number(june_date(17))


def test_fingerprint_depends_on_every_speed_column_but_not_row_order(scored_lake):
    def compute_fingerprint(df) -> str:
        return build_training_sets(df, [june_date(3)])[0].fingerprint

    features_df = scoring.prepare_features(scored_lake, [june_date(3)])
    delta = F.when(F.col("mmsi") == "000000001", 1e-6).otherwise(0)
    fingerprints = {
        compute_fingerprint(features_df.withColumn(name, F.col(name) + delta))
        for name in SPEED_COLUMNS
    }
    assert compute_fingerprint(features_df.repartition(5)) == compute_fingerprint(
        features_df
    )
    assert len(fingerprints - {compute_fingerprint(features_df)}) == len(SPEED_COLUMNS)


def test_late_row_rescores_its_day_and_dependent_training_windows(spark, tmp_path):
    rows = [make_message(event_time=at(day), batch_no=day) for day in (1, 2, 16, 17)]
    recording_dir = write_recording(
        tmp_path, [*rows, make_message(BRIEF, at(2), batch_no=20)]
    )
    actual = anomalies.speed_anomaly_rescore(spark, recording_dir).toArrow()
    assert collect_sorted_tuples(
        actual, "event_day", "window_marks", "rescored", "n_rows"
    ) == [
        (june_date(1), "2023-06-01=1", False, 1),
        (june_date(2), "2023-06-01=1|2023-06-02=20", True, 2),
        (june_date(16), "2023-06-02=20|2023-06-16=16", True, 1),
        (june_date(17), "2023-06-16=16|2023-06-17=17", False, 1),
    ]
    assert [len(revision) for revision in set(actual["revision"].to_pylist())] == [
        64
    ] * 4


def test_days_stay_pending_until_their_revision_is_written(spark, tmp_path):
    lake = published(
        Recording(spark, write_recording(tmp_path, [make_message()])),
        TRAJECTORY_PRODUCT,
    )
    control = lake[PUBLISH_CONTROL]
    control.upsert(
        control.entries(
            [{"event_day": june_date(1), "product": "trajectories", "control_batch": 1}]
        )
    )
    with stopped_before_writing(SCORE_CONTROL):
        scoring.score_changed_days(lake, june_date(1))
    assert scoring.score_changed_days(lake, june_date(1)).days == [
        day_number(june_date(1))
    ]
    assert scoring.score_changed_days(lake, june_date(1)).days == []
    assert lake[SPEED_SCORES].read().count() == 1
    with pytest.raises(ValueError, match="never published"):
        scoring.score_changed_days(lake, june_date(2))
    with pytest.raises(ValueError, match="no trajectories"):
        scoring.score_days(lake, [june_date(2)])
