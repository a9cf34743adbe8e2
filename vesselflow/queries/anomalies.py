"""Speed anomaly queries: features, training, model versions, scoring and evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vesselflow.functions.clock import day_literal, collect_distinct_days
from vesselflow.models import features
from vesselflow.models.registry import ModelRegistry, model_version_for_day
from vesselflow.operators.tracks import VESSEL_DAY_KEY, trajectories
from vesselflow.plans import audit, publishing, scoring
from vesselflow.plans.publishing import TRAJECTORY_PRODUCT
from vesselflow.queries.replays import (
    get_positions_before_and_after_latest_batch,
    published,
    scored,
)
from vesselflow.session import materialize
from vesselflow.sources.recording import Recording
from vesselflow.sources.replay import backlog_and_newest, to_raw_messages
from vesselflow.storage.definitions import (
    ACCEPTED,
    SCORE_CONTROL,
    SPEED_EVALUATIONS,
    SPEED_SCORES,
    TRAJECTORIES,
)
from vesselflow.storage.lake import Lake
from vesselflow.streaming.gate import QualityGate


def speed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reported speed, track-derived speed and their difference per vessel-day."""
    return features.speed_features(trajectories(Recording(spark, data_dir).positions()))


def speed_training_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of at most 30,000 vessel-days from each day's training window."""
    features_df = materialize(speed_features(spark, data_dir))
    return features.training_samples(
        features_df, collect_distinct_days(features_df)
    ).select("scored_day", *VESSEL_DAY_KEY, "sample_rank")


def speed_baseline_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return baseline alerts: vessel-days above the 99th percentile speed of the previous two weeks."""
    return features.baseline_alerts(materialize(speed_features(spark, data_dir)))


def speed_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every vessel-day with a forest trained on the previous 14 days."""
    scores = scored(Recording(spark, data_dir))[SPEED_SCORES].read()
    return scores.select(
        *VESSEL_DAY_KEY,
        "n_positions",
        "eval_state",
        "score",
        "is_anomaly",
        "model_version",
    )


def speed_anomaly_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coverage, alert rate and agreement with the baseline for each day that has a model."""
    lake = scored(Recording(spark, data_dir))
    scoring.evaluate_days(lake, lake[SPEED_SCORES].days())
    columns = [field.name for field in SPEED_EVALUATIONS.columns]
    return lake[SPEED_EVALUATIONS].read().select(*columns).drop("model_version")


def speed_anomaly_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's revision and whether the latest batch caused it to be rescored."""
    lake = Lake.scratch(spark)
    last_result = scoring.ScoringResult("", [])
    for positions in get_positions_before_and_after_latest_batch(
        Recording(spark, data_dir)
    ):
        source = publishing.external_position_source(positions)
        if (job_day := publishing.latest_day(source)) is not None:
            publishing.publish_job_day(lake, source, job_day, TRAJECTORY_PRODUCT)
            last_result = scoring.score_changed_days(lake, job_day)
    row_counts = (
        lake[SPEED_SCORES].read().groupBy("event_day").agg(F.count("*").alias("n_rows"))
    )
    rescored = (F.col("scoring_id") == last_result.scoring_id).alias("rescored")
    control_df = (
        lake[SCORE_CONTROL]
        .read()
        .select("event_day", "window_marks", "revision", rescored)
    )
    return control_df.join(row_counts, "event_day")


def speed_score_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the stored scores after the latest batch is accepted but before it is scored."""
    lake, (backlog, latest_batch) = Lake.scratch(spark), backlog_and_newest(
        to_raw_messages(Recording(spark, data_dir).messages)
    )
    QualityGate(lake).admit(backlog, run_no=0)
    publishing.publish_history(lake, lake[ACCEPTED].read(), TRAJECTORY_PRODUCT)
    scoring.score_days(lake, lake[TRAJECTORIES].days())
    QualityGate(lake).admit(latest_batch, run_no=1)
    return audit.check_scores(lake)


def speed_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's model version after training all days and then backfilling the earliest."""
    lake = published(Recording(spark, data_dir), TRAJECTORY_PRODUCT)
    registry = ModelRegistry(lake)
    days = lake[TRAJECTORIES].days()
    features_df = scoring.prepare_features(lake, days)
    training_sets = registry.train(features_df, days)
    registry.train(
        features_df, [training_set.cutoff_day for training_set in training_sets[:1]]
    )
    champion = registry.champion()
    is_champion = F.col("event_day") == day_literal(champion and champion.cutoff_day)
    return (
        features_df.select("event_day")
        .distinct()
        .withColumn("model_version", model_version_for_day("event_day", training_sets))
        .join(registry.models.read(), "model_version")
        .select(
            "event_day",
            "train_rows",
            "train_first_day",
            "train_last_day",
            "fingerprint",
            "model_version",
            is_champion.alias("is_champion"),
        )
    )


def _lake_with_latest_model(spark: SparkSession, data_dir: str) -> Lake:
    lake = published(Recording(spark, data_dir), TRAJECTORY_PRODUCT)
    cutoff_days = lake[TRAJECTORIES].days()[-1:]
    ModelRegistry(lake).train(scoring.prepare_features(lake, cutoff_days), cutoff_days)
    return lake


def speed_champion_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the full history with the latest day's model, so scores are comparable across days."""
    return scoring.score_with_champion(_lake_with_latest_model(spark, data_dir))


def speed_forest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the latest day's forest as a table of nodes, with its alert threshold."""
    registry = ModelRegistry(_lake_with_latest_model(spark, data_dir))
    champion = registry.champion()
    return registry.export(champion.model_version if champion else "")
