"""Score published trajectories for speed anomalies and rescore days affected by late data."""

import logging
import uuid
from collections.abc import Iterable, Sequence
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vesselflow.functions.clock import (
    Day,
    collect_with_day_numbers,
    day_number,
    day_text,
    collect_distinct_days,
    is_in_days,
)
from vesselflow.models.features import (
    WINDOW_DAYS,
    is_eligible,
    speed_features,
    training_window,
)
from vesselflow.models.registry import (
    MODELS_PER_PASS,
    MODEL_CONFIG,
    ModelRegistry,
    TrainingSet,
    model_version_for_day,
)
from vesselflow.plans.publishing import trajectory_watermarks
from vesselflow.session import materialize
from vesselflow.storage.definitions import (
    SCORE_CONTROL,
    SPEED_EVALUATIONS,
    SPEED_MODELS,
    SPEED_SCORES,
    TRAJECTORIES,
)
from vesselflow.storage.lake import Lake

log = logging.getLogger(__name__)

# Evaluation states of a vessel-day: scored, no model for its day yet, or track too short to score.
EVALUATED = "evaluado"
NO_HISTORY = "sin_historial"
SHORT_TRACK = "traza_insuficiente"


class ScoringResult(NamedTuple):
    """The ID of a scoring run and the days it wrote."""

    scoring_id: str
    days: list[int]


def prepare_features(lake: Lake, days: Iterable[Day]) -> DataFrame:
    """Materialize the features for ``days`` and their training windows for reuse downstream."""
    required_days = {
        required_day
        for day in days
        for required_day in (day_number(day), *training_window(day))
    }
    return materialize(speed_features(lake[TRAJECTORIES].read(required_days)))


def score_days(lake: Lake, days: Iterable[Day]) -> None:
    """Overwrite the scores for ``days``, scoring each with a model trained on the preceding days."""
    registry = ModelRegistry(lake)
    for batch_days in batched(sorted(map(day_number, days)), MODELS_PER_PASS):
        features = prepare_features(lake, batch_days)
        if missing_days := sorted(
            set(batch_days) - set(collect_distinct_days(features))
        ):
            raise ValueError(
                f"no trajectories on {day_text(missing_days[0])}: publish that day first"
            )
        training_sets = registry.train(features, batch_days)
        scores = _score_features(
            features.filter(is_in_days(batch_days)), training_sets, registry
        )
        lake[SPEED_SCORES].replace_days(scores, batch_days)


def _score_features(
    features: DataFrame, training_sets: Sequence[TrainingSet], registry: ModelRegistry
) -> DataFrame:
    eval_state = (
        F.when(~is_eligible(), SHORT_TRACK)
        .when(F.col("model_version").isNull(), NO_HISTORY)
        .otherwise(EVALUATED)
    )
    versioned = features.withColumn(
        "model_version", model_version_for_day("event_day", training_sets)
    )
    vessel_days = versioned.withColumn("eval_state", eval_state)
    unscored = vessel_days.filter(F.col("eval_state") != EVALUATED).withColumns(
        {"score": F.lit(None).cast("double"), "is_anomaly": F.lit(None).cast("boolean")}
    )
    if not training_sets:
        return unscored
    versions = [training_set.model_version for training_set in training_sets]
    return registry.score(
        vessel_days.filter(F.col("eval_state") == EVALUATED), versions
    ).unionByName(unscored)


def evaluate_days(lake: Lake, days: Sequence[Day]) -> None:
    """Write coverage and the model and speed-threshold baseline alert counts for ``days``."""
    baselines = lake[SPEED_MODELS].read().select("model_version", "baseline_sog")
    is_evaluated = F.col("eval_state") == EVALUATED
    is_baseline_alert = is_evaluated & (F.col("mean_sog") > F.col("baseline_sog"))
    evaluations = (
        lake[SPEED_SCORES]
        .read(days)
        .join(baselines, "model_version")
        .groupBy("event_day", "model_version")
        .agg(
            F.count("*").alias("n_total"),
            F.count_if(is_evaluated).alias("n_evaluated"),
            F.count_if(is_baseline_alert).alias("baseline_alerts"),
            F.count_if("is_anomaly").alias("model_alerts"),
            F.count_if(is_baseline_alert & F.col("is_anomaly")).alias("both_alerts"),
        )
        .withColumn("coverage", F.col("n_evaluated") / F.col("n_total"))
        .withColumn(
            "alert_rate", F.col("model_alerts") / F.greatest("n_evaluated", F.lit(1))
        )
    )
    lake[SPEED_EVALUATIONS].replace_days(evaluations, days)


def compute_revisions(publish_control: DataFrame) -> DataFrame:
    """Hash each published day's scoring inputs: model config, and day and training window watermarks."""
    watermark = F.concat_ws("+", "control_batch", F.nullif("readmitted_rows", F.lit(0)))
    day_watermark = F.concat_ws("=", "event_day", watermark)
    dependent_days = F.sequence("event_day", F.date_add("event_day", WINDOW_DAYS))
    return (
        publish_control.withColumn("scored_day", F.explode(dependent_days))
        .groupBy("scored_day")
        .agg(
            F.max("event_day").alias("event_day"),
            F.concat_ws("|", F.sort_array(F.collect_list(day_watermark))).alias(
                "window_marks"
            ),
        )
        .filter(F.col("event_day") == F.col("scored_day"))
        .drop("scored_day")
        .withColumn(
            "revision", F.sha2(F.concat(F.lit(MODEL_CONFIG), "window_marks"), 256)
        )
    )


def score_changed_days(lake: Lake, job_day: Day) -> ScoringResult:
    """Score every published day whose current revision has not been scored yet.

    Revisions are written after their scores, so a restart resumes with the pending days.
    """
    control_table = lake[SCORE_CONTROL]
    current_revisions = compute_revisions(trajectory_watermarks(lake))
    pending = collect_with_day_numbers(
        current_revisions.join(control_table.read(), ["event_day", "revision"], "anti")
    )
    result = ScoringResult(uuid.uuid4().hex, sorted(row.event_day for row in pending))
    for batch in batched(sorted(pending), MODELS_PER_PASS):
        days = [row.event_day for row in batch]
        score_days(lake, days)
        evaluate_days(lake, days)
        control_table.upsert(
            control_table.entries(
                {**row.asDict(), "scoring_id": result.scoring_id} for row in batch
            )
        )
    if not control_table.days([job_day]):
        raise ValueError(f"{day_text(job_day)} was never published")
    log.info("scored %d days", len(pending))
    return result


def score_with_champion(lake: Lake) -> DataFrame:
    """Score every eligible vessel-day with the champion model, so scores are comparable across days."""
    registry = ModelRegistry(lake)
    champion = registry.champion()
    if champion is None:
        schema = "event_day date, mmsi string, in_training boolean, score double, is_anomaly boolean"
        return lake.spark.createDataFrame([], schema)
    features = speed_features(lake[TRAJECTORIES].read()).filter(is_eligible())
    version = champion.model_version
    scored = registry.score(
        features.withColumn("model_version", F.lit(version)), [version]
    )
    in_training = is_in_days(training_window(champion.cutoff_day))
    return scored.select(
        "event_day", "mmsi", in_training.alias("in_training"), "score", "is_anomaly"
    )
