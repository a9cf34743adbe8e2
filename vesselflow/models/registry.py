"""Speed anomaly model registry. One version is trained per training set and stored in tables."""

import hashlib
import json
from collections.abc import Iterable, Sequence
from itertools import accumulate, batched
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vesselflow.functions.clock import Day, collect_with_day_numbers, day_number
from vesselflow.models import features, forest
from vesselflow.models.features import (
    BASELINE_QUANTILE,
    MIN_TRAINING_ROWS,
    SPEED_COLUMNS,
    is_eligible,
    explode_scored_days,
    training_window,
)
from vesselflow.models.forest import Forests, sample_row_indices, train_forests
from vesselflow.operators.ranking import ranked_percentile, with_rank
from vesselflow.operators.tracks import VESSEL_DAY_KEY
from vesselflow.session import materialize, create_local_df
from vesselflow.storage.definitions import SPEED_CHAMPIONS, SPEED_MODELS, SPEED_TREES
from vesselflow.storage.lake import Lake

# A row is flagged as an anomaly if it scores above this quantile of its model's training scores.
THRESHOLD_QUANTILE = 0.985

# Limits the broadcast size: this many forests take at most 64 MB.
MODELS_PER_PASS = 32

# All settings that affect training. Changing any of them retrains and rescores all days.
MODEL_CONFIG = json.dumps(
    {
        "algorithm": "isolation forest",
        "n_trees": forest.N_TREES,
        "rows_per_tree": forest.ROWS_PER_TREE,
        "seed": forest.SEED,
        "normal_share": THRESHOLD_QUANTILE,
        "features": features.MODEL_INPUTS,
        "window_days": features.WINDOW_DAYS,
        "min_training_rows": MIN_TRAINING_ROWS,
    },
    sort_keys=True,
)


class TrainingSet(NamedTuple):
    """Metadata for eligible vessel-days before a cutoff. ``day_sizes`` holds daily row counts in date order."""

    cutoff_day: int
    day_sizes: dict[int, int]
    fingerprint: str

    @property
    def train_rows(self) -> int:
        return sum(self.day_sizes.values())

    @property
    def model_version(self) -> str:
        return f"forest-{self.fingerprint[:16]}"


def build_training_sets(
    features_df: DataFrame, days: Iterable[Day]
) -> list[TrainingSet]:
    """Build a training set for each of ``days`` with enough history, in date order.

    Each day's rows are hashed into an order-independent 256-bit digest, so fingerprinting is a
    plain aggregation that collects only one row per day to the driver.
    """
    hash_aggs = [
        F.bit_xor(F.xxhash64(F.lit(salt), *VESSEL_DAY_KEY, *SPEED_COLUMNS))
        for salt in range(4)
    ]
    per_day = (
        features_df.filter(is_eligible())
        .groupBy("event_day")
        .agg(F.count("*").alias("n"), *hash_aggs)
    )
    digests = {row.event_day: row for row in collect_with_day_numbers(per_day)}
    datasets = []
    for day in sorted(map(day_number, days)):
        window = [
            digests[train_day]
            for train_day in training_window(day)
            if train_day in digests
        ]
        if sum(row.n for row in window) >= MIN_TRAINING_ROWS:
            fingerprint = hashlib.sha256(
                json.dumps([MODEL_CONFIG, window]).encode()
            ).hexdigest()
            datasets.append(
                TrainingSet(day, {row.event_day: row.n for row in window}, fingerprint)
            )
    return datasets


def model_version_for_day(day_column: str, datasets: Sequence[TrainingSet]) -> Column:
    """Look up the model version for ``day_column``, returning null for days without a model."""
    map_entries = ", ".join(
        f"{dataset.cutoff_day}, '{dataset.model_version}'" for dataset in datasets
    )
    return F.expr(
        f"map({map_entries})[unix_date({day_column})]"
        if datasets
        else "CAST(NULL AS STRING)"
    )


def sample_training_rows(
    eligible_df: DataFrame, datasets: Sequence[TrainingSet]
) -> DataFrame:
    """Return each training set's sampled rows, with ``model_version`` and their ``row_no`` in the set.

    Training set sizes are known, so indices are sampled first and then joined to each day's ranked
    rows. At most 120 * 256 indices are sampled per set, which bounds the broadcast size.
    """
    samples = []
    for dataset in datasets:
        indices = np.unique(sample_row_indices(dataset.train_rows))
        offsets = list(accumulate(dataset.day_sizes.values(), initial=0))
        for day, offset, day_indices in zip(
            dataset.day_sizes,
            offsets,
            np.split(indices, np.searchsorted(indices, offsets[1:])),
        ):
            samples.append(
                {
                    "model_version": dataset.model_version,
                    "event_day": day,
                    "start": offset,
                    "row_no": day_indices,
                }
            )
    schema = StructType.fromDDL(
        "model_version string, event_day date, start long, row_no array<long>"
    )
    sample_keys = create_local_df(eligible_df.sparkSession, samples, schema).withColumn(
        "row_no", F.explode("row_no")
    )
    sample_keys = sample_keys.withColumn("rank", F.col("row_no") - F.col("start") + 1)
    return with_rank(eligible_df, ["event_day"], ["mmsi"]).join(
        F.broadcast(sample_keys), ["event_day", "rank"]
    )


def _compute_thresholds(
    training_df: DataFrame, score: Column
) -> dict[tuple[int, str], float]:
    """Compute exact score and speed percentiles over all training rows, keyed by (cutoff day, measure)."""
    measures = training_df.select(
        "scored_day", *VESSEL_DAY_KEY, score.alias("score"), "mean_sog"
    )
    unpivoted_df = materialize(measures).unpivot(
        ["scored_day", *VESSEL_DAY_KEY], None, "measure", "value"
    )
    score_threshold, baseline_sog = (
        ranked_percentile("value", q) for q in (THRESHOLD_QUANTILE, BASELINE_QUANTILE)
    )
    thresholds = (
        with_rank(unpivoted_df, ["scored_day", "measure"], ["value", *VESSEL_DAY_KEY])
        .groupBy("scored_day", "measure")
        .agg(
            F.when(F.col("measure") == "score", score_threshold).otherwise(baseline_sog)
        )
    )
    return {
        (day, measure): threshold
        for day, measure, threshold in collect_with_day_numbers(thresholds)
    }


class ModelRegistry:
    """Manages training, promotion and scoring for the models stored in a lake."""

    def __init__(self, lake: Lake):
        self.spark = lake.spark
        self.models = lake[SPEED_MODELS]
        self.trees = lake[SPEED_TREES]
        self.champions = lake[SPEED_CHAMPIONS]
        self._loaded: Forests | None = None

    def train(self, features_df: DataFrame, days: Iterable[Day]) -> list[TrainingSet]:
        """Train any missing models for ``days`` with enough history, and update the champion.

        If a training set's fingerprint is already registered, the stored version is reused.
        """
        datasets = build_training_sets(features_df, days)
        if not datasets:
            return datasets
        stored_df = self.models.read().filter(
            F.col("fingerprint").isin([dataset.fingerprint for dataset in datasets])
        )
        registered = {
            row.fingerprint for row in stored_df.select("fingerprint").collect()
        }
        pending = {
            dataset.fingerprint: dataset
            for dataset in reversed(datasets)
            if dataset.fingerprint not in registered
        }
        for batch in batched(pending.values(), MODELS_PER_PASS):
            self._fit(features_df, batch)
        self._promote(datasets[-1])
        return datasets

    def champion(self) -> Row | None:
        """Return the latest promotion, if any, with its ``model_version`` and ``cutoff_day``."""
        latest = self.champions.read().orderBy(F.desc("promotion_no")).limit(1)
        return next(iter(collect_with_day_numbers(latest)), None)

    def score(self, features_df: DataFrame, versions: Iterable[str]) -> DataFrame:
        """Score eligible rows with their stored ``model_version``, which must be in ``versions``.

        Adds ``score`` (the anomaly score minus the model's threshold) and ``is_anomaly``.
        """
        forests = self._load(versions)
        thresholds = self.models.read().select("model_version", "score_threshold")
        return (
            features_df.withColumn("score", forests.anomaly_score())
            .join(thresholds, "model_version", "left")
            .withColumn("score", F.col("score") - F.col("score_threshold"))
            .withColumn("is_anomaly", F.col("score") > 0)
            .drop("score_threshold")
        )

    def export(self, version: str) -> DataFrame:
        """Export a model as a self-contained table of nodes, with the threshold on every row."""
        model = self.models.read().filter(F.col("model_version") == version)
        return (
            self.trees.read()
            .filter(F.col("model_version") == version)
            .join(model, "model_version")
            .select(
                "model_version",
                "cutoff_day",
                "tree_no",
                "node_no",
                "n_samples",
                F.get(F.lit(list(features.MODEL_INPUTS)), "feature_no").alias(
                    "split_feature"
                ),
                "split_value",
                "path_length",
                "score_threshold",
            )
        )

    def _load(self, versions: Iterable[str]) -> Forests:
        """Load and broadcast stored forests, reusing the last broadcast if the versions match."""
        versions = sorted(set(versions))
        if len(versions) > MODELS_PER_PASS:
            raise ValueError(
                f"at most {MODELS_PER_PASS} models can be applied in one pass"
            )
        if self._loaded is None or self._loaded.versions != versions:
            if self._loaded:
                self._loaded.release()
            self._loaded = Forests(self.trees.read(), versions)
        return self._loaded

    def _fit(self, features_df: DataFrame, datasets: Sequence[TrainingSet]) -> None:
        """Train and register models, using each full training window for tree sampling and thresholds."""
        eligible_df = features_df.filter(is_eligible())
        train_sizes = {
            dataset.model_version: dataset.train_rows for dataset in datasets
        }
        self.trees.upsert(
            train_forests(sample_training_rows(eligible_df, datasets), train_sizes)
        )
        training_df = explode_scored_days(
            eligible_df, [dataset.cutoff_day for dataset in datasets]
        )
        versioned_df = training_df.withColumn(
            "model_version", model_version_for_day("scored_day", datasets)
        )
        thresholds = _compute_thresholds(
            versioned_df, self._load(train_sizes).anomaly_score()
        )
        entries = [
            {
                "model_version": dataset.model_version,
                "fingerprint": dataset.fingerprint,
                "cutoff_day": dataset.cutoff_day,
                "parameters": MODEL_CONFIG,
                "train_rows": dataset.train_rows,
                "train_first_day": min(dataset.day_sizes),
                "train_last_day": max(dataset.day_sizes),
                "score_threshold": thresholds[dataset.cutoff_day, "score"],
                "baseline_sog": thresholds[dataset.cutoff_day, "mean_sog"],
            }
            for dataset in datasets
        ]
        self.models.append(self.models.entries(entries))

    def _promote(self, candidate: TrainingSet) -> None:
        """Promote the candidate to champion. A backfill never replaces a model with a later cutoff."""
        current = self.champion()
        if current and current.cutoff_day > candidate.cutoff_day:
            return
        entry = {
            "model_version": candidate.model_version,
            "cutoff_day": candidate.cutoff_day,
        }
        if current is None or any(
            current[name] != value for name, value in entry.items()
        ):
            promotion_no = current.promotion_no + 1 if current else 1
            self.champions.append(
                self.champions.entries([{**entry, "promotion_no": promotion_no}])
            )
