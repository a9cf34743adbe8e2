"""Quality filtering: fixed base rules, then gradient-boosted trees over document statistics.

Statistics and scores are computed in one pass over the texts, without a shuffle.
"""

import string
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vesselflow.llm.boosting import BoostedTrees, fit_trees
from vesselflow.llm.frames import doc_id, stratified_sample
from vesselflow.llm.words import (
    TokenizedTexts,
    interval_mask,
    mix64,
    apply_text_udf,
    range_hashes,
    run_start_mask,
    to_utf8_bytes,
    window_hashes,
)

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
MIN_SCORE = 0.5

# Maximum number of training documents per class.
TRAINING_ROWS = 20_000

# Byte values counted by each character statistic.
BYTE_CLASSES = {
    "word_chars": bytes(
        byte for byte in range(256) if byte not in b" \t\n\v\f\r" and byte >> 6 != 2
    ),
    "n_symbols": b"#*$%&|<>",
    "n_punctuation": string.punctuation.encode(),
    "n_upper": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
}

STATISTICS = (
    "n_words",
    *BYTE_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
    "n_stutters",
)

# Ratio features, as (numerator, denominator, monotonic constraint on the score).
FEATURES = (
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
    ("n_digits", "word_chars", 0),
    ("n_punctuation", "word_chars", 0),
    ("n_distinct_words", "n_words", 0),
    ("n_upper", "word_chars", -1),
    ("n_symbols", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_stutters", "n_words", -1),
)


def train(
    docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS
) -> BoostedTrees | None:
    """Train a classifier for ``labels.quality`` (1: good) on up to ``training_rows`` documents per class.

    Feature vectors, not texts, are collected to the driver. Returns None unless the sample
    contains both classes.
    """

    def featurize(texts: pa.Array) -> pa.Array:
        flat_features = pa.array(_compute_features(_compute_statistics(texts)).ravel())
        return pa.FixedSizeListArray.from_arrays(flat_features, len(FEATURES)).cast(
            pa.list_(pa.float64())
        )

    sample = stratified_sample(docs, labels, "quality", training_rows)
    table = (
        sample.withColumn("features", apply_text_udf(featurize, "array<double>"))
        .drop("text")
        .toArrow()
    )
    table = table.sort_by("doc_id")
    targets = table["label"].to_numpy()
    if len(set(targets)) < 2:
        return None
    features = np.stack(table["features"].to_numpy())
    return fit_trees(
        features,
        targets,
        table["weight"].to_numpy(),
        [constraint for _, _, constraint in FEATURES],
    )


def assess_quality(docs: DataFrame, model: BoostedTrees | None) -> DataFrame:
    """Return ``doc_id``, ``STATISTICS``, ``score``, ``base_failed`` and ``kept`` for each row.

    The base rules reject a text with under 20 words, including null and empty texts, or with over
    30% of its words in repeated 8-word windows. Other texts are kept if they score at least 0.5;
    without a model, every score is 1. Duplicate lines and windows are detected by 64-bit hashes.
    """
    return docs.select(doc_id(), _assessment_column(model).alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def filter_by_quality(docs: DataFrame, model: BoostedTrees | None) -> DataFrame:
    """Return the rows of ``docs`` that pass ``assess_quality``, unchanged."""
    assessed = docs.select(
        F.struct("*").alias("row"), _assessment_column(model).alias("verdict")
    )
    return assessed.filter("verdict.kept").select("row.*")


def _assessment_column(model: BoostedTrees | None) -> Column:
    stats_schema = ", ".join(f"{name} long" for name in STATISTICS)
    return apply_text_udf(
        partial(_assess_batch, model),
        f"{stats_schema}, score double, base_failed boolean, kept boolean",
    )


def _assess_batch(model: BoostedTrees | None, texts: pa.Array) -> pa.Array:
    counts = _compute_statistics(texts)
    n_words = counts["n_words"]
    failed = (n_words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )
    score = (
        model.probability(_compute_features(counts)) if model else np.ones(len(texts))
    )
    assessment = {
        "score": score,
        "base_failed": failed,
        "kept": ~failed & (score >= MIN_SCORE),
    }
    return pa.record_batch(
        {name: counts[name] for name in STATISTICS} | assessment
    ).to_struct_array()


def _compute_features(counts: dict[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [counts[num] / np.maximum(counts[denom], 1) for num, denom, _ in FEATURES]
    )


def _compute_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    encoded = to_utf8_bytes(texts)
    words = TokenizedTexts(encoded)
    count_per_text = partial(np.bincount, minlength=len(texts))
    histograms = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in encoded]
    )
    counts = {
        name: histograms[:, list(byte_values)].sum(axis=1)
        for name, byte_values in BYTE_CLASSES.items()
    }

    # Salt each hash with its text index so that one sort finds the duplicates within every text.
    salts = mix64(np.arange(len(texts), dtype=np.uint64))
    hashes = words.hashes() + salts[words.owner]
    windows = words.windows(REPEAT_WINDOW)
    order, is_group_start = _group_by_hash(
        window_hashes(hashes, REPEAT_WINDOW)[windows]
    )
    repeat_starts = windows[order[~(is_group_start & np.roll(is_group_start, -1))]]
    in_repeat = interval_mask(repeat_starts, repeat_starts + REPEAT_WINDOW, len(hashes))
    counts["n_repeat_words"] = count_per_text(words.owner[in_repeat])
    order, is_group_start = _group_by_hash(hashes)
    counts["n_distinct_words"] = count_per_text(words.owner[order[is_group_start]])
    counts["n_stutters"] = count_per_text(words.owner[~run_start_mask(hashes)])

    ends = np.flatnonzero(words.data == ord("\n"))
    starts = np.concatenate([[0], ends[:-1] + 1])
    has_word = np.searchsorted(words.starts, starts) < np.searchsorted(
        words.starts, ends
    )
    starts, ends = starts[has_word], ends[has_word]
    text_idx = np.searchsorted(words.offsets, starts, side="right") - 1
    order, is_group_start = _group_by_hash(
        range_hashes(words.data, starts, ends) + salts[text_idx]
    )
    counts["n_dup_lines"] = count_per_text(text_idx[order[~is_group_start]])
    return counts | {"n_words": words.counts, "n_lines": count_per_text(text_idx)}


def _group_by_hash(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort ``hashes`` and a mask of where each group starts in that order."""
    order = np.argsort(hashes)
    return order, run_start_mask(hashes[order])
