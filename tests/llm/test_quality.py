"""Test quality statistics against a pure-Python reference and evaluate the boosted trees on held-out labels."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_docs_df,
    sort_rows,
    generate_text,
    load_recorded_rows,
    split_on_whitespace,
)
from tests.support import get_test_data_dir, collect_sorted_tuples
from vesselflow.llm import quality, queries
from vesselflow.llm.boosting import fit_trees

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_base_statistics(doc_id: int | None, text: str | None) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_base_rules_handle_edge_case_rows_without_model(spark):
    repeated_text = f"{generate_text(9, 15)} {generate_text(9, 15)}"
    rows = [
        *EDGE_CASE_ROWS,
        (1, "a\n\n \n \na\na\r\na \n<b> #1 $&|*%\na"),
        (2, generate_text(7, 19)),
        (3, generate_text(7, 20)),
        (4, f"{repeated_text} {generate_text(8, 70)}"),
        (5, f"{repeated_text} {generate_text(8, 69)}"),
    ]
    docs = create_docs_df(spark, rows)
    labels = spark.createDataFrame(
        [(3, 1), (3, 1), (4, None), (None, 0)], "doc_id long, quality int"
    )
    model = quality.train(docs, labels)
    assert model is None
    assert collect_sorted_tuples(
        quality.assess_quality(docs, model), *BASE_COLUMNS
    ) == sort_rows(reference_base_statistics(*row) for row in rows)
    filtered_df = quality.filter_by_quality(docs, model)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_tuples(filtered_df, "doc_id", "text") == sort_rows(
        row for row in rows if not reference_base_statistics(*row)[-1]
    )


def test_query_statistics_match_reference(spark, data_dir):
    result = queries.quality_verdicts(spark, data_dir).toArrow()
    assert collect_sorted_tuples(result, *BASE_COLUMNS) == [
        reference_base_statistics(*row) for row in load_recorded_rows()
    ]
    assert set(collect_sorted_tuples(result, "base_failed", "kept")) == {
        (True, False),
        (False, False),
        (False, True),
    }


def test_model_classifies_held_out_documents(spark):
    docs, labels = (
        queries.read_table(spark, get_test_data_dir("sf0.1"), name)
        for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 2 == 1
    model = quality.train(docs, labels.filter(~is_held_out), training_rows=500)
    predictions_df = (
        quality.assess_quality(docs.filter(is_held_out), model)
        .filter("NOT base_failed")
        .join(labels, "doc_id")
    )
    confusion_matrix = Counter(collect_sorted_tuples(predictions_df, "quality", "kept"))
    assert confusion_matrix[1, True] > 200 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 30 * confusion_matrix[0, True]


def test_monotonic_constraints_hold_with_non_monotonic_labels():
    rng = np.random.default_rng(0)
    features = rng.random((3000, 3))
    labels = (
        features[:, 0] - features[:, 1] + 0.4 * np.sin(12 * features).sum(axis=1) > 0
    )

    def compute_probability_deltas(
        constraints: list[int], feature_index: int
    ) -> np.ndarray:
        model = fit_trees(
            features,
            labels.astype(float),
            np.ones(3000),
            constraints,
            n_trees=20,
            depth=4,
        )
        feature_grid = np.repeat(features[:50], 100, axis=0)
        feature_grid[:, feature_index] = np.tile(np.linspace(0, 1, 100), 50)
        return np.diff(model.probability(feature_grid).reshape(50, 100))

    assert compute_probability_deltas([0, 0, 0], 0).min() < -0.01
    assert (
        compute_probability_deltas([1, -1, 0], 0).min()
        >= 0
        < compute_probability_deltas([1, -1, 0], 0).max()
    )
    assert (
        compute_probability_deltas([1, -1, 0], 1).min()
        < 0
        >= compute_probability_deltas([1, -1, 0], 1).max()
    )


def test_empty_table(spark):
    docs = create_docs_df(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.assess_quality(docs, quality.train(docs, labels)).count() == 0
