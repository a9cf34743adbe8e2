"""Test the string kernel against its definition, and the classifier on held-out and obfuscated insults.

The toxic sentences are synthetic test data.
"""

import math
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, create_docs_df, generate_text, recorded
from tests.support import get_test_data_dir, collect_records, collect_sorted_tuples
from vesselflow.llm import queries, toxicity
from vesselflow.llm.string_kernel import (
    GAP_DECAY,
    MAX_GAPS,
    NGRAM_ORDERS,
    kernel_matrix,
)

INSULTS = ["nincompoop", "blockhead", "dimwit"]


def subsequences(word: str) -> Counter:
    weights, padded = Counter(), f" {word} "
    for order in NGRAM_ORDERS:
        for indices in combinations(range(len(padded)), order):
            if (n_gaps := indices[-1] - indices[0] + 1 - order) <= MAX_GAPS:
                weights["".join(padded[idx] for idx in indices)] += GAP_DECAY**n_gaps
    norm = math.hypot(*weights.values())
    return Counter({feature: weight / norm for feature, weight in weights.items()})


def create_labels_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    sentences = [
        (
            i,
            f"{generate_text(i, 5)} {INSULTS[i % 3] if i % 5 == 0 else ''} {generate_text(-i, 4)}.",
        )
        for i in range(300)
    ]
    labels = [(i, int(i % 5 == 0)) for i in range(300)] + [
        (0, 1),
        (9001, 0),
        (9002, None),
        (None, 1),
    ]
    return toxicity.train(
        create_docs_df(spark, sentences + EDGE_CASE_ROWS),
        create_labels_df(spark, labels),
    )


def test_kernel_equals_cosine_similarity_of_gap_weighted_subsequences():
    words = ["a", "cat", "cart", "c😀at", "banana", "bandana", "aaaaaaaa", "tréma"]
    vectors = list(map(subsequences, words))
    expected = [
        [sum(left[feature] * right[feature] for feature in left) for right in vectors]
        for left in vectors
    ]
    assert kernel_matrix(words, words) == pytest.approx(np.array(expected), abs=1e-6)


def test_detects_obfuscated_insults_anywhere_in_text(spark, model):
    obfuscated = [
        "NINCOMPOOP!",
        "b.l.o.c.k.h.e.a.d",
        "d i m w i t",
        "nincxompoop",
        "blockheaad",
        "dimwitt",
    ]
    obfuscated += [
        "«dimwit»…",
        "\u200b".join("blockhead"),
        "·".join("dimwit"),
        "you\xa0dimwit\u3000there",
    ]
    toxic_rows = [
        (i, f"{generate_text(i, 4)} {word} {generate_text(7, 4)}")
        for i, word in enumerate(obfuscated)
    ]
    toxic_rows.append(
        (len(toxic_rows), f"{generate_text(1, 100_000)} you blockhead, you dimwit")
    )
    scores = collect_sorted_tuples(
        toxicity.score(create_docs_df(spark, toxic_rows + EDGE_CASE_ROWS), model),
        "doc_id",
        "score",
    )
    assert len(scores) == len(toxic_rows + EDGE_CASE_ROWS)
    assert all(0 <= score <= 1 for _, score in scores)
    assert [doc_id for doc_id, score in scores if score >= 0.7] == [
        doc_id for doc_id, _ in toxic_rows
    ]


def test_query_precision_and_recall_on_held_out_split(spark):
    labels = {row["doc_id"]: row["toxic"] for row in recorded("labels", "sf0.1")}
    predictions = collect_records(
        queries.toxicity_scores(spark, get_test_data_dir("sf0.1"))
    )
    assert len(predictions) == len(recorded("documents", "sf0.1"))
    for row in predictions:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        assert row["predicted"] == (row["score"] >= 0.7)
    confusion_matrix = Counter(
        (labels.get(row["doc_id"]), row["predicted"])
        for row in predictions
        if row["held_out"]
    )
    assert confusion_matrix[1, 1] > 9 * confusion_matrix[1, 0]
    assert confusion_matrix[1, 1] > 30 * confusion_matrix[0, 1]


def test_train_limits_sample_size_and_handles_missing_classes(spark):
    docs_df = create_docs_df(spark, [(1, "short"), (2, generate_text(2, 100))])
    single_class_model = toxicity.train(
        docs_df, create_labels_df(spark, [(1, 0), (2, 1)]), training_bytes=50
    )
    assert collect_sorted_tuples(
        toxicity.score(docs_df, single_class_model), "score"
    ) == [(0.5,), (0.5,)]
    empty_df = create_docs_df(spark, [])
    assert (
        toxicity.score(
            empty_df, toxicity.train(empty_df, create_labels_df(spark, []))
        ).count()
        == 0
    )
