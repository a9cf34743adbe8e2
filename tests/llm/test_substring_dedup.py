"""Test the FM-index and substring deduplication against pure Python reference searches."""

import hashlib
import random

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_docs_df,
    sort_rows,
    generate_text,
    load_recorded_rows,
    split_on_whitespace,
)
from tests.support import (
    assert_same_rows,
    get_test_data_dir,
    collect_records,
    run_duckdb_query,
    collect_sorted_tuples,
)
from vesselflow.llm import queries, queries_sql
from vesselflow.llm.fm_index import FMIndex
from vesselflow.llm.substring_dedup import remove_duplicate_substrings


def reference_substring_dedup(rows, window: int) -> list[tuple]:
    tokenized_docs = [(doc_id, split_on_whitespace(text)) for doc_id, text in rows]
    first_doc_by_ngram = {}
    result = []
    for doc_id, words in sort_rows(tokenized_docs):
        removed_indices = set()
        for start in range(len(words) - window + 1) if doc_id is not None else ():
            if (
                first_doc_by_ngram.setdefault(
                    " ".join(words[start : start + window]), doc_id
                )
                < doc_id
            ):
                removed_indices.update(range(start, start + window))
        deduped_text = " ".join(
            word for idx, word in enumerate(words) if idx not in removed_indices
        )
        result.append((doc_id, len(words), len(removed_indices), deduped_text))
    return sort_rows(result)


@pytest.mark.parametrize("alphabet", ["a", "ab", "abcdefg"])
def test_matching_statistics_consider_only_lower_doc_ids(alphabet):
    rng = random.Random(alphabet)

    def generate_passages() -> tuple[list[tuple[str, int]], np.ndarray]:
        passages = [
            ("".join(rng.choices(alphabet, k=rng.randint(1, 30))), rng.randint(1, 9))
            for _ in range(40)
        ]
        return passages, np.array(
            [" abcdefg".index(letter) for text, _ in passages for letter in f"{text} "]
        )

    (indexed_passages, indexed_tokens), (query_passages, query_tokens) = (
        generate_passages(),
        generate_passages(),
    )
    index = FMIndex(
        indexed_tokens,
        np.array([doc_id for text, doc_id in indexed_passages for _ in f"{text} "]),
        alphabet_size=8,
    )
    expected = []
    for passage, query_doc_id in query_passages:
        earlier_text = " ".join(
            text for text, doc_id in indexed_passages if doc_id < query_doc_id
        )
        for start in range(len(passage) + 1):
            expected.append(
                max(
                    n
                    for n in range(len(passage) - start + 1)
                    if passage[start:][:n] in earlier_text
                )
            )
    assert (
        index.matching_statistics(
            query_tokens, np.array([query_doc_id for _, query_doc_id in query_passages])
        ).tolist()
        == expected
    )


@pytest.mark.parametrize("crowded_anchor", [2, 1000])
def test_removes_overlapping_duplicates_across_small_shards(spark, crowded_anchor):
    rng = random.Random(0)
    shared_words = generate_text(0, 120).split()
    rows = []
    for doc_id in rng.sample(range(-100, 100), 120):
        start = rng.randrange(100)
        noise = rng.choices(["a", "b"], k=rng.randrange(40))
        rows.append(
            (
                doc_id,
                " ".join(
                    [
                        *noise,
                        *shared_words[start : start + rng.randrange(30)],
                        f"\t{doc_id}\n",
                    ]
                ),
            )
        )
    result = remove_duplicate_substrings(
        create_docs_df(spark, rows),
        window=12,
        shard_words=500,
        crowded_anchor=crowded_anchor,
    )
    assert collect_sorted_tuples(
        result, "doc_id", "n_words", "n_removed", "text"
    ) == reference_substring_dedup(rows, 12)


def test_edge_case_rows_and_window_length_boundary(spark):
    repeated_words = split_on_whitespace(generate_text(6, 200_000))[-50:]
    rows = [
        *EDGE_CASE_ROWS,
        (9500, " ".join(["x", *repeated_words, "y"])),
        (9501, " ".join(repeated_words[1:])),
        (1, generate_text(1, 70)),
    ]
    result = remove_duplicate_substrings(create_docs_df(spark, rows)).toArrow()
    assert collect_sorted_tuples(
        result, "doc_id", "n_words", "n_removed", "text"
    ) == reference_substring_dedup(rows, 50)
    removed_spans = {
        row["doc_id"]: [tuple(span.values()) for span in row["removed"]]
        for row in collect_records(result)
    }
    assert {doc_id: spans for doc_id, spans in removed_spans.items() if spans} == {
        9010: [(0, 60)],
        9500: [(1, 51)],
        2**63 - 1: [(0, 55)],
    }


def test_query_digests_match_reference(spark):
    expected = reference_substring_dedup(load_recorded_rows("sf0.01"), 50)
    result = queries.repeated_passages(spark, get_test_data_dir("sf0.01"))
    digests = [
        (*row[:3], hashlib.sha256(row[3].encode()).hexdigest()) for row in expected
    ]
    assert collect_sorted_tuples(result, *result.columns) == digests
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in expected)


def test_query_matches_reference_sql(spark, data_dir):
    assert_same_rows(
        queries.repeated_passages(spark, data_dir),
        run_duckdb_query(queries_sql.REPEATED_PASSAGES, data_dir),
    )


def test_empty_table(spark):
    assert remove_duplicate_substrings(create_docs_df(spark, [])).count() == 0
