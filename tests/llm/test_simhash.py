"""Test SimHash grouping against bitwise reference fingerprints and brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_docs_df,
    sort_rows,
    generate_text,
    load_recorded_rows,
    split_on_whitespace,
)
from tests.support import get_test_data_dir, collect_sorted_tuples
from vesselflow.llm import queries, simhash


def reference_fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in split_on_whitespace(text)]
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, seed=42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_duplicate_groups(rows) -> list[tuple]:
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = [{idx} for idx in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2:
            for idx in (merged := groups[a] | groups[b]):
                groups[idx] = merged
    canonical_ids = [
        min({rows[idx][0] for idx in group} - {None}, default=None) for group in groups
    ]
    return sort_rows(
        (row[0], fingerprint, canonical_id)
        for row, fingerprint, canonical_id in zip(rows, fingerprints, canonical_ids)
    )


def test_query_groups_near_duplicates(spark):
    expected = reference_duplicate_groups(load_recorded_rows("sf0.01"))
    result = queries.near_duplicates(spark, get_test_data_dir("sf0.01"))
    assert collect_sorted_tuples(result, *result.columns) == [
        (i, f"{fingerprint:016x}", canonical_id)
        for i, fingerprint, canonical_id in expected
    ]
    assert any(doc_id != canonical_id for doc_id, _, canonical_id in expected)


def test_groups_match_reference_on_edge_cases_and_transitive_duplicates(spark):
    rows = EDGE_CASE_ROWS + [
        (step, generate_text(0, 2000 + 4 * step)) for step in range(100)
    ]
    result = simhash.find_near_duplicate_groups(create_docs_df(spark, rows))
    groups = sort_rows(
        (i, fingerprint % 2**64, canonical_id)
        for i, fingerprint, canonical_id in collect_sorted_tuples(
            result, *result.columns
        )
    )
    assert groups == reference_duplicate_groups(rows)
    chain = {
        doc_id: (fingerprint, canonical_id)
        for doc_id, fingerprint, canonical_id in groups
        if doc_id in range(100)
    }
    assert any(
        (fingerprint ^ chain[canonical_id][0]).bit_count() > 2
        for fingerprint, canonical_id in chain.values()
    )


@pytest.mark.parametrize(
    ("max_distance", "crowded_bucket"), [(0, 512), (1, 512), (2, 512), (2, 6), (3, 512)]
)
def test_multi_index_finds_exactly_the_pairs_within_hamming_distance(
    spark, max_distance, crowded_bucket
):
    rng = random.Random(0)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    flippable_bits = [0, 5, 17, 30, 31, 32, 33, 47, 62, 63]
    fingerprints = {
        rng.choice(centres) ^ sum(1 << bit for bit in rng.sample(flippable_bits, k % 6))
        for k in range(500)
    }
    fingerprints_df = spark.createDataFrame(
        [((fingerprint + 2**63) % 2**64 - 2**63,) for fingerprint in fingerprints],
        "fingerprint long",
    )
    actual_pairs = simhash.find_similar_pairs(
        fingerprints_df, max_distance, crowded_bucket
    ).collect()
    expected_pairs = {
        frozenset(pair)
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= max_distance
    }
    assert {
        frozenset((a % 2**64, b % 2**64)) for a, b in actual_pairs
    } == expected_pairs


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text_a = generate_text(1, 3000)
    text_b = generate_text(2, 80)
    text_c = generate_text(3, 80)
    unique_rows = [(2, text_a), (4, text_b), (4, None), (None, text_c)]
    docs_df = create_docs_df(
        spark,
        [
            *unique_rows,
            *unique_rows,
            (3, f"{text_a} end"),
            (None, text_a),
            (5, text_b.replace("k", "K")),
            (6, ""),
        ],
    )
    result = simhash.drop_near_duplicates(docs_df)
    assert (result.columns, collect_sorted_tuples(result, "doc_id", "text")) == (
        docs_df.columns,
        sort_rows(unique_rows),
    )


def test_empty_table(spark):
    assert simhash.find_near_duplicate_groups(create_docs_df(spark, [])).count() == 0
