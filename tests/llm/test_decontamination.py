"""Test decontamination against brute-force greedy string tiling of every document and benchmark item pair."""

import random
import re

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_docs_df,
    sort_rows,
    generate_text,
    recorded,
    load_recorded_rows,
)
from tests.support import collect_records, collect_sorted_tuples
from vesselflow.llm import decontamination, queries
from vesselflow.llm.tiling import greedy_tiles

BENCHMARK_COLUMNS = ("item_id", "text")


def reference_greedy_tiling(
    pattern: list, text: list, min_match: int
) -> list[tuple[int, int, int]]:
    pattern = [*pattern, "end of pattern"]
    text = [*text, "end of text"]
    tiles = []
    while True:
        longest_match = (0, 0, 0)
        for p in range(len(pattern)):
            for t in range(len(text)):
                length = 0
                while pattern[p + length] == text[t + length]:
                    length += 1
                longest_match = (
                    (p, t, length) if length > longest_match[2] else longest_match
                )
        p, t, length = longest_match
        if length < min_match:
            return tiles
        pattern[p : p + length], text[t : t + length] = ["used pattern"] * length, [
            "used text"
        ] * length
        tiles.append(longest_match)


def test_running_karp_rabin_matches_reference_tiling():
    rng = random.Random(0)
    for _ in range(400):
        pattern, text = (
            rng.choices(range(rng.randint(1, 3)), k=rng.randrange(40)) for _ in range(2)
        )
        min_match = rng.randint(1, 5)
        assert greedy_tiles(pattern, text, min_match) == reference_greedy_tiling(
            pattern, text, min_match
        )


def test_seed_join_finds_all_overlapping_pairs(spark):
    rng = random.Random(1)
    items = [
        (i, "w x y z w " * (i % 2) + " ".join(rng.choices("abc", k=rng.randrange(16))))
        for i in range(20)
    ]
    docs = [
        (i, "w x y z w " * (i % 3) + " ".join(rng.choices("abc", k=rng.randrange(40))))
        for i in range(40)
    ]
    expected = [
        (doc_id, item_id, tiles)
        for doc_id, text in docs
        for item_id, item in items
        if (tiles := reference_greedy_tiling(item.split(), text.split(), 4))
        and 2 * sum(length for _, _, length in tiles) >= len(item.split())
    ]
    overlaps = collect_records(
        decontamination.find_overlaps(
            create_docs_df(spark, docs), create_docs_df(spark, items, BENCHMARK_COLUMNS)
        )
    )
    actual = [
        (
            row["doc"]["doc_id"],
            row["item_id"],
            [tuple(t.values()) for t in row["tiles"]],
        )
        for row in overlaps
    ]
    assert sorted(actual) == expected
    assert 50 < len(expected) < 700


def test_detects_reordered_and_reformatted_passages_among_edge_case_rows(spark):
    item_words = generate_text(100, 40).split()
    reordered = f"{' '.join(item_words[25:])} {generate_text(7, 30)} {' '.join(item_words[10:25])}\n{' '.join(item_words[:10])}"
    contaminated_rows = [
        (1, reordered),
        (1, reordered),
        (None, "“" + "”, “".join(item_words).upper()),
    ]
    contaminated_rows.append(
        (2, f"{generate_text(8, 150_000)} {' '.join(item_words[:20])}")
    )
    clean_rows = [
        *EDGE_CASE_ROWS,
        (1, " ".join(item_words[:19])),
        (3, " ".join(reversed(item_words))),
    ]
    docs = create_docs_df(spark, contaminated_rows + clean_rows)
    items = [
        (5, " ".join(item_words)),
        (5, " ".join(item_words)),
        (None, " ".join(item_words)),
        (6, None),
        (7, ""),
        (8, "one"),
    ]
    benchmark = create_docs_df(spark, items, BENCHMARK_COLUMNS)

    report_df = decontamination.build_contamination_report(
        docs, decontamination.find_overlaps(docs, benchmark)
    )
    assert report_df.count() == len(contaminated_rows + clean_rows)
    flagged_rows = collect_sorted_tuples(
        report_df.filter("contaminated"), "doc_id", "n_items", "coverage", "n_tiles"
    )
    assert flagged_rows == [
        (None, 2, 1.0, 1),
        (1, 2, 1.0, 3),
        (1, 2, 1.0, 3),
        (2, 2, 0.5, 1),
    ]
    clean_df = decontamination.drop_contaminated(docs, benchmark)
    assert (clean_df.columns, collect_sorted_tuples(clean_df, "doc_id", "text")) == (
        docs.columns,
        sort_rows(clean_rows),
    )


def test_query_flags_documents_containing_benchmark_items(spark, data_dir):
    def normalize_text(text: str) -> str:
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = [normalize_text(row["text"]) for row in recorded("benchmark")]
    expected = [
        (doc_id, any(item in normalize_text(text) for item in items))
        for doc_id, text in load_recorded_rows()
    ]
    assert (
        collect_sorted_tuples(
            queries.benchmark_contamination(spark, data_dir), "doc_id", "contaminated"
        )
        == expected
    )
    assert any(is_contaminated for _, is_contaminated in expected)


def test_empty_benchmark_keeps_all_rows(spark):
    clean_df = decontamination.drop_contaminated(
        create_docs_df(spark, EDGE_CASE_ROWS),
        create_docs_df(spark, [], BENCHMARK_COLUMNS),
    )
    assert clean_df.count() == len(EDGE_CASE_ROWS)
