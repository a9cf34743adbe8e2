"""Test tokenization against the reference tokenizer, and packing against its invariants and a lower bound."""

import json
import math
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_docs_df,
    sort_rows,
    load_recorded_rows,
)
from tests.support import collect_records, collect_sorted_tuples
from vesselflow.llm import packing, queries, tokens


def expected_pieces(rows, capacity: int, tokenizer_path: str) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        end_offsets = range(len(token_ids), 0, -capacity)[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *end_offsets], end_offsets)):
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    token_ids[start:end].tobytes(),
                )
            )
    return sort_rows(pieces)


def collect_and_check_sequences(
    packed_rows: list[dict], capacity: int
) -> dict[int, list[dict]]:
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: (row["offset"], row["length"] or 0)):
        assert row["offset"] == sum(
            previous["length"] or 0 for previous in sequences[row["sequence_id"]]
        )
        assert row["offset"] + (row["length"] or 0) <= capacity
        sequences[row["sequence_id"]].append(row)
    return sequences


@pytest.mark.parametrize("add_prefix_space", [False, True])
def test_token_ids_match_reference_tokenizer(spark, tmp_path, add_prefix_space):
    config = json.loads(Path(tokens.default_tokenizer_path()).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = add_prefix_space
    (tokenizer_path := tmp_path / "tokenizer.json").write_text(json.dumps(config))
    rng = random.Random(0)
    fragments = [
        *"  \n\n\t\r.,.'sa1é€😀  \u0085　\x1c-",
        "'ll",
        "the",
        "...",
        "<|endoftext|>",
    ]
    rows = EDGE_CASE_ROWS + [
        (i, "".join(rng.choices(fragments, k=rng.randrange(30)))) for i in range(3000)
    ]
    pieces_df = tokens.tokenize_documents(
        create_docs_df(spark, rows), str(tokenizer_path), capacity=512
    )
    assert collect_sorted_tuples(pieces_df, *pieces_df.columns) == expected_pieces(
        rows, 512, str(tokenizer_path)
    )


def test_query_packs_all_pieces_with_near_optimal_sequence_count(spark, data_dir):
    packed_table = queries.packed_pieces(spark, data_dir).toArrow()
    expected = expected_pieces(
        load_recorded_rows(), 2048, tokens.default_tokenizer_path()
    )
    assert collect_sorted_tuples(packed_table, *packed_table.column_names[:5]) == [
        (*row[:4], zlib.crc32(row[4])) for row in expected
    ]
    min_sequences = math.ceil(sum(row[3] for row in expected) / 2048)
    assert (
        len(collect_and_check_sequences(collect_records(packed_table), 2048))
        <= min_sequences + 1
    )


def test_best_fit_selects_tightest_bin():
    bin_ids, offsets = packing.best_fit_decreasing([6, 7, 3, 4, 10, 0], capacity=10)
    assert (bin_ids.tolist()[:5], offsets.tolist()) == (
        [0, 1, 1, 0, 4],
        [0, 0, 7, 6, 0, 10],
    )
    with pytest.raises(ValueError, match="does not fit"):
        packing.best_fit_decreasing([11], capacity=10)


def test_residual_bins_are_merged_across_partitions(spark):
    length_col = F.when(F.col("id") % 3 > 0, 5).alias("length")
    pieces_df = spark.range(0, 24, numPartitions=8).select(
        length_col, *(F.lit(1).alias(name) for name in ("bin", "offset"))
    )
    packed_rows = collect_records(packing.pack(pieces_df, capacity=80, fan_in=2))
    assert (len(packed_rows), len(collect_and_check_sequences(packed_rows, 80))) == (
        24,
        1,
    )
    assert {row["bin"] for row in packed_rows} == {1}


def test_assembled_sequences_preserve_token_ids_and_offsets(spark):
    packed_df = packing.pack_documents(
        create_docs_df(spark, EDGE_CASE_ROWS), tokens.default_tokenizer_path()
    )
    sequences_by_id = {
        row["sequence_id"]: row
        for row in collect_records(packing.assemble_sequences(packed_df))
    }
    for sequence_id, pieces in collect_and_check_sequences(
        collect_records(packed_df), 2048
    ).items():
        assert sequences_by_id[sequence_id]["ids"] == b"".join(
            piece["ids"] for piece in pieces
        )
        assert sequences_by_id[sequence_id]["offsets"] == [
            piece["offset"] for piece in pieces
        ]


def test_empty_table(spark):
    assert (
        packing.pack_documents(
            create_docs_df(spark, []), tokens.default_tokenizer_path()
        ).count()
        == 0
    )
