"""Test that sharding writes each row exactly once, balances row counts and shuffles deterministically by seed."""

import zlib
from collections import Counter

import numpy as np

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_docs_df,
    sort_rows,
    load_recorded_rows,
)
from tests.support import collect_sorted_tuples
from vesselflow.llm import queries, sharding


def assert_balanced_and_contiguous(
    shard_slots: list[tuple[int, int]], n_shards: int
) -> None:
    sizes = Counter(shard for shard, _ in shard_slots)
    assert shard_slots == [
        (shard, slot) for shard in range(n_shards) for slot in range(sizes[shard])
    ]
    assert {
        sizes[shard] - len(shard_slots) // n_shards for shard in range(n_shards)
    } <= {0, 1}


def test_edge_case_rows_round_trip_unchanged(spark, tmp_path):
    docs_df = create_docs_df(spark, EDGE_CASE_ROWS)
    shards_df = sharding.write_shards(
        docs_df.selectExpr("*", "'old' AS shard"), str(tmp_path / "out"), n_shards=20
    )
    assert shards_df.columns == [*docs_df.columns, "slot", "shard"]
    assert collect_sorted_tuples(shards_df, "doc_id", "text") == sort_rows(
        EDGE_CASE_ROWS
    )
    assert_balanced_and_contiguous(
        collect_sorted_tuples(shards_df, "shard", "slot"), 20
    )


def test_order_is_shuffled_and_depends_only_on_seed(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sharding, "BUCKETS_PER_BLOCK", 4)
    monkeypatch.setattr(sharding, "COPIES_PER_RUN", 300)
    docs_df = create_docs_df(
        spark, [(i, "text") for i in range(2000)] + [(-1, "copy")] * 1000
    )

    def write_and_get_order(name: str, df, seed: int) -> np.ndarray:
        shards_df = sharding.write_shards(
            df, str(tmp_path / name), 7, seed, bucket_bytes=20_000
        )
        assignments = collect_sorted_tuples(shards_df, "shard", "slot", "doc_id")
        assert_balanced_and_contiguous([row[:2] for row in assignments], 7)
        return np.array([doc_id for _, _, doc_id in assignments])

    baseline_order = write_and_get_order("first", docs_df, seed=1)
    assert (
        baseline_order == write_and_get_order("again", docs_df.repartition(5), seed=1)
    ).all()
    assert (
        baseline_order == write_and_get_order("other", docs_df, seed=-2)
    ).mean() < 0.2
    assert (
        abs(np.corrcoef(baseline_order[baseline_order >= 0], np.arange(2000))[0, 1])
        < 0.1
    )
    assert all(
        0.2 < (chunk < 0).mean() < 0.47 for chunk in np.split(baseline_order, 15)
    )


def test_multiple_buckets_per_task_preserve_order_and_write_fewer_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sharding, "TASKS_PER_CORE", 1)
    n_buckets = 3 * spark.sparkContext.defaultParallelism + 1
    docs_df = create_docs_df(spark, [(i, "") for i in range(50 * n_buckets)])

    def write_and_get_layout(buckets_per_task: int) -> tuple[list[tuple], int]:
        monkeypatch.setattr(sharding, "BUCKETS_PER_TASK", buckets_per_task)
        shards_df = sharding.write_shards(
            docs_df,
            str(tmp_path / str(buckets_per_task)),
            2,
            bucket_bytes=50 * sharding.RECORD_BYTES,
        )
        return collect_sorted_tuples(shards_df, "shard", "slot", "doc_id"), len(
            shards_df.inputFiles()
        )

    (order, n_files), (grouped_order, n_grouped_files) = write_and_get_layout(
        1
    ), write_and_get_layout(3)
    assert grouped_order == order
    assert n_files >= n_buckets
    assert n_grouped_files <= n_buckets // 3 + 2


def test_query_returns_manifest_of_written_shards(spark, data_dir):
    manifest = queries.shuffled_shards(spark, data_dir).toArrow()
    expected = [
        (i, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
        for i, text in load_recorded_rows()
    ]
    assert (
        collect_sorted_tuples(
            manifest, "doc_id", "size", "text_crc32", "law", "grown_shard"
        )
        == expected
    )
    assert_balanced_and_contiguous(collect_sorted_tuples(manifest, "shard", "slot"), 16)


def test_empty_table(spark, tmp_path):
    assert (
        sharding.write_shards(
            create_docs_df(spark, []), str(tmp_path / "out"), 4
        ).count()
        == 0
    )
