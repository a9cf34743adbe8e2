"""Pack token pieces into fixed-size training sequences by hierarchical residual best fit.

Each partition packs its own pieces using best-fit decreasing. Nearly full bins are final.
Underfilled bins become the items of the next tree level, which merges ``FAN_IN`` adjacent
partitions, and so on up to the root. Merging shuffles only bin ids and sizes, not the pieces.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vesselflow.llm.frames import columns_except
from vesselflow.llm.tokens import tokenize_documents
from vesselflow.storage.working import write_and_reload, working_tables

SEQUENCE_LENGTH = 2048
MIN_FILL_RATIO = 0.99
FAN_IN = 16

# A partition packs this many pieces or bytes at a time.
BLOCK_PIECES = 200_000
BLOCK_BYTES = 64 << 20

# A node passes up to this many of its emptiest bins to its parent and emits the rest unchanged. Best fit
# leaves at most one bin half empty, so the fuller ones could never be merged with each other.
RESIDUALS_PER_NODE = 4096

PLACEMENT_SCHEMA = "bin long, offset long, fill long, residual boolean, node long"


def pack(
    pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, fan_in: int = FAN_IN
) -> DataFrame:
    """Add a ``sequence_id`` and an ``offset`` to every row, so that sequences have no gaps.

    Rows must have a ``length`` of at most ``capacity``; a null length counts as 0. All other columns
    pass through, and every row is assigned exactly once, including duplicates.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _group_into_blocks(batches):
            yield from _assign_bins(
                block, capacity, TaskContext.get().partitionId()
            ).to_batches()

    items = pieces.select(
        F.monotonically_increasing_id().alias("item"),
        F.coalesce(F.col("length").cast("long"), F.lit(0)).alias("size"),
        F.struct(*columns_except(pieces, "sequence_id", "offset")).alias("piece"),
    )
    placements = write_and_reload(
        items.mapInArrow(pack_partition, f"{items.schema.toDDL()}, {PLACEMENT_SCHEMA}")
    )
    max_node_id = placements.agg(F.max("node")).first()[0] or 0
    final_placements = _merge_residual_bins(placements, max_node_id, capacity, fan_in)
    return final_placements.select(
        "piece.*", F.col("bin").alias("sequence_id"), "offset"
    )


def pack_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Split documents into pieces with ``tokenize_documents`` and assign each piece a sequence and offset."""
    with working_tables(docs.sparkSession) as materialize:
        return pack(
            materialize(tokenize_documents(docs, tokenizer_file, capacity)), capacity
        )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into rows of ``sequence_id``, ``ids`` and the pieces' start ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    grouped = packed.groupBy("sequence_id").agg(parts)
    return grouped.select(
        "sequence_id", ids.alias("ids"), F.col("parts.offset").alias("offsets")
    )


def best_fit_decreasing(
    sizes: Sequence[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, largest first, to the bin where it leaves the least free space.

    Returns each item's bin id (the index of the bin's first item) and its offset in the bin.
    """
    bin_ids = [0] * len(sizes)
    offsets = [0] * len(sizes)
    bins_by_free_space = defaultdict(list)
    # Bit r is set while some bin has exactly r tokens of free space.
    free_space_mask = 0
    for item in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        size = sizes[item]
        if not 0 <= size <= capacity:
            raise ValueError(
                f"a piece of {size} tokens does not fit a sequence of {capacity}"
            )
        bin_id, free_space = item, capacity
        if candidate_mask := free_space_mask >> size:
            free_space = size + (candidate_mask & -candidate_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        bin_ids[item], offsets[item] = bin_id, capacity - free_space
        bins_by_free_space[free_space - size].append(bin_id)
        free_space_mask |= 1 << (free_space - size)
    return np.array(bin_ids, np.int64), np.array(offsets, np.int64)


def _merge_residual_bins(
    placements: DataFrame, max_node_id: int, capacity: int, fan_in: int
) -> DataFrame:
    """Recursively merge residual bins up the tree, and update their items' bins and offsets."""
    if max_node_id == 0:
        return placements

    def merge_bins(bins: pa.Table) -> pa.Table:
        return _assign_bins(
            bins.sort_by("item").drop_columns("node"), capacity, bins["node"][0].as_py()
        )

    residual = placements.filter("residual")
    parent = F.floor(F.col("node") / fan_in).alias("node")
    bins = residual.filter("item = bin").select(
        "item", F.col("fill").alias("size"), parent
    )
    merged = write_and_reload(
        bins.groupBy("node").applyInArrow(
            merge_bins, f"item long, size long, {PLACEMENT_SCHEMA}"
        )
    )
    final = _merge_residual_bins(merged, max_node_id // fan_in, capacity, fan_in)
    moves = write_and_reload(
        final.filter("item != bin").selectExpr(
            "item AS bin", "bin AS target", "offset AS shift"
        )
    )
    reassigned = residual.join(moves, "bin", "left").withColumns(
        {
            "bin": F.coalesce("target", "bin"),
            "offset": F.col("offset") + F.coalesce("shift", F.lit(0)),
        }
    )
    return placements.filter("NOT residual").unionByName(
        reassigned.drop("target", "shift")
    )


def _assign_bins(items: pa.Table, capacity: int, node_id: int) -> pa.Table:
    """Pack items into bins and add the ``PLACEMENT_SCHEMA`` columns. Each bin uses the id of its first item."""
    sizes = items["size"].to_numpy()
    bin_ids, offsets = best_fit_decreasing(sizes.tolist(), capacity)
    bin_sizes = np.bincount(bin_ids, sizes).astype(np.int64)
    bins = np.unique(bin_ids)
    emptiest_bins = bins[
        np.argsort(bin_sizes[bins], kind="stable")[:RESIDUALS_PER_NODE]
    ]
    placement = {
        "bin": items["item"].take(bin_ids),
        "offset": offsets,
        "fill": bin_sizes[bin_ids],
        "residual": np.isin(bin_ids, emptiest_bins)
        & (bin_sizes[bin_ids] < MIN_FILL_RATIO * capacity),
        "node": np.full(len(sizes), node_id),
    }
    return pa.table(dict(zip(items.column_names, items.columns)) | placement)


def _group_into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_pieces, n_bytes = [], 0, 0
    for batch in batches:
        buffer.append(batch)
        n_pieces = n_pieces + batch.num_rows
        n_bytes = n_bytes + batch.nbytes
        if n_pieces >= BLOCK_PIECES or n_bytes >= BLOCK_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, n_pieces, n_bytes = [], 0, 0
    if n_pieces:
        yield pa.Table.from_batches(buffer)
