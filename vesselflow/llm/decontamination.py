"""Detect benchmark items in documents using greedy string tiling, even if passages were reordered.

Tokens are lowercased alphanumeric runs, compared by 64-bit hash, and a seed is an n-gram of
``min_match`` tokens. Every tile consists of seeds shared by the document and the item. Joining on
seeds therefore finds all candidate pairs and supplies every token needed for tiling, so texts are
read once and never shuffled. A size-bounded Bloom filter prunes non-matching seeds before the join.
"""

from collections.abc import Iterator
from decimal import Decimal
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vesselflow.llm.frames import doc_key, lookup, text, exclude_documents
from vesselflow.llm.tiling import greedy_tiles
from vesselflow.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    mix64,
    apply_text_udf,
    run_start_mask,
    slice_batches,
    to_utf8_bytes,
    window_hashes,
)
from vesselflow.storage.working import Store, write_and_reload, working_tables

MIN_MATCH = 4
MIN_COVERAGE = 0.5

# The Bloom filter uses 0.5 to 32 MB. Saturating it only lets more false positives into the join.
MIN_BLOOM_BLOCKS = 1 << 16
MAX_BLOOM_BLOCKS = 1 << 22

# Each seed sets four bits in its 64-bit block, selected by the 6-bit hash fields at these offsets.
BLOOM_HASH_SHIFTS = (32, 38, 44, 50)

_TILE_TYPE = pa.struct(
    [(name, pa.int32()) for name in ("item_start", "doc_start", "length")]
)


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return the (doc, item) pairs whose tiles cover at least ``min_coverage`` of the item's tokens.

    Output columns are ``doc`` (see ``doc_key``), ``item_id``, ``coverage`` and ``tiles`` (in token offsets).
    Null texts, and items or documents with fewer than ``min_match`` tokens, never match. Null ids
    are reported as null, and duplicate rows on either side count once.
    """
    with working_tables(docs.sparkSession) as store:
        items_df = store(_prepare_benchmark_items(benchmark, min_match, min_coverage))
        seed_index_df = store(_build_seed_index(items_df, min_match, store))
        bloom = docs.sparkSession.sparkContext.broadcast(
            _build_bloom_filter(seed_index_df)
        )
        texts_df = docs.select(doc_key(), text().alias("text"))
        schema = (
            "doc struct<doc_id long, version long>, seed long, doc_starts array<int>"
        )
        hits_df = store(
            texts_df.mapInArrow(
                partial(_find_seed_hits, bloom=bloom, min_match=min_match), schema
            )
        )
        bloom.destroy()

        pairs_df = store(_find_candidate_pairs(hits_df, seed_index_df, min_match))
        candidate_hits_df = hits_df.join(pairs_df, "doc", "left_semi")
        shared_seeds_df = (
            lookup(
                pairs_df,
                seed_index_df.select("item", "seed", "item_start"),
                "item",
                spread_by="doc",
            )
            .join(candidate_hits_df, ["doc", "seed"])
            .groupBy("doc", "item")
            .agg(F.collect_set(F.struct("item_start", "doc_starts")).alias("shared"))
        )

        @F.arrow_udf("array<struct<item_start int, doc_start int, length int>>")
        def compute_tiles_udf(token_lists: pa.Array, seed_lists: pa.Array) -> pa.Array:
            tiles = [
                _compute_tiles(tokens.as_py(), seeds.as_py(), min_match)
                for tokens, seeds in zip(token_lists, seed_lists)
            ]
            return pa.array(tiles, pa.list_(_TILE_TYPE))

        tiled_df = lookup(
            store(shared_seeds_df), items_df.drop("seeds"), "item", spread_by="doc"
        )
        tiled_df = tiled_df.withColumn(
            "tiles", compute_tiles_udf.asNondeterministic()("tokens", "shared")
        )
        n_covered = F.aggregate(
            "tiles.length", F.lit(0), lambda acc, length: acc + length
        )
        coverage = (n_covered / F.size("tokens")).alias("coverage")
        return write_and_reload(
            tiled_df.filter(n_covered >= F.col("needed")).select(
                "doc", "item_id", coverage, "tiles"
            )
        )


def build_contamination_report(docs: DataFrame, overlaps_df: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated``, ``n_items`` and highest-coverage item, if any."""
    best_match = F.min(
        F.struct(
            (-F.col("coverage")).alias("minus"),
            "item_id",
            F.size("tiles").alias("n_tiles"),
        )
    )
    summary_df = overlaps_df.groupBy("doc").agg(
        F.count("*").alias("n_items"), best_match.alias("best")
    )
    return (
        docs.select(doc_key())
        .join(summary_df, "doc", "left")
        .select(
            "doc.doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            "best.item_id",
            F.coalesce(-F.col("best.minus"), F.lit(0.0)).alias("coverage"),
            F.coalesce("best.n_tiles", F.lit(0)).alias("n_tiles"),
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **thresholds) -> DataFrame:
    """Drop documents that overlap a benchmark item, leaving the remaining rows unchanged."""
    return exclude_documents(docs, find_overlaps(docs, benchmark, **thresholds))


def _prepare_benchmark_items(
    benchmark: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Return each item's key, ``tokens``, ``seeds`` and minimum covered token count (``needed``)."""

    def hash_texts(texts: pa.Array) -> pa.Array:
        tokenized, tokens, starts, seeds = _extract_seeds(texts, min_match)
        arrays = [
            pa.ListArray.from_arrays(np.int32(tokenized.first), tokens.view(np.int64)),
            pa.ListArray.from_arrays(
                np.int32(np.searchsorted(starts, tokenized.first)), seeds.view(np.int64)
            ),
        ]
        return pa.StructArray.from_arrays(arrays, ["tokens", "seeds"])

    return (
        benchmark.select("item_id", text().alias("text"))
        .distinct()
        .withColumn(
            "hashed",
            apply_text_udf(hash_texts, "tokens array<long>, seeds array<long>"),
        )
        .select(F.xxhash64("item_id", "text").alias("item"), "item_id", "hashed.*")
        .withColumn(
            "needed",
            F.greatest(F.ceil(F.size("tokens") * Decimal(str(min_coverage))), F.lit(1)),
        )
    )


def _build_seed_index(items_df: DataFrame, min_match: int, store: Store) -> DataFrame:
    """Return each item's distinct seeds, flagging those used for candidate generation as ``telling``.

    Template boilerplate would pair every document containing it with every item. As in prefix filtering,
    an item's most frequent seeds are left unflagged, provided the ``n_common`` tokens they span are fewer
    than ``needed``: any document that meets the coverage threshold must then also share a flagged seed.
    """
    seeds_df = store(
        items_df.select(
            "item", "needed", F.posexplode("seeds").alias("item_start", "seed")
        )
    )
    seed_counts_df = lookup(
        seeds_df,
        seeds_df.groupBy("seed").agg(F.count("*").alias("uses")),
        "seed",
        spread_by="item",
    )
    max_freq_per_token_sql = f"""transform(
        sequence(1, size(seeds) + {min_match - 1}),
        token -> array_max(slice(uses, greatest(1, token - {min_match - 1}), least(token, {min_match})))
    )"""
    return (
        seed_counts_df.groupBy("item", "needed")
        .agg(
            F.sort_array(F.collect_list(F.struct("item_start", "seed", "uses"))).alias(
                "seeds"
            )
        )
        .withColumn("uses", F.col("seeds.uses"))
        .withColumn(
            "token_uses", F.sort_array(F.expr(max_freq_per_token_sql), asc=False)
        )
        .withColumn(
            "most_uses", F.element_at("token_uses", F.col("needed").cast("int"))
        )
        .withColumn("n_common", F.array_position("token_uses", F.col("most_uses")) - 1)
        .select("item", "needed", "n_common", "most_uses", F.inline("seeds"))
        .groupBy(
            "item",
            "needed",
            "n_common",
            "seed",
            (F.col("uses") <= F.col("most_uses")).alias("telling"),
        )
        .agg(F.min("item_start").alias("item_start"), F.count("*").alias("n_places"))
    )


def _find_candidate_pairs(
    hits_df: DataFrame, seed_index_df: DataFrame, min_match: int
) -> DataFrame:
    """Return the (doc, item) pairs whose shared seeds could meet the item's coverage threshold."""
    matches_df = lookup(
        hits_df.select("doc", "seed"),
        seed_index_df.filter("telling"),
        "seed",
        spread_by="doc",
    )
    pairs_df = matches_df.groupBy("doc", "item", "needed", "n_common").agg(
        F.sum("n_places").alias("n_places")
    )
    max_covered = F.col("n_common") + min_match * F.col("n_places")
    return pairs_df.filter(max_covered >= F.col("needed")).select("doc", "item")


def _build_bloom_filter(seed_index_df: DataFrame) -> np.ndarray:
    n_blocks = min(
        max(1 << seed_index_df.count().bit_length(), MIN_BLOOM_BLOCKS), MAX_BLOOM_BLOCKS
    )
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
            for shift in BLOOM_HASH_SHIFTS
        )
    )
    block_index = F.col("seed").bitwiseAND(n_blocks - 1).alias("block")
    nonzero_blocks = (
        seed_index_df.groupBy(block_index)
        .agg(F.bit_or(bitmask).alias("bits"))
        .toArrow()
    )
    blocks = np.zeros(n_blocks, np.int64)
    blocks[nonzero_blocks["block"].to_numpy()] = nonzero_blocks["bits"].to_numpy()
    return blocks


def _extract_seeds(
    texts: pa.Array, min_match: int
) -> tuple[TokenizedTexts, np.ndarray, np.ndarray, np.ndarray]:
    """Return the tokenised texts, token hashes, seed start offsets and seed hashes."""
    normalized = pc.utf8_lower(
        pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pN\pM]", " ")
    )
    tokenized = TokenizedTexts(to_utf8_bytes(normalized), ALPHANUMERIC)
    tokens = tokenized.hashes()
    starts = tokenized.windows(min_match)
    return tokenized, tokens, starts, mix64(window_hashes(tokens, min_match)[starts])


def _find_seed_hits(
    batches: Iterator[pa.RecordBatch], bloom: Broadcast, min_match: int
) -> Iterator[pa.RecordBatch]:
    """Yield each document's distinct seeds that pass the Bloom filter, with all their positions."""
    for batch in slice_batches(batches):
        tokenized, _, starts, seeds = _extract_seeds(batch["text"], min_match)
        seeds = seeds.view(np.int64)
        for shift in BLOOM_HASH_SHIFTS:
            hit_indices = np.flatnonzero(
                bloom.value[seeds & (len(bloom.value) - 1)] >> (seeds >> shift & 63) & 1
            )
            starts = starts[hit_indices]
            seeds = seeds[hit_indices]
        order = np.lexsort((starts, seeds))
        starts, seeds, doc_indices = (
            starts[order],
            seeds[order],
            tokenized.owner[starts[order]],
        )
        group_starts = np.flatnonzero(
            run_start_mask(seeds) | run_start_mask(doc_indices)
        )
        offsets = np.int32(np.append(group_starts, len(starts)))
        positions = np.int32(starts - tokenized.first[doc_indices])
        hits = {
            "seed": seeds[group_starts],
            "doc_starts": pa.ListArray.from_arrays(offsets, positions),
        }
        yield pa.record_batch(
            {"doc": batch["doc"].take(doc_indices[group_starts])} | hits
        )


def _compute_tiles(
    item_tokens: list[int], shared_seeds: list[dict], min_match: int
) -> list[tuple[int, int, int]]:
    """Tile an item against only the document tokens covered by shared seeds, since no others can match."""
    tokens_by_pos = {
        doc_start + offset: item_tokens[seed["item_start"] + offset]
        for seed in shared_seeds
        for doc_start in seed["doc_starts"]
        for offset in range(min_match)
    }
    # Represent each gap with a single sentinel token that cannot occur in any item.
    positions = sorted(tokens_by_pos.keys() | {pos + 1 for pos in tokens_by_pos})
    doc_tokens = [tokens_by_pos.get(pos, 2**64) for pos in positions]
    return [
        (start, positions[index], length)
        for start, index, length in greedy_tiles(item_tokens, doc_tokens, min_match)
    ]
