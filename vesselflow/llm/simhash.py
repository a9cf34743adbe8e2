"""Near-duplicate detection using SimHash fingerprints and multi-index hashing.

Fingerprints within a small Hamming distance are closer still in at least one of their segments
(Norouzi, Punjani and Fleet 2012). Each distinct fingerprint therefore probes a small Hamming ball
around each of its segments, and candidate pairs are verified by their full distance. Exact
duplicates share a fingerprint, which is processed only once.
"""

import json
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vesselflow.llm.frames import doc_key, lookup
from vesselflow.llm.words import (
    TokenizedTexts,
    apply_text_udf,
    concat_ranges,
    to_utf8_bytes,
)
from vesselflow.operators.components import connected_components
from vesselflow.operators.totals import union_by_name
from vesselflow.storage.working import write_and_reload, working_tables

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# Segments of 32 bits keep buckets small up to tens of billions of distinct fingerprints.
N_SEGMENTS = 2

# Above this size, probing a fingerprint's full Hamming ball is cheaper than scanning its bucket.
SKEWED_BUCKET_THRESHOLD = 512


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of the ``text`` column after ASCII lowercasing.

    A bit is set if it is set in over half of the XXH64 hashes of the word shingles. A text with
    too few words forms a single shingle, and a null text or one without words has fingerprint 0.
    """
    return apply_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    Fingerprints within ``max_distance`` bits are connected, and each component takes its smallest
    ``doc_id``. Rows with null ids are linked normally; a component with only null ids has a null id.
    """
    members = _assign_groups(docs, shingle_words, max_distance)
    component_ids = members.groupBy("group").agg(
        F.min("doc.doc_id").alias("component_id")
    )
    with_components = lookup(members, component_ids, "group", spread_by="doc")
    return with_components.select("doc.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest id, nulls last.

    Representatives are selected using keys only, then the texts are filtered with one anti-join.
    Texts are aggregated only for representatives that have duplicates with the same id.
    """
    key_counts = write_and_reload(
        _assign_groups(docs, shingle_words, max_distance)
        .groupBy("group", "doc")
        .count()
    )
    sort_key = F.struct(F.col("doc.doc_id").isNull(), "doc")
    first_per_group = key_counts.groupBy("group").agg(
        F.min_by(F.struct("doc", "count"), sort_key).alias("best")
    )
    representatives = write_and_reload(first_per_group.select("best.*"))
    excluded_keys = write_and_reload(
        key_counts.select("doc").join(
            representatives.filter("count = 1"), "doc", "left_anti"
        )
    )
    keyed_docs = docs.select(doc_key(), F.struct("*").alias("row"))
    result = keyed_docs.join(excluded_keys, "doc", "left_anti")
    duplicate_keys = representatives.filter("count > 1")
    if not duplicate_keys.isEmpty():
        deduplicated = (
            keyed_docs.join(write_and_reload(duplicate_keys), "doc", "left_semi")
            .groupBy("doc")
            .agg(F.any_value("row").alias("row"))
        )
        result = union_by_name(result, deduplicated)
    return result.select("row.*")


def find_similar_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    skew_threshold: int = SKEWED_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return edges (a, b) between all distinct ``fingerprints`` within ``max_distance`` bits.

    A self-join on a skewed bucket would be quadratic. Its members are excluded from the segment tables
    and instead probe their full 64-bit Hamming ball against all fingerprints, so no pairs are missed.
    """
    entries = _generate_probe_keys(fingerprints, N_SEGMENTS, [0] * N_SEGMENTS)
    skewed_buckets = (
        entries.groupBy("segment", "key")
        .count()
        .filter(F.col("count") > skew_threshold)
    )
    skewed = write_and_reload(
        entries.join(write_and_reload(skewed_buckets), ["segment", "key"])
        .select("fingerprint")
        .distinct()
    )
    non_skewed = fingerprints.join(skewed, "fingerprint", "left_anti")
    # Matching is symmetric, so only probe from the side with the higher segment key.
    probes = _generate_probe_keys(
        non_skewed, N_SEGMENTS, _compute_search_radii(max_distance)
    ).filter(F.col("key") <= F.col("own_key"))
    segment_pairs = _join_and_verify_pairs(
        probes,
        _generate_probe_keys(non_skewed, N_SEGMENTS, [0] * N_SEGMENTS),
        max_distance,
    )
    n_tasks = fingerprints.sparkSession.sparkContext.defaultParallelism
    skewed_probes = _generate_probe_keys(skewed.repartition(n_tasks), 1, [max_distance])
    return segment_pairs.union(
        _join_and_verify_pairs(
            skewed_probes, _generate_probe_keys(fingerprints, 1, [0]), max_distance
        )
    )


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's ``doc`` key, ``fingerprint`` and ``group`` (its component's lowest fingerprint)."""
    with working_tables(docs.sparkSession) as materialize:
        doc_fingerprints = materialize(
            docs.select(doc_key(), fingerprint(shingle_words).alias("fingerprint"))
        )
        edges = find_similar_pairs(
            materialize(doc_fingerprints.select("fingerprint").distinct()), max_distance
        )
        components = connected_components(edges).withColumnRenamed(
            "node", "fingerprint"
        )
        with_components = lookup(
            doc_fingerprints,
            materialize(components),
            "fingerprint",
            spread_by="doc",
            how="left",
        )
        group = F.coalesce("component", "fingerprint").alias("group")
        return write_and_reload(with_components.select("doc", "fingerprint", group))


def _compute_search_radii(max_distance: int) -> list[int]:
    """Return per-segment radii such that any similar pair is within at least one; -1 skips the segment."""
    radius, remainder = divmod(max_distance, N_SEGMENTS)
    return [
        radius if segment <= remainder else radius - 1 for segment in range(N_SEGMENTS)
    ]


def _generate_probe_keys(
    fingerprints: DataFrame, n_segments: int, radii: list[int]
) -> DataFrame:
    """Generate one row per fingerprint, ``segment`` and ``key`` within that segment's radius."""
    width = 64 // n_segments
    flip_masks = [
        {"segment": segment, "flips": _to_signed_int64(sum(1 << bit for bit in bits))}
        for segment, radius in enumerate(radii)
        for n_bits in range(radius + 1)
        for bits in combinations(range(width), n_bits)
    ]
    exploded_masks = F.inline(
        F.from_json(
            F.lit(json.dumps(flip_masks)), "array<struct<segment int, flips long>>"
        )
    )
    segment_key = F.expr(
        f"shiftrightunsigned(fingerprint, segment * {width}) & {_to_signed_int64(2**width - 1)}L"
    )
    return fingerprints.select("fingerprint", exploded_masks).select(
        "fingerprint",
        "segment",
        segment_key.alias("own_key"),
        segment_key.bitwiseXOR(F.col("flips")).alias("key"),
    )


def _join_and_verify_pairs(
    probes: DataFrame, index: DataFrame, max_distance: int
) -> DataFrame:
    candidates = probes.selectExpr("segment", "key", "fingerprint AS a").join(
        index.selectExpr("segment", "key", "fingerprint AS b"), ["segment", "key"]
    )
    return candidates.filter(
        F.expr("bit_count(a ^ b)").between(1, max_distance)
    ).select("a", "b")


def _to_signed_int64(bits: int) -> int:
    return bits - 2**64 if bits >= 2**63 else bits


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = TokenizedTexts(to_utf8_bytes(pc.ascii_lower(texts)))
    data, offsets = words.single_spaced()
    n_shingles = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    text_idx = np.repeat(np.arange(len(texts)), n_shingles)
    starts = concat_ranges(words.first[:-1], n_shingles)
    ends = np.minimum(starts + shingle_words, words.first[text_idx + 1])
    shingles = [
        data[start:end]
        for start, end in zip(offsets[starts].tolist(), (offsets[ends] - 1).tolist())
    ]
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(shingles)
    )

    # Build a histogram for each hash byte first, then expand it into votes for the byte's eight bits.
    bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    votes = [
        np.bincount(text_idx * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(votes) > n_shingles[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )
