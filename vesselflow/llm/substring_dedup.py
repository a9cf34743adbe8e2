"""Exact substring deduplication across documents, using one FM-index per shard.

Querying every shard with every document would be quadratic, so the data is sharded by content. A
window's anchor is its minimizer: the lowest hash among its word n-grams. Identical windows have the
same anchor, so splitting documents into single-anchor passages and sharding by anchor co-locates
every duplicate with its original. Passages whose anchor is unique to one document are never shuffled.
Each shard indexes its passages, queries the index with the later ones, and reports the spans whose
matching statistics reach the window length. Hashes are only used for routing; the index compares words.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vesselflow.llm.fm_index import FMIndex
from vesselflow.llm.frames import doc_key, lookup, text
from vesselflow.llm.words import (
    TokenizedTexts,
    interval_mask,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    slice_batches,
    to_utf8_bytes,
    window_hashes,
)
from vesselflow.storage.working import Store, write_and_reload, working_tables

WINDOW_WORDS = 50
ANCHOR_WORDS = 8
SHARD_WORDS = 1_000_000

# An anchor with more distinct passages than this (e.g. common boilerplate) would skew its shard.
# Its passages are split again into single windows, each anchored by the hash of the full window.
HOT_ANCHOR_THRESHOLD = 2_000

_DOC_FIELD = "doc struct<doc_id long, version long>"
_SPANS_TYPE = "array<struct<start long, end long>>"

Batches = Iterator[pa.RecordBatch]


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    shard_words: int = SHARD_WORDS,
    crowded_anchor: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``removed`` (half-open word spans) and ``text``
    (the remaining words joined by single spaces) for each row. Matches are computed on the original
    input. Duplicates within a document, or between rows with the same id, are kept. Rows with a null
    id cannot be ordered, so they are excluded from matching. A null text has zero words.
    """
    texts = docs.select(doc_key(), text().alias("text"))
    texts_with_id = texts.filter(F.col("doc.doc_id").isNotNull()).withColumn(
        "origin", F.lit(0)
    )
    with working_tables(docs.sparkSession) as store:
        passages = _shared_passages(
            texts_with_id, window, min(ANCHOR_WORDS, window), store
        )
        passage_counts = passages.groupBy("anchor").agg(
            F.count_distinct("passage_id").alias("n")
        )
        hot_anchors = store(
            passage_counts.filter(F.col("n") > crowded_anchor).select("anchor")
        )
        if not hot_anchors.isEmpty():
            hot_passages = passages.join(hot_anchors, "anchor", "left_semi").select(
                "doc", "origin", "text"
            )
            windows = _shared_passages(store(hot_passages), window, window, store)
            passages = passages.join(hot_anchors, "anchor", "left_anti").unionByName(
                windows
            )

        matches = store(_find_duplicate_spans(passages, window, shard_words))
        joined = lookup(
            passages.select("passage_id", "doc", "origin"),
            matches,
            "passage_id",
            spread_by="doc",
        )
        doc_matches = joined.filter(
            (F.col("doc.doc_id") > F.col("first_doc")) == F.col("in_later_docs")
        )
        span = F.struct(
            *(
                (F.col("origin") + F.col(bound)).alias(bound)
                for bound in ("start", "end")
            )
        )
        spans = write_and_reload(
            doc_matches.groupBy("doc").agg(F.collect_list(span).alias("spans"))
        )
    schema = (
        f"doc_id long, n_words long, n_removed long, removed {_SPANS_TYPE}, text string"
    )
    return texts.join(spans, "doc", "left").mapInArrow(_remove_spans, schema)


def _shared_passages(
    texts: DataFrame, window: int, anchor_words: int, store: Store
) -> DataFrame:
    """Return passages whose anchor occurs in multiple documents; ``origin`` is the word offset in the document."""
    schema = f"{_DOC_FIELD}, origin int, anchor long, start int, n_words int"
    segments = store(
        texts.mapInArrow(
            partial(_group_windows_by_anchor, window=window, anchor_words=anchor_words),
            schema,
        )
    )
    anchors = segments.groupBy("anchor").agg(
        (F.min("doc.doc_id") < F.max("doc.doc_id")).alias("is_shared")
    )
    shared_segments = lookup(
        segments, anchors.filter("is_shared"), "anchor", spread_by="doc"
    )
    segments_by_text = shared_segments.groupBy("doc", "origin").agg(
        F.collect_set(F.struct("anchor", "start", "n_words")).alias("cuts")
    )
    passages = texts.join(store(segments_by_text), ["doc", "origin"]).mapInArrow(
        _extract_passages,
        f"{_DOC_FIELD}, origin int, anchor long, n_words int, text string",
    )
    return store(
        passages.withColumn(
            "passage_id", F.unhex(F.substring(F.sha2("text", 256), 1, 32))
        )
    )


def _find_duplicate_spans(
    passages: DataFrame, window: int, shard_words: int
) -> DataFrame:
    """Find each distinct passage's duplicate spans, separately for its first document and later ones."""
    n_words = passages.agg(F.sum("n_words")).first()[0] or 0
    n_shards = max(
        math.ceil(n_words / shard_words),
        passages.sparkSession.sparkContext.defaultParallelism,
    )
    distinct_passages = passages.groupBy("anchor", "passage_id", "text").agg(
        F.min("doc.doc_id").alias("first_doc"), F.max("doc.doc_id").alias("last_doc")
    )

    def search(shard: pa.Table) -> pa.Table:
        return _search_shard(shard, window)

    schema = (
        "passage_id binary, first_doc long, in_later_docs boolean, start long, end long"
    )
    sharded = distinct_passages.withColumn(
        "shard", F.pmod(F.xxhash64("anchor"), F.lit(n_shards))
    )
    return sharded.groupBy("shard").applyInArrow(search, schema)


def _group_windows_by_anchor(
    batches: Batches, window: int, anchor_words: int
) -> Batches:
    """Group each text's consecutive windows with the same anchor into one passage."""
    ngrams_per_window = window - anchor_words + 1
    for batch in slice_batches(batches):
        words = TokenizedTexts(to_utf8_bytes(batch["text"]))
        min_hashes = window_hashes(words.hashes(), anchor_words)
        width = 1
        while step := min(width, ngrams_per_window - width):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        starts = words.windows(window)
        anchors, row_idx = min_hashes[starts], words.owner[starts]
        is_run_start = run_start_mask(anchors) | run_start_mask(row_idx)
        # Cap passages at ngrams_per_window windows. Only periodic text keeps the same anchor for longer.
        first_windows = np.flatnonzero(
            (starts - np.maximum.accumulate(starts * is_run_start)) % ngrams_per_window
            == 0
        )
        segments = {
            "anchor": anchors[first_windows].view(np.int64),
            "start": np.int32(
                starts[first_windows] - words.first[row_idx[first_windows]]
            ),
            "n_words": np.int32(
                np.diff(first_windows, append=len(starts)) + window - 1
            ),
        }
        yield pa.record_batch(
            {
                name: batch[name].take(row_idx[first_windows])
                for name in ("doc", "origin")
            }
            | segments
        )


def _extract_passages(batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        words = TokenizedTexts(to_utf8_bytes(batch["text"]))
        data, offsets = words.single_spaced()
        row_idx, (anchor, start, n_words) = _explode_structs(batch["cuts"])
        first_word = words.first[row_idx] + start
        passages = {
            "doc": batch["doc"].take(row_idx),
            "origin": batch["origin"].to_numpy()[row_idx] + start,
            "anchor": anchor,
            "n_words": n_words,
            "text": _extract_phrases(
                data, offsets[first_word], offsets[first_word + n_words]
            ),
        }
        yield pa.record_batch(passages)


def _search_shard(shard: pa.Table, window: int) -> pa.Table:
    """Index the passages that a later document could duplicate, then query with the candidate duplicates."""
    _, anchor_idx = np.unique(shard["anchor"].to_numpy(), return_inverse=True)
    _, doc_ranks = np.unique(
        [shard["first_doc"].to_numpy(), shard["last_doc"].to_numpy()],
        return_inverse=True,
    )
    first_rank, last_rank = doc_ranks.reshape(2, -1) + 1
    anchor_min_rank = np.full(len(first_rank), last_rank.max())
    anchor_max_rank = np.zeros_like(last_rank)
    np.minimum.at(anchor_min_rank, anchor_idx, first_rank)
    np.maximum.at(anchor_max_rank, anchor_idx, last_rank)
    indexed_rows = np.flatnonzero(first_rank < anchor_max_rank[anchor_idx])
    # All later documents containing a passage get the same matches, so one query covers them all.
    in_later_docs, query_rows = np.nonzero(
        [first_rank > anchor_min_rank[anchor_idx], last_rank > first_rank]
    )

    words = TokenizedTexts(to_utf8_bytes(shard["text"].combine_chunks()))
    encoded = words.strings().dictionary_encode()
    symbols = np.insert(encoded.indices.to_numpy() + 1, words.first[1:], 0)
    lengths = words.counts + 1
    offsets = lengths_to_offsets(lengths)
    symbol_doc_ranks = np.repeat(first_rank[indexed_rows], lengths[indexed_rows])
    index = FMIndex(
        symbols[concat_ranges(offsets[indexed_rows], lengths[indexed_rows])],
        symbol_doc_ranks,
        len(encoded.dictionary) + 1,
    )
    query_symbols = symbols[concat_ranges(offsets[query_rows], lengths[query_rows])]
    match_lengths = index.matching_statistics(
        query_symbols, readers=first_rank[query_rows] + in_later_docs
    )

    match_starts = np.flatnonzero(
        (match_lengths >= window) & (np.roll(match_lengths, 1) <= match_lengths)
    )
    query_offsets = lengths_to_offsets(lengths[query_rows])
    query_idx = np.searchsorted(query_offsets, match_starts, side="right") - 1
    start = match_starts - query_offsets[query_idx]
    matches = {
        "in_later_docs": in_later_docs[query_idx] == 1,
        "start": start,
        "end": start + match_lengths[match_starts],
    }
    return pa.table(
        {
            name: shard[name].take(query_rows[query_idx])
            for name in ("passage_id", "first_doc")
        }
        | matches
    )


def _remove_spans(batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        words = TokenizedTexts(to_utf8_bytes(batch["text"]))
        row_idx, (start, end) = _explode_structs(batch["spans"])
        is_removed = interval_mask(
            words.first[row_idx] + start, words.first[row_idx] + end, len(words.owner)
        )
        data, offsets = words.single_spaced()
        retained_bytes = np.frombuffer(data, np.uint8)[
            np.repeat(~is_removed, np.diff(offsets))
        ].tobytes()
        text_offsets = lengths_to_offsets(np.diff(offsets) * ~is_removed)[words.first]

        run_starts = np.flatnonzero(
            run_start_mask(is_removed) | run_start_mask(words.owner)
        )
        removed_runs = np.stack(
            [run_starts, np.append(run_starts, len(is_removed))[1:]]
        )[:, is_removed[run_starts]]
        spans = pa.StructArray.from_arrays(
            list(removed_runs - words.first[words.owner[removed_runs[0]]]),
            ["start", "end"],
        )
        result = {
            "doc_id": pc.struct_field(batch["doc"], "doc_id"),
            "n_words": words.counts,
            "n_removed": np.bincount(words.owner[is_removed], minlength=batch.num_rows),
            "removed": pa.ListArray.from_arrays(
                np.int32(np.searchsorted(removed_runs[0], words.first)), spans
            ),
            "text": _extract_phrases(
                retained_bytes, text_offsets[:-1], text_offsets[1:]
            ),
        }
        yield pa.record_batch(result)


def _explode_structs(lists: pa.ListArray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Flatten lists of structs, returning each struct's parent row index and one array per field."""
    row_idx = np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )
    return row_idx, [field.to_numpy() for field in lists.flatten().flatten()]


def _extract_phrases(data: bytes, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Extract byte ranges of single-spaced words as strings, dropping the trailing space."""
    return pa.array(
        [data[start:end][:-1] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.string(),
    )
