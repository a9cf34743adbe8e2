"""Tokenize documents and split them into chunks that fit a training sequence."""

import json
import os
from collections.abc import Iterator
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from vesselflow.llm.frames import doc_id, text
from vesselflow.llm.words import (
    lengths_to_offsets,
    concat_ranges,
    slice_by_bytes,
    strings_from_buffer,
    to_utf8_bytes,
)

CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

# Number of distinct words passed to the tokenizer per call.
WORDS_PER_CALL = 512

EncodedSlices = Iterator[tuple[slice, np.ndarray, np.ndarray]]


def default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE tokenizer file in ``TOKENIZER_DIR``."""
    return str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")


def tokenize_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int, eos_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split into chunks of at most ``capacity`` tokens.

    Only documents over ``capacity`` are split, and only their first chunk can be partial. Each row has
    ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (packed little-endian uint32).
    A null or empty text yields only ``eos_id``. Duplicate rows and null ids are encoded like any other row.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )
    encode = (
        _encode_by_word
        if _supports_word_encoding(tokenizer_json.value)
        else _encode_texts
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(tokenizer_json.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for batch in batches:
            for rows, ids, offsets in encode(tokenizer, batch["text"]):
                ids_with_eos = np.insert(ids, offsets[1:], eos_id)
                yield _split_into_chunks(
                    batch["doc_id"][rows], ids_with_eos, np.diff(offsets) + 1, capacity
                )

    return docs.select(doc_id(), text().alias("text")).mapInArrow(
        tokenize_partition, CHUNK_SCHEMA
    )


def _split_into_chunks(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    n_chunks = (doc_lengths + capacity - 1) // capacity
    doc_idx = np.repeat(np.arange(len(doc_lengths)), n_chunks)
    chunk_idx = concat_ranges(np.zeros_like(doc_lengths), n_chunks)
    end = doc_lengths[doc_idx] - (n_chunks[doc_idx] - 1 - chunk_idx) * capacity
    length = np.minimum(end, capacity)
    packed_ids = strings_from_buffer(
        ids.astype("<u4"), 4 * lengths_to_offsets(length)
    ).view(pa.binary())
    position_columns = {
        "doc_id": doc_ids.take(doc_idx),
        "piece": np.int32(chunk_idx),
        "start": end - length,
    }
    return pa.record_batch(position_columns | {"length": length, "ids": packed_ids})


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> EncodedSlices:
    """Encode texts in slices, yielding (row slice, token ids, per-text token offsets)."""
    for rows in slice_by_bytes(texts):
        encodings = tokenizer.encode_batch_fast(
            texts[rows].to_pylist(), add_special_tokens=False
        )
        ids = [encoding.ids for encoding in encodings]
        yield rows, np.fromiter(
            chain.from_iterable(ids), np.uint32
        ), lengths_to_offsets([len(text_ids) for text_ids in ids])


def _supports_word_encoding(tokenizer_json: str) -> bool:
    """Return whether the tokenizer is plain byte-level BPE, whose tokens never cross ``_split_words`` boundaries."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    plain_added_tokens = all(
        not (
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(" \n.,")
        )
        for token in config["added_tokens"]
    )
    return (
        (config["normalizer"], config["model"].get("type")) == (None, "BPE")
        and (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
        == ("ByteLevel", False)
        and pre_tokenizer.get("use_regex", True)
        and plain_added_tokens
    )


def _encode_by_word(tokenizer: Tokenizer, texts: pa.Array) -> EncodedSlices:
    """Encode like ``_encode_texts``, but several times faster by tokenizing each distinct word only once."""
    slices = list(slice_by_bytes(texts))
    words, word_offsets_by_slice = zip(
        *(_split_words(to_utf8_bytes(texts[rows])) for rows in slices)
    )
    encoded = pa.chunked_array(words).dictionary_encode().combine_chunks()
    ids, token_offsets = _encode_words(tokenizer, encoded.dictionary)
    lengths = np.diff(token_offsets)
    slice_offsets = lengths_to_offsets([len(slice_words) for slice_words in words])
    del words
    for rows, word_offsets, codes in zip(
        slices,
        word_offsets_by_slice,
        np.split(encoded.indices.to_numpy(), slice_offsets[1:-1]),
    ):
        yield rows, ids[
            concat_ranges(token_offsets[codes], lengths[codes])
        ], lengths_to_offsets(lengths[codes])[word_offsets]


def _split_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Split texts only where the byte-level pre-tokenizer also splits, regardless of context.

    Returns the words and the index of each text's first word.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = lengths_to_offsets([len(text_bytes) for text_bytes in texts])
    # Every non-ASCII Unicode whitespace character starts with one of the four excluded lead bytes.
    is_non_space = (data > 0x20) & (data != 0xC2) & (data - np.uint8(0xE1) > 2)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_single_newline = (
        (data[1:-1] == ord("\n"))
        & is_non_space[:-2]
        & (data[:-2] < 0x80)
        & is_non_space[2:]
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] |= (data[:-1] == ord(" ")) & is_non_space[1:]
    is_boundary[1:-1] |= is_letter[:-1] & (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )
    is_boundary[2:-1] |= is_single_newline
    # Don't split at a text's last byte, because its lookahead byte belongs to the next text.
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return strings_from_buffer(data, boundaries), np.searchsorted(boundaries, offsets)


def _encode_words(
    tokenizer: Tokenizer, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token ids of all words and each word's token offset, derived from token byte lengths."""
    token_byte_lengths = np.zeros(tokenizer.get_vocab_size(), np.int64)
    for token, token_id in tokenizer.get_vocab().items():
        token_byte_lengths[token_id] = len(token)
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        token_byte_lengths[token_id] = len(token.content.encode())
    encodings = (
        tokenizer.encode_batch_fast(
            [word_batch], is_pretokenized=True, add_special_tokens=False
        )[0].ids
        for word_batch in batched(words.to_numpy(zero_copy_only=False), WORDS_PER_CALL)
    )
    ids = np.fromiter(chain.from_iterable(encodings), np.uint32)
    return ids, np.searchsorted(
        lengths_to_offsets(token_byte_lengths[ids]),
        lengths_to_offsets(pc.binary_length(words).to_numpy()),
    )
