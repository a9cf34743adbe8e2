"""Words of Arrow text batches as numpy ranges, so that no Python object is made per word."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from vesselflow.llm.frames import text

# Texts are worked on in slices of about this size, which bounds memory and suits the CPU's cache.
SLICE_BYTES = 1 << 20

# What a row costs a slice beside its text, so that a slice of empty texts is bounded too.
ROW_BYTES = 128

# Byte tables for ``Words``: 1 where the byte belongs to a word.
NOT_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class TokenizedTexts:
    """The words of some UTF-8 texts, which lie in ``data`` with a line break after each.

    Word ``i`` is ``data[starts[i]:ends[i]]`` and belongs to text ``owner[i]``. Text ``t`` begins
    at byte ``offsets[t]`` and at word ``first[t]``, and has ``counts[t]`` words.
    """

    def __init__(self, texts: list[bytes], word_bytes: bytes = NOT_SPACE):
        joined = b"\n".join([*texts, b""])
        self.data = np.frombuffer(joined, np.uint8)
        self.inside = np.frombuffer(joined.translate(word_bytes), np.bool_)
        edges = np.flatnonzero(np.diff(self.inside, prepend=False))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.offsets = lengths_to_offsets([len(one) + 1 for one in texts])
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)
        self.owner = np.repeat(np.arange(len(texts)), self.counts)

    def hashes(self) -> np.ndarray:
        return range_hashes(self.data, self.starts, self.ends)

    def strings(self) -> pa.Array:
        return strings_from_buffer(
            self.data[self.inside], lengths_to_offsets(self.ends - self.starts)
        )

    def single_spaced(self) -> tuple[bytes, np.ndarray]:
        """All words with one space after each, and the offset of every word and of the end."""
        data, kept = self.data.copy(), self.inside.copy()
        data[self.ends], kept[self.ends] = ord(" "), True
        return data[kept].tobytes(), lengths_to_offsets(self.ends - self.starts + 1)

    def windows(self, size: int) -> np.ndarray:
        """The first word of every run of ``size`` words that stays within one text."""
        last_owner = self.owner[size - 1 :]
        return np.flatnonzero(self.owner[: len(last_owner)] == last_owner)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def strings_from_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The pieces of UTF-8 ``data`` between consecutive ``offsets``, without copying it."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``start, ..., start + length - 1``, one after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in at least one of the half-open intervals."""
    depth = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(depth[:size]) > 0


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Which values differ from the one before; the first always does."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def mix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: every input bit reaches every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every byte range, read eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = (eights[starts] & _BYTE_MASKS[np.minimum(lengths, 8)]) + lengths.astype(
        np.uint64
    ) * _GOLDEN_GAMMA
    longer = np.flatnonzero(lengths > 8)
    n_further = (lengths[longer] - 1) // 8
    owner = np.repeat(longer, n_further)
    step = concat_ranges(np.ones_like(longer), n_further)
    at = starts[owner] + 8 * step
    further = (eights[at] & _BYTE_MASKS[np.minimum(ends[owner] - at, 8)]) + step.astype(
        np.uint64
    ) * _GOLDEN_GAMMA
    np.add.at(hashes, owner, mix64(further))
    return mix64(hashes)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """The Karp-Rabin hash of every run of ``size`` consecutive values."""
    n_windows = max(0, len(hashes) - size + 1)
    windows = hashes[:n_windows].copy()
    for step in range(1, size):
        windows *= _GOLDEN_GAMMA
        windows += hashes[step : step + n_windows]
    return windows


def slice_by_bytes(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut a batch between its texts into parts of about ``size`` bytes."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy() + ROW_BYTES, dtype=np.int64)
    for start, stop in pairwise(
        [*np.flatnonzero(run_start_mask(ends // size)).tolist(), len(texts)]
    ):
        yield slice(start, stop)


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` again, in slices by the size of their ``text``."""
    for batch in batches:
        for rows in slice_by_bytes(batch["text"]):
            yield batch[rows]


def apply_text_udf(
    function: Callable[[pa.Array], pa.Array], returns: str, size: int = SLICE_BYTES
) -> Column:
    """A column that ``function`` computes from slices of the ``text`` column, which hold no nulls."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[rows]) for rows in slice_by_bytes(texts, size)]
        )

    # Marked nondeterministic so that a filter on the result does not get an evaluation of its own.
    return F.arrow_udf(apply, returns).asNondeterministic()(text())
