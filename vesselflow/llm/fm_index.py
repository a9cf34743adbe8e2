"""An FM-index over word ids that computes matching statistics, vectorized across passages.

It stores neither the text nor its suffix array: only the Burrows-Wheeler transform as a wavelet
tree, the longest common prefix (LCP) array, and the document rank of each suffix
(Ohlebusch, Gog and Kügel 2010). Symbol 0 terminates a passage, and word ids start at 1.
"""

import numpy as np

from vesselflow.llm.words import run_start_mask

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class WaveletTree:
    """A symbol sequence stored as one bit vector per tree level, in the wavelet matrix layout."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self.levels = []
        for bit in range((alphabet_size - 1).bit_length()):
            ones = (symbols >> bit & 1).astype(bool)
            blocks = np.packbits(
                np.pad(ones, (0, 64 - len(ones) % 64)), bitorder="little"
            ).view("<u8")
            counts = np.bitwise_count(blocks).astype(np.int64)
            self.levels.append(
                (blocks, np.cumsum(counts) - counts, len(ones) - counts.sum())
            )
            symbols = np.concatenate([symbols.compress(~ones), symbols.compress(ones)])

    def last_to_first(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Apply the LF mapping: count entries smaller than each symbol, or equal to it and before the position."""
        for bit, (blocks, ones_before, n_zeros) in enumerate(self.levels):
            block = positions >> 6
            ones = ones_before[block] + np.bitwise_count(
                blocks[block] & _LOW_BIT_MASKS[positions & 63]
            )
            zeros = positions - ones
            positions = zeros + (symbols >> bit & 1) * (n_zeros + ones - zeros)
        return positions


class MinSegmentTree:
    """A min segment tree for finding the nearest value below a bound. A zero sentinel follows the values."""

    def __init__(self, values: np.ndarray):
        self.size = 1 << len(values).bit_length()
        levels = [
            np.pad(values, (0, self.size - len(values))).astype(
                np.min_scalar_type(values.max())
            )
        ]
        while len(levels[0]) > 1:
            levels.insert(0, np.minimum(levels[0][::2], levels[0][1::2]))
        self.nodes = np.concatenate([levels[0], *levels])

    def nearest_below(
        self, positions: np.ndarray, bounds: np.ndarray, step: int
    ) -> np.ndarray:
        """Return the index of the nearest value below each bound.

        The search starts at each position, inclusive, and moves right (step 1) or left (step -1).
        """
        node = positions + self.size
        near_side = int(step < 0)
        pending = ascending = np.flatnonzero(self.nodes[node] >= bounds)
        while ascending.size:
            adjacent = node[ascending] + step
            node[ascending] = adjacent >> ((adjacent & 1) == near_side)
            ascending = ascending[self.nodes[node[ascending]] >= bounds[ascending]]
        while (pending := pending[node[pending] < self.size]).size:
            child = 2 * node[pending] + near_side
            node[pending] = child + step * (self.nodes[child] >= bounds[pending])
        return node - self.size


class FMIndex:
    """An FM-index of ``text``, where ``doc_ranks`` holds the 1-based document rank of each symbol."""

    def __init__(self, text: np.ndarray, doc_ranks: np.ndarray, alphabet_size: int):
        suffix_array = _build_suffix_array(text)
        self.size = len(text)
        self.transform = WaveletTree(text[suffix_array - 1], alphabet_size)
        self.shared = MinSegmentTree(_build_lcp_array(text, suffix_array))
        self.owners = MinSegmentTree(doc_ranks[suffix_array])

    def matching_statistics(self, query: np.ndarray, readers: np.ndarray) -> np.ndarray:
        """Return the length of the longest match starting at each symbol of the query passages.

        ``readers`` holds each passage's document rank; only lower-ranked documents can match.
        Uses backward search: a match that cannot be extended is truncated from its end until it can.
        """
        match_lengths = np.zeros(len(query), np.int32)
        pos = np.flatnonzero(query == 0) - 1
        length = np.zeros_like(pos)
        interval = np.repeat([[0], [self.size]], len(pos), axis=1)
        while (active := query[pos] != 0).any():
            pos = pos[active]
            length = length[active]
            readers = readers[active]
            interval = interval[:, active]
            extended = self.transform.last_to_first(
                query[pos], np.ascontiguousarray(interval)
            )
            found = extended[0] < extended[1]
            found[found] = (
                self.owners.nearest_below(extended[0][found], readers[found], 1)
                < extended[1][found]
            )
            interval = np.where(found, extended, interval)
            length = length + found
            mismatched = ~found & (length > 0)
            match_lengths[pos] = length
            pos = pos - ~mismatched
            length[mismatched], interval[:, mismatched] = self._parent(
                *interval[:, mismatched]
            )
        return match_lengths

    def _parent(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and LCP interval of the longest prefix of each match that has more occurrences."""
        lcp = self.shared.nodes[self.shared.size :]
        length = np.maximum(lcp[low], lcp[high])
        bound = np.maximum(length, 1)
        parent_interval = [
            self.shared.nearest_below(low, bound, -1),
            self.shared.nearest_below(high, bound, 1),
        ]
        return length, np.where(length > 0, parent_interval, [[0], [self.size]])


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only tied suffixes. Terminators rank by position."""
    size = len(text)
    order = np.arange(size)
    tied = np.arange(size)
    rank = np.zeros(size, np.int64)
    width = 1
    keys = np.where(text == 0, order, text.astype(np.int64) + size)
    while tied.size:
        key_order = np.argsort(keys)
        suffixes = order[tied][key_order]
        is_run_start = run_start_mask(keys[key_order])
        order[tied], rank[suffixes] = suffixes, np.maximum.accumulate(
            tied * is_run_start
        )
        tied = tied[~(is_run_start & np.roll(is_run_start, -1))]
        keys = rank[order[tied]] * size + rank[order[tied] + width]
        width *= 2
    return order


def _build_lcp_array(text: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the common prefix length, in words, of each suffix and its predecessor in the suffix array."""
    lcp = np.zeros(len(text), np.int32)
    rows = np.arange(1, len(text))
    left = suffix_array[:-1]
    right = suffix_array[1:]
    while rows.size:
        symbols = text[left]
        matching = np.flatnonzero((symbols == text[right]) & (symbols != 0))
        rows = rows[matching]
        left = left[matching] + 1
        right = right[matching] + 1
        lcp[rows] += 1
    return lcp
