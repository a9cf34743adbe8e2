"""Greedy string tiling with running Karp-Rabin matching (Wise 1993), for one pair of token lists."""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate, groupby

_MODULUS = 2**61 - 1
_BASE = 0x1F3D5B79A6C4E2B1


def greedy_tiles(
    pattern: Sequence[int], text: Sequence[int], min_match: int
) -> list[tuple[int, int, int]]:
    """Return non-overlapping matches as (pattern start, text start, length), longest first.

    Each pass finds the maximal matches of at least the search length and marks them in order; the
    search length is then halved. Ties are broken by earliest position in the pattern, then in the text.
    """
    pattern_unmarked = [True] * len(pattern)
    text_unmarked = [True] * len(text)
    tiles = []
    search_length = 2 * max(len(pattern), min_match)
    while search_length > min_match and sum(pattern_unmarked) >= min_match:
        search_length = max(min_match, search_length // 2)
        heap = sorted(
            _maximal_matches(
                pattern, text, pattern_unmarked, text_unmarked, search_length
            )
        )
        while heap:
            neg_length, p, t = heapq.heappop(heap)
            length = -neg_length
            unmarked = [
                pattern_unmarked[p + offset] and text_unmarked[t + offset]
                for offset in range(length)
            ]
            if all(unmarked):
                pattern_unmarked[p : p + length] = text_unmarked[t : t + length] = [
                    False
                ] * length
                tiles.append((p, t, length))
            else:
                for start, end in _unmarked_runs(unmarked, search_length):
                    heapq.heappush(heap, (start - end, p + start, t + start))
    return tiles


def _maximal_matches(
    pattern: Sequence[int],
    text: Sequence[int],
    pattern_unmarked: list[bool],
    text_unmarked: list[bool],
    search_length: int,
) -> Iterator[tuple[int, int, int]]:
    """Yield (-length, pattern start, text start) for each maximal unmarked match, verified token by token."""

    def is_unmarked_match(p: int, t: int) -> bool:
        in_bounds = 0 <= p < len(pattern) and 0 <= t < len(text)
        return (
            in_bounds
            and pattern_unmarked[p]
            and text_unmarked[t]
            and pattern[p] == text[t]
        )

    positions_by_hash = defaultdict(list)
    for p, window_hash in _rolling_hashes(pattern, pattern_unmarked, search_length):
        positions_by_hash[window_hash].append(p)
    for t, window_hash in _rolling_hashes(text, text_unmarked, search_length):
        for p in positions_by_hash.get(window_hash, ()):
            if not is_unmarked_match(p - 1, t - 1):
                length = 0
                while is_unmarked_match(p + length, t + length):
                    length += 1
                if length >= search_length:
                    yield -length, p, t


def _rolling_hashes(
    tokens: Sequence[int], unmarked: list[bool], size: int
) -> Iterator[tuple[int, int]]:
    """Yield the start position and Karp-Rabin hash of every unmarked window."""
    shift = pow(_BASE, size, _MODULUS)
    for start, end in _unmarked_runs(unmarked, size):
        prefix_hashes = list(
            accumulate(
                tokens[start:end],
                lambda acc, token: (acc * _BASE + token) % _MODULUS,
                initial=0,
            )
        )
        for offset in range(end - start - size + 1):
            yield start + offset, (
                prefix_hashes[offset + size] - prefix_hashes[offset] * shift
            ) % _MODULUS


def _unmarked_runs(unmarked: list[bool], min_length: int) -> Iterator[tuple[int, int]]:
    end = 0
    for is_unmarked, run in groupby(unmarked):
        start, end = end, end + len(list(run))
        if is_unmarked and end - start >= min_length:
            yield start, end
