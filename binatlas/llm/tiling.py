"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate, groupby
from typing import NamedTuple

_PRIME, _BASE = 2**61 - 1, 1_000_003


class Tile(NamedTuple):
    item_start: int
    text_start: int
    length: int


class _MarkedSequence:
    """A token sequence with its prefix hashes and a mask of tokens not yet marked by a tile."""

    def __init__(self, tokens: Sequence[int]):
        self.tokens = tokens
        # The trailing sentinel stops a match at either end.
        self.free = [True] * len(tokens) + [False]
        self._prefixes = [
            *accumulate(tokens, lambda h, t: (h * _BASE + t) % _PRIME, initial=0)
        ]

    def windows(self, width: int) -> Iterator[tuple[int, int]]:
        """Yield the start and Karp-Rabin hash of every window of `width` unmarked tokens."""
        base_power = pow(_BASE, width, _PRIME)
        run_length = 0
        for end, is_unmarked in enumerate(self.free, 1):
            run_length = run_length + 1 if is_unmarked else 0
            if run_length >= width:
                start = end - width
                yield start, (
                    self._prefixes[end] - self._prefixes[start] * base_power
                ) % _PRIME


def find_greedy_tiles(
    item_tokens: Sequence[int], text_tokens: Sequence[int], min_match: int
) -> list[Tile]:
    """Greedily select non-overlapping matches of at least `min_match` tokens, longest first.

    Ties are broken by the earliest position in the item, then in the text.
    """
    item = _MarkedSequence(item_tokens)
    text = _MarkedSequence(text_tokens)
    tiles = []
    width = 2 * max(min(len(item_tokens), len(text_tokens)), min_match)
    while width > min_match:
        width = max(width // 2, min_match)
        matches = _find_maximal_matches(item, text, width)
        heapq.heapify(matches)
        while matches:
            _, i, j, length = heapq.heappop(matches)
            unmarked = [
                a and b
                for a, b in zip(item.free[i : i + length], text.free[j : j + length])
            ]
            if all(unmarked):
                item.free[i : i + length] = text.free[j : j + length] = [False] * length
                tiles.append(Tile(i, j, length))
                continue
            # This match overlaps an existing tile, so requeue its unmarked runs.
            for is_unmarked, run in groupby(unmarked):
                length = len(list(run))
                if is_unmarked and length >= width:
                    heapq.heappush(matches, (-length, i, j, length))
                i, j = i + length, j + length
    return tiles


def _find_maximal_matches(
    item: _MarkedSequence, text: _MarkedSequence, width: int
) -> list[tuple[int, int, int, int]]:
    """Return all maximal unmarked matches of at least `width` tokens, as heap entries."""

    def is_unmarked_match(i: int, j: int) -> bool:
        return item.free[i] and text.free[j] and item.tokens[i] == text.tokens[j]

    starts_by_hash, matches = defaultdict(list), []
    for i, window_hash in item.windows(width):
        starts_by_hash[window_hash].append(i)
    for j, window_hash in text.windows(width) if starts_by_hash else ():
        for i in starts_by_hash.get(window_hash, ()):
            if not is_unmarked_match(i - 1, j - 1):
                length = 0
                while is_unmarked_match(i + length, j + length):
                    length += 1
                if length >= width:
                    matches.append((-length, i, j, length))
    return matches
