"""Byte-pair encoding (BPE) using dynamic programming instead of iterative merging.

A token sequence is a valid BPE encoding if and only if every adjacent pair is *compatible*:
encoding their concatenation returns the same two tokens (Berglund and van der Merwe, 2023).
Each prefix of a text therefore has a unique last token, the one compatible with the last token of
the preceding text. A forward pass fills this table, and backtracking recovers the tokens.
"""

import math
from itertools import pairwise

import ahocorasick

_NO_MERGE_RANK = math.inf


class PrefixTableEncoder:
    """BPE encoder. `ranks` maps merged text to its priority: lowest rank first, then leftmost."""

    # Maximum number of cached pair compatibility results.
    CACHED_PAIRS = 300_000

    def __init__(self, ranks: dict[str, float]):
        self._ranks = ranks
        self._histories: dict[str, list[tuple[float, str, str]]] = {}
        # Compatibility cache: token -> preceding token -> whether the pair is valid.
        self._may_follow = {token: {} for token in ranks if len(token) > 1}
        self._judged = 0
        self._matcher = ahocorasick.Automaton()
        for token, pair_cache in self._may_follow.items():
            self._matcher.add_word(token, (token, len(token) - 1, pair_cache))
        self._matcher.make_automaton()

    def tokens(self, text: str) -> list[str]:
        """Tokenize `text`. An unmerged character is its own token, even if out of vocabulary."""
        # last_token[i] ends the prefix of length i. It stays one character if no longer token fits.
        last_token, resolved_end = ["", *text], -1
        for end, (token, lookback, pair_cache) in self._matcher.iter(text):
            if end != resolved_end:
                is_valid = pair_cache.get(last_token[end - lookback])
                if is_valid or (
                    is_valid is None and self._judge(last_token[end - lookback], token)
                ):
                    last_token[end + 1], resolved_end = token, end

        tokens, position = [], len(text)
        while position:
            tokens.append(last_token[position])
            position -= len(last_token[position])
        return tokens[::-1]

    def _judge(self, left: str, right: str) -> bool:
        self._judged += 1
        if self._judged % self.CACHED_PAIRS == 0:
            for pair_cache in self._may_follow.values():
                pair_cache.clear()
        is_reachable = len(self._history(right)) == len(right)
        is_valid = is_reachable and (not left or self._compatible(left, right))
        self._may_follow[right][left] = is_valid
        return is_valid

    def _compatible(self, left: str, right: str) -> bool:
        """Replay both tokens' merges and check that no cross-boundary merge takes priority."""
        left_merges = self._history(left)
        right_merges = self._history(right)
        left_edge = left[-1]
        right_edge = right[0]
        i = 0
        j = 0
        while True:
            left_rank = left_merges[i][0]
            right_rank = right_merges[j][0]
            boundary_rank = self._ranks.get(left_edge + right_edge, _NO_MERGE_RANK)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == _NO_MERGE_RANK:
                return True
            if left_rank <= right_rank:
                left_edge, i = left_merges[i][2], i + 1
            else:
                right_edge, j = right_merges[j][1], j + 1

    def _history(self, token: str) -> list[tuple[float, str, str]]:
        """Return (rank, first symbol, last symbol) after each merge in `token`, plus a sentinel."""
        if token not in self._histories:
            symbols, history, rank = list(token), [], 0.0
            while rank != _NO_MERGE_RANK:
                ranks = [
                    self._ranks.get(a + b, _NO_MERGE_RANK) for a, b in pairwise(symbols)
                ]
                rank = min(ranks, default=_NO_MERGE_RANK)
                if rank != _NO_MERGE_RANK:
                    index = ranks.index(rank)
                    symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
                history.append((rank, symbols[0], symbols[-1]))
            self._histories[token] = history
        return self._histories[token]
