"""Compile template markup into a word-level Glushkov (position) automaton."""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from binatlas.llm.words import ALPHANUMERIC_TABLE, Words, mix64

_TAG_PATTERN = re.compile(r"(<<.*?>>)", re.DOTALL)
_MATCH_ATTRIBUTE_PATTERN = re.compile(r'match="(.*?)"\s*(?:;|>>)', re.DOTALL)
_WILDCARD_PATTERN = re.compile(r"\.(?:(?P<sign>[+*])|\{(?P<least>\d+),(?P<most>\d+)\})")
_ANY_WORD = None
_FILTER_MASK = (1 << 22) - 1
# Number of words between checks for runs over the same text that have converged.
_MEETING_INTERVAL = 32


class TemplateMatch(NamedTuple):
    """A match of template index `template` on the word range `[start, end)` of a text."""

    text: int
    template: int
    start: int
    end: int


class TokenAutomaton:
    """An NFA that matches multiple templates, ignoring case and punctuation.

    Each state represents the last template word consumed. Construction tracks the possible end
    states of the template prefix, so optional regions need no epsilon transitions. `.+` and `.*`
    compile to a state with a wildcard self-loop, so only `.{m,n}` bounds the length of a variable.
    """

    def __init__(self, templates: Sequence[str]):
        self._edges: list[dict[int | None, list[int]]] = [{}]
        self._accepted: dict[int, int] = {}
        self._states_of: list[range] = []
        for template_idx, markup in enumerate(templates):
            first_state = len(self._edges)
            self._accepted.update(
                dict.fromkeys(self._add_template(markup), template_idx)
            )
            self._states_of.append(range(first_state, len(self._edges)))
        if 0 in self._accepted or _ANY_WORD in self._edges[0]:
            raise ValueError(
                "A template needs mandatory wording before any free-text variable"
            )

    def find(self, words: Words) -> Iterator[TemplateMatch]:
        """Yield the shortest match per start position and template, ordered by text and start."""
        starts = self._openings(words.hashes)
        candidates = zip(words.text_at(starts).tolist(), starts.tolist())
        for text_idx, text_candidates in groupby(
            candidates, key=lambda candidate: candidate[0]
        ):
            text_start, text_end = words.offsets[text_idx : text_idx + 2].tolist()
            hashes = words.hashes[text_start:text_end]
            memo = {}
            for _, start in text_candidates:
                for template_idx, end in sorted(
                    self._run(hashes, start - text_start, memo).items()
                ):
                    yield TemplateMatch(text_idx, template_idx, start - text_start, end)

    def _run(self, hashes: np.ndarray, start: int, memo: dict) -> dict[int, int]:
        """Return the end position of each template's shortest match beginning at `start`.

        An unbounded variable can scan to the end of the text. To avoid repeating that scan for
        every start, a run that reaches the same position and states as one in `memo` reuses that
        run's remaining matches.
        """
        states, match_ends = {0}, {}
        for end, word_hash in enumerate(map(int, hashes[start:]), start + 1):
            states = {
                target
                for state in states
                for key in (word_hash, _ANY_WORD)
                for target in self._edges[state].get(key, ())
            }
            for state in states & self._accepted.keys():
                match_ends[self._accepted[state]] = end
                states.difference_update(self._states_of[self._accepted[state]])
            if not states:
                break
            if end % _MEETING_INTERVAL == 0:
                cached_ends = memo.setdefault((end, frozenset(states)), match_ends)
                if cached_ends is not match_ends:
                    match_ends.update(
                        {idx: pos for idx, pos in cached_ends.items() if pos > end}
                    )
                    break
        return match_ends

    def _openings(self, hashes: np.ndarray) -> np.ndarray:
        """Find candidate start positions with a vectorized check of the first two transitions."""
        successors = defaultdict(set)
        for first_word, states in self._edges[0].items():
            for state in states:
                is_accepting = state in self._accepted
                successors[first_word].update(
                    [_ANY_WORD] if is_accepting else self._edges[state]
                )
        first_word_filter = np.zeros(_FILTER_MASK + 1, bool)
        first_word_filter[[word & _FILTER_MASK for word in successors]] = True
        starts = np.flatnonzero(first_word_filter[hashes & _FILTER_MASK])

        unigrams = np.array(
            [word for word in successors if _ANY_WORD in successors[word]], np.int64
        )
        bigrams = [
            (a, b) for a in successors for b in successors[a] if b is not _ANY_WORD
        ]
        left, right = np.array(bigrams, np.int64).reshape(-1, 2).T.copy()
        next_hashes = hashes[np.minimum(starts + 1, len(hashes) - 1)]
        matches_bigram = np.isin(
            mix64(mix64(hashes[starts])) ^ mix64(next_hashes),
            mix64(mix64(left)) ^ mix64(right),
        )
        return starts[matches_bigram | np.isin(hashes[starts], unigrams)]

    def _add_template(self, markup: str) -> set[int]:
        end_states, optional_stack = {0}, []
        for part in _TAG_PATTERN.split(markup):
            if part.startswith("<<beginOptional"):
                optional_stack.append(end_states)
            elif part.startswith("<<endOptional") and optional_stack:
                end_states = end_states | optional_stack.pop()
            elif part.startswith("<<var") and (
                attribute_match := _MATCH_ATTRIBUTE_PATTERN.search(part)
            ):
                end_states = self._add_variable(end_states, attribute_match[1])
            elif part.startswith("<<"):
                raise ValueError(f"Unexpected {part} in a template")
            else:
                end_states = self._add_wording(end_states, part)
        if optional_stack:
            raise ValueError("A template has <<beginOptional>> without <<endOptional>>")
        return end_states

    def _add_variable(self, end_states: set[int], pattern: str) -> set[int]:
        wildcard = _WILDCARD_PATTERN.fullmatch(pattern)
        if not wildcard:
            return set().union(
                *(
                    self._add_wording(end_states, choice)
                    for choice in pattern.split("|")
                )
            )
        if wildcard["sign"]:
            (loop_state,) = self._add_word(end_states, _ANY_WORD)
            self._edges[loop_state][_ANY_WORD] = [loop_state]
            return (
                {loop_state} if wildcard["sign"] == "+" else end_states | {loop_state}
            )
        states_by_length = [end_states]
        for _ in range(int(wildcard["most"])):
            states_by_length.append(self._add_word(states_by_length[-1], _ANY_WORD))
        return set().union(*states_by_length[int(wildcard["least"]) :])

    def _add_wording(self, end_states: set[int], literal: str) -> set[int]:
        if literal.strip():
            for word_hash in Words.of(
                pa.array([literal]), ALPHANUMERIC_TABLE
            ).hashes.tolist():
                end_states = self._add_word(end_states, word_hash)
        return end_states

    def _add_word(self, end_states: set[int], word_hash: int | None) -> set[int]:
        target = len(self._edges)
        self._edges.append({})
        for state in end_states:
            self._edges[state].setdefault(word_hash, []).append(target)
        return {target}
