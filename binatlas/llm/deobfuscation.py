"""Transducers that deobfuscate text and track the source offset of each character."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Maps Cyrillic and Greek letters to their Latin lookalikes.
_HOMOGLYPH_MAP = dict(
    zip(
        "АВЕЅІЈКМНОРСТУХаеѕіјорсухԁһԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧαινορ",
        "ABESIJKMHOPCTYXaesijopcyxdhqwABEZHIKMNOPTYXaivop",
        strict=True,
    )
)
# Hyphens, dashes and the minus sign; ideographic full stops; zero-width characters.
_DASHES = "\u2010\u2011\u2012\u2013\u2212"
_FULL_STOPS = "\u3002\uff61"
_INVISIBLE_CHARACTERS = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
# Unicode decomposition tags for stylistic variants. Superscripts are excluded: they mark footnotes.
_COMPATIBILITY_TAGS = (
    "<wide>",
    "<small>",
    "<font>",
    "<circle>",
    "<noBreak>",
    "<compat>",
)

_DIGIT_NAMES = "zero one two three four five six seven eight nine".split()
_DIGIT_NAME_PATTERN = "|".join(_DIGIT_NAMES)
_OPEN, _CLOSE = r"[\[({<] ?", r" ?[\])}>]"


@dataclass(frozen=True)
class Alignment:
    """The output and source spans of each edit in one rewrite pass, in order."""

    outputs: list[tuple[int, int]]
    sources: list[tuple[int, int]]

    def to_source(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty output span back to its source span."""
        return self._origin(start)[0], self._origin(end - 1)[1]

    def _origin(self, position: int) -> tuple[int, int]:
        edit_index = bisect_right(self.outputs, position, key=lambda span: span[0]) - 1
        if edit_index >= 0:
            if position < self.outputs[edit_index][1]:
                return self.sources[edit_index]
            position += self.sources[edit_index][1] - self.outputs[edit_index][1]
        return position, position + 1


@dataclass(frozen=True)
class Transducer:
    """Rewrites each match of `pattern`.

    `trigger` is a simpler prefilter pattern that must match every text that needs rewriting. Arrow
    evaluates it on a whole batch, so most texts skip the slower scan.
    """

    trigger: str
    pattern: re.Pattern
    rewrite: Callable[[re.Match], str]

    def triggered(self, texts: pa.Array) -> np.ndarray:
        return pc.match_substring_regex(texts, self.trigger).to_numpy(
            zero_copy_only=False
        )

    def apply(self, text: str) -> tuple[str, Alignment]:
        alignment, shift = Alignment([], []), 0

        def rewrite_and_record(match: re.Match) -> str:
            nonlocal shift
            replacement, start = self.rewrite(match), match.start() + shift
            alignment.outputs.append((start, start + len(replacement)))
            alignment.sources.append(match.span())
            shift += len(replacement) - len(match[0])
            return replacement

        return self.pattern.sub(rewrite_and_record, text), alignment


def normalise(
    texts: pa.Array, transducers: list[Transducer]
) -> dict[int, tuple[str, list[Alignment]]]:
    """Apply the transducers in order and return each changed text and its alignments by row index."""
    changes_by_row: dict[int, tuple[str, list[Alignment]]] = {}
    for transducer in transducers:
        is_triggered = transducer.triggered(texts)
        rewritten_texts = pa.array(
            [text for text, _ in changes_by_row.values()], pa.string()
        )
        is_triggered[list(changes_by_row)] = transducer.triggered(rewritten_texts)
        for row in np.flatnonzero(is_triggered).tolist():
            text, previous_alignments = changes_by_row.get(row) or (
                texts[row].as_py(),
                [],
            )
            text, alignment = transducer.apply(text)
            if alignment.outputs:
                changes_by_row[row] = text, [*previous_alignments, alignment]
    return changes_by_row


def build_default_transducers() -> list[Transducer]:
    """Build transducers for homoglyphs, spelled-out digits and plus signs, then at signs and dots."""
    return [
        _build_homoglyph_transducer(),
        _build_spelled_digit_transducer(),
        _build_spelled_plus_transducer(),
        _build_bare_at_transducer(),
        _build_separator_transducer(),
    ]


def _build_homoglyph_transducer() -> Transducer:
    replacements = (
        _HOMOGLYPH_MAP | dict.fromkeys(_DASHES, "-") | dict.fromkeys(_FULL_STOPS, ".")
    )
    replacements |= dict.fromkeys(_INVISIBLE_CHARACTERS, "")
    for character in map(chr, range(0x80, 0x20000)):
        if character.isdecimal():
            replacements[character] = str(int(character))
        elif unicodedata.decomposition(character).startswith(_COMPATIBILITY_TAGS):
            normalised = unicodedata.normalize("NFKC", character)
            if len(normalised) == 1 and normalised.isascii():
                replacements[character] = normalised
    trigger = f"[{''.join(sorted(replacements))}]"
    # Python's `re` scans a character class with non-BMP entries linearly, so use a range for those.
    bmp_characters = "".join(
        character for character in replacements if character <= "\uffff"
    )
    pattern = re.compile(f"[{bmp_characters}\U00010000-\U0001ffff]")
    return Transducer(
        trigger, pattern, lambda match: replacements.get(match[0], match[0])
    )


def _build_spelled_digit_transducer() -> Transducer:
    """Convert spelled-out digits and drop separators between them: `five five-five` becomes `555`."""
    pattern = rf"(?ai)(?<![a-z])({_DIGIT_NAME_PATTERN})(?:,?[ -](?=(?:{_DIGIT_NAME_PATTERN})\b)|(?![a-z]))"
    return Transducer(
        rf"(?i)(^|[^a-z])({_DIGIT_NAME_PATTERN})([^a-z]|$)",
        re.compile(pattern),
        lambda match: str(_DIGIT_NAMES.index(match[1].lower())),
    )


def _build_spelled_plus_transducer() -> Transducer:
    return Transducer(
        r"(?i)plus ?[0-9]", re.compile(r"(?ai)\bplus ?(?=[0-9])"), lambda _: "+"
    )


def _build_bare_at_transducer() -> Transducer:
    """Convert `at` to `@` only before a host with an obfuscated dot, or between account and host."""
    label = r"[a-z0-9-]++"
    obfuscated_host = rf"(?:{label}\.)*+{label}(?: dot | ?{_OPEN}(?:dot|\.){_CLOSE})"
    plain_host = rf"(?:{label}\.(?=[a-z0-9]))++[a-z]{{2,}}+(?![\w@%+-])"
    account = r"(?<![\w.%+@-])[a-z]++(?:[0-9_]|\.[a-z0-9])[\w.%+-]*+"
    pattern = rf"(?ai)(?<=\w) at (?={obfuscated_host})|(?P<account>{account}) at (?={plain_host})"
    return Transducer(
        rf"(?i) at [a-z0-9-]+(\.[a-z0-9]| dot | ?{_OPEN})",
        re.compile(pattern),
        lambda match: f"{match['account'] or ''}@",
    )


def _build_separator_transducer() -> Transducer:
    at_pattern = rf" ?{_OPEN}(?:at|@){_CLOSE} ?| @ "
    dot_pattern = rf" ?{_OPEN}(?:dot|\.){_CLOSE} ?| dot "
    return Transducer(
        f"(?i){at_pattern}|{dot_pattern}",
        re.compile(rf"(?ai)(?<=\w)(?:(?P<at>{at_pattern})|{dot_pattern})(?=\w)"),
        lambda match: "@" if match["at"] else ".",
    )
