"""Helper expressions for string columns."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    btrim,
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    nullif,
    regexp_extract,
    rtrim,
    size,
    split,
    substr,
    translate,
    try_element_at,
    when,
)

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing ASCII whitespace from `text`."""
    return btrim(text, lit(ASCII_WHITESPACE))


def remove_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace from `text`, including internal whitespace."""
    return translate(text, ASCII_WHITESPACE, "")


def is_null_or_empty(text: Column) -> Column:
    """Check whether `text` is null or empty. Whitespace-only strings do not count as empty."""
    return text.isNull() | (text == "")


def empty_to_null(text: Column) -> Column:
    return nullif(text, lit(""))


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def strip_trailing_slashes(folder: Column) -> Column:
    return rtrim(folder, lit("/"))


def concat_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Join the labels whose condition is true into a comma-separated string, preserving order."""
    return concat_ws(
        ",", *[when(condition, label) for label, condition in conditions.items()]
    )


def normalize_path(path: Column) -> Column:
    """Normalize a path lexically: `a//b`, `./a/b` and `a/../a/b` all become `a/b`.

    A leading `/`, `../` or `scheme://host/` is preserved.
    """
    root = regexp_extract(path, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://[^/]*)?/", 0)

    def apply_segment(acc: Column, segment: Column) -> Column:
        can_resolve_parent = coalesce(try_element_at(acc, lit(-1)) != "..", root != "")
        return (
            when(segment.isin("", "."), acc)
            .when(
                (segment == "..") & can_resolve_parent,
                F.filter(acc, lambda _, i: i < size(acc) - 1),
            )
            .otherwise(concat(acc, array(segment)))
        )

    segments = split(substr(path, length(root) + 1), "/")
    resolved = aggregate(segments, array().cast("array<string>"), apply_segment)
    return concat(root, array_join(resolved, "/"))
