"""Numeric parsing and arithmetic expressions that do not raise on invalid values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, when

# Optional sign, ASCII digits with an optional point, optional exponent, surrounding whitespace.
NUMBER_PATTERN = (
    r"\A\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
)
# Fast path for typical tool output. Too short to overflow, so it needs no infinity check.
PLAIN_DECIMAL_PATTERN = r"\A[0-9]{1,99}+(?:\.[0-9]*+)?\z"
BIGINT_LIMIT = 2.0**63


def to_number(text: Column) -> Column:
    """Parse `text` as a finite double, returning null if it is invalid.

    Stricter than a cast, which would also accept `NaN`, `inf`, `12d` and `0x1p3`.
    """
    value = text.try_cast("double")
    return when(text.rlike(PLAIN_DECIMAL_PATTERN), value).when(
        text.rlike(NUMBER_PATTERN), finite_or_null(value)
    )


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < math.inf, value)


def to_bigint(value: Column) -> Column:
    """Cast `value` to bigint, truncating toward zero. Return null if it is out of range."""
    return when(
        (value >= -BIGINT_LIMIT) & (value < BIGINT_LIMIT), value.try_cast("bigint")
    )


def is_whole_number(value: Column, at_least: int) -> Column:
    """Check whether `value` is a whole number >= `at_least`. Return false for null."""
    return value.isNotNull() & (value >= at_least) & (value == rint(value))


def total(value: Column | str) -> Column:
    """Sum `value`, returning 0 if all values are null."""
    return coalesce(F.sum(value), lit(0.0))
