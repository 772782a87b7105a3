"""Deduplicate to one row per key, using aggregates so skewed keys are reduced before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, struct

# Order a tool's output lines by write time, breaking ties by load order.
WRITE_ORDER = ("written_at", "line_id")


def get_first_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the lowest `order` for each key, preserving nulls in other columns."""
    return _select_row_per_key(rows, keys, order, min_by)


def latest_row(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str] = WRITE_ORDER
) -> DataFrame:
    """Return the row with the highest `order` for each key, preserving nulls in other columns."""
    return _select_row_per_key(rows, keys, order, max_by)


def _select_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    agg_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in keys]
    deduplicated = rows.groupBy(*keys).agg(
        agg_fn(struct(*value_cols), struct(*order)).alias("_row")
    )
    return deduplicated.select(*keys, "_row.*")
