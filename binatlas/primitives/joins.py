"""Many-to-one joins that let adaptive query execution (AQE) split skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, whose join keys may be skewed, to a `lookup` with few rows per key.

    The join is null-safe: null keys match each other, as in a group-by. This also affects the plan.
    A lookup aggregated on `keys` is already partitioned by them, but Spark splits a skewed partition
    only if both sides come directly from a shuffle. Null-safe keys force that shuffle on the lookup.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return df.join(lookup.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to every row.

    Aggregates first and joins back, because a window would send a whole group to one task.
    """
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return join_lookup(df, df.groupBy(*keys).agg(*agg_exprs), keys)
