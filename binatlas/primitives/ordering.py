"""Running sums, lag and lead over groups of any size.

A window sorts a whole group in one task. This module instead splits each group into range buckets,
scans each bucket independently, and propagates results across bucket boundaries through a summary
table with one row per bucket.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    try_add,
    try_sum,
    when,
)

from binatlas.scratch import materialize, materialize_with_count

RANGE_BUCKET_COLUMN = "_band"


def with_range_buckets(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add a bucket ID that increases with `order` and spreads large groups over many buckets.

    Range boundaries are sampled, so the result is materialized to keep them stable. It is written
    sorted, which compresses well and allows partial aggregation of each group before a shuffle.
    """
    sorted_df = df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    return materialize(sorted_df.withColumn(RANGE_BUCKET_COLUMN, spark_partition_id()))


def scan_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, Column] | None = None,
    previous: Column | None = None,
    following: Column | None = None,
) -> DataFrame:
    """Compute running sums, lag and lead per group of non-null `keys`, in ascending `order`.

    Each entry in `sums` adds `<name>_before`, the sum over the group's preceding rows, and
    `<name>_total`, the group total (null on overflow). `previous` and `following` add columns of
    the same names with the expression's lag and lead, or null if there is no such row. Ties are
    ordered arbitrarily.

    An existing `RANGE_BUCKET_COLUMN` is reused. It must be non-decreasing along `order`.
    """
    sums = sums or {}
    bucketed = (
        df if RANGE_BUCKET_COLUMN in df.columns else with_range_buckets(df, keys, order)
    )
    within_bucket = Window.partitionBy(*keys, RANGE_BUCKET_COLUMN).orderBy(*order)
    across_buckets = Window.partitionBy(*keys).orderBy(RANGE_BUCKET_COLUMN)
    all_buckets = across_buckets.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    bucket_aggs = {}
    cross_bucket_exprs = {}
    output_exprs = {}
    for name, value in sums.items():
        bucket_aggs[f"_{name}"] = try_sum(value)
        cross_bucket_exprs[f"_{name}"] = _exclusive_running_sum(
            col(f"_{name}"), across_buckets
        )
        cross_bucket_exprs[f"{name}_total"] = when(
            count(f"_{name}").over(all_buckets) == count("*").over(all_buckets),
            try_sum(f"_{name}").over(all_buckets),
        )
        output_exprs[f"{name}_before"] = try_add(
            col(f"_{name}"), _exclusive_running_sum(value, within_bucket)
        )
    offset_specs = [
        ("previous", previous, max_by, lag),
        ("following", following, min_by, lead),
    ]
    for name, value, boundary_fn, offset_fn in offset_specs:
        if value is not None:
            value_struct = struct(value.alias("value"))
            bucket_aggs[f"_{name}"] = boundary_fn(value_struct, struct(*order))
            cross_bucket_exprs[f"_{name}"] = offset_fn(f"_{name}").over(across_buckets)
            output_exprs[name] = coalesce(
                offset_fn(value_struct).over(within_bucket), f"_{name}"
            )["value"]

    bucket_summary = (
        bucketed.groupBy(*keys, RANGE_BUCKET_COLUMN)
        .agg(*[aggregate.alias(name) for name, aggregate in bucket_aggs.items()])
        .withColumns(cross_bucket_exprs)
    )
    return (
        bucketed.join(bucket_summary, [*keys, RANGE_BUCKET_COLUMN])
        .withColumns(output_exprs)
        .drop(*bucket_aggs)
    )


def index_distinct_values(df: DataFrame, column: str) -> tuple[DataFrame, int]:
    """Return the distinct values of `column` with a zero-based rank as `slot`, and their count."""
    ranked = scan_in_order(
        df.select(column).distinct(), [], [column], {"values": lit(1)}
    )
    return materialize_with_count(
        ranked.select(column, col("values_before").alias("slot"))
    )


def _exclusive_running_sum(value: Column, window: WindowSpec) -> Column:
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(try_sum(value).over(preceding_rows), lit(0))
