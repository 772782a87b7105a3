"""Contig assignments and bin scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    lit,
    monotonically_increasing_id,
    when,
)

from binatlas.operators.studies import with_study
from binatlas.primitives.columns import (
    parse_numeric_column,
    parse_numbers,
    select_columns,
)
from binatlas.primitives.joins import join_lookup
from binatlas.primitives.picking import get_first_row_per_key

# Sort keys that define load order, for loaded tables and for rows read from a delivery respectively.
LOAD_ORDERS = (("line_id",), ("manifest_line", "_position"))


def get_contig_bin_map(assignments: DataFrame) -> DataFrame:
    """Return `(contig, mag_id)` for assignments where both are non-null, keeping duplicates."""
    selected = select_columns(assignments, "binning", ["contig", "bin"])
    return selected.filter("contig IS NOT NULL AND bin IS NOT NULL").toDF(
        "contig", "mag_id"
    )


def count_assignments(assignments: DataFrame) -> DataFrame:
    """Return each distinct `(contig, mag_id)` pair with its row count in `copies`."""
    return (
        get_contig_bin_map(assignments)
        .groupBy("contig", "mag_id")
        .agg(count("*").alias("copies"))
    )


def get_distinct_memberships(assignments: DataFrame) -> DataFrame:
    """Return the distinct `(contig, mag_id)` pairs."""
    return get_contig_bin_map(assignments).distinct()


def join_summaries(
    assignments: DataFrame, summaries: DataFrame, within: str
) -> DataFrame:
    """Perform a null-safe full outer join of assignments and summaries on `within` and `bin`.

    Spark cannot split skewed partitions in a full outer join but can in a left join, so this is
    implemented as a left join unioned with the unmatched summaries.
    """
    join_keys = [within, "bin"]
    unmatched = join_lookup(
        summaries, assignments.select(*join_keys).distinct(), join_keys, "left_anti"
    )
    joined = join_lookup(assignments, summaries, join_keys, "left")
    return joined.unionByName(unmatched, allowMissingColumns=True)


def get_first_scores(
    scores: DataFrame, order_by: Sequence[str] | None = None
) -> DataFrame:
    """Return `(mag_id, bin_score)` from the first row of each bin, even if that score is null.

    Rows are ordered by `order_by`, falling back to load order and then to the current row order.
    If there is no `bin_score` column, every score is null.
    """
    if order_by is None:
        order_by = next(
            (order for order in LOAD_ORDERS if set(order) <= set(scores.columns)), ()
        )
    df = select_columns(scores, "bin score", ["bin", *order_by], optional=["bin_score"])
    if "bin_score" not in df.columns:
        df = df.withColumn("bin_score", lit(None).cast("double"))
    if not order_by:
        df = df.withColumn("_arrival", monotonically_increasing_id())
        order_by = ["_arrival"]
    bin_scores = parse_numbers(df, ["bin_score"]).filter("bin IS NOT NULL")
    first_scores = get_first_row_per_key(bin_scores, ["bin"], order_by)
    return first_scores.select(col("bin").alias("mag_id"), "bin_score")


def get_first_summaries(summaries: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return each bin's first loaded `mag_id`, `line_id`, `sample_id` and numeric `measures`."""
    df = summaries.filter("bin IS NOT NULL").select(
        col("bin").alias("mag_id"), "line_id", "sample_id", *measures
    )
    return get_first_row_per_key(parse_numbers(df, measures), ["mag_id"], ["line_id"])


def get_bin_quality(summaries: DataFrame) -> DataFrame:
    """Return each bin's first loaded `bin_score`, `completeness` and `redundancy`."""
    first_summaries = get_first_summaries(
        summaries, ["bin_score", "scg_completeness", "scg_redundancy"]
    )
    return first_summaries.withColumnsRenamed(
        {"scg_completeness": "completeness", "scg_redundancy": "redundancy"}
    )


def check_score_agreement(summaries: DataFrame) -> DataFrame:
    """Add `distinct_scores` to `get_bin_quality` output; values above 1 mean conflicting scores."""
    score_counts = summaries.groupBy(col("bin").alias("mag_id")).agg(
        count_distinct(parse_numeric_column(summaries, "bin_score")).alias(
            "distinct_scores"
        )
    )
    return get_bin_quality(summaries).join(score_counts, "mag_id")


def count_quality_tiers(summaries: DataFrame, registry: DataFrame) -> DataFrame:
    """Count bins per study and quality tier, using MIMAG completeness and redundancy thresholds."""
    completeness = col("completeness")
    redundancy = col("redundancy")
    tier = (
        when(completeness.isNull() | redundancy.isNull(), "unrated")
        .when((completeness > 90) & (redundancy < 5), "high")
        .when((completeness >= 50) & (redundancy < 10), "medium")
        .otherwise("low")
    )
    tier_counts = (
        with_study(get_bin_quality(summaries), registry)
        .groupBy("study_id", tier.alias("tier"))
        .agg(count("*").alias("bins"), avg("bin_score").alias("mean_score"))
    )
    share = col("bins") / F.sum("bins").over(Window.partitionBy("study_id"))
    return tier_counts.select(
        "study_id", "tier", "bins", share.alias("study_share"), "mean_score"
    )


def find_name_collisions(assignments: DataFrame) -> DataFrame:
    """Find contigs with multiple assignments, which inflate read counts, and label the cause."""
    cause = (
        when(col("samples") > 1, "name_reused")
        .when(col("bins") > 1, "several_bins")
        .otherwise("repeated_line")
    )
    df = assignments.dropna(subset=["contig", "bin"]).select(
        "contig", "bin", "sample_id"
    )
    # Most contigs are assigned once, so run the expensive distinct counts on duplicates only.
    duplicate_contigs = (
        df.groupBy("contig").count().filter("count > 1").toDF("contig", "assignments")
    )
    return (
        join_lookup(df, duplicate_contigs, ["contig"])
        .groupBy("contig", "assignments")
        .agg(
            count_distinct("bin").alias("bins"),
            count_distinct("sample_id").alias("samples"),
            F.min("bin").alias("first_bin"),
            F.max("bin").alias("last_bin"),
        )
        .withColumn("cause", cause)
    )
