"""Parse, validate and deduplicate per-contig read coverage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    when,
)

from binatlas.functions.numbers import is_whole_number
from binatlas.functions.text import null_to_empty
from binatlas.primitives.columns import (
    parse_numeric_column,
    parse_numbers,
    select_columns,
    strip_header_hash,
)
from binatlas.primitives.joins import join_lookup
from binatlas.primitives.picking import WRITE_ORDER, latest_row
from binatlas.scratch import materialize

MEASUREMENT_KEY = ("sample_id", "rname")
MAIN_MEASURES = ("endpos", "numreads", "covbases", "meandepth")
ALL_MEASURES = ("startpos", *MAIN_MEASURES, "coverage", "meanbaseq", "meanmapq")


def select_contig_measure(coverage: DataFrame, measure: str) -> DataFrame:
    """Select `contig`, `measure` parsed as a number, and `sample_id` if present.

    A leading `#` in column names is ignored, and rows with a null contig name are dropped.
    """
    selected = select_columns(
        strip_header_hash(coverage),
        "coverage",
        ["rname", measure],
        optional=["sample_id"],
    )
    contig_rows = selected.filter("rname IS NOT NULL").withColumnRenamed(
        "rname", "contig"
    )
    return parse_numbers(contig_rows, [measure])


def parse_measurements(
    coverage: DataFrame, measures: Sequence[str] = MAIN_MEASURES
) -> DataFrame:
    """Drop rows with a null sample or contig, and parse `measures` as numbers."""
    keyed_rows = coverage.dropna(subset=list(MEASUREMENT_KEY))
    return parse_numbers(
        keyed_rows.select(*MEASUREMENT_KEY, *WRITE_ORDER, *measures), measures
    )


def latest_coverage(
    coverage: DataFrame,
    measures: Sequence[str] = MAIN_MEASURES,
    by_contig: bool = False,
) -> DataFrame:
    """Return the latest measurement per sample and contig, even if its values are unparsable.

    `by_contig` partitions by `rname`, so a downstream join or aggregation on that key can reuse the
    shuffle. A single task then reads all rows for a contig (one per mapping run).
    """
    measurements = parse_measurements(coverage, measures)
    if by_contig:
        return latest_row(
            measurements.repartition("rname"), ["rname", "sample_id"]
        ).select(measurements.columns)
    return latest_row(measurements, MEASUREMENT_KEY)


def validate_coverage(coverage: DataFrame) -> DataFrame:
    """Add a `verdict` to every row: `valid`, or the reason it would distort the totals.

    For a duplicated `line_id`, one copy is validated and the others are marked `replayed`.
    """
    line_counts = coverage.groupBy("line_id").agg(count("*").alias("_copies"))
    duplicate_counts = materialize(line_counts.filter("_copies > 1"))
    # Only replayed lines need full-row deduplication; the rest only need an anti join on the ID.
    unique_rows = join_lookup(
        coverage, duplicate_counts.select("line_id"), ["line_id"], "left_anti"
    )
    deduplicated = materialize(
        join_lookup(coverage, duplicate_counts, ["line_id"]).distinct()
    )
    originals = unique_rows.unionByName(deduplicated.drop("_copies"))
    replays = _repeat_rows(deduplicated, col("_copies") - 1).drop("_copies")
    return originals.withColumn(
        "verdict", _content_validation_expr(coverage)
    ).unionByName(replays.withColumn("verdict", lit("replayed")))


def count_validation_results(validated: DataFrame) -> DataFrame:
    """Count rows per sample and verdict, reporting a null `sample_id` as an empty string."""
    return validated.groupBy(
        null_to_empty("sample_id").alias("sample_id"), "verdict"
    ).agg(count("*").alias("row_count"))


def _content_validation_expr(coverage: DataFrame) -> Column:
    length, reads, covered_bases = (
        parse_numeric_column(coverage, name)
        for name in ("endpos", "numreads", "covbases")
    )
    return (
        when(col("sample_id").isNull(), "no_sample")
        .when(col("rname").isNull(), "no_contig")
        .when(~is_whole_number(length, at_least=1), "bad_length")
        .when(~is_whole_number(reads, at_least=0), "bad_reads")
        .when((covered_bases < 0) | (covered_bases > length), "bad_covbases")
        .otherwise("valid")
    )


def _repeat_rows(df: DataFrame, times: Column, chunk_size: int = 100_000) -> DataFrame:
    """Repeat each row `times` times, shuffling chunks before exploding them to avoid task skew."""
    offsets = sequence(lit(0).cast("bigint"), times - 1, lit(chunk_size))
    chunks = df.withColumn("_start", explode(offsets)).repartition("line_id", "_start")
    copies = array_repeat(
        lit(0), least(times - col("_start"), lit(chunk_size)).cast("int")
    )
    return chunks.withColumn("_copy", explode(copies)).drop("_start", "_copy")
