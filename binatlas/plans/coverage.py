"""Queries on the coverage table."""

from pyspark.sql import DataFrame, SparkSession

from binatlas import storage
from binatlas.jobs.publish import split_valid_coverage
from binatlas.jobs.upserts import LatestCoverageTable, split_into_backfill_batches
from binatlas.operators import sketches
from binatlas.operators.coverage import MAIN_MEASURES, MEASUREMENT_KEY
from binatlas.primitives.columns import parse_numbers
from binatlas.scratch import new_scratch_path
from binatlas.sources.sinks import write_parquet
from binatlas.sources.tables import Tables


def number_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the main measures of each coverage row as numbers. Unparsable values become null."""
    coverage = Tables(spark, data_dir).coverage.select("line_id", *MAIN_MEASURES)
    return parse_numbers(coverage, MAIN_MEASURES)


def coverage_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid coverage rows, quarantine the rest, and count rows by sample and verdict."""
    output = output or new_scratch_path(spark, "validated-coverage")
    return split_valid_coverage(Tables(spark, data_dir).coverage, output)


def coverage_latest_upsert(
    spark: SparkSession, data_dir: str, batches: int = 3, output: str | None = None
) -> DataFrame:
    """Upsert all coverage in batches, keeping the latest record per sample and contig."""
    path = storage.join_path(
        output or new_scratch_path(spark, "upserts"), "latest_coverage"
    )
    target = LatestCoverageTable(spark, path)
    for batch in split_into_backfill_batches(Tables(spark, data_dir).coverage, batches):
        target.upsert(target.table.next_batch_id(), batch)
    return target.read().select(
        *MEASUREMENT_KEY, "line_id", *MAIN_MEASURES, "written_at"
    )


def approx_study_cardinalities(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write per-study sketches and estimate distinct counts of contigs and bins with reads."""
    tables = Tables(spark, data_dir)
    study_sketches = sketches.study_sketches(
        tables.coverage, tables.assignments, tables.registry
    )
    path = storage.join_path(
        output or new_scratch_path(spark, "sketches"), "study_sketches.parquet"
    )
    return sketches.estimate_cardinalities(write_parquet(study_sketches, path))


def approx_depth_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate contig depth quantiles for each sample."""
    return sketches.estimate_depth_quantiles(Tables(spark, data_dir).coverage)
