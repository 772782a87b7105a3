"""Queries on requested and stored sequencing runs."""

from pyspark.sql import DataFrame, SparkSession

from binatlas.jobs.read_audit import save_accession_report, save_retry_list
from binatlas.operators import read_sets
from binatlas.scratch import new_scratch_path
from binatlas.sources.tables import Tables


def accession_list(spark: SparkSession, data_dir: str, limit: int = 0) -> DataFrame:
    """Return the requested run accessions with whitespace, blank lines and comments removed."""
    return read_sets.clean_accessions(Tables(spark, data_dir).accession_lines, limit)


def accession_limit(spark: SparkSession, data_dir: str, limit: int = 50) -> DataFrame:
    """Audit the first `limit` runs as a trial, or all runs if `limit` is 0 or less."""
    accessions = accession_list(spark, data_dir, limit)
    layouts = read_sets.read_layout(accessions, Tables(spark, data_dir).read_files)
    return layouts.drop("target_1", "target_2")


def accession_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a report that counts and lists successful and failed runs."""
    layouts = accession_limit(spark, data_dir, limit=0)
    return save_accession_report(
        layouts, output or new_scratch_path(spark, "read-audit")
    )


def fetch_retry_list(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the list of runs that still need fetching."""
    output = output or new_scratch_path(spark, "read-audit")
    read_files = Tables(spark, data_dir).read_files
    return save_retry_list(accession_list(spark, data_dir), read_files, output)


def unclaimed_read_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored read files that are not used by any successful run."""
    read_files = Tables(spark, data_dir).read_files
    return read_sets.find_unused_files(accession_list(spark, data_dir), read_files)
