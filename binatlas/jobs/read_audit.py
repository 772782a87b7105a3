"""Audit the sequencing runs in an accession list. Nothing is downloaded, moved or deleted."""

from pyspark.sql import DataFrame, SparkSession

from binatlas import storage
from binatlas.operators import read_sets
from binatlas.scratch import materialize
from binatlas.sources import sinks
from binatlas.sources.lines import read_lines

LAYOUT_FILE_NAME = "read_layout.parquet"
REPORT_FILE_NAME = "accession_report.tsv"
RETRY_LIST_FILE_NAME = "retry_list.txt"


def audit_read_sets(
    spark: SparkSession,
    list_path: str,
    read_files: DataFrame,
    target_folder: str = read_sets.DEFAULT_TARGET_FOLDER,
    limit: int = 0,
) -> DataFrame:
    """Return the `read_layout` of all runs in an accession list, or of the first `limit` runs.

    Fails if the list file is missing or has zero bytes. Runs without reads are reported in the
    result and do not raise an error.
    """
    accessions = read_sets.clean_accessions(read_lines(spark, list_path), limit)
    return read_sets.read_layout(accessions, read_files, target_folder)


def save_accession_report(layouts: DataFrame, output_folder: str) -> DataFrame:
    """Write and return the report of successful and failed runs, with counts.

    The written report has successful runs first, in accession list order within each status.
    """
    report = materialize(read_sets.accession_report(layouts))
    sorted_report = report.orderBy(report["status"].desc(), "list_position")
    sinks.write_tsv(sorted_report, storage.join_path(output_folder, REPORT_FILE_NAME))
    return report


def save_retry_list(
    accessions: DataFrame, read_files: DataFrame, output_folder: str
) -> DataFrame:
    """Write a list of the runs still to be downloaded and return them with their retry reasons."""
    retries = materialize(read_sets.retry_list(accessions, read_files))
    lines = retries.orderBy("first_line").select("accession")
    sinks.write_lines(lines, storage.join_path(output_folder, RETRY_LIST_FILE_NAME))
    return retries
