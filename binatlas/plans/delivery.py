"""Queries on a delivery whose manifest and file contents are stored in tables."""

from pyspark.sql import DataFrame, SparkSession

from binatlas.operators import delivery_checks
from binatlas.primitives.columns import union_by_name
from binatlas.sources import manifest
from binatlas.sources.delivery import Delivery, audit_files
from binatlas.sources.files import PackedFiles
from binatlas.sources.tables import Tables


def stage_lines(
    spark: SparkSession, data_dir: str, stage: str = "COVERAGE"
) -> DataFrame:
    """Return the manifest rows for the given stage."""
    return manifest.filter_by_stage(Tables(spark, data_dir).manifest, stage)


def stage_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the expected files for each manifest row."""
    return manifest.list_expected_files(Tables(spark, data_dir).manifest)


def contig2bin_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered contig-to-bin assignments."""
    return _scan(Tables(spark, data_dir), manifest.CONTIG2BIN)


def bin_summary_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered bin summaries, skipping files without a `bin` column."""
    return _scan(Tables(spark, data_dir), manifest.SUMMARY)


def all_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the loaded and delivered coverage by column name, allowing missing columns."""
    tables = Tables(spark, data_dir)
    return union_by_name(
        [tables.coverage.drop("written_at"), _scan(tables, manifest.COVERAGE)]
    )


def manifest_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find manifest rows that would be ignored, fail, or load the same file twice."""
    return delivery_checks.find_manifest_problems(Tables(spark, data_dir).manifest)


def sample_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each sample for its four expected files and report any that are missing."""
    tables = Tables(spark, data_dir)
    return delivery_checks.check_sample_completeness(
        tables.manifest, _audit_delivery(tables)
    )


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize file header variants and the required columns missing from each."""
    return delivery_checks.summarize_header_variants(
        _audit_delivery(Tables(spark, data_dir))
    )


def unlisted_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered files that are not referenced by the manifest."""
    tables = Tables(spark, data_dir)
    files = tables.stage_files.selectExpr(
        "file_path", "bigint(octet_length(file_text)) size_bytes"
    )
    return delivery_checks.find_unlisted_files(tables.manifest, files)


def _audit_delivery(tables: Tables) -> DataFrame:
    return audit_files(tables.manifest, PackedFiles(tables.stage_files))


def _scan(tables: Tables, kind: manifest.FileKind) -> DataFrame:
    delivery = Delivery(tables.manifest, PackedFiles(tables.stage_files), [kind])
    return delivery.scan(kind, kind.columns).select("manifest_line", *kind.columns)
