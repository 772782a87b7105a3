"""End-to-end job that builds and saves the MAG table from a manifest of sample folders."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from binatlas import storage
from binatlas.operators.catalog import (
    Catalog,
    compute_catalog,
    sort_for_output,
    build_mag_candidates,
)
from binatlas.primitives.columns import parse_numbers
from binatlas.scratch import materialize
from binatlas.session import run_in_parallel
from binatlas.sources import sinks
from binatlas.sources.delivery import Delivery
from binatlas.sources.manifest import COVERAGE, SUMMARY, TAXONOMY

# MAG table file name by format. The text output is tab-separated despite its .csv extension.
TABLE_FILE_NAMES = {"tsv": "MAG_table.csv", "parquet": "MAG_table.parquet"}
AUDIT_FILE_NAME = "file_audit.parquet"
QUARANTINE_FILE_NAME = "rejected_mags.parquet"

TableFormat = Literal["tsv", "parquet"]


def run_mag_table_job(
    spark: SparkSession,
    manifest_path: str,
    output_folder: str,
    table_format: TableFormat = "tsv",
    per_sample: bool = False,
    single_file: bool = False,
    **delivery_options,
) -> DataFrame:
    """Load a delivery, build its MAG table, save it in `output_folder` and return it.

    Also writes the audit of every expected file and the rows rejected as incomplete. A rerun
    overwrites all three outputs. See `build_delivery_catalog` for `per_sample`, `save_mag_table`
    for `single_file`, and `Delivery.open` for the other options.
    """
    _get_table_file_name(table_format)
    delivery = Delivery.open(spark, manifest_path, **delivery_options)
    catalog = build_delivery_catalog(delivery, per_sample)
    mag_table, _, _ = run_in_parallel(
        spark,
        lambda: save_mag_table(catalog, output_folder, table_format, single_file),
        lambda: save_rejected_mags(catalog.rejected, output_folder),
        lambda: sinks.write_parquet(
            delivery.audit, storage.join_path(output_folder, AUDIT_FILE_NAME)
        ),
    )
    return mag_table


def build_delivery_catalog(delivery: Delivery, per_sample: bool = False) -> Catalog:
    """Build the MAG catalog for a delivery.

    Coverage files normally have no sample ID, so abundance is a genome's fraction of all binned
    reads. With `per_sample`, each row takes the sample ID of its manifest line, and abundance is
    the sum of a genome's per-sample fractions.
    """
    columns = list(COVERAGE.required)
    if delivery.coverage_names_samples and not per_sample:
        columns.append("sample_id")
    sample_id_exprs = ["_sample_id AS sample_id"] if per_sample else []
    raw_coverage = delivery.scan(COVERAGE, columns).selectExpr(
        *columns, *sample_id_exprs
    )
    # Materialize both tables: they are read repeatedly, and typed columns are far cheaper than text.
    coverage, binning = run_in_parallel(
        raw_coverage.sparkSession,
        lambda: materialize(parse_numbers(raw_coverage, ["endpos", "numreads"])),
        lambda: materialize(delivery.binning(SUMMARY.required)),
    )
    taxonomy = delivery.scan(TAXONOMY, TAXONOMY.required)
    return compute_catalog(build_mag_candidates(coverage, binning, taxonomy))


def save_mag_table(
    catalog: Catalog,
    output_folder: str,
    table_format: TableFormat = "tsv",
    single_file: bool = False,
) -> DataFrame:
    """Save the MAG table in ascending `mag_id` order and return the saved rows.

    By default, the output is a directory of sorted part files, regardless of size. With
    `single_file`, TSV output is written to one file by a single task.
    """
    path = storage.join_path(output_folder, _get_table_file_name(table_format))
    sorted_table = sort_for_output(catalog.table)
    if table_format == "parquet":
        return sinks.write_parquet(sorted_table, path)
    if single_file:
        sinks.write_tsv_file(sorted_table, path)
    else:
        sinks.write_tsv(sorted_table, path)
    return catalog.table


def save_rejected_mags(rejected: DataFrame, output_folder: str) -> DataFrame:
    """Save incomplete MAGs to a quarantine table for repair and return the stored table."""
    return sinks.write_parquet(
        rejected, storage.join_path(output_folder, QUARANTINE_FILE_NAME)
    )


def _get_table_file_name(table_format: str) -> str:
    if table_format not in TABLE_FILE_NAMES:
        raise ValueError(
            f"The format must be one of {list(TABLE_FILE_NAMES)}, not {table_format!r}"
        )
    return TABLE_FILE_NAMES[table_format]
