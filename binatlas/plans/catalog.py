"""Queries that build, export and report on the MAG table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from binatlas import storage
from binatlas.jobs.mag_table import TABLE_FILE_NAMES, save_mag_table, save_rejected_mags
from binatlas.jobs.publish import catalog_by_study, publish_studies
from binatlas.operators import catalog, catalog_reports
from binatlas.scratch import materialize_with_metrics, new_scratch_path
from binatlas.sources.sinks import read_tsv
from binatlas.sources.tables import Tables

START_OF_2025 = datetime(2025, 1, 1, tzinfo=UTC)


def mag_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all complete MAG rows, with abundance summed across samples."""
    return catalog.build_mag_table(*_get_inputs(Tables(spark, data_dir)))


def mag_table_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all complete MAG rows, with their share of the binned reads pooled across samples."""
    coverage, *other_inputs = _get_inputs(Tables(spark, data_dir))
    return catalog.build_mag_table(coverage.drop("sample_id"), *other_inputs)


def annotated_genomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each bin with coverage data to its classifications, keeping their source `line_id`."""
    return _build_candidates(Tables(spark, data_dir)).select(
        *catalog.MAG_COLUMNS, "line_id"
    )


def unfiltered_mag_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 13 columns of the MAG table before incomplete rows are dropped."""
    return _build_candidates(Tables(spark, data_dir)).select(*catalog.MAG_COLUMNS)


def complete_mags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the MAG table as a lazy plan with no writes or logging, for use in larger queries."""
    return _build_lazy_mag_table(Tables(spark, data_dir))


def ordered_mag_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the MAG table sorted in output order."""
    return catalog.sort_for_output(mag_table(spark, data_dir))


def mag_preview(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Return the first rows of the MAG table."""
    return catalog.preview_catalog(_build_candidates(Tables(spark, data_dir)), rows)


def rejection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the MAG rows dropped as incomplete, in total and by missing field."""
    return catalog.build_rejection_report(_build_candidates(Tables(spark, data_dir)))


def rejected_mags(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine the rejected MAG rows, listing the missing columns of each."""
    rejected = catalog.rejected_mags(_build_candidates(Tables(spark, data_dir)))
    return save_rejected_mags(rejected, output or new_scratch_path(spark, "quarantine"))


def mag_table_as_tsv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the MAG table as TSV and read it back."""
    output = output or new_scratch_path(spark, "mag-table")
    table = save_mag_table(
        catalog.compute_catalog(_build_candidates(Tables(spark, data_dir))), output
    )
    return read_tsv(
        spark, storage.join_path(output, TABLE_FILE_NAMES["tsv"]), table.schema
    ).fillna("")


def mag_table_as_parquet(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the MAG table as Parquet, preserving column types, and return the stored table."""
    mag_catalog = catalog.compute_catalog(_build_candidates(Tables(spark, data_dir)))
    return save_mag_table(
        mag_catalog, output or new_scratch_path(spark, "mag-table"), "parquet"
    )


def study_catalog_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the MAG table partitioned by study, then republish only the first study."""
    tables = Tables(spark, data_dir)
    output = output or new_scratch_path(spark, "studies")
    study_catalog, metrics = materialize_with_metrics(
        catalog_by_study(
            _build_lazy_mag_table(tables), tables.summaries, tables.registry
        ),
        study_id=F.min("study_id"),
    )
    publish_studies(study_catalog, output)
    return publish_studies(
        study_catalog.filter(col("study_id") == metrics["study_id"]), output
    )


def catalog_changes(
    spark: SparkSession, data_dir: str, since: datetime = START_OF_2025
) -> DataFrame:
    """Label genomes as added, removed, changed or the same versus the snapshot before `since`."""
    tables = Tables(spark, data_dir)
    snapshot_inputs = [
        table.filter(col("written_at") < since) for table in _get_inputs(tables)
    ]
    old_catalog = catalog.filter_complete_mags(
        catalog.build_mag_candidates(*snapshot_inputs)
    )
    return catalog_reports.compare_catalogs(old_catalog, _build_lazy_mag_table(tables))


def species_representatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the highest-scoring genome of each species."""
    return catalog_reports.select_species_representatives(
        complete_mags(spark, data_dir)
    )


def catalog_taxon_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the MAG table to every node of the taxonomy."""
    return catalog_reports.compute_taxon_totals(complete_mags(spark, data_dir))


def binned_read_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each sample's mapped reads in bins and in catalog MAGs."""
    tables = Tables(spark, data_dir)
    genomes = _build_lazy_mag_table(tables)
    return catalog_reports.compute_explained_reads(
        tables.coverage, tables.assignments, genomes
    )


def bin_source_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bins with records missing from the coverage, binning or taxonomy outputs."""
    tables = Tables(spark, data_dir)
    return catalog_reports.find_source_gaps(
        tables.coverage, tables.assignments, tables.summaries, tables.taxonomy
    )


def study_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each study's samples that reached each pipeline stage, from reads to catalog MAGs."""
    tables = Tables(spark, data_dir)
    genomes = _build_lazy_mag_table(tables)
    return catalog_reports.summarize_study_progress(
        tables.registry, tables.read_files, tables.coverage, tables.assignments, genomes
    )


def _get_inputs(tables: Tables) -> list[DataFrame]:
    return [tables.coverage, tables.assignments, tables.taxonomy, tables.summaries]


def _build_candidates(tables: Tables) -> DataFrame:
    return catalog.build_mag_candidates(*_get_inputs(tables))


def _build_lazy_mag_table(tables: Tables) -> DataFrame:
    return catalog.filter_complete_mags(_build_candidates(tables))
