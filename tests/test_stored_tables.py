"""Tests for idempotency and failure recovery of tables updated in batches."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from binatlas import Tables
from binatlas.jobs.bin_metrics import IncrementalBinMetrics
from binatlas.jobs.resumable_load import ResumableLoader
from binatlas.jobs.upserts import (
    LatestCoverageTable,
    CatalogTable,
    split_into_backfill_batches,
)
from binatlas.operators.catalog import MAG_COLUMNS
from binatlas.plans.coverage_sql import LATEST_COVERAGE_SQL
from binatlas.plans.metrics_sql import BIN_METRICS_SQL
from binatlas.sources.batch_table import BatchTable
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    get_executed_plan,
    stop_before,
    table,
    write_delivery,
)


def counts(spark, *rows):
    return table(spark, rows, "key string, n bigint")


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def test_batches_are_applied_once_across_replays_and_compaction(spark, tmp_path):
    batch_table = BatchTable(spark, tmp_path / "a [1]", add_up, compact_after=2)
    for batch_id in (0, 0, 1, 2, 1, 3, 3):
        batch_table.add(
            batch_id, counts(spark, ("all", 1), ("all", 1), (str(batch_id), 1))
        )
    assert_rows(
        batch_table.read(), [("all", 8), ("0", 1), ("1", 1), ("2", 1), ("3", 1)]
    )
    assert (len(batch_table.live_folders()), len(batch_table.expired_folders())) == (
        1,
        3,
    )
    with pytest.raises(ValueError, match="expects batch 4"):
        batch_table.add(5, counts(spark))


def test_failed_write_preserves_previous_version(spark, tmp_path):
    batch_table = BatchTable(spark, tmp_path)
    batch_table.replace(0, counts(spark, ("old", 1)))
    failing_expr = "if(id < 3, id, raise_error('stopped by the test')) AS n"
    with pytest.raises(Exception, match="stopped by the test"):
        batch_table.replace(
            1, spark.range(0, 4, 1, 4).selectExpr("'new' AS key", failing_expr)
        )
    assert_rows(batch_table.read(), [("old", 1)])
    batch_table.replace(1, counts(spark, ("new", 2)))
    assert_rows(batch_table.read(), [("new", 2)])


def test_latest_coverage_is_independent_of_batch_order(spark, awkward_dir, tmp_path):
    first, second = split_into_backfill_batches(Tables(spark, awkward_dir).coverage, 2)
    for batch_id, batch in enumerate([second, first, second]):
        LatestCoverageTable(spark, tmp_path).upsert(batch_id, batch)
    result = LatestCoverageTable(spark, tmp_path).read().select("line_id")
    assert_matches_sql(
        result, f"SELECT line_id FROM ({LATEST_COVERAGE_SQL})", awkward_dir
    )


def test_bin_metrics_count_interrupted_batch_once(spark, awkward_dir, tmp_path):
    tables = Tables(spark, awkward_dir)
    first, second = zip(
        *(
            split_into_backfill_batches(df, 2)
            for df in (tables.coverage, tables.assignments)
        )
    )
    IncrementalBinMetrics(spark, tmp_path).update(0, *first)
    with stop_before("metrics"):
        IncrementalBinMetrics(spark, tmp_path).update(1, *second)
    restarted_job = IncrementalBinMetrics(spark, tmp_path)
    restarted_job.update(1, *second)
    assert_matches_sql(restarted_job.read(), BIN_METRICS_SQL, awkward_dir)


def test_catalog_upsert_replaces_all_existing_rows_for_genome(spark, tmp_path):
    def make_genomes(*rows):
        default_columns = {
            name: lit(0) for name in MAG_COLUMNS if name not in ("mag_id", "Species")
        }
        return table(spark, rows, "mag_id string, Species string").withColumns(
            default_columns
        )

    catalog_table = CatalogTable(spark, tmp_path)
    catalog_table.upsert(
        0, make_genomes(("a", "x"), ("a", "y"), ("b", "x"), ("b", "x"))
    )
    updates_df = make_genomes(("a", "z"), ("c", "y"), ("c", "y"))
    catalog_table.upsert(1, updates_df)
    expected = [("a", "z", "replaced"), ("b", "x", "kept"), ("c", "y", "inserted")]
    assert_rows(
        catalog_table.read().select("mag_id", "Species", "merge_action"), expected
    )
    catalog_table.upsert(2, updates_df)
    assert_rows(
        catalog_table.read().select("mag_id", "Species"), [row[:2] for row in expected]
    )


def test_interrupted_load_resumes_without_data_loss_or_duplicates(spark, tmp_path):
    stages = [("A", "COVERAGE"), ("A", "OTHER"), ("B", "COVERAGE"), ("A", "BINNING")]
    files = {
        "f/A_coverage.tsv": "rname\nc1\nc1\n",
        "f/B_coverage.tsv": "rname\tversion\nc2\t7\n",
        "f/A_DASTool_contig2bin.tsv": "c1\tb\n",
    }
    delivery = write_delivery(tmp_path, [(*line, "f") for line in stages], files)
    output_dir = tmp_path / "tables"
    assert (
        ResumableLoader(spark, output_dir).run(*delivery, batch_lines=1, max_batches=1)
        == 1
    )
    (tmp_path / "f/A_coverage.tsv").write_text("rname\nwould show a second load\n")
    with stop_before("file_audit"):
        ResumableLoader(spark, output_dir).run(*delivery, batch_lines=1)

    loader = ResumableLoader(spark, output_dir)
    assert loader.run(*delivery, batch_lines=50) == 2
    assert loader.run(*delivery) == 0
    expected_progress = [
        (1, "COVERAGE", 2, 0),
        (3, "COVERAGE", 1, 0),
        (4, "BINNING", 1, 1),
    ]
    assert_rows(loader.progress(), expected_progress)
    coverage = loader.stage_table("COVERAGE").select("rname", "version")
    assert_rows(coverage, [("c1", None), ("c1", None), ("c2", "7")])


def test_resume_raises_if_processed_manifest_line_has_moved(spark, tmp_path):
    def load_samples(samples):
        files = {f"f/{sample}_coverage.tsv": f"rname\n{sample}\n" for sample in samples}
        delivery = write_delivery(
            tmp_path, [(name, "COVERAGE", "f") for name in samples], files
        )
        return ResumableLoader(spark, tmp_path / "tables").run(*delivery)

    load_samples("AB")
    with pytest.raises(ValueError, match="line 1 has changed"):
        load_samples("CAB")
    assert load_samples("ABC") == 1
    coverage = ResumableLoader(spark, tmp_path / "tables").stage_table("COVERAGE")
    assert_rows(coverage.select("rname"), zip("ABC"))


def test_key_lookup_reads_only_matching_buckets(spark, tmp_path):
    batch_table = BatchTable(spark, tmp_path, add_up, bucket_by="key")
    batch_table.add(0, spark.range(20_000).selectExpr("string(id) AS key", "id AS n"))
    pruned_df = batch_table.rows_near(counts(spark, ("7", 0), ("8", 0)))
    assert "PushedFilters: [In(_bucket" in get_executed_plan(pruned_df)
    assert pruned_df.count() < 40 and pruned_df.filter("n IN (7, 8)").count() == 2
