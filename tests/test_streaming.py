"""Check streaming output after each micro-batch, with late data, replays, failures and restarts."""

from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pytest

from binatlas import Tables, build_mag_table
from binatlas.sources.batch_table import BatchTable
from binatlas.streaming.arrivals import (
    CoverageIngest,
    RunLayoutTracker,
    SampleReadinessTracker,
)
from binatlas.streaming.coverage import DailyCoverage, SampleAbundance
from binatlas.streaming.genomes import ClassificationLag, IncrementalMagTable
from tests.helpers import assert_rows, rows_of, stop_before, table, write_files

COVERAGE = (
    "line_id long, sample_id string, rname string, endpos string, numreads string"
)


def timestamp_at_hour(hours: float) -> datetime:
    return datetime(2025, 1, 1) + timedelta(hours=hours)


class FileStreamSource:
    """A Parquet streaming source. The last value of each input row is its `written_at` hour offset."""

    def __init__(self, spark, path, schema):
        self.spark = spark
        self.path = str(path)
        self.schema = f"{schema}, written_at timestamp"

    def land(self, *rows):
        timestamped_rows = [
            (*row[:-1], timestamp_at_hour(row[-1]).replace(tzinfo=UTC)) for row in rows
        ]
        table(self.spark, timestamped_rows, self.schema).coalesce(1).write.parquet(
            self.path, mode="append"
        )
        return self.spark.readStream.schema(self.schema).parquet(self.path)


def run(job, *inputs):
    job.start(*inputs).awaitTermination()
    return job.read()


def run_with_replay(job, *inputs):
    """Fail the job after a batch is written but before Spark commits it, then restart to replay it."""

    class FailingJob(type(job)):
        def apply_batch(self, batch, batch_id):
            super().apply_batch(batch, batch_id)
            raise InterruptedError("stopped by the test")

    with pytest.raises(Exception, match="stopped by the test"):
        run(FailingJob(job.spark, job.folder), *inputs)
    return run(job, *inputs)


def test_coverage_files_are_appended_exactly_once(spark, tmp_path):
    source = FileStreamSource(
        spark, tmp_path / "in", "file_path string, file_text string"
    )
    job = CoverageIngest(spark, tmp_path / "job")
    first = source.land(
        ("a/A_coverage.tsv", "#rname\tnumreads\nc\t2\nc\t2\nd\tx", 0), ("a/x", "", 0)
    )
    assert_rows(run(job, first), [("a/A_coverage.tsv", "A", "ok", 3, 4.0)])
    second = source.land(
        ("B_coverage.tsv", "rname\nc\t1\n", 0), ("C_coverage.tsv", "rname\nc\n", 0)
    )
    with stop_before("files"):
        run(job, second)
    assert_rows(
        run(job, second).drop("file_path"),
        [("A", "ok", 3, 4.0), ("B", "unreadable", 0, 0.0), ("C", "ok", 1, 0.0)],
    )


def test_duplicate_notifications_load_file_once(spark, tmp_path):
    write_files(tmp_path, {"a/_A_coverage.tsv": "rname\tnumreads\nc\t5\n"})
    source = FileStreamSource(spark, tmp_path / "in", "file_path string")
    job = CoverageIngest(spark, tmp_path / "job")
    run(job, source.land(("a/_A_coverage.tsv", 0)), tmp_path)
    result = run(
        job, source.land(("a/_A_coverage.tsv", 1), ("a/B_coverage.tsv", 1)), tmp_path
    )
    assert_rows(
        result.drop("file_path"), [("_A", "ok", 1, 5.0), ("B", "missing", 0, 0.0)]
    )


def test_sample_is_ready_when_all_four_file_types_arrive(spark, tmp_path):
    lines = [("A", "BINNING", "f"), ("A", "COVERAGE", "f"), ("A", "COVERAGE", "g")]
    lines += [("A", "GTDBTK", "f"), ("B", "GTDBTK", "f/"), (None, "GTDBTK", "f")]
    manifest = table(
        spark,
        [(line_no, *line) for line_no, line in enumerate(lines)],
        "line_no long, sample_id string, stage string, folder string",
    )
    source = FileStreamSource(spark, tmp_path / "in", "file_path string")
    job = SampleReadinessTracker(spark, tmp_path / "job")
    first = source.land(
        ("f/gtdbtk.bac120.summary.tsv", 5), ("f/A_coverage.tsv", 9), ("unlisted", 0)
    )
    assert_rows(
        run(job, first, manifest),
        [("A", 2, timestamp_at_hour(5), None), ("B", 1, timestamp_at_hour(5), None)],
    )
    late = source.land(
        ("g/A_coverage.tsv", 1),
        ("f/A_DASTool_summary.tsv", 6),
        ("f/A_DASTool_contig2bin.tsv", 7),
    )
    result = run_with_replay(job, late, manifest)
    assert_rows(
        result,
        [
            ("A", 4, timestamp_at_hour(1), timestamp_at_hour(7)),
            ("B", 1, timestamp_at_hour(5), None),
        ],
    )
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "job/checkpoint/offsets/0").read_text()
    )


def test_run_layout_changes_from_single_to_paired_when_both_mates_arrive(
    spark, tmp_path
):
    accessions = table(spark, [("R",), ("R",), ("never",)], "accession string")
    source = FileStreamSource(
        spark, tmp_path / "in", "file_name string, size_bytes long"
    )
    job = RunLayoutTracker(spark, tmp_path / "job")
    first = source.land(("R.fastq", 9, 8), ("R_1.fastq", 9, 7), ("R_2.fastq", 0, 1))
    assert_rows(
        run(job, first, accessions),
        [("R", "single", timestamp_at_hour(8)), ("never", "none", None)],
    )
    late = source.land(
        ("R_2.fastq", 9, 3), ("R_1.fastq", 9, 2), ("unwanted.fastq", 9, 1)
    )
    result = run_with_replay(job, late, accessions)
    assert_rows(
        result, [("R", "paired", timestamp_at_hour(3)), ("never", "none", None)]
    )


def test_sample_abundance_is_recomputed_for_new_reads_and_ignores_replays(
    spark, tmp_path
):
    assignments = table(
        spark,
        [(1, "c1", "b1"), (1, "c1", "b1"), (2, "c2", "b2"), (3, "c2", "b2")],
        "line_id long, contig string, bin string",
    )
    source = FileStreamSource(spark, tmp_path / "in", COVERAGE)
    job = SampleAbundance(spark, tmp_path / "job")
    first = source.land((1, "A", "c1", "9", "10", 0), (2, "B", "c1", "9", "x", 0))
    assert_rows(
        run(job, first, assignments), [("A", "b1", 10.0, 1.0), ("B", "b1", 0.0, None)]
    )
    second = source.land((1, "A", "c1", "9", "10", 0), (3, "A", "c2", "9", "15", -5000))
    assert_rows(
        run_with_replay(job, second, assignments),
        [("A", "b1", 10.0, 0.25), ("A", "b2", 30.0, 0.75), ("B", "b1", 0.0, None)],
    )


def test_late_rows_are_aggregated_by_event_date(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "in", COVERAGE)
    job = DailyCoverage(spark, tmp_path / "job")
    replayed_row = (1, "A", "c", "9", "4", 0)
    run(job, source.land(replayed_row, (2, None, None, "9", "0", 24 * 365)))
    late = source.land(
        replayed_row, (3, "A", "c", "x", "1", 23), (4, "B", "c", "9", "", 1)
    )
    assert_rows(
        run_with_replay(job, late),
        [(date(2025, 1, 1), 3, 2, 2, 0, 5.0), (date(2026, 1, 1), 1, 0, 1, 1, 0.0)],
    )


def test_incremental_mag_table_matches_full_rebuild_after_each_batch(
    spark, awkward_dir, tmp_path
):
    tables = Tables(spark, awkward_dir)
    job = IncrementalMagTable(spark, tmp_path / "job")
    sources = {
        f"{tmp_path}/coverage": tables.coverage,
        f"{tmp_path}/taxonomy": tables.taxonomy,
    }
    for batch_index, run_batch in enumerate([run, run_with_replay]):
        streams = []
        for path, df in sources.items():
            df.filter(f"line_id % 2 = {batch_index}").write.parquet(path, mode="append")
            streams.append(spark.readStream.schema(df.schema).parquet(path))
        actual = run_batch(job, *streams, tables.assignments, tables.summaries)
        coverage, taxonomy = map(spark.read.parquet, sources)
        expected = build_mag_table(
            coverage, tables.assignments, taxonomy, tables.summaries
        )
        assert not expected.isEmpty()
        assert_rows(actual, rows_of(expected))


def test_classification_lag_uses_first_classification_within_one_week(spark, tmp_path):
    summaries = FileStreamSource(
        spark, tmp_path / "summaries", "line_id long, bin string"
    )
    taxonomy = FileStreamSource(spark, tmp_path / "taxonomy", "user_genome string")
    job = ClassificationLag(spark, tmp_path / "job")
    score_events = summaries.land((1, "a", 0), (1, "a", 0), (2, "b", 0), (3, None, 0))
    classifications = taxonomy.land(("a", -1), ("a", 168), ("b", 168.001), ("c", 500))
    lags = run(job, score_events, classifications).select(
        "line_id", "lag_seconds", "overdue"
    )
    assert_rows(lags, [(1, 168 * 3600, False), (2, None, True)])
    assert job.read(now="2025-01-05").filter("overdue").isEmpty()

    result = run_with_replay(
        job, summaries.land((4, "c", 500)), taxonomy.land(("a", 1.9 / 3600))
    )
    lags = result.select("line_id", "lag_seconds", "overdue")
    assert_rows(lags, [(1, 1, False), (2, None, True), (4, 0, False)])


def test_file_arriving_after_notification_is_ingested_once_with_all_columns(
    spark, tmp_path
):
    source = FileStreamSource(spark, tmp_path / "in", "file_path string")
    job = CoverageIngest(spark, tmp_path / "job")
    assert (
        run(job, source.land(("A_coverage.tsv", 0)), tmp_path).first().status
        == "missing"
    )
    write_files(tmp_path, {"A_coverage.tsv": "rname\tgc\tnumreads\nc\t0.4\t5\n"})
    for hour in (1, 2):
        result = run(job, source.land(*[("A_coverage.tsv", hour)] * 2), tmp_path)
    assert_rows(result, [("A_coverage.tsv", "A", "ok", 1, 5.0)])
    assert job.rows().first()["_other_columns"] == {"gc": "0.4"}


def test_many_batches_are_compacted_and_leave_no_scratch_tables(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "in", COVERAGE)
    job = DailyCoverage(spark, tmp_path / "job")
    for i in range(20):
        source.land((-1, "A", "c", "9", "100", 0), (i * 63, "A", "c", "9", "1", 0))
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    scratch_tables = set(checkpoint_dir.glob("binatlas-*/*"))
    stream_reader = spark.readStream.schema(source.schema).option(
        "maxFilesPerTrigger", 1
    )
    assert_rows(
        run(job, stream_reader.parquet(source.path)),
        [(date(2025, 1, 1), 21, 1, 0, 0, 120.0)],
    )
    assert set(checkpoint_dir.glob("binatlas-*/*")) == scratch_tables
    for name in ("seen_lines", "sample_days"):
        batch_table = BatchTable(spark, tmp_path / "job" / name)
        assert (batch_table.next_batch_id(), len(batch_table.live_folders())) == (20, 6)
