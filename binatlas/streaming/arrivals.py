"""Streaming jobs that process files as they arrive in storage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    greatest,
    left,
    length,
    lit,
    pmod,
    sequence,
    substring_index,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from binatlas.functions.numbers import to_number, total
from binatlas.operators import read_sets
from binatlas.primitives.columns import union_by_name
from binatlas.scratch import materialize
from binatlas.sources.batch_table import with_batch_id
from binatlas.sources.delivery import validate_files, blocks_to_files, parse_blocks
from binatlas.sources.files import FolderFiles, PackedFiles
from binatlas.sources.folder import Folder
from binatlas.sources.manifest import (
    COVERAGE,
    TAXONOMY,
    TOOL_FILES,
    list_expected_files,
)
from binatlas.streaming.base import StreamJob, write_stateful_output

# Salt the join key to avoid skew when many samples share one taxonomy file.
NUM_SALT_BUCKETS = 32


class CoverageIngest(StreamJob):
    """Appends the rows of every arriving coverage file to a stored table, exactly once."""

    def start(self, files: DataFrame, root: str = ".") -> StreamingQuery:
        """Start ingesting a stream of `file_path` rows.

        If the stream has a `file_text` column, it must deliver each file once. Otherwise, rows are
        treated as notifications, which may be duplicated, and files are read relative to `root`.
        Missing or unreadable files are retried on each notification until they are ingested.
        """
        self._store = FolderFiles(Folder.at(self.spark, root))
        coverage_files = files.filter(col("file_path").endswith(COVERAGE.path_ending))
        if "file_text" in files.columns:
            return self._start(coverage_files.select("file_path", "file_text"))
        return self._start(coverage_files.select("file_path"))

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Store data rows and file statuses in one write, so they agree even if a file changes."""
        entries = self._table("entries")
        status_columns = ["file_path", "sample_id", "status", "cause"]
        if batch_id >= entries.next_batch_id():
            blocks = self._judge(self._new_files(batch, batch_id))
            column_mapping = {name: name for name in COVERAGE.columns}
            rows = parse_blocks(
                blocks.filter("status = 'ok'"),
                COVERAGE,
                column_mapping,
                status_columns[:2],
                with_others=True,
            )
            new_entries = union_by_name(
                [rows, blocks_to_files(blocks).select(*status_columns)]
            )
            entries.add(batch_id, with_batch_id(new_entries, batch_id))
        file_statuses = entries.read().filter(
            f"batch_id = {batch_id} AND status IS NOT NULL"
        )
        self._files.add(batch_id, file_statuses.select(*status_columns, "batch_id"))

    def rows(self) -> DataFrame:
        """Return the ingested coverage rows as strings, with their `file_path` and `sample_id`.

        Non-standard columns are preserved in the `_other_columns` map, keyed by column name.
        """
        entries = self._table("entries").read()
        return entries.filter("status IS NULL").drop("status", "cause", "batch_id")

    def files(self) -> DataFrame:
        """Return each processed file with its latest status and, if that is not ok, the cause."""
        return self._files.read().drop("batch_id")

    def read(self) -> DataFrame:
        """Return each processed file with its stored row count and total mapped reads."""
        file_totals = (
            self.rows()
            .groupBy("file_path")
            .agg(
                count("*").alias("stored_rows"),
                total(to_number(col("numreads"))).alias("mapped_reads"),
            )
        )
        return (
            self.files().drop("cause").join(file_totals, "file_path", "left").fillna(0)
        )

    @property
    def _files(self):
        return self._keyed_table("files", ["file_path"], bucket_by="file_path")

    def _new_files(self, batch: DataFrame, batch_id: int) -> DataFrame:
        if "file_text" in batch.columns:
            return materialize(PackedFiles(batch).read_all())
        paths = materialize(batch.distinct())
        if batch_id:
            ingested_files = self._files.rows_near(paths).filter("status = 'ok'")
            paths = paths.join(ingested_files, "file_path", "left_anti")
        return self._store.read(paths)

    @staticmethod
    def _judge(blocks: DataFrame) -> DataFrame:
        file_name = substring_index("file_path", "/", -1)
        sample_id = left(file_name, length(file_name) - len(COVERAGE.path_ending))
        annotated_blocks = blocks.withColumns(
            {"kind": lit(COVERAGE.name), "sample_id": sample_id}
        )
        return validate_files(annotated_blocks, [COVERAGE])


class SampleReadinessTracker(StreamJob):
    """Tracks when each sample in a manifest has all four tool files and is ready to merge."""

    def start(self, files: DataFrame, manifest: DataFrame) -> StreamingQuery:
        """Consume a stream of `(file_path, written_at)`. State holds four timestamps per sample."""
        is_taxonomy_file = col("file_path").endswith(TAXONOMY.path_ending)
        num_salts = when(is_taxonomy_file, NUM_SALT_BUCKETS).otherwise(1)
        expected_files = materialize(
            list_expected_files(manifest)
            .filter("sample_id != '' AND file_path IS NOT NULL")
            .select("file_path", "sample_id", "kind")
            .distinct()
            .withColumn("salt", pmod(F.hash("sample_id"), num_salts))
        )
        first_arrival_times = [
            F.min(when(col("kind") == kind.name, col("written_at")))
            for kind in TOOL_FILES
        ]
        readiness = (
            files.select("file_path", "written_at")
            .withColumn("salt", explode(sequence(lit(0), num_salts - 1)))
            .join(expected_files, ["file_path", "salt"])
            .groupBy("sample_id")
            .agg(array_compact(array(*first_arrival_times)).alias("times"))
            .selectExpr(
                "sample_id",
                "size(times) AS kinds_arrived",
                "array_min(times) AS first_at",
                f"if(size(times) = {len(TOOL_FILES)}, array_max(times), NULL) AS ready_at",
            )
        )
        return self._start(readiness, "update")

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        write_stateful_output(self._readiness, batch_id, with_batch_id(batch, batch_id))

    def read(self) -> DataFrame:
        """Return each sample's count of file kinds received, first arrival time and ready time."""
        return self._readiness.read().drop("batch_id")

    @property
    def _readiness(self):
        return self._keyed_table("readiness", ["sample_id"])


class RunLayoutTracker(StreamJob):
    """Tracks the layout of each requested sequencing run and when the run became usable."""

    def start(self, read_files: DataFrame, accessions: DataFrame) -> StreamingQuery:
        """Consume a stream of file listing entries. State holds three timestamps per run."""
        self._wanted = materialize(accessions.select("accession").distinct())
        first_arrival_times = (
            read_sets.with_file_roles(read_files.filter("size_bytes > 0"))
            .groupBy("accession")
            .agg(*read_sets.aggregate_by_role(F.min, "written_at"))
        )
        return self._start(first_arrival_times, "update")

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Left join on the first batch to also insert runs that have no files yet.
        runs = self._wanted.join(
            materialize(batch), "accession", "inner" if batch_id else "left"
        )
        layout = read_sets.classify_layout(
            *[col(role).isNotNull() for role in read_sets.SUFFIX_BY_ROLE]
        )
        paired_ready_at = greatest("mate_1", "mate_2")
        ready_at = when(layout == "paired", paired_ready_at).otherwise(col("bare"))
        layouts = runs.select(
            "accession", layout.alias("layout"), ready_at.alias("ready_at")
        )
        self._layouts.add(batch_id, with_batch_id(layouts, batch_id))

    def read(self) -> DataFrame:
        """Return `(accession, layout, ready_at)` for each requested run."""
        return self._layouts.read().drop("batch_id")

    @property
    def _layouts(self):
        return self._keyed_table("layouts", ["accession"])
