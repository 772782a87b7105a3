"""Load a large delivery into persistent stage tables in resumable batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, when

from binatlas import storage
from binatlas.primitives.columns import union_by_name
from binatlas.primitives.joins import join_lookup
from binatlas.scratch import Scope
from binatlas.session import run_in_parallel
from binatlas.sources.batch_table import BatchTable, with_batch_id
from binatlas.sources.delivery import Delivery
from binatlas.sources.files import FolderFiles
from binatlas.sources.folder import Folder
from binatlas.sources.manifest import (
    COVERAGE,
    MANIFEST_COLUMNS,
    SUMMARY,
    TAXONOMY,
    TOOL_FILES,
    read_manifest,
)
from binatlas.sources.reporting import OnError

MANIFEST_LINES_PER_BATCH = 200_000
_LOADERS = {
    SUMMARY.stage: Delivery.binning,
    COVERAGE.stage: partial(Delivery.scan, kind=COVERAGE),
    TAXONOMY.stage: partial(Delivery.scan, kind=TAXONOMY),
}


class ResumableLoader:
    """Loads one manifest into `BINNING`, `COVERAGE` and `GTDBTK` tables under `folder`.

    Each batch records its manifest lines, then writes their data, and finally writes the file
    audit, which acts as the commit marker. After a restart, an incomplete batch resumes with the
    same lines and writes only to the tables that do not contain it yet.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._started = BatchTable(spark, storage.join_path(folder, "started_lines"))
        self._finished = BatchTable(spark, storage.join_path(folder, "file_audit"))
        self._stages = {
            stage: BatchTable(
                spark, storage.join_path(folder, stage.lower()), columns_vary=True
            )
            for stage in _LOADERS
        }

    def run(
        self,
        manifest_path: str,
        root: str = ".",
        batch_lines: int = MANIFEST_LINES_PER_BATCH,
        max_batches: int | None = None,
        on_error: OnError = "skip",
    ) -> int:
        """Load pending manifest lines until none remain or `max_batches` have completed.

        Lines appended to the manifest since the last run are picked up. Raises ValueError without
        loading anything if a previously recorded line was changed, moved or removed. Returns the
        number of batches completed by this call.
        """
        if batch_lines < 1:
            raise ValueError("batch_lines must be at least 1")
        manifest = read_manifest(self._spark, manifest_path).select(
            "line_no", *MANIFEST_COLUMNS
        )
        loadable_lines = manifest.filter(col("stage").isin(list(_LOADERS)))
        self._require_unchanged(loadable_lines)
        file_store = FolderFiles(Folder.at(self._spark, root))
        first_id = batch_id = self._finished.next_batch_id()
        while batch_id - first_id != max_batches and self._start(
            batch_id, loadable_lines, batch_lines
        ):
            with Scope(self._spark):
                lines = self._started.read().filter(col("batch_id") == batch_id)
                delivery = Delivery(lines, file_store, on_error=on_error)
                load_tasks = [
                    partial(self._load, batch_id, stage, delivery) for stage in _LOADERS
                ]
                run_in_parallel(self._spark, *load_tasks)
                self._finished.add(batch_id, delivery.audit)
            batch_id += 1
        return batch_id - first_id

    def stage_table(self, stage: str) -> DataFrame:
        return self._stages[stage].read()

    def audit(self) -> DataFrame:
        """Return the status of every file for the completed manifest lines."""
        return self._finished.read()

    def progress(self) -> DataFrame:
        """Return the number of stored rows and skipped files for each completed manifest line."""
        stage = coalesce(
            *[when(col("kind") == kind.name, kind.stage) for kind in TOOL_FILES]
        )
        skipped_counts = (
            self.audit()
            .groupBy("manifest_line", stage.alias("stage"))
            .agg(count_if(col("status") != "ok").cast("int").alias("skipped_files"))
        )
        stored_rows = union_by_name(
            self.stage_table(name).select("manifest_line") for name in _LOADERS
        )
        row_counts = stored_rows.groupBy("manifest_line").agg(
            count("*").alias("stored_rows")
        )
        return (
            skipped_counts.join(row_counts, "manifest_line", "left")
            .fillna({"stored_rows": 0})
            .select("manifest_line", "stage", "stored_rows", "skipped_files")
        )

    def _require_unchanged(self, lines: DataFrame) -> None:
        if self._started.next_batch_id():
            changed_lines = join_lookup(
                self._started.read(), lines, lines.columns, "left_anti"
            )
            if line := changed_lines.orderBy("line_no").first():
                raise ValueError(
                    f"Manifest line {line.line_no} has changed since it was loaded as "
                    f"{line.sample_id}, {line.stage}, {line.folder}. Restore it and append new "
                    "lines at the end, or load into a new folder."
                )

    def _start(self, batch_id: int, lines: DataFrame, batch_lines: int) -> bool:
        """Ensure the batch has manifest lines assigned. Return False if none remain."""
        if self._started.next_batch_id() > batch_id:
            return True
        if batch_id:
            lines = lines.join(
                self._started.read().select("line_no"), "line_no", "left_anti"
            )
        if lines.isEmpty() and batch_id:
            return False
        self._started.add(
            batch_id,
            with_batch_id(lines.orderBy("line_no").limit(batch_lines), batch_id),
        )
        return True

    def _load(self, batch_id: int, stage: str, delivery: Delivery) -> None:
        self._stages[stage].add(batch_id, _LOADERS[stage](delivery))
