"""Access to the loaded tables for a collection of studies, stored as Parquet in one folder."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from binatlas import storage


@dataclass
class Tables:
    """Lazily loaded tables, stored as `<name>.parquet` in `folder`.

    The four tool output tables store their measures as strings. `line_id` numbers their lines in
    load order (a line loaded twice is an exact duplicate), and `written_at` is the time the tool
    wrote the line.
    """

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        path = storage.join_path(self.folder, f"{name}.parquet")
        return self.spark.read.parquet(storage.escape_glob(path))

    @cached_property
    def coverage(self) -> DataFrame:
        """samtools coverage output: one row per contig (`rname`), sample and mapping run."""
        return self.read("contig_coverage")

    @cached_property
    def assignments(self) -> DataFrame:
        """DAS Tool output: one row per assignment of a `contig` to a `bin`."""
        return self.read("contig_bins")

    @cached_property
    def summaries(self) -> DataFrame:
        """DAS Tool output: one row per scoring result for a `bin`."""
        return self.read("bin_summaries")

    @cached_property
    def taxonomy(self) -> DataFrame:
        """GTDB-Tk output: one row per classification of a bin (`user_genome`)."""
        return self.read("genome_taxonomy")

    @cached_property
    def registry(self) -> DataFrame:
        """One row per sample: study, subject, arm, biome, collection day and sequencing run."""
        return self.read("sample_registry")

    @cached_property
    def manifest(self) -> DataFrame:
        """The delivery manifest: one row per line."""
        return self.read("sample_manifest")

    @cached_property
    def stage_files(self) -> DataFrame:
        """A delivery's file contents stored as rows: `file_path`, `file_text`, `written_at`."""
        return self.read("stage_files")

    @cached_property
    def accession_lines(self) -> DataFrame:
        """Raw lines of the list of requested sequencing runs: `line_no`, `line_text`."""
        return self.read("accession_lines")

    @cached_property
    def read_files(self) -> DataFrame:
        """Storage listing entries for read files: `file_name`, `size_bytes`, `written_at`."""
        return self.read("read_files")
