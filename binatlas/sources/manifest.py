"""Delivery manifest parsing and the files expected for each manifest line."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, explode, lit, struct, when

from binatlas import storage
from binatlas.functions.text import (
    empty_to_null,
    normalize_path,
    strip_trailing_slashes,
)
from binatlas.sources.lines import with_line_numbers

MANIFEST_COLUMNS = ("sample_id", "stage", "folder")
_SAMPLE_PLACEHOLDER = "{sample_id}"
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+'
_CSV_LINE_PATTERN = rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"


@dataclass(frozen=True)
class FileKind:
    """A kind of file that an analysis stage writes to a sample's folder.

    The loaded table always includes `columns`, regardless of file contents. `required` lists the
    columns needed by the genome table. Paths are normalized (`.`, `..` and repeated slashes)
    unless `is_exact_path` is set.
    """

    name: str
    stage: str
    file_name: str
    columns: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    has_header: bool = True
    is_exact_path: bool = False

    @property
    def path_ending(self) -> str:
        """The path suffix shared by all files of this kind."""
        return f"/{self.file_name}".rpartition(_SAMPLE_PLACEHOLDER)[2]

    def path(self) -> Column:
        """Build the unnormalized path for a manifest line, or null if a component is missing."""
        parts = [strip_trailing_slashes(empty_to_null(col("folder")))]
        if self.file_name.startswith(_SAMPLE_PLACEHOLDER):
            parts += [lit("/"), empty_to_null(col("sample_id"))]
        return concat(*parts, lit(self.path_ending))


# File names and headers match the output of DAS Tool, samtools coverage and GTDB-Tk.
CONTIG2BIN = FileKind(
    "contig2bin",
    "BINNING",
    "{sample_id}_DASTool_contig2bin.tsv",
    columns=("contig", "bin"),
    required=("contig", "bin"),
    has_header=False,
)
SUMMARY = FileKind(
    "summary",
    "BINNING",
    "{sample_id}_DASTool_summary.tsv",
    columns=("bin", "bin_set", "bin_score", "SCG_completeness", "SCG_redundancy"),
    required=("bin", "bin_score"),
)
COVERAGE = FileKind(
    "coverage",
    "COVERAGE",
    "{sample_id}_coverage.tsv",
    columns=(
        "rname",
        "startpos",
        "endpos",
        "numreads",
        "covbases",
        "coverage",
        "meandepth",
        "meanbaseq",
        "meanmapq",
    ),
    required=("rname", "endpos", "numreads"),
)
TAXONOMY = FileKind(
    "taxonomy",
    "GTDBTK",
    "gtdbtk.bac120.summary.tsv",
    columns=(
        "user_genome",
        "classification",
        "closest_genome_reference",
        "closest_genome_ani",
        "warnings",
    ),
    required=(
        "user_genome",
        "classification",
        "closest_genome_reference",
        "closest_genome_ani",
    ),
)
MAPSTATS = FileKind(
    "mapstats",
    "MAPSTATS",
    "{sample_id}_mapstats.txt",
    has_header=False,
    is_exact_path=True,
)

TOOL_FILES = (CONTIG2BIN, SUMMARY, COVERAGE, TAXONOMY)
KNOWN_FILES = (*TOOL_FILES, MAPSTATS)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV manifest with a header from a single file or a folder of part files.

    Values are read as strings, so `NA` is a valid sample ID. A 1-based `line_no` column is added
    unless the manifest already has one. Large files are read in parallel, unless a quoted value
    contains a line break, because multiline CSV is not splittable.
    """
    lines = spark.read.text(storage.escape_glob(path))
    open_quote_lines = lines.filter(
        lines["value"].contains('"') & ~lines["value"].rlike(_CSV_LINE_PATTERN)
    )
    is_multiline = not open_quote_lines.isEmpty()
    manifest = spark.read.csv(
        storage.escape_glob(path), header=True, escape='"', multiLine=is_multiline
    )
    missing_columns = [
        name for name in MANIFEST_COLUMNS if name not in manifest.columns
    ]
    if missing_columns:
        raise ValueError(f"The manifest {path} lacks the column(s) {missing_columns}")
    if "study_id" not in manifest.columns:
        manifest = manifest.withColumn("study_id", lit(None).cast("string"))
    if "line_no" in manifest.columns:
        return manifest.withColumn("line_no", col("line_no").cast("bigint"))
    return with_line_numbers(manifest)


def filter_by_stage(manifest: DataFrame, stage: str) -> DataFrame:
    """Return the manifest lines for `stage`. Matching is case- and whitespace-sensitive."""
    return manifest.filter(col("stage") == stage)


def list_expected_files(
    manifest: DataFrame, kinds: Sequence[FileKind] = TOOL_FILES
) -> DataFrame:
    """Return `(manifest_line, sample_id, kind, file_path)`, one row per line and expected file."""
    candidate_files = [
        struct(
            lit(kind.stage).alias("stage"),
            lit(kind.name).alias("kind"),
            kind.path().alias("file_path"),
        )
        for kind in kinds
    ]
    is_exact_path = col("kind").isin(
        [kind.name for kind in kinds if kind.is_exact_path]
    )
    path = col("file_path")
    return (
        manifest.filter(col("stage").isin([kind.stage for kind in kinds]))
        .select(
            "line_no",
            "sample_id",
            "stage",
            explode(array(*candidate_files)).alias("file"),
        )
        .filter("stage = file.stage")
        .selectExpr(
            "line_no AS manifest_line", "sample_id", "file.kind", "file.file_path"
        )
        .withColumn(
            "file_path", when(is_exact_path, path).otherwise(normalize_path(path))
        )
    )
