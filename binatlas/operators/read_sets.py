"""Audit a list of requested sequencing runs against the read files in storage.

A run is `paired` if both mate files are non-empty. Otherwise it is `single` if its bare file (no
mate suffix) is non-empty, and `none` if not.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    collect_set,
    concat,
    count,
    expr,
    floor,
    greatest,
    inline,
    left,
    length,
    lit,
    struct,
    when,
)

from binatlas.functions.text import remove_whitespace
from binatlas.primitives.joins import join_lookup
from binatlas.primitives.ordering import RANGE_BUCKET_COLUMN, scan_in_order

# Maps each file role to the suffix that follows the accession in the file name.
SUFFIX_BY_ROLE = {"mate_1": "_1.fastq", "mate_2": "_2.fastq", "bare": ".fastq"}
DEFAULT_TARGET_FOLDER = "output_directory"
STATUSES = ("success", "failed")
LINES_PER_BUCKET = 100_000


def clean_accessions(lines: DataFrame, limit: int = 0) -> DataFrame:
    """Parse `(line_no, line_text)` into `(line_no, accession)`, skipping blanks and `#` comments.

    All ASCII whitespace is removed and duplicates are kept. A positive `limit` keeps only the first
    `limit` accessions, which is useful for trial runs.
    """
    accession = col("accession")
    cleaned = lines.select(
        "line_no", remove_whitespace(col("line_text")).alias("accession")
    )
    requested = cleaned.filter((accession != "") & ~accession.startswith("#"))
    return requested.orderBy("line_no").limit(limit) if limit > 0 else requested


def with_file_roles(read_files: DataFrame) -> DataFrame:
    """Add `accession` and `role`, returning one row per file and candidate run.

    Names can be ambiguous: `X_1.fastq` is mate 1 of run `X`, but also the bare file of run `X_1`.
    """
    file_name = col("file_name")
    candidates = [
        struct(
            when(
                file_name.endswith(suffix),
                left(file_name, length(file_name) - len(suffix)),
            ),
            lit(role),
        )
        for role, suffix in SUFFIX_BY_ROLE.items()
    ]
    roles = inline(array(*candidates)).alias("accession", "role")
    return read_files.select("*", roles).filter("accession IS NOT NULL")


def aggregate_by_role(agg_func, value_column: str) -> list[Column]:
    """Build one aggregate of `value_column` per role in `with_file_roles`, aliased to the role."""
    return [
        agg_func(when(col("role") == role, col(value_column))).alias(role)
        for role in SUFFIX_BY_ROLE
    ]


def classify_layout(has_mate_1: Column, has_mate_2: Column, has_bare: Column) -> Column:
    return (
        when(has_mate_1 & has_mate_2, "paired")
        .when(has_bare, "single")
        .otherwise("none")
    )


def infer_run_layouts(read_files: DataFrame) -> DataFrame:
    """Return `(accession, layout, has_data)` for every run that a stored file could belong to."""
    sizes = (
        with_file_roles(read_files)
        .groupBy("accession")
        .agg(*aggregate_by_role(F.max, "size_bytes"))
    )
    return sizes.select(
        "accession",
        classify_layout(*[col(role) > 0 for role in SUFFIX_BY_ROLE]).alias("layout"),
        (greatest(*SUFFIX_BY_ROLE) > 0).alias("has_data"),
    )


def read_layout(
    accessions: DataFrame,
    read_files: DataFrame,
    target_folder: str = DEFAULT_TARGET_FOLDER,
) -> DataFrame:
    """Add the layout, status and gzipped target file paths to `clean_accessions` output."""

    def build_target_path(role: str) -> Column:
        suffix = lit(SUFFIX_BY_ROLE[role] + ".gz")
        return concat(
            lit(f"{target_folder}/"), "accession", lit("/"), "accession", suffix
        )

    layout = col("layout")
    is_paired = layout == "paired"
    is_single = layout == "single"
    return _with_layouts(accessions, read_files).select(
        "line_no",
        "accession",
        "layout",
        when(layout == "none", "failed").otherwise("success").alias("status"),
        when(is_paired, build_target_path("mate_1"))
        .when(is_single, build_target_path("bare"))
        .alias("target_1"),
        when(is_paired, build_target_path("mate_2")).alias("target_2"),
    )


def accession_report(layouts: DataFrame) -> DataFrame:
    """List successful and failed `read_layout` rows, numbered in input order within each status.

    A status with no rows gets a placeholder with position 0, count 0 and a null accession.
    """
    lines = layouts.select(
        "status",
        "line_no",
        "accession",
        floor(col("line_no") / LINES_PER_BUCKET).alias(RANGE_BUCKET_COLUMN),
    )
    numbered = scan_in_order(
        lines, ["status"], ["line_no"], {"lines": lit(1)}
    ).selectExpr(
        "status",
        "lines_before + 1 AS list_position",
        "accession",
        "lines_total AS status_count",
    )
    missing_statuses = array_except(lit(list(STATUSES)), collect_set("status"))
    placeholders = lines.agg(missing_statuses.alias("unseen")).selectExpr(
        "explode(unseen)", "0L", "string(NULL)", "0L"
    )
    return numbered.union(placeholders)


def retry_list(accessions: DataFrame, read_files: DataFrame) -> DataFrame:
    """Return one row per failed run, with its first line, occurrence count and failure reason."""
    runs = accessions.groupBy("accession").agg(
        F.min("line_no").alias("first_line"), count("*").alias("times_listed")
    )
    reason = (
        when(col("has_data").isNull(), "no_files")
        .when(col("has_data"), "lone_mate")
        .otherwise("empty_files")
    )
    failed_runs = _with_layouts(runs, read_files).filter("layout = 'none'")
    return failed_runs.select(*runs.columns, reason.alias("reason"))


def find_unused_files(accessions: DataFrame, read_files: DataFrame) -> DataFrame:
    """Return stored files not used by any successful run, with their maximum size and the reason."""
    files = read_files.groupBy("file_name").agg(F.max("size_bytes").alias("size_bytes"))
    requested_runs = infer_run_layouts(files).join(
        accessions.select("accession").distinct(), "accession"
    )
    file_usage = (
        with_file_roles(files)
        .join(requested_runs, "accession")
        .groupBy("file_name")
        .agg(
            expr("bool_or(layout = if(role = 'bare', 'single', 'paired')) AS claimed"),
            expr("bool_or(layout != 'none') AS run_succeeded"),
        )
    )
    reason = (
        when(col("size_bytes") <= 0, "empty")
        .when(col("run_succeeded"), "superseded")
        .when(~col("run_succeeded"), "lone_mate")
        .otherwise("unlisted")
    )
    return (
        files.join(file_usage, "file_name", "left")
        .filter("claimed IS NOT TRUE")
        .select("file_name", "size_bytes", reason.alias("reason"))
    )


def _with_layouts(accessions: DataFrame, read_files: DataFrame) -> DataFrame:
    joined = join_lookup(
        accessions, infer_run_layouts(read_files), ["accession"], "left"
    )
    return joined.fillna({"layout": "none"})
