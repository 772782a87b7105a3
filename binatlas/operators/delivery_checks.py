"""Delivery checks that explain why data would be skipped or loaded twice."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    min_by,
    when,
)

from binatlas.functions.text import (
    empty_to_null,
    concat_matching_labels,
    strip_trailing_slashes,
)
from binatlas.primitives.joins import join_lookup
from binatlas.sources.manifest import (
    KNOWN_FILES,
    TAXONOMY,
    TOOL_FILES,
    FileKind,
    list_expected_files,
)


def find_manifest_problems(
    manifest: DataFrame, kinds: Sequence[FileKind] = KNOWN_FILES
) -> DataFrame:
    """Return `(line_no, problem)` for lines that would be ignored, fail, or load a file twice."""
    lines = manifest.select(
        "line_no",
        *[
            empty_to_null(col(name)).alias(name)
            for name in ("study_id", "sample_id", "stage")
        ],
        strip_trailing_slashes(empty_to_null(col("folder"))).alias("folder"),
    )
    stage = col("stage")
    checks = {
        "blank_study": col("study_id").isNull(),
        "blank_sample": col("sample_id").isNull(),
        "blank_folder": col("folder").isNull(),
        "unknown_stage": stage.isNull() | ~stage.isin([kind.stage for kind in kinds]),
    }
    failed_checks = array(
        *[when(condition, problem) for problem, condition in checks.items()]
    )
    problems = lines.select("line_no", explode(failed_checks).alias("problem")).dropna()

    lines_with_ids = lines.dropna(subset=["sample_id", "study_id"])
    multi_study_samples = (
        lines_with_ids.groupBy("sample_id")
        .agg((F.min("study_id") != F.max("study_id")).alias("differ"))
        .filter("differ")
    )
    cross_line_problems = {
        "repeated": _find_duplicate_lines(lines, ["sample_id", "stage", "folder"]),
        "shared_folder": _find_duplicate_lines(
            lines.filter(stage == TAXONOMY.stage), ["folder"]
        ),
        "two_studies": join_lookup(
            lines_with_ids, multi_study_samples, ["sample_id"], "left_semi"
        ),
    }
    for problem, flagged_lines in cross_line_problems.items():
        problems = problems.union(flagged_lines.select("line_no", lit(problem)))
    return problems


def check_sample_completeness(manifest: DataFrame, audit: DataFrame) -> DataFrame:
    """Report which of each sample's four tool files cannot be loaded from any manifest line."""
    loadable = (
        audit.filter("status = 'ok'")
        .groupBy("sample_id")
        .agg(collect_set("kind").alias("kinds"))
    )
    kinds = coalesce("kinds", array())
    missing_kinds = concat_matching_labels(
        {kind.name: ~array_contains(kinds, kind.name) for kind in TOOL_FILES}
    )
    return (
        manifest.filter("sample_id != ''")
        .groupBy("sample_id")
        .agg(count("*").alias("manifest_rows"))
        .join(loadable, "sample_id", "left")
        .select("sample_id", "manifest_rows", missing_kinds.alias("lacking"))
        .withColumn("is_complete", col("lacking") == "")
    )


def summarize_header_variants(audit: DataFrame) -> DataFrame:
    """Summarize the distinct headers in `audit_files` output and their missing required columns."""
    kinds = [kind for kind in TOOL_FILES if kind.has_header]
    required_columns = coalesce(
        *[when(col("kind") == kind.name, lit(list(kind.required))) for kind in kinds]
    )
    return (
        audit.filter((col("status") == "ok") & required_columns.isNotNull())
        .select("kind", "file_path", "header", "data_rows")
        .distinct()
        .groupBy("kind", array_join("header", "|").alias("header_text"))
        .agg(
            count("*").alias("files"),
            F.sum("data_rows").alias("data_rows"),
            F.min("file_path").alias("first_path"),
            min_by("header", "file_path").alias("header"),
        )
        .withColumn(
            "lacking", array_join(array_except(required_columns, "header"), ",")
        )
        .drop("header")
    )


def find_unlisted_files(
    manifest: DataFrame, files: DataFrame, kinds: Sequence[FileKind] = KNOWN_FILES
) -> DataFrame:
    """Return the path, inferred kind and size of each file not referenced by the manifest."""
    path = col("file_path")
    inferred_kind = coalesce(
        *[when(path.endswith(kind.path_ending), kind.name) for kind in kinds],
        lit("other"),
    )
    listed = list_expected_files(manifest, kinds).select("file_path").distinct()
    unlisted = files.join(listed, "file_path", "left_anti")
    return unlisted.select("file_path", inferred_kind.alias("kind"), "size_bytes")


def _find_duplicate_lines(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return lines that duplicate the non-null `keys` of an earlier line."""
    keyed_lines = lines.dropna(subset=list(keys))
    duplicate_keys = (
        keyed_lines.groupBy(*keys)
        .agg(F.min("line_no").alias("first_line"), count("*").alias("lines"))
        .filter("lines > 1")
    )
    return join_lookup(keyed_lines, duplicate_keys, keys).filter("line_no > first_line")
