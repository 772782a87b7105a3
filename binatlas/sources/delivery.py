"""Load the tool output files listed in a manifest.

Each file is read once and split into records, which are stored along with their audit metadata.
A scan selects the records of valid files and maps fields to columns using each file's header. The
query plan is the same regardless of the number of files or how their headers differ.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    ltrim,
    map_from_arrays,
    posexplode,
    struct,
    transform,
    when,
)

from binatlas.functions import tsv
from binatlas.operators.binning import join_summaries
from binatlas.primitives.columns import deduplicate_column_names
from binatlas.scratch import materialize_with_metrics
from binatlas.sources.files import FileStore, FolderFiles
from binatlas.sources.folder import Folder
from binatlas.sources.manifest import (
    CONTIG2BIN,
    COVERAGE,
    SUMMARY,
    TAXONOMY,
    TOOL_FILES,
    FileKind,
    list_expected_files,
    read_manifest,
)
from binatlas.sources.reporting import (
    OnError,
    check_on_error,
    print_expected_paths,
    report_skipped,
)

AUDIT_COLUMNS = (
    "manifest_line",
    "sample_id",
    "kind",
    "file_path",
    "status",
    "data_rows",
    "cause",
)
# Row provenance: the manifest line, that line's sample ID, and the row's position in its file.
PROVENANCE_COLUMNS = ("manifest_line", "_sample_id", "_position")
# The most frequent header names become columns, up to this limit. Any others (e.g. when data
# lines are misread as headers) are stored with their values in a single overflow map column.
OWN_COLUMNS, OTHER_COLUMNS = 200, "_other_columns"


class Delivery:
    """A manifest whose files have been validated and can be loaded, with all values as strings.

    Missing and unreadable files are logged and skipped, or raise DeliveryError if
    `on_error="fail"`. A storage error does not mean a file is invalid, so it fails the task and
    Spark retries it. `print_paths` prints every expected path.
    """

    def __init__(
        self,
        manifest: DataFrame,
        store: FileStore,
        kinds: Sequence[FileKind] = TOOL_FILES,
        on_error: OnError = "skip",
        print_paths: bool = False,
    ):
        check_on_error(on_error)
        self._kinds = kinds
        self._blocks = validate_files(
            store.read(list_expected_files(manifest, kinds)), kinds
        )
        is_valid = col("status") == "ok"
        self._files, self._measured = materialize_with_metrics(
            blocks_to_files(self._blocks),
            skipped=count_if(~is_valid),
            sample_columns=count_if(
                is_valid & _is_kind(COVERAGE) & array_contains("header", "sample_id")
            ),
        )
        if print_paths:
            print_expected_paths(self._files)
        report_skipped(self._files, self._measured["skipped"], on_error)

    @classmethod
    def open(
        cls, spark: SparkSession, manifest_path: str, root: str = ".", **options
    ) -> "Delivery":
        """Create a delivery from a manifest file, resolving relative folders against `root`."""
        store = FolderFiles(Folder.at(spark, root))
        return cls(read_manifest(spark, manifest_path), store, **options)

    @property
    def audit(self) -> DataFrame:
        """One row per expected file, with its status and either its row count or failure cause."""
        return self._files.select(*AUDIT_COLUMNS)

    @property
    def coverage_names_samples(self) -> bool:
        """Whether any valid coverage file has a `sample_id` column."""
        return self._measured["sample_columns"] > 0

    def scan(self, kind: FileKind, columns: Sequence[str] | None = None) -> DataFrame:
        """Return the rows of all valid files of one kind. A file listed twice is loaded twice.

        The result has the requested `columns` (by default, the union of all files' columns) plus
        `PROVENANCE_COLUMNS`. Columns are matched by exact name and are null for files that lack
        them. See `OWN_COLUMNS` for the column limit.
        """
        if kind not in self._kinds:
            raise ValueError(f"This delivery was opened without its {kind.name} files")
        blocks = self._blocks.filter(_is_kind(kind) & (col("status") == "ok"))
        if kind == SUMMARY:
            blocks = blocks.filter(array_contains("header", "bin"))
        column_mapping = {name: name for name in columns or kind.columns}
        has_overflow = False
        if kind.has_header and not columns:
            extra_names, has_overflow = _get_extra_column_names(self._files, kind)
            reserved_names = [
                *column_mapping,
                *PROVENANCE_COLUMNS,
                OTHER_COLUMNS,
                *(CONTIG2BIN.columns * (kind == SUMMARY)),
            ]
            column_mapping |= deduplicate_column_names(extra_names, reserved_names)
        blocks = blocks.withColumnRenamed("sample_id", "_sample_id")
        return parse_blocks(
            blocks, kind, column_mapping, ["manifest_line", "_sample_id"], has_overflow
        )

    def binning(self, summary_columns: Sequence[str] | None = None) -> DataFrame:
        """Join assignments to summaries per manifest line, keeping unmatched rows from both sides."""
        assignments = self.scan(CONTIG2BIN).select("manifest_line", *CONTIG2BIN.columns)
        summaries = self.scan(SUMMARY, summary_columns).drop("_sample_id")
        return join_summaries(assignments, summaries, within="manifest_line")


def load_binning(
    spark: SparkSession, manifest_path: str, root: str = ".", **options
) -> DataFrame:
    """Load all samples' contig assignments with their bin summaries. See `Delivery` for options."""
    kinds = [CONTIG2BIN, SUMMARY]
    return Delivery.open(spark, manifest_path, root, kinds=kinds, **options).binning()


def load_coverage(
    spark: SparkSession, manifest_path: str, root: str = ".", **options
) -> DataFrame:
    """Load all samples' coverage, stripping the header's `#` prefix. See `Delivery` for options."""
    return Delivery.open(spark, manifest_path, root, kinds=[COVERAGE], **options).scan(
        COVERAGE
    )


def load_taxonomy(
    spark: SparkSession, manifest_path: str, root: str = ".", **options
) -> DataFrame:
    """Load the classifications from every listed folder. See `Delivery` for options."""
    return Delivery.open(spark, manifest_path, root, kinds=[TAXONOMY], **options).scan(
        TAXONOMY
    )


def audit_files(
    manifest: DataFrame, store: FileStore, kinds: Sequence[FileKind] = TOOL_FILES
) -> DataFrame:
    """Return the files from `list_expected_files` with their `validate_files` results."""
    return blocks_to_files(
        validate_files(store.read(list_expected_files(manifest, kinds)), kinds)
    )


def blocks_to_files(blocks: DataFrame) -> DataFrame:
    return blocks.filter("start = 0").drop("start", "records")


def validate_files(profiled_files: DataFrame, kinds: Sequence[FileKind]) -> DataFrame:
    """Add `header`, `status`, `cause` and `data_rows` to files with a `kind` and a profile.

    The status is `no_path`, `missing`, `unreadable` or `ok`.
    """
    stripped_header = transform("first_record", lambda name: ltrim(name, lit("#")))
    header = when(_is_kind(COVERAGE), stripped_header)
    headerless_kinds = [kind for kind in kinds if not kind.has_header]
    for kind in headerless_kinds:
        header = header.when(_is_kind(kind), lit(list(kind.columns)))
    header_rows = when(
        col("kind").isin([kind.name for kind in headerless_kinds]), 0
    ).otherwise(1)
    return (
        profiled_files.withColumn("header", header.otherwise(col("first_record")))
        .selectExpr(
            "*",
            """CASE
                WHEN file_path IS NULL THEN ('no_path', 'the line lacks a folder or a sample')
                WHEN error IS NOT NULL THEN ('unreadable', error AS col2)
                WHEN size IS NULL THEN ('missing', 'file not found')
                WHEN open_quote THEN ('unreadable', 'a quote stays open')
                WHEN header IS NULL THEN ('unreadable', 'the header is absent')
                WHEN widest > size(header)
                    THEN ('unreadable', printf('a row has %d fields, not %d', widest, size(header)))
                ELSE ('ok', NULL)
            END AS verdict""",
        )
        .withColumns({"status": col("verdict.col1"), "cause": col("verdict.col2")})
        .withColumn(
            "data_rows", expr("if(status = 'ok', record_count, NULL)") - header_rows
        )
        .drop(
            "verdict", "first_record", "record_count", "widest", "open_quote", "error"
        )
    )


def parse_blocks(
    blocks: DataFrame,
    kind: FileKind,
    column_mapping: Mapping[str, str],
    passthrough_cols: Sequence[str],
    with_others: bool = False,
) -> DataFrame:
    """Parse validated blocks into one row per data record.

    The result has the mapped columns, `passthrough_cols` and `_position`. `column_mapping` maps
    header names to column names. `with_others` adds `OTHER_COLUMNS`, a map from each unmapped
    header name to its value. For duplicate header names, the first occurrence is used.
    """
    mapped_names = lit(list(column_mapping))
    field_indices = transform(
        mapped_names, lambda name: array_position("header", name).cast("int") - 1
    )
    unmapped_names = array_except("header", mapped_names)
    records = blocks.withColumns(
        {"_slots": field_indices, "_others": unmapped_names}
    ).select("*", posexplode("records").alias("_index", "_record"))
    if kind.has_header:
        records = records.filter("_index > 0 OR start != first_block")
    # Wrap the split in a generator so it is evaluated once, not again in each pushed-down filter.
    parsed = records.withColumn("_fields", explode(array(tsv.fields(col("_record")))))
    value_exprs = [
        tsv.missing_to_null(expr(f"get(_fields, _slots[{index}])")).alias(name)
        for index, name in enumerate(column_mapping.values())
    ]
    if with_others:
        overflow_values = expr(
            "transform(_others, n -> get(_fields, int(array_position(header, n)) - 1))"
        )
        overflow_map = map_from_arrays(
            "_others", transform(overflow_values, tsv.missing_to_null)
        )
        value_exprs.append(overflow_map.alias(OTHER_COLUMNS))
    return parsed.select(
        *value_exprs, *passthrough_cols, expr("start + _index AS _position")
    )


def _get_extra_column_names(files: DataFrame, kind: FileKind) -> tuple[list[str], bool]:
    """Return up to `OWN_COLUMNS` extra header names in first-seen order, and whether more exist."""
    valid_files = files.filter(_is_kind(kind) & (col("status") == "ok"))
    if kind == SUMMARY:
        valid_files = valid_files.filter(array_contains("header", "bin"))
    candidates = (
        valid_files.select("manifest_line", posexplode("header").alias("place", "name"))
        .filter(~col("name").isin(*kind.columns))
        .groupBy("name")
        .agg(
            count("*").alias("uses"),
            F.min(struct("manifest_line", "place")).alias("first"),
        )
        .orderBy(col("name") != "sample_id", desc("uses"), "first")
        .head(OWN_COLUMNS + 1)
    )
    selected = sorted(candidates[:OWN_COLUMNS], key=lambda row: row["first"])
    return [row.name for row in selected], len(candidates) > OWN_COLUMNS


def _is_kind(kind: FileKind) -> Column:
    return col("kind") == kind.name
