"""Test helpers for comparing Spark results against DuckDB and hand-written expected rows."""

import csv
import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from binatlas.sources.batch_table import BatchTable


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame via Arrow so that reading it does not start a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def rows_of(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC."""
    return list(
        zip(*(column.to_pylist() for column in _normalize_types(table).columns))
    )


def assert_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple], error=1e-9
) -> None:
    """Assert that rows match in any order, including duplicates, with float tolerance `error`."""
    actual = sorted(
        rows_of(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        matches = [
            _is_close(a, b, error)
            for a, b in zip(actual_row, expected_row, strict=True)
        ]
        assert all(
            matches
        ), f"{actual_row} != {expected_row} ({len(actual)} rows against {len(expected)})"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that column names, types and rows match the DuckDB query, and return the row count."""
    actual = _normalize_types(result)
    expected = _normalize_types(run_sql(sql, data_dir))
    assert actual.column_names == expected.column_names, (
        actual.schema,
        expected.schema,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert_rows(rows_of(actual), rows_of(expected))
    return len(actual)


def get_executed_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the total number of shuffle records written by the jobs that `action` triggers."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stages = {stage for job in jobs for stage in job.stageIds}
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage).shuffleWriteRecords()
        for stage in stages
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def stop_before(table_name: str) -> Iterator[None]:
    """Inject a failure just before the write to `table_name` and expect the job to raise it."""
    original_write = BatchTable._write

    def failing_write(batch_table: BatchTable, *args) -> None:
        if Path(batch_table.path).name == table_name:
            raise InterruptedError("stopped by the test")
        original_write(batch_table, *args)

    with patch.object(BatchTable, "_write", failing_write):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def write_files(root: Path, files: dict[str, str | bytes]) -> None:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )


def write_delivery(
    root: Path, manifest_rows: list[tuple], files: dict
) -> tuple[str, str]:
    """Write `files` and a `(sample_id, stage, folder)` manifest; return `(manifest_path, root)`."""
    write_files(root, files)
    with open(root / "manifest.csv", "w", newline="") as manifest:
        header = ("study_id", "sample_id", "stage", "folder")
        csv.writer(manifest).writerows(
            [header, *(("study", *row) for row in manifest_rows)]
        )
    return str(root / "manifest.csv"), str(root)


def _normalize_types(table: DataFrame | pa.Table) -> pa.Table:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def _sort_key(row: tuple) -> tuple:
    exact_key = [repr(None if isinstance(value, float) else value) for value in row]
    float_key = [
        (i, float(f"{v:.7g}")) for i, v in enumerate(row) if isinstance(v, float)
    ]
    return exact_key, float_key


def _is_close(a, b, error: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=error, abs_tol=error)
    return a == b
