"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A materialized table truncates lineage, survives executor loss, and gives the optimizer accurate
sizes for downstream joins. Tables created inside a `Scope` are deleted when it exits. Other tables
back DataFrames that the caller may still read, so they remain in a per-application directory that
the cluster's retention policy can expire.
"""

import atexit
import tempfile
import uuid
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from binatlas import storage

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


class Scope:
    """Context manager that deletes the scratch tables created in its `with` block on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark

    def __enter__(self) -> "Scope":
        self._outer = _get_current_folder(self._spark)
        self._folder = _make_unique_path(self._outer, "scope")
        self._token = _scope_folder.set(self._folder)
        return self

    def __exit__(self, *_exc_info: object) -> None:
        _scope_folder.reset(self._token)
        file_system, path = storage.resolve(self._spark, self._folder)
        file_system.delete(path, True)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` in the parent directory so that the result outlives this scope."""
        return _read_materialized(rows, _make_unique_path(self._outer, "table"))


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    Only local mode has a fallback: a temporary directory that is deleted on process exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="binatlas-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return _make_unique_path(_get_current_folder(spark), prefix)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to a scratch table and return a DataFrame that reads from it."""
    return _read_materialized(rows, new_scratch_path(rows.sparkSession, "table"))


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize`, but also return table-level metrics observed in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    materialized = materialize(rows.observe(observation, *metric_exprs))
    return materialized, observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like `materialize`, but also return the row count."""
    materialized, metrics = materialize_with_metrics(rows, row_count=count("*"))
    return materialized, metrics["row_count"]


def _get_current_folder(spark: SparkSession) -> str:
    app_dir_name = f"binatlas-{spark.sparkContext.applicationId}"
    return _scope_folder.get() or storage.join_path(shared_folder(spark), app_dir_name)


def _make_unique_path(folder: str, prefix: str) -> str:
    return storage.join_path(folder, f"{prefix}-{uuid.uuid4().hex}")


def _read_materialized(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(storage.escape_glob(path))
