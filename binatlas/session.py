"""SparkSession configuration tuned for this library. Any other session works too."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Cache generated classes to avoid recompiling them in later batches and iterations.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds its own classes, so compilation does not need a per-session class loader.
    "spark.sql.artifact.isolation.enabled": "false",
    # The plan description is regenerated after every adaptive stage, so keep it short.
    "spark.sql.ui.explainMode": "simple",
    # Recording the Python call site of every Column slows down building large plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("binatlas").config(
        map={**SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply any `settings` not already set on the session. They must not affect query results."""
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for stages that are compute-heavy relative to their input size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def run_in_parallel(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently so straggler tasks don't leave the cluster idle."""
    with_local_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, with_local_properties(action))
            for action in actions
        ]
        return [future.result() for future in futures]
