"""Helpers for reading text input with line numbers in file order."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, monotonically_increasing_id, struct

from binatlas import storage
from binatlas.primitives.joins import join_lookup
from binatlas.scratch import materialize


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, or a folder of part files in name order, as `(line_text, line_no)`.

    Raises FileNotFoundError if `path` does not exist, and ValueError if it has zero bytes.
    """
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"The list {path} does not exist")
    if storage.size_in_bytes(spark, path) == 0:
        raise ValueError(f"The list {path} is empty")
    lines = spark.read.schema("line_text string").text(
        storage.escape_glob(path), lineSep="\n"
    )
    return with_line_numbers(lines)


def with_line_numbers(df: DataFrame) -> DataFrame:
    """Add a 1-based `line_no` in file order. `df` must come directly from a file source.

    Row IDs are consecutive within an input split, so only the splits need to be sorted.
    """
    split_key = struct("_metadata.file_path", "_metadata.file_block_start")
    indexed_rows = df.withColumns(
        {"_split": split_key, "_id": monotonically_increasing_id()}
    )
    rows = materialize(indexed_rows)
    cumulative_lines = F.sum("lines").over(Window.orderBy("_split"))
    split_offsets = (
        rows.groupBy("_split")
        .agg(count("*").alias("lines"), F.max("_id").alias("last_id"))
        .select("_split", (cumulative_lines - col("last_id")).alias("_shift"))
    )
    numbered_rows = join_lookup(rows, split_offsets, ["_split"]).withColumn(
        "line_no", expr("_id + _shift")
    )
    return numbered_rows.drop("_split", "_id", "_shift")
