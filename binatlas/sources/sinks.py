"""Output writers. Each one overwrites any previous output at the target path."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from binatlas import storage
from binatlas.scratch import Scope, new_scratch_path

# Standard CSV quoting without trimming. Empty strings and nulls are both written as empty fields.
TSV_OPTIONS = {
    "sep": "\t",
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_tsv(df: DataFrame, path: str) -> None:
    """Write a folder of TSV part files, each with a header. File names sort in row order."""
    df.write.mode("overwrite").csv(str(path), **TSV_OPTIONS)


def write_tsv_file(df: DataFrame, path: str) -> None:
    """Write a single TSV file. This runs in one task, so use it only for small DataFrames."""
    spark = df.sparkSession
    if storage.is_folder(spark, path):
        raise ValueError(f"{path} is a folder; remove it to write a single file there")
    with Scope(spark):
        staging_path = new_scratch_path(spark, "text")
        write_tsv(df.coalesce(1), staging_path)
        (part_file,) = (
            name
            for name in storage.list_names(spark, staging_path)
            if name.startswith("part-")
        )
        storage.copy_file(spark, storage.join_path(staging_path, part_file), path)


def read_tsv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of `write_tsv` or `write_tsv_file`. Columns are matched by position."""
    options = {**TSV_OPTIONS, "multiLine": True, "lineSep": "\n", "mode": "FAILFAST"}
    return spark.read.csv(storage.escape_glob(path), schema, **options)


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet and return a DataFrame backed by the written files.

    Column types are preserved, and empty strings remain distinct from nulls.
    """
    df.write.mode("overwrite").parquet(str(path))
    return df.sparkSession.read.schema(df.schema).parquet(storage.escape_glob(path))


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a single-column DataFrame as text part files. File names sort in row order."""
    lines.write.mode("overwrite").text(str(path))
