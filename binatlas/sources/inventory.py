"""Distributed listing of sequencing read files in storage."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import from_arrow_schema

from binatlas import storage
from binatlas.primitives.columns import union_by_name
from binatlas.scratch import materialize_with_metrics
from binatlas.session import get_parallelism
from binatlas.sources.folder import Folder

_ENTRY_SCHEMA = pa.schema(
    {
        "subfolder": pa.string(),
        "file_name": pa.string(),
        "size_bytes": pa.int64(),
        "written_at": pa.timestamp("us", "UTC"),
    }
)


def list_read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the files under `folder` as `(file_name, size_bytes, written_at)`.

    Empty files are included. Executors list the folders breadth-first without opening any file.
    """
    if not storage.is_folder(spark, folder):
        raise FileNotFoundError(f"There is no folder {folder}")
    list_folders = partial(_list_folders, Folder.at(spark, folder))
    schema = from_arrow_schema(_ENTRY_SCHEMA)
    pending_folders = spark.sql("SELECT '' AS subfolder")
    files_by_level = []
    while True:
        entries, metrics = materialize_with_metrics(
            pending_folders.repartition(get_parallelism(spark)).mapInArrow(
                list_folders, schema
            ),
            subfolders=count("subfolder"),
        )
        files_by_level.append(entries.where("subfolder IS NULL").drop("subfolder"))
        if not metrics["subfolders"]:
            return union_by_name(files_by_level)
        pending_folders = entries.select("subfolder").dropna()


def _list_folders(
    root: Folder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for path in (path for batch in batches for path in batch["subfolder"].to_pylist()):
        file_system, fs_path = root.locate(path)
        entries = [
            (
                {
                    "file_name": entry.base_name,
                    "size_bytes": entry.size,
                    "written_at": entry.mtime,
                }
                if entry.is_file
                else {"subfolder": f"{path}{entry.base_name}/"}
            )
            for entry in file_system.get_file_info(fs.FileSelector(fs_path))
            if entry.type in (fs.FileType.File, fs.FileType.Directory)
        ]
        yield pa.RecordBatch.from_pylist(entries, _ENTRY_SCHEMA)
