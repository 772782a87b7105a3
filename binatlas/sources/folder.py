"""Executor-side file access through Arrow file systems."""

import errno
import io
import re
from dataclasses import dataclass, field

from pyarrow import ArrowInvalid, NativeFile, fs
from pyspark.sql import SparkSession

from binatlas import storage

_URI_RE = re.compile(
    r"(?s)(?P<store>[A-Za-z][A-Za-z0-9+.-]*://[^/]*|file:(?=/))(?P<path>.*)"
)
_NOT_FOUND_ERRNOS = (errno.ENOENT, errno.ENOTDIR, errno.ENAMETOOLONG)


@dataclass
class Folder:
    """A base folder for resolving relative paths, such as those in a manifest.

    Supports any Arrow file system (shared mount, HDFS, S3, GCS, Azure), using credentials from
    the executor environment. Paths are treated as literals, never as glob patterns.
    """

    uri: str
    _stores: dict = field(default_factory=dict, repr=False, compare=False)

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "Folder":
        return cls(storage.qualify_path(spark, path))

    def locate(self, path: str) -> tuple[fs.FileSystem, str]:
        """Resolve `path` to a file system and a path within that file system."""
        uri_match = _URI_RE.fullmatch(path) or _URI_RE.fullmatch(
            f"{self.uri.rstrip('/')}/{path}"
        )
        store_uri = uri_match["store"].replace("s3a://", "s3://")
        if store_uri not in self._stores:
            self._stores[store_uri] = fs.FileSystem.from_uri(f"{store_uri}/")
        file_system, base_path = self._stores[store_uri]
        return file_system, base_path.rstrip("/") + (
            path if path.startswith("/") else uri_match["path"]
        )

    def open(self, path: str) -> io.BufferedReader:
        """Open a seekable binary input stream.

        Raises FileNotFoundError if `path` is missing, invalid or a folder.
        """
        if "\0" in path:
            raise FileNotFoundError(path)
        try:
            file_system, fs_path = self.locate(path)
        except ArrowInvalid as error:
            raise FileNotFoundError(path) from error
        try:
            return io.BufferedReader(file_system.open_input_file(fs_path))
        except OSError as error:
            if error.errno in _NOT_FOUND_ERRNOS or _is_folder(file_system, fs_path):
                raise FileNotFoundError(path) from error
            raise

    def create(self, path: str) -> NativeFile:
        """Open a binary output stream to a new file, creating parent folders as needed."""
        file_system, fs_path = self.locate(path)
        file_system.create_dir(fs_path.rpartition("/")[0])
        return file_system.open_output_stream(
            fs_path, compression=None, buffer_size=1 << 20
        )


def _is_folder(file_system: fs.FileSystem, path: str) -> bool:
    return file_system.get_file_info(path).type == fs.FileType.Directory
