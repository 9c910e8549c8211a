"""File system operations that DataFrame readers and writers do not provide.

They use the Hadoop FileSystem API, so they work with any storage that Spark is configured for.
"""

import uuid
from collections.abc import Iterable
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

SINGLE_FILE_NAME = "part-0.parquet"
"""Name of the only data file in a small table written from the driver, without a Spark job."""


def to_parquet_bytes(table: pa.Table) -> bytes:
    """Serialize a small Arrow table to Parquet bytes."""
    buffer = pa.BufferOutputStream()
    pq.write_table(table, buffer)
    return buffer.getvalue().to_pybytes()


def from_parquet_bytes(content: bytes) -> pa.Table:
    """Deserialize Parquet bytes to an Arrow table; the inverse of `to_parquet_bytes`."""
    return pq.ParquetFile(pa.BufferReader(content)).read()


class Folder:
    """A folder on any Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._gateway = spark.sparkContext._gateway
        self._make_path = self._hadoop.Path
        self._root = self._make_path(path)
        self._fs = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def names(self) -> list[str]:
        """List the names of the folder's entries."""
        if not self._fs.exists(self._root):
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._root)
        ]

    def has(self, name: str) -> bool:
        """Return whether a relative path exists."""
        return self._fs.exists(self._child(name))

    def holds_any(self, file_uris: Iterable[str]) -> bool:
        """Return whether any of the given file URIs is under this folder."""
        root_uri = urlsplit(self._fs.makeQualified(self._root).toUri().toString())
        return any(
            uri.netloc == root_uri.netloc and uri.path.startswith(f"{root_uri.path}/")
            for uri in map(urlsplit, file_uris)
        )

    def read(self, name: str) -> bytes:
        """Read a small file at a relative path."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, name: str, content: bytes) -> None:
        """Write a small file at a relative path."""
        stream = self._plain_fs().create(self._child(name))
        try:
            stream.write(content)
        finally:
            stream.close()

    def replace(self, name: str, content: bytes) -> None:
        """Atomically replace a small file by writing a hidden temporary file and renaming it."""
        temp_name = f".part-{uuid.uuid4().hex}"
        self.write(temp_name, content)
        source = self._child(temp_name)
        target = self._child(name)
        if not self._plain_fs().rename(source, target):
            # HDFS only renames onto an existing file with the OVERWRITE option.
            options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
            options[0] = self._hadoop.Options.Rename.OVERWRITE
            file_context = self._hadoop.FileContext.getFileContext(
                self._fs.getUri(), self._fs.getConf()
            )
            file_context.rename(source, target, options)

    def rename(self, path: str) -> None:
        """Move the folder to a path that does not exist yet."""
        if not self._fs.rename(self._root, self._make_path(path)):
            raise OSError(f"could not move {self._root.toString()} to {path}")

    def _plain_fs(self):
        """Return the file system, bypassing local checksum files.

        A checksum file cannot be updated atomically with its data file.
        """
        return (
            self._fs.getRawFileSystem()
            if self._fs.getUri().getScheme() == "file"
            else self._fs
        )

    def _child(self, name: str):
        return self._make_path(self._root, name)
