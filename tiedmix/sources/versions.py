"""Immutable, versioned Parquet tables for job state that must survive a restart."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tiedmix.errors import ArgumentError
from tiedmix.sources.files import (
    SINGLE_FILE_NAME,
    Folder,
    to_parquet_bytes,
    from_parquet_bytes,
)

_VERSION_PREFIX = "version="
_SUCCESS_MARKER = "_SUCCESS"


class Versions:
    """A folder of ``version=N`` subfolders, each an ordinary Parquet table.

    A version is committed once its success marker exists, so an interrupted write stays invisible
    and leaves earlier versions intact. A committed version is never overwritten or deleted, which
    makes retries idempotent. Concurrent writers are not supported.

    Versions can be used as snapshots, where `read` returns the latest, or as increments of an
    append-only table, where `read_all` returns their union.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._folder = Folder(spark, path)

    def has(self, version: int) -> bool:
        """Return whether a version is committed."""
        return self._folder.has(f"{_VERSION_PREFIX}{version}/{_SUCCESS_MARKER}")

    def numbers(self) -> list[int]:
        """List the committed versions in ascending order."""
        return [version for version in self._started() if self.has(version)]

    def latest(self) -> int | None:
        """Return the latest committed version, or None if there is none."""
        return next(
            (version for version in reversed(self._started()) if self.has(version)),
            None,
        )

    def latest_before(self, version: int) -> int | None:
        """Return the latest committed version, if any, raising unless it precedes ``version``."""
        latest = self.latest()
        if latest is not None and latest >= version:
            raise ArgumentError(
                f"{self.path!r} is at version {latest}, so {version} cannot follow"
            )
        return latest

    def next_number(self) -> int:
        """Return the latest committed version plus one, or 0 if there is none."""
        latest = self.latest()
        return 0 if latest is None else latest + 1

    def location(self, version: int) -> str:
        """Return the path of a version's table."""
        return f"{self.path}/{_VERSION_PREFIX}{version}"

    def write(
        self, version: int, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Write a DataFrame as a version, unless that version is already committed."""
        if not self.has(version):
            writer = df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            )
            writer.mode("overwrite").parquet(
                self.location(version), partitionBy=partition_by
            )

    def write_row(self, version: int, row: dict) -> None:
        """Write one small row as a version from the driver, avoiding the latency of a Spark job."""
        if not self.has(version):
            content = to_parquet_bytes(pa.Table.from_pylist([row]))
            self._folder.write(
                f"{_VERSION_PREFIX}{version}/{SINGLE_FILE_NAME}", content
            )
            self._folder.write(f"{_VERSION_PREFIX}{version}/{_SUCCESS_MARKER}", b"")

    def read(self, *versions: int) -> DataFrame:
        """Read the given versions as one DataFrame, defaulting to the latest."""
        versions = versions or (self.latest(),)
        if None in versions:
            raise ArgumentError(f"nothing has been stored in {self.path!r}")
        return self.spark.read.parquet(*map(self.location, versions))

    def read_all(self) -> DataFrame:
        """Read all committed versions as one DataFrame."""
        return self.read(*self.numbers())

    def read_row(self, version: int | None = None) -> dict | None:
        """Read the single row of a version, defaulting to the latest (None if there is none)."""
        if version is None and (version := self.latest()) is None:
            return None
        if self._folder.has(
            file_path := f"{_VERSION_PREFIX}{version}/{SINGLE_FILE_NAME}"
        ):
            return from_parquet_bytes(self._folder.read(file_path)).to_pylist()[0]
        return self.read(version).first().asDict(recursive=True)

    def _started(self) -> list[int]:
        names = [
            name for name in self._folder.names() if name.startswith(_VERSION_PREFIX)
        ]
        return sorted(int(name.removeprefix(_VERSION_PREFIX)) for name in names)
