"""Tables partitioned by an integer, such as a day or bucket, updated a few partitions at a time."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tiedmix.plans.frames import create_local_dataframe
from tiedmix.sources.files import Folder
from tiedmix.sources.versions import Versions

_PARTITION_PREFIX = "part="


def _list_partitions(spark: SparkSession, path: str) -> list[int]:
    names = Folder(spark, path).names()
    return sorted(
        int(name.removeprefix(_PARTITION_PREFIX))
        for name in names
        if name.startswith(_PARTITION_PREFIX)
    )


def _read_parquet_folders(
    spark: SparkSession, schema: str | StructType, paths: list[str]
) -> DataFrame:
    if not paths:
        return create_local_dataframe(spark, [], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*paths)


class PartitionedLog:
    """An append-only table written in numbered batches. Partitions can be read independently."""

    def __init__(self, spark: SparkSession, path: str, schema: str | StructType):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._folder = Folder(spark, path)

    def add(self, batch: int, df: DataFrame, partition_expr: Column) -> list[int]:
        """Append a batch idempotently and return the partitions that contain its rows."""
        if not self._folder.has(f"_batches/{batch}"):
            writer = df.withColumns({"part": partition_expr, "batch": lit(batch)}).write
            writer = writer.partitionBy("part", "batch").option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.mode("overwrite").parquet(self._path)
            self._folder.write(f"_batches/{batch}", b"")
        return [
            partition
            for partition in self.parts()
            if self._folder.has(f"{_PARTITION_PREFIX}{partition}/batch={batch}")
        ]

    def parts(self) -> list[int]:
        """List the partitions in ascending order."""
        return _list_partitions(self._spark, self._path)

    def read(self, partitions: Iterable[int], batch: int | None = None) -> DataFrame:
        """Read the given partitions, which must exist, optionally restricted to one batch."""
        batch_suffix = "" if batch is None else f"/batch={batch}"
        paths = [
            f"{self._path}/{_PARTITION_PREFIX}{partition}{batch_suffix}"
            for partition in partitions
        ]
        return _read_parquet_folders(self._spark, self._schema, paths)


class PartitionedTable:
    """A table whose partitions are overwritten in atomic, numbered revisions.

    A revision writes only the partitions it changes, then commits a small index that maps every
    partition to its latest data version. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | StructType):
        self._spark, self._schema = spark, schema
        self._data = Versions(spark, f"{path}/data")
        self._index = Versions(spark, f"{path}/index")

    def has(self, revision: int) -> bool:
        """Return whether a revision is committed."""
        return self._index.has(revision)

    def next_revision(self) -> int:
        """Return the latest committed revision plus one, or 0 if there is none."""
        return self._index.next_number()

    def parts(self) -> list[int]:
        """List the partitions in ascending order."""
        return sorted(self._locations())

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the whole table or only the given partitions, skipping any that do not exist."""
        partition_versions = self._locations()
        selected_partitions = (
            partition_versions.keys()
            if partitions is None
            else partition_versions.keys() & set(partitions)
        )
        paths = [
            f"{self._data.location(partition_versions[partition])}/{_PARTITION_PREFIX}{partition}"
            for partition in selected_partitions
        ]
        return _read_parquet_folders(self._spark, self._schema, sorted(paths))

    def replace(
        self,
        revision: int,
        df: DataFrame,
        partition_expr: Column,
        emptied: Iterable[int] = (),
    ) -> None:
        """Overwrite the partitions present in ``df`` and drop any others listed in ``emptied``.

        Does nothing if the revision is already committed.
        """
        if self.has(revision):
            return
        version, emptied = self._data.next_number(), set(emptied)
        self._data.write(
            version,
            df.withColumn("part", partition_expr).hint("rebalance", "part"),
            "part",
        )
        partition_versions = {
            partition: v
            for partition, v in self._locations().items()
            if partition not in emptied
        }
        partition_versions |= dict.fromkeys(
            _list_partitions(self._spark, self._data.location(version)), version
        )
        self._index.write_row(
            revision,
            {
                "parts": [*partition_versions],
                "versions": [*partition_versions.values()],
            },
        )

    def _locations(self) -> dict[int, int]:
        index = self._index.read_row()
        return dict(zip(index["parts"], index["versions"])) if index else {}
