"""DataFrame helpers shared by several operators."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, posexplode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tiedmix.functions.matrices import collect_ordered

# Assumes a few scalar columns per row, so a million rows build a hash table of tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000


def arrow_schema(schema: str | StructType) -> pa.Schema:
    """Convert a Spark schema or DDL string to an Arrow schema."""
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[dict], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame through Arrow, so that reading it needs no Python worker."""
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), arrow_schema(schema)))


def broadcast_if_small(frame: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a small, narrow DataFrame; larger ones use Spark's skew-aware join."""
    return broadcast(frame) if n_rows <= MAX_BROADCAST_ROWS else frame


def collect_distinct_values(frame: DataFrame, column: Column) -> list:
    """Collect the sorted distinct values of a low-cardinality column, such as a day or a bucket."""
    return sorted(value for (value,) in frame.select(column).distinct().collect())


def pages(frame: DataFrame, size: int) -> Iterator[list[Row]]:
    """Yield rows in pages of at most ``size``, fetching one partition at a time to the driver."""
    row_iterator = frame.toLocalIterator()
    while page := list(islice(row_iterator, size)):
        yield page


def sum_arrays(frame: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Sum an array column element-wise within each group."""
    return (
        frame.select(*keys, posexplode(column).alias("position", "element"))
        .groupBy(*keys, "position")
        .agg(F.sum("element").alias("element"))
        .groupBy(*keys)
        .agg(collect_ordered("element", "position").alias(column))
    )
