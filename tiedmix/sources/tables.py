"""Helpers for resolving tables and columns by name and for replacing output tables.

A table can be given as a DataFrame, a path to Parquet data (any string containing ``/``) or a name
in the session catalog.
"""

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, size
from pyspark.sql.types import ArrayType, NumericType

from tiedmix.errors import ArgumentError, TrainingError
from tiedmix.functions.vectors import as_vector
from tiedmix.sources.files import Folder

Table = DataFrame | str

_TABLE_FILE_PREFIXES = (
    "part-",
    "_SUCCESS",
    "_temporary",
    ".part-",
    "._SUCCESS",
    ".spark-staging",
)


def read_table(spark: SparkSession, table: Table | None) -> DataFrame:
    """Resolve a table to a DataFrame, raising `ArgumentError` if it is missing or unreadable."""
    if isinstance(table, DataFrame):
        return table
    if not table:
        raise ArgumentError(f"table {table!r} does not exist")
    try:
        return spark.read.parquet(table) if "/" in table else spark.table(table)
    except AnalysisException as error:
        raise ArgumentError(
            f"table {table!r} does not exist or cannot be read"
        ) from error


def read_stream(spark: SparkSession, path: str, **options) -> DataFrame:
    """Read a Parquet file or folder as a stream, passing ``options`` to the file source."""
    parent, _, name = path.rstrip("/").rpartition("/")
    schema = read_table(spark, path).schema
    # The file source only accepts a folder or a glob, so use a glob to support single files too.
    return (
        spark.readStream.schema(schema)
        .options(**options)
        .parquet(f"{parent}/{{{name}}}")
    )


def list_vector_columns(rows: DataFrame) -> list[str]:
    """List the names of the numeric array columns."""
    return [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, ArrayType)
        and isinstance(field.dataType.elementType, NumericType)
    ]


def resolve_vector_column(rows: DataFrame, column: str | Column | None) -> Column:
    """Resolve a numeric array column by exact name, or raise `ArgumentError`.

    A `Column` expression is returned unchanged.
    """
    if isinstance(column, Column):
        return column
    if column not in rows.columns:
        raise ArgumentError(
            f"column {column!r} does not exist; the table has {rows.columns}"
        )
    if column not in list_vector_columns(rows):
        actual_type = rows.schema[column].dataType.simpleString()
        raise ArgumentError(
            f"column {column!r} is {actual_type}, not an array of numbers"
        )
    return col("`" + column.replace("`", "``") + "`")


def scan_vectors(
    spark: SparkSession, table: Table, column: str, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Select the ``keep`` columns and the vector column, cast to double precision as ``points``."""
    df = read_table(spark, table)
    return df.select(
        *keep, as_vector(resolve_vector_column(df, column)).alias("points")
    )


def most_common_length(rows: DataFrame, column: str | Column) -> DataFrame:
    """Return the most common length ``d`` of the non-empty vectors; ties go to the shortest."""
    return (
        rows.groupBy(size(resolve_vector_column(rows, column)).alias("d"))
        .count()
        .where("d >= 1")
        .orderBy(desc("count"), "d")
        .limit(1)
        .select("d")
    )


def infer_dimension(rows: DataFrame, column: str | Column) -> int:
    """Infer the dimension with `most_common_length`, which tolerates a few malformed vectors."""
    length_row = most_common_length(rows, column).first()
    if length_row is None:
        raise TrainingError("no usable rows: every vector is null or empty")
    return length_row.d


def validate_output_path(
    spark: SparkSession, table: str | None, source_df: DataFrame | None = None
) -> None:
    """Reject an output name that is None, empty or the string ``null``.

    To prevent data loss from a mistyped path, also reject a path that contains anything other than
    table files, or that ``source_df`` reads from.
    """
    if table in (None, "", "null"):
        raise ArgumentError(f"{table!r} is not a valid name for an output table")
    if "/" not in table:
        return
    folder = Folder(spark, table)
    names = folder.names()
    for name in names:
        if not name.startswith(_TABLE_FILE_PREFIXES):
            raise ArgumentError(
                f"will not replace {table!r}: {name!r} is not part of a table"
            )
    if names and source_df is not None and folder.holds_any(source_df.inputFiles()):
        raise ArgumentError(f"will not replace {table!r}: it is also the input")


def replace_table(rows: DataFrame, table: str) -> DataFrame:
    """Replace a table with ``rows`` after `validate_output_path`, and return the stored table.

    The rows are staged next to an existing table, which is untouched until the write completes.
    The old table is then kept as a backup, renamed with a ``replaced`` suffix.
    """
    spark = rows.sparkSession
    write_id = uuid.uuid4().hex
    validate_output_path(spark, table, rows)
    if "/" not in table:
        rows.write.saveAsTable(f"{table}_staged_{write_id}")
        if spark.catalog.tableExists(table):
            spark.sql(f"ALTER TABLE {table} RENAME TO {table}_replaced_{write_id}")
        spark.sql(f"ALTER TABLE {table}_staged_{write_id} RENAME TO {table}")
        return spark.table(table)
    if Folder(spark, table).names():
        staging_path, backup_path = (
            f"{table.rstrip('/')}.{suffix}-{write_id}"
            for suffix in ("staged", "replaced")
        )
        rows.write.parquet(staging_path)
        Folder(spark, table).rename(backup_path)
        Folder(spark, staging_path).rename(table)
        spark.catalog.refreshByPath(table)
    else:
        rows.write.mode("append").parquet(table)
    return spark.read.schema(rows.schema).parquet(table)
