"""Parsing of text files with one point per line: ``17 | {1.5, -2e3, NULL}``.

Spaces and tabs may surround fields and elements. The ID is a 64-bit integer. An element is a
decimal number, ``NULL``, ``NaN`` or a signed ``Infinity`` (case-insensitive). Either field may be
``\\N`` for null. Blank lines and the end marker ``\\.`` are ignored; any other line is malformed.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    lit,
    replace,
    split,
    struct,
    substring_index,
    url_decode,
    when,
)

from tiedmix.errors import ArgumentError
from tiedmix.sources.tables import replace_table

# Possessive quantifiers keep matching linear in the line length and avoid recursion.
_WHITESPACE = r"[ \t]*+"
_NULL_FIELD = r"\\N"
_NUMBER = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_ELEMENT = rf"(?:{_NUMBER}|(?i:null|nan|[+-]?infinity)){_WHITESPACE}"
_VECTOR = rf"\{{{_WHITESPACE}(?:{_ELEMENT}(?:,{_WHITESPACE}{_ELEMENT})*+)?+\}}"
_POINT_LINE = rf"\A{_WHITESPACE}(?:[+-]?+[0-9]++|{_NULL_FIELD}){_WHITESPACE}\|{_WHITESPACE}(?:{_VECTOR}|{_NULL_FIELD}){_WHITESPACE}\z"
_IGNORED_LINE = rf"\A{_WHITESPACE}(?:\\\.)?+{_WHITESPACE}\z"


def read_lines(
    spark: SparkSession, path: str, streaming: bool = False, **options
) -> DataFrame:
    """Read text files as ``(file_name, line_text)`` rows, in batch or streaming mode.

    Lines end with CR, LF or CRLF. ``file_name`` is the file's full path.
    """
    reader = spark.readStream if streaming else spark.read
    try:
        raw_df = reader.options(recursiveFileLookup=True, **options).text(path)
    except AnalysisException as error:
        raise ArgumentError(
            f"the text files {path!r} do not exist or cannot be read"
        ) from error
    # Spark reports the path as a URI, where "+" is literal; escape it so it is not decoded as a space.
    file_path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    return raw_df.select(file_path.alias("file_name"), col("value").alias("line_text"))


def _extract_id_text() -> Column:
    return substring_index("line_text", "|", 1)


def _is_valid_point_line() -> Column:
    is_valid_id = (
        _extract_id_text().contains("N")
        | _extract_id_text().try_cast("bigint").isNotNull()
    )
    return col("line_text").rlike(_POINT_LINE) & is_valid_id


def _parse_vector() -> Column:
    elements_text = substring_index(substring_index("line_text", "{", -1), "}", 1)
    return (
        when(~col("line_text").contains("{"), None)
        .when(btrim(elements_text, lit(" \t")) == "", array().cast("array<double>"))
        .otherwise(split(elements_text, ",").try_cast("array<double>"))
    )


@contextmanager
def parsed_lines(lines: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield valid lines as ``(pid, points)`` and malformed lines as ``(file_name, line_text)``.

    The parsed lines are cached for the ``with`` block, so each line is read and matched only once
    even if both DataFrames are used.
    """
    is_valid = col("good")
    is_malformed = ~is_valid & ~col("line_text").rlike(_IGNORED_LINE)
    parsed_df = lines.withColumn("good", _is_valid_point_line()).select(
        is_valid,
        when(is_valid, _extract_id_text().try_cast("bigint")).alias("pid"),
        when(is_valid, _parse_vector()).alias("points"),
        when(is_malformed, struct("file_name", "line_text")).alias("bad"),
    )
    parsed_df.persist()
    try:
        points_df = parsed_df.where(is_valid).select("pid", "points")
        yield points_df, parsed_df.dropna(subset="bad").select("bad.*")
    finally:
        parsed_df.unpersist()


def load_text(
    spark: SparkSession,
    source: str | DataFrame,
    point_table: str,
    quarantine_table: str,
) -> DataFrame:
    """Load text into a point table, quarantine malformed lines, and return the stored points.

    ``source`` is a path or a DataFrame with the schema that `read_lines` returns.
    """
    lines = read_lines(spark, source) if isinstance(source, str) else source
    with parsed_lines(lines) as (points_df, malformed_df):
        replace_table(malformed_df, quarantine_table)
        return replace_table(points_df, point_table)
