"""Conversions between sparse, row-wise and single-cell matrix layouts. Indices are 1-based."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_repeat,
    array_size,
    coalesce,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    get,
    isnull,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tiedmix.errors import ArgumentError
from tiedmix.functions.matrices import collect_ordered
from tiedmix.plans.arrow import coalesce_batches
from tiedmix.plans.frames import broadcast_if_small
from tiedmix.sources.workspace import materialize

# A tall matrix is split into ranges of this many rows, which are distributed across tasks.
BAND_ROWS = 4096
# Spark limits a single cell to 2 GB. This many 8-byte elements take up 1 GB.
MAX_CELL_ELEMENTS = 1 << 27
# Per-array overhead of buffering and sorting, measured in elements.
_ARRAY_OVERHEAD = 8
_CHUNK_BYTES = 32 << 20


def to_diagonal_cells(
    rows: DataFrame, column: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Explode each vector into the cells ``(*keys, row_no, col_no, val)`` of a diagonal matrix."""
    position = F.col("position") + 1
    return rows.select(*keys, posexplode(column).alias("position", "val")).select(
        *keys, position.alias("row_no"), position.alias("col_no"), "val"
    )


def _generate_row_indices(shapes_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Generate row indices 1 to ``height`` per matrix, distributing row ranges across tasks."""
    first_row = F.col("first_row")
    height = F.col("height")
    last_row = least(first_row.cast("bigint") + (BAND_ROWS - 1), height).cast("int")
    range_starts = sequence(lit(1), height, lit(BAND_ROWS))
    ranges_df = shapes_df.withColumn("first_row", explode(range_starts))
    # The ranges are tiny until exploded, so set the partition count to stop AQE coalescing them.
    n_partitions = int(shapes_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return ranges_df.repartition(n_partitions, *keys, first_row).select(
        *keys, explode(sequence(first_row, last_row)).alias("row_no"), "width"
    )


def _densify_row(entries: Column, width: Column) -> Column:
    """Expand ``(col_no, val)`` entries, sorted by column, to a dense array in O(width) time."""

    def zero_padding_after(idx: Column, end_col: Column) -> Column:
        last_filled_col = coalesce(get(entries, idx)["col_no"], lit(0))
        return array_repeat(lit(0.0), end_col - last_filled_col)

    segments = transform(
        entries,
        lambda entry, idx: array_append(
            zero_padding_after(idx - 1, entry["col_no"] - 1), entry["val"]
        ),
    )
    return concat(flatten(segments), zero_padding_after(size(entries) - 1, width))


def densify(
    cells_df: DataFrame, row: str, col: str, val: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Convert sparse cells to ``(*keys, row_no, val)``, with one zero-filled array per matrix row.

    Cells with a null or non-positive index, or a null or NaN value, are dropped. Duplicate
    positions keep the maximum value. A matrix's shape is set by its largest row and column indices.
    """
    missing_columns = [
        name for name in (*keys, row, col, val) if name not in cells_df.columns
    ]
    if missing_columns:
        raise ArgumentError(f"the cell table lacks the columns {missing_columns}")
    valid_df = cells_df.select(
        *keys,
        F.col(row).cast("int").alias("row_no"),
        F.col(col).cast("int").alias("col_no"),
        F.col(val).cast("double").alias("val"),
    ).where("row_no >= 1 AND col_no >= 1 AND val IS NOT NULL AND NOT isnan(val)")
    shape_aggs = F.max("row_no").alias("height"), F.max("col_no").alias("width")
    shapes_df = valid_df.groupBy(*keys).agg(*shape_aggs)
    cells_df = _max_per_cell_in_partition(valid_df).select(
        *keys, "row_no", struct("col_no", "val").alias("entry")
    )
    entries = F.col("entries")
    deduplicated_entries = F.filter(
        entries,
        lambda entry, idx: ~entry["col_no"].eqNullSafe(get(entries, idx + 1)["col_no"]),
    )
    return (
        cells_df.unionByName(
            _generate_row_indices(shapes_df, keys), allowMissingColumns=True
        )
        .groupBy(*keys, "row_no")
        .agg(
            sort_array(collect_list("entry")).alias("entries"),
            F.max("width").alias("width"),
        )
        .withColumn("entries", deduplicated_entries)
        .select(*keys, "row_no", _densify_row(entries, F.col("width")).alias("val"))
    )


def _max_per_cell_in_partition(cells_df: DataFrame) -> DataFrame:
    """Pre-aggregate the maximum ``val`` per position map-side, to limit skew from duplicates."""
    *group_cols, _ = cells_df.columns

    def aggregate_max(batches):
        for chunk in coalesce_batches(batches, _CHUNK_BYTES):
            aggregated = chunk.group_by(group_cols, use_threads=False).aggregate(
                [("val", "max")]
            )
            aggregated = aggregated.rename_columns({"val_max": "val"})
            yield from aggregated.select(chunk.column_names).to_batches()

    return cells_df.mapInArrow(aggregate_max, cells_df.schema)


def _find_invalid_groups(
    rows: DataFrame, column: str, keys: Sequence[str], max_elements: int
) -> DataFrame:
    """Return ``(*keys, n_rows, ragged, oversized)`` for groups that are ragged or oversized."""
    length = array_size(column)
    return (
        rows.groupBy(*keys)
        .agg(
            count(column).alias("n_rows"),
            (F.min(length) < F.max(length)).alias("ragged"),
            (F.sum(length + _ARRAY_OVERHEAD) > max_elements).alias("oversized"),
        )
        .where("ragged OR oversized")
    )


def _raise_if_oversized(oversized_group: Row | None, max_elements: int) -> None:
    if oversized_group is not None:
        raise ArgumentError(
            f"the group {oversized_group} needs over {max_elements} elements in one cell"
        )


def _collect_sorted_arrays(
    rows: DataFrame, column: str, order: str, keys: Sequence[str]
) -> DataFrame:
    """Return ``(*keys, arrays)``: non-null arrays sorted by ``order`` (nulls last), then value."""
    return rows.groupBy(*keys).agg(
        collect_ordered(column, isnull(order), order).alias("arrays")
    )


def concat_arrays(
    rows: DataFrame,
    column: str,
    order: str,
    keys: Sequence[str] = (),
    max_elements: int = MAX_CELL_ELEMENTS,
) -> DataFrame:
    """Concatenate each group's arrays in order, returning ``(*keys, n_arrays, flat)``.

    Each group is aggregated into a single cell, so a group over ``max_elements`` raises
    `ArgumentError` before any arrays are collected.
    """
    _raise_if_oversized(
        _find_invalid_groups(rows, column, keys, max_elements)
        .where("oversized")
        .first(),
        max_elements,
    )
    return _collect_sorted_arrays(rows, column, order, keys).select(
        *keys,
        size("arrays").cast("bigint").alias("n_arrays"),
        flatten("arrays").alias("flat"),
    )


def stack_arrays(
    rows: DataFrame,
    column: str,
    order: str,
    keys: Sequence[str] = (),
    max_elements: int = MAX_CELL_ELEMENTS,
) -> DataFrame:
    """Stack each group's arrays in order, returning ``(*keys, n_rows, matrix)``.

    The matrix is null if the array lengths differ. Such ragged groups are filtered out first, so
    their arrays are never collected, regardless of group size. Any other group over
    ``max_elements`` raises `ArgumentError`.
    """
    invalid_groups_df = materialize(
        _find_invalid_groups(rows, column, keys, max_elements)
    )
    n_invalid, oversized_group = invalid_groups_df.agg(
        count("*"), F.max(when(~F.col("ragged"), struct("*")))
    ).first()
    _raise_if_oversized(oversized_group, max_elements)
    skipped_keys_df = broadcast_if_small(
        invalid_groups_df.select(struct(*keys).alias("skipped")), n_invalid
    )
    valid_df = rows.join(
        skipped_keys_df, struct(*keys) == F.col("skipped"), "left_anti"
    )
    stacked_df = _collect_sorted_arrays(valid_df, column, order, keys).select(
        *keys,
        size("arrays").cast("bigint").alias("n_rows"),
        F.col("arrays").alias("matrix"),
    )
    return stacked_df.unionByName(
        invalid_groups_df.select(*keys, "n_rows"), allowMissingColumns=True
    )
