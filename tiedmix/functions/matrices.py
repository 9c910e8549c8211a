"""Construct vector and matrix columns using built-in Spark expressions."""

import json

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    collect_list,
    from_json,
    get,
    isnotnull,
    least,
    lit,
    rint,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from tiedmix.functions.vectors import to_column


def array_literal(values: np.ndarray) -> Column:
    """Return a vector or matrix as a single literal, instead of one expression per element."""
    data_type = "array<" * values.ndim + "double" + ">" * values.ndim
    return from_json(lit(json.dumps(values.tolist())), data_type)


def uniform_weights(k: str | Column) -> Column:
    """Return ``k`` weights of ``1/k`` each."""
    k = to_column(k)
    return array_repeat(try_divide(lit(1.0), k), k.cast("int"))


def identity_matrix(d: str | Column) -> Column:
    """Return the ``d x d`` identity matrix; null unless ``d`` is at least 1."""
    dims = when(to_column(d) >= 1, sequence(lit(1), d))
    return transform(dims, lambda i: transform(dims, lambda j: (i == j).cast("double")))


def array_to_2d(packed: str | Column) -> Column:
    """Reshape ``[rows, cols, values...]`` into a matrix in row-major order.

    The result is null unless both dimensions are positive integers and exactly
    ``rows * cols`` values follow.
    """
    n_rows, n_cols = (get(packed, index).cast("double") for index in (0, 1))
    has_valid_shape = (
        (least(n_rows, n_cols) >= 1)
        & (n_rows == rint(n_rows))
        & (n_cols == rint(n_cols))
        & (n_rows * n_cols == size(packed) - 2)
    )
    stride = n_cols.try_cast("int")
    row_starts = sequence(lit(3), size(packed), stride)
    return when(
        has_valid_shape,
        transform(row_starts, lambda start: F.slice(packed, start, stride)),
    )


def collect_ordered(value: str | Column, *order_by: str | Column) -> Column:
    """Collect a group's non-null values into an array, sorted by ``order_by`` and then by value.

    The group size must be bounded, since all of its values are collected into a single row.
    """
    sort_keys = [
        to_column(key).alias(f"key_{index}") for index, key in enumerate(order_by)
    ]
    entry = when(isnotnull(value), struct(*sort_keys, to_column(value).alias("value")))
    return sort_array(collect_list(entry)).getField("value")
