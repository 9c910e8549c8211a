"""Validation and arithmetic for array columns, using built-in Spark expressions."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    coalesce,
    col,
    exists,
    get,
    isnull,
    lit,
    size,
    when,
    zip_with,
)

INFINITY = float("inf")
# Sums up to this length are unrolled so that they stay in whole-stage codegen. Longer sums
# would exceed the JVM's method size limit for compilation.
_MAX_UNROLLED = 16


def to_column(column: str | Column) -> Column:
    """Convert a column name to a Column, returning Column inputs unchanged."""
    return col(column) if isinstance(column, str) else column


def as_vector(vector: str | Column) -> Column:
    """Widen a numeric array to ``array<double>``, leaving nulls and lengths as they are."""
    return to_column(vector).cast("array<double>")


def is_finite(value: Column) -> Column:
    """Return whether a value is not null, NaN or infinite. Spark orders NaN above infinity."""
    return coalesce(F.abs(value) < INFINITY, lit(False))


def is_valid_vector(vector: str | Column, d: int) -> Column:
    """Return whether a vector has exactly ``d`` elements, all finite. The result is never null.

    ``array_max`` detects NaN and infinity; ``array_contains`` detects negative infinity, and
    returns null for null elements. Unlike ``exists``, both support whole-stage code generation.
    """
    is_valid = (
        (size(vector) == d)
        & (array_max(vector) < INFINITY)
        & ~array_contains(vector, lit(-INFINITY).cast("float"))
    )
    return coalesce(is_valid, lit(False))


def vector_status(expected_lengths: Mapping[str, int]) -> Column:
    """Return the first validation check that any of the vector columns fails, or ``ok``.

    ``expected_lengths`` maps column names to vector lengths. The checks, in order, are
    ``null_array``, ``wrong_length``, ``null_element`` and ``not_finite``.
    """

    def any_column(predicate):
        return reduce(
            operator.or_, (predicate(name, d) for name, d in expected_lengths.items())
        )

    return (
        when(~any_column(lambda name, d: ~is_valid_vector(name, d)), "ok")
        .when(any_column(lambda name, _: isnull(name)), "null_array")
        .when(any_column(lambda name, d: size(name) != d), "wrong_length")
        .when(any_column(lambda name, _: exists(name, isnull)), "null_element")
        .otherwise("not_finite")
    )


def array_sum(vector: str | Column) -> Column:
    """Sum the elements of an array."""
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x)


def squared_distance(
    left: str | Column, right: str | Column, d: int | None = None
) -> Column:
    """Return the squared Euclidean distance; null if the lengths differ or an element is null.

    Pass the length ``d`` when it is known, so short vectors use a much faster unrolled expression.
    """
    left, right = as_vector(left), as_vector(right)
    if d is None or d > _MAX_UNROLLED:
        return array_sum(zip_with(left, right, lambda a, b: (a - b) * (a - b)))
    terms = (F.pow(get(left, dim) - get(right, dim), 2) for dim in range(d))
    return when((size(left) == d) & (size(right) == d), reduce(operator.add, terms))
