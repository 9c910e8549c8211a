"""Tests for matrix layout conversions and vector validation on small DataFrames."""

import pytest
from pyspark.sql.functions import expr, lit

from tests.builders import INF, NAN, INVALID_VECTORS, frame, make_points_df
from tests.compare import assert_rows_equal
from tiedmix import ArgumentError, register_functions
from tiedmix.functions.matrices import array_to_2d, identity_matrix, uniform_weights
from tiedmix.functions.vectors import is_valid_vector, squared_distance, vector_status
from tiedmix.operators.matrices import (
    BAND_ROWS,
    concat_arrays,
    densify,
    to_diagonal_cells,
    stack_arrays,
)
from tiedmix.operators.profiling import profile_dimensions

CELLS_SCHEMA = "m int, r int, c int, v double"


@pytest.fixture(scope="module", autouse=True)
def sql_names(spark):
    register_functions(spark)


def test_array_to_2d_in_python_and_sql(spark):
    cases = [
        ([2, 3, 1, 2, 3, 4, None, NAN], [[1.0, 2.0, 3.0], [4.0, None, NAN]]),
        ([1, 1, 7], [[7.0]]),
        *(
            (packed, None)
            for packed in (None, [], [1], [1, 1], [0, 0], [0, 5], [1, 1, 7, 8])
        ),
        *(
            ([r, c, 7, 8], None)
            for r, c in ((-1, -2), (4, 0.5), (None, 2), (2, None), (NAN, NAN))
        ),
        *(
            ([r, c, 7, 8, 9], None)
            for r, c in ((1.5, 2), (INF, 1), (1e300, 1e300), (1, 2**32 + 3))
        ),
    ]
    df = make_points_df(spark, [packed for packed, _ in cases])
    for matrix in (array_to_2d("points"), expr("array_to_2d(points)")):
        assert_rows_equal(
            df.select("pid", matrix), enumerate(expected for _, expected in cases)
        )


def test_densified_and_stacked_unit_diagonal_equals_identity(spark):
    cells_df = to_diagonal_cells(make_points_df(spark, [[1.0] * 3]), "points")
    stacked_row = stack_arrays(
        densify(cells_df, "row_no", "col_no", "val"), "val", "row_no"
    ).first()
    direct_df = spark.range(3, 4).select(
        identity_matrix("id"),
        expr("identity_matrix(3)"),
        uniform_weights("id"),
        expr("uniform_weights(3)"),
    )
    assert stacked_row.matrix == [[1, 0, 0], [0, 1, 0], [0, 0, 1]]
    assert list(direct_df.first()) == [stacked_row.matrix] * 2 + [[1 / 3] * 3] * 2


def test_densify_handles_missing_duplicate_and_invalid_cells(spark):
    cells = [
        (1, 3, 2, -5.0),
        (1, 3, 2, -4.0),
        (1, 1, 4, 0.0),
        (1, 3, 1, INF),
        (None, 1, 2, 8.0),
    ]
    invalid_cells = [
        (1, 9, 9, NAN),
        (1, 9, 9, None),
        (1, 0, 9, 1.0),
        (1, 9, None, 1.0),
        (2, -1, 1, 1.0),
    ]
    df = frame(spark, cells + invalid_cells, CELLS_SCHEMA)
    expected = [
        (1, 1, [0] * 4),
        (1, 2, [0] * 4),
        (1, 3, [INF, -4, 0, 0]),
        (None, 1, [0, 8]),
    ]
    assert_rows_equal(densify(df, "r", "c", "v", ["m"]), expected)
    with pytest.raises(ArgumentError, match="value"):
        densify(df, "r", "c", "value")


def test_densify_emits_each_row_once_across_bands(spark):
    n_rows = 3 * BAND_ROWS + 1
    dense_df = densify(
        frame(spark, [(1, n_rows, 1, 2.0)], CELLS_SCHEMA), "r", "c", "v", ["m"]
    )
    assert_rows_equal(
        dense_df, [(1, row, [2 * (row == n_rows)]) for row in range(1, n_rows + 1)]
    )


def test_concat_and_stack_sort_order(spark):
    ties = [[], [None], [-1.0], [-1.0, None], [-1.0, 0.0], [INF], [NAN]]
    sorted_rows = [
        (-BAND_ROWS, [9.0]),
        (1, [8.0]),
        (1, [8.0]),
        *((BAND_ROWS, tie) for tie in ties),
    ]
    sorted_rows += [(None, [1.0]), (None, [2.0])]
    rows = [(1, *row) for row in reversed(sorted_rows)] + [(1, 0, None), (2, 1, None)]
    rows = frame(
        spark, [*rows, (3, 7, [1.0]), (3, 2, [2.0])], "m int, r int, v array<double>"
    )
    flattened = [value for _, array in sorted_rows for value in array]
    assert_rows_equal(
        concat_arrays(rows, "v", "r", ["m"]),
        [(1, 12, flattened), (2, 0, []), (3, 2, [2, 1])],
    )
    stacked_df = stack_arrays(rows, "v", "r", ["m"])
    assert_rows_equal(stacked_df, [(1, 12, None), (2, 0, []), (3, 2, [[2], [1]])])


def test_group_exceeding_max_elements_raises_unless_ragged(spark):
    df = frame(
        spark, [(1, 1, [1.0] * 50), (1, 2, [2.0] * 50)], "m int, r int, v array<double>"
    )
    for aggregate in (concat_arrays, stack_arrays):
        with pytest.raises(ArgumentError, match="in one cell"):
            aggregate(df, "v", "r", ["m"], max_elements=100)
    ragged_df = df.union(frame(spark, [(1, 3, [])], "m int, r int, v array<double>"))
    assert_rows_equal(
        stack_arrays(ragged_df, "v", "r", ["m"], max_elements=100), [(1, 3, None)]
    )


def test_vector_and_matrix_aggregates_in_sql(spark):
    vectors = [
        (1, [1.0, 2.0]),
        (1, [3.0, 6.0]),
        (None, [5.0]),
        (2, None),
        (1, [NAN, 1.0]),
    ]
    avg_query = """
        SELECT group_key, vector_avg(sums)
        FROM vector_sums(TABLE(SELECT * FROM {rows})) GROUP BY 1"""
    df = frame(spark, vectors, "key int, x array<double>").repartition(2)
    assert_rows_equal(
        spark.sql(avg_query, rows=df), [(1, (2, [2, 4])), (None, (1, [5]))]
    )

    cells = [
        (1, 3, 1, -1.0),
        (1, 3, 1, -2.0),
        (1, 2, None, None),
        (1, 1, 2, 7.0),
        (1, 1, 1, NAN),
    ]
    densify_query = """
        SELECT array_stack_agg(r, val), array_concat_agg(r, val)
        FROM (SELECT r, matrix_densify(c, v, 2) AS val FROM {cells} GROUP BY r)"""
    matrix = [[0, 7], [0, 0], [-1, 0]]
    assert_rows_equal(
        spark.sql(densify_query, cells=frame(spark, cells, CELLS_SCHEMA)),
        [(matrix, sum(matrix, []))],
    )
    assert_rows_equal(
        spark.sql("SELECT * FROM matrix_diag(array(4D, 5D))"), [(1, 1, 4), (2, 2, 5)]
    )


def test_vector_validation(spark):
    df = make_points_df(spark, [[1e308, -1e308], *INVALID_VECTORS, [NAN, None]])
    statuses = [
        "ok",
        "null_array",
        *["wrong_length"] * 3,
        "null_element",
        *["not_finite"] * 3,
    ]
    sql_expr = expr("is_usable_vector(points, 2)")
    checks = (vector_status({"points": 2}), is_valid_vector("points", 2), sql_expr)
    expected = [
        (pid, s, s == "ok", s == "ok")
        for pid, s in enumerate([*statuses, "null_element"])
    ]
    assert_rows_equal(df.select("pid", *checks), expected)


def test_squared_distance_implementations_agree(spark):
    df = make_points_df(spark, [[4.0, 6.0], *INVALID_VECTORS[:5]])
    other_vector = lit([1.0, 2.0])
    sql_expr = expr("squared_distance(points, array(1D, 2D))")
    python_exprs = [squared_distance("points", other_vector, d) for d in (None, 2)]
    for distance in (*python_exprs, sql_expr):
        assert_rows_equal(df.select("pid", distance), enumerate([25.0] + [None] * 5))


def test_duplicate_dimensions_must_match_in_every_row(spark):
    # Dimensions 3 and 4 differ from dimension 0 only in a row that occurs twice.
    vectors = [[a, 0.1, a, a, a, 0.1, 99 - a] for a in map(float, range(100))]
    vectors += [[5.0, 0.1, 5.0, 6.0, 6.0, 0.1, 5.0]] * 2 + [
        [0.0, 0.1, -0.0, 0.0, 0.0, 0.1, 0.0]
    ]
    df = make_points_df(spark, vectors + INVALID_VECTORS)
    profile = sorted(profile_dimensions(df, "points", 7).collect())
    assert [row.copy_of for row in profile] == [None, None, 0, None, 3, 1, None]
    assert [row.dim for row in profile if row.is_constant and row.variance == 0] == [
        1,
        5,
    ]
    assert profile_dimensions(df, "points", 8).isEmpty()
