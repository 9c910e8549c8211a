"""DuckDB reference queries for the matrix jobs."""

DIAGONAL_MATRICES = """
SELECT array_id, position::INTEGER AS row_no, position::INTEGER AS col_no, val
FROM (SELECT array_id, generate_subscripts(diagonal, 1) AS position, unnest(diagonal) AS val
      FROM flat_arrays)"""

DENSE_MATRICES = """
WITH cells AS (
    SELECT matrix_id, row_no, col_no, max(val) AS val FROM sparse_cells
    WHERE row_no >= 1 AND col_no >= 1 AND NOT isnan(val) GROUP BY ALL
), matrix_rows AS (
    SELECT matrix_id, unnest(generate_series(1, max(row_no))) AS row_no, max(col_no) AS width
    FROM cells GROUP BY matrix_id
), positions AS (
    SELECT matrix_id, row_no, unnest(generate_series(1, width)) AS col_no FROM matrix_rows
)
SELECT matrix_id, row_no::INTEGER AS row_no, list(coalesce(val, 0) ORDER BY col_no) AS val
FROM positions LEFT JOIN cells USING (matrix_id, row_no, col_no)
GROUP BY matrix_id, row_no"""

_ORDERED_ARRAYS = """
WITH ordered AS (
    SELECT matrix_id, coalesce(
        list(val ORDER BY row_no NULLS LAST, list_transform(val, lambda v: (v IS NOT NULL, v)))
            FILTER (val IS NOT NULL), []) AS arrays
    FROM dense_rows GROUP BY matrix_id
)"""

CONCATENATED_ROWS = f"""{_ORDERED_ARRAYS}
SELECT matrix_id, len(arrays) AS n_arrays, flatten(arrays) AS flat FROM ordered"""

STACKED_ROWS = f"""{_ORDERED_ARRAYS}
SELECT matrix_id, len(arrays) AS n_rows,
       if(list_unique(list_transform(arrays, lambda a: len(a))) <= 1, arrays, NULL) AS matrix
FROM ordered"""

RESHAPED_ARRAYS = """
WITH shaped AS (
    SELECT array_id, packed,
           CASE WHEN packed[1] >= 1 AND packed[1] = floor(packed[1])
                 AND packed[2] >= 1 AND packed[2] = floor(packed[2])
                 AND packed[1] * packed[2] = len(packed) - 2
                THEN packed[2]::BIGINT END AS width
    FROM flat_arrays
)
SELECT array_id,
       list_transform(generate_series(3, len(packed), width),
                      lambda head: packed[head:head + width - 1]) AS matrix
FROM shaped"""
