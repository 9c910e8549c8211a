"""DuckDB reference queries for the clustering jobs that are neither randomized nor iterative."""

from tiedmix.jobs.common_sql import (
    UNNEST_DIMS,
    VALID_SAMPLES,
    scored,
    is_valid_vector_sql,
)

LABEL_MEANS = f"""
SELECT cluster_id, dim, count(*) AS n_rows, avg(v) AS mean
FROM (SELECT cluster_id, {UNNEST_DIMS}, unnest(points) AS v
      FROM labelled_samples WHERE {is_valid_vector_sql("points")})
GROUP BY cluster_id, dim"""

_COMPONENT_MEANS = f"""
WITH means AS (
    SELECT (dense_rank() OVER (ORDER BY cluster_id) - 1)::INTEGER AS component, dim, mean,
           count(*) OVER (PARTITION BY dim) AS k
    FROM ({LABEL_MEANS}) WHERE cluster_id IS NOT NULL
)"""

START_FROM_LABELS = f"""{_COMPONENT_MEANS}
SELECT 'weight' AS param, component AS i, dim AS j, 1 / k AS val FROM means WHERE dim = 0
UNION ALL
SELECT 'mean', component, dim, mean FROM means
UNION ALL
SELECT 'covariance', i, dim, (i = dim)::DOUBLE
FROM (SELECT i::INTEGER AS i, {UNNEST_DIMS} FROM range(13) dims(i))"""

STARTING_MEANS = f"""{_COMPONENT_MEANS}
SELECT coalesce(list(centre ORDER BY component), []) AS mean_matrix
FROM (SELECT component, list(mean ORDER BY dim) AS centre FROM means GROUP BY component)"""

STARTING_WEIGHTS = f"""{_COMPONENT_MEANS}
SELECT coalesce(list(1 / k), []) AS weight_vector FROM means WHERE dim = 0"""

STARTING_COVARIANCE = """
SELECT list_transform(range(d), lambda i: list_transform(range(d), lambda j: (i = j)::DOUBLE))
           AS covariance_matrix
FROM (SELECT len(points) AS d FROM samples WHERE len(points) > 0
      GROUP BY d ORDER BY count(*) DESC, d LIMIT 1)"""

SILHOUETTES = f"""{scored("live", VALID_SAMPLES)},
elements AS MATERIALIZED (
    SELECT n, component AS cluster_id, {UNNEST_DIMS}, unnest(x) AS v
    FROM (SELECT * FROM deviations
          QUALIFY row_number() OVER (PARTITION BY n ORDER BY list_dot_product(r, r), component) = 1)
), clusters AS (
    SELECT cluster_id AS other, dim, count(*) AS size, avg(v) AS mean, var_pop(v) AS variance
    FROM elements GROUP BY ALL
), averages AS (
    SELECT n, cluster_id, other, size, sum((v - mean) ^ 2 + variance) AS distance
    FROM elements JOIN clusters USING (dim) GROUP BY ALL
), sides AS (
    SELECT cluster_id, max(distance * size / nullif(size - 1, 0)) FILTER (other = cluster_id) AS a,
           min(distance) FILTER (other <> cluster_id) AS b
    FROM averages GROUP BY n, cluster_id
)
SELECT cluster_id, count(*) AS n_members,
       avg(coalesce((b - a) / nullif(greatest(a, b), 0), 0)) AS silhouette
FROM sides GROUP BY cluster_id"""
