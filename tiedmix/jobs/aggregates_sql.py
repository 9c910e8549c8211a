"""DuckDB reference queries for the single-step EM jobs."""

from tiedmix.jobs.common_sql import (
    UNNEST_DIMS,
    VALID_SAMPLES,
    scored,
    em_step_sql,
    is_valid_vector_sql,
    utc_day,
)

_VALID_SOFT_LABELS = f"""
    SELECT data_point AS points, cluster_membership AS grades FROM soft_labels
    WHERE {is_valid_vector_sql("data_point")} AND {is_valid_vector_sql("cluster_membership", 5)}"""

GRADED_WEIGHTS_AND_MEANS = f"""
SELECT component, dim, avg(z) AS weight, sum(z * v) / sum(z) AS mean, count(*) AS n_rows
FROM (SELECT component, z, {UNNEST_DIMS}, unnest(points) AS v
      FROM (SELECT points, unnest(range(5))::INTEGER AS component, unnest(grades) AS z
            FROM ({_VALID_SOFT_LABELS})))
GROUP BY component, dim"""


def _graded_covariance_sql(weight_expr: str) -> str:
    return f"""{scored("live", _VALID_SOFT_LABELS)},
residuals AS MATERIALIZED (
    SELECT n, component, {weight_expr} AS share, {UNNEST_DIMS}, unnest(r) AS r FROM deviations
)
SELECT a.dim AS i, b.dim AS j, sum(a.share * a.r * b.r) / count(DISTINCT n) AS covariance,
       count(DISTINCT n) AS n_rows
FROM residuals a JOIN residuals b USING (n, component) GROUP BY a.dim, b.dim"""


GRADED_COVARIANCE = _graded_covariance_sql("grades[component + 1]")

LITERAL_GRADED_COVARIANCE = _graded_covariance_sql("grades[component + 1] / w / k")

GRADED_LOG_LIKELIHOOD = f"""{scored("live", _VALID_SOFT_LABELS)}
SELECT count(DISTINCT n) AS n_rows,
       coalesce(sum(grades[component + 1] * log_joint), 0) AS expected_log_likelihood,
       coalesce(sum(log_density) FILTER (component = 0), 0) AS log_likelihood
FROM terms"""

LITERAL_GRADED_LOG_LIKELIHOOD = f"""{scored("live", _VALID_SOFT_LABELS)}
SELECT count(DISTINCT n) AS n_rows,
       coalesce(sum(grades[component + 1] * (ln(w) - q / 2 + literal_constant)), 0)
           AS expected_log_likelihood
FROM distances"""

ONE_EM_STEP = em_step_sql("start", VALID_SAMPLES)

ONE_LITERAL_EM_STEP = em_step_sql("start", VALID_SAMPLES, literal=True)

_SAMPLES_WITH_SITE = f"SELECT points, site FROM ({VALID_SAMPLES}) LEFT JOIN sample_sources USING (source_id)"

STEP_PER_SITE = f"""{scored("live", _SAMPLES_WITH_SITE)},
totals AS (
    SELECT site, component, dim, count(*) AS n_rows, avg(z) AS weight, sum(z * v) / sum(z) AS mean,
           avg(z * r * r) AS variance, sum(z * log_joint) AS expected
    FROM (SELECT site, component, z, log_joint, {UNNEST_DIMS}, unnest(x) AS v, unnest(r) AS r
          FROM terms)
    GROUP BY site, component, dim
)
SELECT site, component, dim, n_rows, weight, if(weight < 1e-9, NULL, mean) AS mean,
       sum(variance) OVER (PARTITION BY site, dim) AS variance,
       sum(expected) OVER (PARTITION BY site, dim) AS expected_log_likelihood
FROM totals"""

_SAMPLES_WITH_DAY = (
    f"SELECT points, {utc_day('measured_at')} AS own_day FROM ({VALID_SAMPLES})"
)

ROLLING_MODELS = f"""{scored("live", _SAMPLES_WITH_DAY)},
elements AS MATERIALIZED (
    SELECT measured_day, component, z, {UNNEST_DIMS}, unnest(x) AS v
    FROM terms JOIN (SELECT DISTINCT own_day AS measured_day FROM input)
    ON own_day BETWEEN measured_day - 6 AND measured_day
), means AS (
    SELECT measured_day, component, dim, count(*) AS n_rows, avg(z) AS weight,
           sum(z * v) / nullif(sum(z), 0) AS mean
    FROM elements GROUP BY ALL HAVING count(*) >= 100
), scatters AS (
    SELECT measured_day, dim, sum(z * (v - mean) ^ 2) AS scatter
    FROM elements JOIN means USING (measured_day, component, dim) GROUP BY ALL
)
SELECT measured_day, component, dim, n_rows, weight, if(weight < 1e-9, NULL, mean) AS mean,
       scatter / n_rows AS variance
FROM means JOIN scatters USING (measured_day, dim)"""
