"""DuckDB reference queries for the report jobs."""

from tiedmix.jobs.common_sql import VALID_SAMPLES, scored, is_valid_vector_sql, utc_day

_SCORED_CTE = scored("live", VALID_SAMPLES)

COMPONENT_PROFILE = f"""{_SCORED_CTE},
soft AS (SELECT component, sum(z) AS mass FROM terms GROUP BY component)
SELECT component, coalesce(max(mass), 0) AS soft_count, count(z) AS n_assigned,
       count(z) FILTER (z < 0.8) AS n_uncertain, avg(z) AS mean_probability, avg(q) AS mean_distance
FROM (SELECT component FROM components)
LEFT JOIN soft USING (component) LEFT JOIN assigned USING (component)
GROUP BY component"""

COMPONENT_OVERLAP = f"""{_SCORED_CTE}
SELECT a.component AS component_a, b.component AS component_b, sum(a.z * b.z) AS shared_mass,
       shared_mass / nullif(sqrt(sum(a.z * a.z) * sum(b.z * b.z)), 0) AS overlap
FROM terms a JOIN terms b ON a.n = b.n AND a.component < b.component
GROUP BY a.component, b.component"""

TYPICAL_POINTS = f"""{_SCORED_CTE}
SELECT component,
       row_number() OVER (PARTITION BY component ORDER BY min(q), pid)::INTEGER AS exemplar_rank,
       pid, min(q) AS squared_distance
FROM assigned GROUP BY component, pid QUALIFY exemplar_rank <= 20"""

UNLIKELY_POINTS = f"""{_SCORED_CTE}
SELECT source_id,
       row_number() OVER (PARTITION BY source_id ORDER BY lowest, pid)::INTEGER AS outlier_rank,
       pid, lowest AS log_density
FROM (SELECT source_id, pid, min(log_density) AS lowest FROM assigned GROUP BY source_id, pid)
QUALIFY outlier_rank <= 10"""

SOURCE_DRIFT = f"""{_SCORED_CTE},
shares AS (
    SELECT source_id, date_trunc('week', {utc_day("measured_at")})::DATE AS week_start, component,
           count(*) AS n_rows, avg(log_density) AS density, abs(avg(z) - max(w)) AS gap
    FROM terms WHERE source_id IS NOT NULL AND measured_at IS NOT NULL GROUP BY ALL
)
SELECT source_id, week_start, max(n_rows) AS n_rows, max(density) AS mean_log_density,
       sum(gap) / 2 AS weight_shift,
       lag(max(density)) OVER (PARTITION BY source_id ORDER BY week_start) AS previous_log_density
FROM shares GROUP BY source_id, week_start"""

_VALID_LABELLED_SAMPLES = f"SELECT * FROM labelled_samples WHERE cluster_id IS NOT NULL AND {is_valid_vector_sql('points')}"

LABEL_AGREEMENT = f"""{scored("live", _VALID_LABELLED_SAMPLES)},
counts AS (
    SELECT cluster_id, component, count(*) AS n_rows,
           sum(count(*)) OVER (PARTITION BY cluster_id) AS in_label,
           sum(count(*)) OVER (PARTITION BY component) AS in_component,
           row_number() OVER (PARTITION BY component ORDER BY count(*) DESC) = 1 AS is_largest
    FROM assigned GROUP BY cluster_id, component
), pairs AS (
    SELECT cluster_id, component, n_rows,
           sum(if(is_largest, n_rows, 0)) OVER () / sum(n_rows) OVER () AS purity,
           sum(n_rows * (n_rows - 1)) OVER () AS together,
           sum(n_rows * (in_label - 1)) OVER () AS same_label,
           sum(n_rows * (in_component - 1)) OVER () AS same_component,
           sum(n_rows) OVER () * (sum(n_rows) OVER () - 1) AS every
    FROM counts
)
SELECT cluster_id, component, n_rows, purity,
       coalesce((together - by_chance)
                / nullif((same_label + same_component) / 2 - by_chance, 0), 1)
           AS adjusted_rand
FROM (SELECT *, same_label * same_component / nullif(every, 0) AS by_chance FROM pairs)"""
