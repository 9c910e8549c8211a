"""DuckDB reference queries for the streaming jobs' output once all samples are processed."""

from tiedmix.jobs.common_sql import VALID_SAMPLES, scored, em_step_sql

_SCORED_TIMESTAMPED_CTE = scored("live", f"{VALID_SAMPLES} AND measured_at IS NOT NULL")

HOURLY_FIGURES = f"""{_SCORED_TIMESTAMPED_CTE}
SELECT date_trunc('hour', make_timestamp(epoch_us(measured_at))) AS hour_start, component,
       count(*) AS n_rows, count(*) FILTER (nearest_q > 34.53) AS n_outliers,
       avg(log_density) AS mean_log_density
FROM assigned GROUP BY ALL"""

OUTLIER_EPISODES = f"""{_SCORED_TIMESTAMPED_CTE},
outliers AS (
    SELECT source_id, pid, nearest_q, epoch_us(measured_at) AS micros,
           micros - lag(micros) OVER (PARTITION BY source_id ORDER BY micros) AS pause
    FROM assigned WHERE nearest_q > 34.53 AND source_id IS NOT NULL
), numbered_outliers AS (
    SELECT *, count(*) FILTER (pause > 600000000) OVER (PARTITION BY source_id ORDER BY micros)
                  AS episode
    FROM outliers
)
SELECT source_id, make_timestamp(min(micros)) AS first_at, make_timestamp(max(micros)) AS last_at,
       count(DISTINCT pid) AS n_points, max(nearest_q) AS max_distance
FROM numbered_outliers GROUP BY source_id, episode HAVING n_points >= 3"""

RUNNING_EM_STEP = em_step_sql("live", f"SELECT DISTINCT * FROM ({VALID_SAMPLES})")
