"""DuckDB reference SQL for the streaming jobs' final output, once all rows have been processed."""

from heatrun.plans.common_sql import PLATEAUS_CTE
from heatrun.plans.loggers_sql import LOGGER_CELLS_CTE
from heatrun.plans.steady_state_sql import STEADY_STATE_REPORT

STREAM_STEADY_STATE_REPORT = STEADY_STATE_REPORT

STREAM_LIVE_CHARTS = f"""WITH {PLATEAUS_CTE}
SELECT s.series_id, index_sample, s.coating || ' Performance' AS chart, clock,
       coated AS coated_temp, control AS control_temp, segment_no,
       CASE index_sample WHEN first_index THEN 'Stable Start' WHEN last_index THEN 'Stable End' END AS marker
FROM smooth s LEFT JOIN plateaus p
  ON s.series_id = p.series_id AND s.coating = p.coating AND index_sample BETWEEN first_index AND last_index"""

STREAM_SPIKE_ALERTS = f"""WITH {LOGGER_CELLS_CTE},
changes AS (
    SELECT series_id, probe, index_sample, a AS reading,
           a - lag(a, 90) OVER (PARTITION BY series_id, probe ORDER BY index_sample) AS window_change
    FROM ours)
SELECT * FROM changes WINDOW w AS (PARTITION BY series_id, probe ORDER BY index_sample)
QUALIFY window_change > 5 AND NOT coalesce(lag(window_change) OVER w > 5, false)"""

STREAM_LOGGER_AGREEMENT = f"""WITH {LOGGER_CELLS_CTE}
SELECT series_id, floor(index_sample / 60)::BIGINT AS minute_no, pair_no, count(*) AS n,
       avg(abs(b - a)) AS avg_abs_difference, max(abs(b - a)) AS max_abs_difference
FROM matched GROUP BY ALL"""
