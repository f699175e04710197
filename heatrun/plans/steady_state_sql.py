"""DuckDB reference SQL for the plateau queries."""

from heatrun.plans.common_sql import MASTER_CTE, PLATEAUS_CTE, SLOPES_CTE


def _round_two_decimals_sql(expr: str) -> str:
    return f"round_even(round({expr} * 1e9) / 1e7, 0) / 100"


_TRAILING_PLATEAUS_CTE = """trailing_levels AS (
    SELECT *, avg(aa03_temp) OVER (PARTITION BY series_id ORDER BY pos ROWS 29 PRECEDING) AS level,
           max(aa03_temp) OVER (PARTITION BY series_id) AS marker
    FROM master),
trailing_steps AS (
    SELECT *, coalesce(level - lag(level) OVER (PARTITION BY series_id ORDER BY pos), 0) AS step FROM trailing_levels),
trailing_slopes AS (
    SELECT *, avg(step) OVER (PARTITION BY series_id ORDER BY pos ROWS 29 PRECEDING) AS slope FROM trailing_steps),
trailing_rises AS (
    SELECT *, max(slope) OVER (PARTITION BY series_id ORDER BY pos ROWS 600 PRECEDING) AS steepest
    FROM trailing_slopes),
trailing_plateaus AS (
    SELECT series_id, min(index_sample) AS first_index, max(index_sample) AS last_index, count(*) AS n_rows, marker
    FROM (SELECT *, pos - row_number() OVER (PARTITION BY series_id ORDER BY pos) AS island
          FROM trailing_rises WHERE abs(slope) < 0.02)
    GROUP BY series_id, island, marker HAVING count(*) >= 120 AND first(steepest ORDER BY pos) > 0.07)"""

STEADY_STATE_REPORT = f"""WITH {PLATEAUS_CTE}
SELECT series_id, coating, segment_no, first_index, last_index, control_mean, coated_mean,
       CASE WHEN coating = 'SE02' THEN cooling END AS cooling_pct,
       {_round_two_decimals_sql("avg_gap")} AS avg_gap, {_round_two_decimals_sql("max_gap")} AS max_gap
FROM plateaus"""

ANNOTATE_STABLE_SEGMENTS = f"""WITH {PLATEAUS_CTE}
SELECT s.series_id, index_sample, s.coating, coated AS smoothed, segment_no IS NOT NULL AS in_segment, segment_no,
       CASE WHEN index_sample = first_index THEN max(coated) OVER w END AS start_marker,
       CASE WHEN index_sample = last_index THEN max(coated) OVER w END AS end_marker
FROM smooth s LEFT JOIN plateaus p
  ON s.series_id = p.series_id AND s.coating = p.coating AND index_sample BETWEEN first_index AND last_index
WINDOW w AS (PARTITION BY s.series_id, s.coating)"""

SEGMENT_BOUNDARIES = f"""WITH {PLATEAUS_CTE}
SELECT series_id, coating, segment_no,
       CASE WHEN index_sample = first_index THEN 'Stable Start' ELSE 'Stable End' END AS boundary,
       index_sample, clock, coated AS smoothed
FROM plateaus JOIN smooth USING (series_id, coating) WHERE index_sample IN (first_index, last_index)"""

STABLE_SEGMENTS_TRAILING = f"""WITH {MASTER_CTE}, {_TRAILING_PLATEAUS_CTE}
SELECT series_id, row_number() OVER (PARTITION BY series_id ORDER BY first_index) AS segment_no,
       first_index, last_index, n_rows, marker
FROM trailing_plateaus"""

PLATEAU_CANDIDATES = f"""WITH {PLATEAUS_CTE}
SELECT series_id, coating, first_index, last_index, n_rows, had_rise, drift,
       CASE WHEN n_rows < 300 THEN 'too_short' WHEN NOT had_rise THEN 'no_rise'
            WHEN drift > 1.8 THEN 'drift' ELSE 'accepted' END AS verdict
FROM candidates"""

TREND_STRETCHES = f"""WITH {SLOPES_CTE},
trends AS (
    SELECT *, CASE WHEN abs(slope) < 0.02 THEN 'stable' WHEN slope > 0.15 THEN 'rising' ELSE 'other' END AS trend
    FROM slopes)
SELECT series_id, coating, row_number() OVER (PARTITION BY series_id, coating ORDER BY min(pos)) AS stretch_no, trend,
       min(index_sample) AS first_index, max(index_sample) AS last_index, count(*) AS n_rows,
       first(coated ORDER BY pos) AS first_temp, last(coated ORDER BY pos) AS last_temp
FROM (SELECT *, pos - row_number() OVER (PARTITION BY series_id, coating, trend ORDER BY pos) AS island FROM trends)
GROUP BY series_id, coating, trend, island"""

EVENT_COUNTS = f"""WITH {PLATEAUS_CTE},
climbs AS (
    SELECT *, coalesce(raw - lag(raw, 90) OVER (PARTITION BY series_id, coating ORDER BY pos) > 5, false) AS climbing
    FROM pairs),
onsets AS (
    SELECT *, climbing AND NOT lag(climbing, 1, false) OVER (PARTITION BY series_id, coating ORDER BY pos) AS onset
    FROM climbs),
runs AS (SELECT series_id, coating, count(*) AS n_rows, count(*) FILTER (onset) AS n_onsets FROM onsets GROUP BY ALL)
SELECT series_id, coating, runs.n_rows, count(segment_no) AS n_plateaus,
       coalesce(sum(plateaus.n_rows), 0)::BIGINT AS n_plateau_rows, n_onsets
FROM runs LEFT JOIN plateaus USING (series_id, coating) GROUP BY ALL"""

PLATEAU_THRESHOLD_SWEEP = f"""WITH {PLATEAUS_CTE},
settings AS (
    SELECT *, unnest([70, 150]) AS rise_milli FROM (
    SELECT *, unnest([120, 300]) AS min_rows FROM (
    SELECT *, unnest([20, 30]) AS stable_milli FROM (
    SELECT unnest(['SE02', 'AA03']) AS coating)))),
flat AS (
    SELECT *, pos - row_number() OVER w AS island
    FROM rises JOIN settings USING (coating) WHERE abs(slope) < stable_milli / 1000
    WINDOW w AS (PARTITION BY series_id, coating, stable_milli, min_rows, rise_milli ORDER BY pos)),
found AS (
    SELECT coating, stable_milli, min_rows, rise_milli, series_id, count(*) AS n_rows
    FROM flat GROUP BY coating, stable_milli, min_rows, rise_milli, series_id, island
    HAVING count(*) >= min_rows AND first(steepest ORDER BY pos) > rise_milli / 1000
       AND coalesce(abs(last(coated ORDER BY pos) - first(coated ORDER BY pos)) <= 1.8, true))
SELECT coating, stable_milli, min_rows, rise_milli, count(n_rows) AS n_plateaus,
       coalesce(sum(n_rows), 0)::BIGINT AS n_plateau_rows, count(DISTINCT series_id) AS n_runs
FROM settings LEFT JOIN found USING (coating, stable_milli, min_rows, rise_milli) GROUP BY ALL"""

DETECTOR_AGREEMENT = f"""WITH {PLATEAUS_CTE}, {_TRAILING_PLATEAUS_CTE}
SELECT m.series_id, count(DISTINCT c.first_index) AS n_centered, count(DISTINCT t.first_index) AS n_trailing,
       count(c.first_index + t.first_index) AS rows_both,
       count(c.first_index) FILTER (t.first_index IS NULL) AS rows_centered_only,
       count(t.first_index) FILTER (c.first_index IS NULL) AS rows_trailing_only
FROM master m
LEFT JOIN (FROM plateaus WHERE coating = 'AA03') c
  ON m.series_id = c.series_id AND index_sample BETWEEN c.first_index AND c.last_index
LEFT JOIN trailing_plateaus t ON m.series_id = t.series_id AND index_sample BETWEEN t.first_index AND t.last_index
GROUP BY ALL"""

COOLING_ROLLUP = f"""WITH {PLATEAUS_CTE},
described AS (
    SELECT series_id, coating, cooling, coalesce(temp_unit, 'unknown') AS temp_unit,
           coalesce(strftime(started_at, '%Y-%m'), 'unknown') AS started
    FROM plateaus LEFT JOIN test_runs USING (series_id) WHERE cooling IS NOT NULL)
SELECT coating, temp_unit, coalesce(started, 'all') AS start_month, count(DISTINCT series_id) AS n_runs,
       count(*) AS n_plateaus, avg(cooling) AS cooling_mean, min(cooling) AS cooling_min, max(cooling) AS cooling_max
FROM described GROUP BY coating, temp_unit, ROLLUP (started)"""

COOLING_TREND = f"""WITH {PLATEAUS_CTE}
SELECT series_id, coating, count(*) AS n_plateaus,
       arg_min(cooling, place) AS first_cooling, arg_max(cooling, place) AS last_cooling,
       CASE WHEN count(*) > 1 THEN regr_slope(cooling, place) END AS change_per_plateau
FROM (SELECT *, row_number() OVER (PARTITION BY series_id, coating ORDER BY first_index) AS place
      FROM plateaus WHERE cooling IS NOT NULL)
GROUP BY ALL"""
