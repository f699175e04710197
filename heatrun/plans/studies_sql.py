"""DuckDB reference SQL for the study queries."""

from heatrun.plans.common_sql import CLOCK_SECONDS_EXPR, INDOOR_CTE, OUTDOOR_CTE
from heatrun.rig import OUTDOOR_READINGS


def _format_clock_sql(seconds_expr: str) -> str:
    return f"(TIME '00:00:00' + to_seconds({seconds_expr}))::VARCHAR"


def _interval_bounds_sql(intervals_table: str) -> str:
    return f"""(
    SELECT s.setting, i.*, a.moment AS first_moment, b.moment AS last_moment
    FROM {intervals_table} i JOIN (SELECT DISTINCT setting, series_id FROM sheets) s USING (series_id)
    LEFT JOIN sheets a ON a.setting = s.setting AND a.series_id = i.series_id AND a.index_sample = first_row
    LEFT JOIN sheets b ON b.setting = s.setting AND b.series_id = i.series_id AND b.index_sample = last_row)"""


_PHASE_SAMPLES_CTES = f"""{INDOOR_CTE}, {OUTDOOR_CTE},
sheets AS (
    SELECT *, {CLOCK_SECONDS_EXPR} AS moment
    FROM (SELECT 'indoor' AS setting, * FROM indoor UNION ALL BY NAME SELECT 'outdoor' AS setting, * FROM outdoor)),
phases AS {_interval_bounds_sql("test_phases")},
spells AS {_interval_bounds_sql("fault_intervals")},
marked AS (
    SELECT setting, series_id, index_sample, bool_or(handling = 'drop') AS dropped,
           list(channel) FILTER (handling = 'mask') AS masked
    FROM sheets JOIN spells USING (setting, series_id) WHERE moment BETWEEN first_moment AND last_moment GROUP BY ALL),
covered AS (FROM sheets JOIN phases USING (setting, series_id) WHERE moment BETWEEN first_moment AND last_moment),
gaps AS (
    SELECT *, uncoated_middle - treated AS gap
    FROM covered UNPIVOT INCLUDE NULLS (treated FOR treatment IN (
        coated_21_174_middle AS "21.174", coated_21_175_middle AS "21.175", coated_23_10_middle AS "23.10")))"""

_MASKED_READINGS_SQL = ", ".join(
    f"if(list_contains(masked, '{name}'), NULL, {name}) AS {name}"
    for name in OUTDOOR_READINGS
)

CLEAN_OUTDOOR_SERIES = f"""WITH {_PHASE_SAMPLES_CTES},
extents AS (SELECT series_id, min(first_row) AS first_row, max(last_row) AS last_row FROM test_phases GROUP BY ALL),
tests AS {_interval_bounds_sql("extents")},
trimmed AS (
    SELECT series_id, index_sample, {_format_clock_sql("moment")} AS clock, {_MASKED_READINGS_SQL}
    FROM sheets JOIN tests USING (setting, series_id) LEFT JOIN marked USING (setting, series_id, index_sample)
    WHERE setting = 'outdoor' AND moment BETWEEN first_moment AND last_moment AND dropped IS NOT true)
SELECT * FROM trimmed WHERE coated_23_10_middle IS DISTINCT FROM -190.504"""

OUTDOOR_CHART_SERIES = f"""WITH {_PHASE_SAMPLES_CTES},
shown AS (
    FROM covered LEFT JOIN marked USING (setting, series_id, index_sample)
    WHERE setting = 'outdoor'
      AND (phase_no = 1 OR (dropped IS NOT true AND coated_23_10_middle IS DISTINCT FROM -190.504)))
SELECT series_id, phase_no, index_sample, channel, amps, {_format_clock_sql("moment")} AS clock, temperature
FROM shown UNPIVOT INCLUDE NULLS (
    temperature FOR channel IN (coated_21_175_middle, coated_21_174_middle, coated_23_10_middle, ambient))"""

TOP_DIFFERENCES = f"""WITH {_PHASE_SAMPLES_CTES}
SELECT series_id, phase_no, treatment, (row_number() OVER w)::INT AS rank_no, index_sample, gap
FROM gaps WHERE setting = 'outdoor'
WINDOW w AS (PARTITION BY series_id, phase_no, treatment ORDER BY gap DESC NULLS LAST, index_sample)
QUALIFY rank_no <= 10"""

PHASE_ANCHOR_LOOKUP = f"""WITH {_PHASE_SAMPLES_CTES}
SELECT setting, series_id, phase_no, {_format_clock_sql("first_moment")} AS first_clock, {_format_clock_sql("last_moment")} AS last_clock,
       count(*) FILTER (moment BETWEEN first_moment AND last_moment) AS n_by_clock,
       count(*) FILTER (index_sample BETWEEN first_row AND last_row) AS n_by_index
FROM phases JOIN sheets USING (setting, series_id) GROUP BY ALL"""

COATING_RANKING = f"""WITH {_PHASE_SAMPLES_CTES},
effects AS (
    SELECT setting, amps, treatment, series_id, avg(gap) AS effect
    FROM (SELECT DISTINCT setting, amps, treatment, series_id, index_sample, gap
          FROM gaps WHERE treated != -190.504 AND uncoated_middle != -190.504)
    GROUP BY ALL)
SELECT setting, amps, treatment, count(*) AS n_runs, avg(effect) AS effect_mean, stddev_samp(effect) AS effect_std,
       (row_number() OVER (PARTITION BY setting, amps ORDER BY avg(effect) DESC, treatment))::INT AS rank_no
FROM effects GROUP BY setting, amps, treatment"""

CONNECTOR_HOTSPOTS = f"""WITH {_PHASE_SAMPLES_CTES},
cells AS (
    SELECT series_id, phase_no, index_sample, ambient, reading,
           regexp_extract(channel, '(.*)_', 1) AS specimen, regexp_extract(channel, '[a-z]+$') AS side
    FROM covered UNPIVOT (reading FOR channel IN (COLUMNS('coated')))
    WHERE setting = 'outdoor' AND reading != -190.504 AND ambient != -190.504)
SELECT series_id, phase_no, specimen, c.side, count(*) AS n,
       avg(c.reading - m.reading) AS mean_excess, max(c.reading - m.reading) AS max_excess,
       count(*) FILTER (c.reading > m.reading) AS n_hotter, avg(c.reading - c.ambient) AS mean_rise
FROM cells c JOIN cells m USING (series_id, phase_no, index_sample, specimen)
WHERE c.side != 'middle' AND m.side = 'middle' GROUP BY ALL"""

AUTOCORRELATION_ADJUSTED_TTEST = f"""WITH {_PHASE_SAMPLES_CTES},
deviations AS (
    SELECT *, gap - avg(gap) OVER w AS deviation, lag(gap) OVER (w ORDER BY pos) - avg(gap) OVER w AS previous
    FROM gaps WHERE setting = 'indoor' AND gap IS NOT NULL WINDOW w AS (PARTITION BY series_id, phase_no, treatment)),
moments AS (
    SELECT series_id, phase_no, treatment, count(*) AS n, avg(gap) AS gap_mean,
           sum(deviation * previous) / sum(deviation * deviation) AS rho, stddev_samp(gap) AS s
    FROM deviations GROUP BY ALL HAVING count(*) >= 3 AND min(gap) < max(gap))
SELECT * EXCLUDE (s), n * (1 - greatest(rho, 0)) / (1 + greatest(rho, 0)) AS n_effective,
       gap_mean / (s / sqrt(n)) AS t_plain, gap_mean / (s / sqrt(n_effective)) AS t_adjusted
FROM moments"""
