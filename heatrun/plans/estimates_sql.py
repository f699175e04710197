"""DuckDB reference SQL for the temperature-rise model."""

from heatrun.plans.common_sql import OUTDOOR_CTE

TEMPERATURE_RISE_MODEL = f"""WITH {OUTDOOR_CTE},
middles AS (FROM outdoor UNPIVOT (reading FOR channel IN (COLUMNS('_middle$')))),
points AS (
    SELECT replace(channel, '_middle', '') AS specimen, amps, (amps / 100) ** 2 AS x, reading - ambient AS y
    FROM middles JOIN test_phases USING (series_id)
    WHERE 2 * index_sample::HUGEINT >= first_row::HUGEINT + last_row AND index_sample <= last_row
      AND reading != -190.504 AND ambient != -190.504),
lines AS (
    SELECT specimen, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope
    FROM points GROUP BY ALL HAVING count(DISTINCT amps) > 1)
SELECT specimen, count(*) AS n, intercept, slope, sqrt(avg((y - intercept - slope * x) ** 2)) AS rmse,
       CASE WHEN slope > 0 AND intercept < 50 THEN 100 * sqrt((50 - intercept) / slope) END AS rated_amps
FROM points JOIN lines USING (specimen) GROUP BY specimen, intercept, slope"""
