"""DuckDB reference SQL for the sensor health queries."""

from heatrun.plans.common_sql import CHANNEL_READINGS_CTE, COMPILED_CTE

PROBE_GROUP_MEANS = f"""WITH {COMPILED_CTE},
specimens AS (
    SELECT series_id, index_sample, [aa03_1_1_flex, aa03_1_2_flex] AS a, [un_1_1_flex, un_1_2_flex] AS b,
           [un_2_1_flex, un_2_2_flex] AS c, [se02_1_1_flex, se02_1_2_flex] AS d
    FROM compiled)
SELECT series_id, index_sample, list_avg(a) AS aa03_temp, list_avg(b) AS uncoated_temp, list_avg(c) AS uncoated_2_temp,
       list_avg(d) AS se02_temp, list_count(a || b || c || d)::INT AS n_probes
FROM specimens"""

PROBE_DISAGREEMENT = f"""WITH {COMPILED_CTE},
twins AS (
    FROM compiled UNPIVOT INCLUDE NULLS ((a, b) FOR probe_group IN (
        (aa03_1_1_flex, aa03_1_2_flex) AS aa03, (un_1_1_flex, un_1_2_flex) AS un_1,
        (un_2_1_flex, un_2_2_flex) AS un_2, (se02_1_1_flex, se02_1_2_flex) AS se02)))
SELECT series_id, probe_group, count(distance) AS n, quantile_cont(distance, 0.5) AS median_distance,
       quantile_cont(distance, 0.95) AS p95_distance, max(distance) AS max_distance,
       count(*) FILTER (distance > 1) AS n_apart, min(index_sample) FILTER (distance > 1) AS first_apart_index
FROM (SELECT *, abs(nullif(a, -190.504) - nullif(b, -190.504)) AS distance FROM twins) GROUP BY ALL"""

SENSOR_OUTAGES = f"""WITH {CHANNEL_READINGS_CTE}
SELECT series_id, channel, min(index_sample) AS first_index, max(index_sample) AS last_index, count(*) AS n_rows,
       CASE WHEN reading IS NULL THEN 'missing' WHEN reading = -190.504 THEN 'fault' ELSE 'frozen' END AS kind
FROM (SELECT *, pos - row_number() OVER (PARTITION BY series_id, channel, reading ORDER BY pos) AS island FROM readings)
GROUP BY series_id, channel, reading, island
HAVING count(*) >= CASE kind WHEN 'missing' THEN 5 WHEN 'fault' THEN 1 ELSE 30 END"""

UNWRAP_MINUTE_CLOCK = r"""WITH clocks AS (
    SELECT series_id, index_sample, try_cast(split_part(time_flex, ':', 1) AS INT) AS m,
           try_cast(split_part(time_flex, ':', 2) AS DECIMAL(18, 6)) AS s
    FROM compiled_logs WHERE regexp_full_match(time_flex, '[0-9]{1,2}:[0-9]{1,2}\.[0-9]{1,6}')),
changes AS (
    SELECT *, m * 60 + s - lag(m * 60 + s) OVER (PARTITION BY series_id ORDER BY index_sample) AS change
    FROM clocks WHERE m < 60 AND s < 60),
steps AS (
    SELECT *, sum(coalesce(step, 0)) OVER (PARTITION BY series_id ORDER BY index_sample) AS elapsed
    FROM (SELECT *, CASE WHEN change < 0 THEN change + 3600 ELSE change END AS step FROM changes))
SELECT series_id, index_sample, step::DOUBLE AS step_seconds, elapsed::DOUBLE AS elapsed_seconds
FROM compiled_logs LEFT JOIN steps USING (series_id, index_sample)"""
