"""DuckDB SQL reference implementations of the chart queries."""

from heatrun.plans.common_sql import (
    CHANNEL_READINGS_CTE,
    CLOCK_SECONDS_EXPR,
    INDOOR_CTE,
    MASTER_CTE,
    OUTDOOR_CTE,
)

CHART_SERIES = f"""WITH {CHANNEL_READINGS_CTE},
curves (channel, label, chart) AS (VALUES
    ('se02_temp', 'ACSR Drake/SE02', 'SE02 Performance'), ('uncoated_temp', 'ACSR Drake', 'SE02 Performance'),
    ('aa03_temp', 'TS Killdeer/AA03', 'AA03 Performance'), ('uncoated_2_temp', 'TS Killdeer', 'AA03 Performance'))
SELECT series_id, index_sample, label, chart, {CLOCK_SECONDS_EXPR} AS clock_seconds,
       avg(reading) OVER (PARTITION BY series_id, channel ORDER BY pos ROWS 119 PRECEDING) AS temperature
FROM readings JOIN curves USING (channel)"""

INDOOR_CHART_SERIES = f"""WITH {INDOOR_CTE}
SELECT series_id, index_sample, {CLOCK_SECONDS_EXPR} AS clock_seconds, label, temperature
FROM indoor UNPIVOT INCLUDE NULLS (temperature FOR label IN (
    coated_21_175_middle AS "AA03 (21.175) Middle Ave. (C)", coated_21_174_middle AS "AA03 (21.174) Middle Ave. (C)",
    coated_23_10_middle AS "AA03 (23.10) middle Ave. (C)", uncoated_middle AS "Uncoated middle Ave. (C)"))"""

CHART_ENVELOPE = f"""WITH {CHANNEL_READINGS_CTE}
SELECT series_id, floor(index_sample / 600)::BIGINT AS bucket_no, channel, count(*) AS n,
       avg(reading) AS mean_temp, min(reading) AS min_temp, max(reading) AS max_temp,
       first(index_sample ORDER BY reading, pos) AS min_index,
       first(index_sample ORDER BY reading DESC, pos) AS max_index,
       arg_min(reading, pos) AS first_temp, arg_max(reading, pos) AS last_temp
FROM readings WHERE reading IS NOT NULL GROUP BY ALL"""

SERIES_EXTENT = f"""WITH {CHANNEL_READINGS_CTE}, {INDOOR_CTE}, {OUTDOOR_CTE},
cells AS (
    SELECT 'master_logs' AS source_table, * FROM readings
    UNION ALL BY NAME
    SELECT 'indoor_samples' AS source_table, *
    FROM indoor UNPIVOT INCLUDE NULLS (reading FOR channel IN (COLUMNS('coated')))
    UNION ALL BY NAME
    SELECT 'outdoor_samples' AS source_table, *
    FROM outdoor UNPIVOT INCLUDE NULLS (reading FOR channel IN (COLUMNS('coated|ambient'))))
SELECT source_table, series_id, max(pos) AS n_rows, min(index_sample) AS first_index, max(index_sample) AS last_index,
       min(moment) AS min_seconds, max(moment) AS max_seconds, max(moment) + 180 AS axis_end_seconds,
       max(reading) AS peak, first(channel ORDER BY reading DESC, channel) FILTER (reading IS NOT NULL) AS peak_channel
FROM (SELECT *, {CLOCK_SECONDS_EXPR} AS moment FROM cells) GROUP BY ALL"""

SERIES_PREVIEW = f"""WITH {MASTER_CTE},
ranked AS (
    SELECT *, 'head' AS side, pos AS rank_no FROM master
    UNION ALL
    SELECT *, 'tail', max(pos) OVER (PARTITION BY series_id) - pos + 1 FROM master)
SELECT series_id, side, rank_no::INT AS rank_no, index_sample, clock, COLUMNS('_temp$')
FROM ranked WHERE rank_no <= 20"""
