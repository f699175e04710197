"""Common table expressions for the ``*_sql`` modules.

Those modules state in DuckDB's SQL, with one plain window per run, what the queries beside them
return. The tests compare the two; the library itself never runs this SQL.
"""


def _finite_readings_sql(table: str, readings: str, others: str) -> str:
    return f"""(
    SELECT series_id, index_sample, {others},
           row_number() OVER (PARTITION BY series_id ORDER BY index_sample) AS pos,
           CASE WHEN isfinite(COLUMNS('{readings}')) THEN COLUMNS('{readings}') END
    FROM {table})"""


MASTER_CTE = "master AS " + _finite_readings_sql(
    "master_logs", "_temp$", "source_file, clock"
)
COMPILED_CTE = "compiled AS " + _finite_readings_sql(
    "compiled_logs", "[12]_flex$", "time_flex"
)
SECOND_LOGGER_CTE = "second_logger AS " + _finite_readings_sql(
    "second_logs", "^channel_", "clock"
)
INDOOR_CTE = "indoor AS " + _finite_readings_sql("indoor_samples", "coated", "clock")
OUTDOOR_CTE = "outdoor AS " + _finite_readings_sql(
    "outdoor_samples", "coated|ambient", "clock"
)

CLOCK_SECONDS_EXPR = """CASE WHEN regexp_full_match(clock, '[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
         AND try_cast(split_part(clock, ':', 1) AS INT) < 24
         AND try_cast(split_part(clock, ':', 2) AS INT) < 60
         AND try_cast(split_part(clock, ':', 3) AS INT) < 60
    THEN split_part(clock, ':', 1)::INT * 3600 + split_part(clock, ':', 2)::INT * 60 + split_part(clock, ':', 3)::INT
    END"""

CHANNEL_READINGS_CTE = f"""{MASTER_CTE},
readings AS (
    FROM master
    UNPIVOT INCLUDE NULLS (reading FOR channel IN (aa03_temp, uncoated_temp, uncoated_2_temp, se02_temp)))"""

COATING_READINGS_CTE = f"""{MASTER_CTE},
pairs AS (
    SELECT *, 'SE02' AS coating, se02_temp AS raw, uncoated_temp AS raw_control FROM master
    UNION ALL
    SELECT *, 'AA03', aa03_temp, uncoated_2_temp FROM master)"""

SLOPES_CTE = f"""{COATING_READINGS_CTE},
smooth AS (
    SELECT *, avg(raw) OVER w AS coated, avg(raw_control) OVER w AS control
    FROM pairs WINDOW w AS (PARTITION BY series_id, coating ORDER BY pos ROWS 119 PRECEDING)),
levels AS (
    SELECT *, avg(coated) OVER (PARTITION BY series_id, coating ORDER BY pos ROWS 89 PRECEDING) AS level FROM smooth),
steps AS (
    SELECT *, coalesce(level - lag(level) OVER (PARTITION BY series_id, coating ORDER BY pos), 0) AS step FROM levels),
slopes AS (
    SELECT *, avg(step) OVER (w ROWS BETWEEN 60 PRECEDING AND 59 FOLLOWING) AS slope
    FROM steps WINDOW w AS (PARTITION BY series_id, coating ORDER BY pos))"""

PLATEAUS_CTE = f"""{SLOPES_CTE},
rises AS (
    SELECT *, max(slope) OVER (PARTITION BY series_id, coating ORDER BY pos ROWS 600 PRECEDING) AS steepest
    FROM slopes),
stable AS (
    SELECT *, pos - row_number() OVER (PARTITION BY series_id, coating ORDER BY pos) AS island
    FROM rises WHERE abs(slope) < 0.02),
candidates AS (
    SELECT series_id, coating, min(index_sample) AS first_index, max(index_sample) AS last_index,
           min(pos) AS first_pos, count(*) AS n_rows, first(steepest ORDER BY pos) > 0.15 AS had_rise,
           abs(last(coated ORDER BY pos) - first(coated ORDER BY pos)) AS drift,
           avg(control) AS control_mean, avg(coated) AS coated_mean,
           avg(100 * (control - coated) / nullif(control, 0)) AS cooling,
           avg(abs(control - coated)) AS avg_gap, max(abs(control - coated)) AS max_gap
    FROM stable GROUP BY series_id, coating, island),
plateaus AS (
    SELECT *, row_number() OVER (PARTITION BY series_id, coating ORDER BY first_index) AS segment_no
    FROM candidates WHERE n_rows >= 300 AND had_rise AND coalesce(drift <= 1.8, true))"""

HEAT_UPS_CTE = """climbs AS (
    SELECT *, aa03_temp - lag(aa03_temp, 90) OVER (PARTITION BY series_id ORDER BY pos) > 5 AS climbing FROM master),
heat_ups AS (
    SELECT series_id, min(pos) AS heat_pos, min(index_sample) AS heat_index, count(*) AS heat_rows,
           arg_min(aa03_temp, pos) AS heat_temp
    FROM (SELECT *, pos - row_number() OVER (PARTITION BY series_id ORDER BY pos) AS island FROM climbs WHERE climbing)
    GROUP BY series_id, island HAVING count(*) >= 60)"""
