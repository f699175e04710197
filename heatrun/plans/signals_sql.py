"""DuckDB reference SQL for the smoothing and cleaning queries."""

from heatrun.plans.common_sql import (
    CHANNEL_READINGS_CTE,
    COATING_READINGS_CTE,
    COMPILED_CTE,
    INDOOR_CTE,
    MASTER_CTE,
)


def _masked(*columns: str) -> str:
    window = "OVER (PARTITION BY series_id ORDER BY index_sample ROWS BETWEEN 15 PRECEDING AND 14 FOLLOWING)"
    return ", ".join(
        f"CASE WHEN abs({c} - median({c}) {window}) < 1 THEN {c} END AS {c}"
        for c in columns
    )


def _cleaning_pass_sql(source: str) -> str:
    columns = ("aa03", "uncoated", "uncoated_2", "se02")
    return f"""
    SELECT series_id, index_sample, pass_no + 1 AS pass_no, {", ".join(f"avg({c}) OVER w AS {c}" for c in columns)}
    FROM (SELECT series_id, index_sample, pass_no, {_masked(*columns)} FROM {source})
    WINDOW w AS (PARTITION BY series_id ORDER BY index_sample ROWS 29 PRECEDING)"""


SAMPLE_GAPS = f"""WITH {COATING_READINGS_CTE}
SELECT series_id, index_sample, coating, raw_control - raw AS gap, abs(raw_control - raw) AS abs_gap,
       100 * (raw_control - raw) / nullif(raw_control, 0) AS cooling_pct
FROM pairs"""

CENTERED_SMOOTHING = f"""WITH {CHANNEL_READINGS_CTE}
SELECT series_id, index_sample, channel, avg(reading) OVER w AS centered_mean, median(reading) OVER w AS centered_median
FROM readings WINDOW w AS (PARTITION BY series_id, channel ORDER BY pos ROWS BETWEEN 10 PRECEDING AND 9 FOLLOWING)"""

MASK_OUTLIERS = f"""WITH {MASTER_CTE},
masked AS (
    SELECT series_id, index_sample, list_count([aa03_temp, uncoated_temp, uncoated_2_temp, se02_temp]) AS n_present,
           {_masked("aa03_temp", "uncoated_temp", "uncoated_2_temp", "se02_temp")}
    FROM master)
SELECT * EXCLUDE (n_present),
       (n_present - list_count([aa03_temp, uncoated_temp, uncoated_2_temp, se02_temp]))::INT AS n_masked
FROM masked"""

INDOOR_REMOVED_ROWS = f"""WITH {INDOOR_CTE}
SELECT series_id, index_sample, coated_21_174_middle AS reading, median(coated_21_174_middle) OVER w AS frame_median,
       CASE WHEN coated_21_174_middle IS NULL THEN 'missing' ELSE 'outlier' END AS reason
FROM indoor WINDOW w AS (PARTITION BY series_id ORDER BY pos ROWS BETWEEN 10 PRECEDING AND 9 FOLLOWING)
QUALIFY coalesce(abs(reading - frame_median) >= 5, true)"""

GRADIENT_PROFILE = f"""WITH {MASTER_CTE},
regrouped AS (
    SELECT series_id, index_sample, 0 AS pass_no, aa03_temp AS aa03,
           list_avg([uncoated_temp, uncoated_2_temp]) AS uncoated, uncoated_2_temp AS uncoated_2, se02_temp AS se02
    FROM master),
once AS ({_cleaning_pass_sql("regrouped")}),
twice AS ({_cleaning_pass_sql("once")}),
gradients AS (
    SELECT *, coalesce(aa03 - lag(aa03) OVER (PARTITION BY series_id, pass_no ORDER BY index_sample), 0) AS gradient
    FROM (FROM once UNION ALL FROM twice))
SELECT *, avg(gradient) OVER (w ROWS 29 PRECEDING) AS gradient_smooth
FROM gradients WINDOW w AS (PARTITION BY series_id, pass_no ORDER BY index_sample)"""

SPIKE_ONSETS = f"""WITH {COMPILED_CTE},
changes AS (
    SELECT series_id, index_sample, aa03_1_2_flex AS reading,
           aa03_1_2_flex - lag(aa03_1_2_flex, 90) OVER (PARTITION BY series_id ORDER BY pos) AS window_change
    FROM compiled),
onsets AS (
    FROM changes WINDOW w AS (PARTITION BY series_id ORDER BY index_sample)
    QUALIFY window_change > 5 AND NOT coalesce(lag(window_change) OVER w > 5, false))
SELECT series_id, index_sample, row_number() OVER (PARTITION BY series_id ORDER BY index_sample) AS onset_no,
       reading, window_change
FROM onsets"""
