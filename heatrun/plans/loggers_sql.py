"""DuckDB reference SQL for the logger comparison queries."""

from heatrun.plans.common_sql import COMPILED_CTE, SECOND_LOGGER_CTE

LOGGER_CELLS_CTE = f"""{COMPILED_CTE}, {SECOND_LOGGER_CTE},
ours AS (
    SELECT series_id, index_sample, probe, a,
           list_position(['aa03_1_1_flex', 'aa03_1_2_flex', 'un_1_1_flex', 'un_1_2_flex',
                          'un_2_1_flex', 'un_2_2_flex', 'se02_1_1_flex', 'se02_1_2_flex'], probe)::INT AS pair_no
    FROM compiled UNPIVOT INCLUDE NULLS (a FOR probe IN (COLUMNS('[12]_flex$')))),
theirs AS (
    SELECT series_id, index_sample, b, right(channel, 1)::INT AS pair_no
    FROM second_logger UNPIVOT INCLUDE NULLS (b FOR channel IN (COLUMNS('^channel_')))),
matched AS (FROM ours JOIN theirs USING (series_id, index_sample, pair_no) WHERE a IS NOT NULL AND b IS NOT NULL)"""

LOGGER_AGREEMENT = f"""WITH {LOGGER_CELLS_CTE}
SELECT series_id, pair_no, probe || ' vs channel_' || pair_no AS comparison,
       count(b - a) AS n, avg(abs(b - a)) AS avg_abs_difference
FROM ours LEFT JOIN theirs USING (series_id, index_sample, pair_no)
WHERE series_id IN (SELECT series_id FROM second_logs) GROUP BY ALL"""

LOGGER_AGREEMENT_BY_SLICE = f"""WITH {LOGGER_CELLS_CTE}
SELECT series_id, pair_no, CASE WHEN index_sample <= 1676 THEN 'head' ELSE 'tail' END AS slice_name,
       probe || ' vs channel_' || pair_no AS comparison, count(*) AS n, avg(abs(b - a)) AS avg_abs_difference
FROM matched GROUP BY ALL"""

LOGGER_CORRELATION = f"""WITH {LOGGER_CELLS_CTE}
SELECT series_id, pair_no, count(*) AS n,
       CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS correlation,
       avg(b - a) AS bias, stddev_samp(b - a) AS spread
FROM matched GROUP BY ALL"""

LOGGER_LAG_SEARCH = f"""WITH {LOGGER_CELLS_CTE},
errors AS (
    SELECT o.series_id, shift::INT AS shift, count(*) AS n_cells, avg(abs(b - a)) AS miss
    FROM (SELECT *, unnest(range(-30, 31)) AS shift FROM ours) o JOIN theirs t
      ON o.series_id = t.series_id AND o.pair_no = t.pair_no AND o.index_sample + shift = t.index_sample
    WHERE a != -190.504 AND b != -190.504 GROUP BY ALL HAVING count(*) >= 240)
SELECT series_id, shift AS best_shift, n_cells, miss AS best_error,
       max(CASE WHEN shift = 0 THEN miss END) OVER (PARTITION BY series_id) AS unshifted_error
FROM errors QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY round(miss, 9), abs(shift), shift) = 1"""
