"""DuckDB reference SQL for the warehouse queries."""

from heatrun.plans.common_sql import MASTER_CTE

WAREHOUSE_APPEND = """
SELECT series_id, count(*) FILTER (NOT appended) AS rows_before, count(*) FILTER (appended) AS rows_appended,
       count(*) AS rows_after, count(DISTINCT index_sample) AS n_samples
FROM (SELECT series_id, index_sample, false AS appended FROM warehouse_temps
      UNION ALL
      SELECT series_id, index_sample, true FROM master_logs)
GROUP BY ALL"""

WAREHOUSE_READ_BACK = """
SELECT series_id, index_sample, CASE WHEN isfinite(COLUMNS('_temp$')) THEN COLUMNS('_temp$') END,
       source_file, clock, load_id, loaded_at, count(DISTINCT load_id) OVER w AS n_loads, count(*) OVER w AS n_copies
FROM warehouse_temps WINDOW w AS (PARTITION BY series_id, index_sample)
QUALIFY row_number() OVER (w ORDER BY loaded_at DESC, load_id DESC) = 1"""

WAREHOUSE_UPSERT = f"""WITH {MASTER_CTE},
earlier AS (SELECT series_id, index_sample, COLUMNS('_temp$'), source_file, clock FROM ({WAREHOUSE_READ_BACK})),
latest AS (SELECT series_id, index_sample, COLUMNS('_temp$'), source_file, clock FROM master)
SELECT *, 'inserted' AS outcome FROM latest ANTI JOIN earlier USING (series_id, index_sample)
UNION ALL SELECT *, 'retained' FROM earlier ANTI JOIN latest USING (series_id, index_sample)
UNION ALL SELECT *, 'unchanged' FROM (FROM latest INTERSECT FROM earlier)
UNION ALL SELECT *, 'updated' FROM (FROM latest EXCEPT FROM earlier)
          SEMI JOIN earlier USING (series_id, index_sample)"""
