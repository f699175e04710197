"""DuckDB reference SQL for the heating-cycle queries."""

from heatrun.plans.common_sql import HEAT_UPS_CTE, MASTER_CTE, PLATEAUS_CTE

THERMAL_CYCLES = f"""WITH {MASTER_CTE}, {HEAT_UPS_CTE}
SELECT m.series_id, row_number() OVER (PARTITION BY m.series_id ORDER BY heat_index) AS cycle_no,
       heat_index AS first_index, max(index_sample) AS last_index, count(*) AS n_rows, heat_rows,
       max(aa03_temp) AS peak, first(index_sample ORDER BY aa03_temp DESC NULLS LAST, index_sample) AS peak_index,
       max(aa03_temp) - min(aa03_temp) AS swing, max(uncoated_2_temp) AS control_peak
FROM master m ASOF JOIN heat_ups h ON m.series_id = h.series_id AND pos >= heat_pos
GROUP BY m.series_id, heat_index, heat_rows"""

TIME_TO_STEADY_STATE = f"""WITH {PLATEAUS_CTE}, {HEAT_UPS_CTE}
SELECT p.series_id, first_index, heat_index, first_pos - heat_pos AS settle_rows, coated_mean - heat_temp AS rise
FROM (FROM plateaus WHERE coating = 'AA03') p
ASOF LEFT JOIN heat_ups h ON p.series_id = h.series_id AND first_pos >= heat_pos"""
