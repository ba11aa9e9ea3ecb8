"""DuckDB batch queries equivalent to the streaming jobs' output tables once all rows have been processed."""

from haulcast.operators.equivalent_sql import (
    LOCATED_ROWS,
    LATEST_INDICATORS,
    NEXT_MONTH_LABELS,
    OPERATIONAL_ROWS,
    parse_number_sql,
    trim_sql,
)

CURRENT_INDICATORS = LATEST_INDICATORS

MONTHLY_DRIVERS = f"""
SELECT source, group_id, month, count(*) AS n_rows, count(value) AS value_count,
       coalesce(sum(value), 0) AS value_sum, avg(value) AS value_mean,
       min(value) AS value_min, max(value) AS value_max
FROM (SELECT *, {parse_number_sql("driver_cell")} AS value FROM ({LOCATED_ROWS})) GROUP BY source, group_id, month
"""

LOAD_QUALITY = f"""
SELECT source, CAST(loaded_at AS DATE) AS load_date, count(*) AS n_rows,
       count(*) - count(month) AS n_invalid_month, count(*) - count(group_id) AS n_no_group,
       count(*) FILTER ({trim_sql("driver_cell")} <> '' AND {parse_number_sql("driver_cell")} IS NULL) AS n_bad_driver,
       count(*) FILTER (date_diff('month', month, CAST(loaded_at AS DATE)) > 1) AS n_late,
       CASE WHEN n_invalid_month > 0 THEN 'ERROR' WHEN n_no_group > 0 OR n_bad_driver > 0 THEN 'WARNING'
            ELSE 'INFO' END AS severity
FROM ({OPERATIONAL_ROWS}) GROUP BY source, load_date
"""

BASELINE_ERRORS = f"""
SELECT response, label_month, count(*) AS n, avg(abs(current_value - label)) AS mae,
       sqrt(avg((current_value - label) ** 2)) AS rmse
FROM ({NEXT_MONTH_LABELS}) WHERE current_value IS NOT NULL GROUP BY response, label_month
"""
