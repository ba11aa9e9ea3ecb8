"""Reference DuckDB SQL for the refreshed driver aggregate store, expressed as a full recomputation over all rows."""

from haulcast.operators.equivalent_sql import (
    LOCATED_ROWS,
    OPERATIONAL_ROWS,
    NUMERIC_AGGREGATES,
    parse_number_sql,
)

REFRESHED_DRIVER_AGGREGATES = f"""
SELECT source, group_id, month,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END AS action,
       {NUMERIC_AGGREGATES}
FROM (SELECT *, {parse_number_sql("driver_cell")} AS value,
             loaded_at >= (SELECT date_trunc('month', max(loaded_at)) FROM ({OPERATIONAL_ROWS})) AS is_new
      FROM ({LOCATED_ROWS}))
GROUP BY source, group_id, month
"""
