"""DuckDB SQL reference implementations of the relational jobs under the default settings.

Each query reads the raw tables by name and applies the rules row by row, favoring clarity over
performance. The tests compare job output against the query results.
"""

from haulcast.settings import DRIVER_FIELDS, MEASURES, RESPONSES, SOURCES, UNIVERSES

_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
_LAGS = range(7)
RESPONSE_COLUMNS = ", ".join(RESPONSES)


def trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def parse_number_sql(expr: str) -> str:
    value = f"TRY_CAST({trim_sql(expr)} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({trim_sql(expr)}, '{_NUMBER_PATTERN}') AND isfinite({value}) THEN {value} + 0 END"


def _parse_measurement_sql(expr: str) -> str:
    text = f"replace({expr}, ',', '.')"
    return f"""coalesce({parse_number_sql(text)},
        CASE WHEN regexp_full_match(lower({trim_sql(text)}), '{_NUMBER_PATTERN}|[+-]?inf(inity)?')
             THEN CAST(if({trim_sql(text)} LIKE '-%', '-inf', 'inf') AS DOUBLE) END)"""


def _parse_month_sql(expr: str) -> str:
    text = trim_sql(expr)
    return f"""CASE WHEN regexp_full_match({text}, '(19|20|21)[0-9][0-9][-/]?(0[1-9]|1[0-2])')
        THEN make_date(CAST(left({text}, 4) AS INT), CAST(right({text}, 2) AS INT), 1) END"""


def _path_segment_sql(path: str, long_path_index: int, short_path_index: int) -> str:
    parts = f"string_split({path}, '-')"
    segment = f"""CASE WHEN len({parts}) >= 5 THEN {parts}[{long_path_index}]
        WHEN len({parts}) >= 2 THEN {parts}[{short_path_index}] END"""
    return f"nullif({trim_sql(segment)}, '')"


def _normalize_name_sql(name: str) -> str:
    return f"regexp_replace(upper(strip_accents({name})), '[^A-Z0-9]', '', 'g')"


def _asset_match_key_sql(asset_id: str) -> str:
    return f"upper(replace(replace({asset_id}, '-', ''), '.', ''))"


# Indicators

_ASSET_ID_EXPR = trim_sql(
    rf"regexp_replace(regexp_replace({trim_sql('equipamento')}, '\.+$', ''), '-CARGA$', '')"
)
_DATA_ROWS = rf"""
SELECT * FROM (SELECT *, {_ASSET_ID_EXPR} AS asset_id, {_parse_month_sql("ano_mes")} AS month FROM fleet_indicators)
WHERE asset_id <> '' AND month IS NOT NULL AND NOT regexp_matches(
    upper(regexp_replace(strip_accents(concat_ws('|', ano_mes, equipamento, {", ".join(MEASURES)})),
                         '[^[:ascii:]]', '', 'g')),
    'TOTAL|FILTRO|FILTER')
"""

_MEASURE_CELLS = f"""
SELECT *, CASE WHEN isfinite(reading) AND reading >= 0
               AND (reading <= 100 OR left(field, 3) NOT IN ('df_', 'uf_', 'ro_')) THEN reading END AS value
FROM (SELECT row_id, universe, asset_id, month, field, cell, {_parse_measurement_sql("cell")} AS reading
      FROM ({_DATA_ROWS}) UNPIVOT INCLUDE NULLS (cell FOR field IN ({", ".join(MEASURES)})))
"""

CLEAN_INDICATORS = f"""
SELECT row_id, universe, asset_id, month,
       {", ".join(f"max(value) FILTER (field = '{name}') AS {name}" for name in MEASURES)}
FROM ({_MEASURE_CELLS}) GROUP BY ALL
"""

COERCION_EVENTS = f"""
SELECT universe, field, count(*) FILTER (value IS NULL) AS n_lost,
       count(*) FILTER (isinf(reading)) AS n_infinite,
       count(*) FILTER (isfinite(reading) AND value IS NULL) AS n_out_of_range,
       count(*) FILTER (reading IS NULL) AS n_unparsable,
       (list(cell ORDER BY row_id) FILTER (value IS NULL))[:3] AS samples,
       if(field IN {RESPONSES}, 'ERROR', 'WARNING') AS severity
FROM ({_MEASURE_CELLS}) WHERE {trim_sql("cell")} <> '' GROUP BY universe, field
HAVING n_lost > 0 AND (field IN {RESPONSES} OR count(reading) >= 0.95 * count(*))
"""

LATEST_INDICATORS = f"""
SELECT asset_id, month, row_id, universe, {RESPONSE_COLUMNS}, count(*) OVER versions AS n_versions
FROM ({CLEAN_INDICATORS}) WINDOW versions AS (PARTITION BY asset_id, month)
QUALIFY row_id = max(row_id) OVER versions
"""

NEXT_MONTH_LABELS = f"""
WITH series AS (FROM ({LATEST_INDICATORS}) UNPIVOT INCLUDE NULLS (value FOR response IN ({RESPONSE_COLUMNS})))
SELECT response, asset_id, a.month, b.month AS label_month, a.value AS current_value, b.value AS label
FROM series a JOIN series b USING (response, asset_id)
WHERE b.month = a.month + INTERVAL 1 MONTH AND b.value IS NOT NULL
"""

# Operational rows and unpivoted cells

_CALENDAR_MONTH_EXPR = f"""CASE WHEN regexp_full_match({trim_sql("amsmon")}, '[0-9]{{6}}') THEN amsmon
    ELSE {trim_sql("amsyear")} || if(length({trim_sql("amsmon")}) = 1, '0', '') || {trim_sql("amsmon")} END"""

_LOCATION_QUERIES = {source: f"""
    SELECT '{source}' AS source, {_parse_month_sql("month_text")} AS month, tplnr AS path, loaded_at,
           {_path_segment_sql("tplnr", 4, -2)} AS group_id, {_path_segment_sql("tplnr", 5, -1)} AS asset_id,
           {field} AS driver_cell, row_number() OVER () AS row_no,
           CAST(COLUMNS(* EXCLUDE (loaded_at, month_text)) AS VARCHAR)
    FROM (SELECT *, {_CALENDAR_MONTH_EXPR if source == "ams_calendar" else "calmonth"} AS month_text FROM {source})
    """ for source, field in DRIVER_FIELDS.items()}
_LOCATION_COLUMNS = (
    "source, month, path, loaded_at, group_id, asset_id, driver_cell, row_no"
)

OPERATIONAL_ROWS = " UNION ALL ".join(
    f"SELECT {_LOCATION_COLUMNS} FROM ({query})" for query in _LOCATION_QUERIES.values()
)
LOCATED_ROWS = f"SELECT * FROM ({OPERATIONAL_ROWS}) WHERE group_id IS NOT NULL AND month IS NOT NULL"

_UNPIVOTED_CELLS = " UNION ALL ".join(
    f"SELECT * FROM ({query}) UNPIVOT INCLUDE NULLS (cell FOR field IN (COLUMNS(* EXCLUDE ({_LOCATION_COLUMNS}))))"
    for query in _LOCATION_QUERIES.values()
)
LOCATED_CELLS = f"SELECT * FROM ({_UNPIVOTED_CELLS}) WHERE group_id IS NOT NULL AND month IS NOT NULL"

_SOURCE_COLUMNS = " UNION ALL ".join(
    f"""SELECT '{source}' AS source, column_name AS field,
               if(column_type = 'VARCHAR', 'string', lower(column_type)) AS data_type
        FROM (DESCRIBE {source}) WHERE column_name <> 'loaded_at'"""
    for source in SOURCES
)

# Hierarchy

SPLIT_HIERARCHY = f"""
SELECT source, path AS location_path,
       CAST(if({trim_sql("path")} <> '', len(string_split(path, '-')), 0) AS INT) AS n_segments,
       group_id, asset_id, count(*) AS n_rows
FROM ({OPERATIONAL_ROWS}) GROUP BY ALL
"""

_RANKED_GROUP_COUNTS = f"""
SELECT asset_id, list(group_id ORDER BY votes DESC, group_id) AS names,
       list(votes ORDER BY votes DESC) AS counts, CAST(sum(votes) AS BIGINT) AS total_rows
FROM (SELECT asset_id, group_id, count(*) AS votes FROM ({OPERATIONAL_ROWS})
      WHERE asset_id IS NOT NULL AND group_id IS NOT NULL GROUP BY ALL)
GROUP BY asset_id
"""

MAJORITY_GROUP = f"""
SELECT asset_id, names[1] AS group_id, counts[1] AS group_rows, total_rows, CAST(len(names) AS INT) AS n_groups
FROM ({_RANKED_GROUP_COUNTS})
"""

AMBIGUOUS_ASSETS = f"""
SELECT asset_id, names[1] AS top_group, counts[1] AS top_rows, names[2] AS second_group,
       counts[2] AS second_rows, total_rows, counts[2] / total_rows AS second_share
FROM ({_RANKED_GROUP_COUNTS})
WHERE counts[2] >= 0.15 * total_rows
  AND {_asset_match_key_sql("asset_id")} IN (SELECT {_asset_match_key_sql("asset_id")} FROM ({_DATA_ROWS}))
"""

UNMAPPED_ASSETS = f"""
WITH covered AS ({MAJORITY_GROUP})
SELECT asset_id, count(*) AS n_rows, min(month) AS first_month, max(month) AS last_month,
       (SELECT min(c.asset_id) FROM covered c
        WHERE {_asset_match_key_sql("c.asset_id")} = {_asset_match_key_sql("i.asset_id")}) AS loose_match
FROM ({_DATA_ROWS}) i ANTI JOIN covered USING (asset_id) GROUP BY asset_id
"""

INDICATOR_PANEL = f"""
SELECT asset_id, month, group_id, row_id, universe, {RESPONSE_COLUMNS}
FROM ({LATEST_INDICATORS}) JOIN ({MAJORITY_GROUP}) USING (asset_id)
"""

_MAP_LINES = f"""
SELECT *, count(*) OVER (PARTITION BY map_key) AS copies
FROM (SELECT coalesce({trim_sql("equipamento")}, '') AS map_key, nullif({trim_sql("grupo")}, '') AS mapped_group
      FROM group_map)
"""
_VALID_GROUP_MAP = f"SELECT * FROM ({_MAP_LINES}) WHERE map_key <> '' AND mapped_group IS NOT NULL AND copies = 1"

VALIDATE_GROUP_MAP = f"""
WITH map_lines AS ({_MAP_LINES})
SELECT violation, map_key, count(*) AS n_lines, list_sort(list_distinct(list(mapped_group))) AS group_ids
FROM (SELECT 'blank_key' AS violation, * FROM map_lines WHERE map_key = ''
      UNION ALL SELECT 'blank_group', * FROM map_lines WHERE map_key <> '' AND mapped_group IS NULL
      UNION ALL SELECT 'duplicate_key', * FROM map_lines WHERE map_key <> '' AND copies > 1)
GROUP BY violation, map_key
"""

APPLY_GROUP_MAP = f"""
SELECT source, source_key, count(*) AS n_rows, mapped_group AS group_id, path_group,
       CASE WHEN mapped_group IS NULL THEN 'unmapped' WHEN mapped_group <> path_group THEN 'conflict'
            ELSE 'mapped' END AS status
FROM (SELECT source, path AS source_key, group_id AS path_group FROM ({OPERATIONAL_ROWS}) WHERE path IS NOT NULL
      UNION ALL SELECT 'fleet_indicators', asset_id, NULL FROM ({_DATA_ROWS}))
LEFT JOIN ({_VALID_GROUP_MAP}) ON map_key = source_key GROUP BY ALL
"""

# Audit

RESOLVE_MONTHS = f"""
SELECT source, month, count(*) AS n_rows, count(group_id) FILTER (month IS NOT NULL) AS n_located
FROM ({OPERATIONAL_ROWS}) GROUP BY source, month
"""

COLUMN_PROFILE = f"""
SELECT source, field, data_type, count(*) AS n_rows, count(*) - count(cell) AS n_null,
       count(DISTINCT cell) AS n_distinct, n_distinct <= 1 AND n_rows > 1 AS is_constant,
       n_rows >= 10 AND n_distinct > 0.95 * n_rows AS is_near_unique
FROM (SELECT source, field, data_type, cell FROM ({_UNPIVOTED_CELLS}) JOIN ({_SOURCE_COLUMNS}) USING (source, field)
      UNION ALL SELECT universe, field, 'double', CAST(value AS VARCHAR) FROM ({_MEASURE_CELLS})
      UNION ALL SELECT universe, 'month', 'date', CAST(month AS VARCHAR) FROM ({_DATA_ROWS})
      UNION ALL SELECT universe, 'asset_id', 'string', asset_id FROM ({_DATA_ROWS}))
GROUP BY source, field, data_type
"""

AUDIT_NUMERIC_CELLS = f"""
SELECT source, field, count(*) AS n_filled, count(*) - count(reading) AS n_unparsable,
       list_sort(list_distinct(list(if(reading IS NULL, cell, NULL))))[:3] AS samples,
       count(*) FILTER (isinf(reading)) AS n_infinite, count(*) FILTER (reading < 0) AS n_negative,
       count(*) FILTER (reading > 100 AND left(field, 2) IN ('df', 'uf', 'ro')) AS n_over_100,
       if(n_unparsable + n_infinite + n_negative + n_over_100 > 0, 'WARNING', 'INFO') AS severity
FROM (SELECT *, {_parse_measurement_sql("cell")} AS reading FROM ({_UNPIVOTED_CELLS}) WHERE {trim_sql("cell")} <> '')
GROUP BY source, field HAVING count(reading) >= 0.95 * count(*)
"""

INDICATOR_CONSISTENCY = f"""
SELECT universe, field, count(*) AS n_checked, count(*) FILTER (abs(reported - recomputed) > margin) AS n_inconsistent,
       count(*) FILTER (abs(reported - recomputed) > margin AND abs(100 * reported - recomputed) <= margin
                        AND field IN ('df_real', 'uf_real', 'ro_real')) AS n_fractions,
       max(abs(reported - recomputed)) AS max_difference, if(n_inconsistent > 0, 'WARNING', 'INFO') AS severity
FROM (SELECT *, greatest(0.02 * abs(recomputed), 0.1) AS margin
      FROM (SELECT universe, unnest(['df_real', 'uf_real', 'ro_real', 'mtbf_real', 'mttr']) AS field,
                   unnest([df_real, uf_real, ro_real, mtbf_real, mttr]) AS reported,
                   unnest([100 * (ht_real - hm_real) / ht_real, 100 * ho / (ht_real - hm_real), 100 * ho / ht_real,
                           ho / nic_vmina, hmc_real / nic_vmina]) AS recomputed
            FROM ({CLEAN_INDICATORS})))
WHERE reported IS NOT NULL AND isfinite(recomputed) GROUP BY universe, field
"""

AUDIT_PERIODS = f"""
WITH dated AS (SELECT source, month FROM ({OPERATIONAL_ROWS}) UNION ALL SELECT universe, month FROM ({_DATA_ROWS})),
shared AS (SELECT month FROM dated WHERE month IS NOT NULL GROUP BY month
           HAVING count(DISTINCT source) = (SELECT count(DISTINCT source) FROM dated))
SELECT *, if(n_invalid > 0 OR common_months = 0, 'ERROR', 'INFO') AS severity
FROM (SELECT source, count(*) AS n_rows, count(*) - count(month) AS n_invalid,
             CAST(count(DISTINCT month) AS INT) AS n_months, min(month) AS first_month, max(month) AS last_month,
             (SELECT CAST(count(*) AS INT) FROM shared) AS common_months
      FROM dated GROUP BY source)
"""

_RAW_KEYS = " UNION ALL ".join(
    f"SELECT '{source}', count(*) FROM {source} GROUP BY calmonth, tplnr"
    for source in SOURCES
    if source != "ams_calendar"
)

AUDIT_DUPLICATE_KEYS = f"""
SELECT source, CAST(sum(n) AS BIGINT) AS n_rows, count(*) FILTER (n > 1) AS duplicated_keys,
       CAST(sum(if(n > 1, n, 0)) AS BIGINT) AS duplicate_rows, max(n) AS largest_key_rows,
       if(max(n) > 1, 'WARNING', 'INFO') AS severity
FROM (SELECT universe AS source, count(*) AS n FROM ({_DATA_ROWS}) GROUP BY universe, month, asset_id
      UNION ALL {_RAW_KEYS})
GROUP BY source
"""

# Audit findings, excluding the message text.
AUDIT_FINDINGS = f"""
WITH profile AS ({COLUMN_PROFILE}), defects AS ({AUDIT_NUMERIC_CELLS}), periods AS ({AUDIT_PERIODS}),
findings (source, category, field, value, severity) AS (
    SELECT DISTINCT source, 'rows', '', n_rows, 'INFO' FROM profile
    UNION ALL SELECT source, 'nulls', field, n_null, 'WARNING' FROM profile
    UNION ALL SELECT source, 'constant', field, n_distinct, 'INFO' FROM profile WHERE is_constant
    UNION ALL SELECT source, 'near_unique', field, n_distinct, 'INFO' FROM profile WHERE is_near_unique
    UNION ALL SELECT universe, 'coercion', field, n_lost, severity FROM ({COERCION_EVENTS})
    UNION ALL SELECT source, kind[3:], field, n, 'WARNING'
        FROM defects UNPIVOT (n FOR kind IN (n_unparsable, n_infinite, n_negative, n_over_100))
    UNION ALL SELECT source, 'period', '', n_invalid, 'ERROR' FROM periods
    UNION ALL SELECT 'all', 'common_months', '', coalesce(max(common_months), 0),
        if(max(common_months) > 0, 'INFO', 'ERROR') FROM periods
    UNION ALL SELECT source, 'duplicate', '', duplicate_rows, 'WARNING' FROM ({AUDIT_DUPLICATE_KEYS})
    UNION ALL SELECT source, 'missing', '', 1, 'ERROR'
        FROM (SELECT unnest({list(UNIVERSES + SOURCES)}) AS source) ANTI JOIN profile USING (source)
    UNION ALL SELECT 'hierarchy', 'ambiguous', '', count(*), 'ERROR' FROM ({AMBIGUOUS_ASSETS})
    UNION ALL SELECT 'hierarchy', 'uncovered', '', count(*), 'ERROR' FROM ({UNMAPPED_ASSETS}))
SELECT *, if(bool_or(severity = 'ERROR') OVER (), 'audit_only', 'passed') AS run_status
FROM findings WHERE value > 0 OR category IN ('constant', 'common_months')
"""

# Monthly features

NUMERIC_AGGREGATES = """coalesce(sum(value), 0) AS value_sum, avg(value) AS value_mean,
    median(value) AS value_median, min(value) AS value_min, max(value) AS value_max,
    count(value) AS value_count, count(DISTINCT value) AS value_nunique"""


def _build_feature_ctes(
    cells_query: str = LOCATED_CELLS, planned_on: str = "true", built_on: str = "true"
) -> str:
    """Build the CTEs that aggregate located cells into monthly features.

    ``planned_on`` and ``built_on`` are SQL predicates that select the cells used to infer the feature
    plan and to compute the feature values, respectively.
    """
    return f"""
WITH all_cells AS ({cells_query}),
plan_cells AS (SELECT *, {trim_sql("cell")} AS bare FROM all_cells WHERE {planned_on}),
cells AS (SELECT * FROM all_cells WHERE {built_on}),
contents AS (
    SELECT source, field, count(*) AS n, count(DISTINCT cell) AS different,
           count({parse_number_sql("cell")}) AS numbers, count(*) FILTER (bare <> '') AS filled,
           greatest(count(try_strptime(bare, '%Y-%m-%d')) FILTER (length(bare) = 10),
                    count(try_strptime(bare, '%Y%m%d')) FILTER (length(bare) = 8)) AS dates
    FROM plan_cells GROUP BY source, field),
roles AS (
    SELECT source, field, n, coalesce(different, 0) AS different, CASE
        WHEN regexp_matches(replace(field, '_', ''), '^(tplnr|amsmon)$|primarykeyjoin|eventdate|datacriacao|'
            || 'dataevento|dataprevista|dataexecucao|year|month|week|day') THEN 'structural'
        WHEN regexp_matches(replace(field, '_', ''), 'future|posterior|dataconclusao|datarealizacao') THEN 'later'
        WHEN regexp_matches(replace(field, '_', ''), '^(aufnr|qmnum|aufpl|aplzl|vornr|qmart|point|equnr)$|^id|id$')
            THEN 'identifier'
        WHEN numbers >= 0.95 * n THEN 'numeric'
        WHEN n >= 10 AND different > 0.95 * n THEN 'near_unique'
        WHEN different > 20 OR (filled > 0 AND dates >= 0.95 * filled) THEN 'count_only'
        ELSE 'categorical' END AS role
    FROM ({_SOURCE_COLUMNS}) LEFT JOIN contents USING (source, field)),
number_statistics AS (
    SELECT source, field, group_id, month, {NUMERIC_AGGREGATES}
    FROM (SELECT *, {parse_number_sql("cell")} AS value FROM cells) JOIN roles USING (source, field)
    WHERE role = 'numeric' GROUP BY ALL),
text_statistics AS (
    SELECT source, field, group_id, month, count(*) AS n_rows, count(cell) AS value_count,
           count(DISTINCT cell) AS value_nunique
    FROM cells JOIN roles USING (source, field) WHERE role IN ('categorical', 'count_only') AND n > 0 GROUP BY ALL),
shares AS (
    SELECT source, field, category, group_id, month, count(*) FILTER (cell = category) / count(*) AS share
    FROM cells JOIN (SELECT DISTINCT source, field, cell AS category FROM plan_cells JOIN roles USING (source, field)
                     WHERE role = 'categorical' AND cell IS NOT NULL) USING (source, field)
    GROUP BY source, field, category, group_id, month),
observed AS (
    SELECT group_id, month, source || '__' || field || statistic[6:] AS feature, value
    FROM (SELECT source, field, group_id, month, CAST(COLUMNS('value_') AS DOUBLE)
          FROM (FROM number_statistics UNION ALL BY NAME FROM text_statistics))
         UNPIVOT (value FOR statistic IN (COLUMNS('value_')))
    UNION ALL SELECT group_id, month, source || '__' || field || '_prop_' || category, share FROM shares),
names AS (
    SELECT feature FROM observed
    UNION SELECT source || '__' || field || unnest(['_mean', '_median', '_min', '_max', '_sum'])
        FROM roles WHERE role = 'numeric'
    UNION SELECT source || '__' || field || unnest(['_count', '_nunique'])
        FROM roles WHERE role IN ('numeric', 'categorical', 'count_only') AND n > 0
    UNION SELECT source || '__' || field || '_prop_' || cell
        FROM plan_cells JOIN roles USING (source, field) WHERE role = 'categorical' AND cell IS NOT NULL),
features AS (
    SELECT group_id, month, feature, value
    FROM (SELECT *, unnest((SELECT list(feature) FROM names)) AS feature
          FROM (SELECT DISTINCT group_id, month FROM cells))
    LEFT JOIN observed USING (group_id, month, feature))
"""


FEATURE_PLAN = f"""{_build_feature_ctes()}
SELECT source, field, role, if(role IN ('structural', 'later', 'identifier'), NULL, different) AS n_distinct
FROM roles
"""
MONTHLY_NUMERIC = f"{_build_feature_ctes()} SELECT * FROM number_statistics"
MONTHLY_CATEGORICAL = f"{_build_feature_ctes()} SELECT * FROM text_statistics"
MONTHLY_SHARES = f"{_build_feature_ctes()} SELECT * FROM shares"
MONTHLY_FEATURES = f"{_build_feature_ctes()} SELECT * FROM features"

_IS_NEW_MONTH = (
    "month IN (SELECT DISTINCT month FROM all_cells ORDER BY month DESC LIMIT 3)"
)
FROZEN_PLAN_FEATURES = (
    _build_feature_ctes(planned_on=f"NOT {_IS_NEW_MONTH}", built_on=_IS_NEW_MONTH)
    + "SELECT * FROM features"
)

_MAPPED_CELLS = f"""
SELECT source, field, cell, month, mapped_group AS group_id
FROM ({_UNPIVOTED_CELLS}) JOIN ({_VALID_GROUP_MAP}) ON map_key = path WHERE month IS NOT NULL
"""
MAPPED_FEATURES = f"{_build_feature_ctes(_MAPPED_CELLS)} SELECT * FROM features"

DERIVED_FEATURES = f"""
WITH cells AS ({LOCATED_CELLS}),
specs AS (
    SELECT * FROM feature_specs
    JOIN (SELECT source, list(field) AS known FROM ({_SOURCE_COLUMNS}) WHERE data_type = 'string' GROUP BY source)
      ON source = source_name
    WHERE {trim_sql("spec_name")} <> '' AND len(field_names) > 0 AND list_count(field_names) = len(field_names)
      AND list_has_all(known, field_names)
      AND (row_transform IN ('sum', 'mean') OR row_transform = 'difference' AND len(field_names) = 2)
      AND coalesce(aggregation, 'sum') IN ('sum', 'mean', 'median', 'min', 'max', 'count', 'nunique')),
row_results AS (
    SELECT spec_id, aggregation, group_id, month, CASE row_transform WHEN 'sum' THEN coalesce(sum(x), 0)
        WHEN 'mean' THEN avg(x) ELSE max(x) FILTER (place = 1) - max(x) FILTER (place = 2) END AS value
    FROM (SELECT *, unnest(field_names) AS field, generate_subscripts(field_names, 1) AS place FROM specs)
    JOIN (SELECT *, {parse_number_sql("cell")} AS x FROM cells) USING (source, field)
    GROUP BY spec_id, aggregation, row_transform, group_id, month, row_no)
SELECT spec_id, feature, group_id, month, CASE aggregation WHEN 'mean' THEN value_mean
    WHEN 'median' THEN value_median WHEN 'min' THEN value_min WHEN 'max' THEN value_max
    WHEN 'count' THEN value_count WHEN 'nunique' THEN value_nunique ELSE value_sum END AS value
FROM (SELECT spec_id, spec_name AS feature,
             unnest((SELECT list(DISTINCT struct_pack(group_id, month)) FROM cells), recursive := true) FROM specs)
LEFT JOIN (SELECT spec_id, aggregation, group_id, month, {NUMERIC_AGGREGATES} FROM row_results GROUP BY ALL)
    USING (spec_id, group_id, month)
"""

OVERDUE_PRESSURE = f"""
SELECT group_id, month, 'overdue_pressure' AS feature, count(*) AS n_rows, count(result) AS n_values,
       coalesce(sum(result), 0) AS value
FROM (SELECT group_id, month, {parse_number_sql("dias_para_venc_new")} AS due,
             {parse_number_sql("imaindi37")} * ln(1 + (abs(due) - due) / 2) / nullif({parse_number_sql("imaindi381")}, 0) AS result
      FROM ({_LOCATION_QUERIES["backlog_orders"]}) WHERE group_id IS NOT NULL AND month IS NOT NULL)
GROUP BY group_id, month
"""

SOURCE_COVERAGE = f"""
WITH all_rows AS ({OPERATIONAL_ROWS}), wanted AS (SELECT DISTINCT group_id, month FROM ({INDICATOR_PANEL})),
located AS (SELECT * FROM all_rows WHERE group_id IS NOT NULL AND month IS NOT NULL),
counts AS (
    SELECT s.source, (SELECT count(*) FROM all_rows r WHERE r.source = s.source) AS rows_in,
           count(l.month) AS rows_valid, count(DISTINCT l.month) AS months_seen,
           count(DISTINCT l.group_id || l.month) AS source_keys, count(DISTINCT w.group_id || w.month) AS shared,
           (SELECT count(*) FROM wanted) AS n_wanted, (SELECT count(DISTINCT month) FROM located) AS n_months
    FROM (SELECT unnest({list(SOURCES)}) AS source) s LEFT JOIN located l ON l.source = s.source
    LEFT JOIN wanted w ON w.group_id = l.group_id AND w.month = l.month GROUP BY s.source)
SELECT source, rows_in, rows_valid, rows_in - rows_valid AS rows_lost,
       if(rows_in > 0, rows_valid / rows_in, 0) AS valid_rate, CAST(months_seen AS INT) AS months_seen,
       CAST(n_months - months_seen AS INT) AS months_missing, source_keys,
       if(n_wanted > 0, source_keys - shared, 0) AS keys_only_source, n_wanted - shared AS keys_only_indicators,
       if(n_wanted > 0, 100 * shared / n_wanted, 0) AS coverage_pct
FROM counts
"""

# Predictors

LAG_FEATURES = f"""
SELECT group_id, month, feature, {", ".join(f"lag(value, {k}) OVER history AS lag_{k}" for k in _LAGS)}
FROM ({MONTHLY_FEATURES}) WINDOW history AS (PARTITION BY group_id, feature ORDER BY month)
"""

CALENDAR_LAG_FEATURES = f"""
WITH monthly AS ({MONTHLY_FEATURES})
SELECT group_id, a.month, feature,
       {", ".join(f"max(b.value) FILTER (a.month = b.month + INTERVAL {k} MONTH) AS lag_{k}" for k in _LAGS)}
FROM monthly a JOIN monthly b USING (group_id, feature) GROUP BY group_id, a.month, feature
"""

PREDICTOR_VALUES = f"""
SELECT group_id, month, feature, feature || '_' || suffix AS predictor, CAST(suffix[5:] AS INT) AS lag, value
FROM ({LAG_FEATURES}) UNPIVOT INCLUDE NULLS (value FOR suffix IN (COLUMNS('lag_')))
"""

_PREDICTOR_METADATA = f"""
WITH counted AS (SELECT predictor, feature, lag, count(value) AS valid_count FROM ({PREDICTOR_VALUES}) GROUP BY ALL),
traced AS (SELECT *, feature[length(source || field) + 4:] AS suffix
           FROM counted JOIN ({_SOURCE_COLUMNS}) ON starts_with(feature, source || '__' || field || '_')),
entries AS (FROM field_dictionary QUALIFY entry_id = max(entry_id) OVER (PARTITION BY source_name, field_name))
SELECT predictor, feature, lag, source, field, split_part(suffix, '_', 1) AS statistic,
       if(statistic = 'prop', suffix[6:], NULL) AS category, valid_count,
       coalesce(nullif(lower({trim_sql("e.leakage_risk")}), ''), 'baixo') AS leakage_risk,
       coalesce(nullif(lower({trim_sql("e.semantic_status")}), ''), 'nao_confirmado') AS semantic_status,
       lower({trim_sql("e.availability")}) AS availability
FROM traced LEFT JOIN entries e ON source_name = source AND field_name = field
WHERE suffix IN ('sum', 'mean', 'median', 'min', 'max', 'count', 'nunique') OR starts_with(suffix, 'prop_')
"""

FEATURE_LINEAGE = f"SELECT * EXCLUDE (availability) FROM ({_PREDICTOR_METADATA})"

LEAKAGE_SCREEN = f"""
SELECT predictor, source, field, CASE
    WHEN contains(name, 'META') THEN 'target'
    WHEN regexp_matches(name, '^UF|UTILIZACAO') THEN 'utilisation'
    WHEN regexp_matches(name, 'DFREAL|MTBFREAL|MTBSREAL|MTTR|NICVMINA|TARGET|RESPONSE|RESPOSTA') THEN 'response'
    WHEN regexp_matches(name, 'FUTURE|POSTERIOR|LEAK|VAZAMENTO|DATACONCLUSAO|DATAREALIZACAO') THEN 'later_name'
    WHEN leakage_risk IN ('alto', 'confirmado', 'true', 'sim', 'leakage') THEN 'risk'
    WHEN availability IN ('posterior', 'futuro', 'depois', 'after') THEN 'later_available' END AS reason,
    reason IS NULL AS eligible
FROM (SELECT *, {_normalize_name_sql("predictor")} AS name FROM ({_PREDICTOR_METADATA}))
"""

_ALIGNED_PANEL = f"""
SELECT asset_id, month, group_id, {RESPONSE_COLUMNS} FROM ({INDICATOR_PANEL})
WHERE month >= (SELECT min(month) + INTERVAL 6 MONTH FROM ({LOCATED_ROWS}))
"""

_DRIVER_LAGS = ", ".join(
    f"lag(avg(value) FILTER (source = '{source}'), {k}) OVER history AS {source}__{field}_mean_lag_{k}"
    for source, field in DRIVER_FIELDS.items()
    for k in _LAGS
)

DRIVER_PANEL = f"""
SELECT * FROM ({_ALIGNED_PANEL})
LEFT JOIN (SELECT group_id, month, {_DRIVER_LAGS}
           FROM (SELECT *, {parse_number_sql("driver_cell")} AS value FROM ({LOCATED_ROWS}))
           GROUP BY group_id, month WINDOW history AS (PARTITION BY group_id ORDER BY month))
    USING (group_id, month)
"""

ANALYTIC_BASE = f"""
WITH predictors AS ({PREDICTOR_VALUES})
SELECT asset_id, month, group_id, {RESPONSE_COLUMNS},
       (SELECT CAST(count(DISTINCT predictor) AS INT) FROM predictors) AS n_predictors,
       CAST(count(value) AS INT) AS n_observed, sum(value) AS predictor_sum
FROM ({_ALIGNED_PANEL}) LEFT JOIN predictors USING (group_id, month)
GROUP BY asset_id, month, group_id, {RESPONSE_COLUMNS}
"""

# Training data

_SPLIT = "if(dense_rank() OVER (PARTITION BY response ORDER BY label_month DESC) <= 3, 'holdout', 'train')"

_WIDE_TRAINING_CTES = f"""
WITH predictors AS ({PREDICTOR_VALUES}),
labelled AS (SELECT response, asset_id, month, group_id, label_month
             FROM ({_ALIGNED_PANEL}) JOIN ({NEXT_MONTH_LABELS}) USING (asset_id, month)),
observations AS (FROM labelled JOIN predictors USING (group_id, month) WHERE value IS NOT NULL),
decisions AS (
    SELECT response, predictor, coalesce(n, 0) AS n_observed, CASE
        WHEN contains(name, 'META') THEN 'target'
        WHEN regexp_matches(name, '^UF|UTILIZACAO') THEN 'utilisation'
        WHEN regexp_matches(name, 'DFREAL|MTBFREAL|MTBSREAL|MTTR|NICVMINA') THEN 'response'
        WHEN n IS NULL THEN 'never_observed' ELSE 'kept' END AS decision
    FROM (SELECT predictor, {_normalize_name_sql("predictor")} AS name, unnest({list(RESPONSES)}) AS response
          FROM (SELECT DISTINCT predictor FROM predictors))
    LEFT JOIN (SELECT response, predictor, count(*) AS n FROM observations GROUP BY ALL) USING (response, predictor)),
usable AS (SELECT response, predictor, count(*) OVER (PARTITION BY response) AS n_predictors
           FROM decisions WHERE decision = 'kept'),
covered AS (
    SELECT response, asset_id, month, {_SPLIT} AS split FROM observations JOIN usable USING (response, predictor)
    GROUP BY response, asset_id, month, label_month HAVING 2 * count(*) >= max(n_predictors))
"""

SELECT_PREDICTORS = f"{_WIDE_TRAINING_CTES} SELECT * FROM decisions"

ROW_COVERAGE_AUDIT = f"""{_WIDE_TRAINING_CTES}
SELECT response, (SELECT CAST(count(*) AS INT) FROM usable u WHERE u.response = r.response) AS n_predictors,
       count(month) AS labelled_rows, count(month) - count(split) AS dropped_rows,
       list_sort(list_distinct(list(if(split IS NULL, month, NULL)))) AS dropped_months,
       list_sort(list_distinct(list(if(split IS NULL, label_month, NULL)))) AS dropped_label_months,
       count(*) FILTER (split = 'train') AS train_rows, count(*) FILTER (split = 'holdout') AS holdout_rows,
       CAST(count(DISTINCT label_month) FILTER (split = 'train') AS INT) AS train_months,
       if(train_months >= 3 AND train_rows >= 30 AND holdout_rows >= 10, 'ok', 'insufficient') AS status
FROM (SELECT unnest({list(RESPONSES)}) AS response) r
LEFT JOIN labelled USING (response) LEFT JOIN covered USING (response, asset_id, month) GROUP BY response
"""

COLUMN_COVERAGE_FILTER = f"""{_WIDE_TRAINING_CTES}
SELECT response, predictor, count(*) AS train_rows, count(value) AS n_observed,
       n_observed / train_rows AS coverage, coverage >= 0.5 AS kept
FROM covered JOIN labelled USING (response, asset_id, month) JOIN predictors USING (group_id, month)
JOIN usable USING (response, predictor) WHERE split = 'train' GROUP BY response, predictor
"""

_COMPACT_TRAINING_CTES = f"""
WITH predictors AS (FROM ({DRIVER_PANEL}) UNPIVOT INCLUDE NULLS (value FOR predictor IN (COLUMNS('_lag_')))),
covered AS (
    SELECT response, asset_id, month, group_id, label_month, current_value, label, n_observed, {_SPLIT} AS split
    FROM (SELECT asset_id, month, group_id, CAST(count(value) AS INT) AS n_observed FROM predictors GROUP BY ALL)
    JOIN ({NEXT_MONTH_LABELS}) USING (asset_id, month) WHERE n_observed >= 18),
training AS (
    FROM covered WHERE response IN (
        SELECT response FROM covered GROUP BY response
        HAVING count(DISTINCT label_month) FILTER (split = 'train') >= 3
           AND count(*) FILTER (split = 'train') >= 30 AND count(*) FILTER (split = 'holdout') >= 10))
"""

TRAINING_SET = f"{_COMPACT_TRAINING_CTES} SELECT * FROM training"

WALK_FORWARD_FOLDS = f"""{_COMPACT_TRAINING_CTES},
label_months AS (
    SELECT response, label_month, count(*) AS n, row_number() OVER history - 1 AS place,
           sum(count(*)) OVER history - count(*) AS rows_before, lag(label_month) OVER history AS month_before
    FROM training WHERE split = 'train' GROUP BY response, label_month
    WINDOW history AS (PARTITION BY response ORDER BY label_month)),
blocks AS (SELECT *, ntile(3) OVER (PARTITION BY response ORDER BY place) AS block FROM label_months WHERE place > 0)
SELECT response, CAST(row_number() OVER (PARTITION BY response ORDER BY block) - 1 AS INT) AS fold,
       CAST(min(rows_before) AS BIGINT) AS train_rows, CAST(sum(n) AS BIGINT) AS test_rows,
       min(month_before) AS last_train_month, list(label_month ORDER BY label_month) AS test_months
FROM blocks WHERE place >= 3 GROUP BY response, block
"""

HOLDOUT_OVERLAP_CHECK = f"""{_COMPACT_TRAINING_CTES},
schemes AS (
    SELECT response, 'by_month' AS scheme, month, group_id || month AS place, split = 'holdout' AS held FROM training
    UNION ALL SELECT response, 'by_asset', month, group_id || month,
        row_number() OVER (PARTITION BY response, asset_id ORDER BY month DESC) <= 3 FROM training)
SELECT response, scheme, count(*) FILTER (NOT held) AS train_rows, count(*) FILTER (held) AS holdout_rows,
       CAST(count(DISTINCT (month, held)) - count(DISTINCT month) AS INT) AS shared_months,
       count(DISTINCT (place, held)) - count(DISTINCT place) AS shared_group_months,
       shared_months + shared_group_months = 0 AS out_of_sample
FROM schemes GROUP BY response, scheme
"""

IMPUTE_AND_STANDARDIZE = f"""{_COMPACT_TRAINING_CTES},
filled AS (
    SELECT *, coalesce(value, middle) AS x
    FROM (SELECT *, coalesce(median(if(split = 'train', value, NULL)) OVER own, 0) AS middle
          FROM training JOIN predictors USING (asset_id, month) WINDOW own AS (PARTITION BY response, predictor)))
SELECT response, predictor, count(*) FILTER (split = 'train' AND value IS NULL) AS n_imputed, middle AS median,
       avg(x) FILTER (split = 'train') AS center,
       if(count(DISTINCT x) FILTER (split = 'train') > 1, stddev_pop(x) FILTER (split = 'train'), 1) AS scale,
       (min(x) FILTER (split = 'holdout') - center) / scale AS holdout_min,
       (max(x) FILTER (split = 'holdout') - center) / scale AS holdout_max
FROM filled GROUP BY response, predictor, middle
"""

PERSISTENCE_BASELINE = f"""{_COMPACT_TRAINING_CTES}
SELECT response, 'baseline_t1' AS model, asset_id, label_month, group_id, label AS actual,
       current_value AS predicted, current_value - label AS error, abs(current_value - label) AS abs_error,
       100 * (current_value - label) / nullif(label, 0) AS pct_error
FROM training WHERE split = 'holdout'
"""

# Reports

ACTUAL_VS_TARGET = f"""
WITH sides AS (
    SELECT row_id, upper(split_part(field, '_', 1)) AS indicator, asset_id, month,
           max(value) FILTER (NOT ends_with(field, '_meta')) AS actual,
           max(value) FILTER (ends_with(field, '_meta')) AS target
    FROM ({_MEASURE_CELLS}) WHERE field NOT IN ('ho', 'hac', 'mps', 'mpns') GROUP BY ALL)
SELECT row_id, indicator,
       CASE WHEN indicator IN ('DF', 'UF', 'RO') THEN '%' WHEN indicator = 'NIC' THEN 'Quantidade'
            ELSE 'Horas' END AS unit,
       asset_id, month, group_id, actual, target, actual - target AS gap,
       100 * (actual - target) / nullif(target, 0) AS gap_pct, 100 * actual / nullif(target, 0) AS attainment_pct,
       CASE WHEN actual IS NULL OR target IS NULL THEN 'INDETERMINADO' WHEN indicator = 'HT' THEN 'APURADO'
            WHEN if(indicator IN ('DF', 'UF', 'RO', 'MTBF', 'MTBS'), actual >= target, actual <= target)
            THEN 'ATINGIDO' ELSE 'NAO_ATINGIDO' END AS status
FROM sides LEFT JOIN ({MAJORITY_GROUP}) USING (asset_id)
"""

ATTAINMENT_SUMMARY = f"""
SELECT indicator, unit, count(*) AS n_rows, count(*) FILTER (status = 'ATINGIDO') AS n_met,
       count(*) FILTER (status = 'NAO_ATINGIDO') AS n_missed, avg(actual) AS mean_actual,
       avg(target) AS mean_target, avg(attainment_pct) AS mean_attainment_pct
FROM ({ACTUAL_VS_TARGET}) GROUP BY indicator, unit
"""
