"""Build lagged predictors from the monthly features, track their lineage, and join them to the indicators.

Predictors are defined per group-month, not per asset. They are stored in one array per group-month and joined
to the assets last, so thousands of predictors need only one window and are never duplicated per asset.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial, reduce
from itertools import groupby
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulcast.functions.cells import normalize_name, trim_to_null, parse_month_column
from haulcast.functions.matrices import count_non_null
from haulcast.functions.statistics import constant_array
from haulcast.operators.features import (
    FEATURE_ROLES,
    GROUP_MONTH,
    OVERDUE_PRESSURE,
    PLAN_SCHEMA,
    Feature,
    FeatureTable,
    FieldPlan,
    Formula,
    validate_specs,
    build_features,
    build_user_features,
    compute_groups_and_drivers,
    plan_features,
    list_planned_features,
)
from haulcast.operators.hierarchy import (
    count_asset_group_rows,
    select_majority_groups,
    find_ambiguous_assets,
    find_unmatched_assets,
    join_indicator_groups,
    assign_groups_by_map,
    assign_groups_by_path,
    look_up_keys,
    get_valid_mappings,
)
from haulcast.operators.indicators import clean_sheet_rows, get_latest_versions
from haulcast.session import (
    ensure_checkpoint_dir,
    run_concurrently,
    create_lookup_table,
)
from haulcast.settings import (
    MEASURES,
    RESPONSES,
    SOURCES,
    DataValidationError,
    Settings,
)

# Keywords in a predictor name that indicate leakage of a response or of future information.
RESPONSE_KEYWORDS = ("DFREAL", "MTBFREAL", "MTBSREAL", "MTTR", "NICVMINA")
LABEL_KEYWORDS = ("TARGET", "RESPONSE", "RESPOSTA")
FUTURE_KEYWORDS = (
    "FUTURE",
    "POSTERIOR",
    "LEAK",
    "VAZAMENTO",
    "DATACONCLUSAO",
    "DATAREALIZACAO",
)

# Field dictionary values that flag a field as a leakage risk or as unavailable at prediction time.
LEAKAGE_RISK_VALUES = ("alto", "confirmado", "true", "sim", "leakage")
FUTURE_AVAILABILITY_VALUES = ("posterior", "futuro", "depois", "after")

# Above this many contiguous runs, predictors are selected by index instead of sliced, to keep generated code small.
MAX_RUNS = 64


class Panel(NamedTuple):
    """The modelling table, stored as two DataFrames that join on `group_id` and `month`.

    `rows` holds the responses of every asset-month from `first_month` on. `vectors` holds the `values` of all
    lagged `features` for every group-month. Both grow with the fleet, but Spark underestimates their size and
    would broadcast them, so their joins use a merge hint. Adaptive execution handles skewed groups in those joins.
    """

    rows: DataFrame
    vectors: DataFrame
    features: list[Feature]
    first_month: date | None


# Lags


def add_lags(
    table: FeatureTable, max_lag: int, by_calendar: bool = False
) -> FeatureTable:
    """Append the vectors of the group's previous `max_lag` months to each group-month's vector.

    By default, lags are row-based and skip missing months; with `by_calendar`, missing months yield nulls.
    A group has one row per month, so the number of months bounds the size of each window partition.
    """
    if max_lag < 0:
        raise ValueError(f"max_lag must not be negative, got {max_lag}")
    # Skip short names such as `ho`, which would match substrings of unrelated fields.
    indicator_names = [
        measure.replace("_", "") for measure in MEASURES if len(measure) >= 4
    ]
    for source, field in {
        (feature.source, feature.field) for feature in table.features
    }:
        if any(name in field.replace("_", "").lower() for name in indicator_names):
            raise DataValidationError(
                f"{field} is an indicator or its target and must not become a predictor",
                source=source,
                remedy="drop the column from the export or list it in Settings.later_fields",
            )

    group_window = Window.partitionBy("group_id").orderBy(
        F.year("month") * 12 + F.month("month")
    )
    lags = range(1, max_lag + 1)
    if by_calendar:
        lagged_vectors = [
            F.first("values").over(group_window.rangeBetween(-lag, -lag))
            for lag in lags
        ]
    else:
        lagged_vectors = [F.lag("values", lag).over(group_window) for lag in lags]
    null_vector = F.array_repeat(F.lit(None).cast("double"), len(table.features))
    values = F.concat(
        "values", *[F.coalesce(vector, null_vector) for vector in lagged_vectors]
    )
    features = [
        feature._replace(lag=lag)
        for lag in range(max_lag + 1)
        for feature in table.features
    ]
    return FeatureTable(
        table.vectors.select(*GROUP_MONTH, values.alias("values")), features
    )


def lag_features(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    by_calendar: bool = False,
) -> DataFrame:
    """Return every monthly feature with its previous values in the group, one column per lag."""
    ensure_checkpoint_dir(spark)
    tables = {
        source: spark.read.parquet(f"{data_dir}/{source}.parquet") for source in SOURCES
    }
    grouped_tables = assign_groups_by_path(tables)
    monthly = build_features(grouped_tables, plan_features(grouped_tables, settings))
    lagged = add_lags(monthly, settings.max_lag, by_calendar)

    width = len(monthly.features)
    names = constant_array(
        [feature.name for feature in monthly.features], "string"
    ).alias("feature")
    lags = [
        F.slice("values", lag * width + 1, width).alias(f"lag_{lag}")
        for lag in range(settings.max_lag + 1)
    ]
    return lagged.vectors.select(*GROUP_MONTH, F.inline(F.arrays_zip(names, *lags)))


def calendar_lag_features(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Like `lag_features`, but lag k is exactly k calendar months earlier, and null if that month is missing."""
    return lag_features(spark, data_dir, settings, by_calendar=True)


# Lineage and leakage


def build_predictor_catalog(
    spark: SparkSession, features: Sequence[Feature]
) -> DataFrame:
    """Return one row per predictor with its lineage and its `position` in the vectors."""
    return create_lookup_table(
        spark,
        [
            (position, feature.predictor, *feature)
            for position, feature in enumerate(features)
        ],
        "position int, predictor string, feature string, source string, field string, statistic string, "
        "category string, declared_status string, lag int, row_transform string",
    )


def rejection_by_name(predictor: Column) -> Column:
    """Return the rejection reason if the name denotes a planning target, utilisation or response, else null."""
    key = normalize_name(F.upper(predictor))
    return (
        F.when(key.contains("META"), "target")
        .when(key.rlike("^UF|UTILIZACAO"), "utilisation")
        .when(key.rlike("|".join(RESPONSE_KEYWORDS)), "response")
    )


def _detect_leakage_by_name(name: Column) -> Column:
    key = normalize_name(F.upper(name))
    reason = F.when(key.rlike("|".join(LABEL_KEYWORDS)), "response").when(
        key.rlike("|".join(FUTURE_KEYWORDS)), "later_name"
    )
    return F.coalesce(rejection_by_name(name), reason)


def get_lineage_rejection_reason(name_check: Callable[[Column], Column]) -> Column:
    """Return the first non-null result of `name_check` for a catalog row.

    The name of a user-defined feature may not reflect its input fields, so those are checked too.
    """
    fields = F.when(
        F.col("row_transform").isNotNull(), F.split("field", ",")
    ).otherwise(F.array())
    return F.get(
        F.array_compact(
            F.transform(F.array_prepend(fields, F.col("predictor")), name_check)
        ),
        0,
    )


def screen_predictors(catalog: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add the field dictionary metadata and the leakage `reason`, if any, to each predictor."""
    metadata_cols = ["semantic_status", "leakage_risk", "availability"]
    latest_entries = dictionary.groupBy(
        F.col("source_name").alias("source"), F.col("field_name").alias("field")
    ).agg(
        *[
            F.lower(trim_to_null(F.max_by(column, "entry_id"))).alias(column)
            for column in metadata_cols
        ]
    )
    has_leakage_risk = F.col("leakage_risk").isin(*LEAKAGE_RISK_VALUES)
    is_future = F.col("availability").isin(*FUTURE_AVAILABILITY_VALUES)
    # A derived feature inherits the metadata of its highest-risk input field.
    risk_level = F.when(has_leakage_risk, 2).when(is_future, 1).otherwise(0)
    predictor_metadata = (
        catalog.select(
            "position", "source", F.explode(F.split("field", ",")).alias("field")
        )
        .join(latest_entries, ["source", "field"])
        .groupBy("position")
        .agg(
            *[
                F.max_by(column, F.struct(risk_level, "field")).alias(column)
                for column in metadata_cols
            ]
        )
    )
    reason = F.coalesce(
        get_lineage_rejection_reason(_detect_leakage_by_name),
        F.when(has_leakage_risk, "risk").when(is_future, "later_available"),
    )
    return (
        catalog.join(predictor_metadata, "position", "left")
        .withColumn("reason", reason)
        .withColumn("eligible", F.col("reason").isNull())
        .withColumn("leakage_risk", F.coalesce("leakage_risk", F.lit("baixo")))
        .withColumn(
            "semantic_status",
            F.coalesce("declared_status", "semantic_status", F.lit("nao_confirmado")),
        )
        .drop("declared_status")
    )


def count_observations(catalog: DataFrame, vectors: DataFrame) -> DataFrame:
    """Add `valid_count` to the catalog: the number of group-months in which each predictor is non-null."""
    return catalog.join(
        count_non_null(vectors.withColumn("valid_count", F.lit(1)), ["valid_count"]),
        "position",
    )


def feature_lineage(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return each predictor's source field, non-null count, leakage risk and semantic status."""
    ensure_checkpoint_dir(spark)
    tables = {
        source: spark.read.parquet(f"{data_dir}/{source}.parquet") for source in SOURCES
    }
    dictionary = spark.read.parquet(f"{data_dir}/field_dictionary.parquet")
    grouped_tables = assign_groups_by_path(tables)
    lagged = add_lags(
        build_features(grouped_tables, plan_features(grouped_tables, settings)),
        settings.max_lag,
    )

    screened = screen_predictors(
        build_predictor_catalog(spark, lagged.features), dictionary
    )
    return count_observations(screened, lagged.vectors).select(
        "predictor",
        "feature",
        "lag",
        "source",
        "field",
        "statistic",
        "category",
        "valid_count",
        "leakage_risk",
        "semantic_status",
    )


def leakage_screen(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Flag predictors that could leak future data or the label. Needs only the feature plan, not the values."""
    tables = {
        source: spark.read.parquet(f"{data_dir}/{source}.parquet") for source in SOURCES
    }
    dictionary = spark.read.parquet(f"{data_dir}/field_dictionary.parquet")
    features = list_planned_features(
        plan_features(assign_groups_by_path(tables), settings)
    )
    lagged = [
        feature._replace(lag=lag)
        for feature in features
        for lag in range(settings.max_lag + 1)
    ]

    screened = screen_predictors(build_predictor_catalog(spark, lagged), dictionary)
    return screened.select("predictor", "source", "field", "reason", "eligible")


# Coverage


def count_group_months(grouped_tables: dict[str, DataFrame]) -> DataFrame:
    """Return the row `count` per `source`, group and month."""
    source_dfs = [
        df.select(*GROUP_MONTH, F.lit(source).alias("source"))
        for source, df in grouped_tables.items()
    ]
    return (
        reduce(DataFrame.unionByName, source_dfs)
        .groupBy("source", *GROUP_MONTH)
        .count()
    )


def compute_source_coverage(
    tables: dict[str, DataFrame],
    grouped_tables: dict[str, DataFrame],
    indicators: DataFrame,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Report, per source, the rows with no group-month and the overlap of its keys with the indicators.

    Pass the result of `count_group_months(grouped_tables)` as `counts` to avoid an extra scan.
    """
    counts = count_group_months(grouped_tables) if counts is None else counts
    count_exprs = {
        name: F.when(F.col("source") == name, F.col("count")).otherwise(0)
        for name in [*grouped_tables, "indicators"]
    }
    # One row per group-month, with one count per source and one for the indicators.
    pivoted_counts = (
        counts.unionByName(count_group_months({"indicators": indicators}))
        .groupBy(GROUP_MONTH)
        .agg(*[F.sum(n_rows).alias(source) for source, n_rows in count_exprs.items()])
    )
    in_source = F.col("n_rows") > 0
    in_indicators = F.col("indicators") > 0
    match_stats = (
        pivoted_counts.withColumn(
            "in_any", sum(F.col(source) for source in grouped_tables) > 0
        )
        .unpivot(
            ["month", "indicators", "in_any"], list(grouped_tables), "source", "n_rows"
        )
        .groupBy("source")
        .agg(
            F.sum("n_rows").alias("rows_valid"),
            F.size(F.collect_set(F.when(in_source, F.col("month")))).alias(
                "months_seen"
            ),
            F.size(F.collect_set(F.when(F.col("in_any"), F.col("month")))).alias(
                "all_months"
            ),
            F.count_if(in_source).alias("source_keys"),
            F.count_if(in_indicators).alias("indicator_keys"),
            F.count_if(in_source & in_indicators).alias("shared_keys"),
        )
    )
    input_counts = [
        table.agg(F.lit(source).alias("source"), F.count("*").alias("rows_in"))
        for source, table in tables.items()
    ]
    shared_keys = F.col("shared_keys")
    indicator_keys = F.col("indicator_keys")
    return (
        reduce(DataFrame.unionByName, input_counts)
        .join(match_stats, "source", "left")
        .fillna(0)
        .select(
            "source",
            "rows_in",
            "rows_valid",
            (F.col("rows_in") - F.col("rows_valid")).alias("rows_lost"),
            F.zeroifnull(F.try_divide("rows_valid", "rows_in")).alias("valid_rate"),
            "months_seen",
            (F.col("all_months") - F.col("months_seen")).alias("months_missing"),
            "source_keys",
            F.when(indicator_keys > 0, F.col("source_keys") - shared_keys)
            .otherwise(0)
            .alias("keys_only_source"),
            (indicator_keys - shared_keys).alias("keys_only_indicators"),
            F.zeroifnull(F.try_divide(100 * shared_keys, indicator_keys)).alias(
                "coverage_pct"
            ),
        )
    )


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's dropped rows and its coverage of the indicators' group-months."""
    cleaned = clean_sheet_rows(
        spark.read.parquet(f"{data_dir}/fleet_indicators.parquet")
    )
    tables = {
        source: spark.read.parquet(f"{data_dir}/{source}.parquet") for source in SOURCES
    }
    indicators = join_indicator_groups(
        cleaned, select_majority_groups(count_asset_group_rows(tables))
    )
    return compute_source_coverage(tables, assign_groups_by_path(tables), indicators)


# Panels


def align_panel(indicators: DataFrame, monthly: FeatureTable, max_lag: int) -> Panel:
    """Lag the features, and drop the first months, in which no group can have a full set of lags."""
    lagged = add_lags(monthly, max_lag)
    rows = indicators.select("asset_id", "month", "group_id", *RESPONSES)
    vectors, rows = run_concurrently(
        rows.sparkSession, [lagged.vectors.checkpoint, rows.checkpoint]
    )
    first_month = vectors.agg(F.add_months(F.min("month"), max_lag)).first()[0]
    return Panel(
        rows.filter(F.col("month") >= F.lit(first_month)),
        vectors,
        lagged.features,
        first_month,
    )


def latest_rows(rows: DataFrame) -> DataFrame:
    """Return each asset's latest `month` and its group in that month."""
    return rows.groupBy("asset_id").agg(
        F.max_by("group_id", "month").alias("group_id"), F.max("month").alias("month")
    )


def prune_panel(panel: Panel, catalog: DataFrame) -> Panel:
    """Restrict the panel to the predictors listed in a filtered catalog."""
    positions = catalog.agg(F.sort_array(F.collect_set("position"))).first()[0]
    # Predictors are dropped per field, so the rest usually form a few contiguous runs that can be sliced.
    runs = [
        [position for _, position in run]
        for _, run in groupby(enumerate(positions), lambda pair: pair[1] - pair[0])
    ]
    if 0 < len(runs) <= MAX_RUNS:
        values = F.concat(*[F.slice("values", run[0] + 1, len(run)) for run in runs])
    else:
        values = F.transform(
            constant_array(positions, "int"), lambda position: F.get("values", position)
        )
    return panel._replace(
        vectors=panel.vectors.withColumn("values", values),
        features=[panel.features[position] for position in positions],
    )


def compact_panel(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> Panel:
    """Build a panel of the indicators and the lagged monthly means of the five driver fields."""
    ensure_checkpoint_dir(spark)
    cleaned = clean_sheet_rows(
        spark.read.parquet(f"{data_dir}/fleet_indicators.parquet")
    )
    tables = {
        source: spark.read.parquet(f"{data_dir}/{source}.parquet") for source in SOURCES
    }
    groups, drivers = compute_groups_and_drivers(tables)
    return align_panel(
        join_indicator_groups(cleaned, groups), drivers, settings.max_lag
    )


def wide_panel(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> Panel:
    """Build a panel of the indicators and the lags of every feature in the feature plan."""
    ensure_checkpoint_dir(spark)
    cleaned = clean_sheet_rows(
        spark.read.parquet(f"{data_dir}/fleet_indicators.parquet")
    )
    tables = {
        source: spark.read.parquet(f"{data_dir}/{source}.parquet") for source in SOURCES
    }
    indicators = join_indicator_groups(
        cleaned, select_majority_groups(count_asset_group_rows(tables))
    )
    grouped_tables = assign_groups_by_path(tables)
    return align_panel(
        indicators,
        build_features(grouped_tables, plan_features(grouped_tables, settings)),
        settings.max_lag,
    )


def driver_panel(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return the compact modelling table: one row per asset-month, one named column per lagged driver mean."""
    panel = compact_panel(spark, data_dir, settings)
    sorted_features = sorted(
        enumerate(panel.features), key=lambda entry: SOURCES.index(entry[1].source)
    )
    predictors = [
        F.get("values", position).alias(feature.predictor)
        for position, feature in sorted_features
    ]
    return panel.rows.join(panel.vectors.hint("merge"), GROUP_MONTH, "left").select(
        *panel.rows.columns, *predictors
    )


def _unpivot_predictors(panel: Panel) -> DataFrame:
    """Unpivot the vectors to one row per group-month and predictor.

    User-defined predictors end up in separate files, so queries on them can skip all other files.
    """
    names = constant_array([feature.predictor for feature in panel.features], "string")
    user_positions = [
        position
        for position, feature in enumerate(panel.features)
        if feature.row_transform
    ]
    long_df = panel.vectors.select(
        *GROUP_MONTH, F.posexplode("values").alias("position", "value")
    )
    if user_positions:
        user_df = panel.vectors.withColumn(
            "position", F.explode(constant_array(user_positions, "int"))
        )
        user_df = user_df.select(
            *GROUP_MONTH, "position", F.get("values", "position").alias("value")
        )
        is_user_defined = constant_array(
            [bool(feature.row_transform) for feature in panel.features], "boolean"
        )
        # Rebalance into separate partitions, or Spark would write these rows in the same tasks as the automatic ones.
        long_df = long_df.filter(~F.get(is_user_defined, "position")).unionByName(
            user_df.hint("rebalance")
        )
    return long_df.select(
        *GROUP_MONTH, F.get(names, "position").alias("predictor"), "value"
    )


def write_analytic_base(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    settings: Settings,
    plan: list[FieldPlan] | None = None,
    specs: DataFrame | None = None,
    formulas: Sequence[Formula] = (),
    groups_dir: str | None = None,
) -> Panel:
    """Build the wide panel from the raw tables, and write it with its lineage and data quality reports.

    The base is stored as `analytic_base/asset_months` and `analytic_base/predictors`. The latter has one row
    per group, month and predictor name, and joins the former on group and month. Pass the `plan` of an earlier
    run to reproduce its predictors; otherwise a new plan is computed.

    User-defined features from `specs` and `formulas` are appended to the automatic ones. If `specs` is omitted
    and `settings.use_feature_specs` is set, they are read from `data_dir`. A spec whose name collides with
    another feature is suffixed with its id.

    `groups_dir` overrides `data_dir` as the location of the group map. With `settings.use_own_groups` it is the
    output directory of `validate_source_groups`, and only the rows that passed validation are used.
    """
    ensure_checkpoint_dir(spark)
    cleaned = clean_sheet_rows(
        spark.read.parquet(f"{data_dir}/fleet_indicators.parquet")
    )
    tables = {
        source: spark.read.parquet(f"{data_dir}/{source}.parquet") for source in SOURCES
    }

    scans = {"cleaned": cleaned.checkpoint}
    if settings.use_own_groups:
        validated_tables = {
            source: spark.read.parquet(f"{groups_dir}/grouped/{source}")
            for source in SOURCES
        }
        grouped_tables = {
            source: df.withColumn("month", parse_month_column(df.columns)).dropna(
                subset=["month"]
            )
            for source, df in validated_tables.items()
        }
    elif settings.use_group_map:
        mapping = get_valid_mappings(
            spark.read.parquet(f"{groups_dir or data_dir}/group_map.parquet")
        ).checkpoint()
        grouped_tables = assign_groups_by_map(
            tables, look_up_keys(tables, mapping).checkpoint(), output_dir
        )
    else:
        grouped_tables = assign_groups_by_path(tables)
        scans["votes"] = lambda: count_asset_group_rows(tables).checkpoint()

    # The initial scans are independent, so run them concurrently.
    scans["counts"] = lambda: count_group_months(grouped_tables).checkpoint()
    scans["plan"] = lambda: (
        plan_features(grouped_tables, settings) if plan is None else plan
    )
    scan_results = dict(zip(scans, run_concurrently(spark, scans.values())))
    cleaned, counts, plan = (
        scan_results["cleaned"],
        scan_results["counts"],
        scan_results["plan"],
    )
    max_rows = counts.agg(F.zeroifnull(F.max("count"))).first()[0]

    outputs = {}
    if settings.use_own_groups:
        indicators = get_latest_versions(
            spark.read.parquet(f"{groups_dir}/grouped/fleet_indicators"), ["group_id"]
        )
        groups = latest_rows(indicators)
    elif settings.use_group_map:
        groups = mapping.withColumnRenamed("source_key", "asset_id")
        indicators = join_indicator_groups(cleaned, groups)
    else:
        groups = select_majority_groups(scan_results["votes"])
        indicators = join_indicator_groups(cleaned, groups)
        outputs["ambiguous_assets"] = find_ambiguous_assets(
            cleaned, scan_results["votes"]
        )

    monthly = build_features(grouped_tables, plan, max_rows)
    if specs is None and settings.use_feature_specs:
        specs = spark.read.parquet(f"{data_dir}/feature_specs.parquet")
    formulas_by_spec_id = (
        {} if specs is None else validate_specs(specs, tables, output_dir)
    )
    name_counts = Counter(
        feature.name
        for feature in [*monthly.features, *formulas_by_spec_id.values(), *formulas]
    )
    spec_formulas = [
        (
            formula._replace(name=f"{formula.name}_{spec_id}")
            if name_counts[formula.name] > 1
            else formula
        )
        for spec_id, formula in formulas_by_spec_id.items()
    ]
    if spec_formulas or formulas:
        derived = build_user_features(
            grouped_tables, [*spec_formulas, *formulas], max_rows
        )
        joined = monthly.vectors.hint("merge").join(
            derived.vectors.withColumnRenamed("values", "derived"), GROUP_MONTH
        )
        vectors = joined.select(
            *GROUP_MONTH, F.concat("values", "derived").alias("values")
        )
        monthly = FeatureTable(vectors, monthly.features + derived.features)

    panel = align_panel(indicators, monthly, settings.max_lag)
    if (
        not panel.vectors.groupBy(GROUP_MONTH)
        .count()
        .filter(F.col("count") > 1)
        .isEmpty()
    ):
        raise DataValidationError(
            "a group-month has several feature rows, which would multiply the indicator rows",
            source="features",
            remedy="aggregate every feature by group and month",
        )

    catalog = build_predictor_catalog(spark, panel.features)
    plan_df = create_lookup_table(spark, plan, PLAN_SCHEMA).drop("n_distinct")
    excluded = plan_df.filter(~F.col("role").isin(*FEATURE_ROLES))
    outputs |= {
        "asset_groups": groups.select("asset_id", "group_id"),
        "uncovered_assets": find_unmatched_assets(cleaned, groups),
        "analytic_base/asset_months": panel.rows,
        "analytic_base/predictors": _unpivot_predictors(panel),
        "lineage": count_observations(catalog, panel.vectors).drop("position"),
        "feature_plan": plan_df,
        "excluded_columns": excluded.select(
            "source", "field", F.col("role").alias("reason")
        ),
        "source_coverage": compute_source_coverage(
            tables, grouped_tables, indicators, counts
        ),
    }
    writes = [
        partial(df.write.mode("overwrite").parquet, f"{output_dir}/{name}")
        for name, df in outputs.items()
    ]
    run_concurrently(spark, writes)
    return panel


def analytic_base(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Write the full modelling table, and read its rows back with control totals of their predictors."""
    checkpoint_dir = ensure_checkpoint_dir(spark)
    output_dir = output_dir or f"{checkpoint_dir}/analytic_base-{uuid4()}"
    panel = write_analytic_base(spark, data_dir, output_dir, settings)

    asset_months = spark.read.parquet(f"{output_dir}/analytic_base/asset_months")
    totals = (
        spark.read.parquet(f"{output_dir}/analytic_base/predictors")
        .groupBy(GROUP_MONTH)
        .agg(
            F.count("value").cast("int").alias("n_observed"),
            F.sum("value").alias("predictor_sum"),
        )
    )
    # Checkpoint the totals: adaptive execution splits skewed partitions only if they are computed apart from this join.
    return asset_months.join(totals.checkpoint(), GROUP_MONTH, "left").select(
        *asset_months.columns,
        F.lit(len(panel.features)).alias("n_predictors"),
        F.zeroifnull("n_observed").alias("n_observed"),
        "predictor_sum",
    )


def user_feature_base(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(use_feature_specs=True),
    specs: DataFrame | None = None,
    formulas: Sequence[Formula] = (OVERDUE_PRESSURE,),
) -> DataFrame:
    """Write the modelling table with automatic and user-defined features, and read the user-defined ones back.

    Returns one row per asset-month and user-defined feature, with its lags and whether it passes the leakage screen.
    """
    checkpoint_dir = ensure_checkpoint_dir(spark)
    output_dir = output_dir or f"{checkpoint_dir}/user_feature_base-{uuid4()}"
    dictionary = spark.read.parquet(f"{data_dir}/field_dictionary.parquet")
    panel = write_analytic_base(
        spark, data_dir, output_dir, settings, specs=specs, formulas=formulas
    )

    catalog = build_predictor_catalog(
        spark, [feature for feature in panel.features if feature.row_transform]
    )
    screened = screen_predictors(catalog, dictionary).filter(F.col("lag") == 0)
    user_features = [
        row.asDict()
        for row in screened.select("feature", "semantic_status", "eligible").collect()
    ]
    metadata = constant_array(
        user_features,
        "struct<feature: string, semantic_status: string, eligible: boolean>",
    )
    lags = {
        f"lag_{lag}": F.max(F.when(F.col("lag") == lag, F.col("value")))
        for lag in range(settings.max_lag + 1)
    }
    values = (
        spark.read.parquet(f"{output_dir}/analytic_base/predictors")
        .filter(
            F.col("predictor").isin(
                [
                    feature.predictor
                    for feature in panel.features
                    if feature.row_transform
                ]
            )
        )
        .join(F.broadcast(catalog), "predictor")
        .groupBy(*GROUP_MONTH, "feature")
        .agg(*[value.alias(name) for name, value in lags.items()])
        .checkpoint()
    )
    return (
        spark.read.parquet(f"{output_dir}/analytic_base/asset_months")
        .select("asset_id", *GROUP_MONTH, F.inline(metadata))
        .join(values.hint("merge"), [*GROUP_MONTH, "feature"], "left")
        .select(
            "asset_id",
            "month",
            "group_id",
            "feature",
            *lags,
            "semantic_status",
            "eligible",
        )
    )
