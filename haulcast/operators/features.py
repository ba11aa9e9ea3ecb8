"""Turn the operational exports into monthly features per fleet group.

The exports have hundreds of undocumented string columns. A feature plan first assigns each column a role based on
its name and content; the columns are then unpivoted and aggregated together, so the query plan does not grow
with the number of features. `assigned_tables` always maps each source name to its rows with `group_id` and `month`.
"""

import operator
from collections import Counter
from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from haulcast.functions.cells import (
    MONTH_COLUMNS,
    parse_number,
    extract_asset_from_path,
    extract_group_from_path,
    parse_month_column,
    trim_whitespace,
)
from haulcast.functions.statistics import (
    MAX_VALUES_PER_TASK,
    STATISTICS,
    constant_array,
    summarize_value_counts,
)
from haulcast.operators.hierarchy import (
    select_majority_groups,
    find_map_violations,
    assign_groups_by_map,
    assign_groups_by_path,
    look_up_keys,
    get_valid_mappings,
)
from haulcast.session import ensure_checkpoint_dir, create_lookup_table
from haulcast.settings import DRIVER_FIELDS, SOURCES, DataValidationError, Settings

GROUP_MONTH = ["group_id", "month"]
FIELD_KEYS = ["field_no", *GROUP_MONTH]
FEATURE_ROLES = ("numeric", "categorical", "count_only")
PLAN_SCHEMA = "source string, field string, role string, n_distinct bigint, categories array<string>, has_rows boolean"


class FieldPlan(NamedTuple):
    """The feature plan entry for one raw column: its role, cardinality and categories."""

    source: str
    field: str
    role: str
    n_distinct: int | None = None
    categories: Sequence[str] = ()
    has_rows: bool = True


class Feature(NamedTuple):
    """A monthly feature at one lag, with lineage. Only user-defined ones have a `row_transform` and multiple fields."""

    name: str
    source: str
    field: str
    statistic: str
    category: str | None = None
    semantic_status: str | None = None
    lag: int = 0
    row_transform: str | None = None

    @property
    def predictor(self) -> str:
        return f"{self.name}_lag_{self.lag}"


class FeatureTable(NamedTuple):
    """Feature vectors, one row per `group_id` and `month`. The `values` array holds all `features`, in order."""

    vectors: DataFrame
    features: list[Feature]


def unpivot_fields(
    tables: dict[str, DataFrame], fields: Sequence[tuple], keys: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `fields` to one row per string `cell`. Each field is a tuple starting with a source and a column name.

    Each row has the `keys` columns and `field_no`, the field's index in `fields`. Names would take up half of
    every shuffled row, so `name_fields` restores them after aggregation.
    """
    source_dfs = []
    for source, df in tables.items():
        source_fields = {
            index: field
            for index, (field_source, field, *_) in enumerate(fields)
            if field_source == source
        }
        dtypes = dict(df.dtypes)
        string_cols = [
            name if dtypes[name] == "string" else F.col(name).cast("string")
            for name in source_fields.values()
        ]
        cells = F.arrays_zip(
            constant_array(source_fields.keys(), "int"),
            F.array(*string_cols).cast("array<string>"),
        )
        # Skip the scan of a table that has none of the requested fields.
        input_df = df if source_fields else df.limit(0)
        source_dfs.append(
            input_df.select(*keys, F.inline(cells).alias("field_no", "cell"))
        )
    return reduce(DataFrame.unionByName, source_dfs)


def name_fields(frame: DataFrame, fields: Sequence[tuple]) -> DataFrame:
    """Replace the `field_no` index from `unpivot_fields` with `source` and `field` columns."""
    source_names = constant_array([source for source, *_ in fields], "string")
    field_names = constant_array([field for _, field, *_ in fields], "string")
    named_df = frame.select(
        F.get(source_names, "field_no").alias("source"),
        F.get(field_names, "field_no").alias("field"),
        "*",
    )
    return named_df.drop("field_no")


# Feature planning


def _infer_role_from_name(field: str, settings: Settings) -> str | None:
    """Return the role that excludes a column by name alone, or None if it is a feature candidate."""
    name = field.replace("_", "").lower()
    if name in settings.structural_names or any(
        word in name for word in settings.structural_words
    ):
        return "structural"
    if field in settings.later_fields or any(
        word in name for word in settings.later_words
    ):
        return "later"
    if (
        name in settings.identifier_names
        or name.startswith("id")
        or name.endswith("id")
    ):
        return "identifier"
    return None


def _infer_roles_from_names(
    assigned_tables: dict[str, DataFrame], settings: Settings
) -> dict[tuple[str, str], str | None]:
    return {
        (source, field): _infer_role_from_name(field, settings)
        for source, df in assigned_tables.items()
        for field in df.columns
        if field not in ("loaded_at", *GROUP_MONTH)
    }


def plan_features(
    assigned_tables: dict[str, DataFrame], settings: Settings = Settings()
) -> list[FieldPlan]:
    """Infer each raw column's role and categories in one scan, collecting one row per column to the Spark driver."""
    name_based_roles = _infer_roles_from_names(assigned_tables, settings)
    candidates = [key for key, role in name_based_roles.items() if role is None]

    trimmed = trim_whitespace("cell")
    predicates = {
        "n_filled": trimmed != "",
        "n_numbers": parse_number("cell").isNotNull(),
        "n_dashed_dates": trimmed.rlike(r"\A\d{4}-\d\d-\d\d\z")
        & F.try_to_date(trimmed).isNotNull(),
        "n_compact_dates": trimmed.rlike(r"\A\d{8}\z")
        & F.try_to_date(trimmed, "yyyyMMdd").isNotNull(),
    }
    # Count first so that each distinct string is parsed only once.
    counts_df = (
        unpivot_fields(assigned_tables, candidates).groupBy("field_no", "cell").count()
    )
    # The top values cover a categorical column entirely, null included. Each task drops the rest before the shuffle.
    rank = F.row_number().over(Window.partitionBy("field_no").orderBy(F.desc("count")))
    top_values_df = (
        counts_df.withColumn("rank", rank)
        .where(F.col("rank") <= settings.max_categories + 1)
        .groupBy("field_no")
        .agg(F.sort_array(F.collect_list("cell")).alias("commonest"))
    )
    profile_df = (
        counts_df.groupBy("field_no")
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("cell").alias("n_distinct"),
            *[
                F.sum(F.when(predicate, F.col("count")).otherwise(0)).alias(name)
                for name, predicate in predicates.items()
            ],
        )
        .join(top_values_df, "field_no")
        .transform(name_fields, candidates)
    )
    n_rows = F.col("n_rows")
    n_distinct = F.col("n_distinct")
    n_dates = F.greatest("n_dashed_dates", "n_compact_dates")
    is_date_like = (n_dates > 0) & (100 * n_dates >= 95 * F.col("n_filled"))
    is_declared_numeric = F.col("field").isin(list(settings.numeric_fields))
    role = (
        F.when(
            is_declared_numeric | (100 * F.col("n_numbers") >= 95 * n_rows), "numeric"
        )
        .when((n_rows >= 10) & (100 * n_distinct > 95 * n_rows), "near_unique")
        .when((n_distinct <= settings.max_categories) & ~is_date_like, "categorical")
        .otherwise("count_only")
    )
    categories = F.when(role == "categorical", F.col("commonest")).otherwise(F.array())
    rows = profile_df.select("source", "field", role, n_distinct, categories).collect()
    inferred_plans = {row[:2]: FieldPlan(*row) for row in rows}

    plan = []
    for key, name_based_role in name_based_roles.items():
        empty_plan = FieldPlan(
            *key, "categorical", n_distinct=0, categories=[], has_rows=False
        )
        plan.append(
            FieldPlan(*key, name_based_role, categories=[])
            if name_based_role
            else inferred_plans.get(key, empty_plan)
        )
    return plan


def feature_plan(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return each raw column's role: either its feature type or the reason it is excluded."""
    tables = {
        source: spark.read.parquet(f"{data_dir}/{source}.parquet") for source in SOURCES
    }
    plan = plan_features(assign_groups_by_path(tables), settings)
    return create_lookup_table(spark, plan, PLAN_SCHEMA).select(
        "source", "field", "role", "n_distinct"
    )


# Monthly aggregates


def aggregate_numeric_fields(
    assigned_tables: dict[str, DataFrame],
    plan: list[FieldPlan],
    max_rows: int | None = None,
) -> DataFrame:
    """Compute the seven statistics per numeric field and group-month. `max_rows` bounds rows per source and group-month."""

    def aggregate_fields(fields: list[FieldPlan], max_values: int | None) -> DataFrame:
        unpivoted_df = unpivot_fields(assigned_tables, fields, GROUP_MONTH)
        counts_df = unpivoted_df.groupBy(
            *FIELD_KEYS, parse_number("cell").alias("value")
        ).count()
        return name_fields(
            summarize_value_counts(counts_df, FIELD_KEYS, max_values=max_values), fields
        ).drop("n_rows")

    # A group-month's cardinality is bounded by its row count and by the column's cardinality. So hot keys are split only
    # if `max_rows` cannot rule them out, and only for columns whose cardinality is high or unknown (as in a saved plan).
    numeric_fields = [field_plan for field_plan in plan if field_plan.role == "numeric"]
    if max_rows is not None and max_rows <= MAX_VALUES_PER_TASK:
        return aggregate_fields(numeric_fields, max_rows)
    unbounded_fields = [
        field_plan
        for field_plan in numeric_fields
        if field_plan.n_distinct is None or field_plan.n_distinct > MAX_VALUES_PER_TASK
    ]
    stats_df = aggregate_fields(
        [
            field_plan
            for field_plan in numeric_fields
            if field_plan not in unbounded_fields
        ],
        MAX_VALUES_PER_TASK,
    )
    return (
        stats_df.unionByName(aggregate_fields(unbounded_fields, None))
        if unbounded_fields
        else stats_df
    )


def aggregate_categorical_fields(
    assigned_tables: dict[str, DataFrame], plan: list[FieldPlan]
) -> DataFrame:
    """Compute each text field's counts and the `shares` of its planned `categories` per group and month."""
    text_fields = [
        field_plan
        for field_plan in plan
        if field_plan.role in ("categorical", "count_only") and field_plan.has_rows
    ]
    categories = F.get(
        constant_array(
            [field_plan.categories for field_plan in text_fields], "array<string>"
        ),
        "field_no",
    )
    category_positions = range(
        1,
        max((len(field_plan.categories) for field_plan in text_fields), default=0) + 1,
    )
    count = F.col("count")
    category_no = F.col("category_no")
    shares = [
        F.sum(F.when(category_no == position, count).otherwise(0)) / F.sum(count)
        for position in category_positions
    ]
    return (
        unpivot_fields(assigned_tables, text_fields, GROUP_MONTH)
        .groupBy(*FIELD_KEYS, "cell")
        .count()
        .withColumn("category_no", F.array_position(categories, F.col("cell")))
        .groupBy(FIELD_KEYS)
        .agg(
            F.sum(count).alias("n_rows"),
            F.sum(F.when(F.col("cell").isNotNull(), count).otherwise(0)).alias(
                "value_count"
            ),
            F.count("cell").alias("value_nunique"),
            categories.alias("categories"),
            F.slice(
                F.array(*shares).cast("array<double>"), 1, F.size(categories)
            ).alias("shares"),
        )
        .transform(name_fields, text_fields)
    )


def list_planned_features(plan: list[FieldPlan]) -> list[Feature]:
    """List the features a plan defines, sorted by source and field. Sources that were empty have no features."""
    feature_fields = sorted(
        field_plan
        for field_plan in plan
        if field_plan.role in FEATURE_ROLES and field_plan.has_rows
    )
    features = []
    for source, field, role, _, categories, _ in feature_fields:
        statistics = STATISTICS if role == "numeric" else ("count", "nunique")
        features += [
            Feature(f"{source}__{field}_{name}", source, field, name)
            for name in statistics
        ]
        features += [
            Feature(f"{source}__{field}_prop_{name}", source, field, "prop", name)
            for name in categories
        ]
    return features


def build_features(
    assigned_tables: dict[str, DataFrame],
    plan: list[FieldPlan],
    max_rows: int | None = None,
) -> FeatureTable:
    """Assemble the aggregates of all sources into one feature vector per group-month present in any source.

    Sources are combined after aggregation, in one groupBy rather than a chain of outer joins. A source's features
    are null in group-months where it has no rows. `max_rows` is an upper bound on rows per source and group-month.
    """
    features = list_planned_features(plan)
    feature_counts = Counter(feature.source for feature in features)

    numeric_block = F.array(
        *[F.col(f"value_{name}").cast("double") for name in STATISTICS]
    )
    categorical_block = F.concat(
        F.array("value_count", "value_nunique").cast("array<double>"), "shares"
    )
    keys = ["source", "field", *GROUP_MONTH]
    numeric_df = aggregate_numeric_fields(assigned_tables, plan, max_rows).select(
        *keys, numeric_block.alias("block")
    )
    categorical_df = aggregate_categorical_fields(assigned_tables, plan).select(
        *keys, categorical_block.alias("block")
    )
    blocks_df = numeric_df.unionByName(categorical_df)
    # A source without features still contributes its group-months to the output.
    for source in assigned_tables.keys() - feature_counts.keys():
        blocks_df = blocks_df.unionByName(
            assigned_tables[source].select(GROUP_MONTH).distinct(),
            allowMissingColumns=True,
        )

    source_vectors = []
    for source, n_features in feature_counts.items():
        # Either one entry per planned field of the source, or empty.
        entries = F.collect_list(
            F.when(F.col("source") == source, F.struct("field", "block"))
        )
        null_vector = F.array_repeat(F.lit(None).cast("double"), n_features)
        source_vector = F.flatten(F.sort_array(entries)["block"])
        source_vectors.append(
            F.when(F.size(entries) > 0, source_vector).otherwise(null_vector)
        )
    values = F.concat(F.array().cast("array<double>"), *source_vectors)
    return FeatureTable(
        blocks_df.groupBy(GROUP_MONTH).agg(values.alias("values")), features
    )


def extract_driver_values(assigned_tables: dict[str, DataFrame]) -> DataFrame:
    """Union all sources, batch or streaming, with each source's driver field parsed into a numeric `value`."""
    source_dfs = [
        df.select(
            F.lit(source).alias("source"),
            *GROUP_MONTH,
            "loaded_at",
            parse_number(DRIVER_FIELDS[source]).alias("value"),
        )
        for source, df in assigned_tables.items()
    ]
    return reduce(DataFrame.unionByName, source_dfs)


def aggregate_drivers(
    tables: dict[str, DataFrame], keys: Sequence[str] = ()
) -> DataFrame:
    """Count rows and sum drivers by asset, group, month and `keys`. One scan feeds the majority vote and driver means."""
    source_dfs = []
    for source, df in tables.items():
        key_struct = F.struct(
            extract_asset_from_path("tplnr").alias("asset_id"),
            extract_group_from_path("tplnr").alias("group_id"),
            parse_month_column(df.columns).alias("month"),
        )
        source_dfs.append(
            df.select(
                F.inline(F.array(key_struct)),
                *keys,
                parse_number(DRIVER_FIELDS[source]).alias(source),
            )
        )
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), source_dfs)
        .dropna(subset=["group_id"])
        .groupBy("asset_id", *GROUP_MONTH, *keys)
        .agg(
            F.count("*").alias("votes"),
            *[F.sum(source).alias(f"{source}_sum") for source in tables],
            *[F.count(source).alias(f"{source}_count") for source in tables],
        )
    )


def compute_groups_and_drivers(
    tables: dict[str, DataFrame],
) -> tuple[DataFrame, FeatureTable]:
    """Return each asset's majority group and the compact feature set: the monthly mean of each source's driver field."""
    return summarize_driver_aggregates(aggregate_drivers(tables).checkpoint())


def summarize_driver_aggregates(
    aggregates_df: DataFrame,
) -> tuple[DataFrame, FeatureTable]:
    """Derive the majority groups and driver means from the output of `aggregate_drivers`."""
    votes_df = (
        aggregates_df.dropna(subset=["asset_id"])
        .groupBy("asset_id", "group_id")
        .agg(F.sum("votes").alias("votes"))
    )
    means = [
        F.try_divide(F.sum(f"{source}_sum"), F.sum(f"{source}_count"))
        for source in DRIVER_FIELDS
    ]
    vectors_df = (
        aggregates_df.dropna(subset=["month"])
        .groupBy(GROUP_MONTH)
        .agg(F.array(*means).alias("values"))
    )
    features = [
        Feature(f"{source}__{field}_mean", source, field, "mean")
        for source, field in DRIVER_FIELDS.items()
    ]
    return select_majority_groups(votes_df), FeatureTable(vectors_df, features)


def unpivot_features(feature_table: FeatureTable) -> DataFrame:
    """Unpivot a feature table to long format: `group_id`, `month`, `feature` and `value`."""
    feature_names = constant_array(
        [feature.name for feature in feature_table.features], "string"
    )
    return feature_table.vectors.select(
        *GROUP_MONTH, F.posexplode("values").alias("position", "value")
    ).select(*GROUP_MONTH, F.get(feature_names, "position").alias("feature"), "value")


def monthly_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum, mean, median, min, max, count and distinct count of every numeric field per group-month."""
    ensure_checkpoint_dir(spark)
    tables = {
        source: spark.read.parquet(f"{data_dir}/{source}.parquet") for source in SOURCES
    }
    assigned_tables = assign_groups_by_path(tables)
    return aggregate_numeric_fields(assigned_tables, plan_features(assigned_tables))


def approx_monthly_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate monthly medians and distinct counts with mergeable sketches: one shuffle, fixed memory per group."""
    tables = {
        source: spark.read.parquet(f"{data_dir}/{source}.parquet") for source in SOURCES
    }
    assigned_tables = assign_groups_by_path(tables)
    # Detecting numeric columns takes only two counts per column, so no cell values are shuffled.
    candidates = [
        key
        for key, role in _infer_roles_from_names(assigned_tables, Settings()).items()
        if role is None
    ]
    is_mostly_numeric = 100 * F.count(parse_number("cell")) >= 95 * F.count("*")
    numeric_flags = (
        unpivot_fields(assigned_tables, candidates)
        .groupBy("field_no")
        .agg(is_mostly_numeric)
        .collect()
    )
    numeric_fields = [
        candidates[index] for index, is_numeric in sorted(numeric_flags) if is_numeric
    ]
    # Hash the values because the HLL sketch accepts integers but not doubles.
    value_hash = F.when(F.col("value").isNotNull(), F.xxhash64("value"))
    return (
        unpivot_fields(assigned_tables, numeric_fields, GROUP_MONTH)
        .withColumn("value", parse_number("cell"))
        .groupBy(FIELD_KEYS)
        .agg(
            F.count("value").alias("value_count"),
            F.percentile_approx("value", 0.5, accuracy=1000).alias("approx_median"),
            F.hll_sketch_estimate(F.hll_sketch_agg(value_hash, lgConfigK=13)).alias(
                "approx_nunique"
            ),
        )
        .transform(name_fields, numeric_fields)
    )


def monthly_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-null and distinct values of every text field per group-month."""
    tables = {
        source: spark.read.parquet(f"{data_dir}/{source}.parquet") for source in SOURCES
    }
    assigned_tables = assign_groups_by_path(tables)
    return aggregate_categorical_fields(
        assigned_tables, plan_features(assigned_tables)
    ).drop("categories", "shares")


def monthly_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's share of rows per field and group-month. The denominator includes nulls."""
    tables = {
        source: spark.read.parquet(f"{data_dir}/{source}.parquet") for source in SOURCES
    }
    assigned_tables = assign_groups_by_path(tables)
    categorical_fields = [
        field_plan
        for field_plan in plan_features(assigned_tables)
        if field_plan.categories
    ]
    return (
        aggregate_categorical_fields(assigned_tables, categorical_fields)
        .select(
            "*",
            F.inline(F.arrays_zip("categories", "shares")).alias("category", "share"),
        )
        .select("source", "field", "category", *GROUP_MONTH, "share")
    )


def monthly_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Write the complete feature table: every feature of every source for every group-month."""
    checkpoint_dir = ensure_checkpoint_dir(spark)
    output_dir = output_dir or f"{checkpoint_dir}/monthly_features-{uuid4()}"
    tables = {
        source: spark.read.parquet(f"{data_dir}/{source}.parquet") for source in SOURCES
    }
    assigned_tables = assign_groups_by_path(tables)
    features = build_features(assigned_tables, plan_features(assigned_tables, settings))

    unpivot_features(features).write.mode("overwrite").parquet(f"{output_dir}/features")
    return spark.read.parquet(f"{output_dir}/features")


def frozen_plan_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Compute features for the holdout months using a saved plan inferred from the earlier months only.

    A trained model needs the same features at inference time, even if a column's content drifts or a new category
    appears.
    """
    checkpoint_dir = ensure_checkpoint_dir(spark)
    output_dir = output_dir or f"{checkpoint_dir}/frozen_plan_features-{uuid4()}"
    tables = {
        source: spark.read.parquet(f"{data_dir}/{source}.parquet") for source in SOURCES
    }
    assigned_tables = assign_groups_by_path(tables)

    months_df = reduce(
        DataFrame.unionByName, [df.select("month") for df in assigned_tables.values()]
    ).distinct()
    holdout_months_df = months_df.orderBy(F.desc("month")).limit(
        settings.holdout_months
    )
    is_holdout = F.col("month") >= F.lit(
        holdout_months_df.agg(F.min("month")).first()[0]
    )

    plan = plan_features(
        {source: df.where(~is_holdout) for source, df in assigned_tables.items()},
        settings,
    )
    plan_df = create_lookup_table(spark, plan, PLAN_SCHEMA).drop("n_distinct")
    plan_df.write.mode("overwrite").parquet(f"{output_dir}/feature_plan")

    frozen_plan = [
        FieldPlan(**row.asDict())
        for row in spark.read.parquet(f"{output_dir}/feature_plan").collect()
    ]
    holdout_tables = {
        source: df.where(is_holdout) for source, df in assigned_tables.items()
    }
    return unpivot_features(build_features(holdout_tables, frozen_plan))


def mapped_feature_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(override_audit=True),
) -> DataFrame:
    """Write the monthly features, assigning groups from the manually maintained map instead of the paths.

    Map violations and unmapped paths are written first. They fail the run unless
    `settings.override_audit` is set, in which case the unmapped rows are excluded.
    """
    checkpoint_dir = ensure_checkpoint_dir(spark)
    output_dir = output_dir or f"{checkpoint_dir}/mapped_feature_run-{uuid4()}"
    tables = {
        source: spark.read.parquet(f"{data_dir}/{source}.parquet") for source in SOURCES
    }
    group_map_df = spark.read.parquet(f"{data_dir}/group_map.parquet")

    violations_df = find_map_violations(group_map_df)
    lookups_df = look_up_keys(tables, get_valid_mappings(group_map_df)).checkpoint()
    unmapped_df = lookups_df.where(F.col("status") == "unmapped").select(
        "source", "source_key", "n_rows"
    )
    violations_df.write.mode("overwrite").parquet(f"{output_dir}/map_violations")
    unmapped_df.write.mode("overwrite").parquet(f"{output_dir}/unmapped_keys")
    if not settings.override_audit and not (
        violations_df.isEmpty() and unmapped_df.isEmpty()
    ):
        raise DataValidationError(
            "the map has blank or repeated lines, or lacks paths that are in use",
            source="group_map",
            path=f"{data_dir}/group_map.parquet",
            remedy=f"correct the keys listed in {output_dir}/map_violations and {output_dir}/unmapped_keys",
        )

    # Joining a large map shuffles and stages every row, so first prune the columns that cannot become features.
    key_columns = {"tplnr", "amsyear", *MONTH_COLUMNS}
    for source, df in tables.items():
        unused_columns = [
            name
            for name in df.columns
            if name == "loaded_at" or _infer_role_from_name(name, settings)
        ]
        tables[source] = df.drop(*set(unused_columns) - key_columns)
    assigned_tables = assign_groups_by_map(tables, lookups_df, output_dir)
    features = build_features(assigned_tables, plan_features(assigned_tables, settings))
    unpivot_features(features).write.mode("overwrite").parquet(f"{output_dir}/features")
    return spark.read.parquet(f"{output_dir}/features")


# User-defined features


class Formula(NamedTuple):
    """A feature computed from each row's numeric `fields`, then aggregated by one of the seven monthly statistics.

    `compute` takes one column per field and returns a column, so it may be a plain expression or a pandas UDF.
    It may also be a SQL expression over the field names, which is the form that a monthly run persists.
    """

    name: str
    source: str
    fields: Sequence[str]
    compute: Callable[..., Column] | str
    aggregation: str = "sum"
    semantic_status: str = "nao_confirmado"
    row_transform: str = "formula"

    @property
    def column(self) -> Column:
        return (
            F.expr(self.compute)
            if isinstance(self.compute, str)
            else self.compute(*map(F.col, self.fields))
        )


FORMULA_SCHEMA = (
    "name string, source string, fields array<string>, compute string, aggregation string, "
    "semantic_status string, row_transform string"
)


def convert_formula_to_sql(spark: SparkSession, formula: Formula) -> Formula:
    """Return the formula with `compute` as a SQL string, so it can be saved and reloaded without any Python code."""
    if formula.aggregation not in STATISTICS:
        raise ValueError(
            f"aggregation must be one of {STATISTICS}, got {formula.aggregation!r}"
        )
    empty_df = create_lookup_table(
        spark,
        [],
        ", ".join(f"`{field}` double" for field in dict.fromkeys(formula.fields)),
    )
    try:
        if not isinstance(formula.compute, str):
            analyzed_plan = (
                empty_df.select(formula.column.alias("value"))
                ._jdf.queryExecution()
                .analyzed()
            )
            formula = formula._replace(
                compute=analyzed_plan.projectList().head().child().sql()
            )
        empty_df.select(formula.column.cast("double"))
    except AnalysisException as error:
        raise DataValidationError(
            f"it is no SQL expression of {list(formula.fields)}",
            source=f"formula {formula.name}",
            remedy="list all its fields, and register any UDF under its name with spark.udf.register",
        ) from error
    return formula


def _row_sum(*numbers: Column) -> Column:
    return sum(F.coalesce(number, F.lit(0.0)) for number in numbers)


def _row_mean(*numbers: Column) -> Column:
    return F.try_divide(
        _row_sum(*numbers), sum(number.isNotNull().cast("int") for number in numbers)
    )


ROW_TRANSFORMS = {"sum": _row_sum, "mean": _row_mean, "difference": operator.sub}


def get_spec_error(spec: Row, tables: dict[str, DataFrame]) -> str | None:
    """Validate a `feature_specs` row against the raw tables. Return the error message, or None if it is valid."""
    if not (spec.spec_name or "").strip():
        return "the name is blank"
    if spec.source_name not in tables:
        return f"unknown source {spec.source_name!r}"
    if not spec.field_names:
        return "no field is listed"
    string_columns = {
        name for name, dtype in tables[spec.source_name].dtypes if dtype == "string"
    }
    if unknown_fields := [
        field for field in spec.field_names if field not in string_columns
    ]:
        return f"{spec.source_name} has no text fields {unknown_fields}"
    if spec.row_transform not in ROW_TRANSFORMS:
        return f"unknown row transform {spec.row_transform!r}"
    if spec.row_transform == "difference" and len(spec.field_names) != 2:
        return "a difference needs exactly two fields"
    if spec.aggregation not in (*STATISTICS, None):
        return f"unknown aggregation {spec.aggregation!r}"
    return None


def validate_specs(
    specs: DataFrame, tables: dict[str, DataFrame], output_dir: str
) -> dict[int, Formula]:
    """Return the formulas of valid specs by spec ID, and write the rest to `invalid_specs` with a reason."""
    formulas, errors = {}, []
    # Collect the specs: they are a short, hand-written list and are needed to build the query plan.
    for spec in specs.orderBy("spec_id").collect():
        if error := get_spec_error(spec, tables):
            errors.append((spec.spec_id, spec.spec_name, error))
            continue
        formulas[spec.spec_id] = Formula(
            spec.spec_name,
            spec.source_name,
            spec.field_names,
            ROW_TRANSFORMS[spec.row_transform],
            aggregation=spec.aggregation or "sum",
            semantic_status=(spec.semantic_status or "").strip().lower()
            or "nao_confirmado",
            row_transform=spec.row_transform,
        )
    invalid_df = create_lookup_table(
        specs.sparkSession, errors, "spec_id bigint, spec_name string, reason string"
    )
    invalid_df.write.mode("overwrite").parquet(f"{output_dir}/invalid_specs")
    return formulas


def build_user_features(
    assigned_tables: dict[str, DataFrame],
    formulas: Sequence[Formula],
    max_rows: int | None = None,
) -> FeatureTable:
    """Build one feature per formula, in order, for every group-month, scanning each source once.

    `max_rows` bounds the rows per source and group-month. If it rules out hot keys, range partitioning is skipped.
    """
    statistics = [formula.aggregation for formula in formulas]
    source_dfs = []
    for source, df in assigned_tables.items():
        source_formulas = {
            position: formula
            for position, formula in enumerate(formulas)
            if formula.source == source
        }
        fields = {
            field for formula in source_formulas.values() for field in formula.fields
        }
        exprs = {
            position: F.nanvl(formula.column.cast("double"), F.lit(None))
            for position, formula in source_formulas.items()
        }
        # A source without formulas still contributes its group-months to the output.
        exprs = exprs or {-1: F.lit(0.0)}
        entries = [
            F.struct(F.lit(position).alias("position"), expr.alias("value"))
            for position, expr in exprs.items()
        ]
        parsed_df = df.select(
            *GROUP_MONTH,
            *[parse_number(field).alias(field) for field in sorted(fields)],
        )
        source_dfs.append(parsed_df.select(*GROUP_MONTH, F.inline(F.array(*entries))))

    keys = [*GROUP_MONTH, "position"]
    counts_df = (
        reduce(DataFrame.unionByName, source_dfs).groupBy(*keys, "value").count()
    )
    values = [
        F.max(F.when(F.col("position") == position, F.col(f"value_{statistic}")))
        for position, statistic in enumerate(statistics)
    ]
    vectors_df = (
        summarize_value_counts(counts_df, keys, sorted(set(statistics)), max_rows)
        .groupBy(GROUP_MONTH)
        .agg(F.array(*values).cast("array<double>").alias("values"))
    )
    features = [
        Feature(
            name,
            source,
            ",".join(fields),
            statistic,
            semantic_status=status,
            row_transform=transform,
        )
        for name, source, fields, _, statistic, status, transform in formulas
    ]
    return FeatureTable(vectors_df, features)


def derived_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the features configured in `feature_specs`, and write their lineage and any invalid specs."""
    checkpoint_dir = ensure_checkpoint_dir(spark)
    output_dir = output_dir or f"{checkpoint_dir}/derived_features-{uuid4()}"
    tables = {
        source: spark.read.parquet(f"{data_dir}/{source}.parquet") for source in SOURCES
    }
    formulas = validate_specs(
        spark.read.parquet(f"{data_dir}/feature_specs.parquet"), tables, output_dir
    )

    feature_table = build_user_features(
        assign_groups_by_path(tables), list(formulas.values())
    )
    lineage_df = create_lookup_table(
        spark,
        [
            (
                position,
                spec_id,
                *formula[:3],
                formula.row_transform,
                formula.aggregation,
                formula.semantic_status,
            )
            for position, (spec_id, formula) in enumerate(formulas.items())
        ],
        "position int, spec_id bigint, feature string, source string, fields array<string>, "
        "row_transform string, aggregation string, semantic_status string",
    )
    lineage_df.drop("position").write.mode("overwrite").parquet(f"{output_dir}/lineage")

    return (
        feature_table.vectors.select(
            *GROUP_MONTH, F.posexplode("values").alias("position", "value")
        )
        .join(F.broadcast(lineage_df), "position")
        .select("spec_id", "feature", *GROUP_MONTH, "value")
    )


def overdue_pressure(
    pending_hours: Column, days_until_due: Column, crew_size: Column
) -> Column:
    """Return pending hours per crew member, weighted by log1p of the number of days the order is overdue."""
    days_overdue = F.when(days_until_due >= 0, 0.0).otherwise(-days_until_due)
    return F.try_divide(pending_hours * F.log1p(days_overdue), crew_size)


OVERDUE_PRESSURE = Formula(
    "overdue_pressure",
    "backlog_orders",
    ("imaindi37", "dias_para_venc_new", "imaindi381"),
    overdue_pressure,
)


def custom_feature(
    spark: SparkSession,
    data_dir: str,
    name: str = OVERDUE_PRESSURE.name,
    source: str = OVERDUE_PRESSURE.source,
    fields: Sequence[str] = OVERDUE_PRESSURE.fields,
    formula: Callable[..., Column] = overdue_pressure,
    aggregation: str = "sum",
) -> DataFrame:
    """Aggregate a user-supplied row-level formula per group and month.

    `formula` takes one numeric column per field and returns a column, so it may be a plain expression or a
    pandas UDF. `aggregation` is one of the seven monthly statistics.
    """
    ensure_checkpoint_dir(spark)
    if aggregation not in STATISTICS:
        raise ValueError(
            f"aggregation must be one of {STATISTICS}, got {aggregation!r}"
        )
    assigned_df = assign_groups_by_path(
        {source: spark.read.parquet(f"{data_dir}/{source}.parquet")}
    )[source]
    value_expr = formula(*[F.col(field) for field in fields]).cast("double")
    counts_df = (
        assigned_df.withColumns({field: parse_number(field) for field in fields})
        .withColumn("value", F.nanvl(value_expr, F.lit(None)))
        .groupBy(*GROUP_MONTH, "value")
        .count()
    )
    return summarize_value_counts(
        counts_df, GROUP_MONTH, sorted({"count", aggregation})
    ).select(
        *GROUP_MONTH,
        F.lit(name).alias("feature"),
        "n_rows",
        F.col("value_count").alias("n_values"),
        F.col(f"value_{aggregation}").cast("double").alias("value"),
    )
