"""Assign assets and operational rows to fleet groups, using location paths or a manually maintained map.

`tables` is always a dictionary of raw operational tables keyed by source name.
"""

import logging
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulcast.functions.cells import (
    trim_to_null,
    extract_asset_from_path,
    extract_group_from_path,
    parse_month_column,
)
from haulcast.operators.indicators import (
    clean_sheet_rows,
    filter_data_rows,
    get_latest_versions,
    cast_measures,
)
from haulcast.session import ensure_checkpoint_dir
from haulcast.settings import MEASURES, RESPONSES, SOURCES, DataValidationError

logger = logging.getLogger(__name__)

# Broadcast all mapped paths if their total text size is within this limit. Otherwise, broadcast only the hot
# paths: those with at least 1 / HOT_PATHS of all rows, which caps their number at HOT_PATHS.
MAX_BROADCAST_BYTES = 32 * 1024**2
HOT_PATHS = 10_000


# Group assignment from location paths


def assign_groups_by_path(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Add `month` and a path-derived `group_id` to each table, dropping rows where either is null."""
    group_id = extract_group_from_path("tplnr")
    assigned_tables = {}
    for source, table in tables.items():
        # `inline` blocks predicate pushdown, so the null filter does not parse the path and month a second time.
        assigned_tables[source] = (
            table.withColumns(
                {"group_id": group_id, "month": parse_month_column(table.columns)}
            )
            .select(*table.columns, F.inline(F.array(F.struct("group_id", "month"))))
            .dropna(subset=["group_id", "month"])
        )
    return assigned_tables


def count_asset_group_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Count the operational rows for each asset and group."""
    paths = reduce(
        DataFrame.unionByName, [table.select("tplnr") for table in tables.values()]
    )
    asset_group = F.struct(
        extract_asset_from_path("tplnr").alias("asset_id"),
        extract_group_from_path("tplnr").alias("group_id"),
    )
    return (
        paths.select(F.inline(F.array(asset_group)))
        .dropna()
        .groupBy("asset_id", "group_id")
        .agg(F.count("*").alias("votes"))
    )


def select_majority_groups(group_counts: DataFrame) -> DataFrame:
    """Select the most frequent group for each asset, breaking ties by the smallest `group_id`."""
    return group_counts.groupBy("asset_id").agg(
        F.min_by("group_id", F.struct(-F.col("votes"), "group_id")).alias("group_id"),
        F.max("votes").alias("group_rows"),
        F.sum("votes").alias("total_rows"),
        F.count("*").cast("int").alias("n_groups"),
    )


def join_indicator_groups(cleaned: DataFrame, asset_groups: DataFrame) -> DataFrame:
    """Join the latest indicator row per asset and month to the asset's group, dropping unmatched assets."""
    return (
        get_latest_versions(cleaned)
        .join(asset_groups.select("asset_id", "group_id").hint("merge"), "asset_id")
        .select("asset_id", "month", "group_id", "row_id", "universe", *RESPONSES)
    )


def _normalize_asset_id(asset_id: str) -> Column:
    """Uppercase an asset ID and remove hyphens and dots, so that data entry variants match."""
    return F.upper(F.translate(asset_id, "-.", ""))


def find_ambiguous_assets(cleaned: DataFrame, group_counts: DataFrame) -> DataFrame:
    """Return indicator assets whose second most frequent group has at least 15% of their operational rows."""
    indicator_codes = cleaned.select(
        _normalize_asset_id("asset_id").alias("code")
    ).distinct()
    rank_window = Window.partitionBy("asset_id").orderBy(F.desc("votes"), "group_id")
    top_two_groups = (
        group_counts.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= 2)
        .groupBy("asset_id")
        .agg(
            F.min_by("group_id", "place").alias("top_group"),
            F.max("votes").alias("top_rows"),
            F.max_by("group_id", "place").alias("second_group"),
            F.max(F.when(F.col("place") == 2, F.col("votes"))).alias("second_rows"),
        )
    )
    totals = group_counts.groupBy("asset_id").agg(F.sum("votes").alias("total_rows"))
    return (
        top_two_groups.join(totals, "asset_id")
        .filter(100 * F.col("second_rows") >= 15 * F.col("total_rows"))
        .join(
            indicator_codes,
            _normalize_asset_id("asset_id") == F.col("code"),
            "left_semi",
        )
        .withColumn("second_share", F.col("second_rows") / F.col("total_rows"))
    )


def find_unmatched_assets(cleaned: DataFrame, asset_groups: DataFrame) -> DataFrame:
    """Return indicator assets missing from `asset_groups`, suggesting a match by normalized ID where one exists."""
    suggestions = asset_groups.groupBy(
        _normalize_asset_id("asset_id").alias("code")
    ).agg(F.min("asset_id").alias("loose_match"))
    return (
        cleaned.groupBy("asset_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
        )
        .join(asset_groups, "asset_id", "left_anti")
        .join(suggestions, _normalize_asset_id("asset_id") == F.col("code"), "left")
        .drop("code")
    )


def split_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct location path into its group and asset, logging sources with no valid path."""
    ensure_checkpoint_dir(spark)
    paths = []
    for source in SOURCES:
        table = spark.read.parquet(f"{data_dir}/{source}.parquet")
        if "tplnr" not in table.columns:
            logger.error("%s lacks the path column; export it again with TPLNR", source)
            table = table.withColumn("tplnr", F.lit(None).cast("string"))
        paths.append(
            table.select(
                F.lit(source).alias("source"), F.col("tplnr").alias("location_path")
            )
        )

    n_segments = F.when(
        trim_to_null("location_path").isNotNull(), F.size(F.split("location_path", "-"))
    )
    hierarchy = (
        reduce(DataFrame.unionByName, paths)
        .groupBy("source", "location_path")
        .agg(F.count("*").alias("n_rows"))
        .select(
            "source",
            "location_path",
            n_segments.otherwise(0).alias("n_segments"),
            extract_group_from_path("location_path").alias("group_id"),
            extract_asset_from_path("location_path").alias("asset_id"),
            "n_rows",
        )
        .checkpoint()
    )
    valid_sources = (
        hierarchy.dropna(subset=["group_id", "asset_id"])
        .agg(F.collect_set("source"))
        .first()[0]
    )
    for source in sorted(set(SOURCES) - set(valid_sources)):
        logger.error(
            "%s has no path that gives a group and an asset; check its TPLNR column",
            source,
        )
    return hierarchy


def majority_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's most frequent group across the operational exports."""
    tables = {
        source: spark.read.parquet(f"{data_dir}/{source}.parquet") for source in SOURCES
    }
    return select_majority_groups(count_asset_group_rows(tables))


def ambiguous_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return indicator assets that appear in a second group too often for the majority group to be reliable."""
    ensure_checkpoint_dir(spark)
    sheet_rows = spark.read.parquet(f"{data_dir}/fleet_indicators.parquet")
    tables = {
        source: spark.read.parquet(f"{data_dir}/{source}.parquet") for source in SOURCES
    }
    return find_ambiguous_assets(
        filter_data_rows(sheet_rows), count_asset_group_rows(tables).checkpoint()
    )


def uncovered_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return indicator assets that match no location path and therefore get no group or forecast."""
    ensure_checkpoint_dir(spark)
    sheet_rows = spark.read.parquet(f"{data_dir}/fleet_indicators.parquet")
    return find_unmatched_assets(
        filter_data_rows(sheet_rows), majority_group(spark, data_dir).checkpoint()
    )


def indicator_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one row per asset and month with its group and responses. Write unmatched assets to `output_dir`."""
    checkpoint_dir = ensure_checkpoint_dir(spark)
    output_dir = output_dir or f"{checkpoint_dir}/indicator_panel-{uuid4()}"
    cleaned = clean_sheet_rows(
        spark.read.parquet(f"{data_dir}/fleet_indicators.parquet")
    )
    asset_groups = majority_group(spark, data_dir).checkpoint()

    find_unmatched_assets(cleaned, asset_groups).write.mode("overwrite").parquet(
        f"{output_dir}/uncovered_assets"
    )
    return join_indicator_groups(cleaned, asset_groups)


# Group assignment from an explicit map


def find_map_violations(group_map: DataFrame) -> DataFrame:
    """Return the blank keys, blank groups and duplicate keys in a group map."""
    key_stats = (
        group_map.select(
            trim_to_null("equipamento").alias("map_key"),
            trim_to_null("grupo").alias("group_id"),
        )
        .groupBy("map_key")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(F.col("group_id").isNull()).alias("n_blank"),
            F.sort_array(F.collect_set("group_id")).alias("group_ids"),
        )
    )
    has_key = F.col("map_key").isNotNull()
    violations = F.array(
        F.when(~has_key, "blank_key"),
        F.when(has_key & (F.col("n_blank") > 0), "blank_group"),
        F.when(has_key & (F.col("n_lines") > 1), "duplicate_key"),
    )
    is_blank_group = F.col("violation") == "blank_group"
    return key_stats.withColumn(
        "violation", F.explode(F.array_compact(violations))
    ).select(
        "violation",
        F.coalesce("map_key", F.lit("")).alias("map_key"),
        F.when(is_blank_group, F.col("n_blank"))
        .otherwise(F.col("n_lines"))
        .alias("n_lines"),
        F.when(is_blank_group, F.array())
        .otherwise(F.col("group_ids"))
        .alias("group_ids"),
    )


def get_valid_mappings(group_map: DataFrame) -> DataFrame:
    """Return the map's `source_key` and `group_id`, excluding all rows with a blank value or a duplicate key."""
    return (
        group_map.groupBy(trim_to_null("equipamento").alias("source_key"))
        .agg(F.when(F.count("*") == 1, F.max(trim_to_null("grupo"))).alias("group_id"))
        .dropna()
    )


def look_up_keys(
    tables: dict[str, DataFrame],
    valid_mappings: DataFrame,
    cleaned: DataFrame | None = None,
) -> DataFrame:
    """Look up each distinct path, and each asset in `cleaned` if provided, in `valid_mappings`.

    Rows are aggregated by key before the join, so a hot path does not skew it.
    """
    key_dfs = [
        table.select(F.lit(source).alias("source"), F.col("tplnr").alias("source_key"))
        for source, table in tables.items()
    ]
    if cleaned is not None:
        asset_key = F.col("asset_id").alias("source_key")
        key_dfs.append(
            cleaned.select(F.lit("fleet_indicators").alias("source"), asset_key)
        )
    status = (
        F.when(F.col("group_id").isNull(), "unmapped")
        .when(F.col("path_group") != F.col("group_id"), "conflict")
        .otherwise("mapped")
    )
    return (
        reduce(DataFrame.unionByName, key_dfs)
        .filter(F.col("source_key").isNotNull())
        .groupBy("source", "source_key")
        .agg(F.count("*").alias("n_rows"))
        .join(valid_mappings, "source_key", "left")
        .withColumn(
            "path_group",
            F.when(
                F.col("source") != "fleet_indicators",
                extract_group_from_path("source_key"),
            ),
        )
        .select(
            "source",
            "source_key",
            "n_rows",
            "group_id",
            "path_group",
            status.alias("status"),
        )
    )


def assign_groups_by_map(
    tables: dict[str, DataFrame], lookups: DataFrame, output_dir: str
) -> dict[str, DataFrame]:
    """Add `month` and the `group_id` from `look_up_keys` to each table, dropping rows where either is null.

    A map too large to broadcast requires a shuffle join, which is skewed when one path has a large share of a
    table's rows. In that case, hot paths are broadcast-joined separately from the evenly distributed rest. The
    result is then staged in `output_dir`, so that each feature-building pass does not repeat the shuffle.
    """
    mapped_keys = lookups.dropna(subset=["group_id"]).withColumnRenamed(
        "source_key", "tplnr"
    )
    n_bytes, n_rows = mapped_keys.agg(
        F.sum(F.octet_length(F.concat("tplnr", "group_id"))), F.sum("n_rows")
    ).first()
    assigned_tables = {}
    for source, table in tables.items():
        dated_rows = table.withColumn(
            "month", parse_month_column(table.columns)
        ).dropna(subset=["month"])
        paths = mapped_keys.filter(F.col("source") == source)
        if n_bytes is None or n_bytes <= MAX_BROADCAST_BYTES:
            assigned_tables[source] = dated_rows.join(
                F.broadcast(paths.select("tplnr", "group_id")), "tplnr"
            )
            continue
        hot_paths = F.broadcast(
            paths.filter(F.col("n_rows") >= n_rows / HOT_PATHS).select(
                "tplnr", "group_id"
            )
        )
        hot_rows = dated_rows.join(hot_paths, "tplnr")
        other_rows = dated_rows.join(hot_paths, "tplnr", "left_anti").join(
            paths.select("tplnr", "group_id"), "tplnr"
        )
        hot_rows.unionByName(other_rows).write.mode("overwrite").parquet(
            f"{output_dir}/located/{source}"
        )
        assigned_tables[source] = table.sparkSession.read.parquet(
            f"{output_dir}/located/{source}"
        )
    return assigned_tables


def validate_group_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the violations in the manually maintained group map. The result is empty if the map is valid."""
    return find_map_violations(spark.read.parquet(f"{data_dir}/group_map.parquet"))


def apply_group_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset and path with its mapped group, flagging unmapped keys and conflicts with the path's group."""
    sheet_rows = spark.read.parquet(f"{data_dir}/fleet_indicators.parquet")
    tables = {
        source: spark.read.parquet(f"{data_dir}/{source}.parquet") for source in SOURCES
    }
    group_map = spark.read.parquet(f"{data_dir}/group_map.parquet")
    return look_up_keys(
        tables, get_valid_mappings(group_map), filter_data_rows(sheet_rows)
    )


# Group assignment from a source's own group column


def _extract_key_and_group(columns: list[str]) -> Column:
    """Build a struct of `source_key` (the asset column if present, otherwise the path) and `own_group`."""
    null_string = F.lit(None).cast("string")
    source_key = next(
        (
            F.col(name).cast("string")
            for name in ("equipamento", "tplnr")
            if name in columns
        ),
        null_string,
    )
    own_group = trim_to_null("grupo") if "grupo" in columns else null_string
    return F.struct(source_key.alias("source_key"), own_group.alias("own_group"))


def load_keyed_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Load the six tables for `validate_own_groups`, with the indicators cleaned and keyed by cleaned asset ID."""
    sources = {
        source: spark.read.parquet(f"{data_dir}/{source}.parquet") for source in SOURCES
    }
    indicators = cast_measures(
        filter_data_rows(spark.read.parquet(f"{data_dir}/fleet_indicators.parquet")),
        MEASURES,
    )
    return sources | {
        "fleet_indicators": indicators.withColumn("equipamento", F.col("asset_id"))
    }


def validate_own_groups(
    sources: dict[str, DataFrame], valid_mappings: DataFrame | None
) -> DataFrame:
    """Validate each source's distinct keys and own groups against the map; `group_id` is null unless `status` is "ok".

    Without a map, own groups are accepted as is, and a source with no group column raises `DataValidationError`.
    """
    sources_with_groups = [
        source for source, rows in sources.items() if "grupo" in rows.columns
    ]
    key_dfs = [
        rows.select(
            F.lit(source).alias("source"),
            _extract_key_and_group(rows.columns).alias("own"),
        ).select("source", "own.*")
        for source, rows in sources.items()
    ]
    counts = (
        reduce(DataFrame.unionByName, key_dfs)
        .groupBy("source", "source_key", "own_group")
        .count()
    )
    own_group = F.col("own_group")
    mapped_group = F.col("group_id")
    if valid_mappings is None:
        for source in sorted(sources.keys() - sources_with_groups):
            raise DataValidationError(
                "it has no group column",
                source=source,
                remedy="add GRUPO or give a group map",
            )
        lookups = counts.withColumn("group_id", own_group)
        is_unmapped = F.lit(False)
    else:
        lookups = counts.join(valid_mappings.hint("merge"), "source_key", "left")
        is_unmapped = F.col("source_key").isNotNull() & mapped_group.isNull()
    status = (
        F.when(
            F.col("source").isin(sources_with_groups) & own_group.isNull(),
            "blank_group",
        )
        .when(is_unmapped, "unmapped")
        .when(own_group != mapped_group, "conflict")
        .when(own_group.isNull() & mapped_group.isNull(), "no_group")
        .otherwise("ok")
    )
    return lookups.select(
        "source",
        "source_key",
        "own_group",
        F.col("count").alias("n_rows"),
        status.alias("status"),
        F.when(status == "ok", F.coalesce(own_group, mapped_group)).alias("group_id"),
    )


def join_validated_groups(rows: DataFrame, validated_groups: DataFrame) -> DataFrame:
    """Join a source's rows to their `group_id` from `validate_own_groups`. Rows with hot keys are never shuffled."""
    n_rows = validated_groups.agg(F.sum("n_rows")).first()[0] or 0
    groups = validated_groups.select(
        F.struct("source_key", "own_group").alias("own_keys"), "group_id", "n_rows"
    )
    hot_keys = F.broadcast(
        groups.filter(F.col("n_rows") >= n_rows / HOT_PATHS).drop("n_rows")
    )
    keyed_rows = rows.drop("group_id").withColumn(
        "own_keys", _extract_key_and_group(rows.columns)
    )
    other_rows = keyed_rows.join(hot_keys, "own_keys", "left_anti").join(
        groups.drop("n_rows").hint("merge"), "own_keys"
    )
    return (
        keyed_rows.join(hot_keys, "own_keys")
        .unionByName(other_rows)
        .dropna(subset=["group_id"])
        .drop("own_keys")
    )
