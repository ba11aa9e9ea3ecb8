"""Run data quality checks on the raw sources to determine whether they are suitable for modelling.

The audit covers the four cleaned indicator universes and the five raw operational tables.
Every check pre-aggregates by cell value or key, so a heavily skewed value is shuffled as one row
per partition. `tables` is always a dictionary of raw operational tables keyed by source name.
"""

import logging
from functools import partial, reduce
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulcast.functions.cells import (
    parse_measurement,
    extract_group_from_path,
    parse_month_column,
    trim_whitespace,
)
from haulcast.operators.features import name_fields, unpivot_fields
from haulcast.operators.hierarchy import (
    count_asset_group_rows,
    find_ambiguous_assets,
    find_map_violations,
    find_unmatched_assets,
    validate_own_groups,
    join_validated_groups,
    look_up_keys,
    get_valid_mappings,
)
from haulcast.operators.indicators import (
    PERCENT_PREFIXES,
    SHEET_COLUMNS,
    clean_sheet_rows,
    filter_data_rows,
    count_coerced_cells,
)
from haulcast.session import (
    ensure_checkpoint_dir,
    run_concurrently,
    create_lookup_table,
)
from haulcast.settings import (
    MEASURES,
    RESPONSES,
    SOURCES,
    UNIVERSES,
    DataValidationError,
    Settings,
)

logger = logging.getLogger(__name__)

FINDING_SCHEMA = "source string, category string, field string, value bigint, severity string, message string"

# Columns required to map each table's rows to a month and to an asset or group.
REQUIRED_COLUMNS = {
    "fleet_indicators": ("row_id", "universe", "ano_mes", "equipamento", *RESPONSES),
    "ams_counter": ("tplnr", "calmonth"),
    "ams_calendar": ("tplnr", "amsyear", "amsmon"),
    "amc_notifications": ("tplnr", "calmonth"),
    "apr_activities": ("tplnr", "calmonth"),
    "backlog_orders": ("tplnr", "calmonth"),
    "group_map": ("equipamento", "grupo"),
}


# Column checks


def _list_source_fields(tables: dict[str, DataFrame]) -> list[tuple[str, str]]:
    return [
        (source, name)
        for source, table in tables.items()
        for name in table.columns
        if name != "loaded_at"
    ]


def profile_columns(
    tables: dict[str, DataFrame], cleaned_df: DataFrame | None = None
) -> DataFrame:
    """Count null, distinct and invalid numeric values per source and field in a single scan."""
    fields = _list_source_fields(tables)
    value_counts_df = name_fields(
        unpivot_fields(tables, fields).groupBy("field_no", "cell").count(), fields
    )
    if cleaned_df is not None:
        string_cols = [
            F.col(name).cast("string") for name in ("month", "asset_id", *MEASURES)
        ]
        cells_df = cleaned_df.unpivot(
            F.col("universe").alias("source"), string_cols, "field", "cell"
        )
        value_counts_df = value_counts_df.unionByName(
            cells_df.groupBy("source", "field", "cell").count()
        )

    reading = F.col("reading")
    is_filled = trim_whitespace("cell") != ""
    conditions = {
        "n_null": F.col("cell").isNull(),
        "n_filled": is_filled,
        "n_unparsable": is_filled & reading.isNull(),
        "n_infinite": F.abs(reading) == float("inf"),
        "n_negative": reading < 0,
        "n_over_100": (reading > 100)
        & F.substring("field", 1, 2).isin(*PERCENT_PREFIXES),
    }
    n_rows = F.col("n_rows")
    n_distinct = F.col("n_distinct")
    n_filled = F.col("n_filled")
    return (
        value_counts_df.withColumn("reading", parse_measurement("cell"))
        .groupBy("source", "field")
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("cell").alias("n_distinct"),
            *[
                F.sum(F.when(cond, F.col("count")).otherwise(0)).alias(name)
                for name, cond in conditions.items()
            ],
        )
        .withColumns(
            {
                "is_constant": (n_distinct <= 1) & (n_rows > 1),
                "is_near_unique": (n_rows >= 10) & (100 * n_distinct > 95 * n_rows),
                "is_numeric": (n_filled > 0)
                & (100 * F.col("n_unparsable") <= 5 * n_filled),
            }
        )
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, null and exact distinct counts per column, flagging constant and near-unique columns."""
    cleaned_df = clean_sheet_rows(
        spark.read.parquet(f"{data_dir}/fleet_indicators.parquet"), MEASURES
    )
    tables = {
        source: spark.read.parquet(f"{data_dir}/{source}.parquet") for source in SOURCES
    }

    source_dfs = {**tables, **dict.fromkeys(UNIVERSES, cleaned_df)}
    data_types_df = create_lookup_table(
        spark,
        [
            (source, field, data_type)
            for source, df in source_dfs.items()
            for field, data_type in df.dtypes
        ],
        "source string, field string, data_type string",
    )
    profile_df = profile_columns(tables, cleaned_df).join(
        F.broadcast(data_types_df), ["source", "field"]
    )
    return profile_df.select(
        "source",
        "field",
        "data_type",
        "n_rows",
        "n_null",
        "n_distinct",
        "is_constant",
        "is_near_unique",
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each operational column's cardinality with HyperLogLog sketches, without shuffling cell values."""
    tables = {
        source: spark.read.parquet(f"{data_dir}/{source}.parquet") for source in SOURCES
    }
    is_near_unique = (F.col("n_rows") >= 10) & (
        100 * F.col("approx_distinct") > 95 * F.col("n_rows")
    )
    fields = _list_source_fields(tables)
    return (
        unpivot_fields(tables, fields)
        .groupBy("field_no")
        .agg(
            F.count("*").alias("n_rows"),
            F.count("cell").alias("n_filled"),
            F.approx_count_distinct("cell", rsd=0.01).alias("approx_distinct"),
        )
        .withColumn("likely_near_unique", is_near_unique)
        .transform(name_fields, fields)
    )


def audit_numeric_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unparsable, infinite and out-of-range values in each numeric operational column."""
    ensure_checkpoint_dir(spark)
    tables = {
        source: spark.read.parquet(f"{data_dir}/{source}.parquet") for source in SOURCES
    }
    numeric_profile_df = (
        profile_columns(tables).filter(F.col("is_numeric")).checkpoint()
    )

    # To collect samples, rescan only the columns known to contain unparsable values.
    unparsable_fields = (
        numeric_profile_df.filter(F.col("n_unparsable") > 0)
        .select("source", "field")
        .collect()
    )
    sample_window = Window.partitionBy("field_no").orderBy("cell")
    samples_df = (
        unpivot_fields(tables, unparsable_fields)
        .filter((trim_whitespace("cell") != "") & parse_measurement("cell").isNull())
        .distinct()
        .withColumn("position", F.row_number().over(sample_window))
        .filter(F.col("position") <= 3)
        .groupBy("field_no")
        .agg(F.sort_array(F.collect_list("cell")).alias("samples"))
        .transform(name_fields, unparsable_fields)
    )
    has_invalid_values = (
        F.greatest("n_unparsable", "n_infinite", "n_negative", "n_over_100") > 0
    )
    return numeric_profile_df.join(samples_df, ["source", "field"], "left").select(
        "source",
        "field",
        "n_filled",
        "n_unparsable",
        F.coalesce("samples", F.array()).alias("samples"),
        "n_infinite",
        "n_negative",
        "n_over_100",
        F.when(has_invalid_values, "WARNING").otherwise("INFO").alias("severity"),
    )


def indicator_consistency(
    spark: SparkSession, data_dir: str, tolerance: float = 0.02
) -> DataFrame:
    """Recompute each indicator from the hours in the same sheet row and count the mismatches.

    Range checks cannot detect a wrong formula or a percentage exported as a fraction. A value matches if it is
    within the relative `tolerance` of the recomputed value, or within 0.1, since the sheets round hours to 0.1.
    """
    cleaned_df = clean_sheet_rows(
        spark.read.parquet(f"{data_dir}/fleet_indicators.parquet"), MEASURES
    )
    available_hours = F.col("ht_real") - F.col("hm_real")
    operating_hours = F.col("ho")
    formulas = {
        "df_real": F.try_divide(100 * available_hours, "ht_real"),
        "uf_real": F.try_divide(100 * operating_hours, available_hours),
        "ro_real": F.try_divide(100 * operating_hours, "ht_real"),
        "mtbf_real": F.try_divide(operating_hours, "nic_vmina"),
        "mttr": F.try_divide("hmc_real", "nic_vmina"),
    }
    comparisons = [
        F.struct(
            F.lit(name).alias("field"),
            F.col(name).alias("reported"),
            formula.alias("recomputed"),
        )
        for name, formula in formulas.items()
    ]
    reported = F.col("reported")
    recomputed = F.col("recomputed")
    margin = F.greatest(tolerance * F.abs(recomputed), F.lit(0.1))
    is_inconsistent = F.abs(reported - recomputed) > margin
    is_fraction = F.substring("field", 1, 2).isin(*PERCENT_PREFIXES) & (
        F.abs(100 * reported - recomputed) <= margin
    )
    return (
        cleaned_df.select("universe", F.inline(F.array(*comparisons)))
        .dropna()
        .groupBy("universe", "field")
        .agg(
            F.count("*").alias("n_checked"),
            F.count_if(is_inconsistent).alias("n_inconsistent"),
            F.count_if(is_inconsistent & is_fraction).alias("n_fractions"),
            F.max(F.abs(reported - recomputed)).alias("max_difference"),
        )
        .withColumn(
            "severity", F.when(F.col("n_inconsistent") > 0, "WARNING").otherwise("INFO")
        )
    )


# Period and key checks


def count_rows_by_month(tables: dict[str, DataFrame]) -> DataFrame:
    """Count rows per source and month, in total and with both a valid month and a group in their path.

    Rows without a valid month are counted under a null month.
    """
    month_dfs = [
        table.select(
            F.lit(source).alias("source"),
            parse_month_column(table.columns).alias("month"),
            "tplnr",
        )
        for source, table in tables.items()
    ]
    has_month_and_group = (
        F.col("month").isNotNull() & extract_group_from_path("tplnr").isNotNull()
    )
    return (
        reduce(DataFrame.unionByName, month_dfs)
        .groupBy("source", "month")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(has_month_and_group).alias("n_located"),
        )
    )


def check_periods(tables: dict[str, DataFrame], cleaned_df: DataFrame) -> DataFrame:
    """Return each source's month range and invalid-month row count, and the number of months common to all sources."""
    indicator_counts_df = cleaned_df.groupBy(
        F.col("universe").alias("source"), "month"
    ).agg(F.count("*").alias("n_rows"))
    month_counts_df = (
        count_rows_by_month(tables)
        .drop("n_located")
        .unionByName(indicator_counts_df)
        .checkpoint()
    )
    n_sources = month_counts_df.select("source").distinct().count()
    n_common_months = (
        month_counts_df.dropna()
        .groupBy("month")
        .count()
        .filter(F.col("count") == n_sources)
        .count()
    )

    has_period_error = (F.col("n_invalid") > 0) | (F.col("common_months") == 0)
    return (
        month_counts_df.groupBy("source")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum(F.when(F.col("month").isNull(), F.col("n_rows")).otherwise(0)).alias(
                "n_invalid"
            ),
            F.count("month").cast("int").alias("n_months"),
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
        )
        .withColumn("common_months", F.lit(n_common_months))
        .withColumn("severity", F.when(has_period_error, "ERROR").otherwise("INFO"))
    )


def check_duplicate_keys(
    tables: dict[str, DataFrame], cleaned_df: DataFrame
) -> DataFrame:
    """Count the rows in each source with a duplicate (month, asset) or (month, path) key."""
    key_dfs = [cleaned_df.select("universe", F.col("month").cast("string"), "asset_id")]
    for source, table in tables.items():
        if "calmonth" in table.columns:
            key_dfs.append(table.select(F.lit(source), "calmonth", "tplnr"))
    is_duplicate = F.col("count") > 1
    return (
        reduce(DataFrame.union, key_dfs)
        .toDF("source", "month", "place")
        .groupBy("source", "month", "place")
        .count()
        .groupBy("source")
        .agg(
            F.sum("count").alias("n_rows"),
            F.count_if(is_duplicate).alias("duplicated_keys"),
            F.sum(F.when(is_duplicate, F.col("count")).otherwise(0)).alias(
                "duplicate_rows"
            ),
            F.max("count").alias("largest_key_rows"),
        )
        .withColumn(
            "severity", F.when(F.col("duplicate_rows") > 0, "WARNING").otherwise("INFO")
        )
    )


def resolve_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each operational source's month format and count its rows per month."""
    tables = {
        source: spark.read.parquet(f"{data_dir}/{source}.parquet") for source in SOURCES
    }
    return count_rows_by_month(tables)


def audit_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every source has valid months and that all sources have at least one month in common."""
    ensure_checkpoint_dir(spark)
    sheet_df = spark.read.parquet(f"{data_dir}/fleet_indicators.parquet")
    tables = {
        source: spark.read.parquet(f"{data_dir}/{source}.parquet") for source in SOURCES
    }
    return check_periods(tables, filter_data_rows(sheet_df))


def audit_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's duplicate key counts and the row count of its most frequent key."""
    sheet_df = spark.read.parquet(f"{data_dir}/fleet_indicators.parquet")
    calmonth_sources = [
        source for source in SOURCES if "calmonth" in REQUIRED_COLUMNS[source]
    ]
    tables = {
        source: spark.read.parquet(f"{data_dir}/{source}.parquet")
        for source in calmonth_sources
    }
    return check_duplicate_keys(tables, filter_data_rows(sheet_df))


# Data quality gate


def _to_findings(
    check_df: DataFrame, *finding_specs: tuple[str, Column, Column | str, str]
) -> DataFrame:
    """Explode each row of a check result into one finding per (category, value, severity, message) spec."""
    finding_structs = [
        F.struct(
            F.lit(category).alias("category"),
            (F.col("field") if "field" in check_df.columns else F.lit("")).alias(
                "field"
            ),
            value.cast("long").alias("value"),
            F.lit(severity).alias("severity"),
            F.lit(message).alias("message"),
        )
        for category, value, severity, message in finding_specs
    ]
    return check_df.select("source", F.inline(F.array(*finding_structs)))


def _source_findings(
    sheet_df: DataFrame, cleaned_df: DataFrame, tables: dict[str, DataFrame]
) -> list[DataFrame]:
    profile_df = profile_columns(tables, cleaned_df).checkpoint()
    expected_df = create_lookup_table(
        cleaned_df.sparkSession,
        [(name,) for name in UNIVERSES + SOURCES],
        "source string",
    )
    periods_df = expected_df.join(
        check_periods(tables, cleaned_df), "source", "left"
    ).checkpoint()
    overlap_df = periods_df.agg(
        F.lit("all").alias("source"),
        F.zeroifnull(F.max("common_months")).alias("months"),
    )
    overlap_severity = F.when(F.col("months") == 0, "ERROR").otherwise("INFO")
    n_distinct = F.col("n_distinct")
    return [
        _to_findings(
            periods_df,
            ("rows", F.col("n_rows"), "INFO", "rows in the source"),
            (
                "missing",
                F.col("n_rows").isNull(),
                "ERROR",
                "the source has no rows; load it again",
            ),
            ("period", F.col("n_invalid"), "ERROR", "rows without a valid month"),
        ),
        _to_findings(
            overlap_df,
            (
                "common_months",
                F.col("months"),
                overlap_severity,
                "months in every source",
            ),
        ),
        _to_findings(
            profile_df,
            ("nulls", F.col("n_null"), "WARNING", "null cells"),
            (
                "constant",
                F.when(F.col("is_constant"), n_distinct),
                "INFO",
                "the column never varies",
            ),
            (
                "near_unique",
                F.when(F.col("is_near_unique"), n_distinct),
                "INFO",
                "almost all cells differ",
            ),
        ),
        _to_findings(
            profile_df.filter(F.col("is_numeric") & F.col("source").isin(*SOURCES)),
            (
                "unparsable",
                F.col("n_unparsable"),
                "WARNING",
                "cells of a numeric column that are no numbers",
            ),
            ("infinite", F.col("n_infinite"), "WARNING", "infinite cells"),
            ("negative", F.col("n_negative"), "WARNING", "negative cells"),
            ("over_100", F.col("n_over_100"), "WARNING", "percentages above 100"),
        ),
        _to_findings(
            count_coerced_cells(sheet_df).withColumnRenamed("universe", "source"),
            ("coercion", F.col("n_lost"), F.col("severity"), "cells lost in cleaning"),
        ),
        _to_findings(
            check_duplicate_keys(tables, cleaned_df),
            (
                "duplicate",
                F.col("duplicate_rows"),
                "WARNING",
                "rows that share their month and place",
            ),
        ),
    ]


def _grouping_findings(
    cleaned_df: DataFrame, tables: dict[str, DataFrame], group_map: DataFrame | None
) -> list[DataFrame]:
    if group_map is None:
        source, group_counts_df = (
            "hierarchy",
            count_asset_group_rows(tables).checkpoint(),
        )
        checks = [
            (
                "ambiguous",
                find_ambiguous_assets(cleaned_df, group_counts_df),
                "assets that the paths place in several groups",
            ),
            (
                "uncovered",
                find_unmatched_assets(cleaned_df, group_counts_df),
                "assets that no path names",
            ),
        ]
    else:
        source, lookups_df = "group_map", look_up_keys(
            tables, get_valid_mappings(group_map), cleaned_df
        )
        checks = [
            (
                "violations",
                find_map_violations(group_map),
                "blank or repeated entries in the map",
            ),
            (
                "unmapped",
                lookups_df.filter(F.col("status") == "unmapped"),
                "assets and paths that the map lacks",
            ),
        ]
    return [
        _to_findings(
            violations_df.agg(
                F.lit(source).alias("source"), F.count("*").alias("n_offenders")
            ),
            (category, F.col("n_offenders"), "ERROR", message),
        )
        for category, violations_df, message in checks
    ]


def run_audit_gate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
    group_findings: DataFrame | None = None,
) -> DataFrame:
    """Write and return all audit findings; `run_status` is `audit_only` if any is an ERROR, else `passed`.

    An unreadable table is reported as a finding and audited as empty; a missing required column is reported
    as a finding and audited as null. This lets a single run report every problem. If provided, the
    `group_findings` written by `validate_source_groups` replace the hierarchy path or group map checks.
    """
    checkpoint_dir = ensure_checkpoint_dir(spark)
    output_dir = output_dir or f"{checkpoint_dir}/audit_gate_run-{uuid4()}"
    tables, load_findings = {}, []
    for name in ["fleet_indicators", *SOURCES] + (
        ["group_map"] if settings.use_group_map else []
    ):
        path = f"{data_dir}/{name}.parquet"
        try:
            table = spark.read.parquet(path)
            missing_columns = [
                column
                for column in REQUIRED_COLUMNS[name]
                if column not in table.columns
            ]
            tables[name] = table.withColumns(
                dict.fromkeys(missing_columns, F.lit(None).cast("string"))
            )
            errors = [
                (
                    "missing_column",
                    column,
                    f"{name} at {path} lacks {column}; export it again with that column",
                )
                for column in missing_columns
            ]
        except (PySparkException, Py4JJavaError):
            logger.exception("Cannot load %s", path)
            tables[name] = create_lookup_table(
                spark,
                [],
                ", ".join(f"{column} string" for column in REQUIRED_COLUMNS[name]),
            )
            errors = [
                (
                    "load_failure",
                    "",
                    f"{name} at {path} cannot be read; load a Parquet table there",
                )
            ]
        load_findings += [
            (name, category, field, 1, "ERROR", message)
            for category, field, message in errors
        ]

    group_map = tables.pop("group_map", None)
    sheet_df = tables.pop("fleet_indicators")
    missing_columns = [name for name in SHEET_COLUMNS if name not in sheet_df.columns]
    sheet_df = sheet_df.withColumns(
        dict.fromkeys(missing_columns, F.lit(None).cast("string"))
    )
    cleaned_df = clean_sheet_rows(sheet_df, MEASURES).checkpoint()

    finding_dfs = _source_findings(sheet_df, cleaned_df, tables)
    if group_findings is None:
        finding_dfs += _grouping_findings(cleaned_df, tables, group_map)
    else:
        counts_df = group_findings.groupBy("source", "category", "severity").agg(
            F.count("*").alias("value")
        )
        finding_dfs.append(
            counts_df.withColumns(
                {"field": F.lit(""), "message": F.lit("keys listed in group_findings")}
            )
        )
    is_reported_when_zero = F.col("category").isin("constant", "common_months")
    findings_df = (
        reduce(
            DataFrame.unionByName,
            finding_dfs,
            create_lookup_table(spark, load_findings, FINDING_SCHEMA),
        )
        .filter((F.col("value") > 0) | (is_reported_when_zero & (F.col("value") == 0)))
        .checkpoint()
    )
    n_errors = findings_df.filter(F.col("severity") == "ERROR").count()
    report_df = findings_df.withColumn(
        "run_status", F.lit("audit_only" if n_errors else "passed")
    )
    report_df.write.mode("overwrite").parquet(f"{output_dir}/audit")
    if n_errors:
        logger.error(
            "The audit failed with %d errors; see %s/audit", n_errors, output_dir
        )
    return spark.read.parquet(f"{output_dir}/audit")


def validate_source_groups(
    sources: dict[str, DataFrame],
    group_map: DataFrame | None,
    output_dir: str,
    override: bool = False,
) -> DataFrame:
    """Assign groups to sources that may have their own `equipamento` or `grupo`, and return each key's `status`.

    Blank groups, unmapped keys, conflicts with the group map and violations in the map itself are written to
    `group_findings` as errors and raise `DataValidationError` unless `override` is set. Each source's valid rows
    are then written to `grouped/<source>`.
    """
    spark = next(iter(sources.values())).sparkSession
    ensure_checkpoint_dir(spark)
    keys_df = validate_own_groups(
        sources, None if group_map is None else get_valid_mappings(group_map)
    ).checkpoint()

    findings_df = keys_df.filter(
        F.col("status").isin("blank_group", "unmapped", "conflict")
    ).select(
        "source", F.col("status").alias("category"), "source_key", "own_group", "n_rows"
    )
    if group_map is not None:
        violations_df = find_map_violations(group_map).select(
            F.lit("group_map"),
            "violation",
            "map_key",
            F.array_join("group_ids", ", "),
            "n_lines",
        )
        findings_df = findings_df.union(violations_df)
    findings_df.withColumn("severity", F.lit("ERROR")).write.mode("overwrite").parquet(
        f"{output_dir}/group_findings"
    )
    n_errors = spark.read.parquet(f"{output_dir}/group_findings").count()
    if n_errors and not override:
        raise DataValidationError(
            f"{n_errors} keys have no sound group",
            source="groups",
            remedy=f"correct the keys listed in {output_dir}/group_findings",
        )

    def write_grouped_source(source: str) -> None:
        grouped_df = join_validated_groups(
            sources[source], keys_df.filter(F.col("source") == source)
        )
        grouped_df.write.mode("overwrite").parquet(f"{output_dir}/grouped/{source}")

    run_concurrently(
        spark, [partial(write_grouped_source, source) for source in sources]
    )
    return keys_df.withColumn(
        "run_status", F.lit("audit_only" if n_errors else "passed")
    )
