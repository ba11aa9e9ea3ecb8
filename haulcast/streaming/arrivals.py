"""Incrementally update stored tables as files, operational rows and indicator rows arrive.

Rows may arrive months late and out of order, and none may be dropped, so no stream has a watermark. Aggregations keep
state per result row. The indicator streams are stateless: each micro-batch is merged into the month partitions that it
affects, so their cost does not grow with the history. By default a job processes the available data and stops; with a
`trigger` such as `{"processingTime": "1 minute"}` it keeps running. When restarted with the same `output_dir`, it
resumes from its checkpoint.

Source paths use the glob pattern `{name.parquet}`, which matches a table whether it is a single file or a
directory. Micro-batches are processed in the job's session, because a stateful stream's own session disables
adaptive query execution, and with it skew join handling.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from uuid import uuid4

from dateutil.relativedelta import relativedelta
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcast.functions.cells import (
    parse_number,
    extract_group_from_path,
    parse_month_column,
    trim_whitespace,
)
from haulcast.operators.features import (
    GROUP_MONTH,
    extract_driver_values,
    compute_groups_and_drivers,
)
from haulcast.operators.hierarchy import join_indicator_groups, assign_groups_by_path
from haulcast.operators.indicators import (
    clean_sheet_rows,
    label_next_month,
    get_latest_versions,
)
from haulcast.operators.models import fit_before_holdout
from haulcast.operators.predictors import align_panel
from haulcast.operators.training import compact_training
from haulcast.plans.publishing import load_model, save_model, score
from haulcast.session import ensure_checkpoint_dir, create_lookup_table
from haulcast.settings import DRIVER_FIELDS, MEASURES, RESPONSES, SOURCES, Settings
from haulcast.sources.deliveries import dated_records, parse_delimited, rejected_files

AVAILABLE_NOW = {"availableNow": True}
FILES_PER_BATCH = 1000

# Number of micro-batches between compactions of the assets' latest-row deltas into a snapshot.
COMPACTION_INTERVAL = 16

LANDING_SCHEMA = (
    "file_id bigint, source_name string, file_name string, file_bytes binary"
)
INDICATOR_SCHEMA = (
    "row_id bigint, universe string, ano_mes string, equipamento string, "
    + ", ".join(f"{measure} string" for measure in MEASURES)
)
# Only the location, month, driver and load time columns are read from the operational tables.
OPERATIONAL_SCHEMAS = {
    "ams_counter": "tplnr string, calmonth string, imaindi383 string, loaded_at timestamp_ntz",
    "ams_calendar": "tplnr string, amsyear string, amsmon string, imaindi265 string, loaded_at timestamp_ntz",
    "amc_notifications": "tplnr string, calmonth string, imaindi189 string, loaded_at timestamp_ntz",
    "apr_activities": "tplnr string, calmonth string, imaindi63 string, loaded_at timestamp_ntz",
    "backlog_orders": "tplnr string, calmonth string, imaindi37 string, loaded_at timestamp_ntz",
}


def merge_batch(
    spark: SparkSession,
    updates_df: DataFrame,
    batch_id: int,
    table_dir: str,
    partition_col: str,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> list:
    """Merge a micro-batch into an existing Parquet table exactly once and return the affected partition values.

    `merge_fn` takes the existing rows of those partitions and returns their new contents. `partition_col` must have
    low cardinality. Overwriting a partition is not atomic, so the merged partitions are first staged next to the table
    and a marker records the batch ID. A batch replayed after a restart finds its marker and only repeats the copy,
    so `merge_fn` does not have to be idempotent.
    """
    staging_dir = f"{table_dir}_staged"
    marker_dir = f"{table_dir}_staged_batch"
    updates_df.persist()
    affected_partitions = updates_df.agg(F.collect_set(partition_col)).first()[0]

    spark.range(0).write.mode("ignore").parquet(marker_dir)
    if (
        spark.read.schema("id bigint")
        .parquet(marker_dir)
        .filter(F.col("id") == batch_id)
        .isEmpty()
    ):
        existing_df = (
            spark.read.schema(updates_df.schema)
            .parquet(table_dir)
            .filter(F.col(partition_col).isin(affected_partitions))
        )
        merge_fn(existing_df).hint("rebalance", partition_col).write.mode(
            "overwrite"
        ).parquet(staging_dir)
        spark.range(batch_id, batch_id + 1, numPartitions=1).write.mode(
            "overwrite"
        ).parquet(marker_dir)
    updates_df.unpersist()

    (
        spark.read.schema(updates_df.schema)
        .parquet(staging_dir)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(table_dir)
    )
    return affected_partitions


def upsert_batch(
    spark: SparkSession,
    updates_df: DataFrame,
    batch_id: int,
    table_dir: str,
    keys: Sequence[str],
    partition_col: str,
) -> list:
    """Upsert a micro-batch into the table by `keys`, which must include `partition_col`."""

    def upsert(existing_df: DataFrame) -> DataFrame:
        return existing_df.join(updates_df, list(keys), "left_anti").unionByName(
            updates_df
        )

    return merge_batch(spark, updates_df, batch_id, table_dir, partition_col, upsert)


def merge_indicator_batch(
    spark: SparkSession, cleaned_df: DataFrame, batch_id: int, table_dir: str
) -> list:
    """Merge cleaned sheet rows, keeping the latest version per asset and month, and return the affected months.

    An existing row is kept if the batch has only older versions of it. `n_versions` accumulates across batches.
    """
    updates_df = get_latest_versions(cleaned_df)
    value_cols = [
        name
        for name in updates_df.columns
        if name not in ("asset_id", "month", "n_versions")
    ]

    def merge_latest_versions(existing_df: DataFrame) -> DataFrame:
        return (
            existing_df.unionByName(updates_df)
            .groupBy("asset_id", "month")
            .agg(
                F.max_by(F.struct(*value_cols), "row_id").alias("newest"),
                F.sum("n_versions").alias("n_versions"),
            )
            .select("asset_id", "month", "newest.*", "n_versions")
        )

    return merge_batch(
        spark, updates_df, batch_id, table_dir, "month", merge_latest_versions
    )


def stream_delivered_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Mapping = AVAILABLE_NOW,
) -> DataFrame:
    """Stage the records of incoming export files exactly once and return the counts per source and month."""
    checkpoint_dir = ensure_checkpoint_dir(spark)
    output_dir = output_dir or f"{checkpoint_dir}/stream_delivered_exports-{uuid4()}"
    files_df = (
        spark.readStream.schema(LANDING_SCHEMA)
        .option("maxFilesPerTrigger", FILES_PER_BATCH)
        .parquet(f"{data_dir}/{{landing_files.parquet}}")
    )

    def stage_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Each batch writes to its own directories, so a replay overwrites its rows instead of duplicating them.
        exports_df = parse_delimited(
            batch_df.filter(F.col("source_name").isin(*SOURCES))
        ).persist()
        (
            dated_records(exports_df)
            .select("file_id", "record_no", "header", "cells", "source", "month")
            .write.mode("overwrite")
            .partitionBy("source", "month")
            .parquet(f"{output_dir}/records/batch_id={batch_id}")
        )
        rejected_files(exports_df).write.mode("overwrite").parquet(
            f"{output_dir}/rejected/batch_id={batch_id}"
        )
        exports_df.unpersist()

    empty_records_df = create_lookup_table(
        spark, [], "file_id bigint, batch_id bigint, source string, month date"
    )
    empty_records_df.write.mode("ignore").partitionBy(
        "batch_id", "source", "month"
    ).parquet(f"{output_dir}/records")
    (
        files_df.writeStream.foreachBatch(stage_batch)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(**trigger)
        .start()
        .awaitTermination()
    )
    return (
        spark.read.schema(empty_records_df.schema)
        .parquet(f"{output_dir}/records")
        .groupBy("source", "month")
        .agg(
            F.count("*").alias("n_records"),
            F.count_distinct("file_id").alias("n_files"),
        )
    )


def stream_monthly_drivers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Mapping = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain driver statistics per source, group and month. Late rows count toward their event month."""
    checkpoint_dir = ensure_checkpoint_dir(spark)
    output_dir = output_dir or f"{checkpoint_dir}/stream_monthly_drivers-{uuid4()}"
    table_dir = f"{output_dir}/monthly_drivers"
    keys = ["source", *GROUP_MONTH]
    streams = {
        source: spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", FILES_PER_BATCH)
        .parquet(f"{data_dir}/{{{source}.parquet}}")
        for source, schema in OPERATIONAL_SCHEMAS.items()
    }
    agg_df = (
        extract_driver_values(assign_groups_by_path(streams))
        .groupBy(keys)
        .agg(
            F.count("*").alias("n_rows"),
            F.count("value").alias("value_count"),
            F.coalesce(F.sum("value"), F.lit(0.0)).alias("value_sum"),
            F.avg("value").alias("value_mean"),
            F.min("value").alias("value_min"),
            F.max("value").alias("value_max"),
        )
    )

    create_lookup_table(spark, [], agg_df.schema.toDDL()).write.mode(
        "ignore"
    ).partitionBy("month").parquet(table_dir)
    (
        agg_df.writeStream.outputMode("update")
        .foreachBatch(
            lambda batch_df, batch_id: upsert_batch(
                spark, batch_df, batch_id, table_dir, keys, "month"
            )
        )
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(**trigger)
        .start()
        .awaitTermination()
    )
    return spark.read.schema(agg_df.schema).parquet(table_dir).select(agg_df.columns)


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Mapping = AVAILABLE_NOW,
) -> DataFrame:
    """Count invalid months, missing groups, unparseable driver values and late rows per source and load date."""
    checkpoint_dir = ensure_checkpoint_dir(spark)
    output_dir = output_dir or f"{checkpoint_dir}/stream_quality_monitor-{uuid4()}"
    table_dir = f"{output_dir}/load_quality"
    streams = []
    for source, schema in OPERATIONAL_SCHEMAS.items():
        source_df = (
            spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", FILES_PER_BATCH)
            .parquet(f"{data_dir}/{{{source}.parquet}}")
        )
        streams.append(
            source_df.select(
                F.lit(source).alias("source"),
                F.col("loaded_at").cast("date").alias("load_date"),
                parse_month_column(source_df.columns).alias("month"),
                extract_group_from_path("tplnr").alias("group_id"),
                F.col(DRIVER_FIELDS[source]).alias("cell"),
            )
        )
    severity = (
        F.when(F.col("n_invalid_month") > 0, "ERROR")
        .when(F.col("n_no_group") + F.col("n_bad_driver") > 0, "WARNING")
        .otherwise("INFO")
    )
    counts_df = (
        reduce(DataFrame.unionByName, streams)
        .groupBy("source", "load_date")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("month").isNull()).alias("n_invalid_month"),
            F.count_if(F.col("group_id").isNull()).alias("n_no_group"),
            F.count_if(
                (trim_whitespace("cell") != "") & parse_number("cell").isNull()
            ).alias("n_bad_driver"),
            F.count_if(F.add_months("month", 2) <= F.col("load_date")).alias("n_late"),
        )
        .withColumn("severity", severity)
    )

    # At five rows per day, the table is small enough to overwrite in full after every batch.
    create_lookup_table(spark, [], counts_df.schema.toDDL()).write.mode(
        "ignore"
    ).parquet(table_dir)
    (
        counts_df.writeStream.outputMode("complete")
        .foreachBatch(
            lambda batch_df, _: batch_df.write.mode("overwrite").parquet(table_dir)
        )
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(**trigger)
        .start()
        .awaitTermination()
    )
    return spark.read.parquet(table_dir)


def stream_indicator_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Mapping = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the latest cleaned indicator row per asset and month, regardless of arrival order."""
    checkpoint_dir = ensure_checkpoint_dir(spark)
    output_dir = output_dir or f"{checkpoint_dir}/stream_indicator_upsert-{uuid4()}"
    table_dir = f"{output_dir}/indicators"
    sheet_df = (
        spark.readStream.schema(INDICATOR_SCHEMA)
        .option("maxFilesPerTrigger", FILES_PER_BATCH)
        .parquet(f"{data_dir}/{{fleet_indicators.parquet}}")
    )
    cleaned_df = clean_sheet_rows(sheet_df)
    schema = get_latest_versions(cleaned_df).schema

    create_lookup_table(spark, [], schema.toDDL()).write.mode("ignore").partitionBy(
        "month"
    ).parquet(table_dir)
    (
        cleaned_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: merge_indicator_batch(
                spark, batch_df, batch_id, table_dir
            )
        )
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(**trigger)
        .start()
        .awaitTermination()
    )
    return spark.read.schema(schema).parquet(table_dir).select(schema.names)


def stream_baseline_errors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Mapping = AVAILABLE_NOW,
) -> DataFrame:
    """Update the monthly error metrics of the persistence forecast as actuals arrive or are restated."""
    checkpoint_dir = ensure_checkpoint_dir(spark)
    output_dir = output_dir or f"{checkpoint_dir}/stream_baseline_errors-{uuid4()}"
    indicators_dir = f"{output_dir}/indicators"
    errors_dir = f"{output_dir}/baseline_errors"
    sheet_df = (
        spark.readStream.schema(INDICATOR_SCHEMA)
        .option("maxFilesPerTrigger", FILES_PER_BATCH)
        .parquet(f"{data_dir}/{{fleet_indicators.parquet}}")
    )
    cleaned_df = clean_sheet_rows(sheet_df)
    schema = get_latest_versions(cleaned_df).schema

    def update_errors(batch_df: DataFrame, batch_id: int) -> None:
        changed_months = merge_indicator_batch(
            spark, batch_df, batch_id, indicators_dir
        )
        # A changed month affects its own errors (as the actual) and the next month's (as the forecast).
        one_month = relativedelta(months=1)
        label_months = sorted(
            {*changed_months, *[month + one_month for month in changed_months]}
        )
        required_months = label_months + [month - one_month for month in label_months]
        indicators_df = spark.read.schema(schema).parquet(indicators_dir)
        error = F.col("current_value") - F.col("label")
        errors_df = (
            label_next_month(indicators_df.filter(F.col("month").isin(required_months)))
            .groupBy("response", "label_month")
            .agg(
                F.count(error).alias("n"),
                F.avg(F.abs(error)).alias("mae"),
                F.sqrt(F.avg(error * error)).alias("rmse"),
            )
        )
        # Also write rows for months with no forecast/actual pairs, to overwrite metrics invalidated by a restatement.
        affected_keys = [
            (response, month) for response in RESPONSES for month in label_months
        ]
        (
            create_lookup_table(
                spark, affected_keys, "response string, label_month date"
            )
            .join(errors_df, ["response", "label_month"], "left")
            .fillna({"n": 0})
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("label_month")
            .parquet(errors_dir)
        )

    empty_errors_df = create_lookup_table(
        spark,
        [],
        "response string, label_month date, n bigint, mae double, rmse double",
    )
    empty_errors_df.write.mode("ignore").partitionBy("label_month").parquet(errors_dir)
    create_lookup_table(spark, [], schema.toDDL()).write.mode("ignore").partitionBy(
        "month"
    ).parquet(indicators_dir)
    (
        cleaned_df.writeStream.foreachBatch(update_errors)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(**trigger)
        .start()
        .awaitTermination()
    )
    return (
        spark.read.schema(empty_errors_df.schema)
        .parquet(errors_dir)
        .filter(F.col("n") > 0)
        .select(empty_errors_df.columns)
    )


def stream_latest_forecasts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Mapping = AVAILABLE_NOW,
    settings: Settings = Settings(),
) -> DataFrame:
    """Refresh an asset's availability forecast with a saved model whenever its latest month arrives.

    Each asset's latest indicator row is stored separately from its forecast. On every start, the job rebuilds the
    model, groups and predictors and rescores all stored rows, so a resumed run gives the same result as a fresh one.

    Both tables are ring buffers of `slot` partitions, and an asset's latest row takes precedence. A micro-batch writes
    only its own delta to one slot, which a replay overwrites. Every `COMPACTION_INTERVAL` batches, it instead compacts
    all slots into one of two alternating snapshots.
    """
    checkpoint_dir = ensure_checkpoint_dir(spark)
    output_dir = output_dir or f"{checkpoint_dir}/stream_latest_forecasts-{uuid4()}"
    rows_dir = f"{output_dir}/latest_rows"
    forecasts_dir = f"{output_dir}/latest_forecasts"
    history_df = clean_sheet_rows(
        spark.read.parquet(f"{data_dir}/fleet_indicators.parquet")
    )
    tables = {
        source: spark.read.parquet(f"{data_dir}/{source}.parquet") for source in SOURCES
    }

    # Groups, predictors and the model are built in batch mode from all data loaded so far.
    groups, drivers = compute_groups_and_drivers(tables)
    groups = groups.select("asset_id", "group_id").checkpoint()
    panel = align_panel(
        join_indicator_groups(history_df, groups), drivers, settings.max_lag
    )
    data = compact_training(panel, settings, ["df_real"])
    saved_models = []
    for model in fit_before_holdout(data):
        save_model(model, data, None, f"{output_dir}/model", settings)
        saved_models.append(load_model(spark, f"{output_dir}/model"))

    sheet_df = (
        spark.readStream.schema(INDICATOR_SCHEMA)
        .option("maxFilesPerTrigger", FILES_PER_BATCH)
        .parquet(f"{data_dir}/{{fleet_indicators.parquet}}")
    )
    empty_df = create_lookup_table(
        spark,
        [],
        "asset_id string, month date, row_id bigint, df_real double, slot int",
    )

    def score_rows(df: DataFrame) -> DataFrame:
        panel_df = df.filter(F.col("month") >= F.lit(panel.first_month)).join(
            groups.hint("merge"), "asset_id"
        )
        return score(panel._replace(rows=panel_df), saved_models).withColumnRenamed(
            "df_real", "current_value"
        )

    def refresh_forecasts(batch_df: DataFrame, batch_id: int) -> None:
        generation, slot = divmod(batch_id, COMPACTION_INTERVAL)
        if slot == 0:
            slot = -1 - generation % 2
            other_slots_df = (
                batch_df.sparkSession.read.schema(empty_df.schema)
                .parquet(rows_dir)
                .filter(F.col("slot") != slot)
            )
            batch_df = batch_df.unionByName(other_slots_df, allowMissingColumns=True)
        latest_df = batch_df.groupBy("asset_id").agg(
            F.max(F.struct("month", "row_id", "df_real")).alias("latest")
        )
        latest_df.select("asset_id", "latest.*").write.mode("overwrite").parquet(
            f"{rows_dir}/slot={slot}"
        )
        updates_df = spark.read.parquet(f"{rows_dir}/slot={slot}")
        score_rows(updates_df).write.mode("overwrite").parquet(
            f"{forecasts_dir}/slot={slot}"
        )

    empty_df.write.mode("ignore").partitionBy("slot").parquet(rows_dir)
    rescored_df = score_rows(spark.read.schema(empty_df.schema).parquet(rows_dir))
    rescored_df.write.option("partitionOverwriteMode", "static").parquet(
        forecasts_dir, "overwrite", partitionBy="slot"
    )
    (
        clean_sheet_rows(sheet_df)
        .writeStream.foreachBatch(refresh_forecasts)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(**trigger)
        .start()
        .awaitTermination()
    )
    forecast_struct = F.struct(
        "group_id", "reference_month", "forecast_month", "current_value", "predicted"
    )
    return (
        spark.read.schema(rescored_df.schema)
        .parquet(forecasts_dir)
        .groupBy("asset_id")
        .agg(
            F.max_by(forecast_struct, F.struct("reference_month", "row_id")).alias(
                "current"
            )
        )
        .select("asset_id", "current.*")
    )
