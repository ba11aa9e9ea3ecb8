"""Point-in-time replay of every past monthly cycle, using only the rows loaded by then.

A regular backtest sees today's history, including late-arriving rows and restatements, so it overstates model
accuracy. Here each cycle is treated as a separate fleet by prefixing its group IDs and response names with the cycle.
The regular pipeline steps then rebuild all cycles at once, with one scan of the tables and shared passes for all fits.

Only aggregates and indicator rows are replicated per cycle, never operational rows. They are first partitioned by
group, so the task that explodes them also aggregates them, and only per-cycle group-month aggregates are shuffled.
"""

import math
from datetime import date
from functools import partial
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcast.functions.statistics import constant_array
from haulcast.operators.backtests import rolling_origin_backtest
from haulcast.operators.features import (
    GROUP_MONTH,
    summarize_driver_aggregates,
    aggregate_drivers,
)
from haulcast.operators.hierarchy import join_indicator_groups
from haulcast.operators.indicators import (
    filter_data_rows,
    label_next_month,
    get_latest_versions,
    cast_measures,
)
from haulcast.operators.models import ELASTIC_NET, END, Forecast, fit_models, predict
from haulcast.operators.predictors import Panel, add_lags
from haulcast.operators.training import TrainingWindow, Trial, split_panel
from haulcast.session import (
    ensure_checkpoint_dir,
    run_concurrently,
    create_lookup_table,
)
from haulcast.settings import RESPONSES, SOURCES, Settings

# A predictor counts as revised if its value has changed by more than this.
REVISION_TOLERANCE = 1e-6

# Maximum number of exploded rows per task, small enough to sort without spilling.
COPIES_PER_TASK = 2_000_000

# Keys that distinguish an asset's per-cycle histories. `home`, the asset's current group, is included so that Spark
# knows the rows are already co-partitioned.
HISTORY_KEYS = ["home", "cycle"]


class Replay(NamedTuple):
    """The replayed `cycles` and their compact panels, combined into one panel whose rows have a `cycle` column.

    The panel's vectors include the sentinel cycle `END`, which covers all loaded rows. `indicators` holds that cycle's
    indicator rows, and `today` the subset that falls within its panel.
    """

    cycles: list[date]
    panel: Panel
    today: DataFrame
    indicators: DataFrame


def _add_cycle_prefix(col_name: str, cycle: Column) -> Column:
    return F.concat(cycle.cast("string"), F.lit("/"), col_name)


def _extract_cycle(col_name: str) -> Column:
    return F.to_date(F.substring_index(col_name, "/", 1))


def _strip_cycle_prefix(col_name: str) -> Column:
    return F.substr(col_name, F.lit(len(f"{END}/") + 1))


def _explode_by_cycle(
    df: DataFrame, cycles: list[date], key_cols: list[str]
) -> DataFrame:
    """Replicate each row for every cycle from its `load_month` onward, prefixing `key_cols` with the cycle."""
    visible_cycles = F.filter(
        constant_array(map(str, cycles), "date"),
        lambda cycle: cycle >= F.col("load_month"),
    )
    exploded_df = df.withColumn(
        "cycle", F.explode(F.array_append(visible_cycles, F.lit(END)))
    )
    return exploded_df.withColumns(
        {name: _add_cycle_prefix(name, F.col("cycle")) for name in key_cols}
    )


def _repartition_for_explode(df: DataFrame, n_copies: int, *keys: str) -> DataFrame:
    """Range-partition by `keys` into enough partitions for the `n_copies` rows that the explode will produce."""
    n_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_copies / COPIES_PER_TASK),
    )
    return df.repartitionByRange(n_partitions, *keys)


def _get_point_in_time_indicators(
    versions: DataFrame, groups: DataFrame, n_copies: int
) -> DataFrame:
    """Return the latest version of each asset-month as of each cycle, with the asset's group in that cycle.

    Each asset is shuffled as a single row with arrays of its versions and groups. The number of months bounds the
    size of those arrays.
    """
    memberships_df = groups.groupBy("asset_id").agg(
        F.max_by("group_id", "cycle").alias("home"),
        F.collect_list(
            F.when(F.col("cycle") != END, F.struct("cycle", "group_id"))
        ).alias("memberships"),
    )
    assets_df = (
        versions.groupBy("asset_id")
        .agg(
            F.collect_list(F.struct(*versions.drop("asset_id").columns)).alias(
                "versions"
            )
        )
        .join(memberships_df.hint("merge"), "asset_id")
        .checkpoint()
    )
    exploded_df = (
        _repartition_for_explode(assets_df, n_copies, "home", "asset_id")
        .select("home", "asset_id", "versions", F.inline("memberships"))
        .select(*HISTORY_KEYS, "asset_id", "group_id", F.inline("versions"))
        .filter(F.col("cycle") >= F.col("load_month"))
    )
    return get_latest_versions(exploded_df, ["group_id"], HISTORY_KEYS).drop(
        "row_id", "universe", "n_versions"
    )


def rebuild_panels(spark: SparkSession, data_dir: str, settings: Settings) -> Replay:
    """Rebuild the compact panel as of every cycle and as of today."""
    tables = {
        name: spark.read.parquet(f"{data_dir}/{name}.parquet").withColumn(
            "load_month", F.trunc("loaded_at", "month")
        )
        for name in ("fleet_indicators", *SOURCES)
    }
    sheet_df = tables.pop("fleet_indicators")
    cycles, n_rows = sheet_df.agg(
        F.sort_array(F.collect_set("load_month")), F.count("*")
    ).first()

    versions = get_latest_versions(
        cast_measures(filter_data_rows(sheet_df), RESPONSES), keys=["load_month"]
    ).drop("n_versions")
    agg_df = aggregate_drivers(tables, ["load_month"])
    versions, agg_df = run_concurrently(spark, [versions.checkpoint, agg_df.checkpoint])
    agg_df = _repartition_for_explode(
        agg_df, agg_df.count() * (len(cycles) + 1), "group_id", "asset_id"
    ).checkpoint()
    groups, drivers = summarize_driver_aggregates(
        _explode_by_cycle(agg_df, cycles, ["asset_id", "group_id"])
    )
    groups = groups.select(
        _extract_cycle("asset_id").alias("cycle"),
        _strip_cycle_prefix("asset_id").alias("asset_id"),
        "group_id",
    )
    lagged = add_lags(drivers, settings.max_lag)
    vectors, groups = run_concurrently(
        spark, [lagged.vectors.checkpoint, groups.checkpoint]
    )

    first_month = F.add_months(F.min("month"), settings.max_lag).alias("first_month")
    cycle_starts_df = vectors.groupBy(_extract_cycle("group_id").alias("of_cycle")).agg(
        first_month
    )
    indicators = join_indicator_groups(
        versions, groups.filter(F.col("cycle") == END)
    ).withColumn("cycle", F.lit(END))
    as_of_df, indicators, cycle_starts_df = run_concurrently(
        spark,
        [
            partial(
                _get_point_in_time_indicators, versions, groups, n_rows * len(cycles)
            ),
            indicators.checkpoint,
            cycle_starts_df.checkpoint,
        ],
    )
    in_panel = (F.col("cycle") == F.col("of_cycle")) & (
        F.col("month") >= F.col("first_month")
    )
    panel_df, current_df = (
        df.join(F.broadcast(cycle_starts_df), in_panel, "left_semi")
        for df in (as_of_df, indicators)
    )
    return Replay(
        cycles, Panel(panel_df, vectors, lagged.features, None), current_df, indicators
    )


def _count_revisions(as_of_col: str, current_col: str) -> Column:
    def is_revised(old: Column, new: Column) -> Column:
        return F.coalesce(
            F.abs(old - new) > REVISION_TOLERANCE, old.isNull() != new.isNull()
        )

    return F.size(
        F.filter(
            F.zip_with(as_of_col, current_col, is_revised), lambda revised: revised
        )
    )


def as_known_replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Return the elastic net forecast for every asset in every cycle (a month in which indicator rows were loaded).

    A cycle's groups, predictors, labels and model are derived only from rows loaded by the end of that cycle, so later
    loads cannot change them. `n_revised` counts the predictors that have changed since, and `actual` is today's value.

    Writes `forecasts` with the point-in-time predictors, `errors` per response and cycle alongside those of a
    backtest on today's history, and `short_histories` for the responses that a cycle could not forecast.
    """
    checkpoint_dir = ensure_checkpoint_dir(spark)
    output_dir = output_dir or f"{checkpoint_dir}/as_known_replay-{uuid4()}"
    cycles, panel, current_df, indicators = rebuild_panels(spark, data_dir, settings)
    cycle = F.col("cycle")

    labelled_df = label_next_month(panel.rows, keys=HISTORY_KEYS).withColumn(
        "response", _add_cycle_prefix("response", cycle)
    )
    cutoffs = {
        f"{month}/{response}": month for month in cycles for response in RESPONSES
    }
    feature_indices = dict.fromkeys(cutoffs, list(range(len(panel.features))))
    data = split_panel(panel, labelled_df, feature_indices, settings)
    windows = [
        TrainingWindow(name, cutoffs[name])
        for name in data.months
        if data.n_rows(name, cutoffs[name])
    ]
    fitted_models, backtest_df = run_concurrently(
        spark,
        [
            partial(
                fit_models,
                data,
                [Trial(window, ELASTIC_NET) for window in windows],
                settings,
            ),
            partial(rolling_origin_backtest, spark, data_dir, settings),
        ],
    )
    train_sizes = [
        (trial.window.response, data.n_rows(*trial.window)) for trial in fitted_models
    ]
    train_sizes = F.broadcast(
        create_lookup_table(spark, train_sizes, "response string, train_rows bigint")
    )

    # Keep rows narrow, with all responses in one row until the last join, to avoid shuffling a vector per forecast.
    null_vector = F.array_repeat(F.lit(None).cast("double"), len(panel.features))
    response_map = F.map_from_arrays(F.lit(list(RESPONSES)), F.array(*RESPONSES))
    next_month = F.add_months("month", 1)
    asset_month_keys = ["asset_id", "month"]
    to_forecast_df = (
        panel.rows.filter(next_month == cycle)
        .select("cycle", "asset_id", *GROUP_MONTH, response_map.alias("baselines"))
        .checkpoint()
    )
    features_df = (
        to_forecast_df.select(GROUP_MONTH)
        .distinct()
        .join(
            panel.vectors.filter(next_month == _extract_cycle("group_id")).hint(
                "merge"
            ),
            GROUP_MONTH,
            "left",
        )
        .withColumn("values", F.coalesce("values", null_vector))
        .checkpoint()
    )
    scoring_df = features_df.withColumn("response", F.explode(F.lit(list(RESPONSES))))
    scoring_df = scoring_df.withColumn(
        "response", _add_cycle_prefix("response", _extract_cycle("group_id"))
    )
    predictions_df = (
        predict(scoring_df, panel.features, [*map(Forecast, fitted_models.values())])
        .join(train_sizes, "response")
        .groupBy(GROUP_MONTH)
        .agg(
            F.collect_list(
                F.struct(
                    _strip_cycle_prefix("response").alias("response"),
                    "train_rows",
                    "predicted",
                )
            ).alias("models")
        )
    )
    actuals_df = indicators.select(
        "asset_id",
        F.add_months("month", -1).alias("month"),
        response_map.alias("actuals"),
    )
    current_vectors_df = panel.vectors.filter(_extract_cycle("group_id") == END).toDF(
        "group_now", "month", "now"
    )
    # Asset-months missing from today's panel keep their own group, because null join keys would all go to one task.
    comparison_df = (
        to_forecast_df.join(actuals_df.hint("merge"), asset_month_keys, "left")
        .join(
            current_df.select(
                *asset_month_keys, F.col("group_id").alias("group_now")
            ).hint("merge"),
            asset_month_keys,
            "left",
        )
        .withColumns(
            {
                "is_present": F.col("group_now").isNotNull(),
                "group_now": F.coalesce("group_now", "group_id"),
            }
        )
        .join(current_vectors_df.hint("merge"), ["group_now", "month"], "left")
        .withColumn("now", F.coalesce("now", null_vector))
    )
    output_cols = [
        "response",
        "forecast_month",
        "asset_id",
        "group_id",
        "train_rows",
        "predicted",
        "baseline",
    ]
    forecasts_df = (
        comparison_df.join(
            features_df.join(predictions_df.hint("merge"), GROUP_MONTH).hint("merge"),
            GROUP_MONTH,
        )
        .withColumn(
            "n_revised", F.when(F.col("is_present"), _count_revisions("values", "now"))
        )
        .select("*", F.inline("models"))
        .withColumns(
            {"forecast_month": cycle, "group_id": _strip_cycle_prefix("group_id")}
        )
        .withColumns(
            {
                name: F.col(f"{name}s")[F.col("response")]
                for name in ("baseline", "actual")
            }
        )
        .select(
            *output_cols,
            "n_revised",
            "actual",
            *[
                F.get("values", index).alias(feature.predictor)
                for index, feature in enumerate(panel.features)
            ],
        )
    )
    forecasts_df.write.mode("overwrite").parquet(f"{output_dir}/forecasts")
    forecasts_df = spark.read.parquet(f"{output_dir}/forecasts")

    keys = ["response", "forecast_month"]
    errors_df = forecasts_df.groupBy(keys).agg(
        F.count("actual").alias("n_actuals"),
        F.avg(F.abs(F.col("predicted") - F.col("actual"))).alias("mae"),
        F.avg(F.abs(F.col("baseline") - F.col("actual"))).alias("baseline_mae"),
        F.avg("n_revised").alias("mean_revised"),
    )
    backtest_df = backtest_df.select("response", "label_month", "mae", "baseline_mae")
    errors_df = errors_df.join(
        backtest_df.toDF(*keys, "hindsight_mae", "hindsight_baseline_mae"), keys, "left"
    )
    errors_df.write.mode("overwrite").parquet(f"{output_dir}/errors")
    short_histories_df = data.coverage.join(
        train_sizes, "response", "left_anti"
    ).select(
        _strip_cycle_prefix("response").alias("response"),
        _extract_cycle("response").alias("forecast_month"),
        "train_months",
        "train_rows",
        "holdout_rows",
    )
    short_histories_df.write.mode("overwrite").parquet(f"{output_dir}/short_histories")
    return forecasts_df.select(*output_cols, "n_revised", "actual")
