"""Select predictors, label the panel, and split it by time into training months, folds and a holdout."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from haulcast.functions.matrices import count_non_null
from haulcast.functions.statistics import constant_array
from haulcast.operators.features import GROUP_MONTH, Feature
from haulcast.operators.indicators import label_next_month
from haulcast.operators.predictors import (
    Panel,
    compact_panel,
    prune_panel,
    build_predictor_catalog,
    rejection_by_name,
    get_lineage_rejection_reason,
    wide_panel,
)
from haulcast.session import create_lookup_table
from haulcast.settings import BASELINE, RESPONSES, Candidate, Settings

logger = logging.getLogger(__name__)

EXAMPLE_KEYS = ["response", *GROUP_MONTH]
OUTER_FOLDS = 3


class TrainingWindow(NamedTuple):
    """The examples of one response whose label months are before the cutoff."""

    response: str
    cutoff: date


class Trial(NamedTuple):
    """A single fit of a candidate model on a training window."""

    window: TrainingWindow
    candidate: Candidate


@dataclass(frozen=True)
class TrainingData:
    """A labelled panel, ready for fitting.

    `labelled` has one row per response and asset-month. The assets of a group-month share their predictors,
    so `examples` aggregates them into one row with their count as `weight` and their mean `label`. A
    squared-error fit without subsampling gives the same model on both, and `examples` has no skew from group
    size. It holds only rows with enough non-null predictors, for responses with enough such rows.

    `months` lists those responses' label months in order, each with its `split`, `n_rows` and `n_examples`.
    `positions` holds the indices of the `features` each response may use, and `coverage` reports what was dropped.
    """

    labelled: DataFrame
    examples: DataFrame
    features: list[Feature]
    positions: dict[str, list[int]]
    months: dict[str, list[Row]]
    coverage: DataFrame

    @property
    def rows(self) -> DataFrame:
        """The labelled asset-months underlying the examples, with their `n_observed` and `split`."""
        return self.labelled.join(
            self.examples.select(*EXAMPLE_KEYS, "n_observed", "split"), EXAMPLE_KEYS
        )

    @property
    def n_predictors(self) -> dict[str, int]:
        return {
            response: len(positions) for response, positions in self.positions.items()
        }

    def predictor_names(self, response: str) -> list[str]:
        return [
            self.features[position].predictor for position in self.positions[response]
        ]

    def label_months(self, response: str, split: str) -> list[date]:
        return [
            month.label_month
            for month in self.months.get(response, [])
            if month.split == split
        ]

    def holdout_start(self, response: str) -> date:
        return self.label_months(response, "holdout")[0]

    def n_examples(self, response: str, before: date) -> int:
        return sum(
            month.n_examples
            for month in self.months[response]
            if month.label_month < before
        )

    def n_rows(self, response: str, before: date) -> int:
        return sum(
            month.n_rows
            for month in self.months[response]
            if month.label_month < before
        )

    def of_responses(self, responses: Sequence[str]) -> "TrainingData":
        examples = self.examples.filter(F.col("response").isin(list(responses)))
        return replace(
            self,
            examples=examples,
            months={response: self.months[response] for response in responses},
        )


def _summarize_coverage(
    examples: DataFrame, responses: DataFrame, settings: Settings
) -> DataFrame:
    """Report each response's dropped rows, the split of its remaining label `months`, and if enough data is left."""
    covered = F.col("covered")
    n_rows = F.col("n_rows")
    recency_rank = F.count_if(n_rows > 0).over(
        Window.partitionBy("response").orderBy(F.desc("label_month"))
    )
    split = F.when(recency_rank <= settings.holdout_months, "holdout").otherwise(
        "train"
    )
    label_months = (
        examples.groupBy("response", "label_month")
        .agg(
            F.sum(F.when(covered, F.col("weight")).otherwise(0)).alias("n_rows"),
            F.sum(F.when(~covered, F.col("weight")).otherwise(0)).alias("n_dropped"),
            F.count_if(covered).alias("n_examples"),
        )
        .withColumn("split", F.when(n_rows > 0, split))
    )
    in_training = F.col("split") == "train"
    in_holdout = F.col("split") == "holdout"
    dropped_month = F.when(F.col("n_dropped") > 0, F.col("label_month"))
    retained_month = F.when(
        n_rows > 0, F.struct("label_month", "split", "n_rows", "n_examples")
    )
    has_enough_data = (
        (F.col("train_months") >= settings.min_train_months)
        & (F.col("train_rows") >= settings.min_train_rows)
        & (F.col("holdout_rows") >= settings.min_holdout_rows)
    )
    return (
        label_months.groupBy("response")
        .agg(
            F.sum(n_rows + F.col("n_dropped")).alias("labelled_rows"),
            F.sum("n_dropped").alias("dropped_rows"),
            F.sort_array(F.collect_list(dropped_month)).alias("dropped_label_months"),
            F.sum(F.when(in_training, n_rows)).alias("train_rows"),
            F.sum(F.when(in_holdout, n_rows)).alias("holdout_rows"),
            F.count_if(in_training).cast("int").alias("train_months"),
            F.sort_array(
                F.collect_list(F.when(in_holdout, F.col("label_month")))
            ).alias("holdout_months"),
            F.sort_array(F.collect_list(retained_month)).alias("months"),
        )
        .join(responses, "response", "right")
        .fillna(0)
        .withColumns(
            {
                name: F.coalesce(name, F.array())
                for name in ("dropped_label_months", "holdout_months")
            }
        )
        .withColumn(
            "dropped_months",
            F.transform("dropped_label_months", lambda month: F.add_months(month, -1)),
        )
        .withColumn("status", F.when(has_enough_data, "ok").otherwise("insufficient"))
    )


def split_panel(
    panel: Panel,
    labelled: DataFrame,
    positions: dict[str, list[int]],
    settings: Settings,
    with_values: bool = True,
) -> TrainingData:
    """Drop the rows with too few non-null predictors, and hold out each response's last label months.

    Callers that join their own predictors can pass `with_values=False` to omit `values` from the examples.
    """
    responses = create_lookup_table(
        labelled.sparkSession,
        [(response, len(indices)) for response, indices in positions.items()],
        "response string, n_predictors int",
    )
    vectors = panel.vectors.withColumn("n_observed", F.size(F.array_compact("values")))
    vectors = vectors if with_values else vectors.drop("values")
    meets_min_coverage = (
        F.try_divide("n_observed", "n_predictors") >= settings.min_coverage
    )
    # Round off floating-point noise from the summation order, which would otherwise break ties between tree splits.
    examples = (
        labelled.groupBy(*EXAMPLE_KEYS, "label_month")
        .agg(F.count("*").alias("weight"), F.round(F.avg("label"), 10).alias("label"))
        .join(vectors.hint("merge"), GROUP_MONTH, "left")
        .join(F.broadcast(responses), "response")
        .withColumn("covered", F.coalesce(meets_min_coverage, F.lit(False)))
        .checkpoint()
    )

    # Only one row per response, with its list of months, is collected to the driver.
    coverage = _summarize_coverage(examples, responses, settings)
    months, holdout_starts = {}, {}
    for row in sorted(coverage.collect()):
        if row.status == "ok":
            months[row.response] = row.months
            holdout_starts[row.response] = row.months[row.train_months].label_month
        else:
            logger.warning(
                "%s is insufficient: %d training months, %d training rows and %d holdout rows",
                row.response,
                row.train_months,
                row.train_rows,
                row.holdout_rows,
            )
    start_dates = constant_array(map(str, holdout_starts.values()), "date")
    holdout_start = F.map_from_arrays(
        constant_array(holdout_starts, "string"), start_dates
    )[F.col("response")]
    valid_examples = (
        examples.filter(F.col("covered") & F.col("response").isin(list(months)))
        .withColumn(
            "split",
            F.when(F.col("label_month") < holdout_start, "train").otherwise("holdout"),
        )
        .drop("covered", "n_predictors")
    )
    return TrainingData(
        labelled.hint("merge"),
        valid_examples,
        panel.features,
        positions,
        months,
        coverage.drop("months"),
    )


def compact_training(
    panel: Panel, settings: Settings = Settings(), responses: Sequence[str] = RESPONSES
) -> TrainingData:
    """Build training data in which every response uses all of the panel's predictors."""
    labelled = label_next_month(panel.rows, responses).checkpoint()
    positions = {response: list(range(len(panel.features))) for response in responses}
    return split_panel(panel, labelled, positions, settings)


def evaluate_predictors(
    panel: Panel, labelled: DataFrame, responses: Sequence[str] = RESPONSES
) -> DataFrame:
    """Return one `decision` per response and predictor, based on its name and non-null count in the labelled rows."""
    weights = labelled.groupBy(GROUP_MONTH).agg(
        *[
            F.count_if(F.col("response") == response).alias(response)
            for response in responses
        ]
    )
    non_null_counts = count_non_null(
        weights.join(panel.vectors.hint("merge"), GROUP_MONTH), responses
    )
    decision_by_count = F.when(F.col("n_observed") == 0, "never_observed").otherwise(
        "kept"
    )
    return (
        build_predictor_catalog(labelled.sparkSession, panel.features)
        .withColumn("rejection", get_lineage_rejection_reason(rejection_by_name))
        .join(non_null_counts, "position", "left")
        .unpivot(
            ["position", "predictor", "rejection"],
            list(responses),
            "response",
            "n_observed",
        )
        .fillna({"n_observed": 0})
        .withColumn("decision", F.coalesce("rejection", decision_by_count))
        .select("response", "position", "predictor", "n_observed", "decision")
    )


def wide_training(
    panel: Panel,
    settings: Settings = Settings(),
    responses: Sequence[str] = RESPONSES,
    with_values: bool = True,
) -> tuple[TrainingData, DataFrame]:
    """Return training data in which each response uses its selected predictors, and the selection decisions."""
    labelled = label_next_month(panel.rows, responses).checkpoint()
    decisions = evaluate_predictors(panel, labelled, responses).checkpoint()
    selected = decisions.filter(F.col("decision") == "kept")

    pruned_panel = prune_panel(panel, selected)
    position_by_name = {
        feature.predictor: position
        for position, feature in enumerate(pruned_panel.features)
    }
    names = dict(
        selected.groupBy("response").agg(F.collect_list("predictor")).collect()
    )
    positions = {
        response: sorted(position_by_name[name] for name in names.get(response, []))
        for response in responses
    }
    return split_panel(
        pruned_panel, labelled, positions, settings, with_values
    ), decisions.drop("position")


def split_walk_forward(
    months: Sequence[date], n_blocks: int, settings: Settings = Settings()
) -> list[list[date]]:
    """Return the test months of each fold; a fold trains on all months before its first test month.

    All months but the first are split into blocks of near-equal size. Months with too little history are
    then excluded from testing, and blocks left empty are dropped.
    """
    blocks = np.array_split(np.arange(1, len(months)), n_blocks)
    folds = [
        [months[index] for index in block if index >= settings.min_train_months]
        for block in blocks
    ]
    return [fold for fold in folds if fold]


def describe_folds(data: TrainingData, settings: Settings = Settings()) -> DataFrame:
    """Return the months and row counts of every response's walk-forward folds."""
    folds = create_lookup_table(
        data.examples.sparkSession,
        [
            (response, fold_id, fold)
            for response in data.months
            for fold_id, fold in enumerate(
                split_walk_forward(
                    data.label_months(response, "train"), OUTER_FOLDS, settings
                )
            )
        ],
        "response string, fold int, test_months array<date>",
    )
    is_train = F.col("label_month") < F.array_min("test_months")
    is_test = F.array_contains("test_months", F.col("label_month"))
    return (
        data.examples.join(F.broadcast(folds), "response")
        .groupBy("response", "fold", "test_months")
        .agg(
            F.sum(F.when(is_train, F.col("weight"))).alias("train_rows"),
            F.sum(F.when(is_test, F.col("weight"))).alias("test_rows"),
            F.max(F.when(is_train, F.col("label_month"))).alias("last_train_month"),
        )
        .select(
            "response",
            "fold",
            "train_rows",
            "test_rows",
            "last_train_month",
            "test_months",
        )
    )


def compute_split_overlap(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count, per key, the months and group-months that appear in both the train and the holdout `split`."""
    in_both_splits = (F.col("train_rows") > 0) & (F.col("holdout_rows") > 0)
    split_totals = [
        F.sum("train_rows").alias("train_rows"),
        F.sum("holdout_rows").alias("holdout_rows"),
    ]
    return (
        df.groupBy(*keys, "month", "group_id")
        .agg(
            F.count_if(F.col("split") == "train").alias("train_rows"),
            F.count_if(F.col("split") == "holdout").alias("holdout_rows"),
        )
        .groupBy(*keys, "month")
        .agg(*split_totals, F.count_if(in_both_splits).alias("shared_groups"))
        .groupBy(*keys)
        .agg(
            *split_totals,
            F.count_if(in_both_splits).cast("int").alias("shared_months"),
            F.sum("shared_groups").alias("shared_group_months"),
        )
        .withColumn("out_of_sample", F.col("shared_months") == 0)
    )


def add_errors(predictions: DataFrame) -> DataFrame:
    """Add the signed, absolute and percent error of each prediction; the percent error is null if `actual` is zero."""
    error = F.col("predicted") - F.col("actual")
    return predictions.withColumns(
        {
            "error": error,
            "abs_error": F.abs(error),
            "pct_error": F.try_divide(100 * error, "actual"),
        }
    )


def predict_baseline(data: TrainingData) -> DataFrame:
    """Predict each holdout label as the current month's value, or null if that value is missing."""
    return data.rows.filter(F.col("split") == "holdout").select(
        "response",
        F.lit(BASELINE).alias("model"),
        "asset_id",
        "label_month",
        "group_id",
        F.col("label").alias("actual"),
        F.col("current_value").alias("predicted"),
    )


# Jobs on the wide panel


def select_predictors(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Report, per response, which lagged features are selected as predictors and why the others are rejected."""
    panel = wide_panel(spark, data_dir, settings)
    return evaluate_predictors(panel, label_next_month(panel.rows)).drop("position")


def row_coverage_audit(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Report, per response, the rows dropped for missing predictors and whether enough remain to fit and test."""
    data, _ = wide_training(wide_panel(spark, data_dir, settings), settings)
    return data.coverage.select(
        "response",
        "n_predictors",
        "labelled_rows",
        "dropped_rows",
        "dropped_months",
        "dropped_label_months",
        "train_rows",
        "holdout_rows",
        "train_months",
        "status",
    )


def column_coverage_filter(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Report each predictor's non-null rate in a response's training rows, and whether it meets `min_coverage`."""
    # Coverage matters most for responses with few rows, so relax the size thresholds to include them.
    relaxed_settings = replace(
        settings, min_train_months=1, min_train_rows=0, min_holdout_rows=0
    )
    data, _ = wide_training(wide_panel(spark, data_dir, settings), relaxed_settings)
    selected_predictors = create_lookup_table(
        spark,
        [
            (response, position, data.features[position].predictor)
            for response, positions in data.positions.items()
            for position in positions
        ],
        "response string, position int, predictor string",
    )
    train_counts = [
        (response, data.n_rows(response, data.holdout_start(response)))
        for response in data.months
    ]
    weights = {
        name: F.when(F.col("response") == name, F.col("weight")).otherwise(0)
        for name in RESPONSES
    }
    return (
        count_non_null(
            data.examples.filter(F.col("split") == "train").withColumns(weights),
            RESPONSES,
        )
        .unpivot("position", list(RESPONSES), "response", "n_observed")
        .join(
            F.broadcast(
                create_lookup_table(
                    spark, train_counts, "response string, train_rows bigint"
                )
            ),
            "response",
        )
        .join(F.broadcast(selected_predictors), ["response", "position"])
        .select("response", "predictor", "train_rows", "n_observed")
        .withColumn("coverage", F.col("n_observed") / F.col("train_rows"))
        .withColumn("kept", F.col("coverage") >= settings.min_coverage)
    )


# Jobs on the compact panel


def training_set(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return each response's labelled asset-months, split by time. Responses with insufficient data are logged."""
    data = compact_training(compact_panel(spark, data_dir, settings), settings)
    return data.rows.select(
        "response",
        "asset_id",
        "month",
        "group_id",
        "label_month",
        "current_value",
        "label",
        "n_observed",
        "split",
    )


def walk_forward_folds(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return the expanding-window validation folds within the training months; each trains only on earlier months."""
    data = compact_training(compact_panel(spark, data_dir, settings), settings)
    return describe_folds(data, settings)


def holdout_overlap_check(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Check that the split by month is out of sample, and compare it with holding out each asset's last rows.

    Asset histories end in different months, so the per-asset scheme trains on months that it also tests on.
    """
    data = compact_training(compact_panel(spark, data_dir, settings), settings)
    recency_rank = F.row_number().over(
        Window.partitionBy("response", "asset_id").orderBy(F.desc("month"))
    )
    schemes = (
        data.rows.withColumnRenamed("split", "by_month")
        .withColumn(
            "by_asset",
            F.when(recency_rank <= settings.holdout_months, "holdout").otherwise(
                "train"
            ),
        )
        .unpivot(EXAMPLE_KEYS, ["by_month", "by_asset"], "scheme", "split")
    )
    return compute_split_overlap(schemes, ["response", "scheme"])


def persistence_baseline(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return the holdout predictions and errors of the persistence baseline, which every model must outperform."""
    data = compact_training(compact_panel(spark, data_dir, settings), settings)
    return add_errors(predict_baseline(data))
