"""Correlate thousands of predictors with the responses and with each other.

Every correlation uses pairwise-complete rows (both sides non-null). Assets in the same group-month share
their predictors, so they are aggregated into one weighted row. Values are centered before multiplication to
keep the sums numerically stable for large-magnitude fields such as dates. Ties and constant columns are
detected at six decimal places, so floating-point noise does not count as variation.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulcast.functions.matrices import (
    to_matrix,
    split_into_blocks,
    fits_in_block,
    not_null_mask,
    reduce_column_blocks,
)
from haulcast.functions.skew import skew_join
from haulcast.functions.statistics import (
    MATRIX_CELLS,
    centered_rank,
    constant_array,
    correlation,
    running_weights,
)
from haulcast.operators.features import GROUP_MONTH, build_features, plan_features
from haulcast.operators.hierarchy import assign_groups_by_path
from haulcast.operators.predictors import (
    Panel,
    prune_panel,
    build_predictor_catalog,
    screen_predictors,
    wide_panel,
)
from haulcast.operators.training import describe_folds, wide_training
from haulcast.session import ensure_checkpoint_dir, create_lookup_table
from haulcast.settings import FOCUS_RESPONSES, RESPONSES, SOURCES, Settings

# Two predictors are considered redundant at or above this absolute correlation.
REDUNDANCY_THRESHOLD = 0.9

# The correlation matrix is computed in square tiles of this many predictors.
TILE = 256

# Maximum number of row slices per tile whose moments are merged in one task.
FAN_IN = 16

# Slice size, in matrices of one tile's width. Chosen so that a slice's moments are small relative to its rows.
MATRICES_PER_SLICE = 4

RANK_SUM_COLUMNS = ["response", "pattern", "n", "y", "yy"]


def _scale_to_millionths(value: str) -> Column:
    """Scale by 1e6 and round, for comparisons at six decimal places. Much cheaper than `F.round`."""
    return F.rint(F.col(value) * 1e6)


def _pearson_from_sums() -> Column:
    """Compute Pearson's r from the sums `n`, `x`, `y`, `xx`, `yy` and `xy`."""
    n, x, y = F.col("n"), F.col("x"), F.col("y")
    return correlation(
        F.col("xy") - x * y / n, F.col("xx") - x * x / n, F.col("yy") - y * y / n
    )


def _explode_non_null_values(vectors: DataFrame, *carried: Column | str) -> DataFrame:
    return vectors.select(
        *carried, F.posexplode("values").alias("position", "value")
    ).dropna(subset=["value"])


def _approx_center(value: str) -> Column:
    """Return an approximate median aggregate for centering. Its accuracy only affects floating-point error.

    The mean is unsuitable: one extreme outlier pulls it far from the data of any pair that excludes that row.
    """
    return F.percentile_approx(value, 0.5, accuracy=20).alias("centre")


def estimate_column_centers(vectors: DataFrame, width: int) -> list[float]:
    """Estimate each predictor's center as the weighted median of its batch medians, which suffices for centering."""

    def compute_batch_medians(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            sorted_values = np.sort(to_matrix(batch["values"]), axis=0)
            counts = np.count_nonzero(~np.isnan(sorted_values), axis=0)
            positions = np.flatnonzero(counts)
            batch_medians = sorted_values[(counts[positions] - 1) // 2, positions]
            yield pa.record_batch(
                {"position": positions, "value": batch_medians, "n": counts[positions]}
            )

    medians = vectors.select("values").mapInArrow(
        compute_batch_medians, "position long, value double, n long"
    )
    centers = dict(
        medians.groupBy("position")
        .agg(F.percentile("value", 0.5, F.col("n")))
        .collect()
    )
    return [centers.get(position, 0.0) for position in range(width)]


# Predictor-target correlations


def _masked_sum(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Sum `values` over the rows selected by each column of `mask`. Non-finite values in other rows are ignored."""
    return (
        values @ mask
        if np.isfinite(values).all()
        else np.where(mask, values[:, None], 0.0).sum(axis=0)
    )


def _partial_correlation_sums(
    x_centres: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial correlation sums and the min/max of both sides per batch, key and non-null predictor."""
    for batch in filter(len, batches):
        values, not_null, entries = (
            to_matrix(batch["values"]),
            not_null_mask(batch["values"]),
            batch["sums"].flatten(),
        )
        row_idx = np.arange(len(batch)).repeat(batch["sums"].value_lengths().to_numpy())
        centered = np.where(not_null, values - x_centres, 0.0)
        keys = entries.field("key").dictionary_encode()
        # Target-only statistics are computed once per null pattern and shared by its predictors.
        _, first_idx, inverse = np.unique(
            np.packbits(not_null, axis=0),
            return_index=True,
            return_inverse=True,
            axis=1,
        )
        for key_id, key in enumerate(keys.dictionary):
            entry_idx = np.flatnonzero(keys.indices.to_numpy() == key_id)
            n, y, yy, y_min, y_max = (
                column.to_numpy()[entry_idx] for column in entries.flatten()[1:]
            )
            x = centered[row_idx[entry_idx]]
            raw = values[row_idx[entry_idx]]
            mask = not_null[np.ix_(row_idx[entry_idx], first_idx)]
            target_stats = {
                "n": n @ mask,
                "y": _masked_sum(y, mask),
                "yy": _masked_sum(yy, mask),
                "y_min": np.where(mask, y_min[:, None], np.inf).min(axis=0),
                "y_max": np.where(mask, y_max[:, None], -np.inf).max(axis=0),
            }
            sums = {
                name: column[inverse.ravel()] for name, column in target_stats.items()
            }
            sums |= {"x": n @ x, "xx": n @ (x * x), "xy": y @ x}
            sums |= {"x_min": np.fmin.reduce(raw), "x_max": np.fmax.reduce(raw)}
            positions = np.flatnonzero(sums["n"])
            key_columns = {
                "key": pa.repeat(key, len(positions)),
                "position": positions.astype(np.int32),
            }
            yield pa.record_batch(
                key_columns | {name: column[positions] for name, column in sums.items()}
            )


def pearson_by_target(
    targets: DataFrame,
    key: str,
    vectors: DataFrame,
    width: int,
    x_centres: np.ndarray | None = None,
) -> DataFrame:
    """Return `n` and `pearson` per `key` and predictor `position`, for non-constant pairs with at least three rows.

    `targets` has one row per key and asset-month, with the group-month columns and the value in `target`. Pass the
    result of `estimate_column_centers` as `x_centres` to avoid an extra scan of `vectors`.
    """
    x_centres = (
        np.array(estimate_column_centers(vectors, width))
        if x_centres is None
        else x_centres
    )
    # Keys are responses or folds, so this is small enough to broadcast.
    target_centers = targets.groupBy(key).agg(_approx_center("target"))
    y = F.col("target") - F.col("centre")
    group_months = (
        targets.join(F.broadcast(target_centers), key)
        .groupBy(key, *GROUP_MONTH)
        .agg(
            F.count("*").alias("n"),
            F.sum(y).alias("y"),
            F.sum(y * y).alias("yy"),
            F.min(_scale_to_millionths("target")).alias("y_min"),
            F.max(_scale_to_millionths("target")).alias("y_max"),
        )
        .groupBy(GROUP_MONTH)
        .agg(
            F.collect_list(
                F.struct(F.col(key).alias("key"), "n", "y", "yy", "y_min", "y_max")
            ).alias("sums")
        )
        .join(vectors.hint("merge"), GROUP_MONTH)
    )
    fields = ", ".join(
        f"{name} double"
        for name in ("y", "yy", "y_min", "y_max", "x", "xx", "xy", "x_min", "x_max")
    )
    schema = f"key {dict(targets.dtypes)[key]}, position int, n long, {fields}"
    return (
        group_months.select("sums", "values")
        .mapInArrow(partial(_partial_correlation_sums, x_centres), schema)
        .groupBy(F.col("key").alias(key), "position")
        .agg(
            *[F.sum(name).alias(name) for name in ("n", "x", "y", "xx", "yy", "xy")],
            (
                F.min(_scale_to_millionths("x_min"))
                < F.max(_scale_to_millionths("x_max"))
            ).alias("x_varies"),
            (F.min("y_min") < F.max("y_max")).alias("y_varies"),
        )
        .where((F.col("n") >= 3) & F.col("x_varies") & F.col("y_varies"))
        .select(key, "position", "n", _pearson_from_sums().alias("pearson"))
    )


def _group_by_null_pattern(vectors: DataFrame) -> list[list[int]]:
    """Group predictor positions by a 128-bit fingerprint of the group-months in which they are non-null."""
    hashes = [
        F.xxhash64(F.lit(seed), *GROUP_MONTH).alias(f"stamp_{seed}") for seed in (1, 2)
    ]
    patterns = (
        _explode_non_null_values(
            vectors.select("values", *hashes), "stamp_1", "stamp_2"
        )
        .groupBy("position")
        .agg(F.array(F.bit_xor("stamp_1"), F.bit_xor("stamp_2")).alias("fingerprint"))
        .groupBy("fingerprint")
        .agg(F.collect_list("position").alias("positions"))
    )
    return [row.positions for row in patterns.collect()]


def _rank_responses(
    targets: DataFrame, vectors: DataFrame, patterns: list[list[int]]
) -> DataFrame:
    """Return parallel arrays per group-month: `response`, `pattern`, row count `n`, and rank sums `y` and `yy`."""
    first_positions = constant_array([positions[0] for positions in patterns], "int")
    pattern_ids = F.transform(
        first_positions,
        lambda position, i: F.when(F.get("values", position).isNotNull(), i),
    )

    # Count tied response values per group-month, and attach the null patterns in which the group-month is non-null.
    ties = (
        targets.groupBy(
            "response", *GROUP_MONTH, _scale_to_millionths("target").alias("value")
        )
        .agg(F.count("*").alias("weight"))
        .join(
            vectors.select(
                *GROUP_MONTH, F.array_compact(pattern_ids).alias("patterns")
            ).hint("merge"),
            GROUP_MONTH,
        )
        .checkpoint()
    )
    max_values = ties.count()
    weight, rank = F.col("weight"), F.col("rank")

    # Rank the responses within each null pattern, then sum the ranks per group-month.
    target_counts = (
        ties.select(
            "response", F.explode("patterns").alias("pattern"), "value", "weight"
        )
        .groupBy("response", "pattern", "value")
        .agg(F.sum(weight).alias("weight"))
    )
    target_ranks = (
        running_weights(target_counts, ["response", "pattern"], max_values)
        .withColumn("rank", centered_rank())
        .groupBy("response", "value")
        .agg(F.sort_array(F.collect_list(F.struct("pattern", "rank"))).alias("ranks"))
        .select("response", "value", "ranks.pattern", "ranks.rank")
        .checkpoint()
    )
    # Join the ranks as arrays and explode after repartitioning, to avoid shuffling one row per pattern.
    return (
        skew_join(
            ties.drop("patterns"),
            target_ranks,
            ["response", "value"],
            GROUP_MONTH,
            max_values,
        )
        .repartition(*GROUP_MONTH)
        .select(
            "response",
            *GROUP_MONTH,
            "weight",
            F.inline(F.arrays_zip("pattern", "rank")),
        )
        .groupBy("response", *GROUP_MONTH, "pattern")
        .agg(
            F.sum(weight).alias("n"),
            F.sum(weight * rank).alias("y"),
            F.sum(weight * rank * rank).alias("yy"),
        )
        .groupBy(GROUP_MONTH)
        .agg(F.collect_list(F.struct(*RANK_SUM_COLUMNS)).alias("sums"))
        .select(
            *GROUP_MONTH,
            *[F.col("sums")[name].alias(name) for name in RANK_SUM_COLUMNS],
        )
    )


def _rank_products_by_blocks(
    ranked: DataFrame, patterns: list[list[int]], n_responses: int, n_rows: int
) -> DataFrame:
    """Sum the rank products per column block, sorting each predictor once for all responses.

    Each block is shuffled together with the response rank sums for its null pattern.
    """
    blocks = [
        (i, block)
        for i, positions in enumerate(patterns)
        for block in split_into_blocks(positions, n_rows)
    ]

    def split_batch(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        x = to_matrix(batch["values"])
        not_null = not_null_mask(batch["values"])
        response, pattern, *sums = (
            batch[name].flatten().to_numpy() for name in RANK_SUM_COLUMNS
        )
        row_idx = np.arange(len(batch)).repeat(
            batch["response"].value_lengths().to_numpy()
        )
        rank_sums = np.zeros((len(patterns), len(sums), n_responses, len(batch)))
        rank_sums[pattern, :, response, row_idx] = np.column_stack(sums)
        for block_id, (pattern_id, positions) in enumerate(blocks):
            if len(rows := np.flatnonzero(not_null[:, positions[0]])):
                n, y, yy = rank_sums[pattern_id][:, :, rows]
                # Only the total sum of squares is needed, and zeros compress well in the shuffle.
                yy[:, 0], yy[:, 1:] = yy.sum(axis=1), 0.0
                yield block_id, np.vstack([n, y, yy, x[np.ix_(rows, positions)].T])

    def reduce_block(block_id: int, chunks: list[np.ndarray]) -> dict:
        positions = blocks[block_id][1]
        n, y = np.split(np.hstack([chunk[: 2 * n_responses] for chunk in chunks]), 2)
        yy = sum(
            chunk[2 * n_responses : 3 * n_responses].sum(axis=1) for chunk in chunks
        )
        response_ids = np.flatnonzero(n.any(axis=1))
        results = []
        for offset, position in enumerate(positions.tolist(), 3 * n_responses):
            _, ties = np.unique(
                np.rint(np.concatenate([chunk[offset] for chunk in chunks]) * 1e6),
                return_inverse=True,
            )
            for response in response_ids.tolist():
                weights = np.bincount(ties, n[response])
                ranks = np.cumsum(weights) - (weights + weights.sum()) / 2
                xy = ranks @ np.bincount(ties, y[response])
                xx = weights @ ranks**2
                results.append((response, position, xy, xx, yy[response]))
        columns = np.array(results).reshape(-1, 5).T
        return dict(
            zip(
                ["response", "position", "xy", "xx", "yy"],
                [*columns[:2].astype(np.int32), *columns[2:]],
            )
        )

    block_sizes = [
        n_rows * (len(positions) + 3 * n_responses) for _, positions in blocks
    ]
    schema = "response int, position int, xy double, xx double, yy double"
    return reduce_column_blocks(
        ranked.drop(*GROUP_MONTH), split_batch, reduce_block, block_sizes, schema
    )


def _rank_products_by_ranges(ranked: DataFrame, patterns: list[list[int]]) -> DataFrame:
    """Compute the same sums as `_rank_products_by_blocks` for predictors with too many rows for a single task."""
    weight, rank = F.col("weight"), F.col("rank")
    counts = (
        ranked.select("values", F.inline(F.arrays_zip(*RANK_SUM_COLUMNS)))
        .withColumn(
            "position",
            F.explode(F.get(constant_array(patterns, "array<int>"), "pattern")),
        )
        .withColumn("value", F.get("values", "position"))
        .dropna(subset=["value"])
        .groupBy("response", "position", _scale_to_millionths("value").alias("value"))
        .agg(F.sum("n").alias("weight"), F.sum("y").alias("y"), F.sum("yy").alias("yy"))
    )
    return (
        running_weights(counts, ["response", "position"])
        .withColumn("rank", centered_rank())
        .groupBy("response", "position")
        .agg(
            F.sum(rank * F.col("y")).alias("xy"),
            F.sum(weight * rank * rank).alias("xx"),
            F.sum("yy").alias("yy"),
        )
    )


def spearman_by_response(
    targets: DataFrame, vectors: DataFrame, width: int
) -> DataFrame:
    """Return `spearman` per `response` and predictor `position` below `width`, ranking over pairwise-complete rows.

    A response's ranks depend only on the group-months in which the predictor is non-null. Thousands of
    predictors share a few dozen such null patterns, so the response is ranked once per pattern.
    """
    patterns = sorted(
        filter(
            None,
            (
                sorted(pos for pos in group if pos < width)
                for group in _group_by_null_pattern(vectors)
            ),
        )
    )
    responses = sorted(
        row.response for row in targets.select("response").distinct().collect()
    )
    names = constant_array(responses, "string")
    n_rows = vectors.count()
    indexed_targets = targets.withColumn(
        "response", (F.array_position(names, F.col("response")) - 1).cast("int")
    )
    ranked = _rank_responses(indexed_targets, vectors, patterns).join(
        vectors.hint("merge"), GROUP_MONTH
    )
    if fits_in_block(n_rows):
        products = _rank_products_by_blocks(ranked, patterns, len(responses), n_rows)
    else:
        products = _rank_products_by_ranges(ranked, patterns)
    spearman = correlation(F.col("xy"), F.col("xx"), F.col("yy"))
    return products.select(
        F.get(names, "response").alias("response"),
        "position",
        spearman.alias("spearman"),
    )


def p_value(r: Column, n: Column) -> Column:
    """Return a correlation's two-sided t-test p-value, using the Commons Math beta function bundled with Spark."""
    beta_method = [
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
    ]
    p = F.when(
        r.isNotNull(),
        F.reflect(*beta_method, (1 - r) * (1 + r), (n - 2) / 2, F.lit(0.5)).cast(
            "double"
        ),
    )
    return F.when(p < 1e-300, 0.0).otherwise(p)


def _same_month_targets(panel: Panel, responses: Sequence[str]) -> DataFrame:
    return panel.rows.unpivot(
        GROUP_MONTH, list(responses), "response", "target"
    ).dropna()


def correlate_responses(panel: Panel) -> DataFrame:
    """Compute Pearson and Spearman correlations for every response-predictor pair.

    Results are sorted with the focus responses first, then by descending absolute Pearson correlation.
    """
    targets = _same_month_targets(panel, RESPONSES)
    width = len(panel.features)
    focus_rank = F.array_position(F.lit(list(FOCUS_RESPONSES)), F.col("response")).cast(
        "int"
    )
    correlations = (
        pearson_by_target(targets, "response", panel.vectors, width)
        .join(
            spearman_by_response(targets, panel.vectors, width),
            ["response", "position"],
        )
        .join(
            F.broadcast(build_predictor_catalog(targets.sparkSession, panel.features)),
            "position",
        )
        .select(
            "response",
            "predictor",
            F.when(focus_rank > 0, focus_rank - 1)
            .otherwise(len(FOCUS_RESPONSES))
            .alias("priority"),
            "n",
            "pearson",
            p_value(F.col("pearson"), F.col("n")).alias("pearson_p"),
            "spearman",
            p_value(F.col("spearman"), F.col("n")).alias("spearman_p"),
        )
    )
    return correlations.checkpoint().orderBy(
        "priority", F.abs("pearson").desc(), "response", "predictor"
    )


def feature_correlations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Write each response's same-month correlations with every lagged feature, including p-values, to Parquet."""
    checkpoint_dir = ensure_checkpoint_dir(spark)
    output_dir = output_dir or f"{checkpoint_dir}/feature_correlations-{uuid4()}"
    correlations = correlate_responses(wide_panel(spark, data_dir, settings))
    correlations.write.mode("overwrite").parquet(f"{output_dir}/correlations")
    return spark.read.parquet(f"{output_dir}/correlations")


def top_correlations(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return the most strongly correlated predictor per focus response. Spearman is computed only for these."""
    panel = wide_panel(spark, data_dir, settings)
    targets = _same_month_targets(panel, FOCUS_RESPONSES)
    rank_window = Window.partitionBy("response").orderBy(
        F.round(F.abs("pearson"), 6).desc(), "predictor"
    )
    top_predictors = (
        pearson_by_target(targets, "response", panel.vectors, len(panel.features))
        .join(F.broadcast(build_predictor_catalog(spark, panel.features)), "position")
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") == 1)
        .checkpoint()
    )

    pruned_panel = prune_panel(panel, top_predictors)
    spearman = spearman_by_response(
        targets, pruned_panel.vectors, len(pruned_panel.features)
    ).join(
        F.broadcast(build_predictor_catalog(spark, pruned_panel.features)), "position"
    )
    return top_predictors.join(spearman, ["response", "predictor"]).select(
        "response", "predictor", "n", "pearson", "spearman"
    )


def fold_feature_selection(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    response: str = "mtbf_real",
    n_best: int = 15,
) -> DataFrame:
    """Select the `n_best` predictors most correlated with the label in each fold's training months.

    Selecting on all months would leak test data into feature selection.
    """
    data, _ = wide_training(wide_panel(spark, data_dir, settings), settings, [response])
    folds = describe_folds(data, settings).checkpoint()
    targets = (
        data.rows.join(F.broadcast(folds), "response")
        .where(F.col("label_month") <= F.col("last_train_month"))
        .select("fold", *GROUP_MONTH, F.col("label").alias("target"))
    )
    vectors = data.examples.where(F.col("split") == "train").select(
        *GROUP_MONTH, "values"
    )

    rank_window = Window.partitionBy("fold").orderBy(
        F.round(F.abs("pearson"), 6).desc(), "predictor"
    )
    return (
        pearson_by_target(targets, "fold", vectors, len(data.features))
        .join(F.broadcast(folds), "fold")
        .where(F.col("n") >= settings.min_coverage * F.col("train_rows"))
        .join(F.broadcast(build_predictor_catalog(spark, data.features)), "position")
        .select(
            "fold",
            "predictor",
            F.row_number().over(rank_window).alias("position"),
            "n",
            "pearson",
        )
        .where(F.col("position") <= n_best)
    )


# Pairwise predictor correlations


def _masked_min_max(x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the min and max of each column of `x`, in millionths, over the rows selected by each column of `mask`."""
    patterns, inverse = np.unique(
        np.packbits(mask, axis=0), axis=1, return_inverse=True
    )
    rounded = np.rint(x * 1e6)
    minima, maxima = [], []
    for row_mask in np.unpackbits(patterns, axis=0, count=len(x)).astype(bool).T:
        minima.append(np.fmin.reduce(rounded[row_mask], initial=np.inf))
        maxima.append(np.fmax.reduce(rounded[row_mask], initial=-np.inf))
    return np.column_stack(minima)[:, inverse], np.column_stack(maxima)[:, inverse]


def pair_moments(
    x: np.ndarray,
    y: np.ndarray,
    weight: np.ndarray,
    x_centres: np.ndarray,
    y_centres: np.ndarray,
) -> np.ndarray:
    """Compute six sums, two minima and two maxima per pair of `x` and `y` columns, over pairwise-complete rows."""
    has_x, has_y = ~np.isnan(x), ~np.isnan(y)
    x_min, x_max = _masked_min_max(x, has_y)
    y_min, y_max = _masked_min_max(y, has_x)
    # Fill nulls with zero so that each matrix product sums only the rows where both predictors are non-null.
    x = np.nan_to_num(x - x_centres).T
    y = np.nan_to_num(y - y_centres)
    w = has_x.T * weight
    sums = [w @ has_y, w * x @ has_y, w @ y, w * x * x @ has_y, w @ (y * y), w * x @ y]
    return np.stack([*sums, x_min, y_min.T, x_max, y_max.T])


def merge_moments(partials: Sequence[np.ndarray]) -> np.ndarray:
    """Merge flattened partial `pair_moments` results into an array of shape (10, n_pairs)."""
    stacked = np.stack(partials).reshape(len(partials), 10, -1)
    return np.concatenate(
        [
            stacked[:, :6].sum(axis=0),
            stacked[:, 6:8].min(axis=0),
            stacked[:, 8:].max(axis=0),
        ]
    )


def pair_correlations(moments: np.ndarray) -> np.ndarray:
    """Return Pearson's r for each pair, or NaN where either side is constant."""
    n, x, y, xx, yy, xy, x_min, y_min, x_max, y_max = moments
    with np.errstate(all="ignore"):
        ss_x, ss_y = xx - x * x / n, yy - y * y / n
        r = np.clip((xy - x * y / n) / np.sqrt(ss_x * ss_y), -1, 1)
    return np.where(
        (x_min < x_max) & (y_min < y_max) & (ss_x > 0) & (ss_y > 0), r, np.nan
    )


def _correlation_tiles_from_rows(vectors: DataFrame, width: int) -> DataFrame:
    """Compute each tile by shuffling its rows to one task. Used when the rows are smaller than their moments."""
    approx_medians = dict(
        _explode_non_null_values(vectors)
        .groupBy("position")
        .agg(_approx_center("value"))
        .collect()
    )
    centers = np.array([approx_medians.get(position, 0.0) for position in range(width)])
    starts = range(0, width, TILE)
    tile_offsets = [
        {"left": left, "right": right}
        for left in starts
        for right in starts
        if left <= right
    ]

    def compute_tile(key: tuple[int, int], rows: pd.DataFrame) -> pd.DataFrame:
        x = np.stack(rows["x"])
        y = np.stack(rows["y"])
        weight = rows["weight"].to_numpy(float)
        moments = pair_moments(
            x, y, weight, centers[key[0] :][:TILE], centers[key[1] :][:TILE]
        )
        return pd.DataFrame(
            [(*key, pair_correlations(moments).ravel())],
            columns=["left", "right", "cells"],
        )

    x, y = (F.slice("values", F.col(side) + 1, TILE) for side in ("left", "right"))
    return (
        vectors.select(
            "*", F.inline(constant_array(tile_offsets, "struct<left: int, right: int>"))
        )
        .select("left", "right", "weight", x.alias("x"), y.alias("y"))
        .groupBy("left", "right")
        .applyInPandas(compute_tile, "left int, right int, cells array<double>")
    )


def correlation_tiles(vectors: DataFrame, width: int) -> DataFrame:
    """Return the correlation matrix's upper triangle as one row per tile, with offsets (`left`, `right`) and `cells`.

    `vectors` has a `weight` and `values` per group-month, and is scanned once per band (row of tiles). Except for
    small inputs, its rows are not shuffled: each task accumulates one band's moments over a slice of rows, and only
    those moments are shuffled and merged as whole arrays. Predictor pairs are never exploded into rows.
    """
    if (n_rows := vectors.count()) <= 5 * TILE or not width:
        return _correlation_tiles_from_rows(vectors, width)
    centers = np.array(estimate_column_centers(vectors, width))
    # Use at least two slices: with one partition per band, Spark would run the bands sequentially in a single task.
    n_slices = max(
        2, math.ceil(n_rows * min(width, TILE) / (MATRICES_PER_SLICE * MATRIX_CELLS))
    )
    keys = ["left", "right", "slice"]
    schema = "left int, right int, slice long, cells array<double>"

    def compute_band_moments(
        left: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        band = {}
        for batch in filter(len, batches):
            values = to_matrix(batch["values"])
            weight = batch["weight"].to_numpy().astype(float)
            for right in range(left, width, TILE):
                x = values[:, :TILE]
                y = values[:, right - left :][:, :TILE]
                moments = pair_moments(
                    x, y, weight, centers[left:][:TILE], centers[right:][:TILE]
                ).ravel()
                band[right] = (
                    merge_moments([band[right], moments]).ravel()
                    if right in band
                    else moments
                )
        for right, moments in band.items():
            offsets = [pa.array([offset], pa.int32()) for offset in (left, right)]
            cells = pa.ListArray.from_arrays([0, len(moments)], moments)
            yield pa.record_batch(
                [*offsets, batch["slice"][:1], cells], [*keys, "cells"]
            )

    def merge_slices(key: tuple[int, int, int], slices: pd.DataFrame) -> pd.DataFrame:
        moments = merge_moments(list(slices["cells"]))
        cells = pair_correlations(moments) if n_slices == 1 else moments
        return pd.DataFrame([(*key, cells.ravel())], columns=[*keys, "cells"])

    sliced = vectors.coalesce(n_slices).withColumn(
        "slice", F.spark_partition_id().cast("long")
    )
    bands = [
        sliced.select(
            "slice", "weight", F.slice("values", left + 1, width).alias("values")
        ).mapInArrow(partial(compute_band_moments, left), schema)
        for left in range(0, width, TILE)
    ]
    tiles = reduce(DataFrame.union, bands)
    while n_slices > 1:
        n_slices = math.ceil(n_slices / FAN_IN)
        tiles = (
            tiles.withColumn("slice", F.floor(F.col("slice") / FAN_IN))
            .groupBy(keys)
            .applyInPandas(merge_slices, schema)
        )
    return tiles.drop("slice")


def strongest_correlations(vectors: DataFrame, width: int) -> DataFrame:
    """Return `max_abs_correlation` and `partner` per `position`. Each tile is reduced to its maxima before the shuffle."""

    def compute_tile_maxima(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for left, right, cells in batch.itertuples(index=False):
                abs_corr = np.nan_to_num(np.abs(cells), nan=-1.0).reshape(
                    min(TILE, width - left), -1
                )
                if left == right:
                    np.fill_diagonal(abs_corr, -1.0)
                for row_offset, col_offset, matrix in (
                    (left, right, abs_corr),
                    (right, left, abs_corr.T),
                ):
                    positions = row_offset + np.arange(len(matrix))
                    partners = col_offset + matrix.argmax(axis=1)
                    yield pd.DataFrame(
                        {
                            "position": positions,
                            "partner": partners,
                            "strength": matrix.max(axis=1),
                        }
                    )

    return (
        correlation_tiles(vectors, width)
        .mapInPandas(compute_tile_maxima, "position int, partner int, strength double")
        .where(F.col("strength") >= 0)
        .groupBy("position")
        .agg(
            F.max("strength").alias("max_abs_correlation"),
            F.max_by("partner", "strength").alias("partner"),
        )
    )


def weighted_vectors(panel: Panel) -> DataFrame:
    """Return the panel's predictor vectors per group-month, weighted by asset count."""
    weights = panel.rows.groupBy(GROUP_MONTH).agg(F.count("*").alias("weight"))
    return panel.vectors.hint("merge").join(weights, GROUP_MONTH).checkpoint()


def _non_constant_positions(vectors: DataFrame) -> DataFrame:
    return (
        _explode_non_null_values(vectors)
        .groupBy("position")
        .agg(
            (
                F.min(_scale_to_millionths("value"))
                < F.max(_scale_to_millionths("value"))
            ).alias("varies")
        )
        .where(F.col("varies"))
        .select("position")
    )


def max_feature_correlation(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return each non-constant, non-leaking predictor's maximum absolute correlation with any other."""
    field_dictionary = spark.read.parquet(f"{data_dir}/field_dictionary.parquet")
    panel = wide_panel(spark, data_dir, settings)
    screened = screen_predictors(
        build_predictor_catalog(spark, panel.features), field_dictionary
    )
    panel = prune_panel(panel, screened.where(F.col("eligible")))
    vectors = weighted_vectors(panel)

    max_correlations = strongest_correlations(vectors, len(panel.features))
    names = constant_array([feature.predictor for feature in panel.features], "string")
    return (
        _non_constant_positions(vectors)
        .join(max_correlations, "position", "left")
        .select(
            F.get(names, "position").alias("predictor"),
            "max_abs_correlation",
            F.get(names, "partner").alias("partner"),
            F.when(F.col("max_abs_correlation") >= REDUNDANCY_THRESHOLD, "WARNING")
            .otherwise("INFO")
            .alias("severity"),
        )
    )


def find_redundant_features(
    vectors: DataFrame, width: int
) -> dict[int, tuple[int, float]]:
    """Map each redundant position to the first earlier retained position it nearly duplicates, and their correlation.

    Selection is greedy: each decision depends on all earlier ones, so tile columns are processed sequentially
    against the features retained so far. Only the decisions are collected to the driver.
    """
    tiles, redundant = correlation_tiles(vectors, width).checkpoint(), {}

    def find_duplicates(tiles_pdf: pd.DataFrame) -> pd.DataFrame:
        start = tiles_pdf["right"].iloc[0]
        matrix = np.concatenate(list(tiles_pdf.sort_values("left")["cells"])).reshape(
            -1, min(TILE, width - start)
        )
        is_kept = ~np.isin(np.arange(len(matrix)), list(redundant))
        dropped = []
        for position, r in enumerate(matrix.T, start):
            if len(
                matches := np.flatnonzero(
                    is_kept[:position] & (np.abs(r[:position]) >= REDUNDANCY_THRESHOLD)
                )
            ):
                is_kept[position] = False
                dropped.append((position, matches[0], r[matches[0]]))
        return pd.DataFrame(dropped, columns=["position", "original", "r"])

    for right in range(0, width, TILE):
        tile_column = tiles.where(F.col("right") == right).groupBy("right")
        duplicates = tile_column.applyInPandas(
            find_duplicates, "position int, original int, r double"
        )
        redundant |= {
            position: (original, r) for position, original, r in duplicates.collect()
        }
    return redundant


def prune_redundant_features(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Label each feature, in name order, as constant, redundant (a near-duplicate of a kept feature) or kept.

    The holdout months are excluded to avoid leakage into feature selection.
    """
    ensure_checkpoint_dir(spark)
    tables = {
        source: spark.read.parquet(f"{data_dir}/{source}.parquet") for source in SOURCES
    }
    grouped_tables = assign_groups_by_path(tables)
    monthly = build_features(grouped_tables, plan_features(grouped_tables, settings))
    name_order = sorted(
        range(len(monthly.features)),
        key=lambda position: monthly.features[position].name,
    )
    names = [monthly.features[position].name for position in name_order]

    reordered_values = F.transform(
        constant_array(name_order, "int"), lambda position: F.get("values", position)
    )
    vectors = monthly.vectors.checkpoint().withColumn("values", reordered_values)
    holdout_months = (
        vectors.select("month")
        .distinct()
        .orderBy(F.desc("month"))
        .limit(settings.holdout_months)
    )
    is_before_holdout = F.col("month") < F.lit(
        holdout_months.agg(F.min("month")).first()[0]
    )
    train_vectors = vectors.where(is_before_holdout).withColumn("weight", F.lit(1))

    non_constant = {
        row.position for row in _non_constant_positions(train_vectors).collect()
    }
    redundant = find_redundant_features(train_vectors, len(names))
    decisions = []
    for position, name in enumerate(names):
        if position in redundant:
            original, r = redundant[position]
            decisions.append((name, "redundant", names[original], r))
        else:
            decisions.append(
                (name, "kept" if position in non_constant else "constant", None, None)
            )
    return create_lookup_table(
        spark,
        decisions,
        "feature string, decision string, duplicate_of string, correlation double",
    )
