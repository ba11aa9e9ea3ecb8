"""Exact order statistics and least-squares summaries for groups of any size."""

import json
import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

STATISTICS = ("sum", "mean", "median", "min", "max", "count", "nunique")

# Keys with more distinct values than this are sorted across multiple tasks.
MAX_VALUES_PER_TASK = 1_000_000

# Target number of doubles per matrix in a task.
MATRIX_CELLS = 4_000_000


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build a large constant array from a single literal. `F.lit` would create one expression per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def running_weights(
    values: DataFrame,
    keys: Sequence[str],
    max_values: int | None = None,
    suffixes: Sequence[str] = ("",),
) -> DataFrame:
    """Add `below`, the cumulative weight of a key's smaller values, and `total`, the key's total weight.

    `values` has one row per key and distinct `value`, with its `weight`. Exact medians and ranks can be derived
    from the two sums. Unless `max_values` guarantees that every key is small, the rows are range-partitioned:
    each partition is sorted by its own task, and only the subtotals are combined across a key's partitions.

    Multiple weight columns can share one sort. Their input and output column names end in `suffixes`.
    """

    def window_sums(weight_col: str, window: WindowSpec) -> dict[str, Column]:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        columns = {}
        for suffix in suffixes:
            weight = F.col(weight_col + suffix)
            columns[f"below{suffix}"] = F.sum(weight).over(running_window) - weight
            columns[f"total{suffix}"] = F.sum(weight).over(full_window)
        return columns

    if max_values is not None and max_values <= MAX_VALUES_PER_TASK:
        return values.withColumns(
            window_sums("weight", Window.partitionBy(*keys).orderBy("value"))
        )

    # Range boundaries are sampled, so checkpoint the partition ids before anything depends on them.
    partitioned_df = (
        values.repartitionByRange(*keys, "value")
        .withColumn("part", F.spark_partition_id())
        .checkpoint()
    )
    cross_partition_sums = window_sums(
        "subtotal", Window.partitionBy(*keys).orderBy("part")
    )
    offsets_df = (
        partitioned_df.groupBy(*keys, "part")
        .agg(
            *[
                F.sum(f"weight{suffix}").alias(f"subtotal{suffix}")
                for suffix in suffixes
            ]
        )
        .select(
            *keys,
            "part",
            *[column.alias(name) for name, column in cross_partition_sums.items()],
        )
    )
    local_sums = window_sums(
        "weight", Window.partitionBy(*keys, "part").orderBy("value")
    )
    return (
        partitioned_df.join(offsets_df.hint("merge"), [*keys, "part"])
        .withColumns(
            {
                name: F.col(name) + column
                for name, column in local_sums.items()
                if name.startswith("below")
            }
        )
        .drop("part")
    )


def weighted_median(suffix: str = "") -> Column:
    """Aggregate `running_weights` output to the weighted median, averaging the two middle values if needed."""
    below, weight, total = (
        F.col(name + suffix) for name in ("below", "weight", "total")
    )
    return F.avg(
        F.when(
            (weight > 0) & (2 * below <= total) & (2 * (below + weight) >= total),
            F.col("value"),
        )
    )


def centered_rank() -> Column:
    """Compute each value's tie-averaged rank minus its key's mean rank, from `running_weights` output."""
    return F.col("below") + (F.col("weight") - F.col("total")) / 2


def correlation(co_moment: Column, moment_x: Column, moment_y: Column) -> Column:
    """Compute Pearson's r from central moments, clamped to [-1, 1] against rounding. Null if either variance is 0."""
    ratio = F.try_divide(co_moment, F.sqrt(moment_x * moment_y))
    return F.when(
        (moment_x > 0) & (moment_y > 0),
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), ratio)),
    )


def varies(x: Column, y: Column) -> Column:
    """Aggregate to whether x is non-constant where y is not null. Merged variances are not reliably exactly zero."""
    paired_x = F.when(y.isNotNull(), x)
    return F.min(paired_x) < F.max(paired_x)


def pearson(x: Column, y: Column) -> Column:
    """Aggregate like `F.corr`, but return null instead of raising an error when either column is constant."""
    return F.when(
        varies(x, y) & varies(y, x),
        correlation(F.regr_sxy(x, y), F.regr_sxx(x, y), F.regr_syy(x, y)),
    )


def summarize_value_counts(
    counts: DataFrame,
    keys: Sequence[str],
    statistics: Sequence[str] = STATISTICS,
    max_values: int | None = None,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute `n_rows`, an exact `value_<statistic>` column per statistic, and any `extra_aggs` for each key.

    `counts` has one row per key and distinct `value`, including null, with its `count`. Starting from value
    counts lets Spark partially aggregate a hot key's rows before the shuffle and distribute the rest by value.
    """
    value, weight = F.col("value"), F.col("weight")
    weighted_df = counts.withColumn(
        "weight", F.when(value.isNotNull(), F.col("count")).otherwise(0)
    )
    if "median" in statistics:
        weighted_df = running_weights(weighted_df, keys, max_values)
    mean = F.try_divide(F.sum(value * weight), F.sum(weight))
    aggregates = {
        "sum": F.coalesce(F.sum(value * weight), F.lit(0.0)),
        # Use the exact value for a constant field so that rounding error cannot make its mean appear to vary.
        "mean": F.when(F.min(value) == F.max(value), F.min(value)).otherwise(mean),
        "median": weighted_median(),
        "min": F.min(value),
        "max": F.max(value),
        "count": F.sum(weight),
        "nunique": F.count(value),
    }
    return weighted_df.groupBy(*keys).agg(
        F.sum("count").alias("n_rows"),
        *[aggregates[name].alias(f"value_{name}") for name in statistics],
        *extra_aggs,
    )


def factorize_designs(
    rows: DataFrame,
    build_designs: Callable[[pd.DataFrame], Iterator[tuple[int, np.ndarray]]],
    n_rows: int,
    n_cols: int,
    n_carried: int = 0,
) -> DataFrame:
    """Reduce many tall regression problems in one pass to a size that depends only on their number of columns.

    `rows` must be checkpointed. `build_designs` maps a batch to (problem id, design matrix chunk) pairs. No full
    design matrix may exceed `n_rows` rows or `n_cols` columns. Each partition's chunks are replaced by the R factor
    of their QR decomposition, which has the same Gram matrix and therefore the same regression solutions. Adjacent
    R factors are stacked and reduced again until each problem fits in one task (tall-and-skinny QR, Demmel et al.,
    2012). The result has the columns `problem` and `row`.

    Chunks may have `n_carried` extra trailing columns. Only their inner products with the first `n_cols` columns are
    preserved, which is enough to regress them on those columns, and they add no rows to the result.
    """

    def compute_r_factor(matrix: np.ndarray) -> np.ndarray:
        if len(matrix) <= matrix.shape[1] - n_carried:
            return matrix
        return (
            np.linalg.qr(matrix[:, :-n_carried]).Q.T @ matrix
            if n_carried
            else np.linalg.qr(matrix, mode="r")
        )

    def reduce_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        r_factors = {}
        for batch in batches:
            for problem_id, chunk in build_designs(batch):
                if len(chunk):
                    r_factors[problem_id] = compute_r_factor(
                        np.vstack([r_factors.get(problem_id, chunk[:0]), chunk])
                    )
        for problem_id, r_factor in r_factors.items():
            yield pd.DataFrame({"problem": problem_id, "row": list(r_factor)})

    def merge_factors(key: tuple[int, int], pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            {
                "problem": key[0],
                "part": key[1],
                "row": list(compute_r_factor(np.stack(pdf["row"]))),
            }
        )

    factors_df = rows.mapInPandas(reduce_partition, "problem int, row array<double>")
    fan_in = max(4, MATRIX_CELLS // (n_cols * (n_cols + n_carried)))
    if n_rows <= fan_in * n_cols:
        return factors_df

    # Shuffle each R factor as a unit, because a retried task may compute a different but equally valid one.
    factors_df = factors_df.withColumn("part", F.spark_partition_id())
    n_partitions = rows.rdd.getNumPartitions()
    while n_partitions > fan_in:
        factors_df = (
            factors_df.withColumn("part", F.floor(F.col("part") / fan_in))
            .groupBy("problem", "part")
            .applyInPandas(merge_factors, "problem int, part int, row array<double>")
        )
        n_partitions = math.ceil(n_partitions / fan_in)
    return factors_df.drop("part")
