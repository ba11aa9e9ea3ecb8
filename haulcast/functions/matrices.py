"""Process wide array columns as NumPy matrices, one row batch or column block at a time.

Exploding thousands of predictors produces one row per cell, each of which must be hashed, shuffled and sorted. Here,
batch sums are matrix products instead, and order statistics shuffle each predictor's values once, in packed form.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulcast.functions import statistics

# Target number of doubles and maximum number of predictors per block of complete columns.
BLOCK_CELLS = 12_000_000
BLOCK_PREDICTORS = 128


def to_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list. Nulls become NaN."""
    return (
        list_array.flatten().to_numpy(zero_copy_only=False).reshape(len(list_array), -1)
    )


def not_null_mask(list_array: pa.Array) -> np.ndarray:
    """Return a boolean mask of the non-null elements, with the same shape as the result of `to_matrix`."""
    return (
        list_array.flatten()
        .is_valid()
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_array), -1)
    )


def count_non_null(df: DataFrame, weight_cols: Sequence[str]) -> DataFrame:
    """For each `position` in the `values` array, sum each integer weight column over the non-null entries."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = None
        for batch in filter(len, batches):
            counts = np.array(
                [batch[name].to_numpy() for name in weight_cols], float
            ) @ not_null_mask(batch["values"])
            totals = counts if totals is None else totals + counts
        if totals is not None:
            positions = np.arange(totals.shape[1], dtype=np.int32)
            yield pa.record_batch(
                [positions, *totals.astype(np.int64)], ["position", *weight_cols]
            )

    return (
        df.select(*weight_cols, "values")
        .mapInArrow(
            count_partition,
            ", ".join(["position int", *[f"{name} long" for name in weight_cols]]),
        )
        .groupBy("position")
        .agg(*[F.sum(name).alias(name) for name in weight_cols])
    )


def split_into_blocks(positions: Sequence[int], n_rows: int) -> list[np.ndarray]:
    """Split column positions into blocks small enough for a single task."""
    block_size = max(1, min(BLOCK_PREDICTORS, BLOCK_CELLS // max(n_rows, 1)))
    return [
        np.array(positions[start : start + block_size])
        for start in range(0, len(positions), block_size)
    ]


def fits_in_block(n_rows: int) -> bool:
    """Return whether one task can sort a column of `n_rows` rows. Longer columns must be range-partitioned."""
    return n_rows <= 4 * statistics.MAX_VALUES_PER_TASK


def reduce_column_blocks(
    df: DataFrame,
    split_batch: Callable[[pa.RecordBatch], Iterator[tuple[int, np.ndarray]]],
    reduce_block: Callable[[int, list[np.ndarray]], dict],
    block_sizes: Sequence[int],
    schema: str,
) -> DataFrame:
    """Transpose rows into column blocks and reduce each block in a single task.

    `split_batch` yields (block id, chunk) pairs for a batch, where each chunk is a matrix with one row per column of
    the block. `reduce_block` receives a block's id and chunks and returns the columns of `schema`. `block_sizes`
    gives an upper bound on the number of cells in each block.
    """

    def serialize_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for block_id, chunk in split_batch(batch):
                metadata = [
                    pa.array([value], pa.int32()) for value in (block_id, len(chunk))
                ]
                payload = pa.array([chunk.astype(float, copy=False).tobytes()])
                yield pa.record_batch(
                    [*metadata, payload], ["block", "height", "cells"]
                )

    def deserialize_and_reduce(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        height = table["height"][0].as_py()
        chunks = [
            np.frombuffer(payload.as_buffer()).reshape(height, -1)
            for payload in table["cells"]
        ]
        return pa.table(reduce_block(key[0].as_py(), chunks))

    n_tasks = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(sum(block_sizes) / BLOCK_CELLS),
    )
    return (
        df.mapInArrow(serialize_chunks, "block int, height int, cells binary")
        .repartitionById(max(1, min(n_tasks, len(block_sizes))), "block")
        .groupBy("block")
        .applyInArrow(deserialize_and_reduce, schema)
    )
