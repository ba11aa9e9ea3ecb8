"""Train random forests and boosted trees for many training windows at once, one tree level per Spark pass.

A backtest needs on the order of a hundred ensembles. Fitting them one by one takes tens of thousands of Spark jobs,
regardless of data size. Here each pass advances every unfinished tree of every window:

1. Examples are stored as bin indices in slices of bounded size. Bin edges come from weighted quantile sketches.
2. Each slice routes its examples down their trees and emits histograms per node group and predictor block.
3. Spark sums the histograms across a window's slices, and only each node's best split reaches the Spark driver.
4. A deep tree has about two nodes per example, so only its top levels are grown this way. A node that is small enough
   becomes a stub (a placeholder leaf). Its examples are shuffled to one task, which grows the subtree below it and
   writes it to the checkpoint directory.
5. Boosting needs hundreds of sequential levels. A window that fits in one slice needs no histogram aggregation, so
   the task that holds the slice grows all of these levels in a single pass.

Slices track each example's current node and residual. They are an RDD of NumPy arrays because planning a DataFrame
query for each of several hundred passes would cost more than the passes themselves. Labels are quantized to integer
units, so all sums are exact and the trees depend neither on partitioning nor on which other trees are trained.
"""

import gc
import math
from collections.abc import Iterable, Iterator, Sequence
from datetime import date
from functools import partial
from itertools import accumulate
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from haulcast.functions.histograms import (
    MAX_BINS,
    MAX_SPARSE_NODE_SIZE,
    Histograms,
    Splits,
    add_histograms,
    assign_bins,
    select_best_splits,
    bin_edges,
    count_bins,
    find_splits,
    build_histograms,
    merge_sketches,
    to_single_precision,
    build_sketch,
    find_dense_split,
)
from haulcast.operators.features import GROUP_MONTH
from haulcast.operators.training import (
    EXAMPLE_KEYS,
    TrainingData,
    TrainingWindow,
    Trial,
)
from haulcast.session import ensure_checkpoint_dir, create_lookup_table
from haulcast.settings import Settings

# Target number of cells per slice, and the approximate cap on examples per slice.
SLICE_CELLS = 16_000_000
SLICE_EXAMPLES = 20_000

# A bin index takes an eighth of the memory of a raw value, so binned slices are merged up to this many cells.
BINNED_SLICE_CELLS = 8 * SLICE_CELLS

# Task overhead is about the cost of searching this many cells, so passes with little remaining work use fewer tasks.
CELLS_PER_TASK = 1_200_000

# Batch sizes per shuffle key: nodes and predictors when summing histograms, and sketches when merging them.
NODES_PER_KEY = 64
PREDICTORS_PER_KEY = 1024
SKETCHES_PER_KEY = 16

# Slices are checkpointed once this many levels or nodes are pending. Until then, each pass replays the pending splits.
MAX_PENDING_LEVELS = 25
MAX_PENDING_NODES = 20_000

# Unfinished trees are held in Spark driver memory. Training fails if they exceed this many nodes.
MAX_NODES = 30_000_000

# If a window's deep trees could exceed this many leaves in total, their subtrees are grown from stubs on the executors.
MAX_HELD_LEAVES = 50_000

# Minimum depth and maximum weight (in asset-months) of a stub. Each file holds stubs of about that total weight.
STUB_DEPTH = 5
STUB_WEIGHT = 200_000
FILES_PER_TASK = 8

# A single-slice window fits in one task, so its stubs may have any weight. Each file then holds about this many trees.
TREES_PER_FILE = 10

# A task that grows several levels caches the histograms of its largest nodes for their children, up to this many bins.
KEPT_BINS = 4_000_000

# Minimum split gain, as a fraction of the gain of the ensemble's first split. Anything smaller is rounding noise.
MIN_GAIN = 1e-12

# A row's bootstrap draw count follows Poisson(1). These are the probabilities of at most 0, 1, 2, ... draws.
POISSON_CDF = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(12)))


class Ensemble(NamedTuple):
    """A tree ensemble stored as a node table. A row's prediction is the sum of `value` over its leaf in each tree.

    A row goes `left` if its `predictor` is at most the `threshold`; leaves have predictor -1. `gain` is the
    reduction in squared training error from a split.
    """

    tree: np.ndarray
    depth: np.ndarray
    predictor: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    gain: np.ndarray

    def walk(
        self, x: np.ndarray, rows: np.ndarray, start_nodes: np.ndarray
    ) -> np.ndarray:
        """Return the leaf that each of the `rows` of single-precision `x` reaches from its node in `start_nodes`."""
        nodes = start_nodes.copy()
        active = np.flatnonzero(self.predictor[nodes] >= 0)
        while len(active):
            current = nodes[active]
            goes_left = (
                x[rows[active], self.predictor[current]] <= self.threshold[current]
            )
            nodes[active] = np.where(goes_left, self.left[current], self.right[current])
            active = active[self.predictor[nodes[active]] >= 0]
        return nodes

    def leaves(self, x: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row of single-precision `x` in every tree."""
        roots = np.flatnonzero(self.depth == 0)
        return self.walk(
            x, np.arange(len(x)).repeat(len(roots)), np.tile(roots, len(x))
        ).reshape(len(x), len(roots))

    def predict(self, x: np.ndarray) -> np.ndarray:
        return self.value[self.leaves(to_single_precision(x))].sum(axis=1)

    def is_whole(self, n_predictors: int) -> bool:
        """Check that every split has a valid predictor and both children, and that the last row is the base score."""
        is_split = self.predictor >= 0
        non_roots = np.flatnonzero(self.depth > 0)
        children = np.sort(np.concatenate([self.left[is_split], self.right[is_split]]))
        return (
            np.array_equal(children, non_roots)
            and 0 in self.tree[-1:]
            and self.predictor.max() < n_predictors
        )

    def importances(self, n_predictors: int) -> np.ndarray:
        """Return each predictor's share of the total gain, or all zeros if no tree has a split."""
        is_split = self.predictor >= 0
        gains = np.bincount(self.predictor[is_split], self.gain[is_split], n_predictors)
        return gains / gains.sum() if gains.any() else gains


NODE_SCHEMA = "tree int, depth int, predictor int, threshold double, left int, right int, value double, gain double"


def _group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct non-negative value with the indices where it occurs."""
    indices = np.flatnonzero(values >= 0)
    indices = indices[np.argsort(values[indices], kind="stable")]
    distinct, starts = np.unique(values[indices], return_index=True)
    return zip(distinct.tolist(), np.split(indices, starts[1:]))


class DeepEnsemble(NamedTuple):
    """An ensemble with its `top` levels in memory and its subtrees in Parquet files, read one at a time on demand.

    For each stub in `top`, `files` holds its key in `paths` and `roots` holds its row in that file; other nodes
    have -1. Ensembles share files, so each prunes the subtrees to its `max_depth` and rescales their values and gains.
    """

    top: Ensemble
    paths: dict[int, str]
    files: np.ndarray
    roots: np.ndarray
    max_depth: int
    value_share: float
    gain_share: float

    def _read(self, file: int) -> Ensemble:
        fs, path = FileSystem.from_uri(self.paths[file])
        with fs.open_input_file(path) as stream:
            subtrees = Ensemble(
                *[
                    col.to_numpy()
                    for col in pq.ParquetFile(stream).read(use_threads=False).columns
                ]
            )
        is_leaf = (subtrees.predictor < 0) | (subtrees.depth >= self.max_depth)
        return subtrees._replace(
            predictor=np.where(is_leaf, -1, subtrees.predictor),
            threshold=np.where(is_leaf, 0.0, subtrees.threshold),
            value=subtrees.value * self.value_share,
            gain=np.where(is_leaf, 0.0, subtrees.gain * self.gain_share),
        )

    def predict(self, x: np.ndarray) -> np.ndarray:
        x = to_single_precision(x)
        leaves = self.top.leaves(x)
        values = self.top.value[leaves]
        for file, indices in _group_indices_by_value(self.files[leaves].ravel()):
            subtrees, (rows, trees) = self._read(file), np.divmod(
                indices, leaves.shape[1]
            )
            values[rows, trees] = subtrees.value[
                subtrees.walk(x, rows, self.roots[leaves[rows, trees]])
            ]
        return values.sum(axis=1)

    def grafted(self) -> Ensemble:
        """Load all subtrees and merge them with the top levels into one in-memory node table."""
        top = Ensemble(*map(np.copy, self.top))
        chunks = []
        offset = len(self.top.value) - 1
        for file, stubs in _group_indices_by_value(self.files):
            part, roots = self._read(file), self.roots[stubs]
            trees = np.zeros(part.tree.max() + 1, int)
            trees[roots] = top.tree[stubs]
            mask = (
                (trees[part.tree] > 0)
                & (np.arange(len(part.tree)) >= len(trees))
                & (part.depth <= self.max_depth)
            )
            indices, offset = offset + np.cumsum(mask) - 1, offset + np.count_nonzero(
                mask
            )
            left, right = (
                np.where(part.predictor >= 0, indices[side], -1)
                for side in (part.left, part.right)
            )
            part = part._replace(tree=trees[part.tree], left=left, right=right)
            for column, part_column in zip(top, part):
                column[stubs] = part_column[roots]
            chunks.append([part_column[mask] for part_column in part])
        return Ensemble(
            *[
                np.concatenate([column[:-1], *parts, column[-1:]])
                for column, *parts in zip(top, *chunks)
            ]
        )

    def importances(self, n_predictors: int) -> np.ndarray:
        return self.grafted().importances(n_predictors)


# Slices


class ExampleSlice(NamedTuple):
    """A slice of a window's examples.

    Column 0 of `weights` and `labels` holds the original data; the other columns hold the bootstrap samples.
    """

    window: int
    part: int
    x: np.ndarray
    weights: np.ndarray
    labels: np.ndarray


class LevelSplits(NamedTuple):
    """Routing rules for the examples in each open node of one level.

    Examples above the node's split bin use the second of its two `targets` and `shifts`. The shift is subtracted from
    their residual. A target of -1 means they have reached a leaf, and they stay inactive until their grower has a new
    node in `roots`. A target of -2 - i assigns them to the stub with id i.
    """

    predictors: np.ndarray
    bins: np.ndarray
    targets: np.ndarray
    shifts: np.ndarray
    roots: np.ndarray


class Slice(NamedTuple):
    """The `bins` of a subset of a window's examples. The other arrays have one entry per example and active tree."""

    window: int
    bins: np.ndarray
    rows: np.ndarray
    growers: np.ndarray
    nodes: np.ndarray
    weights: np.ndarray
    residuals: np.ndarray

    def descend(self, levels: Sequence[LevelSplits]) -> "Slice":
        nodes = self.nodes.copy()
        residuals = self.residuals.copy()
        for level in levels:
            active = np.flatnonzero(nodes >= 0)
            current = nodes[active]
            sides = (
                self.bins[self.rows[active], level.predictors[current]]
                > level.bins[current]
            ).astype(int)
            residuals[active] -= level.shifts[current, sides]
            nodes[active] = level.targets[current, sides]
            nodes = np.where(nodes == -1, level.roots[self.growers], nodes)
        return self._replace(nodes=nodes, residuals=residuals)

    def only(self, mask: np.ndarray) -> "Slice":
        return Slice(self.window, self.bins, *[array[mask] for array in self[2:]])

    @staticmethod
    def joined(parts: Iterable["Slice"]) -> "Slice":
        """Concatenate slices that hold disjoint examples of the same window."""
        windows, bins, rows, *others = zip(*parts)
        rows = [
            part_rows + offset
            for part_rows, offset in zip(rows, accumulate(map(len, bins), initial=0))
        ]
        return Slice(
            windows[0],
            np.ascontiguousarray(np.vstack(bins)),
            *map(np.concatenate, (rows, *others)),
        )

    def counts(self, node: int) -> np.ndarray:
        entries = np.flatnonzero(self.nodes == node)
        return count_bins(
            self.bins,
            self.rows[entries],
            self.weights[entries] * (1 + 1j * self.residuals[entries]),
        )

    def histograms(self) -> Iterator[tuple[tuple[int, int, int], Histograms]]:
        """Yield the histograms of the open nodes, keyed by window, node group and predictor block offset."""
        entries = np.flatnonzero(self.nodes >= 0)
        entries = entries[np.argsort(self.nodes[entries], kind="stable")]
        groups, starts = np.unique(
            self.nodes[entries] // NODES_PER_KEY, return_index=True
        )
        for group, idx in zip(groups.tolist(), np.split(entries, starts[1:])):
            nodes = self.nodes[idx]
            rows = self.rows[idx]
            sums = self.weights[idx] * (1 + 1j * self.residuals[idx])
            for offset in range(0, self.bins.shape[1], PREDICTORS_PER_KEY):
                block = self.bins[:, offset : offset + PREDICTORS_PER_KEY]
                yield (self.window, group, offset), build_histograms(
                    nodes, block, rows, sums
                )


def draw_samples(labelled: DataFrame, n_samples: int | Column, seed: int) -> DataFrame:
    """Return each example's weight and mean label in every bootstrap sample of the asset-months.

    Draws are derived from a hash of the seed, sample number and row key, so they are deterministic on task retry.
    """
    uniform = (
        F.pmod(F.xxhash64(F.lit(seed), "sample", "asset_id", "month"), F.lit(2**52))
        / 2**52
    )
    n_draws = F.col("times")
    # Round to remove floating-point differences caused by summation order.
    label = F.zeroifnull(
        F.round(F.try_divide(F.sum(n_draws * F.col("label")), F.sum(n_draws)), 10)
    )
    return (
        labelled.withColumn("sample", F.explode(F.sequence(F.lit(1), F.lit(n_samples))))
        .withColumn("chance", uniform)
        .withColumn(
            "times",
            sum(
                (F.col("chance") >= threshold).cast("int") for threshold in POISSON_CDF
            ),
        )
        .groupBy(*EXAMPLE_KEYS, "sample")
        .agg(F.sum(n_draws).cast("double").alias("weight"), label.alias("label"))
        .groupBy(EXAMPLE_KEYS)
        .agg(
            F.sort_array(F.collect_list(F.struct("sample", "weight", "label"))).alias(
                "samples"
            )
        )
    )


def _count_slices(data: TrainingData, response: str) -> int:
    per_slice = min(SLICE_EXAMPLES, SLICE_CELLS // max(len(data.features), 1) + 1)
    return math.ceil(data.n_examples(response, date.max) / per_slice)


def _count_binned_slices(data: TrainingData, window: TrainingWindow) -> int:
    per_slice = min(
        SLICE_EXAMPLES, BINNED_SLICE_CELLS // max(len(data.features), 1) + 1
    )
    return max(1, math.ceil(data.n_examples(*window) / per_slice))


def _draw_window_samples(
    data: TrainingData, n_samples: dict[TrainingWindow, int], seed: int
) -> DataFrame:
    """Run `draw_samples`, drawing only as many samples per label month as the windows that include it need."""
    labelled = data.labelled.where(
        F.col("response").isin(list({window.response for window in n_samples}))
    )
    n_cores = labelled.sparkSession.sparkContext.defaultParallelism
    # The input is small compared with the exploded draws and may sit in a single partition.
    if labelled.rdd.getNumPartitions() == 1:
        labelled = labelled.repartition(n_cores, *EXAMPLE_KEYS)
    cutoffs = {
        n_samples[window]: window.cutoff
        for window in sorted(n_samples, key=lambda window: window.cutoff)
    }
    required_counts = [
        F.when(F.col("label_month") < cutoff, count)
        for count, cutoff in cutoffs.items()
    ]
    return draw_samples(labelled, F.greatest(F.lit(1), *required_counts), seed)


def _slice_windows(
    data: TrainingData,
    medians: dict[TrainingWindow, np.ndarray],
    n_samples: dict[TrainingWindow, int],
    seed: int,
) -> RDD:
    """Hash-partition each response's examples into slices, and emit each window's median-imputed subset of each."""
    spark = data.examples.sparkSession
    windows = list(medians)
    positions = data.positions
    slice_counts = {
        window.response: _count_slices(data, window.response) for window in windows
    }
    layout = create_lookup_table(
        spark,
        zip(
            slice_counts,
            slice_counts.values(),
            accumulate(slice_counts.values(), initial=0),
        ),
        "response string, n_slices int, first_slice int",
    )
    examples = data.examples.join(F.broadcast(layout), "response")
    weights, labels = F.array(F.col("weight").cast("double")), F.array("label")
    if max_samples := max(n_samples.values()):
        examples = examples.join(
            _draw_window_samples(data, n_samples, seed).hint("merge"),
            EXAMPLE_KEYS,
            "left",
        )
        padding = F.array_repeat(F.lit(0.0), max_samples)
        weights = F.slice(
            F.concat(weights, F.coalesce("samples.weight", padding), padding),
            1,
            max_samples + 1,
        )
        labels = F.slice(
            F.concat(labels, F.coalesce("samples.label", padding), padding),
            1,
            max_samples + 1,
        )
    part = F.pmod(F.xxhash64(*GROUP_MONTH), F.col("n_slices")).cast("int")
    columns = {
        "slice": F.col("first_slice") + part,
        "part": part,
        "weights": weights,
        "labels": labels,
    }
    matrix_cols = ["values", "weights", "labels"]

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        blocks = {
            name: np.stack(rows[name]).astype(float).tobytes() for name in matrix_cols
        }
        months = rows["label_month"].to_numpy("datetime64[D]").tobytes()
        return pd.DataFrame(
            [dict(rows[["response", "part"]].iloc[0]) | blocks | {"months": months}]
        )

    def unpack(packed: Row) -> Iterator[ExampleSlice]:
        months = np.frombuffer(packed.months, "datetime64[D]")
        x, weights, labels = (
            np.frombuffer(packed[name]).reshape(len(months), -1) for name in matrix_cols
        )
        for window_id, window in enumerate(windows):
            train_rows = np.flatnonzero(months < np.datetime64(window.cutoff))
            if window.response == packed.response and len(train_rows):
                window_x = x[np.ix_(train_rows, positions[window.response])]
                imputed = to_single_precision(
                    np.where(np.isnan(window_x), medians[window], window_x)
                )
                yield ExampleSlice(
                    window_id,
                    packed.part,
                    imputed,
                    weights[train_rows],
                    labels[train_rows],
                )

    return (
        examples.withColumns(columns)
        .select("slice", "response", "part", "label_month", *matrix_cols)
        .repartitionById(sum(slice_counts.values()), "slice")
        .groupBy("slice")
        .applyInPandas(
            pack,
            "response string, part int, values binary, weights binary, labels binary, months binary",
        )
        .checkpoint()
        .rdd.flatMap(unpack)
    )


def _compute_bin_edges(examples: RDD, n_parts: int) -> dict[int, np.ndarray]:
    """Compute each window's bin edges. Sketches of adjacent slices are merged in a fixed tree for reproducibility."""

    def sketch_slice(own: ExampleSlice) -> Iterator[tuple]:
        for offset in range(0, own.x.shape[1], PREDICTORS_PER_KEY):
            block = own.x[:, offset : offset + PREDICTORS_PER_KEY]
            yield (own.window, offset, own.part), build_sketch(block, own.weights[:, 0])

    sketches = examples.flatMap(sketch_slice)
    while n_parts > 1:
        rekeyed = sketches.map(
            lambda pair: ((*pair[0][:2], pair[0][2] // SKETCHES_PER_KEY), pair[1])
        )
        sketches = rekeyed.groupByKey().mapValues(merge_sketches)
        n_parts = math.ceil(n_parts / SKETCHES_PER_KEY)
    blocks = {}
    for (window, *_), edges in sorted(
        sketches.mapValues(bin_edges).collect(), key=lambda pair: pair[0]
    ):
        blocks.setdefault(window, []).append(edges)
    return {window: np.vstack(parts) for window, parts in blocks.items()}


def _compute_sample_stats(examples: RDD) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Return the total weight and maximum absolute label for each window and sample."""
    stats = examples.map(
        lambda own: (
            own.window,
            (own.weights.sum(axis=0), np.abs(own.labels).max(axis=0)),
        )
    )
    return stats.reduceByKeyLocally(lambda a, b: (a[0] + b[0], np.maximum(a[1], b[1])))


def _search_level(slices: RDD, pending: Sequence[LevelSplits], n_keys: int) -> Splits:
    """Find the best split of every open node in one pass.

    `n_keys` is the approximate number of shuffle keys for summing histograms, or 0 if they need no aggregation.
    """

    def compute_histograms(own: Iterator[Slice]) -> Iterator[tuple]:
        # Otherwise a reused worker's garbage collector scans all imported modules after each of these short tasks.
        if not gc.get_freeze_count():
            gc.freeze()
        for data_slice in own:
            yield from data_slice.descend(pending).histograms()

    def search_partition(pairs: Iterator[tuple]) -> list[Splits]:
        candidates = [
            splits
            for (*_, offset), histograms in pairs
            for splits in find_splits(histograms, offset)
        ]
        return candidates and [select_best_splits(candidates)]

    histograms = slices.mapPartitions(compute_histograms)
    if n_keys:
        histograms = histograms.reduceByKey(
            add_histograms, min(n_keys, slices.getNumPartitions())
        )
    return select_best_splits(histograms.mapPartitions(search_partition).collect())


# Tree growth


def _plan_tree_builders(
    trials: Sequence[Trial], windows: list[TrainingWindow], rate: float
) -> pd.DataFrame:
    """Return one row per tree builder (grower), which builds a boosted trial's trees in sequence or one forest tree.

    A window's forest candidates share one forest that is large and deep enough for all, and each is pruned from it.
    """
    growers = []
    for window_id, window in enumerate(windows):
        candidates = [
            candidate for trial_window, candidate in trials if trial_window == window
        ]
        forests = [
            candidate for candidate in candidates if candidate.model == "random_forest"
        ]
        for sample in range(
            1, max((forest.n_trees for forest in forests), default=0) + 1
        ):
            depth = max(
                forest.max_depth for forest in forests if forest.n_trees >= sample
            )
            growers.append((window_id, sample, 1, depth, 1.0))
        growers += [
            (window_id, 0, c.n_trees, c.max_depth, rate)
            for c in candidates
            if c.model == "boosted_trees"
        ]
    return pd.DataFrame(
        growers, columns=["window", "sample", "n_trees", "max_depth", "rate"]
    )


class GrowthState:
    """Track the open nodes and the `nodes` finalized so far, in quantized label units.

    Nodes that weigh at most their grower's `stub_weight` become stubs. Subtree growers receive `min_gain` as an input.
    """

    def __init__(self, growers: pd.DataFrame):
        self.n_trees = growers["n_trees"].to_numpy()
        self.max_depth = growers["max_depth"].to_numpy()
        self.rate = growers["rate"].to_numpy()
        self.stub_weight = growers["stub_weight"].to_numpy()
        self.is_boosted = growers["sample"].to_numpy() == 0
        self.is_subtree = "min_gain" in growers
        self.tree, self.depth = np.zeros((2, len(growers)), int)
        self.base, self.min_gain = np.zeros((2, len(growers)))
        if self.is_subtree:
            self.min_gain = growers["min_gain"].to_numpy(copy=True)
        self.is_cut_off = np.zeros(len(growers), bool)
        # Each open node has a grower and a slot, where slot = 2 * parent id + side.
        self.open = np.arange(len(growers))
        self.slots = np.full(len(growers), -1)
        self.nodes, self.n_ids, self.n_held = [], 0, 0

    def _record(
        self,
        growers: np.ndarray,
        slots: np.ndarray,
        depth_offset: int,
        means: np.ndarray,
        **split,
    ) -> np.ndarray:
        ids = self.n_ids + np.arange(len(growers))
        self.n_ids, self.n_held = self.n_ids + len(ids), self.n_held + len(ids)
        if self.n_held > MAX_NODES:
            raise MemoryError(
                f"the trees have over {MAX_NODES} nodes; give the candidates a smaller max_depth"
            )
        position = {
            "id": ids,
            "slot": slots,
            "tree": self.tree[growers],
            "depth": self.depth[growers] + depth_offset,
        }
        defaults = {
            "predictor": np.full(len(ids), -1),
            "bin": np.zeros(len(ids), int),
            "gain": np.zeros(len(ids)),
        }
        defaults["stub_weight"] = np.zeros(len(ids))
        self.nodes.append(
            {"grower": growers, **position, "mean": means, **defaults, **split}
        )
        return ids

    def decide(self, splits: Splits) -> LevelSplits:
        """Split or close every open node, and start the next tree for growers that have finished one."""
        growers = self.open
        means = splits.whole.imag / splits.whole.real
        is_first = (self.tree[growers] == 0) & (self.slots < 0) & (not self.is_subtree)
        self.min_gain[growers[is_first]] = MIN_GAIN * splits.gains[is_first]
        self.base[growers[is_first]] = (
            np.rint(means[is_first]) * self.is_boosted[growers[is_first]]
        )
        # The base score is subtracted from the residuals together with the first tree.
        base = np.where(self.tree[growers] == 0, self.base[growers], 0.0)

        remaining_depth = self.max_depth[growers] - self.depth[growers]
        is_split = (splits.gains > self.min_gain[growers]) & (remaining_depth > 0)
        is_stub = (
            is_split
            & (self.depth[growers] >= STUB_DEPTH)
            & (splits.whole.real <= self.stub_weight[growers])
        )
        is_split &= ~is_stub
        expands = is_split & (remaining_depth > 1)
        hits_max_depth = is_split & (remaining_depth == 1)
        child_sums = np.column_stack([splits.left, splits.whole - splits.left])
        child_sums = np.where(is_split[:, None], child_sums, splits.whole[:, None])
        child_means = child_sums.imag / child_sums.real - base[:, None]
        predictors = np.where(is_split, splits.predictors, -1)
        split = {
            "predictor": predictors,
            "bin": splits.bins * is_split,
            "gain": splits.gains * is_split,
        }
        ids = self._record(
            growers,
            self.slots,
            0,
            means - base,
            stub_weight=splits.whole.real * is_stub,
            **split,
        )
        slots = 2 * ids[:, None] + [0, 1]
        self._record(
            growers[hits_max_depth].repeat(2),
            slots[hits_max_depth].ravel(),
            1,
            child_means[hits_max_depth].ravel(),
        )
        self.is_cut_off[growers[hits_max_depth]] = True

        # If no leaf hit the depth limit, the next tree would see every histogram scaled by the same factor. All
        # remaining trees would duplicate this one, so they are skipped and their weight is added to it instead.
        finished = np.setdiff1d(growers, growers[expands])
        restarting = finished[
            self.is_cut_off[finished]
            & (self.tree[finished] + 1 < self.n_trees[finished])
        ]
        self.depth += 1
        self.tree[restarting] += 1
        self.depth[restarting], self.is_cut_off[restarting] = 0, False

        # Number each grower's nodes consecutively so that the nodes of a window share shuffle keys.
        next_open = np.concatenate([growers[expands].repeat(2), restarting])
        order = np.argsort(next_open, kind="stable")
        node_indices = np.argsort(order)
        n_children = 2 * np.count_nonzero(expands)
        targets = np.full((len(growers), 2), -1, np.int32)
        roots = np.full(len(self.tree), -1, np.int32)
        targets[expands], roots[restarting] = (
            node_indices[:n_children].reshape(-1, 2),
            node_indices[n_children:],
        )
        targets[is_stub] = -2 - ids[is_stub, None]
        self.open = next_open[order]
        self.slots = np.concatenate(
            [slots[expands].ravel(), np.full(len(restarting), -1)]
        )[order]
        shifts = (
            np.rint(base[:, None] + self.rate[growers, None] * child_means)
            * ~(expands | is_stub)[:, None]
        )
        return LevelSplits(
            splits.predictors.astype(np.int32),
            splits.bins.astype(np.uint8),
            targets,
            shifts,
            roots,
        )

    def stubs(self, is_finished: np.ndarray, known_ids: pd.Index) -> pd.DataFrame:
        """Return the stubs of finished growers, ordered by id and excluding `known_ids`."""
        sources = {
            "id": "id",
            "grower": "grower",
            "depth": "depth",
            "weight": "stub_weight",
        }
        columns = {
            name: np.concatenate([chunk[source] for chunk in self.nodes])
            for name, source in sources.items()
        }
        is_new_stub = (
            (columns["weight"] > 0)
            & is_finished[columns["grower"]]
            & ~np.isin(columns["id"], known_ids)
        )
        return pd.DataFrame(
            {name: values[is_new_stub] for name, values in columns.items()}
        )

    def release(self, finished: np.ndarray, still_needed: np.ndarray) -> pd.DataFrame:
        """Return the nodes of the `finished` growers, ordered by id, and retain only those of `still_needed` ones."""
        columns = {
            name: np.concatenate([chunk[name] for chunk in self.nodes])
            for name in self.nodes[0]
        }
        is_finished = np.isin(columns["grower"], finished)
        keep = np.isin(columns["grower"], still_needed)
        self.nodes, self.n_held = [
            {name: values[keep] for name, values in columns.items()}
        ], np.count_nonzero(keep)
        return pd.DataFrame(
            {name: values[is_finished] for name, values in columns.items()}
        )


def _get_child_indices(nodes: pd.DataFrame) -> np.ndarray:
    """Return the row indices of each node's two children, or -1 where there is no child."""
    children = np.full((len(nodes), 2), -1)
    slots = nodes["slot"].to_numpy()
    non_roots = np.flatnonzero(slots >= 0)
    children[
        pd.Index(nodes["id"]).get_indexer(slots[non_roots] // 2), slots[non_roots] % 2
    ] = non_roots
    return children


def _assemble_ensemble(
    nodes: pd.DataFrame,
    growers: pd.DataFrame,
    trial: Trial,
    edges: np.ndarray,
    paths: dict[int, str],
) -> Ensemble | DeepEnsemble:
    """Build a trial's ensemble from the nodes of its `growers`, which must already have `base` and `unit` columns."""
    max_depth = trial.candidate.max_depth
    nodes = nodes[nodes["grower"].isin(growers.index) & (nodes["depth"] <= max_depth)]
    # Sort explicitly, because id order depends on which deeper forests shared the growers.
    nodes = nodes.sort_values(["tree", "depth", "grower", "id"])
    node_growers = growers.loc[nodes["grower"]]
    tree = nodes["tree"].to_numpy()
    depth = nodes["depth"].to_numpy()
    is_split = (nodes["predictor"].to_numpy() >= 0) & (depth < max_depth)

    # Boosted trees are scaled by the learning rate, and the last one also carries the weight of its skipped duplicates.
    repeats = np.where(tree == tree.max(), node_growers["n_trees"].to_numpy() - tree, 1)
    remainder = (1 - node_growers["rate"].to_numpy()) ** repeats
    units = node_growers["unit"].to_numpy()
    predictors = np.where(
        is_split, _get_nonconstant_predictors(edges)[nodes["predictor"]], -1
    )
    with np.errstate(over="ignore", invalid="ignore"):
        gains = np.where(
            is_split, nodes["gain"].to_numpy() * (1 - remainder**2) * units * units, 0.0
        )
    ensemble = Ensemble(
        tree + np.maximum(node_growers["sample"].to_numpy(), 1),
        depth,
        predictors,
        np.where(is_split, edges[predictors, nodes["bin"]], 0.0).astype(float),
        *_get_child_indices(nodes).T,
        nodes["mean"].to_numpy() * (1 - remainder) * units / len(growers),
        gains / len(growers),
    )
    # The base score is stored as tree 0, a single leaf.
    base = Ensemble(
        0, 0, -1, 0.0, -1, -1, (growers["base"] * growers["unit"]).sum(), 0.0
    )
    top = Ensemble(*map(np.append, ensemble, base))
    files = np.append(np.where(depth < max_depth, nodes["file"], -1), -1)
    if (files < 0).all():
        return top
    subtree_paths = {
        file: paths[file] for file in np.unique(files[files >= 0]).tolist()
    }
    scales = (1 - remainder[0]) / len(growers), (1 - remainder[0] ** 2) / len(growers)
    return DeepEnsemble(
        top, subtree_paths, files, np.append(nodes["root"], -1), max_depth, *scales
    )


def _get_nonconstant_predictors(edges: np.ndarray) -> np.ndarray:
    """Return the predictors with more than one bin, or the first if there are none. Binned slices store only these."""
    return np.flatnonzero(
        np.isfinite(edges[:, 0])
        if np.isfinite(edges).any()
        else np.arange(len(edges)) == 0
    )


def _get_trial_builders(trial: Trial, window: int, growers: pd.DataFrame) -> pd.Index:
    subset, (model, _, _, n_trees, max_depth) = (
        growers[growers["window"] == window],
        trial.candidate,
    )
    if model == "random_forest":
        return subset.index[subset["sample"].between(1, n_trees)]
    return subset.index[
        (subset["sample"] == 0)
        & (subset["n_trees"] == n_trees)
        & (subset["max_depth"] == max_depth)
    ]


def _assign_slices_to_tasks(
    n_examples: np.ndarray, n_slices: np.ndarray, n_tasks: int
) -> dict[tuple[int, int], int]:
    """Assign each window's slices to tasks greedily: largest first, each to the least loaded task."""
    sizes = n_examples / n_slices
    loads = np.zeros(n_tasks)
    tasks = {}
    for window in np.argsort(-sizes, kind="stable").tolist():
        for part in range(n_slices[window]):
            tasks[window, part] = int(loads.argmin())
            loads[tasks[window, part]] += sizes[window]
    return tasks


def _bin_slices(
    examples: RDD,
    edges: dict[int, np.ndarray],
    growers: pd.DataFrame,
    n_examples: np.ndarray,
    n_slices: np.ndarray,
) -> RDD:
    """Bin the predictor values, quantize the labels, and assign every example to the roots of its window's trees.

    Each window is merged into its `n_slices` slices. Fewer slices mean fewer histograms to shuffle per pass.
    """
    edges_bc = examples.context.broadcast(edges)
    windows, samples, units = (
        growers[name].to_numpy() for name in ("window", "sample", "unit")
    )
    n_tasks = max(
        examples.getNumPartitions(),
        min(len(edges), examples.context.defaultParallelism),
    )

    def bin_slice(own: ExampleSlice) -> tuple[tuple[int, int], Slice]:
        predictors = _get_nonconstant_predictors(edges_bc.value[own.window])
        grower_ids = np.flatnonzero(windows == own.window)
        bins = assign_bins(own.x[:, predictors], edges_bc.value[own.window][predictors])
        rows, columns = np.nonzero(own.weights[:, samples[grower_ids]])
        entry_growers = grower_ids[columns]
        weights = own.weights[rows, samples[entry_growers]]
        labels = own.labels[rows, samples[entry_growers]]
        entries = (
            rows,
            entry_growers,
            entry_growers,
            weights,
            np.rint(labels / units[entry_growers]),
        )
        return (own.window, own.part % int(n_slices[own.window])), Slice(
            own.window, bins, *entries
        )

    tasks = _assign_slices_to_tasks(n_examples, n_slices, n_tasks)
    return (
        examples.map(bin_slice)
        .groupByKey(n_tasks, tasks.get)
        .values()
        .map(Slice.joined)
    )


def _advance_slice(
    levels: Sequence[LevelSplits], is_growing: np.ndarray, own: Slice
) -> list[Slice]:
    """Apply `levels` to a slice and drop the entries of finished growers. Return an empty list if none remain."""
    advanced = own.descend(levels).only(is_growing[own.growers])
    return [advanced] if len(advanced.rows) else []


def _cache_and_checkpoint(slices: RDD) -> RDD:
    """Mark the slices to be cached and checkpointed by the next pass, so they survive executor loss."""
    slices.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
    return slices


# Local training within a single task


def _finish_trees_locally(own: Slice, state: GrowthState) -> pd.DataFrame:
    """Grow trees whose examples all fit in one slice to completion, and return their nodes.

    Large nodes use histogram subtraction: only the smaller child is counted, and because sums are exact, its sibling
    is the difference from the parent.
    """
    max_cached, relatives = KEPT_BINS // (own.bins.shape[1] * MAX_BINS), {}
    while len(state.open):
        sizes, node_counts = np.bincount(own.nodes[own.nodes >= 0]), {}
        largest = np.argsort(-sizes)[
            : min(max_cached, np.count_nonzero(sizes > MAX_SPARSE_NODE_SIZE))
        ].tolist()
        relatives = {node: relatives[node] for node in largest if node in relatives}
        for node in reversed(largest):
            parent_counts, sibling = relatives.pop(node, (None, node))
            if sibling in node_counts or sizes[sibling] < sizes[node]:
                parent_counts -= (
                    node_counts[sibling]
                    if sibling in node_counts
                    else own.counts(sibling)
                )
                node_counts[node] = parent_counts
            else:
                node_counts[node] = own.counts(node)
        uncached = own.only(~np.isin(own.nodes, largest)).histograms()
        candidates = [
            splits
            for (*_, offset), histograms in uncached
            for splits in find_splits(histograms, offset)
        ]
        level = state.decide(
            select_best_splits(
                candidates + [find_dense_split(*pair) for pair in node_counts.items()]
            )
        )
        for node, (left, right) in zip(largest, level.targets[largest].tolist()):
            relatives |= {
                left: (node_counts[node], right),
                right: (node_counts[node], left),
            }
        own = own.descend([level])
        own = own.only((own.nodes >= 0) | (state.n_trees[own.growers] > 1))
    return state.release(np.arange(len(state.tree)), np.arange(0))


def _boost_locally(
    slices: RDD, growers: pd.DataFrame
) -> dict[int, tuple[pd.DataFrame, float]]:
    """Train growers of single-slice windows in one pass, and return each grower's nodes and base score."""

    def boost_slice(own: Slice) -> Iterator[tuple[int, tuple[pd.DataFrame, float]]]:
        for grower in growers.index[growers["window"] == own.window]:
            grower_slice = own.only(own.growers == grower)
            state = GrowthState(growers.loc[[grower]])
            root = np.zeros_like(grower_slice.nodes)
            nodes = _finish_trees_locally(
                grower_slice._replace(growers=root, nodes=root), state
            )
            yield grower, (nodes.assign(grower=grower, file=-1, root=-1), state.base[0])

    return slices.flatMap(boost_slice).collectAsMap() if len(growers) else {}


# Subtrees


def _compute_max_stub_weights(
    growers: pd.DataFrame, n_examples: np.ndarray, limits: np.ndarray, output_dir: str
) -> np.ndarray:
    """Return each grower's maximum stub weight.

    The weight is 0 if the grower's trees are small, if it builds several trees, or if PyArrow cannot use `output_dir`.
    """
    try:
        FileSystem.from_uri(output_dir)
    except (OSError, pa.ArrowException):
        return np.zeros(len(growers))
    is_single_tree = (growers["n_trees"] == 1) | (growers["max_depth"] >= n_examples)
    n_leaves = (
        np.minimum(2.0 ** growers["max_depth"].clip(upper=62), n_examples)
        * is_single_tree
    )
    is_large = n_leaves.groupby(growers["window"]).transform("sum") > MAX_HELD_LEAVES
    return np.where(is_single_tree & is_large, limits, 0)


def _grow_subtrees(own: Slice, stubs: pd.DataFrame, edges: np.ndarray) -> Ensemble:
    """Grow the subtrees below `stubs` from all their examples. Tree i belongs to stub i and has its root in row i."""
    state = GrowthState(
        stubs.assign(
            n_trees=1, max_depth=stubs["max_depth"] - stubs["depth"], stub_weight=0
        )
    )
    nodes = _finish_trees_locally(own, state)
    tree = nodes["grower"].to_numpy()
    is_split = nodes["predictor"].to_numpy() >= 0
    depth, base, units = (
        stubs[name].to_numpy()[tree] for name in ("depth", "base", "unit")
    )
    predictors = np.where(
        is_split, _get_nonconstant_predictors(edges)[nodes["predictor"]], -1
    )
    with np.errstate(over="ignore"):
        gains = nodes["gain"].to_numpy() * units * units
    return Ensemble(
        tree,
        depth + nodes["depth"].to_numpy(),
        predictors,
        np.where(is_split, edges[predictors, nodes["bin"]], 0.0).astype(float),
        *_get_child_indices(nodes).T,
        (nodes["mean"].to_numpy() - base) * units,
        gains,
    )


def _assign_stubs_to_files(stubs: pd.DataFrame, growers: pd.DataFrame) -> pd.DataFrame:
    """Join the stubs to their growers' settings, and assign each an output `file` and a `root` row in that file."""
    stubs = stubs.join(growers, on="grower")
    bucket = stubs.groupby("window")["weight"].cumsum() // stubs["stub_weight"]
    stubs["file"] = stubs.groupby(["window", bucket]).ngroup()
    return stubs.assign(root=stubs.groupby("file").cumcount())


def _write_subtrees(
    slices: RDD, stubs: pd.DataFrame, edges: dict[int, np.ndarray], output_dir: str
) -> dict[int, str]:
    """Shuffle the stubs' examples by output file, grow and write their subtrees, and return the file paths."""
    if stubs.empty:
        return {}
    lookup_bc = slices.context.broadcast((stubs, edges))

    def key_by_file(own: Slice) -> Iterator[tuple[int, Slice]]:
        ids, files, roots = (
            lookup_bc.value[0][name].to_numpy() for name in ("id", "file", "root")
        )
        stub_idx = np.searchsorted(ids, -2 - own.nodes).clip(max=len(ids) - 1)
        for file, indices in _group_indices_by_value(
            np.where(ids[stub_idx] == -2 - own.nodes, files[stub_idx], -1)
        ):
            # Deduplicate so that an example's bins are shuffled once per file, even if several subtrees use it.
            (distinct, rows), nodes = (
                np.unique(own.rows[indices], return_inverse=True),
                roots[stub_idx[indices]],
            )
            entries = (rows, nodes, nodes, own.weights[indices], own.residuals[indices])
            yield file, Slice(own.window, own.bins[distinct], *entries)

    def grow_and_write(file: int, parts: Iterable[Slice]) -> tuple[int, str]:
        examples = Slice.joined(parts)
        file_stubs = lookup_bc.value[0][lookup_bc.value[0]["file"] == file]
        table = pa.table(
            _grow_subtrees(
                examples, file_stubs, lookup_bc.value[1][examples.window]
            )._asdict()
        )
        # Each task attempt writes to a unique path, so partial output from a failed attempt is never read.
        uri = f"{output_dir}/{uuid4().hex}.parquet"
        fs, path = FileSystem.from_uri(uri)
        fs.create_dir(path.rpartition("/")[0])
        pq.write_table(
            table, path, filesystem=fs, compression="zstd", use_dictionary=False
        )
        return file, uri

    n_files = stubs["file"].nunique()
    # File sizes are skewed, so use several tasks per core.
    n_tasks = min(
        n_files,
        max(
            slices.context.defaultParallelism * FILES_PER_TASK,
            n_files // FILES_PER_TASK,
        ),
    )
    return (
        slices.flatMap(key_by_file)
        .groupByKey(n_tasks, int)
        .map(lambda pair: grow_and_write(*pair))
        .collectAsMap()
    )


def fit_ensembles(
    data: TrainingData,
    trials: Sequence[Trial],
    medians: dict[TrainingWindow, np.ndarray],
    settings: Settings,
) -> Iterator[dict[Trial, Ensemble | DeepEnsemble]]:
    """Fit the trials' ensembles and yield them in batches as they finish.

    A forest averages trees fitted on bootstrap samples of the asset-months, skipping empty samples. Boosting starts
    from the mean label and adds trees fitted on the residuals, scaled by the learning rate. Every predictor is
    considered at every split, and a node stays a leaf if no split has enough gain. A trial with no rows, no predictors
    or a non-finite label produces no ensemble.
    """
    windows = sorted({trial.window for trial in trials if len(medians[trial.window])})
    if not windows:
        return
    growers = _plan_tree_builders(trials, windows, settings.learning_rate)
    window_medians = {window: medians[window] for window in windows}
    n_samples = dict(zip(windows, growers.groupby("window")["sample"].max().tolist()))
    examples = _slice_windows(data, window_medians, n_samples, settings.seed)

    # Use the smallest quantization unit that keeps a sample's label sums within the exact integer range of a double.
    stats = _compute_sample_stats(examples)
    empty_stats = np.zeros((2, growers["sample"].max() + 1))
    samples = zip(growers["window"], growers["sample"])
    weight, max_abs = np.array(
        [
            [stat[sample] for stat in stats.get(window, empty_stats)]
            for window, sample in samples
        ]
    ).T
    growers["unit"] = np.ldexp(
        1.0, np.maximum(np.frexp(weight)[1] + np.frexp(max_abs)[1] - 51, -1000)
    )
    has_finite_labels = ~growers["window"].isin(
        growers["window"][~np.isfinite(max_abs)]
    )
    growers["cells"] = np.array(
        [data.n_examples(*w) * len(medians[w]) for w in windows]
    )[growers["window"]]
    output_dir = (
        f"{ensure_checkpoint_dir(data.examples.sparkSession)}/subtrees-{uuid4()}"
    )
    n_examples = np.array([data.n_examples(*w) for w in windows])
    n_slices = np.array([_count_binned_slices(data, w) for w in windows])
    limit = min(STUB_WEIGHT, SLICE_CELLS // max(map(len, window_medians.values())) + 1)
    limits = np.where(
        n_slices > 1, limit, [TREES_PER_FILE * data.n_rows(*w) for w in windows]
    )
    growers["stub_weight"] = _compute_max_stub_weights(
        growers, n_examples[growers["window"]], limits[growers["window"]], output_dir
    )
    growers = growers[has_finite_labels & (weight > 0)].reset_index(drop=True)
    unfinished = {
        trial: _get_trial_builders(trial, windows.index(trial.window), growers)
        for trial in trials
        if trial.window in windows
    }
    unfinished = {
        trial: grower_ids for trial, grower_ids in unfinished.items() if len(grower_ids)
    }
    if not unfinished:
        return

    slice_counts = [
        _count_slices(data, response)
        for response in {window.response for window in windows}
    ]
    edges = _compute_bin_edges(examples, max(slice_counts))
    previous = examples
    slices = _cache_and_checkpoint(
        _bin_slices(examples, edges, growers, n_examples, n_slices)
    )
    n_leaves = growers["n_trees"] * 2.0 ** growers["max_depth"].clip(upper=62)
    has_many_levels = (growers["sample"] == 0) & (
        growers["n_trees"] * growers["max_depth"] > MAX_PENDING_LEVELS
    )
    is_small = (n_leaves <= MAX_HELD_LEAVES) & (growers["stub_weight"] == 0)
    is_local = has_many_levels & is_small & (n_slices[growers["window"]] == 1)
    # Locally boosted growers stop at their root in the distributed passes.
    state = GrowthState(growers.assign(max_depth=growers["max_depth"] * ~is_local))
    pending, paths, needs_shuffle = [], {}, bool(n_slices.max() > 1)
    stub_locations = pd.DataFrame({"file": [], "root": []}, dtype=int)
    try:
        if boosted := _boost_locally(slices, growers[is_local]):
            finished = {
                trial: unfinished.pop(trial)
                for trial, ids in list(unfinished.items())
                if ids[0] in boosted
            }
            yield {
                trial: _assemble_ensemble(
                    nodes,
                    growers.loc[ids[:1]].assign(base=base),
                    trial,
                    edges[window],
                    paths,
                )
                for trial, ids in finished.items()
                for window, nodes, base in [
                    (windows.index(trial.window), *boosted[ids[0]])
                ]
            }
        while unfinished:
            keys = set(
                zip(
                    growers["window"].to_numpy()[state.open],
                    np.arange(len(state.open)) // NODES_PER_KEY,
                )
            )
            n_keys = (
                len(keys)
                * math.ceil(max(map(len, edges.values())) / PREDICTORS_PER_KEY)
                * needs_shuffle
            )
            pending.append(state.decide(_search_level(slices, pending, n_keys)))
            n_pending = sum(len(level.bins) for level in pending)
            if (
                len(state.open)
                and len(pending) < MAX_PENDING_LEVELS
                and n_pending < MAX_PENDING_NODES
            ):
                continue
            previous.unpersist()
            is_growing = np.isin(growers.index, state.open)
            routed = slices.map(partial(Slice.descend, levels=pending))
            active = slices.flatMap(partial(_advance_slice, pending, is_growing))
            n_tasks = max(
                int(growers["cells"][is_growing].sum()) // CELLS_PER_TASK + 1,
                max(slice_counts),
            )
            # A task processes its slices sequentially, so having more tasks than cores only adds overhead.
            n_tasks = min(n_tasks, slices.context.defaultParallelism)
            previous, slices, pending = (
                slices,
                _cache_and_checkpoint(active.coalesce(n_tasks)),
                [],
            )

            # Write the subtrees of newly finished growers now, before their examples are dropped from the slices.
            growers["base"] = state.base
            stubs = _assign_stubs_to_files(
                state.stubs(~is_growing, stub_locations.index),
                growers.assign(min_gain=state.min_gain),
            )
            stubs["file"] += len(paths)
            paths |= _write_subtrees(routed, stubs, edges, output_dir)
            stub_locations = pd.concat(
                [stub_locations, stubs.set_index("id")[["file", "root"]].astype(int)]
            )

            finished = {
                trial: unfinished.pop(trial)
                for trial, ids in list(unfinished.items())
                if not is_growing[ids].any()
            }
            if finished:
                nodes = state.release(
                    np.concatenate(list(finished.values())),
                    np.concatenate([[], *unfinished.values()]),
                )
                nodes[["file", "root"]] = stub_locations.reindex(
                    nodes["id"], fill_value=-1
                ).to_numpy()
                by_window = dict(
                    list(nodes.groupby(growers["window"].to_numpy()[nodes["grower"]]))
                )
                yield {
                    trial: _assemble_ensemble(
                        by_window[window], growers.loc[ids], trial, edges[window], paths
                    )
                    for trial, ids in finished.items()
                    for window in [windows.index(trial.window)]
                }
    finally:
        previous.unpersist()
        slices.unpersist()
