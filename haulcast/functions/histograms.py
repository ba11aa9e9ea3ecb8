"""Mergeable summaries used in tree training: quantile sketches and per-node histograms.

Weights and labels are integers here, so sums are exact and independent of merge order. Each `sum` is a complex
number with the weight as its real part and the weighted label as its imaginary part, so a single NumPy operation
can gather or accumulate both.
"""

import math
from collections.abc import Iterable, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

MAX_BINS = 64

# Number of points per predictor in a sketch. Each merge can add a rank error of total weight / SKETCH_POINTS.
SKETCH_POINTS = 1024

# Above this many examples, a node is cheaper to store dense (counts per bin) than sparse (bins per example).
MAX_SPARSE_NODE_SIZE = 4 * MAX_BINS

# Bit layout of a sort key, and the number of cells whose intermediate arrays fit in the CPU cache.
_PLACE_BITS, _BIN_BITS = 16, 8
_CACHED_CELLS = 15_000

# Number of predictors whose counts fit in the L1 cache.
_CACHED_PREDICTORS = 48

# For nodes with up to this many examples, every possible split is scored to get an upper bound. The search then
# stops early if some predictor has reached that bound, checking after each predictor count in _SEARCH_STOPS.
_MAX_EXHAUSTIVE_NODE_SIZE = 9
_SEARCH_STOPS = (24, 192)


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def to_single_precision(x: np.ndarray) -> np.ndarray:
    """Clip and cast to float32 for tree comparisons. Rounding masks differences due to Spark's summation order."""
    float32_max = np.finfo(np.float32).max
    return np.clip(x, -float32_max, float32_max).astype(np.float32)


# Quantile sketches


class QuantileSketch(NamedTuple):
    """Points sorted by predictor and value. Each point's weight includes that of the dropped values just below it."""

    predictors: np.ndarray
    values: np.ndarray
    weights: np.ndarray


def _quantile_point_mask(sketch: QuantileSketch, size: int) -> np.ndarray:
    """Select each predictor's minimum and `size` evenly spaced weighted quantiles, or all points if they fit."""
    predictors, _, weights = sketch
    total_weight = weights[predictors == 0].sum()
    cum_weights = np.cumsum(weights)
    ranks = cum_weights - predictors * total_weight
    crosses_quantile = (
        ranks * size // total_weight > (ranks - weights) * size // total_weight
    )
    return (
        crosses_quantile
        | _run_start_mask(predictors)
        | (np.bincount(predictors) <= size + 1)[predictors]
    )


def _filter_sketch(sketch: QuantileSketch, mask: np.ndarray) -> QuantileSketch:
    return QuantileSketch(
        sketch.predictors[mask],
        sketch.values[mask],
        np.diff(np.cumsum(sketch.weights)[mask], prepend=0),
    )


def _compress_sketch(sketch: QuantileSketch) -> QuantileSketch:
    distinct = _filter_sketch(
        sketch,
        np.roll(
            _run_start_mask(sketch.predictors) | _run_start_mask(sketch.values), -1
        ),
    )
    return _filter_sketch(distinct, _quantile_point_mask(distinct, SKETCH_POINTS))


def build_sketch(x: np.ndarray, weights: np.ndarray) -> QuantileSketch:
    """Build a quantile sketch of the columns of `x`. Row weights must be positive integers."""
    order = np.argsort(x.T, axis=1)
    values = np.take_along_axis(x.T, order, axis=1).ravel()
    return _compress_sketch(
        QuantileSketch(
            np.arange(x.shape[1]).repeat(len(x)),
            values,
            weights.astype(np.int64)[order].ravel(),
        )
    )


def merge_sketches(sketches: Iterable[QuantileSketch]) -> QuantileSketch:
    """Merge sketches of the same predictors into one that covers all their rows."""
    combined = QuantileSketch(*map(np.concatenate, zip(*sketches)))
    order = np.lexsort((combined.values, combined.predictors))
    return _compress_sketch(QuantileSketch(*[field[order] for field in combined]))


def bin_edges(sketch: QuantileSketch) -> np.ndarray:
    """Compute the upper edges of approximately equal-weight bins for each predictor, padded with infinity.

    Each edge is the midpoint of two adjacent values. Low-cardinality predictors get one bin per value.
    """
    has_next = ~np.roll(_run_start_mask(sketch.predictors), -1)
    points = np.flatnonzero(_quantile_point_mask(sketch, MAX_BINS - 1) & has_next)
    lower = sketch.values[points]
    upper = sketch.values[points + 1]
    predictors = sketch.predictors[points]
    midpoints = lower / 2 + upper / 2
    edges = np.full((sketch.predictors[-1] + 1, MAX_BINS - 1), np.inf, np.float32)
    edge_idx = np.arange(len(points)) - np.searchsorted(predictors, predictors)
    edges[predictors, edge_idx] = np.where(midpoints < upper, midpoints, lower)
    return edges


def assign_bins(x: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Map each value to its bin index, which is the number of its predictor's edges that it exceeds."""
    bins = np.zeros(x.shape, np.uint8)
    for edge in np.ascontiguousarray(edges.T):
        bins += x > edge
    return bins


# Histograms


class Histograms(NamedTuple):
    """Per-bin sums of up to 256 tree nodes, for one block of predictors.

    Large nodes are stored dense in `counted`, as predictor-by-bin matrices. Small nodes have mostly empty bins and
    are stored sparse: one entry per example in `nodes`, `bins` and `sums`, sorted by node.
    """

    counted: dict[int, np.ndarray]
    nodes: np.ndarray
    bins: np.ndarray
    sums: np.ndarray


class Splits(NamedTuple):
    """The best split per node. Bins up to and including `bins` go left. A gain of 0 means no split reduces error."""

    nodes: np.ndarray
    gains: np.ndarray
    predictors: np.ndarray
    bins: np.ndarray
    left: np.ndarray
    whole: np.ndarray


def count_bins(bins: np.ndarray, rows: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Build a dense histogram from the given `rows` of `bins`, in tiles small enough to stay in the CPU cache."""
    n_predictors = bins.shape[1]
    n_tiles = math.ceil(
        n_predictors
        / max(
            _CACHED_PREDICTORS, min(_CACHED_CELLS // len(rows), 4 * _CACHED_PREDICTORS)
        )
    )
    width = math.ceil(n_predictors / n_tiles)
    step = math.ceil(len(rows) / math.ceil(len(rows) * width / (2 * _CACHED_CELLS)))
    counts = np.zeros((n_tiles, width * MAX_BINS), complex)
    padded = np.zeros((step, n_tiles * width), np.uint8)
    offsets = np.tile(np.arange(width, dtype=np.uint16) * MAX_BINS, step)
    flat_bins = np.empty(step * width, np.intp)
    for start in range(0, len(rows), step):
        chunk = sums[start : start + step]
        padded[: len(chunk), :n_predictors] = bins[rows[start : start + step]]
        weights = chunk.real.repeat(width)
        labels = chunk.imag.repeat(width)
        size = len(chunk) * width
        for tile, tile_counts in zip(
            padded[: len(chunk)].reshape(len(chunk), n_tiles, width).swapaxes(0, 1),
            counts,
        ):
            flat_bins[:size] = tile.astype(np.uint16).ravel() + offsets[:size]
            tile_counts.real += np.bincount(flat_bins[:size], weights, len(tile_counts))
            tile_counts.imag += np.bincount(flat_bins[:size], labels, len(tile_counts))
    return counts.reshape(-1, MAX_BINS)[:n_predictors]


def build_histograms(
    nodes: np.ndarray,
    bins: np.ndarray,
    rows: np.ndarray,
    sums: np.ndarray,
    dense: dict | None = None,
) -> Histograms:
    """Build histograms from examples sorted by node. `rows` gives each example's row index in `bins`.

    Nodes that are large or already in `dense` are aggregated directly. Only the sparse nodes' bins are copied.
    """
    dense = dict(dense or {})
    is_sparse = np.ones(len(nodes), bool)
    if dense or len(nodes) > MAX_SPARSE_NODE_SIZE:
        starts = np.flatnonzero(_run_start_mask(nodes)).tolist()
        for node, start, end in zip(
            nodes[starts].tolist(), starts, [*starts[1:], len(nodes)]
        ):
            if end - start > MAX_SPARSE_NODE_SIZE or node in dense:
                counts = count_bins(bins, rows[start:end], sums[start:end])
                dense[node] = dense[node] + counts if node in dense else counts
                is_sparse[start:end] = False
    return Histograms(dense, nodes[is_sparse], bins[rows[is_sparse]], sums[is_sparse])


def add_histograms(first: Histograms, second: Histograms) -> Histograms:
    """Merge two sets of histograms for the same nodes and predictors."""
    dense = first.counted | {
        node: first.counted.get(node, 0) + counts
        for node, counts in second.counted.items()
    }
    nodes, bins, sums = (
        np.concatenate(arrays) for arrays in zip(first[1:], second[1:])
    )
    order = np.argsort(nodes, kind="stable")
    return build_histograms(nodes[order], bins, order, sums[order], dense)


def _split_gains(left: np.ndarray, parent: np.ndarray) -> np.ndarray:
    """Compute the reduction in squared error from splitting `left` off `parent`, or 0 if either side is empty."""
    denominator = left.real.copy()
    gains = left.imag - denominator * (parent.imag / parent.real)
    gains *= gains
    gains *= parent.real
    denominator *= parent.real - denominator
    np.putmask(denominator, denominator <= 0, np.inf)
    gains /= denominator
    return gains


def find_dense_split(node: int, counts: np.ndarray) -> Splits:
    """Find the best split of a node from its dense predictor-by-bin histogram."""
    parent = counts[0].sum()
    step = _CACHED_CELLS // (2 * MAX_BINS)
    best_gain = -1.0
    best_idx = 0
    for start in range(0, len(counts), step):
        gains = _split_gains(
            np.cumsum(counts[start : start + step], axis=1).ravel(), parent
        )
        if gains[idx := int(gains.argmax())] > best_gain:
            best_gain = gains[idx]
            best_idx = start * MAX_BINS + idx
    predictor, last_left = divmod(best_idx, MAX_BINS)
    left = np.cumsum(counts[predictor])
    n_empty = np.count_nonzero(left[last_left + 1 :].real == left[last_left].real)
    best_split = (
        node,
        best_gain,
        predictor,
        last_left + n_empty // 2,
        left[last_left],
        parent,
    )
    return Splits(*[np.array([field]) for field in best_split])


def _rate_cuts(
    nodes: np.ndarray, bins: np.ndarray, weights: np.ndarray, excess: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort the examples by node and bin for each predictor, and score the candidate split after each example.

    Returns the score, predictor and sorted position of the first best split of each node that has one.

    This is the hot path of tree training. The weight and `excess` (the weighted residual from the node's mean) are
    packed into the two halves of one int64. Scores are float32, which is precise enough to pick a node's best split.
    """
    is_start = _run_start_mask(nodes)
    packed = ((excess << 32) + weights).astype("<i8")
    starts = np.flatnonzero(is_start)
    node_idx = np.cumsum(is_start) - 1
    prefix_sums = (np.cumsum(packed) - packed)[starts][node_idx]
    # Splitting after a node's last example leaves the right side empty, so force that score to 0.
    node_weights = np.add.reduceat(weights, starts)[node_idx].astype(np.float32)
    node_weights[starts - 1] = np.inf
    base_keys = (
        node_idx << (_PLACE_BITS + _BIN_BITS) | np.arange(len(node_idx))
    ).astype(np.uint32)

    # Reuse flat buffers across iterations; allocation and broadcasting would cost as much as the arithmetic.
    step = min(bins.shape[1], _CACHED_CELLS // len(node_idx) + 1)
    scores = np.empty(bins.shape[::-1], np.float32)
    columns = np.ascontiguousarray(bins.T)
    buffers = [np.tile(array, step) for array in (base_keys, prefix_sums, node_weights)]
    buffers += [
        np.empty(step * len(node_idx), dtype)
        for dtype in (np.uint32, np.intp, "<i8", np.float32)
    ]
    for start in range(0, len(scores), step):
        score = scores[start : start + step].ravel()
        base_keys, prefix_sums, node_weights, keys, order, left, scratch = (
            buffer[: len(score)] for buffer in buffers
        )
        keys[:] = columns[start : start + step].ravel()
        keys <<= _PLACE_BITS
        keys |= base_keys
        keys.reshape(-1, len(node_idx)).sort(axis=1)
        order[:] = keys.astype(np.uint16)
        packed.take(order, out=left, mode="wrap")
        np.cumsum(
            left.reshape(-1, len(node_idx)), axis=1, out=left.reshape(-1, len(node_idx))
        )
        left -= prefix_sums
        scratch[:] = left.view("<i4")[::2]
        scratch *= np.subtract(node_weights, scratch, out=score)
        score[:] = left.view("<i4")[1::2]
        score *= score
        score /= scratch
        keys >>= _PLACE_BITS
        scratch[:-1] = keys[1:] != keys[:-1]
        score[:-1] *= scratch[:-1]

    best_scores = scores.max(axis=0)
    tied = np.flatnonzero(
        (best_scores == np.maximum.reduceat(best_scores, starts)[node_idx])
        & (best_scores > 0)
    )
    best_predictors = scores[:, tied].argmax(axis=0)
    order = np.lexsort((best_predictors, node_idx[tied]))
    selected = order[_run_start_mask(node_idx[tied][order])]
    return best_scores[tied[selected]], best_predictors[selected], tied[selected]


def _split_score_upper_bounds(
    starts: np.ndarray, weights: np.ndarray, excess: np.ndarray
) -> np.ndarray:
    """Compute each node's highest possible split score, or infinity if it is too large to enumerate all subsets."""
    sizes = np.diff(starts, append=len(weights))
    bounds = np.full(len(starts), np.inf, np.float32)
    if len(small_nodes := np.flatnonzero(sizes <= _MAX_EXHAUSTIVE_NODE_SIZE)):
        offsets = np.arange(sizes[small_nodes].max())
        subsets = (np.arange(2 ** len(offsets)) >> offsets[:, None] & 1).astype(float)
        stats = np.stack([weights, excess]).take(
            starts[small_nodes, None] + offsets, axis=1, mode="clip"
        )
        denominator, residual = (
            (stats * (offsets < sizes[small_nodes, None])).astype(float) @ subsets
        ).astype(np.float32)
        denominator *= denominator[:, -1:] - denominator
        bounds[small_nodes] = (
            residual
            * residual
            / np.where(denominator > 0, denominator, np.float32(np.inf))
        ).max(axis=1)
    return bounds


def _find_sparse_splits(
    nodes: np.ndarray, bins: np.ndarray, sums: np.ndarray
) -> Splits:
    is_start = _run_start_mask(nodes)
    starts = np.flatnonzero(is_start)
    node_idx = np.cumsum(is_start) - 1
    parent = np.add.reduceat(sums, starts)
    excess = sums.imag - sums.real * (parent.imag / parent.real)[node_idx]
    max_excess = np.maximum.reduceat(np.abs(excess), starts)
    weights = np.ceil(
        sums.real * np.minimum(1, 2**22 / parent.real[node_idx])
    ).astype(np.int64)
    scaled = np.rint(
        excess
        / np.where(max_excess > 0, max_excess, 1)[node_idx]
        * (2**30 // MAX_SPARSE_NODE_SIZE)
    ).astype(np.int64)

    # A pure node (all labels equal) has no gain, so it keeps the default split position after its last example.
    predictors = np.zeros(len(starts), int)
    positions = np.append(starts[1:], len(nodes)) - 1
    bounds = np.where(
        max_excess > 0, _split_score_upper_bounds(starts, weights, scaled), 0
    )
    best_scores = np.zeros(len(starts), np.float32)
    stops = [
        stop
        for stop in _SEARCH_STOPS
        if 2 * stop < bins.shape[1] and np.isfinite(bounds).any()
    ]
    for start, end in pairwise([0, *stops, bins.shape[1]]):
        if len(active := np.flatnonzero((best_scores < bounds)[node_idx])):
            scores, predictor_idx, split_idx = _rate_cuts(
                node_idx[active],
                bins[active, start:end],
                weights[active],
                scaled[active],
            )
            is_better = scores > best_scores[node_idx[active[split_idx]]]
            improved = node_idx[active[split_idx[is_better]]]
            best_scores[improved], predictors[improved], positions[improved] = (
                scores[is_better],
                start + predictor_idx[is_better],
                active[split_idx[is_better]],
            )

    # Recompute the exact sums and gain of each selected split.
    example_bins = bins[np.arange(len(nodes)), predictors[node_idx]].astype(int)
    sorted_bins = example_bins[np.lexsort((example_bins, node_idx))]
    last_left = sorted_bins[positions]
    first_right = sorted_bins[np.minimum(positions + 1, len(nodes) - 1)]
    left = np.add.reduceat(sums * (example_bins <= last_left[node_idx]), starts)
    return Splits(
        nodes[starts],
        _split_gains(left, parent),
        predictors,
        (last_left + first_right - 1) // 2,
        left,
        parent,
    )


def find_splits(histograms: Histograms, predictor_offset: int) -> list[Splits]:
    """Find each node's best split within the block, centering the threshold in any empty bins between the sides."""
    block_splits = [
        find_dense_split(node, counts) for node, counts in histograms.counted.items()
    ]
    if len(histograms.nodes):
        block_splits.append(_find_sparse_splits(*histograms[1:]))
    return [
        splits._replace(predictors=splits.predictors + predictor_offset)
        for splits in block_splits
    ]


def select_best_splits(candidates: Sequence[Splits]) -> Splits:
    """Return the highest-gain split per node, sorted by node. Ties are broken by the lowest predictor index."""
    combined = Splits(*map(np.concatenate, zip(*candidates)))
    order = np.lexsort((combined.predictors, -combined.gains, combined.nodes))
    best_idx = order[_run_start_mask(combined.nodes[order])]
    return Splits(*[field[best_idx] for field in combined])
