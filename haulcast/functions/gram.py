"""Elastic net solver for very large active sets, where no single task can hold the Gram matrix.

The Gram matrix is aggregated over the rows once and stored as row panels, one per block of predictors, each in its
own partition. Newton's method needs only two operations on it: a matrix-vector product, which takes one pass, and a
linear solve on the active set, which uses block elimination. The driver holds only vectors and one pivot panel at a
time. Panels are stored as an RDD of NumPy arrays because every step is a matrix multiplication.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark import RDD, Broadcast, StorageLevel

# Target number of doubles and maximum number of predictors per panel.
PANEL_CELLS = 8_000_000
PANEL_PREDICTORS = 1024

MAX_NEWTON_STEPS = 200


def _eliminate_pivot_block(
    pivot_no: int, pivot: Broadcast, panel: tuple[int, np.ndarray]
) -> tuple[int, np.ndarray]:
    """Eliminate the pivot block's columns from a panel. `pivot` must already be solved for those columns."""
    (offset, rows), pivot_size = panel, len(pivot.value)
    return offset, (
        pivot.value
        if offset == pivot_no
        else rows[:, pivot_size:] - rows[:, :pivot_size] @ pivot.value
    )


class GramMatrix:
    """Distributed X^T X, stored as an RDD of (row offset, rows). Use as a context manager to unpersist it on exit."""

    def __init__(self, design_rdd: RDD, n_predictors: int):
        """`design_rdd` holds row blocks of X. It is scanned once per panel, so it should be persisted."""
        self.size = panel_size = max(
            1, min(PANEL_PREDICTORS, PANEL_CELLS // n_predictors)
        )
        offsets = range(0, n_predictors, panel_size)

        def sum_products(
            offset: int, matrices: Iterator[np.ndarray]
        ) -> list[tuple[int, np.ndarray]]:
            total = sum(x[:, offset : offset + panel_size].T @ x for x in matrices)
            return [(offset, total)] if np.ndim(total) else []

        parts = design_rdd.context.union(
            [
                design_rdd.mapPartitions(partial(sum_products, offset))
                for offset in offsets
            ]
        )
        self.panels = parts.reduceByKey(
            np.add, len(offsets), lambda offset: offset // panel_size
        )
        self.panels.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()

    def __enter__(self) -> "GramMatrix":
        return self

    def __exit__(self, *_) -> None:
        self.panels.unpersist()

    def times(self, vector: np.ndarray) -> np.ndarray:
        parts = self.panels.mapValues(lambda rows: rows @ vector).collectAsMap()
        return np.concatenate([parts[offset] for offset in sorted(parts)])

    def solve(
        self, active: np.ndarray, l2_penalty: float, rhs: np.ndarray
    ) -> np.ndarray:
        """Solve (X^T X + l2_penalty * I) w = rhs on the `active` predictors, with w = 0 elsewhere.

        Uses block Gauss-Jordan elimination. The matrix is positive definite, so no pivot search is needed.
        """

        def restrict_to_active(
            panel: tuple[int, np.ndarray],
        ) -> list[tuple[int, np.ndarray]]:
            offset, rows = panel
            indices = np.flatnonzero((active >= offset) & (active < offset + len(rows)))
            augmented = np.column_stack(
                [rows[np.ix_(active[indices] - offset, active)], rhs[active[indices]]]
            )
            augmented[np.arange(len(indices)), indices] += l2_penalty
            return [(offset, augmented)] if len(indices) else []

        system_rdd = self.panels.flatMap(restrict_to_active)
        previous_rdd = None
        for offset in np.unique(active // self.size * self.size).tolist():
            system_rdd.persist(StorageLevel.MEMORY_AND_DISK)
            [(_, rows)] = system_rdd.filter(
                lambda panel, offset=offset: panel[0] == offset
            ).collect()
            if previous_rdd is not None:
                previous_rdd.unpersist()
            pivot = system_rdd.context.broadcast(
                np.linalg.solve(rows[:, : len(rows)], rows[:, len(rows) :])
            )
            system_rdd, previous_rdd = (
                system_rdd.map(partial(_eliminate_pivot_block, offset, pivot)),
                system_rdd,
            )

        solution = np.zeros(len(rhs))
        if previous_rdd is not None:
            parts = system_rdd.collectAsMap()
            solution[active] = np.concatenate(
                [parts[offset][:, 0] for offset in sorted(parts)]
            )
            previous_rdd.unpersist()
        return solution


def solve_elastic_net_blockwise(
    gram: GramMatrix,
    xy: np.ndarray,
    l1_penalty: float,
    l2_penalty: float,
    start: np.ndarray,
) -> np.ndarray:
    """Minimize |y - Xw|^2 / 2 + l1_penalty * |w|_1 + l2_penalty * |w|^2 / 2 over w, given xy = X^T y and |y| <= 1.

    Uses Newton's method on the dual problem, with the residual parameterized as y - Xu. Each step solves for the
    active set: the predictors whose absolute inner product with the residual exceeds the L1 penalty. A step that
    changes no signs reaches the exact optimum.
    """

    def primal_coefficients(gram_u: np.ndarray) -> np.ndarray:
        return (
            xy - gram_u - np.clip(xy - gram_u, -l1_penalty, l1_penalty)
        ) / l2_penalty

    def dual_objective(u: np.ndarray, gram_u: np.ndarray) -> float:
        return (
            u @ gram_u / 2 + l2_penalty * np.sum(primal_coefficients(gram_u) ** 2) / 2
        )

    u, gram_u = start, gram.times(start)
    for _ in range(MAX_NEWTON_STEPS):
        w = primal_coefficients(gram_u)
        candidate = gram.solve(
            np.flatnonzero(w), l2_penalty, xy - l1_penalty * np.sign(w)
        )
        step = candidate - u
        gram_step = gram.times(step)
        expected_decrease = (w - u) @ gram_step
        if (
            np.array_equal(np.sign(primal_coefficients(gram_u + gram_step)), np.sign(w))
            or expected_decrease <= 1e-24
        ):
            return candidate
        # Backtracking line search: halve the step until the dual decreases enough. This needs no extra Spark pass.
        alpha = 1.0
        objective = dual_objective(u, gram_u) + 1e-14
        while (
            dual_objective(u + alpha * step, gram_u + alpha * gram_step)
            > objective - 0.1 * alpha * expected_decrease
        ):
            alpha /= 2
        u, gram_u = u + alpha * step, gram_u + alpha * gram_step
    raise ArithmeticError("the elastic net did not converge")
