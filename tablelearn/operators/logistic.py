"""Many L1-penalized logistic regressions fitted together.

Bootstrap bags and cross-validation folds fit the same rows again and again, each time with other weights.
Here every row carries one weight a model, and all models take their Newton steps together: one pass over
the rows sums the loss, gradient and curvature of each, and the penalized steps are then solved from these
small sums.  A fit takes some ten passes, however many models it holds.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

# Newton steps roughly double the right digits each, so fits end far earlier.
MAX_STEPS = 100
MAX_SWEEPS = 2000


def _sums(coefficients: np.ndarray):
    """Per model and partition: the loss, its gradient and its curvature at ``coefficients`` (intercept last)."""
    models, width = coefficients.shape

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((models, 1 + width + width * width))
        for batch in batches:
            if batch.empty:
                continue
            x = np.column_stack([np.stack(batch["features"]), np.ones(len(batch))])
            y, w = batch["label"].to_numpy(np.float64)[:, None], np.stack(batch["weights"])
            margin = x @ coefficients.T
            chance = (1 + np.tanh(margin / 2)) / 2
            squares = (x[:, :, None] * x[:, None, :]).reshape(len(x), -1)
            total[:, 0] += (w * (np.logaddexp(0, margin) - y * margin)).sum(axis=0)
            total[:, 1:width + 1] += (w * (chance - y)).T @ x
            total[:, width + 1:] += (w * chance * (1 - chance)).T @ squares
        yield pd.DataFrame({"model": np.arange(models, dtype=np.int32), "sums": list(total)})
    return run


def _added(rows: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"model": rows["model"].iloc[:1], "sums": [np.stack(rows["sums"]).sum(axis=0)]})


def _penalized_step(start: np.ndarray, gradient: np.ndarray, curvature: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    """Where the quadratic model of the loss plus the penalty is least, one coefficient at a time."""
    b, slope = start.copy(), gradient.copy()
    scale = np.maximum(np.einsum("mii->mi", curvature), 1e-10)
    for _ in range(MAX_SWEEPS):
        largest = 0.0
        for j in range(b.shape[1]):
            free = b[:, j] - slope[:, j] / scale[:, j]
            moved = np.sign(free) * np.maximum(np.abs(free) - penalty[j] / scale[:, j], 0) - b[:, j]
            b[:, j] += moved
            slope += curvature[:, :, j] * moved[:, None]
            largest = max(largest, np.abs(moved).max())
        if largest < 1e-9:
            break
    return b


def fit_l1_models(rows: DataFrame, features: int, models: int, c: float, tolerance: float = 1e-6) -> np.ndarray:
    """Coefficients of ``models`` regressions, one a row, each with its intercept last.

    ``rows`` holds ``label`` (0 or 1), ``features`` and ``weights`` (one a model), and is read once a step, so
    persist it.  Each model minimizes its weighted log loss plus 1 / ``c`` times the size of its coefficients; the
    intercept is free.  A fit ends when no step lowers a model's objective by more than ``tolerance`` of it.  A model
    whose weights are all 0 keeps coefficients of 0.
    """
    penalty = np.append(np.full(features, 1 / c), 0.0)
    width = features + 1
    best, target = np.zeros((models, width)), np.zeros((models, width))
    least = np.full(models, np.inf)
    for _ in range(MAX_STEPS):
        parts = rows.select("label", "features", "weights").mapInPandas(_sums(target), "model int, sums array<double>")
        totals = np.zeros((models, 1 + width + width * width))
        for r in parts.groupBy("model").applyInPandas(_added, "model int, sums array<double>").collect():
            totals[r["model"]] = r["sums"]
        reached = totals[:, 0] + np.abs(target) @ penalty
        lower = reached <= least
        settled = np.abs(least - reached) <= tolerance * np.maximum(np.abs(reached), 1)
        best[lower], least[lower] = target[lower], reached[lower]
        if settled.all():
            return best
        step = _penalized_step(target, totals[:, 1:width + 1], totals[:, width + 1:].reshape(models, width, width), penalty)
        # a step that went too far is taken back by half
        target = np.where(lower[:, None], step, (best + target) / 2)
    raise ArithmeticError(f"L1 regressions did not settle in {MAX_STEPS} steps")
