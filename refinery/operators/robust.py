"""Grouped regression that faulty values barely move (Huber's loss), fitted in rounds over the stored rows.

The loss is quadratic for small residuals and linear beyond, so a row with an impossible
value pulls with bounded force. Each round reads the rows once and adds up, per dataset
and for a few candidates, the loss and the matrices of the next step. The candidates are
the best coefficients so far, a step that reweights all rows and never makes the loss
worse, and steps of several lengths that take the rows within the quadratic range as
fixed, which end near the optimum at once. The state is stored after every round.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.operators import regression
from refinery.operators.joins import join_per_group
from refinery.operators.layers import FEATURES, TARGET
from refinery.session import shared_root

TURN = 1.345  # where the loss becomes linear, in standard deviations of the noise
MAX_ROUNDS = 60
# Done when the next step would lower the mean loss by less than this share (or this much).
TOLERANCE = 1e-9

# Lengths of the steps that take the quadratic range as fixed.
STEPS = (1.0, 0.5, 0.2, 0.05)

_WIDTH = len(FEATURES) + 1
_STATE = "t int, n long, candidates array<array<double>>, best array<double>, loss double, done boolean"


def _sums(x: np.ndarray, y: np.ndarray, beta: np.ndarray, scale: float, turn: float) -> np.ndarray:
    """Loss, its downward slope, and the matrices of both kinds of step, over some rows of one dataset."""
    r = (y - x @ beta) / scale
    size = np.abs(r)
    weight = np.minimum(1, turn / np.maximum(size, turn))
    inside = x[size <= turn]
    loss = np.where(size <= turn, r * r / 2, turn * size - turn * turn / 2).sum()
    return np.concatenate([[len(r), loss], x.T @ (weight * r) / scale, (inside.T @ inside).ravel() / scale**2,
                           (x.T @ (weight[:, None] * x)).ravel() / scale**2])


def _round(turn: float):
    """Per dataset, the task's sums for each candidate."""

    def run(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            t = batch["t"].to_numpy()
            values = np.column_stack([np.ones(len(t)), *[batch[c].to_numpy() for c in (*FEATURES, TARGET)]])
            for number in np.unique(t).tolist():
                at = np.flatnonzero(t == number)
                x, y = values[at, :-1], values[at, -1]
                found = np.stack([_sums(x, y, np.array(c), number**0.5, turn) for c in batch["candidates"][int(at[0])].as_py()])
                sums[number] = sums.get(number, 0) + found
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int32()), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.list_(pa.float64())))],
            names=["t", "sums"])

    return run


def _step(matrix: np.ndarray, slope: np.ndarray) -> np.ndarray:
    """The step for a symmetric matrix; collinear features share it."""
    matrix = matrix.reshape(_WIDTH, _WIDTH)
    size = np.sqrt(np.maximum(np.diag(matrix), 1e-300))
    return np.linalg.lstsq(matrix / np.outer(size, size), slope / size, rcond=1e-12)[0] / size


def next_candidates(candidates: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, float, bool]:
    """The best candidate's coefficients and mean loss, the candidates from there, and whether that is needless."""
    chosen = int(np.argmin(sums[:, 1]))
    best, (n, loss), slope = candidates[chosen], sums[chosen, :2], sums[chosen, 2:2 + _WIDTH]
    fixed, reweighted = (_step(m, slope) for m in np.split(sums[chosen, 2 + _WIDTH:], 2))
    gain = max(slope @ fixed, slope @ reweighted) / n
    return best, np.stack([best, best + reweighted, *[best + s * fixed for s in STEPS]]), loss / n, gain <= TOLERANCE * (1 + loss / n)


def _next(parts: pd.DataFrame) -> pd.DataFrame:
    total = np.sum([np.stack(s) for s in parts["sums"]], axis=0)
    best, candidates, loss, done = next_candidates(np.stack(parts["candidates"].iloc[0]), total)
    row = (int(parts["t"].iloc[0]), int(total[0, 0]), candidates.tolist(), best.tolist(), loss, bool(done))
    return pd.DataFrame([row], columns=["t", "n", "candidates", "best", "loss", "done"])


def robust_fits(rows: DataFrame, turn: float = TURN) -> DataFrame:
    """One fit per dataset of ``rows`` (t, the features and Y, all filled): t, n, best (intercept first), loss (mean).

    The variance of the noise in dataset t is taken to be t, which must be positive.
    """
    shared_root(rows.sparkSession)
    rows = rows.select("t", *FEATURES, TARGET).checkpoint()
    start = regression.grouped_ols(rows).select(
        "t", F.array(F.concat(F.array("intercept"), "coefficients")).alias("candidates"))
    state = start.checkpoint()
    finished = state.sparkSession.createDataFrame([], _STATE)
    for _ in range(MAX_ROUNDS):
        datasets = state.count()
        if datasets == 0:
            break
        at = join_per_group(rows, state.select("t", "candidates"), "t", rows=datasets)
        sums = at.mapInArrow(_round(turn), "t int, sums array<array<double>>")
        state = sums.join(state.select("t", "candidates"), "t").groupBy("t").applyInPandas(_next, _STATE).checkpoint()
        finished = finished.unionByName(state.where("done"))
        state = state.where("not done")
    return finished.unionByName(state, allowMissingColumns=True).select("t", "n", "best", "loss")
