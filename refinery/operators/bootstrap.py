"""Bootstrap intervals for grouped regressions: all resamples from one pass over the rows.

Drawing n rows with replacement gives each row a number of copies that is close to a
Poisson variable with mean 1. Every row draws its copies for all resamples from a
generator seeded with its own content, so the draws depend neither on the partitioning
nor on other rows; m equal rows draw together, with mean m. Each task adds up the
weighted moments of its rows, one small matrix per resample, and only these sums are
shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.operators.layers import FEATURES, TARGET
from refinery.operators.regression import solve_moments

RESAMPLES = 1000
PART = 100  # resamples whose moments travel together
ROWS_AT_A_TIME = 2000


def _products(width: int) -> tuple[np.ndarray, np.ndarray]:
    return np.triu_indices(width)


def _weighted_moments(resamples: int, seed: int):
    def sums(values: np.ndarray, copies: np.ndarray, keys: np.ndarray) -> np.ndarray:
        rows = np.column_stack([np.ones(len(values)), values])
        left, right = _products(rows.shape[1])
        total = np.zeros((resamples, len(left)))
        for start in range(0, len(rows), ROWS_AT_A_TIME):
            part = slice(start, start + ROWS_AT_A_TIME)
            weights = np.stack([
                np.random.Generator(np.random.Philox(key=[int(key) & (2**64 - 1), seed])).poisson(n, resamples)
                for key, n in zip(keys[part], copies[part])
            ]).astype(float)
            total += weights.T @ (rows[part][:, left] * rows[part][:, right])
        return total

    def emit(t: int, total: np.ndarray) -> pa.RecordBatch:
        parts = [total[i:i + PART].tobytes() for i in range(0, resamples, PART)]
        return pa.RecordBatch.from_arrays(
            [pa.array([t] * len(parts), pa.int32()), pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())],
            names=["t", "part", "sums"])

    def run(batches):
        current, total = None, None
        for batch in batches:
            t, copies, keys, *values = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            values = np.column_stack(values)
            cuts = [0, *(np.flatnonzero(np.diff(t)) + 1).tolist(), len(t)]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                if t[start] != current:
                    if current is not None:
                        yield emit(current, total)
                    current, total = int(t[start]), 0
                total = total + sums(values[start:end], copies[start:end], keys[start:end])
        if current is not None:
            yield emit(current, total)

    return run


def _fit_all(width: int):
    """Sum the parts of each group of resamples, which arrive one after the other, and fit each resample."""

    def fits(t: int, total: np.ndarray) -> pa.RecordBatch:
        left, right = _products(width)
        slopes, errors = [], []
        for sums in total:
            moments = np.zeros((width, width))
            moments[left, right] = moments[right, left] = sums / max(sums[0], 1.0)
            centred = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
            _, coefficients, mse = solve_moments(centred)
            slopes.append(coefficients.tolist())
            errors.append(mse)
        return pa.RecordBatch.from_arrays(
            [pa.array([t] * len(errors), pa.int32()), pa.array(slopes, pa.list_(pa.float64())), pa.array(errors, pa.float64())],
            names=["t", "coefficients", "mse"])

    def run(batches) -> Iterator[pa.RecordBatch]:
        current, total = None, None
        for batch in batches:
            for t, part, sums in zip(*[column.to_pylist() for column in batch.columns]):
                new = np.frombuffer(sums).reshape(-1, width * (width + 1) // 2)
                if (t, part) == current:
                    total = total + new
                    continue
                if current is not None:
                    yield fits(current[0], total)
                current, total = (t, part), new
        if current is not None:
            yield fits(current[0], total)

    return run


def resampled_fits(gold: DataFrame, resamples: int = RESAMPLES, seed: int = 42) -> DataFrame:
    """Per dataset and resample, the regression of Y on the features: t, coefficients, mse."""
    columns = [*FEATURES, TARGET]
    distinct = gold.groupBy("t", *columns).agg(F.count(F.lit(1)).alias("copies"))
    keyed = distinct.select("t", "copies", F.xxhash64("t", *columns).alias("key"), *columns).sortWithinPartitions("t")
    sums = keyed.mapInArrow(_weighted_moments(resamples, seed), "t int, part int, sums binary")
    return (
        sums.repartition("t", "part").sortWithinPartitions("t", "part")
        .mapInArrow(_fit_all(len(columns) + 1), "t int, coefficients array<double>, mse double")
    )
