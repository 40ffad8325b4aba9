"""One least-squares regression over several datasets, each weighted by its known noise.

A dataset's noise has variance t, so its rows weigh 1/t. All that a fit needs from a
dataset are its pair moments (see :func:`refinery.operators.regression.pair_moments`),
so pooling adds up one small row per dataset and column pair, never the data rows.
The errors of a model on another dataset follow from that dataset's moments too.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refinery.operators.layers import FEATURES
from refinery.operators.regression import solve_moments

TERM_SCHEMA = "term string, estimate double, std_error double, n long"
BACKTEST_SCHEMA = "t int, n_train long, n_test long, mse double, bias double"


def _with_pooled(pairs: DataFrame, last: int) -> DataFrame:
    """Add the weighted moments of the datasets up to ``last`` places after each row's own, in order of t.

    Columns: fit_n (rows), fit_weight, fit_mean_i, fit_mean_j and fit_cov; NULL where
    there is no such dataset. Sums are taken around the first dataset's means, which
    keeps them accurate and independent of later datasets.
    """
    by_t = Window.partitionBy("i", "j").orderBy("t")
    pooled = by_t.rowsBetween(Window.unboundedPreceding, last)
    weight = F.col("n") / F.col("t")
    di, dj = F.col("mean_i") - F.col("centre_i"), F.col("mean_j") - F.col("centre_j")
    total = F.sum(weight).over(pooled)
    shift_i, shift_j = (F.sum(weight * d).over(pooled) / total for d in (di, dj))
    return (
        pairs.where("t > 0 and n > 0")
        .withColumn("centre_i", F.first("mean_i").over(by_t)).withColumn("centre_j", F.first("mean_j").over(by_t))
        .select(
            "t", "i", "j", "n", "mean_i", "mean_j", "cov",
            F.sum("n").over(pooled).alias("fit_n"),
            total.alias("fit_weight"),
            (F.col("centre_i") + shift_i).alias("fit_mean_i"),
            (F.col("centre_j") + shift_j).alias("fit_mean_j"),
            (F.sum(weight * (F.col("cov") + di * dj)).over(pooled) / total - shift_i * shift_j).alias("fit_cov"),
        )
    )


def _moments(pdf: pd.DataFrame, prefix: str = "") -> tuple[np.ndarray, np.ndarray]:
    """Means and covariance matrix from pair rows; the target is last."""
    size = int(pdf["j"].max()) + 1
    means, cov = np.zeros(size), np.zeros((size, size))
    i, j = pdf["i"].to_numpy(), pdf["j"].to_numpy()
    cov[i, j] = cov[j, i] = pdf[f"{prefix}cov"].to_numpy()
    means[i] = pdf[f"{prefix}mean_i"].to_numpy()
    return means, cov


def pooled_fit(pairs: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """One row per term of the pooled regression: estimate, standard error and rows used.

    A redundant feature has estimate 0 and no standard error. Rows of datasets with
    t = 0 are left out; without any other rows the result is empty.
    """
    terms = ["intercept", *features]

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        means, cov = _moments(pdf, "fit_")
        weight = float(pdf["fit_weight"].iloc[0])
        kept, slopes, _ = solve_moments(cov)
        errors = np.full(len(terms), np.nan)
        scale = np.sqrt(np.diag(cov)[kept])
        inverse = np.linalg.inv(cov[np.ix_(kept, kept)] / np.outer(scale, scale)) / np.outer(scale, scale) / weight
        errors[0] = np.sqrt(1 / weight + means[kept] @ inverse @ means[kept])
        errors[[k + 1 for k in kept]] = np.sqrt(np.diag(inverse))
        return pd.DataFrame({
            "term": terms, "estimate": [means[-1] - slopes @ means[:-1], *slopes],
            "std_error": [None if np.isnan(e) else e for e in errors], "n": int(pdf["fit_n"].iloc[0]),
        })

    fields = ("fit_n", "fit_weight", "fit_mean_i", "fit_mean_j", "fit_cov")
    latest = _with_pooled(pairs, 0).groupBy("i", "j").agg(F.max_by(F.struct(*fields), "t").alias("fit"))
    return latest.select("i", "j", "fit.*").groupBy().applyInPandas(solve, TERM_SCHEMA)


def backtest(pairs: DataFrame) -> DataFrame:
    """Per dataset with an earlier one: the error of a pooled fit on all earlier datasets."""

    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        means, cov = _moments(pdf, "fit_")
        _, slopes, _ = solve_moments(cov)
        own_means, own_cov = _moments(pdf)
        # Residuals are the columns weighted by (-slopes, 1), less the intercept.
        residual = np.append(-slopes, 1.0)
        bias = float(residual @ (own_means - means))
        mse = float(residual @ own_cov @ residual) + bias * bias
        return pd.DataFrame([(pdf["t"].iloc[0], pdf["fit_n"].iloc[0], pdf["n"].iloc[0], mse, bias)],
                            columns=[c.split()[0] for c in BACKTEST_SCHEMA.split(", ")])

    return _with_pooled(pairs, -1).where("fit_n is not null").groupBy("t").applyInPandas(score, BACKTEST_SCHEMA)
