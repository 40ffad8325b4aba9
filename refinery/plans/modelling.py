"""Jobs that fit and test one model over all datasets of the tabular flow."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.operators import bootstrap, joins, layers, pooled, regression, robust
from refinery.plans.tabular import DATABASE, landing
from refinery.sources import catalog


def _gold(spark: SparkSession, root: str) -> DataFrame:
    return layers.gold_from_accepted(layers.accepted_rows(landing(spark, root)))


def _moments(spark: SparkSession, root: str) -> DataFrame:
    return regression.pair_moments(_gold(spark, root), "t", [*layers.FEATURES, layers.TARGET])


def pooled_regression(spark: SparkSession, root: str) -> DataFrame:
    """One regression over all datasets, weighted by their noise: estimate and standard error per term."""
    return pooled.pooled_fit(_moments(spark, root))


def next_dataset_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset: the error of a regression fitted on all earlier datasets only."""
    return pooled.backtest(_moments(spark, root))


def regression_vectors(spark: SparkSession, root: str, database: str = DATABASE) -> DataFrame:
    """Write the training table: each gold row as one feature vector with its target."""
    features = F.array(*[F.col(c) for c in layers.FEATURES]).alias("features")
    return catalog.write_table(
        _gold(spark, root).select("t", features, F.col(layers.TARGET).alias("label")),
        f"{database}.regression_vectors",
        comment="Feature vectors in the order " + ", ".join(layers.FEATURES) + ", with the target",
        quality="gold",
        partition_by=("t",),
    ).select("t", "features", "label")


def coefficient_intervals(spark: SparkSession, root: str, resamples: int = bootstrap.RESAMPLES, seed: int = 42) -> DataFrame:
    """Per dataset: the regression's coefficients and noise variance with their 95 % bootstrap intervals."""
    gold = _gold(spark, root)
    terms = {c: F.col("coefficients")[i] for i, c in enumerate(layers.FEATURES) if not c.startswith("Edu_")}
    spread = F.when(F.col("n") > len(layers.FEATURES), F.col("mse") * F.col("n") / (F.col("n") - len(layers.FEATURES)))
    fits, datasets = joins.materialize_small(regression.grouped_ols(gold).select("t", "n", "coefficients", "mse"))

    def long(rows: DataFrame, variance: Column, value: str) -> DataFrame:
        entries = [F.struct(F.lit(name).alias("term"), column.alias(value)) for name, column in {**terms, "noise_variance": variance}.items()]
        return rows.select("t", "n", F.inline(F.array(*entries)))

    resampled = joins.join_per_group(bootstrap.resampled_fits(gold, resamples, seed), fits.select("t", "n"), "t", rows=datasets)
    limits = long(resampled, spread, "value").groupBy("t", "term").agg(F.percentile("value", F.array(F.lit(0.025), F.lit(0.975))).alias("limits"))
    rounded = regression.residual_variance(F.bround("mse", 4), F.col("n"))
    return long(fits, rounded, "estimate").join(limits, ["t", "term"]).select(
        "t", "term", "estimate", F.col("limits")[0].alias("lower"), F.col("limits")[1].alias("upper"), "n")


def robust_regression(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset, a regression on all complete rows, impossible heights included, that faulty values barely move."""
    complete = layers.silver_condition(lo=float("-inf"), hi=float("inf"))
    rows = layers.accepted_rows(landing(spark, root)).where((F.col("t") >= 1) & complete).select(
        "t", *[F.col(c).cast("double") for c in layers.NUMERIC_COLUMNS], *layers.one_hot(dtype="double"), layers.binary_flag(dtype="double"))
    terms = F.array(*[F.lit(c) for c in ("intercept", *layers.FEATURES)])
    return robust.robust_fits(rows).select(
        "t", F.inline(F.arrays_zip(terms.alias("term"), F.col("best").alias("estimate"))), "n", "loss"
    ).select("t", "term", "estimate", "n", "loss")
