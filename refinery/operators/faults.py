"""Fault injection for test data: blanked cells and planted outliers.

Draws are hashes of (seed, purpose, row key), so the same input and seed give
the same output whatever the partitioning. The row key must identify a stored
row (for example its file and position), not its content: repeated rows then
draw independently.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refinery.functions.random import uniform

NULL_RATE = 0.03
# Heights drawn for outliers: whole numbers 0-9 and 91-219, 139 values in all.
OUTLIER_LOW = (0, 9)
OUTLIER_HIGH = (91, 219)


def inject_nulls(df: DataFrame, cols: tuple[str, ...], key: str, rate: float = NULL_RATE, seed: int = 42) -> DataFrame:
    """Set each listed cell to NULL independently with probability ``rate``."""
    replaced = {c: F.when(uniform(seed, f"null:{c}", F.col(key)) >= rate, F.col(c)) for c in cols}
    return df.withColumns(replaced)


def _outlier_value(u: F.Column) -> F.Column:
    low_n = OUTLIER_LOW[1] - OUTLIER_LOW[0] + 1
    high_n = OUTLIER_HIGH[1] - OUTLIER_HIGH[0] + 1
    v = F.floor(u * (low_n + high_n))
    return F.when(v < low_n, v + OUTLIER_LOW[0]).otherwise(v - low_n + OUTLIER_HIGH[0]).cast("double")


def plant_outliers(
    df: DataFrame,
    key: str,
    col: str = "Height",
    by: str = "t",
    one_in: int = 100,
    seed: int = 42,
    buckets: int = 4096,
) -> DataFrame:
    """Overwrite ``col`` in exactly max(1, floor(n / one_in)) rows of each group with an outlier value.

    The chosen rows are those with the smallest draws (ties by key). Only rows
    whose draw is under a generous per-group threshold are candidates (about
    1/one_in of the rows). Candidates fall into ``buckets`` equal ranges of the
    draw; per-bucket counts (combined map-side) locate the bucket holding each
    group's cut, and only that bucket is ranked. No task ever sorts a whole
    group, however large the group.
    """
    from refinery.operators.joins import join_per_group, materialize_small

    drawn = df.withColumn("_u", uniform(seed, "outlier:pick", F.col(key)))
    sizes = (
        drawn.groupBy(by)
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_m", F.greatest(F.lit(1), F.floor(F.col("_n") / one_in)).cast("long"))
        .withColumn("_tau", F.least(F.lit(1.0), (F.col("_m") + 6 * F.sqrt("_m") + 10) / F.col("_n")))
    )
    sizes, n_sizes = materialize_small(sizes)

    def counted(limits: DataFrame, n_limits: int) -> tuple[DataFrame, DataFrame]:
        # Candidates are about 1/one_in of the rows and are read three times: keep them for this job.
        cand = (
            join_per_group(drawn, limits, by, rows=n_limits)
            .where(F.col("_u") <= F.col("_tau"))
            .withColumn("_b", F.least(F.lit(buckets - 1), F.floor(F.col("_u") / F.col("_tau") * buckets)).cast("int"))
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        per_bucket = cand.groupBy(by, "_b").agg(F.count(F.lit(1)).alias("_c"))
        return cand, per_bucket

    cand, per_bucket = counted(sizes, n_sizes)
    totals = per_bucket.groupBy(by).agg(F.sum("_c").alias("_have"))
    short = sizes.join(totals, by, "left").where(F.coalesce("_have", F.lit(0)) < F.col("_m")).select(by)
    if short.limit(1).count() > 0:
        # Rare: too few draws under the threshold; rank those groups over all their rows.
        flagged = sizes.join(short.withColumn("_short", F.lit(True)), by, "left")
        sizes, n_sizes = materialize_small(
            flagged.withColumn("_tau", F.when(F.col("_short"), F.lit(1.0)).otherwise(F.col("_tau"))).drop("_short")
        )
        cand.unpersist()
        cand, per_bucket = counted(sizes, n_sizes)
    before = F.sum("_c").over(
        Window.partitionBy(by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    )
    located = (
        per_bucket.withColumn("_before", F.coalesce(before, F.lit(0)))
        .join(sizes.select(by, "_m"), by)
        .where((F.col("_before") < F.col("_m")) & (F.col("_before") + F.col("_c") >= F.col("_m")))
        .select(by, "_b", (F.col("_m") - F.col("_before")).alias("_need"))
    )
    located, n_located = materialize_small(located)
    in_cut_bucket = join_per_group(cand.select(by, "_b", "_u", key), located, [by, "_b"], rows=n_located)
    rank = F.row_number().over(Window.partitionBy(by, "_b").orderBy("_u", key))
    cut = (
        in_cut_bucket.withColumn("_r", rank)
        .where(F.col("_r") == F.col("_need"))
        .select(by, F.col("_u").alias("_cu"), F.col(key).alias("_ck"))
    )
    chosen = F.struct(F.col("_u"), F.col(key)) <= F.struct(F.col("_cu"), F.col("_ck"))
    value = _outlier_value(uniform(seed, "outlier:value", F.col(key)))
    cut, n_cut = materialize_small(cut)
    cand.unpersist()
    out = join_per_group(drawn, cut, by, "left", rows=n_cut).withColumn(
        col, F.when(F.col("_cu").isNotNull() & chosen, value).otherwise(F.col(col))
    )
    return out.drop("_u", "_cu", "_ck")


def expected_outlier_count(n: int, one_in: int = 100) -> int:
    return max(1, math.floor(n / one_in)) if n > 0 else 0
