"""How far each dataset's columns have moved from the dataset before (Kolmogorov-Smirnov distance), exactly.

The distance is the greatest gap between two cumulative distributions. Cumulative counts
over a whole dataset would be one task's work, so values are cut into ranges: counts per
range give every range its starting point, and the ranges are searched side by side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refinery.operators.joins import join_per_group, materialize_small

RANGES = 200
LEVEL = 1.358  # a gap this many times its standard size is chance in 5 % of cases


def _value_counts(df: DataFrame, columns: Sequence[str], ranges: int) -> DataFrame:
    """How often each value occurs: t, column, range, value, rows. NULL and NaN are left out."""
    clean = df.select("t", *[F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")).alias(c) for c in columns])
    cuts = clean.approxQuantile(list(columns), [i / ranges for i in range(1, ranges)], 0.2 / ranges)
    inner = [sorted({c for c in found if abs(c) != float("inf")}) or [0.0] for found in cuts]
    splits = [[-float("inf"), *found, float("inf")] for found in inner]
    names = [f"_range_{c}" for c in columns]
    cut = Bucketizer(splitsArray=splits, inputCols=list(columns), outputCols=names, handleInvalid="keep").transform(clean)
    entries = [F.struct(F.lit(c).alias("column"), F.col(r).cast("int").alias("range"), F.col(c).alias("value")) for c, r in zip(columns, names)]
    long = cut.select("t", F.inline(F.array(*entries))).where(F.col("value").isNotNull())
    return long.groupBy("t", "column", "range", "value").agg(F.count(F.lit(1)).alias("rows"))


def distribution_drift(df: DataFrame, columns: Sequence[str], ranges: int = RANGES) -> DataFrame:
    """Per dataset ``t`` and column: distance to the nearest lower dataset with values, and whether it is more than chance.

    Repeated rows count each time. Datasets without values in a column are passed over.
    """
    counts = _value_counts(df, columns, ranges).checkpoint()
    order = Window.partitionBy("column").orderBy("t")
    sizes, n = materialize_small(
        counts.groupBy("t", "column").agg(F.sum("rows").alias("n")).select(
            "t", "column", "n", F.lag("t").over(order).alias("previous_t"), F.lag("n").over(order).alias("n_previous"),
            F.lead("t").over(order).alias("next_t")))
    # Each value counts for its own dataset and, as the earlier side, for the next one.
    sides = F.array(F.struct(F.col("t").alias("of"), F.col("rows").alias("own"), F.lit(0).cast("long").alias("earlier")),
                    F.struct(F.col("next_t").alias("of"), F.lit(0).cast("long").alias("own"), F.col("rows").alias("earlier")))
    both = join_per_group(counts, sizes.select("t", "column", "next_t"), ["t", "column"], rows=n).select("column", "range", "value", F.inline(sides))
    values = both.where("of is not null").groupBy(F.col("of").alias("t"), "column", "range", "value").agg(
        F.sum("own").alias("own"), F.sum("earlier").alias("earlier"))
    below = Window.partitionBy("t", "column").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = values.groupBy("t", "column", "range").agg(F.sum("own").alias("own"), F.sum("earlier").alias("earlier")).select(
        "t", "column", "range", *[F.coalesce(F.sum(c).over(below), F.lit(0)).alias(f"{c}_below") for c in ("own", "earlier")])
    upto = Window.partitionBy("t", "column", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    running = values.select("t", "column", "range", *[F.sum(c).over(upto).alias(c) for c in ("own", "earlier")])
    compared = join_per_group(running.join(starts, ["t", "column", "range"]), sizes.where("previous_t is not null"), ["t", "column"], rows=n)
    gap = F.abs((F.col("own_below") + F.col("own")) / F.col("n") - (F.col("earlier_below") + F.col("earlier")) / F.col("n_previous"))
    chance = LEVEL * F.sqrt((F.col("n") + F.col("n_previous")) / (F.col("n").cast("double") * F.col("n_previous")))
    return compared.groupBy("t", "column", "previous_t", "n", "n_previous").agg(F.max(gap).alias("distance")).withColumn("drifted", F.col("distance") > chance)
