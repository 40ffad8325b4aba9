"""Synthetic datasets with known ground truth, generated on the executors.

Dataset t has between ``rows[0]`` and ``rows[1]`` rows of uniform measurements,
a category for education and sex, a UUID-shaped person id and a record date in
the t-th 30-day span from 2023-01-01. The target is ``10 + X·β + ε`` with ε
normal of variance t, computed before any corruption. Every draw is a hash of
(seed, purpose, row id), so the output does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.functions.random import standard_normal, uniform
from refinery.operators import faults
from refinery.sources.landing import DATA_COLUMNS

# Generating coefficients: Y = 10 + X·β + noise; education and sex enter as indicators.
INTERCEPT = 10.0
BETA = {
    "Age": 0.15,
    "Height": -0.30,
    "Weight": 0.20,
    "TotalMoney": 0.0005,
    "Edu=Ba": 1.5,
    "Edu=MSc": 2.8,
    "Edu=PhD": 0.0,
    "Sex=M": 3.0,
    "Avgbpm": -0.10,
}
EDU_CHOICES = ("MSc", "Ba", "PhD")
SEX_CHOICES = ("M", "F")
ORIGIN = "2023-01-01"
SPAN_DAYS = 30


def _whole(u: Column, lo: int, hi: int) -> Column:
    """A whole number drawn uniformly from lo..hi, as a double."""
    return (F.lit(lo) + F.floor(u * (hi - lo + 1))).cast("double")


def _choice(options: tuple[str, ...], u: Column) -> Column:
    """One of ``options``, uniformly, for a uniform draw ``u``."""
    index = (F.floor(u * len(options)) + 1).cast("int")
    return F.element_at(F.array(*[F.lit(x) for x in options]), index)


def _uuid(seed: int, key: Column) -> Column:
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit("uuid"), key.cast("string")))
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.concat(F.lit("4"), F.substring(h, 14, 3)),
        F.substring(h, 17, 4), F.substring(h, 21, 12),
    )


def synthetic_features(spark: SparkSession, datasets: int = 20, rows: tuple[int, int] = (500, 1000),
                       seed: int = 42) -> DataFrame:
    """Measurements, categories, person id and record date per dataset; columns ``_key`` and ``t`` added."""
    lo, hi = rows
    ids = spark.range(0, datasets * hi)
    t = (F.floor(F.col("id") / hi) + 1).cast("int")
    base = ids.select(F.col("id").alias("_key"), t.alias("t"), (F.col("id") % hi).alias("_i")).where(
        F.col("_i") < F.lit(lo) + F.floor(uniform(seed, "size", F.col("t")) * (hi - lo + 1))
    )
    k = F.col("_key")
    edu = _choice(EDU_CHOICES, uniform(seed, "edu", k))
    sex = _choice(SEX_CHOICES, uniform(seed, "sex", k))
    offset = (F.col("t") - 1) * SPAN_DAYS + F.floor(uniform(seed, "date", k) * SPAN_DAYS)
    day = F.date_add(F.lit(ORIGIN).cast("date"), offset.cast("int"))
    return base.select(
        _whole(uniform(seed, "age", k), 18, 69).alias("Age"),
        _whole(uniform(seed, "height", k), 50, 209).alias("Height"),
        _whole(uniform(seed, "weight", k), 40, 129).alias("Weight"),
        (uniform(seed, "money", k) * 100000.0).alias("TotalMoney"),
        edu.alias("Edu"),
        sex.alias("Sex"),
        _whole(uniform(seed, "bpm", k), 50, 109).alias("Avgbpm"),
        _uuid(seed, k).alias("Person_ID"),
        F.date_format(day, "yyyy-MM-dd").alias("date"),
        "_key",
        "t",
    )


def linear_target(df: DataFrame, key: str = "_key", seed: int = 42, intercept: float = INTERCEPT,
                  beta: dict[str, float] | None = None, variance: str = "t") -> DataFrame:
    """Add ``Y = intercept + X·β + ε`` with ε normal of variance given by column ``variance``."""
    b = beta or BETA
    y = F.lit(intercept)
    for name, coef in b.items():
        if "=" in name:
            col, level = name.split("=")
            y = y + F.lit(coef) * (F.col(col) == level).cast("double")
        else:
            y = y + F.lit(coef) * F.col(name)
    noise = F.sqrt(F.col(variance).cast("double")) * standard_normal(seed, "noise", F.col(key))
    return df.withColumn("Y", y + noise)


def synthetic_datasets(spark: SparkSession, datasets: int = 20, rows: tuple[int, int] = (500, 1000),
                       seed: int = 42, null_rate: float = faults.NULL_RATE, one_in: int = 100) -> DataFrame:
    """Generated rows in delivery column order plus ``t``: target first, then blanks, then outliers."""
    clean = linear_target(synthetic_features(spark, datasets, rows, seed), seed=seed)
    blanked = faults.inject_nulls(clean, ("Age", "Height", "Weight", "TotalMoney", "Avgbpm", "Y"), "_key", null_rate, seed)
    planted = faults.plant_outliers(blanked, "_key", "Height", "t", one_in, seed)
    return planted.select(*DATA_COLUMNS, "t")
