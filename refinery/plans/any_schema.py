"""Layers and statistics for deliveries whose columns are not known beforehand.

The target, the height range and the encoded columns keep their meaning; every other numeric
column that a dataset's files have becomes a feature of its regression.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.operators import layers, regression
from refinery.operators.joins import join_per_group
from refinery.sources import catalog
from refinery.sources.layouts import LAYOUT_COLUMN, Layout, read_any_csv

DATABASE = "any_schema"
IDENTIFIERS = ("Person_ID",)
ENCODED = {"Edu": layers.one_hot, "Sex": lambda: [layers.binary_flag()]}
INDICATORS = {"Edu": [f"Edu_{level}" for level in layers.EDU_LEVELS], "Sex": [f"Sex_{layers.SEX_POSITIVE}"]}
DATE = "date"


def _complete(layout: Layout) -> Column:
    """No missing value in any column of the row's file, and a possible height where there is one."""
    filled = [F.col(c).isNotNull() & ~F.isnan(c) if c in layout.numeric else F.col(c).isNotNull() for c in layout.columns]
    height = [F.col("Height").between(*layers.HEIGHT_RANGE)] if "Height" in layout.numeric else []
    return reduce(Column.__and__, [*filled, *height])


def features_of(layout: Layout) -> list[str]:
    """Regression features of a layout: its numeric columns in file order, then the indicators of its encoded columns."""
    numbers = [c for c in layout.columns if c in layout.numeric and c != layers.TARGET]
    return numbers + [name for c, names in INDICATORS.items() if c in layout.columns for name in names]


def features_by_dataset(layouts: list[Layout]) -> dict[int, list[str]]:
    """Per dataset the features that all of its files have."""
    found: dict[int, list[str]] = {}
    for layout in layouts:
        names = features_of(layout)
        for t in layout.datasets:
            found[t] = [c for c in found.get(t, names) if c in names]
    return found


def silver_rows(bronze: DataFrame, layouts: list[Layout]) -> DataFrame:
    """Complete rows with encoded categories and split dates; all other columns stay."""
    kept = reduce(Column.__or__, [(F.col(LAYOUT_COLUMN) == i) & _complete(x) for i, x in enumerate(layouts)])
    rows = bronze.where(kept)
    encoded = [column for c, encode in ENCODED.items() if c in bronze.columns for column in encode()]
    day = layers.parse_record_date(F.col(DATE))
    dates = [F.month(day).alias("Month"), F.year(day).alias("Year")] if DATE in bronze.columns else []
    return rows.select(*[f"`{c}`" for c in bronze.columns if c not in (*ENCODED, DATE)], *encoded, *dates)


def any_schema_refresh(spark: SparkSession, paths: str | list[str], database: str = DATABASE) -> DataFrame:
    """Write bronze, silver, gold and stats of the CSV files under ``paths`` with every column they have; return stats.

    One row per dataset: its features, row counts, and the regression error of the target on
    them. A dataset whose files differ in columns is regressed on those that all of them have. The
    error is NULL without gold rows.
    """
    rows, layouts = read_any_csv(spark, paths, text=(*IDENTIFIERS, *ENCODED, DATE))
    without = [x.columns for x in layouts if layers.TARGET not in x.numeric]
    if without:
        raise ValueError(f"no numeric column {layers.TARGET} in files with the columns {without[0]}")
    bronze = catalog.write_table(rows, f"{database}.bronze", comment="Delivered rows with every column of any file", quality="bronze", partition_by=("t",))
    silver = catalog.write_table(silver_rows(bronze, layouts), f"{database}.silver", comment="Complete and encoded rows", quality="silver", partition_by=("t",))
    features = list(dict.fromkeys(c for x in layouts for c in features_of(x)))
    gold = catalog.write_table(
        silver.select(*[F.col(f"`{c}`").cast("double").alias(c) for c in (*features, layers.TARGET)], "t"),
        f"{database}.gold", comment="Numeric features of any dataset, with the target", quality="gold", partition_by=("t",))

    by_dataset = features_by_dataset(layouts)
    datasets = spark.createDataFrame(sorted(by_dataset.items()), "t int, features array<string>")
    shared = [F.when(F.array_contains("features", c), F.col(f"`{c}`")).alias(c) for c in features]
    used = join_per_group(gold, datasets, "t", rows=len(by_dataset)).select("t", *shared, layers.TARGET)
    # A feature that a dataset lacks has no values there, hence no variance, and drops out of its fit.
    fits = regression.fits_from_pairs(regression.pair_moments(used, "t", [*features, layers.TARGET]), features)
    counts = bronze.groupBy("t").agg(F.count(F.lit(1)).alias("n_bronze"))
    n_gold, mse = F.coalesce("n", F.lit(0)).cast("long"), F.bround("mse", 4)
    stats = counts.join(fits.select("t", "n", "mse"), "t", "left").join(datasets, "t").select(
        "t", "features", "n_bronze", n_gold.alias("n_gold"), mse.alias("mse"),
        regression.residual_variance(mse, n_gold, F.size("features")).alias("var_estimate"))
    return catalog.write_table(stats, f"{database}.stats", comment="Per dataset: features, row counts and regression error", quality="gold")
