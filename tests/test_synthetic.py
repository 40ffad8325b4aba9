"""Generated datasets: shapes, seeded stability, and the pipeline recovering the planted noise."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from refinery.operators import faults, layers, synthetic
from refinery.plans.tabular import stats_rows
from refinery.sources.landing import read_dataset_csv, write_dataset_csv
from tests.conftest import bag


def test_generated_ranges_and_sizes(spark):
    df = synthetic.synthetic_features(spark, datasets=4, rows=(50, 80), seed=1)
    sizes = {r.t: r["count"] for r in df.groupBy("t").count().collect()}
    assert set(sizes) == {1, 2, 3, 4} and all(50 <= n <= 80 for n in sizes.values())
    agg = df.agg(F.min("Age"), F.max("Age"), F.min("Height"), F.max("Height"), F.max("TotalMoney")).first()
    assert agg[0] >= 18 and agg[1] <= 69 and agg[2] >= 50 and agg[3] <= 209 and agg[4] < 100000
    dates = df.select("t", F.to_date("date").alias("d")).collect()
    for r in dates:
        start = 30 * (r.t - 1)
        assert start <= (r.d - __import__("datetime").date(2023, 1, 1)).days <= start + 29
    again = synthetic.synthetic_features(spark, datasets=4, rows=(50, 80), seed=1).repartition(5)
    assert bag(again.collect()) == bag(df.collect())


def test_generated_data_through_the_pipeline(spark, tmp_path):
    rows = synthetic.synthetic_datasets(spark, datasets=20, rows=(500, 1000), seed=42)
    folder = str(tmp_path / "generated")
    write_dataset_csv(rows, folder)
    back = read_dataset_csv(spark, folder)
    sizes = {r.t: r["count"] for r in back.groupBy("t").count().collect()}
    outliers = {r.t: r["c"] for r in back.where(
        (F.col("Height") < 50) | (F.col("Height") > 209)).groupBy("t").agg(F.count(F.lit(1)).alias("c")).collect()}
    for t, n in sizes.items():
        assert outliers.get(t, 0) <= faults.expected_outlier_count(n)
    stats = {r.t: r for r in stats_rows(back).collect()}
    kept = sum(r.n_silver for r in stats.values()) / sum(r.n_bronze for r in stats.values())
    assert abs(kept - 41 / 160 * 0.97**6 * 0.99) < 0.02
    for t, r in stats.items():
        assert abs(r.var_estimate - t) <= 4 * t * math.sqrt(2 / (r.n_gold - 9))
    assert set(layers.GOLD_COLUMNS) <= set(layers.gold_from_accepted(back).columns)
