"""Jobs that compare many rows with many others must not write a row for each comparison."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from refinery.operators.dependencies import column_dependencies


def shuffled_bytes(spark) -> int:
    """Size of the session's shuffle files."""
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    files = (os.path.join(at, name) for folder in folders for at, _, names in os.walk(folder) for name in names)
    return sum(os.path.getsize(f) for f in files if f.endswith(".data") and os.path.exists(f))


def test_dependencies_do_not_shuffle_each_row_per_set(spark):
    columns = [f"c{i}" for i in range(9)]
    rows = spark.range(30_000).select("id", *[F.pmod(F.xxhash64("id", F.lit(i)), F.lit(60)).alias(c) for i, c in enumerate(columns)])
    before = shuffled_bytes(spark)
    found = column_dependencies(rows, ["id", *columns]).collect()
    assert shuffled_bytes(spark) - before < 30_000 * 400
    assert {r.dependent for r in found if r.determinants == ["id"]} == set(columns)
