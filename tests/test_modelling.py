"""Pooled regression, backtest, lineage and the takeover of per-dataset tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from refinery.operators import layers
from refinery.plans import modelling, tabular, takeover
from refinery.sources.landing import DATA_COLUMNS
from tests.conftest import bag

COLUMNS = ["a", "b", "c", "y"]


@pytest.fixture(scope="module")
def datasets():
    """Three made-up datasets; c is a linear combination of the intercept, a and b."""
    rng = np.random.default_rng(5)
    out = {}
    for t, n in ((1, 40), (2, 25), (4, 60)):
        a, b = rng.normal(5, 2, n), rng.normal(-100, 30, n)
        out[t] = np.column_stack([a, b, 2 * a - b + 7, 3 + a - 0.1 * b + rng.normal(0, t**0.5, n)])
    return out


def _weighted_fit(datasets):
    x = np.vstack([np.column_stack([np.ones(len(m)), m[:, :2]]) for m in datasets.values()])
    y = np.concatenate([m[:, 3] for m in datasets.values()])
    w = np.concatenate([np.full(len(m), 1 / t) for t, m in datasets.items()])
    inverse = np.linalg.inv(x.T @ (x * w[:, None]))
    return inverse @ x.T @ (w * y), np.sqrt(np.diag(inverse)), len(y)


def test_regression_vectors_hold_the_gold_rows(spark, sf0001):
    got = modelling.regression_vectors(spark, sf0001, database="modelling_test")
    gold = tabular.gold_features(spark, sf0001, database="modelling_test")
    expected = gold.select("t", F.array(*layers.FEATURES).alias("features"), "Y")
    assert bag(got.collect()) == bag(expected.collect())


def _drop_reason(row) -> str | None:
    for name in DATA_COLUMNS:
        if row[name] is None or row[name] != row[name]:
            return f"null:{name}"
    return None if 10 <= row["Height"] <= 90 else "height_range"


def test_lineage_accounts_for_every_row(spark, sf0001):
    expected: dict = {}
    for row in tabular.landing(spark, sf0001).collect():
        name = row.source_file.rsplit("/", 1)[1]
        number = name.removeprefix("dataset").removesuffix(".csv")
        accepted = name == f"dataset{number}.csv" and number.isascii() and number.isdigit()
        entry = expected.setdefault(row.source_file, [int(number) if accepted else None, row.landed_at, 0, 0, 0, {}])
        reason = _drop_reason(row) if accepted else "file_name"
        entry[2] += 1
        entry[3] += accepted
        entry[4] += reason is None
        if reason:
            entry[5][reason] = entry[5].get(reason, 0) + 1
    got = {
        r.source_file: [r.t, r.landed_at, r.n_landed, r.n_bronze, r.n_silver, {d.reason: d.rows for d in r.drops}]
        for r in tabular.layer_lineage_report(spark, sf0001).collect()
    }
    assert got == expected


def test_takeover_unites_each_layer(spark, sf0001):
    bronze = layers.bronze_records(tabular.landing(spark, sf0001)).where("_t in (1, 2)")
    silver = layers.silver_records(bronze)
    gold = layers.gold_features(silver).withColumnRenamed("t", "_t")
    spark.sql("CREATE DATABASE takeover_source")
    for layer, rows in (("bronze", bronze), ("silver", silver), ("gold", gold)):
        for t in (1, 2):
            part = rows.where(f"_t = {t}").drop("_t")
            part.select(*sorted(part.columns, reverse=t == 1)).write.saveAsTable(f"takeover_source.{layer}_{t}")
    gold.limit(0).drop("_t").write.saveAsTable("takeover_source.gold_3")
    gold.write.saveAsTable("takeover_source.gold_main")
    gold.write.saveAsTable("takeover_source.gold_1_old")
    for _ in range(2):
        rows = takeover.merge_dataset_tables(spark, "takeover_source", "takeover_target").collect()
        assert [(r.layer, r.t) for r in sorted(rows)] == [
            ("bronze", 1), ("bronze", 2), ("gold", 1), ("gold", 2), ("gold", 3), ("silver", 1), ("silver", 2)]
        assert all(r.rows == r.merged_rows and r.table_name == f"{r.layer}_{r.t}" for r in rows)
        merged = spark.table("takeover_target.gold").select(*layers.GOLD_COLUMNS, "t")
        assert bag(merged.collect()) == bag(gold.select(*layers.GOLD_COLUMNS, "_t").collect())
    gold.drop("_t", "Age").write.saveAsTable("takeover_source.gold_7")
    with pytest.raises(ValueError, match="gold_7 lacks the columns Age"):
        takeover.merge_dataset_tables(spark, "takeover_source", "takeover_target")
    assert spark.table("takeover_target.gold").count() == gold.count()
    spark.sql("CREATE DATABASE takeover_empty")
    with pytest.raises(RuntimeError, match="no gold"):
        takeover.merge_dataset_tables(spark, "takeover_empty", "takeover_target")
