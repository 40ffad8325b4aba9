"""Fault injection, CSV export round trip and the per-person merge."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from refinery.operators import faults, layers, merge
from refinery.plans import tabular
from refinery.plans.sql import result_sql
from refinery.sources.landing import LANDING_SCHEMA, read_dataset_csv, write_dataset_csv
from tests.conftest import bag, duck


def test_inject_nulls_rate_and_values(spark, sf001):
    clean = tabular._gold(spark, sf001).collect()
    out = tabular.inject_cell_nulls(spark, sf001, rate=0.03, seed=7)
    rows = out.collect()
    assert len(rows) == len(clean)
    by_t = {}
    for r in rows:
        by_t.setdefault(r.t, []).append(r)
    for t, rs in by_t.items():
        n = len(rs)
        for c in layers.NUMERIC_COLUMNS:
            frac = sum(1 for r in rs if getattr(r, c) is None) / n
            assert abs(frac - 0.03) <= 4 * math.sqrt(0.03 * 0.97 / n) + 1e-12
    kept = bag([[getattr(r, c) for c in ("Edu_MSc", "Edu_Ba", "Edu_PhD", "Sex_M", "t")] for r in rows])
    assert kept == bag([[getattr(r, c) for c in ("Edu_MSc", "Edu_Ba", "Edu_PhD", "Sex_M", "t")] for r in clean])


def test_injection_ignores_partitioning(spark, sf001):
    a = tabular.inject_cell_nulls(spark, sf001, seed=3)
    gold = tabular._gold_with_keys(spark, sf001).repartition(7)
    b = faults.inject_nulls(gold, layers.NUMERIC_COLUMNS, "_row_key", 0.03, 3).select(*layers.GOLD_COLUMNS, "t")
    assert bag(a.collect()) == bag(b.collect())


def test_plant_outliers_exact_counts(spark, sf001):
    clean = tabular._gold(spark, sf001)
    sizes = {r.t: r["count"] for r in clean.groupBy("t").count().collect()}
    out = tabular.plant_outliers(spark, sf001, seed=11)
    rows = out.collect()
    assert len(rows) == sum(sizes.values())
    planted = {}
    for r in rows:
        if not 10 <= r.Height <= 90:
            planted[r.t] = planted.get(r.t, 0) + 1
            assert r.Height == int(r.Height) and (0 <= r.Height <= 9 or 91 <= r.Height <= 219)
    for t, n in sizes.items():
        assert planted.get(t, 0) == faults.expected_outlier_count(n)
    again = faults.plant_outliers(tabular._gold_with_keys(spark, sf001).repartition(5), "_row_key", seed=11)
    assert bag(again.select(*layers.GOLD_COLUMNS, "t").collect()) == bag(rows)


def test_csv_export_round_trip(spark, sf001):
    got = tabular.dataset_csv_export(spark, sf001)
    expected = duck(sf001).sql(result_sql("dataset_csv_export")).fetchall()
    assert bag(got.collect(), 15) == bag(expected, 15)


def test_csv_round_trip_of_awkward_text(spark, tmp_path):
    texts = ["a,b", 'say "hi"', " lead", "trail ", "zażółć", None, "two\nlines", "  "]
    rows = [(1.0, float("nan"), None, 2.5, t, "M", 60.0, f"id{i}", "2023-01-01", 1e-7, 3) for i, t in enumerate(texts)]
    schema = ("Age double, Height double, Weight double, TotalMoney double, Edu string, Sex string, "
              "Avgbpm double, Person_ID string, date string, Y double, t int")
    df = spark.createDataFrame(rows, schema)
    folder = str(tmp_path / "out")
    write_dataset_csv(df, folder)
    write_dataset_csv(df, folder)
    back = read_dataset_csv(spark, folder)
    assert bag(back.collect(), 15) == bag(df.collect(), 15)
    write_dataset_csv(df.limit(1).withColumn("Edu", F.lit("")), folder)
    assert read_dataset_csv(spark, folder).first().Edu == ""


def _landing_rows(spark):
    """Made-up deliveries for the test: persons a and b are re-sent later with corrected values."""
    t0 = dt.datetime(2024, 1, 1)

    def r(pid, weight, y, file, day):
        return (file, t0 + dt.timedelta(days=day), 30.0, 50.0, weight, 10.0, "MSc", "M", 60.0, pid, "2023-01-02", y)

    rows = [
        r("a", 70.0, 1.0, "/landing/drop_00001/dataset1.csv", 1),
        r("a", 72.0, 2.0, "/landing/drop_00002/dataset1.csv", 5),
        r("b", 80.0, 3.0, "/landing/drop_00001/dataset1.csv", 1),
        r("b", 81.0, 4.0, "/landing/drop_00003/dataset1.csv", 1),
        r("c", 90.0, 5.0, "/landing/drop_00002/dataset1.csv", 5),
        r("c", 90.0, 5.0, "/landing/drop_00002/dataset1.csv", 5),
    ]
    return spark.createDataFrame(rows, LANDING_SCHEMA)


def test_merge_order_independent_and_idempotent(spark):
    landing = _landing_rows(spark)
    stamp = dt.datetime(2024, 2, 1)
    bronze = layers.bronze_records(landing, ingested_at=stamp, keep=("landed_at", "source_file"))
    silver = layers.silver_records(bronze, keep=("landed_at", "source_file"))
    at_once = merge.merge_latest(None, silver)
    files = [r.source_file for r in landing.select("source_file", "landed_at").distinct().orderBy("landed_at", "source_file").collect()]
    table = None
    for f in files:
        part = silver.where(F.col("source_file") == f)
        table = merge.merge_latest(table, part)
    assert bag(table.collect()) == bag(at_once.collect())
    assert bag(merge.merge_latest(at_once, silver).collect()) == bag(at_once.collect())
    got = {r.Person_ID: (r.Weight, r.Y) for r in at_once.collect()}
    assert got == {"a": (72.0, 2.0), "b": (81.0, 4.0), "c": (90.0, 5.0)}


def test_upsert_job_rerun_is_noop(spark, sf0001):
    first = bag(tabular.silver_upsert_by_person(spark, sf0001, database="upsert_test").collect())
    second = bag(tabular.silver_upsert_by_person(spark, sf0001, database="upsert_test").collect())
    assert first == second
    persons = {r[5] for r in first}
    assert len(persons) == len(first)


def test_plant_outliers_matches_brute_force_with_hot_group(spark):
    from refinery.functions.random import uniform

    sizes = {1: 5000, 2: 3, 3: 250}
    rows = [(float(i), 50.0, g, i * 10 + g) for g, n in sizes.items() for i in range(n)]
    df = spark.createDataFrame(rows, "x double, Height double, t int, k long")
    out = faults.plant_outliers(df, "k", "Height", "t", one_in=100, seed=5, buckets=8).collect()
    drawn = df.withColumn("u", uniform(5, "outlier:pick", F.col("k"))).collect()
    expected = set()
    for g, n in sizes.items():
        ranked = sorted((r for r in drawn if r.t == g), key=lambda r: (r.u, r.k))
        expected |= {r.k for r in ranked[: faults.expected_outlier_count(n)]}
    assert {r.k for r in out if r.Height != 50.0} == expected
    assert len(out) == len(rows)


def test_unrelated_deliveries_have_their_own_person_table(spark, sf0001, sf001):
    tabular.silver_upsert_by_person(spark, sf001, database="upsert_test", table="other_persons")
    alone = tabular.silver_upsert_by_person(spark, sf0001, database="upsert_test", table="these_persons")
    assert alone.count() == tabular.silver_records(spark, sf0001).select("Person_ID").distinct().count()
