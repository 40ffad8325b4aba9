"""Tabular flow: cleaning rules, regression, and every report against its SQL."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from refinery.operators import layers
from refinery.plans import tabular
from refinery.plans.sql import result_sql
from refinery.sources.landing import LANDING_SCHEMA
from tests.conftest import bag, duck

LANDED = dt.datetime(2024, 1, 1, 12, 0, 0)
NAN = float("nan")


def row(name="/landing/drop_00001/dataset2.csv", **kw):
    base = dict(Age=30.0, Height=50.0, Weight=70.0, TotalMoney=100.0, Edu="MSc", Sex="M", Avgbpm=60.0,
                Person_ID="p", date="2023-02-05", Y=1.0)
    base.update(kw)
    return (name, LANDED, base["Age"], base["Height"], base["Weight"], base["TotalMoney"], base["Edu"],
            base["Sex"], base["Avgbpm"], base["Person_ID"], base["date"], base["Y"])


def test_file_names_select_dataset_files(spark):
    names = ["dataset2.csv", "dataset10.csv", "Dataset3.csv", "datasetx.csv", "dataset4.csv.bak",
             "dataset_5.csv", "dataset07.csv", "a/b/dataset11.csv"]
    df = spark.createDataFrame([row(f"/landing/drop_00001/{n}") for n in names], LANDING_SCHEMA)
    got = sorted(r.t for r in layers.accepted_rows(df).collect())
    assert got == [2, 7, 10, 11]


def test_silver_rules(spark):
    rows = [
        row(Height=9.0), row(Height=10.0), row(Height=90.0), row(Height=91.0),
        row(Age=None), row(Y=NAN), row(Person_ID=None),
        row(Edu="HS"), row(Edu="msc"), row(Sex="F"), row(Sex="m"), row(Sex="X"),
        row(date="2024-02-29"), row(date="2023-13-01"), row(date="05/02/2023"), row(date="2023-02-05T00:00:00"),
        row(Person_ID="twin"), row(Person_ID="twin"),
    ]
    bronze = layers.bronze_records(spark.createDataFrame(rows, LANDING_SCHEMA))
    silver = layers.silver_records(bronze)
    assert tuple(silver.columns) == layers.SILVER_COLUMNS
    got = silver.collect()
    heights = sorted(r.Height for r in got)
    assert 9.0 not in heights and 91.0 not in heights and heights.count(10.0) == 1 and heights.count(90.0) == 1
    assert len(got) == len(rows) - 5
    assert sum(1 for r in got if r.Person_ID == "twin") == 2
    for r in got:
        if r.Edu_MSc == 0:
            assert (r.Edu_Ba, r.Edu_PhD) == (0, 0)
    assert sum(1 for r in got if r.Edu_MSc == 0) == 2
    assert sum(1 for r in got if r.Sex_M == 0) == 3
    leap = [r for r in got if r.Year == 2024]
    assert len(leap) == 1 and leap[0].Month == 2
    assert sum(1 for r in got if r.Year is None and r.Month is None) == 3
    rejects = layers.silver_rejects(bronze).collect()
    assert sorted(r.reason for r in rejects) == sorted(
        ["height_range", "height_range", "null:Age", "null:Y", "null:Person_ID"]
    )


def test_strict_dates_raise(spark):
    df = spark.createDataFrame([row(date="2023-13-01")], LANDING_SCHEMA)
    with pytest.raises(Exception):
        layers.silver_records(layers.bronze_records(df), strict_dates=True).collect()


def test_ols_matches_numpy_lstsq(spark, sf001):
    gold = tabular._gold(spark, sf001, keep=("Person_ID",)).toPandas()
    coefs = {(r.t, r.term): r.estimate for r in tabular.grouped_ols_coefficients(spark, sf001).collect()}
    fitted = tabular.fitted_values(spark, sf001).toPandas()
    for t, g in gold.groupby("t"):
        x = np.column_stack([np.ones(len(g)), g[list(layers.FEATURES)].to_numpy()])
        y = g["Y"].to_numpy()
        beta, *_ = np.linalg.lstsq(x, y, rcond=None)
        mse = float(np.mean((y - x @ beta) ** 2))
        ours = np.array([coefs[(t, "intercept")], *[coefs[(t, f)] for f in layers.FEATURES]])
        assert np.mean((y - x @ ours) ** 2) == pytest.approx(mse, rel=1e-9)
        if (g[["Edu_MSc", "Edu_Ba", "Edu_PhD"]].sum(axis=1) == 1).all():
            assert coefs[(t, "Edu_PhD")] == 0.0
        f = fitted[fitted.t == t]
        assert len(f) == len(g)
        assert abs(f.residual.sum()) < 1e-6 * len(f)
        assert float(np.mean(f.residual**2)) == pytest.approx(mse, rel=1e-9)


def test_iterative_fit_reaches_optimum(spark, sf001):
    for r in tabular.iterative_ols_fit(spark, sf001).collect():
        assert r.iterations <= 200
        assert r.mse_fit <= r.mse_opt * (1 + 1e-6) + 1e-9


def test_coefficient_recovery_has_every_term(spark, sf0001):
    rows = tabular.coefficient_recovery_report(spark, sf0001).collect()
    assert {r.term for r in rows} == set(tabular.TRUE_COEFFICIENTS)
    for r in rows:
        assert r.error == pytest.approx(r.estimate - r.true_value)


SQL_CHECKS = [
    ("stats_summary", "stats_summary"),
    ("variance_growth_fit", "variance_growth_fit"),
    ("gold_features", "gold_rows"),
    ("gold_main", "gold_rows"),
    ("silver_rejects", "silver_rejects"),
    ("landing_file_inventory", "landing_file_inventory"),
    ("null_profile", "null_profile"),
    ("category_value_counts", "category_value_counts"),
    ("date_span_check", "date_span_check"),
    ("monthly_record_counts", "monthly_record_counts"),
    ("file_retention_report", "file_retention_report"),
    ("repeated_person_report", "repeated_person_report"),
    ("gold_feature_profile", "gold_feature_profile"),
    ("feature_correlations", "feature_correlations"),
    ("reject_reason_counts", "reject_reason_counts"),
]


def test_layered_refresh_tables(spark, sf0001):
    first = bag(tabular.medallion_refresh(spark, sf0001, database="refresh_test").collect())
    stats = tabular.medallion_refresh(spark, sf0001, database="refresh_test")
    assert bag(stats.collect()) == first
    for name, quality in [("bronze", "bronze"), ("silver", "silver"), ("gold", "gold")]:
        props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES refresh_test.{name}").collect()}
        assert props.get("quality") == quality
        assert spark.catalog.getTable(f"refresh_test.{name}").description
    counts = {r.t: r for r in stats.collect()}
    for r in counts.values():
        assert r.n_gold == r.n_silver <= r.n_bronze
    gm = spark.table("refresh_test.gold_main")
    assert gm.count() == spark.table("refresh_test.gold").count()
    plan = gm.where(F.col("t") == 3)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(t" in plan


def test_approximate_reports_within_bounds(spark, sf001):
    con = duck(sf001)
    exact = dict(con.sql(
        "SELECT CAST(regexp_extract(regexp_extract(source_file, '[^/]*$'), '^dataset([0-9]+)\\.csv$', 1) AS INT) t,"
        " count(DISTINCT Person_ID) FROM measurements"
        " WHERE regexp_matches(regexp_extract(source_file, '[^/]*$'), '^dataset([0-9]+)\\.csv$') GROUP BY 1"
    ).fetchall())
    for r in tabular.approx_distinct_persons(spark, sf001).collect():
        assert abs(r.persons - exact[r.t]) <= 0.05 * exact[r.t]
    heights = con.sql(
        "SELECT CAST(regexp_extract(regexp_extract(source_file, '[^/]*$'), '^dataset([0-9]+)\\.csv$', 1) AS INT) t,"
        " list(Height ORDER BY Height) FROM measurements"
        " WHERE regexp_matches(regexp_extract(source_file, '[^/]*$'), '^dataset([0-9]+)\\.csv$')"
        " AND Height IS NOT NULL AND NOT isnan(Height) GROUP BY 1"
    ).fetchall()
    values = dict(heights)
    for r in tabular.approx_height_quantiles(spark, sf001).collect():
        hs = values[r.t]
        n = len(hs)
        ranks = [i + 1 for i, h in enumerate(hs) if h == r.height]
        assert any(abs(k - r.q * n) <= 0.01 * n + 1 for k in ranks)


def test_union_tagged_and_preview(spark):
    from refinery.sources.catalog import preview, union_tagged

    a = spark.createDataFrame([(1.0,), (1.0,)], "x double")
    b = spark.createDataFrame([(2.0,)], "x double")
    both = union_tagged({3: b, 1: a})
    assert sorted((r.x, r.t) for r in both.collect()) == [(1.0, 1), (1.0, 1), (2.0, 3)]
    with pytest.raises(Exception):
        union_tagged({1: a, 2: spark.createDataFrame([(1,)], "y int")}).collect()
    assert [r.t for r in preview(both, ["t"], 2, order_by=["t"]).collect()] == [1, 1]


def test_jobs_fail_before_writing_without_data(spark, tmp_path, sf0001):
    # Made-up landing rows for the test: only rejected file names.
    rows = spark.createDataFrame([row("/landing/drop_00001/Dataset2.csv"), row("/landing/drop_00001/dataset2.csv.bak")],
                                 LANDING_SCHEMA)
    root = str(tmp_path / "tables")
    rows.write.parquet(f"{root}/measurements.parquet")
    before = bag(tabular.stats_summary(spark, sf0001, database="empty_test").collect())
    with pytest.raises(RuntimeError):
        tabular.stats_summary(spark, root, database="empty_test")
    assert bag(spark.table("empty_test.stats").collect()) == before
    with pytest.raises(RuntimeError):
        tabular.medallion_refresh(spark, root, database="empty_test2")
    assert not spark.catalog.tableExists("empty_test2.bronze")


def _accepted_pandas(root):
    import re

    import pandas as pd

    df = pd.read_parquet(f"{root}/measurements.parquet")
    name = df["source_file"].str.rsplit("/", n=1).str[-1]
    match = name.str.fullmatch(r"dataset([0-9]+)\.csv")
    df = df[match.fillna(False)].copy()
    df["t"] = [int(re.fullmatch(r"dataset([0-9]+)\.csv", n).group(1)) for n in name[match.fillna(False)]]
    return df


def _silver_pandas(root):
    import datetime as _dt

    df = _accepted_pandas(root)
    cols = ["Age", "Height", "Weight", "TotalMoney", "Edu", "Sex", "Avgbpm", "Person_ID", "date", "Y"]
    keep = df[cols].notna().all(axis=1) & df["Height"].between(10, 90)
    df = df[keep]

    def parts(text):
        try:
            if len(text) != 10:
                return (None, None)
            d = _dt.datetime.strptime(text, "%Y-%m-%d")
            return (d.month, d.year)
        except ValueError:
            return (None, None)

    out = []
    for r in df.itertuples(index=False):
        month, year = parts(r.date)
        out.append((r.Age, r.Height, r.Weight, r.TotalMoney, r.Avgbpm, r.Person_ID, r.Y, r.t,
                    int(r.Edu == "MSc"), int(r.Edu == "Ba"), int(r.Edu == "PhD"), month, year, int(r.Sex == "M"),
                    r.landed_at, r.source_file))
    return out


def test_silver_records_match_pandas(spark, sf001):
    got = tabular.silver_records(spark, sf001, database="silver_check").drop("_ingestion_ts")
    expected = [r[:14] for r in _silver_pandas(sf001)]
    assert bag(got.collect()) == bag(expected)


def test_upsert_keeps_latest_row_per_person(spark, sf001):
    rows = _silver_pandas(sf001)
    best = {}
    for r in rows:
        key = (r[14].value if hasattr(r[14], "value") else r[14], r[15], r[6])
        if r[5] not in best or key > best[r[5]][0]:
            best[r[5]] = (key, r)
    got = tabular.silver_upsert_by_person(spark, sf001, database="upsert_check").collect()
    assert len(got) == len(best)
    for g in got:
        r = best[g.Person_ID][1]
        assert (g.Weight, g.Y, g._t) == (r[2], r[6], r[7])


ODD_CHECKS = [
    ("stats_summary", "stats_summary"),
    ("null_profile", "null_profile"),
    ("category_value_counts", "category_value_counts"),
    ("repeated_person_report", "repeated_person_report"),
    ("silver_rejects", "silver_rejects"),
    ("monthly_record_counts", "monthly_record_counts"),
]


@pytest.mark.parametrize("job,sql", ODD_CHECKS)
def test_odd_tables_match_result_sql(spark, data_dir, job, sql):
    import os

    odd = os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables beside the scale folders")
    got = bag(getattr(tabular, job)(spark, odd).collect())
    assert got == bag(duck(odd).sql(result_sql(sql)).fetchall())
