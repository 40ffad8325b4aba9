"""Physical-plan properties the jobs rely on at scale, read from Spark's own plans."""

from __future__ import annotations

from refinery.operators import chunks as chunking
from refinery.operators import layers
from refinery.plans import documents, tabular


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df, run: bool = False) -> str:
    """The formatted plan; after running, the final adaptive plan with its code-generation stages."""
    if run:
        df.collect()
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_statistics_read_the_landing_rows_once(spark, sf001):
    plan = _plan(tabular.stats_rows(tabular._accepted(spark, sf001)))
    assert plan.count("FileScan parquet") == 1
    assert plan.count("Exchange hashpartitioning") <= 2


def test_cleaning_filters_reach_the_scan(spark, sf001):
    plan = _formatted(layers.gold_from_accepted(tabular._accepted(spark, sf001)))
    assert "PushedFilters: [IsNotNull(Age)" in plan
    assert "GreaterThanOrEqual(Height,10.0), LessThanOrEqual(Height,90.0)" in plan


def test_scoring_broadcasts_the_fits_not_the_rows(spark, sf001):
    plan = _plan(tabular.fitted_values(spark, sf001))
    assert "BroadcastHashJoin" in plan and "BuildRight" in plan
    assert "Exchange hashpartitioning(t" not in plan


def test_chunking_has_no_python_stage(spark, sf001):
    plan = _plan(chunking.silver_chunks(documents.page_table(spark, sf001)))
    assert "Python" not in plan and "ArrowEvalPython" not in plan


def test_narrow_reports_read_only_their_columns(spark, sf001):
    plan = _formatted(tabular.landing_file_inventory(spark, sf001))
    assert "ReadSchema: struct<source_file:string,landed_at:timestamp>" in plan
    plan = _formatted(tabular.date_span_check(spark, sf001))
    assert "ReadSchema: struct<source_file:string,date:string>" in plan
