"""Small mergeable summaries of delivery files: row counts, distinct persons and Height quantiles.

A file's summary holds a distinct-count sketch and a quantile sketch. Sketches of any
set of files merge into the sketch of their union, so questions about months, datasets
or single suppliers are answered without reading a measurement again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# 2^14 registers: distinct counts are off by 0.8 % (standard deviation).
PERSON_REGISTERS_LOG2 = 14
# Quantile ranks are off by about 0.3 %.
HEIGHT_SKETCH_SIZE = 800
HEIGHT_RANKS = {"height_p01": 0.01, "height_p50": 0.5, "height_p99": 0.99}


def file_summaries(accepted: DataFrame) -> DataFrame:
    """One summary per delivery file of ``accepted`` (t, source_file, landed_at, Person_ID, Height)."""
    height = F.when(~F.isnan("Height"), F.col("Height"))
    return accepted.groupBy("source_file", "landed_at", "t").agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_agg("Person_ID", PERSON_REGISTERS_LOG2).alias("persons"),
        F.count(height).alias("heights"),
        F.kll_sketch_agg_double(height, HEIGHT_SKETCH_SIZE).alias("height_sketch"),
    )


def merged() -> dict[str, Column]:
    """Aggregations that merge the summaries of a group (or window) of files."""
    return {
        "rows": F.sum("rows"),
        "persons": F.hll_union_agg("persons"),
        "heights": F.sum("heights"),
        "height_sketch": F.kll_merge_agg_double("height_sketch"),
    }


def answers() -> list[Column]:
    """Distinct persons and Height quantiles from merged summaries; no quantile without a height."""
    return [
        F.hll_sketch_estimate("persons").alias("persons"),
        *[F.when(F.col("heights") > 0, F.kll_sketch_get_quantile_double("height_sketch", F.lit(rank))).alias(name)
          for name, rank in HEIGHT_RANKS.items()],
    ]


def utc_month(time: str) -> Column:
    """First day of the UTC calendar month, whatever the session's time zone."""
    days = F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int")
    return F.trunc(F.date_from_unix_date(days), "month")


def monthly_answers(summaries: DataFrame) -> DataFrame:
    """Per dataset and month with deliveries: what had landed by the end of that month.

    Files are merged by month first; the running merge then has one row per month.
    """
    months = summaries.groupBy("t", utc_month("landed_at").alias("month")).agg(
        F.count_distinct("source_file").alias("files"), *[column.alias(name) for name, column in merged().items()])
    so_far = Window.partitionBy("t").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = months.withColumns({name: column.over(so_far) for name, column in {"files": F.sum("files"), **merged()}.items()})
    return running.select("t", "month", "files", "rows", *answers())
