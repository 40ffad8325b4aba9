"""Jobs that follow deliveries over time: stored file summaries, version history, and where cleaning loses rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.operators import clustering, dependencies, drift, history, layers, summaries
from refinery.plans.tabular import DATABASE, landing
from refinery.session import table_of_input
from refinery.sources import catalog
from refinery.sources.landing import DATA_COLUMNS

CUBE = ("t", "Edu", "Sex", "month")


def quality_sketches(spark: SparkSession, root: str, database: str = DATABASE, table: str | None = None) -> DataFrame:
    """Distinct persons and Height quantiles per dataset, as known at the end of each month with deliveries.

    Every delivery file is summarised once, from its own rows, into ``table``
    (by default one per ``root``); a later run adds the files that are new. The answers
    come from the stored summaries alone.
    """
    name = f"{database}.{table or table_of_input('file_summaries', root)}"
    accepted = layers.accepted_rows(landing(spark, root), keep=("source_file", "landed_at"))
    if spark.catalog.tableExists(name):
        known = spark.table(name).select("source_file", "landed_at")
        new = summaries.file_summaries(accepted.join(known, ["source_file", "landed_at"], "left_anti"))
        new.select(*spark.table(name).columns).write.insertInto(name)
    else:
        catalog.write_table(summaries.file_summaries(accepted), name, quality="summary",
                            comment="Per delivery file: rows, distinct-person sketch and Height quantile sketch")
    return summaries.monthly_answers(spark.table(name))


def person_as_of(spark: SparkSession, root: str, database: str = DATABASE, days: int = 30) -> DataFrame:
    """Write every person's measurement versions with their validity, and look up the one valid for each report.

    A report on a measurement is taken to be made ``days`` days after its date, at 00:00 UTC.
    """
    kept = ("source_file", "landed_at")
    silver = layers.silver_records(layers.bronze_records(landing(spark, root), keep=kept), keep=(*kept, "date"))
    versions = catalog.write_table(
        history.version_history(silver, "Person_ID", "landed_at", ["source_file", "Y"]),
        f"{database}.person_history",
        comment="Every version of each person's measurement and when it was the current one", quality="silver",
    )
    day = layers.parse_record_date(F.col("date"))
    as_of = F.timestamp_seconds(F.unix_date(F.date_add(day, days)).cast("long") * 86_400)
    requests = silver.where(day.isNotNull()).select("Person_ID", as_of.alias("as_of"))
    return history.valid_at(requests, versions, "Person_ID", "as_of")


def retention_cube(spark: SparkSession, root: str) -> DataFrame:
    """Rows before and after cleaning for every combination of dataset, education, sex and month, with all subtotals.

    ``level`` names the columns that a row is about. It tells a missing value in one
    of them from a subtotal over it. Rows are counted by full combination first, so the
    subtotals are made from counts, not from rows.
    """
    day = F.when(layers.parse_record_date(F.col("date")).isNotNull(), F.substring("date", 1, 7))
    combinations = (
        layers.accepted_rows(landing(spark, root)).withColumn("month", day).groupBy(*CUBE)
        .agg(F.count(F.lit(1)).alias("n_bronze"), F.count_if(layers.silver_condition()).alias("n_silver"))
    )
    totals = combinations.cube(*CUBE).agg(
        F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE]).alias("level"),
        F.sum("n_bronze").alias("n_bronze"), F.sum("n_silver").alias("n_silver"))
    return totals.where("n_bronze > 0").select(
        F.when(F.col("level") == "", F.lit("all")).otherwise(F.col("level")).alias("level"), *CUBE, "n_bronze", "n_silver",
        F.bround(100.0 * F.col("n_silver") / F.col("n_bronze"), 2).alias("pct_silver"))


def clustered_gold(spark: SparkSession, root: str, database: str = DATABASE) -> DataFrame:
    """Store all gold rows so that filters on Age and filters on TotalMoney both skip files; list the files."""
    gold = layers.gold_from_accepted(layers.accepted_rows(landing(spark, root)))
    stored = catalog.write_table(
        clustering.clustered_by(gold, "Age", "TotalMoney"), f"{database}.gold_clustered",
        comment="All gold rows in files by ranges of Age and TotalMoney", quality="gold",
    )
    return clustering.file_ranges(stored, {"Age": "age", "TotalMoney": "money"})


def column_dependencies(spark: SparkSession, root: str) -> DataFrame:
    """Every minimal set of raw columns that determines another raw column, over all dataset files."""
    return dependencies.column_dependencies(layers.accepted_rows(landing(spark, root)), DATA_COLUMNS)


def feature_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset and raw numeric column: how far its distribution moved from the dataset before."""
    return drift.distribution_drift(layers.accepted_rows(landing(spark, root)), layers.NUMERIC_COLUMNS).select(
        "t", "column", "previous_t", "n", "n_previous", "distance", "drifted")
