"""Tabular layers: accepted landing rows → bronze → silver → gold.

* bronze keeps every row of every dataset file unchanged and tags it with the
  dataset number ``_t`` and the ingest time;
* silver drops rows with a missing (NULL or NaN) data value or an impossible
  height, one-hot encodes education, flags sex and splits the record date;
* gold keeps the nine regression features and the target as doubles.

All datasets travel in one DataFrame keyed by the dataset number, so the number
of datasets never changes the number of passes over the data.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.functions.landing import dataset_number
from refinery.sources.landing import DATA_COLUMNS

NUMERIC_COLUMNS = ("Age", "Height", "Weight", "TotalMoney", "Avgbpm", "Y")
# Education levels in encoding order; matching is exact (case and spaces count).
EDU_LEVELS = ("MSc", "Ba", "PhD")
SEX_POSITIVE = "M"
HEIGHT_RANGE = (10.0, 90.0)
DATE_FORMAT = "yyyy-MM-dd"
# Column order of the gold layer; the last column is the dataset number t.
GOLD_COLUMNS = ("Age", "Height", "Weight", "TotalMoney", "Avgbpm", "Y", "Edu_MSc", "Edu_Ba", "Edu_PhD", "Sex_M")
FEATURES = ("Age", "Height", "Weight", "TotalMoney", "Avgbpm", "Edu_MSc", "Edu_Ba", "Edu_PhD", "Sex_M")
TARGET = "Y"
SILVER_COLUMNS = (
    "Age", "Height", "Weight", "TotalMoney", "Avgbpm", "Person_ID", "Y", "_ingestion_ts", "_t",
    "Edu_MSc", "Edu_Ba", "Edu_PhD", "Month", "Year", "Sex_M",
)


def accepted_rows(landing: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows of dataset files only, with their dataset number ``t``."""
    t = dataset_number(F.col("source_file"))
    return landing.where(t.isNotNull()).select(*DATA_COLUMNS, *keep, t.alias("t"))


def bronze_records(
    landing: DataFrame,
    ingested_at: _dt.datetime | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Raw rows of every dataset file, unchanged, with ``_ingestion_ts`` and ``_t``.

    The ingest time is one value for the whole run, fixed on the driver so a
    re-evaluated plan writes the same value.
    """
    ts = ingested_at or _dt.datetime.now(_dt.timezone.utc)
    return accepted_rows(landing, keep).select(
        *DATA_COLUMNS,
        F.lit(ts).cast("timestamp").alias("_ingestion_ts"),
        F.col("t").alias("_t"),
        *keep,
    )


def is_missing(name: str) -> Column:
    """NULL, or NaN for a numeric column."""
    col = F.col(name)
    if name in NUMERIC_COLUMNS:
        return col.isNull() | F.isnan(col)
    return col.isNull()


def silver_condition(lo: float = HEIGHT_RANGE[0], hi: float = HEIGHT_RANGE[1]) -> Column:
    """True for rows silver keeps: no missing data value and lo <= Height <= hi."""
    complete = None
    for name in DATA_COLUMNS:
        ok = ~is_missing(name)
        complete = ok if complete is None else complete & ok
    return complete & F.col("Height").between(lo, hi)


def reject_reason(lo: float = HEIGHT_RANGE[0], hi: float = HEIGHT_RANGE[1]) -> Column:
    """First rule a row fails: 'null:<column>' in column order, else 'height_range'; NULL if kept."""
    return F.when(silver_condition(lo, hi), F.lit(None).cast("string")).otherwise(
        F.coalesce(_first_missing(), F.lit("height_range"))
    )


def _first_missing() -> Column:
    expr = F.lit(None).cast("string")
    for name in reversed(DATA_COLUMNS):
        expr = F.when(is_missing(name), F.lit(f"null:{name}")).otherwise(expr)
    return expr


def parse_record_date(col: Column, fmt: str = DATE_FORMAT, strict: bool = False) -> Column:
    """The record date as DATE; text that is not exactly a valid date gives NULL (raises when strict)."""
    if strict:
        return F.to_date(col, fmt)
    shaped = col.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return F.when(shaped, F.try_to_date(col, fmt))


def one_hot(col: str = "Edu", levels: tuple[str, ...] = EDU_LEVELS, dtype: str = "int") -> list[Column]:
    """One indicator per level, 1 for an exact match; NULL input gives NULL."""
    return [(F.col(col) == F.lit(level)).cast(dtype).alias(f"{col}_{level}") for level in levels]


def binary_flag(col: str = "Sex", positive: str = SEX_POSITIVE, dtype: str = "int") -> Column:
    return (F.col(col) == F.lit(positive)).cast(dtype).alias(f"{col}_{positive}")


def silver_records(
    bronze: DataFrame,
    lo: float = HEIGHT_RANGE[0],
    hi: float = HEIGHT_RANGE[1],
    strict_dates: bool = False,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Clean and encode bronze rows; identifiers and ingest metadata stay."""
    day = parse_record_date(F.col("date"), strict=strict_dates)
    return bronze.where(silver_condition(lo, hi)).select(
        "Age", "Height", "Weight", "TotalMoney", "Avgbpm", "Person_ID", "Y", "_ingestion_ts", "_t",
        *one_hot(),
        F.month(day).alias("Month"),
        F.year(day).alias("Year"),
        binary_flag(),
        *keep,
    )


def gold_features(silver: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Regression-ready rows: the nine features and Y as doubles, and the dataset number t."""
    return silver.select(
        *[F.col(c).cast("double").alias(c) for c in GOLD_COLUMNS],
        F.col("_t").cast("int").alias("t"),
        *keep,
    )


def gold_from_accepted(accepted: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Gold rows straight from accepted rows (column ``t``), in one projection.

    Same rows as bronze → silver → gold, without the layer metadata, for jobs
    that only need the regression inputs.
    """
    return accepted.where(silver_condition()).select(
        "Age", "Height", "Weight", "TotalMoney", "Avgbpm", "Y",
        *one_hot(dtype="double"),
        binary_flag(dtype="double"),
        F.col("t").cast("int").alias("t"),
        *keep,
    )


def silver_rejects(bronze: DataFrame) -> DataFrame:
    """Bronze rows silver drops, unchanged, with the first rule each fails."""
    reason = reject_reason()
    return bronze.where(reason.isNotNull()).select(*DATA_COLUMNS, "_t", reason.alias("reason"))
