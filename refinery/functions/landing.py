"""Delivery file names: which landing files are dataset files, and their number."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A dataset file is named exactly dataset<ASCII digits>.csv (case-sensitive).
DATASET_FILE_PATTERN = r"^dataset([0-9]+)\.csv\z"
# Days after 2023 that still fall into four-digit years.
LAST_DAY = 2_900_000


def file_name(path: Column) -> Column:
    """Last '/'-separated segment of a path."""
    return F.substring_index(path, "/", -1)


def is_dataset_file(path: Column) -> Column:
    return file_name(path).rlike(DATASET_FILE_PATTERN)


def dataset_number(path: Column) -> Column:
    """Dataset number t of a dataset file (dataset07.csv gives 7), else NULL.

    A number too large for an INT fails the query and names the file.
    """
    name = file_name(path)
    digits = F.regexp_extract(name, DATASET_FILE_PATTERN, 1)
    too_large = F.raise_error(F.concat(F.lit("dataset number too large: "), path)).cast("int")
    return F.when(name.rlike(DATASET_FILE_PATTERN), F.coalesce(digits.try_cast("int"), too_large))


def span_start(t: Column, origin: str = "2023-01-01", days: int = 30) -> Column:
    """First day of dataset t's span: origin + days*(t-1), or NULL where that is past the calendar (year 9999)."""
    return F.when(t <= LAST_DAY // days, F.date_add(F.lit(origin).cast("date"), (t - 1) * days))


def span_end(t: Column, origin: str = "2023-01-01", days: int = 30) -> Column:
    """Last day of dataset t's span, inclusive."""
    return F.date_add(span_start(t, origin, days), days - 1)
