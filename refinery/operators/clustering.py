"""Laying rows out in files so that filters on either of two columns skip most of them.

Rows are cut into strips of equal size by the first column, and each strip into cells of
equal size by the second, one file per cell. A filter on the first column then needs few
strips, and one on the second few cells of each. Cuts are made by rank: rows with a
common value are spread over the ranks it takes up, so no value makes a file too large.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.operators.joins import join_per_group

LEAST_FILES = 64
ROWS_PER_FILE = 1_000_000
CUTS_PER_STRIP = 10
ACCURACY = 100_000


def _quantiles(column: str, number: int) -> Column:
    return F.percentile_approx(column, F.array(*[F.lit((i + 1) / (number + 1)) for i in range(number)]), ACCURACY)


def _strip(value: Column, quantiles: Column, spread: Column, strips: int) -> Column:
    """The strip of a value by its rank among the quantiles; equal values are spread over the ranks they take up."""
    below = F.size(F.filter(quantiles, lambda q: q < value))
    upto = F.size(F.filter(quantiles, lambda q: q <= value))
    rank = (below + spread * F.greatest(upto - below, F.lit(1))) / (F.size(quantiles) + 1)
    return F.least(F.floor(rank * strips), F.lit(strips - 1)).cast("int")


def clustered_by(rows: DataFrame, first: str, second: str, least_files: int = LEAST_FILES) -> DataFrame:
    """The rows dealt out to one partition per cell; written, each becomes a file."""
    n = rows.count()
    strips = max(math.ceil(math.sqrt(least_files)) + 1, math.ceil(math.sqrt(n / ROWS_PER_FILE)))
    names, cuts = rows.columns, strips * CUTS_PER_STRIP
    spread = [F.xxhash64(F.lit(i), *names) / 2.0**64 + 0.5 for i in range(2)]
    outer = rows.agg(_quantiles(first, cuts)).first()[0] or []
    in_strips = rows.withColumn("_strip", _strip(F.col(first), F.array(*map(F.lit, outer)).cast("array<double>"), spread[0], strips))
    inner = in_strips.groupBy("_strip").agg(_quantiles(second, cuts).alias("_cuts"))
    cell = F.col("_strip") * strips + _strip(F.col(second), F.col("_cuts"), spread[1], strips)
    return join_per_group(in_strips, inner, "_strip").repartitionById(strips * strips, cell).select(*names)


def file_ranges(stored: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Per data file of a stored table: its rows and the least and greatest value of each column (name: prefix)."""
    limits = [f(c).alias(f"{prefix}_{name}") for c, prefix in columns.items() for name, f in (("min", F.min), ("max", F.max))]
    return stored.select("*", F.col("_metadata.file_name").alias("file")).groupBy("file").agg(F.count(F.lit(1)).alias("rows"), *limits)
