"""Delivered CSV files whose columns are not known beforehand.

Files with the same header line share a layout. Each layout is read at once, whatever the
number of its files, with column types inferred from all of them.
"""

from __future__ import annotations

import csv
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, NumericType, StringType, StructField, StructType

from refinery.functions.landing import dataset_number
from refinery.sources.landing import CSV_READ_OPTIONS

LAYOUT_COLUMN = "_layout"


@dataclass(frozen=True)
class Layout:
    """Columns of the files with one header, in file order, and the datasets that have such files."""

    columns: tuple[str, ...]
    numeric: frozenset[str]
    datasets: frozenset[int]


def number_of_file(path: Column) -> Column:
    """Dataset number of a file named dataset<t>.csv, or of any CSV file in a folder t=<t>; NULL for others."""
    folder = F.regexp_extract(path, r"/t=([0-9]+)/[^/]*\.csv\z", 1)
    return F.coalesce(dataset_number(path), F.when(folder != "", folder.cast("int")))


def _inferred_schema(spark: SparkSession, files: list[str], text: tuple[str, ...]) -> StructType:
    """Numbers as doubles and everything else as text; a column without any value may hold numbers."""
    reader = spark.read.options(**CSV_READ_OPTIONS)
    inferred = reader.option("inferSchema", "true").csv(files).schema
    texts = [f.name for f in inferred if f.name not in text and isinstance(f.dataType, StringType)]
    empty = set()
    if texts:
        filled = reader.csv(files).agg(*[F.count(F.col(f"`{c}`")).alias(c) for c in texts]).first()
        empty = {c for c, n in zip(texts, filled) if n == 0}

    def number(f: StructField) -> bool:
        return f.name not in text and (isinstance(f.dataType, NumericType) or f.name in empty)

    return StructType([StructField(f.name, DoubleType() if number(f) else StringType()) for f in inferred])


def read_any_csv(spark: SparkSession, paths: str | list[str], text: tuple[str, ...] = ()) -> tuple[DataFrame, list[Layout]]:
    """All rows of the dataset files under ``paths``, with every column that any file has, and the layouts found.

    Each row carries its dataset number ``t`` and the number of its layout. Columns named
    in ``text`` are never taken for numbers, so identifiers keep leading zeros. A column that holds
    numbers in one layout and text in another is text. Header lines may not hold line breaks.
    """
    lines = spark.read.text(paths, recursiveFileLookup=True, pathGlobFilter="*.csv").select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"), "value",
        F.monotonically_increasing_id().alias("line"))
    headers = lines.where("start = 0").groupBy("path").agg(F.min_by("value", "line").alias("header"))
    # One row per file, as many as the paths that Spark lists on the driver for any read.
    known = headers.select("path", "header", number_of_file(F.col("path")).alias("t")).where("t is not null").collect()
    if not known:
        raise RuntimeError(f"no dataset file found in {paths}")
    layouts, frames = [], []
    for header in sorted({r["header"] for r in known}):
        files = [r for r in known if r["header"] == header]
        paths_of_layout = [unquote(r["path"]) for r in files]
        schema = _inferred_schema(spark, paths_of_layout, text)
        if schema.fieldNames() != next(csv.reader([header.rstrip("\r")])):
            raise ValueError(f"column names are empty or repeated: {header!r}")
        rows = spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(paths_of_layout)
        frames.append(rows.select("*", number_of_file(F.col("_metadata.file_path")).alias("t"), F.lit(len(layouts)).alias(LAYOUT_COLUMN)))
        numeric = frozenset(f.name for f in schema if isinstance(f.dataType, DoubleType))
        layouts.append(Layout(tuple(schema.fieldNames()), numeric, frozenset(r["t"] for r in files)))
    mixed = {c for a in layouts for b in layouts for c in a.numeric & (set(b.columns) - b.numeric)}
    layouts = [Layout(x.columns, x.numeric - mixed, x.datasets) for x in layouts]
    frames = [df.withColumns({c: F.col(c).cast("string") for c in mixed & set(df.columns)}) for df in frames]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames), layouts
