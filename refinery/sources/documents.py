"""Document files: a listing of a folder with each file's bytes.

The shape is Spark's ``binaryFile`` source: ``path``, ``modified_at``, ``length``
and ``content``. It can come from the folder itself or from a stored listing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LISTING_COLUMNS = ("path", "modified_at", "length", "content")


def read_document_folder(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """List a folder (not recursively) with the files' bytes, via the binaryFile source.

    Spark's file listing hides names starting with ``_`` or ``.`` and the
    ``binaryFile`` source skips empty files, so those never reach the page
    layer or its quarantine; a stored listing (:func:`read_document_listing`)
    keeps them. Names with spaces come through unencoded.
    """
    df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "false")
        .load(folder)
    )
    return df.select(
        F.regexp_replace("path", "^file:", "").alias("path"),
        F.col("modificationTime").alias("modified_at"),
        "length",
        "content",
    )


def read_document_listing(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored listing with columns path, modified_at, length, content."""
    return spark.read.parquet(path).select(*LISTING_COLUMNS)


def read_questions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("question_id", "asked_at", "text")
