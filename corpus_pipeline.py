"""From raw documents to packed training sequences, one stored stage after the other.

Good documents are kept, exact and near copies removed, the sources interleaved
by weight, and the result tokenized and packed. Every stage reads what the stage
before it wrote, so a failed run can be looked into or continued at any stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm import exact_dedup, jobs, mixing, packing, quality, simhash
from refinery.llm.rows import keep_rows
from refinery.session import shared_root


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs, jobs.labels(spark, root))


def exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group with the same text."""
    return keep_rows(docs, exact_dedup.exact_duplicates(docs).where("kept"))


def near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_rows(docs, simhash.representatives(simhash.near_duplicates(docs)))


def source_mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, in the order of the mix."""
    return mixing.in_mixed_order(docs)


def sequence_packing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The place of every document's tokens in the training sequences, which follow the order of the stored mix."""
    name = F.col("_metadata.file_name")  # numbered; a longer name has a number with more digits
    return packing.pack_in_order(docs, F.concat(F.lpad(F.length(name).cast("string"), 4, "0"), name), F.col("_metadata.row_index"))


STAGES = [
    ("quality rules", quality_rules),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("source mix", source_mix),
    ("sequence packing", sequence_packing),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``; the stages' tables go to the shared checkpoint folder."""
    folder = f"{shared_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = jobs.documents(spark, root)
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
