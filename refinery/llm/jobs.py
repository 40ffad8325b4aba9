"""Corpus jobs over the stored tables ``documents`` (doc_id, text, lang, source) and ``labels`` (doc_id, quality, toxic).

Each job reads its tables under ``root``, applies one operator with production
settings to all documents, and returns the complete result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm import (exact_dedup, language, lexical_search, line_runs, mixing, packing, passages, quality, simhash,
                          token_counts, token_files, toxicity)
from refinery.llm.rows import ROW_KEYS, stored
from refinery.session import shared_root


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def labels(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/labels.parquet")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages to cut because an earlier document holds them: place, length and that document."""
    return passages.repeated_passages(documents(spark, root)).drop(*ROW_KEYS)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document in a mix of all sources, small sources weighted up."""
    return mixing.mix(documents(spark, root)).drop(*ROW_KEYS)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text measures of every document and whether it passes the quality rules of its language."""
    return quality.quality_verdicts(documents(spark, root), labels(spark, root))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every tokenized document's place in the fewest possible sequences of 2048 tokens."""
    return packing.pack(documents(spark, root))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy that stays for its text."""
    return exact_dedup.exact_duplicates(documents(spark, root)).drop(*ROW_KEYS)


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of all documents to token files and list them from what was written."""
    path = f"{shared_root(spark)}/tokens-{uuid.uuid4().hex}"
    token_files.write_token_files(documents(spark, root), path)
    found = stored(token_files.read_token_files(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return token_files.with_corpus_start(found).select("doc_id", "start", "n_tokens", "ids_crc32")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest doc_id of its group of near copies."""
    groups = simhash.near_duplicates(documents(spark, root))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text after deleting runs of lines that an earlier document holds."""
    return line_runs.without_repeated_runs(documents(spark, root).select("doc_id", "text"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by a model that has not seen the held-out quarter."""
    docs = documents(spark, root)
    return language.identify(docs, language.train(docs.where(~language.held_out())))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, by a model that has not seen the held-out quarter."""
    docs = documents(spark, root)
    marks = labels(spark, root).where(F.col("doc_id").isNotNull() & ~language.held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return toxicity.score_toxicity(docs, toxicity.train(docs.select("doc_id", "text").join(marks, "doc_id")))


def benchmark_sources(spark: SparkSession, root: str) -> DataFrame:
    """The documents closest in wording to every item of the stored ``benchmark`` (item_id, text)."""
    return lexical_search.top_documents(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))


def document_lengths(spark: SparkSession, root: str) -> DataFrame:
    """The number of tokens of every document, and whether it is over 4096."""
    return token_counts.token_counts(documents(spark, root))
