"""Encoding and exact search must take no more memory per task when there are many words or questions."""

from __future__ import annotations

import resource
import time
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from refinery.operators import search, vectors
from refinery.plans import documents
from refinery.sources import catalog
from refinery.streaming import questions as question_stream

N_QUESTIONS = 5_000


def test_scores_are_held_in_parts():
    draw = np.random.default_rng(5)
    asked, vectors = draw.standard_normal((6_000, 4)), draw.standard_normal((10_000, 4))
    items = np.array([f"item {i:05d}" for i in range(len(vectors))], dtype=object)
    tracemalloc.start()
    best = search._Best(np.arange(len(asked)), asked, 3)
    for start in (0, 1, 9_000):  # one item, then many, then fewer
        part = slice(start, {0: 1, 1: 9_000, 9_000: None}[start])
        best.add(items[part], vectors[part])
    found = best.rows()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100_000_000  # all scores at once are 480 MB
    assert len(found) == 18_000
    for j in range(0, 6_000, 500):
        scores = (vectors * asked[j]).sum(axis=1)
        assert found["item"][found["qid"] == j].tolist() == items[np.lexsort((items, -scores))[:3]].tolist()


def test_encoder_remembers_few_words():
    encoder = vectors.HashingEncoder(8)
    tracemalloc.start()
    for start in range(0, 300_000, 1_000):
        encoder.encode([" ".join(f"word{i}" for i in range(start, start + 1_000))])
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 15_000_000  # all words are over 25 MB
    np.testing.assert_array_equal(encoder.encode(["word1 word299999 word1"]), vectors.HashingEncoder(8).encode(["word1 word1 word299999"]))


def worker_peak(spark) -> int:
    """The most memory that any Python worker of the session has taken so far, in MB."""

    def peak(batches):
        time.sleep(1)  # so that every task has a worker of its own
        yield pd.DataFrame({"kb": [resource.getrusage(resource.RUSAGE_SELF).ru_maxrss for _ in batches][:1]})

    n = spark.sparkContext.defaultParallelism
    return spark.range(0, n, 1, n).mapInPandas(peak, "kb long").agg(F.max("kb")).first()[0] // 1024


@pytest.fixture(scope="module")
def many_questions(spark, tmp_path_factory) -> str:
    """A folder with many questions, made up for the test, and a table of 10,000 stored chunks."""
    root = str(tmp_path_factory.mktemp("many"))
    text = F.concat_ws(" ", F.lit("word"), F.col("id"), F.col("id") % 7)
    asked = spark.range(N_QUESTIONS).select(F.col("id").alias("question_id"), F.timestamp_seconds("id").alias("asked_at"), text.alias("text"))
    asked.coalesce(1).write.parquet(f"{root}/questions.parquet")
    chunks = spark.range(0, 10_000, 1, 1).select(
        F.concat(F.lit("c"), "id").alias("chunk_id"), F.lit("a.pdf").alias("filename"), F.lit(1).alias("page_number"),
        F.lit("text").alias("chunk_text"), F.lit(1).alias("word_count"),
        F.transform(F.sequence(F.lit(1), F.lit(64)), lambda i: (F.pmod(F.xxhash64("id", i), F.lit(1000)) / 8000).cast("float")).alias("embedding"),
    )
    catalog.write_table(chunks, "many_questions.gold_embeddings", comment="Chunks made up for the test", quality="gold")
    return root


def test_question_stream_takes_little_memory(spark, many_questions, tmp_path):
    before = worker_peak(spark)
    question_stream.answer_questions(
        question_stream.question_stream(spark, f"{many_questions}/questions.parquet"), "many_questions.gold_embeddings",
        str(tmp_path / "out"), str(tmp_path / "checkpoint")).awaitTermination()
    assert worker_peak(spark) - before < 150
    assert question_stream.read_answers(spark, str(tmp_path / "out")).count() == 5 * N_QUESTIONS


def test_answer_context_takes_little_memory(spark, many_questions):
    before = worker_peak(spark)
    found = documents.answer_context(spark, many_questions, corpus_table="many_questions.gold_embeddings")
    assert found.where("n_words = 5").count() == N_QUESTIONS
    assert worker_peak(spark) - before < 150


class FewWords(vectors.HashingEncoder):
    """Fails when it remembers many words."""

    def encode(self, texts):
        out = super().encode(texts)
        assert len(self._buckets) < 100_000
        return out


def test_answer_context_remembers_few_words(spark, tmp_path):
    # Papers made up for the test; every task meets over 100,000 different words.
    pages = 250 * spark.sparkContext.defaultParallelism
    words = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(500)), lambda i: F.concat(F.lit("w"), F.col("id") * 500 + i)), " ")
    papers = spark.range(pages).select(
        F.format_string("/volumes/papers/%d.pdf", "id").alias("path"), F.timestamp_seconds("id").alias("modified_at"),
        F.length(words).cast("long").alias("length"), words.cast("binary").alias("content"),
    )
    papers.coalesce(1).write.parquet(f"{tmp_path}/doc_files.parquet")
    asked = spark.sql("select 1L as question_id, timestamp_seconds(1) as asked_at, 'w1 w2 w3' as text")
    asked.write.parquet(f"{tmp_path}/questions.parquet")
    found = documents.answer_context(spark, str(tmp_path), encoder=FewWords(64)).collect()
    assert len(found) == 1 and len(found[0].chunk_ids) == 5
