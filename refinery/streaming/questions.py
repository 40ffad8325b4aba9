"""Stream of questions, each answered once with passages from the stored embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from refinery.operators import search, vectors
from refinery.plans.documents import DEFAULT_ENCODER, TOP_K, with_text
from refinery.streaming.sinks import read_batches, run_stream, write_batch

QUESTIONS_DDL = "question_id long, asked_at timestamp, text string"
ANSWERS_DDL = ("question_id long, asked_at timestamp, rank int, chunk_id string, filename string, page_number int, "
               "chunk_text string, score double")
FILES_PER_TRIGGER = 100


def question_stream(spark: SparkSession, folder: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    return spark.readStream.schema(QUESTIONS_DDL).option("maxFilesPerTrigger", files_per_trigger).parquet(folder)


def answer_questions(
    stream: DataFrame, corpus_table: str, out: str, checkpoint: str, encoder=DEFAULT_ENCODER, k: int = TOP_K,
    available_now: bool = True,
) -> StreamingQuery:
    """Write the ``k`` best stored chunks for every question with text under ``out``.

    ``corpus_table`` is a gold_embeddings table made with the same encoder; the job
    fails when it is missing. Each batch reads the table as it then is, and a
    batch repeated after a restart replaces its earlier answers.
    """
    if not stream.sparkSession.catalog.tableExists(corpus_table):
        raise ValueError(f"no stored embeddings: {corpus_table}")

    def process(batch: DataFrame, batch_id: int) -> None:
        corpus = batch.sparkSession.table(corpus_table)
        asked = with_text(batch)
        hits = search.top_k_exact(vectors.embed(asked, encoder, col="text"), corpus, k)
        passages = corpus.select("chunk_id", "filename", "page_number", "chunk_text")
        answers = hits.join(passages, "chunk_id").join(asked.drop("text"), "question_id")
        write_batch(answers.select(*[F.col(c.split()[0]) for c in ANSWERS_DDL.split(", ")]), out, batch_id)

    return run_stream(stream, process, checkpoint, available_now)


def read_answers(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, out, ANSWERS_DDL)
