"""Stream of document files: pages and chunks appended as files arrive.

The source is a folder of listing rows (path, modified_at, length, content)
appended in modification order. Each micro-batch extracts pages and chunks of
its files and writes them, with the batch's quarantined files, under the batch's
own partition, so a restart never loses or repeats a file.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from refinery.operators import chunks as chunking
from refinery.operators import pages
from refinery.streaming.sinks import BATCH_COLUMN, read_batches, register_table, run_stream, write_batch

LISTING_DDL = "path string, modified_at timestamp, length long, content binary"
PAGES_DDL = ("filename string, page_number int, total_pages int, raw_text string, char_count int, "
             "ingestion_ts string")
CHUNKS_DDL = ("chunk_id string, filename string, page_number int, total_pages int, chunk_index int, "
              "chunk_text string, word_count int, start_word int, end_word int, ingestion_ts string")
QUARANTINE_DDL = "path string, filename string, length long, reason string"
FILES_PER_TRIGGER = 16


def listing_stream(spark: SparkSession, folder: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    return spark.readStream.schema(LISTING_DDL).option("maxFilesPerTrigger", files_per_trigger).parquet(folder)


def ingest_pages(
    stream: DataFrame,
    paper_folder: str,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    database: str | None = None,
) -> StreamingQuery:
    """Write pages, chunks and quarantined files of each batch under ``out``/{pages,chunks,quarantine}.

    With ``database``, the three folders are also the tables ``pages_stream``,
    ``chunks_stream`` and ``quarantine_stream`` of that database.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        ts = _dt.datetime.now(_dt.timezone.utc).isoformat()
        classified = pages.classify_files(pages.select_folder_files(batch, paper_folder)).persist()
        try:
            page_rows = pages.page_rows(classified, ts).persist()
            written = {
                "pages": page_rows, "chunks": chunking.silver_chunks(page_rows), "quarantine": pages.quarantine(classified)
            }
            for part, rows in written.items():
                write_batch(rows, f"{out}/{part}", batch_id)
            page_rows.unpersist()
        finally:
            classified.unpersist()
        if database:
            for part, rows in written.items():
                register_table(
                    batch.sparkSession, f"{database}.{part}_stream", f"{out}/{part}", rows.schema, (BATCH_COLUMN,)
                )

    return run_stream(stream, process, checkpoint, available_now)


def read_chunks(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/chunks", CHUNKS_DDL)


def read_pages(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/pages", PAGES_DDL)


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/quarantine", QUARANTINE_DDL)
