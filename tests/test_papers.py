"""PDF papers, keyword search, spot checks, index updates and the question stream."""

from __future__ import annotations

import math
import re
import unicodedata
import zlib

import pytest
from pyspark.sql import functions as F

from refinery.functions.pdf import page_texts
from refinery.plans import documents, index_sync
from refinery.sources.documents import read_document_listing
from refinery.streaming import questions as question_stream
from tests.conftest import bag


def _pdf(objects: dict[int, bytes], root: int = 1) -> bytes:
    """A PDF file of the given objects, made up for the test."""
    body, offsets = b"%PDF-1.4\n", {}
    for number, content in objects.items():
        offsets[number] = len(body)
        body += b"%d 0 obj\n%s\nendobj\n" % (number, content)
    table = b"0000000000 65535 f \n" + b"".join(b"%010d 00000 n \n" % offsets[i] for i in range(1, len(objects) + 1))
    return body + b"xref\n0 %d\n%strailer\n<< /Size %d /Root %d 0 R >>\nstartxref\n%d\n%%%%EOF\n" % (
        len(objects) + 1, table, len(objects) + 1, root, len(body))


def _stream(text: bytes, packed: bool) -> bytes:
    data = zlib.compress(text) if packed else text
    return b"<< /Length %d%s >>\nstream\n%s\nendstream" % (len(data), b" /Filter /FlateDecode" if packed else b"", data)


def test_pdf_pages_come_in_tree_order():
    page = b"<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>"
    data = _pdf({
        4: page % 7, 1: b"<< /Type /Catalog /Pages 2 0 R >>", 2: b"<< /Type /Pages /Kids [3 0 R 4 0 R] /Count 3 >>",
        3: b"<< /Type /Pages /Parent 2 0 R /Kids [6 0 R 5 0 R] /Count 2 >>", 5: page % 8, 6: page % 9,
        7: _stream(b"BT (last \\(page\\) (nested) \\\\ \\351) Tj ET", True),
        8: _stream(b"BT ET", False),
        9: _stream(b"BT (one) Tj 0 -12 Td <74776F20 97> Tj [(skipped)] TJ ET", False),
    })
    assert page_texts(data) == ["one\ntwo —", "", "last (page) (nested) \\ é"]


@pytest.mark.parametrize("data", [b"", b"<html></html>", b"\x00\x9c junk"])
def test_other_files_are_not_pdf(data):
    with pytest.raises(ValueError):
        page_texts(data)


def test_pdf_refresh_stores_chunks_and_quarantine(spark, sf001):
    first = documents.pdf_corpus_refresh(spark, sf001, database="pdf_test").drop("ingestion_ts").collect()
    again = documents.pdf_corpus_refresh(spark, sf001, database="pdf_test")
    assert bag(first) == bag(again.drop("ingestion_ts").collect())
    extracted = documents.pdf_text_extraction(spark, sf001)
    names = {r.filename for r in extracted.select("filename").distinct().collect()}
    refused = {r.filename for r in spark.table("pdf_test.file_quarantine").collect()}
    listed = {r.path.removeprefix("/volumes/pdfs/") for r in spark.read.parquet(f"{sf001}/pdf_files.parquet").select("path").collect()}
    assert refused and names | refused == {n for n in listed if "/" not in n and n.endswith(".pdf")} and not names & refused
    assert spark.table("pdf_test.bronze_pages").where("lower(raw_text) rlike '(?m)^ *references *$'").count() < extracted.where(
        "lower(raw_text) rlike '(?m)^ *references *$'").count()


def _terms(text: str) -> list[str]:
    kept = "".join(c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " " for c in text)
    return [t.lower() for t in re.findall(r"[^ ]+", kept)]


def test_spot_check_draws_from_every_file(spark, sf0001):
    chunks = documents.silver_chunks(spark, sf0001, database="spot_test")
    chunks.repartition(7).write.saveAsTable("spot_test.shuffled")
    drawn = documents.chunk_spot_check(spark, sf0001, k=3)
    sizes = {r.filename: min(3, r["count"]) for r in chunks.groupBy("filename").count().collect()}
    assert {r.filename: r["count"] for r in drawn.groupBy("filename").count().collect()} == sizes
    assert bag(drawn.collect()) == bag(documents.chunk_spot_check(spark, sf0001, k=3, chunk_table="spot_test.shuffled").collect())
    assert bag(drawn.collect()) != bag(documents.chunk_spot_check(spark, sf0001, k=3, seed=7).collect())


class CountingEncoder(documents.vectors.HashingEncoder):
    """Fails for texts that are stored already."""

    def __init__(self, stored: set[str]):
        super().__init__(64)
        self.stored = stored

    def __getstate__(self):
        return super().__getstate__() | {"stored": self.stored}

    def encode(self, texts):
        assert not self.stored & set(texts) and len(set(texts)) == len(texts)
        return super().encode(texts)


def test_index_sync_encodes_only_new_texts(spark, sf001):
    listing = read_document_listing(spark, f"{sf001}/doc_files.parquet")
    earlier = listing.where("crc32(path) % 3 > 0").withColumn(
        "content", F.when(F.expr("crc32(path) % 3 = 1"), F.concat(F.encode(F.lit("a new first page\f"), "UTF-8"), "content")).otherwise(F.col("content"))
    )
    first = index_sync.sync_embeddings(earlier, "sync_test").collect()
    assert first and {r.status for r in first} == {"new"} and all(r.encoded == r.chunks for r in first)
    stored = {r.chunk_text for r in spark.table("sync_test.gold_embeddings").collect()}
    second = index_sync.sync_embeddings(listing, "sync_test", encoder=CountingEncoder(stored)).collect()
    assert {r.status for r in second} >= {"new", "changed"}
    current = spark.table("sync_test.gold_embeddings").drop("ingestion_ts")
    rebuilt = documents.gold_embeddings(spark, sf001, database="sync_rebuilt").drop("ingestion_ts")
    assert bag(current.collect()) == bag(rebuilt.collect())
    third = index_sync.sync_embeddings(listing, "sync_test").collect()
    assert {r.status for r in third} == {"unchanged"} and sum(r.encoded for r in third) == 0
    gone = index_sync.sync_embeddings(listing.limit(0), "sync_test").collect()
    assert {r.status for r in gone} == {"removed"} and spark.table("sync_test.gold_embeddings").count() == 0


def test_question_stream_equals_batch_retrieval(spark, sf001, tmp_path):
    documents.gold_embeddings(spark, sf001, database="asked_test")
    asked = spark.read.parquet(f"{sf001}/questions.parquet").select("question_id", "asked_at", "text")
    folder, out, checkpoint = (str(tmp_path / name) for name in ("in", "out", "checkpoint"))
    for half in (0, 1):
        asked.where(F.pmod("question_id", F.lit(2)) == half).write.mode("append").parquet(folder)
        question_stream.answer_questions(
            question_stream.question_stream(spark, folder), "asked_test.gold_embeddings", out, checkpoint).awaitTermination()
    got = question_stream.read_answers(spark, out)
    batch = documents.retrieve_top_k(spark, sf001, corpus_table="asked_test.gold_embeddings")
    assert bag(got.select(*batch.columns).collect()) == bag(batch.collect())
    with pytest.raises(ValueError, match="no stored embeddings"):
        question_stream.answer_questions(question_stream.question_stream(spark, folder), "asked_test.missing", out, checkpoint)
