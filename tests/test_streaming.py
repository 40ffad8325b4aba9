"""Streaming jobs: exactly-once results across restarts and replayed batches."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from refinery.plans.tabular import stats_rows
from refinery.sources.landing import LANDING_SCHEMA
from refinery.streaming import documents as doc_stream
from tests.conftest import bag


def _rows(spark, files):
    """Made-up landing rows for the test: n rows per named delivery file, one day apart."""
    t0 = dt.datetime(2024, 1, 1)
    out = []
    for i, (name, n) in enumerate(files):
        for j in range(n):
            out.append((name, t0 + dt.timedelta(days=i), 20.0 + j, 50.0 + (j % 3), 70.0 + j, 100.0 * j, "MSc" if j % 2 else "Ba",
                        "M" if j % 3 else "F", 60.0 + j % 7, f"p{i}-{j}", "2023-01-05", 1.0 + j * 0.5 + (j % 4)))
    return spark.createDataFrame(out, LANDING_SCHEMA)


def _deliver(df, folder, stamp):
    """Append one delivery as its own parquet file with a later modification time."""
    local = folder
    before = set(os.listdir(local)) if os.path.isdir(local) else set()
    df.coalesce(1).write.mode("append").parquet(folder)
    for name in set(os.listdir(local)) - before:
        if name.endswith(".parquet"):
            os.utime(os.path.join(local, name), (stamp, stamp))


FILES = [("/landing/drop_00001/dataset1.csv", 30), ("/landing/drop_00001/dataset2.csv", 25),
         ("/landing/drop_00001/Dataset3.csv", 5), ("/landing/drop_00002/dataset01.csv", 12),
         ("/landing/drop_00002/dataset2.csv.bak", 4), ("/landing/drop_00003/dataset3.csv", 40)]


def test_pages_stream_matches_batch(spark, tmp_path):
    # Made-up files for the test; bad.pdf is deliberately invalid UTF-8.
    contents = {
        "/volumes/papers/a.pdf": "one two three\fREFERENCES\n1. x".encode(),
        "/volumes/papers/b.pdf": " ".join(f"w{i}" for i in range(400)).encode(),
        "/volumes/papers/bad.pdf": b"\xff\xfe\xfd",
        "/volumes/papers/notes.txt": b"skip me",
        "/volumes/papers/archive/c.pdf": b"skip me too",
    }
    listing = spark.createDataFrame(
        [(p, dt.datetime(2024, 1, 1 + i), len(c), bytearray(c)) for i, (p, c) in enumerate(contents.items())],
        doc_stream.LISTING_DDL,
    )
    log, out = str(tmp_path / "log"), str(tmp_path / "out")
    for i, p in enumerate(contents):
        _deliver(listing.where(F.col("path") == p), log, 1_700_000_000 + i)
    doc_stream.ingest_pages(doc_stream.listing_stream(spark, log, 2), "/volumes/papers/", out, str(tmp_path / "ck")).awaitTermination()
    from refinery.operators import chunks as chunking
    from refinery.operators import pages

    classified = pages.classify_files(pages.select_folder_files(listing, "/volumes/papers/"))
    expected = chunking.silver_chunks(pages.page_rows(classified, "ts")).drop("ingestion_ts")
    assert bag(doc_stream.read_chunks(spark, out).drop("ingestion_ts").collect()) == bag(expected.collect())
    assert [r.filename for r in doc_stream.read_quarantine(spark, out).collect()] == ["bad.pdf"]
    assert doc_stream.read_pages(spark, out).count() == pages.page_rows(classified, "ts").count()
