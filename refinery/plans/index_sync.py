"""Keeping the stored embeddings in step with a changing paper folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.operators import chunks as chunking
from refinery.operators import pages, vectors
from refinery.plans.documents import DATABASE, DEFAULT_ENCODER, PAPER_FOLDER
from refinery.session import shared_root
from refinery.sources import catalog


def sync_embeddings(listing: DataFrame, database: str = DATABASE, folder: str = PAPER_FOLDER, encoder=DEFAULT_ENCODER) -> DataFrame:
    """Bring ``database``.gold_embeddings up to date with ``listing``; return what changed per file.

    embedded_files remembers the digest of every file that the stored embeddings
    were made from. Only new and changed files are cut into chunks, and only chunk
    texts that no stored row holds are encoded, each once. Rows of unchanged files
    stay as they are. The embeddings are replaced before embedded_files, so after
    a failure in between the same files are simply processed again. Without
    stored tables, every file is new.

    Columns: filename, status (new, changed, unchanged, removed), chunks, reused
    and encoded, for every file with chunks before or now.
    """
    spark = listing.sparkSession
    shared_root(spark)
    gold, manifest = f"{database}.gold_embeddings", f"{database}.embedded_files"
    files = pages.select_folder_files(listing, folder)
    now = files.select("filename", F.sha2("content", 256).alias("digest"))
    known = spark.catalog.tableExists(gold) and spark.catalog.tableExists(manifest)
    before = spark.table(manifest) if known else spark.createDataFrame([], "filename string, digest string, chunks long")
    status = (
        F.when(F.col("b.filename").isNull(), "new").when(F.col("n.filename").isNull(), "removed")
        .when(F.col("n.digest") == F.col("b.digest"), "unchanged").otherwise("changed")
    )
    compared = now.alias("n").join(before.alias("b"), F.col("n.filename") == F.col("b.filename"), "full_outer").select(
        F.coalesce("n.filename", "b.filename").alias("filename"), status.alias("status"), F.col("n.digest").alias("digest"),
        F.coalesce("b.chunks", F.lit(0).cast("long")).alias("chunks_before"),
    ).checkpoint(eager=True)

    todo = files.join(compared.where("status in ('new', 'changed')").select("filename"), "filename", "left_semi")
    fresh = chunking.silver_chunks(pages.page_rows(pages.classify_files(todo)))
    columns = [*fresh.columns, "embedding"]
    fresh = fresh.withColumn("text_key", F.xxhash64("chunk_text")).checkpoint(eager=True)
    if known:
        stored = spark.table(gold).select(F.xxhash64("chunk_text").alias("text_key"), "chunk_text", "embedding")
        stored = stored.join(fresh.select("text_key").distinct(), "text_key", "left_semi").dropDuplicates(["text_key", "chunk_text"])
        looked_up = fresh.join(stored, ["text_key", "chunk_text"], "left")
    else:
        looked_up = fresh.withColumn("embedding", F.lit(None).cast("array<float>"))
    looked_up = looked_up.checkpoint(eager=True)
    reused = looked_up.where(F.col("embedding").isNotNull()).select(columns)
    encoded = vectors.embed(looked_up.where(F.col("embedding").isNull()).drop("embedding"), encoder, distinct=True).select(columns)

    counts = looked_up.groupBy("filename").agg(
        F.count(F.lit(1)).alias("chunks"), F.count("embedding").alias("reused")
    )
    unchanged = F.col("status") == "unchanged"
    report = compared.join(counts, "filename", "left").select(
        "filename", "status", "digest", "chunks_before",
        F.when(unchanged, F.col("chunks_before")).otherwise(F.coalesce("chunks", F.lit(0).cast("long"))).alias("chunks"),
        F.when(unchanged, F.col("chunks_before")).otherwise(F.coalesce("reused", F.lit(0).cast("long"))).alias("reused"),
    ).checkpoint(eager=True)

    if not known or report.where(~unchanged).limit(1).count():
        rows = reused.unionByName(encoded)
        if known:
            stays = report.where(unchanged).select("filename")
            rows = rows.unionByName(spark.table(gold).select(columns).join(stays, "filename", "left_semi"))
        catalog.write_table(rows, gold, comment="Chunks with unit-length embedding vectors", quality="gold")
        catalog.write_table(
            report.where("status != 'removed'").select("filename", "digest", "chunks"), manifest,
            comment="Files that gold_embeddings was made from, with their digests", quality="gold",
        )
    return report.where("chunks > 0 or chunks_before > 0").select(
        "filename", "status", "chunks", "reused", (F.col("chunks") - F.col("reused")).alias("encoded")
    )
