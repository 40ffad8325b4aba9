"""Jobs of the document flow: pages, chunks, embeddings, reports and retrieval.

Each job reads the paper-folder listing under ``root`` (``doc_files.parquet``:
path, modified_at, length, content) and, for retrieval, the asked questions
(``questions.parquet``). Files are selected from ``folder`` only: directly in
it, with a lower-case ``.pdf`` name.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refinery.functions.random import uniform
from refinery.functions.text import strip_ws
from refinery.operators import chunks as chunking
from refinery.operators import citations, dedup, keywords, pages, search, segments, vectors
from refinery.sources import catalog
from refinery.session import path_exists, shared_root
from refinery.sources.documents import read_document_folder, read_document_listing, read_questions

log = logging.getLogger(__name__)

DATABASE = "papers"
PAPER_FOLDER = "/volumes/papers/"
PDF_DATABASE = "pdf_papers"
PDF_FOLDER = "/volumes/pdfs/"
TOP_K = 5
CONTEXT_SEPARATOR = "\n\n"
DEFAULT_ENCODER = vectors.HashingEncoder(64)


def _spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition across the cluster when the input arrived in fewer partitions than cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, *keys)
    return df


def classified_files(spark: SparkSession, root: str, folder: str = PAPER_FOLDER) -> DataFrame:
    """Selected paper files with their decoding status and form-feed pages.

    Files come from the stored listing ``<root>/doc_files.parquet``, or, when
    there is none, from ``folder`` itself through the binaryFile source.
    """
    table = f"{root}/doc_files.parquet"
    listing = read_document_listing(spark, table) if path_exists(spark, table) else read_document_folder(spark, folder)
    return pages.classify_files(pages.select_folder_files(listing, folder))


def page_table(spark: SparkSession, root: str, folder: str = PAPER_FOLDER, ingestion_ts: str | None = None) -> DataFrame:
    """Non-blank pages of the readable paper files (not written)."""
    return pages.page_rows(
        classified_files(spark, root, folder), ingestion_ts, spread=lambda df: _spread(df, "filename", "pos")
    )


def _write_quarantine(classified: DataFrame, database: str) -> DataFrame:
    return catalog.write_table(
        pages.quarantine(classified),
        f"{database}.file_quarantine",
        comment="Paper files that give no page: empty, not UTF-8, or only blank pages",
        quality="quarantine",
    )


def _write_pages(df: DataFrame, database: str) -> DataFrame:
    return catalog.write_table(
        df, f"{database}.bronze_pages", comment="Text of each non-blank page of the paper files", quality="bronze"
    )


def _write_chunks(df: DataFrame, database: str) -> DataFrame:
    return catalog.write_table(
        df, f"{database}.silver_chunks",
        comment="Pages cut into 150-word windows sharing 30 words with their neighbours", quality="silver",
    )


def _write_embeddings(df: DataFrame, database: str) -> DataFrame:
    return catalog.write_table(
        df, f"{database}.gold_embeddings", comment="Chunks with unit-length embedding vectors", quality="gold"
    )


def _dimension(encoder, stored: DataFrame) -> int | None:
    """The encoder's declared dimension, or else the stored vectors' (one small aggregate)."""
    dim = getattr(encoder, "dim", None)
    return int(dim) if dim is not None else vectors.embedding_dimension(stored)


def bronze_pages(spark: SparkSession, root: str, database: str = DATABASE, folder: str = PAPER_FOLDER) -> DataFrame:
    """Write bronze_pages (and the file quarantine); return the page rows."""
    classified = classified_files(spark, root, folder)
    _write_quarantine(classified, database)
    rows = pages.page_rows(classified, spread=lambda df: _spread(df, "filename", "pos"))
    return _write_pages(rows, database)


def unreadable_file_report(spark: SparkSession, root: str, database: str = DATABASE, folder: str = PAPER_FOLDER) -> DataFrame:
    """Write and return the quarantine of selected files that give no page, with the reason."""
    return _write_quarantine(classified_files(spark, root, folder), database)


def silver_chunks(spark: SparkSession, root: str, database: str = DATABASE, folder: str = PAPER_FOLDER) -> DataFrame:
    """Write silver_chunks: overlapping word windows of every non-blank page."""
    return _write_chunks(chunking.silver_chunks(page_table(spark, root, folder)), database)


def gold_embeddings(
    spark: SparkSession, root: str, database: str = DATABASE, folder: str = PAPER_FOLDER, encoder=DEFAULT_ENCODER
) -> DataFrame:
    """Write gold_embeddings: every chunk with its unit-length embedding, encoded on the executors."""
    chunk_rows = _spread(chunking.silver_chunks(page_table(spark, root, folder)), "chunk_id")
    stored = _write_embeddings(vectors.embed(chunk_rows, encoder), database)
    log.info("embedding dimension %s (%s)", _dimension(encoder, stored), encoder.name)
    return stored


def document_refresh(
    spark: SparkSession, root: str, database: str = DATABASE, folder: str = PAPER_FOLDER, encoder=DEFAULT_ENCODER
) -> DataFrame:
    """Rebuild bronze_pages, silver_chunks and gold_embeddings in order, each from the stored layer before.

    Every table is replaced as a whole, so a rerun after a stop leaves no partial
    or doubled rows.
    """
    bronze = bronze_pages(spark, root, database, folder)
    silver = _write_chunks(chunking.silver_chunks(bronze), database)
    gold = _write_embeddings(vectors.embed(_spread(silver, "chunk_id"), encoder), database)
    log.info("embedding dimension %s (%s)", _dimension(encoder, gold), encoder.name)
    return gold


def strip_bibliography(spark: SparkSession, root: str, folder: str = PAPER_FOLDER) -> DataFrame:
    """Pages with each file's bibliography removed (from its last heading line on)."""
    files = _spread(classified_files(spark, root, folder), "path")
    return pages.strip_bibliography_files(files)


def bibliography_report(spark: SparkSession, root: str, folder: str = PAPER_FOLDER) -> DataFrame:
    """Per file with a bibliography heading: where it starts, pages dropped, characters removed."""
    files = _spread(classified_files(spark, root, folder), "path")
    return pages.bibliography_report_files(files)


def citation_links(spark: SparkSession, root: str, database: str = DATABASE, folder: str = PAPER_FOLDER) -> DataFrame:
    """Write the citation table: every bibliography entry with the work it cites and how many papers cite that work."""
    files = _spread(classified_files(spark, root, folder), "path")
    entries = citations.bibliography_entries(pages.cut_file_pages(files, ""))
    return catalog.write_table(
        citations.citation_links(entries), f"{database}.citations",
        comment="Entries of the papers' bibliographies and the works they cite", quality="gold",
    )


def topic_segments(spark: SparkSession, root: str, folder: str = PAPER_FOLDER) -> DataFrame:
    """Papers without their bibliographies, cut into passages where the subject changes."""
    return segments.topic_segments(strip_bibliography(spark, root, folder))


def document_corpus_report(spark: SparkSession, root: str, folder: str = PAPER_FOLDER) -> DataFrame:
    """Per file that decodes as UTF-8: total, kept and blank pages, words, chunks and characters."""
    return chunking.file_profile(classified_files(spark, root, folder))


def exact_duplicate_chunks(spark: SparkSession, root: str, folder: str = PAPER_FOLDER) -> DataFrame:
    """Chunk texts occurring in two or more files."""
    return dedup.exact_duplicate_chunks(chunking.silver_chunks(page_table(spark, root, folder)))


def near_duplicate_documents(spark: SparkSession, root: str, folder: str = PAPER_FOLDER) -> DataFrame:
    """Pairs of files that are near copies by word 5-gram Jaccard similarity."""
    files = _spread(classified_files(spark, root, folder), "path")
    return dedup.near_duplicate_documents(dedup.file_shingles_from_files(files))


# ── PDF papers ──────────────────────────────────────────────────────────────


def _pdf_files(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Selected PDF files with their page texts, extracted once into the shared checkpoint folder."""
    shared_root(spark)
    files = pages.select_folder_files(read_document_listing(spark, f"{root}/pdf_files.parquet"), folder)
    return pages.classify_with_extractor(_spread(files, "path")).checkpoint(eager=True)


def pdf_text_extraction(spark: SparkSession, root: str, folder: str = PDF_FOLDER) -> DataFrame:
    """Text of every non-blank page of the PDF files, read on the executors."""
    return pages.page_rows(_pdf_files(spark, root, folder))


def pdf_corpus_refresh(
    spark: SparkSession, root: str, database: str = PDF_DATABASE, folder: str = PDF_FOLDER, encoder=DEFAULT_ENCODER
) -> DataFrame:
    """Rebuild the page, chunk and embedding tables of the PDF papers, without their bibliographies.

    Files that give no page are listed with their path in file_quarantine. Each
    table is replaced once its successor is complete, so a failed run leaves the
    earlier ones readable.
    """
    files = _pdf_files(spark, root, folder)
    _write_quarantine(files, database)
    bronze = _write_pages(pages.strip_bibliography_files(files), database)
    silver = _write_chunks(chunking.silver_chunks(bronze), database)
    return _write_embeddings(vectors.embed(_spread(silver, "chunk_id"), encoder), database)


# ── checks and retrieval ────────────────────────────────────────────────────


def chunk_spot_check(
    spark: SparkSession, root: str, folder: str = PAPER_FOLDER, k: int = 5, seed: int = 42, chunk_table: str | None = None
) -> DataFrame:
    """``k`` random chunks of every file (all, if it has fewer), for a person to check extraction and chunking.

    The draw depends on the seed and the chunk alone, not on other files or the
    partitioning. ``chunk_table`` names a stored silver_chunks table to draw from
    instead of cutting the files again.
    """
    rows = spark.table(chunk_table) if chunk_table else chunking.silver_chunks(page_table(spark, root, folder))
    draw = Window.partitionBy("filename").orderBy(uniform(seed, "spot check", F.col("chunk_id")), "chunk_id")
    drawn = rows.withColumn("place", F.row_number().over(draw)).where(F.col("place") <= k)
    return drawn.select("chunk_id", "filename", "page_number", "word_count", "chunk_text")


def keyword_top_k(
    spark: SparkSession, root: str, folder: str = PAPER_FOLDER, k: int = TOP_K, chunk_table: str | None = None
) -> DataFrame:
    """Keyword search beside the embeddings: per question the k chunks with the highest BM25 score."""
    rows = spark.table(chunk_table) if chunk_table else chunking.silver_chunks(page_table(spark, root, folder))
    return keywords.top_k_keywords(read_questions(spark, f"{root}/questions.parquet"), rows, k)


def asked_questions(spark: SparkSession, root: str) -> DataFrame:
    """Questions with text: trimmed, NULL and whitespace-only texts left out."""
    return with_text(read_questions(spark, f"{root}/questions.parquet"))


def with_text(questions: DataFrame) -> DataFrame:
    """Questions with their text trimmed; those without text are left out."""
    return questions.select("question_id", "asked_at", strip_ws(F.col("text")).alias("text")).where(F.length("text") > 0)


def question_embeddings(spark: SparkSession, root: str, encoder=DEFAULT_ENCODER) -> DataFrame:
    """Each asked question with its unit-length embedding from the chunk encoder."""
    return vectors.embed(asked_questions(spark, root), encoder, col="text")


def _chunk_vectors(spark: SparkSession, root: str, folder: str, encoder, corpus_table: str | None = None) -> DataFrame:
    """Chunk embeddings: a stored gold table when named, else computed once into the shared checkpoint folder."""
    if corpus_table:
        return spark.table(corpus_table)
    shared_root(spark)
    chunk_rows = _spread(chunking.silver_chunks(page_table(spark, root, folder)), "chunk_id")
    return vectors.embed(chunk_rows, encoder).checkpoint(eager=True)


def retrieve_top_k(
    spark: SparkSession, root: str, folder: str = PAPER_FOLDER, encoder=DEFAULT_ENCODER, k: int = TOP_K,
    corpus_table: str | None = None,
) -> DataFrame:
    """Exact search: per question, the k chunks with the highest dot product, ties by chunk_id.

    ``corpus_table`` names a stored gold_embeddings table to search instead of
    embedding the chunks again; it must come from the same encoder.
    """
    corpus = _chunk_vectors(spark, root, folder, encoder, corpus_table)
    return search.top_k_exact(question_embeddings(spark, root, encoder), corpus, k)


def ann_retrieve_top_k(
    spark: SparkSession, root: str, folder: str = PAPER_FOLDER, encoder=DEFAULT_ENCODER, k: int = TOP_K,
    corpus_table: str | None = None,
) -> DataFrame:
    """Approximate search: candidates by sign-code Hamming distance, re-ranked by the exact score."""
    corpus = _chunk_vectors(spark, root, folder, encoder, corpus_table)
    return search.top_k_binary(question_embeddings(spark, root, encoder), corpus, k)


def answer_context(
    spark: SparkSession, root: str, folder: str = PAPER_FOLDER, encoder=DEFAULT_ENCODER, k: int = TOP_K,
    corpus_table: str | None = None,
) -> DataFrame:
    """Per answered question: the retrieved chunk ids and texts, in rank order, as one context."""
    corpus = _chunk_vectors(spark, root, folder, encoder, corpus_table)
    hits = search.top_k_exact(question_embeddings(spark, root, encoder), corpus, k)
    texts = corpus.select("chunk_id", "chunk_text", "word_count")
    joined = hits.join(texts, "chunk_id").join(asked_questions(spark, root).select("question_id", "text"), "question_id")
    grouped = joined.groupBy("question_id").agg(
        F.first("text").alias("question"),
        F.sort_array(F.collect_list(F.struct("rank", "chunk_id", "chunk_text"))).alias("hits"),
        F.sum("word_count").cast("long").alias("n_words"),
    )
    return grouped.select(
        "question_id", "question",
        F.transform("hits", lambda h: h["chunk_id"]).alias("chunk_ids"),
        F.array_join(F.transform("hits", lambda h: h["chunk_text"]), CONTEXT_SEPARATOR).alias("context"),
        "n_words",
    )
