"""Duplicate detection over chunks and documents.

* Exact: chunk texts shared by two or more files, found with one grouped
  aggregation (combined map-side, so a very common text costs one partial row
  per partition).
* Near: document pairs whose sets of word 5-grams overlap, found by MinHash
  with banding (locality-sensitive hashing) and then verified with the exact
  Jaccard similarity of the two shingle sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.functions.text import split_words, strip_ws
from refinery.session import shared_root

SHINGLE_WORDS = 5
BANDS = 16
ROWS_PER_BAND = 4
THRESHOLD = 0.8


def exact_duplicate_chunks(chunks: DataFrame) -> DataFrame:
    """Chunk texts found in two or more files: files, occurrences and the least chunk_id."""
    return (
        chunks.groupBy("chunk_text")
        .agg(
            F.count_distinct("filename").alias("files"),
            F.count(F.lit(1)).alias("occurrences"),
            F.min("chunk_id").alias("first_chunk_id"),
        )
        .where(F.col("files") >= 2)
    )


def _shingle_hashes(words: F.Column, width: int) -> F.Column:
    n = F.size(words)
    return F.array_distinct(
        F.transform(
            F.sequence(F.lit(1), n - (width - 1)),
            lambda i: F.xxhash64(F.array_join(F.slice(words, i, width), " ")),
        )
    )


def file_shingles(pages: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """Per file: the distinct hashes of its ``width``-word shingles, words taken across pages in order.

    Works on page rows (for example a stored page table): the pages of a file are
    gathered into one row, bounded by the largest file. Files with fewer than
    ``width`` words are left out.
    """
    words_of_page = split_words(strip_ws(F.col("raw_text"))).alias("w")
    per_page = pages.select("filename", F.struct("page_number", words_of_page).alias("p"))
    files = per_page.groupBy("filename").agg(F.sort_array(F.collect_list("p")).alias("ps"))
    words = files.select("filename", F.flatten(F.transform("ps", lambda p: p["w"])).alias("words"))
    return words.where(F.size("words") >= width).select("filename", _shingle_hashes(F.col("words"), width).alias("shingles"))


def file_shingles_from_files(classified: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """Per readable file, from its own row: the distinct hashes of its shingles, across pages in order.

    Uses the same stripping and word splitting as the page and chunk layers;
    blank pages contribute no words. No shuffle and no regrouping of pages.
    """
    readable = classified.where(F.col("status") == "readable")
    kept = F.filter(F.transform(F.col("pages"), lambda p: strip_ws(p)), lambda p: F.length(p) > 0)
    words = readable.select("filename", F.flatten(F.transform(kept, lambda p: split_words(p))).alias("words"))
    return words.where(F.size("words") >= width).select("filename", _shingle_hashes(F.col("words"), width).alias("shingles"))


def minhash_bands(shingles: DataFrame, bands: int = BANDS, rows: int = ROWS_PER_BAND) -> DataFrame:
    """One row per file and band: the hash of that band's MinHash values."""
    exploded = shingles.select("filename", F.explode("shingles").alias("s"))
    mins = [F.min(F.xxhash64(F.lit(i), F.col("s"))).alias(f"m{i}") for i in range(bands * rows)]
    sig = exploded.groupBy("filename").agg(*mins)
    band_cols = [
        F.struct(F.lit(b).alias("band"), F.xxhash64(*[F.col(f"m{b * rows + r}") for r in range(rows)]).alias("bucket"))
        for b in range(bands)
    ]
    return sig.select("filename", F.explode(F.array(*band_cols)).alias("x")).select("filename", "x.band", "x.bucket")


def near_duplicate_documents(
    shingles: DataFrame,
    threshold: float = THRESHOLD,
    bands: int = BANDS,
    rows: int = ROWS_PER_BAND,
) -> DataFrame:
    """Pairs of files (file_a < file_b) whose exact shingle Jaccard similarity is at least ``threshold``.

    ``shingles`` has one row per file: ``filename`` and ``shingles`` (see
    :func:`file_shingles_from_files` and :func:`file_shingles`).

    Files with identical shingle sets are first collapsed to one representative
    (by a 256-bit digest of the sorted set), so a group of copies enters the
    banding join once. Candidates are representatives sharing a band bucket;
    with 16 bands of 4 a pair at similarity 0.9 is missed with probability below
    1e-7. Candidates are checked with the exact Jaccard similarity, then expanded
    back to the files they stand for. Every pair inside a group of copies has
    similarity 1 and belongs in the result, so that part of the output is as
    large as the report itself.
    """
    shared_root(shingles.sparkSession)
    digest = F.sha2(F.array_join(F.transform(F.array_sort("shingles"), lambda x: x.cast("string")), ","), 256)
    # Shingle sets feed the signatures, the exact check and the expansion: compute them once.
    sh = shingles.withColumn("set_id", digest).checkpoint(eager=True)
    members = sh.select("filename", "set_id")
    reps = sh.groupBy("set_id").agg(F.min("filename").alias("filename"), F.first("shingles").alias("shingles"))
    banded = minhash_bands(reps.select("filename", "shingles"), bands, rows)
    a, b = banded.alias("a"), banded.alias("b")
    cand = (
        a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.bucket") == F.col("b.bucket")))
        .where(F.col("a.filename") < F.col("b.filename"))
        .select(F.col("a.filename").alias("rep_a"), F.col("b.filename").alias("rep_b"))
        .distinct()
    )
    ra = reps.select(F.col("filename").alias("rep_a"), F.col("set_id").alias("set_a"), F.col("shingles").alias("sa"))
    rb = reps.select(F.col("filename").alias("rep_b"), F.col("set_id").alias("set_b"), F.col("shingles").alias("sb"))
    similar = (
        cand.join(ra, "rep_a")
        .join(rb, "rep_b")
        .select("set_a", "set_b", (F.size(F.array_intersect("sa", "sb")) / F.size(F.array_union("sa", "sb"))).alias("jaccard"))
        .where(F.col("jaccard") >= threshold)
    )
    ma = members.select(F.col("filename").alias("fa"), F.col("set_id").alias("set_a"))
    mb = members.select(F.col("filename").alias("fb"), F.col("set_id").alias("set_b"))
    across = similar.join(ma, "set_a").join(mb, "set_b").select(
        F.least("fa", "fb").alias("file_a"), F.greatest("fa", "fb").alias("file_b"), "jaccard"
    )
    copies = (
        ma.join(mb, F.col("set_a") == F.col("set_b"))
        .where(F.col("fa") < F.col("fb"))
        .select(F.col("fa").alias("file_a"), F.col("fb").alias("file_b"), F.lit(1.0).alias("jaccard"))
    )
    return across.unionByName(copies)
