"""Pages → overlapping word chunks, as native array expressions (no Python UDF).

With n words, chunk i starts at word ``i·(size − overlap)`` and covers up to
``size`` words; chunking stops after the first chunk that reaches the last word,
so there are ``max(1, ceil((n − overlap) / (size − overlap)))`` chunks. Positions
are 0-based and inclusive, and restart on every page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.functions.text import split_words, strip_ws

CHUNK_SIZE = 150
OVERLAP = 30


def _check(size: int, overlap: int) -> int:
    if not 0 <= overlap < size:
        raise ValueError("need 0 <= overlap < size")
    return size - overlap


def chunk_starts(n: Column, size: int = CHUNK_SIZE, overlap: int = OVERLAP) -> Column:
    step = _check(size, overlap)
    return F.sequence(F.lit(0), F.greatest(n - overlap - 1, F.lit(0)), F.lit(step))


def chunk_count(n: Column, size: int = CHUNK_SIZE, overlap: int = OVERLAP) -> Column:
    """Number of chunks of a page with n words (0 when n is 0)."""
    step = _check(size, overlap)
    return F.when(n > 0, F.greatest(F.lit(1), F.ceil((n - overlap) / F.lit(step)).cast("int"))).otherwise(0)


def chunk_windows(words: Column, size: int = CHUNK_SIZE, overlap: int = OVERLAP) -> Column:
    """array<struct<chunk_index, chunk_text, word_count, start_word, end_word>> of a word array."""
    step = _check(size, overlap)
    n = F.size(words)

    def one(start: Column) -> Column:
        end = F.least(start + (size - 1), n - 1)
        return F.struct(
            (start / F.lit(step)).cast("int").alias("chunk_index"),
            F.array_join(F.slice(words, start + 1, size), " ").alias("chunk_text"),
            (end - start + 1).cast("int").alias("word_count"),
            start.cast("int").alias("start_word"),
            end.cast("int").alias("end_word"),
        )

    return F.when(n > 0, F.transform(chunk_starts(n, size, overlap), one))


def chunk_id(*cols: Column, sep: str = "_") -> Column:
    return F.concat_ws(sep, *[c.cast("string") for c in cols])


def silver_chunks(pages: DataFrame, size: int = CHUNK_SIZE, overlap: int = OVERLAP) -> DataFrame:
    """One row per chunk of every page; chunks never cross pages."""
    with_words = pages.select(
        "filename", "page_number", "total_pages", "ingestion_ts",
        split_words(strip_ws(F.col("raw_text"))).alias("words"),
    )
    exploded = with_words.select(
        "filename", "page_number", "total_pages", "ingestion_ts",
        F.inline(chunk_windows(F.col("words"), size, overlap)),
    )
    return exploded.select(
        chunk_id(F.col("filename"), F.col("page_number"), F.col("chunk_index")).alias("chunk_id"),
        "filename", "page_number", "total_pages", "chunk_index", "chunk_text", "word_count",
        "start_word", "end_word", "ingestion_ts",
    )


def file_profile(classified: DataFrame, size: int = CHUNK_SIZE, overlap: int = OVERLAP) -> DataFrame:
    """Per file that decodes as UTF-8 (empty and all-blank files included): pages, kept pages, words,
    characters and chunks, from the file's own row.

    Uses the same stripping, word splitting and chunk arithmetic as the page
    and chunk layers, without exploding or shuffling.
    """
    readable = classified.where(F.col("status").isin("readable", "blank", "empty"))
    kept = readable.select(
        "filename",
        "total_pages",
        F.filter(F.transform(F.col("pages"), lambda p: strip_ws(p)), lambda p: F.length(p) > 0).alias("kept"),
    )
    counted = kept.select(
        "filename", "total_pages", "kept", F.transform("kept", lambda p: F.size(split_words(p))).alias("counts")
    )
    return counted.select(
        "filename",
        F.col("total_pages").cast("int").alias("total_pages"),
        F.size("kept").cast("long").alias("kept_pages"),
        (F.col("total_pages") - F.size("kept")).cast("long").alias("blank_pages"),
        F.aggregate("counts", F.lit(0).cast("long"), lambda acc, c: acc + c).alias("words"),
        F.aggregate("counts", F.lit(0).cast("long"), lambda acc, c: acc + chunk_count(c, size, overlap)).alias("chunks"),
        F.aggregate("kept", F.lit(0).cast("long"), lambda acc, p: acc + F.length(p)).alias("chars"),
    )
