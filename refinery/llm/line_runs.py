"""Runs of lines repeated from earlier in the corpus.

A run is any number of neighbouring lines, one included, with two words or more
in all. In scripts without spaces between words, every letter counts as a word. Only lines that hold a word count. A line is deleted when it is part
of a run that also stands, line for line, at an earlier place.

Every such run is made up of short pieces: single lines of several words, and
pairs of neighbours of which one has a single word.
So it is enough to hash these pieces and to find the first place of each. A
single word on a line of its own goes only together with a neighbour. The first
copy of every line stays, because a deleted line always has an equal one further
ahead.

Everything is built from DataFrame functions. Documents learn which of their
pieces are first ones, so a very common line is never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.llm.rows import ROW_KEYS, free_names, row_keys, stored

_HAS_WORD = r"[^\x20\x09-\x0D]"
_UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
_HAS_WORDS = rf"[^\x20\x09-\x0D][\x20\x09-\x0D]+[^\x20\x09-\x0D]|{_UNSPACED}.*{_UNSPACED}"
_SPACES = " \t\n\x0b\f\r"


def _numbered_lines(text: Column) -> Column:
    """Lines with a word: number, hash and whether there are more words; white space at the ends of a line does not count."""
    lines = F.transform(F.split(F.coalesce(text, F.lit("")), "\n", -1), lambda line, i: F.struct(i.alias("line"), line.alias("text")))
    kept = F.filter(lines, lambda x: x["text"].rlike(_HAS_WORD))
    return F.transform(kept, lambda x: F.struct(
        x["line"].alias("line"), F.xxhash64(F.trim(x["text"], F.lit(_SPACES))).alias("hash"), x["text"].rlike(_HAS_WORDS).alias("long")))


def _pieces(lines: Column) -> Column:
    """The shortest runs as structs of hash and place: twice the index of the first line, and one more for a pair."""
    single = F.transform(lines, lambda x, i: F.when(x["long"], F.struct(x["hash"].alias("hash"), (2 * i).alias("place"))))
    pair = F.transform(lines, lambda x, i: F.when(
        ~(x["long"] & F.get(lines, i + 1)["long"]) & F.get(lines, i + 1).isNotNull(),
        F.struct(F.xxhash64(x["hash"], F.get(lines, i + 1)["hash"]).alias("hash"), (2 * i + 1).alias("place"))))
    return F.filter(F.concat(single, pair), lambda x: x.isNotNull())


def repeated_runs(docs: DataFrame) -> DataFrame:
    """One row per document with lines to delete: the row keys, doc_id, and ``lines``, their numbers from 0.

    "Earlier" is by doc_id, rows without one last, and then by place. Repeated
    rows are one document. Null, empty and blank texts have no lines, and an empty
    table has no runs.
    """
    rows = docs.groupBy("doc_id", *row_keys()).agg(F.first(_numbered_lines(F.col("text"))).alias("lines"))
    rank = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", *ROW_KEYS)
    rows = stored(rows.select(rank.alias("doc"), F.col("lines.line").alias("numbers"), _pieces(F.col("lines")).alias("pieces")))
    first = (
        rows.select("doc", F.explode("pieces").alias("p")).groupBy("p.hash").agg(F.min(F.struct("doc", "p.place")).alias("at"))
        .groupBy(*[F.col(f"at.doc.{k}").alias(k) for k in ROW_KEYS]).agg(F.collect_list("at.place").alias("first"))
    )
    keyed = rows.where(F.size("pieces") > 0).select("doc.*", "numbers", F.col("pieces.place").alias("places"))
    later = F.array_except("places", F.coalesce("first", F.array().cast("array<int>")))
    lines = F.flatten(F.transform(later, lambda p: F.slice("numbers", F.shiftright(p, 1) + 1, p % 2 + 1)))
    return (
        keyed.join(first, list(ROW_KEYS), "left").select("doc_id", *ROW_KEYS, F.array_sort(F.array_distinct(lines)).alias("lines"))
        .where(F.size("lines") > 0)
    )


def without_repeated_runs(docs: DataFrame) -> DataFrame:
    """All rows of ``docs`` with repeated runs deleted from ``text``, and ``deleted_lines``: their original numbers.

    Untouched texts stay as they are and have no deleted lines.
    """
    a, b, lines = free_names(docs, *ROW_KEYS, "deleted_lines")
    runs = repeated_runs(docs).select(F.col(ROW_KEYS[0]).alias(a), F.col(ROW_KEYS[1]).alias(b), F.col("lines").alias(lines))
    keyed = docs.select("*", *[k.alias(n) for k, n in zip(row_keys(), (a, b))]).withColumn("text", F.split("text", "\n", -1))
    # The stretches between deleted lines, each cut out of the text's lines once.
    after = F.concat(F.array(F.lit(0)), F.transform(lines, lambda i: i + 1))
    before = F.concat(F.col(lines), F.array(F.size("text")))
    kept = F.flatten(F.zip_with(after, before, lambda i, j: F.slice("text", i + 1, j - i)))
    return (
        keyed.join(runs, [a, b], "left")
        .withColumn("text", F.array_join(F.when(F.col(lines).isNull(), F.col("text")).otherwise(kept), "\n"))
        .select(*[F.col(f"`{c}`") for c in docs.columns], F.coalesce(lines, F.array().cast("array<int>")).alias(lines))
    )
