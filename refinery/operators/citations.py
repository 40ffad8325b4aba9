"""Entries of cut bibliographies, and which of them cite the same work despite typing differences.

Comparing every entry with every other is out of the question, and any fixed key
(author, year) can hold the typing error. Instead, every entry is listed once for each
of its words, as the text from that word on, and the list is sorted. Two spellings of
one work agree over some longer stretch, which brings them together in the sorted list.
Only neighbours there are compared in full.
"""

from __future__ import annotations

from collections import deque

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refinery.functions.text import WHITESPACE_CLASS, strip_ws
from refinery.operators.components import connected_components
from refinery.session import shared_root

ENTRY_MARK = rf"^{WHITESPACE_CLASS}*\[[0-9]+\]"
# Two entries cite the same work when at most this share of the longer one differs.
MAX_DIFFERENCE = 0.1
NEIGHBOURS = 4
SORTED_CHARS = 60
USUAL_LENGTHS = (128, 256, 512)


def bibliography_entries(cut_pages: DataFrame) -> DataFrame:
    """The numbered entries in the text cut from each file: filename, entry (from 1), citation.

    ``cut_pages`` are located pages (see :func:`refinery.operators.pages.cut_file_pages`).
    """
    lines = F.split("raw_text", "\n", -1)
    after_heading = F.when(F.col("page_number") == F.col("heading_page"), F.col("heading_line")).otherwise(0)
    cut = cut_pages.where(F.col("page_number") >= F.col("heading_page")).select(
        "filename", "page_number", after_heading.alias("start"), F.posexplode(lines).alias("line", "text"))
    entries = cut.where((F.col("line") >= F.col("start")) & F.col("text").rlike(ENTRY_MARK))
    in_order = Window.partitionBy("filename").orderBy("page_number", "line")
    return entries.select("filename", F.row_number().over(in_order).alias("entry"),
                          strip_ws(F.regexp_replace("text", ENTRY_MARK, "")).alias("citation"))


def _letters(text: str) -> np.ndarray:
    return np.bincount(np.frombuffer(text.encode("utf-32-le"), "<u4") % 64, minlength=64)


def _neighbours(max_difference: float):
    """Pairs of different texts at most ``NEIGHBOURS`` places apart in the sorted list that have similar letters.

    Every letter that one text has more of than the other takes an edit.
    """

    def run(batches):
        recent: deque[tuple[str, np.ndarray]] = deque(maxlen=NEIGHBOURS)
        for batch in batches:
            pairs = set()
            for text in batch["text"].to_pylist():
                if any(text == other for other, _ in recent):
                    continue
                letters = _letters(text)
                for other, others in recent:
                    more = letters - others
                    if max(more[more > 0].sum(), -more[more < 0].sum()) <= max(len(text), len(other)) * max_difference + 1e-9:
                        pairs.add((min(text, other), max(text, other)))
                recent.append((text, letters))
            pairs = sorted(pairs)
            yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.string()) for i in (0, 1)], names=["a", "b"])

    return run


def same_work(texts: DataFrame, max_difference: float = MAX_DIFFERENCE) -> DataFrame:
    """Each distinct ``text`` with the first text (in binary order) that it is linked to: text, work_text."""
    shared_root(texts.sparkSession)
    texts = texts.select("text").distinct().checkpoint()
    starts = F.filter(F.sequence(F.lit(1), F.greatest(F.length("text"), F.lit(1))),
                      lambda i: (i == 1) | (F.substring("text", i - 1, F.lit(1)) == " "))
    listed = texts.select("text", F.explode(starts).alias("start")).select(
        "text", F.substring("text", F.col("start"), F.lit(SORTED_CHARS)).alias("from_word"))
    pairs = (
        listed.repartitionByRange("from_word").sortWithinPartitions("from_word", "text").select("text")
        .mapInArrow(_neighbours(max_difference), "a string, b string").distinct()
    )
    longer = F.greatest(F.length("a"), F.length("b"))
    distance = F.levenshtein("a", "b")
    for length in reversed(USUAL_LENGTHS):  # a distance that is only of interest up to a limit takes less time
        distance = F.when(longer <= length, F.levenshtein("a", "b", int(length * max_difference) + 1)).otherwise(distance)
    near = distance.between(0, F.floor(longer * F.lit(max_difference) + F.lit(1e-9)))
    linked = connected_components(pairs.where(near))
    return texts.join(linked.withColumnRenamed("node", "text"), "text", "left").select(
        "text", F.coalesce("component", "text").alias("work_text"))


def citation_links(entries: DataFrame) -> DataFrame:
    """Every entry with its work and the number of files citing that work: filename, entry, citation, work, cited_by.

    Entries compare ignoring case and the kind and length of white space. ``work``
    is a digest of one of the work's spellings.
    """
    compared = F.regexp_replace(F.lower("citation"), f"{WHITESPACE_CLASS}+", " ")
    keyed = entries.withColumn("text", compared)
    works = same_work(keyed)
    found = keyed.join(works, "text").select("filename", "entry", "citation", F.md5("work_text").alias("work"))
    cited = found.groupBy("work").agg(F.count_distinct("filename").alias("cited_by"))
    return found.join(cited, "work").select("filename", "entry", "citation", "work", "cited_by")
