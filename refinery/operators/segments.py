"""Passages of papers between changes of subject, found by how the vocabulary changes along the text.

The words of a file form blocks of equal length. At every boundary between two blocks
the word counts before and after it are compared; a boundary less similar than those
around it lies in a valley, and the deep valleys start new passages.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.functions.text import split_words, strip_ws

BLOCK_WORDS = 20
SIDE_BLOCKS = 10  # blocks compared on each side, and boundaries searched for the rims of a valley
APART = 5  # of boundaries this close, only the deepest starts a passage

_SCHEMA = "filename string, segment int, first_page int, last_page int, word_count int, segment_text string"


def similarities(blocks: list[np.ndarray], side: int = SIDE_BLOCKS) -> np.ndarray:
    """Cosine of the word counts before and after each boundary; blocks hold word numbers from 0.

    The counts slide along the text, so the work grows with its length only.
    """
    vocabulary = 1 + max((int(b.max()) for b in blocks if len(b)), default=0)
    before, after = [0] * vocabulary, [0] * vocabulary
    dot = before_squares = after_squares = 0
    blocks = [b.tolist() for b in blocks]
    for word in chain.from_iterable(blocks[:side]):
        after_squares += 2 * after[word] + 1
        after[word] += 1
    found = []
    for at in range(1, len(blocks)):
        for word in blocks[at - 1]:
            after[word] -= 1
            after_squares -= 2 * after[word] + 1
            dot += after[word] - before[word]
            before_squares += 2 * before[word] + 1
            before[word] += 1
        for word in blocks[at + side - 1] if at + side <= len(blocks) else ():
            dot += before[word]
            after_squares += 2 * after[word] + 1
            after[word] += 1
        for word in blocks[at - side - 1] if at > side else ():
            dot -= after[word]
            before[word] -= 1
            before_squares -= 2 * before[word] + 1
        found.append(dot / (before_squares * after_squares) ** 0.5 if before_squares and after_squares else 0.0)
    return np.round(found, 6)


def subject_changes(similarity: np.ndarray, reach: int = SIDE_BLOCKS, apart: int = APART) -> list[int]:
    """Boundaries (numbered from 0) that start a passage: valleys deeper than usual in the file and than their neighbours."""
    if not len(similarity):
        return []

    def highest(values: np.ndarray) -> np.ndarray:
        padded = np.concatenate([np.full(reach, -np.inf), values])
        return np.lib.stride_tricks.sliding_window_view(padded, reach + 1).max(axis=1)

    depth = np.round(highest(similarity) + highest(similarity[::-1])[::-1] - 2 * similarity, 6)
    deep = np.flatnonzero(depth > depth.mean() + depth.std() / 2)
    return [int(i) for i in deep
            if depth[i] > depth[max(i - apart, 0):i].max(initial=-np.inf) and depth[i] >= depth[i:i + apart + 1].max()]


def _segment_file(pages: pd.DataFrame) -> pd.DataFrame:
    pages = pages.sort_values("page_number")
    words = list(chain.from_iterable(pages["words"]))
    page = np.repeat(pages["page_number"].to_numpy(), [len(w) for w in pages["words"]])
    compared = np.array(list(chain.from_iterable(pages["compared"])), dtype=object)
    numbers, _ = pd.factorize(compared)
    numbers[compared == ""] = -1
    blocks = [b[b >= 0] for b in (numbers[i:i + BLOCK_WORDS] for i in range(0, len(words), BLOCK_WORDS))]
    starts = [0, *((i + 1) * BLOCK_WORDS for i in subject_changes(similarities(blocks)))]
    rows = [
        (pages["filename"].iloc[0], i, page[a], page[b - 1], b - a, " ".join(words[a:b]))
        for i, (a, b) in enumerate(zip(starts, [*starts[1:], len(words)]))
    ]
    return pd.DataFrame(rows, columns=["filename", "segment", "first_page", "last_page", "word_count", "segment_text"])


def topic_segments(pages: DataFrame) -> DataFrame:
    """Cut each file's pages (filename, page_number, raw_text) into passages of one subject each.

    Words compare in lower case by their letters, marks and digits; words without any do
    not count. The passages of a file hold all its words in order. Files without words give
    no row. A file's text is held by one task, as when it was read.
    """
    words = split_words(strip_ws(F.col("raw_text")))
    compared = F.transform("words", lambda w: F.regexp_replace(F.lower(w), r"[^\p{L}\p{M}\p{Nd}]", ""))
    rows = pages.select("filename", "page_number", words.alias("words")).where(F.size("words") > 0)
    return rows.withColumn("compared", compared).groupBy("filename").applyInPandas(_segment_file, _SCHEMA)
