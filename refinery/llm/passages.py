"""Repeated passages: hashed sentences that occurred earlier in the corpus, in runs long enough to be copied text.

Lines are cut into sentences, and each sentence is normalised (lower case,
single spaces) and hashed. All equal hashes are grouped over the whole corpus,
and the occurrence in the document with the smallest doc_id stays. A single
repeated sentence may be chance or a common phrase; a run of neighbouring
repeated sentences with at least ``MIN_WORDS`` words is a copied passage and is
removed. Offsets always refer to the original text.

In scripts without spaces between words, every letter counts as a word, and a space
after Thai, Lao, Khmer or Burmese letters ends a sentence, as it does there.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refinery.llm.rows import ROW_KEYS, free_names, row_keys

MIN_WORDS = 30
_SENTENCES = re.compile(r"(?:[^.!?。！？\n ]|(?<![\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF]) )+").finditer
# Han, kana, Thai, Lao, Burmese and Khmer letters.
_UNSPACED = re.compile(r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\U00020000-\U0003FFFF]")
_LAST = (1 << 63) - 1  # rank of rows without a doc_id
_UNITS = "rank long, row_key_a long, row_key_b long, position int, first int, last int, words int, again boolean, digest_a long, digest_b long"


def _units(batches):
    for batch in batches:
        ranks, keys_a, keys_b = (batch.column(i).to_numpy() for i in range(3))
        for begin in range(0, len(ranks), 500):
            owner, rows, digests = [], [], []
            for i in range(begin, min(begin + 500, len(ranks))):
                seen = set()
                position = 0
                for unit in _SENTENCES(batch.column(3)[i].as_py() or ""):
                    words = unit[0].lower().split()
                    if words:
                        digest = hashlib.blake2b(" ".join(words).encode(), digest_size=16).digest()
                        owner.append(i)
                        length = len(words) if unit[0].isascii() else max(len(words), len(_UNSPACED.findall(unit[0])))
                        rows.append((position, unit.start(), unit.end(), length, digest in seen))
                        digests.append(digest)
                        seen.add(digest)
                        position += 1
            values = np.array(rows, np.int32).reshape(-1, 5)
            halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [
                    *[pa.array(x[owner] if owner else x[:0]) for x in (ranks, keys_a, keys_b)],
                    *[pa.array(values[:, i]) for i in range(4)], pa.array(values[:, 4] == 1),
                    pa.array(halves[:, 0]), pa.array(halves[:, 1]),
                ],
                names=[c.split()[0] for c in _UNITS.split(", ")],
            )


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """One row per passage to remove: where it lies in its document, and a document that holds it earlier.

    Rows that share a doc_id count as one document, and rows without one come
    last and count as one. Null, empty and blank texts have no passages, nor has
    an empty table. Other columns of ``docs`` are ignored.

    Columns: doc_id, first and last (characters of the original text, last
    excluded), n_words, first_doc_id (smallest document holding the passage's
    first sentence) and the row keys.
    """
    rows = docs.select(F.coalesce("doc_id", F.lit(_LAST)).alias("rank"), *row_keys(), "text")
    units = rows.mapInArrow(_units, _UNITS)
    earliest = (
        units.groupBy("digest_a", "digest_b").agg(F.min("rank").alias("first_rank"), F.count(F.lit(1)).alias("n"))
        .where("n > 1").drop("n")
    )
    repeated = units.join(earliest, ["digest_a", "digest_b"]).where("again or rank > first_rank")
    document = Window.partitionBy("rank", *ROW_KEYS).orderBy("position")
    runs = repeated.withColumn("run", F.col("position") - F.dense_rank().over(document))
    return (
        runs.groupBy("rank", *ROW_KEYS, "run")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("words").alias("n_words"),
             F.min_by("first_rank", "position").alias("source"))
        .where(F.col("n_words") >= min_words)
        .select(F.nullif("rank", F.lit(_LAST)).alias("doc_id"), "first", "last", "n_words",
                F.nullif("source", F.lit(_LAST)).alias("first_doc_id"), *ROW_KEYS)
    )


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """All rows of ``docs`` with the passages cut out of ``text``."""
    a, b, cuts = free_names(docs, *ROW_KEYS, "_cuts")
    spans = passages.groupBy(*ROW_KEYS).agg(F.array_sort(F.collect_set(F.struct("first", "last"))).alias(cuts))
    spans = spans.select(F.col(ROW_KEYS[0]).alias(a), F.col(ROW_KEYS[1]).alias(b), cuts)
    before = F.concat(F.array(F.lit(0)), F.transform(cuts, lambda c: c["last"]))
    after = F.concat(F.transform(cuts, lambda c: c["first"]), F.array(F.length("text")))
    kept = F.array_join(F.zip_with(before, after, lambda x, y: F.substring(F.col("text"), x + 1, y - x)), "")
    keyed = docs.select("*", *[k.alias(n) for k, n in zip(row_keys(), (a, b))]).join(spans, [a, b], "left")
    return keyed.withColumn("text", F.when(F.col(cuts).isNull(), F.col("text")).otherwise(kept)).select(*[F.col(f"`{c}`") for c in docs.columns])
