"""Ranked search by weighted terms: the best documents of a corpus for each of many queries.

Every task turns its documents into small inverted indexes over the terms that the
queries ask for, stored once. Corpus-wide counts follow from them, and then every
task answers all queries from its indexes. The short lists of a query (rare terms)
are added up first, list by list, into accumulators. These then count as one more
list with a known greatest score beside the long lists, and documents are visited
in order across all of them: lists that together cannot lift a document to the
k-th best score found so far bring up no documents of their own, and are only
looked into for documents that the other lists bring up and that can still get there.

A document's score depends on whole-number arithmetic only (see :func:`top_documents`),
so results do not depend on how the documents are stored.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refinery.llm.rows import stored

TOP_K = 10
QUERY_BYTES = 4_000_000  # query texts sent to the tasks at a time
INDEX_DOCS = 4096
# Lists with at most this share of an index's documents are added up before documents are visited.
SHORT_SHARE = 1 / 16

_LETTERS = [b for b in range(256) if b > 0x7F or chr(b).isalnum()]
_TERM_BYTES = bytes(ord(chr(b).lower()) if b < 0x80 and b in _LETTERS else b if b in _LETTERS else 0x20 for b in range(256))
_INDEX = "doc_ids array<long>, lengths array<long>, terms array<int>, sizes array<int>, places binary, counts binary"


def terms(text: str) -> list[bytes]:
    """Runs of ASCII letters and digits and all characters beyond ASCII, in UTF-8, with only A-Z lower-cased."""
    return text.encode().translate(_TERM_BYTES).split()


def _index(vocabulary: dict[bytes, int]):
    """Inverted indexes of up to ``INDEX_DOCS`` documents each, over the terms of ``vocabulary``."""
    look_up = vocabulary.get

    def block(doc_ids: list, lengths: list, places: list, found: list, counts: list) -> pa.RecordBatch:
        found = np.array(found, np.int64)
        order = np.argsort(found, kind="stable")
        present, sizes = np.unique(found, return_counts=True)
        columns = [
            pa.array([doc_ids], pa.list_(pa.int64())), pa.array([lengths], pa.list_(pa.int64())),
            pa.array([present.astype(np.int32)]), pa.array([sizes.astype(np.int32)]),
            pa.array([np.array(places, "<u4")[order].tobytes()]), pa.array([np.array(counts, "<u4")[order].tobytes()]),
        ]
        return pa.RecordBatch.from_arrays(columns, names=["doc_ids", "lengths", "terms", "sizes", "places", "counts"])

    def run(batches):
        parts = [], [], [], [], []
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                doc_ids, lengths, places, found, counts = parts
                words = terms(text.as_py() or "")
                asked = Counter(map(look_up, words))
                asked.pop(None, None)
                places.extend([len(doc_ids)] * len(asked))
                found.extend(asked.keys())
                counts.extend(asked.values())
                doc_ids.append(doc_id)
                lengths.append(len(words))
                if len(doc_ids) == INDEX_DOCS:
                    yield block(*parts)
                    parts = [], [], [], [], []
        if parts[0]:
            yield block(*parts)

    return run


class _Best:
    """The best ``k`` documents of one query so far: highest score, then smallest id, ids that are missing last."""

    def __init__(self, k: int):
        self.k, self.rows, self.least = k, [], 1

    def add(self, scores: np.ndarray, doc_ids: list) -> None:
        new = [(-s, d is None, d or 0) for s, d in zip(scores.tolist(), doc_ids)]
        self.rows = heapq.nsmallest(self.k, self.rows + new)
        if len(self.rows) == self.k:
            self.least = -self.rows[-1][0]


def _visit(query: list[tuple[int, int]], lists: dict[int, tuple], size: int, best: _Best, doc_ids: list) -> None:
    """Bring the documents of one index that can be among the best of ``query`` into ``best``."""
    asked = [(*lists[term], times) for term, times in query if term in lists]
    if sum(top * times for _, _, top, times in asked) < best.least:
        return
    short = [a for a in asked if len(a[0]) <= size * SHORT_SHARE]
    cursors = [(top * times, places, scores * times) for places, scores, top, times in asked if len(places) > size * SHORT_SHARE]
    if short:
        sums = np.zeros(size, np.int64)
        for places, scores, _, times in short:
            sums[places] += scores * times
        held = np.flatnonzero(sums)
        if len(held):
            cursors.append((int(sums[held].max()), held, sums[held]))
    cursors.sort(key=lambda cursor: cursor[0])
    reach, optional = 0, 0  # what the lists passed over can add at most, and their number
    while optional < len(cursors) and reach + cursors[optional][0] < best.least:
        reach += cursors[optional][0]
        optional += 1
    if optional == len(cursors):
        return
    totals = np.zeros(size, np.int64)
    for _, places, scores in cursors[optional:]:
        totals[places] += scores
    open_docs = np.flatnonzero(totals)
    for top, places, scores in reversed(cursors[:optional]):
        open_docs = open_docs[totals[open_docs] + reach >= best.least]
        at = np.minimum(np.searchsorted(places, open_docs), len(places) - 1)
        hit = places[at] == open_docs
        totals[open_docs[hit]] += scores[at[hit]]
        reach -= top
    open_docs = open_docs[totals[open_docs] >= best.least]
    if len(open_docs) > best.k:
        kth = np.partition(totals[open_docs], -best.k)[-best.k]
        open_docs = open_docs[totals[open_docs] >= kth]
    best.add(totals[open_docs], [doc_ids[i] for i in open_docs.tolist()])


def _search(queries: list[list[tuple[int, int]]], weights: np.ndarray, documents: int, all_terms: int, k: int):
    def run(batches):
        best = [_Best(k) for _ in queries]
        for batch in batches:
            for row in batch.to_pylist():
                size = len(row["doc_ids"])
                longer = 25 + 75 * np.array(row["lengths"], np.int64) * documents // all_terms
                places = np.frombuffer(row["places"], "<u4").astype(np.int64)
                counts = np.frombuffer(row["counts"], "<u4").astype(np.int64)
                scores = 1_000_000_000 * counts // (1000 * counts + 8 * longer[places])
                ends, lists = np.cumsum(row["sizes"]), {}
                for term, start, end in zip(row["terms"], [0, *ends[:-1].tolist()], ends.tolist()):
                    scored = scores[start:end] * weights[term]
                    lists[term] = places[start:end], scored, int(scored.max())
                for query, found in zip(queries, best):
                    _visit(query, lists, size, found, row["doc_ids"])
        rows = [(i, None if missing else doc_id, -score) for i, found in enumerate(best) for score, missing, doc_id in found.rows]
        columns = list(zip(*rows)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64())],
            names=["query", "doc_id", "score"])

    return run


def _blocks(items: DataFrame) -> Iterator[list]:
    """The distinct queries in blocks of at most ``QUERY_BYTES`` of text (one longer text is a block of its own)."""
    block, size = [], 0
    for row in items.select("item_id", "text").distinct().toLocalIterator():
        length = len((row["text"] or "").encode())
        if block and size + length > QUERY_BYTES:
            yield block
            block, size = [], 0
        block.append(row)
        size += length
    if block:
        yield block


def _answer(docs: DataFrame, block: list, k: int) -> DataFrame:
    spark, vocabulary = docs.sparkSession, {}
    queries = [
        [(vocabulary.setdefault(term, len(vocabulary)), times) for term, times in Counter(terms(row["text"] or "")).items()]
        for row in block
    ]
    index = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_index(vocabulary), _INDEX))
    documents, all_terms = index.select(
        F.size(F.filter("lengths", lambda n: n > 0)).alias("documents"),
        F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n).alias("terms"),
    ).agg(F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("terms"), F.lit(0))).first()
    holders = index.select(F.inline(F.arrays_zip("terms", "sizes"))).groupBy("terms").agg(F.sum("sizes")).collect()
    weights = np.zeros(len(vocabulary), np.int64)
    for term, held in holders:
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * held + 1)))
    found = index.mapInArrow(_search(queries, weights, documents, max(all_terms, 1), k), "query int, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ids = spark.createDataFrame([(i, row["item_id"]) for i, row in enumerate(block)], "query int, item_id long")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score")


def top_documents(docs: DataFrame, items: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` highest-scoring documents for each of ``items`` (item_id, text), fewer where fewer score above 0.

    With N documents that have a term, L terms in all, n terms in a document and df
    documents that hold a term, a term weighs ``floor(1000 * ln((2N + 2) / (2df + 1)))``.
    A document with the term tf times gets that weight times
    ``1000000000 tf div (1000 tf + 8 m)``, where ``m = 25 + 75 n N div L`` grows with
    its length; repeated query terms count each time. Equal scores go by ascending
    doc_id, missing ids last.

    Null and empty texts have no terms: such documents score nothing, and such items
    get no rows. Repeated documents are ranked each; items repeated with the same id
    and text are answered once. Every ``QUERY_BYTES`` of item texts read the documents once.

    Columns: item_id, rank (from 1), doc_id, score.
    """
    answers = None
    for block in _blocks(items):
        found = _answer(docs, block, k)
        answers = found if answers is None else answers.unionByName(found)
    if answers is None:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return answers
