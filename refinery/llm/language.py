"""Language identification by the nearest centroid of TF-IDF weighted character n-grams.

Each language is described by several centroids, clustered from labelled
documents, so that different kinds of text in one language keep their own
profile. A document gets the language of the centroid with the greatest cosine
similarity; a document further from it than nearly all training documents of
that language is marked as rejected.

Counting n-grams and predicting run on the executors over whole texts. The
model is fitted on about ``SAMPLE_PER_LANGUAGE`` documents per language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.llm.rows import ROW_KEYS, row_keys
from refinery.operators.joins import join_per_group

BUCKETS = 4096
GRAMS = (1, 2, 3)
CENTROIDS = 4
SAMPLE_PER_LANGUAGE = 400
REJECTED_SHARE = 0.001
UNDETERMINED = "und"
_CHUNK_BYTES = 1 << 20
_CHUNK_TEXTS = 500  # each text takes a row of BUCKETS numbers, however short it is


def gram_counts(texts: list[bytes]) -> np.ndarray:
    """Hashed counts of the character n-grams of each text, one row per text."""
    gap = b"\n" * (max(GRAMS) - 1)
    data = np.frombuffer(gap.join([*texts, b""]), np.uint8).astype(np.uint64)
    lengths = np.array([len(t) for t in texts])
    starts = np.cumsum(lengths + len(gap)) - (lengths + len(gap))
    at = np.arange(lengths.sum()) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    row = np.repeat(np.arange(len(texts)), lengths) * BUCKETS
    counts = np.zeros(len(texts) * BUCKETS)
    code = np.zeros(len(at), np.uint64)
    for n in range(1, max(GRAMS) + 1):
        code = (code << np.uint64(8)) + data[at + n - 1] + np.uint64(1)
        if n in GRAMS:
            bucket = (code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 12)
            counts += np.bincount(row + bucket.astype(np.int64), minlength=len(counts))
    return counts.reshape(len(texts), BUCKETS)


def in_chunks(texts: list[bytes], limit: int = _CHUNK_BYTES) -> Iterator[list[bytes]]:
    """Up to ``_CHUNK_TEXTS`` consecutive texts together, up to ``limit`` bytes unless a single text is longer."""
    chunk, size = [], 0
    for text in texts:
        if chunk and (size + len(text) > limit or len(chunk) == _CHUNK_TEXTS):
            yield chunk
            chunk, size = [], 0
        chunk.append(text)
        size += len(text)
    if chunk:
        yield chunk


@dataclass
class LanguageModel:
    """Centroids with their languages, the IDF weights, and how far a document may be from each centroid."""

    languages: list[str]
    centroids: np.ndarray
    idf: np.ndarray
    reach: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        weighted = np.log1p(counts) * self.idf
        return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-12)

    def predict(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest centroid and the cosine similarity to it, per row."""
        similar = self.vectors(counts) @ self.centroids.T
        best = similar.argmax(axis=1)
        return best, np.clip(similar[np.arange(len(best)), best], 0, 1)


def fit(counts: np.ndarray, languages: list[str], centroids: int = CENTROIDS, seed: int = 0) -> LanguageModel:
    """Cluster the documents of each language by cosine similarity (spherical k-means)."""
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1
    model = LanguageModel([], np.zeros((0, BUCKETS)), idf, np.zeros(0))
    vectors, labels, rng = model.vectors(counts), np.array(languages, dtype=object), np.random.default_rng(seed)
    found, reach = [], []
    for language in sorted(set(languages)):
        own = vectors[labels == language]
        means = own[rng.choice(len(own), min(centroids, len(own)), replace=False)]
        for _ in range(12):
            nearest = (own @ means.T).argmax(axis=1)
            sums = np.array([own[nearest == i].sum(axis=0) if (nearest == i).any() else means[i] for i in range(len(means))])
            means = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        found.append(means)
        model.languages += [language] * len(means)
        distance = 1 - (own @ means.T).max(axis=1)
        reach += [np.quantile(distance, 1 - REJECTED_SHARE)] * len(means)
    if found:
        model.centroids, model.reach = np.vstack(found), np.array(reach)
    return model


def _counted(batches):
    for batch in batches:
        done = 0
        for texts in in_chunks(batch.column(1).to_pylist()):
            counts = np.minimum(gram_counts(texts), 65535).astype(np.uint16)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(done, len(texts)), pa.array([c.tobytes() for c in counts], pa.binary())], names=["lang", "counts"])
            done += len(texts)


def _letters(text: str = "text") -> Column:
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def train(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on about ``per_language`` documents of each language, chosen by a hash of the row.

    ``labelled`` has doc_id, text and lang; rows without a lang or a letter are not used.
    """
    usable = labelled.where(F.col("lang").isNotNull() & _letters())
    sizes = usable.groupBy("lang").agg((F.lit(per_language) / F.count(F.lit(1))).alias("share"))
    chosen = F.pmod(F.col(ROW_KEYS[0]), F.lit(1 << 20)) < F.col("share") * (1 << 20)
    sample = join_per_group(usable.select("lang", "text", row_keys()[0]), sizes, "lang").where(chosen)
    rows = sample.select("lang", F.lower("text").cast("binary").alias("text")).mapInArrow(_counted, "lang string, counts binary").collect()
    counts = np.array([np.frombuffer(r.counts, np.uint16) for r in rows], dtype=float).reshape(-1, BUCKETS)
    return fit(counts, [r.lang for r in rows])


def _predicted(model: LanguageModel):
    def run(batches):
        names = np.array([*model.languages, UNDETERMINED], dtype=object)
        for batch in batches:
            texts, known = batch.column(2).to_pylist(), batch.column(3).to_numpy(zero_copy_only=False)
            best, score, far = [], [], []
            for chunk in in_chunks([t or b"" for t in texts]):
                b, s = model.predict(gram_counts(chunk)) if model.languages else (np.zeros(len(chunk), int), np.zeros(len(chunk)))
                best.append(b), score.append(s), far.append(1 - s > model.reach[b] if model.languages else np.ones(len(chunk), bool))
            known = known & bool(model.languages)
            best, score, far = np.concatenate(best), np.concatenate(score), np.concatenate(far)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(names[np.where(known, best, len(names) - 1)], pa.string()),
                 pa.array(np.where(known, score, 0.0)), pa.array(far | ~known)],
                names=["doc_id", "held_out", "lang_pred", "score", "rejected"],
            )

    return run


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of documents that models never learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False)).alias("held_out")


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per document: doc_id, held_out, lang_pred, score (cosine similarity) and rejected.

    A null text or one without a letter is ``und`` with score 0, and so is every
    text when the model has seen no labelled document. Other columns of ``docs``
    are ignored, and an empty table gives an empty result.
    """
    rows = docs.select("doc_id", held_out(), F.lower("text").cast("binary").alias("text"), _letters().alias("letters"))
    return rows.mapInArrow(_predicted(model), "doc_id long, held_out boolean, lang_pred string, score double, rejected boolean")
