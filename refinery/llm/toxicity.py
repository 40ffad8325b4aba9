"""Toxicity scores from subword embeddings.

Every word is a bag of its character n-grams, with its edges marked. The
embeddings of the n-grams in a window of text are averaged and go through a
linear softmax; embeddings and softmax are trained together. A misspelt insult
shares most n-grams, and so most of its vector, with the spelling that was seen.

A few toxic words would vanish in the average of a long document, so the average
is taken over windows of ``WINDOW_WORDS`` words, half overlapping, and a
document scores as its worst window. Training does the same: in each round the
window of each document that scores worst stands for the document.

Scoring runs on the executors over whole texts. The model is fitted on about
``SAMPLE_PER_CLASS`` labelled documents of each class.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.llm.language import held_out, in_chunks
from refinery.llm.rows import row_keys

BITS = 17
DIMENSIONS = 8
GRAMS = (3, 4, 5, 6)
WINDOW_WORDS = 10
SAMPLE_PER_CLASS = 2500
TOXIC_FROM = 0.3
_SPACE = 32
# Letters, digits and everything outside ASCII stay; other characters separate words.
_WORDS_ONLY = bytes(c if c >= 128 or chr(c).isalnum() else _SPACE for c in range(256))


@dataclass
class Windows:
    """N-gram buckets by position, and the windows over them: first and last position and document."""

    buckets: list[np.ndarray]  # per n-gram length; -1 where no n-gram starts
    first: np.ndarray
    last: np.ndarray
    document: np.ndarray


def windows_of(texts: list[bytes], words: int = WINDOW_WORDS) -> Windows:
    """Hash the n-grams of lower-cased texts and lay windows over their words."""
    gap = b" " * max(GRAMS)
    data = np.frombuffer(gap + gap.join([t.translate(_WORDS_ONLY) for t in texts]) + gap, np.uint8)
    size = len(data) - max(GRAMS)
    space = data == _SPACE
    next_space = np.where(space, np.arange(len(data)), len(data))
    next_space = np.minimum.accumulate(next_space[::-1])[::-1]
    room = next_space[1:size + 1] - np.arange(size)  # an n-gram may end on the space after its word
    code, buckets = np.zeros(size, np.uint64), []
    for n in range(1, max(GRAMS) + 1):
        code = code | (data[n - 1:n - 1 + size].astype(np.uint64) << np.uint64(8 * (n - 1)))
        if n in GRAMS:
            bucket = ((code * np.uint64(0x9E3779B97F4A7C15) + np.uint64(n)) * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - BITS)
            buckets.append(np.where(room >= n - 1, bucket.astype(np.int32), -1))
    starts = np.flatnonzero(space[:size - 1] & ~space[1:size])  # the space before each word
    ends = np.cumsum([len(t) + len(gap) for t in texts])  # where the gap after each text begins
    owner = np.searchsorted(ends, starts, side="right")
    count = np.bincount(owner, minlength=len(texts))
    behind = np.cumsum(count)
    place = np.arange(len(starts)) - (behind - count)[owner]
    step = max(1, words // 2)
    begins = np.flatnonzero((place % step == 0) & ((place == 0) | (place + step < count[owner] + 1)))
    stop = np.minimum(begins + words, behind[owner[begins]])
    last = np.append(starts, size)[stop]
    last = np.minimum(last, ends[owner[begins]] + 1)
    return Windows(buckets, starts[begins], last, owner[begins])


@dataclass
class ToxicityModel:
    embeddings: np.ndarray  # bucket x dimension
    weights: np.ndarray  # dimension x class
    bias: np.ndarray

    def bucket_scores(self) -> np.ndarray:
        """Each bucket's part in the score: an average of embeddings times the weights is an average of these."""
        return np.append(self.embeddings @ (self.weights[:, 1] - self.weights[:, 0]), 0.0)

    def window_logits(self, windows: Windows, scores: np.ndarray) -> np.ndarray:
        total = np.zeros(len(windows.buckets[0]) + 1)
        count = np.zeros(len(total))
        for b in windows.buckets:
            total[1:] += scores[b]
            count[1:] += b >= 0
        total, count = np.cumsum(total), np.cumsum(count)
        n = count[windows.last] - count[windows.first]
        return (total[windows.last] - total[windows.first]) / np.maximum(n, 1) + self.bias[1] - self.bias[0]

    def worst_windows(self, windows: Windows, documents: int, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per document its highest logit and that window's index; the bias and -1 without words."""
        logits = self.window_logits(windows, scores)
        order = np.lexsort((logits, windows.document))
        ends = np.flatnonzero(np.append(np.diff(windows.document[order]), 1)) if len(order) else order
        worst, index = np.full(documents, self.bias[1] - self.bias[0]), np.full(documents, -1)
        worst[windows.document[order[ends]]] = logits[order[ends]]
        index[windows.document[order[ends]]] = order[ends]
        return worst, index


def _worst_bags(model: ToxicityModel, texts: list[bytes], toxic: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """The n-grams in the worst window of each document that has words, and its label."""
    scores, bags, labels, done = model.bucket_scores(), [], [], 0
    for chunk in in_chunks(texts):
        windows = windows_of(chunk)
        _, index = model.worst_windows(windows, len(chunk), scores)
        for i in np.flatnonzero(index >= 0):
            place = slice(windows.first[index[i]], windows.last[index[i]])
            bag = np.concatenate([b[place] for b in windows.buckets])
            if (bag >= 0).any():
                bags.append(bag[bag >= 0])
                labels.append(toxic[done + i])
        done += len(chunk)
    return bags, np.array(labels)


def _descend(model: ToxicityModel, bags: list[np.ndarray], labels: np.ndarray, steps: int, rate: float) -> None:
    """Adam steps on the cross-entropy of all bags, for the embeddings they use and the softmax."""
    lengths = np.array([len(b) for b in bags])
    starts, wanted = np.cumsum(lengths) - lengths, np.eye(2)[labels]
    used, ids = np.unique(np.concatenate(bags), return_inverse=True)
    parameters = [model.embeddings[used], model.weights, model.bias]
    means, squares = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
    for t in range(1, steps + 1):
        hidden = np.add.reduceat(parameters[0][ids], starts) / lengths[:, None]
        logits = hidden @ model.weights + model.bias
        soft = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = (soft / soft.sum(axis=1, keepdims=True) - wanted) / len(labels)
        per_gram = np.repeat(error @ model.weights.T / lengths[:, None], lengths, axis=0)
        moved = np.stack([np.bincount(ids, per_gram[:, d], len(used)) for d in range(DIMENSIONS)], axis=1)
        for p, g, m, s in zip(parameters, (moved, hidden.T @ error, error.sum(axis=0)), means, squares):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            p -= rate * (m / (1 - 0.9**t)) / (np.sqrt(s / (1 - 0.999**t)) + 1e-8)
    model.embeddings[used] = parameters[0]


def fit(texts: list[bytes], toxic: np.ndarray, rounds: int = 4, steps: int = 20, rate: float = 0.05, seed: int = 0) -> ToxicityModel:
    """Train embeddings and softmax together with Adam on the worst window of each document.

    The first dimension starts from how much more often an n-gram occurs in toxic
    documents than in others, so that the first windows are well chosen; the
    others start at random.
    """
    rng, size = np.random.default_rng(seed), 1 << BITS
    toxic = np.asarray(toxic, dtype=int)
    model = ToxicityModel(rng.normal(0, 0.1, (size, DIMENSIONS)), rng.normal(0, 0.1, (DIMENSIONS, 2)), np.zeros(2))
    if len(set(toxic)) < 2:
        model.embeddings[:] = 0
        model.bias[1] = 5.0 if len(toxic) and toxic[0] else -5.0
        return model
    seen = np.ones((2, size))
    for text, label in zip(texts, toxic):
        present = np.zeros(size + 1, bool)
        for buckets in windows_of([text]).buckets:
            present[buckets] = True  # the last place takes the -1 of positions without an n-gram
        seen[label] += present[:size]
    totals = np.bincount(toxic, minlength=2)[:, None]
    model.embeddings[:, 0] = np.log(seen[1] / totals[1]) - np.log(seen[0] / totals[0])
    model.weights[0] = -1.0, 1.0
    for _ in range(rounds):
        bags, labels = _worst_bags(model, texts, toxic)
        _descend(model, bags, labels, steps, rate)
    return model


def train(labelled: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Fit on about ``per_class`` toxic and as many other documents, chosen by a hash of the row.

    ``labelled`` has doc_id, text and toxic (1 or 0); rows with a null in text or toxic are not used.
    """
    usable = labelled.where("text is not null and toxic in (0, 1)").select("toxic", F.lower("text").cast("binary").alias("text"), row_keys()[0])
    sizes = {r.toxic: r.n for r in usable.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    place = F.pmod(F.col("row_key_a"), F.lit(1 << 20)) / float(1 << 20)
    chosen = F.lit(False)
    for label, n in sizes.items():
        chosen = chosen | ((F.col("toxic") == label) & (place < per_class / n))
    rows = usable.where(chosen).select("toxic", "text").toArrow()
    return fit(rows.column("text").to_pylist(), rows.column("toxic").to_numpy())


def _scored(model: ToxicityModel):
    def run(batches):
        scores = model.bucket_scores()
        for batch in batches:
            logits = [np.zeros(0)]
            for chunk in in_chunks([t or b"" for t in batch.column(2).to_pylist()]):
                logits.append(model.worst_windows(windows_of(chunk), len(chunk), scores)[0])
            score = 1 / (1 + np.exp(-np.clip(np.concatenate(logits), -500, 500)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(score), pa.array((score >= TOXIC_FROM).astype(np.int32))],
                names=["doc_id", "held_out", "score", "predicted"],
            )

    return run


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row per document: doc_id, held_out, score (0 to 1) and predicted (1 from ``TOXIC_FROM`` on).

    A null text, or one without words, gets the score of the bias alone. Other
    columns of ``docs`` are ignored, and an empty table gives an empty result.
    """
    rows = docs.select("doc_id", held_out(), F.lower("text").cast("binary").alias("text"))
    return rows.mapInArrow(_scored(model), "doc_id long, held_out boolean, score double, predicted int")
