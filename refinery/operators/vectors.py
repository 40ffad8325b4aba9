"""Text embeddings computed on the executors, in fixed-size batches.

An encoder is any picklable object with ``encode(texts: list[str]) -> ndarray``
(one row per text) and a ``name``. It is shipped to each task once and loads its
model lazily there, so the driver never holds chunk data. Vectors are scaled to
unit Euclidean length (a zero vector stays zero) and stored as 32-bit floats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, FloatType

BATCH_SIZE = 64
WORDS_REMEMBERED = 1 << 16


class HashingEncoder:
    """Bag-of-words counts in ``dim`` buckets: each word adds 1 to bucket md5(word)[:8] mod dim.

    Words are maximal runs of non-whitespace, as in the chunk layer. It needs no
    model files and is deterministic, so equal texts give equal vectors.
    """

    # Cheaper to recompute than to shuffle texts for de-duplication.
    encode_distinct = False

    def __init__(self, dim: int = 64):
        self.dim = int(dim)
        self.name = f"hashing-{self.dim}"

    def __getstate__(self):
        return {"dim": self.dim, "name": self.name}

    def bucket(self, word: str) -> int:
        """md5(word)[:8] mod dim, remembered per task because words repeat.

        A full memory is emptied: common words soon return, and rare ones don't pile up in large corpora.
        """
        cache = self.__dict__.setdefault("_buckets", {})
        b = cache.get(word)
        if b is None:
            b = int(hashlib.md5(word.encode("utf-8")).hexdigest()[:8], 16) % self.dim
            if len(cache) >= WORDS_REMEMBERED:
                cache.clear()
            cache[word] = b
        return b

    def encode(self, texts: list[str]) -> np.ndarray:
        out = np.zeros((len(texts), self.dim))
        for i, text in enumerate(texts):
            for word in text.split():
                out[i, self.bucket(word)] += 1.0
        return out


class SentenceTransformerEncoder:
    """A sentence-transformers model (default all-MiniLM-L6-v2, 384 dimensions), loaded once per task.

    Needs the ``sentence_transformers`` package and the model files on every
    executor; the import happens on first use, inside the task.
    """

    # A forward pass costs far more than a shuffle of the text: encode each distinct text once.
    encode_distinct = True

    def __init__(self, model_name: str = "all-MiniLM-L6-v2", device: str | None = None):
        self.model_name = model_name
        self.device = device
        self.name = model_name
        self._model = None

    def __getstate__(self):
        return {"model_name": self.model_name, "device": self.device, "name": self.name, "_model": None}

    def encode(self, texts: list[str]) -> np.ndarray:
        if self._model is None:
            from sentence_transformers import SentenceTransformer

            self._model = SentenceTransformer(self.model_name, device=self.device)
        return np.asarray(self._model.encode(texts, batch_size=len(texts), normalize_embeddings=False))


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit length in double precision, then store as float32."""
    m = np.asarray(matrix, dtype=np.float64)
    norms = np.sqrt((m * m).sum(axis=1, keepdims=True))
    return np.divide(m, norms, out=np.zeros_like(m), where=norms > 0).astype(np.float32)


def embedding_udf(encoder, batch_size: int = BATCH_SIZE):
    """Iterator Pandas UDF: text → unit-length float vector, encoding ``batch_size`` texts at a time."""

    @pandas_udf(ArrayType(FloatType()))
    def embed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            values = texts.tolist()
            parts = [
                unit_rows(encoder.encode(values[i:i + batch_size])) for i in range(0, len(values), batch_size)
            ]
            rows = np.vstack(parts) if parts else np.zeros((0, 0), dtype=np.float32)
            yield pd.Series(list(rows))

    return embed


def embed(
    df: DataFrame,
    encoder,
    col: str = "chunk_text",
    out: str = "embedding",
    batch_size: int = BATCH_SIZE,
    distinct: bool | None = None,
) -> DataFrame:
    """Append ``out``: the unit-length embedding of ``col``; every input column stays.

    With ``distinct`` (default: the encoder's ``encode_distinct``), each distinct
    text is encoded once and its vector joined back to every row holding it;
    the join is keyed by a hash of the text plus the text, and a text shared by
    very many rows is split by adaptive skew handling.
    """
    udf = embedding_udf(encoder, batch_size)
    if distinct is None:
        distinct = bool(getattr(encoder, "encode_distinct", False))
    if not distinct:
        return df.withColumn(out, udf(F.col(col)))
    keyed = df.withColumn("_text_key", F.xxhash64(col))
    texts = keyed.select("_text_key", col).where(F.col(col).isNotNull()).dropDuplicates(["_text_key", col])
    vectors = texts.withColumn(out, udf(F.col(col)))
    return keyed.join(vectors, ["_text_key", col], "left").drop("_text_key").select(*df.columns, out)


def l2_normalize(col: Column) -> Column:
    """Scale an array<float> to unit length in the JVM; a zero vector stays zero."""
    norm = F.sqrt(F.aggregate(col, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x.cast("double")))
    return F.when(norm > 0, F.transform(col, lambda x: (x.cast("double") / norm).cast("float"))).otherwise(col)


def dot(a: Column, b: Column) -> Column:
    """Dot product of two float arrays in double precision."""
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")), F.lit(0.0).cast("double"),
        lambda acc, v: acc + v,
    )


def embedding_dimension(df: DataFrame, col: str = "embedding") -> int | None:
    """Dimension of the stored vectors (one small aggregate)."""
    row = df.agg(F.max(F.size(col)).alias("d")).first()
    return None if row is None else row["d"]
