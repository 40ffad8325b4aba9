"""Exact deduplication that stays balanced when one text has a large share of all rows.

Copies are combined in three steps: inside each map task, then inside one of
``SALTS`` parts of each digest, then across the parts. Every step groups by the
whole text beside its digest, so rows are only combined when their content is
equal. The text travels as a zstandard frame: compression is lossless and
repeatable, so equal frames mean equal texts at about half the size.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refinery.llm.rows import ROW_KEYS, row_keys

SALTS = 64
_ENCODED = "doc_id long, row_key_a long, row_key_b long, digest binary, size long, frame binary"


def single_spaced(text: bytes) -> bytes:
    """Replace each run of ASCII whitespace by one space; a leading or trailing run stays as one space."""
    body = b" ".join(text.split())
    if not body:
        return b" " if text else b""
    return (b" " if text[:1].isspace() else b"") + body + (b" " if text[-1:].isspace() else b"")


def _encode(with_frames: bool):
    def run(batches):
        pack = zstandard.ZstdCompressor(level=1, write_checksum=False).compress
        for batch in batches:
            texts = [single_spaced(t or b"") for t in batch.column(3).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns[:3],
                    pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary()),
                    pa.array([len(t) for t in texts], pa.int64()),
                    pa.array([pack(t) if with_frames else None for t in texts], pa.binary()),
                ],
                names=["doc_id", *ROW_KEYS, "digest", "size", "frame"],
            )

    return run


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: the copy that stays for its text, and whether it is this one.

    Texts are equal when they match after replacing each run of ASCII whitespace
    by one space; a null text counts as empty. Of equal texts the row with the
    smallest doc_id stays; if that id is repeated, exactly one of its rows stays.
    Rows without a doc_id stay only where no copy has one. An empty table gives
    an empty result, and other columns of ``docs`` are ignored.

    Columns: doc_id, keep_id, group_size, kept, text_sha256 and the row keys.
    """
    rows = docs.select("doc_id", *row_keys(), F.col("text").cast("binary").alias("text"))
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).alias("salt")
    parts = (
        rows.mapInArrow(_encode(True), _ENCODED).select("*", salt)
        .groupBy("digest", "size", "salt", "frame")
        .agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    )
    same_text = Window.partitionBy("digest", "size", "frame")
    winners = parts.select(
        "digest", "size", "salt",
        F.min("first_id").over(same_text).alias("keep_id"),
        F.sum("copies").over(same_text).alias("group_size"),
    )
    members = rows.mapInArrow(_encode(False), _ENCODED).select("doc_id", *ROW_KEYS, "digest", "size", salt)
    one_row = Window.partitionBy("digest", "size", "salt", "doc_id").orderBy(*ROW_KEYS)
    return members.join(winners, ["digest", "size", "salt"]).select(
        "doc_id", "keep_id", "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.row_number().over(one_row) == 1)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        *ROW_KEYS,
    )
