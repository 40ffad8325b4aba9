"""Token files: one zstandard frame per document, and a seek table at the end.

Layout of a file::

    frame, mark, frame, mark, ..., seek table, mark

* ``frame``: the document's token ids, little-endian unsigned 16-bit or 32-bit,
  as an independent zstandard frame.
* ``seek table``: a skippable frame (so zstandard tools read past it) with one
  ``TABLE`` entry per document and then ``TAIL``: entries, bytes per id, magic.
* ``mark``: an empty skippable frame. It is the line separator of Spark's text
  writer, which puts the frames down byte for byte and commits files only when
  their task has succeeded, on any file system Spark can write to.

A reader takes the table from the end of the file and then reads, checks and
decompresses the frames of the documents it wants, and no others.
"""

from __future__ import annotations

import io
import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refinery.llm.tokens import TextEncoder

MARK = b"\x50\x2a\x4d\x18\x00\x00\x00\x00"
TABLE_MAGIC = 0x184D2A5E
TAIL = "<QB7s"
MAGIC = b"TOKENS1"
TABLE = np.dtype([("doc_id", "<i8"), ("has_id", "u1"), ("offset", "<u8"), ("size", "<u4"), ("n_tokens", "<u8"), ("crc32", "<u4")])
END_ID = 2
FILE_TEXT_BYTES = 16 << 20


def _frames(folder: str | None, id_bytes: int):
    def run(batches):
        encode = TextEncoder(folder)
        pack = zstandard.ZstdCompressor(level=1).compress
        table, offset = [], 0
        for batch in batches:
            frames = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(np.frombuffer(encode(text.as_py() or ""), "<u4"), np.uint32(END_ID))
                if id_bytes == 2 and ids.max() > 0xFFFF:
                    raise ValueError(f"token id {ids.max()} does not fit into 2 bytes")
                frame = pack(ids.astype(f"<u{id_bytes}").tobytes())
                table.append((doc_id or 0, doc_id is not None, offset, len(frame), len(ids), zlib.crc32(frame)))
                offset += len(frame) + len(MARK)
                frames.append(frame)
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], names=["frame"])
        if table:
            body = np.array(table, TABLE).tobytes() + struct.pack(TAIL, len(table), id_bytes, MAGIC)
            yield pa.RecordBatch.from_arrays([pa.array([struct.pack("<II", TABLE_MAGIC, len(body)) + body], pa.binary())], names=["frame"])

    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_folder: str | None = None, id_bytes: int = 2) -> None:
    """Write the token ids of every document to ``path``, in ascending doc_id order across and within files.

    Each document ends with the id ``END_ID``; a null text counts as empty.
    Rows without a doc_id come first; rows with the same doc_id are all written,
    ordered by text. An empty table writes no documents.
    """
    volume = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ordered = docs.select("doc_id", "text").repartitionByRange(volume // FILE_TEXT_BYTES + 1, "doc_id").sortWithinPartitions("doc_id", "text")
    frames = ordered.mapInArrow(_frames(tokenizer_folder, id_bytes), "frame binary")
    frames.select(F.col("frame").cast("string").alias("value")).write.option("lineSep", MARK.decode("ascii")).text(path)


def seek_table(file: BinaryIO) -> tuple[np.ndarray, int]:
    """The entries of a token file in document order, and its bytes per id."""
    end = file.seek(0, io.SEEK_END) - len(MARK)
    if end < 0:
        return np.empty(0, TABLE), 2
    tail = struct.calcsize(TAIL)
    file.seek(end - tail)
    entries, id_bytes, magic = struct.unpack(TAIL, file.read(tail))
    if magic != MAGIC:
        raise ValueError("not a token file, or cut off")
    file.seek(end - tail - entries * TABLE.itemsize)
    return np.frombuffer(file.read(entries * TABLE.itemsize), TABLE), id_bytes


def read_ids(file: BinaryIO, entries: Iterable, id_bytes: int) -> Iterator[np.ndarray]:
    """Token ids of the given seek-table entries; nothing else of the file is read."""
    unpack = zstandard.ZstdDecompressor().decompress
    for entry in entries:
        file.seek(int(entry["offset"]))
        frame = file.read(int(entry["size"]))
        if zlib.crc32(frame) != entry["crc32"]:
            raise ValueError(f"damaged frame of document {entry['doc_id']}")
        yield np.frombuffer(unpack(frame), f"<u{id_bytes}")


def _contents(wanted: list[int] | None):
    def run(batches):
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                file = io.BytesIO(content.as_buffer())
                table, id_bytes = seek_table(file)
                starts = np.cumsum(table["n_tokens"]) - table["n_tokens"]
                chosen = np.arange(len(table)) if wanted is None else np.flatnonzero(np.isin(table["doc_id"], wanted) & (table["has_id"] == 1))
                for i in range(0, len(chosen), 1000):
                    part = chosen[i:i + 1000]
                    ids = [x.astype("<u4").tobytes() for x in read_ids(file, table[part], id_bytes)]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([path] * len(part)), pa.array(table["doc_id"][part], mask=table["has_id"][part] == 0),
                            pa.array(starts[part].astype(np.int64)), pa.array(table["n_tokens"][part].astype(np.int64)),
                            pa.array(ids, pa.binary()),
                        ],
                        names=["path", "doc_id", "start", "n_tokens", "ids"],
                    )

    return run


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Documents of the token files under ``path``: path, doc_id, start (within the file), n_tokens, ids.

    ``ids`` are little-endian unsigned 32-bit. With ``doc_ids``, only the frames
    of those documents are decompressed.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_contents(doc_ids), "path string, doc_id long, start long, n_tokens long, ids binary")


def with_corpus_start(documents: DataFrame) -> DataFrame:
    """Replace ``start`` by the number of ids of all documents before it in the corpus, over all files."""
    files = documents.groupBy("path").agg(
        F.min(F.struct(F.col("doc_id").isNotNull(), "doc_id")).alias("first"), F.sum("n_tokens").alias("n")
    )
    before = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    offsets = files.select("path", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    return documents.join(offsets, "path").withColumn("start", F.col("start") + F.col("offset")).drop("path", "offset")
