"""Near-duplicate documents by SimHash: fingerprints at most two bits apart are linked, and links are followed.

Fingerprints are looked up in an inverted index over their positional bytes. Two
differing bits touch at most two of the eight bytes, so linked fingerprints
share at least six bytes, and with the bytes taken as four neighbouring pairs,
at least two pairs. The index therefore has one posting per two pairs (four
bytes) instead of one per byte: the pairs it yields stay few at any corpus size.
For each candidate pair the shared bytes are counted, pairs under the guaranteed
six are dropped, and the rest are verified bit by bit.

A posting held by many different fingerprints, such as a large family of near
copies, would yield a quadratic number of pairs. Its fingerprints are linked
through their neighbourhoods instead: two fingerprints are within two bits of
each other exactly when some value is within one bit of both, and at most 65
fingerprints can share such a value.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.llm.rows import ROW_KEYS, row_keys, stored

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
POSTING_PAIRS = 64
_BYTES = [0xFF << (8 * i) for i in range(8)]
_PAIRS = [_BYTES[i] | _BYTES[i + 1] for i in range(0, 8, 2)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def fingerprint(text: bytes | None, width: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles, repeats included; 0 for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < width:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*[words[i:] for i in range(width)]))
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], dtype="<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 8192):  # bounds the unpacked bits of very long texts
        ones += np.unpackbits(hashes[i:i + 8192].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(width: int):
    def run(batches):
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), width) for t in batch.column(3)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(prints.view(np.int64))],
                                             names=["doc_id", *ROW_KEYS, "fingerprint"])

    return run


def _links(prints: DataFrame) -> DataFrame:
    """Pairs (a, b) of different fingerprints whose connected groups are those of all links of at most two bits."""
    masks = [_signed(a | b) for a, b in combinations(_PAIRS, 2)]
    postings = stored(prints.select(
        "fingerprint",
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])).alias("part", "value"),
    ))
    sizes = postings.groupBy("part", "value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    large = stored(sizes.where(F.col("n") > POSTING_PAIRS).drop("n"))
    small = postings.join(sizes.where(F.col("n") <= POSTING_PAIRS).drop("n"), ["part", "value"])
    a, b = small.alias("a"), small.alias("b")
    fa, fb = F.col("a.fingerprint"), F.col("b.fingerprint")
    differing = fa.bitwiseXOR(fb)
    shared_bytes = sum(F.when(differing.bitwiseAND(F.lit(_signed(m))) == 0, 1).otherwise(0) for m in _BYTES)
    pairs = (
        a.join(b, (F.col("a.part") == F.col("b.part")) & (F.col("a.value") == F.col("b.value")) & (fa < fb))
        .where((shared_bytes >= 8 - MAX_BITS) & (F.bit_count(differing) <= MAX_BITS))
        .select(fa.alias("a"), fb.alias("b"))
    )
    flips = [F.lit(0).cast("long"), *[F.lit(_signed(1 << i)) for i in range(64)]]
    around = (
        postings.join(large, ["part", "value"], "left_semi").select("fingerprint").distinct()
        .select("fingerprint", F.explode(F.transform(F.array(*flips), lambda m: F.col("fingerprint").bitwiseXOR(m))).alias("near"))
    )
    hubs = around.groupBy("near").agg(F.min("fingerprint").alias("a"), F.collect_list("fingerprint").alias("all"))
    stars = hubs.where(F.size("all") > 1).select("a", F.explode("all").alias("b")).where("a < b")
    return pairs.unionByName(stars).distinct()


def connected(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b): component is the least node reachable.

    Links are rewired towards smaller nodes, first from each node's larger
    neighbours and then from its smaller ones, until every node points at the
    least node of its component. Each round is stored, so a lost executor costs
    one round at most.
    """
    links = stored(links.select("a", "b"))
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        outer = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
        lower = outer.groupBy("a").agg(F.min("b").alias("m"))
        inner = outer.join(lower, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
        links = stored(inner.unionByName(lower.select("a", F.col("m").alias("b"))).distinct())
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document with its fingerprint and the group of near copies it belongs to.

    Words are runs of non-whitespace with A-Z lower-cased. A text with fewer
    words than ``width`` is one shingle; a null, empty or blank text has the
    fingerprint zero and is linked like any other. Repeated rows and rows without
    a doc_id each get a row. An empty table gives an empty result, and other
    columns of ``docs`` are ignored.

    Columns: doc_id, fingerprint (long), component (least fingerprint of the
    group), component_id (its smallest doc_id) and the row keys.
    """
    rows = docs.select("doc_id", *row_keys(), F.col("text").cast("binary").alias("text"))
    rows = stored(rows.mapInArrow(_fingerprints(width), "doc_id long, row_key_a long, row_key_b long, fingerprint long"))
    prints = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected(_links(prints.select("fingerprint")))
    nodes = prints.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    ids = nodes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return rows.join(nodes.drop("first_id").join(ids, "component"), "fingerprint").select(
        "doc_id", "fingerprint", "component", "component_id", *ROW_KEYS
    )


def representatives(groups: DataFrame) -> DataFrame:
    """Row keys of the document kept for each group of near copies: smallest doc_id, rows without one last."""
    order = F.struct(F.col("doc_id").isNull(), "doc_id", *ROW_KEYS)
    return groups.groupBy("component").agg(F.min(order).alias("row")).select(*[f"row.{k}" for k in ROW_KEYS])
