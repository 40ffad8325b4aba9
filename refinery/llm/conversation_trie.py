"""The prefix tree of a set of conversations: which openings they share, and what sharing them saves.

Every turn becomes an id of fixed width, and a conversation the bytes of its turns'
ids. Sorted by these bytes, the conversations are cut into ranges, and each range
builds an adaptive radix tree: nodes grow with their number of children, and stretches
without a branch are one node. The tree branches anywhere inside an id; only the
depths where an id ends are nodes of the result.

All that starts with the same turns lies between the first and the last key of a
range, unless it touches one of them. Only the nodes on those two paths are therefore
combined with their counterparts from other ranges; all others are final where they
were built. So no opening is too common for one task, and copies of one conversation
are counted before they get to a tree.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.llm.rows import stored
from refinery.operators.joins import join_per_group

WORDS = r"[^\x20\x09-\x0D]+"
ID_BYTES = 20  # big-endian: 4 bytes for the turn's number of words, 16 of its digest
TREE_BYTES = 8_000_000  # key bytes per range
IDS_PER_PIECE = 4096

_NODES = (
    "first binary, node binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, words long, "
    "n_children long, n_leaves long, saved_tokens long, ends_sha256 string, shared boolean"
)


def _turn_id(role: F.Column, text: F.Column) -> F.Column:
    words = F.lpad(F.hex(F.regexp_count(text, F.lit(WORDS))), 8, "0")
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    return F.unhex(F.concat(words, F.substring(digest, 1, 32)))


class _Node:
    """A radix tree node: the bytes that lead to it, the conversations that end there, and its children by next byte.

    Up to 16 children are two sorted lists, up to 48 an index of 256 bytes into a list, more a list of 256.
    """

    __slots__ = ("path", "end", "bytes", "children")

    def __init__(self, path: bytes, end=None):
        self.path, self.end, self.bytes, self.children = path, end, bytearray(), []

    def child(self, byte: int) -> _Node | None:
        if len(self.bytes) <= 16:
            at = bisect_left(self.bytes, byte)
            return self.children[at] if at < len(self.bytes) and self.bytes[at] == byte else None
        at = self.bytes[byte] if len(self.children) < 256 else byte + 1
        return self.children[at - 1] if at else None

    def put(self, byte: int, node: _Node) -> None:
        """Add a child or replace the one at ``byte``."""
        if len(self.bytes) <= 16:
            at = bisect_left(self.bytes, byte)
            if at < len(self.bytes) and self.bytes[at] == byte:
                self.children[at] = node
                return
            if len(self.bytes) < 16:
                self.bytes.insert(at, byte)
                self.children.insert(at, node)
                return
            index = bytearray(256)
            for number, held in enumerate(self.bytes, 1):
                index[held] = number
            self.bytes = index
        if len(self.children) < 256:
            if at := self.bytes[byte]:
                self.children[at - 1] = node
                return
            if len(self.children) < 48:
                self.children.append(node)
                self.bytes[byte] = len(self.children)
                return
            self.children = [self.children[at - 1] if at else None for at in self.bytes]
        self.children[byte] = node

    def in_order(self) -> list[_Node]:
        if 16 < len(self.bytes) and len(self.children) < 256:
            return [self.children[at - 1] for at in self.bytes if at]
        return [node for node in self.children if node is not None]


def _common(a: bytes, b: bytes) -> int:
    """The number of leading bytes that two paths share."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def _insert(root: _Node, key: bytes, end: tuple) -> None:
    node, place = root, 0
    while place < len(key):
        child = node.child(key[place])
        if child is None:
            node.put(key[place], _Node(key[place:], end))
            return
        same = _common(child.path, key[place:place + len(child.path)])
        if same < len(child.path):
            split = _Node(child.path[:same])
            child.path = child.path[same:]
            split.put(child.path[0], child)
            node.put(key[place], split)
            child = split
        node, place = child, place + same
    node.end = end


class _Rows:
    """The turn-aligned nodes of one radix tree, parents before their children."""

    def __init__(self, root: _Node, first: bytes, last: bytes):
        self.rows = [{"first": None, "node": b"", "parent": None, "up": None, "depth": 0, "words": 0, "shared": True}]
        waiting = [(root, 0, b"", True, True)]
        while waiting:
            node, up, rest, on_first, on_last = waiting.pop()
            rest += node.path  # the bytes since the last end of an id
            whole = len(rest) - len(rest) % ID_BYTES
            for start in range(0, whole, ID_BYTES):
                turn, above = rest[start:start + ID_BYTES], self.rows[up]
                place = above["depth"] * ID_BYTES
                on_first = on_first and first[place:place + ID_BYTES] == turn
                on_last = on_last and last[place:place + ID_BYTES] == turn
                self.rows.append({
                    "first": above["first"] or turn, "node": hashlib.blake2b(above["node"] + turn, digest_size=16).digest(),
                    "parent": above["node"], "up": up, "depth": above["depth"] + 1, "words": int.from_bytes(turn[:4], "big"),
                    "shared": on_first or on_last,
                })
                up = len(self.rows) - 1
            if node.end:
                self.rows[up] |= dict(zip(("conv_id", "n_convs", "ends_sha256"), node.end))
            waiting += [(child, up, rest[whole:], on_first, on_last) for child in node.in_order()]

    def totals(self) -> list[dict]:
        """Sum up from the deepest nodes; shared ones pass on only their conversations until they are combined."""
        for row in reversed(self.rows):
            if not row["shared"]:
                _close(row)
            if row["up"] is not None:
                _pass_up(row, self.rows[row["up"]], counted=not row["shared"])
        for row in self.rows:
            if row["up"] is not None and not self.rows[row["up"]]["shared"]:
                row["parent_conv_id"] = self.rows[row["up"]]["conv_id"]
        return self.rows


def _close(row: dict) -> None:
    """Complete a node whose conversations and children are all known."""
    row["n_leaves"] = row.get("n_leaves", 0) or 1
    row["saved_tokens"] = row.get("saved_tokens", 0) + (row["n_convs"] - 1) * row["words"]


def _pass_up(row: dict, above: dict, counted: bool, members: bool = True) -> None:
    if members:
        above["n_convs"] = above.get("n_convs", 0) + row["n_convs"]
        above["conv_id"] = min(above.get("conv_id", row["conv_id"]), row["conv_id"])
    if counted:
        above["n_children"] = above.get("n_children", 0) + 1
        above["n_leaves"] = above.get("n_leaves", 0) + row["n_leaves"]
        above["saved_tokens"] = above.get("saved_tokens", 0) + row["saved_tokens"]


_NAMES = [column.split()[0] for column in _NODES.split(", ")]
_TYPES = {"binary": pa.binary(), "long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}


def _distinct_keys(batches) -> Iterator[tuple[bytes, tuple]]:
    """Each distinct key with (smallest id, number, hash of all ids) of the conversations that have it."""
    key, least, number, digest = None, None, 0, None
    for batch in batches:
        for row in batch.to_pylist():
            if row["key"] == key:
                digest.update(b",")
                number += row["number"]
            else:
                if key is not None:
                    yield key, (least, number, digest.hexdigest())
                key, least, number, digest = row["key"], row["least"], row["number"], hashlib.sha256()
            digest.update(row["ids"].encode())
    if key is not None:
        yield key, (least, number, digest.hexdigest())


def _build(batches):
    root, first, last = _Node(b""), None, b""
    for last, end in _distinct_keys(batches):
        first = last if first is None else first
        _insert(root, last, end)
    if first is not None:
        rows = _Rows(root, first, last).totals()
        for start in range(0, len(rows), 10_000):
            part = rows[start:start + 10_000]
            columns = [pa.array([r.get(c.split()[0]) for r in part], _TYPES[c.split()[1]]) for c in _NODES.split(", ")]
            yield pa.RecordBatch.from_arrays(columns, names=_NAMES)


def _combine(shared: pd.DataFrame) -> pd.DataFrame:
    """Final rows of the nodes that several ranges have parts of, below one first turn."""
    found: dict[bytes, dict] = {}
    for part in shared.sort_values("depth", ascending=False).to_dict("records"):
        counts = {c: 0 if pd.isna(part[c]) else int(part[c]) for c in ("n_children", "n_leaves", "saved_tokens")}
        row = found.setdefault(part["node"], {**part, **dict.fromkeys([*counts, "n_convs"], 0), "ends_sha256": None})
        row["n_convs"] += int(part["n_convs"])
        row["conv_id"] = min(row["conv_id"], part["conv_id"])
        if isinstance(part["ends_sha256"], str):
            row["ends_sha256"] = part["ends_sha256"]
        for column, value in counts.items():
            row[column] += value
    for row in found.values():  # deepest first
        _close(row)
        if row["parent"] in found:
            _pass_up(row, found[row["parent"]], counted=True, members=False)
    for row in found.values():
        row["parent_conv_id"] = found[row["parent"]]["conv_id"] if row["parent"] in found else None
    return pd.DataFrame(found.values(), columns=_NAMES).astype({"parent_conv_id": "Int64"})


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns`` (conv_id, turn, role, text).

    A node of depth d is a distinct sequence of the first d turns (role and text);
    its members are the conversations that begin with it. The root has depth 0 and
    all conversations. ``conversations`` may list further conv_ids, of conversations
    without turns.

    Turns go by ``turn``, null first; of equal ones by role, then in a fixed order. A
    null role or text counts as empty, and repeated rows are turns of their own. Rows
    without a conv_id belong to no conversation. Without conversations there are no
    nodes. Other columns are ignored. A conversation may have 100 million turns.

    Columns: conv_id (the smallest member), depth, parent_conv_id (null for the root),
    n_convs (members), n_children, n_leaves (nodes without children from here down),
    saved_tokens (over the same nodes, the words of the last turn for every member but
    one), ends_sha256 (hash of the ids of the members that end here, ascending, joined by commas).
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    steps = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"), F.struct(F.col("turn"), role.alias("role"), _turn_id(role, text).alias("id")).alias("step"))
    if conversations is not None:
        others = conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long"), F.lit(None).alias("step"))
        steps = steps.unionByName(others)
    ids = F.transform(F.sort_array(F.collect_list("step")), lambda step: F.hex(step["id"]))
    keys = steps.groupBy("conv_id").agg(F.unhex(F.array_join(ids, "")).alias("key"))
    # Ids are joined in pieces, so that a conversation with very many copies is put together by many tasks.
    numbers = F.sort_array(F.collect_list("conv_id"))
    pieces = stored(
        keys.groupBy("key", F.floor(F.col("conv_id") / IDS_PER_PIECE).alias("piece"))
        .agg(F.count(F.lit(1)).alias("number"), F.min("conv_id").alias("least"), F.array_join(numbers.cast("array<string>"), ",").alias("ids"))
    )
    size = pieces.agg(F.sum(F.length("key"))).first()[0] or 0
    ranges = max(turns.sparkSession.sparkContext.defaultParallelism, -(-size // TREE_BYTES))
    ordered = pieces.repartitionByRange(ranges, "key").sortWithinPartitions("key", "piece").select("key", "number", "least", "ids")
    nodes = stored(ordered.mapInArrow(_build, _NODES))

    combined = stored(nodes.where("shared and depth > 0").groupBy("first").applyInPandas(_combine, _NODES))
    above = combined.select(F.col("node").alias("parent"), F.col("conv_id").alias("shared_parent"))
    below = join_per_group(nodes.where("not shared"), above, "parent", "left", rows=combined.count())
    deeper = below.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "shared_parent")).drop("shared_parent").unionByName(combined)

    openings = combined.where("depth = 1").withColumns(
        {"n_children": F.lit(1), "n_convs": F.lit(0), "ends_sha256": F.lit(None).cast("string")})
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    root = stored(nodes.where("depth = 0").unionByName(openings).agg(F.min("conv_id").alias("conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256")))
    everyone = root.first()["conv_id"]
    top = root.where("n_convs > 0").withColumns({
        "depth": F.lit(0).cast("long"), "parent_conv_id": F.lit(None).cast("long"), "n_leaves": F.greatest("n_leaves", F.lit(1).cast("long"))})
    deeper = deeper.withColumn("parent_conv_id", F.when(F.col("depth") == 1, F.lit(everyone)).otherwise(F.col("parent_conv_id")))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return top.select(*columns).unionByName(deeper.select(*columns)).withColumns({
        "n_children": F.coalesce("n_children", F.lit(0).cast("long")), "ends_sha256": F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))})
