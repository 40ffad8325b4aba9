"""Packing documents into as few fixed-length training sequences as possible.

Only the lengths matter, and there are at most ``SEQUENCE_TOKENS`` different
ones, so the packing is planned from their counts alone, whatever the size of
the corpus:

1. long pieces are sorted and cut into groups of equal cardinality, and each
   length is rounded up to the longest of its group;
2. for these few sizes, a linear program over configurations (which sizes share
   a sequence) is solved by column generation and rounded down;
3. the actual pieces take the places of their group's size; of three places or
   more the shortest stays open, so that rounding wastes little;
4. the remaining long pieces and all short ones go, longest first, where they
   fit best.

Where rounding costs more than the configurations save, best fit alone needs
fewer sequences, and that plan is taken.

The plan says, for ranges of ranks among the pieces of one length, where they go.
Pieces are ranked on the cluster and look up their range.

Documents whose order matters are packed one stretch after the other, each by a
plan of its own, so that the sequences follow the documents' order.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refinery.llm.rows import running_totals, stored
from refinery.llm.tokens import TextEncoder
from refinery.operators.joins import join_per_group

SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 0
GROUPS = 64
SMALL = 6  # lengths up to 1/SMALL of a sequence are small
FILLED = 0.85  # share of each configuration that is filled as planned; the rest leaves best fit a choice of lengths
STRETCH_GROUPS = 16  # for the many short stretches of an ordered packing
STRETCH_TOKENS = 1 << 20
_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _tokenized(capacity: int, folder: str | None):
    """Pieces of each (doc_id, text), with the values of all further columns."""

    def run(batches):
        encode = TextEncoder(folder)
        end = np.array([SEPARATOR_ID], "<u4").tobytes()
        for batch in batches:
            rows, origin = [], []
            for i, (doc_id, text) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1))):
                ids = encode(text.as_py() or "") + end
                total = len(ids) // 4
                start, piece = 0, 0
                while start < total:
                    length = (total - start - 1) % capacity + 1 if piece == 0 else capacity
                    rows.append((doc_id, piece, start, length, zlib.crc32(ids[4 * start:4 * (start + length)])))
                    origin.append(i)
                    start, piece = start + length, piece + 1
            columns = list(zip(*rows)) or [[]] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            further = [c.take(pa.array(origin, pa.int64())) for c in batch.columns[2:]]
            yield pa.RecordBatch.from_arrays([*[pa.array(c, t) for c, t in zip(columns, types)], *further],
                                             names=["doc_id", "piece", "start", "length", "ids_crc32", *batch.schema.names[2:]])

    return run


def configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int, rounds: int = 2000) -> tuple[np.ndarray, np.ndarray]:
    """Configurations (rows: how many of each size) and how often to use each, never exceeding ``demand``.

    Solves the linear program of covering ``demand`` with the fewest sequences;
    the best new configuration for the current prices is a knapsack over the
    capacity, in layers of one more piece each.
    """
    k = len(sizes)
    basis = np.diag(capacity // sizes).astype(float)
    room = np.arange(capacity + 1)[:, None] - sizes[None, :]
    most = int(capacity // sizes.min())
    for _ in range(rounds):
        amounts, prices = np.linalg.solve(basis, demand), np.linalg.solve(basis.T, np.ones(k))
        value, choices = np.zeros(capacity + 1), []
        for _ in range(most):
            offers = np.where(room >= 0, value[np.maximum(room, 0)] + prices, -np.inf)
            best = offers.argmax(axis=1)
            gained = offers[np.arange(capacity + 1), best]
            choices.append(np.where(gained > value, best, -1))
            value = np.maximum(gained, value)
        if value[capacity] <= 1 + 1e-7:
            break
        pattern, left = np.zeros(k), capacity
        for choice in reversed(choices):
            if choice[left] >= 0:
                pattern[choice[left]] += 1
                left -= sizes[choice[left]]
        change = np.linalg.solve(basis, pattern)
        ratios = np.where(change > 1e-9, amounts / np.where(change > 1e-9, change, 1), np.inf)
        basis[:, ratios.argmin()] = pattern
    times = np.floor(np.maximum(np.linalg.solve(basis, demand), 0) + 1e-6).astype(int)
    return basis.T.astype(int), times


class _Plan:
    """Places for runs of pieces of equal length in runs of sequences filled alike."""

    def __init__(self, capacity: int):
        self.capacity, self.sequences, self.rows = capacity, 0, []
        self.open: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by room left: (first sequence, how many)
        self.filled = 0  # bit r: some sequences have room r left
        self.placed: dict[int, int] = {}

    def put(self, length: int, first: int, count: int, room: int) -> None:
        """Put one piece into each of ``count`` sequences that have ``room`` left."""
        rank = self.placed.get(length, 0)
        self.rows.append((length, rank, first, self.capacity - room))
        self.placed[length] = rank + count

    def leave(self, first: int, count: int, room: int) -> None:
        self.open[room].append((first, count))
        self.filled |= 1 << room

    def new(self, count: int) -> int:
        self.sequences += count
        return self.sequences - count

    def best_fit(self, length: int, count: int) -> None:
        while count:
            fitting = self.filled >> length
            if not fitting:
                each = self.capacity // length
                self.leave(self.new(-(-count // each)), -(-count // each), self.capacity)
                continue
            room = length + (fitting & -fitting).bit_length() - 1
            first, n = self.open[room].pop()
            if not self.open[room]:
                self.filled ^= 1 << room
            used = min(n, count)
            if used < n:
                self.leave(first + used, n - used, room)
            self.put(length, first, used, room)
            self.leave(first, used, room - length)
            count -= used


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS, groups: int = GROUPS) -> tuple[np.ndarray, int]:
    """Rows (length, first rank, first sequence, offset) sorted by length and rank, and the number of sequences.

    Pieces of ``length`` from the first rank on, up to the next row's, go one by
    one into the sequences from the first one on, each at ``offset``.
    """
    plans = [fill_configurations(counts, capacity, groups), _Plan(capacity)]
    for plan in plans:
        for s in sorted(counts, reverse=True):
            plan.best_fit(s, counts[s] - plan.placed.get(s, 0))
    best = min(plans, key=lambda plan: plan.sequences)
    return np.array(sorted(best.rows), dtype=np.int64).reshape(-1, 4), best.sequences


def fill_configurations(counts: dict[int, int], capacity: int, groups: int) -> _Plan:
    """A plan with the long pieces that take places of configurations."""
    plan = _Plan(capacity)
    long = sorted((s for s in counts if capacity > s > capacity / SMALL), reverse=True)
    total = sum(counts[s] for s in long)
    share = max(1, -(-total // groups))
    members: list[list[list[int]]] = []  # per group: [length, count]
    filled = share
    for s in long:
        left = counts[s]
        while left:
            if filled == share:
                members.append([])
                filled = 0
            n = min(left, share - filled)
            members[-1].append([s, n])
            left, filled = left - n, filled + n
    if members:
        rounded = np.array([g[0][0] for g in members])
        sizes = np.unique(rounded)
        demand = np.zeros(len(sizes))
        queues: list[list[list[int]]] = [[] for _ in sizes]
        for size, group in zip(rounded, members):
            i = int(np.searchsorted(sizes, size))
            demand[i] += sum(n for _, n in group)
            queues[i].extend(group)
        for pattern, times in zip(*configurations(sizes, demand, capacity)):
            left = int(times * FILLED)
            slots = [i for i, n in enumerate(pattern) for _ in range(n)]
            slots = slots[1:] if len(slots) > 2 else slots  # the shortest place stays open for the best fit
            while left:
                # The next pieces of each size, for as many sequences as they all last.
                heads, wanted = [queues[i][0] for i in slots], {}
                for h in heads:
                    wanted[id(h)] = wanted.get(id(h), 0) + 1
                run = min(left, *[h[1] // wanted[id(h)] for h in heads])
                if run == 0:  # a length ends inside a sequence: fill this one piece by piece
                    run, heads = 1, []
                    for i in slots:
                        heads.append([queues[i][0][0], 1])
                        queues[i][0][1] -= 1
                        if not queues[i][0][1]:
                            queues[i].pop(0)
                else:
                    for h in heads:
                        h[1] -= run
                    for i in set(slots):
                        if not queues[i][0][1]:
                            queues[i].pop(0)
                first, room = plan.new(run), capacity
                for h in heads:
                    plan.put(h[0], first, run, room)
                    room -= h[0]
                plan.leave(first, run, room)
                left -= run
    return plan


def _places(plan: np.ndarray, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of the pieces with these lengths and ranks."""
    row = plan[np.searchsorted((plan[:, 0] << 48) + plan[:, 1], (length << 48) + rank, side="right") - 1]
    return row[:, 2] + rank - row[:, 1], row[:, 3]


def _placed(plan: np.ndarray):
    def run(batches):
        for batch in batches:
            places = _places(plan, *[batch.column(i).to_numpy() for i in (3, 5)])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], *map(pa.array, places)],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    return run


def pack(docs: DataFrame, capacity: int = SEQUENCE_TOKENS, tokenizer_folder: str | None = None) -> DataFrame:
    """One row per piece of a document with its sequence and its offset there.

    A document is its token ids and a separator. Longer documents than
    ``capacity`` are cut into full pieces after a first one that may be shorter;
    no other is cut. A null text counts as empty and is a separator only.
    Repeated rows are packed as often as they occur. An empty table gives an
    empty result, and other columns of ``docs`` are ignored.

    Columns: doc_id, piece, start, length, ids_crc32, sequence_id, offset.
    """
    pieces = stored(docs.select("doc_id", "text").mapInArrow(_tokenized(capacity, tokenizer_folder), _PIECE).withColumn("one", F.lit(1)))
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}  # one row per length
    plan, _ = plan_sequences(counts, capacity)
    ranked = running_totals(pieces, "length", "one", ["doc_id", "piece", "start", "ids_crc32"])
    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", F.col("before").alias("rank")).mapInArrow(
        _placed(plan), _PIECE + ", sequence_id long, offset long"
    )


def _packed_stretch(capacity: int):
    """Pack the pieces of one stretch; its sequences are numbered in the order of their first pieces."""

    def run(pieces: pa.Table) -> pa.Table:
        # Equal lengths are ranked by content: ranked by place, early pieces would open sequences and late ones fill them.
        pieces = pieces.sort_by([("length", "ascending"), ("ids_crc32", "ascending"), ("at", "ascending")])
        length, at = (pieces.column(c).to_numpy() for c in ("length", "at"))
        sizes, first, counts = np.unique(length, return_index=True, return_counts=True)
        plan, used = plan_sequences(dict(zip(sizes.tolist(), counts.tolist())), capacity, STRETCH_GROUPS)
        sequence, offset = _places(plan, length, np.arange(len(length)) - np.repeat(first, counts))
        leading = np.flatnonzero(offset == 0)
        number = np.empty(used, np.int64)
        number[sequence[leading[np.argsort(at[leading])]]] = np.arange(used)
        return pieces.drop_columns(["at"]).append_column("sequence", pa.array(number[sequence])).append_column("offset", pa.array(offset))

    return run


def _starts(totals: DataFrame, group: str, amount: str) -> DataFrame:
    """Per group (one row each) the sum of ``amount`` over the groups before it, as ``first``."""
    earlier = Window.orderBy(group).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(group, F.coalesce(F.sum(amount).over(earlier), F.lit(0)).alias("first"))


def pack_in_order(docs: DataFrame, part: Column, row: Column, capacity: int = SEQUENCE_TOKENS,
                  tokenizer_folder: str | None = None, stretch_tokens: int = STRETCH_TOKENS) -> DataFrame:
    """As :func:`pack`, with sequences that follow the order of the documents: by ``part``, then by ``row``.

    Every ``stretch_tokens`` consecutive tokens are packed by themselves, so no
    document moves further than that, and a mix of sources keeps its weights all
    along the sequences. ``part`` (such as a file) should hold a limited share of
    the documents, because each one is numbered by a single task.
    """
    rows = docs.select("doc_id", "text", part.cast("string").alias("part"), row.cast("long").alias("row"))
    pieces = stored(rows.mapInArrow(_tokenized(capacity, tokenizer_folder), _PIECE + ", part string, row long"))
    inside = Window.partitionBy("part").orderBy("row", "piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = _starts(pieces.groupBy("part").agg(F.sum("length").alias("tokens")), "part", "tokens")
    at = F.col("first") + F.coalesce(F.sum("length").over(inside), F.lit(0))
    placed = join_per_group(pieces, starts, "part").withColumn("at", at).drop("part", "row", "first")
    packed = stored(placed.withColumn("stretch", F.floor(F.col("at") / stretch_tokens)).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "stretch", "at",
    ).groupBy("stretch").applyInArrow(_packed_stretch(capacity), _PIECE + ", stretch long, sequence long, offset long"))
    used = _starts(packed.groupBy("stretch").agg((F.max("sequence") + 1).alias("used")), "stretch", "used")
    return join_per_group(packed, used, "stretch").select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("first") + F.col("sequence")).alias("sequence_id"), "offset"
    )
