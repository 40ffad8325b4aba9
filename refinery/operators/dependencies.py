"""Which columns of a table determine others, exactly, for every set of columns.

A set fails to determine a column when two rows agree on the set but not on the column.
Every pair of rows thus rules out all sets within the columns it agrees on. A sample
rules out most sets. For the others, rows are brought together that agree on a few columns
that many of these sets share, one route for each such choice; rows that agree with no other row
there prove nothing and stay where they are. Very large groups are divided by further columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.operators.joins import materialize_small

SAMPLE_ROWS = 100_000
MAX_COLUMNS = 16
# Rows that one task compares at a time; larger groups are divided by further columns.
GROUP_ROWS = 200_000
# Keys of repeated values are broadcast up to this many.
BROADCAST_KEYS = 2_000_000


@dataclass(frozen=True)
class _Route:
    """Brings rows together that agree on the columns of ``mask``; only those whose key in ``parent`` is listed, if any."""

    mask: int
    parent: int = 0
    keys: tuple[int, ...] | None = None


def _members(mask: int, n: int) -> list[int]:
    return [i for i in range(n) if mask >> i & 1]


def _open_sets(failed: np.ndarray, base: int = 0) -> list[int]:
    """Of the sets that contain ``base``, those that have not failed to determine some column, though each smaller one has."""
    n = failed.shape[1]
    masks = np.arange(1 << n)
    minimal = ~failed & (masks[:, None] >> np.arange(n) & 1 == 0) & (masks & base == base)[:, None]
    for i in _members(~base, n):
        having = masks[masks >> i & 1 == 1]
        minimal[having] &= failed[having ^ 1 << i]
    return masks[minimal.any(axis=1)].tolist()


def _rule_out(failed: np.ndarray, agreed: Iterable[int]) -> None:
    """Mark what pairs of rows show that agree on exactly these sets of columns."""
    n = failed.shape[1]
    masks = np.arange(1 << n)
    for mask in agreed:
        outside = [i for i in range(n) if not mask >> i & 1]
        if outside and not failed[mask, outside].all():
            failed[np.ix_(masks[masks & ~mask == 0], outside)] = True


def _compare(hashes: np.ndarray, failed: np.ndarray, base: int = 0) -> set[int]:
    """Test all sets that contain ``base`` on these rows (one 64-bit hash per value); return the agreements found."""
    n = failed.shape[1]
    bits, settled, found = 1 << np.arange(n), set(), set()
    while todo := [m for m in _open_sets(failed, base) if m not in settled]:
        for mask in todo:
            # Rows that agree on the set become neighbours; neighbours that differ elsewhere rule it out.
            rows = hashes[np.argsort(hashes[:, _members(mask, n)].sum(axis=1, dtype=np.uint64))]
            agreed = set(np.unique((rows[1:] == rows[:-1]) @ bits).tolist()) - found
            _rule_out(failed, agreed)
            found |= agreed
        settled.update(todo)
    return found


def _shared_columns(sets: Sequence[int], by_variety: Sequence[int], base: int = 0) -> list[int]:
    """Few sets of columns such that each of ``sets`` contains one, the columns with most values first."""
    shared, left = [], list(sets)
    for i in by_variety:
        having = [m for m in left if m >> i & 1 and not base >> i & 1]
        if having:
            shared.append(int(np.bitwise_and.reduce(having)))
            left = [m for m in left if m not in having]
    return shared + [m for m in left if m == base]


def _key(mask: int, names: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(mask), *[names[i] for i in _members(mask, len(names))])


def _routed(rows: DataFrame, routes: Sequence[_Route]) -> DataFrame:
    """Each row once for every route that takes it, with its key there."""
    names, targets = rows.columns, []
    for number, route in enumerate(routes):
        target = F.struct(F.lit(number).alias("route"), _key(route.mask, names).alias("key"))
        targets.append(target if route.keys is None else F.when(_key(route.parent, names).isin(*route.keys), target))
    return rows.select(F.explode(F.array_compact(F.array(*targets))).alias("at"), *names).select("at.*", *names)


def _comparison(routes: Sequence[_Route], failed: np.ndarray):
    """Compare rows that arrive in order of route and key, some whole groups at a time."""
    masks = [route.mask for route in routes]

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
        held = np.zeros((0, failed.shape[1] + 2), np.int64)
        for batch in batches:
            held = np.vstack([held, np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns], axis=1)])
            # Neighbours are sorted by all values, so copies of a row need only be kept once.
            held = held[np.r_[True, (held[1:] != held[:-1]).any(axis=1)]] if len(held) else held
            ends = np.flatnonzero((held[1:, :2] != held[:-1, :2]).any(axis=1)) + 1
            if len(held) >= GROUP_ROWS and len(ends):
                yield held[:ends[-1]]
                held = held[ends[-1]:]
        yield held

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, found = failed.copy(), set()
        for rows in groups(batches):
            for route in np.unique(rows[:, 0]):
                found |= _compare(rows[rows[:, 0] == route, 2:].view(np.uint64), known, masks[route])
        yield pa.RecordBatch.from_arrays([pa.array(sorted(found), pa.int32())], names=["agreed"])

    return run


def _follow(rows: DataFrame, routes: list[_Route], failed: np.ndarray, group_rows: int) -> dict[int, tuple[int, ...]]:
    """Compare the rows that each route brings together; return the keys of groups too large for one task, by route."""
    names = rows.columns
    routed = _routed(rows, routes)
    repeated, n = materialize_small(routed.groupBy("route", "key").count().where(F.col("count") > 1))
    usual = repeated.where(F.col("count") <= group_rows).select("route", "key")
    together = routed.join(F.broadcast(usual) if n <= BROADCAST_KEYS else usual, ["route", "key"], "left_semi")
    ordered = together.repartition("route", "key").sortWithinPartitions("route", "key", *names)
    found = ordered.select(F.col("route").cast("long"), "key", *names).mapInArrow(_comparison(routes, failed), "agreed int")
    _rule_out(failed, [r["agreed"] for r in found.distinct().collect()])
    large: dict[int, tuple[int, ...]] = {}
    for r in repeated.where(F.col("count") > group_rows).collect():
        large[r["route"]] = (*large.get(r["route"], ()), r["key"])
    return large


def _rule_out_by_groups(rows: DataFrame, routes: list[_Route], failed: np.ndarray) -> None:
    """Test the routes' own columns: in which others does each of the listed groups agree throughout?"""
    names = rows.columns
    agree = [F.when(F.min(c) == F.max(c), F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(names)]
    groups = _routed(rows, routes).groupBy("route", "key").agg(sum(agree, F.lit(0)).alias("agreed"))
    _rule_out(failed, [r["agreed"] for r in groups.select("agreed").distinct().collect()])


def column_dependencies(
    df: DataFrame, columns: Sequence[str], sample_rows: int = SAMPLE_ROWS, group_rows: int = GROUP_ROWS
) -> DataFrame:
    """Every minimal set of ``columns`` (determinants) that determines another one (dependent).

    NULL agrees with NULL and NaN with NaN. A column with one value throughout has an
    empty set. Repeated rows change nothing, an empty table gives no rows. The sample and the
    greatest group compared in one task only save work; the result does not depend on them.
    ``df`` is read several times. Up to 16 columns.
    """
    n = len(columns)
    if n > MAX_COLUMNS:
        raise ValueError(f"at most {MAX_COLUMNS} columns")
    rows = df.select(*[F.xxhash64(F.lit(i), F.col(c).isNull(), c).alias(f"_h{i}") for i, c in enumerate(columns)])
    sample = np.array(rows.limit(sample_rows).toPandas(), dtype=np.int64).view(np.uint64)
    found: list[tuple[list[str], str]] = []
    if len(sample):
        failed = np.zeros((1 << n, n), dtype=bool)
        _compare(sample, failed)
        by_variety = sorted(range(n), key=lambda i: -len(np.unique(sample[:, i])))
        routes = [_Route(mask) for mask in _shared_columns(_open_sets(failed), by_variety)]
        while routes:
            large = _follow(rows, routes, failed, group_rows)
            parents = [_Route(routes[number].mask, routes[number].mask, keys) for number, keys in large.items()]
            if parents:
                _rule_out_by_groups(rows, parents, failed)
            routes = [
                _Route(mask, parent.mask, parent.keys) for parent in parents
                for mask in _shared_columns(
                    [m for m in _open_sets(failed, parent.mask) if m != parent.mask], by_variety, parent.mask)
            ]
        found = [
            ([columns[j] for j in _members(m, n)], columns[i]) for m in _open_sets(failed) for i in range(n)
            if not m >> i & 1 and not failed[m, i] and all(failed[m ^ 1 << j, i] for j in _members(m, n))
        ]
    return df.sparkSession.createDataFrame(found, "determinants array<string>, dependent string")
