"""Column dependencies and distribution drift, against versions that compare all rows."""

from __future__ import annotations

import itertools
import math
import random

from refinery.operators.dependencies import column_dependencies
from refinery.operators.drift import distribution_drift
from tests.conftest import bag

COLUMNS = ["a", "b", "c", "d", "e"]


def _determines(rows: list[tuple], given: tuple[int, ...], column: int) -> bool:
    seen: dict = {}
    return all(seen.setdefault(tuple(repr(r[i]) for i in given), repr(r[column])) == repr(r[column]) for r in rows)


def _brute_force(rows: list[tuple]) -> set:
    found = set()
    for column in range(len(COLUMNS)):
        others = [i for i in range(len(COLUMNS)) if i != column]
        for size in range(len(COLUMNS)):
            for given in itertools.combinations(others, size):
                smaller = any(set(f) <= set(given) for f, c in found if c == column)
                if not smaller and _determines(rows, given, column):
                    found.add((given, column))
    return {(tuple(COLUMNS[i] for i in given), COLUMNS[column]) for given, column in found}


def test_dependencies_equal_brute_force(spark):
    schema = "a int, b string, c double, d double, e string"
    draw = random.Random(3)
    nan = float("nan")
    for number in range(3):
        rows = []
        for _ in range(60 * (number + 1)):
            a, b = draw.choice([None, 1, 2, 3, 4]), draw.choice([None, "", "x", "y"])
            rows.append((a, b, draw.choice([nan, None, 0.5, 2.0]), None if a is None else a * 2.0, "same" if number else f"{a}{b}"))
        rows += rows[:10]
        # A sample of a few rows leaves most sets to the passes over all rows.
        for sample in (3, 10_000):
            got = column_dependencies(spark.createDataFrame(rows, schema), COLUMNS, sample_rows=sample).collect()
            assert len(got) == len({(tuple(r[0]), r[1]) for r in got})
            assert {(tuple(r[0]), r[1]) for r in got} == _brute_force(rows)
    assert column_dependencies(spark.createDataFrame([], schema), COLUMNS).count() == 0


def test_large_groups_are_divided_further(spark):
    draw = random.Random(8)
    rows = [(draw.choice([None, None, n]), str(draw.randrange(9)), draw.choice([0.5, 2.0]), float(n // 3), draw.choice("xy")) for n in range(240)]
    df = spark.createDataFrame(rows + rows[:30] * 3, "a int, b string, c double, d double, e string")
    for size in (1, 6, 90):
        got = column_dependencies(df, COLUMNS, sample_rows=4, group_rows=size).collect()
        assert {(tuple(r[0]), r[1]) for r in got} == _brute_force(rows)


def test_drift_equals_the_greatest_gap(spark):
    draw = random.Random(4)
    nan = float("nan")
    rows = [(t, draw.choice([draw.gauss(t / 4, 1), round(draw.random(), 1), None, nan]), None if t == 3 else float(draw.randrange(3 + t)))
            for t in (1, 3, 4, 9) for _ in range(50 * t)]
    expected = []
    for at, column in ((1, "x"), (2, "y")):
        values = {t: [r[at] for r in rows if r[0] == t and r[at] is not None and not math.isnan(r[at])] for t in (1, 3, 4, 9)}
        filled = [t for t in values if values[t]]
        for before, t in zip(filled, filled[1:]):
            a, b = values[t], values[before]
            gap = max(abs(sum(v <= x for v in a) / len(a) - sum(v <= x for v in b) / len(b)) for x in a + b)
            expected.append((t, column, before, len(a), len(b), gap, gap > 1.358 * ((len(a) + len(b)) / (len(a) * len(b))) ** 0.5))
    df = spark.createDataFrame(rows, "t int, x double, y double")
    for ranges in (2, 50):
        got = distribution_drift(df, ["x", "y"], ranges).select("t", "column", "previous_t", "n", "n_previous", "distance", "drifted")
        assert bag(got.collect()) == bag(expected)
    assert distribution_drift(df.limit(0), ["x", "y"]).count() == 0
