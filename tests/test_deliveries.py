"""File summaries, version history, retention subtotals, interval and robust fits, and citations, against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from refinery.operators import bootstrap, citations, clustering, history, layers, robust, summaries
from refinery.operators.components import connected_components
from refinery.plans import deliveries, modelling, tabular
from tests.conftest import bag

START = dt.datetime(2024, 1, 1)


# ── file summaries ──────────────────────────────────────────────────────────


def _landed(rng, files):
    rows = []
    for number in range(files):
        t, landed = rng.choice([1, 1, 1, 2]), START + dt.timedelta(days=rng.randint(0, 200))
        for _ in range(rng.choice([1, 5, 400])):
            rows.append((f"/in/{number}/dataset{t}.csv", landed, t, rng.choice([None, f"p{rng.randint(0, 4000)}"]),
                         rng.choice([None, float("nan"), rng.gauss(170, 9)])))
    return rows


def _check_monthly(found, rows):
    months = defaultdict(set)
    for _, landed, t, *_ in rows:
        months[t].add(landed.date().replace(day=1))
    assert {(r.t, r.month) for r in found} == {(t, m) for t, ms in months.items() for m in ms}
    for r in found:
        so_far = [x for x in rows if x[2] == r.t and x[1].date().replace(day=1) <= r.month]
        assert (r.files, r.rows) == (len({x[0] for x in so_far}), len(so_far))
        persons = len({x[3] for x in so_far} - {None})
        assert abs(r.persons - persons) <= 0.05 * persons
        heights = sorted(x[4] for x in so_far if x[4] is not None and x[4] == x[4])
        for value, rank in zip(r[5:8], (0.01, 0.5, 0.99)):
            if not heights:
                assert value is None
                continue
            below, upto = np.searchsorted(heights, value), np.searchsorted(heights, value, "right")
            assert below / len(heights) - 0.01 <= rank <= upto / len(heights) + 0.01


SUMMARISED = "source_file string, landed_at timestamp, t int, Person_ID string, Height double"


def test_monthly_answers(spark):
    rows = _landed(random.Random(4), 60) + [("/in/x/dataset7.csv", START, 7, None, None)]
    files = summaries.file_summaries(spark.createDataFrame(rows, SUMMARISED).repartition(5))
    _check_monthly(summaries.monthly_answers(files).collect(), rows)


def test_new_files_are_added_to_stored_summaries(spark, sf001, tmp_path):
    rows = spark.read.parquet(f"{sf001}/measurements.parquet")
    cut = F.expr("landed_at < timestamp'2023-10-01 00:00:00 UTC'")
    accepted = layers.accepted_rows(rows, keep=("source_file", "landed_at"))
    plain = [(r.source_file, r.landed_at, r.t, r.Person_ID, r.Height) for r in accepted.collect()]
    for part in (rows.where(cut), rows.where(~cut)):
        part.write.mode("append").parquet(f"{tmp_path}/measurements.parquet")
        found = deliveries.quality_sketches(spark, str(tmp_path), database="summary_test").collect()
    _check_monthly(found, plain)
    stored = spark.table(f"summary_test.{deliveries.table_of_input('file_summaries', str(tmp_path))}")
    assert stored.count() == len({r[0] for r in plain})
    assert bag(deliveries.quality_sketches(spark, str(tmp_path), database="summary_test").collect()) == bag(found)


# ── versions ────────────────────────────────────────────────────────────────


def test_version_valid_at_a_time(spark):
    """Made-up versions with ties and gaps; one person has a third of all rows."""
    rng = random.Random(8)
    people = ["p0"] * 10 + [f"p{i}" for i in range(1, 20)]
    rows = [(rng.choice(people), START + dt.timedelta(hours=rng.randint(0, 60)), rng.choice("abc"), float(rng.randint(0, 3))) for _ in range(900)]
    asked = [(rng.choice([*people, "nobody"]), START + dt.timedelta(hours=rng.randint(-5, 70))) for _ in range(500)]
    best = defaultdict(dict)
    for person, landed, file, y in rows:
        best[person][landed] = max(best[person].get(landed, ("", 0.0)), (file, y))
    expected = set()
    for person, moment in asked:
        times = sorted(best.get(person, {}))
        begun = [t for t in times if t <= moment]
        later = [t for t in times if begun and t > begun[-1]]
        version = (begun[-1], later[0] if later else None, *best[person][begun[-1]]) if begun else (None,) * 4
        expected.add((person, moment, *version))
    frame = spark.createDataFrame(rows, "who string, landed timestamp, file string, y double").repartition(4)
    versions = history.version_history(frame, "who", "landed", ["file", "y"])
    assert versions.count() == sum(map(len, best.values()))
    found = history.valid_at(spark.createDataFrame(asked, "who string, moment timestamp"), versions, "who", "moment")
    assert bag(found.collect()) == bag(expected)


def test_person_as_of(spark, sf0001):
    found = deliveries.person_as_of(spark, sf0001, database="history_test")
    assert found.columns == ["Person_ID", "as_of", "valid_from", "valid_to", "source_file", "Y"]
    rows = found.collect()
    assert rows and len({r[:2] for r in rows}) == len(rows)
    assert all(r.valid_from is None or r.valid_from <= r.as_of and (r.valid_to is None or r.as_of < r.valid_to) for r in rows)
    assert spark.table("history_test.person_history").where("valid_to <= valid_from").count() == 0


# ── retention subtotals ─────────────────────────────────────────────────────


def test_every_level_equals_its_own_grouping(spark, data_dir):
    root = f"{data_dir}/odd"
    rows = layers.accepted_rows(tabular.landing(spark, root)).select(
        "t", "Edu", "Sex", "date", F.coalesce(layers.silver_condition(), F.lit(False)).alias("kept")).collect()
    counts = {}
    for t, edu, sex, date, kept in rows:
        try:
            month = date[:7] if date is not None and len(date) == 10 and dt.date.fromisoformat(date) else None
        except ValueError:
            month = None
        values = dict(zip(deliveries.CUBE, (t, edu, sex, month)))
        for size in range(5):
            for level in combinations(deliveries.CUBE, size):
                key = (",".join(level) or "all", *[values[c] if c in level else None for c in deliveries.CUBE])
                n, silver = counts.get(key, (0, 0))
                counts[key] = (n + 1, silver + kept)
    found = deliveries.retention_cube(spark, root).collect()
    assert len(found) == len(counts)
    for r in found:
        n, silver = counts[tuple(r[:5])]
        assert (r.n_bronze, r.n_silver) == (n, silver) and abs(r.pct_silver - 100 * silver / n) <= 0.005001


# ── clustered storage ───────────────────────────────────────────────────────


def test_filters_on_either_column_skip_files(spark, tmp_path):
    """Invented rows with correlated columns, a third of them with one common value, and repeated rows."""
    rng = random.Random(7)
    values = [(40.0 if i % 3 == 0 else float(rng.randint(18, 69)), rng.random() * 1000) for i in range(6000)]
    values = [(a, m + 15 * a, i // 2) for i, (a, m) in enumerate(values)] + [(18.0, 300.0, 1)] * 40
    rows = spark.createDataFrame(values, "age double, money double, other int")
    clustering.clustered_by(rows, "age", "money").write.parquet(str(tmp_path / "rows"))
    stored = spark.read.parquet(str(tmp_path / "rows"))
    assert bag(stored.collect()) == bag(values)
    files = clustering.file_ranges(stored, {"age": "a", "money": "m"}).collect()
    assert len(files) >= 64 and max(f.rows for f in files) <= 2 * len(values) / len(files)
    for column, low, high in ((0, "a_min", "a_max"), (1, "m_min", "m_max")):
        ordered = sorted(v[column] for v in values)
        for start in range(0, len(ordered) - 600, 50):
            a, b = ordered[start], ordered[start + 590]
            if sum(a <= v <= b for v in ordered) <= len(ordered) / 10:
                assert sum(f[low] <= b and f[high] >= a for f in files) <= 0.6 * len(files)


# ── regressions ─────────────────────────────────────────────────────────────


def _gold(rng, t, n):
    """Invented gold rows of dataset t that follow the generating coefficients."""
    edu = rng.integers(0, 3, n)
    rows = np.column_stack([rng.integers(18, 70, n), rng.integers(10, 91, n), rng.integers(40, 130, n), rng.random(n) * 1e5,
                            rng.integers(50, 110, n), edu == 0, edu == 1, edu == 2, rng.integers(0, 2, n)]).astype(float)
    true = np.array([tabular.TRUE_COEFFICIENTS[c] for c in layers.FEATURES])
    y = 10 + rows @ true + rng.normal(0, np.sqrt(t), n)
    return [(t, *map(float, r), float(v)) for r, v in zip(rows, y)]


GOLD = "t int, " + ", ".join(f"{c} double" for c in (*layers.FEATURES, "Y"))


def test_resampled_fits_spread_like_an_exact_bootstrap(spark):
    rng = np.random.default_rng(3)
    rows = _gold(rng, 4, 300)
    rows += rows[:40] * 3  # repeated rows
    frame = spark.createDataFrame(rows, GOLD)
    found = bootstrap.resampled_fits(frame, resamples=1000, seed=1)
    slopes = np.array([r.coefficients for r in found.repartition(3).collect()])
    assert slopes.shape == (1000, 9)
    data = np.array(rows)[:, 1:]
    exact = []
    for _ in range(3000):
        drawn = data[rng.integers(0, len(data), len(data))]
        x = np.column_stack([np.ones(len(drawn)), drawn[:, :5], drawn[:, 5:7], drawn[:, 8]])
        exact.append(np.linalg.lstsq(x, drawn[:, -1], rcond=None)[0][1:6])
    for i in range(5):
        lower, upper = np.quantile(slopes[:, i], [0.025, 0.975])
        assert 0.008 <= np.mean(np.array(exact)[:, i] < lower) <= 0.05
        assert 0.95 <= np.mean(np.array(exact)[:, i] < upper) <= 0.992
    again = bootstrap.resampled_fits(frame.repartition(7), resamples=1000, seed=1).collect()
    assert np.allclose(sorted(r.mse for r in again), sorted(r.mse for r in found.collect()), rtol=1e-9)


def test_intervals_cover_the_generating_coefficients(spark, sf001):
    rows = modelling.coefficient_intervals(spark, sf001, resamples=200).collect()
    assert all(r.lower <= r.upper for r in rows)
    true = {**tabular.TRUE_COEFFICIENTS}
    covered = [r.lower <= (r.t if r.term == "noise_variance" else true[r.term]) <= r.upper for r in rows]
    assert np.mean(covered) > 0.85


@pytest.mark.parametrize("share", [0.0, 0.02])
def test_robust_fit_reaches_the_least_loss(spark, share):
    rng = np.random.default_rng(6)
    rows = [r for t in (1, 9) for r in _gold(rng, t, 400)]
    rows = [(*r[:2], 900.0, *r[3:]) if rng.random() < share else r for r in rows] + [(3, *rows[0][1:])]
    for fit in robust.robust_fits(spark.createDataFrame(rows, GOLD).repartition(3)).collect():
        data = np.array([r for r in rows if r[0] == fit.t], float)
        x, y, scale = np.column_stack([np.ones(len(data)), data[:, 1:-1]]), data[:, -1], np.sqrt(fit.t)

        def loss(beta):
            r = np.abs(y - x @ beta) / scale
            return np.where(r <= 1.345, r * r / 2, 1.345 * r - 0.904512).mean()

        size, beta = np.abs(x).max(axis=0) + 1e-9, np.zeros(x.shape[1])
        for _ in range(400):  # plain reweighting, which goes down in every round
            w = np.sqrt(np.minimum(1, 1.345 / np.maximum(np.abs(y - x @ beta) / scale, 1e-12)))
            beta = np.linalg.lstsq(w[:, None] * x / size, w * y, rcond=None)[0] / size
        assert fit.n == len(data) and abs(fit.loss - loss(np.array(fit.best))) < 1e-6
        assert fit.loss <= loss(beta) * 1.000001 + 1e-6
        if fit.t != 3:
            assert abs(fit.best[1] - 0.15) < 0.05


# ── citations ───────────────────────────────────────────────────────────────


def test_connected_components(spark):
    chain = [(f"c{i:03}", f"c{i + 1:03}") for i in range(60)]
    links = [*chain, ("x", "y"), ("y", "z"), ("z", "x"), ("hub", "c010"), *[("star", f"s{i}") for i in range(50)]]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a string, b string")).collect()))
    assert {found[f"c{i:03}"] for i in range(61)} | {found["hub"]} == {"c000"}
    assert {found[n] for n in "xyz"} == {"x"} and {found[f"s{i}"] for i in range(50)} | {found["star"]} == {"s0"}
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0


def _typed(rng, text, errors):
    """The text with made-up typing errors."""
    for _ in range(errors):
        i, letter = rng.randrange(len(text)), rng.choice("abcdefghij")
        text = rng.choice([text[:i] + text[i + 1:], text[:i] + letter + text[i:], text[:i] + letter + text[i + 1:]])
    return text


def test_citations_with_typing_errors_share_a_work(spark):
    rng = random.Random(12)

    def word():
        return "".join(rng.choices(["ba", "ke", "lo", "mi", "su", "tra", "ven"], k=rng.randint(1, 4)))

    works = [f"{word()}, A. and {word()}, B. ({rng.randint(1990, 2020)}). {word()} {word()} {word()} {word()}. Journal of {word()}, "
             f"{rng.randint(1, 40)}({rng.randint(1, 12)}), pp. {rng.randint(1, 200)}-{rng.randint(201, 600)}." for _ in range(400)]
    rows = []
    for number, work in enumerate(works):
        for copy in range(rng.choice([1, 1, 2, 4])):
            text = _typed(rng, work, rng.randint(0, 4)) if copy else work
            rows.append((f"f{rng.randint(0, 30)}", len(rows), text.upper() if copy == 3 else text.replace(" ", "  ", 1), number))
    frame = spark.createDataFrame(rows, "filename string, entry int, citation string, number int")
    found = {r.entry: r for r in citations.citation_links(frame.drop("number")).collect()}
    assert len(found) == len(rows)
    first = {}
    for _, entry, _, number in rows:
        first.setdefault(number, found[entry].work)
    together = [found[entry].work == first[number] for _, entry, _, number in rows]
    assert np.mean(together) > 0.98
    assert len(set(first.values())) == len(works)  # no two works are taken for one
    files = defaultdict(set)
    for r in found.values():
        files[r.work].add(r.filename)
    assert all(r.cited_by == len(files[r.work]) for r in found.values())


def test_entries_of_a_cut_bibliography(spark):
    """A made-up paper whose bibliography runs over two pages."""
    pages = [("a.pdf", 1, "text [1] here\nReferences\n[1]  First, A. \n note\n [2] Second", 1, 2), ("a.pdf", 2, "[30] Third\n[x] no", 1, 2),
             ("b.pdf", 1, "[1] not cut", None, None)]
    frame = spark.createDataFrame(pages, "filename string, page_number int, raw_text string, heading_page int, heading_line int")
    assert Counter(map(tuple, citations.bibliography_entries(frame).collect())) == Counter(
        [("a.pdf", 1, "First, A."), ("a.pdf", 2, "Second"), ("a.pdf", 3, "Third")])
