"""Document flow against plain-Python restatements over the same file bytes.

The restatements follow the rules directly: str.split()/str.strip() give the
whitespace handling, pages split at form feeds, chunks are word windows.
"""

from __future__ import annotations

import datetime as dt
import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from refinery.operators import chunks as chunking
from refinery.operators import pages, search, vectors
from refinery.plans import documents
from tests.conftest import bag

FOLDER = "/volumes/papers/"
HEADINGS = ("references", "bibliography")


def _listing(spark, root):
    return spark.read.parquet(f"{root}/doc_files.parquet").toPandas()


def _selected(df):
    for r in df.itertuples():
        rest = r.path[len(FOLDER):] if r.path.startswith(FOLDER) else None
        if rest and "/" not in rest and rest.endswith(".pdf"):
            yield r, rest


def expected_pages(spark, root):
    out, quarantine = [], {}
    for r, name in _selected(_listing(spark, root)):
        data = bytes(r.content)
        if r.length == 0:
            quarantine[r.path] = "empty"
            continue
        try:
            text = data.decode("utf-8")
        except UnicodeDecodeError:
            quarantine[r.path] = "unreadable"
            continue
        parts = text.split("\f")
        kept = [(i + 1, p.strip()) for i, p in enumerate(parts) if p.strip()]
        if not kept:
            quarantine[r.path] = "blank"
        for number, body in kept:
            out.append((name, number, len(parts), body, len(body)))
    return out, quarantine


def expected_chunks(page_rows, size=150, overlap=30):
    out = []
    for name, number, total, body, _ in page_rows:
        words = body.split()
        start, i = 0, 0
        while words:
            end = min(start + size, len(words))
            out.append((f"{name}_{number}_{i}", name, number, total, i, " ".join(words[start:end]), end - start, start, end - 1))
            if end == len(words):
                break
            start += size - overlap
            i += 1
    return out


@pytest.fixture(scope="module")
def pages_sf001(spark, sf001):
    return expected_pages(spark, sf001)


def test_pages_and_quarantine_match(spark, sf001, pages_sf001):
    rows, quarantine = pages_sf001
    got = documents.page_table(spark, sf001, ingestion_ts="2024-01-01T00:00:00+00:00").drop("ingestion_ts")
    assert bag(got.collect()) == bag(rows)
    q = documents.classified_files(spark, sf001)
    assert {r.path: r.reason for r in pages.quarantine(q).collect()} == quarantine


def test_chunks_match(spark, sf001, pages_sf001):
    rows, _ = pages_sf001
    got = documents.silver_chunks(spark, sf001, database="chunk_test").drop("ingestion_ts")
    assert bag(got.collect()) == bag(expected_chunks(rows))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


@pytest.mark.parametrize("n,spans", [
    (0, []), (1, [(0, 0)]), (121, [(0, 120)]), (150, [(0, 149)]), (151, [(0, 149), (120, 150)]),
    (270, [(0, 149), (120, 269)]), (271, [(0, 149), (120, 269), (240, 270)]),
    (391, [(0, 149), (120, 269), (240, 389), (360, 390)]),
])
def test_chunk_spans(spark, n, spans):
    df = spark.createDataFrame([("f.pdf", 1, 1, " ".join(["w"] * n) or "", 0, "ts")],
                               "filename string, page_number int, total_pages int, raw_text string, char_count int, ingestion_ts string")
    got = [(r.start_word, r.end_word) for r in chunking.silver_chunks(df).orderBy("chunk_index").collect()]
    assert got == spans


def test_separator_whitespace_and_zero_width_space(spark):
    # U+00A0 and U+001F separate words, U+200B does not.
    df = spark.createDataFrame([("a.pdf", 1, 1, "a b\u001fc​d", 0, "ts")],
                               "filename string, page_number int, total_pages int, raw_text string, char_count int, ingestion_ts string")
    assert [r.chunk_text for r in chunking.silver_chunks(df).collect()] == ["a b c​d"]


def test_small_folder_rules(spark):
    # Made-up files for the test; bad.pdf is deliberately invalid UTF-8.
    files = [
        ("/volumes/papers/a.pdf", " one two\n\f \n\fthree".encode()),
        ("/volumes/papers/B.PDF", b"x"),
        ("/volumes/papers/a b.pdf", b"word"),
        ("/volumes/papers/archive/c.pdf", b"word"),
        ("/volumes/papers/_h.pdf", b"word"),
        ("/volumes/papers/bad.pdf", b"\xff\xfe"),
        ("/volumes/papers/empty.pdf", b""),
    ]
    listing = spark.createDataFrame(
        [(p, dt.datetime(2024, 1, 1), len(c), bytearray(c)) for p, c in files],
        "path string, modified_at timestamp, length long, content binary",
    )
    classified = pages.classify_files(pages.select_folder_files(listing, FOLDER))
    rows = pages.page_rows(classified, "ts").collect()
    got = sorted((r.filename, r.page_number, r.total_pages, r.char_count) for r in rows)
    assert got == [("_h.pdf", 1, 1, 4), ("a b.pdf", 1, 1, 4), ("a.pdf", 1, 3, 7), ("a.pdf", 3, 3, 5)]
    reasons = {r.filename: r.reason for r in pages.quarantine(classified).collect()}
    assert reasons == {"bad.pdf": "unreadable", "empty.pdf": "empty"}
    ids = sorted(r.chunk_id for r in chunking.silver_chunks(pages.page_rows(classified, "ts")).collect())
    assert "a.pdf_1_0" in ids and "a.pdf_3_0" in ids


def _cut_expected(page_rows):
    by_file = {}
    for row in page_rows:
        by_file.setdefault(row[0], []).append(row)
    kept, report = [], []
    for name, rows in by_file.items():
        rows.sort(key=lambda r: r[1])
        last = None
        for r in rows:
            for i, line in enumerate(r[3].split("\n"), start=1):
                if line.strip().lower() in HEADINGS:
                    last = (r[1], i)
        if last is None:
            kept.extend(rows)
            continue
        after = []
        for r in rows:
            if r[1] < last[0]:
                after.append(r)
            elif r[1] == last[0]:
                text = "\n".join(r[3].split("\n")[: last[1] - 1]).rstrip()
                if text:
                    after.append((r[0], r[1], r[2], text, len(text)))
        kept.extend(after)
        report.append((name, last[0], last[1], len(rows) - len(after),
                       sum(r[4] for r in rows) - sum(r[4] for r in after)))
    return kept, report


def test_bibliography_cut_and_report(spark, sf001, pages_sf001):
    rows, _ = pages_sf001
    kept, report = _cut_expected(rows)
    got = documents.strip_bibliography(spark, sf001).drop("ingestion_ts")
    assert bag(got.collect()) == bag(kept)
    assert bag(documents.bibliography_report(spark, sf001).collect()) == bag(report)
    assert report, "the data should hold bibliography headings"


def test_corpus_report(spark, sf001, pages_sf001):
    rows, quarantine = pages_sf001
    chunks = expected_chunks(rows)
    per_file = {}
    for r, name in _selected(_listing(spark, sf001)):
        if quarantine.get(r.path) == "unreadable":
            continue
        total = len(bytes(r.content).decode("utf-8").split("\f"))
        mine = [p for p in rows if p[0] == name]
        per_file[name] = (name, total, len(mine), total - len(mine), sum(len(p[3].split()) for p in mine),
                          sum(1 for c in chunks if c[1] == name), sum(p[4] for p in mine))
    assert bag(documents.document_corpus_report(spark, sf001).collect()) == bag(per_file.values())


def test_exact_duplicate_chunks(spark, sf001, pages_sf001):
    chunks = expected_chunks(pages_sf001[0])
    groups = {}
    for c in chunks:
        groups.setdefault(c[5], []).append(c)
    expected = [(text, len({c[1] for c in cs}), len(cs), min(c[0] for c in cs))
                for text, cs in groups.items() if len({c[1] for c in cs}) >= 2]
    assert bag(documents.exact_duplicate_chunks(spark, sf001).collect()) == bag(expected)


def test_near_duplicates_against_all_pairs(spark, sf001, pages_sf001):
    rows, _ = pages_sf001
    words = {}
    for r in sorted(rows, key=lambda r: (r[0], r[1])):
        words.setdefault(r[0], []).extend(r[3].split())
    sets = {f: {" ".join(w[i:i + 5]) for i in range(len(w) - 4)} for f, w in words.items() if len(w) >= 5}
    names = sorted(sets)
    exact = {}
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            exact[(a, b)] = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
    got = {(r.file_a, r.file_b): r.jaccard for r in documents.near_duplicate_documents(spark, sf001).collect()}
    for pair, j in exact.items():
        if j >= 0.9:
            assert pair in got
    for pair, j in got.items():
        assert exact[pair] >= 0.7 and abs(exact[pair] - j) <= 0.05


def test_hashing_encoder_and_normalisation(spark):
    enc = vectors.HashingEncoder(8)
    text = "alpha beta alpha"
    expected = np.zeros(8)
    for w in text.split():
        expected[int(hashlib.md5(w.encode()).hexdigest()[:8], 16) % 8] += 1
    assert np.allclose(enc.encode([text])[0], expected)
    df = spark.createDataFrame([(text,), ("",), (text,)], "chunk_text string")
    one = vectors.embed(df, enc, batch_size=1).collect()
    many = vectors.embed(df.repartition(3), enc, batch_size=64).collect()
    vecs = sorted(tuple(r.embedding) for r in one)
    assert vecs == sorted(tuple(r.embedding) for r in many)
    assert tuple([0.0] * 8) in vecs
    unit = expected / np.linalg.norm(expected)
    assert np.allclose(one[0].embedding, unit.astype(np.float32))
    scaled = spark.createDataFrame([([3.0, 4.0],), ([0.0, 0.0],)], "v array<float>")
    got = [r.n for r in scaled.select(vectors.l2_normalize(F.col("v")).alias("n")).collect()]
    assert got[0] == pytest.approx([0.6, 0.8]) and got[1] == [0.0, 0.0]


def _brute_top_k(qs, cs, k):
    out = []
    for qid, qv in qs:
        scored = sorted(((float(np.dot(np.asarray(qv, np.float64), np.asarray(cv, np.float64))), cid) for cid, cv in cs),
                        key=lambda x: (-x[0], x[1]))[:k]
        out.extend((qid, i + 1, cid, s) for i, (s, cid) in enumerate(scored))
    return out


@pytest.mark.parametrize("limit", [search.BROADCAST_LIMIT_BYTES, 1])
def test_exact_search_both_paths(spark, limit):
    rng = np.random.default_rng(7)
    cs = [(f"c{i:03d}", [float(x) for x in rng.normal(size=6).astype(np.float32)]) for i in range(300)]
    cs += [("c999", cs[5][1]), ("c000b", cs[0][1])]  # exact ties, broken by id
    qs = [(q, [float(x) for x in rng.normal(size=6).astype(np.float32)]) for q in range(9)] + [(99, cs[0][1])]
    qdf = spark.createDataFrame(qs, "question_id long, embedding array<float>")
    cdf = spark.createDataFrame(cs, "chunk_id string, embedding array<float>").repartition(4)
    got = search.top_k_exact(qdf, cdf, 5, broadcast_limit_bytes=limit, items_per_block=50, queries_per_block=3)
    assert bag(got.collect(), 9) == bag(_brute_top_k(qs, cs, 5), 9)


def test_retrieval_jobs(spark, sf001):
    q = {r.question_id: r.embedding for r in documents.question_embeddings(spark, sf001).collect()}
    raw = spark.read.parquet(f"{sf001}/questions.parquet").collect()
    assert set(q) == {r.question_id for r in raw if r.text is not None and r.text.strip()}
    corpus = [(r.chunk_id, r.embedding) for r in documents.gold_embeddings(spark, sf001, database="ret_test").collect()]
    expected = _brute_top_k(sorted(q.items()), corpus, 5)
    assert bag(documents.retrieve_top_k(spark, sf001).collect(), 9) == bag(expected, 9)
    stored = documents.retrieve_top_k(spark, sf001, corpus_table="ret_test.gold_embeddings")
    assert bag(stored.collect(), 9) == bag(expected, 9)
    approx = documents.ann_retrieve_top_k(spark, sf001).collect()
    kth = {}
    for qid, rank, _, s in expected:
        kth[qid] = s if rank == 5 or qid not in kth else min(kth[qid], s)
    good = sum(1 for r in approx if r.score >= kth[r.question_id] - 1e-9)
    assert good >= 0.9 * len(approx) and {r.question_id for r in approx} == set(q)
    ctx = {r.question_id: r for r in documents.answer_context(spark, sf001).collect()}
    texts = {r.chunk_id: r.chunk_text for r in spark.table("ret_test.gold_embeddings").collect()}
    for qid, rank, cid, _ in expected:
        assert ctx[qid].chunk_ids[rank - 1] == cid
    for qid, r in ctx.items():
        assert r.context == "\n\n".join(texts[c] for c in r.chunk_ids)


class _FormFeedExtractor:
    """A stand-in made up for the test: 'PDF' bytes here are UTF-8 pages split by form feeds."""

    name = "form-feed"

    def pages(self, data: bytes) -> list[str]:
        return data.decode("utf-8").split("\f")


def test_pluggable_extractor_matches_native_decoding(spark, sf001):
    listing = spark.read.parquet(f"{sf001}/doc_files.parquet")
    selected = pages.select_folder_files(listing, FOLDER)
    native = pages.page_rows(pages.classify_files(selected), "ts")
    plugged = pages.page_rows(pages.classify_with_extractor(selected, _FormFeedExtractor()), "ts")
    assert bag(plugged.collect()) == bag(native.collect())
    q_native = pages.quarantine(pages.classify_files(selected))
    q_plugged = pages.quarantine(pages.classify_with_extractor(selected, _FormFeedExtractor()))
    assert bag(q_plugged.collect()) == bag(q_native.collect())


def test_distinct_encoding_gives_same_rows(spark):
    enc = vectors.HashingEncoder(16)
    texts = [("a b c",), ("a b c",), ("zeta",), ("a b c",), ("",)]
    df = spark.createDataFrame([(i, t[0]) for i, t in enumerate(texts)], "id int, chunk_text string")
    once = vectors.embed(df, enc, distinct=True).collect()
    every = vectors.embed(df, enc, distinct=False).collect()
    assert bag(once) == bag(every)
    assert [r.id for r in sorted(once, key=lambda r: r.id)] == [0, 1, 2, 3, 4]


def test_embedding_values_are_the_encoder_output(spark, sf001):
    enc = documents.DEFAULT_ENCODER
    for r in documents.gold_embeddings(spark, sf001, database="emb_check").collect():
        assert np.array_equal(np.asarray(r.embedding, dtype=np.float32), vectors.unit_rows(enc.encode([r.chunk_text]))[0])
    for r in documents.question_embeddings(spark, sf001).collect():
        assert r.text == r.text.strip() and r.text
        assert np.array_equal(np.asarray(r.embedding, dtype=np.float32), vectors.unit_rows(enc.encode([r.text]))[0])


def test_shingles_from_file_rows_equal_shingles_from_pages(spark, sf001):
    from refinery.operators import dedup

    from_files = dedup.file_shingles_from_files(documents.classified_files(spark, sf001))
    from_pages = dedup.file_shingles(documents.page_table(spark, sf001))
    def norm(df):
        return sorted((r.filename, tuple(sorted(r.shingles))) for r in df.collect())

    assert norm(from_files) == norm(from_pages)


def test_bibliography_from_file_rows_equals_page_rows(spark, sf001):
    classified = documents.classified_files(spark, sf001)
    page_rows = pages.page_rows(classified, "ts")
    assert bag(pages.strip_bibliography_files(classified, "ts").collect()) == bag(pages.strip_bibliography(page_rows).collect())
    assert bag(pages.bibliography_report_files(classified).collect()) == bag(pages.bibliography_report(page_rows).collect())
