"""Corpus operators on small made-up documents, against plain Python versions of what they promise."""

from __future__ import annotations

import hashlib
import io
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from refinery.llm import (exact_dedup, language, line_runs, mixing, packing, passages, quality, rows, simhash, token_files,
                          tokens, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, kept string, digest int"


def _text(rng, words):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def made_up():
    """Invented rows: ordinary texts, copies, near copies, nulls, blanks, repeated rows and ids, one long text."""
    rng = random.Random(3)
    texts = [_text(rng, rng.randint(1, 120)) for _ in range(40)]
    texts += [texts[0], texts[0].replace(" ", "\n\t"), texts[1] + " ", texts[2] + " extra", None, "", " \n ", None, " é x  y"]
    texts += ["\n".join(texts[5:12]), "\n".join(["intro here", *texts[5:12], "end"]), _text(rng, 6000), "same words again and again now ok " * 9]
    out = [(i, t, rng.choice(["en", "de", None]), rng.choice(["a", "a", "a", "b", None]), "x", 1) for i, t in enumerate(texts)]
    return out + [out[3], (3, "another text with this id", "en", "b", None, None), (None, texts[4], None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, made_up):
    return spark.createDataFrame(made_up, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, nothing, made_up):
    groups = defaultdict(list)
    for doc_id, text, *_ in made_up:
        groups[hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).hexdigest()].append(doc_id)
    found = exact_dedup.exact_duplicates(docs).collect()
    assert len(found) == len(made_up)
    for r in found:
        ids = groups[r.text_sha256]
        assert r.doc_id in ids and r.group_size == len(ids) and r.keep_id == min(i for i in ids if i is not None)
    assert Counter(r.text_sha256 for r in found if r.kept) == Counter(groups.keys())
    assert exact_dedup.exact_duplicates(nothing).count() == 0


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs, nothing, made_up):
    found = simhash.near_duplicates(docs).collect()
    prints = [_fingerprint(t) for _, t, *_ in made_up]
    assert Counter((i, p) for (i, *_), p in zip(made_up, prints)) == Counter((r.doc_id, r.fingerprint % 2**64) for r in found)
    reach = _components(set(prints))
    least = defaultdict(lambda: 10**9)
    for (doc_id, *_), p in zip(made_up, prints):
        least[reach[p]] = min(least[reach[p]], 10**9 if doc_id is None else doc_id)
    assert all(r.component_id == least[reach[r.fingerprint % 2**64]] for r in found)
    kept = rows.keep_rows(docs, simhash.representatives(simhash.near_duplicates(docs)))
    assert kept.count() == len(set(reach.values())) and kept.columns == docs.columns
    assert simhash.near_duplicates(nothing).count() == 0


def _components(prints):
    reach = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (a ^ b).bit_count() <= 2 and reach[a] != reach[b]:
                    reach[a] = reach[b] = min(reach[a], reach[b])
                    changed = True
    return reach


def test_large_family_of_fingerprints_is_linked_without_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "POSTING_PAIRS", 4)
    rng = random.Random(5)
    family = {0x0123456789ABCDEF ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for _ in range(150)}
    family |= {rng.getrandbits(64) for _ in range(50)}
    df = spark.createDataFrame([(simhash._signed(p),) for p in family], "fingerprint long")
    found = {r.node % 2**64: r.component for r in simhash.connected(simhash._links(df)).collect()}
    expected = _components(family)
    groups = defaultdict(set)
    for p in family:
        groups[expected[p]].add(found.get(p, simhash._signed(p)))
    assert all(len(labels) == 1 for labels in groups.values())
    assert len({next(iter(x)) for x in groups.values()}) == len(groups)


def _measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_measures_and_cutoffs(spark, docs, nothing, made_up):
    labels = spark.createDataFrame([(0, 1), (1, 0), (None, 1)], "doc_id long, quality int")
    found = quality.quality_verdicts(docs, labels).collect()
    assert Counter((i, *_measures(t)) for i, t, *_ in made_up) == Counter(tuple(r)[:6] for r in found)
    for r in found:
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert r.kept == (not r.base_failed)  # three labels prove no cutoff
    assert quality.keep_good(docs, labels).count() == sum(r.kept for r in found)
    assert quality.quality_verdicts(nothing, labels).count() == 0


def test_cutoffs_spare_good_documents(spark):
    rng = random.Random(1)
    good = [(i, _text(rng, 30), "en") for i in range(3000)]
    bad = [(i, _text(rng, 30).replace(" ", " # "), "en") for i in range(3000, 3200)]
    df = spark.createDataFrame(good + bad, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i < 3000)) for i in range(3200)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality.quality_verdicts(df, labels).where("kept").collect()}
    assert kept == set(range(3000))


def test_small_strata_get_cutoffs(spark):
    rng = random.Random(14)
    text = lambda lang, junk: _text(rng, 30).replace(" ", " # ") if junk else _text(rng, 30)
    rows = [(lang, 1, False) for lang in "abcdefghij" for _ in range(400)] + [("big", 1, False)] * 700
    rows += [("a", 0, True), ("big", 0, True), ("unlabelled", None, True), ("unlabelled", None, False)] * 5 + [("signs", 1, True)] * 10
    data = [(i, text(lang, junk), lang, label) for i, (lang, label, junk) in enumerate(rows)]
    df = spark.createDataFrame(data, "doc_id long, text string, lang string, quality int")
    found = quality.quality_verdicts(df.drop("quality"), df.select("doc_id", "quality")).where("kept").collect()
    assert {r.doc_id for r in found} == {i for i, (lang, _, junk) in enumerate(rows) if not junk or lang in ("signs", "unlabelled")}


def test_mix_stays_within_one_block(spark, docs, nothing):
    rng = random.Random(2)
    df = spark.createDataFrame([(i, "x" * 100, rng.choice("aaab")) for i in range(2000)], "doc_id long, text string, source string")
    weights = spark.createDataFrame([("a", 0.3), ("b", 0.7)], "source string, weight double")
    found = mixing.mix(df, weights, block_bytes=500).collect()
    assert len(found) == 2000 and all(r.release <= r.slot < r.deadline for r in found)
    slots = sorted({(r.slot, r.source) for r in found})
    assert len({s for s, _ in slots}) == len(slots)
    end = min(max(s for s, x in slots if x == name) for name in "ab")
    for t in range(1, end):
        assert abs(sum(x == "a" for s, x in slots if s < t) - 0.3 * t) < 1
    assert mixing.mix(docs).count() == docs.count() == mixing.in_mixed_order(docs).count()
    assert mixing.mix(nothing).count() == 0


def test_packing(docs, nothing, made_up):
    encode = tokens.TextEncoder()
    found = packing.pack(docs).collect()
    total = Counter()
    for r in found:
        total[r.doc_id] += r.length
    assert sum(total.values()) == sum(len(encode(t or "")) // 4 + 1 for _, t, *_ in made_up)
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    long = next(i for i, t, *_ in made_up if t and len(t) > 20000)
    pieces = sorted((r.piece, r.start, r.length, r.ids_crc32) for r in found if r.doc_id == long)
    ids = encode(made_up[long][1]) + bytes(4)
    assert all(n == 2048 for _, _, n, _ in pieces[1:]) and pieces[-1][1] + pieces[-1][2] == len(ids) // 4
    assert all(zlib.crc32(ids[4 * s:4 * (s + n)]) == c for _, s, n, c in pieces)
    assert packing.pack(nothing).count() == 0


def test_packed_sequences_follow_the_mix(spark, tmp_path):
    rng = random.Random(13)
    data = [(i, _text(rng, 1000), "long") for i in range(300)] + [(i, _text(rng, 50), "short") for i in range(300, 6300)]
    df = spark.createDataFrame(data, "doc_id long, text string, source string")
    corpus_pipeline.source_mix(spark, df, "").write.parquet(str(tmp_path / "mix"))
    mixed = spark.read.parquet(str(tmp_path / "mix"))
    place = F.col("_metadata.file_name"), F.col("_metadata.row_index")
    for found in (corpus_pipeline.sequence_packing(spark, mixed, ""), packing.pack_in_order(mixed, *place, stretch_tokens=200_000)):
        found = found.collect()
        fill = Counter()
        for r in found:
            fill[r.sequence_id] += r.length
        n = len(fill)
        assert set(fill) == set(range(n)) and max(fill.values()) <= 2048 and {r.doc_id for r in found} == set(range(6300))
        assert n <= 1.02 * sum(fill.values()) / 2048 + 1
        shares = [np.zeros(2) for _ in range(4)]
        for r in found:
            shares[4 * r.sequence_id // n][int(r.doc_id < 300)] += r.length
        overall = sum(shares)[1] / sum(shares).sum()
        assert all(abs(s[1] / s.sum() - overall) < 0.15 for s in shares)


def test_packing_plan_is_near_the_bound():
    rng = np.random.default_rng(0)
    counts = dict(Counter(np.minimum(rng.lognormal(6, 0.8, 20000).astype(int) + 1, 2048).tolist()))
    plan, used = packing.plan_sequences(counts)
    assert used <= 1.01 * -(-sum(k * v for k, v in counts.items()) // 2048)


def test_pieces_encode_like_whole_texts(made_up):
    encode = tokens.TextEncoder(remembered=50)
    odd = ["a  b", "a\n b", " \n\n x", "don't  stop ", "<|endoftext|> x", " a  b", "x\x1c\x1cy", "I'll we've 's", "naïve Ñandú 12½ €5 µm ß", "a1b2 -- ?! x", "é ü\r\n\r\n z", ""]
    for text in odd + [t for _, t, *_ in made_up if t]:
        assert encode(text) == encode.encode_whole(text)


def test_token_files(spark, docs, nothing, made_up, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_token_files(docs, path)
    encode = tokens.TextEncoder()
    found = token_files.with_corpus_start(token_files.read_token_files(spark, path)).orderBy("start").collect()
    assert [r.doc_id for r in found] == sorted((r[0] for r in made_up), key=lambda i: (i is not None, i))
    end = np.array([token_files.END_ID], "<u4").tobytes()
    assert Counter(bytes(r.ids) for r in found) == Counter(encode(t or "") + end for _, t, *_ in made_up)
    assert [r.start for r in found] == np.cumsum([0, *[r.n_tokens for r in found[:-1]]]).tolist()
    assert token_files.read_token_files(spark, path, [7]).count() == 1
    part = next(f for f in os.listdir(path) if f.startswith("part") and os.path.getsize(f"{path}/{f}"))
    data = bytearray(open(f"{path}/{part}", "rb").read())
    table, id_bytes = token_files.seek_table(io.BytesIO(data))
    data[int(table[0]["offset"]) + 5] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        list(token_files.read_ids(io.BytesIO(data), table[:1], id_bytes))
    token_files.write_token_files(nothing, str(tmp_path / "none"))
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_repeated_passages(spark, docs, nothing):
    rng = random.Random(7)
    passage = ". ".join(_text(rng, 12) for _ in range(5))
    texts = [f"{_text(rng, 20)}. {passage}. {_text(rng, 5)}", f"{_text(rng, 9)}.\n{passage}. {_text(rng, 20)}", _text(rng, 50), None]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = passages.repeated_passages(df)
    (r,) = found.collect()
    assert (r.doc_id, r.first_doc_id, texts[1][r.first:r.last].strip()) == (1, 0, passage)
    cut = {x.doc_id: x.text for x in passages.without_passages(df, found).collect()}
    assert cut == {**dict(enumerate(texts)), 1: texts[1][:r.first] + texts[1][r.last:]}
    assert passages.repeated_passages(docs).count() > 0 and passages.repeated_passages(nothing).count() == 0


def test_repeated_line_runs(spark, docs, nothing):
    rng = random.Random(8)
    run = [_text(rng, 5) for _ in range(6)]
    texts = ["\n".join(["first", *run]), "\n".join(["alone", "", *run[:3], " ", *run[3:], "last"]), "alone\nfirst", None]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.text, r.deleted_lines) for r in line_runs.without_repeated_runs(df).collect()}
    assert found == {0: (texts[0], []), 1: ("alone\n\n \nlast", [2, 3, 4, 6, 7, 8]), 2: (texts[2], []), 3: (None, [])}
    assert line_runs.without_repeated_runs(docs).count() >= docs.distinct().count() and line_runs.repeated_runs(nothing).count() == 0


def test_repeated_lines_are_deleted_by_words(spark):
    rng = random.Random(12)
    own = iter([_text(rng, 6) + f" {i}" for i in range(200)])
    shared = [_text(rng, 4) + f" s{i}" for i in range(5)]
    one, two, three = shared[:1], shared[1:3], [shared[3], "word", shared[4]]
    texts = ["\n".join([next(own), *run, next(own)]) for run in (one, two, three, one, two, three, ["word"], ["word", shared[4]])]
    texts.append("\n".join([shared[0], "word", "other", "word", "other", "word"]))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.deleted_lines for r in line_runs.without_repeated_runs(df).collect()}
    assert found == {0: [], 1: [], 2: [], 3: [1], 4: [1, 2], 5: [1, 2, 3], 6: [], 7: [1, 2], 8: [0, 3, 4, 5]}


def test_language_held_out_accuracy(spark, docs, nothing):
    rng = random.Random(9)
    letters = {"aa": "abcdefgh", "bb": "efghijklé", "cc": "mnopqrst"}
    word = lambda lang: "".join(rng.choice(letters[lang]) for _ in range(5))
    data = [(i, " ".join(word(x) for _ in range(30)), x) for i in range(600) for x in [rng.choice(list(letters))]]
    df = spark.createDataFrame(data, "doc_id long, text string, lang string")
    model = language.train(df.where(~language.held_out()))
    found = language.identify(df, model).where("held_out").join(df, "doc_id").collect()
    assert len(found) > 100 and np.mean([r.lang == r.lang_pred for r in found]) > 0.98
    odd = {r.doc_id: r for r in language.identify(spark.createDataFrame([(1, None), (2, "12 !"), (3, "x")], "doc_id long, text string"), model).collect()}
    assert odd[1].lang_pred == odd[2].lang_pred == "und" and odd[3].lang_pred in letters
    untrained = language.train(nothing)
    assert {r.lang_pred for r in language.identify(docs, untrained).collect()} == {"und"}


def test_toxicity_held_out_and_misspelt(spark, docs, nothing):
    rng = random.Random(10)
    made = lambda bad: " ".join(_text(rng, rng.randint(10, 80)).split() + ["zzvile"] * bad + _text(rng, 20).split())  # zzvile: an invented insult
    data = [(i, made(i % 3 == 0), int(i % 3 == 0)) for i in range(600)]
    df = spark.createDataFrame(data, "doc_id long, text string, toxic int")
    model = toxicity.train(df.where(~language.held_out()))
    found = toxicity.score_toxicity(df, model).where("held_out").join(df, "doc_id").collect()
    assert np.mean([r.predicted == r.toxic for r in found]) > 0.97
    odd = spark.createDataFrame([(1, "a zzvilee b"), (2, None), (3, "")], "doc_id long, text string")
    assert {r.doc_id: r.predicted for r in toxicity.score_toxicity(odd, model).collect()} == {1: 1, 2: 0, 3: 0}
    assert toxicity.score_toxicity(docs, toxicity.train(nothing.withColumnRenamed("digest", "toxic"))).count() == docs.count()


def test_pipeline_stages_keep_columns(spark, docs, tmp_path):
    spark.createDataFrame([(0, 1)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    step = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        step = stage(spark, step, str(tmp_path))
        assert step.columns == docs.columns
    assert corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().count() == step.select("doc_id").distinct().count() > 0
