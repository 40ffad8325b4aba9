"""Token counts, ranked search and the conversation tree on small made-up rows, against plain Python versions."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from refinery.llm import conversation_trie as trie
from refinery.llm import lexical_search, line_runs, mixing, passages, quality, token_counts, tokens

DOCS = "doc_id long, text string, rank int, n_tokens string"
PARTS = ["a", "ab", "the", " ", "  ", " " * 17, "\n", "1", "23", "é", "日本", "▁", "😀", "‍", "\t", "ing", "-", "==", "****", "ция", "<s>", "\x00"]


@pytest.fixture(scope="module")
def made_up():
    """Invented texts: mixed scripts, runs of one sign, long words without spaces, nulls, blanks, repeated rows and ids."""
    rng = random.Random(5)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 40))) for _ in range(300)]
    texts += [None, "", " ", "\n\n", "x" * 3000, "日本語" * 700, " " * 900, "word " * 2000, "ab" * 900 + " " + "=" * 800]
    return [(i, text, 1, "x") for i, text in enumerate(texts)] + [(7, texts[7], 1, "x"), (7, "other text", 2, None), (None, "x" * 3000, None, None), (304, "x" * 3000, 1, "x")]


@pytest.mark.parametrize("chunk_chars", [1_000_000, 50])
def test_token_counts_equal_the_library(spark, made_up, chunk_chars):
    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY))
    expected = Counter()
    for doc_id, text, *_ in made_up:
        tokens = len(library.encode(text or ""))
        expected[doc_id, len((text or "").encode()), tokens, tokens > 200] += 1
    docs = spark.createDataFrame(made_up, DOCS).repartition(3)
    assert Counter(map(tuple, token_counts.token_counts(docs, limit=200, chunk_chars=chunk_chars).collect())) == expected


def test_forgetting_changes_no_count(monkeypatch, made_up):
    machine = token_counts.CountingTransducer(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY))
    texts = [" " + text.replace("▁", " ") for _, text, *_ in made_up if text]
    expected = [machine.count(text) for text in texts]
    monkeypatch.setattr(token_counts, "MAX_TRANSITIONS", 20)
    monkeypatch.setattr(token_counts, "MAX_WORDS", 5)
    assert [machine.count(text) for text in texts] == expected


def _terms(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def _best(docs, items, k):
    """Score every document for every item."""
    counted = [(doc_id, Counter(_terms(text)), len(_terms(text))) for doc_id, text, *_ in docs]
    n_docs, n_terms = sum(n > 0 for *_, n in counted), sum(n for *_, n in counted)
    held = Counter(term for _, terms, _ in counted for term in terms)
    rows = []
    for item_id, text in set(items):
        scored = []
        for doc_id, terms, n in counted:
            m = 25 + 75 * n * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * terms[t] // (1000 * terms[t] + 8 * m))
                        for t in _terms(text) if t in terms)
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0))
        rows += [(item_id, i, None if missing else d, -s) for i, (s, missing, d) in enumerate(sorted(scored)[:k], 1)]
    return sorted(rows, key=repr)


@pytest.mark.parametrize("index_docs, query_bytes", [(4096, 4_000_000), (16, 4_000_000), (16, 60)])
def test_search_equals_scoring_everything(spark, monkeypatch, index_docs, query_bytes):
    """Frequent and rare invented words, so that lists of every length meet; many scores are equal."""
    monkeypatch.setattr(lexical_search, "INDEX_DOCS", index_docs)
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", query_bytes)
    rng = random.Random(9)
    words = [f"w{i}" if i % 3 else f"É{i}" for i in range(60)]
    texts = [" ".join(words[min(int(rng.expovariate(0.12)), 59)] for _ in range(rng.randint(1, 40))) for _ in range(400)]
    docs = [(i * 3, text, 1, "x") for i, text in enumerate(texts)] + [(1, None, 1, "x"), (2, "?!", 1, "x"), (None, texts[0], 1, "x"), (0, texts[0], 1, "x")]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(1, 12))).upper()) for i in range(12)]
    items += [(20, None), (21, "unknown"), (0, items[0][1]), (22, "w1 w1 w1 W59-w58\tw2")]
    frames = spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(items, "item_id long, text string")
    found = lexical_search.top_documents(*frames, k=5)
    assert sorted(map(tuple, found.collect()), key=repr) == _best(docs, items, 5)


def test_search_without_documents_or_items(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert lexical_search.top_documents(docs, items).count() == 0
    assert lexical_search.top_documents(docs, items.limit(0)).count() == 0


TURNS = "conv_id long, turn int, role string, text string, depth string"


def _tree(rows, others=()):
    """Every opening of every conversation, in plain Python."""
    conversations = defaultdict(list, {c: [] for c in others})
    for conv_id, turn, role, text, _ in rows:
        if conv_id is not None:
            conversations[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: tuple(t[2:] for t in sorted(steps)) for c, steps in conversations.items()}
    members, below = defaultdict(list), defaultdict(set)
    for c in sorted(turns):
        for depth in range(len(turns[c]) + 1):
            members[turns[c][:depth]].append(c)
            if depth:
                below[turns[c][:depth - 1]].add(turns[c][:depth])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(trie.WORDS, node[-1][1])) if node else 0
        leaves[node] = sum(leaves[n] for n in below[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[n] for n in below[node])
    return sorted((m[0], len(n), members[n[:-1]][0] if n else None, len(m), len(below[n]), leaves[n], saved[n],
                   hashlib.sha256(",".join(str(c) for c in m if len(turns[c]) == len(n)).encode()).hexdigest())
                  for n, m in members.items()) if members else []


@pytest.mark.parametrize("tree_bytes", [8_000_000, 300])
def test_conversation_tree(spark, monkeypatch, tree_bytes):
    """Made-up chats: common openings, copies, a chain where each goes on from the last, over 256 replies to one turn."""
    monkeypatch.setattr(trie, "TREE_BYTES", tree_bytes)
    monkeypatch.setattr(trie, "IDS_PER_PIECE", 16)
    rng = random.Random(2)
    rows = [(c, t, "user" if t % 2 == 0 else None, rng.choice(["hi there", "well well", None, ""]), "x") for c in range(150) for t in range(rng.randint(1, 5))]
    rows += [(1000 + c, t, "user", f"step {t}", "x") for c in range(40) for t in range(c)]
    rows += [(2000 + c, t, "user", "hi there" if t == 0 else f"reply {c}", None) for c in range(400) for t in range(2)]
    rows += [(5, None, "user", "before all others", "x"), rows[3], rows[3], (None, 1, "user", "nobody", "x")]
    others = [3, 7000, 7001]
    turns = spark.createDataFrame(rows, TURNS).repartition(4)
    found = trie.conversation_trie(turns, spark.createDataFrame([(c,) for c in [*others, None]], "conv_id long"))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(_tree(rows, others), key=repr)


def test_conversation_tree_of_odd_tables(spark):
    nothing = spark.createDataFrame([], TURNS)
    assert trie.conversation_trie(nothing).count() == 0
    only_ids = trie.conversation_trie(nothing, spark.createDataFrame([(4,), (9,)], "conv_id long"))
    assert [tuple(r) for r in only_ids.collect()] == _tree([], [4, 9])
    long_chat = [(c, t, "user", f"turn {t}", None) for c in (1, 2) for t in range(3000)]
    found = trie.conversation_trie(spark.createDataFrame(long_chat, TURNS))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(_tree(long_chat), key=repr)


DOCUMENTS = "doc_id long, text string, source string"


def test_repeated_lines_in_every_script(spark):
    """Made-up lines: Windows line ends, tabs, Chinese without spaces, single words, and one document of 100,000 lines."""
    lines = ["one line of words", "alone", "这一行会重复出现", "last line here"]
    texts = ["\n".join(lines), "\r\n".join(["new text", lines[0] + "\t", lines[2], "other"]), "alone\nnot the same", "\n".join(f"number {i}" for i in range(100_000)),
             "\n".join(["fresh start", *(f"number {i}" for i in range(50_000, 100_000))])]
    found = line_runs.without_repeated_runs(spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], DOCUMENTS))
    rows = {r.doc_id: r for r in found.collect()}
    assert [len(rows[i].deleted_lines) for i in range(5)] == [0, 2, 0, 0, 50_000]
    assert (rows[1].text, rows[4].text, rows[2].text) == ("new text\r\nother", "fresh start", texts[2])


@pytest.mark.parametrize("shared", ["这是一段被抄袭的很长的文字用来测试没有空格的语言是否也能找到重复的段落。" * 3, "ข้อความนี้ถูกคัดลอกมาจากเอกสารอื่น " * 4])
def test_copied_passages_without_spaces(spark, shared):
    texts = ["开头。" + shared + "\nend", "another text. " + shared + "\nmore of it", "nothing shared here"]
    found = passages.repeated_passages(spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], DOCUMENTS)).collect()
    assert {r.doc_id for r in found} >= {1} and all(r.first_doc_id == 0 for r in found if r.doc_id == 1)


def test_thirds_stay_exact_in_a_long_mix(spark):
    weights = spark.createDataFrame([("=a", 1.0), ("=b", 2.0)], "source_key string, weight double")
    rows = {r.source_key: r for r in mixing.schedule(weights).collect()}
    assert rows["=a"].quota * 3 == rows["=a"].period == rows["=b"].period
    for source, share in (("=a", 1 / 3), ("=b", 2 / 3)):
        r = rows[source]
        slots = [turn * r.period + s for turn in range(45_000 // r.period + 1) for s in r.starts]
        assert all(abs(share * slot - k) < 1 + 1e-9 for k, slot in enumerate(slots))


def test_ids_equal_an_untouched_tokenizer():
    """Special strings inside a text, made up for the test."""
    plain, encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY)), tokens.TextEncoder()
    for text in ("<|endoftext|> x", "a<|endoftext|><|endoftext|>", "<|endoftext", "plain words é", "日本 <|endoftext|>"):
        assert list(memoryview(encoder(text)).cast("I")) == plain.encode(text, add_special_tokens=False).ids


def test_strata_without_labels_have_no_cutoffs(spark):
    """A made-up language without labels, whose good texts are full of signs, next to a well labelled one."""
    usual = [(i, " ".join(f"w{i}x{j}" for j in range(30)) + (" ###" * 30 if i % 3 == 0 else ""), "en") for i in range(1500)]
    unusual = [(5000 + i, " ".join(f"u{i}x{j} ###" for j in range(30)), "xx") for i in range(40)]
    labels = [(i, int(i % 3 != 0)) for i in range(1500)]
    verdicts = quality.quality_verdicts(spark.createDataFrame(usual + unusual, "doc_id long, text string, lang string"),
                                        spark.createDataFrame(labels, "doc_id long, quality int"))
    kept = {r.doc_id: r.kept for r in verdicts.where("not base_failed").collect()}
    assert all(kept[i] for i in kept if i >= 5000)
    assert not any(kept[i] for i in kept if i < 1500 and i % 3 == 0)
