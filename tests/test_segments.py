"""Passages of one subject, against a plain version that counts every window anew."""

from __future__ import annotations

import random
import re
from collections import Counter

from refinery.operators.segments import topic_segments

SUBJECTS = {"sea": "wave tide salt reef boat gull sand foam", "law": "court judge claim oath jury plea bail writ",
            "bread": "flour yeast dough oven crust salt knead loaf"}


def _plain(pages: list[tuple[int, str]]) -> list[tuple]:
    words = [(page, w) for page, text in sorted(pages) for w in text.split()]
    compared = [re.sub(r"[\W_]", "", w.lower()) for _, w in words]
    blocks = [[w for w in compared[i:i + 20] if w] for i in range(0, len(words), 20)]
    similar = []
    for b in range(1, len(blocks)):
        left, right = (Counter(w for block in side for w in block) for side in (blocks[max(b - 10, 0):b], blocks[b:b + 10]))
        size = (sum(v * v for v in left.values()) * sum(v * v for v in right.values())) ** 0.5
        similar.append(round(sum(n * right[w] for w, n in left.items()) / size, 6) if size else 0.0)
    depth = [round(max(similar[max(i - 10, 0):i + 1]) + max(similar[i:i + 11]) - 2 * s, 6) for i, s in enumerate(similar)]
    mean = sum(depth) / len(depth) if depth else 0
    deep = (sum((d - mean) ** 2 for d in depth) / len(depth)) ** 0.5 if depth else 0
    starts = [0]
    for i, d in enumerate(depth):
        near = [(depth[j], -j) for j in range(max(i - 5, 0), min(i + 6, len(depth)))]
        if d > mean + deep / 2 and max(near) == (d, -i):
            starts.append((i + 1) * 20)
    return [(k, words[a][0], words[b - 1][0], b - a, " ".join(w for _, w in words[a:b])) for k, (a, b) in enumerate(zip(starts, [*starts[1:], len(words)]))]


def _text(draw: random.Random, subject: str, n: int) -> str:
    return " ".join(draw.choice(SUBJECTS[subject].split()) + draw.choice(["", "", ",", "."]) for _ in range(n))


def test_passages_follow_the_subject(spark):
    draw = random.Random(5)  # made-up papers whose subject changes at known words
    files = {
        "a.pdf": [(1, _text(draw, "sea", 400)), (2, _text(draw, "law", 300)), (3, _text(draw, "law", 100) + "\n" + _text(draw, "bread", 407))],
        "short.pdf": [(4, "One  short – page")],
        "signs.pdf": [(1, "- " * 90)],
        "repeats.pdf": [(2, "same words again " * 200), (1, "same words again " * 100)],
        "blank.pdf": [(1, "  "), (2, "")],
    }
    files |= {f"mixed{i}.pdf": [(p, _text(draw, draw.choice(list(SUBJECTS)), draw.randrange(1, 500))) for p in (1, 2, 3, 4)] for i in range(12)}
    pages = spark.createDataFrame([(f, p, t) for f, ps in files.items() for p, t in ps], "filename string, page_number int, raw_text string")
    got: dict[str, list] = {}
    for r in topic_segments(pages).orderBy("filename", "segment").collect():
        got.setdefault(r["filename"], []).append(tuple(r)[1:])
    assert got == {f: _plain(ps) for f, ps in files.items() if f != "blank.pdf"}
    starts = [sum(r[3] for r in got["a.pdf"][:i]) for i in range(len(got["a.pdf"]))]
    assert {400, 800} <= set(starts)
    assert topic_segments(pages.limit(0)).count() == 0
