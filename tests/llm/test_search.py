"""Ranked search against a plain computation over small texts made up for the test."""

import math
import random
import re
from collections import Counter

from featurewright.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    lower = {c: chr(c + 32) for c in range(65, 91)}
    return TERM.findall((text or "").translate(lower))


def brute_force(items, docs, top):
    tf = [(i, Counter(terms(t))) for i, t, *_ in docs]
    n = sum(bool(c) for _, c in tf)
    total = sum(sum(c.values()) for _, c in tf)
    held, out = Counter(t for _, c in tf for t in c), []
    words = {}
    for item, text in items:
        words.setdefault(item, set()).update(terms(text))
    for item, own in words.items():
        scores = []
        for doc_id, counts in tf:
            m = 10 + (90 * sum(counts.values()) * n) // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m))
                        for t in own if counts[t])
            if score > 0:
                scores.append((-score, doc_id is not None, doc_id or 0, doc_id))
        out += [(item, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scores)[:top], 1)]
    return sorted(out, key=repr)


def test_search_matches_brute_force(spark, monkeypatch):
    r = random.Random(5)
    words = ["Tree", "tree", "ÉTÉ", "été", "a", "b2", "x", "漢字", "lake", "stone", "İ", "ß"]
    mark = [" ", ".", "-", "\n", " , ", "_", "\x00", "  "]
    text = lambda n: "".join(r.choice(words) + r.choice(mark) for _ in range(n))
    docs = [(i, text(r.choice([1, 3, 10, 60])), "extra") for i in range(300)]
    docs += [(400 + i, docs[7][1], "copy") for i in range(20)] + [docs[7], (None, text(9), None)]
    docs += [(500, None, None), (501, "", None), (502, " .\n", None), (503, text(30_000), None)]
    items = [(i, text(5)) for i in range(12)] + [(3, "lake"), (3, "lake"), (20, None), (21, "--"), (22, "nowhere"), (None, "stone")]
    d = spark.createDataFrame(docs, "doc_id long, text string, item_id string").repartition(5)
    q = spark.createDataFrame(items, "item_id long, text string")
    expected = brute_force(items, docs, 10)
    assert sorted(map(tuple, search.search(q, d).collect()), key=repr) == expected
    monkeypatch.setattr(search, "BLOCK_BYTES", 100)
    monkeypatch.setattr(search, "CELLS", 50)
    assert sorted(map(tuple, search.search(q, d).collect()), key=repr) == expected
    assert search.search(q.limit(0), d).count() == 0
    assert search.search(q, d.limit(0)).count() == 0
