"""Phrase mining against a plain count of all phrases, over small texts made up for the test."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from featurewright.llm import phrases


def brute_force(docs, least, top):
    count, total = Counter(), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            count.update((lang, tuple(words[i:i + n])) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = []
    for (lang, words), a in count.items():
        if a < least or len(words) < 2:
            continue
        cuts = [(2_000_000 * a // (count[lang, words[:k]] + count[lang, words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        out.append((lang, words, a, count[lang, words[:k]], count[lang, words[k:]], total[lang], score))
    held = Counter()
    for lang, words, a, *_ in out:
        for n in range(2, len(words)):
            for i in range(len(words) - n + 1):
                held[lang, words[i:i + n]] = max(held[lang, words[i:i + n]], a)
    rows = []
    for lang in total:
        own = [(-x[6], -x[2], " ".join(x[1]).encode(), x) for x in out if x[0] == lang and 100 * held[lang, x[1]] < 80 * x[2]]
        rows += [(lang, rank, p.decode(), x[2], x[3], x[4], x[5], x[6]) for rank, (_, _, p, x) in enumerate(sorted(own)[:top], 1)]
    return sorted(rows)


@pytest.fixture(scope="module")
def docs():
    r = random.Random(9)
    words = ["the", "The", "of", "New", "York", "été", "É", "漢", "a-b", "\x1c", "\x00x", "tree", "lake"]
    text = lambda n: "".join(r.choices(words, range(13, 0, -1))[0] + r.choice([" ", " ", " ", "\t ", ". ", "\n", " ! ", ","]) for _ in range(n))
    rows = [(r.choice(["en", "fr", None]), text(r.choice([0, 1, 4, 50]))) for _ in range(400)]
    return rows + [("en", text(20_000)), ("en", None), ("", "of the lake " * 50), *[("de", "one passage that many texts share, word by word")] * 60]


@pytest.mark.parametrize("group_suffixes", [10**6, 2000, 100])
def test_phrases_match_brute_force(spark, docs, group_suffixes):
    table = spark.createDataFrame([(*d, "extra", 1) for d in docs], "lang string, text string, phrase string, count int").repartition(3)
    found = phrases.rank_phrases(phrases.count_phrases(table, group_suffixes), 60)
    assert sorted(map(tuple, found.collect())) == brute_force(docs, phrases.LEAST, 60)


def test_no_texts(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_subtree_counts_are_totals_of_leaves():
    suffixes = np.random.default_rng(2).integers(1, 4, (500, 4))
    expected = Counter(tuple(s[:n]) for s in suffixes.tolist() for n in (2, 3, 4))
    found = {tuple(node): n for nodes, counts in phrases.count_nodes(suffixes, np.ones(500, np.uint8), 5) for node, n in zip(nodes.tolist(), counts.tolist())}
    assert found == {s: n for s, n in expected.items() if n >= 5}
