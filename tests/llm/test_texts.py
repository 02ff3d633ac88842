"""Text operators against brute force, on small rows made up for the tests: odd, empty, repeated and very long texts."""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from featurewright.llm import copies, exchange, mixing, ngrams, passages, pieces, quality, shards, similar, wordpiece

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, source string, size string, part int"


def made_up_rows() -> list[tuple]:
    r = random.Random(4)
    vocabulary = ["".join(r.choice("aeioubdÉß漢") for _ in range(r.randint(1, 6))) for _ in range(300)]
    texts = [" ".join(r.choice(vocabulary) for _ in range(n)) for n in [0, 1, 3, 4, 5, 19, 20, 21, 60, 200, 3000] * 2]
    base = texts[9]
    near = [" ".join("x" if i == k else w for i, w in enumerate(base.split())) for k in (5, 50, 120)]
    texts += [None, "", " \t\n", base, base.replace(" ", "\n"), base.upper(), base + " " + texts[8], *near, near[0],
              "same words again " * 40, "a" * 5000, "### $$$ <|endoftext|> </s> \x00 😀", "line\nline\n\nline"]
    rows = [(i, t, r.choice(["a", "b", None]), "clash", 9) for i, t in enumerate(texts)]
    return rows + [rows[30], (None, texts[9], "a", None, None)]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(frame) -> dict:
    return {r["doc_id"]: r for r in frame.collect()}


def split(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def test_pieces_match_the_sentencepiece_library(docs, rows, empty):
    from sentencepiece import SentencePieceProcessor
    library = SentencePieceProcessor(model_file=PIECES)
    found = by_id(pieces.encode_documents(docs, PIECES))
    for doc_id, text, *_ in rows:
        ids = [1, *library.encode(text or ""), 2]
        own = found[doc_id]
        assert np.frombuffer(own["ids"], "<u4").tolist() == ids and own["n_tokens"] == len(ids)
        assert own["decoded"] == library.decode(ids)
        assert own["decoded_sha256"] == hashlib.sha256(own["decoded"].encode()).hexdigest()
    assert pieces.encode_documents(empty, PIECES).count() == 0


def test_merge_order_on_repeating_characters():
    from sentencepiece import SentencePieceProcessor
    library, model, r = SentencePieceProcessor(model_file=PIECES), pieces.PieceModel(PIECES), random.Random(8)
    texts = ["".join(r.choice("aab ti=-\n▁é") for _ in range(r.randint(1, 50))) for _ in range(3000)]
    for text, ids in zip(texts, model.encode_texts(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == [1, *library.encode(text), 2]
        assert model.decode(ids) == library.decode([1, *library.encode(text), 2])


def test_shards_hold_every_token_in_order(docs, rows, empty):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(WORDS)
    found = sorted(shards.store_tokens(docs, WORDS, 2).collect(), key=lambda r: r["start"])
    ids = [np.array([*library.encode(t or "", add_special_tokens=False).ids, 2], "<u4")
           for _, t, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))]
    assert [r["ids_crc32"] for r in found] == [zlib.crc32(i) for i in ids]
    assert [r["start"] for r in found] == np.cumsum([0, *map(len, ids)])[:-1].tolist()
    assert shards.store_tokens(empty, WORDS, 2).count() == 0


def test_wavelet_matrix_answers_like_the_array():
    values = np.random.default_rng(1).integers(0, 50, 3000).astype(np.uint16)
    matrix = shards.WaveletMatrix.build(values, 6)
    assert (matrix.ids() == values).all()
    for at in (0, 511, 512, 2999):
        assert matrix[at] == values[at]
    for value in (0, 7, 49, 60):
        places = np.flatnonzero(values == value)
        assert matrix.count(value, 1000) == (places < 1000).sum()
        assert [matrix.find(value, k) for k in range(len(places))] == places.tolist()
    with pytest.raises(IndexError):
        matrix.find(60, 0)


def test_repeated_passages(docs, rows, empty):
    found, seen = by_id(passages.remove_repeats(docs)), set()
    for doc_id, text, *_ in sorted(set(r[:2] for r in rows if r[0] != 30), key=lambda r: (r[0] is not None, r[0] or 0)):
        words = split(text)
        gone = [False] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            if window in seen:
                gone[k:k + 20] = [True] * 20
            seen.add(window)
        own = found[doc_id]
        assert (own["n_words"], own["n_removed"]) == (len(words), sum(gone))
        assert own["kept_text"].encode() == b" ".join(w for w, g in zip(words, gone) if not g)
    assert passages.remove_repeats(empty).count() == 0


def test_near_duplicates(docs, rows, empty):
    found = by_id(similar.link_similar(docs))
    sets = {}
    for doc_id, text, *_ in rows:
        words = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets if i is not None}
    for _ in group:
        for a in group:
            for b in group:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    assert {i: found[i]["component_id"] for i in group} == group
    assert {i: found[i]["n_shingles"] for i in sets} == {i: len(s) for i, s in sets.items()}
    assert len(set(group.values())) < len(group)
    assert similar.link_similar(empty).count() == 0


def test_near_duplicates_among_texts_of_shared_passages(spark):
    # Made-up letters: every passage occurs in very many of them, and few are alike as a whole.
    r = random.Random(12)
    passages_ = [[f"p{p}w{k}" for k in range(r.randint(4, 14))] for p in range(6)]
    texts = []
    for _ in range(500):
        words = [w for p in r.choices(passages_, k=r.randint(2, 5)) for w in p]
        for _ in range(r.choice([0, 0, 1])):
            words[r.randrange(len(words))] = f"new{r.randrange(40)}"
        texts.append(" ".join(words))
    sets = [{tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} for w in map(str.split, texts)]
    links = [(a, b) for a in range(len(sets)) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    group, before = list(range(len(sets))), None
    while group != before:
        before = list(group)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    found = by_id(similar.link_similar(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [found[i]["component_id"] for i in range(len(texts))] == group
    assert 100 < len(set(group)) < 450


def test_scores_match_brute_force(docs, rows, empty):
    found = by_id(ngrams.score_documents(docs))
    tokens = {i: [*(t or "").encode().lower().split(), None] for i, t, *_ in rows}
    count = Counter(w for i, t, *_ in rows if not ngrams.held_out(i) for w in tokens[i])
    total = sum(count.values())
    before = {i: ["<start>", *own[:-1]] for i, own in tokens.items()}
    trained = [i for i, *_ in rows if not ngrams.held_out(i)]
    pairs = Counter(p for i in trained for p in zip(before[i], tokens[i]))
    context = Counter(w for i in trained for w in before[i])
    for doc_id, own in found.items():
        share = {w: (count[w] + 0.1) / (total + 0.1 * (len(count) + 1)) for w in tokens[doc_id]}
        score = sum(math.log10((pairs[v, w] + ngrams.PRIOR * share[w]) / (context[v] + ngrams.PRIOR))
                    for v, w in zip(before[doc_id], tokens[doc_id]))
        assert math.isclose(own["score"], score, rel_tol=1e-9)
        base = sum(math.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in tokens[doc_id])
        assert math.isclose(own["base_score"], base, rel_tol=1e-9)
        assert (own["n_tokens"], own["train_tokens"]) == (len(tokens[doc_id]), total)
        assert own["n_known"] == sum(count[w] > 0 for w in tokens[doc_id])
    assert ngrams.score_documents(empty).count() == 0


def test_held_out_texts_score_better_than_word_by_word(spark):
    # Made-up texts in which each word mostly tells the next one.
    r = random.Random(6)
    texts = []
    for i in range(400):
        words = [r.randrange(20)]
        while len(words) < 60:
            words.append((words[-1] * 7 + 3) % 20 if r.random() < 0.8 else r.randrange(20))
        texts.append((i, " ".join(f"w{w}" for w in words)))
    held_out = ngrams.score_documents(spark.createDataFrame(texts, "doc_id long, text string")).where("held_out").collect()
    assert len(held_out) > 20 and all(d["score"] > 0.8 * d["base_score"] for d in held_out)


def test_results_do_not_depend_on_the_number_of_parts(docs, monkeypatch):
    jobs = [ngrams.score_documents, passages.remove_repeats, similar.link_similar]
    few = [sorted(map(repr, job(docs).collect())) for job in jobs]
    monkeypatch.setattr(exchange, "PART_BYTES", 3000)
    assert exchange.in_parts(docs)[1] > 8
    for job, rows in zip(jobs, few):
        for a, b in zip(sorted(map(repr, job(docs).collect())), rows, strict=True):
            assert a == b


def test_next_word_probabilities_sum_to_one():
    share = np.array([0.5, 0.3, 0.2])
    seen, context = np.array([[3, 1, 0], [0, 0, 2], [0, 0, 0], [1, 0, 0]]), np.array([4, 2, 0, 1])
    state, word = np.nonzero(seen)
    weight = np.log10((seen[state, word] + ngrams.PRIOR * share[word]) / (context[state] + ngrams.PRIOR))
    model = ngrams.BackoffAutomaton(np.log10(share), np.log10(ngrams.PRIOR / (context + ngrams.PRIOR)), state, word, weight)
    assert math.isclose(sum(10 ** model.score([w]) for w in range(3)), 1)
    assert math.isclose(sum(10 ** (model.score([0, w]) - model.score([0])) for w in range(3)), 1)


def test_exact_copies(docs, rows, empty):
    found = {(r["doc_id"], r["text"]): r for r in copies.mark_copies(docs).collect()}
    groups: dict[str, list] = {}
    for doc_id, text, *_ in rows:
        groups.setdefault("".join(c for c in text or "" if c not in " \t\n\r\v\f"), []).append((-len(text or ""), doc_id is not None, doc_id or 0, doc_id))
    for doc_id, text, *_ in rows:
        group = groups["".join(c for c in text or "" if c not in " \t\n\r\v\f")]
        own = found[doc_id, text]
        assert (own["keep_id"], own["group_size"], own["kept"]) == (min(group)[3], len(group), doc_id == min(group)[3])
    kept = copies.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert copies.mark_copies(docs, bits=64).where("kept").select("doc_id").distinct().count() == len(groups)
    assert copies.drop_copies(empty).count() == 0


def test_rule_counts_and_verdict(spark, docs, empty):
    def brute(text: str) -> list[int]:
        words, lines = text.encode().split(), [x for x in text.split("\n") if x.encode().split()]
        windows = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        inside = {k + j for k in range(len(words) - 4) if windows[tuple(words[k:k + 5])] > 1 for j in range(5)}
        return [len(words), len(b"".join(words).decode()), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(inside)]

    for _, text, *_ in made_up_rows():
        assert quality.count_rules((text or "").encode())[:5] == brute(text or "")
    r = random.Random(6)
    texts = [" ".join(r.choice(["tree", "Lake", "stone", "a", "river", "of"]) + ("***" if i % 7 == 0 else "") for _ in range(80)) for i in range(700)]
    many = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 7 != 0)) for i in range(350)], "doc_id long, quality int")
    kept = {r["doc_id"]: r["kept"] for r in quality.judge_documents(many, labels).where("not base_failed").collect()}
    unseen = [i for i in kept if i >= 350]
    assert sum(kept[i] == (i % 7 != 0) for i in unseen) >= 0.98 * len(unseen)
    assert quality.judge_documents(docs, labels.limit(0)).where("kept = base_failed").count() == 0
    assert quality.judge_documents(empty, labels).count() == 0


def test_word_pieces_are_greedy():
    first, later, r = {"a", "ab", "abcd", "b", "c"}, {"b", "c", "bc", "cd", "d", "ab"}, random.Random(2)
    counter = wordpiece.PieceCounter(first, later)
    for _ in range(3000):
        word, at, n = "".join(r.choice("abcd") for _ in range(r.randint(1, 9))), 0, 0
        while at < len(word):
            ends = [e for e in range(len(word), at, -1) if word[at:e] in (later if at else first)]
            if not ends:
                n = 0
                break
            at, n = ends[0], n + 1
        assert counter.count(word) == n


def test_word_piece_counts_of_documents(docs, rows, empty):
    found = by_id(wordpiece.count_tokens(docs, PIECES))
    assert {i: found[i]["n_words"] for i, *_ in rows} == {i: len(split(t)) for i, t, *_ in rows}
    assert all(r["n_tokens"] >= r["n_words"] for r in found.values())
    assert wordpiece.count_tokens(empty, PIECES).count() == 0


def test_targets_share_the_excess(spark):
    def targets(sizes: list[int], weights: list[float]) -> list[float]:
        sources = spark.createDataFrame([(size, i) for i, size in enumerate(sizes)], "source_size long, source_no long")
        return [r["target"] for r in mixing.with_targets(sources, weights).orderBy("source_no").collect()]

    assert targets([10, 100, 100], [5, 1, 1]) == [30, 90, 90]
    assert targets([0, 10], [1, 1]) == [0, 10]
    assert targets([0, 0], [1, 1]) == [0, 0]
    assert targets([1, 4, 100, 1000], [100, 10, 10, 1]) == [3, 12, 300, 790]


def test_mix_of_more_sources_than_groups(spark, monkeypatch):
    monkeypatch.setattr(mixing, "GROUPS", 7)
    r = random.Random(5)
    rows = [(i, "w " * r.randint(1, 9), None if i % 50 == 0 else f"host{i % 50}") for i in range(5000)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), shards=8).collect()
    order = sorted({x[2] for x in rows}, key=lambda s: (s is None, s or ""))
    size = sum(x["size"] for x in mixed)
    for i, source in enumerate(order):
        own = [x for x in mixed if x["source"] == source]
        weights = sum((1, 2, 3)[k % 3] for k in range(len(order)))
        assert abs(own[0]["target"] - size * (1, 2, 3)[i % 3] / weights) < 1e-6
        assert abs(sum(x["taken"] for x in own) - own[0]["target"]) <= 5
    copies = Counter(shard for x in mixed for shard in x["shards"])
    assert len(mixed) == 5000 and len(copies) == 8 and max(copies.values()) < 1.3 * min(copies.values())


def test_mix_meets_targets(spark, docs, empty):
    r = random.Random(3)
    many = spark.createDataFrame([(i, "w " * r.randint(1, 60), "abc"[min(2, i % 7)]) for i in range(4000)], "doc_id long, text string, source string")
    mixed = mixing.mix(many, shards=8)
    rows = mixed.collect()
    for source in "abc":
        own = [x for x in rows if x["source"] == source]
        assert abs(sum(x["taken"] for x in own) - own[0]["target"]) <= 0.01 * own[0]["target"]
        assert own[0]["source_size"] == sum(x["size"] for x in own)
    assert all(x["taken"] <= 3 * x["size"] for x in rows)
    assert sorted(map(tuple, [(x["doc_id"], tuple(x["shards"])) for x in rows])) == sorted(
        (x["doc_id"], tuple(x["shards"])) for x in mixing.mix(many.repartition(5), shards=8).collect())
    assert mixing.write_order(mixed).count() == sum(len(x["shards"]) for x in rows)
    assert mixing.mix(docs).count() == docs.count()
    assert mixing.mix(empty).count() == 0
    quotas = mixing.split_quotas([100, 50, 0], 7, 1)
    assert quotas.sum(axis=0).tolist() == [100, 50, 0] and np.ptp(quotas.sum(axis=1)) <= 1
