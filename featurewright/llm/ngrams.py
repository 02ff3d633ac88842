"""Language-model scores from a weighted backoff automaton.

Counts of words and of word pairs come from all documents outside the held-out tenth. The smoothed model is an
automaton: the state is the word just read, an arc is a pair seen in training and carries its log-probability,
and a failure arc leads to the state without context at the price of the backoff weight. One walk over a text
from left to right keeps the state and adds up the weights.

A part of the corpus gets the counts of its own words and pairs only, so no task holds the whole model.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from featurewright.llm import exchange
from featurewright.llm.words import window_hashes, word_hashes

#: Weight of the word probabilities inside a pair's probability, in occurrences of its first word.
PRIOR = 200.0
#: Added to every word's count, unseen words sharing one more.
FLOOR = 0.1
#: Stand for the start and the end of a text. Keys of words are even and those of pairs and of the start odd.
BEGIN, END = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814E)
_ODD = np.uint64(1)


def held_out(doc_id: int | None) -> bool:
    """Whether a document is kept out of training: one in ten by the CRC-32 of its id as text (null: empty text)."""
    return zlib.crc32(b"" if doc_id is None else str(doc_id).encode()) % 10 == 0


def read_part(table: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Ids, tokens per document, and the keys of every token and of the pair that it ends."""
    ids, texts = exchange.documents(table)
    words, pairs = [], []
    for text in texts:
        own = np.concatenate([[BEGIN], word_hashes(text.lower()) & ~_ODD, [END]])
        words.append(own[1:])
        pairs.append(window_hashes(own, 2) | _ODD)
    return ids, np.fromiter(map(len, words), np.int64, len(words)), np.concatenate(words), np.concatenate(pairs)


def question(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Every word and pair of a part with its count in the training documents."""
    ids, length, words, pairs = read_part(table)
    learn = np.array([not held_out(i) for i in ids.to_pylist()])
    keys, place = np.unique(np.concatenate([words, pairs, [BEGIN]]), return_inverse=True)
    token = np.repeat(learn, length)
    return keys, np.bincount(place, np.concatenate([token, token, [learn.sum()]]), len(keys))


def answer(keys: list[np.ndarray], counts: list[np.ndarray]) -> list[np.ndarray]:
    """Counts over all parts; the last two numbers are the tokens and the distinct words of the bucket."""
    distinct, total, place = exchange.totals(keys, counts)
    word = distinct & _ODD == 0
    bucket = np.array([total[word].sum(), (total[word] > 0).sum()])
    return [np.concatenate([own, bucket]) for own in exchange.per_part(total[place], keys)]


class BackoffAutomaton:
    """States are words, and the last one the start of a text. ``arc`` holds the log-probabilities of the pairs seen, by state
    and next word; ``fail`` the price of going to the state without context, whose arcs are ``word``."""

    def __init__(self, word: np.ndarray, fail: np.ndarray, state: np.ndarray, following: np.ndarray, weight: np.ndarray):
        self.word, self.fail, self.size = word.tolist(), fail.tolist(), len(fail)
        self.arc = dict(zip((state * self.size + following).tolist(), weight.tolist()))

    def score(self, tokens: list[int]) -> float:
        """Log-probability of a text, its end included."""
        arc, fail, word, size = self.arc.get, self.fail, self.word, self.size
        state, total = size - 1, 0.0
        for token in tokens:
            weight = arc(state * size + token)
            total += fail[state] + word[token] if weight is None else weight
            state = token
        return total


def score_part(table: pa.Table, answers: pa.Table) -> pa.Table:
    ids, length, words, pairs = read_part(table)
    by_bucket = exchange.answers_of(answers, "<i8")
    n_train, n_distinct = np.sum([a[-2:] for a in by_bucket], axis=0)
    keys, count = np.unique(np.concatenate([words, pairs, [BEGIN]])), np.concatenate([a[:-2] for a in by_bucket])

    distinct, token = np.unique(words, return_inverse=True)
    known = count[np.searchsorted(keys, distinct)]
    share = (known + FLOOR) / (n_train + FLOOR * (n_distinct + 1))
    context = np.append(known, count[np.searchsorted(keys, BEGIN)])
    starts = np.cumsum(length) - length
    state = np.roll(token, 1)
    state[starts] = len(distinct)
    pair, first = np.unique(pairs, return_index=True)
    seen = count[np.searchsorted(keys, pair)]
    state, following, seen = state[first][seen > 0], token[first][seen > 0], seen[seen > 0]
    weight = np.log10((seen + PRIOR * share[following]) / (context[state] + PRIOR))
    automaton = BackoffAutomaton(np.log10(share), np.log10(PRIOR / (context + PRIOR)), state, following, weight)

    texts = np.split(token, starts[1:])
    return pa.table({
        "doc_id": ids, "held_out": [held_out(i) for i in ids.to_pylist()], "n_tokens": length,
        "n_known": np.add.reduceat((known > 0)[token].astype(np.int64), starts),
        "train_tokens": np.full(len(ids), n_train),
        "base_score": np.add.reduceat(np.log10(share)[token], starts),
        "score": [automaton.score(t.tolist()) for t in texts]})


def score_documents(docs: DataFrame) -> DataFrame:
    """Score every whole text with a model of the documents that are not held out.

    ``docs`` has an integer ``doc_id`` and ``text``; other columns are ignored. Words are lower-cased (A-Z). Null and empty
    texts consist of their end alone. Result, one row per row of ``docs``: ``held_out``, ``n_tokens`` (words and the
    end), ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (words taken one by one) and ``score``,
    both log10 probabilities. An empty table gives an empty table.
    """
    parts, buckets = exchange.in_parts(docs)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return exchange.answered(parts, exchange.ask(parts, buckets, question, answer), score_part, (
        f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"))
