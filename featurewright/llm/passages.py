"""Remove passages that already occur earlier in the corpus.

A passage is a window of consecutive words. Hashing every window would mean a key for every word, so shorter anchors
are hashed first, and only at places of a difference cover: for any two places there is a shift below the
period that brings both onto the cover. Two equal windows therefore share an anchor at the same distance from
their starts. Only windows around anchors that occur twice are then extended to their full length
and compared.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from featurewright.llm import exchange
from featurewright.llm.words import window_hashes, word_hashes

#: Any difference modulo 13 is one between two of these places.
PERIOD, COVER = 13, (0, 1, 3, 9)
#: Stands for a null ``doc_id``, which counts as the smallest.
_FIRST = np.iinfo(np.int64).min


class Part:
    """The words of a part's documents one after another, by ascending ``doc_id``."""

    def __init__(self, table: pa.Table, window: int):
        self.ids, self.texts = exchange.documents(table)
        hashes = [word_hashes(t) for t in self.texts]
        self.length = np.fromiter(map(len, hashes), np.int64, len(hashes))
        self.words, self.window = np.concatenate(hashes), window
        self.start = np.cumsum(self.length) - self.length
        #: Words from each word to the end of its document, and the word's place in it.
        self.left = np.repeat(self.start + self.length, self.length) - np.arange(len(self.words))
        self.place = np.arange(len(self.words)) - np.repeat(self.start, self.length)

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Places and hashes of the anchors: windows short enough that every long one has one at each shift."""
        width = self.window - PERIOD + 1
        long_enough = np.repeat(self.length >= self.window, self.length)
        at = np.flatnonzero(np.isin(self.place % PERIOD, COVER) & (self.left >= width) & long_enough)
        return at, window_hashes(self.words, width)[at]

    def windows(self, near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and hashes of the full windows that have one of the given anchors inside."""
        edge = np.zeros(len(self.words) + 1, np.int64)
        np.add.at(edge, np.maximum(near - PERIOD + 1, near - self.place[near]), 1)
        np.add.at(edge, near + 1, -1)
        at = np.flatnonzero((np.cumsum(edge)[:-1] > 0) & (self.left >= self.window))
        return at, window_hashes(self.words, self.window)[at]

    def id_at(self, at: np.ndarray) -> np.ndarray:
        ids = self.ids.cast(pa.int64()).fill_null(_FIRST).to_numpy(zero_copy_only=False)
        return np.repeat(ids, self.length)[at]


def occurs_twice(keys: list[np.ndarray], counts: list[np.ndarray]) -> list[np.ndarray]:
    _, total, place = exchange.totals(keys, counts)
    return exchange.per_part((total > 1)[place], keys)


def repeated_windows(keys: list[np.ndarray], details: list[np.ndarray]) -> list[np.ndarray]:
    """For each part those of its windows that a document of another part has earlier."""
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    ids = np.concatenate(details)
    earliest = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(earliest, place, ids)
    later = exchange.per_part(ids > earliest[place], keys)
    return [k[own] for k, own in zip(keys, later, strict=True)]


def remove_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word inside a window of ``window`` words that also starts earlier.

    Earlier means in a document with a smaller ``doc_id`` (null is the smallest), or further ahead in the same document;
    rows that repeat a ``doc_id`` go by their text. Windows are judged on the input, not on what is left. ``docs`` has an integer
    ``doc_id`` and ``text`` (null: no words); other columns are ignored. Result, one row per row of ``docs``:
    ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``, the words left joined by one blank.
    An empty table gives an empty table.
    """
    if window <= PERIOD:
        raise ValueError(f"a window must have more than {PERIOD} words")

    def ask_anchors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(Part(table, window).anchors()[1], return_counts=True)

    def ask_windows(table: pa.Table, answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        part = Part(table, window)
        at, anchor = part.anchors()
        twice = np.concatenate(exchange.answers_of(answers, "?"))
        at, key = part.windows(at[twice[np.searchsorted(np.unique(anchor), anchor)]])
        key, first = np.unique(key, return_index=True)
        return key, part.id_at(at[first])

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        part = Part(table, window)
        at = np.flatnonzero(part.left >= window)
        key = window_hashes(part.words, window)[at]
        elsewhere = np.isin(key, np.concatenate(exchange.answers_of(answers, "<u8")))
        _, first = np.unique(key, return_index=True)
        again = np.ones(len(key), bool)
        again[first] = False
        edge = np.zeros(len(part.words) + 1, np.int64)
        repeats = at[elsewhere | again]
        np.add.at(edge, repeats, 1)
        np.add.at(edge, repeats + window, -1)
        gone = np.split(np.cumsum(edge)[:-1] > 0, part.start[1:])
        kept = [b" ".join(compress(text.split(), ~own)).decode() for text, own in zip(part.texts, gone)]
        return pa.table({"doc_id": part.ids, "n_words": part.length, "n_removed": [int(g.sum()) for g in gone],
                         "kept_text": pa.array(kept, pa.string())})

    parts, buckets = exchange.in_parts(docs)
    kind = docs.schema["doc_id"].dataType.simpleString()
    anchors = exchange.ask(parts, buckets, ask_anchors, occurs_twice, detail="<u4")
    windows = exchange.ask(parts, buckets, ask_windows, repeated_windows, detail="<i8", knowing=anchors)
    return exchange.answered(parts, windows, remove, f"doc_id {kind}, n_words long, n_removed long, kept_text string")
