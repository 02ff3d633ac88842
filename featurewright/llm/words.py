"""Words of texts, results remembered per distinct word, and hashes of words and word windows.

A word is a run of bytes without ASCII white space (blank, tab, line feed, vertical tab, form feed,
carriage return), which is what ``bytes.split()`` returns.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

#: Odd multiplier of the polynomial hash over the words of a window.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
#: Texts are worked on in runs of about this many characters, which bounds the words held at once.
RUN_CHARS = 2_000_000


def runs(texts: list, chars: int = RUN_CHARS) -> Iterator[list]:
    """Cut a list of texts into consecutive runs of about ``chars`` characters, one text at least."""
    run, held = [], 0
    for text in texts:
        run.append(text)
        held += len(text)
        if held >= chars:
            yield run
            run, held = [], 0
    if run:
        yield run


class WordResults:
    """Results of a function of one word, remembered for the words seen so far.

    ``compute`` gets a list of distinct words and returns their results. Beyond ``limit`` words a new
    memory starts, and only what is used again is carried over from the one before. At most two are held,
    so they stay bounded whatever the vocabulary; results never change.
    """

    def __init__(self, compute: Callable[[list], Iterable], limit: int = 500_000):
        self.compute, self.limit, self.known, self.before = compute, limit, {}, {}

    def learn(self, distinct: set) -> dict:
        """The memory, after adding the results of those words that it lacks."""
        if len(self.known) + len(distinct) > self.limit:
            self.known, self.before = {}, self.known
        unseen = [w for w in distinct if w not in self.known]
        if self.before:
            self.known.update({w: self.before[w] for w in unseen if w in self.before})
            unseen = [w for w in unseen if w not in self.before]
        if unseen:
            self.known.update(zip(unseen, self.compute(unseen), strict=True))
        return self.known

    def of_texts(self, texts: list, split: Callable[[Hashable], list]) -> Iterator[list]:
        """For each text the results of its words, in order."""
        for run in runs(texts):
            words = [split(text) for text in run]
            result = self.learn(set().union(*words)).__getitem__
            for own in words:
                yield list(map(result, own))


def texts_of(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """A text column as UTF-8 bytes; null becomes empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return [x or b"" for x in column.cast(pa.large_binary()).to_pylist()]


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    words = text.split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of each window of ``width`` consecutive words; empty if there are fewer."""
    n = max(0, len(words) - width + 1)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out *= MULTIPLIER
        out += words[k:k + n]
    return out


def release_memory() -> None:
    """Return memory that Arrow keeps but does not use. Python workers live on after a task, beside those of later stages."""
    pa.default_memory_pool().release_unused()
