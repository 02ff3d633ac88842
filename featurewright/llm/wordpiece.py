"""Greedy word-piece token counts in time linear in the text.

The vocabulary becomes a trie. Every node also has a failure link, to the node where matching goes on
once the longest pieces of what was read are taken off, and the number of those pieces. Counting the
pieces of a word is then one walk over its characters that adds up numbers; no piece is built.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from featurewright.llm.words import WordResults, texts_of

#: Nodes that stand for the start of a word and for the start of a piece inside a word.
WORD, INSIDE = 0, 1


class PieceCounter:
    """Counts word pieces. ``first`` are the pieces that may start a word, ``later`` those that go on."""

    def __init__(self, first: Iterable[str], later: Iterable[str]):
        self.next: list[dict[str, int]] = [{}, {}]
        ends = set()
        for root, pieces in ((WORD, first), (INSIDE, later)):
            for piece in filter(None, pieces):
                node = root
                for char in piece:
                    if char not in self.next[node]:
                        self.next[node][char] = len(self.next)
                        self.next.append({})
                    node = self.next[node][char]
                ends.add(node)
        #: Where a node fails to, or -1 if the word cannot be cut into pieces, and the pieces taken off.
        self.fail, self.taken = [-1] * len(self.next), [0] * len(self.next)
        queue = deque([WORD, INSIDE])
        while queue:
            parent = queue.popleft()
            for char, node in self.next[parent].items():
                queue.append(node)
                if node in ends:
                    self.fail[node], self.taken[node] = INSIDE, 1
                    continue
                at, taken = self.fail[parent], self.taken[parent]
                while at >= 0 and char not in self.next[at]:
                    at, taken = self.fail[at], taken + self.taken[at]
                if at >= 0:
                    self.fail[node], self.taken[node] = self.next[at][char], taken

    def count(self, word: str) -> int:
        """Pieces of a word when the longest is always taken first; 0 if that leads to no whole cut."""
        next_, fail, taken = self.next, self.fail, self.taken
        at, pieces = WORD, 0
        for char in word:
            while char not in next_[at]:
                pieces += taken[at]
                at = fail[at]
                if at < 0:
                    return 0
            at = next_[at][char]
        while at != INSIDE:
            pieces += taken[at]
            at = fail[at]
            if at < 0:
                return 0
        return pieces


@lru_cache(maxsize=2)
def load_counter(model_path: str) -> WordResults:
    """The counter for the vocabulary of a SentencePiece model: pieces with its blank start a word."""
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=model_path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    counter = PieceCounter([p[1:] for p in pieces if p[0] == "▁"], [p for p in pieces if p[0] != "▁"])
    return WordResults(lambda words: [counter.count(w.decode()) for w in words])


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Per row ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A word that cannot be cut into
    pieces is one unknown token. Null and empty texts have no words and no tokens.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = load_counter(model_path)
        for batch in batches:
            rows = [(len(c), sum(c), c.count(0)) for c in counts.of_texts(texts_of(batch["text"]), bytes.split)]
            words, pieces, unknown = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "n_words": pa.array(words, pa.int64()),
                "n_tokens": pa.array([a + b for a, b in zip(pieces, unknown)], pa.int64()),
                "n_unknown": pa.array(unknown, pa.int64())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id {kind}, n_words long, n_tokens long, n_unknown long")
