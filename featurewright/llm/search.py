"""Ranked lexical search that reads the texts themselves, without an index of the documents.

The terms of all items go into one Aho-Corasick automaton, each between two blanks, so that it matches
whole terms only. One walk over a text then finds every occurrence of every term, and a table maps terms to the items
that hold them. The documents are read twice: once for the statistics that weigh the terms, once for the scores.

A term is a run of ASCII letters, digits and characters outside ASCII; only A-Z are lower-cased. A text's score
for an item sums over the item's terms, once each, ``weight * ((10**9 * tf) // (1000 * tf + 8 * m))``: ``tf`` are the term's
occurrences, ``m`` grows with the length of the text (:func:`length_factor`), and the weight is higher the fewer texts
hold the term (:func:`term_weight`). All but the logarithm is 64-bit integer arithmetic, so ranks are reproducible.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from featurewright.llm.words import texts_of

#: Items are searched in blocks of about so many bytes of text, which bounds the automaton held by each task.
BLOCK_BYTES = 8_000_000
#: Scores held at once by a task, for some documents and all items of a block.
CELLS = 2_000_000
#: Rows of the statistics that stand for no term: documents with a term, and terms with repeats.
DOCUMENTS, OCCURRENCES = -1, -2

_PLAIN = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def plain(text: bytes) -> bytes:
    """The lower-cased terms of a UTF-8 text, with one or more blanks around each."""
    return b" " + text.translate(_PLAIN) + b" "


def term_weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def length_factor(terms: np.ndarray, documents: int, occurrences: int) -> np.ndarray:
    """10 for an empty text and 100 for one of average length."""
    return 10 + 90 * terms * documents // max(occurrences, 1)


class ItemTerms:
    """The automaton of a block of items, and for every term the places of the items that hold it."""

    def __init__(self, texts: list[bytes]):
        holders: dict[bytes, list[int]] = {}
        for place, text in enumerate(texts):
            for term in dict.fromkeys(plain(text).split()):
                holders.setdefault(term, []).append(place)
        self.terms = [f" {t.decode()} " for t in holders]
        self.starts = np.cumsum([0, *map(len, holders.values())])
        self.items = np.array([i for own in holders.values() for i in own], np.int64)

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for number, term in enumerate(self.terms):
            found.add_word(term, number)
        found.make_automaton()
        return found


def occurrences(automaton: ahocorasick.Automaton, text: bytes) -> tuple[int, Counter]:
    """The number of terms in a text, and how often each term of the automaton occurs."""
    text = plain(text)
    found = Counter(number for _, number in automaton.iter(text.decode())) if len(automaton) else Counter()
    return len(text.split()), found


def _count(docs: DataFrame, terms: ItemTerms) -> dict[int, int]:
    """First reading: documents per term, and the two totals."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, held = terms.automaton(), Counter()
        for batch in batches:
            for text in texts_of(batch["text"]):
                n, found = occurrences(automaton, text)
                held.update(found.keys())
                held.update({DOCUMENTS: n > 0, OCCURRENCES: n})
        yield pa.RecordBatch.from_pydict({"term": pa.array(held.keys(), pa.int64()), "held": pa.array(held.values(), pa.int64())})

    counted = docs.select("text").mapInArrow(count, "term long, held long").groupBy("term").agg(F.sum("held").alias("held"))
    return {r["term"]: r["held"] for r in counted.collect()}


def _best(found: pa.Table, top: int) -> pa.Table:
    """The ``top`` rows of every item: highest score, then smallest ``doc_id`` (null first)."""
    order = [("item", "ascending"), ("score", "descending"), ("doc_id", "ascending")]
    found = found.take(pc.sort_indices(found, order, null_placement="at_start"))
    item = found["item"].to_numpy()
    first = np.searchsorted(item, item)
    return found.take(np.flatnonzero(np.arange(len(item)) - first < top))


def _score(docs: DataFrame, terms: ItemTerms, items: int, held: dict[int, int], top: int) -> DataFrame:
    """Second reading: ``item`` (its place in the block), ``doc_id`` and ``score`` of the best documents of each task."""
    documents, total = held[DOCUMENTS], held[OCCURRENCES]
    weights = np.array([term_weight(documents, held.get(t, 0)) for t in range(len(terms.terms))], np.int64)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, best, least = terms.automaton(), None, np.ones(items, np.int64)
        step = max(1, CELLS // items)
        for batch in batches:
            texts = texts_of(batch["text"])
            for start in range(0, len(texts), step):
                part = texts[start:start + step]
                scores = np.zeros((len(part), items), np.int64)
                for row, text in enumerate(part):
                    n, found = occurrences(automaton, text)
                    if not found:
                        continue
                    term, tf = np.fromiter(found.keys(), np.int64), np.fromiter(found.values(), np.int64)
                    gain = weights[term] * (10**9 * tf // (1000 * tf + 8 * length_factor(n, documents, total)))
                    width = terms.starts[term + 1] - terms.starts[term]
                    skip = np.repeat(terms.starts[term] - np.cumsum(width) + width, width)
                    np.add.at(scores[row], terms.items[skip + np.arange(len(skip))], np.repeat(gain, width))
                row, item = np.nonzero(scores >= least)
                rows = pa.table({"item": item, "doc_id": batch["doc_id"].take(pa.array(start + row)), "score": scores[row, item]})
                best = _best(rows if best is None else pa.concat_tables([best, rows]), top)
                # An item that has all its places filled takes no lower score.
                place, count = np.unique(best["item"].to_numpy(), return_counts=True)
                last = np.cumsum(count) - 1
                least[place[count == top]] = best["score"].to_numpy()[last[count == top]]
        if best is not None:
            yield from best.combine_chunks().to_batches()

    return docs.select("doc_id", "text").mapInArrow(score, f"item long, doc_id {kind}, score long")


def search(items: DataFrame, docs: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` best documents of every item: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    ``items`` has ``item_id`` and ``text``, ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Only documents
    with a score above 0 are ranked, equal scores by ascending ``doc_id`` (null first). Rows that repeat an ``item_id`` are one
    item with the terms of all of them; rows that repeat a ``doc_id`` are ranked each on its own. Null and empty texts have no
    terms and are never found. A very long text is read whole. Empty tables give an empty result.
    """
    spark, found = docs.sparkSession, None
    items = items.select("item_id", F.coalesce("text", F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    names = f"item long, item_id {items.schema['item_id'].dataType.simpleString()}"
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).groupBy("item_id").agg(
            F.array_join(F.collect_list("text"), " ").alias("text")).collect()
        terms = ItemTerms([r["text"].encode() for r in rows])
        held = _count(docs, terms) if rows else {}
        if not held.get(DOCUMENTS):
            rows, held = [], {DOCUMENTS: 0, OCCURRENCES: 0}
        own = spark.createDataFrame([(n, r["item_id"]) for n, r in enumerate(rows)], names)
        best = _score(docs if rows else docs.limit(0), terms, max(len(rows), 1), held, top)
        # First among the tasks of a slice, then over all: no task gets the best rows of all tasks.
        for keys in (["item", F.pmod(F.spark_partition_id(), F.lit(64))], ["item"]):
            order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
            best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        best = best.join(F.broadcast(own), "item").select("item_id", "rank", "doc_id", "score")
        found = best if found is None else found.unionByName(best)
    return found
