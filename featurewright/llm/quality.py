"""Quality rules with an isolation forest on the rules' statistics.

Fixed rules reject documents that are too short or repeat themselves. For all others a forest of random splits
on shares of symbols, capitals, marks, digits and repetition gives the mean path length of a document: what few splits
set apart is unusual. How unusual is too much comes from labelled documents. The forest and the limit are
fitted on at most ``SAMPLE`` labelled rows; statistics and verdicts cover every document and whole texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from featurewright.llm.words import release_memory, texts_of

#: Most labelled rows that the forest and its limit are fitted on.
SAMPLE = 20_000
#: Most bad rows among those a tree is built on, and most good documents that the forest may reject.
ODD_SHARE, MOST_LOST = 0.03, 0.002
TREES, LEAST_WORDS, MOST_REPEATED = 200, 10, 20
SYMBOLS, CAPITALS, MARKS = b"#*$%&|<>", bytes(range(65, 91)), b"!?"
WINDOW = 5

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks"]


def repeated_words(words: list[bytes]) -> int:
    """Words inside a window of ``WINDOW`` words that occurs twice or more in the text."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    window = np.zeros(n, np.uint64)
    for k in range(WINDOW):
        window = window * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + n]
    _, which, count = np.unique(window, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(count[which] > 1)
    if not len(starts):
        return 0
    edge = np.zeros(len(words) + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + WINDOW, -1)
    return int((np.cumsum(edge) > 0).sum())


def count_rules(text: bytes) -> list[int]:
    """The counts of :data:`COUNTS` for one text."""
    def how_many(of: bytes) -> int:
        return len(text) - len(text.translate(None, of))

    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\r\v\f")]
    joined = b"".join(words)
    return [len(words), len(joined.decode()), how_many(SYMBOLS), len(lines) - len(set(lines)), repeated_words(words),
            how_many(CAPITALS), how_many(MARKS)]


def shares(counts: np.ndarray) -> np.ndarray:
    """What the forest looks at: symbols and marks against words, capitals against characters, and the
    length of words. Some usual words are added to each text, so that short ones don't look odd by chance.
    Length and repetition of the text are left to the fixed rules."""
    words, chars, symbols, _, _, capitals, marks = counts.T.astype(float)
    return np.column_stack([symbols / (symbols + words + 1), marks / (marks + words + 1),
                            (capitals + 3) / (chars + 100), (chars + 100) / (words + 20)])


@dataclass
class IsolationForest:
    """Trees in arrays, one row per tree: at a node the split column (-1: leaf), the limit and the left
    child; at a leaf the path length."""

    column: np.ndarray
    limit: np.ndarray
    child: np.ndarray
    length: np.ndarray
    depth: int

    @classmethod
    def fit(cls, rows: np.ndarray, odd: np.ndarray, trees: int = TREES, size: int = 256, seed: int = 5) -> IsolationForest:
        """``odd`` marks rows known to be bad. A tree sees at most ``ODD_SHARE`` of them, as rows that are many
        shelter each other and no longer look unusual."""
        random = np.random.default_rng(seed)
        usual, odd = np.flatnonzero(~odd), np.flatnonzero(odd)
        n_odd = min(len(odd), int(np.ceil(ODD_SHARE * size)))
        n_usual = min(len(usual), size - n_odd)
        size = n_odd + n_usual
        depth = max(1, int(np.ceil(np.log2(max(size, 2)))))
        shape = trees, 2 * size + 1
        forest = cls(np.full(shape, -1), np.zeros(shape), np.zeros(shape, int), np.zeros(shape), depth)
        for t in range(trees):
            chosen = np.r_[random.choice(usual, n_usual, replace=False), random.choice(odd, n_odd, replace=False)]
            todo, used = [(0, rows[chosen.astype(int)], 0)], 1
            while todo:
                node, own, level = todo.pop()
                low, high = own.min(axis=0), own.max(axis=0)
                varies = np.flatnonzero(high > low)
                if level == depth or not len(varies):
                    forest.length[t, node] = level + expected_length(len(own))
                    continue
                column = random.choice(varies)
                limit = random.uniform(low[column], high[column])
                left = own[:, column] <= limit
                forest.column[t, node], forest.limit[t, node], forest.child[t, node] = column, limit, used
                todo += [(used, own[left], level + 1), (used + 1, own[~left], level + 1)]
                used += 2
        return forest

    def path_length(self, rows: np.ndarray) -> np.ndarray:
        """Mean path length of each row; short paths are anomalies."""
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for column, limit, child, length in zip(self.column, self.limit, self.child, self.length):
            node = np.zeros(len(rows), int)
            for _ in range(self.depth):
                split = column[node]
                node = np.where(split < 0, node, child[node] + (rows[every, split] > limit[node]))
            total += length[node]
        return total / len(self.column)


def expected_length(n: int) -> float:
    """Mean path length of an unsuccessful search among ``n`` rows."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n


def fails_fixed_rules(counts: np.ndarray) -> np.ndarray:
    return (counts[:, 0] < LEAST_WORDS) | (100 * counts[:, 4] > MOST_REPEATED * counts[:, 0])


def fit(counts: np.ndarray, good: np.ndarray) -> tuple[IsolationForest | None, float]:
    """The forest and the path length below which a document goes: at most ``MOST_LOST`` of the good rows
    that pass the fixed rules go. Without both good and bad rows there is no forest."""
    passed = good & ~fails_fixed_rules(counts)
    if good.all() or not passed.any():
        return None, 0.0
    forest = IsolationForest.fit(shares(counts), ~good)
    return forest, float(np.quantile(forest.path_length(shares(counts[passed])), MOST_LOST, method="lower"))


def counted(docs: DataFrame, judge: Callable[[np.ndarray], dict[str, np.ndarray]] = lambda counts: {}) -> DataFrame:
    """All columns of ``docs`` with the counts of :data:`COUNTS` and the columns that ``judge`` makes of them."""
    added = judge(np.zeros((0, len(COUNTS)), np.int64))
    docs = docs.drop(*COUNTS, *added)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.array(list(map(count_rules, texts_of(batch["text"]))), np.int64).reshape(-1, len(COUNTS))
            new = dict(zip(COUNTS, counts.T)) | judge(counts)
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, new.values())], [*batch.schema.names, *new])

    schema = StructType(docs.schema.fields + [StructField(c, LongType()) for c in COUNTS]
                        + [StructField(c, BooleanType()) for c in added])
    return docs.mapInArrow(count, schema)


def fit_judge(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Callable[[np.ndarray], dict[str, np.ndarray]]:
    """A function from rule counts to ``base_failed`` and ``kept``, learned from up to ``sample`` labelled rows."""
    some = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("_good"))
                  .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = (counted(docs.select("doc_id", "text").join(F.broadcast(some), "doc_id"))
            .select("_good", *COUNTS).limit(sample).toPandas())
    forest, limit = fit(rows[COUNTS].to_numpy(), rows["_good"].to_numpy() == 1)

    def judge(counts: np.ndarray) -> dict[str, np.ndarray]:
        failed = fails_fixed_rules(counts)
        unusual = forest.path_length(shares(counts)) < limit if forest else np.zeros(len(counts), bool)
        return {"base_failed": failed, "kept": ~failed & ~unusual}

    return judge


def judge_documents(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Add the counts of :data:`COUNTS`, ``base_failed`` and ``kept`` to the rows of ``docs``.

    ``docs`` has ``doc_id`` and ``text`` (null: no words, so rejected), ``labels`` has ``doc_id`` and ``quality``
    (1 good, 0 bad; null is ignored). ``base_failed`` marks what the fixed rules reject: under ``LEAST_WORDS``
    words, or over ``MOST_REPEATED`` percent of them in repeated passages. ``kept`` is false for those and for
    what the forest finds unusual. Without labels of both kinds the fixed rules decide alone. Columns of
    ``docs`` named like an added one are replaced; repeated rows get the same answer. Very long texts are read whole, and an
    empty table gives an empty table.
    """
    return counted(docs, fit_judge(docs, labels, sample))


def keep_good(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """The rows that :func:`judge_documents` marks as ``kept``, with all columns of ``docs`` as they are."""
    judge = fit_judge(docs, labels, sample)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.array(list(map(count_rules, texts_of(batch["text"]))), np.int64).reshape(-1, len(COUNTS))
            yield batch.filter(pa.array(judge(counts)["kept"]))
        release_memory()

    return docs.mapInArrow(keep, docs.schema)
