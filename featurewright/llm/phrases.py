"""Phrases whose words occur together more often than their parts would suggest.

Counting all phrases of up to ``WORDS`` words means counting the nodes of a suffix tree of the corpus, cut off at that depth. The tree
is built in pieces that fit in memory. First every word is counted. A word that starts more suffixes than a piece
may hold is split by its next word, those pairs are counted, and so on, until no prefix is too large. Then the suffixes are dealt into
groups by their prefix, and each group builds the subtrees below its prefixes on its own: it sorts its
suffixes, so a node is a run of equal beginnings and its count the number of leaves in the run.

Only counts of at least ``LEAST`` leave a group. What follows, scores and the choice of phrases, is plain SQL on these few rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window, functions as F

from featurewright.llm.words import texts_of
from featurewright.workspace import run_folder, write_table

#: Longest phrase, and the least count of a phrase.
WORDS, LEAST = 4, 30
#: Suffixes that a group may hold; sorting them takes about 100 bytes each.
GROUP_SUFFIXES = 1_500_000
#: Characters of text whose suffixes are dealt out together.
RUN_CHARS = 6_000_000

#: Lower-case letters, every separator of pieces as a full stop, tabs as blanks.
_PLAIN = bytes(46 if chr(c) in ".,;:!?\n\x0b\x0c\r" else 32 if c == 9 else c for c in range(256)).lower()
COUNTS = "lang string, phrase string, count long"


class Suffixes:
    """The words of some texts of one language as numbers, 0 between pieces, and the words by number."""

    def __init__(self, texts: list[bytes]):
        words = b".".join(texts).translate(_PLAIN).replace(b".", b" . ").split()
        self.words = [b".", *(set(words) - {b"."})]
        number = dict(zip(self.words, range(len(self.words))))
        self.codes = np.zeros(len(words) + WORDS, np.int64)
        self.codes[:len(words)] = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
        self.count = len(words)
        self.number = number

    def prefixes(self, large: list[set[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """For every suffix the words of its shortest prefix that is not ``large``, and a hash of that prefix.

        ``large[k]`` holds prefixes of ``k + 1`` words. A suffix that ends before that has 0 words.
        """
        names = np.fromiter(map(xxhash.xxh3_64_intdigest, self.words), np.uint64, len(self.words))
        own = self.codes[:self.count]
        length, mixed = (own > 0).astype(np.int64), names[own]
        inside = np.flatnonzero(own)
        node = np.zeros(len(inside), np.int64)
        for k, phrases in enumerate(large):
            known = [[self.number.get(w, 0) for w in p.split()] for p in phrases]
            known = sorted(p for p in known if all(p))
            if k == 0:
                above = [(0, p[0]) for p in known]
            else:
                above = [(places[tuple(p[:-1])], p[-1]) for p in known if tuple(p[:-1]) in places]
                known = [p for p in known if tuple(p[:-1]) in places]
            places = {tuple(p): n for n, p in enumerate(known, 1)}
            keys = np.array([a * len(self.words) + b for a, b in above], np.int64)
            order = np.argsort(keys)
            at = node * len(self.words) + self.codes[inside + k]
            found = np.searchsorted(keys[order], at)
            hit = found < len(keys)
            hit[hit] = keys[order][found[hit]] == at[hit]
            inside, node = inside[hit], order[found[hit]] + 1
            after = self.codes[inside + k + 1]
            length[inside] = np.where(after > 0, k + 2, 0)
            mixed[inside] = mixed[inside] * np.uint64(0x9E3779B97F4A7C15) + names[after]
            inside, node = inside[after > 0], node[after > 0]
        return length, mixed


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Suffixes]]:
    """The texts of a task in runs of one language."""
    held: dict[str, list[bytes]] = {}
    size: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), texts_of(batch["text"])):
            held.setdefault(lang, []).append(text)
            size[lang] = size.get(lang, 0) + len(text)
            if size[lang] >= RUN_CHARS:
                yield lang, Suffixes(held.pop(lang))
                size[lang] = 0
    for lang, texts in held.items():
        yield lang, Suffixes(texts)


def _count_prefixes(docs: DataFrame, large: list[set[bytes]]) -> DataFrame:
    """Counts of all words, or with ``large`` of the prefixes one word longer than the last ones of it. An empty phrase counts all words."""
    width = len(large) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, own in _by_language(batches):
            length, _ = own.prefixes(large)
            start = np.flatnonzero(length == width)
            if width == 1:
                numbers = np.bincount(own.codes[start], minlength=1)
                found = np.flatnonzero(numbers)
                phrases, numbers = [b"", *(own.words[i] for i in found)], [len(start), *numbers[found]]
            else:
                rows, numbers = np.unique(np.stack([own.codes[start + k] for k in range(width)], 1), axis=0, return_counts=True)
                phrases = [b" ".join([own.words[i] for i in row]) for row in rows.tolist()]
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(phrases), pa.string()),
                                              "phrase": pa.array(phrases, pa.binary()).cast(pa.string()),
                                              "count": pa.array(numbers, pa.int64())})

    return docs.mapInArrow(count, COUNTS).groupBy("lang", "phrase").agg(F.sum("count").alias("count"))


def _deal(docs: DataFrame, large: list[set[bytes]], groups: int) -> DataFrame:
    """The suffixes that go on behind their prefix, by group: words by number and the words themselves, for each run of texts."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, own in _by_language(batches):
            length, mixed = own.prefixes(large)
            start = np.flatnonzero(length)
            start = start[(length[start] < WORDS) & (own.codes[start + np.minimum(length[start], WORDS - 1)] > 0)]
            group = ((mixed[start] >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).astype(np.int32)
            order = np.argsort(group, kind="stable")
            start, group = start[order], group[order]
            suffixes = np.stack([own.codes[start + k] for k in range(WORDS)], 1)
            for k in range(1, WORDS):
                suffixes[:, k] *= suffixes[:, k - 1] > 0
            cuts = np.flatnonzero(np.diff(group, prepend=-1))
            rows = []
            for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(group)]):
                used, codes = np.unique(suffixes[a:b], return_inverse=True)
                if used[0]:
                    used, codes = np.r_[0, used], codes + 1
                kind = np.uint16 if len(used) < 1 << 16 else np.uint32
                rows.append({"group": int(group[a]), "lang": lang, "size": b - a, "words": b" ".join([own.words[i] for i in used.tolist()]),
                             "codes": codes.reshape(-1, WORDS).T.astype(kind).tobytes(), "depths": length[start[a:b]].astype(np.uint8).tobytes()})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("group", pa.int32()), ("lang", pa.string()), ("size", pa.int64()), ("words", pa.binary()), ("codes", pa.binary()), ("depths", pa.binary())]))

    return docs.mapInArrow(deal, "group int, lang string, size long, words binary, codes binary, depths binary")


def count_nodes(suffixes: np.ndarray, depths: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Build the subtrees below prefixes and yield, for each depth, the frequent nodes and their counts.

    ``suffixes`` has a row of word numbers per suffix, 0 behind its end, and ``depths`` the words of its prefix.
    """
    order = np.lexsort(suffixes.T[::-1])
    suffixes, depths = suffixes[order], depths[order]
    # How many words a suffix shares with the one before it; a node starts where that is less than its depth.
    same = np.cumprod(suffixes[1:] == suffixes[:-1], axis=1).sum(axis=1)
    shared = np.r_[0, same] if len(suffixes) else same
    for depth in range(2, suffixes.shape[1] + 1):
        first = np.flatnonzero(shared < depth)
        leaves = np.diff(np.r_[first, len(suffixes)])
        good = (leaves >= least) & (suffixes[first, depth - 1] > 0) & (depths[first] < depth)
        yield suffixes[first[good], :depth], leaves[good]


def _grow(table: pa.Table) -> pa.Table:
    """The frequent phrases of one group."""
    found: dict[str, list] = {"lang": [], "phrase": [], "count": []}
    for lang in table["lang"].unique().to_pylist():
        own = table.filter(pc.equal(table["lang"], lang))
        number: dict[bytes, int] = {b".": 0}
        parts = []
        for size, words, codes in zip(own["size"].to_pylist(), own["words"].to_pylist(), own["codes"].to_pylist()):
            places = np.array([number.setdefault(w, len(number)) for w in words.split(b" ")], np.uint32)
            kind = np.uint16 if len(codes) == 2 * WORDS * size else np.uint32
            parts.append(places[np.frombuffer(codes, kind).reshape(WORDS, size)])
        depths = np.frombuffer(b"".join(own["depths"].to_pylist()), np.uint8)
        names = list(number)
        for nodes, counts in count_nodes(np.concatenate(parts, axis=1).T, depths, LEAST):
            found["lang"] += [lang] * len(nodes)
            found["phrase"] += [b" ".join([names[i] for i in node]).decode() for node in nodes.tolist()]
            found["count"] += counts.tolist()
    return pa.table(found, pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("count", pa.int64())]))


def count_phrases(docs: DataFrame, group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """``lang``, ``phrase`` (words with one blank between them) and ``count`` of every phrase of 1 to ``WORDS`` words that occurs at
    least ``LEAST`` times, and of the empty phrase, which counts all words of a language. Written to a new folder."""
    spark, large, tables = docs.sparkSession, [], []
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    while len(large) < WORDS:
        counted = write_table(_count_prefixes(docs, large).where((F.col("count") >= LEAST) | (F.col("phrase") == "")),
                              run_folder(spark, "phrase_prefixes"))
        tables.append(counted)
        # No more prefixes than suffixes divided by ``group_suffixes``, about as many as there are groups.
        over = {r[0].encode() for r in counted.where((F.col("count") > group_suffixes) & (F.col("phrase") != "")).select("phrase").collect()}
        if not over:
            break
        large.append(over)
    total = tables[0].where("phrase = ''").agg(F.sum("count")).first()[0] or 0
    groups = max(total // group_suffixes + 1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    # A task for each group, so that what a task reads does not grow with the corpus.
    tables.append(_deal(docs, large[:WORDS - 1], groups).repartition(groups, "group").groupBy("group").applyInArrow(_grow, COUNTS))
    found = tables[0]
    for table in tables[1:]:
        found = found.unionByName(table)
    return write_table(found, run_folder(spark, "phrase_counts"))


def _part(words: Column, start: int | Column, length: int | Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def rank_phrases(counts: DataFrame, top: int = 2000) -> DataFrame:
    """The best phrases per language from the table that :func:`count_phrases` returns; see :func:`mine_phrases`."""
    phrases = counts.where("phrase <> ''").withColumn("words", F.split("phrase", " ")).withColumn("size", F.size("words"))
    longer = phrases.where("size > 1")
    places = F.sequence(F.lit(1), F.col("size") - 1)
    cuts = longer.select("lang", "phrase", F.col("count").alias("a"), "words", "size", F.explode(places).alias("k")).select(
        "lang", "phrase", "a", "k", _part(F.col("words"), 1, F.col("k")).alias("head"),
        _part(F.col("words"), F.col("k") + 1, F.col("size") - F.col("k")).alias("tail"))
    for part, name in (("head", "l"), ("tail", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("count").alias(name)), ["lang", part])
    # Decimals of 38 digits, as the products may pass 64 bits.
    score = F.expr("(cast(2000000 as decimal(7, 0)) * cast(a as decimal(19, 0))) div (l + r)").cast("long")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    # Every phrase inside a longer one, with the highest count of those that hold it.
    inside = longer.where("size > 2").select("lang", "count", F.explode(F.flatten(F.transform(
        F.sequence(F.lit(2), F.col("size") - 1), lambda n: F.transform(
            F.sequence(F.lit(1), F.col("size") - n + 1), lambda at: _part(F.col("words"), at, n))))).alias("phrase"))
    held = inside.groupBy("lang", "phrase").agg(F.max("count").alias("held"))
    kept = scored.join(held, ["lang", "phrase"], "left").where("held is null or 5 * held < 4 * a")
    kept = kept.join(counts.where("phrase = ''").select("lang", F.col("count").alias("n")), "lang")
    # First within slices of a language, so that no task sorts all phrases of one.
    for keys in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(64))], ["lang"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
        kept = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return kept.select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def mine_phrases(docs: DataFrame, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to ``WORDS`` words per language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    ``docs`` has ``lang`` (null: ``und``) and ``text``; other columns are ignored. ASCII letters are lower-cased, and a phrase does not reach over
    punctuation or line breaks. ``a`` counts the phrase, ``l`` and ``r`` its two parts where it is cut, and ``n`` all words. The score is
    ``2000000 * a // (l + r)`` at the cut where that is lowest, the first of several. A phrase is left out if a longer one that
    holds it has at least 80 % of its count. Equal scores are ranked by ``a``, then by the phrase. Repeated rows count
    as often as they occur. Null and empty texts hold no words, very long ones are read whole, and an empty table gives an empty result.
    """
    return rank_phrases(count_phrases(docs), top)
