"""Mix the sources of a corpus to target weights and deal the mix out over shards.

Every source is cut into blocks by a hash of ``doc_id``. A source below its target repeats whole
(up to ``REPEATS`` times), and blocks in random order make up the rest. A splitting tree then halves
the shards again and again; at every node a multivariate hypergeometric draw says how many blocks of
each source go left, so all shards have the same number of blocks and, within chance, the same mix. Each shard
takes the next blocks of the source's random order, so no block copy is drawn twice. Rows are
shuffled inside their shard.

What a row's copies and shards are follows from its source and block alone. That plan has at most
``BLOCKS`` small rows per source, so the texts are not shuffled to find them.

A source may be as small as a web host. Sources stay in Spark, and beyond ``GROUPS`` of them, several share
one quota in the splitting tree and one random order.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from featurewright.workspace import run_folder, write_table

#: Shards that the mix is dealt out over.
SHARDS = 64
#: Blocks per source. A target is met to about half a block or better.
BLOCKS = 1024
#: No source, and so no document, is taken more often than this.
REPEATS = 3
#: Quotas that the splitting tree deals out on the driver, at most.
GROUPS = 1024
#: Up to so many sources the plan (at most 12 MB) is broadcast; beyond, Spark chooses the join.
BROADCAST_SOURCES = 256

_CHOSEN = "group_no int, source string, block int, source_size long, target double, nth array<long>"


def words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def numbered_sources(blocks: DataFrame) -> DataFrame:
    """``source``, its size ``source_size`` and its place ``source_no`` by code point, null last."""
    sums = blocks.groupBy("source").agg(F.sum("size").alias("source_size")).orderBy(F.col("source").asc_nulls_last())
    rows = sums.rdd.zipWithIndex().map(lambda x: (x[0][0], x[0][1], x[1]))
    return blocks.sparkSession.createDataFrame(rows, "source string, source_size long, source_no long")


def with_targets(sources: DataFrame, weights: Sequence[float], repeats: int = REPEATS) -> DataFrame:
    """Add ``target``, each source's share of the whole size by weight; a source stops at ``repeats`` times its size and the
    others share the excess by weight, until none is above."""
    turn = (F.col("source_no") % len(weights)).cast("int")
    weight, most = F.get(F.array(*[F.lit(float(w)) for w in weights]), turn), repeats * F.col("source_size").cast("double")
    rest, free, n_above = 0.0, 1.0, -1
    while True:
        share = F.lit(rest) * weight / F.lit(free)
        above = share > most
        turns = sources.groupBy(turn.alias("turn")).agg(
            F.sum("source_size").alias("size"), F.sum(F.when(above, F.col("source_size")).otherwise(0)).alias("above_size"),
            F.count_if(above).alias("n_above"), F.count_if(~above).alias("n_free")).collect()
        now = sum(t["n_above"] for t in turns)
        if now == n_above:
            return sources.withColumn("target", F.when(above, most).otherwise(share))
        n_above = now
        rest = float(sum(t["size"] - repeats * t["above_size"] for t in turns))
        free = sum(t["n_free"] * weights[t["turn"]] for t in sorted(turns)) or 1.0


def split_quotas(quotas: Sequence[int], shards: int, seed: int) -> np.ndarray:
    """Blocks of each source for each shard (shards x sources), drawn down a tree of halves."""
    random = np.random.Generator(np.random.PCG64(seed))
    out = np.zeros((shards, len(quotas)), np.int64)

    def deal(first: int, last: int, left: np.ndarray) -> None:
        if last - first == 1:
            out[first] = left
            return
        half = (first + last) // 2
        part = int(left.sum()) * (half - first) // (last - first)
        drawn = random.multivariate_hypergeometric(left, part, method="marginals")
        deal(first, half, drawn)
        deal(half, last, left - drawn)

    deal(0, shards, np.asarray(quotas, np.int64))
    return out


def count_copies(size: np.ndarray, target: float, random: np.random.Generator) -> np.ndarray:
    """How often each block of one source is taken, so that the sizes add up to about ``target``."""
    total = int(size.sum())
    whole = min(REPEATS, int(target // total)) if total else 1
    left = target - whole * total
    copies = np.full(len(size), whole)
    if whole < REPEATS and total:
        order = random.permutation(len(size))
        for i in order:
            if size[i] <= left:
                copies[i] += 1
                left -= size[i]
        rest = [i for i in order if copies[i] == whole and size[i]]
        if rest and size[nearest := min(rest, key=lambda i: size[i])] < 2 * left:
            copies[nearest] += 1
    return copies


def choose_blocks(blocks: pd.DataFrame, seed: int) -> pd.DataFrame:
    """For each block of a group of sources the places of its copies in the group's random order."""
    random = np.random.Generator(np.random.PCG64(seed))
    blocks = blocks.sort_values(["source_no", "block"])
    copies = np.concatenate([count_copies(own["size"].to_numpy(), own["target"].iloc[0], random)
                             for _, own in blocks.groupby("source_no")])
    nth = np.split(random.permutation(int(copies.sum())), np.cumsum(copies)[:-1])
    return blocks.assign(nth=[x.tolist() for x in nth])[["group_no", "source", "block", "source_size", "target", "nth"]]


def mix_plan(docs: DataFrame, weights: Sequence[float], shards: int, seed: int) -> tuple[DataFrame, int]:
    """For each source and block the shards that get a copy of it, and the number of sources.

    Only sums per weight and per group reach the driver; sources, blocks and copies stay in Spark.
    """
    spark = docs.sparkSession
    blocks = write_table(docs.groupBy("source", "block").agg(F.sum("size").alias("size")),
                         run_folder(spark, "mix_blocks"))
    sources = write_table(numbered_sources(blocks), run_folder(spark, "mix_sources"))
    n_sources = sources.count()
    sources = with_targets(sources, weights).withColumn("group_no", (F.col("source_no") % GROUPS).cast("int"))

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        return choose_blocks(group, seed + 1 + int(group["group_no"].iloc[0]))

    chosen = (blocks.join(sources, blocks["source"].eqNullSafe(sources["source"])).drop(sources["source"])
                    .groupBy("group_no").applyInPandas(choose, _CHOSEN))
    chosen = write_table(chosen, run_folder(spark, "mix_copies"))
    copies = dict(chosen.groupBy("group_no").agg(F.sum(F.size("nth"))).collect())
    quotas = split_quotas([copies.get(i, 0) for i in range(min(n_sources, GROUPS))], shards, seed)
    ends = spark.createDataFrame([(i, x) for i, x in enumerate(quotas.cumsum(axis=0).T.tolist())],
                                 "group_no int, ends array<long>")
    shard = F.transform("nth", lambda n: F.size(F.filter("ends", lambda end: end <= n)))
    return chosen.join(ends, "group_no").select("source", "block", "source_size", "target", shard.alias("shards")), n_sources


def mix(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), shards: int = SHARDS, seed: int = 17) -> DataFrame:
    """Mark every row with what the mix takes of it.

    ``docs`` has ``doc_id``, ``text`` and ``source``. Sources go by code point, null last, and weigh
    ``weights`` in turn. Added: ``size`` (words; null text 0), ``source_size``, ``target``, ``shards`` (one
    entry per copy, empty if the row is left out) and ``taken`` (words, copies counted). Columns of ``docs``
    with those names are replaced. Rows that repeat a ``doc_id`` share its block and so its fate, and null
    ids share one block. The same rows and seed give the same mix. An empty table gives an empty table.
    """
    added = ["size", "source_size", "target", "shards", "taken"]
    # Whole rows as one column, so that no column of the caller can clash with those used here.
    sized = docs.select(words(F.col("text")).alias("size"), "source", F.struct("*").alias("row"),
                        F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(BLOCKS)).cast("int").alias("block"))
    plan, n_sources = mix_plan(sized, weights, shards, seed)
    if n_sources <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    same = sized["source"].eqNullSafe(plan["source"]) & (sized["block"] == plan["block"])
    return sized.join(plan, same).select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in added], sized["size"], "source_size",
                                         "target", "shards", (sized["size"] * F.size("shards")).alias("taken"))


def write_order(mixed: DataFrame, seed: int = 17) -> DataFrame:
    """The rows of the mix, one per copy, dealt out by shard and shuffled inside each shard.

    There are as many tasks as shuffle partitions; where those are more than the shards of :func:`mix`, several tasks share a shard.
    """
    tasks = max(1, int(mixed.sparkSession.conf.get("spark.sql.shuffle.partitions")) // SHARDS)
    copies = mixed.withColumn("shard", F.explode("shards"))
    return (copies.repartition("shard", F.pmod(F.xxhash64("doc_id"), F.lit(tasks)))
                  .sortWithinPartitions("shard", F.xxhash64("doc_id", "shard", F.lit(seed))))
