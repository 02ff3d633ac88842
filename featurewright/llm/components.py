"""Connected components of a graph given as a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from featurewright.workspace import run_folder, write_table


def _save(table: DataFrame) -> DataFrame:
    return write_table(table, run_folder(table.sparkSession, "components"))


def _to_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest of them: the larger ones, or the smaller ones and the node itself.

    The smallest neighbours are a table of their own, so that Spark can split the links of a node that has very many.
    """
    near = links.select(F.col("a").alias("node"), F.col("b").alias("near"))
    if both_ways:
        near = near.unionByName(links.select(F.col("b").alias("node"), F.col("a").alias("near")))
    least = _save(near.groupBy("node").agg(F.least(F.min("near"), "node").alias("least")))
    if both_ways:
        moved = near.where("near > node").join(least, "node").select(F.col("near").alias("a"), F.col("least").alias("b"))
    else:
        moved = near.join(least, "node").select(F.col("near").alias("a"), F.col("least").alias("b")).unionByName(
            least.select(F.col("node").alias("a"), F.col("least").alias("b")))
    return _save(moved.where("a <> b").distinct())


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest member, for every node of ``links`` (columns ``a`` and ``b``) but the smallest.

    Links are undirected; repeated ones and loops do no harm. Each contraction writes its links
    to a new folder, so lost executors cost no more than one of them. No links give an empty table.
    """
    def state(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = _save(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    before, now = None, state(links)
    while now[0] and now != before:
        links = _to_smallest(_to_smallest(links, both_ways=True), both_ways=False)
        before, now = now, state(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
