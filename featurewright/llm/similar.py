"""Near duplicates by the Jaccard similarity of word shingles: a grouped prefix join.

Shingles are ordered from rare to common. Two documents similar enough must share one of their first few
shingles, the prefix. A shingle that no other document has cannot be shared, so a document
with too many of those has no partner and leaves at once. Documents with the same prefix and size form a group;
groups that share a prefix shingle are filtered by size and by the place of that shingle, and only then
are their members paired and their whole sets compared.

Only what is linked matters in the end, so pairs inside one component need no second look. First everything is compared
with one centre per group and per shingle, which joins nearly all copies of a text at a cost in proportion to
their number. Then the remaining candidates, those across components, are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from featurewright.llm import exchange
from featurewright.llm.components import components
from featurewright.llm.words import window_hashes, word_hashes
from featurewright.workspace import run_folder, write_table

SHINGLE, PERCENT = 5, 75


def shingles(text: bytes, width: int = SHINGLE) -> np.ndarray:
    """Sorted distinct shingle hashes of a text; with fewer words the whole sequence is one shingle."""
    words = word_hashes(text.lower())
    return np.unique(window_hashes(words, min(width, len(words)))) if len(words) else words


def rarity(keys: list[np.ndarray], counts: list[np.ndarray]) -> list[np.ndarray]:
    """1 for a shingle of one document only, and more the more documents have it, in powers of two."""
    _, total, place = exchange.totals(keys, counts)
    return exchange.per_part((np.frexp(total - 1)[1] + 1).astype(np.uint8)[place], keys)


def shingle_sets(docs: DataFrame, percent: int) -> DataFrame:
    """Per row the size of its shingle set and, unless it can have no partner, the set and its prefix."""
    def ask(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        _, texts = exchange.documents(table)
        return np.unique(np.concatenate(list(map(shingles, texts))), return_counts=True)

    def prefixes(table: pa.Table, answers: pa.Table) -> pa.Table:
        ids, texts = exchange.documents(table)
        sets = list(map(shingles, texts))
        every, rank = np.unique(np.concatenate(sets)), np.concatenate(exchange.answers_of(answers, np.uint8))
        rows = {"n_shingles": list(map(len, sets)), "alone": [], "prefix": [], "digest": [], "shingles": []}
        for own in sets:
            order = rank[np.searchsorted(every, own)]
            alone = int((order == 1).sum())
            length = len(own) - (percent * len(own) + 99) // 100 + 1
            open_ = len(own) and alone < length
            prefix = own[np.lexsort((own, order))[alone:length]].view(np.int64) if open_ else None
            rows["alone"].append(alone)
            rows["prefix"].append(prefix)
            rows["digest"].append(xxhash.xxh3_128_hexdigest(own.tobytes()) if open_ else None)
            rows["shingles"].append(own.tobytes() if open_ else None)
        kinds = pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.string(), pa.binary()
        return pa.table({"doc_id": ids} | {k: pa.array(v, t) for (k, v), t in zip(rows.items(), kinds, strict=True)})

    parts, buckets = exchange.in_parts(docs)
    answers = exchange.ask(parts, buckets, ask, rarity, key="<u4", detail="<u4")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return exchange.answered(parts, answers, prefixes, (
        f"doc_id {kind}, n_shingles long, alone long, prefix array<bigint>, digest string, shingles binary"))


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` of set digests whose whole sets are similar."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch["set_a"], batch["set_b"]):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    with_sets = (pairs.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b")), "b")
                      .join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a")), "a"))
    return with_sets.select("a", "b", "set_a", "set_b").mapInArrow(compare, pairs.select("a", "b").schema)


def enough(shared: Column, sizes: Column, percent: int) -> Column:
    """Whether two sets whose sizes add up to ``sizes`` are similar if they share ``shared`` shingles."""
    return (100 + percent) * shared >= percent * sizes


def group_pairs(places: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs ``g``, ``h`` of groups in different components whose members can be similar.

    ``places`` has a row per group and prefix shingle, ``groups`` the size and prefix of each group. The smaller of two similar
    sets has a shared shingle so early in its order that common shingles, which come late, mostly find no partner here. Then whole
    prefixes are compared: two sets share at most what their prefixes share and what follows the prefix of one of them.
    """
    early = places.where(enough(F.col("size") - F.col("place"), 2 * F.col("size"), percent))
    left = F.least(F.col("x.size") - F.col("x.place"), F.col("y.size") - F.col("y.place"))
    one_component = (F.col("x.low") == F.col("x.high")) & (F.col("y.low") == F.col("y.high")) & (F.col("x.low") == F.col("y.low"))
    ordered = (F.col("y.size") < F.col("x.size")) | ((F.col("y.size") == F.col("x.size")) & (F.col("y.group") < F.col("x.group")))
    pairs = (early.alias("y").join(places.alias("x"), "shingle")
                  .where(ordered & enough(left, F.col("x.size") + F.col("y.size"), percent) & ~one_component)
                  .select(F.col("x.group").alias("g"), F.col("y.group").alias("h")).distinct())
    later = F.ceil(F.col("size") * percent / 100) - 1
    x, y = (groups.select(F.col("group").alias(g), F.struct("prefix", "size", later.alias("later")).alias(name)) for g, name in (("g", "x"), ("h", "y")))
    shared = F.size(F.array_intersect("x.prefix", "y.prefix")) + F.greatest("x.later", "y.later")
    return pairs.join(x, "g").join(y, "h").where(enough(shared, F.col("x.size") + F.col("y.size"), percent)).select("g", "h")


def link_similar(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Per row ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable by links.

    Two documents link when their sets of word shingles overlap by ``percent`` of the union or more. ``docs`` has ``doc_id`` and
    ``text``; other columns are ignored. A null or empty text has no shingle and no link. A row with a null ``doc_id``
    has the component of the rows with an equal set, and null if no other has one. An empty table gives an empty table.
    """
    spark = docs.sparkSession

    def save(table: DataFrame, name: str) -> DataFrame:
        return write_table(table, run_folder(spark, f"similar_{name}"))

    found = save(shingle_sets(docs, percent), "sets")
    # Equal sets are one node from here on, named by its smallest document.
    same = found.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
    nodes = save(found.where("digest is not null").join(same, "digest").where("doc_id = node").dropDuplicates(["node"])
                      .select("node", "digest", F.col("n_shingles").alias("size"), "alone", "prefix", "shingles")
                      .withColumn("group", F.xxhash64("size", "alone", "prefix")), "nodes")
    few = nodes.select("node", "size", "alone", "prefix", "group")

    # The centre of a group, or of the groups with a shingle, has the fewest shingles of its own.
    centre = F.min(F.struct((F.col("alone") / F.col("size")).alias("odd"), "node", "size"))
    groups = few.groupBy("group").agg(centre.alias("c"), F.first("prefix").alias("prefix"), F.first("alone").alias("alone"))
    places = groups.select("group", F.col("c.node").alias("node"), F.col("c.size").alias("size"), "alone",
                           F.posexplode("prefix").alias("nth", "shingle")).withColumn("place", F.col("nth") + F.col("alone"))
    places = save(places.drop("nth"), "places")
    by_shingle = places.groupBy("shingle").agg(centre.alias("c"), F.count("*").alias("n")).where("n > 1")
    near = (few.join(groups.select("group", "c"), "group").select(F.col("node").alias("a"), F.col("c.node").alias("b"))
               .unionByName(places.join(by_shingle, "shingle")
                                  .where(f"100 * least(size, c.size) >= {percent} * greatest(size, c.size)")
                                  .select(F.col("node").alias("a"), F.col("c.node").alias("b"))))
    near = save(near.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "near")
    links = save(similar_pairs(near, nodes, percent), "links")

    # What is left: pairs across components in the same group or in groups that share a prefix shingle.
    reached = components(links)
    placed = few.select("node", "size", "group").join(reached, "node", "left").select(
        "node", "size", "group", F.coalesce("component", "node").alias("component"))
    placed = save(placed, "placed")
    spread = placed.groupBy("group").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    open_places = places.join(spread, "group")
    mixed = open_places.groupBy("shingle").agg(F.min("low").alias("l"), F.max("high").alias("h")).where("l <> h").select("shingle")
    # Written first, so that Spark can split a shingle that very many groups have.
    open_places = save(open_places.join(mixed, "shingle"), "open")
    sized = groups.select("group", "alone", "prefix", F.col("c.size").alias("size"))
    inside = sized.where(enough(F.col("size") - F.col("alone"), 2 * F.col("size"), percent))
    pairs = group_pairs(open_places, sized, percent).unionByName(
        spread.where("low <> high").join(inside, "group").select(F.col("group").alias("g"), F.col("group").alias("h")))
    x, y = (placed.select(F.col("group").alias(g), F.col("node").alias(n), F.col("component").alias(c))
            for g, n, c in (("g", "m", "cm"), ("h", "n", "cn")))
    rest = (pairs.join(x, "g").join(y, "h").where("cm <> cn")
                 .select(F.least("m", "n").alias("a"), F.greatest("m", "n").alias("b")).distinct()
                 .join(near, ["a", "b"], "left_anti"))
    late = similar_pairs(save(rest, "rest"), nodes, percent)
    reached = components(links.unionByName(late))

    final = save(same.select("digest", "node").join(reached, "node", "left")
                     .select("digest", F.coalesce("component", "node").alias("c")), "components")
    found = found.select("doc_id", "n_shingles", "digest")
    linked = found.join(final, "digest").select("doc_id", "n_shingles", F.coalesce("c", "doc_id").alias("component_id"))
    return linked.unionByName(found.where("digest is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def keep_one(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the smallest ``doc_id`` stays, null ids always."""
    gone = link_similar(docs, percent).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(gone.hint("shuffle_hash"), "doc_id", "left_anti").select(*docs.columns)
