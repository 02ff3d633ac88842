"""Exact duplicates, found with two passes of a Bloom filter.

Two texts are copies when they are identical after deleting all ASCII white space. Their digests are written to a small table
once. The first pass over it counts how many rows fall into each cell of a filter; the second pass looks up every
row's own cells. A row that is alone in one of its cells has no copy and passes straight through.
Only rows that share all of their cells are shuffled and grouped by the digest of their text, so the
filter saves work and never decides what a copy is.

Everything is a DataFrame expression; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from featurewright.workspace import run_folder, write_table

#: Bits of the filter for each row, which let about one row in twenty without a copy through, and the most it may have. It is the only
#: data sent to all tasks: 16 MB at most. Beyond 16 million rows more of them are shuffled.
ROW_BITS, MOST_BITS = 8, 1 << 27


def normalised(text: Column) -> Column:
    """The text without ASCII white space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def digest(text: Column) -> Column:
    return F.sha2(normalised(text), 256)


def save_digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``digest`` and ``chars`` (code points of the original text) of every row, written to a new folder."""
    return write_table(docs.select("doc_id", digest(F.col("text")).alias("digest"),
                                   F.coalesce(F.char_length("text"), F.lit(0)).cast("long").alias("chars")),
                       run_folder(docs.sparkSession, "digests"))


def _cells(bits: int) -> list[Column]:
    """Two cells per row, from different parts of the digest."""
    return [F.conv(F.substring("digest", start, 12), 16, 10).cast("long") % F.lit(bits) for start in (1, 13)]


def filter_bits(rows: int) -> int:
    return min(MOST_BITS, max(64, 1 << (ROW_BITS * rows - 1).bit_length()))


def repeated_cells(digests: DataFrame, bits: int) -> DataFrame:
    """First pass: one row with the filter, an array of 64-bit words whose bits mark shared cells."""
    words = F.shiftright("cell", 6)
    shared = (digests.select(F.explode(F.array(*_cells(bits))).alias("cell"))
                     .groupBy("cell").count().where("count > 1")
                     .groupBy(words.alias("word"))
                     .agg(F.bit_or(F.expr("shiftleft(1L, cast(cell & 63 as int))")).alias("bits")))
    every = digests.sparkSession.range(bits // 64).withColumnRenamed("id", "word")
    dense = every.join(shared, "word", "left").select("word", F.coalesce("bits", F.lit(0)).alias("bits"))
    return dense.agg(F.transform(F.array_sort(F.collect_list(F.struct("word", "bits"))),
                                 lambda x: x["bits"]).alias("filter"))


class CopyGroups:
    """The groups of equal texts in a table that :func:`save_digests` made."""

    def __init__(self, digests: DataFrame, bits: int | None = None):
        folder = run_folder(digests.sparkSession, "copy_groups")
        self.bits = bits or filter_bits(digests.count())
        self.filter = write_table(repeated_cells(digests, self.bits), f"{folder}/filter")
        best = F.min(F.struct((-F.col("chars")).alias("chars"), "doc_id"))
        groups = (digests.where(self.may_repeat()).groupBy("digest").agg(best.alias("best"), F.count(F.lit(1)).alias("group_size"))
                         .select("digest", F.col("best.doc_id").alias("keep_id"), "group_size"))
        # As a table of its own the groups don't tie the join to their shuffle, so Spark can split a large group.
        self.groups = write_table(groups, f"{folder}/groups")

    def may_repeat(self) -> Column:
        """Second pass: whether a row shares all of its cells."""
        marked = self.filter.scalar()
        hit = [F.getbit(F.get(marked, F.shiftright(c, 6).cast("int")), c.bitwiseAND(63).cast("int")) == 1 for c in _cells(self.bits)]
        return hit[0] & hit[1]

    def mark(self, rows: DataFrame) -> DataFrame:
        """Add ``keep_id``, ``group_size`` and ``kept`` to rows with ``doc_id`` and ``digest``."""
        alone = rows.where(~self.may_repeat()).select(
            "*", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"))
        together = rows.where(self.may_repeat()).join(self.groups, "digest").select(
            *rows.columns, "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"))
        return alone.unionByName(together)


def _rows(docs: DataFrame) -> DataFrame:
    """Whole rows as one column, so that no column of the caller can clash with those added here."""
    return docs.select("doc_id", digest(F.col("text")).alias("digest"), F.struct("*").alias("row"))


def list_copies(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of every row, as :func:`mark_copies` gives them, from a
    single reading of the texts."""
    digests = save_digests(docs)
    return CopyGroups(digests).mark(digests).select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def mark_copies(docs: DataFrame, bits: int | None = None) -> DataFrame:
    """Add ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` to rows with ``doc_id`` and ``text``.

    Of equal texts the row with the most code points stays, then the smallest ``doc_id`` (null counts
    as the smallest). Null and empty texts are copies of each other, very long ones are compared whole. Rows that repeat both
    ``doc_id`` and text get the same answer. Columns of ``docs`` named like an added one are replaced.
    An empty table gives an empty table. ``bits`` sets the size of the filter, which changes no result.
    """
    added = ["keep_id", "group_size", "kept", "text_sha256"]
    marked = CopyGroups(save_digests(docs), bits).mark(_rows(docs))
    return marked.select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in added],
                         "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows that stay (see :func:`mark_copies`), with all columns of ``docs`` as they are; rows that repeat ``doc_id`` and text become one."""
    marked = CopyGroups(save_digests(docs)).mark(_rows(docs)).where("kept")
    one_each = marked.where("group_size > 1").dropDuplicates(["digest"])
    return marked.where("group_size = 1").unionByName(one_each).select("row.*")
