"""From raw documents to token ids: filter, remove copies and near copies, mix the sources, encode.

Every stage works on all rows that the stage before it kept and is written as a table before the next one
starts, so a lost executor costs part of one stage. ``documents`` has ``doc_id``, ``text`` and ``source``. Other columns are carried
along unchanged, whatever their names, up to the encoding. Null and empty texts fail the quality rules, rows that repeat become
one, very long texts are handled whole, and an empty table gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from featurewright.llm import copies, mixing, pieces, quality, similar
from featurewright.llm.corpus import vocabulary
from featurewright.sources.tables import read_table
from featurewright.workspace import run_folder, write_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs, read_table(spark, sf_dir, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of exact copies."""
    return copies.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return similar.keep_one(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The sources at their target weights: documents of small sources repeat, others are left out."""
    rows = docs.select("doc_id", "text", "source", F.struct("*").alias("row"))
    return mixing.write_order(mixing.mix(rows)).select("row.*")


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the text that they decode to."""
    return pieces.encode_documents(docs, vocabulary("piece_bpe_32k.model"), keep=["ids"])


STAGES = [
    ("quality rules", good_documents),
    ("exact dedup", without_copies),
    ("near-duplicate join", without_near_copies),
    ("source mix", mixed_sources),
    ("token encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), run_folder(spark, name.replace(" ", "_")))
    return docs
