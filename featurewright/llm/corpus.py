"""The operators of this package applied to whole tables of a folder.

The tables are ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), ``labels`` (``doc_id``, ``quality``), ``benchmark`` (``item_id``,
``text``) and ``pages`` (``page_id``, ``url``, ``html``). Each function takes ``(spark, tables_dir)``, reads every row and whole texts,
and returns small rows, mostly one per document. Vocabulary files come from the folder named by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from featurewright.llm import (
    copies, mixing, ngrams, passages, phrases, pieces, quality, search, shards, similar, warc, wordpiece,
)
from featurewright.sources.tables import read_table


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every text's piece ids and of the text decoded from them."""
    return pieces.encode_documents(read_table(spark, tables_dir, "documents"), vocabulary("piece_bpe_32k.model"), keep=())


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in a passage of 20 words with an earlier copy, and a digest of the rest."""
    found = passages.remove_repeats(read_table(spark, tables_dir, "documents"))
    return found.withColumn("kept_sha256", F.sha2("kept_text", 256)).drop("kept_text")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the group of near duplicates that it belongs to."""
    return similar.link_similar(read_table(spark, tables_dir, "documents"))


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places, lengths and checksums of all documents in the token shards, read back from them."""
    return shards.store_tokens(read_table(spark, tables_dir, "documents"), vocabulary("word_bpe_49k.json"), end_id=2)


def language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a language model of the corpus."""
    return ngrams.score_documents(read_table(spark, tables_dir, "documents"))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts of every document and whether it is good enough to train on."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return quality.judge_documents(docs, read_table(spark, tables_dir, "labels")).drop("text")


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and greedy word-piece tokens of every document."""
    return wordpiece.count_tokens(read_table(spark, tables_dir, "documents"), vocabulary("piece_bpe_32k.model"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources at target weights takes of every document."""
    return mixing.mix(read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")).select(
        "doc_id", "source", "size", "source_size", "target", "taken")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the one that stays of its exact copies."""
    return copies.list_copies(read_table(spark, tables_dir, "documents"))


def found_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that share the most telling terms with each benchmark item."""
    return search.search(read_table(spark, tables_dir, "benchmark"), read_table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the web archives of all pages say about each page, read back from them."""
    return warc.archive_pages(read_table(spark, tables_dir, "pages"))


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.mine_phrases(read_table(spark, tables_dir, "documents"))
