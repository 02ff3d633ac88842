"""Readers for the house-sale tables stored as Parquet in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

KEY = "id"
TARGET = "sale_price"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; Catalyst prunes columns and pushes filters into it."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def homes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled table: one row per sold home, ``id`` key and ``sale_price`` target."""
    return read_table(spark, tables_dir, "homes")


def homes_to_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scoring table: the same features without ``sale_price``."""
    return read_table(spark, tables_dir, "homes_to_price")


def listing_feed_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/listing_feed.parquet"


def export_lines_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/home_export_lines.parquet"
