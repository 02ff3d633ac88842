"""Inputs as they arrive: tables stored as folders that grow, files whose headers differ, columns with many levels."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from featurewright.operators.encode import fit_one_hot
from featurewright.plans import streams


def test_streams_read_a_growing_folder(spark, data_root, tmp_path):
    feed = spark.read.parquet(f"{data_root}/sf0.001/listing_feed.parquet")
    first, later = feed.where("event_id % 2 = 0"), feed.where("event_id % 2 = 1")
    path = f"{tmp_path}/listing_feed.parquet"
    first.repartition(3).write.parquet(path)
    count = F.sum("events").alias("n")
    assert streams.listing_stream_daily_counts(spark, str(tmp_path)).agg(count).first()["n"] == first.select("event_id").distinct().count()
    later.write.mode("append").parquet(path)
    assert streams.listing_stream_daily_counts(spark, str(tmp_path)).agg(count).first()["n"] == feed.select("event_id").distinct().count()


def test_more_than_a_thousand_levels(spark):
    model = fit_one_hot(spark.range(1001).select(F.format_string("%04d", "id").alias("c")))
    assert len(model.indicators) == 1000
