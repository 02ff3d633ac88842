"""Streaming jobs fed in two steps, with a restart in between, against batch answers."""

from __future__ import annotations

import os
import shutil
import tempfile

import pandas as pd
from pyspark.sql import functions as F
from featurewright.streaming import listing_feed as feed
from featurewright.streaming.batch_log import BatchLog
from featurewright.streaming.export_ingest import LINE_SCHEMA, ingest_batch, loaded_records, quarantined_lines


def _split_feed(spark, data_root, folder):
    src = spark.read.parquet(str(data_root / "sf0.01" / "listing_feed.parquet"))
    rows = src.select(*feed.EVENT_COLUMNS).withColumn("_half", F.pmod(F.col("event_id"), F.lit(2)))
    # The second file repeats some events of the first, as a re-delivery would.
    first = rows.where("_half = 1").drop("_half")
    second = rows.where("_half = 0 OR event_id % 5 = 1").drop("_half")
    return src.select(*feed.EVENT_COLUMNS), first, second


def _land(df, folder, name):
    """Write a batch of events as new files in the watched folder."""
    df.write.parquet(f"{folder}/stage/{name}")
    for f in df.sparkSession.read.parquet(f"{folder}/stage/{name}").inputFiles():
        src = f.replace("file:", "")
        shutil.copy(src, f"{folder}/in/{name}-" + src.rsplit("/", 1)[1])


def test_latest_state_survives_restart_and_redelivery(spark, data_root):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    events, first, second = _split_feed(spark, data_root, folder)
    os.makedirs(f"{folder}/in")
    state = BatchLog(spark, f"{folder}/state")
    _land(first, folder, "one")
    feed.run_until_caught_up(feed.read_stream(spark, f"{folder}/in", "*.parquet", events.schema),
                             f"{folder}/ck", feed.upsert_latest(state))
    # New files land, and the job restarts from its checkpoint.
    _land(second, folder, "two")
    feed.run_until_caught_up(feed.read_stream(spark, f"{folder}/in", "*.parquet", events.schema),
                             f"{folder}/ck", feed.upsert_latest(state))
    got = feed.current_state(state).toPandas().sort_values("listing_id").reset_index(drop=True)
    pdf = events.toPandas().drop_duplicates()
    want = (pdf.sort_values(["event_time", "event_id"]).groupby("listing_id").tail(1)
            .sort_values("listing_id").reset_index(drop=True))
    pd.testing.assert_frame_equal(got[feed.EVENT_COLUMNS], want[feed.EVENT_COLUMNS], check_dtype=False)


def test_export_ingest_waits_for_headers_and_skips_loaded_records(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up export lines; the record lines of file b arrive before its header.
    first = [("exports/labelled/a.csv", 1, "id,x"), ("exports/labelled/a.csv", 2, "1,NA"),
             ("exports/labelled/b.csv", 2, "2,5"), ("exports/labelled/b.csv", 3, "1,NA")]
    # A file with a smaller name arrives last and has another text for a record that is already loaded.
    second = [("exports/labelled/b.csv", 1, "id,x"), ("exports/labelled/b.csv", 4, "3,1,9"), ("exports/labelled/b.csv", 5, "4,b")]
    third = [("exports/labelled/a0.csv", 1, "x,id"), ("exports/labelled/a0.csv", 2, "first,4"), ("exports/labelled/c.csv", 2, "9,c")]
    spark.createDataFrame(first, LINE_SCHEMA).write.parquet(f"{folder}/in/1")
    sink = ingest_batch(f"{folder}/out", "exports/labelled/")
    stream = spark.readStream.schema(LINE_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{folder}/in")
    feed.run_until_caught_up(stream, f"{folder}/ck", sink)
    for name, rows in (("2", second), ("3", third)):
        spark.createDataFrame(rows, LINE_SCHEMA).write.parquet(f"{folder}/in/{name}")
        stream = spark.readStream.schema(LINE_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{folder}/in")
        feed.run_until_caught_up(stream, f"{folder}/ck", sink)
    table = {r["id"]: r["x"] for r in loaded_records(spark, f"{folder}/out", ["id", "x"]).collect()}
    assert table == {1: None, 2: "5", 4: "first"}
    bad = {(r["file_name"], r["line_no"], r["reason"]) for r in quarantined_lines(spark, f"{folder}/out").collect()}
    assert bad == {("exports/labelled/b.csv", 4, "field_count")}
    sink(spark.createDataFrame(third, LINE_SCHEMA), 2)
    assert loaded_records(spark, f"{folder}/out", ["id", "x"]).count() == 3
