"""Structured Streaming load of CSV export lines into a table of records.

Lines arrive as rows ``(file_name, line_no, line)`` and are read as a stream with that fixed
schema. Each micro-batch (in ``foreachBatch``):

1. stores the header lines (line 1 of a file);
2. joins its record lines, plus any lines still waiting for their header, with the known
   headers; lines whose header has not arrived yet wait in a ``pending`` snapshot;
3. parses and checks the records exactly as the batch loader does and stores the good ones and
   the quarantined lines, each with file name and line number.

A batch writes only its own rows and never reads the records loaded before it, so its cost does not grow with the table. Which
copy of a record counts is decided when the table is read (:func:`loaded_records`): the one with the smallest file name, then
line number, whenever it arrived. The pending lines are written last and mark a batch as done; what a batch that was stopped
earlier has stored is not stored again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurewright.sources import csv_exports as csv
from featurewright.streaming.batch_log import BatchLog
from featurewright.streaming.snapshots import SnapshotTable

LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])


def ingest_batch(folder: str, prefix: str, key: str = "id") -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function that loads one micro-batch of export lines."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        pending, headers = SnapshotTable(spark, f"{folder}/pending"), BatchLog(spark, f"{folder}/headers")
        if pending.has(batch_id):
            return
        mine = batch.where(F.col("file_name").startswith(prefix)).select("file_name", "line_no", "line")
        headers.append(csv.file_headers(mine), batch_id)
        known = headers.read().dropDuplicates(["file_name"])
        lines, waiting = mine.where("line_no > 1"), pending.read()
        lines = (lines if waiting is None else lines.unionByName(waiting)).persist()
        parsed = csv.check_records(lines.join(known, "file_name"), key).persist()
        records, quarantine = BatchLog(spark, f"{folder}/records"), BatchLog(spark, f"{folder}/quarantine")
        records.append(parsed.where("reason is null"), batch_id)
        quarantine.append(csv.quarantined(parsed), batch_id)
        pending.write(lines.join(known, "file_name", "left_anti"), batch_id)
        parsed.unpersist()
        lines.unpersist()
        for log in (headers, records, quarantine):
            log.merge(lambda rows: rows)

    return apply


def loaded_records(spark: SparkSession, folder: str, columns: Sequence[str], key: str = "id") -> DataFrame:
    """One row per id with the text of ``columns``, missing tokens as NULL, as the batch loader gives it."""
    parsed = BatchLog(spark, f"{folder}/records").read()
    if parsed is None:
        return spark.createDataFrame([], ", ".join(f"`{c}` {'bigint' if c == key else 'string'}" for c in columns))
    return csv.load_records_from(parsed, columns, key)


def quarantined_lines(spark: SparkSession, folder: str) -> DataFrame | None:
    """The malformed lines met so far with their reason, or None before the first batch."""
    return BatchLog(spark, f"{folder}/quarantine").read()
