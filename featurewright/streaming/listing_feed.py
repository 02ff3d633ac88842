"""Structured Streaming jobs over the listing feed.

Events are read with the file source (a folder and a file-name pattern, so new files are picked
up as they land) and processed in micro-batches. Every job keeps its checkpoint under the
session's ``spark.checkpoint.dir``, so a stopped job resumes where it stopped and a replayed
batch changes nothing.

* The **latest state** of each listing is kept as the changes of every batch: each batch stores its
  latest event per listing (greatest ``event_time``, ties to the greatest ``event_id``), and readers take
  the latest over all batches. A maximum does not depend on arrival order, lateness or re-delivery.
  Withdrawn listings stay in the state, so a late, older revision cannot reopen them; readers filter them.
* **Counts** (per day and action, and missing shares) deduplicate on ``event_id`` in the state
  store and aggregate in complete mode; there is no watermark, because late events must count
  however late they arrive. The state is one key per event id plus a small result.
* **Late events** are a stateless filter after the same dedupe, appended to a file sink whose
  metadata log makes the output exactly-once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurewright.functions.columns import col_of, is_missing
from featurewright.streaming.batch_log import BatchLog
from featurewright.streaming.snapshots import SnapshotTable

EVENT_COLUMNS = ["listing_id", "event_id", "action", "event_time", "received_at"]
WITHDRAWN = "withdrawn"

STATE_STORE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def disk_backed_state(spark: SparkSession) -> Iterator[None]:
    """Start queries on the RocksDB state store unless the session names a provider itself.

    The deduplication state holds one key per event id for as long as the feed runs, which
    outgrows executor memory in the default in-memory store; RocksDB keeps it on local disk and
    snapshots it to the checkpoint. A query restarted from a checkpoint keeps the provider
    recorded there.
    """
    if spark.conf.get(STATE_STORE_PROVIDER, None) is not None:
        yield
        return
    spark.conf.set(STATE_STORE_PROVIDER, ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE_PROVIDER)


def read_stream(spark: SparkSession, folder: str, pattern: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files under ``folder`` matching ``pattern``, read as a stream with a fixed schema."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_until_caught_up(stream: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None] | None = None,
                        output_mode: str = "append", path: str | None = None, name: str | None = None) -> None:
    """Process everything available now, then stop (``Trigger.AvailableNow``)."""
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True)
    with disk_backed_state(stream.sparkSession):
        if sink is not None:
            query = writer.foreachBatch(sink).start()
        else:
            query = writer.format("parquet").option("path", path).start()
        query.awaitTermination()


def utc_date(name: str, dtype: T.DataType) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone.

    A ``TIMESTAMP_NTZ`` holds the UTC wall clock, so its date part is the UTC date; an instant
    (``TIMESTAMP``) is counted in whole days from the epoch.
    """
    if isinstance(dtype, T.TimestampNTZType):
        return F.to_date(col_of(name))
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_of(name)) / F.lit(86400)).cast("int"))


def latest_per_listing(events: DataFrame) -> DataFrame:
    """One row per listing: its event with the greatest ``(event_time, event_id)``.

    A partial aggregate (``max`` of a struct), so a listing with many events is combined on
    every partition before the shuffle.
    """
    others = [c for c in events.columns if c not in ("listing_id", "event_time", "event_id")]
    latest = events.groupBy("listing_id").agg(
        F.max(F.struct("event_time", "event_id", *[col_of(c) for c in others])).alias("_e"))
    return latest.select("listing_id", *[F.col("_e")[c].alias(c) for c in events.columns if c != "listing_id"])


def upsert_latest(state: BatchLog) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that adds the latest event of each listing in the batch to the state."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        state.append(latest_per_listing(batch), batch_id)
        state.merge(latest_per_listing)

    return apply


def current_state(state: BatchLog) -> DataFrame:
    """The latest event of each listing over all batches."""
    return latest_per_listing(state.read())


def open_listings(latest: DataFrame) -> DataFrame:
    return latest.where(F.col("action") != F.lit(WITHDRAWN))


def daily_counts(events: DataFrame) -> DataFrame:
    """Events per UTC date of ``event_time`` and action, after dropping re-delivered events."""
    return (events.dropDuplicates(["event_id"])
            .groupBy(utc_date("event_time", events.schema["event_time"].dataType).alias("event_date"), F.col("action"))
            .agg(F.count(F.lit(1)).alias("events")))


def null_counts(events: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row: the event count and, per column, the events whose value is missing."""
    types = {f.name: f.dataType for f in events.schema.fields}
    return events.dropDuplicates(["event_id"]).agg(
        F.count(F.lit(1)).alias("events"),
        *[F.sum(is_missing(c, types[c]).cast("long")).alias(f"_m{i}") for i, c in enumerate(columns)])


def null_profile_rows(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    structs = [F.struct(F.lit(c).alias("column_name"),
                        (F.col(f"_m{i}") / F.col("events")).cast("double").alias("null_fraction"))
               for i, c in enumerate(columns)]
    return counts.select(F.inline(F.array(*structs)))


def late_events(events: DataFrame, seconds: int = 86400) -> DataFrame:
    """Events that arrived more than ``seconds`` after they happened, with whole seconds late."""
    # Exact microseconds for both timestamp types, with no time-zone shift.
    lateness_us = F.timestamp_diff("MICROSECOND", F.col("event_time"), F.col("received_at"))
    return (events.dropDuplicates(["event_id"])
            .where(lateness_us > F.lit(seconds * 1_000_000))
            .select("event_id", "listing_id", F.floor(lateness_us / F.lit(1_000_000)).cast("long").alias("lateness_seconds")))


def snapshot_sink(table: SnapshotTable) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each complete-mode result as a new version."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        if not table.has(batch_id):
            table.write(batch, batch_id)

    return apply
