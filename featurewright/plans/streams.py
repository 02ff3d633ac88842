"""Streaming jobs over the listing feed and the CSV export lines.

Each job reads its source as a stream, processes everything available, stops, and returns the
table it maintains. Its checkpoint and tables live in a folder under ``spark.checkpoint.dir``
that is fixed for the source, so calling the job again resumes from the checkpoint: events
already processed are not processed twice and nothing is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featurewright.operators.drift import add_counts, drift, value_counts
from featurewright.plans.homes import fit_homes
from featurewright.plans.model import PREDICTION, load_price_model, train_on_homes
from featurewright.plans.prepare import long_features
from featurewright.sources import csv_exports as csv
from featurewright.sources.tables import export_lines_path, listing_feed_path
from featurewright.streaming import listing_feed as feed
from featurewright.streaming.batch_log import BatchLog
from featurewright.streaming.export_ingest import LINE_SCHEMA, ingest_batch, loaded_records
from featurewright.streaming.feature_changes import feature_changes
from featurewright.streaming.snapshots import SnapshotTable
from featurewright.workspace import run_folder, stable_folder


def table_stream(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A table read as a stream, stored as one file or as a folder of part files that may still grow.

    The path is given as a pattern: only then does a file stream accept a single file as well.
    """
    return spark.readStream.schema(schema).parquet(f"{path[:-1]}[{path[-1]}]")


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    schema = spark.read.parquet(listing_feed_path(tables_dir)).schema
    return table_stream(spark, listing_feed_path(tables_dir), schema)


def _feature_columns(spark: SparkSession, tables_dir: str) -> list[str]:
    cols = spark.read.parquet(listing_feed_path(tables_dir)).columns
    return cols[cols.index("received_at") + 1:]


def latest_listings(spark: SparkSession, tables_dir: str, job: str, columns: Sequence[str]) -> DataFrame:
    """The latest event of every listing with the given columns, brought up to date from the feed.

    Each job keeps a state of its own, so that jobs can run at the same time and store only what they use.
    """
    columns = list(dict.fromkeys([*feed.EVENT_COLUMNS, *columns]))
    folder = stable_folder(spark, job, listing_feed_path(tables_dir), *columns)
    state = BatchLog(spark, f"{folder}/latest")
    feed.run_until_caught_up(_feed(spark, tables_dir).select(*columns), f"{folder}/checkpoint", feed.upsert_latest(state))
    return feed.current_state(state)


def listing_stream_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current state of every listing, upserted by ``listing_id`` from the feed stream."""
    return latest_listings(spark, tables_dir, "listing_stream_latest", []).select(*feed.EVENT_COLUMNS)


def score_listing_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features of every open listing, from the state that the stream keeps and the current fit on homes."""
    _, _, _, fit = fit_homes(spark, tables_dir, count_levels=False)
    latest = feed.open_listings(latest_listings(spark, tables_dir, "score_listing_stream", fit.inputs))
    return long_features(fit.transform(latest, with_target=False, key="listing_id"), "listing_id", None, fit.kept)


def price_open_listings(spark: SparkSession, tables_dir: str, saved: str) -> DataFrame:
    """``(listing_id, event_id, sale_price)`` of every open listing, from the feature fit and model saved in a folder."""
    fit, model = load_price_model(spark, saved)
    latest = feed.open_listings(latest_listings(spark, tables_dir, "price_listing_stream", fit.inputs))
    wide = fit.transform(latest, with_target=False, key="listing_id", keep=["event_id"])
    return model.transform(wide).select("listing_id", "event_id", F.exp(PREDICTION).alias("sale_price"))


def price_listing_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and save a price model once, then price the open listings from what was saved."""
    saved = run_folder(spark, "price_listing_stream")
    train_on_homes(spark, tables_dir, saved)
    return price_open_listings(spark, tables_dir, saved)


def listing_stream_feature_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of a feature between consecutive events of a listing, with the old and new value.

    The stream stores the events; changes are derived from all of them, so a late event corrects those around it.
    """
    path = f"{tables_dir.rstrip('/')}/listing_revisions.parquet"
    table = spark.read.parquet(path)
    folder = stable_folder(spark, "listing_stream_feature_changes", path)
    events = BatchLog(spark, f"{folder}/events")
    feed.run_until_caught_up(table_stream(spark, path, table.schema), f"{folder}/checkpoint", events.append)
    return feature_changes(events.read(), table.columns[table.columns.index("received_at") + 1:])


def listing_stream_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far newly listed homes differ from the training rows, per month and source column of the kept features.

    The stream keeps counts per value, which each batch adds to. They belong to the columns that the fit uses: if
    a later fit uses others, the feed is read again from its start.
    """
    flow, labelled, cuts, fit = fit_homes(spark, tables_dir, count_levels=False)
    stream = _feed(spark, tables_dir)
    fit.check_columns(stream)
    columns = fit.sources
    folder = stable_folder(spark, "listing_stream_drift", listing_feed_path(tables_dir), *columns)
    counts = BatchLog(spark, f"{folder}/counts")

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        counts.append(value_counts(batch, columns, by=["month"]), batch_id)
        counts.merge(add_counts)

    month = F.trunc(feed.utc_date("event_time", stream.schema["event_time"].dataType), "month")
    listed = stream.where("action = 'listed'").select("event_id", month.alias("month"), *columns).dropDuplicates(["event_id"])
    feed.run_until_caught_up(listed, f"{folder}/checkpoint", count_batch)
    base = value_counts(flow.side(labelled, cuts, "train"), columns)
    return drift(add_counts(counts.read()), base, "month").withColumnsRenamed(
        {"rows": "listings", "base_missing_share": "train_missing_share"})


def listing_stream_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = stable_folder(spark, "listing_stream_daily_counts", listing_feed_path(tables_dir))
    result = SnapshotTable(spark, f"{folder}/counts")
    stream = feed.daily_counts(_feed(spark, tables_dir).select("event_id", "event_time", "action"))
    feed.run_until_caught_up(stream, f"{folder}/checkpoint", feed.snapshot_sink(result), output_mode="complete")
    return result.read()


def listing_stream_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    columns = _feature_columns(spark, tables_dir)
    folder = stable_folder(spark, "listing_stream_null_profile", listing_feed_path(tables_dir))
    result = SnapshotTable(spark, f"{folder}/counts")
    stream = feed.null_counts(_feed(spark, tables_dir), columns)
    feed.run_until_caught_up(stream, f"{folder}/checkpoint", feed.snapshot_sink(result), output_mode="complete")
    return feed.null_profile_rows(result.read(), columns)


def listing_stream_late_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = stable_folder(spark, "listing_stream_late_events", listing_feed_path(tables_dir))
    stream = feed.late_events(_feed(spark, tables_dir).select("event_id", "listing_id", "event_time", "received_at"))
    feed.run_until_caught_up(stream, f"{folder}/checkpoint", path=f"{folder}/late_events")
    return spark.read.parquet(f"{folder}/late_events")


def ingest_export_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled export lines read as a stream and loaded into the record table, resumably."""
    folder = stable_folder(spark, "ingest_export_stream", export_lines_path(tables_dir))
    stream = table_stream(spark, export_lines_path(tables_dir), LINE_SCHEMA)
    feed.run_until_caught_up(stream, f"{folder}/checkpoint", ingest_batch(folder, csv.LABELLED_PREFIX))
    return loaded_records(spark, folder, csv.LABELLED_COLUMNS)
