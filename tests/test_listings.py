"""Listing history, prices from a saved model, and comparable sales, against answers worked out in Python."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

from pyspark.sql import functions as F

from featurewright.operators.nearest import nearest_rows
from featurewright.streaming.batch_log import BatchLog
from featurewright.streaming.feature_changes import feature_changes


def test_batches_are_stored_once_and_merged(spark):
    log = BatchLog(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/log")
    assert log.read() is None
    for batch in (0, 1, 1, 2):
        log.append(spark.createDataFrame([(batch,)], "n long"), batch)
    assert sorted(r.n for r in log.read().collect()) == [0, 1, 2]
    log.merge(lambda rows: rows.agg(F.max("n").alias("n")), after=2)
    assert [r.n for r in log.read().collect()] == [2]
    for batch in (1, 2, 3):
        log.append(spark.createDataFrame([(batch,)], "n long"), batch)
    assert sorted(r.n for r in log.read().collect()) == [2, 3]


def test_changes_between_events(spark):
    day = dt.datetime(2010, 3, 1, 9)
    # Made-up events: two at the same time, one repeated, gaps of both kinds, and a day without events.
    rows = [(1, 10, day, 5, float("nan"), "a", None), (2, 10, day, 5, None, "a ", True), (2, 10, day, 5, None, "a ", True),
            (4, 10, day + dt.timedelta(days=2), 6, 1.5, "a ", True), (3, 10, day + dt.timedelta(days=2, hours=1), 6, 1.5, "a ", True),
            (5, 11, day, 1, 1.0, "b", False)]
    events = spark.createDataFrame(rows, "event_id long, listing_id long, event_time timestamp, n long, x double, t string, b boolean")
    got = {tuple(r)[1:2] + tuple(r)[3:] for r in feature_changes(events, ["n", "x", "t", "b"]).collect()}
    assert got == {(2, "t", None, None, "a", "a "), (2, "b", None, None, None, "true"),
                   (4, "n", 5.0, 6.0, None, None), (4, "x", None, 1.5, None, None)}


def test_nearest_rows_match_brute_force(spark):
    pick = random.Random(3)
    group = lambda: pick.choice(["a", "b", None, "alone"])
    sold = [(i, pick.choice(["a", "b", None]), pick.choice([None, *range(30)])) for i in range(150)]
    asked = [(i, group(), pick.choice([None, *range(-5, 40)])) for i in range(80)]
    found = nearest_rows(spark.createDataFrame(asked, "id long, g string, n long"),
                         spark.createDataFrame(sold, "sold long, g string, n long"), ["g"], "n", "id", "sold", k=3)
    want = set()
    for i, g, n in asked:
        near = sorted((abs(m - n), s) for s, h, m in sold if None not in (g, n, m) and g == h)
        want |= {(i, rank, s, d) for rank, (d, s) in enumerate(near[:3], 1)}
    assert {tuple(r) for r in found.collect()} == want
