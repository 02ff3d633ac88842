"""Drift of later rows from a base table, against shares worked out value by value in Python."""

from __future__ import annotations

import random
import tempfile
from bisect import bisect_right

import pytest

from featurewright.operators.drift import add_counts, drift, running_totals, value_counts
from featurewright.plans import homes, streams


def missing(x) -> bool:
    return x is None or x != x


def expected_drift(now: list, base: list) -> float | None:
    now, base = ([x for x in side if not missing(x)] for side in (now, base))
    if not now:
        return None
    share = lambda side, n: n / len(side) if side else 0.0
    if isinstance(now[0], str):
        if not base:
            return 1.0
        return sum(abs(share(now, now.count(v)) - share(base, base.count(v))) for v in {*now, *base}) / 2
    now, base = sorted(now), sorted(base)
    return max(abs(share(now, bisect_right(now, x)) - share(base, bisect_right(base, x))) for x in {*now, *base})


def check(found, periods: dict, base: dict) -> None:
    """Compare result rows with lists of values by period and column."""
    got = {(r[0], r[1]): tuple(r)[2:] for r in found}
    assert got.keys() == {(p, c) for p, columns in periods.items() for c in columns}
    for (period, column), (rows, gaps, base_gaps, value) in got.items():
        own = periods[period][column]
        assert rows == len(own)
        assert gaps == pytest.approx(sum(map(missing, own)) / len(own))
        assert base_gaps == pytest.approx(sum(map(missing, base[column])) / len(base[column]))
        want = expected_drift(own, base[column])
        assert value is None if want is None else value == pytest.approx(want, abs=1e-9), (period, column)


def test_drift_matches_brute_force(spark):
    pick = random.Random(5)
    columns = ["n", "x", "t", "gone", "new"]
    row = lambda low, high, texts: (pick.choice([None, *range(low, high)]), pick.choice([float("nan"), -0.0, 0.0, float("inf"), pick.gauss(low, 2)]),
                                    pick.choice(texts))
    base = [(*row(0, 9, ["a", "b", "b ", None]), 1.5, None) for _ in range(300)]
    later = [(p, *row(p, 12, ["a", "B", "", None]), None, "v") for p in (1, 2, 3) for _ in range(10 ** (p - 1))]
    schema = "n int, x double, t string, gone double, new string"
    counts = value_counts(spark.createDataFrame(later, f"period int, {schema}"), columns, by=["period"])
    found = drift(add_counts(counts.unionByName(counts.limit(0))), value_counts(spark.createDataFrame(base, schema), columns), "period")
    check(found.collect(), {p: {c: [r[i] for r in later if r[0] == p] for i, c in enumerate(columns, 1)} for p in (1, 2, 3)},
          {c: [r[i] for r in base] for i, c in enumerate(columns)})
    assert drift(counts.limit(0), value_counts(spark.createDataFrame(base, schema), columns), "period").count() == 0


def test_running_totals_over_many_ranges(spark):
    counts = spark.range(5000).selectExpr("id % 2 as g", "cast(id as double) as number", "id % 7 as rows")
    found = {(r.g, r.number): r.up_to for r in running_totals(counts, ["g"]).collect()}
    totals = [0, 0]
    for i in range(5000):
        totals[i % 2] += i % 7
        assert found.pop((i % 2, float(i))) == totals[i % 2]
    assert not found


def test_listing_drift_resumes_and_counts_events_once(spark, data_root):
    tables = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.read.parquet(str(data_root / "sf0.001" / "homes.parquet")).write.parquet(f"{tables}/homes.parquet")
    events = spark.read.parquet(str(data_root / "sf0.001" / "listing_feed.parquet"))
    events.where("event_id % 3 < 2").write.parquet(f"{tables}/listing_feed.parquet")
    streams.listing_stream_drift(spark, tables)
    events.where("event_id % 3 > 0").write.mode("append").parquet(f"{tables}/listing_feed.parquet")
    found = streams.listing_stream_drift(spark, tables).collect()

    columns = sorted({r.source_column for r in homes.fitted_feature_statistics(spark, tables).collect()})
    train = homes.apply_split_train(spark, tables).select(columns).collect()
    months: dict = {}
    for r in events.where("action = 'listed'").dropDuplicates(["event_id"]).collect():
        month = months.setdefault(r.event_time.date().replace(day=1), {c: [] for c in columns})
        for c in columns:
            month[c].append(r[c])
    check(found, months, {c: [r[c] for r in train] for c in columns})
