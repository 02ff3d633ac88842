"""Checks, CSV parsing and the export loader on small inputs built here."""

from __future__ import annotations

from featurewright.operators.quality import duplicate_rows, key_integrity, schema_check, target_quarantine

NAN = float("nan")


def test_duplicate_rows_treat_null_and_nan_as_equal(spark):
    rows = [(1, None, NAN, "a"), (2, None, NAN, "a"), (3, None, NAN, "A"), (4, 1.0, 2.0, "b"), (5, 1.0, 2.0, "b"),
            (6, 1.0, 2.0, "b"), (7, -0.0, 0.0, "c"), (8, 0.0, 0.0, "c")]
    df = spark.createDataFrame(rows, "id bigint, x double, y double, t string")
    got = {(r["id"], r["group_id"], r["group_size"]) for r in duplicate_rows(df, "id").collect()}
    assert got == {(1, 1, 2), (2, 1, 2), (4, 4, 3), (5, 4, 3), (6, 4, 3), (7, 7, 2), (8, 7, 2)}


def test_key_integrity_counts(spark):
    a = spark.createDataFrame([(1,), (2,), (2,), (None,), (5,)], "id bigint")
    b = spark.createDataFrame([(5,), (6,), (6,), (6,)], "id bigint")
    got = {r["table_name"]: tuple(r)[1:] for r in key_integrity({"a": a, "b": b}, "id").collect()}
    assert got == {"a": (5, 1, 1, 1), "b": (4, 0, 1, 1)}


def test_target_quarantine_reasons(spark):
    df = spark.createDataFrame([(1, None), (2, NAN), (3, -1.0), (4, 0.0), (5, 10.0)], "id bigint, sale_price double")
    got = {r["id"]: r["reason"] for r in target_quarantine(df, "id", "sale_price").collect()}
    assert got == {1: "null", 2: "nan", 3: "negative"}


def test_schema_check_statuses(spark):
    a = spark.createDataFrame([], "id bigint, x double, y string, sale_price double")
    b = spark.createDataFrame([], "id bigint, x bigint, z string")
    got = {r["column_name"]: r["status"] for r in schema_check(a, b, "sale_price").collect()}
    assert got == {"id": "same", "x": "type_differs", "y": "missing_in_scoring", "sale_price": "target",
                   "z": "extra_in_scoring"}


def _lines(spark, files):
    # Made-up export files for the test.
    rows = [(name, i + 1, line) for name, body in files.items() for i, line in enumerate(body)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
