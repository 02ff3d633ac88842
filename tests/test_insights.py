"""Explained prices, the price index and texts encoded by price, against plain computations."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from featurewright.operators.target_means import TargetMeans
from featurewright.plans import explain, homes
from featurewright.plans.price_index import price_index


@pytest.fixture(scope="module")
def tables(data_root):
    return str(data_root / "sf0.001")


def test_effects_belong_to_the_split_column():
    # One tree: x0 <= 1 goes to a leaf of 2; else x1 <= 5 decides between 6 and 10.
    forest = object.__new__(explain.ForestPaths)
    forest.value, forest.limit = np.array([[5.0, 2, 8, 6, 10]]), np.array([[1.0, 0, 5, 0, 0]])
    forest.feature = np.array([[0, 0, 1, 0, 0]])
    forest.left, forest.right = np.array([[1, 1, 3, 3, 4]]), np.array([[2, 1, 4, 3, 4]])
    rows = np.array([[1.0, 9], [2, 5], [2, 6]])
    assert forest.effects(rows, np.array([0, 1])).tolist() == [[-3, 0], [3, -2], [3, 2]]
    assert forest.effects(rows, np.array([0, 0])).tolist() == [[-3], [1], [5]]


def test_price_index_matches_least_squares(spark):
    r = np.random.default_rng(7)
    n = 900
    year, month = r.integers(2001, 2003, n), r.integers(1, 4, n)
    x = r.normal(2000, 30, (n, 2))
    odd = np.zeros(n)
    # The last month has a feature that no other has, so its own effect cannot be told; the third input repeats the first two.
    odd[(year == 2002) & (month == 3)] = 1
    y = 0.01 * x[:, 0] + 0.1 * year + 0.02 * month + r.normal(0, 0.1, n)
    data = [(int(a), int(b), *map(float, c), float(c[0] + 2 * c[1]), float(o), 1.0, float(t)) for a, b, c, o, t in zip(year, month, x, odd, y)]
    df = spark.createDataFrame(data, "y long, m long, a double, b double, ab double, odd double, one double, target double")
    found = {(a, b): (rows, index) for a, b, rows, index in price_index(df, ["y", "m"], ["a", "b", "ab", "odd", "one"], "target")}
    months = sorted(set(zip(year.tolist(), month.tolist())))
    design = np.column_stack([*[(year == a) & (month == b) for a, b in months], x - 2000]).astype(float)
    effects = np.linalg.lstsq(design, y, rcond=None)[0]
    assert set(found) == set(months) and sum(rows for rows, _ in found.values()) == n
    for i, key in enumerate(months[:-1]):
        assert math.isclose(found[key][1], math.exp(effects[i] - effects[0]), rel_tol=1e-7)
    assert found[months[-1]][1] is None
    assert price_index(df.where("y = 2001 and m = 1"), ["y", "m"], ["a"], "target")[0][3] == 1.0
    assert price_index(df.limit(0), ["y", "m"], ["a"], "target") == []


def test_target_means_leave_out_the_own_fold(spark):
    rows = [(i, "ab"[i % 2] if i % 5 else None, f"t{i}", i % 3, float(i * i)) for i in range(40)]
    df = spark.createDataFrame(rows, "id long, kind string, only string, fold int, y double")
    means = TargetMeans(df, ["kind", "only"], F.col("y"), F.col("fold"), 3)
    names = means.names(["kind_mean_target"])
    assert names == ["kind_mean_target__2", "only_mean_target"]
    mean = lambda keep: (lambda own: sum(own) / len(own) if own else None)([y for i, k, o, f, y in rows if keep(k, o, f)])
    for i, _, _, fold, _, kind, only in means.transform(df, names, F.col("fold")).collect():
        assert math.isclose(kind, mean(lambda k, o, f: k == rows[i][1] and f != fold))
        assert math.isclose(only, mean(lambda k, o, f: f != fold))
    new = spark.createDataFrame([(1, "a", "t3"), (2, None, None), (3, "A", "")], "id long, kind string, only string")
    found = {r["id"]: tuple(r)[3:] for r in means.transform(new, names).collect()}
    everything = mean(lambda k, o, f: True)
    expected = {1: (mean(lambda k, o, f: k == "a"), 9.0), 2: (mean(lambda k, o, f: k is None), everything), 3: (everything, everything)}
    assert all(np.allclose(found[i], expected[i]) for i in expected)


def test_copies_share_a_fold(spark, tables):
    found = {(r["column_name"], r["id"]): r["value"] for r in homes.encode_text_by_price(spark, tables).where("role = 'train'").collect()}
    groups = {}
    for r in homes.relisted_duplicates(spark, tables).collect():
        groups.setdefault(r["group_id"], []).append(r["id"])
    for column in {c for c, _ in found}:
        assert all(len({found[column, i] for i in ids if (column, i) in found}) <= 1 for ids in groups.values())
