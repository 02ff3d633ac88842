"""Edge cases of the operators on small tables built here, with hand-derived answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from featurewright.operators import columns as C
from featurewright.operators import stats
from featurewright.operators.encode import fit_one_hot, one_hot
from featurewright.operators.impute import impute_constant, impute_mean, impute_median, impute_most_frequent
from featurewright.operators.selection import (
    drop_constant_columns, drop_sparse_columns, select_low_cardinality, variance_filter,
)
from featurewright.operators.split import fit_split, shuffle_split
from featurewright.plans.prepare import FeatureFlow

NAN = float("nan")


def one_col(spark, values, dtype="double", name="x"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {dtype}")


def test_nan_counts_as_missing(spark):
    df = one_col(spark, [1.0, NAN, None, 3.0])
    assert stats.null_fraction(df).first()["null_fraction"] == 0.5
    assert stats.cardinality(df).first()["distinct_count"] == 2
    assert stats.column_variance(df).first()["variance"] == 1.0
    assert impute_mean(df).agg(F.sum("x")).first()[0] == 1.0 + 2.0 + 2.0 + 3.0


def test_constant_column_has_variance_exactly_zero(spark):
    df = one_col(spark, [0.1] * 1003)
    assert stats.column_variance(df).first()["variance"] == 0.0


def test_log_keeps_zero_and_negative_apart(spark):
    df = one_col(spark, [1.0, 0.0, -1.0, None], name="y")
    logged = [r["y"] for r in C.log_transform(df, ["y"]).collect()]
    assert logged[0] == 0.0 and logged[1] == float("-inf") and math.isnan(logged[2]) and logged[3] is None
    assert C.drop_missing_target(C.log_transform(df, ["y"]), "y").count() == 2


def test_log_skips_absent_columns_only_when_asked(spark):
    df = one_col(spark, [1.0])
    assert C.log_transform(df, ["y"], skip_absent=True).columns == ["x"]
    with pytest.raises(ValueError, match="y"):
        C.log_transform(df, ["y"])


def test_drop_columns_checks_names_exactly(spark):
    df = spark.createDataFrame([(1, 2)], "a int, B int")
    assert C.drop_columns(df, []).columns == ["a", "B"]
    assert C.drop_columns(df, ["B"]).columns == ["a"]
    with pytest.raises(ValueError, match="b"):
        C.drop_columns(df, ["b"])


def test_column_choices(spark):
    df = spark.createDataFrame([(1, "a", 2.5, True, 9), (2, None, None, None, None)],
                               "k int, zone string, area double, sold boolean, y long")
    assert [tuple(r) for r in C.select_columns(df, ["y", "k"]).collect()] == [(9, 1), (None, 2)]
    with pytest.raises(ValueError, match="Y"):
        C.select_columns(df, ["Y"])
    assert C.select_numeric(df).columns == ["k", "area", "y"]
    features, target = C.split_features_target(df, "y", "k")
    assert features.columns == ["k", "zone", "area", "sold"]
    assert [tuple(r) for r in target.collect()] == [(1, 9), (2, None)]


def test_report_names_the_reason_for_every_column(spark):
    rows = [(k, float(k), None, True, f"w{k}", "red" if k % 2 else "blue", 7.0, float(100 * k)) for k in range(20)]
    df = spark.createDataFrame(rows, "k int, y double, gap double, sold boolean, word string, colour string, flat double, area double")
    flow = FeatureFlow(key="k", target="y")
    fit = flow.fit(df, flow.split(df))[0]
    report = {r["column_name"]: (r["kept"], r["reason"], r["statistic"]) for r in fit.report(spark).collect()}
    assert report.pop("area")[:2] == (True, None) and report.pop("colour_red")[:2] == (True, None)
    assert report == {"gap": (False, "sparse", 1.0), "sold": (False, "unsupported_type", None), "colour": (True, "encoded", 2.0),
                      "word": (False, "high_cardinality", 18.0), "flat": (False, "low_variance", 0.0)}


@pytest.mark.parametrize("n,test", [(10, 1), (11, 2), (1460, 146)])
def test_split_sizes_are_exact_on_any_partitioning(spark, n, test):
    df = spark.range(1, n + 1).withColumnRenamed("id", "k")
    sides = []
    for parts in (1, 7):
        a = shuffle_split(df.repartition(parts), "k")
        counts = {r["split"]: r["count"] for r in a.groupBy("split").count().collect()}
        assert counts == {"test": test, "train": n - test}
        sides.append({r["k"] for r in a.where("split = 'test'").collect()})
    assert sides[0] == sides[1]


def test_split_narrowing_finds_the_same_cut(spark):
    df = spark.range(1, 3001).withColumnRenamed("id", "k")
    wide = fit_split(df, "k", reps=[0, 1])
    narrow = fit_split(df, "k", reps=[0, 1], exact_rows=5)
    assert wide.test_cut == narrow.test_cut


def test_split_leaves_rows_out_when_sizes_do_not_fill(spark):
    df = spark.range(1, 101).withColumnRenamed("id", "k")
    a = shuffle_split(df, "k", train_size=0.5, test_size=0.2)
    counts = {r["split"]: r["count"] for r in a.groupBy("split").count().collect()}
    assert counts == {"test": 20, "train": 50}


def test_sparse_boundary_is_strict(spark):
    rows = [(None if i < 2 else 1.0, None if i < 3 else 1.0) for i in range(10)]
    df = spark.createDataFrame(rows, "a double, b double")
    assert drop_sparse_columns(df).columns == ["a"]


def test_cardinality_boundary_is_strict(spark):
    rows = [(str(i % 9) if i < 18 else None, str(i % 10)) for i in range(20)]
    df = spark.createDataFrame(rows, "a string, b string")
    assert select_low_cardinality(df).columns == ["a"]


def test_imputers(spark):
    assert [r["x"] for r in impute_mean(one_col(spark, [1, 2, None], "bigint")).collect()] == [1.0, 2.0, 1.5]
    assert impute_median(one_col(spark, [1.0, 2.0, 3.0, 10.0, None])).collect()[-1]["x"] == 2.5
    modes = impute_most_frequent(one_col(spark, ["b", "a", "b", "a", "c", None], "string", "c")).collect()
    assert modes[-1]["c"] == "a"
    both = spark.createDataFrame([(None, None), (NAN, "z")], "x double, c string")
    assert [tuple(r) for r in impute_constant(both).collect()] == [(0.0, "missing_value"), (0.0, "z")]


def test_imputers_name_an_empty_column(spark):
    df = one_col(spark, [None, None])
    for imputer in (impute_mean, impute_median, impute_most_frequent):
        with pytest.raises(ValueError, match="x"):
            imputer(df)


def test_one_hot_names_order_and_unseen_levels(spark):
    df = spark.createDataFrame([("b", 1), ("a", 2), ("c", 3), (None, 4)], "c string, n bigint")
    model = fit_one_hot(df, ["c"])
    out = model.transform(df)
    assert out.columns == ["n", "c_b", "c_c"]
    assert [tuple(r) for r in out.collect()] == [(1, 1, 0), (2, 0, 0), (3, 0, 1), (4, 0, 0)]
    unseen = spark.createDataFrame([("z", 5)], "c string, n bigint")
    assert tuple(model.transform(unseen).first()) == (5, 0, 0)


def test_one_hot_single_level_and_colliding_names(spark):
    assert one_hot(one_col(spark, ["a", "a"], "string", "c")).columns == []
    awkward = one_col(spark, ["0", "1.5", "A", "a"], "string", "c")
    assert one_hot(awkward).columns == ["c_1.5", "c_A", "c_a__2"]


def test_variance_filter_is_strict_and_uses_population_variance(spark):
    df = spark.createDataFrame([(0.0, 0.0, 1.0), (0.4, 1.0, 5.0)], "x double, y double, keep double")
    assert variance_filter(df, 0.05).columns == ["y", "keep"]
    assert variance_filter(df, 0.25).columns == ["keep"]
    with pytest.raises(ValueError):
        variance_filter(one_col(spark, [1.0, 1.0]), 0.05)


def test_drop_constant_ignores_rounding_noise(spark):
    df = spark.createDataFrame([(0.1, float(i)) for i in range(1000)], "x double, y double")
    assert drop_constant_columns(df).columns == ["y"]


def test_level_counts_keep_null_and_exact_text(spark):
    df = one_col(spark, ["Old Mill", "old mill", "Old Mill ", None, "Old Mill"], "string", "n")
    got = {(r["level"], r["rows"]) for r in stats.level_counts(df).collect()}
    assert got == {("Old Mill", 2), ("old mill", 1), ("Old Mill ", 1), (None, 1)}


def test_approximate_profiles(spark):
    df = spark.range(0, 5000).select((F.col("id") % 7).alias("small"), F.col("id").cast("double").alias("big"))
    approx = {r["column_name"]: r["approx_distinct"] for r in stats.approx_cardinality(df).collect()}
    assert approx["small"] == 7
    assert abs(approx["big"] - 5000) <= 500
    q = {r["p"]: r["value"] for r in stats.approx_quantiles(df, ["big"]).collect()}
    assert abs(q[0.5] - 2500) <= 50


def test_exact_medians_match_numpy(spark):
    import random

    import numpy as np

    from featurewright.operators.stats import exact_medians

    rng = random.Random(11)
    n = 2001
    hot = [7.0 if i % 3 == 0 else rng.uniform(-1e6, 1e6) for i in range(n)]
    spread = [rng.choice([1e-300, -1e300, 1e300, 0.0, -0.0, 3.5]) * rng.random() for _ in range(n)]
    ints = [rng.randint(-5, 5) for _ in range(n)]
    odd = [None, float("nan"), float("inf"), float("-inf"), 2.0, 2.0, None, 1.0]
    rows = [(hot[i], spread[i], ints[i], odd[i % len(odd)], None, float(i) if i < 1000 else None)
            for i in range(n)]
    schema = "hot double, spread double, ints long, odd double, empty double, even double"
    df = spark.createDataFrame(rows, schema)
    cols = ["hot", "spread", "ints", "odd", "empty", "even"]
    got = exact_medians(df, cols, buckets=16)
    for j, c in enumerate(cols):
        values = np.array([r[j] for r in rows if r[j] is not None and r[j] == r[j]], dtype=float)
        want = float(np.median(values)) if len(values) else None
        assert got[c] == want or (want is not None and got[c] is not None and abs(got[c] - want) <= 1e-12 * abs(want)), c
    assert exact_medians(df.repartition(7), cols) == got


def test_values_at_least_never_claims_too_many(spark):
    from pyspark.sql import functions as F

    from featurewright.operators.selection import low_cardinality_text, values_at_least

    rows = [(i, f"text {i}", "ab"[i % 2], None, str(i % 12)) for i in range(100)]
    df = spark.createDataFrame(rows, "id long, free string, two string, none string, dozen string")
    seen = values_at_least(df, {"all": F.lit(True), "few": F.col("id") < 5}, df.columns[1:], rows=50)
    assert seen["all"]["free"] >= 10 and seen["all"]["two"] == 2 and seen["all"]["none"] == 0
    assert seen["few"] == {"free": 5, "two": 2, "none": 0, "dozen": 5}
    assert low_cardinality_text(df, 10) == {"two": 2, "none": 0}


def test_apply_split_keeps_one_side(spark):
    from featurewright.operators.split import apply_split, shuffle_split

    df = spark.createDataFrame([(i, i * 2) for i in range(50)], "id long, x long")
    assignment = shuffle_split(df, "id", reps=(0, 1))
    sides = [{tuple(r) for r in apply_split(df, assignment, "id", side, rep=1).collect()} for side in ("train", "test")]
    assert [len(s) for s in sides] == [45, 5] and sides[0] | sides[1] == {(i, i * 2) for i in range(50)}
