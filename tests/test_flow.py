"""The distributed flow against the brute-force pandas restatement on the sf0.01 tables."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

import brute_force as bf
from featurewright.plans.homes import fit_homes
from featurewright.plans.prepare import FeatureFlow


@pytest.fixture(scope="module")
def tables(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def fitted(spark, tables):
    return fit_homes(spark, tables)


@pytest.fixture(scope="module")
def expected(tables):
    homes = pd.read_parquet(f"{tables}/homes.parquet")
    train, holdout = bf.split(bf.labelled(homes))
    return train, holdout, bf.fit(train)


def test_split_matches(fitted, expected):
    _, lab, cuts, fit = fitted
    train, holdout, _ = expected
    assert cuts.n_test == len(holdout)
    assert fit.rows == len(train)
    got = {r["id"] for r in lab.where(cuts.label() == "test").select("id").collect()}
    assert got == set(holdout["id"])


def test_screening_matches(fitted, expected):
    fit = fitted[3]
    exp = expected[2]
    s = fit.screening
    assert s.sparse == exp["sparse"]
    assert s.unsupported == exp["unsupported"]
    assert s.high_cardinality == exp["high"]
    assert s.text == exp["text"] and s.numeric == exp["num"]


def test_fills_levels_and_kept_features_match(fitted, expected):
    fit = fitted[3]
    exp = expected[2]
    assert fit.text_fill == exp["modes"]
    for c, m in exp["means"].items():
        assert math.isclose(fit.numeric_fill[c], m, rel_tol=1e-12)
    assert [(i.name, i.column, i.level) for i in fit.indicators] == exp["indicators"]
    assert fit.kept == exp["kept"]
    for k, v in exp["variances"].items():
        assert math.isclose(fit.variances[k], v, rel_tol=1e-9, abs_tol=1e-12)


def test_training_rows_match(fitted, expected):
    flow, lab, cuts, fit = fitted
    train, _, exp = expected
    got = fit.transform(flow.side(lab, cuts, "train")).toPandas().sort_values("id").reset_index(drop=True)
    want = bf.transform(train, exp).sort_values("id").reset_index(drop=True)
    assert list(got.columns) == ["id", "sale_price"] + exp["kept"]
    np.testing.assert_allclose(got[exp["kept"]].to_numpy(), want[exp["kept"]].to_numpy(), rtol=1e-12)
    ys = train.set_index("id").loc[got["id"], "sale_price"].to_numpy()
    # Java's and NumPy's log may differ in the last bit; -Infinity must match exactly.
    np.testing.assert_allclose(got["sale_price"].to_numpy(), ys, rtol=1e-14)


def test_holdout_refit_uses_holdout_statistics(spark, tables, expected):
    _, holdout, exp = expected
    flow, lab, cuts, refit = fit_homes(spark, tables, refit_side="test")
    assert refit.screening.text == exp["text"]
    for c in exp["num"]:
        assert math.isclose(refit.numeric_fill[c], holdout[c].astype("float64").mean(), rel_tol=1e-12)


def test_repetitions_fit_together_like_one_by_one(spark, tables):
    flow = FeatureFlow()
    from featurewright.sources.tables import homes
    lab = flow.labelled(homes(spark, tables))
    together = flow.fit(lab, flow.split(lab, [0, 3]))
    alone = flow.fit(lab, flow.split(lab, [3]))
    assert together[3].kept == alone[3].kept
    assert together[3].numeric_fill == alone[3].numeric_fill


def test_repetitions_fitted_together_match_each_alone(spark, tables):
    """One pass over all repetitions merges per-repetition groups; each must equal its own fit."""
    from featurewright.sources.tables import homes

    flow = FeatureFlow()
    lab = flow.labelled(homes(spark, tables))
    together = flow.fit(lab, flow.split(lab, [0, 1, 2]))
    for r in (0, 1, 2):
        alone = flow.fit(lab, flow.split(lab, [r]))[r]
        both = together[r]
        assert both.rows == alone.rows
        assert both.kept == alone.kept
        assert both.levels == alone.levels
        assert both.text_fill == alone.text_fill
        for name, value in alone.numeric_fill.items():
            assert math.isclose(both.numeric_fill[name], value, rel_tol=1e-12)
        for name, value in alone.variances.items():
            assert math.isclose(both.variances[name], value, rel_tol=1e-9, abs_tol=1e-12)


def test_split_target_balance_matches_brute_force(spark, data_root):
    import math

    from featurewright.plans import homes

    tables = str(data_root / "sf0.001")
    got = homes.split_target_balance(spark, tables).toPandas()
    assign = homes.shuffle_split_repeated(spark, tables).toPandas()
    target = spark.read.parquet(f"{tables}/homes.parquet").select("id", "sale_price").toPandas()
    target["y"] = [math.log(p) if p > 0 else (float("-inf") if p == 0 else float("nan")) for p in target["sale_price"]]
    rows = assign.merge(target, on="id")
    edges = sorted(set(got["upper_edge"].dropna()))

    def bin_of(y):
        return next((i for i, e in enumerate(edges) if y <= e), len(edges))

    rows["bin"] = rows["y"].map(bin_of)
    want = rows.groupby(["rep", "split", "bin"]).size()
    have = got.set_index(["rep", "side", "bin"])["rows"]
    assert {k: int(v) for k, v in want.items()} == {k: int(v) for k, v in have.items()}
    shares = got.groupby(["rep", "side"])["share"].sum()
    assert all(abs(s - 1.0) < 1e-9 for s in shares)


def test_free_text_is_left_out_of_the_level_count(fitted):
    flow, lab, cuts, counted = fitted
    quick = flow.fit(lab, cuts, count_levels=False)[0]
    assert quick.kept == counted.kept and quick.variances == counted.variances and quick.text_fill == counted.text_fill
    assert list(quick.screening.high_cardinality) == list(counted.screening.high_cardinality)
    assert quick.screening.high_cardinality["remarks"] is None
