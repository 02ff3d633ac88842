"""Price-model jobs: held-out accuracy, submission shape, importances and folds."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from featurewright.operators.folds import stratified_folds


def test_stratified_folds_match_brute_force(spark):
    # Strata of very different sizes, one holding most rows, and a one-row stratum.
    rows = [(i, 0 if i < 70 else (1 if i < 97 else 2)) for i in range(100)]
    df = spark.createDataFrame(rows, "id long, s int")
    out = stratified_folds(df, "id", F.col("s"), k=4, seed=7).collect()
    assert sorted(r["id"] for r in out) == list(range(100))
    per = Counter((r["s"], r["fold"]) for r in out)
    for s, size in Counter(r[1] for r in rows).items():
        sizes = [per.get((s, f), 0) for f in range(4)]
        assert sum(sizes) == size
        assert max(sizes) - min(sizes) <= 1
    again = {r["id"]: r["fold"] for r in stratified_folds(df.repartition(5), "id", F.col("s"), k=4, seed=7).collect()}
    assert again == {r["id"]: r["fold"] for r in out}


def test_correlated_pairs_match_numpy(spark):
    import numpy as np

    from featurewright.operators.selection import correlated_pairs

    # Built rows: b follows a exactly, c runs against a, d is nearly constant; one row repeats.
    rows = [(1.0, 2.0, -1.0, 5.0), (2.0, 4.0, -2.5, 5.0), (3.0, 6.0, -2.9, 5.0),
            (4.0, 8.0, -4.2, 5.1), (4.0, 8.0, -4.2, 5.1), (10.0, 20.0, -9.0, 5.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    got = {(r["feature_a"], r["feature_b"]): (r["correlation"], r["flagged"])
           for r in correlated_pairs(df, ["a", "b", "c", "d"], 0.95).collect()}
    m = np.corrcoef(np.array(rows).T)
    names = ["a", "b", "c", "d"]
    assert len(got) == 6
    for i in range(4):
        for j in range(i + 1, 4):
            r, flagged = got[(names[i], names[j])]
            assert abs(r - m[i][j]) < 1e-9
            assert flagged == (abs(m[i][j]) >= 0.95)


def test_correlation_screen_job_matches_pivot(spark, data_root):
    import numpy as np

    from featurewright.plans import homes

    tables = str(data_root / "sf0.001")
    pairs = homes.feature_correlation_screen(spark, tables).collect()
    wide = homes.prepare_training_features(spark, tables).toPandas().pivot(index="id", columns="feature", values="value")
    features = list(dict.fromkeys([p["feature_a"] for p in pairs] + [p["feature_b"] for p in pairs]))
    assert len(pairs) == len(features) * (len(features) - 1) // 2
    m = np.corrcoef(wide[features].to_numpy().T)
    index = {f: i for i, f in enumerate(features)}
    for p in pairs:
        assert abs(p["correlation"] - m[index[p["feature_a"]]][index[p["feature_b"]]]) < 1e-7
