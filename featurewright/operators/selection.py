"""Column screening: sparse, high-cardinality, low-variance and constant columns.

Each function runs one aggregation for all candidate columns, decides on the driver from a few
numbers per column, and returns a lazy projection. ``passthrough`` columns (the key, the target)
are never tested and always kept in place.

All tests are strict in the direction of the original flow: a column exactly at the missing
threshold stays, one with exactly ``below`` distinct values goes, and a variance equal to the
threshold goes.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurewright.functions.columns import col_of, is_missing, is_numeric, is_text, present


def exceeds(count: int, rows: int, share: float) -> bool:
    """``count / rows > share``, decided exactly in integers (a share of exactly 0.2 is not above 0.2)."""
    f = Fraction(str(share))
    return count * f.denominator > f.numerator * rows


def _candidates(df: DataFrame, passthrough: Sequence[str]) -> list:
    keep = set(passthrough)
    return [f for f in df.schema.fields if f.name not in keep]


def missing_counts(df: DataFrame, cols: Sequence[str]) -> tuple[int, dict[str, int]]:
    """Row count and missing count per column, from one aggregation."""
    types = {f.name: f.dataType for f in df.schema.fields}
    row = df.agg(F.count(F.lit(1)).alias("_n"),
                 *[F.sum(is_missing(c, types[c]).cast("long")).alias(f"_{i}") for i, c in enumerate(cols)]).first()
    if row["_n"] == 0:
        raise ValueError("the table has no rows")
    return row["_n"], {c: row[f"_{i}"] or 0 for i, c in enumerate(cols)}


def sparse_columns(df: DataFrame, max_missing: float = 0.20, passthrough: Sequence[str] = ()) -> list[str]:
    """Columns whose missing share is **more than** ``max_missing``."""
    cols = [f.name for f in _candidates(df, passthrough)]
    n, missing = missing_counts(df, cols)
    return [c for c in cols if exceeds(missing[c], n, max_missing)]


def drop_sparse_columns(df: DataFrame, max_missing: float = 0.20, passthrough: Sequence[str] = ()) -> DataFrame:
    """Drop the columns more than ``max_missing`` missing (NULL, or NaN in floats)."""
    gone = set(sparse_columns(df, max_missing, passthrough))
    return df.select(*[col_of(c) for c in df.columns if c not in gone])


def text_cardinalities(df: DataFrame, cols: Sequence[str]) -> dict[str, int]:
    """Exact distinct present values per text column, from one aggregation."""
    if not cols:
        return {}
    from featurewright.operators.stats import distinct_counts
    by_name = {f.name: f for f in df.schema.fields}
    found = {r["column_name"]: r["distinct_count"] for r in distinct_counts(df, [by_name[c] for c in cols]).collect()}
    return {c: found[c] for c in cols}


def values_at_least(df: DataFrame, groups: dict[object, Column], cols: Sequence[str], rows: int = 2000) -> dict[object, dict[str, int]]:
    """For each group of rows, given by its condition, a number of distinct present values that each column surely has.

    Counted on some ``rows`` rows by the hashes of their values: different hashes prove different values. It can only be too
    low, so it spares an exact count where it is high enough and decides nothing where it is not.
    """
    if not cols:
        return {g: {} for g in groups}
    flags = F.array(*[F.coalesce(condition, F.lit(False)) for condition in groups.values()])
    hashes = F.array(*[F.when(col_of(c).isNotNull(), F.xxhash64(col_of(c))) for c in cols])
    found = df.select(flags.alias("groups"), hashes.alias("hashes")).where(F.array_contains("groups", True)).limit(rows).collect()
    return {g: {c: len({r["hashes"][j] for r in found if r["groups"][i]} - {None}) for j, c in enumerate(cols)}
            for i, g in enumerate(groups)}


def low_cardinality_text(df: DataFrame, below: int = 10, passthrough: Sequence[str] = ()) -> dict[str, int]:
    """Text columns with **fewer than** ``below`` distinct present values, with their counts.

    Only text columns are counted: the type test is free, the distinct count is not. Columns such as free text, where some rows
    already hold too many values, need no count, so their values are never shuffled.
    """
    cols = [f.name for f in _candidates(df, passthrough) if is_text(f.dataType)]
    if not cols:
        return {}
    seen = values_at_least(df, {"all": F.lit(True)}, cols)["all"]
    counts = text_cardinalities(df, [c for c in cols if seen[c] < below])
    return {c: n for c, n in counts.items() if n < below}


def select_low_cardinality(df: DataFrame, below: int = 10, passthrough: Sequence[str] = ()) -> DataFrame:
    """Keep the passthrough columns and the text columns with fewer than ``below`` values."""
    chosen = low_cardinality_text(df, below, passthrough)
    keep = set(passthrough) | set(chosen)
    return df.select(*[col_of(c) for c in df.columns if c in keep])


def numeric_variances(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Population variance of present values per column; exactly 0 for a constant column."""
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = []
    for i, c in enumerate(cols):
        x = present(c, types[c]).cast("double")
        aggs.append(F.when(F.max(x) == F.min(x), F.lit(0.0)).otherwise(F.var_pop(x)).alias(f"_{i}"))
    row = df.agg(*aggs).first()
    return {c: row[f"_{i}"] for i, c in enumerate(cols)}


def variance_filter(df: DataFrame, threshold: float = 0.05, passthrough: Sequence[str] = ()) -> DataFrame:
    """Keep numeric columns whose population variance is **above** ``threshold``.

    Names, types and order are kept. MLlib's ``VarianceThresholdSelector`` uses the sample
    variance and returns a vector, so it is not used. It is an error if nothing survives.
    """
    cols = [f.name for f in _candidates(df, passthrough) if is_numeric(f.dataType)]
    variances = numeric_variances(df, cols)
    kept = {c for c, v in variances.items() if v is not None and v > threshold}
    if not kept:
        raise ValueError(f"no feature has a variance above {threshold}")
    keep = set(passthrough) | kept
    return df.select(*[col_of(c) for c in df.columns if c in keep])


def constant_columns(df: DataFrame, passthrough: Sequence[str] = ()) -> dict[str, bool]:
    """For each column, whether it holds at least two distinct present values.

    Decided by ``max > min`` over present values, which rounding cannot fool (a variance of a
    repeated 0.1 is about 1e-35, not 0). Works for numbers, text and booleans alike.
    """
    fields = _candidates(df, passthrough)
    row = df.agg(*[(F.max(present(f.name, f.dataType)) > F.min(present(f.name, f.dataType))).alias(f"_{i}")
                   for i, f in enumerate(fields)]).first()
    return {f.name: bool(row[f"_{i}"]) for i, f in enumerate(fields)}


def drop_constant_columns(df: DataFrame, passthrough: Sequence[str] = ()) -> DataFrame:
    """The variance filter at threshold 0: drop columns with fewer than two present values."""
    kept = constant_columns(df, passthrough)
    if not any(kept.values()):
        raise ValueError("no feature holds two different values")
    return df.select(*[col_of(c) for c in df.columns if kept.get(c, True)])


def correlated_pairs(df: DataFrame, cols: Sequence[str], threshold: float = 0.9) -> DataFrame:
    """``(feature_a, feature_b, correlation, flagged)`` for every pair of ``cols``, a before b.

    Pearson correlation over all rows, which must have no missing values (prepared features).
    MLlib's ``Correlation`` computes the matrix as one tree aggregation of per-partition sums of
    products, so only the ``len(cols) ** 2`` matrix reaches the driver. ``flagged`` marks pairs
    whose absolute correlation is at least ``threshold``: near-duplicate features.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation

    names = list(cols)
    spark = df.sparkSession
    schema = "feature_a string, feature_b string, correlation double, flagged boolean"
    if len(names) < 2:
        return spark.createDataFrame([], schema)
    vectors = VectorAssembler(inputCols=names, outputCol="_v", handleInvalid="error").transform(df.select(*names))
    matrix = Correlation.corr(vectors, "_v").first()[0].toArray()
    rows = []
    for i in range(len(names)):
        for j in range(i + 1, len(names)):
            r = float(matrix[i][j])
            rows.append((names[i], names[j], r, abs(r) >= threshold))
    return spark.createDataFrame(rows, schema)
