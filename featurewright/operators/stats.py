"""Column statistics: missing shares, distinct counts, variances, quantiles and level counts.

Each profile computes every column in **one** aggregation: Catalyst does not merge separate
actions, so a loop over columns would scan the table once per column. The aggregation is global
(partial aggregates on every partition, one small final merge), and the one-row result is turned
into one row per column with ``unpivot`` so that the output stays a lazy DataFrame.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurewright.functions.columns import col_of, is_floating, is_missing, is_numeric, is_text, present, type_name


def _fields(df: DataFrame, cols: Sequence[str] | None) -> list[T.StructField]:
    if cols is None:
        return list(df.schema.fields)
    by_name = {f.name: f for f in df.schema.fields}
    missing = [c for c in cols if c not in by_name]
    if missing:
        raise ValueError(f"not a column of the table: {', '.join(missing)}")
    return [by_name[c] for c in cols]


def _slot(i: int, what: str) -> str:
    return f"_{what}_{i}"


def _rows_per_column(one_row: DataFrame, names: Sequence[str], parts: dict[str, T.DataType]) -> DataFrame:
    """Turn the one-row result of a wide aggregate into one row per column.

    ``one_row`` holds a slot ``_<part>_<i>`` for each part and column index; the output has
    ``column_name`` and one column per part, in the order given.
    """
    structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            *[F.col(_slot(i, part)).cast(dtype).alias(part) for part, dtype in parts.items()],
        )
        for i, name in enumerate(names)
    ]
    return one_row.select(F.inline(F.array(*structs)))


def null_fraction(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """``(column_name, null_fraction)``: missing rows (NULL, or NaN in floats) over all rows."""
    fields = _fields(df, cols)
    aggs = [F.avg(is_missing(f.name, f.dataType).cast("double")).alias(_slot(i, "null_fraction"))
            for i, f in enumerate(fields)]
    return _rows_per_column(df.agg(*aggs), [f.name for f in fields], {"null_fraction": T.DoubleType()})


def _comparable_text(f: T.StructField) -> Column:
    """The present value as text that is equal exactly when the values are equal.

    NaN becomes NULL and -0.0 becomes 0.0 (they compare equal); every other double prints as a
    round-trip-exact string, so distinct values stay distinct.
    """
    x = present(f.name, f.dataType)
    if is_floating(f.dataType):
        x = F.when(x == 0, F.lit(0.0)).otherwise(x)
    return x.cast("string")


def distinct_counts(df: DataFrame, fields: Sequence[T.StructField]) -> DataFrame:
    """``(column_name, distinct_count)`` for the given fields, exact.

    All columns are melted into ``(column, value)`` pairs and counted with one partial
    aggregation per pair: a single shuffle of distinct pairs, instead of the per-column ``Expand``
    that several ``count(DISTINCT ...)`` calls plan (one copy of every row per column).
    """
    pairs = [F.struct(F.lit(f.name).alias("column_name"), _comparable_text(f).alias("v")) for f in fields]
    levels = df.select(F.inline(F.array(*pairs))).where(F.col("v").isNotNull()).distinct()
    counted = levels.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count"))
    names = df.sparkSession.createDataFrame([(f.name, i) for i, f in enumerate(fields)], "column_name string, _pos int")
    # Columns with no present value have no pairs; the name list (one row per column) adds them.
    return (names.join(counted, "column_name", "left")
            .select("column_name", F.coalesce(F.col("distinct_count"), F.lit(0)).cast("long").alias("distinct_count"), "_pos"))


def cardinality(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """``(column_name, distinct_count)``: exact distinct present values, text compared exactly.

    Exact, because the result decides which columns become features.
    """
    fields = _fields(df, cols)
    return distinct_counts(df, fields).orderBy("_pos").drop("_pos")


def _variance(name: str, dtype: T.DataType) -> Column:
    """Population variance of present values; exactly 0 when all present values are equal.

    ``var_pop`` of a repeated 0.1 comes out as about 1e-35 rather than 0, so a column whose
    minimum equals its maximum is given 0 outright.
    """
    x = present(name, dtype).cast("double")
    return F.when(F.max(x) == F.min(x), F.lit(0.0)).otherwise(F.var_pop(x))


def column_variance(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """``(column_name, variance)``: population variance ignoring missing values."""
    fields = _fields(df, cols)
    fields = [f for f in fields if is_numeric(f.dataType)]
    aggs = [_variance(f.name, f.dataType).alias(_slot(i, "variance")) for i, f in enumerate(fields)]
    if not aggs:
        raise ValueError("no numeric column to take a variance of")
    return _rows_per_column(df.agg(*aggs), [f.name for f in fields], {"variance": T.DoubleType()})


def column_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per column: type, rows, missing, exact distinct count and a numeric summary.

    ``min_value``, ``max_value``, ``mean`` and ``variance`` are over present values and are null
    for non-numeric columns or when nothing is present. One global aggregation computes the
    counts and moments; one melted aggregation computes the distinct counts.
    """
    fields = _fields(df, cols)
    aggs: list[Column] = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        p = present(f.name, f.dataType)
        aggs.append(F.sum(is_missing(f.name, f.dataType).cast("long")).alias(_slot(i, "missing")))
        if is_numeric(f.dataType):
            x = p.cast("double")
            aggs += [
                F.min(x).alias(_slot(i, "min_value")),
                F.max(x).alias(_slot(i, "max_value")),
                F.avg(x).alias(_slot(i, "mean")),
                _variance(f.name, f.dataType).alias(_slot(i, "variance")),
            ]
    one = df.agg(*aggs)
    structs = []
    for i, f in enumerate(fields):
        num = is_numeric(f.dataType)
        structs.append(F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(type_name(f.dataType)).alias("data_type"),
            F.col("_rows").cast("long").alias("rows"),
            F.col(_slot(i, "missing")).cast("long").alias("missing"),
            *[(F.col(_slot(i, part)) if num else F.lit(None)).cast("double").alias(part)
              for part in ("min_value", "max_value", "mean", "variance")],
        ))
    moments = one.select(F.inline(F.array(*structs)))
    counts = distinct_counts(df, fields)
    return (moments.join(counts, "column_name").orderBy("_pos")
            .select("column_name", "data_type", "rows", "missing", "distinct_count",
                    "min_value", "max_value", "mean", "variance"))


def approx_cardinality(df: DataFrame, cols: Sequence[str] | None = None, lg_config_k: int = 14,
                       exact_below: int = 10) -> DataFrame:
    """``(column_name, approx_distinct)`` from HyperLogLog sketches, one pass for all columns.

    Uses the DataSketches HLL aggregate (``hll_sketch_agg``): its buffer is one compact object
    per column, where Spark's older HLL++ keeps thousands of register words per column in the
    row buffer and slows code generation down. ``lg_config_k = 14`` gives about 0.8% relative
    standard error. Columns whose estimate is below ``4 * exact_below`` are recounted exactly in a
    second, cheap pass (few distinct values make tiny partial aggregates), so small counts are
    exact. Not meant for decisions that change the output schema.
    """
    fields = _fields(df, cols)
    aggs = [F.hll_sketch_estimate(F.hll_sketch_agg(_comparable_text(f), lg_config_k)).alias(_slot(i, "approx"))
            for i, f in enumerate(fields)]
    first = df.agg(*aggs).first()
    estimates = {f.name: int(first[_slot(i, "approx")] or 0) for i, f in enumerate(fields)}
    small = [f for f in fields if estimates[f.name] < 4 * exact_below]
    if small:
        for row in distinct_counts(df, small).collect():
            estimates[row["column_name"]] = int(row["distinct_count"])
    rows = [(f.name, estimates[f.name]) for f in fields]
    return df.sparkSession.createDataFrame(rows, "column_name string, approx_distinct bigint")


def approx_quantiles(df: DataFrame, cols: Sequence[str] | None = None,
                     probabilities: Sequence[float] = (0.25, 0.5, 0.75),
                     accuracy: int = 10000) -> DataFrame:
    """``(column_name, p, value)`` from ``percentile_approx`` over present values.

    With ``accuracy = 10000`` the rank error is at most 0.01% of the count; every returned value
    is one of the column's present values. Null when nothing is present.
    """
    fields = [f for f in _fields(df, cols) if is_numeric(f.dataType)]
    probs = [float(p) for p in probabilities]
    aggs = [F.percentile_approx(present(f.name, f.dataType).cast("double"), probs, accuracy)
            .alias(_slot(i, "q")) for i, f in enumerate(fields)]
    one = df.agg(*aggs)
    structs = [
        F.struct(F.lit(f.name).alias("column_name"), F.lit(p).alias("p"),
                 F.col(_slot(i, "q"))[j].cast("double").alias("value"))
        for i, f in enumerate(fields) for j, p in enumerate(probs)
    ]
    return one.select(F.inline(F.array(*structs)))


def level_counts(df: DataFrame, cols: Sequence[str] | None = None, include_null: bool = True,
                 by: Sequence[str] = ()) -> DataFrame:
    """``(*by, column_name, level, rows)``: rows per distinct value of each text column.

    The census behind modes, cardinalities and encodings. Map-side partial aggregation sends at
    most one row per (column, value) and partition through the shuffle, so a hot value costs no
    more than a rare one.
    """
    if cols is None:
        cols = [f.name for f in df.schema.fields if is_text(f.dataType)]
    cols = list(cols)
    if not cols:
        raise ValueError("no text column to count levels of")
    pairs = [F.struct(F.lit(c).alias("column_name"), col_of(c).cast("string").alias("level")) for c in cols]
    melted = df.select(*[col_of(b) for b in by], F.inline(F.array(*pairs)))
    if not include_null:
        melted = melted.where(F.col("level").isNotNull())
    return melted.groupBy(*by, "column_name", "level").agg(F.count(F.lit(1)).alias("rows"))


def _bucket_of(buckets: int) -> Column:
    """Bucket of ``x`` in its bracket ``[lo, hi]``: ``lo`` is 0, ``hi`` is ``buckets - 1``, the
    rest equal-width in between (halved first so the width of the full double range cannot
    overflow); an infinite bracket end puts every inner value in bucket 1."""
    x, lo, hi = F.col("x"), F.col("lo"), F.col("hi")
    inner = F.floor((x / 2 - lo / 2) / (hi / 2 - lo / 2) * F.lit(buckets - 2)) + 1
    inner = F.when(F.col("finite"), F.least(F.greatest(inner, F.lit(1)), F.lit(buckets - 2))).otherwise(F.lit(1))
    return F.when(x == lo, F.lit(0)).when(x == hi, F.lit(buckets - 1)).otherwise(inner).cast("int")


def exact_medians(df: DataFrame, cols: Sequence[str], buckets: int = 4096) -> dict[str, float | None]:
    """Exact median of the present values of each numeric column (mean of the two middle values
    when the count is even); ``None`` for a column with no present value.

    Spark's exact ``median`` keeps every distinct value of a column in one map and merges the maps
    of all partitions in one task. Here the rank is found by histogram refinement instead: each
    round is one aggregation that counts the rows of every column's current bracket per
    (column, bucket), with partial aggregation, and brings at most ``buckets`` rows per wanted
    rank to the driver. The bucket holding the rank, narrowed to its own smallest and largest
    value, is the next bracket. A bracket strictly shrinks every round, so the search ends; real
    columns need two or three rounds, and a value repeated in a large share of the rows fills its
    bucket alone and ends the search at once.
    """
    by_name = {f.name: f for f in df.schema.fields}
    xs = {c: present(c, by_name[c].dataType).cast("double") for c in cols}
    first = df.agg(*[a for i, c in enumerate(cols) for a in (
        F.count(xs[c]).alias(f"_n{i}"), F.min(xs[c]).alias(f"_lo{i}"), F.max(xs[c]).alias(f"_hi{i}"))]).first()
    # One search per (column, rank): [lo, hi, rows below lo, rank, value once found].
    searches: dict[tuple[str, int], list] = {}
    counts = {}
    for i, c in enumerate(cols):
        n = first[f"_n{i}"]
        counts[c] = n
        if n:
            for rank in sorted({(n - 1) // 2, n // 2}):
                lo, hi = first[f"_lo{i}"], first[f"_hi{i}"]
                searches[(c, rank)] = [lo, hi, 0, rank, lo if lo == hi else None]
    while True:
        open_ = [(k, s) for k, s in searches.items() if s[4] is None]
        if not open_:
            break
        # The two middle ranks of a column usually share a bracket: histogram each bracket once.
        ids: dict[tuple, int] = {}
        for (c, _), (lo, hi, _, _, _) in open_:
            ids.setdefault((c, lo, hi), len(ids))
        # One row per bracket: bounded by twice the number of columns.
        brackets = df.sparkSession.createDataFrame(
            [(j, float(lo), float(hi), math.isfinite(lo) and math.isfinite(hi)) for (_, lo, hi), j in ids.items()],
            "s int, lo double, hi double, finite boolean")
        values = df.select(F.inline(F.array(*[F.struct(F.lit(j).alias("s"), xs[c].alias("x"))
                                              for (c, _, _), j in ids.items()])))
        hist = (values.join(F.broadcast(brackets), "s").where(F.col("x").between(F.col("lo"), F.col("hi")))
                .groupBy("s", _bucket_of(buckets).alias("b"))
                .agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi"))
                .collect())
        per_bracket: dict[int, list] = {}
        for row in hist:
            per_bracket.setdefault(row["s"], []).append(row)
        for key, s in open_:
            j = ids[(key[0], s[0], s[1])]
            below, rank = s[2], s[3]
            for row in sorted(per_bracket.get(j, []), key=lambda r: r["b"]):
                if below + row["n"] > rank:
                    s[0], s[1], s[2] = row["lo"], row["hi"], below
                    if row["lo"] == row["hi"]:
                        s[4] = row["lo"]
                    break
                below += row["n"]
            else:
                raise RuntimeError(f"rank {rank} of {key[0]} not found; did the table change during the search?")
    out: dict[str, float | None] = {}
    for c in cols:
        n = counts[c]
        if not n:
            out[c] = None
            continue
        a, b = searches[(c, (n - 1) // 2)][4], searches[(c, n // 2)][4]
        out[c] = a if a == b else (a + b) / 2
    return out
