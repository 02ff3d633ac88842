"""Checks to run before preparing features: keys, duplicates, target values, schemas, levels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurewright.functions.columns import col_of, is_floating, is_text, natural_log, type_name


def key_integrity(tables: dict[str, DataFrame], key: str) -> DataFrame:
    """Per table: rows, null keys, repeated keys and keys shared with any other table.

    One shuffle of the key columns of all tables together; a key repeated in a third of all rows
    is partially aggregated before the shuffle, so it costs no more than a rare one.
    """
    names = list(tables)
    tagged = None
    for i, name in enumerate(names):
        t = tables[name].select(col_of(key).alias("_k"), F.lit(i).alias("_t"))
        tagged = t if tagged is None else tagged.unionByName(t)
    per_key = tagged.groupBy("_k").agg(*[F.sum((F.col("_t") == i).cast("long")).alias(f"_n{i}")
                                         for i in range(len(names))])
    aggs = []
    for i in range(len(names)):
        n = F.col(f"_n{i}")
        others = [F.col(f"_n{j}") > 0 for j in range(len(names)) if j != i]
        shared = F.lit(False)
        for o in others:
            shared = shared | o
        valid = F.col("_k").isNotNull()
        aggs += [
            F.sum(n).alias(f"rows{i}"),
            F.sum(F.when(~valid, n).otherwise(0)).alias(f"null{i}"),
            F.sum((valid & (n > 1)).cast("long")).alias(f"dup{i}"),
            F.sum((valid & (n > 0) & shared).cast("long")).alias(f"shared{i}"),
        ]
    one = per_key.agg(*aggs)
    structs = [F.struct(F.lit(name).alias("table_name"),
                        F.coalesce(F.col(f"rows{i}"), F.lit(0)).cast("long").alias("rows"),
                        F.coalesce(F.col(f"null{i}"), F.lit(0)).cast("long").alias("null_ids"),
                        F.coalesce(F.col(f"dup{i}"), F.lit(0)).cast("long").alias("duplicate_ids"),
                        F.coalesce(F.col(f"shared{i}"), F.lit(0)).cast("long").alias("shared_ids"))
               for i, name in enumerate(names)]
    return one.select(F.inline(F.array(*structs)))


def _normalised(f: T.StructField) -> Column:
    """The value as compared for equality: -0.0 is 0.0 (NaN already equals NaN in Spark)."""
    c = col_of(f.name)
    if is_floating(f.dataType):
        return F.when(c == 0, F.lit(0.0).cast(f.dataType)).otherwise(c).alias(f.name)
    return c


def duplicate_rows(df: DataFrame, key: str) -> DataFrame:
    """``(key, group_id, group_size)`` for rows equal in every column but the key.

    NULL equals NULL and NaN equals NaN. A 64-bit hash of the other columns finds candidate
    groups first (a shuffle of 8 bytes per row, partially aggregated), so only rows that share a
    hash take part in the exact grouping and the join back. ``group_id`` is the group's smallest
    key.
    """
    fields = [f for f in df.schema.fields if f.name != key]
    norm = df.select(col_of(key), *[_normalised(f) for f in fields])
    norm = norm.withColumn("_h", F.xxhash64(*[col_of(f.name) for f in fields]))
    hot = norm.groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_h")
    cand = norm.join(hot, "_h", "left_semi")
    groups = (cand.groupBy("_h", *[col_of(f.name) for f in fields])
              .agg(F.min(col_of(key)).alias("group_id"), F.count(F.lit(1)).alias("group_size"))
              .where(F.col("group_size") > 1))
    g = groups.alias("g")
    c = cand.alias("c")
    cond = [F.col("c._h") == F.col("g._h")]
    cond += [F.col(f"c.`{f.name}`").eqNullSafe(F.col(f"g.`{f.name}`")) for f in fields]
    return c.join(g, cond, "inner").select(F.col(f"c.`{key}`").alias(key),
                                           F.col("group_id").cast("long"), F.col("group_size").cast("long"))


def target_quarantine(df: DataFrame, key: str, target: str) -> DataFrame:
    """``(key, target, reason)`` for rows the log-and-filter step would remove.

    Reasons: ``null``, ``nan`` and ``negative``. A zero target logs to ``-Infinity`` and stays.
    """
    t = col_of(target)
    reason = (F.when(t.isNull(), F.lit("null")).when(F.isnan(t), F.lit("nan"))
              .when(t < 0, F.lit("negative")))
    return (df.select(col_of(key), t.cast("double").alias(target), reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def log_target_summary(df: DataFrame, target: str) -> DataFrame:
    """One row on the logged target: labelled rows, zero prices, and moments of the finite logs."""
    y = natural_log(col_of(target))
    labelled = y.isNotNull() & ~F.isnan(y)
    finite = labelled & (y != F.lit(float("-inf")))
    fy = F.when(finite, y)
    return df.agg(
        F.sum(labelled.cast("long")).alias("labelled"),
        F.sum((labelled & (y == F.lit(float("-inf")))).cast("long")).alias("minus_infinity"),
        F.sum(finite.cast("long")).alias("finite_rows"),
        F.avg(fy).alias("mean_log"), F.min(fy).alias("min_log"), F.max(fy).alias("max_log"),
        F.var_pop(fy).alias("variance_log"),
    ).select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("labelled", "minus_infinity", "finite_rows")],
             "mean_log", "min_log", "max_log", "variance_log")


def schema_check(labelled: DataFrame, scoring: DataFrame, target: str) -> DataFrame:
    """One row per column name of either table: both types and a status.

    Status: ``same``, ``target`` (the target, absent from scoring), ``missing_in_scoring``,
    ``extra_in_scoring`` or ``type_differs``. Decided from the schemas alone.
    """
    a = {f.name: f.dataType for f in labelled.schema.fields}
    b = {f.name: f.dataType for f in scoring.schema.fields}
    rows = []
    for name in list(a) + [n for n in b if n not in a]:
        ta, tb = a.get(name), b.get(name)
        if ta is not None and tb is not None:
            status = "same" if ta == tb else "type_differs"
        elif tb is None:
            status = "target" if name == target else "missing_in_scoring"
        else:
            status = "extra_in_scoring"
        rows.append((name, type_name(ta) if ta else None, type_name(tb) if tb else None, status))
    return labelled.sparkSession.createDataFrame(
        rows, "column_name string, labelled_type string, scoring_type string, status string")


def unseen_levels(labelled: DataFrame, scoring: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """``(column_name, level, rows)``: scoring text values never seen in the labelled table.

    Both sides are reduced to distinct (column, value) pairs by partial aggregation before the
    anti-join, so the join moves distinct levels, not rows.
    """
    skip = set(exclude)
    a = {f.name for f in labelled.schema.fields if is_text(f.dataType)}
    cols = [f.name for f in scoring.schema.fields if is_text(f.dataType) and f.name in a and f.name not in skip]
    if not cols:
        return labelled.sparkSession.createDataFrame([], "column_name string, level string, rows bigint")

    def melt(df: DataFrame) -> DataFrame:
        pairs = [F.struct(F.lit(c).alias("column_name"), col_of(c).alias("level")) for c in cols]
        return df.select(F.inline(F.array(*pairs))).where(F.col("level").isNotNull())

    seen = melt(labelled).distinct()
    counted = melt(scoring).groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("rows"))
    return counted.join(seen, ["column_name", "level"], "left_anti")
