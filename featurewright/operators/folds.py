"""Exact stratified k-fold assignment without gathering a stratum in one task.

Rows are put in strata (for a regression target: quantile bins of the target), then dealt
round-robin to folds inside each stratum in the order of a seeded hash of the key, so every
stratum's fold sizes differ by at most one.

The rank of a row inside its stratum is ``offset of its hash bucket + row number within the
bucket``: rows are counted per (stratum, hash-prefix bucket) in one small aggregation, offsets are
running totals on the driver (strata times buckets numbers), and the row number is a window over
one (stratum, bucket) pair, whose size is the stratum size divided by the bucket count. The
bucket count grows with the data (up to 65,536 per stratum), so window partitions stay small.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurewright.functions.columns import col_of


def quantile_strata(df: DataFrame, target: str, bins: int = 10, accuracy: int = 10000) -> Column:
    """A stratum number per row from approximate quantile edges of ``target``."""
    probs = [i / bins for i in range(1, bins)]
    edges = df.stat.approxQuantile(target, probs, 1.0 / accuracy)
    edges = sorted(set(edges))
    y = col_of(target)
    out = F.lit(len(edges))
    for i in reversed(range(len(edges))):
        out = F.when(y <= F.lit(edges[i]), F.lit(i)).otherwise(out)
    return out


def stratified_folds(df: DataFrame, key: str, stratum: Column, k: int = 5, seed: int = 2019,
                     rows_per_window: int = 200_000) -> DataFrame:
    """``df`` with an added ``fold`` column (0 to k-1), balanced within every stratum."""
    h = F.md5(F.concat(F.lit(f"{seed}:fold:"), col_of(key).cast("string")))
    base = df.withColumn("_stratum", stratum).withColumn("_h", h)
    n = base.count()
    # About ``rows_per_window`` rows per bucket, capped at 16**4 buckets so the offsets table
    # (strata times buckets rows, broadcast below) stays small.
    digits = min(4, max(1, math.ceil(math.log(max(n / rows_per_window, 1.0), 16))))
    base = base.withColumn("_bucket", F.substring("_h", 1, digits))
    counts = base.groupBy("_stratum", "_bucket").agg(F.count(F.lit(1)).alias("_n")).collect()
    offsets: dict[tuple, int] = {}
    running: dict[object, int] = {}
    for row in sorted(counts, key=lambda r: (r["_stratum"], r["_bucket"])):
        offsets[(row["_stratum"], row["_bucket"])] = running.get(row["_stratum"], 0)
        running[row["_stratum"]] = running.get(row["_stratum"], 0) + row["_n"]
    spark = df.sparkSession
    off = spark.createDataFrame([(s, b, o) for (s, b), o in offsets.items()], "_stratum int, _bucket string, _offset long")
    w = Window.partitionBy("_stratum", "_bucket").orderBy("_h", col_of(key))
    # ``off`` has one row per (stratum, bucket): bounded by strata times 16**digits.
    ranked = base.join(F.broadcast(off), ["_stratum", "_bucket"]).withColumn("_rn", F.row_number().over(w))
    fold = F.pmod(F.col("_offset") + F.col("_rn") - 1, F.lit(k)).cast("int")
    return ranked.withColumn("fold", fold).drop("_stratum", "_h", "_bucket", "_offset", "_rn")
