"""The nearest rows of another table by one number, within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_rows(queries: DataFrame, rows: DataFrame, group: Sequence[str], number: str, key: str, row_key: str,
                 carry: Sequence[str] = (), k: int = 5) -> DataFrame:
    """For every query the ``k`` rows of its group that are closest in ``number``, ties by smaller ``row_key``.

    Returns ``key``, ``rank`` from 1, ``row_key``, the ``carry`` columns of the row, and ``difference``. A null in a
    group column or in ``number`` matches nothing; ``row_key`` must differ from ``key``.

    Rows with the same number are equally far from any query, so only the first ``k`` of each number can be
    wanted. Those lists are sorted by number, and each one is given its ``k`` neighbours on either side; a query
    then looks at the list just below it. No pairs of a group are formed: what one task sorts are the
    distinct numbers of a group, not its rows.
    """
    at = [*group, number]
    rows = rows.dropna(subset=at).select(*at, row_key, *carry)
    queries = queries.dropna(subset=at).select(*at, key)
    first = (rows.withColumn("_n", F.row_number().over(Window.partitionBy(*at).orderBy(row_key))).where(F.col("_n") <= k)
             .groupBy(*at).agg(F.collect_list(F.struct(row_key, F.col(number).alias("_number"), *carry)).alias("_rows")))
    around = F.collect_list("_rows").over(Window.partitionBy(*group).orderBy(number).rowsBetween(1 - k, k))
    lists = first.select(*at, F.flatten(around).alias("_near"))
    asked = queries.select(*at).distinct().withColumn("_near", F.lit(None).cast(lists.schema["_near"].dataType))
    both = lists.withColumn("_asked", F.lit(False)).unionByName(asked.withColumn("_asked", F.lit(True)))
    below = F.last("_near", ignorenulls=True).over(
        Window.partitionBy(*group).orderBy(number, "_asked").rowsBetween(Window.unboundedPreceding, 0))
    lowest = F.min_by("_near", F.when(~F.col("_asked"), F.col(number))).over(Window.partitionBy(*group))
    near = F.transform(F.coalesce("_below", "_lowest"), lambda r: F.struct(
        F.abs(r["_number"] - F.col(number)).alias("difference"), r[row_key].alias(row_key), *[r[c].alias(c) for c in carry]))
    found = (both.withColumn("_below", below).withColumn("_lowest", lowest).where("_asked")
             .select(*at, F.slice(F.array_sort(near), 1, k).alias("_best")).where(F.col("_best").isNotNull()))
    return (queries.join(found, at).select(key, F.posexplode("_best").alias("_at", "_row"))
            .select(key, (F.col("_at") + 1).alias("rank"), F.col("_row")[row_key].alias(row_key),
                    *[F.col("_row")[c].alias(c) for c in carry], F.col("_row")["difference"].alias("difference")))
