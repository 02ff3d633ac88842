"""How far the values of later rows have moved from those of a base table, column by column.

Both sides are given as counts per value (:func:`value_counts`), which add up over batches. Drift runs from 0 (the same
distribution) to 1 (no value in common). For numbers it is the largest distance between the two cumulative shares, for
text half the sum of the differences between the shares of each value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurewright.functions.columns import is_numeric, present
from featurewright.workspace import run_folder, write_table

VALUE = ["column_name", "number", "text"]


def value_counts(rows: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """``rows`` per value of each column: numbers in ``number``, other values in ``text``, both null where missing (null or NaN)."""

    def value(field: T.StructField):
        number = is_numeric(field.dataType)
        own = present(field.name, field.dataType)
        return F.struct(F.lit(field.name).alias("column_name"),
                        (own if number else F.lit(None)).cast("double").alias("number"),
                        (F.lit(None) if number else own).cast("string").alias("text"))

    values = F.inline(F.array(*[value(rows.schema[c]) for c in columns]))
    return rows.select(*by, values).groupBy(*by, *VALUE).agg(F.count(F.lit(1)).alias("rows"))


def add_counts(counts: DataFrame) -> DataFrame:
    """One row per value, from counts of several batches."""
    return counts.groupBy(*[c for c in counts.columns if c != "rows"]).agg(F.sum("rows").alias("rows"))


def running_totals(counts: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Adds ``up_to``, the rows of the group with the same or a smaller ``number``.

    Rows are dealt into ranges of numbers and written, and each range is summed up on its own and then raised by what
    lies below it, so a column with very many values is spread over many tasks.
    """
    ranges = counts.repartitionByRange(*groups, "number").withColumn("_range", F.spark_partition_id())
    ranges = write_table(ranges, run_folder(counts.sparkSession, "running_totals"))
    below = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy(*groups, "_range").agg(F.sum("rows").alias("_rows")).select(
        *groups, "_range", F.coalesce(F.sum("_rows").over(below), F.lit(0)).alias("_below"))
    within = Window.partitionBy(*groups, "_range").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    return (ranges.withColumn("_within", F.sum("rows").over(within)).join(starts, [*groups, "_range"])
            .withColumn("up_to", F.col("_below") + F.col("_within")).drop("_range", "_within", "_below"))


def _sizes(counts: DataFrame, groups: Sequence[str], prefix: str) -> DataFrame:
    """All rows, and those with a value, of each group."""
    has_value = F.col("number").isNotNull() | F.col("text").isNotNull()
    return counts.groupBy(*groups).agg(F.sum("rows").alias(f"{prefix}rows"),
                                       F.coalesce(F.sum(F.when(has_value, F.col("rows"))), F.lit(0)).alias(f"{prefix}present"))


def drift(counts: DataFrame, base: DataFrame, period: str) -> DataFrame:
    """Per ``period`` and column ``rows``, ``missing_share``, ``base_missing_share`` and ``drift``.

    ``counts`` are the value counts of all periods, ``base`` those of the table to compare with. Drift is null where a period has no
    value, and 1 where only the base has none. Only values of a period are looked up in the base: between two of
    them the cumulative share of the base is farthest from the period's at one of the ends.
    """
    groups = [period, "column_name"]
    sizes = _sizes(counts, groups, "").join(_sizes(base, ["column_name"], "base_"), "column_name")

    texts = counts.where("text is not null").join(
        base.where("text is not null").select("column_name", "text", F.col("rows").alias("base_rows_of_value")), ["column_name", "text"], "left")
    texts = texts.select(*groups, F.col("rows").alias("n"), F.coalesce("base_rows_of_value", F.lit(0)).alias("base_n"))

    numbers = counts.where("number is not null").select(*groups, "number", "rows")
    known = base.where("number is not null").select("column_name", "number", "rows").unionByName(
        numbers.select("column_name", "number", F.lit(0).cast("long").alias("rows")).distinct())
    known = running_totals(add_counts(known), ["column_name"]).select(
        "column_name", "number", F.col("rows").alias("base_n"), F.col("up_to").alias("base_up_to"))
    numbers = running_totals(numbers, groups).withColumnRenamed("rows", "n").join(known, ["column_name", "number"])

    def share(n: str, of: str):
        return F.when(F.col(of) > 0, F.col(n) / F.col(of)).otherwise(F.lit(0.0))

    small = sizes.select(*groups, "present", "base_present")
    common = texts.join(small, groups).groupBy(*groups).agg(
        F.greatest(F.lit(0.0), 1 - F.sum(F.least(share("n", "present"), share("base_n", "base_present")))).alias("drift"))
    apart = (numbers.withColumns({"below": F.col("up_to") - F.col("n"), "base_below": F.col("base_up_to") - F.col("base_n")})
             .join(small, groups).groupBy(*groups).agg(F.max(F.greatest(
                 F.abs(share("up_to", "present") - share("base_up_to", "base_present")),
                 F.abs(share("below", "present") - share("base_below", "base_present")))).alias("drift")))
    return sizes.join(common.unionByName(apart), groups, "left").select(
        *groups, "rows", ((F.col("rows") - F.col("present")) / F.col("rows")).alias("missing_share"),
        ((F.col("base_rows") - F.col("base_present")) / F.col("base_rows")).alias("base_missing_share"), "drift")
