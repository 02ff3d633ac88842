"""Text columns with many values as numbers: the mean target of the rows that hold the same text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurewright.functions.columns import col_of
from featurewright.functions.naming import unique_names


class TargetMeans:
    """Means of ``target`` per text, over all rows and over the rows outside of each fold.

    A training row takes the mean without its own fold, so its target is no part of its feature. Missing is a value of its own, and a text that none
    of the rows holds gets the mean of all of them. The means are a table with one row per column and text, joined to the rows;
    each is summed directly, not by taking a fold off the total.
    """

    def __init__(self, rows: DataFrame, columns: Sequence[str], target: Column, fold: Column, folds: int):
        self.columns = list(columns)
        rows = rows.select(target.alias("y"), fold.alias("fold"), *[col_of(c).alias(f"c{i}") for i, c in enumerate(self.columns)])
        means = F.array(F.avg("y"), *[F.avg(F.when(F.col("fold") != k, F.col("y"))) for k in range(folds)])
        self.overall = rows.agg(means).first()[0]
        pairs = [F.struct(F.lit(i).alias("column"), F.col(f"c{i}").alias("text")) for i in range(len(self.columns))]
        self.means = rows.select("y", "fold", F.inline(F.array(*pairs))).groupBy("column", "text").agg(means.alias("means")) if pairs else None

    def names(self, taken: Sequence[str]) -> list[str]:
        """Names for the new features that none of ``taken`` has."""
        return unique_names([f"{c}_mean_target" for c in self.columns], taken)

    def transform(self, df: DataFrame, names: Sequence[str], fold: Column | None = None) -> DataFrame:
        """Add the feature of each column under ``names``; with ``fold`` the rows of that fold are left out of its means."""
        place = F.lit(0) if fold is None else fold + 1
        overall = F.array(*map(F.lit, self.overall)).cast("array<double>")
        df = df.withColumn("_place", place)
        for i, (column, name) in enumerate(zip(self.columns, names)):
            own = self.means.where(F.col("column") == i).select(F.col("text").alias("_text"), F.col("means").alias("_means"))
            df = df.join(own, col_of(column).eqNullSafe(F.col("_text")), "left").withColumn(
                name, F.coalesce(F.get("_means", F.col("_place")), F.get(overall, F.col("_place")))).drop("_text", "_means")
        return df.drop("_place")
