"""Sold homes that are like a home to price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurewright.operators.nearest import nearest_rows
from featurewright.sources.tables import homes, homes_to_price


def comparable_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every home to price the five sales closest in living area, of the same neighborhood and quality.

    Case and outer blanks of a neighborhood don't matter. Only finite prices above 0 count as sales.
    """
    alike = F.lower(F.trim("neighborhood")).alias("place"), "overall_quality", "living_area_sqft"
    price = F.col("sale_price")
    sold = homes(spark, tables_dir).where((price > 0) & (price < float("inf")))
    found = nearest_rows(homes_to_price(spark, tables_dir).select("id", *alike),
                         sold.select(F.col("id").alias("sold_id"), "sale_price", *alike),
                         ["place", "overall_quality"], "living_area_sqft", "id", "sold_id", ["sale_price"])
    return found.withColumnRenamed("difference", "area_difference")
