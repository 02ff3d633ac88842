"""Text files of a folder as numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurewright.workspace import run_folder, write_table


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``(file_name, line_no, line)`` of every file in ``folder`` and below it; names are relative to the folder.

    Spark may read a large file in several blocks, so a line's number is its place in its block plus the lines of the blocks before
    it. The lines are written to a table first, because both must come from the same reading. Lines end with a line feed; a carriage return before it is
    removed, and so is a byte order mark.
    """
    base = spark._jvm.org.apache.hadoop.fs.Path(folder).toUri().getPath().rstrip("/") + "/"
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    lines = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(folder)
             .select(F.substring(path, F.locate(base, path) + len(base), F.length(path)).alias("file_name"),
                     F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("place"),
                     F.regexp_replace("value", "\r$|^\ufeff", "").alias("line")))
    lines = write_table(lines, run_folder(spark, "text_lines"))
    blocks = lines.groupBy("file_name", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file_name", "block", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return lines.join(blocks, ["file_name", "block"]).select("file_name", (F.col("place") + F.col("shift")).alias("line_no"), "line")
