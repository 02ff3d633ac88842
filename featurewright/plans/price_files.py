"""From CSV files to a CSV file: load the exports of two folders, learn prices from one and price the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurewright.functions.columns import type_name
from featurewright.plans.exports import load_exports
from featurewright.plans.model import train_on_table, write_submission
from featurewright.sources.text_files import read_lines
from featurewright.workspace import run_folder, write_table


def price_files(spark: SparkSession, labelled: str, unpriced: str) -> DataFrame:
    """Price every home in the CSV files of the folder ``unpriced``, with a model of the sales in the folder ``labelled``.

    Both folders are loaded by path. Malformed lines don't stop the load: they go to a table ``quarantine`` of each folder with their file name,
    line number and reason. A record that occurs several times counts once. Types are inferred from the sales; in the files to price a value that
    does not fit is missing. The feature fit, the model, all tables and the submission, one CSV file, lie in a new folder below the checkpoint
    folder. Returns ``(role, id, sale_price)`` for the homes to price (``unpriced``) and for the sales held out from training (``holdout``).
    """
    out = run_folder(spark, "price_files")
    load_exports(read_lines(spark, labelled), "", f"{out}/labelled")
    sold = spark.read.parquet(f"{out}/labelled/table")
    trained = train_on_table(sold, out)
    load_exports(read_lines(spark, unpriced), "", f"{out}/unpriced", {f.name: type_name(f.dataType) for f in sold.schema.fields})
    wide = trained.fit.transform(spark.read.parquet(f"{out}/unpriced/table"), with_target=False)
    priced = write_table(trained.prices(wide), f"{out}/predictions")
    write_submission(priced, f"{out}/submission")
    return priced.select(F.lit("unpriced").alias("role"), "*").unionByName(
        trained.prices(trained.holdout).select(F.lit("holdout").alias("role"), "*"))
