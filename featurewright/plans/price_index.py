"""How prices moved from month to month for homes of equal features."""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurewright.functions.columns import col_of
from featurewright.plans.homes import fit_homes
from featurewright.workspace import run_folder, write_table

MONTH = ["year_sold", "month_sold"]


def least_squares(correlation: np.ndarray, wanted: int, tolerance: float = 1e-8) -> np.ndarray:
    """Standardised effects of the first ``wanted`` columns on the last one, NaN where several fits are equally good and disagree.

    ``correlation`` is the matrix of all columns. Directions in which the columns don't vary leave an effect open
    only if it has a part in them, so redundant columns do no harm.
    """
    inputs, target = correlation[:-1, :-1], correlation[:-1, -1]
    size, direction = np.linalg.eigh(inputs)
    free = size <= tolerance * max(1.0, size[-1])
    effects = direction[:, ~free] @ ((direction[:, ~free].T @ target) / size[~free])
    open_ = np.abs(direction[:wanted, free]).max(axis=1, initial=0) > np.sqrt(tolerance)
    return np.where(open_, np.nan, effects[:wanted])


def price_index(rows: DataFrame, month: list[str], features: list[str], target: str) -> list[tuple]:
    """``(*month, rows, index)`` per month: e to its effect on ``target`` against the earliest one, with the features held equal.

    One pass gives the correlations of features, months and target; only that matrix, of features and months squared, reaches the driver.
    """
    months = rows.groupBy(*map(col_of, month)).agg(F.count(F.lit(1)).alias("_rows")).orderBy(*map(col_of, month)).collect()
    if len(months) < 2:
        return [(*m, 1.0) for m in months]
    dummies = [F.when((col_of(month[0]) == m[0]) & (col_of(month[1]) == m[1]), 1.0).otherwise(0.0).alias(f"_m{i}")
               for i, m in enumerate(months[1:])]
    wide = rows.select(*dummies, *[col_of(c).alias(f"_x{i}") for i, c in enumerate(features)], col_of(target).alias("_y"))
    deviation = wide.agg(*[F.stddev_pop(c).alias(c) for c in wide.columns]).first()
    # A constant column has no effect and no correlation.
    used = [c for c in wide.columns if deviation[c] > 0 or c == "_y"]
    vectors = VectorAssembler(inputCols=used, outputCol="v").transform(wide)
    matrix = np.nan_to_num(Correlation.corr(vectors, "v").first()[0].toArray())
    effects = least_squares(matrix, len(dummies)) * deviation["_y"] / np.array([deviation[f"_m{i}"] for i in range(len(dummies))])
    return [(*months[0], 1.0), *((*m, None if np.isnan(e) else float(np.exp(e))) for m, e in zip(months[1:], effects))]


def monthly_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(year_sold, month_sold, sales, price_index)`` of every month with a sale at a positive price; the earliest has index 1."""
    flow, lab, _, fit = fit_homes(spark, tables_dir, count_levels=False)
    sold = lab.where((F.abs(col_of(flow.target)) < float("inf")) & F.col(MONTH[0]).isNotNull() & F.col(MONTH[1]).isNotNull())
    features = [c for c in fit.kept if c not in MONTH]
    months = {c: f"_{c}" for c in MONTH}
    wide = fit.transform(sold.select("*", *[F.col(c).alias(n) for c, n in months.items()]), keep=list(months.values()))
    wide = write_table(wide, f"{run_folder(spark, 'monthly_price_index')}/sales")
    return spark.createDataFrame(price_index(wide, list(months.values()), features, flow.target),
                                 "year_sold bigint, month_sold bigint, sales bigint, price_index double")
