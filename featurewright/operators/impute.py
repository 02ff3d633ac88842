"""Imputers: fill gaps with a fitted per-column value (mean, median, mode) or a constant.

Each strategy is a ``pyspark.ml`` Estimator whose ``fit`` runs one aggregation for all of its
columns and returns a :class:`FillModel`. The model's ``transform`` is a single projection with a
literal per column, so it adds no shuffle and no Python to the plan; other columns pass through
in place. The input is never changed.

``pyspark.ml.feature.Imputer`` is not used: it rejects text, fills the integer column
``[1, 2, NULL]`` with 1 instead of 1.5, and its median is approximate.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurewright.functions.columns import col_of, is_numeric, is_text, present
from featurewright.operators.stats import exact_medians

CONSTANT_TEXT = "missing_value"


class FillModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces missing values (NULL, or NaN in floats) with one value per column.

    ``fills`` maps a column to its value; ``to_double`` lists the columns that become DOUBLE
    (mean and median of integers are fractional).
    """

    fills = Param(Params._dummy(), "fills", "JSON object: column name to fill value",
                  typeConverter=TypeConverters.toString)
    toDouble = Param(Params._dummy(), "toDouble", "columns cast to double before filling",
                     typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, *, fills: str = "{}", toDouble: list[str] | None = None):
        super().__init__()
        self._setDefault(fills="{}", toDouble=[])
        self._set(**self._input_kwargs)

    @classmethod
    def of(cls, fills: dict, to_double: Sequence[str] = ()) -> "FillModel":
        return cls(fills=json.dumps(fills), toDouble=list(to_double))

    def values(self) -> dict:
        return json.loads(self.getOrDefault(self.fills))

    def fill_expression(self, name: str, dtype: T.DataType, value) -> "F.Column":
        to_double = name in set(self.getOrDefault(self.toDouble))
        x = present(name, dtype)
        if to_double:
            return F.coalesce(x.cast("double"), F.lit(float(value)))
        return F.coalesce(x, F.lit(value).cast(dtype))

    def _transform(self, df: DataFrame) -> DataFrame:
        fills = self.values()
        unknown = [c for c in fills if c not in df.columns]
        if unknown:
            raise ValueError(f"not a column of the table: {', '.join(unknown)}")
        types = {f.name: f.dataType for f in df.schema.fields}
        return df.select(*[
            self.fill_expression(c, types[c], fills[c]).alias(c) if c in fills else col_of(c)
            for c in df.columns
        ])


def _chosen(df: DataFrame, cols: Sequence[str] | None) -> list[T.StructField]:
    """The fields to impute; an empty or missing list means all columns."""
    by_name = {f.name: f for f in df.schema.fields}
    if not cols:
        return list(df.schema.fields)
    unknown = [c for c in cols if c not in by_name]
    if unknown:
        raise ValueError(f"not a column of the table: {', '.join(unknown)}")
    return [by_name[c] for c in cols]


def _require_present(values: dict, strategy: str) -> None:
    empty = [c for c, v in values.items() if v is None]
    if empty:
        raise ValueError(f"cannot impute the {strategy} of a column with no present value: {', '.join(empty)}")


class _ColumnsEstimator(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None):
        super().__init__()
        self._setDefault(inputCols=[])
        self._set(**self._input_kwargs)


class MeanImputer(_ColumnsEstimator):
    """Fill numeric gaps with the mean of present values; columns become DOUBLE."""

    def _fit(self, df: DataFrame) -> FillModel:
        fields = _chosen(df, self.getOrDefault(self.inputCols))
        bad = [f.name for f in fields if not is_numeric(f.dataType)]
        if bad:
            raise ValueError(f"the mean needs numeric columns: {', '.join(bad)}")
        row = df.agg(*[F.avg(present(f.name, f.dataType).cast("double")).alias(f"_{i}")
                       for i, f in enumerate(fields)]).first()
        values = {f.name: row[f"_{i}"] for i, f in enumerate(fields)}
        _require_present(values, "mean")
        return FillModel.of(values, [f.name for f in fields])


class MedianImputer(_ColumnsEstimator):
    """Fill numeric gaps with the exact median (the mean of the two middle values if even)."""

    def _fit(self, df: DataFrame) -> FillModel:
        fields = _chosen(df, self.getOrDefault(self.inputCols))
        bad = [f.name for f in fields if not is_numeric(f.dataType)]
        if bad:
            raise ValueError(f"the median needs numeric columns: {', '.join(bad)}")
        values = exact_medians(df, [f.name for f in fields])
        _require_present(values, "median")
        return FillModel.of(values, [f.name for f in fields])


class ApproxMedianImputer(_ColumnsEstimator):
    """Fill numeric gaps with an approximate median from ``percentile_approx``.

    The fill is a present value whose rank is within ``1 / accuracy`` of the count from the
    median rank; the sketch has bounded size however many rows there are.
    """

    accuracy = Param(Params._dummy(), "accuracy", "percentile_approx accuracy",
                     typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None, accuracy: int = 10000):
        super(_ColumnsEstimator, self).__init__()
        self._setDefault(inputCols=[], accuracy=10000)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> FillModel:
        fields = _chosen(df, self.getOrDefault(self.inputCols))
        acc = self.getOrDefault(self.accuracy)
        row = df.agg(*[F.percentile_approx(present(f.name, f.dataType).cast("double"), 0.5, acc).alias(f"_{i}")
                       for i, f in enumerate(fields)]).first()
        values = {f.name: row[f"_{i}"] for i, f in enumerate(fields)}
        _require_present(values, "median")
        return FillModel.of(values, [f.name for f in fields])


def column_modes(df: DataFrame, fields: Sequence[T.StructField]) -> dict:
    """Most frequent present value per column, ties to the smallest; None if nothing is present.

    Rows are counted per (column, value) with map-side partial aggregation, then each column
    keeps the value with the largest count via ``min(struct(-rows, value))``, itself a partial
    aggregate; no column's values are ever gathered in one place.
    """
    text = [f for f in fields if is_text(f.dataType)]
    numeric = [f for f in fields if not is_text(f.dataType)]
    out: dict = {f.name: None for f in fields}
    for group, cast in ((text, "string"), (numeric, "double")):
        if not group:
            continue
        pairs = [F.struct(F.lit(f.name).alias("c"), present(f.name, f.dataType).cast(cast).alias("v"))
                 for f in group]
        counts = (df.select(F.inline(F.array(*pairs))).where(F.col("v").isNotNull())
                  .groupBy("c", "v").agg(F.count(F.lit(1)).alias("n")))
        best = counts.groupBy("c").agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("v"))).alias("m"))
        for row in best.collect():
            out[row["c"]] = row["m"]["v"]
    by_type = {f.name: f.dataType for f in fields}
    for name, v in out.items():
        if v is not None and not is_text(by_type[name]) and isinstance(by_type[name], T.IntegralType):
            out[name] = int(v)
    return out


class ModeImputer(_ColumnsEstimator):
    """Fill gaps with the most frequent present value; ties go to the smallest value.

    Text compares by code point (Spark orders strings by UTF-8 bytes, the same order). Types are
    unchanged.
    """

    def _fit(self, df: DataFrame) -> FillModel:
        fields = _chosen(df, self.getOrDefault(self.inputCols))
        values = column_modes(df, fields)
        _require_present(values, "most frequent value")
        return FillModel.of(values)


class ConstantImputer(_ColumnsEstimator):
    """Fill gaps with ``0`` in numeric columns and ``'missing_value'`` in text; runs no job."""

    def _fit(self, df: DataFrame) -> FillModel:
        fields = _chosen(df, self.getOrDefault(self.inputCols))
        values = {}
        for f in fields:
            if is_numeric(f.dataType):
                values[f.name] = 0
            elif is_text(f.dataType):
                values[f.name] = CONSTANT_TEXT
        return FillModel.of(values)


def impute_mean(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    return MeanImputer(inputCols=list(cols or [])).fit(df).transform(df)


def impute_median(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    return MedianImputer(inputCols=list(cols or [])).fit(df).transform(df)


def impute_approx_median(df: DataFrame, cols: Sequence[str] | None = None, accuracy: int = 10000) -> DataFrame:
    return ApproxMedianImputer(inputCols=list(cols or []), accuracy=accuracy).fit(df).transform(df)


def impute_most_frequent(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    return ModeImputer(inputCols=list(cols or [])).fit(df).transform(df)


def impute_constant(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    return ConstantImputer(inputCols=list(cols or [])).fit(df).transform(df)
