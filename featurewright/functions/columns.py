"""Expressions for missing values, the target log and column references.

Spark treats NaN as an ordinary value: ``count`` includes it, ``avg`` and ``var_pop`` return NaN
and ``NaN > 0.05`` is true. The feature flow follows the data-frame convention instead, where
NaN in a floating-point column means "missing". Every statistic therefore reads a column through
:func:`present`, which maps NaN to NULL inside the generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def col_of(name: str) -> Column:
    """Reference a column by its exact name, even if it holds dots, spaces or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def is_numeric(dtype: T.DataType) -> bool:
    """Numbers that may become features: integers, floats and decimals (not booleans)."""
    return isinstance(dtype, T.NumericType)


def is_text(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.StringType, T.VarcharType, T.CharType))


def type_name(dtype: T.DataType) -> str:
    """Lower-case Spark SQL type name, e.g. ``bigint``, ``double``, ``string``."""
    return dtype.simpleString().lower()


def present(name: str, dtype: T.DataType) -> Column:
    """The column with NaN mapped to NULL for floating-point types; other types unchanged."""
    c = col_of(name)
    if is_floating(dtype):
        return F.nanvl(c, F.lit(None).cast(dtype))
    return c


def is_missing(name: str, dtype: T.DataType) -> Column:
    """True where the value is NULL, or NaN in a floating-point column."""
    c = col_of(name)
    if is_floating(dtype):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def natural_log(c: Column) -> Column:
    """Natural log with floating-point edge cases kept, as NumPy's ``log`` does.

    ``0`` gives ``-Infinity`` and a negative value gives ``NaN``; NULL stays NULL and NaN stays
    NaN. Spark's own ``log`` returns NULL for zero and negatives, so both need a branch.
    """
    x = c.cast("double")
    return (
        F.when(x == 0, F.lit(float("-inf")))
        .when(x < 0, F.lit(float("nan")))
        .otherwise(F.log(x))
    )
