"""One-hot encoding into named 0/1 indicator columns.

Levels of a column are its distinct present values sorted by code point; the first is omitted
(``drop_first``), so a one-level column yields no indicator. Indicators are named
``<column><sep><level>``; a name equal, ignoring case, to an earlier one gets ``__2``, ``__3``.
A missing value and a level never seen in fitting give zeros in every indicator of the column.

MLlib's ``OneHotEncoder`` drops the *last* level and returns a vector, so it is not used. The
levels come from one distributed count per (column, value); the transform is a single ``select``
of ``when(c = level, 1)`` expressions, which stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurewright.functions.columns import col_of, is_text
from featurewright.functions.naming import unique_names
from featurewright.operators.stats import level_counts


@dataclass
class Indicator:
    name: str
    column: str
    level: str


@dataclass
class OneHotModel:
    """Fitted levels: the ordered indicators and the encoded source columns."""

    columns: list[str]
    indicators: list[Indicator]

    def expressions(self, value: Column | None = None, dtype: str = "int") -> list[Column]:
        return [F.when(col_of(i.column) == F.lit(i.level), 1).otherwise(0).cast(dtype).alias(i.name)
                for i in self.indicators]

    def transform(self, df: DataFrame, dtype: str = "int") -> DataFrame:
        """Unencoded columns first, then the indicators in source-column and level order."""
        encoded = set(self.columns)
        return df.select(*[col_of(c) for c in df.columns if c not in encoded], *self.expressions(dtype=dtype))


def build_indicators(levels: dict[str, Sequence[str]], order: Sequence[str], taken: Sequence[str] = (),
                     sep: str = "_", drop_first: bool = True) -> list[Indicator]:
    """Indicators for ``levels`` (column to its levels) in the column order given."""
    pending = []
    for c in order:
        lv = sorted(levels.get(c, ()))
        for level in lv[1:] if drop_first else lv:
            pending.append((c, level))
    names = unique_names([f"{c}{sep}{level}" for c, level in pending], taken)
    return [Indicator(n, c, level) for n, (c, level) in zip(names, pending)]


def collect_levels(census: DataFrame) -> dict[str, list[str]]:
    """The levels of each column of a ``(column_name, level, ...)`` census, on the driver.

    Every level becomes an output column or feature, so there are as many as the result is wide.
    """
    levels: dict[str, list[str]] = {}
    for row in census.select("column_name", "level").collect():
        levels.setdefault(row["column_name"], []).append(row["level"])
    return levels


def fit_one_hot(df: DataFrame, cols: Sequence[str] | None = None, sep: str = "_",
                drop_first: bool = True) -> OneHotModel:
    """Collect the sorted levels of each text column in one distributed count."""
    if cols is None:
        cols = [f.name for f in df.schema.fields if is_text(f.dataType)]
    cols = list(cols)
    if not cols:
        return OneHotModel([], [])
    levels = collect_levels(level_counts(df, cols, include_null=False))
    taken = [c for c in df.columns if c not in set(cols)]
    return OneHotModel(cols, build_indicators(levels, cols, taken, sep, drop_first))


def one_hot(df: DataFrame, cols: Sequence[str] | None = None, sep: str = "_", drop_first: bool = True) -> DataFrame:
    """Replace each text column with named 0/1 indicators, omitting its first sorted level."""
    return fit_one_hot(df, cols, sep, drop_first).transform(df)
