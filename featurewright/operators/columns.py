"""Stateless column operators: projections, the target log and the target filter.

All of them are pure projections or filters, so they run no job and fuse into the same
whole-stage-generated code as whatever follows. Each fits ``DataFrame.transform``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from featurewright.functions.columns import col_of, is_missing, is_numeric, is_text, natural_log


def _check_names(df: DataFrame, cols: Sequence[str]) -> None:
    known = set(df.columns)
    unknown = [c for c in cols if c not in known]
    if unknown:
        raise ValueError(f"not a column of the table: {', '.join(unknown)}")


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove the named columns; names match exactly and an unknown name is an error.

    ``DataFrame.drop`` ignores unknown names and matches without regard to case, so the names are
    checked first and the remaining columns are projected by exact reference.
    """
    cols = list(cols)
    if not cols:
        return df
    _check_names(df, cols)
    gone = set(cols)
    return df.select(*[col_of(c) for c in df.columns if c not in gone])


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Project onto ``cols`` in the given order."""
    cols = list(cols)
    _check_names(df, cols)
    return df.select(*[col_of(c) for c in cols])


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Names of numeric columns (integers, floats, decimals) in source order; no job runs."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields if is_numeric(f.dataType) and f.name not in skip]


def text_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Names of text columns in source order."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields if is_text(f.dataType) and f.name not in skip]


def select_numeric(df: DataFrame) -> DataFrame:
    """Keep the numeric columns, decided from the schema alone."""
    return df.select(*[col_of(c) for c in numeric_columns(df)])


def text_then_numeric(df: DataFrame, key: str | None = None, exclude: Sequence[str] = ()) -> DataFrame:
    """The key, then text features in source order, then numeric features in source order.

    Boolean and other types are left out, as is anything in ``exclude`` (the target).
    """
    skip = set(exclude) | ({key} if key else set())
    cols = ([key] if key else []) + text_columns(df, skip) + numeric_columns(df, skip)
    return df.select(*[col_of(c) for c in cols])


def drop_missing_target(df: DataFrame, target: str) -> DataFrame:
    """Remove rows whose target is NULL or NaN; zero and negative targets stay."""
    _check_names(df, [target])
    dtype = df.schema[target].dataType
    return df.where(~is_missing(target, dtype))


def split_features_target(df: DataFrame, target: str, key: str) -> tuple[DataFrame, DataFrame]:
    """Return ``(features, target)``: all columns but the target, and ``(key, target)``.

    Both halves keep the key, so they stay aligned after any reordering.
    """
    _check_names(df, [target, key])
    features = df.select(*[col_of(c) for c in df.columns if c != target])
    return features, df.select(col_of(key), col_of(target))


def log_transform(df: DataFrame, cols: Sequence[str], skip_absent: bool = False) -> DataFrame:
    """Replace each column with its natural log (not ``log1p``); see :func:`natural_log`.

    With ``skip_absent`` a listed column that the table lacks is ignored, which lets the same
    call run on a scoring table that has no target.
    """
    cols = list(cols)
    if skip_absent:
        cols = [c for c in cols if c in df.columns]
    _check_names(df, cols)
    if not cols:
        return df
    todo = set(cols)
    return df.select(
        *[natural_log(col_of(c)).alias(c) if c in todo else col_of(c) for c in df.columns]
    )
