"""Column expressions shared by every operator."""

from featurewright.functions.columns import (
    col_of,
    is_floating,
    is_missing,
    is_numeric,
    is_text,
    natural_log,
    present,
    type_name,
)
from featurewright.functions.naming import unique_names

__all__ = [
    "col_of",
    "is_floating",
    "is_missing",
    "is_numeric",
    "is_text",
    "natural_log",
    "present",
    "type_name",
    "unique_names",
]
