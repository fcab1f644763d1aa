"""Column rules applied to one table: projection, renames, fills, filters, casts."""

from dimflow.functions.clean import (
    CleanSpec,
    cast_columns,
    clean,
    fill_nulls,
    fill_value,
    head,
    keep_values,
    project,
    rename,
)

__all__ = [
    "CleanSpec",
    "cast_columns",
    "clean",
    "fill_nulls",
    "fill_value",
    "head",
    "keep_values",
    "project",
    "rename",
]
