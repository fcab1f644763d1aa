"""Declarative cleaning rules.

Each rule is a plain column expression, so a chain of them collapses into a
single projection right after the scan: no shuffle, whole-stage code
generation, and only the selected columns are read.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType


def project(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep ``columns`` in the given order; a repeated name is kept once, at its first place.

    A name the table lacks fails at analysis time, before any row is read.
    """
    seen: list[str] = []
    for name in columns:
        if name not in seen:
            seen.append(name)
    return df.select(*[F.col(name) for name in seen])


def rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by ``{old: new}``; names the table lacks are ignored."""
    return df.withColumnsRenamed(dict(mapping))


def fill_value(column: Column, data_type: DataType, default: object) -> Column:
    """``column`` with NULL (and NaN for floating types) replaced by ``default``.

    The default is cast to the column's type with ``try_cast``; a default that
    cannot be cast (say ``'N/A'`` for a timestamp) leaves the column exactly
    as it is - NULLs, NaNs and type - instead of failing the job.  The
    castability test is a constant that Catalyst folds away.
    """
    value = F.lit(default).try_cast(data_type)
    filled = column
    if isinstance(data_type, (DoubleType, FloatType)):
        filled = F.nanvl(column, F.lit(None).cast(data_type))
    return F.when(value.isNull(), column).otherwise(F.coalesce(filled, value))


def fill_nulls(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULLs per column with a default cast to the column's type.

    Empty strings and other values pass unchanged; the result keeps the
    input's column order and types.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    missing = [name for name in defaults if name not in types]
    if missing:
        raise ValueError(f"fill_nulls: columns not in table: {missing}")
    return df.withColumns({name: fill_value(F.col(name), types[name], value) for name, value in defaults.items()})


def keep_values(df: DataFrame, column: str, values: Iterable[object]) -> DataFrame:
    """Rows whose ``column`` equals one of ``values`` exactly; NULL never matches.

    The ``IN`` predicate is pushed down to the scan.
    """
    return df.where(F.col(column).isin(list(values)))


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast named columns in place, keeping names and positions."""
    return df.withColumns({name: F.col(name).cast(t) for name, t in types.items()})


def head(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """The first ``n`` rows in the order of a unique key: a repeatable preview.

    Planned as a top-k (``TakeOrderedAndProject``): each task keeps its own
    ``n`` smallest rows, so the table is never sorted as a whole.
    """
    return df.orderBy(*order_by).limit(n)


@dataclass(frozen=True)
class CleanSpec:
    """Select, fill and rename rules for one source table.

    Fills are keyed by the input names, so they apply before the renames.
    """

    columns: tuple[str, ...]
    fills: Mapping[str, object] = field(default_factory=dict)
    renames: Mapping[str, str] = field(default_factory=dict)

    def missing_columns(self, df: DataFrame) -> list[str]:
        present = set(df.columns)
        return [name for name in dict.fromkeys(self.columns) if name not in present]


def clean(df: DataFrame, spec: CleanSpec) -> DataFrame:
    """Apply a :class:`CleanSpec`: select, then fill, then rename."""
    missing = spec.missing_columns(df)
    if missing:
        raise ValueError(f"input lacks columns the cleaning selects: {missing}")
    out = project(df, spec.columns)
    if spec.fills:
        out = fill_nulls(out, spec.fills)
    return rename(out, spec.renames)
