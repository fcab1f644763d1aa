"""Keep stored tables current by what changed between extracts, and keep what they said before."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.operators.changes import find_changes
from dimflow.operators.history import DAY, END, START, Day, add_extracts
from dimflow.sources.warehouse import Warehouse, WriteReport


def sync_by_changes(warehouse: Warehouse, extract: DataFrame, name: str, keys: Sequence[str]) -> WriteReport:
    """Bring ``src_<name>`` up to date with a new full extract, storing and applying only what changed.

    The changes stay readable as ``stg_<name>Changes``.  A run that stopped may be
    repeated: once applied, the same extract gives no more changes.
    """
    warehouse.write(find_changes(warehouse.read("src", name), extract, keys), "stg", f"{name}Changes")
    return warehouse.apply(warehouse.read("stg", f"{name}Changes"), "src", name, keys)


def update_history(warehouse: Warehouse, extracts: DataFrame, days: Sequence[Day], name: str, keys: Sequence[str]) -> WriteReport:
    """Add the extracts of ``days`` to the version history ``stg_<name>Versions``, late and repeated ones too.

    The days are recorded before the history.  So if a run stops in between, and extracts of
    other days are added before it is repeated, the result is the same.
    """
    history, calendar = f"{name}Versions", f"{name}ExtractDays"
    known = [r[0] for r in warehouse.read("stg", calendar).collect()] if warehouse.exists("stg", calendar) else []
    recorded = warehouse.spark.createDataFrame([(d,) for d in sorted({*known, *days})], f"{DAY} timestamp_ntz")
    warehouse.write(recorded, "stg", calendar)
    stored = warehouse.read("stg", history).drop("Status") if warehouse.exists("stg", history) else None
    versions = add_extracts(stored, extracts, keys, days, known)
    status = F.when(F.col(END).isNull(), F.lit("Current"))
    others = [c for c in versions.columns if c not in (START, END)]
    # The other copy of the table takes the result, so reading the stored history meanwhile is safe.
    return warehouse.replace(versions.select(*others, START, END, status.alias("Status")), "stg", history)
