"""The warehouse refresh: land, clean, flatten, publish.

A refresh is a list of steps, each of which replaces one layer table:

1. land every allow-listed source table found in the catalog as ``src_<name>``;
2. clean the three product tables from their landed copies into ``stg_<name>``;
3. flatten the staged tables into ``prd_DimProductCategory``.

Every step overwrites its table, so running the refresh again - after a stop
at any step, or right after a complete run - leaves exactly the tables of one
uninterrupted run.  Steps of one stage are independent and run as concurrent
Spark jobs.  Each step is reported (table, layer, rows, status); a failed
step does not stop the others of its stage, and the run raises at the end if
any step failed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.functions.clean import clean
from dimflow.plans.product import CLEAN_SPECS, product_hierarchy
from dimflow.sources.catalog import ALLOW_LIST, DEFAULT_SCHEMA, discover
from dimflow.sources.csv_export import export_csv, read_csv
from dimflow.sources.warehouse import Warehouse, WriteReport

PUBLISHED_NAME = "DimProductCategory"


class RefreshFailed(RuntimeError):
    def __init__(self, reports: Sequence[WriteReport]):
        self.reports = list(reports)
        failed = [f"{r.table}: {r.error}" for r in self.reports if r.status != "ok"]
        super().__init__("refresh failed for " + "; ".join(failed))


@dataclass(frozen=True)
class Step:
    """One table write of the refresh; ``needs`` are the tables that it reads."""

    stage: int
    layer: str
    name: str
    run: Callable[[], WriteReport]
    needs: tuple[str, ...] = ()


def _guard(layer: str, name: str, fn: Callable[[], WriteReport]) -> Callable[[], WriteReport]:
    def run() -> WriteReport:
        try:
            return fn()
        except Exception as exc:  # reported per table, raised at the end of the run
            return WriteReport(Warehouse.table_name(layer, name), layer, None, "failed", f"{type(exc).__name__}: {exc}")

    return run


def land_steps(source, warehouse: Warehouse, tables: Sequence[str]) -> list[Step]:
    return [
        Step(1, "src", name, _guard("src", name, lambda n=name: warehouse.write(source.table(n), "src", n)))
        for name in tables
    ]


def clean_steps(warehouse: Warehouse) -> list[Step]:
    def stage(name: str) -> WriteReport:
        landed = warehouse.read("src", name)
        return warehouse.write(clean(landed, CLEAN_SPECS[name]), "stg", name)

    return [Step(2, "stg", name, _guard("stg", name, lambda n=name: stage(n)), (f"src_{name}",)) for name in CLEAN_SPECS]


def publish_steps(warehouse: Warehouse) -> list[Step]:
    def publish() -> WriteReport:
        hierarchy = product_hierarchy(
            warehouse.read("stg", "DimProduct"),
            warehouse.read("stg", "DimProductSubcategory"),
            warehouse.read("stg", "DimProductCategory"),
        )
        return warehouse.write(hierarchy, "prd", PUBLISHED_NAME)

    return [Step(3, "prd", PUBLISHED_NAME, _guard("prd", PUBLISHED_NAME, publish), tuple(f"stg_{name}" for name in CLEAN_SPECS))]


def refresh_steps(source, warehouse: Warehouse, allow_list: Sequence[str] = ALLOW_LIST, schema: str = DEFAULT_SCHEMA) -> list[Step]:
    """All steps of a full refresh, in dependency order."""
    tables = source.found_tables(allow_list, schema)
    return land_steps(source, warehouse, tables) + clean_steps(warehouse) + publish_steps(warehouse)


def run_steps(steps: Sequence[Step], parallel: bool = True) -> list[WriteReport]:
    """Run steps stage by stage; steps of one stage run as concurrent jobs.

    A step whose input failed or was skipped in this run is skipped too, so that
    no table is built from an earlier copy and reported as new.
    """
    reports: list[WriteReport] = []

    def run(step: Step) -> WriteReport:
        stale = [r.table for r in reports if r.status != "ok" and r.table in step.needs]
        if stale:
            return WriteReport(Warehouse.table_name(step.layer, step.name), step.layer, None, "skipped", f"not refreshed: {', '.join(stale)}")
        return step.run()

    for stage in sorted({s.stage for s in steps}):
        batch = [s for s in steps if s.stage == stage]
        if parallel and len(batch) > 1:
            with ThreadPoolExecutor(max_workers=len(batch)) as pool:
                done = list(pool.map(run, batch))
        else:
            done = [run(s) for s in batch]
        reports += done
    return reports


def replicate(source, warehouse: Warehouse, allow_list: Sequence[str] = ALLOW_LIST, schema: str = DEFAULT_SCHEMA) -> list[WriteReport]:
    """Land every allow-listed table found in ``schema``; raise at the end if any failed."""
    reports = run_steps(land_steps(source, warehouse, source.found_tables(allow_list, schema)))
    if any(r.status != "ok" for r in reports):
        raise RefreshFailed(reports)
    return reports


def full_refresh(source, warehouse: Warehouse, allow_list: Sequence[str] = ALLOW_LIST, schema: str = DEFAULT_SCHEMA) -> list[WriteReport]:
    """Land, clean and publish; raise at the end if any step failed."""
    reports = run_steps(refresh_steps(source, warehouse, allow_list, schema))
    if any(r.status != "ok" for r in reports):
        raise RefreshFailed(reports)
    return reports


def landed_freshness(
    source, warehouse: Warehouse, allow_list: Sequence[str] = ALLOW_LIST, schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Per allow-listed source table, its last change against the landing of its raw copy.

    ``source_modified`` is the catalog's ``modify_date``; ``landed_at`` is
    when ``src_<name>`` was last committed.  ``status`` is ``missing`` when
    no raw copy is committed, ``unknown`` when the catalog has no change
    time, ``stale`` when the source changed after the copy landed (the next
    refresh would bring new data), else ``current``;
    ``lag_seconds`` is ``landed_at - source_modified``.  The catalog is read
    as a DataFrame; only one commit time per allow-listed name comes from
    the file system.  Both times are compared as wall-clock times in the
    session time zone, so set that to the source database's zone.
    """
    spark = warehouse.spark
    landed = [(name, warehouse.committed_at("src", name)) for name in allow_list]
    commits = spark.createDataFrame(landed, "table_name string, landed_ms bigint").select(
        "table_name", F.timestamp_millis("landed_ms").cast("timestamp_ntz").alias("landed_at")
    )
    found = discover(source.catalog(), allow_list, schema, columns=("modify_date",))
    joined = found.join(F.broadcast(commits), "table_name", "left")
    modified = F.col("modify_date").cast("timestamp_ntz")
    status = (
        F.when(F.col("landed_at").isNull(), F.lit("missing"))
        .when(modified.isNull(), F.lit("unknown"))
        .when(modified > F.col("landed_at"), F.lit("stale"))
        .otherwise(F.lit("current"))
    )
    lag = F.unix_micros(F.col("landed_at").cast("timestamp")) - F.unix_micros(modified.cast("timestamp"))
    return joined.select(
        "schema_name",
        "table_name",
        modified.alias("source_modified"),
        "landed_at",
        (lag / F.lit(1_000_000)).cast("double").alias("lag_seconds"),
        status.alias("status"),
    )


def reports_frame(spark, reports: Sequence[WriteReport]) -> DataFrame:
    """The run report as a small DataFrame (one row per written table)."""
    rows = [(r.table, r.layer, r.rows, r.status, r.error) for r in reports]
    return spark.createDataFrame(rows, "table string, layer string, rows bigint, status string, error string")


def load_two_sinks(source, warehouse: Warehouse, csv_root: str, tables: Sequence[str]) -> dict[str, tuple[int, int]]:
    """Land each table in the warehouse and export it as CSV from one source read.

    The source is read once, by the landing write; the CSV export reads the
    landed Parquet copy, so the source database sees a single extract and
    nothing has to be cached on executors that may be lost.
    Returns ``{name: (rows landed, rows exported)}``.
    """
    def one(name: str) -> tuple[str, tuple[int, int]]:
        landed = warehouse.write(source.table(name), "src", name)
        exported = export_csv(warehouse.read("src", name), f"{csv_root}/public/{name}")
        return name, (landed.rows, exported)

    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        return dict(pool.map(one, tables))


def export_landed(warehouse: Warehouse, csv_root: str, tables: Sequence[str]) -> dict[str, int]:
    """Export each landed table as ``public/<name>`` CSV; returns rows exported."""
    def one(name: str) -> tuple[str, int]:
        return name, export_csv(warehouse.read("src", name), f"{csv_root}/public/{name}")

    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        return dict(pool.map(one, tables))


def count_rows(df: DataFrame, **labels: str) -> DataFrame:
    """A one-row DataFrame: the labels and the row count of ``df`` (not collected)."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        *[F.lit(v).alias(k) for k, v in labels.items()], "row_count"
    )


def read_csv_export(spark, csv_root: str, name: str, schema) -> DataFrame:
    return read_csv(spark, f"{csv_root}/public/{name}", schema)
