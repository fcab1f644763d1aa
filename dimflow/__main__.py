"""Command line: ``python -m dimflow <command> ...``.

Commands:

* ``refresh``  - land the allow-listed source tables, clean the product tables and publish the
  flattened hierarchy; prints one line per written table and exits non-zero if any failed.
* ``export``   - export landed tables as CSV folders (``<csv-root>/public/<name>``).
* ``freshness`` - per allow-listed source table, its last change in the source catalog against
  the landing of its raw copy; exits 2 if any table is stale or missing.
* ``reset``    - drop the listed layer tables, such as ``src_DimProduct``, also those of earlier runs.

A source is a folder with one ``<table>.parquet`` extract per source table plus the
``source_tables`` catalog, or a ``jdbc:`` URL.  The warehouse is a folder or a ``jdbc:`` URL,
but for ``freshness``, which needs a folder.  Connection options are given as ``name=value``; passwords come from the environment
variables ``SOURCE_DB_PASSWORD`` and ``WAREHOUSE_DB_PASSWORD``.  Run it with ``spark-submit`` on a cluster, or with ``python -m``
for a local session.
"""

from __future__ import annotations

import argparse
import os
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from dimflow.plans.refresh import RefreshFailed, export_landed, full_refresh, landed_freshness
from dimflow.sources.catalog import ALLOW_LIST, DEFAULT_SCHEMA, FileSource, JdbcSource
from dimflow.sources.jdbc_warehouse import JdbcWarehouse
from dimflow.sources.warehouse import Warehouse


def connection_options(given: Sequence[str], password_variable: str) -> dict[str, str]:
    """``name=value`` pairs as JDBC options, with the password from the environment if it is set there."""
    options = dict(pair.split("=", 1) for pair in given)
    if password_variable in os.environ:
        options["password"] = os.environ[password_variable]
    return options


def open_source(spark: SparkSession, args: argparse.Namespace) -> FileSource | JdbcSource:
    if args.source.startswith("jdbc:"):
        return JdbcSource(spark, args.source, connection_options(args.source_options, "SOURCE_DB_PASSWORD"), args.schema)
    return FileSource(spark, args.source)


def open_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse | JdbcWarehouse:
    if args.warehouse.startswith("jdbc:"):
        options = connection_options(args.warehouse_options, "WAREHOUSE_DB_PASSWORD")
        return JdbcWarehouse(spark, args.warehouse, options, args.warehouse_schema)
    return Warehouse(spark, args.warehouse)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m dimflow", description="Refresh the dimensional warehouse with Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="land, clean and publish")
    refresh.add_argument("--source", required=True, help="folder of source extracts and the source_tables catalog, or a jdbc: URL")
    refresh.add_argument("--source-options", nargs="*", default=[], metavar="NAME=VALUE", help="JDBC options, such as user and driver")
    refresh.add_argument("--schema", default=DEFAULT_SCHEMA, help="source schema to discover tables in")
    refresh.add_argument("--tables", nargs="*", default=list(ALLOW_LIST), help="allow-listed source table names")
    fresh = sub.add_parser("freshness", help="compare landed copies with the source catalog's change times")
    fresh.add_argument("--source", required=True, help="folder of source extracts and the source_tables catalog, or a jdbc: URL")
    fresh.add_argument("--source-options", nargs="*", default=[], metavar="NAME=VALUE", help="JDBC options, such as user and driver")
    fresh.add_argument("--warehouse", required=True)
    fresh.add_argument("--schema", default=DEFAULT_SCHEMA)
    fresh.add_argument("--tables", nargs="*", default=list(ALLOW_LIST))
    export = sub.add_parser("export", help="export landed tables as CSV folders")
    export.add_argument("--csv-root", required=True, help="root of the CSV export, e.g. an object-store path")
    export.add_argument("--tables", nargs="+", required=True)
    reset = sub.add_parser("reset", help="drop stored layer tables")
    reset.add_argument("--tables", nargs="+", required=True, help="layer table names, such as src_DimProduct")
    for command in (refresh, export, reset):
        command.add_argument("--warehouse", required=True, help="folder (any Hadoop path) or jdbc: URL for the src/stg/prd layer tables")
        command.add_argument("--warehouse-options", nargs="*", default=[], metavar="NAME=VALUE")
        command.add_argument("--warehouse-schema", default="public", help="database schema of the layer tables")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    # A batch job: no web UI.
    spark = SparkSession.builder.appName(f"dimflow-{args.command}").config("spark.ui.enabled", "false").getOrCreate()
    if args.command == "refresh":
        try:
            reports = full_refresh(open_source(spark, args), open_warehouse(spark, args), args.tables, args.schema)
            status = 0
        except RefreshFailed as failed:
            reports, status = failed.reports, 1
        for r in reports:
            print(f"{r.table}\t{r.layer}\t{r.rows}\t{r.status}\t{r.error or ''}")
        return status
    if args.command == "freshness":
        report = landed_freshness(open_source(spark, args), Warehouse(spark, args.warehouse), args.tables, args.schema)
        # One row per allow-listed table.
        lines = report.orderBy("schema_name", "table_name").collect()
        for r in lines:
            print(f"{r.schema_name}\t{r.table_name}\t{r.source_modified}\t{r.landed_at}\t{r.lag_seconds}\t{r.status}")
        return 2 if any(r.status in ("stale", "missing") for r in lines) else 0
    if args.command == "reset":
        warehouse = open_warehouse(spark, args)
        for table in args.tables:
            print(f"{table}\t{'dropped' if warehouse.drop(*table.split('_', 1)) else 'missing'}")
        return 0
    rows = export_landed(open_warehouse(spark, args), args.csv_root, args.tables)
    for name, n in rows.items():
        print(f"{name}\t{n}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
