"""Extract and load jobs: discovery, landing, staging, publishing, exports.

Every job takes ``(spark, source_dir)``, where ``source_dir`` holds the
source extracts and the source catalog, does its writes in a fresh folder
under the session's shared work folder and returns what it reads back, so
the result shows what the sinks really hold.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimflow.operators.layout import clustered, file_ranges
from dimflow.operators.row_index import row_indexed
from dimflow.plans import product as P
from dimflow.plans.product_jobs import (
    CLEAN_PRODUCT_CATEGORY_SQL,
    CLEAN_PRODUCT_SQL,
    PRODUCT_HIERARCHY_SQL,
    hierarchy_from,
    warehouse_for_run,
)
from dimflow.plans.refresh import (
    PUBLISHED_NAME,
    count_rows,
    export_landed,
    full_refresh,
    landed_freshness,
    load_two_sinks,
    read_csv_export,
    refresh_steps,
    reports_frame,
    replicate,
    run_steps,
)
from dimflow.session import new_run_dir
from dimflow.sources.catalog import ALLOW_LIST, SOURCE_FILES, FileSource
from dimflow.sources.csv_export import export_csv, read_csv
from dimflow.sources.warehouse import Warehouse


def _source(spark: SparkSession, source_dir: str) -> FileSource:
    return FileSource(spark, source_dir)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


# Rows of the allow-listed catalog entries in schema dbo, by exact name.
_FOUND_SQL = (
    "SELECT DISTINCT table_name FROM source_tables WHERE schema_name = 'dbo' AND table_name IN ("
    + ", ".join(f"'{n}'" for n in ALLOW_LIST)
    + ")"
)

REPLICATE_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {given}) AS row_count WHERE '{name}' IN ({_FOUND_SQL})"
    for name, given in SOURCE_FILES.items()
)


def replicate_tables_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land every allow-listed table found in schema dbo; report rows copied per table."""
    reports = replicate(_source(spark, source_dir), warehouse_for_run(spark, "replicate"))
    rows = [(r.table.split("_", 1)[1], r.rows) for r in reports]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def landed_table_freshness_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the allow-listed tables, then compare each one's last source change with its landing."""
    src = _source(spark, source_dir)
    wh = warehouse_for_run(spark, "freshness")
    replicate(src, wh)
    return landed_freshness(src, wh)


def full_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land, clean and publish; return the published table read back."""
    wh = warehouse_for_run(spark, "full-refresh")
    full_refresh(_source(spark, source_dir), wh)
    return wh.read("prd", PUBLISHED_NAME)


def refresh_restart_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """A refresh stopped after landing two tables, then run again from the start.

    Every step replaces its table, so the restarted run ends with exactly the
    tables of one uninterrupted run.
    """
    src = _source(spark, source_dir)
    wh = warehouse_for_run(spark, "refresh-restart")
    run_steps(refresh_steps(src, wh)[:2])
    full_refresh(src, wh)
    return wh.read("prd", PUBLISHED_NAME)


def two_sink_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land each found table in the warehouse and as CSV; rows read back per sink."""
    src = _source(spark, source_dir)
    root = new_run_dir(spark, "two-sink")
    wh = Warehouse(spark, root + "/warehouse")
    tables = src.found_tables()
    load_two_sinks(src, wh, root + "/csv", tables)
    frames = []
    for name in tables:
        landed = wh.read("src", name)
        frames.append(count_rows(landed, table_name=name, sink="database"))
        frames.append(count_rows(read_csv_export(spark, root + "/csv", name, landed.schema), table_name=name, sink="csv"))
    return _union(frames)


def export_landed_csv_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the found tables, export each as CSV, and count the rows read back."""
    src = _source(spark, source_dir)
    root = new_run_dir(spark, "export-landed")
    wh = Warehouse(spark, root + "/warehouse")
    tables = [r.table.split("_", 1)[1] for r in replicate(src, wh)]
    export_landed(wh, root + "/csv", tables)
    return _union(
        [count_rows(read_csv_export(spark, root + "/csv", n, wh.read("src", n).schema), table_name=n) for n in tables]
    )


def reconcile_row_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per table in the source, the landed copy and the CSV export."""
    src = _source(spark, source_dir)
    root = new_run_dir(spark, "reconcile")
    wh = Warehouse(spark, root + "/warehouse")
    tables = [r.table.split("_", 1)[1] for r in replicate(src, wh)]
    export_landed(wh, root + "/csv", tables)
    frames = []
    for name in tables:
        landed = wh.read("src", name)
        frames.append(count_rows(src.table(name), table_name=name, kind="source"))
        frames.append(count_rows(landed, table_name=name, kind="landed"))
        frames.append(count_rows(read_csv_export(spark, root + "/csv", name, landed.schema), table_name=name, kind="exported"))
    counts = _union(frames)
    return counts.groupBy("table_name").agg(
        *[F.sum(F.when(F.col("kind") == k, F.col("row_count"))).alias(f"{k}_rows") for k in ("source", "landed", "exported")]
    )


RECONCILE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {given}) AS source_rows, "
    f"(SELECT count(*) FROM {given}) AS landed_rows, (SELECT count(*) FROM {given}) AS exported_rows "
    f"WHERE '{name}' IN ({_FOUND_SQL})"
    for name, given in SOURCE_FILES.items()
)

EXPORT_LANDED_CSV_SQL = REPLICATE_TABLES_SQL

TWO_SINK_LOAD_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, '{sink}' AS sink, (SELECT count(*) FROM {given}) AS row_count "
    f"WHERE '{name}' IN ({_FOUND_SQL})"
    for name, given in SOURCE_FILES.items()
    for sink in ("database", "csv")
)

RESET_DROPS = [("src", "DimProduct"), ("src", "DimProductSubcategory"), ("src", "DimProductCategory"),
               ("stg", "DimProduct"), ("stg", "DimProductSubcategory"), ("stg", "DimProductCategory")]


def reset_layers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """After a full refresh, drop the raw and staged product tables; list what is left."""
    wh = warehouse_for_run(spark, "reset-layers")
    full_refresh(_source(spark, source_dir), wh)
    for layer, name in RESET_DROPS:
        wh.drop(layer, name)
    return spark.createDataFrame([(t,) for t in wh.tables()], "table_name string")


RESET_LAYERS_SQL = """
SELECT 'src_' || table_name AS table_name FROM (SELECT DISTINCT table_name FROM source_tables
  WHERE schema_name = 'dbo' AND table_name IN ('DimSalesTerritory', 'FactInternetSales'))
UNION ALL SELECT 'prd_DimProductCategory'
"""


def rebuild_after_reset_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drop the product tables that an earlier run stored, then refresh every layer again.

    The later run opens the warehouse by its folder alone.  One row per stored
    table: whether the reset dropped an earlier copy, and the rows read back.
    """
    src = _source(spark, source_dir)
    earlier = warehouse_for_run(spark, "rebuild")
    full_refresh(src, earlier)
    later = Warehouse(spark, earlier.root)
    dropped = {later.table_name(layer, name) for layer, name in RESET_DROPS if later.drop(layer, name)}
    full_refresh(src, later)
    counts = [count_rows(later.read(*t.split("_", 1)), table_name=t) for t in later.tables()]
    return _union(counts).select("table_name", F.col("table_name").isin(list(dropped)).alias("dropped"), "row_count")


_REBUILT = {**{f"src_{name}": given for name, given in SOURCE_FILES.items()},
            "stg_DimProduct": "dim_product", "stg_DimProductSubcategory": "dim_product_subcategory",
            "stg_DimProductCategory": "dim_product_category", "prd_DimProductCategory": f"({PRODUCT_HIERARCHY_SQL})"}
REBUILD_AFTER_RESET_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, {tuple(table.split('_', 1)) in RESET_DROPS} AS dropped, (SELECT count(*) FROM {rows} t) AS row_count"
    for table, rows in _REBUILT.items()
)


def load_row_count_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the sales table and report the rows counted by the writing job itself."""
    wh = warehouse_for_run(spark, "load-row-count")
    report = wh.write(_source(spark, source_dir).table("FactInternetSales"), "src", "FactInternetSales")
    return spark.createDataFrame([("FactInternetSales", report.rows)], "table_name string, row_count bigint")


LOAD_ROW_COUNT_SQL = "SELECT 'FactInternetSales' AS table_name, count(*) AS row_count FROM fact_internet_sales"

DISCOVER_TABLES_SQL = (
    "SELECT object_id, schema_name, table_name FROM source_tables WHERE schema_name = 'dbo' AND table_name IN ("
    + ", ".join(f"'{n}'" for n in ALLOW_LIST)
    + ")"
)

DISCOVER_TABLES_ANY_SCHEMA_SQL = (
    "SELECT object_id, schema_name, table_name FROM source_tables WHERE table_name IN ("
    + ", ".join(f"'{n}'" for n in ALLOW_LIST)
    + ")"
)


def discover_tables_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow-listed tables of schema dbo in the source catalog."""
    return _source(spark, source_dir).discover(ALLOW_LIST, "dbo")


def discover_tables_any_schema_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow-listed tables in any schema of the source catalog."""
    return _source(spark, source_dir).discover(ALLOW_LIST, None)


SOURCE_QUERY_SCAN_SQL = """
SELECT SalesOrderNumber, SalesOrderLineNumber, RevisionNumber, SalesAmount FROM fact_internet_sales
WHERE CustomerKey IN (SELECT DISTINCT CustomerKey FROM fact_internet_sales WHERE CustomerKey IS NOT NULL
                      ORDER BY CustomerKey LIMIT 2)
"""


def smallest_keys(df: DataFrame, column: str, n: int) -> list:
    """The ``n`` smallest distinct non-NULL values of ``column``, one ``min`` pass each.

    Each pass reads one column with a partial aggregate (one row per task),
    so no set of distinct keys is ever shuffled; for a small ``n`` this is
    far lighter than ``distinct().orderBy().limit(n)`` on a large table.
    """
    keys: list = []
    for _ in range(n):
        rows = df.select(column).where(F.col(column).isNotNull())
        if keys:
            rows = rows.where(F.col(column) > F.lit(keys[-1]))
        low = rows.agg(F.min(column)).first()[0]
        if low is None:
            break
        keys.append(low)
    return keys


def source_query_scan_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines of the two smallest customer keys, filtered and projected by the scan."""
    src = _source(spark, source_dir)
    keys = smallest_keys(src.table("FactInternetSales"), "CustomerKey", 2)
    return src.query(
        "FactInternetSales",
        ["SalesOrderNumber", "SalesOrderLineNumber", "RevisionNumber", "SalesAmount"],
        F.col("CustomerKey").isin(keys),
    )


def partitioned_table_scan_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales table read in parallel: one scan, split by file and row group."""
    return _source(spark, source_dir).table("FactInternetSales")


PARTITIONED_TABLE_SCAN_SQL = "SELECT * FROM fact_internet_sales"


def warehouse_scan_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the territory table and read it back by layer and source name."""
    wh = warehouse_for_run(spark, "warehouse-scan")
    wh.write(_source(spark, source_dir).table("DimSalesTerritory"), "src", "DimSalesTerritory")
    return wh.read("src", "DimSalesTerritory")


WAREHOUSE_SCAN_SQL = "SELECT * FROM dim_sales_territory"


def land_raw_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the product table twice; the second load replaces the first."""
    wh = warehouse_for_run(spark, "land-raw")
    src = _source(spark, source_dir)
    wh.write(src.table("DimProduct"), "src", "DimProduct")
    wh.write(src.table("DimProduct"), "src", "DimProduct")
    return wh.read("src", "DimProduct")


LAND_RAW_SQL = "SELECT * FROM dim_product"


def stage_overwrite_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the raw category table, then replace it (schema too) with the cleaned one."""
    wh = warehouse_for_run(spark, "stage-overwrite")
    raw = _source(spark, source_dir).table("DimProductCategory")
    wh.write(raw, "stg", "DimProductCategory")
    wh.write(P.clean_product_category(raw), "stg", "DimProductCategory")
    return wh.read("stg", "DimProductCategory")


STAGE_OVERWRITE_SQL = CLEAN_PRODUCT_CATEGORY_SQL


def publish_table_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the flattened hierarchy twice; the table holds it once, without an index column."""
    wh = warehouse_for_run(spark, "publish")
    hierarchy = hierarchy_from(_source(spark, source_dir))
    wh.write(hierarchy, "prd", PUBLISHED_NAME)
    wh.write(hierarchy, "prd", PUBLISHED_NAME)
    return wh.read("prd", PUBLISHED_NAME)


PUBLISH_TABLE_SQL = PRODUCT_HIERARCHY_SQL
FULL_REFRESH_SQL = PRODUCT_HIERARCHY_SQL
REFRESH_RESTART_SQL = PRODUCT_HIERARCHY_SQL


def export_csv_round_trip_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the cleaned product table as CSV and read it back with its schema."""
    root = new_run_dir(spark, "csv-round-trip")
    cleaned = P.clean_product(_source(spark, source_dir).given("dim_product"))
    export_csv(cleaned, root + "/public/DimProduct")
    return read_csv(spark, root + "/public/DimProduct", cleaned.schema)


EXPORT_CSV_ROUND_TRIP_SQL = CLEAN_PRODUCT_SQL


def export_row_index_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the product table with a leading 0..n-1 index by ProductKey; read index and key back."""
    root = new_run_dir(spark, "row-index")
    products = _source(spark, source_dir).given("dim_product")
    with row_indexed(products, "ProductKey") as indexed:
        export_csv(indexed, root + "/public/DimProduct")
        schema = indexed.schema
    return read_csv(spark, root + "/public/DimProduct", schema).select("row_index", "ProductKey")


EXPORT_ROW_INDEX_SQL = "SELECT row_number() OVER (ORDER BY ProductKey) - 1 AS row_index, ProductKey FROM dim_product"


def export_sales_csv_by_territory_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the sales table as CSV, one sub-folder per territory key, and read it back."""
    root = new_run_dir(spark, "sales-by-territory")
    sales = _source(spark, source_dir).given("fact_internet_sales")
    export_csv(sales, root + "/public/FactInternetSales", partition_by=["SalesTerritoryKey"])
    return read_csv(spark, root + "/public/FactInternetSales", sales.schema)


EXPORT_SALES_CSV_BY_TERRITORY_SQL = "SELECT * FROM fact_internet_sales"


def refresh_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The run report of a full refresh: table, layer, rows written and status per write."""
    wh = warehouse_for_run(spark, "refresh-report")
    return reports_frame(spark, full_refresh(_source(spark, source_dir), wh)).select("table", "layer", "rows", "status")


REFRESH_REPORT_SQL = (
    " UNION ALL ".join(
        f"SELECT 'src_{name}' AS \"table\", 'src' AS layer, (SELECT count(*) FROM {given}) AS rows, 'ok' AS status "
        f"WHERE '{name}' IN ({_FOUND_SQL})"
        for name, given in SOURCE_FILES.items()
    )
    + " UNION ALL SELECT 'stg_DimProduct', 'stg', (SELECT count(*) FROM dim_product), 'ok'"
    + " UNION ALL SELECT 'stg_DimProductSubcategory', 'stg', (SELECT count(*) FROM dim_product_subcategory), 'ok'"
    + " UNION ALL SELECT 'stg_DimProductCategory', 'stg', (SELECT count(*) FROM dim_product_category), 'ok'"
    + f" UNION ALL SELECT 'prd_DimProductCategory', 'prd', (SELECT count(*) FROM ({PRODUCT_HIERARCHY_SQL}) h), 'ok'"
)


CLUSTERED_FILES = 64


def cluster_landed_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the sales table so that lookups by customer or by order date skip most files; report each file's ranges."""
    wh = warehouse_for_run(spark, "clustered-sales")
    sales = FileSource(spark, source_dir).given("fact_internet_sales")
    wh.write(clustered(sales, "CustomerKey", "OrderDateKey", CLUSTERED_FILES), "src", "FactInternetSales")
    ranges = file_ranges(wh.read("src", "FactInternetSales"), "CustomerKey", "OrderDateKey")
    # One row per file is left here.
    return ranges.select(
        F.row_number().over(Window.orderBy("file")).alias("file_no"), "row_count", F.col("min_first").alias("min_customer"),
        F.col("max_first").alias("max_customer"), F.col("min_second").alias("min_order_date"), F.col("max_second").alias("max_order_date"),
    )
