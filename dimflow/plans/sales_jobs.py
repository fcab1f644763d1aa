"""Sales fact jobs, each reading the source extracts in ``source_dir``.

Every job takes ``(spark, source_dir)`` and returns a DataFrame.  Reports
that count order lines first reduce the fact table to the latest revision of
each line.  ``*_SQL`` constants state exact results in plain SQL over the
extract tables for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.operators import checks
from dimflow.operators.merge import upsert_table
from dimflow.operators.revisions import LINE_KEY, dedupe_rows, late_lines, latest_revision, restated_lines
from dimflow.plans import sales as S
from dimflow.plans.product_jobs import PRODUCT_HIERARCHY_SQL, hierarchy_from
from dimflow.session import new_run_dir
from dimflow.sources.catalog import FileSource
from dimflow.sources.incremental import WatermarkStore, extract_increment, read_landed

def revision_order() -> list:
    """Highest revision first, then the latest change."""
    return [F.col("RevisionNumber").desc(), F.col("ModifiedDate").desc()]


def _source(spark: SparkSession, source_dir: str) -> FileSource:
    return FileSource(spark, source_dir)


def _sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return _source(spark, source_dir).given("fact_internet_sales")


LATEST_SALES_REVISION_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY SalesOrderNumber, SalesOrderLineNumber
                               ORDER BY RevisionNumber DESC, ModifiedDate DESC) AS rn
  FROM fact_internet_sales) t
WHERE rn = 1
"""


def latest_sales_revision_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest revision of each order line."""
    return latest_revision(_sales(spark, source_dir))


DEDUPE_SALES_LINES_SQL = "SELECT DISTINCT * FROM fact_internet_sales"


def dedupe_sales_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct sales row once."""
    return dedupe_rows(_sales(spark, source_dir))


SALES_BY_CATEGORY_MONTH_SQL = f"""
WITH l AS ({LATEST_SALES_REVISION_SQL}), h AS ({PRODUCT_HIERARCHY_SQL})
SELECT h.ProductCategoryName, strftime(l.OrderDate, '%Y-%m') AS order_month,
       count(*) AS order_lines, CAST(sum(l.OrderQuantity) AS BIGINT) AS order_quantity,
       CAST(sum(l.SalesAmount) AS DECIMAL(29,4)) AS sales_amount
FROM l JOIN h ON l.ProductKey = h.ProductKey
GROUP BY 1, 2
"""


def sales_by_category_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per product category and order month over the latest line revisions."""
    src = _source(spark, source_dir)
    return S.sales_by_category_month(latest_revision(src.given("fact_internet_sales")), hierarchy_from(src))


SALES_BY_TERRITORY_GROUP_SQL = f"""
WITH l AS ({LATEST_SALES_REVISION_SQL})
SELECT t.SalesTerritoryGroup, count(DISTINCT l.SalesOrderNumber) AS orders,
       CAST(sum(l.SalesAmount) AS DECIMAL(29,4)) AS sales_amount
FROM l JOIN dim_sales_territory t ON l.SalesTerritoryKey = t.SalesTerritoryKey
GROUP BY 1
"""


def sales_by_territory_group_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and sales per territory group over the latest line revisions."""
    src = _source(spark, source_dir)
    return S.sales_by_territory_group(latest_revision(src.given("fact_internet_sales")), src.given("dim_sales_territory"))


TOP_PRODUCTS_BY_REVENUE_SQL = f"""
WITH l AS ({LATEST_SALES_REVISION_SQL}),
     a AS (SELECT p.ProductAlternateKey, CAST(sum(l.SalesAmount) AS DECIMAL(29,4)) AS sales_amount
           FROM l JOIN dim_product p ON l.ProductKey = p.ProductKey GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY sales_amount DESC, ProductAlternateKey) AS INTEGER) AS rank,
       ProductAlternateKey, sales_amount
FROM a ORDER BY sales_amount DESC, ProductAlternateKey LIMIT 10
"""


def top_products_by_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten natural products with the highest sales."""
    src = _source(spark, source_dir)
    return S.top_products_by_revenue(latest_revision(src.given("fact_internet_sales")), src.given("dim_product"), 10)


CUSTOMER_ORDER_COUNTS_SQL = f"""
WITH l AS ({LATEST_SALES_REVISION_SQL})
SELECT CustomerKey, count(DISTINCT SalesOrderNumber) AS orders, count(*) AS order_lines,
       min(OrderDate) AS first_order, max(OrderDate) AS last_order
FROM l GROUP BY CustomerKey
"""


def customer_order_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, lines and first and last order date per customer."""
    return S.customer_order_counts(latest_revision(_sales(spark, source_dir)))


def approx_customers_by_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct customers per product category (all fact rows)."""
    src = _source(spark, source_dir)
    return S.approx_customers_by_category(src.given("fact_internet_sales"), hierarchy_from(src))


def approx_sales_quantiles_by_territory_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of line sales per territory key."""
    return S.approx_sales_quantiles_by_territory(_sales(spark, source_dir))


def approx_distinct_orders_by_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct orders per order month."""
    return S.approx_distinct_orders_by_month(_sales(spark, source_dir))


def sample_sales_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """A 1% Bernoulli sample of sales rows with a fixed seed."""
    return S.sample_lines(_sales(spark, source_dir), 0.01, seed=42)


LATE_SALES_LINES_SQL = """
SELECT DISTINCT SalesOrderNumber, SalesOrderLineNumber, RevisionNumber, OrderDate, ModifiedDate,
       CAST(floor((epoch_us(ModifiedDate) - epoch_us(OrderDate)) / 86400000000.0) AS INTEGER) AS days_late
FROM fact_internet_sales
WHERE ModifiedDate > OrderDate + INTERVAL 30 DAY
"""


def late_sales_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line revisions changed more than 30 days after the order date."""
    return late_lines(_sales(spark, source_dir), 30)


RESTATED_SALES_LINES_SQL = """
SELECT SalesOrderNumber, SalesOrderLineNumber, count(DISTINCT RevisionNumber) AS revisions,
       arg_max(SalesAmount, (-RevisionNumber, ModifiedDate)) AS first_amount,
       arg_max(SalesAmount, (RevisionNumber, ModifiedDate)) AS last_amount
FROM fact_internet_sales GROUP BY 1, 2 HAVING count(DISTINCT RevisionNumber) >= 2
"""


def restated_sales_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with two or more revisions, first and latest amount."""
    return restated_lines(_sales(spark, source_dir))


SALES_WITH_PRODUCT_HIERARCHY_SQL = f"""
WITH h AS ({PRODUCT_HIERARCHY_SQL})
SELECT f.SalesOrderNumber, f.SalesOrderLineNumber, f.RevisionNumber, f.ProductKey, f.SalesAmount,
       h.ProductName, h.ProductSubcategoryName, h.ProductCategoryName
FROM fact_internet_sales f JOIN h ON f.ProductKey = h.ProductKey
"""


def sales_with_product_hierarchy_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sales row with its product, subcategory and category names."""
    src = _source(spark, source_dir)
    return S.sales_with_hierarchy(src.given("fact_internet_sales"), hierarchy_from(src))


SALES_WITH_TERRITORY_SQL = """
SELECT f.SalesOrderNumber, f.SalesOrderLineNumber, f.RevisionNumber, f.SalesTerritoryKey, f.SalesAmount,
       t.SalesTerritoryRegion, t.SalesTerritoryCountry, t.SalesTerritoryGroup
FROM fact_internet_sales f JOIN dim_sales_territory t ON f.SalesTerritoryKey = t.SalesTerritoryKey
"""


def sales_with_territory_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sales row with its territory region, country and group."""
    src = _source(spark, source_dir)
    return S.sales_with_territory(src.given("fact_internet_sales"), src.given("dim_sales_territory"))


SALES_ORPHAN_PRODUCTS_SQL = """
SELECT DISTINCT SalesOrderNumber, SalesOrderLineNumber, RevisionNumber, ProductKey
FROM fact_internet_sales f
WHERE NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.ProductKey = f.ProductKey)
"""


def sales_orphan_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line revisions whose product key is not in the product dimension."""
    src = _source(spark, source_dir)
    sales = src.given("fact_internet_sales").select(*S.LINE_COLUMNS, "ProductKey")
    return checks.rows_without_match(sales, src.given("dim_product"), "ProductKey").select(*S.LINE_COLUMNS, "ProductKey").distinct()


SALES_VERSION_MISMATCH_SQL = """
SELECT DISTINCT f.SalesOrderNumber, f.SalesOrderLineNumber, f.RevisionNumber, f.ProductKey, f.OrderDate
FROM fact_internet_sales f JOIN dim_product p ON f.ProductKey = p.ProductKey
WHERE f.OrderDate < p.StartDate OR (p.EndDate IS NOT NULL AND f.OrderDate >= p.EndDate)
"""


def sales_version_mismatch_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line revisions booked to a product version not valid on the order date."""
    src = _source(spark, source_dir)
    return checks.version_mismatches(src.given("fact_internet_sales"), src.given("dim_product"))


QUARANTINE_BAD_SALES_SQL = """
SELECT f.SalesOrderNumber, f.SalesOrderLineNumber, f.RevisionNumber,
       CASE WHEN NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.ProductKey = f.ProductKey) THEN 'unknown_product'
            WHEN f.SalesTerritoryKey IS NULL
              OR NOT EXISTS (SELECT 1 FROM dim_sales_territory t WHERE t.SalesTerritoryKey = f.SalesTerritoryKey)
            THEN 'unknown_territory' END AS reason
FROM fact_internet_sales f
"""


def quarantine_bad_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split sales rows into accepted and quarantined tables by their references."""
    src = _source(spark, source_dir)
    path = new_run_dir(spark, "quarantine")
    S.write_routed(checks.quarantine_reason(src.given("fact_internet_sales"), src.given("dim_product"), src.given("dim_sales_territory")), path)
    return S.read_routed(spark, path)


MERGE_CUTOFF = "2023-01-01 00:00:00"


def merge_sales_upsert_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the rows changed since the cutoff into the latest-revision table of earlier rows.

    The target starts as the latest revision per line over rows changed
    before the cutoff; the batch (rows changed at or after it) is merged by
    line key, then merged a second time to show the merge is idempotent.
    """
    sales = _sales(spark, source_dir)
    cutoff = F.lit(MERGE_CUTOFF).cast("timestamp_ntz")
    path = new_run_dir(spark, "merge-upsert") + "/src_FactInternetSales"
    table = upsert_table(spark, path, LINE_KEY, revision_order())
    table.add(sales.where(F.col("ModifiedDate") < cutoff))
    batch = sales.where(F.col("ModifiedDate") >= cutoff)
    table.add(batch)
    table.add(batch)
    return table.read()


FIRST_EXTRACT_BOUND = "2021-01-01 00:00:00"
STOPPED_EXTRACT_BOUND = "2023-01-01 00:00:00"


def incremental_sales_extract_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three incremental runs, the second stopped before storing its watermark.

    The first run lands rows changed up to 2021-01-01; the second lands up to
    2023-01-01 but stops before its watermark is stored; the third resumes
    from the stored watermark up to the latest change in the source.  The
    landed table read back holds every source row exactly once.
    """
    sales = _sales(spark, source_dir)
    root = new_run_dir(spark, "incremental")
    target = root + "/src_FactInternetSales"
    marks = WatermarkStore(spark, root + "/watermarks/FactInternetSales")
    extract_increment(sales, target, marks, FIRST_EXTRACT_BOUND)
    extract_increment(sales, target, marks, STOPPED_EXTRACT_BOUND, stop_before_commit=True)
    latest_change = sales.agg(F.max("ModifiedDate").cast("string")).first()[0]
    extract_increment(sales, target, marks, latest_change)
    return read_landed(spark, target, marks)


ALL_SALES_SQL = "SELECT * FROM fact_internet_sales"

SALES_SHIPPED_LATE_BY_TERRITORY_SQL = f"""
WITH l AS ({LATEST_SALES_REVISION_SQL})
SELECT t.SalesTerritoryGroup, strftime(l.OrderDate, '%Y-%m') AS order_month,
       count(*) AS shipped_lines, count(*) FILTER (WHERE l.ShipDate > l.DueDate) AS late_lines
FROM l JOIN dim_sales_territory t ON l.SalesTerritoryKey = t.SalesTerritoryKey
WHERE l.ShipDate IS NOT NULL
GROUP BY 1, 2
"""


def sales_shipped_late_by_territory_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines shipped after their due date, per territory group and order month."""
    src = _source(spark, source_dir)
    return S.shipped_late_by_territory_group(latest_revision(src.given("fact_internet_sales")), src.given("dim_sales_territory"))


SALES_BY_PRODUCT_LINE_MONTH_SQL = f"""
WITH l AS ({LATEST_SALES_REVISION_SQL}), h AS ({PRODUCT_HIERARCHY_SQL})
SELECT h.ProductLine, strftime(l.OrderDate, '%Y-%m') AS order_month, count(*) AS order_lines,
       CAST(sum(l.SalesAmount) AS DECIMAL(29,4)) AS sales_amount
FROM l JOIN h ON l.ProductKey = h.ProductKey
GROUP BY 1, 2
"""


def sales_by_product_line_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines and sales per product line and order month over the latest line revisions."""
    src = _source(spark, source_dir)
    return S.sales_by_product_line_month(latest_revision(src.given("fact_internet_sales")), hierarchy_from(src))
