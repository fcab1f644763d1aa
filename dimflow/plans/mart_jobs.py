"""Jobs that publish sales marts and reports, each reading the source extracts in ``source_dir``.

``*_SQL`` constants state exact results in plain SQL over the extract tables
for the tests.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from dimflow.operators.revisions import latest_revision
from dimflow.plans import marts as M
from dimflow.plans.product import clean_product
from dimflow.plans.product_jobs import CLEAN_PRODUCT_SQL, PRODUCT_HIERARCHY_SQL, hierarchy_from, warehouse_for_run
from dimflow.plans.sales_jobs import LATEST_SALES_REVISION_SQL
from dimflow.session import stage, unstage
from dimflow.sources.catalog import FileSource


def _latest(src: FileSource) -> DataFrame:
    return latest_revision(src.given("fact_internet_sales"))


def _publish(spark: SparkSession, src: FileSource, columns: Sequence[str], build: Callable[[DataFrame], DataFrame], name: str) -> DataFrame:
    """Write the table that ``build`` makes of the latest lines, and read it back.

    Such a table needs the lines several times.  Their few ``columns`` are stored
    once, so that the whole sales table is shuffled by line only once.
    """
    lines, staged_at = stage(_latest(src).select(*columns), "latest-lines")
    try:
        wh = warehouse_for_run(spark, "published")
        wh.write(build(lines), "prd", name)
        return wh.read("prd", name)
    finally:
        unstage(spark, staged_at)


REPAIR_PRODUCT_HISTORY_SQL = """
WITH v AS (SELECT *, lead(StartDate) OVER (PARTITION BY ProductAlternateKey ORDER BY StartDate, ProductKey) AS next_start FROM dim_product),
     r AS (SELECT *, least(coalesce(EndDate, next_start), coalesce(next_start, EndDate)) AS new_end FROM v)
SELECT ProductKey, ProductAlternateKey, StartDate, new_end AS EndDate,
       CASE WHEN new_end IS NULL THEN 'Current' END AS Status,
       new_end IS DISTINCT FROM EndDate OR (CASE WHEN new_end IS NULL THEN 'Current' END) IS DISTINCT FROM Status AS changed
FROM r
"""


def repair_product_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the product dimension with mended version periods; report each row's period and whether it changed."""
    repaired = M.repair_versions(FileSource(spark, source_dir).given("dim_product"))
    warehouse_for_run(spark, "product-history").write(repaired.drop("changed"), "stg", "DimProductHistory")
    return repaired.select("ProductKey", "ProductAlternateKey", "StartDate", "EndDate", "Status", "changed")


PUBLISH_SALES_MART_SQL = f"""
WITH l AS ({LATEST_SALES_REVISION_SQL}), r AS ({REPAIR_PRODUCT_HISTORY_SQL}), c AS ({CLEAN_PRODUCT_SQL}), h AS ({PRODUCT_HIERARCHY_SQL}),
     k AS (SELECT l.*, coalesce((SELECT max(v.ProductKey) FROM r b JOIN r v ON b.ProductAlternateKey = v.ProductAlternateKey
                                 WHERE b.ProductKey = l.ProductKey AND v.StartDate <= l.OrderDate
                                   AND (v.EndDate IS NULL OR l.OrderDate < v.EndDate)), l.ProductKey) AS valid_key FROM l)
SELECT k.SalesOrderNumber, k.SalesOrderLineNumber, k.CustomerKey, k.OrderDate, k.valid_key AS ProductKey,
       coalesce(c.ProductName, 'N/A') AS ProductName, coalesce(h.ProductSubcategoryName, 'N/A') AS ProductSubcategoryName,
       coalesce(h.ProductCategoryName, 'N/A') AS ProductCategoryName, coalesce(t.SalesTerritoryCountry, 'N/A') AS SalesTerritoryCountry,
       k.OrderQuantity, k.SalesAmount
FROM k LEFT JOIN c ON c.ProductKey = k.valid_key LEFT JOIN h ON h.ProductKey = k.valid_key
       LEFT JOIN dim_sales_territory t ON t.SalesTerritoryKey = k.SalesTerritoryKey
"""


def _published_mart(spark: SparkSession, src: FileSource) -> DataFrame:
    products = src.given("dim_product")
    cleaned, hierarchy, territories = clean_product(products), hierarchy_from(src), src.given("dim_sales_territory")
    return _publish(spark, src, M.MART_INPUT, lambda lines: M.sales_mart(lines, products, cleaned, hierarchy, territories), "FactInternetSales")


def publish_sales_mart_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish every order line with its valid product version, category and country."""
    return _published_mart(spark, FileSource(spark, source_dir))


SALES_CLOSE_RESTATEMENTS_SQL = f"""
WITH c AS ({LATEST_SALES_REVISION_SQL}),
     k AS (SELECT f.*, row_number() OVER (PARTITION BY f.SalesOrderNumber, f.SalesOrderLineNumber
                                          ORDER BY f.RevisionNumber DESC, f.ModifiedDate DESC) AS rn
           FROM fact_internet_sales f JOIN c USING (SalesOrderNumber, SalesOrderLineNumber)
           WHERE f.ModifiedDate < date_trunc('month', c.OrderDate) + INTERVAL 1 MONTH + INTERVAL 5 DAY)
SELECT strftime(c.OrderDate, '%Y-%m') AS order_month, CAST(coalesce(sum(k.SalesAmount), 0) AS DECIMAL(29,4)) AS closed_amount,
       CAST(sum(c.SalesAmount) AS DECIMAL(29,4)) AS current_amount, count(*) FILTER (WHERE k.rn IS NULL) AS late_lines,
       count(*) FILTER (WHERE k.SalesAmount <> c.SalesAmount) AS restated_lines
FROM c LEFT JOIN k ON k.SalesOrderNumber = c.SalesOrderNumber AND k.SalesOrderLineNumber = c.SalesOrderLineNumber AND k.rn = 1
GROUP BY 1
"""


def sales_close_restatements_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How late and restated lines moved each month after its closing."""
    return M.close_restatements(FileSource(spark, source_dir).given("fact_internet_sales"))


CUSTOMER_PROFILE_SQL = f"""
WITH l AS ({LATEST_SALES_REVISION_SQL}), h AS ({PRODUCT_HIERARCHY_SQL}),
     s AS (SELECT CustomerKey, count(DISTINCT SalesOrderNumber) AS orders, sum(SalesAmount) AS amount,
                  min(OrderDate) AS first_order, max(OrderDate) AS last_order FROM l GROUP BY 1),
     g AS (SELECT l.CustomerKey, h.ProductCategoryName, row_number() OVER (
             PARTITION BY l.CustomerKey ORDER BY sum(l.SalesAmount) DESC, h.ProductCategoryName) AS rn
           FROM l JOIN h ON l.ProductKey = h.ProductKey GROUP BY 1, 2)
SELECT coalesce(c.CustomerKey, s.CustomerKey) AS CustomerKey,
       coalesce(nullif(trim(concat_ws(' ', nullif(trim(c.FirstName), ''), nullif(trim(c.LastName), ''))), ''), 'N/A') AS name,
       coalesce(c.City, 'N/A') AS City, coalesce(t.SalesTerritoryCountry, 'N/A') AS SalesTerritoryCountry,
       coalesce(s.orders, 0) AS orders, CAST(coalesce(s.amount, 0) AS DECIMAL(29,4)) AS sales_amount,
       s.first_order, s.last_order, coalesce(g.ProductCategoryName, 'N/A') AS top_category
FROM dim_customer c FULL JOIN s ON c.CustomerKey = s.CustomerKey
     LEFT JOIN dim_sales_territory t ON t.SalesTerritoryKey = c.SalesTerritoryKey
     LEFT JOIN g ON g.CustomerKey = s.CustomerKey AND g.rn = 1
"""


def customer_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish one row per customer with name, home and purchase history."""
    src = FileSource(spark, source_dir)
    customers, territories, hierarchy = src.given("dim_customer"), src.given("dim_sales_territory"), hierarchy_from(src)
    return _publish(spark, src, M.PROFILE_INPUT, lambda lines: M.customer_profiles(lines, customers, territories, hierarchy), "DimCustomer")


FISCAL_SALES_COMPARISON_SQL = f"""
WITH l AS ({LATEST_SALES_REVISION_SQL}),
     s AS (SELECT CASE WHEN d.FiscalPeriod IS NULL OR d.FiscalYear IS NULL THEN 0 ELSE d.FiscalYear END AS FiscalYear,
                  CASE WHEN d.FiscalPeriod IS NULL OR d.FiscalYear IS NULL THEN 0 ELSE d.FiscalPeriod END AS FiscalPeriod,
                  CAST(sum(l.SalesAmount) AS DECIMAL(29,4)) AS sales_amount
           FROM l LEFT JOIN dim_date d ON d.DateKey = l.OrderDateKey GROUP BY 1, 2)
SELECT s.FiscalYear, s.FiscalPeriod, s.sales_amount, p.sales_amount AS prior_year_amount,
       (SELECT CAST(sum(y.sales_amount) AS DECIMAL(29,4)) FROM s y
        WHERE y.FiscalYear = s.FiscalYear AND y.FiscalPeriod <= s.FiscalPeriod) AS year_to_date_amount
FROM s LEFT JOIN s p ON p.FiscalYear = s.FiscalYear - 1 AND p.FiscalPeriod = s.FiscalPeriod
"""


def fiscal_sales_comparison_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per fiscal period beside the year before and the year so far."""
    src = FileSource(spark, source_dir)
    return M.fiscal_comparison(_latest(src), src.given("dim_date"))


CUSTOMER_RETENTION_SQL = f"""
WITH l AS ({LATEST_SALES_REVISION_SQL}),
     q AS (SELECT DISTINCT CustomerKey, year(OrderDate) * 4 + quarter(OrderDate) - 1 AS q FROM l),
     f AS (SELECT CustomerKey, min(q) AS first FROM q GROUP BY 1),
     m AS (SELECT f.CustomerKey, f.first, coalesce(t.SalesTerritoryCountry, 'N/A') AS country
           FROM f LEFT JOIN dim_customer c ON c.CustomerKey = f.CustomerKey
                  LEFT JOIN dim_sales_territory t ON t.SalesTerritoryKey = c.SalesTerritoryKey)
SELECT m.country, (m.first // 4) || '-Q' || (m.first % 4 + 1) AS cohort, CAST(q.q - m.first AS INTEGER) AS quarters_later,
       count(*) AS customers, (SELECT count(*) FROM m o WHERE o.country = m.country AND o.first = m.first) AS cohort_customers
FROM m JOIN q ON q.CustomerKey = m.CustomerKey GROUP BY m.country, m.first, q.q
"""


def customer_retention_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many customers of each first quarter buy again in later quarters."""
    src = FileSource(spark, source_dir)
    return M.retention(_latest(src), src.given("dim_customer"), src.given("dim_sales_territory"))


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH l AS ({LATEST_SALES_REVISION_SQL}),
     o AS (SELECT DISTINCT l.SalesOrderNumber AS n, p.ProductAlternateKey AS k FROM l JOIN dim_product p ON p.ProductKey = l.ProductKey),
     c AS (SELECT k, count(*) AS orders FROM o GROUP BY 1),
     t AS (SELECT a.k AS a, b.k AS b, count(*) AS together FROM o a JOIN o b ON a.n = b.n AND a.k < b.k GROUP BY 1, 2)
SELECT t.a AS product_a, t.b AS product_b, t.together AS orders_together, x.orders AS orders_a, y.orders AS orders_b,
       CAST(t.together AS DOUBLE) * (SELECT count(DISTINCT n) FROM o) / (CAST(x.orders AS DOUBLE) * y.orders) AS lift
FROM t JOIN c x ON x.k = t.a JOIN c y ON y.k = t.b
"""


def products_bought_together_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product pairs of the same order, with how much more often than by chance they meet."""
    src = FileSource(spark, source_dir)
    return M.bought_together(_latest(src), src.given("dim_product"))


SALES_CUBE_SQL = f"""
WITH m AS ({PUBLISH_SALES_MART_SQL})
SELECT ProductCategoryName, SalesTerritoryCountry, CAST(year(OrderDate) AS INTEGER) AS order_year, count(*) AS order_lines,
       count(DISTINCT SalesOrderNumber) AS orders, count(DISTINCT CustomerKey) AS customers, CAST(sum(SalesAmount) AS DECIMAL(29,4)) AS sales_amount
FROM m GROUP BY CUBE (ProductCategoryName, SalesTerritoryCountry, CAST(year(OrderDate) AS INTEGER))
"""


def sales_cube_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, customers and sales by category, country and year, at every level of detail."""
    return M.sales_cube(_published_mart(spark, FileSource(spark, source_dir))).drop("level")


SALES_CHANGE_DRIVERS_SQL = f"""
WITH m AS ({PUBLISH_SALES_MART_SQL}),
     s AS (SELECT m.ProductCategoryName AS c, coalesce(p.ProductAlternateKey, '') AS k, year(m.OrderDate) AS y, sum(m.OrderQuantity) AS q, sum(m.SalesAmount) AS a
           FROM m LEFT JOIN dim_product p USING (ProductKey) GROUP BY ALL),
     b AS (SELECT coalesce(n.c, o.c) AS c, coalesce(n.y, o.y + 1) AS y, coalesce(n.q, 0) AS q, coalesce(n.a, 0) AS a, coalesce(o.q, 0) AS q0, coalesce(o.a, 0) AS a0
           FROM s n FULL JOIN s o ON n.c = o.c AND n.k = o.k AND n.y = o.y + 1)
SELECT c AS ProductCategoryName, CAST(y AS INTEGER) AS order_year, CAST(sum(a0) AS DECIMAL(29,4)) AS prior_amount, CAST(sum(a) AS DECIMAL(29,4)) AS sales_amount,
       coalesce(sum(CAST(q - q0 AS DOUBLE) * a0 / q0) FILTER (WHERE q > 0 AND q0 > 0), 0) AS quantity_effect,
       coalesce(sum(a - CAST(q AS DOUBLE) * a0 / q0) FILTER (WHERE q > 0 AND q0 > 0), 0) AS price_effect,
       CAST(coalesce(sum(a - a0) FILTER (WHERE NOT (q > 0 AND q0 > 0)), 0) AS DECIMAL(29,4)) AS range_effect
FROM b WHERE (c, y) IN (SELECT (c, y) FROM s) GROUP BY c, y
"""


def sales_change_drivers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How quantity, price and the range of products moved each category's sales since the year before."""
    src = FileSource(spark, source_dir)
    return M.change_drivers(_published_mart(spark, src), src.given("dim_product"))


OPEN_ORDER_BACKLOG_SQL = f"""
WITH l AS ({LATEST_SALES_REVISION_SQL}),
     d AS (SELECT CAST(unnest(generate_series(min(CAST(OrderDate AS DATE)), max(CAST(OrderDate AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day FROM l)
SELECT d.day, count(l.SalesOrderNumber) AS open_lines, count(DISTINCT l.SalesOrderNumber) AS open_orders,
       CAST(coalesce(sum(l.SalesAmount), 0) AS DECIMAL(29,4)) AS open_amount, count(*) FILTER (WHERE CAST(l.DueDate AS DATE) < d.day) AS overdue_lines
FROM d LEFT JOIN l ON CAST(l.OrderDate AS DATE) <= d.day AND (l.ShipDate IS NULL OR CAST(l.ShipDate AS DATE) > d.day)
GROUP BY d.day
"""


def open_order_backlog_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines waiting for shipment on each day."""
    return M.order_backlog(_latest(FileSource(spark, source_dir)))
