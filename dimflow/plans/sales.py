"""Sales reports over the fact table.

Row-level joins of fact rows to a dimension go through
:func:`~dimflow.operators.joins.lookup_join`, which splits hot keys.  Each
report aggregates before it joins: the fact rows are first reduced to
one row (or one sketch) per product, order or territory with map-side
partial aggregation, and only that small result meets the dimension.  A
best-selling product that holds a large share of all rows therefore never
lands on one task, and the dimension join moves a fraction of the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimflow.operators.joins import lookup_join

LINE_COLUMNS = ("SalesOrderNumber", "SalesOrderLineNumber", "RevisionNumber")


def order_month(column: str = "OrderDate"):
    return F.date_format(F.col(column), "yyyy-MM")


def sales_by_category_month(latest: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Lines, quantity and sales per product category and order month."""
    per_product = latest.groupBy("ProductKey", order_month().alias("order_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("OrderQuantity").alias("quantity"),
        F.sum("SalesAmount").alias("amount"),
    )
    joined = per_product.join(hierarchy.select("ProductKey", "ProductCategoryName"), "ProductKey")
    return joined.groupBy("ProductCategoryName", "order_month").agg(
        F.sum("lines").cast("bigint").alias("order_lines"),
        F.sum("quantity").cast("bigint").alias("order_quantity"),
        F.sum("amount").cast("decimal(29,4)").alias("sales_amount"),
    )


def sales_by_territory_group(latest: DataFrame, territories: DataFrame) -> DataFrame:
    """Distinct orders and sales per territory group; unknown territories drop."""
    per_order = latest.groupBy("SalesTerritoryKey", "SalesOrderNumber").agg(F.sum("SalesAmount").alias("amount"))
    joined = per_order.join(territories.select("SalesTerritoryKey", "SalesTerritoryGroup"), "SalesTerritoryKey")
    return joined.groupBy("SalesTerritoryGroup").agg(
        F.count_distinct("SalesOrderNumber").alias("orders"),
        F.sum("amount").cast("decimal(29,4)").alias("sales_amount"),
    )


def top_products_by_revenue(latest: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` natural products with the highest sales, all versions together.

    Ranked by sales descending, ties by ``ProductAlternateKey``; planned as a
    top-k so only ``n`` rows per task reach the final step.
    """
    per_version = latest.groupBy("ProductKey").agg(F.sum("SalesAmount").alias("amount"))
    per_product = (
        per_version.join(products.select("ProductKey", "ProductAlternateKey"), "ProductKey")
        .groupBy("ProductAlternateKey")
        .agg(F.sum("amount").cast("decimal(29,4)").alias("sales_amount"))
    )
    order = [F.col("sales_amount").desc(), F.col("ProductAlternateKey").asc()]
    top = per_product.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "ProductAlternateKey", "sales_amount"
    )


def customer_order_counts(latest: DataFrame) -> DataFrame:
    """Orders, lines and first and last order date per customer."""
    return latest.groupBy("CustomerKey").agg(
        F.count_distinct("SalesOrderNumber").alias("orders"),
        F.count(F.lit(1)).alias("order_lines"),
        F.min("OrderDate").alias("first_order"),
        F.max("OrderDate").alias("last_order"),
    )


def approx_customers_by_category(sales: DataFrame, hierarchy: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct customers per category.

    A HyperLogLog sketch of customers is built per product (merged map-side),
    the sketches are joined to the hierarchy and unioned per category.  At
    ``lg_config_k=14`` the relative standard error is about 0.8%.
    """
    sketches = sales.groupBy("ProductKey").agg(F.hll_sketch_agg("CustomerKey", lg_config_k).alias("sketch"))
    joined = sketches.join(hierarchy.select("ProductKey", "ProductCategoryName"), "ProductKey")
    return joined.groupBy("ProductCategoryName").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).alias("customers")
    )


def approx_sales_quantiles_by_territory(sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line sales per territory.

    ``percentile_approx`` keeps a bounded quantile summary per group and
    merges summaries across tasks, so a dominant territory costs no more
    memory than a small one.  Rank error is at most ``1/accuracy`` of the
    group's rows.
    """
    q = F.percentile_approx(F.col("SalesAmount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        sales.where(F.col("SalesTerritoryKey").isNotNull())
        .groupBy("SalesTerritoryKey")
        .agg(q.alias("q"))
        .select("SalesTerritoryKey", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def approx_distinct_orders_by_month(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct orders per order month (HyperLogLog++, ``rsd`` relative error)."""
    return sales.groupBy(order_month().alias("order_month")).agg(
        F.approx_count_distinct("SalesOrderNumber", rsd).alias("orders")
    )


def sample_lines(sales: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each row kept independently with probability ``fraction`` (Bernoulli sample).

    A hash of the seed, the file and the row's place in it decides, so the sample
    stays the same however the files are split into tasks.  ``sales`` must be read
    from files.
    """
    draw = F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index")
    return sales.where(F.pmod(draw, F.lit(2**31)) < F.lit(int(fraction * 2**31)))


def sales_with_hierarchy(sales: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Each sales row with its product, subcategory and category names."""
    names = hierarchy.select("ProductKey", "ProductName", "ProductSubcategoryName", "ProductCategoryName")
    return lookup_join(sales.select(*LINE_COLUMNS, "ProductKey", "SalesAmount"), names, "ProductKey").select(
        *LINE_COLUMNS, "ProductKey", "SalesAmount", "ProductName", "ProductSubcategoryName", "ProductCategoryName"
    )


def sales_with_territory(sales: DataFrame, territories: DataFrame) -> DataFrame:
    """Each sales row with its territory region, country and group."""
    names = territories.select("SalesTerritoryKey", "SalesTerritoryRegion", "SalesTerritoryCountry", "SalesTerritoryGroup")
    return lookup_join(sales.select(*LINE_COLUMNS, "SalesTerritoryKey", "SalesAmount"), names, "SalesTerritoryKey").select(
        *LINE_COLUMNS, "SalesTerritoryKey", "SalesAmount", "SalesTerritoryRegion", "SalesTerritoryCountry", "SalesTerritoryGroup"
    )


def shipped_late_by_territory_group(latest: DataFrame, territories: DataFrame) -> DataFrame:
    """Per territory group and order month, lines shipped after their due date.

    ``late_lines`` counts lines with ShipDate after DueDate, ``shipped_lines``
    all lines with a ship date; unshipped lines and unknown territories are
    left out.  Aggregated per territory key first, then joined.
    """
    shipped = latest.where(F.col("ShipDate").isNotNull())
    per_key = shipped.groupBy("SalesTerritoryKey", order_month().alias("order_month")).agg(
        F.count(F.lit(1)).alias("shipped"),
        F.count_if(F.col("ShipDate") > F.col("DueDate")).alias("late"),
    )
    return (
        per_key.join(territories.select("SalesTerritoryKey", "SalesTerritoryGroup"), "SalesTerritoryKey")
        .groupBy("SalesTerritoryGroup", "order_month")
        .agg(F.sum("shipped").cast("bigint").alias("shipped_lines"), F.sum("late").cast("bigint").alias("late_lines"))
    )


def sales_by_product_line_month(latest: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Lines and sales per product line (as cleaned) and order month, published products only."""
    per_product = latest.groupBy("ProductKey", order_month().alias("order_month")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("SalesAmount").alias("amount")
    )
    return (
        per_product.join(hierarchy.select("ProductKey", "ProductLine"), "ProductKey")
        .groupBy("ProductLine", "order_month")
        .agg(F.sum("lines").cast("bigint").alias("order_lines"), F.sum("amount").cast("decimal(29,4)").alias("sales_amount"))
    )


def write_routed(flagged: DataFrame, path: str) -> None:
    """Write rows into one folder per ``reason`` under ``path``, in a single pass.

    Accepted rows have no reason: they land in Spark's folder for NULL, with
    exactly their own columns.
    """
    flagged.write.mode("overwrite").partitionBy("reason").parquet(path)


def read_routed(spark: SparkSession, path: str) -> DataFrame:
    """The line columns and reason of all routed rows; the reason is NULL for accepted ones."""
    return spark.read.parquet(path).select(*LINE_COLUMNS, F.col("reason").cast("string").alias("reason"))
