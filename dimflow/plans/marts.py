"""Published tables and reports that combine sales with product history, customers and dates.

Reports take order lines at their latest revision.  They reduce the lines with
partial aggregation before any join, so a best-selling product or a customer
with a large share of all lines is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimflow.operators.joins import lookup_join
from dimflow.operators.revisions import LINE_KEY
from dimflow.plans.sales import order_month
from dimflow.session import stage

MISSING = "N/A"
#: The columns of order lines that sales_mart and customer_profiles read.
MART_INPUT = (*LINE_KEY, "CustomerKey", "OrderDate", "ProductKey", "SalesTerritoryKey", "OrderQuantity", "SalesAmount")
PROFILE_INPUT = ("CustomerKey", "SalesOrderNumber", "ProductKey", "OrderDate", "SalesAmount")


def _or_missing(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(MISSING)).alias(column)


def repair_versions(products: DataFrame) -> DataFrame:
    """The product dimension with periods that never overlap; ``changed`` marks mended rows.

    A version ends where the next one of its product starts, or earlier if it
    says so itself.  Only versions without an end are current.
    """
    versions = Window.partitionBy("ProductAlternateKey").orderBy("StartDate", "ProductKey")
    # least() skips NULLs, so an open end gives way to the next start.
    end = F.least(F.col("EndDate"), F.lead("StartDate").over(versions))
    repaired = products.withColumn("_end", end).withColumn("_status", F.when(F.col("_end").isNull(), F.lit("Current")))
    changed = ~(F.col("_end").eqNullSafe(F.col("EndDate")) & F.col("_status").eqNullSafe(F.col("Status")))
    new = {"EndDate": F.col("_end").alias("EndDate"), "Status": F.col("_status").alias("Status")}
    return repaired.select(*[new.get(c, F.col(c)) for c in products.columns], changed.alias("changed"))


def version_on_date(booked: DataFrame, versions: DataFrame) -> DataFrame:
    """For each (ProductKey, OrderDate), the product version valid on that date as ``valid_key``.

    ``versions`` is a repaired dimension.  Its periods do not overlap, so only
    the version started last can hold a date.  One sorted pass per product
    finds it, without pairing dates and versions.  ``valid_key`` is NULL if
    no version holds the date.
    """
    dates = booked.distinct().join(versions.select("ProductKey", "ProductAlternateKey"), "ProductKey").select(
        "ProductAlternateKey", F.col("OrderDate").alias("at"), F.lit(1).alias("is_date"), "ProductKey",
        F.lit(None).cast(versions.schema["EndDate"].dataType).alias("EndDate"),
    )
    starts = versions.select("ProductAlternateKey", F.col("StartDate").alias("at"), F.lit(0).alias("is_date"), "ProductKey", "EndDate")
    so_far = Window.partitionBy("ProductAlternateKey").orderBy("at", "is_date", "ProductKey").rowsBetween(Window.unboundedPreceding, 0)
    started = F.last(F.when(F.col("is_date") == 0, F.struct("ProductKey", "EndDate")), ignorenulls=True).over(so_far)
    found = starts.unionByName(dates).withColumn("started", started).where(F.col("is_date") == 1)
    holds = F.col("started.EndDate").isNull() | (F.col("at") < F.col("started.EndDate"))
    return found.select("ProductKey", F.col("at").alias("OrderDate"), F.when(holds, F.col("started.ProductKey")).alias("valid_key"))


def sales_mart(latest: DataFrame, products: DataFrame, cleaned: DataFrame, hierarchy: DataFrame, territories: DataFrame) -> DataFrame:
    """Every order line with the product version valid on its order date, its category and its country.

    Lines whose product has no version on that date keep the booked key.
    Names without a match are ``N/A``; no line is lost.
    """
    booked = latest.select("ProductKey", "OrderDate").distinct()
    valid = version_on_date(booked, repair_versions(products))
    names = cleaned.select("ProductKey", "ProductName").join(
        hierarchy.select("ProductKey", "ProductSubcategoryName", "ProductCategoryName"), "ProductKey", "left"
    )
    resolved = (
        valid.select(F.col("ProductKey").alias("booked_key"), "OrderDate", F.coalesce("valid_key", "ProductKey").alias("ProductKey"))
        .join(names, "ProductKey", "left")
        .withColumnRenamed("ProductKey", "valid_key")
        .withColumnsRenamed({"booked_key": "ProductKey"})
    )
    lines = latest.select(*MART_INPUT)
    countries = territories.select("SalesTerritoryKey", "SalesTerritoryCountry")
    joined = lookup_join(lines.join(resolved, ["ProductKey", "OrderDate"], "left"), countries, "SalesTerritoryKey", "left", hot_from=lines)
    return joined.select(
        *LINE_KEY, "CustomerKey", "OrderDate", F.coalesce("valid_key", "ProductKey").alias("ProductKey"),
        *[_or_missing(c) for c in ("ProductName", "ProductSubcategoryName", "ProductCategoryName", "SalesTerritoryCountry")],
        "OrderQuantity", "SalesAmount",
    )


def close_restatements(sales: DataFrame, days: int = 5) -> DataFrame:
    """Sales per order month as known ``days`` days after its end, and as known now.

    ``late_lines`` were unknown at the close; ``restated_lines`` had another
    amount then.  ``sales`` holds every revision; copies are dropped first.
    """
    revisions = sales.select(*LINE_KEY, "RevisionNumber", "ModifiedDate", "OrderDate", "SalesAmount").distinct()
    newest_first = Window.partitionBy(*LINE_KEY).orderBy(F.desc("RevisionNumber"), F.desc("ModifiedDate"))
    order_date = F.first("OrderDate").over(newest_first)
    month_end = F.add_months(F.trunc(F.col("ordered"), "month"), 1)
    close = F.date_add(month_end, days).cast("timestamp_ntz")
    recency = F.struct("RevisionNumber", "ModifiedDate")
    known = F.col("ModifiedDate") < close
    lines = revisions.withColumn("ordered", order_date).groupBy(*LINE_KEY, order_month("ordered").alias("order_month")).agg(
        F.max_by("SalesAmount", recency).alias("current"),
        F.max_by("SalesAmount", F.when(known, recency)).alias("closed"),
        F.count_if(known).alias("known"),
    )
    return lines.groupBy("order_month").agg(
        F.coalesce(F.sum("closed"), F.lit(0)).cast("decimal(29,4)").alias("closed_amount"),
        F.sum("current").cast("decimal(29,4)").alias("current_amount"),
        F.count_if(F.col("known") == 0).alias("late_lines"),
        F.count_if((F.col("known") > 0) & (F.col("closed") != F.col("current"))).alias("restated_lines"),
    )


def customer_profiles(latest: DataFrame, customers: DataFrame, territories: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """One row per known or buying customer: name, home, purchases and best category."""
    per_order = latest.groupBy("CustomerKey", "SalesOrderNumber").agg(
        F.sum("SalesAmount").alias("amount"), F.min("OrderDate").alias("first"), F.max("OrderDate").alias("last")
    )
    purchases = per_order.groupBy("CustomerKey").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("sales_amount"),
        F.min("first").alias("first_order"), F.max("last").alias("last_order"),
    )
    per_category = (
        latest.groupBy("CustomerKey", "ProductKey").agg(F.sum("SalesAmount").alias("amount"))
        .join(hierarchy.select("ProductKey", "ProductCategoryName"), "ProductKey")
        .groupBy("CustomerKey", "ProductCategoryName").agg(F.sum("amount").alias("amount"))
    )
    best = per_category.groupBy("CustomerKey").agg(
        F.min_by("ProductCategoryName", F.struct(-F.col("amount"), F.col("ProductCategoryName"))).alias("top_category")
    )
    part = lambda c: F.nullif(F.trim(F.col(c)), F.lit(""))
    home = customers.join(territories.select("SalesTerritoryKey", "SalesTerritoryCountry"), "SalesTerritoryKey", "left").select(
        "CustomerKey", F.nullif(F.concat_ws(" ", part("FirstName"), part("LastName")), F.lit("")).alias("name"), "City", "SalesTerritoryCountry"
    )
    return home.join(purchases, "CustomerKey", "full").join(best, "CustomerKey", "left").select(
        "CustomerKey", *[_or_missing(c) for c in ("name", "City", "SalesTerritoryCountry")],
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("sales_amount", F.lit(0)).cast("decimal(29,4)").alias("sales_amount"),
        "first_order", "last_order", _or_missing("top_category"),
    )


def fiscal_comparison(latest: DataFrame, dates: DataFrame) -> DataFrame:
    """Sales per fiscal period, the same period a year earlier, and the fiscal year so far.

    Lines without a fiscal period count as year 0, period 0.
    """
    per_day = latest.groupBy("OrderDateKey").agg(F.sum("SalesAmount").alias("amount"))
    dated = per_day.join(dates.select(F.col("DateKey").alias("OrderDateKey"), "FiscalYear", "FiscalPeriod"), "OrderDateKey", "left")
    placed = F.col("FiscalYear").isNotNull() & F.col("FiscalPeriod").isNotNull()
    period = [F.when(placed, F.col(c)).otherwise(F.lit(0)).cast("int").alias(c) for c in ("FiscalYear", "FiscalPeriod")]
    totals = dated.select(*period, "amount").groupBy("FiscalYear", "FiscalPeriod").agg(F.sum("amount").cast("decimal(29,4)").alias("sales_amount"))
    # At most a few rows per fiscal year are left here.
    year_before = Window.partitionBy("FiscalPeriod").orderBy("FiscalYear").rangeBetween(-1, -1)
    year_so_far = Window.partitionBy("FiscalYear").orderBy("FiscalPeriod").rowsBetween(Window.unboundedPreceding, 0)
    return totals.select(
        "FiscalYear", "FiscalPeriod", "sales_amount",
        F.sum("sales_amount").over(year_before).cast("decimal(29,4)").alias("prior_year_amount"),
        F.sum("sales_amount").over(year_so_far).cast("decimal(29,4)").alias("year_to_date_amount"),
    )


def retention(latest: DataFrame, customers: DataFrame, territories: DataFrame) -> DataFrame:
    """Per home country and quarter of first purchase, the customers who buy in each later quarter."""
    bought = latest.select("CustomerKey", (F.year("OrderDate") * 4 + F.quarter("OrderDate") - 1).alias("quarter")).distinct()
    first = F.min("quarter").over(Window.partitionBy("CustomerKey"))
    home = customers.join(territories, "SalesTerritoryKey").select("CustomerKey", F.col("SalesTerritoryCountry").alias("country"))
    counts = (
        bought.withColumn("first", first).join(home, "CustomerKey", "left")
        .groupBy(F.coalesce("country", F.lit(MISSING)).alias("country"), "first", (F.col("quarter") - F.col("first")).alias("quarters_later"))
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    cohort = F.concat(F.floor(F.col("first") / 4).cast("string"), F.lit("-Q"), (F.col("first") % 4 + 1).cast("string"))
    everyone = F.max(F.when(F.col("quarters_later") == 0, F.col("customers"))).over(Window.partitionBy("country", "first"))
    return counts.select("country", cohort.alias("cohort"), F.col("quarters_later").cast("int").alias("quarters_later"), "customers", everyone.alias("cohort_customers"))


def bought_together(latest: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs of products found in the same order, and how much more often than by chance (``lift``).

    An order is reduced to its different products before they are paired.  These are
    stored once, as they are read four times.
    """
    lines = latest.select("SalesOrderNumber", "ProductKey").distinct()
    baskets = lines.join(products.select("ProductKey", "ProductAlternateKey"), "ProductKey").select("SalesOrderNumber", "ProductAlternateKey").distinct()
    baskets, _ = stage(baskets, "baskets")
    orders = baskets.agg(F.count_distinct("SalesOrderNumber")).first()[0]
    per_product = baskets.groupBy("ProductAlternateKey").agg(F.count(F.lit(1)).alias("orders"))
    a = baskets.withColumnRenamed("ProductAlternateKey", "product_a")
    b = baskets.withColumnRenamed("ProductAlternateKey", "product_b")
    pairs = (
        a.join(b, "SalesOrderNumber").where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    )
    for side in ("a", "b"):
        pairs = pairs.join(per_product.withColumnsRenamed({"ProductAlternateKey": f"product_{side}", "orders": f"orders_{side}"}), f"product_{side}")
    lift = F.col("orders_together").cast("double") * F.lit(float(orders)) / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


CUBE = ("ProductCategoryName", "SalesTerritoryCountry", "order_year")
CUBE_ROWS_PER_TASK = 1_000_000


def _distinct_per_part(mart: DataFrame, key: str, name: str, tasks: int) -> DataFrame:
    """How many values of ``key`` occur in each part of the cube.

    The parts in which a value occurs are gathered per value, so the rows to count are
    no longer distinct ones and add up where they lie.
    """
    columns = ["_category", "_country", "_year"]
    rows = mart.select(key, *[c.alias(n) for c, n in zip((*map(F.col, CUBE[:2]), F.year("OrderDate")), columns)]).where(F.col(key).isNotNull())
    # Dealt by all columns first: a customer with a large share of all lines is spread over many tasks.
    occurs = rows.repartition(tasks, key, *columns).distinct()
    per_value = occurs.repartition(tasks, key).groupBy(key).agg(F.collect_set(F.struct(*columns)).alias("_at"))
    missing = lambda c: F.lit(None).cast(occurs.schema[c].dataType)
    # grouping_id has a bit for each column that is left out, the first column's being the highest.
    part = lambda at, level: F.struct(F.lit(level).cast("bigint").alias("level"), *[
        (missing(c) if level & (4 >> i) else at[c]).alias(n) for i, (c, n) in enumerate(zip(columns, CUBE))])
    parts = F.array_distinct(F.flatten(F.transform("_at", lambda at: F.array(*[part(at, level) for level in range(8)]))))
    return per_value.select(F.explode(parts).alias("_part")).groupBy("_part").agg(F.count(F.lit(1)).alias(name)).select("_part.*", name)


def sales_cube(mart: DataFrame, rows_per_task: int = CUBE_ROWS_PER_TASK) -> DataFrame:
    """Lines, orders, customers and sales for every subset of category, country and year.

    A column outside the subset is NULL.  ``level`` is the subset's ``grouping_id``: it
    tells these totals from rows whose own value is NULL.  Orders and customers
    count once per row of the result.  They are counted in one task per
    ``rows_per_task`` lines, so a task's memory does not grow with the table.
    """
    tasks = max(int(mart.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-mart.count() // rows_per_task))
    totals = mart.groupBy(*CUBE[:2], F.year("OrderDate").alias("order_year")).agg(F.count(F.lit(1)).alias("lines"), F.sum("SalesAmount").alias("amount"))
    totals = totals.cube(*CUBE).agg(F.grouping_id().alias("level"), F.sum("lines").alias("order_lines"), F.sum("amount").alias("sales_amount"))
    rows = totals.unionByName(_distinct_per_part(mart, "SalesOrderNumber", "orders", tasks), allowMissingColumns=True)
    rows = rows.unionByName(_distinct_per_part(mart, "CustomerKey", "customers", tasks), allowMissingColumns=True)
    count = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
    return rows.groupBy(*CUBE, "level").agg(
        *map(count, ("order_lines", "orders", "customers")), F.sum("sales_amount").cast("decimal(29,4)").alias("sales_amount")
    )


def change_drivers(mart: DataFrame, products: DataFrame) -> DataFrame:
    """Per category and year, the year before and what moved sales since: quantity, price, or the range of products.

    A product sold in both years (both quantities above 0) moves sales by its
    quantity at the old price, and by its price at the new quantity.  Any other product counts as a
    change of the range.  Versions of a product count together, and so do all lines of unknown products.
    """
    amount = "decimal(29,4)"
    sold = mart.groupBy("ProductCategoryName", "ProductKey", F.year("OrderDate").alias("order_year")).agg(
        F.sum("OrderQuantity").alias("q"), F.sum("SalesAmount").alias("a")
    )
    sold = sold.join(products.select("ProductKey", "ProductAlternateKey"), "ProductKey", "left")
    sold = sold.groupBy("ProductCategoryName", "ProductAlternateKey", "order_year").agg(F.sum("q").alias("q"), F.sum("a").cast(amount).alias("a"))
    # Each year's sales count as this year's, and as those of the year before the next one.
    this = sold.select("*", F.lit(0).alias("q0"), F.lit(0).cast(amount).alias("a0"), F.lit(1).alias("own"))
    before = sold.select(
        "ProductCategoryName", "ProductAlternateKey", (F.col("order_year") + 1).alias("order_year"), F.lit(0).alias("q"),
        F.lit(0).cast(amount).alias("a"), F.col("q").alias("q0"), F.col("a").alias("a0"), F.lit(0).alias("own"),
    )
    both = this.unionByName(before).groupBy("ProductCategoryName", "ProductAlternateKey", "order_year").agg(
        *[F.sum(c).alias(c) for c in ("q", "q0", "own")], *[F.sum(c).cast(amount).alias(c) for c in ("a", "a0")]
    )
    stayed = (F.col("q") > 0) & (F.col("q0") > 0)
    a, a0, q, q0 = (F.col(c).cast("double") for c in ("a", "a0", "q", "q0"))
    total = lambda value: F.coalesce(F.sum(value), F.lit(0))
    return both.groupBy("ProductCategoryName", "order_year").agg(
        total("a0").cast(amount).alias("prior_amount"), total("a").cast(amount).alias("sales_amount"),
        total(F.when(stayed, (q - q0) * a0 / q0)).cast("double").alias("quantity_effect"),
        total(F.when(stayed, a - q * a0 / q0)).cast("double").alias("price_effect"),
        total(F.when(~stayed, F.col("a") - F.col("a0"))).cast(amount).alias("range_effect"), F.sum("own").alias("own"),
    ).where("own > 0").drop("own")  # years without sales have no row


def order_backlog(latest: DataFrame) -> DataFrame:
    """Open order lines on every day from the first to the last order: their number, orders, value, and those overdue.

    A line is open from its order date to the day before its shipment.  Lines
    only mark the days on which they come and go; running totals do the rest, so
    the cost does not follow how long lines stay open.
    """
    day = lambda c: F.to_date(c)
    lines = latest.select(
        "SalesOrderNumber", day("OrderDate").alias("opened"), day("ShipDate").alias("closed"), day("DueDate").alias("due"), "SalesAmount"
    ).where("closed IS NULL OR closed > opened")
    overdue = F.greatest("opened", F.date_add("due", 1))
    # An order is open while any of its lines is: its lines' periods all begin on the order date.
    orders = lines.groupBy("SalesOrderNumber", "opened").agg(F.when(F.count_if(F.col("closed").isNull()) == 0, F.max("closed")).alias("closed"))
    parts = [
        (lines, "opened", "closed", {"open_lines": F.lit(1), "open_amount": F.col("SalesAmount")}),
        (lines.withColumn("late", overdue).where("due IS NOT NULL AND (closed IS NULL OR late < closed)"), "late", "closed", {"overdue_lines": F.lit(1)}),
        (orders, "opened", "closed", {"open_orders": F.lit(1)}),
    ]
    kinds = {"open_lines": "bigint", "open_orders": "bigint", "open_amount": "decimal(29,4)", "overdue_lines": "bigint"}
    span = latest.agg(F.min(day("OrderDate")).alias("first"), F.max(day("OrderDate")).alias("last")).where("first IS NOT NULL")
    moves = span.select(F.explode(F.sequence("first", "last")).alias("day"), *[F.lit(0).cast(t).alias(c) for c, t in kinds.items()])
    for rows, start, end, values in parts:
        for when, sign in ((start, 1), (end, -1)):
            change = [(values[c] * sign if c in values else F.lit(0)).cast(t).alias(c) for c, t in kinds.items()]
            moves = moves.unionByName(rows.where(F.col(when).isNotNull()).select(F.col(when).alias("day"), *change))
    per_day = moves.groupBy("day").agg(*[F.sum(c).cast(t).alias(c) for c, t in kinds.items()])
    # One row per calendar day is left here.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    totals = per_day.select("day", *[F.sum(c).over(so_far).cast(t).alias(c) for c, t in kinds.items()])
    return totals.join(F.broadcast(span), (F.col("day") >= F.col("first")) & (F.col("day") <= F.col("last"))).select("day", *kinds)
