"""Data checks: profiles, key checks, broken references and version rules.

Every check is one or two scans with aggregation or an anti/semi join; none
collects rows.  Referential checks reduce the dimension to a distinct key set
first, so a repeated lookup key can never multiply fact rows, and join fact
rows through :func:`~dimflow.operators.joins.lookup_join`, so a product that
holds a large share of the sales is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from dimflow.functions.clean import fill_value
from dimflow.operators.joins import lookup_join

LINE_COLUMNS = ("SalesOrderNumber", "SalesOrderLineNumber", "RevisionNumber")
FAR_FUTURE = "9999-12-31 23:59:59.999999"


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows and NULLs per column of one table, in one scan.

    NaN and empty strings are values, not NULLs.
    """
    total = F.count(F.lit(1))
    entries = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(name).alias("column_name"),
            total.alias("row_count"),
            F.count_if(F.col(f"`{name}`").isNull()).alias("null_count"),
        )
        for name in df.columns
    ]
    agg = df.agg(F.array(*entries).alias("profile"))
    return agg.select(F.explode("profile").alias("e")).select("e.*")


def fill_report(df: DataFrame, fills: Mapping[str, object]) -> DataFrame:
    """Per filled column: values a fill replaced and NULLs it had to leave.

    A default that cannot be cast to the column's type replaces nothing, so
    all of that column's NULLs are reported as unfilled.  One scan.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    entries = []
    for name, default in fills.items():
        dtype = types[name]
        missing = F.col(name).isNull()
        if isinstance(dtype, (DoubleType, FloatType)):
            missing = missing | F.isnan(F.col(name))
        castable = F.lit(default).try_cast(dtype).isNotNull()
        missing_n = F.count_if(missing)
        left_n = F.count_if(fill_value(F.col(name), dtype, default).isNull())
        entries.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.when(castable, missing_n).otherwise(F.lit(0).cast("bigint")).alias("filled_count"),
                left_n.alias("unfilled"),
            )
        )
    agg = df.agg(F.array(*entries).alias("report"))
    return agg.select(F.explode("report").alias("e")).select("e.*")


def duplicate_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values that occur in two or more rows; NULL keys are ignored."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
        .select(F.lit(table_name).alias("table_name"), F.col(key).cast("bigint").alias("key_value"), "row_count")
    )


def rows_without_match(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is NULL or matches no ``lookup`` row."""
    return lookup_join(df, lookup.select(key).distinct(), key, "left_anti")


def quarantine_reason(sales: DataFrame, products: DataFrame, territories: DataFrame) -> DataFrame:
    """Each sales row with ``reason``: NULL when accepted.

    ``unknown_product`` when the product key matches no product, else
    ``unknown_territory`` when the territory key is NULL or unknown.
    """
    known_products = products.select("ProductKey").distinct().withColumn("_p", F.lit(True))
    known_territories = territories.select("SalesTerritoryKey").distinct().withColumn("_t", F.lit(True))
    with_products = lookup_join(sales, known_products, "ProductKey", "left")
    # Hot territories are looked for in the sales themselves, not in a join result.
    flagged = lookup_join(with_products, known_territories, "SalesTerritoryKey", "left", hot_from=sales)
    reason = (
        F.when(F.col("_p").isNull(), F.lit("unknown_product"))
        .when(F.col("_t").isNull(), F.lit("unknown_territory"))
        .otherwise(F.lit(None).cast("string"))
    )
    return flagged.withColumn("reason", reason).select(*sales.columns, "reason")


def is_current(status: str = "Status") -> Column:
    return F.coalesce(F.col(status) == F.lit("Current"), F.lit(False))


def current_versions(products: DataFrame) -> DataFrame:
    """Per natural key, the current version with the latest start, then the largest key."""
    pick = F.max(F.struct("StartDate", "ProductKey")).alias("pick")
    return (
        products.where(is_current())
        .groupBy("ProductAlternateKey")
        .agg(pick)
        .select("ProductAlternateKey", "pick.ProductKey", "pick.StartDate")
    )


def multiple_current_versions(products: DataFrame) -> DataFrame:
    return (
        products.where(is_current())
        .groupBy("ProductAlternateKey")
        .agg(F.count(F.lit(1)).alias("current_rows"), F.max("StartDate").alias("latest_start"))
        .where(F.col("current_rows") >= 2)
    )


def products_without_current_version(products: DataFrame) -> DataFrame:
    return (
        products.groupBy("ProductAlternateKey")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.max(is_current().cast("int")).alias("_current"),
            F.max("EndDate").alias("last_end"),
        )
        .where(F.col("_current") == 0)
        .select("ProductAlternateKey", "versions", "last_end")
    )


def version_overlaps(products: DataFrame, bucket_days: int = 365) -> DataFrame:
    """Pairs of versions of one product whose validity periods share an instant.

    Periods run from StartDate (inclusive) to EndDate (exclusive, NULL open);
    empty periods overlap nothing.  Of two overlapping versions, the one that
    starts first (ties by ProductKey) still runs when the other starts, so a
    range join finds them: each period is spread over the ``bucket_days``
    time buckets it covers, the other side offers only the bucket of its
    start, and the two meet on (natural key, bucket).  Each overlapping pair
    meets in exactly one bucket, and versions that merely follow one another
    meet at most at the bucket where one ends and the next begins - so the
    candidates stay close to the real overlaps, never all pairs of a
    product with many versions.  Open periods are spread only up to the
    latest start in the table, since no version can start after it.
    """
    end = F.coalesce(F.col("EndDate"), F.lit(FAR_FUTURE).cast("timestamp_ntz"))
    periods = products.select("ProductAlternateKey", "ProductKey", "StartDate", end.alias("_end")).where(
        F.col("_end") > F.col("StartDate")
    )
    last_start = periods.agg(F.max("StartDate")).first()[0]
    if last_start is None:
        return periods.select(
            "ProductAlternateKey", F.col("ProductKey").alias("ProductKey_a"), F.col("ProductKey").alias("ProductKey_b")
        ).limit(0)

    def bucket(column: Column) -> Column:
        return F.floor(F.datediff(F.to_date(column), F.lit("1970-01-01").cast("date")) / F.lit(bucket_days)).cast("int")

    last_bucket = bucket(F.lit(last_start).cast("timestamp_ntz"))
    spans = periods.withColumn(
        "_bucket", F.explode(F.sequence(bucket(F.col("StartDate")), F.least(bucket(F.col("_end")), last_bucket)))
    ).alias("a")
    starts = periods.withColumn("_bucket", bucket(F.col("StartDate"))).alias("b")
    earlier = (F.col("a.StartDate") < F.col("b.StartDate")) | (
        (F.col("a.StartDate") == F.col("b.StartDate")) & (F.col("a.ProductKey") < F.col("b.ProductKey"))
    )
    pairs = spans.join(
        starts,
        (F.col("a.ProductAlternateKey") == F.col("b.ProductAlternateKey"))
        & (F.col("a._bucket") == F.col("b._bucket"))
        & earlier
        & (F.col("b.StartDate") < F.col("a._end")),
    )
    return pairs.select(
        F.col("a.ProductAlternateKey").alias("ProductAlternateKey"),
        F.least(F.col("a.ProductKey"), F.col("b.ProductKey")).alias("ProductKey_a"),
        F.greatest(F.col("a.ProductKey"), F.col("b.ProductKey")).alias("ProductKey_b"),
    )


def version_mismatches(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Line revisions booked to a product version not valid on the order date."""
    versions = products.select("ProductKey", "StartDate", "EndDate")
    joined = lookup_join(sales.select(*LINE_COLUMNS, "ProductKey", "OrderDate"), versions, "ProductKey")
    invalid = (F.col("OrderDate") < F.col("StartDate")) | (
        F.col("EndDate").isNotNull() & (F.col("OrderDate") >= F.col("EndDate"))
    )
    return joined.where(invalid).select(*LINE_COLUMNS, "ProductKey", "OrderDate").distinct()
