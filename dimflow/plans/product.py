"""Product dimension jobs: clean the three product tables and flatten them.

The three cleaning steps differ only in their rules, so each is a
:class:`~dimflow.functions.CleanSpec`.  The hierarchy joins products to
subcategories and then to categories; both lookups are fixed-size tables, so
the joins are planned as broadcast hash joins and the product table is never
shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.functions.clean import CleanSpec, clean, fill_value
from dimflow.operators.joins import flatten, join_on

# The 25 product columns the staged table keeps, in order.
PRODUCT_COLUMNS = (
    "ProductKey",
    "ProductAlternateKey",
    "ProductSubcategoryKey",
    "WeightUnitMeasureCode",
    "SizeUnitMeasureCode",
    "EnglishProductName",
    "StandardCost",
    "FinishedGoodsFlag",
    "Color",
    "SafetyStockLevel",
    "ReorderPoint",
    "ListPrice",
    "Size",
    "SizeRange",
    "Weight",
    "DaysToManufacture",
    "ProductLine",
    "DealerPrice",
    "Class",
    "Style",
    "ModelName",
    "EnglishDescription",
    "StartDate",
    "EndDate",
    "Status",
)

# Defaults for NULLs in the product table, by input column name.  Each is cast
# to the column's type; 'N/A' cannot become a timestamp, so EndDate keeps NULL.
PRODUCT_FILLS = {
    "ProductSubcategoryKey": 0,
    "SizeUnitMeasureCode": "",
    "StandardCost": 0,
    "ListPrice": 0,
    "ProductLine": 0,
    "Class": "N/A",
    "Style": "N/A",
    "Size": "N/A",
    "ModelName": "N/A",
    "EnglishDescription": "N/A",
    "DealerPrice": 0,
    "Weight": 0,
    "EndDate": "N/A",
}

PRODUCT_RENAMES = {"EnglishDescription": "Description", "EnglishProductName": "ProductName"}

PRODUCT_SPEC = CleanSpec(PRODUCT_COLUMNS, PRODUCT_FILLS, PRODUCT_RENAMES)

CATEGORY_SPEC = CleanSpec(
    ("ProductCategoryKey", "ProductCategoryAlternateKey", "EnglishProductCategoryName"),
    renames={"EnglishProductCategoryName": "ProductCategoryName"},
)

SUBCATEGORY_SPEC = CleanSpec(
    ("ProductSubcategoryKey", "EnglishProductSubcategoryName", "ProductSubcategoryAlternateKey", "ProductCategoryKey"),
    renames={"EnglishProductSubcategoryName": "ProductSubcategoryName"},
)

# Source table name -> cleaning rules of its staged table.
CLEAN_SPECS = {
    "DimProduct": PRODUCT_SPEC,
    "DimProductSubcategory": SUBCATEGORY_SPEC,
    "DimProductCategory": CATEGORY_SPEC,
}


def clean_product(raw: DataFrame) -> DataFrame:
    return clean(raw, PRODUCT_SPEC)


def clean_product_category(raw: DataFrame) -> DataFrame:
    return clean(raw, CATEGORY_SPEC)


def clean_product_subcategory(raw: DataFrame) -> DataFrame:
    return clean(raw, SUBCATEGORY_SPEC)


def product_hierarchy(products: DataFrame, subcategories: DataFrame, categories: DataFrame) -> DataFrame:
    """Cleaned products with their subcategory and category, 30 columns.

    Inner joins: products without a matching subcategory, or whose
    subcategory has no matching category, drop; NULL keys never match.
    """
    return flatten(products, [(subcategories, "ProductSubcategoryKey"), (categories, "ProductCategoryKey")])


def current_only(hierarchy: DataFrame) -> DataFrame:
    """Rows whose Status is exactly 'Current'."""
    return hierarchy.where(F.col("Status") == F.lit("Current"))


def products_with_subcategory(products: DataFrame, subcategories: DataFrame) -> DataFrame:
    """Cleaned products joined to cleaned subcategories on the subcategory key."""
    return join_on(products.select("ProductKey", "ProductSubcategoryKey"), subcategories.select("ProductSubcategoryKey", "ProductSubcategoryName"), "ProductSubcategoryKey")


def snowflake_names(raw_products: DataFrame, raw_subcategories: DataFrame, raw_categories: DataFrame) -> DataFrame:
    """Raw products with their raw subcategory and category names."""
    joined = flatten(
        raw_products.select("ProductKey", "ProductSubcategoryKey"),
        [
            (raw_subcategories.select("ProductSubcategoryKey", "EnglishProductSubcategoryName", "ProductCategoryKey"), "ProductSubcategoryKey"),
            (raw_categories.select("ProductCategoryKey", "EnglishProductCategoryName"), "ProductCategoryKey"),
        ],
    )
    return joined.select("ProductKey", "EnglishProductSubcategoryName", "EnglishProductCategoryName")


def dropped_from_hierarchy(raw_products: DataFrame, subcategories: DataFrame, categories: DataFrame) -> DataFrame:
    """Cleaned products the hierarchy leaves out, with the reason.

    ``no_subcategory`` when the raw key was NULL (and the filled 0 matched
    nothing), ``unknown_subcategory`` when no subcategory has the key,
    ``unknown_category`` when the subcategory has no matching category.
    The lookups are reduced to distinct key sets, so a repeated lookup key
    cannot repeat a product here.
    """
    key_type = raw_products.schema["ProductSubcategoryKey"].dataType
    cleaned = raw_products.select(
        "ProductKey",
        fill_value(F.col("ProductSubcategoryKey"), key_type, PRODUCT_FILLS["ProductSubcategoryKey"]).alias("ProductSubcategoryKey"),
        F.col("ProductSubcategoryKey").isNull().alias("_raw_null"),
    )
    known_sub = subcategories.select("ProductSubcategoryKey").distinct().withColumn("_known_sub", F.lit(True))
    with_cat = (
        subcategories.join(categories.select("ProductCategoryKey").distinct(), "ProductCategoryKey", "left_semi")
        .select("ProductSubcategoryKey")
        .distinct()
        .withColumn("_has_cat", F.lit(True))
    )
    flagged = (
        cleaned.join(known_sub, "ProductSubcategoryKey", "left")
        .join(with_cat, "ProductSubcategoryKey", "left")
    )
    reason = (
        F.when(F.col("_raw_null"), F.lit("no_subcategory"))
        .when(F.col("_known_sub").isNull(), F.lit("unknown_subcategory"))
        .otherwise(F.lit("unknown_category"))
    )
    return flagged.where(F.col("_has_cat").isNull()).select("ProductKey", "ProductSubcategoryKey", reason.alias("reason"))
