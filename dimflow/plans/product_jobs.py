"""Product dimension jobs, each reading the source extracts in ``source_dir``.

Every job takes ``(spark, source_dir)`` and returns a DataFrame.  Jobs that
store a layer table write it into a fresh warehouse folder under the
session's shared work folder and return the table read back.  The ``*_SQL``
constants state the same results in plain SQL over the extract tables; the
tests run them with DuckDB and compare.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.functions.clean import cast_columns, clean, fill_nulls, head, keep_values, project, rename
from dimflow.operators import checks
from dimflow.operators.joins import join_on
from dimflow.plans import product as P
from dimflow.session import new_run_dir
from dimflow.sources.catalog import SOURCE_FILES, FileSource
from dimflow.sources.warehouse import Warehouse


def _source(spark: SparkSession, source_dir: str) -> FileSource:
    return FileSource(spark, source_dir)


def warehouse_for_run(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(spark, new_run_dir(spark, label) + "/warehouse")


def cleaned_tables(src: FileSource) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        P.clean_product(src.given("dim_product")),
        P.clean_product_subcategory(src.given("dim_product_subcategory")),
        P.clean_product_category(src.given("dim_product_category")),
    )


def hierarchy_from(src: FileSource) -> DataFrame:
    return P.product_hierarchy(*cleaned_tables(src))


CLEAN_PRODUCT_SQL = """
SELECT ProductKey, ProductAlternateKey,
       COALESCE(ProductSubcategoryKey, 0) AS ProductSubcategoryKey,
       WeightUnitMeasureCode,
       COALESCE(SizeUnitMeasureCode, '') AS SizeUnitMeasureCode,
       EnglishProductName AS ProductName,
       COALESCE(StandardCost, CAST(0 AS DECIMAL(19,4))) AS StandardCost,
       FinishedGoodsFlag, Color, SafetyStockLevel, ReorderPoint,
       COALESCE(ListPrice, CAST(0 AS DECIMAL(19,4))) AS ListPrice,
       COALESCE(Size, 'N/A') AS Size,
       SizeRange,
       COALESCE(CASE WHEN isnan(Weight) THEN NULL ELSE Weight END, 0.0) AS Weight,
       DaysToManufacture,
       COALESCE(ProductLine, '0') AS ProductLine,
       COALESCE(DealerPrice, CAST(0 AS DECIMAL(19,4))) AS DealerPrice,
       COALESCE(Class, 'N/A') AS Class,
       COALESCE(Style, 'N/A') AS Style,
       COALESCE(ModelName, 'N/A') AS ModelName,
       COALESCE(EnglishDescription, 'N/A') AS Description,
       StartDate, EndDate, Status
FROM dim_product
"""

CLEAN_PRODUCT_CATEGORY_SQL = """
SELECT ProductCategoryKey, ProductCategoryAlternateKey, EnglishProductCategoryName AS ProductCategoryName
FROM dim_product_category
"""

CLEAN_PRODUCT_SUBCATEGORY_SQL = """
SELECT ProductSubcategoryKey, EnglishProductSubcategoryName AS ProductSubcategoryName,
       ProductSubcategoryAlternateKey, ProductCategoryKey
FROM dim_product_subcategory
"""

PRODUCT_HIERARCHY_SQL = f"""
WITH p AS ({CLEAN_PRODUCT_SQL}), s AS ({CLEAN_PRODUCT_SUBCATEGORY_SQL}), k AS ({CLEAN_PRODUCT_CATEGORY_SQL})
SELECT p.*, s.ProductSubcategoryName, s.ProductSubcategoryAlternateKey, s.ProductCategoryKey,
       k.ProductCategoryAlternateKey, k.ProductCategoryName
FROM p JOIN s ON p.ProductSubcategoryKey = s.ProductSubcategoryKey
       JOIN k ON s.ProductCategoryKey = k.ProductCategoryKey
"""

PRODUCT_HIERARCHY_CURRENT_SQL = f"SELECT * FROM ({PRODUCT_HIERARCHY_SQL}) h WHERE Status = 'Current'"


def clean_product_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the product dimension and store it as ``stg_DimProduct``."""
    wh = warehouse_for_run(spark, "clean-product")
    wh.write(P.clean_product(_source(spark, source_dir).given("dim_product")), "stg", "DimProduct")
    return wh.read("stg", "DimProduct")


def clean_product_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the category dimension and store it as ``stg_DimProductCategory``."""
    wh = warehouse_for_run(spark, "clean-category")
    wh.write(P.clean_product_category(_source(spark, source_dir).given("dim_product_category")), "stg", "DimProductCategory")
    return wh.read("stg", "DimProductCategory")


def clean_product_subcategory_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the subcategory dimension and store it as ``stg_DimProductSubcategory``."""
    wh = warehouse_for_run(spark, "clean-subcategory")
    raw = _source(spark, source_dir).given("dim_product_subcategory")
    wh.write(P.clean_product_subcategory(raw), "stg", "DimProductSubcategory")
    return wh.read("stg", "DimProductSubcategory")


def product_hierarchy_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flatten products, subcategories and categories; publish ``prd_DimProductCategory``."""
    wh = warehouse_for_run(spark, "hierarchy")
    wh.write(hierarchy_from(_source(spark, source_dir)), "prd", "DimProductCategory")
    return wh.read("prd", "DimProductCategory")


def product_hierarchy_current_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flattened hierarchy restricted to current product versions."""
    return P.current_only(hierarchy_from(_source(spark, source_dir)))


PROJECT_COLUMNS_SQL = "SELECT ProductKey, EnglishProductName FROM dim_product"


def project_columns_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Projection with a repeated name: ProductKey, EnglishProductName, ProductKey."""
    return project(_source(spark, source_dir).given("dim_product"), ["ProductKey", "EnglishProductName", "ProductKey"])


RENAME_COLUMNS_SQL = """
SELECT ProductCategoryKey, ProductCategoryAlternateKey, EnglishProductCategoryName AS ProductCategoryName,
       SpanishProductCategoryName, FrenchProductCategoryName
FROM dim_product_category
"""


def rename_columns_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rename by mapping; the unknown source name is ignored."""
    df = _source(spark, source_dir).given("dim_product_category")
    return rename(df, {"EnglishProductCategoryName": "ProductCategoryName", "NoSuchColumn": "Other"})


FILL_NULLS_SQL = """
SELECT ProductKey,
       COALESCE(CASE WHEN isnan(Weight) THEN NULL ELSE Weight END, 0.0) AS Weight,
       COALESCE(ProductLine, '0') AS ProductLine,
       COALESCE(Size, 'N/A') AS Size,
       EndDate
FROM dim_product
"""


def fill_nulls_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill Weight, ProductLine, Size and EndDate; EndDate's default cannot be cast."""
    df = _source(spark, source_dir).given("dim_product").select("ProductKey", "Weight", "ProductLine", "Size", "EndDate")
    return fill_nulls(df, {"Weight": 0, "ProductLine": 0, "Size": "N/A", "EndDate": "N/A"})


FILTER_IN_LIST_SQL = "SELECT ProductKey, ProductAlternateKey, Color FROM dim_product WHERE Color IN ('Black', 'Red')"


def filter_in_list_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products whose Color is exactly 'Black' or 'Red'."""
    df = _source(spark, source_dir).given("dim_product")
    return keep_values(df, "Color", ["Black", "Red"]).select("ProductKey", "ProductAlternateKey", "Color")


CAST_COLUMNS_SQL = """
SELECT CAST(ProductCategoryKey AS INTEGER) AS ProductCategoryKey,
       CAST(ProductCategoryAlternateKey AS FLOAT) AS ProductCategoryAlternateKey,
       EnglishProductCategoryName
FROM dim_product_category
"""


def cast_columns_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category key to int and alternate key to float, in place."""
    df = _source(spark, source_dir).given("dim_product_category")
    df = df.select("ProductCategoryKey", "ProductCategoryAlternateKey", "EnglishProductCategoryName")
    return cast_columns(df, {"ProductCategoryKey": "int", "ProductCategoryAlternateKey": "float"})


INNER_JOIN_SQL = f"""
WITH p AS ({CLEAN_PRODUCT_SQL}), s AS ({CLEAN_PRODUCT_SUBCATEGORY_SQL})
SELECT p.ProductKey, p.ProductSubcategoryKey, s.ProductSubcategoryName
FROM p JOIN s ON p.ProductSubcategoryKey = s.ProductSubcategoryKey
"""


def inner_join_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned products joined to cleaned subcategories."""
    products, subcategories, _ = cleaned_tables(_source(spark, source_dir))
    return P.products_with_subcategory(products, subcategories)


SNOWFLAKE_JOIN_SQL = """
SELECT p.ProductKey, s.EnglishProductSubcategoryName, c.EnglishProductCategoryName
FROM dim_product p
JOIN dim_product_subcategory s ON p.ProductSubcategoryKey = s.ProductSubcategoryKey
JOIN dim_product_category c ON s.ProductCategoryKey = c.ProductCategoryKey
"""


def snowflake_join_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw product -> subcategory -> category, by chained inner joins."""
    src = _source(spark, source_dir)
    return P.snowflake_names(src.given("dim_product"), src.given("dim_product_subcategory"), src.given("dim_product_category"))


JOIN_SUFFIXES_SQL = """
SELECT s.ProductSubcategoryKey, s.ProductCategoryKey,
       s.EnglishProductSubcategoryName AS name_x, c.EnglishProductCategoryName AS name_y
FROM dim_product_subcategory s JOIN dim_product_category c ON s.ProductCategoryKey = c.ProductCategoryKey
"""


def join_suffixes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both sides carry ``name``; the join suffixes it ``_x`` and ``_y``."""
    src = _source(spark, source_dir)
    left = src.given("dim_product_subcategory").select(
        "ProductSubcategoryKey", F.col("EnglishProductSubcategoryName").alias("name"), "ProductCategoryKey"
    )
    right = src.given("dim_product_category").select("ProductCategoryKey", F.col("EnglishProductCategoryName").alias("name"))
    return join_on(left, right, "ProductCategoryKey").select("ProductSubcategoryKey", "ProductCategoryKey", "name_x", "name_y")


LIMIT_ROWS_SQL = "SELECT ProductKey, ProductAlternateKey, EnglishProductName FROM dim_product ORDER BY ProductKey LIMIT 10"


def limit_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten products with the smallest ProductKey."""
    df = _source(spark, source_dir).given("dim_product").select("ProductKey", "ProductAlternateKey", "EnglishProductName")
    return head(df, 10, ["ProductKey"])


CURRENT_PRODUCT_VERSIONS_SQL = """
SELECT ProductAlternateKey, ProductKey, StartDate FROM (
  SELECT ProductAlternateKey, ProductKey, StartDate,
         row_number() OVER (PARTITION BY ProductAlternateKey ORDER BY StartDate DESC, ProductKey DESC) AS rn
  FROM dim_product WHERE Status = 'Current') t
WHERE rn = 1
"""


def current_product_versions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per natural key, the version marked current (latest start, then largest key)."""
    return checks.current_versions(_source(spark, source_dir).given("dim_product"))


CATEGORY_PRODUCT_COUNTS_SQL = f"""
SELECT ProductCategoryName, count(*) AS versions, count(DISTINCT ProductAlternateKey) AS products
FROM ({PRODUCT_HIERARCHY_SQL}) h GROUP BY ProductCategoryName
"""


def category_product_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versions and distinct natural products per category of the published hierarchy."""
    return hierarchy_from(_source(spark, source_dir)).groupBy("ProductCategoryName").agg(
        F.count(F.lit(1)).alias("versions"), F.count_distinct("ProductAlternateKey").alias("products")
    )


PRODUCTS_WITHOUT_SUBCATEGORY_SQL = "SELECT ProductKey, ProductAlternateKey FROM dim_product WHERE ProductSubcategoryKey IS NULL"


def products_without_subcategory_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products whose subcategory key is missing (the cleaning fills it with 0)."""
    df = _source(spark, source_dir).given("dim_product")
    return df.where(F.col("ProductSubcategoryKey").isNull()).select("ProductKey", "ProductAlternateKey")


HIERARCHY_DROPPED_PRODUCTS_SQL = f"""
WITH p AS (SELECT ProductKey, COALESCE(ProductSubcategoryKey, 0) AS ProductSubcategoryKey,
                  ProductSubcategoryKey IS NULL AS raw_null FROM dim_product),
     s AS (SELECT DISTINCT ProductSubcategoryKey FROM dim_product_subcategory),
     sc AS (SELECT DISTINCT s.ProductSubcategoryKey FROM dim_product_subcategory s
            JOIN dim_product_category c ON s.ProductCategoryKey = c.ProductCategoryKey)
SELECT p.ProductKey, p.ProductSubcategoryKey,
       CASE WHEN p.raw_null THEN 'no_subcategory'
            WHEN p.ProductSubcategoryKey NOT IN (SELECT ProductSubcategoryKey FROM s) THEN 'unknown_subcategory'
            ELSE 'unknown_category' END AS reason
FROM p WHERE p.ProductSubcategoryKey NOT IN (SELECT ProductSubcategoryKey FROM sc)
"""


def hierarchy_dropped_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned products the hierarchy leaves out, with the reason."""
    src = _source(spark, source_dir)
    _, subcategories, categories = cleaned_tables(src)
    return P.dropped_from_hierarchy(src.given("dim_product"), subcategories, categories)


SUBCATEGORIES_WITHOUT_CATEGORY_SQL = """
SELECT s.ProductSubcategoryKey, s.ProductCategoryKey FROM dim_product_subcategory s
WHERE s.ProductCategoryKey IS NULL
   OR NOT EXISTS (SELECT 1 FROM dim_product_category c WHERE c.ProductCategoryKey = s.ProductCategoryKey)
"""


def subcategories_without_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subcategories whose category key is NULL or unknown."""
    src = _source(spark, source_dir)
    subs = src.given("dim_product_subcategory").select("ProductSubcategoryKey", "ProductCategoryKey")
    return checks.rows_without_match(subs, src.given("dim_product_category"), "ProductCategoryKey").select(
        "ProductSubcategoryKey", "ProductCategoryKey"
    )


MULTIPLE_CURRENT_VERSIONS_SQL = """
SELECT ProductAlternateKey, count(*) AS current_rows, max(StartDate) AS latest_start
FROM dim_product WHERE Status = 'Current' GROUP BY ProductAlternateKey HAVING count(*) >= 2
"""


def multiple_current_versions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Natural keys with two or more versions marked current."""
    return checks.multiple_current_versions(_source(spark, source_dir).given("dim_product"))


PRODUCTS_WITHOUT_CURRENT_VERSION_SQL = """
SELECT ProductAlternateKey, count(*) AS versions, max(EndDate) AS last_end
FROM dim_product GROUP BY ProductAlternateKey
HAVING count(*) FILTER (WHERE Status = 'Current') = 0
"""


def products_without_current_version_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Natural keys none of whose versions is marked current."""
    return checks.products_without_current_version(_source(spark, source_dir).given("dim_product"))


PRODUCT_VERSION_OVERLAPS_SQL = """
SELECT a.ProductAlternateKey, a.ProductKey AS ProductKey_a, b.ProductKey AS ProductKey_b
FROM dim_product a JOIN dim_product b
  ON a.ProductAlternateKey = b.ProductAlternateKey AND a.ProductKey < b.ProductKey
WHERE a.StartDate < COALESCE(b.EndDate, TIMESTAMP '9999-12-31 23:59:59')
  AND b.StartDate < COALESCE(a.EndDate, TIMESTAMP '9999-12-31 23:59:59')
  AND a.StartDate < COALESCE(a.EndDate, TIMESTAMP '9999-12-31 23:59:59')
  AND b.StartDate < COALESCE(b.EndDate, TIMESTAMP '9999-12-31 23:59:59')
"""


def product_version_overlaps_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of versions of one product with overlapping validity."""
    return checks.version_overlaps(_source(spark, source_dir).given("dim_product"))


FILL_REPORT_SQL = """
SELECT * FROM (VALUES
  ('ProductSubcategoryKey', (SELECT count(*) FROM dim_product WHERE ProductSubcategoryKey IS NULL), 0),
  ('SizeUnitMeasureCode', (SELECT count(*) FROM dim_product WHERE SizeUnitMeasureCode IS NULL), 0),
  ('StandardCost', (SELECT count(*) FROM dim_product WHERE StandardCost IS NULL), 0),
  ('ListPrice', (SELECT count(*) FROM dim_product WHERE ListPrice IS NULL), 0),
  ('ProductLine', (SELECT count(*) FROM dim_product WHERE ProductLine IS NULL), 0),
  ('Class', (SELECT count(*) FROM dim_product WHERE Class IS NULL), 0),
  ('Style', (SELECT count(*) FROM dim_product WHERE Style IS NULL), 0),
  ('Size', (SELECT count(*) FROM dim_product WHERE Size IS NULL), 0),
  ('ModelName', (SELECT count(*) FROM dim_product WHERE ModelName IS NULL), 0),
  ('EnglishDescription', (SELECT count(*) FROM dim_product WHERE EnglishDescription IS NULL), 0),
  ('DealerPrice', (SELECT count(*) FROM dim_product WHERE DealerPrice IS NULL), 0),
  ('Weight', (SELECT count(*) FROM dim_product WHERE Weight IS NULL OR isnan(Weight)), 0),
  ('EndDate', 0, (SELECT count(*) FROM dim_product WHERE EndDate IS NULL))
) t(column_name, filled_count, unfilled)
"""


def fill_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values replaced and NULLs left per column of the product fill map."""
    return checks.fill_report(_source(spark, source_dir).given("dim_product"), P.PRODUCT_FILLS)


# Dimension extract -> its surrogate key column.
DIMENSION_KEYS = {
    "dim_product": "ProductKey",
    "dim_product_subcategory": "ProductSubcategoryKey",
    "dim_product_category": "ProductCategoryKey",
    "dim_sales_territory": "SalesTerritoryKey",
}

DUPLICATE_DIMENSION_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS BIGINT) AS key_value, count(*) AS row_count "
    f"FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1"
    for t, k in DIMENSION_KEYS.items()
)


def duplicate_dimension_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surrogate key values that occur more than once in a dimension."""
    src = _source(spark, source_dir)
    parts = [checks.duplicate_keys(src.given(t), k, t) for t, k in DIMENSION_KEYS.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


PROFILED_TABLES = ("source_tables", *SOURCE_FILES.values())

# The columns of each profiled table, in table order, as the extracts carry them.
PROFILED_COLUMNS = {
    "source_tables": ["object_id", "schema_name", "table_name", "type_desc", "create_date", "modify_date", "is_ms_shipped"],
    "dim_product": [
        "ProductKey", "ProductAlternateKey", "ProductSubcategoryKey", "WeightUnitMeasureCode", "SizeUnitMeasureCode",
        "EnglishProductName", "SpanishProductName", "FrenchProductName", "StandardCost", "FinishedGoodsFlag", "Color",
        "SafetyStockLevel", "ReorderPoint", "ListPrice", "Size", "SizeRange", "Weight", "DaysToManufacture",
        "ProductLine", "DealerPrice", "Class", "Style", "ModelName", "EnglishDescription", "FrenchDescription",
        "StartDate", "EndDate", "Status",
    ],
    "dim_product_subcategory": [
        "ProductSubcategoryKey", "ProductSubcategoryAlternateKey", "EnglishProductSubcategoryName",
        "SpanishProductSubcategoryName", "FrenchProductSubcategoryName", "ProductCategoryKey",
    ],
    "dim_product_category": [
        "ProductCategoryKey", "ProductCategoryAlternateKey", "EnglishProductCategoryName",
        "SpanishProductCategoryName", "FrenchProductCategoryName",
    ],
    "dim_sales_territory": [
        "SalesTerritoryKey", "SalesTerritoryAlternateKey", "SalesTerritoryRegion", "SalesTerritoryCountry",
        "SalesTerritoryGroup",
    ],
    "fact_internet_sales": [
        "ProductKey", "OrderDateKey", "DueDateKey", "ShipDateKey", "CustomerKey", "PromotionKey", "CurrencyKey",
        "SalesTerritoryKey", "SalesOrderNumber", "SalesOrderLineNumber", "RevisionNumber", "OrderQuantity",
        "UnitPrice", "ExtendedAmount", "UnitPriceDiscountPct", "DiscountAmount", "ProductStandardCost",
        "TotalProductCost", "SalesAmount", "TaxAmt", "Freight", "CarrierTrackingNumber", "CustomerPONumber",
        "OrderDate", "DueDate", "ShipDate", "ModifiedDate",
    ],
}

NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
    f'count(*) FILTER (WHERE "{c}" IS NULL) AS null_count FROM {t}'
    for t in PROFILED_TABLES
    for c in PROFILED_COLUMNS[t]
)


def null_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and NULLs of every column of the catalog and the five source tables."""
    src = _source(spark, source_dir)
    parts = [checks.null_profile(src.given(t), t) for t in PROFILED_TABLES]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


VALIDATE_SOURCE_SCHEMA_SQL = (
    "WITH wanted(table_name, given, column_name) AS (VALUES "
    + ", ".join(
        f"('{name}', '{SOURCE_FILES[name]}', '{column}')"
        for name, spec in P.CLEAN_SPECS.items()
        for column in dict.fromkeys(spec.columns)
    )
    + ") SELECT w.table_name, w.column_name, c.column_name IS NOT NULL AS found, "
    "CASE WHEN c.data_type IS NULL THEN NULL WHEN c.data_type = 'BIGINT' THEN 'bigint' "
    "WHEN c.data_type = 'INTEGER' THEN 'int' WHEN c.data_type = 'SMALLINT' THEN 'smallint' "
    "WHEN c.data_type = 'VARCHAR' THEN 'string' WHEN c.data_type = 'BOOLEAN' THEN 'boolean' "
    "WHEN c.data_type = 'DOUBLE' THEN 'double' WHEN c.data_type = 'FLOAT' THEN 'float' "
    "WHEN c.data_type LIKE 'TIMESTAMP%' THEN 'timestamp_ntz' "
    "ELSE lower(replace(c.data_type, ' ', '')) END AS spark_type "
    "FROM wanted w LEFT JOIN information_schema.columns c "
    "ON c.table_name = w.given AND c.column_name = w.column_name"
)


def validate_source_schema_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the three product tables and check each has every column its cleaning selects.

    One row per cleaning step and selected input column with the landed
    column's type; a step that lacks a column is reported and not run.
    """
    src = _source(spark, source_dir)
    wh = warehouse_for_run(spark, "validate-schema")

    def check(name: str) -> list[tuple]:
        spec = P.CLEAN_SPECS[name]
        wh.write(src.table(name), "src", name)
        landed = wh.read("src", name)
        types = {f.name: f.dataType.simpleString() for f in landed.schema.fields}
        found = [(name, column, column in types, types.get(column)) for column in dict.fromkeys(spec.columns)]
        if not spec.missing_columns(landed):
            wh.write(clean(landed, spec), "stg", name)
        return found

    # The three tables are independent: land and check them as concurrent jobs.
    with ThreadPoolExecutor(max_workers=len(P.CLEAN_SPECS)) as pool:
        rows = [row for found in pool.map(check, P.CLEAN_SPECS) for row in found]
    return spark.createDataFrame(rows, "table_name string, column_name string, found boolean, spark_type string")
