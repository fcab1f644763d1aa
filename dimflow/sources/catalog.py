"""The source database: its table catalog and its tables.

Two implementations share one surface:

* :class:`FileSource` - the source tables are Parquet files in one folder
  (one ``<given name>.parquet`` per table, plus ``source_tables`` for the
  catalog).  Filters and projections are pushed into the Parquet scan.
* :class:`JdbcSource` - the source is a relational database reached through
  Spark's JDBC reader.  Filters and projections run in the database; wide
  tables are read in parallel slices on a numeric column.

Both return ordinary DataFrames; nothing is collected to the driver except
the catalog's few table names.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The five warehouse tables the refresh copies from the source, by source name.
ALLOW_LIST = ("DimProduct", "DimProductSubcategory", "DimProductCategory", "DimSalesTerritory", "FactInternetSales")

# Source table name -> name of the file holding its extract.
SOURCE_FILES = {
    "DimProduct": "dim_product",
    "DimProductSubcategory": "dim_product_subcategory",
    "DimProductCategory": "dim_product_category",
    "DimSalesTerritory": "dim_sales_territory",
    "FactInternetSales": "fact_internet_sales",
}

# Numeric column by which a database reads a large table in parallel.
SLICE_COLUMNS = {"FactInternetSales": "OrderDateKey"}

CATALOG_FILE = "source_tables"
DEFAULT_SCHEMA = "dbo"


def discover(
    catalog: DataFrame,
    allow_list: Sequence[str] = ALLOW_LIST,
    schema: str | None = DEFAULT_SCHEMA,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Allow-listed tables present in the catalog, names compared exactly.

    With ``schema=None`` every schema is searched and a name present in
    several schemas gives one row per schema.  ``columns`` names further
    catalog columns to keep (``modify_date``...).
    """
    rows = catalog.where(F.col("table_name").isin(list(allow_list)))
    if schema is not None:
        rows = rows.where(F.col("schema_name") == F.lit(schema))
    return rows.select("object_id", "schema_name", "table_name", *columns)


def slice_predicates(column: str, lower: int, upper: int, slices: int) -> list[str]:
    """SQL predicates that split a table into ``slices`` ranges of ``column``.

    The bounds only set the stride: the first slice also takes NULLs and
    values below ``lower`` and the last takes values above ``upper``, so the
    slices cover every row exactly once.
    """
    if slices < 1:
        raise ValueError("slices must be at least 1")
    if slices == 1 or upper <= lower:
        return ["1 = 1"]
    slices = min(slices, upper - lower)
    if slices == 1:
        return ["1 = 1"]
    stride = (upper - lower) / slices
    bounds = [int(lower + i * stride) for i in range(1, slices)]
    preds = [f"{column} < {bounds[0]} OR {column} IS NULL"]
    preds += [f"{column} >= {lo} AND {column} < {hi}" for lo, hi in zip(bounds, bounds[1:])]
    preds.append(f"{column} >= {bounds[-1]}")
    return preds


def slice_starts_sql(table: str, column: str, slices: int) -> str:
    """A query for the values at which ``slices`` slices of about equal size start.

    The database counts its rows per value and cuts the running total, so only the
    starts leave it.  Rows of one value stay together.
    """
    counts = f"SELECT {column} AS slice_key, CAST(count(*) AS bigint) AS n FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}"
    before = f"SELECT slice_key, sum(n) OVER (ORDER BY slice_key ROWS UNBOUNDED PRECEDING) - n AS rows_before, sum(n) OVER () AS n FROM ({counts}) c"
    return f"SELECT min(slice_key) AS slice_start FROM ({before}) b GROUP BY floor(rows_before * {slices}.0 / n)"


def start_predicates(column: str, starts: Sequence[int]) -> list[str]:
    """SQL predicates for slices that start at these values; together they cover every row once, NULLs included."""
    inner = sorted(starts)[1:]
    if not inner:
        return ["1 = 1"]
    middle = [f"{column} >= {a} AND {column} < {b}" for a, b in zip(inner, inner[1:])]
    return [f"{column} < {inner[0]} OR {column} IS NULL", *middle, f"{column} >= {inner[-1]}"]


class FileSource:
    """Source tables stored as Parquet files in one folder."""

    def __init__(self, spark: SparkSession, root: str, files: Mapping[str, str] = SOURCE_FILES):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = dict(files)

    def path(self, file_name: str) -> str:
        return f"{self.root}/{file_name}.parquet"

    def given(self, file_name: str) -> DataFrame:
        """A table by its file name (``dim_product``, ``source_tables``...)."""
        return self.spark.read.parquet(self.path(file_name))

    def catalog(self) -> DataFrame:
        return self.given(CATALOG_FILE)

    def discover(self, allow_list: Sequence[str] = ALLOW_LIST, schema: str | None = DEFAULT_SCHEMA) -> DataFrame:
        return discover(self.catalog(), allow_list, schema)

    def found_tables(self, allow_list: Sequence[str] = ALLOW_LIST, schema: str = DEFAULT_SCHEMA) -> list[str]:
        """Names of the allow-listed tables found, in allow-list order.

        Only the few matching catalog names come to the driver.
        """
        found = {r.table_name for r in self.discover(allow_list, schema).select("table_name").distinct().collect()}
        return [name for name in allow_list if name in found]

    def table(self, name: str) -> DataFrame:
        """A whole source table by its source name."""
        return self.given(self.files[name])

    def query(self, name: str, columns: Sequence[str], condition: Column | str) -> DataFrame:
        """A filtering, projecting query evaluated by the scan.

        The condition reaches the Parquet reader as pushed filters and only
        ``columns`` (plus those the condition needs) are decoded.
        """
        return self.table(name).where(condition).select(*columns)

    def read_sliced(self, name: str, column: str, lower: int, upper: int, slices: int) -> DataFrame:
        """The whole table, read in parallel: one scan split by file and row group.

        Slicing on a column is how a database table is read in parallel
        (:meth:`JdbcSource.read_sliced`).  A Parquet table is already read
        in parallel pieces, and range scans of a column would decode the
        table once per slice unless the files happened to be sorted by it,
        so the bounds and slice count are accepted for the shared surface
        and the table is scanned once.  Every row is returned exactly once.
        """
        if slices < 1:
            raise ValueError("slices must be at least 1")
        return self.table(name)


class JdbcSource:
    """A relational source read through Spark's JDBC data source.

    Credentials travel as options and never inside the URL.  A table named in
    ``slice_columns`` is read by ``slices`` parallel queries, each over a range
    of that numeric column that holds about as many rows, so landing it is not one task's work.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str],
        schema: str = DEFAULT_SCHEMA,
        catalog_query: str | None = None,
        slice_columns: Mapping[str, str] = SLICE_COLUMNS,
        slices: int = 32,
    ):
        self.spark = spark
        self.url = url
        self.slice_columns = dict(slice_columns)
        self.slices = slices
        self.options = {"fetchsize": "10000", "preferTimestampNTZ": "true", **options}
        self.schema = schema
        # SQL Server's catalog views; pass another query for other databases.
        self.catalog_query = catalog_query or (
            "SELECT t.object_id, s.name AS schema_name, t.name AS table_name, t.type_desc, "
            "t.create_date, t.modify_date, t.is_ms_shipped "
            "FROM sys.tables t JOIN sys.schemas s ON t.schema_id = s.schema_id"
        )

    def _reader(self):
        return self.spark.read.format("jdbc").option("url", self.url).options(**self.options)

    def catalog(self) -> DataFrame:
        return self._reader().option("query", self.catalog_query).load()

    def discover(self, allow_list: Sequence[str] = ALLOW_LIST, schema: str | None = DEFAULT_SCHEMA) -> DataFrame:
        return discover(self.catalog(), allow_list, schema)

    def found_tables(self, allow_list: Sequence[str] = ALLOW_LIST, schema: str = DEFAULT_SCHEMA) -> list[str]:
        found = {r.table_name for r in self.discover(allow_list, schema).select("table_name").distinct().collect()}
        return [name for name in allow_list if name in found]

    def slice_starts(self, name: str, column: str) -> list[int]:
        """The ``column`` values at which equal slices of a table start, computed by the database."""
        return [int(r[0]) for r in self.run_sql(slice_starts_sql(f"{self.schema}.{name}", column, self.slices)).collect()]

    def table(self, name: str) -> DataFrame:
        column = self.slice_columns.get(name)
        if column is None:
            return self._reader().option("dbtable", f"{self.schema}.{name}").load()
        return self._read_by(name, start_predicates(column, self.slice_starts(name, column)))

    def query(self, name: str, columns: Sequence[str], condition: Column | str) -> DataFrame:
        """A filtering, projecting query; Spark hands both to the database."""
        return self.table(name).where(condition).select(*columns)

    def run_sql(self, sql: str) -> DataFrame:
        """Run ``sql`` in the database; only its result crosses the network."""
        return self._reader().option("query", sql).load()

    def read_sliced(self, name: str, column: str, lower: int, upper: int, slices: int) -> DataFrame:
        """One JDBC query per slice of equal width, run by as many tasks in parallel."""
        return self._read_by(name, slice_predicates(column, lower, upper, slices))

    def _read_by(self, name: str, predicates: list[str]) -> DataFrame:
        return self.spark.read.jdbc(self.url, f"{self.schema}.{name}", predicates=predicates, properties=dict(self.options))
