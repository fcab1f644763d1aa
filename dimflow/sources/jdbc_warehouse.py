"""Layer tables in a relational database reached through Spark's JDBC data source.

It offers what the refresh uses of :class:`~dimflow.sources.warehouse.Warehouse`
(read, write, exists, tables, drop), so the refresh runs unchanged against a
database target; databases keep no commit times, so there is no freshness report.

A write fills a side table from every partition in parallel, capped at
``write_connections`` concurrent connections.  It takes the table's place, new schema
included, only once it holds exactly the rows that Spark observed: a task that
is retried after its commit would otherwise double rows.  Old and new table change
places in one transaction, so a failed write leaves the old table as it was.
This needs a database with transactional DDL, such as PostgreSQL.

Reads can be split into parallel slices on a numeric column.  Credentials travel
as options, never inside the URL.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from dimflow.sources.warehouse import SelfOverwriteError, Warehouse, WriteReport, write_counted

SIDE = "__new"


class IncompleteWrite(RuntimeError):
    """Raised when a side table holds other than the rows written to it."""


class JdbcWarehouse:
    """Layer tables ``<schema>.<layer>_<name>`` in a JDBC database."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str],
        schema: str = "public",
        write_connections: int = 16,
        batch_size: int = 10_000,
    ):
        self.spark = spark
        self.url = url
        self.options = {"preferTimestampNTZ": "true", **options}
        self.schema = schema
        self.write_connections = write_connections
        self.batch_size = batch_size

    table_name = staticmethod(Warehouse.table_name)

    def qualified(self, layer: str, name: str) -> str:
        return f"{self.schema}.{self.table_name(layer, name)}"

    def _reader(self):
        return self.spark.read.format("jdbc").option("url", self.url).options(**self.options)

    def read(self, layer: str, name: str, slice_column: str | None = None, lower: int = 0, upper: int = 0, slices: int = 1) -> DataFrame:
        """A layer table; with ``slice_column``, read as ``slices`` parallel range queries."""
        reader = self._reader().option("dbtable", self.qualified(layer, name))
        if slice_column and slices > 1:
            reader = (
                reader.option("partitionColumn", slice_column)
                .option("lowerBound", lower)
                .option("upperBound", upper)
                .option("numPartitions", slices)
            )
        return reader.load()

    def tables(self) -> list[str]:
        """Layer tables present in the schema (one small catalog query)."""
        query = (
            "SELECT table_name FROM information_schema.tables "
            f"WHERE table_schema = '{self.schema}'"
        )
        names = [r[0] for r in self._reader().option("query", query).load().collect()]
        layers = tuple(f"{layer}_" for layer in ("src", "stg", "prd"))
        return sorted(n for n in names if n.lower().startswith(layers) and not n.lower().endswith(SIDE))

    def exists(self, layer: str, name: str) -> bool:
        wanted = self.table_name(layer, name).lower()
        return any(t.lower() == wanted for t in self.tables())

    def check_not_input(self, df: DataFrame, layer: str, name: str) -> None:
        """Refuse a write whose target table is read by ``df`` (it would be dropped first)."""
        plan = df._jdf.queryExecution().analyzed().toString().lower()
        if f"jdbcrelation({self.qualified(layer, name).lower()})" in plan:
            raise SelfOverwriteError(f"{self.table_name(layer, name)} is an input of the write that would replace it")

    def write(self, df: DataFrame, layer: str, name: str) -> WriteReport:
        """Replace the table with ``df`` (schema included) and report the rows written."""
        self.check_not_input(df, layer, name)
        side = self.qualified(layer, name) + SIDE

        def save(d: DataFrame) -> None:
            (
                d.write.format("jdbc")
                .option("url", self.url)
                .options(**self.options)
                .option("dbtable", side)
                .option("numPartitions", self.write_connections)
                .option("batchsize", self.batch_size)
                .option("truncate", "false")
                .mode("overwrite")
                .save()
            )

        rows = write_counted(df, save, self.table_name(layer, name))
        found = self.count(side)
        if found != rows:
            raise IncompleteWrite(f"{side} holds {found} rows instead of {rows}; {self.table_name(layer, name)} was left as it is")
        self.execute(self.swap_statements(layer, name))
        return WriteReport(self.table_name(layer, name), layer, rows, "ok")

    def count(self, table: str) -> int:
        """Rows of a table, counted by the database."""
        return int(self._reader().option("query", f"SELECT count(*) AS n FROM {table}").load().first()[0])

    def swap_statements(self, layer: str, name: str) -> list[str]:
        """Put the side table in the table's place."""
        table = self.qualified(layer, name)
        return [f"DROP TABLE IF EXISTS {table}", f"ALTER TABLE {table}{SIDE} RENAME TO {self.table_name(layer, name)}"]

    def execute(self, statements: Sequence[str]) -> None:
        """Run statements in one transaction, over a connection of the options' driver."""
        jvm = self.spark._jvm
        jdbc = jvm.org.apache.spark.sql.execution.datasources.jdbc
        options = jdbc.JDBCOptions(self.url, "none", jvm.PythonUtils.toScalaMap(self.options))
        connection = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url).createConnectionFactory(options).apply(-1)
        try:
            connection.setAutoCommit(False)
            statement = connection.createStatement()
            for sql in statements:
                statement.execute(sql)
            connection.commit()
        except Exception:
            connection.rollback()
            raise
        finally:
            connection.close()

    def drop(self, layer: str, name: str) -> bool:
        """Drop a layer table, also one of an earlier run; returns whether there was one."""
        if not self.exists(layer, name):
            return False
        self.execute([f"DROP TABLE {self.qualified(layer, name)}"])
        return True
