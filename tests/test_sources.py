"""Catalog discovery, sliced scans, the warehouse store and CSV exports."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dimflow import __main__ as cli
from dimflow.__main__ import _parser, open_source
from dimflow.session import work_root
from dimflow.sources import jdbc_warehouse
from dimflow.sources.catalog import FileSource, JdbcSource, discover, slice_predicates, slice_starts_sql, start_predicates
from dimflow.sources.jdbc_warehouse import JdbcWarehouse
from dimflow.sources.warehouse import SelfOverwriteError, Warehouse
from tests.conftest import duck_for


def _slice_of(value, preds):
    if value is None:
        return sum(("IS NULL" in p) or p == "1 = 1" for p in preds)
    hits = 0
    for p in preds:
        env = {"x": value}
        expr = p.replace("IS NULL", "is None").replace("OR", "or").replace("AND", "and").replace("1 = 1", "True")
        try:
            ok = eval(expr, {}, env)
        except TypeError:
            ok = False
        hits += bool(ok)
    return hits


@settings(max_examples=60, deadline=None)
@given(st.integers(-50, 50), st.integers(-50, 50), st.integers(1, 12), st.one_of(st.none(), st.integers(-200, 200)))
def test_slices_cover_every_value_once(lower, upper, slices, value):
    preds = slice_predicates("x", lower, upper, slices)
    assert _slice_of(value, preds) == 1


def test_discover_is_exact(spark):
    catalog = spark.createDataFrame(
        [(1, "dbo", "DimProduct"), (2, "dbo", "DimProduct "), (3, "dbo", "dimproduct"), (4, "staging", "DimProduct"), (5, "dbo", "Other")],
        "object_id bigint, schema_name string, table_name string",
    )
    assert [r.object_id for r in discover(catalog, ["DimProduct", "Missing"], "dbo").collect()] == [1]
    assert sorted(r.object_id for r in discover(catalog, ["DimProduct"], None).collect()) == [1, 4]


def test_sliced_scan_returns_whole_table(spark, sf_dir):
    src = FileSource(spark, sf_dir)
    whole = src.table("FactInternetSales")
    for column in ("ProductKey", "CustomerKey"):
        sliced = src.read_sliced("FactInternetSales", column, 100, 200, 5)
        assert sliced.count() == whole.count()
        assert sliced.exceptAll(whole).count() == 0 and whole.exceptAll(sliced).count() == 0
    # A file table is scanned once, not once per slice.
    plan = src.read_sliced("FactInternetSales", "ProductKey", 100, 200, 5)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Union" not in plan


def test_query_pushes_filter_and_prunes_columns(spark, sf_dir):
    df = FileSource(spark, sf_dir).query("FactInternetSales", ["SalesOrderNumber", "SalesAmount"], F.col("CustomerKey").isin([1, 2]))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(CustomerKey" in plan or "PushedFilters: [IsNotNull(CustomerKey), In(CustomerKey" in plan
    assert "ReadSchema: struct<CustomerKey:bigint,SalesOrderNumber:string,SalesAmount:decimal(19,4)>" in plan


def test_warehouse_overwrite_refuse_and_drop(spark, scratch):
    wh = Warehouse(spark, scratch)
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "k int, v string")
    assert wh.write(df, "src", "T").rows == 3
    assert wh.write(df, "src", "T").rows == 3
    assert wh.read("src", "T").count() == 3
    with pytest.raises(SelfOverwriteError):
        wh.write(wh.read("src", "T"), "src", "T")
    assert wh.read("src", "T").count() == 3
    empty = spark.createDataFrame([], "k int, v string, extra double")
    assert wh.write(empty, "stg", "T").rows == 0
    assert wh.read("stg", "T").columns == ["k", "v", "extra"]
    assert wh.tables() == ["src_T", "stg_T"]
    assert wh.drop("stg", "T") and not wh.drop("stg", "Missing")
    assert wh.tables() == ["src_T"]


def test_later_run_drops_stored_tables_only(spark, scratch):
    df = spark.createDataFrame([(1,), (2,)], "k int")
    Warehouse(spark, scratch).write(df, "src", "T")
    df.write.parquet(scratch + "/src_Foreign")
    later = Warehouse(spark, scratch)
    assert later.drop("src", "T") and not later.drop("src", "T") and not later.drop("src", "Foreign")
    assert later.tables() == [] and later.committed_at("src", "T") is None
    assert spark.read.parquet(scratch + "/src_Foreign").count() == 2
    later.write(df.limit(1), "src", "T")
    assert Warehouse(spark, scratch).read("src", "T").count() == 1


def test_failed_overwrite_keeps_the_old_table(spark, scratch):
    wh = Warehouse(spark, scratch + "/with space")
    df = spark.createDataFrame([(1,), (2,)], "k int")
    wh.write(df, "stg", "T")
    with pytest.raises(Exception, match="source broke"):
        wh.write(df.select(F.when(F.col("k") == 2, F.raise_error(F.lit("source broke"))).cast("int").alias("k")), "stg", "T")
    assert sorted(r.k for r in wh.read("stg", "T").collect()) == [1, 2]
    with pytest.raises(SelfOverwriteError):
        wh.write(wh.read("stg", "T").where("k = 1"), "stg", "T")


def test_jdbc_warehouse_names_follow_the_layer_rule(spark):
    # Made-up connection settings; nothing connects in this test.
    wh = JdbcWarehouse(spark, "jdbc:postgresql://db.invalid:5432/dw", {"user": "u", "password": "p"}, schema="public")
    assert wh.qualified("stg", "DimProduct") == "public.stg_DimProduct"
    with pytest.raises(ValueError):
        wh.qualified("tmp", "DimProduct")


def test_large_database_tables_are_landed_in_slices(monkeypatch):
    """Made-up connection settings and a recording reader; nothing connects."""
    calls = []
    reader = SimpleNamespace(jdbc=lambda url, table, predicates, properties: calls.append((url, table, predicates, properties)))
    monkeypatch.setattr(JdbcSource, "slice_starts", lambda self, name, column: [20200101 + i for i in range(self.slices)])
    monkeypatch.setenv("SOURCE_DB_PASSWORD", "made-up")
    args = _parser().parse_args(["refresh", "--source", "jdbc:sqlserver://db.invalid", "--source-options", "user=u", "--warehouse", "/w"])
    open_source(SimpleNamespace(read=reader), args).table("FactInternetSales")
    url, table, predicates, properties = calls[0]
    assert (url, table, len(predicates)) == ("jdbc:sqlserver://db.invalid", "dbo.FactInternetSales", 32)
    assert predicates[0].startswith("OrderDateKey < ") and predicates[0].endswith("OrderDateKey IS NULL")
    assert (properties["user"], properties["password"]) == ("u", "made-up")


def test_database_slices_hold_about_as_many_rows(sf_dir):
    """DuckDB stands in for the source database, over the sales extract."""
    con = duck_for(sf_dir)
    total = con.execute("SELECT count(*) FROM fact_internet_sales").fetchone()[0]
    for slices in (1, 8, 32):
        starts = [r[0] for r in con.execute(slice_starts_sql("fact_internet_sales", "OrderDateKey", slices)).fetchall()]
        sizes = [con.execute(f"SELECT count(*) FROM fact_internet_sales WHERE {p}").fetchone()[0] for p in start_predicates("OrderDateKey", starts)]
        assert len(sizes) == slices and sum(sizes) == total and max(sizes) <= 2 * total / slices
    con.execute("CREATE TABLE t AS SELECT * FROM (VALUES (NULL), (NULL), (7), (7), (9)) v(k)")
    starts = [r[0] for r in con.execute(slice_starts_sql("t", "k", 4)).fetchall()]
    assert sum(con.execute(f"SELECT count(*) FROM t WHERE {p}").fetchone()[0] for p in start_predicates("k", starts)) == 5
    assert start_predicates("k", []) == ["1 = 1"]


@pytest.fixture
def recorded(monkeypatch):
    """A database warehouse that records statements and connects to nothing; its settings are made up."""
    statements = []
    monkeypatch.setattr(jdbc_warehouse, "write_counted", lambda df, save, label: 5)
    monkeypatch.setattr(JdbcWarehouse, "check_not_input", lambda self, df, layer, name: None)
    monkeypatch.setattr(JdbcWarehouse, "count", lambda self, table: 5 if table == "public.stg_DimProduct__new" else 6)
    monkeypatch.setattr(JdbcWarehouse, "tables", lambda self: ["src_dimproduct"])
    monkeypatch.setattr(JdbcWarehouse, "execute", lambda self, sql: statements.append(sql))
    return statements


def test_database_write_replaces_a_table_only_once_it_is_complete(recorded):
    warehouse = JdbcWarehouse(None, "jdbc:postgresql://db.invalid/dw", {})
    assert warehouse.write(None, "stg", "DimProduct").rows == 5
    assert recorded == [["DROP TABLE IF EXISTS public.stg_DimProduct", "ALTER TABLE public.stg_DimProduct__new RENAME TO stg_DimProduct"]]
    with pytest.raises(jdbc_warehouse.IncompleteWrite):
        warehouse.write(None, "src", "DimProduct")
    assert len(recorded) == 1


def test_command_line_resets_and_exports_database_tables(recorded, monkeypatch, capsys):
    exported = []
    monkeypatch.setattr(cli, "SparkSession", SimpleNamespace(builder=SimpleNamespace(appName=lambda n: SimpleNamespace(config=lambda *a: SimpleNamespace(getOrCreate=lambda: None)))))
    monkeypatch.setattr(cli, "export_landed", lambda warehouse, root, tables: exported.append((type(warehouse), root)) or {"DimProduct": 3})
    target = ["--warehouse", "jdbc:postgresql://db.invalid/dw"]
    assert cli.main(["reset", *target, "--tables", "src_DimProduct", "stg_DimProduct"]) == 0
    assert recorded == [["DROP TABLE public.src_DimProduct"]]
    assert cli.main(["export", *target, "--csv-root", "/c", "--tables", "DimProduct"]) == 0 and exported == [(JdbcWarehouse, "/c")]
    assert capsys.readouterr().out.split() == ["src_DimProduct", "dropped", "stg_DimProduct", "missing", "DimProduct", "3"]


def test_cluster_sessions_need_a_shared_folder():
    conf = SimpleNamespace(get=lambda key, default=None: default)
    context = SimpleNamespace(master="spark://master:7077", getConf=lambda: conf)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        work_root(SimpleNamespace(sparkContext=context, conf=conf))


def test_smallest_keys_skip_repeats_and_nulls(spark):
    from dimflow.plans.load_jobs import smallest_keys

    df = spark.createDataFrame([(None,), (5,), (3,), (3,), (9,), (None,)], "k bigint")
    assert smallest_keys(df, "k", 2) == [3, 5]
    assert smallest_keys(df, "k", 5) == [3, 5, 9]
    assert smallest_keys(df.where("k IS NULL"), "k", 2) == []
