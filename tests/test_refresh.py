"""The refresh: restarts and repeats leave exactly the tables of one run; failures are reported."""

from __future__ import annotations

import pytest

from dimflow.plans.refresh import RefreshFailed, full_refresh, refresh_steps, run_steps
from dimflow.session import new_run_dir
from dimflow.sources.catalog import FileSource
from dimflow.sources.warehouse import Warehouse
from tests.helpers import multiset


def _tables(wh: Warehouse) -> dict:
    out = {}
    for t in wh.tables():
        layer, name = t.split("_", 1)
        df = wh.read(layer, name)
        out[t] = (df.dtypes, multiset(map(tuple, df.collect())))
    return out


def test_restart_and_repeat_equal_one_run(spark, odd_dir):
    src = FileSource(spark, odd_dir)
    once = Warehouse(spark, new_run_dir(spark, "once"))
    full_refresh(src, once)
    for stop_after in (2, 6):
        restarted = Warehouse(spark, new_run_dir(spark, "restart"))
        run_steps(refresh_steps(src, restarted)[:stop_after])
        full_refresh(src, restarted)
        assert _tables(restarted) == _tables(once)
    full_refresh(src, once)
    twice = _tables(once)
    assert len(twice) == 9 and twice == _tables(Warehouse(spark, once.root))


def test_failed_table_is_reported_and_raises(spark, sf_dir):
    class BrokenSource(FileSource):
        def table(self, name):
            if name == "DimSalesTerritory":
                raise OSError("made-up read failure for the test")
            return super().table(name)

    wh = Warehouse(spark, new_run_dir(spark, "broken"))
    with pytest.raises(RefreshFailed) as err:
        full_refresh(BrokenSource(spark, sf_dir), wh)
    failed = [r for r in err.value.reports if r.status != "ok"]
    assert [r.table for r in failed] == ["src_DimSalesTerritory"]
    # Every other table was still written.
    assert len([r for r in err.value.reports if r.status == "ok"]) == 8


def test_command_line_refresh_and_export(spark, sf_dir, capsys):
    from dimflow.__main__ import main

    root = new_run_dir(spark, "cli")
    assert main(["refresh", "--source", sf_dir, "--warehouse", root + "/wh"]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == 9 and all(line.split("\t")[3] == "ok" for line in lines)
    assert main(["export", "--warehouse", root + "/wh", "--csv-root", root + "/csv", "--tables", "DimProductCategory"]) == 0
    assert capsys.readouterr().out.strip() == "DimProductCategory\t5"
    assert main(["freshness", "--source", sf_dir, "--warehouse", root + "/wh"]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == 5 and all(line.split("\t")[5] == "current" for line in lines)
    assert main(["freshness", "--source", sf_dir, "--warehouse", root + "/empty"]) == 2


def test_landed_freshness_flags_stale_missing_and_unknown(spark, sf_dir):
    import datetime as dt

    from dimflow.plans.refresh import landed_freshness

    # A made-up catalog: change times chosen to land before and after the copy.
    past, future = dt.datetime(2000, 1, 1), dt.datetime(2999, 1, 1)
    rows = [
        (1, "dbo", "DimProduct", past),
        (2, "dbo", "DimSalesTerritory", future),
        (3, "dbo", "DimProductCategory", past),
        (4, "dbo", "DimProductSubcategory", None),
        (5, "archive", "DimProduct", future),
        (6, "dbo", "NotAllowListed", past),
    ]
    catalog = spark.createDataFrame(rows, "object_id bigint, schema_name string, table_name string, modify_date timestamp_ntz")

    class MadeUpCatalog(FileSource):
        def catalog(self):
            return catalog

    src = MadeUpCatalog(spark, sf_dir)
    wh = Warehouse(spark, new_run_dir(spark, "freshness"))
    for name in ("DimProduct", "DimSalesTerritory", "DimProductSubcategory"):
        wh.write(src.table(name), "src", name)
    got = {r.table_name: r for r in landed_freshness(src, wh).collect()}
    assert {n: r.status for n, r in got.items()} == {
        "DimProduct": "current",
        "DimSalesTerritory": "stale",
        "DimProductCategory": "missing",
        "DimProductSubcategory": "unknown",
    }
    assert got["DimProduct"].lag_seconds > 0 > got["DimSalesTerritory"].lag_seconds
    assert got["DimProductCategory"].landed_at is None and got["DimProductCategory"].lag_seconds is None
    assert all(r.schema_name == "dbo" for r in got.values())
