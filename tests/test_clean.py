"""Cleaning rules on small rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.errors import AnalysisException

from dimflow.functions.clean import CleanSpec, cast_columns, clean, fill_nulls, head, keep_values, project, rename
from dimflow.plans.product import PRODUCT_SPEC, clean_product

SCHEMA = "k bigint, name string, w double, line string, size string, ended timestamp_ntz, cost decimal(19,4)"
ROWS = [
    (1, "a", None, None, "", None, None),
    (2, "b ", float("nan"), "R ", None, dt.datetime(2021, 6, 30, 12, 0, 0, 123456), 1.5),
    (3, None, 2.5, "", "N/A", None, 0),
    (3, "dup key", 1.0, "M", "L", None, None),
]


@pytest.fixture
def df(spark):
    from decimal import Decimal

    rows = [r[:6] + (None if r[6] is None else Decimal(str(r[6])),) for r in ROWS]
    return spark.createDataFrame(rows, SCHEMA)


def test_project_keeps_first_of_repeated_names(df):
    out = project(df, ["name", "k", "name"])
    assert out.columns == ["name", "k"]
    assert out.count() == len(ROWS)


def test_project_unknown_column_fails_before_rows(df):
    with pytest.raises(AnalysisException):
        project(df, ["k", "nope"])


def test_rename_ignores_unknown(df):
    out = rename(df, {"name": "label", "missing": "other"})
    assert out.columns == ["k", "label", "w", "line", "size", "ended", "cost"]


def test_fill_casts_defaults_and_keeps_types(df):
    out = fill_nulls(df, {"w": 0, "line": 0, "size": "N/A", "ended": "N/A", "cost": 0})
    assert out.dtypes == df.dtypes
    got = {r.k: r for r in out.collect() if r.name != "dup key"}
    assert got[1].w == 0.0 and got[1].line == "0" and got[1].size == "" and got[1].ended is None
    assert got[2].w == 0.0 and got[2].size == "N/A" and got[2].line == "R "
    assert got[3].line == "" and got[3].w == 2.5
    assert float(got[1].cost) == 0.0


def test_fill_is_idempotent(df):
    fills = {"w": 0, "line": 0, "size": "N/A", "ended": "N/A"}
    once = fill_nulls(df, fills)
    twice = fill_nulls(once, fills)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


def test_fill_rejects_unknown_column(df):
    with pytest.raises(ValueError):
        fill_nulls(df, {"nope": 1})


def test_keep_values_is_exact(spark):
    df = spark.createDataFrame([(1, "Black"), (2, "black"), (3, "Black "), (4, None), (5, "Red")], "k int, c string")
    assert sorted(r.k for r in keep_values(df, "c", ["Black", "Red"]).collect()) == [1, 5]


def test_cast_in_place(df):
    out = cast_columns(df, {"k": "int", "w": "float"})
    assert out.columns == df.columns
    assert dict(out.dtypes)["k"] == "int" and dict(out.dtypes)["w"] == "float"


def test_head_orders_by_key(df):
    assert [r.k for r in head(df, 2, ["k"]).collect()] == [1, 2]


def test_clean_spec_reports_missing_columns(df):
    spec = CleanSpec(("k", "absent"), {}, {})
    with pytest.raises(ValueError, match="absent"):
        clean(df, spec)


def test_clean_product_on_odd_rows(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/dim_product.parquet")
    out = clean_product(raw)
    assert out.count() == raw.count()
    assert len(out.columns) == 25 and "ProductName" in out.columns and "Description" in out.columns
    filled = ["ProductSubcategoryKey", "SizeUnitMeasureCode", "StandardCost", "ListPrice", "DealerPrice", "Weight",
              "ProductLine", "Class", "Style", "Size", "ModelName", "Description"]
    nulls = out.selectExpr(*[f"count_if({c} IS NULL) AS {c}" for c in filled]).first().asDict()
    assert all(v == 0 for v in nulls.values()), nulls
    assert dict(out.dtypes)["EndDate"] == "timestamp_ntz"
    assert all(not math.isnan(r.Weight) for r in out.select("Weight").collect())
    assert PRODUCT_SPEC.missing_columns(raw) == []
