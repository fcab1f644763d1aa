"""Inputs that fail, move back or are split anew must not lose, double or change data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dimflow.operators.joins import join_on, lookup_join
from dimflow.plans.refresh import RefreshFailed, full_refresh
from dimflow.plans.sales import sample_lines
from dimflow.sources.catalog import FileSource
from dimflow.sources.incremental import WatermarkStore, extract_increment
from dimflow.sources.warehouse import SelfOverwriteError, Warehouse


def test_self_overwrite_is_refused_under_a_path_with_a_space(spark, scratch):
    w = Warehouse(spark, f"{scratch}/my tables")
    w.write(spark.range(5), "stg", "T")
    with pytest.raises(SelfOverwriteError):
        w.write(w.read("stg", "T").where("id > 2"), "stg", "T")
    assert w.read("stg", "T").count() == 5


def test_watermark_never_moves_back(spark, scratch):
    rows = spark.sql("SELECT id, timestamp_ntz'2020-01-01' + make_dt_interval(id) AS ModifiedDate FROM range(10)")
    marks = WatermarkStore(spark, f"{scratch}/marks")
    assert extract_increment(rows, f"{scratch}/t", marks, "2020-01-08 00:00:00") == 8
    with pytest.raises(ValueError, match="before the stored watermark"):
        extract_increment(rows, f"{scratch}/t", marks, "2020-01-03 00:00:00")
    assert extract_increment(rows, f"{scratch}/t", marks, "2020-01-20 00:00:00") == 2


def test_nothing_is_published_from_a_failed_landing(spark, scratch, sf_dir):
    source, w = FileSource(spark, sf_dir), Warehouse(spark, scratch)
    full_refresh(source, w)
    before = {t: w.committed_at(*t) for t in (("stg", "DimProduct"), ("prd", "DimProductCategory"))}
    whole = source.table

    def broken(name):
        if name == "DimProduct":
            raise OSError("source is down")
        return whole(name)

    source.table = broken
    with pytest.raises(RefreshFailed) as failed:
        full_refresh(source, w)
    status = {r.table: r.status for r in failed.value.reports}
    assert (status["src_DimProduct"], status["stg_DimProduct"], status["prd_DimProductCategory"]) == ("failed", "skipped", "skipped")
    assert status["stg_DimProductCategory"] == "ok"
    assert before == {t: w.committed_at(*t) for t in before}


def test_sample_does_not_depend_on_the_file_split(spark, sf_dir):
    def ids(split: str) -> list:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        try:
            rows = sample_lines(spark.read.parquet(f"{sf_dir}/fact_internet_sales.parquet"), 0.05, seed=3)
            return sorted(map(tuple, rows.select("SalesOrderNumber", "SalesOrderLineNumber", "RevisionNumber").collect()))
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")

    assert ids("128m") == ids("200k") != []


def test_full_join_keeps_keys_found_on_one_side(spark):
    a = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    b = spark.createDataFrame([(2, "c"), (3, "d")], "k int, v string")
    assert sorted(r.k for r in join_on(a, b, "k", how="outer").collect()) == [1, 2, 3]
    assert sorted(r.k for r in join_on(a, b, "k", how="right").collect()) == [2, 3]


def test_only_narrow_lookups_are_broadcast(spark):
    fact = spark.range(1000).select((F.col("id") % 10).alias("k"))
    narrow = spark.range(10).select(F.col("id").alias("k"))
    wide = narrow.withColumn("text", F.repeat(F.lit("x"), 50_000))
    hinted = lambda df: "strategy=broadcast" in df._jdf.queryExecution().logical().toString()
    assert hinted(lookup_join(fact, narrow, "k", broadcast_max_bytes=100_000))
    joined = lookup_join(fact, wide, "k", broadcast_max_bytes=100_000)
    assert not hinted(joined) and joined.count() == 1000
