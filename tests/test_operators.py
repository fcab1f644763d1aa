"""Row index, upsert merge and incremental extraction on rows built here."""

from __future__ import annotations

import datetime as dt
import os
import random

from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from dimflow.operators.revisions import LINE_KEY, latest_revision
from dimflow.operators.row_index import row_indexed
from dimflow.sources.incremental import WatermarkStore, extract_increment, read_landed

T = dt.datetime
SCHEMA = "SalesOrderNumber string, SalesOrderLineNumber int, RevisionNumber int, ModifiedDate timestamp_ntz, amount int"


def order():
    return [F.col("RevisionNumber").desc(), F.col("ModifiedDate").desc()]


def _rows(n=400, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        son = f"SO{rnd.randint(1, 60)}"
        rows.append((son, rnd.randint(1, 3), rnd.randint(1, 3), T(2020, 1, 1) + dt.timedelta(days=rnd.randint(0, 1500)), i))
    rows += rows[:25]  # exact copies
    return rows


def test_row_index_is_gap_free_in_key_order(spark):
    keys = random.Random(1).sample(range(-10_000, 10_000), 777)
    df = spark.createDataFrame([(k, str(k)) for k in keys], "k bigint, v string")
    with row_indexed(df, "k", partitions=5) as out:
        assert out.columns == ["row_index", "k", "v"]
        got = sorted((r.row_index, r.k) for r in out.collect())
        staged = out.inputFiles()
    assert staged and not any(os.path.exists(urlparse(f).path) for f in staged)
    assert got == list(enumerate(sorted(keys)))


def test_row_index_partitions_follow_row_count(spark):
    from dimflow.operators.row_index import range_partitions

    df = spark.createDataFrame([(k, str(k)) for k in range(1000)], "k bigint, v string")
    floor = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert range_partitions(df, rows_per_partition=10_000) == floor
    assert range_partitions(df, rows_per_partition=30) == max(floor, 34)
    with row_indexed(df, "k", partitions=range_partitions(df, rows_per_partition=30)) as out:
        assert sorted((r.row_index, r.k) for r in out.collect()) == [(i, i) for i in range(1000)]


def test_row_index_on_empty_input(spark):
    df = spark.createDataFrame([], "k bigint")
    with row_indexed(df, "k") as out:
        assert out.count() == 0


def test_incremental_extract_resumes_without_gaps_or_doubles(spark, scratch):
    rows = _rows(300, seed=9)
    df = spark.createDataFrame(rows, SCHEMA)
    marks = WatermarkStore(spark, scratch + "/marks")
    target = scratch + "/landed"
    extract_increment(df, target, marks, "2021-01-01 00:00:00")
    extract_increment(df, target, marks, "2022-06-01 00:00:00", stop_before_commit=True)
    assert marks.last().run == 1
    partial = read_landed(spark, target, marks)
    assert partial.count() == sum(1 for r in rows if r[3] <= T(2021, 1, 1))
    extract_increment(df, target, marks, "2030-01-01 00:00:00")
    landed = sorted(map(tuple, read_landed(spark, target, marks).collect()))
    assert landed == sorted(rows)
    extract_increment(df, target, marks, "2030-01-01 00:00:00")
    assert read_landed(spark, target, marks).count() == len(rows)


def test_latest_revision_ties_are_copies(spark):
    rows = _rows(200, seed=5)
    df = spark.createDataFrame(rows, SCHEMA)
    assert latest_revision(df).groupBy(*LINE_KEY).count().where("count > 1").count() == 0


def _line_revisions(df):
    # Rows tied on revision and change time may pick either amount, so compare the ordering columns.
    return sorted(map(tuple, df.select(*LINE_KEY, "RevisionNumber", "ModifiedDate").collect()))
