"""Shared fixtures: one local session, the test data folder, scratch folders."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from dimflow.session import local_session, new_run_dir

TABLES = ("source_tables", "dim_product", "dim_product_subcategory", "dim_product_category",
          "dim_sales_territory", "dim_customer", "dim_date", "fact_internet_sales")


@pytest.fixture(scope="session")
def spark():
    session = local_session("local[4]", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="dimflow-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_dir(data_dir) -> str:
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(data_dir) -> str:
    folder = f"{data_dir}/odd"
    if not os.path.isdir(folder):
        pytest.skip("no odd-rows copy of the tables next to the scale folders")
    return folder


@pytest.fixture
def scratch(spark) -> str:
    return new_run_dir(spark, "test")


def duck_for(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
