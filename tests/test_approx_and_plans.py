"""Approximate reports within their error bounds, the sample's size, and plan shapes."""

from __future__ import annotations

import math

from dimflow.plans import load_jobs as L
from dimflow.plans import product_jobs as P
from dimflow.plans import sales_jobs as S
from tests.conftest import duck_for


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_approx_customers_within_five_percent(spark, sf_dir):
    got = {r[0]: r[1] for r in S.approx_customers_by_category_job(spark, sf_dir).collect()}
    sql = f"""WITH h AS ({P.PRODUCT_HIERARCHY_SQL})
              SELECT h.ProductCategoryName, count(DISTINCT f.CustomerKey)
              FROM fact_internet_sales f JOIN h ON f.ProductKey = h.ProductKey GROUP BY 1"""
    exact = dict(duck_for(sf_dir).execute(sql).fetchall())
    assert set(got) == set(exact)
    within = sum(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    assert within >= math.ceil(0.95 * len(exact))


def test_approx_distinct_orders_within_two_percent(spark, sf_dir):
    got = {r[0]: r[1] for r in S.approx_distinct_orders_by_month_job(spark, sf_dir).collect()}
    sql = "SELECT strftime(OrderDate, '%Y-%m'), count(DISTINCT SalesOrderNumber) FROM fact_internet_sales GROUP BY 1"
    exact = dict(duck_for(sf_dir).execute(sql).fetchall())
    assert set(got) == set(exact)
    within = sum(abs(got[k] - exact[k]) <= 0.02 * exact[k] for k in exact)
    assert within >= math.ceil(0.95 * len(exact))


def test_approx_quantiles_rank_within_one_percent(spark, odd_dir):
    got = {r[0]: (r[1], r[2], r[3]) for r in S.approx_sales_quantiles_by_territory_job(spark, odd_dir).collect()}
    con = duck_for(odd_dir)
    groups = {}
    for key, amount in con.execute("SELECT SalesTerritoryKey, CAST(SalesAmount AS DOUBLE) FROM fact_internet_sales WHERE SalesTerritoryKey IS NOT NULL").fetchall():
        groups.setdefault(key, []).append(amount)
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        for q, v in zip((0.5, 0.9, 0.99), got[key]):
            assert v in values
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_sample_size_and_sub_multiset(spark, sf_dir):
    sample = S.sample_sales_lines_job(spark, sf_dir)
    whole = spark.read.parquet(f"{sf_dir}/fact_internet_sales.parquet")
    n, k, p = whole.count(), sample.count(), 0.01
    assert abs(k - n * p) <= 4 * math.sqrt(n * p * (1 - p)) + 1
    assert sample.exceptAll(whole).count() == 0
    assert sorted(map(tuple, sample.collect()), key=repr) == sorted(map(tuple, S.sample_sales_lines_job(spark, sf_dir).collect()), key=repr)


def test_hierarchy_uses_broadcast_joins_and_no_python(spark, sf_dir):
    from dimflow.plans.product_jobs import hierarchy_from
    from dimflow.sources.catalog import FileSource

    plan = _plan(hierarchy_from(FileSource(spark, sf_dir)))
    assert plan.count("BroadcastHashJoin") == 2
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_latest_revision_limits_rows_before_the_shuffle(spark, sf_dir):
    plan = S.latest_sales_revision_job(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_reports_aggregate_before_joining(spark, sf_dir):
    df = S.sales_by_category_month_job(spark, sf_dir)
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    # The fact side reaches the join already grouped by product and month.
    join_at = optimized.index("Join Inner")
    assert "Aggregate [ProductKey" in optimized[join_at:]


def test_source_query_prunes_columns(spark, sf_dir):
    plan = _plan(L.source_query_scan_job(spark, sf_dir))
    assert "In(CustomerKey" in plan
    # The plan text cuts long schemas; the five needed columns lead and nothing else fits before the cut.
    assert "ReadSchema: struct<CustomerKey:bigint,SalesOrderNumber:string,SalesOrderLineNumber:int,RevisionNumber:int,Sal" in plan
    assert "ProductKey:bigint" not in plan


def test_sliced_scan_reads_a_file_table_once(spark, sf_dir):
    plan = _plan(L.partitioned_table_scan_job(spark, sf_dir))
    assert plan.count("FileScan parquet") == 1 and "Union" not in plan


PURE_JOBS = [
    S.latest_sales_revision_job, S.dedupe_sales_lines_job, S.sales_by_category_month_job, S.sales_by_territory_group_job,
    S.customer_order_counts_job, S.approx_customers_by_category_job, S.approx_sales_quantiles_by_territory_job,
    S.approx_distinct_orders_by_month_job, S.sample_sales_lines_job, S.late_sales_lines_job, S.restated_sales_lines_job,
    S.sales_with_product_hierarchy_job, S.sales_with_territory_job, S.sales_orphan_products_job, S.sales_version_mismatch_job,
    S.sales_shipped_late_by_territory_job, S.sales_by_product_line_month_job,
    P.product_hierarchy_current_job, P.project_columns_job, P.rename_columns_job, P.fill_nulls_job, P.filter_in_list_job,
    P.cast_columns_job, P.inner_join_job, P.snowflake_join_job, P.join_suffixes_job, P.current_product_versions_job,
    P.category_product_counts_job, P.products_without_subcategory_job, P.hierarchy_dropped_products_job,
    P.subcategories_without_category_job, P.multiple_current_versions_job, P.products_without_current_version_job,
    P.product_version_overlaps_job, P.fill_report_job, P.duplicate_dimension_keys_job, P.null_profile_job,
    L.discover_tables_job, L.discover_tables_any_schema_job, L.source_query_scan_job, L.partitioned_table_scan_job,
]


GLOBAL_AGGREGATES = {P.fill_report_job, P.null_profile_job}


def test_no_python_and_no_whole_table_single_partition(spark, sf_dir):
    for job in PURE_JOBS:
        plan = _plan(job(spark, sf_dir))
        for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert marker not in plan, (job.__name__, marker)
        if job in GLOBAL_AGGREGATES:
            # One partial row per task crosses into the single final partition.
            assert "partial_count" in plan, job.__name__
        else:
            assert "SinglePartition" not in plan, job.__name__
