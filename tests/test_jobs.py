"""Every job with reference SQL equals that SQL run by DuckDB on the same tables.

Runs on the sf0.01 tables and on the copy with NULLs, repeated rows and
repeated keys.
"""

from __future__ import annotations

import pytest

from dimflow.plans import load_jobs as L
from dimflow.plans import mart_jobs as M
from dimflow.plans import product_jobs as P
from dimflow.plans import sales_jobs as S
from tests.conftest import duck_for
from tests.helpers import multiset

JOBS_WITH_SQL = [
    (L.rebuild_after_reset_job, L.REBUILD_AFTER_RESET_SQL),
    (M.repair_product_history_job, M.REPAIR_PRODUCT_HISTORY_SQL),
    (M.publish_sales_mart_job, M.PUBLISH_SALES_MART_SQL),
    (M.sales_close_restatements_job, M.SALES_CLOSE_RESTATEMENTS_SQL),
    (M.customer_profile_job, M.CUSTOMER_PROFILE_SQL),
    (M.fiscal_sales_comparison_job, M.FISCAL_SALES_COMPARISON_SQL),
    (M.customer_retention_job, M.CUSTOMER_RETENTION_SQL),
    (M.products_bought_together_job, M.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (M.sales_cube_job, M.SALES_CUBE_SQL),
    (M.sales_change_drivers_job, M.SALES_CHANGE_DRIVERS_SQL),
    (M.open_order_backlog_job, M.OPEN_ORDER_BACKLOG_SQL),
    (L.replicate_tables_job, L.REPLICATE_TABLES_SQL),
    (P.clean_product_job, P.CLEAN_PRODUCT_SQL),
    (P.clean_product_category_job, P.CLEAN_PRODUCT_CATEGORY_SQL),
    (P.clean_product_subcategory_job, P.CLEAN_PRODUCT_SUBCATEGORY_SQL),
    (P.product_hierarchy_job, P.PRODUCT_HIERARCHY_SQL),
    (L.full_refresh_job, L.FULL_REFRESH_SQL),
    (L.refresh_restart_job, L.REFRESH_RESTART_SQL),
    (L.two_sink_load_job, L.TWO_SINK_LOAD_SQL),
    (L.export_landed_csv_job, L.EXPORT_LANDED_CSV_SQL),
    (L.reset_layers_job, L.RESET_LAYERS_SQL),
    (L.load_row_count_job, L.LOAD_ROW_COUNT_SQL),
    (P.project_columns_job, P.PROJECT_COLUMNS_SQL),
    (P.rename_columns_job, P.RENAME_COLUMNS_SQL),
    (P.fill_nulls_job, P.FILL_NULLS_SQL),
    (P.filter_in_list_job, P.FILTER_IN_LIST_SQL),
    (P.cast_columns_job, P.CAST_COLUMNS_SQL),
    (P.inner_join_job, P.INNER_JOIN_SQL),
    (P.snowflake_join_job, P.SNOWFLAKE_JOIN_SQL),
    (P.join_suffixes_job, P.JOIN_SUFFIXES_SQL),
    (P.limit_rows_job, P.LIMIT_ROWS_SQL),
    (S.sales_by_category_month_job, S.SALES_BY_CATEGORY_MONTH_SQL),
    (S.sales_by_territory_group_job, S.SALES_BY_TERRITORY_GROUP_SQL),
    (S.top_products_by_revenue_job, S.TOP_PRODUCTS_BY_REVENUE_SQL),
    (P.category_product_counts_job, P.CATEGORY_PRODUCT_COUNTS_SQL),
    (S.customer_order_counts_job, S.CUSTOMER_ORDER_COUNTS_SQL),
    (S.dedupe_sales_lines_job, S.DEDUPE_SALES_LINES_SQL),
    (S.latest_sales_revision_job, S.LATEST_SALES_REVISION_SQL),
    (S.merge_sales_upsert_job, S.LATEST_SALES_REVISION_SQL),
    (S.incremental_sales_extract_job, S.ALL_SALES_SQL),
    (S.late_sales_lines_job, S.LATE_SALES_LINES_SQL),
    (S.sales_with_product_hierarchy_job, S.SALES_WITH_PRODUCT_HIERARCHY_SQL),
    (S.sales_with_territory_job, S.SALES_WITH_TERRITORY_SQL),
    (L.export_sales_csv_by_territory_job, L.EXPORT_SALES_CSV_BY_TERRITORY_SQL),
    (P.current_product_versions_job, P.CURRENT_PRODUCT_VERSIONS_SQL),
    (P.product_hierarchy_current_job, P.PRODUCT_HIERARCHY_CURRENT_SQL),
    (L.discover_tables_job, L.DISCOVER_TABLES_SQL),
    (L.discover_tables_any_schema_job, L.DISCOVER_TABLES_ANY_SCHEMA_SQL),
    (L.source_query_scan_job, L.SOURCE_QUERY_SCAN_SQL),
    (L.partitioned_table_scan_job, L.PARTITIONED_TABLE_SCAN_SQL),
    (L.warehouse_scan_job, L.WAREHOUSE_SCAN_SQL),
    (L.land_raw_job, L.LAND_RAW_SQL),
    (L.stage_overwrite_job, L.STAGE_OVERWRITE_SQL),
    (L.publish_table_job, L.PUBLISH_TABLE_SQL),
    (L.export_csv_round_trip_job, L.EXPORT_CSV_ROUND_TRIP_SQL),
    (L.export_row_index_job, L.EXPORT_ROW_INDEX_SQL),
    (P.multiple_current_versions_job, P.MULTIPLE_CURRENT_VERSIONS_SQL),
    (P.products_without_current_version_job, P.PRODUCTS_WITHOUT_CURRENT_VERSION_SQL),
    (P.product_version_overlaps_job, P.PRODUCT_VERSION_OVERLAPS_SQL),
    (S.sales_version_mismatch_job, S.SALES_VERSION_MISMATCH_SQL),
    (S.restated_sales_lines_job, S.RESTATED_SALES_LINES_SQL),
    (L.reconcile_row_counts_job, L.RECONCILE_ROW_COUNTS_SQL),
    (P.products_without_subcategory_job, P.PRODUCTS_WITHOUT_SUBCATEGORY_SQL),
    (P.hierarchy_dropped_products_job, P.HIERARCHY_DROPPED_PRODUCTS_SQL),
    (P.subcategories_without_category_job, P.SUBCATEGORIES_WITHOUT_CATEGORY_SQL),
    (S.sales_orphan_products_job, S.SALES_ORPHAN_PRODUCTS_SQL),
    (S.quarantine_bad_sales_job, S.QUARANTINE_BAD_SALES_SQL),
    (P.duplicate_dimension_keys_job, P.DUPLICATE_DIMENSION_KEYS_SQL),
    (P.fill_report_job, P.FILL_REPORT_SQL),
    (P.null_profile_job, P.NULL_PROFILE_SQL),
    (P.validate_source_schema_job, P.VALIDATE_SOURCE_SCHEMA_SQL),
    (L.refresh_report_job, L.REFRESH_REPORT_SQL),
    (S.sales_shipped_late_by_territory_job, S.SALES_SHIPPED_LATE_BY_TERRITORY_SQL),
    (S.sales_by_product_line_month_job, S.SALES_BY_PRODUCT_LINE_MONTH_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS_WITH_SQL, ids=[j.__name__ for j, _ in JOBS_WITH_SQL])
def test_job_matches_sql(spark, sf_dir, job, sql):
    got = job(spark, sf_dir).collect()
    want = duck_for(sf_dir).execute(sql).fetchall()
    assert multiset(map(tuple, got)) == multiset(want)


ODD_SUBSET = [(j, s) for j, s in JOBS_WITH_SQL if j.__name__ in {
    "clean_product_job", "product_hierarchy_job", "full_refresh_job", "hierarchy_dropped_products_job",
    "latest_sales_revision_job", "sales_by_category_month_job", "quarantine_bad_sales_job", "export_csv_round_trip_job",
    "export_sales_csv_by_territory_job", "merge_sales_upsert_job", "incremental_sales_extract_job", "fill_report_job",
    "duplicate_dimension_keys_job", "sales_version_mismatch_job", "product_version_overlaps_job", "restated_sales_lines_job",
    "repair_product_history_job", "publish_sales_mart_job", "sales_close_restatements_job", "customer_profile_job",
    "fiscal_sales_comparison_job", "customer_retention_job", "products_bought_together_job", "rebuild_after_reset_job",
    "sales_cube_job", "sales_change_drivers_job", "open_order_backlog_job",
}]


@pytest.mark.parametrize("job,sql", ODD_SUBSET, ids=[j.__name__ for j, _ in ODD_SUBSET])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    got = job(spark, odd_dir).collect()
    want = duck_for(odd_dir).execute(sql).fetchall()
    assert multiset(map(tuple, got)) == multiset(want)


def test_null_profile_matches_brute_force(spark, odd_dir):
    rows = {(r.table_name, r.column_name): (r.row_count, r.null_count) for r in P.null_profile_job(spark, odd_dir).collect()}
    con = duck_for(odd_dir)
    for table in P.PROFILED_TABLES:
        columns = [c[0] for c in con.execute(f"DESCRIBE {table}").fetchall()]
        total = con.execute(f"SELECT count(*) FROM {table}").fetchall()[0][0]
        for c in columns:
            nulls = con.execute(f'SELECT count(*) FROM {table} WHERE "{c}" IS NULL').fetchall()[0][0]
            assert rows.pop((table, c)) == (total, nulls)
    assert rows == {}


def test_validate_source_schema(spark, sf_dir):
    rows = P.validate_source_schema_job(spark, sf_dir).collect()
    got = {(r.table_name, r.column_name): (r.found, r.spark_type) for r in rows}
    assert len(got) == 25 + 4 + 3
    assert got[("DimProduct", "StandardCost")] == (True, "decimal(19,4)")
    assert got[("DimProduct", "EndDate")] == (True, "timestamp_ntz")
    assert got[("DimProductSubcategory", "ProductCategoryKey")] == (True, "bigint")
    assert all(found for found, _ in got.values())


def test_marts_shuffle_the_sales_table_once(spark, sf_dir, monkeypatch):
    """What is built on the latest lines reads a stored copy, not the sales table again."""
    plans = []

    def keep_plan(build):
        def wrapped(lines, *args):
            built = build(lines, *args)
            plans.append(built._jdf.queryExecution().toString())
            return built
        return wrapped

    for name in ("sales_mart", "customer_profiles", "bought_together"):
        monkeypatch.setattr(M.M, name, keep_plan(getattr(M.M, name)))
    M.publish_sales_mart_job(spark, sf_dir)
    M.customer_profile_job(spark, sf_dir)
    M.products_bought_together_job(spark, sf_dir)
    assert len(plans) == 3
    assert not any("RevisionNumber" in plan for plan in plans)
