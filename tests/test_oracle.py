"""Every query with a DuckDB statement of its result is compared with it,
on the sf0.01 tables and on the small tables with NULLs and repeated rows."""

from __future__ import annotations

import os

import pytest

from compare import assert_same_rows, data_root, duck, rows_of_duck, rows_of_spark
from refinery.plans import (
    customer_base, customers, employee_repair, landing, live_sales, payroll, retail, sales_cleanse, sales_updates, shoppers, staff, transactions, words,
)

CASES = [
    ("retail_warehouse", retail.warehouse_query, retail.RETAIL_WAREHOUSE_SQL),
    ("retail_category_age_summary", retail.summary_query, retail.CATEGORY_AGE_SUMMARY_SQL),
    ("retail_archive", retail.archive_query, retail.RETAIL_ARCHIVE_SQL),
    ("retail_enrichment", retail.enrichment_query, retail.RETAIL_ENRICHMENT_SQL),
    ("retail_top_customers", retail.top_customers_query, retail.TOP_CUSTOMERS_SQL),
    ("retail_page", retail.page_query, retail.RETAIL_PAGE_SQL),
    ("retail_null_counts", retail.null_counts_query, retail.RETAIL_NULL_COUNTS_SQL),
    ("retail_duplicate_rows", retail.duplicate_rows_query, retail.RETAIL_DUPLICATE_ROWS_SQL),
    ("retail_numeric_profile", retail.numeric_profile_query, retail.RETAIL_NUMERIC_PROFILE_SQL),
    ("retail_column_info", retail.column_info_query, retail.RETAIL_COLUMN_INFO_SQL),
    ("retail_text_widths", retail.text_widths_query, retail.RETAIL_TEXT_WIDTHS_SQL),
    ("retail_distinct_customers", retail.distinct_customers_query, retail.RETAIL_DISTINCT_CUSTOMERS_SQL),
    ("employee_department_cardinality", payroll.department_cardinality_query, payroll.DEPARTMENT_CARDINALITY_SQL),
    ("employee_bad_records", employee_repair.bad_records_query, employee_repair.EMPLOYEE_BAD_RECORDS_SQL),
    ("employee_good_records", employee_repair.good_records_query, employee_repair.EMPLOYEE_GOOD_RECORDS_SQL),
    ("employee_repair_report", employee_repair.repair_report_query, employee_repair.EMPLOYEE_REPAIR_REPORT_SQL),
    ("employee_good_repaired_join", employee_repair.good_repaired_join_query, employee_repair.EMPLOYEE_GOOD_REPAIRED_JOIN_SQL),
    ("employee_unparsed_dates", employee_repair.unparsed_dates_query, employee_repair.UNPARSED_DATES_SQL),
    ("transaction_contract_report", transactions.contract_report_query, transactions.TRANSACTION_CONTRACT_REPORT_SQL),
    ("transaction_standardize", transactions.standardize_query, transactions.TRANSACTION_STANDARDIZE_SQL),
    ("transaction_staging", transactions.staging_query, transactions.TRANSACTION_STAGING_SQL),
    ("transaction_quality_report", transactions.quality_report_query, transactions.TRANSACTION_QUALITY_REPORT_SQL),
    ("transaction_duplicate_keys", transactions.duplicate_keys_query, transactions.TRANSACTION_DUPLICATE_KEYS_SQL),
    ("transaction_remark_values", transactions.remark_values_query, transactions.TRANSACTION_REMARK_VALUES_SQL),
    ("monthly_transaction_summary", transactions.monthly_summary_query, transactions.MONTHLY_TRANSACTION_SUMMARY_SQL),
    ("customer_merge", customers.merge_query, customers.CUSTOMER_MERGE_SQL),
    ("customer_merge_quality_report", customers.merge_report_query, customers.CUSTOMER_MERGE_QUALITY_REPORT_SQL),
    ("word_count", words.word_count_query, words.WORD_COUNT_SQL),
    ("word_count_merge", words.word_count_merge_query, words.WORD_COUNT_MERGE_SQL),
    ("csv_file_profile", landing.csv_file_profile_query, landing.CSV_FILE_PROFILE_SQL),
    ("profile_and_load", landing.profile_and_load_query, landing.PROFILE_AND_LOAD_SQL),
    ("staff_csv_cleanse", staff.staff_csv_cleanse_query, staff.STAFF_CSV_CLEANSE_SQL),
    ("retail_price_extent", retail.price_extent_query, retail.RETAIL_PRICE_EXTENT_SQL),
    ("live_daily_sales", live_sales.live_daily_sales_query, live_sales.LIVE_DAILY_SALES_SQL),
    ("staff_file_ingest", staff.staff_file_ingest_query, staff.STAFF_FILE_INGEST_SQL),
    ("staff_stream_dedup", staff.staff_stream_dedup_query, staff.STAFF_STREAM_DEDUP_SQL),
    ("continuous_transaction_etl", transactions.continuous_etl_query, transactions.TRANSACTION_STAGING_SQL),
    ("landed_sales_upsert", sales_updates.landed_sales_upsert_query, sales_updates.LANDED_SALES_UPSERT_SQL),
    ("landed_csv_schema", landing.csv_schema_query, landing.LANDED_CSV_SCHEMA_SQL),
    ("retail_sales_cleanse", sales_cleanse.retail_sales_cleanse_query, sales_cleanse.RETAIL_SALES_CLEANSE_SQL),
    ("category_growth_report", sales_cleanse.category_growth_query, sales_cleanse.CATEGORY_GROWTH_SQL),
    ("customer_merge_reconciliation", customers.reconciliation_query, customers.CUSTOMER_MERGE_RECONCILIATION_SQL),
    ("customer_mailing_list", shoppers.mailing_list_query, shoppers.CUSTOMER_MAILING_LIST_SQL),
    ("customer_duplicate_accounts", shoppers.duplicate_accounts_query, shoppers.CUSTOMER_DUPLICATE_ACCOUNTS_SQL),
    ("customer_location_history", shoppers.location_history_query, shoppers.CUSTOMER_LOCATION_HISTORY_SQL),
    ("customer_segmentation", shoppers.segmentation_query, shoppers.CUSTOMER_SEGMENTATION_SQL),
    ("products_bought_together", shoppers.bought_together_query, shoppers.PRODUCTS_BOUGHT_TOGETHER_SQL),
    ("transaction_revenue_risk", shoppers.revenue_risk_query, shoppers.TRANSACTION_REVENUE_RISK_SQL),
    ("customer_overview", customer_base.overview_query, customer_base.CUSTOMER_OVERVIEW_SQL),
    ("customer_retention", customer_base.retention_query, customer_base.CUSTOMER_RETENTION_SQL),
    ("employee_null_columns", payroll.null_columns_query, payroll.EMPLOYEE_NULL_COLUMNS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, folder, name, query, sql):
    data_dir = os.path.join(data_root(), folder)
    got = query(spark, data_dir)
    want = rows_of_duck(duck(data_dir), sql)
    assert_same_rows(rows_of_spark(got), want)


def test_partition_sizes_add_up_to_the_table(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    sizes = [r["row_count"] for r in retail.partition_sizes_query(spark, data_dir).collect()]
    assert min(sizes) > 0 and sum(sizes) == spark.read.parquet(f"{data_dir}/retail_sales.parquet").count()
