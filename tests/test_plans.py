"""Physical plans: no Python evaluation, pruned and filtered scans, one scan
for a whole rule list, ANSI mode on and off, and empty or all-NULL input."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, data_root, duck, rows_of_duck, rows_of_spark
from refinery.operators.landed_csv import csv_shape
from refinery.operators.profile import describe, max_widths
from refinery.operators.quality import duplicate_rows, null_counts
from refinery.operators.windows import moving_avg, split_heavy
from refinery.operators.words import merge_counts, word_count
from refinery.plans import customers, employee_repair, payroll, retail, transactions, words

PLAN_QUERIES = [
    retail.summary_approx_query, retail.top_customers_query, retail.null_counts_query,
    transactions.staging_query, transactions.contract_report_query, transactions.monthly_summary_query,
    employee_repair.good_repaired_join_query, employee_repair.repair_report_query,
    customers.merge_report_query, words.word_count_merge_query, payroll.department_cardinality_query,
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", PLAN_QUERIES, ids=[q.__name__ for q in PLAN_QUERIES])
def test_no_python_evaluation(spark, sf0001, query):
    plan = plan_of(query(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_rule_list_is_one_scan_and_scans_are_pruned(spark, sf0001):
    plan = plan_of(transactions.contract_report_query(spark, sf0001))
    assert plan.count("FileScan parquet") == 1
    top = plan_of(retail.top_customers_query(spark, sf0001))
    assert "PushedFilters: [IsNotNull(Quantity), IsNotNull(Price_Per_unit), IsNotNull(Customer_Id)]" in top
    assert "ReadSchema: struct<Customer_Id:string,Quantity:int,Price_Per_unit:int>" in top


ANSI_CASES = [
    (transactions.standardize_query, transactions.TRANSACTION_STANDARDIZE_SQL),
    (employee_repair.repair_report_query, employee_repair.EMPLOYEE_REPAIR_REPORT_SQL),
    (retail.enrichment_query, retail.RETAIL_ENRICHMENT_SQL),
    (words.word_count_merge_query, words.WORD_COUNT_MERGE_SQL),
]


@pytest.mark.parametrize("query,sql", ANSI_CASES, ids=[q.__name__ for q, _ in ANSI_CASES])
def test_same_results_with_ansi_off(spark, query, sql):
    data_dir = os.path.join(data_root(), "odd")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        got = rows_of_spark(query(spark, data_dir))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert_same_rows(got, rows_of_duck(duck(data_dir), sql))


def test_empty_and_all_null_input(spark):
    empty = spark.createDataFrame([], "k STRING, o INT, v INT, s STRING")
    nulls = spark.createDataFrame([(None, None, None, None)] * 3, "k STRING, o INT, v INT, s STRING")
    for df in (empty, nulls):
        n = df.count()
        prof = {r.column_name: r for r in describe(df, ["o", "v"]).collect()}
        assert prof["v"]["count"] == 0 and prof["v"].mean is None and prof["v"].q50 is None
        assert {r.column_name: r.null_count for r in null_counts(df).collect()} == {c: n for c in df.columns}
        assert duplicate_rows(df).first().distinct_rows == min(n, 1)
        assert {r.column_name: r.max_width for r in max_widths(df).collect()} == {c: None for c in df.columns}
        assert word_count(df.select(F.coalesce("s", F.lit("")).alias("value"))).count() == 0
        assert merge_counts(df.select(F.coalesce("s", F.lit("")).alias("value"))).count() == 0
        assert moving_avg(df, "v", ["k"], [F.col("o").asc_nulls_first()], "m").where("m IS NOT NULL").count() == 0
    files = spark.createDataFrame([("f.csv", "")], "file_path STRING, content STRING")
    assert [tuple(r) for r in csv_shape(files).collect()] == [("f.csv", 0, 0, True)]


def test_profiles_of_tables_without_numbers_and_null_file_text(spark):
    from refinery.operators.profile import describe_approx

    text_only = spark.createDataFrame([("a",)], "s STRING")
    assert describe(text_only).count() == 0 and describe_approx(text_only).count() == 0
    files = spark.createDataFrame([("n.csv", None)], "file_path STRING, content STRING")
    assert [tuple(r) for r in csv_shape(files).collect()] == [("n.csv", 0, 0, True)]


def test_small_customers_need_one_shuffle_for_all_their_figures(spark, sf0001):
    sales = spark.read.parquet(retail.sales_path(sf0001)).where("Customer_Id IS NOT NULL")
    usual, _ = split_heavy(sales, ["Customer_Id"], 1_000_000)
    plan = plan_of(retail._customer_figures(usual, whole_keys=True))
    assert plan.count("Exchange hashpartitioning") == 1 and "SortMergeJoin" not in plan


@pytest.mark.parametrize("task_rows", [1, 3, 1_000_000])
def test_enrichment_is_the_same_however_customers_are_spread(spark, task_rows):
    data_dir = os.path.join(data_root(), "odd")
    sales = spark.read.parquet(retail.sales_path(data_dir))
    twice = sales.unionByName(sales)
    con = duck(data_dir)
    con.execute("CREATE TABLE doubled AS SELECT * FROM retail_sales UNION ALL SELECT * FROM retail_sales")
    want = rows_of_duck(con, retail.RETAIL_ENRICHMENT_SQL.replace("FROM retail_sales", "FROM doubled"))
    assert_same_rows(rows_of_spark(retail.enrich_sales(twice, task_rows)), want)


def test_split_heavy_sets_large_and_null_keys_apart(spark):
    df = spark.createDataFrame([("a", 1)] * 3 + [("b", 2)] * 2 + [(None, 3)], "k STRING, v INT")
    usual, heavy = split_heavy(df, ["k"], 2)
    assert sorted(r.v for r in usual.collect()) == [2, 2] and sorted(r.v for r in heavy.collect()) == [1, 1, 1, 3]
