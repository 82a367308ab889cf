"""End-to-end jobs whose results are not fixed row for row: approximate
measures, injected NULLs, open choices of the kept row, written zones."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, data_root, duck, rows_of_duck, rows_of_spark
from refinery.plans import employee_repair, payroll, retail, transactions
from refinery.session import Workspace, path_exists


@pytest.fixture(scope="module")
def sf(spark):
    return os.path.join(data_root(), "sf0.01")


def test_summary_approx_within_five_percent(spark, sf):
    exact = {(r[0], r[1]): r for r in rows_of_duck(duck(sf), retail.CATEGORY_AGE_SUMMARY_SQL)}
    got = retail.summary_approx_query(spark, sf).collect()
    assert len(got) == len(exact)
    for r in got:
        e = exact[(r.Product_Category, r.Age_Group)]
        assert (r.Total_Revenue, r.Avg_Price, r.Transaction_Count) == pytest.approx((e[2], e[3], e[5]))
        assert abs(r.Unique_Customers - e[4]) <= max(1, 0.05 * e[4])


def test_numeric_profile_approx_rank_error(spark, sf):
    sales = spark.read.parquet(retail.sales_path(sf))
    exact = {r[0]: r for r in rows_of_duck(duck(sf), retail.RETAIL_NUMERIC_PROFILE_SQL)}
    for r in retail.numeric_profile_approx_query(spark, sf).collect():
        e = exact[r.column_name]
        assert (r["count"], r["min"], r["max"]) == (e[1], e[4], e[8])
        assert r.mean == pytest.approx(e[2]) and r.std == pytest.approx(e[3])
        col = F.col(r.column_name)
        for p, q in [(0.25, r.q25), (0.5, r.q50), (0.75, r.q75)]:
            below, upto = sales.agg(F.count_if(col < q), F.count_if(col <= q)).first()
            target = p * (r["count"] - 1)
            assert below - 0.01 * r["count"] <= target <= upto - 1 + 0.01 * r["count"]


def test_warehouse_purges_raw_and_staging_after_archiving(spark, sf):
    ws = Workspace.create(spark, prefix="t-warehouse")
    run = retail.retail_warehouse(spark.read.parquet(retail.sales_path(sf)), ws)
    assert run.rows_before_gate >= run.rows_after_gate == run.final.count()
    assert not path_exists(spark, f"{ws.root}/raw/retail_sales")
    assert not path_exists(spark, f"{ws.root}/staging/retail_summary")
    assert run.archived.count() == spark.read.parquet(retail.sales_path(sf)).count()


def test_department_payroll_with_fixed_stamp(spark, sf):
    ws = Workspace.create(spark, prefix="t-payroll")
    moment = dt.datetime(2024, 5, 6, 7, 8, 9)
    out = ws.zone("payroll_csv")
    got = payroll.department_payroll(spark.read.parquet(payroll.employees_path(sf)), out, as_of=moment)
    want = [r + (moment.date(), moment) for r in rows_of_duck(duck(sf), payroll.DEPARTMENT_TOTALS_SQL)]
    assert_same_rows(rows_of_spark(got), want)
    assert spark.read.option("header", "true").csv(out).count() == len(want)


def test_employee_warehouse_injection_and_report(spark, sf):
    ws = Workspace.create(spark, prefix="t-emp")
    run = payroll.employee_warehouse(spark.read.parquet(payroll.employees_path(sf)), ws, seed=11)
    before = {r[0]: r for r in rows_of_duck(duck(sf), payroll.STAGED_EMPLOYEES_SQL)}
    staged = run.staged.collect()
    assert len(staged) == len(before)
    injected = {"emp_gender": 0, "emp_salary": 0}
    for r in staged:
        b = before[r.sn_id]
        for i, c in enumerate(payroll.STAGED_COLUMNS):
            if c in injected and r[c] is None and b[i] is not None:
                injected[c] += 1
            else:
                assert r[c] == b[i], (c, r, b)
    report = {r.check: r.violations for r in run.report.collect()}
    assert report["rows"] == len(before) and report["distinct_sn_id"] == len(before)
    assert report["null_emp_salary"] >= injected["emp_salary"]
    assert run.department_totals.count() == len(rows_of_duck(duck(sf), payroll.DEPARTMENT_TOTALS_SQL))
    again = payroll.employee_warehouse(spark.read.parquet(payroll.employees_path(sf)), Workspace.create(spark), seed=11)
    assert again.staged.exceptAll(run.staged).count() == 0


def test_employee_repair_keeps_one_row_per_source_id(spark, sf):
    sheet = spark.read.parquet(employee_repair.sheet_path(sf))
    run = employee_repair.repair_employees(sheet, Workspace.create(spark, prefix="t-repair"))
    repaired = rows_of_duck(duck(sf), employee_repair.REPAIRED_ROWS_SQL)
    by_id: dict = {}
    for r in repaired:
        by_id.setdefault(r[-1], []).append(tuple(r[:-1]))
    published = [tuple(r) for r in rows_of_spark(run.published)]
    null_id_rows = len(by_id.get(None, []))
    assert len(published) == null_id_rows + len([k for k in by_id if k is not None])
    pool = {row for rows in by_id.values() for row in rows}
    assert all(row in pool for row in published)
    assert run.good.count() + run.bad.count() == sheet.count()


@pytest.mark.parametrize("grain,key", [("day", transactions.DAY_KEY), ("year", transactions.YEAR_KEY)])
def test_transaction_dedup_keeps_one_row_per_key(spark, sf, grain, key):
    staged = transactions.staged_rows(spark.read.parquet(transactions.raw_path(sf)))
    kept = transactions.dedup_transactions(staged, grain)
    assert kept.count() == staged.select(*key).distinct().count()
    pool = set(rows_of_spark(staged))
    assert all(r in pool for r in rows_of_spark(kept))


def test_transaction_cleanse_rerun_appends_again(spark, sf):
    raw = spark.read.parquet(transactions.raw_path(sf))
    first = transactions.cleanse_transactions(raw, Workspace.create(spark), target="t_clean_target")
    n = first.appended.count()
    transactions.cleanse_transactions(raw, Workspace.create(spark), target="t_clean_target")
    assert spark.table("t_clean_target").count() == 2 * n
    assert {r.check: r.violations for r in first.amount_check.collect()} == {"amount_outside_0_10000": first.appended.where(
        (F.col("Amount") < 0) | (F.col("Amount") > 10000)).count()}


def test_customer_merge_spreads_hot_customers_without_changing_rows(spark, sf):
    from refinery.plans import customers

    d = sf
    inputs = customers.read_inputs(spark, d)
    spread = customers.merge_customers(*inputs, task_rows=50)
    assert_same_rows(rows_of_spark(spread), rows_of_duck(duck(d), customers.CUSTOMER_MERGE_SQL))


def test_quality_report_query_equals_the_published_report(spark, sf):
    ws = Workspace.create(spark, prefix="t-emp-report")
    run = payroll.employee_warehouse(spark.read.parquet(payroll.employees_path(sf)), ws)
    assert_same_rows(rows_of_spark(payroll.quality_report_query(spark, sf)), rows_of_spark(run.report))


def test_profile_and_load_reports(spark, sf):
    from refinery.plans import landing

    run = landing.profile_and_load(spark.read.parquet(landing.landed_path(sf)), Workspace.create(spark), target="t_landed")
    assert run.header_mismatch.count() == 0
    assert {r.column_name for r in run.columns.collect()} == set(landing.TYPES)
    assert {r.column_name for r in run.profile.collect()} == {"transaction_id", "quantity", "price_per_unit", "total_amount"}
    assert spark.table("t_landed").count() == run.loaded.count()


def test_transaction_cleanse_reports_match_the_standalone_reports(spark, sf):
    raw = spark.read.parquet(transactions.raw_path(sf))
    run = transactions.cleanse_transactions(raw, Workspace.create(spark), target="t_clean_reports")
    assert_same_rows(rows_of_spark(run.contract), rows_of_spark(transactions.contract_report(raw)))
    assert_same_rows(rows_of_spark(run.quality), rows_of_spark(transactions.quality_report(transactions.staged_rows(raw))))
    assert run.appended.columns == transactions.STAGED_COLUMNS


def test_customer_merge_job_reports(spark, sf):
    from refinery.operators.quality import null_counts, shape
    from refinery.plans import customers

    run = customers.customer_merge_job(*customers.read_inputs(spark, sf), Workspace.create(spark), target="t_merged")
    assert_same_rows(rows_of_spark(run.null_counts), rows_of_spark(null_counts(run.loaded)))
    assert_same_rows(rows_of_spark(run.shape), rows_of_spark(shape(run.loaded)))
    assert run.bad_amounts.count() == run.loaded.where("amount IS NULL OR amount <= 0").count()


def test_profile_reports_from_one_scan_match_the_separate_ones(spark, sf):
    from refinery.operators.profile import column_info, describe, max_widths, reports_from_wide, wide_profile, with_quartiles
    from refinery.operators.quality import null_columns

    sales = spark.read.parquet(retail.sales_path(sf))
    derived = reports_from_wide(wide_profile(sales), sales.schema)
    assert_same_rows(rows_of_spark(derived["columns"]), rows_of_spark(column_info(sales)))
    assert_same_rows(rows_of_spark(derived["widths"]), rows_of_spark(max_widths(sales)))
    assert_same_rows(rows_of_spark(derived["null_columns"]), rows_of_spark(null_columns(sales)))
    numeric = retail.NUMERIC_COLUMNS
    assert_same_rows(rows_of_spark(with_quartiles(derived["moments"], sales, numeric)), rows_of_spark(describe(sales, numeric)))
