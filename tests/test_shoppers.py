"""Customer figures on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from refinery.plans import customer_base, shoppers
from refinery.plans.transactions import RAW_COLUMNS

SCHEMA = ", ".join(f"{c} {'long' if c == 'CustomerID' else 'string'}" for c in RAW_COLUMNS)


def raw(spark, *rows: dict):
    return spark.createDataFrame([tuple(r.get(c) for c in RAW_COLUMNS) for r in rows], SCHEMA)


@pytest.mark.parametrize("task_rows", [None, 2])
def test_accounts_connected_through_others_form_one_group(spark, task_rows):
    chain = [dict(CustomerID=c, Email=f" Made-up{c + d}@Mail.example ") for c in range(10, 30) for d in (0, 1)]
    crowd = [dict(CustomerID=c, Email="shared@mail.example") for c in range(100, 140)] * 2
    alone = [dict(CustomerID=5, Email="five@mail.example"), dict(CustomerID=None, Email="five@mail.example"), dict(CustomerID=6, Email="none"), dict(CustomerID=7)]
    got = {tuple(r) for r in shoppers.duplicate_accounts(raw(spark, *chain, *crowd, *alone), task_rows).collect()}
    assert got == {(c, 10, 20) for c in range(10, 30)} | {(c, 100, 40) for c in range(100, 140)}


def test_latest_address_and_places_in_time(spark):
    sales = raw(
        spark,
        dict(CustomerID=1, Email="b@x.example", TransactionDate="2024-01-05", Location="new  york"),
        dict(CustomerID=1, Email="A@x.example", TransactionDate="01/05/2024", Location="New York"),
        dict(CustomerID=1, Email="0@x.example", Location="Rome"),
        dict(CustomerID=1, Email="bad@x", TransactionDate="2024-03-01", Location="Oslo"),
        dict(CustomerID=1, TransactionDate="2024-02-01", Location="NEW YORK"),
        dict(CustomerID=2, Email="c@x.example\n", TransactionDate="2024-03-01", Location=" "),
    )
    day = lambda m, d: dt.date(2024, m, d)
    assert [tuple(r) for r in shoppers.mailing_list(sales).collect()] == [(1, "a@x.example", "x.example", day(1, 5))]
    assert sorted(map(tuple, shoppers.location_history(sales).collect()), key=lambda r: r[2]) == [
        (1, "NEW YORK", day(1, 5), day(2, 29), False), (1, "OSLO", day(3, 1), None, True)]


def test_copies_of_a_sale_count_once_and_nobody_is_lost(spark):
    day = dt.date(2024, 1, 31)
    sales = spark.createDataFrame([(1, 7, day, 2.5), (1, 7, day, 2.5), (2, 7, dt.date(2024, 3, 1), None), (3, None, day, 9.0)],
                                  "txn_id long, customer_id long, txn_date date, amount double").selectExpr("* except (amount)", "CAST(amount AS DECIMAL(10,2)) AS amount")
    people = spark.createDataFrame([(8, None)], "customer_id long, name string")
    places = spark.createDataFrame([(9, "Rome"), (9, "Oslo"), (9, "Rome"), (None, "Bonn")], "customer_id long, city string")
    got = {r.customer_id: (r.has_profile, r.name, r.transactions, float(r.total_amount), r.cities) for r in customer_base.overview(people, sales, places).collect()}
    assert got == {7: (False, "unknown", 2, 2.5, []), 8: (True, "unknown", 0, 0.0, []), 9: (False, "unknown", 0, 0.0, ["Oslo", "Rome"])}
    assert sorted((r.months_since, r.customers, r.retention, float(r.amount)) for r in customer_base.retention(sales).collect()) == [(0, 1, 1.0, 2.5), (2, 1, 1.0, 0.0)]
