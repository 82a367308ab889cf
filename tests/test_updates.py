"""Merging landed files, replacing tables, quarantines and zones. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from refinery.functions.text import extract
from refinery.operators.csv_types import declared, infer_types
from refinery.operators.landed_csv import header_names
from refinery.operators.words import merge_counts
from refinery.plans import customers, sales_cleanse, sales_updates
from refinery.session import Workspace, path_exists
from refinery.sources.archive import archive, content_digest
from refinery.sources.files import read_zone_csv, write_csv, write_parquet
from refinery.sources.tables import load_files, read_table, save_table

SALES = "Transaction_Id BIGINT, Date DATE, Customer_Id STRING, Gender STRING, Age INT, Product_Category STRING, Quantity INT, Price_Per_unit INT, Total_Amount INT"
HEADER = "Transaction_Id,Date,Customer_Id,Product Category,Quantity,Price per Unit,Total Amount\n"
DAY = dt.date(2024, 1, 2)


@pytest.fixture()
def ws(spark, tmp_path):
    return Workspace.create(spark, root=str(tmp_path))


def test_landed_files_merge_once_and_are_consumed(spark, ws):
    sales = [(1, DAY, "C1", "M", 30, "A", 1, 2, 2), (1, DAY, "C1", "M", 30, "A", 1, 2, 2), (2, None, None, "F", None, "B", 1, 1, 1)]
    files = [
        ("b.csv", HEADER + '1,2024-01-03,"C,1",,5,6,30\n1,2024-02-30,C1,A,1,1,1\n,2024-01-02,C1,A,1,1,1\n7,,,,,,\n'),
        ("a.csv", HEADER + "1,2024-01-09,late,A,1,1,1\n3,2024-01-02,C3,A,2147483648,1,1\n3,2024-01-02,C3,A,1\n"),
        # another order of columns, and one that the table hasn't
        ("c.csv", "Total Amount,Extra,Transaction_Id\n8,x,2\n"), ("d.csv", ""), ("e.csv", HEADER),
    ]
    table = ws.table("sales")
    save_table(spark.createDataFrame(sales, SALES), table, path=ws.published("sales"))
    spark.sql(f"COMMENT ON TABLE {table} IS 'kept'")
    want = {
        (1, dt.date(2024, 1, 3), "C,1", "M", 30, None, 5, 6, 30),
        (2, None, None, "F", None, None, None, None, 8), (7, None, None, None, None, None, None, None, None)}
    for _ in range(2):  # merging the same files again changes nothing
        again = Workspace.create(spark, root=ws.root)
        landing = again.zone("landing")
        write_parquet(spark.createDataFrame(files, "file_path STRING, content STRING"), landing)
        run = sales_updates.merge_landed_sales(landing, table, again)
        rows = list(map(tuple, run.table.collect()))
        assert set(rows) == want and len(rows) == 3 and not path_exists(spark, landing)
        assert sorted((r["file_path"], r["pos"], *r["faults"]) for r in run.rejected.collect()) == [
            ("a.csv", 2, "quantity_type"), ("a.csv", 3, "field_count"), ("b.csv", 2, "date_type"), ("b.csv", 3, "transaction_id_missing")]
    assert spark.catalog.getTable(table).description == "kept"


def test_a_failed_merge_keeps_the_landed_files(spark, ws):
    landing = ws.zone("landing")
    write_parquet(spark.createDataFrame([("a.csv", HEADER)], "file_path STRING, content STRING"), landing)
    with pytest.raises(Exception):
        sales_updates.merge_landed_sales(landing, ws.table("absent"), ws)
    assert path_exists(spark, landing)


def test_types_widen_over_files(spark):
    files = spark.createDataFrame([
        ("a", 'N,Big, D ,Day,Text,None,"Q ""x"""\n1,1,1,2024-01-02,1,,\n-7,3000000000,2.5,2024-02-29, 2,,5\n'), ("b", "n,n\n2147483647,1\n"), ("c", ""), ("d", "Only\n")], "file_path STRING, content STRING")
    got = infer_types(files)
    assert {tuple(r) for r in got.collect()} == {
        ("n", 2, 4, "INT"), ("big", 1, 2, "BIGINT"), ("d", 1, 2, "DOUBLE"), ("day", 1, 2, "DATE"), ("text", 1, 2, "STRING"),
        ("none", 1, 0, "STRING"), ('q_"x"', 1, 1, "INT"), ("only", 1, 0, "STRING")}
    assert declared(got, ["day", "n"]) == "`day` DATE, `n` INT"
    assert header_names(files).where("file_path = 'a'").first()["header"][-1] == 'q_"x"'


def test_sales_are_kept_or_quarantined_with_reasons(spark, ws):
    sales = [(1, DAY, " c1", "female", 3, "a ", 2, 5, 0), (1, DAY, " c1", "female", 3, "a ", 2, 5, 0), (2, DAY, " ", "x", 3, None, -1, 5, 1), (3, None, "C", None, None, "A", None, 0, 9)]
    run = sales_cleanse.cleanse_sales(spark.createDataFrame(sales, SALES), ws)
    assert list(map(tuple, run.kept.collect())) == [(1, DAY, "C1", "F", 3, "A", 2, 5, 10)]
    assert {r["Transaction_Id"]: r["failed"] for r in run.quarantined.collect()} == {
        2: ["Product_Category_required", "Customer_Id_required", "Total_Amount_positive"], 3: ["Price_Per_unit_positive", "Total_Amount_positive"]}
    assert tuple(run.report.first()) == (1, 2, 1)
    none = sales_cleanse.cleanse_sales(spark.createDataFrame([], SALES), Workspace.create(spark, root=ws.root))
    assert none.kept.count() == none.quarantined.count() == 0 and tuple(none.report.first()) == (0, 0, 0)


def test_reconciliation_never_makes_the_merged_rows(spark):
    n = 100_000  # merged, one key would give 10**15 rows
    one = spark.range(n).select(F.lit(1).cast("long").alias("customer_id"), F.lit("x").alias("name"), F.lit("y").alias("city"))
    sales = spark.range(n).select(F.lit(1).cast("long").alias("customer_id"), F.lit(1).cast("decimal(10,2)").alias("amount"))
    row = customers.reconcile(one, sales, one).first()
    assert row["merged_rows"] == n**3 and row["merged_amount"] == n**3


def test_csv_zones_are_lossless_and_split(spark, ws):
    texts = ["\\N", "\\", "a\nb\r\nc", "\\n", "\\s\\", "", None, '"', 'x","y', " padded "]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts * 3000)], "id BIGINT, name STRING").coalesce(1)
    path = ws.zone("csv")
    write_csv(rows, path, zone=True)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        read = read_zone_csv(spark, path, "id BIGINT, name STRING")
        assert read.rdd.getNumPartitions() > 3
        assert {r["id"]: r["name"] for r in read.collect()} == dict(enumerate(texts * 3000))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_loaded_texts_survive_a_text_table(spark, ws):
    from refinery.sources.tables import create_text_table

    path, more = ws.zone("csv"), ws.zone("more")
    rows = spark.createDataFrame([("\\N",), (None,), ("a\nb",)], "name STRING")
    for p in (path, more):
        write_csv(rows, p, zone=True)
    create_text_table(spark, ws.table("names"), "name STRING", path)
    load_files(spark, more, ws.table("names"))
    assert sorted(str(r["name"]) for r in read_table(spark, ws.table("names")).collect()) == sorted(["\\N", "None", "a\nb"] * 2)


def test_archives_are_compared_by_content_and_never_overwritten(spark, ws):
    a = spark.createDataFrame([(1, None), (None, 1), (2, 2)], "x INT, y INT")
    assert content_digest(a) == content_digest(a.orderBy(F.desc("x")))
    assert content_digest(a) != content_digest(spark.createDataFrame([(None, 1), (None, 1), (2, 2)], "x INT, y INT"))
    src, dst = ws.zone("src"), ws.zone("dst")
    write_parquet(a, src)
    write_parquet(a.limit(1), dst)
    with pytest.raises(Exception):
        archive(ws, src, dst, purge=[src])
    assert path_exists(spark, src) and spark.read.parquet(dst).count() == 1


def test_totals_past_64_bits_leave_other_words_alone(spark):
    lines = spark.createDataFrame([(f"big\t{2**63 - 1}",), ("big\t5",), ("a\t2",), ("a\t-3",)], "value STRING")
    assert {r["word"]: r["count"] for r in merge_counts(lines).collect()} == {"big": None, "a": -1}


def test_extract(spark):
    df = spark.createDataFrame([("id-42x",), ("none",), (None,)], "s STRING")
    assert [r[0] for r in df.select(extract("s", "([0-9]+)", 1)).collect()] == ["42", "", None]
