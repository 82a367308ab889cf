"""Sources and sinks make real round trips and are compared with their input."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, rows_of_spark
from refinery.operators.columns import minmax_scale, project, rename, rename_all, stamp
from refinery.operators.cleanse import fill_blanks, fill_nulls, fill_strings, repair_date, repair_domain, repair_int, repair_pattern, repair_range
from refinery.operators.profile import partition_sizes
from refinery.operators.relational import head, slice_table, union_all
from refinery.session import Workspace
from refinery.sources.files import read_csv, read_parquet, read_text, write_csv, write_parquet, write_text
from refinery.sources.tables import (
    append_table,
    create_parquet_table,
    create_text_table,
    load_files,
    overwrite_table,
    query,
    save_table,
)

ROWS = [
    (1, " padded ", "", Decimal("10.50"), dt.date(2024, 1, 2)),
    (2, None, "x,y", Decimal("-1.00"), None),
    (2, None, "x,y", Decimal("-1.00"), None),
    (3, 'say "hi"', "line\nbreak", None, dt.date(2023, 12, 31)),
]
DDL = "id BIGINT, name STRING, note STRING, amount DECIMAL(10,2), day DATE"


@pytest.fixture()
def ws(spark, tmp_path):
    return Workspace.create(spark, root=str(tmp_path))


@pytest.fixture()
def rows(spark):
    return spark.createDataFrame(ROWS, DDL)


def test_zone_csv_round_trip_through_a_text_table(spark, ws, rows):
    path = ws.zone("csv")
    write_csv(rows, path, zone=True)
    table = create_text_table(spark, "t_text_rows", DDL, path, header=True)
    assert_same_rows(rows_of_spark(table), rows_of_spark(rows))
    # loading the same files again appends them
    load_files(spark, path, "t_text_rows")
    assert spark.table("t_text_rows").count() == 2 * len(ROWS)


def test_plain_csv_reads_as_text_with_a_schema_or_inferred(spark, ws, rows):
    path = ws.zone("plain")
    write_csv(rows.drop("note"), path)
    text = read_csv(spark, path)
    assert text.dtypes == [(c, "string") for c in ["id", "name", "amount", "day"]]
    typed = read_csv(spark, path, schema="id BIGINT, name STRING, amount DECIMAL(10,2), day DATE")
    assert typed.where(F.col("name") == " padded ").count() == 1
    inferred = read_csv(spark, path, infer=True)
    assert dict(inferred.dtypes)["id"] in ("int", "bigint")


def test_parquet_tables_overwrite_append_and_save(spark, ws, rows):
    path = ws.zone("pq")
    write_parquet(rows, path)
    assert_same_rows(rows_of_spark(read_parquet(spark, path)), rows_of_spark(rows))
    create_parquet_table(spark, "t_pq_rows", path)
    overwrite_table(rows.limit(1).toDF("a", "b", "c", "d", "e"), "t_pq_rows")  # binds by position
    assert spark.table("t_pq_rows").columns == ["id", "name", "note", "amount", "day"]
    assert spark.table("t_pq_rows").count() == 1
    append_table(rows, "t_pq_rows")
    assert spark.table("t_pq_rows").count() == 1 + len(ROWS)
    saved = save_table(rows.select("id"), "t_pq_rows", "parquet", path=ws.zone("saved"))
    assert saved.columns == ["id"] and saved.count() == len(ROWS)


def test_text_sink_and_temp_view_sql(spark, ws, rows):
    path = ws.zone("text")
    write_text(rows.where("id = 1"), path, ["id", "amount"], sep="\t")
    assert [r.value for r in read_text(spark, path).collect()] == ["1\t10.50"]
    got = query(spark, "SELECT count(*) AS n FROM r WHERE name IS NULL", r=rows).first().n
    assert got == 2


def test_column_operators(spark, rows):
    assert project(rows, keep=["note", "id"], drop=["absent"]).columns == ["note", "id"]
    assert rename_all(rows, list("abcde")).columns == list("abcde")
    assert rename(rows, {"id": "key"}).columns[0] == "key"
    moment = dt.datetime(2024, 1, 2, 3, 4, 5)
    stamped = stamp(rows, moment).select("current_date", "timestamp").distinct().collect()
    assert [(r.current_date, r.timestamp) for r in stamped] == [(moment.date(), moment)]
    scaled = minmax_scale(rows, "amount", "s").select("id", "s").collect()
    assert sorted((r.id, r.s) for r in scaled if r.s is not None) == [(1, 1.0), (2, 0.0), (2, 0.0)]
    flat = minmax_scale(rows.where("id = 1"), "amount", "s").first().s
    assert flat is None


def test_fill_and_repair_operators(spark):
    df = spark.createDataFrame(
        [(None, None, "None", " 7", 150, "2024-01-02"), ("a", 3, "  ", "x", 5, "bad"), ("b", None, "ok", "0", None, None)],
        "s STRING, n INT, t STRING, d STRING, r INT, day STRING",
    )
    assert fill_strings(df, "unknown").where("n IS NULL").count() == 2
    assert fill_strings(df, "unknown").where("s = 'unknown'").count() == 1
    assert fill_nulls(df, {"n": "9", "absent": 1}).where("n = 9").count() == 2
    blanks = fill_blanks(df, {"t": "filled"}, sentinels=["None"]).select("t").collect()
    assert [r.t for r in blanks] == ["filled", "filled", "ok"]
    fixed = df.select(
        repair_pattern("s", "^a$", "z").alias("p"),
        repair_int(F.trim("d"), 25).alias("i"),
        repair_range("r", 0, 100, 100).alias("g"),
        repair_domain("t", ["ok"], "Active").alias("m"),
        repair_date("day", "yyyy-MM-dd", "2024-07-08").alias("day"),
    ).collect()
    assert [tuple(r) for r in fixed] == [
        (None, 7, 100, "Active", dt.date(2024, 1, 2)),
        ("a", 25, 5, "Active", dt.date(2024, 7, 8)),
        ("z", 25, None, "ok", dt.date(2024, 7, 8)),
    ]


def test_union_page_head_and_partition_sizes(spark, rows):
    wide = union_all([rows, rows.select(F.col("id").cast("int"), "name", "note", "amount", "day")])
    assert wide.count() == 2 * len(ROWS) and wide.schema == rows.schema
    page = slice_table(rows, [F.col("id").asc()], 2, 2, 2, 3).collect()
    assert [(r.row_pos, r.name) for r in page] == [(2, None), (3, None)]
    assert [r.id for r in head(rows, 2, [F.col("id").desc()]).collect()] == [3, 2]
    assert sum(r.rows for r in partition_sizes(rows.repartition(3)).collect()) == len(ROWS)


def test_staff_folder_reads_only_csv_files_and_keeps_empty_apart_from_null(spark, tmp_path):
    from refinery.plans.staff import cleanse_staff, read_staff_folder

    # staff files made up for the test; only *.csv files count
    folder = tmp_path / "incoming"
    folder.mkdir()
    (folder / "a.csv").write_text('Name,GENDER,Salary,Hire_Date\n"Ann","F","100","2024-01-02"\n,"",,"n/a"\n')
    (folder / "b.csv").write_text('Name,GENDER,Salary,Hire_Date\n"Ann","F","100","2024-01-02"\n" Bo ","M","1,5","2024-02-30"\n')
    (folder / "c.CSV").write_text('Name,GENDER,Salary,Hire_Date\n"Skip","M","1","2024-01-01"\n')
    (folder / "d.csv.tmp").write_text('Name,GENDER,Salary,Hire_Date\n"Skip","M","1","2024-01-01"\n')
    drops = read_staff_folder(spark, str(folder))
    assert drops.count() == 4
    got = sorted((tuple(r) for r in cleanse_staff(drops).collect()), key=str)
    assert got == sorted(
        [("Ann", "F", "100", dt.date(2024, 1, 2)), ("no_name", "", "0", None), (" Bo ", "M", "1,5", None)], key=str
    )


def test_dedup_by_key_with_an_order_keeps_the_first_row(spark):
    from refinery.operators.cleanse import dedup

    df = spark.createDataFrame(
        [(1, 3, "c"), (1, 1, "a"), (1, None, "n"), (2, 5, "x"), (None, 1, "k"), (None, 2, "l")], "k INT, o INT, v STRING"
    )
    first = sorted((tuple(r) for r in dedup(df, ["k"], ["o"]).collect()), key=str)
    assert first == sorted([(1, None, "n"), (2, 5, "x"), (None, 1, "k")], key=str)
    last = sorted((tuple(r) for r in dedup(df, ["k"], ["o"], descending=True).collect()), key=str)
    assert last == sorted([(1, 3, "c"), (2, 5, "x"), (None, 2, "l")], key=str)
    assert dedup(df, ["k"]).count() == 3 and dedup(df).count() == 6


def test_casts_dates_summaries_and_sort(spark):
    from refinery.functions.dates import to_dates
    from refinery.functions.numeric import cast_columns
    from refinery.operators.relational import sort, summarize

    df = spark.createDataFrame([("1", "2024-01-02", "a"), ("x", "bad", "a"), (None, None, None)], "n STRING, d STRING, g STRING")
    typed = to_dates(cast_columns(df, {"n": "int", "absent": "int"}), {"d": "yyyy-MM-dd", "absent": "yyyy"})
    assert [tuple(r) for r in typed.collect()] == [(1, dt.date(2024, 1, 2), "a"), (None, None, "a"), (None, None, None)]
    sums = summarize(typed, ["g"], {"rows": F.count(F.lit(1)), "n_sum": F.sum("n")})
    assert sorted(((r.g, r.rows, r.n_sum) for r in sums.collect()), key=str) == sorted([("a", 2, 1), (None, 1, None)], key=str)
    assert [r.g for r in sort(typed, [F.col("g").desc_nulls_last()]).collect()] == ["a", "a", None]


def test_stamp_date_follows_the_session_time_zone(spark, rows):
    moment = dt.datetime(2024, 1, 1, 23, 30, tzinfo=dt.timezone.utc)
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        got = stamp(rows, moment).select(F.col("current_date"), F.date_format("timestamp", "yyyy-MM-dd HH:mm").alias("t")).distinct().collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert [(r.current_date, r.t) for r in got] == [(dt.date(2024, 1, 2), "2024-01-02 08:30")]


def test_dedup_keep_nulls(spark):
    from refinery.operators.cleanse import dedup_keep_nulls

    df = spark.createDataFrame([(1, "a"), (1, "b"), (None, "n"), (None, "n"), (2, "c")], "id INT, v STRING")
    got = dedup_keep_nulls(df, "id").collect()
    assert len(got) == 4 and sorted(r.id for r in got if r.id is not None) == [1, 2]
    assert [r.v for r in got if r.id is None] == ["n", "n"]


def test_tables_stored_by_a_key_stay_where_they_are_in_joins_on_it(spark):
    from refinery.session import stored_by

    df = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (None, "c")], "id LONG, text STRING")
    tables = spark.catalog.listTables()
    kept = stored_by(df, "id")
    assert spark.catalog.listTables() == tables
    assert sorted(map(str, kept.collect())) == sorted(map(str, df.collect()))
    found = kept.join(spark.range(2, 5).hint("merge"), "id")
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert [r.text for r in found.collect()] == ["b", "b"]
    assert stored_by(df.where("false"), "id").count() == 0
