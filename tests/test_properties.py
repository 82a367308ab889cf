"""Laws checked on generated rows: good and bad rows partition the input,
repairs are idempotent, word counts add up, results do not depend on
partitioning, and the text parsers agree with plain-Python readings."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from compare import assert_same_rows, rows_of_spark
from refinery.functions.dates import mixed_date
from refinery.functions.numeric import money
from refinery.operators.words import word_count
from refinery.plans import employee_repair as er
from refinery.plans import retail

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# Field values made up for the test: clean, padded, malformed and sentinel texts.
texts = st.one_of(st.none(), st.sampled_from(["", " ", "25", " 34 ", "34.5", "abc", "0", "30000", "-5", "1,000", "2024-02-29",
                                              "2023-02-30", "u1@example.com", "bad@", "a+b@x.io", "NaN", "Active", "None"]))
sheet_rows = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(1, 5)), texts, texts, texts, texts, texts, texts, texts,
              st.one_of(st.none(), st.integers(-3, 40)), texts),
    min_size=1, max_size=40,
)
SHEET_DDL = (
    "ID BIGINT, Name STRING, Age STRING, Email STRING, Salary STRING, Joining_Date STRING, Status STRING, "
    "Department STRING, Experience INT, LOCATION STRING"
)


@SETTINGS
@given(rows=sheet_rows)
def test_good_and_bad_rows_partition_the_sheet(spark, rows):
    sheet = spark.createDataFrame(rows, SHEET_DDL)
    good = rows_of_spark(er.good_records(sheet))
    bad = rows_of_spark(er.bad_records(sheet).drop("bad_record"))
    assert_same_rows(good + bad, rows_of_spark(sheet))


@SETTINGS
@given(rows=sheet_rows)
def test_repairs_are_idempotent(spark, rows):
    repaired = er.repaired_rows(spark.createDataFrame(rows, SHEET_DDL)).drop(er.SOURCE_ID)
    as_text = repaired.select(*[F.col(c).cast(t) for c, t in zip(repaired.columns, [
        "bigint", "string", "string", "string", "string", "string", "string", "string", "int", "string"])])
    again = er.repair(as_text)
    assert_same_rows(rows_of_spark(again), rows_of_spark(repaired))


# Words made up for the test, joined by assorted whitespace.
words = st.lists(st.sampled_from(["kelo", "Kelo", "kelo,", "café", "42", "x-y", "ÉTÉ"]), max_size=12)
seps = st.sampled_from([" ", "  ", "\t", "\u00a0", "\u2003", "\u3000", "\u001f", "\u2028"])


@SETTINGS
@given(lines=st.lists(st.tuples(words, seps), min_size=1, max_size=20))
def test_word_counts_add_up_and_ignore_line_breaks(spark, lines):
    text = [sep.join(ws) for ws, sep in lines]
    counts = {r.word: r["count"] for r in word_count(spark.createDataFrame([(t,) for t in text], "value STRING")).collect()}
    assert sum(counts.values()) == sum(len(t.split()) for t in text)
    joined = " ".join(text)
    rejoined = {r.word: r["count"] for r in word_count(spark.createDataFrame([(joined,)], "value STRING")).collect()}
    assert rejoined == counts


def test_summary_does_not_depend_on_partitioning(spark, sf001):
    sales = spark.read.parquet(retail.sales_path(sf001))
    a = retail.category_age_summary(sales)
    b = retail.category_age_summary(sales.repartition(13, "Customer_Id"))
    c = retail.enrich_sales(sales.repartition(5))
    assert_same_rows(rows_of_spark(b), rows_of_spark(a))
    assert_same_rows(rows_of_spark(c), rows_of_spark(retail.enrich_sales(sales)))


def py_money(s):
    if s is None:
        return None
    kept = re.sub(r"[^0-9.]", "", s)
    try:
        d = Decimal(kept).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
    except InvalidOperation:
        return None
    return d if abs(d) < Decimal("1e8") else None


def py_mixed_date(s):
    if s is None:
        return None
    t = s.replace(".", "-").replace("/", "-")
    try:
        if re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", t):
            y, m, d = t.split("-")
        elif re.fullmatch(r"[0-9]{2}-[0-9]{2}-[0-9]{4}", t):
            a, b, y = t.split("-")
            m, d = (a, b) if int(a) <= 12 else (b, a)
        else:
            return None
        return dt.date(int(y), int(m), int(d))
    except ValueError:
        return None


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.text(alphabet="0123456789.,$- ab/", max_size=12)), min_size=1, max_size=40))
def test_money_and_dates_agree_with_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v STRING")
    got = df.select("v", money("v").alias("m"), mixed_date("v").alias("d")).collect()
    for r in got:
        assert r.m == py_money(r.v), r.v
        assert r.d == py_mixed_date(r.v), r.v


keyed_rows = st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 4)), st.one_of(st.none(), st.integers(0, 9))), min_size=0, max_size=60)


@SETTINGS
@given(left=keyed_rows, right=keyed_rows, how=st.sampled_from(["inner", "left"]), side=st.sampled_from(["left", "right"]),
       task_rows=st.integers(0, 6))
def test_spread_join_equals_plain_join(spark, left, right, how, side, task_rows):
    from refinery.operators.relational import spread_join

    lt = spark.createDataFrame(left, "k INT, a INT")
    rt = spark.createDataFrame(right, "rk INT, b INT")
    plain = spread_join(lt, rt, ["k"], ["rk"], how)
    spread = spread_join(lt, rt, ["k"], ["rk"], how, side, task_rows)
    assert_same_rows(rows_of_spark(spread), rows_of_spark(plain))


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["h", "h", "h", "c", None]), st.one_of(st.none(), st.integers(0, 5)),
                               st.one_of(st.none(), st.integers(-5, 5))), max_size=80),
       slices=st.integers(1, 9), frame=st.integers(1, 4))
def test_moving_avg_equals_plain_window(spark, rows, slices, frame):
    from pyspark.sql import Window

    from refinery.operators.windows import moving_avg

    # t is unique, so (k, o, t) orders every key's rows totally
    df = spark.createDataFrame([(k, o, i, v) for i, (k, o, v) in enumerate(rows)], "k STRING, o INT, t BIGINT, v INT")
    order = [F.col("o").asc_nulls_first(), F.col("t").asc_nulls_first()]
    got = moving_avg(df, "v", ["k"], order, "m", rows=frame, slices=slices)
    want = df.withColumn("m", F.avg("v").over(Window.partitionBy("k").orderBy(*order).rowsBetween(-(frame - 1), 0)))
    assert_same_rows(rows_of_spark(got.select("k", "o", "t", "v", "m")), rows_of_spark(want))
