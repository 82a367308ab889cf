"""Column functions and small operators on rows built here, odd ones included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from refinery.functions.dates import iso_date_strict, mixed_date
from refinery.functions.numeric import money
from refinery.functions.recode import age_group, tier
from refinery.functions.text import squeeze
from refinery.operators import rules as R
from refinery.operators.columns import inject_nulls, normalize_headers
from refinery.operators.landed_csv import csv_shape, parse_records
from refinery.operators.quality import duplicate_rows, null_counts, rule_counts, tag_violations, valid_rows
from refinery.operators.words import merge_counts, word_count


def one_col(spark, values, ddl="v STRING"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_mixed_date_layouts(spark):
    cases = {
        "2023-01-05": dt.date(2023, 1, 5),
        "2023/1/5": dt.date(2023, 1, 5),
        "05.01.2023": dt.date(2023, 5, 1),  # first part <= 12: month first
        "25-01-2023": dt.date(2023, 1, 25),  # first part > 12: day first
        "01-25-2023": dt.date(2023, 1, 25),
        "1-5-2023": None,  # one-digit year-last parts are not read
        "02-30-2023": None,  # impossible date
        "soon": None,
        "": None,
        None: None,
    }
    got = one_col(spark, list(cases)).select("v", mixed_date("v").alias("d")).collect()
    assert {r.v: r.d for r in got} == cases


def test_mixed_date_pad_reads_one_digit_parts(spark):
    got = one_col(spark, ["1-5-2023", "13-5-2023"]).select(mixed_date("v", pad=True).alias("d")).collect()
    assert [r.d for r in got] == [dt.date(2023, 1, 5), dt.date(2023, 5, 13)]


def test_iso_date_strict(spark):
    cases = {"2024-02-29": dt.date(2024, 2, 29), "2023-02-29": None, " 2024-01-01": None, "01/02/2024": None, "n/a": None, None: None}
    got = one_col(spark, list(cases)).select("v", iso_date_strict("v").alias("d")).collect()
    assert {r.v: r.d for r in got} == cases


def test_money_cleaning(spark):
    cases = {
        "$123.45": Decimal("123.45"),
        "1,234.5": Decimal("1234.50"),
        "-10.00": Decimal("10.00"),  # the sign is stripped with the other symbols
        "12.345": Decimal("12.35"),  # half-up
        "1.2.3": None,
        "abc": None,
        "": None,
        "123456789012": None,  # does not fit DECIMAL(10,2)
        None: None,
    }
    got = one_col(spark, list(cases)).select("v", money("v").alias("m")).collect()
    assert {r.v: r.m for r in got} == cases
    signed = one_col(spark, ["-10.00", "$-5"]).select(money("v", signed=True).alias("m")).collect()
    assert [r.m for r in signed] == [Decimal("-10.00"), Decimal("-5.00")]


def test_squeeze_and_bands(spark):
    df = spark.createDataFrame([("  new   york ", 19), ("a\t\tb", 20), ("x", 40), ("y", 41), ("z", 60), (None, None)], "s STRING, age INT")
    got = df.select(squeeze("s").alias("s"), age_group("age").alias("g")).collect()
    assert [r.s for r in got] == ["new york", "a b", "x", "y", "z", None]
    assert [r.g for r in got] == ["Teenage", "Younger_Adult", "Younger_Adult", "Middle_Aged", "Senior", "Senior"]
    tiers = spark.createDataFrame([(500,), (499,), (200,), (100,), (99,), (None,)], "a INT")
    got = tiers.select(tier("a", [(500, "Platinum"), (200, "Gold"), (100, "Silver")], "Bronze").alias("t")).collect()
    assert [r.t for r in got] == ["Platinum", "Gold", "Gold", "Silver", "Bronze", "Bronze"]


def test_rules_partition_rows_whatever_the_nulls(spark):
    # e-mail addresses made up for the test
    df = spark.createDataFrame(
        [("a@b.co", "10"), (None, "10"), ("bad", None), ("a@b.co", "x"), (None, None)], "email STRING, salary STRING"
    )
    rules = [R.matches("email", "^[a-z]+@[a-z]+\\.[a-z]+$", flag_null=True), R.matches("salary", "^[0-9]+$")]
    good, bad = valid_rows(df, rules), tag_violations(df, rules)
    assert good.count() + bad.count() == df.count()
    assert [tuple(r) for r in good.collect()] == [("a@b.co", "10")]
    counts = {r.rule: r.violations for r in rule_counts(df, rules).collect()}
    assert counts == {"email_pattern": 3, "salary_pattern": 1}


def test_null_counts_and_duplicate_rows(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, ""), (None, " ")], "a INT, `b.c` STRING")
    nulls = {r.column_name: (r.null_count, r.has_nulls) for r in null_counts(df).collect()}
    assert nulls == {"a": (1, True), "b.c": (2, True)}
    d = duplicate_rows(df).first()
    assert (d.total_rows, d.distinct_rows, d.duplicate_rows) == (4, 3, 1)
    empty = duplicate_rows(df.where("false")).first()
    assert (empty.total_rows, empty.distinct_rows, empty.duplicate_rows) == (0, 0, 0)


def test_normalize_headers(spark):
    df = spark.createDataFrame([(1, 2)], "` Product Category` INT, `Total Amount` INT")
    assert normalize_headers(df, snake=True).columns == ["product_category", "total_amount"]
    with pytest.raises(ValueError):
        normalize_headers(spark.createDataFrame([(1, 2)], "`A` INT, ` a` INT"))


def test_inject_nulls_is_repeatable(spark):
    df = spark.range(20000).select(F.col("id").alias("k"), F.lit(1.0).alias("x"), F.lit("g").alias("y"))
    a = inject_nulls(df, {"x": 0.2, "y": 0.1}, "k", seed=7)
    b = inject_nulls(df, {"x": 0.2, "y": 0.1}, "k", seed=7)
    assert a.exceptAll(b).count() == 0
    shares = a.agg(F.avg(F.col("x").isNull().cast("int")).alias("x"), F.avg(F.col("y").isNull().cast("int")).alias("y")).first()
    assert abs(shares.x - 0.2) < 0.01 and abs(shares.y - 0.1) < 0.01
    other = inject_nulls(df, {"x": 0.2}, "k", seed=8)
    assert a.select("k", "x").exceptAll(other.select("k", "x")).count() > 0


# Whitespace made up for the test: every separator a Python str.split() knows.
SEPARATORS = [chr(c) for c in [*range(0x09, 0x0E), *range(0x1C, 0x20), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]]


def test_word_count_splits_like_python(spark):
    lines = ["  Kelo kelo, kelo Kelo ", "", "   ", "a" + "b".join(SEPARATORS) + "c", "caf\u00e9 caf\u00e9\u200bx"]
    got = {r.word: r["count"] for r in word_count(one_col(spark, lines, "value STRING"), "value").collect()}
    want: dict[str, int] = {}
    for line in lines:
        for w in line.split():
            want[w] = want.get(w, 0) + 1
    assert got == want


def test_merge_counts_drops_malformed_lines(spark):
    lines = [
        "kelo\t3", "kelo\t-1", "  kelo\t+2  ", "Kelo\t1", "bad 4", "\t5", "x\t", "x\tabc", "x\t1.5",
        "x\t99999999999999999999", "x\t1\t2", "", "y\t 7 ",
    ]
    got = {r.word: r["count"] for r in merge_counts(one_col(spark, lines, "value STRING"), "value").collect()}
    assert got == {"kelo": 4, "Kelo": 1, "y": 7}


def test_landed_csv_records(spark):
    # made-up file contents: quoted comma and line break, CRLF, blank lines, no final newline
    files = [
        ("a.csv", 'h1,h2,h3\r\n1,"x, y",3\r\n\r\n2,"line\nbreak",""\r\n   \n3,"say ""hi""",'),
        ("empty.csv", ""),
        ("blank.csv", "  \n\n"),
        ("header.csv", "h1,h2,h3\n"),
    ]
    df = spark.createDataFrame(files, "file_path STRING, content STRING")
    shape = {r.file_path: (r.records, r.header_columns, r.is_empty) for r in csv_shape(df).collect()}
    assert shape == {"a.csv": (3, 3, False), "empty.csv": (0, 0, True), "blank.csv": (0, 0, True), "header.csv": (0, 3, False)}
    rows = parse_records(df, ["c1", "c2", "c3"]).collect()
    assert sorted(tuple(r) for r in rows) == [("1", "x, y", "3"), ("2", "line\nbreak", None), ("3", 'say "hi"', None)]


def test_lone_carriage_return_does_not_end_a_record(spark):
    files = spark.createDataFrame([("c.csv", "h1,h2\r\na\rb,2\r\nc,3")], "file_path STRING, content STRING")
    assert sorted(tuple(r) for r in parse_records(files, ["c1", "c2"]).collect()) == [("a\rb", "2"), ("c", "3")]


def test_rule_constructors_and_recode(spark):
    from refinery.functions.recode import recode

    df = spark.createDataFrame(
        [("2024-01-31", "12", "M", 5), ("2024-02-30", "1.5", "X", 10), (None, None, None, None)], "d STRING, n STRING, g STRING, x INT"
    )
    rules = [
        R.is_date("d"), R.integer("n"), R.one_of("g", ["M", "F"]), R.one_of("g", ["M", "F"], name="g_strict", flag_null=True),
        R.in_range("x", 5, 10), R.in_range("x", 5, 10, closed=False, name="x_open"), R.required("x"),
    ]
    counts = {r.rule: r.violations for r in rule_counts(df, rules).collect()}
    assert counts == {"d_date": 2, "n_integer": 1, "g_domain": 1, "g_strict": 2, "x_range": 0, "x_open": 2, "x_required": 1}
    got = df.select(recode("g", {"M": "Male"}).alias("a"), recode("g", {"M": "Male"}, keep_unmatched=True).alias("b")).collect()
    assert [(r.a, r.b) for r in got] == [("Male", "Male"), (None, "X"), (None, None)]


def test_scale_settings_size_partitions_from_input():
    from refinery.session import scale_settings

    small = scale_settings(10 * 1024**2, cores=8)
    big = scale_settings(100 * 1024**4, cores=8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (256 * 1024**2)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_violations_carry_the_broken_rule_names(spark):
    from refinery.operators.quality import distinct_values, violations

    df = spark.createDataFrame([(1, "M"), (-1, "X"), (None, "F"), (-2, None)], "n INT, g STRING")
    rules = [R.in_range("n", lo=0), R.one_of("g", ["M", "F"])]
    got = {r.n: sorted(r.broken) for r in violations(df, *rules, names_col="broken").collect()}
    assert got == {-1: ["g_domain", "n_range"], -2: ["n_range"]}
    assert sorted((r.g for r in distinct_values(df, ["g"]).collect()), key=str) == sorted(["M", "X", "F", None], key=str)


def test_final_line_breaks_and_leading_tabs(spark):
    from pyspark.sql import functions as F

    from refinery.functions.numeric import digits_int
    from refinery.functions.text import squeeze
    from refinery.operators.cleanse import repair_int

    row = spark.createDataFrame([("300\n", "\t New  York ")], "n string, city string").select(
        digits_int(F.col("n")).alias("a"), repair_int(F.col("n"), 7).alias("b"), squeeze(F.col("city")).alias("c")).first()
    assert tuple(row) == (None, 7, "New York")
