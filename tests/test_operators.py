"""Skew-safe windows, exact quantiles and the archive step against brute force."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import assert_same_rows, rows_of_spark
from refinery.operators.quantiles import exact_quantiles
from refinery.operators.windows import moving_avg, range_avg, rank_within
from refinery.session import Workspace, path_exists
from refinery.sources.archive import archive


@pytest.fixture(scope="module")
def skewed(spark):
    # one key holds most rows; NULL keys, NULL values and tied order values included
    hot = spark.range(3000).select(F.lit("hot").alias("k"), (F.col("id") % 97).alias("o"), F.col("id").alias("t"),
                                   F.when(F.col("id") % 11 == 0, None).otherwise(F.col("id") % 13).cast("int").alias("v"))
    cold = spark.range(400).select((F.col("id") % 9).cast("string").alias("k"), (F.col("id") % 5).alias("o"),
                                   (F.col("id") + 10000).alias("t"), (F.col("id") % 7).cast("int").alias("v"))
    nulls = spark.range(50).select(F.lit(None).cast("string").alias("k"), F.when(F.col("id") % 3 == 0, None)
                                   .otherwise(F.col("id")).alias("o"), (F.col("id") + 20000).alias("t"),
                                   F.col("id").cast("int").alias("v"))
    return hot.unionByName(cold).unionByName(nulls)


@pytest.mark.parametrize("slices", [1, 7, 32])
def test_moving_avg_matches_plain_window(spark, skewed, slices):
    order = [F.col("o").asc_nulls_first(), F.col("t").asc_nulls_first()]
    got = moving_avg(skewed, "v", ["k"], order, "m", rows=3, slices=slices)
    w = Window.partitionBy("k").orderBy(*order).rowsBetween(-2, 0)
    want = skewed.withColumn("m", F.avg("v").over(w))
    assert_same_rows(rows_of_spark(got.select("k", "o", "t", "v", "m")), rows_of_spark(want))


def test_moving_avg_longer_frame(spark, skewed):
    order = [F.col("o").asc_nulls_first(), F.col("t").asc_nulls_first()]
    got = moving_avg(skewed, "v", ["k"], order, "m", rows=5, slices=16)
    want = skewed.withColumn("m", F.avg("v").over(Window.partitionBy("k").orderBy(*order).rowsBetween(-4, 0)))
    assert_same_rows(rows_of_spark(got.select("k", "o", "t", "v", "m")), rows_of_spark(want))


def test_range_avg_and_rank_match_plain_windows(spark, skewed):
    got = rank_within(range_avg(skewed, "v", ["k"], "o", 30, "r"), ["k"], F.col("v").desc_nulls_last(), "v", "d")
    w = Window.partitionBy("k")
    want = skewed.withColumns(
        {
            "r": F.avg("v").over(w.orderBy(F.col("o").asc_nulls_first()).rangeBetween(-30, 0)),
            "d": F.dense_rank().over(w.orderBy(F.col("v").desc_nulls_last())),
        }
    )
    assert_same_rows(rows_of_spark(got.select("k", "o", "t", "v", "r", "d")), rows_of_spark(want))


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    a = rng.integers(0, 50, 5000).tolist()  # many ties
    b = rng.normal(size=3001).tolist()
    rows = [(x, y) for x, y in zip(a, b + [None] * (len(a) - len(b)))]
    df = spark.createDataFrame(rows, "a BIGINT, b DOUBLE")
    got = {(r.column_name, r.p): r.q for r in exact_quantiles(df, ["a", "b"], (0.0, 0.25, 0.5, 0.75, 1.0), slices=13).collect()}
    for name, vals in [("a", a), ("b", b)]:
        for p in (0.0, 0.25, 0.5, 0.75, 1.0):
            assert got[(name, p)] == pytest.approx(float(np.quantile(vals, p)), rel=1e-12, abs=1e-12)
    assert exact_quantiles(df.where("false"), ["a"]).count() == 0


def test_exact_quantiles_of_many_values_ties_and_gaps(spark):
    probs = (0.0, 0.1, 0.25, 0.5, 0.75, 0.999, 1.0)
    df = spark.range(120_001).select(
        (F.col("id") * 7919 % 120_001).alias("ids"),
        F.when(F.col("id") % 5 == 0, None).otherwise(F.col("id") % 3).cast("int").alias("few"),
        F.when(F.col("id") % 2 == 0, F.lit(-1e9)).otherwise(F.sqrt("id")).alias("half"),
        F.lit(None).cast("double").alias("none"),
    )
    got = {(r.column_name, r.p): r.q for r in exact_quantiles(df, df.columns, probs).collect()}
    for name in ("ids", "few", "half"):
        want = df.select(F.expr(f"percentile({name}, array{probs})")).first()[0]
        assert [got.pop((name, p)) for p in probs] == pytest.approx(want, rel=1e-12)
    assert not got


def test_exact_quantiles_of_odd_numbers(spark):
    inf, nan = float("inf"), float("nan")
    df = spark.createDataFrame([(-inf, nan), (0.0, nan), (-0.0, nan), (1.0, None), (inf, nan)], "a DOUBLE, b DOUBLE")
    got = {(r.column_name, r.p): r.q for r in exact_quantiles(df, ["a", "b"], (0.25, 0.5, 0.75)).collect()}
    assert [got["a", p] for p in (0.25, 0.5, 0.75)] == [0.0, 0.0, 1.0]
    assert all(math.isnan(got["b", p]) for p in (0.25, 0.5, 0.75))


def test_exact_quantiles_leave_the_table_where_it_is(spark, sf0001):
    sales = spark.read.parquet(f"{sf0001}/retail_sales.parquet")
    plan = exact_quantiles(sales, ["Transaction_Id"])._jdf.queryExecution().executedPlan().toString()
    assert "ExistingRDD" not in plan and "rangepartitioning" not in plan


def test_archive_verifies_then_purges_only_own_zones(spark, tmp_path):
    ws = Workspace.create(spark, root=str(tmp_path))
    raw, staging, dst = ws.zone("raw"), ws.zone("staging"), ws.zone("archive")
    src_rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "id BIGINT, s STRING")
    src_rows.write.parquet(raw)
    src_rows.limit(1).write.parquet(staging)
    with pytest.raises(ValueError):
        archive(ws, raw, raw + "/inner")
    with pytest.raises(PermissionError):
        archive(ws, raw, dst, purge=[str(tmp_path / "elsewhere")])
    assert path_exists(spark, raw)
    copied = archive(ws, raw, dst, purge=[raw, staging])
    assert sorted([tuple(r) for r in copied.collect()], key=str) == sorted([(1, "a"), (1, "a"), (2, None)], key=str)
    assert not path_exists(spark, raw) and not path_exists(spark, staging)
    assert os.path.isdir(dst.replace("file:", ""))


def test_left_join_with_hot_right_keys_matches_plain_join(spark):
    from refinery.operators.relational import left_join

    left = spark.createDataFrame(
        [(1, "a"), (1, "a2"), (2, "b"), (3, "c"), (None, "n"), (9, "unmatched")], "id INT, l STRING"
    )
    right = spark.range(500).select(
        F.when(F.col("id") < 400, F.lit(1)).when(F.col("id") < 450, F.lit(2)).when(F.col("id") < 460, F.lit(None))
        .otherwise(F.lit(3)).cast("int").alias("id"),
        (F.col("id") % 7).cast("string").alias("r"),
    )
    plain = left_join(left, right, ["id"], "_x")
    spread = left_join(left, right, ["id"], "_x", task_rows=30)
    assert_same_rows(rows_of_spark(spread), rows_of_spark(plain))
    assert spread.count() == 2 * 400 + 50 + 40 + 1 + 1


def test_a_hot_key_spreads_over_slices(spark, skewed):
    from refinery.operators.windows import range_slices

    sliced = range_slices(skewed, ["k"], [F.col("o").asc_nulls_first(), F.col("t").asc_nulls_first()], 8)
    per_slice = {r["__slice"]: r["n"] for r in sliced.where("k = 'hot'").groupBy("__slice").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert len(per_slice) >= 6 and max(per_slice.values()) < 3000 / 2
    # positions increase with the order inside each slice
    w = Window.partitionBy("__slice", "k").orderBy("__gid")
    out_of_order = sliced.withColumn("prev", F.lag(F.struct("o", "t")).over(w)).where(
        F.col("prev").isNotNull() & (F.struct("o", "t") < F.col("prev"))
    )
    assert out_of_order.count() == 0


@pytest.mark.parametrize("how", ["inner", "left"])
def test_spread_join_with_a_hot_left_side_matches_plain_join(spark, how):
    from refinery.operators.relational import spread_join

    left = spark.range(600).select(
        F.when(F.col("id") < 500, F.lit(7)).when(F.col("id") < 550, F.lit(None)).otherwise(F.col("id") % 20).cast("int").alias("k"),
        F.lit("same").alias("payload"),  # identical rows land in one bucket: still exact
    )
    right = spark.createDataFrame([(7, "a"), (7, "b"), (3, "c"), (None, "n"), (99, "z")], "rk INT, v STRING")
    plain = spread_join(left, right, ["k"], ["rk"], how)
    spread = spread_join(left, right, ["k"], ["rk"], how, hot_side="left", task_rows=40)
    assert_same_rows(rows_of_spark(spread), rows_of_spark(plain))


def test_thousands_of_equally_hot_keys_match_the_plain_join(spark):
    from refinery.operators.relational import spread_join

    left = spark.range(2500).select(F.col("id").alias("k"))
    right = spark.range(25000).select((F.col("id") % 2500).alias("rk"), F.col("id").alias("v"))
    for how in ("inner", "left"):
        assert spread_join(left, right, ["k"], ["rk"], how, task_rows=4).distinct().count() == 25000
