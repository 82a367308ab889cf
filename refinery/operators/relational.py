"""Relational operators: joins, unions, grouped summaries, sorts and pages."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from refinery.operators.rules import qcol


def merge(frames: Sequence[DataFrame], on: str | Sequence[str]) -> DataFrame:
    """Inner equi-join of several tables on a shared key, the key emitted once.

    NULL and unmatched keys drop out; repeated keys multiply. Join strategy is
    left to Catalyst/AQE (broadcast when a side is measured small at run time,
    skewed partitions split for inner joins).
    """
    out = frames[0]
    for f in frames[1:]:
        out = out.join(f, on, "inner")
    return out


def hot_keys(df: DataFrame, on: Sequence[str], task_rows: int) -> DataFrame:
    """Non-NULL key values held by more than ``task_rows`` rows, and in ``__salts`` the number of
    tasks that hold them at ``task_rows`` each."""
    keyed = df.where(" AND ".join(f"`{k}` IS NOT NULL" for k in on))
    counts = keyed.groupBy(*[qcol(k) for k in on]).agg(F.count(F.lit(1)).alias("__n"))
    salts = F.ceil(F.col("__n") / F.lit(max(task_rows, 1)))
    return counts.where(F.col("__n") > task_rows).withColumn("__salts", salts).drop("__n")


def spread_join(
    left: DataFrame,
    right: DataFrame,
    left_keys: Sequence[str],
    right_keys: Sequence[str],
    how: str = "inner",
    hot_side: str = "right",
    task_rows: int | None = None,
) -> DataFrame:
    """Equi-join (``inner`` or ``left``) that spreads hot keys over several tasks.

    The two sides must have distinct column names. Keys of ``hot_side`` held by
    n rows are dealt to n / ``task_rows`` buckets by a hash of the whole row (a
    retried task buckets the same way), and the other side's rows with that key
    are copied into each of its buckets; keys that fit one task have one bucket. It stays one join over one
    scan of each side, with the salt as an extra join key. A left row copied
    for a hot right-side key always has a match in some bucket, so its
    unmatched copies are dropped.
    """
    cond = None
    for lk, rk in zip(left_keys, right_keys):
        eq = qcol(lk) == qcol(rk)
        cond = eq if cond is None else cond & eq
    if task_rows is None:
        return left.join(right, cond, how)

    hot_df, hot_cols = (right, right_keys) if hot_side == "right" else (left, left_keys)
    hot = hot_keys(hot_df, hot_cols, task_rows)

    def tag(df: DataFrame, keys: Sequence[str], flag: str) -> DataFrame:
        marks = hot.toDF(*keys, flag)
        return df.join(marks, list(keys), "left")

    def one_bucket(df: DataFrame, flag: str) -> Column:
        return F.pmod(F.xxhash64(*[qcol(c) for c in df.columns]), F.coalesce(flag, F.lit(1).cast("long")))

    def all_buckets(flag: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce(flag, F.lit(1).cast("long")) - 1))

    left_t, right_t = tag(left, left_keys, "__hot_l"), tag(right, right_keys, "__hot_r")
    if hot_side == "right":
        right_t = right_t.withColumn("__salt_r", one_bucket(right, "__hot_r"))
        left_t = left_t.withColumn("__salt_l", all_buckets("__hot_l"))
    else:
        left_t = left_t.withColumn("__salt_l", one_bucket(left, "__hot_l"))
        right_t = right_t.withColumn("__salt_r", all_buckets("__hot_r"))
    joined = left_t.join(right_t, cond & (F.col("__salt_l") == F.col("__salt_r")), how)
    if how == "left" and hot_side == "right":
        joined = joined.where(F.col("__hot_l").isNull() | F.col("__salt_r").isNotNull())
    return joined.drop("__hot_l", "__hot_r", "__salt_l", "__salt_r")


def left_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    suffix: str = "_right",
    task_rows: int | None = None,
) -> DataFrame:
    """Left equi-join keeping both sides' columns; right columns get ``suffix``.

    NULL keys never match; unmatched left rows appear once with NULL right
    columns; repeated keys multiply. With ``task_rows``, right-side keys
    holding more rows than that are spread over several tasks (``spread_join``);
    adaptive execution can split a skewed left side of a left join but not its
    right side.
    """
    r = right.select(*[qcol(c).alias(c + suffix) for c in right.columns])
    return spread_join(left, r, on, [k + suffix for k in on], "left", "right", task_rows)


def union_all(frames: Sequence[DataFrame], schema: StructType | None = None) -> DataFrame:
    """Append frames by position, keeping duplicates; all sides are cast to one schema first."""
    target = schema or frames[0].schema
    cast = [
        f.select(*[qcol(src).cast(t.dataType).alias(t.name) for src, t in zip(f.columns, target.fields)])
        for f in frames
    ]
    out = cast[0]
    for f in cast[1:]:
        out = out.union(f)
    return out


def summarize(df: DataFrame, keys: Sequence[str], measures: Mapping[str, Column]) -> DataFrame:
    """Group by ``keys`` (NULL is a group) and compute named aggregate expressions."""
    return df.groupBy(*[qcol(k) for k in keys]).agg(*[expr.alias(name) for name, expr in measures.items()])


def sort(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    return df.orderBy(*order)


def head(df: DataFrame, n: int, order: Sequence[Column] | None = None) -> DataFrame:
    """First ``n`` rows; with an order this is a top-k (per-partition top-k, then merge)."""
    return (df.orderBy(*order) if order else df).limit(n)


def slice_table(
    df: DataFrame,
    order: Sequence[Column],
    first_row: int,
    n_rows: int,
    first_col: int,
    last_col: int,
    pos_col: str = "row_pos",
) -> DataFrame:
    """Rows at 1-based positions [first_row, first_row + n_rows) of ``order`` and
    columns [first_col, last_col] by 1-based position, with the row position.

    Only ``first_row + n_rows - 1`` rows per partition survive the top-k, so the
    page costs one scan and a tiny merge whatever the table size.
    """
    cols = df.columns[first_col - 1 : last_col]
    page = df.orderBy(*order).offset(first_row - 1).limit(n_rows)
    numbered = page.withColumn(pos_col, F.row_number().over(Window.orderBy(*order)) + F.lit(first_row - 1))
    return numbered.select(F.col(pos_col).cast("bigint").alias(pos_col), *[qcol(c) for c in cols])


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``order`` numbered 1..k (``order`` must be total for a unique answer)."""
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias(rank_col), *df.columns)
