"""Window analytics that hold up when one key owns a large share of the rows.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task, so a
customer holding a third of the table serialises the job. The operators here
avoid that:

* ``range_avg`` and ``rank_within`` first collapse rows to one row per
  (key, order value), compute the window over that small table, and join the
  result back on the same columns (AQE splits a skewed join side or turns the
  join into a broadcast once the small side's size is known at run time).
* ``moving_avg`` (a frame of the current and previous rows) range-partitions
  the rows by (key, order) so a hot key spreads over several slices. The last
  rows of each slice's key are carried forward as a small "halo" placed in
  front of the next slice's rows, so one plain frame average per slice gives
  the exact result. The sliced rows are checkpointed, so ids stay fixed.

Keys with few rows need none of this. ``split_heavy`` sets the others apart; over
the rest, the operators take ``whole_keys=True`` and are plain windows that share
one shuffle by key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refinery.operators.relational import hot_keys
from refinery.operators.rules import qcol
from refinery.session import cut_lineage


def split_heavy(df: DataFrame, by: Sequence[str], task_rows: int) -> tuple[DataFrame, DataFrame]:
    """The rows of keys that hold at most ``task_rows`` rows each, and all other rows.

    Rows with a NULL in their key are among the others, since NULL is often the largest key.
    """
    # at most one key for every task_rows rows, so the broadcast stays small
    hot = F.broadcast(cut_lineage(hot_keys(df, by, task_rows)))
    marked = df.join(hot, list(by), "left").select(*[qcol(c) for c in df.columns], "__salts")
    is_heavy = F.col("__salts").isNotNull()
    for c in by:
        is_heavy = is_heavy | qcol(c).isNull()
    return marked.where(~is_heavy).drop("__salts"), marked.where(is_heavy).drop("__salts")


def _null_safe_join(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "left") -> DataFrame:
    r = right.select(*[qcol(c).alias(f"__r_{i}") for i, c in enumerate(cols)], *[c for c in right.columns if c not in cols])
    cond = None
    for i, c in enumerate(cols):
        eq = qcol(c).eqNullSafe(F.col(f"__r_{i}"))
        cond = eq if cond is None else cond & eq
    return left.join(r, cond, how).drop(*[f"__r_{i}" for i in range(len(cols))])


def range_avg_table(df: DataFrame, value: str, by: Sequence[str], order: str, span: int, out: str) -> DataFrame:
    """One row per (key, order value) with the mean of ``value`` over [order - span, order]."""
    by = list(by)
    per_value = df.groupBy(*[qcol(c) for c in by], qcol(order)).agg(
        F.sum(qcol(value)).alias("__s"), F.count(qcol(value)).alias("__n")
    )
    w = Window.partitionBy(*[qcol(c) for c in by]).orderBy(qcol(order).asc_nulls_first()).rangeBetween(-span, 0)
    return per_value.select(
        *by, order,
        (F.sum("__s").over(w).cast("double") / F.sum("__n").over(w)).alias(out),
    )


def range_avg(
    df: DataFrame, value: str, by: Sequence[str], order: str, span: int, out: str, whole_keys: bool = False
) -> DataFrame:
    """Mean of ``value`` over the key's rows whose ``order`` lies in [order - span, order].

    Ties are included; rows with a NULL ``order`` average the key's NULL-order rows.
    """
    if whole_keys:
        w = Window.partitionBy(*[qcol(c) for c in by]).orderBy(qcol(order).asc_nulls_first()).rangeBetween(-span, 0)
        return df.withColumn(out, F.sum(qcol(value)).over(w).cast("double") / F.count(qcol(value)).over(w))
    return attach(df, range_avg_table(df, value, by, order, span, out), list(by) + [order])


def rank_table(df: DataFrame, by: Sequence[str], order: Column, value: str, out: str) -> DataFrame:
    """One row per distinct (key, value) with the dense rank of the value in its key."""
    by = list(by)
    distinct = df.select(*[qcol(c) for c in by], qcol(value)).distinct()
    return distinct.withColumn(out, F.dense_rank().over(Window.partitionBy(*[qcol(c) for c in by]).orderBy(order)))


def attach(df: DataFrame, table: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Left-join a per-key result table back to the rows (NULL keys match NULL)."""
    return _null_safe_join(df, table, list(cols))


def rank_within(
    df: DataFrame, by: Sequence[str], order: Column, value: str, out: str, whole_keys: bool = False
) -> DataFrame:
    """Dense rank of ``value`` within each key by ``order`` (e.g. ``F.col(v).desc_nulls_last()``).

    Dense rank depends only on the distinct values, so it is computed over the
    distinct (key, value) pairs and joined back; ties share a rank.
    """
    if whole_keys:
        return df.withColumn(out, F.dense_rank().over(Window.partitionBy(*[qcol(c) for c in by]).orderBy(order)))
    return attach(df, rank_table(df, by, order, value, out), list(by) + [value])


def range_slices(df: DataFrame, by: Sequence[str], order: Sequence[Column], slices: int | None = None) -> DataFrame:
    """Rows range-partitioned by (key, order) into sorted slices, with the slice id
    ``__slice`` and an increasing position ``__gid`` inside it.

    A key with many rows spans several slices. Without ``slices`` the count
    follows the session's shuffle partitions and adaptive execution merges
    neighbouring ranges up to its advisory partition size, so slices stay
    contiguous and are sized by the data. The result is written once to the
    shared checkpoint folder, so ids and positions stay fixed for every later
    use and survive the loss of an executor.
    """
    keys = [qcol(c).asc_nulls_first() for c in by]
    rest = [qcol(c).asc_nulls_first() for c in df.columns if c not in by]
    ranged = df.repartitionByRange(slices, *keys, *order) if slices else df.repartitionByRange(*keys, *order)
    return cut_lineage(
        ranged
        .sortWithinPartitions(*keys, *order, *rest)
        .withColumn("__slice", F.spark_partition_id())
        .withColumn("__gid", F.monotonically_increasing_id())
    )


def moving_avg(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    order: Sequence[Column],
    out: str,
    rows: int = 3,
    slices: int | None = None,
    whole_keys: bool = False,
) -> DataFrame:
    """Mean of the non-NULL ``value`` over the current row and the ``rows - 1`` before it.

    ``order`` is a list of sort Columns (e.g. ``F.col("Date").asc_nulls_first()``)
    that, together with the key, orders each key's rows; rows that tie on it
    are ordered by their remaining columns, so the result is deterministic up to
    identical rows.
    """
    by = list(by)
    back = rows - 1
    if back < 1:
        return df.withColumn(out, qcol(value).cast("double"))
    keys = [qcol(c) for c in by]
    if whole_keys:
        rest = [qcol(c).asc_nulls_first() for c in df.columns if c not in by]
        w = Window.partitionBy(*keys).orderBy(*order, *rest).rowsBetween(-back, 0)
        return df.withColumn(out, F.avg(qcol(value)).over(w))
    value_type = df.schema[value].dataType

    # 1. range slices: a hot key spans several slices, rows stay in (key, order) order
    indexed = range_slices(df, by, order, slices)
    # 2. the last `back` values of every (slice, key), from four narrow columns
    narrow = indexed.select(*keys, "__slice", "__gid", qcol(value).alias("__v"))
    newest_first = Window.partitionBy("__slice", *keys).orderBy(F.col("__gid").desc())
    tails = (
        narrow.withColumn("__k", F.row_number().over(newest_first))
        .where(F.col("__k") <= back)
        .groupBy(*keys, "__slice")
        .agg(F.sort_array(F.collect_list(F.struct("__gid", "__v"))).alias("__tail"))  # at most `back` cells
    )
    # 3. the halo of each (slice, key): the key's last `back` values in the slices before it
    earlier = Window.partitionBy(*keys).orderBy("__slice").rowsBetween(-back, -1)
    before = F.flatten(F.collect_list("__tail").over(earlier))
    halo = tails.select(*keys, "__slice", before.alias("__before")).select(
        *keys, "__slice",
        F.slice("__before", F.greatest(F.size("__before") - back + 1, F.lit(1)), back).alias("__before"),
    )
    halo_rows = halo.select(*keys, "__slice", F.posexplode("__before").alias("__pos", "__cell")).select(
        *keys, "__slice",
        (F.col("__pos") - back).cast("long").alias("__gid"),  # negative: before every real row
        F.col("__cell.__v").cast(value_type).alias(value),
        F.lit(True).alias("__halo"),
    )
    # 4. a plain frame average over the real rows with the halo rows in front of them
    framed = indexed.withColumn("__halo", F.lit(False)).unionByName(halo_rows, allowMissingColumns=True)
    frame = Window.partitionBy("__slice", *keys).orderBy("__gid").rowsBetween(-back, 0)
    return (
        framed.withColumn(out, F.avg(qcol(value)).over(frame))
        .where(~F.col("__halo"))
        .drop("__slice", "__gid", "__halo")
    )
