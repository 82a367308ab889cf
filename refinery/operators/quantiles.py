"""Exact quantiles at any scale, without sorting or shuffling the table.

Spark's exact ``percentile`` keeps a value->count map of the whole group in one
task, which fails for high-cardinality columns (e.g. ids) on large tables. Here
approximate quantiles cut each column's values into slices, narrow ones around the
wanted ranks. Exact counts then give each slice's starting rank, so only the few
values in the slices holding the wanted ranks are counted one by one and walked in
order. An approximation that is off makes a slice larger, never the result wrong.
Interpolation is linear at zero-based position p x (count - 1).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refinery.operators.rules import qcol

ACCURACY = 10_000  # approximate ranks are off by at most count / ACCURACY


def _cuts(df: DataFrame, cols: Sequence[str], points: Sequence[float]) -> dict[str, list[float]]:
    """Rising values near the given shares of each column that has values."""
    near = [F.percentile_approx(qcol(c).cast("double"), list(points), ACCURACY) for c in cols]
    found = df.agg(*[q.alias(f"q_{i}") for i, q in enumerate(near)]).first()
    return {c: sorted({v for v in values if not math.isnan(v)}) for c, values in zip(cols, found) if values is not None}


def _between(value: Column, cuts: Sequence[float], slice_: int) -> Column:
    """Whether the value lies in a slice between two cuts (or beyond the outermost)."""
    i = slice_ // 2
    bounds = [value > cut for cut in cuts[max(i - 1, 0) : i]] + [value < cut for cut in cuts[i : i + 1]]
    return reduce(and_, bounds, value.isNotNull())


def _table(df: DataFrame, rows: Sequence[tuple], *columns: str) -> DataFrame:
    """A few rows of literals as a table."""
    cells = [F.struct(*[F.lit(v).alias(c) for c, v in zip(columns, row)]) for row in rows]
    return df.sparkSession.range(1).select(F.explode(F.array(*cells)).alias("s")).select("s.*")


def exact_quantiles(
    df: DataFrame,
    cols: Sequence[str],
    probs: Sequence[float] = (0.25, 0.5, 0.75),
    slices: int | None = None,
) -> DataFrame:
    """One row per (column_name, p) with the exact interpolated quantile ``q``.

    Columns without values give no rows. ``slices`` cuts each column into that many
    slices of like size instead of narrow ones around the wanted ranks. ``df`` is read
    three times, so a table that is costly to compute should be stored first.
    """
    if slices:
        points = [i / slices for i in range(1, slices)] or [1.0]
    else:
        points = [min(max(p + side * 2 / ACCURACY, 0.0), 1.0) for p in probs for side in (-1, 1)]
    cuts = _cuts(df, cols, points)
    if not cuts:
        return df.sparkSession.createDataFrame([], "column_name string, p double, q double")

    # Odd slices hold one cut's own value, even ones the values between two cuts. One aggregate
    # counts the values below and up to each cut: the ranks at which the slices start.
    value = {c: qcol(c).cast("double") for c in cuts}
    ranks = [
        n for c in cuts
        for n in [F.count(value[c]), *[F.count_if(v) for cut in cuts[c] for v in (value[c] < cut, value[c] <= cut)]]
    ]
    counted = iter(df.agg(*[n.alias(f"n_{i}") for i, n in enumerate(ranks)]).first())
    known, searched = [], []
    for c in cuts:
        n, starts = next(counted), [0] + [next(counted) for _ in range(2 * len(cuts[c]))]
        for p in dict.fromkeys(map(float, probs)):
            pos = p * (n - 1)
            for r in {math.floor(pos), math.ceil(pos)}:
                held = sum(start <= r for start in starts) - 1
                if held % 2:
                    known.append((c, p, pos, r, cuts[c][held // 2]))
                else:
                    searched.append((c, held, starts[held], r, p, pos))

    hits = []
    if known:
        hits.append(_table(df, known, "column_name", "p", "pos", "r", "v"))
    if searched:
        needed = {c: sorted({held for name, held, *_ in searched if name == c}) for c in cuts}
        inside = {c: [_between(value[c], cuts[c], held) for held in needed[c]] for c in cuts if needed[c]}
        cells = [
            F.struct(F.lit(c).alias("column_name"), value[c].alias("v"),
                     F.coalesce(*[F.when(x, held) for x, held in zip(found, needed[c])]).alias("slice"))
            for c, found in inside.items()
        ]
        few = df.where(reduce(or_, [x for found in inside.values() for x in found]))
        few = few.select(F.explode(F.array(*cells)).alias("s")).select("s.*")
        values = few.where("slice IS NOT NULL").groupBy("column_name", "slice", "v").agg(F.count(F.lit(1)).alias("c"))
        # at most two ranks for each column and share
        wanted = F.broadcast(_table(df, searched, "column_name", "slice", "slice_start", "r", "p", "pos"))
        walk = Window.partitionBy("column_name", "slice", "p", "r").orderBy("v")
        rows = values.join(wanted, ["column_name", "slice"]).withColumn("end", F.col("slice_start") + F.sum("c").over(walk))
        hits.append(rows.where("end - c <= r AND r < end").select("column_name", "p", "pos", "r", "v"))
    hit = reduce(DataFrame.unionByName, hits)

    per_p = hit.groupBy("column_name", "p", "pos").agg(
        F.min("v").alias("v_lo"), F.max("v").alias("v_hi"), F.min("r").alias("r_lo")
    )
    return per_p.select(
        "column_name",
        "p",
        (F.col("v_lo") + (F.col("pos") - F.col("r_lo")) * (F.col("v_hi") - F.col("v_lo"))).alias("q"),
    )
