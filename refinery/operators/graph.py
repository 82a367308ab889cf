"""Groups of things that belong together through links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.operators.relational import spread_join
from refinery.session import cut_lineage


def components(links: DataFrame, task_rows: int | None = None) -> DataFrame:
    """(node, component) for links (a, b): component is the smallest node reachable.

    Each round lets every node tell its neighbours the smallest node it knows
    (large star, then small star), which halves path lengths and keeps each
    node's links few; rounds end when the links stop changing. Nodes without a
    link don't appear. With ``task_rows``, nodes with more links than that are
    spread over several tasks.
    """

    def with_low(edges: DataFrame, low: DataFrame) -> DataFrame:
        return spread_join(edges, low.toDF("of", "low"), ["a"], ["of"], "inner", "left", task_rows)

    edges = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = with_low(both, low).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = with_low(large, large.groupBy("a").agg(F.min("b").alias("low"))).select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e")
        ).select("e.*").where("a <> b").distinct()
        edges = cut_lineage(small)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
