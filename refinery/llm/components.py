"""Connected components of links, found by repeated joins."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.operators.graph import components
from refinery.session import cut_lineage, stored


def grouped(
    keys: DataFrame, points: DataFrame, possible: Callable[[Column, Column, Column], Column], confirm: Callable[[DataFrame], DataFrame],
    sharpen: Callable[[DataFrame], DataFrame], crowd: int = 50,
) -> DataFrame:
    """(node, component) over the links among ids that share a key.

    ``keys`` holds (key, id, most), ``points`` (id, most, at). ``most`` bounds how
    many items an id can share with another: in ``points`` with any, in ``keys``
    with one whose first shared key is this. Two ids can link only if they share
    a key and ``possible`` holds for their points and the smaller bound;
    ``confirm`` keeps the real links of a table (a, b). At first each key compares its members with one
    hub, which joins a large group of copies without its pairs. At last only members
    of one key that are still in different components are compared, each with each.

    Keys of more than ``crowd`` members could still give pairs by the square of their number. ``sharpen``
    takes the ids in such keys and returns their points as they are among these ids alone, with (band, lone):
    ids of one band are of like size, and those with the fewest lone items are further hubs for them.
    """
    keys = keys.join(keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1"), "key").select("key", "id", "most", "size").transform(stored)
    found = None

    def members() -> DataFrame:
        """Members of the keys that still hold several components, with the lowest of these."""
        parts = keys.withColumn("part", F.col("id")) if found is None else keys.join(
            found, F.col("id") == F.col("node"), "left").select("key", "id", "most", "size", F.coalesce("component", "id").alias("part"))
        return parts.join(parts.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high").select("key", "low"), "key")

    def near(pairs: DataFrame, at: DataFrame) -> DataFrame:
        return pairs.distinct().join(at.select(F.col("id").alias("a"), F.col("at").alias("x"), F.col("most").alias("m")), "a").join(
            at.select(F.col("id").alias("b"), F.col("at").alias("y"), F.col("most").alias("n")), "b").where(
            possible(F.col("x"), F.col("y"), F.least("m", "n"))).select("a", "b")

    def joined(pairs: DataFrame) -> DataFrame | None:
        links = cut_lineage(confirm(cut_lineage(pairs)))
        return found if links.isEmpty() else components(links if found is None else links.union(found))

    # A component is named after one of its ids, so that the lowest is an id too.
    found = joined(near(members().where("part <> low").select(F.col("low").alias("a"), F.col("id").alias("b")), points))
    crowded = cut_lineage(members().where(F.col("size") > crowd))
    sharp = cut_lineage(sharpen(cut_lineage(crowded.select("id").distinct())))
    if not sharp.isEmpty():
        placed = crowded.join(sharp.select("id", "band", "lone"), "id")
        hubs = placed.groupBy("key", "band", F.col("part") == F.col("low")).agg(F.min(F.struct("lone", "id", "part")).alias("hub")).select("key", "band", "hub")
        found = joined(near(placed.join(hubs, ["key", "band"]).where("part <> hub.part").select(F.col("hub.id").alias("a"), F.col("id").alias("b")), sharp))
    own = sharp.select("id", F.col("most").alias("shared"), F.col("at").alias("sharp"))
    is_crowded = F.col("size") > crowd
    open_ = members().join(points.select("id", "at"), "id").join(own, "id", "left").select(
        "key", "id", "part", F.when(is_crowded, F.least("most", "shared")).otherwise(F.col("most")).alias("most"),
        F.when(is_crowded, F.col("sharp")).otherwise(F.col("at")).alias("at")).transform(cut_lineage)
    found = joined(open_.alias("a").join(open_.alias("b"), (F.col("a.key") == F.col("b.key")) & (F.col("a.part") < F.col("b.part")) & possible(
        F.col("a.at"), F.col("b.at"), F.least("a.most", "b.most"))).select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct())
    return found if found is not None else keys.select(F.col("id").alias("node"), F.col("id").alias("component")).limit(0)
