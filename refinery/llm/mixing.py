"""Mixing sources to target weights by capped water-filling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refinery.llm.texts import WORD, keyed, row_key, unkeyed
from refinery.session import cut_lineage

SLICES = 4096  # hash slices of a source, from which its fractional repetition is cut


def targets(sizes: DataFrame, weights: list[int], max_epochs: float) -> DataFrame:
    """Target words for each (source, source_size); weights repeat over the sources by code point, NULL last.

    A source stops at ``max_epochs`` times its size and its excess goes to the
    others by weight. The level that results is exact: with the sources sorted
    by size per weight, the full ones are a prefix of that order.
    """
    everything = Window.partitionBy(F.lit(0))  # one row for each source
    w = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    order = everything.orderBy(F.col("cap") / F.col("weight"), "place")
    ranked = (
        sizes.withColumn("place", F.row_number().over(everything.orderBy(F.col("source").isNull(), "source")) - 1)
        .withColumn("weight", w).withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("full", F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("rest", F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", (F.col("total") - F.col("full")) / F.col("rest"))
        .withColumn("open", F.col("cap") >= F.col("level") * F.col("weight"))
        .withColumn("level", F.min(F.when(F.col("open"), F.struct("full", "level"))).over(everything)["level"])
    )
    return ranked.select("source", "source_size", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target"))


def mix(docs: DataFrame, key: str = "doc_id", weights: tuple[int, ...] = (5, 2, 1), max_epochs: float = 3.0, seed: int = 17) -> DataFrame:
    """Per document its size in words, its source's size and target, and the words the mix takes of it.

    Every document is repeated whole as often as its source allows; the seeded
    hash order of a source decides which documents are taken once more. The
    documents of the slice at the cut give the same share each, so a source
    meets its target to within rounding. NULL texts have size 0; NULL sources
    form one source; repeated rows count each.
    """
    sized = docs.select(
        key, "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.pmod(F.xxhash64(F.lit(seed), key), F.lit(SLICES)).alias("slice"),
    ).transform(cut_lineage)
    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    goal = targets(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")), list(weights), max_epochs)
    by_slice = Window.partitionBy("source").orderBy("slice")  # at most SLICES rows a source
    plan = (
        slices.withColumn("upto", F.sum("slice_size").over(by_slice))
        .join(goal.withColumnRenamed("source", "of"), F.expr("source <=> of"))
        .withColumn("whole", F.coalesce(F.floor(F.expr("try_divide(target, source_size)")), F.lit(0)))
        .withColumn("extra", F.col("target") - F.col("whole") * F.col("source_size"))
        .withColumn("part", F.expr("greatest(0D, least(1D, coalesce(try_divide(extra - (upto - slice_size), slice_size), 0D)))"))
        .select("of", F.col("slice").alias("at"), "source_size", "target", "whole", "part")
    )
    return sized.join(plan, F.expr("source <=> of AND slice = at")).select(
        key, "source", "size", "source_size", "target", (F.col("whole") * F.col("size") + F.round(F.col("part") * F.col("size"))).cast("long").alias("taken")
    )


def repeat(docs: DataFrame, **options) -> DataFrame:
    """The mixed documents: a row for each whole repetition, and one with the first words for a part."""
    taken = mix(docs.select(row_key(docs).alias("key"), "source", "text"), key="key", **options).groupBy("key").agg(F.max("size").alias("size"), F.max("taken").alias("taken"))
    copies = F.expr("CASE WHEN taken > 0 THEN sequence(1L, CAST(ceil(taken / size) AS BIGINT)) END")
    rest = F.col("taken") - (F.col("copy") - 1) * F.col("size")
    ends = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"  # cuts a text behind each word
    text = F.col("row.text")
    begun = F.array_join(F.slice(F.split(text, ends), F.lit(1), rest.cast("int")), "")
    out = keyed(docs).join(taken, "key").withColumn("copy", F.explode(copies)).withColumn("begun", F.when(rest >= F.col("size"), text).otherwise(begun))
    return unkeyed(out, docs.columns, text=F.col("begun"), n_chars=F.length("begun").cast("long"))


def mixing_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return mix(spark.read.parquet(f"{data_dir}/documents.parquet"))
