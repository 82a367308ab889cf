"""Exact Jaccard join of documents on word shingles, bounded by group counts."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm.components import grouped
from refinery.llm.texts import mix, portions, shingle_set
from refinery.session import stored, stored_by

GROUPS = 32
CELLS = 18  # bits of a shingle's hash that choose the cell in which it is counted
_BITS = 15  # bits of a group count; four counts share a number
_COUNTS = [f"g{i}" for i in range(GROUPS // 4)]


def frequencies(docs: DataFrame, k: int) -> np.ndarray:
    """How many shingles of all documents fall in each of the 2**CELLS hash cells."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(2**CELLS, np.int64)
        for b in portions(batches):
            total += np.bincount(np.concatenate([_cell(shingle_set(t, k)) for t in b["text"]]), minlength=2**CELLS)
        cells = np.flatnonzero(total)
        yield pd.DataFrame({"cell": cells, "n": total[cells]})

    sums = docs.select("text").mapInPandas(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    found = np.zeros(2**CELLS, np.int64)
    found[sums["cell"]] = sums["n"]
    return found


def _cell(s: np.ndarray) -> np.ndarray:
    return (s >> np.uint64(64 - CELLS)).astype(np.int64)


def _digest(s: np.ndarray) -> int:
    return int(mix(s).sum(dtype=np.uint64) ^ np.uint64(len(s))) - (1 << 63)


def _sets(docs: DataFrame, k: int, percent: int) -> DataFrame:
    """Per document: set size, digest, group counts, and its rarest shingles, of which any partner shares one."""
    common = frequencies(docs, k)

    def prefix(s: np.ndarray) -> np.ndarray:
        rarest = np.lexsort((s, common[_cell(s)]))  # the same order of shingles in all documents
        return s[rarest[: len(s) - -(-percent * len(s) // 100) + 1]].view(np.int64) if len(s) else []

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in portions(batches):
            sets = [shingle_set(t, k) for t in b["text"]]
            counts = np.array([np.bincount((mix(s) % np.uint64(GROUPS)).astype(int), minlength=GROUPS) for s in sets]).reshape(-1, GROUPS)
            packed = (np.minimum(counts, 2**_BITS - 1).reshape(-1, GROUPS // 4, 4) << np.arange(0, 4 * _BITS, _BITS)).sum(2)
            out = pd.DataFrame(packed, columns=_COUNTS)
            out.insert(0, "doc_id", b["doc_id"].to_numpy())
            out.insert(1, "n_shingles", [len(s) for s in sets])
            out.insert(2, "digest", [_digest(s) for s in sets])
            out["prefix"] = [prefix(s) for s in sets]
            yield out

    return docs.select("doc_id", "text").mapInPandas(
        build, "doc_id long, n_shingles long, digest long, " + ", ".join(f"{c} long" for c in _COUNTS) + ", prefix array<long>")


def lone(docs: DataFrame, k: int) -> DataFrame:
    """(digest, lone, group counts) of the shingles that only one of the documents has; very large sets are left out."""

    def items(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in portions(batches, 100):
            sets = [s for s in (shingle_set(t, k) for t in b["text"]) if len(s)]
            if sets:
                owner = pd.array([_digest(s) if len(s) < 2**_BITS - 1 else None for s in sets], "Int64")
                yield pd.DataFrame({"item": mix(np.concatenate(sets)).view(np.int64), "digest": owner.repeat([len(s) for s in sets])})

    single = docs.select("text").mapInPandas(items, "item long, digest long").groupBy("item").agg(
        F.count("*").alias("n"), F.min("digest").alias("digest")).where("n = 1 AND digest IS NOT NULL").withColumn("g", F.col("item").bitwiseAND(GROUPS - 1))
    return single.groupBy("digest").agg(F.count("*").alias("lone"), *[
        F.sum(F.when(F.floor(F.col("g") / 4) == i, F.expr(f"shiftleft(1L, int(g % 4) * {_BITS})")).otherwise(0)).alias(c) for i, c in enumerate(_COUNTS)])


def group(docs: DataFrame, k: int = 4, percent: int = 85) -> DataFrame:
    """(doc_id, n_shingles, component_id): groups of documents linked at ``percent`` Jaccard or more.

    Documents with equal sets are one class. Classes meet where they share one
    of their rarest shingles, as any partners must; there the sum of the smaller
    group counts bounds their overlap, as does the place of the shingle; pairs that stay possible are verified
    on their whole sets. Where many classes share a shingle, the counts leave out what only one of them has:
    edits then lower the bound instead of hiding what they replaced. Texts without words link with nothing; repeated ids are
    one node; an empty table gives an empty result.
    """
    sets = _sets(docs, k, percent).transform(stored)
    texts = stored_by(docs.select("doc_id", "text"), "doc_id")  # each round of links looks some of them up
    filled = sets.where("n_shingles > 0")
    classes = filled.groupBy("digest", "n_shingles").agg(F.min("doc_id").alias("id"))
    first = filled.join(classes.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    # Shingles stand in one order in all documents: what comes before the first shared one isn't shared.
    keys = first.select(F.posexplode("prefix").alias("place", "key"), "n_shingles", F.col("doc_id").alias("id")).select(
        "key", "id", (F.col("n_shingles") - F.col("place")).alias("most"))
    points = first.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("most"), F.struct(F.col("n_shingles").alias("n"), *_COUNTS).alias("at"))

    def possible(a: Column, b: Column, most: Column) -> Column:
        count = lambda point, c, i: F.shiftright(point[c], i * _BITS).bitwiseAND(2**_BITS - 1)
        bound = reduce(lambda x, y: x + y, [F.least(count(a, c, i), count(b, c, i)) for c in _COUNTS for i in range(4)])
        enough = lambda overlap: (100 + percent) * overlap >= percent * (a["n"] + b["n"])
        full = a["n"] >= 2**_BITS - 1  # sets whose counts may not fit are verified without the bound
        # J >= p/100 for sizes m and n means an overlap of at least p (m + n) / (100 + p).
        return enough(most) & (full | enough(bound))

    def sharpen(ids: DataFrame) -> DataFrame:
        ids = ids.select(F.col("id").alias("doc_id"))
        own = lone(texts.join(ids, "doc_id", "left_semi"), k).select("digest", "lone", F.struct(*_COUNTS).alias("less"))
        less = lambda c: F.coalesce(c, F.lit(0))
        return first.join(ids, "doc_id", "left_semi").join(own, "digest", "left").select(
            F.col("doc_id").alias("id"), (F.col("n_shingles") - less(F.col("lone"))).alias("most"),
            F.struct(F.col("n_shingles").alias("n"), *[(F.col(c) - less(F.col("less")[c])).alias(c) for c in _COUNTS]).alias("at"),
            F.floor(4 * F.log("n_shingles")).alias("band"), less(F.col("lone")).alias("lone"))

    linked = grouped(keys, points, possible, lambda pairs: verified(texts, pairs, k, percent), sharpen)
    own = sets.join(classes.select("digest", F.col("n_shingles").alias("size"), "id"), ["digest"], "left").where("size IS NULL OR size = n_shingles")
    return own.join(linked, F.col("id") == F.col("node"), "left").select("doc_id", "n_shingles", F.coalesce("component", "id", "doc_id").alias("component_id"))


def verified(docs: DataFrame, pairs: DataFrame, k: int, percent: int) -> DataFrame:
    """The pairs (a, b) of documents whose whole shingle sets have the Jaccard similarity."""

    def alike(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        left = lru_cache(256)(lambda text: shingle_set(text, k))  # a hub's text comes with each of its pairs
        for p in portions(batches):
            keep = []
            for x, y in zip(p["x"], p["y"]):
                u, v = left(x), shingle_set(y, k)
                common = len(np.intersect1d(u, v, assume_unique=True))
                keep.append(100 * common >= percent * (len(u) + len(v) - common))
            yield p.loc[keep, ["a", "b"]]

    texts = docs.select("doc_id", "text")
    return pairs.join(texts.toDF("a", "x"), "a").join(texts.toDF("b", "y"), "b").mapInPandas(alike, "a long, b long")


def near_join_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return group(spark.read.parquet(f"{data_dir}/documents.parquet"))
