"""Merging changed records into a table by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.operators.rules import qcol


def upsert(existing: DataFrame, changes: DataFrame, key: str, order: Sequence[Column], columns: Sequence[str]) -> DataFrame:
    """One row per key of either table, in the columns of ``existing``.

    Of the changes of a key the last in ``order`` wins and sets ``columns``,
    also to NULL; the other columns keep what the existing row has. Rows of
    ``existing`` with one key are taken to be copies and appear once. Both
    tables meet in a single aggregate, so a key that changes very often is
    reduced before the shuffle. Keys aren't NULL.
    """
    rest = [c for c in existing.columns if c != key]
    old = F.struct(*[qcol(c) for c in rest])
    new = F.struct(*[qcol(c) for c in columns])
    at = F.struct(*[c.alias(f"o{i}") for i, c in enumerate(order)])
    kept = existing.select(qcol(key).alias("key"), old.alias("old"))
    came = changes.select(qcol(key).alias("key"), new.alias("new"), at.alias("at"))
    both = kept.unionByName(came, allowMissingColumns=True)
    merged = both.groupBy("key").agg(F.max("old").alias("old"), F.max_by("new", "at").alias("new"))
    value = lambda c: F.when(F.col("new").isNotNull(), F.col("new")[c]).otherwise(F.col("old")[c]) if c in columns else F.col("old")[c]
    return merged.select(*[(F.col("key") if c == key else value(c)).alias(c) for c in existing.columns])
