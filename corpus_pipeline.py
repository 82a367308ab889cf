"""From raw documents to packed training sequences, one written stage after the other."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm import language, mixing, near_join, packing, passages
from refinery.llm.texts import keyed, row_key, unkeyed
from refinery.session import checkpoint_root, small_batches


def texts_of(docs: DataFrame) -> DataFrame:
    """What the operators read, with a key of each row's whole content as ``doc_id``: ids can be NULL or shared."""
    return docs.select(row_key(docs).alias("doc_id"), "text", "lang", "source")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which a language is recognised; ``lang`` is filled where it is NULL."""
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    with small_batches(spark):
        profiles = language.learn(docs)
    found = rows.select("row", language.language_of("row.text", profiles).alias("lang_pred")).where("lang_pred <> 'und'")
    return unkeyed(found, docs.columns, lang=F.coalesce("row.lang", "lang_pred"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near copies."""
    ids = docs.select(row_key(docs).alias("key"), "doc_id").distinct()
    with small_batches(spark):
        found = near_join.group(texts_of(docs), k=5, percent=80)
    groups = found.select(F.col("doc_id").alias("key"), "component_id").distinct().join(ids, "key")
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("first")).select("first.key")
    return unkeyed(keyed(docs).join(first, "key", "left_semi").dropDuplicates(["key"]), docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without passages that another one has already."""
    with small_batches(spark):
        return passages.without_repeats(docs, row_key(docs))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.repeat(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    with small_batches(spark):
        return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("near copies", one_of_each_group),
    ("repeated passages", without_repeated_passages),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents; each is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    root = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{i}")
        docs = spark.read.parquet(f"{root}/{i}")
    return docs
