"""Fill-in-the-middle examples as piece tables: texts are cut and rearranged by descriptors, without copying them."""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

MARKS = "<P><S><M>"  # the buffer of sentinels: before the prefix, the suffix and the middle
_WIDTH = 3
_TEXT, _MARKS = 0, 1  # buffers that a descriptor can point to
#: Per form, the parts (0 prefix, 1 middle, 2 suffix) in the order of the output.
ORDERS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
_MARK_OF = {0: 0, 2: 1, 1: 2}  # part: place of its sentinel in MARKS


def piece(buffer: int, start: Column | int, length: Column | int) -> Column:
    """A descriptor: ``length`` code points from ``start`` of a buffer."""
    number = lambda x: (x if isinstance(x, Column) else F.lit(x)).cast("int")
    return F.struct(F.lit(buffer).alias("buffer"), number(start).alias("start"), number(length).alias("length"))


def cut(start: Column | int, end: Column, places: list[Column]) -> list[Column]:
    """Descriptors of the stretches of the text between neighbouring ``places``."""
    edges = [F.lit(start) if isinstance(start, int) else start, *places, end]
    return [piece(_TEXT, a, b - a) for a, b in zip(edges, edges[1:])]


def arrange(docs: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """(doc_id, text, n, form, prefix_chars, middle_chars, pieces): how each document is to be rearranged.

    A hash of seed and doc_id chooses two cuts among the ``n`` code points and
    the form: ``psm`` or ``spm``, or ``plain`` for a share of the documents and
    for all that are empty or contain a sentinel themselves. NULL texts are
    empty; repeated rows give equal results; other columns play no part.
    """
    code = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    h = [F.conv(F.substring(code, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    n = F.col("n")
    taken = F.rlike("text", F.lit("<[PSM]>"))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("n", F.length("text").cast("long")).select(
        "doc_id", "text", "n", F.least(h[0] % (n + 1), h[1] % (n + 1)).alias("low"), F.greatest(h[0] % (n + 1), h[1] % (n + 1)).alias("high"),
        F.when((n == 0) | taken | (h[2] % 100 >= 100 - plain_percent), "plain").when(h[3] % 100 < spm_percent, "spm").otherwise("psm").alias("form"))
    parts = cut(0, n, [F.col("low"), F.col("high")])
    marked = lambda order: F.array(*[p for i in order for p in (piece(_MARKS, _WIDTH * _MARK_OF[i], _WIDTH), parts[i])])
    pieces = F.when(F.col("form") == "plain", F.array(piece(_TEXT, 0, n)))
    for form, order in ORDERS.items():
        pieces = pieces.when(F.col("form") == form, marked(order))
    cuts = F.col("form") != "plain"
    return rows.select("doc_id", "text", "n", "form", F.when(cuts, F.col("low")).alias("prefix_chars"), F.when(cuts, F.col("high") - F.col("low")).alias("middle_chars"), pieces.alias("pieces"))


def written(text: Column, pieces: Column) -> Column:
    """The text that descriptors stand for."""
    return F.array_join(F.transform(pieces, lambda p: F.substring(F.when(p["buffer"] == _TEXT, text).otherwise(MARKS), p["start"] + 1, p["length"])), "")


def restored(output: Column, form: Column) -> Column:
    """Descriptors over an output that give its document back: cut at the sentinels, in the inverse order."""
    whole = F.when(form == "plain", F.array(piece(_TEXT, 0, F.length(output))))
    for name, order in ORDERS.items():
        at = [F.instr(output, MARKS[_WIDTH * _MARK_OF[i] : _WIDTH * (_MARK_OF[i] + 1)]) - 1 for i in order] + [F.length(output)]
        stretches = [piece(_TEXT, a + _WIDTH, b - a - _WIDTH) for a, b in zip(at, at[1:])]
        whole = whole.when(form == name, F.array(*[stretches[order.index(part)] for part in range(len(order))]))
    return whole


@F.pandas_udf(StringType())
def sha256(text: pd.Series, buffers: pd.Series, starts: pd.Series, lengths: pd.Series) -> pd.Series:
    """SHA-256 of what descriptors stand for, fed piece by piece."""

    def digest(own: str, *pieces: list[int]) -> str:
        h = hashlib.sha256()
        for buffer, start, length in zip(*pieces):
            h.update((MARKS if buffer == _MARKS else own)[start : start + length].encode())
        return h.hexdigest()

    return pd.Series([digest(*row) for row in zip(text, buffers, starts, lengths)], dtype=object)


def fill_in_middle(docs: DataFrame, **options) -> DataFrame:
    """``arrange`` with the rearranged text as ``output``."""
    return arrange(docs, **options).withColumn("output", written(F.col("text"), F.col("pieces")))


def fill_in_middle_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's rearranged text, and of the text restored from it."""
    digest = lambda text, p: sha256(text, p["buffer"], p["start"], p["length"])
    made = fill_in_middle(spark.read.parquet(f"{data_dir}/documents.parquet")).withColumn("back", restored(F.col("output"), F.col("form")))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("text"), F.col("pieces")).alias("output_sha256"), digest(F.col("output"), F.col("back")).alias("restored_sha256"))
