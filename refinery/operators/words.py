"""Word counting and merging of earlier counts, as built-in expressions.

Tokens are split exactly like Python's ``str.split()`` (the Unicode whitespace
set of ``WHITESPACE``). Counting is a hash aggregate with map-side combine, so
very frequent words are pre-summed in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.functions.text import WHITESPACE, WHITESPACE_CLASS, strip_whitespace
from refinery.operators.rules import qcol

# An integer field: optional blanks, optional sign, ASCII digits, optional blanks.
INTEGER_FIELD = f"^(?:{WHITESPACE_CLASS})*[+-]?[0-9]+(?:{WHITESPACE_CLASS})*$"


def tokenize(df: DataFrame, col: str = "value", out: str = "word") -> DataFrame:
    """One row per whitespace-separated token (no empty tokens)."""
    tokens = F.explode(F.split(qcol(col), WHITESPACE)).alias(out)
    return df.select(tokens).where(F.col(out) != "")


def word_count(df: DataFrame, col: str = "value") -> DataFrame:
    """(word, count) over all tokens; case, punctuation and accents are kept."""
    return tokenize(df, col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def parse_counts(lines: DataFrame, col: str = "value") -> DataFrame:
    """(word, count) from ``word<TAB>integer`` lines; other lines are dropped.

    The line is stripped of whitespace at both ends and must split at tabs into
    exactly two fields: a non-empty word and an integer that fits in 64 bits.
    """
    fields = F.split(strip_whitespace(qcol(col)), "\t")
    parts = lines.select(fields.alias("f")).where(F.size("f") == 2)
    num = F.col("f")[1]
    return parts.select(
        F.col("f")[0].alias("word"),
        F.when(num.rlike(INTEGER_FIELD), strip_whitespace(num).try_cast("bigint")).alias("count"),
    ).where((F.col("word") != "") & F.col("count").isNotNull())


def merge_counts(lines: DataFrame, col: str = "value") -> DataFrame:
    """Sum the counts of each word over all valid lines (repeated lines all count).

    A total that doesn't fit in 64 bits is NULL; the other words keep theirs.
    """
    total = F.sum(F.col("count").cast("decimal(20,0)"))
    return parse_counts(lines, col).groupBy("word").agg(total.alias("count")).withColumn("count", F.col("count").try_cast("bigint"))
