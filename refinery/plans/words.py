"""Word-count jobs: count words of text files and merge earlier count outputs.

Outputs are written as text lines ``word<TAB>count``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.operators.words import merge_counts, word_count
from refinery.session import Workspace
from refinery.sources.files import read_text, write_text


def count_words(lines: DataFrame, dst: str | None = None, col: str = "value") -> DataFrame:
    """Word frequencies of the lines; written as tab-separated text lines to ``dst``."""
    counts = word_count(lines, col)
    if dst:
        write_text(counts, dst, ["word", "count"], sep="\t")
    return counts


def count_word_files(spark: SparkSession, src: str, dst: str) -> DataFrame:
    """Text files under ``src`` -> word counts -> text files under ``dst``."""
    return count_words(read_text(spark, src), dst)


def merge_count_lines(lines: DataFrame, dst: str | None = None, col: str = "value") -> DataFrame:
    """Merge earlier ``word<TAB>count`` outputs by summing each word's counts."""
    merged = merge_counts(lines, col)
    if dst:
        write_text(merged, dst, ["word", "count"], sep="\t")
    return merged


def word_count_query(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace.create(spark, prefix="word-count")
    out = ws.zone("output/word_counts")
    count_words(spark.read.parquet(f"{data_dir.rstrip('/')}/text_lines.parquet"), out)
    written = spark.read.text(out)
    parts = F.split(written["value"], "\t")
    return written.select(parts[0].alias("word"), parts[1].cast("bigint").alias("count"))


def word_count_merge_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_count_lines(spark.read.parquet(f"{data_dir.rstrip('/')}/partial_counts.parquet"))


# Whitespace class of Python's str.split() in RE2 syntax, for DuckDB.
_WS_RE2 = "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"

# DuckDB form of the word count over a view named text_lines.
WORD_COUNT_SQL = f"""
SELECT word, COUNT(*) AS count
FROM (SELECT unnest(regexp_split_to_array(value, '{_WS_RE2}+')) AS word FROM text_lines) t
WHERE word <> ''
GROUP BY word
"""

# DuckDB form of the count merge over a view named partial_counts.
WORD_COUNT_MERGE_SQL = f"""
WITH l AS (
  SELECT string_split(regexp_replace(value, '^{_WS_RE2}+|{_WS_RE2}+$', '', 'g'), chr(9)) AS f FROM partial_counts
), p AS (
  SELECT f[1] AS word,
         CASE WHEN regexp_full_match(f[2], '{_WS_RE2}*[+-]?[0-9]+{_WS_RE2}*')
              THEN TRY_CAST(regexp_replace(f[2], '^{_WS_RE2}+|{_WS_RE2}+$', '', 'g') AS BIGINT) END AS n
  FROM l WHERE len(f) = 2
)
SELECT word, CAST(SUM(n) AS BIGINT) AS count FROM p WHERE word <> '' AND n IS NOT NULL GROUP BY word
"""
