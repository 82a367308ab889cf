"""Quality rules that judge documents together with the host they come from."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm.texts import hashes, windows, words
from refinery.session import cut_lineage

_STATS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_SYMBOLS = str.maketrans("", "", "#*$%&|<>")


def text_stats(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines, words in repeated 3-word windows."""
    text = text or ""
    tokens = words(text, lower=False)
    n = len(tokens)
    chars = len(text) - sum(text.count(c) for c in " \t\n\r\x0b\x0c")
    seen: set[str] = set()
    repeated = 0
    for line in text.split("\n"):
        if line.strip(" \t\r\x0b\x0c"):
            repeated += line in seen
            seen.add(line)
    covered = 0
    if n >= 3:
        _, which, counts = np.unique(windows(hashes(tokens), 3), return_inverse=True, return_counts=True)
        again = counts[which] > 1
        hit = np.zeros(n, bool)
        for i in range(3):
            hit[i : i + n - 2] |= again
        covered = int(hit.sum())
    return n, chars, len(text) - len(text.translate(_SYMBOLS)), repeated, covered


def n_lines(text: str | None) -> int:
    """Lines that aren't blank."""
    return sum(bool(line.strip(" \t\r\x0b\x0c")) for line in (text or "").split("\n"))


def judge(docs: DataFrame, host: str = "source", max_host_rate: float = 0.5) -> DataFrame:
    """Per document: its text figures, its own verdict and its host's.

    A document fails by itself with under 50 words or with over half its words
    in repeated 3-word windows. Against its host count these failures, and also
    documents with over one symbol for ten words or with over 30% repeated
    lines. A host's failure rate is shrunk towards the
    rate of all hosts by a beta prior fitted to the hosts' rates (method of
    moments), so that small hosts aren't condemned on few pages; documents of
    hosts above ``max_host_rate`` go too. NULL hosts count as one host; NULL
    texts have no words and fail. An empty table gives an empty result.
    """

    def figures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            stats = pd.DataFrame([text_stats(t) for t in b["text"]], columns=[c.split()[0] for c in _STATS.split(", ")], dtype="int64")
            stats["n_lines"] = [n_lines(t) for t in b["text"]]
            yield pd.concat([b[["doc_id", "host"]].reset_index(drop=True), stats], axis=1)

    narrow = docs.select("doc_id", F.col(host).cast("string").alias("host"), "text")
    stats = narrow.mapInPandas(figures, f"doc_id long, host string, {_STATS}, n_lines long").withColumn(
        "base_failed", F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    ).withColumn("junk", F.expr("base_failed OR 10 * n_symbols > n_words OR 100 * n_dup_lines > 30 * n_lines")).transform(cut_lineage)
    hosts = stats.groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("junk").cast("long")).alias("bad"))
    prior = hosts.agg(
        (F.sum("bad") / F.sum("n")).alias("mean"), F.coalesce(F.var_samp(F.col("bad") / F.col("n")), F.lit(0.0)).alias("var")
    ).withColumn("strength", F.greatest(F.lit(2.0), F.expr("coalesce(try_divide(mean * (1 - mean), var) - 1, 1000.0)")))
    rates = hosts.join(F.broadcast(prior)).select(  # the prior is one row
        F.col("host").alias("of"), ((F.col("bad") + F.col("mean") * F.col("strength")) / (F.col("n") + F.col("strength"))).alias("host_rate")
    )
    return stats.join(rates, stats.host.eqNullSafe(rates.of), "left").select(
        "doc_id", *[c.split()[0] for c in _STATS.split(", ")], "base_failed",
        (~F.col("base_failed") & (F.col("host_rate") <= max_host_rate)).alias("kept"), "host_rate",
    )


def host_rules_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return judge(spark.read.parquet(f"{data_dir}/documents.parquet"))
