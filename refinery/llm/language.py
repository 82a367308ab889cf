"""Language identification by rank-order n-gram profiles."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refinery.llm.texts import portions

PROFILE = 400  # n-grams kept in a profile


def grams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 1- to 3-character n-grams of a text's words, and their counts.

    Letters are lower-cased and everything else is a word border; three code
    points fit one 64-bit key exactly. NULL and texts without letters have none.
    """
    low = (text or "").lower()
    points = np.frombuffer(low.encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = {int(c): chr(c).isalpha() for c in np.unique(points)}
    known, which = np.unique(points, return_inverse=True)
    c = np.where(np.array([letter[int(x)] for x in known], bool)[which], points, 0).astype(np.uint64) if len(points) else np.empty(0, np.uint64)
    if not c.any():
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    c = np.concatenate([[0], c, [0]]).astype(np.uint64)
    c = c[np.concatenate([[True], (c[1:] != 0) | (c[:-1] != 0)])]
    s = np.uint64(21)
    two = (c[:-1] << s) | c[1:] | np.uint64(1 << 63)
    three = ((c[:-2] << s | c[1:-1]) << s) | c[2:]
    return np.unique(np.concatenate([c[c > 0], two, three[c[1:-1] > 0]]), return_counts=True)


def profile(keys: np.ndarray, counts: np.ndarray, size: int = PROFILE) -> np.ndarray:
    """Keys by falling count; equal counts by key."""
    return keys[np.lexsort((keys, -counts))[:size]]


def learn(docs: DataFrame, per_language: int = 2000) -> dict[str, np.ndarray]:
    """Profiles of the languages in ``lang``, each from at most ``per_language`` documents chosen by hash."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in portions(batches, 100):
            for lang, part in b.groupby("lang"):
                k, n = grams("\n".join(part["text"]))
                yield pd.DataFrame({"lang": lang, "gram": k.view(np.int64), "n": n})

    labelled = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "lang")
    rates = labelled.groupBy("lang").count().collect()  # one row for each language
    share = F.lit(0.0)
    for r in rates:
        share = F.when(F.col("lang") == r["lang"], F.lit(min(1.0, per_language / r["count"]))).otherwise(share)
    chosen = docs.where("text IS NOT NULL AND lang IS NOT NULL").where(F.pmod(F.xxhash64(F.lit(5), "doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    counted = chosen.select("lang", "text").mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    by_rank = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")  # counts of a bounded sample
    tops = counted.withColumn("rank", F.row_number().over(by_rank)).where(F.col("rank") <= PROFILE)
    found: dict[str, list[tuple[int, int]]] = {}
    for r in tops.collect():
        found.setdefault(r["lang"], []).append((r["rank"], r["gram"]))
    return {k: np.array([g for _, g in sorted(v)], np.int64).view(np.uint64) for k, v in sorted(found.items())}


def judge(profiles: dict[str, np.ndarray]) -> Callable[[str | None], tuple[str, float]]:
    """A function that gives a text's language and score.

    The language whose profile has the smallest out-of-place distance wins;
    equal distances go to the first name. The score is the share of the
    largest possible distance that the text stays below. Texts without a
    letter, and every text if nothing was learned, are ``und`` with score 0.
    """
    names = list(profiles)
    tables = []
    for name in names:
        order = np.argsort(profiles[name])
        tables.append((profiles[name][order], order))

    def one(text: str | None) -> tuple[str, float]:
        own = profile(*grams(text))
        if not len(own) or not names:
            return "und", 0.0
        place = np.arange(len(own))
        far = []
        for keys, ranks in tables:
            at = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
            far.append(np.where(keys[at] == own, np.minimum(abs(ranks[at] - place), PROFILE), PROFILE).sum())
        best = int(np.argmin(far))
        return names[best], 1.0 - float(far[best]) / (PROFILE * len(own))

    return one


def identify(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """(doc_id, lang_pred, score) for each row of ``docs``, repeated rows included; see ``judge``."""
    one = judge(profiles)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            got = [one(t) for t in b["text"]]
            yield pd.DataFrame({"doc_id": b["doc_id"], "lang_pred": [g[0] for g in got], "score": [g[1] for g in got]})

    return docs.select("doc_id", "text").mapInPandas(predict, "doc_id long, lang_pred string, score double")


def language_of(text: str, profiles: dict[str, np.ndarray]) -> Column:
    """The language of a text column, for rows that stay where they are with all their columns."""
    one = judge(profiles)
    # Without Arrow texts come a hundred at a time, not ten thousand, so a worker holds few of them.
    # Spark would run a deterministic function twice where its result is both filtered and kept.
    return F.udf(lambda t: one(t)[0], "string", useArrow=False).asNondeterministic()(text)


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def language_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of all documents, learned from two thirds of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = identify(docs, learn(docs.where(~_held_out())))
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")
