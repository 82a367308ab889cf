"""Quality filter by the perplexity of a Kneser-Ney character model of trusted text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import log
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.session import cut_lineage, stored

ORDER = 4  # characters of the longest n-gram
_CHUNK = 1_000_000  # characters numbered at a time


def _number(keys: np.ndarray) -> tuple[np.ndarray, int]:
    """Dense numbers of equal keys, and how many there are."""
    top = int(keys.max()) + 1
    if top > 1 << 26:  # too wide for a table of all values
        known, numbers = np.unique(keys, return_inverse=True)
        return numbers, len(known)
    seen = np.zeros(top, bool)
    seen[keys] = True
    known = np.flatnonzero(seen)
    place = np.empty(top, np.int64)
    place[known] = np.arange(len(known))
    return place[keys], len(known)


def _chunks(texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, list[str]]]]]:
    """(text number or -1 at padding, positions in ``texts``, per order: n-gram number at each place and the n-grams)."""
    def chunk(part: list[tuple[int, str]]):
        pad = "\0" * (ORDER - 1)
        joined = "".join(pad + t for _, t in part)
        owner = np.concatenate([np.r_[np.full(ORDER - 1, -1), np.full(len(t), i)] for i, (_, t) in enumerate(part)])
        first, size = _number(np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.int64))
        ids, orders = first, []
        for n in range(1, ORDER + 1):
            count = size
            if n > 1:
                ids, count = _number(np.r_[0, ids[:-1] * size + first[1:]])
            at = np.empty(count, np.int64)
            at[ids] = np.arange(len(ids))  # the last place of each: at the first ones n-grams are cut short
            orders.append((ids, [joined[max(0, i - n + 1) : i + 1] for i in at]))
        return owner, np.array([i for i, _ in part]), orders

    part, size = [], 0
    for i, t in enumerate(texts):
        if t:
            part.append((i, t.lower().replace("\0", " ")))
            size += len(t)
            if size > _CHUNK:
                yield chunk(part)
                part, size = [], 0
    if part:
        yield chunk(part)


def _deal(docs: DataFrame, block_chars: int = 16_000_000) -> tuple[DataFrame, int]:
    """(block, doc_id, lang, text): documents dealt to blocks of about ``block_chars``, texts compressed; and the number of blocks."""
    parts = 1 + (docs.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compress = zstandard.ZstdCompressor(level=1).compress
        for b in batches:
            yield b.assign(text=[compress((t or "").encode()) for t in b["text"]])

    # Ids as text: pandas would round large numbers where others are NULL.
    return docs.select(_block(parts), F.col("doc_id").cast("string"), "lang", "text").mapInPandas(pack, "block long, doc_id string, lang string, text binary"), parts


def _block(parts: int) -> Column:
    return F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(parts)).alias("block")


def _members(trusted: DataFrame, parts: int) -> DataFrame:
    """(of, gram, n): the ids of ``trusted`` as text, with their blocks; ``n`` is -1, which no n-gram has."""
    ids = trusted.where("doc_id IS NOT NULL").select("doc_id").distinct()
    return ids.select(_block(parts).alias("of"), F.col("doc_id").cast("string").alias("gram"), F.lit(-1).cast("long").alias("n"))


def _unpacked(texts: pd.Series) -> Iterator[str]:
    restore = zstandard.ZstdDecompressor().decompress
    return (restore(t).decode() for t in texts)


def _grams(blocks: DataFrame, members: DataFrame) -> DataFrame:
    """(of, gram, n): the n-grams of each block, and how often the longest ones stand in texts of ``members``."""

    def count(key: tuple, b: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        found: dict[str, int] = {}
        known = b["doc_id"].isin(members["gram"]).to_numpy(bool)
        for owner, places, orders in _chunks(_unpacked(b["text"])):
            for _, names in orders[:-1]:
                found.update(dict.fromkeys(names, 0))
            ids, names = orders[-1]
            n = np.bincount(ids[(owner >= 0) & known[places][owner]], minlength=len(names))
            for gram, more in zip(names, n.tolist()):
                found[gram] = found.get(gram, 0) + more
        return pd.DataFrame({"of": key[0], "gram": list(found), "n": list(found.values())})

    return blocks.groupBy("block").cogroup(members.groupBy("of")).applyInPandas(count, "of long, gram string, n long")


class Smoothing(NamedTuple):
    """What the model takes off counts, by n-gram length, and what it knows of single characters."""

    steps: list[np.ndarray]  # taken off the counts 0, 1, 2 and more
    total: float  # of the counts of single characters
    off: float  # taken off them
    even: float  # probability of each character where nothing is known


def learn(trusted: DataFrame) -> tuple[DataFrame, float]:
    """Interpolated modified Kneser-Ney model of all texts of ``trusted``.

    Gives a table (gram, p, back, n, total) with the log probability of an n-gram's last
    character after the others and the log weight that the n-gram, as a context,
    leaves to shorter ones, with the counts behind both; and the log probability of an unseen character.
    """
    trusted = trusted.withColumn("doc_id", F.coalesce("doc_id", F.lit(0)))  # here ids only deal the texts
    blocks, parts = _deal(trusted)
    return _smooth(_grams(blocks, _members(trusted, parts)))[:2]


def _smooth(grams: DataFrame) -> tuple[DataFrame, float, Smoothing]:
    counts = grams.where("n > 0").groupBy("gram").agg(F.sum("n").alias("n")).transform(cut_lineage)
    levels = [counts]
    for _ in range(ORDER - 1):  # shorter n-grams count the different characters before them
        levels.append(levels[-1].groupBy(F.expr("substring(gram, 2)").alias("gram")).agg(F.count("*").alias("n")))
    lower, rows, steps, base = None, [], [], None
    for size, level in enumerate(reversed(levels)):
        steps.append(_discounts(level))
        off = F.element_at(F.array(*[F.lit(float(d)) for d in steps[-1][1:]]), F.least(F.col("n"), F.lit(3)).cast("int"))
        level = level.withColumn("off", off).withColumn("context", F.substring("gram", 1, size))
        sums = level.groupBy("context").agg(F.sum("n").alias("total"), (F.sum("off") / F.sum("n")).alias("left"), F.count("*").alias("known")).transform(cut_lineage)
        if lower is None:
            base = sums.first()
            total, left, even = (base["total"], base["left"], 1 / (base["known"] + 1)) if base else (0, 1.0, 1.0)
            level = level.withColumn("shorter", F.lit(even))
        else:
            level = level.withColumn("suffix", F.expr("substring(gram, 2)")).join(lower.select(F.col("gram").alias("suffix"), F.col("p").alias("shorter")), "suffix")
        lower = level.join(sums, "context").select("gram", "n", ((F.col("n") - F.col("off")) / F.col("total") + F.col("left") * F.col("shorter")).alias("p")).transform(cut_lineage)
        rows += [lower.selectExpr("gram", "ln(p) AS p", "CAST(NULL AS double) AS back", "n", "CAST(NULL AS long) AS total"),
                 sums.where("context <> ''").selectExpr("context AS gram", "CAST(NULL AS double) AS p", "ln(left) AS back", "CAST(NULL AS long) AS n", "total")]
    model = rows[0]
    for r in rows[1:]:
        model = model.union(r)
    model = model.groupBy("gram").agg(*[F.max(c).alias(c) for c in ("p", "back", "n", "total")]).transform(cut_lineage)
    return model, log(left * even), Smoothing(steps, total, left * total, even)


def _discounts(level: DataFrame) -> np.ndarray:
    """What modified Kneser-Ney smoothing takes off counts of 0, 1, 2 and more, from how many n-grams have counts 1 to 4."""
    n1, n2, n3, n4 = (max(1, x) for x in level.agg(*[F.count_if(F.col("n") == i) for i in (1, 2, 3, 4)]).first())
    y = n1 / (n1 + 2 * n2)
    return np.r_[0.0, np.clip([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0.1, [0.9, 1.9, 2.9])]


def _without_own(owner: np.ndarray, orders: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]], smoothing: Smoothing) -> np.ndarray:
    """Log probability at each place of learned texts, by the model without the text itself.

    ``orders`` has, by n-gram length, the n-gram's number at each place, and by number its count, and its total and
    what is taken off as a context. A text's n-grams are taken out of the counts. Those that then are gone no longer count
    for shorter ones, and so on. Only the sizes of the discounts and the alphabet stay those of all texts.
    """
    real = owner >= 0
    text = np.cumsum(~real & np.r_[True, real[:-1]]) - 1  # padding belongs to the text behind it
    own = []  # by length: number of (text, n-gram) at each place, and a place of each
    for ids, n, _, _ in orders:
        _, place, at = np.unique(text * len(n) + ids, return_index=True, return_inverse=True)
        own.append((at, place))
    less = np.bincount(own[-1][0][real], minlength=len(own[-1][1]))
    taken = [less]
    for (at, _), (_, place), (ids, n, _, _) in zip(own[-2::-1], own[:0:-1], orders[:0:-1]):
        gone = place[(less > 0) & (n[ids[place]] == less)]
        less = np.bincount(at[gone], minlength=at.max() + 1)
        taken.insert(0, less)
    p = np.full(text[-1] + 1, smoothing.even)
    before, total, off = text, np.full(len(p), smoothing.total, float), np.full(len(p), smoothing.off)
    shorter = text
    for (at, place), (ids, n, totals, offs), less, steps in zip(own, orders, taken, smoothing.steps):
        had = n[ids[place]]
        left = had - less
        cut = steps[np.minimum(left, 3)]
        context = before[place]
        total = total - np.bincount(context, less, len(total))
        off = off - np.bincount(context, steps[np.minimum(had, 3)] - cut, len(off))
        known = total[context] > 0.5
        rest = p[shorter[place]]
        p = np.where(known, (left - cut + off[context] * rest) / np.where(known, total[context], 1), rest)
        before, shorter = np.r_[0, at[:-1]], at
        total, off = totals[ids[place]], offs[ids[place]]
    return np.log(p)[shorter]


def perplexities(docs: DataFrame, model: DataFrame, unseen: float) -> DataFrame:
    """(doc_id, lang, perplexity) of whole texts; NULL for those without a character."""
    blocks, parts = _deal(docs)
    nobody = _members(docs.where("false"), parts)
    return _score(blocks, _grams(blocks, nobody), nobody, model, unseen).drop("trusted")


def _score(blocks: DataFrame, grams: DataFrame, members: DataFrame, model: DataFrame, unseen: float, smoothing: Smoothing | None = None) -> DataFrame:
    """(doc_id, lang, perplexity, trusted): the n-grams of each block are joined with the model, and what is found goes back to the block.

    Texts of ``members`` were learned: they are scored by the model without themselves.
    """

    def score(b: pd.DataFrame, weights: pd.DataFrame) -> pd.DataFrame:
        ids = weights["n"] == -1
        trusted = b["doc_id"].isin(weights["gram"][ids]).to_numpy(bool)
        weights = weights[~ids]
        row = dict(zip(weights["gram"], range(len(weights))))
        p, back = np.r_[weights["p"].astype(float), np.nan], np.r_[weights["back"].astype(float).fillna(0.0), 0.0]
        n, total = (np.r_[weights[c].astype(float).fillna(0.0), 0.0] for c in ("n", "total"))
        out = np.full(len(b), np.nan)
        for learned in (False, True):
            part = np.flatnonzero(trusted == learned)
            for owner, places, orders in _chunks(_unpacked(b["text"].iloc[part])):
                found = [(ids, np.array([row.get(g, -1) for g in names])) for ids, names in orders]
                real = owner >= 0
                if learned:
                    logs = _without_own(owner, [(ids, n[at].astype(np.int64), total[at], total[at] * np.exp(back[at])) for ids, at in found], smoothing)
                else:
                    logs, left = np.full(len(owner), unseen), np.zeros(len(owner))
                    for ids, at in found:
                        own = p[at][ids]
                        logs = np.where(np.isnan(own), left + logs, own)
                        left = np.r_[0.0, back[at][ids][:-1]]
                out[part[places]] = np.exp(-np.bincount(owner[real], logs[real]) / np.bincount(owner[real]))
        return pd.DataFrame({"doc_id": b["doc_id"], "lang": b["lang"], "perplexity": out, "trusted": trusted})

    found = grams.select("of", "gram").join(model, "gram").unionByName(members, allowMissingColumns=True)
    scored = blocks.groupBy("block").cogroup(found.groupBy("of")).applyInPandas(score, "doc_id string, lang string, perplexity double, trusted boolean")
    return scored.withColumn("doc_id", F.col("doc_id").cast("long")).withColumn("perplexity", F.nanvl("perplexity", F.lit(None).cast("double")))


def judge(docs: DataFrame, trusted: DataFrame, quantile: float = 0.99) -> DataFrame:
    """(doc_id, lang, perplexity, threshold, kept): documents no stranger than nearly all trusted ones of their language.

    ``trusted`` holds ids. The model learns all their texts, and each of them is scored by the model of all
    others, so it is as new to the model as any other document. The threshold is the ``quantile`` of the perplexity of
    all trusted texts in a language, or over all languages where it has none. NULL and empty texts have no perplexity and
    aren't kept; without trusted texts nothing is.
    """
    blocks, parts = _deal(docs)
    members = _members(trusted, parts)
    grams = _grams(blocks, members).transform(stored)
    scored = _score(blocks, grams, members, *_smooth(grams)).transform(cut_lineage)
    good = scored.where("trusted")
    cut = F.percentile_approx("perplexity", quantile, 10_000)
    limits = good.groupBy(F.col("lang").alias("of")).agg(cut.alias("own"))
    overall = good.agg(cut.alias("overall")).first()["overall"]
    return scored.join(limits, F.expr("lang <=> of"), "left").withColumn("threshold", F.coalesce("own", F.lit(overall).cast("double"))).select(
        "doc_id", "lang", "perplexity", "threshold", F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(False)).alias("kept"))


def perplexity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents against a model of those labelled as good and not toxic."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return judge(spark.read.parquet(f"{data_dir}/documents.parquet"), labels.where("quality = 1 AND coalesce(toxic, 0) = 0"))
