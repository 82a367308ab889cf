"""Removal of passages that repeat, exactly or nearly, across documents.

The text is seen as overlapping stretches of ``RUN`` words. The MinHash of a
stretch is the least hash among its runs of ``SEED`` words, so neighbouring
stretches mostly share it and a document has about one for every seven words.
Stretches of two documents that collide in it are aligned there and grown to
where the texts begin to differ; what they have in common then gives their exact Jaccard.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refinery.llm.components import components
from refinery.llm.texts import WORD, hashes, unkeyed, windows, words
from refinery.session import stored

SEED, REACH = 13, 13  # neighbouring seeds of a common stretch adjoin, since SEED isn't below REACH
RUN = SEED + REACH - 1  # words that two texts must share to have a seed in common wherever they stand
EDGE = REACH - 1  # most words that a common stretch can have before its first seed or behind its last


def _slide(x: np.ndarray, n: int, take: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """``take`` (minimum or maximum) over each n neighbours."""
    width = 1
    while width < n:
        step = min(width, n - width)
        x = take(x[:-step], x[step:])
        width += step
    return x


def _lined(text: str | None) -> tuple[list[bytes], np.ndarray]:
    """The words of a text and the place at which each line begins; the last is the end of the text."""
    lines = [words(line) for line in (text or "").split("\n")]
    return [w for line in lines for w in line], np.cumsum([0, *map(len, lines)])


def seed_places(h: np.ndarray, lines: np.ndarray, min_words: int) -> np.ndarray:
    """Places of the least hash in each REACH neighbours of ``h``, and in each line of ``min_words`` words or more."""
    low = _slide(h, REACH, np.minimum) if len(h) >= REACH else h[:0]
    chosen = np.zeros(len(h), bool)
    if len(low):
        chosen = _slide(np.pad(low, REACH - 1), REACH, np.maximum) == h
    for a, b in zip(lines, lines[1:]):
        if min_words <= b - a < RUN:  # longer lines hold a whole stretch
            chosen[a + np.argmin(h[a : b - SEED + 1])] = True
    at = np.flatnonzero(chosen)
    if len(at) > 1:  # one word over and over: seeds that adjoin are enough
        first = np.flatnonzero(np.r_[True, h[at[1:]] != h[at[:-1]]])
        at = at[(at - np.repeat(at[first], np.diff(np.r_[first, len(at)]))) % SEED == 0]
    return at


def _seeds(docs: DataFrame, min_words: int) -> DataFrame:
    """(doc_id, at, seed, first): the chosen runs of SEED words; ``first`` is the run's first place in the document."""

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = []
            for doc, text in zip(b["doc_id"], b["text"]):
                tokens, lines = _lined(text)
                if len(tokens) >= SEED and doc == doc:
                    h = windows(hashes(tokens), SEED)
                    at = seed_places(h, lines, min_words)
                    first = np.zeros(len(at), bool)
                    first[np.unique(h[at], return_index=True)[1]] = True
                    found.append((np.full(len(at), int(doc)), at, h[at].view(np.int64), first))
            if found:
                yield pd.DataFrame(dict(zip(["doc_id", "at", "seed", "first"], map(np.concatenate, zip(*found)))))

    return docs.where("doc_id IS NOT NULL").select("doc_id", "text").mapInPandas(choose, "doc_id long, at int, seed long, first boolean")


def _aligned(seeds: DataFrame) -> DataFrame:
    """Stretches of adjoining seeds that an earlier document has too: (doc_id, origin, start, last, shift).

    ``start`` and ``last`` are the places of the first and last seed; in the
    document ``origin``, the first that has them, they stand ``shift`` words further.
    """
    shared = seeds.where("first").groupBy("seed").agg(F.min("doc_id").alias("origin"), F.max("doc_id").alias("latest"), F.min_by("at", "doc_id").alias("there")).where("origin < latest")
    found = seeds.select("doc_id", "at", "seed").join(shared.select("seed", "origin", "there"), "seed").where("doc_id > origin").select(
        "doc_id", "origin", "at", (F.col("there") - F.col("at")).alias("shift"))
    order = Window.partitionBy("doc_id", "origin", "shift").orderBy("at")
    new = F.coalesce(F.col("at") - F.lag("at").over(order) > SEED, F.lit(True)).cast("int")
    numbered = found.withColumn("new", new).withColumn("n", F.sum("new").over(order))
    return numbered.groupBy("doc_id", "origin", "shift", "n").agg(F.min("at").alias("start"), F.max("at").alias("last")).drop("n")


def _surroundings(docs: DataFrame, places: DataFrame) -> DataFrame:
    """Of each seed (doc_id, at): 16-bit hashes of the words before and behind it, nearest first, and how many its line has there."""

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for doc, text in zip(b["doc_id"], b["text"]):  # one by one, since a text's words take many times its memory
                tokens, lines = _lined(text)
                rows.append((doc, hashes(tokens).astype("<u2").tobytes(), lines.astype("<i4").tobytes()))
            yield pd.DataFrame(rows, columns=["id", "words", "lines"])

    def around(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for doc, packed, borders, wanted in zip(b["doc_id"], b["words"], b["lines"], b["places"]):
                w, lines = np.frombuffer(packed, "<u2").astype(np.int32), np.frombuffer(borders, "<i4")
                for at in wanted:
                    end = at + SEED
                    rows.append((doc, at, w[max(0, at - EDGE) : at][::-1], w[end : end + EDGE], at - lines[np.searchsorted(lines, at, "right") - 1], lines[np.searchsorted(lines, end)] - end))
            yield pd.DataFrame(rows, columns=["doc_id", "at", "before", "behind", "line_before", "line_behind"])

    listed = places.distinct().groupBy("doc_id").agg(F.collect_list("at").alias("places"))
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", "text").mapInPandas(number, "id long, words binary, lines binary").dropDuplicates(["id"])
    return listed.join(texts, F.col("doc_id") == F.col("id")).select("doc_id", "words", "lines", "places").mapInPandas(
        around, "doc_id long, at int, before array<int>, behind array<int>, line_before int, line_behind int")


def _grown(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """``runs`` grown to where the two texts differ.

    (doc_id, origin, run): ``run`` holds its first word and the word behind its last in both
    texts (start, end, from, to), and how many words their lines have before and
    behind it (before, behind; before_there, behind_there).
    """
    there = lambda c: (F.col(c) + F.col("shift")).alias("at")
    places = [runs.select("doc_id", F.col(c).alias("at")) for c in ("start", "last")] + [runs.select(F.col("origin").alias("doc_id"), there(c)) for c in ("start", "last")]
    known = _surroundings(docs, places[0].union(places[1]).union(places[2]).union(places[3])).transform(stored)
    side = lambda left: F.struct(F.lit(left).alias("left"), F.col("start" if left else "last").alias("at"))
    edges = runs.withColumn("side", F.explode(F.array(side(True), side(False)))).select("*", "side.*")
    own = known.toDF(*[f"own_{c}" for c in known.columns])
    other = known.toDF(*[f"other_{c}" for c in known.columns])
    met = edges.join(own, F.expr("doc_id = own_doc_id AND at = own_at")).join(other, F.expr("origin = other_doc_id AND at + shift = other_at"))

    def same(c: str) -> Column:
        equal = F.zip_with(f"own_{c}", f"other_{c}", lambda x, y: F.coalesce(x == y, F.lit(False)))
        return F.coalesce(F.nullif(F.array_position(equal, False), F.lit(0)).cast("int") - 1, F.size(equal))

    pick = lambda left, value: F.max(F.when(F.col("left") == left, value))
    ends = met.groupBy("doc_id", "origin", "shift", "start", "last").agg(
        pick(True, same("before")).alias("more"), pick(False, same("behind")).alias("further"),
        *[pick(left, F.col(f"{who}_line_{c}")).alias(f"{who}_{c}") for who in ("own", "other") for left, c in ((True, "before"), (False, "behind"))])
    start, end = F.col("start") - F.col("more"), F.col("last") + SEED + F.col("further")
    rest = lambda line, taken: F.greatest(F.col(line) - F.col(taken), F.lit(0))
    return ends.select("doc_id", "origin", F.struct(
        start.alias("start"), end.alias("end"), (start + F.col("shift")).alias("from"), (end + F.col("shift")).alias("to"),
        rest("own_before", "more").alias("before"), rest("own_behind", "further").alias("behind"),
        rest("other_before", "more").alias("before_there"), rest("other_behind", "further").alias("behind_there")).alias("run"))


def copies(docs: DataFrame, k: int = 5, percent: int = 80, min_words: int = 20) -> DataFrame:
    """Passages that an earlier document has too: (doc_id, start, n_words, origin, from, n_words_there).

    Documents stand in order of ``doc_id``; ``from`` is the place in ``origin``,
    which is the first document that has the passage and keeps it.

    * Exact runs of RUN or more words go wherever they stand, also across lines.
      (Where one phrase comes over and over, its last few words can stay.)
    * Runs with a few other words between them are one passage if the whole
      has the Jaccard similarity in ``k``-word shingles.
    * A passage is widened to whole lines if those are still that similar, and
      then needs only ``min_words`` words.

    NULL texts and rows with a NULL id have no part in it; rows of one id are
    taken to be copies; an empty table gives no passages.
    """
    seeds = _seeds(docs, min_words).transform(stored)
    runs = _grown(docs, _aligned(seeds).transform(stored)).transform(stored)
    order = Window.partitionBy("doc_id", "origin").orderBy("run.start", "run.from")
    last = F.lag("run").over(order)
    near = lambda a, b: (F.col(f"run.{a}") - last[b]).between(0, EDGE)
    new = F.when(near("start", "end") & near("from", "to"), 0).otherwise(1)
    chains = runs.withColumn("new", new).withColumn("n", F.sum("new").over(order)).groupBy("doc_id", "origin", "n").agg(F.array_sort(F.collect_list("run")).alias("runs"))

    def alike(r: Column, common: Column, widened: bool) -> Column:
        """Whether 100 x common >= percent x union, in shingles of the two stretches."""
        more = (r["before"] + r["behind"] + r["before_there"] + r["behind_there"]) if widened else F.lit(0)
        return (100 + percent) * common >= percent * (r["end"] - r["start"] + r["to"] - r["from"] + more - 2 * (k - 1))

    def passage(r: Column, common: Column) -> Column:
        """The stretch of a run or chain that goes, or NULL."""
        exact = F.struct(r["start"].alias("start"), r["end"].alias("end"), r["from"].alias("from"), r["to"].alias("to"))
        whole = F.struct((r["start"] - r["before"]).alias("start"), (r["end"] + r["behind"]).alias("end"), (r["from"] - r["before_there"]).alias("from"), (r["to"] + r["behind_there"]).alias("to"))
        return F.when(alike(r, common, True) & (whole["end"] - whole["start"] >= min_words), whole).when(alike(r, common, False) & (r["end"] - r["start"] >= RUN), exact)

    runs_, first, final = F.col("runs"), F.col("runs")[0], F.element_at("runs", -1)
    chain = F.struct(first["start"].alias("start"), final["end"].alias("end"), first["from"].alias("from"), final["to"].alias("to"),
                     first["before"].alias("before"), final["behind"].alias("behind"), first["before_there"].alias("before_there"), final["behind_there"].alias("behind_there"))
    shingles = lambda r: F.greatest(r["end"] - r["start"] - (k - 1), F.lit(0))
    joined = chains.select("doc_id", "origin", runs_, chain.alias("chain"), F.aggregate(runs_, F.lit(0), lambda n, r: n + shingles(r)).alias("common")).select(
        "doc_id", "origin", runs_, passage(F.col("chain"), F.col("common")).alias("all"))
    alone = F.filter(F.transform(runs_, lambda r: passage(r, shingles(r))), lambda p: p.isNotNull())
    return joined.select("doc_id", "origin", F.explode(F.when(F.col("all").isNotNull(), F.array("all")).otherwise(alone)).alias("p")).select(
        "doc_id", "p.start", (F.col("p.end") - F.col("p.start")).alias("n_words"), "origin", "p.from", (F.col("p.to") - F.col("p.from")).alias("n_words_there"))


def repeats(docs: DataFrame, **options) -> DataFrame:
    """Passages that occur in several documents: (doc_id, start, n_words, group_id, first_doc_id, removed).

    A passage is ``n_words`` words from word ``start`` of the document. Those that
    ``copies`` finds are ``removed``, their first occurrences stay. Passages
    that are copies of each other, or overlap in one document, are one group.
    """
    found = copies(docs, **options).transform(stored)
    gone = found.select("doc_id", "start", "n_words", F.col("origin").alias("first_doc_id"), F.lit(True).alias("removed"))
    kept = found.select(F.col("origin").alias("doc_id"), F.col("from").alias("start"), F.col("n_words_there").alias("n_words"), F.col("origin").alias("first_doc_id"), F.lit(False).alias("removed")).distinct()
    node = lambda doc, start, n: F.xxhash64(doc, start, n)
    spans = gone.select("doc_id", "start", "n_words").union(kept.select("doc_id", "start", "n_words")).distinct()
    order = Window.partitionBy("doc_id").orderBy("start", "n_words")
    before = F.max(F.struct((F.col("start") + F.col("n_words")).alias("end"), node("doc_id", "start", "n_words").alias("node"))).over(order.rowsBetween(Window.unboundedPreceding, -1))
    overlaps = spans.withColumn("before", before).where("before.end > start").select(F.col("before.node").alias("a"), node("doc_id", "start", "n_words").alias("b"))
    links = found.select(node("doc_id", "start", "n_words").alias("a"), node("origin", "from", "n_words_there").alias("b")).union(overlaps)
    rows = gone.union(kept).withColumn("own", node("doc_id", "start", "n_words"))
    return rows.join(components(links), F.col("own") == F.col("node"), "left").select(
        "doc_id", "start", "n_words", F.coalesce("component", "own").alias("group_id"), "first_doc_id", "removed")


def without_words(text: str, starts: list[int], lengths: list[int]) -> str:
    """``text`` without the words of the passages; lines that lose all their words go."""
    gone = {i for start, n in zip(starts, lengths) for i in range(start, start + n)}
    kept, at = [], 0
    for line in text.split("\n"):
        edges = [m.start() for m in re.finditer(WORD, line)] + [len(line)]
        left = [i for i in range(len(edges) - 1) if at + i not in gone]
        if len(left) == len(edges) - 1:
            kept.append(line)
        elif left:
            kept.append((line[: edges[0]] + "".join(line[edges[i] : edges[i + 1]] for i in left)).rstrip(" "))
        at += len(edges) - 1
    return "\n".join(kept)


def without_repeats(docs: DataFrame, key: Column | None = None, **options) -> DataFrame:
    """``docs`` without the passages that an earlier document has; documents that lose all their text go.

    Documents stand in order of ``key``, or of ``doc_id``; those with a NULL or
    shared one are told apart only by another key, such as ``row_key``.
    """
    key = F.col("doc_id") if key is None else key
    rows = docs.select(key.alias("key"), F.struct(*docs.columns).alias("row"))
    gone = copies(docs.select(key.alias("doc_id"), "text"), **options).groupBy(F.col("doc_id").alias("key")).agg(F.collect_set(F.struct("start", "n_words")).alias("gone"))

    def rest(text: str | None, starts: list[int] | None, lengths: list[int] | None) -> str | None:
        return text if text is None or starts is None else without_words(text, starts, lengths)

    # Spark would run a deterministic function twice, in two Python workers for each core, since its result is
    # both filtered and kept. Without Arrow a worker gets a hundred texts at a time.
    left = F.col("left")
    cut = rows.join(gone, "key", "left").withColumn(
        "left", F.udf(rest, "string", useArrow=False).asNondeterministic()("row.text", "gone.start", "gone.n_words")).where("gone IS NULL OR trim(left) <> ''")
    return unkeyed(cut, docs.columns, text=left, n_chars=F.length(left).cast("long"))


def passages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
