"""License statements in documents: exact phrases, and templates by token containment."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: Statements that publishers put below their texts, by the label they give.
TEMPLATES = {
    "apache-2.0": "licensed under the apache license version 2 0",
    "gpl-3.0": "licensed under the gnu general public license version 3",
    "mit-release": "released under the mit license",
    "cc-by-nc-4.0": "licensed under cc by nc 4 0",
    "cc-by-sa-4.0": "licensed under cc by sa 4 0",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted",
    "mit-notice": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mpl-2.0": "subject to the terms of the mozilla public license v 2 0",
}


def tokens(text: str | None) -> list[str]:
    return _WORDS.findall((text or "").encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass"))


def fullest(text: list[str], wanted: set[str], span: int) -> int:
    """The most distinct ``wanted`` tokens that stand within ``span`` neighbouring words."""
    last: dict[str, int] = {}
    most = 0
    for i, w in enumerate(text):
        if w in wanted:
            last[w] = i
            most = max(most, sum(i - at < span for at in last.values()))
    return most


def scan(docs: DataFrame, templates: dict[str, str] = TEMPLATES, percent: int = 85) -> DataFrame:
    """Per document its words, places of the base phrases, and license labels.

    A block of text meets a template if it holds ``percent`` of the template's
    distinct tokens. Blocks are single lines and, for statements wrapped over
    several lines, all runs of neighbouring words half again as long as the
    template. Tokens are ordered by their document frequency in ``docs``, rarest
    first, so a block is compared only if it has one of the few rare tokens that
    a match can't do without, is long enough, and has enough tokens left after
    that one. NULL texts have no words and no labels; ``score`` is the largest
    containment, 1 where a base phrase stands.
    """
    sets = {label: set(t.split()) for label, t in templates.items()}
    spans = {label: len(t.split()) * 3 // 2 for label, t in templates.items()}
    vocabulary = set().union(*sets.values())

    def seen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = pd.Series([t for x in b["text"] for t in vocabulary.intersection(tokens(x))], dtype=object).value_counts()
            yield pd.DataFrame({"token": found.index.astype(object), "n": found.to_numpy("int64")})

    counted = docs.select("text").mapInPandas(seen, "token string, n long").groupBy("token").agg(F.sum("n").alias("n"))
    often = {r["token"]: r["n"] for r in counted.collect()}  # at most the templates' tokens
    needed, first = {}, {}
    for label, s in sets.items():
        order = sorted(s, key=lambda t: (often.get(t, 0), t))
        needed[label] = -(-percent * len(s) // 100)
        for place, t in enumerate(order[: len(s) - needed[label] + 1]):
            first.setdefault(t, []).append((label, len(s) - place))
    rare = set(first)
    phrases = [(p.split(), label) for p, label in PHRASES.items()]

    def one(text: str | None) -> tuple:
        all_words = tokens(text)
        present = set(all_words)
        places, base, labels, score = [], set(), set(), 0.0
        for phrase, label in phrases:
            if present.issuperset(phrase):
                hits = [i for i, w in enumerate(all_words) if w == phrase[0] and all_words[i : i + len(phrase)] == phrase]
                places += hits
                base |= {label} if hits else set()
        if rare & present:
            for line in text.split("\n"):
                held = set(tokens(line))
                for t in rare & held:
                    for label, left in first[t]:
                        if len(held) >= needed[label] and left >= needed[label]:
                            overlap = len(sets[label] & held)
                            score = max(score, overlap / len(sets[label]))
                            labels |= {label} if overlap >= needed[label] else set()
            possible = {label for t in rare & present for label, left in first[t] if left >= needed[label]} - labels
            for label in possible:
                if len(sets[label] & present) >= needed[label]:
                    overlap = fullest(all_words, sets[label], spans[label])
                    score = max(score, overlap / len(sets[label]))
                    labels |= {label} if overlap >= needed[label] else set()
        joined = lambda s: ",".join(sorted(s))
        return len(all_words), len(places), min(places, default=None), max(places, default=None), joined(base), joined(base | labels), 1.0 if places else score

    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = pd.DataFrame([one(t) for t in b["text"]], columns=names).astype({"first_word": "Int64", "last_word": "Int64"})
            out.insert(0, "doc_id", b["doc_id"].to_numpy())
            yield out

    return docs.select("doc_id", "text").mapInPandas(
        label, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")


def licenses_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan(spark.read.parquet(f"{data_dir}/documents.parquet"))
