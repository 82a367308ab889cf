"""Packing tokenised documents into sequences with a controlled source mixture."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from threading import Timer
from unicodedata import is_normalized

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refinery.session import stored

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, source string"
_MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"  # ASCII characters that are neither letters, digits nor blanks


def _byte_letters() -> dict[int, str]:
    """The letters by which byte-level tokenizers name bytes: themselves if printable, else those from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(0x100 + i) for i, b in enumerate(hidden)}


class WordIds(dict):
    """The ids of words without blanks, as little-endian numbers of ``width`` bytes: 2 if all ids fit, else 4.

    Words of letters, maybe with marks behind them, go straight to the merges:
    the tokenizer only lower-cases them and cuts the marks off, so the many
    forms of a word are merged once. All others take the tokenizer's whole way.
    """

    def __init__(self, vocabulary: bytes):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(vocabulary.decode())
        self.merges, self.letters = self.tokenizer.model, _byte_letters()
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.idle: Timer | None = None

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self._plain(word) or self._whole(word)
        return ids

    def _whole(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, f"<u{self.width}").tobytes()

    def _plain(self, word: str) -> bytes | None:
        core = word.rstrip(_MARKS)
        if not core.isalpha() or not word.isascii() and ("\u03a3" in word or not is_normalized("NFC", word)):
            return None  # a capital sigma's lower case depends on its place
        marks, low = word[len(core) :], core.lower()
        if marks or low != word:
            return self[low] + self[marks] if marks else self[low]
        named = word if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
        return b"".join([t.id.to_bytes(self.width, "little") for t in self.merges.tokenize(named)])

    def busy(self) -> None:
        if self.idle:
            self.idle.cancel()

    def rest(self, seconds: float = 4.0) -> None:
        """Drops all words if no task comes in time, since a Python worker lives on for other work."""
        self.idle = Timer(seconds, self.clear)
        self.idle.daemon = True
        self.idle.start()


@lru_cache(maxsize=1)
def _words_of(vocabulary: bytes) -> WordIds:
    """Kept by a Python worker from task to task."""
    return WordIds(vocabulary)


def tokenize(docs: DataFrame, vocabulary: bytes, end_id: int = 1, remembered: int = 1_000_000) -> DataFrame:
    """(doc_id, source, n_tokens, ids): the ids of each whole text and ``end_id``, as little-endian numbers of one width.

    ``vocabulary`` is the content of a lower-casing tokenizer file whose tokens
    span neither blanks nor the border of letters and marks, so the ids of a
    text are those of its blank-separated words; each worker remembers about
    ``remembered`` words until it has been idle for some seconds. NULL texts have only ``end_id``.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = _words_of(vocabulary)
        known.busy()
        end = end_id.to_bytes(known.width, "little")
        for b in batches:
            ids = []
            for text in b["text"]:  # one by one, since a text's words take several times its memory
                words = (text or "").replace("\n", " ").split(" ")
                if len(known) > remembered:
                    known.clear()
                ids.append(b"".join(map(known.__getitem__, words)) + end)
            yield pd.DataFrame({"doc_id": b["doc_id"], "source": b["source"], "n_tokens": [len(i) // known.width for i in ids], "ids": ids})
        known.rest()

    return docs.select("doc_id", F.col("source").cast("string"), "text").mapInPandas(encode, "doc_id long, source string, n_tokens long, ids binary")


def serve(queues: list[list[int]], shares: np.ndarray, deficits: np.ndarray, window: int) -> list[tuple[int, int, int, int]]:
    """Deficit round-robin: (source, document, start, length) in the order served.

    Each round fills one window: a source may spend what it has saved plus its
    share of the window, cutting the document at the border. What empty queues
    leave goes to the others in later rounds.
    """
    at = [[0, 0] for _ in queues]
    left = np.array([sum(q) for q in queues], float)
    saved = deficits.astype(float).copy()
    out = []
    while left.sum() > 0:
        open_ = left > 0
        saved += np.where(open_, shares, 0) / max(shares[open_].sum(), 1e-12) * window
        for s in np.flatnonzero(open_):
            spend = int(min(saved[s], left[s]))
            saved[s] -= max(spend, 0)
            while spend > 0:
                doc, start = at[s]
                n = min(spend, queues[s][doc] - start)
                out.append((int(s), doc, start, n))
                spend -= n
                left[s] -= n
                at[s] = [doc + 1, 0] if start + n == queues[s][doc] else [doc, start + n]
    return out


def pack(tokens: DataFrame, length: int = 2048, window: int = 64, part_tokens: int = 4_000_000) -> DataFrame:
    """Pieces of all documents, packed into sequences of ``length`` tokens.

    Documents are dealt by hash to parts of about ``part_tokens``; in each,
    every window of ``window`` sequences gets the sources in their shares of
    the whole corpus. A part starts with the deficits that all parts before it
    leave together, which follow from the parts' totals. Only a part's last sequence can
    be short. Repeated rows are packed each; NULL sources form one queue; an
    empty table gives no pieces.
    """
    total = tokens.agg(F.sum("n_tokens")).first()[0] or 0
    parts = max(1, round(total / part_tokens))
    dealt = tokens.withColumn("part", F.pmod(F.xxhash64("doc_id", F.crc32("ids")), F.lit(parts)))
    sums = dealt.groupBy("part", "source").agg(F.sum("n_tokens").alias("n"))
    share = sums.groupBy(F.col("source").alias("owner")).agg((F.sum("n") / F.lit(float(max(total, 1)))).alias("portion"))
    # Every part has a row for every source, also where one of them is empty.
    grid = tokens.sparkSession.range(parts).withColumnRenamed("id", "slot").crossJoin(share).join(sums, F.expr("slot = part AND owner <=> source"), "left")
    over = F.col("portion") * F.coalesce(F.sum("n").over(Window.partitionBy("slot")), F.lit(0)) - F.coalesce("n", F.lit(0))
    before = Window.partitionBy("owner").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    owed = grid.select("slot", "owner", "portion", over.alias("over")).select(
        "slot", "owner", "portion", F.coalesce(F.sum("over").over(before), F.lit(0.0)).alias("deficit"))

    def fill(key: tuple, docs: pd.DataFrame, debts: pd.DataFrame) -> pd.DataFrame:
        if docs.empty:
            return pd.DataFrame(columns=[c.split()[0] for c in PIECES.split(", ")])
        name = lambda s: "\0" if s is None or s != s else s
        docs = docs.assign(queue=docs["source"].map(name)).sort_values(["queue", "doc_id"], kind="stable")
        debts = debts.assign(queue=debts["owner"].map(name)).set_index("queue")
        groups = [(q, g) for q, g in docs.groupby("queue", sort=True)]
        share_of = np.array([debts["portion"].get(q, 0.0) for q, _ in groups])
        debt_of = np.array([debts["deficit"].get(q, 0.0) for q, _ in groups])
        ids = [[np.frombuffer(x, f"<u{len(x) // n}") for x, n in zip(g["ids"], g["n_tokens"])] for _, g in groups]
        rows, line = [], 0
        for s, d, start, n in serve([[len(x) for x in q] for q in ids], share_of, debt_of, window * length):
            doc = groups[s][1]["doc_id"].iat[d], groups[s][1]["source"].iat[d]
            while n:
                take = min(n, length - line % length)
                rows.append((doc[0], start, take, zlib.crc32(ids[s][d][start : start + take].astype("<u4").tobytes()), len(ids[s][d]), key[0] * (1 << 32) + line // length, line % length, doc[1]))
                start, n, line = start + take, n - take, line + take
        return pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")])

    return dealt.groupBy("part").cogroup(owed.groupBy("slot")).applyInPandas(fill, PIECES)


def pack_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Tokenise and pack; the ids are kept in the shared checkpoint folder between the two."""
    with open(tokenizer_file, "rb") as f:
        return pack(tokenize(docs, f.read()).transform(stored))


def packing_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
