"""Small text helpers shared by the corpus operators (they run inside Spark tasks)."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words are runs of anything but ASCII white space, as bytes.split() cuts them.
WORD = r"[^\x20\x09-\x0D]+"


def keyed(docs: DataFrame) -> DataFrame:
    """(key, row): each row whole, with a hash of all its columns, for tables whose ids may be NULL or shared. Equal rows share a key."""
    return docs.select(row_key(docs).alias("key"), F.struct(*docs.columns).alias("row"))


def row_key(docs: DataFrame) -> Column:
    return F.xxhash64(*[F.struct(F.col(c).isNull(), c) for c in docs.columns])  # a hash alone skips NULLs


def unkeyed(rows: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    """The rows of ``keyed`` in their own columns, some of them changed."""
    return rows.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in columns])


def portions(batches: Iterator[pd.DataFrame], rows: int = 500) -> Iterator[pd.DataFrame]:
    """The rows of Arrow batches, few at a time: what is made of a text takes several times its memory."""
    for b in batches:
        for i in range(0, len(b), rows):
            yield b.iloc[i : i + rows]


def words(text: str | None, lower: bool = True) -> list[bytes]:
    """Words of a text as UTF-8; ``lower`` folds A-Z only. NULL has none."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    return (raw.lower() if lower else raw).split()


def hashes(tokens: list[bytes]) -> np.ndarray:
    digest = xxhash.xxh3_64_intdigest
    return np.fromiter(map(digest, tokens), dtype=np.uint64, count=len(tokens))


def shingles(tokens: list[bytes], k: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the k-word shingles; shorter texts form one shingle."""
    if not tokens:
        return np.empty(0, np.uint64)
    return np.unique(windows(hashes(tokens), min(k, len(tokens))))


def windows(h: np.ndarray, k: int) -> np.ndarray:
    """One hash for each run of k neighbouring hashes."""
    n = len(h) - k + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = h[:n] + np.uint64(k)
    for i in range(1, k):
        out = out * np.uint64(0x9E3779B97F4A7C15) + h[i : i + n]
    return mix(out)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit scrambler."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_BASE = 0x9E3779B97F4A7C15
_BLANK = np.isin(np.arange(256), [*b" \t\n\v\f\r"])
_CODE = np.arange(1, 257, dtype=np.uint64)  # of each byte, with A-Z as a-z
_CODE[65:91] += np.uint64(32)


@lru_cache(maxsize=24)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, for 2**bits places."""
    rising = lambda b: np.cumprod(np.r_[np.uint64(1), np.full(2**bits - 1, b, np.uint64)], dtype=np.uint64)
    return rising(_BASE), rising(pow(_BASE, -1, 2**64))


def word_hashes(text: str | None, stretch: int = 1 << 20) -> np.ndarray:
    """Hashes of the lower-cased words of a text, in order; as ``hashes(words(text))`` but for all words at once.

    A word's hash is a polynomial in its bytes, which running sums over the
    text give. Long texts are taken in stretches that end at a blank.
    """
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    found = [np.empty(0, np.uint64)]
    while len(raw):
        part = raw[:stretch]
        if len(part) < len(raw):
            blanks = np.flatnonzero(_BLANK[part])
            part = part[: blanks[-1] + 1] if len(blanks) else raw  # one word longer than a stretch
        blank = np.ones(len(part) + 2, bool)
        blank[1:-1] = _BLANK[part]
        edges = np.flatnonzero(blank[1:] != blank[:-1])
        start, end = edges[::2], edges[1::2]
        power, inverse = _powers(max(1, (len(part) - 1).bit_length()))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_CODE[part] * power[: len(part)], out=sums[1:])
        if len(start):
            found.append(mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64)))
        raw = raw[len(part) :]
    return np.concatenate(found)


def shingle_set(text: str | None, k: int) -> np.ndarray:
    """Sorted distinct hashes of a text's k-word shingles; a shorter text forms one shingle, one without words none."""
    h = word_hashes(text)
    if not len(h):
        return h
    s = np.sort(windows(h, min(k, len(h))))  # np.unique takes several times as long
    first = np.ones(len(s), bool)
    np.not_equal(s[1:], s[:-1], out=first[1:])
    return s[first]
