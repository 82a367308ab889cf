"""Order MinHash fingerprints, in DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_POS = 24  # low bits of a packed number that hold a position


def _let(value: Column, body) -> Column:
    """``body(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def fingerprint(text: Column, k: int = 2, bins: int = 64, tuple_size: int = 2) -> Column:
    """Signature of a text that follows its edit distance, as ``bins`` (a power of two) blank-separated fields.

    The k-mers are runs of ``k`` words, each numbered by its occurrence in the
    text. Their hashes lie on a circle; from each of ``bins`` points on it the next
    ``tuple_size`` k-mers are taken, put back in text order and hashed together. So
    short texts fill all fields as well, with tuples that tell their order. Equal texts
    have equal fingerprints; a text without words, or NULL, has only ``-``; one
    of fewer than ``k`` words has one k-mer. Beyond 2**24 words positions start anew.
    """
    low = F.lit((1 << _POS) - 1)

    def kmers(w: Column) -> Column:
        last = F.greatest(F.size(w) - k, F.lit(0))
        each = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(w, i + j) for j in range(k)]))
        return F.when(F.size(w) > 0, each).otherwise(F.array().cast("array<bigint>"))

    def pack(value: Column, position: Column) -> Column:
        return value.bitwiseAND(F.lit(-(1 << _POS))).bitwiseOR(position.cast("bigint").bitwiseAND(low))

    def numbered(s: Column) -> Column:
        """Each k-mer hashed with its occurrence number; ``s`` has equal k-mers side by side."""
        same = lambda a, b: F.shiftright(a, _POS) == F.shiftright(b, _POS)

        def one(x: Column, i: Column) -> Column:
            back = lambda at, step: F.when((at >= step) & same(F.get(s, (at - step).cast("int")), x), at - step).otherwise(at)
            first = F.aggregate(F.array(*[F.lit(1 << b) for b in range(_POS - 1, -1, -1)]), i, back)
            repeat = F.when((i > 0) & same(F.get(s, i - 1), x), i - first).otherwise(F.lit(0))
            return pack(F.xxhash64(F.shiftright(x, _POS), repeat), x.bitwiseAND(low))

        return F.sort_array(F.transform(s, one))

    def signature(kmer: Column, v: Column) -> Column:
        point = lambda x: F.shiftright(x, 64 - (bins - 1).bit_length()).cast("int") + bins // 2  # rises with x
        starts = F.filter(F.transform(v, lambda x, i: F.when((i == 0) | (point(F.get(v, i - 1)) != point(x)), i)), lambda i: i.isNotNull())

        def field(i: Column, circle: Column) -> Column:
            places = F.array_sort(F.transform(F.slice(circle, i + 1, F.least(F.lit(tuple_size), F.size(v))), lambda x: x.bitwiseAND(low).cast("int")))
            return F.struct(point(F.get(v, i)).alias("at"), F.substring(F.hex(F.xxhash64(F.transform(places, lambda p: F.get(kmer, p)))), -8, 8).alias("h"))

        def spread(f: Column) -> Column:
            """Each field at its own point and at those before it that have none."""
            each = F.transform(f, lambda x, j: F.array_repeat(x["h"], x["at"] - F.when(j == 0, -1).otherwise(F.get(f, j - 1)["at"])))
            return F.concat(F.flatten(each), F.array_repeat(F.get(f, F.lit(0))["h"], bins - 1 - F.element_at(f, -1)["at"]))

        fields = _let(F.concat(v, F.slice(v, 1, max(tuple_size - 1, 1))), lambda circle: F.transform(starts, lambda i: field(i, circle)))
        return F.when(F.size(v) == 0, " ".join("-" * bins)).otherwise(F.array_join(_let(fields, spread), " "))

    tokens = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return _let(tokens, lambda w: _let(kmers(w), lambda h: _let(
        F.sort_array(F.transform(h, lambda x, i: pack(x, i))), lambda s: _let(numbered(s), lambda v: signature(h, v)))))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal fields among those that either fingerprint fills; 1 for two empty texts."""
    pairs = F.arrays_zip(F.split(a, " ").alias("x"), F.split(b, " ").alias("y"))
    filled = F.filter(pairs, lambda p: (p["x"] != "-") | (p["y"] != "-"))
    return F.when(a == b, 1.0).otherwise(F.size(F.filter(filled, lambda p: p["x"] == p["y"])) / F.greatest(F.size(filled), F.lit(1)))


def add_fingerprints(docs: DataFrame, **columns: str) -> DataFrame:
    """``docs`` with a fingerprint column for each name=text_column."""
    return docs.withColumns({name: fingerprint(F.col(source)) for name, source in columns.items()})
