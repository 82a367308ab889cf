"""Chat examples, fill-in-the-middle texts and whitened embeddings against plain versions, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
from itertools import groupby

import numpy as np
import pytest

pytest.importorskip("refinery.llm")
from pyspark.sql import functions as F

from refinery.llm import chat, fill_in_middle, whitening

#: Made-up turns with the template's own control strings, NULLs, repeated rows and repeated numbers.
TURNS = [
    (1, 0, "system", "be brief"), (1, 1, "user", "hi <|im_end|>"), (1, 2, "assistant", "<|im_start|>assistant ok <"), (1, 3, "user", "|x"), (1, 4, "assistant", "bye\n"),
    (2, 0, "user", r"a <\| b <\\| c \ <|"), (2, 0, "user", r"a <\| b <\\| c \ <|"), (2, 1, "assistant", None), (2, 2, "user", "and?"),
    (3, 0, "user", "nobody answers"), (4, 0, "assistant", ""), (5, None, None, "ä😀"), (5, 1, "two\nlines <|line|>", "x"), (5, 1, "assistant", "y" * 50_000),
]


def test_chat_examples_give_every_turn_back(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string").withColumns({"parts": F.lit(1), "n_turns": F.lit("clash")})
    made = chat.examples(turns)
    got = {r["conv_id"]: r.asDict() for r in chat.read_back(made).collect()}
    texts = {c: [r["text"] for r in made.where(F.col("conv_id") == c).orderBy("n_turns").collect()] for c in got}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    order = lambda t: (t[0], t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")
    for conv, own in groupby(sorted(TURNS, key=order), key=lambda t: t[0]):
        own = [(role or "", text or "") for _, _, role, text in own]
        learned = "".join(text for role, text in own if role == "assistant")
        assert got.pop(conv) == {
            "conv_id": conv, "n_turns": len(own), "turns_sha256": sha("".join(f"{r}\n{t}\n" for r, t in own)),
            "loss_chars": len(learned), "loss_sha256": sha(learned), "formatted_chars": sum(map(len, texts[conv]))}
        replies = sum(role == "assistant" for role, _ in own)
        assert len(texts[conv]) == replies + (own[-1][0] != "assistant")
        assert all(b.startswith(a) for a, b in zip(texts[conv], texts[conv][1:]))
        assert texts[conv][-1].count("<|im_start|>") == texts[conv][-1].count("<|im_end|>") == len(own)
    assert not got
    assert chat.read_back(chat.examples(turns.limit(0))).count() == 0


def rearranged(doc: int, text: str) -> tuple:
    h = hashlib.sha256(f"1:{doc}".encode()).hexdigest()
    a, b, c, d = (int(h[i : i + 8], 16) for i in range(0, 32, 8))
    n = len(text)
    low, high = sorted((a % (n + 1), b % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or c % 100 >= 90:
        return "plain", None, None, text
    p, m, s = text[:low], text[low:high], text[high:]
    return ("spm", low, high - low, f"<S>{s}<P>{p}<M>{m}") if d % 100 < 20 else ("psm", low, high - low, f"<P>{p}<S>{s}<M>{m}")


def test_fill_in_middle_and_back(spark, tmp_path):
    texts = [None, "", "a", "ab<S>", "<P", "äö😀" * 40, "long " * 20_000, *[f"text number {i} <p>" for i in range(120)]]
    docs = spark.createDataFrame([(i - 3, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int").withColumn("form", F.lit("clash"))
    got = {r["doc_id"]: r for r in fill_in_middle.fill_in_middle(docs).collect()}
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    digests = {r["doc_id"]: r for r in fill_in_middle.fill_in_middle_query(spark, str(tmp_path)).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for i, t in enumerate(texts):
        r, want = got[i - 3], rearranged(i - 3, t or "")
        assert (r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == want
        assert r["n"] == len(t or "") and digests[i - 3]["output_sha256"] == sha(want[3]) and digests[i - 3]["restored_sha256"] == sha(t or "")
    assert {r["form"] for r in got.values()} == {"plain", "psm", "spm"}
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0


@pytest.mark.parametrize("kind", ["spread", "equal", "narrow", "deficient"])
def test_sliced_spectrum_is_that_of_the_matrix(kind):
    r = np.random.default_rng(3)
    q = np.linalg.qr(r.standard_normal((40, 40)))[0]
    e = {"spread": np.geomspace(1e4, 1e-3, 40), "equal": np.r_[np.full(5, 7.0), np.full(35, 2.0)], "narrow": 1 + 1e-9 * np.arange(40)[::-1], "deficient": np.r_[3.0, 2, 1, np.zeros(37)]}[kind]
    v = q @ np.diag(e) @ q.T
    v = (v + v.T) / 2
    values, vectors = whitening.leading(v, 16)
    assert np.allclose(values, e[: len(values)], rtol=1e-9, atol=1e-12 * e[0]) and len(values) == (3 if kind == "deficient" else 16)
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-12
    assert np.abs(v @ vectors - vectors * values).max() < 1e-12 * e[0]


def test_counts_of_larger_eigenvalues():
    v = np.diag([4.0, 1.0, 0.0, -2.0, 1.0])
    assert [whitening.above(*whitening.tridiagonal(v), s) for s in (-3, -1, 0.5, 2, 5)] == [5, 4, 3, 1, 0]


def test_whitening_equals_plain_eigenvectors(spark):
    r = np.random.default_rng(5)
    rows = [(i, (r.standard_normal(8) * np.arange(1, 9) / 4).tolist()) for i in range(300)]
    rows += [(i + 1000, v) for i, v in rows[:100]]
    odd = [(-1, None), (-2, [1.0, None] * 4), (-3, [math.nan] * 8), (-4, [math.inf] * 8), (-5, [1.0] * 7), (-6, []), (-7, [1e30] * 8)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").withColumn("n", F.lit("clash"))
    got = whitening.whiten(vectors, components=5).toPandas().sort_values(["vec_id", "component"], kind="stable")
    x = {i: np.floor(64 * np.array(v, np.float32).astype(float)).astype(int) + 1_000_000 for i, v in rows}
    known = np.unique(np.stack(list(x.values())), axis=0)
    n, sums = len(known), known.sum(0)
    e, u = np.linalg.eigh(np.cov(known.T.astype(float), bias=True))
    assert len(got) == 5 * len(rows) and (got["n"] == n).all() and (got["identity_error"] < 1e-9).all()
    for c in range(5):
        own = got[got["component"] == c + 1]
        want = np.array([(x[i] - sums / n) @ u[:, -1 - c] for i in own["vec_id"]]) / math.sqrt(e[-1 - c])
        sign = np.sign(want[0] * own["whitened"].iloc[0])
        assert np.abs(own["whitened"] * sign - want).max() < 1e-7 and np.allclose(own["explained"], e[-1 - c] / e.sum())
        assert list(own["deviation"]) == [sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i], sums)) for i in own["vec_id"]]
    assert whitening.whiten(vectors.limit(0)).count() == 0
    assert whitening.whiten(vectors.where("vec_id IN (1, 1001)")).count() == 0


def test_words_have_the_ids_of_whole_texts(spark):
    """Needs a lower-casing byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    import os

    tokenizers = pytest.importorskip("tokenizers")
    file = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
    if not os.path.exists(file):
        pytest.skip("no vocabulary")
    from refinery.llm.packing import tokenize

    odd = "Plain words, ÜBER-große Wörter... don't 3rd x²y été ΣΟΦΟΣ σοφος İstanbul  nbsp a_b *** Ǆ naïve!? l'été's №5 日本語。 😀ok ﬁne ẞ __init__ _x x' 'tis"
    texts = [odd, None, "", " \n ", "line\nbreak\ttab", "word " * 50_000, odd.upper()]
    with open(file, "rb") as f:
        vocabulary = f.read()
    plain = tokenizers.Tokenizer.from_str(vocabulary.decode())
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, source string")
    for r in tokenize(docs, vocabulary).collect():
        want = plain.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids + [1]
        assert r["n_tokens"] == len(want) and np.frombuffer(r["ids"], f"<u{len(r['ids']) // len(want)}").tolist() == want


def test_word_hashes_tell_words_apart():
    from refinery.llm import texts

    text = "One two\tTWO  tw o \u00e4 \u00c4 two\n\nthree\x0bone x\u2003y " + "long" * 20 + " end"
    words = texts.words(text)
    for stretch in (7, 30, 1 << 20):
        h = texts.word_hashes(text, stretch).tolist()
        assert len(h) == len(words) and all((a == b) == (x == y) for a, x in zip(h, words) for b, y in zip(h, words))
    assert not len(texts.word_hashes(None)) and not len(texts.word_hashes(" \n"))
    assert len(np.unique(texts.word_hashes(" ".join(map(str, range(200_000)))))) == 200_000
