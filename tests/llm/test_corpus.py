"""Corpus operators against brute-force versions on small invented rows."""

from __future__ import annotations

import math
import random
import zlib

import numpy as np
import pandas as pd
import pytest

pytest.importorskip("refinery.llm")
from pyspark.sql import functions as F

import corpus_pipeline
from refinery.llm import components, fingerprints, host_rules, language, licenses, main_text, mixing, near_join, packing, passages, perplexity

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def invented(n: int = 60) -> list[tuple]:
    """Made-up texts with exact and near copies, NULLs, blanks and one very long text."""
    r = random.Random(4)
    vocabulary = ["w" + str(i) for i in range(400)]
    texts = [" ".join(r.choices(vocabulary, k=r.choice([2, 30, 90, 200]))) for _ in range(n)]
    for i in range(0, n // 2):
        w = texts[i].split()
        for _ in range(r.choice([0, 1, 2, 4])):
            w[r.randrange(len(w))] = "changed"
        texts.append(" ".join(w).upper() if i % 3 else " ".join(w))
    texts += [None, "", " \n ", "one", "One", "x " * 30_000]
    return [(i, t, "en", None if i % 11 == 0 else f"s{i % 3}", 0) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(invented(), COLUMNS).withColumn("id", F.lit(1)).withColumn("n", F.lit("clash"))


def exact_groups(rows, k, percent):
    sets = {}
    for i, t, *_ in rows:
        w = "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "").split()
        sets[i] = {tuple(w[j : j + k]) for j in range(len(w) - k + 1)} or ({tuple(w)} if w else set())
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {i: (len(sets[i]), root(i)) for i in sets}


def test_near_join_equals_brute_force(docs):
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_join.group(docs).collect()}
    assert got == exact_groups(invented(), 4, 85)


def test_near_join_of_many_edits_of_one_text_compares_few_pairs(spark, monkeypatch):
    r = random.Random(5)
    base = ["w" + str(i) for i in range(150)]
    rows = []
    for i in range(300):  # made-up edits, most of them too many for a link with another text
        text = list(base)
        for j in r.sample(range(150), r.choice([0, 1, 2, 3, 4, 5, 6, 7])):
            text[j] = f"edit{i}x{j}"
        rows.append((i, " ".join(text), "en", "s", 0))
    compared = []
    verified = near_join.verified
    monkeypatch.setattr(near_join, "verified", lambda docs, pairs, k, percent: compared.append(pairs.count()) or verified(docs, pairs, k, percent))
    got = {x["doc_id"]: (x["n_shingles"], x["component_id"]) for x in near_join.group(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert got == exact_groups(rows, 4, 85)
    assert sum(compared) < 4 * len(rows)


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 60).select((F.col("id") - 1).alias("a"), F.col("id").alias("b"))
    got = {r["node"]: r["component"] for r in components.components(links).collect()}
    assert got == dict.fromkeys(range(1, 60), 0) or got == dict.fromkeys(range(60), 0)


def test_packing_is_a_round_trip(spark, docs):
    ids = {i: [7 + i % 5] * (i * 37 % 900) + [1] for i in range(60)}
    tokens = spark.createDataFrame(
        [(i, None if i % 7 == 0 else f"s{i % 3}", len(v), b"".join(x.to_bytes(4, "little") for x in v)) for i, v in ids.items()],
        "doc_id long, source string, n_tokens long, ids binary")
    rows = packing.pack(tokens, length=256, window=4, part_tokens=9000).collect()
    for i, v in ids.items():
        pieces = sorted((r["start"], r["length"], r["ids_crc32"]) for r in rows if r["doc_id"] == i)
        at = 0
        for start, n, crc in pieces:
            assert start == at and crc == zlib.crc32(b"".join(x.to_bytes(4, "little") for x in v[at : at + n]))
            at += n
        assert at == len(v)
    for s in {r["sequence_id"] for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r["sequence_id"] == s), key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 256


@pytest.mark.parametrize("copies,size", [(1, 9000), (30, 300)], ids=["one long document", "one row repeated"])
def test_packing_fills_one_part_beside_empty_ones(spark, copies, size):
    tokens = spark.createDataFrame([(5, None, size, b"\7\0\0\0" * size)] * copies, "doc_id long, source string, n_tokens long, ids binary")
    rows = packing.pack(tokens, length=256, window=4, part_tokens=3000).collect()
    assert sum(r["length"] for r in rows) == copies * size and {r["doc_tokens"] for r in rows} == {size}


def test_packing_carries_what_all_parts_before_left(spark):
    seen = spark.createDataFrame([(i, f"s{i % 2}", 100 + i, b"\7\0\0\0" * (100 + i)) for i in range(60)], "doc_id long, source string, n_tokens long, ids binary")
    rows = packing.pack(seen, length=10, window=1, part_tokens=700).collect()
    part = lambda r: r["sequence_id"] >> 32
    n = {(p, s): sum(r["length"] for r in rows if part(r) == p and r["source"] == s) for p in set(map(part, rows)) for s in ("s0", "s1")}
    share = sum(v for (_, s), v in n.items() if s == "s0") / sum(n.values())
    for p in sorted(set(map(part, rows))):
        owed = sum(share * (n[q, "s0"] + n[q, "s1"]) - n[q, "s0"] for q in set(map(part, rows)) if q < p)
        first = [r for r in rows if part(r) == p]
        lead = next(i for i, r in enumerate(first) if r["source"] != first[0]["source"]) if n[p, "s0"] and n[p, "s1"] else None
        if lead is not None and abs(owed) > 20:  # who is owed more than two windows is served alone at first
            assert (first[0]["source"] == "s0") == (owed > 0) and sum(r["length"] for r in first[:lead]) >= min(abs(owed), n[p, first[0]["source"]]) - 10


def test_mixing_fills_to_the_cap(docs):
    rows = mixing.mix(docs).collect()
    assert len(rows) == len(invented())
    size = {r["source"]: r["source_size"] for r in rows}
    target = {r["source"]: r["target"] for r in rows}
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    weights = dict(zip(["s0", "s1", "s2", None], [5, 2, 1, 5]))
    level = max(target[s] / weights[s] for s in target)
    for s in target:
        assert target[s] == pytest.approx(min(3 * size[s], level * weights[s]))
        assert abs(sum(r["taken"] for r in rows if r["source"] == s) - target[s]) <= 5
    assert all(r["taken"] <= 3 * r["size"] for r in rows)
    mixed = mixing.repeat(docs)
    assert mixed.columns == docs.columns
    words = {r["source"]: r["n"] for r in mixed.groupBy("source").agg(F.sum(F.size(F.split(F.trim("text"), r"\s+"))).alias("n")).collect()}
    assert words["s2"] == pytest.approx(target["s2"], rel=0.02)


def test_fingerprints_follow_edits_and_order(spark):
    w = [f"w{i}" for i in range(300)]
    rows = [(" ".join(w), " ".join(w)), (" ".join(w), " ".join(w[:270] + ["x"] * 30)), (" ".join(w), " ".join(w[150:] + w[:150])),
            (" ".join(w), " ".join(f"v{i}" for i in range(300))), (None, ""), ("a " * 3000, "a " * 3000)]
    df = spark.createDataFrame(rows, "a string, b string")
    got = [r[0] for r in fingerprints.add_fingerprints(df, x="a", y="b").select(fingerprints.likeness(F.col("x"), F.col("y"))).collect()]
    assert got[0] == got[4] == got[5] == 1 and got[3] == 0 and got[1] > 0.6 and got[2] < got[0]


def plain_fingerprint(text: str, bins: int = 64) -> str:
    """The definition word by word, with pairs of words and tuples of two."""
    import xxhash

    def h(*values) -> int:
        seed = 42
        for v in values:
            raw = v.encode() if isinstance(v, str) else v[0].to_bytes(v[1], "little", signed=True)
            seed = xxhash.xxh64_intdigest(raw, seed)
        return seed - (seed >> 63 << 64)

    w = text.split()
    if not w:
        return " ".join("-" * bins)
    kmers = [h(*w[i : i + 2]) for i in range(max(1, len(w) - 1))]
    seen, circle = {}, []
    for place, x in enumerate(kmers):
        seen[x >> 24] = seen.get(x >> 24, -1) + 1
        circle.append((h((x >> 24, 8), (seen[x >> 24], 4)) >> 24 << 24, place))
    circle.sort()
    fields = []
    for b in range(bins):
        start = next((i for i, (x, _) in enumerate(circle) if x >= (b - bins // 2) << 58), 0)
        places = sorted({circle[(start + j) % len(circle)][1] for j in range(2)})
        fields.append(f"{h(*[(kmers[p], 8) for p in places]) & 0xFFFFFFFF:08X}")
    return " ".join(fields)


def test_fingerprints_equal_their_definition(spark):
    r = random.Random(9)
    texts = ["", "one", "a b", "a a a a a", "a b a b a b c", *[" ".join(r.choices("abcdefgh", k=n)) for n in (7, 40, 400)], *[" ".join(f"w{r.randrange(900)}" for _ in range(n)) for n in (9, 64, 700)]]
    got = {x["t"]: x["f"] for x in fingerprints.add_fingerprints(spark.createDataFrame([(t,) for t in texts], "t string"), f="t").collect()}
    assert got == {t: plain_fingerprint(t) for t in texts}


@pytest.mark.parametrize("n", [30, 60, 120])
def test_moved_halves_are_told_in_short_texts(spark, n):
    r = random.Random(n)
    texts = [[f"w{r.randrange(5000)}" for _ in range(n)] for _ in range(40)]
    df = spark.createDataFrame([(" ".join(w), " ".join(w[n // 2 :] + w[: n // 2]), " ".join(w[: n // 3] + ["new"] + w[n // 3 :])) for w in texts], "a string, b string, c string")
    prints = fingerprints.add_fingerprints(df, x="a", y="b", z="c")
    moved, grown = prints.select(*[F.avg(fingerprints.likeness(F.col("x"), F.col(c))) for c in "yz"]).first()
    assert moved <= 0.5 and grown >= 0.75


def test_text_stats_and_host_verdicts(docs):
    assert host_rules.text_stats("a b c a b c #\na b\na b") == (11, 11, 1, 1, 6)
    assert host_rules.text_stats(None) == (0, 0, 0, 0, 0)
    rows = host_rules.judge(docs).collect()
    assert len(rows) == len(invented()) and not any(r["kept"] and r["base_failed"] for r in rows)


def test_hosts_of_junk_lose_their_documents(spark):
    r = random.Random(6)
    text = lambda: [f"w{r.randrange(5000)}" for _ in range(80)]
    pages = {  # made up for the test
        "symbols": lambda: " ".join(w + r.choice("#*$%") for w in text()),
        "lines": lambda: " ".join(text()) + "\nmenu home" * 4,
        "good": lambda: " ".join(text()),
    }
    rows = [(i, pages[host](), host) for i, host in enumerate(["symbols", "lines", *["good"] * 6] * 40)]
    got = {x["doc_id"]: (x["base_failed"], x["kept"]) for x in host_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all(got[i] == (False, host == "good") for i, _, host in rows)


def test_language_column_takes_few_texts_at_once(spark):
    table = spark.createDataFrame([("aba",), ("xyx",), (None,)], "text string")
    profiles = {"xa": language.profile(*language.grams("aba ab")), "xb": language.profile(*language.grams("xyx xy"))}
    found = table.select(language.language_of("text", profiles).alias("found"))
    assert [x["found"] for x in found.collect()] == ["xa", "xb", "und"]
    plan = found._jdf.queryExecution().toString()
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan  # Arrow hands over ten thousand texts, of any length


def test_languages_on_held_out_texts(spark):
    r = random.Random(2)
    parts = {"xa": ["ba", "na", "so", "ti"], "xb": ["kru", "gre", "sch", "wot"]}
    rows = [(i, " ".join("".join(r.choices(parts[lang], k=3)) for _ in range(40)), lang, "s", 0) for i, lang in enumerate(["xa", "xb"] * 40)]
    table = spark.createDataFrame(rows + [(99, None, None, None, None), (98, "12 !", "xa", None, None)], COLUMNS)
    got = {x["doc_id"]: x["lang_pred"] for x in language.identify(table, language.learn(table.where("doc_id < 40"))).collect()}
    assert all(got[i] == lang for i, _, lang, *_ in rows) and got[99] == got[98] == "und"
    in_place = table.select("doc_id", language.language_of("text", language.learn(table.where("doc_id < 40"))).alias("found")).where("found <> 'und'")
    assert {x["doc_id"]: x["found"] for x in in_place.collect()} == {i: lang for i, lang in got.items() if lang != "und"}


def test_main_text_leaves_boilerplate():
    page = """<html><head><title>T</title><script>if (a<b) "</p>"</script></head><body><nav><a href=x>Home</a></nav>
      <div class="sidebar"><p>Read more of this and that, every day, for free, in our letter to all readers</p></div>
      <article><h1>Title &amp; more</h1><p>First <b>bold<br>text</b>\n of it</p><p>Short.</p></article>
      <div id=comments><p>What a long reader comment this is, with many words and no links in it at all</p></div><footer>&copy; us</footer>"""
    assert main_text.main_text(page) == "Title & more\nFirst bold text of it\nShort."
    assert main_text.main_text(None) == main_text.main_text("") == ""


def test_neighbours_correct_wrongly_scored_blocks():
    text = "A paragraph with quite some text in it, as articles have, and no link."
    page = f"""<body class=has-sidebar><div><p>{text}</p><p><a href=/r>See the report</a></p><p>{text}</p><p class="notice">We changed our terms, so please read them again.</p></div>
      <ul><li><a href=/>Home page</a><li><a href=/n>All the news</a><li>Open today<li><a href=/c>Contact us</a><li><a href=/p>Privacy</a></ul>"""
    alone = {b[0]: b[3] > b[2] for b in main_text.blocks(page)}
    assert not alone["See the report"] and alone["Open today"]
    assert main_text.main_text(page) == f"{text}\nSee the report\n{text}"


def test_stray_quotes_and_unended_markup():
    page = """<p class=it's>It's here</p><p title="a > b" data-x='"'>And "there"</p><p>1 < 2 <!-- no end <p>Not this"""
    assert main_text.main_text(page) == 'It\'s here\nAnd "there"\n1 < 2'
    assert main_text.main_text("<p>Text<a href='x") == "Text"
    many = "".join(f"<div><p>Paragraph {i} of a very long page with <a href=x>links</a></p>" for i in range(20_000))
    assert main_text.main_text(many).count("\n") == 19_999


def test_minimum_cut_equals_enumeration():
    r = random.Random(1)
    for _ in range(30):
        n = 7
        c, b = [[r.random() for _ in range(n)] for _ in range(2)]
        edges = [(i, j, r.random() / 3) for i in range(n) for j in range(i) if r.random() < 0.4]
        cost = lambda keep: sum(c[i] if keep[i] else b[i] for i in range(n)) + sum(w for i, j, w in edges if keep[i] != keep[j])
        least = min(cost([bool(m >> i & 1) for i in range(n)]) for m in range(2**n))
        assert cost(main_text.content(c, b, edges)) == pytest.approx(least)


def test_licenses_equal_plain_containment(spark):
    lines = ["Released under the MIT License.", "MIT license, Apache license", "Licensed under CC BY-NC 4.0.", "the license of mit", "nothing", None,
             "Redistribution and use in source and binary forms, with or without modification, are permitted"]
    got = licenses.scan(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).orderBy("doc_id").collect()
    for row, line in zip(got, lines):
        held = set(licenses.tokens(line))
        want = {k for k, t in licenses.TEMPLATES.items() if 100 * len(held & set(t.split())) >= 85 * len(set(t.split()))}
        assert set(filter(None, row["labels"].split(","))) == want | set(filter(None, row["base_labels"].split(",")))
    assert (got[1]["n_base"], got[1]["first_word"], got[1]["last_word"], got[1]["base_labels"]) == (2, 0, 2, "apache,mit")


def test_wrapped_license_notices_are_found(spark):
    notices = {
        "bsd": "Some words before.\n# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that",
        "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy",
        "mit-notice": "Permission is hereby granted,\nfree of charge, to any person\nobtaining a copy of\nthis software and",
    }
    got = licenses.scan(spark.createDataFrame(list(enumerate(notices.values())), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r["labels"] for r in got] == list(notices)
    far = licenses.scan(spark.createDataFrame([(1, "subject to the terms\n" + "plain words\n" * 20 + "mozilla public license v 2 0")], "doc_id long, text string")).first()
    assert far["labels"] == "" and far["score"] < 0.85


def test_repeated_passages_are_cut_once(spark):
    r = random.Random(3)
    line = lambda: " ".join(f"w{r.randrange(5000)}" for _ in range(60))
    shared = line()
    near = shared.rsplit(" ", 2)[0] + " other end"
    rows = [(1, line() + "\n" + shared), (2, shared + "\n" + line()), (3, near), (4, line()), (5, None), (6, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_chars", F.length("text").cast("long"))
    assert {(x["doc_id"], x["removed"]) for x in passages.repeats(table).collect()} == {(1, False), (2, True), (3, True)}
    left = {x["doc_id"]: x["text"] for x in passages.without_repeats(table).collect()}
    assert left == {1: rows[0][1], 2: rows[1][1].split("\n")[1], 4: rows[3][1], 5: None, 6: ""}


def test_passages_are_cut_by_one_python_step(spark):
    table = spark.createDataFrame([(1, "one text", 8)], "doc_id long, text string, n_chars long")
    plan = passages.without_repeats(table)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("EvalPython") == 1  # each further one takes a worker more for every core


def test_stages_hand_over_few_texts_at_once(spark, monkeypatch):
    table = spark.range(1200, numPartitions=1).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"))
    sizes = lambda docs, key: docs.mapInPandas(lambda batches: (pd.DataFrame({"n": [len(b)]}) for b in batches), "n long").collect()
    monkeypatch.setattr(passages, "without_repeats", sizes)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert [x["n"] for x in corpus_pipeline.without_repeated_passages(spark, table, "")] == [500, 500, 200]
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == before


def test_passages_amid_other_text_are_cut(spark):
    r = random.Random(5)
    some = lambda n: [f"w{r.randrange(50_000)}" for _ in range(n)]
    shared, short, a, b, c, d = some(51), some(20), some(60), some(70), some(80), some(40)
    changed = shared[:25] + ["changed"] + shared[26:]
    wrap = lambda ws, n: "\n".join(" ".join(ws[i : i + n]) for i in range(0, len(ws), n))
    rows = [(1, " ".join(a + shared + b + short)), (2, " ".join(c[:9] + shared + c[9:])), (3, " ".join(d) + "\n" + wrap(shared, 8) + "\n" + " ".join(short)),
            (4, " ".join(b[:15] + changed + a[:15]))]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_chars", F.length("text").cast("long"))
    left = {x["doc_id"]: x["text"] for x in passages.without_repeats(table).collect()}
    assert left == {1: rows[0][1], 2: " ".join(c), 3: " ".join(d) + "\n" + " ".join(short), 4: " ".join(b[:15] + a[:15])}
    found = {(x["doc_id"], x["start"], x["n_words"], x["first_doc_id"], x["removed"]) for x in passages.repeats(table).collect()}
    assert found == {(1, 60, 51, 1, False), (2, 9, 51, 1, True), (3, 40, 51, 1, True), (4, 15, 51, 1, True)}


def common_runs(a: list[str], b: list[str], n: int) -> set[int]:
    """Places of ``a`` within runs of ``n`` words that ``b`` has too."""
    there = {tuple(b[i : i + n]) for i in range(len(b) - n + 1)}
    return {j for i in range(len(a) - n + 1) if tuple(a[i : i + n]) in there for j in range(i, i + n)}


def test_repeated_passages_equal_brute_force(spark):
    r = random.Random(8)
    some = lambda n: [f"w{r.randrange(3000)}" for _ in range(n)]
    shared = [some(n) for n in (25, 26, 40, 90)] + [["x"] * 70]
    ids = [-(2**63), -5, 0, 7, 2**62, *range(100, 150), 2**63 - 1]  # differences of these don't fit in 64 bits
    texts = {i: [w for part in r.sample(shared, r.randrange(4)) for w in some(r.randrange(30)) + part] + some(r.randrange(1, 40)) for i in ids}
    # line breaks at random places, and more than one
    wrapped = {i: "".join(w + r.choice([" "] * 12 + ["\n", "\n\n"]) for w in t) for i, t in texts.items()}
    table = spark.createDataFrame(list(wrapped.items()), "doc_id long, text string").withColumn("at", F.lit("clash"))
    gone = {i: set() for i in ids}
    for row in passages.copies(table).collect():
        gone[row["doc_id"]] |= set(range(row["start"], row["start"] + row["n_words"]))
        assert row["origin"] < row["doc_id"]
    order = sorted(ids)
    for n, i in enumerate(order):
        exact = set().union(*[common_runs(texts[i], texts[j], passages.RUN) for j in order[:n]])
        assert {texts[i][j] for j in exact - gone[i]} <= {"x"} and len(exact - gone[i]) < passages.RUN * 3
        assert len(gone[i] - exact) <= 0.2 * len(exact) + 10
    left = {x["doc_id"]: (x["text"] or "").split() for x in passages.without_repeats(table.withColumn("n_chars", F.lit(0).cast("long"))).collect()}
    assert all(left.get(i, []) == [w for j, w in enumerate(texts[i]) if j not in gone[i]] for i in ids)
    assert not any(common_runs(left[i], left[j], 40) for i in left for j in left if i < j)


def test_perplexity_tells_noise_from_text(spark, docs):
    noise = spark.createDataFrame([(900, "qzxj!vk%" * 40, "en", "s", 0)], COLUMNS)
    table = docs.select("doc_id", "text", "lang", "source", "n_chars").union(noise)
    got = {x["doc_id"]: x["kept"] for x in perplexity.judge(table, docs.where("doc_id < 60")).collect()}
    assert not got[900] and sum(got[i] for i in range(60)) >= 55


def test_trusted_texts_all_count_but_never_for_themselves(spark, monkeypatch):
    monkeypatch.setattr(perplexity, "_discounts", lambda level: np.array([0, 0.5, 1, 1.4]))  # they'd differ slightly without one text
    r = random.Random(9)
    words = ["".join(r.choices("abcdefgh", k=r.randint(2, 6))) for _ in range(300)]
    rows = [(i, " ".join(r.choices(words, k=120)), "xa", "s", 0) for i in range(60)]  # made-up texts
    table = spark.createDataFrame(rows, COLUMNS)
    got = {x["doc_id"]: x for x in perplexity.judge(table, table.where("doc_id < 50"), quantile=0.9).collect()}
    for i in (17, 55):
        model, unseen = perplexity.learn(table.where(f"doc_id < 50 AND doc_id <> {i}"))
        want = perplexity.perplexities(table.where(f"doc_id = {i}"), model, unseen).first()["perplexity"]
        assert got[i]["perplexity"] == pytest.approx(want, rel=1e-9)
    assert {x["threshold"] for x in got.values()} == {sorted(got[i]["perplexity"] for i in range(50))[44]}


def test_model_probabilities_sum_to_one(spark, docs):
    model, unseen = perplexity.learn(docs.where("doc_id < 20"))
    known = {r["gram"]: (r["p"], r["back"]) for r in model.collect()}
    letters = {g for g in known if len(g) == 1 and g != "\0"}

    def p(gram):  # the plain recursion over shorter contexts
        if not gram:
            return unseen
        own = known.get(gram, (None, None))[0]
        return own if own is not None else (known.get(gram[:-1], (None, None))[1] or 0.0) + p(gram[1:])

    for context in ["", "w", " w1", "\0\0\0", "zzz"]:
        assert sum(math.exp(p(context + c)) for c in letters) + math.exp(p(context + "\u20ac")) == pytest.approx(1)
    text = "w12 w\u20ac"
    padded = "\0\0\0" + text
    want = math.exp(-sum(p(padded[i : i + 4]) for i in range(len(text))) / len(text))
    row = spark.createDataFrame([(1, text, "en"), (2, None, None), (3, "", "en")], "doc_id long, text string, lang string")
    got = {r["doc_id"]: r["perplexity"] for r in perplexity.perplexities(row, model, unseen).collect()}
    assert got == {1: pytest.approx(want), 2: None, 3: None}


def test_rows_with_null_and_shared_ids_stay(spark):
    r = random.Random(7)
    texts = [" ".join("".join(r.choices(["ba", "na", "so", "ti"], k=3)) for _ in range(40)) for _ in range(8)]
    table = spark.createDataFrame([(i, t, "xa", "s", len(t)) for i, t in zip([None, None, 1, 1, 2, 3, 4, 5], texts)] + [(0, texts[7], "xa", "s", 0)], COLUMNS)
    clashing = {c: F.lit("clash") for c in ("lang_pred", "own_id", "key", "row", "_row", "copy", "size", "taken", "gone", "left")}
    known = corpus_pipeline.known_language(spark, table.withColumns(clashing), "")
    assert known.count() == 9
    single = corpus_pipeline.one_of_each_group(spark, known, "")
    want = sorted(zip([0, 0, 1, 1, 2, 3, 4, 0], texts))
    assert sorted((x["doc_id"] or 0, x["text"]) for x in single.collect()) == want
    whole = corpus_pipeline.without_repeated_passages(spark, single, "")
    assert sorted((x["doc_id"] or 0, x["text"]) for x in whole.collect()) == want
    mixed = corpus_pipeline.mixed(spark, whole, "")
    assert mixed.columns == known.columns and mixed.count() == 8


@pytest.mark.parametrize("operator", [near_join.group, passages.repeats, mixing.mix, host_rules.judge, licenses.scan], ids=lambda f: f.__name__)
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], COLUMNS)).count() == 0
