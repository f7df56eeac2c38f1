"""Corpus operators against brute force, round trips and held-out rows. All texts are made up."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from shopflow.llm import (decontamination, language_id, line_dedup, mixing, page_text,
                          passage_dedup, quality_rules, queries, simhash, url_filter, web_archive)
from shopflow.llm.common import components

DATA = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "red blue green pine oak elm ash fir sea sky sun moon rain snow wind".split()


def prose(seed, n):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls in any column, empty, repeated and long texts."""
    long_text = prose(1, 20_000)
    rows = [(1, prose(2, 80), "en", "a", 5), (2, None, None, None, None), (3, "", "en", "a", 0),
            (None, prose(3, 60), None, "b", None), (4, long_text, "en", None, 9),
            (5, prose(2, 80), "en", "a", 5), (5, prose(2, 80), "en", "a", 5), (6, " \t\n", "", "", 3)]
    return spark.createDataFrame(rows, DOCS)


def test_every_stage_takes_odd_rows_and_empty_tables(spark, odd_docs, tmp_path):
    items = spark.createDataFrame([(1, None), (None, ""), (2, "one two")], "item_id long, text string")
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    for docs in (odd_docs, odd_docs.where("false"), odd_docs.withColumn("_id", F.lit(1))
                 .withColumn("host", F.lit("x")).withColumn("copies", F.lit(2))):
        for _, stage in corpus_pipeline.STAGES:
            out = stage(spark, docs, str(tmp_path))
            assert out.schema.simpleString() == docs.schema.simpleString()
            out.collect()


def test_pipeline_keeps_columns_and_clean_documents(spark):
    out = corpus_pipeline.run(spark, DATA)
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert out.count() > 100


def test_quality_measures_match_a_plain_count(spark, odd_docs):
    docs = spark.read.parquet(f"{DATA}/documents.parquet").unionByName(odd_docs)
    for row in quality_rules.measure(docs).collect():
        text, q = row.text or "", row.quality
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        seen = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))
        assert q.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_symbols_repeated_lines_and_odd_words_reject_a_document(spark):
    good = prose(30, 100)
    texts = {"good": good, "symbols": good + " #" * 12, "few": good + " #" * 9,
             "lines": "\n".join([*good.split(), *good.split()[60::-1]]),
             "short": " ".join(f"{chr(97 + i % 26)}{i // 26}" for i in range(100)),
             "long": " ".join(w * 4 for w in good.split())}
    docs = spark.createDataFrame([(k, "host", v) for k, v in texts.items()],
                                 "name string, source string, text string")
    measured = quality_rules.measure(docs)
    assert not measured.where("quality.base_failed").count()
    assert {r.name for r in quality_rules.judge(measured).where("kept").collect()} == {"good", "few"}
    assert quality_rules.host_verdicts(measured).first().failed == 4


def test_hosts_are_judged_by_shrunk_rates(spark):
    rows = [(h, bad) for h, n, fails in (("good", 400, 20), ("bad", 400, 390), ("new", 1, 1))
            for bad in [True] * fails + [False] * (n - fails)]
    measured = spark.createDataFrame(rows, "source string, bad boolean").select(
        "source", F.struct(F.col("bad").alias("base_failed")).alias("quality"))
    found = {r.host: r for r in quality_rules.host_verdicts(measured).collect()}
    assert found["bad"].host_failed and not found["good"].host_failed
    assert found["new"].failure_rate < 0.99  # one failure says little
    kept = quality_rules.judge(measured).where("kept").groupBy("source").count().collect()
    assert [tuple(r) for r in kept] == [("good", 380)]


def test_mix_comes_near_targets_and_repeats_itself(spark):
    pick = random.Random(4)
    rows = [(i, pick.choice("aaabcd") if i % 50 else None, pick.randrange(200)) for i in range(4000)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long")
    got = mixing.plan_copies(sizes).collect()
    again = mixing.plan_copies(sizes.repartition(7)).collect()
    assert sorted(map(str, got)) == sorted(map(str, again)) and len(got) == len(rows)
    have = Counter()
    for _, source, size in rows:
        have[source] += size
    # Fill by weight; whoever is above three times their size stops there, and the rest is reshared.
    order = sorted(have, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    full: dict = {}
    while True:
        rest = sum(have.values()) - sum(full.values())
        open_ = [s for s in order if s not in full]
        share = {s: rest * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = [s for s in open_ if share[s] > 3 * have[s]]
        if not over:
            break
        full |= {s: 3 * have[s] for s in over}
    want, taken = full | share, Counter()
    for r in got:
        assert r.target == pytest.approx(want[r.source]) and 0 <= r.copies <= 3
        taken[r.source] += r.copies * r.size
    for source, target in want.items():
        assert taken[source] == pytest.approx(target, rel=0.05)


def test_longest_address_rule_wins(spark):
    urls = ["http://a.example.org/es/1?x", "https://EXAMPLE.org/en/12", "http://example.org/en/2",
            "http://x.com/fr/1", "http://x.com/de/1", "http://x.com/frx", "http://notorg/", None,
            "no scheme", "http://spam-farm.net/a", "http://org", "ftp://example.org/es/#"]
    pages = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(urls)],
                                  "page_id long, url string, other string")
    rules = url_filter.url_rules(spark, queries.ADDRESS_RULES)
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert [got[i] for i in range(len(urls))] == [
        ("example.org/es/", "block"), ("example.org/en/1", "block"), ("org/", "allow"),
        ("com/fr/", "allow"), ("com/de/", "block"), (None, "allow"), (None, "allow"),
        (None, "allow"), (None, "allow"), (None, "block"), (None, "allow"),
        ("example.org/es/", "block")]


def test_passages_match_a_window_search(spark, monkeypatch):
    pick = random.Random(6)
    text = lambda n: " ".join(pick.choice(["aa", "Bb", "cc", "é"]) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([3, 12, 14, 30, 11, 12, 0])] + [(9, None)]
    docs = [(i, text(pick.randrange(60))) for i in range(150)] + [(900, None), (901, "!")]
    docs += [(902 + i, f"x-{t}, y") for i, (_, t) in enumerate(items) if t]
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 30)
    found = decontamination.find_passages(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string")).collect()
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").replace("B", "b"))
    for row in found:
        own, hit, names = words(row.text), set(), set()
        for name, item in items:
            item = words(item)
            size = min(10, len(item))
            windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if size else ()
            for i in range(len(own) - size + 1):
                if tuple(own[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    names.add(str(name))
        assert (row.leak.n_words, row.leak.n_hit, list(row.leak["items"])) == (
            len(own), len(hit), sorted(names))


def test_cut_removes_the_passage_only(spark):
    item = prose(7, 15)
    docs = spark.createDataFrame(
        [(1, f"{prose(8, 30)}, {item}. {prose(9, 30)}", 1), (2, item, 1), (3, prose(8, 30), 1)],
        "doc_id long, text string, n_chars long")
    out = {r.doc_id: r for r in decontamination.cut_passages(
        docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()}
    assert sorted(out) == [1, 3] and out[3].n_chars == 1
    assert out[1].text == f"{prose(8, 30)}, . {prose(9, 30)}" and out[1].n_chars == len(out[1].text)


def test_cut_does_not_depend_on_blocks_of_items(spark, monkeypatch):
    a, b, c, line = prose(20, 30), prose(21, 30), prose(22, 30), prose(23, 25).split()
    items = spark.createDataFrame(
        list(enumerate([a, b, c, " ".join(line[:15]), " ".join(line[8:])])), "item_id long, text string")
    docs = spark.createDataFrame(
        [(1, f"{a} {b} {c} {prose(24, 30)}"), (2, f"{prose(25, 40)} {' '.join(line)} end")],
        "doc_id long, text string")
    for words, kept in ((10, 2), (10, 10), (1000, 10)):
        monkeypatch.setattr(decontamination, "BLOCK_WORDS", words)
        monkeypatch.setattr(decontamination, "KEPT_BLOCKS", kept)
        out = [tuple(r) for r in decontamination.cut_passages(docs, items).collect()]
        assert out == [(2, f"{prose(25, 40)}  end")]


def test_indexes_are_built_once_for_all_batches(spark, monkeypatch):
    built, build = [], decontamination.PassageIndex
    monkeypatch.setattr(decontamination, "PassageIndex", lambda *a: built.append(1) or build(*a))
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 20)
    items = spark.createDataFrame([(i, prose(40 + i, 20)) for i in range(6)], "item_id long, text string")
    match = decontamination._matcher(items, 10, False).func
    for i in range(6):
        assert match(pd.Series([prose(40 + i, 20), None])).n_hit.tolist() == [20, 0]
    assert len(built) == 6


def test_fingerprints_link_at_three_bits(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PIECE", 3)
    pick = random.Random(8)
    prints = [pick.getrandbits(64) for _ in range(40)]
    for _ in range(200):
        flipped = pick.choice(prints)
        for _ in range(pick.randrange(1, 6)):
            flipped ^= 1 << pick.randrange(64)
        prints.append(flipped)
    prints = sorted({p - (1 << 64) if p >> 63 else p for p in prints})
    df = spark.createDataFrame([(p,) for p in prints], "_print long")
    got = {r.node: r.component for r in components(simhash.close_links(df)).collect()}
    label = {p: p for p in prints}
    for _ in prints:  # spread the smallest label along links until all agree
        new = {a: min(label[b] for b in prints if ((a ^ b) & (2**64 - 1)).bit_count() <= 3)
               for a in prints}
        if new == label:
            break
        label = new
    assert {p: got.get(p, p) for p in prints} == label


def test_fingerprint_is_a_majority_of_shingle_hashes(spark, odd_docs):
    for row in simhash.fingerprints(odd_docs).collect():
        words = re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), row.text or ""))
        words = [w for w in words if w]
        grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert row._print & (2**64 - 1) == want


def test_one_document_of_each_group_stays(spark):
    rows = [(3, prose(1, 80), 1), (1, prose(1, 80), 2), (1, prose(1, 80), 2), (1, prose(2, 80), 3),
            (4, prose(3, 80), 4), (4, prose(3, 80), 4), (None, prose(1, 80), 5), (5, None, 6),
            (5, None, 6), (6, "", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n long").repartition(4)
    got = sorted(r.n for r in simhash.drop_near_copies(docs).collect())
    assert got == [2, 3, 4, 5, 6, 6, 7]


def test_line_distance_and_dropped_lines(spark):
    pick = random.Random(5)

    def edited(s, n):
        for _ in range(n):
            i = pick.randrange(len(s) + 1)
            s = s[:i] + pick.choice(["", "a", "é"]) + s[i + pick.randrange(2):]
        return s

    for _ in range(1500):
        a = "".join(pick.choice("abé ") for _ in range(pick.choice([0, 2, 9, 45, 63, 64, 65, 130])))
        b, most = edited(a, pick.randrange(6)), pick.choice([1, 2, 3, 8, 30])
        assert line_dedup.within_edits(a, b, most) == (line_dedup._plain_distance(a, b) <= most)

    base = ["".join(pick.choice("abcdefgh ") for _ in range(n)) for n in (42, 50, 70, 44, 61)]
    rows = [(i, "\n".join(edited(pick.choice(base), pick.randrange(4)) for _ in range(i % 6)))
            for i in range(80)] + [(500, None), (None, base[0] + "\nshort\n}\n\nshort\nshore\n}\n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.doc_id: r.text for r in line_dedup.mark_lines(docs).withColumn(
        "text", line_dedup.without_dropped(F.col("text"))).collect()}
    seen, short, want = [], set(), {}
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        kept = []
        for line in (text or "").split("\n"):
            if len(line) < 40:
                if line not in short or not re.search("[a-zé]", line):
                    kept.append(line)
                short.add(line)
                continue
            if all(line_dedup._plain_distance(line, x) > 2 for x in seen):
                kept.append(line)
            seen.append(line)
        want[doc_id] = None if text is None else "\n".join(kept)
    assert got == want


def test_lines_with_replaced_words_are_dropped(spark):
    pick = random.Random(12)
    lines = [prose(100 + i, pick.choice([12, 13, 30, 70, 230, 600])).split() for i in range(60)]
    copies, others = [], []
    for words in lines:
        most = line_dedup.allowed_edits(len(words), 2)
        assert most == 2 + (len(words) >= 216) + (len(words) >= 512)
        for out, n in ((copies, most), (others, most + 1)):
            at = set(pick.sample(range(len(words)), n))
            out.append([w if i not in at else f"other{pick.randrange(10**9)}" for i, w in enumerate(words)])
    docs = spark.createDataFrame([(k, "\n".join(map(" ".join, part))) for k, part in enumerate([lines, copies, others])],
                                 "doc_id long, text string")
    got = {r.doc_id: len(r._dropped or ()) for r in line_dedup.mark_lines(docs).collect()}
    # A line that keeps a copy's changes and some of its own is near neither.
    assert got == {0: 0, 1: len(lines), 2: 0}


def test_texts_without_an_id_of_their_own_lose_only_their_own_lines(spark):
    a, b, c, d, e, f, g = (prose(40 + i, 12) for i in range(7))
    rows = [(1, a), (None, f"{a}\n{b}"), (None, f"{c}\n{d}"), (7, f"{e}\n{a}"), (7, f"{f}\n{g}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.text) for r in line_dedup.drop_similar_lines(docs).collect()}
    assert got == {(1, a), (None, b), (None, f"{c}\n{d}"), (7, e), (7, f"{f}\n{g}")}
    # What a text has left must be long enough; texts that lose nothing stay however short.
    left = {(r.doc_id, r.text) for r in line_dedup.drop_similar_lines(docs, min_words=13).collect()}
    assert left == {(1, a), (None, f"{c}\n{d}"), (7, f"{f}\n{g}")}


@pytest.mark.parametrize("busy", [64, 1])
def test_repeated_passages_match_a_byte_search(spark, monkeypatch, busy):
    monkeypatch.setattr(passage_dedup, "_SPREAD", 3)
    monkeypatch.setattr(passage_dedup, "_BUSY", busy)
    pick = random.Random(3)
    base = ["".join(pick.choice("abé d") for _ in range(400)) for _ in range(4)]
    rows = []
    for i in range(60):
        text = ""
        for _ in range(pick.randrange(5)):
            at = pick.randrange(300)
            text += pick.choice(base)[at:at + pick.randrange(20, 300)] + pick.choice(["", "x", "yz"])
        rows.append((i * 7 % 60, "ab " * pick.randrange(90) if i % 9 == 0 else text))
    rows += [(1000, None), (1001, ""), (1002, "x" * 99), (1003, "x" * 101), rows[5]]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {(r.doc_id, r.cut.n_removed, r.cut.n_spans, bytes(r.cut.kept))
           for r in passage_dedup.cut_repeats(docs).collect()}
    seen, want = {}, set()
    for doc_id, data in sorted({(a, (b or "").encode()) for a, b in rows}):
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if seen.setdefault(data[i:i + 100], (doc_id, i)) != (doc_id, i):
                gone[i:i + 100] = b"\1" * 100
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        want.add((doc_id, sum(gone), runs, bytes(x for x, g in zip(data, gone) if not g)))
    assert got == want


def test_passages_go_only_from_the_text_that_repeats_them(spark):
    a, b, c = (prose(50 + i, 40) for i in range(3))
    for doc_id in (None, 7):
        docs = spark.createDataFrame([(1, a), (doc_id, f"{a}|{b}"), (doc_id, c)],
                                     "doc_id long, text string")
        got = {(r.doc_id, bytes(r.cut.kept).decode())
               for r in passage_dedup.cut_repeats(docs).collect()}
        assert got == {(1, a), (doc_id, f"|{b}"), (doc_id, c)}


def test_languages_are_told_apart_on_held_out_documents(spark, odd_docs):
    found = queries.document_languages(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    right = found.where("held_out").join(docs, "doc_id").where("lang is not null").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.97
    nothing = language_id.learn(odd_docs.where("false"))
    assert {r.language.lang for r in language_id.predict(odd_docs, nothing).collect()} == {"und"}
    model = language_id.learn(docs)
    blank = spark.createDataFrame([(None,), ("",), ("12 !",), ("\U0001f600",)], "text string")
    assert {r.language.lang for r in language_id.predict(blank, model).collect()} == {"und"}


def test_archives_give_every_record_back(spark, tmp_path):
    big = "é" * 600
    rows = [(1, "http://a/1", big), (7, "http://a/\r\n7", big), (3, None, big), (4, "u", "small"),
            (5, "u", "small"), (6, "u", None), (None, "u", "x"), (8, "u", "y" * 100_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    folder = str(tmp_path / "archive")
    index = web_archive.write_archives(pages, folder)
    got = {r.page_id: r for r in web_archive.read_records(index, folder).collect()}
    assert len(got) == len(rows)
    for page_id, url, page in rows:
        data, r = (page or "").encode(), got[page_id]
        assert (r.url, r.payload_bytes, r.payload_digest) == (
            url, len(data), hashlib.sha1(data).hexdigest())
        copy = page == big and page_id != 7
        assert (r.record_type, r.refers_to) == (("revisit", 7) if copy else ("response", None))
        assert r.payload is None if copy else bytes(r.payload) == data
    one = web_archive.read_records(index.where("page_id = 8"), folder).collect()
    assert [r.page_id for r in one] == [8]


PAGE = """<html><head><title>No</title><script>var a="</p><p>no";</script></head><body>
<nav><a href=/>Home</a></nav><div class="cookie-notice">We use <b>cookies</b></div>
<p>Shop of the year</p><article><header><h1>A &amp; B</h1></header><p>First  <i>li</i>ne<br>of %s.
<p>Shop of the year<div id=comments><div>Nice</div>!</div></article><p>Call us</p>
<footer>&copy; us</footer></body>"""


def test_page_text_leaves_out_what_neighbours_share(spark):
    pages = [(i, f"http://h/{i}", PAGE % i) for i in range(3)]
    pages += [(10, None, None), (11, "http://other/", "<p>One</p>two <b>thr</b>ee<p "), (12, "x", "")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    got = {r.page_id: r.text for r in page_text.extract_texts(df).collect()}
    texts = {i: f"A & B First line of {i}. Shop of the year" for i in range(3)}
    assert {i: got[i] for i in (10, 11, 12)} == {10: "", 11: "One two three", 12: ""}
    assert sum(got[i] == texts[i] for i in texts) >= 1 and all(texts[i] in got[i] for i in texts)


def test_menus_go_from_pages_without_an_article(spark):
    menu = "".join(f"<li>Entry {i}</li>" for i in range(20))
    pages = [(i, f"http://h/{i}", f"<ul>{menu}</ul><p>The only sentence of page {i} stands here, made up for it.</p>")
             for i in range(4)]
    # A second host has one page under two addresses, apart from a number.
    pages += [(10 + i, f"http://copy/{i}", f"<div>Text {'of some length ' * 40}</div><div>{i}</div>") for i in range(2)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    got = {r.page_id: r.text for r in page_text.extract_texts(df).collect()}
    assert all(got[i] == f"The only sentence of page {i} stands here, made up for it." for i in range(4))
    assert all(len(got[10 + i]) > 500 for i in range(2))
    assert not page_text.extract_texts(df.where("false")).count()


@pytest.mark.parametrize("page, text", [
    ("<article class='post with-sidebar'><p>One<p>Two</article>", "One Two"),
    ("<main class=has-comments>One</main>", "One"),
    ("<div class='page with-sidebar'><article>One</article></div>", "One"),
    ("<div class=sidebar-page><nav>Menu</nav><main>One</main></div>", "One"),
    ("<div class='elementor-widget'>One</div>", "One"),
    ("<div class='post-content share-enabled'>One</div><div class='site-footer'>Foot</div>", "One"),
    ("<article><section id='social-effects'>One</section><h2 id=search>Two</h2></article>", "One Two"),
    ("<h2 id=search>One</h2>Two<div id=search>Find</div>", "One Two"),
    ("<p class=notice>Note<p>One<p>Two", "One Two"),
    ("<p class=notice>Note<div>One</div>", "One"),
    ("<ul><li>One<li class=share>Send<li>Two</ul>Three", "One Two Three"),
    ("<ul><li class=share>Send<ul><li>it<li>on</ul></ul><p>One", "One"),
    ("<div><p class=notice>Note</div>One", "One"),
    ("<table><tr><td class=ad>Buy<td>One<tr><td>Two</table>", "One Two"),
    ("<b class=promo>Buy<p>now</b> One", "One"),
    ("<div class=menu>A<div>B</div>C</div>One<hr class=ad>Two", "One Two"),
])
def test_only_the_marked_element_is_left_out(page, text):
    assert " ".join(line for line, _ in page_text.page_lines(page)) == text


def test_one_phrase_in_very_many_texts_removes_nothing(spark):
    # The sampler picks the phrase whose hash is lowest, so all these texts meet under it.
    pick = random.Random(8)
    phrases = ["".join(pick.choices("abcdefghij", k=passage_dedup.SEED)) for _ in range(20_000)]
    lowest = min(phrases, key=lambda p: int(passage_dedup._seeds(np.frombuffer(p.encode(), np.uint8))[0]))
    side = [F.sha2(F.concat(F.lit(k), F.col("id").cast("string")), 512) for k in "ab"]
    docs = spark.range(200_000).select(F.col("id").alias("doc_id"), F.concat(
        F.substring(side[0], 1, 84), F.lit(lowest), F.substring(side[1], 1, 84)).alias("text"))
    assert not passage_dedup.cut_repeats(docs).where("cut.n_removed > 0").count()

    # No two of their surroundings may look alike, whichever task compares them.
    around, name = [], passage_dedup._seeds(np.frombuffer(lowest.encode(), np.uint8))[0]
    for texts in (docs.where(f"doc_id div 5000 = {k}").toPandas().text for k in range(40)):
        data = np.frombuffer("".join(texts).encode(), np.uint8)
        starts = np.arange(len(texts)) * 200
        ids = np.zeros((len(texts), 2), np.int64)
        places = passage_dedup._places(data, ids, starts, starts + 200, np.zeros(len(texts), np.int64))
        around.append(places["around"][places["name"] == name])
    around = np.concatenate(around)
    assert len(around) >= 200_000 and len(np.unique(around)) == len(around)


def test_shared_lines_are_a_longest_common_subsequence():
    pick = random.Random(2)
    for _ in range(300):
        a, b = ([pick.choice("abcd") for _ in range(pick.randrange(9))] for _ in range(2))
        table = defaultdict(int)
        for i in range(len(a)):
            for j in range(len(b)):
                table[i, j] = table[i - 1, j - 1] + 1 if a[i] == b[j] else max(
                    table[i - 1, j], table[i, j - 1])
        shared = page_text.shared_lines(a, b)
        rest = iter(b)
        assert len(shared) == table[len(a) - 1, len(b) - 1]
        assert all(a[i] in rest for i in sorted(shared))
