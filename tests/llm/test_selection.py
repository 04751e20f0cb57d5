"""Filtering, mixing, sharding, page text and search on small made-up rows."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from peakline.llm import decontaminate, html, mixing, quality, sharding, topk
from made_up import SCHEMA, prose


def test_benchmark_items_are_found_whole_and_edited(spark, docs):
    item = prose(50, 40)
    edited = item.split()
    edited[1] = "changed"
    rows = [(1, prose(51, 30) + " " + item.upper() + " " + prose(52, 9)), (2, prose(53, 500) + " " + " ".join(edited)), (3, prose(54, 200)), (4, None), (5, "")]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (None, item), (9, "")], "item_id long, text string")
    found = {r.doc_id: r for r in decontaminate.find_leaks(texts, benchmark).collect()}
    assert set(found) == {1, 2} and (found[1].item_id, found[1].first_word, found[1].n_words, found[1].similarity) == (7, 30, 40, 1.0)
    assert {r.doc_id for r in decontaminate.drop_leaks(texts, benchmark).collect()} == {3, 4, 5}
    assert decontaminate.drop_leaks(docs, benchmark.limit(0)).count() == docs.count()


def test_classifier_on_held_out_rows(spark):
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(400):
        good = i % 2
        text = prose(i, rng.randint(40, 90)) if good else " ".join(rng.choices(["BUY", "NOW!!!", "$$$", "win", "%%%"], k=rng.randint(10, 90)))
        rows.append((i, text, "en", "s", 0))
        labels.append((i, good))
    docs = spark.createDataFrame([*rows, (1000, None, None, None, None), (1001, "", None, None, None), (None, "x", None, None, None)], SCHEMA)
    labels = spark.createDataFrame([*labels, (5000, None), (None, 1)], "doc_id long, quality int")
    model = quality.fit_documents(docs, labels)
    scored = docs.select("doc_id", quality.held_out(F.col("doc_id")).alias("out"), quality.score(F.col("text"), model).alias("score")).collect()
    assert len(scored) == 403 and all(0 <= r.score <= 1 for r in scored)
    tested = [r for r in scored if r.out and r.doc_id is not None and r.doc_id < 400]
    assert len(tested) > 40 and sum((r.score >= 0.5) == bool(r.doc_id % 2) for r in tested) / len(tested) > 0.95
    assert quality.keep_good(docs.limit(0), labels).columns == docs.columns


def test_raking_meets_all_targets(spark):
    rng = random.Random(5)
    cells = [(s, x, t, rng.randint(1, 1000)) for s in "abcd" for x in ("en", "de") for t in range(3)]
    table = spark.createDataFrame(cells, "source string, lang string, topic int, tokens long")
    wanted = {"a": 0.4, "b": 0.3, "c": 0.2, "d": 0.1}
    sources = spark.createDataFrame(list(wanted.items()), "source string, wanted double")
    langs, topics = {"en": 0.5, "de": 0.5}, {0: 0.6, 1: 0.2, 2: 0.2}
    weights = {(r.source, r.lang, r.topic): r.weight for r in mixing.rake(table, sources, langs, topics).collect()}
    for place, targets in enumerate((wanted, langs, topics)):
        for name, share in targets.items():
            assert math.isclose(sum(weights[c[:3]] * c[3] for c in cells if c[place] == name), share, abs_tol=1e-3)


def test_mix_has_every_document_and_a_repeatable_sample(docs, no_docs):
    rows = mixing.mix(docs.withColumn("weight", F.lit("clash"))).collect()
    assert len(rows) == docs.count()
    assert all(0 <= r.probability <= 1 for r in rows) and not any(r.sampled for r in rows if r.tokens == 0)
    assert max(r.probability for r in rows) == 1
    left = mixing.sample_mix(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {r.doc_id for r in rows if r.sampled}
    assert mixing.sample_mix(no_docs).isEmpty()


def test_a_tiny_source_does_not_shrink_the_sample(spark):
    texts = [(i, prose(i, 60), "en" if i % 3 else "de", "abcd"[i % 4], 0) for i in range(400)]
    docs = spark.createDataFrame([*texts, (1000, prose(1000, 20), "en", "new", 0)], SCHEMA)
    rows = mixing.mix(docs, sample=0.5).collect()
    wanted = sum(r.tokens for r in rows) / 2
    assert math.isclose(sum(r.tokens * r.probability for r in rows), wanted, rel_tol=0.01)
    assert math.isclose(sum(r.tokens for r in rows if r.sampled), wanted, rel_tol=0.15)
    assert all(r.probability == 1 for r in mixing.mix(docs, sample=1.0).collect())


def test_shards_are_even_and_slots_gapless(spark, docs, no_docs):
    many = spark.range(20000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 90).cast("int")).alias("text"))
    rows = sharding.place_rows(many, 8).groupBy("shard").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"), F.max("slot").alias("last"), F.count_distinct("slot").alias("slots")).collect()
    mean = sum(r.bytes for r in rows) / 8
    assert len(rows) == 8 and all(abs(r.bytes - mean) < 0.01 * mean and r.last + 1 == r.n == r.slots for r in rows)
    assert sharding.place_rows(docs, 3).count() == docs.count()
    assert sharding.shard_rows(docs.withColumn("shard", F.lit("clash")), 3).columns == [*docs.columns, "shard"]
    assert sharding.shard_rows(no_docs, 3).isEmpty() and sharding.place_rows(no_docs, 3).isEmpty()


def test_rebalanced_map_moves_few_slots(spark):
    sizes = spark.range(512).select(F.col("id").cast("int").alias("virtual_slot"), (100 + F.col("id") % 7).alias("bytes"))
    first = sharding.place_slots(sizes, 8, n_slots=512)
    second = sharding.place_slots(sizes, 9, previous=first, n_slots=512).collect()
    assert {r.version for r in second} == {2} and {r.shard for r in second} == set(range(9))
    assert len(second) == 512 and sum(r.moved for r in second) < 512 / 9 * 1.5


def test_page_text_keeps_the_article_alone():
    words = "Long sentences, with commas, make an article what it is, and there are many of them here."
    page = f"""<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body><nav><a href=/>Home</a></nav>
        <div class="content"><h1>A &amp; B</h1><p>{words}</p><p>{words}
        <b>bo</b>ld</p></div><div class="sidebar"><p>{words}</p></div><div id="comments"><p>{words}</p></div><footer>End</footer></body></html>"""
    assert html.main_text(page) == f"A & B {words} {words} bold"
    assert [html.main_text(p) for p in (None, "", "<p>", "<<<", "<!-- x", "</div></div>")][:2] == ["", ""]


def test_wrappers_with_aside_names_keep_the_main_text():
    words = "Long sentences, with commas, make an article what it is, and there are many of them here."
    comments = f'<div id="comments"><article class="comment"><p>{words} No.</p></article></div>'
    for start, end in (('<div class="page has-sidebar">', "</div>"), ('<div id="no-comments">', "</div>"), ("<form action=/>", "</form>")):
        for tag in ("article", "main", "div"):
            page = f"<body>{start}<{tag}><p>{words}</p><p>{words}</p><p>{words}</p><p>{words}</p></{tag}>{end}{comments if tag == 'article' else ''}</body>"
            assert html.main_text(page) == " ".join([words] * 4)


def test_ids_made_from_headings_keep_their_sections():
    words = "Long sentences, with commas, make an article what it is, and there are many of them here."
    gone = [
        f'<div class="ad"><p>{words}</p></div>', f'<div class="notice">{words}</div>', '<div id="share-buttons"><a href="/a">Share</a> <a href="/b">Send</a></div>',
        f'<section id="discussion"><h2>Discussion</h2><div class="comment"><p>{words}</p></div></section>', f'<div id="comments"><p>{words}</p></div>',
        '<section id="newsletter-signup"><p>Get our news.</p><form><input name="mail"></form></section>',
    ]
    for name in ("discussion", "related-work", "social-impact", "ad-hoc-networks", "share-price", "menu", "login-flow"):
        for part in (f'<section id="{name}"><h2>Part</h2><p>{words}</p></section>', f'<h2 id="{name}">Part</h2><p>{words}</p>'):
            for tag in ("article", "main"):
                page = f"<body><nav>Home</nav><{tag}><h1>Top</h1><p>{words}</p>{part}{''.join(gone)}<p>{words}</p></{tag}></body>"
                assert html.main_text(page) == f"Top {words} Part {words} {words}", (name, tag)


def test_all_sections_and_articles_are_main_text():
    words = "Long sentences, with commas, make an article what it is, and there are many of them here."
    long, short, links = f"<p>{words}</p>" * 9, "<p>A short end.</p>", "<div><p><a href='/more'>More of this</a></p></div>"
    text = " ".join([words] * 9 + ["A short end."])
    assert html.main_text(f"<body><nav>Home</nav><div><div>{long}</div><div>{short}</div>{links}</div></body>") == text
    assert html.main_text(f"<body><div><section><h2>A</h2><div>{long}</div></section><section><div>{short}</div></section></div></body>") == "A " + text
    comment = f'<article class="comment">{short}</article>'
    assert html.main_text(f"<main><article>{long}</article><article>{short}</article>{comment}</main><p>{words}</p>") == text


def test_top_k_matches_brute_force(spark):
    rng = random.Random(8)
    vectors = {i: [rng.uniform(-1, 1) for _ in range(6)] for i in range(300)} | {300: [0.0] * 6, 301: [0.0] * 6}
    odd = [(400, None), (420, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (440, [math.nan] * 6), (460, [math.inf] * 6), (None, [1.0] * 6)]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    whole = {i: [math.floor(64 * x) for x in v] for i, v in vectors.items()}
    wanted = {}
    for q in range(0, 302, 20):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q)[:20]
        wanted |= {(q, rank): (i, -score) for rank, (score, i) in enumerate(best, 1)}
    found = topk.top_k(table, F.col("vec_id") % 20 == 0, 20).collect()
    assert {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found} == wanted
    assert topk.top_k(table.limit(0), F.col("vec_id") % 20 == 0, 20).isEmpty()
    assert topk.top_k(table.where("vec_id < 3"), F.col("vec_id") == 0, 20).count() == 2
