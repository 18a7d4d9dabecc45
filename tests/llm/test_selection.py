"""Toxicity, source mixing, licences and URLs on small rows made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.llm import source_mixing, toxicity, url_filter
from blotter.llm.license_scan import TEMPLATES, align, licence_texts, scan_licenses

CALM = [f"calm{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)]
#: Invented insults.
HARSH = ["grobnik", "sluffer", "Vermuk", "drattel"]


def _texts(n, seed):
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        words, toxic = draw.choices(CALM, k=40), i % 4 == 0
        if toxic:
            for w in draw.sample(HARSH, draw.randint(1, 4)):
                words.insert(draw.randrange(40), w + draw.choice(["", "s", "!", "isch"]))
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_toxicity_on_held_out_documents(spark):
    docs = spark.createDataFrame(_texts(400, 1), "doc_id long, text string, toxic int")
    model = toxicity.fit_severity(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    fresh = spark.createDataFrame(_texts(400, 2), "doc_id long, text string, toxic int")
    got = fresh.withColumn("found", toxicity.severity(model)).collect()
    right = sum((r["found"]["toxic_probability"] >= 0.5) == bool(r["toxic"]) for r in got)
    assert right >= 0.97 * len(got)
    # More insults are worse, and all thresholds share the order.
    by_insults = [toxicity.severity(model, F.lit(" ".join(HARSH[:n]))) for n in range(5)]
    levels = [r["severity"] for r in spark.range(1).select(F.array(*by_insults).alias("x")).first()["x"]]
    assert levels == sorted(levels) and levels[0] < 0.3 and levels[-1] > 2
    assert list(model.thresholds) == sorted(model.thresholds)
    odd = spark.createDataFrame([(None, None), (1, "")], "doc_id long, text string")
    assert toxicity.without_toxic(odd, model).count() == 2


def test_toxic_words_that_begin_like_harmless_ones(spark):
    draw = random.Random(3)
    # Invented compounds: the same first bytes mark neither kind of document.
    ends = ["rat", "weg", "los", "tor", "hut", "bad", "eis", "uhr"]
    rows = [(i, " ".join(draw.choices(CALM, k=30) + ["achtlich" + e for e in draw.sample(ends[:4] if i % 4 == 0 else ends[4:], 2)]),
             int(i % 4 == 0)) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_severity(docs.where("doc_id < 400"), docs.where("doc_id < 400"))
    kept = toxicity.without_toxic(docs.where("doc_id >= 400"), model)
    assert kept.where("toxic = 1").count() == 0 and kept.count() == 300


def test_equal_texts_with_different_labels_count_as_most_say(spark):
    rows = _texts(400, 4)
    # Each text comes three times; one of its labels is wrong.
    docs = spark.createDataFrame([(3 * i + k, t, toxic ^ (k == 1)) for i, t, toxic in rows for k in range(3)],
                                 "doc_id long, text string, toxic int")
    model = toxicity.fit_severity(docs, docs)
    kept = {r["doc_id"] // 3 for r in toxicity.without_toxic(docs, model).select("doc_id").collect()}
    assert sum((i in kept) != bool(toxic) for i, _, toxic in rows) >= 390


@pytest.mark.parametrize("label", [0, 1, None])
def test_without_both_labels_nothing_is_toxic(spark, label):
    docs = spark.createDataFrame([(1, "grobnik", label)], "doc_id long, text string, toxic int")
    model = toxicity.fit_severity(docs, docs)
    assert toxicity.without_toxic(docs, model).count() == 1


def test_ordinal_fit_recovers_its_thresholds():
    draw = np.random.default_rng(0)
    x = draw.integers(0, 2, (20_000, 2)).astype(float)
    score = x @ np.array([2.0, -1.0]) + draw.logistic(size=len(x))
    grades = (score[:, None] > np.array([0.5, 2.0])).sum(axis=1)
    weights, thresholds = toxicity.fit_ordinal(x, grades, np.ones(len(x)), 2)
    assert np.allclose(weights, [2, -1], atol=0.1) and np.allclose(thresholds, [0.5, 2], atol=0.1)


def _corpus(spark):
    rows = [(i, "big" if i % 10 < 7 else "small" if i % 10 < 9 else None, "w " * (i % 5) + "w", 3) for i in range(4000)]
    return spark.createDataFrame(rows, "doc_id long, source string, text string, copy int")


def test_mix_meets_entropy_and_budget(spark, monkeypatch):
    monkeypatch.setattr(source_mixing, "BLOCK_TOKENS", 500)
    docs = _corpus(spark)
    total = 12_000
    mixed = source_mixing.mix_sources(docs, least_entropy=0.95, budget=total)
    words = dict(map(tuple, mixed.groupBy("source").agg(F.sum(source_mixing.word_count(F.col("text")))).collect()))
    assert abs(sum(words.values()) - total) < 20
    entropy = -sum(w / total * math.log(w / total) for w in words.values())
    assert entropy / math.log(3) == pytest.approx(0.95, abs=0.002)
    copies = mixed.groupBy("source", "doc_id").agg(F.count("*").alias("n"), F.countDistinct("copy").alias("d"))
    assert copies.where("n != d").count() == 0
    # A source's documents are taken equally often, but for the part pass.
    assert copies.groupBy("source").agg((F.max("n") - F.min("n")).alias("spread")).where("spread > 1").count() == 0


def test_mix_without_budget_keeps_every_document_within_the_repetition_limit(spark):
    docs = _corpus(spark).unionByName(spark.createDataFrame([(-1, "none", None, 0)], "doc_id long, source string, text string, copy int"))
    counts = source_mixing.mix_sources(docs, most_repeats=2.0).groupBy("doc_id").count()
    assert counts.count() == docs.count() and counts.agg(F.max("count")).first()[0] == 2
    assert source_mixing.mix_sources(docs.limit(0), most_repeats=2.0).count() == 0


def test_mix_equals_a_plain_computation_and_its_order_can_be_read(spark, monkeypatch):
    monkeypatch.setattr(source_mixing, "BLOCK_TOKENS", 1000)
    draw = random.Random(8)
    rows = [(i, f"s{min(int(draw.expovariate(0.6)), 6)}", draw.randint(0, 30)) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size int")
    budget = 40_000
    mixed = source_mixing.mix_sources(docs, least_entropy=0.9, budget=budget, text="none", tokens="size").collect()

    held = {s: sum(n for _, t, n in rows if t == s) for _, s, _ in rows}

    def weights(exponent):
        powers = {s: (n / sum(held.values())) ** exponent for s, n in held.items()}
        return {s: p / sum(powers.values()) for s, p in powers.items()}

    def entropy(exponent):
        return -sum(w * math.log(w) for w in weights(exponent).values())

    exponent = max(x / 10_000 for x in range(10_001) if entropy(x / 10_000) >= 0.9 * math.log(len(held)))
    for source, weight in weights(exponent).items():
        own = [r for r in mixed if r["source"] == source]
        assert sum(r["size"] for r in own) == pytest.approx(weight * budget, abs=35)
        passes = [sorted((r["block"], r["position"], r["doc_id"]) for r in own if r["copy"] == n)
                  for n in range(1, max(r["copy"] for r in own) + 1)]
        # Every pass takes the documents in the same order, and the last one stops within it.
        assert all(a[: len(b)] == b for a, b in zip(passes, passes[1:]))
        whole = {i for i, s, _ in rows if s == source}
        assert all({i for _, _, i in taken} == whole for taken in passes[:-1])


def test_mix_of_very_many_sources(spark):
    docs = spark.range(30_000).selectExpr("id doc_id", "concat('s', id % 20000) source", "'a b' text")
    mixed = source_mixing.mix_sources(docs, most_repeats=2.0)
    # Half of the sources have one document and half have two.
    counts = mixed.groupBy("doc_id").count()
    assert counts.count() == 30_000 and counts.agg(F.max("count")).first()[0] == 2


def test_licences_with_changes_and_spans(spark):
    apache, mit = TEMPLATES[0][1], "Released under the MIT License"
    texts = [f"x {apache}. y", "x LICENSED under the\nApache License -- version 2.0", "Licensed under the new Apache License, Version 2.0",
             "Licensed under CC BY-NC 4.0", "Released under the", None, "", f"{mit} {mit}", "licensed under", "é " * 9 + mit]
    docs = spark.createDataFrame([(i, t, "z") for i, t in enumerate(texts)], "doc_id long, text string, license string")
    got = [(r["doc_id"], r["license"], texts[r["doc_id"]][r["span_start"]: r["span_end"]])
           for r in scan_licenses(docs, TEMPLATES).orderBy("doc_id", "span_start").collect()]
    assert got == [(0, "Apache-2.0", apache), (1, "Apache-2.0", texts[1][2:]), (2, "Apache-2.0", texts[2]),
                   (3, "CC-BY-NC-4.0", texts[3]), (7, "MIT", mit), (7, "MIT", mit), (9, "MIT", mit)]
    assert scan_licenses(docs.limit(0), TEMPLATES).count() == 0


def test_licences_that_differ_in_a_word(spark):
    notices = {"All rights reserved.": "All rights reserved", "Licensed under CC BY-ND 4.0": "CC-BY-ND-4.0",
               "This work is licensed under the GNU General Public License, version 2": "GPL-2.0",
               "This work is licensed under the GNU Lesser General Public License, version 3.": "LGPL-3.0",
               "Licensed under CC BY 7.0": None, "Released under the Sample License": None}
    docs = spark.createDataFrame(list(enumerate(notices)), "doc_id long, text string")
    got = {r["doc_id"]: r["license"] for r in scan_licenses(docs, TEMPLATES).collect()}
    assert [got.get(i) for i in range(len(notices))] == list(notices.values())


def test_whole_licence_texts(spark):
    texts = licence_texts()
    # The second copy of each lacks every thirtieth word.
    rows = [(2 * i + cut, "before it " + " ".join(w for k, w in enumerate(text.split()) if not cut or k % 30))
            for i, (_, text) in enumerate(texts) for cut in (0, 1)]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), TEMPLATES + texts).collect()
    whole = {r["doc_id"]: r for r in found if r["matched_words"] >= 80}
    assert [whole[i]["license"] for i, _ in rows] == [texts[i // 2][0] for i, _ in rows]
    assert len(found) == len(rows)
    for i, text in rows[::2]:
        assert whole[i]["coverage"] == 1 and whole[i]["span_start"] >= 10 and whole[i]["span_end"] > len(text) - 5


def test_alignment_equals_longest_common_subsequence():
    draw = random.Random(5)
    for _ in range(200):
        a, b = (draw.choices("abcd", k=draw.randint(1, 8)) for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert align(a, b, 0, 16)[0] == table[-1][-1]


def test_url_parts_and_rules(spark):
    urls = {"HTTP://A.Example.ORG/es/x?u=1": ("a.example.org", "/es/x", "example.org/es/", "block"),
            "http://example.org/en/17#top": ("example.org", "/en/17", "example.org/en/1", "block"),
            "http://example.org/en/27": ("example.org", "/en/27", "org/", "allow"),
            "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
            "http://x.com/de/?q=http://y.org/": ("x.com", "/de/", "com/de/", "block"),
            "http://x.com/fr": ("x.com", "/fr", None, None), "http://x.org": ("x.org", "", None, None),
            "x.org/a": ("", "", None, None), "": ("", "", None, None), None: ("", "", None, None)}
    pages = spark.createDataFrame([(i, u, "r") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = url_filter.filter_urls(pages, url_filter.RULES).orderBy("page_id").collect()
    for row, (host, path, rule, verdict) in zip(got, urls.values(), strict=True):
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
        assert row["verdict"] == verdict if verdict else row["verdict"] in {"allow", "block"}
    assert url_filter.filter_urls(pages.limit(0), url_filter.RULES).count() == 0
    twice = spark.createDataFrame([(1, None), (1, None)], "page_id long, url string")
    assert url_filter.filter_urls(twice, url_filter.RULES).count() == 2


def test_character_models_tell_held_out_urls_apart(spark):
    draw = random.Random(6)
    good, bad = ["garden", "library", "museum"], ["casino", "jackpot", "pills"]

    def url(words, host):
        return f"http://{host}/{draw.choice(words)}-{draw.choice(words)}/{draw.randint(1, 99)}"

    rows = [(url(good, "a.org"), None) for _ in range(300)] + [(url(bad, "a.com/de"), None) for _ in range(300)]
    rows += [(url(good, "b.net"), "allow") for _ in range(100)] + [(url(bad, "b.net"), "block") for _ in range(100)]
    pages = spark.createDataFrame([(i, u) for i, (u, _) in enumerate(rows)], "page_id long, url string")
    got = {r["page_id"]: r["verdict"] for r in url_filter.filter_urls(pages, url_filter.RULES).collect()}
    right = [got[i] == want for i, (_, want) in enumerate(rows) if want]
    assert sum(right) >= 0.95 * len(right)


def test_character_models_count_every_ruled_url_that_is_not_held_out(spark, monkeypatch):
    learnt_from = []

    def fit(labelled):
        learnt_from.append(labelled.count())
        return spark.createDataFrame([], "seen string, size int, ratio double")

    monkeypatch.setattr(url_filter, "fit_ratios", fit)
    pages = spark.range(300_000).selectExpr("id page_id", "concat('http://a.org/', id) url")
    url_filter.filter_urls(pages, url_filter.RULES)
    assert learnt_from[0] == pytest.approx(150_000, rel=0.02)
