"""Importance resampling against a plain computation, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from blotter.llm.importance import resample


def _features(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(" ".join(words[i: i + n]).encode()) % 10_000
                        for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def _plain_resample(docs, target, longest, percent, least_words):
    found = [(i, *_features(t, longest)) for i, t in docs]
    have, want = Counter(b for _, _, f in found for b in f), Counter(b for t in target for b in _features(t, longest)[1])
    s_all, t_all = sum(have.values()), sum(want.values())
    out = []
    for i, words, buckets in found:
        gains = [math.floor(1000 * math.log((want[b] + 1) * (s_all + 10_000) / ((have[b] + 1) * (t_all + 10_000)))) for b in buckets]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        out.append((i, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), words))
    order = sorted((-r[3], r[0]) for r in out if r[4] >= least_words)
    rank = {i: n for n, (_, i) in enumerate(order[: len(order) * percent // 100], 1)}
    return sorted((*r[:4], rank.get(r[0])) for r in out)


@pytest.mark.parametrize("longest, percent", [(1, 10), (3, 55)])
def test_draw_equals_a_plain_computation(spark, longest, percent):
    draw = random.Random(6)
    words = ["a", "B", "éa", "漢字", "x1", "one-two", "the", "THE", "\n", "\n\n", ". ", "\r\n", "É"]
    lines = [" ".join(draw.choices(words, k=draw.randint(0, 9))) for _ in range(40)]
    texts = [None, "", "\n", "word " * 30_000, "\n".join(["same line"] * 500)]
    texts += ["\n".join(draw.choices(lines, k=draw.randint(0, 12))) for _ in range(300)]
    docs, target = list(enumerate(texts)), [None, ""] + ["the x1 " * 9, "éa\nb the"]
    frame = spark.createDataFrame([(i, t, 5) for i, t in docs], "doc_id long, text string, score int")
    got = resample(frame, spark.createDataFrame([(t,) for t in target], "text string"), percent, longest=longest, least_words=10)
    assert sorted(tuple(r) for r in got.collect()) == _plain_resample(docs, target, longest, percent, 10)


def test_long_texts_in_one_batch(spark):
    # Made up: together longer than the texts that are worked on at a time.
    docs = [(i, f"Word{i} été-{i} the\n" * (5 + 80_000 * (i % 3))) for i in range(9)]
    frame = spark.createDataFrame(docs, "doc_id long, text string").coalesce(1)
    got = resample(frame, spark.createDataFrame([("the word1",)], "text string"), 50, least_words=10)
    assert sorted(tuple(r) for r in got.collect()) == _plain_resample(docs, ["the word1"], 1, 50, 10)


def test_odd_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b " * 20)] * 6 + [(None, "c " * 30)] * 4, "doc_id long, text string")
    assert resample(none, some).collect() == [] and resample(some, none, percent=0).where("rank IS NOT NULL").count() == 0
    ranks = [r["rank"] for r in resample(some, none, percent=50).collect()]
    assert sorted(r for r in ranks if r) == [1, 2, 3, 4, 5] and len(ranks) == 10


def test_likely_documents_are_drawn_more_often(spark):
    # Made up: every fifth document speaks of the target's subject.
    rows = [(i, " ".join(random.Random(i).choices(["sea", "ship", "mast"] if i % 5 == 0 else ["tree", "leaf", "root"], k=30)))
            for i in range(2000)]
    target = spark.createDataFrame([("ship and sea and mast " * 5,)], "text string")
    drawn = resample(spark.createDataFrame(rows, "doc_id long, text string"), target).where("rank IS NOT NULL").collect()
    # Their weights differ by about 3.2, so the odds of a draw start at 400 * exp(3.2) to 1600, or six to one.
    assert len(drawn) == 200 and 150 < sum(r["doc_id"] % 5 == 0 for r in drawn) < 190
