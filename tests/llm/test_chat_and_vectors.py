"""Chat examples read back whole, and neighbours against an exhaustive search."""

from __future__ import annotations

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from blotter.llm import nearest_vectors
from blotter.llm.chat_examples import chat_digests, chat_examples, escape, unescape

TURNS = "conv_id long, turn int, role string, text string, example string"
#: Made up: pieces of the template's own control strings.
FORGED = ["<", "|", "\\", "<|im_end|>", "<|im_start|>", "assistant", "\n", "<|line|>", "é", " "]


def _digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_conversations_survive_the_format(spark):
    draw = random.Random(8)
    rows = [(c, t, draw.choice(["user", "assistant", "system", None, "a\nb"]),
             draw.choice([None, "".join(draw.choices(FORGED, k=draw.randint(0, 9)))]), "")
            for c in range(60) for t in range(draw.randint(1, 7))]
    rows.append((None, None, "assistant", "x", ""))
    got = {r["conv_id"]: tuple(r)[1:5] for r in chat_digests(spark.createDataFrame(rows, TURNS)).collect()}
    for conv in {r[0] for r in rows}:
        turns = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        loss = "".join(text for role, text in turns if role == "assistant")
        assert got[conv] == (len(turns), _digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(loss), _digest(loss))


def test_each_reply_is_trained_once_after_all_before_it(spark):
    rows = [(1, 2, "assistant", "B", ""), (1, 0, "user", "q", ""), (1, 1, "assistant", "A", ""), (1, 3, "user", "end", "")]
    got = chat_examples(spark.createDataFrame(rows, TURNS)).orderBy("example").collect()
    spans = [r["text"][r["loss_start"]: r["loss_start"] + r["loss_length"]] for r in got]
    assert spans == ["A", "B", ""]
    assert [r["text"].count("<|im_start|>") for r in got] == [2, 3, 4]
    assert got[1]["text"].startswith(got[0]["text"])
    assert chat_examples(spark.createDataFrame([], TURNS)).count() == 0


def test_escape_is_reversible_and_leaves_no_marker(spark):
    draw = random.Random(9)
    texts = spark.createDataFrame([("".join(draw.choices("<|\\x", k=draw.randint(0, 8))),) for _ in range(2000)], "t string")
    safe = texts.withColumn("e", escape(F.col("t")))
    assert safe.where(F.col("e").contains("<|") | (unescape(F.col("e")) != F.col("t"))).count() == 0


def _neighbours(ids, points, query, k):
    score = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
    order = [i for i in np.lexsort((ids, score)) if ids[i] != ids[query]][:k]
    return [(ids[i], score[i]) for i in order]


def test_recall_against_exhaustive_search(spark, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "VECTOR_BLOCK", 700)
    monkeypatch.setattr(nearest_vectors, "QUERY_BLOCK", 20)
    draw = np.random.default_rng(2)
    points = draw.standard_normal((3000, 24)) + 2 * draw.standard_normal((30, 24))[draw.integers(0, 30, 3000)]
    points[1] = points[0]
    rows = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    got = nearest_vectors.nearest(rows, rows.where("vec_id % 50 = 0"), 10).orderBy("query_id", "rank").collect()
    hits = 0
    for query in range(0, 3000, 50):
        found = [(r["vec_id"], r["score"]) for r in got if r["query_id"] == query]
        want = _neighbours(np.arange(3000), points, query, 10)
        assert len(found) == 10 and found == sorted(found, key=lambda x: (x[1], x[0]))
        hits += len({i for i, _ in found} & {i for i, _ in want})
    assert hits >= 0.9 * 600


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0], 1), (1, None, 1), (2, [0.0, 0.0], 1), (3, [nan, 1.0], 1), (4, [None, 1.0], 1), (5, [inf, 1.0], 1),
            (6, [1.0, 1.0], 1), (7, [1.0, 1.0], 1), (8, [], 1), (9, [1.0], 1), (None, [1.0, 0.0], 1), (6, [1.0, 1.0], 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int")
    got = nearest_vectors.nearest(vectors, vectors, 10)
    assert sorted(map(tuple, got.where("query_id = 0").collect())) == [(0, 1, 6, 1.0), (0, 2, 7, 1.0)]
    assert {r["query_id"] for r in got.collect()} == {0, 6, 7}
    assert nearest_vectors.nearest(vectors.limit(0), vectors.limit(0)).count() == 0


def test_index_returns_every_code_within_the_radius():
    codes = np.random.default_rng(3).integers(0, 256, (500, 4), dtype=np.uint8)
    index = nearest_vectors.ByteIndex(codes)
    for radius in (0, 3, 9, 14):
        near = np.flatnonzero(np.bitwise_count(codes ^ codes[0]).sum(axis=1) <= radius)
        assert index.within(codes[0], radius).tolist() == near.tolist()
