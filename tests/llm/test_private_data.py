"""Private data against plain patterns, enumeration and held-out examples. All addresses, numbers and secrets are made up."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from blotter.llm import private_data as private
from blotter.llm.private_examples import TEMPLATES, filled, labelled_examples


@pytest.fixture(scope="module")
def tagger(spark):
    return private.fit_tagger(labelled_examples(spark))


def _plain_spans(text):
    """The patterns as written down, without care for long runs."""
    digits = lambda s: re.sub("[^0-9]", "", s)

    def card(s):
        number = [int(d) for d in digits(s)][::-1]
        return 13 <= len(number) <= 19 and sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(number)) % 10 == 0

    kinds = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) < 256 for p in s.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", card), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15)]
    return [(k, *m.span()) for k, p, good in kinds for m in re.finditer(p, text) if good(m[0])]


def test_patterns_equal_plain_ones():
    draw, seen = random.Random(3), set()
    pieces = ["a@b.c", "a@b", "@", "x.y@z-1.org.uk", ".", "-", " ", "é", "1.2.3.4", "256.1.1.1", "001.02.3.4", "4539 1488 0343 6467",
              "4539148803436467", "378282246310005", "1234567890123456", "+1 (555) 010-9999", "+", "(", "12", "7", "%", "\n"]
    for _ in range(6000):
        text = "".join(draw.choices(pieces, k=draw.randint(1, 7)))
        want = _plain_spans(text)
        assert private.pattern_spans(text) == want, text
        seen |= {k for k, *_ in want}
    assert seen == {"email", "ip", "card", "phone"}


def test_long_runs_are_read_once():
    for run in ("a" * 1_000_000, "1" * 1_000_000, "1." * 500_000, "+1" + " " * 1_000_000, "a@" * 300_000, "0" * 9000 + "1.1.1.1"):
        private.pattern_spans(run)


def test_decoding_and_expectations_equal_enumeration():
    draw = np.random.default_rng(1)
    data, rows = private.text_bytes(pa.array(["ab = 12\n(x)", "", "é 'A1b2'", "one"]))
    t = private.tokens(data, rows)
    model = private.Tagger(draw.normal(size=(5, private.SHAPES, 3)), draw.normal(size=(4, 3)), draw.normal(size=(3, 3)))
    scores, got = model.label_scores(t), model.labels(t)
    first, sizes = private._sequences(t.line)
    chance, pairs = private._expected(scores, model.follows, first, sizes)
    all_pairs = np.zeros((3, 3))
    for a, n in zip(first, sizes):
        ways = list(product(range(3), repeat=int(n)))
        value = np.array([sum(scores[a + i, k] for i, k in enumerate(w)) + sum(model.follows[j, k] for j, k in zip(w, w[1:])) for w in ways])
        assert tuple(got[a: a + n]) == ways[int(value.argmax())]
        share = np.exp(value) / np.exp(value).sum()
        for i in range(n):
            assert np.allclose(chance[a + i], [sum(share[j] for j, w in enumerate(ways) if w[i] == k) for k in range(3)])
        for s, w in zip(share, ways):
            np.add.at(all_pairs, (w[:-1], w[1:]), s)
    assert np.allclose(pairs, all_pairs)


def test_tagger_on_held_out_examples(tagger):
    draw, wanted, found, right = random.Random(77), 0, 0, 0
    for template in TEMPLATES * 20:
        text, labels = filled(template, draw)
        got = private.tagged_spans(tagger, pa.array([text])).get(0, [])
        wanted, found, right = wanted + len(labels), found + len(got), right + len(set(labels) & set(got))
    assert right > 0.95 * wanted and right > 0.95 * found


def test_parts_of_long_texts_equal_the_whole(tagger, monkeypatch):
    draw = random.Random(5)
    texts = [None, "", "\n"] + ["\n".join(filled(draw.choice(TEMPLATES), draw)[0] for _ in range(draw.choice([1, 30]))) for _ in range(60)]
    whole = private.tagged_spans(tagger, pa.array(texts))
    monkeypatch.setattr(private, "_SLICE", 400)
    parts = private.tagged_spans(tagger, pa.array(texts))
    # Only shapes right at a cut may look different.
    a, b = ({(i, *x) for i, xs in y.items() for x in xs} for y in (whole, parts))
    assert len(a) > 200 and len(a ^ b) <= 0.02 * len(a)


def test_documents(spark, tmp_path):
    secret = "9f" * 20
    texts = {1: None, 2: "", 3: f"é write to é.a@b.example.org or +1 (555) 010-9999\nand token = \"{secret}\" it.", 4: "4539 1488 0343 6467 at 10.0.0.1",
             5: "word " * 300_000, 6: "no private thing, at all."}
    spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, spans string").write.parquet(
        f"{tmp_path}/documents.parquet")
    rows = {r["doc_id"]: r for r in private.private_documents(spark, str(tmp_path)).collect()}
    assert set(rows) == set(texts)
    for i, t in texts.items():
        base = ",".join(f"{k}:{a}:{b}" for k, a, b in _plain_spans(t or ""))
        assert rows[i]["base_sha256"] == hashlib.sha256(base.encode()).hexdigest()
        at = (t or "").find(secret)
        assert rows[i]["spans"] == base + (f",secret:{at}:{at + 40}" if at > 0 else "")
    assert tuple(rows[3])[1:5] == (1, 0, 0, 1) and tuple(rows[4])[1:5] == (0, 1, 1, 0)
    empty = spark.createDataFrame([], "text string")
    assert empty.select(private.private_spans(empty["text"], private.fit_tagger(labelled_examples(spark).limit(0)))).collect() == []
