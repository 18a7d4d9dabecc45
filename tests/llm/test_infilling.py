"""Fill-in-middle examples against a plain construction, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from blotter.llm import infilling


def _plain_example(doc_id, text, percent, suffix_first_percent):
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i: 8 * i + 8], 16) for i in range(4)]
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    a, b = sorted([h[0] % (len(units) + 1), h[1] % (len(units) + 1)])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(m in text for m in infilling.MARKS) or h[2] % 100 >= percent:
        return len(units), "plain", None, None, text
    if h[3] % 100 < suffix_first_percent:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("percent, suffix_first_percent", [(100, 50), (60, 20)])
def test_examples_equal_a_plain_construction(spark, percent, suffix_first_percent):
    draw = random.Random(1)
    texts = [None, "", "\n", "\n\n", "one line", "é\nöß\n漢字\n\n🙂 end", "a <M> b\nc", "<P", "x\n" * 3000, "no break " * 4000]
    texts += ["".join(draw.choices("abé\n\n ", k=draw.randint(0, 60))) for _ in range(150)]
    rows = list(enumerate(texts)) + [(None, "a\nb\nc"), (3, "again\nthe\nsame\nid")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, output string")
    made = docs.select("text", "doc_id", infilling.infilling_example(
        docs["text"], docs["doc_id"], percent=percent, suffix_first_percent=suffix_first_percent).alias("m"))
    made = made.select("text", "doc_id", "m.*")
    got = made.select("*", infilling.restored_text(made["output"], made["form"]).alias("restored")).collect()
    assert len(got) == len(rows)
    for r in got:
        want = _plain_example(r["doc_id"], r["text"], percent, suffix_first_percent)
        assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == want
        assert r["restored"] == (r["text"] or "")
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}


def test_texts_longer_than_a_block(monkeypatch):
    draw = random.Random(2)
    texts = ["".join(draw.choices("abé\n", k=draw.randint(0, 90))) for _ in range(200)]
    draws = [np.array([draw.randrange(1 << 32) for _ in texts]) for _ in range(4)]
    whole = infilling._rearranged(pa.array(texts), draws, infilling.MARKS, 100, 50)
    monkeypatch.setattr(infilling, "_BLOCK", 7)
    assert infilling._rearranged(pa.array(texts), draws, infilling.MARKS, 100, 50).equals(whole)
    assert infilling._restored(whole.field("output"), whole.field("form"), infilling.MARKS).to_pylist() == texts


def test_documents_come_back_whole(spark, small_dir, tmp_path):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    for r in infilling.infilled_documents(spark, small_dir).collect():
        assert r["restored_sha256"] == hashlib.sha256(texts[r["doc_id"]].encode()).hexdigest()
        assert r["output_sha256"] == hashlib.sha256(_plain_example(r["doc_id"], texts[r["doc_id"]], 100, 50)[4].encode()).hexdigest()
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert infilling.infilled_documents(spark, str(tmp_path)).collect() == []
