"""Exact and near duplicates against brute force, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from blotter.llm import near_duplicates
from blotter.llm.components import connected_components
from blotter.llm.exact_duplicates import BLOCK_BYTES, IDENTICAL_DOCUMENTS_SQL, exact_duplicates, \
    identical_documents, without_exact_duplicates
from blotter.llm.tables import possibly_among

DOCS = "doc_id long, text string, component string, place string"


def _groups(ids, links):
    lead = {i: i for i in ids}

    def find(i):
        while lead[i] != i:
            i = lead[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        lead[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    size = min(5, len(words))
    return {tuple(words[i: i + size]) for i in range(len(words) - size + 1)} if words else set()


def _made_up_documents():
    draw = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", "  \t\n", "One two", "one TWO", "ÉCOLE É", "école é", "a b c d e", "a b c d e"]
    for _ in range(12):
        base = draw.choices(words, k=draw.choice([8, 60, 200, 900]))
        texts.append(" ".join(base))
        for _ in range(draw.randint(1, 9)):
            # Each copy is made from the last one, so groups also hold pairs that are not alike.
            base = list(base)
            for _ in range(draw.randint(0, 1 + len(base) // 60)):
                base[draw.randrange(len(base))] = draw.choice(words)
            texts.append(" ".join(base))
    return list(enumerate(texts))


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_equal_brute_force(spark, percent):
    rows = _made_up_documents()
    sets = {i: _shingles(t) for i, t in rows}
    links = [(a, b) for a, b in combinations(sets, 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    want = _groups(sets, links)
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in rows], DOCS)
    got = {r["doc_id"]: tuple(r)[1:] for r in near_duplicates.near_duplicates(docs, percent).collect()}
    assert got == {i: (len(sets[i]), want[i], want[i] == i) for i in sets}
    kept = near_duplicates.without_near_duplicates(docs, percent)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(i for i in want if want[i] == i)


def test_links_between_groups_of_a_bucket(spark, monkeypatch):
    # One document per piece: every comparison crosses pieces.
    monkeypatch.setattr(near_duplicates, "PIECE_DOCUMENTS", 1)
    test_near_duplicates_equal_brute_force(spark, 85)


def test_near_duplicates_of_odd_rows(spark):
    text = "one two three four five six seven"
    docs = spark.createDataFrame([(None, text, None, None), (3, text, None, None), (3, text, None, None)], DOCS)
    got = sorted(map(tuple, near_duplicates.near_duplicates(docs).collect()), key=str)
    assert got == [(3, 3, 3, True), (3, 3, 3, True), (None, 3, None, True)]
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_texts_that_share_an_id_are_linked_by_any_of_them(spark):
    texts = ["one two three four five six seven", "ash beech cedar elm fir gum hazel", "red green blue black white grey pink"]
    # Document 5 comes with two texts, each near another document; 8 and 9 hold copies of one of them.
    rows = [(5, texts[0]), (5, texts[1]), (2, texts[0] + " seven"), (9, texts[1]), (8, texts[1]), (3, texts[2]), (5, texts[0])]
    for order in (rows, rows[::-1]):
        got = near_duplicates.near_duplicates(spark.createDataFrame(order, "doc_id long, text string"), 75).collect()
        assert sorted((r["doc_id"], r["component_id"]) for r in got) == [(2, 2), (3, 3), (5, 2), (5, 2), (5, 2), (8, 2), (9, 2)]


def test_words_built_to_collide_are_told_apart(spark):
    # The sequence of digit sums and its complement agree in every polynomial modulo 2 ** 64.
    bits = [bin(i).count("1") % 2 for i in range(2048)]
    words = ["".join("ab"[b ^ flip] for b in bits) for flip in (0, 1)]
    docs = spark.createDataFrame([(i, f"{w} and more") for i, w in enumerate(words)], "doc_id long, text string")
    assert all(r["kept"] for r in near_duplicates.near_duplicates(docs).collect())


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7), (None, 3)]
    got = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    got = {i: got.get(i, i) for i in [*range(61), 100, 101]}
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_exact_duplicates_equal_grouping_by_text(spark):
    block = BLOCK_BYTES
    texts = ["a" * 3 * block, "a" * 3 * block, "a" * (3 * block - 1) + "b", "b" * block + "c" * block,
             "c" * block + "b" * block, "b" * block + "c" * block, "", None, " ", "é", "é", "x", "X", "x"]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], DOCS)
    want = {}
    for i, t in enumerate(texts):
        same = [j for j, u in enumerate(texts) if (u or "") == (t or "")]
        want[i] = (max(same), len(same), i == max(same))
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact_duplicates(docs).collect()}
    assert got == want
    left = without_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == [i for i in want if want[i][2]]
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_exact_duplicates_with_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(7, "p", "", ""), (7, "q", "", ""), (7, "p", "", ""), (None, "p", "", ""),
                                  (None, "r", "", "")], DOCS)
    got = sorted(((r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in exact_duplicates(docs).collect()), key=str)
    assert got == [(7, 7, 1, True), (7, 7, 2, True), (None, 7, 2, False), (None, None, 1, True)]


def test_identical_documents_equal_sql(spark, small_dir):
    import duckdb

    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{small_dir}/documents.parquet')")
    assert sorted(map(tuple, identical_documents(spark, small_dir).collect())) == sorted(
        con.execute(IDENTICAL_DOCUMENTS_SQL).fetchall())


def test_key_filter_loses_no_key_and_spares_most_others(spark):
    rows = spark.range(20_000)
    keys = spark.range(0, 20_000, 100)
    maybe, never = possibly_among(rows, F.col("id"), keys, F.col("id"))
    assert maybe.join(keys, "id").count() == 200
    assert maybe.count() < 300 and maybe.count() + never.count() == 20_000


def test_digest_of_null_text_is_that_of_empty(spark, tmp_path):
    spark.createDataFrame([(1, None, "", "")], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    assert identical_documents(spark, str(tmp_path)).first()["text_sha256"] == hashlib.sha256(b"").hexdigest()
