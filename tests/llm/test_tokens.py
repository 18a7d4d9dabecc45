"""Token ids and counts against the libraries' own answers for whole texts."""

from __future__ import annotations

import random

import pytest

from blotter.llm import byte_tokens, token_counts

#: Made up: all character classes of the split pattern, and text that looks like a special token.
PIECES = ["a", "é", "1", "9", " ", "  ", "\n", "\t", "'", "'s", "'re", "!", "-", "漢", "😀", "A", "<|endoftext|>", " ", "\x00"]


def test_parts_of_long_texts_encode_like_the_whole(monkeypatch):
    coder = byte_tokens.encoding(byte_tokens.rank_file())
    monkeypatch.setattr(byte_tokens, "PART_CHARS", 7)
    draw = random.Random(3)
    texts = ["".join(draw.choices(PIECES, k=draw.randint(0, 60))) for _ in range(3000)]
    for text in [*texts, "a" * 50 + " b", " " * 50 + "x", "\n" * 30 + " x", "!" * 60 + "a"]:
        assert byte_tokens.token_ids(coder, text).tolist() == coder.encode_ordinary(text), repr(text)


def test_ids_decode_to_the_same_bytes(spark):
    texts = ["", None, "Zoë's 12 cats", "<|endoftext|>", "word " * 50_000]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id int, text string, decoded string")
    ranks = byte_tokens.rank_file()
    got = byte_tokens.decode(byte_tokens.encode(docs, ranks), ranks).orderBy("doc_id").collect()
    assert [bytes(r["decoded"]) for r in got] == [(t or "").encode() for t in texts]
    assert got[0]["token_ids"] == got[1]["token_ids"] == []
    assert byte_tokens.encode(docs.limit(0), ranks).count() == 0


def test_ids_may_end_inside_a_character(spark):
    ranks = byte_tokens.rank_file()
    ids = [byte_tokens.encoding(ranks).encode_single_token(b"\xf0"), None]
    docs = spark.createDataFrame([(ids[:1],), (None,)], "token_ids array<int>")
    assert [r["decoded"] for r in byte_tokens.decode(docs, ranks).collect()] == [b"\xf0", None]


@pytest.fixture(scope="module")
def whole_text_counter():
    from tokenizers import Tokenizer, models

    scores = token_counts.piece_scores(token_counts.vocabulary_file())
    unknown = token_counts.PrefixScores(scores).unknown
    pieces = [("<unk>", 0.0)] + [(f"<0x{b:02X}>", unknown) for b in range(256)]
    pieces += [(p.replace(" ", token_counts.SPACE), s) for p, s in scores.items()]
    model = Tokenizer(models.Unigram(pieces, unk_id=0, byte_fallback=True))
    return lambda text: len(model.encode((" " + text).replace(" ", token_counts.SPACE)).ids) if text else 0


def test_counts_equal_a_whole_text_tokenizer(spark, small_dir, whole_text_counter):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    got = {r["doc_id"]: r["n_tokens"] for r in token_counts.document_token_counts(spark, small_dir).collect()}
    assert got == {r["doc_id"]: whole_text_counter(r["text"]) for r in docs.collect()}


def test_counts_of_odd_texts_and_a_small_memory(monkeypatch, whole_text_counter):
    monkeypatch.setattr(token_counts, "REMEMBERED", 3)
    counter = token_counts.PrefixScores(token_counts.piece_scores(token_counts.vocabulary_file()))
    for text in ["", None, "   ", " a  b ", "😀漢\x01", "the then these\nthe", "x" * 3000]:
        assert counter.count([text, text]) == [whole_text_counter(text)] * 2, repr(text)
