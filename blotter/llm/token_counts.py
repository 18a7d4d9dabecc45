"""Exact token counts under a unigram model, without tokenising each text on its own.

Texts are split into pre-tokens at spaces. The distinct pre-tokens of a batch
form a trie, which is walked depth first in sorted order: the best score of
each prefix is computed once, however many pre-tokens share it, and the token
count found at a pre-token's end is stored. A text's count is then a sum.
"""

from __future__ import annotations

import math
import os
import re
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
#: How the vocabulary writes a space.
SPACE = "▁"
#: Added to the lowest score for a character outside the vocabulary, which costs one token per UTF-8 byte.
UNKNOWN = -10.0
#: Pre-tokens whose counts a worker remembers between batches; beyond, it starts anew.
REMEMBERED = 500_000
#: A pre-token is a run of spaces and what follows it up to the next space.
_PRE_TOKEN = re.compile(" *[^ ]+| +")


def piece_scores(vocabulary: bytes) -> dict[str, float]:
    """Log probabilities of a SentencePiece vocabulary's pieces, written with plain spaces.

    The vocabulary lists pieces by falling frequency. By Zipf's law, the
    frequency of the n-th is taken as proportional to 1 / n.
    """
    model = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = math.log(sum(1 / n for n in range(1, len(pieces) + 1)))
    return {piece.replace(SPACE, " "): -math.log(n) - total for n, piece in enumerate(pieces, 1)}


class PrefixScores:
    """Token counts of pre-tokens, computed over the trie they form."""

    def __init__(self, scores: dict[str, float]) -> None:
        # Every ending of a piece, so that a search for pieces that end at a place knows when to stop.
        self.endings: dict[str, float | None] = {p[i:]: None for p in scores for i in range(1, len(p))}
        self.endings.update(scores)
        self.unknown = min(scores.values(), default=0.0) + UNKNOWN
        self.counts: dict[str, int] = {}

    def learn(self, pre_tokens: set[str]) -> None:
        """Store the token counts of ``pre_tokens``."""
        if len(self.counts) > REMEMBERED:
            self.counts.clear()
        endings, unknown = self.endings, self.unknown
        # Best score and token count of the current path's prefixes; a sorted list visits the trie depth first.
        best, tokens, last = [0.0], [0], ""
        for word in sorted(pre_tokens - self.counts.keys()):
            shared = 0
            for a, b in zip(word, last):
                if a != b:
                    break
                shared += 1
            del best[shared + 1:], tokens[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                top = best[end - 1] + unknown
                count = tokens[end - 1] + len(word[end - 1].encode("utf-8", "replace"))
                for start in range(end - 1, -1, -1):
                    piece = word[start:end]
                    if piece not in endings:
                        break
                    score = endings[piece]
                    if score is not None and best[start] + score > top:
                        top, count = best[start] + score, tokens[start] + 1
                best.append(top)
                tokens.append(count)
            self.counts[word] = tokens[-1]
            last = word

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text; a null or empty text has none."""
        split = [_PRE_TOKEN.findall(" " + t) if t else [] for t in texts]
        self.learn(set().union(*split))
        return [sum(map(self.counts.__getitem__, words)) for words in split]


@lru_cache(maxsize=2)
def _scorer(vocabulary: bytes) -> PrefixScores:
    return PrefixScores(piece_scores(vocabulary))


def token_count(spark: SparkSession, vocabulary: bytes, text: Column | str = "text") -> Column:
    """The number of tokens of each whole text under the unigram model of ``vocabulary``, a model file's content."""
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        return pa.array(_scorer(shared.value).count(texts.to_pylist()), pa.int64())

    return counted(text)


def vocabulary_file(folder: str | None = None) -> bytes:
    """The content of the model file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document."""
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", token_count(spark, vocabulary_file()).alias("n_tokens"))
