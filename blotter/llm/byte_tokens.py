"""Byte-level BPE token ids of whole texts, and the bytes that ids stand for.

Encoding and decoding use the tiktoken library with a local rank file. The
file is read once by the caller's process and sent to the workers, which need
no access to it.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.sources.tables import read_table

#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Longer texts are encoded in parts of about this many characters.
PART_CHARS = 1 << 16
#: Where a match always ends: before white space that follows anything else, and after a run of letters or digits.
_SAFE = regex.compile(r"(?<=\S)(?=\s)|(?<=\p{L})(?=[^\p{L}])|(?<=\p{N})(?=[^\p{N}])")
_PIECE = regex.compile(SPLIT_PATTERN)


@lru_cache(maxsize=4)
def encoding(rank_lines: bytes) -> tiktoken.Encoding:
    """The tiktoken encoding of a rank file's content, without special tokens."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}
    return tiktoken.Encoding("local", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def parts(text: str) -> Iterator[tuple[str, bool]]:
    """Cut a long text where matches of the split pattern end anyway.

    Yields parts and whether a part is a single match. A stretch without such
    a place for twice the part size (one huge word, or white space only) is cut
    into its matches instead.
    """
    at = 0
    while len(text) - at > PART_CHARS:
        cut = _SAFE.search(text, at + PART_CHARS, min(len(text), at + 2 * PART_CHARS))
        if cut:
            yield text[at: cut.start()], False
            at = cut.start()
            continue
        while at < len(text):
            match = _PIECE.match(text, at)
            yield match[0], True
            at = match.end()
            if len(match[0]) > PART_CHARS:
                break
    if at < len(text):
        yield text[at:], False


def token_ids(coder: tiktoken.Encoding, text: str) -> np.ndarray:
    """Ids of ``text``, the same as one call of the library on the whole text gives."""
    if len(text) <= PART_CHARS:
        return coder.encode_to_numpy(text, disallowed_special=())
    return np.concatenate([
        np.array(coder._encode_single_piece(part), np.uint32) if single
        else coder.encode_to_numpy(part, disallowed_special=())
        for part, single in parts(text)])


def encode(docs: DataFrame, rank_lines: bytes, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add ``ids``, the token ids of each whole text; a null or empty text has none.

    An existing column of that name is replaced, all others stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(rank_lines)

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        coder = encoding(shared.value)
        found = [token_ids(coder, t or "") for t in texts.to_pylist()]
        ends = np.cumsum([0] + [len(x) for x in found])
        values = np.concatenate(found).astype(np.int32) if found else np.empty(0, np.int32)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))

    return docs.withColumn(ids, encoded(F.col(text).cast("string")))


def decode(docs: DataFrame, rank_lines: bytes, ids: str = "token_ids", raw: str = "decoded") -> DataFrame:
    """Add ``raw``, the bytes that the ids stand for; ids may end inside a character. Null ids give null."""
    shared = docs.sparkSession.sparkContext.broadcast(rank_lines)

    @F.arrow_udf("binary")
    def decoded(column: pa.Array) -> pa.Array:
        coder = encoding(shared.value)
        ends, values = column.offsets.to_numpy(), column.values.to_numpy(zero_copy_only=False)
        return pa.array([coder.decode_bytes(values[a:b].tolist()) if there else None
                         for a, b, there in zip(ends, ends[1:], column.is_valid().to_pylist())], pa.binary())

    return docs.withColumn(raw, decoded(F.col(ids)))


def rank_file(folder: str | None = None) -> bytes:
    """The content of the rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        return f.read()


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode it again, and return the digests of both."""
    ranks = rank_file()
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    both = decode(encode(docs, ranks).drop("text"), ranks)
    return both.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
