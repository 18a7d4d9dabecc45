"""Draw the documents that are most like a target corpus, by importance resampling on hashed n-grams.

Word n-grams are hashed into buckets. A bucket that is more frequent in the
target than in the documents has a positive gain, and a document's weight is
the mean gain of its n-grams. Noise from a Gumbel distribution is added to the
weights, so that taking the highest scores draws documents without replacement
in proportion to their weights' exponentials.

Line breaks separate words, so the n-grams inside a line don't depend on the
text around it. Lines repeat a lot in a corpus: the n-grams of each distinct
line of an Arrow batch are worked out once and count as often as the line
occurs. N-grams over a line's end are added text by text.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.tables import written
from blotter.llm.words import text_bytes
from blotter.sources.tables import read_table

#: ASCII characters that end a word: all but digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BUCKETS = 10_000
#: Characters of the texts whose lines are held at a time.
_SLICE = 1 << 22


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each range, one range after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def _hashed(words: pa.Array, first: np.ndarray, n: int, buckets: int) -> np.ndarray:
    """The bucket of the n words from each ``first`` on, joined by single spaces."""
    grams = words.take(pa.array(first))
    if n > 1:
        grams = pc.binary_join_element_wise(grams, *(words.take(pa.array(first + i)) for i in range(1, n)),
                                            pa.scalar(" ", words.type))
    coded = grams.dictionary_encode()
    codes = [zlib.crc32(w) % buckets for w in coded.dictionary.cast(pa.large_binary()).to_pylist()]
    return np.array(codes, np.int64)[coded.indices.to_numpy()]


class LineFeatures:
    """Buckets of the n-grams of some texts, those inside a line once per distinct line."""

    def __init__(self, texts: pa.Array, longest: int, buckets: int):
        self.buckets, self.texts = buckets, len(texts)
        # Lower-cased before the cast: Arrow garbles a slice that is cast first.
        lines = pc.split_pattern(pc.ascii_lower(texts.fill_null("")).cast(pa.large_string()), "\n")
        coded = lines.values.dictionary_encode()
        #: Which distinct line each line is, and which text it belongs to.
        self.line, self.text = coded.indices.to_numpy(), np.repeat(np.arange(len(texts)), np.diff(lines.offsets.to_numpy()))
        pieces = pc.split_pattern_regex(coded.dictionary, SEPARATORS)
        of = np.repeat(np.arange(len(pieces)), np.diff(pieces.offsets.to_numpy()))
        there = pc.not_equal(pieces.values, "").to_numpy(zero_copy_only=False)
        words, of = pieces.values.filter(pa.array(there)), of[there]
        self.line_words = np.bincount(of, minlength=len(pieces))
        # N-grams inside a line with the distinct line they belong to, and those across lines with their text.
        inside, across = [(of, _hashed(words, np.arange(len(words)), 1, buckets))], [(np.empty(0, np.int64),) * 2]
        if longest > 1:
            # All words of all texts in order, as places in the distinct lines.
            begins = np.cumsum(self.line_words) - self.line_words
            counts = self.line_words[self.line]
            place = _ranges(begins[self.line], counts)
            text, line = np.repeat(self.text, counts), np.repeat(np.arange(len(counts)), counts)
            in_order = words.take(pa.array(place))
        for n in range(2, longest + 1):
            first = np.arange(max(len(words) - n + 1, 0))
            first = first[of[first] == of[first + n - 1]]
            inside.append((of[first], _hashed(words, first, n, buckets)))
            first = np.arange(max(len(place) - n + 1, 0))
            first = first[(text[first] == text[first + n - 1]) & (line[first] != line[first + n - 1])]
            across.append((text[first], _hashed(in_order, first, n, buckets)))
        self.inside_line, self.inside = map(np.concatenate, zip(*inside))
        self.across_text, self.across = map(np.concatenate, zip(*across))

    def bucket_counts(self) -> np.ndarray:
        """How many n-grams fall into each bucket."""
        occurrences = np.bincount(self.line, minlength=len(self.line_words))
        return (np.bincount(self.inside, occurrences[self.inside_line], self.buckets).astype(np.int64)
                + np.bincount(self.across, minlength=self.buckets))

    def summed(self, of_bucket: np.ndarray) -> np.ndarray:
        """Per text, the sum of ``of_bucket`` (whole numbers below 2**53 in all) over its n-grams."""
        of_line = np.bincount(self.inside_line, of_bucket[self.inside], len(self.line_words))
        return (np.bincount(self.text, of_line[self.line], self.texts)
                + np.bincount(self.across_text, of_bucket[self.across], self.texts)).astype(np.int64)

    def words(self) -> np.ndarray:
        """Per text, its number of words."""
        return np.bincount(self.text, self.line_words[self.line], self.texts).astype(np.int64)


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Consecutive texts of about ``_SLICE`` bytes together, or one that is longer."""
    rows, at = text_bytes(texts)[1], 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(rows, rows[at] + _SLICE, "right")) - 1)
        yield texts.slice(at, to - at)
        at = to


def bucket_counts(texts: DataFrame, text: str = "text", longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many n-grams of up to ``longest`` words of all texts fall into each bucket.

    Each task sends one row per bucket at most; the driver holds ``buckets`` numbers.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in _slices(batch.column(0)):
                total += LineFeatures(part, longest, buckets).bucket_counts()
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["bucket", "n"])

    rows = (texts.select(F.col(text).cast("string")).mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    out = np.zeros(buckets, np.int64)
    for r in rows:
        out[r["bucket"]] = r["n"]
    return out


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of each bucket's share in the target over its share in the documents, rounded down.

    One is added to every count, so that no share is zero.
    """
    s_all, t_all, buckets = float(documents.sum()), float(target.sum()), len(documents)
    return np.array([math.floor(1000 * math.log((float(t) + 1) * (s_all + buckets) / ((float(s) + 1) * (t_all + buckets))))
                     for s, t in zip(documents.tolist(), target.tolist())], np.int64)


def document_weights(docs: DataFrame, gains: np.ndarray, text: str = "text", longest: int = 1) -> DataFrame:
    """``docs`` with a struct ``_found``: the number of words and of n-grams, and the mean gain rounded down."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    @F.arrow_udf("words long, features long, weight long")
    def weigh(texts: pa.Array) -> pa.Array:
        columns = [[np.empty(0, np.int64)] for _ in range(3)]
        for part in _slices(texts):
            found = LineFeatures(part, longest, len(shared.value))
            features = found.summed(np.ones(len(shared.value), np.int64))
            weight = found.summed(shared.value) // np.maximum(features, 1)
            for column, values in zip(columns, (found.words(), features, weight)):
                column.append(values)
        return pa.StructArray.from_arrays([pa.array(np.concatenate(c)) for c in columns], names=["words", "features", "weight"])

    return docs.withColumn("_found", weigh(F.col(text).cast("string")))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, seed: int = 2024, longest: int = 1,
             least_words: int = 20, buckets: int = BUCKETS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents that have ``least_words``, the likest to ``target`` with the best chances.

    Returns every row's id with ``n_features``, ``weight``, ``score`` and
    ``rank``, which is null for rows not drawn. A null or empty text has no
    n-grams and weight 0. The noise is a hash of seed and id, the same in every
    run; a null id counts as empty text. Equal scores go to the smaller id, a
    null one first; rows that repeat an id and score are ranked one after the
    other. An empty target makes frequent words unwelcome, and an empty table
    gives an empty result.
    """
    gains = bucket_gains(bucket_counts(docs, text, longest, buckets), bucket_counts(target, text, longest, buckets))
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256),
                              1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / float(1 << 32))))
    scored = written(
        document_weights(docs.select(doc_id, text), gains, text, longest)
        .select(doc_id, F.col("_found.words").alias("_words"), F.col("_found.features").alias("n_features"),
                F.col("_found.weight").alias("weight"), (F.col("_found.weight") + noise).alias("score")), "importance")

    allowed = F.col("_words") >= least_words
    wanted = scored.where(allowed).count() * percent // 100
    # Scores are thousandths of logarithms: some ten thousand different values, however many documents there are.
    levels = scored.where(allowed).groupBy("score").agg(F.count("*").alias("_here"))
    above = F.coalesce(F.sum("_here").over(Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    levels = written(levels.withColumn("_above", above).where(F.col("_above") < wanted).select("score", "_above"), "score_levels")
    lowest = levels.agg(F.min("score")).first()[0]
    possible = allowed & (F.col("score") >= lowest) if lowest is not None else F.lit(False)
    place = F.row_number().over(Window.partitionBy("score").orderBy(F.col(doc_id).asc_nulls_first())) + F.col("_above")
    drawn = scored.where(possible).join(levels, "score").withColumn("_place", place).withColumn(
        "rank", F.when(F.col("_place") <= wanted, F.col("_place")).cast("long"))
    columns = [doc_id, "n_features", "weight", "score", "rank"]
    rest = scored.where(~possible).withColumn("rank", F.lit(None).cast("long"))
    return drawn.select(*columns).unionByName(rest.select(*columns))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight and score of every document against the benchmark, and the rank of the tenth that is drawn."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
