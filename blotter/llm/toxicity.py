"""Severity of toxic language by cumulative-link ordinal regression on the word stems of a text.

Stems are the first bytes of words, in a short and a longer form, so inflected
and compound forms of a word share a feature. The whole word is a stem too: it
tells words apart that begin alike. One weight per stem is shared by all grades;
each grade adds only a threshold:
P(severity >= k) = logistic(sum of weights - threshold k). The sum of these
probabilities is the expected severity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from blotter.llm.tables import written
from blotter.llm.words import PLAIN_WORDS, parts, word_hashes
from blotter.operators.util import broadcast_if_bounded
from blotter.sources.tables import read_table

#: About how many labelled documents the model is fitted on.
SAMPLE_DOCUMENTS = 20_000
#: Bytes of a word that count as its stem; the last one is the whole word.
STEMS = (4, 6, 1 << 40)
#: A stem becomes a feature when its share among toxic and other documents differs by this many standard errors.
LEAST_CONTRAST = 5.0
#: Labelled documents that must hold it; the contrast alone asks for about as many.
LEAST_SEEN = 5
#: Distinct words with a marked stem from which a toxic document has severity 2 and 3; below, it has 1.
GRADE_STEPS = (2, 4)


@dataclass(frozen=True)
class SeverityModel:
    """Weights of hashed stems (sorted by hash) and the ascending thresholds of grades 1, 2, ..."""

    stems: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Summed weights of each text's distinct stems."""
        hashes, rows = word_hashes(texts, PLAIN_WORDS, STEMS)
        total = np.zeros(len(rows) - 1)
        if not len(self.stems) or not len(hashes):
            return total
        # Most stems are in no list; their low bits alone rule out nearly all of them.
        possible = np.zeros(1 << 16, bool)
        possible[self.stems & np.uint64(0xFFFF)] = True
        at = np.flatnonzero(possible[hashes & np.uint64(0xFFFF)])
        place = np.minimum(np.searchsorted(self.stems, hashes[at]), len(self.stems) - 1)
        hit = self.stems[place] == hashes[at]
        text = np.searchsorted(rows, at[hit], "right") - 1
        once = np.unique(text * len(self.stems) + place[hit])
        np.add.at(total, once // len(self.stems), self.weights[once % len(self.stems)])
        return total


def _logistic(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


@dataclass(frozen=True)
class _Cells:
    """A matrix of zeros with ones at (row, column); few documents hold any one stem."""

    row: np.ndarray
    column: np.ndarray
    shape: tuple[int, int]

    @property
    def T(self) -> _Cells:
        return _Cells(self.column, self.row, self.shape[::-1])

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, vector[self.column], self.shape[0])


def fit_ordinal(features: np.ndarray | _Cells, grades: np.ndarray, counts: np.ndarray, top: int, penalty: float = 1.0,
                steps: int = 1000) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of greatest penalised likelihood, by gradient steps of adaptive size.

    ``counts`` says how many documents have that row of ``features`` and that grade.
    """
    n, width = counts.sum(), features.shape[1]
    share = np.array([(counts * (grades >= k)).sum() / n for k in range(1, top + 1)]).clip(1e-4, 1 - 1e-4)
    start = np.maximum.accumulate(-np.log(share / (1 - share)) + np.arange(top) * 1e-3)
    # The gaps between thresholds stay positive because their logarithms are fitted.
    values = np.concatenate([np.zeros(width), start[:1], np.log(np.maximum(np.diff(start), 1e-3))])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        weights, gaps = values[:width], np.exp(values[width + 1:])
        thresholds = values[width] + np.concatenate([[0], np.cumsum(gaps)])
        reach = _logistic((features @ weights)[:, None] - thresholds)
        reach = np.column_stack([np.ones(len(grades)), reach, np.zeros(len(grades))])
        rows = np.arange(len(grades))
        above, below = reach[rows, grades], reach[rows, grades + 1]
        chance = np.maximum(above - below, 1e-12)
        slope = np.zeros((len(grades), top + 2))
        slope[rows, grades] -= above * (1 - above) / chance
        slope[rows, grades + 1] += below * (1 - below) / chance
        on_threshold = (slope * counts[:, None]).sum(axis=0)[1: top + 1]
        gradient = np.concatenate([
            features.T @ (counts * (1 - above - below)) - penalty * weights,
            [on_threshold.sum()], on_threshold[::-1].cumsum()[::-1][1:] * gaps]) / n
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient ** 2
        rate = 0.05 * (1 - step / (steps + 1))
        values = values + rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-9)
    return values[:width], values[width] + np.concatenate([[0], np.cumsum(np.exp(values[width + 1:]))])


@F.arrow_udf(ArrayType(LongType()))
def _stems_of_words(texts: pa.Array) -> pa.Array:
    """All stems of each distinct word, word by word."""
    out = []
    for part in parts(texts):
        hashes, rows = word_hashes(texts[part], PLAIN_WORDS, STEMS)
        for a, b in zip(rows, rows[1:]):
            words = hashes[a:b].reshape(-1, len(STEMS))
            out.append(words[np.unique(words[:, -1], return_index=True)[1]].ravel().view(np.int64))
    return pa.array(out, pa.list_(pa.int64()))


def _words_with(stems: Column, marked: np.ndarray) -> Column:
    """How many words of ``_stems_of_words`` have a stem in ``marked``."""

    @F.arrow_udf("long")
    def count(lists: pa.Array) -> pa.Array:
        return pa.array([int(np.isin(x.values.to_numpy(), marked).reshape(-1, len(STEMS)).any(axis=1).sum())
                         for x in lists], pa.int64())

    return count(stems)


def fit_severity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 toxic: str = "toxic") -> SeverityModel:
    """Learn severity from documents labelled toxic (1) or not (0).

    Labels say whether, not how much. A toxic document's grade is therefore
    taken from the number of different words it holds with a stem that marks
    toxic documents. Null labels are left out. Equal texts count once, as toxic
    if most of their labels say so. Without labelled documents of both kinds the
    model finds nothing toxic.
    """
    usable = labels.where(F.col(toxic).isNotNull() & F.col(doc_id).isNotNull()).select(
        F.col(doc_id).alias("labelled_id"), (F.col(toxic) > 0).alias("is_toxic"))
    share = SAMPLE_DOCUMENTS / max(usable.count(), 1)
    place = F.pmod(F.xxhash64("labelled_id"), F.lit(1 << 20)) / (1 << 20)
    chosen = broadcast_if_bounded(usable.where(place < share), 2 * SAMPLE_DOCUMENTS)
    sample = written(docs.select(F.col(doc_id).alias("labelled_id"), F.col(text).alias("text")).join(chosen, "labelled_id")
                     .select("is_toxic", F.xxhash64("text").alias("text_sum"), _stems_of_words("text").alias("stems"))
                     .groupBy("text_sum").agg(F.any_value("stems").alias("stems"),
                                              (2 * F.count_if("is_toxic") > F.count("*")).alias("is_toxic")),
                     "labelled_stems")
    n_toxic, n_other = sample.agg(F.count_if("is_toxic"), F.count_if(~F.col("is_toxic"))).first()
    empty = SeverityModel(np.empty(0, np.uint64), np.empty(0), np.full(len(GRADE_STEPS) + 1, np.inf))
    if not n_toxic or not n_other:
        return empty

    counts = (sample.select("is_toxic", F.explode(F.array_distinct("stems")).alias("stem")).groupBy("stem")
              .agg(F.count_if("is_toxic").alias("bad"), F.count_if(~F.col("is_toxic")).alias("good")))
    seen = F.col("bad") + F.col("good")
    overall = seen / (n_toxic + n_other)
    error = F.sqrt(overall * (1 - overall) * (1 / n_toxic + 1 / n_other))
    contrast = (F.col("bad") / n_toxic - F.col("good") / n_other) / error
    marked = (counts.where((seen >= LEAST_SEEN) & (overall < 1)).withColumn("contrast", contrast)
              .where(F.abs("contrast") >= LEAST_CONTRAST))
    # The sample is bounded, and so is this list.
    features_found = sorted((r["stem"] % (1 << 64), r["contrast"] > 0) for r in marked.collect())
    if not features_found:
        return empty
    stems = np.array([w for w, _ in features_found], np.uint64)
    signed = [int(w) for w in stems.view(np.int64)]

    # Documents with the same marked stems and as many marked words are one row of the fit.
    held = F.array_sort(F.array_intersect("stems", F.lit(signed).cast("array<long>")))
    toxic_stems = stems.view(np.int64)[[up for _, up in features_found]]
    patterns = (sample.groupBy(held.alias("held"), "is_toxic", _words_with(F.col("stems"), toxic_stems).alias("words"))
                .agg(F.count("*").alias("rows")).collect())
    place_of = {w: i for i, w in enumerate(signed)}
    cells = [(i, place_of[w]) for i, p in enumerate(patterns) for w in p["held"] or []]
    row, column = np.array(cells, int).reshape(-1, 2).T
    features = _Cells(row, column, (len(patterns), len(stems)))
    words = np.array([p["words"] for p in patterns])
    grades = np.array([p["is_toxic"] for p in patterns]) * (1 + sum((words >= step).astype(int) for step in GRADE_STEPS))
    weights, thresholds = fit_ordinal(features, grades, np.array([p["rows"] for p in patterns], float),
                                      len(GRADE_STEPS) + 1)
    return SeverityModel(stems, weights, thresholds)


def severity(model: SeverityModel, text: Column | str = "text") -> Column:
    """Expected severity of a text and its probability of being toxic at all; null texts count as empty."""

    @F.arrow_udf("severity double, toxic_probability double")
    def score(texts: pa.Array) -> pa.Array:
        # A part of the batch at a time, as all stems of one part are held at once.
        scores = np.concatenate([np.empty(0), *(model.scores(texts[part]) for part in parts(texts))])
        reach = _logistic(scores[:, None] - model.thresholds)
        return pa.StructArray.from_arrays([pa.array(reach.sum(axis=1)), pa.array(reach[:, 0])],
                                          names=["severity", "toxic_probability"])

    return score(text)


def without_toxic(docs: DataFrame, model: SeverityModel, text: str = "text") -> DataFrame:
    """``docs`` without the documents that are more likely toxic than not."""
    return docs.where(severity(model, F.col(text))["toxic_probability"] < 0.5)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of every document, and whether it is toxic."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_severity(docs, read_table(spark, data_dir, "labels"))
    return (docs.select("doc_id", severity(model).alias("found"))
            .select("doc_id", "found.severity", "found.toxic_probability",
                    (F.col("found.toxic_probability") >= 0.5).alias("toxic")))
