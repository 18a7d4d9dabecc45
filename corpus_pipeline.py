"""From raw documents to token ids: the stages of a training corpus, one after the other.

Each stage takes the documents that the one before kept and returns documents
again, with all their columns; the last one returns their token ids.

An empty table gives an empty result at every stage. Null and empty texts are
clean, identical to each other, near copies of nothing, and have no tokens.
Rows with a null id are kept by the search for near copies. Long texts are
always read whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.byte_tokens import encode, rank_file
from blotter.llm.exact_duplicates import without_exact_duplicates
from blotter.llm.near_duplicates import without_near_duplicates
from blotter.llm.source_mixing import mix_sources
from blotter.llm.tables import short_batches, written
from blotter.llm.toxicity import fit_severity, without_toxic
from blotter.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not toxic by the labels' standard; without usable labels, all of them."""
    short_batches(spark)
    return without_toxic(docs, fit_severity(docs, read_table(spark, sf_dir, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the largest id of each group with the same text, repeated rows included."""
    return without_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least id of each group of near copies: four fifths of their five-word shingles in common."""
    return without_near_duplicates(docs, percent=80)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, those of small sources up to twice; a null source counts as one of its own."""
    place = ("_copy", "_block", "_position")
    return mix_sources(docs, most_repeats=2.0, place_names=place).drop(*place)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, repeated rows included; a null text has an empty list."""
    short_batches(spark)
    return encode(docs, rank_file()).select("doc_id", "source", F.size("token_ids").cast("long").alias("n_tokens"),
                                            "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", balance_sources),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each written before the next one starts."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
