"""Approximate nearest neighbours by multi-index hashing of learned binary codes.

A rotation learned on a sample turns each vector into a code of one bit per
dimension: the sign after rotation. Codes are cut into bytes, and each byte is
indexed. Two codes within a Hamming radius r have at least one of their m bytes
within r // m of each other, so looking up the bytes around the query's bytes
retrieves every code within the radius. What is retrieved is ranked by the
distance of the original vectors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.tables import written
from blotter.sources.tables import read_table

#: About how many vectors the rotation and the radius are learned on.
SAMPLE_VECTORS = 10_000
#: Share of the sample's true neighbours that must lie within the radius.
WITHIN_RADIUS = 0.98
#: Vectors and queries that one task compares.
VECTOR_BLOCK, QUERY_BLOCK = 8_192, 2_048

FOUND = "query_id long, vec_id long, score double"
_BYTE_DISTANCE = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


@dataclass(frozen=True)
class CodeModel:
    """Centre and rotation of the codes, and the Hamming radius to search."""

    centre: np.ndarray
    rotation: np.ndarray
    radius: int

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """One row of bytes per vector."""
        return np.packbits((vectors - self.centre) @ self.rotation > 0, axis=1)


def distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Euclidean distances in double precision."""
    return np.sqrt(((vectors - query) ** 2).sum(axis=1))


def fit_codes(sample: np.ndarray, neighbours: int, rounds: int = 30) -> CodeModel:
    """Learn the rotation that keeps vectors closest to their signs, and the radius that covers true neighbours."""
    centre = sample.mean(axis=0)
    around = sample - centre
    _, axes = np.linalg.eigh(around.T @ around)
    turned = around @ axes
    turn, _ = np.linalg.qr(np.random.default_rng(5).standard_normal((len(axes), len(axes))))
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(turned @ turn > 0, 1.0, -1.0).T @ turned)
        turn = (left @ right).T
    model = CodeModel(centre, axes @ turn, 8 * sample.shape[1])
    codes = model.codes(sample)
    apart = []
    for i in range(0, len(sample), max(1, len(sample) // 500)):
        near = np.argsort(distances(sample, sample[i]), kind="stable")[1: neighbours + 1]
        apart.extend(np.bitwise_count(codes[near] ^ codes[i]).sum(axis=1))
    radius = math.ceil(np.quantile(apart, WITHIN_RADIUS)) if apart else model.radius
    return CodeModel(centre, model.rotation, radius)


class ByteIndex:
    """For each byte of the codes of a block, the rows that hold each value."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = codes
        self.rows = np.argsort(codes, axis=0, kind="stable")
        self.starts = np.stack([np.searchsorted(codes[self.rows[:, j], j], np.arange(257)) for j in range(codes.shape[1])])

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Rows whose code differs from ``code`` in at most ``radius`` bits."""
        found = np.zeros(len(self.codes), bool)
        for j, value in enumerate(code):
            for near in np.flatnonzero(_BYTE_DISTANCE[value] <= radius // len(code)):
                found[self.rows[self.starts[j, near]: self.starts[j, near + 1], j]] = True
        rows = np.flatnonzero(found)
        return rows[np.bitwise_count(self.codes[rows] ^ code).sum(axis=1) <= radius]


def usable(vector: Column) -> Column:
    """True for vectors that are not null or empty, have only finite numbers, and are not all zero."""
    wrong = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~wrong & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = pa.concat_arrays([c.flatten() for c in column.chunks]) if column.num_chunks else pa.array([], pa.float64())
    return flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, vec_id: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` found for each row of ``queries``, which have the same columns.

    Distance is Euclidean on the original vectors; ties go to the smaller id,
    and a row is no neighbour of its own id. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``. Vectors that are null, zero, not finite, or of
    another length than most take no part, nor do rows without an id; of rows
    repeating an id the nearest counts. Where the radius holds fewer than
    ``k`` rows of a block, that block is searched in full.
    """
    def clean(rows: DataFrame) -> DataFrame:
        return (rows.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
                .where(F.col("vec_id").isNotNull() & usable(F.col("vector"))))

    all_rows, asked = clean(vectors), clean(queries)
    size = all_rows.agg(F.mode(F.size("vector")), F.count("*")).first()
    if not size[1]:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    all_rows, asked = all_rows.where(F.size("vector") == size[0]), asked.where(F.size("vector") == size[0])
    place = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) / (1 << 20)
    sample = all_rows.where(place < SAMPLE_VECTORS / size[1]).select("vector").toArrow()
    if not sample.num_rows:
        sample = all_rows.limit(SAMPLE_VECTORS).select("vector").toArrow()
    model = fit_codes(_matrix(sample["vector"]), k)

    blocks = math.ceil(size[1] / VECTOR_BLOCK)
    query_blocks = math.ceil(max(asked.count(), 1) / QUERY_BLOCK)

    def dealt(rows: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return (rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long")))))

    def search(rows: pa.Table, wanted: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, ...]] = []
        if rows.num_rows and wanted.num_rows:
            ids, points = rows["vec_id"].to_numpy(), _matrix(rows["vector"])
            index = ByteIndex(model.codes(points))
            targets = _matrix(wanted["vector"])
            for query, target, code in zip(wanted["vec_id"].to_numpy(), targets, model.codes(targets)):
                near = index.within(code, model.radius)
                if len(near) <= k:
                    near = np.arange(len(ids))
                near = near[ids[near] != query]
                score = distances(points[near], target)
                best = np.lexsort((ids[near], score))
                best = best[np.sort(np.unique(ids[near][best], return_index=True)[1])][:k]
                out.append((np.full(len(best), query), ids[near][best], score[best]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.empty(0, np.int64)] * 2 + [np.empty(0)]
        return pa.table({"query_id": columns[0], "vec_id": columns[1], "score": columns[2]})

    keys = ["vector_block", "query_block"]
    found = (dealt(all_rows, "vector_block", blocks, "query_block", query_blocks).groupBy(*keys)
             .cogroup(dealt(asked, "query_block", query_blocks, "vector_block", blocks).groupBy(*keys))
             .applyInArrow(search, FOUND))
    found = written(found, "neighbours").groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))
