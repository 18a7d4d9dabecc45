"""Near-duplicate documents by banded MinHash, odd sketches and exact confirmation.

A document is the set of its distinct five-word shingles. Two documents are
linked when their sets' Jaccard similarity reaches the threshold, and linked
documents form groups.

1. One pass over the texts gives each document its MinHash samples. Runs of
   samples (bands) become bucket keys. All samples are also folded into an odd
   sketch: a bitmap in which each sample flips one bit.
2. Documents with the same set are one from here on, so large groups of copies
   cost no comparisons.
3. Every document is compared with the first document of one of its buckets,
   then with the first documents of the others where that left them in different
   groups. Sketches decide first: the XOR of two odd sketches has few bits set
   when the sets are very similar. What passes is confirmed on the full sets.
4. Buckets that still hold more than one group are searched for links between
   the groups, in pieces of bounded size.

No step emits all pairs of a bucket, and no bucket is cut short.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.components import connected_components
from blotter.llm.tables import possibly_among, without, written
from blotter.llm.words import mix, parts, shingle_hashes, word_hashes
from blotter.sources.tables import read_table

SHINGLE_WORDS = 5
BAND_ROWS = 6
#: Chance that a pair exactly at the threshold shares no bucket.
MISS = 1e-5
SKETCH_BITS = 512
#: Documents, and shingles of all of them, in a piece of a bucket; the search between groups takes two pieces at a time.
PIECE_DOCUMENTS, PIECE_SHINGLES = 512, 1_000_000

SIGNATURE = ("doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, sketch array<long>")


def band_count(threshold: float) -> int:
    """Bands needed so that a pair at ``threshold`` is missed with probability ``MISS`` at most."""
    return math.ceil(math.log(MISS) / math.log1p(-(threshold ** BAND_ROWS)))


def sketch_limit(threshold: float, samples: int) -> int:
    """Most differing sketch bits that a pair at the threshold can show.

    Five standard deviations of the sampled similarity are allowed for, plus
    five of the number of differing bits, so a true link fails this test with
    a probability below one in a million.
    """
    differing = samples * min(1.0, 1 - threshold + 5 * math.sqrt(threshold * (1 - threshold) / samples))
    bits = SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** (2 * differing))
    return math.ceil(bits + 5 * math.sqrt(SKETCH_BITS) / 4)


def _min_samples(shingles: np.ndarray, factors: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(values), 4096):
        part = np.multiply.outer(factors, values[at: at + 4096]) + shifts[:, None]
        np.minimum(least, part.min(axis=1), out=least)
    return least


def _odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Parity bitmaps, as rows of 64-bit words: sample i with value v flips bit h(i, v)."""
    n, k = samples.shape
    bits = mix(samples.astype(np.uint64) + (np.arange(k, dtype=np.uint64) << np.uint64(32))) % np.uint64(SKETCH_BITS)
    flat = (np.arange(n, dtype=np.int64)[:, None] * SKETCH_BITS + bits.astype(np.int64)).ravel()
    odd = (np.bincount(flat, minlength=n * SKETCH_BITS) & 1).astype(np.uint8)
    return np.packbits(odd).view(np.int64).reshape(n, SKETCH_BITS // 64)


def _list_column(values: np.ndarray) -> pa.Array:
    n, width = values.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * width), pa.array(values.ravel()))


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows (id, text) in batches of bounded size, as the words and sets of a whole batch are held at once."""
    for batch in batches:
        for part in parts(batch.column(1)):
            yield batch.slice(part.start, part.stop - part.start)


def signatures(docs: DataFrame, threshold: float, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: set size, two checksums of its set, band keys and odd sketch."""
    bands = band_count(threshold)
    draw = np.random.default_rng(20_011)
    factors = draw.integers(0, 1 << 32, bands * BAND_ROWS, dtype=np.uint32) | np.uint32(1)
    shifts = draw.integers(0, 1 << 32, bands * BAND_ROWS, dtype=np.uint32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salts = mix(np.arange(1, BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)
        for batch in _small(batches):
            words, rows = word_hashes(batch.column(1), safe=True)
            n = len(rows) - 1
            sizes, sums = np.zeros(n, np.int64), np.zeros((2, n), np.uint64)
            samples = np.zeros((n, bands * BAND_ROWS), np.uint32)
            for i in range(n):
                shingles = shingle_hashes(words[rows[i]: rows[i + 1]], SHINGLE_WORDS)
                sizes[i] = len(shingles)
                if len(shingles):
                    sums[0, i] = shingles.sum(dtype=np.uint64)
                    sums[1, i] = mix(shingles + np.uint64(7)).sum(dtype=np.uint64)
                    samples[i] = _min_samples(shingles, factors, shifts)
            runs = samples.reshape(n, bands, BAND_ROWS).astype(np.uint64)
            keys = mix((runs * salts).sum(axis=2, dtype=np.uint64) + np.arange(bands, dtype=np.uint64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)),
                 _list_column(keys.view(np.int64)), _list_column(_odd_sketches(samples))],
                names=["doc_id", "n_shingles", "set_a", "set_b", "bands", "sketch"])

    return docs.select(F.col(doc_id).cast("long"), F.col(text).cast("string")).mapInArrow(run, SIGNATURE)


def shingle_sets(docs: DataFrame) -> DataFrame:
    """The full set of each document (``doc_id``, ``text``) as an array of 64-bit shingle hashes, and its checksum."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches):
            words, rows = word_hashes(batch.column(1), safe=True)
            sets = [shingle_hashes(words[rows[i]: rows[i + 1]], SHINGLE_WORDS) for i in range(len(rows) - 1)]
            ends = np.cumsum([0] + [len(s) for s in sets])
            values = np.concatenate(sets).view(np.int64) if sets else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([int(s.sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))],
                names=["doc_id", "set_a", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, set_a long, shingles array<long>")


def _may_match(a: Column, b: Column, size_a: Column, size_b: Column, percent: int, limit: int) -> Column:
    """Sizes allow the similarity, and the sketches differ in few enough bits."""
    sizes = F.least(size_a, size_b) * 100 >= F.greatest(size_a, size_b) * percent
    differing = F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y)).cast("int")),
                            F.lit(0), lambda total, n: total + n)
    return sizes & (differing <= limit)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) whose full sets reach the similarity."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(left, "a").join(right, "b")
            .where(both * 100 >= (F.size("set_a") + F.size("set_b") - both) * percent)
            .select("a", "b").distinct())


def _overlap(a: np.ndarray, b: np.ndarray) -> int:
    """Common elements of two sorted sets."""
    return int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())


def _links_between(rows: pa.Table, percent: int, limit: int) -> np.ndarray:
    """Links between documents of different groups in two pieces of a bucket."""
    band, two_pieces = rows["band"][0].as_py(), rows["p"][0] != rows["q"][0]
    pieces = rows["own"].to_numpy()
    ids, sizes, groups = (rows[c].to_numpy().copy() for c in ("doc_id", "n_shingles", "component"))
    sketches, bands = (np.stack(rows[c].to_numpy()) for c in ("sketch", "bands"))
    sets = [x.view(np.uint64) for x in rows["shingles"].to_numpy()]
    found = []
    for i in range(len(ids) - 1):
        rest = slice(i + 1, None)
        small, large = np.minimum(sizes[rest], sizes[i]), np.maximum(sizes[rest], sizes[i])
        near = np.flatnonzero((groups[rest] != groups[i]) & (small * 100 >= large * percent)) + i + 1
        near = near[np.bitwise_count(sketches[near] ^ sketches[i]).sum(axis=1) <= limit]
        if two_pieces:
            near = near[pieces[near] != pieces[i]]
        # Two documents meet in several buckets; the first one decides.
        near = near[~(bands[near, :band] == bands[i, :band]).any(axis=1)]
        for j in near:
            if groups[i] != groups[j]:
                both = _overlap(sets[i], sets[j])
                if both * 100 >= (sizes[i] + sizes[j] - both) * percent:
                    found.append((ids[i], ids[j]))
                    groups[groups == groups[j]] = groups[i]
    return np.array(found, np.int64).reshape(-1, 2)


def _search_between_groups(members: DataFrame, percent: int, limit: int) -> DataFrame:
    """Links (``a``, ``b``) between different groups within a bucket, enough to join all groups that have one.

    ``members`` has ``key``, ``band``, ``pieces`` (how many pieces the bucket
    is dealt into) and, per document, ``doc_id``, ``component`` and its
    signature and set. Only confirmed links leave a task.
    """
    own = F.pmod(F.xxhash64("doc_id"), F.col("pieces"))
    fields = ["own", "band", "doc_id", "n_shingles", "component", "sketch", "bands", "shingles"]
    dealt = (members.withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)))
             .select("key", F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q"), *fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[pa.RecordBatch] = []
        last = None

        def out() -> pa.RecordBatch:
            links = _links_between(pa.Table.from_batches(kept), percent, limit)
            return pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch.column(i).to_numpy() for i in range(3)], axis=1)
            cuts = [int(c) + 1 for c in np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1))]
            for at, to in zip([0, *cuts], [*cuts, len(keys)]):
                if last is not None and last != tuple(keys[at]):
                    yield out()
                    kept = []
                last = tuple(keys[at])
                kept.append(batch.slice(at, to - at))
        if kept:
            yield out()

    return dealt.repartition("key", "p", "q").sortWithinPartitions("key", "p", "q").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of documents linked by ``percent`` per cent shared shingles or more.

    Words are runs of non-space characters with A-Z in lower case. A text of
    one to four words is one shingle. Returns ``doc_id``, ``n_shingles``,
    ``component_id`` (the least id reachable over links) and ``kept`` (true for
    that least document). Documents without words or with a null text have no
    shingles and are linked with nothing. Rows repeating an id are returned as
    often as they come. A null id is never linked and always kept, with a null
    component. Texts that share an id are one document, linked by any of them.
    Other columns of ``docs`` are not touched, and an empty table
    gives an empty result.
    """
    threshold = percent / 100
    limit = sketch_limit(threshold, band_count(threshold) * BAND_ROWS)
    signed = written(signatures(docs, threshold, doc_id, text), "signatures")
    usable = signed.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())

    # Equal sets are one: only their least document goes on.
    same_set = ["n_shingles", "set_a", "set_b"]
    copies = written(usable.groupBy(*same_set).agg(F.min("doc_id").alias("first_id"), F.count("*").alias("rows"))
                     .where("rows > 1").drop("rows"), "copies")
    twins = usable.join(copies, same_set).where(F.col("doc_id") != F.col("first_id")).select(
        F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    twins = written(twins, "twins")
    # An id may come with several texts: they are told apart by the checksum of their sets.
    first = copies.select(*same_set, "first_id")
    single = written(usable.join(first, same_set, "left").where(F.coalesce(F.col("doc_id") == F.col("first_id"), F.lit(True)))
                     .select("doc_id", "set_a", "n_shingles", "bands", "sketch").dropDuplicates(["doc_id", "set_a"]), "single")

    entries = single.select("doc_id", "set_a", "n_shingles", F.posexplode("bands").alias("band", "key"))
    buckets = written(entries.groupBy("key").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("rows"),
                                                 F.sum("n_shingles").alias("held"))
                      .where("rows > 1"), "buckets")
    members = written(entries.drop("n_shingles").join(buckets, "key"), "members")

    # The full sets of the documents that share a bucket with another one.
    shared = written(members.select("doc_id").distinct(), "shared")
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    maybe, _ = possibly_among(texts, F.col("doc_id"), shared, F.col("doc_id"))
    sets = written(shingle_sets(maybe.join(shared, "doc_id", "left_semi")).dropDuplicates(["doc_id", "set_a"]), "sets")
    about = single.select("doc_id", "n_shingles", "sketch")

    def linked(pairs: DataFrame) -> DataFrame:
        close = (pairs.join(about.toDF("a", "size_a", "sketch_a"), "a").join(about.toDF("b", "size_b", "sketch_b"), "b")
                 .where(_may_match(F.col("sketch_a"), F.col("sketch_b"), F.col("size_a"), F.col("size_b"), percent, limit))
                 .select("a", "b").distinct())
        return written(_confirmed(close, sets, percent), "confirmed")

    def placed(links: DataFrame) -> DataFrame:
        groups = connected_components(links)
        firsts = groups.toDF("first_id", "first_component")
        return written(members.join(groups, members["doc_id"] == groups["id"], "left").join(firsts, "first_id", "left")
                       .select("key", "band", "rows", "held", "doc_id", "set_a", "first_id", F.coalesce("component", "doc_id").alias("component"),
                               F.coalesce("first_component", "first_id").alias("first_component")), "placed")

    links = linked(members.groupBy(F.col("doc_id").alias("a")).agg(F.min("first_id").alias("b")).where("a != b"))
    links = links.union(linked(placed(links).where("component != first_component")
                               .select(F.col("doc_id").alias("a"), F.col("first_id").alias("b")).distinct()))

    # Buckets whose documents are not all in one group yet may hold further links.
    grouped = placed(links)
    mixed = (grouped.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low != high").select("key"))
    # With two documents, the comparison with the first one was the only one to make.
    pieces = F.greatest(F.ceil(F.col("rows") / PIECE_DOCUMENTS), F.ceil(F.col("held") / PIECE_SHINGLES))
    open_members = (grouped.where("rows > 2").join(mixed, "key").withColumn("pieces", pieces)
                    .join(single, ["doc_id", "set_a"]).join(sets, ["doc_id", "set_a"]))
    more = written(_search_between_groups(open_members.drop("rows", "held"), percent, limit), "confirmed")

    all_links = links.union(more).union(twins)
    final = connected_components(all_links)
    return (signed.join(final, signed["doc_id"] == final["id"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def without_near_duplicates(docs: DataFrame, percent: int = 80, doc_id: str = "doc_id",
                            text: str = "text") -> DataFrame:
    """``docs`` with the least document of each group of near copies; rows sharing an id stay or go together."""
    dropped = near_duplicates(docs, percent, doc_id, text).where(~F.col("kept"))
    return without(docs, docs[doc_id].cast("long"), dropped, F.col("doc_id"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their five-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), percent=85)
