"""Mix document sources by temperature: flatten their shares, then repeat or thin documents to match.

Each source's share of all tokens is raised to an exponent between 0 (all
sources equal) and 1 (as they are) and normalised. The exponent is found by
bisection from a goal: a least entropy of the weights, or a most number of
repetitions of any source. Spark sums over the sources at each step; the
caller's process holds only the exponent. The weights are then realised within
a token budget: a source is repeated whole as often as its budget allows, and
the rest is a part of one more pass, taken block by block in a permuted order.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.tables import written
from blotter.operators.util import broadcast_if_bounded
from blotter.sources.tables import read_table

#: Tokens that a block of the permutation holds on average.
BLOCK_TOKENS = 1_000_000
#: Blocks are dealt by hash; this odd stride, coprime to every power of two, puts them in another order.
STRIDE = 0x9E3779B1
#: Exponents tried at once: each pass over the sources' totals narrows the interval this many times.
TRIED, PASSES = 32, 7
#: Columns that tell a document's place in the mix.
PLACE = ("copy", "block", "position")


def word_count(text: Column) -> Column:
    """Words between single spaces or line breaks: a cheap stand-in for tokens. An empty text has none."""
    gaps = F.length(text) - F.length(F.translate(text, " \n", ""))
    return F.when(F.length(text) == 0, 0).otherwise(gaps + 1).cast("long")


def entropies(totals: DataFrame, exponents: list[float]) -> list[float]:
    """Entropy in nats of the sources' shares (``share``, all positive) raised to each exponent and normalised."""
    log = F.log("share")
    sums = totals.agg(*(F.sum(F.exp(log * x)) for x in exponents), *(F.sum(F.exp(log * x) * log) for x in exponents)).first()
    return [math.log(power) - x * moment / power for x, power, moment in zip(exponents, sums, sums[len(exponents):])]


def exponent_for_entropy(totals: DataFrame, least: float) -> float:
    """The largest exponent in [0, 1] whose weights have at least this share of the greatest possible entropy."""
    even, as_they_are = entropies(totals, [0.0, 1.0])
    if as_they_are >= least * even:
        return 1.0
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        step = (high - low) / TRIED
        inner = [low + step * i for i in range(1, TRIED)]
        # Entropy falls as the exponent grows.
        enough = sum(found >= least * even for found in entropies(totals, inner))
        low, high = low + step * enough, low + step * (enough + 1)
    return low


def exponent_for_repetition(smallest: float, largest: float, most: float) -> float:
    """The smallest exponent at which no source is repeated over ``most`` times as often as the least repeated one.

    A source of share p is repeated in proportion to p ** (exponent - 1), so
    the smallest and the largest source decide.
    """
    low, high = 0.0, 1.0
    if (largest / smallest) <= most:
        return low
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (low, middle) if (largest / smallest) ** (1 - middle) <= most else (middle, high)
    return high


def mixing_plan(totals: DataFrame, least_entropy: float | None = None, most_repeats: float | None = None,
                budget: int | None = None) -> DataFrame:
    """Weight, whole passes, tokens of the part pass, and number of blocks for each source.

    ``totals`` has one row per ``source`` with its ``tokens``; it is read
    several times. Of two goals, the repetition limit wins. Without a budget,
    the smallest one is taken that keeps every document at least once. A source
    without tokens gets no weight and goes through whole once.
    """
    total = totals.agg(F.sum("tokens")).first()[0] or 0
    shares = totals.withColumn("share", F.col("tokens") / F.lit(float(total or 1)))
    present = shares.where("tokens > 0")
    smallest, largest = present.agg(F.min("share"), F.max("share")).first()
    exponent, power = 1.0, 1.0
    if total:
        if least_entropy is not None:
            exponent = exponent_for_entropy(present, least_entropy)
        if most_repeats is not None:
            exponent = max(exponent if least_entropy is not None else 0.0,
                           exponent_for_repetition(smallest, largest, most_repeats))
        power = present.agg(F.sum(F.pow("share", F.lit(exponent)))).first()[0]
        if budget is None:
            # The largest source has the least weight for its size; it goes through whole once.
            budget = total * power * largest ** (1 - exponent)
    has_tokens = F.coalesce(F.col("tokens") > 0, F.lit(False))
    weight = F.when(has_tokens, F.pow("share", F.lit(exponent)) / power).otherwise(0.0)
    # A part pass of less than a millionth is rounding of a whole one.
    due = F.when(has_tokens, F.col("weight") * F.lit(float(budget or 0)) / F.col("tokens") + 1e-6).otherwise(1.0)
    part = F.col("due") - F.floor("due")
    blocks = F.pow(F.lit(2.0), F.greatest(F.lit(0), F.ceil(F.log2(F.greatest("tokens", F.lit(1)) / BLOCK_TOKENS))))
    return shares.withColumn("weight", weight).withColumn("due", due).select(
        "source", F.coalesce("tokens", F.lit(0)).alias("tokens"), "weight", F.floor("due").alias("passes"),
        F.when(part > 2e-6, F.floor(part * F.col("tokens"))).otherwise(0).alias("rest"),
        F.coalesce(blocks, F.lit(1)).cast("long").alias("blocks"))


def _block(place: Column, blocks: Column) -> Column:
    """A document's block by its rank in the permutation; an odd stride visits a power of two of blocks once each."""
    return F.pmod(F.pmod(place, blocks) * STRIDE + F.lit(7), blocks)


def mix_sources(docs: DataFrame, least_entropy: float | None = None, most_repeats: float | None = None,
                budget: int | None = None, doc_id: str = "doc_id", source: str = "source", text: str = "text",
                tokens: str | None = None, place_names: tuple[str, str, str] = PLACE) -> DataFrame:
    """``docs`` with each document repeated as the mix asks, and its place in the mix.

    Sizes are taken from the column ``tokens``, or else are numbers of words.
    Three columns are added, named by ``place_names`` and replacing any of these
    names: ``copy``, the number of the repetition; ``block``, the rank of the document's block in the
    permutation of its source's blocks; and ``position``, which orders the
    documents of a block. Sorted by them, a source's documents stand in the
    order in which they are taken: whole passes first, then the part pass.

    A null source is a source of its own. A document with a null or empty text,
    or a null or negative number of tokens, counts as none and goes with every
    whole pass. Rows that repeat an id are taken or left together. The last
    document of a part pass is the last that fits whole. An empty table gives an
    empty result.
    """
    size = F.col(tokens).cast("long") if tokens else word_count(F.col(text))
    key, size = F.col(doc_id).cast("string"), F.greatest(size, F.lit(0).cast("long"))
    counted = written(docs.select(F.col(source).cast("string").alias("source"), F.xxhash64(key).alias("place"),
                                  size.alias("tokens")), "document_tokens")
    totals = written(counted.groupBy("source").agg(F.sum("tokens").alias("tokens")), "source_tokens")
    plan = broadcast_if_bounded(written(mixing_plan(totals, least_entropy, most_repeats, budget), "plan"), 100_000)

    named = plan.select(F.col("source").alias("of"), "passes", "rest", "blocks")
    placed = counted.join(named, counted["source"].eqNullSafe(F.col("of"))).withColumn("block", _block(F.col("place"), F.col("blocks")))
    blocks = placed.where("rest > 0").groupBy("of", "rest", "block").agg(F.sum("tokens").alias("held"))
    upto = F.sum("held").over(Window.partitionBy("of").orderBy("block"))
    # The first block that the part pass cannot take whole, and what is left for it.
    cut = (blocks.withColumn("upto", upto).where(F.col("upto") > F.col("rest")).groupBy("of")
           .agg(F.min(F.struct("block", (F.col("rest") - F.col("upto") + F.col("held")).alias("left"))).alias("cut"))
           .select(F.col("of").alias("cut_of"), F.col("cut.block").alias("cut_block"), "cut.left"))
    cut = broadcast_if_bounded(written(cut, "cut_blocks"), 100_000)
    inside = (placed.where("rest > 0").join(cut, placed["of"].eqNullSafe(cut["cut_of"]) & (F.col("block") == F.col("cut_block")))
              .groupBy("of", "left", "place").agg(F.sum("tokens").alias("tokens")))
    used = F.sum("tokens").over(Window.partitionBy("of").orderBy("place"))
    last = (inside.withColumn("used", used).where(F.col("used") <= F.col("left"))
            .groupBy("of").agg(F.max("place").alias("last_place")))
    ends = cut.join(last, cut["cut_of"].eqNullSafe(last["of"]), "left").select("cut_of", "cut_block", "last_place")
    full = written(named.join(ends, named["of"].eqNullSafe(ends["cut_of"]), "left")
                   .select("of", "passes", "rest", "blocks", "cut_block", "last_place"), "mix").select(
        F.struct("passes", "rest", "blocks", "cut_block", "last_place").alias("_mix"), F.col("of").alias("_of"))

    joined = docs.join(broadcast_if_bounded(full, 100_000), docs[source].cast("string").eqNullSafe(F.col("_of")))
    mix, place = F.col("_mix"), F.xxhash64(key)
    block = _block(place, mix["blocks"])
    more = (mix["rest"] > 0) & (mix["cut_block"].isNull() | (block < mix["cut_block"])
                                | ((block == mix["cut_block"]) & F.coalesce(place <= mix["last_place"], F.lit(False))))
    copies = (mix["passes"] + more.cast("long")).cast("int")
    kept = [docs[c] for c in docs.columns if c not in place_names]
    return (joined.withColumn("_copies", copies).where("_copies > 0")
            .select(*kept, F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias(place_names[0]),
                    block.alias(place_names[1]), place.alias(place_names[2])))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents a mix of nine tenths of the greatest entropy takes, within the corpus's own size, and how often."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    size = docs.agg(F.sum(word_count(F.col("text")))).first()[0] or 0
    return mix_sources(docs, least_entropy=0.9, budget=size).select("doc_id", "source", *PLACE)
