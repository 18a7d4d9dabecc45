"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.tables import written


def _hang_on_least(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link each vertex's neighbours to the least vertex around it (``a`` > ``b`` in and out)."""
    ends = links.select("a", "b")
    if both_ways:
        ends = ends.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = ends.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
    moved = ends.join(least, "a")
    kept = moved.where(F.col("b") > F.col("a")) if both_ways else moved.where(F.col("b") != F.col("low"))
    out = kept.select(F.col("b").alias("a"), F.col("low").alias("b"))
    own = least.where(F.col("a") != F.col("low")).select("a", F.col("low").alias("b"))
    return out.union(own).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The least vertex reachable from each linked vertex.

    ``links`` has integer columns ``a`` and ``b``; direction, repeats, self
    links and nulls do not matter. Returns ``id`` and ``component`` for every
    vertex that has a link to another one; an empty table gives an empty one.

    Large-star and small-star steps alternate until every component is a star
    around its least vertex. A step never has more links than the one before,
    and the number of steps grows with the logarithm of a component's size.
    """
    links = links.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = written(links, "links")
    seen = None
    while True:
        links = written(_hang_on_least(_hang_on_least(links, True), False), "links")
        # Equal tables have equal sums; a star is a fixed point of both steps.
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        seen = state
