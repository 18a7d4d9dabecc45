"""Distribution summaries: exact quantiles, equal-width bins and intensity levels.

Long ("tidy") inputs are used throughout: one row per (group keys, value),
usually produced by ``unpivot`` so several columns share one aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def to_long(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = (), name: str = "column_name",
            value: str = "value") -> DataFrame:
    """One row per input row and column: ``keys``, ``name``, ``value`` (as double)."""
    casted = df.select(*keys, *[F.col(c).cast("double").alias(c) for c in columns])
    return casted.unpivot(list(keys), list(columns), name, value)


QUANTILE_BUCKETS = 4096


def exact_quantiles(long: DataFrame, keys: Sequence[str], probs: Sequence[float], value: str = "value",
                    prefix: str = "q", buckets: int = QUANTILE_BUCKETS) -> DataFrame:
    """Linearly interpolated quantiles per group, as numpy's default method.

    The value at probability p is read at position (count - 1) * p of the
    sorted non-NULL values. No group is ever sorted whole:

    1. rows reduce to (value, multiplicity), a partial aggregate that
       collapses repeated values before any shuffle;
    2. distinct values fall into equal-width buckets of their group's range
       and the bucket totals (a small table) give every bucket's first rank;
    3. only the buckets holding a wanted position are ranked, each by a
       window over its own distinct values.

    Output: ``keys``, ``n`` and one column per probability named
    ``<prefix><100 * p>``.
    """
    keys = list(keys)
    if not keys:
        out = exact_quantiles(long.withColumn("_all", F.lit(0)), ["_all"], probs, value, prefix, buckets)
        return out.drop("_all")
    vc = long.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_m"))
    stats = vc.groupBy(*keys).agg(F.sum("_m").alias("_n"), F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    span = F.col("_hi") - F.col("_lo")
    bucket = F.when(span > 0, F.least(F.floor((F.col(value) - F.col("_lo")) / span * buckets), F.lit(buckets - 1)))
    vc = vc.join(F.broadcast(stats), keys, "inner").withColumn(
        "_b", F.coalesce(bucket, F.lit(0)).cast("int")
    )
    totals = vc.groupBy(*keys, "_b", "_n").agg(F.sum("_m").alias("_bm"))
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_b0", F.coalesce(F.sum("_bm").over(before), F.lit(0)))
    positions = []
    for p in probs:
        pos = (F.col("_n") - 1) * F.lit(float(p))
        positions += [F.floor(pos), F.least(F.floor(pos) + 1, F.col("_n") - 1)]
    wanted = totals.select(*keys, "_b", "_b0", F.explode(F.array(*positions)).alias("_r")).where(
        (F.col("_r") >= F.col("_b0")) & (F.col("_r") < F.col("_b0") + F.col("_bm"))
    ).select(*keys, "_b", "_b0").distinct()
    w = Window.partitionBy(*keys, "_b").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = vc.join(F.broadcast(wanted), [*keys, "_b"], "inner").withColumn(
        "_hi_r", F.col("_b0") + F.sum("_m").over(w)
    ).withColumn("_lo_r", F.col("_hi_r") - F.col("_m"))  # the value occupies ranks [_lo_r, _hi_r)
    aggs = [F.first("_n").alias("n")]
    for p in probs:
        pos = (F.col("_n") - 1) * F.lit(float(p))
        below = F.floor(pos)
        name = f"{prefix}{round(p * 100):d}"
        at_below = (F.col("_lo_r") <= below) & (below < F.col("_hi_r"))
        at_above = (F.col("_lo_r") <= below + 1) & (below + 1 < F.col("_hi_r"))
        aggs += [F.max(F.when(at_below, F.col(value))).alias(f"_{name}_a"),
                 F.max(F.when(at_above, F.col(value))).alias(f"_{name}_b"),
                 F.max(pos - below).alias(f"_{name}_f")]
    out = ranked.groupBy(*keys).agg(*aggs)
    cols = [*keys, "n"]
    for p in probs:
        name = f"{prefix}{round(p * 100):d}"
        a, b, f = F.col(f"_{name}_a"), F.col(f"_{name}_b"), F.col(f"_{name}_f")
        cols.append(F.when(f == 0, a).otherwise(a + (F.coalesce(b, a) - a) * f).alias(name))
    return out.select(*cols)


def equal_width_bin(value: str, lo: str, hi: str, k: int):
    """1-based bin of ``value`` among ``k`` equal-width bins over [lo, hi].

    The maximum lands in bin k; when lo equals hi every value is in bin 1.
    """
    v, a, b = F.col(value), F.col(lo), F.col(hi)
    raw = F.floor((v - a) / (b - a) * k).cast("int") + 1
    return F.when(b == a, F.lit(1)).otherwise(F.least(raw, F.lit(k)))


def with_bins(df: DataFrame, specs: dict[str, tuple[str, int]], by: Sequence[str] = ()) -> DataFrame:
    """Add a bin column per spec ``{out: (column, k)}`` over each ``by`` group's range.

    The ranges are one small aggregate (a row per ``by`` group), joined back
    by broadcast; without groups its single row enters the plan as literals.
    """
    by = list(by)
    aggs = []
    for out, (c, _) in specs.items():
        aggs += [F.min(c).alias(f"_{out}_lo"), F.max(c).alias(f"_{out}_hi")]
    ranges = df.groupBy(*by).agg(*aggs)
    if by:
        joined = df.join(F.broadcast(ranges), by, "inner")
    else:
        row = ranges.first()
        joined = df.withColumns({k: F.lit(row[k]).cast("double") for k in ranges.columns})
    joined = joined.withColumns({
        out: F.when(F.col(c).isNotNull(), equal_width_bin(c, f"_{out}_lo", f"_{out}_hi", k))
        for out, (c, k) in specs.items()
    })
    return joined.drop(*[f"_{out}_{e}" for out in specs for e in ("lo", "hi")])


def with_levels(counts: DataFrame, levels: int, by: Sequence[str] = (), count: str = "count",
                name: str = "level") -> DataFrame:
    """``level = ceil(levels * count / largest count)`` within each ``by`` group."""
    w = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    return counts.withColumn(name, F.ceil(levels * F.col(count) / F.max(count).over(w)).cast("int"))
