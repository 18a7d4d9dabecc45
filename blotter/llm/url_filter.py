"""URL filtering by rules, and by character models where no rule fits.

Two variable-order Markov models, of accepted and of rejected URLs, give each
character of a URL a probability after the characters before it. The mean
logarithm of their ratio is the URL's score. Everything runs on built-in column
functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.tables import written
from blotter.operators.stats import exact_quantiles
from blotter.operators.util import broadcast_if_bounded
from blotter.sources.tables import read_table

#: Verdict and start of an address: a host with all its subdomains, then the start of the path.
RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]

#: Characters that a model looks at, the predicted one included.
ORDER = 5
#: Weight of the next shorter context against one observation.
SMOOTHING = 2.0
#: Sequences of characters seen less often than this are left to shorter ones.
LEAST_SEEN = 3

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def address(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty for null and for text without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule that covers the address, or null."""
    found = []
    for _, rule in sorted(rules, key=lambda r: -len(r[1])):
        name, slash, rest = rule.partition("/")
        inside = (host == name) | F.endswith(host, F.lit("." + name))
        found.append(F.when(inside & F.startswith(path, F.lit(slash + rest)), F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def _characters(urls: DataFrame) -> DataFrame:
    """One row per character of ``address``, with the sequences of 1 to ``ORDER`` characters that end in it.

    The address starts behind ``ORDER`` - 1 blanks, so first characters have a context too.
    """
    padded = F.concat(F.lit(" " * (ORDER - 1)), F.col("address"))
    ends = F.sequence(F.lit(ORDER), F.greatest(F.length("address"), F.lit(1)) + ORDER - 1)
    return (urls.withColumn("padded", padded).withColumn("end", F.explode(ends))
            .select(*urls.columns, "end",
                    *(F.substring("padded", F.col("end") - n + 1, F.lit(n)).alias(f"last{n}")
                      for n in range(1, ORDER + 1))))


def fit_ratios(labelled: DataFrame) -> DataFrame:
    """Log ratio of the two models for each character sequence seen in ``labelled`` (``address``, ``verdict``).

    The probability of a character after a context is its share there, smoothed
    by its probability after the context without its first character.
    """
    rows = _characters(labelled)
    stacked = rows.select("verdict", F.explode(F.array(*(f"last{n}" for n in range(1, ORDER + 1)))).alias("seen"))
    counts = (stacked.groupBy("seen").agg(F.count_if(F.col("verdict") == "allow").cast("double").alias("allowed"),
                                          F.count_if(F.col("verdict") == "block").cast("double").alias("blocked"))
              .where(F.col("allowed") + F.col("blocked") >= LEAST_SEEN))
    counts = written(counts.withColumn("size", F.length("seen")), "url_sequences")
    levels, below = [], None
    for n in range(1, ORDER + 1):
        level = counts.where(F.col("size") == n).withColumn("context", F.substring("seen", 1, n - 1))
        totals = level.groupBy("context").agg(F.sum("allowed").alias("all_allowed"), F.sum("blocked").alias("all_blocked"))
        level = level.join(totals, "context")
        if below is None:
            level = level.withColumns({"low_allow": F.lit(1 / 256), "low_block": F.lit(1 / 256)})
        else:
            level = level.withColumn("shorter", F.substring("seen", 2, n)).join(
                below.select(F.col("seen").alias("shorter"), F.col("p_allow").alias("low_allow"),
                             F.col("p_block").alias("low_block")), "shorter")
        level = level.select(
            "seen",
            ((F.col("allowed") + SMOOTHING * F.col("low_allow")) / (F.col("all_allowed") + SMOOTHING)).alias("p_allow"),
            ((F.col("blocked") + SMOOTHING * F.col("low_block")) / (F.col("all_blocked") + SMOOTHING)).alias("p_block"))
        below = written(level, "url_model")
        levels.append(below)
    return written(reduce(DataFrame.union, levels).select(
        "seen", F.length("seen").alias("size"), F.log(F.col("p_allow") / F.col("p_block")).alias("ratio")), "url_ratios")


def _scored(urls: DataFrame, ratios: DataFrame) -> DataFrame:
    """Characters of ``urls`` with the ratio after the longest context known for each."""
    rows = _characters(urls)
    for n in range(ORDER, 0, -1):
        known = ratios.where(F.col("size") == n).select(F.col("seen").alias(f"last{n}"), F.col("ratio").alias(f"ratio{n}"))
        rows = rows.join(broadcast_if_bounded(known, 500_000), f"last{n}", "left")
    return rows.select(*urls.columns, "end",
                       F.coalesce(*(f"ratio{n}" for n in range(ORDER, 0, -1)), F.lit(0.0)).alias("ratio"))


def filter_urls(pages: DataFrame, rules: list[tuple[str, str]], page_id: str = "page_id",
                url: str = "url") -> DataFrame:
    """Allow or block each URL: by the longest fitting rule, else by the character models.

    The models learn from all URLs that the rules decide, but for a half that is
    held out to place the threshold: midway between the score that 95 % of the
    accepted URLs exceed and the one that 95 % of the rejected stay below.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and
    ``score`` (null where a rule decides). A URL that is null or has no address
    is scored as an empty one. Without examples of both verdicts there is
    nothing to learn, and every URL that no rule covers is allowed. Repeated
    rows stay repeated; other columns are not read.
    """
    host, path = address(F.col(url))
    read = pages.select(F.col(page_id).alias("page_id"), host.alias("host"), path.alias("path"))
    judged = read.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    verdicts = F.coalesce(*(F.when(F.col("rule") == rule, F.lit(verdict)) for verdict, rule in rules),
                          F.lit(None).cast("string"))
    judged = judged.withColumn("ruled", verdicts).withColumn("address", F.concat("host", "path"))

    known = judged.where(F.col("ruled").isNotNull()).select("address", F.col("ruled").alias("verdict"))
    half = F.pmod(F.xxhash64("address", F.lit(1)), F.lit(2))
    ratios = fit_ratios(known.where(half == 0))
    held_out = written(_scored(known.where(half == 1), ratios).groupBy("address", "verdict")
                       .agg(F.avg("ratio").alias("score")), "url_held_out")
    ends = {r["verdict"]: r for r in exact_quantiles(held_out, ["verdict"], [0.05, 0.95], "score").collect()}
    learnt = "allow" in ends and "block" in ends
    threshold = (ends["allow"]["q5"] + ends["block"]["q95"]) / 2 if learnt else float("-inf")

    # A rule's verdict needs no score, so such a row goes through with a single character.
    shown = judged.withColumn("address", F.when(F.col("ruled").isNull(), F.col("address")).otherwise(""))
    scores = (_scored(shown, ratios).groupBy("page_id", "host", "path", "rule", "ruled")
              .agg(F.avg("ratio").alias("mean"), F.count_if(F.col("end") == ORDER).cast("int").alias("rows")))
    by_model = F.when(F.col("mean") >= threshold, "allow").otherwise("block")
    return (scores.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("rows"))))
            .select("page_id", "host", "path", "rule", F.coalesce("ruled", by_model).alias("verdict"),
                    F.when(F.col("ruled").isNull(), F.col("mean")).alias("score")))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's URL under the standard rules."""
    return filter_urls(read_table(spark, data_dir, "pages"), RULES)
