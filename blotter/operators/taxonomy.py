"""Offence taxonomy: per-year code lists, the merged code table and its flags.

Two rule sets flag a code from its description. The analysis set feeds the
feature table; the serving set curates the dashboard's fact table. They differ
on purpose (the serving set honours ``felon`` and the 340-360 code range, the
analysis set the code range below 62) and are kept apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.text import (
    contains_any,
    normalize_description,
    normalize_text,
    short_category,
    strip_whitespace,
)

# Year whose wording wins over all others when merging the yearly code lists;
# the remaining years follow in ascending order.
LEADING_YEAR = 2017

# Analysis rule set: description keywords.
NON_CRIMINAL_WORDS = ["non-criminal", "accident", "suicide", "person dead"]
VIOLENT_WORDS = ["violence", "by force", "assault", "abuse", "hit and run", "hate", "arson", "kidnapping", "vandalism"]
WEAPON_WORDS = ["weapon", "gun", "knife", "firearm", "shooting"]
GUN_WORDS = ["gun", "firearm", "shooting"]
MISDEMEANOR_WORD = "misd"
VIOLENT_BELOW_STAT = 62
NON_CRIMINAL_ABOVE_STAT = 700

# Serving rule set: additional keywords and codes.
SERVING_FELONY_WORD = "felon"
SERVING_NON_CRIMINAL_WORDS = [
    "non criminal", "non-criminal", "accident", "suicide", "person dead", "drunk", "disorderly", "misd",
]
SERVING_VIOLENT_STATS = [340, 341, 342, 343, 344, 345, 350, 360]


def yearly_code_list(raw: DataFrame) -> DataFrame:
    """Distinct (file_year, stat, stat_desc, category) with each year's count of triples."""
    triples = (
        raw.select(
            "file_year",
            "stat",
            normalize_text("stat_desc").alias("stat_desc"),
            normalize_text("category").alias("category"),
        )
        .where(F.col("stat").isNotNull() & F.col("stat_desc").isNotNull() & F.col("category").isNotNull())
        .distinct()
    )
    # Distinct triples are bounded by the code list of a year, not by the rows.
    w = Window.partitionBy("file_year")
    return triples.withColumn("codes_in_year", F.count(F.lit(1)).over(w))


def year_priority(file_year: Column, leading_year: int = LEADING_YEAR) -> Column:
    """Sort key of file years: the leading year first, then ascending years."""
    return F.when(file_year == leading_year, F.lit(-1)).otherwise(file_year)


def merge_code_lists(raw: DataFrame, leading_year: int = LEADING_YEAR) -> DataFrame:
    """One row per code: description and category from the highest-priority year.

    Within that year the smallest description, then the smallest category wins.
    The archive is first reduced to its distinct wordings, so that only these
    are normalised and compared.
    """
    wordings = raw.select("stat", "file_year", "stat_desc", "category").where(F.col("stat").isNotNull()).distinct()
    rows = wordings.select(
        "stat",
        "file_year",
        normalize_text("stat_desc").alias("stat_desc"),
        normalize_text("category").alias("category"),
    )
    order = F.struct(
        year_priority(F.col("file_year"), leading_year),
        F.col("stat_desc").isNull(),
        F.col("stat_desc"),
        F.col("category").isNull(),
        F.col("category"),
    )
    best = rows.groupBy("stat").agg(F.min_by(F.struct("stat_desc", "category"), order).alias("v"))
    return best.select("stat", F.col("v.stat_desc").alias("stat_desc"), F.col("v.category").alias("category"))


def analysis_flags(stat: Column, desc: Column) -> dict[str, Column]:
    """criminal, misdemeanor, violent, weapon and gun by the analysis rules."""
    return {
        "criminal": F.when(stat > NON_CRIMINAL_ABOVE_STAT, 0)
        .when(contains_any(desc, NON_CRIMINAL_WORDS), 0)
        .otherwise(1)
        .cast("int"),
        "misdemeanor": F.when(desc.contains(MISDEMEANOR_WORD), 1).otherwise(0).cast("int"),
        "violent": F.when((stat < VIOLENT_BELOW_STAT) | contains_any(desc, VIOLENT_WORDS), 1).otherwise(0).cast("int"),
        "weapon": F.when(contains_any(desc, WEAPON_WORDS), 1).otherwise(0).cast("int"),
        "gun": F.when(contains_any(desc, GUN_WORDS), 1).otherwise(0).cast("int"),
    }


def serving_flags(stat: Column, desc: Column) -> dict[str, Column]:
    """criminal, misdemeanor, violent, weapon and gun by the serving rules."""
    return {
        "criminal": F.when(stat > NON_CRIMINAL_ABOVE_STAT, 0)
        .when(desc.contains(SERVING_FELONY_WORD), 1)
        .when(contains_any(desc, SERVING_NON_CRIMINAL_WORDS), 0)
        .otherwise(1)
        .cast("int"),
        "misdemeanor": F.when(desc.contains(MISDEMEANOR_WORD), 1).otherwise(0).cast("int"),
        "violent": F.when(contains_any(desc, VIOLENT_WORDS) | stat.isin(SERVING_VIOLENT_STATS), 1)
        .otherwise(0)
        .cast("int"),
        "weapon": F.when(contains_any(desc, WEAPON_WORDS), 1).otherwise(0).cast("int"),
        "gun": F.when(contains_any(desc, GUN_WORDS), 1).otherwise(0).cast("int"),
    }


def offence_taxonomy(raw: DataFrame, leading_year: int = LEADING_YEAR) -> DataFrame:
    """The analysis taxonomy: stat, description, category, short_cat and five flags."""
    merged = merge_code_lists(raw, leading_year)
    desc = F.col("stat_desc")
    return merged.select(
        "stat",
        strip_whitespace(desc).alias("description"),
        "category",
        short_category(F.col("category")).alias("short_cat"),
        *[c.alias(k) for k, c in analysis_flags(F.col("stat"), desc).items()],
    )


def serving_taxonomy(taxonomy: DataFrame) -> DataFrame:
    """The serving taxonomy: word-normalised descriptions and the serving flags."""
    desc = normalize_description(F.col("description"))
    return taxonomy.select(
        "stat",
        desc.alias("description"),
        "category",
    ).select("stat", "description", "category", *[c.alias(k) for k, c in serving_flags(F.col("stat"), F.col("description")).items()])


def weapon_kind_flags(desc: Column) -> dict[str, Column]:
    """Incident-level gun, knife and weapon flags from a description."""
    return {
        "weapon": F.when(desc.contains("weapon"), 1).otherwise(0).cast("int"),
        "gun": F.when(desc.contains("gun") | desc.contains("shooting"), 1).otherwise(0).cast("int"),
        "knife": F.when(desc.contains("knife"), 1).otherwise(0).cast("int"),
    }


def taxonomy_listing(taxonomy: DataFrame, n: int = 10) -> DataFrame:
    """The first and last n codes in code order; pos counts from each end.

    Both ends are small top-k selections (``TakeOrderedAndProject``).
    """
    cols = ["stat", "description", "short_cat"]
    first = taxonomy.select(*cols).orderBy(F.col("stat").asc_nulls_last()).limit(n)
    last = taxonomy.select(*cols).orderBy(F.col("stat").desc_nulls_last()).limit(n)
    wf = Window.orderBy(F.col("stat").asc_nulls_last())
    wl = Window.orderBy(F.col("stat").desc_nulls_last())
    return first.select(F.lit("first").alias("end"), F.row_number().over(wf).alias("pos"), *cols).unionByName(
        last.select(F.lit("last").alias("end"), F.row_number().over(wl).alias("pos"), *cols)
    )
