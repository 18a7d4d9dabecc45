"""Offence taxonomy jobs: code lists per file, the merged taxonomy and its uses.

The taxonomy has one row per offence code, so it is bounded by the code list
(hundreds of rows) whatever the archive size; joins against it broadcast
after a checked count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.dates import with_date_parts
from blotter.functions.text import short_category
from blotter.operators import taxonomy as tx
from blotter.operators.util import broadcast_if_bounded
from blotter.plans.cleaning import (
    EXCLUDED_RAW_CATEGORIES,
    MIN_YEAR_EXCLUSIVE,
    date_parts_sql,
    kept_by_rules,
    normalized_archive,
    normalized_sql,
)
from blotter.plans.stages import stage
from blotter.session import fresh_dir
from blotter.sources import tables
from blotter.sources.csv_files import EXACT_TEXT

# Offence code lists hold a few hundred codes; far above that, joins shuffle.
MAX_TAXONOMY_ROWS = 100_000

TAXONOMY_COLUMNS = ["stat", "description", "category", "short_cat", "criminal", "misdemeanor", "violent", "weapon", "gun"]
SERVING_TAXONOMY_COLUMNS = ["stat", "description", "category", "criminal", "misdemeanor", "violent", "weapon", "gun"]


def taxonomy_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis taxonomy of ``data_dir``, computed once per application."""
    return stage(spark, data_dir, "taxonomy", lambda: tx.offence_taxonomy(tables.archive(spark, data_dir))).select(
        *TAXONOMY_COLUMNS
    )


def serving_taxonomy_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage(spark, data_dir, "serving_taxonomy",
                 lambda: tx.serving_taxonomy(taxonomy_table(spark, data_dir))).select(*SERVING_TAXONOMY_COLUMNS)


def small_taxonomy(df: DataFrame) -> DataFrame:
    """The taxonomy marked for broadcast once its size is checked."""
    return broadcast_if_bounded(df, MAX_TAXONOMY_ROWS)


def build_offence_taxonomy(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole taxonomy job: merged code list with short category and flags, as headed CSV.

    Returns the taxonomy read back from the written file with its types.
    """
    out_dir = out_dir or fresh_dir(spark, "taxonomy_csv")
    taxonomy_table(spark, data_dir).coalesce(1).write.mode("overwrite").options(**EXACT_TEXT).csv(out_dir)
    schema = "stat int, description string, category string, short_cat string, criminal int, misdemeanor int, " \
             "violent int, weapon int, gun int"
    return spark.read.schema(schema).options(**EXACT_TEXT).csv(out_dir)


def yearly_code_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (code, description, category) per archive file, with the file's count."""
    return tx.yearly_code_list(tables.archive(spark, data_dir)).select(
        "file_year", "stat", "stat_desc", "category", "codes_in_year"
    )


def build_serving_taxonomy(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Serving taxonomy (word-normalised descriptions, serving flags), written as a table."""
    out_dir = out_dir or fresh_dir(spark, "serving_taxonomy")
    serving_taxonomy_table(spark, data_dir).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir).select(*SERVING_TAXONOMY_COLUMNS)


def taxonomy_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first and last ten codes of the taxonomy in code order."""
    return tx.taxonomy_listing(taxonomy_table(spark, data_dir), 10)


def violent_incidents(raw: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Dated, kept archive lines of serious violent codes, with short category."""
    rows = with_date_parts(kept_by_rules(normalized_archive(raw.select(
        "record_id", "stat", "category", "incident_date", "deleted"))))
    rows = rows.where(F.col("year") > MIN_YEAR_EXCLUSIVE).withColumn("category", short_category(F.col("category")))
    serious = taxonomy.where((F.col("criminal") == 1) & (F.col("misdemeanor") == 0) & (F.col("violent") == 1)).select(
        "stat"
    )
    return rows.join(small_taxonomy(serious), "stat", "left_semi")


def violent_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serious violent incidents per day and short category."""
    taxonomy = taxonomy_table(spark, data_dir)
    rows = violent_incidents(tables.archive(spark, data_dir), taxonomy)
    return rows.groupBy("date", "category").agg(F.count(F.lit(1)).alias("count"))



# ---------------------------------------------------------------------------
# Independent SQL of the same results (DuckDB, tables registered as views under their names).


def _contains_any_sql(column: str, words) -> str:
    return "(" + " OR ".join(f"contains({column}, '{w}')" for w in words) + ")"


def short_category_sql(c: str) -> str:
    """DuckDB: the short category of a normalized long category."""
    return (
        f"CASE WHEN {c} = 'criminal homicide' THEN 'homicide' WHEN {c} = 'forcible rape' THEN 'rape' "
        f"WHEN {c} = 'grand theft auto' THEN 'gta' WHEN {c} = 'larceny theft' THEN 'theft' "
        f"WHEN {c} = 'offenses against family' THEN 'family' WHEN starts_with({c}, 'drunk driving') THEN 'dui' "
        f"WHEN contains({c}, 'assault') THEN 'assault' ELSE nullif(regexp_extract({c}, '\\S+', 0), '') END"
    )


OFFENCE_TAXONOMY_SQL = f"""
WITH r AS (
  SELECT stat, file_year, {normalized_sql('stat_desc')} AS stat_desc, {normalized_sql('category')} AS category
  FROM incident_archive WHERE stat IS NOT NULL
), best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY stat ORDER BY CASE WHEN file_year = {tx.LEADING_YEAR} THEN -1
           ELSE file_year END, stat_desc ASC NULLS LAST, category ASC NULLS LAST) AS rn FROM r
  ) WHERE rn = 1
)
SELECT stat, regexp_replace(stat_desc, '^\\s+|\\s+$', '', 'g') AS description, category,
  {short_category_sql('category')} AS short_cat,
  CASE WHEN stat > {tx.NON_CRIMINAL_ABOVE_STAT} OR {_contains_any_sql('stat_desc', tx.NON_CRIMINAL_WORDS)}
       THEN 0 ELSE 1 END AS criminal,
  CASE WHEN contains(stat_desc, '{tx.MISDEMEANOR_WORD}') THEN 1 ELSE 0 END AS misdemeanor,
  CASE WHEN stat < {tx.VIOLENT_BELOW_STAT} OR {_contains_any_sql('stat_desc', tx.VIOLENT_WORDS)} THEN 1 ELSE 0 END
    AS violent,
  CASE WHEN {_contains_any_sql('stat_desc', tx.WEAPON_WORDS)} THEN 1 ELSE 0 END AS weapon,
  CASE WHEN {_contains_any_sql('stat_desc', tx.GUN_WORDS)} THEN 1 ELSE 0 END AS gun
FROM best
"""

YEARLY_CODE_LIST_SQL = f"""
WITH t AS (
  SELECT DISTINCT file_year, stat, {normalized_sql('stat_desc')} AS stat_desc, {normalized_sql('category')} AS category
  FROM incident_archive WHERE stat IS NOT NULL AND stat_desc IS NOT NULL AND category IS NOT NULL
)
SELECT *, count(*) OVER (PARTITION BY file_year) AS codes_in_year FROM t
"""

TAXONOMY_LISTING_SQL = f"""
WITH t AS ({OFFENCE_TAXONOMY_SQL})
SELECT 'first' AS "end", row_number() OVER (ORDER BY stat) AS pos, stat, description, short_cat
FROM (SELECT * FROM t ORDER BY stat LIMIT 10)
UNION ALL
SELECT 'last' AS "end", row_number() OVER (ORDER BY stat DESC) AS pos, stat, description, short_cat
FROM (SELECT * FROM t ORDER BY stat DESC LIMIT 10)
"""

SERVING_TAXONOMY_SQL = f"""
WITH t AS (
  SELECT stat, regexp_replace(description, '[^A-Za-z0-9_]+', ' ', 'g') AS description, category
  FROM ({OFFENCE_TAXONOMY_SQL})
)
SELECT stat, description, category,
  CASE WHEN stat > {tx.NON_CRIMINAL_ABOVE_STAT} THEN 0 WHEN contains(description, '{tx.SERVING_FELONY_WORD}') THEN 1
       WHEN {_contains_any_sql('description', tx.SERVING_NON_CRIMINAL_WORDS)} THEN 0 ELSE 1 END AS criminal,
  CASE WHEN contains(description, '{tx.MISDEMEANOR_WORD}') THEN 1 ELSE 0 END AS misdemeanor,
  CASE WHEN {_contains_any_sql('description', tx.VIOLENT_WORDS)}
       OR stat IN ({', '.join(str(v) for v in tx.SERVING_VIOLENT_STATS)}) THEN 1 ELSE 0 END AS violent,
  CASE WHEN {_contains_any_sql('description', tx.WEAPON_WORDS)} THEN 1 ELSE 0 END AS weapon,
  CASE WHEN {_contains_any_sql('description', tx.GUN_WORDS)} THEN 1 ELSE 0 END AS gun
FROM t
"""

_BLOCKED = ", ".join("'" + c + "'" for c in EXCLUDED_RAW_CATEGORIES)

VIOLENT_DAILY_COUNTS_SQL = f"""
WITH n AS (
  SELECT record_id, stat, {normalized_sql('category')} AS category, {normalized_sql('incident_date')} AS incident_date,
         {normalized_sql('deleted')} AS deleted
  FROM incident_archive
), kept AS (
  SELECT * FROM n WHERE substring(deleted, 1, 1) = 'n' AND NOT coalesce(category IN ({_BLOCKED}), false)
), dated AS ({date_parts_sql('kept')}),
tax AS ({OFFENCE_TAXONOMY_SQL})
SELECT date, {short_category_sql('category')} AS category, count(*) AS count
FROM dated
WHERE year > {MIN_YEAR_EXCLUSIVE}
  AND stat IN (SELECT stat FROM tax WHERE criminal = 1 AND misdemeanor = 0 AND violent = 1)
GROUP BY ALL
"""
