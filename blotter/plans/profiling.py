"""Profiles of the raw archive: value frequencies, cardinalities and drift.

These jobs read every archive line and are dominated by one scan; each
computes all of its measures in a single grouped aggregate (columns are
unpivoted into rows first) instead of one pass per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.text import normalize_text
from blotter.plans.cleaning import normalized_sql
from blotter.sources import tables

PROFILE_COLUMNS = ["category", "stat", "stat_desc", "reporting_district", "source_seq", "gang_related", "deleted"]
APPROX_COLUMNS = ["incident_id", "address", "stat_desc", "city"]
BASE_YEAR = 2010


def normalized_long(raw: DataFrame, columns: list[str], keys: list[str] = ()) -> DataFrame:
    """(keys, column_name, value) with values as normalized text; NULLs dropped."""
    keys = list(keys)
    texts = raw.select(*keys, *[normalize_text(F.col(c).cast("string")).alias(c) for c in columns])
    return texts.unpivot(keys, columns, "column_name", "value").where(F.col("value").isNotNull())


def top_values(long: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent values per column (ties by value), ranked from 1.

    The ranking window keeps k rows per column, which the planner runs as a
    per-partition group limit before the shuffle.
    """
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("column_name").orderBy(F.desc("count"), F.col("value").cast("binary"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("column_name", "rank", "value", "count")


def top_values_per_column(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Ten most frequent normalized values of each descriptive archive column."""
    return top_values(normalized_long(tables.archive(spark, data_dir), PROFILE_COLUMNS), k)


def distinct_counts_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct normalized values of each descriptive column per archive file."""
    raw = tables.archive(spark, data_dir).select(
        "file_year", *[normalize_text(F.col(c).cast("string")).alias(c) for c in PROFILE_COLUMNS]
    )
    return raw.groupBy("file_year").agg(*[F.count_distinct(c).alias(c) for c in PROFILE_COLUMNS])


def approx_distinct_profile(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts of high-cardinality columns per archive file.

    Each estimate keeps a fixed-size sketch per group, so memory does not grow
    with the data; rsd 0.01 keeps errors well inside 5%.
    """
    raw = tables.archive(spark, data_dir).select(
        "file_year", *[normalize_text(c).alias(c) for c in APPROX_COLUMNS]
    )
    return raw.groupBy("file_year").agg(
        *[F.approx_count_distinct(c, rsd).cast("double").alias(c) for c in APPROX_COLUMNS]
    )


def category_drift(spark: SparkSession, data_dir: str, base_year: int = BASE_YEAR) -> DataFrame:
    """Each file's category set against the base year's: common, extra and missing.

    Distinct (file, category) pairs are few. The base year's set, bounded by
    the category vocabulary, enters the plan as a literal array.
    """
    cats = tables.archive(spark, data_dir).select("file_year", normalize_text("category").alias("category")).where(
        F.col("category").isNotNull()
    ).distinct()
    per_file = cats.groupBy("file_year").agg(F.array_sort(F.collect_set("category")).alias("_set"))
    base_row = per_file.where(F.col("file_year") == base_year).first()
    files = tables.archive(spark, data_dir).select("file_year").distinct()
    joined = files.join(per_file, "file_year", "left")
    own = F.coalesce(F.col("_set"), F.array().cast("array<string>"))
    basecol = _literal_set(base_row["_set"] if base_row else [])
    return joined.select(
        "file_year",
        F.size(F.array_intersect(own, basecol)).cast("long").alias("common"),
        F.array_sort(F.array_except(own, basecol)).alias("extra"),
        F.array_sort(F.array_except(basecol, own)).alias("missing"),
    )


def _literal_set(values) -> object:
    return F.array_distinct(F.array(*[F.lit(v) for v in values]).cast("array<string>"))


def header_names(header) -> object:
    """Column names of a raw header line: no byte-order mark, unquoted, trimmed, lower case."""
    text = F.regexp_replace(header, r"^\uFEFF", "")
    return F.transform(F.split(text, ","), lambda c: F.lower(F.trim(F.regexp_replace(c, '"', ""))))


def schema_drift(spark: SparkSession, data_dir: str, base_year: int = BASE_YEAR) -> DataFrame:
    """Flags archive files whose header names differ from the base year's, ignoring order."""
    h = tables.archive_headers(spark, data_dir).select("file_year", header_names(F.col("header")).alias("_names"))
    base_row = h.where(F.col("file_year") == base_year).first()
    joined = h
    own = F.array_distinct(F.col("_names"))
    basecol = _literal_set(base_row["_names"] if base_row else [])
    extra = F.array_sort(F.array_except(own, basecol))
    missing = F.array_sort(F.array_except(basecol, own))
    return joined.select(
        "file_year",
        ((F.size(extra) == 0) & (F.size(missing) == 0)).alias("same"),
        extra.alias("extra"),
        missing.alias("missing"),
    )


# ---------------------------------------------------------------------------
# Independent SQL of the same results (DuckDB, tables registered as views under their names).


def _long_sql(columns) -> str:
    parts = [
        f"SELECT '{c}' AS column_name, {normalized_sql('CAST(' + c + ' AS VARCHAR)')} AS value FROM incident_archive"
        for c in columns
    ]
    return " UNION ALL ".join(parts)


TOP_VALUES_PER_COLUMN_SQL = f"""
WITH c AS (
  SELECT column_name, value, count(*) AS count FROM ({_long_sql(PROFILE_COLUMNS)}) WHERE value IS NOT NULL GROUP BY ALL
)
SELECT column_name, rank, value, count FROM (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value) AS rank FROM c
) WHERE rank <= 10
"""

DISTINCT_COUNTS_BY_YEAR_SQL = "SELECT file_year, " + ", ".join(
    f"count(DISTINCT {normalized_sql('CAST(' + c + ' AS VARCHAR)')}) AS {c}" for c in PROFILE_COLUMNS
) + " FROM incident_archive GROUP BY file_year"

CATEGORY_DRIFT_SQL = f"""
WITH c AS (
  SELECT DISTINCT file_year, {normalized_sql('category')} AS category FROM incident_archive WHERE category IS NOT NULL
), base AS (SELECT category FROM c WHERE file_year = {BASE_YEAR}),
files AS (SELECT DISTINCT file_year FROM incident_archive)
SELECT f.file_year,
  (SELECT count(*) FROM c WHERE c.file_year = f.file_year AND c.category IN (SELECT category FROM base)) AS common,
  coalesce((SELECT list_sort(list(category)) FROM c WHERE c.file_year = f.file_year
            AND c.category NOT IN (SELECT category FROM base)), []) AS extra,
  coalesce((SELECT list_sort(list(category)) FROM base WHERE base.category NOT IN
            (SELECT category FROM c WHERE c.file_year = f.file_year)), []) AS missing
FROM files f
"""

SCHEMA_DRIFT_SQL = f"""
WITH h AS (
  SELECT file_year, list_distinct(list_transform(string_split(regexp_replace(header, '^\\x{{FEFF}}', ''), ','),
         lambda x: lower(trim(replace(x, '"', ''))))) AS names
  FROM archive_headers
), b AS (SELECT names AS base FROM h WHERE file_year = {BASE_YEAR})
SELECT file_year,
  len(list_filter(names, lambda x: NOT list_contains(base, x))) = 0
    AND len(list_filter(base, lambda x: NOT list_contains(names, x))) = 0 AS same,
  list_sort(list_filter(names, lambda x: NOT list_contains(base, x))) AS extra,
  list_sort(list_filter(base, lambda x: NOT list_contains(names, x))) AS missing
FROM h, b
"""
