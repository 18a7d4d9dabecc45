"""The model feature table and the profiles, samples and encodings built on it.

The feature table keeps ten years of clean, serious, model-ready incidents
with their taxonomy flags. It is written once per application and every job
below reads it back, so its lineage (scan, parse, spatial join) is cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.geo import normalize_zip
from blotter.operators import sampling
from blotter.operators.stats import exact_quantiles, to_long, with_bins, with_levels
from blotter.operators.taxonomy import weapon_kind_flags
from blotter.operators.util import keep_unless
from blotter.plans.cleaning import clean_rows, clean_table
from blotter.plans.stages import stage, stage_path
from blotter.plans.taxonomy import small_taxonomy, taxonomy_table
from blotter.session import fresh_dir
from blotter.sources.csv_files import EXACT_TEXT

FEATURE_YEARS = (2007, 2016)  # file years, both included
MIN_MODEL_ZIP_EXCLUSIVE = 90000
# Short categories left out of the models (minor and status offences).
EXCLUDED_MODEL_CATEGORIES = ["drunk", "gambling", "vagrancy", "warrants"]

FEATURE_COLUMNS = [
    "record_id", "stat", "category", "date", "year", "month", "day", "weekday", "hour", "city", "zip", "lng", "lat",
    "gang", "violent", "weapon", "gun", "knife",
]
FEATURE_SCHEMA = (
    "record_id bigint, stat int, category string, date date, year int, month int, day int, weekday int, "
    "hour double, city string, zip int, lng double, lat double, gang int, violent int, weapon int, gun int, knife int"
)


def model_ready(clean: DataFrame, years: tuple[int, int] = FEATURE_YEARS) -> DataFrame:
    """Clean rows of the feature years, dated in their own file year, with a known hour and CA ZIP."""
    z = normalize_zip(F.col("zip")).cast("int")
    return clean.where(
        F.col("file_year").between(*years)
        & (F.col("year") == F.col("file_year"))
        & (F.col("hour") >= 0)
        & (z > MIN_MODEL_ZIP_EXCLUSIVE)
    ).withColumn("zip", z)


def model_features(clean: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """The feature table: serious incidents with violent, weapon, gun and knife flags."""
    t = taxonomy.select("stat", "description", "criminal", "misdemeanor", "violent")
    rows = model_ready(clean).join(small_taxonomy(t), "stat", "inner")
    rows = rows.where((F.col("criminal") == 1) & (F.col("misdemeanor") == 0))
    rows = keep_unless(rows, F.col("category").isin(EXCLUDED_MODEL_CATEGORIES))
    flags = weapon_kind_flags(F.col("description"))
    return rows.withColumns(flags).select(*FEATURE_COLUMNS)


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table of ``data_dir``, written once per application."""
    return stage(
        spark, data_dir, "features", lambda: model_features(clean_table(spark, data_dir), taxonomy_table(spark, data_dir))
    ).select(*FEATURE_COLUMNS)


def feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of ``feature_table`` for a job that reads few columns of them, once; see ``clean_rows``."""
    if stage_path(spark, data_dir, "features"):
        return feature_table(spark, data_dir)
    return model_features(clean_rows(spark, data_dir), taxonomy_table(spark, data_dir))


def build_model_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole feature job: the feature table written as headed CSV and read back typed."""
    out_dir = out_dir or fresh_dir(spark, "features_csv")
    feature_table(spark, data_dir).write.mode("overwrite").options(**EXACT_TEXT).csv(out_dir)
    return spark.read.schema(FEATURE_SCHEMA).options(**EXACT_TEXT).csv(out_dir)


def feature_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature year, the share of in-year clean rows with a known hour kept as features."""
    clean = clean_table(spark, data_dir)
    lo, hi = FEATURE_YEARS
    eligible = clean.where(
        F.col("file_year").between(lo, hi) & (F.col("year") == F.col("file_year")) & (F.col("hour") >= 0)
    ).groupBy(F.col("file_year").alias("year")).agg(F.count(F.lit(1)).alias("eligible"))
    kept = feature_table(spark, data_dir).groupBy("year").agg(F.count(F.lit(1)).alias("kept"))
    years = spark.range(lo, hi + 1).select(F.col("id").cast("int").alias("year"))
    out = years.join(eligible, "year", "left").join(kept, "year", "left").fillna(0, ["eligible", "kept"])
    return out.select(
        "year",
        F.col("eligible").cast("long").alias("eligible"),
        F.col("kept").cast("long").alias("kept"),
        F.when(F.col("eligible") > 0, 100.0 * F.col("kept") / F.col("eligible")).alias("pct_kept"),
    )


FREQUENCY_COLUMNS = ["category", "violent", "gang", "weapon", "gun", "knife"]


def value_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency and share of every value of the model targets and the category."""
    f = feature_table(spark, data_dir)
    long = f.select(*[F.col(c).cast("string").alias(c) for c in FREQUENCY_COLUMNS]).unpivot(
        [], FREQUENCY_COLUMNS, "column_name", "value"
    ).where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    totals = counts.groupBy("column_name").agg(F.sum("count").alias("_total"))
    return counts.join(F.broadcast(totals), "column_name").select(
        "column_name", "value", "count", (F.col("count") / F.col("_total")).alias("share")
    )


DESCRIBE_COLUMNS = ["hour", "month", "day", "weekday", "zip", "lng", "lat"]


def describe_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample deviation, min, interpolated quartiles and max per numeric column."""
    long = to_long(feature_table(spark, data_dir), DESCRIBE_COLUMNS).where(F.col("value").isNotNull())
    moments = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quartiles = exact_quantiles(long, ["column_name"], [0.25, 0.5, 0.75]).drop("n")
    return moments.join(quartiles, "column_name").select(
        "column_name", "count", "mean", F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min",
        F.col("q25"), F.col("q50"), F.col("q75"), "max",
    )


def approx_numeric_quartiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of hour, lng and lat per feature year (rank error under 1%)."""
    long = to_long(feature_table(spark, data_dir), ["hour", "lng", "lat"], keys=["year"]).where(
        F.col("value").isNotNull()
    )
    q = long.groupBy("year", "column_name").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q")
    )
    return q.select("year", "column_name", "n", *[F.get("_q", i).alias(f"q{p}") for i, p in enumerate((25, 50, 75))])


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature incidents on a 25 x 7 hour by weekday grid, in three intensity levels."""
    f = feature_table(spark, data_dir).select("hour", "weekday").where(
        F.col("hour").isNotNull() & F.col("weekday").isNotNull()
    )
    binned = with_bins(f, {"hour_bin": ("hour", 25), "weekday_bin": ("weekday", 7)})
    counts = binned.groupBy("hour_bin", "weekday_bin").agg(F.count(F.lit(1)).alias("count"))
    return with_levels(counts, 3)


def weapon_spatial_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gun and knife incidents on a 20 x 20 lng by lat grid per kind, in five levels."""
    f = feature_table(spark, data_dir).where(F.col("lng").isNotNull() & F.col("lat").isNotNull())
    kinds = f.where(F.col("gun") == 1).select(F.lit("gun").alias("kind"), "lng", "lat").unionByName(
        f.where(F.col("knife") == 1).select(F.lit("knife").alias("kind"), "lng", "lat")
    )
    binned = with_bins(kinds, {"lng_bin": ("lng", 20), "lat_bin": ("lat", 20)}, by=["kind"])
    counts = binned.groupBy("kind", "lng_bin", "lat_bin").agg(F.count(F.lit(1)).alias("count"))
    return with_levels(counts, 5, by=["kind"])


PAIRWISE_COLUMNS = ["hour", "lat", "lng", "month", "weekday"]


def pairwise_feature_bins(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """1-D and pairwise 2-D histograms (10 bins per column) split by the violent label.

    All pairs come from one pass: each row emits one record per column pair
    through a generator, and a single aggregate counts the cells.
    """
    f = feature_table(spark, data_dir).select("violent", *PAIRWISE_COLUMNS)
    binned = with_bins(f, {f"_b_{c}": (c, bins) for c in PAIRWISE_COLUMNS}).where(F.col("violent").isNotNull())
    cols = sorted(PAIRWISE_COLUMNS)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    cells = F.explode(F.array(*[
        F.struct(F.lit(a).alias("col_x"), F.lit(b).alias("col_y"), F.col(f"_b_{a}").alias("bin_x"),
                 F.col(f"_b_{b}").alias("bin_y"))
        for a, b in pairs
    ])).alias("cell")
    exploded = binned.select("violent", cells).select("violent", "cell.*").where(
        F.col("bin_x").isNotNull() & F.col("bin_y").isNotNull()
    )
    return exploded.groupBy("col_x", "col_y", "violent", "bin_x", "bin_y").agg(F.count(F.lit(1)).alias("count"))


def daily_counts_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature incidents per day and category, with the number carrying each weapon flag."""
    f = feature_table(spark, data_dir)
    return f.groupBy("date", "category").agg(
        F.count(F.lit(1)).alias("count"),
        F.count_if(F.col("gun") == 1).alias("gun"),
        F.count_if(F.col("knife") == 1).alias("knife"),
        F.count_if(F.col("weapon") == 1).alias("weapon"),
    )


# ---------------------------------------------------------------------------
# Samples, splits and encodings.


def sample_exact_rows(spark: SparkSession, data_dir: str, n: int = 3000, seed: int = 42) -> DataFrame:
    """Exactly n feature rows by seeded hash order."""
    return sampling.sample_exact(feature_table(spark, data_dir), n, seed=seed)


def sample_per_category(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly n feature rows per category by seeded hash order; small categories whole."""
    return sampling.sample_per_group(feature_table(spark, data_dir), "category", n, seed=seed)


def balance_binary_label(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Every violent feature row and as many non-violent rows."""
    f = feature_table(spark, data_dir).select("record_id", "violent")
    return sampling.balance_binary(f, "violent", seed=seed)


def split_train_test(spark: SparkSession, data_dir: str, test_size: float = 0.3, seed: int = 42) -> DataFrame:
    """Train/test label of every feature row; the test share is test_size (rounded up)."""
    f = feature_table(spark, data_dir).select("record_id")
    return sampling.split_train_test(f, test_size, seed=seed).select("record_id", "split")


def label_codes(df: DataFrame, columns: list[str]) -> DataFrame:
    """Codes 0..k-1 of each column's distinct non-NULL values in code-point order.

    Distinct values per column are few (categories, cities); a window over
    them is partitioned by column.
    """
    from pyspark.sql import Window

    long = df.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        [], columns, "column_name", "value"
    ).where(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("column_name").orderBy(F.col("value").cast("binary"))
    return long.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def label_encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer codes of category and city values in sorted order."""
    return label_codes(feature_table(spark, data_dir), ["category", "city"])


# ---------------------------------------------------------------------------
# Independent SQL of the same results (DuckDB) of the feature table over the clean incident table and
# the analysis taxonomy, registered as views ``clean_incidents`` and
# ``offence_taxonomy``.

MODEL_FEATURES_SQL = f"""
SELECT c.record_id, c.stat, c.category, c.date, c.year, c.month, c.day, c.weekday, c.hour, c.city,
  TRY_CAST(c.zip AS INT) AS zip, c.lng, c.lat, c.gang, t.violent,
  CASE WHEN contains(t.description, 'weapon') THEN 1 ELSE 0 END AS weapon,
  CASE WHEN contains(t.description, 'gun') OR contains(t.description, 'shooting') THEN 1 ELSE 0 END AS gun,
  CASE WHEN contains(t.description, 'knife') THEN 1 ELSE 0 END AS knife
FROM clean_incidents c JOIN offence_taxonomy t ON c.stat = t.stat
WHERE c.file_year BETWEEN {FEATURE_YEARS[0]} AND {FEATURE_YEARS[1]} AND c.year = c.file_year AND c.hour >= 0
  AND TRY_CAST(c.zip AS INT) > {MIN_MODEL_ZIP_EXCLUSIVE} AND t.criminal = 1 AND t.misdemeanor = 0
  AND NOT coalesce(c.category IN ({", ".join("'" + c + "'" for c in EXCLUDED_MODEL_CATEGORIES)}), false)
"""

VALUE_FREQUENCY_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS count,
        count(*) / sum(count(*)) OVER () AS share
        FROM model_features WHERE {c} IS NOT NULL GROUP BY {c}"""
    for c in FREQUENCY_COLUMNS
)

DESCRIBE_NUMERIC_FEATURES_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean,
        CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS std, CAST(min({c}) AS DOUBLE) AS min,
        quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, quantile_cont({c}, 0.75) AS q75,
        CAST(max({c}) AS DOUBLE) AS max
        FROM model_features"""
    for c in DESCRIBE_COLUMNS
)

WEEKDAY_HOUR_HEATMAP_SQL = """
WITH r AS (SELECT hour, weekday FROM model_features WHERE hour IS NOT NULL AND weekday IS NOT NULL),
b AS (SELECT min(hour) h0, max(hour) h1, min(weekday) w0, max(weekday) w1 FROM r),
c AS (
  SELECT CASE WHEN h1 = h0 THEN 1 ELSE least(CAST(floor((hour - h0) / (h1 - h0) * 25) AS INT) + 1, 25) END AS hour_bin,
         CASE WHEN w1 = w0 THEN 1 ELSE least(CAST(floor((weekday - w0) / (w1 - w0) * 7) AS INT) + 1, 7) END
           AS weekday_bin,
         count(*) AS count
  FROM r, b GROUP BY ALL
)
SELECT hour_bin, weekday_bin, count, CAST(ceil(3 * count / max(count) OVER ()) AS INT) AS level FROM c
"""

DAILY_COUNTS_BY_CATEGORY_SQL = """
SELECT date, category, count(*) AS count, count(*) FILTER (WHERE gun = 1) AS gun,
  count(*) FILTER (WHERE knife = 1) AS knife, count(*) FILTER (WHERE weapon = 1) AS weapon
FROM model_features GROUP BY date, category
"""

LABEL_ENCODE_CATEGORIES_SQL = """
SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INT) AS code
FROM (
  SELECT DISTINCT 'category' AS column_name, category AS value FROM model_features WHERE category IS NOT NULL
  UNION SELECT DISTINCT 'city', city FROM model_features WHERE city IS NOT NULL
)
"""

SAMPLE_EXACT_ROWS_SQL = """
SELECT * FROM model_features ORDER BY md5('42:' || CAST(record_id AS VARCHAR)) LIMIT 3000
"""

SAMPLE_PER_CATEGORY_SQL = """
SELECT * EXCLUDE (_r) FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY md5('42:' || CAST(record_id AS VARCHAR))) AS _r
  FROM model_features WHERE category IS NOT NULL
) WHERE _r <= 1000
"""

BALANCE_BINARY_LABEL_SQL = """
WITH p AS (SELECT count(*) AS n FROM model_features WHERE violent = 1)
SELECT record_id, violent FROM model_features WHERE violent = 1
UNION ALL
SELECT record_id, violent FROM (
  SELECT record_id, violent, row_number() OVER (ORDER BY md5('42:' || CAST(record_id AS VARCHAR))) AS _r
  FROM model_features WHERE violent IS NOT NULL AND violent <> 1
), p WHERE _r <= p.n
"""

SPLIT_TRAIN_TEST_SQL = """
WITH n AS (SELECT count(*) AS n FROM model_features)
SELECT record_id, CASE WHEN _r <= ceil(n.n * 0.3) THEN 'test' ELSE 'train' END AS split FROM (
  SELECT record_id, row_number() OVER (ORDER BY md5('42:' || CAST(record_id AS VARCHAR))) AS _r FROM model_features
), n
"""
