"""The archive cleaning job and its audit.

Yearly archive lines become typed, filtered, located incidents with short
categories: text is normalised, deleted lines and non-criminal categories are
dropped, dates are parsed, planar coordinates converted, locations repaired
from postal shapes and centroids, cities normalised and the county box applied.
The audit measures the loss at every stage per file year in one aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.dates import DATE_PARTS, with_date_parts
from blotter.functions.geo import normalize_zip
from blotter.functions.text import normalize_text, parse_flag, short_category, title_case_city
from blotter.operators.location import (
    MAX_DIRECTORY_ROWS,
    geocode_fill,
    parse_geocode_replies as _parse_geocode_replies,
    polygon_match,
    repair_locations as _repair_locations,
    with_repaired_location as _with_repaired_location,
    with_points,
    zip_lookup,
)
from blotter.operators.util import broadcast_if_bounded, keep_unless
from blotter.plans.stages import stage, stage_path
from blotter.session import fresh_dir
from blotter.sources import tables

# Raw categories left out of the clean table (non-criminal and minor matters).
EXCLUDED_RAW_CATEGORIES = [
    "accidents miscellaneous",
    "accidents traffic/veh./boat",
    "commitments",
    "disorderly conduct",
    "juvenile non-criminal",
    "mentally ill",
    "miscellaneous non-criminal",
    "misdemeanors",
    "misdemeanors miscellaneous",
    "persons dead",
    "persons missing",
    "receiving stolen property",
    "sex offenses misdemeanors",
    "suicide and attempt",
]

# The county box applied after location repair (strict bounds).
COUNTY_LNG = (-119.0, -116.0)
COUNTY_LAT = (32.0, 35.0)
MIN_YEAR_EXCLUSIVE = 2000

#: The id of lines that were filed without one.
PLACEHOLDER_ID = "000-00000-0000"

TEXT_COLUMNS = [
    "incident_id", "incident_date", "incident_reported_date", "category", "stat_desc", "address", "city",
    "zip", "reporting_district", "source_seq", "gang_related", "deleted",
]

CLEAN_COLUMNS = [
    "record_id", "file_year", "id", "stat", "category", "date", "year", "month", "day", "weekday", "hour",
    "address", "city", "zip", "lng", "lat", "gang", "location_source",
]


def normalized_archive(raw: DataFrame) -> DataFrame:
    """All text columns lower-cased with non-ASCII characters deleted."""
    return raw.withColumns({c: normalize_text(c) for c in TEXT_COLUMNS if c in raw.columns})


def kept_by_rules(df: DataFrame, excluded=EXCLUDED_RAW_CATEGORIES) -> DataFrame:
    """Not deleted (flag starts with n) and not an excluded raw category (NULL stays)."""
    kept = df.where(parse_flag(F.col("deleted")) == 0)
    return keep_unless(kept, F.col("category").isin(list(excluded)))


def dated_incidents(raw: DataFrame) -> DataFrame:
    """Normalised lines kept by the deletion, category and date rules (year > 2000)."""
    df = with_date_parts(kept_by_rules(normalized_archive(raw)))
    return df.where(F.col("year") > MIN_YEAR_EXCLUSIVE)


def clean_incidents(raw: DataFrame, polygons: DataFrame, directory: DataFrame) -> DataFrame:
    """The clean incident table (columns ``CLEAN_COLUMNS``); repeated lines stay."""
    dated = with_points(dated_incidents(raw))
    located = _repair_locations(dated, polygons, directory)
    boxed = located.where(
        (F.col("lng") > COUNTY_LNG[0]) & (F.col("lng") < COUNTY_LNG[1])
        & (F.col("lat") > COUNTY_LAT[0]) & (F.col("lat") < COUNTY_LAT[1])
    )
    cities = broadcast_if_bounded(
        zip_lookup(directory).select(F.col("zip").alias("_lzip"), F.col("city").alias("_lcity")).dropDuplicates(["_lzip"]),
        MAX_DIRECTORY_ROWS,
    )
    with_city = boxed.join(cities, boxed["zip"] == cities["_lzip"], "left")
    return with_city.select(
        "record_id",
        "file_year",
        F.col("incident_id").alias("id"),
        "stat",
        short_category(F.col("category")).alias("category"),
        "date", "year", "month", "day", "weekday", "hour",
        "address",
        F.coalesce(F.col("_lcity"), title_case_city(F.col("city"))).alias("city"),
        "zip", "lng", "lat",
        parse_flag(F.col("gang_related")).alias("gang"),
        "location_source",
    )


def audit_report(raw: DataFrame, polygons: DataFrame, directory: DataFrame) -> DataFrame:
    """Loss at each cleaning stage per file year, in one pass over the archive.

    Stage membership is a set of flag columns; the location repair runs in
    the same pass, enabled only on rows that reach its stage, and a single
    grouped aggregate counts everything. ``rows`` counts every line of the file.
    """
    cols = ["file_year", "record_id", "category", "incident_date", "deleted", "zip", "x_coordinate", "y_coordinate"]
    norm = normalized_archive(raw.select(*cols))
    kept = (parse_flag(F.col("deleted")) == 0) & ~F.coalesce(F.col("category").isin(EXCLUDED_RAW_CATEGORIES), F.lit(False))
    df = with_points(with_date_parts(norm.withColumn("_p0", kept)))
    zip_ok = normalize_zip(F.col("zip")).isNotNull()
    unlocatable = ~zip_ok & ~F.coalesce(F.col("lat") > 0, F.lit(False))
    df = df.withColumns({
        "_p1": F.col("_p0") & F.col("date").isNotNull(),
        "_unloc": unlocatable,
        "_zip_ok": zip_ok,
    }).withColumn("_p2", F.col("_p1") & (F.col("year") > MIN_YEAR_EXCLUSIVE))
    df = df.withColumn("_p3", F.col("_p2") & ~F.col("_unloc"))
    df = _with_repaired_location(df, polygons, directory, enabled=F.col("_p3"))
    p1, p2, p3 = F.col("_p1"), F.col("_p2"), F.col("_p3")
    hour = F.col("hour")
    counts = df.groupBy("file_year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("x_coordinate").isNotNull() & F.col("y_coordinate").isNotNull()).alias("_with_points"),
        F.count_if(F.col("_p0") & F.col("date").isNull()).alias("unparsed"),
        F.count_distinct(F.when(p1, short_category(F.col("category")))).alias("categories"),
        F.count_if(p1).alias("_n1"),
        F.count_if(p1 & (F.col("year") <= MIN_YEAR_EXCLUSIVE)).alias("_old"),
        F.count_if(p1 & F.col("_unloc")).alias("_unloc"),
        F.count_if(p2 & ~F.col("_zip_ok")).alias("_nozip"),
        F.count_if(p2).alias("_n2"),
        F.count_if(p2 & (hour == -1)).alias("_unknown"),
        F.count_if(p2 & (hour == 0)).alias("_midnight"),
        F.count_if(p2 & (hour == 12)).alias("_noon"),
        F.count_if(p3).alias("_n3"),
        F.count_if(p3 & F.col("location_source").isNull()).alias("_unresolved"),
    )

    def pct(num, den):
        return F.when(F.col(den) > 0, 100.0 * F.col(num) / F.col(den))

    has_points = F.col("_with_points") > 0
    return counts.select(
        "file_year", "rows", "unparsed", "categories",
        pct("_old", "_n1").alias("pct_old_year"),
        F.when(has_points, pct("_unloc", "_n1")).alias("pct_unlocatable"),
        pct("_nozip", "_n2").alias("pct_no_zip"),
        pct("_unknown", "_n2").alias("pct_unknown_hour"),
        pct("_midnight", "_n2").alias("pct_midnight"),
        pct("_noon", "_n2").alias("pct_noon"),
        F.when(has_points, pct("_unresolved", "_n3")).alias("pct_unresolved"),
    )


def rejected_lines(raw: DataFrame, polygons: DataFrame, directory: DataFrame) -> DataFrame:
    """Archive lines that the clean table leaves out, as landed, with the first rule that rejects each."""
    df = normalized_archive(raw.withColumn("_landed", F.struct(*raw.columns)))
    deleted = ~F.coalesce(parse_flag(F.col("deleted")) == 0, F.lit(False))
    excluded = F.coalesce(F.col("category").isin(EXCLUDED_RAW_CATEGORIES), F.lit(False))
    undated = ~F.coalesce(F.col("year") > MIN_YEAR_EXCLUSIVE, F.lit(False))
    df = with_points(with_date_parts(df)).withColumn(
        "reason", F.when(deleted, "deleted").when(excluded, "category").when(undated, "date"))
    df = _with_repaired_location(df, polygons, directory, enabled=F.col("reason").isNull())
    inside = ((F.col("_rlng") > COUNTY_LNG[0]) & (F.col("_rlng") < COUNTY_LNG[1])
              & (F.col("_rlat") > COUNTY_LAT[0]) & (F.col("_rlat") < COUNTY_LAT[1]))
    outside = ~F.coalesce(inside, F.lit(False))
    reason = F.coalesce("reason", F.when(F.col("location_source").isNull(), "location").when(outside, "area"))
    return df.select("_landed.record_id", reason.alias("reason"),
                     *(f"_landed.{c}" for c in raw.columns if c != "record_id")).where(F.col("reason").isNotNull())


def raw_quality(raw: DataFrame) -> DataFrame:
    """Per raw file: rows with a bad or wrong-year date, and rows with no location."""
    raw = with_date_parts(raw.select("file_year", "incident_date", "zip", "x_coordinate", "y_coordinate"))
    bad_year = F.col("date").isNull() | (F.col("year") != F.col("file_year"))
    no_loc = (F.col("zip").isNull() | (F.col("zip") == "")) & F.col("x_coordinate").isNull() & F.col(
        "y_coordinate"
    ).isNull()
    agg = raw.groupBy("file_year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(bad_year).alias("bad_year"),
        F.count_if(no_loc).alias("no_location"),
    )
    return agg.select(
        "file_year",
        "rows",
        "bad_year",
        (100.0 * F.col("bad_year") / F.col("rows")).alias("pct_bad_year"),
        "no_location",
        (100.0 * F.col("no_location") / F.col("rows")).alias("pct_no_location"),
    )


# ---------------------------------------------------------------------------
# Jobs over a data folder, one per published result.


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_incidents(
        tables.archive(spark, data_dir), tables.zip_polygons(spark, data_dir), tables.zip_directory(spark, data_dir)
    )


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean incident table of ``data_dir``, written once per application."""
    return stage(
        spark, data_dir, "clean_incidents", lambda: _cleaned(spark, data_dir), partition_by=["file_year"]
    ).select(*CLEAN_COLUMNS)


def clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of ``clean_table`` for a job that reads few columns of them, once.

    If the table isn't written yet, it isn't written for this: the archive is
    cleaned on the way, and columns that the job doesn't use are never made.
    """
    written = stage_path(spark, data_dir, "clean_incidents")
    return clean_table(spark, data_dir) if written else _cleaned(spark, data_dir)


def parse_incident_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts and fractional hour of every archive line's incident date."""
    raw = tables.archive(spark, data_dir).select("record_id", "incident_date")
    return with_date_parts(raw).select("record_id", *DATE_PARTS)


def plane_to_lnglat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longitude and latitude of every archive line's planar coordinates."""
    return with_points(tables.archive(spark, data_dir)).select("record_id", "lng", "lat")


def zip_polygon_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single listed postal shape containing each archive point."""
    pts = with_points(tables.archive(spark, data_dir).select("record_id", "x_coordinate", "y_coordinate"))
    return polygon_match(
        pts.select("record_id", "lng", "lat"), tables.zip_polygons(spark, data_dir), tables.zip_directory(spark, data_dir)
    ).select("record_id", "zip")


def load_zip_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-state ZIP lookup from the directory read with its declared schema."""
    return zip_lookup(tables.zip_directory(spark, data_dir))


def repair_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ZIP and point per archive line that can be located."""
    raw = with_points(tables.archive(spark, data_dir).select("record_id", "zip", "x_coordinate", "y_coordinate"))
    return _repair_locations(
        raw.select("record_id", "zip", "lng", "lat"),
        tables.zip_polygons(spark, data_dir),
        tables.zip_directory(spark, data_dir),
    ).select("record_id", "zip", "lng", "lat", "location_source")


def clean_incident_archive(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole cleaning job: the clean table, written by file year, and its audit.

    Without ``out_dir``, the run's own clean table is the result and is not
    written a second time.
    """
    clean = clean_table(spark, data_dir)
    audit_archive_report(spark, data_dir).write.mode("overwrite").parquet(
        f"{out_dir}/audit" if out_dir else fresh_dir(spark, "clean_incident_archive_audit"))
    if out_dir is None:
        return clean
    clean.write.mode("overwrite").partitionBy("file_year").parquet(f"{out_dir}/incidents")
    return spark.read.parquet(f"{out_dir}/incidents").select(*CLEAN_COLUMNS)


def audit_archive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file year, the loss at each cleaning stage."""
    return audit_report(
        tables.archive(spark, data_dir), tables.zip_polygons(spark, data_dir), tables.zip_directory(spark, data_dir)
    )


def raw_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw file, bad or wrong-year dates and lines without any location."""
    return raw_quality(tables.archive(spark, data_dir))


def parse_geocode_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status, result count, first location and postal codes of every stored reply."""
    return _parse_geocode_replies(tables.geocode_responses(spark, data_dir)).drop("body")


def geocode_fill_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points and ZIPs from stored geocoder replies for lines without coordinates."""
    return geocode_fill(tables.archive(spark, data_dir), tables.geocode_responses(spark, data_dir))


# ---------------------------------------------------------------------------
# Independent SQL of the same results (DuckDB, tables registered as views under their names), used
# by the tests to check the jobs above on the given tables.

NON_ASCII_SQL = r"'[^\x00-\x7F]'"


def normalized_sql(column: str) -> str:
    """DuckDB: a text column lower-cased with non-ASCII characters deleted."""
    return f"lower(regexp_replace({column}, {NON_ASCII_SQL}, '', 'g'))"


def _clock_hour_sql(g: str) -> str:
    h = f"TRY_CAST({g}.hh AS INT)"
    hour = (
        f"(CASE WHEN {g}.ap = 'am' AND {h} = 12 THEN 0.0 WHEN {g}.ap = 'pm' AND {h} BETWEEN 1 AND 11 "
        f"THEN {h} + 12.0 ELSE CAST({h} AS DOUBLE) END)"
    )
    return f"(CASE WHEN {g}.hh = '' THEN -1.0 ELSE {hour} + TRY_CAST({g}.mi AS INT) / 60 + TRY_CAST({g}.ss AS INT) / 3600 END)"


def date_parts_sql(source: str, column: str = "incident_date") -> str:
    """DuckDB: rows of ``source`` plus date, year, month, day, weekday and hour parsed from ``column``."""
    slash = r"'^(\d{1,2})/(\d{1,2})/(20\d\d)(?: (\d+):(\d+):(\d+)(?: (am|pm))?)?'"
    dash = r"'^(\d{1,2})-([a-z]{3})-(\d+)(?: (\d+):(\d+):(\d+)(?: (am|pm))?)?'"
    months = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"
    return f"""
    SELECT * EXCLUDE (_d, _a, _b, _sl, _yy, _mm, _dd, _hh, _dt),
           _dt AS date, year(_dt) AS year, month(_dt) AS month, day(_dt) AS day,
           isodow(_dt) - 1 AS weekday, CASE WHEN _dt IS NOT NULL THEN _hh END AS hour
    FROM (
      SELECT *, try(make_date(_yy, _mm, _dd)) AS _dt FROM (
        SELECT *,
          CASE WHEN _sl THEN TRY_CAST(_a.y AS INT)
               WHEN _b.d <> '' AND length(_b.y) = 2 THEN 2000 + TRY_CAST(_b.y AS INT) END AS _yy,
          CASE WHEN _sl THEN TRY_CAST(_a.m AS INT) WHEN _b.d <> '' THEN list_position({months}, _b.m) END AS _mm,
          CASE WHEN _sl THEN TRY_CAST(_a.d AS INT) WHEN _b.d <> '' THEN TRY_CAST(_b.d AS INT) END AS _dd,
          CASE WHEN _sl THEN {_clock_hour_sql('_a')} ELSE {_clock_hour_sql('_b')} END AS _hh
        FROM (
          SELECT *, _a.y <> '' AS _sl FROM (
            SELECT *,
              regexp_extract(_d, {slash}, ['m','d','y','hh','mi','ss','ap']) AS _a,
              regexp_extract(_d, {dash}, ['d','m','y','hh','mi','ss','ap']) AS _b
            FROM (SELECT *, lower({column}) AS _d FROM {source})
          )
        )
      )
    )
    """


PARSE_INCIDENT_DATES_SQL = (
    "SELECT record_id, date, year, month, day, weekday, hour FROM ("
    + date_parts_sql("(SELECT record_id, incident_date FROM incident_archive)") + ")"
)

RAW_QUALITY_REPORT_SQL = f"""
SELECT file_year, count(*) AS rows,
       count(*) FILTER (WHERE date IS NULL OR year <> file_year) AS bad_year,
       100.0 * count(*) FILTER (WHERE date IS NULL OR year <> file_year) / count(*) AS pct_bad_year,
       count(*) FILTER (WHERE (zip IS NULL OR zip = '') AND x_coordinate IS NULL AND y_coordinate IS NULL)
         AS no_location,
       100.0 * count(*) FILTER (WHERE (zip IS NULL OR zip = '') AND x_coordinate IS NULL AND y_coordinate IS NULL)
         / count(*) AS pct_no_location
FROM ({date_parts_sql("incident_archive")})
GROUP BY file_year
"""

LOAD_ZIP_LOOKUP_SQL = """
SELECT zip, longitude AS lng, latitude AS lat, primary_city AS city FROM zip_directory WHERE state = 'CA'
"""

_REPLY_SQL = """
SELECT *,
  coalesce(json_array_length(_j, '$.results'), 0) > 0 AS _ok,
  json_transform(json_extract(_j, '$.results[0].address_components'),
                 '[{"short_name": "VARCHAR", "types": ["VARCHAR"]}]') AS _comps
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS _j FROM geocode_responses)
"""

PARSE_GEOCODE_REPLIES_SQL = f"""
SELECT address, requested_at,
  CASE WHEN _ok THEN lower(json_extract_string(_j, '$.status')) ELSE 'failed' END AS status,
  CAST(CASE WHEN _ok THEN json_array_length(_j, '$.results') ELSE 0 END AS INT) AS result_count,
  CASE WHEN _ok THEN TRY_CAST(json_extract(_j, '$.results[0].geometry.location.lat') AS DOUBLE) END AS lat,
  CASE WHEN _ok THEN TRY_CAST(json_extract(_j, '$.results[0].geometry.location.lng') AS DOUBLE) END AS lng,
  CASE WHEN _ok THEN coalesce(list_transform(list_filter(_comps, lambda c: list_contains(c.types, 'postal_code')),
       lambda c: c.short_name), []) ELSE [] END AS postal_codes
FROM ({_REPLY_SQL})
"""

GEOCODE_FILL_LOCATIONS_SQL = f"""
WITH r AS ({PARSE_GEOCODE_REPLIES_SQL.replace("SELECT address, requested_at,", "SELECT address, requested_at, body,", 1)}),
best AS (
  SELECT address, arg_min(struct_pack(lat := lat, lng := lng, zip := postal_codes[1]),
                          struct_pack(a := -epoch_us(requested_at), b := body)) AS v
  FROM r WHERE status = 'ok' GROUP BY address
),
lines AS (
  SELECT record_id, {normalized_sql('address')} AS address, zip FROM incident_archive
  WHERE x_coordinate IS NULL AND y_coordinate IS NULL AND address IS NOT NULL
)
SELECT l.record_id, b.v.lat AS lat, b.v.lng AS lng, coalesce(b.v.zip, l.zip) AS zip, b.address IS NOT NULL AS geocoded
FROM lines l LEFT JOIN best b ON l.address = b.address
"""


def quarantine_archive_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rejected archive lines with their reason, written as a table, so that they can be repaired and loaded again."""
    out_dir = out_dir or fresh_dir(spark, "quarantine")
    rows = rejected_lines(tables.archive(spark, data_dir), tables.zip_polygons(spark, data_dir),
                          tables.zip_directory(spark, data_dir))
    rows.write.mode("overwrite").parquet(out_dir)
    return spark.read.schema(rows.schema).parquet(out_dir)
