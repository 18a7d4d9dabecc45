"""Repairs from the archive itself: incident ids that were never filed, and places that came without a point."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.text import normalize_text
from blotter.operators.location import with_points
from blotter.plans.cleaning import COUNTY_LAT, COUNTY_LNG, PLACEHOLDER_ID, clean_table
from blotter.session import fresh_dir
from blotter.sources import tables

#: What two lines about the same incident share.
SAME_INCIDENT = ["date", "hour", "stat", "address", "city"]
#: How far, in degrees, a place's points may lie from their median to support it.
NEAR_DEGREES = 0.005


def resolved_ids(clean: DataFrame) -> DataFrame:
    """An id for each clean row under the placeholder id.

    If the rows of the same incident bear exactly one real id, it is that
    (``known``). Otherwise the placeholder rows of an incident share a new one,
    named after the smallest of their record ids. Midnight and unknown hours
    tell nothing, so such rows, and those with a missing part, stand alone.
    """
    told = F.col("hour") > 0
    for c in SAME_INCIDENT:
        told &= F.col(c).isNotNull() & (F.col(c).cast("string") != "")
    rows = clean.select("record_id", "id", *SAME_INCIDENT, F.coalesce(told, F.lit(False)).alias("_told"))
    missing = F.col("id") == PLACEHOLDER_ID
    real = F.when(~missing & (F.col("id") != ""), F.col("id"))
    incidents = rows.where("_told").groupBy(*SAME_INCIDENT).agg(
        F.min(real).alias("_first_id"), F.max(real).alias("_last_id"), F.min(F.when(missing, F.col("record_id"))).alias("_first_record"))
    only_one = F.when(F.col("_first_id") == F.col("_last_id"), F.col("_first_id"))
    # Rows that tell nothing find no incident, and a key of their own keeps them from meeting in one task.
    unresolved = rows.where(missing)
    shared = unresolved.where("_told").join(incidents.where("_first_record IS NOT NULL"), SAME_INCIDENT).select(
        "record_id", F.coalesce(only_one, F.concat(F.lit("new-"), F.col("_first_record"))).alias("id"), only_one.isNotNull().alias("known"))
    alone = unresolved.where(~F.col("_told")).select(
        "record_id", F.concat(F.lit("new-"), F.col("record_id")).alias("id"), F.lit(False).alias("known"))
    return shared.unionByName(alone)


def resolve_missing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """An incident id for every clean archive line that was filed without one."""
    return resolved_ids(clean_table(spark, data_dir))


def _place_name(c: str) -> Column:
    return F.nullif(F.trim(F.regexp_replace(normalize_text(c), r"\s+", " ")), F.lit(""))


def with_place(lines: DataFrame) -> DataFrame:
    """Add ``_address`` and ``_city`` without differences of case and spacing; both NULL unless both are there."""
    named = lines.withColumns({"_address": _place_name("address"), "_city": _place_name("city")})
    both = F.col("_address").isNotNull() & F.col("_city").isNotNull()
    return named.withColumns({c: F.when(both, F.col(c)) for c in ("_address", "_city")})


def address_directory(archive: DataFrame) -> DataFrame:
    """Per address and city the number of past points (``known``), their median, and whether most lie near it (``reliable``)."""
    located = with_place(with_points(archive.select("address", "city", "x_coordinate", "y_coordinate"))).where(
        F.col("_address").isNotNull() & (F.col("lng") > COUNTY_LNG[0]) & (F.col("lng") < COUNTY_LNG[1])
        & (F.col("lat") > COUNTY_LAT[0]) & (F.col("lat") < COUNTY_LAT[1]))
    key = ["_address", "_city"]
    # Repeated points are counted before anything is gathered by place.
    points = located.groupBy(*key, "lng", "lat").agg(F.count("*").alias("_n"))
    middle = points.groupBy(*key).agg(
        F.sum("_n").alias("known"), *(F.percentile(c, F.lit(0.5), F.col("_n")).alias(f"_{c}") for c in ("lng", "lat")))
    near = (F.abs(F.col("lng") - F.col("_lng")) <= NEAR_DEGREES) & (F.abs(F.col("lat") - F.col("_lat")) <= NEAR_DEGREES)
    return points.join(middle, key).groupBy(*key, "known", "_lng", "_lat").agg(
        F.coalesce(F.sum(F.when(near, F.col("_n"))), F.lit(0)).alias("_near")).select(
        F.col("_address").alias("address"), F.col("_city").alias("city"), "known", F.col("_lng").alias("lng"), F.col("_lat").alias("lat"),
        (2 * F.col("_near") > F.col("known")).alias("reliable"))


def located_lines(archive: DataFrame, snapshot: DataFrame, directory: DataFrame) -> DataFrame:
    """Archive lines without a point and all daily lines, with the point that the directory has for their place."""
    missing = archive.where(F.col("x_coordinate").isNull() | F.col("y_coordinate").isNull())
    lines = missing.select(F.lit("archive").alias("source"), F.col("record_id").alias("line"), "address", "city").unionByName(
        snapshot.select(F.lit("snapshot").alias("source"), F.col("snapshot_line").alias("line"), "address", "city"))
    places = directory.withColumnsRenamed({"address": "_address", "city": "_city"})
    return with_place(lines).drop("address", "city").join(places, ["_address", "_city"], "left").select(
        "source", "line", F.coalesce("known", F.lit(0)).cast("long").alias("known"),
        *(F.when(F.col("reliable"), F.col(c)).alias(c) for c in ("lng", "lat")))


def locate_by_address_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the directory of addresses with known points, and place the lines that came without one."""
    out_dir = out_dir or fresh_dir(spark, "address_directory")
    archive = tables.archive(spark, data_dir)
    address_directory(archive).write.mode("overwrite").parquet(out_dir)
    return located_lines(archive, tables.snapshot(spark, data_dir), spark.read.parquet(out_dir))
