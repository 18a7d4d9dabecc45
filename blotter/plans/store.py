"""One published table of incidents from two feeds: the yearly archive and the daily files.

The archive is complete and corrected but a year late; the daily files are
current but raw, long-worded and without coordinates. An incident of both feeds
is taken from the archive. The rest is brought to the archive's form: category,
ZIP and city by the same rules, and a point from a stored geocoder reply for
its street, or else the centre of its ZIP.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.geo import normalize_zip
from blotter.functions.text import short_category, title_case_city
from blotter.operators.location import centroid_lookup, latest_usable_reply, zip_lookup
from blotter.operators.util import broadcast_if_bounded, keep_unless
from blotter.plans.cleaning import EXCLUDED_RAW_CATEGORIES, PLACEHOLDER_ID
from blotter.plans.serving import AS_OF, MAX_DIRECTORY_ROWS, curate, import_gate, serving_facts
from blotter.plans.taxonomy import serving_taxonomy_table
from blotter.session import fresh_dir
from blotter.sources import tables
from blotter.sources.layered import LayeredTable
from blotter.streaming.recent import latest_deliveries

STORE_SCHEMA = (
    "id string, source string, date timestamp_ntz, category string, stat int, city string, zip string, lat double, "
    "lng double, located_by string"
)
STORE_COLUMNS = ["id", "source", "date", "category", "stat", "city", "zip", "lat", "lng", "located_by"]


def located_recent(recent: DataFrame, replies: DataFrame, directory: DataFrame) -> DataFrame:
    """Recent incidents with ``zip``, ``lat``, ``lng`` and ``located_by``: by the reply for the street, else by the ZIP.

    A usable reply is taken as it is, even if it has no point. Replies grow
    with the incidents, so both are shuffled by street.
    """
    rows = recent.drop("lat", "lng").withColumn("zip", normalize_zip(F.col("zip")))
    replied = rows.join(latest_usable_reply(replies), rows["street"] == F.col("_address"), "left")
    keyed = replied.withColumn("_ckey", F.when(F.col("_usable").isNull(), F.col("zip")))
    placed = keyed.join(centroid_lookup(directory), F.col("_ckey") == F.col("_lzip"), "left").withColumns({
        "lat": F.coalesce("_glat", "_clat"), "lng": F.coalesce("_glng", "_clng"),
        "zip": F.coalesce("_gzip", "zip")})
    by = F.when(F.col("lat").isNotNull() & F.col("lng").isNotNull(),
                F.when(F.col("_usable"), "geocoder").otherwise("centroid"))
    return placed.select(*rows.columns, "lat", "lng", by.alias("located_by"))


def curated_recent(recent: DataFrame, replies: DataFrame, directory: DataFrame, serving_taxonomy: DataFrame,
                   as_of: str = AS_OF) -> DataFrame:
    """Recent incidents in the form and under the rules of the serving facts."""
    kept = keep_unless(recent, F.col("category").isin(EXCLUDED_RAW_CATEGORIES))
    located = located_recent(kept.withColumn("category", short_category(F.col("category"))), replies, directory)
    cities = broadcast_if_bounded(
        zip_lookup(directory).select(F.col("zip").alias("_zip"), F.col("city").alias("_city")).dropDuplicates(["_zip"]),
        MAX_DIRECTORY_ROWS)
    named = located.join(cities, located["zip"] == cities["_zip"], "left").withColumns({
        "city": F.coalesce("_city", title_case_city(F.col("city"))),
        "lat": F.round("lat", 4), "lng": F.round("lng", 4)})
    return curate(named.where(import_gate(named)).drop("_zip", "_city"), serving_taxonomy, directory, as_of)


def combined_incidents(facts: DataFrame, recent: DataFrame, replies: DataFrame, directory: DataFrame,
                       serving_taxonomy: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """One row per id: the archive's facts, and recent incidents that the archive doesn't have. No placeholder ids."""
    archived = facts.where(F.col("id") != PLACEHOLDER_ID)
    new = recent.where(F.col("id") != PLACEHOLDER_ID).join(archived.select("id"), "id", "left_anti")
    current = curated_recent(new, replies, directory, serving_taxonomy, as_of)
    return archived.withColumns({"source": F.lit("archive"), "located_by": F.lit(None).cast("string")}).select(
        *STORE_COLUMNS).unionByName(current.withColumn("source", F.lit("recent")).select(*STORE_COLUMNS))


def build_incident_store(spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of: str = AS_OF) -> DataFrame:
    """Whole publishing job: replace the incident store by what both feeds hold now, and read it back."""
    rows = combined_incidents(
        serving_facts(spark, data_dir, as_of), latest_deliveries(tables.snapshot(spark, data_dir)),
        tables.geocode_responses(spark, data_dir), tables.zip_directory(spark, data_dir),
        serving_taxonomy_table(spark, data_dir), as_of)
    store = LayeredTable(spark, out_dir or fresh_dir(spark, "incident_store"), STORE_SCHEMA, ["id"], ["date"])
    store.replace(rows)
    return store.read()
