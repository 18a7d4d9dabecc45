"""How incidents changed from daily file to daily file, as dated versions.

Each daily file delivers an incident anew, often unchanged, sometimes
corrected, sometimes with values missing that were there before. The history
keeps one row per stretch of files that say the same. It depends only on the
lines, not on the order in which their files arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.dates import with_date_parts
from blotter.functions.text import normalize_text
from blotter.plans.cleaning import PLACEHOLDER_ID
from blotter.session import fresh_dir
from blotter.sources import tables
from blotter.sources.layered import LayeredTable

FOLLOWED = ["incident_date", "category", "stat", "stat_desc", "address", "city", "zip", "gang_related", "deleted"]
#: Days for which the publisher delivers an incident again, counted from its date.
DELIVERED_DAYS = 30
HISTORY_SCHEMA = (
    "incident_id string, version int, first_seen date, last_seen date, incident_date string, category string, stat int, "
    "stat_desc string, address string, city string, zip string, gang_related string, deleted string, withdrawn boolean"
)


def daily_states(snapshot: DataFrame) -> DataFrame:
    """Per incident and file date, the values of its last line; missing ones are NULL. Lines without a real id are left out."""
    texts = [c for c in FOLLOWED if c != "stat"]
    lines = snapshot.withColumns({c: F.nullif(normalize_text(c), F.lit("")) for c in texts}).withColumn(
        "incident_id", normalize_text("incident_id"))
    named = lines.where(F.col("incident_id") != PLACEHOLDER_ID)
    last = F.max(F.struct("snapshot_line", *FOLLOWED)).alias("_last")
    return named.groupBy("incident_id", "snapshot_date").agg(last).select("incident_id", "snapshot_date", "_last.*")


def incident_versions(snapshot: DataFrame) -> DataFrame:
    """One row per version: a longest run of an incident's files with the same nine values.

    A missing value keeps the last known one. A version is ``withdrawn`` if it
    is the incident's last and a file exists that should have held the incident
    again but doesn't.
    """
    by_date = Window.partitionBy("incident_id").orderBy("snapshot_date")
    known = daily_states(snapshot).select(
        "incident_id", "snapshot_date", *(F.last(c, ignorenulls=True).over(by_date).alias(c) for c in FOLLOWED))
    before = F.lag(F.struct(*FOLLOWED)).over(by_date)
    # The first file has nothing before it, which differs from any struct.
    changed = known.withColumn("_changed", (~before.eqNullSafe(F.struct(*FOLLOWED))).cast("int"))
    runs = (changed.withColumn("version", F.sum("_changed").over(by_date).cast("int"))
            .groupBy("incident_id", "version", *FOLLOWED)
            .agg(F.min("snapshot_date").alias("first_seen"), F.max("snapshot_date").alias("last_seen")))
    is_last = F.lead("version").over(Window.partitionBy("incident_id").orderBy("version")).isNull()
    dated = with_date_parts(runs.withColumn("_is_last", is_last))

    # One row per daily file; the window sees days, not lines.
    days = snapshot.select(F.col("snapshot_date").alias("_day")).distinct()
    next_day = days.withColumn("_next_day", F.lead("_day").over(Window.orderBy("_day")))
    withdrawn = F.col("_is_last") & (F.col("_next_day") <= F.date_add("date", DELIVERED_DAYS))
    return dated.join(next_day, F.col("last_seen") == F.col("_day"), "left").select(
        "incident_id", "version", "first_seen", "last_seen", *FOLLOWED,
        F.coalesce(withdrawn, F.lit(False)).alias("withdrawn"))


def build_incident_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole history job: replace the history table by the versions of all daily files, and read it back."""
    history = LayeredTable(spark, out_dir or fresh_dir(spark, "incident_history"), HISTORY_SCHEMA,
                           ["incident_id", "version"], ["last_seen"])
    history.replace(incident_versions(tables.snapshot(spark, data_dir)))
    return history.read()
