"""Patterns in recent incidents: repeats close by, and days whose count is still incomplete."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.dates import with_date_parts
from blotter.functions.text import normalize_text
from blotter.plans.cleaning import PLACEHOLDER_ID, clean_table
from blotter.sources import tables

NEAR_FEET = 660
REPEAT_DAYS = 14
#: Days within which an incident's first delivery counts as delayed and not as a late correction.
MOST_DELAY = 30


def single_incidents(clean: DataFrame) -> DataFrame:
    """Record, category and date of each incident by its latest line; lines without a real id count one each."""
    columns = ["record_id", "category", "date"]
    known = clean.where(F.col("id") != PLACEHOLDER_ID).groupBy("id").agg(
        F.max(F.struct("file_year", *columns)).alias("_last")).select(*(f"_last.{c}" for c in columns))
    return known.unionByName(clean.where(~F.coalesce(F.col("id") != PLACEHOLDER_ID, F.lit(False))).select(*columns))


def search_cells() -> dict[str, tuple[Column, int, int, int]]:
    """Place or day, width of a cell, and how far the search for earlier incidents reaches back and ahead.

    It reaches a foot further than it has to, as coordinates are rounded.
    """
    day = F.datediff("date", F.lit("1970-01-01"))
    return {**{f"c{c}": (F.col(c), 2 * NEAR_FEET, NEAR_FEET + 1, NEAR_FEET + 1) for c in "xy"},
            "period": (day, REPEAT_DAYS, REPEAT_DAYS, -1)}


def reached_cells(spots: DataFrame) -> DataFrame:
    """Each spot once per cell that can hold incidents near it: nearly always eight at most."""
    for c, (at, width, back, ahead) in search_cells().items():
        spots = spots.withColumn(c, F.explode(F.sequence(F.floor((at - back) / width), F.floor((at + ahead) / width))))
    return spots


def near_repeats(incidents: DataFrame) -> DataFrame:
    """How many incidents of the same category lie within ``NEAR_FEET`` and the ``REPEAT_DAYS`` before each one.

    ``incidents`` has record_id, category, date, x and y (feet). Incidents of
    one point and day are counted first and searched together, in the squares
    and fortnights that the search reaches into.
    """
    spot = ["category", "x", "y", "date"]
    spots = incidents.groupBy(*spot).agg(F.count("*").alias("n"))
    before = spots.withColumns({c: F.floor(at / width) for c, (at, width, _, _) in search_cells().items()}).withColumnsRenamed(
        {"x": "_x", "y": "_y", "date": "_date"})
    after = reached_cells(spots.drop("n"))
    days = F.datediff("date", "_date")
    apart = (F.col("x") - F.col("_x")) ** 2 + (F.col("y") - F.col("_y")) ** 2
    found = (after.join(before, ["category", "cx", "cy", "period"])
             .where(days.between(1, REPEAT_DAYS) & (apart <= NEAR_FEET ** 2))
             .groupBy(*spot).agg(F.sum("n").alias("earlier"), F.min(days).alias("days_since")))
    return incidents.join(found, spot, "left").select(
        "record_id", "category", "date", F.coalesce("earlier", F.lit(0)).cast("long").alias("earlier"), "days_since")


def near_repeat_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every incident with a point, and how many of its category went before it close by."""
    points = tables.archive(spark, data_dir).select("record_id", F.col("x_coordinate").alias("x"), F.col("y_coordinate").alias("y"))
    incidents = single_incidents(clean_table(spark, data_dir)).where("category != ''")
    return near_repeats(incidents.join(points.where("x IS NOT NULL AND y IS NOT NULL"), "record_id"))


def delivery_delays(snapshot: DataFrame) -> DataFrame:
    """Number of incidents by their date and the days from it to their first daily file."""
    lines = snapshot.select(normalize_text("incident_id").alias("id"), "snapshot_date", "snapshot_line", "incident_date")
    last = F.max(F.struct("snapshot_date", "snapshot_line", "incident_date")).alias("_last")
    incidents = lines.where(F.col("id") != PLACEHOLDER_ID).groupBy("id").agg(last, F.min("snapshot_date").alias("_first"))
    dated = with_date_parts(incidents.select("_first", "_last.incident_date")).where("date IS NOT NULL")
    return dated.groupBy("date", F.datediff("_first", "date").alias("delay")).agg(F.count("*").alias("n"))


def nowcast(snapshot: DataFrame) -> DataFrame:
    """Per day of the daily files: incidents seen so far, the share expected to be seen by now, and the expected count.

    The share still to come is told by older days: of the incidents delivered
    within k days, how many had come within fewer. Only the delays' counts, a
    row per day and delay, leave the executors.
    """
    first, last = snapshot.agg(F.min("snapshot_date"), F.max("snapshot_date")).first()
    schema = "date date, seen bigint, share double, expected double"
    if first is None:
        return snapshot.sparkSession.createDataFrame([], schema)
    counts = [(r["date"], r["delay"], r["n"]) for r in delivery_delays(snapshot).where(
        F.col("date").between(F.lit(first), F.lit(last)) & F.col("delay").between(0, MOST_DELAY)).collect()]
    rates = []
    for k in range(1, MOST_DELAY + 1):
        old = [(delay, n) for date, delay, n in counts if (last - date).days >= k]
        within = sum(n for delay, n in old if delay <= k)
        rates.append(sum(n for delay, n in old if delay < k) / within if within else 1.0)
    rows, seen_on = [], Counter()
    for date, _, n in counts:
        seen_on[date] += n
    for i in range((last - first).days + 1):
        day, share = first + dt.timedelta(i), 1.0
        for rate in rates[(last - day).days:]:
            share *= rate
        rows.append((day, seen_on[day], share, seen_on[day] / share if share else None))
    return snapshot.sparkSession.createDataFrame(rows, schema)


def nowcast_recent_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts of the recent feed, corrected for incidents that haven't been delivered yet."""
    return nowcast(tables.snapshot(spark, data_dir))
