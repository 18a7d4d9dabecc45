"""Alerts on unusual numbers of incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.plans.cleaning import PLACEHOLDER_ID, clean_table

#: The first week with a full year of records before it; a Monday.
FIRST_WEEK = "2006-01-02"
WEEKS = 52


def latest_filings(clean: DataFrame) -> DataFrame:
    """City, category and date of each incident by its latest line; lines without a real id count one each."""
    columns = ["city", "category", "date"]
    known = clean.where(F.col("id") != PLACEHOLDER_ID).groupBy("id").agg(
        F.max_by(F.struct(*columns), F.struct("file_year", "record_id")).alias("_last"))
    unknown = clean.where(~F.coalesce(F.col("id") != PLACEHOLDER_ID, F.lit(False)))
    return known.select("_last.*").unionByName(unknown.select(*columns))


def weekly_surges(clean: DataFrame) -> DataFrame:
    """Weekly incidents per city and category against the 52 weeks before; weeks without incidents count as 0.

    A surge exceeds the mean of those weeks by more than three sample
    deviations, of which one below 1 counts as 1.
    """
    rows = latest_filings(clean).where("city != '' AND category != ''")
    weekly = rows.groupBy("city", "category", F.trunc("date", "week").alias("week")).agg(F.count("*").alias("incidents"))
    number = (F.datediff("week", F.lit(FIRST_WEEK)) / 7).cast("int")
    before = Window.partitionBy("city", "category").orderBy(number).rangeBetween(-WEEKS, -1)
    total = F.coalesce(F.sum("incidents").over(before), F.lit(0))
    squares = F.coalesce(F.sum(F.col("incidents") * F.col("incidents")).over(before), F.lit(0))
    return (weekly.withColumns({"_total": total, "_squares": squares})
            .withColumn("expected", F.col("_total") / WEEKS)
            .withColumn("deviation", F.sqrt((WEEKS * F.col("_squares") - F.col("_total") * F.col("_total"))
                                            / (WEEKS * (WEEKS - 1))))
            .withColumn("surge", F.col("incidents") > F.col("expected") + 3 * F.greatest("deviation", F.lit(1.0)))
            .where(F.col("week") >= FIRST_WEEK)
            .select("city", "category", "week", "incidents", "expected", "deviation", "surge"))


def weekly_surge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every week with incidents of a category in a city, and whether there were unusually many."""
    return weekly_surges(clean_table(spark, data_dir))
