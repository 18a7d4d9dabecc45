"""Landed CSV files: round trips through headers that change between years."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from blotter.session import fresh_dir
from blotter.sources import csv_files, tables

from .conftest import normalized_rows


def _empty_as_null(df):
    """CSV has no NULL: an empty field reads back as NULL."""
    return df.withColumns({f.name: F.nullif(F.col(f.name), F.lit("")) for f in df.schema.fields
                           if f.dataType.simpleString() == "string"})


def test_header_name():
    assert csv_files.header_name('﻿"INCIDENT_ID" ') == "incident_id"


def test_yearly_archive_round_trip(spark, small_dir):
    raw = tables.archive(spark, small_dir)
    folder = fresh_dir(spark, "csv_archive")
    cols = [c for c in raw.columns if c != "record_id"]
    years = sorted(r[0] for r in raw.select("file_year").distinct().collect())
    for i, y in enumerate(years):
        part = raw.where(F.col("file_year") == y).drop("record_id", "file_year")
        if i % 3 == 1:
            part = part.select(*reversed(part.columns))  # another column order
        if i % 3 == 2:
            part = part.select(*[F.col(c).alias(c.upper()) for c in part.columns])  # upper-case header
        if y == 2017:
            part = part.drop("x_coordinate", "y_coordinate")  # a year without coordinates
        writer = part.coalesce(1).write.options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        if i % 2:
            writer = writer.option("compression", "gzip")
        writer.csv(os.path.join(folder, f"{y}.csv.gz" if i % 2 else f"{y}.csv"))
    got = csv_files.scan_yearly_archive(spark, folder, years[0], years[-1] + 1)
    assert got.select("record_id").distinct().count() == got.count()
    want = _empty_as_null(raw).withColumn("x_coordinate", F.when(F.col("file_year") != 2017, F.col("x_coordinate")))
    want = want.withColumn("y_coordinate", F.when(F.col("file_year") != 2017, F.col("y_coordinate")))
    assert normalized_rows(got.select(*cols).collect()) == normalized_rows(want.select(*cols).collect())


def test_daily_snapshot_round_trip(spark, small_dir):
    snap = tables.snapshot(spark, small_dir)
    folder = fresh_dir(spark, "csv_snapshots")
    days = sorted(r[0] for r in snap.select("snapshot_date").distinct().collect())[:5]
    for d in days:
        part = snap.where(F.col("snapshot_date") == d).drop("snapshot_line", "snapshot_date")
        part.coalesce(1).write.options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(
            os.path.join(folder, d.strftime("%Y%m%d") + ".csv"))
    got = csv_files.scan_daily_snapshots(spark, folder)
    cols = [c for c in snap.columns if c != "snapshot_line"]
    want = _empty_as_null(snap.where(F.col("snapshot_date").isin(days)))
    assert normalized_rows(got.select(*cols).collect()) == normalized_rows(want.select(*cols).collect())
