"""Jobs that meet their input or their own output a second time, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import shutil

import numpy as np
import pytest
from blotter.plans.stages import stage
from blotter.sources.csv_files import EXACT_TEXT
from blotter.sources.tables import SNAPSHOT_SCHEMA
from blotter.streaming import recent


def test_stage_follows_new_files(spark, tmp_path):
    source = f"{tmp_path}/rows.parquet"

    def count():
        return stage(spark, str(tmp_path), "doubled", lambda: spark.read.parquet(source).selectExpr("id * 2 AS id")).count()

    spark.range(3).write.parquet(source)
    assert count() == count() == 3
    spark.range(4).write.mode("append").parquet(source)
    assert count() == 7


def test_csv_text_comes_back_unchanged(spark, tmp_path):
    texts = ["burglary ", " x", "", None, 'a "quoted", word', '"', "é ", "two\nlines", "\\", "a\\\"b", "null"]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, t string")
    rows.write.options(**EXACT_TEXT).csv(f"{tmp_path}/out")
    back = spark.read.schema(rows.schema).options(**EXACT_TEXT).csv(f"{tmp_path}/out").orderBy("n").collect()
    assert [r["t"] for r in back] == texts


def _delivery(day, line, city):
    return ("i1", "1/2/2017", "THEFT", city, dt.date(2017, 11, day), line)


def _land(spark, folder, name, *rows):
    frame = spark.createDataFrame(list(rows), "incident_id string, incident_date string, category string, city string, "
                                              "snapshot_date date, snapshot_line long")
    missing = [f for f in SNAPSHOT_SCHEMA if f.name not in frame.columns]
    frame = frame.selectExpr("*", *(f"cast(null as {f.dataType.simpleString()}) {f.name}" for f in missing))
    frame.coalesce(1).write.parquet(f"{folder}/{name}")


def test_stream_survives_crash_lost_checkpoint_and_late_delivery(spark, tmp_path):
    landing, table, first = f"{tmp_path}/landing/*", f"{tmp_path}/table", f"{tmp_path}/c1"

    def sync(checkpoint):
        recent.sync_recent_stream(spark, landing, table, checkpoint).awaitTermination()
        return [(r["id"], r["city"]) for r in recent.recent_incidents(spark, table).collect()]

    _land(spark, f"{tmp_path}/landing", "a", _delivery(5, 1, "old town"), _delivery(5, 2, "new town"))
    assert sync(first) == [("i1", "new town")]
    # The version was written, but the batch was never marked as done.
    shutil.rmtree(f"{first}/commits")
    assert sync(first) == [("i1", "new town")]
    # A new checkpoint starts at batch 0 over the existing table.
    assert sync(f"{tmp_path}/c2") == [("i1", "new town")]
    _land(spark, f"{tmp_path}/landing", "b", _delivery(4, 9, "older town"))
    assert sync(f"{tmp_path}/c3") == sync(first) == [("i1", "new town")]


def _ma1_log_likelihood(z, theta):
    """Exact Gaussian likelihood from the full covariance, with drift and scale at their best values."""
    n = len(z)
    cov = np.diag(np.full(n, 1 + theta ** 2)) + np.diag(np.full(n - 1, theta), 1) + np.diag(np.full(n - 1, theta), -1)
    inverse, ones = np.linalg.inv(cov), np.ones(n)
    drift = ones @ inverse @ z / (ones @ inverse @ ones)
    scale = (z - drift) @ inverse @ (z - drift) / n
    return -0.5 * (n * np.log(2 * np.pi * scale) + np.linalg.slogdet(cov)[1] + n), drift
