"""Whole jobs: invariants on the given tables, round trips and plan shape."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from blotter.plans import cleaning, features


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_table_invariants(spark, small_dir):
    clean = cleaning.clean_table(spark, small_dir)
    rows = clean.collect()
    assert rows, "no clean rows"
    assert len({r["record_id"] for r in rows}) == len(rows)
    for r in rows:
        assert r["zip"] is not None and r["date"].year > 2000
        assert -119 < r["lng"] < -116 and 32 < r["lat"] < 35
        assert r["location_source"] in ("given", "polygon", "centroid")
        assert r["hour"] == -1 or 0 <= r["hour"] < 48


def test_clean_plan_has_no_python_or_product(spark, small_dir):
    raw = cleaning.tables.archive(spark, small_dir)
    plan = _plan(cleaning.clean_incidents(
        raw, cleaning.tables.zip_polygons(spark, small_dir), cleaning.tables.zip_directory(spark, small_dir)))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_feature_rows_are_model_ready(spark, small_dir):
    f = features.feature_table(spark, small_dir)
    bad = f.where(~F.col("year").between(2007, 2016) | (F.col("hour") < 0) | (F.col("zip") <= 90000)
                  | F.col("category").isin(features.EXCLUDED_MODEL_CATEGORIES))
    assert bad.count() == 0


@pytest.mark.parametrize("job", [features.weekday_hour_heatmap, features.value_frequency, features.label_encode_categories])
def test_feature_profiles_run_on_odd_tables(spark, odd_dir, job):
    assert job(spark, odd_dir).count() > 0
