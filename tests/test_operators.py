"""DataFrame operators against brute-force versions on small rows built here."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from blotter.operators.location import parse_geocode_replies
from blotter.operators.spatial import match_points_to_shapes
from blotter.operators.stats import exact_quantiles, to_long, with_bins, with_levels


def _h(seed, key):
    return hashlib.md5(f"{seed}:{key}".encode()).hexdigest()


@pytest.fixture(scope="module")
def keyed(spark):
    rows = [(i, ["a", "b", "c", None][i % 4], i % 3 == 0) for i in range(1, 500)]
    return spark.createDataFrame(rows, "record_id long, grp string, flag boolean").repartition(7)


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(1)
    vals = np.concatenate([rng.integers(0, 5, 300).astype(float), rng.normal(size=41)])
    df = spark.createDataFrame([(float(v), "g" if i % 2 else "h") for i, v in enumerate(vals)], "v double, k string")
    got = {r["k"]: r for r in exact_quantiles(df.withColumnRenamed("v", "value"), ["k"], [0.25, 0.5, 0.75]).collect()}
    for k, sel in (("g", vals[1::2]), ("h", vals[0::2])):
        for p in (25, 50, 75):
            assert got[k][f"q{p}"] == pytest.approx(np.percentile(sel, p), abs=1e-12)
        assert got[k]["n"] == len(sel)


def test_single_value_quantile(spark):
    df = spark.createDataFrame([(3.0,)], "value double")
    r = exact_quantiles(df, [], [0.25, 0.75]).first()
    assert (r["q25"], r["q75"], r["n"]) == (3.0, 3.0, 1)


def test_bins_and_levels(spark):
    df = spark.createDataFrame([(0.0,), (2.5,), (5.0,), (10.0,), (None,)], "v double")
    got = [r["b"] for r in with_bins(df, {"b": ("v", 4)}).orderBy(F.col("v").asc_nulls_last()).collect()]
    assert got == [1, 2, 3, 4, None]
    const = spark.createDataFrame([(2.0,), (2.0,)], "v double")
    assert [r["b"] for r in with_bins(const, {"b": ("v", 4)}).collect()] == [1, 1]
    counts = spark.createDataFrame([("a", 10), ("a", 4), ("b", 1)], "k string, count long")
    lv = {(r["k"], r["count"]): r["level"] for r in with_levels(counts, 3, by=["k"]).collect()}
    assert lv == {("a", 10): 3, ("a", 4): 2, ("b", 1): 3}


def test_to_long(spark):
    df = spark.createDataFrame([(1, 2.5)], "a int, b double")
    assert sorted(tuple(r) for r in to_long(df, ["a", "b"]).collect()) == [("a", 1.0), ("b", 2.5)]


def _square(x0, y0, x1, y1):
    return [{"lng": x0, "lat": y0}, {"lng": x1, "lat": y0}, {"lng": x1, "lat": y1}, {"lng": x0, "lat": y1},
            {"lng": x0, "lat": y0}]


def test_point_in_polygon_even_odd(spark):
    shapes = spark.createDataFrame([
        ("A", [_square(0.0, 0.0, 1.0, 1.0), _square(0.4, 0.4, 0.6, 0.6)]),  # a square with a square hole
        ("H", [_square(0.4, 0.4, 0.6, 0.6)]),  # the shape filling the hole
        ("B", [_square(2.0, 2.0, 3.0, 3.0), _square(4.0, 4.0, 5.0, 5.0)]),  # two detached parts
        ("C", [[{"lng": 0.9, "lat": 0.1}, {"lng": 1.5, "lat": 0.1}, {"lng": 1.2, "lat": 0.9},
                {"lng": 0.9, "lat": 0.1}]]),  # a triangle overlapping A
    ], "geoid string, rings array<array<struct<lng:double,lat:double>>>")
    pts = spark.createDataFrame([
        (1, 0.2, 0.2), (2, 0.5, 0.5), (3, 0.99, 0.2), (4, 4.5, 4.5), (5, 1.0, 0.3), (6, 7.0, 7.0),
        (7, 0.4, 0.5), (8, 1.3, 0.3),
    ], "id int, lng double, lat double")
    got = {r["id"]: sorted(r["matched_geoids"]) for r in match_points_to_shapes(pts, shapes, cell=0.3).collect()}
    assert got == {1: ["A"], 2: ["H"], 3: ["A", "C"], 4: ["B"], 5: ["C"], 6: [], 7: [], 8: ["C"]}


def test_geocode_reply_parsing(spark):
    # Replies made up for the test.
    bodies = [
        '{"status": "OK", "results": [{"geometry": {"location": {"lat": 34.1, "lng": -118.2}}, '
        '"address_components": [{"short_name": "90012", "long_name": "90012", "types": ["postal_code"]}]}]}',
        '{"status": "ZERO_RESULTS", "results": []}',
        '{"status": "OK", "results": [',
        None,
    ]
    df = spark.createDataFrame([("a", None, b) for b in bodies], "address string, requested_at timestamp_ntz, body string")
    got = [(r["status"], r["result_count"], r["lat"], r["postal_codes"]) for r in parse_geocode_replies(df).collect()]
    assert got == [("ok", 1, 34.1, ["90012"]), ("failed", 0, None, []), ("failed", 0, None, []),
                   ("failed", 0, None, [])]


def test_extra_trees_rank_the_deciding_predictor_first():
    from blotter.operators.extra_trees import tree_importances

    rng = np.random.default_rng(0)
    x = rng.normal(size=(2000, 4))
    y = np.digitize(x[:, 3], [-0.5, 0.5])
    imps = np.array([tree_importances(x, y, 3, np.random.default_rng(i)) for i in range(5)])
    assert np.all(imps >= 0)
    assert np.allclose(imps.sum(axis=1), 1.0)
    assert int(np.argmax(imps.mean(axis=0))) == 3
