"""Location jobs against brute-force versions computed here in plain Python."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from blotter.functions.geo import normalize_zip
from blotter.operators import spatial
from blotter.plans import cleaning
from blotter.sources import tables


def _inside(rings, x, y) -> bool:
    """Even-odd rule over all rings; a point on an edge or vertex is outside."""
    crossings = 0
    for ring in rings:
        for a, b in zip(ring[:-1], ring[1:]):
            ax, ay, bx, by = a["lng"], a["lat"], b["lng"], b["lat"]
            cross = (bx - ax) * (y - ay) - (x - ax) * (by - ay)
            if cross == 0 and min(ax, bx) <= x <= max(ax, bx) and min(ay, by) <= y <= max(ay, by):
                return False
            if (ay > y) != (by > y):
                xi = ax + (y - ay) * (bx - ax) / (by - ay)
                if xi > x:
                    crossings += 1
    return crossings % 2 == 1


@pytest.fixture(scope="module")
def shapes(spark, small_dir):
    listed = {r["zip"] for r in tables.zip_directory(spark, small_dir).select("zip").collect()}
    return [(r["geoid"], r["rings"]) for r in tables.zip_polygons(spark, small_dir).collect() if r["geoid"] in listed]


def test_polygon_match_against_brute_force(spark, small_dir, shapes):
    pts = cleaning.plane_to_lnglat(spark, small_dir).where("lng IS NOT NULL").collect()
    got = {r["record_id"]: r["zip"] for r in cleaning.zip_polygon_match(spark, small_dir).collect()}
    want = {}
    for p in pts:
        hits = [g for g, rings in shapes if _inside(rings, p["lng"], p["lat"])]
        if len(hits) == 1:
            want[p["record_id"]] = hits[0]
    assert got == want
    assert len(want) > 0


@pytest.mark.parametrize("max_bytes", [spatial.MAX_BROADCAST_BYTES, 0])
def test_odd_shapes_against_brute_force(spark, max_bytes):
    draw = random.Random(9)

    def ring(n, around, reach):
        points = [(around[0] + draw.choice([draw.uniform(-reach, reach), draw.randrange(-4, 5) * 0.05]),
                   around[1] + draw.choice([draw.uniform(-reach, reach), draw.randrange(-4, 5) * 0.05])) for _ in range(n)]
        return [{"lng": x, "lat": y} for x, y in points + points[:1]]

    # Made up: outlines that cross themselves, with holes, corners on cell borders, and shapes without an area.
    shapes = [(f"s{i}", [ring(draw.choice([3, 4, 9, 40]), (-118 + draw.random(), 34 + draw.random()), draw.choice([0.02, 0.3]))
                         for _ in range(draw.choice([1, 2]))]) for i in range(30)] + [("none", []), ("point", [ring(1, (-118, 34), 0.1)])]
    corners = [(p["lng"], p["lat"]) for _, rings in shapes for r in rings for p in r]
    points = corners[:150] + [(draw.uniform(-118.4, -116.6), draw.uniform(33.6, 35.4)) for _ in range(1500)]
    points += [(x, draw.uniform(33.6, 35.4)) for x, _ in corners[:100]] + [(draw.uniform(-118.4, -116.6), y) for _, y in corners[:100]]
    frame = spark.createDataFrame([(i, *p) for i, p in enumerate(points)] + [(-1, None, 34.0)], "i int, lng double, lat double")
    got = spatial.match_points_to_shapes(frame, spark.createDataFrame(shapes, tables.ZIP_POLYGON_SCHEMA), max_broadcast_bytes=max_bytes)
    got = {r["i"]: sorted(r["matched_geoids"]) for r in got.collect()}
    want = {i: sorted(g for g, rings in shapes if _inside(rings, *p)) for i, p in enumerate(points)} | {-1: []}
    assert got == want and sum(map(len, want.values())) > 500


def test_index_does_not_grow_with_outlines_elsewhere(spark):
    # A circle of many corners: most of its cells hold a flag only.
    turn = [2 * math.pi * i / 20_000 for i in range(20_000)] + [0.0]
    circle = [{"lng": -118 + math.cos(a), "lat": 34 + math.sin(a)} for a in turn]
    cells = spatial.cell_index(spark.createDataFrame([("circle", [circle])], tables.ZIP_POLYGON_SCHEMA)).collect()
    inner = [c for r in cells for c in r["candidates"] if not c["edges"]]
    assert len(inner) > 0.8 * len(cells) and all(c["odd"] and not c["turns"] for c in inner)
    assert sum(len(c["edges"]) for r in cells for c in r["candidates"]) < 1.1 * 20_000


def test_repair_against_brute_force(spark, small_dir, shapes):
    raw = tables.archive(spark, small_dir).select("record_id", "zip").collect()
    pts = {r["record_id"]: (r["lng"], r["lat"]) for r in cleaning.plane_to_lnglat(spark, small_dir).collect()}
    df = spark.createDataFrame([(r["zip"],) for r in raw], "z string")
    zips = [r[0] for r in df.select(normalize_zip(df["z"])).collect()]
    centroids = {r["zip"]: (r["lng"], r["lat"]) for r in cleaning.load_zip_lookup(spark, small_dir).collect()}
    want = {}
    for r, z in zip(raw, zips):
        lng, lat = pts[r["record_id"]]
        if lng is not None and z is not None:
            want[r["record_id"]] = (z, "given")
        elif lng is not None:
            hits = [g for g, rings in shapes if _inside(rings, lng, lat)]
            if len(hits) == 1:
                want[r["record_id"]] = (hits[0], "polygon")
        elif z is not None and z in centroids:
            want[r["record_id"]] = (z, "centroid")
    got = {r["record_id"]: (r["zip"], r["location_source"]) for r in cleaning.repair_locations(spark, small_dir).collect()}
    assert got == want
