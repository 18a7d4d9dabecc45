"""Column expressions: dates, coordinates, ZIPs, flags, categories, stems."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from blotter.functions.dates import DATE_PARTS, compose_timestamp, with_date_parts, with_incident_timestamp
from blotter.functions.geo import CA_ZONE_5, normalize_zip, web_mercator_tile
from blotter.functions.text import normalize_description, parse_flag, short_category, title_case_city
from blotter.operators.location import with_points

DATE_CASES = [
    ("1/4/2010 12:00:00 AM", dt.date(2010, 1, 4), 0, 0.0),
    ("1/4/2010 12:00:00 pm", dt.date(2010, 1, 4), 0, 12.0),
    ("01/10/2010 1:30:00 pm", dt.date(2010, 1, 10), 6, 13.5),
    ("1/4/2010 13:15:00 pm", dt.date(2010, 1, 4), 0, 13.25),
    ("5-MAR-09 23:45:00", dt.date(2009, 3, 5), 3, 23.75),
    ("29-feb-08", dt.date(2008, 2, 29), 4, -1.0),
    ("1/4/2010 10:30", dt.date(2010, 1, 4), 0, -1.0),
    ("1/1/2000", dt.date(2000, 1, 1), 5, -1.0),
    ("1/4/2010 12:00:00 AM trailing words", dt.date(2010, 1, 4), 0, 0.0),
    ("1/1/1999", None, None, None),
    ("2010-01-04", None, None, None),
    ("2/30/2010", None, None, None),
    ("5-xyz-09", None, None, None),
    ("5-mar-2009", None, None, None),
    ("unknown", None, None, None),
    ("", None, None, None),
    (None, None, None, None),
]


def test_date_parts(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(DATE_CASES)], "i int, incident_date string")
    rows = {r["i"]: r for r in with_date_parts(df).collect()}
    for i, (_, date, weekday, hour) in enumerate(DATE_CASES):
        r = rows[i]
        assert r["date"] == date, DATE_CASES[i]
        assert r["weekday"] == weekday, DATE_CASES[i]
        assert r["hour"] == (pytest.approx(hour) if hour is not None else None), DATE_CASES[i]
        if date is None:
            assert all(r[k] is None for k in DATE_PARTS)
        else:
            assert (r["year"], r["month"], r["day"]) == (date.year, date.month, date.day)


def test_minute_timestamp_rounds_seconds_first(spark):
    df = spark.createDataFrame([(dt.date(2010, 1, 4), 13 + 2 / 60), (dt.date(2010, 1, 4), -1.0)], "d date, h double")
    got = [r[0] for r in df.select(compose_timestamp(F.col("d"), F.col("h"))).collect()]
    assert got == [dt.datetime(2010, 1, 4, 13, 2), dt.datetime(2010, 1, 4, 0, 0)]


def test_iso_fallback_for_snapshot_dates(spark):
    df = spark.createDataFrame([("2017-11-03 14:05:59",), ("2017-11-03",), ("1/4/2010 1:02:03 pm",), ("junk",)], "s string")
    got = [r["ts"] for r in with_incident_timestamp(df, "s", "ts", iso_fallback=True).collect()]
    assert got == [dt.datetime(2017, 11, 3, 14, 5), dt.datetime(2017, 11, 3), dt.datetime(2010, 1, 4, 13, 2), None]


@pytest.mark.parametrize("x,y,lng,lat", [
    (6561666.6667, 1640416.6667, -118.0, 33.5),
    (6485936.6694, 1840672.3175, -118.25, 34.05),
    (6712311.5877, 2004716.4863, -117.5, 34.5),
])
def test_plane_to_lnglat_known_points(spark, x, y, lng, lat):
    df = spark.createDataFrame([(x, y)], "x_coordinate double, y_coordinate double")
    r = with_points(df).first()
    assert r["lng"] == pytest.approx(lng, abs=1e-7)
    assert r["lat"] == pytest.approx(lat, abs=1e-7)


def test_plane_to_lnglat_inverts_forward_projection(spark):
    feet = 3937.0 / 1200.0
    pts = [(lng, lat) for lng in (-118.9, -118.3, -117.6, -116.2) for lat in (32.2, 33.1, 34.0, 34.9)]
    rows = []
    for lng, lat in pts:
        e, n = CA_ZONE_5.forward(lng, lat)
        rows.append((e * feet, n * feet, lng, lat))
    df = spark.createDataFrame(rows, "x_coordinate double, y_coordinate double, want_lng double, want_lat double")
    for r in with_points(df).collect():
        assert r["lng"] == pytest.approx(r["want_lng"], abs=1e-9)
        assert r["lat"] == pytest.approx(r["want_lat"], abs=1e-9)


def test_missing_coordinate_gives_null_point(spark):
    df = spark.createDataFrame([(None, 1.0), (1.0, None), (0.0, 0.0)], "x_coordinate double, y_coordinate double")
    got = [(r["lng"] is None, r["lat"] is None) for r in with_points(df).collect()]
    assert got == [(True, True), (True, True), (False, False)]


def test_normalize_zip(spark):
    vals = ["90210", "90210.0", "90210-1234", "0", None, "abc", "912345", "-5"]
    df = spark.createDataFrame([(v,) for v in vals], "z string")
    got = [r[0] for r in df.select(normalize_zip(F.col("z"))).collect()]
    assert got == ["90210", "90210", None, None, None, None, "91234", None]


def test_parse_flag(spark):
    vals = ["Yes", "y", "NO", "n/a", "unknown", "", None, "YES"]
    df = spark.createDataFrame([(v,) for v in vals], "f string")
    assert [r[0] for r in df.select(parse_flag(F.col("f"))).collect()] == [1, 1, 0, 0, None, None, None, 1]


@pytest.mark.parametrize("long,short", [
    ("criminal homicide", "homicide"), ("forcible rape", "rape"), ("robbery", "robbery"),
    ("aggravated assault", "assault"), ("grand theft auto", "gta"), ("non-aggravated assaults", "assault"),
    ("weapon laws", "weapon"), ("offenses against family", "family"), ("drunk driving vehicle / boat", "dui"),
    ("felonies miscellaneous", "felonies"), ("larceny theft", "theft"), ("warrants", "warrants"),
])
def test_short_category(spark, long, short):
    df = spark.createDataFrame([(long,)], "c string")
    assert df.select(short_category(F.col("c"))).first()[0] == short


def test_text_helpers(spark):
    df = spark.createDataFrame([("  los   angeles ", " theft, petty (under $400) ")], "c string, d string")
    r = df.select(title_case_city(F.col("c")), normalize_description(F.col("d"))).first()
    assert r[0] == "Los Angeles"
    assert r[1] == "theft petty under 400 "


def test_web_mercator_tile(spark):
    df = spark.createDataFrame([(-118.25, 34.05)], "lng double, lat double")
    t = df.select(web_mercator_tile(F.col("lng"), F.col("lat"), 12).alias("t")).first()["t"]
    assert (t["tile_x"], t["tile_y"]) == (702, 1635)
