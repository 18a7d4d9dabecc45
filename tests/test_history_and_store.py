"""Incident history and incident store, on small rows made up for the tests and on the given tables."""

from __future__ import annotations

import datetime as dt
import json
import random

from blotter.plans import history, store
from blotter.plans.cleaning import PLACEHOLDER_ID
from blotter.sources import tables
from blotter.streaming.recent import latest_deliveries

DAY = dt.date(2017, 11, 1)


def _plain_versions(lines):
    """The same history by a loop over sorted lines."""
    last, files = {}, sorted({r[1] for r in lines})
    for line, day, incident, *values in sorted(lines):
        if incident != PLACEHOLDER_ID:
            texts = [v if i == 2 else "".join(ch for ch in v or "" if ord(ch) < 128).lower() or None
                     for i, v in enumerate(values)]
            last[incident, day] = texts
    out, known, previous = {}, {}, {}
    for (incident, day), values in sorted(last.items()):
        merged = tuple(b if b is not None else a for a, b in zip(known.get(incident, [None] * 9), values))
        if merged != previous.get(incident):
            out.setdefault(incident, []).append([day, day, merged])
        out[incident][-1][1] = day
        known[incident] = previous[incident] = merged
    rows = []
    for incident, versions in out.items():
        for n, (first, end, values) in enumerate(versions, 1):
            withdrawn = False
            if n == len(versions) and values[0]:
                try:
                    date = dt.datetime.strptime(values[0].split()[0], "%m/%d/%Y").date()
                    withdrawn = any(end < f <= date + dt.timedelta(30) for f in files)
                except ValueError:
                    pass
            rows.append((incident, n, first, end, *values, withdrawn))
    return sorted(rows, key=repr)


def test_history_equals_a_plain_loop(spark):
    draw, lines = random.Random(8), []
    for incident in [f"i{n}" for n in range(40)] + [PLACEHOLDER_ID]:
        start = draw.randrange(30)
        # Made up: files are missing, values come and go, and a line may be repeated inside a file.
        for day in range(start, start + draw.randint(1, 25)):
            for _ in range(draw.choice([0, 1, 1, 1, 2]) if day % 9 else 0):
                lines.append((0, DAY + dt.timedelta(day), incident,
                              draw.choice([f"10/{20 + start % 10}/2017 1:02:03 AM"] * 9 + ["soon", None]),
                              draw.choice(["THEFT", "theft", "Théft", None]), draw.choice([1, 1, 1, 2, None]),
                              "x", draw.choice(["MAIN ST", ""]), draw.choice(["A", "a", None]), None, "NO", "N"))
    draw.shuffle(lines)
    lines = [(n, *line[1:]) for n, line in enumerate(lines)]
    got = history.incident_versions(spark.createDataFrame(lines, tables.SNAPSHOT_SCHEMA))
    want = _plain_versions(lines)
    assert sorted(map(tuple, got.collect()), key=repr) == want
    assert {r[-1] for r in want} == {True, False} and max(r[1] for r in want) > 4


def test_history_is_written_whole(spark, small_dir):
    rows = history.build_incident_history(spark, small_dir)
    want = _plain_versions([tuple(r) for r in tables.snapshot(spark, small_dir).collect()])
    assert sorted(map(tuple, rows.collect()), key=repr) == want


def _reply(lat, lng, *codes, status="OK"):
    parts = [{"short_name": c, "long_name": c, "types": ["postal_code"]} for c in codes]
    return json.dumps({"status": status, "results": [{"geometry": {"location": {"lat": lat, "lng": lng}},
                                                      "address_components": parts}]})


def test_recent_incidents_are_placed_and_curated(spark, small_dir):
    directory = tables.zip_directory(spark, small_dir)
    known = directory.where("state = 'CA' AND zip LIKE '9%'").orderBy("zip").limit(2).collect()
    a, b = known[0], known[1]
    when = dt.datetime(2017, 11, 3, 10, 5)
    facts = spark.createDataFrame(
        [("old", when, "theft", 1, "Ashford", a["zip"], 34.0, -118.0, 0), (PLACEHOLDER_ID, when, "theft", 1, "X", "9", 1.0, 1.0, 0)],
        "id string, date timestamp_ntz, category string, stat int, city string, zip string, lat double, lng double, gang int")
    # Made up: one incident per rule.
    recent = [("old", when, "robbery", 1, "elm st", "x", a["zip"]), (PLACEHOLDER_ID, when, "robbery", 1, "elm st", "x", a["zip"]),
              ("replied", when, "larceny theft", 1, "elm st", "x", f"{a['zip']}.0"),
              ("replied-no-code", when, "robbery", None, "oak st", "x", a["zip"]),
              ("centre", None, "robbery", 1, "far st", "x", a["zip"]), ("unlisted", when, "robbery", 1, None, " new  town ", "12345"),
              ("nowhere", when, "robbery", 1, "far st", "x", None), ("dropped", when, "persons missing", 1, "elm st", "x", a["zip"]),
              ("curated", when, "fraud and bad checks", 1, "elm st", "x", a["zip"]), ("late", when.replace(year=2018), "robbery", 1, "elm st", "x", a["zip"]),
              ("harmless", when, "robbery", 77, "elm st", "x", a["zip"])]
    recent = spark.createDataFrame(recent, "id string, date timestamp_ntz, category string, stat int, street string, city string, zip string"
                                   ).selectExpr("*", "double(null) lat", "double(null) lng")
    replies = spark.createDataFrame(
        [("elm st", when, _reply(34.123456, -118.5, b["zip"])), ("oak st", when, _reply(34.2, -118.25)),
         ("far st", when, _reply(1.0, 1.0, status="OVER_QUERY_LIMIT"))], tables.GEOCODE_SCHEMA)
    taxonomy = spark.createDataFrame([(1, 1), (77, 0)], "stat int, criminal int")
    got = {r["id"]: tuple(r)[1:] for r in store.combined_incidents(facts, recent, replies, directory, taxonomy).collect()}
    assert got == {
        "old": ("archive", when, "theft", 1, "Ashford", a["zip"], 34.0, -118.0, None),
        "replied": ("recent", when, "theft", 1, b["primary_city"], b["zip"], 34.1235, -118.5, "geocoder"),
        "replied-no-code": ("recent", when, "robbery", None, a["primary_city"], a["zip"], 34.2, -118.25, "geocoder"),
        "centre": ("recent", None, "robbery", 1, a["primary_city"], a["zip"], round(a["latitude"], 4), round(a["longitude"], 4), "centroid"),
        "unlisted": ("recent", when, "robbery", 1, "New Town", "12345", None, None, None)}
