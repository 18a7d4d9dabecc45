"""Missing ids, places without a point, near repeats and the nowcast against plain loops, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
import statistics

from blotter.plans import patterns, repair
from blotter.plans.cleaning import PLACEHOLDER_ID as NONE, clean_table, plane_to_lnglat
from blotter.sources import tables

DAY = dt.date(2012, 5, 1)


def test_missing_ids_equal_a_plain_loop(spark):
    draw = random.Random(1)
    rows = [(n, draw.choice([NONE, NONE, NONE, "a", "b", ""]), draw.choice([DAY, DAY + dt.timedelta(1)]), draw.choice([0.0, -1.0, 5.5, 7.0]),
             draw.choice([1, 2, None]), draw.choice(["elm st", "oak st", "", None]), draw.choice(["X", "Y"])) for n in range(900)]
    schema = "record_id long, id string, date date, hour double, stat int, address string, city string"
    got = sorted(tuple(r) for r in repair.resolved_ids(spark.createDataFrame(rows, schema)).collect())
    want = []
    for r in rows:
        if r[1] == NONE:
            alike = [o for o in rows if o[2:] == r[2:]] if r[3] > 0 and all(v not in (None, "") for v in r[2:]) else [r]
            real = {o[1] for o in alike} - {NONE, ""}
            known = len(real) == 1
            want.append((r[0], real.pop() if known else f"new-{min(o[0] for o in alike if o[1] == NONE)}", known))
    assert got == want and {k for *_, k in want} == {True, False}


def _place(address, city):
    names = [re.sub(r"\s+", " ", "".join(ch for ch in v or "" if ch.isascii()).lower()).strip() for v in (address, city)]
    return tuple(names) if all(names) else None


def test_address_history_equals_a_plain_loop(spark, small_dir):
    points = {r["record_id"]: (r["lng"], r["lat"]) for r in plane_to_lnglat(spark, small_dir).collect() if r["lng"] is not None}
    archive, daily = tables.archive(spark, small_dir).collect(), tables.snapshot(spark, small_dir).collect()
    known = {}
    for r in archive:
        x, y = points.get(r["record_id"], (0, 0))
        if -119 < x < -116 and 32 < y < 35 and _place(r["address"], r["city"]):
            known.setdefault(_place(r["address"], r["city"]), []).append((x, y))
    want = {}
    lines = [("archive", r["record_id"], r) for r in archive if r["x_coordinate"] is None or r["y_coordinate"] is None]
    for source, line, r in lines + [("snapshot", r["snapshot_line"], r) for r in daily]:
        own = known.get(_place(r["address"], r["city"]), [])
        middle = tuple(statistics.median(v) for v in zip(*own)) if own else (None, None)
        near = [p for p in own if all(abs(a - b) <= 0.005 for a, b in zip(p, middle))]
        want[source, line] = (len(own), *(middle if 2 * len(near) > len(own) else (None, None)))
    got = {(r["source"], r["line"]): (r["known"], r["lng"], r["lat"]) for r in repair.locate_by_address_history(spark, small_dir).collect()}
    assert got.keys() == want.keys()
    for k, (n, *point) in want.items():
        assert got[k][0] == n and all(a == b or math.isclose(a, b) for a, b in zip(got[k][1:], point))


def test_unreliable_places_have_no_point(spark):
    archive = [("1 Elm  St", "Äshford", 6.4e6, 1.8e6)] * 3 + [("1 ELM ST ", "shford", 6.5e6, 1.8e6)] * 3 + [("2 elm st", "x", 6.4e6, 1.8e6)] * 2
    rows = spark.createDataFrame(archive, "address string, city string, x_coordinate double, y_coordinate double")
    got = {r["address"]: (r["known"], r["reliable"]) for r in repair.address_directory(rows).collect()}
    assert got == {"1 elm st": (6, False), "2 elm st": (2, True)}


def test_near_repeats_equal_all_pairs(spark):
    draw = random.Random(2)
    rows = [(n, draw.choice(["theft", "theft", "arson"]), DAY + dt.timedelta(draw.randrange(60)),
             draw.choice([0.0, 660.0, -1.0, draw.uniform(-3000, 3000)]), draw.choice([0.0, draw.uniform(-3000, 3000)])) for n in range(900)]
    rows += [(1000 + i, "rare", dt.date(2012, 5, d), 5.0, 5.0) for i, d in enumerate((1, 1, 5, 19))]
    got = {r["record_id"]: (r["earlier"], r["days_since"]) for r in patterns.near_repeats(
        spark.createDataFrame(rows, "record_id long, category string, date date, x double, y double")).collect()}
    for n, category, date, x, y in rows:
        days = [(date - d).days for _, c, d, a, b in rows if c == category and math.hypot(x - a, y - b) <= 660 and 1 <= (date - d).days <= 14]
        assert got[n] == (len(days), min(days, default=None))
    assert [got[i] for i in range(1000, 1004)] == [(0, None), (0, None), (2, 4), (1, 14)]


def test_search_for_repeats_copies_few_rows(spark):
    draw = random.Random(3)
    rows = [(DAY + dt.timedelta(draw.randrange(90)), draw.uniform(-1e5, 1e5), draw.uniform(-1e5, 1e5)) for _ in range(500)]
    assert patterns.reached_cells(spark.createDataFrame(rows, "date date, x double, y double")).count() < 8.2 * 500


def test_repeats_of_the_archive(spark, small_dir):
    got = patterns.near_repeat_incidents(spark, small_dir).collect()
    clean = clean_table(spark, small_dir).collect()
    latest = {}
    for r in sorted(clean, key=lambda r: (r["file_year"], r["record_id"])):
        latest[r["record_id"] if r["id"] == NONE else r["id"]] = r
    located = {r["record_id"] for r in tables.archive(spark, small_dir).where("x_coordinate IS NOT NULL AND y_coordinate IS NOT NULL").collect()}
    assert {r["record_id"] for r in got} == {r["record_id"] for r in latest.values() if r["category"] and r["record_id"] in located}


def test_nowcast_equals_a_plain_loop(spark, small_dir):
    lines = tables.snapshot(spark, small_dir).where(f"incident_id != '{NONE}'").collect()
    first, last = (f(r["snapshot_date"] for r in tables.snapshot(spark, small_dir).collect()) for f in (min, max))
    incidents = {}
    for r in sorted(lines, key=lambda r: (r["snapshot_date"], r["snapshot_line"])):
        seen = incidents.setdefault(r["incident_id"], [r["snapshot_date"], None])
        try:
            seen[1] = dt.datetime.strptime((r["incident_date"] or "").split(" ")[0], "%m/%d/%Y").date()
        except ValueError:
            seen[1] = None
    dated = [(date, (start - date).days) for start, date in incidents.values() if date and first <= date <= last and 0 <= (start - date).days <= 30]
    rate = {}
    for k in range(1, 31):
        old = [delay for date, delay in dated if date <= last - dt.timedelta(k)]
        rate[k] = sum(d < k for d in old) / sum(d <= k for d in old) if any(d <= k for d in old) else 1
    got = patterns.nowcast_recent_counts(spark, small_dir).orderBy("date").collect()
    assert [r["date"] for r in got] == [first + dt.timedelta(i) for i in range((last - first).days + 1)]
    for r in got:
        share = math.prod(v for k, v in rate.items() if k > (last - r["date"]).days)
        assert r["seen"] == sum(date == r["date"] for date, _ in dated) and math.isclose(r["share"], share)
        assert r["expected"] is None if share == 0 else math.isclose(r["expected"], r["seen"] / share)
