"""Rejected archive lines and weekly surges."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from collections import Counter

from blotter.plans import alerts, cleaning
from blotter.sources import tables


def test_each_line_is_clean_or_rejected_as_landed(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        raw = tables.archive(spark, folder)
        rejected = cleaning.quarantine_archive_rows(spark, folder)
        clean = cleaning.clean_table(spark, folder).select("record_id")
        ids = [r[0] for r in rejected.select("record_id").union(clean).collect()]
        assert sorted(ids) == sorted(r[0] for r in raw.select("record_id").collect())
        assert rejected.drop("reason").select(*raw.columns).exceptAll(raw).count() == 0
        assert {r[0] for r in rejected.select("reason").distinct().collect()} <= {
            "deleted", "category", "date", "location", "area"}


CLEAN = "id string, file_year int, record_id long, city string, category string, date date"


def test_surges_equal_plain_counting(spark):
    draw, monday = random.Random(2), dt.date(2006, 1, 2)
    # Made up: a quiet category with bursts.
    days = [monday + dt.timedelta(weeks=w, days=draw.randrange(7)) for w in range(-60, 90)
            for _ in range(draw.choice([0, 0, 1, 2, 2, 9]))]
    rows = [(f"i{i}", 2006, i, "Ashford", "theft", day) for i, day in enumerate(days)]
    got = alerts.weekly_surges(spark.createDataFrame(rows, CLEAN)).collect()
    weeks = Counter(day - dt.timedelta(days=day.weekday()) for day in days)
    assert {r["week"] for r in got} == {w for w in weeks if w >= monday}
    for r in got:
        past = [weeks[r["week"] - dt.timedelta(weeks=k)] for k in range(1, 53)]
        mean, deviation = statistics.mean(past), statistics.stdev(past)
        assert r["incidents"] == weeks[r["week"]]
        assert abs(r["expected"] - mean) < 1e-9 and abs(r["deviation"] - deviation) < 1e-9
        assert r["surge"] == (r["incidents"] > mean + 3 * max(deviation, 1))


def test_refiled_incidents_count_once_and_missing_ids_each(spark):
    day, later = dt.date(2007, 3, 5), dt.date(2007, 3, 12)
    none = alerts.PLACEHOLDER_ID
    rows = [("a", 2007, 9, "X", "theft", day), ("a", 2008, 1, "X", "theft", later), (none, 2007, 2, "X", "theft", later),
            (none, 2007, 3, "X", "theft", later), ("b", 2007, 4, "X", "theft", later), ("c", 2007, 5, "", "theft", later),
            ("d", 2007, 6, "Y", "theft", later), ("d", 2007, 7, None, "theft", later)]
    got = [tuple(r)[:4] + (r["surge"],) for r in alerts.weekly_surges(spark.createDataFrame(rows, CLEAN)).collect()]
    assert got == [("X", "theft", later, 4, True)]
