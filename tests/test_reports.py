"""Reports recounted row by row in plain Python."""

from __future__ import annotations

from collections import Counter

from blotter.plans import cleaning, features
from blotter.sources import tables


def test_feature_retention(spark, small_dir):
    clean = cleaning.clean_table(spark, small_dir).select("file_year", "year", "hour").collect()
    eligible = Counter(r["year"] for r in clean if r["file_year"] == r["year"] and r["hour"] >= 0)
    kept = Counter(r["year"] for r in features.feature_table(spark, small_dir).select("year").collect())
    got = {r["year"]: (r["eligible"], r["kept"], r["pct_kept"]) for r in features.feature_retention(spark, small_dir).collect()}
    assert got == {y: (eligible[y], kept[y], 100 * kept[y] / eligible[y] if eligible[y] else None) for y in range(2007, 2017)}


def test_pairwise_feature_bins(spark, small_dir):
    columns = ["hour", "lat", "lng", "month", "weekday"]
    rows = features.feature_table(spark, small_dir).select("violent", *columns).collect()
    ends = {c: (min(r[c] for r in rows if r[c] is not None), max(r[c] for r in rows if r[c] is not None)) for c in columns}

    def bin_of(row, c):
        low, high = ends[c]
        return min(int((row[c] - low) / (high - low) * 10) + 1, 10) if high > low else 1

    want = Counter((x, y, r["violent"], bin_of(r, x), bin_of(r, y)) for r in rows for x in columns for y in columns
                   if x <= y and r[x] is not None and r[y] is not None)
    got = {tuple(r)[:5]: r["count"] for r in features.pairwise_feature_bins(spark, small_dir).select(
        "col_x", "col_y", "violent", "bin_x", "bin_y", "count").collect()}
    assert got == dict(want)


def test_audit_counts(spark, small_dir):
    raw = tables.archive(spark, small_dir).select("record_id", "file_year", "category", "deleted").collect()
    dates = {r["record_id"]: r for r in cleaning.parse_incident_dates(spark, small_dir).collect()}
    report = {r["file_year"]: r for r in cleaning.audit_archive_report(spark, small_dir).collect()}

    def kept(row):
        category = "".join(ch for ch in (row["category"] or "").lower() if ch.isascii()).strip()
        return (row["deleted"] or "").lower().startswith("n") and category not in cleaning.EXCLUDED_RAW_CATEGORIES

    def percent(part, whole):
        return 100 * len(part) / len(whole) if whole else None

    assert set(report) == {r["file_year"] for r in raw}
    for year, line in report.items():
        lines = [r for r in raw if r["file_year"] == year]
        ruled = [dates[r["record_id"]] for r in lines if kept(r)]
        dated = [d for d in ruled if d["date"] is not None]
        recent = [d for d in dated if d["year"] > 2000]
        assert (line["rows"], line["unparsed"]) == (len(lines), len(ruled) - len(dated))
        assert line["pct_old_year"] == percent([d for d in dated if d["year"] <= 2000], dated)
        for name, hour in (("pct_unknown_hour", -1), ("pct_midnight", 0), ("pct_noon", 12)):
            assert line[name] == percent([d for d in recent if d["hour"] == hour], recent)


def test_audit_counts_missing_zips_after_2000_only(spark, small_dir):
    # Made up: one line of the year 2000 without a ZIP among lines of later years.
    lines = [("1/1/2000", None), ("1/1/2005", "90001"), ("1/2/2005", None), ("1/3/2005", "90001"), ("1/4/2005", "90001")]
    raw = spark.createDataFrame([(i, 2005, "theft", date, "N", zip_code, None, None) for i, (date, zip_code) in enumerate(lines)],
                                "record_id long, file_year int, category string, incident_date string, deleted string, zip string, "
                                "x_coordinate double, y_coordinate double")
    report = cleaning.audit_report(raw, tables.zip_polygons(spark, small_dir), tables.zip_directory(spark, small_dir)).first()
    assert (report["pct_old_year"], report["pct_no_zip"]) == (20, 25)
