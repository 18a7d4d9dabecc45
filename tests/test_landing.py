"""Daily CSV files as a stream: awkward text, damaged records, replays and restarts. All records are made up."""

from __future__ import annotations

import csv
import datetime as dt
import gzip
import io

from blotter.streaming import landing

GOOD = [1, "i1", 'said "no", left', "THEFT ", 12, "back\\slash", "two\nlines", "  Ashford", "É1", "", "N"]


def _file(folder, name, *records, extra=""):
    out = io.StringIO()
    writer = csv.writer(out, quoting=csv.QUOTE_MINIMAL, lineterminator="\n")
    writer.writerow(landing.FILE_COLUMNS)
    writer.writerows(records)
    data = (out.getvalue() + extra).encode()
    (folder / name).write_bytes(gzip.compress(data) if name.endswith("gz") else data)


def test_damaged_records_are_kept_aside(spark, tmp_path):
    files = tmp_path / "files"
    files.mkdir()
    landed = str(tmp_path / "landed")

    def land(checkpoint="c1"):
        landing.land_daily_stream(spark, str(files), landed, str(tmp_path / checkpoint), files_per_trigger=1).awaitTermination()
        return sorted((tuple(r) for r in landing.landed_lines(spark, landed).collect()), key=repr)

    _file(files, "20171106.csv", GOOD, [2, "i2"] + [None] * 9, [3, *GOOD[1:4], "n/a", *GOOD[5:]], [4, *GOOD[1:4], "12.5", *GOOD[5:]],
          extra="5,i5,x\n5,i5,x\nno number,i6,x,x,1,x,x,x,x,x,N\n")
    day, no = dt.date(2017, 11, 6), (None,) * 10
    want = [(day, 1, True, *(v or None for v in GOOD[1:])), (day, 2, True, "i2", *no[1:]), (day, 3, False, *no), (day, 4, False, *no),
            (day, 5, False, *no), (day, 5, False, *no), (day, None, False, *no)]
    want = sorted(want, key=repr)
    assert land() == want
    damaged = {(r["file"], r["record"], r["copies"]) for r in landing.damaged_table(spark, landed).read().collect()}
    assert ("20171106.csv", "5,i5,x", 2) in damaged and len(damaged) == 4
    assert any("n/a" in r for _, r, _ in damaged) and any("no number" in r for _, r, _ in damaged)
    # Nothing new, then all files again under a new checkpoint, then an older file that comes late.
    assert land() == want and land("c2") == want
    _file(files, "20171105.csv.gz", GOOD)
    late = sorted(want + [(dt.date(2017, 11, 5), 1, True, *(v or None for v in GOOD[1:]))], key=repr)
    assert land() == late
