"""Jobs that need few columns of the incidents, on an archive made up for the tests."""

from __future__ import annotations

import pytest

from blotter.plans import series
from blotter.plans.stages import stage_path
from blotter.sources.tables import SCHEMAS

LINES = [(10, "ROBBERY", "ROBBERY: Weapon (Gun)"), (10, "ROBBERY", "ROBBERY: Weapon (Gun)"), (11, "BURGLARY", "BURGLARY, Vehicles é"),
         (None, "ARSON", "ARSON"), (12, None, "FORGED checks")]


@pytest.fixture
def folder(spark, tmp_path):
    archive = [{"record_id": i, "file_year": 2010 + i % 2, "incident_id": f"i{i}", "incident_date": f"{i + 1}/2/201{i % 2} 10:00:00 PM",
                "category": category, "stat": stat, "stat_desc": text, "zip": "90001", "gang_related": "N", "deleted": "N"}
               for i, (stat, category, text) in enumerate(LINES)]
    corners = [(-118.3, 33.9), (-118.2, 33.9), (-118.2, 34.0), (-118.3, 33.9)]
    rows = {"incident_archive": archive, "zip_polygons": [{"geoid": "90001", "rings": [[dict(lng=x, lat=y) for x, y in corners]]}],
            "zip_directory": [{"zip": "90001", "state": "CA", "primary_city": "Ashford", "latitude": 33.95, "longitude": -118.25}]}
    for name, own in rows.items():
        schema = SCHEMAS[name]
        spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in own], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_daily_series_write_no_feature_table(spark, folder):
    busy = {(r["series"], str(r["date"])): r["y"] for r in series.daily_incident_series(spark, folder).where("y > 0").collect()}
    assert stage_path(spark, folder, "features") is None and stage_path(spark, folder, "clean_incidents") is None
    days = {"2010-01-02": "robbery", "2011-02-02": "robbery", "2010-03-02": "burglary", "2010-05-02": None}
    assert busy == {(name, day): 1.0 for day, own in days.items() for name in (own, "all") if name}
