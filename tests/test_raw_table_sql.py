"""Jobs against independent SQL statements of the same results, run by DuckDB."""

from __future__ import annotations

import pytest

from blotter.plans import cleaning, profiling, taxonomy

from .conftest import assert_same_rows, duck_connection

CASES = [
    (cleaning.parse_incident_dates, cleaning.PARSE_INCIDENT_DATES_SQL),
    (cleaning.raw_quality_report, cleaning.RAW_QUALITY_REPORT_SQL),
    (cleaning.load_zip_lookup, cleaning.LOAD_ZIP_LOOKUP_SQL),
    (cleaning.parse_geocode_replies, cleaning.PARSE_GEOCODE_REPLIES_SQL),
    (cleaning.geocode_fill_locations, cleaning.GEOCODE_FILL_LOCATIONS_SQL),
    (taxonomy.build_offence_taxonomy, taxonomy.OFFENCE_TAXONOMY_SQL),
    (taxonomy.yearly_code_list, taxonomy.YEARLY_CODE_LIST_SQL),
    (taxonomy.taxonomy_listing, taxonomy.TAXONOMY_LISTING_SQL),
    (taxonomy.build_serving_taxonomy, taxonomy.SERVING_TAXONOMY_SQL),
    (taxonomy.violent_daily_counts, taxonomy.VIOLENT_DAILY_COUNTS_SQL),
    (profiling.top_values_per_column, profiling.TOP_VALUES_PER_COLUMN_SQL),
    (profiling.distinct_counts_by_year, profiling.DISTINCT_COUNTS_BY_YEAR_SQL),
    (profiling.category_drift, profiling.CATEGORY_DRIFT_SQL),
    (profiling.schema_drift, profiling.SCHEMA_DRIFT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    df = job(spark, data_dir)
    con = duck_connection(data_dir)
    rel = con.sql(sql)
    rows = rel.fetchall()
    names = rel.columns
    assert sorted(names) == sorted(df.columns)
    assert_same_rows(df, rows, columns=names)
