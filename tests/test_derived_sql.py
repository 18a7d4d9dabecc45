"""Jobs built on the clean table against SQL over that same table, run by DuckDB.

The clean table itself needs a point-in-polygon join that DuckDB cannot run
here, so these statements start from the clean table the cleaning job wrote;
the cleaning job is checked by its own tests.
"""

from __future__ import annotations

import duckdb
import pytest

from blotter.plans import cleaning, features, series, taxonomy

from .conftest import assert_same_rows


@pytest.fixture(scope="module", params=["mid_dir", "odd_dir"])
def duck(spark, request):
    data_dir = request.getfixturevalue(request.param)
    con = duckdb.connect()
    for name, df in {
        "clean_incidents": cleaning.clean_table(spark, data_dir),
        "offence_taxonomy": taxonomy.taxonomy_table(spark, data_dir),
        "serving_taxonomy": taxonomy.serving_taxonomy_table(spark, data_dir),
        "model_features": features.feature_table(spark, data_dir),
        "zip_directory": cleaning.tables.zip_directory(spark, data_dir),
    }.items():
        con.register(name + "_frame", df.toArrow())
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM {name}_frame")
    return con, data_dir


def _check(con, sql, df):
    rel = con.sql(sql)
    assert sorted(rel.columns) == sorted(df.columns)
    assert_same_rows(df, rel.fetchall(), columns=rel.columns)


def test_feature_table(spark, duck):
    con, data_dir = duck
    _check(con, features.MODEL_FEATURES_SQL, features.feature_table(spark, data_dir))


def test_daily_series(spark, duck):
    con, data_dir = duck
    _check(con, series.DAILY_SERIES_SQL, series.daily_incident_series(spark, data_dir))


FEATURE_CASES = [
    (features.value_frequency, features.VALUE_FREQUENCY_SQL),
    (features.describe_numeric_features, features.DESCRIBE_NUMERIC_FEATURES_SQL),
    (features.weekday_hour_heatmap, features.WEEKDAY_HOUR_HEATMAP_SQL),
    (features.daily_counts_by_category, features.DAILY_COUNTS_BY_CATEGORY_SQL),
    (features.label_encode_categories, features.LABEL_ENCODE_CATEGORIES_SQL),
    (features.sample_exact_rows, features.SAMPLE_EXACT_ROWS_SQL),
    (features.sample_per_category, features.SAMPLE_PER_CATEGORY_SQL),
    (features.balance_binary_label, features.BALANCE_BINARY_LABEL_SQL),
    (features.split_train_test, features.SPLIT_TRAIN_TEST_SQL),
]


@pytest.mark.parametrize("job,sql", FEATURE_CASES, ids=[c[0].__name__ for c in FEATURE_CASES])
def test_feature_jobs(spark, duck, job, sql):
    con, data_dir = duck
    _check(con, sql, job(spark, data_dir))


SERIES_CASES = [
    (series.split_holdout, series.SPLIT_HOLDOUT_SQL),
    (series.moving_average, series.MOVING_AVERAGE_SQL),
    (series.moving_average_forecast_mse, series.MOVING_AVERAGE_FORECAST_MSE_SQL),
    (series.seasonal_difference, series.SEASONAL_DIFFERENCE_SQL),
    (series.lag_correlation, series.LAG_CORRELATION_SQL),
    (series.autocorrelation, series.AUTOCORRELATION_SQL),
]


@pytest.mark.parametrize("job,sql", SERIES_CASES, ids=[c[0].__name__ for c in SERIES_CASES])
def test_series_jobs(spark, duck, job, sql):
    con, data_dir = duck
    con.register("daily_series_frame", series.series_table(spark, data_dir).toArrow())
    con.execute("CREATE OR REPLACE VIEW daily_series AS SELECT * FROM daily_series_frame")
    _check(con, sql, job(spark, data_dir))
