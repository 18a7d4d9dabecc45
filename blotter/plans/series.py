"""Daily count series and their diagnostics, one series per category plus 'all'.

The series table is gap-free: one row per (series, day) of the feature
years. Its size is bounded by (categories + 1) x days, whatever the number
of incidents, so window functions partitioned by series are cheap. Numeric
routines that have no SQL form run per series (or per series and block of
lags) in ``applyInPandas`` with NumPy.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from blotter.operators import kernels
from blotter.plans.features import feature_rows
from blotter.plans.stages import stage

SERIES_START = dt.date(2007, 1, 1)
SERIES_END = dt.date(2016, 12, 31)
ALL_SERIES = "all"
HOLDOUT_DAYS = 365
MAX_LAG_SCAN = 369
ACF_LAGS = 90
BARTLETT_Z_50 = 0.6744897502  # two-sided 50% normal quantile

SERIES_COLUMNS = ["series", "date", "t", "y"]


def _by_series() -> Window:
    return Window.partitionBy("series").orderBy("t")


def daily_counts(features: DataFrame, start: dt.date = SERIES_START, end: dt.date = SERIES_END) -> DataFrame:
    """Incidents per category, and of all, on the days that have any."""
    rows = features.where(F.col("date").between(F.lit(start), F.lit(end)))
    return rows.select(
        "date", F.explode(F.array(F.col("category"), F.lit(ALL_SERIES))).alias("series")
    ).where(F.col("series").isNotNull()).groupBy("series", "date").agg(F.count(F.lit(1)).alias("_n"))


def daily_series(counts: DataFrame, start: dt.date = SERIES_START, end: dt.date = SERIES_END) -> DataFrame:
    """Gap-free daily counts per category and for all incidents; missing days are 0. Reads ``counts`` twice."""
    keys = counts.select("series").union(counts.sparkSession.createDataFrame([(ALL_SERIES,)], "series string")).distinct()
    calendar = keys.select("series", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date"))
    joined = calendar.join(counts, ["series", "date"], "left")
    return joined.select(
        "series", "date",
        F.datediff("date", F.lit(start)).cast("int").alias("t"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("double").alias("y"),
    )


def series_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily series of ``data_dir``, written once per application."""
    def counts() -> DataFrame:
        return stage(spark, data_dir, "daily_counts", lambda: daily_counts(feature_rows(spark, data_dir)))

    return stage(spark, data_dir, "daily_series", lambda: daily_series(counts())).select(*SERIES_COLUMNS)


def spread_groups(rows: DataFrame, *keys: str) -> GroupedData:
    """``rows`` grouped for work that takes long per group.

    The series are small, so the optimizer would gather them into one
    partition; a fixed number of partitions keeps every core busy.
    """
    return rows.repartition(2 * rows.sparkSession.sparkContext.defaultParallelism, *keys).groupBy(*keys)


def daily_incident_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free daily counts 2007-2016 per short category and for all incidents."""
    return series_table(spark, data_dir)


def with_holdout(ts: DataFrame, n: int = HOLDOUT_DAYS) -> DataFrame:
    """Add is_test: the n days with the largest t of each series."""
    w = Window.partitionBy("series")
    return ts.withColumn("is_test", F.col("t") > F.max("t").over(w) - n)


def split_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every series day with is_test marking the last 365 days."""
    return with_holdout(series_table(spark, data_dir))


def trailing_mean(y: Column, window: int, include_current: bool = True) -> Column:
    """Mean of the last ``window`` values (ending today or yesterday); NULL until the window is full."""
    hi = 0 if include_current else -1
    w = _by_series().rowsBetween(hi - window + 1, hi)
    return F.when(F.count(y).over(w) == window, F.avg(y).over(w))


def moving_average(spark: SparkSession, data_dir: str, window: int = 7) -> DataFrame:
    """Trailing seven-day mean of every series, including the current day."""
    ts = series_table(spark, data_dir)
    return ts.withColumn("ma", trailing_mean(F.col("y"), window))


def moving_average_forecast_mse(spark: SparkSession, data_dir: str, window: int = 7) -> DataFrame:
    """Holdout MSE of moving-average forecasts with and without the forecast day."""
    ts = with_holdout(series_table(spark, data_dir)).withColumns({
        "_inc": trailing_mean(F.col("y"), window, True),
        "_pri": trailing_mean(F.col("y"), window, False),
    })
    test = ts.where(F.col("is_test") & F.col("_inc").isNotNull() & F.col("_pri").isNotNull())
    return test.groupBy("series").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.pow(F.col("y") - F.col("_inc"), 2)).alias("mse_including"),
        F.avg(F.pow(F.col("y") - F.col("_pri"), 2)).alias("mse_prior"),
    )


def difference(ts: DataFrame, lags: list[int], value: str = "y", out: str = "value") -> DataFrame:
    """Apply z(t) - z(t - lag) for each lag in turn; rows where any step is undefined are dropped."""
    w = _by_series()
    cur = ts.withColumn(out, F.col(value))
    for k in lags:
        cur = cur.withColumn(out, F.col(out) - F.lag(out, k).over(w)).where(F.col(out).isNotNull())
    return cur


def seasonal_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every series differenced by lag 1, then by lag 7."""
    return difference(series_table(spark, data_dir), [1, 7]).select("series", "date", "t", "value")


def sequence_windows(spark: SparkSession, data_dir: str, steps: int = 7) -> DataFrame:
    """Sliding inputs of ``steps`` days with targets shifted one day ahead."""
    ts = series_table(spark, data_dir)
    w = _by_series()
    x = F.array(*[F.lag("y", k).over(w) for k in range(steps - 1, 0, -1)], F.col("y"))
    target = F.array(*[F.lag("y", k).over(w) for k in range(steps - 2, 0, -1)], F.col("y"), F.lead("y", 1).over(w))
    out = ts.select("series", F.col("t").alias("t_end"), x.alias("x"), target.alias("target"),
                    F.lead("y", 1).over(w).alias("_next"))
    return out.where((F.col("t_end") >= steps - 1) & F.col("_next").isNotNull()).drop("_next")


# ---------------------------------------------------------------------------
# Decomposition.


def decompose(ts: DataFrame, period: int, value: str = "y") -> DataFrame:
    """Additive decomposition of ``value`` per series: trend, seasonal, resid.

    Only rows with a value take part; the phase counts from the first such
    row. The centred trend comes from a running sum (so its cost does not
    grow with the period): the window sum is a difference of two running
    sums, with half weight on both ends for an even period.
    """
    h = period // 2
    rows = ts.where(F.col(value).isNotNull())
    w_all = Window.partitionBy("series")
    rows = rows.withColumn("_pos", F.col("t") - F.min("t").over(w_all))
    w = Window.partitionBy("series").orderBy("_pos")
    cs = F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("_cs", cs)
    ahead = F.lead("_cs", h).over(w)
    behind = F.when(F.col("_pos") > h, F.lag("_cs", h + 1).over(w)).otherwise(F.lit(0.0))
    window_sum = ahead - behind
    if period % 2 == 0:
        window_sum = window_sum - 0.5 * F.lag(value, h).over(w) - 0.5 * F.lead(value, h).over(w)
    trend = F.when((F.col("_pos") >= h) & ahead.isNotNull(), window_sum / period)
    rows = rows.withColumn("trend", trend).withColumn("_phase", F.col("_pos") % period)
    phase = rows.where(F.col("trend").isNotNull()).groupBy("series", "_phase").agg(
        F.avg(F.col(value) - F.col("trend")).alias("_s")
    )
    phase = phase.withColumn("_s", F.col("_s") - F.avg("_s").over(Window.partitionBy("series")))
    out = rows.join(F.broadcast(phase), ["series", "_phase"], "left").withColumn(
        "seasonal", F.coalesce(F.col("_s"), F.lit(0.0))
    )
    out = out.withColumn("resid", F.col(value) - F.col("trend") - F.col("seasonal"))
    return out.drop("_pos", "_cs", "_phase", "_s")


def seasonal_decompose(spark: SparkSession, data_dir: str, period: int = 7) -> DataFrame:
    """Weekly additive decomposition of every series."""
    return decompose(series_table(spark, data_dir), period).select("series", "date", "t", "trend", "seasonal", "resid")


def multi_seasonal_decompose(spark: SparkSession, data_dir: str, periods: tuple[int, ...] = (365, 30, 7)) -> DataFrame:
    """Yearly, monthly and weekly decompositions in turn; trends and seasonals summed.

    Each stage decomposes the previous stage's residual on the rows where it
    is defined.
    """
    ts = series_table(spark, data_dir)
    out = ts.select("series", "date", "t")
    cur = ts.select("series", "date", "t", F.col("y").alias("v"))
    for i, p in enumerate(periods):
        d = decompose(cur, p, "v")
        out = out.join(d.select("series", "t", F.col("trend").alias(f"_tr{i}"), F.col("seasonal").alias(f"_se{i}")),
                       ["series", "t"], "left")
        cur = d.select("series", "date", "t", F.col("resid").alias("v"))
    out = out.join(cur.select("series", "t", F.col("v").alias("resid")), ["series", "t"], "left")
    trend = sum((F.col(f"_tr{i}") for i in range(1, len(periods))), F.col("_tr0"))
    seasonal = sum((F.col(f"_se{i}") for i in range(1, len(periods))), F.col("_se0"))
    return out.select("series", "date", "t", trend.alias("trend"), seasonal.alias("seasonal"), "resid")


# ---------------------------------------------------------------------------
# Correlation, unit roots and quantile plots (per-series NumPy kernels).


def _lag_blocks(ts: DataFrame, max_lag: int, block: int) -> DataFrame:
    """Each series repeated once per block of lags, so blocks run in parallel."""
    starts = list(range(1, max_lag + 1, block))
    return ts.select("series", "t", "y", F.explode(F.array(*[F.lit(s) for s in starts])).alias("lag_from")).withColumn(
        "lag_to", F.least(F.col("lag_from") + block - 1, F.lit(max_lag))
    )


def lag_correlation_table(ts: DataFrame, max_lag: int = MAX_LAG_SCAN, block: int = 41) -> DataFrame:
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("t")
        lags = np.arange(int(pdf["lag_from"].iloc[0]), int(pdf["lag_to"].iloc[0]) + 1)
        r = kernels.lag_correlations(pdf["y"].to_numpy(float), lags)
        return pd.DataFrame({"series": pdf["series"].iloc[0], "lag": lags.astype("int32"), "r": r})

    return _lag_blocks(ts, max_lag, block).groupBy("series", "lag_from").applyInPandas(
        run, "series string, lag int, r double"
    ).withColumn("r", F.when(~F.isnan("r"), F.col("r")))


def lag_correlation(spark: SparkSession, data_dir: str, max_lag: int = MAX_LAG_SCAN) -> DataFrame:
    """Correlation of each series with its lagged copy for lags 1..369."""
    return lag_correlation_table(series_table(spark, data_dir), max_lag)


def autocorrelation(spark: SparkSession, data_dir: str, lags: int = ACF_LAGS) -> DataFrame:
    """Sample ACF for lags 0..90 with a 50% Bartlett band."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        y = pdf.sort_values("t")["y"].to_numpy(float)
        acf = kernels.autocorrelations(y, lags)
        lower, upper = kernels.bartlett_bands(acf, len(y), BARTLETT_Z_50)
        return pd.DataFrame({"series": pdf["series"].iloc[0], "lag": np.arange(lags + 1, dtype="int32"),
                             "acf": acf, "lower": lower, "upper": upper})

    out = series_table(spark, data_dir).groupBy("series").applyInPandas(
        run, "series string, lag int, acf double, lower double, upper double"
    )
    return out.select("series", "lag", *[F.when(~F.isnan(c), F.col(c)).alias(c) for c in ("acf", "lower", "upper")])


def partial_autocorrelation(spark: SparkSession, data_dir: str, lags: int = ACF_LAGS) -> DataFrame:
    """Yule-Walker PACF for lags 0..90."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        y = pdf.sort_values("t")["y"].to_numpy(float)
        return pd.DataFrame({"series": pdf["series"].iloc[0], "lag": np.arange(lags + 1, dtype="int32"),
                             "pacf": kernels.partial_autocorrelations(y, lags)})

    out = series_table(spark, data_dir).groupBy("series").applyInPandas(run, "series string, lag int, pacf double")
    return out.withColumn("pacf", F.when(~F.isnan("pacf"), F.col("pacf")))


@pandas_udf(DoubleType())
def normal_inverse_cdf(p: pd.Series) -> pd.Series:
    """Standard normal quantile function."""
    from statistics import NormalDist

    nd = NormalDist()
    return p.map(lambda v: nd.inv_cdf(v) if v is not None and 0 < v < 1 else None)


def normal_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted values against normal quantiles at Filliben positions, with a least-squares line."""
    ts = series_table(spark, data_dir)
    w = Window.partitionBy("series").orderBy("y", "t")
    ranked = ts.select("series", "y", F.row_number().over(w).alias("i"), F.count(F.lit(1)).over(
        Window.partitionBy("series")).alias("n"))
    last = F.pow(F.lit(0.5), 1.0 / F.col("n"))
    m = F.when(F.col("i") == F.col("n"), last).when(F.col("i") == 1, 1 - last).otherwise(
        (F.col("i") - 0.3175) / (F.col("n") + 0.365)
    )
    q = ranked.withColumn("quantile", normal_inverse_cdf(m))
    line = q.groupBy("series").agg(
        F.regr_slope("y", "quantile").alias("_b"), F.regr_intercept("y", "quantile").alias("_a")
    )
    return q.join(F.broadcast(line), "series").select(
        "series", F.col("i").cast("int").alias("i"), F.col("y").alias("value"), "quantile",
        (F.col("_a") + F.col("_b") * F.col("quantile")).alias("fitted"),
    )


ADF_SCHEMA = "series string, n bigint, used_lag int, statistic double, p_value double, crit_1 double, " \
             "crit_5 double, crit_10 double"


def adf_table(ts: DataFrame) -> DataFrame:
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        y = pdf.sort_values("t")["y"].to_numpy(float)
        res = kernels.adf(y)
        row = {"series": pdf["series"].iloc[0], "n": len(y), "used_lag": None, "statistic": None, "p_value": None,
               "crit_1": None, "crit_5": None, "crit_10": None}
        if res:
            row.update(res)
        return pd.DataFrame([row])

    return spread_groups(ts, "series").applyInPandas(run, ADF_SCHEMA)


def adf_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Augmented Dickey-Fuller test (constant, AIC lag choice) per series."""
    return adf_table(series_table(spark, data_dir))


def lag_scan_table(ts: DataFrame, max_lag: int = MAX_LAG_SCAN, block: int = 12) -> DataFrame:
    """Per series and lag: r (as lag_correlation) and the ADF statistic of the lag difference."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("t")
        y = pdf["y"].to_numpy(float)
        lags = np.arange(int(pdf["lag_from"].iloc[0]), int(pdf["lag_to"].iloc[0]) + 1)
        r = kernels.lag_correlations(y, lags)
        stats = []
        for k in lags:
            res = kernels.adf(y[k:] - y[:-k]) if k < len(y) else None
            stats.append(res["statistic"] if res else np.nan)
        return pd.DataFrame({"series": pdf["series"].iloc[0], "lag": lags.astype("int32"), "r": r,
                             "adf": np.array(stats, dtype=float)})

    scan = spread_groups(_lag_blocks(ts, max_lag, block), "series", "lag_from").applyInPandas(
        run, "series string, lag int, r double, adf double"
    ).select("series", "lag", *[F.when(~F.isnan(c), F.col(c)).alias(c) for c in ("r", "adf")])
    # A window, as joining the best lags to the scan would run the tests twice.
    w = Window.partitionBy("series")
    min_adf = F.min_by("lag", F.when(F.col("adf").isNotNull(), F.struct("adf", "lag"))).over(w)
    max_corr = F.max_by("lag", F.when(F.col("r").isNotNull(), F.struct(F.abs("r"), "lag"))).over(w)
    return scan.select(
        "series", "lag", "r", "adf",
        F.coalesce(F.col("lag") == min_adf, F.lit(False)).alias("is_min_adf"),
        F.coalesce(F.col("lag") == max_corr, F.lit(False)).alias("is_max_corr"),
    )


def lag_scan_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage(spark, data_dir, "lag_scan", lambda: lag_scan_table(series_table(spark, data_dir)))


def lag_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag correlation and lag-difference ADF statistic for lags 1..369, strongest lags marked."""
    return lag_scan_stage(spark, data_dir).select("series", "lag", "r", "adf", "is_min_adf", "is_max_corr")


def auto_difference(spark: SparkSession, data_dir: str, min_abs_r: float = 0.25, max_adf: float = -6.0) -> DataFrame:
    """Difference each series by every strongly correlated, clearly stationary lag, strongest first."""
    scan = lag_scan_stage(spark, data_dir)
    chosen = scan.where((F.abs("r") > min_abs_r) & (F.col("adf") < max_adf)).groupBy("series").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct((-F.abs("r")).alias("o"), F.col("lag").alias("lag")))),
            lambda s: s["lag"],
        ).alias("lags")
    )
    ts = series_table(spark, data_dir).join(F.broadcast(chosen), "series", "left").withColumn(
        "lags", F.coalesce(F.col("lags"), F.array().cast("array<int>"))
    )

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("t")
        lags = list(pdf["lags"].iloc[0])
        z = pdf["y"].to_numpy(float)
        t = pdf["t"].to_numpy()
        dates = pdf["date"].to_numpy()
        for k in lags:
            z = z[k:] - z[:-k]
            t, dates = t[k:], dates[k:]
        return pd.DataFrame({"series": pdf["series"].iloc[0], "date": dates, "t": t.astype("int32"), "value": z,
                             # Typed, as the lags can use up the whole series and leave no rows to tell the type by.
                             "lags": pd.Series([np.array(lags, dtype="int32")] * len(z), dtype=object)})

    return ts.groupBy("series").applyInPandas(run, "series string, date date, t int, value double, lags array<int>")


# ---------------------------------------------------------------------------
# Forecasts.


def arima_walk_forward_table(ts: DataFrame, holdout: int = HOLDOUT_DAYS) -> DataFrame:
    """One-day ARIMA(0,1,1)-with-drift forecasts of each holdout day, refitted on all earlier days."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("t")
        y = pdf["y"].to_numpy(float)
        n = len(y)
        origins = np.arange(max(n - holdout, 0), n)
        fc = kernels.arima011_walk_forward(y, origins) if n else np.array([])
        return pd.DataFrame({"series": pdf["series"].iloc[0], "date": pdf["date"].to_numpy()[origins],
                             "y": y[origins], "forecast": fc})

    out = spread_groups(ts, "series").applyInPandas(run, "series string, date date, y double, forecast double")
    return out.withColumn("forecast", F.when(~F.isnan("forecast"), F.col("forecast")))


def arima_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walk-forward one-day ARIMA(0,1,1) forecasts over the last 365 days of every series."""
    return arima_walk_forward_table(series_table(spark, data_dir))


# ---------------------------------------------------------------------------
# Independent SQL of the same results (DuckDB) of the daily series over the feature table, registered
# as the view ``model_features``.

DAILY_SERIES_SQL = f"""
WITH r AS (
  SELECT date, category FROM model_features WHERE date BETWEEN DATE '{SERIES_START}' AND DATE '{SERIES_END}'
), c AS (
  SELECT series, date, count(*) AS n FROM (
    SELECT date, category AS series FROM r WHERE category IS NOT NULL
    UNION ALL SELECT date, '{ALL_SERIES}' FROM r
  ) GROUP BY ALL
), k AS (SELECT DISTINCT series FROM c UNION SELECT '{ALL_SERIES}'),
cal AS (
  SELECT series, CAST(d AS DATE) AS date FROM k,
    range(TIMESTAMP '{SERIES_START}', TIMESTAMP '{SERIES_END}' + INTERVAL 1 DAY, INTERVAL 1 DAY) AS g(d)
)
SELECT cal.series, cal.date, CAST(datediff('day', DATE '{SERIES_START}', cal.date) AS INT) AS t,
  CAST(coalesce(c.n, 0) AS DOUBLE) AS y
FROM cal LEFT JOIN c ON cal.series = c.series AND cal.date = c.date
"""

# The statements below read the daily series as the view ``daily_series``.

SPLIT_HOLDOUT_SQL = f"""
SELECT *, t > max(t) OVER (PARTITION BY series) - {HOLDOUT_DAYS} AS is_test FROM daily_series
"""

MOVING_AVERAGE_SQL = """
SELECT *, CASE WHEN count(y) OVER w = 7 THEN avg(y) OVER w END AS ma FROM daily_series
WINDOW w AS (PARTITION BY series ORDER BY t ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

MOVING_AVERAGE_FORECAST_MSE_SQL = f"""
WITH m AS (
  SELECT series, t, y, max(t) OVER (PARTITION BY series) AS last_t,
    CASE WHEN count(y) OVER wi = 7 THEN avg(y) OVER wi END AS inc,
    CASE WHEN count(y) OVER wp = 7 THEN avg(y) OVER wp END AS pri
  FROM daily_series
  WINDOW wi AS (PARTITION BY series ORDER BY t ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
         wp AS (PARTITION BY series ORDER BY t ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT series, count(*) AS n, avg((y - inc) * (y - inc)) AS mse_including, avg((y - pri) * (y - pri)) AS mse_prior
FROM m WHERE t > last_t - {HOLDOUT_DAYS} AND inc IS NOT NULL AND pri IS NOT NULL GROUP BY series
"""

SEASONAL_DIFFERENCE_SQL = """
WITH z AS (SELECT series, date, t, y - lag(y, 1) OVER (PARTITION BY series ORDER BY t) AS z1 FROM daily_series)
SELECT series, date, t, value FROM (
  SELECT series, date, t, z1 - lag(z1, 7) OVER (PARTITION BY series ORDER BY t) AS value FROM z WHERE z1 IS NOT NULL
) WHERE value IS NOT NULL
"""

LAG_CORRELATION_SQL = f"""
WITH n AS (SELECT series, count(*) AS n FROM daily_series GROUP BY series),
k AS (SELECT CAST(range AS INT) AS lag FROM range(1, {MAX_LAG_SCAN + 1})),
q AS (
  SELECT a.series, k.lag, a.y AS ya, a.t - k.lag AS tb
  FROM daily_series a JOIN n ON a.series = n.series CROSS JOIN k
  WHERE a.t >= k.lag AND a.t < n.n - k.lag
),
p AS (SELECT q.series, q.lag, q.ya, b.y AS yb FROM q JOIN daily_series b ON b.series = q.series AND b.t = q.tb),
r AS (
  SELECT series, lag, CASE WHEN count(*) >= 2 AND stddev_pop(ya) > 0 AND stddev_pop(yb) > 0
    THEN covar_pop(ya, yb) / (stddev_pop(ya) * stddev_pop(yb)) END AS r
  FROM p GROUP BY series, lag
)
SELECT n.series, k.lag, r.r FROM n CROSS JOIN k LEFT JOIN r ON r.series = n.series AND r.lag = k.lag
"""

AUTOCORRELATION_SQL = f"""
WITH m AS (SELECT series, avg(y) AS mu, count(*) AS n, sum((y - avg_y) * (y - avg_y)) AS ss FROM (
  SELECT series, y, avg(y) OVER (PARTITION BY series) AS avg_y FROM daily_series) GROUP BY series),
k AS (SELECT CAST(range AS INT) AS lag FROM range(0, {ACF_LAGS + 1})),
q AS (
  SELECT x.series, k.lag, x.y - m.mu AS da, x.t - k.lag AS tb, m.mu, m.ss
  FROM daily_series x JOIN m ON x.series = m.series CROSS JOIN k WHERE m.ss > 0 AND x.t >= k.lag
),
a AS (
  SELECT q.series, q.lag, sum(q.da * (y2.y - q.mu)) / any_value(q.ss) AS acf
  FROM q JOIN daily_series y2 ON y2.series = q.series AND y2.t = q.tb GROUP BY q.series, q.lag
),
b AS (
  SELECT a.*, m.n, coalesce(sum(acf * acf) OVER (PARTITION BY a.series ORDER BY lag
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - CASE WHEN lag > 0 THEN 1 ELSE 0 END AS s2
  FROM a JOIN m ON a.series = m.series
)
SELECT m.series, k.lag, b.acf,
  CASE WHEN b.lag = 0 THEN 1.0 ELSE b.acf - {BARTLETT_Z_50} * sqrt((1 + 2 * b.s2) / b.n) END AS lower,
  CASE WHEN b.lag = 0 THEN 1.0 ELSE b.acf + {BARTLETT_Z_50} * sqrt((1 + 2 * b.s2) / b.n) END AS upper
FROM m CROSS JOIN k LEFT JOIN b ON b.series = m.series AND b.lag = k.lag
"""


def arima_order_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, the ARIMA order with the lowest AIC among p < 8, d < 2, q < 8 (failed fits skipped)."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        y = pdf.sort_values("t")["y"].to_numpy(float)
        res = kernels.arima_order_search(y)
        return pd.DataFrame([{"series": pdf["series"].iloc[0], **res}])

    return spread_groups(series_table(spark, data_dir), "series").applyInPandas(
        run, "series string, p int, d int, q int, aic double, orders_fitted int"
    )
