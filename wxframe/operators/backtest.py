"""Backtest of the trend forecaster at every month end, against two simple rivals.

At each month's last day every model sees the points up to that day and forecasts the
next seven.  Those seven days are the first of the following month, so a forecast day's
cutoff follows from its date, and the state of the models at the cutoff is a running
aggregate over all earlier months.  Running regression sums make one pass over a sorted
series do the work of fitting it anew at every month end, and all windows share one
shuffle by series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxframe.operators.current import CURRENT_ROWS_CTE
from wxframe.operators.forecast import training_series

# Days forecast after each cutoff, and points that a trend needs.
HORIZON, LEAST_POINTS = 7, 3
# The same weekday of the year before.
YEAR_BACK = 364
# Errors that differ by less count as equal.
TIE = 1e-9

SERIES = ("location_id", "target")


def month_end_forecasts(series: DataFrame) -> DataFrame:
    """One row per series and forecast day that has an actual ``y``: the forecasts of
    ``trend``, ``last_value`` and ``last_year``, NULL where a model has none.

    ``series`` is the long table of :func:`wxframe.operators.forecast.training_series`."""
    y, t = F.col("y"), F.col("t").cast("double")
    points = series.where(y.isNotNull()).select(
        *SERIES, "ds", "y", F.unix_date("ds").alias("t"),
        (F.year("ds") * 12 + F.month("ds")).alias("month"))
    by_series = Window.partitionBy(*SERIES)
    before = by_series.orderBy("month").rangeBetween(Window.unboundedPreceding, -1)
    year_ago = by_series.orderBy("t").rangeBetween(-YEAR_BACK, -YEAR_BACK)
    seen = points.select(
        "*", F.regr_count(y, t).over(before).alias("n"), F.regr_sxx(y, t).over(before).alias("sxx"),
        F.regr_sxy(y, t).over(before).alias("sxy"), F.regr_avgx(y, t).over(before).alias("t_mean"),
        F.regr_avgy(y, t).over(before).alias("y_mean"),
        F.max(F.struct("t", "y")).over(before).getField("y").alias("last_value"),
        F.max("y").over(year_ago).alias("last_year"))
    line = F.col("y_mean") + F.col("sxy") / F.col("sxx") * (t - F.col("t_mean"))
    fits = (F.col("n") >= LEAST_POINTS) & (F.col("sxx") > 0)
    return seen.where(F.dayofmonth("ds") <= HORIZON).select(
        *SERIES, "ds", "y", F.when(fits, line).alias("trend"), "last_value", "last_year")


def _error_rows(models: tuple[str, ...]) -> Column:
    return F.explode(F.array(*[F.struct(F.lit(m).alias("model"), (F.col(m) - F.col("y")).alias("error")) for m in models]))


def forecast_backtest(current: DataFrame) -> DataFrame:
    """Mean absolute and root mean square error of each model per location and target, over
    the days that all models forecast, and which model is ``best``.

    Models within 1e-9 of the smallest error tie; the alphabetically first wins.  Series
    without such days are left out."""
    models = ("last_value", "last_year", "trend")
    common = month_end_forecasts(training_series(current)).dropna(subset=list(models))
    errors = common.select(*SERIES, _error_rows(models).alias("e")).select(*SERIES, "e.*")
    scores = errors.groupBy(*SERIES, "model").agg(
        F.count("*").alias("days"), F.avg(F.abs("error")).alias("mae"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"))
    series = Window.partitionBy(*SERIES)
    close = F.col("mae") <= F.min("mae").over(series) + TIE
    scores = scores.withColumn("close", close)
    best = F.col("model") == F.min(F.when(F.col("close"), F.col("model"))).over(series)
    return scores.select(*SERIES, "model", "days", "mae", "rmse", best.alias("best"))


# DuckDB statement of the backtest: every series is fitted anew at every cutoff.
FORECAST_BACKTEST_SQL = CURRENT_ROWS_CTE + """,
points AS (
  SELECT location_id, target, date AS ds, date - DATE '2000-01-01' AS t, y
  FROM (SELECT location_id, date, 'temp_max' AS target, temp_max AS y FROM current_rows
        UNION ALL
        SELECT location_id, date, 'precipitation', precipitation FROM current_rows)
  WHERE y IS NOT NULL),
days AS (
  SELECT *, CAST(date_trunc('month', ds) AS DATE) - 1 AS cutoff FROM points WHERE day(ds) <= 7),
states AS (
  SELECT d.location_id, d.target, d.cutoff, count(*) AS n, regr_slope(p.y, p.t) AS slope,
         avg(p.t) AS t_mean, avg(p.y) AS y_mean, max_by(p.y, p.ds) AS last_value
  FROM (SELECT DISTINCT location_id, target, cutoff FROM days) d
  JOIN points p ON p.location_id = d.location_id AND p.target = d.target AND p.ds <= d.cutoff
  GROUP BY ALL),
forecasts AS (
  SELECT d.location_id, d.target, d.y, s.last_value, l.y AS last_year,
         s.y_mean + s.slope * (d.t - s.t_mean) AS trend
  FROM days d JOIN states s USING (location_id, target, cutoff)
  JOIN points l ON l.location_id = d.location_id AND l.target = d.target AND l.ds = d.ds - 364
  WHERE s.n >= 3),
scores AS (
  SELECT location_id, target, model, count(*) AS days, avg(abs(f - y)) AS mae, sqrt(avg((f - y) * (f - y))) AS rmse
  FROM (SELECT location_id, target, y, unnest(['trend', 'last_value', 'last_year']) AS model,
               unnest([trend, last_value, last_year]) AS f FROM forecasts)
  GROUP BY ALL),
near AS (
  SELECT *, mae <= min(mae) OVER (PARTITION BY location_id, target) + 1e-9 AS close FROM scores)
SELECT location_id, target, model, days, mae, rmse,
       model = min(CASE WHEN close THEN model END) OVER (PARTITION BY location_id, target) AS best
FROM near
"""
