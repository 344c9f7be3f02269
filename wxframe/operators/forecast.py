"""Least-squares trend forecasts for every location and target at once.

Each series gets the line ``y = y_mean + slope * (t - t_mean)`` with ``t`` the
day number, and the classical prediction interval of a simple linear
regression (see Hyndman and Athanasopoulos, *Forecasting: Principles and
Practice*, chapter on time series regression):

    half width = z * sigma * sqrt(1 + 1/n + (t0 - t_mean)^2 / sxx)
    sigma      = sqrt(max(syy - slope * sxy, 0) / (n - 2))

Fitting is one grouped aggregate of Spark's mergeable ``regr_*`` functions over
the long series table, so the plan has the same shape for four series or a
million, and a series never has to fit in one task's memory.  Prediction is a
seven-row explode of each model row followed by column arithmetic.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxframe.operators.current import CURRENT_ROWS_CTE

# The two series the forecast job fits for every location.
TARGETS = ("temp_max", "precipitation")

STATUS_OK = "ok"
STATUS_TOO_FEW = "too_few_points"
STATUS_NO_SPREAD = "no_time_spread"


def training_series(current: DataFrame, targets=TARGETS) -> DataFrame:
    """Long table ``(location_id, target, ds, y)``: one row per current row and
    target, NULL values kept so that all-NULL series still show up."""
    return (current
            .unpivot(["location_id", "date"], list(targets), "target", "y")
            .select("location_id", "target", F.col("date").alias("ds"),
                    F.col("y").cast("double").alias("y")))


def fit_trends(series: DataFrame, min_points: int = 3) -> DataFrame:
    """One model row per ``(location_id, target)``, unfittable series included
    with a status instead of an error."""
    y, t = F.col("y"), F.unix_date("ds").cast("double")
    m = series.groupBy("location_id", "target").agg(
        F.regr_count(y, t).alias("n"),
        F.regr_avgx(y, t).alias("t_mean"),
        F.regr_avgy(y, t).alias("y_mean"),
        F.regr_sxx(y, t).alias("sxx"),
        F.regr_sxy(y, t).alias("sxy"),
        F.regr_syy(y, t).alias("syy"),
        F.max(F.when(y.isNotNull(), F.col("ds"))).alias("last_ds"),
    )
    status = (F.when(F.col("n") < min_points, F.lit(STATUS_TOO_FEW))
              .when(F.col("sxx") == 0, F.lit(STATUS_NO_SPREAD))
              .otherwise(F.lit(STATUS_OK)))
    m = m.withColumn("status", status)
    slope = F.when(F.col("status") == STATUS_OK, F.col("sxy") / F.col("sxx"))
    return m.select("location_id", "target", "n", slope.alias("slope"), "t_mean", "y_mean",
                    "sxx", "sxy", "syy", "last_ds", "status")


def normal_quantile(level: float) -> float:
    """The two-sided standard normal quantile for a central interval."""
    return NormalDist().inv_cdf((1.0 + level) / 2.0)


def predict(models: DataFrame, periods: int = 7, level: float = 0.95,
            on_error: str = "skip") -> DataFrame:
    """Forecasts for the ``periods`` days after each model's last point.

    Only models with status ``ok`` forecast.  ``on_error="abort"`` raises at
    run time instead when any model could not be fitted."""
    if on_error == "abort":
        bad = F.col("status") != STATUS_OK
        models = models.withColumn(
            "status", F.when(bad, F.raise_error(F.concat(
                F.lit("series cannot be fitted: "), F.col("location_id").cast("string"),
                F.lit("/"), F.col("target"), F.lit(": "), F.col("status"))))
            .otherwise(F.col("status")))
    z = normal_quantile(level)
    ok = models.where(F.col("status") == STATUS_OK)
    h = F.explode(F.sequence(F.lit(1), F.lit(periods))).alias("h")
    steps = ok.select("*", h)
    day = F.date_add("last_ds", F.col("h"))
    t0 = (F.unix_date("last_ds") + F.col("h")).cast("double")
    dt = t0 - F.col("t_mean")
    forecast = F.col("y_mean") + F.col("slope") * dt
    sigma = F.sqrt(F.greatest(F.col("syy") - F.col("slope") * F.col("sxy"), F.lit(0.0))
                   / (F.col("n") - 2))
    half = F.lit(z) * sigma * F.sqrt(1 + 1 / F.col("n") + dt * dt / F.col("sxx"))
    return steps.select(
        "location_id", "target", day.cast("timestamp_ntz").alias("ts"),
        forecast.alias("forecast"),
        (forecast - half).alias("lower_bound"),
        (forecast + half).alias("upper_bound"))


def forecast_all_series(current: DataFrame, periods: int = 7, level: float = 0.95) -> DataFrame:
    return predict(fit_trends(training_series(current)), periods, level)


# DuckDB statements of what the queries above return.
TRAINING_SERIES_SQL = CURRENT_ROWS_CTE + """
SELECT location_id, 'temp_max' AS target, date AS ds, temp_max AS y FROM current_rows
UNION ALL
SELECT location_id, 'precipitation' AS target, date AS ds, precipitation AS y FROM current_rows
"""

FIT_BODY_CTE = """,
series AS (
  SELECT location_id, 'temp_max' AS target, date AS ds, temp_max AS y FROM current_rows
  UNION ALL
  SELECT location_id, 'precipitation' AS target, date AS ds, precipitation AS y FROM current_rows),
points AS (
  SELECT location_id, target, CAST(ds - DATE '1970-01-01' AS DOUBLE) AS t, y, ds FROM series),
stats AS (
  SELECT location_id, target, count(y) AS n,
         avg(CASE WHEN y IS NOT NULL THEN t END) AS t_mean, avg(y) AS y_mean,
         max(CASE WHEN y IS NOT NULL THEN ds END) AS last_ds
  FROM points GROUP BY 1, 2),
sums AS (
  SELECT p.location_id, p.target,
         sum((p.t - s.t_mean) * (p.t - s.t_mean)) AS sxx,
         sum((p.t - s.t_mean) * (p.y - s.y_mean)) AS sxy,
         sum((p.y - s.y_mean) * (p.y - s.y_mean)) AS syy
  FROM points p JOIN stats s ON p.location_id = s.location_id AND p.target = s.target
  WHERE p.y IS NOT NULL GROUP BY 1, 2),
models AS (
  SELECT s.location_id, s.target, s.n, s.t_mean, s.y_mean, u.sxx, u.sxy, u.syy, s.last_ds,
         CASE WHEN s.n < 3 THEN 'too_few_points' WHEN u.sxx = 0 THEN 'no_time_spread'
              ELSE 'ok' END AS status
  FROM stats s LEFT JOIN sums u ON s.location_id = u.location_id AND s.target = u.target)
"""

FORECAST_FIT_SQL = CURRENT_ROWS_CTE + FIT_BODY_CTE + """
SELECT location_id, target, n, CASE WHEN status = 'ok' THEN sxy / sxx END AS slope,
       t_mean, y_mean, sxx, sxy, syy, last_ds, status
FROM models
"""

# Formatted with ``z``, the normal quantile of the interval level.
FORECAST_PREDICT_SQL_TEMPLATE = CURRENT_ROWS_CTE + FIT_BODY_CTE + """,
steps AS (
  SELECT m.*, sxy / sxx AS slope, h,
         CAST(last_ds - DATE '1970-01-01' AS DOUBLE) + h AS t0
  FROM models m, range(1, 8) AS r(h) WHERE status = 'ok')
SELECT location_id, target, CAST(last_ds + CAST(h AS INTEGER) AS TIMESTAMP) AS ts,
       y_mean + slope * (t0 - t_mean) AS forecast,
       y_mean + slope * (t0 - t_mean)
         - {z} * sqrt(greatest(syy - slope * sxy, 0) / (n - 2))
               * sqrt(1 + 1 / n + (t0 - t_mean) * (t0 - t_mean) / sxx) AS lower_bound,
       y_mean + slope * (t0 - t_mean)
         + {z} * sqrt(greatest(syy - slope * sxy, 0) / (n - 2))
               * sqrt(1 + 1 / n + (t0 - t_mean) * (t0 - t_mean) / sxx) AS upper_bound
FROM steps
"""
