"""Reporting tables that line up actuals with forecasts.

Actuals and forecasts are stacked with typed NULL padding, hash-partitioned
once by ``location_id`` and folded per ``(location_id, da)`` with ``max``, which
keeps the largest non-null value where several rows meet.  The location's city
and the city filter of the reports are window aggregates over the same
partitioning, so a report costs one pass over the current rows and no join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxframe.functions.columns import at_midnight, typed_null
from wxframe.operators.current import CURRENT_ROWS_CTE
from wxframe.operators.forecast import FIT_BODY_CTE, TARGETS
from wxframe.operators.topk import top_k

WIDE_COLUMNS = ("da", "location_id", "city", "temp_max", "precipitation",
                "temp_max_forecast", "precipitation_forecast")
LONG_COLUMNS = ("da", "location_id", "temp_max", "precipitation", "temp_max_forecast",
                "precipitation_forecast", "lower_bound", "upper_bound", "city")


def latest_stored_forecasts(model_forecasts: DataFrame) -> DataFrame:
    """For each location and target, the rows of its latest run (largest
    ``created_at``, then largest ``run_id``), repeated rows once."""
    runs = model_forecasts.select("location_id", "target", "run_id", "created_at").distinct()
    latest = top_k(runs, ["location_id", "target"],
                   [F.col("created_at").desc(), F.col("run_id").desc()], 1).drop("rank")
    return (model_forecasts
            .join(latest, ["location_id", "target", "run_id", "created_at"], "left_semi")
            .select("location_id", "target", "ts", "forecast", "lower_bound", "upper_bound")
            .distinct())


def _route(target_col: str, value: str, target: str):
    return F.when(F.col(target_col) == target, F.col(value))


def _stack(current: DataFrame, forecasts: DataFrame, with_bounds: bool = False) -> DataFrame:
    """Actual rows and forecast rows in one frame, padded with typed NULLs,
    hash-partitioned by ``location_id``.  Every later step (the fold per day,
    the per-location city) is clustered by location, so they all reuse this
    one shuffle and the current rows are computed once."""
    t_max, t_pr = TARGETS
    bounds = ["lower_bound", "upper_bound"] if with_bounds else []
    actual = current.select(
        at_midnight("date").alias("da"), "location_id", "city", "temp_max", "precipitation",
        typed_null("double").alias("temp_max_forecast"),
        typed_null("double").alias("precipitation_forecast"),
        *[typed_null("double").alias(b) for b in bounds], F.lit(False).alias("is_forecast"))
    fc = forecasts.select(
        F.col("ts").alias("da"), "location_id", typed_null("string").alias("city"),
        typed_null("double").alias("temp_max"), typed_null("double").alias("precipitation"),
        _route("target", "forecast", t_max).alias("temp_max_forecast"),
        _route("target", "forecast", t_pr).alias("precipitation_forecast"),
        *bounds, F.lit(True).alias("is_forecast"))
    return actual.unionByName(fc).repartition("location_id")


def location_cities(current: DataFrame) -> DataFrame:
    """The largest non-null city of each location's current rows."""
    return current.groupBy("location_id").agg(F.max("city").alias("city"))


def _final_with_city(current: DataFrame, forecasts: DataFrame) -> DataFrame:
    folded = _stack(current, forecasts).groupBy("location_id", "da").agg(
        F.max("city").alias("day_city"),
        *[F.max(c).alias(c) for c in ("temp_max", "precipitation",
                                       "temp_max_forecast", "precipitation_forecast")])
    # a forecast row has no city, so the maximum over the location's rows is
    # the largest city of its current rows
    return folded.withColumn("city", F.max("day_city").over(Window.partitionBy("location_id")))


def final_forecast_table(current: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Actuals beside forecasts, one row per ``(da, location_id)``, unsorted.

    ``forecasts`` has ``location_id, target, ts, forecast``: the latest stored
    runs, or new forecasts from :func:`wxframe.operators.forecast.predict`."""
    return _final_with_city(current, forecasts).select(*WIDE_COLUMNS)


def forecast_report_wide(current: DataFrame, forecasts: DataFrame, cities) -> DataFrame:
    """The final table's rows for locations with a current row in a listed
    city, newest day first."""
    listed = F.max(F.col("day_city").isin(list(cities))).over(Window.partitionBy("location_id"))
    return (_final_with_city(current, forecasts)
            .withColumn("listed", listed)
            .where(F.col("listed"))
            .orderBy(F.col("da").desc(), "location_id")
            .select(*WIDE_COLUMNS))


def forecast_report_long(current: DataFrame, forecasts: DataFrame, cities) -> DataFrame:
    """Listed cities' actual rows stacked with their forecast rows and bounds,
    equal rows once, newest day first.  A forecast row takes the location's
    largest listed city; locations without a listed current row are left
    out."""
    is_listed = F.col("city").isin(list(cities))
    listed_city = F.max(F.when(is_listed, F.col("city"))).over(Window.partitionBy("location_id"))
    stacked = _stack(current, forecasts, with_bounds=True).withColumn("listed_city", listed_city)
    rows = (stacked
            .where(F.when(F.col("is_forecast"), F.col("listed_city").isNotNull())
                   .otherwise(F.coalesce(is_listed, F.lit(False))))
            .withColumn("city", F.coalesce("city", "listed_city"))
            .select(*LONG_COLUMNS))
    return rows.distinct().orderBy(F.col("da").desc(), "location_id")


def candidate_locations(observations: DataFrame, cities) -> DataFrame:
    """Locations with any raw row in a listed city.  A location whose current
    rows have a listed city is always among them (a merged city is one of its
    latest load's raw values), so the city reports can reduce only these
    locations' rows; the city filter reaches the Parquet scan."""
    return (observations.where(F.col("city").isin(list(cities)))
            .select("location_id").distinct())


def forecast_actual_pairs(current: DataFrame, model_forecasts: DataFrame) -> DataFrame:
    """Each distinct stored forecast row with the later actual of its location,
    target and day, where that actual is not NULL."""
    actuals = (current.unpivot(["location_id", "date"], list(TARGETS), "target", "actual")
               .where(F.col("actual").isNotNull()))
    fc = model_forecasts.distinct().withColumn("date", F.to_date("ts"))
    return fc.join(actuals, ["location_id", "target", "date"], "inner")


def forecast_accuracy(current: DataFrame, model_forecasts: DataFrame) -> DataFrame:
    err = F.col("forecast") - F.col("actual")
    return (forecast_actual_pairs(current, model_forecasts)
            .groupBy("location_id", "target")
            .agg(F.count(F.lit(1)).alias("pairs"),
                 F.avg(F.abs(err)).alias("mae"),
                 F.avg(err).alias("bias"),
                 F.sqrt(F.avg(err * err)).alias("rmse")))


def interval_coverage(current: DataFrame, model_forecasts: DataFrame) -> DataFrame:
    a = F.col("actual")
    inside = (F.col("lower_bound") <= a) & (a <= F.col("upper_bound"))
    return (forecast_actual_pairs(current, model_forecasts)
            .where(F.col("lower_bound").isNotNull() & F.col("upper_bound").isNotNull())
            .groupBy("target")
            .agg(F.count(F.lit(1)).alias("pairs"), F.count_if(inside).alias("covered"))
            .withColumn("coverage", F.col("covered") / F.col("pairs")))


def forecast_interval_width(current: DataFrame, model_forecasts: DataFrame) -> DataFrame:
    """Per location and target, the stored intervals' mean width beside the
    later errors and the share of actuals inside, to see whether the bounds
    suit each series."""
    a, low, high = F.col("actual"), F.col("lower_bound"), F.col("upper_bound")
    usable = F.lit(True)
    for c in ("forecast", "lower_bound", "upper_bound"):
        usable = usable & F.col(c).isNotNull() & ~F.isnan(c)
    return (forecast_actual_pairs(current, model_forecasts).where(usable)
            .groupBy("location_id", "target")
            .agg(F.count(F.lit(1)).alias("pairs"), F.avg(high - low).alias("mean_width"),
                 F.avg(F.abs(F.col("forecast") - a)).alias("mae"),
                 F.avg(a.between(low, high).cast("double")).alias("coverage")))


def reconcile_payloads_with_table(decoded: DataFrame, current: DataFrame) -> DataFrame:
    """Compare the daily load's rows with the current table per key:
    'only_payload', 'only_table', 'equal' (all of temp_max, temp_mean and
    precipitation match, NULL matching NULL) or 'different', with the number
    of differing columns."""
    compared = ("temp_max", "temp_mean", "precipitation")
    a = decoded.select("location_id", "date", *[F.col(c).alias(f"p_{c}") for c in compared],
                       F.lit(True).alias("in_p"))
    b = current.select("location_id", "date", *[F.col(c).alias(f"t_{c}") for c in compared],
                       F.lit(True).alias("in_t"))
    j = a.join(b, ["location_id", "date"], "full_outer")
    diffs = sum((~F.col(f"p_{c}").eqNullSafe(F.col(f"t_{c}"))).cast("int") for c in compared)
    status = (F.when(F.col("in_t").isNull(), F.lit("only_payload"))
              .when(F.col("in_p").isNull(), F.lit("only_table"))
              .when(diffs == 0, F.lit("equal"))
              .otherwise(F.lit("different")))
    diff_columns = F.when(status == "different", diffs).otherwise(F.lit(0))
    return j.select("location_id", "date", status.alias("status"),
                    diff_columns.cast("int").alias("diff_columns"))


# DuckDB statements of what the queries above return.
_STORED_CTE = """,
runs AS (
  SELECT DISTINCT location_id, target, run_id, created_at FROM model_forecasts),
latest_runs AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY location_id, target
                                 ORDER BY created_at DESC, run_id DESC) AS rn FROM runs)
  WHERE rn = 1),
stored AS (
  SELECT DISTINCT f.location_id, f.target, f.ts, f.forecast, f.lower_bound, f.upper_bound
  FROM model_forecasts f JOIN latest_runs r
    ON f.location_id = r.location_id AND f.target = r.target AND f.run_id = r.run_id
   AND f.created_at = r.created_at)
"""

_FOLD_CTE = """,
loc_city AS (SELECT location_id, max(city) AS city FROM current_rows GROUP BY location_id),
folded AS (
  SELECT da, location_id, max(temp_max) AS temp_max, max(precipitation) AS precipitation,
         max(temp_max_forecast) AS temp_max_forecast,
         max(precipitation_forecast) AS precipitation_forecast
  FROM (
    SELECT CAST(date AS TIMESTAMP) AS da, location_id, temp_max, precipitation,
           NULL::DOUBLE AS temp_max_forecast, NULL::DOUBLE AS precipitation_forecast
    FROM current_rows
    UNION ALL
    SELECT ts, location_id, NULL, NULL,
           CASE WHEN target = 'temp_max' THEN forecast END,
           CASE WHEN target = 'precipitation' THEN forecast END
    FROM stored)
  GROUP BY da, location_id),
final AS (
  SELECT f.da, f.location_id, c.city, f.temp_max, f.precipitation, f.temp_max_forecast,
         f.precipitation_forecast
  FROM folded f LEFT JOIN loc_city c ON f.location_id = c.location_id)
"""

FINAL_FORECAST_TABLE_SQL = CURRENT_ROWS_CTE + _STORED_CTE + _FOLD_CTE + "SELECT * FROM final"

# Formatted with ``cities``, a SQL list of quoted city names.
FORECAST_REPORT_WIDE_SQL_TEMPLATE = CURRENT_ROWS_CTE + _STORED_CTE + _FOLD_CTE + """
SELECT * FROM final
WHERE location_id IN (SELECT location_id FROM current_rows WHERE city IN ({cities}))
ORDER BY da DESC
"""

FORECAST_REPORT_LONG_SQL_TEMPLATE = CURRENT_ROWS_CTE + _STORED_CTE + _FOLD_CTE + """,
listed AS (SELECT * FROM current_rows WHERE city IN ({cities})),
listed_city AS (SELECT location_id, max(city) AS city FROM listed GROUP BY location_id)
SELECT * FROM (
  SELECT CAST(date AS TIMESTAMP) AS da, location_id, temp_max, precipitation,
         NULL::DOUBLE AS temp_max_forecast, NULL::DOUBLE AS precipitation_forecast,
         NULL::DOUBLE AS lower_bound, NULL::DOUBLE AS upper_bound, city
  FROM listed
  UNION
  SELECT s.ts, s.location_id, NULL, NULL,
         CASE WHEN s.target = 'temp_max' THEN s.forecast END,
         CASE WHEN s.target = 'precipitation' THEN s.forecast END,
         s.lower_bound, s.upper_bound, c.city
  FROM stored s JOIN listed_city c ON s.location_id = c.location_id)
ORDER BY da DESC
"""

_PAIRS_CTE = """,
actuals AS (
  SELECT location_id, date, 'temp_max' AS target, temp_max AS actual FROM current_rows
  WHERE temp_max IS NOT NULL
  UNION ALL
  SELECT location_id, date, 'precipitation', precipitation FROM current_rows
  WHERE precipitation IS NOT NULL),
pairs AS (
  SELECT f.*, a.actual
  FROM (SELECT DISTINCT * FROM model_forecasts) f
  JOIN actuals a ON f.location_id = a.location_id AND f.target = a.target
   AND CAST(f.ts AS DATE) = a.date)
"""

FORECAST_ACCURACY_SQL = CURRENT_ROWS_CTE + _PAIRS_CTE + """
SELECT location_id, target, count(*) AS pairs, avg(abs(forecast - actual)) AS mae,
       avg(forecast - actual) AS bias, sqrt(avg((forecast - actual) * (forecast - actual))) AS rmse
FROM pairs GROUP BY location_id, target
"""

INTERVAL_COVERAGE_SQL = CURRENT_ROWS_CTE + _PAIRS_CTE + """
SELECT target, count(*) AS pairs,
       count(*) FILTER (WHERE lower_bound <= actual AND actual <= upper_bound) AS covered,
       count(*) FILTER (WHERE lower_bound <= actual AND actual <= upper_bound) / count(*) AS coverage
FROM pairs WHERE lower_bound IS NOT NULL AND upper_bound IS NOT NULL GROUP BY target
"""

FORECAST_INTERVAL_WIDTH_SQL = CURRENT_ROWS_CTE + _PAIRS_CTE + """
SELECT location_id, target, count(*) AS pairs, avg(upper_bound - lower_bound) AS mean_width,
       avg(abs(forecast - actual)) AS mae,
       count(*) FILTER (WHERE lower_bound <= actual AND actual <= upper_bound) / count(*) AS coverage
FROM pairs
WHERE NOT isnan(forecast) AND NOT isnan(lower_bound) AND NOT isnan(upper_bound)
GROUP BY location_id, target
"""

# The final table with new trend forecasts in place of stored ones.
FORECAST_AND_REPORT_SQL = CURRENT_ROWS_CTE + FIT_BODY_CTE + """,
stored AS (
  SELECT location_id, target, CAST(last_ds + CAST(h AS INTEGER) AS TIMESTAMP) AS ts,
         y_mean + sxy / sxx * (CAST(last_ds - DATE '1970-01-01' AS DOUBLE) + h - t_mean) AS forecast
  FROM models, range(1, 8) AS r(h) WHERE status = 'ok')
""" + _FOLD_CTE + "SELECT * FROM final"
