"""Skill of stored forecasts by how many days ahead they were made.

Each actual is held against the forecast in force before its day, and against repeating the
last value known when that forecast was made.  Both are as-of lookups.  The second one sorts
observations and forecasts of a series into one sequence by time and keeps a running
maximum, so it needs one shuffle and no join over time ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxframe.functions.columns import at_midnight, nan_to_null
from wxframe.operators.current import CURRENT_ROWS_CTE
from wxframe.operators.forecast import TARGETS, training_series

SERIES = ("location_id", "target")


def forecasts_in_force(model_forecasts: DataFrame) -> DataFrame:
    """For each series and day the last forecast made before it, with ``created_at``."""
    made = model_forecasts.where((F.col("created_at") < F.col("ts")) & nan_to_null("forecast").isNotNull()
                                 & (F.col("ts") == at_midnight(F.to_date("ts"))))
    last = F.max(F.struct("created_at", "run_id", "forecast")).alias("f")
    return made.groupBy(*SERIES, F.to_date("ts").alias("ds")).agg(last).select(*SERIES, "ds", "f.created_at", "f.forecast")


def last_known_values(observations: DataFrame, moments: DataFrame) -> DataFrame:
    """``naive`` for each row of ``moments`` (location_id, target, created_at and more): the value of the
    latest day that was loaded before ``created_at``, in its latest load."""
    loads = observations.select("location_id", "date", "loaded_at", *[nan_to_null(t).alias(t) for t in TARGETS]).unpivot(
        ["location_id", "date", "loaded_at"], list(TARGETS), "target", "y").where("y is not null")
    events = moments.withColumnRenamed("created_at", "at").withColumn("load", F.lit(None).cast("struct<date: date, loaded_at: timestamp_ntz, y: double>"))
    events = events.unionByName(loads.select(*SERIES, F.col("loaded_at").alias("at"), F.struct("date", "loaded_at", "y").alias("load")),
                                allowMissingColumns=True)
    # a load at the very moment of a forecast was not known to it, so forecasts come first
    before = Window.partitionBy(*SERIES).orderBy("at", F.col("load").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    known = events.withColumn("known", F.max("load").over(before)).where(F.col("load").isNull())
    return known.select(*SERIES, F.col("at").alias("created_at"), *[c for c in moments.columns if c not in (*SERIES, "created_at")],
                        F.col("known.y").alias("naive"))


def forecast_skill_by_lead(current: DataFrame, observations: DataFrame, model_forecasts: DataFrame) -> DataFrame:
    """Errors of forecasts and of the last known value per target and days ahead.

    ``skill`` is the share of the naive error that the forecasts save; it is NULL where the naive
    error is 0.  Days without an actual, a forecast or a known value are left out."""
    actuals = training_series(current).where("y is not null")
    pairs = last_known_values(observations, forecasts_in_force(model_forecasts).join(actuals, [*SERIES, "ds"]))
    ahead = F.datediff("ds", F.to_date("created_at")).alias("days_ahead")
    scores = pairs.where("naive is not null").groupBy("target", ahead).agg(
        F.count("*").alias("pairs"), F.avg(F.abs(F.col("forecast") - F.col("y"))).alias("mae"),
        F.avg(F.col("forecast") - F.col("y")).alias("bias"), F.avg(F.abs(F.col("naive") - F.col("y"))).alias("naive_mae"))
    return scores.withColumn("skill", F.when(F.col("naive_mae") != 0, 1 - F.col("mae") / F.col("naive_mae")))


FORECAST_SKILL_BY_LEAD_SQL = CURRENT_ROWS_CTE + """,
actuals AS (
  SELECT location_id, date, 'temp_max' AS target, temp_max AS y FROM current_rows WHERE temp_max IS NOT NULL
  UNION ALL SELECT location_id, date, 'precipitation', precipitation FROM current_rows WHERE precipitation IS NOT NULL),
known AS (
  SELECT location_id, date, loaded_at, 'temp_max' AS target, temp_max AS y FROM clean WHERE temp_max IS NOT NULL
  UNION ALL SELECT location_id, date, loaded_at, 'precipitation', precipitation FROM clean WHERE precipitation IS NOT NULL),
chosen AS (
  SELECT f.*, CAST(ts AS DATE) AS date FROM model_forecasts f
  WHERE created_at < ts AND NOT isnan(forecast) AND ts = date_trunc('day', ts)
  QUALIFY row_number() OVER (PARTITION BY location_id, target, ts ORDER BY created_at DESC, run_id DESC) = 1),
pairs AS (
  SELECT c.target, date_diff('day', CAST(c.created_at AS DATE), c.date) AS days_ahead, c.forecast, a.y, k.y AS naive
  FROM chosen c JOIN actuals a USING (location_id, target, date)
  JOIN known k ON k.location_id = c.location_id AND k.target = c.target AND k.loaded_at < c.created_at
  QUALIFY row_number() OVER (PARTITION BY c.location_id, c.target, c.date
                             ORDER BY k.date DESC, k.loaded_at DESC, k.y DESC) = 1)
SELECT target, CAST(days_ahead AS INTEGER) AS days_ahead, count(*) AS pairs, avg(abs(forecast - y)) AS mae,
       avg(forecast - y) AS bias, avg(abs(naive - y)) AS naive_mae,
       1 - avg(abs(forecast - y)) / nullif(avg(abs(naive - y)), 0) AS skill
FROM pairs GROUP BY ALL
"""
