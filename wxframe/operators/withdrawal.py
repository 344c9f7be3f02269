"""What changes in the current rows when the loads of a period are taken out of the raw log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxframe.functions.columns import MEASURES, null_safe_differs
from wxframe.operators.current import KEY, clean_measures, merge_latest

VALUES = ("city", *MEASURES)


def loaded_between(first_day: str, last_day: str) -> Column:
    """Whether a row was loaded in the period, both days included; a row without load time was not."""
    return F.coalesce(F.to_date("loaded_at").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")), F.lit(False))


def withdrawal_changes(current: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """Keys whose current row differs with and without the ``withdrawn`` rows.

    ``current`` has the current rows of what is kept; no load is partly withdrawn.  ``change`` is
    ``removed`` if no row remains, else ``restored`` with the row that is current again.  A key's
    row differs only if its latest load is withdrawn, so the kept log is not reduced again."""
    was = merge_latest(clean_measures(withdrawn)).select(*[F.col(c).alias(f"was_{c}") for c in (*KEY, *VALUES, "loaded_at")])
    same_key = [F.col(f"was_{c}").eqNullSafe(F.col(c)) for c in KEY]
    # there are few different days, so the other days' rows leave before the join
    days = F.broadcast(withdrawn.select(F.col("date").alias("day")).distinct())
    near = current.join(days, F.col("date").eqNullSafe(F.col("day")), "left_semi")
    both = was.join(near.withColumn("remains", F.lit(True)), same_key, "left")
    differs = F.lit(False)
    for c in VALUES:
        differs = differs | null_safe_differs(F.col(f"was_{c}"), F.col(c))
    newer = F.col("loaded_at").isNull() | (F.col("was_loaded_at") > F.col("loaded_at"))
    return both.where(F.col("remains").isNull() | (newer & differs)).select(
        *[F.col(f"was_{c}").alias(c) for c in KEY], F.when(F.col("remains"), "restored").otherwise("removed").alias("change"),
        *VALUES, "loaded_at")


WITHDRAW_LOADS_SQL_TEMPLATE = """
WITH clean AS (
  SELECT location_id, city, date,
         CASE WHEN NOT isnan(temp_max) THEN temp_max END AS temp_max,
         CASE WHEN NOT isnan(temp_min) THEN temp_min END AS temp_min,
         CASE WHEN NOT isnan(temp_mean) THEN temp_mean END AS temp_mean,
         CASE WHEN NOT isnan(precipitation) THEN precipitation END AS precipitation,
         loaded_at,
         CAST(loaded_at AS DATE) BETWEEN DATE '{first_day}' AND DATE '{last_day}' AS withdrawn
  FROM observations),
latest AS (
  SELECT *, rank() OVER (PARTITION BY location_id, date ORDER BY loaded_at DESC) AS place_before,
         rank() OVER (PARTITION BY location_id, date, withdrawn ORDER BY loaded_at DESC) AS place_after
  FROM clean),
before AS (
  SELECT location_id, date, max(city) AS city, max(temp_max) AS temp_max, max(temp_min) AS temp_min,
         max(temp_mean) AS temp_mean, max(precipitation) AS precipitation
  FROM latest WHERE place_before = 1 GROUP BY location_id, date),
remaining AS (
  SELECT location_id, date, max(city) AS city, max(temp_max) AS temp_max, max(temp_min) AS temp_min,
         max(temp_mean) AS temp_mean, max(precipitation) AS precipitation, max(loaded_at) AS loaded_at
  FROM latest WHERE place_after = 1 AND NOT withdrawn GROUP BY location_id, date)
SELECT b.location_id, b.date, CASE WHEN r.loaded_at IS NULL THEN 'removed' ELSE 'restored' END AS change,
       r.city, r.temp_max, r.temp_min, r.temp_mean, r.precipitation, r.loaded_at
FROM before b LEFT JOIN remaining r ON b.location_id = r.location_id AND b.date = r.date
WHERE r.loaded_at IS NULL
   OR (b.city, b.temp_max, b.temp_min, b.temp_mean, b.precipitation)
      IS DISTINCT FROM (r.city, r.temp_max, r.temp_min, r.temp_mean, r.precipitation)
"""
