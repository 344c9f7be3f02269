"""Analysis-ready daily series, and checks against nearby places."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxframe.functions.columns import MEASURES
from wxframe.operators.current import CURRENT_ROWS_CTE, merge_latest
from wxframe.operators.quality import PRECIP_RANGE, TEMP_RANGE, TEMPERATURES, duplicate_locations


def clean_daily_series(current: DataFrame, max_gap: int = 7) -> DataFrame:
    """Current rows without impossible values, with every calendar day of a
    location's span and short temperature gaps filled.

    A temperature is filled on the straight line between its nearest observed
    neighbours if those are at most ``max_gap`` days apart; ``filled`` counts
    the temperatures filled on a day.  Missing days come from exploding the
    gap to the next row, so no calendar is joined.  Both neighbours are found
    before that, in one pass over each location's rows in order of date: the
    next one that counts is within ``max_gap`` rows, as a location has one row
    a day.  So a task sorts its rows once and holds no second order of them."""
    ranged = current.select("location_id", "date", *[
        F.when(F.col(m).between(*(TEMP_RANGE if m in TEMPERATURES else PRECIP_RANGE)), F.col(m)).alias(m)
        for m in MEASURES])
    swapped = F.col("temp_min") > F.col("temp_max")
    ranged = ranged.withColumns({
        "temp_max": F.when(swapped, F.col("temp_min")).otherwise(F.col("temp_max")),
        "temp_min": F.when(swapped, F.col("temp_max")).otherwise(F.col("temp_min"))})

    by_date = Window.partitionBy("location_id").orderBy("date")
    upcoming = by_date.rowsBetween(1, max(max_gap, 1))

    def known(c):
        return F.when(F.col(c).isNotNull(), F.struct(F.col("date").alias("d"), F.col(c).alias("v")))

    until = F.coalesce(F.date_sub(F.lead("date").over(by_date), 1), F.col("date"))
    # sorted before the neighbours are added, so that only the plain rows are shuffled and held
    near = ranged.repartition("location_id").sortWithinPartitions("location_id", "date").select(
        "*", until.alias("until"),
        *[F.last(known(c), ignorenulls=True).over(by_date).alias(f"before_{c}") for c in TEMPERATURES],
        *[F.first(known(c), ignorenulls=True).over(upcoming).alias(f"after_{c}") for c in TEMPERATURES])
    near = near.withColumn("day", F.explode(F.sequence("date", "until"))).select(
        "location_id", F.col("day").alias("date"),
        *[F.when(F.col("day") == F.col("date"), F.col(m)).alias(m) for m in MEASURES],
        *[f"{side}_{c}" for side in ("before", "after") for c in TEMPERATURES])
    fills = {}
    for c in TEMPERATURES:
        a, b = F.col(f"before_{c}"), F.col(f"after_{c}")
        gap = F.datediff(b["d"], a["d"])
        line = a["v"] + (b["v"] - a["v"]) * F.datediff("date", a["d"]) / gap
        fills[c] = F.when(F.col(c).isNull() & (gap <= max_gap), line)
    return near.select(
        "location_id", "date", *[F.coalesce(F.col(c), fills[c]).alias(c) for c in TEMPERATURES],
        "precipitation", sum(fills[c].isNotNull().cast("int") for c in TEMPERATURES).alias("filled"),
    ).select("location_id", "date", *MEASURES, "filled")


def spatial_outliers(current: DataFrame, locations: DataFrame, max_deviation: float = 10.0) -> DataFrame:
    """Maximum temperatures that differ from the median of their whole-degree
    grid cell on the same day, where at least three locations have one.

    The median merges partially as a value -> count map, so a cell with very
    many locations is not collected in one task."""
    lat, lon = F.col("latitude"), F.col("longitude")
    cells = locations.where(lat.between(-90, 90) & lon.between(-180, 180)).select(
        "location_id", F.floor(lat).alias("cell_lat"), F.floor(lon).alias("cell_lon")).distinct()
    values = (current.where(F.col("temp_max").isNotNull()).select("location_id", "date", "temp_max")
              .join(cells, "location_id"))
    cell_day = ["cell_lat", "cell_lon", "date"]
    medians = values.groupBy(*cell_day).agg(
        F.median("temp_max").alias("regional_median"), F.count(F.lit(1)).alias("compared")).where(
        F.col("compared") >= 3)
    far = F.abs(F.col("temp_max") - F.col("regional_median")) > max_deviation + 1e-6
    return values.join(medians, cell_day).where(far).select(
        "location_id", "date", "temp_max", "regional_median", "compared")


def canonical_locations(locations: DataFrame) -> DataFrame:
    """location_id and canonical_id of every place registered more than once."""
    return duplicate_locations(locations).groupBy("location_id").agg(
        F.min("canonical_id").alias("canonical_id"))


def consolidate_observations(observations: DataFrame, canonical: DataFrame,
                             locations: DataFrame) -> DataFrame:
    """One series per place: rows move to their canonical location, and the
    latest load of each day wins whichever registration it came from.

    ``observations`` has NULL for missing measures.  ``sources`` counts the
    registrations with a row for the day.  Rows merge per registration first,
    so the second aggregate only counts them."""
    moved = observations.join(canonical, "location_id", "left").withColumn(
        "canonical_id", F.coalesce("canonical_id", "location_id"))
    per_source = merge_latest(moved, ("canonical_id", "location_id", "date"), values=MEASURES)
    merged = merge_latest(per_source, ("canonical_id", "date"), values=MEASURES,
                          extra=(F.count(F.lit(1)).alias("sources"),))
    cities = locations.groupBy("location_id").agg(F.max("city").alias("city"))
    return merged.withColumnRenamed("canonical_id", "location_id").join(
        cities, "location_id", "left").select(
        "location_id", "city", "date", *MEASURES, "loaded_at", "sources")


# DuckDB statements of what the queries above return.
CLEAN_DAILY_SERIES_SQL = CURRENT_ROWS_CTE + """,
ranged AS (
  SELECT location_id, date,
         CASE WHEN temp_max BETWEEN -90 AND 60 THEN temp_max END AS hi,
         CASE WHEN temp_min BETWEEN -90 AND 60 THEN temp_min END AS lo,
         CASE WHEN temp_mean BETWEEN -90 AND 60 THEN temp_mean END AS temp_mean,
         CASE WHEN precipitation BETWEEN 0 AND 2000 THEN precipitation END AS precipitation
  FROM current_rows WHERE date IS NOT NULL),
calendar AS (
  SELECT location_id, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
  FROM ranged GROUP BY location_id),
days AS (
  SELECT c.location_id, c.date, CASE WHEN lo > hi THEN lo ELSE hi END AS temp_max,
         CASE WHEN lo > hi THEN hi ELSE lo END AS temp_min, temp_mean, precipitation
  FROM calendar c LEFT JOIN ranged r
    ON c.location_id IS NOT DISTINCT FROM r.location_id AND c.date = r.date),
points AS (
  SELECT location_id, date, 'temp_max' AS name, temp_max AS value FROM days
  UNION ALL SELECT location_id, date, 'temp_min', temp_min FROM days
  UNION ALL SELECT location_id, date, 'temp_mean', temp_mean FROM days),
near AS (
  SELECT *, last_value(CASE WHEN value IS NOT NULL THEN date END IGNORE NULLS) OVER f AS d0,
         last_value(value IGNORE NULLS) OVER f AS v0,
         last_value(CASE WHEN value IS NOT NULL THEN date END IGNORE NULLS) OVER b AS d1,
         last_value(value IGNORE NULLS) OVER b AS v1
  FROM points WINDOW f AS (PARTITION BY location_id, name ORDER BY date),
                     b AS (PARTITION BY location_id, name ORDER BY date DESC)),
done AS (
  SELECT location_id, date, name, value IS NULL AND d1 - d0 <= 7 AS filled,
         CASE WHEN value IS NULL AND d1 - d0 <= 7 THEN v0 + (v1 - v0) * (date - d0) / (d1 - d0)
              ELSE value END AS value
  FROM near)
SELECT n.location_id, n.date, max(value) FILTER (WHERE name = 'temp_max') AS temp_max,
       max(value) FILTER (WHERE name = 'temp_min') AS temp_min,
       max(value) FILTER (WHERE name = 'temp_mean') AS temp_mean,
       max(d.precipitation) AS precipitation, CAST(count(*) FILTER (WHERE filled) AS INTEGER) AS filled
FROM done n JOIN days d ON n.location_id IS NOT DISTINCT FROM d.location_id AND n.date = d.date
GROUP BY n.location_id, n.date
"""

SPATIAL_OUTLIERS_SQL = CURRENT_ROWS_CTE + """,
cells AS (
  SELECT DISTINCT location_id, floor(latitude) AS cell_lat, floor(longitude) AS cell_lon
  FROM locations WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
vals AS (
  SELECT location_id, date, temp_max, cell_lat, cell_lon FROM current_rows JOIN cells USING (location_id)
  WHERE temp_max IS NOT NULL),
medians AS (
  SELECT cell_lat, cell_lon, date, median(temp_max) AS regional_median, count(*) AS compared
  FROM vals GROUP BY ALL HAVING count(*) >= 3)
SELECT location_id, date, temp_max, regional_median, compared
FROM vals JOIN medians USING (cell_lat, cell_lon, date)
WHERE abs(temp_max - regional_median) > 10 + 1e-6
"""

CONSOLIDATE_LOCATIONS_SQL = """
WITH k AS (
  SELECT location_id, lower(regexp_replace(city, '^\\s+|\\s+$', '', 'g')) AS name, latitude, longitude
  FROM locations WHERE city IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL),
g AS (
  SELECT name, latitude, longitude, min(location_id) AS canonical_id FROM k GROUP BY 1, 2, 3
  HAVING count(*) >= 2),
c AS (SELECT location_id, min(canonical_id) AS canonical_id
      FROM k JOIN g USING (name, latitude, longitude) GROUP BY 1),
moved AS (
  SELECT o.*, coalesce(c.canonical_id, o.location_id) AS place
  FROM observations o LEFT JOIN c ON o.location_id = c.location_id),
latest AS (
  SELECT place, date, max(loaded_at) AS loaded_at, count(DISTINCT location_id) AS sources
  FROM moved GROUP BY 1, 2)
SELECT l.place AS location_id, (SELECT max(city) FROM locations WHERE location_id = l.place) AS city, l.date,
       max(CASE WHEN isnan(temp_max) THEN NULL ELSE temp_max END) AS temp_max,
       max(CASE WHEN isnan(temp_min) THEN NULL ELSE temp_min END) AS temp_min,
       max(CASE WHEN isnan(temp_mean) THEN NULL ELSE temp_mean END) AS temp_mean,
       max(CASE WHEN isnan(precipitation) THEN NULL ELSE precipitation END) AS precipitation,
       l.loaded_at, max(l.sources) AS sources
FROM latest l JOIN moved m ON l.place = m.place AND l.date = m.date AND l.loaded_at = m.loaded_at
GROUP BY l.place, l.date, l.loaded_at
"""
