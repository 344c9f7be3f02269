"""Summaries, rolling metrics and climate figures over current rows.

Every function takes the current rows of :func:`current_observations` (or the
raw table where noted) and returns a DataFrame.  Per-location windows shuffle
once on ``location_id``; a location holds at most one current row per day, so
a window partition is bounded by the date span, not by the table size.
Per-city aggregates are hash aggregates with map-side partial aggregation,
which keeps a hot city from landing whole on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxframe.functions.columns import MEASURES, format_iso, month_start, trim_space
from wxframe.operators.current import CURRENT_ROWS_CTE

# The archive variables the default request asks for, in request order.
DEFAULT_DAILY_VARIABLES = "temperature_2m_max,temperature_2m_mean,precipitation_sum"


def _temp_min(df: DataFrame):
    """``temp_min`` when the table has one, else a typed NULL."""
    return F.col("temp_min") if "temp_min" in df.columns else F.lit(None).cast("double")


def weather_summary(current: DataFrame) -> DataFrame:
    """One row per city (compared exactly; NULL is one group).

    ``avg_mean_temp`` is the mean daily midrange ``(temp_max + temp_min) / 2``
    over rows with both values, not the mean of ``temp_mean``.
    """
    tmin = _temp_min(current)
    return current.groupBy("city").agg(
        F.count(F.lit(1)).alias("total_records"),
        F.avg("temp_max").alias("avg_max_temp"),
        F.avg(tmin).alias("avg_min_temp"),
        F.avg((F.col("temp_max") + tmin) / 2).alias("avg_mean_temp"),
        F.sum("precipitation").alias("total_precipitation"),
    )


def by_location_date(frame_start: int | None = None):
    w = Window.partitionBy("location_id").orderBy("date")
    return w if frame_start is None else w.rowsBetween(frame_start, Window.currentRow)


def weather_analytics(current: DataFrame, rows: int = 7) -> DataFrame:
    """Moving mean of ``temp_mean`` and rolling sum of ``precipitation`` over
    the row and up to ``rows - 1`` rows before it, per location.  The frame
    counts rows, not days, so gaps stretch it; both measures share one window
    operator."""
    w = by_location_date(-(rows - 1))
    return current.select(
        "location_id", "city", "date", "temp_mean",
        F.avg("temp_mean").over(w).alias("moving_avg_temp"),
        F.sum("precipitation").over(w).alias("rolling_precipitation"),
    )


def calendar_rolling(current: DataFrame, days: int = 7) -> DataFrame:
    """Like :func:`weather_analytics` but the frame is the calendar days
    ``date - (days - 1) .. date``, so a gap shrinks the frame."""
    w = (Window.partitionBy("location_id").orderBy(F.unix_date("date"))
         .rangeBetween(-(days - 1), Window.currentRow))
    return current.select(
        "location_id", "date",
        F.avg("temp_mean").over(w).alias("moving_avg_temp"),
        F.sum("precipitation").over(w).alias("rolling_precipitation"),
        F.count(F.lit(1)).over(w).alias("days_in_frame"),
    )


def rows_per_city(observations: DataFrame) -> DataFrame:
    """Rows of the raw table per stored city, repeats and revisions included."""
    return observations.groupBy("city").agg(F.count(F.lit(1)).alias("row_count"))


def preview_rows(current: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` current rows by city (NULL first), date, location.

    ``orderBy(...).limit(n)`` plans as a top-k: each task keeps ``n`` rows."""
    return (current
            .orderBy(F.col("city").asc_nulls_first(), "date", "location_id")
            .limit(n)
            .select("location_id", "city", "date", *MEASURES))


def monthly_summary(current: DataFrame) -> DataFrame:
    return (current.groupBy("location_id", month_start("date").alias("month"))
            .agg(F.count(F.lit(1)).alias("days"),
                 F.avg("temp_mean").alias("mean_temp"),
                 F.max("temp_max").alias("max_temp"),
                 F.min("temp_min").alias("min_temp"),
                 F.sum("precipitation").alias("total_precipitation"),
                 F.count_if(F.col("precipitation") >= 1.0).alias("wet_days")))


def degree_days_monthly(current: DataFrame, base: float = 18.0) -> DataFrame:
    """Heating and cooling degree days per location and month."""
    t = F.col("temp_mean")
    return (current.where(t.isNotNull())
            .groupBy("location_id", month_start("date").alias("month"))
            .agg(F.count(F.lit(1)).alias("days"),
                 F.sum(F.greatest(F.lit(base) - t, F.lit(0.0))).alias("heating_degree_days"),
                 F.sum(F.greatest(t - F.lit(base), F.lit(0.0))).alias("cooling_degree_days")))


def with_previous_date(current: DataFrame) -> DataFrame:
    """Adds ``prev_date``, the location's previous current date."""
    return (current.select("location_id", "date")
            .withColumn("prev_date", F.lag("date").over(by_location_date())))


def _gaps(current: DataFrame) -> DataFrame:
    """One row per gap: the first and last missing day between two current
    rows of a location."""
    p = with_previous_date(current)
    return (p.where(F.datediff("date", "prev_date") > 1)
            .select("location_id",
                    F.date_add("prev_date", 1).alias("gap_start"),
                    F.date_sub("date", 1).alias("gap_end")))


def observation_coverage(current: DataFrame) -> DataFrame:
    """Span, present and missing days and the longest gap per location.

    The aggregate after the window reuses the window's partitioning by
    ``location_id``, so the job shuffles once."""
    p = with_previous_date(current)
    gap = F.coalesce(F.datediff("date", "prev_date") - 1, F.lit(0))
    out = p.groupBy("location_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("days_present"),
        F.max(gap).cast("long").alias("longest_gap"),
    )
    return out.select(
        "location_id", "first_date", "last_date", "days_present",
        (F.datediff("last_date", "first_date") + 1 - F.col("days_present"))
        .cast("long").alias("days_missing"),
        "longest_gap")


def missing_dates(current: DataFrame) -> DataFrame:
    """Every day strictly inside a location's span without a current row."""
    return (_gaps(current)
            .select("location_id",
                    F.explode(F.sequence("gap_start", "gap_end")).alias("date")))


def plan_backfill_requests(current: DataFrame, locations: DataFrame,
                           daily: str = DEFAULT_DAILY_VARIABLES) -> DataFrame:
    """One archive request per gap, fetching exactly its missing days."""
    gaps = _gaps(current)
    locs = locations.select("location_id", "latitude", "longitude")
    return (gaps.join(locs, "location_id", "left")
            .select("location_id",
                    format_iso("gap_start").alias("start_date"),
                    format_iso("gap_end").alias("end_date"),
                    (F.datediff("gap_end", "gap_start") + 1).cast("long").alias("days"),
                    "latitude", "longitude",
                    F.lit(daily).alias("daily")))


def temperature_anomalies(current: DataFrame) -> DataFrame:
    """Each day's ``temp_mean`` against the location's mean for the same
    calendar month over all years.  The normal is a window average over
    ``(location_id, month)``, so no join back is needed."""
    w = Window.partitionBy("location_id", F.month("date"))
    t = current.where(F.col("temp_mean").isNotNull())
    normal = F.avg("temp_mean").over(w)
    return (t.select("location_id", "date", "temp_mean", normal.alias("normal"))
            .withColumn("anomaly", F.col("temp_mean") - F.col("normal")))


def city_daily_means(current: DataFrame) -> DataFrame:
    """Per city and day, the mean of each measure over the city's locations.

    A location has one current row per day, so the row count of a
    ``(city, date)`` group is its number of distinct locations."""
    return current.groupBy("city", "date").agg(
        F.count(F.lit(1)).alias("locations"),
        F.avg("temp_max").alias("temp_max"),
        F.avg("temp_mean").alias("temp_mean"),
        F.avg("precipitation").alias("precipitation"),
    )


def enrich_with_locations(current: DataFrame, locations: DataFrame) -> DataFrame:
    """Current rows with coordinates, elevation and time zone of their
    location; the observation keeps its own city."""
    locs = locations.select("location_id", "latitude", "longitude", "elevation", "timezone")
    return (current.join(locs, "location_id", "left")
            .select("location_id", "city", "date", *MEASURES,
                    "latitude", "longitude", "elevation", "timezone"))



def location_summary(current: DataFrame) -> DataFrame:
    """The summary of :func:`weather_summary` per location instead of per
    stored city name, which raw data spells in several ways; adds the first
    and last observed day."""
    tmin = _temp_min(current)
    return current.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("total_records"),
        F.avg("temp_max").alias("avg_max_temp"),
        F.avg(tmin).alias("avg_min_temp"),
        F.avg((F.col("temp_max") + tmin) / 2).alias("avg_mean_temp"),
        F.sum("precipitation").alias("total_precipitation"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def city_name_variants(observations: DataFrame) -> DataFrame:
    """Stored city spellings that normalize (trim, lower case) to the same
    name, with their raw row counts: the names to clean before summarizing by
    city.  Only names with two or more spellings are listed."""
    norm = F.lower(trim_space(F.col("city")))
    spellings = (observations.where(F.col("city").isNotNull())
                 .groupBy(norm.alias("normalized_city"), "city")
                 .agg(F.count(F.lit(1)).alias("row_count")))
    n = F.count(F.lit(1)).over(Window.partitionBy("normalized_city"))
    return (spellings.withColumn("spellings", n).where(F.col("spellings") >= 2)
            .select("normalized_city", "city", "row_count", "spellings"))

# DuckDB statements of what the queries above return, over views named like
# the input tables; tests compare the Spark results with them.
WEATHER_SUMMARY_SQL = CURRENT_ROWS_CTE + """
SELECT city, count(*) AS total_records, avg(temp_max) AS avg_max_temp,
       avg(temp_min) AS avg_min_temp, avg((temp_max + temp_min) / 2) AS avg_mean_temp,
       sum(precipitation) AS total_precipitation
FROM current_rows GROUP BY city
"""

WEATHER_ANALYTICS_SQL = CURRENT_ROWS_CTE + """
SELECT location_id, city, date, temp_mean,
       avg(temp_mean) OVER w AS moving_avg_temp,
       sum(precipitation) OVER w AS rolling_precipitation
FROM current_rows
WINDOW w AS (PARTITION BY location_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

ROWS_PER_CITY_SQL = """
SELECT city, count(*) AS row_count FROM observations GROUP BY city
"""

PREVIEW_ROWS_SQL = CURRENT_ROWS_CTE + """
SELECT location_id, city, date, temp_max, temp_min, temp_mean, precipitation
FROM current_rows ORDER BY city NULLS FIRST, date, location_id LIMIT 5
"""

MONTHLY_SUMMARY_SQL = CURRENT_ROWS_CTE + """
SELECT location_id, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS days,
       avg(temp_mean) AS mean_temp, max(temp_max) AS max_temp, min(temp_min) AS min_temp,
       sum(precipitation) AS total_precipitation,
       count(*) FILTER (WHERE precipitation >= 1.0) AS wet_days
FROM current_rows GROUP BY 1, 2
"""

DEGREE_DAYS_MONTHLY_SQL = CURRENT_ROWS_CTE + """
SELECT location_id, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS days,
       sum(greatest(18 - temp_mean, 0)) AS heating_degree_days,
       sum(greatest(temp_mean - 18, 0)) AS cooling_degree_days
FROM current_rows WHERE temp_mean IS NOT NULL GROUP BY 1, 2
"""

_GAPS_CTE = """,
prev AS (
  SELECT location_id, date,
         lag(date) OVER (PARTITION BY location_id ORDER BY date) AS prev_date
  FROM current_rows),
gaps AS (
  SELECT location_id, CAST(prev_date + 1 AS DATE) AS gap_start, CAST(date - 1 AS DATE) AS gap_end
  FROM prev WHERE date - prev_date > 1)
"""

OBSERVATION_COVERAGE_SQL = CURRENT_ROWS_CTE + _GAPS_CTE + """
SELECT location_id, min(date) AS first_date, max(date) AS last_date,
       count(*) AS days_present,
       CAST(max(date) - min(date) + 1 - count(*) AS BIGINT) AS days_missing,
       CAST(coalesce(max(date - prev_date - 1), 0) AS BIGINT) AS longest_gap
FROM prev GROUP BY location_id
"""

MISSING_DATES_SQL = CURRENT_ROWS_CTE + _GAPS_CTE + """
SELECT location_id, CAST(d AS DATE) AS date
FROM gaps, LATERAL unnest(generate_series(CAST(gap_start AS TIMESTAMP), CAST(gap_end AS TIMESTAMP),
                                          INTERVAL 1 DAY)) AS t(d)
"""

PLAN_BACKFILL_REQUESTS_SQL = CURRENT_ROWS_CTE + _GAPS_CTE + """
SELECT g.location_id, strftime(g.gap_start, '%Y-%m-%d') AS start_date,
       strftime(g.gap_end, '%Y-%m-%d') AS end_date,
       CAST(g.gap_end - g.gap_start + 1 AS BIGINT) AS days, l.latitude, l.longitude,
       'temperature_2m_max,temperature_2m_mean,precipitation_sum' AS daily
FROM gaps g LEFT JOIN locations l ON g.location_id = l.location_id
"""

CALENDAR_ROLLING_7D_SQL = CURRENT_ROWS_CTE + """
SELECT location_id, date,
       avg(temp_mean) OVER w AS moving_avg_temp,
       sum(precipitation) OVER w AS rolling_precipitation,
       count(*) OVER w AS days_in_frame
FROM current_rows
WINDOW w AS (PARTITION BY location_id ORDER BY date
             RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
"""

TEMPERATURE_ANOMALIES_SQL = CURRENT_ROWS_CTE + """,
normals AS (
  SELECT location_id, month(date) AS m, avg(temp_mean) AS normal
  FROM current_rows GROUP BY 1, 2)
SELECT c.location_id, c.date, c.temp_mean, n.normal, c.temp_mean - n.normal AS anomaly
FROM current_rows c JOIN normals n ON c.location_id = n.location_id AND month(c.date) = n.m
WHERE c.temp_mean IS NOT NULL
"""

CITY_DAILY_MEANS_SQL = CURRENT_ROWS_CTE + """
SELECT city, date, count(DISTINCT location_id) AS locations, avg(temp_max) AS temp_max,
       avg(temp_mean) AS temp_mean, avg(precipitation) AS precipitation
FROM current_rows GROUP BY city, date
"""

ENRICH_WITH_LOCATIONS_SQL = CURRENT_ROWS_CTE + """
SELECT c.location_id, c.city, c.date, c.temp_max, c.temp_min, c.temp_mean, c.precipitation,
       l.latitude, l.longitude, l.elevation, l.timezone
FROM current_rows c LEFT JOIN locations l ON c.location_id = l.location_id
"""

LOCATION_SUMMARY_SQL = CURRENT_ROWS_CTE + """
SELECT location_id, count(*) AS total_records, avg(temp_max) AS avg_max_temp,
       avg(temp_min) AS avg_min_temp, avg((temp_max + temp_min) / 2) AS avg_mean_temp,
       sum(precipitation) AS total_precipitation, min(date) AS first_date, max(date) AS last_date
FROM current_rows GROUP BY location_id
"""

CITY_NAME_VARIANTS_SQL = """
WITH s AS (
  SELECT lower(regexp_replace(city, '^\\s+|\\s+$', '', 'g')) AS normalized_city, city,
         count(*) AS row_count
  FROM observations WHERE city IS NOT NULL GROUP BY 1, 2)
SELECT normalized_city, city, row_count, spellings FROM (
  SELECT *, count(*) OVER (PARTITION BY normalized_city) AS spellings FROM s)
WHERE spellings >= 2
"""
