"""Data tests, value rules and load monitoring over the raw tables.

These read the tables as given (repeats and revisions included) unless a
docstring says otherwise.  Rule checks emit one row per broken rule with
``explode`` over an array of rule names, so a row is scanned once however many
rules it breaks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxframe.functions.columns import concat_key, null_safe_differs, trim_space
from wxframe.operators.current import KEY, clean_measures

TEMPERATURES = ("temp_max", "temp_min", "temp_mean")
# Lowest temperature the archive uses as a "no value" marker, and the value
# ranges a real observation can take.
SENTINEL_AT_OR_BELOW = -900.0
TEMP_RANGE = (-90.0, 60.0)
PRECIP_RANGE = (0.0, 2000.0)


def _rules(rules: list[tuple[str, Column]]) -> Column:
    """Array of the names of the rules whose condition is true."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))


def _any(conds) -> Column:
    out = F.lit(False)
    for c in conds:
        out = out | F.coalesce(c, F.lit(False))
    return out


def check_observations(observations: DataFrame) -> DataFrame:
    """Two data tests: the key parts (city, date) are never NULL, and
    ``(location_id, date)`` never repeats.  One scan and one shuffle."""
    per_key = observations.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("city").isNull() | F.col("date").isNull()).alias("nulls"))
    totals = per_key.agg(
        F.coalesce(F.sum("nulls"), F.lit(0)).cast("long").alias("key_not_null"),
        F.count_if(F.col("n") > 1).alias("key_unique"))
    return (totals.unpivot([], ["key_not_null", "key_unique"], "check", "failures")
            .withColumn("passed", F.col("failures") == 0))


def validate_observations(observations: DataFrame) -> DataFrame:
    """One row per raw row and broken value rule, for quarantine."""
    def real(c):
        return F.col(c).isNotNull() & ~F.isnan(c)

    def sentinel(c):
        return real(c) & (F.col(c) <= SENTINEL_AT_OR_BELOW)

    lo, hi = TEMP_RANGE
    p_lo, p_hi = PRECIP_RANGE
    rules = [
        ("nan", _any(F.isnan(m) for m in TEMPERATURES + ("precipitation",))),
        ("sentinel", _any(sentinel(t) for t in TEMPERATURES)),
        ("range", _any([real(t) & ~sentinel(t) & ((F.col(t) < lo) | (F.col(t) > hi))
                        for t in TEMPERATURES]
                       + [real("precipitation") & ((F.col("precipitation") < p_lo)
                                                   | (F.col("precipitation") > p_hi))])),
        ("min_above_max", _any([real("temp_min") & real("temp_max")
                                & (F.col("temp_min") > F.col("temp_max"))])),
        ("loaded_before_date",
         _any([F.col("loaded_at") < F.col("date").cast("timestamp_ntz")])),
        ("null_city", F.col("city").isNull()),
    ]
    return observations.select(
        "location_id", "date", "loaded_at", F.explode(_rules(rules)).alias("rule"))


def validate_locations(locations: DataFrame) -> DataFrame:
    lat, lon, city, tz = (F.col(c) for c in ("latitude", "longitude", "city", "timezone"))
    rules = [
        ("no_coordinates", lat.isNull() | lon.isNull()),
        ("out_of_range", _any([(lat < -90) | (lat > 90), (lon < -180) | (lon > 180)])),
        ("null_island", _any([(lat == 0) & (lon == 0)])),
        ("null_city", city.isNull()),
        ("untrimmed_city", _any([city != trim_space(city)])),
        ("no_timezone", tz.isNull() | (tz == "")),
    ]
    return locations.select("location_id", F.explode(_rules(rules)).alias("rule"))


def duplicate_locations(locations: DataFrame) -> DataFrame:
    """Locations sharing a normalized city (trimmed, lower case) and the same
    coordinates.  Groups are found with a partially aggregated hash aggregate
    and joined back, so a large group does not sit in one window buffer."""
    norm = F.lower(trim_space(F.col("city")))
    keyed = (locations.select("location_id", norm.alias("norm_city"), "latitude", "longitude")
             .where(F.col("norm_city").isNotNull() & F.col("latitude").isNotNull()
                    & F.col("longitude").isNotNull()))
    gkey = ["norm_city", "latitude", "longitude"]
    groups = (keyed.groupBy(*gkey)
              .agg(F.min("location_id").alias("canonical_id"),
                   F.count(F.lit(1)).alias("group_size"))
              .where(F.col("group_size") >= 2))
    return keyed.join(groups, gkey, "inner").select("location_id", "canonical_id", "group_size")


def exact_duplicate_rows(observations: DataFrame) -> DataFrame:
    """Rows stored more than once, with their number of copies.  Grouping
    treats NULL as equal to NULL and NaN as equal to NaN."""
    cols = observations.columns
    return (observations.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def snapshot_key_collisions(observations: DataFrame) -> DataFrame:
    """Text keys (city directly followed by the date) that stand for more than
    one location and day, where a history keyed by text would mix series."""
    pairs = observations.groupBy(concat_key("city", "date").alias("snapshot_key"), *KEY).agg(
        F.count(F.lit(1)).alias("n"))
    return (pairs.where(F.col("snapshot_key").isNotNull()).groupBy("snapshot_key")
            .agg(F.count(F.lit(1)).alias("pairs"), F.sum("n").alias("row_count"))
            .where(F.col("pairs") >= 2))


def late_arrivals(observations: DataFrame, max_delay_days: int = 2) -> DataFrame:
    delay = F.datediff(F.to_date("loaded_at"), F.col("date"))
    return (observations.select("location_id", "date", "loaded_at", delay.alias("delay_days"))
            .where(F.col("delay_days") > max_delay_days))


def revision_counts(observations: DataFrame) -> DataFrame:
    """Per key, how many distinct value versions its loads wrote, in load
    order; keys with at least two versions."""
    measures = ("temp_max", "temp_min", "temp_mean", "precipitation")
    per_load = (clean_measures(observations).groupBy(*KEY, "loaded_at")
                .agg(*[F.max(m).alias(m) for m in measures]))
    w = Window.partitionBy(*KEY).orderBy("loaded_at")
    first = F.lag("loaded_at").over(w).isNull()
    changed = F.lit(False)
    for m in measures:
        changed = changed | null_safe_differs(F.col(m), F.lag(m).over(w))
    flagged = per_load.withColumn("changed", ~first & changed)
    return (flagged.groupBy(*KEY)
            .agg((F.count_if("changed") + 1).alias("versions"),
                 F.min("loaded_at").alias("first_loaded_at"),
                 F.max("loaded_at").alias("last_loaded_at"))
            .where(F.col("versions") >= 2))


def load_volume_by_day(observations: DataFrame, late_after_days: int = 2) -> DataFrame:
    load_day = F.to_date("loaded_at")
    return (observations.groupBy(load_day.alias("load_day"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("location_id").alias("locations"),
                 F.count_if(F.datediff(load_day, F.col("date")) > late_after_days)
                 .alias("late_rows")))


def freshness_by_location(observations: DataFrame, as_of) -> DataFrame:
    out = observations.groupBy("location_id").agg(
        F.max("date").alias("last_date"), F.max("loaded_at").alias("last_loaded_at"))
    return out.withColumn(
        "days_behind", F.datediff(F.lit(as_of).cast("date"), F.col("last_date")))


def dedupe_api_responses(api_responses: DataFrame) -> DataFrame:
    """One row per group of identical replies: the earliest response (then
    the smallest id) and the group size.  Groups are keyed by a digest of the
    body, so each task sends a body once however often it was repeated."""
    same = ["location_id", "start_date", "end_date", "http_status"]
    earliest = F.min(F.struct(F.isnull("requested_at").alias("unknown"), "requested_at", "response_id"))
    return (api_responses.groupBy(*same, F.sha2("body", 256).alias("digest"))
            .agg(earliest.alias("e"), F.first("body").alias("body"), F.count(F.lit(1)).alias("copies"))
            .select("e.response_id", "location_id", "e.requested_at", "start_date", "end_date",
                    "http_status", "body", "copies"))


def fetch_status_by_day(api_responses: DataFrame) -> DataFrame:
    body = F.col("body")
    return (api_responses
            .groupBy(F.to_date("requested_at").alias("request_day"), "http_status")
            .agg(F.count(F.lit(1)).alias("responses"),
                 F.count_distinct("location_id").alias("locations"),
                 F.count_if(body.isNull() | (body == "")).alias("empty_bodies")))


# DuckDB statements of what the queries above return.
CHECK_OBSERVATIONS_SQL = """
SELECT 'key_not_null' AS "check", count(*) AS failures, count(*) = 0 AS passed
FROM observations WHERE city IS NULL OR date IS NULL
UNION ALL
SELECT 'key_unique', count(*), count(*) = 0
FROM (SELECT location_id, date FROM observations GROUP BY 1, 2 HAVING count(*) > 1)
"""

VALIDATE_OBSERVATIONS_SQL = """
WITH o AS (SELECT * FROM observations),
r AS (
  SELECT location_id, date, loaded_at, 'nan' AS rule FROM o
  WHERE isnan(temp_max) OR isnan(temp_min) OR isnan(temp_mean) OR isnan(precipitation)
  UNION ALL
  SELECT location_id, date, loaded_at, 'sentinel' FROM o
  WHERE (NOT isnan(temp_max) AND temp_max <= -900) OR (NOT isnan(temp_min) AND temp_min <= -900)
     OR (NOT isnan(temp_mean) AND temp_mean <= -900)
  UNION ALL
  SELECT location_id, date, loaded_at, 'range' FROM o
  WHERE (NOT isnan(temp_max) AND temp_max > -900 AND (temp_max < -90 OR temp_max > 60))
     OR (NOT isnan(temp_min) AND temp_min > -900 AND (temp_min < -90 OR temp_min > 60))
     OR (NOT isnan(temp_mean) AND temp_mean > -900 AND (temp_mean < -90 OR temp_mean > 60))
     OR (NOT isnan(precipitation) AND (precipitation < 0 OR precipitation > 2000))
  UNION ALL
  SELECT location_id, date, loaded_at, 'min_above_max' FROM o
  WHERE NOT isnan(temp_min) AND NOT isnan(temp_max) AND temp_min > temp_max
  UNION ALL
  SELECT location_id, date, loaded_at, 'loaded_before_date' FROM o
  WHERE loaded_at < CAST(date AS TIMESTAMP)
  UNION ALL
  SELECT location_id, date, loaded_at, 'null_city' FROM o WHERE city IS NULL)
SELECT * FROM r
"""

VALIDATE_LOCATIONS_SQL = """
SELECT location_id, 'no_coordinates' AS rule FROM locations
WHERE latitude IS NULL OR longitude IS NULL
UNION ALL
SELECT location_id, 'out_of_range' FROM locations
WHERE latitude < -90 OR latitude > 90 OR longitude < -180 OR longitude > 180
UNION ALL
SELECT location_id, 'null_island' FROM locations WHERE latitude = 0 AND longitude = 0
UNION ALL
SELECT location_id, 'null_city' FROM locations WHERE city IS NULL
UNION ALL
SELECT location_id, 'untrimmed_city' FROM locations
WHERE city <> regexp_replace(city, '^\\s+|\\s+$', '', 'g')
UNION ALL
SELECT location_id, 'no_timezone' FROM locations WHERE timezone IS NULL OR timezone = ''
"""

DUPLICATE_LOCATIONS_SQL = """
WITH k AS (
  SELECT location_id, lower(regexp_replace(city, '^\\s+|\\s+$', '', 'g')) AS norm_city,
         latitude, longitude
  FROM locations WHERE city IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL),
g AS (
  SELECT norm_city, latitude, longitude, min(location_id) AS canonical_id, count(*) AS group_size
  FROM k GROUP BY 1, 2, 3 HAVING count(*) >= 2)
SELECT k.location_id, g.canonical_id, g.group_size
FROM k JOIN g USING (norm_city, latitude, longitude)
"""

EXACT_DUPLICATE_ROWS_SQL = """
SELECT location_id, city, date, temp_max, temp_min, temp_mean, precipitation, loaded_at,
       count(*) AS copies
FROM observations GROUP BY ALL HAVING count(*) >= 2
"""

SNAPSHOT_KEY_COLLISIONS_SQL = """
WITH p AS (
  SELECT city || strftime(date, '%Y-%m-%d') AS snapshot_key, location_id, date, count(*) AS n
  FROM observations WHERE city IS NOT NULL AND date IS NOT NULL GROUP BY ALL)
SELECT snapshot_key, count(*) AS pairs, CAST(sum(n) AS BIGINT) AS row_count
FROM p GROUP BY 1 HAVING count(*) >= 2
"""

LATE_ARRIVALS_SQL = """
SELECT location_id, date, loaded_at, CAST(CAST(loaded_at AS DATE) - date AS INTEGER) AS delay_days
FROM observations WHERE CAST(loaded_at AS DATE) - date > 2
"""

REVISION_COUNTS_SQL = """
WITH per_load AS (
  SELECT location_id, date, loaded_at,
         max(CASE WHEN isnan(temp_max) THEN NULL ELSE temp_max END) AS temp_max,
         max(CASE WHEN isnan(temp_min) THEN NULL ELSE temp_min END) AS temp_min,
         max(CASE WHEN isnan(temp_mean) THEN NULL ELSE temp_mean END) AS temp_mean,
         max(CASE WHEN isnan(precipitation) THEN NULL ELSE precipitation END) AS precipitation
  FROM observations GROUP BY 1, 2, 3),
flagged AS (
  SELECT *, lag(loaded_at) OVER w IS NOT NULL AND (
              temp_max IS DISTINCT FROM lag(temp_max) OVER w
           OR temp_min IS DISTINCT FROM lag(temp_min) OVER w
           OR temp_mean IS DISTINCT FROM lag(temp_mean) OVER w
           OR precipitation IS DISTINCT FROM lag(precipitation) OVER w) AS changed
  FROM per_load WINDOW w AS (PARTITION BY location_id, date ORDER BY loaded_at))
SELECT location_id, date, count(*) FILTER (WHERE changed) + 1 AS versions,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM flagged GROUP BY 1, 2 HAVING count(*) FILTER (WHERE changed) + 1 >= 2
"""

LOAD_VOLUME_BY_DAY_SQL = """
SELECT CAST(loaded_at AS DATE) AS load_day, count(*) AS rows,
       count(DISTINCT location_id) AS locations,
       count(*) FILTER (WHERE CAST(loaded_at AS DATE) - date > 2) AS late_rows
FROM observations GROUP BY 1
"""

# Formatted with ``as_of``, a date literal.
FRESHNESS_BY_LOCATION_SQL_TEMPLATE = """
SELECT location_id, max(date) AS last_date, max(loaded_at) AS last_loaded_at,
       CAST(DATE '{as_of}' - max(date) AS INTEGER) AS days_behind
FROM observations GROUP BY location_id
"""

DEDUPE_API_RESPONSES_SQL = """
SELECT response_id, location_id, requested_at, start_date, end_date, http_status, body, copies
FROM (
  SELECT *, row_number() OVER w AS rn, count(*) OVER (PARTITION BY location_id, start_date,
           end_date, http_status, body) AS copies
  FROM api_responses
  WINDOW w AS (PARTITION BY location_id, start_date, end_date, http_status, body
               ORDER BY requested_at, response_id))
WHERE rn = 1
"""

FETCH_STATUS_BY_DAY_SQL = """
SELECT CAST(requested_at AS DATE) AS request_day, http_status, count(*) AS responses,
       count(DISTINCT location_id) AS locations,
       count(*) FILTER (WHERE body IS NULL OR body = '') AS empty_bodies
FROM api_responses GROUP BY 1, 2
"""
