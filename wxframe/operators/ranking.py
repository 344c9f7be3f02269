"""Top-k lists, runs of days, percentiles and approximate counts.

Top-k uses ``row_number() <= k`` over a window.  Spark plans that filter as a
window group limit on both sides of the shuffle, so every map task keeps at
most ``k`` rows per group before exchanging: a hot city costs no more network
than a small one.  Percentiles use mergeable aggregates: the exact one keeps a
value -> count map per group, the approximate one a quantile sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxframe.operators.current import CURRENT_ROWS_CTE
from wxframe.operators.topk import top_k


def hottest_days_top_k(current: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` hottest current rows of each city by ``temp_max``; ties go to
    the earlier date, then the smaller location_id."""
    rows = current.where(F.col("temp_max").isNotNull()).select(
        "city", "location_id", "date", "temp_max")
    ranked = top_k(rows, ["city"],
                   [F.col("temp_max").desc(), F.col("date").asc(), F.col("location_id").asc()], k)
    return ranked.select("city", F.col("rank").cast("int"), "location_id", "date", "temp_max")


def wettest_locations_top_k(current: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` locations with the largest yearly precipitation total per
    calendar year.  Totals rank by their value rounded to six decimals, so
    the order does not depend on summation order."""
    totals = (current.groupBy(F.year("date").alias("year"), "location_id")
              .agg(F.sum("precipitation").alias("total_precipitation"))
              .where(F.col("total_precipitation").isNotNull()))
    ranked = top_k(totals, ["year"],
                   [F.round("total_precipitation", 6).desc(), F.col("location_id").asc()], k)
    return ranked.select(F.col("year").cast("int"), F.col("rank").cast("int"),
                         "location_id", "total_precipitation")


def runs_of_days(days: DataFrame, min_days: int, extra_aggs=()) -> DataFrame:
    """Maximal runs of consecutive calendar dates per location.

    ``days`` holds the qualifying days, one row per location and date.  Within
    a run, ``date - row_number`` is constant, so a run is one group; the
    aggregate reuses the window's partitioning by location."""
    w = Window.partitionBy("location_id").orderBy("date")
    island = F.date_sub("date", F.row_number().over(w))
    return (days.withColumn("island", island)
            .groupBy("location_id", "island")
            .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"),
                 F.count(F.lit(1)).alias("days"), *extra_aggs)
            .where(F.col("days") >= min_days)
            .drop("island"))


def heat_wave_runs(current: DataFrame, threshold: float = 35.0, min_days: int = 3) -> DataFrame:
    hot = current.where(F.col("temp_max") >= threshold).select("location_id", "date", "temp_max")
    return runs_of_days(hot, min_days, [F.max("temp_max").alias("peak_temp")])


def dry_spells(current: DataFrame, min_days: int = 7) -> DataFrame:
    """Runs of days with precipitation exactly 0; NULL is not dry."""
    dry = current.where(F.col("precipitation") == 0).select("location_id", "date")
    return runs_of_days(dry, min_days)


def precipitation_percentiles(current: DataFrame) -> DataFrame:
    """Exact nearest-rank p50 and p90 of daily precipitation per city.

    ``percentile_disc`` returns the value at position ``ceil(p * n)``; its
    buffer is a map from distinct value to count, merged across tasks."""
    return current.groupBy("city").agg(
        F.count("precipitation").alias("n"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY precipitation)").alias("p50"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY precipitation)").alias("p90"),
    )


def approx_precipitation_percentiles(current: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50 and p90 per city from a mergeable quantile sketch;
    the rank error is at most ``n / accuracy``."""
    q = F.percentile_approx("precipitation", [0.5, 0.9], accuracy)
    return (current.groupBy("city")
            .agg(F.count("precipitation").alias("n"), q.alias("q"))
            .select("city", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def approx_heavy_cities(observations: DataFrame, share: float = 0.01) -> DataFrame:
    """Cities holding at least ``share`` of the raw table's rows.

    Counting per city is a partially aggregated hash aggregate whose state is
    one counter per distinct city, so the counts are exact at no extra cost.
    The total is a scalar subquery counting rows, which reads no column
    values (Parquet footers hold the row counts)."""
    counts = observations.groupBy("city").agg(F.count(F.lit(1)).alias("row_count"))
    total = observations.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("row_count") >= F.lit(share) * total)


def approx_distinct_locations_per_day(observations: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct locations per observation day."""
    return (observations.groupBy("date")
            .agg(F.approx_count_distinct("location_id", rsd).cast("long").alias("locations")))


# DuckDB statements of what the queries above return.
HOTTEST_DAYS_TOP_K_SQL = CURRENT_ROWS_CTE + """
SELECT city, CAST(rank AS INTEGER) AS rank, location_id, date, temp_max FROM (
  SELECT city, location_id, date, temp_max,
         row_number() OVER (PARTITION BY city ORDER BY temp_max DESC, date, location_id) AS rank
  FROM current_rows WHERE temp_max IS NOT NULL)
WHERE rank <= 10
"""

WETTEST_LOCATIONS_TOP_K_SQL = CURRENT_ROWS_CTE + """,
totals AS (
  SELECT CAST(year(date) AS INTEGER) AS year, location_id, sum(precipitation) AS total_precipitation
  FROM current_rows GROUP BY 1, 2 HAVING sum(precipitation) IS NOT NULL)
SELECT year, CAST(rank AS INTEGER) AS rank, location_id, total_precipitation FROM (
  SELECT *, row_number() OVER (PARTITION BY year
                               ORDER BY round(total_precipitation, 6) DESC, location_id) AS rank
  FROM totals)
WHERE rank <= 100
"""

HEAT_WAVE_RUNS_SQL = CURRENT_ROWS_CTE + """,
hot AS (
  SELECT location_id, date, temp_max,
         date - CAST(row_number() OVER (PARTITION BY location_id ORDER BY date) AS INTEGER) AS grp
  FROM current_rows WHERE temp_max >= 35.0)
SELECT location_id, min(date) AS start_date, max(date) AS end_date, count(*) AS days,
       max(temp_max) AS peak_temp
FROM hot GROUP BY location_id, grp HAVING count(*) >= 3
"""

DRY_SPELLS_SQL = CURRENT_ROWS_CTE + """,
dry AS (
  SELECT location_id, date,
         date - CAST(row_number() OVER (PARTITION BY location_id ORDER BY date) AS INTEGER) AS grp
  FROM current_rows WHERE precipitation = 0)
SELECT location_id, min(date) AS start_date, max(date) AS end_date, count(*) AS days
FROM dry GROUP BY location_id, grp HAVING count(*) >= 7
"""

PRECIPITATION_PERCENTILES_SQL = CURRENT_ROWS_CTE + """,
ranked AS (
  SELECT city, precipitation,
         row_number() OVER (PARTITION BY city ORDER BY precipitation) AS pos,
         count(*) OVER (PARTITION BY city) AS n
  FROM current_rows WHERE precipitation IS NOT NULL),
cities AS (SELECT DISTINCT city FROM current_rows)
SELECT c.city, coalesce(max(r.n), 0) AS n,
       max(CASE WHEN r.pos = CAST(ceil(0.5 * r.n) AS BIGINT) THEN r.precipitation END) AS p50,
       max(CASE WHEN r.pos = CAST(ceil(0.9 * r.n) AS BIGINT) THEN r.precipitation END) AS p90
FROM cities c LEFT JOIN ranked r ON c.city IS NOT DISTINCT FROM r.city
GROUP BY c.city
"""

APPROX_DISTINCT_LOCATIONS_PER_DAY_EXACT_SQL = """
SELECT date, count(DISTINCT location_id) AS locations FROM observations GROUP BY date
"""

APPROX_HEAVY_CITIES_EXACT_SQL = """
SELECT city, count(*) AS row_count FROM observations GROUP BY city
HAVING count(*) >= 0.01 * (SELECT count(*) FROM observations)
"""
