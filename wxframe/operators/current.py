"""Reduce the raw observation load log to current rows.

The raw table is a log: a location and day can be loaded many times (late
revisions), and a load that ran twice repeats its rows.  The current row of a
``(location_id, date)`` key merges the rows of its latest ``loaded_at``, each
column taking its largest non-null value; NaN counts as NULL.

Plan: one aggregate per key of ``max(struct(loaded_at, column))`` for every
column.  Structs compare field by field and a NULL field sorts first, so the
maximum is the latest load's largest non-null value, or NULL when that load
has none.  The aggregate merges partially on the map side, so copies of a key
collapse inside each task before the single shuffle, even when one key's
copies hold a large share of the table.  (A string or struct buffer rules out
the hash aggregate, so Spark runs a sort-based aggregate, which also spills
gracefully; a two-level ``max_by`` plan measured slower with two shuffles.)
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxframe.functions.columns import MEASURES, nan_to_null
from wxframe.operators.topk import top_k

KEY = ("location_id", "date")


def merge_latest(df: DataFrame, key=KEY, stamp: str = "loaded_at",
                 values=("city",) + MEASURES, extra=()) -> DataFrame:
    """Per ``key``, merge the rows with the latest ``stamp`` by each value's
    largest non-null value.  Returns ``key + values + stamp``, then the named
    aggregates in ``extra`` over all rows of the key."""
    key, values = list(key), list(values)
    latest = [F.max(F.struct(F.col(stamp).alias("s"), F.col(v).alias("v"))).alias(v)
              for v in values]
    merged = df.groupBy(*key).agg(*latest, F.max(stamp).alias(stamp), *extra)
    return merged.select(*key, *[F.col(f"{v}.v").alias(v) for v in values],
                         *merged.columns[len(key) + len(values):])


def clean_measures(observations: DataFrame) -> DataFrame:
    """NaN measures become NULL; other values, sentinels included, are kept."""
    return observations.select(
        "location_id", "city", "date",
        *[nan_to_null(m).alias(m) for m in MEASURES], "loaded_at")


def current_observations(observations: DataFrame) -> DataFrame:
    """One current row per ``(location_id, date)``, with ``loaded_at`` the
    latest load time of the key."""
    cur = merge_latest(clean_measures(observations))
    return cur.select("location_id", "city", "date", *MEASURES, "loaded_at")


def upsert_latest(existing: DataFrame, incoming: DataFrame, key=KEY,
                  order=("loaded_at",), bucket: Column | None = None) -> DataFrame:
    """Merge ``incoming`` rows into ``existing`` by ``key``: per key the row
    with the largest ``order`` values wins whole, and on a tie the incoming
    row wins.  Merging the same rows again gives the same table.

    The pick is ``row_number() = 1``, which Spark limits on the map side of
    the shuffle, so a key with many candidate rows costs one row per task.

    ``bucket``, made from the first key column, puts the rows in ranges of their
    bucket in the same shuffle, so they can be written to buckets without another."""
    cols, key = existing.columns, list(key)
    both = (existing.withColumn("_incoming", F.lit(0))
            .unionByName(incoming.select(*cols).withColumn("_incoming", F.lit(1))))
    if bucket is not None:
        both = both.withColumn("_bucket", bucket).repartitionByRange("_bucket", key[0])
        key = ["_bucket", *key]
    ranked = top_k(both, key,
                   [F.col(c).desc() for c in order] + [F.col("_incoming").desc()], 1, "_rank")
    return ranked.select(*cols)


# DuckDB statement of the current rows, as a CTE prefix for other statements
# over a view named ``observations``: NaN is NULL, the rows of a key's latest
# load are merged by each column's maximum.
CURRENT_ROWS_CTE = """
WITH clean AS (
  SELECT location_id, city, date,
         CASE WHEN isnan(temp_max) THEN NULL ELSE temp_max END AS temp_max,
         CASE WHEN isnan(temp_min) THEN NULL ELSE temp_min END AS temp_min,
         CASE WHEN isnan(temp_mean) THEN NULL ELSE temp_mean END AS temp_mean,
         CASE WHEN isnan(precipitation) THEN NULL ELSE precipitation END AS precipitation,
         loaded_at
  FROM observations),
latest AS (
  SELECT location_id, date, max(loaded_at) AS loaded_at FROM clean GROUP BY location_id, date),
current_rows AS (
  SELECT c.location_id, max(c.city) AS city, c.date, max(c.temp_max) AS temp_max,
         max(c.temp_min) AS temp_min, max(c.temp_mean) AS temp_mean,
         max(c.precipitation) AS precipitation, c.loaded_at
  FROM clean c JOIN latest l
    ON c.location_id = l.location_id AND c.date = l.date AND c.loaded_at = l.loaded_at
  GROUP BY c.location_id, c.date, c.loaded_at)
"""

CURRENT_OBSERVATIONS_SQL = CURRENT_ROWS_CTE + """
SELECT location_id, city, date, temp_max, temp_min, temp_mean, precipitation, loaded_at
FROM current_rows
"""
