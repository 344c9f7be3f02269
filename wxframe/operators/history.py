"""Type-2 history of the raw observation table.

Each distinct ``loaded_at`` is one snapshot run; its batch is that time's rows
merged per ``(location_id, date)``.  A run opens a version for a key without
one, and closes and reopens when ``temp_mean`` or ``precipitation`` differs
from the open version (NULL against a value counts as a difference); a change
in any other column is ignored, and keys missing from a batch stay open.

Because an unchanged batch leaves the open version as it was, comparing each
batch row with the key's *previous batch row* decides the same thing as
comparing with the open version.  So the whole replay is two window passes per
key over its load times, sharing one shuffle on the key, instead of one job per
load time.  Incremental application (:func:`apply_loads`) runs the same logic
over the open version followed by the new batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxframe.functions.columns import null_safe_differs
from wxframe.operators.current import KEY, clean_measures

# The columns whose change opens a new version.
CHECK_COLS = ("temp_mean", "precipitation")
VALUE_COLS = ("city", "temp_max", "temp_mean", "precipitation")
HISTORY_COLS = ("location_id", "city", "date", "temp_max", "temp_mean", "precipitation",
                "valid_from", "valid_to")


def load_batches(observations: DataFrame) -> DataFrame:
    """One merged row per key and load time: ``key, values, stamp``."""
    clean = clean_measures(observations)
    return (clean.groupBy(*KEY, "loaded_at")
            .agg(*[F.max(c).alias(c) for c in VALUE_COLS])
            .withColumnRenamed("loaded_at", "stamp"))


def _versions(seq: DataFrame) -> DataFrame:
    """From per-key rows ordered by ``stamp`` (with ``is_open`` marking an
    existing open version), keep the rows that open a version and give each
    the stamp of the next one as ``valid_to``."""
    w = Window.partitionBy(*KEY).orderBy("stamp")
    changed = F.lit(False)
    for c in CHECK_COLS:
        changed = changed | null_safe_differs(F.col(c), F.lag(c).over(w))
    opens = F.col("is_open") | F.lag("stamp").over(w).isNull() | changed
    flagged = seq.withColumn("opens", opens).where(F.col("opens"))
    return flagged.select(
        *KEY, *VALUE_COLS,
        F.col("stamp").alias("valid_from"),
        F.lead("stamp").over(w).alias("valid_to"),
    ).select(*HISTORY_COLS)


def snapshot_history(observations: DataFrame) -> DataFrame:
    """The history after replaying every load of the table in time order."""
    return _versions(load_batches(observations).withColumn("is_open", F.lit(False)))


def apply_loads(history: DataFrame, batches: DataFrame) -> DataFrame:
    """Apply merged load batches (from :func:`load_batches`) to a history.

    Batches at or before a key's open version are already applied and are
    ignored, so applying a load time again changes nothing.  Closed versions
    pass through untouched."""
    closed = history.where(F.col("valid_to").isNotNull()).select(*HISTORY_COLS)
    open_rows = (history.where(F.col("valid_to").isNull())
                 .select(*KEY, *VALUE_COLS, F.col("valid_from").alias("stamp"),
                         F.lit(True).alias("is_open")))
    seq = open_rows.unionByName(batches.withColumn("is_open", F.lit(False)))
    open_from = F.max(F.when(F.col("is_open"), F.col("stamp"))).over(Window.partitionBy(*KEY))
    seq = (seq.withColumn("open_from", open_from)
           .where(F.col("is_open") | F.col("open_from").isNull()
                  | (F.col("stamp") > F.col("open_from")))
           .drop("open_from"))
    return closed.unionByName(_versions(seq))


def in_table_at(t, num_days: int = 90):
    """Whether the raw table holds a row after a full refresh of a trailing
    ``num_days`` window at time ``t``: loaded by then, for a day in the window."""
    ts = F.lit(t).cast("timestamp_ntz")
    day = F.to_date(ts)
    return (F.col("loaded_at") <= ts) & F.col("date").between(F.date_sub(day, num_days), day)


def detect_changes(observations: DataFrame, t1, t2, num_days: int = 90) -> DataFrame:
    """Label each key of the table at ``t1`` or ``t2`` new, absent, changed
    or unchanged by the checked columns.

    One scan and one aggregate: each checked column keeps its value from the
    latest load that either time had seen."""
    seen = {"a": in_table_at(t1, num_days), "b": in_table_at(t2, num_days)}
    rows = clean_measures(observations.where(seen["a"] | seen["b"]))
    latest = [F.max(F.when(at, F.struct("loaded_at", c)))[c].alias(f"{x}_{c}")
              for x, at in seen.items() for c in CHECK_COLS]
    keys = rows.groupBy(*KEY).agg(*latest, *[F.bool_or(at).alias(f"in_{x}") for x, at in seen.items()])
    differs = F.lit(False)
    for c in CHECK_COLS:
        differs = differs | null_safe_differs(F.col(f"a_{c}"), F.col(f"b_{c}"))
    change = (F.when(~F.col("in_a"), F.lit("new"))
              .when(~F.col("in_b"), F.lit("absent"))
              .when(differs, F.lit("changed"))
              .otherwise(F.lit("unchanged")))
    return keys.select(*KEY, change.alias("change"))


def history_as_of(history: DataFrame, t) -> DataFrame:
    """Each key's version in force at time ``t``."""
    ts = F.lit(t).cast("timestamp_ntz")
    live = (F.col("valid_from") <= ts) & (F.col("valid_to").isNull() | (F.col("valid_to") > ts))
    return history.where(live).select(
        "location_id", "city", "date", "temp_max", "temp_mean", "precipitation", "valid_from")


def history_as_of_loads(observations: DataFrame, t) -> DataFrame:
    """:func:`history_as_of` computed from the raw table: the version live at
    ``t`` is the open version after replaying only the loads up to ``t``, so
    the time filter goes into the Parquet scan instead of following a full
    replay."""
    ts = F.lit(t).cast("timestamp_ntz")
    hist = snapshot_history(observations.where(F.col("loaded_at") <= ts))
    return history_as_of(hist.where(F.col("valid_to").isNull()), t)


def history_change_counts(history: DataFrame) -> DataFrame:
    return history.groupBy("location_id").agg(
        F.count_distinct("date").alias("keys"),
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.col("valid_to").isNotNull()).alias("closed_versions"),
        F.count_if(F.col("valid_to").isNull()).alias("open_versions"),
    )


# DuckDB statements of what the queries above return.
_BATCHES_CTE = """
WITH batches AS (
  SELECT location_id, date, loaded_at AS stamp, max(city) AS city,
         max(CASE WHEN isnan(temp_max) THEN NULL ELSE temp_max END) AS temp_max,
         max(CASE WHEN isnan(temp_mean) THEN NULL ELSE temp_mean END) AS temp_mean,
         max(CASE WHEN isnan(precipitation) THEN NULL ELSE precipitation END) AS precipitation
  FROM observations GROUP BY location_id, date, loaded_at),
flagged AS (
  SELECT *,
         lag(stamp) OVER w IS NULL
         OR temp_mean IS DISTINCT FROM lag(temp_mean) OVER w
         OR precipitation IS DISTINCT FROM lag(precipitation) OVER w AS opens
  FROM batches WINDOW w AS (PARTITION BY location_id, date ORDER BY stamp)),
history AS (
  SELECT location_id, city, date, temp_max, temp_mean, precipitation, stamp AS valid_from,
         lead(stamp) OVER (PARTITION BY location_id, date ORDER BY stamp) AS valid_to
  FROM flagged WHERE opens)
"""

SNAPSHOT_HISTORY_SQL = _BATCHES_CTE + "SELECT * FROM history"

# Formatted with ``t``, a timestamp literal.
HISTORY_AS_OF_SQL_TEMPLATE = _BATCHES_CTE + """
SELECT location_id, city, date, temp_max, temp_mean, precipitation, valid_from FROM history
WHERE valid_from <= TIMESTAMP '{t}' AND (valid_to IS NULL OR valid_to > TIMESTAMP '{t}')
"""

HISTORY_CHANGE_COUNTS_SQL = _BATCHES_CTE + """
SELECT location_id, count(DISTINCT date) AS keys, count(*) AS versions,
       count(valid_to) AS closed_versions, count(*) - count(valid_to) AS open_versions
FROM history GROUP BY location_id
"""

# Formatted with ``t1``, ``t2`` (timestamp literals) and ``num_days``.
DETECT_CHANGES_SQL_TEMPLATE = """
WITH clean AS (
  SELECT location_id, date,
         CASE WHEN isnan(temp_mean) THEN NULL ELSE temp_mean END AS temp_mean,
         CASE WHEN isnan(precipitation) THEN NULL ELSE precipitation END AS precipitation,
         loaded_at FROM observations),
at1 AS (
  SELECT * FROM clean WHERE loaded_at <= TIMESTAMP '{t1}'
   AND date BETWEEN CAST(TIMESTAMP '{t1}' AS DATE) - {num_days} AND CAST(TIMESTAMP '{t1}' AS DATE)),
at2 AS (
  SELECT * FROM clean WHERE loaded_at <= TIMESTAMP '{t2}'
   AND date BETWEEN CAST(TIMESTAMP '{t2}' AS DATE) - {num_days} AND CAST(TIMESTAMP '{t2}' AS DATE)),
a AS (
  SELECT x.location_id, x.date, max(x.temp_mean) AS temp_mean, max(x.precipitation) AS precipitation
  FROM at1 x JOIN (SELECT location_id, date, max(loaded_at) AS m FROM at1 GROUP BY 1, 2) l
    ON x.location_id = l.location_id AND x.date = l.date AND x.loaded_at = l.m
  GROUP BY 1, 2),
b AS (
  SELECT x.location_id, x.date, max(x.temp_mean) AS temp_mean, max(x.precipitation) AS precipitation
  FROM at2 x JOIN (SELECT location_id, date, max(loaded_at) AS m FROM at2 GROUP BY 1, 2) l
    ON x.location_id = l.location_id AND x.date = l.date AND x.loaded_at = l.m
  GROUP BY 1, 2)
SELECT coalesce(a.location_id, b.location_id) AS location_id, coalesce(a.date, b.date) AS date,
       CASE WHEN a.location_id IS NULL THEN 'new' WHEN b.location_id IS NULL THEN 'absent'
            WHEN a.temp_mean IS DISTINCT FROM b.temp_mean
              OR a.precipitation IS DISTINCT FROM b.precipitation THEN 'changed'
            ELSE 'unchanged' END AS change
FROM a FULL OUTER JOIN b ON a.location_id = b.location_id AND a.date = b.date
"""
