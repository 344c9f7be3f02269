"""The per-city summary as sums that changes can be added to and taken from.

A load changes few current rows.  Taking their old values out of the old city's sums and adding
the new ones to the new city's keeps the summary right without reading the other rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxframe.operators.current import KEY

# What the summary averages or sums, by the name of its count and total.
FIGURES = ("high", "low", "middle", "rain")
SUMS = "city string, total_records long, " + ", ".join(f"{f}_count long, {f}_total double" for f in FIGURES)


def _figure(name: str):
    return {"high": F.col("temp_max"), "low": F.col("temp_min"), "middle": (F.col("temp_max") + F.col("temp_min")) / 2,
            "rain": F.col("precipitation")}[name]


def summary_changes(current: DataFrame, loaded: DataFrame) -> DataFrame:
    """What new loads change in each city's sums.

    ``current`` has the current rows before them, ``loaded`` one merged row per key of the new loads.
    Loads that ``current`` already holds change nothing.  One join finds the rows that they replace."""
    values = ("city", "temp_max", "temp_min", "precipitation")
    old = current.select(*KEY, F.struct("loaded_at", F.lit(-1).alias("sign"), *values).alias("old"))
    won = loaded.join(old, list(KEY), "left").where("old is null or loaded_at > old.loaded_at")
    new = F.struct("loaded_at", F.lit(1).alias("sign"), *values)
    both = won.select(F.explode(F.filter(F.array(new, "old"), lambda row: row.isNotNull())).alias("row")).select("row.*")
    return both.groupBy("city").agg(F.sum("sign").alias("total_records"), *[c for f in FIGURES for c in (
        F.coalesce(F.sum(F.when(_figure(f).isNotNull(), F.col("sign"))), F.lit(0)).alias(f"{f}_count"),
        F.coalesce(F.sum(_figure(f) * F.col("sign")), F.lit(0.0)).alias(f"{f}_total"))])


def add_changes(sums: DataFrame, changes: DataFrame) -> DataFrame:
    """The sums after the changes; a city without current rows disappears."""
    columns = [c for c in sums.columns if c != "city"]
    return sums.unionByName(changes.select(*sums.columns)).groupBy("city").agg(*[F.sum(c).alias(c) for c in columns]).where(
        "total_records > 0")


def summary_of(sums: DataFrame) -> DataFrame:
    """The summary in the form of :func:`wxframe.operators.analytics.weather_summary`."""
    def mean(name: str):
        return F.when(F.col(f"{name}_count") > 0, F.col(f"{name}_total") / F.col(f"{name}_count"))

    return sums.select("city", "total_records", mean("high").alias("avg_max_temp"), mean("low").alias("avg_min_temp"),
                       mean("middle").alias("avg_mean_temp"),
                       F.when(F.col("rain_count") > 0, F.col("rain_total")).alias("total_precipitation"))
