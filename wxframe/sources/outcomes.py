"""Holds each stored reply against what its request asked for.

A request wants one number for each day of its range and each variable it names.  Work grows
with the replies: the days of a range are counted, never listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxframe.functions.columns import format_iso, iso_date
from wxframe.sources.payloads import OPTIONAL_ARRAYS, REQUIRED_ARRAYS
from wxframe.sources.variables import decode_variables

MEASURE_OF = {name: column for name, column in (REQUIRED_ARRAYS | OPTIONAL_ARRAYS).items() if name != "time"}


def decode_replies(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """One row per request with a stored reply: the request, what it wants and its decoded reply.

    ``first`` and ``last`` bound the wanted days and are NULL for an invalid or reversed range;
    ``names`` are the distinct variables."""
    first, last = iso_date(F.col("start_date")), iso_date(F.col("end_date"))
    asked = requests.dropDuplicates(["request_id"]).select(
        *requests.columns, F.when(first <= last, first).alias("first"), F.when(first <= last, last).alias("last"),
        F.array_distinct(F.filter(F.split(F.coalesce("daily", F.lit("")), ","), lambda n: n != "")).alias("names"))
    # a reply's daily object takes the name of the request's list of variables while it is decoded
    return decode_variables(asked.withColumnRenamed("daily", "asked").join(
        replies.select("request_id", "http_status", "body"), "request_id"))


def delivered_values(decoded: DataFrame) -> DataFrame:
    """request_id, date, name and value of every wanted number; the later position wins for a repeated date."""
    parts = decoded.select("request_id", "first", "last", "names", "dates", F.explode("variables").alias("v")).where(
        "v.points is not null and array_contains(names, v.name)")
    points = parts.select("request_id", "first", "last", "v.name", F.posexplode(F.arrays_zip("dates", "v.points")).alias("at", "p"))
    wanted = points.where("p.points.value is not null and p.dates between first and last")
    return wanted.groupBy("request_id", F.col("p.dates").alias("date"), "name").agg(
        F.max(F.struct("at", F.col("p.points.value").alias("value")))["value"].alias("value"))


def request_outcomes(decoded: DataFrame, values: DataFrame) -> DataFrame:
    """Status, counts, first and last incomplete day and the incomplete variables of each request.

    Complete days are numbered in order: those that follow the range's first day without a gap
    give the first missing day, and the same from the end gives the last."""
    asked = decoded.select("request_id", "first", "last", F.size("names").alias("n_names"))
    days = values.groupBy("request_id", "date").agg(F.count("*").alias("n")).join(asked, "request_id")
    order = Window.partitionBy("request_id").orderBy("date")
    whole = days.where("n = n_names").select(
        "*", F.row_number().over(order).alias("nth"), F.count("*").over(Window.partitionBy("request_id")).alias("of"))
    runs = whole.groupBy("request_id").agg(
        F.count_if(F.date_diff("date", "first") == F.col("nth") - 1).cast("int").alias("head"),
        F.count_if(F.date_diff("last", "date") == F.col("of") - F.col("nth")).cast("int").alias("tail"))
    names = values.groupBy("request_id", "name").agg(F.count("*").alias("n")).groupBy("request_id").agg(
        F.sum("n").alias("delivered"), F.collect_list(F.struct("name", "n")).alias("by_name"))
    length = F.coalesce(F.date_diff("last", "first") + 1, F.lit(0)).cast("long")
    found = decoded.join(runs, "request_id", "left").join(names, "request_id", "left").select(
        "*", (length * F.size("names")).alias("wanted"), F.coalesce("delivered", F.lit(0)).alias("got"), length.alias("length"))
    lacks = F.col("got") < F.col("wanted")
    complete = F.transform(F.filter("by_name", lambda b: b["n"] == F.col("length")), lambda b: b["name"])
    return found.select(
        "request_id", "location_id",
        F.when(F.col("reason").isNotNull(), "failed").when(lacks, "partial").otherwise("complete").alias("status"),
        "wanted", F.col("got").alias("delivered"),
        F.when(lacks, F.date_add("first", F.coalesce("head", F.lit(0)))).alias("first_missing"),
        F.when(lacks, F.date_sub("last", F.coalesce("tail", F.lit(0)))).alias("last_missing"),
        F.when(lacks, F.array_except("names", F.coalesce(complete, F.array().cast("array<string>")))).alias("missing_names"))


def follow_up_requests(requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """A new request for what each partial reply lacks: its incomplete variables from the first to the last missing day.

    The new id follows from the request and what it lacks, so queueing again gives the same one."""
    lacking = outcomes.where("status = 'partial'").select("request_id", "first_missing", "last_missing", "missing_names")
    new_id = F.xxhash64("request_id", "first_missing", "last_missing", "missing_names").bitwiseAND(F.lit((1 << 63) - 1))
    return requests.dropDuplicates(["request_id"]).join(lacking, "request_id").select(
        new_id.alias("request_id"), "location_id", "latitude", "longitude", format_iso(F.col("first_missing")).alias("start_date"),
        format_iso(F.col("last_missing")).alias("end_date"), F.array_join("missing_names", ",").alias("daily"), "timezone",
        F.localtimestamp().alias("queued_at"), F.col("request_id").alias("follows"))


def observation_rows(decoded: DataFrame, values: DataFrame, locations: DataFrame) -> DataFrame:
    """The delivered values of the observation table's measures, one row per request and day."""
    cities = locations.groupBy("location_id").agg(F.max("city").alias("city"))
    measures = [F.max(F.when(F.col("name") == name, F.col("value"))).alias(column) for name, column in MEASURE_OF.items()]
    return values.where(F.col("name").isin(*MEASURE_OF)).groupBy("request_id", "date").agg(*measures).join(
        decoded.select("request_id", "location_id"), "request_id").join(cities, "location_id", "left").withColumn(
        "loaded_at", F.localtimestamp())
