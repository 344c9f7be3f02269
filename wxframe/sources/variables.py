"""Decodes any daily variable that the archive returns, without a list of their names.

Bodies are read as variants, so a new variable in a reply becomes new rows of the long table
and needs no new column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxframe.sources.payloads import all_iso_dates

KEY = ("location_id", "date", "variable")


def _number(value: Column) -> Column:
    return F.when(F.schema_of_variant(value).rlike("^(BIGINT|DOUBLE|DECIMAL)"), F.try_variant_get(value, "$", "double"))


def _text(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def decode_variables(responses: DataFrame) -> DataFrame:
    """One row per reply: its columns but the body, ``reason`` (NULL if accepted), ``dates`` and ``variables``.

    A variable has name, unit and ``points`` (value or text for each date), which are NULL if it is
    not an array as long as the dates."""
    one, inside = (F.try_parse_json(F.concat(F.lit(a), "body", F.lit(b))) for a, b in (("[", "]"), ('{"body":', "}")))
    alone = inside.isNotNull() & F.try_variant_get(one, "$[1]", "variant").isNull()      # nothing follows the object
    read = responses.select(
        *[c for c in responses.columns if c != "body"], F.coalesce(alone, F.lit(False)).alias("alone"),
        *[F.try_variant_get(one, f"$[0]{path}", "map<string,variant>").alias(name)
          for name, path in (("whole", ""), ("daily", ".daily"), ("units", ".daily_units"))],
        F.try_variant_get(one, "$[0].daily.time", "array<string>").alias("time"))
    reason = (F.when(~F.col("http_status").eqNullSafe(200), "http_status").when(~F.col("alone") | F.isnull("whole"), "not_json")
              .when(F.isnull("daily"), "no_daily").when(F.isnull("time"), "no_time").when(~all_iso_dates(F.col("time")), "bad_date"))

    def variable(entry: Column) -> Column:
        values = F.try_variant_get(entry["value"], "$", "array<variant>")
        points = F.transform(values, lambda v: F.struct(_number(v).alias("value"), _text(v).alias("text")))
        return F.struct(entry["key"].alias("name"), _text(F.try_element_at("units", entry["key"])).alias("unit"),
                        F.when(F.size(values) == F.size("time"), points).alias("points"))

    members = F.filter(F.map_entries("daily"), lambda e: e["key"] != "time")
    return read.withColumn("reason", reason).select(
        *[c for c in responses.columns if c != "body"], "reason", F.when(F.isnull("reason"), F.col("time").try_cast("array<date>")).alias("dates"),
        F.when(F.isnull("reason"), F.transform(members, variable)).alias("variables"))


def rejected_parts(decoded: DataFrame) -> DataFrame:
    """Rejected replies and skipped variables (``variable`` is NULL for a whole reply) with the reason."""
    replies = decoded.where("reason is not null").select("response_id", F.lit(None).cast("string").alias("variable"), "reason")
    skipped = decoded.select("response_id", F.explode("variables").alias("v")).where("v.points is null")
    return replies.union(skipped.select("response_id", "v.name", F.lit("not_as_long_as_time")))


def long_table(decoded: DataFrame, daily_variables: DataFrame) -> DataFrame:
    """One row per location, date and variable, from the newest reply that has it.

    ``value`` holds numbers and ``text`` strings.  ``known`` says whether ``daily_variables`` lists the name."""
    parts = decoded.select("location_id", "requested_at", "response_id", "dates", F.explode("variables").alias("v")).where("v.points is not null")
    points = parts.select("location_id", "requested_at", "response_id", F.col("v.name").alias("variable"), F.col("v.unit").alias("unit"),
                          F.posexplode(F.arrays_zip("dates", "v.points")).alias("at", "p"))
    newest = F.max(F.struct("requested_at", "response_id", "at", F.col("p.points.value").alias("value"), F.col("p.points.text").alias("text"),
                            "unit")).alias("n")
    rows = points.groupBy("location_id", F.col("p.dates").alias("date"), "variable").agg(newest)
    names = daily_variables.select(F.col("api_name").alias("variable"), F.lit(True).alias("listed")).distinct()
    return rows.join(names, "variable", "left").select(
        *KEY, "n.value", "n.text", "n.unit", F.coalesce("listed", F.lit(False)).alias("known"), "n.response_id")
