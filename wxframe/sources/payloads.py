"""Decode archive replies into typed daily rows, and say why replies fail.

A good reply is a JSON object whose ``daily`` object holds parallel arrays:
``time`` (ISO dates) and one array per requested variable.  Decoding stays in
Spark's JSON functions, which run in the JVM on every executor:

* one typed ``from_json`` pass serves every body of the expected types;
* the body is read once more inside an array and inside an object, which both
  fail or grow if anything follows the body's own object;
* other bodies are parsed as ``variant``, whose members keep their JSON types;
* ``arrays_zip`` lines the typed arrays up by position and ``posexplode``
  emits a row per position.

A measure that is not a number gives NULL at its position.  Rules are checked
in a fixed order and a reply gets the first one it breaks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxframe.functions.columns import iso_date
from wxframe.operators.topk import top_k

# Archive variable name -> our column name, for the arrays a reply must hold.
REQUIRED_ARRAYS = {
    "time": "date",
    "temperature_2m_max": "temp_max",
    "temperature_2m_mean": "temp_mean",
    "precipitation_sum": "precipitation",
}
# Returned only when the request asked for it.
OPTIONAL_ARRAYS = {"temperature_2m_min": "temp_min"}

_TYPED_BODY = ("daily struct<time: array<string>, "
               + ", ".join(f"{k}: array<double>" for k in list(REQUIRED_ARRAYS)[1:])
               + ", temperature_2m_min: array<double>>, _corrupt_record string")
_MEASURE_ARRAYS = list(REQUIRED_ARRAYS)[1:] + list(OPTIONAL_ARRAYS)
_STRICT = {"columnNameOfCorruptRecord": "_corrupt_record", "allowSingleQuotes": "false",
           "allowNonNumericNumbers": "false"}
# What schema_of_variant calls a JSON number.
_NUMBER = "^(BIGINT|DOUBLE|DECIMAL)"


# One ISO date followed by a comma or the end of the joined text.
_ISO_DATE_ITEM = r"[0-9]{4}-[0-9]{2}-[0-9]{2}(,|$)"


def all_iso_dates(arr):
    """True when every element is a valid ``yyyy-MM-dd`` calendar date.

    Removing every well-formed item from the joined text must leave nothing
    (a NULL element becomes ``x`` and stays); the cast to ``array<date>`` turns impossible dates such as
    2023-04-31 into NULL elements.  Both are plain expressions, so the check
    stays inside generated code, unlike a per-element lambda."""
    fmt_ok = F.regexp_replace(F.array_join(arr, ",", "x"), _ISO_DATE_ITEM, "") == ""
    dates = arr.try_cast("array<date>")
    return fmt_ok & (F.size(F.array_compact(dates)) == F.size(arr))


def _array_rules(present: dict, lengths: dict, time_arr):
    """missing_array, ragged_arrays and bad_date from the arrays' presence
    and lengths; NULL when none is broken."""
    missing = F.lit(False)
    for k in REQUIRED_ARRAYS:
        missing = missing | ~present[k]
    n = lengths["time"]
    ragged = F.lit(False)
    for k in list(REQUIRED_ARRAYS)[1:]:
        ragged = ragged | (lengths[k] != n)
    ragged = ragged | (present["temperature_2m_min"] & (lengths["temperature_2m_min"] != n))
    bad_date = ~all_iso_dates(time_arr)
    return (F.when(missing, F.lit("missing_array"))
            .when(ragged, F.lit("ragged_arrays"))
            .when(bad_date, F.lit("bad_date")))


def parse_responses(api_responses: DataFrame) -> DataFrame:
    """Adds ``reason`` (NULL for an accepted reply) and the typed arrays.

    Fast path: one typed ``from_json`` pass.  A body it parses without a
    corrupt record, and that holds nothing else, is classified from the typed
    arrays alone.  Other bodies take the slow path, which looks at the JSON
    type of each member; ``CASE WHEN`` evaluates that branch for those rows
    only."""
    body = F.col("body")
    in_array = F.concat(F.lit("["), body, F.lit("]"))
    in_object = F.concat(F.lit('{"body":'), body, F.lit("}"))
    df = api_responses.withColumn("_p", F.from_json(body, _TYPED_BODY, _STRICT)).withColumn(
        "_fast", F.col("_p").isNotNull() & F.col("_p._corrupt_record").isNull()
        & F.coalesce(F.json_array_length(in_array) == 1, F.lit(False))
        & F.json_object_keys(in_object).isNotNull())
    fast = F.col("_fast")
    d = F.col("_p.daily")
    keys = (*REQUIRED_ARRAYS, *OPTIONAL_ARRAYS)
    fast_reason = _array_rules({k: d[k].isNotNull() for k in keys},
                               {k: F.size(d[k]) for k in keys}, d["time"])

    # slow path over typed members
    parsed = F.try_parse_json(in_array)
    alone = F.try_parse_json(in_object).isNotNull() & F.try_variant_get(parsed, "$[1]", "variant").isNull()
    is_object = F.try_variant_get(parsed, "$[0]", "map<string,variant>").isNotNull()
    has_daily = F.try_variant_get(parsed, "$[0].daily", "map<string,variant>").isNotNull()
    members = {k: F.try_variant_get(parsed, f"$[0].daily.{k}", "array<variant>") for k in keys}
    slow_time = F.try_variant_get(parsed, "$[0].daily.time", "array<string>")
    slow_reason = (F.when(~F.coalesce(alone & is_object, F.lit(False)), F.lit("not_json"))
                   .when(~has_daily, F.lit("no_daily"))
                   .otherwise(_array_rules({k: m.isNotNull() for k, m in members.items()},
                                           {k: F.size(m) for k, m in members.items()}, slow_time)))

    def number(element):
        return F.when(F.schema_of_variant(element).rlike(_NUMBER),
                      F.try_variant_get(element, "$", "double"))

    reason = (F.when(~F.col("http_status").eqNullSafe(200), F.lit("http_status"))
              .when(fast & d.isNull(), F.lit("no_daily"))
              .when(fast, fast_reason)
              .otherwise(slow_reason))
    typed = {"time": F.when(fast, d["time"]).otherwise(slow_time)}
    for k in _MEASURE_ARRAYS:
        typed[k] = F.when(fast, d[k]).otherwise(F.transform(members[k], number))
    return (df.withColumn("reason", reason)
            .withColumns({f"_a_{k}": v for k, v in typed.items()})
            .drop("_p", "_fast"))


def payload_rejects(api_responses: DataFrame) -> DataFrame:
    """Every reply the daily load rejects, with the first rule it breaks.

    The rows are selected with a generator (an exploded one-element array for
    a rejected reply, nothing otherwise) rather than a filter: a filter on
    ``reason`` would be pushed below the projection that parses each body
    once, and re-parse the body for every use of the parsed value."""
    p = parse_responses(api_responses.select("response_id", "location_id",
                                             "http_status", "body"))
    only_rejected = F.when(F.col("reason").isNotNull(), F.array("reason"))
    return p.select("response_id", "location_id", "http_status",
                    F.explode(only_rejected).alias("reason"))


def decode_daily_payloads(api_responses: DataFrame, keep=("location_id",)) -> DataFrame:
    """One typed row per accepted reply and array position ``pos``.

    ``keep`` names reply columns carried onto every row."""
    p = parse_responses(api_responses)
    # arrays_zip evaluates each array once per reply; an absent optional
    # array becomes NULLs of the same length.  Rejected replies explode an
    # empty input instead of being filtered out (see payload_rejects).
    n = F.size("_a_time")
    t_min = F.coalesce(F.col("_a_temperature_2m_min"),
                       F.array_repeat(F.lit(None).cast("double"), n))
    zipped = F.arrays_zip(F.col("_a_time").alias("t"),
                          F.col("_a_temperature_2m_max").alias("mx"),
                          t_min.alias("mn"),
                          F.col("_a_temperature_2m_mean").alias("me"),
                          F.col("_a_precipitation_sum").alias("pr"))
    accepted = F.when(F.col("reason").isNull(), zipped)
    rows = p.select("response_id", *keep, F.posexplode(accepted).alias("pos", "z"))
    return rows.select("response_id", F.col("pos").cast("int"), *keep,
                       iso_date(F.col("z")["t"]).alias("date"),
                       F.col("z")["mx"].alias("temp_max"), F.col("z")["mn"].alias("temp_min"),
                       F.col("z")["me"].alias("temp_mean"),
                       F.col("z")["pr"].alias("precipitation"))


def latest_daily_rows(api_responses: DataFrame, locations: DataFrame) -> DataFrame:
    """The daily load's rows: per ``(location_id, date)``, the decoded row of
    the latest reply (latest ``requested_at``, then largest ``response_id``),
    with the location's stored city.

    The pick is ``row_number() = 1`` over the key, which Spark limits on the
    map side before the shuffle, so many retries of one key stay cheap."""
    rows = decode_daily_payloads(api_responses, keep=("location_id", "requested_at"))
    best = top_k(rows, ["location_id", "date"],
                 [F.col("requested_at").desc(), F.col("response_id").desc(),
                  F.col("pos").desc()], 1)
    cities = locations.select("location_id", "city")
    return (best.join(cities, "location_id", "left")
            .select("location_id", "city", "date", "temp_max", "temp_min", "temp_mean",
                    "precipitation", "response_id", "requested_at"))
