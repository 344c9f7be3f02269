"""Declared schemas of the input tables and the stored outputs."""

from __future__ import annotations

from pyspark.sql import types as T

_L, _S, _D, _DT = T.LongType(), T.StringType(), T.DoubleType(), T.DateType()
_TS, _I, _B = T.TimestampNTZType(), T.IntegerType(), T.BooleanType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LOCATIONS = struct(("location_id", _L), ("city", _S), ("latitude", _D), ("longitude", _D),
                   ("elevation", _D), ("timezone", _S), ("added_at", _TS))

API_RESPONSES = struct(("response_id", _L), ("location_id", _L), ("requested_at", _TS),
                       ("start_date", _S), ("end_date", _S), ("http_status", _I), ("body", _S))

STAGING_LINES = struct(("file_name", _S), ("line_no", _L), ("line", _S))

OBSERVATIONS = struct(("location_id", _L), ("city", _S), ("date", _DT), ("temp_max", _D),
                      ("temp_min", _D), ("temp_mean", _D), ("precipitation", _D),
                      ("loaded_at", _TS))

MODEL_FORECASTS = struct(("run_id", _L), ("location_id", _L), ("target", _S), ("ts", _TS),
                         ("forecast", _D), ("lower_bound", _D), ("upper_bound", _D),
                         ("created_at", _TS))

DAILY_VARIABLES = struct(("variable_id", _L), ("api_name", _S), ("column_name", _S),
                         ("unit", _S), ("description", _S), ("requested_by_default", _B))

ARCHIVE_REQUESTS = struct(("request_id", _L), ("location_id", _L), ("latitude", _D), ("longitude", _D),
                          ("start_date", _S), ("end_date", _S), ("daily", _S), ("timezone", _S),
                          ("queued_at", _TS))

ARCHIVE_REPLIES = struct(("request_id", _L), ("attempt", _I), ("http_status", _I), ("body", _S))

VARIABLE_RESPONSES = struct(("response_id", _L), ("location_id", _L), ("requested_at", _TS), ("http_status", _I),
                            ("body", _S))

INPUTS = {
    "locations": LOCATIONS,
    "api_responses": API_RESPONSES,
    "staging_lines": STAGING_LINES,
    "observations": OBSERVATIONS,
    "model_forecasts": MODEL_FORECASTS,
    "daily_variables": DAILY_VARIABLES,
    "archive_requests": ARCHIVE_REQUESTS,
    "archive_replies": ARCHIVE_REPLIES,
    "variable_responses": VARIABLE_RESPONSES,
}

# The stored outcome of each archive request.
ARCHIVE_REPLY_LOG = struct(("request_id", _L), ("location_id", _L), ("attempts", _I), ("http_status", _I),
                           ("body", _S))

# Requests for what earlier replies lacked, with the request each one follows.
FOLLOW_UPS = struct(*[(f.name, f.dataType) for f in ARCHIVE_REQUESTS.fields], ("follows", _L))

# What came of each archive request.
REQUEST_OUTCOMES = struct(("request_id", _L), ("location_id", _L), ("status", _S), ("wanted", _L), ("delivered", _L),
                          ("first_missing", _DT), ("last_missing", _DT))

# Observations with the archive request each row came from.
REQUESTED_LOG = struct(*[(f.name, f.dataType) for f in OBSERVATIONS.fields], ("request_id", _L))

# The raw table the daily load replaces: one row per location and day.
RAW_TABLE = struct(("location_id", _L), ("city", _S), ("date", _DT), ("temp_max", _D),
                   ("temp_min", _D), ("temp_mean", _D), ("precipitation", _D),
                   ("response_id", _L))

# The raw table with the request time of the reply each row came from, as the
# incremental and streaming loads keep it to let a later reply win.
RAW_TABLE_STAMPED = struct(*[(f.name, f.dataType) for f in RAW_TABLE.fields],
                           ("requested_at", _TS))

# The log that keeps every load: observations with the reply each row came from.
RAW_LOG = struct(*[(f.name, f.dataType) for f in OBSERVATIONS.fields], ("response_id", _L))

# The raw table the standalone CSV loader replaces, in the table's column order.
CSV_RAW_TABLE = struct(("city", _S), ("date", _DT), ("temp_max", _D), ("temp_mean", _D),
                       ("precipitation", _D))

CURRENT = struct(("location_id", _L), ("city", _S), ("date", _DT), ("temp_max", _D),
                 ("temp_min", _D), ("temp_mean", _D), ("precipitation", _D), ("loaded_at", _TS))

HISTORY = struct(("location_id", _L), ("city", _S), ("date", _DT), ("temp_max", _D),
                 ("temp_mean", _D), ("precipitation", _D), ("valid_from", _TS),
                 ("valid_to", _TS))

MODELS = struct(("location_id", _L), ("target", _S), ("n", _L), ("slope", _D),
                ("t_mean", _D), ("y_mean", _D), ("sxx", _D), ("sxy", _D), ("syy", _D),
                ("last_ds", _DT), ("status", _S))

FORECASTS = struct(("location_id", _L), ("target", _S), ("ts", _TS), ("forecast", _D),
                   ("lower_bound", _D), ("upper_bound", _D))

REJECTS = struct(("response_id", _L), ("location_id", _L), ("http_status", _I), ("reason", _S))

STAGING_REJECTS = struct(("file_name", _S), ("line_no", _L), ("line", _S), ("reason", _S))

CHECKS = struct(("check", _S), ("failures", _L), ("passed", _B))

# A staging CSV file's columns, in file order.
STAGING_CSV = struct(("date", _DT), ("temp_max", _D), ("temp_mean", _D), ("precipitation", _D),
                     ("city", _S))
