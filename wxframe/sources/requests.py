"""Archive requests: build them from the location catalogue and fetch them.

:func:`build_fetch_requests` is pure DataFrame work.  :func:`fetch_daily` runs
the HTTP calls inside ``mapInPandas`` on the executors, so the number of
partitions bounds the number of concurrent requests and no reply passes
through the driver.  The transport is a parameter: production passes
:func:`http_transport`, tests pass a function that replays stored replies.
Replies should be stored (see :func:`wxframe.plans.jobs.fetch_and_ingest`) before
they are decoded, so that a retried task does not fetch again.
"""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxframe.functions.columns import format_iso

FETCH_SCHEMA = ("location_id long, requested_at timestamp_ntz, start_date string, "
                "end_date string, http_status int, body string")


def requested_variables(daily_variables: DataFrame) -> DataFrame:
    """One row: the default variables' archive names joined by commas, in
    ``variable_id`` order."""
    pairs = F.sort_array(F.collect_list(F.struct("variable_id", "api_name")))
    return (daily_variables.where(F.col("requested_by_default"))
            .agg(F.array_join(F.transform(pairs, lambda p: p["api_name"]), ",").alias("daily")))


def build_fetch_requests(locations: DataFrame, daily_variables: DataFrame, as_of,
                         num_days: int = 90) -> DataFrame:
    """One request per location with usable coordinates for the trailing
    window ``as_of - num_days .. as_of`` (both ends included)."""
    end = F.lit(as_of).cast("date")
    daily = requested_variables(daily_variables).select("daily").scalar()
    lat, lon = F.col("latitude"), F.col("longitude")
    usable = lat.between(-90, 90) & lon.between(-180, 180)
    return (locations.where(usable)
            .select("location_id", "latitude", "longitude",
                    format_iso(F.date_sub(end, num_days)).alias("start_date"),
                    format_iso(end).alias("end_date"),
                    daily.alias("daily"),
                    F.lit("auto").alias("timezone")))


Transport = Callable[[dict], tuple[int, str]]


def http_transport(url: str, timeout: float = 30.0, retries: int = 3,
                   backoff: float = 2.0) -> Transport:
    """A transport doing HTTP GET on the archive endpoint ``url`` with a
    timeout and bounded retries on connection errors, 429 and 5xx replies."""
    def call(params: dict) -> tuple[int, str]:
        query = urllib.parse.urlencode(params)
        last: tuple[int, str] = (0, "")
        for attempt in range(retries + 1):
            try:
                with urllib.request.urlopen(f"{url}?{query}", timeout=timeout) as r:
                    return r.status, r.read().decode("utf-8", "replace")
            except urllib.error.HTTPError as e:
                last = (e.code, e.read().decode("utf-8", "replace"))
                if e.code != 429 and e.code < 500:
                    return last
            except (urllib.error.URLError, TimeoutError) as e:
                last = (0, json.dumps({"error": True, "reason": str(e)}))
            time.sleep(backoff * (2 ** attempt))
        return last
    return call


def fetch_daily(requests: DataFrame, transport: Transport, partitions: int = 8) -> DataFrame:
    """Fetch every request on the executors; returns one raw reply per
    request, shaped like the ``api_responses`` table without its id."""
    cols = ["location_id", "latitude", "longitude", "start_date", "end_date", "daily", "timezone"]

    def fetch(batches):
        for pdf in batches:
            out = []
            for r in pdf.itertuples(index=False):
                params = {"latitude": r.latitude, "longitude": r.longitude,
                          "start_date": r.start_date, "end_date": r.end_date,
                          "daily": r.daily, "timezone": r.timezone}
                status, body = transport(params)
                out.append({"location_id": r.location_id,
                            "requested_at": datetime.now(timezone.utc).replace(tzinfo=None),
                            "start_date": r.start_date, "end_date": r.end_date,
                            "http_status": int(status), "body": body})
            yield pd.DataFrame(out, columns=["location_id", "requested_at", "start_date",
                                             "end_date", "http_status", "body"])

    return requests.select(*cols).repartition(partitions).mapInPandas(fetch, FETCH_SCHEMA)


# DuckDB statement of what build_fetch_requests returns; formatted with
# ``as_of`` (a date literal) and ``num_days``.
BUILD_FETCH_REQUESTS_SQL_TEMPLATE = """
SELECT location_id, latitude, longitude,
       strftime(DATE '{as_of}' - {num_days}, '%Y-%m-%d') AS start_date,
       strftime(DATE '{as_of}', '%Y-%m-%d') AS end_date,
       (SELECT string_agg(api_name, ',' ORDER BY variable_id) FROM daily_variables
        WHERE requested_by_default) AS daily,
       'auto' AS timezone
FROM locations
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
"""
