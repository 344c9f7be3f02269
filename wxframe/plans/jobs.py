"""Jobs that store tables: loads, forecasts, reports and the history.

Each job reads its inputs as DataFrames, writes its outputs through
:class:`~wxframe.sources.tables.VersionedTable` (a new version becomes visible
only after it is fully written) and returns what it stored, read back from
storage, which also cuts the lineage for later steps.  Jobs that work in
increments commit their progress in the same commit as the data, so a stopped
job resumes from its last commit and replaying a committed step changes
nothing.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxframe import schemas
from wxframe.functions.columns import moment
from wxframe.operators import (
    analytics,
    drift,
    forecast,
    history,
    nearby,
    quality,
    reports,
    seasonal,
    series,
    upkeep,
    withdrawal,
)
from wxframe.operators.current import clean_measures, current_observations, upsert_latest
from wxframe.sources import fetching, outcomes, payloads, requests, staging_csv, variables
from wxframe.sources.tables import VersionedTable, bucket_of

# Hash buckets of new tables that increments upsert into.  A table keeps its own
# number; VersionedTable.rebucket raises it as the table grows.
DEFAULT_BUCKETS = 16

RAW_COLUMNS = ("location_id", "city", "date", "temp_max", "temp_min", "temp_mean",
               "precipitation", "response_id")


@dataclass
class LoadResult:
    table: DataFrame
    rows: int
    version: int


def store_table(spark: SparkSession, path: str, df: DataFrame, progress=None) -> LoadResult:
    """Replace the table at ``path`` with ``df`` and return it read back."""
    t = VersionedTable(spark, path)
    rec = t.replace(df, progress)
    return LoadResult(t.read(), rec["rows"], rec["version"])


def register_views(spark: SparkSession, raw: DataFrame, prefix: str = "") -> None:
    """Register the raw table and the two analytics views over it.  A view
    made from a DataFrame keeps its plan, so this runs after every refresh."""
    raw.createOrReplaceTempView(f"{prefix}raw_observations")
    analytics.weather_summary(raw).createOrReplaceTempView(f"{prefix}weather_summary")
    analytics.weather_analytics(raw).createOrReplaceTempView(f"{prefix}weather_analytics")


# ---------------------------------------------------------------- daily load

def daily_ingest(spark: SparkSession, api_responses: DataFrame, locations: DataFrame,
                 raw_path: str, rejects_path: str, strict: bool = False) -> LoadResult:
    """Decode every reply, keep the newest value per location and day and
    replace the raw table.  Rejected replies go to a quarantine table with
    their reason.  The raw table is created empty if absent, and a failed run
    leaves the previous version readable.  With ``strict`` any rejected reply
    fails the run after the quarantine is written, naming a location and the
    reason, and the raw table is left as it was."""
    raw = VersionedTable(spark, raw_path)
    raw.create_if_absent(schemas.RAW_TABLE)
    rejects = VersionedTable(spark, rejects_path)
    rejects.replace(payloads.payload_rejects(api_responses))
    if strict:
        first = (rejects.read().join(locations.select("location_id", "city"), "location_id", "left")
                 .orderBy("response_id").select("location_id", "city", "reason").first())
        if first is not None:
            raise RuntimeError(f"reply rejected for location {first['location_id']} "
                               f"({first['city']}): {first['reason']}")
    rows = payloads.latest_daily_rows(api_responses, locations).select(*RAW_COLUMNS)
    result = store_table(spark, raw_path, rows)
    register_views(spark, result.table)
    return result


def append_daily_loads(spark: SparkSession, observations: DataFrame, api_responses: DataFrame,
                       locations: DataFrame, log_path: str) -> LoadResult:
    """Append the rows of every accepted reply to the raw log, which starts as
    ``observations`` and keeps all earlier loads.

    Replies already in the log are left out before they are parsed, so
    appending them again adds nothing.  Earlier rows are not rewritten, and a
    failed append leaves the log as it was.  ``rows`` is the number appended."""
    log = VersionedTable(spark, log_path)
    columns = schemas.RAW_LOG.fieldNames()
    if not log.exists():
        log.replace(observations.withColumn("response_id", F.lit(None).cast("long")).select(*columns))
    logged = log.read().where(F.col("response_id").isNotNull()).select("response_id").distinct()
    new = api_responses.join(logged, "response_id", "left_anti")
    cities = locations.groupBy("location_id").agg(F.max("city").alias("city"))
    rows = (payloads.decode_daily_payloads(new, keep=("location_id", "requested_at"))
            .join(cities, "location_id", "left")
            .withColumnRenamed("requested_at", "loaded_at"))
    commit = log.append(rows.select(*columns))
    return LoadResult(log.read(), commit["rows"], commit["version"])


def consolidate_locations(spark: SparkSession, locations: DataFrame, observations: DataFrame,
                          root: str) -> LoadResult:
    """Merge places registered twice: stores which location became which, the
    catalogue with one row per place, and the observations as one series per
    place, which are returned."""
    canonical = store_table(spark, f"{root}/canonical", series.canonical_locations(locations)).table
    moved = canonical.where(F.col("location_id") != F.col("canonical_id")).select("location_id")
    store_table(spark, f"{root}/locations", locations.join(moved, "location_id", "left_anti")
                .dropDuplicates(["location_id"]))
    merged = series.consolidate_observations(clean_measures(observations), canonical, locations)
    return store_table(spark, f"{root}/observations", merged)


def fetch_and_ingest(spark: SparkSession, locations: DataFrame, daily_variables: DataFrame,
                     as_of, transport, root: str, num_days: int = 90,
                     partitions: int = 8) -> LoadResult:
    """The whole daily load: build one request per location, fetch the
    replies on the executors, append them to the stored reply log (so a rerun
    can decode again without fetching), then replace the raw table with this
    run's decoded rows and refresh the views.

    Reply ids continue after the largest stored id; within a run they are
    derived from the partition and position, which a retried task
    reproduces."""
    log = VersionedTable(spark, f"{root}/replies")
    log.create_if_absent(schemas.API_RESPONSES)
    start = log.read().agg(F.max("response_id")).first()[0]
    start = 0 if start is None else start + 1
    reqs = requests.build_fetch_requests(locations, daily_variables, as_of, num_days)
    replies = (requests.fetch_daily(reqs, transport, partitions)
               .withColumn("response_id", F.lit(start) + F.monotonically_increasing_id()))
    commit = log.append(replies)
    this_run = spark.read.parquet(commit["data_paths"][-1])
    return daily_ingest(spark, this_run, locations, f"{root}/raw", f"{root}/rejects")


def fetch_queue(spark: SparkSession, queue: DataFrame, transport: fetching.Transport, root: str,
                **limits) -> LoadResult:
    """Fetch every queued request and store one raw reply for each, before anything decodes them.

    Stored requests are left out, so running the job again calls only for new ones; tasks that
    are repeated do not call for what they had stored.  ``limits`` go to
    :func:`wxframe.sources.fetching.fetch_replies`.  ``rows`` is the number of replies added."""
    replies = VersionedTable(spark, f"{root}/replies")
    replies.create_if_absent(schemas.ARCHIVE_REPLY_LOG)
    new = queue.join(replies.read().select("request_id"), "request_id", "left_anti")
    commit = replies.append(fetching.fetch_replies(new, transport, f"{root}/journal", **limits))
    return LoadResult(replies.read(), commit["rows"], commit["version"])


def work_request_queue(spark: SparkSession, queue: DataFrame, locations: DataFrame, transport: fetching.Transport,
                       root: str, **limits) -> LoadResult:
    """Fetch the queued requests, load what came and queue again what is missing; returns every request's outcome.

    Raw replies are stored first.  Then follow the observation log, the new requests (table
    ``queue``, input of a later run) and the outcomes.  Each step leaves out the requests that its
    table already has, so a run after a stop adds what was not yet stored, and finished requests are
    neither called nor loaded again.  ``limits`` go to :func:`fetch_queue`."""
    done = {name: VersionedTable(spark, f"{root}/{name}") for name in ("observations", "queue", "outcomes")}
    for name, schema in (("observations", schemas.REQUESTED_LOG), ("queue", schemas.FOLLOW_UPS), ("outcomes", schemas.REQUEST_OUTCOMES)):
        done[name].create_if_absent(schema)

    def add(name: str, rows: DataFrame, key: str = "request_id") -> dict:
        return done[name].append(rows.join(done[name].read().select(key).distinct(), key, "left_anti"))

    new = queue.join(done["outcomes"].read().select("request_id"), "request_id", "left_anti")
    replies = fetch_queue(spark, new, transport, root, **limits).table
    asked = new.select(*schemas.ARCHIVE_REQUESTS.fieldNames())
    decoded = store_table(spark, f"{root}/decoded", outcomes.decode_replies(asked, replies)).table
    values = store_table(spark, f"{root}/delivered", outcomes.delivered_values(decoded)).table
    found = store_table(spark, f"{root}/checked", outcomes.request_outcomes(decoded, values)).table
    add("observations", outcomes.observation_rows(decoded, values, locations))
    add("queue", outcomes.follow_up_requests(asked, found), "follows")
    commit = add("outcomes", found)
    return LoadResult(done["outcomes"].read(), commit["rows"], commit["version"])


def ingest_all_variables(spark: SparkSession, responses: DataFrame, daily_variables: DataFrame, root: str) -> LoadResult:
    """Replace the long table with every variable found in the replies.

    Bodies are parsed once into a stored table.  Rejected replies, skipped variables and names that
    ``daily_variables`` lacks are stored beside the long table, which is replaced last."""
    decoded = store_table(spark, f"{root}/decoded", variables.decode_variables(responses)).table
    store_table(spark, f"{root}/rejects", variables.rejected_parts(decoded))
    table = variables.long_table(decoded, daily_variables)
    result = store_table(spark, f"{root}/values", table)
    store_table(spark, f"{root}/unlisted", result.table.where("not known").groupBy("variable").agg(
        F.count("*").alias("values"), F.max("unit").alias("unit")))
    return result


def load_drift(spark: SparkSession, observations: DataFrame, root: str) -> LoadResult:
    """Sketch the loads that have no stored sketch yet, then test every load; returns the tests.

    Days whose load is sketched are not read again, so a day counts once it is over."""
    sketches = VersionedTable(spark, f"{root}/sketches")
    if sketches.exists():
        done = sketches.read().select("load_day").distinct()
        new = observations.withColumn("load_day", F.to_date("loaded_at")).join(done, "load_day", "left_anti")
        sketches.append(drift.load_sketches(new))
    else:
        sketches.replace(drift.load_sketches(observations))
    return store_table(spark, f"{root}/drift", drift.load_drift(sketches.read()))


def fill_from_nearby(spark: SparkSession, current: DataFrame, locations: DataFrame, root: str, hidden=None) -> LoadResult:
    """Store the training series with missing temperatures filled from nearby places; returns the estimates.

    ``hidden`` marks values to leave out, so that the estimates can be held against them."""
    values = store_table(spark, f"{root}/values", nearby.temperatures(current, hidden)).table
    estimates = store_table(spark, f"{root}/estimates", nearby.estimate_missing(values, nearby.near_groups(locations)))
    store_table(spark, f"{root}/series", nearby.filled_series(values, estimates.table))
    return estimates


def incremental_ingest(spark: SparkSession, api_responses: DataFrame, locations: DataFrame,
                       table_path: str, rejects_path: str, step_days: float = 30.0,
                       max_steps: int | None = None, buckets: int = DEFAULT_BUCKETS) -> int:
    """Run the daily load over replies in ``requested_at`` order, one
    increment of ``step_days`` at a time.

    Each increment merges its rows into the table (the later reply wins per
    key), rewriting only the hash buckets of the locations it touches, and
    commits the table with the increment's upper bound.  Rejected
    replies are added to the quarantine table once per response.  A restart
    continues after the last committed bound.  Returns the number of
    increments committed in this call."""
    table = VersionedTable(spark, table_path)
    rejects = VersionedTable(spark, rejects_path)
    if not table.exists():
        table.create_bucketed(schemas.RAW_TABLE_STAMPED)
    if not rejects.exists():
        rejects.create_bucketed(schemas.REJECTS)
    bounds = api_responses.agg(F.min("requested_at").alias("lo"),
                               F.max("requested_at").alias("hi")).first()
    if bounds["lo"] is None:
        return 0
    step = _dt.timedelta(days=step_days)
    done = 0
    while max_steps is None or done < max_steps:
        prog = table.progress()
        lower = bounds["lo"] - _dt.timedelta(microseconds=1) if prog is None else \
            _dt.datetime.fromisoformat(prog)
        if lower >= bounds["hi"]:
            break
        upper = min(lower + step, bounds["hi"])
        batch = api_responses.where((F.col("requested_at") > moment(lower))
                                    & (F.col("requested_at") <= moment(upper)))
        def put(old, new):
            return old.join(new.select("response_id"), "response_id", "left_anti").unionByName(new)

        rejects.upsert_bucketed(payloads.payload_rejects(batch), "response_id", buckets, put)
        rows = payloads.latest_daily_rows(batch, locations).select(*RAW_COLUMNS, "requested_at")
        def merge(old, new):
            return upsert_latest(old, new, order=("requested_at", "response_id"))

        table.upsert_bucketed(rows, "location_id", buckets, merge, progress=upper.isoformat())
        done += 1
    return done


def upsert_current_observations(spark: SparkSession, current: DataFrame, new_rows: DataFrame,
                                path: str) -> LoadResult:
    """Merge newly decoded rows (stamped with their reply's ``requested_at``)
    into the current table (stamped with ``loaded_at``); the later stamp wins
    whole, the new row on a tie."""
    cols = list(schemas.CURRENT.fieldNames())
    incoming = new_rows.withColumnRenamed("requested_at", "loaded_at").select(*cols)
    return store_table(spark, path, upsert_latest(current.select(*cols), incoming))


# ------------------------------------------------------------ staging files

def load_staging_csv(spark: SparkSession, staging_lines: DataFrame, raw_path: str,
                     rejects_path: str) -> LoadResult:
    """Standalone loader: replace the raw table with the good lines of the
    staging files, in the table's column order, and quarantine bad lines."""
    VersionedTable(spark, raw_path).create_if_absent(schemas.CSV_RAW_TABLE)
    VersionedTable(spark, rejects_path).replace(staging_csv.staging_rejects(staging_lines))
    rows = staging_csv.read_staging_csv(staging_lines).select(*schemas.CSV_RAW_TABLE.fieldNames())
    return store_table(spark, raw_path, rows)


def write_staging_csv(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    staging_csv.write_staging_csv(rows, path)
    return staging_csv.read_staging_folder(spark, path)


# ----------------------------------------------------------------- forecast

def fit_models(spark: SparkSession, current: DataFrame, models_path: str) -> LoadResult:
    """Fit every series and store the model table, replacing the previous one."""
    return store_table(spark, models_path, forecast.fit_trends(forecast.training_series(current)))


def predict_forecasts(spark: SparkSession, models: DataFrame, forecasts_path: str,
                      periods: int = 7, level: float = 0.95) -> LoadResult:
    return store_table(spark, forecasts_path, forecast.predict(models, periods, level))


def forecast_and_report(spark: SparkSession, observations: DataFrame, root: str,
                        periods: int = 7, level: float = 0.95) -> LoadResult:
    """The daily forecast job: current rows -> models -> forecasts -> final
    table of actuals beside the new forecasts.  Each step reads the stored
    output of the one before; the current rows are stored first because both
    the fit and the final table read them, so the raw log is reduced once."""
    current = store_table(spark, f"{root}/current", current_observations(observations)).table
    models = fit_models(spark, current, f"{root}/models").table
    fc = predict_forecasts(spark, models, f"{root}/forecasts", periods, level).table
    return store_table(spark, f"{root}/final", reports.final_forecast_table(current, fc))


def seasonal_forecasts(spark: SparkSession, observations: DataFrame, locations: DataFrame, root: str,
                       periods: int = 7) -> LoadResult:
    """Train the seasonal forecaster and prove it on each series' last four weeks.

    Stores the points, the sums they give, the models with their error distribution and the
    forecasts of the days to come; returns the held-out points beside what was forecast."""
    points = store_table(spark, f"{root}/points", seasonal.aged_points(current_observations(observations))).table
    sums = store_table(spark, f"{root}/sums", seasonal.series_sums(points, locations)).table
    shared = seasonal.shared_curve(sums)
    curves = seasonal.fit_curves(sums, shared, seasonal.pull_of_places(sums, shared))
    models = store_table(spark, f"{root}/models", curves).table
    errors = store_table(spark, f"{root}/errors", seasonal.past_errors(points, models)).table
    ahead = seasonal.forecast_days(seasonal.days_ahead(models, periods), models, errors, "now")
    store_table(spark, f"{root}/forecasts", ahead)
    proof = seasonal.forecast_days(seasonal.held_out(points), models, errors, "proof")
    return store_table(spark, f"{root}/proof", proof)


def maintain_weather_summary(spark: SparkSession, observations: DataFrame, root: str, loads_per_run: int,
                             max_runs: int | None = None, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Bring the per-city summary up to date, ``loads_per_run`` load times at a time; returns the summary.

    A run adds the changes of its loads to the stored sums of the cities they touch and commits them
    with the last load time.  The current rows follow in a commit of their own.  After a stop
    between the two they catch up first, so no change counts twice.  Each load is merged once, for both."""
    sums, current = VersionedTable(spark, f"{root}/sums"), VersionedTable(spark, f"{root}/current")
    if not sums.exists():
        sums.create_bucketed(T.StructType.fromDDL(upkeep.SUMS))
    if not current.exists():
        current.create_bucketed(schemas.OBSERVATIONS)

    def loads(after: str | None, upto: str) -> DataFrame:
        rows = observations.where(F.col("loaded_at") <= F.lit(upto).cast("timestamp_ntz"))
        return rows if after is None else rows.where(F.col("loaded_at") > F.lit(after).cast("timestamp_ntz"))

    def catch_up(rows: DataFrame | None = None) -> None:
        if sums.progress() != current.progress():
            if rows is None:
                rows = current_observations(loads(current.progress(), sums.progress()))
            merge = partial(upsert_latest, bucket=bucket_of("location_id", buckets))
            current.upsert_bucketed(rows, "location_id", buckets, merge, progress=sums.progress(), in_ranges=True)

    runs = 0
    catch_up()
    while max_runs is None or runs < max_runs:
        done = sums.progress()
        waiting = observations.select("loaded_at")
        if done is not None:
            waiting = waiting.where(F.col("loaded_at") > F.lit(done).cast("timestamp_ntz"))
        upto = waiting.distinct().orderBy("loaded_at").limit(loads_per_run).agg(F.max("loaded_at")).first()[0]
        if upto is None:
            break
        loaded = current_observations(loads(done, upto.isoformat())).persist()
        try:
            changes = upkeep.summary_changes(current.read(), loaded)
            sums.upsert_bucketed(changes, "city", buckets, upkeep.add_changes, progress=upto.isoformat())
            catch_up(loaded)
        finally:
            loaded.unpersist()
        runs += 1
    return upkeep.summary_of(sums.read())


# ------------------------------------------------------------ faulty loads

def _log_parts(spark: SparkSession, observations: DataFrame, path: str) -> tuple[VersionedTable, DataFrame, DataFrame]:
    """The raw log and its kept and withdrawn rows; a new log starts as ``observations``."""
    log = VersionedTable(spark, path)
    if log.exists():
        return log, log.read("kept"), log.read("withdrawn")
    return log, observations, observations.limit(0)


def withdraw_loads(spark: SparkSession, observations: DataFrame, first_day: str, last_day: str, root: str) -> DataFrame:
    """Take everything loaded from ``first_day`` to ``last_day`` out of the raw log; returns what changed.

    Kept and withdrawn rows are committed together, so no stop can lose or double a row, and
    :func:`restore_loads` can put them back.  Then the history and the summary and rolling-metric
    views are rebuilt from the kept rows.  Withdrawing a period again changes nothing and gives the
    same answer."""
    log, kept, withdrawn = _log_parts(spark, observations, f"{root}/log")
    bad = withdrawal.loaded_between(first_day, last_day)
    if not log.exists() or not kept.where(bad).isEmpty():
        log.replace_parts({"kept": kept.where(~bad), "withdrawn": withdrawn.unionByName(kept.where(bad))})
    current = _rebuild_from(spark, log.read("kept"), root)
    return withdrawal.withdrawal_changes(current, log.read("withdrawn").where(bad))


def restore_loads(spark: SparkSession, first_day: str, last_day: str, root: str) -> DataFrame:
    """Put back what :func:`withdraw_loads` took out of the log at ``root``; returns the kept rows."""
    log = VersionedTable(spark, f"{root}/log")
    kept, withdrawn = log.read("kept"), log.read("withdrawn")
    good = withdrawal.loaded_between(first_day, last_day)
    log.replace_parts({"kept": kept.unionByName(withdrawn.where(good)), "withdrawn": withdrawn.where(~good)})
    _rebuild_from(spark, log.read("kept"), root)
    return log.read("kept")


def _rebuild_from(spark: SparkSession, kept: DataFrame, root: str) -> DataFrame:
    """Rebuild the history, the views and the stored current rows, which it returns."""
    snapshot_history(spark, kept, f"{root}/history")
    current = store_table(spark, f"{root}/current", current_observations(kept)).table
    analytics.weather_summary(current).createOrReplaceTempView("weather_summary")
    analytics.weather_analytics(current).createOrReplaceTempView("weather_analytics")
    return current


# ---------------------------------------------------------- transform, test

def transform_and_test(spark: SparkSession, observations: DataFrame,
                       raise_on_failure: bool = False) -> DataFrame:
    """Rebuild the summary and rolling-metric views over the current rows of
    the raw table, then run the data tests over the raw rows.  With
    ``raise_on_failure`` a failed test fails the run after the results are
    computed."""
    current = current_observations(observations)
    analytics.weather_summary(current).createOrReplaceTempView("weather_summary")
    analytics.weather_analytics(current).createOrReplaceTempView("weather_analytics")
    checks = quality.check_observations(observations)
    if raise_on_failure:
        failed = [r["check"] for r in checks.where(~F.col("passed")).select("check").collect()]
        if failed:
            raise RuntimeError(f"data tests failed: {', '.join(failed)}")
    return checks


# ------------------------------------------------------------------ history

def snapshot_history(spark: SparkSession, observations: DataFrame, path: str) -> LoadResult:
    """Replay every load into a type-2 history and store it; the previous
    history stays readable until the new one is committed."""
    return store_table(spark, path, history.snapshot_history(observations))


def snapshot_restart(spark: SparkSession, observations: DataFrame, path: str,
                     loads_per_run: int, max_runs: int | None = None,
                     buckets: int = DEFAULT_BUCKETS) -> int:
    """Apply the load times not yet in the history, ``loads_per_run`` at a
    time, committing history and progress together after each run.

    The history is kept in hash buckets of ``location_id``; a run rewrites
    only the buckets of the locations its loads touch.  Returns the number of
    runs committed by this call; a stopped call is resumed by calling again."""
    table = VersionedTable(spark, path)
    if not table.exists():
        table.create_bucketed(schemas.HISTORY)

    def merge(old: DataFrame, batch: DataFrame) -> DataFrame:
        return history.apply_loads(old, history.load_batches(batch))

    runs = 0
    while max_runs is None or runs < max_runs:
        prog = table.progress()
        pending = observations.select("loaded_at")
        if prog is not None:
            pending = pending.where(F.col("loaded_at") > F.lit(prog).cast("timestamp_ntz"))
        cut = (pending.distinct().orderBy("loaded_at").limit(loads_per_run)
               .agg(F.max("loaded_at").alias("cut")).first()["cut"])
        if cut is None:
            break
        batch = observations.where(F.col("loaded_at") <= moment(cut))
        if prog is not None:
            batch = batch.where(F.col("loaded_at") > F.lit(prog).cast("timestamp_ntz"))
        table.upsert_bucketed(batch, "location_id", buckets, merge, progress=cut.isoformat())
        runs += 1
    return runs
