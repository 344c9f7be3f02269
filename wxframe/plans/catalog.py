"""Named queries over a folder of input tables.

Each function takes a session and the folder holding the input tables
(``observations.parquet``, ``locations.parquet`` and so on) and returns the
query's DataFrame.  Jobs that store tables write below a fresh folder under
the session's storage root (see :func:`wxframe.session.run_folder`).
Parameters that a real run passes in (a day, a time, a city list) have the
defaults below.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxframe.operators import analytics, backtest, forecast, history, quality, ranking, reports, series, skill
from wxframe.operators.current import current_observations
from wxframe.plans import jobs
from wxframe.session import run_folder
from wxframe.sources import fetching, payloads, requests, staging_csv
from wxframe.sources.tables import read_input
from wxframe.streaming import jobs as streams

# Default parameters of the reports and checks.
REPORT_CITIES = ("Norvale Bay",)
FETCH_AS_OF = "2026-02-23"
FRESHNESS_AS_OF = "2026-01-03"
CHANGE_T1 = "2025-06-15 00:00:00"
CHANGE_T2 = "2025-07-15 00:00:00"
HISTORY_AS_OF = "2024-06-30 00:00:00"
WITHDRAWN_DAYS = ("2025-06-01", "2025-06-30")


def _obs(spark, data_dir) -> DataFrame:
    return read_input(spark, data_dir, "observations")


def _cur(spark, data_dir) -> DataFrame:
    return current_observations(_obs(spark, data_dir))


def _table(spark, data_dir, name) -> DataFrame:
    return read_input(spark, data_dir, name)


# ------------------------------------------------------------ current rows

def current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per location and day: the latest load's rows merged."""
    return _cur(spark, data_dir)


def weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored city: rows, mean maximum and minimum, mean midrange, total precipitation."""
    return analytics.weather_summary(_cur(spark, data_dir))


def maintain_weather_summary(spark: SparkSession, data_dir: str, runs: int = 3) -> DataFrame:
    """The per-city summary kept current from each load's changes, in ``runs`` committed runs."""
    obs = _obs(spark, data_dir)
    loads = obs.select(F.count_distinct("loaded_at")).first()[0]
    return jobs.maintain_weather_summary(spark, obs, run_folder(spark, "summary"), max(1, -(-loads // runs)))


def weather_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-row moving mean temperature and rolling precipitation per location."""
    return analytics.weather_analytics(_cur(spark, data_dir))


def rows_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows per stored city, repeats and revisions included."""
    return analytics.rows_per_city(_obs(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five current rows by city, date and location."""
    return analytics.preview_rows(_cur(spark, data_dir))


def training_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long forecasting input: one row per current row and target."""
    return forecast.training_series(_cur(spark, data_dir))


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly climate figures per location."""
    return analytics.monthly_summary(_cur(spark, data_dir))


def observation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed span, present and missing days and the longest gap per location."""
    return analytics.observation_coverage(_cur(spark, data_dir))


def missing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every missing day inside each location's observed span."""
    return analytics.missing_dates(_cur(spark, data_dir))


def plan_backfill_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One archive request per gap of missing days."""
    return analytics.plan_backfill_requests(_cur(spark, data_dir),
                                            _table(spark, data_dir, "locations"))


def calendar_rolling_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-calendar-day moving mean temperature and precipitation sum."""
    return analytics.calendar_rolling(_cur(spark, data_dir))


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean temperature against the location's calendar-month normal."""
    return analytics.temperature_anomalies(_cur(spark, data_dir))


def hottest_days_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten hottest days of each city."""
    return ranking.hottest_days_top_k(_cur(spark, data_dir))


def wettest_locations_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 wettest locations of each calendar year."""
    return ranking.wettest_locations_top_k(_cur(spark, data_dir))


def heat_wave_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of three or more days at 35 degrees or more."""
    return ranking.heat_wave_runs(_cur(spark, data_dir))


def dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of seven or more days without precipitation."""
    return ranking.dry_spells(_cur(spark, data_dir))


def degree_days_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly heating and cooling degree days, base 18 degrees."""
    return analytics.degree_days_monthly(_cur(spark, data_dir))


def precipitation_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of precipitation per city."""
    return ranking.precipitation_percentiles(_cur(spark, data_dir))


def approx_precipitation_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based median and 90th percentile of precipitation per city."""
    return ranking.approx_precipitation_percentiles(_cur(spark, data_dir))


def city_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and day, the mean of each measure over the city's locations."""
    return analytics.city_daily_means(_cur(spark, data_dir))


def location_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary of weather_summary per location."""
    return analytics.location_summary(_cur(spark, data_dir))


def city_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored spellings that normalize to one city name."""
    return analytics.city_name_variants(_obs(spark, data_dir))


def enrich_with_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rows with the catalogue's coordinates, elevation and time zone."""
    return analytics.enrich_with_locations(_cur(spark, data_dir),
                                           _table(spark, data_dir, "locations"))


# ----------------------------------------------------------------- forecast

def forecast_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a trend per location and target and store the model table."""
    return jobs.fit_models(spark, _cur(spark, data_dir), run_folder(spark, "models")).table


def forecast_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, store, then forecast seven days with 95% intervals and store them."""
    root = run_folder(spark, "forecast")
    models = jobs.fit_models(spark, _cur(spark, data_dir), f"{root}/models").table
    return jobs.predict_forecasts(spark, models, f"{root}/forecasts").table


def forecast_all_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every location and target fitted and forecast in one job."""
    return forecast_predict(spark, data_dir)


def forecast_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, forecast and store the final table of actuals beside new forecasts."""
    return jobs.forecast_and_report(spark, _obs(spark, data_dir),
                                    run_folder(spark, "forecast-report")).table


def _stored(spark, data_dir) -> DataFrame:
    return reports.latest_stored_forecasts(_table(spark, data_dir, "model_forecasts"))


def final_forecast_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actuals beside the latest stored forecasts, stored."""
    final = reports.final_forecast_table(_cur(spark, data_dir), _stored(spark, data_dir))
    return jobs.store_table(spark, run_folder(spark, "final"), final).table


def _listed_inputs(spark, data_dir, cities):
    """Current rows and stored forecasts of the locations that can have a
    listed city, so the reports reduce only those locations' rows."""
    obs = _obs(spark, data_dir)
    cand = reports.candidate_locations(obs, cities)
    cur = current_observations(obs.join(cand, "location_id", "left_semi"))
    fc = _table(spark, data_dir, "model_forecasts").join(cand, "location_id", "left_semi")
    return cur, reports.latest_stored_forecasts(fc)


def forecast_report_long(spark: SparkSession, data_dir: str,
                         cities=REPORT_CITIES) -> DataFrame:
    """Listed cities' actuals stacked with stored forecasts and bounds, newest first."""
    cur, stored = _listed_inputs(spark, data_dir, cities)
    return reports.forecast_report_long(cur, stored, cities)


def forecast_report_wide(spark: SparkSession, data_dir: str,
                         cities=REPORT_CITIES) -> DataFrame:
    """The final table's rows for listed cities' locations, newest first."""
    cur, stored = _listed_inputs(spark, data_dir, cities)
    return reports.forecast_report_wide(cur, stored, cities)


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of stored forecasts against later actuals per location and target."""
    return reports.forecast_accuracy(_cur(spark, data_dir),
                                     _table(spark, data_dir, "model_forecasts"))


def interval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of later actuals inside the stored intervals per target."""
    return reports.interval_coverage(_cur(spark, data_dir),
                                     _table(spark, data_dir, "model_forecasts"))


def forecast_interval_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Width of stored intervals beside later errors per location and target."""
    return reports.forecast_interval_width(_cur(spark, data_dir),
                                           _table(spark, data_dir, "model_forecasts"))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the trend and two simple rivals at every month end, per location and target."""
    return backtest.forecast_backtest(_cur(spark, data_dir))


def _seasonal(spark, data_dir) -> DataFrame:
    return jobs.seasonal_forecasts(spark, _obs(spark, data_dir), _table(spark, data_dir, "locations"),
                                   run_folder(spark, "seasonal")).table


def seasonal_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' last four weeks as the seasonal forecaster predicts them from earlier points."""
    return _seasonal(spark, data_dir).select("location_id", "target", F.col("ds").alias("date"), "actual",
                                             F.col("forecast").alias("predicted"))


def calibrated_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' last four weeks with forecasts and 95% bounds learned from past errors."""
    return _seasonal(spark, data_dir).select("location_id", "target", F.col("ds").alias("date"), "actual", "forecast",
                                             "lower_bound", "upper_bound")


def forecast_skill_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of stored forecasts by days ahead, beside repeating the last known value."""
    return skill.forecast_skill_by_lead(_cur(spark, data_dir), _obs(spark, data_dir), _table(spark, data_dir, "model_forecasts"))


def fill_from_nearby(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing temperatures estimated from places within 50 km; a tenth of the values is hidden as proof."""
    hidden = (F.col("location_id") + F.unix_date("date")) % 10 == 0
    return jobs.fill_from_nearby(spark, _cur(spark, data_dir), _table(spark, data_dir, "locations"),
                                 run_folder(spark, "nearby"), hidden).table


# ------------------------------------------------------------------ history

def detect_changes(spark: SparkSession, data_dir: str, t1=CHANGE_T1, t2=CHANGE_T2,
                   num_days: int = 90) -> DataFrame:
    """Keys of the table at t1 and t2 labelled new, absent, changed or unchanged."""
    return history.detect_changes(_obs(spark, data_dir), t1, t2, num_days)


def snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history replaying every load, stored."""
    return jobs.snapshot_history(spark, _obs(spark, data_dir),
                                 run_folder(spark, "history")).table


def snapshot_restart(spark: SparkSession, data_dir: str, runs: int = 3) -> DataFrame:
    """Builds the history in ``runs`` committed runs of equal numbers of load
    times and returns the committed history."""
    obs = _obs(spark, data_dir)
    loads = obs.select(F.count_distinct("loaded_at")).first()[0]
    per_run = max(1, -(-loads // runs))
    path = run_folder(spark, "history-runs")
    jobs.snapshot_restart(spark, obs, path, per_run)
    return jobs.VersionedTable(spark, path).read()


def history_as_of(spark: SparkSession, data_dir: str, t=HISTORY_AS_OF) -> DataFrame:
    """Each observation as the table held it at time t."""
    return history.history_as_of_loads(_obs(spark, data_dir), t)


def history_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys, versions and closed versions of the history per location."""
    return history.history_change_counts(history.snapshot_history(_obs(spark, data_dir)))


# -------------------------------------------------------------------- loads

def _responses(spark, data_dir):
    return _table(spark, data_dir, "api_responses")


def daily_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every reply, keep the newest value per key, replace the raw table."""
    root = run_folder(spark, "ingest")
    return jobs.daily_ingest(spark, _responses(spark, data_dir),
                             _table(spark, data_dir, "locations"),
                             f"{root}/raw", f"{root}/rejects").table


def append_daily_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw log with the rows of every accepted reply appended once."""
    return jobs.append_daily_loads(spark, _obs(spark, data_dir), _responses(spark, data_dir),
                                   _table(spark, data_dir, "locations"),
                                   run_folder(spark, "raw-log")).table


def decode_daily_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per accepted reply and array position."""
    return payloads.decode_daily_payloads(_responses(spark, data_dir))


def payload_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected reply with the first rule it breaks."""
    return payloads.payload_rejects(_responses(spark, data_dir))


def build_fetch_requests(spark: SparkSession, data_dir: str, as_of=FETCH_AS_OF,
                         num_days: int = 90) -> DataFrame:
    """One archive request per usable location for a trailing window."""
    return requests.build_fetch_requests(_table(spark, data_dir, "locations"),
                                         _table(spark, data_dir, "daily_variables"),
                                         as_of, num_days)


def fetch_daily(spark: SparkSession, data_dir: str, max_attempts: int = 3) -> DataFrame:
    """One stored raw reply for every queued request, answered from recorded replies."""
    queue = fetching.with_answers(_table(spark, data_dir, "archive_requests"), _table(spark, data_dir, "archive_replies"))
    return jobs.fetch_queue(spark, queue, fetching.replay, run_folder(spark, "fetch"), max_attempts=max_attempts).table


def work_request_queue(spark: SparkSession, data_dir: str, max_attempts: int = 3) -> DataFrame:
    """What came of every queued request, after loading its values and queueing again what is missing."""
    queue = fetching.with_answers(_table(spark, data_dir, "archive_requests"), _table(spark, data_dir, "archive_replies"))
    return jobs.work_request_queue(spark, queue, _table(spark, data_dir, "locations"), fetching.replay,
                                   run_folder(spark, "queue"), max_attempts=max_attempts).table


def withdraw_loads(spark: SparkSession, data_dir: str, first_day: str = WITHDRAWN_DAYS[0],
                   last_day: str = WITHDRAWN_DAYS[1]) -> DataFrame:
    """Current rows that vanish or change when the loads of a period are withdrawn from the raw log."""
    return jobs.withdraw_loads(spark, _obs(spark, data_dir), first_day, last_day, run_folder(spark, "withdrawal"))


def ingest_all_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every daily variable found in the replies as one long table."""
    return jobs.ingest_all_variables(spark, _table(spark, data_dir, "variable_responses"),
                                     _table(spark, data_dir, "daily_variables"), run_folder(spark, "variables")).table


def upsert_current_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge newly decoded rows into the current table, the newer winning."""
    new_rows = payloads.latest_daily_rows(_responses(spark, data_dir),
                                          _table(spark, data_dir, "locations"))
    return jobs.upsert_current_observations(spark, _cur(spark, data_dir), new_rows,
                                            run_folder(spark, "current")).table


def write_staging_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily rows as a staging CSV folder and read it back."""
    rows = payloads.latest_daily_rows(_responses(spark, data_dir),
                                      _table(spark, data_dir, "locations"))
    return jobs.write_staging_csv(spark, rows, run_folder(spark, "staging-csv"))


def read_staging_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the good staging CSV lines."""
    return staging_csv.read_staging_csv(_table(spark, data_dir, "staging_lines"))


def staging_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging CSV lines that are neither skipped nor good, with the reason."""
    return staging_csv.staging_rejects(_table(spark, data_dir, "staging_lines"))


def load_staging_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the raw table with the good staging CSV lines."""
    root = run_folder(spark, "csv-load")
    return jobs.load_staging_csv(spark, _table(spark, data_dir, "staging_lines"),
                                 f"{root}/raw", f"{root}/rejects").table


def incremental_ingest_restart(spark: SparkSession, data_dir: str,
                               step_days: float = 365.0) -> DataFrame:
    """The daily load in committed increments of request time."""
    root = run_folder(spark, "ingest-increments")
    jobs.incremental_ingest(spark, _responses(spark, data_dir),
                            _table(spark, data_dir, "locations"),
                            f"{root}/raw", f"{root}/rejects", step_days)
    return jobs.VersionedTable(spark, f"{root}/raw").read().select(*jobs.RAW_COLUMNS)


def reconcile_payloads_with_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded replies against the current table per key."""
    rows = payloads.latest_daily_rows(_responses(spark, data_dir),
                                      _table(spark, data_dir, "locations"))
    return reports.reconcile_payloads_with_table(rows, _cur(spark, data_dir))


# ------------------------------------------------------------ data quality

def transform_and_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the analytics views, then run the data tests."""
    return jobs.transform_and_test(spark, _obs(spark, data_dir))


def check_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data tests: key parts never NULL, key never repeated."""
    return quality.check_observations(_obs(spark, data_dir))


def load_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's load against the loads of the four weeks before, by measure."""
    return jobs.load_drift(spark, _obs(spark, data_dir), run_folder(spark, "drift")).table


def validate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per raw row and broken value rule."""
    return quality.validate_observations(_obs(spark, data_dir))


def validate_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue rows with unusable coordinates, names or time zones."""
    return quality.validate_locations(_table(spark, data_dir, "locations"))


def duplicate_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places registered twice under one normalized name and coordinates."""
    return quality.duplicate_locations(_table(spark, data_dir, "locations"))


def consolidate_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places registered twice merged into one series each, stored."""
    return jobs.consolidate_locations(spark, _table(spark, data_dir, "locations"),
                                      _obs(spark, data_dir), run_folder(spark, "places")).table


def clean_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every calendar day per location, without impossible values, short gaps filled."""
    return series.clean_daily_series(_cur(spark, data_dir))


def spatial_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum temperatures far from the median of nearby locations."""
    return series.spatial_outliers(_cur(spark, data_dir), _table(spark, data_dir, "locations"))


def snapshot_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text keys of the history that stand for several locations and days."""
    return quality.snapshot_key_collisions(_obs(spark, data_dir))


def exact_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows stored more than once, with their copies."""
    return quality.exact_duplicate_rows(_obs(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str, max_delay_days: int = 2) -> DataFrame:
    """Raw rows loaded more than max_delay_days after their day."""
    return quality.late_arrivals(_obs(spark, data_dir), max_delay_days)


def revision_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key, how many distinct value versions later loads wrote."""
    return quality.revision_counts(_obs(spark, data_dir))


def load_volume_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, locations and late rows per load day."""
    return quality.load_volume_by_day(_obs(spark, data_dir))


def freshness_by_location(spark: SparkSession, data_dir: str,
                          as_of=FRESHNESS_AS_OF) -> DataFrame:
    """Newest day and load per location and the lag behind as_of."""
    return quality.freshness_by_location(_obs(spark, data_dir), as_of)


def approx_heavy_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities holding at least 1% of the raw rows."""
    return ranking.approx_heavy_cities(_obs(spark, data_dir))


def approx_distinct_locations_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct locations per observation day."""
    return ranking.approx_distinct_locations_per_day(_obs(spark, data_dir))


def dedupe_api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retried calls with the same reply collapsed into one."""
    return quality.dedupe_api_responses(_responses(spark, data_dir))


def fetch_status_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replies per request day and HTTP status."""
    return quality.fetch_status_by_day(_responses(spark, data_dir))


# ---------------------------------------------------------------- streams

def stream_current_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current table kept up to date from observations read as a stream."""
    root = run_folder(spark, "stream-current")
    streams.stream_current_observations(spark, streams.table_glob(data_dir, "observations"),
                                        f"{root}/table", f"{root}/checkpoint")
    return jobs.VersionedTable(spark, f"{root}/table").read()


def streaming_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and locations per load day from observations read as a stream."""
    root = run_folder(spark, "stream-counts")
    streams.stream_load_counts(spark, streams.table_glob(data_dir, "observations"),
                               f"{root}/table", f"{root}/checkpoint")
    return streams.load_counts_result(spark, f"{root}/table")


def snapshot_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type-2 history kept up to date from observations read as a stream."""
    root = run_folder(spark, "stream-history")
    streams.stream_snapshot(spark, streams.table_glob(data_dir, "observations"),
                            f"{root}/table", f"{root}/checkpoint", source_complete=True)
    return streams.read_snapshot(spark, f"{root}/table")


def ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily load run as a stream over the replies."""
    root = run_folder(spark, "stream-ingest")
    streams.stream_ingest(spark, streams.table_glob(data_dir, "api_responses"),
                          _table(spark, data_dir, "locations"),
                          f"{root}/table", f"{root}/checkpoint")
    return jobs.VersionedTable(spark, f"{root}/table/rows").read().select(*jobs.RAW_COLUMNS)
