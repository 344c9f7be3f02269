"""Each query against its DuckDB statement, on the smallest tables and on the
odd tables (nulls, repeated rows, repeated keys)."""

import os

import pytest

from wxframe.operators import analytics, backtest, forecast, history, quality, ranking, reports, series, skill, withdrawal
from wxframe.operators.current import CURRENT_OBSERVATIONS_SQL
from wxframe.plans import catalog
from wxframe.sources import requests

from .conftest import data_root
from .helpers import compare, duck

CITIES_SQL = ", ".join("'" + c.replace("'", "''") + "'" for c in catalog.REPORT_CITIES)

# name -> (query function, statement, ordered)
CASES = {
    "current_observations": (catalog.current_rows, CURRENT_OBSERVATIONS_SQL, False),
    "weather_summary": (catalog.weather_summary, analytics.WEATHER_SUMMARY_SQL, False),
    "weather_analytics": (catalog.weather_analytics, analytics.WEATHER_ANALYTICS_SQL, False),
    "maintain_weather_summary": (catalog.maintain_weather_summary, analytics.WEATHER_SUMMARY_SQL, False),
    "withdraw_loads": (catalog.withdraw_loads, withdrawal.WITHDRAW_LOADS_SQL_TEMPLATE.format(
        first_day=catalog.WITHDRAWN_DAYS[0], last_day=catalog.WITHDRAWN_DAYS[1]), False),
    "rows_per_city": (catalog.rows_per_city, analytics.ROWS_PER_CITY_SQL, False),
    "preview_rows": (catalog.preview_rows, analytics.PREVIEW_ROWS_SQL, True),
    "training_series": (catalog.training_series, forecast.TRAINING_SERIES_SQL, False),
    "monthly_summary": (catalog.monthly_summary, analytics.MONTHLY_SUMMARY_SQL, False),
    "observation_coverage": (catalog.observation_coverage,
                             analytics.OBSERVATION_COVERAGE_SQL, False),
    "missing_dates": (catalog.missing_dates, analytics.MISSING_DATES_SQL, False),
    "plan_backfill_requests": (catalog.plan_backfill_requests,
                               analytics.PLAN_BACKFILL_REQUESTS_SQL, False),
    "calendar_rolling_7d": (catalog.calendar_rolling_7d, analytics.CALENDAR_ROLLING_7D_SQL, False),
    "temperature_anomalies": (catalog.temperature_anomalies,
                              analytics.TEMPERATURE_ANOMALIES_SQL, False),
    "hottest_days_top_k": (catalog.hottest_days_top_k, ranking.HOTTEST_DAYS_TOP_K_SQL, False),
    "wettest_locations_top_k": (catalog.wettest_locations_top_k,
                                ranking.WETTEST_LOCATIONS_TOP_K_SQL, False),
    "heat_wave_runs": (catalog.heat_wave_runs, ranking.HEAT_WAVE_RUNS_SQL, False),
    "dry_spells": (catalog.dry_spells, ranking.DRY_SPELLS_SQL, False),
    "degree_days_monthly": (catalog.degree_days_monthly, analytics.DEGREE_DAYS_MONTHLY_SQL, False),
    "precipitation_percentiles": (catalog.precipitation_percentiles,
                                  ranking.PRECIPITATION_PERCENTILES_SQL, False),
    "city_daily_means": (catalog.city_daily_means, analytics.CITY_DAILY_MEANS_SQL, False),
    "enrich_with_locations": (catalog.enrich_with_locations,
                              analytics.ENRICH_WITH_LOCATIONS_SQL, False),
    "location_summary": (catalog.location_summary, analytics.LOCATION_SUMMARY_SQL, False),
    "city_name_variants": (catalog.city_name_variants, analytics.CITY_NAME_VARIANTS_SQL, False),
    "forecast_fit": (catalog.forecast_fit, forecast.FORECAST_FIT_SQL, False),
    "forecast_predict": (catalog.forecast_predict, forecast.FORECAST_PREDICT_SQL_TEMPLATE.format(
        z=repr(forecast.normal_quantile(0.95))), False),
    "forecast_and_report": (catalog.forecast_and_report,
                            reports.FORECAST_AND_REPORT_SQL, False),
    "final_forecast_table": (catalog.final_forecast_table, reports.FINAL_FORECAST_TABLE_SQL, False),
    "forecast_report_wide": (catalog.forecast_report_wide,
                             reports.FORECAST_REPORT_WIDE_SQL_TEMPLATE.format(cities=CITIES_SQL),
                             False),
    "forecast_report_long": (catalog.forecast_report_long,
                             reports.FORECAST_REPORT_LONG_SQL_TEMPLATE.format(cities=CITIES_SQL),
                             False),
    "forecast_accuracy": (catalog.forecast_accuracy, reports.FORECAST_ACCURACY_SQL, False),
    "interval_coverage": (catalog.interval_coverage, reports.INTERVAL_COVERAGE_SQL, False),
    "consolidate_locations": (catalog.consolidate_locations, series.CONSOLIDATE_LOCATIONS_SQL, False),
    "clean_daily_series": (catalog.clean_daily_series, series.CLEAN_DAILY_SERIES_SQL, False),
    "spatial_outliers": (catalog.spatial_outliers, series.SPATIAL_OUTLIERS_SQL, False),
    "snapshot_key_collisions": (catalog.snapshot_key_collisions, quality.SNAPSHOT_KEY_COLLISIONS_SQL, False),
    "forecast_interval_width": (catalog.forecast_interval_width, reports.FORECAST_INTERVAL_WIDTH_SQL, False),
    "forecast_backtest": (catalog.forecast_backtest, backtest.FORECAST_BACKTEST_SQL, False),
    "forecast_skill_by_lead": (catalog.forecast_skill_by_lead, skill.FORECAST_SKILL_BY_LEAD_SQL, False),
    "detect_changes": (catalog.detect_changes, history.DETECT_CHANGES_SQL_TEMPLATE.format(
        t1=catalog.CHANGE_T1, t2=catalog.CHANGE_T2, num_days=90), False),
    "snapshot_history": (catalog.snapshot_history, history.SNAPSHOT_HISTORY_SQL, False),
    "snapshot_restart": (catalog.snapshot_restart, history.SNAPSHOT_HISTORY_SQL, False),
    "history_as_of": (catalog.history_as_of, history.HISTORY_AS_OF_SQL_TEMPLATE.format(
        t=catalog.HISTORY_AS_OF), False),
    "history_change_counts": (catalog.history_change_counts,
                              history.HISTORY_CHANGE_COUNTS_SQL, False),
    "check_observations": (catalog.check_observations, quality.CHECK_OBSERVATIONS_SQL, False),
    "transform_and_test": (catalog.transform_and_test, quality.CHECK_OBSERVATIONS_SQL, False),
    "validate_observations": (catalog.validate_observations,
                              quality.VALIDATE_OBSERVATIONS_SQL, False),
    "validate_locations": (catalog.validate_locations, quality.VALIDATE_LOCATIONS_SQL, False),
    "duplicate_locations": (catalog.duplicate_locations, quality.DUPLICATE_LOCATIONS_SQL, False),
    "exact_duplicate_rows": (catalog.exact_duplicate_rows, quality.EXACT_DUPLICATE_ROWS_SQL, False),
    "late_arrivals": (catalog.late_arrivals, quality.LATE_ARRIVALS_SQL, False),
    "revision_counts": (catalog.revision_counts, quality.REVISION_COUNTS_SQL, False),
    "load_volume_by_day": (catalog.load_volume_by_day, quality.LOAD_VOLUME_BY_DAY_SQL, False),
    "freshness_by_location": (catalog.freshness_by_location,
                              quality.FRESHNESS_BY_LOCATION_SQL_TEMPLATE.format(
                                  as_of=catalog.FRESHNESS_AS_OF), False),
    "dedupe_api_responses": (catalog.dedupe_api_responses, quality.DEDUPE_API_RESPONSES_SQL, False),
    "fetch_status_by_day": (catalog.fetch_status_by_day, quality.FETCH_STATUS_BY_DAY_SQL, False),
    "build_fetch_requests": (catalog.build_fetch_requests,
                             requests.BUILD_FETCH_REQUESTS_SQL_TEMPLATE.format(
                                 as_of=catalog.FETCH_AS_OF, num_days=90), False),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_statement(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    fn, sql, ordered = CASES[name]
    compare(fn(spark, data_dir), duck(data_dir), sql, ordered=ordered, rtol=1e-7, atol=1e-7)


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_approximate_counts_within_their_bounds(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    con = duck(data_dir)
    exact = dict(con.execute(ranking.APPROX_DISTINCT_LOCATIONS_PER_DAY_EXACT_SQL).fetchall())
    got = {r.date: r.locations for r in catalog.approx_distinct_locations_per_day(
        spark, data_dir).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)

    n = con.execute("SELECT count(*) FROM observations").fetchall()[0][0]
    counts = dict(con.execute("SELECT city, count(*) FROM observations GROUP BY city").fetchall())
    heavy = {r.city: r.row_count for r in catalog.approx_heavy_cities(spark, data_dir).collect()}
    assert all(c in heavy for c, k in counts.items() if k >= 0.01 * n)
    assert all(counts[c] >= 0.005 * n and abs(k - counts[c]) <= 0.001 * n
               for c, k in heavy.items())
