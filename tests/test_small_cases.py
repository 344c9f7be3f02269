"""Small hand-built cases with known answers: NULLs, gaps, partial frames,
unfittable series, overlapping actuals and forecasts, snapshot transitions."""

import datetime as dt
import math
import os

import pytest

from wxframe import schemas
from wxframe.operators import analytics, forecast, history, reports
from wxframe.operators.current import current_observations
from wxframe.plans import jobs
from wxframe.sources.tables import read_input

from .conftest import data_root

D = dt.date
T = dt.datetime


def canon(rows):
    """Rows in a fixed order, NULLs first."""
    return sorted(rows, key=lambda r: tuple((v is not None, v if v is not None else 0)
                                            for v in r))


def obs_rows(spark, rows):
    """Rows of (location_id, city, date, tmax, tmin, tmean, precip, loaded_at)."""
    return spark.createDataFrame(rows, schemas.OBSERVATIONS)


ROLLING = [
    # location 1 has a gap after 6 January; location 2 has only NULL measures
    (1, "A", D(2026, 1, 1), 15.0, 7.0, 10.0, 0.0),
    (1, "A", D(2026, 1, 2), 17.0, 9.0, 12.0, 1.0),
    (1, "A", D(2026, 1, 3), 19.0, None, None, 2.0),
    (1, "A", D(2026, 1, 4), 21.0, 13.0, 16.0, None),
    (1, "A", D(2026, 1, 5), 23.0, 15.0, 18.0, 0.0),
    (1, "A", D(2026, 1, 6), 25.0, 17.0, 20.0, 0.0),
    (1, "A", D(2026, 1, 9), 27.0, 19.0, 22.0, 4.0),
    (1, "A", D(2026, 1, 10), 29.0, 21.0, 24.0, 0.5),
    (2, "B", D(2026, 1, 1), None, None, None, None),
]


def rolling_frame(spark):
    load = T(2026, 1, 11, 3)
    return obs_rows(spark, [r + (load,) for r in ROLLING])


def test_rolling_metrics_use_rows_not_days(spark):
    out = analytics.weather_analytics(current_observations(rolling_frame(spark)))
    got = {(r.location_id, r.date): (r.moving_avg_temp, r.rolling_precipitation)
           for r in out.collect()}
    want_avg = [10, 11, 11, 12.6667, 14, 15.2, 16.3333, 18.6667]
    want_sum = [0, 1, 3, 3, 3, 3, 7, 7.5]
    dates = [r[2] for r in ROLLING if r[0] == 1]
    for d, a, s in zip(dates, want_avg, want_sum):
        assert got[(1, d)][0] == pytest.approx(a, abs=1e-4)
        assert got[(1, d)][1] == pytest.approx(s, abs=1e-9)
    assert got[(2, D(2026, 1, 1))] == (None, None)


def test_summary_uses_midrange_not_mean_temperature(spark):
    out = {r.city: r for r in analytics.weather_summary(
        current_observations(rolling_frame(spark))).collect()}
    a = out["A"]
    assert a.total_records == 8
    assert a.avg_max_temp == pytest.approx(22)
    assert a.avg_min_temp == pytest.approx(14.4286, abs=1e-4)
    assert a.avg_mean_temp == pytest.approx(18.4286, abs=1e-4)
    assert a.total_precipitation == pytest.approx(7.5)
    b = out["B"]
    assert (b.total_records, b.avg_max_temp, b.avg_mean_temp, b.total_precipitation) == \
        (1, None, None, None)


def test_summary_without_min_column_gives_null_min(spark):
    cur = current_observations(rolling_frame(spark)).drop("temp_min")
    a = [r for r in analytics.weather_summary(cur).collect() if r.city == "A"][0]
    assert a.avg_min_temp is None and a.avg_mean_temp is None


def test_current_rows_merge_latest_load_and_ignore_nan(spark):
    t1, t2 = T(2026, 1, 2, 3), T(2026, 1, 9, 3)
    rows = [
        (1, "A", D(2026, 1, 1), 10.0, None, 5.0, 1.0, t1),
        (1, "A", D(2026, 1, 1), 12.0, None, float("nan"), None, t2),   # revision
        (1, "a", D(2026, 1, 1), float("nan"), 3.0, 4.0, None, t2),     # same load, merged
        (1, "A", D(2026, 1, 1), 12.0, None, float("nan"), None, t2),   # repeated row
    ]
    [r] = current_observations(obs_rows(spark, rows)).collect()
    # NaN counts as NULL; the latest load wins whole, even where it has no value
    assert (r.city, r.temp_max, r.temp_min, r.temp_mean, r.precipitation, r.loaded_at) == \
        ("a", 12.0, 3.0, 4.0, None, t2)


def series_frame(spark, values, start=D(2026, 1, 1), location=1):
    rows = [(location, "temp_max", start + dt.timedelta(days=i), None if v is None else float(v))
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "location_id long, target string, ds date, y double")


def test_forecast_matches_worked_example(spark):
    models = forecast.fit_trends(series_frame(spark, [10, 12, 11, 15, 17]))
    [m] = models.collect()
    assert m.status == "ok" and m.slope == pytest.approx(1.7)
    assert m.syy - m.slope * m.sxy == pytest.approx(5.1)
    fc = {r.ts.date(): r for r in forecast.predict(models).collect()}
    assert len(fc) == 7
    for day, f, lo, hi in [(D(2026, 1, 6), 18.1, 14.3968, 21.8032),
                           (D(2026, 1, 7), 19.8, 15.5239, 24.0761),
                           (D(2026, 1, 12), 28.3, 20.5068, 36.0932)]:
        assert fc[day].forecast == pytest.approx(f, abs=1e-9)
        assert fc[day].lower_bound == pytest.approx(lo, abs=1e-4)
        assert fc[day].upper_bound == pytest.approx(hi, abs=1e-4)


def test_wider_level_widens_interval(spark):
    models = forecast.fit_trends(series_frame(spark, [10, 12, 11, 15, 17]))
    f95 = forecast.predict(models, level=0.95).orderBy("ts").collect()
    f99 = forecast.predict(models, level=0.99).orderBy("ts").collect()
    for a, b in zip(f95, f99):
        assert b.lower_bound < a.lower_bound <= a.forecast <= a.upper_bound < b.upper_bound


def test_constant_series_has_zero_width_bounds(spark):
    fc = forecast.predict(forecast.fit_trends(series_frame(spark, [4.0] * 6))).collect()
    assert len(fc) == 7
    for r in fc:
        assert r.forecast == pytest.approx(4.0) and r.lower_bound == pytest.approx(4.0)
        assert r.upper_bound == pytest.approx(4.0)


def test_unfittable_series_are_skipped_with_status(spark):
    two = series_frame(spark, [1.0, 2.0], location=1)
    nulls = series_frame(spark, [None, None, None], location=2)
    models = forecast.fit_trends(two.unionByName(nulls))
    got = {r.location_id: r for r in models.collect()}
    assert got[1].status == "too_few_points" and got[1].slope is None
    assert got[2].status == "too_few_points" and got[2].n == 0 and got[2].t_mean is None
    assert forecast.predict(models).count() == 0
    with pytest.raises(Exception):
        forecast.predict(models, on_error="abort").collect()


def test_three_points_on_one_date_have_no_time_spread(spark):
    rows = [(1, "temp_max", D(2026, 1, 1), v) for v in (1.0, 2.0, 3.0)]
    s = spark.createDataFrame(rows, "location_id long, target string, ds date, y double")
    [m] = forecast.fit_trends(s).collect()
    assert m.status == "no_time_spread" and m.slope is None


def test_fold_of_actuals_and_forecasts(spark):
    load = T(2026, 1, 5)
    cur = current_observations(obs_rows(spark, [
        (1, "A", D(2026, 1, 1), 20.0, None, None, 0.0, load),
        (1, "A", D(2026, 1, 1), 20.0, None, None, 0.0, load),
        (1, "A", D(2026, 1, 2), None, None, None, 1.0, load),
        (2, "C", D(2026, 1, 1), 5.0, None, None, 0.0, load),
    ]))
    fc = spark.createDataFrame([
        (1, "temp_max", T(2026, 1, 2), 21.0, 20.0, 22.0),
        (1, "temp_max", T(2026, 1, 3), 22.0, 21.0, 23.0),
        (1, "precipitation", T(2026, 1, 3), 0.5, 0.0, 1.0),
    ], schemas.FORECASTS)
    final = {(r.da.date(), r.location_id): r for r in
             reports.final_forecast_table(cur, fc).collect()}
    assert len(final) == 4
    r3 = final[(D(2026, 1, 3), 1)]
    assert (r3.temp_max, r3.precipitation, r3.temp_max_forecast, r3.precipitation_forecast,
            r3.city) == (None, None, 22.0, 0.5, "A")
    r2 = final[(D(2026, 1, 2), 1)]
    assert (r2.temp_max, r2.precipitation, r2.temp_max_forecast) == (None, 1.0, 21.0)
    wide = reports.forecast_report_wide(cur, fc, ["A"]).collect()
    assert len(wide) == 3 and [r.da for r in wide] == sorted([r.da for r in wide], reverse=True)
    long = reports.forecast_report_long(cur, fc, ["A"]).collect()
    assert len(long) == 5


def test_snapshot_transitions(spark):
    t1, t2 = T(2026, 2, 1), T(2026, 2, 2)
    at_t1 = {1: (20, 15, 0), 2: (21, 16, 0), 3: (22, 17, 0), 4: (23, 18, 0), 5: (24, 19, None)}
    at_t2 = {2: (21, 16, 0), 3: (25, 17, 0), 4: (24, 19, 0), 5: (24, 19, 2), 6: (25, 20, 0)}

    def rows(batch, t):
        return [(1, "A", D(2026, 1, d), float(v[0]), None, float(v[1]),
                 None if v[2] is None else float(v[2]), t) for d, v in batch.items()]

    obs = obs_rows(spark, rows(at_t1, t1) + rows(at_t2, t2))
    hist = history.snapshot_history(obs).collect()
    assert len(hist) == 8 and sum(r.valid_to is None for r in hist) == 6
    by_day = {}
    for r in hist:
        by_day.setdefault(r.date.day, []).append(r)
    assert [r.temp_max for r in by_day[3]] == [22.0]
    assert sorted((r.valid_from, r.valid_to) for r in by_day[4]) == [(t1, t2), (t2, None)]
    assert sorted((r.valid_from, r.valid_to) for r in by_day[5]) == [(t1, t2), (t2, None)]
    assert [(r.valid_from, r.valid_to) for r in by_day[1]] == [(t1, None)]
    # applying the second batch again changes nothing
    h = spark.createDataFrame(hist, schemas.HISTORY)
    again = history.apply_loads(h, history.load_batches(obs_rows(spark, rows(at_t2, t2))))
    assert canon(again.collect()) == canon(hist)
    # incremental application equals the full replay
    h1 = history.snapshot_history(obs_rows(spark, rows(at_t1, t1)))
    inc = history.apply_loads(h1, history.load_batches(obs_rows(spark, rows(at_t2, t2))))
    assert canon(inc.collect()) == canon(hist)


def test_detect_changes_labels(spark):
    t1, t2 = T(2026, 1, 10), T(2026, 1, 20)
    obs = obs_rows(spark, [
        (1, "A", D(2026, 1, 5), 1.0, None, 1.0, 0.0, t1),          # absent at t2 (window)
        (1, "A", D(2026, 1, 9), 1.0, None, 1.0, 0.0, t1),
        (1, "A", D(2026, 1, 9), 9.0, None, 1.0, 0.0, t2),          # temp_max only: unchanged
        (1, "A", D(2026, 1, 8), 1.0, None, 1.0, None, t1),
        (1, "A", D(2026, 1, 8), 1.0, None, 1.0, 3.0, t2),          # null -> value: changed
        (1, "A", D(2026, 1, 15), 1.0, None, 1.0, 0.0, t2),         # new
    ])
    got = {r.date.day: r.change for r in history.detect_changes(obs, t1, t2, 14).collect()}
    assert got == {5: "absent", 9: "unchanged", 8: "changed", 15: "new"}


def test_results_do_not_depend_on_partitioning(spark):
    base = rolling_frame(spark)
    a = analytics.weather_analytics(current_observations(base)).collect()
    b = analytics.weather_analytics(current_observations(base.repartition(7))).collect()
    assert canon(a) == canon(b)


def test_percentiles_are_nearest_rank(spark):
    from wxframe.operators.ranking import precipitation_percentiles
    vals = [0.0, 0.0, 0.5, 1.0, 2.0, 2.0, 3.5, 7.0, 8.0, 10.0, 11.0]
    rows = [(1, "A", D(2026, 1, 1) + dt.timedelta(days=i), None, None, None, v, T(2026, 2, 1))
            for i, v in enumerate(vals)]
    rows.append((2, "B", D(2026, 1, 1), None, None, None, None, T(2026, 2, 1)))
    got = {r.city: r for r in precipitation_percentiles(
        current_observations(obs_rows(spark, rows))).collect()}
    s = sorted(vals)
    n = len(s)
    assert got["A"].n == n
    assert got["A"].p50 == s[math.ceil(0.5 * n) - 1]
    assert got["A"].p90 == s[math.ceil(0.9 * n) - 1]
    assert (got["B"].n, got["B"].p50, got["B"].p90) == (0, None, None)


def test_point_in_time_from_loads_equals_from_history(spark):
    obs = read_input(spark, os.path.join(data_root(), "odd"), "observations")
    full = history.snapshot_history(obs)
    for t in ("2022-03-01 00:00:00", "2024-06-30 12:00:00", "2030-01-01 00:00:00"):
        a = history.history_as_of(full, t)
        b = history.history_as_of_loads(obs, t)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_a_failed_data_test_fails_the_run_on_request(spark):
    row = (1, "A", D(2026, 1, 1), 15.0, 7.0, 10.0, 0.0, T(2026, 1, 2))
    sound, repeated = obs_rows(spark, [row]), obs_rows(spark, [row, row])
    assert jobs.transform_and_test(spark, sound, raise_on_failure=True).where("not passed").count() == 0
    assert jobs.transform_and_test(spark, repeated).where("not passed").count() == 1
    with pytest.raises(RuntimeError, match="data tests failed: .*unique"):
        jobs.transform_and_test(spark, repeated, raise_on_failure=True)
