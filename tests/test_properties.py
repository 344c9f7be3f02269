"""Random inputs against plain-Python and numpy versions of the rules."""

import datetime as dt
import math
from statistics import NormalDist

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from wxframe import schemas
from wxframe.operators import forecast, history
from wxframe.operators.current import current_observations

T0 = dt.datetime(2026, 1, 1)

value = st.one_of(st.none(), st.just(float("nan")), st.sampled_from([0.0, 1.5, 2.0, -3.0]))
row = st.tuples(
    st.integers(1, 3),                        # location
    st.sampled_from(["A", "a", None]),        # city
    st.integers(0, 3),                        # day
    value, value, value, value,               # measures
    st.integers(0, 4),                        # load hour
)


def to_rows(raw):
    return [(loc, city, dt.date(2026, 1, 1) + dt.timedelta(days=d), tmax, tmin, tmean, pr,
             T0 + dt.timedelta(hours=h)) for loc, city, d, tmax, tmin, tmean, pr, h in raw]


def clean(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


def largest(vals):
    vals = [v for v in vals if v is not None]
    return max(vals) if vals else None


def merged_loads(rows):
    """{key: {load_time: merged row}} with NaN as NULL."""
    out = {}
    for loc, city, d, *m, t in rows:
        out.setdefault((loc, d), {}).setdefault(t, []).append((city, *[clean(v) for v in m]))
    return {k: {t: tuple(largest(col) for col in zip(*rs)) for t, rs in loads.items()}
            for k, loads in out.items()}


def brute_current(rows):
    res = set()
    for (loc, d), loads in merged_loads(rows).items():
        t = max(loads)
        city, tmax, tmin, tmean, pr = loads[t]
        res.add((loc, city, d, tmax, tmin, tmean, pr, t))
    return res


def brute_history(rows):
    """Apply each load time in order, as the snapshot rules say."""
    loads = merged_loads(rows)
    versions = []
    for (loc, d), by_time in loads.items():
        open_v = None
        for t in sorted(by_time):
            city, tmax, tmin, tmean, pr = by_time[t]
            if open_v is None or (open_v["tmean"], open_v["pr"]) != (tmean, pr):
                if open_v is not None:
                    open_v["to"] = t
                open_v = {"loc": loc, "d": d, "city": city, "tmax": tmax, "tmean": tmean,
                          "pr": pr, "from": t, "to": None}
                versions.append(open_v)
    return {(v["loc"], v["city"], v["d"], v["tmax"], v["tmean"], v["pr"], v["from"], v["to"])
            for v in versions}


def spark_rows(df):
    return {tuple(clean(v) for v in r) for r in df.collect()}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=25))
def test_current_rows_and_history_match_the_rules(spark, raw):
    rows = to_rows(raw)
    obs = spark.createDataFrame(rows, schemas.OBSERVATIONS)
    assert spark_rows(current_observations(obs)) == brute_current(rows)
    hist = history.snapshot_history(obs)
    assert spark_rows(hist) == brute_history(rows)
    # every key has exactly one open version
    open_per_key = hist.where("valid_to IS NULL").groupBy("location_id", "date").count()
    assert open_per_key.where("count != 1").count() == 0


def test_forecasts_match_numpy_least_squares(spark):
    """Random series with gaps and NULLs: slope, forecasts and bounds equal a
    direct least-squares computation."""
    rng = np.random.default_rng(11)
    rows, series = [], {}
    for loc in range(1, 25):
        n = int(rng.integers(0, 40))
        days = np.sort(rng.choice(400, size=n, replace=False))
        ys = rng.normal(10, 5, n) + 0.05 * days
        ys[rng.random(n) < 0.15] = np.nan
        for d, y in zip(days, ys):
            rows.append((loc, "temp_max", dt.date(2024, 1, 1) + dt.timedelta(days=int(d)),
                         None if np.isnan(y) else float(y)))
        series[loc] = [(int(d), y) for d, y in zip(days, ys) if not np.isnan(y)]
    df = spark.createDataFrame(rows, "location_id long, target string, ds date, y double")
    models = {r.location_id: r for r in forecast.fit_trends(df).collect()}
    fc = {}
    for r in forecast.predict(forecast.fit_trends(df)).collect():
        fc.setdefault(r.location_id, []).append(r)
    z = NormalDist().inv_cdf(0.975)
    epoch = (dt.date(2024, 1, 1) - dt.date(1970, 1, 1)).days
    for loc, pts in series.items():
        m = models.get(loc)
        if len(pts) < 3:
            assert (m is None or m.status == "too_few_points") and loc not in fc
            continue
        t = np.array([epoch + d for d, _ in pts], dtype=float)
        y = np.array([v for _, v in pts])
        slope, intercept = np.polyfit(t, y, 1)
        resid = y - (slope * t + intercept)
        sigma = math.sqrt(max((resid ** 2).sum(), 0) / (len(t) - 2))
        assert m.status == "ok" and m.slope == pytest.approx(slope, rel=1e-7, abs=1e-9)
        last = t.max()
        got = sorted(fc[loc], key=lambda r: r.ts)
        assert len(got) == 7
        for h, r in enumerate(got, start=1):
            t0 = last + h
            f = slope * t0 + intercept
            half = z * sigma * math.sqrt(1 + 1 / len(t) + (t0 - t.mean()) ** 2
                                         / ((t - t.mean()) ** 2).sum())
            assert r.forecast == pytest.approx(f, rel=1e-7, abs=1e-7)
            assert r.lower_bound == pytest.approx(f - half, rel=1e-7, abs=1e-7)
            assert r.upper_bound == pytest.approx(f + half, rel=1e-7, abs=1e-7)
