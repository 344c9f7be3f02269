"""Load drift, nearby estimates and the long table of variables against plain versions."""

import datetime as dt
import json
import math
import os
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from pyspark.sql import functions as F
from wxframe import schemas
from wxframe.operators import nearby
from wxframe.operators.current import current_observations
from wxframe.plans import catalog, jobs
from wxframe.sources.tables import VersionedTable, read_input

from .conftest import data_root


def test_drift_equals_the_exact_distance(spark):
    data = os.path.join(data_root(), "odd")
    got = {(r["load_day"], r["measure"]): r for r in catalog.load_drift(spark, data).collect()}
    rows = read_input(spark, data, "observations").toPandas()
    days = pd.to_datetime(rows["loaded_at"]).dt.date
    count = 0
    for measure in ("temp_max", "temp_min", "temp_mean", "precipitation"):
        loads = {day: v.dropna().to_numpy() for day, v in rows[measure].groupby(days)}
        for day, values in loads.items():
            before = [loads[d] for i in range(1, 29) if len(loads.get(d := day - dt.timedelta(days=i), ()))]
            if not len(values) or not before:
                continue
            count += 1
            past, row = np.sort(np.concatenate(before)), got[day, measure]
            at = np.concatenate([values, past])
            exact = abs(np.searchsorted(np.sort(values), at, side="right") / len(values) - np.searchsorted(past, at, side="right") / len(past)).max()
            assert (row["value_count"], row["reference_count"]) == (len(values), len(past))
            assert abs(row["distance"] - exact) <= 0.02
    assert count == len(got)


def test_a_load_in_another_unit_drifts(spark, scratch):
    rng = np.random.default_rng(4)      # made-up temperatures; the last day's are in Fahrenheit
    start = dt.datetime(2025, 3, 1, 6)

    def loads(days, fahrenheit):
        return spark.createDataFrame([
            (i, "Alpha", dt.date(2025, 3, 1), float(t * 1.8 + 32 if d in fahrenheit else t), None, None, None, start + dt.timedelta(days=d))
            for d in days for i, t in enumerate(rng.normal(12, 6, 400))], schemas.OBSERVATIONS)

    first = loads(range(9), ())
    assert jobs.load_drift(spark, first, scratch).table.where("drifted").count() == 0
    later = jobs.load_drift(spark, first.union(loads([9], (9,))), scratch).table
    assert [r["load_day"] for r in later.where("drifted").collect()] == [dt.date(2025, 3, 10)]
    assert VersionedTable(spark, f"{scratch}/sketches").read().count() == 10


def test_nearby_estimates_on_hidden_values(spark):
    data = os.path.join(data_root(), "sf0.01")
    current = current_observations(read_input(spark, data, "observations")).toPandas()
    places = read_input(spark, data, "locations").toPandas().dropna(subset=["latitude", "longitude"])
    places = places[places["latitude"].between(-90, 90) & places["longitude"].between(-180, 180) & ((places["latitude"] != 0) | (places["longitude"] != 0))]

    def km(a, b):
        p, q, u, v = map(math.radians, (a.latitude, b.latitude, a.longitude, b.longitude))
        half = math.sin((p - q) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((u - v) / 2) ** 2
        return 2 * 6371 * math.asin(min(1, math.sqrt(half)))

    rows = list(places.itertuples())
    near = {a.location_id: [b.location_id for b in rows if b.location_id != a.location_id and km(a, b) <= 50] for a in rows}
    spans = current.groupby("location_id")["date"].agg(["min", "max"])
    want, errors = {}, defaultdict(list)
    for target in ("temp_max", "temp_mean"):
        values = {(r[0], r[1]): r[2] for r in current[["location_id", "date", target]].dropna().itertuples(index=False)}
        known = {k for k in values if (k[0] + (k[1] - dt.date(1970, 1, 1)).days) % 10}
        for place, others in near.items():
            if place not in spans.index:
                continue
            for day in pd.date_range(*spans.loc[place]).date:
                count = sum((other, day) in known for other in others)
                if count and (place, day) not in known:
                    want[place, target, day] = (values.get((place, day)), count)
        means = pd.Series({k: values[k] for k in known if values[k] > -900}).groupby(level=0).mean()
        errors[target] = means
    got = {tuple(r)[:3]: r for r in catalog.fill_from_nearby(spark, data).collect()}
    assert {k: (r["actual"], r["nearby"]) for k, r in got.items()} == want
    for target, means in errors.items():
        hidden = [r for k, r in got.items() if k[1] == target and r["actual"] is not None and r["actual"] > -900]
        error = np.mean([abs(r["estimated"] - r["actual"]) for r in hidden])
        assert error <= 0.6 * np.mean([abs(means[r["location_id"]] - r["actual"]) for r in hidden])


def test_near_places_across_the_date_line_and_at_the_pole(spark):
    rows = [(1, 0.0, 179.9), (2, 0.1, -179.9), (3, 89.9, 10.0), (4, 89.9, -170.0), (5, 0.0, 0.0), (6, 0.0, 0.1), (7, 95.0, 0.0), (8, None, 1.0)]
    places = spark.createDataFrame([(i, None, lat, lon, None, None, None) for i, lat, lon in rows], schemas.LOCATIONS)
    assert {tuple(r)[:2] for r in nearby.near_places(places).collect()} == {(1, 2), (2, 1), (3, 4), (4, 3)}


def test_rows_of_a_large_city_grow_with_its_places_not_with_their_pairs(spark, monkeypatch):
    rng = np.random.default_rng(8)      # made-up places around one city, and their temperatures
    rows = [(i, None, 48 + lat, 11 + lon, 500.0 if i % 3 else None, None, None) for i, (lat, lon) in enumerate(rng.uniform(-0.3, 0.3, (2000, 2)).tolist())]
    assert nearby.near_groups(spark.createDataFrame(rows, schemas.LOCATIONS)).count() < 5 * len(rows)

    places = spark.createDataFrame(rows[:40], schemas.LOCATIONS)
    values = nearby.temperatures(spark.createDataFrame(
        [(i, dt.date(2025, 1, 1) + dt.timedelta(days=d), *([None, None] if rng.random() < 0.3 else [10 + i + rng.normal(), -999.0 if d % 9 == 0 else 5.0]))
         for i in range(40) for d in range(30)], "location_id long, date date, temp_max double, temp_mean double")).checkpoint()

    def found():
        return (sorted(tuple(r)[:2] for r in nearby.near_places(places).collect()),
                {tuple(r)[:5]: r["estimated"] for r in nearby.estimate_missing(values, nearby.near_groups(places)).collect()})

    pairs, estimates = found()
    assert len(set(pairs)) == len(pairs) > 500 and len(estimates) > 500
    monkeypatch.setattr(nearby, "GROUP", 7)
    assert found() == (pairs, pytest.approx(estimates))


def plain_variables(responses):
    rows = {}
    for r in sorted(responses, key=lambda r: (r["requested_at"], r["response_id"])):
        try:
            body = json.loads(r["body"]) if r["http_status"] == 200 else None
            daily = body["daily"]
            days = [dt.date.fromisoformat(d) for d in daily["time"] if len(d) == 10 or 1 / 0]
            assert isinstance(daily["time"], list)
        except (TypeError, ValueError, KeyError, AssertionError, ZeroDivisionError):
            continue
        for name, values in daily.items():
            if name != "time" and isinstance(values, list) and len(values) == len(days):
                unit = (body.get("daily_units") or {}).get(name)
                for day, v in zip(days, values, strict=True):
                    number = isinstance(v, int | float) and not isinstance(v, bool)
                    rows[r["location_id"], day, name] = (float(v) if number else None, v if isinstance(v, str) else None,
                                                         unit if isinstance(unit, str) else None, r["response_id"])
    return rows


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_long_table_equals_a_plain_loop(spark, folder):
    data = os.path.join(data_root(), folder)
    names = {r["api_name"] for r in read_input(spark, data, "daily_variables").collect()}
    want = plain_variables(read_input(spark, data, "variable_responses").collect())
    rows = catalog.ingest_all_variables(spark, data).collect()
    assert len(rows) == len(want)
    assert {(r[0], r[1], r[2]): (r["value"], r["text"], r["unit"], r["response_id"]) for r in rows} == want
    assert all(r["known"] == (r["variable"] in names) for r in rows)


def test_new_variables_load_and_odd_ones_are_set_aside(spark, scratch):
    # replies made up for the test
    good = {"daily": {"time": ["2025-01-01", "2025-01-02"], "dust": [1, "high"], "short": [1], "gone": None, "flags": [True, None]},
            "daily_units": {"dust": "mg", "flags": 3}}
    bodies = [json.dumps(good), json.dumps(good) + "x", '{"daily": {"time": ["2025-02-30"]}}', '{"daily": []}', '{"daily": {}}', None]
    rows = [(i, 7, dt.datetime(2025, 1, 3), 200, b) for i, b in enumerate(bodies)] + [(9, 7, dt.datetime(2025, 1, 3), 429, json.dumps(good))]
    variables = read_input(spark, os.path.join(data_root(), "sf0.001"), "daily_variables")
    got = jobs.ingest_all_variables(spark, spark.createDataFrame(rows, schemas.VARIABLE_RESPONSES), variables, scratch).table
    day = [dt.date(2025, 1, 1), dt.date(2025, 1, 2)]
    assert sorted(map(tuple, got.drop("known").collect()), key=str) == sorted([
        (7, day[0], "dust", 1.0, None, "mg", 0), (7, day[1], "dust", None, "high", "mg", 0),
        (7, day[0], "flags", None, None, None, 0), (7, day[1], "flags", None, None, None, 0)], key=str)
    rejects = {(r["response_id"], r["variable"]): r["reason"] for r in VersionedTable(spark, f"{scratch}/rejects").read().collect()}
    assert rejects == {(0, "short"): "not_as_long_as_time", (0, "gone"): "not_as_long_as_time", (1, None): "not_json", (2, None): "bad_date",
                       (3, None): "no_daily", (4, None): "no_time", (5, None): "not_json", (9, None): "http_status"}
    unlisted = VersionedTable(spark, f"{scratch}/unlisted").read()
    assert {r["variable"] for r in unlisted.select(F.col("variable")).collect()} == {"dust", "flags"}
