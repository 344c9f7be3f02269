"""The seasonal forecaster on held-out days."""

import os

import numpy as np
import pytest

from pyspark.sql import functions as F
from wxframe.operators import forecast, seasonal
from wxframe.operators.current import current_observations
from wxframe.plans import catalog, jobs
from wxframe.sources.tables import read_input

from .conftest import data_root


@pytest.fixture(scope="module")
def proof(spark):
    data = os.path.join(data_root(), "sf0.01")
    return catalog.calibrated_forecasts(spark, data).cache()


def training_points(spark, folder):
    series = forecast.training_series(current_observations(read_input(spark, os.path.join(data_root(), folder), "observations")))
    points = series.where("y is not null").toPandas()
    points["ds"] = points["ds"].astype("datetime64[s]")
    age = (points.groupby(["location_id", "target"])["ds"].transform("max") - points["ds"]).dt.days
    return points[age >= 28], points[age < 28]


def test_errors_beat_the_trend_and_bounds_hold(spark, proof):
    train, _ = training_points(spark, "sf0.01")
    got = proof.toPandas()
    lines = {}
    for key, points in train.groupby(["location_id", "target"]):
        day = points["ds"].astype("int64") / 86400
        lines[key] = (len(points), np.polyfit(day - 19000, points["y"], 1) if len(points) > 2 else None)
    got["n"] = [lines[k][0] for k in zip(got["location_id"], got["target"], strict=True)]
    day = got["date"].astype("datetime64[s]").astype("int64") / 86400 - 19000
    got = got.assign(day=day)[got["actual"] > -900]
    for target, most in (("temp_max", 0.5), ("precipitation", 1.2)):
        rows = got[got["target"] == target]
        inside = rows["actual"].between(rows["lower_bound"], rows["upper_bound"])
        assert 0.92 <= inside.mean() <= 0.98 and inside[rows["n"] < 60].mean() >= 0.85
        long = rows[rows["n"] >= 365]
        trend = [np.polyval(lines[k][1], d) for *k, d in zip(long["location_id"], long["target"], long["day"], strict=True) for k in [tuple(k)]]
        assert abs(long["forecast"] - long["actual"]).mean() <= most * abs(trend - long["actual"]).mean()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_held_out_point_gets_finite_forecasts(spark, folder):
    train, held_out = training_points(spark, folder)
    known = set(zip(train["location_id"], train["target"], strict=True))
    want = sorted((a, b, str(c)[:10]) for a, b, c in zip(held_out["location_id"], held_out["target"], held_out["ds"], strict=True) if (a, b) in known)
    rows = catalog.calibrated_forecasts(spark, os.path.join(data_root(), folder)).collect()
    assert sorted((r["location_id"], r["target"], str(r["date"])) for r in rows) == want
    assert all(-1e4 < r["lower_bound"] <= r["forecast"] <= r["upper_bound"] < 1e4 for r in rows)


def test_held_out_values_do_not_reach_the_forecasts(spark, scratch):
    data = os.path.join(data_root(), "sf0.001")
    observations, places = read_input(spark, data, "observations"), read_input(spark, data, "locations")
    last = observations.where("temp_max is not null").groupBy("location_id").agg(F.max("date").alias("last"))
    late = F.datediff("last", "date") < 20
    changed = observations.join(last, "location_id").withColumn(
        "temp_max", F.when(late, F.col("temp_max") * 0 + 77).otherwise(F.col("temp_max"))).drop("last")
    before, after = (jobs.seasonal_forecasts(spark, o, places, f"{scratch}/{i}").table.where("target = 'temp_max'").orderBy("location_id", "ds")
                     .select("forecast", "lower_bound", "upper_bound").toPandas().to_numpy() for i, o in enumerate((observations, changed)))
    assert len(before) and np.allclose(before, after)
    ahead = jobs.VersionedTable(spark, f"{scratch}/0/forecasts").read()
    assert ahead.groupBy("location_id", "target").count().where("count != 7").count() == 0


def test_no_observations(spark, scratch):
    data = os.path.join(data_root(), "sf0.001")
    empty = read_input(spark, data, "observations").limit(0)
    assert jobs.seasonal_forecasts(spark, empty, read_input(spark, data, "locations"), scratch).table.count() == 0
    assert seasonal.aged_points(current_observations(empty)).count() == 0
