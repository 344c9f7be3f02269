"""Seasonal forecasts for every location and target, with bounds learned from past errors.

Each series follows a yearly curve of sines and cosines.  A long series shows its own curve.
A short one cannot, so its coefficients are drawn towards those expected at its latitude and
elevation, which a regression shared by all series learns.  The fewer points a series has and
the more alike places are, the stronger the pull.

Everything is fitted from one small matrix of sums per series, which Spark merges across
tasks; no step needs a series as a whole, and the same sums serve several fits:

* ``proof``: without the series' last four weeks, which are held out to prove the forecasts;
* ``now``: with all points, to forecast the days to come;
* one fit for each amount of history, made four weeks earlier.  Their errors in the four
  weeks that followed give the bounds for series with as much history (a conformal forecast).
"""

from __future__ import annotations

from collections.abc import Iterator
from math import pi

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxframe.operators.forecast import training_series

HARMONICS = 2
TERMS = 1 + 2 * HARMONICS
# Days held out at the end of each series, and before them the days that measure errors.
HELD_OUT = 28
# Days of history for which errors are measured.
HISTORIES = (0, 14, 45, 120, 270, 100_000)
# Values at or below this are a station's code for "no value".
NO_VALUE = -900.0
# Targets that have a smallest value.
FLOORS = {"precipitation": 0.0}
SERIES = ("location_id", "target")

SUMS = "sums array<struct<band: int, products: array<double>>>"
MODEL = ("location_id long, target string, located boolean, n long, last_ds date, history int, "
         "proof array<double>, now array<double>, past array<array<double>>")


def _terms(day: Column) -> list[Column]:
    angle = F.unix_date(day) * F.lit(2 * pi / 365.2425)
    return [F.lit(1.0), *(f(angle * k) for k in range(1, HARMONICS + 1) for f in (F.sin, F.cos))]


def _curve(coefficients: Column, day: Column) -> Column:
    return sum((coefficients[i] * term for i, term in enumerate(_terms(day))), F.lit(0.0))


def aged_points(current: DataFrame) -> DataFrame:
    """The series' points with ``age``, the days before the series' last point."""
    points = training_series(current).where(F.col("y").isNotNull())
    return points.withColumn("last_ds", F.max("ds").over(Window.partitionBy(*SERIES))).withColumn(
        "age", F.datediff("last_ds", "ds"))


def series_sums(points: DataFrame, locations: DataFrame) -> DataFrame:
    """One row per series: its sums of products by age, and what the catalogue says of its place."""
    values = [*_terms(F.col("ds")), F.col("y")]
    products = [F.sum(a * b) for i, a in enumerate(values) for b in values[i:]]
    starts = [HELD_OUT, *(2 * HELD_OUT + days for days in HISTORIES[:-1])]
    band = sum(((F.col("age") >= s).cast("int") for s in starts), F.lit(0))
    bands = points.where(F.col("y") > NO_VALUE).groupBy(*SERIES, band.alias("band")).agg(F.array(*products).alias("products"))
    sums = bands.groupBy(*SERIES).agg(F.collect_list(F.struct("band", "products")).alias("sums"))
    spans = points.groupBy(*SERIES).agg(F.max("ds").alias("last_ds"), F.count_if(F.col("age") >= HELD_OUT).alias("n"))
    lat, lon = F.col("latitude"), F.col("longitude")
    located = lat.between(-90, 90) & lon.between(-180, 180) & ((lat != 0) | (lon != 0))
    places = locations.groupBy("location_id").agg(
        F.max(F.when(located, lat)).alias("latitude"), F.max(F.when(~F.isnan("elevation"), F.col("elevation"))).alias("elevation"))
    return (spans.join(sums, list(SERIES), "left").join(places, "location_id", "left")
            .select(*SERIES, "n", "last_ds", "latitude", "elevation", "sums"))


def _matrices(pdf: pd.DataFrame) -> np.ndarray:
    """Sums of products as symmetric matrices, by series and band."""
    out = np.zeros((len(pdf), len(HISTORIES) + 1, TERMS + 1, TERMS + 1))
    row, column = np.triu_indices(TERMS + 1)
    for i, sums in enumerate(pdf["sums"]):
        for found in sums if sums is not None else ():
            out[i, found["band"], row, column] = out[i, found["band"], column, row] = found["products"]
    return out


def _places(pdf: pd.DataFrame) -> np.ndarray:
    """What a place's curve may depend on; zeros where the catalogue has nothing."""
    located = pdf["latitude"].notna().to_numpy(float)
    lat = pdf["latitude"].fillna(0.0).to_numpy(float) / 45
    return np.stack([located, 1 - located, lat, abs(lat), lat * lat, pdf["elevation"].fillna(0.0).to_numpy(float) / 1000], axis=1)


def _solve(sums: np.ndarray, expected: np.ndarray, pull: np.ndarray) -> np.ndarray:
    """Coefficients from sums, drawn to the expected ones as by ``pull`` points."""
    own, target = sums[:, :TERMS, :TERMS], sums[:, :TERMS, TERMS]
    return np.linalg.solve(own + pull[:, :, None] * np.eye(TERMS), (target + pull * expected)[:, :, None])[:, :, 0]


def shared_curve(sums: DataFrame) -> dict[str, np.ndarray]:
    """For each target, the coefficients expected of a place: a matrix over ``_places``."""
    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            total, place = _matrices(pdf)[:, 1:].sum(axis=1), _places(pdf)
            both = np.einsum("sij,sp,sq->sipjq", total[:, :TERMS, :TERMS], place, place).reshape(len(pdf), -1)
            right = np.einsum("si,sp->sip", total[:, :TERMS, TERMS], place).reshape(len(pdf), -1)
            for target in pdf["target"].unique():
                values = np.hstack([both, right])[(pdf["target"] == target).to_numpy()].sum(axis=0)
                yield pd.DataFrame({"target": target, "at": np.arange(len(values)), "value": values})

    rows = sums.mapInPandas(add_up, "target string, at int, value double").groupBy("target", "at").agg(
        F.sum("value").alias("value")).toPandas()
    out = {}
    for target, values in rows.sort_values("at").groupby("target")["value"]:
        size = round((-1 + (1 + 4 * len(values)) ** 0.5) / 2)
        left, right = values.to_numpy()[:size * size].reshape(size, size), values.to_numpy()[size * size:]
        out[target] = np.linalg.solve(left + np.eye(size), right).reshape(TERMS, -1)
    return out


def pull_of_places(sums: DataFrame, shared: dict[str, np.ndarray], least: int = 180) -> dict[tuple[str, bool], np.ndarray]:
    """How many points the expected coefficients are worth, by target and whether the place is located.

    This is the noise of single points over the variance between places, as the series with
    ``least`` points or more show it; where there are none, the expected curve is worth one point."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            pdf = pdf[pdf["n"] >= least]
            total = _matrices(pdf)[:, 1:].sum(axis=1)
            fits = total[:, 0, 0] >= least
            pdf, total = pdf[fits], total[fits]
            expected = np.array([shared[t] @ p for t, p in zip(pdf["target"], _places(pdf), strict=True)]).reshape(-1, TERMS)
            own = _solve(total, expected, np.full((len(pdf), TERMS), 1e-6))
            noise = (total[:, TERMS, TERMS] - (own * total[:, :TERMS, TERMS]).sum(axis=1)) / (total[:, 0, 0] - TERMS)
            by_chance = noise[:, None] * np.diagonal(np.linalg.pinv(total[:, :TERMS, :TERMS]), axis1=1, axis2=2)
            yield pd.DataFrame({"target": pdf["target"], "located": pdf["latitude"].notna(), "noise": noise,
                                **{f"c{i}": ((own - expected) ** 2 - by_chance)[:, i] for i in range(TERMS)}})

    columns = ["noise", *(f"c{i}" for i in range(TERMS))]
    rows = sums.mapInPandas(compare, "target string, located boolean, " + ", ".join(f"{c} double" for c in columns))
    # medians, as a few places have wrong coordinates; of squared normal errors it is 0.455 of the mean
    middle = rows.groupBy("target", "located").agg(*[F.median(c).alias(c) for c in columns]).collect()
    return {(r["target"], r["located"]): np.array([min(max(r["noise"] * 0.455 / max(r[c], 1e-9), 0.01), 1000.0) for c in columns[1:]])
            for r in middle}


def fit_curves(sums: DataFrame, shared: dict[str, np.ndarray], pull: dict[tuple[str, bool], np.ndarray]) -> DataFrame:
    """The model table: each series' coefficients with all its points, without the last four weeks, and for
    each amount of history.  ``history`` says which of those the series itself has."""
    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            located = pdf["latitude"].notna()
            expected = np.array([shared[t] @ p if t in shared else np.zeros(TERMS)
                                 for t, p in zip(pdf["target"], _places(pdf), strict=True)]).reshape(-1, TERMS)
            pulls = np.array([pull.get(key, np.ones(TERMS)) for key in zip(pdf["target"], located, strict=True)]).reshape(-1, TERMS)
            by_band = _matrices(pdf)
            past = [_solve(by_band[:, 2:2 + i].sum(axis=1), expected, pulls) for i in range(len(HISTORIES))]
            known = by_band[:, 1:, 0, 0].sum(axis=1)
            yield pd.DataFrame({
                "location_id": pdf["location_id"], "target": pdf["target"], "located": located, "n": pdf["n"], "last_ds": pdf["last_ds"],
                "history": np.searchsorted([*HISTORIES[1:-1], 365], known, side="right"),
                "proof": list(_solve(by_band[:, 1:].sum(axis=1), expected, pulls)),
                "now": list(_solve(by_band.sum(axis=1), expected, pulls)), "past": list(np.stack(past, axis=1).tolist())})

    return sums.mapInPandas(fit, MODEL)


def _floored(value: Column, otherwise: Column | None = None) -> Column:
    """``value``, but not below the target's smallest value; with ``otherwise``, that for all other targets."""
    out = value if otherwise is None else otherwise
    for target, least in FLOORS.items():
        out = F.when(F.col("target") == target, F.greatest(value, F.lit(least))).otherwise(out)
    return out


def past_errors(points: DataFrame, models: DataFrame) -> DataFrame:
    """Errors of forecasts with each amount of history: ``low`` and ``high`` leave out 2 % of them on either
    side, ``top`` 4.5 % above, by target, whether the place is located and ``history``."""
    measured = points.where(F.col("age").between(HELD_OUT, 2 * HELD_OUT - 1) & (F.col("y") > NO_VALUE)).select(*SERIES, "ds", "y")
    long_enough = models.where(F.col("history") == len(HISTORIES) - 1).select(*SERIES, "located", F.posexplode("past").alias("history", "past"))
    forecasts = measured.join(long_enough, list(SERIES))
    error = F.col("y") - _floored(_curve(F.col("past"), F.col("ds")))
    cut = F.percentile_approx(error, [0.02, 0.98, 0.955], 10_000)
    return forecasts.groupBy("target", "located", "history").agg(cut.alias("cut"), F.count("*").alias("errors")).select(
        "target", "located", "history", F.col("cut")[0].alias("low"), F.col("cut")[1].alias("high"), F.col("cut")[2].alias("top"), "errors")


def forecast_days(days: DataFrame, models: DataFrame, errors: DataFrame, fit: str) -> DataFrame:
    """``days`` (location_id, target, ds and more) with forecast and bounds by the fit ``proof`` or ``now``.

    Where no errors were measured for a series' amount of history, those of the target together count; without
    any, the bounds are the forecast itself."""
    overall = errors.groupBy("target").agg(*[F.max_by(c, "errors").alias(f"any_{c}") for c in ("low", "high", "top")])
    model = (models.select(*SERIES, "located", "history", F.col(fit).alias("curve"))
             .join(errors.drop("errors"), ["target", "located", "history"], "left").join(overall, "target", "left"))
    low, high, top = (F.coalesce(c, f"any_{c}", F.lit(0.0)) for c in ("low", "high", "top"))
    point = _floored(_curve(F.col("curve"), F.col("ds")))
    found = days.join(model, list(SERIES)).withColumn("forecast", point)
    lower, upper = F.col("forecast") + low, F.col("forecast") + high
    for target, least in FLOORS.items():       # small values are common there, so all that may go wrong is too much
        lower = F.when(F.col("target") == target, F.lit(least)).otherwise(lower)
        upper = F.when(F.col("target") == target, F.col("forecast") + top).otherwise(upper)
    return found.select(*days.columns, "forecast", F.least(lower, "forecast").alias("lower_bound"),
                        F.greatest(upper, "forecast").alias("upper_bound"))


def held_out(points: DataFrame) -> DataFrame:
    """Points of each series' last four weeks, if it has any before them."""
    known = F.max("age").over(Window.partitionBy(*SERIES)) >= HELD_OUT
    return points.withColumn("known", known).where(F.col("known") & (F.col("age") < HELD_OUT)).select(
        *SERIES, "ds", F.col("y").alias("actual"))


def days_ahead(models: DataFrame, periods: int = 7) -> DataFrame:
    """The days after each series' last point."""
    step = F.explode(F.sequence(F.lit(1), F.lit(periods)))
    return models.select(*SERIES, "last_ds", step.alias("step")).select(*SERIES, F.date_add("last_ds", F.col("step")).alias("ds"))
