"""Estimates missing temperatures from nearby places on the same day.

Places are put into cubes in space, not into degrees, so poles and the date line need no special
case.  The places of a cube meet all those in reach of it, in groups of a bounded number of places.
A group holds whole series, and compares all its pairs of places by matrix products over the days,
so a city of many places makes no row for each pair and day.
"""

from __future__ import annotations

from math import radians

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RADIUS_KM, NEAR_KM = 6371.0, 50.0
TARGETS = ("temp_max", "temp_mean")
# Degrees lost for each metre of height, in the standard atmosphere.
LAPSE = 0.0065
NO_VALUE = -900.0
# Days that two places must share for their difference to count, and what stands for its variance else.
LEAST_SHARED, UNKNOWN_SPREAD = 10, 60.0
# A group compares about this many places with as many others, over so many days at a time.
GROUP, DAYS = 1024, 512
GROUP_KEY = ["cx", "cy", "cz", "home_part", "near_part"]


def near_groups(locations: DataFrame, within: float = NEAR_KM) -> DataFrame:
    """Groups in which each place meets every other within ``within`` kilometres once.

    One row per group and place: the group's key, location_id, the place in space (x, y, z), its height,
    and whether it looks for near places in this group (``home``), is looked for (``near``), or both."""
    lat, lon = F.col("latitude"), F.col("longitude")
    usable = lat.between(-90, 90) & lon.between(-180, 180) & ~((lat == 0) & (lon == 0))
    p, q = lat * F.lit(radians(1)), lon * F.lit(radians(1))
    space = {"x": F.cos(p) * F.cos(q), "y": F.cos(p) * F.sin(q), "z": F.sin(p)}
    reached = locations.where(usable).dropDuplicates(["location_id"]).select(
        "location_id", F.nanvl("elevation", F.lit(None)).alias("height"), *[(v * RADIUS_KM).alias(k) for k, v in space.items()],
        F.lit(within).alias("within"))
    cube = 8 * within
    for k in space:
        reached = reached.withColumn(f"c{k}", F.explode(F.sequence(
            F.floor((F.col(k) - within) / cube), F.floor((F.col(k) + within) / cube))))
    inside = F.lit(True)
    for k in space:
        inside &= F.floor(F.col(k) / cube) == F.col(f"c{k}")
    reached = reached.withColumn("inside", inside)
    parts = reached.groupBy("cx", "cy", "cz").agg(
        F.ceil(F.count_if("inside") / GROUP).alias("homes"), F.ceil(F.count("*") / GROUP).alias("nears")).where("homes > 0")
    own = reached.join(parts, ["cx", "cy", "cz"]).withColumns({
        "h": F.pmod(F.xxhash64("location_id"), "homes"), "n": F.pmod(F.xxhash64("location_id"), "nears")})
    groups = F.expr("""explode(array_distinct(concat(
        transform(sequence(0L, homes - 1), i -> struct(i as home_part, n as near_part)),
        if(inside, transform(sequence(0L, nears - 1), i -> struct(h as home_part, i as near_part)), array()))))""")
    return own.withColumn("part", groups).select(
        "cx", "cy", "cz", "part.*", "location_id", "x", "y", "z", "height", "within",
        (F.col("inside") & (F.col("part.home_part") == F.col("h"))).alias("home"), (F.col("part.near_part") == F.col("n")).alias("near"))


def _compared(group: pa.Table) -> tuple[pa.Table, pa.Table, np.ndarray, np.ndarray]:
    """The places with near ones, those near ones, which of them are near each other, and how much higher the near ones lie."""
    homes, nears = group.filter(group["home"]), group.filter(group["near"])
    straight = np.sqrt(sum(np.subtract.outer(homes[k].to_numpy(), nears[k].to_numpy()) ** 2 for k in "xyz"))
    along = 2 * RADIUS_KM * np.arcsin(np.minimum(straight / (2 * RADIUS_KM), 1))
    near = (along <= group["within"][0].as_py()) & np.not_equal.outer(homes["location_id"].to_numpy(), nears["location_id"].to_numpy())
    some, others = near.any(1), near.any(0)
    homes, nears = homes.filter(pa.array(some)), nears.filter(pa.array(others))
    high, higher = (t["height"].cast(pa.float64()).to_numpy() for t in (homes, nears))
    return homes, nears, near[some][:, others], np.nan_to_num(-np.subtract.outer(high, higher))


def near_places(locations: DataFrame, within: float = NEAR_KM) -> DataFrame:
    """location_id, near_id and ``rise`` (metres that the near place lies higher; 0 if unknown) of all
    places within ``within`` kilometres of each other, both ways."""
    def pairs(group: pa.Table) -> pa.Table:
        homes, nears, near, rise = _compared(group)
        a, b = np.nonzero(near)
        return pa.table({"location_id": homes["location_id"].take(a), "near_id": nears["location_id"].take(b), "rise": rise[a, b]})

    return near_groups(locations, within).groupBy(*GROUP_KEY).applyInArrow(pairs, "location_id long, near_id long, rise double")


def temperatures(current: DataFrame, hidden: Column | None = None) -> DataFrame:
    """location_id, target, date, y and ``known``: whether there is a value that ``hidden`` does not hide."""
    rows = current.unpivot(["location_id", "date"], list(TARGETS), "target", "y")
    return rows.withColumn("known", F.col("y").isNotNull() & ~(F.lit(False) if hidden is None else hidden))


class _Series:
    """The series of some places, and grids of their values with a row per place and a column per day."""

    def __init__(self, places: pa.Table):
        days, y, known = (places[c].combine_chunks() for c in ("days", "values", "known"))
        size, place = len(places), np.repeat(np.arange(len(places)), pc.list_value_length(days).to_numpy())
        day = days.flatten().cast(pa.int32()).to_numpy()
        self.first, self.last = np.full(size, np.iinfo(np.int32).max), np.full(size, np.iinfo(np.int32).min)
        np.minimum.at(self.first, place, day)
        np.maximum.at(self.last, place, day)
        order = np.argsort(day, kind="stable")
        self.place, self.day = place[order], day[order]
        self.y = y.flatten().to_numpy(zero_copy_only=False)[order]
        self.known = known.flatten().to_numpy(zero_copy_only=False)[order]
        self.usable = self.known & np.isfinite(self.y) & (self.y > NO_VALUE)
        at, values = self.place[self.usable], self.y[self.usable]
        self.count = np.bincount(at, minlength=size)
        self.mean = np.bincount(at, values, size) / np.maximum(self.count, 1)
        # values less their place's mean keep sums of squares exact
        self.moved = np.where(self.usable, self.y - self.mean[self.place], 0)
        self.spread = np.bincount(self.place, self.moved ** 2, size) / np.maximum(self.count - 1, 1)

    def grid(self, values: np.ndarray, days: np.ndarray, empty: float = 0.0) -> np.ndarray:
        low, high = np.searchsorted(self.day, [days[0], days[-1] + 1])
        out = np.full((len(self.mean), len(days)), empty)
        out[self.place[low:high], np.searchsorted(days, self.day[low:high])] = values[low:high]
        return out


def _estimates(group: pa.Table) -> pa.Table:
    """Sums over the near places of one group, for the days without a known value."""
    homes, nears, near, rise = _compared(group)
    own, other = _Series(homes), _Series(nears)
    days = np.union1d(own.day, other.day)
    days = [days[i:i + DAYS] for i in range(0, len(days), DAYS)] if near.size else []
    shared, total, squares = np.zeros((3, *near.shape))
    for some in days:
        (a, u), (b, v) = ((s.grid(s.usable, some), s.grid(s.moved, some)) for s in (own, other))
        shared += a @ b.T
        total += a @ v.T - u @ b.T
        squares += a @ (v * v).T - 2 * (u @ v.T) + (u * u) @ b.T
    steady, n = shared >= LEAST_SHARED, np.maximum(shared, LEAST_SHARED)
    level = np.where(steady, own.mean[:, None] - total / n, other.mean + rise * LAPSE)
    weight = near / (1 + np.where(steady, np.maximum(squares - total * total / n, 0) / (n - 1), UNKNOWN_SPREAD))
    level *= weight
    near = near.astype(float)

    found = []
    for some in days:
        nearby = near @ other.grid(other.known, some)
        at, day = np.nonzero((nearby > 0) & (own.grid(own.known, some) == 0)
                             & (some >= own.first[:, None]) & (some <= own.last[:, None]))
        b = other.grid(other.usable, some)
        sums = (nearby, near @ other.grid(np.where(other.known & np.isfinite(other.y), other.y, 0), some),
                weight @ b, weight @ other.grid(other.moved, some) + level @ b)
        found.append((at, some[day], own.grid(own.y, some, np.nan)[at, day], *(s[at, day] for s in sums)))
    at, day, actual, nearby, total, w, wy = (np.concatenate(c) for c in zip(*found, strict=True)) if found else np.zeros((7, 0))
    at = at.astype(int)
    return pa.table({
        "location_id": homes["location_id"].take(at), "target": homes["target"].take(at),
        "date": pa.array(day.astype(np.int32)).cast(pa.date32()), "actual": pa.array(actual, from_pandas=True),
        "nearby": nearby.astype(np.int64), "total": total, "w": w, "wy": wy,
        "w0": np.where(own.count > 1, 1 / (1 + own.spread), 0)[at], "y0": own.mean[at]})


def estimate_missing(values: DataFrame, near: DataFrame) -> DataFrame:
    """Estimates for the days within a place's span without a known value, where a near place has one:
    location_id, target, date, actual (a hidden value), nearby (places with a value) and estimated.

    ``values`` comes from :func:`temperatures`, ``near`` from :func:`near_groups`.  Each nearby value is moved by
    the mean difference of the two places on days that both know, and counts by how steady that
    difference is; the place's own mean counts likewise.  So a neighbour whose coordinates are
    wrong has little say.  Places that share no days are compared by height."""
    series = values.groupBy("location_id", "target").agg(F.collect_list(F.struct("date", "y", "known")).alias("points")).select(
        "location_id", "target", F.col("points.date").alias("days"), F.col("points.y").alias("values"), F.col("points.known").alias("known"))
    sums = near.join(series, "location_id").groupBy(*GROUP_KEY, "target").applyInArrow(
        _estimates, "location_id long, target string, date date, actual double, nearby long, total double, w double, wy double, "
                    "w0 double, y0 double").groupBy("location_id", "target", "date").agg(
        *[F.max(c).alias(c) for c in ("actual", "w0", "y0")], *[F.sum(c).alias(c) for c in ("nearby", "total", "w", "wy")])
    both = F.col("w") + F.col("w0")
    estimate = F.when(both > 0, (F.col("wy") + F.col("w0") * F.col("y0")) / F.when(both > 0, both)).otherwise(F.col("total") / F.col("nearby"))
    return sums.select("location_id", "target", "date", "actual", "nearby", estimate.alias("estimated"))


def filled_series(values: DataFrame, estimates: DataFrame) -> DataFrame:
    """The known values and the estimates in one series, the latter marked ``filled``."""
    known = values.where("known").select("location_id", "target", F.col("date").alias("ds"), "y", F.lit(False).alias("filled"))
    return known.union(estimates.select("location_id", "target", "date", "estimated", F.lit(True)))
