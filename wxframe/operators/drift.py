"""Tests each day's load for values distributed unlike those of recent loads.

A load that arrives in another unit, or with two columns exchanged, breaks no rule for single
rows.  Each load leaves a small sketch of every measure's distribution.  Sketches merge, so a
new load is tested against the four weeks before it without reading their rows again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxframe.functions.columns import MEASURES, nan_to_null

REFERENCE_DAYS = 28
# Size of a sketch; shares of values it gives are off by about half a percent.
SKETCH_SIZE = 800
# Steps of the distributions that are compared.
STEPS = 500


def load_sketches(observations: DataFrame) -> DataFrame:
    """load_day, measure, value_count and sketch of each day's loads."""
    values = observations.select(F.to_date("loaded_at").alias("load_day"), *[nan_to_null(m).alias(m) for m in MEASURES]).unpivot(
        ["load_day"], list(MEASURES), "measure", "value").where("value is not null")
    return values.groupBy("load_day", "measure").agg(
        F.count("*").alias("value_count"), F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE)).alias("sketch"))


def _largest_gap(one: Column, other: Column) -> Column:
    """Largest difference between two distributions, given as their values at equal steps."""
    @F.arrow_udf("double")
    def gap(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(a, b, strict=True):
            x, y = np.array(x.as_py()), np.array(y.as_py())
            points = np.concatenate([x, y])
            shares = [np.maximum(np.searchsorted(v, points, side="right") - 1, 0) for v in (x, y)]
            out.append(float(abs(shares[0] - shares[1]).max() / STEPS))
        return pa.array(out, pa.float64())

    return gap(one, other)


def load_drift(sketches: DataFrame) -> DataFrame:
    """Each load's largest difference from its reference, the loads of the 28 days before, in the share of
    values up to any point.

    ``drifted`` allows 0.1 and what chance makes of a small load.  Loads without a reference
    are left out.  There is one sketch a day, so a measure's sketches fit in one task."""
    before = Window.partitionBy("measure").orderBy(F.unix_date("load_day")).rangeBetween(-REFERENCE_DAYS, -1)
    both = sketches.select("*", F.sum("value_count").over(before).alias("reference_count"),
                           F.kll_merge_agg_double("sketch").over(before).alias("reference")).where("reference_count > 0")
    steps = F.array(*[F.lit(i / STEPS) for i in range(STEPS + 1)])
    gap = _largest_gap(*(F.kll_sketch_get_quantile_double(s, steps) for s in ("sketch", "reference")))
    found = both.select("load_day", "measure", "value_count", "reference_count", gap.alias("distance"))
    return found.withColumn("drifted", F.col("distance") > 0.1 + 1.63 / F.sqrt("value_count"))
