"""Properties of the physical plans that matter at scale."""

import contextlib
import io
import os
import re

import pytest

from wxframe.operators import reports
from wxframe.operators.current import current_observations
from wxframe.plans import catalog
from wxframe.sources.tables import read_input

from .conftest import data_root

PYTHON_STAGES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                 "PythonMapInArrow")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def tree(plan: str) -> str:
    """The operator tree at the top of a formatted plan."""
    return plan.split("\n\n")[0]


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(data_root(), "sf0.001")


def test_current_rows_shuffle_once_after_partial_merge(spark, data_dir):
    t = tree(plan_of(catalog.current_rows(spark, data_dir)))
    assert t.count("Exchange") == 1
    # a partial aggregate sits below the exchange
    below = t.split("Exchange")[1]
    assert "Aggregate" in below


def test_rolling_metrics_share_one_window(spark, data_dir):
    t = tree(plan_of(catalog.weather_analytics(spark, data_dir)))
    assert len(re.findall(r"\bWindow\b", t)) == 1


def test_daily_series_sort_each_location_once(spark, data_dir):
    t = tree(plan_of(catalog.clean_daily_series(spark, data_dir)))
    # one sort on each side of the merge into current rows, one for all neighbours
    assert len(re.findall(r"\bSort\b", t)) == 3


def test_top_k_limits_before_the_shuffle(spark, data_dir):
    t = tree(plan_of(catalog.hottest_days_top_k(spark, data_dir)))
    assert t.count("WindowGroupLimit") == 2


def test_reports_scan_observations_once(spark, data_dir):
    cur = current_observations(read_input(spark, data_dir, "observations"))
    stored = reports.latest_stored_forecasts(read_input(spark, data_dir, "model_forecasts"))
    for df in (reports.final_forecast_table(cur, stored),
               reports.forecast_report_wide(cur, stored, ["Norvale Bay"]),
               reports.forecast_report_long(cur, stored, ["Norvale Bay"])):
        assert len(re.findall(r"observations\.parquet", plan_of(df))) == 1


@pytest.mark.parametrize("name", [
    "weather_summary", "weather_analytics", "monthly_summary", "hottest_days_top_k",
    "precipitation_percentiles", "decode_daily_payloads", "payload_rejects", "read_staging_csv",
    "training_series", "revision_counts", "detect_changes", "forecast_accuracy",
])
def test_batch_queries_stay_in_the_jvm(spark, data_dir, name):
    p = plan_of(getattr(catalog, name)(spark, data_dir))
    assert not any(s in p for s in PYTHON_STAGES)


def test_scans_read_only_needed_columns(spark, data_dir):
    p = plan_of(catalog.weather_summary(spark, data_dir))
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", p).group(1)
    assert "temp_mean" not in schema


def operators(plan: str) -> list[str]:
    return re.findall(r"[+:]- \*?\s*([A-Za-z]+)", tree(plan))


def test_forecast_plan_does_not_grow_with_series(spark):
    from pyspark.sql import functions as F
    from wxframe.operators import forecast

    def series(n_locations):
        ids = spark.range(n_locations * 10)
        return ids.select((F.col("id") % n_locations).alias("location_id"),
                          F.lit("temp_max").alias("target"),
                          F.date_add(F.lit("2026-01-01").cast("date"),
                                     (F.col("id") / n_locations).cast("int")).alias("ds"),
                          F.col("id").cast("double").alias("y"))

    few = operators(plan_of(forecast.predict(forecast.fit_trends(series(2)))))
    many = operators(plan_of(forecast.predict(forecast.fit_trends(series(5000)))))
    assert few == many and len(few) > 3
