"""The summary kept from changes, against summarizing all rows applied so far."""

import datetime as dt
import random

import pytest

from wxframe import schemas
from wxframe.operators import upkeep
from wxframe.operators.analytics import weather_summary
from wxframe.operators.current import current_observations
from wxframe.plans import jobs
from wxframe.sources.tables import VersionedTable

from .helpers import assert_frames_match
from .test_plans import operators, plan_of


@pytest.fixture(scope="module")
def observations(spark):
    rng = random.Random(12)      # made-up revisions: values, cities and missing measures change between loads

    def value():
        return rng.choice([None, float("nan"), round(rng.uniform(-20, 35), 1), round(rng.uniform(-20, 35), 1)])

    rows = [(rng.randint(1, 6), rng.choice(["Alpha", "Beta", "alpha", None]), dt.date(2025, 1, rng.randint(1, 5)), value(), value(), value(),
             value(), dt.datetime(2025, 2, load)) for load in range(1, 9) for _ in range(12)]
    rows += [(99, "Gone", dt.date(2025, 1, 1), 1.0, 1.0, 1.0, 1.0, dt.datetime(2025, 2, 1)),
             (99, "Moved", dt.date(2025, 1, 1), 1.0, 1.0, 1.0, 1.0, dt.datetime(2025, 2, 5))]
    return spark.createDataFrame(rows, schemas.OBSERVATIONS).cache()


def test_summary_equals_the_full_query_after_every_run_and_stop(spark, scratch, observations, monkeypatch):
    upsert, stops = VersionedTable.upsert_bucketed, []

    def stop_once(self, *args, **kwargs):
        if self.path.endswith("/current") and len(stops) == 1 and self.progress():
            stops.append("now")
            raise RuntimeError("stopped between the commits")
        return upsert(self, *args, **kwargs)

    monkeypatch.setattr(VersionedTable, "upsert_bucketed", stop_once)
    for upto in (3, 6, 8):
        if upto == 6:
            stops.append("soon")
            with pytest.raises(RuntimeError):
                jobs.maintain_weather_summary(spark, observations, scratch, 3, max_runs=1)
            got = jobs.maintain_weather_summary(spark, observations, scratch, 3, max_runs=0)
        else:
            got = jobs.maintain_weather_summary(spark, observations, scratch, 3, max_runs=1)
        applied = observations.where(f"loaded_at <= timestamp_ntz'2025-02-0{upto}'")
        assert_frames_match(got.toPandas(), weather_summary(current_observations(applied)).toPandas(), rtol=1e-7, atol=1e-7)
    assert stops == ["soon", "now"]
    assert "Gone" not in {r["city"] for r in got.collect()}


def test_changes_read_the_current_rows_once(spark, observations):
    current = current_observations(observations)
    steps = operators(plan_of(upkeep.summary_changes(current, current)))
    assert sum(step.endswith("Join") for step in steps) == 1
