"""Results stay whole and right when one key, one city or one group of copies
holds a third of the rows."""


import duckdb
import numpy as np
import pandas as pd
import pytest

from wxframe import schemas
from wxframe.operators import analytics, ranking
from wxframe.operators.current import CURRENT_ROWS_CTE, current_observations

from .helpers import assert_frames_match


@pytest.fixture(scope="module")
def skewed(spark):
    rng = np.random.default_rng(3)
    n = 30000
    hot = n // 3
    base = pd.DataFrame({
        "location_id": rng.integers(1, 200, n - hot).astype("int64"),
        "date": pd.to_datetime("2024-01-01") + pd.to_timedelta(rng.integers(0, 60, n - hot), "D"),
        "loaded_at": pd.to_datetime("2024-03-01") + pd.to_timedelta(rng.integers(0, 5, n - hot), "h"),
    })
    # one key loaded again and again: a third of all rows
    hot_rows = pd.DataFrame({
        "location_id": np.full(hot, 7, dtype="int64"),
        "date": pd.Timestamp("2024-01-15"),
        "loaded_at": pd.to_datetime("2024-03-01") + pd.to_timedelta(rng.integers(0, 50, hot), "h"),
    })
    df = pd.concat([base, hot_rows], ignore_index=True)
    m = len(df)
    df["city"] = np.where(df["location_id"] % 3 == 0, "Hot City", "C" + (df["location_id"] % 7).astype(str))
    for c in ("temp_max", "temp_min", "temp_mean", "precipitation"):
        v = np.round(rng.normal(10, 8, m), 1)
        v[rng.random(m) < 0.05] = np.nan
        df[c] = v
    df.loc[rng.random(m) < 0.03, "temp_max"] = None
    df["date"] = df["date"].dt.date
    cols = [f.name for f in schemas.OBSERVATIONS.fields]
    pdf = df[cols]
    sdf = spark.createDataFrame(pdf, schemas.OBSERVATIONS).repartition(6)
    con = duckdb.connect()
    con.register("observations_pd", pdf)
    con.execute("CREATE VIEW observations AS SELECT * FROM observations_pd")
    return sdf, con


def test_current_rows_with_hot_key(skewed):
    sdf, con = skewed
    got = current_observations(sdf).toPandas()
    want = con.execute(CURRENT_ROWS_CTE + " SELECT location_id, city, date, temp_max, temp_min, "
                       "temp_mean, precipitation, loaded_at FROM current_rows").df()
    assert_frames_match(got, want)


def test_city_summaries_with_hot_city(skewed):
    sdf, con = skewed
    cur = current_observations(sdf)
    assert_frames_match(analytics.weather_summary(cur).toPandas(),
                        con.execute(analytics.WEATHER_SUMMARY_SQL).df(), rtol=1e-7, atol=1e-7)
    assert_frames_match(ranking.hottest_days_top_k(cur).toPandas(),
                        con.execute(ranking.HOTTEST_DAYS_TOP_K_SQL).df())
    assert_frames_match(ranking.precipitation_percentiles(cur).toPandas(),
                        con.execute(ranking.PRECIPITATION_PERCENTILES_SQL).df())


def test_approx_percentiles_within_rank_error(skewed):
    sdf, _ = skewed
    cur = current_observations(sdf)
    approx = {r.city: r for r in ranking.approx_precipitation_percentiles(cur).collect()}
    vals = {}
    for r in cur.select("city", "precipitation").collect():
        if r.precipitation is not None:
            vals.setdefault(r.city, []).append(r.precipitation)
    for city, v in vals.items():
        v = sorted(v)
        n = len(v)
        for p, got in ((0.5, approx[city].p50), (0.9, approx[city].p90)):
            target = -(-int(p * 10) * n // 10)
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n
