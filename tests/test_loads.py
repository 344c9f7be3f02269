"""Payload decoding, staging CSV parsing and the jobs that store tables."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from wxframe import schemas
from wxframe.operators import history
from wxframe.plans import jobs
from wxframe.sources import payloads, staging_csv
from wxframe.sources.tables import VersionedTable, read_input

from .conftest import data_root

T = dt.datetime


def responses(spark, items):
    """items: (response_id, location_id, status, body); bodies are made up for the test."""
    rows = [(rid, loc, T(2026, 1, 1, 3) + dt.timedelta(minutes=rid), "2026-01-01", "2026-01-02",
             status, body) for rid, loc, status, body in items]
    return spark.createDataFrame(rows, schemas.API_RESPONSES)


GOOD = json.dumps({"daily": {"time": ["2026-01-01", "2026-01-02"],
                             "temperature_2m_max": [15.5, None],
                             "temperature_2m_mean": [10, 12.25],
                             "precipitation_sum": [0, 1.5]}})


def daily(**arrays):
    return json.dumps({"latitude": 1.0, "daily": arrays})


def test_decode_good_body(spark):
    rows = payloads.decode_daily_payloads(responses(spark, [(1, 7, 200, GOOD)])).orderBy("pos")
    got = [(r.pos, r.location_id, r.date, r.temp_max, r.temp_min, r.temp_mean, r.precipitation)
           for r in rows.collect()]
    assert got == [(0, 7, dt.date(2026, 1, 1), 15.5, None, 10.0, 0.0),
                   (1, 7, dt.date(2026, 1, 2), None, None, 12.25, 1.5)]


def test_reject_reasons_in_rule_order(spark):
    ok = {"time": ["2026-01-01"], "temperature_2m_max": [1.0], "temperature_2m_mean": [1.0],
          "precipitation_sum": [0.0]}
    items = [
        (1, 1, 429, json.dumps({"error": True, "reason": "too many requests"})),
        (2, 1, 200, "<html>bad gateway</html>"),
        (3, 1, 200, GOOD[:40]),
        (4, 1, 200, json.dumps({"error": True, "reason": "made up"})),
        (5, 1, 200, daily(**{k: v for k, v in ok.items() if k != "precipitation_sum"})),
        (6, 1, 200, daily(**{**ok, "temperature_2m_mean": [1.0, 2.0]})),
        (7, 1, 200, daily(**{**ok, "temperature_2m_min": [1.0, 2.0]})),
        (8, 1, 200, daily(**{**ok, "time": ["2026-02-30"]})),
        (9, 1, 200, daily(**{**ok, "time": ["01/02/2026"]})),
        (10, 1, 200, None),
        (11, 1, 200, daily(time=[], temperature_2m_max=[], temperature_2m_mean=[],
                           precipitation_sum=[])),
        (12, 1, 200, daily(**ok)),
        (13, 1, 200, json.dumps({"daily": None})),
    ]
    df = responses(spark, items)
    got = {r.response_id: r.reason for r in payloads.payload_rejects(df).collect()}
    assert got == {1: "http_status", 2: "not_json", 3: "not_json", 4: "no_daily",
                   5: "missing_array", 6: "ragged_arrays", 7: "ragged_arrays", 8: "bad_date",
                   9: "bad_date", 10: "not_json", 13: "no_daily"}
    decoded = payloads.decode_daily_payloads(df).collect()
    assert [r.response_id for r in decoded] == [12]


def test_payload_round_trip_from_observations(spark):
    """Bodies built from current rows decode back to exactly those rows."""
    from wxframe.operators.current import current_observations
    data_dir = os.path.join(data_root(), "sf0.001")
    cur = current_observations(read_input(spark, data_dir, "observations"))
    arr = F.array_sort(F.collect_list(F.struct(
        F.date_format("date", "yyyy-MM-dd").alias("d"), "temp_max", "temp_min", "temp_mean",
        "precipitation")))
    bodies = cur.groupBy("location_id").agg(arr.alias("a")).select(
        F.col("location_id").alias("response_id"), "location_id",
        F.lit(T(2026, 1, 1)).cast("timestamp_ntz").alias("requested_at"),
        F.lit("x").alias("start_date"), F.lit("y").alias("end_date"),
        F.lit(200).alias("http_status"),
        F.to_json(F.struct(F.struct(
            F.col("a.d").alias("time"),
            F.col("a.temp_max").alias("temperature_2m_max"),
            F.col("a.temp_min").alias("temperature_2m_min"),
            F.col("a.temp_mean").alias("temperature_2m_mean"),
            F.col("a.precipitation").alias("precipitation_sum")).alias("daily")),
            {"ignoreNullFields": "false"}).alias("body"))
    decoded = payloads.decode_daily_payloads(bodies).select(
        "location_id", "date", "temp_max", "temp_min", "temp_mean", "precipitation")
    src = cur.select("location_id", "date", "temp_max", "temp_min", "temp_mean", "precipitation")
    assert decoded.exceptAll(src).count() == 0 and src.exceptAll(decoded).count() == 0


def lines(spark, items):
    rows = [("f1.csv", i + 1, text) for i, text in enumerate(items)]
    return spark.createDataFrame(rows, schemas.STAGING_LINES)


def test_staging_lines_parse_and_reject(spark):
    items = [
        "date,temp_max,temp_mean,precipitation,city",
        "2026-01-01,15.5,10,0,Pasadena\r",
        '2026-01-02,,nan,NaN," Saint ""X"", Bay "',
        "",
        "date,temp_max,temp_mean,precipitation,city",
        "01/03/2026,1,1,1,A",
        "2026-02-30,1,1,1,A",
        "2026-01-04,N/A,1,1,A",
        "2026-01-05,1,1,1",
        "2026-01-06,1,1,1,",
        "2026-01-07,-3.5,.5,12.,A",
    ]
    df = lines(spark, items)
    good = {r.line_no: r for r in staging_csv.read_staging_csv(df).collect()}
    assert sorted(good) == [2, 3, 10, 11]
    assert (good[2].date, good[2].temp_max, good[2].temp_mean, good[2].precipitation,
            good[2].city) == (dt.date(2026, 1, 1), 15.5, 10.0, 0.0, "Pasadena")
    assert (good[3].temp_max, good[3].temp_mean, good[3].precipitation, good[3].city) == \
        (None, None, None, ' Saint "X", Bay ')
    assert good[10].city is None
    assert (good[11].temp_max, good[11].temp_mean, good[11].precipitation) == (-3.5, 0.5, 12.0)
    bad = {r.line_no: r.reason for r in staging_csv.staging_rejects(df).collect()}
    assert bad == {6: "bad_date", 7: "bad_date", 8: "bad_number", 9: "field_count"}


def test_staging_csv_write_and_read_back(spark, scratch):
    rows = spark.createDataFrame([
        (dt.date(2026, 1, 1), 1.5, None, 0.0, ' Saint "X", Bay '),
        (dt.date(2026, 1, 2), None, 2.0, None, None),
        (dt.date(2026, 1, 3), -1.0, 0.1, 3.2, "Plain"),
        (dt.date(2026, 1, 4), 1e-5, 1234567.0, 0.25, " lead"),
    ], schemas.STAGING_CSV)
    path = os.path.join(scratch, "staging")
    back = jobs.write_staging_csv(spark, rows, path)
    assert sorted(back.collect(), key=str) == sorted(rows.collect(), key=str)
    # the written lines also parse back through the staging line reader
    files = sorted(f for f in os.listdir(path) if f.endswith(".csv"))
    text = [(f, i + 1, ln) for f in files
            for i, ln in enumerate(open(os.path.join(path, f)).read().split("\n")) if ln]
    assert any('" lead"' in ln for _, _, ln in text)
    parsed = staging_csv.read_staging_csv(spark.createDataFrame(text, schemas.STAGING_LINES))
    assert sorted(parsed.drop("file_name", "line_no").collect(), key=str) == \
        sorted(rows.collect(), key=str)
    header = [ln for f in sorted(os.listdir(path)) if f.endswith(".csv")
              for ln in open(os.path.join(path, f)).read().splitlines()[:1]]
    assert header and all(h == staging_csv.HEADER for h in header)
    # replacing the folder keeps only the new rows
    back2 = jobs.write_staging_csv(spark, rows.limit(1), path)
    assert back2.count() == 1


def test_failed_replace_keeps_old_rows(spark, scratch):
    path = os.path.join(scratch, "raw")
    t = VersionedTable(spark, path)
    t.replace(spark.range(3).withColumnRenamed("id", "x"))
    bad = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("boom")))
                                .otherwise(F.col("id")).alias("x"))
    with pytest.raises(Exception):
        t.replace(bad)
    assert sorted(r.x for r in t.read().collect()) == [0, 1, 2]


def test_daily_ingest_twice_gives_same_table(spark, scratch):
    data_dir = os.path.join(data_root(), "sf0.001")
    resp = read_input(spark, data_dir, "api_responses")
    locs = read_input(spark, data_dir, "locations")
    r1 = jobs.daily_ingest(spark, resp, locs, f"{scratch}/raw", f"{scratch}/rejects")
    first = r1.table.collect()
    r2 = jobs.daily_ingest(spark, resp, locs, f"{scratch}/raw", f"{scratch}/rejects")
    assert r2.rows == r1.rows == len(first) and r2.version == r1.version + 1
    assert sorted(map(str, r2.table.collect())) == sorted(map(str, first))
    assert spark.table("weather_summary").count() > 0


def test_incremental_ingest_resumes_and_matches_full_load(spark, scratch):
    data_dir = os.path.join(data_root(), "odd")
    resp = read_input(spark, data_dir, "api_responses")
    locs = read_input(spark, data_dir, "locations")
    full = jobs.daily_ingest(spark, resp, locs, f"{scratch}/full", f"{scratch}/full_rej").table
    # stop after two increments, then resume to the end
    assert jobs.incremental_ingest(spark, resp, locs, f"{scratch}/inc", f"{scratch}/inc_rej",
                                   step_days=200, max_steps=2) == 2
    jobs.incremental_ingest(spark, resp, locs, f"{scratch}/inc", f"{scratch}/inc_rej",
                            step_days=200)
    # a further call has nothing left to do
    assert jobs.incremental_ingest(spark, resp, locs, f"{scratch}/inc", f"{scratch}/inc_rej",
                                   step_days=200) == 0
    inc = VersionedTable(spark, f"{scratch}/inc").read().select(*jobs.RAW_COLUMNS)
    assert inc.exceptAll(full).count() == 0 and full.exceptAll(inc).count() == 0
    rej = VersionedTable(spark, f"{scratch}/inc_rej").read()
    assert rej.count() == rej.select("response_id").distinct().count() == \
        payloads.payload_rejects(resp).count()


def test_snapshot_restart_resumes_and_matches_replay(spark, scratch):
    data_dir = os.path.join(data_root(), "sf0.001")
    obs = read_input(spark, data_dir, "observations")
    n = obs.select(F.count_distinct("loaded_at")).first()[0]
    path = f"{scratch}/hist"
    assert jobs.snapshot_restart(spark, obs, path, n // 3 + 1, max_runs=1) == 1
    jobs.snapshot_restart(spark, obs, path, n // 3 + 1)
    assert jobs.snapshot_restart(spark, obs, path, n // 3 + 1) == 0
    got = VersionedTable(spark, path).read()
    want = history.snapshot_history(obs)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_append_keeps_old_rows_and_matches_by_name(spark, scratch):
    t = VersionedTable(spark, f"{scratch}/t")
    t.replace(spark.createDataFrame([(1, "a")], "id long, name string"))
    t.append(spark.createDataFrame([("b", 2)], "name string, id int"))
    assert sorted((r.id, r.name) for r in t.read().collect()) == [(1, "a"), (2, "b")]
    assert t.read().schema.simpleString() == "struct<id:bigint,name:string>"


def test_concat_key_is_null_when_a_part_is_null(spark):
    from wxframe.functions.columns import concat_key
    df = spark.createDataFrame([("A", dt.date(2026, 1, 1)), (None, dt.date(2026, 1, 1)),
                                ("B", None)], "city string, date date")
    got = [r.k for r in df.select(concat_key("city", "date").alias("k")).collect()]
    assert got == ["A2026-01-01", None, None]


def replay_transport(bodies):
    """A transport serving stored bodies by request coordinates; no server."""
    def call(params):
        key = (round(params["latitude"], 4), round(params["longitude"], 4))
        if key not in bodies:
            return 400, json.dumps({"error": True, "reason": "unknown location"})
        return 200, bodies[key]
    return call


def test_fetch_and_ingest_with_replayed_replies(spark, scratch):
    # coordinates, names and values below are made up for the test
    locs = spark.createDataFrame([
        (1, "Alpha", 10.0, 20.0, 5.0, "UTC", T(2026, 1, 1)),
        (2, "Beta", -5.0, 30.0, 5.0, "UTC", T(2026, 1, 1)),
        (3, "Gamma", 95.0, 0.0, 5.0, "UTC", T(2026, 1, 1)),   # unusable latitude
    ], schemas.LOCATIONS)
    variables = spark.createDataFrame([
        (1, "temperature_2m_max", "temp_max", "C", "max", True),
        (2, "temperature_2m_mean", "temp_mean", "C", "mean", True),
        (3, "temperature_2m_min", "temp_min", "C", "min", False),
        (4, "precipitation_sum", "precipitation", "mm", "sum", True),
    ], schemas.DAILY_VARIABLES)
    bodies = {(10.0, 20.0): GOOD}
    res = jobs.fetch_and_ingest(spark, locs, variables, "2026-01-02", replay_transport(bodies),
                                f"{scratch}/load", num_days=1, partitions=2)
    rows = sorted((r.location_id, r.city, r.date, r.temp_mean) for r in res.table.collect())
    assert rows == [(1, "Alpha", dt.date(2026, 1, 1), 10.0), (1, "Alpha", dt.date(2026, 1, 2), 12.25)]
    assert res.rows == 2
    stored = VersionedTable(spark, f"{scratch}/load/replies").read()
    assert stored.count() == 2 and stored.select("response_id").distinct().count() == 2
    rejects = VersionedTable(spark, f"{scratch}/load/rejects").read().collect()
    assert [(r.location_id, r.reason) for r in rejects] == [(2, "http_status")]
    # a second run appends its replies after the first run's ids
    jobs.fetch_and_ingest(spark, locs, variables, "2026-01-02", replay_transport(bodies),
                          f"{scratch}/load", num_days=1, partitions=2)
    stored = VersionedTable(spark, f"{scratch}/load/replies").read()
    assert stored.count() == 4 and stored.select("response_id").distinct().count() == 4


def test_bucketed_upsert_rewrites_only_touched_buckets(spark, scratch):
    from pyspark.sql import functions as F
    t = VersionedTable(spark, f"{scratch}/b")
    t.create_bucketed(schemas.struct(("location_id", schemas.T.LongType()),
                                     ("v", schemas.T.LongType())))
    base = spark.range(200).select(F.col("id").alias("location_id"), F.lit(0).cast("long").alias("v"))

    def put(old, new):
        return old.join(new.select("location_id"), "location_id", "left_anti").unionByName(new)

    t.upsert_bucketed(base, "location_id", 16, put)
    before = set(t.last_commit()["data_paths"])
    t.upsert_bucketed(spark.createDataFrame([(5, 1)], "location_id long, v long"),
                      "location_id", 16, put)
    after = set(t.last_commit()["data_paths"])
    assert len(before) == len(after) == 16 and len(after - before) == 1
    got = {r.location_id: r.v for r in t.read().collect()}
    assert len(got) == 200 and got[5] == 1 and sum(got.values()) == 1


def test_strict_load_fails_and_keeps_the_old_table(spark, scratch):
    data_dir = os.path.join(data_root(), "sf0.001")
    resp = read_input(spark, data_dir, "api_responses")
    locs = read_input(spark, data_dir, "locations")
    good = resp.where("http_status = 200")
    first = jobs.daily_ingest(spark, good, locs, f"{scratch}/raw", f"{scratch}/rej", strict=True)
    with pytest.raises(RuntimeError, match="rejected for location"):
        jobs.daily_ingest(spark, resp, locs, f"{scratch}/raw", f"{scratch}/rej", strict=True)
    after = VersionedTable(spark, f"{scratch}/raw")
    assert after.last_commit()["version"] == first.version


def test_http_transport_retries_then_gives_up(monkeypatch):
    """No network: urlopen is replaced by a stub that fails, then answers."""
    import io
    import urllib.error
    from wxframe.sources import requests as req

    calls = []

    class Reply(io.BytesIO):
        status = 200

        def __enter__(self):
            return self

        def __exit__(self, *a):
            return False

    def fake_urlopen(url, timeout):
        calls.append(url)
        if len(calls) == 1:
            raise urllib.error.HTTPError(url, 429, "busy", {}, io.BytesIO(b'{"error":true}'))
        if len(calls) == 2:
            raise urllib.error.URLError("connection reset")
        return Reply(b'{"daily":{}}')

    monkeypatch.setattr(req.urllib.request, "urlopen", fake_urlopen)
    monkeypatch.setattr(req.time, "sleep", lambda s: None)
    call = req.http_transport("http://archive.invalid/v1", retries=3)
    assert call({"latitude": 1.0, "longitude": 2.0}) == (200, '{"daily":{}}')
    assert len(calls) == 3 and "latitude=1.0" in calls[0]

    def always_400(url, timeout):
        raise urllib.error.HTTPError(url, 400, "bad", {}, io.BytesIO(b'{"error":true}'))

    monkeypatch.setattr(req.urllib.request, "urlopen", always_400)
    assert call({"latitude": 1.0, "longitude": 2.0}) == (400, '{"error":true}')


def test_incremental_ingest_passes_empty_increments(spark, scratch):
    # three made-up replies months apart, so most increments hold nothing
    rows = [(1, 7, T(2025, 1, 1, 3), "2025-01-01", "2025-01-02", 200, GOOD),
            (2, 7, T(2025, 3, 1, 3), "2025-01-01", "2025-01-02", 429, "{}"),
            (3, 8, T(2025, 6, 1, 3), "2025-01-01", "2025-01-02", 200, GOOD)]
    resp = spark.createDataFrame(rows, schemas.API_RESPONSES)
    locs = spark.createDataFrame([(7, "Alpha", 1.0, 2.0, 3.0, "UTC", T(2024, 1, 1))],
                                 schemas.LOCATIONS)
    steps = jobs.incremental_ingest(spark, resp, locs, f"{scratch}/t", f"{scratch}/r",
                                    step_days=10)
    assert 10 <= steps <= 20
    got = VersionedTable(spark, f"{scratch}/t").read().select(*jobs.RAW_COLUMNS)
    full = payloads.latest_daily_rows(resp, locs).select(*jobs.RAW_COLUMNS)
    assert got.count() == 4 and got.exceptAll(full).count() == 0
    assert [r.response_id for r in VersionedTable(spark, f"{scratch}/r").read().collect()] == [2]
