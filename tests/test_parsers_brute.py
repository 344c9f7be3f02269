"""The reply decoder and the staging line parser against plain Python (json
and csv modules) over whole tables."""

import csv
import datetime as dt
import json
import os
import re

import pyarrow.parquet as pq
import pytest

from wxframe.operators import reports
from wxframe.operators.current import CURRENT_OBSERVATIONS_SQL, current_observations
from wxframe.plans import catalog
from wxframe.plans.jobs import RAW_COLUMNS
from wxframe.sources import payloads, staging_csv
from wxframe.sources.tables import read_input

from .conftest import data_root
from .helpers import duck

REQUIRED = ["time", "temperature_2m_max", "temperature_2m_mean", "precipitation_sum"]
ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def valid_date(x):
    if not isinstance(x, str) or not ISO.match(x):
        return None
    try:
        return dt.date.fromisoformat(x)
    except ValueError:
        return None


def classify_reply(status, body):
    """(reason, rows) for one reply, by the load's rules."""
    if status != 200:
        return "http_status", []
    try:
        obj = json.loads(body) if body is not None else None
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return "not_json", []
    daily = obj.get("daily")
    if not isinstance(daily, dict):
        return "no_daily", []
    if any(not isinstance(daily.get(k), list) for k in REQUIRED):
        return "missing_array", []
    n = len(daily["time"])
    lens = [len(daily[k]) for k in REQUIRED]
    tmin = daily.get("temperature_2m_min")
    if isinstance(tmin, list):
        lens.append(len(tmin))
    if any(x != n for x in lens):
        return "ragged_arrays", []
    dates = [valid_date(x) for x in daily["time"]]
    if any(d is None for d in dates):
        return "bad_date", []
    rows = []
    for i, d in enumerate(dates):
        num = lambda k: None if daily[k][i] is None else float(daily[k][i])
        mn = None if not isinstance(tmin, list) or tmin[i] is None else float(tmin[i])
        rows.append((i, d, num("temperature_2m_max"), mn, num("temperature_2m_mean"),
                     num("precipitation_sum")))
    return None, rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_replies_match_python_json(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    table = pq.read_table(f"{data_dir}/api_responses.parquet").to_pylist()
    want_rejects, want_rows = {}, set()
    for r in table:
        reason, rows = classify_reply(r["http_status"], r["body"])
        if reason:
            want_rejects[r["response_id"]] = reason
        for pos, d, mx, mn, me, pr in rows:
            want_rows.add((r["response_id"], pos, r["location_id"], d, mx, mn, me, pr))
    resp = read_input(spark, data_dir, "api_responses")
    got_rejects = {r.response_id: r.reason for r in payloads.payload_rejects(resp).collect()}
    assert got_rejects == want_rejects
    got_rows = {tuple(r) for r in payloads.decode_daily_payloads(resp).collect()}
    assert got_rows == want_rows


HEADER = "date,temp_max,temp_mean,precipitation,city"
DECIMAL = re.compile(r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$")


def parse_line(text):
    """('skip'|'good'|reason, parsed fields) for one staging line."""
    if text.endswith("\r"):
        text = text[:-1]
    if text == "" or text == HEADER:
        return "skip", None
    fields = next(csv.reader([text], delimiter=",", quotechar='"', doublequote=True))
    if len(fields) != 5:
        return "field_count", None
    d = valid_date(fields[0])
    if d is None:
        return "bad_date", None
    nums = []
    for f in fields[1:4]:
        if f == "" or f.lower() == "nan":
            nums.append(None)
        elif DECIMAL.match(f):
            nums.append(float(f))
        else:
            return "bad_number", None
    return "good", (d, *nums, fields[4] if fields[4] != "" else None)


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_staging_lines_match_python_csv(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    table = pq.read_table(f"{data_dir}/staging_lines.parquet").to_pylist()
    want_good, want_bad = set(), set()
    for r in table:
        status, parsed = parse_line(r["line"])
        if status == "good":
            want_good.add((r["file_name"], r["line_no"], *parsed))
        elif status != "skip":
            want_bad.add((r["file_name"], r["line_no"], r["line"], status))
    lines = read_input(spark, data_dir, "staging_lines")
    got_good = {tuple(r) for r in staging_csv.read_staging_csv(lines).collect()}
    got_bad = {tuple(r) for r in staging_csv.staging_rejects(lines).collect()}
    assert got_bad == want_bad
    assert got_good == want_good


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_daily_load_rows_match_python(spark, folder):
    """Per location and day, the row of the latest reply (requested_at, then
    response_id), with the catalogue's city."""
    data_dir = os.path.join(data_root(), folder)
    table = pq.read_table(f"{data_dir}/api_responses.parquet").to_pylist()
    cities = {r["location_id"]: r["city"]
              for r in pq.read_table(f"{data_dir}/locations.parquet").to_pylist()}
    best = {}
    for r in table:
        reason, rows = classify_reply(r["http_status"], r["body"])
        for pos, d, mx, mn, me, pr in rows:
            order = (r["requested_at"], r["response_id"], pos)
            key = (r["location_id"], d)
            if key not in best or order > best[key][0]:
                best[key] = (order, (r["location_id"], cities.get(r["location_id"]), d, mx, mn,
                                     me, pr, r["response_id"]))
    want = {v for _, v in best.values()}
    resp = read_input(spark, data_dir, "api_responses")
    locs = read_input(spark, data_dir, "locations")
    got = {tuple(r) for r in payloads.latest_daily_rows(resp, locs).select(*RAW_COLUMNS).collect()}
    assert got == want


def _python_daily_rows(data_dir):
    """{(location_id, date): (row, requested_at)} of the daily load, in Python."""
    table = pq.read_table(f"{data_dir}/api_responses.parquet").to_pylist()
    cities = {r["location_id"]: r["city"]
              for r in pq.read_table(f"{data_dir}/locations.parquet").to_pylist()}
    best = {}
    for r in table:
        _, rows = classify_reply(r["http_status"], r["body"])
        for pos, d, mx, mn, me, pr in rows:
            order = (r["requested_at"], r["response_id"], pos)
            key = (r["location_id"], d)
            if key not in best or order > best[key][0]:
                best[key] = (order, {"location_id": r["location_id"],
                                     "city": cities.get(r["location_id"]), "date": d,
                                     "temp_max": mx, "temp_min": mn, "temp_mean": me,
                                     "precipitation": pr}, r["requested_at"])
    return {k: (v[1], v[2]) for k, v in best.items()}


def _duck_current(data_dir):
    df = duck(data_dir).execute(CURRENT_OBSERVATIONS_SQL).df()
    out = {}
    for r in df.to_dict("records"):
        r = {k: (None if isinstance(v, float) and v != v else v) for k, v in r.items()}
        d = r["date"].date() if hasattr(r["date"], "date") else r["date"]
        r["date"] = d
        out[(r["location_id"], d)] = r
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_upsert_and_reconcile_match_python(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    new = _python_daily_rows(data_dir)
    cur = _duck_current(data_dir)
    cols = ["location_id", "city", "date", "temp_max", "temp_min", "temp_mean", "precipitation"]

    want = {}
    for key in set(new) | set(cur):
        n, c = new.get(key), cur.get(key)
        if c is None or (n is not None and n[1] >= c["loaded_at"]):
            row, stamp = n
        else:
            row, stamp = c, c["loaded_at"]
        want[key] = tuple(row[k] for k in cols) + (stamp,)
    got_df = catalog.upsert_current_observations(spark, data_dir)
    got = {(r.location_id, r.date): tuple(r) for r in got_df.collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][:-1] == want[k][:-1] and got[k][-1] == want[k][-1], k

    want_rec = {}
    for key in set(new) | set(cur):
        n, c = new.get(key), cur.get(key)
        if c is None:
            want_rec[key] = ("only_payload", 0)
        elif n is None:
            want_rec[key] = ("only_table", 0)
        else:
            diffs = sum(n[0][k] != c[k] for k in ("temp_max", "temp_mean", "precipitation"))
            want_rec[key] = ("equal", 0) if diffs == 0 else ("different", diffs)
    resp = read_input(spark, data_dir, "api_responses")
    locs = read_input(spark, data_dir, "locations")
    rec = reports.reconcile_payloads_with_table(
        payloads.latest_daily_rows(resp, locs),
        current_observations(read_input(spark, data_dir, "observations")))
    got_rec = {(r.location_id, r.date): (r.status, r.diff_columns) for r in rec.collect()}
    assert got_rec == want_rec
