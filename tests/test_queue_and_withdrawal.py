"""The whole request queue against a plain loop, and loads that are withdrawn and put back.

Requests, replies and values are made up for the tests."""

import datetime as dt
import json
import os
from itertools import product

import pytest

from wxframe import schemas
from wxframe.plans import catalog, jobs
from wxframe.sources import fetching
from wxframe.sources.tables import VersionedTable

from .conftest import data_root


def day(text):
    try:
        return dt.date.fromisoformat(text) if len(text) == 10 and text[4] == text[7] == "-" else None
    except (TypeError, ValueError):
        return None


def outcome(request, reply):
    """What a plain loop over one request finds."""
    first, last = day(request["start_date"]), day(request["end_date"])
    days = [first + dt.timedelta(i) for i in range((last - first).days + 1)] if first and last else []
    wanted = set(product(days, filter(None, request["daily"].split(","))))
    try:
        daily = json.loads(reply["body"])["daily"] if reply["http_status"] == 200 else None
        dates = [day(t) for t in daily["time"]]
        good = isinstance(daily["time"], list) and None not in dates
    except (TypeError, KeyError, ValueError):
        good = False
    got = {(d, n) for n, a in daily.items() if isinstance(a, list) and len(a) == len(dates) for d, v in zip(dates, a, strict=True)
           if isinstance(v, (int, float)) and not isinstance(v, bool)} & wanted if good else set()
    missing = [d for d, _ in wanted - got]
    status = "failed" if not good else "partial" if missing else "complete"
    return (request["request_id"], request["location_id"], status, len(wanted), len(got), min(missing, default=None),
            max(missing, default=None))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recorded_queue_equals_a_plain_loop(spark, folder):
    data = os.path.join(data_root(), folder)
    replies = {r["request_id"]: r for r in catalog.fetch_daily(spark, data).collect()}
    requests = spark.read.parquet(f"{data}/archive_requests.parquet").collect()
    want = {outcome(r, replies[r["request_id"]]) for r in requests}
    got = [tuple(r) for r in catalog.work_request_queue(spark, data).collect()]
    assert len(got) == len(want) and set(got) == want
    assert {"complete", "partial", "failed"} >= {g[2] for g in got}


def reply(days, **arrays):
    return 200, json.dumps({"daily": {"time": [f"2025-03-{d:02d}" for d in days], **arrays}})


MAX, RAIN = "temperature_2m_max", "precipitation_sum"
ANSWERS = {
    1: reply([1, 2, 3], **{MAX: [1, 2.5, 3], RAIN: [0, 0, 0]}),
    2: reply([1, 2, 3], **{MAX: [1, None, 3], RAIN: [0, 0, 0]}),
    3: reply([3, 2, 2, 9], **{MAX: [5, None, 7, 9], RAIN: [0, 0, "1", 0]}),
    4: reply([1, 2, 3], **{MAX: [1, 2], RAIN: [0, 0, True]}),
    5: (404, "gone"), 6: (200, "[]"), 7: (200, '{"daily": {"time": ["2025-02-30"]}}'),
    8: reply([1], **{MAX: [1]}), 9: reply([1], **{MAX: [1]}), 10: reply([]),
}
RANGES = {8: ("2025-03-03", "2025-03-01"), 9: ("2025-3-1", "2025-03-01")}


def queue_of(spark, ids):
    rows = [(i, 10 * i, 1.0, 2.0, *RANGES.get(i, ("2025-03-01", "2025-03-03")), f"{MAX},{RAIN},{MAX}", "auto",
             dt.datetime(2025, 4, 1)) for i in ids]
    return spark.createDataFrame(rows, schemas.ARCHIVE_REQUESTS)


def test_queue_loads_once_and_asks_again_for_what_is_missing(spark, scratch, monkeypatch):
    def answer(request, attempt):
        open(f"{scratch}/call-{request['request_id']}", "x").close()       # a second call fails
        return ANSWERS[request["request_id"]]

    places = spark.createDataFrame([(10, "Alpha")], "location_id long, city string")
    append = VersionedTable.append

    def stop(self, *args, **kwargs):
        if self.path.endswith("/outcomes"):
            raise RuntimeError("stopped before the last commit")
        return append(self, *args, **kwargs)

    monkeypatch.setattr(VersionedTable, "append", stop)
    with pytest.raises(RuntimeError):
        jobs.work_request_queue(spark, queue_of(spark, range(1, 6)), places, answer, scratch)
    monkeypatch.undo()
    for _ in range(2):
        got = jobs.work_request_queue(spark, queue_of(spark, ANSWERS), places, answer, scratch).table
    want = {outcome(r.asDict(), dict(zip(("http_status", "body"), ANSWERS[r["request_id"]], strict=True)))
            for r in queue_of(spark, ANSWERS).collect()}
    assert sorted(map(tuple, got.collect())) == sorted(want)
    rows = VersionedTable(spark, f"{scratch}/observations").read()
    assert rows.count() == rows.select("request_id", "date").distinct().count() == 3 + 3 + 2 + 2
    assert {r["city"] for r in rows.where("request_id = 1").collect()} == {"Alpha"}
    again = VersionedTable(spark, f"{scratch}/queue").read().orderBy("follows")
    assert [tuple(r) for r in again.select("follows", "start_date", "end_date", "daily").collect()] == [
        (2, "2025-03-02", "2025-03-02", MAX), (3, "2025-03-01", "2025-03-01", f"{MAX},{RAIN}"),
        (4, "2025-03-01", "2025-03-03", f"{MAX},{RAIN}"), (10, "2025-03-01", "2025-03-03", f"{MAX},{RAIN}")]
    assert again.select("request_id").distinct().count() == 4


def test_withdrawn_loads_can_be_put_back(spark, scratch):
    def row(place, load, value, city="Alpha"):
        return place, city, dt.date(2025, 1, 1), value, None, float("nan"), 0.0, dt.datetime(2025, 6, load, 23, 59)

    log = [row(1, 1, 1.0), row(1, 5, 9.0), row(1, 5, 9.0),      # changed back
           row(2, 5, 3.0), row(3, 1, 4.0), row(3, 5, 4.0),      # removed, and the same value before
           row(4, 5, 1.0), row(4, 7, 2.0), row(5, 1, 1.0), row(5, 6, 1.0, None)]
    obs = spark.createDataFrame(log, schemas.OBSERVATIONS)
    want = [(1, "restored", "Alpha", 1.0), (2, "removed", None, None), (5, "restored", "Alpha", 1.0)]
    for _ in range(2):
        changes = jobs.withdraw_loads(spark, obs, "2025-06-05", "2025-06-06", scratch)
        assert sorted(map(tuple, changes.select("location_id", "change", "city", "temp_max").collect())) == want
        assert not any("/kept/" in file for file in changes.inputFiles())       # the kept log is not reduced again
    table = VersionedTable(spark, f"{scratch}/log")
    assert table.read("kept").count() == 4 and table.read("withdrawn").count() == 6
    assert table.last_commit()["version"] == 0
    history = VersionedTable(spark, f"{scratch}/history")
    assert history.read().where("location_id = 2").isEmpty()
    back = jobs.restore_loads(spark, "2025-06-05", "2025-06-06", scratch)
    assert back.exceptAll(obs).isEmpty() and back.count() == len(log)
    assert VersionedTable(spark, history.path).read().where("location_id = 2").count() == 1


def test_empty_queue_and_log(spark, scratch):
    places = spark.createDataFrame([], schemas.LOCATIONS)
    assert jobs.work_request_queue(spark, queue_of(spark, [1]).limit(0), places, fetching.replay, f"{scratch}/a").table.isEmpty()
    obs = spark.createDataFrame([], schemas.OBSERVATIONS)
    assert jobs.withdraw_loads(spark, obs, "2025-06-05", "2025-06-06", f"{scratch}/b").isEmpty()
