"""The request queue: retries, time limits, and no second call for a stored request.

Requests, replies and coordinates are made up for the tests."""

import json
import os
import time
from collections import Counter

import pytest

from wxframe import schemas
from wxframe.plans import catalog, jobs
from wxframe.sources import fetching

from .conftest import data_root

REQUEST = "request_id long, location_id long"


def counted(folder, transport):
    """A transport that leaves an empty file for each call."""
    os.makedirs(folder, exist_ok=True)

    def call(request, attempt):
        open(f"{folder}/{request['request_id']}-{attempt}-{time.time_ns()}", "w").close()
        return transport(request, attempt)
    return call


def calls(folder):
    return Counter(int(name.split("-")[0]) for name in os.listdir(folder))


def test_attempts_end_with_a_final_status(spark, scratch):
    answers = {1: [(200, "ok")], 2: [(429, "wait"), (200, "second")], 3: [(None, None), (503, "a"), (502, "b"), (200, "late")],
               4: [(404, "gone"), (200, "never")], 5: [], 6: [(500, "x"), (None, None), (None, None)]}
    rows = [(i, n, *a) for i, found in answers.items() for n, a in enumerate(found, 1)]
    replies = spark.createDataFrame(rows * 2, schemas.ARCHIVE_REPLIES)
    queue = fetching.with_answers(spark.createDataFrame([(i, 10 * i) for i in answers], REQUEST), replies)
    got = jobs.fetch_queue(spark, queue, fetching.replay, scratch).table.collect()
    assert sorted(map(tuple, got)) == [
        (1, 10, 1, 200, "ok"), (2, 20, 2, 200, "second"), (3, 30, 3, 502, "b"), (4, 40, 1, 404, "gone"),
        (5, 50, 3, None, None), (6, 60, 3, None, None)]


def test_a_stopped_task_does_not_call_again_for_what_it_stored(spark, scratch):
    made, stop = f"{scratch}/calls", f"{scratch}/stop"
    open(stop, "w").close()

    def stops_once(request, attempt):
        if request["request_id"] == 12 and os.path.exists(stop):
            os.rename(stop, f"{stop}ped")
            raise RuntimeError("the machine is gone")
        return 200, json.dumps(request)

    queue = spark.createDataFrame([(i, i) for i in range(20)], REQUEST)
    transport = counted(made, stops_once)
    with pytest.raises(Exception, match="the machine is gone"):
        jobs.fetch_queue(spark, queue, transport, scratch, tasks=1)
    before = calls(made)
    assert before[12] == 1 and set(before.values()) == {1}
    first = jobs.fetch_queue(spark, queue, transport, scratch, tasks=1)
    assert first.rows == 20 and calls(made) == Counter({i: 1 for i in range(20)}) + Counter([12])
    # a rerun calls for new requests only
    more = jobs.fetch_queue(spark, queue.union(spark.createDataFrame([(99, 1)], REQUEST)), transport, scratch)
    assert more.rows == 1 and more.table.count() == 21
    assert calls(made) == Counter({i: 1 for i in range(20)}) + Counter([12, 99])


def test_a_call_that_hangs_counts_as_no_reply(spark, scratch):
    def slow(request, attempt):
        time.sleep(30 if attempt == 1 else 0)
        return 200, "woke up"

    queue = spark.createDataFrame([(1, 1)], REQUEST)
    start = time.time()
    assert [tuple(r) for r in jobs.fetch_queue(spark, queue, slow, scratch, timeout=0.3).table.collect()] == [(1, 1, 2, 200, "woke up")]
    assert time.time() - start < 20


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recorded_replies_as_a_plain_loop_reads_them(spark, folder):
    data = os.path.join(data_root(), folder)
    replies = {(r["request_id"], r["attempt"]): r for r in spark.read.parquet(f"{data}/archive_replies.parquet").collect()}
    want = set()
    for r in spark.read.parquet(f"{data}/archive_requests.parquet").collect():
        for attempt in (1, 2, 3):
            reply = replies.get((r["request_id"], attempt))
            status = reply["http_status"] if reply else None
            if status is not None and status != 429 and status < 500:
                break
        want.add((r["request_id"], r["location_id"], attempt, status, reply["body"] if status is not None else None))
    got = catalog.fetch_daily(spark, data).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_journal_keeps_whole_replies(scratch):
    reply = {"request_id": 1234, "location_id": None, "attempts": 2, "http_status": 200, "body": "é\n" * 10}
    for folder in (scratch, f"file:{scratch}", f"file://{scratch}"):
        assert fetching.Journal(folder).find(1) is None
    fetching.Journal(f"file:{scratch}").store(reply)
    assert fetching.Journal(scratch).find(1234) == reply
