"""The raw log that keeps every load, strict reply decoding, and bucketed tables."""

import json
import os

from pyspark.sql import functions as F

from wxframe.plans import jobs
from wxframe.sources import payloads
from wxframe.sources.tables import VersionedTable, read_input

from .conftest import data_root


def _put(old, new):
    return old.join(new.select("k"), "k", "left_anti").unionByName(new)


def test_another_bucket_count_repeats_no_key(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    rows = spark.range(200).select(F.col("id").alias("k"), F.lit(0).alias("v"))
    table.create_bucketed(rows.schema)
    table.upsert_bucketed(rows, "k", 16, _put)
    for k in (3, 77, 150):
        table.upsert_bucketed(spark.range(k, k + 1).select(F.col("id").alias("k"), F.lit(1).alias("v")),
                              "k", 32, _put)
    # a new reader takes the number of buckets from the table
    again = VersionedTable(spark, str(tmp_path / "t"))
    again.rebucket("k", 8)
    again.upsert_bucketed(rows.where("k = 5").withColumn("v", F.lit(1)), "k", 16, _put)
    found = again.read().collect()
    assert len(again.last_commit()["data_paths"]) == 8
    assert sorted(r.k for r in found) == list(range(200)) and sum(r.v for r in found) == 4


def test_replies_append_once(spark, tmp_path):
    folder = os.path.join(data_root(), "sf0.001")
    obs, replies, places = (read_input(spark, folder, t) for t in ("observations", "api_responses", "locations"))
    half = replies.where("response_id % 2 = 0")
    want = payloads.decode_daily_payloads(replies).count()
    path = str(tmp_path / "log")
    first = jobs.append_daily_loads(spark, obs, half, places, path)
    second = jobs.append_daily_loads(spark, obs, replies, places, path)
    third = jobs.append_daily_loads(spark, obs, replies, places, path)
    assert (first.rows + second.rows, third.rows) == (want, 0)
    assert third.table.count() == obs.count() + want


def test_only_one_whole_json_object_is_accepted(spark):
    # made-up replies
    def body(measure="[1.5, 2.0]", time='["2024-01-01", "2024-01-02"]', after=""):
        return ('{"daily": {"time": %s, "temperature_2m_max": %s, "temperature_2m_mean": [1, 2], '
                '"precipitation_sum": [0.0, null]}}%s' % (time, measure, after))

    cases = [(body(), [1.5, 2.0]), (body(after=" \n"), [1.5, 2.0]), (body('["1.5", 2.0]'), [None, 2.0]),
             (body("[true, 2.0]"), [None, 2.0]), (body("[[1], 2.0]"), [None, 2.0]),
             (body(after=" x"), "not_json"), (body(after="{}"), "not_json"), (body(after=", {}"), "not_json"),
             (body(after="] x"), "not_json"), (body(after="} x"), "not_json"), (body("[NaN, 1]"), "not_json"),
             (body().replace('"', "'"), "not_json"), ("", "not_json"), (None, "not_json"), ("[]", "not_json"),
             (json.dumps({"daily": json.dumps(json.loads(body())["daily"])}), "no_daily"),
             (body(time=json.dumps('["2024-01-01", "2024-01-02"]')), "missing_array")]
    replies = spark.createDataFrame([(i, i, 200, b) for i, (b, _) in enumerate(cases)],
                                    "response_id long, location_id long, http_status int, body string")
    found = {r.response_id: r.reason for r in payloads.payload_rejects(replies).collect()}
    for r in payloads.decode_daily_payloads(replies).orderBy("response_id", "pos").collect():
        found.setdefault(r.response_id, []).append(r.temp_max)
    assert found == {i: want for i, (_, want) in enumerate(cases)}
