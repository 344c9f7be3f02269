"""Time bounds outside the session's time zone, and staging lines that are hard to split."""

import time
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from wxframe.functions.columns import moment
from wxframe.sources.staging_csv import parse_staging_lines


@pytest.mark.parametrize("zone", ["Asia/Tokyo", "America/New_York"])
def test_time_bounds_ignore_the_process_time_zone(spark, monkeypatch, zone):
    with monkeypatch.context() as patch:
        patch.setenv("TZ", zone)
        time.tzset()
        stored = F.lit("2024-03-01 05:00:00").cast("timestamp_ntz")
        same = spark.range(1).select(stored == moment(datetime(2024, 3, 1, 5))).first()[0]
    time.tzset()
    assert same


def test_hard_staging_lines(spark):
    # made-up lines
    expected = {",1.0,2.0,3.0,City": "bad_date", ",,,,": "bad_date", '2024-01-01,1,2,"3"x,City': "bad_number",
                '2024-01-01,1,2,3,"Nor"vale': "good", "2024-01-01,1,2,3": "field_count",
                f'2024-01-01,1,2,3,"{"a" * 20000}"': "good", '2024-01-01,1,2,3,"Nor, ""vale"""': "good"}
    lines = spark.createDataFrame([("f", i, x) for i, x in enumerate(expected)],
                                  "file_name string, line_no long, line string")
    rows = {r.line: r for r in parse_staging_lines(lines).collect()}
    assert {line: r.status for line, r in rows.items()} == expected
    assert rows['2024-01-01,1,2,3,"Nor"vale'].city == '"Nor"vale'
    assert rows['2024-01-01,1,2,3,"Nor, ""vale"""'].city == 'Nor, "vale"'
