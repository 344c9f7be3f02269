"""Streaming jobs: several micro-batches, a stop and a restart from the
checkpoint, compared with the batch results over the whole table."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from wxframe.operators import history
from wxframe.operators.current import current_observations
from wxframe.plans import jobs
from wxframe.sources import payloads
from wxframe.sources.tables import VersionedTable, read_input
from wxframe.operators.quality import load_volume_by_day
from wxframe.streaming import jobs as streams

from .conftest import data_root


def split_table(src: str, out_dir: str, parts: int, sort_by: str | None = None,
                seed: int = 7) -> list[str]:
    """Write the table as ``parts`` files; sorted by ``sort_by`` (cut points
    may fall inside one value) or shuffled.  Returns the file paths in order."""
    df = pq.read_table(src).to_pandas()
    df = df.sort_values(sort_by, kind="mergesort") if sort_by else df.sample(frac=1, random_state=seed)
    size = -(-len(df) // parts)
    os.makedirs(out_dir, exist_ok=True)
    paths = []
    for i in range(parts):
        chunk = df.iloc[i * size:(i + 1) * size]
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        chunk.to_parquet(path, index=False)
        paths.append(path)
    return paths


def stage(paths, src_dir, first):
    """Move the first ``first`` files into the watched folder."""
    os.makedirs(src_dir, exist_ok=True)
    for p in paths[:first]:
        os.replace(p, os.path.join(src_dir, os.path.basename(p)))


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("folder", ["odd"])
def test_stream_current_observations_restart(spark, scratch, folder):
    data_dir = os.path.join(data_root(), folder)
    files = split_table(f"{data_dir}/observations.parquet", f"{scratch}/staged", 5)
    watched = f"{scratch}/watched"
    stage(files, watched, 2)
    ck, table = f"{scratch}/ck", f"{scratch}/table"
    streams.stream_current_observations(spark, watched, table, ck, max_files=1)
    stage(files[2:], watched, 3)
    streams.stream_current_observations(spark, watched, table, ck, max_files=1)
    want = current_observations(read_input(spark, data_dir, "observations"))
    assert same_rows(VersionedTable(spark, table).read(), want)


def test_stream_load_counts_restart(spark, scratch):
    data_dir = os.path.join(data_root(), "sf0.001")
    files = split_table(f"{data_dir}/observations.parquet", f"{scratch}/staged", 4)
    watched = f"{scratch}/watched"
    stage(files, watched, 1)
    ck, table = f"{scratch}/ck", f"{scratch}/table"
    streams.stream_load_counts(spark, watched, table, ck, max_files=1)
    stage(files[1:], watched, 3)
    streams.stream_load_counts(spark, watched, table, ck, max_files=1)
    got = streams.load_counts_result(spark, table)
    want = load_volume_by_day(read_input(spark, data_dir, "observations")).drop("late_rows")
    assert same_rows(got, want)


def test_stream_snapshot_with_loads_across_batches(spark, scratch):
    data_dir = os.path.join(data_root(), "odd")
    files = split_table(f"{data_dir}/observations.parquet", f"{scratch}/staged", 7,
                        sort_by="loaded_at")
    watched = f"{scratch}/watched"
    stage(files, watched, 3)
    ck, table = f"{scratch}/ck", f"{scratch}/table"
    streams.stream_snapshot(spark, watched, table, ck, max_files=1)
    stage(files[3:], watched, 4)
    streams.stream_snapshot(spark, watched, table, ck, max_files=2, source_complete=True)
    want = history.snapshot_history(read_input(spark, data_dir, "observations"))
    assert same_rows(streams.read_snapshot(spark, table), want)


def test_history_survives_a_stop_between_its_two_commits(spark, scratch, monkeypatch):
    data_dir = os.path.join(data_root(), "odd")
    files = split_table(f"{data_dir}/observations.parquet", f"{scratch}/staged", 4, sort_by="loaded_at")
    watched, ck, table = f"{scratch}/watched", f"{scratch}/ck", f"{scratch}/table"
    stage(files, watched, 4)
    replace, stops = VersionedTable.replace, []

    def stop_once(self, df, progress=None):
        if progress == {"batch_id": 1} and self.path.endswith("/pending") and not stops:
            stops.append(progress)
            raise RuntimeError("stopped between the commits")
        return replace(self, df, progress)

    monkeypatch.setattr(VersionedTable, "replace", stop_once)
    with pytest.raises(Exception, match="stopped between the commits"):
        streams.stream_snapshot(spark, watched, table, ck, max_files=1)
    streams.stream_snapshot(spark, watched, table, ck, max_files=1, source_complete=True)
    assert stops
    assert same_rows(streams.read_snapshot(spark, table), history.snapshot_history(read_input(spark, data_dir, "observations")))


def test_history_stream_rewrites_only_touched_buckets(spark, scratch):
    from wxframe import schemas
    day = dt.date(2025, 1, 1)
    rows = [(i, "Alpha", day, 20.0, None, 10.0, 0.0, dt.datetime(2025, 1, 2)) for i in range(200)]     # made up for the test
    rows += [(3, "Alpha", day, 20.0, None, 11.0, 0.0, dt.datetime(2025, 1, 3)), (4, "Alpha", day, 20.0, None, 11.0, 0.0, dt.datetime(2025, 1, 4))]
    watched, table = f"{scratch}/watched", f"{scratch}/table"
    paths = []
    for part in (rows[:201], rows[201:]):
        spark.createDataFrame(part, schemas.OBSERVATIONS).coalesce(1).write.mode("append").parquet(watched)
        streams.stream_snapshot(spark, watched, table, f"{scratch}/ck")
        paths.append(set(VersionedTable(spark, f"{table}/history").last_commit()["data_paths"]))
    assert len(paths[0]) == len(paths[1]) == 16 and len(paths[1] - paths[0]) == 1


def test_stream_ingest_any_order(spark, scratch):
    data_dir = os.path.join(data_root(), "odd")
    files = split_table(f"{data_dir}/api_responses.parquet", f"{scratch}/staged", 4)
    watched = f"{scratch}/watched"
    locs = read_input(spark, data_dir, "locations")
    stage(files, watched, 2)
    ck, table = f"{scratch}/ck", f"{scratch}/table"
    streams.stream_ingest(spark, watched, locs, table, ck, max_files=1)
    stage(files[2:], watched, 2)
    streams.stream_ingest(spark, watched, locs, table, ck, max_files=1)
    resp = read_input(spark, data_dir, "api_responses")
    want = payloads.latest_daily_rows(resp, locs).select(*jobs.RAW_COLUMNS)
    assert same_rows(VersionedTable(spark, f"{table}/rows").read().select(*jobs.RAW_COLUMNS), want)
    rej = VersionedTable(spark, f"{table}/rejects").read()
    assert rej.count() == rej.select("response_id").distinct().count()
    assert same_rows(rej, payloads.payload_rejects(resp))


def test_stream_survives_a_failed_batch(spark, scratch, monkeypatch):
    """A sink failure stops the query; the rerun replays the batch from the
    checkpoint and the table ends as if nothing had failed."""
    data_dir = os.path.join(data_root(), "sf0.001")
    files = split_table(f"{data_dir}/observations.parquet", f"{scratch}/staged", 3)
    watched = f"{scratch}/watched"
    stage(files, watched, 3)
    ck, table = f"{scratch}/ck", f"{scratch}/table"
    real_commit = VersionedTable._commit
    calls = {"n": 0}

    def flaky(self, *args, **kwargs):
        calls["n"] += 1
        if calls["n"] == 3:  # the second micro-batch (after the create)
            raise RuntimeError("injected sink failure")
        return real_commit(self, *args, **kwargs)

    monkeypatch.setattr(VersionedTable, "_commit", flaky)
    with pytest.raises(Exception):
        streams.stream_current_observations(spark, watched, table, ck, max_files=1)
    monkeypatch.setattr(VersionedTable, "_commit", real_commit)
    streams.stream_current_observations(spark, watched, table, ck, max_files=1)
    want = current_observations(read_input(spark, data_dir, "observations"))
    assert same_rows(VersionedTable(spark, table).read(), want)


def test_stream_keeps_running_until_stopped(spark, scratch):
    data_dir = os.path.join(data_root(), "sf0.001")
    files = split_table(f"{data_dir}/observations.parquet", f"{scratch}/staged", 2)
    watched = f"{scratch}/watched"
    stage(files, watched, 1)
    ck, table = f"{scratch}/ck", f"{scratch}/table"
    q = streams.stream_load_counts(spark, watched, table, ck, until_done=False)
    try:
        q.processAllAvailable()
        stage(files[1:], watched, 1)
        q.processAllAvailable()
    finally:
        q.stop()
    want = load_volume_by_day(read_input(spark, data_dir, "observations")).drop("late_rows")
    assert same_rows(streams.load_counts_result(spark, table), want)
