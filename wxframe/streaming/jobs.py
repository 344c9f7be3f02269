"""Structured Streaming versions of the loads, the history and the counts.

Each job reads its source with the file stream source, keeps its offsets in a
checkpoint folder (so a restarted query continues where it stopped) and writes
micro-batches through ``foreachBatch`` into a
:class:`~wxframe.sources.tables.VersionedTable`.  The batch id commits
together with the data, and a batch whose id is already committed is skipped,
so a batch replayed after a failure is applied exactly once.  Every merge is
also idempotent on its own: applying the same rows again changes nothing.

Tables kept by key are stored in hash buckets of ``location_id``; a
micro-batch rewrites only the buckets of the locations it touches and commits
the new bucket folders together with the untouched ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxframe import schemas
from wxframe.functions.columns import moment
from wxframe.operators import history
from wxframe.operators.current import clean_measures, merge_latest, upsert_latest
from wxframe.sources import payloads
from wxframe.plans.jobs import DEFAULT_BUCKETS
from wxframe.sources.tables import VersionedTable


def table_glob(data_dir: str, name: str) -> str:
    """A path for the file stream source that matches exactly the table
    ``{data_dir}/{name}.parquet``, whether it is one file or a folder (the
    source needs a folder or a glob, not a single file path)."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def _source(spark: SparkSession, path: str, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _run(stream: DataFrame, apply, checkpoint: str, until_done: bool = True):
    """Start ``stream`` with ``apply`` as its batch sink.  With ``until_done``
    the query processes what is available and stops; otherwise it keeps
    running and the query handle is returned."""
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    if until_done:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return writer.start()


def _committed(table: VersionedTable, batch_id: int) -> bool:
    prog = table.progress()
    return prog is not None and prog.get("batch_id", -1) >= batch_id


# ---------------------------------------------------- current observations

def stream_current_observations(spark: SparkSession, source: str, table_path: str,
                                checkpoint: str, max_files: int | None = None,
                                until_done: bool = True, buckets: int = DEFAULT_BUCKETS):
    """Keep the current-row table up to date from observation files arriving
    in any order: each micro-batch is merged with the stored rows of the
    buckets it touches by the current-row rule (latest load wins, rows of one
    load merge by each column's maximum)."""
    table = VersionedTable(spark, table_path)
    if not table.exists():
        table.create_bucketed(schemas.CURRENT)
    cols = schemas.CURRENT.fieldNames()

    def merge(old: DataFrame, incoming: DataFrame) -> DataFrame:
        return merge_latest(old.select(*cols).unionByName(incoming)).select(*cols)

    def apply(batch: DataFrame, batch_id: int):
        if _committed(table, batch_id):
            return
        table.upsert_bucketed(clean_measures(batch), "location_id", buckets, merge,
                              progress={"batch_id": batch_id})

    return _run(_source(spark, source, schemas.OBSERVATIONS, max_files), apply, checkpoint,
                until_done)


# -------------------------------------------------------- load day counts

def stream_load_counts(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                       max_files: int | None = None, until_done: bool = True,
                       buckets: int = DEFAULT_BUCKETS):
    """Rows and distinct locations per load day, from observations read as a
    stream.  Each micro-batch is counted per load day and location and added to
    the stored counters, so no streaming state grows with the days, and no row
    is dropped as late.  A batch is added once, as its id commits with it."""
    table = VersionedTable(spark, table_path)
    if not table.exists():
        table.create_bucketed(schemas.struct(("load_day", schemas.T.DateType()),
                                             ("location_id", schemas.T.LongType()),
                                             ("rows", schemas.T.LongType())))
    key = ["load_day", "location_id"]

    def merge(old: DataFrame, counted: DataFrame) -> DataFrame:
        return old.unionByName(counted).groupBy(*key).agg(F.sum("rows").alias("rows"))

    def apply(batch: DataFrame, batch_id: int):
        if _committed(table, batch_id):
            return
        counted = batch.groupBy(F.to_date("loaded_at").alias("load_day"), "location_id").agg(
            F.count(F.lit(1)).alias("rows"))
        table.upsert_bucketed(counted, "location_id", buckets, merge, progress={"batch_id": batch_id})

    return _run(_source(spark, source, schemas.OBSERVATIONS, max_files), apply, checkpoint, until_done)


def load_counts_result(spark: SparkSession, table_path: str) -> DataFrame:
    """Per load day: rows and distinct locations, from the stored counters."""
    return (VersionedTable(spark, table_path).read().groupBy("load_day")
            .agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("locations")))


# --------------------------------------------------------------- history

def _history_tables(spark: SparkSession, path: str) -> tuple[VersionedTable, VersionedTable]:
    return VersionedTable(spark, f"{path}/history"), VersionedTable(spark, f"{path}/pending")


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The history that :func:`stream_snapshot` keeps at ``path``."""
    return _history_tables(spark, path)[0].read()


def _apply_complete(table: VersionedTable, rows: DataFrame, buckets: int, progress) -> None:
    def merge(old: DataFrame, new: DataFrame) -> DataFrame:
        return history.apply_loads(old, history.load_batches(new))

    table.upsert_bucketed(rows, "location_id", buckets, merge, progress=progress)


def stream_snapshot(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                    max_files: int | None = None, until_done: bool = True,
                    source_complete: bool = False, buckets: int = DEFAULT_BUCKETS):
    """Keep the type-2 history current from observations arriving in
    ``loaded_at`` order; :func:`read_snapshot` reads it.

    The rows of the newest load time in a micro-batch may continue in the
    next one, so they wait in a small table of their own until a later load
    time shows up; every earlier load time is complete and is applied, which
    rewrites only the buckets of its locations.  The history commits first.  After a
    stop between the two commits the stream repeats the micro-batch: the
    history knows that it has it, and the old pending rows are still there to
    work out the new ones.  With ``source_complete`` (no more rows will arrive)
    the pending load is applied once the available data is processed;
    otherwise it waits for the next run."""
    table, waiting = _history_tables(spark, table_path)
    if not table.exists():
        table.create_bucketed(schemas.HISTORY)
    waiting.create_if_absent(schemas.OBSERVATIONS)

    def apply(batch: DataFrame, batch_id: int):
        if _committed(waiting, batch_id):
            return
        rows = waiting.read().unionByName(batch.select(*schemas.OBSERVATIONS.fieldNames()))
        newest = rows.agg(F.max("loaded_at")).first()[0]
        if newest is None:
            return
        if not _committed(table, batch_id):
            _apply_complete(table, rows.where(F.col("loaded_at") < moment(newest)), buckets, {"batch_id": batch_id})
        waiting.replace(rows.where(F.col("loaded_at") == moment(newest)), progress={"batch_id": batch_id})

    q = _run(_source(spark, source, schemas.OBSERVATIONS, max_files), apply, checkpoint,
             until_done)
    if until_done and source_complete:
        flush_snapshot(spark, table_path, buckets)
    return q


def flush_snapshot(spark: SparkSession, table_path: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Apply the pending load time once no more rows of it will arrive."""
    table, waiting = _history_tables(spark, table_path)
    _apply_complete(table, waiting.read(), buckets, table.progress())
    waiting.replace(spark.createDataFrame([], schemas.OBSERVATIONS), progress=waiting.progress())



# ---------------------------------------------------------------- ingest

def stream_ingest(spark: SparkSession, source: str, locations: DataFrame, table_path: str,
                  checkpoint: str, max_files: int | None = None, until_done: bool = True,
                  buckets: int = DEFAULT_BUCKETS):
    """The daily load as a stream: every micro-batch of archive replies is
    decoded and upserted by key into ``{table_path}/rows`` (the latest
    ``requested_at``, then the largest ``response_id`` wins), and its rejected
    replies join ``{table_path}/rejects`` once per response.  Arrival order
    does not matter.  Each table records the last batch id it applied, so a
    batch replayed after a stop between the two commits finishes the one that
    is missing."""
    rows_t = VersionedTable(spark, f"{table_path}/rows")
    rejects_t = VersionedTable(spark, f"{table_path}/rejects")
    if not rows_t.exists():
        rows_t.create_bucketed(schemas.RAW_TABLE_STAMPED)
    if not rejects_t.exists():
        rejects_t.create_bucketed(schemas.REJECTS)

    def merge_rows(old: DataFrame, new: DataFrame) -> DataFrame:
        return upsert_latest(old, new, order=("requested_at", "response_id"))

    def merge_rejects(old: DataFrame, new: DataFrame) -> DataFrame:
        return old.join(new.select("response_id"), "response_id", "left_anti").unionByName(new)

    def apply(batch: DataFrame, batch_id: int):
        progress = {"batch_id": batch_id}
        if not _committed(rows_t, batch_id):
            rows = payloads.latest_daily_rows(batch, locations).select(
                *schemas.RAW_TABLE_STAMPED.fieldNames())
            rows_t.upsert_bucketed(rows, "location_id", buckets, merge_rows, progress)
        if not _committed(rejects_t, batch_id):
            rejects_t.upsert_bucketed(payloads.payload_rejects(batch), "response_id", buckets,
                                      merge_rejects, progress)

    return _run(_source(spark, source, schemas.API_RESPONSES, max_files), apply, checkpoint,
                until_done)
