"""Reading the input tables and replacing stored tables safely.

Plain Parquet tables have no transactions: an overwrite deletes the old files
before the new ones exist, so a failed job would leave nothing readable.
:class:`VersionedTable` writes each new content to a fresh folder and only then
appends one row to a small commit log.  Readers resolve the newest committed
version, so the old rows stay readable during and after a failed run, and a
progress value (the last load time applied, say) commits together with the
data it describes.  It assumes one writer at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxframe import schemas

COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("data_paths", T.ArrayType(T.StringType())),
    T.StructField("rows", T.LongType()),
    T.StructField("progress", T.StringType()),
    T.StructField("committed_at", T.TimestampNTZType()),
    T.StructField("schema_json", T.StringType()),
    T.StructField("buckets", T.IntegerType()),
])

# Column and folder name of the hash bucket in bucketed tables.
BUCKET = "bucket"
_BUCKET_DIR = re.compile(r"/bucket=([0-9]+)$")


def bucket_of(key: str, buckets: int):
    """The hash bucket of a key column, 0 .. buckets - 1."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table, ``{data_dir}/{name}.parquet``, with its declared schema.

    Columns are selected by name and cast to the declared types, so a later
    projection prunes the Parquet read down to the columns it uses.
    """
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    schema = schemas.INPUTS.get(name)
    if schema is None:
        return df
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class VersionedTable:
    """A table stored as numbered versions plus an append-only commit log."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.log_path = f"{self.path}/_commits"
        # the newest commit this object has read or made; with one writer per
        # table it stays current, so a long stream does not re-read the log
        # (one small file per commit) for every batch
        self._last: dict | None = None

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(self.log_path)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    def last_commit(self) -> dict | None:
        if self._last is not None:
            return self._last
        log = self._log()
        if log is None:
            return None
        rows = log.orderBy(F.col("version").desc()).limit(1).collect()
        self._last = rows[0].asDict() if rows else None
        return self._last

    def exists(self) -> bool:
        return self.last_commit() is not None

    def progress(self):
        commit = self.last_commit()
        if commit is None or commit["progress"] is None:
            return None
        return json.loads(commit["progress"])

    def read(self, part: str | None = None) -> DataFrame:
        """The newest committed version, or one named part of it."""
        commit = self.last_commit()
        if commit is None:
            raise FileNotFoundError(f"no committed version in {self.path}")
        paths = commit["data_paths"]
        if part is not None:
            paths = [f"{p}/{part}" for p in paths]
        if not paths:
            schema = T.StructType.fromJson(json.loads(commit["schema_json"]))
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(*paths)

    def append(self, df: DataFrame, progress=None) -> dict:
        """Add rows to the table: columns are matched by name and cast to the
        table's types, written to a new folder, and committed as a version
        made of the previous folders plus the new one (no rewrite of the old
        rows)."""
        last = self.last_commit()
        if last is None:
            raise FileNotFoundError(f"no committed version in {self.path}; create it first")
        schema = self.read().schema
        rows = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        return self._commit(lambda data_path: self._write(rows, data_path), progress,
                            keep=list(last["data_paths"]), schema=schema)

    def replace(self, df: DataFrame, progress=None) -> dict:
        """Write ``df`` as the next version and commit it with ``progress``.

        Returns the commit record, including the number of rows written,
        counted while writing.
        """
        return self._commit(lambda data_path: self._write(df, data_path), progress,
                            schema=df.schema)

    def replace_parts(self, parts: dict[str, DataFrame], progress=None) -> dict:
        """Write several named DataFrames as one version, committed together;
        the row count recorded is that of the first part."""
        def write(data_path):
            counts = [self._write(df, f"{data_path}/{name}") for name, df in parts.items()]
            return counts[0]
        return self._commit(write, progress)

    def _write(self, df: DataFrame, path: str) -> int:
        counter = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        df.observe(counter, F.count(F.lit(1)).alias("rows")).write.parquet(path)
        return self._observed_rows(counter, path)

    def _observed_rows(self, counter: Observation, path: str) -> int:
        """Rows counted while writing; a plan whose tasks all had empty input
        reports no metrics, and then the written files' footers are counted."""
        try:
            return counter.get["rows"]
        except Exception:
            return self.spark.read.parquet(path).count()

    # ------------------------------------------------------------ bucketed

    def create_bucketed(self, schema: T.StructType) -> dict:
        """Commit an empty bucketed table with ``schema``."""
        return self._commit(lambda data_path: 0, None, schema=schema,
                            new_paths=lambda data_path: [])

    def rebucket(self, key: str, buckets: int) -> dict:
        """Rewrite the whole table in another number of buckets, for a table
        that has outgrown its own."""
        return self._commit_buckets(self.read(), key, buckets, keep=[], progress=self.progress())

    def upsert_bucketed(self, incoming: DataFrame, key: str, buckets: int, merge,
                        progress=None, in_ranges: bool = False) -> dict:
        """Merge ``incoming`` into a bucketed table, rewriting only the
        buckets it touches.

        ``merge(old_rows, incoming)`` returns the new rows of the touched
        buckets, given their old rows.  The new version lists the untouched
        bucket folders of the previous version plus the rewritten ones, so
        the cost of a small batch does not grow with the table, and the
        switch is still one commit.  ``buckets`` counts for the first rows;
        later calls keep the table's own number (see :meth:`rebucket`).
        ``in_ranges`` says that ``merge`` leaves rows in ranges of their
        bucket, so they are written where they are."""
        last = self.last_commit()
        if last is None:
            raise FileNotFoundError(f"no committed version in {self.path}; create it first")
        buckets = last["buckets"] or buckets
        incoming = incoming.persist()      # read for its buckets, then merged
        try:
            return self._upsert(last, incoming, key, buckets, merge, progress, in_ranges)
        finally:
            incoming.unpersist()

    def _upsert(self, last: dict, incoming: DataFrame, key: str, buckets: int, merge, progress,
                in_ranges: bool) -> dict:
        touched = {r[0] for r in incoming.select(bucket_of(key, buckets)).distinct().collect()}
        paths = list(last["data_paths"])
        if not touched:
            # nothing to merge: same folders, new progress
            return self._commit(lambda data_path: 0, progress, keep=paths,
                                schema=T.StructType.fromJson(json.loads(last["schema_json"])),
                                new_paths=lambda data_path: [])
        if any(_BUCKET_DIR.search(p) is None for p in paths):
            raise ValueError(f"{self.path} is not bucketed; create it with create_bucketed")
        keep = [p for p in paths if int(_BUCKET_DIR.search(p).group(1)) not in touched]
        redo = [p for p in paths if p not in keep]
        schema = T.StructType.fromJson(json.loads(last["schema_json"]))
        old = (self.spark.read.schema(schema).parquet(*redo) if redo
               else self.spark.createDataFrame([], schema))
        new = merge(old, incoming).select(*schema.fieldNames())
        return self._commit_buckets(new, key, buckets, keep=keep, progress=progress, in_ranges=in_ranges)

    def _commit_buckets(self, df: DataFrame, key: str, buckets: int, keep, progress,
                        in_ranges: bool = False) -> dict:
        written = {}

        def write(data_path):
            counter = Observation(f"rows_{uuid.uuid4().hex[:8]}")
            out = df.withColumn(BUCKET, bucket_of(key, buckets)).observe(
                counter, F.count(F.lit(1)).alias("rows"),
                F.collect_set(BUCKET).alias("buckets"))
            # a bucket lies in few files; a large one is split over several tasks
            (out if in_ranges else out.hint("rebalance", BUCKET)).write.partitionBy(BUCKET).parquet(data_path)
            try:
                metrics = counter.get
                rows, found = metrics["rows"], list(metrics["buckets"])
            except Exception:
                # no metrics when every task had empty input: read the folder
                back = self.spark.read.parquet(data_path)
                rows = back.count()
                found = [r[0] for r in back.select(BUCKET).distinct().collect()]
            written["paths"] = [f"{data_path}/{BUCKET}={b}" for b in sorted(found)]
            return rows

        return self._commit(write, progress, keep=keep, schema=df.schema,
                            new_paths=lambda data_path: written["paths"], buckets=buckets)

    def _commit(self, write, progress, keep: list[str] | None = None, schema=None,
                new_paths=None, buckets: int | None = None) -> dict:
        last = self.last_commit()
        version = 0 if last is None else last["version"] + 1
        data_path = f"{self.path}/v{version:06d}-{uuid.uuid4().hex[:8]}"
        rows = write(data_path)
        added = [data_path] if new_paths is None else new_paths(data_path)
        record = {
            "version": version,
            "data_paths": (keep or []) + added,
            "rows": rows,
            "progress": None if progress is None else json.dumps(progress),
            "committed_at": datetime.now(timezone.utc).replace(tzinfo=None),
            "schema_json": None if schema is None else schema.json(),
            "buckets": buckets or (last["buckets"] if last and keep else None),
        }
        (self.spark.createDataFrame([record], COMMIT_SCHEMA)
         .coalesce(1).write.mode("append").parquet(self.log_path))
        self._last = record
        return record

    def create_if_absent(self, schema: T.StructType) -> None:
        if not self.exists():
            self.replace(self.spark.createDataFrame([], schema))

    def register_view(self, name: str) -> DataFrame:
        df = self.read()
        df.createOrReplaceTempView(name)
        return df
