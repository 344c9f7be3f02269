"""Removes byte strings that occur more than once in a corpus.

The classic way ranks all positions of all texts by growing prefixes: positions
whose prefix is unique drop out, the others are ranked again by a longer one, up to
the threshold.  Here Spark groups positions by hashes of those prefixes instead of
sorting the bytes, and starts from few positions: of the windows of ``length``
bytes that share their smallest hashed part, only that part's position is ranked.
Equal windows have equal parts, so none is missed.

1. Positions whose part is unique drop out.
2. The others are ranked by all bytes of their windows.  If those repeat as a
   whole, all the windows do.
3. What is left, at the edges of repeated passages, is ranked window by window.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxframe.llm.hash_filter import fill_filter, may_hold
from wxframe.llm.tokens import text_bytes
from wxframe.session import run_folder

BYTE_VALUES = np.random.default_rng(17).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
FACTOR = 0x9E3779B97F4A7C15 | 5
FACTOR_INVERSE = pow(FACTOR, -1, 1 << 64)


class TextHash:
    """Hashes of any part of a text in constant time, from sums of weighted bytes."""

    powers = inverses = np.ones(1, np.uint64)

    def __init__(self, text: bytes):
        n = len(text)
        if n >= len(TextHash.powers):
            size = 1 << max(17, (n + 1).bit_length())
            for name, factor in (("powers", FACTOR), ("inverses", FACTOR_INVERSE)):
                column = np.full(size, factor, np.uint64)
                column[0] = 1
                setattr(TextHash, name, np.multiply.accumulate(column))
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(BYTE_VALUES[np.frombuffer(text, np.uint8)] * TextHash.powers[:n], out=self.sums[1:])

    def parts(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        h = (self.sums[end] - self.sums[start]) * TextHash.inverses[:len(self.sums)][start]
        h ^= h >> np.uint64(31)
        h *= np.uint64(0xBF58476D1CE4E5B9)
        return h ^ (h >> np.uint64(29))

    def all_parts(self, size: int) -> np.ndarray:
        n = len(self.sums) - size
        return self.parts(slice(0, n), slice(size, size + n))


def ranked_positions(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows that share their smallest part: its hash, the hash of the run's bytes, first and last start."""
    if len(text) < length:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    part = length // 2
    hashes = TextHash(text)
    bits = np.uint64(len(text).bit_length())
    # the position in the low bits makes the first of equal parts the smallest
    lowest = (hashes.all_parts(part) >> bits << bits) | np.arange(len(text) - part + 1, dtype=np.uint64)
    span, parts = 1, length - part + 1
    while span < parts:
        step = min(span, parts - span)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        span += step
    at = (lowest & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    last = np.append(first[1:] - 1, len(at) - 1)
    anchor = at[first]
    whole = hashes.parts(first, last + length) + (anchor - first).astype(np.uint64)
    return hashes.parts(anchor, anchor + part), whole, first, last


def covered(starts: list[dict], length: int, size: int) -> np.ndarray:
    """Which bytes lie in windows that start within the given runs."""
    edges = np.zeros(size + 1, np.int64)
    for run in starts:
        edges[run["first"]] += 1
        edges[run["last"] + length] -= 1
    return edges[:-1].cumsum() > 0


def _runs(docs: DataFrame, length: int) -> DataFrame:
    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [ranked_positions(t, length) for t in text_bytes(batch)]
            rows = np.repeat(batch.column("row").to_numpy(), [len(f[0]) for f in found])
            if len(rows):
                part, whole, first, last = (np.concatenate(c) for c in zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part.view(np.int64)), pa.array(whole.view(np.int64)), pa.array(rows),
                     pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32))],
                    ["part", "whole", "row", "first", "last"])

    return docs.select("row", "text").mapInArrow(rank, "part long, whole long, row long, first int, last int")


def _run_keys(row: np.ndarray, first: np.ndarray) -> np.ndarray:
    key = row.view(np.uint64) * np.uint64(FACTOR) + first.astype(np.uint64)
    key ^= key >> np.uint64(32)
    return key * np.uint64(0xBF58476D1CE4E5B9)


def _key_column() -> Column:
    @F.arrow_udf("long")
    def key(row: pa.Array, first: pa.Array) -> pa.Array:
        return pa.array(_run_keys(row.to_numpy(), first.to_numpy()).view(np.int64))

    return key("row", "first")


def _windows(docs: DataFrame, length: int, chosen: Broadcast) -> DataFrame:
    """A hash for each window of the runs that the filter ``chosen`` holds."""
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(batch.column("row").to_numpy(), text_bytes(batch), strict=True):
                _, _, first, last = ranked_positions(text, length)
                open_runs = may_hold(chosen.value, _run_keys(np.full(len(first), row), first))
                if open_runs.any():
                    at = np.concatenate([np.arange(a, b + 1) for a, b in zip(first[open_runs], last[open_runs], strict=True)])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(TextHash(text).parts(at, at + length).view(np.int64)), pa.array(np.full(len(at), row)),
                         pa.array(at.astype(np.int32))], ["window", "row", "at"])

    return docs.select("row", "text").mapInArrow(hashes, "window long, row long, at int")


def _cut(touched: DataFrame, length: int) -> DataFrame:
    """What stays of each text after its runs of windows are removed."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, runs in zip(text_bytes(batch), batch.column("runs").to_pylist(), strict=True):
                gone = covered(runs, length, len(text))
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                out.append((len(text) - len(kept), spans, sha256(kept).hexdigest(), kept.decode(errors="ignore")))
            columns = list(zip(*out, strict=True)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                 pa.array(columns[2], pa.string()), pa.array(columns[3], pa.string())],
                ["row", "n_removed", "n_spans", "kept_sha256", "kept_text"])

    return touched.select("row", "text", "runs").mapInArrow(
        cut, "row long, n_removed long, n_spans long, kept_sha256 string, kept_text string")


def cut_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """row, n_removed, n_spans, kept_sha256 and kept_text of the texts that may lose bytes.

    A byte is removed if it lies in a string of ``length`` bytes that also starts anywhere
    else in the corpus, the same text included.  ``docs`` has row (a unique number) and
    text.  kept_text leaves out a character that lost part of its bytes.
    """
    spark = docs.sparkSession
    kind, same_part = Window.partitionBy("part", "whole"), Window.partitionBy("part")
    # equal runs repeat as a whole; of each, one is compared with the different runs around the same part
    runs = _runs(docs, length).repartition("part").select(
        "row", "first", "last", (F.count("*").over(kind) > 1).alias("sure"),
        ((F.min(F.struct("row", "first")).over(kind) == F.struct("row", "first"))
         & (F.min("whole").over(same_part) != F.max("whole").over(same_part))).alias("open"))
    run = F.struct("first", "last")
    by_row = runs.filter("sure or open").groupBy("row").agg(
        F.collect_list(F.when(F.col("sure"), run)).alias("runs"), F.collect_list(F.when(F.col("open"), F.col("first"))).alias("open"))
    path = run_folder(spark, "repeated-text")
    by_row.write.parquet(path)
    by_row = spark.read.parquet(path)

    compared = by_row.select("row", F.explode("open").alias("first"))
    chosen = fill_filter(compared.select(_key_column()), compared.count())
    repeated = _windows(docs, length, chosen).repartition("window").select(
        "row", "at", F.count("*").over(Window.partitionBy("window")).alias("n")).filter("n > 1")
    found = repeated.groupBy("row").agg(F.collect_list(F.struct(F.col("at").alias("first"), F.col("at").alias("last"))).alias("found"))
    none = F.array().cast("array<struct<first:int,last:int>>")
    touched = docs.select("row", "text").join(by_row.select("row", "runs"), "row").join(found, "row", "left")
    return _cut(touched.withColumn("runs", F.concat("runs", F.coalesce("found", none))), length)


def _numbered(docs: DataFrame) -> DataFrame:
    return docs.withColumn("row", F.monotonically_increasing_id())


def report_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept_sha256 of each row; see ``cut_repeats``.

    Texts are UTF-8 bytes; NULL is empty.  Repeated rows count as copies of each other.
    ``docs`` must give its rows in the same order each time it is read, as files do.
    """
    docs = _numbered(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    cut = cut_repeats(docs, length).drop("kept_text")
    whole = docs.select("row", "doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
                        F.sha2(F.col("text").cast("binary"), 256).alias("sha"))
    return whole.join(cut, "row", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).cast("long").alias("n_spans"), F.coalesce("kept_sha256", "sha").alias("kept_sha256"))


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """``docs`` with the repeated strings cut out of ``text``; see ``report_repeats`` for the input.

    All other columns and all rows stay.  NULL stays NULL.
    """
    numbered = docs.select(F.struct("*").alias("doc"), "text").withColumn("row", F.monotonically_increasing_id())
    cut = cut_repeats(numbered.select("row", "text"), length).filter("n_removed > 0").select("row", "kept_text")
    out = numbered.select("row", "doc").join(cut, "row", "left")
    return out.select(*[F.coalesce("kept_text", "doc.text").alias(c) if c == "text" else F.col("doc")[c].alias(c)
                        for c in docs.columns])
