"""Keeps one document's copy of each line that several documents share.

Most lines of a corpus occur once, so only few have to be compared.

1. Tasks send the 64-bit hashes of their lines, packed by hash range.  For each range two
   Bloom filters are kept: hashes seen once and hashes seen twice.
2. The lines seen twice fill one small filter that all tasks read.  Lines that it may hold
   are suspected; only their 128-bit digests are shuffled, which confirms them and finds
   the first document of each.
3. Every other document drops its copies.

The filters take a fixed amount of memory.  In a corpus with more lines than they tell
apart, more lines are suspected; the result is the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxframe.llm.hash_filter import fill_filter, may_hold
from wxframe.llm.tokens import text_bytes
from wxframe.session import storage_root

SPACE = b" \t\n\x0b\x0c\r"
# Ranges of hashes, and slots of the filters of each.
RANGES, SLOTS = 256, 1 << 24
# Hashes a task holds before it sends them.
HELD = 1 << 22


def line_digests(text: bytes, min_chars: int) -> list[bytes | None]:
    """A digest of each line without outer white space and with a-z for A-Z; none for lines under ``min_chars``."""
    out = []
    for line in text.split(b"\n"):
        key = line.strip(SPACE).lower()
        enough = len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode()) >= min_chars)
        out.append(blake2b(key, digest_size=16).digest() if enough else None)
    return out


def _hashes(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint64)[::2]


def _slot_hashes(hashes: np.ndarray) -> np.ndarray:
    """One hash for all hashes that share a slot, and so cannot be told apart."""
    return (hashes >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)


def _sent_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """Packed hashes of lines by range; a hash that a task meets in several documents is sent twice."""
    def packed(held: list[np.ndarray]) -> pa.RecordBatch:
        hashes, times = np.unique(np.concatenate(held), return_counts=True)
        hashes = np.repeat(hashes, np.minimum(times, 2))
        ends = np.searchsorted(hashes, np.arange(1, RANGES, dtype=np.uint64) << np.uint64(56))
        return pa.RecordBatch.from_arrays(
            [pa.array(range(RANGES), pa.int32()), pa.array([part.tobytes() for part in np.split(hashes, ends)])], ["range", "hashes"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            for text in text_bytes(batch):
                held.append(_hashes(list({d for d in line_digests(text, min_chars) if d})))
                count += len(held[-1])
                if count > HELD:
                    yield packed(held)
                    held, count = [], 0
        if count:
            yield packed(held)

    return docs.select("text").mapInArrow(send, "range int, hashes binary").filter(F.octet_length("hashes") > 0)


def _seen_twice(sent: DataFrame) -> DataFrame:
    """The slots of all hashes that came twice, and of few others."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, once, twice = None, None, None
        for batch in batches:
            for number, packed in zip(batch.column("range").to_pylist(), batch.column("hashes"), strict=True):
                if number != current:
                    current, once, twice = number, np.zeros(SLOTS, bool), np.zeros(SLOTS, bool)
                hashes = np.frombuffer(packed.as_buffer(), np.uint64)
                slots = (hashes >> np.uint64(32) & np.uint64(SLOTS - 1)).astype(np.int64)
                seen = once[slots]
                seen[1:] |= slots[1:] == slots[:-1]      # they are sorted
                new = np.unique(_slot_hashes(hashes[seen & ~twice[slots]]))
                once[slots] = True
                twice[slots[seen]] = True
                yield pa.RecordBatch.from_arrays([pa.array(new.view(np.int64))], ["hash"])

    return sent.repartition("range").sortWithinPartitions("range").mapInArrow(judge, "hash long")


def _suspects(docs: DataFrame, twice, min_chars: int) -> DataFrame:
    """doc_id and digest of each line that the filter ``twice`` may hold, once for a text."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [list({d for d in line_digests(text, min_chars) if d}) for text in text_bytes(batch)]
            digests = [d for ds in found for d in ds]
            rows = np.repeat(np.arange(len(found)), [len(ds) for ds in found])
            held = np.flatnonzero(may_hold(twice.value, _slot_hashes(_hashes(digests))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows[held])), pa.array([digests[i] for i in held], pa.binary())],
                ["doc_id", "digest"])

    return docs.select("doc_id", "text").mapInArrow(find, "doc_id long, digest binary")


def lines_to_drop(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """doc_id and gone, the digests of the lines that a document loses to one with a smaller doc_id."""
    storage_root(docs.sparkSession)
    twice = _seen_twice(_sent_hashes(docs, min_chars)).checkpoint()
    suspects = _suspects(docs, fill_filter(twice, twice.count()), min_chars).checkpoint()
    first = suspects.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"),
                                           F.bool_or(F.isnull("doc_id")).alias("unnumbered"))
    shared = first.filter((F.col("first") < F.col("last")) | F.col("unnumbered") & F.col("first").isNotNull())
    gone = suspects.join(shared.select("digest", "first"), "digest").filter(~F.col("doc_id").eqNullSafe(F.col("first")))
    return gone.groupBy("doc_id").agg(F.collect_set("digest").alias("gone"))


def _kept(min_chars: int) -> Column:
    """What stays of ``text`` without the lines in ``gone``: text, number of lines, lines dropped and SHA-256."""
    @F.arrow_udf("struct<text: string, n_lines: bigint, n_dropped: bigint, sha256: string>")
    def keep(texts: pa.Array, gone: pa.Array) -> pa.Array:
        out = []
        for text, drop in zip(texts.cast(pa.binary()), gone.to_pylist(), strict=True):
            text = text.as_py() or b""
            lines = text.split(b"\n")
            total = len(lines)
            if drop:
                drop = set(drop)
                lines = [line for line, digest in zip(lines, line_digests(text, min_chars), strict=True) if digest not in drop]
            kept = b"\n".join(lines)
            out.append({"text": kept.decode(), "n_lines": total, "n_dropped": total - len(lines), "sha256": sha256(kept).hexdigest()})
        return pa.array(out, pa.struct([("text", pa.string()), ("n_lines", pa.int64()), ("n_dropped", pa.int64()), ("sha256", pa.string())]))

    return keep("text", "gone")


def _with_drops(docs: DataFrame, min_chars: int) -> DataFrame:
    drops = lines_to_drop(docs.select("doc_id", "text"), min_chars).withColumnRenamed("doc_id", "drop_id")
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", "text")
    return rows.join(drops, F.col("doc_id").eqNullSafe(F.col("drop_id")), "left")


def report_shared_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """doc_id, n_lines, n_dropped and kept_sha256 (of what stays) for each row; see ``drop_shared_lines``."""
    out = _with_drops(docs.select("doc_id", "text"), min_chars).select("doc_id", _kept(min_chars).alias("kept"))
    return out.select("doc_id", "kept.n_lines", "kept.n_dropped", F.col("kept.sha256").alias("kept_sha256"))


def drop_shared_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """``docs`` without the lines that a document with a smaller doc_id also holds.

    Lines are compared without outer white space and without regard to the case of A-Z.  Those
    under ``min_chars`` characters always stay, as do a line's repeats within its first document.
    Rows with one doc_id are one document; rows without doc_id are another, which comes last.
    NULL and empty texts are one empty line; NULL stays NULL.  All rows and other columns stay.
    """
    out = _with_drops(docs, min_chars).select("doc", F.when(F.col("text").isNotNull(), _kept(min_chars)["text"]).alias("kept"))
    return out.select(*[F.col("kept").alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])
