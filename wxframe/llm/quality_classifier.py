"""Expected quality grade of texts, from ordinal regression on graded documents.

A cumulative-link model: all grades share one weight per hashed text feature, and
ordered thresholds on the same score separate them.  It gives the probability of
each grade or better, and so an expected grade to select by.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxframe.llm.tokens import text_bytes

# Words and runs of marks, in lower case; bytes from 0x80 on belong to words.
TOKENS = re.compile(rb"[a-z0-9\x80-\xff]+|[^\sa-z0-9\x80-\xff]+")
UPPER = re.compile(rb"[A-Z]")
HASH_BITS = 18
# Distinct tokens are counted in blocks of this many, as their share of a whole text falls with its length.
BLOCK = 100


def features(text: bytes) -> list[int]:
    """Hashed features of a whole text: each distinct token once, and a few shares in steps."""
    lower = text.lower()
    tokens = TOKENS.findall(lower)
    distinct = set(tokens)
    in_blocks = sum(len(set(tokens[i:i + BLOCK])) for i in range(0, len(tokens), BLOCK))
    size = len(text) or 1
    marks = sum(map(len, re.findall(rb"[#*$%&|<>!]+", text)))
    lines = [x for x in lower.split(b"\n") if x]
    shares = (b"upper", len(UPPER.findall(text)) / size), (b"marks", marks / size), \
        (b"distinct", in_blocks / (len(tokens) or 1)), (b"same lines", 1 - len(set(lines)) / (len(lines) or 1))
    mask = (1 << HASH_BITS) - 1
    found = {crc32(t) & mask for t in distinct}
    found.update(crc32(b"share:%s:%d" % (name, int(10 * share))) & mask for name, share in shares)
    return list(found)


class OrdinalModel:
    """P(grade >= k) = sigmoid(weights . features - thresholds[k - 1])."""

    def __init__(self, weights: np.ndarray, thresholds: np.ndarray):
        self.weights, self.thresholds = weights, thresholds

    @classmethod
    def fit(cls, rows: list[np.ndarray], grades: np.ndarray, n_grades: int,
            epochs: int = 8, rate: float = 0.1, penalty: float = 1e-2, seed: int = 3) -> OrdinalModel:
        """Stochastic gradient steps with per-weight rates; rare grades count for more than their number."""
        weights, squares = np.zeros(1 << HASH_BITS), np.full(1 << HASH_BITS, 1e-2)
        # the gaps between thresholds stay positive as exponentials
        gaps = np.zeros(n_grades - 1)
        gaps[0] = -1.0
        gap_squares = np.full(n_grades - 1, 1e-2)
        levels = np.arange(1, n_grades)
        counts = np.bincount(grades, minlength=n_grades)
        importance = np.sqrt(counts.max() / np.maximum(counts, 1))
        # features of a few documents say nothing about others
        common = max(3, len(rows) // 400)
        seen = np.bincount(np.concatenate(rows), minlength=1 << HASH_BITS) if rows else np.zeros(1 << HASH_BITS)
        rows = [r[seen[r] >= common] for r in rows]
        order = np.random.default_rng(seed)
        for _ in range(epochs):
            for i in order.permutation(len(rows)):
                x, thresholds = rows[i], gaps[0] + np.concatenate([[0.0], np.exp(gaps[1:]).cumsum()])
                p = 1 / (1 + np.exp(thresholds - weights[x].sum()))
                # each threshold asks one question: is the grade at least k?
                error = (p - (grades[i] >= levels)) * importance[grades[i]]
                g = error.sum() + penalty * weights[x]
                squares[x] += g * g
                weights[x] -= rate * g / np.sqrt(squares[x])
                tail = -error[::-1].cumsum()[::-1]
                step = np.concatenate([tail[:1], tail[1:] * np.exp(gaps[1:])])
                gap_squares += step * step
                gaps -= rate * step / np.sqrt(gap_squares)
        return cls(weights.astype(np.float32), gaps[0] + np.concatenate([[0.0], np.exp(gaps[1:]).cumsum()]))

    def tails(self, x: list[int]) -> np.ndarray:
        """P(grade >= k) for k = 1, 2, ..."""
        return 1 / (1 + np.exp(self.thresholds - float(self.weights[x].sum())))


def fit_model(graded: DataFrame, n_grades: int = 3, sample: int = 12000) -> OrdinalModel:
    """A model from at most about ``sample`` documents with text and grade (0 is worst).

    The sample is drawn by a hash of the text, the same on each run.  Only hashed
    features leave the executors.  Rows with a NULL grade are not used.
    """
    known = graded.filter(F.col("grade").between(0, n_grades - 1)).select("text", F.col("grade").cast("int"))
    n = known.count()
    if n > sample:
        known = known.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(sample / n * (1 << 30)))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array([features(t) for t in text_bytes(batch)], pa.list_(pa.int32())), batch.column("grade")],
                ["x", "grade"])

    rows = known.mapInArrow(hashed, "x array<int>, grade int").toArrow()
    return OrdinalModel.fit([np.array(x, np.int64) for x in rows["x"].to_pylist()],
                            rows["grade"].to_numpy().astype(np.int64), n_grades)


def grade_documents(docs: DataFrame, model: OrdinalModel, select: int | None = None,
                    at_least: float = 0.4) -> DataFrame:
    """doc_id, expected_grade, tails (P(grade >= 1), P(grade >= 2), ...) and kept.

    A document is kept if it has grade ``select`` (by default the best) or better
    with a probability of ``at_least``.  A NULL text is empty and graded by the
    thresholds alone.  Each row gives one row, NULL or repeated doc_ids included.  No
    shuffle.
    """
    level = (select or len(model.thresholds)) - 1
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tails = [model.tails(features(t)) for t in text_bytes(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([float(t.sum()) for t in tails], pa.float64()),
                 pa.array([t.tolist() for t in tails], pa.list_(pa.float64())),
                 pa.array([bool(t[level] >= at_least) for t in tails], pa.bool_())],
                ["doc_id", "expected_grade", "tails", "kept"])

    return docs.select("doc_id", "text").mapInArrow(
        grade, f"doc_id {id_type}, expected_grade double, tails array<double>, kept boolean")
