"""Groups of near-duplicate texts by SetSketch registers.

A text is the set of its word shingles.  A sketch keeps, for each of many hash
functions, the smallest hash value on an exponential scale, as a small number;
registers of two sketches agree about as often as their sets overlap, and the
larger of two registers is that of the union.  Texts that agree on a whole band of
registers are compared: first by the likelihood of their overlap, then on their
full sets.

Texts with equal sets count once.  In a band's bucket every text is first compared
with the most central one.  After that only texts of different groups are compared, and
only those that differ from the centre in the same way, so a large group needs few
comparisons and no link is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from wxframe.llm.joins import keep_listed
from wxframe.llm.tokens import CACHE_ENTRIES, text_bytes
from wxframe.session import storage_root

# A pair with an overlap of 0.8 agrees on no band with a probability of 5e-5.
BANDS, ROWS = 42, 7
REGISTERS = BANDS * ROWS
# Base, rate and largest value of the registers, as the sketch's authors propose for 16 bits.
BASE, RATE, TOP = 1.001, 20.0, (1 << 16) - 2
BLOCK = 2048
MULTIPLIERS = np.random.default_rng(11).integers(1, 1 << 63, REGISTERS, np.uint64) * np.uint64(2) + np.uint64(1)
# Estimates from this many registers are off by 0.2 once in 10^15 pairs.
ESTIMATE_SLACK = 0.2


class Shingler(dict):
    """Hashes of the word shingles of texts, A-Z taken as a-z."""

    def __missing__(self, word: bytes) -> int:
        value = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        self[word] = value
        return value

    def shingles(self, text: bytes, size: int) -> np.ndarray:
        """Distinct shingle hashes in rising order; a shorter text is one shingle."""
        if len(self) > CACHE_ENTRIES:
            self.clear()
        words = text.lower().split()
        if not words:
            return np.zeros(0, np.uint64)
        h = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        size = min(size, len(h))
        total = np.full(len(h) - size + 1, size, np.uint64)
        for i in range(size):
            total = (total ^ h[i:len(h) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
            total ^= total >> np.uint64(29)
        return np.unique(total)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The registers of a set of hashes."""
    lowest = np.full(REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), BLOCK):
        lowest = np.minimum(lowest, (MULTIPLIERS[:, None] * shingles[at:at + BLOCK]).min(1))
    exponential = -np.log1p(-(lowest.astype(np.float64) + 1) / 2.0 ** 64 * (1 - 2.0 ** -50)) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / math.log(BASE)), 0, TOP + 1).astype(np.uint16)


def estimate_overlap(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of pairs of sets, from registers (a row each) and set sizes."""
    larger, smaller, total = (a > b).sum(1), (a < b).sum(1), size_a + size_b
    u, v = size_a / total, size_b / total
    # the overlap is at most that of the smaller set in the larger one
    grid = np.linspace(0.001, 0.999, 200)[:, None] * np.minimum(u / v, v / u)

    def chance(x: np.ndarray) -> np.ndarray:
        return np.maximum(-np.log1p(-x * (BASE - 1) / BASE) / math.log(BASE), 1e-12)

    more, less = chance(u - v * grid), chance(v - u * grid)
    same = np.maximum(1 - more - less, 1e-12)
    fit = larger * np.log(more) + smaller * np.log(less) + (a.shape[1] - larger - smaller) * np.log(same)
    return grid[fit.argmax(0), np.arange(len(u))]


def _digest(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, set_key (NULL for texts without words) and registers of each row."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in batches:
            sets = [shingler.shingles(t, size) for t in text_bytes(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, sets), pa.int64()),
                 pa.array([blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                 pa.array([sketch(s).tobytes() if len(s) else None for s in sets], pa.binary())],
                ["doc_id", "n_shingles", "set_key", "registers"])

    return docs.select("doc_id", "text").mapInArrow(
        digest, "doc_id long, n_shingles long, set_key binary, registers binary")


def _likely(pairs: DataFrame, classes: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) whose sketches do not rule out the overlap."""
    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.stack([np.frombuffer(r, np.uint16) for r in batch.column(c).to_pylist()]) for c in ("ra", "rb"))
                estimate = estimate_overlap(a, b, *(batch.column(c).to_numpy().astype(float) for c in ("na", "nb")))
                yield batch.select(["a", "b"]).filter(pa.array(estimate >= least - ESTIMATE_SLACK))

    side = {x: classes.select(F.col("node").alias(x), F.col("registers").alias(f"r{x}"), F.col("n_shingles").alias(f"n{x}"))
            for x in "ab"}
    # sets of too different sizes cannot overlap enough
    sized = pairs.join(side["a"], "a").join(side["b"], "b").filter(
        F.least("na", "nb") >= F.greatest("na", "nb") * least)
    return sized.select("a", "b", "ra", "rb", "na", "nb").mapInArrow(likely, "a long, b long")


def _full_sets(docs: DataFrame, pairs: DataFrame, size: int) -> DataFrame:
    """node and shingles of each text in ``pairs``."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in batches:
            rows = [shingler.shingles(t, size).view(np.int64) for t in text_bytes(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(pa.int64()))],
                                             ["node", "shingles"])

    nodes = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    return keep_listed(docs.select("doc_id", "text"), nodes).mapInArrow(sets, "node long, shingles array<long>")


def _verified(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs whose full shingle sets overlap by ``percent`` or more."""
    full = _full_sets(docs, pairs, size)
    side = {x: full.select(F.col("node").alias(x), F.col("shingles").alias(f"s{x}")) for x in "ab"}
    both = F.size(F.array_intersect("sa", "sb"))
    return pairs.join(side["a"], "a").join(side["b"], "b").filter(
        100 * both >= percent * (F.size("sa") + F.size("sb") - both)).select("a", "b").distinct()


def _sharing_differences(spokes: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs (a, b) of texts around one centre that may overlap by ``percent`` although no link joins them yet.

    ``spokes`` has a centre ``a``, a text ``b``, the component of the text and ``main``, that of the centre.
    Let D be the shingles that only one of a text and its centre has.  Two texts x and y of n(x) and n(y)
    shingles overlap enough only if they share (w(x) + w(y)) / 2 of their differences, with
    w = |D| - n * (100 - percent) / (100 + percent).  A text that is not linked with its centre has a large w,
    so any partner shares about half of its own differences with it.  Then the two also share one of their
    rarest differences, and mostly those belong to one text alone.
    """
    full = _full_sets(docs, spokes, size)
    side = {x: full.select(F.col("node").alias(x), F.col("shingles").alias(f"s{x}")) for x in "ab"}
    both = spokes.join(side["a"], "a").join(side["b"], "b").withColumn(
        "differences", F.concat(F.array_except("sa", "sb"), F.array_except("sb", "sa")))
    far, near = 100 - percent, 100 + percent

    def shared(sign: int) -> Column:
        """How many differences a partner shares at least, if its w is over ``sign`` times that of an equal text."""
        w = F.size("differences") * near - far * F.size("sb") + sign * far * F.size("sa")
        return F.floor(w / (2 * near)) + 1

    texts = both.select("a", "differences", F.struct(
        "b", "component", "main", F.xxhash64("sa", "sb").alias("sets"), F.size("differences").alias("n"),
        shared(1).alias("of_outsider"), shared(-1).alias("of_any")).alias("text")).checkpoint()
    each = texts.select("a", "text", F.explode("differences").alias("shingle"))
    common = each.groupBy("a", "shingle").agg(F.count("*").alias("texts")).filter("texts > 1")
    # differences of one text alone come first and match nothing
    ordered = each.join(common, ["a", "shingle"]).groupBy("a", "text").agg(
        F.sort_array(F.collect_list(F.struct("texts", "shingle"))).alias("common"))
    place = ordered.select("a", "text.*", F.size("common").alias("n_common"), F.posexplode("common").alias("at", "c")).withColumn(
        "place", F.col("n") - F.col("n_common") + F.col("at"))
    rare = place.select("a", "b", "component", "main", F.col("c.shingle").alias("shingle"),
                        (F.col("place") <= F.col("n") - F.col("of_outsider")).alias("rare"),
                        (F.col("place") <= F.col("n") - F.col("of_any")).alias("listed")).checkpoint()
    outsiders = rare.filter("component <> main and listed").select(
        "a", "shingle", F.col("b").alias("x"), F.col("component").alias("cx"), F.col("rare").alias("rare_x"))
    return outsiders.join(rare.filter("rare"), ["a", "shingle"]).filter(
        "cx <> component and (component = main or (rare_x and x < b))").select(
        F.least("x", "b").alias("a"), F.greatest("x", "b").alias("b")).distinct()


def _closer(edges: DataFrame) -> DataFrame:
    """``edges`` (a, b with b < a) after a large-star and a small-star step, so that nodes point at smaller ones."""
    both = edges.union(edges.select("b", "a"))
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    # repeated rows are left in until the end, as dropping them takes a shuffle
    stars = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    lowest = stars.groupBy("a").agg(F.min("b").alias("m"))
    return stars.join(lowest, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(lowest).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest reachable node) of every node in ``edges`` (a, b).

    Alternates large-star and small-star steps until every node points at its
    smallest one; the number of steps grows with the logarithm of the longest path.
    """
    edges = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = None
    while True:
        sums = Observation()
        edges = _closer(edges).observe(
            sums, F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("hashes")).checkpoint()
        if sums.get == state:
            break
        state = sums.get
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())


def group_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every row.

    ``docs`` has a unique integer doc_id and text.  Texts are linked if their sets of
    shingles of ``size`` words overlap by ``percent`` or more (Jaccard); component_id is the
    smallest doc_id reachable over links.  A text without words, or NULL, is linked with
    nothing and kept.  Rows that repeat a doc_id are judged as one document.  A row without
    doc_id is kept and groups with nothing.
    """
    storage_root(docs.sparkSession)
    least = percent / 100
    digests = _digest(docs, size).checkpoint()
    known = digests.filter("doc_id is not null and set_key is not null")
    classes = known.groupBy("set_key").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers"))
    classes = classes.checkpoint()

    width = 2 * ROWS
    buckets = classes.select("node", F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.substring("registers", i * width + 1, width)) for i in range(BANDS)])).alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    members = buckets.join(shared, "bucket").checkpoint()
    # the text that shares most with the others, such as the original of many edited copies, links most of them
    shares = members.groupBy("node").agg(F.sum("n").alias("shares"))
    centres = members.join(shares, "node").groupBy("bucket").agg(F.max(F.struct("shares", "node")).alias("centre"))
    members = members.select("bucket", "node").join(centres, "bucket").withColumn("a", F.col("centre.node")).checkpoint()
    first = members.filter("node <> a").select(
        F.least("a", "node").alias("a"), F.greatest("a", "node").alias("b")).distinct()
    links = _verified(_likely(first, classes, least).checkpoint(), docs, size, percent).checkpoint()

    # what the centres did not connect is compared across groups
    groups = connected_components(links)
    placed = members.join(groups, "node", "left").select(
        "bucket", "node", F.col("centre.node").alias("a"), F.coalesce("component", "node").alias("component")).checkpoint()
    mixed = placed.groupBy("bucket").agg(
        F.max(F.when(F.col("node") == F.col("a"), F.col("component"))).alias("main"), F.count("*").alias("n"),
        (F.min("component") < F.max("component")).alias("mixed")).filter("mixed and n > 2").select("bucket", "main")
    spokes = placed.join(mixed, "bucket").filter("node <> a").select(
        "a", F.col("node").alias("b"), "component", "main").distinct().checkpoint()
    across = _sharing_differences(spokes, docs, size, percent)
    more = _verified(_likely(across, classes, least).checkpoint(), docs, size, percent).checkpoint()
    groups = connected_components(groups.union(more).toDF("a", "b"))

    named = classes.select("set_key", "node").join(groups, "node", "left").select(
        "set_key", F.coalesce("component", "node").alias("component"))
    return digests.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
