"""Finds benchmark passages in documents, small edits included.

A passage that lies in a text with at most k edits shares a minimum of its q-grams
with it, all near one diagonal of text position minus passage position (the q-gram
lemma).  Shared q-grams are counted for each item in overlapping bands of diagonals.
In bands with enough of them, every stretch of the item that shares enough is aligned
with the text, so a quote is found wherever in the item it starts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxframe.llm.tokens import text_bytes
from wxframe.session import storage_root

Q = 8
# A stretch of this many bytes of an item is enough to find it.
STRETCH = 128
# So many stretches are aligned at once.
ALIGNED = 32
SHORTEST = 32
TABLE_BITS = 22
# Bytes of benchmark text that go to every task at once; a larger benchmark is searched in turns.
BLOCK_BYTES = 4_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)


def normalized(text: bytes) -> bytes:
    """A-Z in lower case and one space for each run of white space."""
    return b" ".join(text.lower().split())


def grams(text: bytes) -> np.ndarray:
    """The ``Q`` bytes from each position on as one number."""
    return np.ndarray((max(0, len(text) - Q + 1),), "<u8", text, 0, (1,)) if len(text) >= Q else np.zeros(0, np.uint64)


def fewest_edits(stretches: np.ndarray, regions: np.ndarray) -> np.ndarray:
    """For each row, the fewest edits that turn the stretch into some substring of its region."""
    steps = np.arange(regions.shape[1] + 1, dtype=np.int16)
    row = np.zeros((len(regions), len(steps)), np.int16)         # the match may start anywhere
    for i in range(stretches.shape[1]):
        new = np.empty_like(row)
        new[:, 0] = i + 1
        new[:, 1:] = np.minimum(row[:, :-1] + (regions != stretches[:, i, None]), row[:, 1:] + 1)
        row = np.minimum.accumulate(new - steps, axis=1) + steps      # insertions run along the row
    return row.min(1)


class Passages:
    """Benchmark items and an index of their q-grams."""

    def __init__(self, items: list[tuple], max_edits: float):
        known = [(item_id, text) for item_id, text in ((i, normalized(t)) for i, t in items) if len(text) >= SHORTEST]
        self.ids, self.items = [i for i, _ in known], [t for _, t in known]
        sizes = np.array([len(t) for t in self.items], np.int64)
        self.longest = int(sizes.max(initial=0))
        self.lengths = np.minimum(sizes, STRETCH)
        # a lower budget where the lemma would ask for no shared q-gram at all
        self.budgets = np.minimum((self.lengths * max_edits).astype(np.int64), (self.lengths - Q) // (2 * Q))
        self.least = self.lengths - Q + 1 - Q * self.budgets
        found = [grams(t) for t in self.items] or [np.zeros(0, np.uint64)]
        owner = np.repeat(np.arange(len(self.items)), sizes - Q + 1)
        place = np.concatenate([np.arange(len(g)) for g in found])
        every = np.concatenate(found)
        order = np.argsort(every, kind="stable")
        self.grams, self.owner, self.place = every[order], owner[order], place[order]
        self.table = np.zeros(1 << TABLE_BITS, bool)
        self.table[self._slot(self.grams)] = True

    @staticmethod
    def _slot(values: np.ndarray) -> np.ndarray:
        return (values * MIX) >> np.uint64(64 - TABLE_BITS)

    def search(self, text: bytes) -> list[tuple]:
        """(item_id, edits, position) of each item with a stretch in the normalized text."""
        if not self.items or len(text) < SHORTEST:
            return []
        values = grams(text)
        hit = self.table[self._slot(values)]
        # only where enough q-grams of any passages stand close together
        reach = STRETCH + STRETCH // Q
        sums = np.concatenate([[0], np.cumsum(hit)])
        ends = np.minimum(np.arange(len(hit)) + reach, len(hit))
        dense = sums[ends] - sums[:-1] >= self.least.min()
        if not dense.any():
            return []
        edges = np.zeros(len(hit) + 1, np.int64)
        starts = np.flatnonzero(dense)
        edges[starts] += 1
        np.subtract.at(edges, ends[starts], 1)
        at = np.flatnonzero(hit & (edges.cumsum()[:-1] > 0))
        low, high = np.searchsorted(self.grams, values[at]), np.searchsorted(self.grams, values[at], "right")
        times = high - low
        at = np.repeat(at, times)
        where = np.arange(len(at)) - np.repeat(np.cumsum(times) - times, times) + np.repeat(low, times)
        owner, place = self.owner[where], self.place[where]
        diagonal = at - place + self.longest
        found: dict = {}
        for shift in (0, 1):
            # bands twice as wide as any shift within the budget, at two offsets: one holds every match
            width = 4 * (self.budgets[owner] + 1)
            band = owner << 40 | (diagonal + shift * width // 2) // width
            order = np.argsort(band, kind="stable")
            keys, first, counts = np.unique(band[order], return_index=True, return_counts=True)
            for i in np.flatnonzero(counts >= self.least[keys >> 40]).tolist():
                which, k = int(keys[i]) >> 40, int(keys[i]) & ((1 << 40) - 1)
                item, size = self.ids[which], 4 * (int(self.budgets[which]) + 1)
                if found.get(item, (1,))[0] == 0:
                    continue
                match = self._align(which, place[order[first[i]:first[i] + counts[i]]], text,
                                    k * size - shift * size // 2 - self.longest, size)
                if match:
                    found[item] = min(found.get(item, match), match)
        return [(item, *rest) for item, rest in found.items()]

    def _align(self, which: int, places: np.ndarray, text: bytes, diagonal: int, width: int) -> tuple[int, int] | None:
        """Fewest edits of any stretch of an item on ``width`` diagonals of the text, and where; None if over budget.

        ``places`` are where in the item the q-grams lie that the text has on these diagonals.
        """
        item, length, budget = self.items[which], int(self.lengths[which]), int(self.budgets[which])
        shared = np.zeros(len(item) - Q + 2, np.int64)
        shared[places + 1] = 1
        shared = shared.cumsum()
        counts = shared[length - Q + 1:] - shared[:len(item) - length + 1]
        starts = np.flatnonzero(counts >= self.least[which])
        # an edit changes at most Q q-grams, so a stretch that lacks more has more edits
        lowest = -((counts[starts] - (length - Q + 1)) // Q)
        order = np.argsort(lowest, kind="stable")
        starts, lowest = starts[order], lowest[order]
        best = (budget + 1, 0)
        for i in range(0, len(starts), ALIGNED):
            if lowest[i] >= best[0]:
                break
            some = starts[i:i + ALIGNED]
            begin = int(some[0])
            left = max(0, begin + diagonal - budget)
            exact = text.find(item[begin:begin + length], left, left + width + length + 2 * budget)
            if exact >= 0:
                return 0, exact
            at = (some + diagonal - budget)[:, None] + np.arange(width + length + 2 * budget)
            codes = np.frombuffer(text, np.uint8).astype(np.int16)
            regions = np.where((at >= 0) & (at < len(text)), codes[at.clip(0, len(text) - 1)], -1)
            edits = fewest_edits(np.frombuffer(item, np.uint8)[some[:, None] + np.arange(length)], regions)
            k = int(edits.argmin())
            best = min(best, (int(edits[k]), max(0, int(some[k]) + diagonal)))
        return best if best[0] <= budget else None


def find_passages(docs: DataFrame, benchmark: DataFrame, max_edits: float = 0.06) -> DataFrame:
    """doc_id, item_id, edits and position of each benchmark item found in a document.

    An item is found if any 128 bytes of it (or all, if shorter) lie in the text with at
    most ``max_edits`` edits per byte; the case of A-Z and white space do not count.  position is
    about where, in the text with single spaces.  Items of under 32 bytes say too little
    and are not searched.  NULL texts hold nothing; repeated rows are reported each.  The
    documents are read once per ``BLOCK_BYTES`` of benchmark text, without a shuffle.  With
    several blocks, each is searched and its result stored before the next is loaded.
    """
    known = benchmark.filter("text is not null").select("item_id", F.col("text").cast("binary").alias("text"))
    size = known.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = size // BLOCK_BYTES + 1
    id_type, item_type = (d.schema[c].dataType.simpleString() for d, c in ((docs, "doc_id"), (benchmark, "item_id")))
    schema = f"doc_id {id_type}, item_id {item_type}, edits int, position int"

    def searched(block: int) -> DataFrame:
        passages = Passages([(r.item_id, bytes(r.text)) for r in known.filter(
            F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()], max_edits)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(doc_id, *hit) for doc_id, text in zip(batch.column("doc_id"), text_bytes(batch), strict=True)
                        for hit in passages.search(normalized(text))]
                if rows:
                    ids, items, edits, at = zip(*rows, strict=True)
                    yield pa.RecordBatch.from_pylist(
                        [{"doc_id": i.as_py(), "item_id": x, "edits": e, "position": p}
                         for i, x, e, p in zip(ids, items, edits, at, strict=True)], batch_schema(batch, x=items[0]))

        def batch_schema(batch: pa.RecordBatch, x) -> pa.Schema:
            return pa.schema([("doc_id", batch.schema.field("doc_id").type), ("item_id", pa.scalar(x).type),
                              ("edits", pa.int32()), ("position", pa.int32())])

        return docs.select("doc_id", "text").mapInArrow(search, schema)

    if blocks == 1:
        return searched(0)
    storage_root(docs.sparkSession)
    # a stored result does not refer to the index, so only one index is in memory
    return reduce(DataFrame.union, (searched(block).checkpoint() for block in range(blocks)))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, max_edits: float = 0.06) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage; rows without doc_id stay."""
    held = find_passages(docs, benchmark, max_edits).select("doc_id").distinct()
    return docs.join(held, "doc_id", "left_anti").select(docs.columns)
