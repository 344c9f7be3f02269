"""A Bloom filter that Spark fills and every task reads."""

from __future__ import annotations

import numpy as np
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 32 MB.  A set too large for it makes more wrong guesses, never a miss.
MOST_BITS = 1 << 28
BITS_EACH = 16


def _probes(bits: int) -> list[Column]:
    """Two bit numbers for each hash, from its lower and its upper half."""
    return [F.col("hash").bitwiseAND(F.lit(bits - 1)), F.shiftrightunsigned("hash", 32).bitwiseAND(F.lit(bits - 1))]


def fill_filter(hashes: DataFrame, members: int) -> Broadcast:
    """A filter of about ``members`` distinct 64-bit hashes, the only column of ``hashes``; see ``may_hold``.

    Each task sets its own bits, and Spark merges them word by word.
    """
    bits = min(MOST_BITS, 1 << max(10, (BITS_EACH * members).bit_length()))
    probe = F.explode(F.array(*_probes(bits))).alias("probe")
    words = hashes.toDF("hash").select(probe).groupBy(F.shiftright("probe", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(probe & 63 as int))")).alias("bits")).toArrow()
    out = np.zeros(bits // 64, np.int64)
    out[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return hashes.sparkSession.sparkContext.broadcast(out.view(np.uint64))


def may_hold(filter_words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the unsigned ``hashes`` may be in the set: all members, and few others."""
    mask = np.uint64(64 * len(filter_words) - 1)
    found = np.ones(len(hashes), bool)
    for probe in (hashes & mask, hashes >> np.uint64(32) & mask):
        found &= (filter_words[probe >> np.uint64(6)] >> (probe & np.uint64(63)) & np.uint64(1)).astype(bool)
    return found
