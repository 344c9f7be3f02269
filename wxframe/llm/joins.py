"""Joins that keep large texts out of the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# So many integer keys take some tens of MB in each executor.
MOST_BROADCAST = 1_000_000


def sent_if_small(df: DataFrame, most: int) -> DataFrame:
    """``df``, marked to go to all executors if it has at most ``most`` rows."""
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df


def keep_listed(df: DataFrame, keys: DataFrame, most: int = MOST_BROADCAST) -> DataFrame:
    """Rows of ``df`` whose key is in ``keys``, a table of one column of distinct integers.

    The keys are counted first.  Up to ``most`` of them are sent to all executors, so
    ``df`` is not shuffled; beyond that both sides are.
    """
    return df.join(sent_if_small(keys, most), keys.columns[0], "left_semi")
