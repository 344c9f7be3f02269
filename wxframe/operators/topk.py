"""Top-k rows per group.

``row_number() <= k`` over a window: Spark plans the filter as a window group
limit on both sides of the shuffle, so every map task keeps at most ``k`` rows
per group before exchanging.  A hot group costs no more network than a small
one, and no group is ever collected whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, group: list[str], order: list[Column], k: int,
          rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order``, with the rank in
    ``rank_col``."""
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= k))
