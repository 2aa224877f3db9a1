"""Top-k reports.

``top_k`` is a global ordered limit, planned as ``TakeOrderedAndProject`` (each task keeps k
rows; no global sort). ``top_k_per_group`` filters a ``row_number`` window, which Spark plans
with a per-partition ``WindowGroupLimit`` before the shuffle, so a group never ships more
than k candidates per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[str], name: str = "views") -> DataFrame:
    """Rows per key (partial aggregation map-side, so hot keys are pre-combined)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first k rows in a total ``order``."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_name: str = "rank") -> DataFrame:
    """The first k rows of every group by ``order``, with their 1-based position."""
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_name, F.row_number().over(w))
            .where(F.col(rank_name) <= k))
