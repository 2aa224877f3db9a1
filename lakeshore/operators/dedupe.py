"""Keeping one row per key, chosen by an ordering.

Implemented as a grouped ``min_by``/``max_by`` whose ordering is a struct of the order
columns. Unlike ``row_number()`` over a window, this aggregates map-side before the shuffle,
so a key holding a large share of all rows is collapsed in every task instead of being
sorted in one. The payload may hold any type (maps included).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], keep: Sequence[str] | None,
          agg) -> DataFrame:
    keep = [c for c in (keep if keep is not None else df.columns) if c not in keys]
    ordering = F.struct(*[F.col(c) for c in order])
    payload = F.struct(*[F.col(c) for c in keep])
    picked = df.groupBy(*keys).agg(agg(payload, ordering).alias("_pick"))
    return picked.select(*keys, *[F.col(f"_pick.{c}").alias(c) for c in keep])


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  keep: Sequence[str] | None = None) -> DataFrame:
    """The row with the smallest ``order`` per key (NULL order values sort first)."""
    return _pick(df, keys, order, keep, F.min_by)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 keep: Sequence[str] | None = None) -> DataFrame:
    """The row with the largest ``order`` per key."""
    return _pick(df, keys, order, keep, F.max_by)
