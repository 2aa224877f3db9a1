"""Routing rows into complementary branches without losing any."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def route(df: DataFrame, keep_when: Column, name: str = "route",
          kept: str = "kept", skipped: str = "skipped") -> DataFrame:
    """Label each row ``kept`` when ``keep_when`` is true, else ``skipped`` (NULL included)."""
    return df.withColumn(name, F.when(F.coalesce(keep_when, F.lit(False)), F.lit(kept))
                         .otherwise(F.lit(skipped)))


def split_routes(df: DataFrame, keep_when: Column) -> tuple[DataFrame, DataFrame]:
    """(kept, skipped) as two complementary, null-safe filters."""
    cond = F.coalesce(keep_when, F.lit(False))
    return df.where(cond), df.where(~cond)
