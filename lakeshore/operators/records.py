"""Flattening nested records carried in array columns (for example one REST page per row)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pick(record: Column, path: str) -> Column:
    """A dotted path inside a struct column (``address.country``); NULL when any level is NULL."""
    out = record
    for part in path.split("."):
        out = out[part]
    return out


def flatten_records(df: DataFrame, field: str, mapping: Mapping[str, str],
                    keep: Sequence[str] = (), position: str | None = "pos") -> DataFrame:
    """One row per element of the array column ``field``: the ``keep`` columns, the 1-based
    ``position`` in the array, and one column per ``mapping`` entry (output name -> dotted
    path inside the element). Rows whose array is NULL or empty give nothing."""
    exploded = df.select(*keep, F.posexplode(field).alias("_pos", "_r"))
    pos = [(F.col("_pos") + 1).cast("int").alias(position)] if position else []
    return exploded.select(*keep, *pos,
                           *[pick(F.col("_r"), path).alias(name) for name, path in mapping.items()])
