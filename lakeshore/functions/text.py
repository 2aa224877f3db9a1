"""Tokenizing typed text lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tokens(line: Column) -> Column:
    """Split on the single space character only, keeping empty tokens, case and punctuation."""
    return F.split(line, " ", -1)


def tokenize(lines: DataFrame, col: str = "value", out: str = "word", keep=()) -> DataFrame:
    """One row per token of each line (an empty line gives one empty token)."""
    return lines.select(*keep, F.explode(tokens(F.col(col))).alias(out))
