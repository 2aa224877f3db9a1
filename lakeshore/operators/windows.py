"""Per-group window measures over an ordered series (weeks per country).

All four share ``partitionBy(by)``, so Spark shuffles once and only re-sorts within
partitions for the value ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"


def number_rows(df: DataFrame, by: str, order: str, name: str = "RowNum") -> DataFrame:
    """1-based position in ``order`` within each group."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(by).orderBy(order)))


def rank_by_value(df: DataFrame, by: str, value: str, name: str = "rank") -> DataFrame:
    """Rank by ``value`` descending within each group; ties share a rank, leaving gaps."""
    return df.withColumn(name, F.rank().over(Window.partitionBy(by).orderBy(F.col(value).desc())))


def running_total(df: DataFrame, by: str, order: str, value: str,
                  name: str = "AccumulateValue") -> DataFrame:
    """Sum of ``value`` from the first row through the current one, rounded to 2 places."""
    w = (Window.partitionBy(by).orderBy(order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumn(name, F.round(F.sum(F.col(value).cast(MONEY)).over(w), 2).cast("double"))


def percent_growth(df: DataFrame, by: str, order: str, value: str,
                   name: str = "PercentGrowth") -> DataFrame:
    """100 x (value - previous row's value) / previous, rounded to 2 places.

    0.0 on each group's first row; NULL when the previous value is 0 or NULL. Computed in
    DECIMAL so half-up rounding is exact.
    """
    w = Window.partitionBy(by).orderBy(order)
    cur = F.col(value).cast(MONEY)
    prev = F.lag(F.col(value), 1).over(w).cast(MONEY)
    first = F.row_number().over(w) == 1
    growth = F.try_divide((cur - prev) * F.lit(100), prev)
    return df.withColumn(
        name,
        F.when(first, F.lit(0.0)).otherwise(
            F.when(prev != 0, F.round(growth, 2).cast("double"))))
