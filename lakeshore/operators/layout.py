"""Physical layout: spreading rows over partitions and profiling the result."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rebalance(df: DataFrame, n: int = 5) -> DataFrame:
    """Spread rows round-robin over ``n`` partitions."""
    return df.repartition(n)


def partition_profile(df: DataFrame) -> DataFrame:
    """Rows per non-empty partition: ``partition_id``, ``num_rows``."""
    return (df.select(F.spark_partition_id().alias("partition_id"))
            .groupBy("partition_id").agg(F.count(F.lit(1)).alias("num_rows")))
