"""Tables laid out along a space-filling curve, read by file ranges.

Rows that are close in every chosen column land in the same files, so that a filter on any of
them (one city, one year) needs few files. A small table beside the data holds each file's
smallest and largest values; :func:`read_clustered` opens only the files that can match.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, MapType, StringType, TimestampType, VariantType

# Bits of each column's place on the curve: 64 steps that hold about as many rows each.
BITS = 6


def _number(df: DataFrame, name: str, shared: int) -> Column:
    """A number in the order of the column's values; texts by six bytes after ``shared`` letters."""
    kind, value = df.schema[name].dataType, F.col(name)
    if isinstance(kind, StringType):
        head = F.hex(F.encode(F.substring(value, shared + 1, 6), "UTF-8"))
        return F.conv(F.rpad(head, 12, "0"), 16, 10).cast("double")
    if isinstance(kind, DateType):
        return F.unix_date(value).cast("double")
    return (F.unix_micros(value) if isinstance(kind, TimestampType) else value).cast("double")


def curve(df: DataFrame, by: Sequence[str]) -> Column:
    """Each row's place on a Z-order curve through the columns ``by``; a NULL comes first."""
    ends = df.agg(*(f(name) for name in by for f in (F.min, F.max))).first()
    numbers = [_number(df, name, len(os.path.commonprefix([ends[2 * i], ends[2 * i + 1]]))
                       if isinstance(ends[2 * i], str) else 0) for i, name in enumerate(by)]
    shares = [i / (1 << BITS) for i in range(1, 1 << BITS)]
    cuts = df.agg(*(F.percentile_approx(n, shares) for n in numbers)).first()
    bits = []
    for j, (number, limits) in enumerate(zip(numbers, cuts)):
        bounds = F.array(*(F.lit(x) for x in limits or [])).cast("array<double>")
        step = F.when(number.isNull(), 0).otherwise(F.size(F.filter(bounds, lambda x: x <= number)))
        bits += [F.shiftleft(F.shiftright(step, i).bitwiseAND(F.lit(1)).cast("long"), i * len(by) + j)
                 for i in range(BITS)]
    return reduce(Column.bitwiseOR, bits)


def write_clustered(df: DataFrame, path: str, by: Sequence[str], files: int) -> None:
    """Write ``df`` to the new folder ``path`` as about ``files`` files, clustered on ``by``.

    ``df`` is read four times, so pass a stored table. Ranges over the curve, the columns and a
    hash of the row hold about equal numbers of rows, also where one value has most of them.
    """
    plain = [F.col(f"`{f.name}`") for f in df.schema if not isinstance(f.dataType, (MapType, VariantType))]
    (df.repartitionByRange(files, curve(df, by), *by, F.xxhash64(*plain))
     .sortWithinPartitions(*by).write.parquet(f"{path}/data"))
    stored = df.sparkSession.read.parquet(f"{path}/data")
    (stored.groupBy(F.col("_metadata.file_name").alias("file"))
     .agg(F.count(F.lit(1)).alias("rows"), *(F.struct(F.min(c).alias("low"), F.max(c).alias("high")).alias(c)
                                            for c in by))
     .write.parquet(f"{path}/ranges"))


def read_clustered(spark: SparkSession, path: str,
                   between: Mapping[str, tuple[Any, Any]]) -> DataFrame:
    """Rows whose columns lie between the given values, both included, from the files that can
    hold such rows. A NULL lies between no values."""
    ranges, wanted = spark.read.parquet(f"{path}/ranges"), F.lit(True)
    for name, (low, high) in between.items():
        ranges = ranges.where((F.col(f"{name}.high") >= F.lit(low)) & (F.col(f"{name}.low") <= F.lit(high)))
        wanted = wanted & F.col(name).between(F.lit(low), F.lit(high))
    files = [f"{path}/data/{r.file}" for r in ranges.select("file").collect()]
    schema = spark.read.parquet(f"{path}/data").schema
    if not files:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*files).where(wanted)
