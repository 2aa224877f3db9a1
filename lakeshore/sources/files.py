"""File readers.

Every reader accepts an explicit schema; passing one avoids the extra inference scan and
keeps types stable (partition values such as ``007`` stay text, dates stay dates).
"""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# The Avro source ships with Spark under this class name; the short name "avro" is only
# registered when the external module is on the class path.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

# One CSV dialect for staging and reading back: RFC 4180 quoting (a quote inside a value is
# doubled), the conventional \N NULL marker distinct from the empty string, multi-line
# values, an explicit line separator (so a CR LF inside a value is kept) and no whitespace
# trimming. A text that reads like the marker is staged with one more backslash.
STAGED_CSV_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}
# Writing additionally quotes every value, so empty strings are written as "" and never
# confused with the NULL marker.
STAGED_CSV_WRITE_OPTIONS = dict(STAGED_CSV_OPTIONS, quoteAll="true")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored as ``{base}/{name}.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def from_rows(spark: SparkSession, rows, schema) -> DataFrame:
    """A table from literal rows with a declared schema."""
    return spark.createDataFrame(rows, schema)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet file or folder."""
    return spark.read.parquet(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             **options) -> DataFrame:
    """CSV with a header row; types are inferred only when no schema is given."""
    reader = spark.read.option("header", "true").options(**options)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", "true").csv(path)


def read_json(spark: SparkSession, path: str, schema: StructType | str | None = None,
              **options) -> DataFrame:
    """A directory of JSON lines."""
    reader = spark.read.options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    """An Avro folder."""
    return spark.read.format(AVRO_FORMAT).load(path)


def read_partitioned(spark: SparkSession, path: str, fmt: str, schema: StructType | str) -> DataFrame:
    """A ``partitionBy`` directory, restoring partition columns from the paths.

    The schema must list the partition columns too; it keeps their declared types instead of
    the guessed ones (``007`` would otherwise become the integer 7).
    """
    return (spark.read.format(fmt).schema(schema)
            .option("basePath", path).load(path))


# How many tasks list the folders of a table; by default there is one for each folder.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# The setting holds for the whole session, so threads change it in turn and put back what they found.
TURN = threading.Lock()


@contextmanager
def listing_tasks(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Let tables that are opened inside the block list their folders in at most ``tasks`` tasks."""
    with TURN:
        before = spark.conf.get(LISTING_TASKS, None)
        spark.conf.set(LISTING_TASKS, tasks)
        try:
            yield
        finally:
            if before is None:
                spark.conf.unset(LISTING_TASKS)
            else:
                spark.conf.set(LISTING_TASKS, before)


# Characters that are read at once from each of many small files. By default a million are, and the
# memory for them is allocated anew for every file.
SMALL_FILE_BUFFER = 64 * 1024


def read_staged(spark: SparkSession, path: str, schema: StructType | str,
                fail_fast: bool = True, tasks: int | None = None) -> DataFrame:
    """Headerless staged text files read by column position with a declared schema.

    ``fail_fast`` makes a malformed row fail the read instead of turning into NULLs. ``tasks``
    is for folders with many small files: at most so many tasks list and read them, where Spark
    would start one for each folder and one for every few files.
    """
    reader = (spark.read.options(**STAGED_CSV_OPTIONS).option("multiLine", "true")
              .option("mode", "FAILFAST" if fail_fast else "PERMISSIVE")
              .option("enforceSchema", "true").schema(schema))
    if tasks:
        with listing_tasks(spark, tasks):
            staged = reader.option("inputBufferSize", SMALL_FILE_BUFFER).csv(path).coalesce(tasks)
    else:
        staged = reader.csv(path)
    return staged.select(*(
        F.when(F.col(f.name).rlike(r"^\\{2,}N$"), F.expr(f"substring(`{f.name}`, 2)")).otherwise(F.col(f.name))
        .alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name) for f in staged.schema))
