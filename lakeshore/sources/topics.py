"""Message topics as streaming DataFrames.

Live topics are read with Spark's Kafka source. Archived topics (Kafka-shaped Parquet
files with key, value, topic, partition, offset, timestamp, timestampType) replay through
the file source with the same schema, so every streaming job runs on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

MESSAGE_SCHEMA = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
               starting_offsets: str = "latest", max_offsets_per_trigger: int | None = None,
               min_partitions: int | None = None, **options) -> DataFrame:
    """Subscribe to a Kafka topic. Extra options (``kafka.security.protocol``,
    ``kafka.sasl.mechanism``, ``kafka.sasl.jaas.config``...) pass through unchanged.

    ``min_partitions`` splits each topic partition's offset range over several tasks, so a
    topic with few partitions is still decoded by many cores without a shuffle.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    if min_partitions:
        reader = reader.option("minPartitions", min_partitions)
    return reader.options(**options).load()


def read_topic_files(spark: SparkSession, folder: str, name_glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay an archived topic: a folder of Kafka-shaped Parquet files, optionally only the
    files whose name matches ``name_glob``; each trigger picks up newly arrived files."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_table_stream(spark: SparkSession, base: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The table ``{base}/{name}.parquet``, one file or a folder of files, read as a stream
    with its stored schema."""
    path = f"{base.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The streaming file source takes a single file only as the match of a pattern.
    return reader.parquet(f"{path[:-1]}[t]")


def read_lines(spark: SparkSession, fmt: str = "socket", **options) -> DataFrame:
    """A stream of text lines (``value``): a TCP socket (host, port, includeTimestamp) or a
    text folder (path)."""
    if fmt == "text":
        return spark.readStream.options(**{k: v for k, v in options.items() if k != "path"}) \
            .text(options["path"])
    return spark.readStream.format(fmt).options(**options).load()
