"""Topic-level streams: printing decoded click events and mirroring a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeshore.operators.events import decode_clicks
from lakeshore.streaming.runner import with_trigger


def decode_value(messages: DataFrame) -> DataFrame:
    """Message values as text (``value string``), as the plain decoding stream prints them."""
    return messages.select(F.col("value").cast("string").alias("value"))


def start_decode_stream(messages: DataFrame, every: str = "30 seconds",
                        sink_format: str = "console", checkpoint: str | None = None,
                        available_now: bool = False, **sink_options) -> StreamingQuery:
    """Decode each message into typed click columns and emit them untruncated in append
    mode on a processing-time trigger (console by default). Sources decide how many tasks
    decode a micro-batch: Kafka by ``min_partitions``, files by their split size."""
    decoded = decode_clicks(messages)
    writer = decoded.writeStream.outputMode("append").format(sink_format)
    if sink_format == "console":
        writer = writer.option("truncate", "false")
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return with_trigger(writer.options(**sink_options), every, available_now).start()


def mirror_rows(messages: DataFrame) -> DataFrame:
    """What a mirror forwards: the topic name and the value bytes unchanged. Key, headers
    and timestamp are not carried."""
    return messages.select("topic", "value")


def start_mirror(messages: DataFrame, checkpoint: str, bootstrap_servers: str | None = None,
                 sink_path: str | None = None, every: str | None = None,
                 available_now: bool = False, **kafka_options) -> StreamingQuery:
    """Copy every message value to the same topic on another cluster (Kafka sink with
    ``bootstrap_servers``), or to Parquet files at ``sink_path``.

    Delivery is at-least-once: after a failure the batch is replayed from the checkpoint.
    Messages moved per batch are reported as the observed metric ``mirrored.messages`` in
    each progress event.
    """
    rows = mirror_rows(messages).observe("mirrored", F.count(F.lit(1)).alias("messages"))
    writer = rows.writeStream.option("checkpointLocation", checkpoint)
    if bootstrap_servers:
        writer = (writer.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
                  .options(**kafka_options))
    else:
        writer = writer.format("parquet").option("path", sink_path)
    return with_trigger(writer, every, available_now).start()
