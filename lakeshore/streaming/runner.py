"""Small helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def with_trigger(writer: DataStreamWriter, every: str | None = None,
                 available_now: bool = False) -> DataStreamWriter:
    """Processing-time trigger every ``every`` (e.g. '20 seconds'), or process everything
    available now and stop (backfills, replays, tests)."""
    if available_now:
        return writer.trigger(availableNow=True)
    if every:
        return writer.trigger(processingTime=every)
    return writer


def finish(query: StreamingQuery) -> StreamingQuery:
    """Wait for an availableNow query to end and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the newest complete snapshot written by :func:`snapshot_writer`."""
    marker = spark.read.json(f"{folder}/_committed").orderBy("batch_id", ascending=False).first()
    return spark.read.parquet(marker["path"])


def snapshot_writer(folder: str):
    """A ``foreachBatch`` function that stores each batch's rows as a new snapshot folder
    and then records it as committed; readers take the newest committed snapshot, so a
    half-written one is never seen. Replaying a batch rewrites the same folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        path = f"{folder}/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(path)
        batch.sparkSession.createDataFrame([(batch_id, path)], "batch_id long, path string") \
            .write.mode("append").json(f"{folder}/_committed")

    return write
