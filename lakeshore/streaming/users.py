"""Reloading the users table and its report when a complete staged snapshot arrives.

A snapshot is a folder of staged user files; only after it is fully written is a small
marker (snapshot path, sequence number) added to the ``arrivals`` folder. The stream
watches the markers, never the snapshot files, so a half-written snapshot can never
replace the table. Within a micro-batch only the newest marker matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeshore.plans.users import USER_COLUMNS, USERS_9, gender_report, latest_users, user_pages, with_page
from lakeshore.sinks.files import write_staged
from lakeshore.sinks.tables import LoadRejected, load_replace, refresh_report
from lakeshore.sources.files import read_staged
from lakeshore.streaming.runner import finish, with_trigger

MARKER_SCHEMA = "snapshot string, seq long"


def announce_snapshot(spark: SparkSession, arrivals: str, snapshot: str, seq: int) -> None:
    """Record that ``snapshot`` is complete."""
    spark.createDataFrame([(snapshot, seq)], MARKER_SCHEMA).write.mode("append").json(arrivals)


# One row per processed snapshot: what happened to it.
STATUS_SCHEMA = "batch_id long, snapshot string, seq long, status string, users long, reason string"


def start_refresh_on_arrival(spark: SparkSession, arrivals: str, target: str, reports: str,
                             schema, report_name: str = "user_reports", every: str | None = None,
                             available_now: bool = False, checkpoint: str | None = None) -> StreamingQuery:
    """Watch ``arrivals``; for the newest announced snapshot of each micro-batch, replace the
    users table at ``target`` and swap the report view ``report_name``, or leave both as they
    were when the snapshot fails the checks. Every outcome is appended to
    ``{reports}/status``."""

    def per_batch(markers: DataFrame, batch_id: int) -> None:
        newest = markers.orderBy(F.col("seq").desc()).first()
        if newest is None:
            return
        staged = read_staged(spark, newest["snapshot"], with_page(schema))
        try:
            load_replace(staged, target, schema)
            loaded = spark.read.parquet(target)
            refresh_report(gender_report(loaded), report_name, reports)
            row = (batch_id, newest["snapshot"], newest["seq"], "refreshed", loaded.count(), None)
        except LoadRejected as exc:
            row = (batch_id, newest["snapshot"], newest["seq"], "rejected", None, str(exc))
        spark.createDataFrame([row], STATUS_SCHEMA).write.mode("append").json(f"{reports}/status")

    stream = spark.readStream.schema(MARKER_SCHEMA).json(arrivals)
    writer = stream.writeStream.foreachBatch(per_batch).option(
        "checkpointLocation", checkpoint or f"{arrivals}_checkpoint")
    return with_trigger(writer, every, available_now).start()


def refresh_users_on_arrival(spark: SparkSession, base: str, root: str) -> DataFrame:
    """Stage the latest users as snapshot 1, announce it, run the arrival stream, and return
    the status of each processed snapshot (refreshed with the number of users loaded, or
    rejected with the reason, in which case table and report are unchanged)."""
    snapshot = f"{root}/snapshots/1"
    write_staged(latest_users(user_pages(spark, base)).select("page_no", *USER_COLUMNS),
                 snapshot, by=["page_no"])
    announce_snapshot(spark, f"{root}/arrivals", snapshot, 1)
    finish(start_refresh_on_arrival(spark, f"{root}/arrivals", f"{root}/users", f"{root}/reports",
                                    USERS_9, available_now=True))
    return spark.read.schema(STATUS_SCHEMA).json(f"{root}/reports/status")
