"""Keeping a keyed document collection in step with a topic.

Each micro-batch is validated (rejects are stored with their reason), reduced to the last
accepted document per key in (timestamp, partition, offset) order, and merged into the
collection: a versioned table whose files are buckets of keys. A bucket holds the keys whose hash
begins with the bucket's bits; one that has grown past ``bucket_size`` is split by further bits
when it is next written. So a batch reads and rewrites only the buckets of its keys, each of
bounded size, however large the collection gets. The merge keeps, per key, the document with the
greatest order, so a replayed batch changes nothing.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeshore.functions import messages as M
from lakeshore.operators.dedupe import last_per_key
from lakeshore.plans.documents import ARRIVAL_ORDER, validate_documents
from lakeshore.sinks.tables import table_exists
from lakeshore.sinks.versions import Conflict, VersionedTable
from lakeshore.streaming.runner import with_trigger

DOCUMENTS = "doc_key string, document string, timestamp timestamp, partition int, offset bigint"
TARGET_COLUMNS = ("doc_key", "document", *ARRIVAL_ORDER)
BUCKET_SIZE = 64 << 20
# Buckets are told apart by this many bits of a key's hash at most.
HASH_BITS = 30


def collection(spark: SparkSession, root: str) -> VersionedTable:
    """The stored documents under ``root``."""
    return VersionedTable(spark, f"{root}/target")


def hash_bits(key: str = "doc_key") -> Column:
    """The first bits of a key's hash, as text of zeros and ones."""
    return F.lpad(F.bin(F.shiftrightunsigned(F.xxhash64(key), 64 - HASH_BITS)), HASH_BITS, "0")


def bucket_of(bits: Column, buckets: Iterable[str]) -> Column:
    """The one of ``buckets`` that a hash falls into. A bucket is named ``b`` and its bits."""
    depths: dict[int, list[str]] = {}
    for name in buckets:
        depths.setdefault(len(name) - 1, []).append(name)
    names = {depth: F.concat(F.lit("b"), F.substring(bits, 1, depth)) for depth in depths}
    return F.coalesce(*(F.when(names[depth].isin(found), names[depth]) for depth, found in depths.items()))


def bits_needed(name: str, size: int, bucket_size: int) -> int:
    """How many bits tell the parts of a bucket of ``size`` bytes apart."""
    return min(HASH_BITS, len(name) - 1 + max(0, math.ceil(math.log2(max(size, 1) / bucket_size))))


def upsert_batch(batch: DataFrame, batch_id: int, root: str, bucket_size: int = BUCKET_SIZE,
                 key: str = "_id") -> None:
    """Apply one batch of messages to the collection stored under ``root``."""
    validated = validate_documents(batch, key, keep=ARRIVAL_ORDER).persist()
    try:
        (validated.where(F.col("status") != "ok")
         .select("partition", "offset", "status", "value").withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(f"{root}/rejects"))
        ok = (validated.where(F.col("status") == "ok")
              .select("doc_key", M.value_text(F.col("value")).alias("document"), *ARRIVAL_ORDER))
        incoming = last_per_key(ok, ["doc_key"], list(ARRIVAL_ORDER)).persist()
        while not merged_into(collection(batch.sparkSession, root), incoming, batch_id, root, bucket_size):
            pass
        incoming.unpersist()
    finally:
        validated.unpersist()


def merged_into(table: VersionedTable, incoming: DataFrame, batch_id: int, root: str,
                bucket_size: int) -> bool:
    """Merge documents into the buckets of their keys; False if another writer was faster."""
    spark = table.spark
    version = table.version()
    stored = table.parts(version=version)
    sizes = Counter()
    for part in stored:
        sizes[part.key] += part.size
    bucket = bucket_of(hash_bits(), sizes or ["b"])
    arriving = dict(incoming.groupBy(bucket).agg(F.sum(F.octet_length("document"))).collect())
    old = [part for part in stored if part.key in arriving]
    merged = merge(table.read(old, DOCUMENTS), incoming).persist()
    try:
        # Written before the commit, so they tell what the batch first found there; a replay
        # finds its own documents and must leave the counts alone.
        counts = f"{root}/changes/batch_id={batch_id}"
        if not table_exists(spark, counts):
            change_counts(merged, batch_id).write.mode("overwrite").parquet(counts)
        depths = {name: bits_needed(name, sizes[name] + size, bucket_size) for name, size in arriving.items()}
        split = F.coalesce(*(F.when(bucket == name, F.substring(hash_bits(), 1, depth))
                             for name, depth in depths.items()), F.lit(""))
        new = table.write(merged.select(*TARGET_COLUMNS), "documents", F.concat(F.lit("b"), split))
        if new:
            table.commit(new, old, read=("documents", version))
        return True
    except Conflict:
        return False
    finally:
        merged.unpersist()


def merge(old: DataFrame, incoming: DataFrame) -> DataFrame:
    """Per key, the document with the greatest (timestamp, partition, offset) among the stored
    and incoming ones, plus the stored text before the batch (``before``) and whether the
    batch carried the key (``touched``), all in one aggregation."""
    rows = (old.withColumn("_old", F.lit(True))
            .unionByName(incoming.select(*TARGET_COLUMNS).withColumn("_old", F.lit(False))))
    order = F.struct(*[F.col(c) for c in ARRIVAL_ORDER])
    won = rows.groupBy("doc_key").agg(
        F.max_by(F.struct("document", *ARRIVAL_ORDER), order).alias("_w"),
        F.max(F.when(F.col("_old"), F.col("document"))).alias("before"),
        F.max(~F.col("_old")).alias("touched"))
    return won.select("doc_key", *[F.col(f"_w.{c}").alias(c) for c in ("document", *ARRIVAL_ORDER)],
                      "before", "touched")


def change_counts(merged: DataFrame, batch_id: int) -> DataFrame:
    """Keys the batch inserted, and keys whose stored text it changed (net per batch)."""
    touched = merged.where(F.col("touched"))
    return touched.agg(
        F.lit(batch_id).cast("long").alias("batch_id"),
        F.count_if(F.col("before").isNull()).alias("inserted"),
        F.count_if(F.col("before").isNotNull() & (F.col("before") != F.col("document"))).alias("modified"))


def start_document_sync(messages: DataFrame, root: str, bucket_size: int = BUCKET_SIZE, key: str = "_id",
                        every: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Run :func:`upsert_batch` on every micro-batch, checkpointed under ``root``."""
    writer = (messages.writeStream
              .foreachBatch(lambda df, batch_id: upsert_batch(df, batch_id, root, bucket_size, key))
              .option("checkpointLocation", f"{root}/checkpoint"))
    return with_trigger(writer, every, available_now).start()


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """The collection: one row per key with its document and the message that set it."""
    table = collection(spark, root)
    return (table.read(table.parts(), DOCUMENTS)
            .select("doc_key", "document", F.col("partition").alias("last_partition"),
                    F.col("offset").alias("last_offset")))
