"""Shards of even size by vector bin packing over bytes, tokens and rows.

Equal texts form a group that stays together, so that copies are never read by two workers.
Each group goes where the dot product of its size with the shards' free capacity is highest.
Groups large enough to matter are placed one by one; the rest travel in a fixed number of
bundles of even size, so placement handles a bounded list however many documents there are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.session import work_dir

DIMENSIONS = ("size", "tokens", "rows")
# A group is placed by itself from this fraction of a shard on; smaller ones share bundles.
FRACTION = 1000
BUNDLES = 8192
# Documents numbered in one task.
RUN_ROWS = 200_000


def place(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each unit; ``sizes`` has a row per unit and a column per dimension.

    Units go largest first to the best dot product with what is left of each shard. Then units
    move from the fullest to the emptiest shard in the first dimension while that evens it out.
    """
    share = sizes / np.maximum(sizes.sum(0), 1)
    left = np.full((shards, sizes.shape[1]), 1 / shards)
    shard = np.zeros(len(sizes), np.int64)
    for i in np.argsort(-share.max(1), kind="stable"):
        shard[i] = np.argmax(left @ share[i])
        left[shard[i]] -= share[i]
    size = sizes[:, 0]
    filled = np.bincount(shard, size, shards)
    for _ in range(20 * shards):
        high, low = int(filled.argmax()), int(filled.argmin())
        gap = filled[high] - filled[low]
        own = np.flatnonzero((shard == high) & (size > 0) & (size < gap))
        if not len(own):
            break
        best = own[np.abs(size[own] - gap / 2).argmin()]
        shard[best] = low
        filled[high] -= size[best]
        filled[low] += size[best]
    return shard


def numbered(rows: DataFrame, part: str, count: int) -> DataFrame:
    """``rows`` with a gapless ``slot`` from 0 within each value of ``part``.

    Rows are numbered in runs dealt out by hash of ``row_id``, then each run is moved behind
    those before it, so no task holds a whole part.
    """
    runs = max(1, -(-count // RUN_ROWS))
    dealt = rows.withColumn("run", F.pmod(F.xxhash64("row_id"), F.lit(runs)))
    within = Window.partitionBy(part, "run").orderBy("row_id")
    before = Window.partitionBy(part).orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(part, "run").agg(F.count("*").alias("n"))
              .withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n"))
    return (dealt.withColumn("at", F.row_number().over(within)).join(starts, [part, "run"])
            .withColumn("slot", F.col("start") + F.col("at") - 1).drop("run", "at", "start"))


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every document.

    ``size`` is the text's UTF-8 bytes plus one; a null text counts as empty. Shards are even in
    bytes, and in tokens (words) and rows as far as whole groups allow. A group of equal texts
    larger than a shard in any measure is spread over as few parts as that takes.
    """
    spark = docs.sparkSession
    path = f"{work_dir(spark, 'sharding')}/measured"
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    (docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                 F.crc32(text.cast("binary")).alias("text_crc32"),
                 F.regexp_count(text, F.lit(r"\S+")).cast("long").alias("tokens"),
                 F.xxhash64(text).alias("group"), F.monotonically_increasing_id().alias("row_id"))
     .write.parquet(path))
    rows = spark.read.parquet(path)
    sums = [F.coalesce(F.sum("size"), F.lit(0)).alias("size"),
            F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens"), F.count("*").alias("rows")]
    total = rows.agg(*sums).first()
    groups = rows.groupBy("group").agg(*sums)
    share = F.greatest(*(F.col(d) / max(1, total[d]) for d in DIMENSIONS))
    # Shares sum to one in each dimension, so at most 3 * shards * FRACTION groups are large.
    large = groups.where(share >= 1 / (shards * FRACTION)).select(
        "group", F.ceil(share * shards - 1e-9).cast("long").alias("parts")).toArrow()
    few = spark.createDataFrame(large.to_pandas(), "group long, parts long")
    unit = F.when(F.col("parts").isNull(), F.pmod(F.col("group"), F.lit(BUNDLES))).otherwise(
        F.xxhash64("group", F.pmod(F.xxhash64("row_id"), F.col("parts"))))
    rows = (rows.join(F.broadcast(few), "group", "left")
            .withColumn("unit", F.struct(F.col("parts").isNotNull().alias("large"),
                                         unit.alias("key"))).drop("group", "parts"))
    units = rows.groupBy("unit").agg(*sums).select("unit.*", *DIMENSIONS).toPandas()
    units = units.sort_values(["large", "key"])
    units["shard"] = place(units[list(DIMENSIONS)].to_numpy(float), shards)
    placed = spark.createDataFrame(units[["large", "key", "shard"]],
                                   "large boolean, key long, shard int")
    of = F.broadcast(placed.select(F.struct("large", "key").alias("unit"), "shard"))
    return numbered(rows.join(of, "unit"), "shard", total["rows"]).select(
        "doc_id", "size", "text_crc32", "shard", "slot")
