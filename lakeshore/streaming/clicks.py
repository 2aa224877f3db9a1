"""The click warehouse: one fact per click, its dimensions, and counts kept up to date.

Warehouse layout under ``root``:

* ``table/`` - a versioned table (:mod:`lakeshore.sinks.versions`) of five kinds of files:
  ``facts`` by event day, one row per click with country, browser and operating system;
  ``ids`` by hash bucket, which message each click id was taken from;
  ``removed`` by event day, facts that an earlier copy of their click has replaced;
  ``counts`` by event day, each change to the views of a product, country or referrer.
  A batch adds to all of them in one commit.
* ``quarantine/batch_id=N/`` - messages that are not clicks, with the reason and raw value.
* ``dims/dimension=<name>/`` - browser, os, country, store, product and referrer members;
  each batch appends only members not stored yet (one EXCEPT DISTINCT against the stored
  pairs for all six).

Of the copies of a click, the first by (append time, partition, offset) counts, in whatever
batches they come: a batch looks its ids up in their buckets, drops copies of stored clicks, and
replaces a stored fact when it brings an earlier copy. A replayed batch therefore changes nothing.
Bound the batch size on a live topic with ``max_offsets_per_trigger``.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeshore.functions.eventtime import event_instant, local_day, local_hour
from lakeshore.functions.urls import country_from_url
from lakeshore.functions.useragent import browser_family, os_family
from lakeshore.operators.dedupe import first_per_key
from lakeshore.operators.events import MESSAGE_ORDER, classify, click_key, rejects
from lakeshore.operators.joins import new_members
from lakeshore.sinks.tables import remove_own, table_exists
from lakeshore.sinks.versions import Conflict, Part, VersionedTable
from lakeshore.streaming.runner import with_trigger

FACT_FIELDS = ("collection", "product_id", "store_id", "referrer_url", "current_url", "user_agent")
FACT_COLUMNS = ("event_id", "event_time", "day", "hour", "collection", "product_id", "store_id",
                "country", "referrer_url", "browser", "os")
DIMENSIONS = {"browser": "browser", "os": "os", "country": "country", "store": "store_id",
              "product": "product_id", "referrer": "referrer_url"}


# Ids are looked up in the buckets that a batch touches.
BUCKETS = 16
STALE = "struct<timestamp: timestamp, partition: int, offset: bigint, day: date>"
FACTS = ("event_id string, event_time timestamp, day date, hour int, collection string, "
         "product_id string, store_id string, country string, referrer_url string, browser string, "
         f"os string, click string, timestamp timestamp, partition int, offset bigint, stale {STALE}")
IDS = "click string, timestamp timestamp, partition int, offset bigint, day date"
COUNTS = ("arrival_day date, change bigint, report string, day date, item string, "
          "views_before bigint, views_after bigint")
MESSAGE = ["click", *MESSAGE_ORDER]


def enrich(events: DataFrame, *keep) -> DataFrame:
    """Fact columns of click events (UTC day and hour), and the columns ``keep``."""
    ts = F.col("time_stamp")
    return events.select(
        F.col("id").alias("event_id"), event_instant(ts).alias("event_time"),
        local_day(ts).alias("day"), local_hour(ts).alias("hour"),
        "collection", "product_id", "store_id",
        country_from_url(F.col("current_url")).alias("country"), "referrer_url",
        browser_family(F.col("user_agent")).alias("browser"),
        os_family(F.col("user_agent")).alias("os"), *keep)


def warehouse(spark: SparkSession, root: str) -> VersionedTable:
    """The facts, ids and counts under ``root``."""
    return VersionedTable(spark, f"{root}/table")


def bucket(click: str = "click"):
    """The bucket of a click id."""
    return F.pmod(F.xxhash64(click), F.lit(BUCKETS)).cast("int")


def first_copies(clicks: DataFrame) -> DataFrame:
    """One row per click, from its earliest copy."""
    return first_per_key(clicks, ["click"], MESSAGE_ORDER)


def new_facts(clicks: DataFrame, table: VersionedTable, stored: list[Part]) -> DataFrame:
    """The facts that ``clicks`` add to those whose ids are ``stored``: clicks not stored yet, and
    stored ones of which they bring an earlier copy. Those tell in ``stale`` which message they replace."""
    columns, first = [*FACT_COLUMNS, *MESSAGE, "arrived"], first_copies(clicks)
    if not stored:
        return first.select(*columns, F.lit(None).cast(STALE).alias("stale"))
    touched = {str(row[0]) for row in clicks.select(bucket()).distinct().collect()}
    # Only ids of the batch are grouped, so the stored ones aren't shuffled for that.
    known = table.read([part for part in stored if part.key in touched], IDS).join(
        clicks.select("click"), "click", "left_semi")
    known = first_copies(known).select("click", F.struct(*MESSAGE_ORDER, "day").alias("stale"))
    order = F.struct(*MESSAGE_ORDER)
    earlier = order < F.struct(*(F.col(f"stale.{name}").alias(name) for name in MESSAGE_ORDER))
    return (first.join(known, "click", "left").where(F.col("stale").isNull() | earlier)
            .select(*columns, "stale"))


def live(table: VersionedTable, facts: list[Part], removed: list[Part]) -> DataFrame:
    """The rows of ``facts`` less those that ``removed`` names."""
    rows = table.read(facts, FACTS)
    return rows.join(table.read(removed, IDS), MESSAGE, "left_anti") if removed else rows


def item_views(facts: DataFrame, sign: int) -> DataFrame:
    """(arrived, report, day, item, views) that ``facts`` stand for, counted with ``sign``."""
    items = F.array(*(F.struct(F.lit(report).alias("report"), F.when(shown, F.col(item)).alias("item"))
                      for report, item, shown in (
                          ("top_products", "product_id", F.col("product_id") != ""),
                          ("top_countries", "country", F.lit(True)),
                          ("top_referrers", "referrer_url", F.col("referrer_url") != ""))))
    return (facts.select("arrived", "day", F.inline(items)).where(F.col("item").isNotNull())
            .groupBy("arrived", "report", "day", "item").agg((F.lit(sign) * F.count("*")).alias("views")))


def count_changes(added: DataFrame, gone: DataFrame | None, counts: DataFrame, days: list[str],
                  version: int) -> DataFrame:
    """What the facts ``added`` and ``gone`` change in the stored ``counts`` on each of the arrival
    ``days``, which make the versions after ``version`` in this order."""
    delta = item_views(added, 1)
    if gone is not None:
        delta = (delta.unionByName(item_views(gone, -1)).groupBy("arrived", "report", "day", "item")
                 .agg(F.sum("views").alias("views")).where(F.col("views") != 0))
    # Counts of no day meet under a day of their own.
    day = F.coalesce("day", F.lit("0001-01-01").cast("date")).alias("on")
    now = current_counts(counts).select("report", day, "item", F.col("views").alias("stored"))
    so_far = F.sum("views").over(Window.partitionBy("report", "on", "item").orderBy("arrived"))
    after = F.coalesce("stored", F.lit(0)) + so_far
    change = version + F.array_position(F.lit(days), F.col("arrived").cast("string"))
    return (delta.withColumn("on", day).join(now, ["report", "on", "item"], "left")
            .select("arrived", F.col("arrived").alias("arrival_day"), change.alias("change"), "report", "day",
                    "item", (after - F.col("views")).alias("views_before"), after.alias("views_after")))


@dataclass
class Load:
    """Files with what a batch adds to the warehouse, by the day on which its messages arrived.
    They count once committed, and go on from ``version``."""

    table: VersionedTable
    version: int
    days: dict[str, list[Part]] = field(default_factory=dict)

    def write(self, rows: DataFrame, kind: str, key: Column) -> list[Part]:
        """Store ``rows`` in files for each value of ``arrived`` and ``key``."""
        parts = self.table.write(rows, kind, F.concat_ws(
            "_", F.col("arrived").cast("string"), F.coalesce(key.cast("string"), F.lit("none"))))
        found = []
        for part in parts:
            day, own = part.key.split("_")
            found.append(replace(part, key=own))
            self.days.setdefault(day, []).append(found[-1])
        return found


def prepare(clicks: DataFrame, table: VersionedTable, dims: str) -> Load:
    """Write the facts, ids and counts that ``clicks`` bring, for all days of their column
    ``arrived`` at once, so that many days cost no more steps than one."""
    load = Load(table, table.version())
    stored = table.parts("ids", version=load.version)
    facts = load.write(new_facts(clicks, table, stored), "facts", F.col("day"))
    if not facts:
        return load
    days = sorted(load.days)
    added = table.read(facts, f"{FACTS}, arrived date")
    # Members before the commit: they may wait for their facts, but no fact is without them.
    with ThreadPoolExecutor(2) as pool:
        ids = pool.submit(load.write, added.select(*MESSAGE, "day", "arrived"), "ids", bucket())
        members = pool.submit(append_members, added, dims)
        removed = load.write(added.where(F.col("stale").isNotNull()).select("click", "stale.*", "arrived"),
                             "removed", F.col("day")) if stored else []
        gone = None
        if removed:
            replaced = table.read(removed, f"{IDS}, arrived date").select(*MESSAGE, "arrived")
            gone = table.read(table.parts("facts", {part.key for part in removed}, load.version), FACTS).join(
                replaced, MESSAGE)
        touched = {part.key for part in (*facts, *removed)}
        counts = table.read(table.parts("counts", touched, load.version), COUNTS)
        load.write(count_changes(added, gone, counts, days, load.version), "counts", F.col("day"))
        ids.result()
        members.result()
    return load


def add_clicks(clicks: DataFrame, load: Load, day, dims: str) -> None:
    """Bring facts, ids and counts up to date with what ``load`` holds for one arrival day, in one
    commit. If another loader was faster, the day's own ``clicks`` are looked up and counted again."""
    while str(day) in load.days:
        try:
            load.version = load.table.commit(load.days[str(day)], read=("ids", load.version))
            return
        except Conflict:
            load = prepare(clicks, load.table, dims)


def stage(df: DataFrame, path: str, *keys: str) -> DataFrame:
    """``df`` from files at ``path``, in a folder for each value of ``keys``."""
    df.write.option("compression", "zstd").partitionBy(*keys).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def load_batch(batch: DataFrame, batch_id: int, root: str, daily: bool = False) -> None:
    """Apply one micro-batch of click messages to the warehouse under ``root``.

    ``daily`` commits it day by day, in the order of the UTC days on which its messages were
    appended, so that the log of counts shows each day's changes even when a stream catches up.
    """
    spark = batch.sparkSession
    path = f"{root}/staged/{uuid.uuid4().hex}"
    classified = classify(batch, FACT_FIELDS, with_value=True).withColumns({
        "value": F.when(F.col("reason").isNotNull(), F.col("value")), "click": click_key(),
        "arrived": local_day(F.unix_seconds("timestamp"))})
    # Every message is parsed once. Families and countries take less room than the texts they come from.
    classified = enrich(classified, *MESSAGE, "arrived", "reason", "value")
    try:
        classified = stage(classified, path, *(["arrived"] if daily else []))
        (rejects(classified).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(f"{root}/quarantine"))
        clicks = classified.where(F.col("reason").isNull()).drop("reason", "value")
        if not daily:
            clicks = clicks.withColumn("arrived", F.lit(clicks.agg(F.max("arrived")).first()[0]).cast("date"))
        load = prepare(clicks, warehouse(spark, root), f"{root}/dims")
        for day in sorted(load.days):
            add_clicks(clicks.where(F.col("arrived") == F.lit(day).cast("date")), load, day, f"{root}/dims")
    finally:
        remove_own(spark, path)


def append_members(facts: DataFrame, dims: str) -> None:
    """Append to every dimension the members this batch brings that it does not hold yet.

    All six dimensions live in one table partitioned by ``dimension``, so the new members of
    all of them are found with one EXCEPT DISTINCT against the stored (dimension, name)
    pairs and appended in one write.
    """
    spark = facts.sparkSession
    pairs = F.explode(F.array(*[
        F.struct(F.lit(name).alias("dimension"), F.col(col).cast("string").alias("name"))
        for name, col in DIMENSIONS.items()]))
    members = (facts.select(pairs.alias("m")).select("m.dimension", "m.name")
               .where(F.col("name").isNotNull()).distinct())
    if table_exists(spark, dims):
        members = new_members(members, spark.read.parquet(dims).select("dimension", "name"))
    members.write.mode("append").partitionBy("dimension").parquet(dims)


def read_dimension(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Members of one dimension (``browser``, ``os``, ``country``, ``store``, ``product``,
    ``referrer``)."""
    return spark.read.parquet(f"{root}/dims").where(F.col("dimension") == name).select("name")


def seed_dimension(df: DataFrame, root: str, name: str) -> None:
    """Start a dimension from an existing member list (column ``name``)."""
    (df.select(F.lit(name).alias("dimension"), F.col("name")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("dimension").parquet(f"{root}/dims"))


def start_warehouse_load(messages: DataFrame, root: str, every: str | None = None,
                         available_now: bool = False, daily: bool = False) -> StreamingQuery:
    """Run :func:`load_batch` on every micro-batch, checkpointed under ``root``."""
    writer = (messages.writeStream
              .foreachBatch(lambda df, batch_id: load_batch(df, batch_id, root, daily))
              .option("checkpointLocation", f"{root}/checkpoint"))
    return with_trigger(writer, every, available_now).start()


def read_facts(spark: SparkSession, root: str, day=None) -> DataFrame:
    """The stored click facts, of one event day or all."""
    table = warehouse(spark, root)
    version, keys = table.version(), None if day is None else [str(day)]
    return live(table, table.parts("facts", keys, version),
                table.parts("removed", keys, version)).select(*FACT_COLUMNS)


def pack_facts(table: VersionedTable, target_size: int = 128 << 20) -> int:
    """Rewrite event days and id buckets of many small files into files of about ``target_size``
    bytes; how many were rewritten. Readers go on with the files they began with, and clicks
    loaded meanwhile stay."""
    packed = 0
    while True:
        version = table.version()
        days, buckets = table.crowded("facts", target_size), table.crowded("ids", target_size)
        if not days and not buckets:
            return packed
        old, removed = table.parts("facts", days, version), table.parts("removed", days, version)
        added = table.write(live(table, old, removed), "facts", F.col("day"), days, "click") if days else []
        ids = table.parts("ids", buckets, version)
        if buckets:
            first = first_per_key(table.read(ids, IDS), ["click"], MESSAGE_ORDER)
            added += table.write(first, "ids", bucket(), buckets, "offset")
        try:
            table.commit(added, [*old, *removed, *ids])
        except Conflict:
            continue
        packed += len(days) + len(buckets)


# -- counts kept with the facts ------------------------------------------------------------

def current_counts(counts: DataFrame) -> DataFrame:
    """(report, day, item, views): every count after its last change."""
    return (counts.groupBy("report", "day", "item")
            .agg(F.max_by("views_after", "change").alias("views")).where(F.col("views") > 0))


def read_counts(spark: SparkSession, root: str, day=None) -> DataFrame:
    """The stored views per report, day and item, of one event day or all; reads no clicks."""
    table = warehouse(spark, root)
    return current_counts(table.read(table.parts("counts", None if day is None else [str(day)]), COUNTS))


def count_log(spark: SparkSession, root: str) -> DataFrame:
    """What the messages appended on each day changed in the stored counts."""
    table = warehouse(spark, root)
    return (table.read(table.parts("counts"), COUNTS)
            .groupBy(F.col("arrival_day").alias("batch_day"), "report", "day", "item")
            .agg(F.min_by("views_before", "change").alias("views_before"),
                 F.max_by("views_after", "change").alias("views_after"))
            .where(F.col("views_before") != F.col("views_after")))


def stored_ranking(spark: SparkSession, root: str, report: str, day, k: int) -> DataFrame:
    """The ``k`` items with most views on ``day``, from the day's stored counts."""
    counts = read_counts(spark, root, day).where(F.col("report") == report)
    return counts.select("item", "views").orderBy(F.col("views").desc(), "item").limit(k)


def product_views(spark: SparkSession, root: str) -> DataFrame:
    """Views of every product over all days, from the stored counts."""
    counts = read_counts(spark, root).where(F.col("report") == "top_products")
    return counts.groupBy(F.col("item").alias("product_id")).agg(F.sum("views").alias("views"))


# -- the six click reports over stored facts -----------------------------------------------

def _rank(df: DataFrame, item: str, k: int) -> DataFrame:
    counted = df.groupBy(item).agg(F.count(F.lit(1)).alias("views"))
    return counted.orderBy(F.col("views").desc(), F.col(item).asc()).limit(k)


def _present(col: str):
    return F.col(col).isNotNull() & (F.col(col) != "")


def report_top_products(facts: DataFrame, day, k: int = 10) -> DataFrame:
    """Top products of ``day`` from the facts (reads one day partition)."""
    return _rank(facts.where((F.col("day") == F.lit(str(day)).cast("date")) & _present("product_id")),
                 "product_id", k)


def report_top_countries(facts: DataFrame, day, k: int = 10) -> DataFrame:
    """Top countries of ``day`` from the facts."""
    return _rank(facts.where(F.col("day") == F.lit(str(day)).cast("date")), "country", k)


def report_top_referrers(facts: DataFrame, day, k: int = 5) -> DataFrame:
    """Top referrers of ``day`` from the facts."""
    return _rank(facts.where((F.col("day") == F.lit(str(day)).cast("date")) & _present("referrer_url")),
                 "referrer_url", k)


def report_store_views(facts: DataFrame, country: str) -> DataFrame:
    """Views per store in ``country`` from the facts, most viewed first."""
    kept = facts.where((F.col("country") == country) & _present("store_id"))
    return (kept.groupBy("store_id").agg(F.count(F.lit(1)).alias("views"))
            .orderBy(F.col("views").desc(), F.col("store_id").asc()))


def report_product_hourly(facts: DataFrame, product_id: str, day) -> DataFrame:
    """One product's views per hour of ``day`` from the facts."""
    kept = facts.where((F.col("day") == F.lit(str(day)).cast("date"))
                       & (F.col("product_id") == product_id))
    return kept.groupBy("hour").agg(F.count(F.lit(1)).alias("views")).orderBy("hour")


def report_browser_os_hourly(facts: DataFrame) -> DataFrame:
    """Views per day, hour, browser and OS from the facts."""
    return facts.groupBy("day", "hour", "browser", "os").agg(F.count(F.lit(1)).alias("views"))


def warehouse_reports(facts: DataFrame, day, country: str, product_id: str) -> DataFrame:
    """The six reports in one table: (report, day, hour, item, os, views). A report of one day
    reads that day's partition only."""
    none = F.lit(None)

    def rows(report: str, df: DataFrame, item, day=F.lit(str(day)), hour=none, os=none) -> DataFrame:
        return df.select(F.lit(report).alias("report"), day.cast("date").alias("day"),
                         hour.cast("int").alias("hour"), item.alias("item"),
                         os.cast("string").alias("os"), "views")

    return (rows("top_products_day", report_top_products(facts, day), F.col("product_id"))
            .unionByName(rows("top_countries_day", report_top_countries(facts, day), F.col("country")))
            .unionByName(rows("top_referrers_day", report_top_referrers(facts, day),
                              F.col("referrer_url")))
            .unionByName(rows("store_views_country", report_store_views(facts, country),
                              F.col("store_id"), day=none))
            .unionByName(rows("product_hourly_views", report_product_hourly(facts, product_id, day),
                              F.lit(product_id), hour=F.col("hour")))
            .unionByName(rows("browser_os_hourly_views", report_browser_os_hourly(facts),
                              F.col("browser"), F.col("day"), F.col("hour"), F.col("os"))))
