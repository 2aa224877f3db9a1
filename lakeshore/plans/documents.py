"""Keyed documents from the document topic (``doc_messages``): validation, the keyed
collection after whole-document upserts, and per-batch change counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions import messages as M
from lakeshore.functions.eventtime import local_day
from lakeshore.operators.events import parsed
from lakeshore.operators.dedupe import last_per_key
from lakeshore.sources.files import read_table

DOC_MESSAGES = "doc_messages"
KEY = "_id"
ARRIVAL_ORDER = ("timestamp", "partition", "offset")


def validate_documents(messages: DataFrame, key: str = KEY,
                       keep=("partition", "offset")) -> DataFrame:
    """Each message with ``status`` ('ok' or the first rejection reason) and, for 'ok'
    rows, ``doc_key`` = the key as compact JSON text (1, "1" and null stay distinct)."""
    status = M.document_status(F.col("value"), F.col("_v"), key, F.col("_obj"))
    return (parsed(messages, keep)
            .select(*keep, "value", status.alias("status"),
                    F.when(status == "ok", M.json_text_field(F.col("_v"), key)).alias("doc_key")))


def latest_documents(validated: DataFrame) -> DataFrame:
    """Per doc_key, the last accepted message in arrival order replaces the whole document."""
    ok = (validated.where(F.col("status") == "ok")
          .select("doc_key", *ARRIVAL_ORDER, M.value_text(F.col("value")).alias("document")))
    latest = last_per_key(ok, ["doc_key"], list(ARRIVAL_ORDER),
                          ["document", "partition", "offset"])
    return latest.select("doc_key", "document", F.col("partition").alias("last_partition"),
                         F.col("offset").alias("last_offset"))


def change_counts(validated: DataFrame, batch: str = "batch_day") -> DataFrame:
    """Per batch: messages, rejected, keys inserted and keys whose stored text changed.

    Works on the net effect of each batch: the last accepted document per key and batch,
    compared with the key's document after its previous batch (a ``lag`` over at most one
    row per key and batch, so even hot keys stay small).
    """
    per_batch = validated.groupBy(batch).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("status") != "ok").alias("rejected"))
    ok = (validated.where(F.col("status") == "ok")
          .select(batch, "doc_key", *ARRIVAL_ORDER, M.value_text(F.col("value")).alias("doc")))
    last_in_batch = last_per_key(ok, [batch, "doc_key"], list(ARRIVAL_ORDER), ["doc"])
    w = Window.partitionBy("doc_key").orderBy(batch)
    changes = (last_in_batch
               .withColumn("first_seen", F.row_number().over(w) == 1)
               .withColumn("prev", F.lag("doc").over(w))
               .groupBy(batch)
               .agg(F.count_if(F.col("first_seen")).alias("inserted"),
                    F.count_if(~F.col("first_seen") & ~F.col("doc").eqNullSafe(F.col("prev")))
                    .alias("modified")))
    return (per_batch.join(changes, batch, "left")
            .select(batch, "messages", "rejected",
                    F.coalesce("inserted", F.lit(0)).cast("bigint").alias("inserted"),
                    F.coalesce("modified", F.lit(0)).cast("bigint").alias("modified"))
            .orderBy(batch))


# -- jobs --------------------------------------------------------------------------------

def doc_messages(spark: SparkSession, base: str) -> DataFrame:
    """The document topic table."""
    return read_table(spark, base, DOC_MESSAGES)


def document_validation(spark: SparkSession, base: str) -> DataFrame:
    """Every document message with its status ('ok' or the rejection reason) and key."""
    return validate_documents(doc_messages(spark, base)).select("partition", "offset", "status", "doc_key")


def document_sync_upsert(spark: SparkSession, base: str) -> DataFrame:
    """The keyed collection after applying every accepted message in arrival order (batch
    form)."""
    return latest_documents(validate_documents(doc_messages(spark, base), keep=ARRIVAL_ORDER))


def document_change_counts(spark: SparkSession, base: str) -> DataFrame:
    """Change counts when each UTC day of append time is applied as one batch."""
    msgs = doc_messages(spark, base).withColumn(
        "batch_day", F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86400).cast("int")))
    return change_counts(validate_documents(msgs, keep=ARRIVAL_ORDER + ("batch_day",)))


def document_history(spark: SparkSession, base: str) -> DataFrame:
    """Per document key: accepted versions, and the append times of the first and last
    (map-side partial aggregation, so keys with thousands of updates stay cheap)."""
    validated = validate_documents(doc_messages(spark, base), keep=ARRIVAL_ORDER)
    return (validated.where(F.col("status") == "ok").groupBy("doc_key")
            .agg(F.count(F.lit(1)).alias("versions"), F.min("timestamp").alias("first_update"),
                 F.max("timestamp").alias("last_update")))


def value_periods(versions: DataFrame, key: str, value: str, order: Sequence[str]) -> DataFrame:
    """Per ``key``, the periods in which ``value`` stayed the same: ``period`` (from 1), the
    value, ``valid_from`` and ``valid_to`` (NULL for the last). ``order`` begins with the time.

    Changes are looked for within each day first. What goes on is a row per change and day, so
    a key with very many versions is split over tasks.
    """
    same = F.lag(value).over(Window.partitionBy(key, "_day").orderBy(*order)).eqNullSafe(F.col(value))
    first = F.row_number().over(Window.partitionBy(key, "_day").orderBy(*order)) == 1
    turns = (versions.withColumn("_day", F.floor(F.unix_seconds(order[0]) / 86400))
             .withColumn("_kept", first | ~same).where("_kept"))
    of_key = Window.partitionBy(key).orderBy(*order)
    changes = turns.withColumn("_kept", (F.row_number().over(of_key) == 1)
                               | ~F.lag(value).over(of_key).eqNullSafe(F.col(value))).where("_kept")
    return changes.select(key, F.row_number().over(of_key).alias("period"), value,
                          F.col(order[0]).alias("valid_from"),
                          F.lead(order[0]).over(of_key).alias("valid_to"))


def profile_tier_history(spark: SparkSession, base: str) -> DataFrame:
    """The periods during which each profile document held each tier."""
    p = parsed(doc_messages(spark, base), ARRIVAL_ORDER)
    ok = M.document_status(F.col("value"), F.col("_v"), KEY, F.col("_obj")) == "ok"
    versions = p.where(ok).select(M.json_text_field(F.col("_v"), KEY).alias("doc_key"),
                                  M.string_field(F.col("_v"), "tier").alias("tier"), *ARRIVAL_ORDER)
    return value_periods(versions, "doc_key", "tier", ARRIVAL_ORDER)


def schema_profile(messages: DataFrame) -> DataFrame:
    """Per topic, UTC day of append time, top-level field and JSON type: messages that have it."""
    p = parsed(messages, ["topic", "timestamp"]).where("_obj").select("topic", "timestamp", "_v")
    fields = p.lateralJoin(messages.sparkSession.tvf.variant_explode(F.col("_v").outer()))
    kind = M.json_kind(F.col("value"))
    name = (F.when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array")
            .when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean")
            .when(kind == "VOID", "null").otherwise("number"))
    return fields.groupBy("topic", local_day(F.unix_seconds("timestamp")).alias("day"),
                          F.col("key").alias("field"), name.alias("type")).agg(
        F.count(F.lit(1)).alias("messages"))


def topic_schema_profile(spark: SparkSession, base: str) -> DataFrame:
    """Fields and types of the click and document topics by day, to notice schema changes."""
    columns = ["topic", "timestamp", "value"]
    return schema_profile(read_table(spark, base, "view_messages").select(*columns).unionByName(
        doc_messages(spark, base).select(*columns)))


# -- reference SQL (DuckDB, tables registered as views under their names) -----------------

_VALIDATED_DUCKDB = """
WITH d AS (SELECT "partition", "offset", "timestamp", value, TRY(decode(value)) AS txt
           FROM doc_messages)
SELECT "partition", "offset", "timestamp", txt,
       CASE WHEN value IS NOT NULL AND txt IS NULL THEN 'bad_utf8'
            WHEN txt IS NULL OR NOT json_valid(txt) THEN 'bad_json'
            WHEN json_type(txt) <> 'OBJECT' THEN 'not_object'
            WHEN NOT json_exists(txt, '$._id') THEN 'no_id'
            ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN json_extract(txt, '$._id')::VARCHAR END AS doc_key
FROM d
"""

DOCUMENT_VALIDATION_DUCKDB = f"""
SELECT "partition", "offset", status, doc_key FROM ({_VALIDATED_DUCKDB})
"""

DOCUMENT_SYNC_UPSERT_DUCKDB = f"""
SELECT doc_key, txt AS document, "partition" AS last_partition, "offset" AS last_offset
FROM ({_VALIDATED_DUCKDB}) WHERE status = 'ok'
QUALIFY row_number() OVER (PARTITION BY doc_key
                           ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
"""

DOCUMENT_HISTORY_DUCKDB = f"""
SELECT doc_key, count(*) AS versions, min("timestamp") AS first_update,
       max("timestamp") AS last_update
FROM ({_VALIDATED_DUCKDB}) WHERE status = 'ok' GROUP BY doc_key
"""

DOCUMENT_CHANGE_COUNTS_DUCKDB = f"""
WITH v AS (SELECT *, ("timestamp" AT TIME ZONE 'UTC')::DATE AS batch_day FROM ({_VALIDATED_DUCKDB})),
per AS (SELECT batch_day, count(*) AS messages, count(*) FILTER (WHERE status <> 'ok') AS rejected
        FROM v GROUP BY batch_day),
last AS (SELECT batch_day, doc_key, txt FROM v WHERE status = 'ok'
         QUALIFY row_number() OVER (PARTITION BY batch_day, doc_key
                                    ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1),
ch AS (SELECT batch_day, txt, lag(txt) OVER w AS prev, row_number() OVER w AS n
       FROM last WINDOW w AS (PARTITION BY doc_key ORDER BY batch_day))
SELECT per.batch_day, messages, rejected,
       count(ch.n) FILTER (WHERE ch.n = 1) AS inserted,
       count(ch.n) FILTER (WHERE ch.n > 1 AND ch.txt IS DISTINCT FROM ch.prev) AS modified
FROM per LEFT JOIN ch USING (batch_day)
GROUP BY per.batch_day, messages, rejected
"""

PROFILE_TIER_HISTORY_DUCKDB = f"""
WITH v AS (SELECT *, CASE WHEN json_type(txt, '$.tier') = 'VARCHAR'
                          THEN json_extract_string(txt, '$.tier') END AS tier
           FROM ({_VALIDATED_DUCKDB}) WHERE status = 'ok'),
c AS (SELECT * FROM v
      WINDOW w AS (PARTITION BY doc_key ORDER BY "timestamp", "partition", "offset")
      QUALIFY row_number() OVER w = 1 OR lag(tier) OVER w IS DISTINCT FROM tier)
SELECT doc_key, row_number() OVER w AS period, tier, "timestamp" AS valid_from,
       lead("timestamp") OVER w AS valid_to
FROM c WINDOW w AS (PARTITION BY doc_key ORDER BY "timestamp", "partition", "offset")
"""

TOPIC_SCHEMA_PROFILE_DUCKDB = """
WITH t AS (SELECT topic, "timestamp", TRY(decode(value)) AS txt FROM view_messages
           UNION ALL SELECT topic, "timestamp", TRY(decode(value)) FROM doc_messages),
o AS (SELECT * FROM t WHERE json_valid(txt) AND json_type(txt) = 'OBJECT'),
f AS (SELECT topic, ("timestamp" AT TIME ZONE 'UTC')::DATE AS day, e.key AS field, e.type AS kind
      FROM o, json_each(o.txt) AS e)
SELECT topic, day, field,
       CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array'
                 WHEN 'OBJECT' THEN 'object' WHEN 'NULL' THEN 'null' ELSE 'number' END AS type,
       count(*) AS messages
FROM f GROUP BY ALL
"""
