"""Click events from the click topic.

A click is a message whose value is valid UTF-8 holding one JSON object with an integer
``time_stamp`` (epoch seconds). Fields are read with their JSON type checked. A message
repeating an earlier click id counts once: per id the earliest message by (append
timestamp, partition, offset) is kept. Callers name the fields they need so the dedupe
shuffle carries only those.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.functions import messages as M
from lakeshore.operators.dedupe import first_per_key

# Text fields of a click event.
TEXT_FIELDS = ("id", "ip", "user_agent", "resolution", "device_id", "api_version", "store_id",
               "local_time", "current_url", "referrer_url", "collection", "product_id")

# Column order of a decoded click message.
DECODED_COLUMNS = ("id", "time_stamp", "ip", "user_agent", "resolution", "device_id",
                   "api_version", "store_id", "local_time", "show_recommendation",
                   "current_url", "referrer_url", "email", "collection", "product_id", "option")

# Declared type of each decoded column.
DECODED_TYPES = {name: "string" for name in TEXT_FIELDS} | {
    "time_stamp": "bigint", "show_recommendation": "boolean", "email": "string",
    "option": "array<map<string,string>>"}

MESSAGE_ORDER = ("timestamp", "partition", "offset")


def event_field(v: Column, name: str) -> Column:
    """One decoded click column from the parsed value ``v``."""
    if name == "time_stamp":
        return M.integer_field(v, "time_stamp")
    if name == "show_recommendation":
        return M.boolean_field(v, name)
    if name == "email":
        # Newer producers renamed email to email_address.
        return F.when(M.has_field(v, "email_address"), M.string_field(v, "email_address")) \
            .otherwise(M.string_field(v, "email"))
    if name == "option":
        # A list of objects only; one element of another kind makes the whole field NULL.
        maps = M.option_maps(v, "option")
        return F.when(F.forall(maps, lambda element: element.isNotNull()), maps)
    return M.string_field(v, name)


def parsed(messages: DataFrame, keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Messages with their value parsed once into the VARIANT column ``_v``, and ``_obj``
    telling whether it is a JSON object.

    The parse is produced by a one-row generator so that later filters on fields of
    ``_v`` stay above it; a plain projection would let the optimizer copy the parse into
    every pushed-down predicate. Of a name that an object repeats, the last value counts.
    """
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    p = messages.select(*keep, "value", F.inline(F.array(F.struct(
        M.parse_value(F.col("value")).alias("_v")))))
    return p.withColumn("_obj", F.col("_v").isNotNull() & M.starts_object(F.col("value")))


def decode_clicks(messages: DataFrame) -> DataFrame:
    """One row per message keyed by (partition, offset), every event column typed.

    All event columns are NULL when the value is not valid UTF-8 or not one JSON object.
    """
    p = parsed(messages)
    obj = F.col("_obj")
    return p.select("partition", "offset",
                    *[F.when(obj, event_field(F.col("_v"), c)).cast(DECODED_TYPES[c]).alias(c)
                      for c in DECODED_COLUMNS])


def classify(messages: DataFrame, fields: Sequence[str] = (), with_value: bool = False) -> DataFrame:
    """Every message once, parsed once: the order columns, ``reason`` (NULL for a click, else
    why it is not one), ``id``, ``time_stamp`` and ``fields``; optionally the raw value.

    Both the click rows and the quarantine derive from this, so a job that needs both can
    persist it and parse each message a single time.
    """
    p = parsed(messages, MESSAGE_ORDER)
    v = F.col("_v")
    wanted = ["id", "time_stamp"] + [f for f in fields if f not in ("id", "time_stamp")]
    reason = M.click_reject_reason(F.col("value"), v, F.col("_obj"))
    return p.select(*MESSAGE_ORDER, reason.alias("reason"),
                    *[event_field(v, f).alias(f) for f in wanted],
                    *(["value"] if with_value else []))


def click_rows(messages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Every click message (copies included) with ``fields`` and the message order columns."""
    return classify(messages, fields).where(F.col("reason").isNull()).drop("reason")


def click_key() -> Column:
    """What tells clicks apart: the id, or the message itself for a click without one, which
    cannot repeat an earlier click."""
    message = F.concat(F.lit("\u0000"), F.col("partition").cast("string"), F.lit(":"),
                       F.col("offset").cast("string"))
    return F.coalesce(F.col("id"), message)


def dedupe_clicks(rows: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """One row per click id from click rows, taken from the earliest copy."""
    rows = rows.withColumn("_key", click_key())
    keep = ["timestamp", "id", "time_stamp"] + [f for f in fields if f not in ("id", "time_stamp")]
    first = first_per_key(rows, ["_key"], list(MESSAGE_ORDER), keep)
    return first.withColumnRenamed("timestamp", "arrived_at").drop("_key")


def click_events(messages: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """One row per click id: ``id``, ``time_stamp``, ``arrived_at`` (earliest copy's append
    time) and ``fields``, taken from the earliest copy."""
    return dedupe_clicks(click_rows(messages, fields), fields)


def rejects(classified: DataFrame) -> DataFrame:
    """The non-click rows of :func:`classify` output."""
    cols = ["partition", "offset", "reason"] + (["value"] if "value" in classified.columns else [])
    return classified.where(F.col("reason").isNotNull()).select(*cols)


def quarantine(messages: DataFrame, with_value: bool = False) -> DataFrame:
    """Messages that cannot become clicks, with the first reason that applies."""
    p = parsed(messages, ["partition", "offset"])
    reason = M.click_reject_reason(F.col("value"), F.col("_v"), F.col("_obj"))
    cols = ["partition", "offset", reason.alias("reason")] + (["value"] if with_value else [])
    return p.select(*cols).where(F.col("reason").isNotNull())
