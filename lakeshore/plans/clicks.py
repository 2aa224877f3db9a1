"""Click reports over the click topic (``view_messages``).

Every report starts from :func:`lakeshore.operators.events.click_events`, asking only for the
fields it needs, so the per-id dedupe shuffles narrow rows. A click's day is judged on its
first copy, so day filters (ranges on the raw epoch seconds for fixed-offset zones) apply
after the dedupe; at scale, day reports are best served from the click warehouse, whose
facts are partitioned by day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions.eventtime import event_instant, local_day, local_hour, on_day
from lakeshore.functions.messages import string_field
from lakeshore.functions.urls import country_from_url, url_host
from lakeshore.functions.useragent import browser_family, os_family
from lakeshore.operators.dedupe import last_per_key
from lakeshore.operators.events import click_events, decode_clicks, parsed, quarantine
from lakeshore.operators.joins import new_members
from lakeshore.operators.records import flatten_records
from lakeshore.operators.topk import count_by, top_k, top_k_per_group
from lakeshore.plans.users import PRODUCT_MAPPING, PRODUCT_PAGES, latest_products
from lakeshore.session import work_dir
from lakeshore.sources.files import read_table

MESSAGES = "view_messages"
BROWSER_NAMES = "browser_names"
DEFAULT_DAY = "2024-07-08"


def messages(spark: SparkSession, base: str) -> DataFrame:
    """The click topic table."""
    return read_table(spark, base, MESSAGES)


def clicks(spark: SparkSession, base: str, fields=()) -> DataFrame:
    """One row per click id (earliest copy) with ``fields``; see :func:`click_events`."""
    return click_events(messages(spark, base), fields)


def _day_filter(df: DataFrame, day, tz: str) -> DataFrame:
    return df if day is None else df.where(on_day(F.col("time_stamp"), day, tz))


def _present(col: str):
    return F.col(col).isNotNull() & (F.col(col) != "")


# -- per-click columns ---------------------------------------------------------------------

def click_browser_family(spark: SparkSession, base: str) -> DataFrame:
    """Browser family of every click id (``id``, ``browser``)."""
    return clicks(spark, base, ["user_agent"]).select(
        "id", browser_family(F.col("user_agent")).alias("browser"))


def click_os_family(spark: SparkSession, base: str) -> DataFrame:
    """Operating-system family of every click id (``id``, ``os``)."""
    return clicks(spark, base, ["user_agent"]).select("id", os_family(F.col("user_agent")).alias("os"))


def click_country(spark: SparkSession, base: str) -> DataFrame:
    """Lower-cased host of the visited page and its country code, per click id."""
    return clicks(spark, base, ["current_url"]).select(
        "id", url_host(F.col("current_url")).alias("host"),
        country_from_url(F.col("current_url")).alias("country"))


def click_event_time(spark: SparkSession, base: str, tz: str = "UTC") -> DataFrame:
    """Event instant (UTC), and its day and hour at ``tz``, per click id."""
    ts = F.col("time_stamp")
    return clicks(spark, base).select(
        "id", event_instant(ts).alias("event_time"),
        local_day(ts, tz).alias("day"), local_hour(ts, tz).alias("hour"))


def click_option_maps(spark: SparkSession, base: str) -> DataFrame:
    """Product options of every click as a list of string maps (``id``, ``options``)."""
    return clicks(spark, base, ["option"]).select("id", F.col("option").alias("options"))


# -- day rankings --------------------------------------------------------------------------

def top_products(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most clicked non-empty product ids, ties by product id."""
    counted = count_by(events.where(_present("product_id")), ["product_id"])
    return top_k(counted, [F.col("views").desc(), F.col("product_id").asc()], k)


def top_countries(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` countries with most clicks ('Unknown' competes), ties by country."""
    counted = count_by(events.select(country_from_url(F.col("current_url")).alias("country")),
                       ["country"])
    return top_k(counted, [F.col("views").desc(), F.col("country").asc()], k)


def top_referrers(events: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent non-empty referrer URLs (exact text), ties by URL."""
    counted = count_by(events.where(_present("referrer_url")), ["referrer_url"])
    return top_k(counted, [F.col("views").desc(), F.col("referrer_url").asc()], k)


def _day_clicks(spark, base, fields, day, tz):
    """Clicks of one day (all days when ``day`` is None), judged on each click's first copy."""
    return _day_filter(clicks(spark, base, fields), day, tz)


def top_products_day(spark: SparkSession, base: str, day=DEFAULT_DAY, tz: str = "UTC",
                     k: int = 10) -> DataFrame:
    """The ``k`` most viewed products of ``day`` (event time read at ``tz``)."""
    return top_products(_day_clicks(spark, base, ["product_id"], day, tz), k)


def top_countries_day(spark: SparkSession, base: str, day=DEFAULT_DAY, tz: str = "UTC",
                      k: int = 10) -> DataFrame:
    """The ``k`` countries, from the page domain, with most views on ``day``."""
    return top_countries(_day_clicks(spark, base, ["current_url"], day, tz), k)


def top_referrers_day(spark: SparkSession, base: str, day=DEFAULT_DAY, tz: str = "UTC",
                      k: int = 5) -> DataFrame:
    """The ``k`` most frequent full referrer URLs on ``day``."""
    return top_referrers(_day_clicks(spark, base, ["referrer_url"], day, tz), k)


def store_views(events: DataFrame, country: str) -> DataFrame:
    """Clicks per non-empty store id within ``country``, most viewed first."""
    kept = events.where((country_from_url(F.col("current_url")) == F.lit(country))
                        & _present("store_id"))
    return (count_by(kept, ["store_id"])
            .orderBy(F.col("views").desc(), F.col("store_id").asc()))


def store_views_country(spark: SparkSession, base: str, country: str = "FR", day=None,
                        tz: str = "UTC") -> DataFrame:
    """Views per store for one country (optionally one day), most viewed first."""
    return store_views(_day_clicks(spark, base, ["current_url", "store_id"], day, tz), country)


def product_hourly_views(spark: SparkSession, base: str, day=DEFAULT_DAY, tz: str = "UTC",
                         product_id: str = "10007") -> DataFrame:
    """Views of one product per hour of ``day`` (hours without views omitted)."""
    events = _day_clicks(spark, base, ["product_id"], day, tz)
    return (count_by(events.where(F.col("product_id") == F.lit(product_id))
                     .select(local_hour(F.col("time_stamp"), tz).alias("hour")), ["hour"])
            .orderBy("hour"))


# -- all-days rollups ----------------------------------------------------------------------

def browser_os_hourly_views(spark: SparkSession, base: str, tz: str = "UTC", day=None) -> DataFrame:
    """Views per day, hour, browser family and OS family (optionally one day)."""
    events = _day_clicks(spark, base, ["user_agent"], day, tz)
    ts = F.col("time_stamp")
    return count_by(events.select(local_day(ts, tz).alias("day"), local_hour(ts, tz).alias("hour"),
                                  browser_family(F.col("user_agent")).alias("browser"),
                                  os_family(F.col("user_agent")).alias("os")),
                    ["day", "hour", "browser", "os"])


def click_product_hour_views(spark: SparkSession, base: str, tz: str = "UTC") -> DataFrame:
    """Views per day, hour and non-empty product id: the hourly product rollup."""
    events = clicks(spark, base, ["product_id"]).where(_present("product_id"))
    ts = F.col("time_stamp")
    return count_by(events.select(local_day(ts, tz).alias("day"), local_hour(ts, tz).alias("hour"),
                                  "product_id"), ["day", "hour", "product_id"])


def click_daily_top_products(spark: SparkSession, base: str, tz: str = "UTC", k: int = 10) -> DataFrame:
    """The ``k`` most viewed products of every day, with their 1-based rank."""
    events = clicks(spark, base, ["product_id"]).where(_present("product_id"))
    per_day = count_by(events.select(local_day(F.col("time_stamp"), tz).alias("day"), "product_id"),
                       ["day", "product_id"])
    ranked = top_k_per_group(per_day, ["day"], [F.col("views").desc(), F.col("product_id").asc()], k)
    return ranked.select("day", F.col("rank").cast("int"), "product_id", "views")


def click_store_views_all_countries(spark: SparkSession, base: str, day=None,
                                    tz: str = "UTC") -> DataFrame:
    """Views per country and non-empty store id, for all countries at once."""
    events = _day_clicks(spark, base, ["current_url", "store_id"], day, tz).where(_present("store_id"))
    return count_by(events.select(country_from_url(F.col("current_url")).alias("country"), "store_id"),
                    ["country", "store_id"])


def click_country_day_views(spark: SparkSession, base: str, tz: str = "UTC") -> DataFrame:
    """Views and exact distinct devices per day and country.

    Two aggregation levels (per device, then per day and country) count distinct devices
    without the row expansion of ``count(DISTINCT)`` next to ``count(*)``.
    """
    events = clicks(spark, base, ["current_url", "device_id"])
    keyed = events.select(local_day(F.col("time_stamp"), tz).alias("day"),
                          country_from_url(F.col("current_url")).alias("country"), "device_id")
    per_device = keyed.groupBy("day", "country", "device_id").agg(F.count(F.lit(1)).alias("n"))
    return per_device.groupBy("day", "country").agg(
        F.sum("n").cast("bigint").alias("views"),
        F.count(F.when(F.col("device_id") != "", F.col("device_id"))).alias("devices"))


def click_unique_devices_approx(spark: SparkSession, base: str, lg_config_k: int = 14) -> DataFrame:
    """Views and approximate distinct devices per UTC day and country in one aggregation.

    Uses a mergeable HLL sketch (exact coupon lists while a group is small, about 0.8%
    standard error at ``lg_config_k`` 14 once it is large); sketches of days or countries
    can later be combined with ``hll_union_agg`` without rescanning clicks.
    """
    events = clicks(spark, base, ["current_url", "device_id"])
    device = F.when(F.col("device_id") != "", F.col("device_id"))
    return (events.select(local_day(F.col("time_stamp")).alias("day"),
                          country_from_url(F.col("current_url")).alias("country"),
                          device.alias("device"))
            .groupBy("day", "country")
            .agg(F.count(F.lit(1)).alias("views"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("device", lg_config_k)).alias("devices_approx")))


# -- delivery quality ----------------------------------------------------------------------

def click_late_events(spark: SparkSession, base: str, lateness: int = 3600) -> DataFrame:
    """Per UTC event day: clicks, clicks whose first copy arrived more than ``lateness``
    seconds after the event, and the largest delay."""
    events = clicks(spark, base)
    # Event times are whole seconds, so no precision is lost, and odd ones can't overflow.
    delay = F.try_subtract(F.unix_seconds("arrived_at"), F.col("time_stamp"))
    return (events.select(local_day(F.col("time_stamp")).alias("day"), delay.alias("delay"))
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("clicks"),
                 F.count_if(F.col("delay") > lateness).alias("late_clicks"),
                 F.max("delay").cast("bigint").alias("max_delay_seconds")))


def duplicate_messages(msgs: DataFrame) -> DataFrame:
    """Ids carried by more than one JSON-object message, with copy count, offset range and
    whether all copies are byte-identical.

    Byte equality is tested with two independent hashes plus the length, all fixed-width,
    so the aggregation stays a hash aggregate instead of buffering whole values.
    """
    p = parsed(msgs, ["offset"])
    ids = (p.where(F.col("_obj"))
           .select("offset", string_field(F.col("_v"), "id").alias("id"),
                   F.xxhash64("value").alias("h1"), F.hash("value").alias("h2"),
                   F.length("value").alias("n"))
           .where(F.col("id").isNotNull()))
    agg = ids.groupBy("id").agg(
        F.count(F.lit(1)).alias("copies"), F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        ((F.min("h1") == F.max("h1")) & (F.min("h2") == F.max("h2"))
         & (F.min("n") == F.max("n"))).alias("same_content"))
    return agg.where(F.col("copies") > 1)


def click_duplicate_messages(spark: SparkSession, base: str) -> DataFrame:
    """Click ids carried by more than one message, with copies, offsets and byte equality."""
    return duplicate_messages(messages(spark, base))


def click_message_quarantine(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Rejected messages with their reason; the rejects and raw values are stored in a
    quarantine table and read back."""
    path = out or work_dir(spark, "click_quarantine") + "/quarantine"
    quarantine(messages(spark, base), with_value=True).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("partition", "offset", "reason")


def click_decode(spark: SparkSession, base: str) -> DataFrame:
    """The decoded columns of every message, as the streaming decoder emits them."""
    return decode_clicks(messages(spark, base))


# -- dimensions and report tables ----------------------------------------------------------

def new_browser_names_of(events: DataFrame, names: DataFrame) -> DataFrame:
    """Browser families seen in ``events`` that ``names`` lacks (exact text, EXCEPT DISTINCT)."""
    seen = events.select(browser_family(F.col("user_agent")).alias("name")).distinct()
    return new_members(seen, names.select("name").where(F.col("name").isNotNull()))


def new_browser_names(spark: SparkSession, base: str, dimension: str | None = None) -> DataFrame:
    """Browser families seen in clicks that the browser dimension lacks; they are appended
    to the dimension table at ``dimension`` (a copy of the given table by default)."""
    work = work_dir(spark, "browser_dimension")
    if dimension is None:
        dimension = f"{work}/browser"
        read_table(spark, base, BROWSER_NAMES).write.mode("overwrite").parquet(dimension)
    staged = f"{work}/new_names"
    new_browser_names_of(clicks(spark, base, ["user_agent"]),
                         spark.read.parquet(dimension)).write.mode("overwrite").parquet(staged)
    found = spark.read.parquet(staged)
    found.write.mode("append").parquet(dimension)
    return found


def day_rankings(events: DataFrame, day) -> DataFrame:
    """The product (10), country (10) and referrer (5) rankings of one day's clicks as
    (report, day, rank, item, views)."""
    day_lit = F.lit(str(day)).cast("date")

    def ranked(df, name, item):
        # At most k rows reach this window, so one partition is fine.
        w = F.row_number().over(Window.orderBy(F.col("views").desc(), F.col(item).asc()))
        return df.select(F.lit(name).alias("report"), day_lit.alias("day"),
                         w.cast("int").alias("rank"), F.col(item).alias("item"), "views")

    return (ranked(top_products(events, 10), "top_products", "product_id")
            .unionByName(ranked(top_countries(events, 10), "top_countries", "country"))
            .unionByName(ranked(top_referrers(events, 5), "top_referrers", "referrer_url")))


def refresh_day_reports(rankings: DataFrame, day, table: str) -> None:
    """Replace all of ``day``'s rows in the report table, which is partitioned by day, in one
    step; other days are untouched.

    A row without a report marks the day as refreshed. It makes a day that has lost all its
    clicks replace its old rows too.
    """
    mark = rankings.sparkSession.range(1).select(
        *(F.lit(None).cast(f.dataType).alias(f.name) for f in rankings.schema if f.name != "day"),
        F.lit(str(day)).cast("date").alias("day"))
    (rankings.unionByName(mark).coalesce(1).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(table))


def click_report_refresh(spark: SparkSession, base: str, day=DEFAULT_DAY, tz: str = "UTC",
                         table: str | None = None) -> DataFrame:
    """Recompute ``day``'s product, country and referrer rankings, replace that day's partition
    of the report table, and return the stored rows of that day. The day's clicks are stored
    once for the three rankings."""
    work = work_dir(spark, "click_reports")
    table = table or f"{work}/reports"
    _day_clicks(spark, base, ["product_id", "current_url", "referrer_url"], day, tz) \
        .write.parquet(f"{work}/clicks")
    refresh_day_reports(day_rankings(spark.read.parquet(f"{work}/clicks"), day), day, table)
    stored = spark.read.parquet(table)
    return (stored.where((F.col("day") == F.lit(str(day)).cast("date")) & F.col("report").isNotNull())
            .select("report", "day", "rank", "item", "views"))


# -- further click reports -----------------------------------------------------------------

def click_sessions(spark: SparkSession, base: str, gap: str = "30 minutes") -> DataFrame:
    """Browsing sessions per device: consecutive clicks of one device_id at most ``gap``
    apart belong to one session; a longer pause starts a new one. One row per session with
    its first and last click time, clicks and product clicks. Clicks without a device are
    left out.

    Uses Spark's session windows, which merge sessions inside each task before the shuffle,
    so a very busy device (a crawler) is pre-combined rather than sorted whole in one task.
    """
    events = clicks(spark, base, ["device_id", "product_id"]).where(_present("device_id"))
    sessions = (events.select("device_id", event_instant(F.col("time_stamp")).alias("t"),
                              _present("product_id").alias("is_product"))
                .groupBy("device_id", F.session_window("t", gap).alias("s"))
                .agg(F.min("t").alias("session_start"), F.max("t").alias("session_end"),
                     F.count(F.lit(1)).alias("clicks"),
                     F.count_if(F.col("is_product")).alias("product_clicks")))
    return sessions.select("device_id", "session_start", "session_end", "clicks", "product_clicks")


def product_catalog_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day, clicked product ids that the products service does not list, with their
    views. The catalog is the latest record per product id over the fetched pages; the
    anti-join lets the optimizer broadcast it only when its measured size is small."""
    catalog = latest_products(read_table(spark, base, PRODUCT_PAGES)).select(
        F.col("id").cast("string").alias("product_id"))
    events = clicks(spark, base, ["product_id"]).where(_present("product_id"))
    per_day = count_by(events.select(local_day(F.col("time_stamp")).alias("day"), "product_id"),
                       ["day", "product_id"])
    return per_day.join(catalog, "product_id", "left_anti").select("day", "product_id", "views")


def category_daily_views(spark: SparkSession, base: str) -> DataFrame:
    """Views and distinct devices per UTC day and product category; products the service does
    not list come under no category.

    Clicks are counted per day, product and device before they meet the catalog, so a hot
    product sends one row per device and day.
    """
    catalog = last_per_key(
        flatten_records(read_table(spark, base, PRODUCT_PAGES), "products", PRODUCT_MAPPING,
                        ("page_no", "fetched_at"), position=None).where(F.col("id").isNotNull()),
        ["id"], ["fetched_at", "page_no"], ["category"]).select(
        F.col("id").cast("string").alias("product_id"), "category")
    events = clicks(spark, base, ["product_id", "device_id"]).where(_present("product_id"))
    per_device = count_by(events.select(local_day(F.col("time_stamp")).alias("day"), "product_id",
                                        "device_id"), ["day", "product_id", "device_id"])
    return (per_device.join(catalog, "product_id", "left")
            .groupBy("day", "category", "device_id").agg(F.sum("views").alias("n"))
            .groupBy("day", "category").agg(
                F.sum("n").alias("views"),
                F.count(F.when(F.col("device_id") != "", F.lit(1))).alias("devices")))


FUNNEL = ("view_product_detail", "select_product_option", "select_product_option_quality")


def funnel(events: DataFrame, keys: list[str], steps: Sequence[str]) -> DataFrame:
    """Per ``keys`` that reach the first step, when each of ``steps`` was first taken at or after
    the one before (columns ``step_1``, ``step_2``, ...; NULL where it never was).

    ``events`` has ``keys``, ``step`` and ``time``. Every step is a minimum per key joined to the
    next step's events, so no key's events are gathered in one task.
    """
    reached = (events.where(F.col("step") == steps[0]).groupBy(*keys)
               .agg(F.min("time").alias("step_1")))
    for number, step in enumerate(steps[1:], 2):
        later = (events.where(F.col("step") == step).join(reached, keys)
                 .where(F.col("time") >= F.col(f"step_{number - 1}"))
                 .groupBy(*keys).agg(F.min("time").alias(f"step_{number}")))
        reached = reached.join(later, keys, "left")
    return reached


def product_option_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Per product, how many devices viewed it, then chose an option, then the option's quality."""
    path = f"{work_dir(spark, 'option_funnel')}/steps"
    (clicks(spark, base, ["device_id", "product_id", "collection"])
     .where(_present("device_id") & _present("product_id") & F.col("collection").isin(*FUNNEL))
     .select("device_id", "product_id", F.col("collection").alias("step"),
             F.col("time_stamp").alias("time")).distinct().write.parquet(path))
    reached = funnel(spark.read.parquet(path), ["device_id", "product_id"], FUNNEL)
    return reached.groupBy("product_id").agg(
        F.count("step_1").alias("viewers"), F.count("step_2").alias("choosers"),
        F.count("step_3").alias("quality_choosers"))


# -- reference SQL (DuckDB, tables registered as views under their names) -----------------
# The click rules restated in SQL: a click is a valid UTF-8 JSON object with an integer
# time_stamp; text fields must be JSON strings; the earliest copy of an id counts.

_TEXT_DUCKDB = "CASE WHEN json_type(txt, '$.{f}') = 'VARCHAR' THEN json_extract_string(txt, '$.{f}') END"

_CLICK_FIELDS_DUCKDB = ", ".join(
    f"{_TEXT_DUCKDB.format(f=f)} AS {f}"
    for f in ("id", "user_agent", "device_id", "store_id", "current_url", "referrer_url",
              "collection", "product_id"))

_CLICKS_DUCKDB = f"""
WITH decoded AS (
  SELECT "partition", "offset", "timestamp", TRY(decode(value)) AS txt FROM view_messages),
rows AS (
  SELECT "partition", "offset", "timestamp", txt, json_extract(txt, '$.time_stamp')::BIGINT AS ts,
         {_CLICK_FIELDS_DUCKDB}
  FROM decoded
  WHERE json_valid(txt) AND json_type(txt) = 'OBJECT'
    AND json_type(txt, '$.time_stamp') IN ('UBIGINT', 'BIGINT'))
SELECT *, make_timestamp(ts * 1000000)::DATE AS day, hour(make_timestamp(ts * 1000000))::INTEGER AS hour,
       CASE WHEN strpos(current_url, '//') > 0
            THEN lower(regexp_extract(current_url, '//([^/:?#]*)', 1)) END AS host
FROM rows
QUALIFY row_number() OVER (PARTITION BY coalesce(id, "partition" || ':' || "offset")
                           ORDER BY "timestamp", "partition", "offset") = 1
"""

_COUNTRY_DUCKDB = """CASE WHEN regexp_extract(host, '([^.]*)$', 1) = 'uk' THEN 'GB'
     WHEN regexp_full_match(regexp_extract(host, '([^.]*)$', 1), '[a-z]{2}')
       THEN upper(regexp_extract(host, '([^.]*)$', 1))
     ELSE 'Unknown' END"""

_BROWSER_DUCKDB = """CASE WHEN contains(user_agent, 'Edg/') THEN 'Edge'
     WHEN contains(user_agent, 'OPR/') THEN 'Opera'
     WHEN contains(user_agent, 'SamsungBrowser/') THEN 'Samsung Internet'
     WHEN contains(user_agent, 'CriOS/') THEN 'Chrome Mobile iOS'
     WHEN contains(user_agent, 'GSA/') THEN 'Google'
     WHEN contains(user_agent, 'FBAN') THEN 'Facebook'
     WHEN contains(user_agent, 'Firefox/') THEN 'Firefox'
     WHEN contains(user_agent, 'Trident/') THEN 'IE'
     WHEN contains(user_agent, 'Chrome/') THEN 'Chrome'
     WHEN contains(user_agent, 'Version/') AND contains(user_agent, 'Safari/') THEN 'Safari'
     ELSE 'Other' END"""

_OS_DUCKDB = """CASE WHEN contains(user_agent, 'iPhone') OR contains(user_agent, 'iPad')
          OR contains(user_agent, 'iPod') THEN 'iOS'
     WHEN contains(user_agent, 'Android') THEN 'Android'
     WHEN contains(user_agent, 'Windows') THEN 'Windows'
     WHEN contains(user_agent, 'Mac OS X') THEN 'Mac OS X'
     WHEN contains(user_agent, 'Linux') OR contains(user_agent, 'X11') THEN 'Linux'
     ELSE 'Other' END"""

CLICK_BROWSER_FAMILY_DUCKDB = f"SELECT id, {_BROWSER_DUCKDB} AS browser FROM ({_CLICKS_DUCKDB})"

CLICK_OS_FAMILY_DUCKDB = f"SELECT id, {_OS_DUCKDB} AS os FROM ({_CLICKS_DUCKDB})"

CLICK_COUNTRY_DUCKDB = f"SELECT id, host, {_COUNTRY_DUCKDB} AS country FROM ({_CLICKS_DUCKDB})"

CLICK_EVENT_TIME_DUCKDB = f"""
SELECT id, make_timestamp(ts * 1000000) AS event_time, day, hour FROM ({_CLICKS_DUCKDB})
"""

TOP_PRODUCTS_DAY_DUCKDB = f"""
SELECT product_id, count(*) AS views FROM ({_CLICKS_DUCKDB})
WHERE day = DATE '{DEFAULT_DAY}' AND product_id <> ''
GROUP BY product_id ORDER BY views DESC, product_id LIMIT 10
"""

TOP_COUNTRIES_DAY_DUCKDB = f"""
SELECT {_COUNTRY_DUCKDB} AS country, count(*) AS views FROM ({_CLICKS_DUCKDB})
WHERE day = DATE '{DEFAULT_DAY}'
GROUP BY country ORDER BY views DESC, country LIMIT 10
"""

TOP_REFERRERS_DAY_DUCKDB = f"""
SELECT referrer_url, count(*) AS views FROM ({_CLICKS_DUCKDB})
WHERE day = DATE '{DEFAULT_DAY}' AND referrer_url <> ''
GROUP BY referrer_url ORDER BY views DESC, referrer_url LIMIT 5
"""

STORE_VIEWS_COUNTRY_DUCKDB = f"""
SELECT store_id, count(*) AS views FROM ({_CLICKS_DUCKDB})
WHERE {_COUNTRY_DUCKDB} = 'FR' AND store_id <> ''
GROUP BY store_id
"""

PRODUCT_HOURLY_VIEWS_DUCKDB = f"""
SELECT hour, count(*) AS views FROM ({_CLICKS_DUCKDB})
WHERE day = DATE '{DEFAULT_DAY}' AND product_id = '10007'
GROUP BY hour
"""

BROWSER_OS_HOURLY_VIEWS_DUCKDB = f"""
SELECT day, hour, {_BROWSER_DUCKDB} AS browser, {_OS_DUCKDB} AS os, count(*) AS views
FROM ({_CLICKS_DUCKDB}) GROUP BY ALL
"""

CLICK_PRODUCT_HOUR_VIEWS_DUCKDB = f"""
SELECT day, hour, product_id, count(*) AS views FROM ({_CLICKS_DUCKDB})
WHERE product_id <> '' GROUP BY ALL
"""

CLICK_DAILY_TOP_PRODUCTS_DUCKDB = f"""
SELECT day, rank::INTEGER AS rank, product_id, views FROM (
  SELECT day, product_id, count(*) AS views,
         row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, product_id) AS rank
  FROM ({_CLICKS_DUCKDB}) WHERE product_id <> '' GROUP BY day, product_id)
WHERE rank <= 10
"""

CLICK_STORE_VIEWS_ALL_COUNTRIES_DUCKDB = f"""
SELECT {_COUNTRY_DUCKDB} AS country, store_id, count(*) AS views FROM ({_CLICKS_DUCKDB})
WHERE store_id <> '' GROUP BY ALL
"""

CLICK_COUNTRY_DAY_VIEWS_DUCKDB = f"""
SELECT day, {_COUNTRY_DUCKDB} AS country, count(*) AS views,
       count(DISTINCT CASE WHEN device_id <> '' THEN device_id END) AS devices
FROM ({_CLICKS_DUCKDB}) GROUP BY ALL
"""

CLICK_LATE_EVENTS_DUCKDB = f"""
SELECT day, count(*) AS clicks,
       count(*) FILTER (WHERE floor(epoch_us("timestamp") / 1000000 - ts) > 3600) AS late_clicks,
       max(floor(epoch_us("timestamp") / 1000000 - ts))::BIGINT AS max_delay_seconds
FROM ({_CLICKS_DUCKDB}) GROUP BY day
"""

CLICK_PRODUCT_VIEW_STREAM_DUCKDB = f"""
SELECT product_id, count(*) AS views FROM ({_CLICKS_DUCKDB}) WHERE product_id <> '' GROUP BY ALL
"""

NEW_BROWSER_NAMES_DUCKDB = f"""
SELECT DISTINCT {_BROWSER_DUCKDB} AS name FROM ({_CLICKS_DUCKDB})
EXCEPT SELECT name FROM browser_names WHERE name IS NOT NULL
"""

CLICK_WAREHOUSE_LOAD_DUCKDB = f"""
SELECT id AS event_id, make_timestamp(ts * 1000000) AS event_time, day, hour, collection,
       product_id, store_id, {_COUNTRY_DUCKDB} AS country, referrer_url,
       {_BROWSER_DUCKDB} AS browser, {_OS_DUCKDB} AS os
FROM ({_CLICKS_DUCKDB})
"""

CLICK_MESSAGE_QUARANTINE_DUCKDB = """
WITH d AS (SELECT "partition", "offset", value, TRY(decode(value)) AS txt FROM view_messages)
SELECT "partition", "offset",
       CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'no_value'
            WHEN txt IS NULL THEN 'bad_utf8'
            WHEN NOT json_valid(txt) THEN 'bad_json'
            WHEN json_type(txt) <> 'OBJECT' THEN 'not_object'
            WHEN json_type(txt, '$.time_stamp') IS NULL
              OR json_type(txt, '$.time_stamp') NOT IN ('UBIGINT', 'BIGINT') THEN 'no_time'
       END AS reason
FROM d WHERE reason IS NOT NULL
"""

CLICK_DUPLICATE_MESSAGES_DUCKDB = """
WITH d AS (SELECT "offset", value, TRY(decode(value)) AS txt FROM view_messages),
o AS (SELECT "offset", value, json_extract_string(txt, '$.id') AS id FROM d
      WHERE json_valid(txt) AND json_type(txt) = 'OBJECT' AND json_type(txt, '$.id') = 'VARCHAR')
SELECT id, count(*) AS copies, min("offset") AS first_offset, max("offset") AS last_offset,
       count(DISTINCT value) = 1 AS same_content
FROM o GROUP BY id HAVING count(*) > 1
"""

CLICK_SESSIONS_DUCKDB = f"""
WITH c AS (SELECT device_id, ts, product_id FROM ({_CLICKS_DUCKDB}) WHERE device_id <> ''),
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > 1800 THEN 1 ELSE 0 END AS starts
      FROM c WINDOW w AS (PARTITION BY device_id ORDER BY ts)),
s AS (SELECT *, sum(starts) OVER (PARTITION BY device_id ORDER BY ts
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
      FROM g)
SELECT device_id, make_timestamp(min(ts) * 1000000) AS session_start,
       make_timestamp(max(ts) * 1000000) AS session_end, count(*) AS clicks,
       count(*) FILTER (WHERE product_id <> '') AS product_clicks
FROM s GROUP BY device_id, session
"""

PRODUCT_CATALOG_COVERAGE_DUCKDB = f"""
WITH catalog AS (SELECT DISTINCT p.id::VARCHAR AS id
                 FROM (SELECT unnest(products) AS p FROM product_pages)),
per_day AS (SELECT day, product_id, count(*) AS views FROM ({_CLICKS_DUCKDB})
            WHERE product_id <> '' GROUP BY ALL)
SELECT day, product_id, views FROM per_day
WHERE NOT EXISTS (SELECT 1 FROM catalog WHERE catalog.id = per_day.product_id)
"""

TOPIC_MIRROR_DUCKDB = """
SELECT topic, value FROM view_messages
"""

CLICK_REPORT_REFRESH_DUCKDB = f"""
WITH c AS (SELECT * FROM ({_CLICKS_DUCKDB}) WHERE day = DATE '{DEFAULT_DAY}'),
p AS (SELECT product_id AS item, count(*) AS views FROM c WHERE product_id <> '' GROUP BY 1
      ORDER BY views DESC, item LIMIT 10),
k AS (SELECT {_COUNTRY_DUCKDB} AS item, count(*) AS views FROM c GROUP BY 1
      ORDER BY views DESC, item LIMIT 10),
r AS (SELECT referrer_url AS item, count(*) AS views FROM c WHERE referrer_url <> '' GROUP BY 1
      ORDER BY views DESC, item LIMIT 5)
SELECT 'top_products' AS report, DATE '{DEFAULT_DAY}' AS day,
       (row_number() OVER (ORDER BY views DESC, item))::INTEGER AS rank, item, views FROM p
UNION ALL
SELECT 'top_countries', DATE '{DEFAULT_DAY}',
       (row_number() OVER (ORDER BY views DESC, item))::INTEGER, item, views FROM k
UNION ALL
SELECT 'top_referrers', DATE '{DEFAULT_DAY}',
       (row_number() OVER (ORDER BY views DESC, item))::INTEGER, item, views FROM r
"""

CLICK_OPTION_MAPS_DUCKDB = f"""
SELECT id, CASE WHEN json_type(txt, '$.option') = 'ARRAY' THEN
  list_transform(json_extract(txt, '$.option[*]'), lambda e:
    CASE WHEN json_type(e) = 'OBJECT' THEN
      map_from_entries(list_transform(json_keys(e), lambda k: {{'key': k, 'value':
        CASE json_type(json_extract(e, '$."' || k || '"'))
          WHEN 'VARCHAR' THEN json_extract_string(e, '$."' || k || '"')
          WHEN 'NULL' THEN NULL
          ELSE json_extract(e, '$."' || k || '"')::VARCHAR END}}))
    END)
END AS options
FROM ({_CLICKS_DUCKDB})
"""

CATEGORY_DAILY_VIEWS_DUCKDB = f"""
WITH catalog AS (
  SELECT p.id::VARCHAR AS product_id, p.category AS category
  FROM (SELECT page_no, fetched_at, unnest(products) AS p FROM product_pages) WHERE p.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY fetched_at DESC, page_no DESC) = 1)
SELECT day, category, count(*) AS views, count(DISTINCT nullif(device_id, '')) AS devices
FROM ({_CLICKS_DUCKDB}) LEFT JOIN catalog USING (product_id)
WHERE product_id <> '' GROUP BY day, category
"""

PRODUCT_OPTION_FUNNEL_DUCKDB = f"""
WITH c AS (SELECT * FROM ({_CLICKS_DUCKDB}) WHERE device_id <> '' AND product_id <> ''),
a AS (SELECT device_id, product_id, min(ts) AS t FROM c WHERE collection = 'view_product_detail'
      GROUP BY ALL),
b AS (SELECT device_id, product_id, min(ts) AS t FROM c JOIN a USING (device_id, product_id)
      WHERE collection = 'select_product_option' AND ts >= t GROUP BY ALL),
q AS (SELECT DISTINCT device_id, product_id FROM c JOIN b USING (device_id, product_id)
      WHERE collection = 'select_product_option_quality' AND ts >= t)
SELECT product_id, count(*) AS viewers, count(b.device_id) AS choosers,
       count(q.device_id) AS quality_choosers
FROM a LEFT JOIN b USING (device_id, product_id) LEFT JOIN q USING (device_id, product_id)
GROUP BY product_id
"""

WAREHOUSE_REPORTS_DUCKDB = f"""
SELECT 'top_products_day' AS report, DATE '2024-07-08' AS day, NULL::INTEGER AS hour,
       product_id AS item, NULL AS os, views FROM ({TOP_PRODUCTS_DAY_DUCKDB})
UNION ALL SELECT 'top_countries_day', DATE '2024-07-08', NULL, country, NULL, views
FROM ({TOP_COUNTRIES_DAY_DUCKDB})
UNION ALL SELECT 'top_referrers_day', DATE '2024-07-08', NULL, referrer_url, NULL, views
FROM ({TOP_REFERRERS_DAY_DUCKDB})
UNION ALL SELECT 'store_views_country', NULL, NULL, store_id, NULL, views
FROM ({STORE_VIEWS_COUNTRY_DUCKDB})
UNION ALL SELECT 'product_hourly_views', DATE '2024-07-08', hour, '10007', NULL, views
FROM ({PRODUCT_HOURLY_VIEWS_DUCKDB})
UNION ALL SELECT 'browser_os_hourly_views', day, hour, browser, os, views
FROM ({BROWSER_OS_HOURLY_VIEWS_DUCKDB})
"""

CLICK_REPORT_MAINTENANCE_DUCKDB = f"""
WITH c AS (SELECT make_date((epoch_us("timestamp") // 86400000000)::INT) AS batch_day, * FROM ({_CLICKS_DUCKDB})),
items AS (SELECT batch_day, 'top_products' AS report, day, product_id AS item FROM c WHERE product_id <> ''
          UNION ALL SELECT batch_day, 'top_countries', day, {_COUNTRY_DUCKDB} FROM c
          UNION ALL SELECT batch_day, 'top_referrers', day, referrer_url FROM c WHERE referrer_url <> ''),
n AS (SELECT batch_day, report, day, item, count(*) AS views FROM items GROUP BY ALL)
SELECT *  EXCLUDE (views), (sum(views) OVER w - views)::BIGINT AS views_before, (sum(views) OVER w)::BIGINT AS views_after
FROM n WINDOW w AS (PARTITION BY report, day, item ORDER BY batch_day)
"""
