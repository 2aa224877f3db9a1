"""Click and document jobs against the plain-Python model, on the odd tables (nulls,
repeated messages, broken values)."""

import collections
import datetime as dt
import json
import math

import pytest

from lakeshore.plans import clicks as C
from lakeshore.plans import documents as D
from tests import click_model as M


def bag(rows):
    return collections.Counter(json.dumps(r, sort_keys=True, default=str) for r in rows)


def rows_of(df):
    return [r.asDict(recursive=True) for r in df.collect()]


@pytest.fixture(scope="module")
def model(odd):
    return M.clicks(odd)


def top(counter, k):
    return sorted(counter.items(), key=lambda kv: (-kv[1], kv[0]))[:k]


def test_per_click_columns(spark, odd, model):
    assert bag(rows_of(C.click_browser_family(spark, odd))) == bag(
        [dict(id=c["id"], browser=M.browser(M.text(c["doc"], "user_agent"))) for c in model])
    assert bag(rows_of(C.click_os_family(spark, odd))) == bag(
        [dict(id=c["id"], os=M.os_family(M.text(c["doc"], "user_agent"))) for c in model])
    assert bag(rows_of(C.click_country(spark, odd))) == bag(
        [dict(id=c["id"], host=M.host(M.text(c["doc"], "current_url")),
              country=M.country(M.text(c["doc"], "current_url"))) for c in model])
    assert bag(rows_of(C.click_option_maps(spark, odd))) == bag(
        [dict(id=c["id"], options=M.option_maps(c["doc"])) for c in model])


def test_event_time_at_zone(spark, odd, model):
    got = rows_of(C.click_event_time(spark, odd, tz="+07:00"))
    exp = [dict(id=c["id"], event_time=dt.datetime.fromtimestamp(c["ts"], dt.timezone.utc).replace(tzinfo=None),
                day=M.local(c["ts"], 7)[0], hour=M.local(c["ts"], 7)[1]) for c in model]
    assert bag(got) == bag(exp)


def test_day_rankings(spark, odd, model):
    day = dt.date(2024, 7, 8)
    on_day = [c for c in model if M.local(c["ts"])[0] == day]
    products = collections.Counter(M.text(c["doc"], "product_id") for c in on_day if M.text(c["doc"], "product_id"))
    got = [(r.product_id, r.views) for r in C.top_products_day(spark, odd, day).collect()]
    assert got == top(products, 10)
    countries = collections.Counter(M.country(M.text(c["doc"], "current_url")) for c in on_day)
    assert [(r.country, r.views) for r in C.top_countries_day(spark, odd, day).collect()] == top(countries, 10)
    refs = collections.Counter(M.text(c["doc"], "referrer_url") for c in on_day if M.text(c["doc"], "referrer_url"))
    assert [(r.referrer_url, r.views) for r in C.top_referrers_day(spark, odd, day).collect()] == top(refs, 5)


def test_rollups(spark, odd, model):
    per_day = collections.defaultdict(collections.Counter)
    hours = collections.Counter()
    stores = collections.Counter()
    for c in model:
        pid = M.text(c["doc"], "product_id")
        d, h = M.local(c["ts"])
        if pid:
            per_day[d][pid] += 1
            hours[(d, h, pid)] += 1
        sid = M.text(c["doc"], "store_id")
        if sid:
            stores[(M.country(M.text(c["doc"], "current_url")), sid)] += 1
    exp = [dict(day=d, rank=i + 1, product_id=p, views=v)
           for d, cnt in per_day.items() for i, (p, v) in enumerate(top(cnt, 10))]
    assert bag(rows_of(C.click_daily_top_products(spark, odd))) == bag(exp)
    assert bag(rows_of(C.click_product_hour_views(spark, odd))) == bag(
        [dict(day=k[0], hour=k[1], product_id=k[2], views=v) for k, v in hours.items()])
    assert bag(rows_of(C.click_store_views_all_countries(spark, odd))) == bag(
        [dict(country=k[0], store_id=k[1], views=v) for k, v in stores.items()])
    fr = [(r.store_id, r.views) for r in C.store_views_country(spark, odd, "FR").collect()]
    assert fr == sorted(((s, v) for (k, s), v in stores.items() if k == "FR"), key=lambda x: (-x[1], x[0]))


def test_devices_and_lateness(spark, odd, model):
    agg = collections.defaultdict(lambda: [0, set()])
    late = collections.defaultdict(lambda: [0, 0, None])
    for c in model:
        key = (M.local(c["ts"])[0], M.country(M.text(c["doc"], "current_url")))
        agg[key][0] += 1
        if M.text(c["doc"], "device_id"):
            agg[key][1].add(M.text(c["doc"], "device_id"))
        delay = math.floor(c["arrived"].timestamp() - c["ts"])
        day = late[M.local(c["ts"])[0]]
        day[0] += 1
        day[1] += delay > 3600
        day[2] = delay if day[2] is None else max(day[2], delay)
    assert bag(rows_of(C.click_country_day_views(spark, odd))) == bag(
        [dict(day=k[0], country=k[1], views=v[0], devices=len(v[1])) for k, v in agg.items()])
    approx = rows_of(C.click_unique_devices_approx(spark, odd))
    assert len(approx) == len(agg)
    for r in approx:
        views, devices = agg[(r["day"], r["country"])]
        assert r["views"] == views
        assert abs(r["devices_approx"] - len(devices)) <= 0.05 * len(devices)
    assert bag(rows_of(C.click_late_events(spark, odd))) == bag(
        [dict(day=k, clicks=v[0], late_clicks=v[1], max_delay_seconds=v[2]) for k, v in late.items()])


def test_quarantine_duplicates_and_decode(spark, odd):
    msgs = M.load(odd, "view_messages")
    exp = [dict(partition=m["partition"], offset=m["offset"], reason=M.parse(m["value"])[0])
           for m in msgs if M.parse(m["value"])[0]]
    assert bag(rows_of(C.click_message_quarantine(spark, odd))) == bag(exp)
    by_id = collections.defaultdict(list)
    for m in msgs:
        reason, doc = M.parse(m["value"])
        if isinstance(doc, dict) and reason in (None, "no_time") and isinstance(doc.get("id"), str):
            by_id[doc["id"]].append(m)
    exp = [dict(id=k, copies=len(v), first_offset=min(m["offset"] for m in v),
                last_offset=max(m["offset"] for m in v),
                same_content=len({bytes(m["value"]) for m in v}) == 1)
           for k, v in by_id.items() if len(v) > 1]
    assert bag(rows_of(C.click_duplicate_messages(spark, odd))) == bag(exp)
    decoded = rows_of(C.click_decode(spark, odd))
    assert len(decoded) == len(msgs)
    assert len({(r["partition"], r["offset"]) for r in decoded}) == len(msgs)


def test_documents(spark, odd):
    msgs = M.load(odd, "doc_messages")
    exp = [dict(partition=m["partition"], offset=m["offset"], status=M.doc_status(m["value"])[0],
                doc_key=M.doc_status(m["value"])[1]) for m in msgs]
    assert bag(rows_of(D.document_validation(spark, odd))) == bag(exp)
    last, state, rows = {}, {}, []
    ordered = sorted(msgs, key=lambda m: (m["timestamp"], m["partition"], m["offset"]))
    for m in ordered:
        status, key = M.doc_status(m["value"])
        if status == "ok":
            last[key] = m
    exp = [dict(doc_key=k, document=bytes(m["value"]).decode(), last_partition=m["partition"],
                last_offset=m["offset"]) for k, m in last.items()]
    validated = D.validate_documents(D.doc_messages(spark, odd), keep=D.ARRIVAL_ORDER)
    assert bag(rows_of(D.latest_documents(validated))) == bag(exp)
    by_day = collections.defaultdict(list)
    for m in ordered:
        by_day[m["timestamp"].astimezone(dt.timezone.utc).date()].append(m)
    for day in sorted(by_day):
        before, rejected = dict(state), 0
        for m in by_day[day]:
            status, key = M.doc_status(m["value"])
            if status != "ok":
                rejected += 1
                continue
            state[key] = bytes(m["value"]).decode()
        rows.append(dict(batch_day=day, messages=len(by_day[day]), rejected=rejected,
                         inserted=sum(k not in before for k in state),
                         modified=sum(k in before and before[k] != state[k] for k in state)))
    assert bag(rows_of(D.document_change_counts(spark, odd))) == bag(rows)


def test_click_sessions(spark, odd, model):
    by_device = collections.defaultdict(list)
    for c in model:
        dev = M.text(c["doc"], "device_id")
        if dev:
            by_device[dev].append((c["ts"], bool(M.text(c["doc"], "product_id"))))
    exp = []
    for dev, items in by_device.items():
        items.sort()
        start = end = None
        n = p = 0
        for ts, is_product in items:
            if start is not None and ts - end > 1800:
                exp.append((dev, start, end, n, p))
                start, n, p = None, 0, 0
            if start is None:
                start = ts
            end, n, p = ts, n + 1, p + is_product
        exp.append((dev, start, end, n, p))
    got = [(r.device_id, int(r.session_start.replace(tzinfo=dt.timezone.utc).timestamp()),
            int(r.session_end.replace(tzinfo=dt.timezone.utc).timestamp()), r.clicks, r.product_clicks)
           for r in C.click_sessions(spark, odd).collect()]
    assert collections.Counter(got) == collections.Counter(exp)


def test_product_catalog_coverage(spark, odd, model):
    listed = {str(p["id"]) for page in M.load(odd, "product_pages") for p in (page["products"] or [])}
    cnt = collections.Counter((M.local(c["ts"])[0], M.text(c["doc"], "product_id")) for c in model
                              if M.text(c["doc"], "product_id") and M.text(c["doc"], "product_id") not in listed)
    got = {(r.day, r.product_id): r.views for r in C.product_catalog_coverage(spark, odd).collect()}
    assert got == dict(cnt)


def test_document_history(spark, odd):
    hist = collections.defaultdict(list)
    for m in M.load(odd, "doc_messages"):
        status, key = M.doc_status(m["value"])
        if status == "ok":
            hist[key].append(m["timestamp"].astimezone(dt.timezone.utc).replace(tzinfo=None))
    got = {r.doc_key: (r.versions, r.first_update, r.last_update) for r in D.document_history(spark, odd).collect()}
    assert got == {k: (len(v), min(v), max(v)) for k, v in hist.items()}


def test_refreshing_a_day_drops_rankings_that_became_empty(spark, work):
    schema = "time_stamp long, product_id string, current_url string, referrer_url string"

    def refresh(day, rows):
        C.refresh_day_reports(C.day_rankings(spark.createDataFrame(rows, schema), day), day, work)
        stored = spark.read.parquet(work).where("report is not null")
        return sorted((str(r.day)[-2:], r.report, r.item) for r in stored.collect())

    other = [("07", "top_countries", "FR"), ("07", "top_products", "p")]
    url = "https://shop.example.fr/x"
    assert refresh("2024-07-07", [(1, "p", url, None)]) == other
    assert refresh("2024-07-08", [(1, "q", url, "r")]) == other + [
        ("08", "top_countries", "FR"), ("08", "top_products", "q"), ("08", "top_referrers", "r")]
    assert refresh("2024-07-08", [(1, None, url, None)]) == other + [("08", "top_countries", "FR")]
    assert refresh("2024-07-08", []) == other


def test_last_value_of_a_repeated_field_counts(spark):
    # Made-up messages.
    rows = [(0, 0, dt.datetime(2024, 7, 8), bytearray(b'{"id": "a", "time_stamp": 1, "id": "b"}'))]
    found = C.click_events(spark.createDataFrame(
        rows, "partition int, offset long, timestamp timestamp, value binary")).collect()
    assert [r.id for r in found] == ["b"]


def test_late_events_with_an_odd_time(spark, work):
    # a made-up click in a year that no timestamp can hold
    spark.sql("""SELECT CAST('{"id": "a", "time_stamp": 100000000000000000}' AS BINARY) AS value, 0 AS partition,
              1L AS offset, TIMESTAMP '2024-07-01 00:00:00' AS timestamp""").write.parquet(f"{work}/view_messages.parquet")
    row = C.click_late_events(spark, work).first()
    assert (row.day, row.clicks, row.late_clicks) == (None, 1, 0)
