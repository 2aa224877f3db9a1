"""Column functions on small rows built here, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F

from lakeshore.functions.bands import employee_floor
from lakeshore.functions.eventtime import local_day, local_hour, on_day
from lakeshore.functions.gender import EXTENDED, BASIC, gender_flags, normalize_gender, register_sql_functions
from lakeshore.functions.messages import click_reject_reason, document_status, parse_value
from lakeshore.functions.text import tokenize
from lakeshore.functions.urls import country_from_url, url_host
from lakeshore.operators.events import decode_clicks


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"c {typ}")


def test_gender_vocabularies(spark):
    df = one_col(spark, ["M", "man", "f", "w", "male ", None])
    lab_m, lab_f = gender_flags(F.col("c"), BASIC)
    ex_m, ex_f = gender_flags(F.col("c"), EXTENDED)
    rows = df.select(lab_m.alias("lm"), lab_f.alias("lf"), ex_m.alias("em"), ex_f.alias("ef"),
                     normalize_gender(F.col("c")).alias("n")).collect()
    assert [r.lm or r.lf for r in rows] == [True, False, True, False, False, False]
    assert [r.em or r.ef for r in rows] == [True, True, False, True, False, False]
    assert [r.n for r in rows] == ["Male", "Male", "Female", "Unknown", "Unknown", "Unknown"]


def test_normalize_gender_line_endings(spark):
    df = one_col(spark, ["Male\n", "male\r", "FEMALE", "Woman\n\n", " m", "M\r\n", "", "NA"])
    got = [r[0] for r in df.select(normalize_gender(F.col("c"))).collect()]
    assert got == ["Male", "Unknown", "Female", "Unknown", "Unknown", "Unknown", "Unknown", "Unknown"]


def test_sql_function_registered(spark):
    name = register_sql_functions(spark, "normalize_gender_t")
    assert any(f.name == name for f in spark.catalog.listFunctions())
    got = spark.sql(f"SELECT {name}('woman\\n') AS g, {name}(NULL) AS n").first()
    assert (got.g, got.n) == ("Female", "Unknown")
    plan = spark.sql(f"SELECT {name}('m')")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_employee_floor(spark):
    df = one_col(spark, ["100-500", "500-1000", "More than 1000", "n/a", "1000+", "6-25 ", "", None,
                         "99999999999999999999-1"])
    got = [r[0] for r in df.select(employee_floor(F.col("c"))).collect()]
    assert got == [100, 500, 1001, None, None, None, None, None, None]


def test_url_country(spark):
    urls = ["https://shop.example.fr/a", "http://shop.example.co.uk:8080/x", "https://example.com",
            "HTTPS://WWW.SHOP.EXAMPLE.DE/P?q=1", "shop.example.fr/no-scheme", None, "",
            "http://192.168.0.1/x", "https://shop.example.com.au#frag", "https:///path"]
    rows = one_col(spark, urls).select(url_host(F.col("c")).alias("h"),
                                       country_from_url(F.col("c")).alias("k")).collect()
    assert [r.k for r in rows] == ["FR", "GB", "Unknown", "DE", "Unknown", "Unknown", "Unknown",
                                   "Unknown", "AU", "Unknown"]
    assert rows[1].h == "shop.example.co.uk" and rows[4].h is None and rows[9].h == ""


def test_event_day_and_hour(spark):
    df = spark.createDataFrame([(1720490730,), (1720483199,)], "t bigint")
    rows = df.select(local_day(F.col("t"), "+07:00").alias("d"), local_hour(F.col("t"), "+07:00").alias("h"),
                     local_day(F.col("t")).alias("du"), on_day(F.col("t"), "2024-07-09", "+07:00").alias("o"),
                     local_day(F.col("t"), "Asia/Bangkok").alias("dr")).collect()
    assert (rows[0].d, rows[0].h, rows[0].du, rows[0].o) == (dt.date(2024, 7, 9), 9, dt.date(2024, 7, 9), True)
    assert rows[0].dr == dt.date(2024, 7, 9)
    assert (rows[1].d, rows[1].h, rows[1].du) == (dt.date(2024, 7, 9), 6, dt.date(2024, 7, 8))


def test_event_day_ignores_session_zone(spark):
    df = spark.createDataFrame([(1720490730,)], "t bigint")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = df.select(local_day(F.col("t"), "+07:00").alias("d"), local_hour(F.col("t"), "+07:00").alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (row.d, row.h) == (dt.date(2024, 7, 9), 9)


def test_tokenize_keeps_empty_tokens(spark):
    lines = spark.createDataFrame([("a  b ",), ("",), ("Tab\tx\r",)], "value string")
    assert [r.word for r in tokenize(lines).collect()] == ["a", "", "b", "", "", "Tab\tx\r"]


def _messages(spark, values):
    rows = [(None, v, "t", 0, i, dt.datetime(2024, 7, 1), 0) for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset bigint, "
              "timestamp timestamp, timestampType int")


def test_click_reject_reasons(spark):
    # made-up message values covering each rejection reason
    values = [None, b"", b"\xff\xfe{}", b"{bad", b"[1]", b'{"time_stamp": "17"}', b'{"time_stamp": 1.5}',
              b'{"time_stamp": 17}', b' {"time_stamp": 17}\n', b'{"time_stamp": 17} 5', b'{"time_stamp": 17} x',
              b'{"time_stamp": 17} {"a": 1}', b'{"time_stamp": 17, "s": "} {"}', b'{"time_stamp": 17, "o": [{"a": 1}, {"b": "\\"} ["}]}']
    df = _messages(spark, values)
    v = parse_value(F.col("value"))
    got = [r[0] for r in df.select(click_reject_reason(F.col("value"), v)).collect()]
    assert got == ["no_value", "no_value", "bad_utf8", "bad_json", "not_object", "no_time", "no_time",
                   None, None, "bad_json", "bad_json", "bad_json", None, None]


def test_document_status_and_key(spark):
    # made-up document values
    values = [b"\xc3(", b"{bad", b"[1]", b"42", b'{"a":1}', b'{"_id":null}', b'{"_id":1}', b'{"_id":"1"}', None]
    df = _messages(spark, values)
    v = parse_value(F.col("value"))
    from lakeshore.functions.messages import json_text_field
    rows = df.select(document_status(F.col("value"), v).alias("s"), json_text_field(v, "_id").alias("k")).collect()
    assert [r.s for r in rows] == ["bad_utf8", "bad_json", "not_object", "not_object", "no_id", "ok", "ok", "ok",
                                   "bad_json"]
    assert [r.k for r in rows[5:8]] == ["null", "1", '"1"']


def test_decode_typed_fields(spark):
    # made-up click values: wrong types must give NULL without hiding other fields
    values = [
        b'{"id": "a", "time_stamp": 5, "store_id": 7, "show_recommendation": "TRUE", "email": "x", '
        b'"option": [{"option_id": "1", "n": 2, "z": null, "o": {"k": true}}]}',
        b'{"id": "b", "time_stamp": "5", "email_address": null, "email": "old", "show_recommendation": false, '
        b'"option": {"option_label": "alloy"}}',
        b'{"id": "c", "time_stamp": 6, "option": []}',
        b"[1]",
        b'{"id": "e", "time_stamp": 7, "option": [{"option_id": "1"}, 5]}',
    ]
    rows = decode_clicks(_messages(spark, values)).orderBy("offset").collect()
    a, b, c, d, e = rows
    assert (a.id, a.time_stamp, a.store_id, a.show_recommendation, a.email) == ("a", 5, None, True, "x")
    assert a.option == [{"option_id": "1", "n": "2", "z": None, "o": '{"k":true}'}]
    assert (b.time_stamp, b.email, b.show_recommendation, b.option) == (None, None, False, None)
    assert c.option == []
    assert d.id is None and d.option is None
    assert e.id == "e" and e.option is None


def test_text_after_a_value_is_not_json(spark):
    # made-up values: one complete JSON text, then texts with something after it
    good = [b'{"a":1}', b' [1] ', b'"x"', b'{"note":"' + b"} {" + b"x" * 50_000 + b'"}']
    bad = [b'{"a":1}}', b'{"a":1} x}', b"1 2", b"1,2", b"[1],[2]", b'{"a":1}{"b":2}', b"1]", b""]
    rows = (_messages(spark, good + bad).orderBy("offset")
            .select(parse_value(F.col("value")).isNotNull().alias("ok")).collect())
    assert [r.ok for r in rows] == [True] * len(good) + [False] * len(bad)


def test_times_out_of_range_are_null(spark):
    from lakeshore.functions.eventtime import event_instant, local_day, local_hour

    rows = spark.createDataFrame([(5,), (10**17,), (-10**17,), (9_223_372_036_854,)], "t bigint").select(
        event_instant(F.col("t")).isNotNull().alias("a"), local_day(F.col("t")).alias("b"),
        local_hour(F.col("t"), "Asia/Bangkok").alias("c")).collect()
    assert rows[0].a and rows[0].c == 7
    assert all((r.a, r.b, r.c) == (False, None, None) for r in rows[1:])
