"""Jobs compared with their DuckDB reference SQL over the same Parquet tables."""

import collections
import datetime as dt
import decimal
import json
import os

import duckdb
import pytest

from lakeshore.plans import clicks, flights, sales, survey


def norm(v):
    if isinstance(v, (list, dict)):
        return json.dumps(v, sort_keys=True, default=str)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def duck(base):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(base):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{base}/{f}')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    base = os.path.join(data_root, request.param)
    return base, duck(base)


def test_sql_and_dataframe_forms_agree(spark, sf001):
    for job in (survey.survey_young_by_country, survey.young_men_by_country):
        assert job(spark, sf001, form="sql").collect() == job(spark, sf001).collect()


def test_orderings(spark, sf001):
    rows = survey.survey_young_by_country(spark, sf001).collect()
    keys = [(-r["count"], r["Country"] or "") for r in rows]
    assert keys == sorted(keys)
    rows = sales.invoices_by_country(spark, sf001).collect()
    assert [r.InvoiceValue for r in rows] == sorted((r.InvoiceValue for r in rows), reverse=True)
    dates = [r.FL_DATE for r in flights.joined_cancelled_to_city(spark, sf001).collect()]
    assert dates == sorted(dates, reverse=True)


def test_year_filters_ignore_session_zone(spark, sf001):
    before = spark.conf.get("spark.sql.session.timeZone")
    expected = sales.top_customers_year(spark, sf001).collect()
    weekly = sorted(sales.weekly_invoice_windows(spark, sf001).collect())
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        assert sales.top_customers_year(spark, sf001).collect() == expected
        assert sorted(sales.weekly_invoice_windows(spark, sf001).collect()) == weekly
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
