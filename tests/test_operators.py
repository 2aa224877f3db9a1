"""Operators on small rows built here."""

import pytest
from pyspark.sql import functions as F

from lakeshore.operators.dedupe import first_per_key, last_per_key
from lakeshore.operators.layout import partition_profile, rebalance
from lakeshore.operators.routing import route, split_routes
from lakeshore.operators.topk import top_k_per_group
from lakeshore.plans.sales import weekly_windows
from lakeshore.plans.users import pages_to_read

GOLDEN = [
    # Country, WeekNumber, InvoiceValue, RowNum, rank, AccumulateValue, PercentGrowth
    ("Australia", 48, 358.25, 1, 2, 358.25, 0.00),
    ("Australia", 49, 258.90, 2, 3, 617.15, -27.73),
    ("Australia", 50, 387.95, 3, 1, 1005.10, 49.85),
    ("Austria", 50, 257.04, 1, 1, 257.04, 0.00),
    ("Bahrain", 51, 205.74, 1, 1, 205.74, 0.00),
    ("Belgium", 48, 346.10, 1, 3, 346.10, 0.00),
    ("Belgium", 50, 625.16, 2, 2, 971.26, 80.63),
    ("Belgium", 51, 838.65, 3, 1, 1809.91, 34.15),
]


def test_window_golden(spark):
    summary = spark.createDataFrame([(c, w, 1, 1, v) for c, w, v, *_ in GOLDEN],
                                    "Country string, WeekNumber int, NumInvoices bigint, "
                                    "TotalQuantity bigint, InvoiceValue double")
    got = [(r.Country, r.WeekNumber, r.InvoiceValue, r.RowNum, r.rank, r.AccumulateValue, r.PercentGrowth)
           for r in weekly_windows(summary).collect()]
    assert got == GOLDEN


def test_window_ties_and_zero(spark):
    summary = spark.createDataFrame([("X", 1, 1, 1, 0.0), ("X", 2, 1, 1, 5.0), ("X", 3, 1, 1, 5.0)],
                                    "Country string, WeekNumber int, NumInvoices bigint, "
                                    "TotalQuantity bigint, InvoiceValue double")
    rows = weekly_windows(summary).collect()
    assert [r.rank for r in rows] == [3, 1, 1]
    assert [r.PercentGrowth for r in rows] == [0.0, None, 0.0]


def test_route_loses_nothing(spark):
    df = spark.createDataFrame([(30,), (31,), (39,), (40,), (None,)], "age int")
    routed = route(df, F.col("age") <= 30).collect()
    assert [r.route for r in routed] == ["kept", "skipped", "skipped", "skipped", "skipped"]
    kept, skipped = split_routes(df, F.col("age") <= 30)
    assert kept.count() + skipped.count() == df.count()


def test_first_and_last_per_key_with_hot_key(spark):
    rows = [("hot", i, f"v{i}") for i in range(2000)] + [("cold", 5, "c5"), ("cold", 1, "c1")]
    df = spark.createDataFrame(rows, "k string, o int, v string").repartition(4)
    first = {r.k: r.v for r in first_per_key(df, ["k"], ["o"]).collect()}
    last = {r.k: r.v for r in last_per_key(df, ["k"], ["o"]).collect()}
    assert first == {"hot": "v0", "cold": "c1"} and last == {"hot": "v1999", "cold": "c5"}


def test_top_k_per_group(spark):
    df = spark.createDataFrame([("d", "p2", 5), ("d", "p1", 5), ("d", "p3", 1), ("e", "p9", 2)],
                               "day string, product_id string, views bigint")
    got = [(r.day, r["rank"], r.product_id) for r in top_k_per_group(
        df, ["day"], [F.col("views").desc(), F.col("product_id")], 2).orderBy("day", "rank").collect()]
    assert got == [("d", 1, "p1"), ("d", 2, "p2"), ("e", 1, "p9")]


def test_partition_profile_laws(spark):
    df = spark.range(0, 1234)
    profile = partition_profile(rebalance(df, 5)).collect()
    assert len(profile) <= 5
    assert sum(r.num_rows for r in profile) == 1234
    assert all(0 <= r.partition_id < 5 and r.num_rows > 0 for r in profile)


@pytest.mark.parametrize("total,pages", [(0, 0), (50, 1), (51, 2)])
def test_pages_to_read(spark, total, pages):
    df = spark.createDataFrame([(1, total)], "page_no int, total bigint")
    assert pages_to_read(df) == pages
