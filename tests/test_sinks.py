"""Writers and loads: round trips, NOT NULL rejection, atomic report swaps, JDBC."""

import datetime as dt

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from lakeshore.plans.flights import  flights
from lakeshore.sinks.tables import (
    LoadRejected, load_append, load_replace, read_report, refresh_report, store_report,
)
from lakeshore.sources.files import  read_staged

TWO = StructType([StructField("id", LongType(), False), StructField("s", StringType(), False)])


def test_staged_read_fails_fast_on_malformed_rows(spark, work):
    path = f"{work}/bad"
    spark.createDataFrame([("x", "y")], "a string, b string").write.csv(path)
    with pytest.raises(Exception):
        read_staged(spark, path, "id bigint, s string").collect()


def test_load_append_rejects_nulls(spark, work):
    good = spark.createDataFrame([(1, "")], "id bigint, s string")
    bad = spark.createDataFrame([(2, None)], "id bigint, s string")
    load_append(good, f"{work}/t", TWO)
    with pytest.raises(LoadRejected):
        load_append(bad, f"{work}/t", TWO)
    load_append(good, f"{work}/t", TWO)
    assert sorted(spark.read.parquet(f"{work}/t").collect()) == sorted(good.collect() * 2)


def test_load_replace_keeps_target_on_rejection(spark, work):
    load_replace(spark.createDataFrame([(1, "a")], "id bigint, s string"), f"{work}/t", TWO)
    with pytest.raises(LoadRejected):
        load_replace(spark.createDataFrame([(2, None)], "id bigint, s string"), f"{work}/t", TWO)
    with pytest.raises(LoadRejected):
        load_replace(spark.createDataFrame([("x", "b")], "id string, s string"), f"{work}/t", TWO)
    assert [tuple(r) for r in spark.read.parquet(f"{work}/t").collect()] == [(1, "a")]


def test_refresh_report_swaps_and_keeps_definition(spark, work):
    first = spark.createDataFrame([("male", 2)], "gender string, num_users bigint")
    refresh_report(first, "report_t", work)
    reader = spark.table("report_t")
    second = spark.createDataFrame([("female", 3), (None, 1)], "gender string, num_users bigint")
    refresh_report(second, "report_t", work)
    assert sorted(spark.table("report_t").collect(), key=str) == sorted(second.collect(), key=str)
    assert reader.collect() == first.collect()
    with pytest.raises(LoadRejected):
        refresh_report(spark.createDataFrame([("x",)], "gender string"), "report_t", work)


def test_refresh_report_as_catalog_view(spark, work):
    first = spark.createDataFrame([("male", 2)], "gender string, num_users bigint")
    refresh_report(first, "report_catalog_t", work, temporary=False)
    second = spark.createDataFrame([("female", 1)], "gender string, num_users bigint")
    refresh_report(second, "report_catalog_t", work, temporary=False)
    assert spark.table("report_catalog_t").collect() == second.collect()


def test_damaged_table_stops_a_load(spark, work):
    import os

    schema = StructType([StructField("id", LongType())])
    path = f"{work}/t"
    load_append(spark.range(5), path, schema)
    parts = [f"{path}/{n}" for n in os.listdir(path) if n.startswith("part-")]
    for part in parts:
        with open(part, "r+b") as file:
            file.truncate(20)
    before = sorted(os.listdir(path))
    with pytest.raises(Exception):
        load_append(spark.range(5), path, schema)
    assert sorted(os.listdir(path)) == before


def test_stored_report_is_seen_by_other_sessions(spark, work):
    path = f"{work}/report"
    assert read_report(spark, path) is None
    first = store_report(spark.createDataFrame([("a", 1)], "k string, n long"), path)
    store_report(spark.createDataFrame([("b", 2)], "k string, n long"), path)
    assert [tuple(r) for r in first.collect()] == [("a", 1)]
    assert [tuple(r) for r in read_report(spark.newSession(), path).collect()] == [("b", 2)]
    with pytest.raises(LoadRejected):
        store_report(spark.createDataFrame([("b",)], "k string"), path)
    assert read_report(spark, path).count() == 1
