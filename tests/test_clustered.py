"""Tables clustered along a curve: whole rows, few files for a filter, hot values spread."""

import collections
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lakeshore.sinks.clustered import read_clustered, write_clustered


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    """Made-up flights: a third go to one city; some cities and dates are NULL; rows repeat."""
    path = str(tmp_path_factory.mktemp("clustered"))
    n = F.col("id")
    rows = spark.range(40_000).select(
        F.when(n % 3 == 0, "City of Atlanta").when(n % 101 == 0, None)
        .otherwise(F.concat(F.lit("City of "), F.char(65 + n % 26), F.char(97 + n % 23))).alias("city"),
        F.when(n % 97 != 0, F.date_add(F.lit(dt.date(1999, 1, 1)), (n * 7919 % 1800).cast("int"))).alias("day"),
        (n % 50).alias("delay"), F.create_map(F.lit("k"), n % 2).alias("notes"))
    rows.write.parquet(f"{path}/rows")
    write_clustered(spark.read.parquet(f"{path}/rows"), f"{path}/table", ["city", "day"], 64)
    return path


def test_every_row_is_stored_and_files_are_even(spark, table):
    ranges = spark.read.parquet(f"{table}/table/ranges")
    sizes = [r.rows for r in ranges.collect()]
    assert sum(sizes) == 40_000 and len(sizes) > 50 and max(sizes) < 4 * 40_000 / 64
    columns = ["city", "day", "delay"]
    before, after = (collections.Counter(spark.read.parquet(f"{table}/{p}").select(*columns).collect())
                     for p in ("rows", "table/data"))
    assert before == after


@pytest.mark.parametrize("city,share", [("City of Atlanta", 0.25), ("City of Ce", 0.1)])
def test_one_city_and_year_open_few_files(spark, table, city, share):
    year = (dt.date(2000, 1, 1), dt.date(2000, 12, 31))
    found = read_clustered(spark, f"{table}/table", {"city": (city, city), "day": year})
    expected = spark.read.parquet(f"{table}/rows").where((F.col("city") == city) & (F.year("day") == 2000))
    assert found.count() == expected.count() > 0
    assert len(found.inputFiles()) <= share * len(os.listdir(f"{table}/table/data"))


def test_no_match_and_empty_tables(spark, table, work):
    assert read_clustered(spark, f"{table}/table", {"city": ("Z", "Z")}).count() == 0
    write_clustered(spark.read.parquet(f"{table}/rows").limit(0), f"{work}/none", ["city", "day"], 4)
    assert read_clustered(spark, f"{work}/none", {"city": ("A", "Z")}).count() == 0
