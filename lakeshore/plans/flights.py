"""Flight reports over the two halves of the flight table: whole-row join, cancellations
by destination/year and by carrier/origin, and format conversion to Avro and
carrier/origin-partitioned JSON."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
)

from lakeshore.operators.joins import join_on_key
from lakeshore.operators.layout import partition_profile, rebalance
from lakeshore.session import work_dir
from lakeshore.sinks.clustered import read_clustered, write_clustered
from lakeshore.sinks.files import write_avro, write_partitioned
from lakeshore.sources.files import read_avro, read_partitioned, read_table

DEPARTURES = "flight_departures"
ARRIVALS = "flight_arrivals"

FLIGHT_SCHEMA = StructType([
    StructField("id", LongType()),
    StructField("FL_DATE", DateType()),
    StructField("OP_CARRIER", StringType()),
    StructField("OP_CARRIER_FL_NUM", IntegerType()),
    StructField("ORIGIN", StringType()),
    StructField("ORIGIN_CITY_NAME", StringType()),
    StructField("CRS_DEP_TIME", IntegerType()),
    StructField("DEP_TIME", IntegerType()),
    StructField("DEST", StringType()),
    StructField("DEST_CITY_NAME", StringType()),
    StructField("CRS_ARR_TIME", IntegerType()),
    StructField("ARR_TIME", IntegerType()),
    StructField("CANCELLED", IntegerType()),
    StructField("DISTANCE", DoubleType()),
])
FLIGHT_COLUMNS = [f.name for f in FLIGHT_SCHEMA.fields]
PARTITION_COLUMNS = ("OP_CARRIER", "ORIGIN")
CANCELLED_COLUMNS = ("FL_DATE", "OP_CARRIER", "OP_CARRIER_FL_NUM", "ORIGIN", "ORIGIN_CITY_NAME",
                     "DEST", "DEST_CITY_NAME")


def flights(spark: SparkSession, base: str) -> DataFrame:
    """Whole flight rows: the inner join of both halves on id."""
    return join_on_key(read_table(spark, base, DEPARTURES), read_table(spark, base, ARRIVALS),
                       "id").select(*FLIGHT_COLUMNS)


def _year(col: str, year: int):
    return ((F.col(col) >= F.lit(dt.date(year, 1, 1))) & (F.col(col) < F.lit(dt.date(year + 1, 1, 1))))


def cancelled_to(df: DataFrame, city: str = "Atlanta, GA", year: int = 2000,
                 columns=CANCELLED_COLUMNS) -> DataFrame:
    """Cancelled flights to ``city`` (exact text) in ``year``, newest first."""
    return (df.where((F.col("CANCELLED") == 1) & (F.col("DEST_CITY_NAME") == F.lit(city))
                     & _year("FL_DATE", year))
            .select(*columns).orderBy(F.col("FL_DATE").desc()))


def cancellations_by(df: DataFrame, keys) -> DataFrame:
    """Cancelled flights (CANCELLED = 1) counted per ``keys``; no zero rows."""
    return (df.where(F.col("CANCELLED") == 1).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("NUM_CANCELLED_FLIGHT")).orderBy(*keys))


def clock_minutes(time: Column) -> Column:
    """Minutes since midnight of a clock time hhmm; 2400 is midnight, and no clock time is NULL."""
    minutes = F.floor(time / 100) * 60 + time % 100
    return F.when(time.between(0, 2400) & (time % 100 < 60), minutes % 1440)


def delay(actual: str, scheduled: str) -> Column:
    """Minutes from the scheduled to the actual clock time, the shorter way round midnight."""
    apart = clock_minutes(F.col(actual)) - clock_minutes(F.col(scheduled))
    return F.pmod(apart + 720, F.lit(1440)) - 720


def punctuality(df: DataFrame, late: int = 15) -> DataFrame:
    """Flights, cancellations, late departures and arrivals (``late`` minutes or more) and the
    median arrival delay per carrier and month. Cancelled flights have no delays.

    There are 1,440 different delays at most, so the exact median needs one small histogram per
    group, combined before the shuffle.
    """
    flown = ~F.col("CANCELLED").eqNullSafe(1)
    arrival, departure = delay("ARR_TIME", "CRS_ARR_TIME"), delay("DEP_TIME", "CRS_DEP_TIME")
    return (df.select("OP_CARRIER", F.trunc("FL_DATE", "month").alias("month"), flown.alias("flown"),
                      F.when(flown, departure).alias("departure"), F.when(flown, arrival).alias("arrival"))
            .groupBy("OP_CARRIER", "month")
            .agg(F.count(F.lit(1)).alias("flights"), F.count_if(~F.col("flown")).alias("cancelled"),
                 F.count_if(F.col("departure") >= late).alias("late_departures"),
                 F.count_if(F.col("arrival") >= late).alias("late_arrivals"),
                 F.percentile("arrival", F.lit(0.5)).alias("median_arrival_delay")))


# -- jobs --------------------------------------------------------------------------------

def flight_halves_join(spark: SparkSession, base: str) -> DataFrame:
    """Whole flight rows: departures joined with arrivals on id."""
    return flights(spark, base)


def joined_cancelled_to_city(spark: SparkSession, base: str, city: str = "Atlanta, GA",
                             year: int = 2000) -> DataFrame:
    """Cancelled flights to ``city`` in ``year`` from the joined halves, newest first, with id."""
    return cancelled_to(flights(spark, base), city, year, ("id",) + CANCELLED_COLUMNS)


def cancellations_by_dest_year(spark: SparkSession, base: str) -> DataFrame:
    """Cancelled flights per destination and year of FL_DATE."""
    df = flights(spark, base).withColumn("FL_YEAR", F.year("FL_DATE"))
    return cancellations_by(df, ["DEST", "FL_YEAR"])


def convert_flights(df: DataFrame, avro_path: str, json_path: str, partitions: int = 5,
                    max_records: int = 10000) -> DataFrame:
    """Write flights as Avro, rewrite the Avro copy as carrier/origin-partitioned JSON, and
    return rows per partition of the copy spread over ``partitions``.

    The join runs once; the JSON copy and the profile read the stored Avro rows.
    """
    write_avro(df, avro_path)
    stored = read_avro(df.sparkSession, avro_path)
    write_partitioned(stored, json_path, PARTITION_COLUMNS, "json", max_records)
    return partition_profile(rebalance(stored, partitions))


def flight_format_conversion(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Spread the flights over five partitions, write Avro and partitioned JSON copies under
    ``out``, and return rows per partition."""
    out = out or work_dir(spark, "flight_format_conversion")
    return convert_flights(flights(spark, base), f"{out}/avro", f"{out}/json")


def cancellations_by_carrier_origin(spark: SparkSession, base: str,
                                    out: str | None = None) -> DataFrame:
    """Cancelled flights per carrier and origin, read back from the Avro copy."""
    path = (out or work_dir(spark, "flights_avro")) + "/avro"
    write_avro(flights(spark, base), path)
    return cancellations_by(read_avro(spark, path), list(PARTITION_COLUMNS))


def cancelled_to_city_partitioned(spark: SparkSession, base: str, city: str = "Atlanta, GA",
                                  year: int = 2000, out: str | None = None) -> DataFrame:
    """Cancelled flights to a city, read back from the carrier/origin-partitioned JSON copy."""
    path = (out or work_dir(spark, "flights_json")) + "/json"
    write_partitioned(flights(spark, base), path, PARTITION_COLUMNS, "json", 10000)
    return cancelled_to(read_partitioned(spark, path, "json", FLIGHT_SCHEMA), city, year)


def cancelled_to_city_clustered(spark: SparkSession, base: str, city: str = "Atlanta, GA", year: int = 2000,
                                files: int = 64, out: str | None = None) -> DataFrame:
    """Cancelled flights to a city, from a copy clustered by city and date of which only the
    files that can hold them are read."""
    out = out or work_dir(spark, "flights_clustered")
    flights(spark, base).write.parquet(f"{out}/joined")
    write_clustered(spark.read.parquet(f"{out}/joined"), f"{out}/clustered", ["DEST_CITY_NAME", "FL_DATE"], files)
    days = (dt.date(year, 1, 1), dt.date(year, 12, 31))
    found = read_clustered(spark, f"{out}/clustered", {"DEST_CITY_NAME": (city, city), "FL_DATE": days})
    return cancelled_to(found, city, year)


def flight_punctuality(spark: SparkSession, base: str, late: int = 15) -> DataFrame:
    """Monthly punctuality of each carrier, from the joined halves."""
    return punctuality(flights(spark, base), late)


# -- reference SQL (DuckDB, tables registered as views under their names) -----------------

_FLIGHTS_DUCKDB = """
SELECT d.id, d.FL_DATE, d.OP_CARRIER, d.OP_CARRIER_FL_NUM, d.ORIGIN, d.ORIGIN_CITY_NAME,
       d.CRS_DEP_TIME, d.DEP_TIME, a.DEST, a.DEST_CITY_NAME, a.CRS_ARR_TIME, a.ARR_TIME,
       a.CANCELLED, a.DISTANCE
FROM flight_departures d JOIN flight_arrivals a ON d.id = a.id
"""

FLIGHT_HALVES_JOIN_DUCKDB = _FLIGHTS_DUCKDB

JOINED_CANCELLED_TO_CITY_DUCKDB = f"""
SELECT id, FL_DATE, OP_CARRIER, OP_CARRIER_FL_NUM, ORIGIN, ORIGIN_CITY_NAME, DEST, DEST_CITY_NAME
FROM ({_FLIGHTS_DUCKDB})
WHERE CANCELLED = 1 AND DEST_CITY_NAME = 'Atlanta, GA' AND year(FL_DATE) = 2000
ORDER BY FL_DATE DESC
"""

CANCELLED_TO_CITY_PARTITIONED_DUCKDB = f"""
SELECT FL_DATE, OP_CARRIER, OP_CARRIER_FL_NUM, ORIGIN, ORIGIN_CITY_NAME, DEST, DEST_CITY_NAME
FROM ({_FLIGHTS_DUCKDB})
WHERE CANCELLED = 1 AND DEST_CITY_NAME = 'Atlanta, GA' AND year(FL_DATE) = 2000
ORDER BY FL_DATE DESC
"""

CANCELLATIONS_BY_DEST_YEAR_DUCKDB = f"""
SELECT DEST, year(FL_DATE)::INTEGER AS FL_YEAR, count(*) AS NUM_CANCELLED_FLIGHT
FROM ({_FLIGHTS_DUCKDB}) WHERE CANCELLED = 1 GROUP BY DEST, year(FL_DATE)
"""

CANCELLATIONS_BY_CARRIER_ORIGIN_DUCKDB = f"""
SELECT OP_CARRIER, ORIGIN, count(*) AS NUM_CANCELLED_FLIGHT
FROM ({_FLIGHTS_DUCKDB}) WHERE CANCELLED = 1 GROUP BY OP_CARRIER, ORIGIN
"""

FLIGHT_PUNCTUALITY_DUCKDB = f"""
WITH clocks AS (
  SELECT OP_CARRIER, date_trunc('month', FL_DATE)::DATE AS month, coalesce(CANCELLED = 1, false) AS off,
         list_transform([DEP_TIME, CRS_DEP_TIME, ARR_TIME, CRS_ARR_TIME], lambda t:
           CASE WHEN t = 2400 THEN 0 WHEN t >= 0 AND t < 2400 AND t % 100 < 60
                THEN t // 100 * 60 + t % 100 END) AS t
  FROM ({_FLIGHTS_DUCKDB})
), delays AS (
  SELECT OP_CARRIER, month, off,
         CASE WHEN NOT off THEN (t[1] - t[2] + 720 + 1440) % 1440 - 720 END AS departure,
         CASE WHEN NOT off THEN (t[3] - t[4] + 720 + 1440) % 1440 - 720 END AS arrival
  FROM clocks
)
SELECT OP_CARRIER, month, count(*) AS flights, count(*) FILTER (off) AS cancelled,
       count(*) FILTER (departure >= 15) AS late_departures,
       count(*) FILTER (arrival >= 15) AS late_arrivals,
       median(arrival)::DOUBLE AS median_arrival_delay
FROM delays GROUP BY OP_CARRIER, month
"""
