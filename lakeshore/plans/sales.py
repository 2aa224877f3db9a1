"""Invoice reports: totals, per-country and per-year measures, top customers, and the
weekly summary with its window report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.operators.aggregates import invoice_measures, line_value, money
from lakeshore.operators.topk import top_k
from lakeshore.operators.windows import number_rows, percent_growth, rank_by_value, running_total
from lakeshore.session import work_dir
from lakeshore.sinks.versions import VersionedTable
from lakeshore.sources.files import read_table

INVOICES = "invoice_lines"
MEASURES = ("NumInvoices", "TotalQuantity", "InvoiceValue")


def invoices(spark: SparkSession, base: str) -> DataFrame:
    """The invoice lines table."""
    return read_table(spark, base, INVOICES)


def _wall_clock(day: dt.date):
    """Midnight of ``day`` as a TIMESTAMP_NTZ literal (text cast, so no time zone applies)."""
    return F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")


def year_range(col: str, year: int):
    """Calendar-year filter as a range, so Parquet min/max statistics can skip row groups."""
    return ((F.col(col) >= _wall_clock(dt.date(year, 1, 1)))
            & (F.col(col) < _wall_clock(dt.date(year + 1, 1, 1))))


def iso_year_range(col: str, year: int):
    """Range of an ISO week-year: Monday of week 1 up to Monday of the next year's week 1."""
    start = dt.date.fromisocalendar(year, 1, 1)
    end = dt.date.fromisocalendar(year + 1, 1, 1)
    return (F.col(col) >= _wall_clock(start)) & (F.col(col) < _wall_clock(end))


# -- DataFrame-level operators -------------------------------------------------------------

# Prices are summed exactly for the mean price; only the final sum and division are DOUBLE.
PRICE_SUM = "decimal(30,10)"


def invoice_totals_of(lines: DataFrame) -> DataFrame:
    """One row: num_records, total_quantity, avg_price, num_invoices, invoice_value."""
    per_invoice = (lines.groupBy("InvoiceNo")
                   .agg(F.count(F.lit(1)).alias("n"), F.sum("Quantity").alias("q"),
                        F.sum(F.col("UnitPrice").cast(PRICE_SUM)).alias("ps"),
                        F.count("UnitPrice").alias("pn"),
                        F.sum(line_value(F.col("Quantity"), F.col("UnitPrice"))).alias("v")))
    return per_invoice.agg(
        F.sum("n").cast("bigint").alias("num_records"),
        F.sum("q").cast("bigint").alias("total_quantity"),
        F.try_divide(F.sum("ps").cast("double"), F.sum("pn").cast("double")).alias("avg_price"),
        F.count("InvoiceNo").alias("num_invoices"),
        money(F.sum("v")).alias("invoice_value"),
    )


def by_country(lines: DataFrame) -> DataFrame:
    """Invoice measures per Country, highest value first."""
    return (invoice_measures(lines, ["Country"], names=MEASURES)
            .orderBy(F.col("InvoiceValue").desc(), F.col("Country").asc()))


def by_country_year(lines: DataFrame) -> DataFrame:
    """Invoice measures per Country and calendar year of InvoiceDate."""
    with_year = lines.withColumn("Year", F.year("InvoiceDate"))
    return invoice_measures(with_year, ["Country", "Year"], names=MEASURES).orderBy("Country", "Year")


def top_customers(lines: DataFrame, year: int = 2010, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest invoice value in ``year`` (NULL customers left
    out)."""
    per_customer = (lines.where(year_range("InvoiceDate", year) & F.col("CustomerID").isNotNull())
                    .groupBy("CustomerID")
                    .agg(money(F.sum(line_value(F.col("Quantity"), F.col("UnitPrice"))))
                         .alias("InvoiceValue")))
    return top_k(per_customer, [F.col("InvoiceValue").desc_nulls_last(), F.col("CustomerID").asc()], k)


def weekly_summary(lines: DataFrame, year: int = 2010) -> DataFrame:
    """Per Country and ISO week of the ISO week-year ``year``: the three measures."""
    weeks = (lines.where(iso_year_range("InvoiceDate", year))
             .withColumn("WeekNumber", F.weekofyear("InvoiceDate")))
    return invoice_measures(weeks, ["Country", "WeekNumber"], names=MEASURES)


def weekly_windows(summary: DataFrame) -> DataFrame:
    """RowNum, rank, AccumulateValue and PercentGrowth per Country in week order."""
    out = number_rows(summary, "Country", "WeekNumber")
    out = rank_by_value(out, "Country", "InvoiceValue")
    out = running_total(out, "Country", "WeekNumber", "InvoiceValue")
    out = percent_growth(out, "Country", "WeekNumber", "InvoiceValue")
    return out.orderBy("Country", "WeekNumber")


# -- jobs --------------------------------------------------------------------------------

def invoice_totals(spark: SparkSession, base: str) -> DataFrame:
    """One-row summary of every invoice line."""
    return invoice_totals_of(invoices(spark, base))


def invoices_by_country(spark: SparkSession, base: str) -> DataFrame:
    """Distinct invoices, total quantity and invoice value per country, highest value first."""
    return by_country(invoices(spark, base))


def invoices_by_country_year(spark: SparkSession, base: str) -> DataFrame:
    """Distinct invoices, total quantity and invoice value per country and year."""
    return by_country_year(invoices(spark, base))


def top_customers_year(spark: SparkSession, base: str, year: int = 2010, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest invoice value in one calendar year."""
    return top_customers(invoices(spark, base), year, k)


def invoice_distinct_approx(spark: SparkSession, base: str, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct invoices per country (mergeable HLL sketch, about 0.8% standard
    error at ``lg_config_k`` 14, exact while a country has few invoices) with exact
    quantity and value; one aggregation, no distinct shuffle."""
    lines = invoices(spark, base)
    return (lines.groupBy("Country").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("InvoiceNo", lg_config_k)).alias("NumInvoicesApprox"),
        F.sum("Quantity").cast("bigint").alias("TotalQuantity"),
        money(F.sum(line_value(F.col("Quantity"), F.col("UnitPrice")))).alias("InvoiceValue"))
        .orderBy("Country"))


def write_weekly_summary(summary: DataFrame, path: str) -> None:
    """Store the weekly summary as a Parquet table at ``path``."""
    summary.write.mode("overwrite").parquet(path)


def weekly_invoice_summary(spark: SparkSession, base: str, year: int = 2010,
                           out: str | None = None) -> DataFrame:
    """Build the weekly summary, store it as a Parquet table and return the stored rows."""
    path = out or work_dir(spark, "weekly_summary") + "/weekly_summary"
    write_weekly_summary(weekly_summary(invoices(spark, base), year), path)
    return spark.read.parquet(path)


def weekly_invoice_windows(spark: SparkSession, base: str, year: int = 2010,
                           out: str | None = None) -> DataFrame:
    """The window report over the stored weekly summary."""
    return weekly_windows(weekly_invoice_summary(spark, base, year, out))


def retention_cohorts(lines: DataFrame) -> DataFrame:
    """Per month of first purchase and months since, the customers who bought again.

    A customer's purchases shrink to the set of their months in one aggregation; everything
    after it is small.
    """
    bought = lines.where((F.col("Quantity") > 0) & F.col("CustomerID").isNotNull())
    months = (bought.groupBy("CustomerID")
              .agg(F.collect_set(F.trunc("InvoiceDate", "month")).alias("months"))
              .select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month")))
    since = ((F.year("month") - F.year("cohort_month")) * 12
             + F.month("month") - F.month("cohort_month")).cast("int")
    counted = (months.groupBy("cohort_month", since.alias("months_since"))
               .agg(F.count(F.lit(1)).alias("customers")))
    size = F.max("customers").over(Window.partitionBy("cohort_month"))
    return (counted.withColumn("cohort_size", size)
            .withColumn("retention", F.col("customers") / F.col("cohort_size")))


def customer_retention_cohorts(spark: SparkSession, base: str) -> DataFrame:
    """Monthly retention of customers by the month of their first purchase."""
    return retention_cohorts(invoices(spark, base))


# -- stored summary ------------------------------------------------------------------------

# One row per load, country, month and invoice: enough for every total over them.
INVOICE_SUMMARY = "Country string, Year int, Month int, InvoiceNo string, quantity bigint, value decimal(38,4)"


def add_invoice_lines(lines: DataFrame, table: VersionedTable) -> None:
    """Add lines to the stored summary, which is not read for it. Loads may run at once."""
    per_invoice = (lines.groupBy("Country", F.year("InvoiceDate").alias("Year"),
                                 F.month("InvoiceDate").alias("Month"), "InvoiceNo")
                   .agg(F.sum("Quantity").cast("bigint").alias("quantity"),
                        F.sum(line_value(F.col("Quantity"), F.col("UnitPrice"))).cast("decimal(38,4)").alias("value")))
    table.commit(table.write(per_invoice, "invoices", F.col("Year")))


def rollup_of(summary: DataFrame) -> DataFrame:
    """Invoice measures per month, year and all time, for each country and all of them (NULL).

    An invoice in several months or countries counts once in each and in every total.
    """
    none, lines = F.lit(None), summary
    places = F.explode(F.array(F.struct(F.lit(False).alias("all"), "Country"),
                               F.struct(F.lit(True).alias("all"), none.cast("string").alias("Country"))))
    periods = F.explode(F.array(F.struct("Year", "Month"), F.struct("Year", none.cast("int").alias("Month")),
                                F.struct(none.cast("int").alias("Year"), none.cast("int").alias("Month"))))
    keys = ["place", "period"]
    per_invoice = (lines.select("*", places.alias("place")).select("*", periods.alias("period"))
                   .groupBy(*keys, "InvoiceNo").agg(F.sum("quantity").alias("q"), F.sum("value").alias("v")))
    return per_invoice.groupBy(*keys).agg(
        F.count("InvoiceNo").alias(MEASURES[0]), F.sum("q").cast("bigint").alias(MEASURES[1]),
        money(F.sum("v")).alias(MEASURES[2])).select("place.Country", "period.Year", "period.Month", *MEASURES)


def invoice_rollup(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Add all invoice lines to a stored summary and answer every month, year and total from it."""
    table = VersionedTable(spark, path or work_dir(spark, "invoice_summary"))
    add_invoice_lines(invoices(spark, base), table)
    return rollup_of(table.read(table.parts(), INVOICE_SUMMARY))


# -- reference SQL (DuckDB, tables registered as views under their names) -----------------

_VALUE_DUCKDB = "round(sum(Quantity::DECIMAL(18,0) * UnitPrice::DECIMAL(18,4)), 2)::DOUBLE"

INVOICE_TOTALS_DUCKDB = f"""
SELECT count(*) AS num_records, sum(Quantity)::BIGINT AS total_quantity,
       avg(UnitPrice) AS avg_price, count(DISTINCT InvoiceNo) AS num_invoices,
       {_VALUE_DUCKDB} AS invoice_value
FROM invoice_lines
"""

INVOICES_BY_COUNTRY_DUCKDB = f"""
SELECT Country, count(DISTINCT InvoiceNo) AS NumInvoices, sum(Quantity)::BIGINT AS TotalQuantity,
       {_VALUE_DUCKDB} AS InvoiceValue
FROM invoice_lines GROUP BY Country
"""

INVOICES_BY_COUNTRY_YEAR_DUCKDB = f"""
SELECT Country, year(InvoiceDate)::INTEGER AS Year, count(DISTINCT InvoiceNo) AS NumInvoices,
       sum(Quantity)::BIGINT AS TotalQuantity, {_VALUE_DUCKDB} AS InvoiceValue
FROM invoice_lines GROUP BY Country, year(InvoiceDate)
"""

TOP_CUSTOMERS_YEAR_DUCKDB = f"""
SELECT CustomerID, {_VALUE_DUCKDB} AS InvoiceValue
FROM invoice_lines
WHERE year(InvoiceDate) = 2010 AND CustomerID IS NOT NULL
GROUP BY CustomerID
ORDER BY InvoiceValue DESC NULLS LAST, CustomerID
LIMIT 10
"""

WEEKLY_INVOICE_SUMMARY_DUCKDB = f"""
SELECT Country, week(InvoiceDate)::INTEGER AS WeekNumber, count(DISTINCT InvoiceNo) AS NumInvoices,
       sum(Quantity)::BIGINT AS TotalQuantity, {_VALUE_DUCKDB} AS InvoiceValue
FROM invoice_lines WHERE isoyear(InvoiceDate) = 2010
GROUP BY Country, week(InvoiceDate)
"""

WEEKLY_INVOICE_WINDOWS_DUCKDB = f"""
WITH s AS ({WEEKLY_INVOICE_SUMMARY_DUCKDB}),
w AS (
  SELECT *,
         row_number() OVER (PARTITION BY Country ORDER BY WeekNumber)::INTEGER AS RowNum,
         rank() OVER (PARTITION BY Country ORDER BY InvoiceValue DESC)::INTEGER AS rank,
         round(sum(InvoiceValue::DECIMAL(38,2)) OVER (PARTITION BY Country ORDER BY WeekNumber
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2)::DOUBLE AS AccumulateValue,
         lag(InvoiceValue) OVER (PARTITION BY Country ORDER BY WeekNumber) AS prev
  FROM s)
SELECT Country, WeekNumber, NumInvoices, TotalQuantity, InvoiceValue, RowNum, rank, AccumulateValue,
       CASE WHEN RowNum = 1 THEN 0.0
            WHEN prev <> 0 THEN round(100 * (InvoiceValue::DECIMAL(38,2) - prev::DECIMAL(38,2))
                                      / prev::DECIMAL(38,2), 2)::DOUBLE END AS PercentGrowth
FROM w
"""

CUSTOMER_RETENTION_COHORTS_DUCKDB = """
WITH m AS (SELECT DISTINCT CustomerID, date_trunc('month', InvoiceDate)::DATE AS month
           FROM invoice_lines WHERE Quantity > 0 AND CustomerID IS NOT NULL),
c AS (SELECT *, min(month) OVER (PARTITION BY CustomerID) AS cohort_month FROM m),
s AS (SELECT cohort_month, count(DISTINCT CustomerID) AS cohort_size FROM c GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_since,
       count(*) AS customers, any_value(cohort_size) AS cohort_size,
       count(*) / any_value(cohort_size) AS retention
FROM c JOIN s USING (cohort_month) GROUP BY cohort_month, months_since
"""

INVOICE_ROLLUP_DUCKDB = f"""
SELECT Country, Year::INTEGER AS Year, Month::INTEGER AS Month, count(DISTINCT InvoiceNo) AS NumInvoices,
       sum(Quantity)::BIGINT AS TotalQuantity, {_VALUE_DUCKDB} AS InvoiceValue
FROM (SELECT *, year(InvoiceDate) AS Year, month(InvoiceDate) AS Month FROM invoice_lines)
GROUP BY GROUPING SETS ((Country, Year, Month), (Country, Year), (Country), (Year, Month), (Year), ())
"""
