"""Reports read from delimited and JSON-lines files give the same rows as from Parquet."""

from pyspark.sql import functions as F

from lakeshore.plans import flights, sales, survey
from lakeshore.sources.files import (
     from_rows, read_csv, read_json, read_table,
)


def test_invoice_totals_from_csv_with_inferred_types(spark, odd, work):
    lines = read_table(spark, odd, "invoice_lines")
    lines.write.option("header", "true").option("escape", '"').csv(f"{work}/invoices")
    from_csv = read_csv(spark, f"{work}/invoices", escape='"', multiLine="true")
    assert dict(from_csv.dtypes)["Quantity"] == "int" and dict(from_csv.dtypes)["UnitPrice"] == "double"
    assert sales.invoice_totals_of(from_csv).collect() == sales.invoice_totals_of(lines).collect()
    assert sorted(sales.by_country_year(from_csv).collect()) == sorted(sales.by_country_year(lines).collect())


def test_survey_counts_from_csv_with_declared_types(spark, odd, work):
    df = read_table(spark, odd, "survey_responses")
    df.write.option("header", "true").option("escape", '"').csv(f"{work}/survey")
    schema = ", ".join(f"{n} {t}" for n, t in df.dtypes)
    from_csv = read_csv(spark, f"{work}/survey", schema=schema, escape='"', multiLine="true")
    assert survey.count_by_country(from_csv).collect() == survey.count_by_country(df).collect()
    assert survey.count_by_country_sql(from_csv).collect() == survey.count_by_country(df).collect()


def test_flight_halves_from_json_lines(spark, sf001, work):
    read_table(spark, sf001, flights.DEPARTURES).write.json(f"{work}/d1")
    read_table(spark, sf001, flights.ARRIVALS).write.json(f"{work}/d2")
    d1 = read_json(spark, f"{work}/d1", schema=read_table(spark, sf001, flights.DEPARTURES).schema)
    d2 = read_json(spark, f"{work}/d2")
    joined = d1.join(d2, "id").select(*flights.FLIGHT_COLUMNS)
    assert joined.count() == flights.flights(spark, sf001).count()
    got = flights.cancellations_by(joined.withColumn("FL_YEAR", F.year("FL_DATE")), ["DEST", "FL_YEAR"])
    exp = flights.cancellations_by_dest_year(spark, sf001)
    assert got.collect() == exp.collect()


def test_literal_rows(spark):
    people = from_rows(spark, [("Ann", 31), ("Bo", None)], "Name string, Age bigint")
    assert people.where("Age < 40").count() == 1
