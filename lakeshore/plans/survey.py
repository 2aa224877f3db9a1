"""Workplace-survey reports: young respondents and gender counts per country,
large-employer rows and gender normalization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.bands import employee_floor
from lakeshore.functions.gender import (
    EXTENDED, BASIC, gender_flags, normalize_gender, register_sql_functions,
)
from lakeshore.sources.files import read_table

SURVEY = "survey_responses"
OUT_COLUMNS = ("Age", "Gender", "Country", "state", "no_employees")

# SQL form of the under-age count, over a temporary view named by the caller.
YOUNG_BY_COUNTRY_SQL = """
SELECT Country, count(*) AS count
FROM {view}
WHERE Age < :age
GROUP BY Country
ORDER BY count DESC, Country ASC
"""

# SQL form of the young-men count.
YOUNG_MEN_BY_COUNTRY_SQL = """
SELECT Country, count(*) AS Count
FROM {view}
WHERE lower(Gender) IN ('male', 'man', 'm') AND Age < :age
GROUP BY Country
ORDER BY Count ASC, Country ASC
"""


def survey(spark: SparkSession, base: str) -> DataFrame:
    """The survey answers table."""
    return read_table(spark, base, SURVEY)


# -- DataFrame-level operators -------------------------------------------------------------

def younger_than(df: DataFrame, age: int = 40) -> DataFrame:
    """Rows with Age strictly below ``age``; NULL ages drop out."""
    return df.where(F.col("Age") < age)


def count_by_country(df: DataFrame, age: int = 40) -> DataFrame:
    """Respondents with Age < age per Country, count descending then Country."""
    return (younger_than(df, age).groupBy("Country")
            .agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col("Country").asc()))


def count_by_country_sql(df: DataFrame, age: int = 40, view: str = "survey") -> DataFrame:
    """The same rows through SQL over a temporary view."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(YOUNG_BY_COUNTRY_SQL.format(view=view), args={"age": age})


def young_men(df: DataFrame, age: int = 40, descending: bool = False) -> DataFrame:
    """Men (extended vocabulary) under ``age`` per Country, count ascending by default."""
    male, _ = gender_flags(F.col("Gender"), EXTENDED)
    counted = (df.where(male & (F.col("Age") < age)).groupBy("Country")
               .agg(F.count(F.lit(1)).alias("Count")))
    order = F.col("Count").desc() if descending else F.col("Count").asc()
    return counted.orderBy(order, F.col("Country").asc())


def young_men_sql(df: DataFrame, age: int = 40, view: str = "survey") -> DataFrame:
    """The young-men count through SQL over a temporary view."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(YOUNG_MEN_BY_COUNTRY_SQL.format(view=view), args={"age": age})


def gender_counts(df: DataFrame, vocab=BASIC) -> DataFrame:
    """num_male and num_female per Country (countries without matches keep 0/0)."""
    male, female = gender_flags(F.col("Gender"), vocab)
    return (df.groupBy("Country")
            .agg(F.count_if(male).alias("num_male"), F.count_if(female).alias("num_female"))
            .orderBy("Country"))


def normalized_gender_counts(df: DataFrame) -> DataFrame:
    """Male, Female and Unknown respondents per Country after normalizing gender."""
    g = normalize_gender(F.col("Gender"))
    return (df.groupBy("Country")
            .agg(F.count_if(g == "Male").alias("num_male"),
                 F.count_if(g == "Female").alias("num_female"),
                 F.count_if(g == "Unknown").alias("num_unknown"))
            .orderBy("Country"))


def large_employers(df: DataFrame, minimum: int = 500) -> DataFrame:
    """Rows whose size band starts at ``minimum`` or more, gender normalized."""
    return (df.where(employee_floor(F.col("no_employees")) >= minimum)
            .select("Age", normalize_gender(F.col("Gender")).alias("Gender"),
                    "Country", "state", "no_employees"))


# -- jobs --------------------------------------------------------------------------------

def survey_young_by_country(spark: SparkSession, base: str, age: int = 40,
                            form: str = "dataframe") -> DataFrame:
    """Under-``age`` respondents per country, largest count first (SQL or DataFrame form)."""
    df = survey(spark, base).select("Country", "Age")
    return count_by_country_sql(df, age) if form == "sql" else count_by_country(df, age)


def young_men_by_country(spark: SparkSession, base: str, age: int = 40,
                         form: str = "dataframe") -> DataFrame:
    """Men (extended vocabulary) under ``age`` per country, smallest count first."""
    df = survey(spark, base).select("Country", "Age", "Gender")
    return young_men_sql(df, age) if form == "sql" else young_men(df, age)


def survey_gender_by_country(spark: SparkSession, base: str) -> DataFrame:
    """Male and female respondents per country by the basic vocabulary."""
    return gender_counts(survey(spark, base).select("Country", "Gender"), BASIC)


def gender_by_country_extended(spark: SparkSession, base: str) -> DataFrame:
    """Male and female respondents per country by the extended vocabulary."""
    return gender_counts(survey(spark, base).select("Country", "Gender"), EXTENDED)


def survey_gender_normalized_by_country(spark: SparkSession, base: str) -> DataFrame:
    """Male, Female and Unknown respondents per country."""
    return normalized_gender_counts(survey(spark, base).select("Country", "Gender"))


def survey_large_employers(spark: SparkSession, base: str, minimum: int = 500) -> DataFrame:
    """Survey rows from companies with at least ``minimum`` employees, gender normalized."""
    return large_employers(survey(spark, base), minimum)


def survey_normalize_gender(spark: SparkSession, base: str,
                            function_name: str = "normalize_gender") -> DataFrame:
    """Every survey row with Gender normalized by the registered SQL function."""
    name = register_sql_functions(spark, function_name)
    return survey(spark, base).selectExpr(
        "Age", f"{name}(Gender) AS Gender", "Country", "state", "no_employees")


# -- reference SQL (DuckDB, tables registered as views under their names) -----------------
# Independent statements of what the jobs above return; the tests compare the two.

_NORMALIZED_GENDER_DUCKDB = (
    "CASE WHEN regexp_full_match(Gender, '(?i)(m|male|man)\\n?') THEN 'Male' "
    "WHEN regexp_full_match(Gender, '(?i)(f|female|woman)\\n?') THEN 'Female' ELSE 'Unknown' END")

SURVEY_YOUNG_BY_COUNTRY_DUCKDB = """
SELECT Country, count(*) AS count FROM survey_responses WHERE Age < 40 GROUP BY Country
"""

YOUNG_MEN_BY_COUNTRY_DUCKDB = """
SELECT Country, count(*) AS Count FROM survey_responses
WHERE lower(Gender) IN ('male', 'man', 'm') AND Age < 40 GROUP BY Country
"""

SURVEY_GENDER_BY_COUNTRY_DUCKDB = """
SELECT Country,
       count(*) FILTER (WHERE lower(Gender) IN ('male', 'm')) AS num_male,
       count(*) FILTER (WHERE lower(Gender) IN ('female', 'f')) AS num_female
FROM survey_responses GROUP BY Country
"""

GENDER_BY_COUNTRY_EXTENDED_DUCKDB = """
SELECT Country,
       count(*) FILTER (WHERE lower(Gender) IN ('male', 'man', 'm')) AS num_male,
       count(*) FILTER (WHERE lower(Gender) IN ('female', 'woman', 'w')) AS num_female
FROM survey_responses GROUP BY Country
"""

SURVEY_GENDER_NORMALIZED_BY_COUNTRY_DUCKDB = f"""
WITH g AS (SELECT Country, {_NORMALIZED_GENDER_DUCKDB} AS g FROM survey_responses)
SELECT Country,
       count(*) FILTER (WHERE g = 'Male') AS num_male,
       count(*) FILTER (WHERE g = 'Female') AS num_female,
       count(*) FILTER (WHERE g = 'Unknown') AS num_unknown
FROM g GROUP BY Country
"""

SURVEY_LARGE_EMPLOYERS_DUCKDB = f"""
SELECT Age, {_NORMALIZED_GENDER_DUCKDB} AS Gender, Country, state, no_employees
FROM survey_responses
WHERE (CASE
         WHEN regexp_full_match(no_employees, '[0-9]+-[0-9]+')
           THEN TRY_CAST(regexp_extract(no_employees, '^([0-9]+)-', 1) AS HUGEINT)
         WHEN regexp_full_match(no_employees, 'More than [0-9]+')
           THEN TRY_CAST(regexp_extract(no_employees, '([0-9]+)$', 1) AS HUGEINT) + 1
       END) >= 500
"""

SURVEY_NORMALIZE_GENDER_DUCKDB = f"""
SELECT Age, {_NORMALIZED_GENDER_DUCKDB} AS Gender, Country, state, no_employees
FROM survey_responses
"""
