"""Physical plans: no Python evaluation, filters and column pruning reach the scans,
top-k without a global sort, and no cartesian products."""

import pytest

from lakeshore.plans import clicks, flights, sales, survey, users, words

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF", "MapInArrow")


def plan(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


JOBS = [survey.survey_normalize_gender, survey.survey_large_employers, sales.invoices_by_country,
        sales.top_customers_year, flights.joined_cancelled_to_city, clicks.click_browser_family,
        clicks.click_os_family, clicks.click_country, clicks.top_products_day,
        clicks.browser_os_hourly_views, clicks.click_daily_top_products, clicks.click_decode,
        users.user_pages_flatten, words.batch_word_counts]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_and_no_cartesian(spark, sf001, job):
    text = plan(job(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES)
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_flight_filters_reach_scans(spark, sf001):
    text = plan(flights.joined_cancelled_to_city(spark, sf001))
    assert "PushedFilters: [IsNotNull(CANCELLED), IsNotNull(DEST_CITY_NAME), EqualTo(CANCELLED,1)" in text
    assert "GreaterThanOrEqual(FL_DATE,2000-01-01)" in text


def test_invoice_year_filter_reaches_scan(spark, sf001):
    text = plan(sales.top_customers_year(spark, sf001))
    assert "GreaterThanOrEqual(InvoiceDate,2010-01-01T00:00)" in text
    assert "TakeOrderedAndProject" in text
    assert "ReadSchema: struct<Quantity:int,InvoiceDate:timestamp_ntz,UnitPrice:double,CustomerID:bigint>" in text


def test_click_scan_is_pruned(spark, sf001):
    text = plan(clicks.top_products_day(spark, sf001))
    assert "ReadSchema: struct<value:binary,partition:int,offset:bigint,timestamp:timestamp>" in text
    assert "TakeOrderedAndProject" in text
    assert text.count("parseJson") == 1


def test_daily_top_k_limits_before_shuffle(spark, sf001):
    assert "WindowGroupLimit" in plan(clicks.click_daily_top_products(spark, sf001))


def test_click_dedupe_combines_before_the_shuffle(spark, sf001):
    text = plan(clicks.top_products_day(spark, sf001))
    # formatted plans list node details bottom-up: the partial pick precedes the key shuffle
    assert text.index("partial_min_by") < text.index("hashpartitioning(_key")


def test_report_counts_combine_before_the_shuffle(spark, sf001):
    text = plan(clicks.top_products_day(spark, sf001))
    assert text.index("partial_count") < text.index("hashpartitioning(product_id")
    text = plan(sales.invoices_by_country(spark, sf001))
    assert text.index("partial_sum") < text.index("hashpartitioning(Country")
