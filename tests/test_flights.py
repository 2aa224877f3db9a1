"""Delays between clock times."""

import datetime as dt

from lakeshore.plans.flights import punctuality


def test_delays_cross_midnight_and_skip_what_is_no_clock_time(spark):
    day = dt.date(2000, 5, 17)
    # Made-up flights: (carrier, day, departure, scheduled, arrival, scheduled, cancelled)
    rows = [("A", day, 2350, 2340, 10, 2350, 0), ("A", day, 2400, 2345, 2355, 5, None),
            ("A", day, 1260, 1200, None, 1200, 0), ("A", day, 1300, 1200, 1300, 1200, 1),
            ("A", day, 1200, 0, 2401, 1200, 0), ("B", None, None, None, None, None, 1)]
    df = spark.createDataFrame(rows, "OP_CARRIER string, FL_DATE date, DEP_TIME int, CRS_DEP_TIME int, "
                                     "ARR_TIME int, CRS_ARR_TIME int, CANCELLED int")
    assert sorted(tuple(r) for r in punctuality(df).collect()) == [
        ("A", dt.date(2000, 5, 1), 5, 1, 1, 1, 5.0), ("B", None, 1, 1, 0, 0, None)]
