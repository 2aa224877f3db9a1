"""Company-size bands such as ``6-25`` or ``More than 1000``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RANGE_BAND = r"^([0-9]+)-([0-9]+)\z"
OPEN_BAND = r"^More than ([0-9]+)\z"


def employee_floor(band: Column) -> Column:
    """Lower bound of a size band: 'A-B' gives A, 'More than N' gives N+1, anything else NULL."""
    low = F.regexp_extract(band, RANGE_BAND, 1).try_cast("bigint")
    above = F.regexp_extract(band, OPEN_BAND, 1).try_cast("bigint")
    return (F.when(band.rlike(RANGE_BAND), low)
            .when(band.rlike(OPEN_BAND), F.try_add(above, F.lit(1))))
