"""Country of a click from the host of the page address."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The host runs from the first '//' to the next '/', ':', '?' or '#'.
HOST_PATTERN = r"//([^/:?#]*)"

UNKNOWN_COUNTRY = "Unknown"

# Top-level labels whose country code differs from the label.
LABEL_TO_COUNTRY = {"uk": "GB"}


def url_host(url: Column) -> Column:
    """Lower-cased host of ``url``; NULL when the URL is NULL or has no '//'."""
    return F.when(F.instr(url, "//") > 0, F.lower(F.regexp_extract(url, HOST_PATTERN, 1)))


def host_country(host: Column) -> Column:
    """Upper-cased last label of the host when it is two letters a-z, else 'Unknown'."""
    label = F.substring_index(host, ".", -1)
    mapped = None
    for src, dst in LABEL_TO_COUNTRY.items():
        cond = label == F.lit(src)
        mapped = F.when(cond, F.lit(dst)) if mapped is None else mapped.when(cond, F.lit(dst))
    code = F.when(label.rlike(r"^[a-z]{2}\z"), F.upper(label))
    if mapped is not None:
        code = mapped.otherwise(code)
    return F.coalesce(code, F.lit(UNKNOWN_COUNTRY))


def country_from_url(url: Column) -> Column:
    """Country code of a page address (see :func:`host_country`)."""
    return host_country(url_host(url))
