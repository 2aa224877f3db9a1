"""Event time of clicks: epoch seconds to an instant, and its local day and hour."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
# Timestamps count microseconds in 64 bits; seconds beyond this (and a day's zone shift) don't fit.
LAST_SECOND = 9_223_372_036_854 - SECONDS_PER_DAY


def representable(epoch_seconds: Column) -> Column:
    """Epoch seconds that a timestamp can hold, else NULL."""
    return F.when(epoch_seconds.between(-LAST_SECOND, LAST_SECOND), epoch_seconds)


def event_instant(epoch_seconds: Column) -> Column:
    """Epoch seconds as a UTC instant (TIMESTAMP); NULL when out of its range."""
    return F.timestamp_seconds(representable(epoch_seconds))


def local_seconds(epoch_seconds: Column, tz: str = "UTC") -> Column:
    """Wall-clock seconds at ``tz`` counted from 1970-01-01 00:00 of that clock.

    ``from_utc_timestamp`` shifts by the zone's offset at that instant (daylight saving
    included) and does not consult the session time zone.
    """
    if tz.upper() in ("UTC", "Z", "+00:00", "GMT"):
        return representable(epoch_seconds)
    return F.unix_seconds(F.from_utc_timestamp(event_instant(epoch_seconds), F.lit(tz)))


def local_day(epoch_seconds: Column, tz: str = "UTC") -> Column:
    """Calendar day of the instant at ``tz``."""
    secs = local_seconds(epoch_seconds, tz)
    return F.date_from_unix_date(F.floor(secs / SECONDS_PER_DAY).cast("int"))


def local_hour(epoch_seconds: Column, tz: str = "UTC") -> Column:
    """Hour (0-23) of the instant at ``tz``."""
    secs = local_seconds(epoch_seconds, tz)
    return F.floor(F.pmod(secs, F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def day_bounds(day, tz: str = "UTC") -> tuple[int, int]:
    """Epoch-second range [start, end) of a calendar day at a fixed-offset or UTC zone.

    Used to turn a day filter into a range on the raw epoch column. Region zones with
    daylight saving are handled by filtering on ``local_day`` instead.
    """
    import datetime as _dt

    if isinstance(day, str):
        day = _dt.date.fromisoformat(day)
    offset = _fixed_offset_seconds(tz)
    start = int(_dt.datetime(day.year, day.month, day.day, tzinfo=_dt.timezone.utc).timestamp())
    return start - offset, start - offset + SECONDS_PER_DAY


def _fixed_offset_seconds(tz: str) -> int:
    if tz.upper() in ("UTC", "Z", "GMT"):
        return 0
    sign = -1 if tz.startswith("-") else 1
    body = tz.lstrip("+-")
    hours, _, minutes = body.partition(":")
    return sign * (int(hours) * 3600 + int(minutes or 0) * 60)


def is_fixed_offset(tz: str) -> bool:
    """True for 'UTC' or a '+HH:MM'/'-HH:MM' offset."""
    if tz.upper() in ("UTC", "Z", "GMT"):
        return True
    body = tz.lstrip("+-")
    return (tz[:1] in "+-") and body.replace(":", "").isdigit()


def on_day(epoch_seconds: Column, day, tz: str = "UTC") -> Column:
    """True when the instant falls on ``day`` at ``tz``."""
    if is_fixed_offset(tz):
        start, end = day_bounds(day, tz)
        return (epoch_seconds >= F.lit(start)) & (epoch_seconds < F.lit(end))
    return local_day(epoch_seconds, tz) == F.lit(str(day)).cast("date")
