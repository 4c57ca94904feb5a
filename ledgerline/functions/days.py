"""Event-day partition names, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Partition name for changes whose event time is unusable.
UNUSABLE_DAY = "111"

# Epoch milliseconds of 0001-01-01T00:00:00Z and of 9999-12-31T23:59:59.999Z.
MIN_MILLIS = -62135596800000
MAX_MILLIS = 253402300799999


def event_day(millis: Column, zone: str = "UTC", fmt: str = "yyyyMMdd") -> Column:
    """``millis`` (epoch ms) as a local date in ``zone``; ``111`` when null or out of range.

    The instant is built as a TIMESTAMP_NTZ by adding milliseconds to the epoch
    and then converted from UTC to the zone's wall clock, so the result never
    depends on ``spark.sql.session.timeZone``.
    """
    # Guards the addition itself: an expression used twice may be evaluated ahead of an outer condition.
    millis = F.when(millis.between(F.lit(MIN_MILLIS), F.lit(MAX_MILLIS)), millis)
    utc_wall = F.timestamp_add("MILLISECOND", millis, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    local = utc_wall if zone.upper() in ("UTC", "Z", "GMT") else \
        F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)
    # A zone ahead of UTC reaches the year 10000 before UTC does.
    return F.when(F.year(local).between(1, 9999), F.date_format(local, fmt)).otherwise(F.lit(UNUSABLE_DAY))


def utc_day_of_timestamp(ts: Column, fmt: str = "yyyyMMdd") -> Column:
    """The UTC calendar day of a TIMESTAMP, whatever the session time zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(86_400_000_000))
    return F.date_format(F.date_from_unix_date(days.cast("int")), fmt)
