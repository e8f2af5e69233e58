"""Calendar expressions over UTC instants.

The session zone is pinned to UTC (see ``aqmart.session``), so ``year`` and
``to_date`` of an instant give its UTC calendar values. Local calendar values
convert the instant explicitly with the station's IANA zone, which follows
daylight saving; an unknown zone name makes the job fail rather than silently
fall back to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def local_wall_time(ts: Column, zone: Column) -> Column:
    """Wall-clock time of a UTC instant in the given IANA zone (``timestamp_ntz``)."""
    return F.convert_timezone(F.lit("UTC"), zone, ts.cast("timestamp_ntz"))


def local_date(ts: Column, zone: Column) -> Column:
    """Calendar date of a UTC instant in the given IANA zone."""
    return F.to_date(local_wall_time(ts, zone))


def local_hour(ts: Column, zone: Column) -> Column:
    """Hour 0-23 of a UTC instant in the given IANA zone."""
    return F.hour(local_wall_time(ts, zone))


def utc_year(ts: Column) -> Column:
    return F.year(ts)


def utc_day(ts: Column) -> Column:
    return F.to_date(ts)


def iso_utc_seconds(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ssZ`` text of a UTC instant, as request URLs carry it."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss'Z'")


def iso_utc_micros(ts: Column) -> Column:
    """ISO-8601 UTC text of an instant with microseconds, for key rendering."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def hours_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in hours as a double, exact to the microsecond."""
    micros = F.unix_micros(later) - F.unix_micros(earlier)
    return micros.cast("double") / F.lit(3_600_000_000.0)


def interval_seconds(text: Column) -> Column:
    """Seconds of an ``HH:MM:SS`` interval; null for zero and for any other text."""
    parts = F.split(F.when(text.rlike(r"^\d{2,4}:\d{2}:\d{2}$"), text), ":")
    hours, minutes, seconds = (parts.getItem(i).cast("int") for i in range(3))
    return F.nullif(hours * 3600 + minutes * 60 + seconds, F.lit(0))
