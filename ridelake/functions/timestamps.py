"""Timestamp expressions. Every comparison is on zone-less wall-clock time
(``TIMESTAMP_NTZ``), so results do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridelake.model import Period


def normalize_timestamp(col: Column) -> Column:
    """The value as a zone-less microsecond timestamp.

    Text that does not parse as a timestamp becomes null instead of failing the
    job; a column that already is ``TIMESTAMP_NTZ`` passes unchanged (the cast is
    removed by the optimizer). A zoned ``TIMESTAMP`` becomes its wall-clock
    value in the session time zone.
    """
    return col.try_cast("timestamp_ntz")


def nanos_to_timestamp(nanos: Column) -> Column:
    """Nanoseconds since 1970 (how Spark reads a nanosecond Parquet timestamp
    when asked to keep it as a number) as a zone-less microsecond timestamp,
    truncated towards the past."""
    micros = F.call_function("div", nanos - F.pmod(nanos, F.lit(1000)), F.lit(1000))
    return F.timestamp_add("MICROSECOND", micros, ntz_literal("1970-01-01 00:00:00"))


def ntz_literal(text: str) -> Column:
    """A zone-less timestamp constant. ``F.lit(datetime)`` would be zoned."""
    return F.lit(text).cast("timestamp_ntz")


def period_bounds(period: Period) -> tuple[Column, Column]:
    """Start (inclusive) and end (exclusive) of a fixed period as constants."""
    return ntz_literal(period.start_text), ntz_literal(period.end_text)


def month_start(year_month: Column) -> Column:
    """First instant of the ``YYYY-MM`` month held in a column."""
    return F.to_date(F.concat(year_month, F.lit("-01"))).cast("timestamp_ntz")


def month_end(year_month: Column) -> Column:
    """First instant of the month after the ``YYYY-MM`` month held in a column."""
    return F.add_months(F.to_date(F.concat(year_month, F.lit("-01"))), 1).cast("timestamp_ntz")


def month_bounds(year_month: Column) -> tuple[Column, Column]:
    """Per-row window of the month named by a column, for judging every month in one pass."""
    return month_start(year_month), month_end(year_month)


def year_month_of(ts: Column) -> Column:
    """``YYYY-MM`` of a zone-less timestamp."""
    return F.date_format(ts, "yyyy-MM")


def previous_year_month(year_month: Column) -> Column:
    """``YYYY-MM`` of the calendar month before the one held in a column."""
    return F.date_format(F.add_months(F.to_date(F.concat(year_month, F.lit("-01"))), -1), "yyyy-MM")


def interval_micros(duration: Column) -> Column:
    """A day-time interval as microseconds. Between two zone-less timestamps, unlike between zoned
    ones, it is the same in every session time zone."""
    days, hours, minutes, seconds = (F.extract(F.lit(part), duration) for part in ("DAY", "HOUR", "MINUTE", "SECOND"))
    return (((days * 24 + hours) * 60 + minutes).cast("bigint") * 60_000_000 + (seconds * 1_000_000).cast("bigint")).cast("bigint")


def hour_start(ts: Column) -> Column:
    """The full hour a zone-less timestamp lies in."""
    return F.to_date(ts).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(ts))


def event_time(ts: Column) -> Column:
    """A zone-less timestamp as the zoned one that streams need for watermarks, in whatever session
    time zone: its wall clock read as UTC."""
    return F.timestamp_micros(interval_micros(ts - ntz_literal("1970-01-01 00:00:00")))


def from_event_time(event: Column) -> Column:
    """The zone-less timestamp that ``event_time`` was given."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(event), ntz_literal("1970-01-01 00:00:00"))
