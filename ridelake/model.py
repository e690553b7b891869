"""Ride services, their delivered files and reporting periods.

A service delivers one Parquet file per month. The services disagree on the
names of their timestamp columns, so each is described by a ``SourceSpec``;
every operator takes specs as arguments, so a fifth service or another month
needs no new code.
"""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class SourceSpec:
    """How one ride service names its trip timestamps.

    ``dropoff_col`` may be ``None`` for a service that records no dropoff; the
    cleaning rule then checks the pickup alone. ``table`` names the delivered
    table that holds the service's monthly files.
    """

    type: str
    pickup_col: str
    dropoff_col: str | None = None
    table: str | None = None

    def file_name(self, year_month: str) -> str:
        """Name of the service's file for one month, ``{type}_tripdata_{YYYY-MM}.parquet``."""
        return f"{self.type}_tripdata_{year_month}.parquet"

    @property
    def raw_table(self) -> str:
        """Catalog name of the service's landed raw table."""
        return f"raw_{self.type}"


# The four services as their files name them: type tag, pickup column, dropoff column
# (fhv spells its dropoff with a capital O), and the delivered table.
YELLOW = SourceSpec("yellow", "tpep_pickup_datetime", "tpep_dropoff_datetime", "yellow_trips")
GREEN = SourceSpec("green", "lpep_pickup_datetime", "lpep_dropoff_datetime", "green_trips")
FHV = SourceSpec("fhv", "pickup_datetime", "dropOff_datetime", "fhv_trips")
FHVHV = SourceSpec("fhvhv", "pickup_datetime", "dropoff_datetime", "fhvhv_trips")

DEFAULT_SPECS: tuple[SourceSpec, ...] = (YELLOW, GREEN, FHV, FHVHV)


def spec_for(type_: str, specs: tuple[SourceSpec, ...] = DEFAULT_SPECS) -> SourceSpec:
    """The spec of a service type."""
    for spec in specs:
        if spec.type == type_:
            return spec
    raise KeyError(f"unknown service type {type_!r}")


def parse_year_month(year_month: str) -> tuple[int, int]:
    """Split ``YYYY-MM`` into year and month, rejecting anything else."""
    parts = year_month.split("-")
    if len(parts) != 2 or len(parts[0]) != 4 or len(parts[1]) != 2:
        raise ValueError(f"expected YYYY-MM, got {year_month!r}")
    year, month = int(parts[0]), int(parts[1])
    if not 1 <= month <= 12:
        raise ValueError(f"month out of range in {year_month!r}")
    return year, month


def next_month(year_month: str) -> str:
    """``YYYY-MM`` of the following month."""
    year, month = parse_year_month(year_month)
    return f"{year + month // 12:04d}-{month % 12 + 1:02d}"


def month_range(first: str, last: str) -> list[str]:
    """Every ``YYYY-MM`` from ``first`` to ``last`` inclusive."""
    parse_year_month(last)
    months, current = [], first
    while current <= last:
        months.append(current)
        current = next_month(current)
    return months


@dataclass(frozen=True)
class Period:
    """A half-open window ``[start, end)`` of zone-less wall-clock time, whole days."""

    start: date
    end: date

    @classmethod
    def month(cls, year_month: str) -> Period:
        """The calendar month ``YYYY-MM``."""
        year, month = parse_year_month(year_month)
        following = parse_year_month(next_month(year_month))
        return cls(date(year, month, 1), date(following[0], following[1], 1))

    @classmethod
    def months(cls, first: str, last: str) -> Period:
        """The window from the first day of ``first`` to the end of ``last``."""
        if last < first:
            raise ValueError(f"period ends ({last}) before it starts ({first})")
        return cls(cls.month(first).start, cls.month(last).end)

    @property
    def start_text(self) -> str:
        """The start as ``YYYY-MM-DD 00:00:00`` text."""
        return f"{self.start.isoformat()} 00:00:00"

    @property
    def end_text(self) -> str:
        """The (exclusive) end as ``YYYY-MM-DD 00:00:00`` text."""
        return f"{self.end.isoformat()} 00:00:00"

    @property
    def label(self) -> str:
        """``Jan 2024`` for a month, ``Jan 2024 - Mar 2024`` for longer periods."""
        first = f"{calendar.month_abbr[self.start.month]} {self.start.year}"
        last_day = Period.month(f"{self.start.year:04d}-{self.start.month:02d}")
        if self.end == last_day.end:
            return first
        end_month = self.end.month - 1 or 12
        end_year = self.end.year if self.end.month > 1 else self.end.year - 1
        return f"{first} - {calendar.month_abbr[end_month]} {end_year}"

    @property
    def compact_label(self) -> str:
        """``Jan2024``: the label without spaces, used in export file names."""
        return self.label.replace(" ", "")
