"""The cleaning rule and its parts, as lazy Boolean columns.

A row is kept when pickup and dropoff are present, the pickup lies in the
window and the dropoff is not before the pickup. Zero-length rides pass and
there is no maximum duration. The same expressions drive filtering, counting
and the breakdown of dropped rows, so they can never disagree.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reasons for dropping a row, in the order they are tested.
NULL_PICKUP = "null_pickup"
NULL_DROPOFF = "null_dropoff"
OUTSIDE_MONTH = "outside_month"
DROPOFF_BEFORE_PICKUP = "dropoff_before_pickup"
DROP_REASONS = (NULL_PICKUP, NULL_DROPOFF, OUTSIDE_MONTH, DROPOFF_BEFORE_PICKUP)


def not_null(*cols: Column) -> Column:
    """All of the columns are present."""
    return reduce(lambda a, b: a & b, (c.isNotNull() for c in cols))


def in_period(ts: Column, start: Column, end: Column) -> Column:
    """``start <= ts < end``; unlike ``between`` the end is excluded."""
    return (ts >= start) & (ts < end)


def chronological(pickup: Column, dropoff: Column) -> Column:
    """The dropoff is not before the pickup (zero-length rides pass)."""
    return dropoff >= pickup


def keep_rule(pickup: Column, dropoff: Column | None, start: Column, end: Column) -> Column:
    """True for a row the cleaning keeps, false otherwise (never null)."""
    rule = not_null(pickup) & in_period(pickup, start, end)
    if dropoff is not None:
        rule = rule & dropoff.isNotNull() & chronological(pickup, dropoff)
    return F.coalesce(rule, F.lit(False))


def inverted(pickup: Column, dropoff: Column | None) -> Column:
    """Dropoff strictly before pickup, both present; ignores the window.

    A source without a dropoff column has no inverted rows to count: null.
    """
    if dropoff is None:
        return F.lit(None).cast("boolean")
    return F.coalesce(dropoff < pickup, F.lit(False))


def drop_reason(pickup: Column, dropoff: Column | None, start: Column, end: Column) -> Column:
    """The first reason that drops a row, or null for a kept row."""
    reason = F.when(pickup.isNull(), F.lit(NULL_PICKUP))
    if dropoff is not None:
        reason = reason.when(dropoff.isNull(), F.lit(NULL_DROPOFF))
    reason = reason.when(~in_period(pickup, start, end), F.lit(OUTSIDE_MONTH))
    if dropoff is not None:
        reason = reason.when(dropoff < pickup, F.lit(DROPOFF_BEFORE_PICKUP))
    return reason
