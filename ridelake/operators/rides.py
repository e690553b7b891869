"""Kept rides with where they began and ended, counted at every level and by stretches of activity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.timestamps import interval_micros
from ridelake.operators.cleaning import (
    Sources,
    dropoff,
    keep_in_file_month,
    pickup,
    require_columns,
    required_columns,
    union_sources,
)
from ridelake.operators.travel import DROPOFF_ZONE, PICKUP_ZONE, ZONES
from ridelake.sources.delivery import FILE_MONTH

DRILL_KEYS = ("year_month", "type", "pickup_hour", "pickup_zone")


def zone(location: Column) -> Column:
    """A location as a zone number, or null unless it is a whole number from 1 to ``ZONES``."""
    number = location.cast("double")
    return F.when(number.between(1, ZONES) & (number == F.floor(number)), number.cast("int"))


def located_trips(delivered: Sources) -> DataFrame:
    """Every delivered row with whether the cleaning keeps it (``kept``), judged by its own file's month.

    Other columns: ``type``, ``year_month``, ``pickup_datetime``, ``dropoff_datetime`` and, as the
    files give them, ``pickup_location`` and ``dropoff_location``. Those not used further on are
    pruned from the scans.
    """
    parts = []
    for spec, df in delivered:
        require_columns(df, [*required_columns(spec), FILE_MONTH, PICKUP_ZONE, DROPOFF_ZONE], f"source {spec.type}")
        parts.append(
            df.select(
                F.lit(spec.type).alias("type"),
                F.col(FILE_MONTH).alias("year_month"),
                pickup(spec).alias("pickup_datetime"),
                dropoff(spec).alias("dropoff_datetime"),
                F.col(PICKUP_ZONE).cast("double").alias("pickup_location"),
                F.col(DROPOFF_ZONE).cast("double").alias("dropoff_location"),
                keep_in_file_month(spec).alias("kept"),
            )
        )
    return union_sources(parts)


def kept_rides(delivered: Sources) -> DataFrame:
    """The rows of ``located_trips`` that the cleaning keeps."""
    return located_trips(delivered).where("kept").drop("kept")


def rides_drilldown(delivered: Sources) -> DataFrame:
    """Kept rides for every combination of month, service, hour of day and pickup zone, and for
    every subset of these keys up to the grand total.

    ``level`` names a row's keys, so that a ride without a valid zone (zone null, but named) is told
    apart from a total over all zones. Rides are counted at the finest level before the levels
    are formed: what is repeated sixteen times are those counts, not the rides. Without rides there
    are no rows, not even a total.
    """
    keyed = kept_rides(delivered).select(
        "year_month", "type", F.hour("pickup_datetime").alias("pickup_hour"), zone(F.col("pickup_location")).alias("pickup_zone")
    )
    finest = keyed.groupBy(*DRILL_KEYS).agg(F.count(F.lit(1)).alias("rides"))
    named = [F.when(F.grouping(key) == 0, F.lit(key)) for key in DRILL_KEYS]
    levels = finest.cube(*DRILL_KEYS).agg(F.concat_ws(",", *named).alias("level"), F.sum("rides").alias("rides"))
    return levels.select("level", *DRILL_KEYS, "rides")


def active_stretches(rides: DataFrame, key: str, at: str, minutes: int) -> DataFrame:
    """For each key, the stretches of time in which one ride follows another by less than ``minutes``.

    Returns the key, ``started_at`` and ``ended_at`` (first and last ride) and ``rides``. Rides
    without a time don't count; those without a key share the null key.

    Time is cut into slots as long as the break. Rides in one slot always belong together, so each
    slot is summed up first, partly before any shuffle, and stretches are joined up from slots. A
    key that holds most of the rides is then no larger than any other active one.
    """
    slot = F.window(F.col(at), f"{minutes} minutes")
    slots = (
        rides.where(F.col(at).isNotNull())
        .groupBy(key, slot)
        .agg(F.min(at).alias("first"), F.max(at).alias("last"), F.count(F.lit(1)).alias("rides"))
    )
    in_order = Window.partitionBy(key).orderBy("first")
    pause = interval_micros(F.col("first") - F.lag("last").over(in_order))
    begins = F.coalesce((pause >= minutes * 60_000_000).cast("int"), F.lit(0))
    numbered = slots.withColumn("begins", begins).withColumn("stretch", F.sum("begins").over(in_order))
    return (
        numbered.groupBy(key, "stretch")
        .agg(F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.sum("rides").alias("rides"))
        .drop("stretch")
    )


def base_active_stretches(delivered: Sources, minutes: int = 60) -> DataFrame:
    """``active_stretches`` of each dispatching base over all services given, which must name their
    base. Codes are read without surrounding white space and in upper case."""
    parts = []
    for spec, df in delivered:
        require_columns(df, [*required_columns(spec), FILE_MONTH, "dispatching_base_num"], f"source {spec.type}")
        base = F.upper(F.regexp_replace("dispatching_base_num", r"^\s+|\s+$", ""))
        parts.append(df.where(keep_in_file_month(spec)).select(base.alias("base"), pickup(spec).alias("pickup_datetime")))
    return active_stretches(union_sources(parts), "base", "pickup_datetime", minutes)
