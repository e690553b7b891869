"""How long rides take between zones, and how many are under way at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.timestamps import interval_micros
from ridelake.operators.cleaning import (
    Sources,
    dropoff,
    judged_rows,
    keep_in_file_month,
    pickup,
    require_columns,
    required_columns,
    union_sources,
)
from ridelake.sources.delivery import FILE_MONTH

PICKUP_ZONE, DROPOFF_ZONE = "PULocationID", "DOLocationID"

#: Zones are numbered from 1 to this.
ZONES = 265


def zone_travel_times(delivered: Sources) -> DataFrame:
    """Kept rides and their median travel time for each pair of zones, all services together.

    Rides without two known zones don't count. Equal travel times of a pair are counted before
    the median is taken, so a busy pair sends its distinct times, not its rides.
    """
    parts = []
    for spec, df in delivered:
        require_columns(df, [*required_columns(spec), FILE_MONTH, PICKUP_ZONE, DROPOFF_ZONE], f"source {spec.type}")
        stored = {c.lower(): F.col(f"`{c}`") for c in df.columns}
        parts.append(
            df.where(keep_in_file_month(spec)).select(
                stored[PICKUP_ZONE.lower()].cast("double").alias("pickup_zone"),
                stored[DROPOFF_ZONE.lower()].cast("double").alias("dropoff_zone"),
                interval_micros(dropoff(spec) - pickup(spec)).alias("micros"),
            )
        )
    zones = ["pickup_zone", "dropoff_zone"]
    rides = union_sources(parts)
    for zone in zones:
        rides = rides.where(F.col(zone).between(1, ZONES) & (F.col(zone) == F.floor(zone))).withColumn(zone, F.col(zone).cast("int"))
    times = rides.groupBy(*zones, "micros").agg(F.count(F.lit(1)).alias("n"))
    return times.groupBy(*zones).agg(
        F.sum("n").alias("rides"), (F.percentile("micros", F.lit(0.5), F.col("n")) / 60_000_000).alias("median_minutes")
    )


def daily_peak_rides(delivered: Sources) -> DataFrame:
    """For each day on which a service's rides begin: the most under way at one instant, and the
    first instant with so many. A ride is under way from its pickup until just before its dropoff.

    Changes are summed per instant, then per hour. Running totals over the hours, a short list,
    give each hour the rides it starts with, so the instants of an hour are a task's largest group.
    """
    kept = judged_rows(delivered).where("kept").select("type", "pickup_datetime", "dropoff_datetime")
    change = lambda at, by: F.struct(at.alias("at"), F.lit(by).alias("change"))
    midnight = F.to_date("pickup_datetime").cast("timestamp_ntz")
    changes = kept.select(
        "type", F.inline(F.array(change(F.col("pickup_datetime"), 1), change(F.col("dropoff_datetime"), -1), change(midnight, 0)))
    )
    instants = (
        changes.groupBy("type", "at")
        .agg(F.sum("change").alias("change"), F.bool_or(F.col("change") == 0).alias("begins"))
        .withColumns({"pickup_date": F.to_date("at"), "hour": F.hour("at")})
    )
    hour = ["type", "pickup_date", "hour"]
    earlier = Window.partitionBy("type").orderBy("pickup_date", "hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = instants.groupBy(*hour).agg(F.sum("change").alias("change"))
    hours = hours.select(*hour, F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("at_start"))
    so_far = F.sum("change").over(Window.partitionBy(*hour).orderBy("at"))
    levels = instants.withColumn("so_far", so_far).join(hours, hour).withColumn("rides", F.col("at_start") + F.col("so_far"))
    return (
        levels.groupBy("pickup_date", "type")
        .agg(F.max("rides").alias("peak_rides"), F.min_by("at", F.struct(-F.col("rides"), "at")).alias("peak_at"), F.bool_or("begins").alias("begins"))
        .where("begins")
        .drop("begins")
    )
