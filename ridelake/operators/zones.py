"""Rides that meet in a zone: the dropoff before a pickup, and rides of rival services at one time.

A zone can hold a large part of all rides, so no task takes a whole zone. Rides are ordered
within one hour of a zone at a time; what an hour takes over from earlier ones is worked out from a
short list with one row per zone and hour.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.timestamps import hour_start
from ridelake.operators.cleaning import Sources
from ridelake.operators.rides import kept_rides, zone


def last_dropoff_in_zone(delivered: Sources) -> DataFrame:
    """Each kept ride with a valid pickup zone, and the latest dropoff of the same service in that
    zone before it (``last_dropoff``, null if there is none).

    A dropoff at the instant of the pickup doesn't count. Repeated rides are rows of their own.
    """
    rides = kept_rides(delivered)
    no_time = F.lit(None).cast("timestamp_ntz")
    pickups = rides.select("type", zone(F.col("pickup_location")).alias("zone"), F.col("pickup_datetime").alias("at"), no_time.alias("dropoff"))
    dropoffs = rides.select("type", zone(F.col("dropoff_location")).alias("zone"), F.col("dropoff_datetime").alias("at"), F.col("dropoff_datetime").alias("dropoff"))
    events = pickups.unionByName(dropoffs).where("zone IS NOT NULL").withColumn("hour", hour_start(F.col("at")))

    earlier = Window.partitionBy("type", "zone").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = events.groupBy("type", "zone", "hour").agg(F.max("dropoff").alias("dropoff"))
    # An hour begins with the latest dropoff of all hours before it, as an event of its own.
    carried = hours.withColumn("dropoff", F.max("dropoff").over(earlier)).where("dropoff IS NOT NULL").withColumn("at", F.col("dropoff"))

    # Pickups come before dropoffs of the same instant, so they don't see them.
    so_far = Window.partitionBy("type", "zone", "hour").orderBy("at", F.col("dropoff").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    seen = events.unionByName(carried).withColumn("last_dropoff", F.max("dropoff").over(so_far))
    return seen.where("dropoff IS NULL").select("type", F.col("at").alias("pickup_datetime"), F.col("zone").alias("pickup_zone"), "last_dropoff")


def competing_rides(delivered: Sources) -> DataFrame:
    """For each zone and two services, how many pairs of their rides began there and were under way
    at the same time (``pairs``); services and zones without such a pair are left out.

    No pair is formed. A pair's later ride begins while the earlier one is under way, so it's enough
    to know, whenever a service's rides begin, how many of each other service are under way.
    """
    sources = list(delivered)
    types = sorted(spec.type for spec, _ in sources)
    rides = kept_rides(sources).where("dropoff_datetime > pickup_datetime").withColumn("pickup_zone", zone(F.col("pickup_location")))
    change = lambda at, begin, end: F.struct(F.col(at).alias("at"), F.lit(begin).alias("begin"), F.lit(end).alias("end"))
    changes = rides.where("pickup_zone IS NOT NULL").select(
        "pickup_zone", "type", F.inline(F.array(change("pickup_datetime", 1, 0), change("dropoff_datetime", 0, 1)))
    )
    begin, end, open_at_start = ({t: f"{t} {what}" for t in types} for what in ("begin", "end", "open"))
    of = lambda type_, column: F.sum(F.when(F.col("type") == type_, F.col(column)).otherwise(0))
    counts = [of(t, "begin").alias(begin[t]) for t in types] + [of(t, "end").alias(end[t]) for t in types]
    instants = changes.groupBy("pickup_zone", "at").agg(*counts).withColumn("hour", hour_start(F.col("at")))

    earlier = Window.partitionBy("pickup_zone").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = instants.groupBy("pickup_zone", "hour").agg(*[F.sum(F.col(begin[t]) - F.col(end[t])).alias(open_at_start[t]) for t in types])
    hours = hours.select("pickup_zone", "hour", *[F.coalesce(F.sum(open_at_start[t]).over(earlier), F.lit(0)).alias(open_at_start[t]) for t in types])

    so_far = Window.partitionBy("pickup_zone", "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    # Rides under way that began before the instant and end after it.
    under_way = {t: F.col(open_at_start[t]) + F.col(f"{t} so far") - F.col(begin[t]) for t in types}
    levels = instants.select("*", *[F.sum(F.col(begin[t]) - F.col(end[t])).over(so_far).alias(f"{t} so far") for t in types])
    levels = levels.join(hours, ["pickup_zone", "hour"])
    meetings = [
        F.sum(F.col(begin[a]) * under_way[b] + F.col(begin[b]) * under_way[a] + F.col(begin[a]) * F.col(begin[b])).alias(f"{a} {b}")
        for a, b in combinations(types, 2)
    ]
    rows = [F.struct(F.lit(a).alias("type"), F.lit(b).alias("other_type"), F.col(f"{a} {b}").alias("pairs")) for a, b in combinations(types, 2)]
    return levels.groupBy("pickup_zone").agg(*meetings).select("pickup_zone", F.inline(F.array(*rows))).where("pairs > 0")
