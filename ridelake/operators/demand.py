"""Expected rides per pickup zone and hour, to place vehicles before they are needed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.timestamps import hour_start, ntz_literal
from ridelake.model import Period
from ridelake.operators.rides import zone
from ridelake.operators.travel import ZONES

#: Rides that a zone's hour of day must have had to weigh as much as what is expected of it.
PRIOR_RIDES = 20.0


def forecast_demand(rides: DataFrame, history: Period, period: Period, prior_rides: float = PRIOR_RIDES) -> DataFrame:
    """Rides to expect in each zone (``pickup_zone``) and hour (``pickup_hour``) of ``period``.

    ``rides`` are the kept rides that began within ``history``, which must cover every weekday. A zone
    is first expected to follow the week of the whole city at its own level. That is corrected for each
    hour of day by the zone's own rides, the more the more of them there are; so a quiet zone doesn't
    repeat its chance rides. Rides without a known zone don't count. Without rides, 0 is expected.

    After the first count, no table is larger than zones x hours of ``period``.
    """
    days = [0] * 7
    for i in range((history.end - history.start).days):
        days[(history.start + timedelta(i)).weekday()] += 1
    if not all(days):
        raise ValueError(f"no forecast from {history.start} to {history.end}: a weekday is missing")
    slot = ["pickup_zone", "weekday", "hour"]
    begun = rides.select(zone(F.col("pickup_location")).alias("pickup_zone"), F.weekday("pickup_datetime").alias("weekday"), F.hour("pickup_datetime").alias("hour"))
    counts = begun.where("pickup_zone IS NOT NULL").groupBy(*slot).agg(F.count(F.lit(1)).alias("n"))

    zones = rides.sparkSession.range(1, ZONES + 1).select(F.col("id").cast("int").alias("pickup_zone"))
    week = zones.select("pickup_zone", F.explode(F.sequence(F.lit(0), F.lit(7 * 24 - 1))).alias("i"))
    week = week.select("pickup_zone", F.expr("CAST(i DIV 24 AS INT)").alias("weekday"), F.expr("i % 24").alias("hour"))
    total = lambda *keys: F.sum("n").over(Window.partitionBy(*keys))
    week = week.join(counts, slot, "left").fillna(0, ["n"])
    week = week.withColumns({"city": total("weekday", "hour"), "own": total("pickup_zone")}).withColumn("all", F.sum("own").over(Window.partitionBy("weekday", "hour")))
    week = week.withColumn("expected", F.when(F.col("all") > 0, F.col("own") * F.col("city") / F.col("all")).otherwise(0.0))
    hour_of_day = Window.partitionBy("pickup_zone", "hour")
    correction = (F.sum("n").over(hour_of_day) + prior_rides) / (F.sum("expected").over(hour_of_day) + prior_rides)
    on_such_days = F.element_at(F.array(*map(F.lit, days)), F.col("weekday") + 1)
    week = week.select(*slot, (F.col("expected") * correction / on_such_days).alias("forecast"))

    hours = F.sequence(ntz_literal(period.start_text), ntz_literal(period.end_text) - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR"))
    coming = zones.select("pickup_zone", F.explode(hours).alias("pickup_hour"))
    coming = coming.withColumns({"weekday": F.weekday("pickup_hour"), "hour": F.hour("pickup_hour")})
    return coming.join(week, slot).select("pickup_zone", "pickup_hour", "forecast")


def with_actual_rides(forecast: DataFrame, rides: DataFrame) -> DataFrame:
    """The forecast beside the rides that then began in each zone and hour (``rides``, 0 if none)."""
    begun = rides.select(zone(F.col("pickup_location")).alias("pickup_zone"), hour_start(F.col("pickup_datetime")).alias("pickup_hour"))
    actual = begun.where("pickup_zone IS NOT NULL").groupBy("pickup_zone", "pickup_hour").agg(F.count(F.lit(1)).alias("rides"))
    joined = forecast.join(actual, ["pickup_zone", "pickup_hour"], "left")
    return joined.select("pickup_zone", "pickup_hour", F.coalesce("rides", F.lit(0)).alias("rides"), "forecast")
