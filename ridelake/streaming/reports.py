"""Streams over rides as they are reported: counts that are final once an hour is closed, and alerts
when a service falls silent.

A ride is reported when it ends. Reports arrive as Parquet files in a folder, with the columns of
``REPORT_SCHEMA`` and about in order of time. The stream's clock is the time of the latest report,
so it stands still when nothing arrives; ``mark_time`` moves it on. Each stream keeps its progress
in a checkpoint folder and writes through Spark's file sink, so a stopped stream goes on without
losing or repeating a row.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ridelake.functions.timestamps import event_time, from_event_time, hour_start

REPORT_SCHEMA = "type string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz"
COUNT_SCHEMA = "pickup_hour timestamp_ntz, type string, rides bigint"
ALERT_SCHEMA = "type string, silent_since timestamp_ntz, alert_at timestamp_ntz"

#: Hours after its end for which an hour of rides stays open.
OPEN_HOURS = 1
#: Hours without a ride after which a service counts as silent.
SILENT_HOURS = 6


def mark_time(spark: SparkSession, reports: str, now: datetime) -> None:
    """Tell the streams that all rides up to ``now`` are reported, by a report without a service."""
    spark.createDataFrame([(None, now, now)], REPORT_SCHEMA).coalesce(1).write.mode("append").parquet(reports)


def _reported(spark: SparkSession, reports: str) -> DataFrame:
    return spark.readStream.schema(REPORT_SCHEMA).parquet(reports)


def _start(rows: DataFrame, sink: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(sink)


def _is_late() -> Column:
    """Whether a ride is reported after its pickup's hour was closed."""
    closing = hour_start(F.col("pickup_datetime")) + F.make_dt_interval(hours=F.lit(1 + OPEN_HOURS))
    return F.col("dropoff_datetime") >= closing


def start_hourly_rides_stream(spark: SparkSession, reports: str, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each hour's rides per service once, when the hour is closed: ``OPEN_HOURS`` after its end.

    The watermark follows pickups, which lie before their reports. So no hour is closed before
    its last ride that isn't late has been reported, as long as reports arrive in order of time.
    """
    in_time = _reported(spark, reports).where(~_is_late()).withColumn("event", event_time(F.col("pickup_datetime")))
    hours = in_time.withWatermark("event", f"{OPEN_HOURS} hours").groupBy(F.window("event", "1 hour").alias("hour"), "type").agg(F.count(F.lit(1)).alias("rides"))
    return _start(hours.select(from_event_time(F.col("hour.start")).alias("pickup_hour"), "type", "rides"), sink, checkpoint, available_now)


def start_late_rides_stream(spark: SparkSession, reports: str, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append rides reported after their hour was closed to a table of their own."""
    return _start(_reported(spark, reports).where(_is_late()), sink, checkpoint, available_now)


def read_hourly_rides(spark: SparkSession, counts: str, late: str) -> DataFrame:
    """Closed hours with their published ``rides`` and, beside them, the ``late_rides`` set aside.

    An hour whose rides were all late is listed too. Late rides of an hour still open are not.
    """
    closed = spark.read.schema(COUNT_SCHEMA).parquet(counts)
    set_aside = spark.read.schema(REPORT_SCHEMA).parquet(late).groupBy(hour_start(F.col("pickup_datetime")).alias("pickup_hour"), "type").agg(F.count(F.lit(1)).alias("late_rides"))
    none = F.lit(0).cast("bigint")
    both = closed.withColumn("late_rides", none).unionByName(set_aside.withColumn("rides", none))
    return both.where("type IS NOT NULL").groupBy("pickup_hour", "type").agg(F.sum("rides").alias("rides"), F.sum("late_rides").alias("late_rides"))


# -- silent services ------------------------------------------------------------------

#: The watermark lags by this much, as rows at the watermark itself would be dropped. Timers allow for it.
_LAG_MS = 1000


def _spans(batches: Iterator) -> Iterator:
    """First and last pickup of each service and hour among a task's rides, in microseconds, so that a busy
    service sends a few rows to the task that keeps its state."""
    import pyarrow as pa
    import pyarrow.compute as pc

    for batch in batches:
        micros = batch.column("micros")
        table = pa.table({"type": batch.column("type"), "micros": micros, "hour": pc.divide(micros, 3_600_000_000)})
        spans = table.group_by(["type", "hour"]).aggregate([("micros", "min"), ("micros", "max")])
        yield from spans.select(["type", "micros_min", "micros_max"]).rename_columns(["type", "first", "last"]).to_batches()


def _watch(silence_ms: int):
    """The alerts of one service. Its state: its last pickup in microseconds, and whether the silence after it was reported."""

    def alerts(key: tuple, batches: Iterator, state: GroupState) -> Iterator:
        import pandas as pd

        last, reported = state.get if state.exists else (None, False)
        found = []
        if state.hasTimedOut:
            found, reported = [last], True
        else:
            spans = pd.concat(list(batches))[["first", "last"]]
            for first, end in sorted(spans.itertuples(index=False, name=None)):
                if last is not None and not reported and first - last >= silence_ms * 1000:
                    found.append(last)
                if last is None or end > last:
                    last, reported = end, False
            due = -(-last // 1000) + silence_ms - _LAG_MS - 1
            if key[0] is not None and not reported:
                # A timer can't be set in the past: the clock is moved on by later data.
                state.setTimeoutTimestamp(max(due, state.getCurrentWatermarkMs() + 1))
        state.update((last, reported))
        if key[0] is not None:
            yield pd.DataFrame({"type": [key[0]] * len(found), "since": pd.Series(found, dtype="int64")})

    return alerts


def start_silence_stream(spark: SparkSession, reports: str, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append one alert whenever a service has had no pickup for ``SILENT_HOURS``.

    Reports must arrive in order of pickup. The alert is raised once the stream's clock, the latest
    pickup of any service, has gone that far beyond the service's last one; if its rides go on within
    the same batch, when they do. The clock has steps of a millisecond.
    """
    pickups = _reported(spark, reports).where("pickup_datetime IS NOT NULL").select("type", F.unix_micros(event_time(F.col("pickup_datetime"))).alias("micros"))
    spans = pickups.mapInArrow(_spans, "type string, first bigint, last bigint").withColumn("event", F.timestamp_micros("last"))
    spans = spans.withWatermark("event", f"{_LAG_MS} milliseconds")
    alerts = spans.groupBy("type").applyInPandasWithState(
        _watch(SILENT_HOURS * 3_600_000), "type string, since bigint", "last bigint, reported boolean", "append", GroupStateTimeout.EventTimeTimeout
    )
    since = from_event_time(F.timestamp_micros("since"))
    return _start(alerts.select("type", since.alias("silent_since"), (since + F.make_dt_interval(hours=F.lit(SILENT_HOURS))).alias("alert_at")), sink, checkpoint, available_now)


def read_alerts(spark: SparkSession, sink: str) -> DataFrame:
    """All alerts raised so far."""
    return spark.read.schema(ALERT_SCHEMA).parquet(sink)
