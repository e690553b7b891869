"""Small monthly summaries from which any period of months is answered without reading trips.

A month's summary of a service holds its number of rides and two sketches: one of the distinct
routes (pairs of pickup and dropoff location), one of the rides' durations. Sketches of several
months merge into one of the whole period, with the same error as if it had read every ride.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.timestamps import interval_micros
from ridelake.model import DEFAULT_SPECS, SourceSpec, month_range
from ridelake.operators.rides import located_trips
from ridelake.sources.delivery import Delivery
from ridelake.sources.lake import Lake

SUMMARY_TABLE = "month_summaries"
SUMMARY_DIR = "processed/month_summaries"
SUMMARY_DDL = "type STRING, rides BIGINT, routes BINARY, seconds BINARY, year_month STRING"

#: Size of the routes sketch as a power of two: a standard error of 0.8 % in 16 KB.
ROUTES_LOG_SIZE = 14
#: Size of the durations sketch: ranks are off by 0.15 % with 99 % certainty, in 25 to 50 KB.
SECONDS_SIZE = 2000


def store_month_summaries(
    lake: Lake, delivery: Delivery, months: Iterable[str] | None = None, specs: Sequence[SourceSpec] = DEFAULT_SPECS
) -> DataFrame:
    """Summarise the given months, or all delivered ones, and return the table of all stored summaries.

    The trips of these months are read once; summaries of other months stay as they are. Storing
    a month again replaces its summaries.
    """
    delivery.resolve(specs)
    months = None if months is None else list(months)
    trips = located_trips([(spec, delivery.delivered(spec, months)) for spec in specs])
    known = F.col("pickup_location").isNotNull() & F.col("dropoff_location").isNotNull()
    route = F.when(F.col("kept") & known, F.xxhash64("pickup_location", "dropoff_location"))
    seconds = F.when(F.col("kept"), interval_micros(F.col("dropoff_datetime") - F.col("pickup_datetime")) / 1_000_000)
    summaries = trips.groupBy("type", "year_month").agg(
        F.count_if("kept").alias("rides"),
        F.hll_sketch_agg(route, ROUTES_LOG_SIZE).alias("routes"),
        F.kll_sketch_agg_double(seconds, F.lit(SECONDS_SIZE)).alias("seconds"),
    )
    # Only partitions of the months written are replaced.
    writer = summaries.repartition("year_month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("year_month").parquet(lake.path(SUMMARY_DIR))
    lake.register_table(SUMMARY_TABLE, SUMMARY_DIR, SUMMARY_DDL, partition_by=("year_month",))
    return lake.table(SUMMARY_TABLE)


def _figures() -> list[Column]:
    """Key figures of a period from its merged sketches."""
    quantile = lambda share: F.kll_sketch_get_quantile_double("seconds", F.lit(share))
    return ["rides", F.hll_sketch_estimate("routes").alias("routes"), quantile(0.5).alias("median_seconds"), quantile(0.95).alias("p95_seconds")]


def _merged(over: Window | None = None) -> list[Column]:
    merges = {"rides": F.sum("rides"), "routes": F.hll_union_agg("routes"), "seconds": F.kll_merge_agg_double("seconds")}
    return [(merge if over is None else merge.over(over)).alias(name) for name, merge in merges.items()]


def summarise_period(lake: Lake, from_month: str, to_month: str) -> DataFrame:
    """One row for each service with rides from ``from_month`` to the end of ``to_month``: ``rides``,
    ``routes``, ``median_seconds`` and ``p95_seconds``."""
    stored = lake.table(SUMMARY_TABLE).where(F.col("year_month").between(from_month, to_month) & (F.col("rides") > 0))
    return stored.groupBy("type").agg(*_merged()).select("type", *_figures())


def summarise_all_periods(lake: Lake) -> DataFrame:
    """``summarise_period`` for every run of consecutive months between the first and the last stored one.

    Periods that begin in the same month grow by one month at a time, so each merges one more summary.
    """
    stored = lake.table(SUMMARY_TABLE)
    found = sorted(r.year_month for r in stored.select("year_month").distinct().collect())
    months = month_range(found[0], found[-1]) if found else []
    types = [r.type for r in stored.select("type").distinct().collect()]
    # A service without a summary for a month still has periods that end there.
    every = lake.spark.createDataFrame([(t, m) for t in types for m in months], "type string, to_month string")
    by_month = every.join(stored.withColumnRenamed("year_month", "to_month"), ["type", "to_month"], "left")
    starts = F.explode(F.filter(F.array(*map(F.lit, months)).cast("array<string>"), lambda month: month <= F.col("to_month")))
    growing = Window.partitionBy("type", "from_month").orderBy("to_month").rowsBetween(Window.unboundedPreceding, 0)
    periods = by_month.withColumn("from_month", starts).select("type", "from_month", "to_month", *_merged(growing))
    return periods.where("rides > 0").select("type", "from_month", "to_month", *_figures())
