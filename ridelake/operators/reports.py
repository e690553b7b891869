"""Ride counts, rankings and key figures.

Counting rides per service is a partial and a final hash aggregate: each task
sends at most one row per service (and month) to the shuffle, so a service
holding most of the rows causes no skew. Everything after the count works on
a table bounded by services x months.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.functions.formatting import headline
from ridelake.functions.timestamps import previous_year_month
from ridelake.operators.cleaning import Sources, judged_rows, require_columns


class QueryFailed(RuntimeError):
    """A catalog query could not run; the message gives the reason."""


def rides_by_type(rides: DataFrame) -> DataFrame:
    """Kept rides per service, largest first, ties by type."""
    require_columns(rides, ["pickup_datetime", "type"], "rides")
    return rank_types(rides.groupBy("type").agg(F.count(F.lit(1)).alias("rides")))


def rank_types(counts: DataFrame) -> DataFrame:
    """Largest first, ties by type.

    ``counts`` holds one row per service, so it is sorted in a single task:
    a global sort would add a sampling job to range-partition a handful of rows.
    """
    return counts.coalesce(1).sortWithinPartitions(F.desc("rides"), F.asc("type"))


def top_type(counts: DataFrame) -> DataFrame:
    """The first row of the ranking (planned as a top-k, not a full sort)."""
    return counts.orderBy(F.desc("rides"), F.asc("type")).limit(1)


def _top_of(type_col: Column, rides_col: Column) -> Column:
    """The type with most rides, ties to the alphabetically smallest."""
    return F.min_by(type_col, F.struct((-rides_col).alias("r"), type_col.alias("t")))


def total_rides(counts: DataFrame) -> DataFrame:
    """Sum of the per-type counts (0 when there are none)."""
    return counts.agg(F.coalesce(F.sum("rides"), F.lit(0)).cast("bigint").alias("total_rides"))


def ride_kpis(counts: DataFrame) -> DataFrame:
    """Exactly one row: total rides (0 if none) and the top type (null if none)."""
    return counts.agg(
        F.coalesce(F.sum("rides"), F.lit(0)).cast("bigint").alias("total_rides"),
        _top_of(F.col("type"), F.col("rides")).alias("top_type"),
    )


def top_type_report(counts: DataFrame, period_label: str) -> DataFrame:
    """The winning type, its rides and a one-line headline; no row if no rides."""
    return top_type(counts).select(
        "type", "rides", headline(F.col("type"), F.col("rides"), period_label).alias("headline")
    )


def label_report(counts: DataFrame) -> DataFrame:
    """The ranking with display labels."""
    return counts.withColumnsRenamed({"type": "Taxi Type", "rides": "Rides"})


def type_share(counts: DataFrame) -> DataFrame:
    """Each type's share of all rides; the window spans the few aggregated rows."""
    everything = Window.partitionBy()
    return counts.select(
        "type", "rides", (F.col("rides") / F.sum("rides").over(everything)).cast("double").alias("share")
    )


def rides_by_day(rides: DataFrame) -> DataFrame:
    """Rides per pickup date (zone-less) and type."""
    return rides.groupBy(F.to_date("pickup_datetime").alias("pickup_date"), "type").agg(
        F.count(F.lit(1)).alias("rides")
    )


def rides_by_hour(rides: DataFrame) -> DataFrame:
    """Rides per pickup hour of day (zone-less) and type."""
    return rides.groupBy(F.hour("pickup_datetime").cast("int").alias("pickup_hour"), "type").agg(
        F.count(F.lit(1)).alias("rides")
    )


RIDES_BY_TYPE_QUERY = (
    "SELECT type, count(*) AS rides FROM IDENTIFIER(:table) GROUP BY type ORDER BY rides DESC, type"
)
RIDES_BY_TYPE_MONTH_QUERY = (
    "SELECT type, count(*) AS rides FROM IDENTIFIER(:table) WHERE year_month = :year_month "
    "GROUP BY type ORDER BY rides DESC, type"
)


def rides_by_type_sql(spark: SparkSession, table: str, year_month: str | None = None) -> DataFrame:
    """The dashboard query on a catalog table, optionally on one month's
    partition (pruned by the catalog); a failure names the reason."""
    try:
        if year_month is None:
            return spark.sql(RIDES_BY_TYPE_QUERY, args={"table": table})
        return spark.sql(RIDES_BY_TYPE_MONTH_QUERY, args={"table": table, "year_month": year_month})
    except AnalysisException as exc:
        raise QueryFailed(f"rides query on {table} failed: {exc.getCondition()}: {exc}") from exc


# -- every delivered month at once ---------------------------------------------


def kept_counts_by_month(delivered: Sources) -> DataFrame:
    """Kept rows per (year_month, type) for every delivered file, zeros included."""
    return judged_rows(delivered).groupBy("year_month", "type").agg(F.count_if("kept").alias("rides"))


def rides_by_type_by_month(kept: DataFrame) -> DataFrame:
    """Per month, the types with kept rides, largest first (rows bounded by months x types)."""
    return (
        kept.where(F.col("rides") > 0)
        .select("year_month", "type", "rides")
        .coalesce(1)
        .sortWithinPartitions("year_month", F.desc("rides"), "type")
    )


def top_type_by_month(kept: DataFrame) -> DataFrame:
    """Per month with kept rides, the top type (ties to the smallest) and its rides."""
    return (
        kept.where(F.col("rides") > 0)
        .groupBy("year_month")
        .agg(_top_of(F.col("type"), F.col("rides")).alias("type"), F.max("rides").alias("rides"))
    )


def kpis_by_month(kept: DataFrame) -> DataFrame:
    """Per delivered month: total kept rides and the top type (null when none kept)."""
    return kept.groupBy("year_month").agg(
        F.sum("rides").cast("bigint").alias("total_rides"),
        _top_of(F.when(F.col("rides") > 0, F.col("type")), F.col("rides")).alias("top_type"),
    )


def monthly_trend(kept: DataFrame) -> DataFrame:
    """Change in rides against the same type's previous calendar month.

    ``lag`` gives the previous month that has rides; it counts only when it is
    the calendar month just before. The window runs over the aggregated rows.
    """
    by_type = Window.partitionBy("type").orderBy("year_month")
    rows = kept.where(F.col("rides") > 0).select(
        "type",
        "year_month",
        "rides",
        F.lag("year_month").over(by_type).alias("_prev_month"),
        F.lag("rides").over(by_type).alias("_prev_rides"),
    )
    prev = F.when(F.col("_prev_month") == previous_year_month(F.col("year_month")), F.col("_prev_rides"))
    return rows.select(
        "type",
        "year_month",
        "rides",
        prev.cast("bigint").alias("prev_rides"),
        (F.col("rides") - prev).cast("bigint").alias("change"),
        F.try_divide(F.col("rides") - prev, prev).cast("double").alias("pct_change"),
    )
