"""Cleaning the monthly files and combining them into one table of rides.

Everything here is a lazy projection or filter: ``unify_trips`` plans as a
``Union`` of per-service ``Project(Filter(scan))`` with no shuffle, and each
scan reads only the service's two timestamp columns (plus the delivery month
where the month comes from the data).
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.functions.predicates import drop_reason, inverted, keep_rule
from ridelake.functions.timestamps import month_bounds, normalize_timestamp, period_bounds
from ridelake.model import Period, SourceSpec
from ridelake.sources.delivery import FILE_MONTH

Sources = Iterable[tuple[SourceSpec, DataFrame]]

USABLE_TIMESTAMP_TYPES = ("timestamp_ntz", "timestamp", "string")


class MissingColumns(ValueError):
    """A source lacks a column the cleaning needs."""


def pickup(spec: SourceSpec) -> Column:
    """The service's pickup as a zone-less timestamp."""
    return normalize_timestamp(F.col(spec.pickup_col))


def dropoff(spec: SourceSpec) -> Column | None:
    """The service's dropoff as a zone-less timestamp, or None if it records none."""
    return None if spec.dropoff_col is None else normalize_timestamp(F.col(spec.dropoff_col))


def required_columns(spec: SourceSpec) -> list[str]:
    """The timestamp columns the cleaning reads from the service's files."""
    return [c for c in (spec.pickup_col, spec.dropoff_col) if c is not None]


def require_columns(df: DataFrame, names: Iterable[str], what: str = "input") -> DataFrame:
    """Fail before any work unless every named column resolves (extra columns are fine)."""
    names = list(names)
    try:
        df.select(*names).schema
    except AnalysisException as exc:
        present = {c.lower() for c in df.columns}
        missing = [n for n in names if n.lower() not in present] or names
        raise MissingColumns(f"{what} lacks column(s) {', '.join(missing)}") from exc
    return df


def keep(spec: SourceSpec, period: Period) -> Column:
    """The cleaning rule for one service over a fixed period."""
    start, end = period_bounds(period)
    return keep_rule(pickup(spec), dropoff(spec), start, end)


def keep_in_file_month(spec: SourceSpec, month_col: str = FILE_MONTH) -> Column:
    """The rule with each row judged by the window of its own file's month."""
    start, end = month_bounds(F.col(month_col))
    return keep_rule(pickup(spec), dropoff(spec), start, end)


def reason(spec: SourceSpec, period: Period | None = None, month_col: str = FILE_MONTH) -> Column:
    """The first reason a row is dropped, over a fixed period or its own file's month."""
    start, end = period_bounds(period) if period is not None else month_bounds(F.col(month_col))
    return drop_reason(pickup(spec), dropoff(spec), start, end)


def clean_trips(df: DataFrame, spec: SourceSpec, period: Period) -> DataFrame:
    """The rows of one service's file that pass the cleaning rule, every column kept."""
    require_columns(df, required_columns(spec), f"source {spec.type}")
    return df.where(keep(spec, period))


def project_canonical(df: DataFrame, spec: SourceSpec) -> DataFrame:
    """Only the pickup, as zone-less ``pickup_datetime``."""
    return df.select(pickup(spec).alias("pickup_datetime"))


def tag_source(df: DataFrame, type_: str) -> DataFrame:
    """Add the service as a constant ``type`` column."""
    return df.withColumn("type", F.lit(type_))


def union_sources(dfs: Iterable[DataFrame]) -> DataFrame:
    """UNION ALL by column name; duplicates stay."""
    return reduce(DataFrame.unionByName, dfs)


def unify_trips(sources: Sources, period: Period) -> DataFrame:
    """Clean every service's file for ``period`` and combine the kept rows as
    ``(pickup_datetime, type)``."""
    parts = [
        clean_trips(df, spec, period).select(pickup(spec).alias("pickup_datetime"), F.lit(spec.type).alias("type"))
        for spec, df in sources
    ]
    return union_sources(parts)


def unify_trips_by_month(delivered: Sources, month_col: str = FILE_MONTH) -> DataFrame:
    """Kept rows of many monthly files at once, each judged by its own file's
    month, as ``(pickup_datetime, type, year_month)``."""
    parts = []
    for spec, df in delivered:
        require_columns(df, [*required_columns(spec), month_col], f"source {spec.type}")
        parts.append(
            df.where(keep_in_file_month(spec, month_col)).select(
                pickup(spec).alias("pickup_datetime"), F.lit(spec.type).alias("type"), F.col(month_col).alias("year_month")
            )
        )
    return union_sources(parts)


def judged_rows(delivered: Sources, month_col: str = FILE_MONTH) -> DataFrame:
    """Every delivered row of every service, judged by its own file's month.

    Columns: ``type``, ``year_month``, ``pickup_datetime`` and
    ``dropoff_datetime`` (normalised), ``kept``, ``inverted`` (null for a
    service without dropoff) and ``reason`` (null when kept). The services'
    differing column names are resolved before the union, so every audit is
    one aggregation over one union: a single shuffle of partial rows. Columns
    an audit does not use are pruned away, down to the scans.
    """
    parts = []
    for spec, df in delivered:
        require_columns(df, [*required_columns(spec), month_col], f"source {spec.type}")
        start, end = month_bounds(F.col(month_col))
        pick, drop = pickup(spec), dropoff(spec)
        parts.append(
            df.select(
                F.lit(spec.type).alias("type"),
                F.col(month_col).alias("year_month"),
                pick.alias("pickup_datetime"),
                (drop if drop is not None else F.lit(None).cast("timestamp_ntz")).alias("dropoff_datetime"),
                keep_rule(pick, drop, start, end).alias("kept"),
                inverted(pick, drop).alias("inverted"),
                drop_reason(pick, drop, start, end).alias("reason"),
            )
        )
    return union_sources(parts)


VALIDATION_SCHEMA = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("expected_column", T.StringType()),
        T.StructField("present", T.BooleanType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("ok", T.BooleanType()),
    ]
)


def source_checks(sources: Sources) -> list[tuple]:
    """Per service and role: is the timestamp column there (any case) with a usable type?"""
    rows = []
    for spec, df in sources:
        by_lower = {f.name.lower(): f for f in df.schema.fields}
        for role, name in (("pickup", spec.pickup_col), ("dropoff", spec.dropoff_col)):
            if name is None:
                continue
            field = by_lower.get(name.lower())
            data_type = None if field is None else field.dataType.simpleString()
            rows.append((spec.type, role, name, field is not None, data_type, data_type in USABLE_TIMESTAMP_TYPES))
    return rows


def validate_sources(spark: SparkSession, sources: Sources, types_too: bool = True) -> DataFrame:
    """Report of the cleaning's required columns per service. Fails naming every
    service whose required column is missing or, with ``types_too``, unusable."""
    rows = source_checks(sources)
    unfit = [r for r in rows if not r[3] or types_too and not r[5]]
    if unfit:
        named = sorted({f"{r[0]} ({r[1]} column {r[2]}: {'missing' if not r[3] else r[4]})" for r in unfit})
        raise MissingColumns("sources unfit for cleaning: " + "; ".join(named))
    return spark.createDataFrame(rows, VALIDATION_SCHEMA)
