"""Repeatable previews: first or last rows by explicit sort keys.

DataFrames have no row order, so a preview names its keys. ``orderBy`` then
``limit`` plans as a top-k (each task keeps n rows), never a full sort; row
numbers are assigned over those n rows only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.operators.cleaning import Sources, union_sources


def _numbered(df: DataFrame, keys: Sequence[Column]) -> DataFrame:
    return df.withColumn("row_number", F.row_number().over(Window.orderBy(*keys)))


def preview_head(df: DataFrame, order_by: Sequence[str] | None = None, n: int = 5) -> DataFrame:
    """First ``n`` rows by ``order_by`` ascending (nulls first), numbered from 1.

    Without sort keys it is the cheapest look at the data: any ``n`` rows (a
    plain limit, which may differ between runs), numbered in the order read.
    """
    if not order_by:
        some = df.limit(n).withColumn("_read_order", F.monotonically_increasing_id())
        return _numbered(some, [F.col("_read_order")]).select("row_number", *df.columns)
    keys = [F.col(c).asc_nulls_first() for c in order_by]
    top = df.orderBy(*keys).limit(n)
    return _numbered(top, keys).select("row_number", *df.columns)


def preview_tail(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Last ``n`` rows by ``order_by``, returned in ascending order, numbered from 1."""
    reverse = [F.col(c).desc_nulls_last() for c in order_by]
    keys = [F.col(c).asc_nulls_first() for c in order_by]
    bottom = df.orderBy(*reverse).limit(n)
    return _numbered(bottom, keys).select("row_number", *df.columns)


def preview_sources(sources: Sources, n: int = 5) -> DataFrame:
    """First ``n`` rows of each service's file by pickup then dropoff, nulls
    last, with the timestamps as stored."""
    parts = []
    for spec, df in sources:
        dropoff = F.col(spec.dropoff_col) if spec.dropoff_col else F.lit(None).cast("timestamp_ntz")
        rows = df.select(F.col(spec.pickup_col).alias("pickup_datetime"), dropoff.alias("dropoff_datetime"))
        keys = [F.col("pickup_datetime").asc_nulls_last(), F.col("dropoff_datetime").asc_nulls_last()]
        top = rows.orderBy(*keys).limit(n)
        parts.append(
            _numbered(top, keys).select(F.lit(spec.type).alias("type"), "row_number", "pickup_datetime", "dropoff_datetime")
        )
    return union_sources(parts)
