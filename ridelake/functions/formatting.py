"""Text and unit formatting for reports and lake paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTES_PER_MB = 1024 * 1024


def format_count(col: Column) -> Column:
    """Whole number with comma thousands separators: 94147 -> ``94,147``."""
    return F.format_number(col, 0)


def headline(type_col: Column, rides_col: Column, period_label: str) -> Column:
    """``Top taxi type (Jan 2024): 'fhvhv' --- 94,147 rides``."""
    return F.format_string(
        "Top taxi type (%s): '%s' --- %s rides", F.lit(period_label), type_col, format_count(rides_col)
    )


def size_mb(size_bytes: Column) -> Column:
    """Bytes as megabytes (1024 squared), two decimals, ties to even."""
    return F.bround(size_bytes / F.lit(BYTES_PER_MB), 2)


def raw_key(type_col: Column, year_month_col: Column) -> Column:
    """Lake-relative raw path ``raw/{year}/{type}/{type}_tripdata_{YYYY-MM}.parquet``."""
    return F.format_string(
        "raw/%s/%s/%s", F.split_part(year_month_col, F.lit("-"), F.lit(1)), type_col, file_name(type_col, year_month_col)
    )


def file_name(type_col: Column, year_month_col: Column) -> Column:
    """``{type}_tripdata_{YYYY-MM}.parquet`` from columns."""
    return F.format_string("%s_tripdata_%s.parquet", type_col, year_month_col)
