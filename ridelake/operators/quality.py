"""Data-quality counts: what the cleaning keeps and drops, and why.

Each audit is one scan per service, and the all-month audits aggregate one
union of the services' judged rows. Conditional counts (``count_if``) share
the scan, and grouping by service and delivery month leaves each task at most
one partial row per group to shuffle, however skewed the data.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.functions.predicates import in_period, inverted, keep_rule
from ridelake.functions.timestamps import month_bounds, period_bounds, year_month_of
from ridelake.model import Period, SourceSpec
from ridelake.operators.cleaning import (
    Sources,
    dropoff,
    keep,
    judged_rows,
    pickup,
    reason,
    require_columns,
    required_columns,
    union_sources,
)
from ridelake.sources.delivery import FILE_MONTH


def _inverted_count(spec: SourceSpec) -> Column:
    if spec.dropoff_col is None:
        return F.lit(None).cast("bigint")
    return F.count_if(inverted(pickup(spec), dropoff(spec)))


def count_rows(df: DataFrame) -> DataFrame:
    """Row count of a file, duplicates and nulls included."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def count_kept(df: DataFrame, spec: SourceSpec, period: Period) -> DataFrame:
    """Rows, kept rows and dropped rows of one file in one pass."""
    return df.agg(F.count(F.lit(1)).alias("total_rows"), F.count_if(keep(spec, period)).alias("kept_rows")).select(
        "total_rows", "kept_rows", (F.col("total_rows") - F.col("kept_rows")).alias("dropped_rows")
    )


def count_inverted(df: DataFrame, spec: SourceSpec) -> DataFrame:
    """Rows of the whole file whose dropoff is before the pickup, ignoring the
    window; null when the service records no dropoff."""
    return df.agg(_inverted_count(spec).alias("dropoff_before_pickup"))


def _summary_columns(file_col: Column, type_col: Column, *keys: str) -> list[Column]:
    """Columns of a cleaning summary from ``total_rows``, ``kept`` and ``inverted``."""
    return [
        file_col.alias("file"),
        type_col.alias("type"),
        *keys,
        F.col("total_rows"),
        (F.col("total_rows") - F.col("kept")).alias("dropped_rows"),
        F.col("inverted").alias("dropoff_before_pickup"),
        F.col("kept").alias("summary_rows"),
    ]


def cleaning_summary(sources: Sources, period: Period, month_label: str) -> DataFrame:
    """One row per service file: all rows, dropped, inverted, kept.

    The services' rows are flagged, combined and counted in one aggregation
    (one shuffle of at most one partial row per service and task). The
    expected files (one row per service) are joined to the counts, so an empty
    file still reports zeros; a service without a dropoff column reports no
    inverted count.
    """
    sources = list(sources)
    start, end = period_bounds(period)
    flags = []
    for spec, df in sources:
        require_columns(df, required_columns(spec), f"source {spec.type}")
        pick, drop = pickup(spec), dropoff(spec)
        flags.append(
            df.select(
                F.lit(spec.type).alias("type"),
                keep_rule(pick, drop, start, end).alias("kept"),
                inverted(pick, drop).cast("bigint").alias("inverted"),
            )
        )
    counts = union_sources(flags).groupBy("type").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if("kept").alias("kept"),
        F.sum("inverted").alias("inverted"),
    )
    spark = sources[0][1].sparkSession
    files = spark.createDataFrame(
        [(spec.type, spec.file_name(month_label), spec.dropoff_col is not None) for spec, _ in sources],
        "type string, file string, has_dropoff boolean",
    )
    zero = F.lit(0).cast("bigint")
    return files.join(counts, "type", "left").select(
        "file",
        "type",
        F.coalesce("total_rows", zero).alias("total_rows"),
        (F.coalesce("total_rows", zero) - F.coalesce("kept", zero)).alias("dropped_rows"),
        F.when(F.col("has_dropoff"), F.coalesce("inverted", zero)).alias("dropoff_before_pickup"),
        F.coalesce("kept", zero).alias("summary_rows"),
    )


def cleaning_summary_by_month(delivered: Sources) -> DataFrame:
    """``cleaning_summary`` for every delivered month at once, each row judged
    by its own file's month, with ``year_month``."""
    counts = judged_rows(delivered).groupBy("type", "year_month").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if("kept").alias("kept"),
        F.sum(F.col("inverted").cast("bigint")).alias("inverted"),
    )
    file_col = F.format_string("%s_tripdata_%s.parquet", F.col("type"), F.col("year_month"))
    return counts.select(*_summary_columns(file_col, F.col("type"), "year_month"))


def drop_reasons_by_month(delivered: Sources) -> DataFrame:
    """Dropped rows per service, month and first failing reason."""
    return (
        judged_rows(delivered)
        .where(F.col("reason").isNotNull())
        .groupBy("type", "year_month", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def rejected_rows(sources: Sources, period: Period) -> DataFrame:
    """Every row the cleaning drops, with its timestamps (text that is none as null) and the reason."""
    parts = []
    for spec, df in sources:
        require_columns(df, required_columns(spec), f"source {spec.type}")
        ended = dropoff(spec)
        parts.append(
            df.select(
                F.lit(spec.type).alias("type"),
                pickup(spec).alias("pickup_datetime"),
                (ended if ended is not None else F.lit(None).cast("timestamp_ntz")).alias("dropoff_datetime"),
                reason(spec, period).alias("reason"),
            ).where(F.col("reason").isNotNull())
        )
    return union_sources(parts)


def stray_month_rows(delivered: Sources) -> DataFrame:
    """Rows whose pickup lies outside their file's month, by the month it lies in."""
    start, end = month_bounds(F.col("year_month"))
    ts = F.col("pickup_datetime")
    return (
        judged_rows(delivered)
        .where(ts.isNotNull() & ~in_period(ts, start, end))
        .groupBy("type", "year_month", year_month_of(ts).alias("pickup_month"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def _fingerprint(df: DataFrame) -> list[Column]:
    """Columns that are equal for equal rows only: two hashes over all values and where these are
    null, which a hash passes over. Arrays, maps and structs stay as they are."""
    flat = [F.col(f"`{f.name}`") for f in df.schema if isinstance(f.dataType, T.AtomicType)]
    nested = [F.col(f"`{f.name}`") for f in df.schema if not isinstance(f.dataType, T.AtomicType)]
    values = [*flat, *[c.isNull() for c in flat]]
    return [F.xxhash64(F.lit(seed), *values).alias(f"fingerprint {seed}") for seed in (1, 2)] + nested


def duplicate_rows_audit(delivered: Sources) -> DataFrame:
    """Exact repeated rows per service file, which the cleaning keeps.

    Rows repeat if all columns are equal (nulls too, text exactly). They are
    told apart by a 128-bit fingerprint, so that 16 bytes of a row are shuffled
    however wide it is; n distinct rows hold a mistaken pair with a chance of
    about n² / 2^129. Map-side partial aggregation folds repeats of a hot row
    before that shuffle. The per-row copy counts of all services then meet in
    one aggregation by service and month.
    """
    copies = []
    for spec, df in delivered:
        copies.append(
            df.groupBy(FILE_MONTH, *_fingerprint(df.drop(FILE_MONTH)))
            .agg(F.count(F.lit(1)).alias("copies"))
            .select(F.lit(spec.type).alias("type"), F.col(FILE_MONTH).alias("year_month"), "copies")
        )
    return (
        union_sources(copies)
        .groupBy("type", "year_month")
        .agg(F.sum("copies").alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .select(
            "type",
            "year_month",
            F.col("total_rows").cast("bigint").alias("total_rows"),
            "distinct_rows",
            (F.col("total_rows") - F.col("distinct_rows")).cast("bigint").alias("duplicate_rows"),
        )
    )


def null_profile(tables: Sources, skip: Iterable[str] = (FILE_MONTH,)) -> DataFrame:
    """Null count and share of every column of every table, in one pass per table.

    Empty or blank text and NaN are values, not nulls.
    """
    skip = set(skip)
    parts = []
    for spec, df in tables:
        cols = [c for c in df.columns if c not in skip]
        aggs = [F.count(F.lit(1)).alias("__rows")] + [
            F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(cols)
        ]
        stacked = ", ".join(f"'{c}', n{i}" for i, c in enumerate(cols))
        parts.append(
            df.agg(*aggs)
            .selectExpr("__rows", f"stack({len(cols)}, {stacked}) AS (column_name, null_rows)")
            .select(
                F.lit(spec.type).alias("type"),
                "column_name",
                F.col("__rows").alias("rows"),
                F.col("null_rows").cast("bigint").alias("null_rows"),
                F.try_divide(F.col("null_rows"), F.col("__rows")).cast("double").alias("null_share"),
            )
        )
    return union_sources(parts)


DRIFT_SCHEMA = T.StructType(
    [
        T.StructField("column_key", T.StringType()),
        T.StructField("spellings", T.ArrayType(T.StringType())),
        T.StructField("data_types", T.ArrayType(T.StringType())),
        T.StructField("sources", T.ArrayType(T.StringType())),
        T.StructField("n_sources", T.IntegerType()),
    ]
)


def schema_drift_report(spark: SparkSession, tables: Sources, skip: Iterable[str] = (FILE_MONTH,)) -> DataFrame:
    """Column-by-column comparison of the services' schemas, names matched
    without regard to case; a key with several data types marks drift."""
    skip = set(skip)
    rows = [
        (f.name.lower(), f.name, f.dataType.simpleString(), spec.type)
        for spec, df in tables
        for f in df.schema.fields
        if f.name not in skip
    ]
    columns = spark.createDataFrame(rows, "column_key string, spelling string, data_type string, source string")
    return columns.groupBy("column_key").agg(
        F.array_sort(F.collect_set("spelling")).alias("spellings"),
        F.array_sort(F.collect_set("data_type")).alias("data_types"),
        F.array_sort(F.collect_set("source")).alias("sources"),
        F.size(F.collect_set("source")).cast("int").alias("n_sources"),
    )


def changed_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """What a new version of a file changes: each distinct row that occurs more often in one version
    than in the other, as ``change`` (added or removed), ``copies`` (how many times more) and the
    file's columns.

    Rows are the same if they agree in every column, nulls equal to nulls; a column that one version
    lacks is null there. Row order doesn't matter. The old version without the removed copies and
    with the added ones is the new version.

    Copies count as 1 in the new version and as -1 in the old one and are summed up: one shuffle, which
    a row with very many copies enters only once per task.
    """
    added, removed = (df.withColumn("copies", F.lit(sign).cast("bigint")) for df, sign in ((new, 1), (old, -1)))
    both = removed.unionByName(added, allowMissingColumns=True)
    row = [f"`{c}`" for c in both.columns if c != "copies"]
    more = both.groupBy(*row).agg(F.sum("copies").alias("copies")).where("copies <> 0")
    return more.select(F.when(F.col("copies") > 0, "added").otherwise("removed").alias("change"), F.abs("copies").alias("copies"), *row)
