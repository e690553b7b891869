"""Where the services' monthly files come from.

A *delivery* hands out one service's file for one month as a DataFrame with
the file's own columns, or every delivered month at once with a ``file_month``
column saying which file each row came from. Two layouts are supported:

* ``TableDelivery``: one table per service holding all its monthly files, with
  the delivery month as a column or as a ``file_month=YYYY-MM`` lake partition.
  Selecting a month is a filter on that column, which becomes partition pruning
  on a partitioned layout.
* ``FileDelivery``: a folder of files named ``{type}_tripdata_{YYYY-MM}.parquet``,
  as the services publish them.

``OverlayDelivery`` puts a folder of corrected re-deliveries in front of
another delivery.
"""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Iterable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.timestamps import nanos_to_timestamp
from ridelake.model import DEFAULT_SPECS, SourceSpec, parse_year_month
from ridelake.sources.fs import LakeFileSystem

FILE_MONTH = "file_month"
NANOS_AS_LONG = "spark.sql.legacy.parquet.nanosAsLong"


class MissingFile(FileNotFoundError):
    """A service's file for a month is not offered by the delivery."""


class Delivery(ABC):
    """A source of monthly trip files."""
    spark: SparkSession
    nanosecond_timestamps: bool = False
    #: Whether each service's months lie in one table, which is then read once for all of them.
    one_table: bool = False

    def _read(self, path: str) -> DataFrame:
        """Read Parquet; with ``nanosecond_timestamps`` files whose timestamps
        have nanosecond precision are readable too.

        Spark reads such columns only as numbers, behind a session flag that
        changes no read which worked without it; ``_timestamps_in_micros``
        turns the service's timestamp columns back into timestamps.
        """
        if self.nanosecond_timestamps:
            self.spark.conf.set(NANOS_AS_LONG, "true")
        try:
            return self.spark.read.parquet(path)
        except AnalysisException as exc:
            if exc.getCondition() == "PATH_NOT_FOUND":
                raise MissingFile(f"nothing delivered at {path}") from exc
            raise

    def _timestamps_in_micros(self, df: DataFrame, spec: SourceSpec) -> DataFrame:
        if not self.nanosecond_timestamps:
            return df
        by_lower = {f.name.lower(): f for f in df.schema.fields}
        for name in (spec.pickup_col, spec.dropoff_col):
            field = by_lower.get((name or "").lower())
            if field is not None and field.dataType.simpleString() == "bigint":
                df = df.withColumn(field.name, nanos_to_timestamp(F.col(field.name)))
        return df

    @abstractmethod
    def month_file(self, spec: SourceSpec, year_month: str) -> DataFrame:
        """The rows of one service's file for one month, with the file's own columns."""

    @abstractmethod
    def delivered(self, spec: SourceSpec, months: Iterable[str] | None = None) -> DataFrame:
        """Rows of several monthly files (all if ``months`` is None) plus ``file_month``."""

    def resolve(self, specs: Iterable[SourceSpec]) -> None:
        """Prepare several services' inputs ahead of use (nothing to do by default)."""

    def months(self, specs: Iterable[SourceSpec] = DEFAULT_SPECS) -> list[str]:
        """Sorted delivery months present for any of the services; one of which
        nothing is delivered has none.

        A distinct over one short column: partial aggregation leaves at most
        one row per month and task to shuffle.
        """
        specs, frames = list(specs), []
        self.resolve(specs)
        for spec in specs:
            try:
                frames.append(self.delivered(spec).select(FILE_MONTH))
            except MissingFile:
                continue
        if not frames:
            return []
        rows = reduce(DataFrame.unionByName, frames).distinct().collect()
        return sorted(r[FILE_MONTH] for r in rows)


class TableDelivery(Delivery):
    """Per-service tables at ``{root}/{spec.table}.parquet`` with a ``file_month`` column."""
    one_table = True

    def __init__(self, spark: SparkSession, root: str, nanosecond_timestamps: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.nanosecond_timestamps = nanosecond_timestamps
        self._tables: dict[str, DataFrame] = {}
        self._lock = threading.Lock()
        self._path_locks: dict[str, threading.Lock] = {}

    def table_path(self, spec: SourceSpec) -> str:
        """Where the service's delivered table lives."""
        if spec.table is None:
            raise ValueError(f"source {spec.type!r} names no delivered table")
        return f"{self.root}/{spec.table}.parquet"

    def table(self, spec: SourceSpec) -> DataFrame:
        """The service's delivered table, resolved once per delivery object."""
        path = self.table_path(spec)
        with self._lock:
            path_lock = self._path_locks.setdefault(path, threading.Lock())
        with path_lock:
            if path not in self._tables:
                self._tables[path] = self._timestamps_in_micros(self._read(path), spec)
            return self._tables[path]

    def resolve(self, specs: Iterable[SourceSpec]) -> None:
        """Resolve several services' tables at once.

        Resolving a table lists its files and reads a footer for the schema, a
        small Spark job each; the services' tables are independent, so their
        jobs run side by side instead of one after another.
        """
        specs = list(specs)

        def prefetch(spec: SourceSpec) -> None:
            try:
                self.table(spec)
            except MissingFile:
                pass  # reported where the table is used, e.g. as a failed landing

        with ThreadPoolExecutor(max_workers=max(1, len(specs))) as pool:
            list(pool.map(prefetch, specs))

    def month_file(self, spec: SourceSpec, year_month: str) -> DataFrame:
        parse_year_month(year_month)
        return self.table(spec).where(F.col(FILE_MONTH) == F.lit(year_month)).drop(FILE_MONTH)

    def delivered(self, spec: SourceSpec, months: Iterable[str] | None = None) -> DataFrame:
        df = self.table(spec)
        if months is not None:
            df = df.where(F.col(FILE_MONTH).isin(list(months)))
        return df


class FileDelivery(Delivery):
    """A folder of monthly files named ``{type}_tripdata_{YYYY-MM}.parquet``."""

    def __init__(self, spark: SparkSession, root: str, nanosecond_timestamps: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.nanosecond_timestamps = nanosecond_timestamps

    def path(self, spec: SourceSpec, year_month: str) -> str:
        """Where the service's file for a month lives."""
        return f"{self.root}/{spec.file_name(year_month)}"

    def month_file(self, spec: SourceSpec, year_month: str) -> DataFrame:
        parse_year_month(year_month)
        path = self.path(spec, year_month)
        try:
            return self._timestamps_in_micros(self._read(path), spec)
        except MissingFile as exc:
            raise MissingFile(f"{spec.file_name(year_month)} is not delivered (looked at {path})") from exc

    def offered_months(self, spec: SourceSpec) -> list[str]:
        """Months for which the folder holds the service's file."""
        prefix = f"{spec.type}_tripdata_"
        names = [p.rsplit("/", 1)[-1] for p in LakeFileSystem(self.spark).glob(f"{self.root}/{prefix}*.parquet")]
        return sorted(n[len(prefix) : -len(".parquet")] for n in names)

    def delivered(self, spec: SourceSpec, months: Iterable[str] | None = None) -> DataFrame:
        wanted = self.offered_months(spec) if months is None else list(months)
        if not wanted:
            raise MissingFile(f"no {spec.type} files under {self.root}")
        frames = [self.month_file(spec, m).withColumn(FILE_MONTH, F.lit(m)) for m in wanted]
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


class OverlayDelivery(Delivery):
    """Files of ``first`` where it has them, else those of ``fallback``.

    Used for corrected re-deliveries: the corrections folder holds only the
    files that were re-sent.
    """

    def __init__(self, first: Delivery, fallback: Delivery):
        self.first = first
        self.fallback = fallback
        self.spark = fallback.spark

    def month_file(self, spec: SourceSpec, year_month: str) -> DataFrame:
        try:
            return self.first.month_file(spec, year_month)
        except MissingFile:
            return self.fallback.month_file(spec, year_month)

    def delivered(self, spec: SourceSpec, months: Iterable[str] | None = None) -> DataFrame:
        wanted = sorted({*self.first.months([spec]), *self.fallback.months([spec])}) if months is None else list(months)
        if not wanted:
            raise MissingFile(f"no {spec.type} files are delivered")
        frames = [self.month_file(spec, m).withColumn(FILE_MONTH, F.lit(m)) for m in wanted]
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Open Parquet lazily; the schema comes from the footers."""
    return spark.read.parquet(path)


def scan_months(delivery: Delivery, spec: SourceSpec, months: Iterable[str]) -> DataFrame:
    """One service's files for the chosen months as one table, each row tagged
    with ``source_file``, the name of the file it was delivered in."""
    df = delivery.delivered(spec, list(months))
    return df.withColumn(
        "source_file", F.format_string("%s_tripdata_%s.parquet", F.lit(spec.type), F.col(FILE_MONTH))
    ).drop(FILE_MONTH)
