"""The data lake: a raw zone of landed monthly files, catalog tables over it,
and the processed zone written by the monthly job.

Layout under the lake root::

    raw/{YYYY}/{type}/{type}_tripdata_{YYYY-MM}.parquet/   landed copy of one file
    replaced/...                                           earlier copies of re-landed files
    processed/all_rides_by_month/year_month=YYYY-MM/       processed_all_rides
    processed/quarantine_rejected_trips/year_month=.../    rows the cleaning drops
    processed/all_rides/                                   single-file export

Catalog tables live in one database per lake, so two lakes never share names.
"""

from __future__ import annotations

import re
import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.model import DEFAULT_SPECS, SourceSpec, parse_year_month
from ridelake.sources.delivery import FILE_MONTH, Delivery
from ridelake.sources.fs import LakeFileSystem

SUCCESS = "SUCCESS"
ERROR = "ERROR"

INGEST_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("year_month", T.StringType()),
        T.StructField("file", T.StringType()),
        T.StructField("target", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

PROCESSED_TABLE = "processed_all_rides"
PROCESSED_DIR = "processed/all_rides_by_month"
PROCESSED_DDL = "pickup_datetime TIMESTAMP_NTZ, type STRING, year_month STRING"
QUARANTINE_TABLE = "quarantine_rejected_trips"
QUARANTINE_DIR = "processed/quarantine_rejected_trips"
QUARANTINE_DDL = (
    "type STRING, pickup_datetime TIMESTAMP_NTZ, dropoff_datetime TIMESTAMP_NTZ, reason STRING, year_month STRING"
)
EXPORT_DIR = "processed/all_rides"

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


class LakeError(RuntimeError):
    """A lake step failed; the message names the file, table or column."""


class MissingTable(LakeError):
    """A catalog table the job needs is not registered or cannot be read."""


class ExportFailed(LakeError):
    """The single-file export did not produce exactly one part file."""


@dataclass(frozen=True)
class Landing:
    """Outcome of landing one monthly file."""
    type: str
    year_month: str
    file: str
    target: str
    status: str
    error: str | None


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _first_line(exc: Exception) -> str:
    message = (str(exc).strip().splitlines() or [type(exc).__name__])[0]
    return f"{type(exc).__name__}: {message}"


class Lake:
    """A lake rooted at ``root`` (any Hadoop path) with tables in ``database``."""

    def __init__(self, spark: SparkSession, root: str, database: str = "default"):
        if not _NAME.match(database):
            raise ValueError(f"bad database name {database!r}")
        self.spark = spark
        self.fs = LakeFileSystem(spark)
        self.root = self.fs.qualify(root.rstrip("/"))
        self.database = database
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {_sql_string(self.path('_catalog'))}"
        )

    # -- paths and names -------------------------------------------------
    def path(self, relative: str) -> str:
        """Full path of a lake-relative location."""
        return f"{self.root}/{relative}"

    def table_name(self, name: str) -> str:
        """Quoted name of a table in the lake's database."""
        if not _NAME.match(name):
            raise ValueError(f"bad table name {name!r}")
        return f"`{self.database}`.`{name}`"

    @staticmethod
    def raw_target(spec: SourceSpec, year_month: str) -> str:
        """Lake-relative landing path ``raw/{YYYY}/{type}/{file}``."""
        year, _ = parse_year_month(year_month)
        return f"raw/{year:04d}/{spec.type}/{spec.file_name(year_month)}"

    # -- landing -----------------------------------------------------------
    def land(self, delivery: Delivery, spec: SourceSpec, year_month: str) -> Landing:
        """Copy one monthly file, every row and column, into the raw zone."""
        return self.land_months(delivery, spec, [year_month])[0]

    def land_months(self, delivery: Delivery, spec: SourceSpec, months: Sequence[str]) -> list[Landing]:
        """Copy a service's files for several months into the raw zone, reading a delivered table once.

        The copy is written outside the raw zone and its rows are counted before
        it takes the place of an earlier one, so a failure leaves that one as it
        was. A replaced copy is moved to ``replaced/``, where it stays. A month
        of which a delivered table holds no row is not delivered.
        """
        staging = self.path(f"_landing/{uuid.uuid4().hex}")
        failed: dict[str, str] = {}
        try:
            seen = Observation(f"landed_{uuid.uuid4().hex}")
            if delivery.one_table:
                df = delivery.delivered(spec, months)
                rows = df.observe(seen, F.count(F.lit(1)).alias("rows"))
                if len(months) > 1:  # where months are mixed, each task would write a small file for every month
                    rows = rows.hint("rebalance", FILE_MONTH)
                rows.write.partitionBy(FILE_MONTH).parquet(staging)
            else:
                (year_month,) = months
                df = delivery.month_file(spec, year_month)
                df.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(f"{staging}/{FILE_MONTH}={year_month}")
            # The copy's schema is the source's, so no footer needs inferring to count it.
            written, landed = seen.get["rows"], self.spark.read.schema(df.schema).parquet(staging).count()
            if landed != written:
                failed = dict.fromkeys(months, f"landed {landed} of {written} rows")
            for year_month in [m for m in months if m not in failed]:
                copy = f"{staging}/{FILE_MONTH}={year_month}"
                if not self.fs.exists(copy):
                    failed[year_month] = f"MissingFile: {spec.file_name(year_month)} is not delivered"
                    continue
                try:
                    self._put_in_place(copy, self.raw_target(spec, year_month))
                except Exception as exc:  # the months already in place stay landed
                    failed[year_month] = _first_line(exc)
        except Exception as exc:  # one failed service must not stop the others
            failed = {**dict.fromkeys(months, _first_line(exc)), **failed}
        if self.fs.exists(staging):
            self.fs.delete_written_folder(staging)
        return [
            Landing(spec.type, m, spec.file_name(m), self.raw_target(spec, m), ERROR if m in failed else SUCCESS, failed.get(m))
            for m in months
        ]

    def _put_in_place(self, copy: str, relative: str) -> None:
        target, replaced = self.path(relative), self.path(f"replaced/{uuid.uuid4().hex}/{relative}")
        earlier = self.fs.exists(target)
        if earlier:
            self.fs.move(target, replaced)
        try:
            self.fs.move(copy, target)
        except Exception:
            if earlier:
                self.fs.move(replaced, target)
            raise

    def ingest(
        self,
        delivery: Delivery,
        months: Iterable[str],
        specs: Iterable[SourceSpec] = DEFAULT_SPECS,
        concurrent_files: int = 4,
    ) -> list[Landing]:
        """Land every service's file for every month; failures are reported, not raised.

        Services, and single files, are independent, so up to
        ``concurrent_files`` landing jobs run at once and small files do not
        leave the cluster idle between jobs.
        """
        months, specs = list(dict.fromkeys(months)), list(specs)
        groups = [months] if delivery.one_table and months else [[m] for m in months]
        with ThreadPoolExecutor(max_workers=max(1, concurrent_files)) as pool:
            done = pool.map(lambda job: self.land_months(delivery, *job), [(spec, group) for group in groups for spec in specs])
            landings = {(x.type, x.year_month): x for landed in done for x in landed}
        return [landings[spec.type, m] for m in months for spec in specs]

    def ingest_report(self, landings: Iterable[Landing]) -> DataFrame:
        """Landing outcomes as a DataFrame, one row per file."""
        rows = [(x.type, x.year_month, x.file, x.target, x.status, x.error) for x in landings]
        return self.spark.createDataFrame(rows, INGEST_REPORT_SCHEMA)

    # -- catalog -----------------------------------------------------------
    def register_table(
        self, name: str, relative: str, ddl: str | None = None, partition_by: tuple[str, ...] = ()
    ) -> str:
        """Create or replace an external Parquet table over a lake folder and
        refresh it, so queries by name see the current files."""
        qualified = self.table_name(name)
        self.spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        location = _sql_string(self.path(relative))
        if ddl is None:
            self.spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION {location}")
        else:
            partitioned = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
            self.spark.sql(f"CREATE TABLE {qualified} ({ddl}) USING parquet{partitioned} LOCATION {location}")
        if partition_by and self.fs.exists(self.path(relative)):
            self.spark.catalog.recoverPartitions(qualified)
        self.spark.catalog.refreshTable(qualified)
        return qualified

    def add_partitions(self, name: str, column: str, folders: dict[str, str]) -> None:
        """Give a partitioned table one partition for each value, read from the folder given for it."""
        if folders:
            parts = " ".join(f"PARTITION ({column} = {_sql_string(v)}) LOCATION {_sql_string(f)}" for v, f in folders.items())
            self.spark.sql(f"ALTER TABLE {self.table_name(name)} ADD {parts}")
            self.spark.catalog.refreshTable(self.table_name(name))

    def register_raw_tables(self, year_month: str, specs: Iterable[SourceSpec] = DEFAULT_SPECS) -> dict[str, str]:
        """Catalog tables ``raw_{type}`` over the landed files of one month.

        Each registration reads a footer for the table's schema; the tables are
        independent, so they are registered side by side.
        """
        specs = list(specs)
        with ThreadPoolExecutor(max_workers=max(1, len(specs))) as pool:
            names = pool.map(lambda spec: self.register_table(spec.raw_table, self.raw_target(spec, year_month)), specs)
            return dict(zip((spec.type for spec in specs), names))

    def scan_catalog(self, specs: Iterable[SourceSpec] = DEFAULT_SPECS) -> dict[str, DataFrame]:
        """Read the raw tables by name; a missing one fails naming it."""
        frames = {}
        for spec in specs:
            name = self.table_name(spec.raw_table)
            try:
                frames[spec.type] = self.spark.table(name)
            except AnalysisException as exc:
                raise MissingTable(f"raw table {name} cannot be read: {exc.getCondition()}") from exc
        return frames

    def table(self, name: str) -> DataFrame:
        """A lake table read by catalog name."""
        return self.spark.table(self.table_name(name))

    def has_table(self, name: str) -> bool:
        """Whether the lake's database holds the table."""
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    # -- processed zone ----------------------------------------------------
    def _ensure_partitioned_table(self, name: str, relative: str, ddl: str) -> str:
        qualified = self.table_name(name)
        if not self.has_table(name):
            self.register_table(name, relative, ddl, partition_by=("year_month",))
        return qualified

    def overwrite_month(self, name: str, relative: str, ddl: str, columns: list[str], df: DataFrame, year_month: str) -> str:
        """Replace exactly the ``year_month`` partition of a table with ``df``.

        A static partition overwrite: the month's old files go even when ``df``
        is empty, other months are untouched, and rerunning a stopped run gives
        the same result. The rows are narrow (a few columns of much wider
        source rows), so writing them from every scan task would leave many
        tiny files; the ``REBALANCE`` hint adds one shuffle whose partitions
        adaptive execution sizes to the advisory partition size, so the month
        gets a few well-sized files.
        """
        parse_year_month(year_month)
        qualified = self._ensure_partitioned_table(name, relative, ddl)
        view = f"month_rows_{uuid.uuid4().hex}"
        df.select(*columns).createOrReplaceTempView(view)
        try:
            self.spark.sql(
                f"INSERT OVERWRITE TABLE {qualified} PARTITION (year_month = {_sql_string(year_month)}) "
                f"SELECT /*+ REBALANCE */ {', '.join(columns)} FROM {view}"
            )
        finally:
            self.spark.catalog.dropTempView(view)
        self.spark.catalog.refreshTable(qualified)
        return qualified

    def write_rides_month(self, rides: DataFrame, year_month: str) -> str:
        """Replace one month of ``processed_all_rides`` with these rides."""
        return self.overwrite_month(
            PROCESSED_TABLE, PROCESSED_DIR, PROCESSED_DDL, ["pickup_datetime", "type"], rides, year_month
        )

    def write_quarantine_month(self, rejected: DataFrame, year_month: str) -> str:
        """Replace one month of the quarantine table with these rejected rows."""
        return self.overwrite_month(
            QUARANTINE_TABLE,
            QUARANTINE_DIR,
            QUARANTINE_DDL,
            ["type", "pickup_datetime", "dropoff_datetime", "reason"],
            rejected,
            year_month,
        )

    def export_single_file(self, df: DataFrame, relative_folder: str, filename: str) -> str:
        """Replace a folder with exactly one Parquet file named ``filename``.

        The rows are shuffled into one partition (so upstream scans stay
        parallel) and written with Spark's overwrite; the one part file is then
        renamed and the commit marker removed. Meant for small outputs: one file
        means one writing task.
        """
        if "/" in filename or not filename.endswith(".parquet"):
            raise ValueError(f"bad export file name {filename!r}")
        folder = self.path(relative_folder)
        df.repartition(1).write.mode("overwrite").parquet(folder)
        written = self.fs.list_files(folder)
        parts = [p for p, _ in written if p.rsplit("/", 1)[-1].startswith("part-")]
        if len(parts) != 1:
            raise ExportFailed(f"expected one part file in {folder}, found {len(parts)}")
        final = f"{folder}/{filename}"
        self.fs.rename(parts[0], final)
        self.fs.drop_checksum(final)
        self.fs.delete_written_file(f"{folder}/_SUCCESS")
        return final


def write_rides(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write rides as Parquet in parallel, replacing the folder."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
