"""Lake jobs run end to end on a fresh lake.

Each function builds an empty lake in a new folder under the session's shared
checkpoint folder, runs the job against the delivered tables in
``tables_dir`` and returns what the job leaves behind, read back. The lake
stays on disk so the returned DataFrame can be read later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.model import DEFAULT_SPECS, Period
from ridelake.operators import cleaning, reports
from ridelake.plans import monthly, summaries
from ridelake.plans.month_queries import REPORT_MONTH, RIDE_KPIS_SQL
from ridelake.plans.trip_sql import JUDGED_TRIPS_SQL, KEPT_RIDES_SQL, TRIP_COLUMNS_SQL
from ridelake.plans.workspace import new_lake
from ridelake.sources import inventory
from ridelake.sources.delivery import TableDelivery
from ridelake.sources.lake import EXPORT_DIR, PROCESSED_TABLE

DASHBOARD_MONTH = "2024-03"


def _delivery(spark: SparkSession, tables_dir: str) -> TableDelivery:
    delivery = TableDelivery(spark, tables_dir)
    delivery.resolve(DEFAULT_SPECS)
    return delivery


INGEST_MONTH_SQL = """
SELECT type, '2024-01' AS year_month, type || '_tripdata_2024-01.parquet' AS file,
       'raw/2024/' || type || '/' || type || '_tripdata_2024-01.parquet' AS target,
       'SUCCESS' AS status, CAST(NULL AS VARCHAR) AS error
FROM (VALUES ('yellow'), ('green'), ('fhv'), ('fhvhv')) AS t(type)
"""


def ingest_month(spark: SparkSession, tables_dir: str, year_month: str = REPORT_MONTH) -> DataFrame:
    """Land the month's four files in the raw zone; one outcome row per file."""
    lake = new_lake(spark, "ingest-month")
    return monthly.ingest_month(lake, _delivery(spark, tables_dir), year_month)


INGEST_ALL_MONTHS_SQL = """
WITH files AS (
    SELECT DISTINCT 'yellow' AS type, file_month FROM yellow_trips
    UNION ALL SELECT DISTINCT 'green', file_month FROM green_trips
    UNION ALL SELECT DISTINCT 'fhv', file_month FROM fhv_trips
    UNION ALL SELECT DISTINCT 'fhvhv', file_month FROM fhvhv_trips
)
SELECT type, file_month AS year_month, type || '_tripdata_' || file_month || '.parquet' AS file,
       'raw/' || substr(file_month, 1, 4) || '/' || type || '/' || type || '_tripdata_' || file_month || '.parquet' AS target,
       'SUCCESS' AS status, CAST(NULL AS VARCHAR) AS error
FROM files
"""


def ingest_all_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every service's file for every delivered month in one batch."""
    lake = new_lake(spark, "ingest-all")
    delivery = _delivery(spark, tables_dir)
    return monthly.ingest_months(lake, delivery, delivery.months(DEFAULT_SPECS))


REGISTER_RAW_TABLES_SQL = """
SELECT 'raw_yellow' AS table_name, 'yellow' AS type, count(*) AS rows, 15 AS columns FROM yellow_trips WHERE file_month = '2024-01'
UNION ALL SELECT 'raw_green', 'green', count(*), 15 FROM green_trips WHERE file_month = '2024-01'
UNION ALL SELECT 'raw_fhv', 'fhv', count(*), 7 FROM fhv_trips WHERE file_month = '2024-01'
UNION ALL SELECT 'raw_fhvhv', 'fhvhv', count(*), 16 FROM fhvhv_trips WHERE file_month = '2024-01'
"""


def register_raw_tables(spark: SparkSession, tables_dir: str, year_month: str = REPORT_MONTH) -> DataFrame:
    """Land the month, register ``raw_{type}`` tables over it and read them back by name."""
    lake = new_lake(spark, "register-raw")
    monthly.require_landed(lake.ingest(_delivery(spark, tables_dir), [year_month]))
    return monthly.register_raw_tables(lake, year_month)


def profile_file_sizes(spark: SparkSession, tables_dir: str, year_month: str = REPORT_MONTH) -> DataFrame:
    """Stored size of every landed raw data file of the month."""
    lake = new_lake(spark, "file-sizes")
    monthly.require_landed(lake.ingest(_delivery(spark, tables_dir), [year_month]))
    return inventory.file_sizes(spark, lake.root, f"raw/{year_month[:4]}")


def lake_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, rows and bytes per service and month after landing every month."""
    lake = new_lake(spark, "inventory")
    delivery = _delivery(spark, tables_dir)
    monthly.require_landed(lake.ingest(delivery, delivery.months(DEFAULT_SPECS)))
    return inventory.raw_zone_inventory(spark, lake.root)


def lake_schema_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After landing every month, each landed file's columns as its Parquet footers store them."""
    lake = new_lake(spark, "schema-profile")
    delivery = _delivery(spark, tables_dir)
    monthly.require_landed(lake.ingest(delivery, delivery.months(DEFAULT_SPECS)))
    return inventory.raw_zone_schemas(spark, lake.root)


PROFILE_SCHEMAS_SQL = TRIP_COLUMNS_SQL + """
SELECT type || '_tripdata_2024-01.parquet' AS file,
       CAST(row_number() OVER (PARTITION BY type ORDER BY column_index) AS INTEGER) AS position,
       column_name, data_type
FROM trip_columns
"""


def profile_schemas(spark: SparkSession, tables_dir: str, year_month: str = REPORT_MONTH) -> DataFrame:
    """Columns of each service's month file, in stored order, with Spark type names."""
    delivery = _delivery(spark, tables_dir)
    files = [(spec.file_name(year_month), delivery.month_file(spec, year_month)) for spec in DEFAULT_SPECS]
    return inventory.schema_profile(spark, files)


VALIDATE_SOURCES_SQL = TRIP_COLUMNS_SQL + """
, expected(type, role, expected_column) AS (
    VALUES ('yellow', 'pickup', 'tpep_pickup_datetime'), ('yellow', 'dropoff', 'tpep_dropoff_datetime'),
           ('green', 'pickup', 'lpep_pickup_datetime'), ('green', 'dropoff', 'lpep_dropoff_datetime'),
           ('fhv', 'pickup', 'pickup_datetime'), ('fhv', 'dropoff', 'dropOff_datetime'),
           ('fhvhv', 'pickup', 'pickup_datetime'), ('fhvhv', 'dropoff', 'dropoff_datetime')
)
SELECT e.type, e.role, e.expected_column, c.column_name IS NOT NULL AS present, c.data_type,
       COALESCE(c.data_type IN ('timestamp_ntz', 'timestamp', 'string'), FALSE) AS ok
FROM expected e
LEFT JOIN trip_columns c ON c.type = e.type AND lower(c.column_name) = lower(e.expected_column)
"""


def validate_sources(spark: SparkSession, tables_dir: str, year_month: str = REPORT_MONTH) -> DataFrame:
    """Whether each service's pickup and dropoff columns have a usable type; fails naming any that is missing."""
    delivery = _delivery(spark, tables_dir)
    sources = [(spec, delivery.month_file(spec, year_month)) for spec in DEFAULT_SPECS]
    return cleaning.validate_sources(spark, sources, types_too=False)


# -- the processed table -------------------------------------------------------

RUN_MONTH_SQL = JUDGED_TRIPS_SQL + """
SELECT pickup AS pickup_datetime, type, file_month AS year_month FROM judged WHERE file_month = '2024-01' AND kept
"""


def run_month(spark: SparkSession, tables_dir: str, year_month: str = REPORT_MONTH) -> DataFrame:
    """The monthly refresh on an empty lake; returns ``processed_all_rides``."""
    lake = new_lake(spark, "run-month")
    return monthly.run_month(lake, _delivery(spark, tables_dir), year_month)


RERUN_MONTH_SQL = JUDGED_TRIPS_SQL + """
SELECT pickup AS pickup_datetime, type, file_month AS year_month FROM judged
WHERE file_month IN ('2024-01', '2024-02') AND kept
"""


def rerun_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """January twice, then February: each month is held once."""
    lake = new_lake(spark, "rerun-month")
    delivery = _delivery(spark, tables_dir)
    for year_month in ("2024-01", "2024-01", "2024-02"):
        monthly.run_month(lake, delivery, year_month)
    return lake.table(PROCESSED_TABLE)


BACKFILL_MONTHS_SQL = JUDGED_TRIPS_SQL + """
SELECT pickup AS pickup_datetime, type, file_month AS year_month FROM judged WHERE kept
"""


def backfill_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly refresh for every delivered month: the full processed table."""
    lake = new_lake(spark, "backfill")
    return monthly.backfill(lake, _delivery(spark, tables_dir))


TRANSFORM_MONTH_SQL = JUDGED_TRIPS_SQL + """
SELECT pickup AS pickup_datetime, type FROM judged WHERE file_month = '2024-01' AND kept
"""


def transform_month(spark: SparkSession, tables_dir: str, year_month: str = REPORT_MONTH) -> DataFrame:
    """Land and register the month, then clean from the raw tables by name into one named file."""
    lake = new_lake(spark, "transform")
    monthly.require_landed(lake.ingest(_delivery(spark, tables_dir), [year_month]))
    lake.register_raw_tables(year_month)
    return monthly.transform_month(lake, year_month)


EXPORT_SINGLE_FILE_SQL = TRANSFORM_MONTH_SQL


def export_single_file(spark: SparkSession, tables_dir: str, year_month: str = REPORT_MONTH) -> DataFrame:
    """The month's combined rides exported as exactly one Parquet file with a fixed name."""
    lake = new_lake(spark, "export")
    period = Period.month(year_month)
    delivery = _delivery(spark, tables_dir)
    sources = [(spec, delivery.month_file(spec, year_month)) for spec in DEFAULT_SPECS]
    rides = cleaning.unify_trips(sources, period)
    final = lake.export_single_file(rides, EXPORT_DIR, f"final_all_rides_{period.compact_label}.parquet")
    return spark.read.parquet(final)


RIDES_BY_TYPE_SQL_SQL = JUDGED_TRIPS_SQL + """
SELECT type, CAST(count(*) AS BIGINT) AS rides FROM judged WHERE file_month = '2024-01' AND kept
GROUP BY type ORDER BY rides DESC, type
"""


def rides_by_type_sql(spark: SparkSession, tables_dir: str, year_month: str = REPORT_MONTH) -> DataFrame:
    """After the monthly refresh, the dashboard's SQL over ``processed_all_rides``."""
    lake = new_lake(spark, "dashboard")
    monthly.run_month(lake, _delivery(spark, tables_dir), year_month)
    return reports.rides_by_type_sql(spark, lake.table_name(PROCESSED_TABLE))


RIDES_BY_TYPE_SQL_MONTH_SQL = JUDGED_TRIPS_SQL + """
SELECT type, CAST(count(*) AS BIGINT) AS rides FROM judged WHERE file_month = '2024-03' AND kept
GROUP BY type ORDER BY rides DESC, type
"""


def rides_by_type_sql_month(spark: SparkSession, tables_dir: str, year_month: str = DASHBOARD_MONTH) -> DataFrame:
    """After a backfill, the dashboard's SQL restricted to one month's partition."""
    lake = new_lake(spark, "dashboard-month")
    monthly.backfill(lake, _delivery(spark, tables_dir))
    return reports.rides_by_type_sql(spark, lake.table_name(PROCESSED_TABLE), year_month)


DASHBOARD_KPIS_SQL = RIDE_KPIS_SQL


def dashboard_kpis(spark: SparkSession, tables_dir: str, year_month: str = REPORT_MONTH) -> DataFrame:
    """After a backfill, the month's total rides and top service from its partition of ``processed_all_rides``."""
    lake = new_lake(spark, "dashboard-kpis")
    monthly.backfill(lake, _delivery(spark, tables_dir))
    return reports.ride_kpis(reports.rides_by_type_sql(spark, lake.table_name(PROCESSED_TABLE), year_month))


QUARANTINE_REJECTED_TRIPS_SQL = JUDGED_TRIPS_SQL + """
SELECT type, pickup AS pickup_datetime, dropoff AS dropoff_datetime, reason
FROM judged WHERE file_month = '2024-01' AND reason IS NOT NULL
"""


def quarantine_rejected_trips(spark: SparkSession, tables_dir: str, year_month: str = REPORT_MONTH) -> DataFrame:
    """Every row the month's cleaning drops, with its reason, in the quarantine table."""
    lake = new_lake(spark, "quarantine")
    table = monthly.quarantine_month(lake, _delivery(spark, tables_dir), year_month)
    return table.select("type", "pickup_datetime", "dropoff_datetime", "reason")


# The exact figures that the stored summaries estimate, with all durations in order.
PERIOD_FIGURES_SQL = KEPT_RIDES_SQL + """
, months AS (
    SELECT strftime(m, '%Y-%m') AS month FROM (
        SELECT unnest(generate_series(min(file_month || '-01')::TIMESTAMP, max(file_month || '-01')::TIMESTAMP, INTERVAL 1 MONTH)) AS m FROM located)
), periods AS (
    SELECT a.month AS from_month, b.month AS to_month FROM months a JOIN months b ON a.month <= b.month
), durations AS (
    SELECT *, date_diff('microsecond', pickup, dropoff) / 1e6 AS seconds FROM rides
)
SELECT type, from_month, to_month, count(*) AS rides,
       count(DISTINCT (pickup_location, dropoff_location)) FILTER (pickup_location IS NOT NULL AND dropoff_location IS NOT NULL) AS routes,
       list(seconds ORDER BY seconds) AS seconds
FROM durations JOIN periods ON file_month BETWEEN from_month AND to_month GROUP BY ALL
"""


def period_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides, distinct routes and typical durations per service for every period of months, from
    summaries of single months. The last month is added to those stored before it."""
    lake, delivery = new_lake(spark, "period-summaries"), _delivery(spark, tables_dir)
    months = delivery.months()
    for added in filter(None, (months[:-1], months[-1:])):
        summaries.store_month_summaries(lake, delivery, added)
    return summaries.summarise_all_periods(lake)
