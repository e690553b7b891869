"""Reports on one delivered month (January 2024 unless another is given).

Each function takes a session and the folder holding the delivered tables
(``yellow_trips``, ``green_trips``, ``fhv_trips``, ``fhvhv_trips``, each with a
``file_month`` column) and returns a lazy DataFrame. The ``*_SQL`` constants
state the same results in DuckDB SQL over those tables, for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.model import DEFAULT_SPECS, FHV, FHVHV, GREEN, YELLOW, Period, SourceSpec, month_range, spec_for
from ridelake.operators import cleaning, previews, quality, reports
from ridelake.plans.trip_sql import JUDGED_TRIPS_SQL
from ridelake.sources.delivery import TableDelivery, scan_months as scan_month_files

REPORT_MONTH = "2024-01"


def _month_sources(spark: SparkSession, tables_dir: str, year_month: str = REPORT_MONTH):
    delivery = TableDelivery(spark, tables_dir)
    delivery.resolve(DEFAULT_SPECS)
    return [(spec, delivery.month_file(spec, year_month)) for spec in DEFAULT_SPECS]


def _month_rides(spark: SparkSession, tables_dir: str, year_month: str = REPORT_MONTH) -> DataFrame:
    return cleaning.unify_trips(_month_sources(spark, tables_dir, year_month), Period.month(year_month))


# -- the combined table and its counts -----------------------------------------

UNIFY_TRIPS_SQL = JUDGED_TRIPS_SQL + """
SELECT pickup AS pickup_datetime, type FROM judged WHERE file_month = '2024-01' AND kept
"""


def unify_trips(spark: SparkSession, tables_dir: str, year_month: str = REPORT_MONTH) -> DataFrame:
    """Kept rides of the month's four files as (pickup_datetime, type)."""
    return _month_rides(spark, tables_dir, year_month)


CLEANING_SUMMARY_SQL = JUDGED_TRIPS_SQL + """
SELECT type || '_tripdata_2024-01.parquet' AS file, type,
       CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) - count_if(kept) AS BIGINT) AS dropped_rows,
       CAST(count_if(inverted) AS BIGINT) AS dropoff_before_pickup,
       CAST(count_if(kept) AS BIGINT) AS summary_rows
FROM judged WHERE file_month = '2024-01' GROUP BY type
"""


def cleaning_summary(spark: SparkSession, tables_dir: str, year_month: str = REPORT_MONTH) -> DataFrame:
    """Per service file of the month: all rows, dropped, inverted, kept."""
    return quality.cleaning_summary(_month_sources(spark, tables_dir, year_month), Period.month(year_month), year_month)


RIDES_BY_TYPE_SQL = JUDGED_TRIPS_SQL + """
SELECT type, CAST(count(*) AS BIGINT) AS rides FROM judged WHERE file_month = '2024-01' AND kept
GROUP BY type ORDER BY rides DESC, type
"""


def rides_by_type(spark: SparkSession, tables_dir: str, year_month: str = REPORT_MONTH) -> DataFrame:
    """Services ranked by kept rides in the month."""
    return reports.rides_by_type(_month_rides(spark, tables_dir, year_month))


TOP_TYPE_REPORT_SQL = JUDGED_TRIPS_SQL + """
SELECT type, rides, format('Top taxi type (Jan 2024): ''{}'' --- {:,} rides', type, rides) AS headline
FROM (SELECT type, CAST(count(*) AS BIGINT) AS rides FROM judged WHERE file_month = '2024-01' AND kept GROUP BY type)
ORDER BY rides DESC, type LIMIT 1
"""


def top_type_report(spark: SparkSession, tables_dir: str, year_month: str = REPORT_MONTH) -> DataFrame:
    """The service with most kept rides and a one-line headline."""
    counts = reports.rides_by_type(_month_rides(spark, tables_dir, year_month))
    return reports.top_type_report(counts, Period.month(year_month).label)


RIDE_KPIS_SQL = JUDGED_TRIPS_SQL + """
, counts AS (SELECT type, count(*) AS rides FROM judged WHERE file_month = '2024-01' AND kept GROUP BY type)
SELECT CAST(COALESCE((SELECT sum(rides) FROM counts), 0) AS BIGINT) AS total_rides,
       (SELECT type FROM counts ORDER BY rides DESC, type LIMIT 1) AS top_type
"""


def ride_kpis(spark: SparkSession, tables_dir: str, year_month: str = REPORT_MONTH) -> DataFrame:
    """One row: the month's total kept rides and the top service."""
    return reports.ride_kpis(reports.rides_by_type(_month_rides(spark, tables_dir, year_month)))


LABEL_REPORT_SQL = JUDGED_TRIPS_SQL + """
SELECT type AS "Taxi Type", CAST(count(*) AS BIGINT) AS "Rides" FROM judged WHERE file_month = '2024-01' AND kept
GROUP BY type ORDER BY 2 DESC, 1
"""


def label_report(spark: SparkSession, tables_dir: str, year_month: str = REPORT_MONTH) -> DataFrame:
    """The ranking with display labels ``Taxi Type`` and ``Rides``."""
    return reports.label_report(reports.rides_by_type(_month_rides(spark, tables_dir, year_month)))


TYPE_SHARE_SQL = JUDGED_TRIPS_SQL + """
, counts AS (SELECT type, CAST(count(*) AS BIGINT) AS rides FROM judged WHERE file_month = '2024-01' AND kept GROUP BY type)
SELECT type, rides, rides / sum(rides) OVER () AS share FROM counts
"""


def type_share(spark: SparkSession, tables_dir: str, year_month: str = REPORT_MONTH) -> DataFrame:
    """Each service's share of the month's kept rides."""
    counts = _month_rides(spark, tables_dir, year_month).groupBy("type").agg(F.count(F.lit(1)).alias("rides"))
    return reports.type_share(counts)


DAILY_RIDES_BY_TYPE_SQL = JUDGED_TRIPS_SQL + """
SELECT CAST(pickup AS DATE) AS pickup_date, type, CAST(count(*) AS BIGINT) AS rides
FROM judged WHERE file_month = '2024-01' AND kept GROUP BY ALL
"""


def daily_rides_by_type(spark: SparkSession, tables_dir: str, year_month: str = REPORT_MONTH) -> DataFrame:
    """Kept rides per pickup day and service."""
    return reports.rides_by_day(_month_rides(spark, tables_dir, year_month))


HOURLY_RIDES_BY_TYPE_SQL = JUDGED_TRIPS_SQL + """
SELECT CAST(hour(pickup) AS INTEGER) AS pickup_hour, type, CAST(count(*) AS BIGINT) AS rides
FROM judged WHERE file_month = '2024-01' AND kept GROUP BY ALL
"""


def hourly_rides_by_type(spark: SparkSession, tables_dir: str, year_month: str = REPORT_MONTH) -> DataFrame:
    """Kept rides per pickup hour of day and service."""
    return reports.rides_by_hour(_month_rides(spark, tables_dir, year_month))


RIDES_BY_TYPE_QUARTER_SQL = """
WITH delivered AS (
    SELECT 'yellow' AS type, file_month, tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff FROM yellow_trips
    UNION ALL SELECT 'green', file_month, lpep_pickup_datetime, lpep_dropoff_datetime FROM green_trips
    UNION ALL SELECT 'fhv', file_month, pickup_datetime, dropOff_datetime FROM fhv_trips
    UNION ALL SELECT 'fhvhv', file_month, pickup_datetime, dropoff_datetime FROM fhvhv_trips
)
SELECT type, CAST(count(*) AS BIGINT) AS rides FROM delivered
WHERE file_month IN ('2024-01', '2024-02', '2024-03') AND pickup IS NOT NULL AND dropoff IS NOT NULL
  AND pickup >= TIMESTAMP '2024-01-01 00:00:00' AND pickup < TIMESTAMP '2024-04-01 00:00:00' AND dropoff >= pickup
GROUP BY type ORDER BY rides DESC, type
"""


def rides_by_type_quarter(
    spark: SparkSession, tables_dir: str, first: str = "2024-01", last: str = "2024-03"
) -> DataFrame:
    """Services ranked over a quarter: three monthly files cleaned with the
    quarter's window, so a late-delivered row of an earlier month counts."""
    delivery = TableDelivery(spark, tables_dir)
    delivery.resolve(DEFAULT_SPECS)
    months = month_range(first, last)
    sources = [(spec, delivery.delivered(spec, months).drop("file_month")) for spec in DEFAULT_SPECS]
    return reports.rides_by_type(cleaning.unify_trips(sources, Period.months(first, last)))


# -- previews ------------------------------------------------------------------

PREVIEW_HEAD_RIDES_SQL = JUDGED_TRIPS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY pickup, type) AS INTEGER) AS row_number, pickup AS pickup_datetime, type
FROM judged WHERE file_month = '2024-01' AND kept ORDER BY pickup, type LIMIT 5
"""


def preview_head_rides(spark: SparkSession, tables_dir: str, year_month: str = REPORT_MONTH) -> DataFrame:
    """First five combined rides by pickup time, then type."""
    return previews.preview_head(_month_rides(spark, tables_dir, year_month), ["pickup_datetime", "type"])


PREVIEW_TAIL_SQL = JUDGED_TRIPS_SQL + """
, last_rows AS (SELECT pickup, type FROM judged WHERE file_month = '2024-01' AND kept
                ORDER BY pickup DESC, type DESC LIMIT 5)
SELECT CAST(row_number() OVER (ORDER BY pickup, type) AS INTEGER) AS row_number, pickup AS pickup_datetime, type
FROM last_rows
"""


def preview_tail(spark: SparkSession, tables_dir: str, year_month: str = REPORT_MONTH) -> DataFrame:
    """Last five combined rides by pickup time, oldest of them first."""
    return previews.preview_tail(_month_rides(spark, tables_dir, year_month), ["pickup_datetime", "type"])


PREVIEW_SOURCES_SQL = JUDGED_TRIPS_SQL + """
SELECT type, CAST(row_number() OVER (PARTITION BY type ORDER BY pickup NULLS LAST, dropoff NULLS LAST) AS INTEGER)
       AS row_number, pickup AS pickup_datetime, dropoff AS dropoff_datetime
FROM judged WHERE file_month = '2024-01'
QUALIFY row_number <= 5
"""


def preview_sources(spark: SparkSession, tables_dir: str, year_month: str = REPORT_MONTH) -> DataFrame:
    """First five rows of each service's month file by pickup then dropoff."""
    return previews.preview_sources(_month_sources(spark, tables_dir, year_month))


# -- one service's kept rows, every column -------------------------------------

_RULE = (
    "file_month = '2024-01' AND {p} IS NOT NULL AND {d} IS NOT NULL AND {p} >= TIMESTAMP '2024-01-01 00:00:00' "
    "AND {p} < TIMESTAMP '2024-02-01 00:00:00' AND {d} >= {p}"
)
CLEAN_YELLOW_TRIPS_SQL = "SELECT * EXCLUDE (file_month) FROM yellow_trips WHERE " + _RULE.format(
    p="tpep_pickup_datetime", d="tpep_dropoff_datetime"
)
CLEAN_GREEN_TRIPS_SQL = "SELECT * EXCLUDE (file_month) FROM green_trips WHERE " + _RULE.format(
    p="lpep_pickup_datetime", d="lpep_dropoff_datetime"
)
CLEAN_FHV_TRIPS_SQL = "SELECT * EXCLUDE (file_month) FROM fhv_trips WHERE " + _RULE.format(
    p="pickup_datetime", d="dropOff_datetime"
)
CLEAN_FHVHV_TRIPS_SQL = "SELECT * EXCLUDE (file_month) FROM fhvhv_trips WHERE " + _RULE.format(
    p="pickup_datetime", d="dropoff_datetime"
)


def _clean_service(spark: SparkSession, tables_dir: str, spec: SourceSpec, year_month: str) -> DataFrame:
    month_file = TableDelivery(spark, tables_dir).month_file(spec, year_month)
    return cleaning.clean_trips(month_file, spec, Period.month(year_month))


def clean_yellow_trips(spark: SparkSession, tables_dir: str, year_month: str = REPORT_MONTH) -> DataFrame:
    """Yellow rows of the month's file that pass the cleaning, all columns."""
    return _clean_service(spark, tables_dir, YELLOW, year_month)


def clean_green_trips(spark: SparkSession, tables_dir: str, year_month: str = REPORT_MONTH) -> DataFrame:
    """Green rows of the month's file that pass the cleaning, all columns."""
    return _clean_service(spark, tables_dir, GREEN, year_month)


def clean_fhv_trips(spark: SparkSession, tables_dir: str, year_month: str = REPORT_MONTH) -> DataFrame:
    """For-hire rows of the month's file that pass the cleaning, all columns."""
    return _clean_service(spark, tables_dir, FHV, year_month)


def clean_fhvhv_trips(spark: SparkSession, tables_dir: str, year_month: str = REPORT_MONTH) -> DataFrame:
    """High-volume for-hire rows of the month's file that pass the cleaning, all columns."""
    return _clean_service(spark, tables_dir, FHVHV, year_month)


SCAN_MONTHS_SQL = """
SELECT * EXCLUDE (file_month), 'fhvhv_tripdata_' || file_month || '.parquet' AS source_file
FROM fhvhv_trips WHERE file_month IN ('2024-01', '2024-02', '2024-03')
"""


def scan_months(
    spark: SparkSession, tables_dir: str, type_: str = "fhvhv", months: tuple[str, ...] = ("2024-01", "2024-02", "2024-03")
) -> DataFrame:
    """One service's files for the chosen months as one table with ``source_file``."""
    return scan_month_files(TableDelivery(spark, tables_dir), spec_for(type_), months)
