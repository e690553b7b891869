"""Reports and audits over every delivered month at once.

Each service table is scanned once; every row is judged by the window of its
own file's month (derived from ``file_month``), and grouping by that month
keeps the shuffled data to a few partial rows per task. No per-month loop runs
on the driver, so the work grows with the data, not with the number of months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.model import DEFAULT_SPECS, FHV, FHVHV, Period, month_range
from ridelake.operators import demand, quality, reports, rides, travel, zones
from ridelake.plans.trip_sql import JUDGED_TRIPS_SQL, KEPT_RIDES_SQL, TRIP_COLUMNS_SQL
from ridelake.sources.delivery import TableDelivery


def _delivered_sources(spark: SparkSession, tables_dir: str, specs=DEFAULT_SPECS):
    delivery = TableDelivery(spark, tables_dir)
    delivery.resolve(specs)
    return [(spec, delivery.delivered(spec)) for spec in specs]


CLEANING_SUMMARY_ALL_MONTHS_SQL = JUDGED_TRIPS_SQL + """
SELECT type || '_tripdata_' || file_month || '.parquet' AS file, type, file_month AS year_month,
       CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) - count_if(kept) AS BIGINT) AS dropped_rows,
       CAST(count_if(inverted) AS BIGINT) AS dropoff_before_pickup,
       CAST(count_if(kept) AS BIGINT) AS summary_rows
FROM judged GROUP BY type, file_month
"""


def cleaning_summary_all_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaning counts for every service file of every delivered month."""
    return quality.cleaning_summary_by_month(_delivered_sources(spark, tables_dir))


RIDES_BY_TYPE_BY_MONTH_SQL = JUDGED_TRIPS_SQL + """
SELECT file_month AS year_month, type, CAST(count(*) AS BIGINT) AS rides FROM judged WHERE kept
GROUP BY ALL ORDER BY year_month, rides DESC, type
"""


def rides_by_type_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept rides per service for every delivered month."""
    return reports.rides_by_type_by_month(reports.kept_counts_by_month(_delivered_sources(spark, tables_dir)))


TOP_TYPE_BY_MONTH_SQL = JUDGED_TRIPS_SQL + """
, counts AS (SELECT file_month AS year_month, type, CAST(count(*) AS BIGINT) AS rides FROM judged WHERE kept GROUP BY ALL)
SELECT year_month, type, rides FROM counts
QUALIFY row_number() OVER (PARTITION BY year_month ORDER BY rides DESC, type) = 1
"""


def top_type_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The service with most kept rides in each delivered month."""
    return reports.top_type_by_month(reports.kept_counts_by_month(_delivered_sources(spark, tables_dir)))


KPIS_BY_MONTH_SQL = JUDGED_TRIPS_SQL + """
, counts AS (SELECT file_month AS year_month, type, count_if(kept) AS rides FROM judged GROUP BY ALL)
SELECT year_month, CAST(sum(rides) AS BIGINT) AS total_rides,
       arg_min(type, (-rides, type)) FILTER (WHERE rides > 0) AS top_type
FROM counts GROUP BY year_month
"""


def kpis_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total kept rides and top service for every delivered month."""
    return reports.kpis_by_month(reports.kept_counts_by_month(_delivered_sources(spark, tables_dir)))


MONTHLY_RIDE_TREND_SQL = JUDGED_TRIPS_SQL + """
, counts AS (SELECT type, file_month AS year_month, CAST(count(*) AS BIGINT) AS rides FROM judged WHERE kept GROUP BY ALL)
SELECT c.type, c.year_month, c.rides, p.rides AS prev_rides, c.rides - p.rides AS change,
       (c.rides - p.rides) / p.rides AS pct_change
FROM counts c LEFT JOIN counts p
  ON p.type = c.type AND p.year_month = strftime(CAST(c.year_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
"""


def monthly_ride_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month change in kept rides per service."""
    return reports.monthly_trend(reports.kept_counts_by_month(_delivered_sources(spark, tables_dir)))


DROP_REASONS_SQL = JUDGED_TRIPS_SQL + """
SELECT type, file_month AS year_month, reason, CAST(count(*) AS BIGINT) AS rows
FROM judged WHERE reason IS NOT NULL GROUP BY ALL
"""


def drop_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dropped rows of each service file broken down by first failing reason."""
    return quality.drop_reasons_by_month(_delivered_sources(spark, tables_dir))


STRAY_MONTH_ROWS_SQL = JUDGED_TRIPS_SQL + """
SELECT type, file_month AS year_month, strftime(pickup, '%Y-%m') AS pickup_month, CAST(count(*) AS BIGINT) AS rows
FROM judged
WHERE pickup IS NOT NULL
  AND (pickup < CAST(file_month || '-01' AS TIMESTAMP) OR pickup >= CAST(file_month || '-01' AS TIMESTAMP) + INTERVAL 1 MONTH)
GROUP BY ALL
"""


def stray_month_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows delivered in one month's file whose pickup falls in another month."""
    return quality.stray_month_rows(_delivered_sources(spark, tables_dir))


DUPLICATE_ROWS_AUDIT_SQL = """
WITH copies AS (
    SELECT 'yellow' AS type, file_month, n FROM (SELECT *, count(*) AS n FROM yellow_trips GROUP BY ALL)
    UNION ALL SELECT 'green', file_month, n FROM (SELECT *, count(*) AS n FROM green_trips GROUP BY ALL)
    UNION ALL SELECT 'fhv', file_month, n FROM (SELECT *, count(*) AS n FROM fhv_trips GROUP BY ALL)
    UNION ALL SELECT 'fhvhv', file_month, n FROM (SELECT *, count(*) AS n FROM fhvhv_trips GROUP BY ALL)
)
SELECT type, file_month AS year_month, CAST(sum(n) AS BIGINT) AS total_rows, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS duplicate_rows
FROM copies GROUP BY type, file_month
"""


def duplicate_rows_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeated rows in each service file."""
    return quality.duplicate_rows_audit(_delivered_sources(spark, tables_dir))


NULL_PROFILE_SQL = """
WITH nulls AS (
    SELECT 'yellow' AS type, column_name, null_rows FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE (file_month))) FROM yellow_trips)
        ON COLUMNS(*) INTO NAME column_name VALUE null_rows)
    UNION ALL SELECT 'green', column_name, null_rows FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE (file_month))) FROM green_trips)
        ON COLUMNS(*) INTO NAME column_name VALUE null_rows)
    UNION ALL SELECT 'fhv', column_name, null_rows FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE (file_month))) FROM fhv_trips)
        ON COLUMNS(*) INTO NAME column_name VALUE null_rows)
    UNION ALL SELECT 'fhvhv', column_name, null_rows FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE (file_month))) FROM fhvhv_trips)
        ON COLUMNS(*) INTO NAME column_name VALUE null_rows)
), totals AS (
    SELECT 'yellow' AS type, count(*) AS rows FROM yellow_trips
    UNION ALL SELECT 'green', count(*) FROM green_trips
    UNION ALL SELECT 'fhv', count(*) FROM fhv_trips
    UNION ALL SELECT 'fhvhv', count(*) FROM fhvhv_trips
)
SELECT n.type, n.column_name, CAST(t.rows AS BIGINT) AS rows, CAST(n.null_rows AS BIGINT) AS null_rows,
       n.null_rows / t.rows AS null_share
FROM nulls n JOIN totals t ON t.type = n.type
"""


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null counts and shares for every stored column of every service table."""
    return quality.null_profile(_delivered_sources(spark, tables_dir))


SCHEMA_DRIFT_REPORT_SQL = TRIP_COLUMNS_SQL + """
SELECT lower(column_name) AS column_key,
       list_sort(list_distinct(list(column_name))) AS spellings,
       list_sort(list_distinct(list(data_type))) AS data_types,
       list_sort(list_distinct(list(type))) AS sources,
       CAST(count(DISTINCT type) AS INTEGER) AS n_sources
FROM trip_columns GROUP BY lower(column_name)
"""


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The services' schemas compared column by column, ignoring name case."""
    return quality.schema_drift_report(spark, _delivered_sources(spark, tables_dir))


ZONE_TRAVEL_TIMES_SQL = """
WITH rides AS (
    SELECT PULocationID AS a, DOLocationID AS b, tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff, file_month FROM yellow_trips
    UNION ALL SELECT PULocationID, DOLocationID, lpep_pickup_datetime, lpep_dropoff_datetime, file_month FROM green_trips
    UNION ALL SELECT PUlocationID, DOlocationID, pickup_datetime, dropOff_datetime, file_month FROM fhv_trips
    UNION ALL SELECT PULocationID, DOLocationID, pickup_datetime, dropoff_datetime, file_month FROM fhvhv_trips
)
SELECT CAST(a AS INTEGER) AS pickup_zone, CAST(b AS INTEGER) AS dropoff_zone, count(*) AS rides,
       median(date_diff('microsecond', pickup, dropoff)) / 60000000 AS median_minutes
FROM rides
WHERE strftime(pickup, '%Y-%m') = file_month AND dropoff >= pickup
  AND a BETWEEN 1 AND 265 AND b BETWEEN 1 AND 265 AND a = floor(a) AND b = floor(b)
GROUP BY ALL
"""


def zone_travel_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept rides between each pair of zones, with their median travel time in minutes."""
    return travel.zone_travel_times(_delivered_sources(spark, tables_dir))


DAILY_PEAK_RIDES_SQL = JUDGED_TRIPS_SQL + """
, rides AS (SELECT type, pickup, dropoff FROM judged WHERE kept)
, starts AS (
    SELECT DISTINCT type, pickup AS moment FROM rides
    UNION SELECT type, date_trunc('day', pickup) FROM rides
), levels AS (
    SELECT s.type, s.moment, (SELECT count(*) FROM rides r WHERE r.type = s.type AND r.pickup <= s.moment AND r.dropoff > s.moment) AS rides
    FROM starts s
)
SELECT CAST(moment AS DATE) AS pickup_date, type, max(rides) AS peak_rides, arg_min(moment, (-rides, moment)) AS peak_at
FROM levels GROUP BY ALL
"""


def daily_peak_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most rides of each service under way at once on each day, and since when."""
    return travel.daily_peak_rides(_delivered_sources(spark, tables_dir))


LAST_DROPOFF_IN_ZONE_SQL = KEPT_RIDES_SQL + """
SELECT p.type, p.pickup AS pickup_datetime, p.pickup_zone, d.dropoff AS last_dropoff
FROM (SELECT * FROM rides WHERE pickup_zone IS NOT NULL) p
ASOF LEFT JOIN (SELECT DISTINCT type, dropoff_zone, dropoff FROM rides) d
  ON p.type = d.type AND p.pickup_zone = d.dropoff_zone AND p.pickup > d.dropoff
"""


def last_dropoff_in_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each ride, when its service last dropped someone off in its pickup zone."""
    return zones.last_dropoff_in_zone(_delivered_sources(spark, tables_dir))


COMPETING_RIDES_SQL = KEPT_RIDES_SQL + """
SELECT a.pickup_zone, a.type, b.type AS other_type, count(*) AS pairs
FROM rides a JOIN rides b ON a.pickup_zone = b.pickup_zone AND a.type < b.type
 AND a.pickup < b.dropoff AND b.pickup < a.dropoff AND a.pickup < a.dropoff AND b.pickup < b.dropoff
GROUP BY ALL
"""


def competing_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of rides of two services that began in one zone and were under way at the same time."""
    return zones.competing_rides(_delivered_sources(spark, tables_dir))


BASE_ACTIVE_STRETCHES_SQL = """
WITH rides AS (
    SELECT dispatching_base_num AS base, file_month, pickup_datetime AS pickup, dropOff_datetime AS dropoff FROM fhv_trips
    UNION ALL SELECT dispatching_base_num, file_month, pickup_datetime, dropoff_datetime FROM fhvhv_trips
), kept AS (
    SELECT upper(trim(base, E' \\t\\r\\n')) AS base, pickup FROM rides
    WHERE strftime(pickup, '%Y-%m') = file_month AND dropoff >= pickup
), marked AS (
    SELECT *, coalesce(pickup - lag(pickup) OVER (PARTITION BY base ORDER BY pickup) >= INTERVAL 60 MINUTE, FALSE) AS begins FROM kept
), numbered AS (
    SELECT *, count_if(begins) OVER (PARTITION BY base ORDER BY pickup) AS stretch FROM marked
)
SELECT base, min(pickup) AS started_at, max(pickup) AS ended_at, count(*) AS rides FROM numbered GROUP BY base, stretch
"""


def base_active_stretches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of time in which each dispatching base sent out rides without a break of an hour."""
    return rides.base_active_stretches(_delivered_sources(spark, tables_dir, (FHV, FHVHV)))


RIDES_DRILLDOWN_SQL = KEPT_RIDES_SQL + """
, keyed AS (SELECT file_month AS year_month, type, hour(pickup)::INTEGER AS pickup_hour, pickup_zone FROM rides)
SELECT concat_ws(',', CASE WHEN grouping(year_month) = 0 THEN 'year_month' END, CASE WHEN grouping(type) = 0 THEN 'type' END,
                 CASE WHEN grouping(pickup_hour) = 0 THEN 'pickup_hour' END, CASE WHEN grouping(pickup_zone) = 0 THEN 'pickup_zone' END) AS level,
       year_month, type, pickup_hour, pickup_zone, count(*) AS rides
FROM keyed GROUP BY CUBE (year_month, type, pickup_hour, pickup_zone)
"""


def rides_drilldown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept rides at every level of month, service, hour of day and pickup zone."""
    return rides.rides_drilldown(_delivered_sources(spark, tables_dir))


FORECAST_MONTH, FORECAST_HISTORY = "2024-06", ("2024-01", "2024-05")


def forecast_zone_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """June's expected rides per pickup zone and hour, learned from January to May, beside the actual ones."""
    delivery = TableDelivery(spark, tables_dir)
    delivery.resolve(DEFAULT_SPECS)
    of = lambda months: rides.kept_rides([(spec, delivery.delivered(spec, months)) for spec in DEFAULT_SPECS])
    forecast = demand.forecast_demand(of(month_range(*FORECAST_HISTORY)), Period.months(*FORECAST_HISTORY), Period.month(FORECAST_MONTH))
    return demand.with_actual_rides(forecast, of([FORECAST_MONTH]))
