"""SQL shared by the report queries' own checks of their results.

``JUDGED_TRIPS_SQL`` is a WITH clause (DuckDB dialect) over the four delivered
tables: one row per delivered row with its service, delivery month, pickup,
dropoff, whether the cleaning keeps it, whether it is inverted, and the first
reason it is dropped. Each query's checking SQL continues from it.
"""

# Every delivered row of the four services, judged by its own file's month.
JUDGED_TRIPS_SQL = """
WITH delivered AS (
    SELECT 'yellow' AS type, file_month, tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff FROM yellow_trips
    UNION ALL SELECT 'green', file_month, lpep_pickup_datetime, lpep_dropoff_datetime FROM green_trips
    UNION ALL SELECT 'fhv', file_month, pickup_datetime, dropOff_datetime FROM fhv_trips
    UNION ALL SELECT 'fhvhv', file_month, pickup_datetime, dropoff_datetime FROM fhvhv_trips
), windowed AS (
    SELECT *, CAST(file_month || '-01' AS TIMESTAMP) AS month_start,
              CAST(file_month || '-01' AS TIMESTAMP) + INTERVAL 1 MONTH AS month_end
    FROM delivered
), judged AS (
    SELECT type, file_month, pickup, dropoff,
           (pickup IS NOT NULL AND dropoff IS NOT NULL AND pickup >= month_start AND pickup < month_end
            AND dropoff >= pickup) AS kept,
           COALESCE(dropoff < pickup, FALSE) AS inverted,
           CASE WHEN pickup IS NULL THEN 'null_pickup'
                WHEN dropoff IS NULL THEN 'null_dropoff'
                WHEN pickup < month_start OR pickup >= month_end THEN 'outside_month'
                WHEN dropoff < pickup THEN 'dropoff_before_pickup' END AS reason
    FROM windowed
)
"""


# Spark's lower-case type names for the DuckDB types of the delivered columns.
SPARK_TYPE_NAME_SQL = """
CASE data_type
    WHEN 'VARCHAR' THEN 'string'
    WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
    WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
    WHEN 'BIGINT' THEN 'bigint'
    WHEN 'INTEGER' THEN 'int'
    WHEN 'SMALLINT' THEN 'smallint'
    WHEN 'TINYINT' THEN 'tinyint'
    WHEN 'DOUBLE' THEN 'double'
    WHEN 'FLOAT' THEN 'float'
    WHEN 'BOOLEAN' THEN 'boolean'
    WHEN 'DATE' THEN 'date'
    ELSE lower(data_type)
END
"""

# The stored columns of the four delivered tables, without the delivery month.
TRIP_COLUMNS_SQL = f"""
WITH trip_columns AS (
    SELECT replace(table_name, '_trips', '') AS type, column_name, column_index,
           {SPARK_TYPE_NAME_SQL} AS data_type
    FROM duckdb_columns()
    WHERE table_name IN ('yellow_trips', 'green_trips', 'fhv_trips', 'fhvhv_trips') AND column_name <> 'file_month'
)
"""


# Kept rides of the four services with their locations as the files give them.
KEPT_RIDES_SQL = """
WITH located AS (
    SELECT 'yellow' AS type, file_month, tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff,
           PULocationID::DOUBLE AS pickup_location, DOLocationID::DOUBLE AS dropoff_location FROM yellow_trips
    UNION ALL SELECT 'green', file_month, lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID FROM green_trips
    UNION ALL SELECT 'fhv', file_month, pickup_datetime, dropOff_datetime, PUlocationID, DOlocationID FROM fhv_trips
    UNION ALL SELECT 'fhvhv', file_month, pickup_datetime, dropoff_datetime, PULocationID, DOLocationID FROM fhvhv_trips
), rides AS (
    SELECT *, CASE WHEN pickup_location BETWEEN 1 AND 265 AND pickup_location = floor(pickup_location) THEN pickup_location::INTEGER END AS pickup_zone,
           CASE WHEN dropoff_location BETWEEN 1 AND 265 AND dropoff_location = floor(dropoff_location) THEN dropoff_location::INTEGER END AS dropoff_zone
    FROM located WHERE strftime(pickup, '%Y-%m') = file_month AND dropoff >= pickup
)
"""
