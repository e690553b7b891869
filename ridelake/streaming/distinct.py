"""A stream that stores each ride once, although rows repeat within files and files arrive again.

Files arrive in subfolders, as ``{arrivals}/{delivery}/{type}_tripdata_{YYYY-MM}.parquet``, in order
of their months. Each service has a stream of its own, so one that delivers late doesn't hold up others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridelake.functions.timestamps import event_time, month_start
from ridelake.model import DEFAULT_SPECS, SourceSpec
from ridelake.operators.cleaning import keep_in_file_month, pickup, union_sources
from ridelake.sources.delivery import FILE_MONTH
from ridelake.streaming.raw_zone import FILE_MONTH_IN_PATH

RIDE_SCHEMA = "pickup_datetime timestamp_ntz, type string, year_month string"


def start_distinct_rides_stream(
    spark: SparkSession, arrivals: str, spec: SourceSpec, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Clean a service's arriving files and append each distinct kept row once, as a ride, to
    ``{sink}/{type}``, a table partitioned by ``year_month``.

    Rows are the same if they agree in every column of the file and its month. They are remembered
    until a later month arrives; from then on a file of the month before adds nothing, new rows
    included. What is remembered is one month of one service: on a large lake, keep it in RocksDB
    (``spark.sql.streaming.stateStore.providerClass``). The first file's columns are those of the
    stream, in order of their names.
    """
    files = f"{arrivals.rstrip('/')}/*/{spec.type}_tripdata_*.parquet"
    stored = spark.read.parquet(files)
    schema = stored.select(*sorted(f"`{c}`" for c in stored.columns)).schema
    rows = spark.readStream.schema(schema).parquet(files)
    rows = rows.withColumn(FILE_MONTH, F.regexp_extract(F.col("_metadata.file_path"), FILE_MONTH_IN_PATH, 1)).where(keep_in_file_month(spec))
    # All rows of a month carry its first instant as event time. A day's delay keeps the latest month.
    monthly = rows.withColumn("month_start", event_time(month_start(F.col(FILE_MONTH)))).withWatermark("month_start", "1 day")
    rides = monthly.dropDuplicates().select(pickup(spec).alias("pickup_datetime"), F.lit(spec.type).alias("type"), F.col(FILE_MONTH).alias("year_month"))
    writer = rides.writeStream.format("parquet").partitionBy("year_month").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(f"{sink.rstrip('/')}/{spec.type}")


def read_distinct_rides(spark: SparkSession, sink: str, specs: Sequence[SourceSpec] = DEFAULT_SPECS) -> DataFrame:
    """The rides that the services' streams have stored."""
    return union_sources(spark.read.schema(RIDE_SCHEMA).parquet(f"{sink.rstrip('/')}/{spec.type}") for spec in specs)
