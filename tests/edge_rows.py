"""The cleaning rule's edge cases as rows, loadable under any service schema.

Window [2024-01-01, 2024-02-01). Each row: id, pickup, dropoff, kept (with a
dropoff column), inverted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_ROWS = [
    (1, "2024-01-15 08:00:00", "2024-01-15 08:20:00", True, False),  # ordinary trip
    (2, "2024-01-15 08:00:00", "2024-01-15 08:20:00", True, False),  # duplicates stay
    (3, "2024-01-01 00:00:00", "2024-01-01 00:10:00", True, False),  # start is inclusive
    (4, "2024-01-31 23:59:59.999999", "2024-02-01 00:15:00", True, False),  # dropoff may leave the window
    (5, "2024-02-01 00:00:00", "2024-02-01 00:10:00", False, False),  # end is exclusive
    (6, "2023-12-31 23:59:59.999999", "2024-01-01 00:10:00", False, False),  # pickup alone decides the month
    (7, "2024-01-10 12:00:00", "2024-01-10 12:00:00", True, False),  # zero duration is valid
    (8, "2024-01-10 12:00:00", "2024-01-10 11:59:59.999999", False, True),  # inverted by one microsecond
    (9, "2023-12-20 12:00:00", "2023-12-20 11:00:00", False, True),  # inverted count ignores the window
    (10, None, "2024-01-10 12:00:00", False, False),  # null pickup
    (11, "2024-01-10 12:00:00", None, False, False),  # null dropoff: dropped, not inverted
    (12, None, None, False, False),  # both null
    (13, "2024-01-20 09:00:00", "2025-01-20 09:00:00", True, False),  # no maximum duration
]


def edge_frame(spark: SparkSession, pickup_col: str, dropoff_col: str | None, ids=None) -> DataFrame:
    """The edge rows under the given column names, plus an unused ``extra`` column."""
    rows = [(r[0], r[1], r[2]) for r in EDGE_ROWS if ids is None or r[0] in ids]
    df = spark.createDataFrame(rows, "id int, p string, d string")
    cols = [F.col("id").alias("extra"), F.col("p").cast("timestamp_ntz").alias(pickup_col)]
    if dropoff_col is not None:
        cols.append(F.col("d").cast("timestamp_ntz").alias(dropoff_col))
    return df.select(*cols)
