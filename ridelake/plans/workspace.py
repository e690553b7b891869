"""Where jobs keep what they write when the caller names no lake.

Work folders are created under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), so every executor sees them and a lost executor
loses nothing. Each call gets a new folder and its own catalog database.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from ridelake.sources.lake import Lake


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder. A session that names none gets one beside
    its tables, in the warehouse folder, which every executor reaches too."""
    context = spark.sparkContext
    folder = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        context.setCheckpointDir(spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints")
        folder = context.getCheckpointDir()
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    return f"{shared_folder(spark)}/ridelake/{purpose}-{uuid.uuid4().hex[:12]}"


def new_lake(spark: SparkSession, purpose: str) -> Lake:
    """An empty lake in a fresh work folder, with a database of its own."""
    suffix = uuid.uuid4().hex[:12]
    return Lake(spark, f"{shared_folder(spark)}/ridelake/{purpose}-{suffix}", database=f"lake_{suffix}")
