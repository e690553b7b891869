"""Rows of vectors for searches, and the best results of each query."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

RESULTS = "query_id bigint, vec_id bigint, score {}"


def usable(vectors: DataFrame, id: str, vector: str) -> DataFrame:
    """(vec_id, vector, size) of rows with an id and a vector of finite numbers."""
    rows = vectors.select(F.col(f"`{id}`").cast("bigint").alias("vec_id"), F.col(f"`{vector}`").cast("array<double>").alias("vector"))
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~odd & (F.size("vector") > 0)).withColumn("size", F.size("vector"))


def matrix(table: pa.Table, column: str = "vector") -> np.ndarray:
    values = table[column].combine_chunks()
    return values.flatten().to_numpy().reshape(len(values), -1)


def best(found: DataFrame, k: int, order: Column) -> DataFrame:
    """The first `k` of each query, numbered from 1; ties go to the smaller id."""
    ranks = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(order, "vec_id")))
    return ranks.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
