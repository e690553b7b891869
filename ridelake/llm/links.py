"""Groups of linked items, found by Spark joins that shrink every group to a star."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ridelake.plans.workspace import shared_folder


def saved(df: DataFrame) -> DataFrame:
    """The rows as stored in the shared folder, from where a lost executor's work goes on."""
    shared_folder(df.sparkSession)  # sets one if the session names none
    return df.checkpoint()


def components(links: DataFrame) -> DataFrame:
    """(id, component_id) of every item of `links` (a bigint, b bigint): the smallest item that can
    be reached over links. Null ends and links of an item to itself count as no link.

    Each pass ties every item's larger neighbours to its smallest one, then its smaller neighbours
    too, until nothing changes. The work is spread by aggregation before each shuffle and by joins,
    so an item with very many links needs no task of its own.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("item"), F.least("a", "b").alias("other")).distinct()
    edges, before = saved(edges), None
    while (now := edges.select(F.count("*"), F.bit_xor(F.xxhash64("item", "other"))).first()) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("other").alias("item"), F.col("item").alias("other")))
        least = both.groupBy("item").agg(F.min("other").alias("least")).select("item", F.least("item", "least").alias("least"))
        larger = both.where("other > item").join(least, "item").select(F.col("other").alias("item"), F.col("least").alias("other")).distinct()
        least = larger.groupBy("item").agg(F.min("other").alias("least"))
        smaller = larger.join(least, "item").select(F.when(F.col("other") == F.col("least"), F.col("item")).otherwise(F.col("other")).alias("item"), F.col("least").alias("other"))
        edges = saved(smaller.where("item <> other").distinct())
    stars = edges.select(F.col("item").alias("id"), F.col("other").alias("component_id"))
    return stars.unionByName(stars.select(F.col("component_id").alias("id"), "component_id").distinct())
