"""A bounded choice of labelled documents to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def labelled_in(docs: DataFrame, labels: DataFrame, id: str, most: int) -> DataFrame:
    """At most `most` rows of `labels` (with a column `id`) whose documents are among `docs`, chosen by a hash
    of the id. So few rows may be broadcast, and texts needn't be shuffled to meet their labels."""
    present = labels.join(docs.select(F.col(f"`{id}`").alias("id")), "id", "left_semi")
    return F.broadcast(present.orderBy(F.xxhash64("id"), *present.columns).limit(most))
