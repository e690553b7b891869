"""The stages one after another on the small tables, and on those with nulls and repeated rows."""

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_the_columns_and_take_effect(spark, tables_small, tables_odd):
    for folder in (tables_small, tables_odd):
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        columns, kept = docs.columns, [docs.count()]
        for name, stage in corpus_pipeline.STAGES[:-1]:
            docs = spark.createDataFrame(stage(spark, docs, folder).collect(), docs.schema)
            assert docs.columns == columns, name
            kept.append(docs.count())
        assert kept == sorted(kept, reverse=True) and kept[2] < kept[1] and kept[-1] > kept[0] / 2
    out = corpus_pipeline.run(spark, tables_small)
    assert out.columns == [*columns, "n_tokens", "tokens"]
    assert out.where(F.size(F.split("tokens", " ")) != F.greatest("n_tokens", F.lit(1))).count() == 0


def test_good_prose_stays_when_there_is_little_else(spark, scratch):
    pick = random.Random(6)
    for poor in (0, 10):
        # Made-up words; those of poor documents end in signs.
        rows = [(i, " ".join(f"w{pick.randrange(300)}" + "!!" * (i < poor) for _ in range(40))) for i in range(1000)]
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        docs.select("doc_id", F.when(F.col("doc_id") < poor, 0).otherwise(1).alias("quality")).write.parquet(f"{scratch}/{poor}/labels.parquet")
        assert corpus_pipeline.mixed(spark, docs, f"{scratch}/{poor}").where(F.col("doc_id") >= poor).count() == 1000 - poor
