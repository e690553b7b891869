"""Prepare documents for training: drop toxic ones, near copies and repeated passages, mix the rest
towards good prose, and encode it.

    from corpus_pipeline import run
    run(spark, "/data/tables").write.parquet("/data/tokens")
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from ridelake.llm.byte_pairs import encode
from ridelake.llm.domain_mixing import mix_domains
from ridelake.llm.near_duplicates import near_duplicates
from ridelake.llm.queries import QUALITY_TARGETS, quality_domains, read_table
from ridelake.llm.repeated_passages import remove_repeated_passages
from ridelake.llm.toxicity import score_toxicity
from ridelake.plans.workspace import new_work_folder


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the labelled ones don't show to be toxic."""
    labels = read_table(spark, tables_dir, "labels").withColumn("low_quality", 1 - F.col("quality"))
    scored = score_toxicity(docs, labels, ["low_quality", "toxic"])
    return scored.where(F.col("probabilities")[1] < 0.5).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies; of rows that repeat an id and its text, one."""
    copies = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns).dropDuplicates(["doc_id", "text"])


def without_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the passages that occur in several places."""
    cut = remove_repeated_passages(docs)
    return cut.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All good prose, and of poor documents as many as the wanted shares allow; none is repeated."""
    labels = quality_domains(read_table(spark, tables_dir, "labels"))
    return mix_domains(docs, labels, QUALITY_TARGETS, most=1.0, whole=["clean"]).where("copies > 0").select(*docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents with their byte-pair ids."""
    return encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).drop("decoded")


STAGES = [
    ("toxicity", without_toxic),
    ("near-duplicates", one_of_each),
    ("repeated passages", without_repeats),
    ("quality mix", mixed),
    ("byte-pair tokens", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each reads what the one before has written."""
    docs, folder = read_table(spark, tables_dir, "documents"), new_work_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
