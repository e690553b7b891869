"""Corpus jobs over a folder of tables: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from ridelake.llm.byte_pairs import encode
from ridelake.llm.domain_mixing import mix_domains
from ridelake.llm.filter_audit import audit_filters, failed_filters
from ridelake.llm.language_model import score_documents
from ridelake.llm.main_text import extract_main_text
from ridelake.llm.near_duplicates import near_duplicates
from ridelake.llm.nearest_vectors import nearest_vectors
from ridelake.llm.phrases import mine_phrases
from ridelake.llm.repeated_passages import remove_repeated_passages
from ridelake.llm.top_products import top_products
from ridelake.llm.toxicity import score_toxicity
from ridelake.llm.web_archives import read_captures, write_archive
from ridelake.plans.workspace import new_work_folder

#: Shares of all words that a mixed corpus should take from good and from poor documents.
QUALITY_TARGETS = {"clean": 0.95, "low_quality": 0.05}

#: Letters that name the quality filters in the orders of the audit.
FILTER_LETTERS = {"short": "A", "repetitive": "B", "capitals": "C", "signs": "D", "copy": "E"}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's word count, removed words and a digest of what stays once passages of 35 or
    more words that occur elsewhere are gone."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    cut = remove_repeated_passages(docs)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"), "removed")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=4)


def byte_pair_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Each document's token count, and digests of its ids and of the text they decode to. The rank
    file lies in `tokenizer_dir`, by default the folder that TOKENIZER_DIR names."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    tokens = encode(docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return tokens.select("doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is of low quality and toxic, and whether it counts as toxic."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").withColumn("low_quality", 1 - F.col("quality"))
    chance = F.col("probabilities")
    return score_toxicity(docs, labels, ["low_quality", "toxic"]).select("doc_id", chance[0].alias("low_quality"), chance[1].alias("toxicity"), (chance[1] >= 0.5).alias("toxic"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's log10 chance under a language model that a tenth of them is kept from."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(True))
    return score_documents(docs, ~held_out).withColumn("held_out", held_out).drop("text")


def quality_domains(labels: DataFrame) -> DataFrame:
    return labels.select("doc_id", F.when(F.col("quality") == 1, "clean").when(F.col("quality") == 0, "low_quality").alias("domain"))


def quality_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to use each document for good prose to make up 95 % of all words."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return mix_domains(docs, quality_domains(read_table(spark, tables_dir, "labels")), QUALITY_TARGETS).drop("text")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest other vectors found for every hundredth one."""
    return nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def top_embedding_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 other vectors with the highest integer inner product for every hundredth one."""
    return top_products(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page and its length."""
    return extract_main_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))


def filter_order_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five quality filters removes at every step of every order, for each source."""
    failures = failed_filters(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    letters = F.create_map(*[F.lit(x) for pair in FILTER_LETTERS.items() for x in pair])
    order = F.array_join(F.transform("filters", lambda name: letters[name]), "").alias("filter_order")
    return audit_filters(failures, list(FILTER_LETTERS)).select(
        "part", order, "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 pairs and triples of words that belong together most in each language."""
    found = mine_phrases(read_table(spark, tables_dir, "documents"))
    return found.select(F.col("part").alias("lang"), "rank", "phrase", "a", "l", "r", "n", "score")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all web pages into an archive, equal ones once, and look every page up again by its URL."""
    pages, folder = read_table(spark, tables_dir, "pages"), new_work_folder(spark, "web-archive")
    write_archive(pages, folder)
    captures = read_captures(spark, folder, pages.select("url"), payloads=False)
    return captures.select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
