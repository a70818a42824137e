"""The corpus operators applied to the tables of a data folder.

Every function takes a session and a folder that holds ``<table>.parquet`` and reads whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.llm.html_text import extract_text
from devpulse.llm.licenses import scan_licenses
from devpulse.llm.mixing import mixing_rates
from devpulse.llm.near_duplicates import near_duplicates
from devpulse.llm.nearest import nearest
from devpulse.llm.phrase_index import contamination
from devpulse.llm.simhash import simhash_groups
from devpulse.llm.storage import new_folder
from devpulse.llm.token_alignment import align_tokens
from devpulse.llm.token_counts import count_tokens, load_pieces
from devpulse.llm.token_files import read_token_files, write_token_files
from devpulse.llm.toxicity import score_severity, train_severity
from devpulse.llm.url_filter import judge_urls

#: Shares of tokens from documents labelled as good and as poor text.
QUALITY_TARGETS = {"good": 0.9, "poor": 0.1}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary(name: str) -> str:
    """The path of a vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise all documents into files of ids and report each document as read back from them."""
    path = new_folder(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path, vocabulary("byte_bpe_50k.json"), end_id=2)
    return read_token_files(spark, path).drop("ids")


def license_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents hold licence texts, and how completely."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of toxic language in every document, learned from the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    return score_severity(docs.select("doc_id", "text"), train_severity(docs, read_table(spark, data_dir, "labels"))).drop("text")


def quality_domains(labels: DataFrame) -> DataFrame:
    """Labelled documents as members of the domains ``good`` and ``poor``."""
    return labels.where("quality is not null").select("doc_id", F.when(F.col("quality") == 1, "good").otherwise("poor").alias("domain"))


def quality_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to use each document so that a tenth of all tokens comes from poor text."""
    return mixing_rates(read_table(spark, data_dir, "documents"), quality_domains(read_table(spark, data_dir, "labels")), QUALITY_TARGETS)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their three-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=3, percent=85)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every web page, in its layout."""
    return extract_text(read_table(spark, data_dir, "pages"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats passages of benchmark items."""
    return contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under a unigram model of 32,000 pieces."""
    return count_tokens(read_table(spark, data_dir, "documents"), load_pieces(vocabulary("piece_bpe_32k.model")))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 50 = 0").select(F.col("vec_id").alias("query_id")), k=5)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to allow or block every page's URL."""
    return judge_urls(read_table(spark, data_dir, "pages"))


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprints of all documents, and the groups of those that differ in at most four bits."""
    return simhash_groups(read_table(spark, data_dir, "documents"))


def tokenizer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies lie over each other in every document."""
    return align_tokens(read_table(spark, data_dir, "documents"), vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))
