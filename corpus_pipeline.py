"""Prepare a text corpus for training: filter, deduplicate, decontaminate, mix and encode.

Each stage takes the session, the documents that its predecessor kept and the folder of the other
tables. All but the last return documents with the columns they came with. Documents are told apart by
``doc_id``: rows that share one stay or go together, and rows without one are judged for toxicity only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.llm.mixing import apply_rates, mixing_rates
from devpulse.llm.near_duplicates import near_duplicates
from devpulse.llm.phrase_index import contamination
from devpulse.llm.queries import QUALITY_TARGETS, quality_domains, read_table, vocabulary
from devpulse.llm.storage import Stored, new_folder
from devpulse.llm.token_files import read_token_files, write_token_files
from devpulse.llm.toxicity import score_severity, train_severity


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with toxic language."""
    model = train_severity(docs, read_table(spark, data_dir, "labels"))
    names = [c if c == "text" else f"column_{i}" for i, c in enumerate(docs.columns)]
    return score_severity(docs.toDF(*names), model).where("not toxic").select(names).toDF(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 percent of its five-word shingles."""
    copies = near_duplicates(docs, words=5, percent=80).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats benchmark items."""
    found = contamination(docs, read_table(spark, data_dir, "benchmark")).where("contaminated").select("doc_id")
    return docs.join(found, "doc_id", "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that good and poor text have their target shares of tokens."""
    return apply_rates(docs, mixing_rates(docs, quality_domains(read_table(spark, data_dir, "labels")), QUALITY_TARGETS))


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write token-id files and return every document's place in them, with its ids."""
    path = new_folder(spark, "corpus-tokens")
    write_token_files(docs, path, vocabulary("byte_bpe_50k.json"), end_id=2)
    return read_token_files(spark, path).withColumn("files", F.lit(path))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("mixing", mixed),
    ("token ids", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each stage's result is stored for the next."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = Stored(stage(spark, docs, data_dir), name.replace(" ", "-")).rows
    return STAGES[-1][1](spark, docs, data_dir)
