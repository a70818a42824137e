"""The three raw landing tables: one JSON document per row plus its landing time.

Raw tables are append-only: a re-extraction appends new copies and nothing is
ever deduplicated here. Reads always pass the explicit schema, never infer.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.functions.schemas import API_DETAILS_SCHEMA, API_PAGES_SCHEMA, RAW_SCHEMA

RAW_TABLES = {
    "pull_requests": "raw_data_pull_requests",
    "commits": "raw_data_commits",
    "issues": "raw_data_issues",
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a table stored as ``<name>.parquet`` (file or folder) under a folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def source_tag(data_dir: str) -> str:
    """A short name for a source folder, for what is stored about it."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def read_raw(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    """Scan one raw table (``pull_requests``, ``commits`` or ``issues``)."""
    return spark.read.schema(RAW_SCHEMA).parquet(table_path(data_dir, RAW_TABLES[entity]))


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the landed reviews of pull requests."""
    return spark.read.schema(RAW_SCHEMA).parquet(table_path(data_dir, "raw_data_reviews"))


def read_api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(API_PAGES_SCHEMA).parquet(table_path(data_dir, "api_pages"))


def read_api_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(API_DETAILS_SCHEMA).parquet(table_path(data_dir, "api_details"))


def with_load_time(records: DataFrame, load_time) -> DataFrame:
    """Stamp a batch of documents with one landing time for the whole batch."""
    return records.select(
        F.col("contents").cast("string").alias("contents"),
        (load_time if isinstance(load_time, F.Column) else F.lit(load_time)).cast("timestamp_ntz").alias("_extracted_at"),
    )


def landed_before(day) -> F.Column:
    """True for rows that landed before a day began."""
    return F.col("_extracted_at") < F.lit(day).cast("timestamp_ntz")
