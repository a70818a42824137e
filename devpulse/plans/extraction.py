"""Extraction: land the records of archived crawls in the raw tables.

The raw namespace and its three tables are created when absent. Each run
appends; existing raw rows are never changed. A batch is materialised once
(a reliable checkpoint in the cluster's checkpoint folder), then appended and
returned, so the archive is read once per batch and a lost executor only
recomputes its own partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.functions.schemas import RAW_SCHEMA
from devpulse.session import checkpoint_root
from devpulse.sources import archive
from devpulse.sources.catalog import Warehouse
from devpulse.sources.raw import RAW_TABLES, read_api_details, read_api_pages, read_raw, source_tag, with_load_time

RAW_LAYER = "raw"
EVERY_PAGE = 2**31 - 1


def raw_init(warehouse: Warehouse) -> None:
    """Create the raw namespace and the three raw tables if absent."""
    for table in RAW_TABLES.values():
        warehouse.create_if_absent(RAW_LAYER, table, RAW_SCHEMA)


def crawl_end_time(pages: DataFrame):
    """Default landing time of a load: when the archived crawls finished."""
    return pages.select(F.max("fetched_at")).scalar()


def _archive(spark: SparkSession, data_dir: str):
    return read_api_pages(spark, data_dir), read_api_details(spark, data_dir)


def ingest_entity(spark: SparkSession, data_dir: str, entity: str, max_pages: int = 10, load_time=None,
                  warehouse: Warehouse | None = None) -> DataFrame:
    """Append one entity's landed records to its raw table and return the appended rows."""
    pages, details = _archive(spark, data_dir)
    wh = warehouse or Warehouse(spark)
    raw_init(wh)
    checkpoint_root(spark)
    when = load_time if load_time is not None else crawl_end_time(pages)
    batch = with_load_time(archive.landed_records(pages, details, entity, max_pages), when).checkpoint()
    wh.append(batch, RAW_LAYER, RAW_TABLES[entity])
    return batch


def extraction_run(spark: SparkSession, data_dir: str, max_pages: int = 10, load_time=None,
                   warehouse: Warehouse | None = None) -> DataFrame:
    """Whole extraction over every crawl: land all records, report per crawl and entity."""
    pages, details = _archive(spark, data_dir)
    wh = warehouse or Warehouse(spark)
    raw_init(wh)
    checkpoint_root(spark)
    when = load_time if load_time is not None else crawl_end_time(pages)
    landed = None
    for entity in RAW_TABLES:
        part = archive.landed_records(pages, details, entity, max_pages).withColumn("entity", F.lit(entity))
        landed = part if landed is None else landed.unionByName(part)
    landed = landed.withColumn("_extracted_at", F.lit(when) if not isinstance(when, F.Column) else when).checkpoint()
    for entity, table in RAW_TABLES.items():
        rows = landed.where(F.col("entity") == entity).select(
            "contents", F.col("_extracted_at").cast("timestamp_ntz").alias("_extracted_at")
        )
        wh.append(rows, RAW_LAYER, table)
    crawl = ["run_id", "entity"]
    extracted = landed.groupBy(*crawl).agg(F.count(F.lit(1)).alias("_ok"))
    listed = archive.page_explode(archive.page_accept(pages, max_pages))
    skipped = archive.detail_skipped_keys(listed, details).groupBy(*crawl).agg(F.count(F.lit(1)).alias("_skip"))
    out = pages.select(*crawl).distinct().join(extracted, crawl, "left").join(skipped, crawl, "left")
    return out.select(
        *crawl,
        F.coalesce("_ok", F.lit(0)).cast("bigint").alias("extracted"),
        F.when(F.col("entity") == "issues", F.lit(0)).otherwise(F.coalesce("_skip", F.lit(0))).cast("bigint").alias("skipped"),
    )


def _keyed(documents: DataFrame, entity: str) -> DataFrame:
    """Add each document's ``record_key`` and, but for commits, ``updated_at``; drop those without a key."""
    parsed = F.from_json("contents", "id string, sha string, updated_at string")
    rows = documents.where("contents is not null").select(F.inline(F.array(F.struct(parsed.alias("j"), F.col("contents")))))
    if entity == "commits":
        key, updated = "j.sha", F.lit(None)
    else:
        key, updated = "j.id", F.col("j.updated_at")
    return rows.select(F.col(key).alias("record_key"), updated.cast("timestamp_ntz").alias("updated_at"), "contents").where("record_key is not null")


def changed_records(candidates: DataFrame, stored: DataFrame, entity: str) -> DataFrame:
    """The newest document of each record that is not stored yet, or only in older states.

    Both sides hold ``contents``. Commits never change. Returns ``record_key``, ``reason`` ('new' or 'changed'),
    ``updated_at``, ``stored_updated_at`` and ``contents``.
    """
    known = _keyed(stored, entity).groupBy("record_key").agg(F.max("updated_at").alias("stored_updated_at"), F.lit(True).alias("known"))
    later = F.col("updated_at").isNotNull() & (F.col("stored_updated_at").isNull() | (F.col("updated_at") > F.col("stored_updated_at")))
    reason = F.when(F.col("known").isNull(), "new").when(later, "changed")
    fresh = _keyed(candidates, entity).join(known, "record_key", "left").withColumn("reason", reason).where("reason is not null")
    newest = fresh.groupBy("record_key").agg(F.max(F.struct("updated_at", "contents", "reason", "stored_updated_at")).alias("r"))
    return newest.select("record_key", "r.reason", "r.updated_at", "r.stored_updated_at", "r.contents")


def extraction_incremental(spark: SparkSession, data_dir: str, load_time=None, warehouse: Warehouse | None = None) -> DataFrame:
    """Land only what the archive holds beyond the raw tables, and report it, one row per landed document.

    What this job lands for a data folder is kept in growing tables beside the folder's raw tables and counts as
    stored from then on, so a second run over the same archive lands nothing. A run that stops halfway has landed
    whole documents only; the next one lands the rest.
    """
    pages, details = _archive(spark, data_dir)
    wh = warehouse or Warehouse(spark)
    checkpoint_root(spark)
    when = load_time if load_time is not None else pages.select(F.max("fetched_at")).first()[0]
    added = {entity: f"{table}_{source_tag(data_dir)}" for entity, table in RAW_TABLES.items()}
    landed = None
    for entity, table in added.items():
        wh.create_if_absent(RAW_LAYER, table, RAW_SCHEMA)
        stored = read_raw(spark, data_dir, entity).select("contents").union(wh.table(RAW_LAYER, table).select("contents"))
        candidates = archive.landed_records(pages, details, entity, EVERY_PAGE)
        part = changed_records(candidates, stored, entity).select(F.lit(entity).alias("entity"), "*")
        landed = part if landed is None else landed.union(part)
    landed = landed.checkpoint()
    for entity, table in added.items():
        wh.append(with_load_time(landed.where(F.col("entity") == entity), when), RAW_LAYER, table)
    return landed.drop("contents")


# Reference SQL (DuckDB) for the first run over an archive.
_CANDIDATES_SQL = archive.EVERY_PAGE_CTE + """
, candidate AS (
  SELECT entity, CASE WHEN entity = 'commits' THEN body->>'$.sha' ELSE body->>'$.id' END AS record_key,
    CASE WHEN entity <> 'commits' THEN CAST(body->>'$.updated_at' AS TIMESTAMP) END AS updated_at
  FROM (SELECT entity, body FROM looked WHERE status = 200 UNION ALL SELECT 'issues', contents FROM kept_issues)
),
stored AS (
  SELECT 'pull_requests' AS entity, contents->>'$.id' AS record_key, CAST(contents->>'$.updated_at' AS TIMESTAMP) AS updated_at FROM raw_data_pull_requests
  UNION ALL SELECT 'issues', contents->>'$.id', CAST(contents->>'$.updated_at' AS TIMESTAMP) FROM raw_data_issues
  UNION ALL SELECT 'commits', contents->>'$.sha', NULL FROM raw_data_commits
)"""

EXTRACTION_INCREMENTAL_SQL = _CANDIDATES_SQL + """
SELECT c.entity, c.record_key, CASE WHEN s.record_key IS NULL THEN 'new' ELSE 'changed' END AS reason, c.updated_at, s.updated_at AS stored_updated_at
FROM (SELECT entity, record_key, max(updated_at) AS updated_at FROM candidate WHERE record_key IS NOT NULL GROUP BY ALL) c
LEFT JOIN (SELECT entity, record_key, max(updated_at) AS updated_at FROM stored WHERE record_key IS NOT NULL GROUP BY ALL) s
  ON s.entity = c.entity AND s.record_key = c.record_key
WHERE s.record_key IS NULL OR c.updated_at > coalesce(s.updated_at, TIMESTAMP '0001-01-01')"""
