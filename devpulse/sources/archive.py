"""Extraction over an archive of API responses.

``api_pages(run_id, entity, page, status, body)`` holds list pages of each
crawl; ``api_details(run_id, entity, key, status, body)`` holds the detail
document fetched for each listed pull request or commit. A crawl reads pages
from 1 and stops at the first empty page or HTTP 422; other failed pages are
skipped but still count against the page cap. Listed pull requests and
commits are replaced by their detail documents; issues land as listed, minus
the pull requests that issue pages also list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ENTITY_KEY_PATH = {"pull_requests": "$.number", "commits": "$.sha"}
DETAIL_ENTITIES = ("pull_requests", "commits")
CRAWL = ["run_id", "entity"]


def _is_terminal() -> F.Column:
    status, body = F.col("status"), F.col("body")
    return (status == 422) | ((status == 200) & (F.json_array_length(body) == 0))


def terminal_pages(pages: DataFrame) -> DataFrame:
    """(run_id, entity, terminal_page): lowest empty-array or 422 page, NULL if none."""
    return pages.groupBy(*CRAWL).agg(F.min(F.when(_is_terminal(), F.col("page"))).alias("terminal_page"))


def page_accept(pages: DataFrame, max_pages: int = 10) -> DataFrame:
    """Pages a crawl would have used, with their body unchanged."""
    if max_pages < 1:
        raise ValueError("max_pages must be at least 1")
    t = terminal_pages(pages)
    p = pages.join(t, CRAWL, "left")
    ok = (
        F.col("page").between(1, max_pages)
        & (F.col("terminal_page").isNull() | (F.col("page") < F.col("terminal_page")))
        & (F.col("status") == 200)
        & (F.json_array_length("body") > 0)
    )
    return p.where(ok).select("run_id", "entity", "page", "body")


def page_explode(accepted: DataFrame) -> DataFrame:
    """One row per listed element with its 1-based position and listing key."""
    exploded = accepted.select(
        "run_id", "entity", "page",
        F.posexplode(F.from_json("body", "array<string>")).alias("_pos", "contents"),
    )
    key = F.lit(None).cast("string")
    for entity, path in ENTITY_KEY_PATH.items():
        key = F.when(F.col("entity") == entity, F.get_json_object("contents", path)).otherwise(key)
    return exploded.select(
        "run_id", "entity", "page", (F.col("_pos") + 1).cast("int").alias("position"),
        key.alias("key"), "contents",
    )


def _ok_details(details: DataFrame) -> DataFrame:
    return details.where(F.col("status") == 200).select(*CRAWL, "key", F.col("body").alias("contents"))


def detail_lookup(listed: DataFrame, details: DataFrame) -> DataFrame:
    """Listed PRs and commits replaced by their status-200 detail document."""
    keyed = listed.where(F.col("entity").isin(*DETAIL_ENTITIES)).select(*CRAWL, "key")
    return keyed.join(_ok_details(details), [*CRAWL, "key"], "inner").select(*CRAWL, "key", "contents")


def detail_skipped_keys(listed: DataFrame, details: DataFrame) -> DataFrame:
    """Listed PRs and commits without a status-200 detail, with the failing status."""
    keyed = listed.where(F.col("entity").isin(*DETAIL_ENTITIES)).select(*CRAWL, "page", "position", "key")
    d = details.select(*CRAWL, "key", F.col("status").alias("_status"), F.lit(True).alias("_found"))
    j = keyed.join(d, [*CRAWL, "key"], "left")
    return j.where(~F.coalesce(F.col("_status") == 200, F.lit(False))).select(
        *CRAWL, "page", "position", "key",
        F.col("_status").alias("status"),
        F.coalesce(F.col("_found"), F.lit(False)).alias("has_detail_row"),
    )


def has_pull_request_key(contents: F.Column) -> F.Column:
    """True when the top-level JSON object has a ``pull_request`` key, whatever its value."""
    return F.coalesce(F.array_contains(F.json_object_keys(contents), "pull_request"), F.lit(False))


def issue_pr_exclude(listed: DataFrame) -> DataFrame:
    """Issue elements without a top-level pull_request key."""
    issues = listed.where(F.col("entity") == "issues")
    return issues.where(~has_pull_request_key(F.col("contents"))).select("run_id", "page", "position", "contents")


def ingest_summary(pages: DataFrame, details: DataFrame, max_pages: int = 10) -> DataFrame:
    """Extracted and skipped records per crawl and entity, zeros included."""
    listed = page_explode(page_accept(pages, max_pages))
    found = detail_lookup(listed, details).groupBy(*CRAWL).agg(F.count(F.lit(1)).alias("_ok"))
    skipped = detail_skipped_keys(listed, details).groupBy(*CRAWL).agg(F.count(F.lit(1)).alias("_skip"))
    issues = (
        issue_pr_exclude(listed).groupBy("run_id").agg(F.count(F.lit(1)).alias("_issues"))
        .withColumn("entity", F.lit("issues"))
    )
    crawls = pages.select(*CRAWL).distinct()
    out = crawls.join(found, CRAWL, "left").join(skipped, CRAWL, "left").join(issues, CRAWL, "left")
    is_issue = F.col("entity") == "issues"
    return out.select(
        *CRAWL,
        F.when(is_issue, F.coalesce("_issues", F.lit(0))).otherwise(F.coalesce("_ok", F.lit(0))).cast("bigint").alias("extracted"),
        F.when(is_issue, F.lit(0)).otherwise(F.coalesce("_skip", F.lit(0))).cast("bigint").alias("skipped"),
    )


def crawl_page_report(pages: DataFrame, max_pages: int = 10) -> DataFrame:
    """How each crawl's pages split into accepted, failed, terminal and ignored ones.

    Page bodies are reduced to their number of elements before any join.
    """
    sizes = pages.select(*CRAWL, "page", "status", F.json_array_length("body").alias("elements"))
    p = sizes.join(terminal_pages(pages), CRAWL, "left")
    accepted = (
        F.col("page").between(1, max_pages)
        & (F.col("terminal_page").isNull() | (F.col("page") < F.col("terminal_page")))
        & (F.col("status") == 200)
        & (F.col("elements") > 0)
    )
    failed = F.col("status").isNull() | ~F.col("status").isin(200, 422)
    return p.groupBy(*CRAWL).agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(failed).alias("failed_pages"),
        F.min("terminal_page").alias("terminal_page"),
        F.count_if(F.coalesce(F.col("page") > F.col("terminal_page"), F.lit(False))).alias("pages_after_terminal"),
        F.count_if(F.coalesce(accepted, F.lit(False))).alias("accepted_pages"),
        F.sum(F.when(accepted, F.col("elements")).otherwise(0)).cast("bigint").alias("listed_elements"),
    )


def landed_records(pages: DataFrame, details: DataFrame, entity: str, max_pages: int = 10) -> DataFrame:
    """Documents an extraction lands for one entity: ``(run_id, contents)``."""
    listed = page_explode(page_accept(pages.where(F.col("entity") == entity), max_pages))
    if entity == "issues":
        return issue_pr_exclude(listed).select("run_id", "contents")
    d = details.where(F.col("entity") == entity)
    return detail_lookup(listed, d).select("run_id", "contents")


# Reference SQL (DuckDB) for the archive operators with the default page cap
# of 10, over api_pages and api_details registered under their own names.
_ARCHIVE_CTE = """
WITH terminal AS (
  SELECT run_id, entity,
    min(CASE WHEN status = 422 OR (status = 200 AND json_array_length(body) = 0) THEN page END) AS terminal_page
  FROM api_pages GROUP BY run_id, entity
),
accepted AS (
  SELECT p.run_id, p.entity, p.page, p.body
  FROM api_pages p JOIN terminal t ON p.run_id = t.run_id AND p.entity = t.entity
  WHERE p.page BETWEEN 1 AND 10 AND (t.terminal_page IS NULL OR p.page < t.terminal_page)
    AND p.status = 200 AND json_array_length(p.body) > 0
),
exploded AS (
  SELECT a.run_id, a.entity, a.page, CAST(i + 1 AS INTEGER) AS position,
    json_extract(a.body, '$[' || i || ']') AS elem
  FROM accepted a, range(CAST(json_array_length(a.body) AS BIGINT)) r(i)
),
listed AS (
  SELECT run_id, entity, page, position,
    CASE WHEN entity = 'pull_requests' THEN json_extract_string(elem, '$.number')
         WHEN entity = 'commits' THEN json_extract_string(elem, '$.sha') END AS key,
    CAST(elem AS VARCHAR) AS contents
  FROM exploded
),
looked AS (
  SELECT l.run_id, l.entity, l.page, l.position, l.key, d.status, d.body, d.run_id IS NOT NULL AS has_detail_row
  FROM listed l LEFT JOIN api_details d ON d.run_id = l.run_id AND d.entity = l.entity AND d.key = l.key
  WHERE l.entity IN ('pull_requests', 'commits')
),
kept_issues AS (
  SELECT run_id, page, position, contents FROM listed
  WHERE entity = 'issues' AND NOT list_contains(json_keys(contents), 'pull_request')
)
"""

EVERY_PAGE_CTE = _ARCHIVE_CTE.replace("p.page BETWEEN 1 AND 10", "p.page >= 1")

PAGE_ACCEPT_SQL = _ARCHIVE_CTE + "SELECT run_id, entity, page, body FROM accepted"
PAGE_EXPLODE_SQL = _ARCHIVE_CTE + "SELECT run_id, entity, page, position, key, contents FROM listed"
DETAIL_LOOKUP_SQL = _ARCHIVE_CTE + "SELECT run_id, entity, key, body AS contents FROM looked WHERE status = 200"
DETAIL_SKIPPED_KEYS_SQL = _ARCHIVE_CTE + """
SELECT run_id, entity, page, position, key, status, has_detail_row FROM looked WHERE status IS DISTINCT FROM 200"""
ISSUE_PR_EXCLUDE_SQL = _ARCHIVE_CTE + "SELECT * FROM kept_issues"
INGEST_SUMMARY_SQL = _ARCHIVE_CTE + """
SELECT c.run_id, c.entity,
  CASE WHEN c.entity = 'issues' THEN (SELECT count(*) FROM kept_issues k WHERE k.run_id = c.run_id)
       ELSE (SELECT count(*) FROM looked l WHERE l.run_id = c.run_id AND l.entity = c.entity AND l.status = 200) END AS extracted,
  CASE WHEN c.entity = 'issues' THEN 0
       ELSE (SELECT count(*) FROM looked l WHERE l.run_id = c.run_id AND l.entity = c.entity AND l.status IS DISTINCT FROM 200) END AS skipped
FROM (SELECT DISTINCT run_id, entity FROM api_pages) c"""
CRAWL_PAGE_REPORT_SQL = _ARCHIVE_CTE + """
SELECT p.run_id, p.entity, count(*) AS pages,
  count(CASE WHEN p.status IS NULL OR p.status NOT IN (200, 422) THEN 1 END) AS failed_pages,
  CAST(min(t.terminal_page) AS INTEGER) AS terminal_page,
  count(CASE WHEN p.page > t.terminal_page THEN 1 END) AS pages_after_terminal,
  count(CASE WHEN p.page BETWEEN 1 AND 10 AND (t.terminal_page IS NULL OR p.page < t.terminal_page)
    AND p.status = 200 AND json_array_length(p.body) > 0 THEN 1 END) AS accepted_pages,
  CAST(coalesce(sum(CASE WHEN p.page BETWEEN 1 AND 10 AND (t.terminal_page IS NULL OR p.page < t.terminal_page)
    AND p.status = 200 AND json_array_length(p.body) > 0 THEN json_array_length(p.body) END), 0) AS BIGINT) AS listed_elements
FROM api_pages p JOIN terminal t ON p.run_id = t.run_id AND p.entity = t.entity
GROUP BY p.run_id, p.entity"""

_DEFAULT_LOAD = "(SELECT max(fetched_at) FROM api_pages)"
INGEST_PULL_REQUESTS_SQL = _ARCHIVE_CTE + f"""
SELECT body AS contents, {_DEFAULT_LOAD} AS _extracted_at FROM looked WHERE entity = 'pull_requests' AND status = 200"""
INGEST_COMMITS_SQL = _ARCHIVE_CTE + f"""
SELECT body AS contents, {_DEFAULT_LOAD} AS _extracted_at FROM looked WHERE entity = 'commits' AND status = 200"""
INGEST_ISSUES_SQL = _ARCHIVE_CTE + f"SELECT contents, {_DEFAULT_LOAD} AS _extracted_at FROM kept_issues"
EXTRACTION_RUN_SQL = INGEST_SUMMARY_SQL
