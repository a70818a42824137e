"""Versions over time: states of pull requests and logins of accounts, with the span in which each was valid.

Landings of one record come in the order of ``_extracted_at``. A landing that differs from the one before opens a
version, which lasts until the next one opens. Versions of a record neither overlap nor leave gaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from devpulse.operators.latest import latest_sql

TRACKED = ["pr_title", "pr_state", "is_draft", "is_merged", "author_login", "base_branch", "additions", "deletions"]


def _changes(landings: DataFrame, key: list[str], compared: Column) -> DataFrame:
    """Those landings, in order of ``_extracted_at`` within a key, that differ from the one before."""
    in_order = Window.partitionBy(*key).orderBy("_extracted_at")
    before = F.lag(F.struct(compared.alias("value"))).over(in_order)
    marked = landings.withColumn("_new", before.isNull() | ~before["value"].eqNullSafe(compared))
    return marked.where("_new").drop("_new")


def _spans(changes: DataFrame, key: str) -> DataFrame:
    """Number the versions of each key and add ``valid_from`` and ``valid_to``."""
    in_order = Window.partitionBy(key).orderBy("_extracted_at")
    return changes.withColumns({
        "version": F.row_number().over(in_order),
        "valid_from": F.col("_extracted_at"),
        "valid_to": F.lead("_extracted_at").over(in_order),
    })


def pull_request_history(stg_prs_with_contents: DataFrame) -> DataFrame:
    """Every landed version of each pull request, from staged rows that keep ``contents``.

    Of several landings at the same time, the one that ``latest_pull_requests`` prefers counts. A state that
    returns is a version of its own.
    """
    rows = stg_prs_with_contents.where(F.col("pr_id").isNotNull())
    landings = rows.groupBy("pr_id", "_extracted_at").agg(F.max(F.struct("updated_at", "contents", *TRACKED)).alias("at"))
    landings = landings.select("pr_id", "_extracted_at", *(f"at.{c}" for c in TRACKED))
    versions = _spans(_changes(landings, ["pr_id"], F.struct(*TRACKED)), "pr_id")
    return versions.select("pr_id", "version", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), *TRACKED)


def login_versions(activity_with_extracted: DataFrame) -> DataFrame:
    """Every login an account has had, from the activity log with ``_extracted_at``.

    An account may own a large part of all rows, so its landings are thinned out within each minute, then within
    each day; what is left per account follows the number of days with landings, not of rows.
    """
    rows = activity_with_extracted.where("author_id is not null and author_login is not null")
    landings = rows.groupBy("author_id", "_extracted_at").agg(F.max(F.struct("activity_at", "author_login")).alias("at"))
    landings = landings.select("author_id", "_extracted_at", F.col("at.author_login").alias("author_login"))
    login = F.col("author_login")
    for unit in ("minute", "day"):
        landings = _changes(landings.withColumn("_unit", F.date_trunc(unit, "_extracted_at")), ["author_id", "_unit"], login)
    return _spans(_changes(landings, ["author_id"], login), "author_id").select("author_id", "version", "author_login", "valid_from", "valid_to")


def contributor_history(activity_with_extracted: DataFrame, prs: DataFrame, issues: DataFrame, commits: DataFrame) -> DataFrame:
    """Login versions per account, with the work done under each.

    ``prs``, ``issues`` and ``commits`` are latest snapshots. Work from before the first landing of an account
    counts for its first version; undated work counts nowhere.
    """
    versions = login_versions(activity_with_extracted)
    work = None
    for kind, df, account, time in (("pull_requests", prs, "author_id", "created_at"), ("issues", issues, "author_id", "created_at"),
                                    ("commits", commits, "github_author_id", "committer_date")):
        part = df.select(F.col(account).alias("author_id"), F.col(time).alias("at"), F.lit(kind).alias("kind")).where("author_id is not null and at is not null")
        work = part if work is None else work.union(part)
    spans = versions.select("author_id", "version", F.when(F.col("version") > 1, F.col("valid_from")).alias("_from"), "valid_to")
    within = (F.col("_from").isNull() | (F.col("_from") <= F.col("at"))) & (F.col("valid_to").isNull() | (F.col("at") < F.col("valid_to")))
    kinds = ["pull_requests", "issues", "commits"]
    done = work.join(spans, "author_id").where(within).groupBy("author_id", "version").agg(*(F.count_if(F.col("kind") == k).alias(k) for k in kinds))
    counts = [F.coalesce(k, F.lit(0)).cast("long").alias(k) for k in kinds]
    return versions.join(done, ["author_id", "version"], "left").select("author_id", "version", "author_login", "valid_from", "valid_to", *counts)


# Reference SQL (DuckDB), over the staging and latest-snapshot SQL.
_STATE = ", ".join(TRACKED)
PULL_REQUEST_HISTORY_SQL = latest_sql(f"""
SELECT pr_id, CAST(row_number() OVER w AS INTEGER) AS version, _extracted_at AS valid_from, lead(_extracted_at) OVER w AS valid_to,
  lead(_extracted_at) OVER w IS NULL AS is_current, {_STATE}
FROM (
  SELECT *, row({_STATE}) IS DISTINCT FROM lag(row({_STATE})) OVER (PARTITION BY pr_id ORDER BY _extracted_at) AS changed
  FROM (
    SELECT *, row_number() OVER (PARTITION BY pr_id, _extracted_at ORDER BY updated_at DESC NULLS LAST, contents DESC) AS rn
    FROM stg_prs_c WHERE pr_id IS NOT NULL) WHERE rn = 1
) WHERE changed
WINDOW w AS (PARTITION BY pr_id ORDER BY _extracted_at)""")

CONTRIBUTOR_HISTORY_SQL = latest_sql("""
, named AS (
  SELECT author_id, _extracted_at, author_login, lag(author_login) OVER (PARTITION BY author_id ORDER BY _extracted_at) AS earlier
  FROM (
    SELECT *, row_number() OVER (PARTITION BY author_id, _extracted_at ORDER BY activity_at DESC NULLS LAST, author_login DESC) AS rn
    FROM activity_x WHERE author_id IS NOT NULL AND author_login IS NOT NULL) WHERE rn = 1
),
versions AS (
  SELECT author_id, CAST(row_number() OVER w AS INTEGER) AS version, author_login, _extracted_at AS valid_from, lead(_extracted_at) OVER w AS valid_to
  FROM named WHERE author_login IS DISTINCT FROM earlier
  WINDOW w AS (PARTITION BY author_id ORDER BY _extracted_at)
),
work AS (
  SELECT author_id, created_at AS at, 'pr' AS kind FROM latest_pull_requests
  UNION ALL SELECT author_id, created_at, 'issue' FROM latest_issues
  UNION ALL SELECT github_author_id, committer_date, 'commit' FROM latest_commits
)
SELECT v.author_id, v.version, v.author_login, v.valid_from, v.valid_to,
  count(*) FILTER (w.kind = 'pr') AS pull_requests, count(*) FILTER (w.kind = 'issue') AS issues, count(*) FILTER (w.kind = 'commit') AS commits
FROM versions v LEFT JOIN work w ON w.author_id = v.author_id AND (v.version = 1 OR w.at >= v.valid_from) AND w.at < coalesce(v.valid_to, TIMESTAMP '9999-01-01')
GROUP BY ALL""")
