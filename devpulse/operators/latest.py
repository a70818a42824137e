"""Latest snapshot per record, and the one-row-per-account contributor dimension.

The latest row of a key is ``max(struct(order..., row...))`` in a grouped
aggregate: struct comparison is field by field with NULL lowest, strings by
code point. Unlike a ranking window this aggregates map-side, so a key with
many landings never needs its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.functions.columns import churn_total, hour_boundaries, size_class, staleness_class, user_type_class
from devpulse.operators.marts import first_of_kind
from devpulse.operators.staging import COMMIT_COLUMNS, ISSUE_COLUMNS, PULL_REQUEST_COLUMNS


def latest_by_key(df: DataFrame, key: str, order: list[str], columns: list[str]) -> DataFrame:
    """One row per non-NULL ``key``: the row greatest by ``order``, as ``columns``.

    Only ``order`` and ``columns`` travel through the shuffle inside the
    struct (Catalyst cannot prune struct fields), so callers that need a few
    columns should ask for just those.
    """
    payload = [c for c in columns if c not in order]
    best = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(F.struct(*[F.col(c) for c in order + payload])).alias("_best"))
    )
    return best.select(*[F.col(f"_best.{c}").alias(c) for c in columns])


def _with_key(key: str, columns) -> list[str]:
    return [key] + [c for c in columns if c != key]


def latest_pull_requests(stg_prs_with_contents: DataFrame, columns=None) -> DataFrame:
    """Latest landed snapshot per pr_id: greatest _extracted_at, then updated_at, then contents."""
    cols = PULL_REQUEST_COLUMNS if columns is None else _with_key("pr_id", columns)
    return latest_by_key(stg_prs_with_contents, "pr_id", ["_extracted_at", "updated_at", "contents"], cols)


def latest_commits(stg_commits_with_contents: DataFrame, columns=None) -> DataFrame:
    """Latest landing per commit sha: greatest _extracted_at, then contents."""
    cols = COMMIT_COLUMNS if columns is None else _with_key("commit_sha", columns)
    return latest_by_key(stg_commits_with_contents, "commit_sha", ["_extracted_at", "contents"], cols)


def latest_issues(stg_issues_with_contents: DataFrame, columns=None) -> DataFrame:
    """Latest landed snapshot per issue_id: greatest _extracted_at, then updated_at, then contents."""
    cols = ISSUE_COLUMNS if columns is None else _with_key("issue_id", columns)
    return latest_by_key(stg_issues_with_contents, "issue_id", ["_extracted_at", "updated_at", "contents"], cols)


DIM_LATEST_COLUMNS = [
    "author_id", "author_login", "user_type", "first_activity_at", "last_activity_at",
    "first_commit_at", "first_issue_at", "first_pr_at", "login_count",
]


def dim_contributors_latest(activity_with_extracted: DataFrame) -> DataFrame:
    """One row per account id, named by its most recently landed non-NULL login."""
    a = activity_with_extracted.where(F.col("author_id").isNotNull())
    named = F.when(
        F.col("author_login").isNotNull(),
        F.struct("_extracted_at", "activity_at", "author_login", "author_type"),
    )
    grouped = a.groupBy("author_id").agg(
        F.max(named).alias("_name"),
        F.min("activity_at").alias("first_activity_at"),
        F.max("activity_at").alias("last_activity_at"),
        first_of_kind("commit").alias("first_commit_at"),
        first_of_kind("issue").alias("first_issue_at"),
        first_of_kind("pr").alias("first_pr_at"),
        F.count_distinct("author_login").alias("login_count"),
    )
    return grouped.select(
        "author_id",
        F.col("_name.author_login").alias("author_login"),
        user_type_class(F.col("_name.author_type")).alias("user_type"),
        "first_activity_at",
        "last_activity_at",
        "first_commit_at",
        "first_issue_at",
        "first_pr_at",
        "login_count",
    )


PR_LIFECYCLE_COLUMNS = [
    "pr_id", "pr_number", "author_login", "pr_state", "created_at", "hours_to_merge",
    "hours_to_update", "size_class", "staleness",
]


def pr_lifecycle_hours(latest_prs: DataFrame) -> DataFrame:
    """Per PR (latest snapshot): hours to merge and to last update, size and staleness class."""
    return latest_prs.select(
        "pr_id",
        "pr_number",
        "author_login",
        "pr_state",
        "created_at",
        hour_boundaries("created_at", "merged_at").alias("hours_to_merge"),
        hour_boundaries("created_at", "updated_at").alias("hours_to_update"),
        size_class(churn_total("additions", "deletions")).alias("size_class"),
        staleness_class(hour_boundaries("created_at", "updated_at")).alias("staleness"),
    )


# Reference SQL (DuckDB) for the latest-snapshot models, over the staging SQL.
def latest_sql(body: str) -> str:
    from devpulse.operators.marts import MARTS_CTE_SQL
    from devpulse.operators.staging import STG_COMMITS_SQL, STG_ISSUES_SQL, STG_PULL_REQUESTS_SQL

    def with_contents(sql: str) -> str:
        return sql.replace("  _extracted_at\nFROM", "  _extracted_at,\n  contents\nFROM")

    return MARTS_CTE_SQL + f""",
stg_prs_c AS ({with_contents(STG_PULL_REQUESTS_SQL)}),
stg_commits_c AS ({with_contents(STG_COMMITS_SQL)}),
stg_issues_c AS ({with_contents(STG_ISSUES_SQL)}),
latest_pull_requests AS (
  SELECT * EXCLUDE (contents, _rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY pr_id
      ORDER BY _extracted_at DESC, updated_at DESC NULLS LAST, contents DESC) AS _rn
    FROM stg_prs_c WHERE pr_id IS NOT NULL) WHERE _rn = 1
),
latest_commits AS (
  SELECT * EXCLUDE (contents, _rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY commit_sha ORDER BY _extracted_at DESC, contents DESC) AS _rn
    FROM stg_commits_c WHERE commit_sha IS NOT NULL) WHERE _rn = 1
),
latest_issues AS (
  SELECT * EXCLUDE (contents, _rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY issue_id
      ORDER BY _extracted_at DESC, updated_at DESC NULLS LAST, contents DESC) AS _rn
    FROM stg_issues_c WHERE issue_id IS NOT NULL) WHERE _rn = 1
),
activity_x AS (
  SELECT author_id, author_login, author_type, created_at AS activity_at, 'pr' AS activity_kind, _extracted_at FROM stg_pull_requests
  UNION ALL
  SELECT author_id, author_login, author_type, created_at, 'issue', _extracted_at FROM stg_issues
  UNION ALL
  SELECT github_author_id, github_author_login, github_author_type, committer_date, 'commit', _extracted_at FROM stg_commits
),
dim_contributors_latest AS (
  SELECT a.author_id, n.author_login,
    CASE WHEN n.author_type = 'User' THEN 'user' ELSE 'non-user' END AS user_type,
    min(a.activity_at) AS first_activity_at, max(a.activity_at) AS last_activity_at,
    min(CASE WHEN a.activity_kind = 'commit' THEN a.activity_at END) AS first_commit_at,
    min(CASE WHEN a.activity_kind = 'issue' THEN a.activity_at END) AS first_issue_at,
    min(CASE WHEN a.activity_kind = 'pr' THEN a.activity_at END) AS first_pr_at,
    count(DISTINCT a.author_login) AS login_count
  FROM activity_x a
  LEFT JOIN (
    SELECT author_id, author_login, author_type FROM (
      SELECT *, row_number() OVER (PARTITION BY author_id
        ORDER BY _extracted_at DESC, activity_at DESC NULLS LAST, author_login DESC) AS _rn
      FROM activity_x WHERE author_id IS NOT NULL AND author_login IS NOT NULL) WHERE _rn = 1
  ) n ON a.author_id = n.author_id
  WHERE a.author_id IS NOT NULL
  GROUP BY a.author_id, n.author_login, n.author_type
),
pr_lifecycle_hours AS (
  SELECT pr_id, pr_number, author_login, pr_state, created_at,
    date_diff('hour', created_at, merged_at) AS hours_to_merge,
    date_diff('hour', created_at, updated_at) AS hours_to_update,
    CASE WHEN additions + deletions < 50 THEN 'small' WHEN additions + deletions <= 200 THEN 'medium'
         WHEN additions + deletions > 200 THEN 'large' END AS size_class,
    CASE WHEN date_diff('hour', created_at, updated_at) < 24 THEN 'In Last Day'
         WHEN date_diff('hour', created_at, updated_at) < 168 THEN 'In Last Week'
         WHEN date_diff('hour', created_at, updated_at) < 720 THEN 'In Last Month' ELSE 'Over Month' END AS staleness
  FROM latest_pull_requests
)
{body}"""


LATEST_PULL_REQUESTS_SQL = latest_sql("SELECT * FROM latest_pull_requests")
LATEST_COMMITS_SQL = latest_sql("SELECT * FROM latest_commits")
LATEST_ISSUES_SQL = latest_sql("SELECT * FROM latest_issues")
DIM_CONTRIBUTORS_LATEST_SQL = latest_sql("SELECT * FROM dim_contributors_latest")
PR_LIFECYCLE_HOURS_SQL = latest_sql("SELECT * FROM pr_lifecycle_hours")
