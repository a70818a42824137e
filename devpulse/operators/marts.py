"""Marts: the activity log, the contributor dimension and the two fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.functions.columns import churn_net, churn_total, commit_type_class, user_type_class

ACTIVITY_COLUMNS = ["author_id", "author_login", "author_type", "activity_at", "activity_kind"]


def activity_union(prs: DataFrame, issues: DataFrame, commits: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per staged PR, issue and commit with the acting account and its time.

    PRs and issues act through their author at ``created_at``; commits through
    the linked platform author at the committer time. ``extra`` carries more
    staged columns present under the same name in all three inputs.
    """
    extra = list(extra or [])

    def part(df: DataFrame, id_, login, type_, at, kind) -> DataFrame:
        return df.select(
            F.col(id_).alias("author_id"),
            F.col(login).alias("author_login"),
            F.col(type_).alias("author_type"),
            F.col(at).alias("activity_at"),
            F.lit(kind).alias("activity_kind"),
            *extra,
        )

    return (
        part(prs, "author_id", "author_login", "author_type", "created_at", "pr")
        .unionByName(part(issues, "author_id", "author_login", "author_type", "created_at", "issue"))
        .unionByName(
            part(commits, "github_author_id", "github_author_login", "github_author_type", "committer_date", "commit")
        )
    )


def first_of_kind(kind: str) -> F.Column:
    return F.min(F.when(F.col("activity_kind") == kind, F.col("activity_at")))


def dim_contributors(activity: DataFrame) -> DataFrame:
    """One row per (account id, login, raw type) seen in activity with a known id.

    A renamed account therefore has one row per login. The grouping uses the
    raw type and classifies afterwards, so two raw types of one login stay
    two rows even though both classify alike.
    """
    grouped = (
        activity.where(F.col("author_id").isNotNull())
        .groupBy("author_id", "author_login", "author_type")
        .agg(
            F.min("activity_at").alias("first_activity_at"),
            F.max("activity_at").alias("last_activity_at"),
            first_of_kind("commit").alias("first_commit_at"),
            first_of_kind("issue").alias("first_issue_at"),
            first_of_kind("pr").alias("first_pr_at"),
        )
    )
    return grouped.select(
        "author_id",
        "author_login",
        user_type_class("author_type").alias("user_type"),
        "first_activity_at",
        "last_activity_at",
        "first_commit_at",
        "first_issue_at",
        "first_pr_at",
    )


FACT_PULL_REQUEST_COLUMNS = [
    "pr_id", "pr_number", "pr_title", "pr_state", "is_draft", "author_id", "created_at",
    "updated_at", "closed_at", "merged_at", "merge_commit_sha", "is_merged", "comment_count",
    "review_comment_count", "commit_count", "additions", "deletions", "total_changes",
    "net_changes", "changed_files", "base_branch",
]


def fact_pull_requests(prs: DataFrame) -> DataFrame:
    """One row per staged PR landing with total and net line change."""
    derived = {
        "total_changes": churn_total("additions", "deletions").alias("total_changes"),
        "net_changes": churn_net("additions", "deletions").alias("net_changes"),
    }
    return prs.select(*[derived.get(c, F.col(c)) for c in FACT_PULL_REQUEST_COLUMNS])


FACT_COMMIT_COLUMNS = [
    "commit_sha", "author_id", "commit_author_date", "commit_type", "additions",
    "deletions", "total_changes", "net_changes",
]


def fact_commits(commits: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per staged commit landing, typed local or web-based.

    ``keep`` passes more staged columns through after the fact columns.
    """
    return commits.select(
        "commit_sha",
        F.col("github_author_id").alias("author_id"),
        "commit_author_date",
        commit_type_class("github_author_id", "github_committer_id").alias("commit_type"),
        "additions",
        "deletions",
        "total_changes",
        churn_net("additions", "deletions").alias("net_changes"),
        *(keep or []),
    )


# Reference SQL (DuckDB) for the marts, composed over the staging SQL.
def _with_staging(body: str) -> str:
    from devpulse.operators.staging import STG_COMMITS_SQL, STG_ISSUES_SQL, STG_PULL_REQUESTS_SQL

    return (
        f"WITH stg_pull_requests AS ({STG_PULL_REQUESTS_SQL}),\n"
        f"stg_commits AS ({STG_COMMITS_SQL}),\n"
        f"stg_issues AS ({STG_ISSUES_SQL}),\n{body}"
    )


_ACTIVITY_BODY = """
activity_union AS (
  SELECT author_id, author_login, author_type, created_at AS activity_at, 'pr' AS activity_kind FROM stg_pull_requests
  UNION ALL
  SELECT author_id, author_login, author_type, created_at, 'issue' FROM stg_issues
  UNION ALL
  SELECT github_author_id, github_author_login, github_author_type, committer_date, 'commit' FROM stg_commits
),
dim_contributors AS (
  SELECT author_id, author_login,
    CASE WHEN author_type = 'User' THEN 'user' ELSE 'non-user' END AS user_type,
    min(activity_at) AS first_activity_at,
    max(activity_at) AS last_activity_at,
    min(CASE WHEN activity_kind = 'commit' THEN activity_at END) AS first_commit_at,
    min(CASE WHEN activity_kind = 'issue' THEN activity_at END) AS first_issue_at,
    min(CASE WHEN activity_kind = 'pr' THEN activity_at END) AS first_pr_at
  FROM activity_union
  WHERE author_id IS NOT NULL
  GROUP BY author_id, author_login, author_type
),
fact_pull_requests AS (
  SELECT pr_id, pr_number, pr_title, pr_state, is_draft, author_id, created_at, updated_at,
    closed_at, merged_at, merge_commit_sha, is_merged, comment_count, review_comment_count,
    commit_count, additions, deletions, additions + deletions AS total_changes,
    additions - deletions AS net_changes, changed_files, base_branch
  FROM stg_pull_requests
),
fact_commits AS (
  SELECT commit_sha, github_author_id AS author_id, commit_author_date,
    CASE WHEN github_author_id = github_committer_id THEN 'local' ELSE 'web-based' END AS commit_type,
    additions, deletions, total_changes, additions - deletions AS net_changes
  FROM stg_commits
)"""

MARTS_CTE_SQL = _with_staging(_ACTIVITY_BODY)

ACTIVITY_UNION_SQL = MARTS_CTE_SQL + "\nSELECT * FROM activity_union"
DIM_CONTRIBUTORS_SQL = MARTS_CTE_SQL + "\nSELECT * FROM dim_contributors"
FACT_PULL_REQUESTS_SQL = MARTS_CTE_SQL + "\nSELECT * FROM fact_pull_requests"
FACT_COMMITS_SQL = MARTS_CTE_SQL + "\nSELECT * FROM fact_commits"
