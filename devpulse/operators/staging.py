"""Staging: raw JSON documents to flat typed rows, one row per landed document.

Each model parses its payload with exactly one ``from_json`` (string leaves,
``FAILFAST``) in its own projection, then casts the leaves strictly. Malformed
JSON or a count that is not an integer fails the job instead of becoming NULL.
Rows with NULL contents are dropped; repeated landings stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devpulse.functions.columns import strict_cast
from devpulse.functions.schemas import COMMIT_PAYLOAD, ISSUE_PAYLOAD, PULL_REQUEST_PAYLOAD, REVIEW_PAYLOAD

FAILFAST = {"mode": "FAILFAST"}


def _parsed(raw: DataFrame, schema, keep_contents: bool) -> DataFrame:
    """Parse each document exactly once.

    The parse runs inside a generator (``inline`` of a one-element array):
    predicates on parsed fields cannot be pushed below a generator, so later
    filters never re-evaluate ``from_json`` per referenced field.
    """
    one_document = F.json_array_length(F.concat(F.lit("["), F.col("contents"), F.lit("]"))) == 1
    contents = F.when(one_document, F.col("contents")).otherwise(F.raise_error(F.lit("contents is not one JSON document")))
    fields = [F.from_json(contents, schema, FAILFAST).alias("j"), F.col("_extracted_at")]
    if keep_contents:
        fields.append(F.col("contents"))
    return raw.where(F.col("contents").isNotNull()).select(F.inline(F.array(F.struct(*fields))))


def _s(path: str) -> Column:
    return F.col(f"j.{path}")


def _i(path: str) -> Column:
    return strict_cast(_s(path), "int")


def _l(path: str) -> Column:
    return strict_cast(_s(path), "bigint")


def _b(path: str) -> Column:
    return strict_cast(_s(path), "boolean")


def _t(path: str) -> Column:
    return strict_cast(_s(path), "timestamp_ntz")


def _finish(parsed: DataFrame, cols: list[Column], keep_contents: bool) -> DataFrame:
    tail = [F.col("_extracted_at")] + ([F.col("contents")] if keep_contents else [])
    return parsed.select(*cols, *tail)


PULL_REQUEST_COLUMNS = [
    "pr_id", "pr_number", "pr_node_id", "pr_title", "pr_state", "is_draft", "is_locked",
    "author_id", "author_login", "author_type", "created_at", "updated_at", "closed_at",
    "merged_at", "merge_commit_sha", "is_merged", "comment_count", "review_comment_count",
    "commit_count", "additions", "deletions", "changed_files", "html_url", "base_branch",
    "head_branch", "_extracted_at",
]


def stg_pull_requests(raw: DataFrame, keep_contents: bool = False) -> DataFrame:
    """Typed pull request rows (26 columns); ``keep_contents`` adds the source text."""
    p = _parsed(raw, PULL_REQUEST_PAYLOAD, keep_contents)
    cols = [
        _l("id").alias("pr_id"),
        _i("number").alias("pr_number"),
        _s("node_id").alias("pr_node_id"),
        _s("title").alias("pr_title"),
        _s("state").alias("pr_state"),
        _b("draft").alias("is_draft"),
        _b("locked").alias("is_locked"),
        _l("user.id").alias("author_id"),
        _s("user.login").alias("author_login"),
        _s("user.type").alias("author_type"),
        _t("created_at").alias("created_at"),
        _t("updated_at").alias("updated_at"),
        _t("closed_at").alias("closed_at"),
        _t("merged_at").alias("merged_at"),
        _s("merge_commit_sha").alias("merge_commit_sha"),
        _b("merged").alias("is_merged"),
        _i("comments").alias("comment_count"),
        _i("review_comments").alias("review_comment_count"),
        _i("commits").alias("commit_count"),
        _i("additions").alias("additions"),
        _i("deletions").alias("deletions"),
        _i("changed_files").alias("changed_files"),
        _s("html_url").alias("html_url"),
        _s("base.ref").alias("base_branch"),
        _s("head.ref").alias("head_branch"),
    ]
    return _finish(p, cols, keep_contents)


COMMIT_COLUMNS = [
    "commit_sha", "commit_node_id", "commit_message", "comment_count", "commit_author_name",
    "commit_author_email", "commit_author_date", "github_author_id", "github_author_login",
    "github_author_type", "committer_name", "committer_email", "committer_date",
    "github_committer_id", "github_committer_login", "parents", "html_url", "additions",
    "deletions", "total_changes", "_extracted_at",
]


def stg_commits(raw: DataFrame, keep_contents: bool = False) -> DataFrame:
    """Typed commit rows with git identities and linked platform accounts (21 columns)."""
    p = _parsed(raw, COMMIT_PAYLOAD, keep_contents)
    cols = [
        _s("sha").alias("commit_sha"),
        _s("node_id").alias("commit_node_id"),
        _s("commit.message").alias("commit_message"),
        _i("commit.comment_count").alias("comment_count"),
        _s("commit.author.name").alias("commit_author_name"),
        _s("commit.author.email").alias("commit_author_email"),
        _t("commit.author.date").alias("commit_author_date"),
        _l("author.id").alias("github_author_id"),
        _s("author.login").alias("github_author_login"),
        _s("author.type").alias("github_author_type"),
        _s("commit.committer.name").alias("committer_name"),
        _s("commit.committer.email").alias("committer_email"),
        _t("commit.committer.date").alias("committer_date"),
        _l("committer.id").alias("github_committer_id"),
        _s("committer.login").alias("github_committer_login"),
        _s("parents").alias("parents"),
        _s("html_url").alias("html_url"),
        _i("stats.additions").alias("additions"),
        _i("stats.deletions").alias("deletions"),
        _i("stats.total").alias("total_changes"),
    ]
    return _finish(p, cols, keep_contents)


ISSUE_COLUMNS = [
    "issue_id", "issue_number", "issue_node_id", "issue_title", "issue_state", "state_reason",
    "is_locked", "author_id", "author_login", "author_type", "assignee_login", "labels",
    "created_at", "updated_at", "closed_at", "comment_count", "html_url", "_extracted_at",
]


def stg_issues(raw: DataFrame, keep_contents: bool = False) -> DataFrame:
    """Typed issue rows (18 columns); nothing is filtered by a pull_request key here."""
    p = _parsed(raw, ISSUE_PAYLOAD, keep_contents)
    cols = [
        _l("id").alias("issue_id"),
        _i("number").alias("issue_number"),
        _s("node_id").alias("issue_node_id"),
        _s("title").alias("issue_title"),
        _s("state").alias("issue_state"),
        _s("state_reason").alias("state_reason"),
        _b("locked").alias("is_locked"),
        _l("user.id").alias("author_id"),
        _s("user.login").alias("author_login"),
        _s("user.type").alias("author_type"),
        _s("assignee.login").alias("assignee_login"),
        _s("labels").alias("labels"),
        _t("created_at").alias("created_at"),
        _t("updated_at").alias("updated_at"),
        _t("closed_at").alias("closed_at"),
        _i("comments").alias("comment_count"),
        _s("html_url").alias("html_url"),
    ]
    return _finish(p, cols, keep_contents)


def stg_reviews(raw: DataFrame, keep_contents: bool = False) -> DataFrame:
    """Typed review rows with the reviewer's account and the reviewed pull request."""
    p = _parsed(raw, REVIEW_PAYLOAD, keep_contents)
    cols = [
        _l("id").alias("review_id"),
        _l("pull_request.id").alias("pr_id"),
        _l("user.id").alias("reviewer_id"),
        _s("user.login").alias("reviewer_login"),
        _s("user.type").alias("reviewer_type"),
        _s("state").alias("review_state"),
        _t("submitted_at").alias("submitted_at"),
    ]
    return _finish(p, cols, keep_contents)


# Reference SQL (DuckDB) for the three staging models, over the raw tables
# registered as views under their own names. Used by the tests as an
# independent statement of the same mapping.
STG_PULL_REQUESTS_SQL = """
SELECT
  CAST(contents->>'$.id' AS BIGINT) AS pr_id,
  CAST(contents->>'$.number' AS INTEGER) AS pr_number,
  contents->>'$.node_id' AS pr_node_id,
  contents->>'$.title' AS pr_title,
  contents->>'$.state' AS pr_state,
  CAST(contents->>'$.draft' AS BOOLEAN) AS is_draft,
  CAST(contents->>'$.locked' AS BOOLEAN) AS is_locked,
  CAST(contents->>'$.user.id' AS BIGINT) AS author_id,
  contents->>'$.user.login' AS author_login,
  contents->>'$.user.type' AS author_type,
  CAST(contents->>'$.created_at' AS TIMESTAMP) AS created_at,
  CAST(contents->>'$.updated_at' AS TIMESTAMP) AS updated_at,
  CAST(contents->>'$.closed_at' AS TIMESTAMP) AS closed_at,
  CAST(contents->>'$.merged_at' AS TIMESTAMP) AS merged_at,
  contents->>'$.merge_commit_sha' AS merge_commit_sha,
  CAST(contents->>'$.merged' AS BOOLEAN) AS is_merged,
  CAST(contents->>'$.comments' AS INTEGER) AS comment_count,
  CAST(contents->>'$.review_comments' AS INTEGER) AS review_comment_count,
  CAST(contents->>'$.commits' AS INTEGER) AS commit_count,
  CAST(contents->>'$.additions' AS INTEGER) AS additions,
  CAST(contents->>'$.deletions' AS INTEGER) AS deletions,
  CAST(contents->>'$.changed_files' AS INTEGER) AS changed_files,
  contents->>'$.html_url' AS html_url,
  contents->>'$.base.ref' AS base_branch,
  contents->>'$.head.ref' AS head_branch,
  _extracted_at
FROM raw_data_pull_requests
WHERE contents IS NOT NULL
"""

STG_COMMITS_SQL = """
SELECT
  contents->>'$.sha' AS commit_sha,
  contents->>'$.node_id' AS commit_node_id,
  contents->>'$.commit.message' AS commit_message,
  CAST(contents->>'$.commit.comment_count' AS INTEGER) AS comment_count,
  contents->>'$.commit.author.name' AS commit_author_name,
  contents->>'$.commit.author.email' AS commit_author_email,
  CAST(contents->>'$.commit.author.date' AS TIMESTAMP) AS commit_author_date,
  CAST(contents->>'$.author.id' AS BIGINT) AS github_author_id,
  contents->>'$.author.login' AS github_author_login,
  contents->>'$.author.type' AS github_author_type,
  contents->>'$.commit.committer.name' AS committer_name,
  contents->>'$.commit.committer.email' AS committer_email,
  CAST(contents->>'$.commit.committer.date' AS TIMESTAMP) AS committer_date,
  CAST(contents->>'$.committer.id' AS BIGINT) AS github_committer_id,
  contents->>'$.committer.login' AS github_committer_login,
  contents->>'$.parents' AS parents,
  contents->>'$.html_url' AS html_url,
  CAST(contents->>'$.stats.additions' AS INTEGER) AS additions,
  CAST(contents->>'$.stats.deletions' AS INTEGER) AS deletions,
  CAST(contents->>'$.stats.total' AS INTEGER) AS total_changes,
  _extracted_at
FROM raw_data_commits
WHERE contents IS NOT NULL
"""

STG_ISSUES_SQL = """
SELECT
  CAST(contents->>'$.id' AS BIGINT) AS issue_id,
  CAST(contents->>'$.number' AS INTEGER) AS issue_number,
  contents->>'$.node_id' AS issue_node_id,
  contents->>'$.title' AS issue_title,
  contents->>'$.state' AS issue_state,
  contents->>'$.state_reason' AS state_reason,
  CAST(contents->>'$.locked' AS BOOLEAN) AS is_locked,
  CAST(contents->>'$.user.id' AS BIGINT) AS author_id,
  contents->>'$.user.login' AS author_login,
  contents->>'$.user.type' AS author_type,
  contents->>'$.assignee.login' AS assignee_login,
  contents->>'$.labels' AS labels,
  CAST(contents->>'$.created_at' AS TIMESTAMP) AS created_at,
  CAST(contents->>'$.updated_at' AS TIMESTAMP) AS updated_at,
  CAST(contents->>'$.closed_at' AS TIMESTAMP) AS closed_at,
  CAST(contents->>'$.comments' AS INTEGER) AS comment_count,
  contents->>'$.html_url' AS html_url,
  _extracted_at
FROM raw_data_issues
WHERE contents IS NOT NULL
"""
