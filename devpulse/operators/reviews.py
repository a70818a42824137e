"""Reviews of pull requests: how soon they come, and where the time to a merge goes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.functions.columns import hour_boundaries, month_start, week_start
from devpulse.operators.latest import latest_by_key, latest_sql

REVIEW = ["review_id", "pr_id", "reviewer_id", "reviewer_login", "reviewer_type", "review_state", "submitted_at", "_extracted_at"]


def peer_reviews(stg_reviews_with_contents: DataFrame, latest_prs: DataFrame) -> DataFrame:
    """Latest state of each submitted review of a non-draft pull request by a user other than its author.

    Adds the pull request's ``created_at``, ``merged_at`` and ``is_merged``.
    """
    latest = latest_by_key(stg_reviews_with_contents, "review_id", ["_extracted_at", "contents"], REVIEW)
    sent = latest.where("submitted_at is not null and reviewer_id is not null and reviewer_type = 'User'")
    prs = latest_prs.where("is_draft = false and created_at is not null").select("pr_id", "author_id", "created_at", "merged_at", "is_merged")
    return sent.join(prs, "pr_id").where(~F.col("author_id").eqNullSafe(F.col("reviewer_id"))).drop("author_id")


def review_turnaround_weekly(reviews: DataFrame) -> DataFrame:
    """Hours to the first review per week of creation and reviewer, from ``peer_reviews``."""
    first = reviews.groupBy("pr_id").agg(F.min(F.struct("submitted_at", "review_id", "reviewer_id", "created_at")).alias("r"))
    weekly = first.groupBy(week_start("r.created_at").alias("date_week"), F.col("r.reviewer_id").alias("reviewer_id")).agg(
        F.count("*").alias("first_reviews"), F.avg(hour_boundaries("r.created_at", "r.submitted_at")).alias("avg_hours_to_first_review"))
    names = reviews.groupBy("reviewer_id").agg(F.max(F.struct("_extracted_at", "reviewer_login"))["reviewer_login"].alias("reviewer_login"))
    return weekly.join(names, "reviewer_id").select("date_week", "reviewer_id", "reviewer_login", "first_reviews", "avg_hours_to_first_review")


def cycle_time_stages_monthly(latest_prs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Mean hours to the first review, from there to an approval, and from there to the merge, per month of creation."""
    merged = latest_prs.where("is_merged = true and is_draft = false and created_at is not null and merged_at is not null").select("pr_id", "created_at", "merged_at")
    before = reviews.where("is_merged = true and submitted_at <= merged_at").groupBy("pr_id").agg(
        F.min("submitted_at").alias("reviewed"), F.min(F.when(F.col("review_state") == "APPROVED", F.col("submitted_at"))).alias("approved"))
    known = F.col("approved").isNotNull()
    stage = lambda a, b: F.avg(F.when(known, hour_boundaries(a, b)))
    return merged.join(before, "pr_id", "left").groupBy(month_start("created_at").alias("date_month")).agg(
        F.count("*").alias("merged_prs"), F.count("reviewed").alias("reviewed_prs"), F.count("approved").alias("approved_prs"),
        stage("created_at", "reviewed").alias("avg_hours_to_review"), stage("reviewed", "approved").alias("avg_hours_to_approval"), stage("approved", "merged_at").alias("avg_hours_to_merge"))


# Reference SQL (DuckDB), over the latest-snapshot SQL.
_REVIEWS_SQL = """
, review AS (
  SELECT CAST(contents->>'$.id' AS BIGINT) AS id, CAST(contents->>'$.user.id' AS BIGINT) AS reviewer_id, contents->>'$.user.login' AS login,
    contents->>'$.user.type' AS type, contents->>'$.state' AS state, CAST(contents->>'$.submitted_at' AS TIMESTAMP) AS submitted_at,
    CAST(contents->>'$.pull_request.id' AS BIGINT) AS pr_id, _extracted_at,
    row_number() OVER (PARTITION BY CAST(contents->>'$.id' AS BIGINT) ORDER BY _extracted_at DESC, contents DESC) AS rn
  FROM raw_data_reviews WHERE contents IS NOT NULL AND contents->>'$.id' IS NOT NULL
),
kept AS (
  SELECT r.*, p.created_at, p.merged_at,
    row_number() OVER (PARTITION BY r.pr_id ORDER BY submitted_at, r.id) AS nth
  FROM review r JOIN latest_pull_requests p ON p.pr_id = r.pr_id
  WHERE rn = 1 AND submitted_at IS NOT NULL AND reviewer_id IS NOT NULL AND type = 'User' AND p.is_draft = false AND p.created_at IS NOT NULL
    AND p.author_id IS DISTINCT FROM reviewer_id
)"""

REVIEW_TURNAROUND_WEEKLY_SQL = latest_sql(_REVIEWS_SQL + """
SELECT CAST(date_trunc('week', created_at) AS DATE) AS date_week, reviewer_id,
  (SELECT login FROM kept n WHERE n.reviewer_id = k.reviewer_id ORDER BY _extracted_at DESC, login DESC NULLS LAST LIMIT 1) AS reviewer_login,
  count(*) AS first_reviews, avg(date_diff('hour', created_at, submitted_at)) AS avg_hours_to_first_review
FROM kept k WHERE nth = 1 GROUP BY date_trunc('week', created_at), reviewer_id""")

CYCLE_TIME_STAGES_MONTHLY_SQL = latest_sql(_REVIEWS_SQL + """
, stages AS (
  SELECT p.pr_id, p.created_at, p.merged_at, min(k.submitted_at) AS reviewed, min(k.submitted_at) FILTER (k.state = 'APPROVED') AS approved
  FROM latest_pull_requests p LEFT JOIN kept k ON k.pr_id = p.pr_id AND k.submitted_at <= p.merged_at
  WHERE p.is_merged AND p.is_draft = false AND p.created_at IS NOT NULL AND p.merged_at IS NOT NULL
  GROUP BY ALL
)
SELECT CAST(date_trunc('month', created_at) AS DATE) AS date_month, count(*) AS merged_prs, count(reviewed) AS reviewed_prs, count(approved) AS approved_prs,
  avg(date_diff('hour', created_at, reviewed)) FILTER (approved IS NOT NULL) AS avg_hours_to_review,
  avg(date_diff('hour', reviewed, approved)) AS avg_hours_to_approval, avg(date_diff('hour', approved, merged_at)) AS avg_hours_to_merge
FROM stages GROUP BY 1""")
