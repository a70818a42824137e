"""KPI tables: weekly and monthly delivery metrics per developer.

Facts are left-joined to every contributor row with the same account id, so a
renamed account contributes its facts under each of its logins, and facts with
no contributor survive with a NULL login. Non-users are dropped after the join
(``user_type`` NULL from an unmatched row is kept).

Join strategy: the contributor dimension is small next to the facts but grows
with the data, so no broadcast is forced. Spark broadcasts it when its size
estimate is under ``spark.sql.autoBroadcastJoinThreshold`` (statically from
the file size, or at runtime under AQE) and otherwise plans a sort-merge join
whose skewed partitions AQE splits (``spark.sql.adaptive.skewJoin.enabled``).
That covers the hot keys: a bot authoring a tenth of the PRs, and the NULL
author id of unlinked commits, which all hash to one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.functions.columns import (
    count_where,
    hour_boundaries,
    is_large,
    is_medium,
    is_small,
    month_start,
    ratio,
    round2,
    staleness_class,
    week_start,
)

DIM_ATTRS = ["author_login", "user_type"]


def attach_contributors(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Left-join facts to contributor login and type by ``author_id``."""
    return facts.join(dim.select("author_id", *DIM_ATTRS), "author_id", "left")


def drop_non_users(joined: DataFrame) -> DataFrame:
    return joined.where(~F.col("user_type").eqNullSafe("non-user"))


def non_draft(df: DataFrame) -> DataFrame:
    """Keep ``is_draft = false``; NULL is dropped too."""
    return df.where(F.col("is_draft") == F.lit(False))


IMPACT_SUMS = [
    ("additions", "total_additions"),
    ("deletions", "total_deletions"),
    ("total_changes", "total_lines_touched"),
    ("net_changes", "total_net_lines"),
    ("changed_files", "total_changed_files"),
]


def _impact_rows(fact_prs: DataFrame, dim: DataFrame) -> DataFrame:
    kept = drop_non_users(attach_contributors(non_draft(fact_prs), dim))
    return kept.select(
        week_start("created_at").alias("date_week"),
        F.col("author_login").alias("active_developer"),
        "is_merged",
        *[c for c, _ in IMPACT_SUMS],
    )


def _impact_aggs() -> list:
    return [
        F.count(F.lit(1)).alias("total_prs"),
        count_where(F.col("is_merged")).alias("merged_prs"),
        *[F.sum(c).alias(out) for c, out in IMPACT_SUMS],
        F.avg("total_changes").alias("_mean_changes"),
    ]


IMPACT_COLUMNS = [
    "date_week", "active_developer", "total_prs", "merged_prs", "total_additions",
    "total_deletions", "total_lines_touched", "total_net_lines", "total_changed_files",
    "avg_lines_per_pr", "overall_weekly_avg",
]


def _with_weekly_average(groups: DataFrame, weekly_sum_col: str) -> DataFrame:
    """Attach ``overall_weekly_avg`` = round2(weekly sum / distinct developers of the week).

    The per-week figures are a grouped aggregate joined back on the week
    (null-safe, the week of a NULL time is one group). A window over the week
    would put a whole week in one task.
    """
    weekly = groups.groupBy("date_week").agg(
        F.sum(weekly_sum_col).alias("_week_sum"),
        F.count_distinct("active_developer").alias("_week_devs"),
    )
    joined = groups.join(weekly, groups["date_week"].eqNullSafe(weekly["date_week"]), "left").drop(weekly["date_week"])
    return joined.withColumn("overall_weekly_avg", round2(ratio(F.col("_week_sum"), F.col("_week_devs"))))


def contributor_impact(fact_prs: DataFrame, dim: DataFrame) -> DataFrame:
    """Weekly PR volume per developer **and PR size** (``total_changes`` is a hidden key).

    ``overall_weekly_avg`` sums each output row's size once per week, so two
    same-size PRs of one developer count once in it.
    """
    groups = (
        _impact_rows(fact_prs, dim)
        .groupBy("date_week", "active_developer", F.col("total_changes").alias("_size"))
        .agg(*_impact_aggs())
        .withColumn("avg_lines_per_pr", round2(F.col("_mean_changes")))
    )
    return _with_weekly_average(groups, "_size").select(*IMPACT_COLUMNS)


def contributor_impact_weekly(fact_prs: DataFrame, dim: DataFrame) -> DataFrame:
    """Weekly PR volume per developer at one row per week and developer."""
    groups = (
        _impact_rows(fact_prs, dim)
        .groupBy("date_week", "active_developer")
        .agg(*_impact_aggs())
        .withColumn("avg_lines_per_pr", round2(F.col("_mean_changes")))
    )
    return _with_weekly_average(groups, "total_lines_touched").select(*IMPACT_COLUMNS)


WORK_COLUMNS = [
    "date_week", "active_developer", "total_commits", "local_commits", "web_commits",
    "total_additions", "total_deletions", "total_lines_touched", "total_net_lines",
    "avg_lines_per_commit",
]


def contributor_work(fact_commits: DataFrame, dim: DataFrame, extra_keys: list | None = None) -> DataFrame:
    """Weekly commit volume per developer, local and web-based commits, churn.

    The two distinct counts are computed by first aggregating per commit sha
    within each week and developer (one shuffle, partial aggregation keeps it
    small), then summing per week and developer, instead of the row-expanding
    plan Spark uses for several distinct aggregates.
    """
    keys = list(extra_keys or []) + ["date_week", "active_developer"]
    rows = drop_non_users(attach_contributors(fact_commits, dim)).select(
        *(extra_keys or []),
        week_start("commit_author_date").alias("date_week"),
        F.col("author_login").alias("active_developer"),
        "commit_sha",
        "commit_type",
        "additions",
        "deletions",
        "total_changes",
        (F.col("additions") - F.col("deletions")).alias("_net"),
    )
    per_sha = rows.groupBy(*keys, "commit_sha").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max(F.col("commit_type") == "local").alias("_local"),
        F.max(F.col("commit_type") == "web-based").alias("_web"),
        F.sum("additions").alias("_add"),
        F.sum("deletions").alias("_del"),
        F.sum("total_changes").alias("_tot"),
        F.count("total_changes").alias("_tot_n"),
        F.sum("_net").alias("_net"),
    )
    has_sha = F.col("commit_sha").isNotNull()
    out = per_sha.groupBy(*keys).agg(
        F.sum("_rows").alias("total_commits"),
        count_where(has_sha & F.col("_local")).alias("local_commits"),
        count_where(has_sha & F.col("_web")).alias("web_commits"),
        F.sum("_add").alias("total_additions"),
        F.sum("_del").alias("total_deletions"),
        F.sum("_tot").alias("total_lines_touched"),
        F.sum("_net").alias("total_net_lines"),
        F.sum("_tot_n").alias("_tot_n"),
    )
    out = out.withColumn(
        "avg_lines_per_commit", round2(ratio(F.col("total_lines_touched"), F.col("_tot_n")))
    )
    return out.select(*(extra_keys or []), *WORK_COLUMNS)


CYCLE_COLUMNS = [
    "date_month", "author_login", "avg_time_to_merge_hours", "avg_time_to_merge_days", "num_prs",
    "num_comments", "num_review_comments", "num_all_comments", "num_commits", "comments_per_pr",
    "commits_per_pr",
]


def cycle_time_by_author(fact_prs: DataFrame, dim: DataFrame) -> DataFrame:
    """Monthly time to merge and review activity of merged, non-draft PRs per author.

    Rows are first made distinct on (month, login, pr_id, three counters,
    created_at, merged_at), so repeated landings of an unchanged PR count once.
    """
    merged = non_draft(fact_prs.where(F.col("is_merged") == F.lit(True)))
    kept = drop_non_users(attach_contributors(merged, dim))
    distinct_rows = kept.select(
        month_start("created_at").alias("date_month"),
        "author_login",
        "pr_id",
        "comment_count",
        "review_comment_count",
        "commit_count",
        "created_at",
        "merged_at",
    ).distinct()
    agg = distinct_rows.groupBy("date_month", "author_login").agg(
        F.avg(hour_boundaries("created_at", "merged_at")).alias("avg_time_to_merge_hours"),
        F.count_distinct("pr_id").alias("num_prs"),
        F.sum("comment_count").alias("num_comments"),
        F.sum("review_comment_count").alias("num_review_comments"),
        F.sum("commit_count").alias("num_commits"),
    )
    return agg.select(
        "date_month",
        "author_login",
        "avg_time_to_merge_hours",
        (F.col("avg_time_to_merge_hours") / 24).alias("avg_time_to_merge_days"),
        "num_prs",
        "num_comments",
        "num_review_comments",
        (F.col("num_comments") + F.col("num_review_comments")).alias("num_all_comments"),
        "num_commits",
        ratio(F.col("num_comments") + F.col("num_review_comments"), F.col("num_prs")).alias("comments_per_pr"),
        ratio(F.col("num_commits"), F.col("num_prs")).alias("commits_per_pr"),
    )


WIP_COLUMNS = [
    "week_opened", "author_login", "staleness", "num_prs", "avg_hours_since_last_update",
    "avg_days_since_last_update", "total_additions", "total_deletions", "total_lines_changed",
    "avg_additions", "avg_deletions", "avg_total_changes", "small_prs", "medium_prs", "large_prs",
]


def wip_tracking(fact_prs: DataFrame, dim: DataFrame, as_of=None) -> DataFrame:
    """Open, non-draft PRs by week opened, author and staleness class.

    Staleness is measured from creation to last update, or, with ``as_of``
    (a zoneless timestamp), from the last update to that time.
    """
    open_prs = non_draft(fact_prs.where(F.col("pr_state") == F.lit("open")))
    kept = drop_non_users(attach_contributors(open_prs, dim))
    if as_of is None:
        hours = hour_boundaries("created_at", "updated_at")
    else:
        hours = hour_boundaries(F.col("updated_at"), F.lit(as_of).cast("timestamp_ntz"))
    rows = kept.select(
        week_start("created_at").alias("week_opened"),
        "author_login",
        "pr_id",
        "additions",
        "deletions",
        "total_changes",
        hours.alias("_h"),
    ).withColumn("staleness", staleness_class("_h"))
    agg = rows.groupBy("week_opened", "author_login", "staleness").agg(
        F.count_distinct("pr_id").alias("num_prs"),
        F.avg("_h").alias("avg_hours_since_last_update"),
        F.sum("additions").alias("total_additions"),
        F.sum("deletions").alias("total_deletions"),
        F.sum("total_changes").alias("total_lines_changed"),
        round2(F.avg("additions")).alias("avg_additions"),
        round2(F.avg("deletions")).alias("avg_deletions"),
        round2(F.avg("total_changes")).alias("avg_total_changes"),
        count_where(is_small("total_changes")).alias("small_prs"),
        count_where(is_medium("total_changes")).alias("medium_prs"),
        count_where(is_large("total_changes")).alias("large_prs"),
    )
    return agg.withColumn(
        "avg_days_since_last_update", F.col("avg_hours_since_last_update") / 24
    ).select(*WIP_COLUMNS)


def pull_request_kpis_by_repo(latest_prs: DataFrame, dim_latest: DataFrame) -> DataFrame:
    """Monthly volume, churn, time to merge and discussion per repository and author.

    Works on latest snapshots with a ``repo`` column and a dimension of one row per account, so that each pull
    request counts once, whatever its number.
    """
    kept = drop_non_users(attach_contributors(non_draft(latest_prs).drop("author_login"), dim_latest))
    merged = F.col("is_merged") == F.lit(True)
    groups = kept.groupBy("repo", month_start("created_at").alias("date_month"), "author_id").agg(
        F.max("author_login").alias("author_login"),
        F.count("*").alias("num_prs"),
        count_where(merged).alias("merged_prs"),
        count_where(F.col("pr_state") == "open").alias("open_prs"),
        F.sum(F.col("additions") + F.col("deletions")).cast("long").alias("total_lines_touched"),
        F.avg(F.when(merged, hour_boundaries("created_at", "merged_at"))).alias("avg_time_to_merge_hours"),
        (F.sum("comment_count") + F.sum("review_comment_count")).alias("_comments"),
    )
    return groups.withColumn("comments_per_pr", ratio(F.col("_comments"), F.col("num_prs"))).drop("_comments")


# Reference SQL (DuckDB) for the four KPI tables, over the marts SQL.
def _kpi_sql(body: str) -> str:
    from devpulse.operators.marts import MARTS_CTE_SQL

    return MARTS_CTE_SQL + ",\n" + body


CONTRIBUTOR_IMPACT_SQL = _kpi_sql("""
impact_rows AS (
  SELECT CAST(date_trunc('week', f.created_at) AS DATE) AS date_week, d.author_login AS active_developer,
    f.is_merged, f.additions, f.deletions, f.total_changes, f.net_changes, f.changed_files
  FROM fact_pull_requests f LEFT JOIN dim_contributors d ON f.author_id = d.author_id
  WHERE f.is_draft = false AND d.user_type IS DISTINCT FROM 'non-user'
),
impact_groups AS (
  SELECT date_week, active_developer, total_changes AS size,
    count(*) AS total_prs,
    count(CASE WHEN is_merged THEN 1 END) AS merged_prs,
    CAST(sum(additions) AS BIGINT) AS total_additions,
    CAST(sum(deletions) AS BIGINT) AS total_deletions,
    CAST(sum(total_changes) AS BIGINT) AS total_lines_touched,
    CAST(sum(net_changes) AS BIGINT) AS total_net_lines,
    CAST(sum(changed_files) AS BIGINT) AS total_changed_files,
    round(avg(total_changes) * 100) / 100 AS avg_lines_per_pr
  FROM impact_rows
  GROUP BY date_week, active_developer, total_changes
),
impact_weeks AS (
  SELECT date_week, sum(size) AS s, count(DISTINCT active_developer) AS d
  FROM impact_groups GROUP BY date_week
)
SELECT g.date_week, g.active_developer, g.total_prs, g.merged_prs, g.total_additions,
  g.total_deletions, g.total_lines_touched, g.total_net_lines, g.total_changed_files,
  g.avg_lines_per_pr,
  round(CAST(w.s AS DOUBLE) / NULLIF(w.d, 0) * 100) / 100 AS overall_weekly_avg
FROM impact_groups g JOIN impact_weeks w ON g.date_week IS NOT DISTINCT FROM w.date_week
""")

CONTRIBUTOR_WORK_SQL = _kpi_sql("""
work_rows AS (
  SELECT CAST(date_trunc('week', f.commit_author_date) AS DATE) AS date_week,
    d.author_login AS active_developer, f.*
  FROM fact_commits f LEFT JOIN dim_contributors d ON f.author_id = d.author_id
  WHERE d.user_type IS DISTINCT FROM 'non-user'
)
SELECT date_week, active_developer,
  count(*) AS total_commits,
  count(DISTINCT CASE WHEN commit_type = 'local' THEN commit_sha END) AS local_commits,
  count(DISTINCT CASE WHEN commit_type = 'web-based' THEN commit_sha END) AS web_commits,
  CAST(sum(additions) AS BIGINT) AS total_additions,
  CAST(sum(deletions) AS BIGINT) AS total_deletions,
  CAST(sum(total_changes) AS BIGINT) AS total_lines_touched,
  CAST(sum(additions - deletions) AS BIGINT) AS total_net_lines,
  round(avg(total_changes) * 100) / 100 AS avg_lines_per_commit
FROM work_rows
GROUP BY date_week, active_developer
""")

CYCLE_TIME_BY_AUTHOR_SQL = _kpi_sql("""
cycle_rows AS (
  SELECT DISTINCT CAST(date_trunc('month', f.created_at) AS DATE) AS date_month, d.author_login,
    f.pr_id, f.comment_count, f.review_comment_count, f.commit_count, f.created_at, f.merged_at
  FROM fact_pull_requests f LEFT JOIN dim_contributors d ON f.author_id = d.author_id
  WHERE f.is_merged = true AND f.is_draft = false AND d.user_type IS DISTINCT FROM 'non-user'
)
SELECT date_month, author_login,
  avg(date_diff('hour', created_at, merged_at)) AS avg_time_to_merge_hours,
  avg(date_diff('hour', created_at, merged_at)) / 24 AS avg_time_to_merge_days,
  count(DISTINCT pr_id) AS num_prs,
  CAST(sum(comment_count) AS BIGINT) AS num_comments,
  CAST(sum(review_comment_count) AS BIGINT) AS num_review_comments,
  CAST(sum(comment_count) + sum(review_comment_count) AS BIGINT) AS num_all_comments,
  CAST(sum(commit_count) AS BIGINT) AS num_commits,
  CAST(sum(comment_count) + sum(review_comment_count) AS DOUBLE) / NULLIF(count(DISTINCT pr_id), 0) AS comments_per_pr,
  CAST(sum(commit_count) AS DOUBLE) / NULLIF(count(DISTINCT pr_id), 0) AS commits_per_pr
FROM cycle_rows
GROUP BY date_month, author_login
""")


def wip_tracking_sql(as_of: str | None = None) -> str:
    """Reference SQL for wip_tracking, or its as-of variant when ``as_of`` is given."""
    hours = (
        "date_diff('hour', f.created_at, f.updated_at)"
        if as_of is None
        else f"date_diff('hour', f.updated_at, TIMESTAMP '{as_of}')"
    )
    return _kpi_sql(f"""
wip_rows AS (
  SELECT CAST(date_trunc('week', f.created_at) AS DATE) AS week_opened, d.author_login, f.pr_id,
    f.additions, f.deletions, f.total_changes, {hours} AS h
  FROM fact_pull_requests f LEFT JOIN dim_contributors d ON f.author_id = d.author_id
  WHERE f.pr_state = 'open' AND f.is_draft = false AND d.user_type IS DISTINCT FROM 'non-user'
),
wip_classed AS (
  SELECT *, CASE WHEN h < 24 THEN 'In Last Day' WHEN h < 168 THEN 'In Last Week'
    WHEN h < 720 THEN 'In Last Month' ELSE 'Over Month' END AS staleness
  FROM wip_rows
)
SELECT week_opened, author_login, staleness,
  count(DISTINCT pr_id) AS num_prs,
  avg(h) AS avg_hours_since_last_update,
  avg(h) / 24 AS avg_days_since_last_update,
  CAST(sum(additions) AS BIGINT) AS total_additions,
  CAST(sum(deletions) AS BIGINT) AS total_deletions,
  CAST(sum(total_changes) AS BIGINT) AS total_lines_changed,
  round(avg(additions) * 100) / 100 AS avg_additions,
  round(avg(deletions) * 100) / 100 AS avg_deletions,
  round(avg(total_changes) * 100) / 100 AS avg_total_changes,
  count(CASE WHEN total_changes < 50 THEN 1 END) AS small_prs,
  count(CASE WHEN total_changes BETWEEN 50 AND 200 THEN 1 END) AS medium_prs,
  count(CASE WHEN total_changes > 200 THEN 1 END) AS large_prs
FROM wip_classed
GROUP BY week_opened, author_login, staleness
""")


WIP_TRACKING_SQL = wip_tracking_sql()


LAST_PR_LANDING_SQL = "(SELECT max(_extracted_at) FROM raw_data_pull_requests)"

CONTRIBUTOR_IMPACT_WEEKLY_SQL = _kpi_sql("""
impact_rows AS (
  SELECT CAST(date_trunc('week', f.created_at) AS DATE) AS date_week, d.author_login AS active_developer,
    f.is_merged, f.additions, f.deletions, f.total_changes, f.net_changes, f.changed_files
  FROM fact_pull_requests f LEFT JOIN dim_contributors d ON f.author_id = d.author_id
  WHERE f.is_draft = false AND d.user_type IS DISTINCT FROM 'non-user'
),
impact_groups AS (
  SELECT date_week, active_developer, count(*) AS total_prs,
    count(CASE WHEN is_merged THEN 1 END) AS merged_prs,
    CAST(sum(additions) AS BIGINT) AS total_additions, CAST(sum(deletions) AS BIGINT) AS total_deletions,
    CAST(sum(total_changes) AS BIGINT) AS total_lines_touched, CAST(sum(net_changes) AS BIGINT) AS total_net_lines,
    CAST(sum(changed_files) AS BIGINT) AS total_changed_files,
    round(avg(total_changes) * 100) / 100 AS avg_lines_per_pr
  FROM impact_rows GROUP BY date_week, active_developer
),
impact_weeks AS (
  SELECT date_week, sum(total_changes) AS t, count(DISTINCT active_developer) AS d FROM impact_rows GROUP BY date_week
)
SELECT g.*, round(CAST(w.t AS DOUBLE) / NULLIF(w.d, 0) * 100) / 100 AS overall_weekly_avg
FROM impact_groups g JOIN impact_weeks w ON g.date_week IS NOT DISTINCT FROM w.date_week
""")

WIP_TRACKING_AS_OF_SQL = wip_tracking_sql().replace(
    "date_diff('hour', f.created_at, f.updated_at)", f"date_diff('hour', f.updated_at, {LAST_PR_LANDING_SQL})"
)

CONTRIBUTOR_WORK_BY_REPO_SQL = _kpi_sql("""
work_rows AS (
  SELECT nullif(regexp_extract(s.html_url, '^[^:/?#]+://[^/?#]*/([^/?#]+/[^/?#]+)', 1), '') AS repo,
    CAST(date_trunc('week', s.commit_author_date) AS DATE) AS date_week, d.author_login AS active_developer,
    s.commit_sha, CASE WHEN s.github_author_id = s.github_committer_id THEN 'local' ELSE 'web-based' END AS commit_type,
    s.additions, s.deletions, s.total_changes
  FROM stg_commits s LEFT JOIN dim_contributors d ON s.github_author_id = d.author_id
  WHERE d.user_type IS DISTINCT FROM 'non-user'
)
SELECT repo, date_week, active_developer, count(*) AS total_commits,
  count(DISTINCT CASE WHEN commit_type = 'local' THEN commit_sha END) AS local_commits,
  count(DISTINCT CASE WHEN commit_type = 'web-based' THEN commit_sha END) AS web_commits,
  CAST(sum(additions) AS BIGINT) AS total_additions, CAST(sum(deletions) AS BIGINT) AS total_deletions,
  CAST(sum(total_changes) AS BIGINT) AS total_lines_touched, CAST(sum(additions - deletions) AS BIGINT) AS total_net_lines,
  round(avg(total_changes) * 100) / 100 AS avg_lines_per_commit
FROM work_rows GROUP BY repo, date_week, active_developer
""")


def _by_repo_sql() -> str:
    from devpulse.operators.latest import latest_sql

    return latest_sql("""
SELECT CASE WHEN p.html_url SIMILAR TO '[^:]+://[^/]+/[^/]+/[^/]+.*' THEN regexp_extract(p.html_url, '://[^/]+/([^/]+/[^/]+)', 1) END AS repo,
  CAST(date_trunc('month', p.created_at) AS DATE) AS date_month, p.author_id, max(d.author_login) AS author_login, count(*) AS num_prs,
  count(*) FILTER (p.is_merged) AS merged_prs, count(*) FILTER (p.pr_state = 'open') AS open_prs,
  CAST(sum(p.additions + p.deletions) AS BIGINT) AS total_lines_touched,
  avg(date_diff('hour', p.created_at, p.merged_at)) FILTER (p.is_merged) AS avg_time_to_merge_hours,
  (sum(p.comment_count) + sum(p.review_comment_count)) / count(*) AS comments_per_pr
FROM latest_pull_requests p LEFT JOIN dim_contributors_latest d ON d.author_id = p.author_id
WHERE p.is_draft = false AND d.user_type IS DISTINCT FROM 'non-user'
GROUP BY 1, 2, 3""")


PULL_REQUEST_KPIS_BY_REPO_SQL = _by_repo_sql()
PULL_REQUEST_KPIS_SQL = f"""
SELECT 'contributor_impact' AS kpi, date_week AS period_start, active_developer AS developer, NULL AS staleness, count(*) AS kpi_rows,
  CAST(sum(total_prs) AS BIGINT) AS pull_requests, CAST(sum(total_lines_touched) AS BIGINT) AS lines, CAST(NULL AS DOUBLE) AS hours
FROM ({CONTRIBUTOR_IMPACT_SQL}) GROUP BY 2, 3
UNION ALL SELECT 'cycle_time_by_author', date_month, author_login, NULL, 1, num_prs, NULL, avg_time_to_merge_hours FROM ({CYCLE_TIME_BY_AUTHOR_SQL})
UNION ALL SELECT 'wip_tracking', week_opened, author_login, staleness, 1, num_prs, total_lines_changed, avg_hours_since_last_update FROM ({WIP_TRACKING_SQL})"""
