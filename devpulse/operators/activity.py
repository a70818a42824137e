"""Delivery and community reports over the latest snapshots and the activity log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from devpulse.functions.columns import (
    churn_total,
    count_where,
    hour_boundaries,
    month_start,
    normal_email,
    ratio,
    week_start,
)


def weekly_active_developers(activity: DataFrame) -> DataFrame:
    """Distinct active accounts, user accounts and logins per week."""
    rows = activity.where(F.col("activity_at").isNotNull()).select(
        week_start("activity_at").alias("date_week"),
        "author_id",
        "author_login",
        (F.col("author_type") == "User").alias("_user"),
    ).distinct()
    return rows.groupBy("date_week").agg(
        F.count_distinct("author_id").alias("active_accounts"),
        F.count_distinct(F.when(F.col("_user"), F.col("author_id"))).alias("active_users"),
        F.count_distinct("author_login").alias("active_logins"),
    )


def weekly_active_developers_approx(activity: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct active accounts per week (relative error ``rsd``)."""
    return (
        activity.where(F.col("activity_at").isNotNull())
        .groupBy(week_start("activity_at").alias("date_week"))
        .agg(F.approx_count_distinct("author_id", rsd).cast("double").alias("active_accounts_approx"))
    )


def monthly_commit_emails_approx(stg_commits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct normalised author emails per month."""
    return (
        stg_commits.where(F.col("commit_author_date").isNotNull() & F.col("commit_author_email").isNotNull())
        .groupBy(month_start("commit_author_date").alias("date_month"))
        .agg(
            F.approx_count_distinct(normal_email("commit_author_email"), rsd)
            .cast("double").alias("distinct_emails_approx")
        )
    )


def weekly_team_summary(latest_prs: DataFrame, latest_issues: DataFrame, latest_commits: DataFrame,
                        activity: DataFrame) -> DataFrame:
    """Weekly PRs opened and merged, issues opened and closed, commits and active accounts.

    Latest snapshots hold one row per key, so their counts are row counts;
    all six measures come from one tagged union and one aggregation.
    """
    none = F.lit(None).cast("bigint")

    def tagged(df: DataFrame, ts: str, kind: str, who=None) -> DataFrame:
        return df.where(F.col(ts).isNotNull()).select(
            week_start(ts).alias("date_week"), F.lit(kind).alias("_kind"),
            (who if who is not None else none).alias("_who"),
        )

    rows = (
        tagged(latest_prs, "created_at", "prs_opened")
        .unionByName(tagged(latest_prs, "merged_at", "prs_merged"))
        .unionByName(tagged(latest_issues, "created_at", "issues_opened"))
        .unionByName(tagged(latest_issues, "closed_at", "issues_closed"))
        .unionByName(tagged(latest_commits, "commit_author_date", "commits"))
        .unionByName(tagged(activity, "activity_at", "active", F.col("author_id")))
    )
    kinds = ["prs_opened", "prs_merged", "issues_opened", "issues_closed", "commits"]
    out = rows.groupBy("date_week").agg(
        *[count_where(F.col("_kind") == k).alias(k) for k in kinds],
        F.count_distinct("_who").alias("active_accounts"),
    )
    return out.where(F.greatest(*[F.col(c) for c in kinds + ["active_accounts"]]) > 0)


def developer_scorecard(dim_latest: DataFrame, latest_prs: DataFrame, latest_commits: DataFrame,
                        latest_issues: DataFrame) -> DataFrame:
    """Whole-period totals per contributor, each fact aggregated per account before joining."""
    prs = latest_prs.groupBy("author_id").agg(
        F.count(F.lit(1)).alias("prs_opened"),
        count_where(F.col("is_merged")).alias("prs_merged"),
        F.avg(hour_boundaries("created_at", "merged_at")).alias("avg_hours_to_merge"),
    )
    commits = latest_commits.groupBy(F.col("github_author_id").alias("author_id")).agg(
        F.count(F.lit(1)).alias("commits"),
        F.sum("additions").alias("_add"),
        F.sum("deletions").alias("_del"),
    )
    issues = latest_issues.groupBy("author_id").agg(F.count(F.lit(1)).alias("issues_opened"))
    j = (
        dim_latest.select("author_id", "author_login", "user_type")
        .join(prs, "author_id", "left")
        .join(commits, "author_id", "left")
        .join(issues, "author_id", "left")
    )
    zero = F.lit(0).cast("bigint")
    return j.select(
        "author_id", "author_login", "user_type",
        F.coalesce("prs_opened", zero).alias("prs_opened"),
        F.coalesce("prs_merged", zero).alias("prs_merged"),
        F.coalesce("commits", zero).alias("commits"),
        F.coalesce("_add", zero).alias("lines_added"),
        F.coalesce("_del", zero).alias("lines_deleted"),
        F.coalesce("issues_opened", zero).alias("issues_opened"),
        "avg_hours_to_merge",
    )


def first_time_contributors_monthly(dim_latest: DataFrame) -> DataFrame:
    """New contributors per month of first activity, by the kind of that first activity."""
    first = F.col("first_activity_at")
    return (
        dim_latest.where(first.isNotNull())
        .groupBy(month_start(first).alias("date_month"))
        .agg(
            F.count(F.lit(1)).alias("new_contributors"),
            count_where(F.col("user_type") == "user").alias("new_users"),
            count_where(F.col("first_pr_at") == first).alias("first_via_pr"),
            count_where(F.col("first_issue_at") == first).alias("first_via_issue"),
            count_where(F.col("first_commit_at") == first).alias("first_via_commit"),
        )
    )


def contributor_retention_cohorts(dim_latest: DataFrame, activity: DataFrame) -> DataFrame:
    """Cohorts by month of first activity and how many stay active k months later.

    Every (cohort, k) up to the last month of activity is present, zeros
    included; the grid is generated per cohort with ``sequence``.
    """
    cohorts = dim_latest.where(F.col("first_activity_at").isNotNull()).select(
        "author_id", month_start("first_activity_at").alias("cohort_month")
    )
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    last_month = activity.select(F.max(month_start("activity_at"))).scalar()
    span = F.months_between(last_month, F.col("cohort_month")).cast("int")
    grid = sizes.select(
        "cohort_month", "cohort_size",
        F.explode(F.sequence(F.lit(0), F.greatest(span, F.lit(0)))).alias("months_since"),
    )
    active_months = (
        activity.where(F.col("author_id").isNotNull() & F.col("activity_at").isNotNull())
        .select("author_id", month_start("activity_at").alias("_month"))
        .distinct()
    )
    active = (
        active_months.join(cohorts, "author_id")
        .select("cohort_month", F.months_between("_month", "cohort_month").cast("int").alias("months_since"))
        .groupBy("cohort_month", "months_since")
        .agg(F.count(F.lit(1)).alias("active"))
    )
    out = grid.join(active, ["cohort_month", "months_since"], "left")
    return out.select(
        "cohort_month",
        F.col("months_since").cast("int").alias("months_since"),
        "cohort_size",
        F.coalesce("active", F.lit(0)).cast("bigint").alias("active"),
        ratio(F.coalesce("active", F.lit(0)), F.col("cohort_size")).alias("retention"),
    )


def stale_open_prs(latest_prs: DataFrame, as_of, min_hours: int = 720) -> DataFrame:
    """Open, non-draft PRs idle for at least ``min_hours`` hour boundaries at ``as_of``."""
    as_of_col = as_of if isinstance(as_of, F.Column) else F.lit(as_of).cast("timestamp_ntz")
    idle = hour_boundaries(F.col("updated_at"), as_of_col)
    return (
        latest_prs.where((F.col("pr_state") == "open") & (F.col("is_draft") == F.lit(False)))
        .select(
            "pr_id", "pr_number", "author_login", "created_at", "updated_at",
            idle.alias("hours_idle"),
            churn_total("additions", "deletions").alias("total_changes"),
        )
        .where(F.col("hours_idle") >= min_hours)
    )


def unlinked_commit_authors(latest_commits: DataFrame) -> DataFrame:
    """Commits without a linked account, by normalised email, with the account it suggests."""
    c = latest_commits.where(F.col("commit_author_email").isNotNull()).select(
        normal_email("commit_author_email").alias("email"),
        "github_author_id", "commit_author_name", "commit_author_date",
    )
    unlinked = c.where(F.col("github_author_id").isNull()).groupBy("email").agg(
        F.count(F.lit(1)).alias("commits"),
        F.count_distinct("commit_author_name").alias("names"),
        F.min("commit_author_date").alias("first_at"),
        F.max("commit_author_date").alias("last_at"),
    )
    candidates = c.where(F.col("github_author_id").isNotNull()).groupBy("email").agg(
        F.count_distinct("github_author_id").alias("candidate_accounts"),
        F.min("github_author_id").alias("_only"),
    )
    j = unlinked.join(candidates, "email", "left")
    n = F.coalesce(F.col("candidate_accounts"), F.lit(0)).cast("bigint")
    return j.select(
        "email", "commits", "names", "first_at", "last_at",
        n.alias("candidate_accounts"),
        F.when(n == 1, F.col("_only")).alias("linked_account_id"),
    )


def merge_rate_by_size_class(lifecycle_with_state: DataFrame) -> DataFrame:
    """Share of closed, non-draft PRs merged, and mean hours to merge, per size class."""
    closed = lifecycle_with_state.where((F.col("pr_state") == "closed") & (F.col("is_draft") == F.lit(False)))
    merged = F.coalesce(F.col("is_merged"), F.lit(False))
    agg = closed.groupBy("size_class").agg(
        F.count(F.lit(1)).alias("closed_prs"),
        count_where(merged).alias("merged_prs"),
        F.avg(F.when(merged, F.col("hours_to_merge"))).alias("avg_hours_to_merge"),
    )
    return agg.select(
        "size_class", "closed_prs", "merged_prs",
        ratio(F.col("merged_prs"), F.col("closed_prs")).alias("merge_rate"),
        "avg_hours_to_merge",
    )


def issue_close_time_monthly(latest_issues: DataFrame) -> DataFrame:
    """Issues closed per month by close reason, with mean hours from opening to closing."""
    closed = latest_issues.where((F.col("issue_state") == "closed") & F.col("closed_at").isNotNull())
    reason = F.col("state_reason")
    return closed.groupBy(month_start("closed_at").alias("date_month")).agg(
        F.count(F.lit(1)).alias("closed_issues"),
        count_where(reason == "completed").alias("completed"),
        count_where(reason == "not_planned").alias("not_planned"),
        count_where(~F.coalesce(reason.isin("completed", "not_planned"), F.lit(False))).alias("other_reason"),
        F.avg(hour_boundaries("created_at", "closed_at")).alias("avg_hours_to_close"),
    )


LABELS_SCHEMA = "array<struct<name: string>>"


def issue_label_counts(latest_issues: DataFrame) -> DataFrame:
    """Open and closed issues per exact label name; a label twice on one issue counts once."""
    labelled = latest_issues.select(
        "issue_id", "issue_state", F.explode(F.from_json("labels", LABELS_SCHEMA)).alias("_l")
    ).select("issue_id", "issue_state", F.col("_l.name").alias("label"))
    per_issue = labelled.where(F.col("label").isNotNull()).distinct()
    return per_issue.groupBy("label").agg(
        F.count_distinct("issue_id").alias("issues"),
        F.count_distinct(F.when(F.col("issue_state") == "open", F.col("issue_id"))).alias("open_issues"),
        F.count_distinct(F.when(F.col("issue_state") == "closed", F.col("issue_id"))).alias("closed_issues"),
    )


def assignee_open_issues(latest_issues: DataFrame) -> DataFrame:
    """Open issue workload per assignee login; NULL is the unassigned group."""
    return (
        latest_issues.where(F.col("issue_state") == "open")
        .groupBy("assignee_login")
        .agg(
            F.count(F.lit(1)).alias("open_issues"),
            F.min("created_at").alias("oldest_created_at"),
            F.max("created_at").alias("newest_created_at"),
            count_where(F.col("is_locked")).alias("locked_issues"),
        )
    )


def commit_type_share_monthly(fact_commits: DataFrame) -> DataFrame:
    """Distinct commits per month and the share made locally; per-sha pre-aggregation."""
    per_sha = (
        fact_commits.where(F.col("commit_sha").isNotNull() & F.col("commit_author_date").isNotNull())
        .groupBy(month_start("commit_author_date").alias("date_month"), "commit_sha")
        .agg(
            F.max(F.col("commit_type") == "local").alias("_local"),
            F.max(F.col("commit_type") == "web-based").alias("_web"),
        )
    )
    agg = per_sha.groupBy("date_month").agg(
        F.count(F.lit(1)).alias("commits"),
        count_where(F.col("_local")).alias("local_commits"),
        count_where(F.col("_web")).alias("web_commits"),
    )
    return agg.withColumn("local_share", ratio(F.col("local_commits"), F.col("commits")))


def non_user_share_weekly(activity: DataFrame) -> DataFrame:
    """Weekly share of activity by accounts whose type is not exactly 'User', per kind."""
    linked = F.col("author_id").isNotNull()
    agg = (
        activity.where(F.col("activity_at").isNotNull())
        .groupBy(week_start("activity_at").alias("date_week"), "activity_kind")
        .agg(
            F.count(F.lit(1)).alias("activities"),
            count_where(~linked).alias("unlinked"),
            count_where(linked & ~F.col("author_type").eqNullSafe("User")).alias("non_user"),
        )
    )
    return agg.withColumn("non_user_share", ratio(F.col("non_user"), F.col("activities") - F.col("unlinked")))


def merged_pr_commits(latest_prs: DataFrame, latest_commits: DataFrame) -> DataFrame:
    """Each merged PR with its merge commit, when that commit was captured."""
    prs = latest_prs.where((F.col("is_merged") == F.lit(True)) & F.col("merge_commit_sha").isNotNull()).select(
        "pr_id", "pr_number", "merge_commit_sha", "merged_at"
    )
    commits = latest_commits.select(
        F.col("commit_sha").alias("_sha"),
        "github_committer_login",
        F.when(F.col("github_author_id") == F.col("github_committer_id"), F.lit("local"))
        .otherwise(F.lit("web-based")).alias("_type"),
        "total_changes",
        "committer_date",
    )
    j = prs.join(commits, prs["merge_commit_sha"] == commits["_sha"], "left")
    found = F.col("_sha").isNotNull()
    return j.select(
        "pr_id", "pr_number", "merge_commit_sha",
        found.alias("commit_found"),
        F.col("github_committer_login").alias("committer_login"),
        F.col("_type").alias("commit_type"),
        F.col("total_changes").alias("commit_lines"),
        hour_boundaries("merged_at", "committer_date").alias("hours_merge_to_commit"),
    )


def top_contributors_monthly(latest_commits: DataFrame, dim_latest: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` commit authors per month by lines touched.

    The rank filter sits right on ``row_number``, so Spark applies a partial
    per-partition top-k before the shuffle and no month is gathered whole.
    """
    per_author = (
        latest_commits.where(F.col("github_author_id").isNotNull() & F.col("commit_author_date").isNotNull())
        .groupBy(month_start("commit_author_date").alias("date_month"), F.col("github_author_id").alias("author_id"))
        .agg(
            F.sum(F.coalesce(F.col("total_changes"), F.lit(0))).cast("bigint").alias("lines_touched"),
            F.count(F.lit(1)).alias("commits"),
        )
    )
    w = Window.partitionBy("date_month").orderBy(F.desc("lines_touched"), F.desc("commits"), F.asc("author_id"))
    top = per_author.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    names = dim_latest.select("author_id", "author_login", "user_type")
    return top.join(names, "author_id", "left").select(
        "date_month", F.col("rank").cast("int").alias("rank"), "author_id", "author_login", "user_type",
        "lines_touched", "commits",
    )


def pr_size_staleness_correlation(lifecycle_with_state: DataFrame) -> DataFrame:
    """Pearson correlation of open PR size and creation-to-update hours, overall and per size class."""
    x = churn_total("additions", "deletions").cast("double")
    rows = lifecycle_with_state.where(
        (F.col("pr_state") == "open") & (F.col("is_draft") == F.lit(False))
    ).select("size_class", x.alias("x"), F.col("hours_to_update").cast("double").alias("y"))
    rows = rows.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    agg = rows.rollup("size_class").agg(
        F.grouping("size_class").alias("_all"),
        F.count(F.lit(1)).alias("pairs"),
        F.corr("x", "y").alias("_r"),
        F.var_pop("x").alias("_vx"),
        F.var_pop("y").alias("_vy"),
        F.avg("x").alias("avg_lines"),
        F.avg("y").alias("avg_hours"),
    )
    defined = (F.col("pairs") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return agg.select(
        F.when(F.col("_all") == 1, F.lit("all")).otherwise(F.col("size_class")).alias("scope"),
        "pairs",
        F.when(defined, F.col("_r")).alias("pearson_r"),
        "avg_lines", "avg_hours",
    )


def commit_activity_heatmap(latest_commits: DataFrame) -> DataFrame:
    """Commits by weekday (1 = Monday) and hour of the author time."""
    t = F.col("commit_author_date")
    return (
        latest_commits.where(t.isNotNull())
        .groupBy((F.weekday(t) + 1).cast("int").alias("weekday"), F.hour(t).cast("int").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("commits"),
            F.count_distinct("github_author_id").alias("authors"),
            count_where(F.col("github_author_type") == "Bot").alias("bot_commits"),
        )
    )


def _merge_hours(lifecycle: DataFrame) -> DataFrame:
    return lifecycle.where(F.col("hours_to_merge").isNotNull() & F.col("created_at").isNotNull()).select(
        month_start("created_at").alias("date_month"), F.col("hours_to_merge").alias("h")
    )


def time_to_merge_percentiles(lifecycle: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of hours to merge per month."""
    return _merge_hours(lifecycle).groupBy("date_month").agg(
        F.count(F.lit(1)).alias("merged_prs"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY h)").cast("bigint").alias("p50_hours"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY h)").cast("bigint").alias("p90_hours"),
        F.max("h").alias("max_hours"),
    )


def time_to_merge_quantiles_approx(lifecycle: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile (rank error about 1/accuracy of n)."""
    agg = _merge_hours(lifecycle).groupBy("date_month").agg(
        F.count(F.lit(1)).alias("merged_prs"),
        F.percentile_approx("h", [0.5, 0.9], accuracy).alias("_q"),
        F.max("h").alias("max_hours"),
    )
    return agg.select(
        "date_month", "merged_prs",
        F.col("_q")[0].cast("bigint").alias("p50_hours"),
        F.col("_q")[1].cast("bigint").alias("p90_hours"),
        "max_hours",
    )


def base_branch_monthly(latest_prs: DataFrame) -> DataFrame:
    """PRs opened and merged per month and target branch, with mean size."""
    return (
        latest_prs.where(F.col("created_at").isNotNull())
        .groupBy(month_start("created_at").alias("date_month"), "base_branch")
        .agg(
            F.count(F.lit(1)).alias("opened"),
            count_where(F.col("is_merged")).alias("merged"),
            F.avg(churn_total("additions", "deletions")).alias("avg_total_changes"),
        )
    )


def repo_of_url(url: str | F.Column) -> F.Column:
    """``owner/name``: the first two path segments of a web URL, NULL if absent."""
    u = F.col(url) if isinstance(url, str) else url
    found = F.regexp_extract(u, r"^[^:/?#]+://[^/?#]*/([^/?#]+/[^/?#]+)", 1)
    return F.when(found != "", found)


# Reference SQL (DuckDB) for the reports, over the latest-snapshot SQL.
def _report_sql(body: str) -> str:
    from devpulse.operators.latest import latest_sql

    return latest_sql(body)


WEEKLY_ACTIVE_DEVELOPERS_SQL = _report_sql("""
SELECT CAST(date_trunc('week', activity_at) AS DATE) AS date_week,
  count(DISTINCT author_id) AS active_accounts,
  count(DISTINCT CASE WHEN author_type = 'User' THEN author_id END) AS active_users,
  count(DISTINCT author_login) AS active_logins
FROM activity_union WHERE activity_at IS NOT NULL GROUP BY 1""")

WEEKLY_TEAM_SUMMARY_SQL = _report_sql("""
, w AS (
  SELECT CAST(date_trunc('week', created_at) AS DATE) AS wk, 'po' AS k, CAST(pr_id AS VARCHAR) AS v FROM latest_pull_requests WHERE created_at IS NOT NULL
  UNION ALL SELECT CAST(date_trunc('week', merged_at) AS DATE), 'pm', CAST(pr_id AS VARCHAR) FROM latest_pull_requests WHERE merged_at IS NOT NULL
  UNION ALL SELECT CAST(date_trunc('week', created_at) AS DATE), 'io', CAST(issue_id AS VARCHAR) FROM latest_issues WHERE created_at IS NOT NULL
  UNION ALL SELECT CAST(date_trunc('week', closed_at) AS DATE), 'ic', CAST(issue_id AS VARCHAR) FROM latest_issues WHERE closed_at IS NOT NULL
  UNION ALL SELECT CAST(date_trunc('week', commit_author_date) AS DATE), 'c', commit_sha FROM latest_commits WHERE commit_author_date IS NOT NULL
  UNION ALL SELECT CAST(date_trunc('week', activity_at) AS DATE), 'a', CAST(author_id AS VARCHAR) FROM activity_union WHERE activity_at IS NOT NULL
)
SELECT wk AS date_week,
  count(DISTINCT CASE WHEN k = 'po' THEN v END) AS prs_opened,
  count(DISTINCT CASE WHEN k = 'pm' THEN v END) AS prs_merged,
  count(DISTINCT CASE WHEN k = 'io' THEN v END) AS issues_opened,
  count(DISTINCT CASE WHEN k = 'ic' THEN v END) AS issues_closed,
  count(DISTINCT CASE WHEN k = 'c' THEN v END) AS commits,
  count(DISTINCT CASE WHEN k = 'a' THEN v END) AS active_accounts
FROM w GROUP BY wk
HAVING greatest(prs_opened, prs_merged, issues_opened, issues_closed, commits, active_accounts) > 0""".replace("\n, w AS", "SELECT * FROM (WITH w AS", 1) + ")")

DEVELOPER_SCORECARD_SQL = _report_sql("""
SELECT d.author_id, d.author_login, d.user_type,
  (SELECT count(*) FROM latest_pull_requests p WHERE p.author_id = d.author_id) AS prs_opened,
  (SELECT count(*) FROM latest_pull_requests p WHERE p.author_id = d.author_id AND p.is_merged) AS prs_merged,
  (SELECT count(*) FROM latest_commits c WHERE c.github_author_id = d.author_id) AS commits,
  (SELECT CAST(coalesce(sum(additions), 0) AS BIGINT) FROM latest_commits c WHERE c.github_author_id = d.author_id) AS lines_added,
  (SELECT CAST(coalesce(sum(deletions), 0) AS BIGINT) FROM latest_commits c WHERE c.github_author_id = d.author_id) AS lines_deleted,
  (SELECT count(*) FROM latest_issues i WHERE i.author_id = d.author_id) AS issues_opened,
  (SELECT avg(date_diff('hour', p.created_at, p.merged_at)) FROM latest_pull_requests p WHERE p.author_id = d.author_id) AS avg_hours_to_merge
FROM dim_contributors_latest d""")

FIRST_TIME_CONTRIBUTORS_MONTHLY_SQL = _report_sql("""
SELECT CAST(date_trunc('month', first_activity_at) AS DATE) AS date_month, count(*) AS new_contributors,
  count(CASE WHEN user_type = 'user' THEN 1 END) AS new_users,
  count(CASE WHEN first_pr_at = first_activity_at THEN 1 END) AS first_via_pr,
  count(CASE WHEN first_issue_at = first_activity_at THEN 1 END) AS first_via_issue,
  count(CASE WHEN first_commit_at = first_activity_at THEN 1 END) AS first_via_commit
FROM dim_contributors_latest WHERE first_activity_at IS NOT NULL GROUP BY 1""")

UNLINKED_COMMIT_AUTHORS_SQL = _report_sql("""
SELECT * FROM (WITH c AS (
  SELECT regexp_replace(lower(commit_author_email), '^\\s+|\\s+$', '', 'g') AS email, github_author_id, commit_author_name, commit_author_date
  FROM latest_commits WHERE commit_author_email IS NOT NULL
), cand AS (
  SELECT email, count(DISTINCT github_author_id) AS n, min(github_author_id) AS only_id FROM c WHERE github_author_id IS NOT NULL GROUP BY email
)
SELECT u.email, count(*) AS commits, count(DISTINCT commit_author_name) AS names, min(commit_author_date) AS first_at,
  max(commit_author_date) AS last_at, coalesce(max(cand.n), 0) AS candidate_accounts,
  CASE WHEN max(cand.n) = 1 THEN max(cand.only_id) END AS linked_account_id
FROM c u LEFT JOIN cand USING (email) WHERE u.github_author_id IS NULL GROUP BY u.email)""")

MERGE_RATE_BY_SIZE_CLASS_SQL = _report_sql("""
SELECT l.size_class, count(*) AS closed_prs, count(CASE WHEN p.is_merged THEN 1 END) AS merged_prs,
  count(CASE WHEN p.is_merged THEN 1 END) / count(*) AS merge_rate,
  avg(CASE WHEN p.is_merged THEN l.hours_to_merge END) AS avg_hours_to_merge
FROM pr_lifecycle_hours l JOIN latest_pull_requests p USING (pr_id)
WHERE p.pr_state = 'closed' AND p.is_draft = false GROUP BY l.size_class""")

ISSUE_CLOSE_TIME_MONTHLY_SQL = _report_sql("""
SELECT CAST(date_trunc('month', closed_at) AS DATE) AS date_month, count(*) AS closed_issues,
  count(CASE WHEN state_reason = 'completed' THEN 1 END) AS completed,
  count(CASE WHEN state_reason = 'not_planned' THEN 1 END) AS not_planned,
  count(CASE WHEN state_reason IS NULL OR state_reason NOT IN ('completed', 'not_planned') THEN 1 END) AS other_reason,
  avg(date_diff('hour', created_at, closed_at)) AS avg_hours_to_close
FROM latest_issues WHERE issue_state = 'closed' AND closed_at IS NOT NULL GROUP BY 1""")

ISSUE_LABEL_COUNTS_SQL = _report_sql("""
SELECT * FROM (WITH l AS (
  SELECT DISTINCT issue_id, issue_state, unnest(CAST(json_extract_string(labels, '$[*].name') AS VARCHAR[])) AS label FROM latest_issues
)
SELECT label, count(DISTINCT issue_id) AS issues,
  count(DISTINCT CASE WHEN issue_state = 'open' THEN issue_id END) AS open_issues,
  count(DISTINCT CASE WHEN issue_state = 'closed' THEN issue_id END) AS closed_issues
FROM l WHERE label IS NOT NULL GROUP BY label)""")

ASSIGNEE_OPEN_ISSUES_SQL = _report_sql("""
SELECT assignee_login, count(*) AS open_issues, min(created_at) AS oldest_created_at, max(created_at) AS newest_created_at,
  count(CASE WHEN is_locked THEN 1 END) AS locked_issues
FROM latest_issues WHERE issue_state = 'open' GROUP BY assignee_login""")

COMMIT_TYPE_SHARE_MONTHLY_SQL = _report_sql("""
SELECT CAST(date_trunc('month', commit_author_date) AS DATE) AS date_month, count(DISTINCT commit_sha) AS commits,
  count(DISTINCT CASE WHEN commit_type = 'local' THEN commit_sha END) AS local_commits,
  count(DISTINCT CASE WHEN commit_type = 'web-based' THEN commit_sha END) AS web_commits,
  count(DISTINCT CASE WHEN commit_type = 'local' THEN commit_sha END) / count(DISTINCT commit_sha) AS local_share
FROM fact_commits WHERE commit_sha IS NOT NULL AND commit_author_date IS NOT NULL GROUP BY 1""")

NON_USER_SHARE_WEEKLY_SQL = _report_sql("""
SELECT CAST(date_trunc('week', activity_at) AS DATE) AS date_week, activity_kind, count(*) AS activities,
  count(CASE WHEN author_id IS NULL THEN 1 END) AS unlinked,
  count(CASE WHEN author_id IS NOT NULL AND author_type IS DISTINCT FROM 'User' THEN 1 END) AS non_user,
  count(CASE WHEN author_id IS NOT NULL AND author_type IS DISTINCT FROM 'User' THEN 1 END)
    / NULLIF(count(*) - count(CASE WHEN author_id IS NULL THEN 1 END), 0) AS non_user_share
FROM activity_union WHERE activity_at IS NOT NULL GROUP BY 1, 2""")

MERGED_PR_COMMITS_SQL = _report_sql("""
SELECT p.pr_id, p.pr_number, p.merge_commit_sha, c.commit_sha IS NOT NULL AS commit_found,
  c.github_committer_login AS committer_login,
  CASE WHEN c.commit_sha IS NULL THEN NULL WHEN c.github_author_id = c.github_committer_id THEN 'local' ELSE 'web-based' END AS commit_type,
  c.total_changes AS commit_lines, date_diff('hour', p.merged_at, c.committer_date) AS hours_merge_to_commit
FROM latest_pull_requests p LEFT JOIN latest_commits c ON c.commit_sha = p.merge_commit_sha
WHERE p.is_merged = true AND p.merge_commit_sha IS NOT NULL""")

TOP_CONTRIBUTORS_MONTHLY_SQL = _report_sql("""
SELECT * FROM (WITH a AS (
  SELECT CAST(date_trunc('month', commit_author_date) AS DATE) AS date_month, github_author_id AS author_id,
    CAST(sum(coalesce(total_changes, 0)) AS BIGINT) AS lines_touched, count(*) AS commits
  FROM latest_commits WHERE github_author_id IS NOT NULL AND commit_author_date IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY date_month ORDER BY lines_touched DESC, commits DESC, author_id) AS INTEGER) AS rank FROM a
)
SELECT r.date_month, r.rank, r.author_id, d.author_login, d.user_type, r.lines_touched, r.commits
FROM r LEFT JOIN dim_contributors_latest d USING (author_id) WHERE r.rank <= 10)""")

COMMIT_ACTIVITY_HEATMAP_SQL = _report_sql("""
SELECT CAST(isodow(commit_author_date) AS INTEGER) AS weekday, CAST(hour(commit_author_date) AS INTEGER) AS hour,
  count(*) AS commits, count(DISTINCT github_author_id) AS authors,
  count(CASE WHEN github_author_type = 'Bot' THEN 1 END) AS bot_commits
FROM latest_commits WHERE commit_author_date IS NOT NULL GROUP BY 1, 2""")

TIME_TO_MERGE_PERCENTILES_SQL = _report_sql("""
SELECT CAST(date_trunc('month', created_at) AS DATE) AS date_month, count(*) AS merged_prs,
  CAST(quantile_disc(hours_to_merge, 0.5) AS BIGINT) AS p50_hours,
  CAST(quantile_disc(hours_to_merge, 0.9) AS BIGINT) AS p90_hours,
  max(hours_to_merge) AS max_hours
FROM pr_lifecycle_hours WHERE hours_to_merge IS NOT NULL AND created_at IS NOT NULL GROUP BY 1""")

BASE_BRANCH_MONTHLY_SQL = _report_sql("""
SELECT CAST(date_trunc('month', created_at) AS DATE) AS date_month, base_branch, count(*) AS opened,
  count(CASE WHEN is_merged THEN 1 END) AS merged, avg(additions + deletions) AS avg_total_changes
FROM latest_pull_requests WHERE created_at IS NOT NULL GROUP BY 1, 2""")


def knowledge_concentration_monthly(latest_commits: DataFrame) -> DataFrame:
    """Per month: authors, lines touched, and the bus factor of linked commit authors.

    ``bus_factor`` is the fewest authors whose lines touched (NULL as 0) reach
    at least half of the month's total, taking authors from the largest down
    (ties by author id); ``top_author_share`` is the largest author's share.
    Months with no lines touched have a NULL bus factor and share.
    """
    per_author = (
        latest_commits.where(F.col("github_author_id").isNotNull() & F.col("commit_author_date").isNotNull())
        .groupBy(month_start("commit_author_date").alias("date_month"), F.col("github_author_id").alias("author_id"))
        .agg(F.sum(F.coalesce(F.col("total_changes"), F.lit(0))).cast("bigint").alias("lines"))
    )
    totals = per_author.groupBy("date_month").agg(
        F.count(F.lit(1)).alias("authors"),
        F.sum("lines").alias("lines_touched"),
        F.max("lines").alias("_top"),
    )
    ranked = per_author.withColumn(
        "_before",
        F.coalesce(
            F.sum("lines").over(
                Window.partitionBy("date_month").orderBy(F.desc("lines"), F.asc("author_id"))
                .rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).withColumn("_rank", F.row_number().over(Window.partitionBy("date_month").orderBy(F.desc("lines"), F.asc("author_id"))))
    crossing = ranked.join(totals.select("date_month", "lines_touched"), "date_month").where(
        (F.col("lines_touched") > 0) & (F.col("_before") * 2 < F.col("lines_touched"))
        & ((F.col("_before") + F.col("lines")) * 2 >= F.col("lines_touched"))
    ).select("date_month", F.col("_rank").cast("bigint").alias("bus_factor"))
    out = totals.join(crossing, "date_month", "left")
    return out.select(
        "date_month", "authors", "lines_touched", "bus_factor",
        ratio(F.col("_top"), F.col("lines_touched")).alias("top_author_share"),
    )

STALE_OPEN_PRS_SQL = _report_sql("""
SELECT * FROM (SELECT pr_id, pr_number, author_login, created_at, updated_at,
  date_diff('hour', updated_at, (SELECT max(_extracted_at) FROM raw_data_pull_requests)) AS hours_idle,
  additions + deletions AS total_changes
FROM latest_pull_requests WHERE pr_state = 'open' AND is_draft = false) WHERE hours_idle >= 720""")

KNOWLEDGE_CONCENTRATION_MONTHLY_SQL = _report_sql("""
SELECT * FROM (WITH a AS (
  SELECT CAST(date_trunc('month', commit_author_date) AS DATE) AS date_month, github_author_id AS author_id,
    CAST(sum(coalesce(total_changes, 0)) AS BIGINT) AS lines
  FROM latest_commits WHERE github_author_id IS NOT NULL AND commit_author_date IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER w AS rk, coalesce(sum(lines) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before,
    sum(lines) OVER (PARTITION BY date_month) AS total
  FROM a WINDOW w AS (PARTITION BY date_month ORDER BY lines DESC, author_id)
)
SELECT date_month, count(*) AS authors, CAST(sum(lines) AS BIGINT) AS lines_touched,
  CAST(min(CASE WHEN total > 0 AND 2 * before < total AND 2 * (before + lines) >= total THEN rk END) AS BIGINT) AS bus_factor,
  CAST(max(lines) AS DOUBLE) / NULLIF(sum(lines), 0) AS top_author_share
FROM r GROUP BY date_month)""")

CONTRIBUTOR_RETENTION_COHORTS_SQL = _report_sql("""
SELECT * FROM (WITH c AS (
  SELECT author_id, CAST(date_trunc('month', first_activity_at) AS DATE) AS cohort_month
  FROM dim_contributors_latest WHERE first_activity_at IS NOT NULL
), sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1),
last AS (SELECT CAST(date_trunc('month', max(activity_at)) AS DATE) AS m FROM activity_union),
grid AS (
  SELECT s.cohort_month, s.cohort_size, CAST(k AS INTEGER) AS months_since
  FROM sizes s, last, range(0, date_diff('month', s.cohort_month, last.m) + 1) r(k)
), act AS (
  SELECT DISTINCT author_id, CAST(date_trunc('month', activity_at) AS DATE) AS m
  FROM activity_union WHERE author_id IS NOT NULL AND activity_at IS NOT NULL
), counts AS (
  SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.m) AS INTEGER) AS months_since, count(*) AS active
  FROM act a JOIN c USING (author_id) GROUP BY 1, 2
)
SELECT g.cohort_month, g.months_since, g.cohort_size, coalesce(n.active, 0) AS active,
  coalesce(n.active, 0) / g.cohort_size AS retention
FROM grid g LEFT JOIN counts n USING (cohort_month, months_since))""")

PR_SIZE_STALENESS_CORRELATION_SQL = _report_sql("""
SELECT * FROM (WITH r AS (
  SELECT l.size_class, CAST(p.additions + p.deletions AS DOUBLE) AS x, CAST(l.hours_to_update AS DOUBLE) AS y
  FROM pr_lifecycle_hours l JOIN latest_pull_requests p USING (pr_id)
  WHERE p.pr_state = 'open' AND p.is_draft = false AND p.additions + p.deletions IS NOT NULL AND l.hours_to_update IS NOT NULL
), s AS (
  SELECT 'all' AS scope, * FROM r UNION ALL SELECT size_class, * FROM r
)
SELECT scope, count(*) AS pairs,
  CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS pearson_r,
  avg(x) AS avg_lines, avg(y) AS avg_hours
FROM s GROUP BY scope)""")
