"""Latest-snapshot models and reports against their reference SQL."""

import pytest

from devpulse.operators import activity, latest
from devpulse.plans import jobs
from tests.compare import assert_matches_sql

JSON_COLUMNS = {"latest_issues": ("labels",), "latest_commits": ("parents",)}

CASES = [
    ("latest_pull_requests", latest.LATEST_PULL_REQUESTS_SQL),
    ("latest_commits", latest.LATEST_COMMITS_SQL),
    ("latest_issues", latest.LATEST_ISSUES_SQL),
    ("dim_contributors_latest", latest.DIM_CONTRIBUTORS_LATEST_SQL),
    ("pr_lifecycle_hours", latest.PR_LIFECYCLE_HOURS_SQL),
    ("weekly_active_developers", activity.WEEKLY_ACTIVE_DEVELOPERS_SQL),
    ("weekly_team_summary", activity.WEEKLY_TEAM_SUMMARY_SQL),
    ("developer_scorecard", activity.DEVELOPER_SCORECARD_SQL),
    ("first_time_contributors_monthly", activity.FIRST_TIME_CONTRIBUTORS_MONTHLY_SQL),
    ("unlinked_commit_authors", activity.UNLINKED_COMMIT_AUTHORS_SQL),
    ("merge_rate_by_size_class", activity.MERGE_RATE_BY_SIZE_CLASS_SQL),
    ("issue_close_time_monthly", activity.ISSUE_CLOSE_TIME_MONTHLY_SQL),
    ("issue_label_counts", activity.ISSUE_LABEL_COUNTS_SQL),
    ("assignee_open_issues", activity.ASSIGNEE_OPEN_ISSUES_SQL),
    ("commit_type_share_monthly", activity.COMMIT_TYPE_SHARE_MONTHLY_SQL),
    ("non_user_share_weekly", activity.NON_USER_SHARE_WEEKLY_SQL),
    ("merged_pr_commits", activity.MERGED_PR_COMMITS_SQL),
    ("top_contributors_monthly", activity.TOP_CONTRIBUTORS_MONTHLY_SQL),
    ("commit_activity_heatmap", activity.COMMIT_ACTIVITY_HEATMAP_SQL),
    ("time_to_merge_percentiles", activity.TIME_TO_MERGE_PERCENTILES_SQL),
    ("base_branch_monthly", activity.BASE_BRANCH_MONTHLY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_reference_sql(spark, sf001, duck001, name, sql):
    assert_matches_sql(getattr(jobs, name)(spark, sf001), duck001, sql, JSON_COLUMNS.get(name, ()))


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, name, sql):
    assert_matches_sql(getattr(jobs, name)(spark, odd_dir), duck_odd, sql, JSON_COLUMNS.get(name, ()))
