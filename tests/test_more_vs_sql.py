"""Further queries against their reference SQL."""

import pytest

from devpulse.operators import activity, kpis, monitoring, quality
from devpulse.plans import build
from devpulse.sources import archive
from devpulse.plans import jobs
from devpulse.streaming import jobs as streaming
from tests.compare import assert_matches_sql

CASES = [
    ("contributor_impact_weekly", kpis.CONTRIBUTOR_IMPACT_WEEKLY_SQL),
    ("wip_tracking_as_of", kpis.WIP_TRACKING_AS_OF_SQL),
    ("contributor_work_by_repo", kpis.CONTRIBUTOR_WORK_BY_REPO_SQL),
    ("stale_open_prs", activity.STALE_OPEN_PRS_SQL),
    ("knowledge_concentration_monthly", activity.KNOWLEDGE_CONCENTRATION_MONTHLY_SQL),
    ("raw_row_counts", monitoring.RAW_ROW_COUNTS_SQL),
    ("duplicate_landings", monitoring.DUPLICATE_LANDINGS_SQL),
    ("landing_batches", monitoring.LANDING_BATCHES_SQL),
    ("fact_pr_count", jobs.FACT_PR_COUNT_RAW_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("where", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, where, name, sql):
    data = request.getfixturevalue(where)
    con = request.getfixturevalue("duck001" if where == "sf001" else "duck_odd")
    assert_matches_sql(getattr(jobs, name)(spark, data), con, sql)


MORE = [
    ("contributor_retention_cohorts", activity.CONTRIBUTOR_RETENTION_COHORTS_SQL),
    ("pr_size_staleness_correlation", activity.PR_SIZE_STALENESS_CORRELATION_SQL),
    ("login_renames", monitoring.LOGIN_RENAMES_SQL),
    ("late_arrivals", monitoring.LATE_ARRIVALS_SQL),
    ("pull_requests_stream_upsert", streaming.PULL_REQUESTS_STREAM_UPSERT_SQL),
    ("fact_pull_requests_upsert", streaming.FACT_PULL_REQUESTS_UPSERT_SQL),
    ("commits_stream_append", streaming.COMMITS_STREAM_APPEND_SQL),
    ("partitioned_fact_commits", streaming.PARTITIONED_FACT_COMMITS_SQL),
    ("contributor_work_incremental", kpis.CONTRIBUTOR_WORK_SQL),
]


@pytest.mark.parametrize("name,sql", MORE, ids=[c[0] for c in MORE])
@pytest.mark.parametrize("where", ["sf001", "odd_dir"])
def test_more_match_reference_sql(spark, request, where, name, sql):
    data = request.getfixturevalue(where)
    con = request.getfixturevalue("duck001" if where == "sf001" else "duck_odd")
    assert_matches_sql(getattr(jobs, name)(spark, data), con, sql)


LAST = [
    ("ingest_pull_requests", archive.INGEST_PULL_REQUESTS_SQL, ()),
    ("ingest_commits", archive.INGEST_COMMITS_SQL, ()),
    ("ingest_issues", archive.INGEST_ISSUES_SQL, ("contents",)),
    ("extraction_run", archive.EXTRACTION_RUN_SQL, ()),
    ("check_suite", quality.CHECK_SUITE_FULL_SQL, ()),
    ("raw_json_validate", monitoring.RAW_JSON_VALIDATE_SQL, ()),
    ("transform_build", build.TRANSFORM_BUILD_SQL, ()),
]


@pytest.mark.parametrize("name,sql,json_cols", LAST, ids=[c[0] for c in LAST])
@pytest.mark.parametrize("where", ["sf001", "odd_dir"])
def test_last_match_reference_sql(spark, request, where, name, sql, json_cols):
    data = request.getfixturevalue(where)
    con = request.getfixturevalue("duck001" if where == "sf001" else "duck_odd")
    assert_matches_sql(getattr(jobs, name)(spark, data), con, sql, json_cols)
