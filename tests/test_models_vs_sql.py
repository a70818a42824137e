"""Staging, marts and KPIs against their reference SQL on the sf0.01 tables."""

import pytest

from devpulse.operators import kpis, marts, staging
from devpulse.plans import jobs
from tests.compare import assert_matches_sql

CASES = [
    ("stg_pull_requests", staging.STG_PULL_REQUESTS_SQL, ()),
    ("stg_commits", staging.STG_COMMITS_SQL, ("parents",)),
    ("stg_issues", staging.STG_ISSUES_SQL, ("labels",)),
    ("activity_union", marts.ACTIVITY_UNION_SQL, ()),
    ("dim_contributors", marts.DIM_CONTRIBUTORS_SQL, ()),
    ("fact_pull_requests", marts.FACT_PULL_REQUESTS_SQL, ()),
    ("fact_commits", marts.FACT_COMMITS_SQL, ()),
    ("contributor_impact", kpis.CONTRIBUTOR_IMPACT_SQL, ()),
    ("contributor_work", kpis.CONTRIBUTOR_WORK_SQL, ()),
    ("cycle_time_by_author", kpis.CYCLE_TIME_BY_AUTHOR_SQL, ()),
    ("wip_tracking", kpis.WIP_TRACKING_SQL, ()),
]


@pytest.mark.parametrize("name,sql,json_cols", CASES, ids=[c[0] for c in CASES])
def test_model_matches_reference_sql(spark, sf001, duck001, name, sql, json_cols):
    df = getattr(jobs, name)(spark, sf001)
    assert_matches_sql(df, duck001, sql, json_cols)


@pytest.mark.parametrize("name,sql,json_cols", CASES, ids=[c[0] for c in CASES])
def test_model_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, name, sql, json_cols):
    df = getattr(jobs, name)(spark, odd_dir)
    assert_matches_sql(df, duck_odd, sql, json_cols)
