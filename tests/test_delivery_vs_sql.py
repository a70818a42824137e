"""Histories, backlog, files and reviews against their reference SQL."""

import pytest

from devpulse.operators import backlog, files, graphs, history, reviews
from devpulse.plans import jobs
from devpulse.streaming import alerts
from tests.compare import assert_matches_sql

CASES = [
    ("pull_request_history", history.PULL_REQUEST_HISTORY_SQL),
    ("contributor_history", history.CONTRIBUTOR_HISTORY_SQL),
    ("open_backlog_weekly", backlog.OPEN_BACKLOG_WEEKLY_SQL),
    ("merge_time_curve", backlog.MERGE_TIME_CURVE_SQL),
    ("file_ownership", files.FILE_OWNERSHIP_SQL),
    ("module_coupling", files.MODULE_COUPLING_SQL),
    ("commit_lead_time", graphs.COMMIT_LEAD_TIME_SQL),
    ("stale_pr_alerts", alerts.STALE_PR_ALERTS_SQL),
    ("review_turnaround_weekly", reviews.REVIEW_TURNAROUND_WEEKLY_SQL),
    ("cycle_time_stages_monthly", reviews.CYCLE_TIME_STAGES_MONTHLY_SQL),
]


@pytest.mark.parametrize("where", ["sf001", "odd_dir"])
@pytest.mark.parametrize(("name", "sql"), CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, request, where, name, sql):
    con = request.getfixturevalue("duck001" if where == "sf001" else "duck_odd")
    assert_matches_sql(getattr(jobs, name)(spark, request.getfixturevalue(where)), con, sql)
