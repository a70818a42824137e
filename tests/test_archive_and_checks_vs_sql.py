"""Archive operators and data checks against their reference SQL."""

import pytest
from pyspark.sql import functions as F

from devpulse.operators import quality
from devpulse.plans import jobs
from devpulse.sources import archive
from tests.compare import assert_matches_sql

CASES = [
    ("page_accept", archive.PAGE_ACCEPT_SQL, ()),
    ("page_explode", archive.PAGE_EXPLODE_SQL, ("contents",)),
    ("detail_lookup", archive.DETAIL_LOOKUP_SQL, ()),
    ("detail_skipped_keys", archive.DETAIL_SKIPPED_KEYS_SQL, ()),
    ("issue_pr_exclude", archive.ISSUE_PR_EXCLUDE_SQL, ("contents",)),
    ("ingest_summary", archive.INGEST_SUMMARY_SQL, ()),
    ("crawl_page_report", archive.CRAWL_PAGE_REPORT_SQL, ()),
    ("check_unique_keys", quality.CHECK_UNIQUE_KEYS_SQL, ()),
    ("check_not_null_columns", quality.CHECK_NOT_NULL_COLUMNS_SQL, ()),
    ("check_accepted_values", quality.CHECK_ACCEPTED_VALUES_SQL, ()),
    ("check_relationships", quality.CHECK_RELATIONSHIPS_SQL, ()),
    ("range_checks", quality.RANGE_CHECKS_SQL, ()),
]


@pytest.mark.parametrize("name,sql,json_cols", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("where", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, where, name, sql, json_cols):
    data = request.getfixturevalue(where)
    con = request.getfixturevalue("duck001" if where == "sf001" else "duck_odd")
    assert_matches_sql(getattr(jobs, name)(spark, data), con, sql, json_cols)


@pytest.mark.parametrize("where", ["sf001", "odd_dir"])
def test_check_suite_matches_reference_sql(spark, request, where):
    data = request.getfixturevalue(where)
    con = request.getfixturevalue("duck001" if where == "sf001" else "duck_odd")
    got = {(r.model, r.column_name, r.check_name): r.failures for r in jobs.check_suite(spark, data).collect()}
    want = {}
    for m, c, k, n in con.execute(quality.CHECK_SUITE_SQL).fetchall():
        want[(m, c, k)] = n
    assert len(got) == 32
    for key, n in got.items():
        assert want.get(key, 0) == n, key
    rows = jobs.check_suite(spark, data).where(F.col("passed") != (F.col("failures") == 0)).count()
    assert rows == 0
