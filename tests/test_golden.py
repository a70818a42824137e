"""Hand-derived expected outputs on a nine-PR, five-commit, two-issue data set."""

import datetime as dt
import json

import pytest

from devpulse.plans import jobs
from tests.compare import assert_same_rows
from tests.fixtures import COMMITS, PULL_REQUESTS, commit_doc, golden_docs, pr_doc, write_raw_dir


def ts(s):
    if len(s) == 11:
        s = "2024-" + s
    return dt.datetime.strptime(s, "%Y-%m-%d %H:%M")


def d(s):
    return dt.date.fromisoformat(s if len(s) == 10 else "2024-" + s)


@pytest.fixture(scope="module")
def golden(spark):
    return write_raw_dir(*golden_docs())


def test_dim_contributors(spark, golden):
    want = [
        (1, "ana", "user", ts("01-01 09:00"), ts("01-07 23:30"), ts("01-01 09:00"), None, ts("01-01 10:59")),
        (2, "bo", "user", ts("2023-12-20 00:00"), ts("01-31 23:00"), None, ts("2023-12-20 00:00"), ts("01-02 09:00")),
        (3, "ci[bot]", "non-user", ts("01-04 00:00"), ts("01-04 00:30"), ts("01-04 00:30"), None, ts("01-04 00:00")),
        (4, "cy", "user", ts("01-05 00:00"), ts("01-05 00:00"), None, ts("01-05 00:00"), None),
    ]
    assert_same_rows(jobs.dim_contributors(spark, golden), want)


def test_contributor_impact_counts_same_size_once(spark, golden):
    want = [
        (d("01-01"), "ana", 2, 2, 22, 8, 30, 14, 3, 15.0, 57.0),
        (d("01-01"), "ana", 1, 0, 40, 10, 50, 30, 3, 50.0, 57.0),
        (d("01-01"), "bo", 1, 0, 9, 40, 49, -31, 1, 49.0, 57.0),
        (d("01-08"), "bo", 1, 0, 201, 0, 201, 201, 4, 201.0, 401.0),
        (d("01-08"), "bo", 1, 0, 150, 50, 200, 100, 2, 200.0, 401.0),
        (d("01-29"), "bo", 1, 1, 1, 1, 2, 0, 1, 2.0, 2.0),
    ]
    assert_same_rows(jobs.contributor_impact(spark, golden), want)


def test_contributor_work_keeps_unlinked_commits(spark, golden):
    want = [
        (d("2023-12-25"), "ana", 1, 0, 1, 3, 4, 7, -1, 7.0),
        (d("01-01"), "ana", 2, 1, 1, 11, 2, 13, 9, 6.5),
        (d("01-01"), None, 1, 0, 1, 5, 0, 5, 5, 5.0),
    ]
    assert_same_rows(jobs.contributor_work(spark, golden), want)


def test_cycle_time_counts_hour_boundaries(spark, golden):
    want = [
        (d("01-01"), "ana", 13.0, 13 / 24, 2, 3, 3, 6, 3, 3.0, 1.5),
        (d("01-01"), "bo", 6.0, 0.25, 1, 0, 1, 1, 3, 1.0, 3.0),
    ]
    assert_same_rows(jobs.cycle_time_by_author(spark, golden), want)


def test_wip_tracking_thresholds(spark, golden):
    want = [
        (d("01-01"), "bo", "In Last Day", 1, 23.0, 23 / 24, 9, 40, 49, 9.0, 40.0, 49.0, 1, 0, 0),
        (d("01-01"), "ana", "In Last Week", 1, 24.0, 1.0, 40, 10, 50, 40.0, 10.0, 50.0, 0, 1, 0),
        (d("01-08"), "bo", "In Last Month", 1, 168.0, 7.0, 150, 50, 200, 150.0, 50.0, 200.0, 0, 1, 0),
        (d("01-08"), "bo", "Over Month", 1, 720.0, 30.0, 201, 0, 201, 201.0, 0.0, 201.0, 0, 0, 1),
    ]
    assert_same_rows(jobs.wip_tracking(spark, golden), want)


def test_all_declared_checks_pass_on_golden_input(spark, golden):
    rows = jobs.check_suite(spark, golden).collect()
    assert len(rows) == 32
    assert all(r.passed for r in rows), [r for r in rows if not r.passed]


def test_null_contents_and_text_numbers_change_nothing(spark, golden):
    prs, commits, issues = golden_docs()
    prs = [pr_doc(PULL_REQUESTS[0], additions="10")] + prs[1:] + [None]
    alt = write_raw_dir(prs, commits + [None], issues)
    for name in ("contributor_impact", "cycle_time_by_author", "wip_tracking", "dim_contributors"):
        base = [tuple(r) for r in getattr(jobs, name)(spark, golden).collect()]
        assert_same_rows(getattr(jobs, name)(spark, alt), base)


@pytest.mark.parametrize("document", ["{bad", "", "  ", '{"id": 1} junk', '{"id": 1}{"id": 2}', '{"id": 1}, {"id": 2}'])
def test_malformed_json_fails_staging(spark, golden, document):
    prs, commits, issues = golden_docs()
    # Deliberately malformed JSON, made up for the test.
    bad = write_raw_dir(prs + [document], commits, issues)
    with pytest.raises(Exception):
        jobs.stg_pull_requests(spark, bad).collect()


def test_non_integer_count_fails_staging(spark):
    prs, commits, issues = golden_docs()
    bad = write_raw_dir([pr_doc(PULL_REQUESTS[0], additions=1.5)] + prs[1:], commits, issues)
    with pytest.raises(Exception):
        jobs.stg_pull_requests(spark, bad).collect()


def test_missing_draft_key_leaves_impact_and_wip(spark):
    prs, commits, issues = golden_docs()
    doc = pr_doc(PULL_REQUESTS[3])
    del doc["draft"]
    alt = write_raw_dir(prs[:3] + [doc] + prs[4:], commits, issues)
    fact = {r.pr_id: r for r in jobs.fact_pull_requests(spark, alt).collect()}
    assert fact[104].is_draft is None
    impact = jobs.contributor_impact(spark, alt).where("active_developer = 'bo' AND total_lines_touched = 49").count()
    assert impact == 0
    assert jobs.wip_tracking(spark, alt).where("staleness = 'In Last Day'").count() == 0


def test_null_updated_at_is_over_month(spark):
    prs, commits, issues = golden_docs()
    alt = write_raw_dir(prs[:3] + [pr_doc(PULL_REQUESTS[3], updated_at=None)] + prs[4:], commits, issues)
    rows = jobs.wip_tracking(spark, alt).where("author_login = 'bo' AND week_opened = DATE'2024-01-01'").collect()
    assert [(r.staleness, r.avg_hours_since_last_update) for r in rows] == [("Over Month", None)]


def test_renamed_account_duplicates_facts_and_fails_unique(spark):
    from tests.fixtures import issue_doc

    prs, commits, issues = golden_docs()
    renamed = issue_doc((203, 23, 1, "open", "01-06 00:00"), user={"login": "ana2", "id": 1, "type": "User"})
    alt = write_raw_dir(prs, commits, issues + [renamed])
    dim = jobs.dim_contributors(spark, alt).where("author_id = 1").collect()
    assert sorted(r.author_login for r in dim) == ["ana", "ana2"]
    impact = jobs.contributor_impact(spark, alt).where("date_week = DATE'2024-01-01'").collect()
    assert {r.active_developer for r in impact} >= {"ana", "ana2"}
    suite = {(r.model, r.column_name, r.check_name): r for r in jobs.check_suite(spark, alt).collect()}
    assert not suite[("dim_contributors", "author_id", "unique")].passed


def test_commit_landed_twice(spark):
    prs, commits, issues = golden_docs()
    alt = write_raw_dir(prs, commits + [commits[0]], issues)
    row = jobs.contributor_work(spark, alt).where("active_developer = 'ana' AND date_week = DATE'2024-01-01'").first()
    assert (row.total_commits, row.local_commits) == (3, 1)


def test_pr_landed_twice_keeps_cycle_time(spark, golden):
    prs, commits, issues = golden_docs()
    alt = write_raw_dir(prs + [prs[0]], commits, issues)
    base = [tuple(r) for r in jobs.cycle_time_by_author(spark, golden).collect()]
    assert_same_rows(jobs.cycle_time_by_author(spark, alt), base)
    row = jobs.contributor_impact(spark, alt).where("active_developer = 'ana' AND total_lines_touched = 45").first()
    assert row.total_prs == 3


def test_deleted_author_gives_null_developer_and_null_average(spark):
    prs, commits, issues = golden_docs()
    alt = write_raw_dir(prs[:8] + [pr_doc(PULL_REQUESTS[8], user=None)], commits, issues)
    rows = jobs.contributor_impact(spark, alt).where("date_week = DATE'2024-01-29'").collect()
    assert [(r.active_developer, r.overall_weekly_avg) for r in rows] == [(None, None)]
    suite = {(r.model, r.column_name, r.check_name): r for r in jobs.check_suite(spark, alt).collect()}
    assert not suite[("fact_pull_requests", "author_id", "not_null")].passed
    assert suite[("fact_pull_requests", "author_id", "relationships")].passed


def test_rounding_is_binary_half_up(spark):
    prs, commits, issues = golden_docs()
    extra = [
        commit_doc((f"x{i}", 4, 4, "03-04 10:00", "03-04 10:00", 1, 0, 2 if i == 0 else 1))
        for i in range(40)
    ]
    alt = write_raw_dir(prs, commits + extra, issues)
    row = jobs.contributor_work(spark, alt).where("active_developer = 'cy'").first()
    assert row.avg_lines_per_commit == 1.02


def test_accepted_values_reject_unknown_state(spark):
    from tests.fixtures import ISSUES, issue_doc

    prs, commits, issues = golden_docs()
    for state, passes in (("archived", False), (None, True)):
        alt = write_raw_dir(prs, commits, [issue_doc(ISSUES[0], state=state), issues[1]])
        suite = {(r.model, r.column_name, r.check_name): r for r in jobs.check_suite(spark, alt).collect()}
        assert suite[("stg_issues", "issue_state", "accepted_values")].passed is passes


def test_session_time_zone_does_not_change_results(spark, golden):
    base = {n: [tuple(r) for r in getattr(jobs, n)(spark, golden).collect()] for n in ("contributor_work", "wip_tracking", "cycle_time_by_author")}
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        for n, rows in base.items():
            assert_same_rows(getattr(jobs, n)(spark, golden), rows)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_commit_parents_round_trip_as_json(spark, golden):
    prs, commits, issues = golden_docs()
    doc = commit_doc(COMMITS[0], parents=[{"sha": "p1", "url": "u"}, {"sha": "p2", "url": "v"}])
    alt = write_raw_dir(prs, [doc], issues)
    row = jobs.stg_commits(spark, alt).first()
    assert json.loads(row.parents) == doc["parents"]
    assert row.commit_message == "work c1\n\ndetails "
