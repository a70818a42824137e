"""Histories, backlog, files and reviews on rows derived by hand; all documents here are made up for the tests."""

import datetime as dt
import json

import pytest

from devpulse.functions.schemas import RAW_SCHEMA
from devpulse.operators import backlog, files, history, latest, marts, reviews, staging
from tests.fixtures import PULL_REQUESTS, account, commit_doc, issue_doc, pr_doc, t


def at(day, hour=0, minute=0, second=0):
    return dt.datetime(2024, 1, day, hour, minute, second)


@pytest.fixture
def raw(spark):
    return lambda rows: spark.createDataFrame([(json.dumps(doc), time) for doc, time in rows], RAW_SCHEMA)


def test_a_state_that_returns_is_a_version_of_its_own(raw):
    row = PULL_REQUESTS[0]
    one, two = pr_doc(row), pr_doc(row, title="changed", updated_at=t("01-02 00:00"))
    older = pr_doc(row, title="never preferred", updated_at=t("01-01 00:00"))
    landed = [(one, at(3)), (one, at(3)), (dict(one, comments=9), at(4)), (two, at(5)), (older, at(5)), (one, at(6))]
    found = history.pull_request_history(staging.stg_pull_requests(raw(landed), True)).orderBy("version").collect()
    assert [(r.version, r.valid_from, r.valid_to, r.is_current, r.pr_title) for r in found] == [
        (1, at(3), at(5), False, "change 101"), (2, at(5), at(6), False, "changed"), (3, at(6), None, True, "change 101")]


def test_work_counts_once_under_the_login_of_its_time(spark, raw):
    """Account 1 is called ana, then anna for ten seconds, then ana again."""
    def issue(number, login, created, landed):
        user = dict(account(1), login=login)
        return issue_doc((200 + number, number, 1, "open", created), user=user), landed

    landed = [issue(1, "ana", "01-01 00:00", at(5)), issue(2, "anna", "01-05 00:00", at(5, 0, 0, 10)), issue(3, "ana", "01-05 00:01", at(5, 0, 0, 20)),
              issue(3, "ana", "01-05 00:01", at(7)), issue(4, "Ana", "01-08 00:00", at(8))]
    issues = staging.stg_issues(raw(landed), True)
    none = staging.stg_pull_requests(raw([]), True), staging.stg_commits(raw([]), True)
    activity = marts.activity_union(none[0], issues, none[1], extra=["_extracted_at"])
    found = history.contributor_history(activity, latest.latest_pull_requests(none[0]), latest.latest_issues(issues), latest.latest_commits(none[1]))
    assert [tuple(r) for r in found.orderBy("version").collect()] == [
        (1, 1, "ana", at(5), at(5, 0, 0, 10), 0, 2, 0), (1, 2, "anna", at(5, 0, 0, 10), at(5, 0, 0, 20), 0, 0, 0),
        (1, 3, "ana", at(5, 0, 0, 20), at(8), 0, 1, 0), (1, 4, "Ana", at(8), None, 0, 1, 0)]


def test_backlog_fills_quiet_weeks_and_ignores_what_closed_before_it_opened(spark):
    schema = "created_at timestamp_ntz, closed_at timestamp_ntz, _extracted_at timestamp_ntz"
    items = [(at(1), at(22), at(30)), (at(7, 12), None, at(30)), (at(16), at(10), at(30)), (None, at(3), at(31))]
    found = backlog.open_backlog_weekly(spark.createDataFrame(items, schema), spark.createDataFrame([], schema)).orderBy("date_week").collect()
    assert [(r.kind, r.date_week.day, r.open_items, r.opened, r.closed, r.avg_age_days) for r in found] == [
        ("pr", 1, 2, 2, 0, 3.75), ("pr", 8, 2, 0, 1, 10.75), ("pr", 15, 2, 1, 0, 17.75), ("pr", 22, 1, 0, 1, 21.5), ("pr", 29, 1, 0, 0, 28.5)]


def test_open_pull_requests_count_as_unfinished(spark):
    """Of four, one is merged after 1 hour, one still open after 2, one rejected after 3 and one merged after 4."""
    schema = "is_draft boolean, created_at timestamp_ntz, merged_at timestamp_ntz, closed_at timestamp_ntz, _extracted_at timestamp_ntz, additions int, deletions int"
    prs = [(False, at(1), at(1, 1), at(1, 1), at(9), 1, 1), (False, at(1), None, None, at(1, 2), 1, 1), (False, at(1), None, at(1, 3), at(9), 1, 1),
           (False, at(1), at(1, 4), at(1, 4), at(9), 1, 1), (True, at(1), at(1, 1), None, at(9), 1, 1)]
    found = backlog.merge_time_curve(spark.createDataFrame(prs, schema)).orderBy("hours").collect()
    assert [(r.size_class, r.hours, r.at_risk, r.merged, round(r.merged_share, 12)) for r in found] == [("small", 1, 4, 1, 0.25), ("small", 4, 1, 1, 0.625)]


def test_a_file_listed_twice_and_owners_with_equal_commits(raw):
    def commit(sha, author, *changed):
        names = [{"filename": name, "additions": add, "deletions": 1} for name, add in changed]
        return commit_doc((sha, author, author, "01-02 08:00", "01-02 08:00", 1, 1, 2), files=names), at(5)

    landed = [commit("a", 1, ("x", 1), ("y", 4), ("x", 2)), commit("a", 1, ("x", 1), ("y", 4), ("x", 2)), commit("b", 2, ("x", 9), (None, 3)),
              commit("c", None, ("x", None), ("z", 1)), commit("d", 2, ("y", 4))]
    commits = latest.latest_commits(staging.stg_commits(raw(landed), True), ["github_author_id", "commit_author_date", "contents"])
    found = files.file_ownership(commits).orderBy("filename").collect()
    assert [(r.filename, r.commits, r.authors, r.lines_changed, r.owner_id, r.owner_share and round(r.owner_share, 3)) for r in found] == [
        ("x", 3, 2, 16, 2, 0.333), ("y", 2, 2, 10, 1, 0.5), ("z", 1, 0, 2, None, None)]


def test_first_reviews_leave_out_authors_and_bots(raw):
    """Pull request 101 is opened by account 1 on Monday at 10:59."""
    def review(number, reviewer, sent, state="COMMENTED", landed=at(20), **user):
        return {"id": number, "user": reviewer and dict(account(reviewer), **user), "state": state, "submitted_at": sent and t(sent), "pull_request": {"id": 101}}, landed

    merged = pr_doc(PULL_REQUESTS[0], merged_at=t("01-01 20:00"))
    prs = latest.latest_pull_requests(staging.stg_pull_requests(raw([(merged, at(20))]), True))
    landed = [review(1, 1, "01-01 11:00"), review(2, 3, "01-01 11:00"), review(3, None, "01-01 11:00"), review(4, 2, None), review(6, 2, "01-01 12:01"),
              review(5, 4, "01-01 12:01"), review(7, 2, "01-01 15:30", "APPROVED"), review(8, 4, "01-01 21:00", "APPROVED", at(21), login="cyril")]
    kept = reviews.peer_reviews(staging.stg_reviews(raw(landed), True), prs)
    assert [tuple(r) for r in reviews.review_turnaround_weekly(kept).collect()] == [(dt.date(2024, 1, 1), 4, "cyril", 1, 2.0)]
    assert [tuple(r) for r in reviews.cycle_time_stages_monthly(prs, kept).collect()] == [(dt.date(2024, 1, 1), 1, 1, 1, 2.0, 3.0, 5.0)]
