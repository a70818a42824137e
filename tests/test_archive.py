"""Extraction over archived responses: page acceptance, lookups and summaries."""

import json

from devpulse.plans import jobs
from tests.fixtures import write_archive_dir


def full(n0):
    return json.dumps([{"number": n0 + i, "title": f"t{i}"} for i in range(3)])


# A made-up error body, as a failed request returns one.
ERR = json.dumps({"message": "Server Error"})


def accepted(spark, pages, max_pages=10):
    d = write_archive_dir(pages, [])
    return sorted(r.page for r in jobs.page_accept(spark, d, max_pages).collect())


def test_skips_failed_pages_and_stops_at_empty(spark):
    pages = [(1, "pull_requests", 1, 200, full(0)), (1, "pull_requests", 2, 502, ERR),
             (1, "pull_requests", 3, 200, full(10)), (1, "pull_requests", 4, 200, "[]"),
             (1, "pull_requests", 5, 200, full(20))]
    assert accepted(spark, pages) == [1, 3]


def test_stops_at_422(spark):
    pages = [(1, "commits", 1, 200, full(0)), (1, "commits", 2, 422, ERR), (1, "commits", 3, 200, full(10))]
    assert accepted(spark, pages) == [1]


def test_failed_page_counts_against_cap(spark):
    pages = [(1, "issues", 1, 200, full(0)), (1, "issues", 2, 502, ERR), (1, "issues", 3, 200, full(10)),
             (1, "issues", 4, None, None)]
    assert accepted(spark, pages, max_pages=2) == [1]


def test_lookup_skips_failed_details_and_keeps_repeats(spark):
    body = json.dumps([{"number": 1}, {"number": 2}, {"number": 2}, {"number": 3}])
    pages = [(7, "pull_requests", 1, 200, body), (7, "pull_requests", 2, 200, "[]")]
    details = [(7, "pull_requests", "1", 200, '{"id": 1}'), (7, "pull_requests", "2", 200, '{"id": 2}'),
               (7, "pull_requests", "3", 404, ERR)]
    d = write_archive_dir(pages, details)
    keys = sorted(r.key for r in jobs.detail_lookup(spark, d).collect())
    assert keys == ["1", "2", "2"]
    skipped = jobs.detail_skipped_keys(spark, d).collect()
    assert [(r.key, r.status, r.has_detail_row) for r in skipped] == [("3", 404, True)]
    summary = {(r.run_id, r.entity): (r.extracted, r.skipped) for r in jobs.ingest_summary(spark, d).collect()}
    assert summary == {(7, "pull_requests"): (3, 1)}


def test_issue_pull_request_key_presence_decides(spark):
    body = json.dumps([
        {"id": 1, "pull_request": {}}, {"id": 2, "pull_request": None}, {"id": 3, "nested": {"pull_request": 1}},
    ])
    d = write_archive_dir([(1, "issues", 1, 200, body)], [])
    kept = [json.loads(r.contents)["id"] for r in jobs.issue_pr_exclude(spark, d).collect()]
    assert kept == [3]
    summary = {r.entity: (r.extracted, r.skipped) for r in jobs.ingest_summary(spark, d).collect()}
    assert summary == {"issues": (1, 0)}


def test_positions_keys_and_page_report(spark):
    pages = [(1, "commits", 1, 200, json.dumps([{"sha": "AbC"}, {"sha": "d"}])), (1, "commits", 2, 502, ERR),
             (1, "commits", 3, 200, "[]"), (1, "commits", 4, 200, json.dumps([{"sha": "z"}]))]
    d = write_archive_dir(pages, [])
    rows = [(r.page, r.position, r.key) for r in jobs.page_explode(spark, d).orderBy("page", "position").collect()]
    assert rows == [(1, 1, "AbC"), (1, 2, "d")]
    rep = jobs.crawl_page_report(spark, d).first()
    assert (rep.pages, rep.failed_pages, rep.terminal_page, rep.pages_after_terminal, rep.accepted_pages,
            rep.listed_elements) == (4, 1, 3, 1, 1, 2)


def test_extraction_lands_and_never_rewrites(spark):
    body = json.dumps([{"number": 1}, {"number": 2}])
    pages = [(1, "pull_requests", 1, 200, body), (1, "issues", 1, 200, json.dumps([{"id": 5}, {"id": 6, "pull_request": {}}]))]
    details = [(1, "pull_requests", "1", 200, '{"id": 11}'), (1, "pull_requests", "2", 502, ERR)]
    d = write_archive_dir(pages, details)
    report = {(r.run_id, r.entity): (r.extracted, r.skipped) for r in jobs.extraction_run(spark, d, load_time="2025-01-20 03:00:00").collect()}
    assert report == {(1, "pull_requests"): (1, 1), (1, "issues"): (1, 0)}
    prs = spark.table("raw.raw_data_pull_requests").collect()
    before = len(prs)
    assert [r.contents for r in prs][-1] == '{"id": 11}'
    jobs.extraction_run(spark, d, load_time="2025-01-21 03:00:00").collect()
    assert spark.read.parquet(spark.conf.get("spark.sql.warehouse.dir") + "/raw/raw_data_pull_requests").count() == before + 1
