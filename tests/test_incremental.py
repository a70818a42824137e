"""Streams and upserts end equal to their batch definitions; reruns change nothing."""

from devpulse.plans import jobs
from devpulse.streaming import jobs as streaming
from tests.compare import assert_same_rows


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_stream_upsert_equals_latest_and_restart_is_noop(spark, odd_dir):
    want = rows(jobs.latest_pull_requests(spark, odd_dir).select(*streaming.PR_LATEST_COLUMNS))
    assert_same_rows(jobs.pull_requests_stream_upsert(spark, odd_dir), want)
    assert_same_rows(jobs.pull_requests_stream_upsert(spark, odd_dir), want)


def test_fact_upsert_equals_latest_facts(spark, odd_dir):
    latest = jobs.latest_pull_requests(spark, odd_dir)
    want = latest.selectExpr(
        "pr_id", "pr_number", "pr_title", "pr_state", "is_draft", "author_id", "created_at", "updated_at",
        "closed_at", "merged_at", "merge_commit_sha", "is_merged", "comment_count", "review_comment_count",
        "commit_count", "additions", "deletions", "additions + deletions AS total_changes",
        "additions - deletions AS net_changes", "changed_files", "base_branch", "_extracted_at",
    )
    first = jobs.fact_pull_requests_upsert(spark, odd_dir)
    assert_same_rows(first, rows(want))
    assert_same_rows(jobs.fact_pull_requests_upsert(spark, odd_dir), rows(want))


def test_commit_append_keeps_first_landing(spark, odd_dir):
    from pyspark.sql import functions as F

    from devpulse.operators.staging import stg_commits
    from devpulse.sources.raw import read_raw
    from devpulse.streaming.store import best_per_key

    stg = stg_commits(read_raw(spark, odd_dir, "commits"), keep_contents=True)
    cols = ["commit_sha", "_extracted_at", "contents"] + [c for c in streaming.COMMIT_APPEND_COLUMNS if c not in ("commit_sha", "_extracted_at")]
    first = best_per_key(stg.where(F.col("commit_sha").isNotNull()), "commit_sha", ["_extracted_at", "contents"], cols, pick=F.min)
    want = rows(first.select(*streaming.COMMIT_APPEND_COLUMNS))
    assert_same_rows(jobs.commits_stream_append(spark, odd_dir), want)
    assert_same_rows(jobs.commits_stream_append(spark, odd_dir), want)


def test_incremental_work_equals_full_rebuild(spark, odd_dir):
    want = rows(jobs.contributor_work(spark, odd_dir))
    assert_same_rows(jobs.contributor_work_incremental(spark, odd_dir), want)
    assert_same_rows(jobs.contributor_work_incremental(spark, odd_dir), want)


def test_partitioned_commits_round_trip(spark, odd_dir):
    from pyspark.sql import functions as F

    facts = jobs.fact_commits(spark, odd_dir)
    want = rows(facts.groupBy(F.trunc(F.col("commit_author_date").cast("date"), "month").alias("m")).count())
    assert_same_rows(jobs.partitioned_fact_commits(spark, odd_dir), want)


def test_fact_upsert_any_split_gives_same_table(spark, odd_dir):
    import tempfile

    from devpulse.sources.catalog import Warehouse

    once = rows(streaming.fact_pull_requests_upsert(spark, odd_dir, warehouse=Warehouse(spark, tempfile.mkdtemp(prefix="run-a-"))))
    daily = streaming.fact_pull_requests_upsert(
        spark, odd_dir, warehouse=Warehouse(spark, tempfile.mkdtemp(prefix="run-b-")), by_landing_day=True
    )
    assert_same_rows(daily, once)
