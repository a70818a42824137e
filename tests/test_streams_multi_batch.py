"""Streams over raw tables that arrive as many files, one micro-batch per file."""

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from devpulse.plans import jobs
from devpulse.sources.catalog import Warehouse
from devpulse.streaming import jobs as streaming
from tests.compare import assert_same_rows

TABLES = ["raw_data_pull_requests", "raw_data_commits", "raw_data_issues"]


def split_by_landing_day(src: str, newest_first: bool) -> str:
    """Copy each raw table into a folder of one file per landing day, in a chosen arrival order."""
    out = tempfile.mkdtemp(prefix="devpulse-files-")
    for t in TABLES:
        table = pq.read_table(os.path.join(src, f"{t}.parquet"))
        folder = os.path.join(out, f"{t}.parquet")
        os.makedirs(folder)
        days = sorted(set(pc.cast(table["_extracted_at"], "date32").to_pylist()), reverse=newest_first)
        for i, day in enumerate(days):
            part = table.filter(pc.equal(pc.cast(table["_extracted_at"], "date32"), day))
            path = os.path.join(folder, f"part-{i:04d}.parquet")
            pq.write_table(part, path)
            os.utime(path, (1_700_000_000 + i * 60, 1_700_000_000 + i * 60))
    return out


@pytest.fixture(scope="module")
def reordered(odd_dir):
    return split_by_landing_day(odd_dir, newest_first=True)


@pytest.fixture(scope="module")
def in_order(odd_dir):
    return split_by_landing_day(odd_dir, newest_first=False)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_upsert_ignores_older_snapshots_arriving_later(spark, odd_dir, reordered):
    want = rows(jobs.latest_pull_requests(spark, odd_dir).select(*streaming.PR_LATEST_COLUMNS))
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-s1-"))
    assert_same_rows(streaming.pull_requests_stream_upsert(spark, reordered, wh, files_per_batch=1), want)


def test_incremental_work_matches_rebuild_after_each_file(spark, odd_dir, in_order):
    want = rows(jobs.contributor_work(spark, odd_dir))
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-s2-"))
    assert_same_rows(streaming.contributor_work_incremental(spark, in_order, wh, files_per_batch=1), want)


def test_incremental_work_with_late_identity_changes(spark, odd_dir, reordered):
    want = rows(jobs.contributor_work(spark, odd_dir))
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-s3-"))
    assert_same_rows(streaming.contributor_work_incremental(spark, reordered, wh, files_per_batch=2), want)


def test_commit_append_across_batches_keeps_one_row_per_sha(spark, odd_dir, in_order):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-s4-"))
    out = streaming.commits_stream_append(spark, in_order, wh, files_per_batch=1)
    shas = [r.commit_sha for r in out.select("commit_sha").collect()]
    assert len(shas) == len(set(shas))
    latest = jobs.latest_commits(spark, odd_dir).select("commit_sha").collect()
    assert set(shas) == {r.commit_sha for r in latest}
