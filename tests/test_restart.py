"""A stream that stops after any of its writes ends, once restarted, with the batch result."""

import tempfile

import pytest
from pyspark.errors import StreamingQueryException

from devpulse.plans import jobs
from devpulse.sources.catalog import Warehouse
from devpulse.streaming import jobs as streaming
from devpulse.streaming import store
from tests.compare import assert_same_rows
from tests.fixtures import write_raw_dir
from tests.test_streams_multi_batch import split_by_landing_day


@pytest.fixture(scope="module")
def in_order(odd_dir):
    return split_by_landing_day(odd_dir, newest_first=False)


def stop_after(monkeypatch, writes):
    """Let that many table writes finish, then fail."""
    done, write = [], store.write_partitions

    def counted(*args):
        write(*args)
        done.append(1)
        if len(done) == writes:
            raise RuntimeError("stopped for the test")

    monkeypatch.setattr(store, "write_partitions", counted)
    monkeypatch.setattr(streaming, "write_partitions", counted)


@pytest.mark.parametrize("writes", [2, 5])
def test_contributor_work_survives_a_stop(spark, odd_dir, in_order, monkeypatch, writes):
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="run-r-"))
    with monkeypatch.context() as patch:
        stop_after(patch, writes)
        with pytest.raises(StreamingQueryException):
            streaming.contributor_work_incremental(spark, in_order, warehouse, files_per_batch=5)
    want = [tuple(r) for r in jobs.contributor_work(spark, odd_dir).collect()]
    assert_same_rows(streaming.contributor_work_incremental(spark, in_order, warehouse, files_per_batch=5), want)


def test_upsert_survives_a_stop(spark, odd_dir, in_order, monkeypatch):
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="run-r-"))
    with monkeypatch.context() as patch:
        stop_after(patch, 2)
        with pytest.raises(StreamingQueryException):
            streaming.pull_requests_stream_upsert(spark, in_order, warehouse, files_per_batch=3)
    want = [tuple(r) for r in jobs.latest_pull_requests(spark, odd_dir).select(*streaming.PR_LATEST_COLUMNS).collect()]
    assert_same_rows(streaming.pull_requests_stream_upsert(spark, in_order, warehouse, files_per_batch=3), want)


def test_tables_without_documents_give_no_rows(spark):
    empty = write_raw_dir([None], [None], [None])
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="run-r-"))
    for job in (streaming.pull_requests_stream_upsert, streaming.commits_stream_append, streaming.fact_pull_requests_upsert, streaming.contributor_work_incremental):
        assert job(spark, empty, warehouse).collect() == []
