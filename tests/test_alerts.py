"""Alerts for idle pull requests, on documents made up for these tests and over many batches."""

import datetime as dt
import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from devpulse.plans import jobs
from devpulse.sources.catalog import Warehouse
from devpulse.streaming import alerts
from tests.compare import assert_same_rows
from tests.fixtures import PULL_REQUESTS, pr_doc, t
from tests.test_streams_multi_batch import split_by_landing_day


def land(folder, number, rows):
    """Add a file of (document, landing day) rows; days count from the start of 2024."""
    os.makedirs(os.path.join(folder, "raw_data_pull_requests.parquet"), exist_ok=True)
    times = [dt.datetime(2024, 1, 1) + dt.timedelta(days) for _, days in rows]
    table = pa.table({"contents": [json.dumps(d) for d, _ in rows], "_extracted_at": pa.array(times, pa.timestamp("us"))})
    pq.write_table(table, os.path.join(folder, "raw_data_pull_requests.parquet", f"{number}.parquet"))


def test_one_alert_per_idle_spell_also_after_restarts(spark):
    """101 idles from Jan 3 and again from Mar 1; 102 is closed in time; 103 has no further rows."""
    folder, warehouse = tempfile.mkdtemp(prefix="run-a-"), Warehouse(spark, tempfile.mkdtemp(prefix="run-a-"))

    def pr(k, updated, state="open"):
        return pr_doc(PULL_REQUESTS[k], state=state, draft=False, updated_at=t(updated))

    def raised():
        found = alerts.stale_pr_alerts(spark, folder, warehouse=warehouse).collect()
        return sorted((r.pr_id, r.idle_since.strftime("%m-%d"), r.raised_at.strftime("%m-%d")) for r in found)

    land(folder, 1, [(pr(0, "01-03 00:00"), 5), (pr(1, "01-03 00:00"), 5), (pr(2, "01-04 00:00"), 5)])
    assert raised() == []
    land(folder, 2, [(pr(1, "01-20 00:00", "closed"), 25), (pr(0, "01-03 00:00"), 40)])
    assert raised() == [(101, "01-03", "02-02"), (103, "01-04", "02-03")]
    land(folder, 3, [(pr(0, "03-01 00:00"), 61), (pr(0, "03-01 00:00"), 120)])
    assert raised() == [(101, "01-03", "02-02"), (101, "03-01", "03-31"), (103, "01-04", "02-03")]
    assert raised() == [(101, "01-03", "02-02"), (101, "03-01", "03-31"), (103, "01-04", "02-03")]


def test_batches_and_a_stop_change_nothing(spark, odd_dir, monkeypatch):
    parts = split_by_landing_day(odd_dir, newest_first=False)
    warehouse, written, write = Warehouse(spark, tempfile.mkdtemp(prefix="run-a-")), [], alerts.write_batch

    def stopping(*args):
        write(*args)
        written.append(1)
        if len(written) == 7:
            raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch:
        patch.setattr(alerts, "write_batch", stopping)
        with pytest.raises(StreamingQueryException):
            alerts.stale_pr_alerts(spark, parts, warehouse=warehouse, files_per_batch=2)
    want = [tuple(r) for r in jobs.stale_pr_alerts(spark, odd_dir).collect()]
    assert want
    assert_same_rows(alerts.stale_pr_alerts(spark, parts, warehouse=warehouse, files_per_batch=2), want)
