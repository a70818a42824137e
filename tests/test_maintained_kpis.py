"""KPI tables and summaries that are kept current, against their batch definitions."""

import tempfile

import pytest
from pyspark.errors import StreamingQueryException

from devpulse.operators import kpis
from devpulse.plans import jobs
from devpulse.sources.catalog import Warehouse
from devpulse.streaming import jobs as streaming
from devpulse.streaming import pull_request_kpis, store, summaries
from tests.compare import assert_matches_sql, assert_same_rows
from tests.test_streams_multi_batch import split_by_landing_day


def new_warehouse(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="run-k-"))


@pytest.mark.parametrize("where", ["sf001", "odd_dir"])
@pytest.mark.parametrize(("name", "sql"), [
    ("partitioned_fact_pull_requests", streaming.PARTITIONED_FACT_PULL_REQUESTS_SQL),
    ("pull_request_kpis_by_repo", kpis.PULL_REQUEST_KPIS_BY_REPO_SQL),
    ("pull_request_kpis_incremental", kpis.PULL_REQUEST_KPIS_SQL),
], ids=["by month", "by repository", "incremental"])
def test_matches_reference_sql(spark, request, where, name, sql):
    con = request.getfixturevalue("duck001" if where == "sf001" else "duck_odd")
    assert_matches_sql(getattr(jobs, name)(spark, request.getfixturevalue(where)), con, sql)


@pytest.mark.parametrize("newest_first", [False, True])
def test_many_batches_and_a_stop_give_the_batch_tables(spark, odd_dir, monkeypatch, newest_first):
    parts = split_by_landing_day(odd_dir, newest_first=newest_first)
    warehouse = new_warehouse(spark)
    written, write = [], store.write_partitions

    def stopping(*args):
        write(*args)
        written.append(1)
        if len(written) == 7:
            raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch:
        patch.setattr(pull_request_kpis, "write_partitions", stopping)
        with pytest.raises(StreamingQueryException):
            pull_request_kpis.maintain_pull_request_kpis(spark, parts, warehouse, files_per_batch=2)
    found = pull_request_kpis.maintain_pull_request_kpis(spark, parts, warehouse, files_per_batch=2)
    for name in pull_request_kpis.TABLES:
        assert_same_rows(found[name], [tuple(r) for r in getattr(jobs, name)(spark, odd_dir).collect()])


def test_only_months_of_the_input_are_replaced(spark, sf001, odd_dir):
    found = jobs.partitioned_fact_pull_requests(spark, odd_dir)
    assert sum(r.rows for r in found.collect()) == jobs.fact_pull_requests(spark, odd_dir).count()


def test_accounts_of_every_period_are_within_five_percent(spark, sf001, duck001):
    want = {}
    for grain in summaries.GRAINS:
        rows = duck001.execute(f"""
            SELECT CAST(date_trunc('{grain}', t) AS DATE), count(DISTINCT id) FROM (
              SELECT CAST(contents->>'$.user.id' AS BIGINT) AS id, CAST(contents->>'$.created_at' AS TIMESTAMP) AS t FROM raw_data_pull_requests
              UNION ALL SELECT CAST(contents->>'$.user.id' AS BIGINT), CAST(contents->>'$.created_at' AS TIMESTAMP) FROM raw_data_issues
              UNION ALL SELECT CAST(contents->>'$.author.id' AS BIGINT), CAST(contents->>'$.commit.committer.date' AS TIMESTAMP) FROM raw_data_commits
            ) WHERE id IS NOT NULL AND t IS NOT NULL GROUP BY 1""").fetchall()
        want |= {(grain, day): n for day, n in rows}
    once = {(r.grain, r.period_start): r.active_accounts_approx for r in jobs.active_accounts_rollup(spark, sf001).collect()}
    assert once.keys() == want.keys()
    assert all(abs(once[k] - n) <= 0.05 * n for k, n in want.items())


def test_summaries_grow_by_batches(spark, odd_dir):
    parts = split_by_landing_day(odd_dir, newest_first=True)
    split = summaries.accounts_by_grain(summaries.maintain_daily_accounts(spark, parts, new_warehouse(spark), files_per_batch=5))
    whole = summaries.accounts_by_grain(summaries.maintain_daily_accounts(spark, odd_dir, new_warehouse(spark)))
    rounded = lambda df: sorted((r.grain, r.period_start, round(r.active_accounts_approx)) for r in df.collect())
    assert rounded(split) == rounded(whole)
