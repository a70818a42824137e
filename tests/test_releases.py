"""Published tables: readers keep their version, releases switch all tables at once, failures change nothing."""

import tempfile
from concurrent.futures import ThreadPoolExecutor

import pytest

from devpulse.operators import kpis
from devpulse.plans import build, jobs
from devpulse.sources.catalog import Release, Warehouse
from tests.compare import assert_matches_sql
from tests.fixtures import golden_docs, write_raw_dir


@pytest.fixture
def warehouse(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="run-v-"))


def test_a_reader_keeps_the_version_it_opened(spark, warehouse):
    old = warehouse.publish_table(spark.range(3), "trial", "numbers")
    by_name = spark.table("trial.numbers")
    warehouse.publish_table(spark.range(5), "trial", "numbers")
    assert (old.count(), by_name.count(), spark.table("trial.numbers").count()) == (3, 3, 5)
    assert warehouse.published(1)["trial.numbers"].count() == 3
    assert warehouse.published()["trial.numbers"].count() == 5


def test_changed_columns_and_another_warehouse(spark, warehouse):
    warehouse.publish_table(spark.range(2), "trial", "moved")
    other = Warehouse(spark, tempfile.mkdtemp(prefix="run-v-"))
    other.publish_table(spark.sql("SELECT 'x' AS word"), "trial", "moved")
    assert spark.table("trial.moved").collect()[0].word == "x"
    assert warehouse.published()["trial.moved"].count() == 2


def test_unpublished_tables_stay_unseen(spark, warehouse):
    warehouse.publish_table(spark.range(2), "trial", "kept")
    release = Release(warehouse)
    release.write(spark.range(9), "trial", "kept")
    release.write(spark.range(9), "trial", "new")
    assert {k: t.count() for k, t in warehouse.published().items()} == {"trial.kept": 2}
    release.publish()
    assert {k: t.count() for k, t in warehouse.published().items()} == {"trial.kept": 9, "trial.new": 9}


def test_a_failed_build_leaves_the_current_release(spark, warehouse, monkeypatch):
    models = jobs.Models(spark, write_raw_dir(*golden_docs()))
    build.transform_build(spark, models, warehouse)
    before = {r.path for r in warehouse.releases().collect()}

    def broken(*_):
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(kpis, "wip_tracking", broken)
    with pytest.raises(RuntimeError):
        build.transform_build(spark, models, warehouse)
    assert {r.path for r in warehouse.releases().collect()} == before
    assert len(warehouse.published()) == 7


def test_builds_run_beside_single_table_jobs(spark, sf001):
    """Each reads what it published itself, whatever the others publish meanwhile."""
    want = jobs.fact_commits(spark, sf001).count()
    with ThreadPoolExecutor(3) as pool:
        builds = [pool.submit(jobs.transform_build, spark, sf001) for _ in range(2)]
        singles = [pool.submit(lambda: jobs.fact_commits(spark, sf001).count()) for _ in range(4)]
        assert {s.result() for s in singles} == {want}
        assert {next(r.row_count for r in b.result().collect() if r.name == "fact_commits") for b in builds} == {want}
    assert spark.table("marts.fact_commits").count() == want


@pytest.mark.parametrize("where", ["sf001", "odd_dir"])
def test_versions_match_reference_sql(spark, request, where):
    con = request.getfixturevalue("duck001" if where == "sf001" else "duck_odd")
    assert_matches_sql(jobs.transform_versions(spark, request.getfixturevalue(where)), con, build.TRANSFORM_VERSIONS_SQL)


def test_versions_of_a_single_load_start_empty(spark):
    rows = jobs.transform_versions(spark, write_raw_dir(*golden_docs())).collect()
    assert all(r.old_rows == r.removed_rows == 0 and r.new_rows == r.added_rows > 0 for r in rows)
