"""Incremental extraction: against its SQL, and on documents made up for these tests."""

import json
import shutil
import tempfile

import pytest

from devpulse.plans import extraction
from devpulse.sources.catalog import Warehouse
from tests.compare import assert_matches_sql
from tests.fixtures import write_archive_dir, write_raw_dir


@pytest.mark.parametrize("where", ["sf001", "odd_dir"])
def test_first_run_matches_reference_sql_and_a_second_lands_nothing(spark, request, where):
    data, con = request.getfixturevalue(where), request.getfixturevalue("duck001" if where == "sf001" else "duck_odd")
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="run-x-"))
    assert_matches_sql(extraction.extraction_incremental(spark, data, warehouse=warehouse), con, extraction.EXTRACTION_INCREMENTAL_SQL)
    assert extraction.extraction_incremental(spark, data, warehouse=warehouse).collect() == []


def pr(number, updated):
    return {"id": 100 + number, "number": number, "updated_at": updated and f"2024-01-{updated:02}T00:00:00Z"}


def test_only_new_and_later_states_land(spark):
    listed = json.dumps([{"number": n} for n in (1, 2, 3, 4, 5, 6, 7)])
    details = [(1, "pull_requests", str(n), 200, json.dumps(pr(n, day))) for n, day in ((1, 5), (2, 5), (3, 5), (4, None), (5, None), (6, 5))]
    details.append((1, "pull_requests", "7", 200, json.dumps({"number": 7})))
    later = [(2, "pull_requests", "1", 200, json.dumps(pr(1, 9)))]
    commits = [(1, "commits", "a", 200, json.dumps({"sha": "a", "updated_at": "2024-01-09T00:00:00Z"}))]
    pages = [(1, "pull_requests", 1, 200, listed), (1, "pull_requests", 12, 200, json.dumps([{"number": 8}])), (2, "pull_requests", 1, 200, json.dumps([{"number": 1}])),
             (1, "commits", 1, 200, json.dumps([{"sha": "a"}])), (1, "issues", 1, 200, json.dumps([{"id": 1, "updated_at": "2024-01-01T00:00:00Z"}, {"id": 2, "pull_request": None}]))]
    details.append((1, "pull_requests", "8", 200, json.dumps(pr(8, 1))))
    data = write_archive_dir(pages, details + later + commits)
    stored = write_raw_dir([pr(1, 5), pr(1, 3), pr(2, 5), pr(3, 6), pr(5, 1), pr(6, None), None], [{"sha": "a"}], [])
    shutil.copytree(stored, data, dirs_exist_ok=True)
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="run-x-"))
    found = {(r.entity, r.record_key): (r.reason, r.updated_at and r.updated_at.day, r.stored_updated_at and r.stored_updated_at.day)
             for r in extraction.extraction_incremental(spark, data, warehouse=warehouse).collect()}
    assert found == {
        ("pull_requests", "101"): ("changed", 9, 5), ("pull_requests", "104"): ("new", None, None), ("pull_requests", "106"): ("changed", 5, None),
        ("pull_requests", "108"): ("new", 1, None), ("issues", "1"): ("new", 1, None),
    }
    assert extraction.extraction_incremental(spark, data, warehouse=warehouse).collect() == []
