"""Load-monitoring reports against brute force over the raw rows."""

import collections
import json

from devpulse.plans import jobs

KEYS = {"raw_data_pull_requests": "id", "raw_data_commits": "sha", "raw_data_issues": "id"}
ENTITY = {"raw_data_pull_requests": "pull_requests", "raw_data_commits": "commits", "raw_data_issues": "issues"}


def raw_rows(spark, d):
    out = []
    for t, k in KEYS.items():
        for r in spark.read.parquet(f"{d}/{t}.parquet").collect():
            key = None
            if r.contents is not None:
                v = json.loads(r.contents).get(k)
                key = None if v is None else str(v)
            out.append((t, key, r.contents, r._extracted_at))
    return out


def test_duplicate_landings(spark, odd_dir):
    groups = collections.defaultdict(list)
    for t, key, contents, at in raw_rows(spark, odd_dir):
        if key is not None:
            groups[(ENTITY[t], key)].append((contents, at))
    want = {
        k: (len(v), len({c for c, _ in v}), min(a for _, a in v), max(a for _, a in v))
        for k, v in groups.items() if len(v) > 1
    }
    got = {(r.entity, r.record_key): (r.landings, r.versions, r.first_extracted_at, r.last_extracted_at)
           for r in jobs.duplicate_landings(spark, odd_dir).collect()}
    assert got == want


def test_landing_batches(spark, odd_dir):
    rows = raw_rows(spark, odd_dir)
    first = {}
    for t, key, _, at in rows:
        if key is not None:
            first[(t, key)] = min(first.get((t, key), at.date()), at.date())
    want = {}
    for t, key, contents, at in rows:
        day = at.date()
        n, nulls, keys = want.get((t, day), (0, 0, set()))
        if key is not None:
            keys.add(key)
        want[(t, day)] = (n + 1, nulls + (contents is None), keys)
    want = {
        k: (n, nulls, len(keys), sum(1 for kk in keys if first[(k[0], kk)] == k[1]))
        for k, (n, nulls, keys) in want.items()
    }
    got = {(r.table_name, r.landing_date): (r.rows, r.null_contents, r.records, r.new_records)
           for r in jobs.landing_batches(spark, odd_dir).collect()}
    assert got == want


def test_login_renames(spark, odd_dir):
    seen = collections.defaultdict(list)
    for r in jobs.activity_union(spark, odd_dir).collect():
        if r.author_id is not None and r.author_login is not None:
            seen[r.author_id].append((r.activity_at, r.author_login))
    want = {}
    for aid, acts in seen.items():
        logins = sorted({l for _, l in acts})
        if len(logins) < 2:
            continue
        dated = [a for a in acts if a[0] is not None]
        want[aid] = (logins, len(logins), min(dated)[1] if dated else None, max(dated)[1] if dated else None)
    got = {r.author_id: (list(r.logins), r.login_count, r.first_seen_login, r.last_seen_login)
           for r in jobs.login_renames(spark, odd_dir).collect()}
    assert got == want


def test_raw_row_counts_and_validation(spark, odd_dir):
    rows = raw_rows(spark, odd_dir)
    counts = {r.table_name: (r.row_count, r.null_contents) for r in jobs.raw_row_counts(spark, odd_dir).collect()}
    for t in KEYS:
        mine = [x for x in rows if x[0] == t]
        assert counts[t] == (len(mine), sum(1 for x in mine if x[2] is None))
    bad = jobs.raw_json_validate(spark, odd_dir).collect()
    assert sum(1 for r in bad if r.reason == "null_contents") == sum(1 for x in rows if x[2] is None)


def test_validation_splits_every_row(spark):
    from tests.fixtures import golden_docs, write_raw_dir

    prs, commits, issues = golden_docs()
    # Made-up broken rows for the test: malformed text, a missing key, a JSON null key.
    d = write_raw_dir(prs + ["{bad", "", '{"id": 1} junk', '{"number": 1}', '{"id": null}', None], commits, issues)
    reasons = sorted(r.reason for r in jobs.raw_json_validate(spark, d).collect())
    assert reasons == ["malformed_json"] * 3 + ["missing_key", "missing_key", "null_contents"]
    assert spark.table("valid_raw_data_pull_requests").count() == len(prs)
