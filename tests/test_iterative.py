"""Graph jobs against brute-force Python over the same latest commits."""

import collections
import json
import sys

from devpulse.plans import jobs


def test_commit_ancestry_depth_matches_recursion(spark, sf001):
    got = {r.commit_sha: (r.parents_listed, r.parents_present, r.depth) for r in jobs.commit_ancestry_depth(spark, sf001).collect()}
    lc = jobs.latest_commits(spark, sf001).select("commit_sha", "parents").collect()
    par = {r.commit_sha: [p["sha"] for p in json.loads(r.parents)] if r.parents else [] for r in lc}
    sys.setrecursionlimit(100000)
    memo = {}

    def depth(s):
        if s not in memo:
            ps = {q for q in par[s] if q in par}
            memo[s] = 0 if not ps else 1 + max(depth(q) for q in ps)
        return memo[s]

    want = {s: (len(par[s]), len({q for q in par[s] if q in par}), depth(s)) for s in par}
    assert got == want


def test_ancestry_cycle_gives_null_depth(spark):
    from tests.fixtures import COMMITS, commit_doc, golden_docs, write_raw_dir

    prs, _, issues = golden_docs()
    docs = [
        commit_doc(COMMITS[0], parents=[{"sha": "c2"}]),
        commit_doc(COMMITS[1], parents=[{"sha": "c1"}]),
        commit_doc(COMMITS[2], parents=[{"sha": "c1"}, {"sha": "c4"}]),
        commit_doc(COMMITS[3], parents=[]),
        commit_doc(COMMITS[4], parents=[{"sha": "c4"}, {"sha": "gone"}]),
    ]
    got = {r.commit_sha: r.depth for r in jobs.commit_ancestry_depth(spark, write_raw_dir(prs, docs, issues)).collect()}
    assert got == {"c1": None, "c2": None, "c3": None, "c4": 0, "c5": 1}


def test_identity_resolution_matches_union_find(spark, sf001):
    got = {r.email: (r.person_id, r.accounts, r.emails) for r in jobs.identity_resolution(spark, sf001).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for r in jobs.latest_commits(spark, sf001).select("commit_author_email", "github_author_id").collect():
        if r.commit_author_email is None:
            continue
        e = ("e", r.commit_author_email.strip().lower())
        find(e)
        if r.github_author_id is not None:
            a, b = find(e), find(("i", r.github_author_id))
            if a != b:
                parent[a] = b
    comps = collections.defaultdict(list)
    for k in list(parent):
        comps[find(k)].append(k)
    want = {}
    for members in comps.values():
        ids = [m[1] for m in members if m[0] == "i"]
        emails = [m[1] for m in members if m[0] == "e"]
        for e in emails:
            want[e] = (min(ids) if ids else None, len(ids), len(emails))
    assert got == want


def test_commits_land_with_the_first_merge_above_them(spark):
    from tests.fixtures import PULL_REQUESTS, commit_doc, pr_doc, write_raw_dir

    parents = {"root": [], "a": ["root"], "b": ["root"], "ab": ["a", "b", "b"], "x": ["y"], "y": ["z"], "z": ["x", "ab", "gone"], "top": ["z"], "late": ["top"]}
    commits = [commit_doc((sha, 1, 1, "01-05 10:59", "01-05 11:00", 1, 0, 1), parents=[{"sha": p} for p in found]) for sha, found in parents.items()]
    merges = {101: ("b", "01-09 08:00"), 102: ("y", "01-07 08:00"), 103: ("a", "01-06 11:01"), 106: ("a", "01-06 11:01"), 109: ("gone", "01-01 08:00")}
    prs = [pr_doc(row, merged=True, merge_commit_sha=merges[row[0]][0], merged_at=f"2024-{merges[row[0]][1].replace(' ', 'T')}:00Z") for row in PULL_REQUESTS if row[0] in merges]
    got = {r.commit_sha: (r.landed_by_pr_id, r.lead_time_hours) for r in jobs.commit_lead_time(spark, write_raw_dir(prs, commits, [])).collect()}
    first, second = (103, 25), (102, 46)
    want = {"root": first, "a": first, "b": second, "ab": second, "x": second, "y": second, "z": second, "top": (None, None), "late": (None, None)}
    assert got == want, got
