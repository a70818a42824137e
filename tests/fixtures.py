"""Small hand-built inputs: raw JSON documents and archived API responses.

Every account, document and response here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

LOAD = dt.datetime(2024, 3, 1, 2, 0)
ACCOUNTS = {1: ("ana", "User"), 2: ("bo", "User"), 3: ("ci[bot]", "Bot"), 4: ("cy", "User"), 99: ("web", "User")}


def t(s: str) -> str:
    """'01-02 08:00' (2024) or '2023-12-31 22:00' to an API time text."""
    if len(s) == 11:
        s = "2024-" + s
    return s.replace(" ", "T") + ":00Z"


def account(uid):
    if uid is None:
        return None
    login, kind = ACCOUNTS[uid]
    return {"login": login, "id": uid, "type": kind, "site_admin": False}


# id, user, state, draft, merged, created, updated, additions, deletions, files, comments, review comments, commits
PULL_REQUESTS = [
    (101, 1, "closed", False, True, "01-01 10:59", "01-01 11:01", 10, 5, 1, 1, 0, 1),
    (102, 1, "closed", False, True, "01-07 23:30", "01-09 00:10", 12, 3, 2, 2, 3, 2),
    (103, 1, "open", False, False, "01-03 00:30", "01-04 00:10", 40, 10, 3, 0, 0, 1),
    (104, 2, "open", False, False, "01-02 09:00", "01-03 08:59", 9, 40, 1, 0, 0, 1),
    (105, 2, "open", True, False, "01-02 12:00", "01-02 12:00", 500, 0, 9, 0, 0, 1),
    (106, 3, "closed", False, True, "01-04 00:00", "01-04 01:00", 7, 7, 1, 0, 0, 1),
    (107, 2, "open", False, False, "01-08 00:00", "02-07 00:00", 201, 0, 4, 0, 0, 1),
    (108, 2, "open", False, False, "01-08 06:00", "01-15 06:00", 150, 50, 2, 0, 0, 1),
    (109, 2, "closed", False, True, "01-31 23:00", "02-01 05:00", 1, 1, 1, 0, 1, 3),
]
# sha, author, committer, author date, committer date, additions, deletions, total
COMMITS = [
    ("c1", 1, 1, "01-02 08:00", "01-02 08:00", 10, 2, 12),
    ("c2", 1, 99, "2023-12-31 22:00", "01-01 09:00", 3, 4, 7),
    ("c3", None, None, "01-03 12:00", "01-03 12:00", 5, 0, 5),
    ("c4", 3, 3, "01-04 00:30", "01-04 00:30", 1, 1, 2),
    ("c5", 1, 99, "01-05 10:00", "01-05 10:00", 1, 0, 1),
]
# id, number, user, state, created
ISSUES = [(201, 21, 4, "open", "01-05 00:00"), (202, 22, 2, "closed", "2023-12-20 00:00")]


def pr_doc(row, **override) -> dict:
    pid, uid, state, draft, merged, created, updated, add, dele, files, com, rev, cms = row
    doc = {
        "id": pid, "number": pid - 100, "node_id": f"PR_{pid}", "title": f"change {pid}", "state": state,
        "draft": draft, "locked": False, "user": account(uid), "created_at": t(created), "updated_at": t(updated),
        "closed_at": t(updated) if state == "closed" else None,
        "merged_at": t(updated) if merged else None, "merge_commit_sha": f"m{pid}", "merged": merged,
        "comments": com, "review_comments": rev, "commits": cms, "additions": add, "deletions": dele,
        "changed_files": files, "html_url": f"https://forge.example/o/r/pull/{pid - 100}",
        "base": {"ref": "main"}, "head": {"ref": f"topic-{pid}"},
    }
    doc.update(override)
    return doc


def commit_doc(row, **override) -> dict:
    sha, a, c, adate, cdate, add, dele, tot = row
    doc = {
        "sha": sha, "node_id": f"C_{sha}",
        "commit": {
            "message": f"work {sha}\n\ndetails ", "comment_count": 0,
            "author": {"name": "A", "email": f"{sha}@example.org", "date": t(adate)},
            "committer": {"name": "C", "email": "c@example.org", "date": t(cdate)},
        },
        "author": account(a), "committer": account(c),
        "parents": [], "html_url": f"https://forge.example/o/r/commit/{sha}",
        "stats": {"additions": add, "deletions": dele, "total": tot},
    }
    doc.update(override)
    return doc


def issue_doc(row, **override) -> dict:
    iid, num, uid, state, created = row
    doc = {
        "id": iid, "number": num, "node_id": f"I_{iid}", "title": f"issue {iid}", "state": state,
        "state_reason": None, "locked": False, "user": account(uid), "assignee": None, "labels": [],
        "created_at": t(created), "updated_at": t(created), "closed_at": t(created) if state == "closed" else None,
        "comments": 0, "html_url": f"https://forge.example/o/r/issues/{num}",
    }
    doc.update(override)
    return doc


def golden_docs():
    return (
        [pr_doc(r) for r in PULL_REQUESTS],
        [commit_doc(r) for r in COMMITS],
        [issue_doc(r) for r in ISSUES],
    )


def _raw_table(docs, load=LOAD):
    contents = [d if (d is None or isinstance(d, str)) else json.dumps(d) for d in docs]
    return pa.table(
        {"contents": pa.array(contents, pa.string()), "_extracted_at": pa.array([load] * len(docs), pa.timestamp("us"))}
    )


def write_raw_dir(prs, commits, issues) -> str:
    """A fresh folder with the three raw tables holding these documents."""
    d = tempfile.mkdtemp(prefix="devpulse-raw-")
    for name, docs in (("raw_data_pull_requests", prs), ("raw_data_commits", commits), ("raw_data_issues", issues)):
        pq.write_table(_raw_table(docs), os.path.join(d, f"{name}.parquet"))
    return d


def write_archive_dir(pages, details) -> str:
    """A fresh folder with api_pages and api_details rows.

    ``pages``: (run_id, entity, page, status, body); ``details``: (run_id, entity, key, status, body).
    """
    d = tempfile.mkdtemp(prefix="devpulse-archive-")
    fetched = dt.datetime(2025, 1, 15, 3, 0)
    cols = list(zip(*pages)) if pages else [[]] * 5
    pq.write_table(
        pa.table({
            "run_id": pa.array(cols[0], pa.int64()), "entity": pa.array(cols[1], pa.string()),
            "page": pa.array(cols[2], pa.int32()), "status": pa.array(cols[3], pa.int32()),
            "body": pa.array(cols[4], pa.string()), "fetched_at": pa.array([fetched] * len(pages), pa.timestamp("us")),
        }),
        os.path.join(d, "api_pages.parquet"),
    )
    cols = list(zip(*details)) if details else [[]] * 5
    pq.write_table(
        pa.table({
            "run_id": pa.array(cols[0], pa.int64()), "entity": pa.array(cols[1], pa.string()),
            "key": pa.array(cols[2], pa.string()), "status": pa.array(cols[3], pa.int32()),
            "body": pa.array(cols[4], pa.string()), "fetched_at": pa.array([fetched] * len(details), pa.timestamp("us")),
        }),
        os.path.join(d, "api_details.parquet"),
    )
    return d
