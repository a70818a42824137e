"""Schemas of the raw landing tables and of the JSON payloads staging reads.

Every JSON leaf is read as a string and cast afterwards: typed ``from_json``
fields silently turn ``"12"`` into NULL and reject ``Z``-suffixed times, while a
string leaf keeps the literal text (numbers and booleans included) so that a
strict cast can convert it or fail loudly.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_SCHEMA = T.StructType(
    [
        T.StructField("contents", T.StringType()),
        T.StructField("_extracted_at", T.TimestampNTZType()),
    ]
)

API_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("entity", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)

API_DETAILS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("entity", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)


def _leaves(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType()) for n in names]


def _obj(name: str, *leaves: str) -> T.StructField:
    return T.StructField(name, T.StructType(_leaves(*leaves)))


ACCOUNT_FIELDS = ("id", "login", "type")

PULL_REQUEST_PAYLOAD = T.StructType(
    _leaves("id", "number", "node_id", "title", "state", "draft", "locked")
    + [_obj("user", *ACCOUNT_FIELDS)]
    + _leaves(
        "created_at",
        "updated_at",
        "closed_at",
        "merged_at",
        "merge_commit_sha",
        "merged",
        "comments",
        "review_comments",
        "commits",
        "additions",
        "deletions",
        "changed_files",
        "html_url",
    )
    + [_obj("base", "ref"), _obj("head", "ref")]
)

COMMIT_PAYLOAD = T.StructType(
    _leaves("sha", "node_id")
    + [
        T.StructField(
            "commit",
            T.StructType(
                _leaves("message", "comment_count")
                + [
                    _obj("author", "name", "email", "date"),
                    _obj("committer", "name", "email", "date"),
                ]
            ),
        ),
        _obj("author", *ACCOUNT_FIELDS),
        _obj("committer", "id", "login"),
    ]
    + _leaves("parents", "html_url")
    + [_obj("stats", "additions", "deletions", "total")]
)

ISSUE_PAYLOAD = T.StructType(
    _leaves("id", "number", "node_id", "title", "state", "state_reason", "locked")
    + [_obj("user", *ACCOUNT_FIELDS), _obj("assignee", "login")]
    + _leaves("labels", "created_at", "updated_at", "closed_at", "comments", "html_url")
)

REVIEW_PAYLOAD = T.StructType(
    _leaves("id") + [_obj("user", *ACCOUNT_FIELDS), _obj("pull_request", "id")] + _leaves("state", "submitted_at")
)
