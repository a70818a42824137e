"""What the repository's files and directories tell: who changes them, and which change together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.functions.columns import strict_cast
from devpulse.operators.latest import latest_sql

FILES = "files array<struct<filename: string, additions: string, deletions: string>>"


def changed_files(commits_with_contents: DataFrame) -> DataFrame:
    """One row per element of each commit's file list: ``filename``, ``lines``, and ``is_first`` of its name in the commit.

    Elements without a file name are left out. Other columns than ``contents`` are kept.
    """
    files = F.from_json("contents", FILES, {"mode": "FAILFAST"})["files"]
    lines = lambda f: F.coalesce(strict_cast(f["additions"], "bigint"), F.lit(0)) + F.coalesce(strict_cast(f["deletions"], "bigint"), F.lit(0))
    named = F.transform(F.filter(files, lambda f: f["filename"].isNotNull()), lambda f: F.struct(f["filename"].alias("filename"), lines(f).alias("lines")))
    listed = commits_with_contents.withColumn("_files", F.array_sort(named)).drop("contents")
    is_first = lambda f, i: (i == 0) | (f["filename"] != F.get("_files", i - 1)["filename"])
    marked = F.transform("_files", lambda f, i: F.struct(f["filename"].alias("filename"), f["lines"].alias("lines"), is_first(f, i).alias("is_first")))
    return listed.select(*(c for c in listed.columns if c != "_files"), F.inline(marked))


def file_ownership(latest_commits_with_contents: DataFrame) -> DataFrame:
    """Changes per file, and the account with the most commits of it (ties: most lines, then the least id).

    Counts are added up per file and account first, so a file that every commit touches is no hot key.
    """
    rows = changed_files(latest_commits_with_contents)
    by_author = rows.groupBy("filename", "github_author_id").agg(
        F.count_if("is_first").alias("commits"), F.sum("lines").alias("lines"), F.max("commit_author_date").alias("last"))
    candidate = F.when(F.col("github_author_id").isNotNull(), F.struct("commits", "lines", (-F.col("github_author_id")).alias("id")))
    files = by_author.groupBy("filename").agg(
        F.sum("commits").alias("commits"), F.count("github_author_id").alias("authors"), F.sum("lines").alias("lines_changed"),
        F.max("last").alias("last_changed_at"), F.max(candidate).alias("owner"))
    share = F.col("owner.commits") / F.col("commits")
    return files.select("filename", "commits", "authors", "lines_changed", "last_changed_at", (-F.col("owner.id")).alias("owner_id"), share.alias("owner_share"))


def module_coupling(latest_commits_with_contents: DataFrame) -> DataFrame:
    """Pairs of directories that change together, with their share of all commits that touch either.

    A file at the top has the directory ''. Every commit counts, however many directories it touches.
    """
    files = F.from_json("contents", FILES, {"mode": "FAILFAST"})["files"]
    names = F.filter(F.transform(files, lambda f: f["filename"]), lambda name: name.isNotNull())
    folders = F.array_sort(F.array_distinct(F.transform(names, lambda name: F.regexp_replace(name, r"(?s)/?[^/]*\z", ""))))
    touched = latest_commits_with_contents.select("commit_sha", folders.alias("folders"))
    each = touched.select(F.explode("folders").alias("folder")).groupBy("folder").agg(F.count("*").alias("n"))
    firsts = touched.where(F.size("folders") > 1).select("folders", F.posexplode("folders").alias("i", "directory_a"))
    pairs = firsts.select("directory_a", F.explode(F.expr("slice(folders, i + 2, size(folders))")).alias("directory_b"))
    together = pairs.groupBy("directory_a", "directory_b").agg(F.count("*").alias("commits_together"))
    for side in ("a", "b"):
        together = together.join(each.select(F.col("folder").alias(f"directory_{side}"), F.col("n").alias(f"commits_{side}")), f"directory_{side}")
    either = F.col("commits_a") + F.col("commits_b") - F.col("commits_together")
    return together.select("directory_a", "directory_b", "commits_together", "commits_a", "commits_b", (F.col("commits_together") / either).alias("coupling"))


# Reference SQL (DuckDB), over the latest-snapshot SQL.
_ELEMENTS_SQL = """
, chosen AS (
  SELECT commit_sha, github_author_id AS author_id, commit_author_date, contents FROM (
    SELECT *, row_number() OVER (PARTITION BY commit_sha ORDER BY _extracted_at DESC, contents DESC) AS rn
    FROM stg_commits_c WHERE commit_sha IS NOT NULL) WHERE rn = 1
),
elements AS (
  SELECT commit_sha, author_id, commit_author_date, f->>'$.filename' AS filename,
    coalesce(CAST(f->>'$.additions' AS BIGINT), 0) + coalesce(CAST(f->>'$.deletions' AS BIGINT), 0) AS lines
  FROM (SELECT *, unnest(CAST(json_extract(contents, '$.files') AS JSON[])) AS f FROM chosen)
  WHERE f->>'$.filename' IS NOT NULL
)"""

FILE_OWNERSHIP_SQL = latest_sql(_ELEMENTS_SQL + """
, owners AS (
  SELECT filename, author_id, count(DISTINCT commit_sha) AS n,
    row_number() OVER (PARTITION BY filename ORDER BY count(DISTINCT commit_sha) DESC, sum(lines) DESC, author_id) AS rn
  FROM elements WHERE author_id IS NOT NULL GROUP BY filename, author_id
)
SELECT e.filename, count(DISTINCT commit_sha) AS commits, count(DISTINCT e.author_id) AS authors, CAST(sum(lines) AS BIGINT) AS lines_changed,
  max(commit_author_date) AS last_changed_at, any_value(o.author_id) AS owner_id, any_value(o.n) / count(DISTINCT commit_sha) AS owner_share
FROM elements e LEFT JOIN owners o ON o.filename = e.filename AND o.rn = 1
GROUP BY e.filename""")

MODULE_COUPLING_SQL = latest_sql(_ELEMENTS_SQL + """
, touched AS (SELECT DISTINCT commit_sha, CASE WHEN contains(filename, '/') THEN regexp_replace(filename, '/[^/]*$', '') ELSE '' END AS folder FROM elements),
each AS (SELECT folder, count(*) AS n FROM touched GROUP BY folder)
SELECT a.folder AS directory_a, b.folder AS directory_b, count(*) AS commits_together, any_value(x.n) AS commits_a, any_value(y.n) AS commits_b,
  count(*) / (any_value(x.n) + any_value(y.n) - count(*)) AS coupling
FROM touched a JOIN touched b ON a.commit_sha = b.commit_sha AND a.folder < b.folder
JOIN each x ON x.folder = a.folder JOIN each y ON y.folder = b.folder
GROUP BY a.folder, b.folder""")
