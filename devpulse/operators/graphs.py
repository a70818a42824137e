"""Graph jobs over the commit history: identity resolution, ancestry depth and lead time.

All are iterative DataFrame algorithms. Each round is a few joins and
aggregates whose result is written as a reliable checkpoint in the cluster's
checkpoint folder. A round reads the previous state more than once, so
without the cut its plan would grow geometrically; with it, plans and
lineage stay one round deep and a lost executor recomputes one round only.
Spark's driver reads one count per round to detect convergence; no data
passes through it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.functions.columns import hour_boundaries, normal_email
from devpulse.operators.latest import latest_sql
from devpulse.session import checkpoint_root

PARENTS_SCHEMA = "array<struct<sha: string>>"


def _cut(df: DataFrame) -> DataFrame:
    """Materialise in the checkpoint folder, cutting lineage."""
    return df.checkpoint(eager=True)


# ---------------------------------------------------------------------------
# Identity resolution


def identity_resolution(latest_commits: DataFrame) -> DataFrame:
    """People as connected components of the graph linking account ids and emails.

    Min-label propagation on the bipartite id-email graph: every email takes
    the least id among its neighbours, every id the least label among its
    emails, until no label changes. The label is the least account id of the
    component. Emails never linked to an id are components of their own.
    """
    checkpoint_root(latest_commits.sparkSession)
    rows = latest_commits.where(F.col("commit_author_email").isNotNull()).select(
        normal_email("commit_author_email").alias("email"), F.col("github_author_id").alias("id")
    )
    emails = rows.select("email").distinct()
    edges = _cut(rows.where(F.col("id").isNotNull()).distinct())
    label = _cut(edges.groupBy("email").agg(F.min("id").alias("label")))
    while True:
        id_label = edges.join(label, "email").groupBy("id").agg(F.min("label").alias("label"))
        new = _cut(edges.join(id_label, "id").groupBy("email").agg(F.min("label").alias("label")))
        changed = new.join(label.withColumnRenamed("label", "_old"), "email").where(
            F.col("label") != F.col("_old")
        ).count()
        label = new
        if changed == 0:
            break
    id_label = edges.join(label, "email").groupBy("id").agg(F.min("label").alias("label"))
    sizes_ids = id_label.groupBy("label").agg(F.count(F.lit(1)).alias("accounts"))
    sizes_emails = label.groupBy("label").agg(F.count(F.lit(1)).alias("emails"))
    labelled = emails.join(label, "email", "left")
    out = labelled.join(sizes_ids, "label", "left").join(sizes_emails, "label", "left")
    return out.select(
        "email",
        F.col("label").alias("person_id"),
        F.coalesce("accounts", F.lit(0)).cast("bigint").alias("accounts"),
        F.coalesce("emails", F.lit(1)).cast("bigint").alias("emails"),
    )


# ---------------------------------------------------------------------------
# Ancestry depth


def commit_ancestry_depth(latest_commits: DataFrame) -> DataFrame:
    """Longest path from each commit to a root, over parents present in the data.

    Two phases keep the number of rounds small:

    1. Pointer jumping along commits with exactly one present parent: each
       round doubles the jump, so a chain of length L resolves in log2(L)
       rounds to its *anchor* (first commit with zero or several present
       parents) and the distance to it.
    2. Resolution on the much smaller graph of anchors: a merge resolves once
       all its parents' anchors have, with depth 1 + the greatest
       (distance + anchor depth) over its parents.

    Commits on a parent cycle, or above one, never resolve and get NULL.
    """
    spark = latest_commits.sparkSession
    checkpoint_root(spark)
    nodes = latest_commits.select(
        "commit_sha",
        F.json_array_length("parents").cast("int").alias("parents_listed"),
        F.from_json("parents", PARENTS_SCHEMA).alias("_p"),
    )
    shas = nodes.select(F.col("commit_sha").alias("parent"))
    listed = nodes.select("commit_sha", F.explode("_p.sha").alias("parent")).where(F.col("parent").isNotNull())
    edges = _cut(listed.join(shas, "parent").select("commit_sha", "parent").distinct())
    degree = edges.groupBy("commit_sha").agg(F.count(F.lit(1)).alias("parents_present"))
    base = _cut(
        nodes.select("commit_sha", "parents_listed")
        .join(degree, "commit_sha", "left")
        .select("commit_sha", "parents_listed",
                F.coalesce("parents_present", F.lit(0)).cast("int").alias("parents_present"))
    )
    is_anchor = base.select("commit_sha", (F.col("parents_present") != 1).alias("anchor"))

    # Phase 1: jump along single-parent chains.
    single = base.where(F.col("parents_present") == 1).select("commit_sha").join(edges, "commit_sha")
    state = single.select("commit_sha", F.col("parent").alias("ptr"), F.lit(1).cast("bigint").alias("off"))
    state = _cut(
        state.join(is_anchor.withColumnRenamed("commit_sha", "ptr"), "ptr").select(
            "commit_sha", "ptr", "off", F.col("anchor").alias("done")
        )
    )
    pending = state.where(~F.col("done")).count()
    while pending:
        target = state.select(
            F.col("commit_sha").alias("ptr"), F.col("ptr").alias("_ptr"), F.col("off").alias("_off"),
            F.col("done").alias("_done"),
        )
        jumped = state.join(target, "ptr", "left")
        state = _cut(
            jumped.select(
                "commit_sha",
                F.when(F.col("done"), F.col("ptr")).otherwise(F.col("_ptr")).alias("ptr"),
                F.when(F.col("done"), F.col("off")).otherwise(F.col("off") + F.col("_off")).alias("off"),
                (F.col("done") | F.coalesce(F.col("_done"), F.lit(False))).alias("done"),
            )
        )
        now = state.where(~F.col("done")).count()
        if now >= pending:
            break
        pending = now
    reach = _cut(state.where(F.col("done")).select("commit_sha", F.col("ptr").alias("anchor_sha"), "off"))

    # Phase 2: resolve anchors. A parent that is itself an anchor is reached at distance 0.
    anchors = base.where(F.col("parents_present") != 1)
    own = anchors.select("commit_sha", F.col("commit_sha").alias("anchor_sha"), F.lit(0).cast("bigint").alias("off"))
    reach_all = reach.unionByName(own)
    merge_edges = _cut(
        edges.join(anchors.where(F.col("parents_present") > 1).select("commit_sha"), "commit_sha")
        .join(reach_all.withColumnRenamed("commit_sha", "parent"), "parent", "left")
        .select("commit_sha", "anchor_sha", (F.col("off") + 1).alias("w"))
    )
    need = merge_edges.groupBy("commit_sha").agg(
        F.count(F.lit(1)).alias("_need"), F.count("anchor_sha").alias("_known")
    )
    resolvable = need.where(F.col("_need") == F.col("_known")).select("commit_sha")
    merge_edges = _cut(merge_edges.join(resolvable, "commit_sha"))
    depth = _cut(
        anchors.where(F.col("parents_present") == 0).select(
            F.col("commit_sha").alias("anchor_sha"), F.lit(0).cast("bigint").alias("depth")
        )
    )
    known = depth.count()
    while True:
        scored = merge_edges.join(depth, "anchor_sha", "left").groupBy("commit_sha").agg(
            F.count(F.lit(1)).alias("_n"), F.count("depth").alias("_k"), F.max(F.col("w") + F.col("depth")).alias("_d")
        )
        fresh = scored.where(F.col("_n") == F.col("_k")).select(F.col("commit_sha").alias("anchor_sha"), F.col("_d").alias("depth"))
        depth = _cut(depth.unionByName(fresh).groupBy("anchor_sha").agg(F.max("depth").alias("depth")))
        now = depth.count()
        if now == known:
            break
        known = now

    resolved = reach_all.join(depth, "anchor_sha").select("commit_sha", (F.col("off") + F.col("depth")).alias("depth"))
    return base.join(resolved, "commit_sha", "left").select(
        "commit_sha", "parents_listed", "parents_present", F.col("depth").cast("bigint").alias("depth")
    )


# ---------------------------------------------------------------------------
# Lead time


def commit_lead_time(latest_commits: DataFrame, latest_prs: DataFrame) -> DataFrame:
    """The merged pull request that first brought each commit in, and the hours from authoring to that merge.

    A merge brings in its merge commit and all ancestors of it, so each commit takes the earliest merge
    among its own and those of its descendants. Every round a commit takes the earliest merge of the
    commits it points to, at first its children, and then points past each of them that has a single
    child. Distances double along unbranched history, and branches that meet again become one link. Once
    a round changes no commit, each holds the earliest merge of all its descendants, on parent cycles too.
    """
    checkpoint_root(latest_commits.sparkSession)
    commits = _cut(latest_commits.select("commit_sha", "commit_author_date", F.from_json("parents", PARENTS_SCHEMA)["sha"].alias("parents")))
    merges = latest_prs.where("is_merged = true and merged_at is not null").groupBy(F.col("merge_commit_sha").alias("commit_sha")).agg(
        F.min(F.struct("merged_at", "pr_id", "base_branch")).alias("merge"))
    listed = commits.select(F.explode("parents").alias("commit_sha"), F.col("commit_sha").alias("child")).where("commit_sha != child")
    links = _cut(listed.join(commits.select("commit_sha"), "commit_sha", "left_semi").distinct())
    state = commits.select("commit_sha").join(merges, "commit_sha", "left")
    while True:
        children = links.groupBy("commit_sha").agg(F.count("*").alias("links"), F.min("child").alias("next"))
        state = _cut(state.select("commit_sha", "merge").join(children, "commit_sha", "left"))
        beyond = F.when(F.col("links") == 1, F.col("next")).when(F.col("links") > 1, F.col("child"))
        seen = links.join(state.select(F.col("commit_sha").alias("child"), "merge", "links", "next"), "child")
        moved = _cut(seen.groupBy("commit_sha", beyond.alias("child")).agg(F.min("merge").alias("found")))
        found = moved.groupBy("commit_sha").agg(F.min("found").alias("found"))
        earlier = state.join(found, "commit_sha", "left").withColumn("changed", F.col("merge").isNull() & F.col("found").isNotNull() | F.coalesce(F.col("found") < F.col("merge"), F.lit(False)))
        state = _cut(earlier.select("commit_sha", F.when(F.col("changed"), F.col("found")).otherwise(F.col("merge")).alias("merge"), "changed"))
        if state.where("changed").isEmpty():
            break
        links = moved.where("commit_sha != child").select("commit_sha", "child")
    landed = F.col("merge.merged_at")
    return commits.join(state, "commit_sha").select(
        "commit_sha", F.col("merge.pr_id").alias("landed_by_pr_id"), F.col("merge.base_branch").alias("base_branch"), landed.alias("landed_at"),
        hour_boundaries("commit_author_date", landed).alias("lead_time_hours"))


# Reference SQL (DuckDB): walks from every merge commit to all its ancestors, so it suits small tables only.
COMMIT_LEAD_TIME_SQL = latest_sql("""
, links AS (
  SELECT DISTINCT c.commit_sha AS child, p.commit_sha AS parent
  FROM (SELECT commit_sha, unnest(from_json(parents, '["JSON"]'))->>'$.sha' AS sha FROM latest_commits) c
  JOIN latest_commits p ON p.commit_sha = c.sha
),
brought AS (
  SELECT c.commit_sha, p.pr_id FROM latest_pull_requests p JOIN latest_commits c ON c.commit_sha = p.merge_commit_sha
  WHERE p.is_merged AND p.merged_at IS NOT NULL
  UNION
  SELECT l.parent, b.pr_id FROM brought b JOIN links l ON l.child = b.commit_sha
),
first_merge AS (
  SELECT b.commit_sha, p.pr_id, p.base_branch, p.merged_at, row_number() OVER (PARTITION BY b.commit_sha ORDER BY p.merged_at, p.pr_id) AS nth
  FROM brought b JOIN latest_pull_requests p ON p.pr_id = b.pr_id
)
SELECT c.commit_sha, f.pr_id AS landed_by_pr_id, f.base_branch, f.merged_at AS landed_at,
  date_diff('hour', c.commit_author_date, f.merged_at) AS lead_time_hours
FROM latest_commits c LEFT JOIN first_merge f ON f.commit_sha = c.commit_sha AND f.nth = 1""").replace("WITH ", "WITH RECURSIVE ", 1)
