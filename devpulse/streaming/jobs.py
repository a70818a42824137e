"""Incremental jobs over the raw landing tables.

Raw tables grow by appended files, so they are read as file streams
(``availableNow``: process everything present, then stop). Progress lives
in a streaming checkpoint kept inside the maintained table's folder, and
every micro-batch is applied idempotently, so a restart after a stop resumes
with no loss and no double effect.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from devpulse.functions.columns import churn_net, churn_total, month_start, user_type_class, week_start
from devpulse.functions.schemas import RAW_SCHEMA
from devpulse.operators import kpis, marts, staging
from devpulse.session import checkpoint_root
from devpulse.sources.catalog import Warehouse
from devpulse.sources.raw import RAW_TABLES, source_tag
from devpulse.streaming.store import BATCH, append_new_keys, best_per_key, merge_into, read_stored, write_batch, write_partitions


def _progress(target: str) -> str:
    """Progress folder of a stream, kept inside the table it maintains.

    Readers skip ``_``-prefixed paths, and the targets are only ever written
    by append or dynamic partition overwrite, so the progress and the table
    live and die together: a table removed by hand restarts its stream.
    """
    return f"{target.rstrip('/')}/_progress"


def raw_stream(spark: SparkSession, data_dir: str, entity: str, files_per_batch: int | None = None) -> DataFrame:
    """A raw landing table as a stream of its files (a single file or a folder of files)."""
    reader = spark.readStream.schema(RAW_SCHEMA).option("basePath", data_dir)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A pattern that matches just this name: a file stream takes a single file only through a pattern.
    return reader.parquet(f"{data_dir.rstrip('/')}/{RAW_TABLES[entity]}.parque[t]")


def raw_streams(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The three raw tables as one stream; ``_entity`` tells them apart."""
    streams = [raw_stream(spark, data_dir, e, files_per_batch).withColumn("_entity", F.lit(e)) for e in RAW_TABLES]
    return streams[0].unionByName(streams[1]).unionByName(streams[2])


def _run(stream: DataFrame, name: str, checkpoint: str, handler) -> None:
    q = (
        stream.writeStream.queryName(name)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def _no_rows(spark: SparkSession) -> DataFrame:
    """An empty raw landing table, whose models have the schemas of the maintained tables."""
    return spark.createDataFrame([], RAW_SCHEMA)


def _with_document(staged: DataFrame) -> DataFrame:
    return staged.withColumnRenamed("contents", "_contents")


# ---------------------------------------------------------------------------
# Latest pull request snapshot, upserted from a stream

PR_LATEST_COLUMNS = [
    "pr_id", "pr_number", "pr_state", "is_draft", "is_merged", "author_id", "author_login",
    "created_at", "updated_at", "closed_at", "merged_at", "additions", "deletions", "_extracted_at",
]
PR_ORDER = ["_extracted_at", "updated_at", "_contents"]


def pull_requests_stream_upsert(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None,
                                files_per_batch: int | None = None) -> DataFrame:
    """Keep ``streams.pull_requests_latest`` at the latest snapshot of every pull request."""
    wh = warehouse or Warehouse(spark)
    tag = source_tag(data_dir)
    path = wh.path("streams", f"pull_requests_latest_{tag}")
    columns = ["pr_id", *PR_ORDER, *[c for c in PR_LATEST_COLUMNS if c != "pr_id" and c not in PR_ORDER]]

    def model(raw: DataFrame) -> DataFrame:
        return _with_document(staging.stg_pull_requests(raw, keep_contents=True))

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_into(path, model(batch), "pr_id", PR_ORDER, columns, batch_id)

    _run(raw_stream(spark, data_dir, "pull_requests", files_per_batch), f"pr_upsert_{tag}",
         _progress(path), handle)
    stored = read_stored(spark, path, model(_no_rows(spark)).select(*columns).schema)
    return best_per_key(stored, "pr_id", PR_ORDER, columns).select(*PR_LATEST_COLUMNS)


def fact_pull_requests_upsert(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None,
                              by_landing_day: bool = False) -> DataFrame:
    """Merge raw pull requests into the current-state fact table ``marts.fact_pull_requests_current``.

    The raw table is merged as one batch, or one batch per landing day with
    ``by_landing_day``; any split gives the same table.
    """
    from devpulse.operators.marts import FACT_PULL_REQUEST_COLUMNS
    from devpulse.sources.raw import read_raw

    wh = warehouse or Warehouse(spark)
    path = wh.path("marts", f"fact_pull_requests_current_{source_tag(data_dir)}")
    raw = read_raw(spark, data_dir, "pull_requests")
    order = ["_extracted_at", "updated_at", "_contents"]
    out_cols = FACT_PULL_REQUEST_COLUMNS + ["_extracted_at"]
    columns = ["pr_id", *order, *[c for c in out_cols if c != "pr_id" and c not in order]]
    if by_landing_day:
        days = [r[0] for r in raw.select(F.col("_extracted_at").cast("date")).distinct().orderBy(1).collect()]
        batches = {day.toordinal(): raw.where(F.col("_extracted_at").cast("date") == F.lit(day)) for day in days}
    else:
        batches = {0: raw}

    def model(batch: DataFrame) -> DataFrame:
        staged = _with_document(staging.stg_pull_requests(batch, keep_contents=True))
        return staged.withColumn("total_changes", churn_total("additions", "deletions")).withColumn(
            "net_changes", churn_net("additions", "deletions")
        )

    for batch_id, batch in batches.items():
        merge_into(path, model(batch), "pr_id", order, columns, batch_id)
    stored = read_stored(spark, path, model(_no_rows(spark)).select(*columns).schema)
    return best_per_key(stored, "pr_id", order, columns).select(*out_cols)


# ---------------------------------------------------------------------------
# Commits appended once per sha

COMMIT_APPEND_COLUMNS = [
    "commit_sha", "github_author_id", "github_author_login", "github_committer_id",
    "commit_author_date", "committer_date", "additions", "deletions", "total_changes", "_extracted_at",
]


def commits_stream_append(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None,
                          files_per_batch: int | None = None) -> DataFrame:
    """Append each commit sha once, from its first landing, to ``streams.commits_once``."""
    wh = warehouse or Warehouse(spark)
    tag = source_tag(data_dir)
    path = wh.path("streams", f"commits_once_{tag}")
    order = ["_extracted_at", "_contents"]
    columns = ["commit_sha", *order, *[c for c in COMMIT_APPEND_COLUMNS if c != "commit_sha" and c not in order]]

    def model(raw: DataFrame) -> DataFrame:
        return _with_document(staging.stg_commits(raw, keep_contents=True))

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_new_keys(spark, path, model(batch), "commit_sha", order, columns, batch_id)

    _run(raw_stream(spark, data_dir, "commits", files_per_batch), f"commit_append_{tag}",
         _progress(path), handle)
    return read_stored(spark, path, model(_no_rows(spark)).select(*columns).schema).select(*COMMIT_APPEND_COLUMNS)


# ---------------------------------------------------------------------------
# contributor_work kept current week by week

WORK_FACT_COLUMNS = ["commit_sha", "author_id", "commit_author_date", "commit_type", "additions", "deletions", "total_changes"]
IDENTITY_COLUMNS = ["author_id", "author_login", "author_type"]


def contributor_work_incremental(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None,
                                 files_per_batch: int | None = None) -> DataFrame:
    """Maintain ``kpis.contributor_work_live`` from streams of all three raw tables.

    Per micro-batch: store its commit facts and the (account, login, type) keys
    that earlier batches lack, each in a partition of the batch, so a replay
    overwrites itself; then recompute only the weeks that hold new commits or
    commits of accounts that gained a login or type.
    """
    checkpoint_root(spark)
    wh = warehouse or Warehouse(spark)
    tag = source_tag(data_dir)
    root = wh.path("streams", f"contributor_work_{tag}")
    facts_path, keys_path, out_path = f"{root}/facts", f"{root}/identities", f"{root}/weeks"

    stream = raw_streams(spark, data_dir, files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        part = {e: batch.where(F.col("_entity") == e).select("contents", "_extracted_at") for e in RAW_TABLES}
        stg_c = staging.stg_commits(part["commits"])
        facts = (
            marts.fact_commits(stg_c).select(*WORK_FACT_COLUMNS)
            .withColumn("_week", week_start("commit_author_date"))
            .withColumn("_batch", F.lit(batch_id))
            .checkpoint(eager=True)
        )
        # Partitions per (week, batch): a replayed batch overwrites only its own partitions.
        write_partitions(facts, facts_path, ["_week", "_batch"])

        act = marts.activity_union(
            staging.stg_pull_requests(part["pull_requests"]), staging.stg_issues(part["issues"]), stg_c
        )
        batch_keys = act.where(F.col("author_id").isNotNull()).select(*IDENTITY_COLUMNS).distinct().checkpoint(eager=True)
        # Compared with earlier batches only, so that a replay finds the same changed accounts.
        stored_keys = read_stored(spark, keys_path, batch_keys.schema)
        earlier = stored_keys.where(F.col(BATCH) < batch_id).select(*IDENTITY_COLUMNS)
        new_keys = batch_keys.join(
            earlier, [batch_keys[c].eqNullSafe(earlier[c]) for c in IDENTITY_COLUMNS], "left_anti"
        ).checkpoint(eager=True)
        changed = new_keys.select("author_id").distinct()
        write_batch(new_keys, keys_path, batch_id)

        received = read_stored(spark, facts_path, facts.schema)
        # Weeks holding new commits, or commits of accounts that gained a login or type.
        weeks = facts.select("_week").unionByName(
            received.join(changed, "author_id", "left_semi").select("_week")
        ).distinct()
        listed = [r[0] for r in weeks.collect()]
        known = [w for w in listed if w is not None]
        in_weeks = F.col("_week").isin(known) if known else F.lit(False)
        if len(known) < len(listed):
            in_weeks = in_weeks | F.col("_week").isNull()
        affected = received.where(in_weeks).drop("_week", "_batch")
        keys = read_stored(spark, keys_path, new_keys.schema).where(F.col(BATCH) <= batch_id)
        dim = keys.select("author_id", "author_login", user_type_class("author_type").alias("user_type")).distinct()
        result = kpis.contributor_work(affected, dim).checkpoint(eager=True)
        write_partitions(result, out_path, ["date_week"])

    _run(stream, f"work_incremental_{tag}", _progress(root), handle)
    empty = kpis.contributor_work(
        marts.fact_commits(staging.stg_commits(_no_rows(spark))),
        spark.createDataFrame([], "author_id bigint, author_login string, user_type string"),
    )
    return read_stored(spark, out_path, empty.schema).select(*kpis.WORK_COLUMNS)


# ---------------------------------------------------------------------------
# Commit fact partitioned by month


def partitioned_fact_commits(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Write ``marts.fact_commits_by_month`` partitioned by commit month, replacing only months present."""
    wh = warehouse or Warehouse(spark)
    path = wh.path("marts", f"fact_commits_by_month_{source_tag(data_dir)}")
    from devpulse.sources.raw import read_raw

    facts = marts.fact_commits(staging.stg_commits(read_raw(spark, data_dir, "commits")))
    facts = facts.withColumn("commit_month", month_start("commit_author_date"))
    write_partitions(facts, path, ["commit_month"])
    stored = spark.read.parquet(path)
    present = facts.select("commit_month").distinct()
    return (
        stored.join(present, stored["commit_month"].eqNullSafe(present["commit_month"]), "left_semi")
        .groupBy("commit_month")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.col("commit_month").cast("date").alias("commit_month"), "rows")
    )


def partitioned_fact_pull_requests(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Write ``fact_pull_requests`` partitioned by month of creation, replacing only months that the input holds.

    Returns rows and distinct pull requests per written month, counted from the stored table.
    """
    from devpulse.sources.raw import read_raw

    path = (warehouse or Warehouse(spark)).path("marts", f"fact_pull_requests_by_month_{source_tag(data_dir)}")
    facts = marts.fact_pull_requests(staging.stg_pull_requests(read_raw(spark, data_dir, "pull_requests"))).withColumn("created_month", month_start("created_at"))
    written = Observation()
    write_partitions(facts.observe(written, F.collect_set("created_month").alias("months"), F.count_if(F.col("created_month").isNull()).alias("undated")), path, ["created_month"])
    month = F.col("created_month")
    dated = F.coalesce(month.isin(written.get["months"] or []), F.lit(False))
    stored = read_stored(spark, path, facts.schema).where(dated | month.isNull() if written.get["undated"] else dated)
    return stored.groupBy("created_month").agg(F.count("*").alias("rows"), F.count_distinct("pr_id").alias("pull_requests"))


# Reference SQL (DuckDB): each maintained table ends equal to a batch definition.
def _end_state_sql(body: str) -> str:
    from devpulse.operators.latest import latest_sql

    return latest_sql(body)


PULL_REQUESTS_STREAM_UPSERT_SQL = _end_state_sql("SELECT " + ", ".join(PR_LATEST_COLUMNS) + " FROM latest_pull_requests")

FACT_PULL_REQUESTS_UPSERT_SQL = _end_state_sql("""
SELECT pr_id, pr_number, pr_title, pr_state, is_draft, author_id, created_at, updated_at, closed_at, merged_at,
  merge_commit_sha, is_merged, comment_count, review_comment_count, commit_count, additions, deletions,
  additions + deletions AS total_changes, additions - deletions AS net_changes, changed_files, base_branch, _extracted_at
FROM latest_pull_requests""")

COMMITS_STREAM_APPEND_SQL = _end_state_sql("""
SELECT """ + ", ".join(COMMIT_APPEND_COLUMNS) + """ FROM (
  SELECT *, row_number() OVER (PARTITION BY commit_sha ORDER BY _extracted_at, contents) AS _rn
  FROM stg_commits_c WHERE commit_sha IS NOT NULL) WHERE _rn = 1""")

PARTITIONED_FACT_COMMITS_SQL = _end_state_sql("""
SELECT CAST(date_trunc('month', commit_author_date) AS DATE) AS commit_month, count(*) AS rows
FROM fact_commits GROUP BY 1""")

PARTITIONED_FACT_PULL_REQUESTS_SQL = _end_state_sql("""
SELECT CAST(date_trunc('month', created_at) AS DATE) AS created_month, count(*) AS rows, count(DISTINCT pr_id) AS pull_requests
FROM fact_pull_requests GROUP BY 1""")
