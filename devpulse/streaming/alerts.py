"""Alerts for pull requests that idle: one for each spell without an update.

Landing times are the clock. What a landing shows holds until the pull request's next landing; the last one stays
open until the clock of the whole input passes its due time, so quiet pull requests are caught as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from devpulse.operators import staging
from devpulse.operators.latest import latest_sql
from devpulse.sources.catalog import Warehouse
from devpulse.sources.raw import source_tag
from devpulse.streaming.jobs import _progress, _run, raw_stream
from devpulse.streaming.store import BATCH, best_per_key, read_stored, write_batch

STATE = "pr_id bigint, _extracted_at timestamp_ntz, updated_at timestamp_ntz, _contents string, pr_number int, author_login string, waits boolean"
ALERTS = "pr_id bigint, idle_since timestamp_ntz, pr_number int, author_login string, raised_at timestamp_ntz"
ORDER = ["_extracted_at", "updated_at", "_contents"]


def _due(landings: DataFrame, until: F.Column, idle_hours: int) -> DataFrame:
    """Alerts of landings that show an open pull request and fall due before ``until`` says otherwise."""
    due = F.greatest(F.col("updated_at") + F.make_dt_interval(hours=F.lit(idle_hours)), F.col("_extracted_at"))
    alerts = landings.where("waits").withColumn("raised_at", due).where(until)
    return alerts.select("pr_id", F.col("updated_at").alias("idle_since"), "pr_number", "author_login", "raised_at")


def stale_pr_alerts(spark: SparkSession, data_dir: str, idle_hours: int = 720, warehouse: Warehouse | None = None,
                    files_per_batch: int | None = None) -> DataFrame:
    """Take in newly landed pull requests and return all alerts so far, one per pull request and idle spell.

    Every batch stores its alerts, the latest landing of its pull requests and its clock in partitions of its own.
    A replay after a stop overwrites them, so no alert is lost and none is raised twice. Batches must keep each
    pull request's landings in order.
    """
    root = (warehouse or Warehouse(spark)).path("streams", f"stale_pr_alerts_{source_tag(data_dir)}_{idle_hours}")
    state, alerts, clock = (spark.createDataFrame([], s).schema for s in (STATE, ALERTS, "at timestamp_ntz"))

    def latest(upto: int | None = None) -> DataFrame:
        stored = read_stored(spark, f"{root}/landings", state)
        return best_per_key(stored if upto is None else stored.where(F.col(BATCH) < upto), "pr_id", ORDER, state.names)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.agg(F.max("_extracted_at").alias("at")), f"{root}/clock", batch_id)
        waits = (F.col("pr_state") == "open") & (F.col("is_draft") == F.lit(False)) & F.col("updated_at").isNotNull()
        staged = staging.stg_pull_requests(batch, keep_contents=True).where("pr_id is not null").withColumnRenamed("contents", "_contents")
        new = staged.select("pr_id", *ORDER, "pr_number", "author_login", F.coalesce(waits, F.lit(False)).alias("waits"))
        earlier = latest(batch_id).join(new.select("pr_id").distinct(), "pr_id", "left_semi")
        both = earlier.select(*state.names).union(new.select(*state.names))
        rest = [c for c in state.names if c not in ("pr_id", *ORDER)]
        landings = both.groupBy("pr_id", "_extracted_at").agg(F.max(F.struct("updated_at", "_contents", *rest)).alias("r")).select("pr_id", "_extracted_at", "r.*")
        followed = landings.withColumn("_next", F.lead("_extracted_at").over(Window.partitionBy("pr_id").orderBy("_extracted_at")))
        write_batch(_due(followed, F.col("raised_at") < F.col("_next"), idle_hours), f"{root}/alerts", batch_id)
        write_batch(best_per_key(landings, "pr_id", ORDER, state.names), f"{root}/landings", batch_id)

    _run(raw_stream(spark, data_dir, "pull_requests", files_per_batch), f"stale_pr_alerts_{source_tag(data_dir)}", _progress(root), handle)
    now = read_stored(spark, f"{root}/clock", clock).agg(F.max("at")).first()[0]
    pending = _due(latest(), F.col("raised_at") <= F.lit(now).cast("timestamp_ntz"), idle_hours)
    raised = read_stored(spark, f"{root}/alerts", alerts).select(*alerts.names).union(pending)
    first = raised.groupBy("pr_id", "idle_since").agg(F.min(F.struct("raised_at", "pr_number", "author_login")).alias("a"))
    return first.select("pr_id", "idle_since", "a.pr_number", "a.author_login", "a.raised_at")


# Reference SQL (DuckDB), over the staging SQL.
STALE_PR_ALERTS_SQL = latest_sql("""
, landings AS (
  SELECT *, lead(_extracted_at) OVER (PARTITION BY pr_id ORDER BY _extracted_at) AS following, greatest(updated_at + INTERVAL 720 HOUR, _extracted_at) AS due
  FROM (
    SELECT *, row_number() OVER (PARTITION BY pr_id, _extracted_at ORDER BY updated_at DESC NULLS LAST, contents DESC) AS rn
    FROM stg_prs_c WHERE pr_id IS NOT NULL) WHERE rn = 1
)
SELECT pr_id, updated_at AS idle_since, arg_min(pr_number, due) AS pr_number, arg_min(author_login, due) AS author_login, min(due) AS raised_at
FROM landings
WHERE pr_state = 'open' AND is_draft = false AND updated_at IS NOT NULL AND (following IS NULL OR due < following)
  AND due <= (SELECT max(_extracted_at) FROM raw_data_pull_requests)
GROUP BY pr_id, updated_at""")
