"""Distinct accounts at any grain from one small summary per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.operators import marts, staging
from devpulse.sources.catalog import Warehouse
from devpulse.sources.raw import source_tag
from devpulse.streaming.jobs import _progress, _run, raw_streams
from devpulse.streaming.store import read_stored, write_batch

GRAINS = ("day", "week", "month", "quarter", "year")
#: 2^14 registers give a standard error of 0.8 percent, and a summary of at most 16 KB.
SKETCH_BITS = 14


def maintain_daily_accounts(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Add raw files that have landed since the last call to the daily summaries; returns one row per day.

    A batch stores what it adds in a partition of its own, so a replay changes nothing. The days are then merged
    and published as one table, without reading raw rows again.
    """
    wh = warehouse or Warehouse(spark)
    tag = source_tag(data_dir)
    root = wh.path("streams", f"daily_accounts_{tag}")

    def handle(batch: DataFrame, batch_id: int) -> None:
        part = {e: batch.where(F.col("_entity") == e).select("contents", "_extracted_at") for e in ("pull_requests", "issues", "commits")}
        activity = marts.activity_union(staging.stg_pull_requests(part["pull_requests"]), staging.stg_issues(part["issues"]), staging.stg_commits(part["commits"]))
        known = activity.where("author_id is not null and activity_at is not null")
        write_batch(known.groupBy(F.to_date("activity_at").alias("day")).agg(F.hll_sketch_agg("author_id", F.lit(SKETCH_BITS)).alias("accounts")), f"{root}/days", batch_id)

    _run(raw_streams(spark, data_dir, files_per_batch), f"daily_accounts_{tag}", _progress(root), handle)
    added = read_stored(spark, f"{root}/days", spark.createDataFrame([], "day date, accounts binary").schema)
    return wh.publish_table(added.groupBy("day").agg(F.hll_union_agg("accounts").alias("accounts")), "summaries", f"daily_accounts_{tag}")


def accounts_by_grain(days: DataFrame) -> DataFrame:
    """Approximate distinct accounts per period of every grain; an account active on several days counts once."""
    periods = F.array(*(F.struct(F.lit(g).alias("grain"), F.trunc("day", g).alias("period_start")) if g != "day" else F.struct(F.lit(g).alias("grain"), F.col("day").alias("period_start")) for g in GRAINS))
    rows = days.select("accounts", F.inline(periods))
    return rows.groupBy("grain", "period_start").agg(F.hll_sketch_estimate(F.hll_union_agg("accounts")).cast("double").alias("active_accounts_approx"))


def active_accounts_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the daily summaries up to date and answer every grain from them."""
    return accounts_by_grain(maintain_daily_accounts(spark, data_dir))
