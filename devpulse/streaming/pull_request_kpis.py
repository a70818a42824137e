"""The three pull request KPI tables, kept current as raw files land, without a full rebuild.

Every batch stores its facts, the new names and types of accounts, and which account was active in which week, each
in a partition of its own, so that a replayed batch only overwrites itself. It then recomputes the weeks and months
that hold new facts or facts of accounts with a new name or type, and replaces just these.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.functions.columns import month_start, user_type_class, week_start
from devpulse.operators import kpis, marts, staging
from devpulse.session import checkpoint_root
from devpulse.sources.catalog import Warehouse
from devpulse.sources.raw import source_tag
from devpulse.streaming.jobs import IDENTITY_COLUMNS, _no_rows, _progress, _run, raw_streams
from devpulse.streaming.store import BATCH, read_stored, write_batch, write_partitions

#: KPI table -> its model and the column of its period.
TABLES = {
    "contributor_impact": (kpis.contributor_impact, "date_week"),
    "cycle_time_by_author": (kpis.cycle_time_by_author, "date_month"),
    "wip_tracking": (kpis.wip_tracking, "week_opened"),
}


def _among(column: str, days: set) -> Column:
    """True where a date column holds one of the days, which may include null."""
    known = [d for d in days if d is not None]
    found = F.coalesce(F.col(column).isin(known), F.lit(False)) if known else F.lit(False)
    return found | F.col(column).isNull() if None in days else found


def _weeks_of(month: dt.date | None) -> set:
    """The Mondays of all weeks that share a day with a month."""
    if month is None:
        return {None}
    first = month - dt.timedelta(month.weekday())
    weeks = {first + dt.timedelta(7 * k) for k in range(6)}
    return {w for w in weeks if w <= month or (w.year, w.month) == (month.year, month.month)}


def maintain_pull_request_kpis(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None,
                               files_per_batch: int | None = None) -> dict[str, DataFrame]:
    """Take in all raw files that have landed since the last call; returns the three maintained tables."""
    checkpoint_root(spark)
    tag = source_tag(data_dir)
    root = (warehouse or Warehouse(spark)).path("streams", f"pull_request_kpis_{tag}")

    def handle(batch: DataFrame, batch_id: int) -> None:
        part = {e: batch.where(F.col("_entity") == e).select("contents", "_extracted_at") for e in ("pull_requests", "issues", "commits")}
        prs = staging.stg_pull_requests(part["pull_requests"])
        week = week_start("created_at").alias("_week")
        facts = marts.fact_pull_requests(prs).select("*", week, F.lit(batch_id).alias(BATCH)).checkpoint()
        write_partitions(facts, f"{root}/facts", ["_week", BATCH])
        periods = facts.select("author_id", "_week", month_start("created_at").alias("_month")).distinct().checkpoint()
        write_batch(periods, f"{root}/periods", batch_id)

        activity = marts.activity_union(prs, staging.stg_issues(part["issues"]), staging.stg_commits(part["commits"]))
        names = activity.where("author_id is not null").select(*IDENTITY_COLUMNS).distinct()
        # Only earlier batches count as known, so that a replay finds the same new names.
        known = read_stored(spark, f"{root}/names", names.schema).where(F.col(BATCH) < batch_id).drop(BATCH)
        new = names.join(known, [names[c].eqNullSafe(known[c]) for c in IDENTITY_COLUMNS], "left_anti").checkpoint()
        write_batch(new, f"{root}/names", batch_id)

        active = read_stored(spark, f"{root}/periods", periods.schema).where(F.col(BATCH) <= batch_id)
        renamed = active.join(new.select("author_id").distinct(), "author_id", "left_semi")
        touched = periods.select("_week", "_month").union(renamed.select("_week", "_month")).distinct().collect()
        weeks, months = {r._week for r in touched}, {r._month for r in touched}
        every_name = read_stored(spark, f"{root}/names", names.schema).where(F.col(BATCH) <= batch_id)
        people = every_name.select("author_id", "author_login", user_type_class("author_type").alias("user_type")).checkpoint()
        received = read_stored(spark, f"{root}/facts", facts.schema).where(F.col(BATCH) <= batch_id)
        for name, (model, period) in TABLES.items():
            if period == "date_month":
                rows = received.where(_among("_week", set().union(*map(_weeks_of, months)))).withColumn("_month", month_start("created_at"))
                rows = rows.where(_among("_month", months)).drop("_month")
            else:
                rows = received.where(_among("_week", weeks))
            write_partitions(model(rows.drop("_week", BATCH), people).checkpoint(), f"{root}/{name}", [period])

    _run(raw_streams(spark, data_dir, files_per_batch), f"pull_request_kpis_{tag}", _progress(root), handle)
    no_facts = marts.fact_pull_requests(staging.stg_pull_requests(_no_rows(spark)))
    nobody = spark.createDataFrame([], "author_id bigint, author_login string, user_type string")
    empty = {name: model(no_facts, nobody) for name, (model, _) in TABLES.items()}
    return {name: read_stored(spark, f"{root}/{name}", df.schema).select(*df.columns) for name, df in empty.items()}


def summarise_kpis(tables: dict[str, DataFrame]) -> DataFrame:
    """All three tables in one: rows, pull requests, lines and hours per period, developer and staleness."""
    none = F.lit(None)
    parts = (
        ("contributor_impact", "date_week", "active_developer", none, "total_prs", F.sum("total_lines_touched"), none),
        ("cycle_time_by_author", "date_month", "author_login", none, "num_prs", none, F.max("avg_time_to_merge_hours")),
        ("wip_tracking", "week_opened", "author_login", F.col("staleness"), "num_prs", F.sum("total_lines_changed"), F.max("avg_hours_since_last_update")),
    )
    report = None
    for name, period, developer, staleness, prs, lines, hours in parts:
        groups = tables[name].groupBy(F.col(period).alias("period_start"), F.col(developer).alias("developer"), staleness.cast("string").alias("staleness"))
        sums = groups.agg(F.count("*").alias("kpi_rows"), F.sum(prs).alias("pull_requests"), lines.cast("long").alias("lines"), hours.cast("double").alias("hours"))
        part = sums.select(F.lit(name).alias("kpi"), "*")
        report = part if report is None else report.union(part)
    return report


def pull_request_kpis_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the pull request KPI tables up to date and summarise them."""
    return summarise_kpis(maintain_pull_request_kpis(spark, data_dir))
