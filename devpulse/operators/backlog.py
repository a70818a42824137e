"""Open work over time: the weekly backlog, and how soon pull requests are merged."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from devpulse.functions.columns import churn_total, col, hour_boundaries, size_class, week_start
from devpulse.operators.latest import latest_sql

_DAY = 86_400_000_000


def _micros(time: str | F.Column) -> F.Column:
    """Microseconds since 1970 without regard to the session's zone, wide enough to be summed over any number of rows."""
    time = col(time)
    seconds = F.datediff(time.cast("date"), F.lit("1970-01-01").cast("date")).cast("long") * 86_400 + F.hour(time) * 3600 + F.minute(time) * 60
    return (seconds * 1_000_000 + (F.extract(F.lit("SECOND"), time) % 1 * 1_000_000).cast("long")).cast("decimal(38,0)") + F.second(time) * 1_000_000


def open_backlog_weekly(prs: DataFrame, issues: DataFrame) -> DataFrame:
    """Open, opened and closed pull requests and issues per week, and the mean age of the open ones.

    Works on latest snapshots. Weeks without activity appear too. Every item counts once where it came and once
    where it went; what is open follows from running balances, so no item is repeated for each week it is open.
    """
    items = None
    for kind, df in (("pr", prs), ("issue", issues)):
        part = df.where("created_at is not null").select(F.lit(kind).alias("kind"), "created_at", "closed_at", "_extracted_at")
        items = part if items is None else items.union(part)
    items = items.withColumns({"came": week_start("created_at"), "went": week_start("closed_at"), "born": _micros("created_at")})
    none, one = F.lit(0), F.lit(1)
    moves = F.array(
        F.struct(F.col("came").alias("date_week"), one.alias("opened"), none.alias("closed"), one.alias("more"), F.col("born").alias("births")),
        F.struct(F.col("went").alias("date_week"), none.alias("opened"), one.alias("closed"), none.alias("more"), none.cast("decimal(38,0)").alias("births")),
        F.struct(F.when(F.col("went").isNotNull(), F.greatest("came", "went")).alias("date_week"), none.alias("opened"), none.alias("closed"), F.lit(-1).alias("more"), (-F.col("born")).alias("births")),
    )
    weekly = items.select("kind", F.inline(moves)).where("date_week is not null").groupBy("kind", "date_week").agg(*(F.sum(c).alias(c) for c in ("opened", "closed", "more", "births")))
    span = items.groupBy("kind").agg(F.min("came").alias("first"), week_start(F.max("_extracted_at")).alias("last"))
    weeks = span.where("first <= last").select("kind", F.explode(F.sequence("first", "last", F.expr("interval 7 days"))).alias("date_week"))
    upto = Window.partitionBy("kind").orderBy("date_week").rowsBetween(Window.unboundedPreceding, 0)
    filled = weeks.join(weekly, ["kind", "date_week"], "left").select("kind", "date_week", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("opened", "closed", "more", "births")))
    balance = filled.withColumns({"open_items": F.sum("more").over(upto), "births": F.sum("births").over(upto)})
    ages = F.col("open_items").cast("decimal(20,0)") * _micros(F.date_add("date_week", 7).cast("timestamp_ntz")).cast("decimal(18,0)") - F.col("births")
    return balance.select("kind", "date_week", "open_items", "opened", "closed", F.try_divide(ages.cast("double") / _DAY, F.col("open_items").cast("double")).alias("avg_age_days"))


def merge_time_curve(latest_prs: DataFrame) -> DataFrame:
    """Share of pull requests merged within any number of hours, per size class, from latest snapshots.

    Those still open count as unfinished from their last landing on, and those closed without a merge as ended;
    the shares are cumulative incidences. Rows per class follow the distinct hour counts, not the pull requests.
    """
    known = latest_prs.where((F.col("is_draft") == F.lit(False)) & F.col("created_at").isNotNull())
    end = F.coalesce("merged_at", "closed_at", "_extracted_at")
    ended = known.select(
        size_class(churn_total("additions", "deletions")).alias("size_class"),
        F.greatest(hour_boundaries("created_at", end), F.lit(0)).alias("hours"),
        F.col("merged_at").isNotNull().cast("long").alias("merged"),
        F.coalesce("merged_at", "closed_at").isNotNull().cast("long").alias("ended"),
    )
    per_hour = ended.groupBy("size_class", "hours").agg(F.count("*").alias("n"), F.sum("merged").alias("merged"), F.sum("ended").alias("ended"))
    by_hours = Window.partitionBy("size_class").orderBy("hours")
    left = per_hour.withColumn("at_risk", F.sum("n").over(by_hours.rowsBetween(0, Window.unboundedFollowing)))
    open_before = F.coalesce(F.product(1 - F.col("ended") / F.col("at_risk")).over(by_hours.rowsBetween(Window.unboundedPreceding, -1)), F.lit(1.0))
    step = left.withColumn("step", open_before * F.col("merged") / F.col("at_risk"))
    share = step.withColumn("merged_share", F.least(F.sum("step").over(by_hours.rowsBetween(Window.unboundedPreceding, 0)), F.lit(1.0)))
    return share.where("merged > 0").select("size_class", "hours", "at_risk", "merged", "merged_share")


# Reference SQL (DuckDB): every week is compared with every item, and every hour count with every other.
OPEN_BACKLOG_WEEKLY_SQL = latest_sql("""
, items AS (
  SELECT 'pr' AS kind, created_at, closed_at, _extracted_at FROM latest_pull_requests WHERE created_at IS NOT NULL
  UNION ALL SELECT 'issue', created_at, closed_at, _extracted_at FROM latest_issues WHERE created_at IS NOT NULL
),
weeks AS (
  SELECT kind, unnest(generate_series(date_trunc('week', min(created_at)), date_trunc('week', max(_extracted_at)), INTERVAL 7 DAY)) AS w
  FROM items GROUP BY kind
)
SELECT kind, CAST(w AS DATE) AS date_week,
  count(*) FILTER (created_at < w + INTERVAL 7 DAY AND (closed_at IS NULL OR closed_at >= w + INTERVAL 7 DAY)) AS open_items,
  count(*) FILTER (created_at >= w AND created_at < w + INTERVAL 7 DAY) AS opened,
  count(*) FILTER (closed_at >= w AND closed_at < w + INTERVAL 7 DAY) AS closed,
  avg(epoch(w + INTERVAL 7 DAY - created_at) / 86400)
    FILTER (created_at < w + INTERVAL 7 DAY AND (closed_at IS NULL OR closed_at >= w + INTERVAL 7 DAY)) AS avg_age_days
FROM weeks JOIN items USING (kind) GROUP BY kind, w""")

MERGE_TIME_CURVE_SQL = latest_sql("""
, ended AS (
  SELECT CASE WHEN additions + deletions < 50 THEN 'small' WHEN additions + deletions <= 200 THEN 'medium' WHEN additions + deletions > 200 THEN 'large' END AS size_class,
    greatest(date_diff('hour', created_at, coalesce(merged_at, closed_at, _extracted_at)), 0) AS hours,
    merged_at IS NOT NULL AS merged, coalesce(merged_at, closed_at) IS NOT NULL AS over
  FROM latest_pull_requests WHERE is_draft = false AND created_at IS NOT NULL
),
steps AS (
  SELECT a.size_class, a.hours, count(*) AS at_risk, count(*) FILTER (b.hours = a.hours AND b.merged) AS merged, count(*) FILTER (b.hours = a.hours AND b.over) AS over
  FROM (SELECT DISTINCT size_class, hours FROM ended) a JOIN ended b ON a.size_class IS NOT DISTINCT FROM b.size_class AND b.hours >= a.hours
  GROUP BY a.size_class, a.hours
),
survived AS (
  SELECT *, coalesce((SELECT product(1 - s.over / s.at_risk) FROM steps s WHERE s.size_class IS NOT DISTINCT FROM t.size_class AND s.hours < t.hours), 1) AS still
  FROM steps t
)
SELECT size_class, hours, at_risk, merged,
  (SELECT sum(s.still * s.merged / s.at_risk) FROM survived s WHERE s.size_class IS NOT DISTINCT FROM t.size_class AND s.hours <= t.hours) AS merged_share
FROM survived t WHERE merged > 0""")
