"""Full rebuild of the modelled layers from the raw tables.

Order: three staging views, then the three marts, then the four KPI tables, which read the stored marts. The
seven tables form one release: they become current together, once all are written. Of staging, only the columns
that the marts use are persisted for the duration of the build, so that each raw table is parsed once; persisted
blocks are recomputable from lineage if an executor is lost.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.operators import kpis, marts
from devpulse.sources.catalog import Release, Warehouse, publish_view
from devpulse.sources.raw import landed_before

BUILD_REPORT_SCHEMA = "layer string, name string, kind string, row_count bigint"

#: Staged columns that the marts read.
USED = {
    "stg_pull_requests": [*(c for c in marts.FACT_PULL_REQUEST_COLUMNS if c not in ("total_changes", "net_changes")), "author_login", "author_type"],
    "stg_commits": ["commit_sha", "commit_author_date", "committer_date", "github_author_id", "github_author_login", "github_author_type",
                    "github_committer_id", "additions", "deletions", "total_changes"],
    "stg_issues": ["author_id", "author_login", "author_type", "created_at"],
}


def build_release(models, release: Release) -> tuple[dict[str, int], dict[str, DataFrame]]:
    """Write the marts and KPI tables of one release; returns rows per staging model, and the stored tables."""
    staged = {name: getattr(models, name)().select(*columns) for name, columns in USED.items()}
    stored = {}
    try:
        for df in staged.values():
            df.persist(StorageLevel.MEMORY_AND_DISK)
        prs, commits, issues = staged.values()
        for name, df in {
            "dim_contributors": marts.dim_contributors(marts.activity_union(prs, issues, commits)),
            "fact_pull_requests": marts.fact_pull_requests(prs),
            "fact_commits": marts.fact_commits(commits),
        }.items():
            stored[name] = release.write(df, "marts", name)
        rows = {name: df.count() for name, df in staged.items()}
    finally:
        for df in staged.values():
            df.unpersist()
    dim, fact_prs, fact_commits = stored.values()
    for name, df in {
        "contributor_impact": kpis.contributor_impact(fact_prs, dim),
        "contributor_work": kpis.contributor_work(fact_commits, dim),
        "cycle_time_by_author": kpis.cycle_time_by_author(fact_prs, dim),
        "wip_tracking": kpis.wip_tracking(fact_prs, dim),
    }.items():
        stored[name] = release.write(df, "kpis", name)
    return rows, stored


def transform_build(spark: SparkSession, models, warehouse: Warehouse | None = None) -> DataFrame:
    """Publish staging, marts and KPIs; return one row per published object."""
    release = Release(warehouse or Warehouse(spark))
    rows, stored = build_release(models, release)
    for name in rows:
        publish_view(getattr(models, name)(), name)
    release.publish()
    report = [("staging", name, "view", n) for name, n in rows.items()]
    report += [(layer, name, "table", stored[name].count()) for layer, name in release.tables]
    return spark.createDataFrame(report, BUILD_REPORT_SCHEMA)


def compare_tables(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row: ``old_rows``, ``new_rows``, and rows ``added`` and ``removed``, where repeated rows count one by one."""
    sides = old.withColumn("_old", F.lit(1)).withColumn("_new", F.lit(0)).union(new.withColumn("_old", F.lit(0)).withColumn("_new", F.lit(1)))
    counted = sides.groupBy(*old.columns).agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new"))
    total = {"old_rows": F.col("_old"), "new_rows": F.col("_new"), "added_rows": F.greatest(F.col("_new") - F.col("_old"), F.lit(0)),
             "removed_rows": F.greatest(F.col("_old") - F.col("_new"), F.lit(0))}
    return counted.agg(*(F.coalesce(F.sum(x), F.lit(0)).cast("long").alias(name) for name, x in total.items()))


def transform_versions(spark: SparkSession, models, warehouse: Warehouse | None = None) -> DataFrame:
    """Publish a release as of the day before the latest load, then one of all raw rows, and compare them.

    Returns one row per table. The first release stays readable after the second is published.
    """
    wh = warehouse or Warehouse(spark)
    landed = [models.raw(entity).agg(F.max("_extracted_at").cast("date").alias("day")) for entity in ("pull_requests", "commits", "issues")]
    latest = landed[0].union(landed[1]).union(landed[2]).agg(F.max("day")).first()[0]
    builds = []
    for part in (models.where(landed_before(latest)), models):
        release = Release(wh)
        builds.append(build_release(part, release)[1])
        release.publish()
    old, new = builds
    report = None
    for name in new:
        row = compare_tables(old[name], new[name]).select(F.lit(name).alias("name"), "*")
        report = row if report is None else report.union(row)
    return report


def transform_build_sql() -> str:
    """Reference SQL (DuckDB) for the build report: the row count of every published object."""
    from devpulse.operators import kpis, marts, staging

    objects = [
        ("staging", "stg_pull_requests", "view", staging.STG_PULL_REQUESTS_SQL),
        ("staging", "stg_commits", "view", staging.STG_COMMITS_SQL),
        ("staging", "stg_issues", "view", staging.STG_ISSUES_SQL),
        ("marts", "dim_contributors", "table", marts.DIM_CONTRIBUTORS_SQL),
        ("marts", "fact_pull_requests", "table", marts.FACT_PULL_REQUESTS_SQL),
        ("marts", "fact_commits", "table", marts.FACT_COMMITS_SQL),
        ("kpis", "contributor_impact", "table", kpis.CONTRIBUTOR_IMPACT_SQL),
        ("kpis", "contributor_work", "table", kpis.CONTRIBUTOR_WORK_SQL),
        ("kpis", "cycle_time_by_author", "table", kpis.CYCLE_TIME_BY_AUTHOR_SQL),
        ("kpis", "wip_tracking", "table", kpis.WIP_TRACKING_SQL),
    ]
    return "\nUNION ALL\n".join(
        f"SELECT '{layer}' AS layer, '{name}' AS name, '{kind}' AS kind, (SELECT count(*) FROM ({sql})) AS row_count"
        for layer, name, kind, sql in objects
    )


TRANSFORM_BUILD_SQL = transform_build_sql()


def transform_versions_sql() -> str:
    """Reference SQL (DuckDB) for the comparison of two releases."""
    from devpulse.operators import kpis, marts

    tables = {
        "dim_contributors": marts.DIM_CONTRIBUTORS_SQL, "fact_pull_requests": marts.FACT_PULL_REQUESTS_SQL, "fact_commits": marts.FACT_COMMITS_SQL,
        "contributor_impact": kpis.CONTRIBUTOR_IMPACT_SQL, "contributor_work": kpis.CONTRIBUTOR_WORK_SQL,
        "cycle_time_by_author": kpis.CYCLE_TIME_BY_AUTHOR_SQL, "wip_tracking": kpis.WIP_TRACKING_SQL,
    }
    raw = ("raw_data_pull_requests", "raw_data_commits", "raw_data_issues")
    latest = "SELECT max(CAST(_extracted_at AS DATE)) FROM (" + " UNION ALL ".join(f"SELECT _extracted_at FROM {t}" for t in raw) + ")"
    parts = []
    for name, sql in tables.items():
        before = sql
        for t in raw:
            before = before.replace(f"FROM {t}", f"FROM (SELECT * FROM {t} WHERE _extracted_at < ({latest}))")
        parts.append(f"""SELECT '{name}' AS name, (SELECT count(*) FROM ({before})) AS old_rows, (SELECT count(*) FROM ({sql})) AS new_rows,
  (SELECT count(*) FROM (SELECT * FROM ({sql}) EXCEPT ALL SELECT * FROM ({before}))) AS added_rows,
  (SELECT count(*) FROM (SELECT * FROM ({before}) EXCEPT ALL SELECT * FROM ({sql}))) AS removed_rows""")
    return "\nUNION ALL\n".join(parts)


TRANSFORM_VERSIONS_SQL = transform_versions_sql()
