"""One job per published model or report, each a function of (spark, data_dir).

``data_dir`` holds the landing and archive tables as ``<name>.parquet``.
Jobs whose model is a stored table publish a new version of it in the session
warehouse, registered as ``<layer>.<name>``, and return it; staging jobs
publish temporary views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse.operators import kpis, marts, staging
from devpulse.sources.catalog import Warehouse, publish_view
from devpulse.sources.raw import read_raw


class Models:
    """Lazily built staging and mart frames over one data folder, or over some of its raw rows."""

    def __init__(self, spark: SparkSession, data_dir: str, only: F.Column | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.only = only

    def where(self, condition: F.Column) -> "Models":
        """The same models over the raw rows that meet a condition."""
        return Models(self.spark, self.data_dir, condition)

    def raw(self, entity: str) -> DataFrame:
        rows = read_raw(self.spark, self.data_dir, entity)
        return rows if self.only is None else rows.where(self.only)

    def stg_pull_requests(self, keep_contents: bool = False) -> DataFrame:
        return staging.stg_pull_requests(self.raw("pull_requests"), keep_contents)

    def stg_commits(self, keep_contents: bool = False) -> DataFrame:
        return staging.stg_commits(self.raw("commits"), keep_contents)

    def stg_issues(self, keep_contents: bool = False) -> DataFrame:
        return staging.stg_issues(self.raw("issues"), keep_contents)

    def activity(self) -> DataFrame:
        return marts.activity_union(self.stg_pull_requests(), self.stg_issues(), self.stg_commits())

    def dim_contributors(self) -> DataFrame:
        return marts.dim_contributors(self.activity())

    def fact_pull_requests(self) -> DataFrame:
        return marts.fact_pull_requests(self.stg_pull_requests())

    def fact_commits(self) -> DataFrame:
        return marts.fact_commits(self.stg_commits())


def stg_pull_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed pull request landings, published as view ``stg_pull_requests``."""
    return publish_view(Models(spark, data_dir).stg_pull_requests(), "stg_pull_requests")


def stg_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed commit landings, published as view ``stg_commits``."""
    return publish_view(Models(spark, data_dir).stg_commits(), "stg_commits")


def stg_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed issue landings, published as view ``stg_issues``."""
    return publish_view(Models(spark, data_dir).stg_issues(), "stg_issues")


def activity_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """The activity log of PRs, issues and commits."""
    return Models(spark, data_dir).activity()


def dim_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild ``marts.dim_contributors`` and return it."""
    return Warehouse(spark).publish_table(Models(spark, data_dir).dim_contributors(), "marts", "dim_contributors")


def fact_pull_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild ``marts.fact_pull_requests`` and return it."""
    return Warehouse(spark).publish_table(Models(spark, data_dir).fact_pull_requests(), "marts", "fact_pull_requests")


def fact_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild ``marts.fact_commits`` and return it."""
    return Warehouse(spark).publish_table(Models(spark, data_dir).fact_commits(), "marts", "fact_commits")


def _kpi(spark: SparkSession, data_dir: str, name: str, build) -> DataFrame:
    m = Models(spark, data_dir)
    return Warehouse(spark).publish_table(build(m), "kpis", name)


def contributor_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild ``kpis.contributor_impact`` (weekly PR volume per developer and size)."""
    return _kpi(spark, data_dir, "contributor_impact",
                lambda m: kpis.contributor_impact(m.fact_pull_requests(), m.dim_contributors()))


def contributor_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild ``kpis.contributor_work`` (weekly commit volume per developer)."""
    return _kpi(spark, data_dir, "contributor_work",
                lambda m: kpis.contributor_work(m.fact_commits(), m.dim_contributors()))


def cycle_time_by_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild ``kpis.cycle_time_by_author`` (monthly time to merge per author)."""
    return _kpi(spark, data_dir, "cycle_time_by_author",
                lambda m: kpis.cycle_time_by_author(m.fact_pull_requests(), m.dim_contributors()))


def wip_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild ``kpis.wip_tracking`` (open PRs by week, author and staleness)."""
    return _kpi(spark, data_dir, "wip_tracking",
                lambda m: kpis.wip_tracking(m.fact_pull_requests(), m.dim_contributors()))


# ---------------------------------------------------------------------------
# Latest snapshots and per-record lifecycle


def _latest(m: Models, prs=None, commits=None, issues=None):
    """Latest snapshots of PRs, commits and issues, each limited to the named columns."""
    from devpulse.operators import latest

    return (
        latest.latest_pull_requests(m.stg_pull_requests(keep_contents=True), prs),
        latest.latest_commits(m.stg_commits(keep_contents=True), commits),
        latest.latest_issues(m.stg_issues(keep_contents=True), issues),
    )


LIFECYCLE_INPUT = ["pr_number", "author_login", "pr_state", "created_at", "merged_at", "updated_at",
                   "additions", "deletions", "is_draft", "is_merged"]


def _dim_latest(m: Models) -> DataFrame:
    from devpulse.operators import latest

    act = marts.activity_union(m.stg_pull_requests(), m.stg_issues(), m.stg_commits(), extra=["_extracted_at"])
    return latest.dim_contributors_latest(act)


def _lifecycle_with_state(m: Models) -> DataFrame:
    from devpulse.operators import latest

    prs = _latest(m, prs=LIFECYCLE_INPUT)[0]
    life = latest.pr_lifecycle_hours(prs)
    return life.join(prs.select("pr_id", "is_draft", "is_merged", "additions", "deletions"), "pr_id")


def default_as_of(m: Models):
    """The time of the last pull request landing, as a scalar column."""
    return m.raw("pull_requests").select(F.max("_extracted_at")).scalar()


def latest_pull_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest landed snapshot of each pull request."""
    return _latest(Models(spark, data_dir))[0]


def latest_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """One staged row per commit sha, from its latest landing."""
    return _latest(Models(spark, data_dir))[1]


def latest_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest landed snapshot of each issue."""
    return _latest(Models(spark, data_dir))[2]


def dim_contributors_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contributor dimension with one row per account id."""
    return _dim_latest(Models(spark, data_dir))


def pr_lifecycle_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pull request: hours to merge and update, size and staleness class."""
    from devpulse.operators import latest

    return latest.pr_lifecycle_hours(_latest(Models(spark, data_dir), prs=LIFECYCLE_INPUT)[0])


# ---------------------------------------------------------------------------
# KPI variants


def contributor_impact_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """contributor_impact at one row per week and developer."""
    m = Models(spark, data_dir)
    return kpis.contributor_impact_weekly(m.fact_pull_requests(), m.dim_contributors())


def wip_tracking_as_of(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """wip_tracking with staleness from last update to ``as_of`` (default: last PR landing)."""
    m = Models(spark, data_dir)
    return kpis.wip_tracking(m.fact_pull_requests(), m.dim_contributors(), as_of=as_of if as_of is not None else default_as_of(m))


def contributor_work_by_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    """contributor_work keyed also by repository (owner/name of the commit URL)."""
    from devpulse.operators.activity import repo_of_url

    m = Models(spark, data_dir)
    stg = m.stg_commits().withColumn("repo", repo_of_url("html_url"))
    return kpis.contributor_work(marts.fact_commits(stg, keep=["repo"]), m.dim_contributors(), extra_keys=["repo"])


# ---------------------------------------------------------------------------
# Reports


def weekly_active_developers(spark: SparkSession, data_dir: str) -> DataFrame:
    from devpulse.operators import activity

    return activity.weekly_active_developers(Models(spark, data_dir).activity())


def weekly_active_developers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    from devpulse.operators import activity

    return activity.weekly_active_developers_approx(Models(spark, data_dir).activity())


def monthly_commit_emails_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    from devpulse.operators import activity

    return activity.monthly_commit_emails_approx(Models(spark, data_dir).stg_commits())


def weekly_team_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    from devpulse.operators import activity

    m = Models(spark, data_dir)
    prs, commits, issues = _latest(m, prs=["created_at", "merged_at"], commits=["commit_author_date"],
                                   issues=["created_at", "closed_at"])
    return activity.weekly_team_summary(prs, issues, commits, m.activity())


def developer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    from devpulse.operators import activity

    m = Models(spark, data_dir)
    prs, commits, issues = _latest(m, prs=["author_id", "is_merged", "created_at", "merged_at"],
                                   commits=["github_author_id", "additions", "deletions"], issues=["author_id"])
    return activity.developer_scorecard(_dim_latest(m), prs, commits, issues)


def first_time_contributors_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    from devpulse.operators import activity

    return activity.first_time_contributors_monthly(_dim_latest(Models(spark, data_dir)))


def contributor_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    from devpulse.operators import activity

    m = Models(spark, data_dir)
    return activity.contributor_retention_cohorts(_dim_latest(m), m.activity())


def stale_open_prs(spark: SparkSession, data_dir: str, as_of=None, min_hours: int = 720) -> DataFrame:
    """Open PRs idle for ``min_hours`` at ``as_of`` (default: last PR landing)."""
    from devpulse.operators import activity

    m = Models(spark, data_dir)
    prs = _latest(m, prs=["pr_number", "author_login", "created_at", "updated_at", "pr_state", "is_draft",
                          "additions", "deletions"])[0]
    return activity.stale_open_prs(prs, as_of if as_of is not None else default_as_of(m), min_hours)


def unlinked_commit_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    from devpulse.operators import activity

    cols = ["commit_author_email", "github_author_id", "commit_author_name", "commit_author_date"]
    return activity.unlinked_commit_authors(_latest(Models(spark, data_dir), commits=cols)[1])


def merge_rate_by_size_class(spark: SparkSession, data_dir: str) -> DataFrame:
    from devpulse.operators import activity

    return activity.merge_rate_by_size_class(_lifecycle_with_state(Models(spark, data_dir)))


def issue_close_time_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    from devpulse.operators import activity

    cols = ["issue_state", "closed_at", "state_reason", "created_at"]
    return activity.issue_close_time_monthly(_latest(Models(spark, data_dir), issues=cols)[2])


def issue_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    from devpulse.operators import activity

    return activity.issue_label_counts(_latest(Models(spark, data_dir), issues=["issue_state", "labels"])[2])


def assignee_open_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    from devpulse.operators import activity

    cols = ["issue_state", "assignee_login", "created_at", "is_locked"]
    return activity.assignee_open_issues(_latest(Models(spark, data_dir), issues=cols)[2])


def commit_type_share_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    from devpulse.operators import activity

    return activity.commit_type_share_monthly(Models(spark, data_dir).fact_commits())


def non_user_share_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    from devpulse.operators import activity

    return activity.non_user_share_weekly(Models(spark, data_dir).activity())


def merged_pr_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    from devpulse.operators import activity

    prs, commits, _ = _latest(
        Models(spark, data_dir),
        prs=["pr_number", "merge_commit_sha", "merged_at", "is_merged"],
        commits=["github_committer_login", "github_author_id", "github_committer_id", "total_changes", "committer_date"],
    )
    return activity.merged_pr_commits(prs, commits)


def top_contributors_monthly(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    from devpulse.operators import activity

    m = Models(spark, data_dir)
    commits = _latest(m, commits=["github_author_id", "commit_author_date", "total_changes"])[1]
    return activity.top_contributors_monthly(commits, _dim_latest(m), k)


def pr_size_staleness_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    from devpulse.operators import activity

    return activity.pr_size_staleness_correlation(_lifecycle_with_state(Models(spark, data_dir)))


def commit_activity_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    from devpulse.operators import activity

    cols = ["commit_author_date", "github_author_id", "github_author_type"]
    return activity.commit_activity_heatmap(_latest(Models(spark, data_dir), commits=cols)[1])


def time_to_merge_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    from devpulse.operators import activity, latest

    prs = _latest(Models(spark, data_dir), prs=LIFECYCLE_INPUT)[0]
    return activity.time_to_merge_percentiles(latest.pr_lifecycle_hours(prs))


def time_to_merge_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    from devpulse.operators import activity, latest

    prs = _latest(Models(spark, data_dir), prs=LIFECYCLE_INPUT)[0]
    return activity.time_to_merge_quantiles_approx(latest.pr_lifecycle_hours(prs))


def base_branch_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    from devpulse.operators import activity

    cols = ["created_at", "base_branch", "is_merged", "additions", "deletions"]
    return activity.base_branch_monthly(_latest(Models(spark, data_dir), prs=cols)[0])


def open_backlog_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pull requests and issues open at the end of each week, and how many came and went."""
    from devpulse.operators import backlog

    cols = ["created_at", "closed_at", "_extracted_at"]
    prs, _, issues = _latest(Models(spark, data_dir), prs=cols, issues=cols)
    return backlog.open_backlog_weekly(prs, issues)


def merge_time_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of pull requests merged within any number of hours, by size class."""
    from devpulse.operators import backlog

    cols = ["is_draft", "created_at", "merged_at", "closed_at", "_extracted_at", "additions", "deletions"]
    return backlog.merge_time_curve(_latest(Models(spark, data_dir), prs=cols)[0])


def file_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: commits, authors, changed lines, and the account that changed it most often."""
    from devpulse.operators import files

    return files.file_ownership(_latest(Models(spark, data_dir), commits=["github_author_id", "commit_author_date", "contents"])[1])


def _peer_reviews(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    from devpulse.operators import reviews
    from devpulse.sources.raw import read_reviews

    prs = _latest(Models(spark, data_dir), prs=["author_id", "is_draft", "is_merged", "created_at", "merged_at"])[0]
    return prs, reviews.peer_reviews(staging.stg_reviews(read_reviews(spark, data_dir), keep_contents=True), prs)


def review_turnaround_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours from pull request creation to the first review, per week and reviewer."""
    from devpulse.operators import reviews

    return reviews.review_turnaround_weekly(_peer_reviews(spark, data_dir)[1])


def cycle_time_stages_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the time from opening to merging goes, per month."""
    from devpulse.operators import reviews

    return reviews.cycle_time_stages_monthly(*_peer_reviews(spark, data_dir))


def pull_request_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed version of each pull request with the time span it was current."""
    from devpulse.operators import history

    return history.pull_request_history(Models(spark, data_dir).stg_pull_requests(keep_contents=True))


def contributor_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every login an account has had, when, and the work done under it."""
    from devpulse.operators import history

    m = Models(spark, data_dir)
    act = marts.activity_union(m.stg_pull_requests(), m.stg_issues(), m.stg_commits(), extra=["_extracted_at"])
    prs, commits, issues = _latest(m, prs=["author_id", "created_at"], commits=["github_author_id", "committer_date"], issues=["author_id", "created_at"])
    return history.contributor_history(act, prs, issues, commits)


# ---------------------------------------------------------------------------
# Load monitoring


def _raws(m: Models) -> dict[str, DataFrame]:
    return {e: m.raw(e) for e in ("pull_requests", "commits", "issues")}


def raw_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and NULL payloads per raw landing table."""
    from devpulse.operators import monitoring

    return monitoring.raw_row_counts(_raws(Models(spark, data_dir)))


def raw_json_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw rows that cannot be staged into ``quality.raw_quarantine``.

    Passing rows are published as views ``valid_raw_data_<entity>`` for staging.
    """
    from devpulse.operators import monitoring
    from devpulse.sources.raw import RAW_TABLES

    m = Models(spark, data_dir)
    failing = None
    for e, df in _raws(m).items():
        passing, f = monitoring.split_valid(df, e)
        publish_view(passing, f"valid_{RAW_TABLES[e]}")
        failing = f if failing is None else failing.unionByName(f)
    return Warehouse(spark).publish_table(failing, "quality", "raw_quarantine")


def landing_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    from devpulse.operators import monitoring

    return monitoring.landing_batches(_raws(Models(spark, data_dir)))


def duplicate_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    from devpulse.operators import monitoring

    return monitoring.duplicate_landings(_raws(Models(spark, data_dir)))


def login_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    from devpulse.operators import monitoring

    return monitoring.login_renames(Models(spark, data_dir).activity())


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    from devpulse.operators import monitoring

    return monitoring.late_arrivals(_raws(Models(spark, data_dir)))


# ---------------------------------------------------------------------------
# Data checks


def _check_models(m: Models) -> dict[str, DataFrame]:
    """Staging frames checkpointed once (JSON parsed once), with marts derived from them.

    They hold only columns that checks or marts read. Of commit messages one character is enough to tell nulls.
    """
    from devpulse.operators import quality
    from devpulse.plans.build import USED
    from devpulse.session import checkpoint_root

    checkpoint_root(m.spark)
    prs, commits, issues = (
        getattr(m, name)().withColumns({"commit_message": F.left("commit_message", F.lit(1))} if name == "stg_commits" else {})
        .select(*dict.fromkeys([*used, *quality.declared_columns(name)])).checkpoint()
        for name, used in USED.items()
    )
    return {
        "stg_pull_requests": prs,
        "stg_commits": commits,
        "stg_issues": issues,
        "dim_contributors": marts.dim_contributors(marts.activity_union(prs, issues, commits)),
        "fact_pull_requests": marts.fact_pull_requests(prs),
        "fact_commits": marts.fact_commits(commits),
    }


def check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 32 declared checks with failure counts and pass flags."""
    from devpulse.operators import quality

    return quality.check_suite(spark, _check_models(Models(spark, data_dir)))


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    from devpulse.operators import quality

    return quality.check_unique_keys(_check_models(Models(spark, data_dir)))


def check_not_null_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    from devpulse.operators import quality

    return quality.check_not_null_columns(_check_models(Models(spark, data_dir)))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    from devpulse.operators import quality

    return quality.check_accepted_values(_check_models(Models(spark, data_dir)))


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    from devpulse.operators import quality

    return quality.check_relationships(_check_models(Models(spark, data_dir)))


def range_checks(spark: SparkSession, data_dir: str, max_lines: int = 500000) -> DataFrame:
    from devpulse.operators import quality

    m = Models(spark, data_dir)
    return quality.range_checks(m.fact_pull_requests(), m.fact_commits(), max_lines)


def fact_pr_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad hoc smoke query over the published pull request fact table."""
    from devpulse.sources.catalog import table_query

    fact_pull_requests(spark, data_dir)
    return table_query(spark, FACT_PR_COUNT_SQL)


# The ad hoc count, as written against the published table (and, over the raw table, in DuckDB).
FACT_PR_COUNT_SQL = "SELECT count(*) AS row_count FROM marts.fact_pull_requests"
FACT_PR_COUNT_RAW_SQL = "SELECT count(*) AS row_count FROM raw_data_pull_requests WHERE contents IS NOT NULL"


# ---------------------------------------------------------------------------
# Extraction over the response archive


def _pages_details(spark: SparkSession, data_dir: str):
    from devpulse.sources.raw import read_api_details, read_api_pages

    return read_api_pages(spark, data_dir), read_api_details(spark, data_dir)


def page_accept(spark: SparkSession, data_dir: str, max_pages: int = 10) -> DataFrame:
    from devpulse.sources import archive

    return archive.page_accept(_pages_details(spark, data_dir)[0], max_pages)


def page_explode(spark: SparkSession, data_dir: str, max_pages: int = 10) -> DataFrame:
    from devpulse.sources import archive

    return archive.page_explode(archive.page_accept(_pages_details(spark, data_dir)[0], max_pages))


def detail_lookup(spark: SparkSession, data_dir: str, max_pages: int = 10) -> DataFrame:
    from devpulse.sources import archive

    pages, details = _pages_details(spark, data_dir)
    return archive.detail_lookup(archive.page_explode(archive.page_accept(pages, max_pages)), details)


def detail_skipped_keys(spark: SparkSession, data_dir: str, max_pages: int = 10) -> DataFrame:
    from devpulse.sources import archive

    pages, details = _pages_details(spark, data_dir)
    return archive.detail_skipped_keys(archive.page_explode(archive.page_accept(pages, max_pages)), details)


def issue_pr_exclude(spark: SparkSession, data_dir: str, max_pages: int = 10) -> DataFrame:
    from devpulse.sources import archive

    pages = _pages_details(spark, data_dir)[0]
    return archive.issue_pr_exclude(archive.page_explode(archive.page_accept(pages, max_pages)))


def ingest_summary(spark: SparkSession, data_dir: str, max_pages: int = 10) -> DataFrame:
    from devpulse.sources import archive

    pages, details = _pages_details(spark, data_dir)
    return archive.ingest_summary(pages, details, max_pages)


def crawl_page_report(spark: SparkSession, data_dir: str, max_pages: int = 10) -> DataFrame:
    from devpulse.sources import archive

    return archive.crawl_page_report(_pages_details(spark, data_dir)[0], max_pages)


def ingest_pull_requests(spark: SparkSession, data_dir: str, max_pages: int = 10, load_time=None) -> DataFrame:
    """Append listed pull requests' detail documents to ``raw.raw_data_pull_requests``."""
    from devpulse.plans.extraction import ingest_entity

    return ingest_entity(spark, data_dir, "pull_requests", max_pages, load_time)


def ingest_commits(spark: SparkSession, data_dir: str, max_pages: int = 10, load_time=None) -> DataFrame:
    """Append listed commits' detail documents to ``raw.raw_data_commits``."""
    from devpulse.plans.extraction import ingest_entity

    return ingest_entity(spark, data_dir, "commits", max_pages, load_time)


def ingest_issues(spark: SparkSession, data_dir: str, max_pages: int = 10, load_time=None) -> DataFrame:
    """Append listed issues (pull requests dropped) to ``raw.raw_data_issues``."""
    from devpulse.plans.extraction import ingest_entity

    return ingest_entity(spark, data_dir, "issues", max_pages, load_time)


def extraction_run(spark: SparkSession, data_dir: str, max_pages: int = 10, load_time=None) -> DataFrame:
    """Land every crawl of the archive and report extracted and skipped records."""
    from devpulse.plans import extraction

    return extraction.extraction_run(spark, data_dir, max_pages, load_time)


def extraction_incremental(spark: SparkSession, data_dir: str, load_time=None) -> DataFrame:
    """Land what the archive holds beyond the raw tables and report every landed document."""
    from devpulse.plans import extraction

    return extraction.extraction_incremental(spark, data_dir, load_time)


def transform_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish staging views, marts and KPI tables from the raw tables."""
    from devpulse.plans import build

    return build.transform_build(spark, Models(spark, data_dir))


def transform_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the tables before and after the latest load as two releases and report what changed."""
    from devpulse.plans import build

    return build.transform_versions(spark, Models(spark, data_dir))


# ---------------------------------------------------------------------------
# History graphs


def identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve git emails and accounts into people (connected components)."""
    from devpulse.operators import graphs

    return graphs.identity_resolution(_latest(Models(spark, data_dir), commits=["commit_author_email", "github_author_id"])[1])


def commit_ancestry_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth of every captured commit in the parent graph."""
    from devpulse.operators import graphs

    return graphs.commit_ancestry_depth(_latest(Models(spark, data_dir), commits=["parents"])[1])


def commit_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which merged pull request first brought each commit in, and how long that took from authoring."""
    from devpulse.operators import graphs

    prs, commits, _ = _latest(Models(spark, data_dir), prs=["is_merged", "merged_at", "merge_commit_sha", "base_branch"], commits=["parents", "commit_author_date"])
    return graphs.commit_lead_time(commits, prs)


def merge_likelihood_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score open pull requests by their learned likelihood of being merged."""
    from devpulse.operators import model

    cols = ["pr_number", "author_login", "author_id", "author_type", "pr_state", "is_draft", "is_merged", "additions",
            "deletions", "changed_files", "comment_count", "review_comment_count", "commit_count", "created_at"]
    commits = ["github_author_id", "commit_author_date"]
    return model.merge_likelihood_model(*_latest(Models(spark, data_dir), cols, commits, ["author_id", "created_at"]))


# ---------------------------------------------------------------------------
# Incremental and streaming maintenance


def pull_requests_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    from devpulse.streaming import jobs as streaming

    return streaming.pull_requests_stream_upsert(spark, data_dir)


def commits_stream_append(spark: SparkSession, data_dir: str) -> DataFrame:
    from devpulse.streaming import jobs as streaming

    return streaming.commits_stream_append(spark, data_dir)


def contributor_work_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    from devpulse.streaming import jobs as streaming

    return streaming.contributor_work_incremental(spark, data_dir)


def fact_pull_requests_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    from devpulse.streaming import jobs as streaming

    return streaming.fact_pull_requests_upsert(spark, data_dir)


def partitioned_fact_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    from devpulse.streaming import jobs as streaming

    return streaming.partitioned_fact_commits(spark, data_dir)


def knowledge_concentration_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly bus factor of commit authors by lines touched."""
    from devpulse.operators import activity

    commits = _latest(Models(spark, data_dir), commits=["github_author_id", "commit_author_date", "total_changes"])[1]
    return activity.knowledge_concentration_monthly(commits)


def partitioned_fact_pull_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pull request facts by month of creation and count what each written month holds."""
    from devpulse.streaming import jobs as streaming

    return streaming.partitioned_fact_pull_requests(spark, data_dir)


def pull_request_kpis_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the three pull request KPI tables up to date with what has landed, and summarise them."""
    from devpulse.streaming import pull_request_kpis

    return pull_request_kpis.pull_request_kpis_incremental(spark, data_dir)


def active_accounts_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct active accounts per day, week, month, quarter and year, from stored daily summaries."""
    from devpulse.streaming import summaries

    return summaries.active_accounts_rollup(spark, data_dir)


def pull_request_kpis_by_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly pull request KPIs per repository and author."""
    from devpulse.operators.activity import repo_of_url

    m = Models(spark, data_dir)
    cols = ["html_url", "is_draft", "author_id", "created_at", "merged_at", "is_merged", "pr_state", "additions", "deletions", "comment_count", "review_comment_count"]
    prs = _latest(m, prs=cols)[0].withColumn("repo", repo_of_url("html_url"))
    return kpis.pull_request_kpis_by_repo(prs, _dim_latest(m))


def stale_pr_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for open pull requests that went 30 days without an update, once per idle spell."""
    from devpulse.streaming import alerts

    return alerts.stale_pr_alerts(spark, data_dir)


def module_coupling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which directories change together in the same commits."""
    from devpulse.operators import files

    return files.module_coupling(_latest(Models(spark, data_dir), commits=["contents"])[1])
