"""Merge likelihood: learn from closed pull requests, score the open ones.

A logistic regression (Spark ML, trained distributed over the closed PRs)
on size, review activity, account kind, the author's merge record among
closed PRs and the commits and issues the author had made before. Labels are ``is_merged`` of closed, non-draft PRs at their
latest snapshot; the open, non-draft PRs are scored with the fitted model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from devpulse.session import checkpoint_root

FEATURES = [
    "log_additions", "log_deletions", "log_changed_files", "comments", "review_comments",
    "commits", "is_bot", "author_closed", "author_merge_rate",
    "earlier_commits", "earlier_issues",
]


def earlier_work(prs: DataFrame, commits: DataFrame, issues: DataFrame) -> DataFrame:
    """Commits and issues that each author of a PR had made before the day of the PR.

    Work is first counted by day, so an author has no more rows than days, however active.
    """
    def events(rows: DataFrame, author: str, at: str, kind: str) -> DataFrame:
        made = [F.lit(int(kind == k)).alias(k) for k in ("commits_", "issues_")]
        return rows.select(F.col(author).alias("author_id"), F.col(at).cast("date").alias("day"), *made)

    work = events(commits, "github_author_id", "commit_author_date", "commits_").union(events(issues, "author_id", "created_at", "issues_"))
    daily = work.union(events(prs, "author_id", "created_at", "")).where("author_id is not null and day is not null").groupBy("author_id", "day").agg(
        F.sum("commits_").alias("commits_"), F.sum("issues_").alias("issues_"))
    before = Window.partitionBy("author_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return daily.select("author_id", "day", F.sum("commits_").over(before).alias("commits_before"), F.sum("issues_").over(before).alias("issues_before"))


def merge_features(latest_prs: DataFrame, latest_commits: DataFrame, latest_issues: DataFrame) -> DataFrame:
    """Feature rows for non-draft PRs; ``label`` is set for closed ones."""
    prs = latest_prs.where(F.col("is_draft") == F.lit(False))
    closed = prs.where(F.col("pr_state") == "closed")
    record = closed.groupBy("author_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.when(F.col("is_merged"), 1).otherwise(0)).alias("_m"),
    )
    j = prs.withColumn("day", F.col("created_at").cast("date")).join(record, "author_id", "left")
    j = j.join(earlier_work(prs, latest_commits, latest_issues), ["author_id", "day"], "left")
    # Leave-one-out merge rate for closed PRs, so a label never feeds its own feature.
    own = F.when(F.col("pr_state") == "closed", F.lit(1)).otherwise(F.lit(0))
    own_m = F.when((F.col("pr_state") == "closed") & F.col("is_merged"), F.lit(1)).otherwise(F.lit(0))
    n = F.greatest(F.coalesce(F.col("_n"), F.lit(0)) - own, F.lit(0))
    m = F.greatest(F.coalesce(F.col("_m"), F.lit(0)) - own_m, F.lit(0))
    def z(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("double")

    return j.select(
        "pr_id", "pr_number", "author_login", "pr_state",
        F.log1p(F.greatest(z("additions"), F.lit(0.0))).alias("log_additions"),
        F.log1p(F.greatest(z("deletions"), F.lit(0.0))).alias("log_deletions"),
        F.log1p(F.greatest(z("changed_files"), F.lit(0.0))).alias("log_changed_files"),
        z("comment_count").alias("comments"),
        z("review_comment_count").alias("review_comments"),
        z("commit_count").alias("commits"),
        F.when(F.col("author_type") == "User", 0.0).otherwise(1.0).alias("is_bot"),
        F.log1p(n.cast("double")).alias("author_closed"),
        F.when(n > 0, m / n).otherwise(F.lit(0.5)).cast("double").alias("author_merge_rate"),
        F.log1p(z("commits_before")).alias("earlier_commits"),
        F.log1p(z("issues_before")).alias("earlier_issues"),
        F.when(F.col("pr_state") == "closed", F.coalesce(F.col("is_merged"), F.lit(False)).cast("double")).alias("label"),
    )


def fit_merge_model(train: DataFrame, reg: float = 0.01, tol: float = 1e-4):
    """Fit the scaler and logistic regression until its loss settles; each optimiser step is one distributed pass."""
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=10_000, tol=tol),
    ]
    return Pipeline(stages=stages).fit(train)


def score(model, rows: DataFrame) -> DataFrame:
    out = model.transform(rows)
    p = vector_to_array("probability")[1]
    return out.select(
        "pr_id", "pr_number", "author_login",
        p.alias("merge_probability"),
        (p >= 0.5).alias("predicted_merged"),
    )


def merge_likelihood_model(latest_prs: DataFrame, latest_commits: DataFrame, latest_issues: DataFrame) -> DataFrame:
    """Fit on closed PRs and return ``(pr_id, pr_number, author_login, merge_probability, predicted_merged)`` for open ones."""
    checkpoint_root(latest_prs.sparkSession)
    feats = merge_features(latest_prs, latest_commits, latest_issues).checkpoint()
    model = fit_merge_model(feats.where(F.col("label").isNotNull()))
    return score(model, feats.where(F.col("pr_state") == "open"))
