"""Approximate reports stay within their stated error; the model beats the base rate."""

import math

from pyspark.sql import functions as F

from devpulse.plans import jobs


def test_weekly_active_approx_within_five_percent(spark, sf001):
    exact = {r.date_week: r.active_accounts for r in jobs.weekly_active_developers(spark, sf001).collect()}
    approx = {r.date_week: r.active_accounts_approx for r in jobs.weekly_active_developers_approx(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for w, n in exact.items():
        assert abs(approx[w] - n) <= 0.05 * n


def test_monthly_emails_approx_within_five_percent(spark, sf001):
    stg = jobs.stg_commits(spark, sf001).where("commit_author_date IS NOT NULL AND commit_author_email IS NOT NULL")
    exact = {
        r.m: r.n for r in stg.groupBy(F.trunc(F.col("commit_author_date").cast("date"), "month").alias("m"))
        .agg(F.count_distinct(F.lower(F.regexp_replace("commit_author_email", r"^\s+|\s+$", ""))).alias("n")).collect()
    }
    approx = {r.date_month: r.distinct_emails_approx for r in jobs.monthly_commit_emails_approx(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for m, n in exact.items():
        assert abs(approx[m] - n) <= 0.05 * n


def test_quantiles_approx_within_rank_error(spark, sf001):
    life = jobs.pr_lifecycle_hours(spark, sf001).where("hours_to_merge IS NOT NULL AND created_at IS NOT NULL")
    values = {}
    for r in life.select(F.trunc(F.col("created_at").cast("date"), "month").alias("m"), "hours_to_merge").collect():
        values.setdefault(r.m, []).append(r.hours_to_merge)
    for r in jobs.time_to_merge_quantiles_approx(spark, sf001).collect():
        vs = sorted(values[r.date_month])
        n = len(vs)
        assert r.merged_prs == n and r.max_hours == vs[-1]
        for q, v in ((0.5, r.p50_hours), (0.9, r.p90_hours)):
            assert v in vs
            assert sum(x < v for x in vs) <= q * n + 0.01 * n
            assert sum(x <= v for x in vs) >= q * n - 0.01 * n


def test_exact_percentiles_are_nearest_rank(spark, odd_dir):
    life = jobs.pr_lifecycle_hours(spark, odd_dir).where("hours_to_merge IS NOT NULL AND created_at IS NOT NULL")
    values = {}
    for r in life.select(F.trunc(F.col("created_at").cast("date"), "month").alias("m"), "hours_to_merge").collect():
        values.setdefault(r.m, []).append(r.hours_to_merge)
    for r in jobs.time_to_merge_percentiles(spark, odd_dir).collect():
        vs = sorted(values[r.date_month])
        assert r.p50_hours == vs[math.ceil(0.5 * len(vs)) - 1]
        assert r.p90_hours == vs[math.ceil(0.9 * len(vs)) - 1]


def test_merge_model_beats_base_rate_on_held_out_prs(spark, sf001):
    from devpulse.operators import model

    feats = model.merge_features(*(latest(spark, sf001) for latest in (jobs.latest_pull_requests, jobs.latest_commits, jobs.latest_issues))).where("label IS NOT NULL")
    train, test = feats.randomSplit([0.7, 0.3], seed=7)
    fitted = model.fit_merge_model(train)
    scored = model.score(fitted, test).join(test.select("pr_id", "label"), "pr_id")
    acc = scored.select(F.avg((F.col("predicted_merged").cast("double") == F.col("label")).cast("double"))).first()[0]
    base = test.select(F.avg("label")).first()[0]
    assert acc >= max(base, 1 - base) - 0.02
    out = jobs.merge_likelihood_model(spark, sf001)
    assert out.where("merge_probability < 0 OR merge_probability > 1").count() == 0


def test_merge_model_learns_from_earlier_commits(spark):
    """Made-up authors of one pull request each: those who had committed before mostly get it merged."""
    import datetime as dt
    import random

    from devpulse.operators import model

    draw, day = random.Random(6), dt.datetime(2024, 5, 1, 12)
    merged = {i: draw.random() < 0.5 for i in range(600)}
    prs = [(i, i, i, f"a{i}", "User", "open" if i >= 400 else "closed", False, merged[i] if i < 400 else False, *[draw.randrange(90) for _ in range(6)], day) for i in merged]
    numbers = ", ".join(f"{c} long" for c in ("additions", "deletions", "changed_files", "comment_count", "review_comment_count", "commit_count"))
    prs = spark.createDataFrame(prs, f"pr_id long, pr_number long, author_id long, author_login string, author_type string, pr_state string, is_draft boolean, is_merged boolean, {numbers}, created_at timestamp_ntz")
    before, after = day - dt.timedelta(days=3), day + dt.timedelta(days=3)
    commits = [(i, before if merged[i] != (draw.random() < 0.05) else after) for i in merged for _ in range(4)] + [(None, before), (1, None)]
    issues = spark.createDataFrame([(5, before), (None, None)], "author_id long, created_at timestamp_ntz")
    found = model.merge_likelihood_model(prs, spark.createDataFrame(commits, "github_author_id long, commit_author_date timestamp_ntz"), issues).collect()
    assert len(found) == 200
    assert sum(r.predicted_merged == merged[r.pr_id] for r in found) >= 180


def test_knowledge_concentration_matches_brute_force(spark, odd_dir):
    import collections

    lc = jobs.latest_commits(spark, odd_dir).collect()
    lines = collections.defaultdict(lambda: collections.defaultdict(int))
    for r in lc:
        if r.github_author_id is None or r.commit_author_date is None:
            continue
        m = r.commit_author_date.date().replace(day=1)
        lines[m][r.github_author_id] += r.total_changes or 0
    want = {}
    for m, per in lines.items():
        total = sum(per.values())
        order = sorted(per.items(), key=lambda kv: (-kv[1], kv[0]))
        bus, acc = None, 0
        for i, (_, n) in enumerate(order, 1):
            acc += n
            if total > 0 and 2 * acc >= total:
                bus = i
                break
        share = max(per.values()) / total if total > 0 else None
        want[m] = (len(per), total, bus, share)
    got = {r.date_month: (r.authors, r.lines_touched, r.bus_factor, r.top_author_share)
           for r in jobs.knowledge_concentration_monthly(spark, odd_dir).collect()}
    assert got.keys() == want.keys()
    for m in want:
        g, w = got[m], want[m]
        assert g[:3] == w[:3]
        assert (g[3] is None and w[3] is None) or abs(g[3] - w[3]) < 1e-12
