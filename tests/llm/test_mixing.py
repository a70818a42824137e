"""Expected token totals meet their targets; the texts are made up."""

import itertools
import random

import numpy as np
import pytest

from devpulse.llm import mixing
from devpulse.llm.mixing import apply_rates, mixing_rates


def made_up(n):
    draw = random.Random(8)
    rows = []
    for i in range(n):
        kind = draw.choices(["plain", "shout", "table"], [6, 2, 1])[0]
        word = {"plain": "word", "shout": "WORD!!", "table": "word |"}[kind]
        rows.append((i, " ".join([word if draw.random() < 0.8 else "word"] * 1 + [word if draw.random() < 0.8 else "word" for _ in range(draw.randint(1, 200))]), kind))
    return rows


def test_totals_meet_targets(spark):
    rows = made_up(900)
    docs = spark.createDataFrame([(*r, 1.0) for r in rows] + [(5000, None, None, 1.0), (5001, "", None, 1.0)], "doc_id long, text string, domain string, rate double")
    labelled = spark.createDataFrame([(r[0], r[2]) for r in rows[:400]] + [(None, "plain"), (1, "other")], "doc_id long, domain string")
    targets = {"plain": 0.5, "shout": 0.2, "table": 0.3}
    found = mixing_rates(docs, labelled, targets).collect()
    total = sum(r.n_tokens for r in found)
    assert len(found) == 902 and all(r.rate >= 0 for r in found)
    for k, share in enumerate(targets.values()):
        assert sum(r.n_tokens * r.rate * r.shares[k] for r in found) / total == pytest.approx(share, abs=2e-4)
    kinds, tokens = dict((r[0], r[2]) for r in rows), {k: 0 for k in targets}
    for r in found:
        if r.doc_id in kinds:
            tokens[kinds[r.doc_id]] += r.n_tokens * r.rate
    assert all(tokens[k] / total == pytest.approx(share, abs=0.05) for k, share in targets.items())


@pytest.mark.parametrize(("target", "reached"), [(0.9, 0.9), (1.0, 0.95)])
def test_uncertain_domains_come_as_near_as_they_can(spark, monkeypatch, target, reached):
    draw = random.Random(5)
    sure = [min(draw.betavariate(20, 5), 0.95) for _ in range(3000)] + [0.95]
    rows = spark.createDataFrame([(i, 10, [p, 1 - p]) for i, p in enumerate(sure)], "doc_id long, n_tokens long, shares array<double>")
    monkeypatch.setattr(mixing, "domain_posteriors", lambda *_: rows)
    docs = spark.createDataFrame([(1, "x")], "doc_id long, text string")
    found = mixing_rates(docs, docs, {"good": target, "poor": 1 - target}).collect()
    good, poor = (sum(r.rate * r.shares[k] for r in found) / len(sure) for k in (0, 1))
    assert good / (good + poor) == pytest.approx(reached, abs=2e-3)
    assert target > reached or good + poor == pytest.approx(1, abs=1e-3)


def test_copies_follow_rates_and_empty_tables(spark):
    docs = spark.createDataFrame([(i, "x") for i in range(3000)], "doc_id long, text string")
    rates = spark.createDataFrame([(i, [0.0, 1.0, 2.5][i % 3]) for i in range(3000)], "doc_id long, rate double")
    copies = {i: 0 for i in range(3000)}
    for r in apply_rates(docs, rates).collect():
        copies[r.doc_id] += 1
    assert {copies[i] for i in copies if i % 3 == 0} == {0} and {copies[i] for i in copies if i % 3 == 1} == {1}
    assert sum(copies[i] for i in copies if i % 3 == 2) == pytest.approx(2500, abs=60)
    assert mixing_rates(docs.limit(0), spark.createDataFrame([], "doc_id long, domain string"), {"a": 1, "b": 1}).collect() == []


@pytest.mark.parametrize("target", [[0.2, 0.3, 0.5], [0.9, 0.05, 0.05], [0.0, 0.0, 1.0]])
def test_rates_are_the_best_of_all_sets_of_documents(spark, monkeypatch, target):
    draw = np.random.default_rng(3)
    shares, tokens = draw.dirichlet([2, 2, 2], 8), draw.integers(1, 50, 8)
    rows = spark.createDataFrame([(i, int(n), [float(x) for x in p]) for i, (n, p) in enumerate(zip(tokens, shares))], "doc_id long, n_tokens long, shares array<double>")
    monkeypatch.setattr(mixing, "domain_posteriors", lambda *_: rows)
    docs = spark.createDataFrame([(1, "x")], "doc_id long, text string")
    found = sorted(mixing_rates(docs, docs, dict(zip("abc", target))).collect())
    totals = (shares * tokens[:, None] / tokens.sum()).T
    least = min(
        np.linalg.norm(totals[:, own] @ rates - target)
        for n in (1, 2, 3) for own in map(list, itertools.combinations(range(8), n))
        for rates in [np.linalg.lstsq(totals[:, own], np.array(target))[0]] if (rates >= 0).all())
    assert all(r.rate >= 0 for r in found)
    assert np.linalg.norm(totals @ [r.rate for r in found] - target) == pytest.approx(least, abs=3e-3)
