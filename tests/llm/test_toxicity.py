"""Severity grades learned from made-up labelled texts; the insults are stand-ins."""

import random

from devpulse.llm.toxicity import score_severity, train_severity

BAD = ["zorg", "blarf", "snarg", "quib"]


def made_up(n, seed):
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        words = [f"w{int(draw.paretovariate(0.6)) % 3000}" for _ in range(draw.choice([5, 60, 400]))]
        toxic = int(draw.random() < 0.2)
        if toxic:
            words += draw.sample(BAD, draw.randint(1, 4)) * draw.randint(1, 2)
        draw.shuffle(words)
        rows.append((i, " ".join(words), toxic, sum(b in words for b in BAD)))
    return rows


def test_held_out_accuracy_and_order(spark):
    train, test = made_up(1500, 1), made_up(600, 2)
    docs = spark.createDataFrame([r[:2] for r in train], "doc_id long, text string")
    model = train_severity(docs, spark.createDataFrame([(r[0], r[2]) for r in train] + [(None, 1), (1, None)], "doc_id long, toxic int"))
    assert list(model.thresholds) == sorted(model.thresholds)
    found = {r.doc_id: r for r in score_severity(spark.createDataFrame([r[:2] for r in test], "doc_id long, text string"), model).collect()}
    right = sum(found[i].toxic == bool(toxic) for i, _, toxic, _ in test)
    assert right >= 0.97 * len(test) > 100 * sum(r[2] for r in test) / len(test)
    mean = lambda k: sum(found[r[0]].severity for r in test if r[3] == k) / sum(r[3] == k for r in test)
    assert mean(0) < mean(1) < mean(2) < mean(4)


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None, 5.0), (1, "", 5.0), (None, "zorg " * 50000, None)], "doc_id long, text string, severity double")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    found = score_severity(docs, train_severity(docs, labels)).collect()
    assert len(found) == 3 and not any(r.toxic for r in found)
    assert score_severity(docs.limit(0), train_severity(docs.limit(0), labels)).collect() == []
