"""Recall against a full comparison, and exact answers where a table is small."""

import numpy as np

from devpulse.llm.nearest import nearest


def expected(vectors, queries, k):
    ok = {i: np.array(v, float) for i, v in vectors if v is not None and len(v) and None not in v and np.isfinite(v).all() and any(v)}
    ids = np.array(sorted(ok))
    matrix = np.stack([ok[i] for i in ids])
    answers = {}
    for q in queries:
        if q in ok:
            scores = matrix @ ok[q] / (np.linalg.norm(matrix, axis=1) * np.linalg.norm(ok[q]))
            order = [i for i in np.lexsort((ids, -np.round(scores, 12))) if ids[i] != q][:k]
            answers[q] = [int(ids[i]) for i in order]
    return answers


def run(spark, vectors, queries, **options):
    table = spark.createDataFrame([(i, v, 0.0) for i, v in vectors], "vec_id long, embedding array<float>, score double")
    found = {}
    for r in sorted(nearest(table, spark.createDataFrame([(q,) for q in queries], "query_id long"), **options).collect()):
        found.setdefault(r.query_id, []).append(r.vec_id)
        assert r.rank == len(found[r.query_id])
    return found


def test_small_tables_are_exact_with_copies_and_odd_rows(spark):
    draw = np.random.default_rng(1)
    vectors = [(i, [float(x) for x in draw.integers(-2, 3, 4)]) for i in range(60)] + [(100 + i, [1.0, 2.0, 0.5, 1.0]) for i in range(20)]
    vectors += [(200, None), (201, [0.0] * 4), (202, [1.0, None, 0.0, 0.0]), (203, [float("nan"), 1.0, 0.0, 0.0]), (204, [float("inf"), 1.0, 0.0, 0.0])]
    queries = [*range(0, 60, 5), 100, 110, 119, 200, 201, 999]
    assert run(spark, vectors, queries) == expected(vectors, queries, 5)


def test_recall_on_clustered_vectors(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(12, 24))
    vectors = [(i, (centres[i % 12] + 0.7 * draw.normal(size=24)).astype(np.float32).tolist()) for i in range(3000)]
    queries = list(range(0, 3000, 30))
    found, want = run(spark, vectors, queries, parts=16, probes=5), expected(vectors, queries, 5)
    assert sum(len({*found[q]} & {*want[q]}) for q in queries) >= 0.9 * 5 * len(queries)
