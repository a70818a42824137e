"""Components against a comparison of all pairs, on small texts made up for these tests."""

import re

import numpy as np
import pytest

from devpulse.llm.near_duplicates import near_duplicates

SCHEMA = "doc_id long, text string, component_id string, n_shingles string"


def expected(docs, words, percent):
    sets = {}
    for i, text in docs:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(found[k:k + words]) for k in range(max(len(found) - words + 1, 1))} if found else set()
    component = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                low, high = sorted((component[i], component[j]))
                component = {k: low if c == high else c for k, c in component.items()}
    return sorted((i, len(sets[i]), component[i], component[i] == i) for i in sets)


def run(spark, docs, **options):
    table = spark.createDataFrame([(i, t, "x", "y") for i, t in docs], SCHEMA)
    return sorted(tuple(r) for r in near_duplicates(table, **options).collect())


@pytest.mark.parametrize(("words", "percent"), [(3, 85), (5, 80)])
def test_edited_shortened_and_odd_texts(spark, words, percent):
    draw = np.random.default_rng(words)
    docs = [(1000, None), (1001, ""), (1002, " \t\n"), (1003, "One"), (1004, "one"), (1005, "one two"), (1006, "two one"), (1007, "É a b c d e"), (1008, "é a b c d e")]
    for group in range(6):
        base = [f"w{n}" for n in draw.integers(0, 5000, 200)]
        for _ in range(12):
            text = list(base)
            for at in draw.integers(0, 200, draw.integers(0, 12)):
                text[at] = f"x{draw.integers(0, 40)}"
            docs.append((len(docs) * 7 % 997, " ".join(text[:draw.integers(120, 201)])))
    docs.append((2000, " ".join(f"long{n}" for n in range(60_000))))
    docs.append((2001, " ".join(f"long{n}" for n in range(2_000, 60_000))))
    assert run(spark, docs, words=words, percent=percent) == expected(docs, words, percent)


def test_chain_of_ever_shorter_copies_is_one_component(spark):
    base = [f"w{n}" for n in range(400)]
    docs = [(k, " ".join(base[:round(400 * 0.88**k)])) for k in range(8)]
    found = run(spark, docs, words=3, percent=85)
    assert {r[2] for r in found} == {0}
    assert found == expected(docs, 3, 85)


def test_similar_pair_among_many_texts_on_one_template(spark):
    """All are just under the limit to each other but 0 and 200, and other texts share more buckets than these."""
    draw = np.random.default_rng(0)
    edits = [dict.fromkeys(draw.choice(298, 15, replace=False) * 3 + 3, f"x{i}") for i in range(200)]
    edits.append(dict(list(edits[0].items())[:5]) | dict.fromkeys(draw.choice(298, 10, replace=False) * 3 + 3, "y"))
    docs = [(i, " ".join(edit.get(k, f"w{k}") for k in range(900))) for i, edit in enumerate(edits)]
    assert [r[0] for r in run(spark, docs, words=3, percent=85) if not r[3]] == [200]


def test_repeated_rows_null_ids_and_an_empty_table(spark):
    docs = [(5, "a b c d e f"), (5, "a b c d e f"), (None, "a b c d e f"), (3, "A b c d e f")]
    assert run(spark, docs) == [(3, 2, 3, True), (5, 2, 3, False)]
    assert run(spark, []) == []
