"""Contamination reports and phrase search against a plain scan of every word."""

import hashlib
import random
import re

from devpulse.llm.phrase_index import build_index, contamination, search


def words(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", "".join(c.lower() if c < "\x80" else c for c in text or ""))


def expected(text, items, size):
    own, hit, found = words(text), set(), set()
    for item, other in items:
        item_words = words(other)
        for k in range(max(len(item_words) - size, 0) + 1 if item_words else 0):
            window = item_words[k:k + size]
            for at in range(len(own) - len(window) + 1):
                if own[at:at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add(str(item))
    return len(own), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit) and 20 * len(hit) >= len(own)


def test_contamination_matches_a_plain_scan(spark):
    draw = random.Random(5)
    vocabulary = ["the", "The", "of", "é", "x1", "-", "rare", "B", "to", "日本"]
    text = lambda n: "".join(w + draw.choice([" ", ", ", "\n", "  "]) for w in draw.choices(vocabulary, k=n))
    items = [(i, text(draw.choice([0, 1, 3, 5, 9]))) for i in range(12)] + [(100, None), (2, "of of of"), (7, "the the the the the the")]
    docs = [(i, text(draw.randint(0, 60)), "x") for i in range(150)] + [(200, None, "x"), (201, "", "x"), (3, "the rare", "x"), (202, text(400), "x")]
    found = contamination(spark.createDataFrame(docs, "doc_id long, text string, items string"), spark.createDataFrame(items, "item_id long, text string"), size=4).collect()
    want = [(i, *expected(t, items, 4)) for i, t, _ in docs]
    assert sorted(map(tuple, found)) == sorted(want)


def test_proximity_allows_words_out_of_place(spark):
    docs = spark.createDataFrame([(1, "one two three four"), (2, "one big two three four"), (3, "four three two one")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one two three four")], "item_id long, text string")
    index = build_index(docs).rows
    assert search(index, items, size=4).count() == 1
    assert search(index, items, size=4, slack=1).count() == 2


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [r.contaminated for r in contamination(docs, items).collect()] == [False]
    assert contamination(docs.limit(0), items).collect() == []
