"""Counts from the shared trie against a split of each word on its own."""

import random

from devpulse.llm.token_counts import UnigramCounter, count_tokens

PIECES = {"▁": -3.0, "▁a": -2.0, "a": -2.5, "b": -2.5, "ab": -3.5, "▁ab": -4.25, "ba": -5.0, "bab": -6.0, "é": -4.0, "abab": -7.0, "c": -6.5}


def split_alone(word, pieces, unknown):
    text = "▁".encode() + word.encode()
    best = [(0.0, 0)] + [None] * len(text)
    for end in range(3, len(text) + 1):
        options = [(-(-best[k][0] + pieces[text[k:end]]), best[k][1] + 1) for k in [0, *range(3, end)] if text[k:end] in pieces]
        if end > 3:
            options.append((-(-best[end - 1][0] + unknown), best[end - 1][1] + 1))
        best[end] = min(options)
    return best[-1][1]


def test_counts_match_separate_splits(spark):
    draw = random.Random(2)
    pieces = {k.encode(): v for k, v in PIECES.items()}
    unknown = UnigramCounter(pieces).unknown
    texts = [" ".join("".join(draw.choices("ababcéx", k=draw.randint(1, 12))) for _ in range(draw.randint(0, 30))) for _ in range(80)]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(1, None, 0), (1, "  \n", 0), (None, "ab" * 400, 0)]
    found = count_tokens(spark.createDataFrame(rows, "doc_id long, text string, n_tokens int"), pieces).collect()
    want = [(i, len((t or "").split()), sum(split_alone(w, pieces, unknown) for w in (t or "").split())) for i, t, _ in rows]
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string"), pieces).collect() == []
