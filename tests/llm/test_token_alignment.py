"""Alignment against whole-text encodings and a comparison of all token pairs; texts are made up for these tests."""

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from devpulse.llm.token_alignment import align_tokens

FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder of vocabularies")

TEXTS = [
    None, "", " ", "  ", "a", "Plain words, twice: plain words.", "  leading and trailing  ", "tabs\tand\n\n  lines \n x", "a▁b is not spelled by one side", "café naïve 中文字符 \U0001f600‍\U0001f680 é",
    "<|endoftext|> and </s> <s> <unk> <0x41>", "x\x00y \x07", " no　break line", "ﬁligature ① Ａ", "word " * 500 + "word", "don't we'll I'm 1234567 3.14", "antidisestablishmentarianism" * 30, "Plain words, twice: plain words.",
]


def tokens(text):
    """Both sides' (id, start, end), or nothing where one side does not spell the text."""
    if not text:
        return [], []
    whole = (" " + text).encode()
    a = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in visible)}
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    spelled = [
        [(i, bytes(byte[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids],
        [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)],
    ]
    if any(b"".join(s for _, s in side) != whole for side in spelled):
        return [], []
    sides = []
    for side in spelled:
        at, placed = 0, []
        for i, s in side:
            placed.append((i, at, at + len(s)))
            at += len(s)
        sides.append(placed)
    return tuple(sides)


def expected(texts):
    sides = [tokens(t) for t in texts]
    links = [[(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]] for a, b in sides]
    count = Counter(link for own in links for link in own)
    best = {}
    for (_, y), n in count.items():
        best[y] = max(best.get(y, 0), n)
    rows = []
    for k, ((a, b), own) in enumerate(zip(sides, links)):
        ends = sorted({x[2] for x in a} & {y[2] for y in b})
        groups = [[",".join(str(i) for i, _, end in side if start < end <= stop) for side in (a, b)] for start, stop in zip([0, *ends], ends)]
        written = ";".join("|".join(g) for g in groups)
        sha = hashlib.sha256(written.encode()).hexdigest() if a else ""
        rows.append((k, len(a), len(b), len(groups), len(own), sum(count[x] == best[x[1]] for x in own), sum(count[x] for x in own), sha))
    return rows


@pytest.mark.parametrize("frequent", [0, 40, 1_000_000])
def test_counts_groups_and_links(spark, frequent):
    table = spark.createDataFrame([(k, t, 9, "x") for k, t in enumerate(TEXTS)], "doc_id long, text string, n_a int, pair string").repartition(3)
    found = align_tokens(table, os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model"), frequent)
    rows = sorted(tuple(r) for r in found.collect())
    assert rows == expected(TEXTS)
    assert sum(r[1] == 0 for r in rows) < 7


def test_null_and_repeated_ids_and_an_empty_table(spark):
    paths = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
    schema = "doc_id long, text string"
    found = align_tokens(spark.createDataFrame([(None, "one"), (4, "one"), (4, "one"), (4, None)], schema), *paths).collect()
    assert sorted((r.doc_id or 0, r.n_a, r.count_sum) for r in found) == [(0, 1, 3), (4, 0, 0), (4, 1, 3), (4, 1, 3)]
    assert align_tokens(spark.createDataFrame([], schema), *paths).collect() == []
