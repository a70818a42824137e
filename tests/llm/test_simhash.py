"""Fingerprints and their groups against a comparison of all pairs, on texts made up for these tests."""

import re

import numpy as np
import pytest
import xxhash

from devpulse.llm.simhash import close_pairs, fingerprint, simhash_groups


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[k:k + 4]) for k in range(max(len(words) - 3, 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(nodes, distance):
    """Smallest reachable node per node, comparing all pairs."""
    label = {n: n for n in nodes}
    for a in nodes:
        for b in nodes:
            if a < b and (a ^ b).bit_count() <= distance and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {n: low if c == high else c for n, c in label.items()}
    return label


def edited(draw, n):
    base = [f"w{k}" for k in draw.integers(0, 3000, 120)]
    for _ in range(n):
        text = list(base)
        for at in draw.integers(0, 120, draw.integers(0, 5)):
            text[at] = f"X{draw.integers(0, 9)}"
        yield " ".join(text)


def test_groups_match_a_comparison_of_all_pairs(spark):
    draw = np.random.default_rng(3)
    texts = [None, "", " \t\n", "One", "one", "a b c", "a\x0bB c", "É a b c d", "é a b c d", "a b c d e", "<0x00>\x00 z"]
    texts += [t for _ in range(5) for t in edited(draw, 25)] + [" ".join(f"long{k}" for k in range(50_000))]
    docs = [(3 * k % 1009, t) for k, t in enumerate(texts)]
    prints = {i: plain_fingerprint(t) for i, t in docs}
    assert [fingerprint(t and t.encode()) for t in texts] == [plain_fingerprint(t) for t in texts]
    groups = components(sorted(set(prints.values())), 4)
    first = {}
    for i in sorted(prints):
        first.setdefault(groups[prints[i]], i)
    table = spark.createDataFrame([(i, t, "x", "y") for i, t in docs], "doc_id long, text string, fingerprint string, component_id string")
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_groups(table).collect()}
    assert found == {i: (f"{p:016x}", first[groups[p]]) for i, p in prints.items()}
    assert len(set(first.values())) < len(prints) - 40


@pytest.mark.parametrize("block", [20, 1024])
def test_every_close_pair_is_joined_in_crowded_places_too(spark, block):
    draw = np.random.default_rng(block)
    prints = {int(x) for x in draw.integers(1 << 64, size=300, dtype=np.uint64)}
    for centre in list(prints)[:6]:
        for _ in range(60):
            changed = centre
            for bit in draw.choice(64, draw.integers(1, 9), replace=False).tolist():
                changed ^= 1 << bit
            prints.add(changed)
    signed = {p - (p >> 63 << 64) for p in prints}
    links = close_pairs(spark.createDataFrame([(p,) for p in signed], "print long"), 4, block).collect()
    label = {p: p for p in prints}
    for one, other in links:
        a, b = one % (1 << 64), other % (1 << 64)
        assert (a ^ b).bit_count() <= 4
        low, high = sorted((label[a], label[b]))
        label = {n: low if c == high else c for n, c in label.items()}
    assert label == components(sorted(prints), 4)


def test_repeated_rows_null_ids_and_an_empty_table(spark):
    schema = "doc_id long, text string"
    docs = [(5, "a b c d"), (5, "a b c d"), (5, None), (None, "A b c d"), (None, "e f")]
    found = simhash_groups(spark.createDataFrame(docs, schema))
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found.collect()) == [(0, 0), (0, 5), (5, 5), (5, 5), (5, 5)]
    assert simhash_groups(spark.createDataFrame([], schema)).collect() == []
