"""Each stage's decisions on a small made-up corpus with odd rows; the insult is a stand-in."""

import os
import random

import pytest

import corpus_pipeline

DRAW = random.Random(4)


def prose(n):
    return " ".join(f"w{DRAW.randrange(5000)}" for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A data folder, and the ids that each of the first three stages must drop."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    item, original = prose(20), prose(100)
    texts = {i: prose(80) for i in range(300)} | {i: f"{prose(40)} zorg {prose(40)}" for i in range(300, 400)}
    texts |= {500: original, 501: original, 502: original + " more", 510: f"{prose(30)} {item} {prose(30)}", 520: None, 521: ""}
    rows = [(i, text, "mine", "a") for i, text in texts.items()] + [(None, prose(30), "mine", "b"), (None, f"{prose(30)} zorg", "mine", "b"), (7, texts[7], "mine", "c")]
    tables = {
        "documents": (rows, "doc_id long, text string, toxic string, `copies.of` string"),
        "labels": ([(i, i % 3 // 2, int(i >= 300)) for i in range(0, 400, 2)], "doc_id long, quality int, toxic int"),
        "benchmark": ([("q1", item), (None, None)], "item_id string, text string"),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder, [set(range(300, 400)), {501, 502}, {510}]


def test_stages_drop_what_they_should(spark, corpus):
    folder, dropped = corpus
    docs = corpus_pipeline.read_table(spark, folder, "documents")
    before = docs.collect()
    for (_, stage), gone in zip(corpus_pipeline.STAGES, dropped, strict=False):
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        found = kept.collect()
        want = [r for r in before if r.doc_id not in gone and not (r.doc_id is None and "zorg" in r.text)]
        key = lambda r: (r.doc_id is None, r.doc_id or 0, r[3])
        assert sorted(found, key=key) == sorted(want, key=key)
        docs, before = spark.createDataFrame(found, docs.schema), found
    mixed = corpus_pipeline.STAGES[3][1](spark, docs, folder)
    assert mixed.columns == docs.columns and mixed.where("doc_id is null").count() == 1


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder of vocabularies")
def test_whole_run_ends_in_token_files(spark, corpus):
    found = corpus_pipeline.run(spark, corpus[0]).collect()
    assert found and all(4 * r.n_tokens == len(r.ids) > 0 for r in found)
    assert not {r.doc_id for r in found} & set.union(*corpus[1])
