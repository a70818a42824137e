"""Token files give back exactly the ids that the tokenizer makes of whole texts."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from devpulse.llm.storage import new_folder
from devpulse.llm.token_files import decode_ranks, encode_ranks, read_token_files, write_token_files

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
PARTS = ["the", " ", "  ", "\n", "\n\n", " \n", "\t", "don't", "I'll", "é", "ß", "naïve", "x1", "42", ".", ",", "!?", "...", " ", " ", "<|endoftext|>", "日本", "🙂", "A", "'s", "_", "|", "\r\n", "\x1c", "\x85"]


def test_coding_round_trip():
    for values in ([], [0], [255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1], list(range(0, 70000, 7))):
        control, data = encode_ranks(np.array(values, np.uint32))
        assert len(control) == -(-len(values) // 4)
        assert decode_ranks(control, data, len(values)).tolist() == values


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="needs TOKENIZER_DIR")
def test_files_hold_the_ids_of_whole_texts(spark):
    draw = random.Random(3)
    texts = ["".join(draw.choices(PARTS, k=draw.randint(0, 40))) for _ in range(400)] + [None, "", "word " * 30000, "x" * 3000]
    rows = [(i * 3, t, "extra") for i, t in enumerate(texts)] + [(3, texts[1], "repeated id")]
    path = new_folder(spark, "test-token-files")
    write_token_files(spark.createDataFrame(draw.sample(rows, len(rows)), "doc_id long, text string, start string"), path, VOCABULARY, block_ids=500)
    found = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    whole = Tokenizer.from_file(VOCABULARY)
    start = 0
    for (doc_id, text, _), row in zip(sorted(rows, key=lambda r: r[0]), found, strict=True):
        ids = np.array(whole.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids)), repr(text)
        assert bytes(row.ids) == ids.tobytes() and row.ids_crc32 == zlib.crc32(ids.tobytes()), repr(text)
        start += len(ids)


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="needs TOKENIZER_DIR")
def test_empty_table(spark):
    path = new_folder(spark, "test-token-files")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), path, VOCABULARY)
    assert read_token_files(spark, path).collect() == []
