"""Token counts under a unigram model, scored once per shared prefix of the distinct words.

The distinct words of a block of documents form a trie. Going down level by level, each trie node gets
the score of the best split of its prefix into vocabulary pieces, from the scores of shorter
prefixes; words that share a prefix share that work. The node where a word ends holds its count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.llm.words import SPACED, row_starts, split_words, text_blocks

BLOCK_BYTES = 8 << 20
WORD_MARK = "▁".encode()


def load_pieces(path: str) -> dict[bytes, float]:
    """Pieces of a SentencePiece vocabulary and their log-probabilities.

    Such files rank their pieces; by Zipf's law, a piece's probability falls with its rank.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    usual = [k for k in range(model.get_piece_size()) if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k) or model.is_unused(k))]
    usual.sort(key=lambda k: (-model.get_score(k), k))
    return {model.id_to_piece(k).encode(): -float(np.log(rank + 2)) for rank, k in enumerate(usual)}


def _expand(counts: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs of given first places and lengths: the run of each element, and its place."""
    run = np.repeat(np.arange(len(counts)), counts)
    return run, np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts) + firsts[run]


class UnigramCounter:
    """Counts the pieces of the likeliest split of words; bytes that no piece covers count one each."""

    def __init__(self, pieces: dict[bytes, float]) -> None:
        states, edges, scores = {b"": 0}, {}, {}
        for piece, score in pieces.items():
            for k in range(1, len(piece) + 1):
                if piece[:k] not in states:
                    states[piece[:k]] = len(states)
                    edges[states[piece[:k - 1]] << 8 | piece[k - 1]] = states[piece[:k]]
            scores[states[piece]] = score
        self.edges = np.array(sorted(edges), np.int64)
        self.targets = np.array([edges[k] for k in self.edges.tolist()], np.int64)
        self.scores = np.full(len(states), -np.inf)
        self.scores[list(scores)] = list(scores.values())
        self.unknown = min(pieces.values(), default=0.0) - 10.0
        self.mark = states.get(WORD_MARK)

    def count(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Pieces of each word ``data[start:end]``, which a word mark precedes. Ties take fewer pieces."""
        result = np.zeros(len(starts), np.int64)
        word, node = np.arange(len(starts)), np.zeros(len(starts), np.int64)
        marked = self.mark is not None and np.isfinite(self.scores[self.mark])
        best, pieces = np.array([self.scores[self.mark] if marked else self.unknown]), np.ones(1, np.int64)
        # Unfinished pieces: the node they have reached, their state in the vocabulary, and what came before them.
        at, state, before, number = np.zeros(1, np.int64), np.zeros(1, np.int64), best.copy(), pieces.copy()
        if self.mark is not None:
            at, state, before, number = np.zeros(2, np.int64), np.array([self.mark, 0]), np.append(0.0, before), np.append(0, number)
        depth = 0
        while len(word):
            keys, node = np.unique(node << 8 | data[starts[word] + depth], return_inverse=True)
            parent, byte = keys >> 8, keys & 0xFF
            counts = np.bincount(at, minlength=len(best))
            child, source = _expand(counts[parent], (np.cumsum(counts) - counts)[parent])
            edge = state[source] << 8 | byte[child]
            found = np.minimum(np.searchsorted(self.edges, edge), len(self.edges) - 1)
            alive = self.edges[found] == edge
            child, state, before, number = child[alive], self.targets[found[alive]], before[source[alive]], number[source[alive]]
            total = before + self.scores[state]
            one_more, last = pieces[parent] + 1, best[parent] + self.unknown
            best, pieces = last.copy(), one_more
            np.maximum.at(best, child, total)
            fewest = np.where(best == last, one_more, np.iinfo(np.int64).max)
            top = total == best[child]
            np.minimum.at(fewest, child[top], number[top] + 1)
            pieces = fewest
            at = np.concatenate((child, np.arange(len(keys))))
            order = np.argsort(at, kind="stable")
            at, state = at[order], np.concatenate((state, np.zeros(len(keys), np.int64)))[order]
            before, number = np.concatenate((before, best))[order], np.concatenate((number, pieces))[order]
            depth += 1
            over = ends[word] - starts[word] == depth
            result[word[over]] = pieces[node[over]]
            word, node = word[~over], node[~over]
        return result


def count_tokens(docs: DataFrame, pieces: dict[bytes, float]) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every row of ``docs`` (``doc_id``, ``text``).

    Words are split at white space and keep their case. Null, empty and blank texts count 0; repeated
    rows are counted each; further columns are ignored. The time for a block grows with its longest word.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = UnigramCounter(pieces)
        for batch in batches:
            for first, end, data, bounds in text_blocks(batch, "text", BLOCK_BYTES):
                starts, ends, hashes = split_words(data, bounds, SPACED, fold=False)
                _, one, which = np.unique(hashes, return_index=True, return_inverse=True)
                tokens = np.concatenate(([0], np.cumsum(counter.count(data, starts[one], ends[one])[which])))
                rows = row_starts(bounds, starts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, end - first), pa.array(np.diff(rows), pa.int64()), pa.array(np.diff(tokens[rows]), pa.int64())],
                    ["doc_id", "n_words", "n_tokens"],
                )

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(run, "doc_id long, n_words long, n_tokens long")
