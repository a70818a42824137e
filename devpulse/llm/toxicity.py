"""Severity of toxic language by ordinal (cumulative-link) regression on hashed words and word stems.

One weight per word is shared by all grades; ordered thresholds separate them:
P(severity > k) = sigmoid(score - threshold_k). The labels only say whether a text is toxic, so the
severity of toxic training texts is graded by how many distinct tell-tale words they hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.llm.words import ALNUM, row_starts, span_hashes, split_words, text_blocks

BUCKET_BITS = 20
#: Words also count by their first bytes, which inflected forms of an insult share.
STEM_BYTES = (5, 6, 7)
GRADES = 4


def _features(batch: pa.RecordBatch, useful: np.ndarray | None = None) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, row, bucket) of the distinct words and stems of each row, useful buckets only if given."""
    for first, end, data, bounds in text_blocks(batch, "text"):
        starts, ends, hashes = split_words(data, bounds, ALNUM)
        rows = np.repeat(np.arange(end - first), np.diff(row_starts(bounds, starts)))
        longer = [np.flatnonzero(ends - starts > k) for k in STEM_BYTES]
        stems = span_hashes(data, np.concatenate([starts[own] for own in longer]), np.concatenate([starts[own] + k for k, own in zip(STEM_BYTES, longer, strict=True)]))
        buckets = (np.concatenate((hashes, stems)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
        rows = np.concatenate((rows, *(rows[own] for own in longer)))
        if useful is not None:
            keep = useful[buckets]
            buckets, rows = buckets[keep], rows[keep]
        pairs = np.unique(rows << BUCKET_BITS | buckets)
        yield first, end, pairs >> BUCKET_BITS, pairs & ((1 << BUCKET_BITS) - 1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _best_cut(chance: np.ndarray, toxic: np.ndarray) -> float:
    """The cut between clean and toxic with the best F1 measure, in the middle of the gap around it."""
    order = np.argsort(-chance, kind="stable")
    found = np.cumsum(toxic[order])
    score = 2 * found / (np.arange(1, len(order) + 1) + toxic.sum())
    values = np.append(chance[order], 0.0)
    score[values[:-1] == values[1:]] = 0
    best = int(np.argmax(score))
    return float((values[best] + values[best + 1]) / 2)


@dataclass
class SeverityModel:
    """Word weights by bucket, ascending thresholds between grades, and the least P(severity > 0) of toxic texts."""

    weights: np.ndarray
    thresholds: np.ndarray
    cut: float = 0.5

    @classmethod
    def fit(cls, rows: np.ndarray, buckets: np.ndarray, grades: np.ndarray, least_odds: float = 1.5, decay: float = 1e-5, tolerance: float = 1e-7) -> SeverityModel:
        """Fit to distinct (row, bucket) pairs by gradient descent, until the loss stops falling.

        Words enter if they are more frequent in toxic rows by a factor of exp(``least_odds``) and by
        three standard errors.
        """
        weights = np.zeros(1 << BUCKET_BITS, np.float32)
        levels = np.arange(1, int(grades.max(initial=0)) + 1)
        share = np.array([np.clip((grades >= k).mean(), 1e-6, 1 - 1e-6) for k in levels]) if len(grades) else np.zeros(0)
        thresholds = np.log1p(-share) - np.log(share)
        if not len(levels) or grades.min() > 0:
            return cls(weights, thresholds if len(levels) else np.array([np.inf]))
        toxic = grades > 0
        in_toxic, in_clean = (np.bincount(buckets[own], minlength=len(weights)) + 0.5 for own in (toxic[rows], ~toxic[rows]))
        odds = np.log(in_toxic / (toxic.sum() + 1)) - np.log(in_clean / ((~toxic).sum() + 1))
        score = np.where(odds >= least_odds, odds / np.sqrt(1 / in_toxic + 1 / in_clean), 0)
        chosen = np.flatnonzero(score >= 3)
        place = np.full(len(weights), -1)
        place[chosen] = np.arange(len(chosen))
        kept = place[buckets] >= 0
        rows, columns = rows[kept], place[buckets[kept]]
        above = (grades[:, None] >= levels).astype(float)
        w, t = np.zeros(len(chosen)), thresholds.copy()
        rate, last = 1.0, np.inf

        def loss_at(w: np.ndarray, t: np.ndarray) -> tuple[float, np.ndarray]:
            margin = np.bincount(rows, w[columns], len(grades))[:, None] - t
            return float((np.logaddexp(0, margin) - above * margin).sum() / len(grades) + decay * (w @ w)), _sigmoid(margin) - above

        loss, off = loss_at(w, t)
        while last - loss > tolerance:
            last = loss
            grad_w = np.bincount(columns, off.sum(axis=1)[rows], len(w)) / len(grades) + 2 * decay * w
            grad_t = -off.sum(axis=0) / len(grades)
            rate *= 2
            while True:
                next_w, next_t = w - rate * grad_w, np.maximum.accumulate(t - rate * grad_t)
                loss, next_off = loss_at(next_w, next_t)
                if loss <= last or rate < 1e-9:
                    break
                rate /= 2
            w, t, off = next_w, next_t, next_off
        weights[chosen] = w
        return cls(weights, t, _best_cut(_sigmoid(np.bincount(rows, w[columns], len(grades)) - t[0]), toxic))

    def above(self, rows: np.ndarray, buckets: np.ndarray, n: int) -> np.ndarray:
        """P(severity > k) for each of ``n`` rows and each threshold."""
        return _sigmoid(np.bincount(rows, self.weights[buckets], n)[:, None] - self.thresholds)


def severity_grades(rows: np.ndarray, buckets: np.ndarray, toxic: np.ndarray, grades: int = GRADES) -> np.ndarray:
    """Grade 0 for clean rows; toxic rows get 1 and up, in equal shares, by their tell-tale words.

    A word is tell-tale if it occurs in at least five toxic rows and there 20 times as often as in clean ones.
    """
    in_toxic, in_clean = (np.bincount(buckets[own], minlength=1 << BUCKET_BITS) for own in (toxic[rows], ~toxic[rows]))
    telling = (in_toxic >= 5) & (in_toxic * max((~toxic).sum(), 1) >= 20 * (in_clean + 0.5) * max(toxic.sum(), 1))
    held = np.bincount(rows[telling[buckets]], minlength=len(toxic))
    cuts = np.quantile(held[toxic], np.arange(1, grades - 1) / (grades - 1)) if toxic.any() else np.zeros(0)
    return np.where(toxic, 1 + np.searchsorted(cuts, held, "left"), 0)


def train_severity(docs: DataFrame, labels: DataFrame, most_rows: int = 8_000) -> SeverityModel:
    """Fit a model to documents with a ``toxic`` label (0 or 1).

    At most ``most_rows`` labelled rows are used, chosen by a hash of their id, so the model's cost
    does not grow with the table. Without labelled rows, or without toxic ones, nothing is toxic.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null and toxic is not null")
    sample = labels.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(most_rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, rows, buckets in _features(batch):
                stops = np.searchsorted(rows, np.arange(end - first + 1)).astype(np.int32)
                words = pa.ListArray.from_arrays(pa.array(stops), pa.array(buckets.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column("toxic").slice(first, end - first), words], ["toxic", "words"])

    table = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(sample, "doc_id").select("toxic", "text").mapInArrow(run, "toxic int, words array<int>").toArrow().combine_chunks()
    if not table.num_rows:
        return SeverityModel(np.zeros(1 << BUCKET_BITS, np.float32), np.array([np.inf]))
    words = table.column("words").combine_chunks()
    rows = np.repeat(np.arange(len(words), dtype=np.int32), np.diff(words.offsets.to_numpy()))
    buckets, toxic = words.values.to_numpy(), table.column("toxic").to_numpy() > 0
    return SeverityModel.fit(rows, buckets, severity_grades(rows, buckets, toxic))


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Add ``severity`` (the expected grade) and ``toxic`` (a grade above 0 is as likely as in toxic training texts).

    All columns of ``docs`` are kept, but for others of these two names. Null and empty texts hold no
    words and get the grade of a text without any known word.
    """
    useful = model.weights != 0
    kept = [c for c in docs.columns if c not in ("severity", "toxic")]
    docs = docs.select(*(F.col(f"`{c}`") for c in kept))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), "severity double", "toxic boolean"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            above = [np.zeros((0, len(model.thresholds)))]
            above += [model.above(rows, buckets, end - first) for first, end, rows, buckets in _features(batch, useful)]
            above = np.concatenate(above)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(above.sum(axis=1)), pa.array(above[:, 0] >= model.cut)], [*batch.schema.names, "severity", "toxic"])

    return docs.mapInArrow(run, schema)
