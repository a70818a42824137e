"""Judge URLs by site rules, and by the words in their host names where no rule fits.

Host names join words without blanks. A unigram language model and Viterbi's algorithm split them;
multinomial naive Bayes then scores the words of host and path.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Verdict, host and path of site rules. A rule fits the host and its subdomains below the path.
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
#: Words that mark a host as unwanted; pages on such hosts are the examples that teach the classifier.
UNWANTED = ("adult", "ads", "bet", "bets", "casino", "escort", "gambling", "malware", "phishing", "pills", "poker", "porn", "sex", "spam", "viagra", "warez", "xxx")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LONGEST_WORD = 24
BUCKETS = 1 << 16
#: What every word counts in both classes before any example.
SMOOTHING = 0.01


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, question mark or hash, in lower-case ASCII."""
    return F.coalesce(F.translate(F.regexp_extract(url, PARTS, 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str, str]] = RULES) -> Column:
    """The longest rule that fits, as a struct of ``verdict`` and ``rule``; null if none does."""
    chosen = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, name, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        chosen = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(name + start).alias("rule"))).otherwise(chosen)
    return chosen


@dataclass
class WordModel:
    """Log-probabilities of words; unknown ones get less likely with every letter."""

    words: dict[str, float]
    total: float

    @classmethod
    def fit(cls, texts: DataFrame, column: str, known: tuple[str, ...] = UNWANTED, most_words: int = 50_000) -> WordModel:
        """Count the words of all rows of an HTML column; the ``most_words`` most frequent make the model."""
        plain = F.regexp_replace(F.lower(F.col(column)), r"(?s)<(script|style)\b.*?</\1>|<[^>]*>", " ")
        words = texts.select(F.explode(F.regexp_extract_all(plain, F.lit(r"\b([a-z]{2,%d})\b" % LONGEST_WORD), 1)).alias("word"))
        top = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(most_words).collect()
        counts = {r[0]: r[1] for r in top}
        usual = sorted(counts.values())[len(counts) // 2] if counts else 1
        counts |= {word: max(counts.get(word, 0), usual) for word in known}
        total = float(sum(counts.values()))
        return cls({word: float(np.log(n / total)) for word, n in counts.items()}, total)

    def split(self, name: str) -> list[str]:
        """The likeliest words of a run of letters."""
        best = [(0.0, 0)]
        for end in range(1, len(name) + 1):
            best.append(max((best[k][0] + self._score(name[k:end]), k) for k in range(max(0, end - LONGEST_WORD), end)))
        words, end = [], len(name)
        while end:
            words.append(name[best[end][1]:end])
            end = best[end][1]
        return words[::-1]

    def _score(self, word: str) -> float:
        known = self.words.get(word)
        return -np.log(self.total) - 2.3 * len(word) if known is None else known


def url_tokens(pages: DataFrame, model: WordModel) -> DataFrame:
    """Add ``host_words`` and ``path_words`` to rows with ``host`` and ``path``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts = batch.column("host").dictionary_encode()
            split = [[w for run in re.findall("[a-z]+", host) for w in model.split(run)] for host in hosts.dictionary.to_pylist()]
            words = pa.array(split, pa.list_(pa.string())).take(hosts.indices)
            paths = [[w if w.isalpha() else "0" for w in re.findall("[a-z]+|[0-9]+", path.lower())] for path in batch.column("path").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, words, pa.array(paths, pa.list_(pa.string()))], [*batch.schema.names, "host_words", "path_words"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema), "host_words array<string>, path_words array<string>"])
    return pages.mapInArrow(run, schema)


def _buckets() -> Column:
    """Host and path words by hashed bucket, kept apart."""
    bucket = lambda part: lambda word: F.pmod(F.xxhash64(F.lit(part), word), F.lit(BUCKETS)).cast("int")
    return F.concat(F.transform("host_words", bucket("host")), F.transform("path_words", bucket("path")))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES, unwanted: tuple[str, ...] = UNWANTED) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` of every row of ``pages``.

    ``pages`` has ``page_id``, ``url`` and ``html``; the latter teaches the word model. The longest
    fitting rule decides. Else the classifier does: it blocks where ``score``, the log-odds of an
    unwanted host, is above 0. URLs that are null or lack ``://`` have an empty host and path and are
    allowed unless such pages are mostly unwanted. Repeated rows are judged each; an empty table gives
    an empty result.
    """
    model = WordModel.fit(pages, "html", unwanted)
    url = F.col("url").cast("string")
    parsed = pages.select(F.col("page_id").cast("long").alias("page_id"), url_host(url).alias("host"), url_path(url).alias("path"))
    tokens = url_tokens(parsed, model).withColumn("bucket", _buckets())
    bad = F.arrays_overlap("host_words", F.array(*map(F.lit, unwanted)))
    counted = tokens.select(F.coalesce(bad, F.lit(False)).alias("bad"), F.explode(F.concat("bucket", F.array(F.lit(-1)))).alias("bucket"))
    weights = np.full((2, BUCKETS + 1), SMOOTHING)
    for is_bad, bucket, n in counted.groupBy("bad", "bucket").count().toLocalIterator():
        weights[int(is_bad), bucket] += n
    prior = float(np.log(weights[1, -1] / weights[0, -1]))
    seen = weights[:, :-1].sum(axis=0) > 2 * SMOOTHING
    share = np.log(weights[:, :-1]) - np.log(weights[:, :-1][:, seen].sum(axis=1, keepdims=True) + SMOOTHING)
    odds = share[1] - share[0]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("bucket")
            sums = np.concatenate(([0.0], np.cumsum(odds[lists.flatten().to_numpy()])))
            ends = np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy())))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("page_id", "host", "path")), pa.array(prior + np.diff(sums[ends]))], ["page_id", "host", "path", "score"])

    scored = tokens.select("page_id", "host", "path", "bucket").mapInArrow(score, "page_id long, host string, path string, score double")
    judged = scored.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    method = F.when(F.col("score") > 0, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", method).alias("verdict"), "score")
