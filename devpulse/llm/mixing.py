"""Mix documents so that each domain gets its target share of tokens.

Documents do not belong to one domain: a classifier taught by a labelled table gives each a
probability per domain. Every document then gets a rate of its own, 0 or more, so that the expected
token totals of the domains come as near to their targets as they can, by least squares. All rates
start at 1 and follow the gradient; a rate that would turn negative becomes 0. A step needs only a few
sums over all documents, and several lengths of it are tried in one pass.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devpulse.llm.storage import Stored

#: Patterns whose counts, relative to the length of a text, describe its make-up.
TRAITS = {"capitals": "[A-Z]+", "symbols": r"[#$%&*!|@=<>{}\\^~]+", "lines": r"\n+"}

#: Lengths tried for each step.
STEP_LENGTHS = [4.0 ** k for k in range(-3, 6)]


def _sum(columns: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, columns)


def describe(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_tokens`` (words split at white space) and ``traits`` of every row."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.regexp_count(text, F.lit(r"\S+")).cast("long")
    counted = docs.select(F.col("doc_id").cast("long").alias("doc_id"), words.alias("n_tokens"), F.length(text).alias("size"), *(F.regexp_count(text, F.lit(p)).alias(name) for name, p in TRAITS.items()))
    share = lambda name: F.log1p(100 * F.col(name) / (F.col("n_tokens") + 1))
    return counted.select("doc_id", "n_tokens", F.array(*(share(name) for name in TRAITS), F.log1p(F.col("size") / (F.col("n_tokens") + 1))).alias("traits"))


def domain_posteriors(described: DataFrame, labelled: DataFrame, domains: list[str], most_rows: int = 20_000) -> DataFrame:
    """Add ``shares``, the probability of each domain, to described documents.

    ``labelled`` holds ``doc_id`` and ``domain``; at most ``most_rows`` of its rows, chosen by a hash of
    the id, teach the classifier. Labels outside ``domains`` are ignored. If fewer than two domains
    have labels, every document belongs to all domains alike.
    """
    n = len(TRAITS) + 1
    place = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1
    sample = labelled.select("doc_id", place.cast("double").alias("label")).where("doc_id is not null and label >= 0").orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most_rows)
    rows = described.join(sample, "doc_id").select("label", *(F.col("traits")[k].alias(f"t{k}") for k in range(n)))
    rows = Stored(VectorAssembler(inputCols=[f"t{k}" for k in range(n)], outputCol="features").transform(rows).select("label", "features"), "mixing-sample").rows
    if rows.select("label").distinct().count() < 2:
        return described.withColumn("shares", F.array(*[F.lit(1 / len(domains))] * len(domains)))
    model = LogisticRegression(family="multinomial", regParam=1e-4, maxIter=10_000).fit(rows)
    scores = [_sum([F.lit(float(bias)), *(F.lit(float(w)) * F.col("traits")[k] for k, w in enumerate(weights))]) for bias, weights in zip(model.interceptVector, model.coefficientMatrix.toArray(), strict=True)]
    scores += [F.lit(-1e3)] * (len(domains) - len(scores))
    scored = described.withColumn("scores", F.array(*scores)).withColumn("top", F.array_max("scores"))
    raised = scored.withColumn("raised", F.transform("scores", lambda s: F.exp(s - F.col("top"))))
    total = _sum([F.col("raised")[k] for k in range(len(domains))])
    return raised.withColumn("shares", F.array(*(F.col("raised")[k] / total for k in range(len(domains))))).select(*described.columns, "shares")


def mixing_rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], tolerance: float = 1e-4, least_gain: float = 3e-4) -> DataFrame:
    """How often to use each document: ``doc_id``, ``n_tokens``, ``shares`` and ``rate``.

    ``targets`` gives each domain's share of all tokens; the total stays as it is. A rate of 1 uses a
    document once, 0 leaves it out. Steps end when totals are within ``tolerance`` of their targets. Where
    no rates meet the targets, as with a domain that no document belongs to, steps end when none lowers
    the squared differences by a share of ``least_gain``; a few documents may then get high rates. Null
    and empty texts have no tokens and keep a rate; repeated rows are rated each; an empty table gives an
    empty result.
    """
    domains = list(targets)
    share = np.array([targets[d] for d in domains]) / sum(targets.values())
    rows = Stored(domain_posteriors(Stored(describe(docs), "traits").rows, labelled, domains), "shares").rows
    return _fitted(rows, share, tolerance, least_gain).select("doc_id", "n_tokens", "shares", "rate")


def _fitted(rows: DataFrame, share: np.ndarray, tolerance: float, least_gain: float) -> DataFrame:
    """Add ``rate`` to rows with ``n_tokens`` and ``shares``, by projected-gradient steps.

    The gradient of a document's rate is the sum of its probabilities times the domains' differences from
    their targets. Overlapping domains make plain steps slow, so differences are also tried after undoing
    the overlap among the documents in use.
    """
    part = [F.col("shares")[k] for k in range(len(share))]
    tokens, rate = F.col("n_tokens"), F.col("rate")
    rows = rows.withColumn("rate", F.lit(1.0))
    used = F.when(rate > 0, tokens).otherwise(0)
    while True:
        sums = rows.agg(F.sum(tokens), *(F.sum(tokens * rate * p) for p in part), *(F.sum(used * p * q) for p in part for q in part)).first()
        if not sums[0]:
            return rows
        means = np.array(sums[1:]) / sums[0]
        gap, overlap = means[:len(part)] - share, means[len(part):].reshape(len(part), -1)
        if np.abs(gap).max() < tolerance:
            return rows
        slopes = np.linalg.pinv(overlap, rcond=1e-9, hermitian=True) @ gap, gap / (np.trace(overlap) or 1)
        tried = [F.greatest(F.lit(0.0), rate - _sum([p * float(length * s) for p, s in zip(part, slope, strict=True)])) for slope in slopes for length in STEP_LENGTHS]
        found = np.array(rows.agg(*(F.sum(tokens * new * p) for new in tried for p in part)).first()).reshape(len(tried), -1) / sums[0]
        errors = ((found - share) ** 2).sum(axis=1)
        best = int(np.argmin(errors))
        if errors[best] > (1 - least_gain) * (gap @ gap):
            return rows
        rows = rows.withColumn("rate", tried[best])


def apply_rates(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """``docs`` with each row repeated by its rate: the whole part always, one more by a hash of the id.

    Rows that share an id take the greatest of its rates; rows without an id or rate are used once.
    """
    chance = F.pmod(F.xxhash64("doc_id", F.lit("mixing")), F.lit(1_000_000)) / 1_000_000
    copies = rates.groupBy("doc_id").agg(F.max("rate").alias("rate")).select("doc_id", F.floor(F.col("rate") + chance).cast("int").alias("copies_"))
    joined = docs.join(copies, "doc_id", "left").withColumn("copy_", F.explode(F.array_repeat(F.lit(1), F.coalesce("copies_", F.lit(1)))))
    return joined.select(*(F.col(f"`{c}`") for c in docs.columns))
