"""Document rates that mix a corpus to target weights of soft domains.

A naive Bayes classifier learned from labelled texts gives every document a
probability for each domain.  Rates say how often a document is drawn.  They
are fitted by projected gradient steps on the squared error between the
expected tokens per domain and their targets, starting from one draw each, and
never fall below zero.  Each step is one sum over the documents; a rate depends
only on the document's probabilities and the few numbers of each step, so no
state is kept between steps.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratings_engine.llm.copies import text_families
from ratings_engine.llm.tables import whole_text
from ratings_engine.operators.joins import bounded_broadcast
from ratings_engine.storage import write_intermediate


def _tokens(text: Column) -> Column:
    """Words in lower case, and the marks after a word as tokens of their own."""
    return F.array_remove(F.split(F.lower(text), r"\s+|(?=\p{Punct})(?<![\p{Punct}\s])"), "")


def _features(tokens: Column) -> Column:
    """The distinct tokens, and one more for how varied they are.

    Natural texts of n tokens have about n^0.9 distinct ones at any length, so the exponent is told.
    """
    distinct = F.array_distinct(tokens)
    varied = F.round(20 * F.log1p(F.greatest(F.size(distinct), F.lit(1)))
                     / F.log1p(F.greatest(F.size(tokens), F.lit(1)))).cast("int")
    return F.array_append(distinct, F.concat(F.lit("varied "), varied.cast("string")))


@dataclass(frozen=True)
class DomainModel:
    """``weights``: per word the log-odds of the word in each domain.

    ``priors``: log-probability of each domain and of a text without telling words in it.
    """

    domains: list[str]
    weights: DataFrame
    priors: list[float]


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str,
                    sample_texts: int = 4_000) -> tuple[DataFrame, dict[str, int]]:
    """About ``sample_texts`` labelled texts of each domain at most, and how many there are of each.

    ``labels`` holds ids with their ``domain``.  The ids are drawn first, by a
    hash, so that only the texts of the sample leave the scan.
    """
    known = write_intermediate(docs.select(id_col).join(labels.select(id_col, "domain"), id_col), "labelled-ids")
    sizes = {r.domain: r["count"] for r in known.groupBy("domain").count().collect()}
    share = F.coalesce(*[F.when(F.col("domain") == d, F.lit(min(1.0, sample_texts / n))) for d, n in sizes.items()],
                       F.lit(1.0))
    drawn = bounded_broadcast(known.where(F.xxhash64(id_col) / F.lit(2.0 ** 64) + 0.5 <= share))
    return docs.select(id_col, "text").join(drawn, id_col).select("text", "domain"), sizes


def fit_domains(labelled: DataFrame, sizes: dict[str, int] | None = None, *, domains: list[str],
                smoothing: float = 1.0, min_weight: float = 2.0, min_deviations: float = 5.0) -> DomainModel:
    """Learns from labelled texts (``text``, ``domain``), a bounded sample where there are many.

    ``sizes`` says how many texts of each domain the sample stands for; by
    default those given.  Domains without any text keep a small prior and no
    words of their own.
    """
    drawn = write_intermediate(
        labelled.where(F.col("domain").isin(domains)).select("domain", whole_text("text").alias("text"))
        .withColumn("text_a", F.xxhash64("text")), "drawn-texts")
    sizes = sizes or {r.domain: r["count"] for r in drawn.groupBy("domain").count().collect()}
    drawn = drawn.dropDuplicates(["domain", "text_a"])
    # Copies would make the words of one text look typical of its domain, so each family counts once.
    sample = write_intermediate(drawn.join(text_families(drawn), "text_a", "left")
                                .withColumn("family", F.coalesce("family", "text_a"))
                                .dropDuplicates(["domain", "family"]).select("domain", "text"), "labelled-texts")
    used = {r.domain: r["count"] for r in sample.groupBy("domain").count().collect()}
    words = sample.select("domain", _tokens(F.col("text")).alias("tokens")).select(
        "domain", F.explode(_features(F.col("tokens"))).alias("word"))
    counts = words.groupBy("word").agg(
        *[F.count_if(F.col("domain") == d).alias(f"c{k}") for k, d in enumerate(domains)])
    # Texts of the domain with the word against those expected if the word told nothing; the
    # same number is added to both, so that rare words weigh little.
    texts = max(1, sum(used.values()))
    everywhere = sum((F.col(f"c{k}") for k in range(len(domains))), F.lit(0))
    expected = [everywhere * (used.get(d, 0) / texts) for d in domains]
    lifts = [F.log((F.col(f"c{k}") + smoothing) / (e + smoothing)) for k, e in enumerate(expected)]
    # Weak words lean with a text's language or topic, all in the same direction, and thousands of rare
    # ones lean by chance, so only words that lean far and for certain are kept.
    far = F.greatest(F.lit(0.0), *[F.abs(w) for w in lifts]) >= min_weight
    certain = F.greatest(F.lit(0.0), *[F.abs(F.col(f"c{k}") - e) / F.sqrt(e + 1)
                                       for k, e in enumerate(expected)]) >= min_deviations
    held = [F.least(F.lit(0.95), everywhere / texts * F.exp(w)) for w in lifts]  # share of texts with the word
    words = bounded_broadcast(counts.where(far & certain).select(
        "word", *[F.log(h / (1 - h)).alias(f"w{k}") for k, h in enumerate(held)],
        *[F.log(1 - h).alias(f"without{k}") for k, h in enumerate(held)]))
    # A text without telling words speaks against the domains that have them.  Words are missing
    # together (in a short text, or one in another language), so this counts half.
    without = words.agg(*[F.coalesce(F.sum(f"without{k}"), F.lit(0.0)) for k in range(len(domains))]).first()
    total = sum(sizes.values()) + len(domains)
    return DomainModel(domains, words.select("word", *[f"w{k}" for k in range(len(domains))]),
                       [float(np.log((sizes.get(d, 0) + 1) / total) + 0.5 * x) for d, x in zip(domains, without)])


def predict_domains(docs: DataFrame, model: DomainModel, keep: list[str], text_col: str = "text") -> DataFrame:
    """``keep`` columns plus ``n_tokens`` (words and marks) and ``p_<domain>``, which sum to 1.

    One row per row of ``docs``.  Texts without words, null ones included, are
    judged like any text without telling words.  ``keep`` columns can't be maps.
    """
    names = model.domains
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*keep).alias("kept"),
                       _tokens(whole_text(text_col)).alias("tokens"))
    # The few telling words are broadcast.  All words of a row are in one task, so they are
    # summed there and one row each is shuffled.
    scored = (rows.select("row", "kept", F.size("tokens").cast("long").alias("n_tokens"),
                          F.explode(_features(F.col("tokens"))).alias("word"))
              .join(model.weights, "word", "left")
              .groupBy("row", "kept", "n_tokens")
              .agg(*[F.coalesce(F.sum(f"w{k}"), F.lit(0.0)).alias(f"s{k}") for k in range(len(names))]))
    scores = [F.col(f"s{k}") + prior for k, prior in enumerate(model.priors)]
    top = F.greatest(*scores) if len(scores) > 1 else scores[0]
    odds = scored.select("kept", "n_tokens", *[F.exp(s - top).alias(f"o{k}") for k, s in enumerate(scores)])
    total = sum((F.col(f"o{k}") for k in range(len(names))), F.lit(0.0))
    return odds.select("kept.*", "n_tokens", *[(F.col(f"o{k}") / total).alias(f"p_{d}") for k, d in enumerate(names)])


def fit_rates(predicted: DataFrame, targets: dict[str, float], total_tokens: float | None = None,
              tolerance: float = 1e-3, max_steps: int = 30) -> DataFrame:
    """``predicted`` plus ``rate``, so that expected tokens per domain are ``targets`` x ``total_tokens``.

    By default the total is chosen so that the domain with the largest target
    keeps the tokens it has.  Steps stop at a relative error of ``tolerance``;
    if the targets can't be met (a domain has no tokens), the closest rates are
    kept.  Documents without tokens have the rate of their probabilities too.
    """
    predicted = write_intermediate(predicted, "domain-probabilities")
    names, k = list(targets), len(targets)
    p = [F.col(f"p_{d}") for d in names]
    tokens = F.col("n_tokens").cast("double")

    def sums(*columns: Column) -> np.ndarray:
        row = predicted.agg(*[F.coalesce(F.sum(c), F.lit(0.0)).alias(f"x{i}") for i, c in enumerate(columns)]).first()
        return np.array([float(x) for x in row])

    gram = sums(*[tokens * a * b for a in p for b in p]).reshape(k, k)
    have = sums(*[tokens * a for a in p])
    largest = max(names, key=targets.get)
    total = total_tokens or have[names.index(largest)] / targets[largest]
    wanted = np.array([targets[d] * total for d in names])
    # Scaled by the inverse Gram matrix, the error has curvature 1, so full steps are safe.
    scale = np.linalg.pinv(gram)
    rate, got = F.lit(1.0), have
    for _ in range(max_steps):
        if np.abs(got - wanted).max() <= tolerance * max(total, 1.0):
            break
        step = scale @ (got - wanted)
        rate = F.greatest(F.lit(0.0), rate - sum((a * float(s) for a, s in zip(p, step)), F.lit(0.0)))
        got = sums(*[tokens * rate * a for a in p])
    return predicted.withColumn("rate", rate)


def left_out(rates: DataFrame, keep: list[str], seed: int = 1) -> DataFrame:
    """Rows that a mix without repeats leaves out: each with one less its rate as the probability.

    The draw is a hash of ``keep``, so reruns choose the same rows.
    """
    place = F.xxhash64(F.lit(seed), *keep) / F.lit(2.0 ** 64) + 0.5
    return rates.where(F.col("rate") <= place).select(*keep)
