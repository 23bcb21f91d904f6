"""Mixing documents to target weights of domains that each document belongs to softly, in built-in functions only.

A classifier learned from a labelled table gives every document a posterior over domains. Document rates, how often each
one is used, then start at one and follow the projected gradient of the squared misses between expected and targeted
tokens of the domains. The driver sees sums per domain only.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut

TOLERANCE = 1e-4
# Gradient steps between two looks at whether they still help, after which the rates are written down.
STEPS_AT_ONCE = 30
# A miss that such a run of steps leaves above this share of itself is as small as it gets.
STALLED = 0.9


def text_measures(text: str | Column) -> tuple[Column, Column]:
    """The number of words of a text, and an array of measures of how it is written."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))
    without = lambda drop: F.length(F.translate(text, drop, ""))
    words = F.split(text, r"\s+")
    return F.size(words).cast("long"), F.array(
        F.log(size),
        1 - without(string.ascii_uppercase) / size,
        1 - without(string.punctuation + string.digits) / size,
        F.size(F.array_distinct(words)) / F.size(words),
        F.log(size / F.size(words)),
    )


def learn_domains(measured: DataFrame) -> list[tuple]:
    """(domain, share, means, deviations) of every domain in ``measured`` (domain, measures), by its rows' moments."""
    n = measured.select(F.size("measures").alias("n")).agg(F.max("n")).first()[0] or 0
    at = [F.col("measures")[i] for i in range(n)]
    rows = measured.groupBy("domain").agg(F.count("*").alias("n"), F.array(*map(F.avg, at)).alias("mean"), F.array(*map(F.stddev_pop, at)).alias("sd"))
    found = sorted(tuple(r) for r in rows.collect())
    total = sum(r[1] for r in found)
    return [(d, c / total, mean, [max(s, 0.01) for s in sd]) for d, c, mean, sd in found]


def posterior(measures: str, domains: list[tuple]) -> Column:
    """The probabilities of the domains, in their order, given an array of measures taken as independent normals."""
    logs = F.array(
        *[
            F.lit(math.log(share)) - sum(F.pow((F.col(measures)[i] - m) / s, 2) / 2 + math.log(s) for i, (m, s) in enumerate(zip(mean, sd)))
            for _, share, mean, sd in domains
        ]
    )
    # Against the likeliest, so that no exponential overflows.
    scaled = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    return F.transform(scaled, lambda x: x / F.aggregate(scaled, F.lit(0.0), lambda a, b: a + b))


def fit_rates(soft: DataFrame, targets: list[float], total: float | None = None) -> tuple[DataFrame, list[float], list[float]]:
    """``soft`` (tokens, p) with each document's ``rate``, and the tokens of every domain that were wanted and reached.

    ``targets`` are the domains' wanted shares. ``total`` is the wanted number of tokens, by default the most that needs no
    domain to be repeated. Misses count relative to a domain's own tokens, for which a step of one always descends. The
    steps end when the largest miss is within TOLERANCE of the total, or when they no longer make it smaller, as when
    domains overlap too much to be told apart.
    """
    k = range(len(targets))
    sums = lambda rows, rate: [float(x) for x in rows.agg(*[F.coalesce(F.sum(F.col("tokens") * rate * F.col("p")[d]), F.lit(0.0)) for d in k]).first()]
    rated = soft.withColumn("rate", F.lit(1.0))
    own = sums(rated, F.col("rate"))
    scale = sum(t for t, x in zip(targets, own) if x > 0) or 1.0
    shares = [t / scale if x > 0 else 0.0 for t, x in zip(targets, own)]
    if total is None:
        total = min((x / t for t, x in zip(shares, own) if t > 0), default=0.0)
    wanted, now = [t * total for t in shares], own
    miss = lambda: max((abs(a - b) for a, b in zip(now, wanted)), default=0.0)
    close, before = TOLERANCE * max(total, 1), math.inf
    while close < miss() <= STALLED * before:
        before, steps = miss(), []
        while len(steps) < STEPS_AT_ONCE and miss() > close:
            steps.append([(a - b) / x if x > 0 else 0.0 for a, b, x in zip(now, wanted, own)])
            now = sums(rated, rate_after(steps))
        rated = cut(rated.withColumn("rate", rate_after(steps)))
    return rated, wanted, now


def rate_after(steps: list[list[float]], p: str = "p", rate: str = "rate") -> Column:
    """A document's rate after more gradient steps: each is followed by a projection onto rates of zero and more."""
    line = F.array(*[F.array(*[F.lit(float(x)) for x in step]) for step in steps])
    slope = lambda step: F.aggregate(F.zip_with(F.col(p), step, lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
    return F.aggregate(line, F.col(rate), lambda now, step: F.greatest(F.lit(0.0), now - slope(step)))


def document_rates(
    docs: DataFrame, labelled: DataFrame, targets: dict[str, float], total: float | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, text_hash, tokens, domain, p, rate, copies, wanted, reached`` for every row of ``docs``.

    ``labelled`` has ``id_col`` and ``domain``; rows with a null or untargeted domain are left out. ``domain`` is a document's
    likeliest, ``p`` maps domains to probabilities. ``copies`` is the rate rounded up or down by a hash of id and text, so that
    the expected number is the rate. ``wanted`` and ``reached`` map the domains to tokens, the same in every row: where they
    differ, the domains overlap too much for the targets. Tokens are counted as words. A null text is an empty one. Without any labelled
    document every rate is one.
    """
    measures = text_measures(F.col(text_col))
    rows = cut(docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), measures[0].alias("tokens"), measures[1].alias("measures")))
    marks = labelled.select(F.col(id_col).alias("marked"), "domain").filter(F.col("domain").isin(list(targets)))
    domains = learn_domains(rows.join(marks, F.col("doc_id") == F.col("marked")))
    if not domains:
        none = F.lit(None).cast("map<string,double>")
        return rows.select(
            "doc_id", "text_hash", "tokens", F.lit(None).cast("string").alias("domain"), none.alias("p"),
            F.lit(1.0).alias("rate"), F.lit(1).alias("copies"), none.alias("wanted"), none.alias("reached"),
        )
    soft = cut(rows.select("doc_id", "text_hash", "tokens", posterior("measures", domains).alias("p")))
    rated, wanted, reached = fit_rates(soft, [targets[d[0]] for d in domains], total)
    names = F.array(*[F.lit(d[0]) for d in domains])
    chance = F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(1_000_000)) / 1_000_000
    tokens = lambda sums: F.map_from_arrays(names, F.array(*map(F.lit, sums)))
    return rated.select(
        "doc_id",
        "text_hash",
        "tokens",
        F.get(names, (F.array_position("p", F.array_max("p")) - 1).cast("int")).alias("domain"),
        F.map_from_arrays(names, "p").alias("p"),
        "rate",
        F.floor(F.col("rate") + chance).cast("int").alias("copies"),
        tokens(wanted).alias("wanted"),
        tokens(reached).alias("reached"),
    )


def mix_documents(
    docs: DataFrame, labelled: DataFrame, targets: dict[str, float], total: float | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with every row as often as its rate says, so that the domains' tokens come near their targets."""
    rates = document_rates(docs, labelled, targets, total, id_col, text_col).filter("copies != 1")
    rates = rates.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("copies").alias("_copies")).distinct()
    joined = docs.join(rates, docs[id_col].eqNullSafe(F.col("_id")) & (F.xxhash64(docs[text_col]) == F.col("_hash")), "left")
    times = F.coalesce("_copies", F.lit(1))
    kept = joined.filter(times > 0)
    return kept.withColumn("_copy", F.explode(F.sequence(F.lit(1), times))).select(*[docs[c] for c in docs.columns])
