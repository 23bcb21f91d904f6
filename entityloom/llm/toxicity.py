"""Toxicity scores from boosted trees over dense text features, calibrated by isotonic regression.

A lexicon is learned first: words and word stems far more common in toxic than in other labelled documents. Features
then say how densely a text uses it, how often beside a second-person word, and how the text is written. Trees and
calibration are fitted on separate parts of the labelled rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut

# Labelled documents that the lexicon and the model learn from, at most about this many.
TRAIN_ROWS = 20_000
# Terms of the lexicon at most, those in most toxic documents first.
LEXICON_TERMS = 5_000
STEMS = (4, 5, 6)

# Second-person words of the languages that the corpus is written in.
SECOND_PERSON = ["you", "your", "yours", "tu", "toi", "ton", "vous", "votre", "du", "dich", "dir", "dein", "ihr", "te", "usted", "vosotros"]
NEAR_CHARS = 40

_CODES = np.arange(256)
_LETTER = ((_CODES | 32) >= 97) & ((_CODES | 32) <= 122) | (_CODES >= 128)
_MASKING = np.isin(_CODES, np.frombuffer(b"0123456789@$*!#%&+_", dtype=np.uint8))


class TextFeatures:
    """Dense features of whole texts for a lexicon of (term, is a stem, weight)."""

    def __init__(self, lexicon: list[tuple[str, bool, float]]):
        import ahocorasick

        self.terms = ahocorasick.Automaton()
        entries: dict[str, list] = {w: [0.0, False, True] for w in SECOND_PERSON}
        for term, stem, weight in lexicon:
            entries[term] = [weight, stem, False]
        for term, (weight, stem, person) in entries.items():
            self.terms.add_word(term, (len(term), weight, stem, person, term))
        self.terms.make_automaton()

    def of(self, text: str | None) -> list[float]:
        text = text or ""
        codes = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
        counts = np.bincount(codes, minlength=256)
        size = max(1, len(codes))
        words = 1 + int(counts[[9, 10, 32]].sum())
        letter, masking = _LETTER[codes], _MASKING[codes]
        masked = int((letter[:-2] & masking[1:-1] & letter[2:]).sum()) if len(codes) > 2 else 0

        low, hits, weight, distinct, persons, places = text.lower(), 0, 0.0, set(), [], []
        for end, (length, value, stem, person, term) in self.terms.iter(low):
            start = end - length + 1
            if start and low[start - 1].isalpha() or not stem and low[end + 1 : end + 2].isalpha():
                continue
            if person:
                persons.append(start)
            else:
                hits, weight = hits + 1, weight + value
                distinct.add(term)
                places.append(start)
        near = 0
        if persons and places:
            at = np.searchsorted(persons, places)
            line = np.array([-math.inf, *persons, math.inf])
            near = int((np.minimum(np.array(places) - line[at], line[at + 1] - np.array(places)) <= NEAR_CHARS).sum())
        return [
            math.log1p(hits),
            hits / words,
            weight / words,
            math.log1p(len(distinct)),
            near / words,
            float(counts[65:91].sum()) / size,
            float(counts[[33, 63]].sum()) / size,
            float(counts[33:48].sum() + counts[58:65].sum()) / size,
            masked / words,
            math.log(size),
        ]

    def column(self, text: str | Column) -> Column:
        @F.pandas_udf("array<double>")
        def features(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for part in texts:
                yield pd.Series([self.of(t) for t in part])

        return features(text)

    def __reduce__(self):
        # The automaton is built anew where it is needed; only the terms travel.
        return TextFeatures, ([(k, v[2], v[1]) for k, v in self.terms.items() if not v[3]],)


def learn_lexicon(labelled: DataFrame, most: int = LEXICON_TERMS) -> list[tuple[str, bool, float]]:
    """Words and stems whose share of the toxic documents of ``labelled`` (text, toxic) is far above that of the others."""
    # A word's terms: itself, and its first letters marked as a stem.
    terms = lambda w: F.array(F.concat(w, F.lit("$")), *[F.when(F.length(w) >= n, F.substring(w, 1, n)) for n in STEMS])
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}{3,40})"), F.lit(1)))
    told = labelled.select("toxic", F.explode(F.array_distinct(F.array_compact(F.flatten(F.transform(words, terms))))).alias("term"))
    totals = labelled.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    toxic, clean = totals[0] or 0, totals[1] or 0
    odds = F.log((F.col("t") + 0.5) / (toxic + 1)) - F.log((F.col("n") + 0.5) / (clean + 1))
    rows = (
        told.groupBy("term").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("n"))
        .filter(F.col("t") >= max(3, 0.002 * toxic)).select("term", "t", odds.alias("odds")).filter(F.col("odds") > math.log(15))
        .orderBy(F.desc("t"), "term").limit(most).collect()
    )
    return [(r["term"].rstrip("$"), not r["term"].endswith("$"), r["odds"]) for r in reversed(rows)]


@dataclass
class ToxicityModel:
    features: TextFeatures
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    base_rate: float

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """``row`` (a struct of all columns of ``docs``) and ``score`` (0 to 1) for every row."""
        row = F.struct(*[docs[c] for c in docs.columns]).alias("row")
        if self.trees is None:
            return docs.select(row, F.lit(self.base_rate).alias("score"))
        given = docs.select(row, array_to_vector(self.features.column(docs[text_col])).alias("features"))
        raw = self.trees.transform(given).select("row", vector_to_array("probability")[1].alias("raw"))
        return self.calibration.transform(raw).select("row", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "calibrated")).alias("score"))


def fit_toxicity_model(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", rows: int = TRAIN_ROWS) -> ToxicityModel:
    """Learn from about ``rows`` of the labelled documents at most, chosen by a hash of their text.

    Rows with a null label are left out, and copies of a text with the same label count once. A null text is an empty one.
    The lexicon holds at most LEXICON_TERMS terms, those in most toxic documents. Without rows of both labels every score is the share of toxic rows (0 for none).
    """
    known = labelled.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.col(label_col).cast("int").alias("toxic")).filter("toxic in (0, 1)")
    # Copies count here, as telling them apart would move all texts: with many copies, fewer than ``rows`` texts are taken.
    total = known.count()
    part = F.pmod(F.xxhash64("text"), F.lit(1_000_000))
    sample = cut(known.filter(part < int(min(1.0, rows / max(1, total)) * 1_000_000)).distinct())
    toxic, taken = sample.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    if not 0 < toxic < taken:
        return ToxicityModel(TextFeatures([]), None, None, toxic / max(1, taken))
    # The lexicon comes from other documents than trees and calibration, where its terms would look too good.
    third = F.pmod(F.xxhash64("text", F.lit(1)), F.lit(3))
    features = TextFeatures(learn_lexicon(sample.filter(third == 0)))
    given = cut(sample.select("toxic", third.alias("third"), features.column("text").alias("given"))).withColumn("features", array_to_vector("given"))
    fit_on, calibrate_on = given.filter("third != 2"), given.filter("third != 0")
    trees = GBTClassifier(labelCol="toxic", maxIter=20, maxDepth=3, stepSize=0.3, minInstancesPerNode=5, seed=7).fit(fit_on)
    raw = trees.transform(calibrate_on).select("toxic", vector_to_array("probability")[1].alias("raw"))
    # Equal scores are one weighted row each: few features leave many texts with the same one.
    weighed = raw.groupBy("raw", "toxic").agg(F.count("*").cast("double").alias("weight"))
    calibration = IsotonicRegression(featuresCol="raw", labelCol="toxic", predictionCol="calibrated", weightCol="weight").fit(weighed)
    return ToxicityModel(features, trees, calibration, toxic / taken)
