"""Language identification: a recurrent network labels every byte, and a document pools its letters' probabilities."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .recurrent import WINDOW, ByteTagger

UNDETERMINED = "und"
# Documents that the network learns from, dealt evenly over the languages, and the windows taken from each.
TRAIN_ROWS = 4000
TRAIN_WINDOWS = 4
ROWS_AT_ONCE = 1024

# Bytes that are letters or parts of them in UTF-8.
LETTER = np.array([chr(b).isalpha() and b < 128 or b >= 128 for b in range(256)])


def has_letter(text: str) -> bool:
    """Whether a text holds a letter; signs such as '²' and '½' are numbers."""
    return any(map(str.isalpha, text))


def text_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts as rows of WINDOW bytes, and each text's number of rows; the last row is filled with 0."""
    rows = np.array([-(-len(t) // WINDOW) for t in texts], dtype=np.int64)
    joined = b"".join(t.ljust(n * WINDOW, b"\0") for t, n in zip(texts, rows.tolist()))
    return np.frombuffer(joined, dtype=np.uint8).reshape(-1, WINDOW), rows


@dataclass
class LanguageModel:
    languages: list[str]
    network: ByteTagger | None

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Mean class probabilities of every text's letters; zeros for a text without any."""
        windows, rows = text_windows(texts)
        sums = np.zeros((len(windows), len(self.languages) + 1))
        for lo in range(0, len(windows), ROWS_AT_ONCE):
            part = windows[lo : lo + ROWS_AT_ONCE]
            letters = LETTER[part].astype(np.float32)
            sums[lo : lo + len(part), :-1] = np.einsum("tcr,rt->rc", self.network.run(part), letters)
            sums[lo : lo + len(part), -1] = letters.sum(axis=1)
        total = np.concatenate([np.zeros((1, sums.shape[1])), np.cumsum(sums, axis=0)])
        ends = np.cumsum(rows)
        pooled = total[ends] - total[ends - rows]
        return pooled[:, :-1] / np.maximum(1, pooled[:, -1:])

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        """``lang`` and ``score`` of each text; UNDETERMINED and 0 without a letter."""
        lang, score = [UNDETERMINED] * len(texts), [0.0] * len(texts)
        told = [i for i, t in enumerate(texts) if t and has_letter(t)] if self.languages else []
        while told:
            # As many texts at a time as hold a few MB.
            some, size = [], 0
            while told and size < 4_000_000:
                some.append(told.pop())
                size += len(texts[some[-1]])
            for i, p in zip(some, self.probabilities([texts[i].encode("utf-8", "replace") for i in some])):
                lang[i], score[i] = self.languages[int(np.argmax(p))], float(min(1.0, p.max()))
        return pd.DataFrame({"lang": lang, "score": score})


def fit_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", rows: int = TRAIN_ROWS) -> LanguageModel:
    """Learn from about ``rows`` of the labelled documents, the same number from every language.

    Rows without a language or text are left out, and copies of a text count once. Which documents and which of their
    windows are taken follows from a hash of the text, so a run can be repeated. Without any labelled row the model knows
    no language.
    """
    text, lang = F.col("_text"), F.col("_lang")
    known = labelled.select(F.col(text_col).alias("_text"), F.col(lang_col).alias("_lang")).filter(lang.isNotNull() & (F.length(text) > 0))
    texts = known.select("_lang", F.xxhash64(text)).distinct()
    counts = {r["_lang"]: r["count"] for r in texts.groupBy("_lang").count().collect()}
    if not counts:
        return LanguageModel([], None)
    languages = sorted(counts)
    share = F.element_at(F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, rows / len(languages) / counts[k]))]), lang)
    places = [F.pmod(F.xxhash64(text, F.lit(i)), F.greatest(F.length(text) - WINDOW, F.lit(1))).cast("int") + 1 for i in range(TRAIN_WINDOWS)]
    taken = known.filter(F.pmod(F.xxhash64(text), F.lit(1_000_000)) < share * 1_000_000).select(
        "_lang", F.array(*[F.substring(text, p, F.lit(WINDOW)) for p in places]).alias("parts")
    ).distinct()
    sample = sorted((r["_lang"], p) for r in taken.collect() for p in r["parts"])
    windows = np.stack([np.frombuffer(p.encode()[:WINDOW].ljust(WINDOW, b"\0"), dtype=np.uint8) for _, p in sample]) if sample else []
    labels = np.array([languages.index(k) for k, _ in sample])
    if not len(labels):
        return LanguageModel([], None)
    return LanguageModel(languages, ByteTagger(len(languages)).fit(windows, labels, LETTER[windows].astype(np.float32)))


def language(text: str | Column, model: LanguageModel) -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1) for a text column, from the whole text."""

    @F.pandas_udf(T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())]))
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in texts:
            yield model.predict(part.tolist())

    return of(text)
