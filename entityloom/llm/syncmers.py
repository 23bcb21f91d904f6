"""Document fingerprints from closed syncmers, in built-in functions only.

A k-mer is a run of K words and its inner substrings are runs of S words. A k-mer is an anchor when the inner
substring with the smallest hash is its first or its last. That depends on the k-mer alone, not on its surroundings, so
a passage keeps its anchors wherever it stands, and anchors of two texts can be matched by position.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

K, S = 5, 2

# Thai to Myanmar, Khmer, and the East Asian scripts: written without spaces, so each character is a word.
_UNSPACED = r"\u0e00-\u109f\u1780-\u17ff\u2e80-\u9fff"


def text_words(text: Column) -> Column:
    """The words of a text between white space, and single characters of scripts that are written without spaces."""
    single = F.regexp_extract_all(text, F.lit(rf"([{_UNSPACED}]|[^\s{_UNSPACED}]+)"), F.lit(1))
    return F.when(text.rlike(f"[{_UNSPACED}]"), single).otherwise(F.split(text, r"\s+"))


def _let(value: Column, body) -> Column:
    """``body`` of ``value``, which is computed once however often the body uses it and wherever filters move it."""
    return F.transform(F.array(value), body)[0]


def anchors_of(text: str | Column) -> Column:
    """The anchors of a text: an array of ``position`` (in words, from 1) and ``value`` (a hash).

    A text without an anchor (any of fewer than K words, some of up to K + 1) is one as a whole, also when it is null or empty.
    """
    text = F.col(text) if isinstance(text, str) else text
    last = K - S
    at = lambda array, i, n: F.get(array, i + F.lit(n - 1))

    def chosen(words: Column, inner: Column) -> Column:
        edge = lambda i: F.least(*[at(inner, i, n) for n in range(last + 1)]).isin(at(inner, i, 0), at(inner, i, last))
        value = lambda i: F.xxhash64(at(inner, i, 0), at(inner, i, S), at(words, i, K - 1))
        starts = F.filter(F.sequence(F.lit(1), F.size(words) - K + 1), edge)
        return F.transform(starts, lambda i: F.struct(i.alias("position"), value(i).alias("value")))

    def found(words: Column) -> Column:
        whole = F.array(F.struct(F.lit(1).alias("position"), F.xxhash64(words).alias("value")))
        inner = F.zip_with(words, F.slice(words, S, F.size(words)), lambda a, b: F.xxhash64(a, b))
        some = F.when(F.size(words) >= K, _let(inner, lambda i: chosen(words, i)))
        return _let(some, lambda a: F.when(F.size(a) > 0, a).otherwise(whole))

    return _let(F.transform(text_words(F.coalesce(text, F.lit(""))), lambda w: F.xxhash64(w)), found)


def _links(anchors: Column) -> Column:
    """One number for each anchor: its value, the value before it and the words between them; copies are counted through."""
    before = lambda i: F.get(anchors, i - 1)
    link = lambda a, i: F.xxhash64(before(i)["value"], a["value"], a["position"] - before(i)["position"])

    def counted(links: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(links) - 1), lambda i: ~F.get(links, i).eqNullSafe(F.get(links, i - 1)))
        copies = lambda start, end: F.transform(F.slice(links, start + 1, end - start), lambda link, n: F.xxhash64(link, n))
        return _let(starts, lambda s: F.flatten(F.transform(s, lambda start, n: copies(start, F.coalesce(F.get(s, n + 1), F.size(links))))))

    links = F.transform(anchors, link)
    return _let(links, lambda l: F.when(F.size(F.array_distinct(l)) == F.size(l), F.transform(l, lambda x: F.xxhash64(x, F.lit(0)))).otherwise(_let(F.sort_array(l), counted)))


def fingerprint(text: str | Column) -> Column:
    """``digest``, 32 hex digits over all anchors and their positions, and ``links``, all anchors as ``likeness`` compares them."""
    half = lambda anchors, seed: F.lower(F.lpad(F.hex(F.xxhash64(F.lit(seed), anchors)), 16, "0"))
    return _let(anchors_of(text), lambda a: F.struct(F.concat(half(a, 0), half(a, 1)).alias("digest"), _links(a).alias("links")))


def likeness(a: str | Column, b: str | Column) -> Column:
    """Share of common anchors among all anchors of two texts, 0 to 1, from their ``links``.

    An anchor is common when the other text has it at the same distance behind the same anchor. So a passage counts
    wherever it stands, and words that only occur in both texts do not.
    """
    a, b = (F.col(c) if isinstance(c, str) else c for c in (a, b))
    common = F.size(F.array_intersect(a, b))
    return common / (F.size(a) + F.size(b) - common)
