"""How far the sources of each language differ in the words they use.

Terms are counted by sorting pointers, not by hashing: every Arrow batch of texts is one byte buffer, a pointer marks
each word's start, and a multikey quicksort orders the pointers by the text they point at. Equal terms then stand in
one run, and within it by group and document, so the run's breaks give document and source counts. Joins and windows
on the counted terms do the rest, in exact integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut

# Shares are counted in units of one billionth, with this many occurrences added to every term.
UNIT = 1_000_000_000
ADDED = 5

# Parts into which the terms of one language are dealt, and shares that are held at once to compare its sources.
PARTS = 64
HELD = 4_000_000

# A slice of at most this many pointers is sorted by whole words.
SHORT_SLICE = 256

_CODES = np.arange(256)
_LOWER = np.where((_CODES >= 65) & (_CODES <= 90), _CODES + 32, _CODES).astype(np.uint8)
_IN_TERM = ((_LOWER >= 97) & (_LOWER <= 122)) | (_CODES >= 128)
# What an eight-byte key keeps when only so many bytes of the word are left.
_KEPT = np.array([(1 << 64) - (1 << 8 * (8 - n)) for n in range(9)], dtype=np.uint64)


def term_pointers(text: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and document number of every term in ``text``, whose documents begin and end at ``bounds``."""
    inside = _IN_TERM[text]
    fresh = np.zeros(len(text) + 1, dtype=bool)
    fresh[bounds] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | fresh[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | fresh[1:-1]
    at = np.flatnonzero(starts)
    return at, np.flatnonzero(ends) + 1 - at, np.searchsorted(bounds, at, side="right") - 1


def equal_runs(text: np.ndarray, starts: np.ndarray, lengths: np.ndarray, order: np.ndarray) -> list[np.ndarray]:
    """The pointers of ``order`` in runs of equal terms: runs in byte order, pointers within a run in the order given.

    A multikey quicksort whose characters are eight bytes: a slice is split into the pointers below, at and above a
    pivot, and those at it go on with the next eight bytes. ``text`` has eight spare bytes at its end.
    """
    eight = np.ndarray((len(text) - 7,), dtype=">u8", buffer=text, strides=(1,))

    def keys(rows: np.ndarray, depth: int) -> np.ndarray:
        left = np.clip(lengths[rows] - depth, 0, 8)
        return eight[starts[rows] + np.minimum(depth, lengths[rows])].astype(np.uint64) & _KEPT[left]

    whole = text.tobytes()
    runs: list[np.ndarray] = []
    todo = [(order, keys(order, 0), 0)]
    while todo:
        rows, key, depth = todo.pop()
        if key is None:
            runs.append(rows)
        elif len(rows) <= SHORT_SLICE:
            terms = [whole[a:b] for a, b in zip(starts[rows].tolist(), (starts[rows] + lengths[rows]).tolist())]
            by_term = sorted(zip(terms, rows.tolist()), key=itemgetter(0))
            runs.extend(np.array([row for _, row in run]) for _, run in groupby(by_term, key=itemgetter(0)))
        else:
            sample = key[:: max(1, len(key) // 99)]
            pivot = np.partition(sample, len(sample) // 2)[len(sample) // 2]
            below, above = key < pivot, key > pivot
            level = rows[~(below | above)]
            ended = not int(pivot) & 255  # terms hold no zero byte, so one means that the term is over
            todo.append((rows[above], key[above], depth))
            todo.append((level, None if ended else keys(level, depth + 8), depth + 8))
            todo.append((rows[below], key[below], depth))
    return runs


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, source, term, occurrences, docs`` of every batch with columns ``lang, source, text``, none of them null."""
    for batch in batches:
        texts = batch.column("text").cast(pa.large_binary())
        bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[bounds[0] : bounds[-1]]
        starts, lengths, doc = term_pointers(raw, bounds - bounds[0])
        if not len(starts):
            continue
        text = np.concatenate([_LOWER[raw], np.zeros(8, dtype=np.uint8)])
        groups = pa.StructArray.from_arrays([batch.column("lang"), batch.column("source")], ["lang", "source"])
        names = list(dict.fromkeys(pairs := [tuple(g.values()) for g in groups.to_pylist()]))
        number = {name: i for i, name in enumerate(names)}
        group = np.array([number[pair] for pair in pairs])
        # Pointers start out by group and document, and equal ones keep that order.
        first = np.searchsorted(doc, np.arange(len(batch) + 1))
        order = np.concatenate([np.arange(first[d], first[d + 1]) for d in np.argsort(group, kind="stable")])
        runs = equal_runs(text, starts, lengths, order)

        order = np.concatenate(runs)
        run = np.repeat(np.arange(len(runs)), [len(r) for r in runs])
        docs, here = doc[order], group[doc[order]]
        breaks = np.ones(len(order), dtype=bool)
        breaks[1:] = (run[1:] != run[:-1]) | (here[1:] != here[:-1])
        new_doc = breaks.copy()
        new_doc[1:] |= docs[1:] != docs[:-1]
        at = np.flatnonzero(breaks)
        whole, heads = text.tobytes(), np.array([r[0] for r in runs])
        terms = pa.array([whole[a:b] for a, b in zip(starts[heads].tolist(), (starts[heads] + lengths[heads]).tolist())], pa.binary())
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([x[0] for x in names], pa.string()).take(pa.array(here[at])),
                pa.array([x[1] for x in names], pa.string()).take(pa.array(here[at])),
                terms.take(pa.array(run[at])),
                pa.array(np.diff(np.append(at, len(order)))),
                pa.array(np.add.reduceat(new_doc.astype(np.int64), at)),
            ],
            ["lang", "source", "term", "occurrences", "docs"],
        )


def _share(occurrences: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term in whole units; products are decimals, so that no count is too large."""
    above = (occurrences + ADDED).cast("decimal(28,0)") * F.lit(UNIT).cast("decimal(10,0)")
    return F.lit(1).cast("long") + F.call_function("div", above, (total + ADDED * terms).cast("decimal(28,0)"))


def source_distances(terms: pa.Table, sources: pa.Table) -> pa.Table:
    """``lang, lo, hi, value``: for every two sources the summed difference of their shares of ``terms``.

    ``terms`` has the shares ``p`` of terms that a source uses, ``sources`` the share ``absent`` of any other term.
    """
    names = sorted(sources["source"].to_pylist())
    absent = dict(zip(sources["source"].to_pylist(), sources["absent"].to_pylist()))
    coded = terms["term"].combine_chunks().dictionary_encode()
    row, column = coded.indices.to_numpy(), pc.index_in(terms["source"], pa.array(names)).to_numpy()
    order = np.argsort(row, kind="stable")
    row, column, p = row[order], column[order], terms["p"].to_numpy()[order]
    apart = np.zeros((len(names), len(names)), dtype=np.int64)
    step = max(1, HELD // max(1, len(names)))
    for start in range(0, len(coded.dictionary), step):
        here = slice(*np.searchsorted(row, [start, start + step]))
        shares = np.tile(np.array([absent[n] for n in names]), (min(step, len(coded.dictionary) - start), 1))
        shares[row[here] - start, column[here]] = p[here]
        for i in range(len(names)):
            apart[i, i + 1 :] += np.abs(shares[:, i + 1 :] - shares[:, i : i + 1]).sum(axis=0)
    lo, hi = np.triu_indices(len(names), 1)
    names = pa.array(names, pa.string())
    lang = pa.repeat((sources if len(sources) else terms)["lang"][0], len(lo))
    return pa.table({"lang": lang, "lo": names.take(pa.array(lo)), "hi": names.take(pa.array(hi)), "value": apart[lo, hi]})


def source_divergence(docs: DataFrame, least_docs: int = 30, top: int = 50) -> DataFrame:
    """``lang, source, part, item, value, rank``: how each source of a language differs from the others, and in which terms.

    ``docs`` has ``text``, ``lang`` and ``source``; a null counts as an empty text and other columns aren't read. Terms are
    runs of letters A-Z, lower-cased, and of characters beyond ASCII. A language keeps the terms found in at least
    ``least_docs`` of its documents. Rows of part 'pair' compare the source with every other one of its language by the
    summed difference of all kept terms' shares (0 without kept terms); rows of part 'term' are the ``top`` terms that the
    source uses more than its language does. Ranks go by falling value, ties by the item's bytes. Repeated rows count
    each time, and an empty table gives no rows.
    """
    text = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counted = text.mapInArrow(count_terms, "lang string, source string, term binary, occurrences long, docs long")
    # Dealt by term and language once; everything up to the kept terms then stays where it is.
    same_term = Window.partitionBy("term", "lang")
    counted = (
        counted.repartition("term", "lang")
        .groupBy("term", "lang", "source")
        .agg(F.sum("occurrences").alias("n"), F.sum("docs").alias("docs"))
        .withColumns({"docs": F.sum("docs").over(same_term), "lang_n": F.sum("n").over(same_term)})
        .filter(F.col("docs") >= least_docs)
    )
    kept = cut(counted.select("lang", "term", "source", "n", "lang_n"))
    langs = kept.select("lang", "term", "lang_n").distinct().groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = text.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0)
    absent = F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms")))
    groups = cut(groups.withColumn("absent", absent))

    shares = kept.join(groups, ["lang", "source"]).select(
        "lang",
        "source",
        "term",
        _share(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
        _share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("lang_p"),
    )
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = (
        shares.filter("p > lang_p")
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"), F.expr("p - lang_p").alias("value"))
        .withColumn("rank", F.row_number().over(by_value))
        .filter(F.col("rank") <= top)
    )
    # A language's terms are dealt into parts, and each part meets all sources of the language.
    part = F.pmod(F.xxhash64("term"), F.lit(PARTS)).cast("int").alias("part")
    every = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part")
    apart = (
        shares.select("lang", part, "source", "term", "p")
        .groupBy("lang", "part")
        .cogroup(groups.filter("terms > 0").select("lang", every, "source", "absent").groupBy("lang", "part"))
        .applyInArrow(source_distances, "lang string, lo string, hi string, value long")
        .groupBy("lang", "lo", "hi")
        .agg(F.sum("value").alias("value"))
    )
    pairs = (
        groups.select("lang", "source")
        .join(groups.select("lang", F.col("source").alias("item")), "lang")
        .filter("source != item")
        .withColumns({"lo": F.least("source", "item"), "hi": F.greatest("source", "item")})
        .join(apart, ["lang", "lo", "hi"], "left")
        .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
        .withColumn("rank", F.row_number().over(by_value))
    )
    return pairs.unionByName(terms)
