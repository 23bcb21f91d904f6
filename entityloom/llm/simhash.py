"""Near-duplicate documents by SimHash, linked through covering locality-sensitive hashing.

A fingerprint's bit is set when more than half of the text's word shingles have it set in their hash. Two documents
are linked when their fingerprints differ in at most ``radius`` bits, and groups are the connected components.

Candidates come from 2^(radius+1) - 1 tables. Every bit position has a non-zero code word of radius+1 bits, and
table v keeps the positions whose code word has odd overlap with v. The code words of any ``radius`` positions span
less than the whole space, so some v is orthogonal to all of them: that table drops every differing bit, and the pair
meets there. No pair within the radius is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut
from .components import connected_components

# Fingerprints of one table entry that are compared in one task; larger entries are dealt into blocks of this size.
BLOCK = 2048

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def text_fingerprint(text: str | None, width: int = 3) -> int:
    """Signed 64-bit SimHash of a text's word shingles; 0 for a text without words."""
    from xxhash import xxh64_digest

    # bytes.lower() and bytes.split() touch exactly A-Z, and split at exactly space and \x09-\x0D.
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)))) if len(words) >= width else [b" ".join(words)]
    hashes = np.frombuffer(b"".join(map(xxh64_digest, shingles, repeat(42))), dtype=np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(hashes[:, k], minlength=256) @ _BITS for k in range(8)])
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprint(text: str | Column, width: int = 3) -> Column:
    """The SimHash of a text column as a long."""

    @F.pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield pd.Series([text_fingerprint(t, width) for t in part], dtype="int64")

    return of(text)


def covering_masks(radius: int, bits: int = 64) -> list[int]:
    """Signed masks such that any ``radius`` bit positions are all dropped by at least one mask."""
    codes = 2 ** (radius + 1) - 1
    masks = []
    for table in range(1, codes + 1):
        mask = sum(1 << i for i in range(bits) if ((1 + i % codes) & table).bit_count() & 1)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return masks


def spanning_links(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links of at most ``radius`` bits that connect whatever all such links among ``values`` connect."""
    links, rest = [], np.unique(np.asarray(values, dtype=np.int64))
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            near = np.bitwise_count((rest ^ at).view(np.uint64)) <= radius
            if near.any():
                found = rest[near]
                links.extend((int(at), int(x)) for x in found)
                reached.extend(found)
                rest = rest[~near]
    return links


def near_links(values: DataFrame, radius: int = 3, block: int = BLOCK) -> DataFrame:
    """Links ``a, b`` between the distinct longs of ``values`` (one column) that differ in at most ``radius`` bits.

    Not every link is returned, but enough of them to connect all that are linked. A table entry with more than
    ``block`` members is dealt into blocks, and each pair of blocks is compared in a task of its own.
    """
    masks = F.array(*[F.lit(m) for m in covering_masks(radius)])
    name = values.columns[0]
    entries = values.select(F.col(name).alias("fp"), F.posexplode(masks).alias("tab", "mask")).select(
        "fp", "tab", F.col("fp").bitwiseAND(F.col("mask")).alias("key")
    )
    shared = entries.groupBy("tab", "key").count().filter("count > 1")
    parts = F.ceil(F.col("count") / block)
    own = F.pmod(F.xxhash64("fp"), parts)
    other = F.explode(F.when(parts == 1, F.array(F.lit(0).cast("long"))).otherwise(F.sequence(F.lit(0).cast("long"), parts - 1)))
    groups = (
        entries.join(shared, ["tab", "key"])
        .select("tab", "key", "fp", parts.alias("parts"), own.alias("own"), other.alias("other"))
        .filter("parts = 1 or own != other")
        .groupBy("tab", "key", F.least("own", "other").alias("lo"), F.greatest("own", "other").alias("hi"))
        .agg(F.collect_list("fp").alias("fps"))
    )

    @F.pandas_udf("array<struct<a: long, b: long>>")
    def links(parts: pd.Series) -> pd.Series:
        return pd.Series([[{"a": a, "b": b} for a, b in spanning_links(p, radius)] for p in parts])

    return groups.select(F.explode(links("fps")).alias("x")).select("x.a", "x.b").distinct()


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3, radius: int = 3
) -> DataFrame:
    """One row per row of ``docs``: its id, ``text_hash``, ``fingerprint``, ``component`` and ``component_id``.

    ``component`` is the smallest fingerprint of the row's group.
    ``component_id`` is the smallest id in the row's group, null when no row of the group has an id. A null text is
    an empty one, and texts without words share fingerprint 0. Equal fingerprints are linked once, not pairwise, so a
    group of copies costs no more than its rows. Other columns of ``docs`` are not read.
    """
    prints = cut(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.xxhash64(text_col).alias("text_hash"),
            fingerprint(F.col(text_col), width).alias("fingerprint"),
        )
    )
    classes = cut(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(near_links(classes.select("fingerprint"), radius))
    joined = classes.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    least = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = joined.join(least, "component").select("fingerprint", "component", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "text_hash", "fingerprint", "component", "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the one with the smallest id (a row with an id first)."""
    groups = near_duplicate_groups(docs, id_col, text_col, width, radius)
    first = (
        groups.groupBy("component")
        .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("kept"))
        .select(F.col("kept.doc_id").alias("kept_id"), F.col("kept.text_hash").alias("kept_hash"))
    )
    own_hash = F.xxhash64(docs[text_col])
    kept = docs.join(first, docs[id_col].eqNullSafe(first["kept_id"]) & (own_hash == first["kept_hash"]), "left_semi")
    marked = kept.withColumn("_text_hash", F.xxhash64(text_col))
    return marked.dropDuplicates([id_col, "_text_hash"]).drop("_text_hash")
