"""Near-duplicate vectors by iterative quantisation.

A rotation learned on a sample turns every vector into a balanced binary code, one bit for the sign of each rotated entry.
Codes are stored in several Hamming tables, each keyed by its own subset of the bits, so near vectors meet under a common
key. Within a table entry, codes that differ in few bits are candidates, and their original vectors give the exact cosine.

How many tables it takes, and how far codes may differ, is measured: made neighbours at the threshold's very angle, the
hardest to find, are sent through the same rotation, and tables are added until the wanted share of them would meet.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut
from .components import connected_components

# Vectors from which the rotation is learned, at most about so many; every vector is coded and searched.
SAMPLE_ROWS = 16_384
# Codes that a table entry holds on average, and vectors that are compared in one task with as many others.
ENTRY_ROWS = 512
BLOCK = 1024
ROTATIONS = 50


@dataclass(frozen=True)
class CodeBook:
    """``centre`` and ``rotation`` turn vectors into codes; ``masks`` are the bits that key each table."""

    centre: np.ndarray
    rotation: np.ndarray
    masks: tuple[int, ...]
    most_bits: int

    def codes(self, unit: np.ndarray) -> np.ndarray:
        bits = (unit - self.centre) @ self.rotation > 0
        padded = np.zeros((len(unit), 64), dtype=np.uint8)
        padded[:, : bits.shape[1]] = bits
        return np.packbits(padded, axis=1, bitorder="little").view("<i8")[:, 0].astype(np.int64)


def learn_rotation(unit: np.ndarray, bits: int, rounds: int = ROTATIONS) -> tuple[np.ndarray, np.ndarray]:
    """The sample's centre and the projection whose signs lie nearest to the projected vectors."""
    centre = unit.mean(axis=0)
    _, _, axes = np.linalg.svd(unit - centre, full_matrices=False)
    axes = axes[:bits].T
    flat = (unit - centre) @ axes
    turn = np.linalg.qr(np.random.default_rng(0).normal(size=(flat.shape[1],) * 2))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(flat @ turn > 0, 1.0, -1.0).T @ flat)
        turn = (left @ right).T
    return centre, axes @ turn


def fit_codes(vectors: np.ndarray, rows: int, least_cosine: float, recall: float) -> CodeBook:
    """A code book for ``rows`` vectors like the sample ``vectors`` that lets ``recall`` of the pairs at the threshold meet."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    centre, rotation = learn_rotation(unit, min(64, unit.shape[1]))
    book = CodeBook(centre, rotation, (), 64)
    rng = np.random.default_rng(1)
    aside = rng.normal(size=unit.shape)
    aside -= np.einsum("ij,ij->i", aside, unit)[:, None] * unit
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-300)
    made = least_cosine * unit + np.sqrt(1 - least_cosine**2) * aside
    differ = book.codes(unit) ^ book.codes(made)

    most = int(np.quantile(np.bitwise_count(differ), 1 - (1 - recall) / 4, method="higher"))
    # A key leaves out as many bits as a pair may differ in, so that every such pair can meet.
    width = max(0, min(rotation.shape[1] - most, int(np.ceil(np.log2(max(rows, 1) / ENTRY_ROWS)))))
    masks: list[int] = []
    met = np.zeros(len(unit), dtype=bool)
    spare: list[int] = []
    while True:
        if len(spare) < width:  # disjoint keys first, then a new order of the bits
            spare = rng.permutation(rotation.shape[1]).tolist()
        mask = np.array(sum(1 << spare.pop() for _ in range(width)), dtype=np.uint64).view(np.int64)
        masks.append(int(mask))
        met |= (differ & mask) == 0
        if np.mean(met & (np.bitwise_count(differ) <= most)) >= recall or not width:
            return CodeBook(centre, rotation, tuple(masks), most)


def _first_meeting(a: np.ndarray, b: np.ndarray, masks: tuple[int, ...], table: int) -> np.ndarray:
    """Whether codes that meet in ``table`` meet in no table before it: so every pair is judged once."""
    first = np.ones(np.broadcast_shapes(a.shape, b.shape), dtype=bool)
    for mask in masks[:table]:
        first &= ((a ^ b) & mask) != 0
    return first


def _column(group: pa.Table, name: str) -> np.ndarray:
    return group.column(name).to_numpy()


def _sides(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the two blocks that a group compares; of the same block twice when it compares one in itself."""
    own, lo, hi = (_column(group, c) for c in ("own", "lo", "hi"))
    return np.flatnonzero(own == lo), np.flatnonzero(own == hi)


def _entries(coded: DataFrame, masks: tuple[int, ...]) -> DataFrame:
    """Every code under its key in every table, dealt into blocks: each pair of an entry's blocks forms one group."""
    keyed = coded.select("node", "code", F.posexplode(F.array(*[F.lit(m).cast("long") for m in masks])).alias("tab", "mask"))
    keyed = keyed.select("node", "code", "tab", F.col("code").bitwiseAND(F.col("mask")).alias("key"))
    shared = keyed.groupBy("tab", "key").count().filter("count > 1")
    parts = F.ceil(F.col("count") / BLOCK)
    dealt = keyed.join(shared, ["tab", "key"]).select(
        "tab", "key", "node", "code", F.pmod(F.xxhash64("node"), parts).alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("other")
    )
    return dealt.select("tab", "key", F.least("own", "other").alias("lo"), F.greatest("own", "other").alias("hi"), "own", "node", "code")


def linked_vectors(classes: DataFrame, book: CodeBook, least_cosine: float) -> DataFrame:
    """``node, links, to``: found links of every distinct vector, counted with copies, and neighbours that span its group.

    ``classes`` has ``node``, ``vector``, ``copies``. A node may have several rows. Codes alone choose which nodes have a
    candidate in an entry; only those bring their vectors. No list of pairs is ever written.
    """

    @F.arrow_udf("long")
    def code(vectors: pa.Array) -> pa.Array:
        dense = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
        return pa.array(book.codes(dense / np.linalg.norm(dense, axis=1, keepdims=True)))

    group = ["tab", "key", "lo", "hi"]

    def candidates(rows: pa.Table) -> pa.Table:
        codes, (left, right) = _column(rows, "code"), _sides(rows)
        near = np.zeros(len(codes), dtype=bool)
        for at in range(0, len(left), 256):
            part = left[at : at + 256]
            close = np.bitwise_count(codes[part, None] ^ codes[None, right]) <= book.most_bits
            close &= part[:, None] != right[None, :]
            i, j = np.nonzero(close)
            first = _first_meeting(codes[part[i]], codes[right[j]], book.masks, int(rows["tab"][0].as_py()))
            near[part[i[first]]] = near[right[j[first]]] = True
        return rows.filter(pa.array(near))

    entries = _entries(classes.select("node", code("vector").alias("code")), book.masks)
    chosen = entries.groupBy(*group).applyInArrow(candidates, entries.schema)

    def links(rows: pa.Table) -> pa.Table:
        nodes, codes, copies, (left, right) = _column(rows, "node"), _column(rows, "code"), _column(rows, "copies"), _sides(rows)
        vectors = rows.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(nodes), -1)
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        i, j = np.nonzero(unit[left] @ unit[right].T >= least_cosine)
        i, j = left[i], right[j]
        once = (i != j) & _first_meeting(codes[i], codes[j], book.masks, int(rows["tab"][0].as_py()))
        i, j = i[once], j[once]
        count = np.bincount(i, copies[j], len(nodes))
        if rows["lo"][0].as_py() != rows["hi"][0].as_py():
            count += np.bincount(j, copies[i], len(nodes))
        # The smallest row that each one reaches: linking to it keeps together what the pairs connect.
        least = np.arange(len(nodes))
        while True:
            before = least.copy()
            np.minimum.at(least, i, before[j])
            np.minimum.at(least, j, before[i])
            least = least[least]
            if (least == before).all():
                break
        found = np.flatnonzero(count)
        return pa.table({"node": nodes[found], "links": count[found].astype(np.int64), "to": nodes[least[found]]})

    return (
        chosen.join(classes.select("node", "vector", "copies"), "node")
        .groupBy(*group)
        .applyInArrow(links, "node long, links long, to long")
    )


def near_duplicate_vectors(
    table: DataFrame, least_cosine: float = 0.95, recall: float = 0.99, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``table``, other columns unread.

    Rows link when their vectors' cosine in double precision is ``least_cosine`` or more; nothing below it links. About
    ``recall`` of the links right at the threshold are found, and more of nearer ones. ``n_links`` counts the other rows
    linked directly, copies included; ``component_id`` is the smallest id reachable, and the row with that id is kept.
    Equal vectors are searched once, whatever their number. Vectors that are null, empty, zero or hold null or non-finite
    entries link with nothing; all others are of one length. Repeated rows link with each other, a null id is never the
    smallest unless its component has no other, and an empty table gives no rows.
    """
    entry = F.col(vector_col)
    odd = F.exists(entry, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    usable = F.coalesce(~odd & F.exists(entry, lambda c: c != 0), F.lit(False))

    def digest(seed: int) -> Column:
        return F.when(usable, F.xxhash64(entry, F.lit(seed)))

    rows = table.select(F.col(id_col).alias("vec_id"), digest(1).alias("h1"), digest(2).alias("h2"))
    distinct = (
        table.filter(usable)
        .select(F.col(id_col).alias("vec_id"), digest(1).alias("h1"), digest(2).alias("h2"), entry.cast("array<double>").alias("vector"))
        .groupBy("h1", "h2", "vector")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
    )
    classes = cut(distinct.withColumn("node", F.monotonically_increasing_id()))
    total = classes.count()
    share = F.pmod(F.xxhash64("h1", "h2"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, SAMPLE_ROWS / max(total, 1)))
    sample = [row["vector"] for row in classes.filter(share | (F.lit(total) <= SAMPLE_ROWS)).select("vector").collect()]
    if not sample:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))

    found = cut(linked_vectors(classes, fit_codes(np.array(sample), total, least_cosine, recall), least_cosine))
    groups = connected_components(found.select("node", "to"))
    named = (
        classes.select("node", "h1", "h2", "copies", "first_id")
        .join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(groups, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(least, "component").select(
        "h1", "h2", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id"
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.join(named, ["h1", "h2"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept")
    )
