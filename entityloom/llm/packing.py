"""Packing token sequences into fixed-length training sequences with little padding.

Only the number of pieces of each length matters to the plan, so the driver plans over at most ``capacity`` counts,
whatever the size of the corpus, and Spark deals the pieces onto the planned places.

The plan first reduces the instance by dominance: a piece is fixed together with a partner when no other set of
pieces that fits beside it can do better. What is left is packed best fit, longest first.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import cut
from .tokens import encoder, ids_crc32

# Numbering pieces of one length is dealt over so many groups: one length may hold a third of all rows.
SALTS = 64


@dataclass
class Bins:
    """``count`` equal sequences, each holding ``copies`` pieces of ``length`` for every entry of ``holds``."""

    count: int
    holds: list[tuple[int, int]]


def reduce_by_dominance(counts: dict[int, int], capacity: int) -> list[Bins]:
    """Fix dominating sets of pieces and take them out of ``counts`` (lengths to numbers of pieces).

    For a piece j, the best partner k is the longest piece that fits beside it. {j} alone dominates when nothing
    fits. {j, k} dominates when they fill the sequence, when no two pieces fit beside j, or when no three do and k is
    at least as long as any two that fit (they could take k's place).
    """
    fixed = []
    lengths = sorted(counts)

    def take(length: int, n: int) -> None:
        counts[length] -= n
        if not counts[length]:
            del counts[length]
            lengths.pop(bisect_left(lengths, length))

    def shortest(n: int, without: int) -> int | None:
        """Sum of the n shortest pieces besides one of ``without``; None if there are fewer."""
        total = 0
        for length in lengths:
            there = min(n, counts[length] - (length == without))
            total, n = total + there * length, n - there
            if not n:
                return total
        return None

    def best_pair(room: int, without: int) -> int:
        """The largest sum of two pieces within ``room``."""
        best, lo, hi = 0, 0, len(lengths) - 1
        while lo <= hi:
            a, b = lengths[lo], lengths[hi]
            if a + b > room or a == b and counts[a] - (a == without) < 2:
                hi -= 1
            else:
                best, lo = max(best, a + b), lo + 1
        return best

    for j in sorted(counts, reverse=True):
        while j in counts:
            room = capacity - j
            at = bisect_left(lengths, room + 1) - 1
            if at >= 0 and lengths[at] == j and counts[j] < 2:
                at -= 1
            if at < 0:
                n = counts[j]
                fixed.append(Bins(n, [(j, 1)]))
                take(j, n)
                break
            k = lengths[at]
            two, three = shortest(2, j), shortest(3, j)
            fills = k == room or two is None or two > room
            if not fills and not ((three is None or three > room) and best_pair(room, j) <= k):
                break
            if k == j:
                n = counts[j] // 2
                fixed.append(Bins(n, [(j, 2)]))
                take(j, 2 * n)
            else:
                n = min(counts[j], counts[k])
                fixed.append(Bins(n, [(j, 1), (k, 1)]))
                take(j, n)
                take(k, n)
    return fixed


def best_fit(counts: dict[int, int], capacity: int) -> list[Bins]:
    """Longest first, each piece into the open sequence that it leaves with the least room."""
    open_bins: dict[int, list[Bins]] = {}
    rooms: list[int] = []

    def put(room: int, bins: Bins) -> None:
        if room not in open_bins:
            open_bins[room] = []
            insort(rooms, room)
        open_bins[room].append(bins)

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                put(capacity, Bins(-(-left // (capacity // length)), []))
                continue
            room = rooms[at]
            bins = open_bins[room].pop()
            if not open_bins[room]:
                del open_bins[room]
                rooms.pop(at)
            copies = min(room // length, left)
            used = min(bins.count, left // copies)
            if used < bins.count:
                put(room, Bins(bins.count - used, list(bins.holds)))
            put(room - used_room(length, copies), Bins(used, [*bins.holds, (length, copies)]))
            left -= used * copies
    return [b for same in open_bins.values() for b in same if b.holds]


def used_room(length: int, copies: int) -> int:
    return length * copies


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Bins]:
    """Sequences of at most ``capacity`` for the given numbers of pieces of each length."""
    rest = {length: n for length, n in counts.items() if n}
    return [*reduce_by_dominance(rest, capacity), *best_fit(rest, capacity)]


class Places:
    """The planned places of every length, in the order in which its pieces are numbered."""

    def __init__(self, plan: list[Bins], capacity: int):
        rows: dict[int, list[tuple[int, int, int, int]]] = {}
        taken: dict[int, int] = {}
        sequence = 0
        for bins in plan:
            offset = 0
            for length, copies in bins.holds:
                first = taken.get(length, 0)
                rows.setdefault(length, []).append((first, copies, sequence, offset))
                taken[length] = first + bins.count * copies
                offset += length * copies
            sequence += bins.count
        self.sequences = sequence
        self.start = np.zeros(capacity + 2, dtype=np.int64)
        for length in range(1, capacity + 1):
            self.start[length + 1] = self.start[length] + taken.get(length, 0)
        # Numbers of all lengths in one ascending line, so that one search finds the place of any piece.
        flat = [(self.start[length] + r[0], *r[1:], length) for length in sorted(rows) for r in rows[length]]
        self.table = np.array(flat, dtype=np.int64).reshape(-1, 5)

    def find(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these lengths and numbers (from 0 within their length)."""
        at = self.start[length] + number
        first, copies, sequence, offset, size = self.table[np.searchsorted(self.table[:, 0], at, side="right") - 1].T
        behind = at - first
        return sequence + behind // copies, offset + behind % copies * size


def cut_pieces(total: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: whole if it fits, else full pieces behind a first, shorter one."""
    first = total % capacity or min(total, capacity)
    return [(0, first), *((start, capacity) for start in range(first, total, capacity))] if total else []


def token_pieces(
    docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of the documents' token ids, each document ended by ``end_id``."""

    @F.pandas_udf("array<struct<piece: int, start: long, length: long, ids_crc32: long>>")
    def pieces(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = encoder(tokenizer, end_id).encode
        for part in texts:
            out = []
            for text in part:
                ids = memoryview(encode(text))
                out.append(
                    [
                        {"piece": i, "start": s, "length": n, "ids_crc32": ids_crc32(ids[4 * s : 4 * (s + n)])}
                        for i, (s, n) in enumerate(cut_pieces(len(ids) // 4, capacity))
                    ]
                )
            yield pd.Series(out)

    return docs.select(F.col(id_col).alias("doc_id"), F.explode(pieces(F.col(text_col))).alias("p")).select("doc_id", "p.*")


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` (with ``doc_id``, ``piece`` and ``length`` from 1 to ``capacity``) plus ``sequence_id`` and ``offset``.

    Offsets within a sequence run from 0 without gaps. Repeated rows are packed like any others; an empty table gives
    an empty one. The driver sees ``capacity * SALTS`` counts at most.
    """
    pieces = cut(pieces)
    salt = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SALTS)).cast("int")
    counts = np.zeros((capacity + 1, SALTS), dtype=np.int64)
    for length, group, n in pieces.groupBy("length", salt.alias("salt")).count().collect():
        counts[length, group] = n
    places = Places(plan_sequences({i: int(n) for i, n in enumerate(counts.sum(axis=1)) if n}, capacity), capacity)
    before = np.cumsum(counts, axis=1) - counts

    @F.pandas_udf(T.StructType([T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]))
    def place(length: pd.Series, group: pd.Series, number: pd.Series) -> pd.DataFrame:
        of = length.to_numpy()
        sequence, offset = places.find(of, before[of, group.to_numpy()] + number.to_numpy() - 1)
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    from pyspark.sql import Window

    numbered = pieces.withColumn("_salt", salt).withColumn(
        "_number", F.row_number().over(Window.partitionBy("length", "_salt").orderBy("doc_id", "piece"))
    )
    placed = numbered.withColumn("_place", place("length", "_salt", "_number"))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Where every document's tokens go in as few sequences of ``capacity`` tokens as the plan finds.

    One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``. A null text is an empty one and
    still has its end id. Other columns of ``docs`` are not read.
    """
    return pack(token_pieces(docs, tokenizer, capacity, end_id, id_col, text_col), capacity)
