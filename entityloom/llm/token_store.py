"""Token ids of a corpus in files, compressed by a grammar per shard and readable document by document.

A store is a folder of Parquet files in ascending order of document ids. Each row is a shard of about SHARD_IDS ids:

- ``part``, ``shard``: its place in the store; ``doc_ids`` and ``n_tokens``: its documents and their numbers of ids
- ``symbols``: ids and rule symbols as little-endian unsigned 16-bit numbers; ``symbol_ends``: behind each document
- ``rules``: the pair of symbols behind rule ``first_rule`` + i; ``rule_lengths``: how many ids it stands for
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .grammar import compress, expand, expansion_lengths
from .tokens import encoder

SHARD_IDS = 2_000_000

STORED = (
    "part int, shard int, doc_ids array<long>, n_tokens array<long>, first_rule int, symbols binary, "
    "symbol_ends array<long>, rules binary, rule_lengths array<long>"
)


def write_tokens(
    docs: DataFrame, path: str, tokenizer: str, vocabulary: int, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every whole text, end it with ``end_id`` and write the ids to a new store at ``path``.

    ``vocabulary`` is the tokenizer's number of ids, below 2^16. A null text is an empty one, documents without an id
    come first, and repeated ids are kept side by side.
    """

    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        encode = encoder(tokenizer, end_id).encode
        part, shard, ids, held, size = TaskContext.get().partitionId(), 0, [], [], 0

        def stored() -> pd.DataFrame:
            lengths = [len(x) // 4 for x in held]
            symbols, ends, rules = compress(np.frombuffer(b"".join(held), dtype="<u4"), np.cumsum(lengths), vocabulary)
            row = [part, shard, ids, lengths, vocabulary, symbols.astype("<u2").tobytes(), ends.tolist()]
            row += [rules.astype("<u2").tobytes(), expansion_lengths(rules, vocabulary)[vocabulary:].tolist()]
            return pd.DataFrame([row], columns=[c.split()[0] for c in STORED.split(", ")])

        for batch in batches:
            for doc, text in zip(batch["doc"].astype(object), batch["text"]):
                ids.append(None if pd.isna(doc) else int(doc))
                held.append(encode(text))
                size += len(held[-1]) // 4
                if size >= SHARD_IDS:
                    yield stored()
                    shard, ids, held, size = shard + 1, [], [], 0
        if held:
            yield stored()

    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, rows.rdd.getNumPartitions())
    rows.repartitionByRange(tasks, "doc").sortWithinPartitions("doc").mapInPandas(shards, STORED).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` of every document in a store, ``ids`` as little-endian unsigned 32-bit numbers.

    ``start`` is the number of ids of all documents before it. Only the shards' sizes meet in one place, first per
    written part and then within each part.
    """
    stored = spark.read.parquet(path)
    sizes = stored.select("part", "shard", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n).alias("size"))
    before = lambda w: F.coalesce(F.sum("size").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = sizes.groupBy("part").agg(F.sum("size").alias("size")).select("part", before(Window.orderBy("part")).alias("part_start"))
    within = sizes.select("part", "shard", before(Window.partitionBy("part").orderBy("shard")).alias("shard_start"))
    starts = within.join(parts, "part").select("part", "shard", (F.col("part_start") + F.col("shard_start")).alias("shard_start"))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                symbols, rules = np.frombuffer(row.symbols, dtype="<u2"), np.frombuffer(row.rules, dtype="<u2").reshape(-1, 2)
                ids = memoryview(expand(symbols, rules, row.rule_lengths, row.first_rule).astype("<u4", copy=False)).cast("B")
                ends = np.cumsum(row.n_tokens)
                begins = ends - row.n_tokens
                for lo in range(0, len(ends), 512):
                    span = slice(lo, lo + 512)
                    yield pd.DataFrame(
                        {
                            "doc_id": pd.array(row.doc_ids[span], dtype="Int64"),
                            "start": row.shard_start + begins[span],
                            "ids": [bytes(ids[4 * a : 4 * b]) for a, b in zip(begins[span], ends[span])],
                        }
                    )

    return stored.join(starts, ["part", "shard"]).mapInPandas(documents, "doc_id long, start long, ids binary")


def read_documents(spark: SparkSession, path: str, wanted: DataFrame) -> DataFrame:
    """``doc_id, ids`` of the store's documents whose ids stand in the first column of ``wanted``.

    Only the shards that hold one are read whole, and only the wanted documents' symbols are expanded. An id that was
    stored more than once gives all its rows, and one that is not in the store, or null, gives none.
    """
    stored = spark.read.parquet(path)
    asked = wanted.select(F.col(wanted.columns[0]).cast("long").alias("doc_id")).distinct()
    places = stored.select("part", "shard", F.posexplode("doc_ids").alias("at", "doc_id")).join(asked, "doc_id")
    places = places.groupBy("part", "shard").agg(F.sort_array(F.collect_list("at")).alias("at"))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                symbols, rules = np.frombuffer(row.symbols, dtype="<u2"), np.frombuffer(row.rules, dtype="<u2").reshape(-1, 2)
                begins = np.concatenate([[0], row.symbol_ends])
                parts = np.concatenate([symbols[begins[i] : begins[i + 1]] for i in row.at])
                ids = expand(parts, rules, row.rule_lengths, row.first_rule).astype("<u4", copy=False)
                ends = np.cumsum(row.n_tokens[row.at])
                yield pd.DataFrame({"doc_id": row.doc_ids[row.at], "ids": [x.tobytes() for x in np.split(ids, ends[:-1])]})

    return stored.join(places, ["part", "shard"]).mapInPandas(documents, "doc_id long, ids binary")
