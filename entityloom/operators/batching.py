"""Packing outgoing changes into delivery batches bounded by entity count and bytes.

Greedy packing is sequential, so rows are first spread over chunks of one
blueprint by a hash of the key (the number of chunks grows with the rows),
and each chunk is packed in an Arrow-batched pandas function. A batch never
spans chunks, so every limit holds and no task sees a whole blueprint.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ENTITIES = 20
MAX_DELETES = 100  # deletes carry keys only
MAX_BYTES = 1_048_576
ROWS_PER_CHUNK = 50_000

BATCH_SCHEMA = "blueprint string, op string, chunk int, identifier string, bytes bigint, batch int"


def _pack(max_entities: int, max_bytes: int, max_deletes: int):
    def pack(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("identifier", kind="stable")
        most = max_deletes if pdf["op"].iloc[0] == "delete" else max_entities
        batch, count, size, out = 0, 0, 0, []
        for b in pdf["bytes"].tolist():
            if count and (count >= most or size + b > max_bytes):
                batch, count, size = batch + 1, 0, 0
            out.append(batch)
            count += 1
            size += b
        pdf = pdf.assign(batch=out)
        return pdf[["blueprint", "op", "chunk", "identifier", "bytes", "batch"]]

    return pack


def pack_batches(
    changes: DataFrame, max_entities: int = MAX_ENTITIES, max_bytes: int = MAX_BYTES, max_deletes: int = MAX_DELETES
) -> DataFrame:
    """``changes`` (blueprint, op, identifier, body) as batches: one row per change with its
    ``batch_id`` ('<blueprint>/<op>/<chunk>/<n>') and entity bytes."""
    sized = changes.select("blueprint", "op", "identifier", F.octet_length("body").cast("bigint").alias("bytes"))
    counts = sized.groupBy("blueprint", "op").agg(F.count("*").alias("_n"))
    chunks = F.greatest(F.lit(1), F.ceil(F.col("_n") / ROWS_PER_CHUNK)).cast("int")
    spread = sized.join(counts, ["blueprint", "op"]).withColumn(
        "chunk", F.pmod(F.xxhash64("identifier"), chunks).cast("int")
    ).drop("_n")
    packed = spread.groupBy("blueprint", "op", "chunk").applyInPandas(_pack(max_entities, max_bytes, max_deletes), BATCH_SCHEMA)
    return packed.withColumn(
        "batch_id", F.concat_ws("/", "blueprint", "op", F.col("chunk").cast("string"), F.col("batch").cast("string"))
    )


def pack_with_bodies(changes: DataFrame) -> DataFrame:
    """``pack_batches`` with each change's ``body``; only keys and sizes pass through Python. Keys must not repeat."""
    return pack_batches(changes).join(changes, ["blueprint", "op", "identifier"])
