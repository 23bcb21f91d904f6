"""Landed source records: parse each payload once and keep bad rows as rows.

A record's payload is JSON text. ``parse_records`` adds ``raw``, the payload
as a VARIANT when it is a JSON object without repeated keys, and ``status``
('ok', 'not_object' or 'unparsable'), so one bad record never fails a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import jsonx
from .tables import read_table


def parse_records(records: DataFrame, payload: str = "payload") -> DataFrame:
    parsed = jsonx.parse_object(payload)
    status = jsonx.text_status(F.col(payload), parsed)
    return records.withColumn("_parsed", parsed).withColumn("status", status).withColumn(
        "raw", F.when(F.col("status") == "ok", F.col("_parsed"))
    ).drop("_parsed")


def read_raw(spark: SparkSession, path: str, kind: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Landed records of one kind (or all) from Parquet, JSON lines or text.

    Parquet and JSON-lines sources need a ``payload`` text column or are
    serialised into one; text sources give one payload per line.
    """
    if fmt == "text":
        df = spark.read.text(path).withColumnRenamed("value", "payload")
        df = df.withColumn("record_seq", F.monotonically_increasing_id())
    else:
        df = spark.read.format(fmt).load(path)
        if "payload" not in df.columns:
            df = df.select(F.to_json(F.struct(*df.columns)).alias("payload"))
            df = df.withColumn("record_seq", F.monotonically_increasing_id())
    if kind is not None and "kind" in df.columns:
        df = df.filter(F.col("kind") == kind)
    return parse_records(df)


def raw_records(spark: SparkSession, folder: str) -> DataFrame:
    """The ``raw_records`` table with ``raw`` and ``status`` added."""
    return parse_records(read_table(spark, folder, "raw_records"))


def object_records(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Records of one kind whose payload is a JSON object."""
    df = read_table(spark, folder, "raw_records").filter(F.col("kind") == kind)
    return parse_records(df).filter(F.col("status") == "ok")


def latest_by(df: DataFrame, key, order: str = "record_seq") -> DataFrame:
    """One row per non-null key: the one with the greatest ``order``.

    A single aggregation whose partial step keeps one row per key and task,
    so a key holding a third of the rows costs no more than any other.
    """
    key = F.col(key) if isinstance(key, str) else key
    cols = df.columns
    return (
        df.withColumn("_key", key)
        .filter(F.col("_key").isNotNull())
        .groupBy("_key")
        .agg(F.max_by(F.struct(*cols), F.col(order)).alias("_row"))
        .select("_row.*")
    )
