"""A table that a stream keeps current: Parquet files in buckets by key, a new version of a bucket per batch that changes it.

Under the table's folder, ``data/version=<v>/bucket=<b>`` holds the rows of a bucket as batch v left them, and
``current/version=<v>`` names the newest version of every bucket after that batch. A batch reads and writes only the
buckets that its changes fall into, so its cost follows its own size. It starts from the state before it, whatever is
there of its own, so a batch that is run again after a failure gives the same table. Readers see whole batches only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

BUCKETS = 64


class VersionedTable:
    """The table at ``path`` with rows of ``schema`` (DDL) under the columns ``key``; it may not exist yet."""

    def __init__(self, spark: SparkSession, path: str, key: list[str], schema: str, buckets: int = BUCKETS):
        self.spark, self.path, self.key, self.schema, self.buckets = spark, path, key, schema, buckets

    def _versions(self, before: int | None = None) -> dict[int, int]:
        """The newest version of each bucket, at most ``buckets`` entries; empty for a table without versions."""
        try:
            listed = self.spark.read.schema("bucket int, newest int, version int").parquet(f"{self.path}/current")
        except AnalysisException:  # no version was written yet
            return {}
        if before is not None:
            listed = listed.filter(F.col("version") < before)
        last = listed.agg(F.max("version")).first()[0]
        return {r["bucket"]: r["newest"] for r in listed.filter(F.col("version") == last).collect()} if last is not None else {}

    def _rows(self, versions: dict[int, int]) -> DataFrame:
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/data/version={v}/bucket={b}" for b, v in sorted(versions.items())])

    def exists(self) -> bool:
        return bool(self._versions())

    def read(self) -> DataFrame:
        """The rows as the last finished batch left them."""
        return self._rows(self._versions())

    def merge(self, changes: DataFrame, version: int, apply: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Write version ``version``: ``apply(rows, changes)`` for the buckets that ``changes`` (with the key) fall into.

        ``changes`` is read more than once. Rows that ``apply`` gives must stay under the keys it was given.
        """
        bucket = F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int").alias("bucket")
        touched = {r["bucket"] for r in changes.select(bucket).distinct().collect()}
        versions = self._versions(before=version)
        rows = apply(self._rows({b: v for b, v in versions.items() if b in touched}), changes)
        data = f"{self.path}/data/version={version}"
        rows.select("*", bucket).repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(data)
        written = self.spark.read.schema(f"{self.schema}, bucket int").parquet(data).select("bucket").distinct()
        now = {b: v for b, v in versions.items() if b not in touched} | {r["bucket"]: version for r in written.collect()}
        listed = self.spark.createDataFrame(sorted(now.items()), "bucket int, newest int")
        listed.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/current/version={version}")
