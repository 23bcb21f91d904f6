"""Reading the engine's input tables from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Small configuration tables: a handful of rows written by people, read once per job.
CONFIG_TABLES = ("blueprints", "mappings", "webhook_routes", "sync_cursors")

# Tables that grow with the data and feed parse-heavy, row-local work.
GROWING_TABLES = (
    "raw_records",
    "catalog_entities",
    "queue_entries",
    "commits",
    "repo_files",
    "cost_allocations",
    "monitor_samples",
    "resource_inventory",
    "nested_trees",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def utc_times(df: DataFrame) -> DataFrame:
    """Times stored without a zone are UTC: turn them into absolute timestamps, whatever the session zone."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampNTZType):
            cols.append(
                F.convert_timezone(F.lit("UTC"), F.current_timezone(), F.col(f.name)).cast("timestamp").alias(f.name)
            )
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def spread(df: DataFrame) -> DataFrame:
    """``df`` spread round-robin over the cluster's cores when its scan has fewer splits than cores.

    A table written as one large row group scans as a single task, and every
    row-local step after it (parsing, mapping, masking) would then run on one
    core. A scan of many files already has enough splits and is left alone,
    so at scale this adds no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table, ``<folder>/<name>.parquet``, with zone-less times read as UTC."""
    df = utc_times(spark.read.parquet(table_path(folder, name)))
    return spread(df) if name in GROWING_TABLES else df


def read_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog as the last run left it; copies of one key collapse to one row."""
    return read_table(spark, folder, "catalog_entities").dropDuplicates(["blueprint", "identifier"])
