"""Inputs shared by the jobs: parsed records, mappings, blueprints and the run time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.mapping import Mapping, mappings_from_table
from ..sources.records import raw_records
from ..sources.tables import read_catalog, read_table

# The nightly run the jobs describe starts here; rows updated since then are never stale.
RUN_AT = "2026-06-29T00:00:00Z"
DELETE_THRESHOLD = 0.9


def records(spark: SparkSession, folder: str) -> DataFrame:
    return raw_records(spark, folder)


def mappings(spark: SparkSession, folder: str) -> list[Mapping]:
    return mappings_from_table(read_table(spark, folder, "mappings"))


def blueprints(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "blueprints")


def catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_catalog(spark, folder)


def run_at():
    from ..functions.timex import ts_lit

    return ts_lit(RUN_AT)


def incoming(spark: SparkSession, folder: str) -> DataFrame:
    """The run's mapped entities, one row per key: last in mapping order, then landing order."""
    from ..operators import mapping as mp

    return mp.dedup_by_key(mp.map_entities(records(spark, folder), mappings(spark, folder)))


def integrations(spark: SparkSession, folder: str) -> list[str]:
    return sorted({m.integration for m in mappings(spark, folder)})
