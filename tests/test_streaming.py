"""Streams over a folder that grows between runs: a restart resumes without repeating or losing entries."""

import tempfile
from pathlib import Path

from pyspark.sql import functions as F

QUEUE_SCHEMA = (
    "entry_id string, event_id string, queued_at_ns string, webhook_path string, headers string, payload string"
)


def entry(n, with_event_id=True):
    event_id = f"e{n}" if with_event_id else None
    return (f"{1782790000000 + n}-{n}", event_id, str((1782790000000 + n) * 1_000_000), "/hook", "{}", "{}")


def append(spark, folder, rows):
    spark.createDataFrame(rows, QUEUE_SCHEMA).coalesce(1).write.mode("append").parquet(
        str(Path(folder) / "queue_entries.parquet")
    )


TABLES = ["raw_records", "catalog_entities", "blueprints", "mappings", "webhook_routes", "sync_cursors"]


def copy_tables(spark, src, folder):
    for t in TABLES:
        spark.read.parquet(str(src / f"{t}.parquet")).write.parquet(str(Path(folder) / f"{t}.parquet"))


def test_live_sync_resumed_equals_one_run(spark):
    from conftest import data_root

    from entityloom.plans import stream_sync_jobs

    src = data_root() / "sf0.001"
    queue = spark.read.parquet(str(src / "queue_entries.parquet")).orderBy("queued_at_ns", "entry_id").collect()
    half = len(queue) // 2

    def snapshot(df):
        return sorted(
            (r.blueprint, r.identifier, r.title, r.properties, r.relations, r.owner, r.is_stub) for r in df.collect()
        )

    split = tempfile.mkdtemp(prefix="live-split-")
    copy_tables(spark, src, split)
    state = "live-" + Path(split).name
    append(spark, split, [tuple(r) for r in queue[:half]])
    stream_sync_jobs.live_event_sync(spark, split, state=state)
    append(spark, split, [tuple(r) for r in queue[half:]])
    resumed = snapshot(stream_sync_jobs.live_event_sync(spark, split, state=state))

    whole = tempfile.mkdtemp(prefix="live-whole-")
    copy_tables(spark, src, whole)
    append(spark, whole, [tuple(r) for r in queue])
    once = snapshot(stream_sync_jobs.live_event_sync(spark, whole, state="live-" + Path(whole).name))
    assert resumed == once


def test_changes_of_every_route_reach_the_catalog(spark):
    from conftest import data_root

    from entityloom.plans import stream_sync_jobs

    folder = str(data_root() / "sf0.001")
    start = {(r.blueprint, r.identifier): r for r in spark.read.parquet(f"{folder}/catalog_entities.parquet").collect()}
    applied = {(r.blueprint, r.identifier): r for r in stream_sync_jobs.apply_stream(spark, folder).collect()}
    live = {(r.blueprint, r.identifier): r for r in stream_sync_jobs.live_event_sync(spark, folder).collect()}
    changed = {k for k in start.keys() | live.keys() if k[0] != "cloud_resource" and (k not in start or k not in live or start[k].updated_at != live[k].updated_at)}
    assert {live[k].owner for k in changed & live.keys()} >= {"git-sync", "tracker-sync", "oncall-sync"}
    assert all(applied.get(k) == live.get(k) for k in changed)
    assert any(k[0] == "cloud_resource" and applied.get(k) != start.get(k) for k in applied.keys() | start.keys())


def test_a_batch_rewrites_only_its_buckets_and_can_run_again(spark):
    from pyspark.sql import functions as F

    from entityloom.sources.versioned import VersionedTable

    table = VersionedTable(spark, tempfile.mkdtemp(prefix="versioned-") + "/t", ["k"], "k long, n long", buckets=16)
    assert table.read().count() == 0 and not table.exists()

    def add(rows, changes):
        return rows.unionByName(changes).groupBy("k").agg(F.sum("n").alias("n")).filter("n != 0")

    def frame(rows):
        return spark.createDataFrame(rows, "k long, n long")

    table.merge(frame([(i, i) for i in range(100)]), 0, add)
    for _ in range(2):  # the second time as after a failure
        table.merge(frame([(5, 10), (6, -6), (200, 1)]), 1, add)
    assert {tuple(r) for r in table.read().collect()} == {(i, i) for i in range(1, 100) if i not in (5, 6)} | {(5, 15), (200, 1)}
    assert len([v for v in table._versions().values() if v == 1]) <= 3
