"""Streaming jobs that keep the catalog current from the webhook queue.

The catalog is a versioned table in buckets by key. It starts from the stored catalog, and each micro-batch merges its
changes into the buckets they fall into; a batch that runs again after a restart starts from the same state and gives the
same version. Every row remembers the last change applied to it, deleted ones too, so a delivery that comes again in a
later batch, or one older than what its key already shows, changes nothing.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import jsonx
from ..operators import catalog as cat
from ..session import cut, job_dir, run_dir
from ..sources.versioned import VersionedTable
from ..streaming import runner
from ..streaming import webhooks as wh
from . import common, event_jobs

# Python workers may not have this package installed: ship this module's UDF code by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


STORED = (
    "blueprint string, identifier string, title string, icon string, team array<string>, properties string, "
    "relations string, owner string, updated_at timestamp, is_stub boolean, "
    "applied struct<queued_at: timestamp, entry_id: string>, gone boolean"
)


def _apply(rows: DataFrame, changes: DataFrame) -> DataFrame:
    """``rows`` of the live catalog after ``changes``; keys that are deleted stay as marks of what was applied to them."""
    changes = changes.withColumns({"props": F.parse_json("props"), "rels": F.parse_json("rels")})
    before = rows.select(*cat.KEY, F.col("applied").alias("_applied"))
    fresh = cut(changes.join(before, cat.KEY, "left").filter(F.col("_applied").isNull() | (F.col("_order") > F.col("_applied"))))
    last = fresh.groupBy(*cat.KEY).agg(F.max("_order").alias("_last"))
    listed = F.transform(
        F.map_entries(F.from_json("relations", "map<string,array<string>>")), lambda e: F.struct(e["key"].alias("name"), e["value"].alias("targets"))
    )
    stored = rows.filter(~F.col("gone")).drop("applied", "gone").withColumn("relations", listed)
    now = cat.apply_changes(stored, fresh.drop("_applied"), common.run_at())
    marks = before.join(last, cat.KEY, "full").select(*cat.KEY, F.coalesce("_last", "_applied").alias("applied"))
    now = marks.join(now.withColumn("gone", F.lit(False)), cat.KEY, "left")
    return now.withColumn("gone", F.coalesce("gone", F.lit(True))).select(*STORED_COLUMNS)


STORED_COLUMNS = ["blueprint", "identifier", "title", "icon", "team", "properties", "relations", "owner", "updated_at", "is_stub", "applied", "gone"]


def _keep_current(spark: SparkSession, folder: str, out: str, to_changes: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Drain the queue into the catalog table at ``out``, which starts as the stored catalog; returns its rows."""
    table = VersionedTable(spark, f"{out}/catalog", cat.KEY, STORED)
    if not table.exists():
        start = common.catalog(spark, folder).withColumns(
            {
                "relations": cat.relations_json(F.coalesce(cat.relation_map("relations"), F.create_map().cast("map<string,array<string>>"))),
                "applied": F.lit(None).cast("struct<queued_at: timestamp, entry_id: string>"),
                "gone": F.lit(False),
            }
        )
        table.merge(start.select(*STORED_COLUMNS), 0, lambda _, rows: rows)

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.merge(cut(to_changes(batch)), batch_id + 1, _apply)

    runner.run_batches(event_jobs._stream(spark, folder), out, handle)
    return table.read().filter(~F.col("gone")).drop("applied", "gone")


def _entity_change_columns(df: DataFrame) -> DataFrame:
    return df.select(
        *cat.KEY,
        "op",
        "integration",
        F.struct("queued_at", "entry_id").alias("_order"),
        "title",
        "icon",
        "team",
        jsonx.canonical("props").alias("props"),
        jsonx.canonical("rels").alias("rels"),
        "sets_title",
        "sets_icon",
        "sets_team",
    )


def audit_changes(batch: DataFrame, routes: DataFrame) -> DataFrame:
    """Cloud audit deliveries of one batch as catalog changes of cloud resources."""
    evts = wh.events(batch.dropDuplicates(["entry_id"]), routes).filter(F.col("integration") == event_jobs.AUDIT_ROUTE)
    b = wh.with_body(evts).filter(jsonx.json_kind("_b") == "object")
    name = jsonx.value_text(jsonx.get("_b", "$.detail.eventName"))
    action = F.lit(None).cast("string")
    for prefix, act in reversed(event_jobs.AUDIT_ACTIONS):
        action = F.when(name.startswith(prefix), F.lit(act)).otherwise(action)
    err = jsonx.get("_b", "$.detail.errorCode")
    arn = jsonx.value_text(jsonx.get("_b", "$.detail.responseElements.arn"))
    props = F.to_variant_object(
        F.struct(
            jsonx.value_text(jsonx.get("_b", "$.detail.region")).alias("region"),
            jsonx.value_text(jsonx.get("_b", "$.detail.recipientAccountId")).alias("account"),
        )
    )
    out = b.filter((err.isNull() | F.is_variant_null(err)) & action.isNotNull() & jsonx.nonblank(arn)).select(
        F.lit("cloud_resource").alias("blueprint"),
        arn.alias("identifier"),
        action.alias("op"),
        "integration",
        "queued_at",
        "entry_id",
        F.lit(None).cast("string").alias("title"),
        F.lit(None).cast("string").alias("icon"),
        F.lit(None).cast("array<string>").alias("team"),
        props.alias("props"),
        F.parse_json(F.lit("{}")).alias("rels"),
        F.lit(False).alias("sets_title"),
        F.lit(False).alias("sets_icon"),
        F.lit(False).alias("sets_team"),
    )
    return _entity_change_columns(out)


def live_changes(batch: DataFrame, routes: DataFrame, spark: SparkSession, folder: str) -> DataFrame:
    """Webhook deliveries of one batch, verified, routed and mapped into catalog changes."""
    checked = wh.verify(wh.events(batch.dropDuplicates(["entry_id"]), routes), event_jobs.SIGNATURE_PREFIXES)
    return _entity_change_columns(event_jobs.changes_from(checked, spark, folder))


def all_changes(batch: DataFrame, routes: DataFrame, spark: SparkSession, folder: str) -> DataFrame:
    """Catalog changes of one batch from every route: cloud audit deliveries name the change, the others carry records to map."""
    mapped = live_changes(batch, routes.filter(F.col("integration") != event_jobs.AUDIT_ROUTE), spark, folder)
    return mapped.unionByName(audit_changes(batch, routes))


def apply_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog kept current from the stream of changes of all routes; deletes touch only owned rows."""
    routes = event_jobs._routes(spark, folder)
    out = run_dir(spark, "apply_stream")
    return _keep_current(spark, folder, out, lambda b: all_changes(b, routes, spark, folder))


def live_event_sync(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """The streaming sync: deliveries off the queue are verified, routed and mapped, and the catalog kept current.

    ``state`` names a folder under the shared folder that holds the change
    log and checkpoint; running again on the same state resumes the stream.
    """
    routes = event_jobs._routes(spark, folder)
    out = job_dir(spark, state) if state else run_dir(spark, "live_event_sync")
    return _keep_current(spark, folder, out, lambda b: live_changes(b, routes, spark, folder))


def pull_request_event(body: dict) -> tuple[list[dict], list[dict]]:
    """The handler of pull request events: closed and deleted ones leave the catalog, all others are written."""
    record = body.get("pull_request")
    if body.get("resource") != "pull_request" or not isinstance(record, dict):
        return [], []
    gone = body.get("action") in ("closed", "deleted")
    return ([], [record]) if gone else ([record], [])


# A pull request's last event and first write, and what the catalog held before any event. Taking the greatest and the
# smallest gives the same whatever the order, number and repetition of events.
PULL_REQUESTS = (
    "identifier string, stored struct<title: string, owner: string>, "
    "last struct<at: decimal(38,0), entry_id: string, op: string, title: string>, first_write struct<at: decimal(38,0), entry_id: string>"
)


def _pull_request_state(rows: DataFrame, events: DataFrame) -> DataFrame:
    both = rows.unionByName(events)
    return both.groupBy("identifier").agg(F.max("stored").alias("stored"), F.max("last").alias("last"), F.min("first_write").alias("first_write"))


def live_pull_requests(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """The catalog's pull requests kept current from the queue, in a table that outlives restarts.

    An event deletes only a pull request that the git integration owns at that time; later events can bring it back.
    ``state`` names a folder under the shared folder; running again on it resumes the stream.
    """
    owner = "git-sync"
    routes = event_jobs._routes(spark, folder).filter(F.col("integration") == owner)
    out = job_dir(spark, state) if state else run_dir(spark, "live_pull_requests")
    table = VersionedTable(spark, f"{out}/pull_requests", ["identifier"], PULL_REQUESTS)
    columns = ["identifier", "stored", "last", "first_write"]
    kinds = {f.name: f.dataType for f in table.read().schema.fields}
    if not table.exists():
        start = common.catalog(spark, folder).filter("blueprint = 'pull_request'").withColumn("stored", F.struct("title", "owner"))
        start = start.withColumns({c: F.lit(None).cast(kinds[c]) for c in ("last", "first_write")})
        table.merge(start.select(*columns), 0, lambda _, rows: rows)

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = wh.verify(wh.events(batch.dropDuplicates(["entry_id"]), routes), event_jobs.SIGNATURE_PREFIXES)
        found = wh.handled(checked.filter("accepted"), pull_request_event).withColumn("_r", F.parse_json("record"))
        number, title = jsonx.get("_r", "$.id"), jsonx.value_text(jsonx.get("_r", "$.title"))
        at = F.expr("try_cast(trim(queued_at_ns) AS decimal(38,0))").alias("at")
        events = found.filter(~jsonx.is_falsy(number)).select(
            jsonx.value_text(number).alias("identifier"),
            F.lit(None).cast(kinds["stored"]).alias("stored"),
            F.struct(at, "entry_id", "op", title.alias("title")).alias("last"),
            F.when(F.col("op") == "upsert", F.struct(at, "entry_id")).alias("first_write"),
        )
        table.merge(cut(events), batch_id + 1, _pull_request_state)

    runner.run_batches(event_jobs._stream(spark, folder), out, handle)
    written = F.coalesce(F.col("last.op") == "upsert", F.lit(False))
    ours = (F.col("first_write") < F.struct("last.at", "last.entry_id")) | (F.col("stored.owner") == owner)
    gone = F.coalesce((F.col("last.op") == "delete") & (ours | F.col("stored").isNull()), F.lit(False))
    return table.read().filter(~gone).select(
        "identifier",
        F.when(written, F.col("last.title")).otherwise(F.col("stored.title")).alias("title"),
        F.when(written, F.lit(owner)).otherwise(F.col("stored.owner")).alias("owner"),
        F.when(written, F.col("last.entry_id")).alias("last_entry"),
    )
