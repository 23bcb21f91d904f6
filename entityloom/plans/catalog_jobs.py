"""Jobs that reconcile a run with the catalog and walk its relation graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import jsonx
from ..functions.paths import resource_type_of_uri
from ..operators import catalog as cat
from ..operators import checks, graph
from ..operators import mapping as mp
from ..session import cut, run_dir
from ..sources.records import latest_by, object_records
from ..sources.tables import read_table
from . import common


def changed_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming keys that are new or differ from the catalog in title, team, properties or relations."""
    return cat.changed_entities(common.incoming(spark, folder), common.catalog(spark, folder))


def upsert_entities(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog after merging the run's entities into it, written as a new table."""
    merged = cat.upsert(common.incoming(spark, folder), common.catalog(spark, folder), common.run_at())
    path = run_dir(spark, "catalog")
    merged.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select(
        "blueprint", "identifier", "title", "team", "properties", "relations", "owner", "is_stub"
    )


def relation_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct typed edges of the relations each blueprint declares."""
    return graph.relation_edges(common.catalog(spark, folder), common.blueprints(spark, folder))


def stub_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Relation targets missing from the catalog, one stub each with its referrer count."""
    catalog = common.catalog(spark, folder)
    edges = graph.relation_edges(catalog, common.blueprints(spark, folder))
    return graph.missing_targets(edges, catalog, create=True)


def rejected_relations(spark: SparkSession, folder: str) -> DataFrame:
    """Relation targets missing from the catalog, one row per referring entity, for runs that do not create stubs.

    Such a run refuses the referring rows instead of creating bare targets;
    this is the list it reports.
    """
    catalog = common.catalog(spark, folder)
    edges = graph.relation_edges(catalog, common.blueprints(spark, folder))
    return graph.missing_targets(edges, catalog, create=False).select(
        "src_blueprint", "src_identifier", F.col("blueprint").alias("dst_blueprint"), F.col("identifier").alias("dst_identifier")
    )


def _stale_with_gate(spark: SparkSession, folder: str) -> tuple[DataFrame, bool]:
    ms = common.mappings(spark, folder)
    recs = common.records(spark, folder)
    catalog = common.catalog(spark, folder)
    owned = cat.owned(catalog, sorted({m.integration for m in ms}), common.run_at())
    produced = mp.map_entities(recs, ms).select(*cat.KEY)
    stale = cut(cat.stale(owned, produced).select(*cat.KEY))
    errors = mp.label_records(recs, ms).filter(F.col("status") == "error").count()
    gate = cat.delete_gate(stale.count(), owned.count(), errors, common.DELETE_THRESHOLD)
    return stale, gate


def stale_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Owned catalog rows the run did not produce, with the run-wide deletion gate."""
    stale, gate = _stale_with_gate(spark, folder)
    return stale.select(*cat.KEY, F.lit(gate).alias("delete"))


def protect_related(spark: SparkSession, folder: str) -> DataFrame:
    """Stale rows due for deletion, spared when a kept entity points at them (one hop)."""
    stale, gate = _stale_with_gate(spark, folder)
    doomed = stale.select(*cat.KEY) if gate else stale.select(*cat.KEY).filter(F.lit(False))
    catalog = common.catalog(spark, folder)
    kept = catalog.join(doomed, cat.KEY, "left_anti")
    return graph.protected(doomed, kept, common.incoming(spark, folder), common.blueprints(spark, folder))


def delete_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Manually owned rows deleted with every row that requires them, transitively, with depth."""
    catalog = common.catalog(spark, folder)
    edges = graph.relation_edges(catalog, common.blueprints(spark, folder)).filter(F.col("required"))
    live = catalog.select(F.col("blueprint").alias("dst_blueprint"), F.col("identifier").alias("dst_identifier"))
    edges = edges.join(live, ["dst_blueprint", "dst_identifier"], "left_semi")
    seeds = catalog.filter(F.col("owner") == "manual")
    return graph.cascade(seeds, edges).select(*cat.KEY, F.col("depth").cast("int"))


def owned_by(spark: SparkSession, folder: str, owner: str = "git-sync") -> DataFrame:
    """Catalog rows written by one integration and last updated before the run."""
    rows = cat.owned(common.catalog(spark, folder), [owner], common.run_at())
    return rows.select(*cat.KEY, "updated_at", "is_stub")


def sync_key_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Dry run by key: entities the full sync would create, touch or delete."""
    ms = common.mappings(spark, folder)
    produced = mp.map_entities(common.records(spark, folder), ms).select(*cat.KEY)
    existing = cat.owned(common.catalog(spark, folder), sorted({m.integration for m in ms}))
    return cat.key_diff(produced, existing)


def dependency_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Topological level per catalog row; relation targets come first, cycles get none."""
    catalog = common.catalog(spark, folder)
    edges = catalog.select(*cat.KEY, F.explode("relations").alias("r")).select(
        *cat.KEY, F.explode("r.targets").alias("target")
    ).filter(F.col("target").isNotNull())
    return graph.levels(catalog.select(*cat.KEY), edges).select(*cat.KEY, F.col("level").cast("int"))


def validate_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of blueprint rules by live catalog rows."""
    return checks.validate(common.catalog(spark, folder), common.blueprints(spark, folder))


def calculated_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Pull requests as a typed table, one column per declared property."""
    return checks.typed_view(common.catalog(spark, folder), common.blueprints(spark, folder), "pull_request")


# Open pull requests and platform issues written by the git or tracker integration.
OPEN_OR_PLATFORM = {
    "combinator": "and",
    "rules": [
        {"property": "$blueprint", "operator": "in", "value": ["pull_request", "issue"]},
        {
            "combinator": "or",
            "rules": [
                {"property": "status", "operator": "=", "value": "open"},
                {"property": "$identifier", "operator": "contains", "value": "PLAT-"},
            ],
        },
        {
            "combinator": "or",
            "rules": [
                {"property": "$owner", "operator": "=", "value": "git-sync"},
                {"property": "$owner", "operator": "=", "value": "tracker-sync"},
            ],
        },
    ],
}


def rule_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows matching a nested and/or rule tree."""
    return common.catalog(spark, folder).filter(checks.rule_column(OPEN_OR_PLATFORM)).select(*cat.KEY, "owner")


def mirror_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Each pull request's repository language, read along its repository relation."""
    out = checks.mirror(common.catalog(spark, folder), "pull_request", "repository", "repository", "language")
    return out.withColumnRenamed("_value", "repository_language")


def resolve_search(spark: SparkSession, folder: str) -> DataFrame:
    """Each issue's assignee resolved to the one user entity of that identifier."""
    from ..sources.records import latest_by, object_records

    issues = latest_by(object_records(spark, folder, "issue"), jsonx.get("raw", "$.key", "string"))
    issues = issues.select(
        jsonx.get("raw", "$.key", "string").alias("issue_key"),
        jsonx.get("raw", "$.fields.assignee.displayName", "string").alias("_who"),
    )
    users = (
        common.catalog(spark, folder)
        .filter(F.col("blueprint") == "user")
        .groupBy(F.col("identifier").alias("_who"))
        .agg(F.count("*").alias("_n"), F.min("identifier").alias("_user"))
    )
    j = issues.join(users, "_who", "left")
    status = F.when(F.col("_n").isNull(), F.lit("none")).when(F.col("_n") == 1, F.lit("resolved")).otherwise(
        F.lit("ambiguous")
    )
    return j.select(
        "issue_key", F.when(F.col("_n") == 1, F.col("_user")).alias("user_identifier"), status.alias("status")
    )


def replace_entities(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog after a run in replace mode, written as a new table: nothing of a stored row survives its new version."""
    replaced = cat.replace(common.incoming(spark, folder), common.catalog(spark, folder), common.run_at())
    path = run_dir(spark, "catalog")
    replaced.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).drop("updated_at")


RETIRED = "git-sync"


def retire_integration(spark: SparkSession, folder: str) -> DataFrame:
    """Take an integration out of the catalog: which of its rows go, and which stay because others require them.

    The remaining catalog is written as a new table.
    """
    catalog = cut(common.catalog(spark, folder))
    candidates = cat.owned(catalog, [RETIRED])
    remaining = catalog.filter(~F.col("owner").eqNullSafe(RETIRED))
    judged = cut(graph.retire(candidates, remaining, common.blueprints(spark, folder)))
    left = catalog.join(judged.filter("outcome = 'deleted'"), cat.KEY, "left_anti")
    left.write.mode("errorifexists").parquet(run_dir(spark, "catalog"))
    return judged


def incident_owners(spark: SparkSession, folder: str) -> DataFrame:
    """Each incident with the titles of the teams that own its service."""
    path = [("service", "service"), ("teams", "team")]
    return checks.mirror_path(common.catalog(spark, folder), "incident", path, F.col("title")).withColumnRenamed("values", "owner_teams")


def link_services(spark: SparkSession, folder: str) -> DataFrame:
    """Each on-call service with its teams and repositories in the catalog.

    Teams are those that the service lists. Repositories are titled like the service, or contain the first two parts of its
    name: 'svc-cache-login' finds all whose title contains 'svc-cache-'.
    """
    services = object_records(spark, folder, "service").withColumn("_id", jsonx.get("raw", "$.id"))
    services = latest_by(services.filter(~jsonx.is_falsy("_id")).withColumn("service_id", jsonx.value_text("_id")), "service_id")
    name = jsonx.value_text(jsonx.get("raw", "$.name"))
    listed = F.transform(jsonx.as_array(jsonx.get("raw", "$.teams")), lambda t: jsonx.value_text(jsonx.get(t, "$.id")))
    services = cut(
        services.select(
            "service_id", listed.alias("listed"), F.nullif(name, F.lit("")).alias("name"), F.nullif(F.regexp_extract(name, "^[^-]*-[^-]*-", 0), F.lit("")).alias("stem")
        )
    )
    catalog = common.catalog(spark, folder)

    def rows(blueprint: str) -> DataFrame:
        return catalog.filter((F.col("blueprint") == blueprint) & (F.col("identifier") != ""))

    teams = (
        services.select("service_id", F.explode("listed").alias("identifier"))
        .join(rows("team").select("identifier"), "identifier")
        .groupBy("service_id")
        .agg(F.sort_array(F.collect_set("identifier")).alias("teams"))
    )
    repositories = rows("repository").select(F.col("identifier").alias("id"), F.col("title").alias("text"))
    titled = repositories.groupBy(F.col("text").alias("name")).agg(F.collect_set("id").alias("titled"))
    stems = services.select("stem").filter("stem is not null").distinct()
    holding = checks.containing(repositories, stems).groupBy("stem").agg(F.collect_set("id").alias("holding"))
    none = F.array().cast("array<string>")
    return (
        services.join(teams, "service_id", "left")
        .join(titled, "name", "left")
        .join(holding, "stem", "left")
        .select(
            "service_id",
            F.coalesce("teams", none).alias("teams"),
            F.sort_array(F.array_union(F.coalesce("titled", none), F.coalesce("holding", none))).alias("repositories"),
        )
    )


# Trees of the sources: where a node's id and children stand, and which nodes become entities.
TREES = {
    "area": graph.TreeShape("identifier", "children", ("structureType", frozenset({"area"})), prune=True),
    "portfolio": graph.TreeShape("key", "subViews", ("qualifier", frozenset({"VW", "SVW"})), keep_root=True),
    "job_folder": graph.TreeShape("url", "jobs", ("buildable", frozenset({True}))),
}


def flatten_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Areas, portfolios and job folders as one row per node with its parent."""
    return graph.flatten_trees(read_table(spark, folder, "nested_trees"), TREES)


def resource_types(spark: SparkSession, folder: str) -> DataFrame:
    """The type of every cloud resource, read from its hierarchical URI."""
    return read_table(spark, folder, "resource_inventory").select("inventory_seq", resource_type_of_uri("resource_uri").alias("resource_type"))
