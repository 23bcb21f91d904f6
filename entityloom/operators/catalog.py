"""Catalog rows as the engine keeps them, and the reconciliation of a run against them.

A catalog row is keyed by (blueprint, identifier). Properties are a JSON
object held as text; relations a list of (name, targets). Incoming rows come
from the mapping step, one per key. Every comparison below is a join on the
key, so the catalog and the incoming rows are each shuffled once by key and
never gathered on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import jsonx

KEY = ["blueprint", "identifier"]


def empty_texts() -> Column:
    return F.array().cast("array<string>")


def relation_map(relations: Column | str) -> Column:
    """Stored relations as MAP<name, targets>; a name listed twice keeps its last entry."""
    rels = F.col(relations) if isinstance(relations, str) else relations
    names = F.array_distinct(F.transform(rels, lambda r: r["name"]))
    return F.map_from_entries(
        F.transform(
            names,
            lambda n: F.struct(
                n.alias("key"),
                F.coalesce(F.element_at(F.filter(rels, lambda r: r["name"] == n), -1)["targets"], empty_texts()).alias(
                    "value"
                ),
            ),
        )
    )


def relation_targets(relations: Column | str, name: str) -> Column:
    """Targets of one named relation of a stored row, [] when absent."""
    return F.coalesce(relation_map(relations)[name], empty_texts())


def incoming_relations(rels: Column | str) -> Column:
    """Mapped relations (a VARIANT object) as MAP<name, targets>."""
    m = jsonx.as_map(rels)
    return F.transform_values(F.coalesce(m, F.create_map().cast("map<string,variant>")), lambda _, v: jsonx.text_list(v))


def differs(inc: DataFrame, cat: DataFrame) -> Column:
    """Column over a join of incoming (prefix i_) and stored (prefix c_) rows: True when they differ.

    Title exactly; team as a set; each mapped property and relation. A stored
    null equals an incoming null, a key the catalog lacks always differs.
    """
    team_i = F.array_sort(F.array_distinct(F.coalesce(F.col("i_team"), empty_texts())))
    team_c = F.array_sort(F.array_distinct(F.coalesce(F.col("c_team"), empty_texts())))
    props_i = F.coalesce(jsonx.as_map("i_props"), F.create_map().cast("map<string,variant>"))
    props_c = jsonx.parse_properties("c_properties")
    rels_i = incoming_relations("i_rels")
    rels_c = relation_map("c_relations")
    same_props = F.forall(
        F.map_keys(props_i),
        lambda k: F.map_contains_key(props_c, k) & jsonx.same_json(props_i[k], props_c[k]),
    )
    same_rels = F.forall(
        F.map_keys(rels_i),
        lambda k: F.map_contains_key(rels_c, k) & (rels_i[k] == F.coalesce(rels_c[k], empty_texts())),
    )
    same = F.col("i_title").eqNullSafe(F.col("c_title")) & (team_i == team_c) & same_props & same_rels
    return ~F.coalesce(same, F.lit(False))


def _prefixed(df: DataFrame, prefix: str, cols: list[str]) -> DataFrame:
    return df.select(*KEY, *[F.col(c).alias(prefix + c) for c in cols])


def changed_entities(incoming: DataFrame, catalog: DataFrame) -> DataFrame:
    """Incoming keys that are new ('new') or differ from their catalog row ('changed')."""
    inc = _prefixed(incoming, "i_", ["title", "team", "props", "rels"])
    cat = _prefixed(catalog, "c_", ["title", "team", "properties", "relations"]).withColumn("_in_catalog", F.lit(True))
    joined = inc.join(cat, KEY, "left")
    change = F.when(F.col("_in_catalog").isNull(), F.lit("new")).when(differs(inc, cat), F.lit("changed"))
    return joined.select(*KEY, change.alias("change")).filter(F.col("change").isNotNull())


def relations_json(rel_map: Column) -> Column:
    """A MAP<name, targets> as canonical JSON text."""
    return jsonx.canonical(F.to_variant_object(rel_map))


def upsert(incoming: DataFrame, catalog: DataFrame, updated_at: Column) -> DataFrame:
    """Every catalog row and every incoming key, incoming merged over stored.

    Title, icon and team come from incoming when its mapping sets them;
    properties and relations are the stored object with each incoming key
    written over it (an explicit null overwrites, unsent keys stay).
    """
    inc = incoming.select(
        *KEY,
        F.lit(True).alias("_inc"),
        F.col("title").alias("i_title"),
        F.col("icon").alias("i_icon"),
        F.col("team").alias("i_team"),
        "sets_title",
        "sets_icon",
        "sets_team",
        F.coalesce(jsonx.as_map("props"), F.create_map().cast("map<string,variant>")).alias("i_props"),
        incoming_relations("rels").alias("i_rels"),
        F.col("integration").alias("i_owner"),
    )
    cat = catalog.select(
        *KEY,
        F.lit(True).alias("_cat"),
        F.col("title").alias("c_title"),
        F.col("icon").alias("c_icon"),
        F.col("team").alias("c_team"),
        jsonx.parse_properties("properties").alias("c_props"),
        relation_map("relations").alias("c_rels"),
        F.col("owner").alias("c_owner"),
        F.col("updated_at").alias("c_updated_at"),
        F.col("is_stub").alias("c_is_stub"),
    )
    j = cat.join(inc, KEY, "full")
    has_inc = F.col("_inc").isNotNull()

    def merged(stored: str, sent: str) -> Column:
        s = F.coalesce(F.col(stored), F.map_from_arrays(F.array(), F.array()).cast(j.schema[stored].dataType))
        kept = F.map_filter(s, lambda k, _: ~F.array_contains(F.map_keys(F.col(sent)), k))
        return F.when(has_inc, F.map_concat(kept, F.col(sent))).otherwise(s)

    def pick(flag: str, sent: str, stored: str) -> Column:
        return F.when(has_inc & F.col(flag), F.col(sent)).otherwise(F.col(stored))

    return j.select(
        *KEY,
        pick("sets_title", "i_title", "c_title").alias("title"),
        pick("sets_icon", "i_icon", "c_icon").alias("icon"),
        F.coalesce(pick("sets_team", "i_team", "c_team"), empty_texts()).alias("team"),
        jsonx.canonical(F.to_variant_object(merged("c_props", "i_props"))).alias("properties"),
        relations_json(merged("c_rels", "i_rels")).alias("relations"),
        F.when(has_inc, F.col("i_owner")).otherwise(F.col("c_owner")).alias("owner"),
        F.when(has_inc, updated_at).otherwise(F.col("c_updated_at")).alias("updated_at"),
        F.when(has_inc, F.lit(False)).otherwise(F.col("c_is_stub")).alias("is_stub"),
    )


def replace(incoming: DataFrame, catalog: DataFrame, updated_at: Column) -> DataFrame:
    """Every catalog row and every incoming key; an incoming entity takes the stored row's place whole.

    What the incoming entity does not send is gone: a null title or icon, an empty team, no property or relation. Sent
    nulls stay, a relation's single target becomes a list of one. ``incoming`` has one row per key; rows whose key does
    not come in keep what they hold.
    """
    empty = F.parse_json(F.lit("{}"))
    sent = incoming.select(
        *KEY,
        "title",
        "icon",
        F.coalesce("team", empty_texts()).alias("team"),
        jsonx.canonical(F.coalesce("props", empty)).alias("properties"),
        relations_json(incoming_relations("rels")).alias("relations"),
        F.col("integration").alias("owner"),
        updated_at.alias("updated_at"),
        F.lit(False).alias("is_stub"),
    )
    kept = catalog.join(incoming.select(*KEY), KEY, "left_anti").select(
        *KEY,
        "title",
        "icon",
        F.coalesce("team", empty_texts()).alias("team"),
        jsonx.canonical(F.to_variant_object(jsonx.parse_properties("properties"))).alias("properties"),
        relations_json(F.coalesce(relation_map("relations"), F.create_map().cast("map<string,array<string>>"))).alias("relations"),
        "owner",
        "updated_at",
        "is_stub",
    )
    return kept.unionByName(sent)


def owned(catalog: DataFrame, owners: list[str], before: Column | None = None) -> DataFrame:
    """Catalog rows written by one of ``owners`` (exact match), optionally last updated before a time."""
    cond = F.col("owner").isin(owners)
    if before is not None:
        cond = cond & (F.col("updated_at") < before)
    return catalog.filter(cond)


def stale(owned_rows: DataFrame, produced_keys: DataFrame) -> DataFrame:
    """Owned rows whose key the run did not produce."""
    return owned_rows.join(produced_keys.select(*KEY).distinct(), KEY, "left_anti")


def delete_gate(stale_count: int, owned_count: int, errors: int, threshold: float) -> bool:
    """Deletion goes ahead only for an error-free run whose stale share is within the threshold."""
    if errors > 0:
        return False
    if owned_count == 0:
        return True
    return stale_count / owned_count <= threshold


def key_diff(incoming_keys: DataFrame, existing_keys: DataFrame) -> DataFrame:
    """'created' (incoming only), 'modified' (both) or 'deleted' (existing only) per key."""
    i = incoming_keys.select(*KEY).distinct().withColumn("_i", F.lit(True))
    e = existing_keys.select(*KEY).distinct().withColumn("_e", F.lit(True))
    j = i.join(e, KEY, "full")
    change = (
        F.when(F.col("_e").isNull(), F.lit("created"))
        .when(F.col("_i").isNull(), F.lit("deleted"))
        .otherwise(F.lit("modified"))
    )
    return j.select(*KEY, change.alias("change"))


def _fold_entries(ups: DataFrame, col: str) -> DataFrame:
    """Per key: the VARIANT object ``col`` of all upserts folded in order, each name taking its last value sent."""
    entries = ups.select(*KEY, "_order", F.explode(jsonx.as_map(col)).alias("_name", "_value"))
    last = entries.groupBy(*KEY, "_name").agg(F.max_by("_value", "_order").alias("_value"))
    return last.groupBy(*KEY).agg(
        F.to_variant_object(F.map_from_entries(F.collect_list(F.struct("_name", "_value")))).alias(col)
    )


def fold_upserts(ups: DataFrame) -> DataFrame:
    """Upserts of one key folded in ``_order`` into one: title, icon and team from the last upsert that
    sets them, each property and relation from the last upsert that sends it, the writer of the last.

    Every step is a map-side combined aggregation, so a key changed very
    often still costs one row per task and property name.
    """
    fields = ups.groupBy(*KEY).agg(
        *[F.max_by(c, F.when(F.col(f"sets_{c}"), F.col("_order"))).alias(c) for c in ("title", "icon", "team")],
        *[F.bool_or(f"sets_{c}").alias(f"sets_{c}") for c in ("title", "icon", "team")],
        F.max_by("integration", "_order").alias("integration"),
    )
    empty = F.parse_json(F.lit("{}"))
    props = _fold_entries(ups, "props")
    rels = _fold_entries(ups, "rels")
    return (
        fields.join(props, KEY, "left")
        .join(rels, KEY, "left")
        .withColumn("props", F.coalesce("props", empty))
        .withColumn("rels", F.coalesce("rels", empty))
    )


def apply_changes(catalog: DataFrame, changes: DataFrame, updated_at: Column) -> DataFrame:
    """The catalog after a log of changes, applied per key in order.

    ``changes`` holds the key, ``op`` ('upsert' or 'delete'), ``integration``
    (the writer), an ``_order`` struct and the entity columns of the mapping
    step. Per key, the last delete counts when the integration that sent it
    owns the row at that point (the writer of the upsert just before it, else
    the stored owner): the row is removed and only the upserts after the
    delete rebuild it. A delete by another integration is ignored. The
    upserts that remain are folded in order and merged over the row.
    """
    dels = (
        changes.filter(F.col("op") == "delete")
        .groupBy(*KEY)
        .agg(F.max_by("integration", "_order").alias("_by"), F.max("_order").alias("_del_at"))
    )
    ups = changes.filter(F.col("op") == "upsert").join(dels, KEY, "left")
    before = ups.filter(F.col("_del_at").isNotNull() & (F.col("_order") < F.col("_del_at")))
    prior = before.groupBy(*KEY).agg(F.max_by("integration", "_order").alias("_prior"))
    stored = catalog.select(*KEY, F.col("owner").alias("_stored"))
    verdict = (
        dels.join(prior, KEY, "left")
        .join(stored, KEY, "left")
        .select(*KEY, "_del_at", (F.coalesce("_prior", "_stored") == F.col("_by")).alias("_effective"))
        .filter(F.coalesce("_effective", F.lit(False)))
    )
    kept_ups = ups.drop("_by", "_del_at").join(verdict, KEY, "left").filter(
        F.col("_del_at").isNull() | (F.col("_order") > F.col("_del_at"))
    )
    base = catalog.join(verdict.select(*KEY), KEY, "left_anti")
    return upsert(fold_upserts(kept_ups.drop("_del_at", "_effective")), base, updated_at)
