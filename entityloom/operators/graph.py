"""Relation graph of the catalog: typed edges, missing targets, cascades and levels.

Edges are rows; walking the graph is a loop of joins, one hop per step, with
the frontier cut from its lineage by a reliable checkpoint every step. Only
the size of the frontier goes to the driver, to decide when to stop.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .catalog import KEY, incoming_relations
from ..session import cut
from .config import small

# Python workers may not have this package installed: ship this module's UDF code by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def declared_relations(blueprints: DataFrame) -> DataFrame:
    """(blueprint, relation, dst_blueprint, many, required) for every relation a blueprint declares."""
    return small(
        blueprints.select("blueprint", F.explode("relations").alias("r")).select(
            "blueprint",
            F.col("r.name").alias("relation"),
            F.col("r.target").alias("dst_blueprint"),
            F.coalesce(F.col("r.many"), F.lit(False)).alias("many"),
            F.coalesce(F.col("r.required"), F.lit(False)).alias("required"),
        ).dropDuplicates(["blueprint", "relation"])
    )


def relation_edges(catalog: DataFrame, blueprints: DataFrame) -> DataFrame:
    """Distinct typed edges of declared relations; empty and null targets give none."""
    rels = catalog.select(
        F.col("blueprint").alias("src_blueprint"),
        F.col("identifier").alias("src_identifier"),
        F.explode("relations").alias("r"),
    ).select(
        "src_blueprint", "src_identifier", F.col("r.name").alias("relation"), F.explode("r.targets").alias("dst_identifier")
    )
    decl = declared_relations(blueprints).withColumnRenamed("blueprint", "src_blueprint")
    return (
        rels.filter(F.col("dst_identifier").isNotNull() & (F.col("dst_identifier") != ""))
        .join(F.broadcast(decl), ["src_blueprint", "relation"])
        .select("src_blueprint", "src_identifier", "relation", "dst_blueprint", "dst_identifier", "required")
        .distinct()
    )


def missing_targets(edges: DataFrame, catalog: DataFrame, create: bool = True) -> DataFrame:
    """Relation targets with no catalog row.

    With ``create`` one 'stub' row per distinct missing target counting its
    distinct referring entities; without, one 'rejected' row per referring
    entity and missing target.
    """
    keys = catalog.select(F.col("blueprint").alias("dst_blueprint"), F.col("identifier").alias("dst_identifier"))
    missing = edges.join(keys, ["dst_blueprint", "dst_identifier"], "left_anti")
    if create:
        return missing.groupBy(
            F.col("dst_blueprint").alias("blueprint"), F.col("dst_identifier").alias("identifier")
        ).agg(
            F.lit("stub").alias("kind"),
            F.count_distinct("src_blueprint", "src_identifier").alias("referrers"),
        )
    return missing.select(
        "src_blueprint",
        "src_identifier",
        F.col("dst_blueprint").alias("blueprint"),
        F.col("dst_identifier").alias("identifier"),
        F.lit("rejected").alias("kind"),
        F.lit(1).cast("bigint").alias("referrers"),
    ).distinct()


def stubs(missing: DataFrame, owner: Column, updated_at: Column) -> DataFrame:
    """Bare catalog rows for missing targets."""
    return missing.select(
        *KEY,
        F.lit(None).cast("string").alias("title"),
        F.lit(None).cast("string").alias("icon"),
        F.array().cast("array<string>").alias("team"),
        F.lit("{}").alias("properties"),
        F.array().cast("array<struct<name:string,targets:array<string>>>").alias("relations"),
        owner.alias("owner"),
        updated_at.alias("updated_at"),
        F.lit(True).alias("is_stub"),
    )


def _cut(df: DataFrame) -> DataFrame:
    return cut(df)


def cascade(seeds: DataFrame, edges: DataFrame, max_steps: int | None = None) -> DataFrame:
    """Seeds and, transitively, the sources whose required edges point at a deleted row.

    ``edges`` holds (src_blueprint, src_identifier, dst_blueprint,
    dst_identifier) of required relations. Breadth first: a row first reached
    at step d has depth d, one more than the smallest depth among its deleted
    targets.
    """
    deps = edges.select(
        F.col("dst_blueprint").alias("blueprint"),
        F.col("dst_identifier").alias("identifier"),
        F.col("src_blueprint").alias("nb"),
        F.col("src_identifier").alias("ni"),
    ).distinct()
    deleted = _cut(seeds.select(*KEY).distinct().withColumn("depth", F.lit(0)))
    frontier = deleted
    depth = 0
    while frontier.count() > 0 and (max_steps is None or depth < max_steps):
        depth += 1
        reached = frontier.select(*KEY).join(deps, KEY).select(F.col("nb").alias("blueprint"), F.col("ni").alias("identifier"))
        frontier = _cut(reached.distinct().join(deleted.select(*KEY), KEY, "left_anti").withColumn("depth", F.lit(depth)))
        deleted = _cut(deleted.unionByName(frontier))
    return deleted


def retire(candidates: DataFrame, remaining: DataFrame, blueprints: DataFrame) -> DataFrame:
    """``blueprint, identifier, outcome, blockers`` for catalog rows that are to go without taking others along.

    A row that stays keeps what it requires, and what is kept keeps what it requires in turn, so refusals spread along
    required relations from ``remaining`` into ``candidates``. All that they do not reach is 'deleted', rows that only
    require each other included: the largest set that breaks no required relation. The others are 'refused', with the
    number of other rows that stay and require them. Each step follows one relation and carries only rows refused just
    then; missing targets and relations that are optional or undeclared never refuse.
    """
    required = F.broadcast(declared_relations(blueprints).filter("required").select("blueprint", "relation", "dst_blueprint"))
    going = candidates.select(*KEY, F.lit(True).alias("_going"))
    rows = candidates.select(*KEY, "relations").unionByName(remaining.select(*KEY, "relations"))
    needs = (
        rows.select(*KEY, F.explode("relations").alias("r"))
        .select(*KEY, F.col("r.name").alias("relation"), F.explode("r.targets").alias("target"))
        .join(required, ["blueprint", "relation"])
        .select(F.struct(*KEY).alias("source"), F.col("dst_blueprint").alias("blueprint"), F.col("target").alias("identifier"))
        .join(going.drop("_going"), KEY, "left_semi")
        .distinct()
        .filter(F.col("source") != F.struct(*KEY))
    )
    needs = cut(
        needs.join(going.select(F.struct(*KEY).alias("source"), "_going"), "source", "left").withColumn(
            "_going", F.coalesce("_going", F.lit(False))
        )
    )
    refused = fresh = cut(needs.filter(~F.col("_going")).select(*KEY).distinct())
    inner = needs.filter("_going").select("source", *KEY)
    while not fresh.isEmpty():
        reached = inner.join(fresh.select(F.struct(*KEY).alias("source")), "source", "left_semi").select(*KEY).distinct()
        fresh = cut(reached.join(refused, KEY, "left_anti"))
        refused = refused.unionByName(fresh)
    staying = refused.select(F.struct(*KEY).alias("source"), F.lit(True).alias("_stays"))
    blockers = (
        needs.join(staying, "source", "left").filter(~F.col("_going") | F.col("_stays")).groupBy(*KEY).agg(F.count("*").alias("blockers"))
    )
    judged = candidates.select(*KEY).join(blockers, KEY, "left").withColumn("blockers", F.coalesce("blockers", F.lit(0)))
    return judged.select(*KEY, F.when(F.col("blockers") > 0, "refused").otherwise("deleted").alias("outcome"), "blockers")


# Levels that are found before their rows are written as one table.
LEVELS_AT_ONCE = 50


def levels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Topological level per node: 0 with no remaining targets, n when all targets sit below n.

    ``nodes`` holds (blueprint, identifier); ``edges`` (blueprint,
    identifier, target) where target is an identifier, matched to every node
    with that identifier. Nodes on or behind a cycle keep a null level.
    """
    nodes = nodes.select(*KEY).distinct()
    e = (
        edges.filter(F.col("target") != F.col("identifier"))
        .select(*KEY, "target")
        .join(nodes.select(F.col("blueprint").alias("tb"), F.col("identifier").alias("target")), "target")
        .distinct()
    )
    e = cut(e.join(e.groupBy(*KEY).agg(F.count("*").alias("needed")), KEY))
    fresh = cut(nodes.join(e.select(*KEY).distinct(), KEY, "left_anti"))
    placed, level = fresh.withColumn("level", F.lit(0)), 0
    # Only nodes with some of their targets placed are carried along; the others wait in the edges.
    waiting = fresh.limit(0).select(*KEY, F.lit(0).cast("long").alias("needed"), F.lit(0).cast("long").alias("met"))
    while not fresh.isEmpty():
        level += 1
        below = fresh.select(F.col("blueprint").alias("tb"), F.col("identifier").alias("target"))
        freed = e.join(below, ["tb", "target"]).select(*KEY, "needed", F.lit(1).cast("long").alias("met"))
        touched = cut(waiting.unionByName(freed).groupBy(*KEY, "needed").agg(F.sum("met").alias("met")))
        fresh, waiting = touched.filter("met = needed").select(*KEY), touched.filter("met < needed")
        placed = placed.unionByName(fresh.withColumn("level", F.lit(level)))
        if level % LEVELS_AT_ONCE == 0:
            placed = cut(placed)
    return nodes.join(placed, KEY, "left").select(*KEY, "level")


def walk_to_root(nodes: DataFrame) -> DataFrame:
    """Root, depth and path of each node of a forest given by (node_id, parent_id).

    A parent that is null or not a known node ends the chain. Every step
    follows one more link for the chains still open; a chain that comes back
    to a node already on its path is a cycle and gets null root, depth and path.
    """
    links = nodes.select(F.col("node_id").alias("cur"), F.col("parent_id").alias("next"))
    known = nodes.select(F.col("node_id").alias("next"), F.lit(True).alias("_known"))
    state = _cut(
        nodes.select(
            "node_id",
            "parent_id",
            F.col("node_id").alias("cur"),
            F.array("node_id").alias("chain"),
            F.lit(False).alias("done"),
            F.lit(False).alias("cycle"),
        )
    )
    while state.filter(~F.col("done")).count() > 0:
        open_ = state.filter(~F.col("done")).join(links, "cur", "left").join(known, "next", "left")
        ends = F.col("next").isNull() | F.col("_known").isNull()
        loops = ~ends & F.array_contains(F.col("chain"), F.col("next"))
        stepped = open_.select(
            "node_id",
            "parent_id",
            F.when(ends | loops, F.col("cur")).otherwise(F.col("next")).alias("cur"),
            F.when(ends | loops, F.col("chain")).otherwise(F.concat(F.col("chain"), F.array("next"))).alias("chain"),
            (ends | loops).alias("done"),
            loops.alias("cycle"),
        )
        state = _cut(state.filter(F.col("done")).unionByName(stepped))
    ok = ~F.col("cycle")
    return state.select(
        "node_id",
        "parent_id",
        F.when(ok, F.element_at("chain", -1)).alias("root_id"),
        F.when(ok, F.size("chain") - 1).cast("int").alias("depth"),
        F.when(ok, F.array_join(F.reverse("chain"), "/")).alias("path"),
    )


@dataclass(frozen=True)
class TreeShape:
    """How one kind of nested tree is written, and which of its nodes are kept.

    ``keep`` is the field that decides and the values that pass. A rejected node leaves out its whole subtree with
    ``prune``, else only itself. ``keep_root`` keeps the root whatever it holds.
    """

    node_id: str
    children: str
    keep: tuple[str, frozenset]
    prune: bool = False
    keep_root: bool = False


# Nodes of one tree that are handed on at once.
NODE_ROWS = 10_000


def tree_nodes(payload: str, shape: TreeShape) -> Iterator[tuple[str | None, str | None, int, str | None]]:
    """``node_id, parent_id, depth, name`` of the kept nodes of a tree in JSON text, parents before children.

    Text that is no JSON object gives none. The walk keeps a list of open nodes instead of calling itself, so depth
    costs nothing; a child that is no object is not a node.
    """

    def text(value) -> str | None:
        if value is None or isinstance(value, str):
            return value
        return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)

    try:
        root = json.loads(payload)
    except ValueError:
        return
    field, values = shape.keep
    todo = [(root, None, 0)]
    while todo:
        node, parent, depth = todo.pop()
        if not isinstance(node, dict):
            continue
        value, own = node.get(field), text(node.get(shape.node_id))
        # 1 == True in Python, so the type is compared too.
        kept = (shape.keep_root and not depth) or any(type(value) is type(v) and value == v for v in values)
        if kept:
            yield own, parent, depth, text(node.get("name"))
        if kept or not shape.prune:
            below = node.get(shape.children)
            if isinstance(below, list):
                todo.extend((child, own, depth + 1) for child in reversed(below))


def flatten_trees(trees: DataFrame, shapes: dict[str, TreeShape]) -> DataFrame:
    """``tree_seq, kind, node_id, parent_id, depth, name``: one row per kept node of every tree, of any depth.

    ``trees`` has ``tree_seq``, ``kind`` and the tree as JSON text in ``payload``; kinds without a shape give no rows.
    ``parent_id`` is the id of the node right above, kept or not, and ``depth`` counts all levels. Repeated ids and
    trees keep their own rows. A tree is read by one task, as its text stands in one row, and its nodes leave in blocks.
    """

    def flat(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for seq, kind, payload in zip(batch["tree_seq"], batch["kind"], batch["payload"]):
                nodes = tree_nodes(payload, shapes[kind])
                while block := list(islice(nodes, NODE_ROWS)):
                    rows = pd.DataFrame(block, columns=["node_id", "parent_id", "depth", "name"])
                    yield rows.assign(tree_seq=seq, kind=kind)

    known = trees.filter(F.col("kind").isin(list(shapes)) & F.col("payload").isNotNull()).select("tree_seq", "kind", "payload")
    return known.mapInPandas(flat, "tree_seq long, kind string, node_id string, parent_id string, depth int, name string")


def protected(doomed: DataFrame, kept: DataFrame, incoming: DataFrame, blueprints: DataFrame) -> DataFrame:
    """Each key due for deletion with ``spared``: whether a kept catalog row or an incoming entity points at it.

    One hop through the relations the source's blueprint declares, matched on
    the declared target blueprint and the identifier. ``kept`` holds stored
    catalog rows, ``incoming`` mapped entities with ``rels`` (a VARIANT object).
    """
    decl = declared_relations(blueprints).withColumnRenamed("blueprint", "src_blueprint")
    stored = relation_edges(kept, blueprints).select("dst_blueprint", "dst_identifier")
    sent = (
        incoming.select(
            F.col("blueprint").alias("src_blueprint"), F.explode(incoming_relations("rels")).alias("relation", "targets")
        )
        .join(F.broadcast(decl), ["src_blueprint", "relation"])
        .select("dst_blueprint", F.explode("targets").alias("dst_identifier"))
    )
    pointed = (
        stored.unionByName(sent)
        .select(F.col("dst_blueprint").alias("blueprint"), F.col("dst_identifier").alias("identifier"))
        .distinct()
        .withColumn("_hit", F.lit(True))
    )
    return doomed.select(*KEY).join(pointed, KEY, "left").select(*KEY, F.coalesce("_hit", F.lit(False)).alias("spared"))
