"""Jobs that replace, retire, link and flatten catalog rows, against plain Python versions over the sample tables."""

import json
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from entityloom.operators import graph
from entityloom.plans import catalog_jobs, common, cost_jobs, record_jobs
from entityloom.sources.tables import read_table

TABLES = ["sf001", "odd"]


@pytest.fixture(params=TABLES)
def folder(request):
    return request.getfixturevalue(request.param)


def objects(spark, folder, kind):
    """(record_seq, payload) of the records of one kind that are JSON objects without repeated keys."""

    def unique(pairs):
        if len(dict(pairs)) < len(pairs):
            raise ValueError
        return dict(pairs)

    for row in read_table(spark, folder, "raw_records").filter(F.col("kind") == kind).orderBy("record_seq").collect():
        try:
            value = json.loads(row["payload"], object_pairs_hook=unique)
        except ValueError:
            continue
        if isinstance(value, dict):
            yield row["record_seq"], value


def catalog_rows(spark, folder):
    return {(r["blueprint"], r["identifier"]): r for r in common.catalog(spark, folder).collect()}


def retire_by_force(rows, going, required):
    """Refuse candidates until no remaining row requires a deleted one."""

    def needs(row):
        for relation in row["relations"] or []:
            target = required.get((row["blueprint"], relation["name"]))
            if target:
                yield from ((target, t) for t in relation["targets"] or [])

    wanted = {key: {t for t in needs(row) if t in rows and t != key} for key, row in rows.items()}
    deleted = set(going)
    while bad := {t for key, targets in wanted.items() if key not in deleted for t in targets} & deleted:
        deleted -= bad
    return {key: sum(key in wanted[k] for k in rows if k not in deleted) for key in going}


def required_relations(spark, folder):
    return {(b["blueprint"], r["name"]): r["target"] for b in common.blueprints(spark, folder).collect() for r in b["relations"] if r["required"]}


def test_retired_rows_equal_brute_force(spark, folder):
    rows = catalog_rows(spark, folder)
    want = retire_by_force(rows, {k for k, r in rows.items() if r["owner"] == "git-sync"}, required_relations(spark, folder))
    got = {(r["blueprint"], r["identifier"]): r for r in catalog_jobs.retire_integration(spark, folder).collect()}
    assert {k: r["blockers"] for k, r in got.items()} == want
    assert all(r["outcome"] == ("refused" if r["blockers"] else "deleted") for r in got.values())


def test_rows_that_require_only_each_other_go_and_chains_of_refusals_spread(spark):
    blueprints = spark.createDataFrame(
        [("node", [("needs", "node", True, True), ("likes", "node", True, False)])],
        "blueprint string, relations array<struct<name string, target string, many boolean, required boolean>>",
    )

    def rows(links):
        schema = "blueprint string, identifier string, relations array<struct<name string, targets array<string>>>"
        return spark.createDataFrame([("node", i, [(name, targets)]) for i, name, targets in links], schema)

    chain = [(f"c{i}", "needs", [f"c{i + 1}"]) for i in range(6)] + [("c6", "needs", ["missing"])]
    ring = [("r1", "needs", ["r2", None]), ("r2", "needs", ["r1", "r2"])]
    remaining = rows([("kept", "needs", ["c2", "c2"]), ("fan", "likes", ["r1"])])
    judged = {r["identifier"]: (r["outcome"], r["blockers"]) for r in graph.retire(rows(chain + ring), remaining, blueprints).collect()}
    assert judged == {f"c{i}": ("refused", 1) if i >= 2 else ("deleted", 0) for i in range(7)} | {"r1": ("deleted", 0), "r2": ("deleted", 0)}
    assert graph.retire(rows(ring).limit(0), remaining, blueprints).count() == 0


def test_replaced_entities_keep_nothing_of_the_stored_row(spark, folder):
    stored = catalog_rows(spark, folder)
    sent = {(r["blueprint"], r["identifier"]): r for r in common.incoming(spark, folder).withColumns({c: F.to_json(c) for c in ("props", "rels")}).collect()}
    out = catalog_jobs.replace_entities(spark, folder).collect()
    assert len(out) == len(stored.keys() | sent.keys())
    for row in out:
        key = (row["blueprint"], row["identifier"])
        properties, relations = json.loads(row["properties"]), json.loads(row["relations"])
        if key in sent:
            new = sent[key]
            lists = {n: [] if t is None else t if isinstance(t, list) else [t] for n, t in json.loads(new["rels"]).items()}
            want = (new["title"], new["icon"], new["team"] or [], json.loads(new["props"]), lists, new["integration"], False)
        else:
            old = stored[key]
            lists = {r["name"]: r["targets"] or [] for r in old["relations"]}
            want = (old["title"], old["icon"], old["team"], json.loads(old["properties"]), lists, old["owner"], old["is_stub"])
        assert (row["title"], row["icon"], row["team"], properties, relations, row["owner"], row["is_stub"]) == want
        assert list(properties) == sorted(properties) and list(relations) == sorted(relations)


def test_owners_of_incidents_come_over_every_target(spark, folder):
    rows = catalog_rows(spark, folder)

    def targets(key, name):
        return [t for r in rows[key]["relations"] if r["name"] == name for t in r["targets"]] if key in rows else []

    want = {
        i: sorted({rows["team", t]["title"] for s in targets((b, i), "service") for t in targets(("service", s), "teams") if ("team", t) in rows} - {None})
        for b, i in rows
        if b == "incident"
    }
    assert {r["identifier"]: r["owner_teams"] for r in catalog_jobs.incident_owners(spark, folder).collect()} == want


def test_services_link_to_every_match(spark, folder):
    rows = catalog_rows(spark, folder)
    services = {str(v["id"]): v for _, v in objects(spark, folder, "service") if v.get("id") not in (None, 0, "")}
    want = {}
    for service, v in services.items():
        ids, name = {t.get("id") for t in v.get("teams") or []}, v.get("name")
        stem = re.match("[^-]*-[^-]*-", name or "")
        hits = [i for (b, i), r in rows.items() if b == "repository" and name and r["title"] and (r["title"] == name or stem and stem[0] in r["title"])]
        want[service] = (sorted(i for b, i in rows if b == "team" and i in ids), sorted(hits))
    assert {r["service_id"]: (r["teams"], r["repositories"]) for r in catalog_jobs.link_services(spark, folder).collect()} == want


def nodes_by_force(node, kind, parent=None, depth=0):
    key, below, field, values = {
        "area": ("identifier", "children", "structureType", ["area"]),
        "portfolio": ("key", "subViews", "qualifier", ["VW", "SVW"]),
        "job_folder": ("url", "jobs", "buildable", [True]),
    }[kind]
    kept = node.get(field) in values or (kind == "portfolio" and not depth)
    if kept:
        yield node.get(key), parent, depth, node.get("name")
    if kept or kind != "area":
        for child in node.get(below) or []:
            yield from nodes_by_force(child, kind, node.get(key), depth + 1)


def test_flattened_trees_equal_a_recursive_walk(spark, folder):
    want = []
    for row in read_table(spark, folder, "nested_trees").collect():
        try:
            tree = json.loads(row["payload"])
        except ValueError:
            continue
        if isinstance(tree, dict):
            want += [(row["tree_seq"], row["kind"], *node) for node in nodes_by_force(tree, row["kind"])]
    got = [tuple(r) for r in catalog_jobs.flatten_tree(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr) and len(want) > 100


def test_deep_trees_and_rejected_nodes():
    deep = {"id": "0", "ok": 1}
    for i in range(1, 3000):  # a made-up tree of 3,000 levels, every third node rejected
        deep = {"id": str(i), "ok": 1 if i % 3 else True, "below": [deep, 7, None]}
    skip = graph.TreeShape("id", "below", ("ok", frozenset({1})))
    kept = list(graph.tree_nodes(json.dumps(deep), skip))
    assert [int(n[0]) for n in kept] == [i for i in range(2999, -1, -1) if i % 3 or not i]
    assert all(depth == 2999 - int(i) and parent == (str(int(i) + 1) if depth else None) for i, parent, depth, _ in kept)
    assert len(list(graph.tree_nodes(json.dumps(deep), graph.TreeShape("id", "below", ("ok", frozenset({1})), prune=True)))) == 2
    assert [list(graph.tree_nodes(t, skip)) for t in ("[]", "{", "3")] == [[], [], []]


def test_reviewers_are_loaded_once(spark, folder):
    want = {}
    for seq, v in objects(spark, folder, "pull_request"):
        nodes = (v.get("reviewRequests") or {}).get("nodes")
        for pos, user in enumerate(nodes if isinstance(nodes, list) else [nodes]):
            if isinstance(user, dict) and user.get("login"):
                name, number = (v.get("repository") or {}).get("full_name"), v.get("number")
                stamped = user | {"__full_name": name, "__number": None if number is None else str(number)}
                want.setdefault(user["login"], (seq, pos, json.dumps(stamped, sort_keys=True, separators=(",", ":"), ensure_ascii=False)))
    assert {r["login"]: tuple(r)[1:] for r in record_jobs.discover_reviewers(spark, folder).collect()} == want


def test_chargeback_adds_up(spark, folder):
    own, shared = defaultdict(float), defaultdict(float)
    for r in read_table(spark, folder, "cost_allocations").filter("window_start >= '2026-05-01' and window_start < '2026-06-01'").collect():
        cost = sum(r[c] or 0 for c in cost_jobs.COST_COLUMNS)
        if r["namespace"] in ("__idle__", "kube-system"):
            shared[r["cluster"]] += cost
        else:
            own[r["cluster"], next((x["value"] for x in r["labels"] if x["key"] == "team"), None)] += cost
    want = defaultdict(lambda: [0.0, 0.0])
    for (cluster, team), cost in own.items():
        want[team][0] += cost
        want[team][1] += shared[cluster] / sum(c == cluster for c, _ in own)
    got = {r["team"]: (r["own_cost"], r["shared_cost"], r["total"]) for r in cost_jobs.team_chargeback(spark, folder).collect()}
    assert got == {t: pytest.approx((a, b, a + b)) for t, (a, b) in want.items()}


def test_resource_types_of_odd_addresses(spark, folder):
    def kind(uri):
        parts = uri.split("/")
        return "Microsoft.Resources/resourceGroups" if len(parts) < 8 else "/".join(parts[6:8] + parts[9::2])

    rows = read_table(spark, folder, "resource_inventory").collect()
    want = {r["inventory_seq"]: None if r["resource_uri"] is None else kind(r["resource_uri"]) for r in rows}
    assert {r["inventory_seq"]: r["resource_type"] for r in catalog_jobs.resource_types(spark, folder).collect()} == want
