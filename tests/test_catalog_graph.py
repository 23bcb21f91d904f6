"""Reconciliation and graph walks on hand-built catalogs, against brute-force Python versions."""

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from entityloom.operators import catalog as cat
from entityloom.operators import graph

CATALOG_SCHEMA = (
    "blueprint string, identifier string, title string, icon string, team array<string>, properties string, "
    "relations array<struct<name:string,targets:array<string>>>, owner string, updated_at timestamp, is_stub boolean"
)
T0 = dt.datetime(2026, 6, 1)


def catalog(spark, rows):
    full = [(b, i, t, None, team, props, rels, "git", T0, False) for b, i, t, team, props, rels in rows]
    return spark.createDataFrame(full, CATALOG_SCHEMA)


def incoming(spark, rows):
    df = spark.createDataFrame(
        rows, "blueprint string, identifier string, title string, team array<string>, props string, rels string"
    )
    return df.select(
        "blueprint",
        "identifier",
        "title",
        F.lit(None).cast("string").alias("icon"),
        "team",
        F.parse_json("props").alias("props"),
        F.parse_json("rels").alias("rels"),
        F.lit(True).alias("sets_title"),
        F.lit(False).alias("sets_icon"),
        F.lit(True).alias("sets_team"),
        F.lit("git").alias("integration"),
    )


def test_changed_entities_rules(spark):
    stored = catalog(
        spark,
        [
            ("svc", "same", "A", ["t2", "t1"], '{"a": 1, "b": {"x": 1, "y": 2}}', [("dep", ["d1"])]),
            ("svc", "extra-null", "A", [], '{"a": 1, "z": null}', []),
            ("svc", "title", "A", [], "{}", []),
            ("svc", "array-order", "A", [], '{"l": [1, 2]}', []),
            ("svc", "missing-key", "A", [], '{"a": 1}', []),
            ("svc", "relation", "A", [], "{}", [("dep", ["d1"])]),
        ],
    )
    inc = incoming(
        spark,
        [
            ("svc", "same", "A", ["t1", "t2"], '{"b": {"y": 2, "x": 1.0}, "a": 1}', '{"dep": ["d1"]}'),
            ("svc", "extra-null", "A", [], '{"a": 1}', "{}"),
            ("svc", "title", "B", [], "{}", "{}"),
            ("svc", "array-order", "A", [], '{"l": [2, 1]}', "{}"),
            ("svc", "missing-key", "A", [], '{"a": 1, "n": null}', "{}"),
            ("svc", "relation", "A", [], "{}", '{"dep": "d2"}'),
            ("svc", "new", "A", [], "{}", "{}"),
        ],
    )
    got = {r.identifier: r.change for r in cat.changed_entities(inc, stored).collect()}
    assert got == {"title": "changed", "array-order": "changed", "missing-key": "changed", "relation": "changed", "new": "new"}


def test_upsert_merges_and_null_overwrites(spark):
    stored = catalog(spark, [("svc", "a", "old", ["t"], '{"keep": 1, "over": 2, "nulled": 3}', [("dep", ["x"])])])
    inc = incoming(spark, [("svc", "a", "new", None, '{"over": 5, "nulled": null}', '{"owner": "o"}')])
    row = cat.upsert(inc, stored, F.lit(T0).cast("timestamp")).collect()[0]
    assert row.title == "new"
    assert row.properties == '{"keep":1,"nulled":null,"over":5}'
    assert row.relations == '{"dep":["x"],"owner":["o"]}'


def test_key_diff_partitions_the_keys(spark):
    rnd = random.Random(3)
    before = {("b", str(rnd.randrange(40))) for _ in range(30)}
    after = {("b", str(rnd.randrange(40))) for _ in range(30)}
    b = spark.createDataFrame(sorted(before) + sorted(before)[:3], "blueprint string, identifier string")
    a = spark.createDataFrame(sorted(after), "blueprint string, identifier string")
    got = {(r.blueprint, r.identifier): r.change for r in cat.key_diff(a, b).collect()}
    want = {k: "created" for k in after - before}
    want.update({k: "deleted" for k in before - after})
    want.update({k: "modified" for k in before & after})
    assert got == want


def test_delete_gate():
    assert cat.delete_gate(9, 10, 0, 0.9)
    assert not cat.delete_gate(10, 10, 0, 0.9)
    assert not cat.delete_gate(1, 10, 1, 0.9)
    assert cat.delete_gate(0, 0, 0, 0.9)


def brute_cascade(seeds, edges):
    deleted = {s: 0 for s in seeds}
    frontier = list(seeds)
    depth = 0
    while frontier:
        depth += 1
        nxt = []
        for node in frontier:
            for src, dst in edges:
                if dst == node and src not in deleted:
                    deleted[src] = depth
                    nxt.append(src)
        frontier = nxt
    return deleted


def test_cascade_matches_breadth_first_search(spark):
    rnd = random.Random(7)
    nodes = [("n", str(i)) for i in range(25)]
    edges = {(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(40)}
    edges = {(s, d) for s, d in edges if s != d}
    seeds = [nodes[0], nodes[1]]
    e = spark.createDataFrame(
        [(s[0], s[1], d[0], d[1]) for s, d in edges], "src_blueprint string, src_identifier string, dst_blueprint string, dst_identifier string"
    )
    s = spark.createDataFrame(seeds, "blueprint string, identifier string")
    got = {(r.blueprint, r.identifier): r.depth for r in graph.cascade(s, e).collect()}
    assert got == brute_cascade(seeds, edges)


def brute_levels(nodes, edges):
    targets = {n: {t for (s, t) in edges if s == n and t != n and t in nodes} for n in nodes}
    level, out = 0, {}
    while True:
        ready = [n for n in nodes if n not in out and all(t in out for t in targets[n])]
        if not ready:
            break
        for n in ready:
            out[n] = level
        level += 1
    return {n: out.get(n) for n in nodes}


def test_levels_match_peeling_with_cycles(spark):
    rnd = random.Random(11)
    ids = [str(i) for i in range(30)]
    edges = {(rnd.choice(ids), rnd.choice(ids)) for _ in range(35)}
    edges |= {("28", "29"), ("29", "28"), ("27", "28"), ("26", "26")}
    n = spark.createDataFrame([("b", i) for i in ids], "blueprint string, identifier string")
    e = spark.createDataFrame([("b", s, t) for s, t in edges] + [("b", "1", "ghost")], "blueprint string, identifier string, target string")
    got = {r.identifier: r.level for r in graph.levels(n, e).collect()}
    assert got == brute_levels(set(ids), edges)
    assert got["28"] is None and got["27"] is None


def test_walk_to_root_with_cycle_and_unknown_parent(spark):
    rows = [("a", None), ("b", "a"), ("c", "b"), ("d", "zz"), ("x", "y"), ("y", "x")]
    df = spark.createDataFrame(rows, "node_id string, parent_id string")
    got = {r.node_id: (r.root_id, r.depth, r.path) for r in graph.walk_to_root(df).collect()}
    assert got["c"] == ("a", 2, "a/b/c")
    assert got["d"] == ("d", 0, "d")
    assert got["x"] == (None, None, None)


def changes(spark, rows):
    df = spark.createDataFrame(
        rows,
        "blueprint string, identifier string, op string, integration string, seq int, title string, "
        "props string, sets_title boolean",
    )
    return df.select(
        "blueprint",
        "identifier",
        "op",
        "integration",
        F.struct("seq").alias("_order"),
        "title",
        F.lit(None).cast("string").alias("icon"),
        F.lit(None).cast("array<string>").alias("team"),
        F.parse_json(F.coalesce("props", F.lit("{}"))).alias("props"),
        F.parse_json(F.lit("{}")).alias("rels"),
        "sets_title",
        F.lit(False).alias("sets_icon"),
        F.lit(False).alias("sets_team"),
    )


def test_changes_apply_per_key_in_order(spark):
    stored = spark.createDataFrame(
        [
            ("svc", "a", "A", None, [], '{"a": 1, "b": 2}', [], "git", T0, False),
            ("svc", "b", "B", None, [], "{}", [], "git", T0, False),
            ("svc", "c", "C", None, [], "{}", [], "manual", T0, False),
            ("svc", "e", "E", None, [], '{"old": 1}', [], "git", T0, False),
        ],
        CATALOG_SCHEMA,
    )
    log = changes(
        spark,
        [
            ("svc", "a", "upsert", "git", 1, None, '{"b": 3}', False),
            ("svc", "a", "upsert", "git", 2, "A2", '{"c": 4}', True),
            ("svc", "b", "delete", "git", 1, None, None, False),
            ("svc", "c", "delete", "git", 1, None, None, False),
            ("svc", "d", "upsert", "git", 1, "D", '{"y": 1}', True),
            ("svc", "d", "delete", "git", 2, None, None, False),
            ("svc", "d", "upsert", "git", 3, None, '{"z": 1}', False),
            ("svc", "e", "delete", "git", 1, None, None, False),
            ("svc", "e", "upsert", "git", 2, "E2", '{"n": 1}', True),
        ],
    )
    got = {r.identifier: r for r in cat.apply_changes(stored, log, F.lit(T0).cast("timestamp")).collect()}
    assert set(got) == {"a", "c", "d", "e"}
    assert (got["a"].title, got["a"].properties) == ("A2", '{"a":1,"b":3,"c":4}')
    assert got["c"].owner == "manual"  # a delete by another integration is ignored
    assert (got["d"].title, got["d"].properties) == (None, '{"z":1}')  # rebuilt only from changes after the delete
    assert (got["e"].title, got["e"].properties) == ("E2", '{"n":1}')


def test_any_split_of_the_log_gives_the_same_catalog(spark):
    rnd = random.Random(21)
    stored = spark.createDataFrame(
        [("svc", f"k{i}", f"T{i}", None, [], '{"p": 0}', [], rnd.choice(["git", "manual"]), T0, False) for i in range(6)],
        CATALOG_SCHEMA,
    )
    rows = []
    for seq in range(40):
        key = f"k{rnd.randrange(9)}"
        if rnd.random() < 0.3:
            rows.append(("svc", key, "delete", rnd.choice(["git", "tracker"]), seq, None, None, False))
        else:
            props = json.dumps({rnd.choice("pqr"): rnd.randrange(5)})
            rows.append(("svc", key, "upsert", "git", seq, f"t{seq}", props, rnd.random() < 0.5))
    now = F.lit(T0).cast("timestamp")

    def snapshot(df):
        return sorted((r.identifier, r.title, r.properties, r.owner) for r in df.collect())

    whole = snapshot(cat.apply_changes(stored, changes(spark, rows), now))
    for cut in (10, 25):
        first = cat.apply_changes(stored, changes(spark, rows[:cut]), now)
        first = first.select(
            *cat.KEY, "title", "icon", "team", "properties",
            F.transform(
                F.map_entries(F.from_json("relations", "map<string,array<string>>")),
                lambda e: F.struct(e["key"].alias("name"), e["value"].alias("targets")),
            ).alias("relations"),
            "owner", "updated_at", "is_stub",
        )
        assert snapshot(cat.apply_changes(first, changes(spark, rows[cut:]), now)) == whole


def test_protection_follows_declared_relations_one_hop(spark):
    blueprints = spark.createDataFrame(
        [("svc", [("owner", "team", False, False)]), ("team", [])],
        "blueprint string, relations array<struct<name:string,target:string,many:boolean,required:boolean>>",
    )
    kept = catalog(
        spark,
        [
            ("svc", "s1", "S", [], "{}", [("owner", ["t1"])]),
            ("svc", "s2", "S", [], "{}", [("undeclared", ["t2"])]),
        ],
    )
    incoming_rows = incoming(spark, [("svc", "s3", "S", [], "{}", '{"owner": ["t3"]}')])
    doomed = spark.createDataFrame(
        [("team", "t1"), ("team", "t2"), ("team", "t3"), ("svc", "t1"), ("team", "t4")], "blueprint string, identifier string"
    )
    got = {(r.blueprint, r.identifier): r.spared for r in graph.protected(doomed, kept, incoming_rows, blueprints).collect()}
    assert got == {
        ("team", "t1"): True,  # a kept row points at it
        ("team", "t2"): False,  # only through a relation the blueprint does not declare
        ("team", "t3"): True,  # an incoming entity points at it
        ("svc", "t1"): False,  # same identifier, other blueprint
        ("team", "t4"): False,
    }
