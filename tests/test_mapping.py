"""Mapping step on hand-built records: selector verdicts, falsy keys, expansion and last-wins keys."""

import json

from pyspark.sql import functions as F

from entityloom.operators import mapping as mp
from entityloom.sources.records import parse_records

RECORDS = [
    (1, "git", "repo", '{"id": 7, "name": "a", "team": ["x", "y"], "open": true, "labels": [{"n": "p"}, {"n": "q"}]}'),
    (2, "git", "repo", '{"id": 0, "name": "zero", "open": true}'),
    (3, "git", "repo", '{"id": "0", "name": "text zero", "open": true}'),
    (4, "git", "repo", '{"id": "", "name": "empty", "open": true}'),
    (5, "git", "repo", '{"id": 9, "name": "closed", "open": false}'),
    (6, "git", "repo", '{"id": 10, "name": "no flag"}'),
    (7, "git", "repo", '{"id": 11, "name": "text flag", "open": "true"}'),
    (8, "git", "repo", '[1, 2]'),
    (9, "git", "repo", '{"id": 12, "name": "trunc'),
    (10, "git", "repo", '{"id": 7, "name": "a again", "open": true, "labels": []}'),
    (11, "git", "repo", '{"id": 13, "id": 14, "open": true}'),
    (12, "other", "repo", '{"id": 99, "open": true}'),
]

REPO = mp.Mapping(
    integration="git",
    kind="repo",
    resource_index=0,
    selector="raw:open",
    identifier="raw:id::string",
    blueprint="'repository'",
    title="raw:name::string",
    team="raw:team",
    properties=(("name", "raw:name"), ("missing", "raw:nope")),
    relations=(("owner", "raw:team"),),
)
LABELS = mp.Mapping(
    integration="git",
    kind="repo",
    resource_index=1,
    selector="true",
    identifier="item:n::string",
    blueprint="'label'",
    items_to_parse="raw:labels",
    properties=(("parent", "raw:id"),),
)


def records(spark):
    df = spark.createDataFrame(RECORDS, "record_seq bigint, integration string, kind string, payload string")
    return parse_records(df)


def test_record_status(spark):
    got = {r.record_seq: r.status for r in records(spark).collect()}
    assert got[1] == "ok"
    assert got[8] == "not_object"
    assert got[9] == "unparsable"
    assert got[11] == "unparsable"  # an object repeating a key is refused


def test_selector_verdicts(spark):
    got = {r.record_seq: r.status for r in mp.label_records(records(spark), [REPO]).collect()}
    assert got[1] == "passed"
    assert got[5] == "filtered"
    assert got[6] == "error"  # missing field: selector gives null
    assert got[7] == "error"  # the text "true" is not a boolean
    assert got[8] == "error"
    assert 12 not in got  # other integration


def test_falsy_identifiers_are_invalid(spark):
    mapped = {r.record_seq: r for r in mp.map_records(records(spark), [REPO]).collect()}
    assert mapped[1].status == "passed" and mapped[1].identifier == "7"
    assert mapped[2].status == "invalid"  # the number 0
    assert mapped[3].status == "passed" and mapped[3].identifier == "0"  # the text "0"
    assert mapped[4].status == "invalid"
    assert sorted(mapped[1].team) == ["x", "y"]
    assert "properties.missing" in mapped[1].null_fields


def test_entity_columns_are_canonical(spark):
    rows = mp.entity_columns(mp.map_entities(records(spark), [REPO])).collect()
    first = [r for r in rows if r.record_seq == 1][0]
    assert first.properties == '{"missing":null,"name":"a"}'
    assert first.relations == '{"owner":["x","y"]}'
    assert {r.record_seq for r in rows} == {1, 3, 10}


def test_expansion_drops_the_source_array(spark):
    rows = mp.map_entities(records(spark), [LABELS]).select("record_seq", "item_pos", "identifier").collect()
    assert sorted((r.record_seq, r.item_pos, r.identifier) for r in rows) == [(1, 0, "p"), (1, 1, "q")]
    exploded = mp.explode_items(records(spark), [LABELS]).collect()
    assert all('"labels"' not in r.parent for r in exploded)
    assert len(exploded) == 2  # an empty array gives no rows


def test_dedup_keeps_last_in_mapping_then_landing_order(spark):
    mapped = mp.map_entities(records(spark), [REPO, LABELS])
    dedup = mp.dedup_by_key(mapped).filter(F.col("identifier") == "7").collect()
    assert len(dedup) == 1 and dedup[0].record_seq == 10 and dedup[0].title == "a again"


def test_fields_computed_by_user_code(spark):
    import pandas as pd

    @F.pandas_udf("string")
    def shout(names: pd.Series) -> pd.Series:
        return names.str.upper() + "!"

    custom = mp.Mapping(
        integration="git",
        kind="repo",
        resource_index=0,
        selector=F.try_variant_get(F.col("raw"), "$.open", "boolean"),
        identifier="raw:id::string",
        blueprint="'repository'",
        title=shout(F.try_variant_get(F.col("raw"), "$.name", "string")),
        properties=(("size", F.length(F.try_variant_get(F.col("raw"), "$.name", "string"))),),
    )
    rows = {r.record_seq: r for r in mp.entity_columns(mp.map_entities(records(spark), [custom])).collect()}
    assert rows[1].title == "A!"
    assert rows[1].properties == '{"size":1}'
    assert rows[7].title == "TEXT FLAG!"  # a typed selector casts the text "true"


def test_sources_of_a_kind_and_catch_all_ones(spark):
    import pytest

    typed = spark.createDataFrame([(20, "typed", True)], "id int, name string, open boolean")
    texts = spark.createDataFrame([(5, '{"id": 21, "name": "text", "open": true}')], "record_seq bigint, payload string")

    def everything(kind):
        return spark.createDataFrame([(f"{kind}-all", True)], "id string, open boolean")

    mapping = mp.Mapping(
        integration="git", kind="repo", resource_index=0, selector="raw:open", identifier="raw:id::string",
        blueprint="'repository'",
    )
    got = sorted(r.identifier for r in mp.map_resources({"repo": [typed, texts], None: [everything]}, [mapping]).collect())
    assert got == ["20", "21", "repo-all"]
    other = mp.Mapping(
        integration="git", kind="branch", resource_index=0, selector="true", identifier="raw:id::string",
        blueprint="'branch'",
    )
    with pytest.raises(ValueError):
        mp.map_resources({"repo": [typed]}, [mapping, other])


FAILING = [
    "raw:a::int / raw:b::int",
    "raw:a::int % raw:b::int",
    "(raw:l::array<int>)[3]",
    "split(raw:s::string, '-')[1]",
    "element_at(raw:l::array<int>, 5)",
    "to_timestamp(raw:s::string)",
    "to_date(raw:s::string, 'yyyy')",
    "int(raw:s::string)",
    "raw:s::array<int>",
    "cast(raw:s AS timestamp)",
]


def test_failing_expressions_give_null_and_not_an_error(spark):
    payload = '{"id": "x", "a": 1, "b": 0, "l": [1], "s": "text", "tags": {"k": "v"}}'
    rows = parse_records(spark.createDataFrame([(1, "i", "k", payload)], "record_seq long, integration string, kind string, payload string"))
    properties = tuple((f"p{i}", e) for i, e in enumerate(FAILING)) + (("tags", "raw:tags::map<string,string>"),)
    mapping = mp.Mapping("i", "k", 0, "true", "raw:id", "'thing'", properties=properties)
    before = spark.conf.get("spark.sql.ansi.enabled")
    sent = json.loads(mp.map_entities(rows, [mapping]).select(F.to_json("props").alias("p")).first()["p"])
    assert sent == {f"p{i}": None for i in range(len(FAILING))} | {"tags": {"k": "v"}}
    selectors = [mp.Mapping("i", "k", i, f"({e}) IS NULL AND ({e}) = ({e})", "raw:id", "'thing'") for i, e in enumerate(FAILING)]
    assert {r["status"] for r in mp.label_records(rows, selectors).collect()} == {"error"}
    assert spark.conf.get("spark.sql.ansi.enabled") == before
