"""Resource mappings: select records, expand arrays and evaluate entity fields.

A mapping names an integration and kind, a selector, an optional array to
expand and one expression per entity field. Expressions are Spark SQL text
or, for fields user code computes, any ``Column`` (a ``pandas_udf`` call
included); they see the record as the VARIANT column ``raw`` and an expanded
element as ``item``.

All mappings run in one pass over the records: each record fans out to the
mappings of its integration and kind through a literal ``CASE`` (no join
with the configuration), and every field is a ``CASE`` over the mapping, so
the records are scanned and parsed once however many mappings there are.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import jsonx
from .config import rows as config_rows

ENTITY_FIELDS = ("blueprint", "identifier", "title", "icon", "team", "properties", "relations")

# A field expression: Spark SQL text, or a Column built by user code.
Expr = str | Column


_QUOTED = re.compile(r"'(?:[^'\\]|''|\\.)*'")
_STRICT = re.compile(r"(?i)\b(cast|element_at)(?=\s*\()")
_TYPE = re.compile(r"\s*\w+(?:\([\d,\s]*\))?")


def _type_end(text: str, at: int) -> int:
    """Where the type that starts at ``at`` ends; ``map<string,array<int>>`` counts as a whole."""
    at = _TYPE.match(text, at).end()
    depth = 0
    while at < len(text) and (depth or text[at] == "<"):
        depth += (text[at] == "<") - (text[at] == ">")
        at += 1
    return at


def lenient(text: str) -> str:
    """An expression whose casts and array look-ups give NULL where they would fail on a dirty value.

    ``a::type`` and ``cast`` become ``try_cast``, ``element_at`` becomes ``try_element_at``; quoted text stays as it is.
    """
    quoted: list[str] = []

    def hide(m: re.Match) -> str:
        quoted.append(m[0])
        return f"'{len(quoted) - 1}'"

    text = _STRICT.sub(r"try_\1", _QUOTED.sub(hide, text))
    while (at := text.find("::")) >= 0:
        start = at
        if text[at - 1] == ")":
            depth = 0
            while start:
                start -= 1
                depth += (text[start] == ")") - (text[start] == "(")
                if not depth:
                    break
        while start and re.match(r"[\w.:`'\[\]*]", text[start - 1]):
            start -= 1
        end = _type_end(text, at + 2)
        text = f"{text[:start]}try_cast({text[start:at]} AS {text[at + 2:end].strip()}){text[end:]}"
    return re.sub(r"'(\d+)'", lambda m: quoted[int(m[1])], text)


def null_on_failure(build):
    """``build`` with ANSI mode off while it resolves its expressions.

    Spark fixes at that point what an expression does on bad input. Divisions by zero, array look-ups past the end and
    dates that do not parse then give NULL in the rows that hold them, however the session is set when the job runs.
    Whole numbers too large for their type wrap around.
    """

    @wraps(build)
    def resolved(records: DataFrame, *args, **kwargs):
        conf = records.sparkSession.conf
        ansi = conf.get("spark.sql.ansi.enabled")
        conf.set("spark.sql.ansi.enabled", "false")
        try:
            return build(records, *args, **kwargs)
        finally:
            conf.set("spark.sql.ansi.enabled", ansi)

    return resolved


def expr(e: Expr) -> Column:
    """The Column of an expression; in SQL text a value of the wrong kind gives NULL instead of an error."""
    return F.expr(lenient(e)) if isinstance(e, str) else e


def label(e: Expr) -> str:
    """The text of an expression, for reports and hashes; a Column is shown as Spark prints it."""
    return e if isinstance(e, str) else str(e)


@dataclass(frozen=True)
class Mapping:
    """One resource mapping; expressions are Spark SQL text over ``raw`` and ``item``."""

    integration: str
    kind: str
    resource_index: int
    selector: Expr
    identifier: Expr
    blueprint: Expr
    title: Expr | None = None
    icon: Expr | None = None
    team: Expr | None = None
    items_to_parse: Expr | None = None
    properties: tuple[tuple[str, Expr], ...] = field(default_factory=tuple)
    relations: tuple[tuple[str, Expr], ...] = field(default_factory=tuple)

    def expressions(self) -> list[tuple[str, Expr]]:
        """(field name, expression) of every field the mapping sets, in report order."""
        out = [("identifier", self.identifier), ("blueprint", self.blueprint)]
        for name in ("title", "icon", "team"):
            value = getattr(self, name)
            if value is not None:
                out.append((name, value))
        out += [(f"properties.{n}", e) for n, e in self.properties]
        out += [(f"relations.{n}", e) for n, e in self.relations]
        return out


def mappings_from_table(df: DataFrame) -> list[Mapping]:
    """Mappings from a ``mappings`` table; repeated rows of one mapping count once.

    The table is configuration (a few rows written by people), so it is read
    to the driver to shape the plan, after its size is checked.
    """
    rows = config_rows(
        df.dropDuplicates(["integration", "kind", "resource_index"]).orderBy("integration", "kind", "resource_index")
    )
    return [
        Mapping(
            integration=r["integration"],
            kind=r["kind"],
            resource_index=int(r["resource_index"]),
            selector=r["selector"],
            identifier=r["identifier"],
            blueprint=r["blueprint_expr"],
            title=r["title"],
            icon=r["icon"],
            team=r["team"],
            items_to_parse=r["items_to_parse"],
            properties=tuple((p["name"], p["expr"]) for p in (r["properties"] or [])),
            relations=tuple((p["name"], p["expr"]) for p in (r["relations"] or [])),
        )
        for r in rows
    ]


# A key written as a plain path with a text cast, such as raw:id::string, is
# judged on the value before the cast: the number 0 is rejected, the text '0' kept.
_PLAIN_PATH_TEXT = re.compile(r"^\s*((?:raw|item):[A-Za-z0-9_.\[\]'\"$-]+)\s*::\s*string\s*$", re.IGNORECASE)
_PLAIN_PATH = re.compile(r"^\s*(raw|item):([A-Za-z_][A-Za-z0-9_]*(?:\.[A-Za-z_][A-Za-z0-9_]*)*)\s*$")


def _key_expression(e: Expr) -> Expr:
    if not isinstance(e, str):
        return e
    m = _PLAIN_PATH_TEXT.match(e)
    return m.group(1) if m else e


def _plain_path(e: Expr | None):
    return _PLAIN_PATH.match(e) if isinstance(e, str) else None


def _dtype(frame: DataFrame, e: Expr) -> T.DataType:
    return frame.select(expr(e).alias("v")).schema["v"].dataType


class _Types:
    """Result types of many expression texts over one frame, found in a single analysis.

    Resolving each expression on its own costs one plan analysis apiece, which
    dominates job start-up once there are hundreds of mapped fields.
    """

    def __init__(self, frame: DataFrame, exprs):
        self.frame = frame
        distinct = list({label(e): e for e in exprs if e is not None}.items())
        try:
            schema = frame.select(*[expr(e).alias(f"_t{i}") for i, (_, e) in enumerate(distinct)]).schema
            self.known = {k: schema[f"_t{i}"].dataType for i, (k, _) in enumerate(distinct)}
        except Exception:
            self.known = {}

    def __call__(self, e: Expr) -> T.DataType:
        k = label(e)
        if k not in self.known:
            self.known[k] = _dtype(self.frame, e)
        return self.known[k]


def _is_variant(dt: T.DataType) -> bool:
    return isinstance(dt, T.VariantType)


def _to_variant(c: Column, dt: T.DataType) -> Column:
    if _is_variant(dt):
        return c
    if isinstance(dt, T.NullType):
        return F.lit(None).cast("variant")
    if isinstance(dt, (T.StructType, T.MapType, T.ArrayType)):
        return F.to_variant_object(c)
    return c.cast("variant")


def _to_text(c: Column, dt: T.DataType) -> Column:
    if isinstance(dt, T.StringType):
        return c
    if _is_variant(dt):
        return jsonx.value_text(c)
    return c.cast("string")


def _to_text_list(c: Column, dt: T.DataType) -> Column:
    if isinstance(dt, T.ArrayType):
        if _is_variant(dt.elementType):
            return F.transform(c, jsonx.value_text)
        return F.transform(c, lambda e: e.cast("string"))
    if _is_variant(dt):
        return F.when(jsonx.json_kind(c) == "array", F.transform(jsonx.as_array(c), jsonx.value_text)).when(
            c.isNotNull() & ~F.is_variant_null(c), F.array(jsonx.value_text(c))
        )
    return F.when(c.isNotNull(), F.array(c.cast("string")))


def _relation_value(c: Column, dt: T.DataType) -> Column:
    """A relation as variant text or list of text, as mapped."""
    if isinstance(dt, T.ArrayType) or (_is_variant(dt)):
        listed = _to_text_list(c, dt)
        if isinstance(dt, T.ArrayType):
            return F.to_variant_object(listed)
        return F.when(jsonx.json_kind(c) == "array", F.to_variant_object(listed)).otherwise(
            jsonx.value_text(c).cast("variant")
        )
    return _to_text(c, dt).cast("variant")


def _is_null(c: Column, dt: T.DataType) -> Column:
    if _is_variant(dt):
        return c.isNull() | F.is_variant_null(c)
    return c.isNull()


def _selector(c: Column, dt: T.DataType) -> Column:
    """The selector as a boolean; NULL marks an error (a NULL or a value that is not a real boolean)."""
    if isinstance(dt, T.BooleanType):
        return c
    if _is_variant(dt):
        return F.when(jsonx.json_kind(c) == "boolean", c.cast("boolean"))
    return F.lit(None).cast("boolean")


def _drop_path(v: Column, segments: list[str]) -> Column:
    """The object ``v`` without the field at ``segments``; other fields are kept."""
    m = jsonx.as_map(v)
    head = segments[0]
    rest = F.map_filter(m, lambda k, _: k != head)
    if len(segments) == 1:
        dropped = rest
    else:
        dropped = F.map_concat(rest, F.create_map(F.lit(head), _drop_path(m[head], segments[1:])))
    return F.when(F.map_contains_key(m, head), F.to_variant_object(dropped)).otherwise(v)


def _case(mid: Column, branches: list[tuple[int, Column]]) -> Column:
    out = None
    for i, c in branches:
        out = F.when(mid == i, c) if out is None else out.when(mid == i, c)
    return out


def _fan_out(records: DataFrame, mappings: list[Mapping]) -> DataFrame:
    by_source: dict[tuple[str, str], list[int]] = defaultdict(list)
    for i, m in enumerate(mappings):
        by_source[(m.integration, m.kind)].append(i)
    ids = None
    for (integration, kind), positions in by_source.items():
        cond = (F.col("integration") == integration) & (F.col("kind") == kind)
        arr = F.array(*[F.lit(p) for p in positions])
        ids = F.when(cond, arr) if ids is None else ids.when(cond, arr)
    kinds = sorted({m.kind for m in mappings})
    return records.filter(F.col("kind").isin(kinds)).withColumn("_m", F.explode(ids))


@null_on_failure
def label_records(records: DataFrame, mappings: list[Mapping]) -> DataFrame:
    """One row per record and mapping of its integration and kind, before expansion.

    ``status`` is 'error' when the payload is not a JSON object without
    repeated keys or the selector gives NULL or no real boolean, 'passed'
    when it gives true and 'filtered' when false. The parse status of the
    record is kept as ``record_status``.
    """
    recs = records.withColumnRenamed("status", "record_status")
    fanned = _fan_out(recs, mappings)
    types = _Types(recs, [m.selector for m in mappings])
    sel = _case(
        F.col("_m"),
        [(i, _selector(expr(m.selector), types(m.selector))) for i, m in enumerate(mappings)],
    )
    ri = _case(F.col("_m"), [(i, F.lit(m.resource_index)) for i, m in enumerate(mappings)])
    ok = F.col("record_status") == "ok"
    status = (
        F.when(~ok, F.lit("error"))
        .when(sel.isNull(), F.lit("error"))
        .when(sel, F.lit("passed"))
        .otherwise(F.lit("filtered"))
    )
    return fanned.withColumn("resource_index", ri.cast("int")).withColumn(
        "status", F.when(ok, status).otherwise(F.lit("error"))
    )


@null_on_failure
def map_records(records: DataFrame, mappings: list[Mapping], parse_all: bool = False) -> DataFrame:
    """Selected records, expanded and mapped; one row per record, mapping and element.

    ``status`` is 'passed', 'invalid' (identifier or blueprint is falsy) or,
    with ``parse_all``, 'filtered' for rows the selector dropped. Fields that
    fail or find nothing are NULL; ``null_fields`` lists them by name.
    ``props`` and ``rels`` are VARIANT objects of every mapped name.
    """
    labelled = label_records(records, mappings)
    keep = ["passed", "filtered"] if parse_all else ["passed"]
    rows = labelled.filter(F.col("status").isin(keep))
    probe = labelled.withColumn("item", F.lit(None).cast("variant"))

    no_items = F.array(F.lit(None).cast("variant"))
    items = _case(
        F.col("_m"),
        [(i, F.try_variant_get(expr(m.items_to_parse), "$", "array<variant>") if m.items_to_parse is not None else no_items)
         for i, m in enumerate(mappings)],
    )
    rows = rows.select("*", F.posexplode(items).alias("item_pos", "item"))

    # Fields of an expanding mapping see the record without the expanded array.
    drops = []
    for i, m in enumerate(mappings):
        pm = _plain_path(m.items_to_parse)
        if pm and pm.group(1) == "raw":
            segs = pm.group(2).split(".")
            fields = [e for _, e in m.expressions()]
            texts = " ".join(e for e in fields if isinstance(e, str))
            # A Column field may read anything, so the array is dropped for it too.
            if any(not isinstance(e, str) for e in fields) or re.search(r"raw:\s*`?" + re.escape(segs[0]), texts):
                drops.append((i, _drop_path(F.col("raw"), segs)))
    if drops:
        rows = rows.withColumn("raw", F.coalesce(_case(F.col("_m"), drops), F.col("raw")))

    def branch(fn):
        return [(i, fn(m)) for i, m in enumerate(mappings)]

    texts = []
    for m in mappings:
        texts += [_key_expression(m.identifier), _key_expression(m.blueprint)]
        texts += [e for _, e in m.expressions()]
    _dtype_of = _Types(probe, texts)

    def key_variant(e: Expr) -> Column:
        inner = _key_expression(e)
        return _to_variant(expr(inner), _dtype_of(inner))

    def text_field(e: Expr | None) -> Column:
        if e is None:
            return F.lit(None).cast("string")
        return _to_text(expr(e), _dtype_of(e))

    def team_field(e: Expr | None) -> Column:
        if e is None:
            return F.lit(None).cast("array<string>")
        return _to_text_list(expr(e), _dtype_of(e))

    def object_field(pairs, fn) -> Column:
        if not pairs:
            return F.parse_json(F.lit("{}"))
        args = []
        for name, e in pairs:
            args += [F.lit(name), fn(expr(e), _dtype_of(e))]
        return F.to_variant_object(F.named_struct(*args))

    def null_fields(m: Mapping) -> Column:
        flags = [F.when(_is_null(expr(e), _dtype_of(e)), F.lit(n)) for n, e in m.expressions()]
        return F.filter(F.array(*flags), lambda x: x.isNotNull())

    mid = F.col("_m")
    id_v = _case(mid, branch(lambda m: key_variant(m.identifier)))
    bp_v = _case(mid, branch(lambda m: key_variant(m.blueprint)))
    out = rows.withColumns(
        {
            "_id_v": id_v,
            "_bp_v": bp_v,
            "title": _case(mid, branch(lambda m: text_field(m.title))),
            "icon": _case(mid, branch(lambda m: text_field(m.icon))),
            "team": _case(mid, branch(lambda m: team_field(m.team))),
            "props": _case(mid, branch(lambda m: object_field(m.properties, _to_variant))),
            "rels": _case(mid, branch(lambda m: object_field(m.relations, _relation_value))),
            "null_fields": _case(mid, branch(null_fields)),
            "sets_title": _case(mid, branch(lambda m: F.lit(m.title is not None))),
            "sets_icon": _case(mid, branch(lambda m: F.lit(m.icon is not None))),
            "sets_team": _case(mid, branch(lambda m: F.lit(m.team is not None))),
        }
    )
    valid = ~jsonx.is_falsy(F.col("_id_v")) & ~jsonx.is_falsy(F.col("_bp_v"))
    out = out.withColumn("valid", valid)
    status = F.when((F.col("status") == "passed") & ~F.col("valid"), F.lit("invalid")).otherwise(F.col("status"))
    out = out.withColumns(
        {
            "status": status,
            "identifier": F.when(F.col("valid"), jsonx.value_text(F.col("_id_v"))),
            "blueprint": F.when(F.col("valid"), jsonx.value_text(F.col("_bp_v"))),
        }
    )
    return out.drop("_id_v", "_bp_v", "item", "raw")


def map_entities(records: DataFrame, mappings: list[Mapping], parse_all: bool = False) -> DataFrame:
    """Mapped rows with a valid identifier and blueprint (and, with ``parse_all``, filtered ones too)."""
    mapped = map_records(records, mappings, parse_all=parse_all)
    keep = ["passed", "filtered"] if parse_all else ["passed"]
    return mapped.filter(F.col("status").isin(keep) & F.col("valid"))


def entity_columns(mapped: DataFrame) -> DataFrame:
    """The public shape of mapped rows: properties and relations as canonical JSON text."""
    return mapped.select(
        "record_seq",
        "resource_index",
        F.col("item_pos").cast("int").alias("item_pos"),
        "blueprint",
        "identifier",
        "title",
        "icon",
        "team",
        jsonx.canonical("props").alias("properties"),
        jsonx.canonical("rels").alias("relations"),
    )


@null_on_failure
def explode_items(records: DataFrame, mappings: list[Mapping]) -> DataFrame:
    """One row per element of each expanding mapping's array, before selection.

    ``parent`` is the record as canonical JSON without the expanded field,
    ``item`` the element. Non-arrays, missing and empty arrays give no rows.
    """
    expanding = [m for m in mappings if m.items_to_parse is not None]
    if not expanding:
        schema = "record_seq bigint, resource_index int, item_pos int, parent string, item string"
        return records.sparkSession.createDataFrame([], schema)
    recs = records.filter(F.col("status") == "ok").drop("status")
    fanned = _fan_out(recs, expanding)
    items = _case(
        F.col("_m"),
        [(i, F.try_variant_get(expr(m.items_to_parse), "$", "array<variant>")) for i, m in enumerate(expanding)],
    )
    parents = []
    for i, m in enumerate(expanding):
        pm = _plain_path(m.items_to_parse)
        parents.append((i, _drop_path(F.col("raw"), pm.group(2).split(".")) if pm and pm.group(1) == "raw" else F.col("raw")))
    ri = _case(F.col("_m"), [(i, F.lit(m.resource_index)) for i, m in enumerate(expanding)])
    return fanned.select(
        "record_seq",
        ri.cast("int").alias("resource_index"),
        jsonx.canonical(_case(F.col("_m"), parents)).alias("parent"),
        F.posexplode(items).alias("item_pos", "item"),
    ).select("record_seq", "resource_index", F.col("item_pos").cast("int"), "parent", jsonx.canonical("item").alias("item"))


def dedup_by_key(mapped: DataFrame) -> DataFrame:
    """One row per (blueprint, identifier): the greatest (resource_index, record_seq, item_pos) wins.

    Map-side combined, so a key repeated across many records stays one row per task.
    """
    order = F.struct("resource_index", "record_seq", "item_pos")
    cols = mapped.columns
    return (
        mapped.groupBy("blueprint", "identifier")
        .agg(F.max_by(F.struct(*cols), order).alias("_row"))
        .select("_row.*")
    )


def _source_records(df: DataFrame) -> DataFrame:
    """A source's rows as records: a ``payload`` text column is parsed; otherwise the row itself is the record."""
    from ..sources.records import parse_records

    seq = F.col("record_seq") if "record_seq" in df.columns else F.monotonically_increasing_id()
    if "payload" in df.columns:
        return parse_records(df.withColumn("record_seq", seq.cast("bigint"))).select("record_seq", "raw", "status")
    data = [c for c in df.columns if c != "record_seq"]
    return df.select(
        seq.cast("bigint").alias("record_seq"),
        F.to_variant_object(F.struct(*data)).alias("raw"),
        F.lit("ok").alias("status"),
    )


def resource_records(sources: dict, mappings: list[Mapping]) -> DataFrame:
    """The records every mapping reads, from the sources registered for its kind and the catch-all ones.

    ``sources`` maps a kind, or None for sources of every kind, to a list of
    DataFrames or of functions from a kind to a DataFrame (user code that
    supplies rows). Rows with a ``payload`` column are parsed as JSON text;
    other rows are records as they are. Sources without ``record_seq`` are
    numbered in read order. A mapped kind with no source is an error.
    """
    frames = []
    for integration, kind in dict.fromkeys((m.integration, m.kind) for m in mappings):
        own = list(sources.get(kind, [])) + list(sources.get(None, []))
        if not own:
            raise ValueError(f"no source for kind {kind!r}")
        for src in own:
            df = src(kind) if callable(src) else src
            frames.append(
                _source_records(df).select(F.lit(integration).alias("integration"), F.lit(kind).alias("kind"), "*")
            )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def map_resources(sources: dict, mappings: list[Mapping], parse_all: bool = False) -> DataFrame:
    """Every mapping applied to the union of its kind's sources; rows carry their mapping's resource_index."""
    return map_entities(resource_records(sources, mappings), mappings, parse_all=parse_all)
