"""Jobs against plain Python versions of their rules, read straight from the sample tables.

Payloads are parsed with the standard json module; an object repeating a key
at any level does not count as an object, and numbers are compared by value
(4.0 prints as 4), as in the library's canonical JSON.
"""

import hashlib
import hmac
import json

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from entityloom.plans import  record_jobs


class RepeatedKey(Exception):
    pass


def number(text):
    f = float(text)
    return int(f) if f.is_integer() and abs(f) < 2**53 else f


def no_repeats(pairs):
    out = {}
    for k, v in pairs:
        if k in out:
            raise RepeatedKey(k)
        out[k] = v
    return out


def parse(text):
    return json.loads(text, object_pairs_hook=no_repeats, parse_float=number)


def parse_object(text):
    try:
        value = parse(text)
    except (RepeatedKey, ValueError, TypeError):
        return None
    return value if isinstance(value, dict) else None


def canonical(value):
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def records(folder, kind=None):
    rows = pq.read_table(f"{folder}/raw_records.parquet").to_pylist()
    return [r for r in rows if kind is None or r["kind"] == kind]


def same(df, want, cols):
    got = sorted(repr(tuple(r[c] for c in cols)) for r in df.collect())
    assert got == sorted(repr(t) for t in want)


def test_merge_facets(spark, sf001):
    groups = {}
    for r in records(sf001, "cloud_resource"):
        o = parse_object(r["payload"])
        if o is None or o.get("Identifier") is None:
            continue
        ident = o["Identifier"] if isinstance(o["Identifier"], str) else canonical(o["Identifier"])
        groups.setdefault(ident, []).append((r["record_seq"], o))
    want = []
    for ident, facets in groups.items():
        merged = {}
        for _, o in sorted(facets, key=lambda f: f[0]):
            if isinstance(o.get("Properties"), dict):
                merged.update(o["Properties"])
        want.append((ident, canonical(merged), len(facets)))
    same(record_jobs.merge_facets(spark, sf001), want, ["identifier", "properties", "facets"])


def test_normalize_connections(spark, sf001):
    def values(wrapper, field):
        if not isinstance(wrapper, dict) or wrapper.get("nodes") is None:
            return None
        return [n.get(field) if isinstance(n, dict) else None for n in wrapper["nodes"]]

    want = []
    for r in records(sf001, "pull_request"):
        o = parse_object(r["payload"])
        if o is None:
            continue
        state = o.get("state")
        comments = o.get("comments")
        want.append(
            (
                r["record_seq"],
                state.lower() if isinstance(state, str) else None,
                values(o.get("reviewRequests"), "login"),
                values(o.get("labels"), "name"),
                comments.get("totalCount") if isinstance(comments, dict) else None,
                o.get("draft") if isinstance(o.get("draft"), bool) else None,
            )
        )
    same(
        record_jobs.normalize_connections(spark, sf001),
        want,
        ["record_seq", "state", "reviewers", "labels", "comment_count", "is_draft"],
    )


def routed_entries(folder):
    """Queue entries of known routes, with their route."""
    routes = {r["path"].lower(): r for r in pq.read_table(f"{folder}/webhook_routes.parquet").to_pylist()}
    for q in pq.read_table(f"{folder}/queue_entries.parquet").to_pylist():
        if q["webhook_path"] is None:
            continue
        route = routes.get(q["webhook_path"].removesuffix("/").lower())
        if route is not None:
            yield q, route


def verdicts(folder):
    """Each routed delivery with its rejection reason: 'signature', 'payload' or None."""
    for q, route in routed_entries(folder):
        reason = None
        if route["secret"] is not None:
            headers = {}
            for name, value in json.loads(q["headers"], object_pairs_hook=lambda pairs: pairs):
                headers[name.lower()] = value
            digest = hashlib.sha256 if route["algorithm"] == "sha256" else hashlib.sha512
            mac = hmac.new(route["secret"].encode(), q["payload"].encode(), digest).hexdigest()
            expected = ("sha256=" if route["integration"] == "git-sync" else "") + mac
            if headers.get(route["signature_header"].lower()) != expected:
                reason = "signature"
        if reason is None:
            body = parse_object(q["payload"])
            if body is None or any(f not in body for f in route["required_fields"]):
                reason = "payload"
        yield q, route, reason


def test_dependency_levels(spark, sf001):
    from entityloom.plans import catalog_jobs

    rows = {}
    for r in pq.read_table(f"{sf001}/catalog_entities.parquet").to_pylist():
        rows[(r["blueprint"], r["identifier"])] = r
    ids = {i for _, i in rows}
    targets = {
        key: {t for rel in (r["relations"] or []) for t in (rel["targets"] or []) if t in ids and t != key[1]}
        for key, r in rows.items()
    }
    level, placed = 0, {}
    while True:
        placed_ids = {}
        for (b, i), lv in placed.items():
            placed_ids.setdefault(i, []).append(lv)
        ready = [
            k
            for k in rows
            if k not in placed
            and all(t in placed_ids and len(placed_ids[t]) == sum(1 for kk in rows if kk[1] == t) for t in targets[k])
        ]
        if not ready:
            break
        for k in ready:
            placed[k] = level
        level += 1
    want = [(b, i, placed.get((b, i))) for b, i in rows]
    same(catalog_jobs.dependency_levels(spark, sf001), want, ["blueprint", "identifier", "level"])


def text_of(v):
    """A JSON value as text the way a ``::string`` cast reads it; None for null or absent."""
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return canonical(v)


def falsy(v):
    """Null, "", 0, false, [] and {}; the text "0" is not falsy."""
    return v is None or v is False or v in ("", 0, [], {})


def selector(kind, index, o):
    """The shipped mappings' selectors: True, False, or None for an error."""
    if kind == "repository":
        archived = o.get("archived")
        return not (archived if isinstance(archived, bool) else False)
    if kind == "pull_request" and index == 1:
        state = text_of(o.get("state"))
        return None if state is None else state.lower() == "open"
    if kind == "deployment":
        return text_of(o.get("environment")) is not None
    if kind == "issue":
        fields = o.get("fields")
        status = fields.get("status") if isinstance(fields, dict) else None
        name = text_of(status.get("name")) if isinstance(status, dict) else None
        return None if name is None else name != "Won't Do"
    if kind == "cloud_resource":
        t = text_of(o.get("Type"))
        return None if t is None else t.startswith("Cloud::")
    if kind == "user":
        status = text_of(o.get("status"))
        return None if status is None else status != "DEPROVISIONED"
    return True


def keyed_rows(kind, index, o):
    """(blueprint, identifier value) of every row a shipped mapping makes from one record."""
    if kind == "pull_request" and index == 1:
        wrapper = o.get("reviewRequests")
        items = wrapper.get("nodes") if isinstance(wrapper, dict) else None
        if not isinstance(items, list):
            return []
        return [("user", item.get("login") if isinstance(item, dict) else None) for item in items]
    path = {"issue": "key", "cloud_resource": "Identifier", "user": "login"}.get(kind, "id")
    return [(kind, o.get(path))]


def decoded_files(folder):
    import base64

    for f in pq.read_table(f"{folder}/repo_files.parquet").to_pylist():
        if f["content"] is None:
            continue
        text = f["content"]
        if (f["encoding"] or "").lower() == "base64":
            text = base64.b64decode("".join(text.split())).decode("utf-8")
        yield f, text.replace("\x00", "")


def yaml_value(text):
    """A YAML text read with the safe loader as JSON-ready data, or a marker when it does not parse."""
    import datetime as dt

    import yaml

    try:
        value = yaml.safe_load(text)
        as_json = json.dumps(value, default=lambda v: v.isoformat() if isinstance(v, (dt.date, dt.datetime)) else str(v))
    except Exception:
        return NotImplemented
    return json.loads(as_json, parse_float=number)


def normalized(path):
    parts = []
    for seg in path.split("/"):
        if seg in ("", "."):
            continue
        if seg == "..":
            parts = parts[:-1]
        else:
            parts.append(seg)
    return "/".join(parts)


def stored_catalog(folder):
    return {(r["blueprint"], r["identifier"]): r for r in pq.read_table(f"{folder}/catalog_entities.parquet").to_pylist()}


def stored_relations(row):
    out = {}
    for rel in row["relations"] or []:
        out[rel["name"]] = list(rel["targets"] or [])
    return out


def as_targets(value):
    if value is None:
        return []
    return [text_of(v) for v in value] if isinstance(value, list) else [text_of(value)]


def path_value(value, path):
    for part in path.split("."):
        if not isinstance(value, dict):
            return None
        value = value.get(part)
    return value


def null_field(text, record, item):
    """Whether a shipped mapping expression comes out null: SQL null, JSON null or a missing path."""
    import re

    t = text.strip()
    if t.startswith("'") or t.startswith("array(") or t.endswith("IS NOT NULL") or t == "true":
        return False
    refs = re.findall(r"\b(raw|item):([A-Za-z_][\w.]*)", t)
    values = [path_value(record if src == "raw" else item, p) for src, p in refs]
    if any(v is None for v in values):
        return True
    if t.startswith("element_at("):
        last = values[0][-1] if values[0] else None
        return not isinstance(last, dict) or last.get("state") is None
    return False


MISSING = object()


def lookup(value, path):
    """The JSON value at a dotted path; MISSING when a step is absent (a JSON null is None)."""
    for part in path.split("."):
        if not isinstance(value, dict) or part not in value:
            return MISSING
        value = value[part]
    return value


def evaluate(text, record, item):
    """Value of one shipped mapping expression, as Spark computes it; None is SQL NULL."""
    import re

    t = text.strip()

    def at(ref):
        src, path = ref.split(":", 1)
        v = lookup(record if src == "raw" else item, path)
        return None if v is MISSING else v

    if t.startswith("'"):
        return t.strip("'")
    if t == "true":
        return True
    m = re.fullmatch(r"(raw|item):([\w.]+)::(string|boolean|bigint)", t)
    if m:
        v = at(f"{m.group(1)}:{m.group(2)}")
        if v is None:
            return None
        return {"string": text_of, "boolean": bool, "bigint": int}[m.group(3)](v)
    m = re.fullmatch(r"lower\((raw:[\w.]+)::string\)", t)
    if m:
        v = at(m.group(1))
        return None if v is None else text_of(v).lower()
    m = re.fullmatch(r"transform\(cast\((raw:[\w.]+) AS array<variant>\), (\w) -> \2:(\w+)::string\)", t)
    if m:
        v = at(m.group(1))
        return None if v is None else [text_of(x.get(m.group(3)) if isinstance(x, dict) else None) for x in v]
    m = re.fullmatch(r"element_at\((.*), -1\)", t)
    if m:
        v = evaluate(m.group(1), record, item)
        return None if not v else v[-1]
    m = re.fullmatch(r"cast\((raw:[\w.]+) AS array<string>\)", t)
    if m:
        v = at(m.group(1))
        return None if v is None else [text_of(x) for x in v]
    m = re.fullmatch(r"size\(cast\((raw:[\w.]+) AS array<variant>\)\)", t)
    if m:
        v = at(m.group(1))
        return None if v is None else len(v)
    m = re.fullmatch(r"array\((.*)\)", t)
    if m:
        return [evaluate(m.group(1), record, item)]
    m = re.fullmatch(r"(raw:[\w.]+) IS NOT NULL", t)
    if m:
        src, path = m.group(1).split(":", 1)
        return lookup(record, path) is not MISSING
    if " || " in t:
        parts = [evaluate(p, record, item) for p in t.split(" || ")]
        return None if any(p is None for p in parts) else "".join(parts)
    m = re.fullmatch(r"raw:([\w.]+)", t)
    if m:
        v = lookup(record, m.group(1))
        return None if v is MISSING else v
    raise AssertionError(f"no Python version of {t}")


def test_text_masking_matches_python_regex(spark, sf001):
    """Free text is masked in the JVM; Python's re with the same patterns must give the same text."""
    import re

    from entityloom.operators import secrets

    pattern = re.compile(secrets.combined_pattern())
    texts = [(f["file_id"], text) for f, text in decoded_files(sf001) if not f["path"].lower().endswith(".json")]
    df = spark.createDataFrame(texts, "id bigint, text string")
    got = {r.id: r.masked for r in df.select("id", secrets.mask_text(F.col("text")).alias("masked")).collect()}
    want = {i: pattern.sub(lambda m: m.group(0)[: secrets.KEEP] + secrets.MARK, t) for i, t in texts}
    assert got == want
    assert any(got[i] != t for i, t in texts)  # the sample files do hold secrets
