"""Column helpers for semi-structured values held as VARIANT.

JSON text is parsed once into a VARIANT; canonical text is ``to_json`` of a
variant, which writes object keys in sorted order, drops insignificant white
space and prints numbers by value (``1.0`` as ``1``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

JSON_WS = " \t\r\n"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_object(text: Column | str) -> Column:
    """VARIANT of a JSON text, or NULL when it does not parse or repeats a key."""
    return F.try_parse_json(col_(text))


def json_kind(v: Column | str) -> Column:
    """'object', 'array', 'string', 'number', 'boolean' or 'null' for a variant; SQL NULL stays NULL."""
    v = col_(v)
    head = F.regexp_extract(F.schema_of_variant(v), r"^[A-Z]+", 0)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(F.is_variant_null(v), F.lit("null"))
        .when(head == "OBJECT", F.lit("object"))
        .when(head == "ARRAY", F.lit("array"))
        .when(head == "STRING", F.lit("string"))
        .when(head == "BOOLEAN", F.lit("boolean"))
        .when(head == "VOID", F.lit("null"))
        .otherwise(F.lit("number"))
    )


def text_status(text: Column | str, parsed: Column | str) -> Column:
    """Status of a JSON text given its parsed variant: 'ok' for an object, 'not_object' or 'unparsable'.

    The first non-blank character of text that parsed tells objects from other
    values without walking the value. Text that is valid JSON but was refused
    by the variant parser repeats an object key: objects with repeated keys are
    'unparsable', arrays holding such objects are still 'not_object'.
    """
    text, parsed = col_(text), col_(parsed)
    first = F.substring(F.ltrim(text, F.lit(JSON_WS)), 1, 1)
    return (
        F.when(parsed.isNotNull() & (first == "{"), F.lit("ok"))
        .when(parsed.isNotNull(), F.lit("not_object"))
        .when(F.get_json_object(text, "$").isNotNull() & (first != "{"), F.lit("not_object"))
        .otherwise(F.lit("unparsable"))
    )


# A JSON string as it stands, or a whole number written with a zero behind the point.
_WHOLE_NUMBER = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|(-?[0-9]+)\.0(?![0-9E])'


def canonical(v: Column | str) -> Column:
    """Canonical JSON text of a variant: sorted keys, no blanks, strings unchanged, 1e2 and 100.0 as 100."""
    text = F.to_json(col_(v))
    return F.when(text.contains(".0"), F.regexp_replace(text, _WHOLE_NUMBER, "$1$2")).otherwise(text)


def nonempty(c: Column | str) -> Column:
    """True when a text is neither NULL nor empty; blanks count as text."""
    return F.coalesce(F.length(col_(c)) > 0, F.lit(False))


def is_falsy(v: Column | str) -> Column:
    """True for SQL NULL, JSON null, '', 0, false, [] and {}; the string '0' is not falsy."""
    v = col_(v)
    j = F.to_json(v)
    zero = (~j.startswith('"')) & (F.try_variant_get(v, "$", "double") == 0)
    return v.isNull() | j.isin("null", '""', "false", "[]", "{}") | F.coalesce(zero, F.lit(False))


def value_text(v: Column | str) -> Column:
    """A variant as text: strings unchanged, everything else as canonical JSON."""
    v = col_(v)
    j = canonical(v)
    return F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("string")).when(
        j.startswith('"'), v.cast("string")
    ).otherwise(j)


def as_map(v: Column | str) -> Column:
    """A JSON object as MAP<STRING, VARIANT>; NULL for anything else."""
    return F.try_variant_get(col_(v), "$", "map<string,variant>")


def as_array(v: Column | str) -> Column:
    """A JSON array as ARRAY<VARIANT>; NULL for anything else."""
    return F.try_variant_get(col_(v), "$", "array<variant>")


def get(v: Column | str, path: str, type_: str = "variant") -> Column:
    """Value at a JSON path, cast to ``type_``; NULL when absent or not castable."""
    return F.try_variant_get(col_(v), path, type_)


def present(v: Column | str, path: str) -> Column:
    """True when the path exists, a JSON null included."""
    return F.try_variant_get(col_(v), path, "variant").isNotNull()


def nonblank(c: Column | str) -> Column:
    """True when a text is neither NULL nor empty after trimming blanks."""
    c = col_(c)
    return c.isNotNull() & (F.length(F.trim(c)) > 0)


def text_list(v: Column | str) -> Column:
    """A mapped relation value as a list of text: a list stays, a scalar becomes one entry, null gives []."""
    v = col_(v)
    return (
        F.when(json_kind(v) == "array", F.transform(as_array(v), value_text))
        .when(v.isNull() | F.is_variant_null(v), F.array().cast("array<string>"))
        .otherwise(F.array(value_text(v)))
    )


def same_json(a: Column, b: Column) -> Column:
    """True when two variants hold the same JSON value; key order ignored, numbers by value, nulls equal."""
    return F.coalesce(canonical(a), F.lit("null")) == F.coalesce(canonical(b), F.lit("null"))


def parse_properties(text: Column | str) -> Column:
    """A stored properties text as MAP<STRING, VARIANT>; {} when empty or not an object."""
    m = as_map(F.try_parse_json(col_(text)))
    return F.coalesce(m, F.create_map().cast("map<string,variant>"))
