"""Masking of secrets in free text and in the string values of JSON documents.

A match is replaced by its first six characters followed by '[REDACTED]', or
by '[REDACTED]' alone in full mode. Text is masked by one regular-expression
replacement; in JSON documents an Arrow-batched pandas UDF masks each string value where it stands, never keys.
"""

from __future__ import annotations

import json
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARK = "[REDACTED]"
KEEP = 6

# Python workers may not have this package installed: ship this module's UDF code by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


# Secret families, one pattern each (valid as Java and Python regular expressions):
# credentials in URLs, generic API keys and secrets, Google API keys, Firebase URLs,
# private key headers, cloud access key ids, marketplace auth tokens, code host tokens,
# OAuth client ids and access tokens, service-account documents, connection strings,
# secret-looking assignments and bearer tokens.
SECRET_PATTERNS = [
    r"[a-zA-Z][a-zA-Z0-9+.-]{2,9}://[^/\s:@]{3,20}:[^/\s:@]{3,20}@[^\s\"']{1,100}",
    r"(?i)api[_-]?key[^\n]*?['\"][0-9a-zA-Z]{32,45}['\"]",
    r"(?i)secret[^\n]*?['\"][0-9a-zA-Z]{32,45}['\"]",
    r"AIza[0-9A-Za-z_-]{35}",
    r"[^\s\"']*firebaseio\.com",
    r"-----BEGIN (?:RSA |DSA |EC |OPENSSH |PGP )?PRIVATE KEY(?: BLOCK)?-----",
    r"AKIA[0-9A-Z]{16}",
    r"amzn\.mws\.[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}",
    r"(?i)github[^\n]*?['\"][0-9a-zA-Z]{35,40}['\"]",
    r"gh[pousr]_[0-9A-Za-z]{36}",
    r"[0-9]+-[0-9A-Za-z_]{32}\.apps\.googleusercontent\.com",
    r"\"type\":\s*\"service_account\"",
    r"ya29\.[0-9A-Za-z_-]+",
    r"[a-zA-Z]+://[^/\s]+:[^/\s]+@[^/\s]+/[^/\s]+",
    r"(?i)\b(?:password|passwd|pwd|api_token|access_token|auth_token|client_secret)\s*[=:]\s*[^\s\"',]{6,}",
    r"(?i)\bbearer\s+[A-Za-z0-9._~+/-]{16,}=*",
    r"\btok_[0-9a-f]{32,}",
]


def _scoped(pattern: str) -> str:
    """A pattern with a leading case-insensitive flag turned into a scoped group, so patterns can be joined."""
    if pattern.startswith("(?i)"):
        return "(?i:" + pattern[4:] + ")"
    return "(?:" + pattern + ")"


def combined_pattern(tokens: list[str] | None = None) -> str:
    """All secret patterns and literal tokens as one alternation, tried left to right at each position."""
    parts = list(SECRET_PATTERNS) + [re.escape(t.strip()) for t in (tokens or []) if t.strip()]
    return "|".join(_scoped(p) for p in parts)


def mask_text(text: Column, tokens: list[str] | None = None, full: bool = False) -> Column:
    """``text`` with every secret match masked: its first six characters stay, unless ``full``.

    Literal ``tokens`` of up to six characters are masked whole.
    """
    short = [t for t in tokens or [] if 0 < len(t.strip()) <= KEEP]
    for token in short:
        text = F.replace(text, F.lit(token.strip()), F.lit(MARK))
    pattern = combined_pattern([t for t in tokens or [] if t not in short])
    if full:
        return F.regexp_replace(text, pattern, MARK)
    return F.regexp_replace(text, rf"(?=([\s\S]{{1,{KEEP}}}))(?:{pattern})", "$1" + MARK.replace("[", r"\["))


# A string literal of a JSON text, and the colon that makes it a key.
_JSON_STRING = re.compile(r'("(?:[^"\\]|\\.)*")(\s*:)?')


def _mask_json(texts: pd.Series) -> pd.Series:
    secret = re.compile(combined_pattern())

    def literal(found: re.Match) -> str:
        if found[2]:
            return found[0]
        plain = json.loads(found[1], strict=False)
        masked = secret.sub(lambda m: m[0][:KEEP] + MARK, plain)
        return found[0] if masked == plain else json.dumps(masked, ensure_ascii=False)

    def document(text: str | None) -> str | None:
        try:
            json.loads(text)
        except (TypeError, ValueError):
            return None
        return _JSON_STRING.sub(literal, text)

    return texts.map(document)


mask_json_udf = F.pandas_udf(_mask_json, T.StringType())


def mask_json(text: Column) -> Column:
    """A JSON text with secrets masked in its string values at any depth; keys are kept.

    Text that is not JSON is masked as plain text.
    """
    return F.coalesce(mask_json_udf(text), mask_text(text))
