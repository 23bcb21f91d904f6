"""As-of matching, exact medians, packing, globs, manifests, masking and signatures on hand-built rows."""

import base64
import datetime as dt
import fnmatch
import hashlib
import hmac
import json
import random
import statistics

import pytest
from pyspark.sql import functions as F
from entityloom.operators import batching, secrets


def test_packing_respects_both_limits_and_keeps_every_change(spark):
    rnd = random.Random(4)
    rows = [("svc", "upsert", f"id{i}", "x" * rnd.choice([10, 400, 900])) for i in range(500)]
    rows += [("team", "delete", f"t{i}", "y") for i in range(7)]
    df = spark.createDataFrame(rows, "blueprint string, op string, identifier string, body string")
    out = batching.pack_batches(df, max_entities=20, max_bytes=4000).collect()
    assert sorted(r.identifier for r in out) == sorted(r[2] for r in rows)
    per = {}
    for r in out:
        n, b = per.get(r.batch_id, (0, 0))
        per[r.batch_id] = (n + 1, b + r.bytes)
    assert all(n <= 20 and b <= 4000 for n, b in per.values())


def test_masking_keeps_keys_and_six_characters(spark):
    token = "ghp_" + "a" * 36  # a made-up token of the code-host family
    text = f"clone with {token} please"
    doc = json.dumps({"ghp_" + "b" * 36: token, "n": 1})
    df = spark.createDataFrame([(text, doc)], "text string, doc string")
    row = df.select(secrets.mask_text(F.col("text")).alias("t"), secrets.mask_json(F.col("doc")).alias("d")).collect()[0]
    assert row.t == "clone with ghp_aa[REDACTED] please"
    masked = json.loads(row.d)
    assert masked == {"ghp_" + "b" * 36: "ghp_aa[REDACTED]", "n": 1}


def test_secrets_in_json_are_masked_behind_escapes_but_not_in_keys(spark):
    # Made-up credentials: plain, behind escapes, behind a wide space, in keys, and in text that is no JSON.
    key = "AKIA" + "A1B2" * 4
    texts = [
        f'{{"a": "{key}", "{key}": 1}}',
        '{"a": "\\u0041KIA' + "A1B2" * 4 + '"}',
        '{"a": "password\u00a0= hunter22"}',
        '{"a": ["password = hunter22", {"b": "x"}]}',
        '{"a": "plain"}',
        f"no json {key}",
        "",
        None,
    ]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("t", secrets.mask_json(F.col("t")).alias("m")).orderBy("i").collect()
    assert [r.m != r.t for r in rows] == [True, True, True, True, False, True, False, False]
