"""Secrets against plain patterns, exhaustive tagging and made-up credentials."""

from __future__ import annotations

import hashlib
import itertools
import os
import re

import numpy as np
import pytest

from feedloom.llm import secrets


@pytest.fixture(scope="module")
def field(spark):
    return secrets.learn_secrets(spark.read.parquet(os.environ["TEST_DATA_DIR"].rstrip("/") + "/sf0.1/documents.parquet"))


def plain_spans(text: str) -> list[tuple[int, int, str]]:
    any_case = lambda w: "".join(f"[{c.upper()}{c}]" if c.isalpha() else c for c in w)
    names = "|".join(any_case(n) for n in ("password", "passwd", "secret", "token", "api_", "api"))
    names = names.replace("[Aa][Pp][Ii]_|[Aa][Pp][Ii]", "[Aa][Pp][Ii]_?[Kk][Ee][Yy]")
    assign = rf"""({names})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, m.end(), "assign") for m in re.finditer(assign, text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [(a, b, k) for a, _, b, k in sorted(found)]


# Made-up credentials and odd texts.
ODD = [
    None, "", " ", "\n\t", "secret: token: abcdefghijk", "token=token=abcdefgh", "API_KEY: 'abcdefgh' ApiKey=12345678 api__key=12345678", "ſecret=abcdefgh toKen=abcdefgh",
    "AKIAAKIA12345678 AKIA123", "é" + "0a" * 40 + "g" + "f" * 31, "password" * 500, "= " * 3000, "token" + " " * 3000 + "= x", "Ö " * 3000, "passwd='hunter2hunter2'",
]


def test_patterns_and_digest(spark, tmp_path):
    source = os.environ["TEST_DATA_DIR"].rstrip("/") + "/odd/documents.parquet"
    texts = [(r.doc_id, r.text) for r in spark.read.parquet(source).select("doc_id", "text").collect()] + [(10**6 + i, t) for i, t in enumerate(ODD)]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in secrets.documents_with_secrets(spark, str(tmp_path)).collect()}
    assert len(got) == len(texts)
    for i, t in texts:
        want = plain_spans(t or "")
        joined = ",".join(f"{k}:{a}:{b}" for a, b, k in want)
        r = got[i]
        assert r.base_sha256 == hashlib.sha256(joined.encode()).hexdigest(), (i, joined, r.spans)
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(k == x for _, _, k in want) for x in secrets.KINDS[:3]]
        assert set(filter(None, joined.split(","))) <= set(r.spans.split(","))


def test_best_tags():
    rng = np.random.default_rng(0)
    for _ in range(300):
        steps = rng.normal(0, 1.5, (3, 3))
        steps[secrets.OUTSIDE, secrets.INSIDE] = -1e9
        scores = rng.normal(0, 2, (6, 3)) + [0, 0, rng.choice([0, 3])]
        found = secrets.SecretField({}, steps).tags(scores)
        tags = np.full(6, secrets.OUTSIDE)
        for a, b in found:
            tags[a], tags[a + 1 : b + 1] = secrets.BEGIN, secrets.INSIDE

        def value(t, steps=steps, scores=scores):
            return sum(steps[a, b] for a, b in itertools.pairwise((secrets.OUTSIDE, *t))) + sum(scores[range(6), t])

        assert value(tuple(tags)) == pytest.approx(max(value(t) for t in itertools.product(range(3), repeat=6)))


def test_remembered_scores(field):
    find = secrets.SecretFinder(field)
    tokens = "Le mot de Password DB_PASSWORD dbToken É ÉCOLE école 12 a1 = # token -x- abcdefghijk Abcdefghijk".split()
    assert np.allclose(find._scores[find._numbers(tokens)], [field.token_scores(t) for t in tokens])


def test_secrets_that_no_pattern_finds(field):
    # Made-up credentials under names and in forms that no example had.
    secret_texts = {
        "db_passphrase -> 'Xk92jd8sLq0aPz'": "Xk92jd8sLq0aPz",
        "curl -H 'X-Auth: Bearer eyJhbGciOiJIUzI1NiJ9.eyJzdWIiOiIxMjM0In0.abcDEF123456' now": "eyJhbGciOiJIUzI1NiJ9.eyJzdWIiOiIxMjM0In0.abcDEF123456",
        "set signing_key to ghp_16C7e42F292c6912E7710c838347Ae178B4a": "ghp_16C7e42F292c6912E7710c838347Ae178B4a",
        "postgres://admin:Zx81kPq0wL@db.example.com/main": "Zx81kPq0wL",
    }
    find = secrets.SecretFinder(field)
    for text, secret in secret_texts.items():
        assert not secrets.pattern_spans(text)
        assert secret in [text[a:b] for a, b in find(text)], text
    for text in ("see commit 12 and readme.txt at https://a.example.com/path/index.html today", "version = 1.2.3 and id=8812345", "The token count is 12, the password: required.", "call +1 (826) 555-4081 or write to jo.doe@example.com"):
        assert not find(text), text


def test_few_false_alarms(spark, field):
    docs = spark.read.parquet(os.environ["TEST_DATA_DIR"].rstrip("/") + "/sf0.1/documents.parquet")
    found = secrets.find_secrets(docs, field)
    assert found.columns == [*docs.columns, "base_spans", "spans"]
    counts = found.selectExpr("count(*) AS n", "count_if(size(spans) > size(base_spans)) AS more").first()
    assert counts.n == docs.count() and counts.more <= 0.002 * counts.n


def test_empty_table_and_clashing_names(spark, field):
    rows = spark.createDataFrame([(1, "AKIA" + "A" * 12, "x", "y")], "Text int, text2 string, spans string, __text string")
    got = secrets.find_secrets(rows, field, text="text2").collect()
    assert [tuple(r)[:3] for r in got] == [(1, "AKIA" + "A" * 12, "y")] and got[0].spans[0].kind == "access"
    assert secrets.find_secrets(rows.limit(0), text="text2").count() == 0
