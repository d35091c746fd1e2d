"""Feed reports against brute-force Python over the raw JSON lines."""

from __future__ import annotations

import collections
import json
import math

import duckdb
import pytest

from brute import is_json_object, line_rows
from feedloom.plans import feeds

WS = " \t\n\r\f\v"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    from compare import data_dir

    return f"{data_dir()}/{request.param}"


def lines(folder, feed=None):
    where = f"WHERE feed = '{feed}'" if feed else ""
    return duckdb.sql(
        f"SELECT feed, batch_day, source_file, line_no, body, received_at FROM '{folder}/feed_lines.parquet' {where}"
    ).fetchall()


def objects(folder, feed=None):
    for row in lines(folder, feed):
        if is_json_object(row[4]):
            yield row, json.loads(row[4])


def got(df, key_len):
    out = {}
    for r in df.collect():
        out[tuple(r)[:key_len]] = tuple(r)[key_len:]
    return out


def close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same(actual: dict, expected: dict):
    assert set(actual) == set(expected), (set(actual) ^ set(expected))
    bad = {k: (actual[k], expected[k]) for k in expected if not all(map(close, actual[k], expected[k]))}
    assert not bad, list(bad.items())[:5]


def test_corrupt_line_quarantine(spark, tables):
    expected = collections.Counter(
        r for r in lines(tables) if r[4].strip(WS) != "" and not is_json_object(r[4])
    )
    actual = collections.Counter(tuple(r) for r in feeds.corrupt_line_quarantine(spark, tables).collect())
    assert actual == expected


def test_account_feed_activity(spark, tables):
    acc = {}
    for row, doc in objects(tables):
        a = doc.get("account")
        if isinstance(a, str):
            n, lo, hi = acc.get((a, row[0]), (0, row[1], row[1]))
            acc[(a, row[0])] = (n + 1, min(lo, row[1]), max(hi, row[1]))
    assert_same(got(feeds.account_feed_activity(spark, tables), 2), acc)


def test_feed_key_drift(spark, tables):
    keys = {}
    for row, doc in objects(tables):
        for k, v in doc.items():
            n, nulls, lo, hi = keys.get((row[0], k), (0, 0, row[1], row[1]))
            keys[(row[0], k)] = (n + 1, nulls + (v is None), min(lo, row[1]), max(hi, row[1]))
    assert_same(got(feeds.feed_key_drift(spark, tables), 2), keys)


def _num(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def _code(v):
    return v.strip(WS).upper() if isinstance(v, str) else None


def test_invoice_totals_by_currency(spark, tables):
    acc = {}
    for _, doc in objects(tables, "invoice"):
        total = doc.get("total") if isinstance(doc.get("total"), dict) else {}
        cur = _code(total.get("currency"))
        n, s = acc.get((cur,), (0, None))
        amount = _num(total.get("amount"))
        acc[(cur,)] = (n + 1, s if amount is None else (s or 0.0) + amount)
    assert_same(got(feeds.invoice_totals_by_currency(spark, tables), 1), acc)


def test_claim_party_role_counts(spark, tables):
    acc = {}
    for _, doc in objects(tables, "claim"):
        parties = doc.get("parties") if isinstance(doc.get("parties"), list) else []
        seen = set()
        for p in parties:
            if not isinstance(p, dict):
                continue
            role = p.get("role") if isinstance(p.get("role"), str) else None
            phones = p.get("phones") if isinstance(p.get("phones"), list) else []
            n, c, ph = acc.get((role,), (0, 0, 0))
            acc[(role,)] = (n + 1, c + (role not in seen), ph + sum(x is not None for x in phones))
            seen.add(role)
    assert_same(got(feeds.claim_party_role_counts(spark, tables), 1), acc)


def test_policy_coverage_limits(spark, tables):
    acc = {}
    for _, doc in objects(tables, "policy"):
        covs = doc.get("coverages") if isinstance(doc.get("coverages"), list) else []
        for c in covs:
            c = c if isinstance(c, dict) else {}
            limit = c.get("limit") if isinstance(c.get("limit"), dict) else {}
            key = (c.get("code") if isinstance(c.get("code"), str) else None, _code(limit.get("currency")))
            n, lt, dt = acc.get(key, (0, None, None))
            la, de = _num(limit.get("amount")), _num(c.get("deductible"))
            acc[key] = (n + 1, lt if la is None else (lt or 0.0) + la, dt if de is None else (dt or 0.0) + de)
    assert_same(got(feeds.policy_coverage_limits(spark, tables), 2), acc)


def test_renewal_offer_outcomes(spark, tables):
    acc = {}
    for _, doc in objects(tables, "renewal"):
        offer = doc.get("offer")
        if isinstance(offer, dict):
            outcome = "offered"
        elif offer == "declined":
            outcome = "declined"
        elif offer is None:
            outcome = "none"
        else:
            outcome = "other"
        due = doc.get("due")
        month = due[:7] if isinstance(due, str) else None
        terms = _num(offer.get("terms")) if isinstance(offer, dict) else None
        n, s, k = acc.get((month, outcome), (0, 0.0, 0))
        acc[(month, outcome)] = (n + 1, s + (terms or 0.0), k + (terms is not None))
    expected = {key: (n, s / k if k else None) for key, (n, s, k) in acc.items()}
    assert_same(got(feeds.renewal_offer_outcomes(spark, tables), 2), expected)


def test_party_identifier_counts(spark, tables):
    parties, values = collections.Counter(), collections.defaultdict(set)
    for _, doc in objects(tables, "party"):
        ids = doc.get("identifiers") if isinstance(doc.get("identifiers"), dict) else {}
        for k, v in ids.items():
            if v is not None:
                parties[k] += 1
                values[k].add(v if isinstance(v, str) else json.dumps(v))
    expected = {(k,): (parties[k], len(values[k])) for k in parties}
    assert_same(got(feeds.party_identifier_counts(spark, tables), 1), expected)


def test_fanout_distribution(spark, tables):
    expected = collections.Counter((r[0], line_rows(r[4])) for r in lines(tables))
    actual = {(r.feed, r.fanout): r.lines for r in feeds.flatten_fanout_distribution(spark, tables).collect()}
    assert actual == dict(expected)


def test_feed_daily_volume(spark, tables):
    import datetime as dt

    acc = {}
    for feed, day, src, no, body, received in lines(tables):
        blank = body.strip(WS) == ""
        corrupt = not blank and not is_json_object(body)
        limit = dt.datetime.strptime(day, "%Y%m%d") + dt.timedelta(days=2)
        late = received is not None and received >= limit
        entry = acc.setdefault((feed, day), [0, set(), 0, 0, 0, 0, set()])
        entry[0] += 1
        entry[1].add((src, no, body))
        entry[2] += corrupt
        entry[3] += blank
        entry[4] += late
        entry[5] += received is None
        entry[6].add(src)
    expected = {k: (v[0], len(v[1]), v[2], v[3], v[4], v[5], len(v[6])) for k, v in acc.items()}
    assert_same(got(feeds.feed_daily_volume(spark, tables), 2), expected)


def test_feed_duplicate_lines(spark, tables):
    first = {}
    for feed, day, src, no, body, received in lines(tables):
        key = (feed, day, src, no, body)
        old = first.get(key, None)
        first[key] = received if old is None else (old if received is None else min(old, received))
    actual = {tuple(r)[:5]: r[5] for r in feeds.feed_duplicate_lines(spark, tables).collect()}
    assert actual == first


def test_approx_distinct_accounts(spark, tables):
    exact = collections.defaultdict(set)
    for row, doc in objects(tables):
        if isinstance(doc.get("account"), str):
            exact[row[0]].add(doc["account"])
    actual = {r.feed: r.accounts for r in feeds.approx_distinct_accounts(spark, tables).collect()}
    assert set(actual) == set(exact)
    for feed, accounts in exact.items():
        assert abs(actual[feed] - len(accounts)) <= 0.05 * len(accounts)


def test_schema_report_matches_flattened_schemas(spark, tables):
    report = {}
    for r in feeds.feed_schema_report(spark, tables).orderBy("feed", "position").collect():
        report.setdefault(r.feed, []).append((r.column_name, r.data_type))
    for feed, described in report.items():
        flat = feeds.flatten_lines(feeds.feed_lines(spark, tables, feed).select("body"))
        assert described == [(f.name, f.dataType.simpleString()) for f in flat.schema.fields], feed


def test_repeated_keys_and_mixed_parties(spark, scratch):
    # Made-up lines: keys that are repeated, and parties that are not all objects.
    lines = [
        ("party", '{"identifiers":{"vat":"1","vat":"2","tax":null},"id":1,"id":null}'),
        ("party", '{"identifiers":{"vat":"2"}}'),
        ("claim", '{"parties":["someone",{"role":"driver","phones":["1",null,"2"]},null,7,{"role":"driver"}]}'),
        ("claim", '{"parties":"none"}'),
    ]
    rows = spark.createDataFrame([(f, "20240101", "a.json", i, b) for i, (f, b) in enumerate(lines)], "feed string, batch_day string, source_file string, line_no int, body string")
    rows.write.parquet(f"{scratch}/feed_lines.parquet")
    drift = {(r.feed, r.key): (r.lines, r.null_lines) for r in feeds.feed_key_drift(spark, scratch).collect()}
    assert drift == {("party", "identifiers"): (2, 0), ("party", "id"): (1, 1), ("claim", "parties"): (2, 0)}
    assert [tuple(r) for r in feeds.party_identifier_counts(spark, scratch).collect()] == [("vat", 2, 1)]
    assert [tuple(r) for r in feeds.claim_party_role_counts(spark, scratch).collect()] == [("driver", 2, 1, 2)]
