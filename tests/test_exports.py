"""Whole-file exports, master-schema reads and JSON round trips."""

from __future__ import annotations

import json

import duckdb
import pytest

from feedloom.plans import feeds

WS = " \t\n\r\f\v"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    from compare import data_dir

    return f"{data_dir()}/{request.param}"


def _records(content):
    try:
        doc = json.loads(content)
    except ValueError:
        return [None], True
    if isinstance(doc, list):
        return doc, False
    return [doc], False


def test_export_multiline_scan(spark, tables):
    files = duckdb.sql(f"SELECT file_id, feed, content FROM '{tables}/export_files.parquet'").fetchall()
    expected = {}
    for file_id, feed, content in files:
        recs, corrupt = _records(content)
        expected[file_id] = (feed, len(recs), corrupt)
    actual = {r.file_id: (r.feed, r.records, r.corrupt) for r in feeds.export_multiline_scan(spark, tables).collect()}
    assert actual == expected


INVOICE_COLUMNS = (
    "_corrupt_record string, account string, invoiceNo string, issued string, paid boolean, total_amount double, "
    "total_currency string, items_price double, items_qty bigint, items_sku string"
)


MASTER_COLUMNS = (
    "account string, emails array<string>, identifiers struct<duns:string,lei:string,tax-no:string,vat:string>, "
    "kind string, legacyRef decimal(20,0), name string, partyId bigint, _corrupt_record string"
)


def test_master_schema_scan(spark, sf001):
    df = feeds.master_schema_scan(spark, sf001)
    assert ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields) == MASTER_COLUMNS
    bodies = duckdb.sql(f"SELECT body FROM '{sf001}/feed_lines.parquet' WHERE feed = 'party'").fetchall()
    assert df.count() == sum(1 for (b,) in bodies if b.strip(WS) != "")
    names = {}
    for (b,) in bodies:
        try:
            doc = json.loads(b)
        except ValueError:
            continue
        if isinstance(doc, dict) and isinstance(doc.get("name"), str):
            names[doc["name"]] = names.get(doc["name"], 0) + 1
    got = {}
    for r in df.where("name IS NOT NULL").select("name").collect():
        got[r.name] = got.get(r.name, 0) + 1
    assert got == names


def test_null_profile_law(spark, sf001):
    total = feeds.flatten_nested_docs(spark, sf001).count()
    profile = feeds.flattened_null_profile(spark, sf001).collect()
    assert [r.position for r in profile] == list(range(1, len(profile) + 1))
    assert all(r.non_null + r.nulls == total for r in profile)


def test_file_readers(spark, tmp_path):
    from feedloom.sources.json_docs import read_json_documents, read_json_lines, read_with_master_schema

    lines = tmp_path / "lines"
    lines.mkdir()
    # Made-up lines, one of them broken on purpose.
    (lines / "a.json").write_text('{"id":1,"tags":["x"]}\n{bad\n\n{"id":2,"Name":"n","extra":true}\n')
    df = read_json_lines(spark, str(lines))
    assert df.columns == ["Name", "_corrupt_record", "extra", "id", "tags"]
    assert sorted(((r.id, r._corrupt_record) for r in df.collect()), key=str) == sorted(
        [(None, "{bad"), (1, None), (2, None)], key=str
    )

    master = tmp_path / "master.json"
    master.write_text('{\n  "id": 0,\n  "name": "x",\n  "tags": ["t"]\n}\n')
    bound = read_with_master_schema(spark, str(master), str(lines))
    assert bound.columns == ["id", "name", "tags", "_corrupt_record"]
    assert sorted((r.id, r.name) for r in bound.collect() if r.id is not None) == [(1, None), (2, None)]

    whole = tmp_path / "whole"
    whole.mkdir()
    (whole / "a.json").write_text('[\n {"id": 1},\n {"id": 2}\n]')
    (whole / "b.json").write_text('{"id": 3}')
    (whole / "c.json").write_text("[]")
    assert sorted(r.id for r in read_json_documents(spark, str(whole)).collect()) == [1, 2, 3]
