"""Inputs that are easily changed or lost on the way: odd JSON lines, null records, spaces in CSV, files with a bad line."""

from __future__ import annotations
from feedloom.sources.json_docs import explode_documents, parse_json_column

CORRUPT = "_corrupt_record"


def test_text_after_an_object_makes_a_line_corrupt(spark):
    # Deliberately broken lines.
    bad = ['{"a":1} x', '{"a":1}{"b":2}', '{"a":1},{"a":2}', '{"a":1}]', '{"a":1', "[1]", "3", ""]
    good = ['{"a":1}', ' {"a":2} ', '{"a":null}']
    lines = spark.createDataFrame([(x,) for x in bad + good], "body string")
    rows = parse_json_column(lines, "body").collect()
    assert sorted(r[CORRUPT] for r in rows if r[CORRUPT]) == sorted(x for x in bad if x)
    assert sorted(r.a for r in rows if r.a is not None) == [1, 2]


def test_repeated_keys_lose_no_other_key(spark):
    lines = spark.createDataFrame([('{"k":1,"k":2,"z":5}',), ('{"k":3}',)], "body string")
    rows = parse_json_column(lines, "body").collect()
    assert sorted((r.k, r.z) for r in rows if r[CORRUPT] is None) == [(2, 5), (3, None)]
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_null_elements_are_records(spark):
    files = spark.createDataFrame([('[null,{"a":1}]',), ("[]",), ('{"a":2}',)], "content string")
    rows = parse_json_column(explode_documents(files, "content"), "record").collect()
    assert sorted((r.a is not None, r.a or 0) for r in rows) == [(False, 0), (True, 1), (True, 2)]
