"""The flattener: a worked example, naming edge cases, properties over random documents."""

from __future__ import annotations

import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from brute import line_rows, typed_rows
from feedloom.operators.flatten import flat_names, flatten
from feedloom.plans import feeds
from feedloom.sources.json_docs import parse_json_column


def flat_of(spark, docs):
    lines = spark.createDataFrame([(d,) for d in docs], "body string")
    return flatten(parse_json_column(lines, "body"))


WORKED = [
    '{"id":1,"addr":{"city":"Oslo","geo":{"lat":59.9,"lon":10.7}},"items":[{"sku":"a","qty":2},{"sku":"b","qty":1}],"tags":["x","y"]}',
    '{"id":2,"addr":{"city":"Lima"},"items":[],"tags":["z"]}',
    '{"id":3,"addr":null,"items":null,"tags":[null]}',
]


def test_worked_example(spark):
    df = flat_of(spark, WORKED)
    assert df.columns == [
        "_corrupt_record", "id", "addr_city", "tags", "addr_geo_lat", "addr_geo_lon", "items_qty", "items_sku",
    ]
    rows = sorted((tuple(r)[1:] for r in df.collect()), key=str)
    expected = sorted(
        [
            (1, "Oslo", "x", 59.9, 10.7, 2, "a"),
            (1, "Oslo", "y", 59.9, 10.7, 2, "a"),
            (1, "Oslo", "x", 59.9, 10.7, 1, "b"),
            (1, "Oslo", "y", 59.9, 10.7, 1, "b"),
            (2, "Lima", "z", None, None, None, None),
            (3, None, None, None, None, None, None),
        ],
        key=str,
    )
    assert rows == expected


@pytest.mark.parametrize(
    "doc,columns,values",
    [
        ('{"m":[[1,2],[],[3]]}', ["m"], [1, 2, None, 3]),
        ('{"t":["x","x"]}', ["t"], ["x", "x"]),
        ('{"unit price":1}', ["unit price"], [1]),
        ('{"unit price":1,"s":{"@id":2}}', ["unitprice", "s_id"], [(1, 2)]),
        ('{"a-b":[1,2]}', ["a-b"], [1, 2]),
        ('{"s":{"x.y":1}}', ["s_x_y"], [1]),
        ('{"a":{"b":1},"a_b":2}', ["a_b", "a_b_2"], [(2, 1)]),
        ('{"Name":"x","name":"y","k":{"v":1}}', ["Name", "name_2", "k_v"], [("x", "y", 1)]),
        ('{"`q`":1,"s":{"a b":[1,2]}}', ["q", "s_ab"], [(1, 1), (1, 2)]),
    ],
)
def test_edge_cases(spark, doc, columns, values):
    df = flat_of(spark, [doc])
    data = [c for c in df.columns if c != "_corrupt_record"]
    assert data == columns
    got = [r[0] if len(data) == 1 else tuple(r) for r in df.select(*[f"`{c}`" for c in data]).collect()]
    assert sorted(got, key=str) == sorted(values, key=str)


def test_corrupt_and_blank_lines(spark):
    # Made-up lines: broken JSON, a scalar, an array, a blank line and one good object.
    docs = ['{"a":1}', "{bad", "null", "[1,2]", "   ", ""]
    df = flat_of(spark, docs)
    rows = df.collect()
    assert len(rows) == 4
    assert sorted(r["_corrupt_record"] or "" for r in rows) == ["", "[1,2]", "null", "{bad"]


def test_map_passes_through(spark):
    df = spark.createDataFrame([(1, {"k": 1}, [{"k": 2}])], "id int, m map<string,int>, a array<map<string,int>>")
    out = flatten(df)
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["int", "map<string,int>", "map<string,int>"]


def test_flat_table_unchanged(spark):
    df = spark.createDataFrame([(1, "a")], "x int, `y z` string")
    assert flatten(df).columns == ["x", "y z"]
    assert flatten(df).collect() == df.collect()


json_values = st.recursive(
    st.none() | st.booleans() | st.integers(-5, 5) | st.sampled_from(["a", "b", ""]),
    lambda inner: st.lists(inner, max_size=3) | st.dictionaries(st.sampled_from(["a", "b", "c.d", "E"]), inner, max_size=3),
    max_leaves=12,
)
documents = st.dictionaries(st.sampled_from(["x", "y", "z", "s"]), json_values, max_size=4)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(documents, min_size=1, max_size=4))
def test_properties(spark, docs):
    texts = [json.dumps(d) for d in docs]
    df = flat_of(spark, texts)
    assert not any(isinstance(f.dataType, (T.StructType, T.ArrayType)) for f in df.schema.fields)
    lowered = [c.lower() for c in df.columns]
    assert len(lowered) == len(set(lowered))
    assert [n for n, _ in flat_names(parse_json_column(
        spark.createDataFrame([(t,) for t in texts], "body string"), "body").schema)] == df.columns
    assert flatten(df).columns == df.columns
    schema = parse_json_column(spark.createDataFrame([(t,) for t in texts], "body string"), "body").schema
    assert df.count() == sum(typed_rows(d, schema) for d in docs)


@pytest.mark.parametrize("feed,query", [("policy", feeds.flatten_nested_docs), ("claim", feeds.flatten_claim_lines)])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_feed_row_counts(spark, feed, query, tables):
    from compare import data_dir

    import duckdb

    folder = f"{data_dir()}/{tables}"
    bodies = duckdb.sql(f"SELECT body FROM '{folder}/feed_lines.parquet' WHERE feed = '{feed}'").fetchall()
    assert query(spark, folder).count() == sum(line_rows(b) for (b,) in bodies)


POLICY_COLUMNS = (
    "_corrupt_record string, account string, effective string, notes string, policyNo string, premium double, "
    "status string, unitprice double, version bigint, meta_id bigint, meta_src string, holder_name string, "
    "tags string, coverages_code string, coverages_deductible double, holder_address_city string, "
    "holder_address_line1 string, coverages_limit_amount double, coverages_limit_currency string, "
    "coverages_perils string, holder_address_geo_lat double, holder_address_geo_lon double, "
    "holder_contact_kind string, holder_contact_value string"
)


def test_policy_flat_schema(spark, sf001):
    df = feeds.flatten_nested_docs(spark, sf001)
    got = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)
    assert got == POLICY_COLUMNS
