"""Reports over raw feed lines: flattening, intake volume, drift and content rollups.

Every report reads ``feed_lines`` (one row per line of a delivered JSON Lines
file) and parses the ``body`` text on the executors. A body is a *document*
when it parses as one JSON object; a *blank* body is empty or white space
only; anything else is *corrupt*.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.functions.text import is_blank, strip_chars
from feedloom.operators.flatten import fanout, flat_names, flatten
from feedloom.session import read_table, scratch_dir
from feedloom.sources.json_docs import explode_documents, parse_json_column
from feedloom.sources.json_schema import (
    infer_object_schema,
    infer_object_schemas,
    json_object_flag,
    repeated_keys,
    with_corrupt_field,
)

LINE_COLUMNS = ["feed", "batch_day", "source_file", "line_no", "body", "received_at"]


def feed_lines(spark: SparkSession, tables_dir: str, feed: str | None = None) -> DataFrame:
    df = read_table(spark, tables_dir, "feed_lines")
    return df if feed is None else df.where(F.col("feed") == feed)


def _is_doc(df_col: str = "body") -> Column:
    return json_object_flag(F.col(df_col))


def _documents(lines: DataFrame, *keep: str) -> DataFrame:
    """The lines that hold a JSON object, parsed as variant ``v``, with the columns to keep."""
    with repeated_keys(lines.sparkSession):
        return lines.where(_is_doc()).select(*keep, F.expr("try_parse_json(body)").alias("v"))


# ---------------------------------------------------------------- flattening


def flatten_lines(lines: DataFrame, body: str = "body", schema: T.StructType | None = None) -> DataFrame:
    """Flatten JSON text lines: schema from all their documents unless given."""
    return flatten(parse_json_column(lines, body, schema))


def flatten_nested_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten the policy feed into one flat table; every non-blank line gives rows."""
    return flatten_lines(feed_lines(spark, tables_dir, "policy").select("body"))


def flatten_claim_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten the claim feed (arrays of arrays; arrays of structs holding arrays)."""
    return flatten_lines(feed_lines(spark, tables_dir, "claim").select("body"))


def master_schema(spark: SparkSession, tables_dir: str, feed: str) -> T.StructType:
    """Schema inferred from one feed's master document (fields sorted by name)."""
    masters = read_table(spark, tables_dir, "feed_masters").where(F.col("feed") == feed)
    return infer_object_schema(masters, "master_doc")


def master_schema_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read party lines with the party master document's schema.

    Fields the master lacks are dropped, missing ones are NULL, and names match
    exactly (``Name`` is not ``name``). ``_corrupt_record`` comes last.
    """
    schema = master_schema(spark, tables_dir, "party")
    lines = feed_lines(spark, tables_dir, "party").select("body")
    return parse_json_column(lines, "body", schema, corrupt_at_end=True)


def flatten_fanout_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many flattened rows each line yields, per feed: (feed, fanout, lines).

    One pass: the schema of every feed is inferred in a single grouped
    aggregate, then each line's fan-out is computed from its own feed's schema
    with higher-order functions, without flattening anything.
    """
    lines = feed_lines(spark, tables_dir).select("feed", "body")
    schemas = infer_object_schemas(lines, "body", "feed")
    per_feed = None
    for feed, schema in sorted(schemas.items()):
        doc_fanout = fanout(F.from_json(F.col("body"), schema), schema)
        per_feed = (per_feed if per_feed is not None else F).when(F.col("feed") == feed, doc_fanout)
    doc_expr = per_feed.otherwise(F.lit(1)) if per_feed is not None else F.lit(1)
    value = (
        F.when(is_blank("body"), F.lit(0))
        .when(~_is_doc(), F.lit(1))
        .otherwise(doc_expr)
        .cast("long")
    )
    return lines.groupBy("feed", value.alias("fanout")).agg(F.count("*").alias("lines"))


def flattened_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column of the flattened policy table: non-NULL and NULL row counts."""
    flat = flatten_nested_docs(spark, tables_dir)
    cols = flat.columns
    aggs = [F.count("*").alias("__rows")] + [F.count(F.col(f"`{c}`")).alias(f"__c{i}") for i, c in enumerate(cols)]
    totals = flat.agg(*aggs)
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"), F.col(f"__c{i}").alias("non_null"))
            for i, c in enumerate(cols)
        ]
    )
    return (
        totals.select(F.col("__rows"), F.explode(pairs).alias("p"))
        .select(
            "p.column_name",
            F.col("p.position").cast("int").alias("position"),
            F.col("p.non_null").cast("long").alias("non_null"),
            (F.col("__rows") - F.col("p.non_null")).cast("long").alias("nulls"),
        )
    )


def feed_schema_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat schema each feed produces: (feed, position, column_name, data_type).

    Schemas of all feeds are inferred in one grouped aggregate; the report is
    derived from them without flattening any data.
    """
    lines = feed_lines(spark, tables_dir).select("feed", "body")
    schemas = infer_object_schemas(lines, "body", "feed")
    rows = []
    for feed, schema in sorted(schemas.items()):
        for i, (name, dtype) in enumerate(flat_names(with_corrupt_field(schema)), start=1):
            rows.append((feed, i, name, dtype.simpleString()))
    return spark.createDataFrame(
        rows, "feed string, position int, column_name string, data_type string"
    )


# ---------------------------------------------------------------- intake


def feed_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (feed, batch_day): lines, distinct lines, corrupt, blank, late, unstamped, files.

    A line is late when it arrived at or after midnight starting the second
    day after its batch day; a line with no arrival time is never late.
    Distinct lines are counted with a two-level aggregate (first by the line
    identity, then by feed and day), so nothing is collected per group. The
    body enters the shuffle as its SHA-256 digest and length rather than its
    text, which can be kilobytes long; two different bodies would have to
    collide in both to be counted once.
    """
    df = feed_lines(spark, tables_dir)
    cutoff = F.to_timestamp(F.date_add(F.to_date("batch_day", "yyyyMMdd"), 2))
    blank = is_blank("body")
    flags = df.select(
        "feed",
        "batch_day",
        "source_file",
        "line_no",
        F.sha2("body", 256).alias("body_digest"),
        F.length("body").alias("body_length"),
        F.when(~blank & ~_is_doc(), 1).otherwise(0).alias("corrupt"),
        F.when(blank, 1).otherwise(0).alias("blank"),
        F.when(F.col("received_at").cast("timestamp_ntz") >= cutoff.cast("timestamp_ntz"), 1).otherwise(0).alias("late"),
        F.when(F.col("received_at").isNull(), 1).otherwise(0).alias("unstamped"),
    )
    copies = flags.groupBy("feed", "batch_day", "source_file", "line_no", "body_digest", "body_length").agg(
        F.count("*").alias("n"),
        F.sum("corrupt").alias("corrupt"),
        F.sum("blank").alias("blank"),
        F.sum("late").alias("late"),
        F.sum("unstamped").alias("unstamped"),
    )
    return copies.groupBy("feed", "batch_day").agg(
        F.sum("n").cast("long").alias("lines"),
        F.count("*").cast("long").alias("distinct_lines"),
        F.sum("corrupt").cast("long").alias("corrupt"),
        F.sum("blank").cast("long").alias("blank"),
        F.sum("late").cast("long").alias("late"),
        F.sum("unstamped").cast("long").alias("unstamped"),
        F.count_distinct("source_file").cast("long").alias("files"),
    )


def feed_duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per set of copies of a line, with its earliest known arrival time."""
    key = ["feed", "batch_day", "source_file", "line_no", "body"]
    return feed_lines(spark, tables_dir).groupBy(*key).agg(F.min("received_at").alias("received_at"))


def quarantine_corrupt_lines(lines: DataFrame, out_path: str) -> DataFrame:
    """Write lines that are neither blank nor a JSON object to their own table.

    Rows are copied unchanged (repeats stay repeated) and read back from the
    written Parquet table.
    """
    bad = lines.where(~is_blank("body") & ~_is_doc()).select(*LINE_COLUMNS)
    bad.write.mode("overwrite").parquet(out_path)
    return lines.sparkSession.read.parquet(out_path)


def corrupt_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set aside unparseable feed lines, keeping where each came from."""
    return quarantine_corrupt_lines(feed_lines(spark, tables_dir), scratch_dir(spark, "quarantine"))


def account_feed_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per (account, feed) with first and last batch day.

    Only documents whose ``account`` is a JSON string count.
    """
    df = _documents(feed_lines(spark, tables_dir), "feed", "batch_day")
    account = F.expr("try_variant_get(v, '$.account', 'string')")
    kind = F.expr("schema_of_variant(variant_get(v, '$.account'))")
    return (
        df.where(kind == "STRING")
        .select(account.alias("account"), "feed", "batch_day")
        .groupBy("account", "feed")
        .agg(
            F.count("*").alias("lines"),
            F.min("batch_day").alias("first_day"),
            F.max("batch_day").alias("last_day"),
        )
    )


def approx_distinct_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct accounts per feed (HyperLogLog++, about 1% relative error)."""
    df = _documents(feed_lines(spark, tables_dir), "feed")
    kind = F.expr("schema_of_variant(variant_get(v, '$.account'))")
    account = F.expr("try_variant_get(v, '$.account', 'string')")
    return (
        df.where(kind == "STRING")
        .groupBy("feed")
        .agg(F.approx_count_distinct(account, rsd=0.01).cast("double").alias("accounts"))
    )


def _last_values(pairs: Column) -> Column:
    """Key and value of each key of a JSON object; a key that is repeated has its last value."""
    keys = F.reverse(F.map_keys(pairs))
    last = lambda entry, i: i == F.size(keys) - F.array_position(keys, entry["key"])
    return F.filter(F.map_entries(pairs), last)


def feed_key_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which top-level keys each feed carries, how often, how often as null, and when."""
    kv = F.from_json(F.col("body"), "map<string,string>")
    df = feed_lines(spark, tables_dir).where(_is_doc()).select("feed", "batch_day", F.inline(_last_values(kv)))
    return df.groupBy("feed", "key").agg(
        F.count("*").alias("lines"),
        F.count_if(F.col("value").isNull()).cast("long").alias("null_lines"),
        F.min("batch_day").alias("first_day"),
        F.max("batch_day").alias("last_day"),
    )


# ---------------------------------------------------------------- content rollups


def invoice_totals_by_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices and summed totals per currency (trimmed, upper-cased; NULL its own group)."""
    doc = F.from_json(F.col("body"), "total struct<amount double, currency string>")
    df = feed_lines(spark, tables_dir, "invoice").where(_is_doc()).select(doc.alias("d"))
    currency = F.upper(strip_chars(F.col("d.total.currency")))
    return df.groupBy(currency.alias("currency")).agg(
        F.count("*").alias("invoices"), F.sum("d.total.amount").alias("total_amount")
    )


def claim_party_role_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claim parties by role: each party element once, claims with such a party, phones.

    Counting happens on the array elements themselves, never on flattened
    rows, so a party is not counted once per phone or per claim line.
    """
    df = _documents(feed_lines(spark, tables_dir, "claim")).select(F.expr("try_variant_get(v, '$.parties', 'array<variant>')").alias("elements"))
    # Elements are judged one by one, so that one that is no object loses none of the others.
    parties = F.expr("""
        transform(filter(elements, e -> schema_of_variant(e) LIKE 'OBJECT%'), e -> struct(
            try_variant_get(e, '$.role', 'string') AS role,
            filter(try_variant_get(e, '$.phones', 'array<variant>'), p -> NOT is_variant_null(p)) AS phones))""")
    per_party = F.transform(
        parties,
        lambda e: F.struct(e["role"].alias("role"), F.lit(1).alias("parties"), F.lit(0).alias("claims"), F.size(e["phones"]).alias("phones")),
    )
    per_claim = F.transform(
        F.array_distinct(F.transform(parties, lambda e: e.getField("role"))),
        lambda r: F.struct(r.alias("role"), F.lit(0).alias("parties"), F.lit(1).alias("claims"), F.lit(0).alias("phones")),
    )
    items = df.select(F.explode(F.concat(per_party, per_claim)).alias("x")).select("x.*")
    return items.groupBy("role").agg(
        F.sum("parties").cast("long").alias("parties"),
        F.sum("claims").cast("long").alias("claims"),
        F.sum(F.greatest(F.col("phones"), F.lit(0))).cast("long").alias("phones"),
    )


def policy_coverage_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverages, summed limits and deductibles per (code, currency)."""
    doc = F.from_json(
        F.col("body"),
        "coverages array<struct<code string, deductible double, limit struct<amount double, currency string>>>",
    )
    df = feed_lines(spark, tables_dir, "policy").where(_is_doc()).select(F.explode(doc.getField("coverages")).alias("c"))
    return df.groupBy(
        F.col("c.code").alias("code"), F.upper(strip_chars(F.col("c.limit.currency"))).alias("currency")
    ).agg(
        F.count("*").alias("coverages"),
        F.sum("c.limit.amount").alias("limit_total"),
        F.sum("c.deductible").alias("deductible_total"),
    )


def renewal_offer_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Renewals per (month, outcome) where the offer may be an object, a string or null."""
    df = _documents(feed_lines(spark, tables_dir, "renewal"))
    kind = F.expr("schema_of_variant(variant_get(v, '$.offer'))")
    text = F.expr("try_variant_get(v, '$.offer', 'string')")
    outcome = (
        F.when(kind.startswith("OBJECT"), "offered")
        .when((kind == "STRING") & (text == "declined"), "declined")
        .when(kind.isNull() | (kind == "VOID"), "none")
        .otherwise("other")
    )
    terms = F.when(kind.startswith("OBJECT"), F.expr("try_variant_get(v, '$.offer.terms', 'double')"))
    month = F.substring(F.expr("try_variant_get(v, '$.due', 'string')"), 1, 7)
    return df.groupBy(month.alias("month"), outcome.alias("outcome")).agg(
        F.count("*").alias("renewals"), F.avg(terms).alias("mean_terms")
    )


def party_identifier_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Party identifiers by kind from a key/value object whose keys vary."""
    doc = F.from_json(F.col("body"), "identifiers map<string,string>")
    df = feed_lines(spark, tables_dir, "party").where(_is_doc()).select(
        F.inline(_last_values(doc.getField("identifiers"))).alias("id_kind", "value")
    )
    return (
        df.where(F.col("value").isNotNull())
        .groupBy("id_kind")
        .agg(F.count("*").alias("parties"), F.count_distinct("value").alias("distinct_values"))
    )


# ---------------------------------------------------------------- whole-file exports


def export_multiline_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per whole-file JSON export and whether the file is broken.

    A top-level array yields its elements, an object one record, ``[]`` none,
    and a file that is not valid JSON one corrupt record.
    """
    df = read_table(spark, tables_dir, "export_files")
    n = F.json_array_length("content")
    is_obj = json_object_flag(F.col("content"))
    corrupt = n.isNull() & ~is_obj
    records = F.when(n.isNotNull(), n).otherwise(F.lit(1)).cast("long")
    return df.select("file_id", "feed", records.alias("records"), corrupt.alias("corrupt"))


def export_records(exports: DataFrame) -> DataFrame:
    """Nested rows from whole-file exports, schema inferred from every record."""
    return parse_json_column(explode_documents(exports, "content"), "record")
