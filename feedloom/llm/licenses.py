"""Licence notices in texts, found by a positional index of rare words.

Each notice template is a run of words. The words of the templates are counted
over all documents, and each template is indexed by its rarest words with
their places in it. Where such a word stands in a text, the index says where
the template would have to begin; the places that the words agree on are then
compared with the template, whose key phrase must stand there word by word.
Everything is built from SQL functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.session import read_table

#: Words: runs of ASCII letters and digits and of all characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Phrases that name a licence by themselves, with its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Further notices: words, label, and the key phrase that must stand in its place. Other words may differ.
NOTICES = [
    ("licensed under the gnu general public license version 3", "gpl-3", "gnu general public license version 3"),
    ("licensed under the gnu general public license version 2", "gpl-2", "gnu general public license version 2"),
    *(
        (notice, f"gpl-{v}", notice)
        for v in (2, 3)
        for notice in (
            # The headers of source files name the publisher before the version.
            f"gnu general public license as published by the free software foundation either version {v}",
            f"gnu general public license as published by the free software foundation version {v}",
            f"under the terms of the gnu general public license version {v}",
        )
    ),
    ("gnu lesser general public license version", "lgpl", "gnu lesser general public license"),
    ("subject to the terms of the mozilla public license", "mpl", "mozilla public license"),
    ("redistribution and use in source and binary forms with or without modification", "bsd", "source and binary forms"),
    ("permission is hereby granted free of charge to any person obtaining a copy", "mit", "hereby granted free of charge"),
    ("licensed under a creative commons attribution license", "cc-by", "creative commons attribution"),
]
#: Words of each template that are indexed, the rarest first.
INDEXED = 2
#: Share of a template's words that must stand in their places.
AGREEING = 0.7


def _templates() -> list[dict]:
    rows = [(p, label, p, True) for p, label in PHRASES.items()] + [(*n, False) for n in NOTICES]
    out = []
    for text, label, key, base in rows:
        words, key_words = text.split(), key.split()
        at = next(i for i in range(len(words)) if words[i : i + len(key_words)] == key_words)
        out.append({"words": words, "label": label, "key": key_words, "key_at": at, "base": base})
    return out


def lowered_words(text: str = "text") -> Column:
    """The words of a text in order, with A to Z lower-cased."""
    return F.regexp_extract_all(F.translate(F.coalesce(F.col(text), F.lit("")), _UPPER, _LOWER), F.lit(WORD), F.lit(0))


def document_frequencies(docs: DataFrame, text: str = "text") -> tuple[dict[str, int], int]:
    """In how many documents each template word occurs, and the number of documents."""
    vocabulary = sorted({w for t in _templates() for w in t["words"]})
    found = F.array_intersect(lowered_words(text), F.array(*map(F.lit, vocabulary)))
    rows = docs.select(F.explode(F.array_append(found, F.lit(""))).alias("word")).groupBy("word").count().collect()  # one row per template word
    counts = {r["word"]: r["count"] for r in rows}
    return {w: counts.get(w, 0) for w in vocabulary}, counts.get("", 0)


def _sql_words(words: list[str]) -> str:
    return "array(" + ", ".join(f"'{w}'" for w in words) + ")"


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add n_words and ``notices``: label, first word (from 0), score (0 to 1) and whether a phrase of PHRASES stands there.

    The score is the share of the template's words in their places, weighted by
    rarity. Null and empty texts have no words and no notices. Columns named
    n_words or notices are replaced; an empty table gives no rows.
    """
    frequency, total = document_frequencies(docs, text)
    rarity = {w: math.log((total + 1) / (n + 0.5)) for w, n in frequency.items()}
    postings, table = [], []
    for i, t in enumerate(_templates()):
        choice = t["key"] if t["base"] else t["words"]
        rare = sorted(dict.fromkeys(choice), key=lambda w: (-rarity[w], w))[:INDEXED]
        # A phrase needs all its words, so its rarest one alone finds every place.
        rare = rare[:1] if t["base"] else rare
        postings += [(w, i, at) for w in rare for at, x in enumerate(t["words"]) if x == w]
        weights = ", ".join(f"{max(rarity[w], 0.01):.4f}D" for w in t["words"])
        table.append(
            f"struct({_sql_words(t['words'])} AS words, array({weights}) AS weights, '{t['label']}' AS label, "
            f"{_sql_words(t['key'])} AS key, {t['key_at']} AS key_at, {str(t['base']).lower()} AS base)"
        )
    index = ", ".join(f"struct('{w}' AS word, {i} AS template, {at} AS at)" for w, i, at in postings)
    rare_words = sorted({w for w, _, _ in postings})

    lower = F.translate(F.coalesce(F.col(text), F.lit("")), _UPPER, _LOWER)
    any_rare = F.lit(False)
    for w in rare_words:
        any_rare = any_rare | F.contains(lower, F.lit(w))
    kept = [c for c in docs.columns if c not in ("n_words", "notices")]
    # Texts without an indexed word can hold no notice: only their words are counted.
    counted = docs.select(
        *kept,
        F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(WORD)).cast("long").alias("n_words"),
        F.when(any_rare, lowered_words(text)).alias("__words"),
    )
    places = f"""
        array_distinct(flatten(transform(
            filter(transform(__words, (w, i) -> struct(w AS word, i AS place)), x -> x.word IN ({", ".join(f"'{w}'" for w in rare_words)})),
            x -> transform(filter(array({index}), p -> p.word = x.word), p -> struct(p.template AS template, x.place - p.at AS first)))))"""
    judged = f"""
        transform(__places, p -> named_struct('first', p.first, 't', element_at(array({", ".join(table)}), p.template + 1)))"""
    agreeing = """
        aggregate(sequence(0, size(x.t.words) - 1), 0D, (s, i) -> s + IF(get(__words, x.first + i) <=> x.t.words[i], x.t.weights[i], 0D))
        / aggregate(x.t.weights, 0D, (s, w) -> s + w)"""
    whole_key = "forall(sequence(0, size(x.t.key) - 1), i -> get(__words, x.first + x.t.key_at + i) <=> x.t.key[i])"
    notices = f"""
        filter(transform(filter({judged}, x -> {whole_key}),
            x -> named_struct('label', x.t.label, 'first', CAST(x.first AS BIGINT), 'score', {agreeing}, 'base', x.t.base)), n -> n.base OR n.score >= {AGREEING})"""
    located = counted.withColumn("__places", F.when(F.col("__words").isNotNull(), F.expr(places)))
    empty = "CAST(array() AS array<struct<label:string,first:bigint,score:double,base:boolean>>)"
    return located.select(*kept, "n_words", F.expr(f"CASE WHEN size(__places) > 0 THEN {notices} ELSE {empty} END").alias("notices"))


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices of each of the ``documents``."""
    found = scan_licenses(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    labels = "array_join(array_sort(array_distinct(transform({0}, n -> n.label))), ',')"
    base = "filter(notices, n -> n.base)"
    return found.selectExpr(
        "doc_id",
        "n_words",
        f"CAST(size({base}) AS BIGINT) AS n_base",
        f"array_min(transform({base}, n -> n.first)) AS first_word",
        f"array_max(transform({base}, n -> n.first)) AS last_word",
        f"{labels.format(base)} AS base_labels",
        f"{labels.format('notices')} AS labels",
        "coalesce(array_max(transform(notices, n -> n.score)), 0D) AS score",
    )
