"""Personal data, licence notices, quality statistics and toxicity against plain Python over whole texts."""

from __future__ import annotations

import collections
import hashlib
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedloom.llm import licenses, personal_data, quality, toxicity

SPACE = r"[^\x20\x09-\x0D]+"
# Made-up personal data and odd texts.
ODD = [
    None, "", " ", "a@b.c_d@e.f x@y", "1.2.3.4.5.6.7.8 999.1.1.1 001.2.3.4 1.2.3", "é +1 (234) 555-1234, 😀 +12-3 +",
    "4111 1111 1111 1111 4111-1111-1111-1112 4" + "1" * 3000, "a" * 20_000 + "@" + "b." * 3000 + "c", "under  the MIT-license. Under the mit license\nCC BY-NC 4.0",
    "x y z x y z\nx y z x y z\n\n \n#$", "tel 020 7946 0018 or 555-2485", "\x1c a\x1cb   c", "Apache License, Version 2.0 apache license version 3",
]


@pytest.fixture(scope="module")
def texts(spark):
    path = os.environ["TEST_DATA_DIR"].rstrip("/") + "/odd/documents.parquet"
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(path).select("doc_id", "text").collect()]
    return rows + [(10**6 + i, t) for i, t in enumerate(ODD)]


@pytest.fixture(scope="module")
def table(spark, texts, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    labels = os.environ["TEST_DATA_DIR"].rstrip("/") + "/odd/labels.parquet"
    spark.read.parquet(labels).write.parquet(f"{folder}/labels.parquet")
    return folder


def strict_spans(text: str) -> list[tuple[int, int, str]]:
    def luhn(d):
        return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0

    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15),
    }
    found = [(m.start(), i, m.end(), k) for i, (k, (p, good)) in enumerate(rules.items()) for m in re.finditer(p, text) if good(m[0])]
    return [(a, b, k) for a, _, b, k in sorted(found)]


def test_personal_data(spark, texts, table):
    got = {r.doc_id: r for r in personal_data.found_personal_data(spark, table).collect()}
    assert len(got) == len(texts)
    for i, t in texts:
        if len(t or "") > 10_000 and i >= 10**6:
            continue  # the plain pattern takes quadratic time on it
        want = strict_spans(t or "")
        joined = ",".join(f"{k}:{a}:{b}" for a, b, k in want)
        r = got[i]
        assert r.base_sha256 == hashlib.sha256(joined.encode()).hexdigest(), (i, joined, r.spans)
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == x for _, _, k in want) for x in personal_data.KINDS]
        assert set(filter(None, joined.split(","))) <= set(r.spans.split(","))


def test_redaction_keeps_the_rest(spark):
    rows = spark.createDataFrame([(1, "é mail a@b.cd now", "x"), (2, None, "y"), (3, "clean 12", None)], "doc_id int, text string, spans string")
    got = {r.doc_id: (r.text, r.spans) for r in personal_data.redact(rows).collect()}
    assert got == {1: ("é mail [email] now", "x"), 2: (None, "y"), 3: ("clean 12", None)}


def test_numbers_side_by_side(spark):
    # Made-up numbers: each text has neighbours that a strict match takes for one number.
    texts = [
        ("é +1 (826) 555-4081 190.137.223.204 du", "é [phone] [ip] du"),
        ("7536784127813050 4845168114407329", "[card] [card]"),
        ("no 2024 4111 1111 1111 1111 5500-0000-0000-0004.", "no 2024 [card] [card]."),
        ("+1 (826) 555-4081 4845168114407329 x", "[phone] [card] x"),
        ("at 999.190.137.223.204", "at 999.[ip]"),
        ("7536784127813051 4845168114407328", "7536784127813051 4845168114407328"),
    ]
    rows = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)], "doc_id int, text string")
    got = {r.doc_id: r.text for r in personal_data.redact(rows).collect()}
    assert got == {i: clean for i, (_, clean) in enumerate(texts)}


def test_licence_notices(spark, texts, table):
    got = {r.doc_id: r for r in licenses.licensed_documents(spark, table).collect()}
    assert len(got) == len(texts)
    for i, t in texts:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        hits = [(k, label) for p, label in licenses.PHRASES.items() for k in range(len(words)) if words[k : k + len(p.split())] == p.split()]
        starts = [k for k, _ in hits]
        r = got[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(hits), min(starts, default=None), max(starts, default=None)), i
        assert r.base_labels == ",".join(sorted({x for _, x in hits})) and set(r.base_labels.split(",")) - {""} <= set(r.labels.split(","))
        assert 0 <= r.score <= 1


def test_gpl_file_headers(spark):
    header = "under the terms of the GNU {}General Public License as published by\n * the Free Software Foundation{} version {} of the License"
    texts = {
        header.format("", ", either", 3): {"gpl-3"}, header.format("", "; either", 2): {"gpl-2"}, header.format("", ";", 2): {"gpl-2"},
        "under the terms of the GNU General Public License version 2 as published by the Free Software Foundation": {"gpl-2"},
        header.format("Lesser ", "; either", 3): {"lgpl"},
    }
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r.text: {n.label for n in r.notices} for r in licenses.scan_licenses(rows).select("text", "notices").collect()} == texts


def test_quality_statistics(spark, texts, table):
    got = {r.doc_id: r for r in quality.judged_documents(spark, table).collect()}
    assert len(got) == len(texts)
    for i, t in texts:
        t = t or ""
        words = re.findall(SPACE, t)
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
        lines = [x for x in t.split("\n") if re.search(SPACE, x)]
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in t), len(lines) - len(set(lines)), len(repeated))
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, i
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words)) and not (r.base_failed and r.kept)


def test_quality_keeps_good_documents(spark):
    folder = os.environ["TEST_DATA_DIR"].rstrip("/") + "/sf0.1"
    judged = quality.judged_documents(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("not base_failed").toPandas()
    good, bad = judged[judged.quality == 1], judged[judged.quality == 0]
    assert good.kept.mean() > 0.99 and bad.kept.mean() < 0.6


def test_quality_learns_from_every_labelled_document(spark):
    # Made-up texts: usual ones, and bad ones full of exclamation marks.
    n = 21_000
    words = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(50)), lambda i: F.concat(F.lit("word"), i + F.col("doc_id") * 0)), " ")
    docs = spark.range(n).withColumnRenamed("id", "doc_id").withColumn("text", F.when(F.col("doc_id") % 100 == 0, F.concat(words, F.lit(" !" * 9))).otherwise(words))
    forests = quality.fit_quality(docs, docs.select("doc_id", (F.col("doc_id") % 100 != 0).cast("int").alias("quality")))
    usual, marked = ([quality.text_statistics(t)[1]] for t in (docs.where("doc_id = 1").first().text, docs.where("doc_id = 0").first().text))
    forest, limit = forests[0]
    assert forest.good == n - n // 100
    assert forest.oddness(np.array(usual))[0] <= limit < forest.oddness(np.array(marked))[0]


def test_quality_joins_labels_without_texts(spark):
    # Made-up texts.
    docs = spark.range(100).selectExpr("id AS doc_id", "concat('some words ', id) AS text")
    rows = quality.labelled_statistics(docs, docs.selectExpr("doc_id", "cast(doc_id % 2 AS int) AS quality"))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert "text" in plan.split("Join")[1] and "text" not in plan.split("MapInArrow")[0]
    assert 0 < plan.find("Join") < plan.find("MapInArrow")
    assert rows.count() == 100 and rows.where("good").count() == 50


def test_passages_with_words_that_came_before(spark):
    # Made-up scores and text: the same two words make a passage at the beginning and at the end.
    model = toxicity.ToxicityModel({"bad": 3.0, "worse": 2.0}, {}, 1.0, 0.0, 1.0, -5.0)
    once, twice = "bad worse" + " x" * 20, "bad worse" + " x" * 18 + " worse bad"
    rows = spark.createDataFrame([(1, once), (2, twice)], "id int, text string")
    got = {r.id: r for r in toxicity.find_passages(rows, model).collect()}
    assert [tuple(p) for p in got[1].passages] == [(0, 1, 5.0)]
    assert [tuple(p) for p in got[2].passages] == [(0, 1, 5.0), (20, 21, 5.0)]
    assert got[1].toxicity == got[2].toxicity


def test_toxicity_on_held_out_documents(spark):
    folder = os.environ["TEST_DATA_DIR"].rstrip("/") + "/sf0.1"
    scored = toxicity.scored_documents(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out").toPandas()
    toxic, other = scored[scored.toxic == 1], scored[scored.toxic == 0]
    assert toxic.predicted.mean() > 0.85 and other.predicted.mean() < 0.01


def test_toxicity_of_odd_texts(spark, texts, table):
    rows = toxicity.scored_documents(spark, table).collect()
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows)


def test_maximal_segments():
    rng = np.random.default_rng(0)
    for _ in range(200):
        s = rng.integers(-3, 4, rng.integers(0, 15)).astype(float)

        def split(lo, hi, s=s):  # the best segment, shortest first, then what lies left and right of it
            best = max(((s[i:j].sum(), i - j, -i, i, j) for i in range(lo, hi) for j in range(i + 1, hi + 1)), default=(0,))
            return [] if best[0] <= 0 else [*split(lo, best[3]), (best[3], best[4] - 1, best[0]), *split(best[4], hi)]

        got = toxicity.maximal_segments(s)
        assert sum(x[2] for x in got) == pytest.approx(sum(x[2] for x in split(0, len(s))))


def test_segments_of_many_toxic_words_take_linear_time():
    # Scores that fall from one short segment to the next: none can be joined, and each new one looks back.
    scores = np.tile([1.0, -1.5], 200_000)
    assert len(toxicity.maximal_segments(scores)) == 200_000
    assert toxicity.maximal_segments(np.tile([1.0, -0.5], 200_000)) == [(0, 399_998, 100_000.5)]


def test_words_are_cut_alike_in_learning_and_scoring(spark):
    texts = ["नमस्ते दुनिया", "é éa x_1-2", "çok güzel ١٢٣ 語"]
    rows = spark.createDataFrame([(1, t) for t in texts], "toxic int, text string")
    learned = {r.word for r in toxicity._document_words(rows).collect()}
    assert learned == {w for t in texts for w in toxicity.WORD.findall(t.lower())}
