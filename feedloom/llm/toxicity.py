"""Toxic passages: maximum-scoring segments of word log-odds, judged by extreme-value statistics.

Each word has a score: the log of how much likelier it is in toxic documents
than in others. Counts are smoothed with Dirichlet priors in two steps, from
the whole corpus to word beginnings and from these to words, so that rare and
unseen forms lean on their beginning. Most words count slightly against
toxicity, so a run of toxic words stands out as a segment whose sum cannot be
raised by making it longer or shorter. One pass over the text finds all of
them. A word that comes again belongs to its passage, but is no further evidence
against the document. How high the best segments of harmless texts reach by chance grows with
the logarithm of the text's length; that law turns a document's segments into
a chance, and labelled documents turn the chance into the final score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.session import read_table

#: Letters with their combining marks, digits and underscores, as Java's Unicode-aware \\w takes them.
WORD = regex.compile(r"\w+")
#: Letters of a word's beginning.
STEM = 4
#: Labelled documents that the scores are learned from, at most.
LEARNED_FROM = 50_000
#: Pseudo-counts of the priors: of the corpus for a beginning, of the beginning for a word.
PRIOR_STEM, PRIOR_WORD = 2.0, 2.0
#: What a word without evidence adds to a segment; it keeps segments short.
DRIFT = -0.5
#: Words need at least this log-odds to start or extend a segment.
LEAST = 1.0
#: Toxic examples that a word or beginning must occur in.
SEEN = 5
SEGMENTS = "array<struct<first:int,last:int,score:double>>"


@dataclass
class ToxicityModel:
    """Word and beginning scores above ``LEAST``, and the two curves that turn segments into a score."""

    words: dict[str, float]
    stems: dict[str, float]
    rate: float
    location: float
    slope: float
    offset: float

    def word_scores(self, words: list[str]) -> np.ndarray:
        """The score of each word, at every place where it stands."""
        known, stems = self.words, self.stems
        return np.array([known.get(w) or stems.get(w[:STEM], DRIFT) for w in words])

    def evidence(self, words: list[str], scores: np.ndarray, passages: list[tuple[int, int, float]]) -> list[tuple[int, int, float]]:
        """What the passages say about the document: their segments when a word counts only where it stands first."""
        first, seen = scores.copy(), set()
        for i in np.flatnonzero(scores > 0).tolist():
            if words[i] in seen:
                first[i] = DRIFT
            seen.add(words[i])
        # Lower scores make no segment outside the passages.
        return passages if len(seen) == (scores > 0).sum() else maximal_segments(first)

    def surprise(self, segments: list[tuple[int, int, float]], length: int) -> float:
        """How unlikely it is that a harmless text of this length has such segments, on a scale from 0.

        The number of chance segments above a score is Poisson with a mean that
        falls exponentially, so the surprises of separate segments add up.
        """
        base = self.location + np.log(max(length, 1))
        return float(np.log1p(sum(max(0.0, self.rate * s - base) for _, _, s in segments)))

    def score(self, segments: list[tuple[int, int, float]], length: int) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.surprise(segments, length) + self.offset, -30, 30))))


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first, last, sum), from left to right, in linear time.

    Each segment is the best that can be made of its own stretch of the text,
    and none of them can be joined with a neighbour to gain. Only words with a
    positive score can begin one, so the pass visits those.
    """
    total = np.concatenate([[0.0], np.cumsum(scores)])
    # First, last, sum before, sum after, and the last segment in front that begins with a lower sum: the search jumps along these.
    found: list[tuple[int, int, float, float, int]] = []
    for i in np.flatnonzero(scores > 0).tolist():
        first, last, before, after = i, i, total[i], total[i + 1]
        k = len(found) - 1
        while True:
            while k >= 0 and found[k][2] >= before:
                k = found[k][4]
            if k < 0 or found[k][3] >= after:
                break
            first, before, lower = found[k][0], found[k][2], found[k][4]
            del found[k:]
            k = lower
        found.append((first, last, before, after, k))
    return [(a, b, float(y - x)) for a, b, x, y, _ in found]


def _odds(p, share: float):
    """Log-odds of a share of toxic documents against that of all documents."""
    return F.log(p / (1 - p)) - float(np.log(share / (1 - share)))


def _document_words(rows: DataFrame) -> DataFrame:
    """The distinct lower-case words of each labelled document."""
    words = F.array_distinct(F.expr(r"regexp_extract_all(lower(text), '(?U)\\w+', 0)"))
    return rows.select("toxic", F.explode(words).alias("word"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, learned_from: int = LEARNED_FROM) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic), at most ``learned_from`` of them, chosen by a hash of the id.

    Without toxic examples every document gets the same low score.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(learned_from)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text is not null")
    sizes = {r["toxic"]: r["n"] for r in rows.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    n_toxic, n_other = sizes.get(1, 0), sizes.get(0, 0)
    model = ToxicityModel({}, {}, 1.0, 0.0, 1.0, -5.0)
    if not n_toxic or not n_other:
        return model

    stem = F.substring("word", 1, STEM)
    counts = [F.count_if(F.col("toxic") == 1).alias("t"), F.count_if(F.col("toxic") == 0).alias("o")]
    words = _document_words(rows).groupBy("word").agg(*counts)
    by_stem = words.groupBy(stem.alias("stem")).agg(F.sum("t").alias("st"), F.sum("o").alias("so"))
    share = n_toxic / (n_toxic + n_other)
    both = F.col("st") + F.col("so")
    stem_toxic = (F.col("st") + PRIOR_STEM * share) / (both + PRIOR_STEM)
    word_toxic = (F.col("t") + PRIOR_WORD * F.col("stem_toxic")) / (F.col("t") + F.col("o") + PRIOR_WORD)
    scored = by_stem.withColumn("stem_toxic", stem_toxic).withColumn("stem_score", _odds(F.col("stem_toxic"), share))
    stems = scored.where((F.col("stem_score") >= LEAST) & (F.col("st") >= SEEN)).select("stem", "stem_score")
    word_rows = words.where(F.col("t") >= SEEN).join(scored, stem == F.col("stem")).withColumn("score", _odds(word_toxic, share)).where(F.col("score") >= LEAST)
    # Both lists hold forms seen in several toxic examples, so the number of examples bounds them.
    model.stems = {r[0]: r[1] for r in stems.collect()}
    model.words = {r[0]: r[1] for r in word_rows.select("word", "score").collect()}
    return _calibrate(model, rows)


def _calibrate(model: ToxicityModel, rows: DataFrame) -> ToxicityModel:
    """Fit the extreme-value law on harmless examples and the final curve on all."""
    found = find_passages(rows.select("toxic", "text"), model, repeats=False).select("toxic", "n_words", "passages.score").collect()
    # Harmless texts show how many segments chance makes per word, and how fast they thin out with their sum.
    chance = [s for r in found if r["toxic"] == 0 for s in r["score"]]
    words = sum(r["n_words"] for r in found if r["toxic"] == 0)
    model.rate = float(np.clip((len(chance) + 1) / (sum(chance) - LEAST * len(chance) + 1), 0.2, 3.0))
    model.location = float(np.log((len(chance) + 0.5) / max(1, words)) + model.rate * LEAST)
    x = np.array([model.surprise([(0, 0, s) for s in r["score"]], r["n_words"]) for r in found])
    y = np.array([r["toxic"] for r in found], dtype=float)
    slope, offset, scale = 1.0, 0.0, max(x.std(), 1e-6)
    for _ in range(50):  # logistic regression by Newton's steps, with a slight pull to flat curves
        p = 1 / (1 + np.exp(-np.clip(slope * x / scale + offset, -30, 30)))
        w, g = p * (1 - p) + 1e-9, y - p
        h = np.array([[(w * (x / scale) ** 2).sum() + 1, (w * x / scale).sum()], [(w * x / scale).sum(), w.sum() + 1e-6]])
        step = np.linalg.solve(h, [(g * x / scale).sum() - slope, g.sum()])
        slope, offset = slope + float(np.clip(step[0], -5, 5)), offset + float(np.clip(step[1], -5, 5))
    model.slope, model.offset = slope / scale, offset
    return model


def find_passages(docs: DataFrame, model: ToxicityModel, text: str = "text", repeats: bool = True) -> DataFrame:
    """Replace ``text`` by n_words, toxicity (0 to 1) and passages: the segments by first and last word, with their sums.

    Null and empty texts have no words, no passages and the lowest score. Without
    ``repeats``, passages are the segments that the document's score is made of.
    """
    names = ("n_words", "toxicity", "passages")
    old = [f for f in docs.schema.fields if f.name != text and f.name not in names]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("score", pa.float64())]))
        for b in batches:
            sizes, scores, passages = [], [], []
            for t in b[text]:
                words = WORD.findall((t.as_py() or "").lower())
                by_word = model.word_scores(words)
                found = maximal_segments(by_word)
                evidence = model.evidence(words, by_word, found)
                sizes.append(len(words))
                scores.append(model.score(evidence, len(words)))
                found = found if repeats else evidence
                passages.append([{"first": i, "last": j, "score": s} for i, j, s in found])
            new = [pa.array(sizes, pa.int64()), pa.array(scores, pa.float64()), pa.array(passages, kind)]
            yield pa.RecordBatch.from_arrays([*(b[f.name] for f in old), *new], names=[*(f.name for f in old), *names])

    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in old)
    columns = [F.col(f"`{f.name}`") for f in old] + [F.col(text)]
    return docs.select(*columns).mapInArrow(work, f"{kept}n_words long, toxicity double, passages {SEGMENTS}")


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from learning: a fifth of all, by the checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each of the ``documents``, learned from labelled documents outside the held-out fifth."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels").where(~held_out()))
    scored = find_passages(docs, model)
    predicted = (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), predicted, "passages")
