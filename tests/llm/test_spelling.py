"""Spelling variants against all pairs of words."""

from __future__ import annotations

import collections
import itertools

import numpy as np

from feedloom.llm import spelling


def one_change(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(counts: dict[str, int]) -> set[tuple]:
    near = collections.defaultdict(list)
    for a, b in itertools.combinations(counts, 2):
        if one_change(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best and counts[best] >= 10 * n else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_variants_of_random_words(spark):
    # Made-up words of few letters, so that many are near each other and pairs of letters repeat within a word.
    rng = np.random.default_rng(5)
    words = {"".join(rng.choice(list("abé"), rng.integers(7, 10))) for _ in range(900)}
    counts = {w: int(10 ** rng.uniform(0.31, 3.2)) for w in sorted(words)}
    rows = [(f"{w} {w.replace('b', 'B')}-" * (n // 2) + w * (n % 2),) for w, n in counts.items()]
    got = spelling.spelling_variants(spark.createDataFrame(rows, "text string"))
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    found = list(map(tuple, got.collect()))
    assert len(found) == len(counts) and set(found) == plain_variants(counts)
    assert any(r[1] and r[1] != r[2] for r in found)


def test_odd_texts(spark):
    rows = [("x", None, 1), ("x", "", 2), ("x", "short words× only 123", 3), ("x", "ÀÉÎÕÜßÿ àéîõüßÿ ÀÉÎÕÜßÿ", 4), ("x", "a" * 50_000 + " " + "a" * 50_000, 5)]
    got = spelling.spelling_variants(spark.createDataFrame(rows, "word string, text string, n int")).collect()
    assert sorted((r.word[:7], r.n, r.n_near) for r in got) == [("a" * 7, 2, 0), ("ÀÉÎÕÜßÿ", 2, 0)]
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0


def test_pivots_share_no_letter():
    rng = np.random.default_rng(1)
    for _ in range(300):
        pairs = rng.integers(0, 9, rng.integers(3, 12)).tolist()
        prefix, pivots = spelling.prefix_and_pivots(pairs)
        assert set(pivots) <= set(prefix) and len(prefix) >= 3
        best = min(pairs[i] + pairs[j] for i, j in itertools.combinations(prefix, 2) if j - i >= 2)
        assert pivots[1] - pivots[0] >= 2 and sum(pairs[i] for i in pivots) == best
