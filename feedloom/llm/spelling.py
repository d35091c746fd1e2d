"""Spelling variants: rare words that are one letter away from a much more common one.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. Near words are found by rare pairs of letters. A word's rarest pairs
are its prefix, and two of them that share no letter are its pivots. A change
that leaves one pivot whole lies on one side of it, and the other side is the
same in both words. So is one half of the side with the change. One word's
pivots are therefore looked up among the other's prefix, together with all
that must be equal, and only words that agree in it are compared letter by
letter. The word whose prefix ends with the rarer pair is the one to look up:
what is left of its pivots is then in the other's prefix.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.near_duplicates import store

#: Runs of the letters of ASCII and Latin-1.
WORD = re.compile("[A-Za-zÀ-ÿ]+")
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
#: Pairs of letters in a prefix. Among three pairs of a word, two share no letter.
PREFIX = 3
#: How much more often the common form must occur.
COMMONER = 10
#: Different words that a task counts before it hands them on.
COUNTED = 200_000
_PRIME, _BASE = 2**61 - 1, 1_000_003
_KEYS = "key long, id long, traits long"


def lowered(text: str) -> str:
    """The text with A to Z as a to z; other letters stay."""
    return text.encode().translate(_LOWER).decode()


def word_counts(docs: DataFrame, text: str = "text", shortest: int = 7, fewest: int = 2) -> DataFrame:
    """Words of ``shortest`` letters or more with their number of occurrences ``n``, from ``fewest`` on; A to Z count as a to z."""

    def counted(counts: Counter) -> pa.RecordBatch:
        long = {w: n for w, n in counts.items() if len(w) >= shortest}
        return pa.RecordBatch.from_pydict({"word": pa.array(long.keys(), pa.string()), "n": pa.array(long.values(), pa.int64())})

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for b in batches:
            for t in b[0]:
                counts.update(WORD.findall(lowered(t.as_py() or "")))
                if len(counts) >= COUNTED:
                    yield counted(counts)
                    counts.clear()
        yield counted(counts)

    rows = docs.select(F.col(text).cast("string")).mapInArrow(work, "word string, n long")
    return rows.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= fewest)


def letter_pairs(word: str) -> list[str]:
    return [word[i : i + 2] for i in range(len(word) - 1)]


def prefix_and_pivots(pairs: list[int]) -> tuple[list[int], list[int]]:
    """Places of the rarest pairs of a word, given as ranks from the rarest on, and of its two pivots.

    A pair that stands at several places is in the prefix with all of them. The
    pivots are the two pairs without a common letter whose ranks have the
    smallest sum: going from left to right, each place is joined with the best
    one that ended before it.
    """
    last = sorted(pairs)[PREFIX - 1]
    prefix = [i for i, p in enumerate(pairs) if p <= last]
    best: tuple[int, list[int]] | None = None
    ended, waiting = None, 0  # the rarest pair that ends before the current one
    for i in prefix:
        while prefix[waiting] + 2 <= i:
            if ended is None or pairs[prefix[waiting]] < pairs[ended]:
                ended = prefix[waiting]
            waiting += 1
        if ended is not None and (best is None or pairs[ended] + pairs[i] < best[0]):
            best = pairs[ended] + pairs[i], [ended, i]
    return prefix, best[1]


class Parts:
    """Numbers that stand for parts of a word; equal parts have equal numbers."""

    _powers = [1]

    def __init__(self, word: str):
        self._sums = [0]
        for c in word:
            self._sums.append((self._sums[-1] * _BASE + ord(c)) % _PRIME)
        while len(self._powers) <= len(word):
            self._powers.append(self._powers[-1] * _BASE % _PRIME)

    def __call__(self, first: int, last: int) -> int:
        return (self._sums[last] - self._sums[first] * self._powers[last - first]) % _PRIME


def _key(parts: Parts, kind: int, at: int, length: int, one: tuple[int, int], two: tuple[int, int]) -> int:
    return (parts(*one) * 31 + parts(*two) * 1009 + ((length << 24) + (at << 2) + kind) * 1_000_000_007) % _PRIME


def prefix_keys(parts: Parts, length: int, prefix: list[int]) -> Iterator[int]:
    """What a near word may have in common with this one, for each pair of its prefix and each place of the change."""
    for i in prefix:
        middle = i + 2 + (length - i - 2) // 2  # the change lies behind the pair
        yield _key(parts, 0, i, length, (0, i + 2), (i + 2, middle))
        yield _key(parts, 1, i, length, (0, i + 2), (middle, length))
        middle = i // 2  # the change lies before the pair
        yield _key(parts, 2, i, length, (0, middle), (i, length))
        yield _key(parts, 3, i, length, (middle, i), (i, length))


def pivot_keys(parts: Parts, length: int, pivots: list[int]) -> Iterator[int]:
    """The keys under which near words of this one are found, whether they are shorter, as long or longer."""
    first, second = pivots
    for other in (length - 1, length, length + 1):
        # A change behind the first pivot.
        half = (other - first - 2) // 2
        rest = other - first - 2 - half
        yield _key(parts, 0, first, other, (0, first + 2), (first + 2, first + 2 + half))
        if rest <= length - first - 2:
            yield _key(parts, 1, first, other, (0, first + 2), (length - rest, length))
        # Any other change lies before the second pivot.
        at = second + other - length
        half = at // 2
        yield _key(parts, 2, at, other, (0, half), (second, length))
        if at - half <= second:
            yield _key(parts, 3, at, other, (second - at + half, second), (second, length))


def _keys(ranks: dict[str, int], look_up: bool):
    """The keys of each word, with its id and traits: the last rank of its prefix, and which letters it has."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            keys, ids, traits = [], [], []
            for word, i in zip(b["word"].to_pylist(), b["id"].to_pylist(), strict=True):
                pairs = [ranks[p] for p in letter_pairs(word)]
                prefix, pivots = prefix_and_pivots(pairs)
                parts = Parts(word)
                new = list(pivot_keys(parts, len(word), pivots) if look_up else prefix_keys(parts, len(word), prefix))
                letters = 0
                for c in set(word):
                    letters |= 1 << ord(c) % 32
                keys += new
                ids += [i] * len(new)
                traits += [max(pairs[p] for p in prefix) << 32 | letters] * len(new)
            yield pa.RecordBatch.from_pydict({"key": pa.array(keys, pa.int64()), "id": pa.array(ids, pa.int64()), "traits": pa.array(traits, pa.int64())})

    return work


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of different words that one change turns into each other, in both directions: word, other, other_n.

    ``words`` holds each word once, with five letters or more, its ``n`` and an
    ``id``. Letters are those of ``WORD`` without A to Z, so there are a few
    thousand different pairs of letters, whatever the number of words.
    """
    pairs = F.expr("transform(sequence(1, length(word) - 1), i -> substring(word, i, 2))")
    counted = words.select(F.explode(pairs).alias("pair")).groupBy("pair").count().orderBy("count", "pair").collect()
    ranks = {r["pair"]: i for i, r in enumerate(counted)}
    indexed = words.mapInArrow(_keys(ranks, look_up=False), _KEYS).withColumnsRenamed({"id": "other_id", "traits": "other_traits"})
    met = words.mapInArrow(_keys(ranks, look_up=True), _KEYS).join(indexed, "key")
    # One change adds one letter and takes one away at most.
    likely = met.where("id <> other_id AND traits >> 32 <= other_traits >> 32 AND bit_count((traits ^ other_traits) & 4294967295) <= 2")
    pairs = likely.select(F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b")).distinct()
    for side in ("a", "b"):
        pairs = pairs.join(words.select(F.col("id").alias(side), F.col("word").alias(f"{side}_word"), F.col("n").alias(f"{side}_n")), side)
    near = pairs.where("levenshtein(a_word, b_word, 1) = 1")
    both = F.array(*(F.struct(F.col(f"{x}_word").alias("word"), F.col(f"{y}_word").alias("other"), F.col(f"{y}_n").alias("other_n")) for x, y in ("ab", "ba")))
    return near.select(F.inline(both))


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from word to word to the last one: word, root.

    Each round doubles the steps taken. Every step leads to a word that occurs
    several times as often, so a chain has few steps.
    """
    links = store(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        following = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = store(links.join(following, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        if links.where("moved").isEmpty():
            return links.drop("moved")
        links = links.drop("moved")


def spelling_variants(docs: DataFrame, text: str = "text", commoner: int = COMMONER) -> DataFrame:
    """The words of all texts, each with the common form that it may be a variant of.

    Returns word; form, the near word that occurs most often (of equals the
    first in code-point order), if it occurs ``commoner`` times as often or
    more, else null; root, where following the forms ends; n, occurrences;
    n_near, the number of near words; form_n, occurrences of the form. Words
    have seven letters and two occurrences at least. Null and empty texts have
    no words, other columns are ignored, and an empty table gives no rows.
    """
    words = store(word_counts(docs, text).withColumn("id", F.monotonically_increasing_id()), "words")
    best = F.min(F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("form"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    is_form = -F.col("best.n") >= commoner * F.col("n")
    found = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(is_form, F.col("best.form")).alias("form"), F.when(is_form, -F.col("best.n")).alias("form_n")
    )
    found = store(found, "variants")
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
