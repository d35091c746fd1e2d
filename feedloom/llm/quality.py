"""Quality rules: fixed limits on text statistics, and an isolation forest over the rest.

Every document gets the same statistics. Two rules reject outright. For the
others an isolation forest learns what good documents look like: trees of
random splits, in which odd rows are alone after few splits. A short mean path
means an odd document. The limit between odd and usual is set on labelled rows.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from feedloom.llm.held import free_held
from feedloom.session import read_table, scratch_dir

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"
_SYMBOL_TABLE = {ord(c): None for c in SYMBOLS}
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Text statistics the forest looks at, all as shares, so that long and short documents compare.
FEATURES = ("symbols", "dup_lines", "repeated", "capitals", "marks")
#: Oddness is counted in so many steps when a limit is set.
STEPS = 2**14


def split_words(text: str) -> list[str]:
    """Words: runs of anything but space and the ASCII control characters that count as white space."""
    # str.split() also cuts at other white space, so it serves only texts that have none.
    return text.split() if text.isascii() and not _ODD_CONTROLS.search(text) else WORDS.findall(text)


_ODD_CONTROLS = re.compile(r"[\x1c-\x1f]")


def repeated_words(words: list[str]) -> int:
    """Words that lie in a window of three words which stands twice or more in the text."""
    if len(words) < 4:
        return 0
    number: dict[str, int] = {}
    w = np.fromiter((number.setdefault(x, len(number)) for x in words), dtype="i8", count=len(words))
    n = len(number)
    if n < 2**21:
        _, first, times = np.unique((w[:-2] * n + w[1:-1]) * n + w[2:], return_inverse=True, return_counts=True)
    else:
        _, first, times = np.unique(np.stack([w[:-2], w[1:-1], w[2:]], axis=1), axis=0, return_inverse=True, return_counts=True)
    again = times[first.ravel()] > 1
    inside = np.zeros(len(words), dtype=bool)
    for k in range(3):
        inside[k : len(words) - 2 + k] |= again
    return int(inside.sum())


def text_statistics(text: str | None) -> tuple[tuple[int, ...], tuple[float, ...]]:
    """COUNTS and FEATURES of one whole text; all 0 for a null or empty one."""
    text = text or ""
    words = split_words(text)
    n, chars = len(words), sum(map(len, words))
    symbols = len(text) - len(text.translate(_SYMBOL_TABLE))
    lines = [x for x in text.split("\n") if x and (not x.isspace() or WORDS.search(x))]
    dup, repeated = len(lines) - len(set(lines)), repeated_words(words)
    letters = max(1, sum(map(text.count, "aeioué")) + sum(map(text.count, "AEIOUÉ")))
    features = (
        symbols / max(1, n),
        dup / max(1, len(lines)),
        repeated / max(1, n),
        sum(map(text.count, "AEIOUÉ")) / letters,
        sum(map(text.count, "!?;:")) / max(1, n),
    )
    return (n, chars, symbols, dup, repeated), features


@dataclass
class IsolationForest:
    """Trees of random splits as arrays: node i of a tree has the children 2i + 1 and 2i + 2.

    The splits are drawn first, then the rows in each leaf are counted, wherever
    they are. Paths are those of trees that hold ``2**depth`` rows, in the
    proportions of all rows counted.
    """

    split_on: np.ndarray
    split_at: np.ndarray
    depth: int
    path: np.ndarray | None = None
    path_without: np.ndarray | None = None
    usual: float = 1.0
    good: int = 0

    @classmethod
    def drawn(cls, low: np.ndarray, high: np.ndarray, trees: int = 100, depth: int = 8, seed: int = 0) -> IsolationForest:
        """Split the space between ``low`` and ``high``, also where no row lies: there, paths end at once."""
        rng, on, at = np.random.default_rng(seed), [], []
        low, high = (np.broadcast_to(x, (trees, 1, len(x))) for x in (low, high))
        for _ in range(depth):
            f = np.argmax(rng.random(low.shape) * (high > low), axis=2)
            lowest, highest = (np.take_along_axis(x, f[..., None], 2)[..., 0] for x in (low, high))
            on.append(f)
            at.append(rng.uniform(lowest, highest))
            split = np.arange(low.shape[2]) == f[..., None]
            cut = at[-1][..., None]
            low = np.stack([low, np.where(split, cut, low)], axis=2).reshape(trees, -1, low.shape[2])
            high = np.stack([np.where(split, cut, high), high], axis=2).reshape(low.shape)
        return cls(np.concatenate(on, axis=1), np.concatenate(at, axis=1), depth)

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row in each tree."""
        tree, row = np.arange(len(self.split_on))[:, None], np.arange(len(rows))
        node = np.zeros((len(tree), len(rows)), dtype="i8")
        for _ in range(self.depth):
            node = 2 * node + 1 + (rows[row, self.split_on[tree, node]] >= self.split_at[tree, node])
        return node - (2**self.depth - 1)

    def filled(self, counts: np.ndarray) -> IsolationForest:
        """The forest with the paths that follow from the rows in each leaf of each tree."""
        n = int(counts[0].sum())
        return replace(self, path=self._paths(counts, n, 0), path_without=self._paths(counts, n, 1), usual=float(mean_path(min(2**self.depth, n))), good=n)

    def _paths(self, counts: np.ndarray, n: int, less: int) -> np.ndarray:
        """Mean path to each leaf, with ``less`` rows fewer on the way there."""
        path, held = np.full(counts.shape, np.nan), min(2**self.depth, n - less) / max(1, n - less)
        for level in range(self.depth + 1):
            below = 2 ** (self.depth - level)
            rows = np.maximum(counts.reshape(len(counts), -1, below).sum(axis=2) - less, 0) * held
            ended = np.where((rows < 2) | (level == self.depth), level + mean_path(rows), np.nan)
            path = np.where(np.isnan(path), np.repeat(ended, below, axis=1), path)
        return path

    def oddness(self, rows: np.ndarray, counted: bool = False) -> np.ndarray:
        """Between 0 and 1; rows that are alone after few splits come close to 1. Rows ``counted`` in the trees don't count for themselves."""
        path = self.path_without if counted else self.path
        return 2.0 ** (-path[np.arange(len(path))[:, None], self.leaves(rows)].mean(axis=0) / max(self.usual, 1e-9))


def mean_path(rows: np.ndarray | float) -> np.ndarray:
    """Mean path of a failed search in a random tree over so many rows; also between whole numbers."""
    n = np.maximum(rows, 1.0)
    harmonic = np.log(n - 0.5) + np.euler_gamma + 1 / (24 * (n - 0.5) ** 2)
    return np.where(n > 1, np.maximum(2 * harmonic - 2 * (n - 1) / n, 0), 0.0)


def oddness_limit(good: np.ndarray, bad: np.ndarray, lost: float = 0.002) -> float:
    """The limit that rejects most bad rows while no more than the share ``lost`` of good ones goes.

    ``good`` and ``bad`` count the rows in each of the equal steps of oddness.
    Without bad rows there is nothing to set it by, and nothing is rejected.
    """
    if not bad.sum() or not good.sum():
        return 1.0
    steps = np.flatnonzero(good + bad)
    good_gone, bad_gone = (1 - np.cumsum(x)[steps] / x.sum() for x in (good, bad))
    allowed = good_gone <= lost
    best = np.flatnonzero(allowed & (bad_gone == bad_gone[allowed].max()))[-1]
    following = steps[best + 1] if best + 1 < len(steps) else steps[best] + 1
    return float((steps[best] + 1 + following) / 2 / len(good))  # the middle of the gap between kept and rejected rows


Model = tuple[IsolationForest, float]


def labelled_statistics(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """FEATURES of each labelled document with words, and whether it is good and short.

    Statistics are taken before the join, so that it moves a few numbers per document and no texts.
    """
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("__quality"))
    measured = with_statistics(docs.select("doc_id", "text"), features=True, keep_text=False).where("n_words > 0")
    rows = measured.select("doc_id", (F.col("n_words") < 50).alias("short"), *FEATURES).join(known, "doc_id")
    return rows.select((F.col("__quality") == 1).alias("good"), "short", *FEATURES)


def fit_quality(docs: DataFrame, labels: DataFrame) -> tuple[Model | None, Model | None]:
    """Grow forests from all documents labelled good and set their limits by all labels.

    The first model is for documents of 50 words or more and learns from these
    alone. The second is for shorter ones: its forest grows from all lengths, as
    short documents are few, and its limit is set on short ones. Documents are
    counted where they are; only counts by leaf and by step of oddness are
    collected. None instead of a model without labels of good documents.
    """
    stored = scratch_dir(docs.sparkSession, "quality")
    labelled_statistics(docs, labels).write.parquet(stored)
    rows = docs.sparkSession.read.schema(f"good boolean, short boolean, {', '.join(f'{f} double' for f in FEATURES)}").parquet(stored)

    forests: list[IsolationForest | None] = []
    for grown in (rows.where("not short"), rows):
        edges = grown.agg(F.count_if("good"), *(edge(f) for edge in (F.min, F.max) for f in FEATURES)).first()
        forests.append(IsolationForest.drawn(*np.array(edges[1:], dtype=float).reshape(2, -1)) if edges[0] else None)

    def in_leaves(model: int, good: np.ndarray, short: np.ndarray, shares: np.ndarray) -> np.ndarray:
        forest = forests[model]
        leaves = forest.leaves(shares[good & ~short if model == 0 else good])
        return (leaves + 2**forest.depth * np.arange(len(leaves))[:, None]).ravel()

    def in_steps(model: int, good: np.ndarray, short: np.ndarray, shares: np.ndarray) -> np.ndarray:
        judged = short == (model == 1)
        forest, good, shares = forests[model], good[judged], shares[judged]
        odd = np.where(good, forest.oddness(shares, counted=True), forest.oddness(shares))
        return np.minimum(odd * STEPS, STEPS - 1).astype("i8") + STEPS * good

    leaves = _counted(rows, in_leaves, [f and f.split_on.shape[0] * 2**f.depth for f in forests])
    forests = [f and f.filled(n.reshape(len(f.split_on), -1)) for f, n in zip(forests, leaves, strict=True)]
    steps = _counted(rows, in_steps, [f and 2 * STEPS for f in forests])
    first, second = (f and (f, oddness_limit(n[STEPS:], n[:STEPS])) for f, n in zip(forests, steps, strict=True))
    return first, second


def _counted(rows: DataFrame, places: Callable[..., np.ndarray], sizes: list[int | None]) -> list[np.ndarray | None]:
    """How often ``places`` gives each place below its size, for each model that has one, over all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [np.zeros(size or 0, dtype="i8") for size in sizes]
        for b in batches:
            good, short, *shares = (b[name].to_numpy(zero_copy_only=False) for name in ("good", "short", *FEATURES))
            for model, size in enumerate(sizes):
                if size:
                    found[model] += np.bincount(places(model, good, short, np.stack(shares, axis=1)), minlength=size)
        for model, n in enumerate(found):
            place = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(place), model)), pa.array(place), pa.array(n[place])], names=["model", "place", "n"])

    sums = rows.mapInArrow(count, "model long, place long, n long").groupBy("model", "place").agg(F.sum("n").alias("n")).toPandas()
    out: list[np.ndarray | None] = []
    for model, size in enumerate(sizes):
        own = sums[sums.model == model]
        out.append(np.bincount(own.place, own.n, minlength=size).astype("i8") if size else None)
    return out


def with_statistics(
    docs: DataFrame,
    model: Model | None = None,
    features: bool = False,
    text: str = "text",
    keep_short: bool = False,
    short_model: Model | None = None,
    keep_text: bool = True,
) -> DataFrame:
    """Add COUNTS, base_failed and kept to each document, and FEATURES on demand; columns of these names are replaced.

    ``base_failed``: fewer than 50 words, or more than half of the words in
    repeated windows. ``kept`` is false for these and for documents that are
    odder than the model's limit. Null and empty texts have no words and fail.
    With ``keep_short``, documents under 50 words are kept unless they have no
    words or are odder than the limit of ``short_model``. Without ``keep_text``,
    the text itself is left out.
    """
    names = [*COUNTS, "base_failed", "kept", *(FEATURES if features else ())]
    read = [f for f in docs.schema.fields if f.name not in names]
    old = [f for f in read if keep_text or f.name != text]
    kinds = [LongType()] * len(COUNTS) + [BooleanType()] * 2 + [DoubleType()] * (len(FEATURES) if features else 0)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_held()
        for b in batches:
            found = [text_statistics(t.as_py()) for t in b[text]]
            counts = np.array([x[0] for x in found], dtype="i8").reshape(-1, len(COUNTS))
            shares = np.array([x[1] for x in found], dtype=float).reshape(-1, len(FEATURES))
            failed = (counts[:, 0] < 50) | (100 * counts[:, 4] > 50 * counts[:, 0])
            kept = ~failed if model is None else ~failed & (model[0].oddness(shares) <= model[1])
            if keep_short:
                usual = True if short_model is None else short_model[0].oddness(shares) <= short_model[1]
                kept = kept | ((counts[:, 0] > 0) & (counts[:, 0] < 50) & usual)
            new = [*counts.T, failed, kept, *(shares.T if features else ())]
            yield pa.RecordBatch.from_arrays([*(b[f.name] for f in old), *(pa.array(x) for x in new)], names=[f.name for f in old] + names)

    schema = StructType([*old, *(StructField(n, k) for n, k in zip(names, kinds, strict=True))])
    return docs.select(*(f"`{f.name}`" for f in read)).mapInArrow(judge, schema)


def judge_quality(docs: DataFrame, labels: DataFrame, keep_short: bool = False) -> DataFrame:
    """``docs`` with their statistics and verdict, by models fitted on ``labels`` (doc_id, quality)."""
    model, short_model = fit_quality(docs, labels)
    return with_statistics(docs, model, keep_short=keep_short, short_model=short_model)


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict of each of the ``documents``."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    judged = judge_quality(docs, read_table(spark, tables_dir, "labels"))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept")
