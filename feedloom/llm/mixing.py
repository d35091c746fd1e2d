"""Mixing document sources to target weights with a hierarchical token budget.

Sources form a tree, such as domain, language, source. The budget goes down
the tree in proportion to the weights of siblings. A node that cannot use its
share gives the rest back to its siblings; only when all of them are used up
does it go to the level above. Each leaf then reads its documents in epochs:
whole passes first, then a prefix of one more pass in a seeded random order,
up to the leaf's budget.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.llm.tokens import REMEMBERED, encoder, vocabulary_path
from feedloom.session import read_table, scratch_dir

#: Documents of web crawls; every other source counts as curated.
CRAWL_SOURCES = ("src0",)
LEVELS = ("domain", "lang", "source")
#: Weights among siblings. A node that is not named here has weight 1.
WEIGHTS = {
    ("curated",): 3.0,
    ("crawl",): 1.0,
    ("curated", "en"): 4.0,
    ("crawl", "en"): 4.0,
}
#: The order of a pass is cut into so many ranges to find where a prefix ends.
RANGES = 4096


def split_budget(supply: Mapping[tuple, float], weights: Mapping[tuple, float], budget: float) -> dict[tuple, float]:
    """Budget of each leaf, from the most that each leaf can supply.

    ``supply`` has one path per leaf, all of one length. The leaves get
    ``budget`` together, or all they have where that is less. Leaves of weight
    0, or below a node of weight 0, get nothing and leave their part to others.
    """
    children, total = defaultdict(set), defaultdict(float)
    for path, amount in supply.items():
        if any(weights.get(path[:depth], 1.0) <= 0 for depth in range(1, len(path) + 1)):
            amount = 0.0
        for depth in range(len(path) + 1):
            total[path[:depth]] += amount
            if depth:
                children[path[: depth - 1]].add(path[:depth])
    out: dict[tuple, float] = {}

    def share(node: tuple, amount: float) -> None:
        if not children[node]:
            out[node] = amount
            return
        given, open_nodes = {}, sorted(children[node], key=str)
        while open_nodes:
            weight = {n: weights.get(n, 1.0) for n in open_nodes}
            all_weights = sum(weight.values())
            short = [n for n in open_nodes if all_weights <= 0 or total[n] <= amount * weight[n] / all_weights]
            if not short:
                given |= {n: amount * weight[n] / all_weights for n in open_nodes}
                break
            for n in short:  # it gives all it has; its siblings share what is left
                given[n] = min(total[n], amount) if all_weights > 0 else 0.0
            amount -= sum(given[n] for n in short)
            open_nodes = [n for n in open_nodes if n not in short]
        for n, a in given.items():
            share(n, a)

    if supply:
        share((), min(budget, total[()]))
    return out


def mix_sources(
    docs: DataFrame,
    lengths: DataFrame,
    weights: Mapping[tuple, float],
    budget_share: float = 1.0,
    max_epochs: int = 4,
    levels: Sequence[str] = LEVELS,
    seed: int = 0,
    doc_id: str = "doc_id",
) -> DataFrame:
    """Choose documents so that the token counts of the leaves follow ``weights``.

    ``lengths`` holds each document's id, the ``levels`` and ``n_tokens``; it
    is read several times, so pass a stored table. ``docs`` has the id and the
    levels, and any further columns. The budget is ``budget_share`` of all
    tokens. A document comes back once per epoch that takes it, with the new
    column ``mix_epoch`` (from 1). The last pass ends with the document that
    crosses the leaf's budget, which is taken if half of it fits, so a leaf
    misses its budget by half a document at most. Null levels form a leaf of their own, rows that repeat an id
    stand or fall together, and an empty table gives no rows. The leaves must
    fit on the driver: they are the nodes that people set weights for.
    """
    spark, keys = docs.sparkSession, list(levels)
    leaves = {tuple(r[k] for k in keys): r["n"] for r in lengths.groupBy(*keys).agg(F.sum("n_tokens").alias("n")).collect()}
    supply = {path: float(n * max_epochs) for path, n in leaves.items()}
    budgets = split_budget(supply, weights, budget_share * sum(leaves.values()))
    rows = []
    for i, (path, n) in enumerate(leaves.items()):
        passes = min(int((budgets[path] + 1e-6) // n), max_epochs) if n else 0
        rows.append((i, *path, passes, int(round(budgets[path] - passes * n))))
    kinds = ", ".join(f"`leaf_{k}` {lengths.schema[k].dataType.simpleString()}" for k in keys)
    plan = spark.createDataFrame(rows, f"leaf int, {kinds}, passes int, rest long")

    def with_leaf(df: DataFrame, table: DataFrame) -> DataFrame:
        same = reduce(lambda a, b: a & b, [df[k].eqNullSafe(table[f"leaf_{k}"]) for k in keys])
        return df.join(F.broadcast(table), same)  # one row per leaf

    def place(table: DataFrame):
        """Where a document comes in the pass after the whole ones."""
        return F.xxhash64(F.lit(seed), table["passes"] + 1, F.col(doc_id))

    # The prefix ends at one place of each leaf's order. Sums by range find the range, sums within it the place.
    dealt = with_leaf(lengths, plan).select(plan["leaf"], plan["rest"], lengths["n_tokens"], place(plan).alias("place"))
    dealt = dealt.withColumn("range", F.floor((F.col("place") / F.lit(2.0**64) + 0.5) * RANGES))
    upto = Window.partitionBy("leaf").orderBy("range")
    ranges = dealt.groupBy("leaf", "rest", "range").agg(F.sum("n_tokens").alias("n")).withColumn("upto", F.sum("n").over(upto))
    last = ranges.where("upto > rest").groupBy("leaf").agg(F.min_by(F.struct("range", (F.col("upto") - F.col("n")).alias("before")), "range").alias("r"))
    inside = dealt.join(F.broadcast(last), "leaf").where("range = r.range")
    by_place = inside.groupBy("leaf", "rest", "r.before", "place").agg(F.sum("n_tokens").alias("n"))
    reached = by_place.withColumn("upto", F.col("before") + F.sum("n").over(Window.partitionBy("leaf").orderBy("place")))
    beyond = F.min(F.when(F.col("upto") - F.col("n") / 2 > F.col("rest"), F.col("place")))
    ends = {r["leaf"]: r["end"] for r in reached.groupBy("leaf").agg(F.coalesce(beyond, F.max("place") + 1).alias("end")).collect()}

    # Without an end, the rest holds the whole pass.
    table = spark.createDataFrame([(*r, ends.get(r[0])) for r in rows], plan.schema.add("end", "long"))
    passes, rest, end = table["passes"], table["rest"], table["end"]  # the documents may have columns of these names
    taken = passes + ((passes < max_epochs) & (rest > 0) & (end.isNull() | (place(table) < end))).cast("int")
    chosen = with_leaf(docs, table).withColumn("mix_epoch", taken).where("mix_epoch > 0")
    epochs = F.explode(F.sequence(F.lit(1), F.col("mix_epoch")))
    return chosen.select(*[docs[c] for c in docs.columns if c != "mix_epoch"], epochs.alias("mix_epoch"))


def with_domain(docs: DataFrame) -> DataFrame:
    """Add the top level of the source tree."""
    crawl = F.coalesce(F.col("source").isin(*CRAWL_SOURCES), F.lit(False))
    return docs.withColumn("domain", F.when(crawl, "crawl").otherwise("curated"))


def token_lengths(docs: DataFrame, vocabulary: str, remember: int = REMEMBERED) -> DataFrame:
    """Store doc_id, lang, source and the number of tokens of each document's text (0 for null) and read them back.

    Workers remember up to ``remember`` words; fewer take less memory and more time.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count_text = encoder(vocabulary, "counts", remember).count_text
        for b in batches:
            sizes = pa.array([count_text(t.as_py()) for t in b["text"]], pa.int64())
            yield pa.RecordBatch.from_arrays([b["doc_id"], b["lang"], b["source"], sizes], names=["doc_id", "lang", "source", "n_tokens"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "lang", "source", "text")
    folder = scratch_dir(docs.sparkSession, "token-lengths")
    schema = "doc_id long, lang string, source string, n_tokens long"
    rows.mapInArrow(count, schema).write.parquet(folder)
    return docs.sparkSession.read.schema(schema).parquet(folder)


def mixed_documents(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """The ``documents`` chosen for a mix of as many tokens as there are, in at most four epochs.

    One row per document and epoch: doc_id, lang, source, n_tokens, domain, mix_epoch.
    """
    lengths = with_domain(token_lengths(read_table(spark, tables_dir, "documents"), vocabulary or vocabulary_path()))
    return mix_sources(lengths, lengths, WEIGHTS)
