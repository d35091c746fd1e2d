"""Personal data in texts: strict patterns, and boosted trees over looser candidates.

Strict patterns with checks (number ranges, digit counts, check digits) find
e-mail and IP addresses, card and phone numbers. Where numbers stand side by
side a strict match can take them for one and fail, so single cards, phones and
addresses are also sought at every place in such runs, under the same checks.
A looser generator proposes every run that looks like a number somebody wrote
down, overlapping the strict ones. Each candidate is described by its format and what stands around it.
Boosted trees learn from the candidates that the strict checks decide which
descriptions belong to personal data; a limit set for precision then selects
further spans. Descriptions are coarse, so all candidates of a corpus come
down to a small table of them, on which the trees are trained and applied.
Everything is built from DataFrame and SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.session import read_table, scratch_dir

#: A match begins where the last one ended or where a run of its first characters begins. That is where the plain
#: pattern's leftmost match begins too, but long runs are read once. Possessive repeats keep the stack flat.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Single numbers inside longer runs. The first group is the number; only one character is consumed, so matches may overlap.
SINGLES = [
    ("ip", r"(?<![0-9])(?=([0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9])))[0-9]"),
    ("card", r"(?<![0-9])(?=([0-9]{14,19}(?![0-9])))[0-9]"),
    ("card", r"(?<![0-9])(?=([0-9]{4}(?:[\x20-][0-9]{4}){3}(?![0-9])))[0-9]"),
    ("card", r"(?<![0-9])(?=([0-9]{4}(?:[\x20-][0-9]{4}){3}[\x20-][0-9]{3}(?![0-9])))[0-9]"),
    ("card", r"(?<![0-9])(?=([0-9]{4}[\x20-][0-9]{6}[\x20-][0-9]{4,5}(?![0-9])))[0-9]"),
    # The shortest row of whole digit groups with enough digits: what follows is another number.
    ("phone", r"(?=(\+[0-9](?:[\x20().-]{0,3}[0-9]){9,14}?(?![0-9])))\+"),
]
#: Anything that may be a written number: digits with usual separators, seven characters or more.
CANDIDATE = r"\+?[0-9][0-9\x20()./-]{5,}[0-9]"
KINDS = tuple(PATTERNS)
SPAN = "struct<start:int,end:int,kind:string>"
#: Share of a description's candidates that must be personal data by the trees' estimate.
PRECISION = 0.95


def matches(text: str, pattern: str) -> Column:
    return F.regexp_extract_all(F.col(text), F.lit(pattern), F.lit(0))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """What ``combine`` makes of all whole numbers before each one, from 0 on.

    Arrays are copied when they grow, so the values are taken in blocks of the
    square root of their number: first over the blocks, then within each.
    """

    def along(part: Column, first: Column) -> Column:
        start = F.struct(first.alias("at"), F.array().cast("array<int>").alias("out"))

        def add(state, value):
            return F.struct(combine(state["at"], value).alias("at"), F.concat(state["out"], F.array(state["at"])).alias("out"))

        return F.aggregate(part, start, add, lambda state: state["out"])

    width = F.ceil(F.sqrt(F.size(values))).cast("int")
    blocks = F.transform(F.sequence(F.lit(1), F.size(values), width), lambda i: F.slice(values, i, width))
    whole = bound(blocks, lambda b: F.flatten(F.zip_with(b, along(F.transform(b, lambda x: F.aggregate(x, F.lit(0), combine)), F.lit(0)), along)))
    return F.when(F.size(values) > 0, whole).otherwise(F.array().cast("array<int>"))


def spans(text: str, found: str | Column, pattern: str, kind: str, consumed: int | None = None) -> Column:
    """Places of the matches in ``found``, in code points, as (start, end, kind, value).

    ``consumed``: characters that each match takes up, where that is not its whole value.
    """
    # What lies between the matches gives their places. SQL strings take a backslash as an escape, so the pattern is a literal column.
    between = F.split(F.col(text), F.lit(pattern), F.lit(-1))
    kinds = "array<struct<start:int,end:int,kind:string,value:string>>"

    def place(values: Column) -> Column:
        steps = F.zip_with(values, F.slice(between, 1, F.size(values)), lambda m, gap: F.struct(F.length(gap).alias("gap"), m.alias("value")))
        return F.when(F.size(values) > 0, bound(steps, place_steps)).otherwise(F.array().cast(kinds))

    def place_steps(steps: Column) -> Column:
        moved = F.transform(steps, lambda s: s["gap"] + (F.length(s["value"]) if consumed is None else F.lit(consumed)))
        return F.zip_with(steps, bound(moved, lambda m: running(m, lambda x, y: x + y)), place_one)

    def place_one(step: Column, at: Column) -> Column:
        first = at + step["gap"]
        return F.struct(first.alias("start"), (first + F.length(step["value"])).alias("end"), F.lit(kind).alias("kind"), step["value"].alias("value"))

    return bound(F.col(found) if isinstance(found, str) else found, place)


def passing(kind: str, found: Column) -> Column:
    """The spans that pass the check of their kind."""
    return F.filter(found, lambda s: _passes(kind, s["value"]))


def _passes(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def strict_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``__base``, the spans of all strict patterns that pass their checks."""
    kept = docs.columns
    found = docs.select(*kept, *(matches(text, p).alias(f"__{k}") for k, p in PATTERNS.items()))
    placed = [passing(k, spans(text, f"__{k}", p, k)) for k, p in PATTERNS.items()]
    return found.select(*kept, F.concat(*placed).alias("__base"))


def single_spans(text: str, base: str) -> Column:
    """Single numbers that pass the check of their kind and that no span of ``base`` covers."""
    found = [passing(k, spans(text, F.regexp_extract_all(F.col(text), F.lit(p), F.lit(1)), p, k, consumed=1)) for k, p in SINGLES]
    return F.filter(F.concat(*found), lambda s: ~F.exists(base, lambda b: (b["start"] <= s["start"]) & (s["end"] <= b["end"])))


def candidates(text: str = "text") -> tuple[Column, Column]:
    """The loose matches, and for each its description: a short text of its format and its surroundings."""
    return matches(text, CANDIDATE), spans(text, "__loose", CANDIDATE, "number")


def description(text: str, span: Column) -> Column:
    """Format and context features of a candidate, joined by commas: each is a small whole number."""
    value = span["value"]
    before, after = F.substring(F.col(text), span["start"], F.lit(1)), F.substring(F.col(text), span["end"] + 1, F.lit(1))
    features = [
        F.least(F.length(F.regexp_replace(value, "[^0-9]", "")), F.lit(24)),
        F.least(F.size(F.split(value, "[^0-9]+")), F.lit(8)),
        value.startswith("+").cast("int"),
        F.contains(value, F.lit("(")).cast("int"),
        F.contains(value, F.lit(".")).cast("int"),
        F.contains(value, F.lit("-")).cast("int"),
        F.contains(value, F.lit("/")).cast("int"),
        F.when(span["start"] == 0, 0).when(before.rlike(r"\s"), 1).when(before.rlike("[A-Za-z0-9]"), 2).otherwise(3),
        F.when(after == "", 0).when(after.rlike(r"[\s.,;]"), 1).when(after.rlike("[A-Za-z0-9]"), 2).otherwise(3),
    ]
    return F.concat_ws(",", *features)


def accepted_descriptions(table: DataFrame) -> list[str]:
    """Descriptions that boosted trees take for personal data, from rows (description, good, n).

    The table has one row per description, which few small numbers make up, so
    it stays small for any corpus. Without both good and bad candidates there
    is nothing to learn, and none is accepted.
    """
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.functions import array_to_vector, vector_to_array

    sums = table.agg(F.sum("good"), F.sum(F.col("n") - F.col("good"))).first()
    if not sums[0] or not sums[1]:
        return []
    features = array_to_vector(F.split("description", ",").cast("array<double>")).alias("features")
    rows = table.select("description", features, F.col("good").cast("double").alias("good"), (F.col("n") - F.col("good")).cast("double").alias("bad"))
    examples = rows.select("features", F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("good").alias("weight")), F.struct(F.lit(0.0).alias("label"), F.col("bad").alias("weight")))).alias("e"))
    examples = examples.select("features", "e.label", "e.weight").where("weight > 0").coalesce(1).cache()
    model = GBTClassifier(weightCol="weight", maxIter=8, maxDepth=3, stepSize=0.3, seed=0).fit(examples)
    examples.unpersist()
    scored = model.transform(rows.coalesce(1)).withColumn("p", vector_to_array("probability")[1])
    ranked = scored.select("description", "p", "good", "bad").orderBy(F.desc("p"), "description").collect()
    # The lowest limit above which the share of good candidates stays high.
    best, good, bad = 2.0, 0.0, 0.0
    for i, r in enumerate(ranked):
        good, bad = good + r["good"], bad + r["bad"]
        if (i + 1 == len(ranked) or ranked[i + 1]["p"] < r["p"]) and good >= PRECISION * (good + bad):
            best = r["p"]
    return [r["description"] for r in ranked if r["p"] >= max(best, 0.5)]


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``base_spans`` and ``spans`` (start, end, kind), both sorted by start and kind.

    Places are code points, ends exclusive. ``base_spans`` are those of the
    strict patterns; ``spans`` adds single numbers from longer runs, which may
    overlap, and as kind "number" the candidates that the trees accept in the
    text between all of these. Null and empty texts have
    none. Columns of these names are replaced; an empty table gives no rows.
    """
    spark, kept = docs.sparkSession, [c for c in docs.columns if c not in ("base_spans", "spans")]
    loose, placed = candidates("__text")
    rows = docs.select(*kept, F.coalesce(F.col(text), F.lit("")).alias("__text"))

    def with_found(df: DataFrame) -> DataFrame:
        found = strict_spans(df, "__text").withColumn("__loose", loose)
        # A single number is part of a loose match, so other texts need no further search.
        singles = F.when(F.size("__loose") > 0, single_spans("__text", "__base")).otherwise(F.slice("__base", 1, 0))
        return found.withColumn("__found", F.concat("__base", singles))

    def described(c: Column) -> Column:
        overlaps = F.exists("__found", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"]))
        return F.struct(c["start"].alias("start"), c["end"].alias("end"), description("__text", c).alias("description"), overlaps.alias("good"))

    folder = scratch_dir(spark, "descriptions")
    each = with_found(rows.select("__text")).select(F.explode(F.transform(placed, described)).alias("c"))
    each.groupBy("c.description").agg(F.count_if("c.good").alias("good"), F.count("*").alias("n")).write.parquet(folder)
    accepted = accepted_descriptions(spark.read.schema("description string, good long, n long").parquet(folder))

    found = with_found(rows)
    more = F.array()
    if accepted:
        # What is found is blanked out, so that the rest of a run is judged by itself.
        blank = replaced("__text", F.array_sort("__found"), lambda at, s: F.repeat(F.lit("x"), s["end"] - F.greatest(s["start"], at)))
        found = found.withColumn("__rest", F.when((F.size("__loose") > 0) & (F.size("__found") > 0), blank).otherwise(F.col("__text")))
        loose, placed = candidates("__rest")
        found = found.withColumn("__loose", loose)
        chosen = F.filter(placed, lambda c: description("__text", c).isin(accepted))
        more = F.transform(chosen, lambda c: F.struct(c["start"], c["end"], F.lit("number").alias("kind")))
    base, known = (F.transform(c, lambda s: F.struct(s["start"], s["end"], s["kind"])) for c in ("__base", "__found"))
    order = [*KINDS, "number"]

    def in_order(column: Column) -> Column:
        ranks = F.array(*map(F.lit, order))
        keyed = F.transform(
            column, lambda s: F.struct(s["start"].alias("start"), F.array_position(ranks, s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))
        )
        return F.transform(F.array_sort(keyed), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))

    names = f"array<{SPAN}>"
    return found.select(*kept, in_order(base.cast(names)).alias("base_spans"), in_order(F.concat(known.cast(names), more.cast(names))).alias("spans"))


def replaced(text: str, found: Column, mark: Callable[[Column, Column], Column]) -> Column:
    """The text with ``mark(at, span)`` for each span, in order of their starts; ``at`` is where the spans before it end."""

    def piece(s: Column, at: Column) -> Column:
        return F.concat(F.substring(F.col(text), at + 1, F.greatest(s["start"] - at, F.lit(0))), mark(at, s))

    def whole(spans: Column) -> Column:
        ends = F.transform(spans, lambda s: s["end"])
        pieces = F.zip_with(spans, bound(ends, lambda e: running(e, lambda x, y: F.greatest(x, y))), piece)
        rest = F.substring(F.col(text), F.coalesce(F.array_max(ends), F.lit(0)) + 1, F.length(text))
        return F.concat(F.array_join(pieces, ""), rest)

    return bound(found, whole)


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace every span of personal data in ``text`` by its kind in brackets; the columns stay as they are."""
    # Under names of their own, columns that are called like the new ones survive.
    held = docs.select(*(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns)))
    source = f"c{docs.columns.index(text)}"
    found = find_personal_data(held, source)
    whole = replaced(source, F.col("spans"), lambda at, s: F.when(s["start"] >= at, F.concat(F.lit("["), s["kind"], F.lit("]"))).otherwise(""))
    clean = F.when(F.size("spans") > 0, whole).otherwise(F.col(source))
    return found.select(*((clean if c == text else F.col(f"c{i}")).alias(c) for i, c in enumerate(docs.columns)))


def found_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each of the ``documents``: counts by kind and the places."""
    found = find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    counts = [F.expr(f"CAST(size(filter(base_spans, s -> s.kind = '{k}')) AS BIGINT)").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed("base_spans"), 256).alias("base_sha256"), _listed("spans").alias("spans"))


def _listed(column: str) -> Column:
    return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
