"""Look after published feed deliveries: load them into a table, erase accounts, merge small files.

All jobs work on a published root as :func:`feedloom.sinks.delivery.deliver_feed_days`
leaves it: ``<root>/<feed>/`` holds numbered parts and one manifest per run.
They trust only files that a manifest names.

While files change, their manifests are called ``<name>.meta.erasing``, and the
manifest of merged files starts as ``<name>.meta.merged``. So no reader finds a
manifest that its data contradict, and a job that was stopped sees what it has
to finish.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.sinks import files as fsx
from feedloom.sinks.delivery import manifest_line, write_snappy_json

ERASING, MERGED = ".erasing", ".merged"
#: Compressed size of merged files, as a block of common file systems.
MERGED_BYTES = 128 * 2**20


class ManifestMismatch(RuntimeError):
    """A published file is missing, or records or bytes are not what the manifest says."""


@dataclass(frozen=True)
class Manifest:
    """One run's manifest: ``period`` is its batch day, or its month once merged."""

    feed: str
    period: str
    path: str
    files: tuple[str, ...]
    records: int
    bytes: int


def read_manifests(spark: SparkSession, root: str, feeds: Sequence[str] | None = None, changing: str | None = None) -> list[Manifest]:
    """The manifests below ``root``, one small row each, sorted by feed and period; also those with the ending ``changing``."""
    suffixes = (".meta", f".meta{changing}") if changing else (".meta",)
    paths = [e.path for entries in fsx.list_tree(root, "*.meta*").values() for e in entries if e.name.endswith(suffixes)]
    if feeds is not None:
        paths = [p for p in paths if p.rsplit("/", 2)[1] in feeds]
    if not paths:
        return []
    out = []
    rows = spark.read.option("wholetext", "true").text(paths).select(F.col("_metadata.file_path").alias("path"), "value").collect()
    by_name = {tuple(p.rsplit("/", 2)[1:]): p for p in paths}
    for r in rows:
        feed, name = r["path"].rsplit("/", 2)[1:]
        location, _, records, size = r["value"].split("\t")
        period = name.split(".meta")[0][len(feed) + 1 :]
        out.append(Manifest(feed, period, by_name[(feed, name)], tuple(location.split(", ")), int(records), int(size)))
    return sorted(out, key=lambda m: (m.feed, m.period))


def _own_files(root: str, manifest: Manifest) -> list[str]:
    """A manifest's files below ``root``; those of staged runs name the place they are published to."""
    return [fsx.join(fsx.join(root, manifest.feed), f.rsplit("/", 1)[-1]) for f in manifest.files]


def _sizes(root: str, manifests: Sequence[Manifest]) -> dict[str, int]:
    return {e.path: e.size for feed in {m.feed for m in manifests} for e in fsx.list_files(fsx.join(root, feed), "*.json.snappy")}


def _check_files(root: str, manifests: Sequence[Manifest]) -> None:
    sizes = _sizes(root, manifests)
    for m in manifests:
        if missing := [f for f in _own_files(root, m) if f not in sizes]:
            raise ManifestMismatch(f"{m.path} names {missing[0]}, which is missing")
        if (found := sum(sizes[f] for f in _own_files(root, m))) != m.bytes:
            raise ManifestMismatch(f"{m.path} states {m.bytes} bytes, its files have {found}")


# ---------------------------------------------------------------- a stored table


def load_delivered(
    spark: SparkSession, root: str, feed: str, columns: Mapping[str, str], table_path: str, days: Sequence[str] | None = None
) -> DataFrame:
    """Load a feed's delivered records into an ORC table with one partition per batch day, and return the table.

    ``columns`` maps the fields to load to their SQL types, which hold for all
    days, whatever types a day's own records had. Fields that a record or a day
    lacks are NULL; other fields are left out. ``days`` limits the load; each
    day loaded replaces its earlier rows, also when none are left. Nothing is
    loaded unless every manifest agrees with its files in bytes and records.
    Replaced files are moved to ``<table_path>_superseded/``.
    """
    manifests = [m for m in read_manifests(spark, root, [feed]) if days is None or m.period in days]
    if days is not None and (missing := sorted(set(days) - {m.period for m in manifests})):
        raise ManifestMismatch(f"no manifest for {feed} on {missing[0]}")
    _check_files(root, manifests)
    attempt = uuid.uuid4().hex[:12]
    if paths := [f for m in manifests for f in _own_files(root, m)]:
        ddl = ", ".join(f"`{name}` {kind}" for name, kind in columns.items())
        reader = spark.read.schema(ddl).option("columnNameOfCorruptRecord", "__unparsed_line")
        day = F.regexp_extract(F.col("_metadata.file_name"), r"_([0-9]{8})_[0-9]+\.json\.snappy$", 1)
        staging = fsx.join(table_path, f"_staging-{attempt}")
        reader.json(paths).select("*", day.alias("batch_day")).write.partitionBy("batch_day").orc(staging)
        staged = fsx.list_tree(staging, "part-*")
        counts = {}
        if staged:
            stored = spark.read.schema("batch_day string").orc(staging)
            counts = {r["batch_day"]: r["count"] for r in stored.groupBy("batch_day").count().collect()}
        try:
            for m in manifests:
                if counts.get(m.period, 0) != m.records:
                    raise ManifestMismatch(f"{m.path} states {m.records} records, its files have {counts.get(m.period, 0)}")
            old, new = [], []
            for m in manifests:
                folder = f"batch_day={m.period}"
                archive = f"{table_path.rstrip('/')}_superseded/{attempt}/{folder}"
                old += [("rename", e.path, fsx.join(archive, e.name), None) for e in fsx.list_files(fsx.join(table_path, folder), "part-*")]
                parts = staged.get(fsx.join(staging, folder), [])
                new += [("rename", e.path, f"{table_path.rstrip('/')}/{folder}/{e.name}", None) for e in parts]
            fsx.run_file_ops(spark, old)
            fsx.run_file_ops(spark, new)
        finally:
            fsx.remove_own_dir(staging)
    return read_delivered_table(spark, columns, table_path)


def read_delivered_table(spark: SparkSession, columns: Mapping[str, str], table_path: str) -> DataFrame:
    """The stored table: ``batch_day`` and the loaded columns."""
    ddl = ", ".join(f"`{name}` {kind}" for name, kind in columns.items())
    if not fsx.exists(table_path):
        return spark.createDataFrame([], f"batch_day string, {ddl}")
    return spark.read.schema(f"{ddl}, batch_day string").orc(table_path).select("batch_day", *(f"`{c}`" for c in columns))


# ---------------------------------------------------------------- erasing accounts


def _holds_account(row: Column, accounts: Sequence[str]) -> Column:
    """Whether a flattened record belongs to one of the accounts, or is a broken line that mentions one."""
    named = functools.reduce(lambda a, b: a | b, (F.contains(row, F.lit(a)) for a in accounts))
    broken = F.get_json_object(row, "$._corrupt_record")
    mentioned = functools.reduce(lambda a, b: a | b, (F.contains(broken, F.lit(a)) for a in accounts))
    return named & F.coalesce(F.get_json_object(row, "$.account").isin(*accounts) | mentioned, F.lit(False))


def _rows_left(spark: SparkSession, paths: Mapping[str, str], gone: Callable[[Column], Column]) -> DataFrame:
    """The rows of the files that stay, brought together by ``__file``, the place of their file in ``paths``."""
    names = spark.createDataFrame([(path, i) for i, path in enumerate(paths.values())], "path string, __file int")
    rows = spark.read.text(list(paths)).select("value", F.col("_metadata.file_path").alias("path")).where(~gone(F.col("value")))
    # The list of files is small. Moving the rows for this join would put those of the largest files into one task.
    return rows.join(F.broadcast(names), "path").drop("path").repartition("__file")


def _replace_files(spark: SparkSession, paths: Mapping[str, str], gone: Callable[[Column], Column], staging: str) -> None:
    """Write files again without the rows that ``gone`` marks, and put them in their old places.

    ``paths`` maps each file to its path as Spark writes it.
    """
    number = {p: i for i, p in enumerate(paths)}
    _rows_left(spark, paths, gone).write.partitionBy("__file").option("compression", "snappy").text(fsx.join(staging, "left"))
    written = {folder.rsplit("=", 1)[-1]: entries[0].path for folder, entries in fsx.list_tree(fsx.join(staging, "left"), "part-*").items()}
    empty = _empty_part(spark, staging)
    fsx.run_file_ops(spark, [("copy", written.get(str(i), empty.path), p, None) for p, i in number.items()])


def _empty_part(spark: SparkSession, staging: str) -> fsx.FileEntry:
    write_snappy_json(spark.createDataFrame([], "x string").coalesce(1), fsx.join(staging, "empty"), mode="errorifexists")
    return fsx.list_files(fsx.join(staging, "empty"), "part-*")[0]


def erase_accounts(spark: SparkSession, dest_root: str, accounts: Sequence[str], out_root: str | None = None) -> DataFrame:
    """Remove all records of ``accounts`` from every delivered file below ``dest_root`` and ``out_root``.

    A record goes if its ``account`` is one of them; a line that was not a JSON
    object goes if it contains one. Only files that hold such a record are
    written again, in their old place; so are superseded copies, which reruns
    keep beside the roots. Manifests of changed runs are issued anew. A run may
    end up with no records, but keeps its files. Erasing again, also after a
    stop, changes only what is left to do.

    Returns one row per published run: feed, batch_day, erased, records.
    """
    schema = "feed string, batch_day string, erased long, records long"
    roots = [r for r in (dest_root, out_root) if r]
    places = [p for r in roots for p in (r, f"{r.rstrip('/')}_superseded")]
    listed = {e.path: e.size for p in places for entries in fsx.list_tree(p, "*.json.snappy").values() for e in entries}
    manifests = {r: read_manifests(spark, r, changing=ERASING) for r in roots}
    if not listed or not accounts:
        return spark.createDataFrame([(m.feed, m.period, 0, m.records) for m in manifests[dest_root]], schema)

    def gone(row: Column) -> Column:
        return _holds_account(row, accounts)

    path = F.col("_metadata.file_path")
    scan = spark.read.text(list(listed)).select(path.alias("path"), gone(F.col("value")).alias("gone"))
    counts = scan.groupBy("path").agg(F.count_if("gone").alias("gone"), F.count("*").alias("n")).collect()
    # The end of the path tells files apart: place, feed and name.
    found = {_tail(r["path"], places): (r["gone"], r["n"], r["path"]) for r in counts}
    hit = {p: here[2] for p in listed if (here := found.get(_tail(p, places))) and here[0]}

    changed = {r: [m for m in ms if m.path.endswith(ERASING) or hit.keys() & set(_own_files(r, m))] for r, ms in manifests.items()}
    every = [m for ms in changed.values() for m in ms]
    fsx.run_file_ops(spark, [("rename", m.path, m.path + ERASING, None) for m in every if not m.path.endswith(ERASING)])
    if hit:
        staging = fsx.join(dest_root, f"_staging-{uuid.uuid4().hex[:12]}")
        try:
            _replace_files(spark, hit, gone, staging)
        finally:
            fsx.remove_own_dir(staging)

    def left(root: str, m: Manifest) -> tuple[int, int]:
        each = [found.get(_tail(f, places), (0, 0, None)) for f in _own_files(root, m)]
        return sum(x[0] for x in each), sum(x[1] - x[0] for x in each)

    writes = []
    for root, ms in changed.items():
        sizes = _sizes(root, ms)
        for m in ms:
            line = manifest_line(", ".join(m.files), left(root, m)[1], sum(sizes[f] for f in _own_files(root, m)))
            writes.append(("write", None, m.path.removesuffix(ERASING) + ERASING, line))
    fsx.run_file_ops(spark, writes)
    fsx.run_file_ops(spark, [("rename", path, path.removesuffix(ERASING), None) for _, _, path, _ in writes])
    return spark.createDataFrame([(m.feed, m.period, *left(dest_root, m)) for m in manifests[dest_root]], schema)


def _tail(path: str, places: Sequence[str]) -> str:
    """A path from its delivery root on, whichever way Spark writes what comes before."""
    for p in sorted(places, key=len, reverse=True):
        root = "/" + p.split(":", 1)[-1].strip("/") + "/"
        if root in path:
            return root + path.split(root, 1)[1]
    return path


# ---------------------------------------------------------------- merging small files


def compact_month(spark: SparkSession, root: str, feed: str, month: str, merged_bytes: int = MERGED_BYTES) -> DataFrame:
    """Merge one feed's daily parts of a month (yyyyMM) into few files."""
    return compact_months(spark, root, [(feed, month)], merged_bytes)


def compact_months(
    spark: SparkSession, root: str, months: Sequence[tuple[str, str]] | None = None, merged_bytes: int = MERGED_BYTES
) -> DataFrame:
    """Merge the daily parts of each (feed, yyyyMM) into files of about ``merged_bytes``, with one manifest per month.

    All months are merged by one job; by default every month that has daily
    runs or was merged before. Merged data are in place before the daily
    manifests go, and the month's manifest comes last. What they replace is
    moved to ``<root>_superseded/``. After a stop, a rerun leaves the same
    complete month; a month that is merged already stays as it is, and days
    delivered since are merged into it. A day must not be delivered again once
    it is part of a month.

    Returns feed, month, days, records, files_before, files, location, bytes;
    days and files_before count what this call merged, or would have to.
    """
    runs: dict[tuple[str, str], list[Manifest]] = {}
    for m in read_manifests(spark, root, changing=MERGED):
        runs.setdefault((m.feed, m.period[:6]), []).append(m)
    wanted = sorted(runs if months is None else set(months) & runs.keys())
    attempt = uuid.uuid4().hex[:12]
    # A manifest of merged files is written once they are complete. If a stopped call left one, only the daily files are left to go.
    merging = [k for k in wanted if not any(m.path.endswith(MERGED) for m in runs[k]) and any(len(m.period) == 8 for m in runs[k])]
    _check_files(root, [m for k in merging for m in runs[k]])
    if merging:
        staging = fsx.join(root, f"_staging-{attempt}")
        try:
            _merge(spark, root, {k: runs[k] for k in merging}, staging, merged_bytes)
        finally:
            fsx.remove_own_dir(staging)

    archive = f"{root.rstrip('/')}_superseded/{attempt}"
    complete = [m for m in read_manifests(spark, root, changing=MERGED) if (m.feed, m.period) in wanted and m.path.endswith(MERGED)]
    done = {(m.feed, m.period) for m in complete}
    old = [m for k in wanted for m in runs[k] if k in done and not m.path.endswith(MERGED)]
    fsx.run_file_ops(spark, [("rename", m.path, f"{archive}/{m.feed}/{m.path.rsplit('/', 1)[1]}", None) for m in old])
    fsx.run_file_ops(spark, [("rename", m.path, m.path.removesuffix(MERGED), None) for m in complete])
    merged = {(m.feed, m.period): m for m in read_manifests(spark, root, sorted({f for f, _ in wanted}))}
    # Parts of the month that its manifest does not name were merged into others.
    left = []
    for feed in sorted({f for f, _ in wanted}):
        named = {p for (f, _), m in merged.items() if f == feed for p in m.files}
        prefixes = tuple(f"{feed}_{month}" for f, month in wanted if f == feed)
        left += [(feed, e) for e in fsx.list_files(fsx.join(root, feed), "*.json.snappy") if e.path not in named and e.name.startswith(prefixes)]
    fsx.run_file_ops(spark, [("rename", e.path, f"{archive}/{feed}/{e.name}", None) for feed, e in left])
    rows = []
    for key in wanted:
        m, before = merged[key], [x for x in runs[key] if len(x.period) == 8]
        rows.append((*key, len(before), m.records, sum(len(x.files) for x in before), len(m.files), ", ".join(m.files), m.bytes))
    schema = "feed string, month string, days long, records long, files_before long, files long, location string, bytes long"
    return spark.createDataFrame(rows, schema)


def _merge(spark: SparkSession, root: str, runs: Mapping[tuple[str, str], list[Manifest]], staging: str, merged_bytes: int) -> None:
    """Put the merged files of each month in place, and then their manifest under its first name."""
    parts = [(f, m, max(1, -(-sum(x.bytes for x in runs[(f, m)]) // merged_bytes))) for f, m in runs]
    name = F.regexp_extract(F.col("_metadata.file_name"), r"^(.*)_([0-9]{6})[0-9]{0,2}_[0-9]+\.json\.snappy$", 1)
    month = F.regexp_extract(F.col("_metadata.file_name"), r"_([0-9]{6})[0-9]{0,2}_[0-9]+\.json\.snappy$", 1)
    rows = spark.read.text([f for ms in runs.values() for m in ms for f in _own_files(root, m)]).select("value", name.alias("__feed"), month.alias("__month"))
    sizes = spark.createDataFrame(parts, "__feed string, __month string, parts long")
    dealt = rows.join(F.broadcast(sizes), ["__feed", "__month"]).withColumn("__part", F.monotonically_increasing_id() % F.col("parts"))
    keys = ["__feed", "__month", "__part"]
    dealt.drop("parts").repartition(*keys).write.partitionBy(*keys).option("compression", "snappy").text(fsx.join(staging, "merged"))
    empty = _empty_part(spark, staging)
    written: dict[tuple[str, str], list[fsx.FileEntry]] = {}
    for folder, entries in sorted(fsx.list_tree(fsx.join(staging, "merged"), "part-*").items()):
        _, feed, month_folder, _ = folder.rsplit("/", 3)
        written.setdefault((feed.split("=", 1)[1], month_folder.split("=", 1)[1]), []).extend(entries)

    places, manifests = [], []
    for (feed, month_text), ms in runs.items():
        entries = written.get((feed, month_text), [empty])
        # Files of an earlier merge are still named by their manifest, so new ones take the numbers behind them.
        first = max((int(f.rsplit("_", 1)[1].split(".")[0]) + 1 for m in ms if len(m.period) == 6 for f in m.files), default=0)
        targets = [fsx.join(fsx.join(root, feed), f"{feed}_{month_text}_{first + i:05d}.json.snappy") for i in range(len(entries))]
        places += [("copy", e.path, t, None) for e, t in zip(entries, targets, strict=True)]
        line = manifest_line(", ".join(targets), sum(m.records for m in ms), sum(e.size for e in entries))
        manifests.append(("write", None, fsx.join(fsx.join(root, feed), f"{feed}_{month_text}.meta{MERGED}"), line))
    fsx.run_file_ops(spark, places)
    fsx.run_file_ops(spark, manifests)
